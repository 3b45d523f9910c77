"""ringside: bout prediction and betting analytics as Spark DataFrame jobs.

The library turns scraped combat-sports tables (cards, bout results, round
statistics, fighter profiles, stored web pages and bookmaker odds) into clean
stages, point-in-time fighter histories, Elo ratings, win-probability models
and staking backtests.  Every job is a ``DataFrame -> DataFrame`` function;
``ringside.plans`` wires them to the raw tables of a data folder, and
``ringside.streaming`` lands newly scraped files incrementally.
"""

__version__ = "0.1.0"
