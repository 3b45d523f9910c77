"""DuckDB reference SQL fragments used to state what several jobs return.

The reference queries read the stored tables registered as views under
their names, and compute the same results the slow, obvious way (self-joins
over all earlier rows, plain windows), so tests can compare the two.
"""

from __future__ import annotations


def strip(x: str) -> str:
    """Remove spaces, tabs and line breaks at both ends."""
    return f"regexp_replace({x}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"


def title(x: str) -> str:
    """Stripped bout title with space runs collapsed."""
    return f"regexp_replace({strip(x)}, ' {{2,}}', ' ', 'g')"


def group_int(x: str, pattern: str, idx: int = 1) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '{pattern}', {idx}), '') AS INTEGER)"


def landed(x: str) -> str:
    return group_int(x, r"^\s*(\d+) of (\d+)\s*$", 1)


def seconds(x: str) -> str:
    return (f"({group_int(x, r'^\s*(\d+):(\d{1,2})\s*$', 1)} * 60 + "
            f"{group_int(x, r'^\s*(\d+):(\d{1,2})\s*$', 2)})")


MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"


def card_date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '({MONTHS}) \\d{{2}}, \\d{{4}}') "
            f"THEN CAST(try_strptime({x}, '%B %d, %Y') AS DATE) END")


def implied(a: str) -> str:
    """American odds to implied probability; null and NaN give null."""
    return (f"CASE WHEN {a} IS NULL OR isnan({a}) THEN NULL WHEN {a} < 0 THEN -{a} / (100.0 - {a}) "
            f"ELSE 100.0 / (100.0 + {a}) END")


# Cards: one row per trimmed event with its parsed date.
CARDS_CTE = f"""cards AS (
  SELECT {strip('EVENT')} AS event, MAX(URL) AS url, MAX({card_date('DATE')}) AS date,
         MAX({strip('LOCATION')}) AS location
  FROM fight_cards GROUP BY 1)"""

# Round rows with normalised keys, exact repeats once.
ROUNDS_CTE = f"""rs AS (
  SELECT DISTINCT {strip('EVENT')} AS event, {title('BOUT')} AS bout,
         {group_int('ROUND', r'(\d+)')} AS round, {strip('FIGHTER')} AS fighter,
         {landed('SIG_STR')} AS sig_str, {group_int('TOTAL_STR', r'^\s*(\d+) of (\d+)\s*$', 2)} AS total_str_att,
         KD, SIG_STR, SIG_STR_PCT, TOTAL_STR, TD, TD_PCT, SUB_ATT, REV, CTRL, HEAD, BODY, LEG, DISTANCE,
         CLINCH, GROUND
  FROM round_stats)"""

# Dated fighter-bouts with summed significant strikes and their order number.
DATED_BOUTS_CTE = f"""{CARDS_CTE},
{ROUNDS_CTE},
fb AS (SELECT event, bout, fighter, CAST(COALESCE(SUM(sig_str), 0) AS BIGINT) AS sig_str FROM rs GROUP BY ALL),
dfb AS (SELECT fb.*, cards.date FROM fb JOIN cards USING (event) WHERE cards.date IS NOT NULL),
o AS (
  SELECT *, row_number() OVER (PARTITION BY fighter ORDER BY date, event, bout) - 1 AS i,
         date_diff('day', lag(date) OVER (PARTITION BY fighter ORDER BY date, event, bout), date) AS rest
  FROM dfb)"""

STANDARD_FORMATS_SQL = "('3 Rnd (5-5-5)', '5 Rnd (5-5-5-5-5)')"


def bouts_cte(standard_only: bool = False) -> str:
    """Typed bouts (``ub``) and fighter sides (``sides``): repeats once, ambiguous keys dropped.

    With ``standard_only`` the round-format filter runs before the ambiguity check.
    """
    where = f"WHERE time_format IN {STANDARD_FORMATS_SQL}" if standard_only else ""
    return f"""tb AS (
  SELECT DISTINCT {strip('EVENT')} AS event, {title('BOUT')} AS bout, OUTCOME AS outcome_pair,
         WEIGHTCLASS AS weightclass, {strip('METHOD')} AS method, {group_int('ROUND', r'^\s*(\d+)\s*$')} AS round,
         {seconds('TIME')} AS time_sec, TIME_FORMAT AS time_format, REFEREE AS referee, DETAILS AS details
  FROM bout_results),
ub AS (SELECT * FROM tb {where} QUALIFY count(*) OVER (PARTITION BY event, bout) = 1),
sides AS (
  SELECT event, bout, 1 AS corner, NULLIF({strip("regexp_extract(bout, '^(.*?) vs\\. (.*)$', 1)")}, '') AS fighter,
         NULLIF(split_part(outcome_pair, '/', 1), '') AS outcome FROM ub
  UNION ALL
  SELECT event, bout, 2, NULLIF({strip("regexp_extract(bout, '^(.*?) vs\\. (.*)$', 2)")}, ''),
         NULLIF(split_part(outcome_pair, '/', 2), '') FROM ub)"""


BOUTS_CTE = bouts_cte()


def attempted(x: str) -> str:
    return group_int(x, r"^\s*(\d+) of (\d+)\s*$", 2)


def integer(x: str) -> str:
    return group_int(x, r"^\s*(\d+)\s*$", 1)


# Typed round measures in output order (the same list as the cleaner's).
PAIRED = ["sig_str", "total_str", "td", "head", "body", "leg", "distance", "clinch", "ground"]
MEASURES = ["kd", "sig_str", "sig_str_att", "total_str", "total_str_att", "td", "td_att", "sub_att", "rev", "ctrl",
            "head", "head_att", "body", "body_att", "leg", "leg_att", "distance", "distance_att", "clinch",
            "clinch_att", "ground", "ground_att"]


def _measure(m: str) -> str:
    if m.endswith("_att") and m[:-4] in PAIRED:
        return attempted(m[:-4].upper())
    if m in PAIRED:
        return landed(m.upper())
    if m == "ctrl":
        return seconds("CTRL")
    return integer(m.upper())


# Every round measure typed (``tr``), over raw rows with normalised keys, exact repeats once.
TYPED_ROUNDS_CTE = f"""raw_r AS (
  SELECT DISTINCT {strip('EVENT')} AS event, {title('BOUT')} AS bout, ROUND, {strip('FIGHTER')} AS fighter,
         KD, SIG_STR, SIG_STR_PCT, TOTAL_STR, TD, TD_PCT, SUB_ATT, REV, CTRL, HEAD, BODY, LEG, DISTANCE, CLINCH, GROUND
  FROM round_stats),
tr AS (
  SELECT event, bout, {group_int('ROUND', r'(\d+)')} AS round, fighter,
         {', '.join(f"{_measure(m)} AS {m}" for m in MEASURES)}
  FROM raw_r)"""
