"""Cleaning jobs: type the scraped tables and normalise their keys.

Names and titles are normalised before any grouping so that ``A  vs. B`` and
``A vs. B `` meet in the same key.  Exact repeated rows are removed after
typing, which also folds copies that differ only in padding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.functions import parse as P
from ringside.functions.text import bout_title, snake, strip

# Round formats of modern bouts; other formats are kept only where a job says so.
STANDARD_FORMATS = ["3 Rnd (5-5-5)", "5 Rnd (5-5-5-5-5)"]

# Divisions in match order: a weight-class label maps to the first one it contains.
DIVISIONS = ["women's_strawweight", "women's_flyweight", "women's_bantamweight", "light_heavyweight",
             "heavyweight", "middleweight", "welterweight", "lightweight", "featherweight",
             "bantamweight", "flyweight"]

# Method flags and the exact method text each one marks; any other method sets ``other``.
METHOD_FLAGS = [("ko_tko", "KO/TKO"),
                ("unanimous_decision", "Decision - Unanimous"),
                ("split_decision", "Decision - Split"),
                ("submission", "Submission"),
                ("dr_stoppage", "TKO - Doctor's Stoppage")]

# Stances after snake-casing, in one-hot order.
STANCES = ["open_stance", "orthodox", "sideways", "southpaw", "switch"]

# Round measures written as "x of y": each gives c and c_att.
PAIRED_MEASURES = ["sig_str", "total_str", "td", "head", "body", "leg", "distance", "clinch", "ground"]

# Typed round measures in output order.
ROUND_MEASURES = ["kd", "sig_str", "sig_str_att", "total_str", "total_str_att", "td", "td_att",
                  "sub_att", "rev", "ctrl", "head", "head_att", "body", "body_att", "leg", "leg_att",
                  "distance", "distance_att", "clinch", "clinch_att", "ground", "ground_att"]

BOUT_KEY = ["event", "bout"]
ROUND_KEY = ["event", "bout", "round"]


# ---------------------------------------------------------------- cards

def clean_cards(raw: DataFrame) -> DataFrame:
    """One row per trimmed event with its parsed date, location and page address."""
    typed = raw.select(strip("EVENT").alias("event"), F.col("URL").alias("url"),
                       P.card_date("DATE").alias("date"), strip("LOCATION").alias("location"))
    # Repeats of a card agree wherever they are filled, so any non-null value will do.
    return typed.groupBy("event").agg(F.max("url").alias("url"), F.max("date").alias("date"),
                                      F.max("location").alias("location"))


def numbered_cards(cards_raw: DataFrame, brand: str = "OCF") -> DataFrame:
    """Numbered cards (``OCF 123: ...``) with their number prefix, for matching odds pages."""
    pattern = rf"^({brand} \d{{2,3}})(?:[^0-9]|$)"
    events = cards_raw.select(strip("EVENT").alias("event")).distinct()
    return (events.filter(F.col("event").rlike(pattern))
            .select("event", F.regexp_extract("event", pattern, 1).alias("prefix")))


# ---------------------------------------------------------------- results

def method_flags(method: Column) -> list[Column]:
    """One 0/1 column per method flag, plus ``other`` for any other method."""
    flags = [(method == text).cast("int").alias(name) for name, text in METHOD_FLAGS]
    known = method.isin([text for _, text in METHOD_FLAGS])
    other = F.when(method.isNull(), F.lit(0)).otherwise((~known).cast("int")).alias("other")
    return flags + [other]


def canonical_division(weightclass: Column, divisions: list[str] = DIVISIONS) -> Column:
    """Snake-cased label mapped to the first listed division it contains, else null."""
    label = snake(weightclass)
    return F.coalesce(*[F.when(label.contains(d), F.lit(d)) for d in divisions])


def result_versions(raw: DataFrame) -> DataFrame:
    """Raw results with normalised keys and method, exact repeats once."""
    others = [c for c in raw.columns if c.upper() not in ("EVENT", "BOUT", "METHOD")]
    # Keys must be present (see type_rounds); repeats collapse map-side.
    return raw.select(strip("EVENT").alias("EVENT"), bout_title("BOUT").alias("BOUT"), strip("METHOD").alias("METHOD"),
                      *others).filter(F.col("EVENT").isNotNull() & F.col("BOUT").isNotNull()).distinct()


def typed_bouts(raw: DataFrame, formats: list[str] | None = STANDARD_FORMATS) -> DataFrame:
    """One typed row per bout: normalised keys, repeats once, ambiguous keys dropped.

    ``formats=None`` keeps every round format.  A key still on two different
    rows after de-duplication is ambiguous and dropped as a whole.
    """
    typed = result_versions(raw).select(
        F.col("EVENT").alias("event"), F.col("BOUT").alias("bout"),
        F.col("OUTCOME").alias("outcome_pair"), F.col("WEIGHTCLASS").alias("weightclass"),
        F.col("METHOD").alias("method"), P.integer("ROUND").alias("round"),
        P.clock_seconds("TIME").alias("time_sec"), F.col("TIME_FORMAT").alias("time_format"),
        F.col("REFEREE").alias("referee"), F.col("DETAILS").alias("details"),
    )
    if formats is not None:
        typed = typed.filter(F.col("time_format").isin(formats))
    copies = F.count(F.lit(1)).over(Window.partitionBy(*BOUT_KEY))
    return typed.withColumn("_copies", copies).filter("_copies = 1").drop("_copies")


def _names(bout: Column) -> tuple[Column, Column]:
    pat = r"^(.*?) vs\. (.*)$"
    first = F.nullif(strip(F.regexp_extract(bout, pat, 1)), F.lit(""))
    second = F.nullif(strip(F.regexp_extract(bout, pat, 2)), F.lit(""))
    return first, second


def bout_pairs(bouts: DataFrame) -> DataFrame:
    """Add ``fighter_red`` (first listed), ``fighter_blue`` and ``outcome`` (1 if red won).

    A draw or no contest counts for the second-listed fighter.
    """
    red, blue = _names(F.col("bout"))
    return bouts.withColumns({
        "fighter_red": red, "fighter_blue": blue,
        "outcome": F.col("outcome_pair").startswith("W").cast("int"),
    })


def clean_results(raw: DataFrame, formats: list[str] | None = STANDARD_FORMATS) -> DataFrame:
    """One typed row per bout and fighter with outcome, finish time, method flags and division."""
    bouts = typed_bouts(raw, formats)
    first, second = _names(F.col("bout"))
    o1 = F.split_part(F.col("outcome_pair"), F.lit("/"), F.lit(1))
    o2 = F.split_part(F.col("outcome_pair"), F.lit("/"), F.lit(2))
    sides = F.array(
        F.struct(F.lit(1).alias("corner"), first.alias("fighter"), F.nullif(o1, F.lit("")).alias("outcome")),
        F.struct(F.lit(2).alias("corner"), second.alias("fighter"), F.nullif(o2, F.lit("")).alias("outcome")),
    )
    method = F.col("method")
    return (bouts.select("*", F.inline(sides))
            .select("event", "bout", "corner", "fighter", "outcome", "method", "round", "time_sec",
                    "time_format", "referee", canonical_division(F.col("weightclass")).alias("division"),
                    *method_flags(method)))


def exclude_flagged(df: DataFrame, column: str = "division", like: str = "women") -> DataFrame:
    """Drop rows whose ``column`` contains ``like``; a null value is kept."""
    return df.filter(F.coalesce(~F.col(column).contains(like), F.lit(True)))


# ---------------------------------------------------------------- rounds

def type_rounds(raw: DataFrame) -> DataFrame:
    """Typed round rows (no opponent yet).

    Exact repeated rows count once: repeats are removed on the raw text
    (with normalised keys) before typing, so two rows that differ only in a
    column that is not typed, such as a percentage, both count.
    """
    keys = [strip("EVENT").alias("EVENT"), bout_title("BOUT").alias("BOUT"), F.col("ROUND"),
            strip("FIGHTER").alias("FIGHTER")]
    texts = [c for c in raw.columns if c.upper() not in ("EVENT", "BOUT", "ROUND", "FIGHTER")]
    # A row needs its keys to be attributed.  Stating this up front also
    # matches the not-null filters the optimizer infers below outer joins,
    # so every consumer shares one scan of the table.  The repeat check is a
    # partial aggregation, so copies collapse before the shuffle.
    keyed = F.col("EVENT").isNotNull() & F.col("BOUT").isNotNull() & F.col("FIGHTER").isNotNull()
    raw = raw.select(*keys, *texts).filter(keyed).distinct()
    cols = [F.col("EVENT").alias("event"), F.col("BOUT").alias("bout"),
            P.round_number("ROUND").alias("round"), F.col("FIGHTER").alias("fighter")]
    for m in ROUND_MEASURES:
        src = m.upper()
        if m.endswith("_att") and m[:-4] in PAIRED_MEASURES:
            cols.append(P.attempted(src[:-4]).alias(m))
        elif m in PAIRED_MEASURES:
            cols.append(P.landed(src).alias(m))
        elif m == "ctrl":
            cols.append(P.clock_seconds("CTRL").alias(m))
        else:
            cols.append(P.integer(src).alias(m))
    return raw.select(*cols)


def with_opponents(rounds: DataFrame, measures: list[str] = ROUND_MEASURES) -> DataFrame:
    """Attach to every round row the opponent's name and measures (suffix ``_allowed``).

    A round counts only with exactly two rows of two different fighters.  One
    partial aggregation per round replaces the self-join: the lesser and the
    greater name's rows are picked with ``min_by`` and ``max_by``.
    """
    row = F.struct("fighter", *measures)
    per_round = rounds.groupBy(*ROUND_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("fighter").alias("_lo_name"), F.max("fighter").alias("_hi_name"),
        F.min_by(row, F.col("fighter")).alias("_lo"), F.max_by(row, F.col("fighter")).alias("_hi"),
    ).filter((F.col("_n") == 2) & (F.col("_lo_name") != F.col("_hi_name")))

    def side(me: str, other: str) -> Column:
        return F.struct(
            F.col(f"{me}.fighter").alias("fighter"), F.col(f"{other}.fighter").alias("opponent"),
            *[F.col(f"{me}.{m}").alias(m) for m in measures],
            *[F.col(f"{other}.{m}").alias(f"{m}_allowed") for m in measures])

    return per_round.select(*ROUND_KEY, F.inline(F.array(side("_lo", "_hi"), side("_hi", "_lo"))))


def clean_rounds(raw: DataFrame) -> DataFrame:
    """Typed round statistics with each fighter's opponent figures for the same round."""
    return with_opponents(type_rounds(raw))


def bout_standing(results: DataFrame, rounds: DataFrame, cards: DataFrame,
                  formats: list[str] = STANDARD_FORMATS) -> DataFrame:
    """Every bout of the raw results or rounds with its card's date and the first ``reason`` not to learn from it.

    The reason is null for a bout with one result, a date, a round format of
    ``formats`` and rounds that name exactly the two fighters of its title.
    """
    listed = result_versions(results).groupBy(F.col("EVENT").alias("event"), F.col("BOUT").alias("bout")).agg(
        F.count("*").alias("versions"), F.max("TIME_FORMAT").alias("time_format"))
    named = rounds.select(strip("EVENT").alias("event"), bout_title("BOUT").alias("bout"), strip("FIGHTER").alias("fighter"))
    fought = named.dropna().distinct().groupBy(*BOUT_KEY).agg(
        F.count("*").alias("fighters"), F.min("fighter").alias("first"), F.max("fighter").alias("last"))
    bouts = listed.join(fought, BOUT_KEY, "full").join(cards.select("event", "date"), "event", "left")
    red, blue = _names(F.col("bout"))
    both = (F.col("fighters") == 2) & (F.col("first") == F.least(red, blue)) & (F.col("last") == F.greatest(red, blue))
    reason = (F.when(F.col("versions").isNull(), "no result").when(F.col("versions") > 1, "ambiguous result")
              .when(F.col("date").isNull(), "no date")
              .when(~F.coalesce(F.col("time_format").isin(formats), F.lit(False)), "format")
              .when(F.col("fighters").isNull(), "no rounds").when(~F.coalesce(both, F.lit(False)), "fighters"))
    return bouts.select("event", "bout", "date", reason.alias("reason"))


# ---------------------------------------------------------------- fighters

PROFILE_FIELDS = ["FIGHTER", "HEIGHT", "WEIGHT", "REACH", "STANCE", "DOB", "URL"]


def apply_overrides(profiles: DataFrame, overrides: DataFrame, key: str = "URL",
                    fields: list[str] = PROFILE_FIELDS) -> DataFrame:
    """Replace raw profile fields by keyed manual corrections.

    Several corrections of one field take the greatest value.  The correction
    table is reduced to one row per key before a left join, which AQE turns
    into a broadcast when it is small.
    """
    patch = overrides.groupBy(F.col("URL").alias("_key")).agg(
        *[F.max(F.when(F.col("FIELD") == f, F.col("VALUE"))).alias(f"_new_{f}") for f in fields])
    joined = profiles.join(patch, profiles[key] == patch["_key"], "left")
    return joined.select(*[F.coalesce(F.col(f"_new_{f}"), profiles[f]).alias(f) for f in fields])


def record_columns(text: Column) -> dict[str, Column]:
    """Win-loss-draw and no-contest counts from ``Record: W-L-D (n NC)`` text.

    Both ``(n NC)`` and ``(NC n)`` are read; nc is 0 without either.  Text
    without the full pattern gives nulls and ``has_record`` 0.
    """
    pat = r"Record:\s*(\d+)-(\d+)-(\d+)(?:\s*\((?:(\d+)\s*NC|NC\s*(\d+))\))?"

    def g(i: int) -> Column:
        return F.regexp_extract(text, pat, i).try_cast("int")

    found = F.coalesce(text.rlike(pat), F.lit(False))
    wins, losses = g(1), g(2)
    return {
        "wins": F.when(found, wins), "losses": F.when(found, losses), "draws": F.when(found, g(3)),
        "nc": F.when(found, F.coalesce(g(4), g(5), F.lit(0))),
        "wl_percentage": F.when(found, F.try_divide(wins.cast("double"), (wins + losses).cast("double"))),
        "has_record": found.cast("int"),
    }


def page_records(profiles: DataFrame, pages: DataFrame) -> DataFrame:
    """Record counts read from stored profile pages, one row per profile address.

    Pages are reduced to ``(url, counts)`` before the join, so the wide html
    column is never shuffled.  Should one address have several stored pages
    with a record, the one with the lowest ``page_id`` counts.
    """
    recs = record_columns(F.col("html"))
    names = list(recs)
    parsed = (pages.filter(F.col("html").contains("Record:"))
              .select("url", "page_id", *[c.alias(n) for n, c in recs.items()])
              .filter("has_record = 1")
              .groupBy("url").agg(F.min_by(F.struct(*names), F.col("page_id")).alias("_r"))
              .select("url", *[F.col(f"_r.{n}").alias(n) for n in names]))
    urls = profiles.select(F.col("URL").alias("url")).distinct()
    out = urls.join(parsed, "url", "left")
    return out.select("url", "wins", "losses", "draws", "nc", "wl_percentage",
                      F.coalesce("has_record", F.lit(0)).alias("has_record"))


def clean_fighters(profiles: DataFrame, overrides: DataFrame, pages: DataFrame,
                   as_of: str = "2025-01-01") -> DataFrame:
    """Typed fighter profiles, one row per profile address, with corrections and records."""
    patched = apply_overrides(profiles, overrides)
    fields = [f for f in PROFILE_FIELDS if f != "URL"]
    one = patched.groupBy("URL").agg(F.min(F.struct(*fields)).alias("_p")).select("URL", "_p.*")
    dob = P.birth_date("DOB")
    typed = one.select(
        F.col("URL").alias("url"), F.col("FIGHTER").alias("fighter"),
        P.length_inches("HEIGHT").alias("height"), P.pounds("WEIGHT").alias("weight"),
        P.length_inches("REACH").alias("reach"), snake(F.col("STANCE")).alias("stance"),
        dob.alias("dob"),
        F.floor(F.datediff(F.to_date(F.lit(as_of)), dob) / 365).cast("int").alias("age"),
    )
    records = page_records(profiles.select("URL").distinct(), pages)
    return typed.join(records, "url", "left").select(
        "url", "fighter", "height", "weight", "reach", "stance", "dob", "age", "wins", "losses",
        "draws", "nc", "wl_percentage", F.coalesce("has_record", F.lit(0)).alias("has_record"))


def one_hot(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Replace ``column`` by ``<column>_<value>`` 0/1 flags; null gives all zeros."""
    flags = {f"{column}_{v}": F.col(column).eqNullSafe(v).cast("int") for v in values}
    return df.withColumns(flags).drop(column)


# ---------------------------------------------------------------- career records

def clean_career_records(raw: DataFrame) -> DataFrame:
    """Typed crawled records; rows are not merged by name (people share names)."""
    draws = F.col("draws")
    nc = F.coalesce(P.group_int(draws, r"\((\d+)\s*NC\)"), P.group_int(draws, r"\(NC\s*(\d+)\)"), F.lit(0))
    wins, losses = P.integer("wins"), P.integer("losses")
    return raw.distinct().select(
        strip("name").alias("name"), wins.alias("wins"), losses.alias("losses"),
        P.group_int(draws, r"^\s*(\d+)").alias("draws"), nc.alias("nc"),
        F.try_divide(wins.cast("double"), losses.cast("double")).alias("wl_ratio"))


# ---------------------------------------------------------------- odds

def ordinary_lines(raw: DataFrame) -> DataFrame:
    """Distinct raw odds lines of ordinary bets, with typed date and trimmed names."""
    return (raw.distinct().filter(F.col("bet_type") == "Ordinary")
            .withColumns({"card_date": P.iso_date("card_date"), "fighter1": strip("fighter1"),
                          "fighter2": strip("fighter2"), "bet": strip("bet")}))


def clean_odds(raw: DataFrame, book: str = "betonline") -> DataFrame:
    """Ordinary bets priced by one bookmaker; NaN prices become null."""
    return ordinary_lines(raw).select("card_date", "fighter1", "fighter2", "bet",
                                      P.nan_to_null(book).alias("price"))
