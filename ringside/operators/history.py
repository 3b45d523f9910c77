"""Point-in-time fighter history without a per-fighter window over bout rows.

One fighter may hold a large share of all bouts, so a window partitioned by
fighter over bout rows would put that share in one task.  Instead:

1. rows are ranked within ``(fighter, date)`` (small groups);
2. they are pre-aggregated to one row per fighter and day, with counts and
   moment sums;
3. prefix sums over *earlier days* run on that fighter-day table, whose
   partitions are bounded by the number of calendar days, not by bouts;
4. the prefix state is joined back on ``(fighter, date)``.

"Earlier" always means a strictly earlier date, so two bouts on one day never
see each other.  A row's bout number ``i`` is the count of the fighter's rows
on earlier days plus its rank within the day, so the rows on earlier days are
exactly ``i = 0..n-1`` and every moment of ``i`` has a closed form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER = ["date", "event", "bout"]


def _is_integral(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))


def index_slope(n: Column, sy: Column, sxy: Column, exact: bool) -> Column:
    """Least-squares slope of y on x = 0..n-1 from n, sum y and sum x*y.

    The x moments are closed-form, which leaves
    ``6 (2 sxy - (n-1) sy) / (n (n^2 - 1))``; integer inputs are combined in
    38-digit decimals so the result is exact up to the final division.
    """
    if exact:
        d = T.DecimalType(38, 0)
        n, sy, sxy = n.cast(d), sy.cast(d), sxy.cast(d)
    num = (F.lit(2) * sxy - (n - F.lit(1)) * sy) * F.lit(6)
    den = n * (n * n - F.lit(1))
    return F.try_divide(num.cast("double"), den.cast("double"))


def rank_within_day(df: DataFrame, who: str = "fighter") -> DataFrame:
    """Add ``_r``: 0-based order of a row among the same fighter's rows that day."""
    w = Window.partitionBy(who, "date").orderBy("event", "bout")
    return df.withColumn("_r", F.row_number().over(w) - 1)


def fighter_days(ranked: DataFrame, values: list[str], who: str = "fighter") -> DataFrame:
    """One row per fighter and day with counts and moment sums, plus prefix state.

    Prefix columns cover strictly earlier days: ``_base`` (rows before this
    day), ``_prev`` (previous fight day), and per value ``_ps_v`` (sum),
    ``_pn_v`` (non-null count), ``_pnull_v`` (null count) and ``_pc_v``
    (sum of i * v).  ``_rs``/``_rn`` are the rest-day sum and count of the day.
    """
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    for v in values:
        aggs += [F.sum(v).alias(f"_s_{v}"), F.count(v).alias(f"_n_{v}"),
                 F.sum(F.col("_r") * F.col(v)).alias(f"_sr_{v}")]
    day = ranked.groupBy(who, "date").agg(*aggs)

    wd = Window.partitionBy(who).orderBy("date")
    prior = wd.rowsBetween(Window.unboundedPreceding, -1)
    day = day.withColumns({
        "_base": F.coalesce(F.sum("_cnt").over(prior), F.lit(0)),
        "_prev": F.lag("date").over(wd),
    })
    # Rest days: the day's first bout rests since the previous day; later bouts that day rest 0.
    day = day.withColumns({
        "_rs": F.when(F.col("_prev").isNotNull(), F.datediff("date", "_prev")).otherwise(F.lit(0)),
        "_rn": F.col("_cnt") - F.when(F.col("_prev").isNull(), F.lit(1)).otherwise(F.lit(0)),
    })
    cols: dict[str, Column] = {
        "_ps_rest": F.sum("_rs").over(prior), "_pn_rest": F.sum("_rn").over(prior),
    }
    for v in values:
        contrib = F.col("_base") * F.col(f"_s_{v}") + F.col(f"_sr_{v}")
        cols[f"_ps_{v}"] = F.sum(f"_s_{v}").over(prior)
        cols[f"_pn_{v}"] = F.sum(f"_n_{v}").over(prior)
        cols[f"_pnull_{v}"] = F.coalesce(F.sum(F.col("_cnt") - F.col(f"_n_{v}")).over(prior), F.lit(0))
        cols[f"_pc_{v}"] = F.sum(contrib).over(prior)
        cols[f"_c_{v}"] = contrib
    return day.withColumns(cols)


def days_since_column() -> Column:
    return F.when(F.col("_r") > 0, F.lit(0)).otherwise(F.datediff("date", "_prev"))


def point_in_time(df: DataFrame, values: list[str], progression: list[str] | None = None,
                  who: str = "fighter", rest: bool = True) -> DataFrame:
    """Add point-in-time features to dated fighter-bout rows.

    For every row: ``days_since_last_fight``; for each value ``<v>_mean``, the
    mean of non-null values on strictly earlier days; ``rest_mean``, the same
    for rest days; and for each value in ``progression`` ``<v>_progression``,
    the slope on bout number over strictly earlier days (null if any of those
    values is null, 0 with fewer than two).
    """
    progression = progression or []
    vals = list(dict.fromkeys(values + progression))
    ranked = rank_within_day(df, who)
    day = fighter_days(ranked, vals, who)
    keep = ["_prev", "_base", "_ps_rest", "_pn_rest"] + [
        f"_{k}_{v}" for v in vals for k in ("ps", "pn", "pnull", "pc")]
    out = ranked.join(day.select(who, "date", *keep), [who, "date"])
    new: dict[str, Column] = {"days_since_last_fight": days_since_column()}
    for v in values:
        new[f"{v}_mean"] = F.try_divide(F.col(f"_ps_{v}").cast("double"), F.col(f"_pn_{v}").cast("double"))
    if rest:
        new["rest_mean"] = F.try_divide(F.col("_ps_rest").cast("double"), F.col("_pn_rest").cast("double"))
    for v in progression:
        n = F.col("_base")
        new[f"{v}_progression"] = (
            F.when(F.col(f"_pnull_{v}") > 0, F.lit(None).cast("double"))
            .when(n < 2, F.lit(0.0))
            .otherwise(index_slope(n, F.col(f"_ps_{v}"), F.col(f"_pc_{v}"), _is_integral(df, v))))
    return out.withColumns(new).drop("_r", *keep)


def days_since_last(df: DataFrame, who: str = "fighter") -> DataFrame:
    """Days since the fighter's previous bout (null on the first, 0 later the same day)."""
    ranked = rank_within_day(df, who)
    day = ranked.groupBy(who, "date").agg(F.count(F.lit(1)).alias("_cnt"))
    day = day.withColumn("_prev", F.lag("date").over(Window.partitionBy(who).orderBy("date")))
    out = ranked.join(day.select(who, "date", "_prev"), [who, "date"])
    return out.withColumn("days_since_last_fight", days_since_column()).drop("_r", "_prev")


def career_summary(df: DataFrame, values: list[str], who: str = "fighter") -> DataFrame:
    """Whole-history ``bouts``, ``<v>_mean``, ``<v>_progression`` and ``last_date`` per fighter."""
    day = fighter_days(rank_within_day(df, who), values, who)
    aggs = [F.sum("_cnt").alias("bouts"), F.max("date").alias("last_date")]
    for v in values:
        aggs += [F.sum(f"_s_{v}").alias(f"_s_{v}"), F.sum(f"_n_{v}").alias(f"_n_{v}"),
                 F.sum(F.col("_cnt") - F.col(f"_n_{v}")).alias(f"_null_{v}"),
                 F.sum(f"_c_{v}").alias(f"_c_{v}")]
    g = day.groupBy(who).agg(*aggs)
    cols = [who, "bouts"]
    for v in values:
        n = F.col("bouts")
        cols += [
            F.try_divide(F.col(f"_s_{v}").cast("double"), F.col(f"_n_{v}").cast("double")).alias(f"{v}_mean"),
            F.when(F.col(f"_null_{v}") > 0, F.lit(None).cast("double")).when(n < 2, F.lit(0.0))
            .otherwise(index_slope(n, F.col(f"_s_{v}"), F.col(f"_c_{v}"), _is_integral(df, v)))
            .alias(f"{v}_progression")]
    return g.select(*cols, "last_date")


def latest_per_key(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """The row that is last in ``order`` for each key, as one partial aggregation."""
    last = F.max_by(F.struct(*columns), F.struct(*order)).alias("_last")
    return df.groupBy(key).agg(last).select(key, "_last.*")


def sequence_numbers(df: DataFrame, who: str = "fighter") -> DataFrame:
    """Add ``seq``: 1-based order of each row within its fighter by date (nulls last), event, bout.

    Ranks are taken within ``(fighter, date)`` and offset by the count of the
    fighter's rows on earlier dates, computed on the fighter-day table.
    """
    ranked = df.withColumn("_r", F.row_number().over(Window.partitionBy(who, "date").orderBy("event", "bout")))
    day = ranked.groupBy(who, "date").agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = (Window.partitionBy(who).orderBy(F.col("date").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    day = day.select(F.col(who).alias("_who"), F.col("date").alias("_date"),
                     F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_base"))
    cond = (ranked[who] == day["_who"]) & ranked["date"].eqNullSafe(day["_date"])
    out = ranked.join(day, cond)
    return out.withColumn("seq", (F.col("_base") + F.col("_r")).cast("int")).drop("_r", "_who", "_date", "_base")
