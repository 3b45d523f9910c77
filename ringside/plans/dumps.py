"""Loading a scraper's text dumps into typed tables, and a profile of what arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ringside.plans.inputs import Inputs
from ringside.sources import raw
from ringside.sources.stages import StageStore

TABLES = [*raw.RAW_TABLES[:5], "odds_lines", "career_records"]


def _profile_sql(table: str, column: str, text: bool) -> str:
    characters = f"CAST(COALESCE(SUM(length({column})), 0) AS BIGINT)" if text else "CAST(NULL AS BIGINT)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS rows, COUNT({column}) AS filled, "
            f"COUNT(DISTINCT {column}) AS distinct_values, {characters} AS characters FROM {table}")


# Figures of every column of the original tables, which those of the loaded dumps equal.
IMPORT_DUMPS_SQL = " UNION ALL ".join(_profile_sql(t, f.name, isinstance(f.dataType, StringType))
                                      for t in TABLES for f in raw.SCHEMAS[t])


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, non-null and distinct values and characters of every column, in one pass.

    NaN is a value; a column of numbers has no characters.
    """
    text = {f.name: isinstance(f.dataType, StringType) for f in df.schema}
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns))
    values = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    length = F.when(F.col("column_name").isin([c for c in text if text[c]]), F.coalesce(F.length("value") * F.col("n"), F.lit(0)))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"), F.sum(length).alias("characters"))
    # A table without rows still has its columns.
    every = df.sparkSession.createDataFrame([(table, c, 0 if text[c] else None) for c in df.columns],
                                            "table_name string, column_name string, none long")
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return every.join(found, "column_name", "left").select(
        "table_name", "column_name", count("rows"), count("filled"), count("distinct_values"),
        F.coalesce("characters", "none").alias("characters"))


def load_dump(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A dump of one table, typed by name: a JSON array of career records, headered CSV for the others."""
    if table == "career_records":
        return raw.read_career_records_json(spark, path, multiline=True)
    return raw.read_csv(spark, path, raw.SCHEMAS[table])


def import_dumps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dump the scraped tables as text, load the dumps into tables again and profile every column.

    The dumps have their columns in another order and a row number in front,
    as scrapers write them.
    """
    i, store = Inputs(spark, source_dir), StageStore.for_inputs(spark, source_dir)
    profiles = []
    for table in TABLES:
        df = i.raw(table)
        number = F.monotonically_increasing_id()
        path = store.path(f"dumps/{table}")
        if table == "career_records":
            raw.write_json_array(df.select(number.alias("index"), *reversed(df.columns)), path)
        else:
            raw.write_csv(df.select(number.alias(""), *reversed(df.columns)), path)
        loaded = store.save(f"loaded/{table}", load_dump(spark, path, table))
        profiles.append(column_profile(loaded, table))
    return reduce(DataFrame.unionByName, profiles)
