"""Declared schemas of the raw tables and readers that enforce them.

Scraped tables keep every cell as text; typing is the job of
``ringside.operators.clean``.  Readers select by name, so extra columns in a
source are ignored and a missing one fails fast.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringside.functions.text import standardize_name


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# The eleven bookmaker price columns of an odds line, in source order.
BOOKS = ["fivedimes", "betdsi", "bookmaker", "sportbet", "bet365", "sportsbook",
         "william_h", "pinnacle", "sportsint", "betonline", "intertops"]

ROUND_TEXT_MEASURES = ["KD", "SIG_STR", "SIG_STR_PCT", "TOTAL_STR", "TD", "TD_PCT", "SUB_ATT",
                       "REV", "CTRL", "HEAD", "BODY", "LEG", "DISTANCE", "CLINCH", "GROUND"]

SCHEMAS: dict[str, T.StructType] = {
    "fight_cards": _strings("EVENT", "URL", "DATE", "LOCATION"),
    "bout_links": _strings("EVENT", "BOUT", "URL"),
    "bout_results": _strings("EVENT", "BOUT", "OUTCOME", "WEIGHTCLASS", "METHOD", "ROUND", "TIME",
                             "TIME_FORMAT", "REFEREE", "DETAILS"),
    "round_stats": _strings("EVENT", "BOUT", "ROUND", "FIGHTER", *ROUND_TEXT_MEASURES),
    "fighter_profiles": _strings("FIGHTER", "HEIGHT", "WEIGHT", "REACH", "STANCE", "DOB", "URL"),
    "career_records": _strings("name", "height", "weight", "reach", "stance", "dob", "sslpm", "ssa",
                               "ssapm", "ssd", "td_avg_15", "td_acc", "td_def", "sub_avg_15", "wins",
                               "losses", "draws"),
    "fight_pages": T.StructType([T.StructField("page_id", T.LongType()),
                                 T.StructField("url", T.StringType()),
                                 T.StructField("html", T.StringType())]),
    "odds_lines": T.StructType(
        [T.StructField(n, T.StringType()) for n in ("card_date", "fighter1", "fighter2", "bet", "bet_type")]
        + [T.StructField(b, T.DoubleType()) for b in BOOKS]),
    "model_scores": T.StructType([
        T.StructField("event", T.StringType()), T.StructField("bout", T.StringType()),
        T.StructField("date", T.DateType()), T.StructField("fighter_red", T.StringType()),
        T.StructField("fighter_blue", T.StringType()), T.StructField("prediction", T.DoubleType()),
        T.StructField("outcome", T.IntegerType())]),
    "upcoming_bouts": T.StructType([
        T.StructField("date", T.DateType()), T.StructField("fighter_red", T.StringType()),
        T.StructField("fighter_blue", T.StringType()), T.StructField("odds_red", T.IntegerType()),
        T.StructField("odds_blue", T.IntegerType())]),
    "staking_plans": T.StructType([
        T.StructField("plan_id", T.LongType()), T.StructField("threshold", T.DoubleType()),
        T.StructField("fraction", T.DoubleType()), T.StructField("bankroll", T.DoubleType()),
        T.StructField("end_date", T.DateType())]),
    "record_overrides": _strings("URL", "FIELD", "VALUE", "NOTE"),
}

# Tables that carry scraped text and go through the raw ingest audit.
RAW_TABLES = ["fight_cards", "bout_links", "bout_results", "round_stats", "fighter_profiles",
              "career_records", "odds_lines"]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table of ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


# Quotes double inside a cell, white space stays, and only a cell without quotes is null.
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, *, line_breaks: bool = True) -> DataFrame:
    """Headered CSV scan.  Cells stay text; ``5' 11"``, line breaks and empty text survive.

    Files are read in parallel, each by one task; without line breaks inside
    cells (``line_breaks=False``) a large file is split as well.

    With a schema, columns are picked by name and cast, whatever their order
    in the file; columns it doesn't name are left out, and those the file
    lacks are null.
    """
    df = spark.read.options(**_CSV, multiLine=line_breaks).csv(path)
    if schema is None:
        return df.drop("_c0")  # the unnamed index column that pandas writes
    return df.select(*((F.col(f"`{f.name}`").cast(f.dataType) if f.name in df.columns
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema))


def read_career_records_json(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Crawled career records as JSON (a JSON array needs ``multiline=True``)."""
    return spark.read.schema(SCHEMAS["career_records"]).option("multiLine", multiline).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headered CSV export that :func:`read_csv` reads back as it was."""
    df.write.mode(mode).options(**_CSV).csv(path)


def write_json_array(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON export in which every file holds one array of records."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening = "["
        for batch in batches:
            for text in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([opening + text])], names=["value"])
                opening = ","
        yield pa.RecordBatch.from_arrays([pa.array(["]" if opening == "," else "[]"])], names=["value"])

    df.select(F.to_json(F.struct(*df.columns)).alias("value")).mapInArrow(lines, "value string").write.mode(mode).text(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """UTF-8 JSON lines export."""
    df.write.mode(mode).option("encoding", "UTF-8").json(path)


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`standardize_name`, keeping order."""
    return df.toDF(*[standardize_name(c) for c in df.columns])
