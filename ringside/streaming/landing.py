"""Land newly scraped raw files into a stage, exactly once, with Structured Streaming.

Scraped tables arrive a card at a time as Parquet files in a landing folder,
and some rows of older bouts arrive late.  Re-reading the whole landing
folder on every run repeats work that grows with the history.  A streaming
query instead picks up only the files its checkpoint has not yet recorded
and appends their rows, with the declared raw schema, to a stage written by
Spark's file sink.  The sink's commit log makes the append exactly once: a
batch retried after a lost executor or a restarted application is not
counted twice, and readers of the stage see only committed files.

Cleaning stays a batch job over the landed stage, because it needs whole
rounds and bouts (repeats, late rows and opponent pairing span batches):
:func:`clean_landed_rounds` gives the same rows as cleaning the union of all
landed files at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ringside.functions.text import standardize_name
from ringside.operators import clean as C
from ringside.sources.raw import SCHEMAS, standardize_columns


def land_table(spark: SparkSession, table: str, landing_dir: str, stage_dir: str, checkpoint_dir: str,
               max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start a query that appends the rows of new ``table`` files in ``landing_dir`` to ``stage_dir``.

    Files are read with the table's declared schema, so a file missing a
    column fails fast and extra columns are ignored.  ``available_now`` runs
    until every file present at the start is landed and then stops (a
    scheduled refresh); otherwise the query keeps polling.  The checkpoint
    folder must be shared by all executors and kept between runs.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = standardize_columns(reader.parquet(landing_dir))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir)
              .queryName(f"land_{table}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(stage_dir)


def landed_table(spark: SparkSession, table: str, stage_dir: str) -> DataFrame:
    """All committed rows of a landed stage, with the standardized raw column names."""
    schema = T.StructType([T.StructField(standardize_name(f.name), f.dataType) for f in SCHEMAS[table].fields])
    return spark.read.schema(schema).parquet(stage_dir)


def land_round_stats(spark: SparkSession, landing_dir: str, stage_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land new round-statistics files (see :func:`land_table`)."""
    return land_table(spark, "round_stats", landing_dir, stage_dir, checkpoint_dir, max_files_per_trigger)


def clean_landed_rounds(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Clean rounds with opponent figures over every round row landed so far."""
    return C.clean_rounds(landed_table(spark, "round_stats", stage_dir))
