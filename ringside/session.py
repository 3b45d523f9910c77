"""Session helpers: the shared work folder and a local session for tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stages and lineage cuts are written below it, so it must be reachable by
    all executors and outlive one application (a resumed run finds its
    stages there).  Only a local session without the setting gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    # spark.checkpoint.dir cannot change at run time; the context's own
    # checkpoint folder carries the choice for the rest of the session.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ringside-"))
    return sc.getCheckpointDir()


def stage_dir(spark: SparkSession) -> str:
    """The folder that sessions share, for stages and models that later ones should find.

    Spark puts a new folder for each session below a checkpoint folder set at run time; this is the one above it.
    """
    below = work_dir(spark).rstrip("/")
    return below if spark.conf.get("spark.checkpoint.dir", None) else below.rsplit("/", 1)[0]


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the production one, for tests and timing."""
    return (SparkSession.builder.master(f"local[{cores}]")
            .appName("ringside")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.sql.session.timeZone", "UTC")
            # Fighter-bout and matchup stages are wide (over 100 columns);
            # keep them inside whole-stage code generation.
            .config("spark.sql.codegen.maxFields", "1000")
            .getOrCreate())
