"""Saved stages: reuse a stage written before a stop, else build and save it.

A stage is a Parquet folder with Spark's ``_SUCCESS`` marker.  Reading it
back also cuts the lineage, so later jobs do not recompute earlier ones.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ringside import __version__
from ringside.session import stage_dir


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS")))


def _input_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Names, sizes and modification times of the entries of the input folder.

    One file-system call per table (a content summary for a table stored as
    a folder); the files themselves are not read.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = root.getFileSystem(conf)
    parts = []
    for st in fs.listStatus(root):
        size = fs.getContentSummary(st.getPath()).getLength() if st.isDirectory() else st.getLen()
        parts.append(f"{st.getPath().getName()}:{size}:{st.getModificationTime()}")
    return ",".join(sorted(parts))


def _code_fingerprint() -> str:
    """Digest of the source files that stages are built by, so that none outlives its code."""
    base = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    parts = (os.path.join(base, p) for p in ("functions", "operators", "plans", "sources", "streaming"))
    for folder, _, files in sorted(f for part in parts for f in os.walk(part)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode())
                    digest.update(fh.read())
    return digest.hexdigest()


class StageStore:
    """Stages of one input folder under a root folder.

    ``get(name, build)`` returns the saved stage if it is complete; otherwise
    it calls ``build()``, writes the result and returns it read back.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.built: list[str] = []
        self.reused: list[str] = []

    @classmethod
    def for_inputs(cls, spark: SparkSession, source_dir: str, fresh: bool = False) -> "StageStore":
        """Store keyed by the input files and the library code, below the work folder.

        A stage is reused only while the input folder holds the same files
        (names, sizes, modification times) and the library is the same code,
        so a changed table or a new release rebuilds it.  ``fresh=True``
        takes a new, empty store for this run.
        """
        ident = f"{os.path.abspath(source_dir)}|{__version__}|{_input_fingerprint(spark, source_dir)}|{_code_fingerprint()}"
        key = hashlib.sha1(ident.encode()).hexdigest()[:16]
        if fresh:
            key = f"{key}-{uuid.uuid4().hex[:8]}"
        return cls(spark, os.path.join(stage_dir(spark), "stages", key))

    @classmethod
    def for_code(cls, spark: SparkSession) -> "StageStore":
        """Store keyed by the library code alone, for stages whose names tell what they were made from."""
        return cls(spark, os.path.join(stage_dir(spark), "stages", _code_fingerprint()[:16]))

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def has(self, name: str) -> bool:
        return _exists(self.spark, self.path(name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self.has(name):
            self.reused.append(name)
            return self.spark.read.parquet(self.path(name))
        self.built.append(name)
        return self.save(name, build())
