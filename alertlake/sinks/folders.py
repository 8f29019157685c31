"""Output folders for jobs that write before they report.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``: it
is shared by every executor, so a lost executor's work can be recomputed and
read back by any other.  Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (or the context's setting)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/alertlake/{job}/{uuid.uuid4().hex}"
