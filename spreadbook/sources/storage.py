"""The folder that all executors share, for checkpoints and for tables that jobs write."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that spark.checkpoint.dir names; Spark's checkpoints are kept there too.

    Without that setting a session on one machine gets a new temporary folder. On a cluster it is an error, since
    executors don't see each other's local folders.
    """
    context = spark.sparkContext
    named = context.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not named and context.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the cluster shares")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="spreadbook-"))
    return (named or context.getCheckpointDir()).rstrip("/")
