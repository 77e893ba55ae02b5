"""Intermediate results as compressed tables in the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from starloom.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written to a new folder and read again.

    Cuts off the lineage as ``checkpoint()`` does, so nothing is worked out
    again when an executor is lost, but takes a fraction of its disk space.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stored-{spark.sparkContext.applicationId}-{os.urandom(6).hex()}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
