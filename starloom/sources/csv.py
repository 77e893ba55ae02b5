"""Delivered comma-separated extracts.

The source systems write unquoted CSV with a header line, CRLF line ends and
an empty field for NULL.  Fields bind by position to the declared schema, the
header is skipped (its names may differ in case), padding is kept, and a line
with the wrong number of fields fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_source_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one delivered extract (a file or a folder of files) into ``schema``."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", ",")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        # Otherwise a line is only parsed as far as the selected columns need.
        .option("columnPruning", False)
        .csv(path)
    )
