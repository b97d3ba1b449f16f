"""Append-only tables of a streaming query: rows that are not there yet are added in place."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_or_empty(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """The table at ``location``, or an empty one before its first write."""
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new(spark: SparkSession, location: str, rows: DataFrame, keys: list[str],
               schema: StructType) -> DataFrame:
    """Append the distinct ``keys`` of ``rows`` that the table at ``location`` lacks; return the table.

    Safe to repeat: rows already written are never appended again.
    """
    stored = read_or_empty(spark, location, schema)
    rows.select(*keys).distinct().join(stored, keys, "left_anti").write.mode("append").parquet(location)
    return read_or_empty(spark, location, schema)
