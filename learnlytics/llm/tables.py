"""Written intermediate tables: later steps start from files that every executor can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_work_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` below the shared checkpoint folder and read them back.

    The rows are computed once, and an executor lost later costs a re-read
    of these files instead of everything before them.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
