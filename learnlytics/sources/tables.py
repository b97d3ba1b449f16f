"""Reading and writing whole tables.

Tables are Parquet folders (or single files) read with their declared schema,
so column pruning and filter pushdown reach the scan.  A database table can be
read in parallel slices over JDBC.  Writes never replace a path that is being
read: a sync writes every new table to a fresh folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import schemas
from ..functions.time import EPOCH_NTZ


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, schema: StructType | None = None,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a full table.

    ``fmt='parquet'`` (default) reads a file or folder with the declared
    schema.  ``fmt='jdbc'`` reads a database table; pass ``url``, ``dbtable``
    (or ``query``) and, for a parallel read, ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` in ``options``.
    """
    reader = spark.read.options(**(options or {}))
    if fmt == "jdbc":
        frame = reader.format("jdbc").load()
        return frame.select(*schema.fieldNames()) if schema is not None else frame
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(location)


class TableFolder:
    """A folder holding one ``<name>.parquet`` per table, read by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.root, name), schemas.TABLES.get(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)


def append_rows(rows: DataFrame, location: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Insert rows into a table: Parquet append, or a JDBC append."""
    writer = rows.write.mode("append").options(**(options or {}))
    if fmt == "jdbc":
        writer.format("jdbc").save()
    else:
        writer.format(fmt).save(location)


def write_log_by_date(log: DataFrame, location: str) -> None:
    """Write a visit log partitioned by ``visit_date``, the UTC date of ``enter_ms``.

    Date filters on the log (such as the export window) then prune whole
    date folders instead of scanning every file.
    """
    visit_date = F.to_date(F.timestamp_add("MILLISECOND", F.col("enter_ms"), F.expr(EPOCH_NTZ)))
    log.withColumn("visit_date", visit_date).write.mode("errorifexists").partitionBy("visit_date").parquet(location)


def write_new_table(rows: DataFrame, location: str, schema: StructType | None = None, **options: str) -> DataFrame:
    """Write rows to a location that must not exist yet and read them back.

    Reading back cuts the lineage: later steps start from the written files,
    so a lost executor re-reads them instead of recomputing the sync.
    ``options`` are those of Spark's Parquet writer.
    """
    if schema is not None:
        rows = rows.select(*schema.fieldNames())
    rows.write.mode("errorifexists").options(**options).parquet(location)
    return read_table(rows.sparkSession, location, schema if schema is not None else rows.schema)
