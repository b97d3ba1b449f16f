"""Remove lines that many documents share, in DataFrame functions alone.

Only hashes of lines move.  They are range-partitioned and sorted by line and
document, so a line's holders stand together in document order, a document's repeats of a line fold into one
row on the spot, and a line that a third of all documents hold spreads over many
tasks.  Each partition then tells of every line how many holders it has there and which is the last;
joined at the borders of the partitions, this says which lines are shared and who keeps them.
Every document with something to drop gets a bitmap of the lines it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import written

LEAST_CHARS = 40
LEAST_DOCS = 5
WHITE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_key() -> F.Column:
    """Tells documents apart also where doc_ids are missing or repeated; copies of a row share it."""
    return F.xxhash64("doc_id", "text")


def text_lines() -> F.Column:
    return F.split(F.coalesce("text", F.lit("")), "\n", -1)


def _bitmap(dropped: F.Column, n_lines: F.Column) -> F.Column:
    """A bit for each of ``n_lines`` lines, the first line highest, 0 for the sorted positions ``dropped``."""
    stretches = F.transform(dropped, lambda at, i: F.concat(F.repeat(F.lit("1"), (at - F.coalesce(F.get(dropped, i - 1), F.lit(-1)) - 1).cast("int")), F.lit("0")))
    whole = F.rpad(F.array_join(stretches, ""), (F.ceil(n_lines / 8) * 8).cast("int"), "1")
    return F.unhex(F.array_join(F.transform(F.split(whole, r"(?<=\G.{8})"), lambda bits: F.lpad(F.conv(bits, 2, 16), 2, "0")), ""))


def _bits(bitmap: str) -> F.Column:
    """The bits of a bitmap as an array of "0" and "1"."""
    return F.split(F.array_join(F.transform(F.split(F.hex(bitmap), ""), lambda digit: F.lpad(F.conv(digit, 16, 2), 4, "0")), ""), "")


def keep_bitmaps(docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(row_key, keep, n_dropped) for each of ``docs(doc_id, text)`` that loses a line.

    ``keep`` has one bit per line, the first line highest, 1 where it stays.  Lines are equal when
    they are after stripping ASCII white space and lowering A-Z.  Those of at least ``least_chars``
    characters in at least ``least_docs`` documents stay only in the largest doc_id that holds them.  Rows
    without a doc_id lose such lines to any that has one; lines that only they hold stay everywhere.
    """
    line = F.translate(F.trim(F.col("line"), F.lit(WHITE)), _UPPER, _LOWER)
    long_lines = (docs.select("doc_id", row_key().alias("row_key"), text_lines().alias("lines"))
                  .select("doc_id", "row_key", F.size("lines").alias("n"), F.posexplode("lines").alias("at", "line"))
                  .filter(F.length("line") >= least_chars).withColumn("line", F.trim(F.col("line"), F.lit(WHITE)))
                  .filter(F.length("line") >= least_chars)
                  .select("doc_id", "row_key", "n", "at", F.xxhash64(line).alias("line")))
    # The range partitions hold each document's repeats of a line together, so this grouping needs no other exchange.
    ranged = written(long_lines, "long-lines").repartitionByRange("line", "doc_id", "row_key").sortWithinPartitions("line", "doc_id", "row_key")
    holders = written(ranged.groupBy("line", "doc_id", "row_key").agg(F.collect_set("at").alias("at"), F.first("n").alias("n"))
                      .withColumn("part", F.spark_partition_id()), "holders")
    # One row for each line and partition, which goes back to its own partition's holders alone.
    runs = written(holders.groupBy("line", "part").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last")), "line-runs")
    shared = (runs.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last").alias("keeper"))
              .filter((F.col("n_docs") >= least_docs) & F.col("keeper").isNotNull()))
    dropped = (holders.join(runs.select("line", "part").join(shared, "line"), ["line", "part"]).filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy("row_key").agg(F.sort_array(F.flatten(F.collect_list("at"))).alias("drop"), F.first("n").alias("n")))
    return dropped.select("row_key", _bitmap(F.col("drop"), F.col("n")).alias("keep"), F.size("drop").alias("n_dropped"))


def without_shared_lines(docs: DataFrame, **limits) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept) for every row of ``docs(doc_id, text)``; NULL and empty texts are one empty line."""
    joined = docs.select("doc_id", "text", row_key().alias("row_key")).join(keep_bitmaps(docs, **limits), "row_key", "left")
    kept = F.array_join(F.zip_with(text_lines(), _bits("keep"), lambda line, bit: F.when(bit == "1", line)), "\n")
    return joined.select("doc_id", F.size(text_lines()).cast("long").alias("n_lines"),
                         F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                         F.when(F.col("keep").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("kept"))


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it has and loses, and a digest of the text that stays."""
    found = without_shared_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
