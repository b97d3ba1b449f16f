"""Fixity audit of WARC archives: two replicas compared as hash trees.

Every record is hashed, and the hashes of each range of offsets, in order, make the
hash of that range; sixteen ranges make the next larger one, up to the
root of a file.  Equal roots settle a whole file.  Only where they differ does
the comparison go down, range by range, to the records that are damaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import written

#: Bytes of a file that one leaf range covers, and ranges in the next larger one.
RANGE_BYTES = 64 * 1024
FAN_OUT = 16
#: Records in one archive file, on average.
FILE_RECORDS = 500


def archive_records(pages: DataFrame) -> DataFrame:
    """(file, offset, record) of ``pages(page_id, url, html)`` as WARC 1.0 resource records, laid end to end in files.

    Pages are dealt to files by hash.  A missing URL or page is written as an empty one.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    files = max(1, pages.count() // FILE_RECORDS)
    key = F.xxhash64("page_id", "url", "html")
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), text("url"), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(text("html")).cast("string"), F.lit("\r\n\r\n"), text("html"), F.lit("\r\n\r\n")).cast("binary")
    rows = pages.select(F.format_string("pages-%06d.warc", F.pmod(key, F.lit(files))).alias("file"), "page_id", key.alias("key"),
                        record.alias("record"))
    before = Window.partitionBy("file").orderBy("page_id", "key").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "record")


def record_digests(records: DataFrame) -> DataFrame:
    """(file, offset, length, digest) of ``records(file, offset, record)``; a missing record is hashed as an empty one."""
    record = F.coalesce("record", F.lit(b""))
    return records.select("file", F.col("offset").cast("long").alias("offset"), F.octet_length(record).cast("long").alias("length"),
                          F.sha2(record, 256).alias("digest"))


def _ranges(digests: DataFrame, levels: int) -> list[DataFrame]:
    """(file, node, hash) of each level of the trees, leaf ranges first."""
    joined = lambda *parts: F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct(*parts)))), 256).alias("hash")
    tree = [digests.groupBy("file", F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(joined("offset", "length", "digest"))]
    for _ in range(levels):
        tree.append(tree[-1].groupBy("file", F.floor(F.col("node") / FAN_OUT).alias("node")).agg(joined("node", "hash")))
    return tree


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """(file, offset, first_length, second_length, damage) where two replicas ``(file, offset, record)`` differ.

    damage is ``changed``, ``missing`` (only the first has a record there) or ``extra``.
    Files that only one replica has differ in every record.  Repeated rows count as records of their own,
    and rows without a file or an offset are no records.
    """
    sides = [written(record_digests(side).filter("file is not null and offset is not null"), "digests") for side in (first, second)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides) // RANGE_BYTES
    levels = 0
    while last:
        last, levels = last // FAN_OUT, levels + 1
    trees = [_ranges(side, levels) for side in sides]
    suspects = None
    for level in range(levels, -1, -1):
        ours, theirs = trees[0][level], trees[1][level].withColumnRenamed("hash", "other")
        if suspects is not None:
            parent = suspects.select("file", F.col("node").alias("parent"))
            ours, theirs = (side.withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(parent, ["file", "parent"], "left_semi")
                            .drop("parent") for side in (ours, theirs))
        suspects = written(ours.join(theirs, ["file", "node"], "full").filter("not (hash <=> other)").select("file", "node"), "suspects")
    found = []
    for side, name in zip(sides, ("first", "second")):
        inside = side.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(suspects, ["file", "node"], "left_semi")
        found.append(inside.groupBy("file", "offset").agg(
            F.array_sort(F.collect_list("digest")).alias(f"{name}_digests"), F.sum("length").alias(f"{name}_length")))
    damage = (F.when(F.col("second_length").isNull(), "missing").when(F.col("first_length").isNull(), "extra").otherwise("changed"))
    return (found[0].join(found[1], ["file", "offset"], "full").filter("not (first_digests <=> second_digests)")
            .select("file", "offset", "first_length", "second_length", damage.alias("damage")))
