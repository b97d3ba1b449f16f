"""Document fingerprints by winnowing, in DataFrame functions alone.

A text is read as pieces of up to eight characters that never cross white space: short
words are one piece each, and longer unbroken text, such as Chinese or Thai, gives
one at every character that seven more follow, so its pieces don't depend on where it begins.
Every ``GRAM`` pieces in a row are hashed, and of every ``WINDOW`` hashes in a row the
smallest is kept, the rightmost of equal ones, with its position.  Two texts that share
``GRAM + WINDOW - 1`` pieces in a row are thus sure to share a hash, and
their places in both texts are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import written

GRAM = 3
WINDOW = 6
PIECE = r"(?=(\S{8}|(?<!\S)\S{1,7}(?!\S)))"
#: A kept hash has 36 bits; the 27 below count down with the position, so the smallest is the rightmost.
_PLACES = 2**27 - 1
#: Documents in one slice of the doc_id order, on average.
SLICE_ROWS = 2_000


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body's own functions use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fingerprint(text: Column) -> Column:
    """Kept hashes with their positions, packed into longs, in text order; a text without words has none."""
    pieces = F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(1)), lambda p: F.xxhash64(p))
    packed = lambda codes: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(codes) - GRAM, F.lit(0))),
        lambda i: F.shiftleft(F.xxhash64(*[F.get(codes, i + k) for k in range(GRAM)]).bitwiseAND(F.lit(2**36 - 1)), 27)
        .bitwiseOR(F.lit(_PLACES) - i))
    kept = lambda grams: F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(grams) - WINDOW + 1, F.lit(1))), lambda i: F.array_min(F.slice(grams, i, WINDOW))))
    found = _let(pieces, lambda codes: F.when(F.size(codes) > 0, _let(packed(codes), kept)))
    return F.coalesce(found, F.array().cast("array<long>"))


def hashes(packed: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(packed, lambda x: F.shiftright(x, 27)))


def positions(packed: Column) -> Column:
    """The first piece of each kept hash, counted from 0."""
    return F.transform(packed, lambda x: F.lit(_PLACES) - x.bitwiseAND(F.lit(_PLACES)))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard index of two sets of hashes; two empty ones are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def _slices(docs: DataFrame) -> Column:
    """A number that grows with the doc_id and splits the documents about evenly."""
    probes = [i / 256 for i in range(1, 256)]
    rows, cuts = docs.agg(F.count("*"), F.percentile_approx("doc_id", probes, 10_000)).first()
    cuts = sorted(set(cuts or []))
    finer = max(1, rows // (256 * SLICE_ROWS))
    if not cuts:
        return F.lit(0).cast("long")
    bounds = F.array(*[F.lit(c).cast("long") for c in cuts])
    at = F.size(F.filter(bounds, lambda c: c <= F.col("doc_id")))
    low, high = F.get(bounds, at - 1), F.get(bounds, at)
    inside = F.floor((F.col("doc_id") - low) / (high - low) * finer)
    return F.when(F.col("doc_id").isNull(), -1).otherwise(at * finer + F.coalesce(inside, F.lit(0))).cast("long")


def with_next_document(docs: DataFrame) -> DataFrame:
    """(doc_id, text, hashes, next) of ``docs``: ``next`` is the text and hashes of the document after it in doc_id order.

    After the last comes the first.  Rows with equal doc_ids follow each other by a hash of their
    text; those without a doc_id come first.  Other columns are left out.
    """
    sliced = docs.select("doc_id", "text").withColumn("slice", _slices(docs))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    place = F.struct(F.col("doc_id").isNotNull(), F.col("doc_id"), F.xxhash64("text"))
    firsts = written(sliced.groupBy("slice").agg(F.min_by(F.struct("text"), place).alias("first")), "firsts")
    # Only the numbers of the slices, one for every SLICE_ROWS documents, are put in order in one place.
    every = Window.orderBy("slice")
    follows = firsts.select("slice").select("slice", F.coalesce(F.lead("slice").over(every), F.first("slice").over(every)).alias("after"))
    ring = follows.join(firsts.select(F.col("slice").alias("after"), F.col("first.text").alias("text")), "after").select(
        "slice", F.struct("text", hashes(fingerprint(F.col("text"))).alias("hashes")).alias("border"))
    within = Window.partitionBy("slice").orderBy(*order)
    led = (sliced.withColumn("hashes", hashes(fingerprint(F.col("text"))))
           .withColumn("next", F.lead(F.struct("text", "hashes")).over(within)))
    return led.join(ring, "slice").withColumn("next", F.coalesce("next", "border")).drop("slice", "border")


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document's fingerprint outlives an edit of its last quarter, and is in the next document's."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.char_length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring(F.col("next.text"), F.lit(1), cut))
    both = with_next_document(docs).withColumn("edited", edited).withColumn("edited_hashes", hashes(fingerprint(F.col("edited"))))
    written_out = lambda found: F.array_join(F.transform(found, lambda x: F.hex(x)), " ")
    return both.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        written_out(F.col("hashes")).alias("fingerprint"), written_out(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next.hashes")).alias("near_next"))
