"""Mix sources to target weights by weighted fair queueing, in DataFrame functions alone.

Each source queues its documents in a shuffled order, up to ``EPOCHS`` times
over.  A document's virtual finish time is the number of words that its source
has sent by then, divided by the source's target, so sources with larger
targets advance faster.  Documents of all sources leave in the order of their finish
times until the budget, the words of the whole corpus, is used up.

Running sums never need one task per source: the shuffled order is a hash, its
range is cut into equal slices, and the sums of whole slices are added to those
within a slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import written

#: Times that a document can be repeated at most.
EPOCHS = 3
#: Sources whose plan all tasks can hold; a plan of more is joined by shuffling.
HELD_SOURCES = 100_000
#: Documents in one slice of the shuffled order, on average.
SLICE_ROWS = 20_000
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text) -> F.Column:
    """Number of words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def shuffled_place() -> F.Column:
    """A document's place in the shuffled order, from 0 to 2^31 - 1; equal doc_ids share a place."""
    return F.pmod(F.xxhash64(F.lit("order"), "doc_id"), F.lit(2**31))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source should give, from ``sizes(source, source_size, ...)``.

    Sources in the order of their code points, NULL last, weigh 1, 2, 3, 1, and so on, and
    share the size of the whole.  None gives more than ``EPOCHS`` times its size;
    what is over goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "utf-8"))
    weighed = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
    # Sources reach their limit in the order of limit / weight.  If the first k are full, the others
    # share the rest.  Where the next source then stays within its limit, k is enough, and a larger k
    # would leave the others less.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - EPOCHS * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    leveled = weighed.withColumn("level", level)
    fits = F.max(F.when(F.col("level") * F.col("weight") <= EPOCHS * F.col("source_size"), F.col("level"))).over(everything)
    target = F.least(EPOCHS * F.col("source_size"), F.coalesce(fits, F.lit(0.0)) * F.col("weight")).cast("double")
    return leveled.withColumn("target", target).drop("level", "weight")


def mixing_plan(docs: DataFrame) -> DataFrame:
    """How far the mix goes into each source of ``docs(doc_id, text, source)``.

    One row per source: source_size, target, and the cut: whole rounds over
    all its documents, and the last place that one more round takes.
    """
    places = written(docs.select("source", shuffled_place().alias("place"), word_count("text").alias("size"))
                     .groupBy("source", "place").agg(F.sum("size").alias("size")), "places")
    sizes = places.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("place").alias("n"))
    targets = source_targets(sizes)
    slices = max(64, (places.count() // SLICE_ROWS) + 1)
    cut = places.withColumn("slice", F.floor(F.col("place") / (2**31 / slices)))
    same = F.col("source").eqNullSafe(F.col("s"))

    sums = cut.groupBy("source", "slice").agg(F.sum("size").alias("in_slice"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(F.col("source").alias("s"), F.col("slice").alias("of"),
                        F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("source", "slice").orderBy("place")
    sent = (cut.withColumn("sum", F.sum("size").over(within))
            .join(bases, same & (F.col("slice") == F.col("of"))).drop("s", "of"))
    per_source = targets.select(F.col("source").alias("s"), "source_size", "target")
    queue = (sent.join(per_source, same).drop("s").filter("target > 0 and size > 0")
             .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(EPOCHS - 1))))
             .withColumn("finish", (F.col("round") * F.col("source_size") + F.col("base") + F.col("sum")) / F.col("target")))

    # All targets end at time 1, so slices of time hold about equal numbers of words.
    queue = written(queue.filter("finish <= 2").select("source", "place", "size", "round", "finish")
                    .withColumn("tick", F.floor(F.col("finish") * slices)), "queue")
    ticks = queue.groupBy("tick").agg(F.sum("size").alias("in_tick"))
    reached = ticks.select("tick", (F.sum("in_tick").over(Window.orderBy("tick")) - F.col("in_tick")).alias("before"), "in_tick")
    budget = sizes.agg(F.sum("source_size").alias("budget"))
    open_ticks = reached.join(budget, F.col("before") < F.col("budget"))
    order = Window.partitionBy("tick").orderBy("finish", "source", "place")
    taken = (queue.join(open_ticks, "tick").withColumn("ahead", F.col("before") + F.sum("size").over(order) - F.col("size"))
             .filter("ahead < budget"))
    last = taken.groupBy(F.col("source").alias("s")).agg(F.max(F.struct("round", "place")).alias("last"))
    return targets.join(last, same, "left").select(
        "source", "source_size", "target", F.coalesce("last.round", F.lit(0)).alias("rounds"),
        F.coalesce("last.place", F.lit(-1)).alias("last_place"))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with source_size, target and ``copies``, how often the mix takes each row."""
    kept = written(plan.select(F.col("source").alias("_source"), "source_size", "target", "rounds", "last_place"), "mixing-plan")
    kept = F.broadcast(kept) if kept.count() <= HELD_SOURCES else kept
    joined = docs.join(kept, docs["source"].eqNullSafe(F.col("_source")))
    return joined.withColumn("copies", F.col("rounds") + (shuffled_place() <= F.col("last_place")).cast("int")).drop(
        "_source", "rounds", "last_place")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with their own columns, each as often as the mix takes it.

    Texts without words never enter.  Rows with equal source and doc_id enter together.
    """
    columns = [F.col(c) for c in docs.columns]
    packed = docs.select(F.struct(*columns).alias("_row"), "doc_id", "text", "source")
    taken = with_copies(packed, mixing_plan(docs)).filter((F.col("copies") > 0) & (word_count("text") > 0))
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all documents takes, beside its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    return with_copies(sized, mixing_plan(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
