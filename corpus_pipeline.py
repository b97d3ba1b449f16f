"""From raw documents to token files for training, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the one before it
kept; ``data_dir`` holds the tables that stages consult beside the documents.
All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.decontaminate import benchmark_passages, is_contaminated
from learnlytics.llm.lines import row_key
from learnlytics.llm.mixing import mixed_documents
from learnlytics.llm.similar import similar_documents
from learnlytics.llm.tables import written
from learnlytics.llm.token_files import tokenized
from learnlytics.llm.toxicity import learn_toxicity, toxicity_scores


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents under a key that is there and tells them apart whatever their doc_ids are; copies of a row share it."""
    return docs.select(row_key().alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but those whose keys ``rejected(doc_id)`` lists."""
    return docs.join(rejected.select(F.col("doc_id").alias("_rejected")), row_key() == F.col("_rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the labelled ones do not show to be toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = learn_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return _without(docs, toxicity_scores(_keyed(docs), model).filter("score >= 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, 80 % alike), and all that are like no other.

    Of equal rows one stays; documents without words are nobody's copies and all stay.
    """
    grouped = similar_documents(_keyed(docs), 0.8, 5)
    extra = written(grouped.filter("doc_id <> component_id"), "near-copies")
    repeated = written(grouped.filter("n_shingles > 0").groupBy("doc_id").count().filter("count > 1"), "repeated")
    kept = _without(docs, extra)
    single = _without(kept, repeated)
    again = kept.join(repeated.select(F.col("doc_id").alias("_again")), row_key() == F.col("_again"), "left_semi")
    return single.unionByName(again.dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    found = benchmark_passages(_keyed(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _without(docs, found.filter(is_contaminated()))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of all documents, and where each document lies in them."""
    return tokenized(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
