"""Leaked secrets in texts: candidates by pattern, false positives removed by a random forest.

Everything runs in DataFrame functions and Spark's own machine learning.
A candidate is a long unbroken run of letters, digits and a few signs, or whatever
value of ``LEAST`` characters or more follows an assignment or a credential word.  The forest
judges it by its length, how often its characters change kind, how much of it
common words cover, the place that the text came from, and the words before and after it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import written

RUN = r"[A-Za-z0-9+/_\-]{16,}"
#: Characters of the shortest value.
LEAST = 4
#: What values follow, and their characters; the // after the scheme of a URL is no value.
LEADS = r"""(?:[=:]|\b(?i:password|passwd|passphrase|passcode|pwd|secret|token|key|credentials?|pin)\s)\s{0,3}["'`]?"""
VALUE = r"""[^\s"'`<>]"""
#: The places where a run or a value begins.
BEGINS = rf"""(?<![A-Za-z0-9+/_\-])(?={RUN})|(?<=[=:\s"'`])(?=(?!//|[=:]){VALUE}{{{LEAST}}})(?<={LEADS})"""
#: What ends a value before white space or a quote does: the next assignment of a list, and punctuation.
VALUE_ENDS = r"[,;&][\w.\-]+[=:].*$|[.,;:)\]}]+$"
#: What stands before the password of a URL.
URL_USER = r"://[^\s/:@]*:$"
#: Pieces that a value and the word after it are looked for in; if they go on after these, all that follow are taken.
VALUE_PIECES = 8
WHOLE = r"\s\S+\s"
#: The last word of a text, if it is short and stands apart; and the characters that it is looked for in.
LAST_WORD = r"(?<!\S)([^\s=:]{1,15}?)[\s=:\"']+$"
NEARBY = 40
#: The word after the stretch without white space that a candidate begins, if it is short.
NEXT_WORD = r"""^\S++\s++([^\s=:"']{1,15})(?![^\s=:"'])"""
#: Common words that count as covered, and labelled findings that the forest learns from, at most.
DICTIONARY = 300
MOST_FINDINGS = 50_000


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, path, at, candidate, before, after) of every candidate in ``docs(doc_id, text, source)``.

    ``at`` numbers the candidates of a text in order; ``before`` and ``after`` are the words beside it, lower case, or
    empty texts.  NULL and empty texts have none.
    """
    # Every piece but the first begins with a candidate, and the end of the piece before it is what precedes it.
    pieces = F.split(F.concat(F.lit(" "), "text"), BEGINS, -1)
    near = lambda cut, i: F.array_join(F.slice(cut, i + 2, VALUE_PIECES), "")
    rest = lambda cut, i: F.when((F.size(cut) <= i + 1 + VALUE_PIECES) | near(cut, i).rlike(WHOLE), near(cut, i)).otherwise(
        F.array_join(F.slice(cut, i + 2, F.size(cut)), ""))
    runs = lambda cut: F.transform(F.slice(cut, 2, F.size(cut)), lambda piece, i: F.struct(
        F.regexp_extract(piece, "^" + RUN, 0).alias("run"), F.right(F.get(cut, i), F.lit(NEARBY)).alias("nearby"),
        F.regexp_extract(rest(cut, i), f"^{VALUE}+", 0).alias("value"), F.regexp_extract(rest(cut, i), NEXT_WORD, 1).alias("next")))
    found = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("path"), pieces.alias("pieces")).filter(F.size("pieces") > 1)
             .select("doc_id", "path", F.posexplode(runs(F.col("pieces"))).alias("at", "found")).select("doc_id", "path", "at", "found.*"))
    in_url = F.col("nearby").rlike(URL_USER) & F.col("value").rlike("^[^/]+@")
    value = F.when(in_url, F.regexp_extract("value", "^([^/]+)@", 1)).when(
        F.col("nearby").rlike(LEADS + "$"), F.regexp_replace("value", VALUE_ENDS, "")).otherwise("")
    longer = F.when(F.length(value) > F.length("run"), value).otherwise(F.col("run"))
    return found.select("doc_id", "path", "at", longer.alias("candidate"), F.lower(F.regexp_extract("nearby", LAST_WORD, 1)).alias("before"),
                        F.lower("next").alias("after")).filter("candidate <> ''")


def common_words(docs: DataFrame) -> list[str]:
    """The most frequent plain words of all texts."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).filter(F.col("word").rlike("^[a-z]{3,8}$"))
    return [r[0] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY).collect()]


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """Candidates with what the forest judges them by."""
    run = F.col("candidate")
    size = F.length(run)
    uncovered = F.regexp_replace(F.lower(run), "|".join(sorted(words, key=len, reverse=True)) or "(?!)", "")
    kinds = [F.regexp_count(run, F.lit(p)).cast("double") for p in ("[0-9]+", "[A-Z]+", "[a-z]+", "[^0-9A-Za-z]+")]
    return found.select(
        "*", size.cast("double").alias("size"), sum(kinds[1:], kinds[0]).alias("changes"),
        (F.regexp_count(run, F.lit("[0-9]")) / size).alias("digits"), (F.regexp_count(run, F.lit("[A-Z]")) / size).alias("capitals"),
        (1 - F.length(uncovered) / size).alias("covered"),
        (F.size(F.array_distinct(F.split(run, ""))) / size).alias("variety"))


def learn_secrets(features: DataFrame, findings: DataFrame, most: int = MOST_FINDINGS) -> PipelineModel:
    """A forest from ``findings(doc_id, at, secret)``: reviewed candidates, secret 1 or 0; at most about ``most`` of them."""
    known = features.join(findings.filter("secret is not null").dropDuplicates(["doc_id", "at"]).select("doc_id", "at", F.col("secret").cast("double").alias("label")),
                          ["doc_id", "at"])
    known = written(known, "findings")
    count = known.count()
    if count > most:
        known = known.filter(F.pmod(F.xxhash64("doc_id", "at"), F.lit(1_000_000)) < int(1_000_000 * most / count))
    words = FeatureHasher(inputCols=["path", "before", "after"], outputCol="words", numFeatures=128)
    numbers = VectorAssembler(inputCols=["size", "changes", "digits", "capitals", "covered", "variety", "words"], outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=7, seed=7)
    return Pipeline(stages=[words, numbers, forest]).fit(known)


def secret_scan(docs: DataFrame, findings: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """(doc_id, at, candidate, before, score) of every candidate in ``docs``, judged by what ``findings`` teach.

    ``found`` are the :func:`candidates` of ``docs`` if they have been written before.  Rows that share a doc_id share findings.
    score is the forest's share for a secret, from 0 to 1; those under one half are false positives.
    """
    found = found or written(candidates(docs), "candidates")
    features = written(with_features(found, common_words(docs)), "features")
    model = learn_secrets(features, findings)
    return model.transform(features).select(
        "doc_id", "at", "candidate", "before", F.get(vector_to_array("probability"), F.lit(1)).alias("score"))
