"""Streaming jobs over export files as they arrive.

Each job reads a folder of export files as a file stream with a declared
schema and keeps stored tables current from a ``foreachBatch`` handler.
Progress lives in the query's checkpoint; the tables live in a
:class:`~learnlytics.sources.keyed_store.KeyedStore` (or, for enrolment, an
append-only table), to which a batch writes only the rows it changes.  A stop and
restart from the checkpoint neither repeats nor skips a batch, and a batch that
comes again is known to be done.  ``trigger(availableNow=True)`` processes what has arrived in
batches of about ``BATCH_BYTES`` (or of ``files_per_batch`` files) and stops; a scheduler starts
the job again when new files land.  Every batch has fixed costs, so their number follows
the size of the exports and not how many files these come in.

* :func:`keep_course_names` - course names; each name is stored with the
  time of the visit that won it, so a late file never undoes a rename.
* :func:`keep_enrollment` - appends only (class, user) pairs not yet written.
* :func:`keep_learner_features` - a streaming aggregation (state store) of
  per-(learner, activity) totals; each batch updates the stored totals of
  the changed keys and the features of the learners they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .. import schemas
from ..operators.clean import clean_visits
from ..operators.features import (
    ACTIVITY_TOTALS,
    FEATURE_COLUMNS,
    activity_totals,
    features_from_totals,
    with_video_lengths,
)
from ..operators.names import extract_enrollment, latest_course_names
from ..schemas import LEARNER
from ..sources.keyed_store import BUCKETS, KeyedStore
from .state import append_new


def with_column(schema: StructType, name: str, dtype=LongType()) -> StructType:
    return StructType(schema.fields + [StructField(name, dtype, True)])


#: Size of the files that a batch takes together.
BATCH_BYTES = 1_000_000_000
COURSE_STATE = with_column(schemas.COURSES, "name_ms")
ACTIVITY_TOTALS_SCHEMA = StructType(
    [StructField(c, LongType(), True) for c in [*LEARNER, "activity_id", *ACTIVITY_TOTALS]])


def file_stream(spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Files arriving in ``folder`` as a stream, oldest first, about ``BATCH_BYTES`` or ``files_per_batch`` files per batch."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).format(fmt).option(*limit).load(folder)


def run_available(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process every file that has arrived, batch by batch, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def course_store(spark: SparkSession, root: str, buckets: int = BUCKETS) -> KeyedStore:
    """The store of :func:`keep_course_names` at ``root``."""
    return KeyedStore(spark, root, {"courses": (COURSE_STATE, ["course_id"])}, buckets)


def keep_course_names(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                      files_per_batch: int | None = None) -> KeyedStore:
    """Keep the courses table current as visit-log files arrive."""
    store = course_store(spark, store_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.batch:
            store.merge("courses", latest_course_names(batch, with_order=True), ["course_name", "name_ms"], ["name_ms", "course_name"])
            store.commit(batch_id)

    run_available(file_stream(spark, landing, schemas.ACCESS_LOG, files_per_batch=files_per_batch),
                  apply, checkpoint)
    return store


def course_names(store: KeyedStore) -> DataFrame:
    """The courses table as the stream last committed it."""
    return store.read("courses").select(*schemas.COURSES.fieldNames())


def keep_enrollment(spark: SparkSession, landing: str, table: str, checkpoint: str,
                    files_per_batch: int | None = None) -> None:
    """Append new (class, user) pairs of arriving log files to the enrolment table at ``table``.

    A replayed batch finds its pairs already written and appends nothing.
    """


    def apply(batch: DataFrame, batch_id: int) -> None:
        append_new(spark, table, extract_enrollment(batch), ["class_id", "user_id"], schemas.ENROLLMENT)

    run_available(file_stream(spark, landing, schemas.ACCESS_LOG, files_per_batch=files_per_batch),
                  apply, checkpoint)


def keep_learner_features(spark: SparkSession, landing: str, video_lengths: DataFrame, store_root: str,
                          checkpoint: str, files_per_batch: int | None = None, buckets: int = BUCKETS) -> KeyedStore:
    """Keep every learner's features current as visit-log files arrive.

    ``video_lengths`` is read whole when the job starts.  The per-(learner,
    activity) totals are a streaming aggregation in update mode: Spark's
    state store holds the running totals and each batch emits only the keys
    it changed.  A learner's totals lie in one bucket, so a batch reads the
    buckets of its learners and writes these learners' rows alone.
    """
    features = StructType([StructField(c, LongType(), True) for c in [*LEARNER, *FEATURE_COLUMNS]])
    store = KeyedStore(spark, store_root, {"activity_totals": (ACTIVITY_TOTALS_SCHEMA, [*LEARNER, "activity_id"]), "features": (features, LEARNER)},
                       buckets, bucket_by={"activity_totals": LEARNER})
    # Joined without a hint: the planner broadcasts the lookup only while its
    # size estimate stays under the broadcast threshold.
    lengths = video_lengths.select("source_row", "activity_id", "length_s")
    visits = clean_visits(file_stream(spark, landing, schemas.ACCESS_LOG, files_per_batch=files_per_batch))
    totals = activity_totals(with_video_lengths(visits, lengths))

    def apply(changed: DataFrame, batch_id: int) -> None:
        if batch_id <= store.batch:
            return
        store.merge("activity_totals", changed, ACTIVITY_TOTALS)
        touched = store.changes("activity_totals", run=store.version + 1).select(*LEARNER).distinct()
        theirs = store.read("activity_totals", store.buckets_of("activity_totals", touched)).join(touched, LEARNER, "left_semi")
        store.merge("features", features_from_totals(theirs, population="all"), FEATURE_COLUMNS)
        store.commit(batch_id)

    run_available(totals, apply, checkpoint, output_mode="update")
    return store


def learner_features_of(store: KeyedStore, population: str = "video") -> DataFrame:
    """Stored features as last committed; ``population='video'`` keeps learners with a video visit."""
    features = store.read("features")
    return features.filter(F.col("video_views") > 0) if population == "video" else features
