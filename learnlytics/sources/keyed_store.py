"""Tables with keys that syncs change row by row, kept as Parquet files.

A run writes nothing but the rows it inserts, updates or removes, each with the
values it had before.  Readers lay these changes over the table's base files, and from
time to time :meth:`KeyedStore.commit` folds them in.  Base files lie in buckets by a hash of the key,
and only the buckets that changes touch are written again.

A manifest names the files that make up the store after each run.  It is written last,
so a run that fails leaves the store as it was.  It also has the number of the last batch
that a stream applied, so a batch that comes again is known to be done.  Files are never changed or deleted; those
that the newest manifest doesn't name can be cleared away by other means.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..operators.merge import find_changes
from ..session import new_work_dir
from .tables import write_new_table

BUCKETS = 32
#: Runs whose changes readers lay over the base files before these are written again.
MOST_PENDING = 8
#: Runs whose changes the manifest still names after that, for the change feed and for undoing.
HISTORY = 1000


@dataclass(frozen=True)
class Files:
    """A folder of base files and the buckets that count in it, or the changes of a run."""

    name: str
    kind: str
    run: int
    folder: str
    buckets: tuple[int, ...]


class KeyedStore:
    """Tables below ``root``, given as name: (schema, key columns).

    Rows lie in buckets by their whole key, or by the columns that ``bucket_by`` names for their table.
    ``buckets`` is fixed by the first run and should leave each bucket of the largest
    table some hundred megabytes.  One writer at a time.
    """

    MANIFEST = "version long, name string, kind string, run long, folder string, buckets array<int>"

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, tuple[StructType, list[str]]], buckets: int = BUCKETS,
                 most_pending: int = MOST_PENDING, bucket_by: dict[str, list[str]] | None = None):
        self.bucket_by = bucket_by or {}
        self.spark, self.root, self.tables = spark, root.rstrip("/"), tables
        self.buckets, self.most_pending = buckets, most_pending
        self.version = self.batch = -1
        self.files: list[Files] = []
        if newest := self._newest_manifest():
            for row in spark.read.schema(self.MANIFEST).parquet(newest).collect():
                self.version = row.version
                if row.kind == "store":
                    self.buckets, self.batch = row.buckets[0], row.run
                else:
                    self.files.append(Files(row["name"], row.kind, row.run, row.folder, tuple(row.buckets)))

    def _newest_manifest(self) -> str | None:
        """The newest manifest file; their names are only listed, not read."""
        listing = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
        try:
            return listing.load(f"{self.root}/manifest").agg(F.max("path")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _new_folder(self, name: str, kind: str) -> str:
        return f"{self.root}/{name}/{kind}-{uuid.uuid4().hex}"

    def _bucket(self, name: str) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by.get(name, self.tables[name][1])), F.lit(self.buckets)).cast("int")

    def _change_schema(self, name: str) -> StructType:
        schema = self.tables[name][0]
        return StructType([*schema.fields, StructField("old", schema), StructField("action", StringType()), StructField("run", LongType()),
                           StructField("bucket", IntegerType())])

    def _of(self, name: str, *kinds: str) -> list[Files]:
        return [f for f in self.files if f.name == name and f.kind in kinds]

    # --- reading ---------------------------------------------------------------------

    def changes(self, name: str, kinds: tuple[str, ...] = ("pending", "folded"), run: int | None = None) -> DataFrame:
        """Changed rows with their ``old`` values, ``action`` (inserted, updated, removed) and ``run``; one run's if given."""
        folders = [f.folder for f in self._of(name, *kinds) if run is None or f.run == run]
        schema = self._change_schema(name)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def buckets_of(self, name: str, rows: DataFrame) -> list[int]:
        """The buckets of the table that ``rows``, with its key columns, fall into; at most one number per bucket."""
        return [r.bucket for r in rows.select(self._bucket(name).alias("bucket")).distinct().collect()]

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """The table with all changes so far, those of the open run included; only some ``buckets`` of it if given."""
        schema, keys = self.tables[name]
        wanted = lambda frame: frame if buckets is None else frame.filter(F.col("bucket").isin(buckets))
        rows = self.spark.createDataFrame([], schema)
        for i, base in enumerate(self._of(name, "base")):
            part = self.spark.read.schema(StructType([*schema.fields, StructField("bucket", IntegerType())])).parquet(base.folder)
            part = wanted(part.filter(F.col("bucket").isin(list(base.buckets)))).select(*schema.fieldNames())
            rows = rows.unionByName(part) if i else part
        pending = self._of(name, "pending")
        if not pending:
            return rows
        newest = wanted(self.changes(name, ("pending",)))
        if len(pending) > 1:
            newest = newest.groupBy(*keys).agg(F.max_by(F.struct(*newest.columns), "run").alias("row")).select("row.*")
        return rows.join(newest.select(*keys), keys, "left_anti").select(*schema.fieldNames()).unionByName(
            newest.filter("action <> 'removed'").select(*schema.fieldNames()))

    # --- writing ---------------------------------------------------------------------

    def load(self, name: str, rows: DataFrame) -> None:
        """The first content of a table; :meth:`commit` it as a run of its own."""
        self._write_base(name, rows, [])

    def _write_base(self, name: str, rows: DataFrame, others: list[Files]) -> None:
        folder = self._new_folder(name, "base")
        rows.select(*self.tables[name][0].fieldNames()).withColumn("bucket", self._bucket(name)).repartition("bucket").write.partitionBy(
            "bucket").parquet(folder)
        try:
            written = self.spark.read.parquet(folder).select("bucket").distinct().collect()
        except AnalysisException:
            written = []
        if written:
            others = [*others, Files(name, "base", self.version + 1, folder, tuple(sorted(r.bucket for r in written)))]
        self.files = [f for f in self.files if not (f.name == name and f.kind == "base")] + others

    def merge(self, name: str, candidates: DataFrame, columns: list[str], newer: list[str] | None = None,
              gone: Column | None = None) -> dict[str, int]:
        """Write what ``candidates``, one row per key, change of the table; returns how many they insert, update and leave.

        ``columns`` are overwritten, others stay.  With ``newer``, only rows whose ``newer`` columns are greater than
        the stored ones count.  Rows for which ``gone`` holds are removed.
        """
        schema, keys = self.tables[name]
        flag = F.lit(False) if gone is None else F.coalesce(gone, F.lit(False))
        given = write_new_table(candidates.select(*dict.fromkeys([*keys, *columns]), flag.alias("gone")),
                                new_work_dir(self.spark, f"{name}-candidates"))
        actions = ["inserted", "updated", "unchanged", "removed"]
        touched = self.buckets_of(name, given)
        if not touched:
            return dict.fromkeys(actions, 0)
        found = find_changes(self.read(name, touched).select(*schema.fieldNames()), given, keys, columns, newer)
        counts = Observation(f"merge_{name}_{uuid.uuid4().hex}")
        found = found.observe(counts, *[F.count_if(F.col("action") == a).alias(a) for a in actions])
        self._write_changes(name, found.filter("action <> 'unchanged'"))
        return {a: int(counts.get.get(a) or 0) for a in actions}

    def _write_changes(self, name: str, rows: DataFrame) -> None:
        run, folder = self.version + 1, self._new_folder(name, "changes")
        rows.withColumn("run", F.lit(run).cast("long")).withColumn("bucket", self._bucket(name)).select(
            *self._change_schema(name).fieldNames()).write.parquet(folder)
        self.files.append(Files(name, "pending", run, folder, ()))

    def undo(self) -> None:
        """Take back the last run, as a run of its own that ends with the tables as they were before it."""
        last = self.version
        for name, (schema, _) in self.tables.items():
            if not any(f.run == last for f in self._of(name, "pending", "folded")):
                continue
            inserted = F.col("action") == "inserted"
            row = [F.when(inserted, F.col(c)).otherwise(F.col("old")[c]).alias(c) for c in schema.fieldNames()]
            action = F.when(inserted, "removed").when(F.col("action") == "removed", "inserted").otherwise("updated")
            old = F.when(F.col("action") != "removed", F.struct(*schema.fieldNames()))
            self._write_changes(name, self.changes(name, run=last).select(*row, old.alias("old"), action.alias("action")))
        self.commit()

    def fold(self, name: str) -> None:
        """Write the buckets that pending changes touch again, with the changes in them."""
        touched = self.buckets_of(name, self.changes(name, ("pending",)))
        if touched:
            kept = [replace(f, buckets=tuple(b for b in f.buckets if b not in touched)) for f in self._of(name, "base")]
            self._write_base(name, self.read(name, touched), [f for f in kept if f.buckets])
        self.files = [replace(f, kind="folded") if f.name == name and f.kind == "pending" else f for f in self.files]

    def commit(self, batch: int | None = None) -> int:
        """Make everything written since the last commit part of the store, as one run; returns its number.

        ``batch`` is the stream's batch that the run applied, if any.
        """
        for name in self.tables:
            if len(self._of(name, "pending")) > self.most_pending:
                self.fold(name)
        self.version += 1
        self.batch = self.batch if batch is None else batch
        self.files = [f for f in self.files if f.kind != "folded" or f.run > self.version - HISTORY]
        rows = [(self.version, "", "store", self.batch, "", [self.buckets])] + [
            (self.version, f.name, f.kind, f.run, f.folder, list(f.buckets)) for f in self.files]
        self.spark.createDataFrame(rows, self.MANIFEST).coalesce(1).write.parquet(f"{self.root}/manifest/{self.version:012d}-{uuid.uuid4().hex}")
        return self.version
