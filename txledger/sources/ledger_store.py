"""A ledger kept as Parquet: a base snapshot plus one folder of totals per
applied batch.

    <ledger>/base/                                  snapshot the ledger starts from
    <ledger>/deltas/stream=<id>/batch_id=<n>/       totals one batch adds, per inbox file
    <ledger>/applied/stream=<id>/batch_id=<n>/      inbox files that batch applied
    <ledger>/withdrawn/                             inbox files taken back out, with their batches
    <ledger>/snapshots/<version>/rows, /open, /folded   a compaction and the batches it folded
    <ledger>/generations                            one row for each time the ledger was created anew
    <ledger>/generation=<name>/                     base, deltas ... of the ledger created then

Addition is not idempotent, and a streaming sink may replay a batch after a
failure. Writing each batch's totals to a folder named by (stream, batch id),
with overwrite, makes a replay replace its own earlier attempt instead of
adding twice. Several streams can write side by side, each under its own id.

Totals are kept exact for each inbox file and rounded to cents when the ledger
is read, so a file may be spread over several batches of its stream.

Reading the ledger folds every delta into the base with the matching rules of
an additive upsert. Because upserts by the same delta keys commute, the sum of
all deltas applied once equals the deltas applied batch by batch.
"""

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txledger.operators.ledger import upsert_additive, upsert_summed
from txledger.operators.totals import FILE_TOTAL_COLUMNS, add_file_totals
from txledger.schemas import CENTS, LEDGER_COLUMNS, LEDGER_KEY, LEDGER_SCHEMA, TOTAL
from txledger.session import checkpointed
from txledger.sources.tables import is_missing

APPLIED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("stream_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("applied_at", T.TimestampType()),
])

DELTA_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    *(T.StructField(f.name, TOTAL if f.name == "value" else f.dataType) for f in LEDGER_SCHEMA),
    T.StructField("stream", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def _as_ledger(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("date").cast("date"), F.col("costumer").cast("string"), F.col("account").cast("string"),
        F.col("value").cast(CENTS), F.col("count").cast("bigint"), F.col("city").cast("string"),
    )


def _without_batches(deltas: DataFrame, batches: DataFrame) -> DataFrame:
    """Totals of all but the given batches (stream, batch_id). A stream's batches are
    numbered in a row, so these are a few ranges (mostly one for each stream),
    which as plain conditions on the folder names keep Spark from reading those
    folders."""
    in_a_row = F.col("batch_id") - F.row_number().over(Window.partitionBy("stream").orderBy("batch_id"))
    ranges = batches.select("stream", "batch_id").distinct().withColumn("_row", in_a_row).groupBy("stream", "_row").agg(
        F.min("batch_id").alias("first"), F.max("batch_id").alias("last"))
    for r in ranges.collect():
        deltas = deltas.filter((F.col("stream") != r["stream"]) | ~F.col("batch_id").between(r["first"], r["last"]))
    return deltas


class ParquetLedger:
    """Log-structured ledger folder; see the module docstring."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def home(self) -> str:
        """The folder of the ledger as last created."""
        try:
            created = self.spark.read.parquet(f"{self.path}/generations").agg(F.max("name")).first()[0]
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.path
        return f"{self.path}/generation={created}"

    def create(self, base: DataFrame | None = None, replace: bool = False) -> "ParquetLedger":
        """Write the base snapshot: empty, or the given rows as they are
        (nulls and repeated keys kept). Fails on an existing ledger unless
        `replace` is set; then the ledger starts anew from these rows. Nothing
        of the old one counts any more, neither its rows nor its record of
        applied batches and files, but its folders stay."""
        rows = (base if base is not None else self.spark.createDataFrame([], LEDGER_SCHEMA)).transform(_as_ledger)
        if not replace:
            rows.write.mode("errorifexists").parquet(f"{self.home()}/base")
            return self
        name = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows.write.mode("errorifexists").parquet(f"{self.path}/generation={name}/base")
        # Readers and writers move to the new ledger once this row is there.
        self.spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("append").parquet(f"{self.path}/generations")
        return self

    def write_batch(self, delta: DataFrame, stream_id: str, batch_id: int, applied: DataFrame | None = None) -> None:
        """Record one batch's totals: ledger rows, one for each key, or exact
        totals per inbox file (`file_totals`). `applied` names all inbox files
        of the batch. Replaying the same (stream, batch) replaces the earlier
        attempt's folder, which only this ledger's writers create."""
        home, batch = self.home(), f"stream={stream_id}/batch_id={batch_id}"
        if "source_file" not in delta.columns:
            delta = delta.withColumn("source_file", F.lit(None).cast("string"))
        kinds = {f.name: f.dataType for f in DELTA_SCHEMA}
        delta.select(*(F.col(c).cast(kinds[c]) for c in FILE_TOTAL_COLUMNS)).write.mode("overwrite").parquet(f"{home}/deltas/{batch}")
        if applied is not None:
            applied.write.mode("overwrite").parquet(f"{home}/applied/{batch}")

    def _read_logged(self, kind: str, schema: T.StructType) -> DataFrame:
        folder = f"{self.home()}/{kind}"
        try:
            return self.spark.read.schema(schema).option("basePath", folder).parquet(folder)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], schema)

    def deltas(self) -> DataFrame:
        return self._read_logged("deltas", DELTA_SCHEMA)

    def applied_files(self) -> DataFrame:
        schema = T.StructType(APPLIED_SCHEMA.fields + [T.StructField("stream", T.StringType())])
        return self._without_withdrawn(self._read_logged("applied", schema)).drop("stream")

    def _without_withdrawn(self, rows: DataFrame) -> DataFrame:
        """Rows of (stream, batch_id, source_file) that were not withdrawn."""
        withdrawn = self._read_whole("withdrawn", "stream string, batch_id long, source_file string")
        return rows if withdrawn is None else rows.join(withdrawn, ["stream", "batch_id", "source_file"], "left_anti").select(*rows.columns)

    def _read_whole(self, kind: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.home()}/{kind}")
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None

    def withdraw(self, files: DataFrame) -> DataFrame:
        """Take inbox files (`source_file`) back out of the ledger and of the
        record of applied files: all of them, or none if this fails. Returns
        what was withdrawn; files that the ledger doesn't hold change nothing.
        A file delivered again later counts as new.

        Fails for files whose totals a compaction has already folded."""
        named, snapshot = files.select("source_file").distinct(), self._latest_snapshot()
        applied = self._read_logged("applied", T.StructType([*APPLIED_SCHEMA.fields, T.StructField("stream", T.StringType())])).select("stream", "batch_id", "source_file")
        # Totals are searched for files only in batches that have no record of them.
        unrecorded = _without_batches(self._pending_deltas(snapshot), applied).select("stream", "batch_id", "source_file")
        found = checkpointed(unrecorded.unionByName(self._without_withdrawn(applied)).distinct().join(named, "source_file", "left_semi"))
        if snapshot is not None:
            folded = self.spark.read.parquet(f"{snapshot}/folded").join(found, ["stream", "batch_id"], "left_semi")
            if folded.take(1):
                raise ValueError("some of these files are part of a compacted ledger")
        # One file, so that a reader sees all of it or nothing.
        found.select("stream", "batch_id", "source_file").coalesce(1).write.mode("append").parquet(f"{self.home()}/withdrawn")
        return found.select("source_file").distinct()

    def _latest_snapshot(self) -> str | None:
        home = self.home()
        try:
            names = self.spark.read.parquet(f"{home}/snapshots/*/folded").select(
                F.regexp_extract(F.input_file_name(), r"/snapshots/([^/]+)/folded", 1).alias("name")).distinct()
            latest = names.agg(F.max("name")).first()[0]
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None
        return f"{home}/snapshots/{latest}" if latest else None

    def _base(self, snapshot: str | None) -> DataFrame:
        folder = f"{snapshot}/rows" if snapshot else f"{self.home()}/base"
        return self.spark.read.parquet(folder).transform(_as_ledger)

    def base(self) -> DataFrame:
        """The newest snapshot: the last compaction's result, else the base."""
        return self._base(self._latest_snapshot())

    def _pending_deltas(self, snapshot: str | None) -> DataFrame:
        """Totals that the snapshot has not folded: those of files that it left
        open, and all later batches."""
        deltas = self._without_withdrawn(self.deltas())
        if snapshot is None:
            return deltas
        deltas = _without_batches(deltas, self.spark.read.parquet(f"{snapshot}/folded").filter("batch_id >= 0"))
        left_open = self.spark.read.schema(DELTA_SCHEMA).parquet(f"{snapshot}/open")
        return deltas.unionByName(left_open) if left_open.take(1) else deltas

    def summed_deltas(self, deltas: DataFrame) -> DataFrame:
        """One ledger row for each key: each file's total rounded, then added."""
        return add_file_totals(deltas, "stream")

    def compact(self, ended: bool = False) -> str:
        """Fold every recorded batch into a new snapshot. Nothing is deleted:
        the snapshot lists the (stream, batch) pairs it folded, and reads leave
        those deltas out. A batch replayed later under the same id is left out
        too, as it should be. Batches recorded meanwhile stay pending.

        The inbox files of a stream's newest batch may go on in its next one.
        Their totals are carried along unrounded, unless the streams have `ended`."""
        previous, home = self._latest_snapshot(), self.home()
        pending = checkpointed(self._pending_deltas(previous))
        newest = pending.groupBy("stream").agg(F.max("batch_id").alias("batch_id"))
        going_on = pending.join(newest, ["stream", "batch_id"]).where(F.lit(not ended)).select("stream", "source_file").where("source_file is not null").distinct()
        going_on = checkpointed(going_on)
        rows = upsert_summed(self._base(previous), self.summed_deltas(pending.join(going_on, ["stream", "source_file"], "left_anti")))
        folded = pending.select("stream", "batch_id").distinct()
        if previous is not None:
            folded = folded.unionByName(self.spark.read.parquet(f"{previous}/folded"))
        name = f"v{int(time.time() * 1000):015d}"
        rows.write.mode("errorifexists").parquet(f"{home}/snapshots/{name}/rows")
        pending.join(going_on, ["stream", "source_file"], "left_semi").select(*DELTA_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(f"{home}/snapshots/{name}/open")
        # One more row that names no batch, so that a snapshot always has some.
        folded = folded.union(self.spark.createDataFrame([("", -1)], "stream string, batch_id long"))
        folded.write.mode("errorifexists").parquet(f"{home}/snapshots/{name}/folded")
        return name

    def read(self, before: tuple[str, int] | None = None) -> DataFrame:
        """The ledger now: base rows incremented by matching delta totals,
        plus one row per delta key that matches no base row. With `before`, the
        (stream, batch) that is being applied, its own totals and later ones of
        its stream are left out."""
        snapshot = self._latest_snapshot()
        return upsert_summed(self._base(snapshot), self.summed_deltas(self._deltas_before(snapshot, before)))

    def _deltas_before(self, snapshot: str | None, before: tuple[str, int] | None) -> DataFrame:
        pending = self._pending_deltas(snapshot)
        return pending if before is None else pending.where((F.col("stream") != before[0]) | (F.col("batch_id") < before[1]))

    def held_keys(self, keys: DataFrame, before: tuple[str, int] | None = None) -> DataFrame:
        """Those of the given keys that the ledger holds (`before` as in `read`):
        how many rows of the base have the key, and how many of them a value. Keys
        that came with later batches have 0 of both. Few keys are sent to the
        ledger's files, so that it is not shuffled."""
        snapshot = self._latest_snapshot()
        base = self._base(snapshot).select(*LEDGER_KEY, F.lit(1).alias("copies"), F.col("value").isNotNull().cast("int").alias("copies_with_value"))
        later = self._deltas_before(snapshot, before).select(*LEDGER_KEY, F.lit(0).alias("copies"), F.lit(0).alias("copies_with_value"))
        found = base.unionByName(later).join(keys.select(*LEDGER_KEY), LEDGER_KEY, "left_semi")
        return found.groupBy(*LEDGER_KEY).agg(F.sum("copies").alias("copies"), F.sum("copies_with_value").alias("copies_with_value"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table (never over an existing one) and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _by_day(ledger: DataFrame) -> DataFrame:
    """Rows grouped into few files per day: the rebalance hint lets adaptive
    execution split a heavy day over several tasks and merge light days. All
    days have the same column types, whatever those of the given ledger are."""
    return _as_ledger(ledger).hint("rebalance", "date")


def export_by_day(ledger: DataFrame, path: str) -> None:
    """Write a ledger as a new table with one folder per day (an existing
    table at `path` is left alone: the write fails)."""
    _by_day(ledger).write.mode("errorifexists").partitionBy("date").parquet(path)


def rewrite_touched_days(spark: SparkSession, path: str, delta: DataFrame) -> None:
    """Upsert a delta into a day-partitioned ledger, rewriting only the days the
    delta touches (their folders are replaced); every other day's files stay
    as they are.

    The touched days (at most one value for each calendar day) are named in the
    read, so it scans their folders only. The delta is read twice and should
    be a stored table. The new rows are checkpointed to the shared folder before the overwrite so
    the write does not read the files it replaces."""
    days = [r["date"] for r in delta.select("date").distinct().collect()]
    named = F.col("date").isin([d for d in days if d is not None])
    touched = read_by_day(spark, path).filter(named | F.col("date").isNull() if None in days else named)
    updated = checkpointed(upsert_additive(touched, delta))
    (_by_day(updated).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    """A day-partitioned ledger read back whole, in ledger column order. Days
    stored with narrower numbers are read like the others."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select(*LEDGER_COLUMNS)
