"""Streaming jobs. Each `start_*` function starts a query and returns it; the
caller decides how long it runs (`await_done` drains the available input).

Per-batch outputs are written with `foreachBatch` into folders named by batch
id and overwritten as a whole, so a batch replayed after a failure replaces
its own earlier attempt: every output holds each input row exactly once. The
classified batch is persisted once and split into valid rows, rejects and
totals, so each payload is parsed once per batch."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.errors.exceptions.captured import StreamingQueryException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txledger.functions.render import render_transaction
from txledger.operators import audit, totals
from txledger.operators.changes import ledger_changes
from txledger.operators.validate import classify, for_storing, reject_messages, valid_transactions
from txledger.schemas import LEDGER_KEY, TOTAL
from txledger.session import checkpointed
from txledger.sources.jdbc import JdbcLedger
from txledger.sources.ledger_store import ParquetLedger
from txledger.sources.tables import is_missing

DEFAULT_TRIGGER = "30 seconds"
PREVIEW_ROWS = 10


def _with_trigger(writer, trigger: str | None):
    if trigger is None or trigger == "available":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def await_done(query: StreamingQuery) -> StreamingQuery:
    """Process everything available, then stop; re-raise a failure."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return query


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The query id kept in the checkpoint: stable across restarts, new for a
    new checkpoint (whose batch ids start again at 0)."""
    return spark.read.json(f"{checkpoint}/metadata").first()["id"]


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _overwrite(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Everything written per batch under `root` (without the batch id)."""
    try:
        return spark.read.parquet(root).drop("batch_id")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)


def _line(values) -> str:
    return "  " + ", ".join("" if v is None else str(v) for v in values)


def _print(title: str, df: DataFrame, rows: int = PREVIEW_ROWS) -> None:
    """Print at most `rows` rows of a batch to the console."""
    print(title)
    for row in df.take(rows):
        print(_line(row))


def _print_files(title: str, df: DataFrame, columns: list[str], rows: int = PREVIEW_ROWS) -> None:
    """Print at most `rows` rows of each inbox file in a batch, under the
    file's name. They arrive one partition at a time, so a batch may hold any
    number of files."""
    place = F.row_number().over(Window.partitionBy("source_file").orderBy(*columns))
    few = df.select("source_file", *columns, place.alias("_n")).filter(F.col("_n") <= rows)
    for file, *values, n in few.orderBy("source_file", "_n").toLocalIterator():
        if n == 1:
            print(f"{title} of {file}")
        print(_line(values))


# -- decode and validate -------------------------------------------------------

def start_validation(messages: DataFrame, valid_out: str, rejects_out: str, checkpoint: str,
                     trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append typed transactions to one table and rejects, with their reason,
    to a quarantine table; rejects never hold back valid rows."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        classified = for_storing(classify(batch), ("msg_id", "source_file", "arrived_at")).persist()
        try:
            _overwrite(valid_transactions(classified), valid_out, batch_id)
            _overwrite(reject_messages(classified), rejects_out, batch_id)
        finally:
            classified.unpersist()

    writer = messages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


def start_print_transactions(messages: DataFrame, lines_out: str, checkpoint: str,
                             trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Decode each batch, print up to ten labelled transaction lines to the
    console, and keep every line (msg_id, source_file, line)."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        valid = valid_transactions(classify(batch))
        line = render_transaction(F.col("date"), F.col("costumer"), F.col("account"), F.col("value"), F.col("city"))
        lines = valid.select("msg_id", "source_file", line.alias("line")).persist()
        try:
            _overwrite(lines, lines_out, batch_id)
            _print(f"batch {batch_id}", lines.select("line"))
        finally:
            lines.unpersist()

    writer = messages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


def start_preview(messages: DataFrame, preview_out: str, checkpoint: str, rows: int = PREVIEW_ROWS,
                  trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Up to `rows` valid transactions per inbox file, printed and kept."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        valid = valid_transactions(classify(batch))
        pick = Window.partitionBy("source_file").orderBy("msg_id")
        preview = (valid.withColumn("_n", F.row_number().over(pick)).filter(F.col("_n") <= rows)
                   .select("source_file", "msg_id", "date", "costumer", "account", "value", "city").persist())
        try:
            _overwrite(preview, preview_out, batch_id)
            _print_files(f"batch {batch_id} preview", preview, ["msg_id", "date", "costumer", "account", "value", "city"], rows)
        finally:
            preview.unpersist()

    writer = messages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


def start_console_preview(messages: DataFrame, checkpoint: str, rows: int = PREVIEW_ROWS,
                          trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Print the first `rows` valid transactions of every batch with Spark's
    console sink; nothing is kept."""
    valid = valid_transactions(classify(messages))
    writer = (valid.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
              .option("checkpointLocation", checkpoint))
    return _with_trigger(writer, trigger).start()


def start_batch_totals(messages: DataFrame, totals_out: str, checkpoint: str,
                       trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Totals per (inbox file, account, day) over each batch only, labelled and
    rendered and kept; ten of each file are printed. Nothing carries over
    between batches."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        result = audit.stream_totals_with_labels(valid_transactions(classify(batch))).persist()
        try:
            _overwrite(result, totals_out, batch_id)
            _print_files(f"batch {batch_id} totals", result, ["label", "totals_json"])
        finally:
            result.unpersist()

    writer = messages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


# -- ledger --------------------------------------------------------------------

@dataclass
class FailOnce:
    """Fail one batch once, before or after its ledger write (for drills and
    tests of recovery). The marker folder records that the failure happened."""
    batch_id: int
    moment: str  # "before_write" or "after_write"
    marker: str

    def due(self, spark: SparkSession, batch_id: int, moment: str) -> bool:
        if batch_id != self.batch_id or moment != self.moment:
            return False
        try:
            spark.read.parquet(self.marker)
            return False
        except AnalysisException as error:
            if not is_missing(error):
                raise
            spark.range(1).write.parquet(self.marker)
            return True


@dataclass
class LedgerSinks:
    """Where a ledger stream keeps its rejects and per-batch metrics, and which
    columns of the messages tell a reject's place."""
    rejects: str
    metrics: str
    reject_columns: tuple[str, ...] = ("msg_id", "source_file")


def ledger_batch(spark: SparkSession, batch: DataFrame, batch_id: int, checkpoint: str, sinks: LedgerSinks,
                 write, skip_applied: DataFrame | None = None, fail: FailOnce | None = None) -> None:
    """Classify one batch of messages, hand its totals per inbox file to
    `write(totals, stream id, batch id, inbox files)`, and keep rejects and metrics."""
    sid = stream_id(spark, checkpoint)
    if skip_applied is not None:
        batch = batch.join(skip_applied.select("source_file").distinct(), "source_file", "left_anti")
    classified = for_storing(classify(batch), ("source_file",), sinks.reject_columns).persist()
    # Stored rather than persisted: a small batch then has few files and tasks,
    # as adaptive execution doesn't merge the partitions of persisted results.
    delta = checkpointed(totals.file_totals(valid_transactions(classified, keep=("source_file",))))
    try:
        if fail and fail.due(spark, batch_id, "before_write"):
            raise RuntimeError(f"ledger write failed before writing batch {batch_id}")
        files = classified.select("source_file").distinct().select(
            "source_file", F.lit(sid).alias("stream_id"), F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.current_timestamp().alias("applied_at"),
        )
        write(delta, sid, batch_id, files)
        if fail and fail.due(spark, batch_id, "after_write"):
            raise RuntimeError(f"ledger write failed after writing batch {batch_id}")
        # Row counts are observed while the rejects are written: no extra pass.
        counts = Observation(f"batch-{batch_id}")
        observed = classified.observe(
            counts,
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("valid"),
            F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected"),
        )
        _overwrite(reject_messages(observed, keep=sinks.reject_columns), sinks.rejects, batch_id)
        keys_written = delta.select(*LEDGER_KEY).distinct().count()
        seen = counts.get
        metrics = spark.createDataFrame(
            [(sid, batch_id, seen["messages"], seen["valid"], seen["rejected"], keys_written)],
            "stream_id string, batch bigint, messages bigint, valid bigint, rejected bigint, keys_written bigint",
        )
        _overwrite(metrics, sinks.metrics, batch_id)
        print(f"stream {sid} batch {batch_id}: {seen['messages']} messages, {seen['valid']} valid, "
              f"{seen['rejected']} rejected, {keys_written} ledger keys written")
    finally:
        classified.unpersist()


def start_ledger(messages: DataFrame, ledger: ParquetLedger, checkpoint: str, sinks: LedgerSinks,
                 skip_applied: DataFrame | None = None, fail: FailOnce | None = None,
                 trigger: str | None = DEFAULT_TRIGGER, changes_out: str | None = None) -> StreamingQuery:
    """Add each batch's per-key totals to a Parquet ledger exactly once. With
    `changes_out`, every change that an inbox file makes to a key is written
    there first (`ledger_changes`); batches must then hold whole files. With
    `skip_applied` (source_file), inbox files listed there or already
    recorded in this ledger by other streams are left out; it is meant for
    sources whose files end, not for a topic's partitions."""
    spark = messages.sparkSession

    def write(delta, sid, batch_id, files):
        if changes_out:
            _overwrite(ledger_changes(ledger.read(before=(sid, batch_id)), delta), changes_out, batch_id)
        ledger.write_batch(delta, sid, batch_id, applied=files)

    def apply(batch: DataFrame, batch_id: int) -> None:
        skip = None
        if skip_applied is not None:
            # Files applied by other streams, listed by the caller or recorded in
            # this ledger. This stream's own checkpoint covers its own files, of
            # which one may go on in the next batch.
            recorded = ledger.applied_files().filter(F.col("stream_id") != stream_id(spark, checkpoint))
            skip = skip_applied.select("source_file").unionByName(recorded.select("source_file"))
        ledger_batch(spark, batch, batch_id, checkpoint, sinks, write, skip, fail)

    writer = messages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


def start_jdbc_ledger(messages: DataFrame, ledger: JdbcLedger, checkpoint: str, sinks: LedgerSinks,
                      fail: FailOnce | None = None, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Add each batch's per-key totals to a JDBC ledger through a staged,
    once-only merge. Each batch must hold its inbox files whole, as their totals
    are rounded when they are merged."""
    spark = messages.sparkSession

    def write(delta, sid, batch_id, files):
        ledger.merge_batch(totals.add_file_totals(delta), sid, batch_id)

    def apply(batch: DataFrame, batch_id: int) -> None:
        ledger_batch(spark, batch, batch_id, checkpoint, sinks, write, None, fail)

    writer = messages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


def _cause(text: str) -> str:
    """The innermost error line of a failed batch (the callback's own error)."""
    lines = [line.strip() for line in text.splitlines()]
    raised = [line for line in lines if re.match(r"^[A-Za-z_.]*(Error|Exception): ", line)]
    return raised[-1] if raised else lines[0]


def run_with_restarts(start, attempts: int = 3, report: str | None = None) -> list[str]:
    """Run a stream to the end of its input, restarting it from its checkpoint
    after a failure; returns the reported failures (batch and error), and
    appends them to the `report` table when one is named."""
    failures = []
    for _ in range(attempts):
        query = start()
        try:
            await_done(query)
            break
        except StreamingQueryException as error:
            message = _cause(str(error))
            batch = re.search(r"batch (\d+)", message)
            print(f"stream {query.id} stopped: {message}")
            failures.append((str(query.id), int(batch.group(1)) if batch else None, message))
    else:
        raise RuntimeError(f"stream still failing after {attempts} attempts: {failures[-1][2]}")
    if report and failures:
        spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
        table = spark.createDataFrame(failures, "stream_id string, batch_id bigint, error string")
        table.write.mode("append").parquet(report)
    return [message for _, _, message in failures]


# -- stateful ------------------------------------------------------------------

def start_running_totals(messages: DataFrame, totals_out: str, checkpoint: str,
                         trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Running count and sum per (account, day) kept as streaming state; each
    batch emits the keys it updated. No watermark: a record of any age still
    updates its own day, so state holds one row per account and day."""
    valid = valid_transactions(classify(messages, spread=False))
    running = valid.groupBy("account", "date").agg(
        F.count(F.lit(1)).alias("count"), F.sum("value").cast(TOTAL).alias("value")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        _overwrite(batch, totals_out, batch_id)

    writer = (running.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    return _with_trigger(writer, trigger).start()


def latest_per_key(emitted: DataFrame, keys: list[str]) -> DataFrame:
    """The last emitted row of each key across batches."""
    latest = F.max_by(F.struct(*[c for c in emitted.columns if c not in keys and c != "batch_id"]), "batch_id")
    return emitted.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def start_dedup_totals(messages: DataFrame, totals_out: str, checkpoint: str, max_delay: str = "1 hour",
                       trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Drop redeliveries by msg_id within a bounded arrival delay, then add each
    batch's daily totals. State keeps each id until the watermark passes its
    arrival plus `max_delay`; a copy arriving later than that counts again."""
    unique = messages.withWatermark("arrived_at", max_delay).dropDuplicatesWithinWatermark(["msg_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        _overwrite(totals.daily_totals(valid_transactions(classify(batch))), totals_out, batch_id)

    writer = unique.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


def start_raw_copy(messages: DataFrame, out: str, checkpoint: str,
                   trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Land the raw messages unchanged in a Parquet table (exactly once through
    the file sink's commit log)."""
    raw = messages.select("msg_id", "source_file", "arrived_at", "payload")
    writer = raw.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()
