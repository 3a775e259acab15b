"""Streaming and ledger-writing jobs over the deployment's tables.

Each job reads tx_messages as a stream (declared schema, checkpointed source
progress), runs until the available input is consumed, and returns what it
wrote, read back. Work folders are taken under the cluster's shared folder
(`spark.checkpoint.dir`)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txledger.operators import ledger as ledger_ops
from txledger.operators import totals
from txledger.operators.validate import classify, for_storing, reject_messages as rejects_of, valid_transactions as valid_of
from txledger.plans import batch
from txledger.schemas import LEDGER_COLUMNS, REJECT_SCHEMA, TRANSACTION_SCHEMA
from txledger.session import run_folder
from txledger.sources.jdbc import JdbcLedger
from txledger.sources.ledger_store import ParquetLedger, export_by_day, read_by_day, rewrite_touched_days, write_table
from txledger.sources.tables import read_messages as read_messages_table, read_table
from txledger.streaming import jobs
from txledger.streaming.source import table_stream

# Jobs here run until the available input is consumed; the streaming jobs'
# own default is a 30-second processing-time trigger.
DRAIN = "available"
# A message table of many Parquet files is read so many bytes at a time, so that a
# batch and its tasks stay small however much waits and however large the files
# are. (One file is the least that a stream reads.)
BYTES_PER_BATCH = 256 * 1024 * 1024


def _in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, max_bytes_per_trigger=BYTES_PER_BATCH)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every delivery unchanged; a restart from the checkpoint adds nothing."""
    run = run_folder(spark, "raw-messages")
    for _ in range(2):
        jobs.await_done(jobs.start_raw_copy(_in_batches(spark, data_dir), f"{run}/messages", f"{run}/checkpoint", DRAIN))
    return spark.read.parquet(f"{run}/messages").select("msg_id", "source_file", "arrived_at", "payload")


def _validation_run(spark: SparkSession, data_dir: str) -> str:
    run = run_folder(spark, "validation")
    for _ in range(2):  # the second start resumes from the checkpoint and finds nothing new
        jobs.await_done(jobs.start_validation(_in_batches(spark, data_dir), f"{run}/valid", f"{run}/rejects",
                                              f"{run}/checkpoint", DRAIN))
    return run


def stream_valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions appended by the validation stream (restarted once to show a resume adds nothing)."""
    run = _validation_run(spark, data_dir)
    return jobs.read_batches(spark, f"{run}/valid", TRANSACTION_SCHEMA).select(*TRANSACTION_SCHEMA.fieldNames())


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table the validation stream writes, one row per rejected message."""
    run = _validation_run(spark, data_dir)
    return jobs.read_batches(spark, f"{run}/rejects", REJECT_SCHEMA).select(*REJECT_SCHEMA.fieldNames())


def print_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled transaction lines from the printing stream, ten printed per batch."""
    run = run_folder(spark, "print")
    jobs.await_done(jobs.start_print_transactions(_in_batches(spark, data_dir), f"{run}/lines", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/lines").select("msg_id", "source_file", "line")


def preview_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten valid transactions per inbox file, as printed for operators."""
    run = run_folder(spark, "preview")
    jobs.await_done(jobs.start_preview(table_stream(spark, data_dir), f"{run}/preview", f"{run}/checkpoint", trigger=DRAIN))
    return spark.read.parquet(f"{run}/preview").select(
        "source_file", "msg_id", "date", "costumer", "account", "value", "city")


def stream_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inbox file, account and day: totals of that batch only, labelled and rendered."""
    run = run_folder(spark, "batch-totals")
    jobs.await_done(jobs.start_batch_totals(table_stream(spark, data_dir), f"{run}/totals", f"{run}/checkpoint", DRAIN))
    return spark.read.parquet(f"{run}/totals").select(
        "source_file", "account", "date", "count", "value", "label", "totals_json")


def _run_table(run: str) -> str:
    """A ledger table name of this run's own, so runs sharing a database
    never meet."""
    return "ledger_" + run.rsplit("-", 1)[-1]


def _sinks(run: str) -> jobs.LedgerSinks:
    return jobs.LedgerSinks(rejects=f"{run}/rejects", metrics=f"{run}/metrics")


def stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """A ledger built from empty by the ledger stream, each batch applied once."""
    run = run_folder(spark, "ledger")
    ledger = ParquetLedger(spark, f"{run}/ledger").create()
    jobs.await_done(jobs.start_ledger(_in_batches(spark, data_dir), ledger, f"{run}/checkpoint", _sinks(run), trigger=DRAIN))
    return ledger.read()


def stream_ledger_fail_restart(spark: SparkSession, data_dir: str, moment: str = "after_write") -> DataFrame:
    """The ledger stream with batch 0 failing once; restarted from the same
    checkpoint, the replayed batch replaces its own first attempt."""
    run = run_folder(spark, "ledger-restart")
    ledger = ParquetLedger(spark, f"{run}/ledger").create()
    fail = jobs.FailOnce(batch_id=0, moment=moment, marker=f"{run}/failed-once")

    def start():
        return jobs.start_ledger(_in_batches(spark, data_dir), ledger, f"{run}/checkpoint", _sinks(run), fail=fail, trigger=DRAIN)

    failures = jobs.run_with_restarts(start, report=f"{run}/failures")
    if not failures:
        raise RuntimeError("the drill expected one failed batch")
    return ledger.read()


def stream_ledger_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume over the stored ledger, skipping inbox files already applied."""
    run = run_folder(spark, "ledger-resume")
    ledger = ParquetLedger(spark, f"{run}/ledger").create(base=read_table(spark, data_dir, "daily_ledger"))
    applied = read_table(spark, data_dir, "applied_files")
    jobs.await_done(jobs.start_ledger(_in_batches(spark, data_dir), ledger, f"{run}/checkpoint", _sinks(run),
                                      skip_applied=applied, trigger=DRAIN))
    return ledger.read()


def stream_ledger_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger stream into a relational table through a staged, once-only merge per batch."""
    run = run_folder(spark, "ledger-jdbc")
    ledger = JdbcLedger.from_settings(spark, table=_run_table(run)).create()
    jobs.await_done(jobs.start_jdbc_ledger(table_stream(spark, data_dir), ledger, f"{run}/checkpoint", _sinks(run), trigger=DRAIN))
    return ledger.read()


def upsert_ledger_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored ledger into a table, merge this run's totals once, and
    show that merging the same run and batch again changes nothing."""
    run_id = run_folder(spark, "upsert-jdbc").rsplit("/", 1)[-1]
    ledger = JdbcLedger.from_settings(spark, table=_run_table(run_id))
    ledger.create(base=read_table(spark, data_dir, "daily_ledger"))
    delta = batch.ledger_delta(spark, data_dir)
    ledger.merge_batch(delta, run_id, 0)
    if ledger.merge_batch(delta, run_id, 0):
        raise RuntimeError("a repeated merge was applied twice")
    return ledger.read()


def stream_running_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest running total per account and day from the stateful stream."""
    run = run_folder(spark, "running-totals")
    for _ in range(2):
        jobs.await_done(jobs.start_running_totals(_in_batches(spark, data_dir), f"{run}/emitted", f"{run}/checkpoint", DRAIN))
    emitted = spark.read.parquet(f"{run}/emitted")
    return jobs.latest_per_key(emitted, ["account", "date"]).select("account", "date", "count", "value")


def stream_dedup_within_watermark(spark: SparkSession, data_dir: str, max_delay: str = "1 hour") -> DataFrame:
    """Daily totals per account after dropping redeliveries within a bounded arrival delay."""
    run = run_folder(spark, "dedup")
    jobs.await_done(jobs.start_dedup_totals(table_stream(spark, data_dir), f"{run}/totals", f"{run}/checkpoint", max_delay, DRAIN))
    per_batch = spark.read.parquet(f"{run}/totals")
    return per_batch.groupBy("account", "date").agg(
        F.sum("count").cast("bigint").alias("count"), F.sum("value").cast("decimal(34,6)").alias("value"))


def concurrent_ledger_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two streams add into one shared ledger at once: one takes first
    deliveries, the other the broker's redeliveries, so every message goes to
    exactly one writer. Each writer records its batches under its own stream
    id, so writers never touch each other's files, and a key both add to ends
    up as one row with both totals."""
    run = run_folder(spark, "concurrent")
    ledger = ParquetLedger(spark, f"{run}/ledger").create(base=read_table(spark, data_dir, "daily_ledger"))
    channels = {"first": ~F.col("redelivered"), "redelivered": F.col("redelivered")}
    queries = []
    for name, channel in channels.items():
        messages = _in_batches(spark, data_dir).filter(channel)
        sinks = jobs.LedgerSinks(rejects=f"{run}/rejects-{name}", metrics=f"{run}/metrics-{name}")
        queries.append(jobs.start_ledger(messages, ledger, f"{run}/checkpoint-{name}", sinks, trigger=DRAIN))
    for query in queries:
        jobs.await_done(query)
    return ledger.read()


def upsert_additive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the upserted ledger as a new table; the stored one stays readable."""
    run = run_folder(spark, "upserted")
    return write_table(batch.upsert_additive(spark, data_dir), f"{run}/ledger").select(*LEDGER_COLUMNS)


def migrate_legacy_ledger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The migrated ledger written as a new table; the old one stays as it is."""
    run = run_folder(spark, "migrated")
    return write_table(batch.migrate_legacy_ledger(spark, data_dir), f"{run}/ledger").select(*LEDGER_COLUMNS)


def export_ledger_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored ledger one folder per day, then upsert this run's
    totals, rewriting only the days they touch."""
    run = run_folder(spark, "by-day")
    path = f"{run}/ledger"
    export_by_day(read_table(spark, data_dir, "daily_ledger").select(*LEDGER_COLUMNS), path)
    rewrite_touched_days(spark, path, batch.ledger_delta(spark, data_dir))
    return read_by_day(spark, path)


def backfill_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty ledger in one batch from the dropped files; rejects
    are written with file, element and reason."""
    run = run_folder(spark, "backfill")
    classified = batch.landing_classified(spark, data_dir).persist()
    try:
        valid = valid_of(classified, keep=("file_path", "element_no"))
        rows = totals.checked_ledger_rows(totals.daily_totals_full_key(valid))
        ledger = ParquetLedger(spark, f"{run}/ledger").create()
        ledger.write_batch(rows, "backfill", 0)
        rejects = rejects_of(classified, keep=("file_path", "element_no")).select("file_path", "element_no", "reason")
        rejects.write.parquet(f"{run}/rejects")
    finally:
        classified.unpersist()
    return ledger.read()


def rebuild_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old ledger (migrated) plus every message not yet applied: queue
    messages of unapplied inbox files and the dropped files' messages."""
    run = run_folder(spark, "rebuild")
    base = batch.migrate_legacy_ledger(spark, data_dir)
    applied = read_table(spark, data_dir, "applied_files").select("source_file").distinct()
    # Files are chosen before their messages are decoded.
    pending = classify(read_messages_table(spark, data_dir).join(applied, "source_file", "left_anti"))
    pending = for_storing(pending, (), ("msg_id", "source_file")).persist()
    dropped = for_storing(batch.landing_classified(spark, data_dir), (), ("file_path", "element_no")).persist()
    try:
        key_totals = totals.merge_totals(
            totals.daily_totals_full_key(valid_of(pending, keep=())),
            totals.daily_totals_full_key(valid_of(dropped, keep=())),
        )
        rebuilt = ledger_ops.fold_into(base, totals.checked_ledger_rows(key_totals))
        rejects_of(pending).write.parquet(f"{run}/rejects-queue")
        rejects_of(dropped, keep=("file_path", "element_no")).write.parquet(f"{run}/rejects-dropped")
        return write_table(rebuilt, f"{run}/ledger").select(*LEDGER_COLUMNS)
    finally:
        pending.unpersist()
        dropped.unpersist()


def reject_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that fail validation, written to a table of their own."""
    return write_table(batch.reject_messages(spark, data_dir), f"{run_folder(spark, 'rejects')}/messages")


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ledger stream, fold its per-batch folders into a snapshot, and
    return the ledger read from that snapshot (the same rows as before)."""
    run = run_folder(spark, "compaction")
    ledger = ParquetLedger(spark, f"{run}/ledger").create()
    jobs.await_done(jobs.start_ledger(_in_batches(spark, data_dir), ledger, f"{run}/checkpoint", _sinks(run), trigger=DRAIN))
    ledger.compact(ended=True)
    return ledger.read()
