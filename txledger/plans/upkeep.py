"""Jobs that keep a ledger sound: create it anew, follow and correct it, replay
what was refused, compare its stores, and copy it for others.

Each is `(spark, data_dir) -> DataFrame`; what a job writes besides its result
lies in a folder of its own under the cluster's shared folder."""

from secrets import token_hex

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txledger.functions.pseudonyms import pseudonym
from txledger.operators import audit, spellings, suspicious
from txledger.plans import batch
from txledger.plans.streams import BYTES_PER_BATCH, DRAIN, _run_table, _sinks
from txledger.schemas import LEDGER_COLUMNS, LEDGER_KEY
from txledger.session import checkpointed, run_folder, shared_folder
from txledger.sources.bucketed import create_bucketed, upsert_bucketed
from txledger.sources.jdbc import JdbcLedger
from txledger.sources.ledger_store import ParquetLedger, write_table
from txledger.sources.quarantine import Quarantine
from txledger.sources.tables import is_missing, read_table
from txledger.streaming import alerts, backlog, jobs
from txledger.streaming.source import dropped_table_stream, table_stream


def _filled_ledger(spark: SparkSession, data_dir: str, run: str, **options) -> ParquetLedger:
    """A ledger filled from empty by the ledger stream."""
    ledger = ParquetLedger(spark, f"{run}/ledger").create()
    jobs.await_done(jobs.start_ledger(table_stream(spark, data_dir, max_bytes_per_trigger=BYTES_PER_BATCH), ledger,
                                      f"{run}/checkpoint", _sinks(run), trigger=DRAIN, **options))
    return ledger


def _compared(table: DataFrame, files: DataFrame) -> DataFrame:
    """Two stores of one ledger, key by key."""
    both = audit.reconcile(table, files)
    status = F.when(F.col("status") == "ledger_only", "table_only").when(F.col("status") == "messages_only", "files_only").otherwise(F.col("status"))
    return both.select(*LEDGER_KEY, F.col("ledger_value").alias("table_value"), F.col("ledger_count").alias("table_count"),
                       F.col("message_value").alias("file_value"), F.col("message_count").alias("file_count"), status.alias("status"))


def recreate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a ledger, create it anew, and load one of its batches again under the
    same run and batch id: in files and in a database, which must agree."""
    run = run_folder(spark, "recreated")
    base, delta = checkpointed(batch.migrate_legacy_ledger(spark, data_dir)), batch.ledger_delta(spark, data_dir)
    files, table = ParquetLedger(spark, f"{run}/ledger"), JdbcLedger.from_settings(spark, table=_run_table(run))
    for ledger, add in ((files, files.write_batch), (table, table.merge_batch)):
        ledger.create(base)
        add(delta, "load", 0)
        ledger.create(replace=True)
        if ledger.read().take(1):
            raise RuntimeError("a ledger created anew holds rows of the old one")
        add(delta, "load", 0)
    if _compared(table.read(), files.read()).where("status != 'match'").take(1):
        raise RuntimeError("the ledgers in files and in the database differ")
    return files.read()


def ledger_jdbc_by_day_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ledger held in a database and in files, compared key by key. The
    table is read over several connections, each for a range of days."""
    run = run_folder(spark, "two-stores")
    base, delta = checkpointed(batch.migrate_legacy_ledger(spark, data_dir)), batch.ledger_delta(spark, data_dir)
    files = ParquetLedger(spark, f"{run}/ledger").create(base)
    files.write_batch(delta, "load", 0)
    table = JdbcLedger.from_settings(spark, table=_run_table(run)).create(base)
    table.merge_batch(delta, "load", 0)
    return _compared(table.read(), files.read())


def upsert_bucketed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger in a table bucketed by key, with this run's totals added
    without shuffling the ledger."""
    name = _run_table(run_folder(spark, "bucketed"))
    stored = create_bucketed(read_table(spark, data_dir, "daily_ledger"), f"{name}_0")
    return upsert_bucketed(stored, batch.ledger_delta(spark, data_dir), f"{name}_1").select(*LEDGER_COLUMNS)


def ledger_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change that each inbox file makes to a ledger filled from empty."""
    run = run_folder(spark, "change-feed")
    ledger = ParquetLedger(spark, f"{run}/ledger").create()
    for _ in range(2):  # the second start resumes from the checkpoint and finds nothing new
        jobs.await_done(jobs.start_ledger(table_stream(spark, data_dir), ledger, f"{run}/checkpoint", _sinks(run), trigger=DRAIN, changes_out=f"{run}/changes"))
    return spark.read.parquet(f"{run}/changes").drop("batch_id")


def outflow_alerts(spark: SparkSession, data_dir: str, limit: str = "1000.00") -> DataFrame:
    """Accounts and days whose outflow passed the limit, and when it first did."""
    run = run_folder(spark, "outflow-alerts")
    for _ in range(2):  # the second start gives no alert again
        jobs.await_done(alerts.start_outflow_alerts(table_stream(spark, data_dir), f"{run}/alerts", f"{run}/checkpoint", limit, DRAIN))
    return alerts.read_alerts(spark.read.parquet(f"{run}/alerts")).select("account", "date", "crossed_at", "outflow")


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a ledger, then add the messages that were refused only for fields
    that producers have since introduced."""
    run = run_folder(spark, "replay")
    ledger = _filled_ledger(spark, data_dir, run)
    quarantine = Quarantine(spark, f"{run}/rejects")
    quarantine.replay_unknown_fields(ledger)
    if quarantine.replay_unknown_fields(ledger):
        raise RuntimeError("a second replay added messages again")
    return ledger.read()


def dropped_files_stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ledger fed by two streams at once: the queue, and dropped files."""
    run = run_folder(spark, "two-sources")
    ledger = ParquetLedger(spark, f"{run}/ledger").create()
    dropped = jobs.LedgerSinks(f"{run}/rejects-dropped", f"{run}/metrics-dropped", ("source_file", "element_no"))
    queries = [
        jobs.start_ledger(table_stream(spark, data_dir, max_bytes_per_trigger=BYTES_PER_BATCH), ledger, f"{run}/checkpoint", _sinks(run), trigger=DRAIN),
        jobs.start_ledger(dropped_table_stream(spark, data_dir, max_bytes_per_trigger=BYTES_PER_BATCH), ledger, f"{run}/checkpoint-dropped", dropped, trigger=DRAIN),
    ]
    for query in queries:
        jobs.await_done(query)
    return ledger.read()


def withdraw_inbox_files(spark: SparkSession, data_dir: str, files: DataFrame | None = None) -> DataFrame:
    """Fill a ledger, then take inbox files back out of it: the named ones, or
    all with a larger share of rejects than the messages as a whole."""
    run = run_folder(spark, "withdrawn")
    ledger = _filled_ledger(spark, data_dir, run)
    if files is None:
        counts = checkpointed(batch.stream_batch_metrics(spark, data_dir).select("source_file", "messages", "rejected"))
        whole = counts.agg(F.sum("messages").alias("all_messages"), F.sum("rejected").alias("all_rejected"))
        share = F.col("rejected").cast("decimal(19,0)") * F.col("all_messages") > F.col("all_rejected").cast("decimal(19,0)") * F.col("messages")
        files = counts.join(F.broadcast(whole)).where(share)  # one row of sums
    write_table(ledger.withdraw(files), f"{run}/withdrawn-files")
    return ledger.read()


def catch_up_backlog(spark: SparkSession, data_dir: str, files_per_batch: int = 20) -> DataFrame:
    """Add the inbox files still waiting to the migrated ledger, a few at a time in
    the order of their names, and report how the ledger stands after each batch."""
    run = run_folder(spark, "backlog")
    ledger = ParquetLedger(spark, f"{run}/ledger").create(base=batch.migrate_legacy_ledger(spark, data_dir))
    backlog.lay_out_backlog(read_table(spark, data_dir, "tx_messages"), read_table(spark, data_dir, "applied_files"), f"{run}/backlog")
    jobs.await_done(backlog.start_catch_up(spark, f"{run}/backlog", ledger, f"{run}/checkpoint", _sinks(run), f"{run}/standings", files_per_batch))
    return backlog.read_standings(spark, f"{run}/standings", f"{run}/metrics")


def merge_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per ledger key with the spellings of each name merged."""
    totals = checkpointed(batch.daily_totals_full_key(spark, data_dir))
    names = write_table(spellings.spellings(totals), f"{run_folder(spark, 'spellings')}/names")
    return spellings.merge_spellings(totals, names)


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions paired with the later ones that reverse them."""
    run = run_folder(spark, "reversals")
    pairs, left = suspicious.match_reversals(checkpointed(batch.single_transactions(spark, data_dir)))
    write_table(left, f"{run}/left-over")
    return pairs


def _copy_secret(spark: SparkSession) -> str:
    """The deployment's own secret for made-up names."""
    given = spark.conf.get("spark.txledger.secret", None)
    if given:
        return given
    path = f"{(spark.conf.get('spark.checkpoint.dir', None) or shared_folder(spark)).rstrip('/')}/txledger/copy-secret"
    try:
        return spark.read.text(path).agg(F.min("value")).first()[0]
    except AnalysisException as error:
        if not is_missing(error):
            raise
    spark.createDataFrame([(token_hex(32),)], "value string").coalesce(1).write.mode("append").text(path)
    return spark.read.text(path).agg(F.min("value")).first()[0]


def pseudonymised_copy(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Transactions and ledger copied with made-up accounts and customers.

    The same secret gives the same names in every run. Without one, that of the
    setting `spark.txledger.secret` is taken, or else one that is drawn at first
    use and kept in the cluster's shared folder."""
    run = run_folder(spark, "copy")
    secret = secret or _copy_secret(spark)
    renamed = lambda rows: rows.withColumns({c: pseudonym(F.col(c), secret, c) for c in ("account", "costumer")})
    write_table(renamed(read_table(spark, data_dir, "daily_ledger").select(*LEDGER_COLUMNS)), f"{run}/daily_ledger")
    return write_table(renamed(batch.valid_transactions(spark, data_dir)), f"{run}/transactions")
