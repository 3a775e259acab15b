"""Batch jobs: decode, validate, total, audit and report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txledger.operators import audit, ledger, reports, suspicious, totals
from txledger.operators.validate import classify, decode_transactions as decode_fields, parse_dates as parse_date_texts
from txledger.operators.validate import reject_messages as rejects_of, valid_transactions as valid_of
from txledger.functions.render import render_transaction
from txledger.sources.landing import read_landing_messages as split_landing
from txledger.session import checkpointed
from txledger.sources.tables import read_messages, read_table

# The busiest account of the deployment, the default subject of a statement.
DEFAULT_STATEMENT_ACCOUNT = "1000000007"
# The fixed customer and city the original persisting job stored on every row.
FIXED_COSTUMER = "Math"
FIXED_CITY = "Fortaleza"
# Days covered by the message tables, for reconciliation against the ledger.
MESSAGE_DAYS = (date(2026, 3, 1), date(2026, 3, 30))


def classified_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every queue message with its decoded fields, typed values and reject reason."""
    return classify(read_messages(spark, data_dir))


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that pass validation, as typed transactions (exact amounts, real dates)."""
    return valid_of(classified_messages(spark, data_dir))


def rebalanced_transactions(spark: SparkSession, data_dir: str, parts: int = 2) -> DataFrame:
    """Valid transactions decoded in `parts` even parts, each row with the
    number of its part, so that a busy receiver or file doesn't hold up a batch.
    A part of a large table is decoded by several tasks."""
    messages = read_messages(spark, data_dir)
    tasks = -(-messages.rdd.getNumPartitions() // parts)  # for each part, rounded up
    spread = messages.repartition(parts * max(tasks, 1))
    return valid_of(classify(spread, spread=False)).withColumn("part", F.spark_partition_id() % parts)


def reject_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that fail validation, payload unchanged, with the first failing reason."""
    return rejects_of(classified_messages(spark, data_dir))


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six field texts of every payload that is one JSON object."""
    return decode_fields(classified_messages(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text and the calendar day it names (null when it names none)."""
    return parse_date_texts(decode_transactions(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and exact sum of valid transactions per account and day."""
    return totals.daily_totals(valid_transactions(spark, data_dir))


def daily_totals_full_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and exact sum per ledger key: account, customer, day and city."""
    return totals.daily_totals_full_key(valid_transactions(spark, data_dir))


def landing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped JSON files split into their messages, one per object or array element."""
    return split_landing(read_table(spark, data_dir, "landing_files"))


def landing_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped-file messages with decoded fields and reject reasons."""
    return classify(landing_messages(spark, data_dir))


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped-file messages that fail validation, per file and element."""
    return rejects_of(landing_classified(spark, data_dir), keep=("file_path", "element_no")).drop("payload")


def landing_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped-file messages that pass validation, as typed transactions."""
    return valid_of(landing_classified(spark, data_dir), keep=("file_path", "element_no"))


def merge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key totals of the queue and of the dropped files, merged into one total per key."""
    queue = daily_totals_full_key(spark, data_dir)
    dropped = totals.daily_totals_full_key(landing_valid(spark, data_dir))
    return totals.merge_totals(queue, dropped)


def to_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key totals shaped as ledger rows, amounts rounded to cents."""
    return totals.to_ledger_rows(daily_totals_full_key(spark, data_dir))


def conform_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows checked against the ledger's column limits, with the first violation."""
    return totals.conform_to_ledger(daily_totals_full_key(spark, data_dir), precision=18)


def legacy_ledger_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows that the old narrow ledger table could not store."""
    return totals.legacy_overflow(daily_totals_full_key(spark, data_dir))


def ledger_reference_mode(spark: SparkSession, data_dir: str, costumer: str = FIXED_COSTUMER,
                          city: str = FIXED_CITY) -> DataFrame:
    """Ledger rows per account and day with one fixed customer and city, as the original persisting job stored them."""
    return totals.fixed_key_ledger_rows(daily_totals(spark, data_dir), costumer, city)


def with_account_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account-day total labelled account_yyyy-MM-dd, as the printed totals show it."""
    return totals.with_account_day_label(daily_totals(spark, data_dir))


def split_account_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account and day recovered from the labels, split at the last underscore."""
    return totals.split_labels(with_account_day_key(spark, data_dir))


def render_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account-day total rendered as the printing job's small JSON text."""
    return totals.render_totals(daily_totals(spark, data_dir))


def render_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid transaction rendered as the print job's labelled line."""
    valid = valid_transactions(spark, data_dir)
    line = render_transaction(F.col("date"), F.col("costumer"), F.col("account"), F.col("value"), F.col("city"))
    return valid.select("msg_id", line.alias("line"))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per UTC arrival day and reason, for data-quality monitoring."""
    rejects = rejects_of(classified_messages(spark, data_dir), keep=("msg_id", "arrived_at"))
    return audit.reject_summary(rejects)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which top-level field names producers send, and how often such messages are valid."""
    return audit.payload_field_profile(classified_messages(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids delivered more than once: copies, redelivery flags, payloads, files."""
    return audit.duplicate_deliveries(read_messages(spark, data_dir))


def single_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions, one for each message id (its earliest delivery).

    Payloads, which break ties between deliveries, are compared only for ids
    that repeat; all other transactions go on without them."""
    messages = read_messages(spark, data_dir)
    repeated, same = audit.repeated_ids(messages), F.col("msg_id").eqNullSafe(F.col("repeated_id"))
    single = valid_of(classify(messages), keep=("msg_id", "arrived_at")).join(repeated, same, "left_anti")
    copies = valid_of(classify(messages.join(repeated, same, "left_semi")), keep=("msg_id", "arrived_at", "payload"))
    columns = ["msg_id", "arrived_at", "account", "date", "value"]
    return single.select(*columns).union(audit.first_delivery(copies).select(*columns))


def dedup_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per account counting each message id once (its earliest delivery)."""
    return totals.daily_totals(single_transactions(spark, data_dir))


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions dated before their arrival day, with days late."""
    return audit.late_transactions(valid_transactions(spark, data_dir))


def affected_days_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger days each inbox file changes, flagging days before the file's arrival."""
    return audit.affected_days_per_file(classified_messages(spark, data_dir))


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inbox file: messages, valid, rejected, ledger keys and days touched."""
    return audit.batch_metrics(classified_messages(spark, data_dir))


def correct_double_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts to subtract from the ledger for inbox files applied more than once."""
    applied = read_table(spark, data_dir, "applied_files")
    # Files are chosen before their messages are decoded.
    files = audit.surplus_applications(applied).select("source_file")
    valid = valid_of(classify(read_messages(spark, data_dir).join(files, "source_file", "left_semi")))
    return audit.double_applied_corrections(valid, applied).select(
        "account", "costumer", "date", "city", "value", "count"
    )


def stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger as the previous writer left it."""
    return read_table(spark, data_dir, "daily_ledger")


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger with rows sharing a key collapsed into one total per key."""
    return ledger.collapse_keys(stored_ledger(spark, data_dir))


def migrate_legacy_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The old narrow ledger in the new layout: one row per key, wide types, '' for missing text."""
    return ledger.migrate_legacy(stored_ledger(spark, data_dir))


def ledger_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys stored in more than one row, whether the copies agree, and their sums."""
    return ledger.duplicate_keys(stored_ledger(spark, data_dir))


def ledger_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored day: rows, accounts, total count, net value and rows without a value."""
    return ledger.day_summary(stored_ledger(spark, data_dir))


def increment_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose key this run's totals match, with the totals added."""
    return ledger.increment_matched(stored_ledger(spark, data_dir), totals.checked_ledger_rows(daily_totals_full_key(spark, data_dir)))


def insert_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's totals whose key matches no stored row: the rows to insert."""
    return ledger.insert_unmatched(stored_ledger(spark, data_dir), to_ledger_rows(spark, data_dir))


def ledger_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's per-key totals, checkpointed to the shared folder: an upsert
    reads the delta twice (matched rows and new keys), and the checkpoint keeps
    the messages from being decoded twice."""
    return checkpointed(totals.checked_ledger_rows(daily_totals_full_key(spark, data_dir)))


def upsert_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after adding this run's totals: matched rows incremented, new keys inserted."""
    return ledger.upsert_additive(stored_ledger(spark, data_dir), ledger_delta(spark, data_dir))


def upsert_row_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the upserted ledger tagged updated, inserted or untouched."""
    upserted = ledger.upsert_with_status(stored_ledger(spark, data_dir), ledger_delta(spark, data_dir))
    return upserted.select("date", "costumer", "account", "city", "value", "count", "status")


def adjust_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after the hand-filed corrections, applied in filing order."""
    return ledger.adjust_matching(stored_ledger(spark, data_dir), read_table(spark, data_dir, "ledger_adjustments"))


def adjustments_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections that change no ledger row, so their targets can be fixed."""
    return ledger.adjustments_unmatched(stored_ledger(spark, data_dir), read_table(spark, data_dir, "ledger_adjustments"))


def reconcile_ledger_messages(spark: SparkSession, data_dir: str, days: tuple[date, date] = MESSAGE_DAYS) -> DataFrame:
    """Stored ledger against totals recomputed from the messages, key by key, over the message days."""
    first, last = days
    in_days = F.col("date").between(F.lit(first), F.lit(last))
    stored = migrate_legacy_ledger(spark, data_dir).filter(in_days)
    recomputed = to_ledger_rows(spark, data_dir).filter(in_days)
    return audit.reconcile(stored, recomputed)


def net_flow_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money in, money out, net, transactions and active accounts per day."""
    return reports.net_flow_by_day(valid_transactions(spark, data_dir))


def account_statement(spark: SparkSession, data_dir: str, account: str = DEFAULT_STATEMENT_ACCOUNT) -> DataFrame:
    """One account's daily lines per customer and city, with counts and totals."""
    return reports.account_statement(daily_totals_full_key(spark, data_dir), account)


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running net balance per account over its transaction days."""
    return reports.running_balance(daily_totals(spark, data_dir))


def top_accounts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest accounts of each day by number of transactions."""
    return reports.top_accounts_per_day(daily_totals(spark, data_dir))


def approx_distinct_accounts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active accounts per day (sketch; exact for small days)."""
    return reports.approx_distinct_accounts(valid_transactions(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amounts per day."""
    return reports.approx_value_quantiles(valid_transactions(spark, data_dir))


def customer_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum per customer and day across the customer's accounts."""
    return reports.customer_day_totals(valid_transactions(spark, data_dir))


def window_totals_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per 30-second arrival window, account and transaction day."""
    return reports.window_totals(valid_transactions(spark, data_dir), "30 seconds")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions per arrival day by how many days late they came."""
    return audit.late_arrival_profile(valid_transactions(spark, data_dir))


def reject_rate_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inbox file: reject share and most frequent reason."""
    return audit.reject_rate_per_file(classified_messages(spark, data_dir))


def unusual_amounts(spark: SparkSession, data_dir: str, factor: int = 10, least_history: int = 10) -> DataFrame:
    """Transactions many times larger than what their account moved before."""
    return suspicious.unusual_amounts(checkpointed(single_transactions(spark, data_dir)), factor, least_history)
