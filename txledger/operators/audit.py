"""Data-quality and delivery audits over classified messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txledger.functions.json_fields import object_keys
from txledger.functions.keys import account_day_label
from txledger.functions.money import stored_cents
from txledger.functions.render import render_totals
from txledger.functions.time import utc_day
from txledger.schemas import CENTS, LEDGER_KEY, REJECT_REASONS, TOTAL


def reject_summary(rejects_with_arrival: DataFrame) -> DataFrame:
    """Rejects per UTC arrival day and reason, with distinct message ids."""
    return rejects_with_arrival.groupBy(utc_day(F.col("arrived_at")).alias("arrival_day"), "reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_distinct("msg_id").alias("distinct_messages"),
    )


def payload_field_profile(classified: DataFrame) -> DataFrame:
    """Top-level field names of JSON-object payloads: how many messages carry
    each (a repeated name counts once) and how many of those are valid."""
    objects = classified.filter(F.col("is_object"))
    names = objects.select(F.explode(F.array_distinct(object_keys(F.col("payload")))).alias("field"), F.col("reason").isNull().alias("_valid"))
    return names.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("_valid").cast("int")).cast("bigint").alias("valid_messages"),
    )


def repeated_ids(messages: DataFrame) -> DataFrame:
    """Message ids that stand on more than one row, as `repeated_id`. A join looks
    them up in a table in memory, so that the messages need not be sorted."""
    counts = messages.groupBy(F.col("msg_id").alias("repeated_id")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > 1).select("repeated_id").hint("shuffle_hash")


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once: copies, redelivery flags, distinct
    payloads (null counting as one value), arrival range and files. Only the
    ids of all messages are compared; payloads are read for repeated ids."""
    copies = messages.join(repeated_ids(messages), F.col("msg_id").eqNullSafe(F.col("repeated_id")), "left_semi")
    return copies.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.col("redelivered").cast("int")).cast("bigint").alias("redelivered_rows"),
        (F.count_distinct("payload") + F.max(F.col("payload").isNull().cast("int"))).cast("bigint").alias("distinct_payloads"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count_distinct("source_file").alias("files"),
    )


def first_delivery(valid_with_payload: DataFrame) -> DataFrame:
    """One valid row per msg_id: the earliest arrival, ties broken by the
    smallest payload text. A min over a struct is a map-side-combinable
    aggregate, so a message id repeated many times costs one row per task."""
    first = F.min(F.struct("arrived_at", "payload", "account", "date", "value")).alias("first")
    return valid_with_payload.groupBy("msg_id").agg(first).select(
        "msg_id", "first.arrived_at", "first.account", "first.date", "first.value"
    )


def late_transactions(valid: DataFrame) -> DataFrame:
    """Valid rows dated before their UTC arrival day, with days late."""
    arrival = utc_day(F.col("arrived_at"))
    return valid.filter(F.col("date") < arrival).select(
        "msg_id", "account", "date", arrival.alias("arrival_day"),
        F.datediff(arrival, F.col("date")).cast("int").alias("days_late"),
    )


def affected_days_per_file(classified: DataFrame) -> DataFrame:
    """Ledger days each inbox file changes; late when before the file's first
    UTC arrival day (taken over all its rows, valid or not)."""
    per_day = classified.groupBy("source_file", F.when(F.col("reason").isNull(), F.col("tx_date")).alias("date")).agg(
        F.min("arrived_at").alias("_first"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("transactions"),
    )
    file_first = F.min("_first").over(Window.partitionBy("source_file"))
    with_first = per_day.select("source_file", "date", "transactions", utc_day(file_first).alias("_arrival_day"))
    return with_first.filter(F.col("date").isNotNull()).select(
        "source_file", "date", "transactions", (F.col("date") < F.col("_arrival_day")).alias("late")
    )


def batch_metrics(classified: DataFrame) -> DataFrame:
    """Per inbox file: messages, valid, rejected, distinct ledger keys and
    distinct transaction dates among valid rows."""
    valid = F.col("reason").isNull()
    key = F.struct(F.col("f_account"), F.coalesce("f_costumer", F.lit("")), F.col("tx_date"), F.coalesce("f_city", F.lit("")))
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(valid, F.lit(1))).alias("valid"),
        F.count(F.when(~valid, F.lit(1))).alias("rejected"),
        F.count_distinct(F.when(valid, key)).alias("keys"),
        F.count_distinct(F.when(valid, F.col("tx_date"))).alias("dates"),
    )


def file_key_totals(valid: DataFrame) -> DataFrame:
    """Totals per (source_file, ledger key), rounded to cents per file: the
    amount one inbox file adds to one ledger row."""
    return valid.groupBy("source_file", *LEDGER_KEY).agg(
        F.count(F.lit(1)).alias("count"),
        stored_cents(F.sum("value")).alias("value"),
    )


def surplus_applications(applied_files: DataFrame) -> DataFrame:
    """Inbox files applied under more than one (stream_id, batch_id), with the
    number of surplus applications."""
    runs = applied_files.groupBy("source_file").agg(F.count_distinct("stream_id", "batch_id").alias("_runs"))
    return runs.filter(F.col("_runs") > 1).select("source_file", (F.col("_runs") - 1).alias("surplus"))


def double_applied_corrections(valid: DataFrame, applied_files: DataFrame) -> DataFrame:
    """Amounts to subtract per ledger key: for every file applied k > 1 times,
    (k - 1) times that file's rounded total for the key. Of `valid`, only the
    transactions of such files count."""
    scaled = file_key_totals(valid).join(surplus_applications(applied_files), "source_file")
    return scaled.groupBy(*LEDGER_KEY).agg(
        (F.sum(F.col("value") * F.col("surplus"))).cast(CENTS).alias("value"),
        F.sum(F.col("count") * F.col("surplus")).cast("bigint").alias("count"),
    )


def reconcile(ledger_rows: DataFrame, message_rows: DataFrame) -> DataFrame:
    """Key-by-key comparison of two one-row-per-key ledgers."""
    left = ledger_rows.select(*LEDGER_KEY, F.col("value").alias("ledger_value"), F.col("count").alias("ledger_count"), F.lit(True).alias("_l"))
    right = message_rows.select(*LEDGER_KEY, F.col("value").alias("message_value"), F.col("count").alias("message_count"), F.lit(True).alias("_m"))
    both = left.join(right, LEDGER_KEY, "full_outer")
    same = F.col("ledger_value").eqNullSafe(F.col("message_value")) & (F.col("ledger_count") == F.col("message_count"))
    status = (
        F.when(F.col("_m").isNull(), F.lit("ledger_only"))
        .when(F.col("_l").isNull(), F.lit("messages_only"))
        .when(same, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return both.select(*LEDGER_KEY, "ledger_value", "ledger_count", "message_value", "message_count", status.alias("status"))


def stream_totals_with_labels(valid: DataFrame) -> DataFrame:
    """Per (source_file, account, date) totals of one batch, labelled and
    rendered as the printing job shows them."""
    totals = valid.groupBy("source_file", "account", "date").agg(
        F.count(F.lit(1)).alias("count"), F.sum("value").cast(TOTAL).alias("value")
    )
    return totals.select(
        "source_file", "account", "date", "count", "value",
        account_day_label(F.col("account"), F.col("date")).alias("label"),
        render_totals(F.col("count"), F.col("value")).alias("totals_json"),
    )


# Lateness buckets, in days between a transaction's date and its arrival day.
LATENESS_BUCKETS = (("on_time", None, 0), ("1_day", 1, 1), ("2_7_days", 2, 7), ("8_30_days", 8, 30), ("over_30_days", 31, None))


def late_arrival_profile(valid: DataFrame) -> DataFrame:
    """Per UTC arrival day: valid transactions by how many days late they came
    (dated on or after the arrival day counts as on time)."""
    arrival = utc_day(F.col("arrived_at"))
    late = F.datediff(arrival, F.col("date"))
    counts = []
    for name, low, high in LATENESS_BUCKETS:
        test = F.lit(True)
        if low is not None:
            test = test & (late >= low)
        if high is not None:
            test = test & (late <= high)
        counts.append(F.count(F.when(test, F.lit(1))).alias(name))
    return valid.groupBy(arrival.alias("arrival_day")).agg(F.count(F.lit(1)).alias("transactions"), *counts)


def reject_rate_per_file(classified: DataFrame) -> DataFrame:
    """Per inbox file: messages, rejects, their share, and the most frequent
    reject reason (ties go to the reason tested first)."""
    per_reason = classified.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("n"))
    order = F.array_position(F.array(*[F.lit(r) for r in REJECT_REASONS]), F.col("reason"))
    top = F.max_by(F.col("reason"), F.struct(F.when(F.col("reason").isNotNull(), F.col("n")), -order))
    per_file = per_reason.groupBy("source_file").agg(
        F.sum("n").alias("messages"),
        F.sum(F.when(F.col("reason").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("rejects"),
        top.alias("top_reason"),
    )
    return per_file.select(
        "source_file", "messages", "rejects",
        (F.col("rejects") / F.col("messages")).alias("reject_share"),
        F.when(F.col("rejects") > 0, F.col("top_reason")).alias("top_reason"),
    )
