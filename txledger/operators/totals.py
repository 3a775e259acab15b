"""Counts and exact sums of valid transactions, and their shaping into ledger rows.

Every aggregate here is a plain `groupBy().agg()`: Spark combines partial
totals map-side before the shuffle, so a hot account or day costs one partial
row per task, not one row per message.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txledger.functions.money import stored_cents, to_cents
from txledger.functions.render import render_totals as render_totals_text
from txledger.functions.keys import account_day_label, label_account, label_date
from txledger.schemas import LEDGER_COLUMNS, LEDGER_KEY, LEDGER_TEXT_LIMITS, TOTAL


def _count_and_sum(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("value").cast(TOTAL).alias("value"),
    )


def daily_totals(transactions: DataFrame) -> DataFrame:
    """One row per (account, date): count and exact DECIMAL(34,6) sum."""
    return _count_and_sum(transactions, ["account", "date"]).select("account", "date", "count", "value")


def daily_totals_full_key(transactions: DataFrame) -> DataFrame:
    """One row per ledger key (account, costumer, date, city)."""
    return _count_and_sum(transactions, LEDGER_KEY).select(*LEDGER_KEY, "count", "value")


def merge_totals(*partials: DataFrame) -> DataFrame:
    """Combine partial full-key totals by adding counts and sums per key."""
    union = partials[0]
    for other in partials[1:]:
        union = union.unionByName(other)
    return union.groupBy(*LEDGER_KEY).agg(
        F.sum("count").cast("bigint").alias("count"),
        F.sum("value").cast(TOTAL).alias("value"),
    ).select(*LEDGER_KEY, "count", "value")


FILE_TOTAL_COLUMNS = ["source_file", *LEDGER_COLUMNS]


def file_totals(transactions: DataFrame) -> DataFrame:
    """Exact count and sum per inbox file and ledger key. The job fails on a
    sum that the ledger can't store."""
    total = F.sum("value").cast(TOTAL)
    sums = transactions.groupBy("source_file", *LEDGER_KEY).agg(F.count(F.lit(1)).alias("count"), total.alias("value"))
    return sums.withColumn("value", F.when(stored_cents(F.col("value")).isNotNull(), F.col("value"))).select(*FILE_TOTAL_COLUMNS)


def add_file_totals(totals: DataFrame, *also_by: str) -> DataFrame:
    """Ledger rows of totals per inbox file (which may come in parts): each
    file's total for a key is rounded to cents, then they are added up."""
    per_file = totals.groupBy("source_file", *also_by, *LEDGER_KEY).agg(stored_cents(F.sum("value")).alias("value"), F.sum("count").alias("count"))
    return per_file.groupBy(*LEDGER_KEY).agg(
        stored_cents(F.sum("value")).alias("value"), F.sum("count").cast("bigint").alias("count")
    ).select(*LEDGER_COLUMNS)


def to_ledger_rows(full_key_totals: DataFrame, precision: int = 18) -> DataFrame:
    """Totals as ledger rows, amounts rounded half away from zero to cents."""
    return full_key_totals.select(
        "date", "costumer", "account",
        to_cents(F.col("value"), precision).alias("value"),
        F.col("count").cast("bigint").alias("count"),
        "city",
    )


def fixed_key_ledger_rows(totals: DataFrame, costumer: str, city: str) -> DataFrame:
    """Ledger rows per (account, date) carrying one fixed customer and city, as
    the original persisting job stored them."""
    return totals.select(
        "date", F.lit(costumer).alias("costumer"), "account",
        to_cents(F.col("value")).alias("value"), F.col("count").cast("bigint").alias("count"),
        F.lit(city).alias("city"),
    )


def conform_to_ledger(full_key_totals: DataFrame, precision: int = 18) -> DataFrame:
    """Flag rows the ledger's columns cannot store: the first of value_overflow
    (rounded value wider than DECIMAL(precision,2)), account_too_long,
    costumer_too_long, city_too_long. Lengths count Unicode code points."""
    rounded = to_cents(F.col("value"), precision)
    violation = F.when(F.col("value").isNotNull() & rounded.isNull(), F.lit("value_overflow"))
    for column, limit in LEDGER_TEXT_LIMITS:
        violation = violation.when(F.length(column) > limit, F.lit(f"{column}_too_long"))
    return full_key_totals.select(
        *LEDGER_KEY, rounded.alias("value"), F.col("count").cast("bigint").alias("count"),
        violation.alias("violation"),
    )


def legacy_overflow(full_key_totals: DataFrame) -> DataFrame:
    """Rows the old narrow ledger (DECIMAL(9,2), 15 and 100 characters) rejects."""
    checked = conform_to_ledger(full_key_totals, precision=9)
    return checked.filter(F.col("violation").isNotNull()).select(*LEDGER_KEY, "violation")


def checked_ledger_rows(full_key_totals: DataFrame, precision: int = 18, text_limits: bool = False) -> DataFrame:
    """Ledger rows for a write: like `to_ledger_rows`, but the job fails on the
    first row whose rounded value does not fit DECIMAL(precision,2) instead of
    storing a null. With `text_limits`, also on text longer than the old
    table's columns (for writes into such a table)."""
    checked = conform_to_ledger(full_key_totals, precision)
    violation = F.col("violation")
    if not text_limits:
        violation = F.when(violation == F.lit("value_overflow"), violation)
    message = F.concat(F.lit("ledger row does not fit ("), violation, F.lit("): account "),
                       F.coalesce(F.col("account"), F.lit("null")), F.lit(" on "), F.col("date").cast("string"))
    value = F.when(violation.isNotNull(), F.raise_error(message)).otherwise(F.col("value"))
    return checked.select("date", "costumer", "account", value.cast(f"decimal({precision},2)").alias("value"), "count", "city")


def with_account_day_label(totals: DataFrame) -> DataFrame:
    """Each account-day total with its account_yyyy-MM-dd label."""
    return totals.select("account", "date", account_day_label(F.col("account"), F.col("date")).alias("label"))


def split_labels(labels: DataFrame) -> DataFrame:
    """Each distinct label with the account and day it was built from."""
    distinct = labels.select("label").distinct()
    return distinct.select("label", label_account(F.col("label")).alias("account"), label_date(F.col("label")).alias("date"))


def render_totals(totals: DataFrame) -> DataFrame:
    """Each account-day total as the text {"count":N, "sum":S}."""
    return totals.select("account", "date", render_totals_text(F.col("count"), F.col("value")).alias("totals_json"))
