"""A ledger kept as tables bucketed by its key, in the session's catalog.

Rows of a key always lie in the same bucket. An upsert therefore shuffles only
the batch's totals, however large the ledger is, and writes each bucket once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txledger.functions.money import stored_cents
from txledger.schemas import CENTS, LEDGER_COLUMNS, LEDGER_KEY

BUCKETS = 64


def _save(rows: DataFrame, table: str, buckets: int) -> DataFrame:
    rows.write.bucketBy(buckets, *LEDGER_KEY).sortBy(*LEDGER_KEY).mode("errorifexists").saveAsTable(table)
    return rows.sparkSession.table(table)


def create_bucketed(ledger: DataFrame, table: str, buckets: int = BUCKETS) -> DataFrame:
    """Store a ledger's rows as they are (nulls and repeated keys kept) in a new
    table. About a gigabyte a bucket is a good size."""
    rows = ledger.select("date", "costumer", "account", F.col("value").cast(CENTS).alias("value"), F.col("count").cast("bigint").alias("count"), "city")
    return _save(rows.repartition(buckets, *LEDGER_KEY), table, buckets)


def upsert_bucketed(ledger: DataFrame, delta: DataFrame, table: str, buckets: int = BUCKETS) -> DataFrame:
    """Add a batch's totals (one row for each key) to a bucketed ledger and store
    the result as a new table with as many buckets. The old one stays, for
    readers that are still at it.

    The matching is that of an additive upsert. One outer join does all of it:
    a null key part never matches, each copy of a repeated key is incremented,
    and totals that match nothing are new rows."""
    delta = delta.select(*LEDGER_KEY, F.col("value").alias("added"), F.col("count").alias("added_count")).repartition(buckets, *LEDGER_KEY)
    joined = ledger.withColumn("stored", F.lit(True)).join(delta.hint("merge"), LEDGER_KEY, "full_outer")
    value = F.when(F.col("stored").isNull(), F.col("added")).when(F.col("added_count").isNull(), F.col("value")).otherwise(stored_cents(F.col("value") + F.col("added")))
    count = F.coalesce("count", F.lit(0)) + F.coalesce("added_count", F.lit(0))
    rows = joined.withColumns({"value": value.cast(CENTS), "count": count.cast("bigint")}).select(*LEDGER_COLUMNS)
    return _save(rows, table, buckets)
