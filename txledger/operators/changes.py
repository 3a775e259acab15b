"""What a batch changes in a ledger, inbox file by inbox file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txledger.functions.money import stored_cents
from txledger.operators.running import in_ranges, with_sums_before
from txledger.schemas import CENTS, LEDGER_KEY


def ledger_changes(ledger: DataFrame, file_totals: DataFrame) -> DataFrame:
    """One row for each inbox file and key, with the key's ledger row before and
    after that file's rounded total is added.

    Files are applied in the order of their names. `ledger`, with one row for
    each key, is how it stood before the batch; a value stored as null stays
    null. `file_totals` hold whole files."""
    order = ["source_file"]
    added = file_totals.withColumn("value", stored_cents(F.col("value")))
    sums = with_sums_before(in_ranges(added, LEDGER_KEY, order), LEDGER_KEY, order, ["value", "count"])
    stored = ledger.select(*LEDGER_KEY, F.col("value").alias("stored_value"), F.col("count").alias("stored_count"))
    known = F.col("stored_count").isNotNull()
    before = F.when(known, F.col("stored_value")).otherwise(F.lit(0)) + F.col("value_before")
    counted = F.coalesce("stored_count", F.lit(0)) + F.col("count_before")
    exists = known | (F.col("rows_before") > 0)
    return sums.join(stored, LEDGER_KEY, "left").select(
        "source_file", *LEDGER_KEY, F.when(exists, F.lit("update")).otherwise(F.lit("insert")).alias("op"),
        F.when(exists, stored_cents(before)).cast(CENTS).alias("value_before"), F.when(exists, counted).cast("bigint").alias("count_before"),
        stored_cents(before + F.col("value")).alias("value_after"), (counted + F.col("count")).cast("bigint").alias("count_after"))
