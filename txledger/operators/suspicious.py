"""Transactions that cancel each other, and those that are unusually large.

Both take transactions with `msg_id`, `arrived_at`, `account`, `date` and
`value`, one for each message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txledger.operators.running import in_ranges, with_sums_before
from txledger.schemas import TOTAL
from txledger.session import checkpointed


def _moved_both_ways(transactions: DataFrame) -> DataFrame:
    """Accounts and amounts that were moved with either sign."""
    amounts = transactions.groupBy(F.col("account").alias("both_account"), F.abs("value").alias("both_size"))
    signs = amounts.agg(F.bool_or(F.col("value") > 0).alias("in"), F.bool_or(F.col("value") < 0).alias("out"))
    return signs.where(F.col("in") & F.col("out")).select("both_account", "both_size")


def match_reversals(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of a transaction and the later one that reverses it, and the
    transactions left over.

    A transaction reverses the earliest open one of the same account with the
    opposite value. All open transactions of an account and amount have the same
    sign, so the running sum of signs tells whether one opens or reverses, and
    the n-th reversal settles the n-th opening.

    Only amounts that an account moved both ways can hold pairs. All other
    transactions are left over, and are neither sorted nor numbered."""
    keys, order = ["account", "size"], ["arrived_at", "msg_id"]
    columns = ["msg_id", "arrived_at", "account", "date", "value"]
    both_ways = _moved_both_ways(transactions)
    same = F.col("account").eqNullSafe(F.col("both_account")) & (F.abs("value") == F.col("both_size"))
    # Stored, since it is read for the pairs and for what is left over.
    known = checkpointed(transactions.where("value is not null").join(both_ways, same, "left").select(*columns, F.col("both_size").isNotNull().alias("both_ways")))
    moved = known.where("both_ways").select(*columns, F.abs("value").alias("size"), F.signum("value").cast("bigint").alias("sign"))
    signed = with_sums_before(in_ranges(moved, keys, order), keys, order, ["sign"])
    role = signed.withColumn("opens", (F.col("sign_before") * F.col("sign") >= 0).cast("bigint"))
    counted = with_sums_before(role, keys, order, ["opens"])
    number = F.when(F.col("opens") == 1, F.col("opens_before")).otherwise(F.col("rows_before") - F.col("opens_before"))
    numbered = counted.withColumn("number", number)
    openings, place = numbered.where("opens = 1"), [*keys, "number"]
    reversals = numbered.where("opens = 0").select(*place, F.col("msg_id").alias("reversal_id"), F.col("arrived_at").alias("reversal_at"),
                                                   F.lit(True).alias("settled"))
    # Stored, since both results are read from it.
    matched = checkpointed(openings.join(reversals, place, "left").select(*columns, "reversal_id", "reversal_at", "settled"))
    pairs = matched.where("settled").select(F.col("msg_id").alias("original_id"), "reversal_id", "account", "value",
                                            F.col("arrived_at").alias("original_at"), "reversal_at")
    left = matched.where("settled is null").select(*columns)
    return pairs, left.unionByName(known.where("not both_ways").select(*columns))


def unusual_amounts(transactions: DataFrame, factor: int = 10, least_history: int = 10) -> DataFrame:
    """Transactions of more than `factor` times the mean size of all that their
    account moved at earlier instants, if those were at least `least_history`."""
    sized = transactions.withColumn("size", F.abs("value"))
    keys, order = ["account"], ["arrived_at"]
    instants = sized.groupBy("account", "arrived_at").agg(F.count(F.lit(1)).alias("moved"), F.sum("size").cast(TOTAL).alias("total"), F.max("size").alias("largest"))
    history = with_sums_before(in_ranges(instants, keys, order), keys, order, ["moved", "total"])
    above = lambda size: F.col(size) * F.col("moved_before") > F.col("total_before") * F.lit(factor)
    # Few instants have a large enough transaction: only those are joined.
    few = history.where(F.col("moved_before") >= least_history).where(above("largest")).select("account", "arrived_at", "moved_before", "total_before")
    return sized.join(few, ["account", "arrived_at"]).where(above("size")).select(
        "msg_id", "account", "arrived_at", "date", "value", F.col("moved_before").cast("bigint").alias("earlier"), F.col("total_before").cast(TOTAL).alias("earlier_total"))
