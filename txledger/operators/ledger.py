"""Ledger operators: read, migrate, audit and additive upserts.

The ledger key is (account, costumer, date, city). Matching between a ledger
and a delta uses SQL equality: a null key part never matches, and every stored
copy of a duplicated key is incremented. Deltas built from messages never hold
nulls in their keys (a missing customer or city reads '').

Upserts are a LEFT join of the ledger to the delta (one row per delta key) plus
the delta keys that match nothing. The ledger side of a left join may be split
by adaptive execution when one key is hot; the anti join runs against distinct
matchable ledger keys, which a map-side aggregate has already collapsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txledger.functions.money import stored_cents
from txledger.schemas import CENTS, LEDGER_COLUMNS, LEDGER_KEY


def collapse_keys(ledger: DataFrame) -> DataFrame:
    """One row per key, null equal to null: summed counts, sum of non-null
    values (null when all are null)."""
    return ledger.groupBy(*LEDGER_KEY).agg(
        F.sum("value").cast(CENTS).alias("value"),
        F.sum("count").cast("bigint").alias("count"),
    ).select(*LEDGER_COLUMNS)


def migrate_legacy(ledger: DataFrame) -> DataFrame:
    """Old narrow ledger into the new layout: null customer and city become
    '', one row per key, BIGINT counts and DECIMAL(18,2) values."""
    filled = ledger.withColumn("costumer", F.coalesce("costumer", F.lit(""))).withColumn("city", F.coalesce("city", F.lit("")))
    return collapse_keys(filled)


def duplicate_keys(ledger: DataFrame) -> DataFrame:
    """Keys stored in more than one row, whether the copies agree, and their sums."""
    measures = F.struct(F.col("value"), F.col("count"))
    grouped = ledger.groupBy(*LEDGER_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(measures).alias("_lo"),
        F.max(measures).alias("_hi"),
        F.sum("value").cast(CENTS).alias("value_sum"),
        F.sum("count").cast("bigint").alias("count_sum"),
    )
    return grouped.filter(F.col("rows") > 1).select(
        *LEDGER_KEY, "rows", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical_rows"), "value_sum", "count_sum"
    )


def day_summary(ledger: DataFrame) -> DataFrame:
    """Per stored day: rows, distinct accounts, summed count, net of non-null values, rows without a value."""
    return ledger.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("account").alias("accounts"),
        F.sum("count").cast("bigint").alias("count"),
        F.sum("value").cast(CENTS).alias("value"),
        F.sum(F.col("value").isNull().cast("int")).cast("bigint").alias("null_values"),
    )


def _delta_side(delta: DataFrame) -> DataFrame:
    return delta.select(*LEDGER_KEY, F.col("value").alias("_d_value"), F.col("count").alias("_d_count"), F.lit(True).alias("_hit"))


def _added(ledger_col: str, delta_col: str, to_type) -> Column:
    added = F.col(ledger_col) + F.col(delta_col)
    return stored_cents(added) if to_type == CENTS else added.cast(to_type)


def _matchable_keys(ledger: DataFrame) -> DataFrame:
    present = ledger.select(*LEDGER_KEY)
    for column in LEDGER_KEY:
        present = present.filter(F.col(column).isNotNull())
    return present.distinct()


def increment_matched(ledger: DataFrame, delta: DataFrame) -> DataFrame:
    """Ledger rows whose key equals a delta key, with the delta added."""
    joined = ledger.join(_delta_side(delta), LEDGER_KEY, "inner")
    return joined.select(
        "date", "costumer", "account",
        _added("value", "_d_value", CENTS).alias("value"),
        _added("count", "_d_count", "bigint").alias("count"),
        "city",
    )


def insert_unmatched(ledger: DataFrame, delta: DataFrame) -> DataFrame:
    """Delta rows whose key matches no ledger row."""
    return delta.join(_matchable_keys(ledger), LEDGER_KEY, "left_anti").select(*LEDGER_COLUMNS)


def upsert_with_status(ledger: DataFrame, delta: DataFrame) -> DataFrame:
    """The ledger after one additive upsert, each row tagged updated, inserted
    or untouched."""
    joined = ledger.join(_delta_side(delta), LEDGER_KEY, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    kept = joined.select(
        "date", "costumer", "account",
        F.when(hit, _added("value", "_d_value", CENTS)).otherwise(F.col("value").cast(CENTS)).alias("value"),
        F.when(hit, _added("count", "_d_count", "bigint")).otherwise(F.col("count").cast("bigint")).alias("count"),
        "city",
        F.when(hit, F.lit("updated")).otherwise(F.lit("untouched")).alias("status"),
    )
    inserted = insert_unmatched(ledger, delta).withColumn("status", F.lit("inserted"))
    return kept.unionByName(inserted)


def upsert_additive(ledger: DataFrame, delta: DataFrame) -> DataFrame:
    """The ledger after one additive upsert of `delta` (one row per key)."""
    return upsert_with_status(ledger, delta).select(*LEDGER_COLUMNS)


def upsert_summed(ledger: DataFrame, delta: DataFrame) -> DataFrame:
    """Like `upsert_additive`, with each side read once. It suits a delta that is
    still to be summed up, which is more work than shuffling the ledger's rows."""
    joined = ledger.withColumn("_stored", F.lit(True)).join(_delta_side(delta), LEDGER_KEY, "full_outer")

    def amount(column: str, to_type) -> Column:
        added = F.when(F.col("_stored").isNull(), F.col(f"_d_{column}")).when(F.col("_hit"), _added(column, f"_d_{column}", to_type))
        return added.otherwise(F.col(column)).cast(to_type).alias(column)

    return joined.select("date", "costumer", "account", amount("value", CENTS), amount("count", "bigint"), "city")


def _tagged(df: DataFrame, tag: str) -> DataFrame:
    return df.select(
        *[F.col(c) for c in df.columns if not c.startswith("_a_")],
        *[F.col(c).alias(f"{c}{tag}") for c in df.columns if c.startswith("_a_")],
    )


def _adjustment_match(rows: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Per ledger row: summed changes of the adjustments that target it, and how
    many of those append a copy. Adjustments are first summed per target, so
    each join side has one row per target and no ledger row fans out."""
    targets = adjustments.filter(F.col("account").isNotNull() & F.col("costumer").isNotNull() & F.col("date").isNotNull())
    summed = targets.groupBy("account", "costumer", "date", "city").agg(
        F.sum("value").alias("_a_value"),
        F.sum("count").cast("bigint").alias("_a_count"),
        F.sum(F.col("append_copy").cast("int")).cast("int").alias("_a_copies"),
    )
    one_city = summed.filter(F.col("city").isNotNull())
    any_city = summed.filter(F.col("city").isNull()).drop("city")
    matched = rows.join(_tagged(one_city, "_1"), ["account", "costumer", "date", "city"], "left")
    matched = matched.join(_tagged(any_city, "_2"), ["account", "costumer", "date"], "left")
    zero = F.lit(0)
    return matched.select(
        *rows.columns,
        (F.coalesce("_a_value_1", zero) + F.coalesce("_a_value_2", zero)).alias("_adj_value"),
        (F.coalesce("_a_count_1", zero) + F.coalesce("_a_count_2", zero)).alias("_adj_count"),
        (F.coalesce("_a_copies_1", zero) + F.coalesce("_a_copies_2", zero)).alias("_adj_copies"),
        (F.col("_a_count_1").isNotNull() | F.col("_a_count_2").isNotNull()).alias("_adj_hit"),
    )


def adjust_matching(ledger: DataFrame, adjustments: DataFrame) -> DataFrame:
    """The ledger after applying hand-filed corrections one at a time in
    ascending adj_id.

    An adjustment changes every current row with its account, costumer and
    date (and its city, unless that is null). The key of a row never changes,
    so every adjustment that meets a stored row also meets all copies made
    from it, before or after: each stored row ends up changed by the sum of
    its matching adjustments, and each matching adjustment with append_copy
    doubles the row's copies. That closed form gives the sequential result
    without a per-adjustment loop: one aggregate of the adjustments, two left
    joins and an explode."""
    matched = _adjustment_match(ledger, adjustments)
    hit = F.col("_adj_hit")
    value = F.when(hit, (F.col("value") + F.col("_adj_value")).cast(CENTS)).otherwise(F.col("value").cast(CENTS))
    count = F.when(hit, (F.col("count") + F.col("_adj_count")).cast("bigint")).otherwise(F.col("count").cast("bigint"))
    copies = F.array_repeat(F.lit(1), F.pow(F.lit(2), F.col("_adj_copies")).cast("int"))
    return matched.select(
        "date", "costumer", "account", value.alias("value"), count.alias("count"), "city",
        F.explode(copies).alias("_copy"),
    ).drop("_copy")


def adjustments_unmatched(ledger: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Adjustments that change no ledger row when their turn comes. Copies keep
    the key of the row they came from, so this is the adjustments whose target
    matches no stored row; a null account or costumer never matches."""
    keys4 = ledger.select("account", "costumer", "date", "city").distinct()
    keys3 = ledger.select("account", "costumer", "date").distinct()
    columns = ["adj_id", "account", "costumer", "date", "city"]
    one_city = adjustments.filter(F.col("city").isNotNull()).join(keys4, ["account", "costumer", "date", "city"], "left_anti")
    any_city = adjustments.filter(F.col("city").isNull()).join(keys3, ["account", "costumer", "date"], "left_anti")
    return one_city.select(*columns).unionByName(any_city.select(*columns))


def fold_into(base: DataFrame, delta: DataFrame) -> DataFrame:
    """One row per key of either side (both one row per key, no null key
    parts): counts added, values added with a null base value staying null.
    A union and one aggregate, so no side is shuffled twice and a hot key is
    combined map-side."""
    tagged = base.select(*LEDGER_COLUMNS, F.col("value").isNull().alias("_null_base")).unionByName(
        delta.select(*LEDGER_COLUMNS, F.lit(False).alias("_null_base")))
    folded = tagged.groupBy(*LEDGER_KEY).agg(
        F.sum("value").alias("_value"), F.sum("count").cast("bigint").alias("count"), F.max("_null_base").alias("_null_base"))
    return folded.select(
        "date", "costumer", "account",
        F.when(F.col("_null_base"), F.lit(None)).otherwise(F.col("_value")).cast(CENTS).alias("value"),
        "count", "city",
    )
