"""Names that are spelled in several ways: in case, outer white space or Unicode form."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from txledger.schemas import TOTAL

NAME_COLUMNS = ["account", "costumer", "city"]


@F.pandas_udf(StringType())
def plain_name(texts: pd.Series) -> pd.Series:
    """A text composed (NFC), without white space at its ends, in lower case."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text).strip().lower(), na_action="ignore")


def spellings(totals: DataFrame) -> DataFrame:
    """Every stored spelling in the name columns of per-key totals: field,
    spelling, transactions, and the name shown for it, which is the spelling
    that most transactions carry (the first by code points of equally frequent
    ones). Only the different texts are normalised."""
    texts = F.explode(F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("spelling")) for c in NAME_COLUMNS))).alias("text")
    stored = totals.select(texts, "count").groupBy("text.field", "text.spelling").agg(F.sum("count").alias("transactions"))
    named = stored.withColumn("name", plain_name("spelling"))
    # min(struct) is combined before the shuffle, however many spellings a name has.
    shown = named.groupBy("field", "name").agg(F.min(F.struct(-F.col("transactions"), F.col("spelling"))).alias("best"))
    return named.join(shown, ["field", "name"]).select("field", "spelling", "transactions", F.col("best.spelling").alias("shown"))


def merge_spellings(totals: DataFrame, names: DataFrame) -> DataFrame:
    """Per-key totals with the spellings of each name merged into the one that
    `names` (a stored table of `spellings`) shows, and the number of stored
    (account, costumer, city) texts in each."""
    for column in NAME_COLUMNS:
        # A name with one spelling keeps it, so only changed spellings are joined.
        changed = names.where((F.col("field") == column) & (F.col("spelling") != F.col("shown"))).select(F.col("spelling").alias(column), "shown")
        totals = totals.join(changed, column, "left").withColumn(column, F.coalesce("shown", column)).drop("shown")
    merged = totals.groupBy(*NAME_COLUMNS, "date").agg(
        F.sum("count").cast("bigint").alias("count"), F.sum("value").cast(TOTAL).alias("value"), F.count(F.lit(1)).alias("spellings"))
    return merged.select("account", "costumer", "date", "city", "count", "value", "spellings")
