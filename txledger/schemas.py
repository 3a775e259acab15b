"""Column names, types and schemas shared by every job."""

from pyspark.sql import types as T

# Fields a transaction message may carry; `costumer` is the spelling used on the wire
# and in the ledger table, kept so existing producers and tables still fit.
MESSAGE_FIELDS = ("date", "costumer", "account", "value", "city", "key")

# Reject reasons, in the order they are tested: the first that applies wins.
REJECT_REASONS = ("malformed", "unknown_field", "bad_type", "missing_field", "bad_value", "bad_date")

# Exact money types: amounts carry 6 decimals, sums widen to 34 digits, the ledger
# stores cents.
AMOUNT = T.DecimalType(24, 6)
TOTAL = T.DecimalType(34, 6)
CENTS = T.DecimalType(18, 2)

# Logical key of a ledger row.
LEDGER_KEY = ["account", "costumer", "date", "city"]
LEDGER_COLUMNS = ["date", "costumer", "account", "value", "count", "city"]

# Limits of the ledger table's text columns (characters).
LEDGER_TEXT_LIMITS = (("account", 15), ("costumer", 15), ("city", 100))

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("redelivered", T.BooleanType()),
    T.StructField("payload", T.StringType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("costumer", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("value", CENTS),
    T.StructField("count", T.LongType()),
    T.StructField("city", T.StringType()),
])

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("msg_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("date", T.DateType()),
    T.StructField("costumer", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("value", AMOUNT),
    T.StructField("city", T.StringType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("msg_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
])
