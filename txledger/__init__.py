"""Daily ledger of JSON money transactions on Spark.

Messages arrive as JSON text (from a queue, an inbox folder or dropped backfill
files). They are decoded, validated, set aside with a reason when bad, counted
and summed exactly per account and day, and added to a ledger kept as Parquet
or in a relational table. Batch and streaming jobs share the same DataFrame
operators.
"""

__version__ = "0.1.0"
