"""Read the Parquet tables a ledger deployment keeps side by side in one folder."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES = ("tx_messages", "landing_files", "daily_ledger", "ledger_adjustments", "applied_files")


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives in the folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table as a DataFrame; Catalyst prunes columns and pushes filters
    into the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue messages table."""
    return read_table(spark, data_dir, "tx_messages")


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"
