"""Alerts on streams, corrected when late messages change them."""

from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txledger.operators.running import in_ranges, with_sums_before
from txledger.operators.validate import classify, valid_transactions
from txledger.schemas import TOTAL
from txledger.sources.tables import is_missing
from txledger.streaming.jobs import DEFAULT_TRIGGER, _overwrite, _with_trigger, latest_per_key

_DAY = ["account", "date"]
_OUTFLOW = "account string, date date, arrived_at timestamp, amount decimal(34,6), batch_id long"


def first_crossings(outflows: DataFrame, limit: str) -> DataFrame:
    """The instant at which the running sum of each account and day passes the
    limit, with the sum. Takes positive amounts (account, date, arrived_at, amount)."""
    instants = outflows.groupBy(*_DAY, "arrived_at").agg(F.sum("amount").cast(TOTAL).alias("amount"))
    sums = with_sums_before(in_ranges(instants, _DAY, ["arrived_at"]), _DAY, ["arrived_at"], ["amount"])
    most, outflow = F.lit(Decimal(limit)), F.col("amount_before") + F.col("amount")
    return sums.where(((F.col("rows_before") == 0) | (F.col("amount_before") <= most)) & (outflow > most)).select(
        *_DAY, F.col("arrived_at").alias("crossed_at"), outflow.cast(TOTAL).alias("outflow"))


def _without_known(crossings: DataFrame, alerts_out: str, batch_id: int) -> DataFrame:
    """Crossings that earlier batches gave no alert of, or another one."""
    try:
        earlier = crossings.sparkSession.read.parquet(alerts_out).where(F.col("batch_id") < batch_id)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return crossings
    return crossings.join(read_alerts(earlier), [*_DAY, "crossed_at", "outflow"], "left_anti")


def start_outflow_alerts(messages: DataFrame, alerts_out: str, checkpoint: str, limit: str = "1000.00",
                         trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Write an alert for each account and day whose outflow (the sum of its
    negative values, in the order of arrival) passes the limit. An alert is
    written again only if earlier arrivals change it; `read_alerts` gives the
    last one of each account and day. The outflows of each batch are kept in
    `<alerts_out>-outflows`, where later batches find those of the accounts and
    days that they add to."""
    history = f"{alerts_out.rstrip('/')}-outflows"

    def apply(batch: DataFrame, batch_id: int) -> None:
        valid = valid_transactions(classify(batch), keep=("arrived_at",)).where("value < 0")
        _overwrite(valid.groupBy(*_DAY, "arrived_at").agg(F.sum(-F.col("value")).cast(TOTAL).alias("amount")), history, batch_id)
        known = batch.sparkSession.read.schema(_OUTFLOW).parquet(history).where(F.col("batch_id") <= batch_id)
        if batch_id:
            known = known.join(known.where(F.col("batch_id") == batch_id).select(*_DAY).distinct(), _DAY, "left_semi")
        _overwrite(_without_known(first_crossings(known, limit), alerts_out, batch_id), alerts_out, batch_id)

    return _with_trigger(messages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), trigger).start()


def read_alerts(alerts: DataFrame) -> DataFrame:
    """The alerts as they stand: the last one written for each account and day."""
    return latest_per_key(alerts, ["account", "date"])
