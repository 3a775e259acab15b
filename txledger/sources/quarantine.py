"""Rejected messages with a life cycle: they wait in quarantine until rules are
relaxed, and leave it once they have been replayed.

    <rejects>/batch_id=<n>/            what a stream sets aside, batch by batch
    <rejects>-replays/version=<n>/     what was left after the n-th replay
    <rejects>-replays/done             one row for each finished replay
"""

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txledger.operators.totals import checked_ledger_rows, daily_totals_full_key
from txledger.operators.validate import classify, reject_messages, valid_transactions
from txledger.schemas import REJECT_SCHEMA
from txledger.session import checkpointed
from txledger.sources.ledger_store import ParquetLedger
from txledger.sources.tables import is_missing


class Quarantine:
    """The rejects that one stream writes to a folder."""

    def __init__(self, spark: SparkSession, rejects: str):
        self.spark, self.rejects, self.replays = spark, rejects.rstrip("/"), f"{rejects.rstrip('/')}-replays"

    def _table(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], schema)

    def _last_replay(self) -> tuple[int, int]:
        """Number of the last finished replay, and the last batch it judged."""
        done = self._table(f"{self.replays}/done", "version long, batch_id long")
        last = done.agg(F.max(F.struct("version", "batch_id"))).first()[0]
        return (last["version"], last["batch_id"]) if last else (0, -1)

    def _waiting(self) -> DataFrame:
        version, judged = self._last_replay()
        columns = ["batch_id", *REJECT_SCHEMA.fieldNames()]
        newer = self._table(self.rejects, "batch_id long, msg_id string, source_file string, payload string, reason string").where(F.col("batch_id") > judged)
        if not version:
            return newer.select(*columns)
        left = self.spark.read.parquet(f"{self.replays}/version={version}").withColumn("batch_id", F.lit(judged))
        return left.select(*columns).unionByName(newer.select(*columns))

    def read(self) -> DataFrame:
        """The messages in quarantine now."""
        return self._waiting().drop("batch_id")

    def replay_unknown_fields(self, ledger: ParquetLedger) -> int:
        """Judge messages refused for unknown fields again, with such fields
        ignored, and add those now valid to the ledger as one batch. The others
        stay, under the next reason that applies. Returns how many left.

        The ledger's batch is numbered by the replay and the replay counts as
        finished only at the end, so one that failed half-way can be repeated."""
        version = self._last_replay()[0] + 1
        waiting = checkpointed(self._waiting())
        refused = F.col("reason") == "unknown_field"
        judged = checkpointed(classify(waiting.where(refused).drop("reason"), accept_unknown=True))
        valid = valid_transactions(judged, keep=("msg_id",))
        stream = "replay-" + hashlib.sha256(self.rejects.encode()).hexdigest()[:16]
        ledger.write_batch(checked_ledger_rows(daily_totals_full_key(valid)), stream, version)
        columns = REJECT_SCHEMA.fieldNames()
        left = waiting.where(~refused).select(*columns).unionByName(reject_messages(judged).select(*columns))
        left.write.mode("overwrite").parquet(f"{self.replays}/version={version}")
        last = waiting.agg(F.coalesce(F.max("batch_id"), F.lit(-1)).cast("long").alias("batch_id"))
        last.select(F.lit(version).cast("long").alias("version"), "batch_id").write.mode("append").parquet(f"{self.replays}/done")
        return valid.count()
