"""Ledger stores: create, write twice, read back; empty ledgers included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from txledger.schemas import LEDGER_SCHEMA
from txledger.sources.jdbc import JdbcLedger, private_database_url
from txledger.sources.ledger_store import ParquetLedger
from txledger.streaming.source import kafka_message_stream


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), LEDGER_SCHEMA)


def test_parquet_ledger_round_trip(spark, tmp_path):
    ledger = ParquetLedger(spark, str(tmp_path / "ledger")).create()
    assert ledger.read().count() == 0
    assert ledger.read().schema == LEDGER_SCHEMA
    delta = _rows(spark, (dt.date(2018, 2, 20), "Math", "A", Decimal("12.00"), 1, "Fortaleza"))
    ledger.write_batch(delta, "s", 0)
    ledger.write_batch(delta, "s", 0)  # a replay replaces its first attempt
    ledger.write_batch(delta, "s", 1)
    assert [(r.value, r["count"]) for r in ledger.read().collect()] == [(Decimal("24.00"), 2)]
    with pytest.raises(AnalysisException):
        ParquetLedger(spark, str(tmp_path / "ledger")).create()  # an existing base is kept


def test_parquet_ledger_keeps_stored_rows(spark, tmp_path):
    stored = _rows(spark, (dt.date(2018, 5, 5), None, "opa", None, 1, None),
                   (dt.date(2018, 5, 5), None, "opa", None, 1, None))
    ledger = ParquetLedger(spark, str(tmp_path / "ledger")).create(base=stored)
    assert ledger.read().count() == 2


def test_jdbc_ledger_round_trip(spark):
    ledger = JdbcLedger(spark, private_database_url()).create()
    assert ledger.read().count() == 0
    delta = _rows(spark, (dt.date(2018, 2, 20), "Math", "A", Decimal("12.00"), 1, "Fortaleza"))
    assert ledger.merge_batch(delta, "s", 0)
    assert not ledger.merge_batch(delta, "s", 0)
    assert ledger.merge_batch(delta, "s", 1)
    assert [(r.value, r["count"]) for r in ledger.read().collect()] == [(Decimal("24.00"), 2)]


def test_kafka_source_needs_its_connector(spark):
    try:
        stream = kafka_message_stream(spark, "localhost:9092", "transactions")
    except Exception as error:  # the connector is not on this classpath
        assert "kafka" in str(error).lower()
    else:
        assert stream.columns == ["msg_id", "source_file", "arrived_at", "redelivered", "payload"]
