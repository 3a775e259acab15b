"""Streaming jobs over a three-file inbox, one file per batch, including a
failed batch that is replayed after a restart."""

import datetime as dt
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txledger.schemas import MESSAGE_SCHEMA
from txledger.sources.jdbc import JdbcLedger, private_database_url
from txledger.sources.ledger_store import ParquetLedger
from txledger.streaming import jobs
from txledger.streaming.source import dropped_file_stream, message_stream, text_message_stream

# (inbox file, account, day, amount); the last message of f2 is a late record.
BATCHES = [
    ("f0", [("A", "2018-02-20", "12"), ("B", "2018-02-20", "14"), ("A", "2018-02-20", "3")]),
    ("f1", [("A", "2018-02-20", "-5"), ("A", "2018-02-21", "1.5")]),
    ("f2", [("B", "2018-02-20", "6"), ("A", "2018-02-19", "0.25"), ("A", "2018-02-19", "not json")]),
]

FINAL_LEDGER = {
    ("A", "2018-02-19"): (Decimal("0.25"), 1),
    ("A", "2018-02-20"): (Decimal("10.00"), 3),
    ("A", "2018-02-21"): (Decimal("1.50"), 1),
    ("B", "2018-02-20"): (Decimal("20.00"), 2),
}


@pytest.fixture
def inbox(spark, tmp_path):
    folder = str(tmp_path / "inbox")
    arrival = dt.datetime(2018, 2, 21, 12, 0, 0)
    for n, (name, messages) in enumerate(BATCHES):
        rows = []
        for i, (account, day, amount) in enumerate(messages):
            payload = "{" if amount == "not json" else f'{{"date":"{day}","account":"{account}","value":{amount}}}'
            rows.append((f"{name}-{i}", name, arrival + dt.timedelta(minutes=n), False, payload))
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)  # files are taken in modification-time order
    return folder


def _stream(spark, inbox):
    return message_stream(spark, inbox, max_files_per_trigger=1)


def _as_map(df):
    return {(r.account, str(r.date)): (r.value, r["count"]) for r in df.collect()}


def test_batch_totals_do_not_carry_over(spark, inbox, tmp_path):
    out, ckpt = str(tmp_path / "totals"), str(tmp_path / "ckpt")
    jobs.await_done(jobs.start_batch_totals(_stream(spark, inbox), out, ckpt, trigger="available"))
    rows = {(r.source_file, r.account, str(r.date)): (r["count"], r.value, r.label, r.totals_json)
            for r in spark.read.parquet(out).collect()}
    assert rows[("f0", "A", "2018-02-20")] == (2, Decimal("15.000000"), "A_2018-02-20", '{"count":2, "sum":15.000000}')
    assert rows[("f1", "A", "2018-02-20")][:2] == (1, Decimal("-5.000000"))
    assert rows[("f2", "A", "2018-02-19")][:2] == (1, Decimal("0.250000"))
    assert len(rows) == 6


def _ledger_run(spark, inbox, tmp_path, fail=None):
    ledger = ParquetLedger(spark, str(tmp_path / "ledger")).create()
    sinks = jobs.LedgerSinks(rejects=str(tmp_path / "rejects"), metrics=str(tmp_path / "metrics"))

    def start():
        return jobs.start_ledger(_stream(spark, inbox), ledger, str(tmp_path / "ckpt"), sinks, fail=fail, trigger="available")

    failures = jobs.run_with_restarts(start)
    return ledger, failures


def test_ledger_stream(spark, inbox, tmp_path):
    ledger, failures = _ledger_run(spark, inbox, tmp_path)
    assert not failures
    got = ledger.read()
    assert _as_map(got) == FINAL_LEDGER
    assert {r.costumer for r in got.collect()} == {""}
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert [(r.msg_id, r.reason) for r in rejects] == [("f2-2", "malformed")]
    metrics = spark.read.parquet(str(tmp_path / "metrics")).orderBy("batch").collect()
    assert [(m.messages, m.valid, m.rejected) for m in metrics] == [(3, 3, 0), (2, 2, 0), (3, 2, 1)]


@pytest.mark.parametrize("moment", ["before_write", "after_write"])
def test_ledger_stream_failed_batch_is_replayed_once(spark, inbox, tmp_path, moment):
    fail = jobs.FailOnce(batch_id=1, moment=moment, marker=str(tmp_path / "failed"))
    ledger, failures = _ledger_run(spark, inbox, tmp_path, fail)
    assert len(failures) == 1 and "batch 1" in failures[0]
    assert _as_map(ledger.read()) == FINAL_LEDGER


def test_jdbc_ledger_stream_with_replay(spark, inbox, tmp_path):
    ledger = JdbcLedger(spark, private_database_url()).create()
    sinks = jobs.LedgerSinks(rejects=str(tmp_path / "rejects"), metrics=str(tmp_path / "metrics"))
    fail = jobs.FailOnce(batch_id=1, moment="after_write", marker=str(tmp_path / "failed"))

    def start():
        return jobs.start_jdbc_ledger(_stream(spark, inbox), ledger, str(tmp_path / "ckpt"), sinks, fail=fail,
                                      trigger="available")

    failures = jobs.run_with_restarts(start)
    assert len(failures) == 1
    assert _as_map(ledger.read()) == FINAL_LEDGER


def test_running_totals_keep_state(spark, inbox, tmp_path):
    out = str(tmp_path / "emitted")
    jobs.await_done(jobs.start_running_totals(_stream(spark, inbox), out, str(tmp_path / "ckpt"), trigger="available"))
    emitted = spark.read.parquet(out)
    assert emitted.select("batch_id").distinct().count() == 3
    latest = jobs.latest_per_key(emitted, ["account", "date"])
    assert {k: (v.quantize(Decimal("0.01")), c) for k, (v, c) in _as_map(latest).items()} == FINAL_LEDGER


def test_validation_stream_restart_changes_nothing(spark, inbox, tmp_path):
    valid, rejects, ckpt = (str(tmp_path / n) for n in ("valid", "rejects", "ckpt"))
    for _ in range(2):
        jobs.await_done(jobs.start_validation(_stream(spark, inbox), valid, rejects, ckpt, trigger="available"))
    assert spark.read.parquet(valid).count() == 7
    assert spark.read.parquet(rejects).count() == 1


def test_dedup_within_watermark_drops_redelivery(spark, tmp_path):
    folder = str(tmp_path / "inbox")
    at = dt.datetime(2018, 2, 21, 12, 0, 0)
    payload = '{"date":"2018-02-20","account":"A","value":5}'
    rows = [("m1", "f0", at, False, payload), ("m1", "f0", at + dt.timedelta(minutes=5), True, payload),
            ("m2", "f0", at, False, payload)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(folder)
    out = str(tmp_path / "totals")
    jobs.await_done(jobs.start_dedup_totals(message_stream(spark, folder), out, str(tmp_path / "ckpt"), "1 hour", "available"))
    row = spark.read.parquet(out).collect()[0]
    assert (row["count"], row.value) == (2, Decimal("10.000000"))


def test_compaction_keeps_the_ledger(spark, inbox, tmp_path):
    ledger, _ = _ledger_run(spark, inbox, tmp_path)
    ledger.compact()
    assert _as_map(ledger.read()) == FINAL_LEDGER
    extra = spark.createDataFrame([(dt.date(2018, 2, 19), "", "A", Decimal("1.00"), 1, "")],
                                  "date date, costumer string, account string, value decimal(18,2), count long, city string")
    ledger.write_batch(extra, "later", 0)
    ledger.compact()
    want = dict(FINAL_LEDGER)
    want[("A", "2018-02-19")] = (Decimal("1.25"), 2)
    assert _as_map(ledger.read()) == want


def test_narrow_jdbc_ledger_refuses_rows_that_do_not_fit(spark):
    ledger = JdbcLedger(spark, private_database_url(), narrow=True).create()
    fits = spark.createDataFrame([(dt.date(2018, 2, 20), "c", "A", Decimal("9999999.99"), 1, "x")],
                                 "date date, costumer string, account string, value decimal(18,2), count long, city string")
    assert ledger.merge_batch(fits, "s", 0)
    too_long = fits.withColumn("account", F.lit("A" * 16))
    with pytest.raises(Exception, match="account_too_long"):
        ledger.merge_batch(too_long, "s", 1)
    assert not ledger.is_applied("s", 1)
    assert [r.account for r in ledger.read().collect()] == ["A"]


def test_text_message_folder_feeds_the_ledger(spark, tmp_path):
    folder = tmp_path / "messages"
    folder.mkdir()
    # made-up message files for the test, one message per file
    (folder / "m1.json").write_text('{\r\n  "date" : "2018-02-20",\r\n  "account" : "A",\r\n  "value" : 12\r\n}')
    (folder / "m2.json").write_text('{"date":"2018-02-20","account":"A","value":"3"}')
    (folder / "m3.json").write_text("{'date':'2018-02-20'}")
    ledger = ParquetLedger(spark, str(tmp_path / "ledger")).create()
    sinks = jobs.LedgerSinks(rejects=str(tmp_path / "rejects"), metrics=str(tmp_path / "metrics"))
    jobs.await_done(jobs.start_ledger(text_message_stream(spark, str(folder)), ledger, str(tmp_path / "ckpt"), sinks,
                                      trigger="available"))
    assert _as_map(ledger.read()) == {("A", "2018-02-20"): (Decimal("15.00"), 2)}
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == ["malformed"]


def test_console_preview_runs(spark, inbox, tmp_path):
    query = jobs.start_console_preview(_stream(spark, inbox), str(tmp_path / "ckpt"), trigger="available")
    jobs.await_done(query)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 8


def test_dropped_files_stream_into_the_ledger(spark, tmp_path):
    folder = tmp_path / "dropped"
    folder.mkdir()
    # made-up dropped files for the test
    (folder / "one.json").write_text('{\r\n "date": "2018-02-20",\r\n "account": "A",\r\n "value": 12\r\n}')
    (folder / "many.json").write_text('[{"date":"2018-02-20","account":"A","value":3}, null, {"date":"2018-02-21","account":"B","value":"1.5"}]')
    (folder / "broken.json").write_text('[{"date":"2018-02-20"')
    ledger = ParquetLedger(spark, str(tmp_path / "ledger")).create()
    sinks = jobs.LedgerSinks(rejects=str(tmp_path / "rejects"), metrics=str(tmp_path / "metrics"))
    jobs.await_done(jobs.start_ledger(dropped_file_stream(spark, str(folder)), ledger, str(tmp_path / "ckpt"), sinks,
                                      trigger="available"))
    assert _as_map(ledger.read()) == {("A", "2018-02-20"): (Decimal("15.00"), 2), ("B", "2018-02-21"): (Decimal("1.50"), 1)}
    rejects = sorted(r.msg_id.rsplit("/", 1)[-1] for r in spark.read.parquet(str(tmp_path / "rejects")).collect())
    assert rejects == ["broken.json#-", "many.json#1"]
