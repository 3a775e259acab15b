"""Streaming, JDBC and file-writing jobs give the same rows as the batch
operators they are built from, on the smallest tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txledger.operators import audit, ledger, totals
from txledger.operators.validate import valid_transactions as valid_of
from txledger.plans import batch, streams
from txledger.schemas import CENTS, LEDGER_COLUMNS, LEDGER_KEY


def _bag(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def _per_file_delta(valid):
    per_file = audit.file_key_totals(valid)
    return per_file.groupBy(*LEDGER_KEY).agg(F.sum("value").cast(CENTS).alias("value"),
                                             F.sum("count").cast("bigint").alias("count")).select(*LEDGER_COLUMNS)


@pytest.fixture(scope="module")
def upserted(spark, small_dir):
    return _bag(batch.upsert_additive(spark, small_dir), LEDGER_COLUMNS)


@pytest.fixture(scope="module")
def streamed_ledger(spark, small_dir):
    return _bag(streams.stream_ledger(spark, small_dir), LEDGER_COLUMNS)


def test_stream_validation_equals_batch(spark, small_dir):
    assert _bag(streams.stream_valid_transactions(spark, small_dir)) == _bag(batch.valid_transactions(spark, small_dir))
    assert _bag(streams.stream_rejects(spark, small_dir)) == _bag(batch.reject_messages(spark, small_dir))


def test_read_messages_keeps_every_delivery(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/tx_messages.parquet").select("msg_id", "source_file", "arrived_at", "payload")
    assert _bag(streams.read_messages(spark, small_dir)) == _bag(raw)


def test_stream_ledger_sums_rounded_file_totals(spark, small_dir, streamed_ledger):
    want = _per_file_delta(batch.valid_transactions(spark, small_dir))
    assert streamed_ledger == _bag(want, LEDGER_COLUMNS)
    assert sum(streamed_ledger.values()) == len(streamed_ledger)  # one row per key


def test_compaction_keeps_stream_ledger(spark, small_dir, streamed_ledger):
    assert _bag(streams.ledger_compaction(spark, small_dir), LEDGER_COLUMNS) == streamed_ledger


def test_restarted_and_jdbc_streams_equal_stream_ledger(spark, small_dir, streamed_ledger):
    assert _bag(streams.stream_ledger_fail_restart(spark, small_dir), LEDGER_COLUMNS) == streamed_ledger
    assert _bag(streams.stream_ledger_jdbc(spark, small_dir), LEDGER_COLUMNS) == streamed_ledger


def test_jdbc_upsert_and_day_export_equal_upsert(spark, small_dir, upserted):
    assert _bag(streams.upsert_ledger_jdbc(spark, small_dir), LEDGER_COLUMNS) == upserted
    assert _bag(streams.export_ledger_by_day(spark, small_dir), LEDGER_COLUMNS) == upserted
    assert _bag(streams.upsert_additive_table(spark, small_dir), LEDGER_COLUMNS) == upserted


def test_resume_and_concurrent_writers(spark, small_dir):
    stored = spark.read.parquet(f"{small_dir}/daily_ledger.parquet")
    applied = spark.read.parquet(f"{small_dir}/applied_files.parquet").select("source_file")
    valid = batch.valid_transactions(spark, small_dir)
    pending = valid.join(applied, "source_file", "left_anti")
    want_resume = ledger.upsert_additive(stored, _per_file_delta(pending))
    assert _bag(streams.stream_ledger_resume(spark, small_dir), LEDGER_COLUMNS) == _bag(want_resume, LEDGER_COLUMNS)
    # each writer rounds its own share of a file's totals
    classified = batch.classified_messages(spark, small_dir)
    shares = [valid_of(classified.filter(F.col("redelivered") == flag)) for flag in (False, True)]
    both = totals.merge_totals(*[_per_file_delta(share).select(*LEDGER_KEY, "count", "value") for share in shares])
    want_all = ledger.upsert_additive(stored, both.select(*LEDGER_COLUMNS))
    assert _bag(streams.concurrent_ledger_writers(spark, small_dir), LEDGER_COLUMNS) == _bag(want_all, LEDGER_COLUMNS)


def test_running_totals_equal_daily_totals(spark, small_dir):
    assert _bag(streams.stream_running_daily_totals(spark, small_dir)) == _bag(batch.daily_totals(spark, small_dir))


def test_batch_totals_add_up_to_daily_totals(spark, small_dir):
    per_file = streams.stream_batch_totals(spark, small_dir)
    summed = per_file.groupBy("account", "date").agg(F.sum("count").alias("count"), F.sum("value").cast("decimal(34,6)").alias("value"))
    assert _bag(summed) == _bag(batch.daily_totals(spark, small_dir))


def test_preview_takes_up_to_ten_per_file(spark, small_dir):
    preview = streams.preview_batches(spark, small_dir)
    valid = batch.valid_transactions(spark, small_dir)
    per_file = {r.source_file: r["count"] for r in valid.groupBy("source_file").count().collect()}
    shown = {r.source_file: r["count"] for r in preview.groupBy("source_file").count().collect()}
    assert shown == {f: min(10, n) for f, n in per_file.items()}


def test_backfill_and_rebuild(spark, small_dir):
    landing_valid = batch.landing_valid(spark, small_dir)
    want = totals.to_ledger_rows(totals.daily_totals_full_key(landing_valid))
    assert _bag(streams.backfill_landing_files(spark, small_dir), LEDGER_COLUMNS) == _bag(want, LEDGER_COLUMNS)
    rebuilt = streams.rebuild_ledger(spark, small_dir)
    assert rebuilt.groupBy(*LEDGER_KEY).count().filter("count > 1").count() == 0
    base = batch.migrate_legacy_ledger(spark, small_dir)
    assert rebuilt.agg(F.sum("count")).first()[0] >= base.agg(F.sum("count")).first()[0]


def test_dedup_never_exceeds_daily_totals(spark, small_dir):
    full = {(r.account, r.date): r["count"] for r in batch.daily_totals(spark, small_dir).collect()}
    for r in batch.dedup_daily_totals(spark, small_dir).collect():
        assert r["count"] <= full[(r.account, r.date)]
    watermarked = {(r.account, r.date): r["count"] for r in streams.stream_dedup_within_watermark(spark, small_dir).collect()}
    assert all(n <= full[k] for k, n in watermarked.items())


def test_top_accounts_brute_force(spark, small_dir):
    daily = batch.daily_totals(spark, small_dir).collect()
    by_day = {}
    for r in daily:
        by_day.setdefault(r.date, []).append(r)
    got = {(r.date, r.rank): r.account for r in batch.top_accounts_per_day(spark, small_dir).collect()}
    want = {}
    for day, rows in by_day.items():
        rows.sort(key=lambda r: (-r["count"], -r.value, r.account.encode("utf-8")))
        for rank, r in enumerate(rows[:10], start=1):
            want[(day, rank)] = r.account
    assert got == want


def test_running_balance_and_net_flow(spark, small_dir):
    balance = batch.account_running_balance(spark, small_dir).collect()
    running = {}
    for r in sorted(balance, key=lambda r: (r.account, r.date)):
        running[r.account] = running.get(r.account, Decimal(0)) + r.day_value
        assert r.balance == running[r.account]
    flow = batch.net_flow_by_day(spark, small_dir).collect()
    for r in flow:
        assert r.inflow >= 0 >= r.outflow and r.net == r.inflow + r.outflow


def test_late_arrival_profile_brute_force(spark, small_dir):
    valid = batch.valid_transactions(spark, small_dir).collect()
    want = {}
    for r in valid:
        arrival = r.arrived_at.astimezone(dt.timezone.utc).date()
        late = (arrival - r.date).days
        bucket = "on_time" if late <= 0 else "1_day" if late == 1 else "2_7_days" if late <= 7 else "8_30_days" if late <= 30 else "over_30_days"
        day = want.setdefault(arrival, Counter())
        day[bucket] += 1
        day["transactions"] += 1
    got = {r.arrival_day: Counter({k: v for k, v in r.asDict().items() if k != "arrival_day" and v})
           for r in batch.late_arrival_profile(spark, small_dir).collect()}
    assert got == want


def test_reject_rate_per_file_brute_force(spark, small_dir):
    rows = batch.classified_messages(spark, small_dir).select("source_file", "reason").collect()
    order = ["malformed", "unknown_field", "bad_type", "missing_field", "bad_value", "bad_date"]
    files = {}
    for r in rows:
        files.setdefault(r.source_file, []).append(r.reason)
    got = {r.source_file: r for r in batch.reject_rate_per_file(spark, small_dir).collect()}
    assert set(got) == set(files)
    for name, reasons in files.items():
        rejects = [x for x in reasons if x is not None]
        r = got[name]
        assert (r.messages, r.rejects) == (len(reasons), len(rejects))
        assert abs(r.reject_share - len(rejects) / len(reasons)) < 1e-12
        if rejects:
            counts = Counter(rejects)
            best = max(counts.values())
            assert r.top_reason == min((x for x in counts if counts[x] == best), key=order.index)
        else:
            assert r.top_reason is None


def test_printed_lines_equal_rendered_transactions(spark, small_dir):
    printed = streams.print_transactions(spark, small_dir)
    rendered = batch.render_transactions(spark, small_dir)
    assert _bag(printed, ["msg_id", "line"]) == _bag(rendered, ["msg_id", "line"])
    valid = batch.valid_transactions(spark, small_dir)
    assert _bag(printed, ["msg_id", "source_file"]) == _bag(valid, ["msg_id", "source_file"])


@pytest.mark.parametrize("job", ["reject_summary", "late_transactions", "affected_days_per_batch",
                                 "window_totals_30s", "late_arrival_profile"])
def test_days_do_not_depend_on_the_session_time_zone(spark, small_dir, job):
    results = []
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append(_bag(getattr(batch, job)(spark, small_dir)))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("job", ["valid_transactions", "reject_messages", "render_transactions", "conform_to_ledger",
                                 "upsert_additive", "adjust_matching", "parse_dates"])
def test_results_do_not_depend_on_ansi_mode(spark, small_dir, job):
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append(_bag(getattr(batch, job)(spark, small_dir)))
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1]
