"""Ledger jobs: against their SQL statements in DuckDB, against a literal
one-at-a-time replay of corrections, and on the hand-worked update fixture."""

import datetime as dt
import hashlib
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from txledger.operators import ledger as ops
from txledger.plans import batch, ledger_sql
from txledger.schemas import LEDGER_SCHEMA
from txledger.sources.ledger_store import export_by_day, read_by_day, rewrite_touched_days


def _duck(data_dir):
    con = duckdb.connect()
    for name in ("daily_ledger", "ledger_adjustments"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return value.quantize(Decimal("0.01"))
    return value


def _bag(rows, columns):
    return Counter(tuple(_norm(row[c]) for c in columns) for row in rows)


def _duck_rows(con, sql):
    rel = con.sql(sql)
    return [dict(zip(rel.columns, values)) for values in rel.fetchall()]


@pytest.mark.parametrize("job, sql", [
    (batch.read_ledger, ledger_sql.READ_LEDGER_SQL),
    (batch.migrate_legacy_ledger, ledger_sql.MIGRATE_LEDGER_SQL),
    (batch.ledger_duplicate_keys, ledger_sql.LEDGER_DUPLICATE_KEYS_SQL),
    (batch.ledger_day_summary, ledger_sql.LEDGER_DAY_SUMMARY_SQL),
    (batch.adjustments_unmatched, ledger_sql.ADJUSTMENTS_UNMATCHED_SQL),
    (batch.adjust_matching, ledger_sql.ADJUST_MATCHING_SQL),
])
def test_matches_sql(spark, odd_dir, job, sql):
    got = job(spark, odd_dir)
    columns = got.columns
    want = _duck_rows(_duck(odd_dir), sql)
    assert _bag(got.collect(), columns) == _bag(want, columns)


def _replay_corrections(ledger_rows, adjustments):
    """Apply corrections one at a time, literally, copying changed rows."""
    rows = [dict(r) for r in ledger_rows]
    for adj in sorted(adjustments, key=lambda a: a["adj_id"]):
        if adj["account"] is None or adj["costumer"] is None:
            continue
        changed = []
        for row in rows:
            if (row["account"] == adj["account"] and row["costumer"] == adj["costumer"] and row["date"] == adj["date"]
                    and (adj["city"] is None or row["city"] == adj["city"])):
                row["count"] += adj["count"]
                row["value"] = None if row["value"] is None else row["value"] + adj["value"]
                changed.append(dict(row))
        if adj["append_copy"]:
            rows.extend(changed)
    return rows


def test_adjust_matching_equals_one_at_a_time_replay(spark, odd_dir):
    ledger = spark.read.parquet(f"{odd_dir}/daily_ledger.parquet")
    adjustments = spark.read.parquet(f"{odd_dir}/ledger_adjustments.parquet")
    want = _replay_corrections([r.asDict() for r in ledger.collect()], [a.asDict() for a in adjustments.collect()])
    got = ops.adjust_matching(ledger, adjustments).collect()
    columns = ["date", "costumer", "account", "value", "count", "city"]
    assert _bag(got, columns) == _bag(want, columns)


def test_adjust_matching_copies_compound(spark):
    ledger = spark.createDataFrame([(dt.date(2018, 5, 5), "test", "opa", Decimal("2.50"), 2, "sants"),
                                    (dt.date(2018, 5, 5), "test", "opa", None, 1, None)], LEDGER_SCHEMA)
    adjustments = spark.createDataFrame([
        (1, "opa", "test", dt.date(2018, 5, 5), None, Decimal("2.00"), 2, True),
        (2, "opa", "test", dt.date(2018, 5, 5), "sants", Decimal("1.00"), 1, True),
        (3, None, "test", dt.date(2018, 5, 5), None, Decimal("1.00"), 1, True),
    ], "adj_id long, account string, costumer string, date date, city string, value decimal(9,2), count int, append_copy boolean")
    got = ops.adjust_matching(ledger, adjustments).collect()
    want = _replay_corrections([r.asDict() for r in ledger.collect()], [a.asDict() for a in adjustments.collect()])
    columns = ["date", "costumer", "account", "value", "count", "city"]
    assert _bag(got, columns) == _bag(want, columns)
    assert len(got) == 6  # the sants row doubles twice, the null-city row once
    unmatched = ops.adjustments_unmatched(ledger, adjustments).collect()
    assert [r.adj_id for r in unmatched] == [3]


def test_upsert_fixture_steps(spark):
    """Insert, update, then insert and update another key, from an empty ledger."""
    empty = spark.createDataFrame([], LEDGER_SCHEMA)

    def delta(account, costumer, day, city, value, count):
        return spark.createDataFrame([(day, costumer, account, Decimal(value), count, city)], LEDGER_SCHEMA)

    day = dt.date(2018, 5, 5)
    step1 = ops.upsert_additive(empty, delta("opa", "test", day, "sants", "1.50", 1))
    step2 = ops.upsert_additive(step1, delta("opa", "test", day, "sants", "1.00", 1))
    assert [(r.value, r["count"]) for r in step2.collect()] == [(Decimal("2.50"), 2)]
    other = dt.date(2018, 2, 20)
    step4 = ops.upsert_additive(step2, delta("A", "Math", other, "Fortaleza", "12.00", 1))
    step5 = ops.upsert_with_status(step4, delta("A", "Math", other, "Fortaleza", "12.00", 1))
    got = {(r.account, r.status): (r.value, r["count"]) for r in step5.collect()}
    assert got == {("opa", "untouched"): (Decimal("2.50"), 2), ("A", "updated"): (Decimal("24.00"), 2)}


def test_upsert_matches_parts(spark, odd_dir):
    """Row counts per status equal increment_matched, insert_unmatched and the rest;
    null key parts never match; applying the delta in two parts gives the same ledger."""
    stored = spark.read.parquet(f"{odd_dir}/daily_ledger.parquet")
    delta = batch.to_ledger_rows(spark, odd_dir).cache()
    status = Counter(r.status for r in ops.upsert_with_status(stored, delta).select("status").collect())
    assert status["updated"] == ops.increment_matched(stored, delta).count()
    assert status["inserted"] == ops.insert_unmatched(stored, delta).count()
    assert status["untouched"] + status["updated"] == stored.count()
    columns = ["date", "costumer", "account", "value", "count", "city"]
    whole = ops.upsert_additive(stored, delta).collect()
    first, second = delta.filter(F.col("date") < F.lit("2026-03-15")), delta.filter(F.col("date") >= F.lit("2026-03-15"))
    parts = ops.upsert_additive(ops.upsert_additive(stored, first), second).collect()
    assert _bag(whole, columns) == _bag(parts, columns)


def _files_by_day(path):
    found = {}
    for folder in sorted(os.listdir(path)):
        if folder.startswith("date="):
            full = os.path.join(path, folder)
            found[folder] = {name: hashlib.sha256(open(os.path.join(full, name), "rb").read()).hexdigest()
                             for name in sorted(os.listdir(full))}
    return found


def test_rewrite_touches_only_the_delta_days(spark, tmp_path):
    stored = spark.createDataFrame([(dt.date(2026, 3, d), "c", "A", Decimal("1.00"), 1, "x") for d in (1, 2, 3)], LEDGER_SCHEMA)
    path = str(tmp_path / "by-day")
    export_by_day(stored, path)
    before = _files_by_day(path)
    delta = spark.createDataFrame([(dt.date(2026, 3, 2), "c", "A", Decimal("2.00"), 1, "x"),
                                   (dt.date(2026, 3, 9), "c", "B", Decimal("5.00"), 1, "x")], LEDGER_SCHEMA)
    rewrite_touched_days(spark, path, delta)
    after = _files_by_day(path)
    assert after["date=2026-03-01"] == before["date=2026-03-01"]
    assert after["date=2026-03-03"] == before["date=2026-03-03"]
    assert after["date=2026-03-02"] != before["date=2026-03-02"] and "date=2026-03-09" in after
    got = {(r.account, str(r.date)): (r.value, r["count"]) for r in read_by_day(spark, path).collect()}
    assert got == {("A", "2026-03-01"): (Decimal("1.00"), 1), ("A", "2026-03-02"): (Decimal("3.00"), 2),
                   ("A", "2026-03-03"): (Decimal("1.00"), 1), ("B", "2026-03-09"): (Decimal("5.00"), 1)}


def test_days_of_a_narrow_ledger_stay_readable(spark, tmp_path):
    """Days that an upsert rewrites and those it leaves alone are read together,
    also where the exported ledger had the old table's narrower numbers."""
    narrow = "date date, costumer string, account string, value decimal(9,2), count int, city string"
    path, first, second = str(tmp_path / "by-day"), dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    export_by_day(spark.createDataFrame([(day, "c", "A", Decimal("1.00"), 1, "x") for day in (first, second)], narrow), path)
    rewrite_touched_days(spark, path, spark.createDataFrame([(second, "c", "A", Decimal("20000000.00"), 1, "x")], LEDGER_SCHEMA))
    read = read_by_day(spark, path)
    assert read.schema.simpleString() == LEDGER_SCHEMA.simpleString()
    assert sorted((r.date, r.value, r["count"]) for r in read.collect()) == [(first, Decimal("1.00"), 1), (second, Decimal("20000001.00"), 2)]
