"""Work that one busy account or a large table must not pile up in one task. All
messages are made up for the tests."""

import collections
import datetime
import json
import re
from decimal import Decimal

from txledger.functions.json_fields import may_have_other_fields
from txledger.operators import suspicious
from txledger.operators.ledger import upsert_additive
from txledger.operators.validate import classify, for_storing, parse_messages, reject_messages, valid_transactions
from txledger.plans import batch, streams
from txledger.schemas import LEDGER_SCHEMA, MESSAGE_SCHEMA
from txledger.sources.ledger_store import ParquetLedger
from txledger.streaming import alerts

AT = datetime.datetime(2026, 3, 2, 12)


def messages(spark, count, bad_every=7):
    body = lambda i: json.dumps({"date": "2026-03-02", "account": "a", "value": "x" if i % bad_every == 0 else str(i), "city": "x"})
    return spark.createDataFrame([(f"m{i}", f"f{i % 3}", AT, False, body(i)) for i in range(count)], MESSAGE_SCHEMA)


def test_a_part_of_a_large_table_takes_several_tasks(spark, scratch):
    messages(spark, 1200).repartition(6).write.parquet(f"{scratch}/tx_messages.parquet")
    for parts in (1, 2, 4):
        rows = batch.rebalanced_transactions(spark, scratch, parts)
        sizes = collections.Counter(r.part for r in rows.select("part").collect())
        assert rows.rdd.getNumPartitions() >= 6 and set(sizes) == set(range(parts))
        assert sum(sizes.values()) == batch.valid_transactions(spark, scratch).count() and max(sizes.values()) <= 1200 / parts + 62


def test_stored_messages_keep_only_what_is_read_again(spark):
    whole = classify(messages(spark, 50))
    stored = for_storing(whole, ("source_file",), ("msg_id",))
    assert sorted(map(tuple, reject_messages(stored).collect())) == sorted(map(tuple, reject_messages(whole).collect()))
    keep = ("source_file",)
    assert sorted(map(tuple, valid_transactions(stored, keep).collect())) == sorted(map(tuple, valid_transactions(whole, keep).collect()))
    assert stored.where("reason is null and (payload is not null or msg_id is not null)").count() == 0


def test_one_busy_day_crosses_its_limit_once(spark):
    rows = [("a", AT.date(), AT + datetime.timedelta(seconds=i // 2), Decimal(1)) for i in range(3000)]
    outflows = spark.createDataFrame(rows, "account string, date date, arrived_at timestamp, amount decimal(34,6)").repartition(8)
    assert [tuple(r) for r in alerts.first_crossings(outflows, "2001").collect()] == [("a", AT.date(), AT + datetime.timedelta(seconds=1000), Decimal(2002))]


def test_code_for_decoding_is_small_enough_to_be_compiled(spark, capsys):
    classify(messages(spark, 5)).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # Java interprets longer methods


def test_a_stream_takes_large_tables_in_batches_of_limited_size(spark, scratch, monkeypatch):
    messages(spark, 600).repartition(3).write.parquet(f"{scratch}/tx_messages.parquet")
    monkeypatch.setattr(streams, "BYTES_PER_BATCH", 1)
    run = streams._validation_run(spark, scratch)
    written = spark.read.parquet(f"{run}/valid")
    assert written.select("batch_id").distinct().count() == 3
    assert written.count() == batch.valid_transactions(spark, scratch).count()


def test_transactions_are_not_sorted_to_find_repeated_ids(spark, scratch, capsys):
    twice = messages(spark, 30).union(messages(spark, 10))
    twice.write.parquet(f"{scratch}/tx_messages.parquet")
    single = batch.single_transactions(spark, scratch)
    single.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert single.count() == valid_transactions(classify(messages(spark, 30))).count()


def test_reversals_are_matched_once_for_both_results(spark, capsys):
    rows = [(f"m{i}", AT + datetime.timedelta(seconds=i), "a", AT.date(), Decimal(v)) for i, v in enumerate([5, 5, -5, 0, 7])]
    for result in suspicious.match_reversals(spark.createDataFrame(rows, "msg_id string, arrived_at timestamp, account string, date date, value decimal(24,6)")):
        result.explain()
        assert not re.search("Join|Window", capsys.readouterr().out)


def test_reversals_in_no_or_repeated_rows(spark):
    schema = "msg_id string, arrived_at timestamp, account string, date date, value decimal(24,6)"
    assert [part.count() for part in suspicious.match_reversals(spark.createDataFrame([], schema))] == [0, 0]
    rows = [("m", AT + datetime.timedelta(seconds=i), account, AT.date(), Decimal(v)) for i, (account, v) in enumerate([("a", 5), ("a", -5), ("a", 5), (None, 5), (None, -5)])]
    pairs, left = suspicious.match_reversals(spark.createDataFrame(rows, schema))
    assert [(r.original_at, r.reversal_at) for r in pairs.collect()] == [(rows[0][1], rows[1][1])]
    assert {r.arrived_at for r in left.collect()} == {rows[2][1], rows[3][1]}  # nothing reverses a transaction without an account


def test_field_names_are_read_only_where_there_may_be_unknown_ones(spark):
    # Made-up payloads: colons in texts, a known field twice, an escaped name.
    payloads = {
        '{"date":"2026-03-02","account":"a","value":1}': (False, None),
        '{"date":"2026-03-02","account":"a:b","value":"1"}': (True, None),
        '{"date":"2026-03-02","account":"a","value":1,"value":2}': (True, None),
        '{"date":"2026-03-02","\\u0061ccount":"a","value":1e2}': (False, None),
        '{"date":"2026-03-02","account":"a","value":"1e2"}': (False, "bad_value"),
        '{"date":"2026-03-02","account":"a","value":1,"x":null}': (True, "unknown_field"),
        '{"date":"2026-03-02","account":"a\\u003a\\u003a","value":1,"Account":"b"}': (True, "unknown_field"),
    }
    rows = spark.createDataFrame([(p, "f", AT, False, p) for p in payloads], MESSAGE_SCHEMA)
    doc = parse_messages(rows)
    maybe = {r.payload: r.maybe for r in doc.select("payload", may_have_other_fields(doc["payload"], doc["_doc"]).alias("maybe")).collect()}
    reasons = {r.payload: r.reason for r in classify(rows).collect()}
    assert {p: (maybe[p], reasons[p]) for p in payloads} == payloads


def test_a_ledger_sums_its_batches_once_when_read(spark, scratch, capsys):
    row = lambda account, value, count, city="x": (AT.date(), "c", account, None if value is None else Decimal(value), count, city)
    base = spark.createDataFrame([row("a", 1, 1), row("a", 1, 1), row("b", None, 2), row("a", 5, 1, None), row("d", 7, 3)], LEDGER_SCHEMA)
    delta = spark.createDataFrame([row("a", 2, 1), row("b", 3, 1), row("e", 4, 1), row("a", 6, 1, "y")], LEDGER_SCHEMA)
    ledger = ParquetLedger(spark, f"{scratch}/ledger").create(base)
    ledger.write_batch(delta, "s", 0)
    ledger.read().explain()
    assert capsys.readouterr().out.count("ReadSchema: struct<source_file") == 1
    assert collections.Counter(map(tuple, ledger.read().collect())) == collections.Counter(map(tuple, upsert_additive(base, delta).collect()))
