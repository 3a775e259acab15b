"""Upkeep of ledgers and checks of transactions, compared with plain Python over
the same valid transactions."""

import collections
import datetime
import json
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from txledger.operators.ledger import upsert_additive
from txledger.operators.suspicious import match_reversals
from txledger.operators.validate import classify, valid_transactions
from txledger.plans import batch, upkeep
from txledger.schemas import LEDGER_COLUMNS, LEDGER_KEY, MESSAGE_SCHEMA
from txledger.sources.bucketed import create_bucketed, upsert_bucketed
from txledger.sources.ledger_store import ParquetLedger
from txledger.sources.quarantine import Quarantine
from txledger.streaming import alerts, jobs
from txledger.streaming.source import message_stream

CENT = Decimal("0.01")


@pytest.fixture(scope="module")
def valid(spark, odd_dir):
    return batch.valid_transactions(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def single(spark, odd_dir):
    return sorted(batch.single_transactions(spark, odd_dir).collect(), key=lambda r: (r.arrived_at, r.msg_id))


def bag(df, columns=LEDGER_COLUMNS):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


def cents(total):
    return total.quantize(CENT, ROUND_HALF_UP)


def per_file(valid):
    sums = collections.defaultdict(lambda: [Decimal(0), 0])
    for r in valid:
        held = sums[r.source_file, r.account, r.costumer, r.date, r.city]
        held[0] += r.value
        held[1] += 1
    return {k: (cents(v), n) for k, (v, n) in sums.items()}


def ledger_of(file_totals):
    rows = collections.defaultdict(lambda: [Decimal(0), 0])
    for (_, *key), (value, count) in file_totals.items():
        rows[tuple(key)][0] += value
        rows[tuple(key)][1] += count
    return collections.Counter((date, costumer, account, v, n, city) for (account, costumer, date, city), (v, n) in rows.items())


def test_a_ledger_created_anew_counts_a_batch_again(spark, odd_dir):
    assert bag(upkeep.recreate_ledger(spark, odd_dir)) == bag(batch.to_ledger_rows(spark, odd_dir))


def test_both_stores_hold_the_same_ledger(spark, odd_dir):
    found = upkeep.ledger_jdbc_by_day_read(spark, odd_dir).groupBy("status").count().collect()
    assert [r["status"] for r in found] == ["match"] and found[0]["count"] > 1000


def test_every_change_of_the_ledger_is_published(spark, odd_dir, valid):
    stands, want = {}, set()
    for (file, *key), (value, count) in sorted(per_file(valid).items(), key=lambda item: item[0][0]):
        before = stands.get(tuple(key))
        after = ((before or (0, 0))[0] + value, (before or (0, 0))[1] + count)
        want.add((file, *key, "update" if before else "insert", *(before or (None, None)), *after))
        stands[tuple(key)] = after
    rows = upkeep.ledger_change_feed(spark, odd_dir).select("source_file", *LEDGER_KEY, "op", "value_before", "count_before", "value_after", "count_after").collect()
    assert len(rows) == len(want) and set(map(tuple, rows)) == want


@pytest.mark.parametrize("limit", ["1000.00", "20.00"])
def test_outflow_alerts_name_the_first_crossing(spark, odd_dir, valid, limit):
    days, want = collections.defaultdict(lambda: collections.defaultdict(Decimal)), {}
    for r in valid:
        days[r.account, r.date][r.arrived_at] += max(-r.value, Decimal(0))
    for key, instants in days.items():
        total = Decimal(0)
        for at in sorted(instants):
            total += instants[at]
            if total > Decimal(limit):
                want[key] = (at, total)
                break
    found = {(r.account, r.date): (r.crossed_at, r.outflow) for r in upkeep.outflow_alerts(spark, odd_dir, limit).collect()}
    assert found == want and len(found) > 20


def message(i, file, minute, **fields):
    """A made-up message."""
    body = {"date": "2026-03-02", "costumer": "c", "account": "a", "city": "x", **fields}
    return f"m{i}", file, datetime.datetime(2026, 3, 2, 12, minute), False, json.dumps(body)


def test_alerts_are_corrected_by_late_messages(spark, scratch):
    """In any order of batches, the last alert is the same, and unchanged ones aren't repeated."""
    amounts = [(5, "-600"), (9, "-600"), (1, "-300"), (7, "-200"), (30, "-900"), (2, "50")]
    for name, order in (("a", amounts), ("b", amounts[::-1])):
        out = f"{scratch}/{name}"
        for i, (minute, value) in enumerate(order):
            spark.createDataFrame([message(i, f"f{i}", minute, value=value)], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/inbox")
            jobs.await_done(alerts.start_outflow_alerts(message_stream(spark, f"{out}/inbox"), f"{out}/alerts", f"{out}/checkpoint", trigger="available"))
        table = spark.read.parquet(f"{out}/alerts")
        last = alerts.read_alerts(table).first()
        assert (last.crossed_at.minute, last.outflow) == (7, Decimal(1100))
        assert table.count() == (3 if name == "a" else 4)  # each message that moves the crossing or its sum


def test_quarantined_messages_are_replayed_once(spark, scratch):
    rows = [message(0, "f", 0, value="1"), message(1, "f", 0, value="2.004", currency={"code": "EUR"}), message(2, "f", 0, value="2.004", currency="x"),
            message(3, "f", 0, value="junk", currency="x"), message(4, "f", 0), ("m5", "f", datetime.datetime(2026, 3, 2), False, '{"Account":"a"}')]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/inbox")
    ledger = ParquetLedger(spark, f"{scratch}/ledger").create()
    sinks, quarantine = jobs.LedgerSinks(f"{scratch}/rejects", f"{scratch}/metrics"), Quarantine(spark, f"{scratch}/rejects")
    start = lambda: jobs.await_done(jobs.start_ledger(message_stream(spark, f"{scratch}/inbox"), ledger, f"{scratch}/checkpoint", sinks, trigger="available"))
    start()
    stands = lambda: (ledger.read().agg(F.sum("value"), F.sum("count")).first(), sorted((r.msg_id, r.reason) for r in quarantine.read().collect()))
    assert stands() == ((Decimal(1), 1), [("m1", "unknown_field"), ("m2", "unknown_field"), ("m3", "unknown_field"), ("m4", "missing_field"), ("m5", "unknown_field")])
    assert quarantine.replay_unknown_fields(ledger) == 2
    after = ((Decimal("5.01"), 3), [("m3", "bad_value"), ("m4", "missing_field"), ("m5", "missing_field")])
    assert stands() == after
    assert quarantine.replay_unknown_fields(ledger) == 0 and stands() == after
    # Messages set aside later wait again.
    spark.createDataFrame([message(6, "g", 0, value="1", extra=1)], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
    start()
    assert len(stands()[1]) == 4 and quarantine.replay_unknown_fields(ledger) == 1
    assert stands() == ((Decimal("6.01"), 4), after[1])


def test_replayed_messages_join_the_ledger(spark, odd_dir, valid):
    known = ("date", "costumer", "account", "value", "city", "key")
    kept = []
    for r in batch.reject_messages(spark, odd_dir).where("reason = 'unknown_field'").collect():
        fields, _ = json.JSONDecoder(parse_float=Decimal, parse_int=Decimal).raw_decode(r.payload.lstrip())
        kept.append((r.msg_id, r.source_file, datetime.datetime(2026, 3, 1), False, json.dumps({k: v for k, v in fields.items() if k in known}, default=str)))
    replayed = valid_transactions(classify(spark.createDataFrame(kept, MESSAGE_SCHEMA)))
    one_batch = per_file(replayed.withColumn("source_file", F.lit("replay")).collect())
    assert len(one_batch) > 10
    assert bag(upkeep.replay_rejects(spark, odd_dir)) == ledger_of({**per_file(valid), **one_batch})


def test_dropped_files_and_queue_feed_one_ledger(spark, odd_dir, valid):
    dropped = [r for r in batch.landing_valid(spark, odd_dir).withColumnRenamed("file_path", "source_file").collect()]
    assert bag(upkeep.dropped_files_stream_ledger(spark, odd_dir)) == ledger_of({**per_file(valid), **per_file(dropped)})


def test_withdrawn_files_leave_the_ledger(spark, odd_dir, valid):
    messages, rejected = collections.Counter(), collections.Counter()
    for r in batch.classified_messages(spark, odd_dir).select("source_file", "reason").collect():
        messages[r.source_file] += 1
        rejected[r.source_file] += r.reason is not None
    gone = {f for f in messages if rejected[f] * sum(messages.values()) > sum(rejected.values()) * messages[f]}
    assert 0 < len(gone) < len(messages)
    left = {k: v for k, v in per_file(valid).items() if k[0] not in gone}
    assert bag(upkeep.withdraw_inbox_files(spark, odd_dir)) == ledger_of(left)


def test_a_withdrawn_file_can_be_applied_again(spark, scratch):
    rows = [message(0, "f", 0, value="1.005"), message(1, "g", 0, value="2")]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/inbox")
    ledger, done = ParquetLedger(spark, f"{scratch}/ledger").create(), spark.createDataFrame([], "source_file string")
    total = lambda: ledger.read().agg(F.sum("value"), F.sum("count")).first()

    def deliver(name):
        sinks = jobs.LedgerSinks(f"{scratch}/rejects-{name}", f"{scratch}/metrics-{name}")
        jobs.await_done(jobs.start_ledger(message_stream(spark, f"{scratch}/inbox"), ledger, f"{scratch}/checkpoint-{name}", sinks, skip_applied=done, trigger="available"))

    deliver("first")
    faulty = spark.createDataFrame([("f",), ("unknown",)], "source_file string")
    assert [r[0] for r in ledger.withdraw(faulty).collect()] == ["f"] and total() == (Decimal(2), 1)
    assert ledger.withdraw(faulty).count() == 0 and total() == (Decimal(2), 1)
    deliver("again")
    assert total() == (Decimal("3.01"), 2)
    deliver("once-more")
    assert total() == (Decimal("3.01"), 2)
    ledger.compact(ended=True)
    with pytest.raises(ValueError, match="compacted"):
        ledger.withdraw(faulty)


def test_a_file_may_be_spread_over_batches(spark, scratch):
    """Half cents are rounded once for each file, however its messages are cut."""
    values = ["0.004", "0.004", "-0.003", "1.001", "0.005", "-2", "0.004", "0.001"]
    want = None
    for parts in (1, 3, 8):
        out = f"{scratch}/{parts}"
        rows = [message(i, f"f{i // 4}", 0, value=v) for i, v in enumerate(values)]
        for k in range(parts):
            spark.createDataFrame(rows[k::parts], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/inbox")
        ledger = ParquetLedger(spark, f"{out}/ledger").create()
        stream = message_stream(spark, f"{out}/inbox", max_files_per_trigger=1)
        jobs.await_done(jobs.start_ledger(stream, ledger, f"{out}/checkpoint", jobs.LedgerSinks(f"{out}/rejects", f"{out}/metrics"), trigger="available"))
        found = ledger.read().select("value", "count").collect()
        want = want or found
        ledger.compact()
        assert found == want == ledger.read().select("value", "count").collect() and found[0]["count"] == 8


def test_spelling_variants_are_merged(spark, odd_dir, valid):
    plain = lambda text: unicodedata.normalize("NFC", text).strip().lower()
    used = {c: collections.Counter(getattr(r, c) for r in valid) for c in ("account", "costumer", "city")}
    shown = {c: {} for c in used}
    for c, texts in used.items():
        for text in sorted(texts, key=lambda t: (-texts[t], t.encode())):
            shown[c].setdefault(plain(text), text)
    rows = collections.defaultdict(lambda: [0, Decimal(0), set()])
    for r in valid:
        held = rows[shown["account"][plain(r.account)], shown["costumer"][plain(r.costumer)], r.date, shown["city"][plain(r.city)]]
        held[0] += 1
        held[1] += r.value
        held[2].add((r.account, r.costumer, r.city))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in upkeep.merge_spelling_variants(spark, odd_dir).collect()}
    assert found == {k: (n, v, len(s)) for k, (n, v, s) in rows.items()}
    assert max(s for _, _, s in found.values()) > 1


def test_reversals_settle_the_earliest_open_transaction(spark, odd_dir, single):
    def plain(rows):
        open_, pairs = collections.defaultdict(collections.deque), set()
        for r in rows:
            if r.value and open_[r.account, -r.value]:
                pairs.add((open_[r.account, -r.value].popleft().msg_id, r.msg_id))
            elif r.value:
                open_[r.account, r.value].append(r)
        return pairs

    assert {(r.original_id, r.reversal_id) for r in upkeep.match_reversals(spark, odd_dir).collect()} == plain(single)
    # Few accounts and amounts, so that long chains arise; a row each second, some at once.
    day, start = datetime.date(2026, 3, 1), datetime.datetime(2026, 3, 1)
    rows = [(f"m{i:04}", start + datetime.timedelta(seconds=i // 2), f"a{i * i % 3 // 2}", day, Decimal((i * 7919 % 5 - 2) * 3)) for i in range(3000)]
    made = spark.createDataFrame(rows, "msg_id string, arrived_at timestamp, account string, date date, value decimal(24,6)")
    pairs, left = match_reversals(made)
    found = {(r.original_id, r.reversal_id) for r in pairs.collect()}
    assert found == plain(made.orderBy("arrived_at", "msg_id").collect()) and len(found) > 1000
    assert left.count() + 2 * len(found) == 3000 and left.agg(F.sum("value")).first() == made.agg(F.sum("value")).first()


@pytest.mark.parametrize("factor, least", [(10, 10), (3, 2)])
def test_unusual_amounts_exceed_their_history(spark, odd_dir, single, factor, least):
    want, history = set(), collections.defaultdict(list)
    for r in single:
        history[r.account].append((r.arrived_at, abs(r.value)))
    for r in single:
        before = [size for at, size in history[r.account] if at < r.arrived_at]
        if len(before) >= least and abs(r.value) * len(before) > factor * sum(before):
            want.add((r.msg_id, len(before), sum(before)))
    found = {(r.msg_id, r.earlier, r.earlier_total) for r in batch.unusual_amounts(spark, odd_dir, factor, least).collect()}
    assert found == want and len(found) > 3


def test_copies_tell_nobody_apart_from_others(spark, small_dir):
    valid = batch.valid_transactions(spark, small_dir).collect()  # here, deliveries of a message are alike
    copied = upkeep.pseudonymised_copy(spark, small_dir, "s")
    assert copied.dtypes == batch.valid_transactions(spark, small_dir).dtypes
    place = ["msg_id", "source_file", "arrived_at", "date", "value", "city"]
    assert bag(copied, place) == collections.Counter(tuple(r[c] for c in place) for r in valid)
    names = {r.msg_id: (r.account, r.costumer) for r in copied.collect()}
    for column in (0, 1):
        pairs = {((r.account, r.costumer)[column], names[r.msg_id][column]) for r in valid}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        assert all((a == b == "") or (a != b and 1 <= len(b) <= 15) for a, b in pairs)
    assert bag(upkeep.pseudonymised_copy(spark, small_dir, "s"), ["account", "costumer"]) == bag(copied, ["account", "costumer"])
    assert bag(upkeep.pseudonymised_copy(spark, small_dir), ["account"]) == bag(upkeep.pseudonymised_copy(spark, small_dir), ["account"]) != bag(copied, ["account"])


def test_a_bucketed_ledger_is_not_shuffled(spark, odd_dir):
    stored, delta = batch.stored_ledger(spark, odd_dir), batch.ledger_delta(spark, odd_dir)
    ledger = create_bucketed(stored, "bucketed_0", 8)
    found = upsert_bucketed(ledger, delta, "bucketed_1", 8)
    assert bag(found) == bag(upsert_additive(stored, delta))
    joined = ledger.join(delta.repartition(8, *LEDGER_KEY).hint("merge"), LEDGER_KEY, "full_outer")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "SelectedBucketsCount: 8 out of 8" in plan
    again = upsert_bucketed(found, delta, "bucketed_2", 8)
    assert bag(again) == bag(upsert_additive(upsert_additive(stored, delta), delta))
