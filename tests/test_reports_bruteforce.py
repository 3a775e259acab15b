"""Message reports on the odd tables against plain-Python computations built
on the row-by-row statement of the validation rules."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from txledger.plans import batch

from rules_by_hand import amount, classify as classify_row, parse_date, parse_object, text_of

CENT = Decimal("0.01")


def _classified(row, payload):
    row["reason"], fields = classify_row(row[payload])
    if row["reason"] is None:
        row["date"] = parse_date(text_of(fields["date"]))
        row["account"] = text_of(fields["account"])
        row["costumer"] = text_of(fields.get("costumer")) or ""
        row["city"] = text_of(fields.get("city")) or ""
        row["value"] = amount(fields["value"])
    return row | {"fields": fields}


@pytest.fixture(scope="module")
def messages(odd_dir):
    return [_classified(row, "payload") for row in pq.read_table(f"{odd_dir}/tx_messages.parquet").to_pylist()]


def _valid(messages):
    return [m for m in messages if m["reason"] is None]


def _utc_day(ts):
    return ts.astimezone(dt.timezone.utc).date()


def test_daily_totals(spark, odd_dir, messages):
    want = defaultdict(lambda: [0, Decimal(0)])
    for m in _valid(messages):
        want[(m["account"], m["date"])][0] += 1
        want[(m["account"], m["date"])][1] += m["value"]
    got = {(r.account, r.date): [r["count"], r.value] for r in batch.daily_totals(spark, odd_dir).collect()}
    assert got == dict(want)


def test_ledger_rows_round_per_key(spark, odd_dir, messages):
    sums = defaultdict(lambda: [0, Decimal(0)])
    for m in _valid(messages):
        key = (m["account"], m["costumer"], m["date"], m["city"])
        sums[key][0] += 1
        sums[key][1] += m["value"]
    want = {k: (c, v.quantize(CENT, rounding=ROUND_HALF_UP)) for k, (c, v) in sums.items()}
    got = {(r.account, r.costumer, r.date, r.city): (r["count"], r.value) for r in batch.to_ledger_rows(spark, odd_dir).collect()}
    assert got == want


def test_reject_summary(spark, odd_dir, messages):
    rejects, ids = Counter(), defaultdict(set)
    for m in messages:
        if m["reason"] is not None:
            key = (_utc_day(m["arrived_at"]), m["reason"])
            rejects[key] += 1
            ids[key].add(m["msg_id"])
    got = {(r.arrival_day, r.reason): (r.rejects, r.distinct_messages) for r in batch.reject_summary(spark, odd_dir).collect()}
    assert got == {k: (n, len(ids[k])) for k, n in rejects.items()}


def test_payload_field_profile(spark, odd_dir, messages):
    seen, valid = Counter(), Counter()
    for m in messages:
        pairs = parse_object(m["payload"])
        if pairs is None:
            continue
        for name in {name for name, _ in pairs}:
            seen[name] += 1
            valid[name] += m["reason"] is None
    got = {r.field: (r.messages, r.valid_messages) for r in batch.payload_field_profile(spark, odd_dir).collect()}
    assert got == {name: (n, valid[name]) for name, n in seen.items()}


def test_duplicate_deliveries(spark, odd_dir, messages):
    by_id = defaultdict(list)
    for m in messages:
        by_id[m["msg_id"]].append(m)
    want = {}
    for msg_id, rows in by_id.items():
        if len(rows) > 1:
            want[msg_id] = (len(rows), sum(bool(r["redelivered"]) for r in rows), len({r["payload"] for r in rows}),
                            min(r["arrived_at"] for r in rows), max(r["arrived_at"] for r in rows),
                            len({r["source_file"] for r in rows}))
    got = {r.msg_id: (r.deliveries, r.redelivered_rows, r.distinct_payloads, r.first_arrival, r.last_arrival, r.files)
           for r in batch.duplicate_deliveries(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for msg_id, row in want.items():
        g = got[msg_id]
        assert g[:3] == row[:3] and g[5] == row[5]
        assert g[3].timestamp() == row[3].timestamp() and g[4].timestamp() == row[4].timestamp()


def test_dedup_daily_totals(spark, odd_dir, messages):
    first = {}
    for m in _valid(messages):
        key = (m["arrived_at"], m["payload"].encode("utf-8"))
        if m["msg_id"] not in first or key < first[m["msg_id"]][0]:
            first[m["msg_id"]] = (key, m)
    want = defaultdict(lambda: [0, Decimal(0)])
    for _, m in first.values():
        want[(m["account"], m["date"])][0] += 1
        want[(m["account"], m["date"])][1] += m["value"]
    got = {(r.account, r.date): [r["count"], r.value] for r in batch.dedup_daily_totals(spark, odd_dir).collect()}
    assert got == dict(want)


def test_affected_days_and_batch_metrics(spark, odd_dir, messages):
    first_arrival, per_day = {}, Counter()
    files = defaultdict(lambda: {"messages": 0, "valid": 0, "keys": set(), "dates": set()})
    for m in messages:
        f = m["source_file"]
        first_arrival[f] = min(first_arrival.get(f, m["arrived_at"]), m["arrived_at"])
        files[f]["messages"] += 1
        if m["reason"] is None:
            per_day[(f, m["date"])] += 1
            files[f]["valid"] += 1
            files[f]["keys"].add((m["account"], m["costumer"], m["date"], m["city"]))
            files[f]["dates"].add(m["date"])
    want = {(f, d): (n, d < _utc_day(first_arrival[f])) for (f, d), n in per_day.items()}
    got = {(r.source_file, r.date): (r.transactions, r.late) for r in batch.affected_days_per_batch(spark, odd_dir).collect()}
    assert got == want
    metrics = {r.source_file: (r.messages, r.valid, r.rejected, r["keys"], r.dates)
               for r in batch.stream_batch_metrics(spark, odd_dir).collect()}
    assert metrics == {f: (v["messages"], v["valid"], v["messages"] - v["valid"], len(v["keys"]), len(v["dates"]))
                       for f, v in files.items()}


def test_window_totals_and_late(spark, odd_dir, messages):
    want = defaultdict(lambda: [0, Decimal(0)])
    late = Counter()
    for m in _valid(messages):
        seconds = int(m["arrived_at"].timestamp()) // 30 * 30
        key = (seconds, m["account"], m["date"])
        want[key][0] += 1
        want[key][1] += m["value"]
        arrival = _utc_day(m["arrived_at"])
        if m["date"] < arrival:
            late[(m["msg_id"], m["date"], (arrival - m["date"]).days)] += 1
    got = {(int(r.window_start.timestamp()), r.account, r.date): [r["count"], r.value]
           for r in batch.window_totals_30s(spark, odd_dir).collect()}
    assert got == dict(want)
    got_late = Counter((r.msg_id, r.date, r.days_late) for r in batch.late_transactions(spark, odd_dir).collect())
    assert got_late == late


def test_net_flow_and_customers(spark, odd_dir, messages):
    flow = defaultdict(lambda: [Decimal(0), Decimal(0), 0, set()])
    customers = defaultdict(lambda: [0, Decimal(0), set()])
    for m in _valid(messages):
        f = flow[m["date"]]
        f[0 if m["value"] > 0 else 1] += m["value"] if m["value"] != 0 else 0
        f[2] += 1
        f[3].add(m["account"])
        c = customers[(m["costumer"], m["date"])]
        c[0] += 1
        c[1] += m["value"]
        c[2].add(m["account"])
    got = {r.date: (r.inflow, r.outflow, r.net, r.transactions, r.accounts) for r in batch.net_flow_by_day(spark, odd_dir).collect()}
    assert got == {d: (i, o, i + o, n, len(a)) for d, (i, o, n, a) in flow.items()}
    got_c = {(r.costumer, r.date): (r["count"], r.value, r.accounts) for r in batch.customer_day_totals(spark, odd_dir).collect()}
    assert got_c == {k: (n, v, len(a)) for k, (n, v, a) in customers.items()}


def test_double_applied_corrections(spark, odd_dir, messages):
    runs = defaultdict(set)
    for row in pq.read_table(f"{odd_dir}/applied_files.parquet").to_pylist():
        runs[row["source_file"]].add((row["stream_id"], row["batch_id"]))
    per_file = defaultdict(lambda: [0, Decimal(0)])
    for m in _valid(messages):
        per_file[(m["source_file"], m["account"], m["costumer"], m["date"], m["city"])][0] += 1
        per_file[(m["source_file"], m["account"], m["costumer"], m["date"], m["city"])][1] += m["value"]
    want = defaultdict(lambda: [0, Decimal(0)])
    for (f, *key), (n, v) in per_file.items():
        surplus = len(runs.get(f, ())) - 1
        if surplus > 0:
            want[tuple(key)][0] += surplus * n
            want[tuple(key)][1] += surplus * v.quantize(CENT, rounding=ROUND_HALF_UP)
    got = {(r.account, r.costumer, r.date, r.city): [r["count"], r.value] for r in batch.correct_double_applied(spark, odd_dir).collect()}
    assert got == dict(want)


def _key_totals(transactions):
    sums = defaultdict(lambda: [0, Decimal(0)])
    for m in transactions:
        total = sums[(m["account"], m["costumer"], m["date"], m["city"])]
        total[0] += 1
        total[1] += m["value"]
    return sums


def _by_key(df):
    rows = df.collect()
    found = {(r.account, r.costumer, r.date, r.city): (r["count"], r.value) for r in rows}
    assert len(found) == len(rows)
    return found


def _cents(value):
    return value.quantize(CENT, rounding=ROUND_HALF_UP)


def test_account_statement(spark, odd_dir, messages):
    account = Counter(m["account"] for m in _valid(messages)).most_common(1)[0][0]
    want = {key[1:]: tuple(total) for key, total in _key_totals(_valid(messages)).items() if key[0] == account}
    got = batch.account_statement(spark, odd_dir, account).collect()
    assert want and {(r.costumer, r.date, r.city): (r["count"], r.value) for r in got} == want and len(got) == len(want)


def test_ledger_with_fixed_customer_and_city(spark, odd_dir, messages):
    want = _key_totals({**m, "costumer": "one", "city": ""} for m in _valid(messages))
    got = _by_key(batch.ledger_reference_mode(spark, odd_dir, "one", ""))
    assert got == {key: (count, _cents(value)) for key, (count, value) in want.items()}


def test_reconciled_ledger(spark, odd_dir, messages):
    first, last = batch.MESSAGE_DAYS
    inside = lambda rows: {key: row for key, row in rows.items() if key[2] and first <= key[2] <= last}
    stored = inside(_by_key(batch.migrate_legacy_ledger(spark, odd_dir)))
    sent = inside({key: (count, _cents(value)) for key, (count, value) in _key_totals(_valid(messages)).items()})
    want = {}
    for key in stored.keys() | sent.keys():
        a, b = stored.get(key), sent.get(key)
        status = "messages_only" if a is None else "ledger_only" if b is None else "match" if a == b else "differs"
        want[key] = (*(a or (None, None)), *(b or (None, None)), status)
    got = batch.reconcile_ledger_messages(spark, odd_dir).collect()
    assert {(r.account, r.costumer, r.date, r.city): (r.ledger_count, r.ledger_value, r.message_count, r.message_value, r.status) for r in got} == want
    assert len(got) == len(want)
