"""Property: with whole-cent amounts, splitting transactions into batches in
any way and order gives the same totals and the same ledger."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st

from txledger.operators import ledger, totals
from txledger.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA

KEYS = st.tuples(st.sampled_from(["A", "B", "CX_1"]), st.sampled_from(["", "c1"]),
                 st.sampled_from([dt.date(2026, 3, 1), dt.date(2026, 3, 2)]), st.sampled_from(["", "Oslo", "Oslo "]))
ROWS = st.lists(st.tuples(KEYS, st.integers(-100000, 100000), st.integers(0, 3)), min_size=1, max_size=25)


def _frame(spark, rows):
    data = [(day, costumer, account, Decimal(cents) / 100, city) for (account, costumer, day, city), cents, _ in rows]
    return spark.createDataFrame(data, "date date, costumer string, account string, value decimal(24,6), city string")


def _bag(df):
    return Counter(tuple(r[c] for c in LEDGER_COLUMNS) for r in df.select(*LEDGER_COLUMNS).collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, order=st.randoms())
def test_any_split_gives_the_same_ledger(spark, rows, order):
    stored = spark.createDataFrame([(dt.date(2026, 3, 1), "c1", "A", Decimal("1.00"), 1, "Oslo"),
                                    (dt.date(2026, 3, 1), None, "A", None, 1, None)], LEDGER_SCHEMA)
    whole = ledger.upsert_additive(stored, totals.to_ledger_rows(totals.daily_totals_full_key(_frame(spark, rows))))
    batches = sorted({part for _, _, part in rows})
    order.shuffle(batches)
    current = stored
    partials = []
    for part in batches:
        chunk = _frame(spark, [r for r in rows if r[2] == part])
        key_totals = totals.daily_totals_full_key(chunk)
        partials.append(key_totals)
        current = ledger.upsert_additive(current, totals.to_ledger_rows(key_totals))
    assert _bag(current) == _bag(whole)
    merged = totals.merge_totals(*partials)
    direct = totals.daily_totals_full_key(_frame(spark, rows))
    assert Counter(map(tuple, merged.collect())) == Counter(map(tuple, direct.select(*merged.columns).collect()))
