"""The Spark validation against a row-by-row Python statement of the rules,
over the odd tables (nulls, repeats, broken payloads) and a generated sample."""


import pytest

from txledger.operators.validate import classify
from txledger.sources.tables import read_messages

from rules_by_hand import amount, classify as classify_row, parse_date, text_of


@pytest.fixture(scope="module")
def odd_rows(spark, odd_dir):
    classified = classify(read_messages(spark, odd_dir))
    return classified.select("payload", "reason", "f_date", "f_account", "f_costumer", "f_city", "tx_date", "tx_value").collect()


def test_reasons_match_rules(odd_rows):
    mismatches = []
    for row in odd_rows:
        want, _ = classify_row(row.payload)
        if want != row.reason:
            mismatches.append((row.payload, row.reason, want))
    assert not mismatches[:20], mismatches[:20]


def test_valid_values_match_rules(odd_rows):
    for row in odd_rows:
        if row.reason is not None:
            continue
        _, fields = classify_row(row.payload)
        assert row.tx_value == amount(fields["value"]), row.payload
        assert row.tx_date == parse_date(text_of(fields["date"])), row.payload
        assert row.f_account == text_of(fields["account"]), row.payload
        assert row.f_costumer == text_of(fields.get("costumer")), row.payload
        assert row.f_city == text_of(fields.get("city")), row.payload
