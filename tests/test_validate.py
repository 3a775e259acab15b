from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txledger.operators.validate import classify, decode_transactions, parse_dates, reject_messages, valid_transactions

# Edge payloads and the outcome each must get (None = valid).
EDGE_PAYLOADS = [
    ('{"date":"2018-02-20","account":"A","value":12}', None),
    ('{"date":"2018-02-20","account":7,"value":"12.5"}', None),
    ('{"date":"2018-02-20","account":"A","value":1,"key":"x"}', None),
    ('{"date":"2018-02-20","account":"A","value":1} junk', None),
    ('{"date":"2018-02-20","account":"A","value":1,"value":2}', None),
    ('{"date":"2018/2/20","account":"A_B","value":1}', None),
    ("", "malformed"),
    ("null", "malformed"),
    ('{"account":', "malformed"),
    ('[{"account":"A"}]', "malformed"),
    ("{'account':'A'}", "malformed"),
    ('{"date":"2018-02-20","account":"A","value":1,"customer":"c"}', "unknown_field"),
    ('{"date":"2018-02-20","account":{"a":1},"value":1}', "bad_type"),
    ('{"date":"2018-02-20","account":"A","value":"1,5"}', "bad_value"),
    ('{"date":"2018-02-20","account":"A","value":"NaN"}', "bad_value"),
    ('{"account":"A","value":1}', "missing_field"),
    ('{"date":"2018-02-20","value":1}', "missing_field"),
    ('{"date":"2018-02-20","account":"A"}', "missing_field"),
    ('{"date":"2018-02-30","account":"A","value":1}', "bad_date"),
    # more odd rows
    (None, "malformed"),
    ("   ", "malformed"),
    ("42", "malformed"),
    ('"text"', "malformed"),
    ("<html><body>hi</body></html>", "malformed"),
    ('{"Account":"x","date":"2018-02-20","account":"A","value":1}', "unknown_field"),
    ('{"date":["2018-02-20"],"account":"A","value":1}', "bad_type"),
    ('{"date":"2018-02-20","account":"A","value":1,"city":{"name":"X"}}', "bad_type"),
    ('{"date":"2018-02-20","account":null,"value":1}', "missing_field"),
    ('{"date":"2018-02-20","account":"A","value":true}', "bad_value"),
    ('{"date":"2018-02-20","account":"A","value":""}', "bad_value"),
    ('{"date":"2018-02-20","account":"A","value":"0x1A"}', "bad_value"),
    ('{"date":"2018-02-20","account":"A","value":"Infinity"}', "bad_value"),
    ('{"date":"2018-02-20","account":"A","value":1234567890123456789}', "bad_value"),
    ('{"date":" 2018-02-20","account":"A","value":1}', "bad_date"),
    ('{"date":"2018-02-20T10:00:00","account":"A","value":1}', "bad_date"),
    ('{"date":"20180220","account":"A","value":1}', "bad_date"),
    ('{"date":"20.02.2018","account":"A","value":1}', "bad_date"),
    ('{"date":"2018-13-01","account":"A","value":1}', "bad_date"),
    ('{"date":20180220,"account":"A","value":1}', "bad_date"),
    ('\r\n {\r\n  "date" : "2018-2-3",\r\n  "account" : "A",\r\n  "value" : " +1.0000005 "\r\n}', None),
    ('{"date":"2018/02-03","account":"\\u0041","value":-0.5,"costumer":null,"city":"Ce\\u0301u"}', None),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(f"m{i}", "f1", payload) for i, (payload, _) in enumerate(EDGE_PAYLOADS)]
    df = spark.createDataFrame(rows, "msg_id string, source_file string, payload string")
    df = df.withColumn("arrived_at", F.lit("2026-03-01 00:00:00").cast("timestamp"))
    return classify(df).cache()


def test_reasons(classified):
    got = {r.msg_id: r.reason for r in classified.select("msg_id", "reason").collect()}
    for i, (payload, want) in enumerate(EDGE_PAYLOADS):
        assert got[f"m{i}"] == want, payload


def test_valid_values(classified):
    rows = {r.msg_id: r for r in valid_transactions(classified).collect()}
    assert rows["m0"].value == Decimal("12.000000") and rows["m0"].costumer == "" and rows["m0"].city == ""
    assert rows["m1"].account == "7" and rows["m1"].value == Decimal("12.500000")
    assert rows["m4"].value == Decimal("2.000000")
    assert rows["m5"].account == "A_B" and str(rows["m5"].date) == "2018-02-20"
    last = len(EDGE_PAYLOADS) - 1
    assert rows[f"m{last - 1}"].value == Decimal("1.000001")
    assert rows[f"m{last}"].account == "A" and rows[f"m{last}"].city == "Céu"
    assert rows[f"m{last}"].value == Decimal("-0.500000")


def test_split_is_a_partition(classified):
    valid = valid_transactions(classified).count()
    rejects = reject_messages(classified).count()
    assert valid + rejects == len(EDGE_PAYLOADS)


def test_decode_texts(classified):
    rows = {r.msg_id: r for r in decode_transactions(classified).collect()}
    assert "m6" not in rows and "m9" not in rows
    assert rows["m12"].account == '{"a":1}'
    assert rows["m1"].account == "7"
    assert rows["m11"].costumer is None
    assert rows["m28"].value == "true"


def test_parse_dates(spark):
    texts = ["2026/3/5", "2026-03-05", "2026/03/05", "2026-02-30", " 2026-03-05", "2026-3-5x", "20260305",
             "2026-00-10", "2026-13-01", "2024-02-29", "2026-03/05"]
    df = spark.createDataFrame([(t,) for t in texts], "date string")
    got = {r.date_text: r.parsed for r in parse_dates(df).collect()}
    assert str(got["2026/3/5"]) == str(got["2026-03-05"]) == str(got["2026/03/05"]) == "2026-03-05"
    assert str(got["2026-03/05"]) == "2026-03-05" and str(got["2024-02-29"]) == "2024-02-29"
    for bad in ["2026-02-30", " 2026-03-05", "2026-3-5x", "20260305", "2026-00-10", "2026-13-01"]:
        assert got[bad] is None, bad
