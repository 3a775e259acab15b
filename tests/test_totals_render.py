import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from txledger.functions.keys import account_day_label, label_account, label_date
from txledger.functions.render import float_text, render_totals, render_transaction
from txledger.operators import totals


def test_render_fixtures(spark):
    df = spark.createDataFrame([(dt.date(2018, 2, 20), "costumer_1", "A", Decimal("12"), "Santa Barbara", 2, Decimal("15"))],
                               "date date, costumer string, account string, value decimal(24,6), city string, n long, total decimal(34,6)")
    row = df.select(
        render_transaction(F.col("date"), F.col("costumer"), F.col("account"), F.col("value"), F.col("city")).alias("line"),
        render_totals(F.col("n"), F.col("total")).alias("json"),
        account_day_label(F.col("account"), F.col("date")).alias("label"),
    ).first()
    assert row.line == ("Transaction [getDate()=2018-02-20, getCostumer()=costumer_1, getAccount()=A, "
                        "getValue()=12.0, getCity()=Santa Barbara]")
    assert row.json == '{"count":2, "sum":15.000000}'
    assert row.label == "A_2018-02-20"


def test_float_text(spark):
    cases = {"12": "12.0", "1234": "1234.0", "-1.41": "-1.41", "16777217": "1.6777216E7", "12345678": "1.2345678E7",
             "0.0001": "1.0E-4", "0": "0.0", "2555.28125": "2555.2812", "0.1": "0.1", "-5000000.5": "-5000000.5"}
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", float_text(F.col("s").cast("decimal(24,6)")).alias("t"))
    assert {r.s: r.t for r in df.collect()} == cases


def test_label_round_trip(spark):
    df = spark.createDataFrame([("CX_00000091", dt.date(2026, 3, 5)), ("A", dt.date(2018, 2, 20)), (" a_b ", dt.date(2026, 1, 1))],
                               "account string, date date")
    back = df.select("account", "date", account_day_label(F.col("account"), F.col("date")).alias("label")) \
             .select("account", "date", label_account(F.col("label")).alias("a"), label_date(F.col("label")).alias("d"))
    for r in back.collect():
        assert (r.a, r.d) == (r.account, r.date)


def test_cents_and_limits(spark):
    rows = [("A", "c", dt.date(2026, 3, 1), "x", 1, Decimal("1.005")),
            ("B", "c", dt.date(2026, 3, 1), "x", 1, Decimal("-1.005")),
            ("C", "c", dt.date(2026, 3, 1), "x", 1, Decimal("9999999.99")),
            ("D", "c", dt.date(2026, 3, 1), "x", 1, Decimal("10000000.00")),
            ("E" * 16, "c", dt.date(2026, 3, 1), "x", 1, Decimal("1")),
            ("F", "c", dt.date(2026, 3, 1), "Ce\u0301u" + "x" * 97, 1, Decimal("1")),  # 101 code points
            ("G", "c", dt.date(2026, 3, 1), "x", 1, Decimal("12345678901234567.00"))]
    df = spark.createDataFrame(rows, "account string, costumer string, date date, city string, count long, value decimal(34,6)")
    wide = {r.account: (r.value, r.violation) for r in totals.conform_to_ledger(df).collect()}
    assert wide["A"] == (Decimal("1.01"), None) and wide["B"] == (Decimal("-1.01"), None)
    assert wide["D"] == (Decimal("10000000.00"), None)
    assert wide["E" * 16][1] == "account_too_long"
    assert wide["F"][1] == "city_too_long"
    assert wide["G"] == (None, "value_overflow")
    narrow = {r.account: r.violation for r in totals.legacy_overflow(df).collect()}
    assert "C" not in narrow and narrow["D"] == "value_overflow"
