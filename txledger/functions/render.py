"""Text renderings of transactions and totals, as the print jobs show them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_text(amount: Column) -> Column:
    """The amount as a 32-bit float, written the way Java prints floats: the
    shortest digits that read back as the same float (the nearer one, ties to
    an even last digit), '.0' for whole numbers, and the form 1.2345E7 from
    ten million up (and below 0.001).

    From 0.001 up to ten million Spark's float-to-text cast already prints
    the shortest digits. Outside that range the float's value is spelled with
    17 significant digits, rounded half to even to 1, 2, ... 9 digits, and the
    first rounding that parses back to the same float wins; Spark's
    double-to-text cast then lays the digits out with Java's rules."""
    single = amount.cast("double").cast("float")
    spelled = F.format_string("%.16e", F.abs(single.cast("double")))
    digits = F.regexp_replace(F.substring_index(spelled, "e", 1), "[.]", "").try_cast("long")
    exponent = F.substring_index(spelled, "e", -1).try_cast("int")
    sign = F.when(single < 0, F.lit("-")).otherwise(F.lit(""))

    def rounded_to(kept: Column) -> Column:
        step = F.pow(F.lit(10), F.lit(17) - kept).cast("long")
        head = F.floor(digits / step).cast("long")
        rest = digits - head * step
        half = F.floor(step / 2).cast("long")
        up = (rest > half) | ((rest == half) & (head % 2 == 1))
        head = head + F.when(up, 1).otherwise(0)
        return F.concat(sign, head.cast("string"), F.lit("e"), (exponent - kept + 1).cast("string"))

    candidates = F.transform(F.sequence(F.lit(1), F.lit(9)), rounded_to)
    shortest = F.try_element_at(F.filter(candidates, lambda text: text.try_cast("float") == single), F.lit(1))
    plain = (F.abs(single) >= F.lit(1e-3)) & (F.abs(single) < F.lit(1e7))
    return (F.when(single == 0, F.lit("0.0"))
            .when(plain, single.cast("string"))
            .otherwise(shortest.try_cast("double").cast("string")))


def render_transaction(date: Column, costumer: Column, account: Column, amount: Column, city: Column) -> Column:
    """One labelled line per transaction, as the first print job writes it."""
    return F.format_string(
        "Transaction [getDate()=%s, getCostumer()=%s, getAccount()=%s, getValue()=%s, getCity()=%s]",
        F.date_format(date, "yyyy-MM-dd"), costumer, account, float_text(amount), city,
    )


def render_totals(count: Column, total: Column) -> Column:
    """Totals as the small JSON text {"count":N, "sum":S} with six decimals."""
    six = total.try_cast("decimal(38,6)")
    return F.format_string('{"count":%s, "sum":%s}', count.cast("string"), six.cast("string"))
