"""Exact money arithmetic on decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted amount: optional sign, digits with an optional fraction, optional
# surrounding white space. Exponents, commas, hexadecimal, NaN and Infinity fail.
AMOUNT_TEXT_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"


def amount_text(text: Column, quoted: Column) -> Column:
    """The digits of an amount, null when a string is not a decimal number. Cast
    to DECIMAL(24,6) they give the amount, rounded half away from zero, or null
    for more than 18 integer digits.

    `quoted` tells whether the JSON field was a string; JSON numbers are taken
    as they are (their text is exact, exponent forms included). It makes no
    difference for plain digits, and is evaluated for other texts only."""
    plain = F.regexp_extract(text, AMOUNT_TEXT_PATTERN, 1)
    return F.when(plain != F.lit(""), plain).when(~quoted, text)


def to_cents(amount: Column, precision: int = 18) -> Column:
    """Round half away from zero to 2 decimals as DECIMAL(precision, 2); null
    when the rounded amount does not fit."""
    return F.round(amount, 2).try_cast(f"decimal({precision},2)")


def stored_cents(amount: Column) -> Column:
    """An amount as the ledger stores it; the job fails if it does not fit,
    so that a sum too large never replaces a stored amount with a null."""
    cents = to_cents(amount)
    lost = amount.isNotNull() & cents.isNull()
    return F.when(lost, F.raise_error(F.concat(F.lit("amount does not fit the ledger: "), amount.cast("string")))).otherwise(cents)
