"""The text label <account>_<yyyy-MM-dd> used by the printed totals, and its
inverse. The split happens at the last underscore, so accounts that contain
underscores survive a round trip."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LABEL_PATTERN = r"(?s)^(.*)_([^_]*)$"


def account_day_label(account: Column, date: Column) -> Column:
    """The label account_yyyy-MM-dd, the account exactly as stored."""
    return F.concat(account, F.lit("_"), F.date_format(date, "yyyy-MM-dd"))


def label_account(label: Column) -> Column:
    """The text before the label's last underscore (null when there is none)."""
    return F.when(label.rlike(_LABEL_PATTERN), F.regexp_extract(label, _LABEL_PATTERN, 1))


def label_date(label: Column) -> Column:
    """The day after the label's last underscore, read as yyyy-MM-dd."""
    return F.try_to_date(F.regexp_extract(label, _LABEL_PATTERN, 2), "yyyy-MM-dd")
