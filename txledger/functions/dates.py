"""Transaction dates: four-digit year, month and day of one or two digits,
separated by '-' or '/', naming a real calendar day. Nothing is trimmed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT_PATTERN = r"^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}$"


def parse_date_text(text: Column) -> Column:
    """DATE for a well-formed real day, else null (impossible days such as
    February 30 or month 13, year 0000, other orders, times, white space)."""
    parsed = F.translate(text, "/", "-").try_cast("date")
    return F.when(text.rlike(DATE_TEXT_PATTERN) & ~text.startswith("0000"), parsed)
