"""A plain-Python statement of the validation rules, row by row, used by the
tests as a brute-force check of the Spark expressions."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

FIELDS = ("date", "costumer", "account", "value", "city", "key")
_AMOUNT = re.compile(r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$")
_DATE = re.compile(r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})$")


def _refuse(name):
    raise ValueError(name)


class JsonObject(list):
    """An object's (name, value) pairs in order, repeats kept."""


_DECODER = json.JSONDecoder(object_pairs_hook=JsonObject, parse_float=Decimal, parse_constant=_refuse)


def parse_object(payload):
    """List of (name, value) pairs when the payload starts with one JSON object, else None."""
    if payload is None:
        return None
    text = payload.lstrip(" \t\r\n")
    try:
        value, _ = _DECODER.raw_decode(text)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, JsonObject) else None


def text_of(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    if isinstance(value, (int, Decimal)):
        return str(value)
    return json.dumps(value, separators=(",", ":"))


def parse_date(text):
    if text is None:
        return None
    m = _DATE.match(text)
    if not m:
        return None
    y, mo, d = (int(g) for g in m.groups())
    try:
        return dt.date(y, mo, d) if y > 0 else None
    except ValueError:
        return None


def classify(payload):
    """(reason, fields) where fields maps name -> value for JSON objects."""
    pairs = parse_object(payload)
    if pairs is None:
        return "malformed", None
    fields = {}
    for name, value in pairs:
        fields[name] = value
    if any(name not in FIELDS for name, _ in pairs):
        return "unknown_field", fields
    if any(isinstance(v, list) for v in fields.values()):
        return "bad_type", fields
    if any(fields.get(name) is None for name in ("date", "account", "value")):
        return "missing_field", fields
    if amount(fields["value"]) is None:
        return "bad_value", fields
    if parse_date(text_of(fields["date"])) is None:
        return "bad_date", fields
    return None, fields


def amount(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, Decimal)):
        number = Decimal(value)
    elif isinstance(value, str):
        m = _AMOUNT.match(value)
        if not m:
            return None
        number = Decimal(m.group(1))
    else:
        return None
    rounded = number.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return rounded if abs(rounded) < Decimal(10) ** 18 else None
