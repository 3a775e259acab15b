"""Decode one JSON object per message into its transaction fields.

The payload is parsed once by `from_json` into a struct whose six fields are
VARIANT values. VARIANT keeps JSON numbers exact (decimal, not double) and
records each field's JSON type, so one parse answers both "what text does the
field hold" and "is it an object or an array". Jackson, underneath, skips white
space before the object, ignores text after it, and lets a repeated field keep
its last value. Blank text, `null`, root arrays or scalars, single quotes and
broken JSON come back as a null struct or with the corrupt-record column set.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txledger.schemas import MESSAGE_FIELDS

_MALFORMED = "_malformed"
_DOC_SCHEMA = ", ".join(f"`{name}` VARIANT" for name in MESSAGE_FIELDS) + f", `{_MALFORMED}` STRING"
_DOC_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _MALFORMED,
    "allowSingleQuotes": "false",
}


def parse_object(payload: Column) -> Column:
    """Struct of the six fields as VARIANT, plus the corrupt-record text."""
    return F.from_json(payload, _DOC_SCHEMA, _DOC_OPTIONS)


def object_keys(payload: Column) -> Column:
    """Top-level field names of the JSON object, in order, repeats kept."""
    return F.json_object_keys(payload)


def may_have_other_fields(payload: Column, doc: Column) -> Column:
    """False only if every field of the object is one of the six. Each field needs
    a colon in the payload, so with no more colons than known fields found there
    is no other field."""
    colons = F.octet_length(payload) - F.octet_length(F.replace(payload, F.lit(":"), F.lit("")))
    found = [doc[name].isNotNull().cast("int") for name in MESSAGE_FIELDS]
    return colons > sum(found[1:], found[0])


def is_single_object(doc: Column) -> Column:
    """True when the payload held one JSON object (trailing text ignored)."""
    return doc.isNotNull() & doc[_MALFORMED].isNull()


def field_text(value: Column) -> Column:
    """A field as text: strings decoded, numbers as their digits, booleans as
    true/false, objects and arrays as compact JSON, JSON null as SQL null."""
    return F.try_variant_get(value, "$", "string")


def field_type(value: Column) -> Column:
    """JSON type name of a field (STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    OBJECT<...>, ARRAY<...>, VOID for JSON null), null when absent."""
    return F.schema_of_variant(value)


def is_container(value: Column) -> Column:
    """True for an object or array. Building the type name costs more than
    reading the text; callers test it only for texts that start with a brace
    or a bracket."""
    kind = field_type(value)
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def is_absent(value: Column) -> Column:
    """Missing field or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_json_string(value: Column) -> Column:
    """True when the field was a JSON string (quoted), as opposed to a number or other type."""
    return field_type(value) == F.lit("STRING")
