"""Decode and validate transaction messages.

`classify` parses each payload (and reads its field names only where there may be
unknown ones) and derives, per message, the six field texts, the typed date and amount, and the first reject reason that applies:

    malformed      payload null, blank, or not one JSON object
    unknown_field  a field name outside date, costumer, account, value, city, key
                   (case-sensitive)
    bad_type       a field holds an object or an array
    missing_field  date, account or value absent or JSON null
    bad_value      value is not a decimal number, or has over 18 integer digits
    bad_date       date is not a real day written year-month-day with '-' or '/'

Valid rows and rejects are two filters over the same classified frame, so
together they hold every input row exactly once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txledger.functions import json_fields as jf
from txledger.functions.dates import parse_date_text
from txledger.functions.money import amount_text
from txledger.schemas import AMOUNT, MESSAGE_FIELDS, REJECT_REASONS

_DOC = "_doc"
# Columns `classify` adds to the messages.
CLASSIFIED_COLUMNS = ["is_object", *[f"f_{name}" for name in MESSAGE_FIELDS], "tx_date", "tx_value", "reason"]


def _spread(df: DataFrame) -> DataFrame:
    """Deal messages evenly over as many partitions as the session's
    `spark.txledger.decode.partitions` asks for, so that a source with few
    splits doesn't hold up decoding. Unset: the source's splits are kept."""
    partitions = df.sparkSession.conf.get("spark.txledger.decode.partitions", None)
    return df.repartition(int(partitions)) if partitions else df


def _materialize(df: DataFrame, keep: list[str], derived: list[str]) -> DataFrame:
    """Evaluate the `derived` columns once per row. Catalyst pushes filters
    through projections by copying the projected expressions into the filter,
    so a filter on a derived column would re-run its derivation (here: JSON
    parsing); it does not push filters on generated columns below a
    generator, and this one-row `inline` is such a boundary. The `keep`
    columns stay outside it, so column pruning still reaches the scan."""
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in derived]))))


def parse_messages(messages: DataFrame, spread: bool = True) -> DataFrame:
    """Add the parsed object (`_doc`)."""
    if spread:
        messages = _spread(messages)
    return _materialize(messages.select("*", jf.parse_object(F.col("payload")).alias(_DOC)), messages.columns, [_DOC])


def _unknown_fields(payload: Column, maybe: Column) -> Column:
    """Whether a payload has fields outside the known ones. Its names are read,
    which takes a second parse, only where there are `maybe` some."""
    allowed = F.array(*[F.lit(name) for name in MESSAGE_FIELDS])
    others = F.size(F.array_except(jf.object_keys(payload), allowed)) > 0
    return F.when(maybe, F.coalesce(others, F.lit(False))).otherwise(F.lit(False))


def classify(messages: DataFrame, spread: bool = True, accept_unknown: bool = False) -> DataFrame:
    """Messages plus `is_object`, the field texts `f_<name>`,
    the typed `tx_date` and `tx_value`, and `reason` (null for valid rows). With
    `accept_unknown`, fields outside the known ones are ignored.

    Five steps, each materialized before the next reads it: parse the
    payload; read the field texts and JSON types out of the parsed object; look
    for unknown fields and containers; derive the typed values; name the
    reason. Every expression is then evaluated once per row, and the code that
    Spark generates for a step stays small enough for Java to compile."""
    parsed = parse_messages(messages, spread)
    doc = F.col(_DOC)
    texts = [jf.field_text(doc[name]).alias(f"f_{name}") for name in MESSAGE_FIELDS]
    absent = jf.is_absent(doc["date"]) | jf.is_absent(doc["account"]) | jf.is_absent(doc["value"])
    fields = parsed.select(
        *messages.columns, _DOC,
        F.coalesce(jf.is_single_object(doc), F.lit(False)).alias("is_object"),
        *texts,
        absent.alias("_absent"),
        jf.may_have_other_fields(F.col("payload"), doc).alias("_others"),
    )
    step = ["is_object", *[f"f_{name}" for name in MESSAGE_FIELDS], "_absent", "_others"]
    fields = _materialize(fields, [*messages.columns, _DOC], step)

    unknown = F.lit(False) if accept_unknown else _unknown_fields(F.col("payload"), F.col("_others"))
    container = F.lit(False)
    for name in MESSAGE_FIELDS:
        text = F.col(f"f_{name}")
        maybe = text.startswith("{") | text.startswith("[")
        container = container | F.coalesce(F.when(maybe, jf.is_container(doc[name])), F.lit(False))
    tested = fields.select(
        *messages.columns, *step,
        unknown.alias("_unknown"),
        container.alias("_container"),
        amount_text(F.col("f_value"), jf.is_json_string(doc["value"])).alias("_amount"),
    )
    step += ["_unknown", "_container", "_amount"]
    tested = _materialize(tested, messages.columns, step)

    typed = tested.select(
        *messages.columns, *step,
        parse_date_text(F.col("f_date")).alias("tx_date"),
        F.col("_amount").try_cast(AMOUNT).alias("tx_value"),
    )
    step += ["tx_date", "tx_value"]
    typed = _materialize(typed, messages.columns, step)

    failed = [~F.col("is_object"), F.col("_unknown"), F.col("_container"), F.col("_absent"), F.col("tx_value").isNull(), F.col("tx_date").isNull()]
    # The first failing test names the reason.
    reason = F.when(failed[0], F.lit(REJECT_REASONS[0]))
    for test, name in zip(failed[1:], REJECT_REASONS[1:]):
        reason = reason.when(test, F.lit(name))
    classified = typed.select(*messages.columns, *CLASSIFIED_COLUMNS[:-1], reason.alias("reason"))
    return _materialize(classified, messages.columns, CLASSIFIED_COLUMNS)


def for_storing(classified: DataFrame, keep: tuple[str, ...], of_rejects: tuple[str, ...] = ()) -> DataFrame:
    """What `valid_transactions` and `reject_messages` need of classified messages,
    for storing them in between: payloads (and the columns `of_rejects`) only of
    rejects, field values only of valid messages. `keep` is stored of both."""
    valid = F.col("reason").isNull()
    rejected = [F.when(~valid, F.col(c)).alias(c) for c in dict.fromkeys(["payload", *of_rejects]) if c not in keep]
    fields = [F.when(valid, F.col(c)).alias(c) for c in ("f_account", "f_costumer", "f_city", "tx_date", "tx_value")]
    return classified.select(*keep, "reason", *rejected, *fields)


def valid_transactions(classified: DataFrame, keep: tuple[str, ...] = ("msg_id", "source_file", "arrived_at")) -> DataFrame:
    """Typed transactions: exact DECIMAL(24,6) amounts and real dates; a
    missing or null costumer or city reads ''."""
    return classified.filter(F.col("reason").isNull()).select(
        *keep,
        F.col("tx_date").alias("date"),
        F.coalesce(F.col("f_costumer"), F.lit("")).alias("costumer"),
        F.col("f_account").alias("account"),
        F.col("tx_value").alias("value"),
        F.coalesce(F.col("f_city"), F.lit("")).alias("city"),
    )


def reject_messages(classified: DataFrame, keep: tuple[str, ...] = ("msg_id", "source_file")) -> DataFrame:
    """Every message that fails validation, payload unchanged, with its reason."""
    return classified.filter(F.col("reason").isNotNull()).select(*keep, "payload", "reason")


def decode_transactions(classified: DataFrame) -> DataFrame:
    """The six field texts of every payload that is one JSON object."""
    return classified.filter(F.col("is_object")).select(
        "msg_id", *[F.col(f"f_{name}").alias(name) for name in MESSAGE_FIELDS]
    )


def parse_dates(decoded: DataFrame) -> DataFrame:
    """Each distinct non-null date text with the calendar day it names, or null."""
    texts = decoded.select(F.col("date").alias("date_text")).filter(F.col("date_text").isNotNull()).distinct()
    return texts.select("date_text", parse_date_text(F.col("date_text")).alias("parsed"))
