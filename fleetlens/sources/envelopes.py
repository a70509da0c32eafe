"""Reader for the JSON envelopes agents publish on the message topic.

An envelope is ``{name, version, data: [{time, tag{}, field{}}]}``; ``name`` is the
measurement.  Bodies may be indented or compact.  The body is parsed once into a
VARIANT, so JSON types stay visible: a field is kept only when its value is a JSON
number, and a tag keeps its JSON text when it is not a string.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.session import tasks_for

# A task that looks for copies sorts whole messages, a few KB each.
MESSAGES_PER_TASK = 50_000

DEFAULT_TOPIC = "fleet_metrics"

# Variant types that count as JSON numbers.
_NUMERIC_VARIANT = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


@dataclass
class EnvelopeRead:
    """Records read from envelopes, and what was set aside with a reason; ``rows`` holds both."""

    rows: DataFrame
    records: DataFrame
    quarantine: DataFrame


def parse_sample_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` taken as UTC, or ISO 8601 with ``T`` and an offset."""
    plain = F.try_to_timestamp(F.concat(text, F.lit(" +00:00")),
                               F.lit("yyyy-MM-dd HH:mm:ss XXX"))
    iso = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    return F.coalesce(plain, iso)


# Inside a tag object: all up to a number, and the number.  A match goes on where the one before it ended.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_TAG_NUMBER = (rf'((?:"tag"\s*:\s*\{{|\G(?!\A))\s*,?\s*(?:{_STRING}\s*:\s*(?:{_STRING}|true|false|null)\s*,\s*)*+{_STRING}\s*:\s*)'
               r'(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])')


def _quote_tag_numbers(body: Column) -> Column:
    """Numbers in tags as strings, so that they keep their text (``1.50``), which a parsed number does not."""
    return F.regexp_replace(body, F.lit(_TAG_NUMBER), F.lit('$1"$2"'))


def _string_tags(element: Column) -> Column:
    tags = F.try_variant_get(element, "$.tag", "map<string,variant>")
    kept = F.map_filter(tags, lambda k, v: ~F.is_variant_null(v))
    as_text = F.transform_values(kept, lambda k, v: v.cast("string"))
    return F.coalesce(as_text, F.create_map().cast(schemas.TAGS))


def _numeric_fields(element: Column) -> Column:
    fields = F.try_variant_get(element, "$.field", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, v: F.schema_of_variant(v).rlike(_NUMERIC_VARIANT))
    as_double = F.transform_values(kept, lambda k, v: v.cast("double"))
    return F.coalesce(as_double, F.create_map().cast(schemas.FIELDS))


def parse_envelopes(messages: DataFrame, key_cols: list[str], body_col: str = "body") -> DataFrame:
    """Parse bodies into one row per data element, with a quarantine reason column.

    Returns ``key_cols + [item, measurement, time, tag, field, reason]``; ``reason``
    is NULL for good elements.  A message that is not an object with a string
    ``name`` and an array ``data`` gives one row with ``item`` NULL and a reason.
    """
    parsed = messages.select(*key_cols, F.try_parse_json(_quote_tag_numbers(F.col(body_col))).alias("_v"))
    parsed = parsed.select(
        *key_cols,
        F.col("_v").isNull().alias("_unreadable"),
        F.try_variant_get("_v", "$.name", "variant").alias("_name"),
        F.try_variant_get("_v", "$.data", "array<variant>").alias("_data"),
    )
    name_is_text = F.coalesce(F.schema_of_variant("_name") == F.lit("STRING"), F.lit(False))
    message_reason = (
        F.when(F.col("_unreadable"), F.lit("unreadable_json"))
        .when(~name_is_text, F.lit("no_string_name"))
        .when(F.col("_data").isNull(), F.lit("no_data_array"))
    )
    parsed = parsed.select(*key_cols, message_reason.alias("_reason"), "_name", "_data")
    good = F.col("_reason").isNull()
    # A bad message has no elements to explode, and keeps one row; a good one without elements gives none.
    elements = parsed.select(
        *key_cols, "_reason", F.when(good, F.try_variant_get("_name", "$", "string")).alias("measurement"),
        F.posexplode_outer(F.when(good, F.col("_data"))).alias("item", "_e")).where(~good | F.col("item").isNotNull())
    time_value = F.try_variant_get("_e", "$.time", "variant")
    time_text = F.when(F.schema_of_variant(time_value) == F.lit("STRING"),
                       F.try_variant_get(time_value, "$", "string"))
    elements = elements.withColumn("time", parse_sample_time(time_text))
    element_reason = F.when(
        F.col("time").isNull(),
        F.when(F.schema_of_variant("_e").startswith("OBJECT"), F.lit("bad_time"))
        .otherwise(F.lit("not_object")),
    )
    return elements.select(
        *key_cols,
        F.col("item").cast("int").alias("item"),
        "measurement",
        "time",
        F.when(F.col("time").isNotNull(), _string_tags(F.col("_e"))).alias("tag"),
        F.when(F.col("time").isNotNull(), _numeric_fields(F.col("_e"))).alias("field"),
        F.coalesce("_reason", element_reason).alias("reason"),
    )


def first_copies(messages: DataFrame) -> DataFrame:
    """One row per msg_id: the copy that arrived first (ties to the smallest body).

    Messages are dealt out by msg_id before copies are looked for: few of them have any, and
    bodies that compress well would fill the memory of the tasks that read them.
    """
    dealt = messages.repartition(tasks_for(messages, MESSAGES_PER_TASK), "msg_id")
    first = dealt.groupBy("msg_id").agg(F.min(F.struct("arrived", "body")).alias("_first"))
    return first.select("msg_id", F.col("_first.arrived").alias("arrived"), F.col("_first.body").alias("body"))


def read_envelopes(envelopes: DataFrame, topic: str = DEFAULT_TOPIC,
                   dedupe: bool = True) -> EnvelopeRead:
    """One record per data element of each message on ``topic``.

    Rows sharing ``msg_id`` are one message and count once (``dedupe``): the copy
    that arrived first is read.  Other topics are ignored.  Unreadable messages and
    elements go to the quarantine with a reason.
    """
    messages = envelopes.where(F.col("topic") == F.lit(topic)).select("msg_id", "arrived", "body")
    if dedupe:
        messages = first_copies(messages)
    rows = parse_envelopes(messages, ["msg_id"])
    records = rows.where(F.col("reason").isNull()).select(
        "msg_id", "item", "measurement", "time", "tag", "field")
    quarantine = rows.where(F.col("reason").isNotNull()).select("msg_id", "item", "reason")
    return EnvelopeRead(rows=rows, records=records, quarantine=quarantine)
