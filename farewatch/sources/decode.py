"""Decoding JSON messages against a declared feed schema.

A message decodes when its payload, ignoring surrounding white space, is
exactly one JSON object (strict JSON: no single quotes, NaN, leading zeros or
trailing text). Field names match exactly; a missing or null field is NULL and
undeclared fields are ignored. Numeric fields take a JSON number or a string
holding one (optional sign, digits, optional fraction); INT and BIGINT values
are truncated toward zero and must fit their type. Any other value in a
numeric field makes the message bad. String fields keep their text exactly.
BOOLEAN fields are true for JSON ``true`` or a string equal to ``true``
ignoring case and surrounding white space, and false for any other non-null
value.

Every message has exactly one outcome: ``decoded``, ``not_object`` or
``bad_value``. Bad messages are routed to a quarantine instead of failing the
job. Parsing is one ``from_json`` call per message, reading every declared
field as text; the typed conversions are native column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farewatch.sources.tables import RECORD_ID

DECODED = "decoded"
NOT_OBJECT = "not_object"
BAD_VALUE = "bad_value"

# A number written in plain decimal notation.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# How the JSON parser renders a JSON number of very large or small magnitude
# when it is read as text (Java's Double.toString form, e.g. 1.7672256E12).
RENDERED_FLOAT = r"^-?[0-9]\.[0-9]+E-?[0-9]+\z"
TRUE_TEXT = r"(?i)^\s*true\s*$"

# Strict JSON for from_json: reject what the JSON standard rejects.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


@dataclass(frozen=True)
class FeedSpec:
    """A declared feed: its name, stored table and typed message fields."""

    name: str
    table: str
    fields: tuple[tuple[str, str], ...]

    @property
    def field_names(self) -> list[str]:
        return [f for f, _ in self.fields]


# The four quote feeds and their declared message schemas.
FLIGHT_USD = FeedSpec("flight_usd", "flight_usd_feed", (
    ("FLIGHTTIME", "string"), ("DEPARTURE", "string"), ("ARRIVAL", "string"),
    ("PRICE_USD", "int"), ("CURRENCY", "string")))
HOTEL_USD = FeedSpec("hotel_usd", "hotel_usd_feed", (
    ("CITY", "string"), ("PRICE_USD", "int"), ("CURRENCY", "string")))
FLIGHT_QUOTES = FeedSpec("flight_quotes", "flight_quote_feed", (
    ("airline", "string"), ("flightno", "int"), ("departure", "string"), ("arrival", "string"),
    ("price", "int"), ("currency", "string"), ("update_timestamp", "bigint")))
HOTEL_QUOTES = FeedSpec("hotel_quotes", "hotel_quote_feed", (
    ("name_rating_city_country", "string"), ("price", "double"),
    ("breakfast_included", "boolean"), ("update_timestamp", "bigint")))

FEEDS = {s.name: s for s in (FLIGHT_USD, HOTEL_USD, FLIGHT_QUOTES, HOTEL_QUOTES)}
FEEDS_BY_TABLE = {s.table: s for s in FEEDS.values()}


def _is_rendered(raw: Column, payload: Column) -> Column:
    """Whether ``raw`` is a JSON number as the parser writes it, and not text that stands quoted in the message."""
    return raw.rlike(RENDERED_FLOAT) & ~F.contains(payload, F.concat(F.lit('"'), raw, F.lit('"')))


def _integral(raw: Column, type_name: str, payload: Column) -> Column:
    """Truncate a numeric text toward zero; NULL when it is not a number or overflows."""
    plain = F.regexp_extract(raw, r"^([+-]?[0-9]+)", 1).try_cast("bigint")
    rendered = raw.try_cast("double").try_cast("bigint")
    value = F.when(raw.rlike(PLAIN_NUMBER), plain).when(_is_rendered(raw, payload), rendered)
    return value.try_cast("int") if type_name == "int" else value


def _typed(raw: Column, type_name: str, payload: Column) -> tuple[Column, Column]:
    """(typed value, is-bad flag) for one field read as text."""
    if type_name in ("int", "bigint"):
        value = _integral(raw, type_name, payload)
    elif type_name == "double":
        value = F.when(raw.rlike(PLAIN_NUMBER) | _is_rendered(raw, payload), raw.try_cast("double"))
    elif type_name == "boolean":
        return F.when(raw.isNotNull(), raw.rlike(TRUE_TEXT)), F.lit(False)
    else:
        return raw, F.lit(False)
    return value, raw.isNotNull() & value.isNull()


def _marked_array(text: Column, fields: list[str]) -> Column:
    """``text`` read as the first of two array elements, all ``fields`` as text. Only if it is exactly one JSON object does
    the array have two elements with the marker last."""
    element = T.StructType([T.StructField(f, T.StringType()) for f in (*fields, "_end")])
    return F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"1"}]')), T.ArrayType(element), _JSON_OPTIONS)


def json_object_texts(text: Column, fields: list[str]) -> Column:
    """``fields`` of a JSON object as texts, in a struct; NULL if ``text`` isn't exactly one JSON object."""
    array = _marked_array(text, fields)
    return F.when((F.size(array) == 2) & (F.get(array, F.lit(1)).getField("_end") == "1"), F.get(array, F.lit(0)))


def json_object_values(text: Column) -> Column:
    """All fields of a JSON object with their values, as a map of variants; NULL if ``text`` isn't exactly one JSON object."""
    array = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"1"}]')), "array<map<string,variant>>", _JSON_OPTIONS)
    end = F.try_element_at(F.get(array, F.lit(1)), F.lit("_end"))
    return F.when((F.size(array) == 2) & (F.try_variant_get(end, "$", "string") == "1"), F.get(array, F.lit(0)))


def parse_messages(records: DataFrame, spec: FeedSpec, keep: list[str] | None = None,
                   correct: Callable[[Column], Column] | None = None) -> DataFrame:
    """Decode every stored row of ``records`` and label it with its outcome.

    Returns ``keep`` columns (default: all record columns), the typed fields
    of ``spec`` and ``outcome``. Rows are not de-duplicated here. ``correct``
    gives the text to read instead of that in a numeric field.
    """
    keep = list(records.columns) if keep is None else keep
    # ``explode`` keeps later filters from parsing the message again.
    parsed = records.select(*keep, F.col("payload").alias("_text"),
                            F.explode(F.array(_marked_array(F.col("payload"), spec.field_names))).alias("_a"))
    message = F.get("_a", F.lit(0))
    is_object = (F.size("_a") == 2) & message.isNotNull() & (F.get("_a", F.lit(1)).getField("_end") == "1")
    typed, bad_flags = [], []
    for name, type_name in spec.fields:
        raw = message.getField(name)
        if correct is not None and type_name in ("int", "bigint", "double"):
            raw = correct(raw)
        value, bad = _typed(raw, type_name, F.col("_text"))
        typed.append(value.alias(name))
        bad_flags.append(bad)
    any_bad = F.greatest(*bad_flags) if len(bad_flags) > 1 else bad_flags[0]
    outcome = (F.when(~F.coalesce(is_object, F.lit(False)), F.lit(NOT_OBJECT))
               .when(any_bad, F.lit(BAD_VALUE)).otherwise(F.lit(DECODED)))
    return parsed.select(*keep, *typed, outcome.alias("outcome"))


def decode_records(records: DataFrame, spec: FeedSpec, extra: tuple[str, ...] = (), dedup: bool = True,
                   fields: tuple[str, ...] | None = None) -> DataFrame:
    """Typed rows of the good messages in ``records``.

    Columns: ``topic_partition``, ``record_offset``, ``extra`` record columns and the declared fields, or only
    ``fields`` of them. With ``dedup`` the export copies of a record collapse to one row. Copies are whole-row equal,
    so that a hash ``distinct`` over the chosen columns does it, and the shuffle carries only those. Jobs whose result
    is unchanged by repeated rows (min, max, latest, ...) pass ``dedup=False`` and skip that shuffle.
    """
    keep = [*RECORD_ID, *extra]
    good = (parse_messages(records, spec, keep=keep)
            .filter(F.col("outcome") == DECODED)
            .select(*keep, *(fields or spec.field_names)))
    return good.distinct() if dedup else good


def bad_messages(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per message that does not decode, with the reason and original text."""
    parsed = parse_messages(records, spec, keep=[*RECORD_ID, "payload"])
    return (parsed.filter(F.col("outcome") != DECODED)
            .select(F.lit(spec.table).alias("topic"), *RECORD_ID,
                    F.col("outcome").alias("reason"), "payload")
            .distinct())
