"""Decoding message values into typed readings.

Each value is parsed once with ``from_json`` into a struct whose seven known
fields are VARIANT. A variant keeps the JSON type of its value, so the checks
are exact: ``"20"`` or ``20.7`` in an integer field, a number where a string
belongs, or an integer beyond 32 bits rejects the record instead of being
coerced, and unknown fields are skipped without being materialised. The full
JSON validity check (``try_parse_json``) runs only on the rare rejected path,
to tell malformed text from valid JSON that is not an object. Everything stays
inside the JVM.

Reject reasons, in order of precedence:
    null_value  the record has no value
    not_json    the value is not valid JSON (for example cut off mid-object)
    not_object  valid JSON, but not an object (``[5]``, ``null``, ``"x"``, ``7``)
    bad_type    an object whose known field has the wrong JSON type or a number out of range
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.schemas import READING_FIELDS

REJECT_REASONS = ("null_value", "not_json", "not_object", "bad_type")

_JSON_SPACE = " \t\n\r"
# Numbers are parsed typed (Jackson rejects text, decimals in integer fields and
# 32-bit overflow); the string-typed fields are parsed as VARIANT because a typed
# parse would turn a number or object into its text instead of rejecting it.
_PARSE_SCHEMA = (
    "id int, lat double, lon double, speed int, protocol variant, fuel int, "
    "metaData variant, _corrupt string"
)


def _finite(field: str) -> Column:
    """Null or a number within the range of a double: the parser reads ``1e400`` as infinity."""
    return F.coalesce(F.abs(F.col(f"_r.{field}")) < float("inf"), F.lit(True))


def _string_ok(field: str) -> Column:
    t = F.schema_of_variant(F.col(f"_r.{field}"))
    return t.isNull() | t.isin("VOID", "STRING")


def _string_map_ok(field: str) -> Column:
    """Null, or an object whose values are all strings (or null)."""
    v = F.col(f"_r.{field}")
    entries = F.try_variant_get(v, "$", "map<string,variant>")
    all_strings = F.forall(
        F.map_values(entries),
        lambda x: x.isNull() | F.schema_of_variant(x).isin("STRING", "VOID"),
    )
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(True)).otherwise(
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & all_strings, F.lit(False))
    )


def _lenient_speed_ok() -> Column:
    """Speed as an older parser read it: an integer, a decimal or numeric text."""
    v = F.col("_r.speed")
    t = F.schema_of_variant(v)
    as_number = F.try_variant_get(v, "$", "double")
    numeric = t.isin("BIGINT", "DOUBLE", "FLOAT", "STRING") | t.startswith("DECIMAL")
    in_range = as_number.between(float(-(2**31)), float(2**31 - 1))
    return F.coalesce(t.isNull() | (t == "VOID") | (numeric & in_range), F.lit(False))


# Standard JSON only: no single quotes, and no NaN or Infinity, bare or as text.
_PARSE_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def is_one_value(text: Column) -> Column:
    """Whether nothing follows the JSON value in a text that ends in a closing brace."""
    # Trailing text that ends in a brace follows the brace that ends the value, so
    # only texts with two closing braces can have any. As the first of two array
    # elements, only a whole value parses, unless the trailing text closes the array
    # itself. That takes a bracket, which can't close an object.
    may_trail = text.rlike(r"\}[^}]*\}")
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", _PARSE_OPTIONS)
    member = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":0}')), "end int", _PARSE_OPTIONS)
    whole = (F.size(pair) == 2) & (~text.contains("]") | member["end"].isNotNull())
    return F.when(may_trail, F.coalesce(whole, F.lit(False))).otherwise(True)


def decode_values(
    envelopes: DataFrame, value_col: str = "value", lenient_speed: bool = False
) -> DataFrame:
    """Add the seven reading fields and ``reject_reason`` to envelope rows.

    Accepted rows have ``reject_reason`` null; absent or null numbers become 0,
    an absent protocol stays null, text is kept exactly. The reading fields of
    rejected rows carry no meaning. All envelope columns are kept.

    ``lenient_speed`` reproduces the older archive job, which read a decimal
    or numeric text speed (``20.7``, ``"20"``) as its integer part.
    """
    text = F.col(value_col).cast("string")
    schema = _PARSE_SCHEMA.replace("speed int", "speed variant") if lenient_speed else _PARSE_SCHEMA
    # The parsed struct is produced by a generator, which filters cannot be
    # pushed through: the JSON is parsed once per record even when a later
    # filter on the reject reason refers to many of its fields.
    parsed_struct = F.from_json(text, schema, _PARSE_OPTIONS)
    parsed = envelopes.select("*", F.inline(F.array(parsed_struct.alias("_r")))).withColumn(
        "_r", F.struct(*[F.col(f) for f in (*READING_FIELDS, "_corrupt")])
    ).drop(*READING_FIELDS, "_corrupt")
    # The parsers stop after the first JSON value, so the text must also end
    # where that value ends; anything after it makes the text invalid JSON.
    ends_as_object = F.expr(
        f"endswith(rtrim('{_JSON_SPACE}', CAST({value_col} AS STRING)), '}}')"
    )
    one_value = is_one_value(text)
    strict = F.try_parse_json(text)
    kind = F.schema_of_variant(strict)
    trimmed = F.expr(f"rtrim('{_JSON_SPACE}', ltrim('{_JSON_SPACE}', CAST({value_col} AS STRING)))")
    whole_value = (
        F.when(kind.startswith("OBJECT"), trimmed.endswith("}"))
        .when(kind.startswith("ARRAY"), trimmed.endswith("]"))
        .when(kind == "STRING", trimmed.endswith('"'))
        .otherwise(~trimmed.rlike(r"\s"))
    )
    # Only reached for rejected values: tell malformed text from other JSON.
    classify = (
        F.when(strict.isNull() | ~whole_value | ~one_value | ~F.is_valid_utf8(text), F.lit("not_json"))
        .when(~kind.startswith("OBJECT"), F.lit("not_object"))
        .otherwise(F.lit("bad_type"))
    )
    types_ok = _string_ok("protocol") & _string_map_ok("metaData") & _finite("lat") & _finite("lon")
    if lenient_speed:
        types_ok = types_ok & _lenient_speed_ok()
    reason = (
        F.when(F.col(value_col).isNull(), F.lit("null_value"))
        .when(F.col("_r._corrupt").isNotNull() | ~ends_as_object | ~one_value | ~F.is_valid_utf8(text), classify)
        .when(~types_ok, F.lit("bad_type"))
    )
    parsed = parsed.withColumn("reject_reason", reason)

    # Fields are read unconditionally: a filter on reject_reason is evaluated
    # once, and guarding each field with it would repeat the checks per field.
    def number(field: str, zero) -> Column:
        return F.coalesce(F.col(f"_r.{field}"), F.lit(zero))

    speed = (
        F.coalesce(F.try_variant_get("_r.speed", "$", "double").try_cast("int"), F.lit(0))
        if lenient_speed
        else number("speed", 0)
    )
    fields = {
        "id": number("id", 0),
        "lat": number("lat", 0.0),
        "lon": number("lon", 0.0),
        "speed": speed,
        "protocol": F.try_variant_get(F.col("_r.protocol"), "$", "string"),
        "fuel": number("fuel", 0),
        "metaData": F.try_variant_get(F.col("_r.metaData"), "$", "map<string,string>"),
    }
    return parsed.withColumns(fields).drop("_r")


def accepted_readings(decoded: DataFrame) -> DataFrame:
    """Accepted rows: the seven reading fields plus position and timestamp."""
    return decoded.filter(F.col("reject_reason").isNull()).select(
        *READING_FIELDS, "topic", "partition", "offset", "timestamp"
    )


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Rejected rows for the quarantine: position, raw value and the reason."""
    return decoded.filter(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "value", F.col("reject_reason").alias("reason")
    )


def decode_readings(envelopes: DataFrame) -> DataFrame:
    """Accepted readings of a message log (the base of all reading analytics)."""
    return accepted_readings(decode_values(envelopes))
