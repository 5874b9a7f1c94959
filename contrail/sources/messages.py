"""Decoding landed flight messages.

A message row carries its topic position (partition, offset, broker time) and
one JSON report as bytes. The payload is parsed once with ``from_json``
against the fixed report schema in permissive mode: a value of the wrong kind
nulls only its own field and marks the record, and text that is not one JSON
object nulls every field. The mark is what sends a message to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schemas import MESSAGE_ID_COLUMNS, REPORT_COLUMNS, REPORT_SCHEMA

CORRUPT = "_corrupt"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}


def payload_text(payload: Column | str = "payload") -> Column:
    """Message bytes as UTF-8 text; invalid bytes become U+FFFD when parsed."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    return payload.cast("string")


def parse_report(text: Column, schema: T.StructType = REPORT_SCHEMA) -> Column:
    """Parse JSON text into the record struct plus the corrupt-record mark."""
    return F.from_json(text, T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())]), _PARSE_OPTIONS)


# Bare NaN / Infinity tokens, which the parser accepts as numbers but a strict
# JSON validity check does not; they are neutralised before that check.
_NON_FINITE_TOKEN = r"([:\[,]\s*)(?:NaN|-?Infinity)"


def finite_numbers(text: Column) -> Column:
    """The JSON text with 0 for each bare NaN or Infinity, which strict parsers refuse."""
    return F.when(text.rlike("NaN|Infinity"), F.regexp_replace(text, _NON_FINITE_TOKEN, "$1 0")).otherwise(text)


def is_json_object(text: Column) -> Column:
    """True when the whole text is one valid JSON object (NaN allowed as a number).

    As the only element of an array, text with anything after its object is invalid or counts as several.
    """
    alone = F.json_array_length(F.concat(F.lit("["), finite_numbers(text), F.lit("]"))) == 1
    # The length check accepts single quotes, which JSON does not know.
    return F.coalesce(alone & text.rlike(r'^[ \t\r\n]*\{[ \t\r\n]*["}]'), F.lit(False))


def _text_fields(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def _decimal_fields(schema: T.StructType) -> dict[str, str]:
    """Decimal fields with their paths, those of nested objects included."""
    found = {f.name: f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)}
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            found |= {part.name: f"{f.name}.{part.name}" for part in f.dataType.fields}
    return found


def wrong_kind_fields(text: Column, schema: T.StructType = REPORT_SCHEMA) -> Column:
    """Names of known fields whose value has a kind that the parser would let pass.

    It turns an object, array or boolean in a text field into its JSON text,
    and reads the text "NaN" in a decimal field as a number. Inside a JSON
    string every quote is escaped, so an unescaped ``"name":`` is always a
    key, and one scan finds the few payloads that may hold such a value. Only
    those are parsed again, to leave out keys of the same name in other objects.
    Where that fails, as for a repeated key, the scan decides.
    """
    texts, decimals = _text_fields(schema), _decimal_fields(schema)
    # A text field's key before a value that opens an object or array, or is true / false; a decimal field's key before text.
    patterns = [r'"(' + "|".join(texts) + r')"\s*:\s*[\[{tf]']
    if decimals:
        patterns.append(r'"(' + "|".join(decimals) + r')"\s*:\s*"')
    value = F.try_parse_json(finite_numbers(text))

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(value, f"$.{path}", "variant"))

    wrong = [F.when(kind(n).rlike("^(OBJECT|ARRAY|BOOLEAN)"), F.lit(n)) for n in texts]
    wrong += [F.when(kind(path) == "STRING", F.lit(n)) for n, path in decimals.items()]
    scanned = F.array_distinct(F.concat(*(F.regexp_extract_all(text, F.lit(p), 1) for p in patterns)))
    return (
        F.when(~text.rlike("|".join(patterns)), F.array().cast("array<string>"))
        .when(value.isNull(), scanned)
        .otherwise(F.array_compact(F.array(*wrong)))
    )


def has_odd_field(text: Column, schema: T.StructType = REPORT_SCHEMA) -> Column:
    """Whether a known field may need a closer look: by ``wrong_kind_fields``, or for a number that the parser rewrites."""
    texts, decimals = "|".join(_text_fields(schema)), "|".join(_decimal_fields(schema)) or "(?!)"
    return text.rlike(rf'"(?:(?:{texts})"\s*:\s*(?:[\[{{tf]|-?[0-9]+[.eE]|-0)|(?:{decimals})"\s*:\s*")')


def with_literal_numbers(text: Column, schema: T.StructType = REPORT_SCHEMA) -> Column:
    """The JSON text with quotes around numbers in text fields that the parser would rewrite, such as ``1.50`` or ``1E5``."""
    number = r"-?[0-9]+(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)|-0"
    pattern = r'("(?:' + "|".join(_text_fields(schema)) + r')"\s*:\s*)(' + number + r")(?=\s*[,}])"
    return F.regexp_replace(text, pattern, '$1"$2"')


def _refused(text: Column, corrupt: Column) -> Column:
    """Whether a record that the parser marks is no JSON at all, as with single quotes or a raw tab in a string.

    The strict check also refuses an object that repeats a key, which is valid.
    """
    keys = F.json_object_keys(text)
    repeats = F.coalesce(F.size(keys) > F.size(F.array_distinct(keys)), F.lit(False))
    return corrupt.isNotNull() & F.try_parse_json(finite_numbers(text)).isNull() & ~repeats


def with_typed_fields(df: DataFrame, text: Column, schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    """Add the struct ``_r`` of typed fields, and whether the text is no object (``_not_object``) or has a bad field (``_bad_field``).

    Text that is not an object yields a struct of nulls, even where the
    parser kept fields it read before the text broke off.
    """
    staged = df.withColumn("_text", text).withColumn("_odd", has_odd_field(F.col("_text"), schema))
    literal = F.when(F.col("_odd"), with_literal_numbers(F.col("_text"), schema)).otherwise(F.col("_text"))
    staged = staged.withColumn("_p", parse_report(literal, schema))
    p, wrong, good = F.col("_p"), F.col("_wrong"), ~F.col("_not_object")
    refused = _refused(F.col("_text"), p.getField(CORRUPT))
    staged = staged.withColumn("_not_object", p.isNull() | ~is_json_object(F.col("_text")) | refused)
    wrong_kinds = F.when(F.col("_odd"), wrong_kind_fields(F.col("_text"), schema)).otherwise(F.array().cast("array<string>"))
    staged = staged.withColumn("_wrong", wrong_kinds)
    checked = {*_text_fields(schema), *_decimal_fields(schema)}

    def kept(field: T.StructField) -> Column:
        value = p.getField(field.name)
        if isinstance(field.dataType, T.StructType):
            parts = [F.when(~F.array_contains(wrong, n), value.getField(n)).alias(n) for n in field.dataType.names]
            value = F.when(value.isNotNull(), F.struct(*parts))
        return F.when(good & ~F.array_contains(wrong, field.name) if field.name in checked else good, value).alias(field.name)

    typed = staged.withColumn("_r", F.struct(*[kept(f) for f in schema.fields]))
    return typed.withColumn("_bad_field", p.getField(CORRUPT).isNotNull() | (F.size(wrong) > 0)).drop("_text", "_odd", "_p", "_wrong")


def with_decode(messages: DataFrame) -> DataFrame:
    """Add the parsed struct ``_r`` and the quarantine ``reason`` (null when clean).

    Reasons, checked in order: ``empty`` (null or zero bytes), ``not_object``
    (not valid JSON, truncated, or not an object at the top level) and
    ``bad_field`` (an object where a known field holds a value of the wrong kind).
    """
    reason = (
        F.when(F.col("payload").isNull() | (F.octet_length("payload") == 0), F.lit("empty"))
        .when(F.col("_not_object"), F.lit("not_object"))
        .when(F.col("_bad_field"), F.lit("bad_field"))
    )
    typed = with_typed_fields(messages, payload_text("payload"))
    return parsed_once(typed.withColumn("reason", reason).drop("_not_object", "_bad_field"))


def parsed_once(df: DataFrame) -> DataFrame:
    """Emit each row through a one-element generator.

    Catalyst pushes filters on derived columns down through projections,
    which would re-run the JSON parse inside the pushed filter. A predicate
    on a generator's output cannot move below the generator, so the payload
    is parsed exactly once however the decoded rows are filtered later.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def report_fields(parsed: str = "_r") -> list[Column]:
    """The 20 report fields of a parsed struct, as top-level columns."""
    return [F.col(parsed).getField(n).alias(n) for n in REPORT_COLUMNS]


def decode_messages(messages: DataFrame) -> DataFrame:
    """One typed report per message row, with its topic position; never drops a row."""
    return with_decode(messages).select(*MESSAGE_ID_COLUMNS, *report_fields("_r"))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Message rows whose payload does not decode cleanly, with the reason."""
    return (
        with_decode(messages)
        .where(F.col("reason").isNotNull())
        .select(*MESSAGE_ID_COLUMNS, "reason")
    )
