"""Repairing reports that producers sent in the wrong form.

The repairs rewrite the payload's JSON text, which is then decoded like any other message, so
a repaired report means exactly what the same report sent correctly would have meant. They are,
in order:

* ``unwrapped``: the report is the only element of an array.
* ``key_case``: a field's key is missing, but one key differs from it in case alone.
* ``flat_position``: there is no position, but ``lat`` and ``lng`` stand beside the other fields.
* ``text_number``: a number is written as text, by the rules for cells of flight CSV files.

An object that repeats a key keeps the form of its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.columns import decimal_text, integer_text
from contrail.operators.lineage import cut_lineage
from contrail.plans.publish import as_messages, publish
from contrail.schemas import MESSAGE_ID_COLUMNS, REPORT_COLUMNS
from contrail.sources.messages import finite_numbers, is_json_object, parsed_once, payload_text, report_fields, with_decode
from contrail.sources.tables import read_table

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NUMBERS = {
    "alt": decimal_text,
    "dir": decimal_text,
    "speed": integer_text,
    "v_speed": integer_text,
    "updated": lambda text: integer_text(text, "bigint"),
}


def _unwrapped(messages: DataFrame) -> DataFrame:
    """Add ``_text``, the report's JSON text without an array around it."""
    staged = messages.withColumn("_all", payload_text("payload"))
    inner = F.regexp_extract("_all", r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*$", 1)
    alone = F.col("_all").startswith("[") | F.col("_all").rlike(r"^[ \t\r\n]+\[")
    staged = parsed_once(staged.withColumn("_inner", F.when(alone, inner)))
    found = F.coalesce(is_json_object(F.col("_inner")), F.lit(False))
    return staged.withColumn("_unwrapped", found).withColumn("_text", F.when(found, F.col("_inner")).otherwise(F.col("_all"))).drop("_all", "_inner")


def _with_field_names(df: DataFrame) -> DataFrame:
    """Write keys that differ from a missing field's name in case alone like the field (``_renamed`` lists these)."""
    keys = F.col("_keys")

    def misspelt(name: Column) -> Column:
        alike = F.filter(keys, lambda k: F.translate(k, _UPPER, _UPPER.lower()) == name)
        return ~F.array_contains(keys, name) & (F.size(alike) == 1)

    # In a string every quote is escaped, so the pattern only finds keys. Those of inner objects have no meaning here.
    def renamed(text: Column, name: Column) -> Column:
        return F.regexp_replace(text, F.concat(F.lit('(?i)"'), name, F.lit(r'"(\s*:)')), F.concat(F.lit('"'), name, F.lit('"$1')))

    none = F.array().cast("array<string>")
    staged = parsed_once(df.withColumn("_keys", F.when(is_json_object(F.col("_text")), F.json_object_keys(finite_numbers(F.col("_text"))))))
    staged = staged.withColumn("_renamed", F.coalesce(F.filter(F.lit(REPORT_COLUMNS), misspelt), none))
    return parsed_once(staged.withColumn("_text", F.reduce("_renamed", F.col("_text"), renamed)))


def _with_numbers(df: DataFrame) -> DataFrame:
    """Add the JSON text of values to put in place of a report's own: ``_position`` and one column for each number field."""
    suspect = F.col("_keys").isNotNull() & F.col("_text").rlike(r'"lng"|"(?:lat|lon|' + "|".join(_NUMBERS) + r')"\s*:\s*"')
    staged = df.withColumn("_value", F.when(suspect, F.try_parse_json(finite_numbers(F.col("_text")))))
    plain = "lat double, lng double, position struct<lat: double, lon: double>"
    staged = parsed_once(staged.withColumn("_plain", F.when(suspect, F.from_json("_text", plain))))

    def inner(path: str) -> Column:
        return F.try_variant_get("_value", f"$.{path}", "variant")

    def kind(path: str) -> Column:
        return F.coalesce(F.schema_of_variant(inner(path)), F.lit("VOID"))

    def text(path: str) -> Column:
        return F.when(kind(path) == "STRING", F.try_variant_get("_value", f"$.{path}", "string"))

    def coordinate(path: str) -> Column:
        is_number = kind(path).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
        number = F.when(is_number, F.col(f"_plain.{path}")).otherwise(decimal_text(text(path)))
        return F.coalesce(number.cast("string"), F.to_json(inner(path)), F.lit("null"))

    flat = (kind("position") == "VOID") & (kind("lat") != "VOID") & (kind("lng") != "VOID") & F.col("_value").isNotNull()
    as_text = [F.when(flat, decimal_text(text(a))).otherwise(decimal_text(text(b))) for a, b in (("lat", "position.lat"), ("lng", "position.lon"))]
    spelt = as_text[0].isNotNull() | as_text[1].isNotNull()
    lat, lon = (F.when(F.col("_flat"), coordinate(a)).otherwise(coordinate(b)) for a, b in (("lat", "position.lat"), ("lng", "position.lon")))
    staged = staged.withColumn("_flat", flat).withColumn("_spelt", spelt)
    staged = staged.withColumn("_position", F.when(F.col("_flat") | F.col("_spelt"), F.concat(F.lit('{"lat":'), lat, F.lit(',"lon":'), lon, F.lit("}"))))
    for name, typed in _NUMBERS.items():
        staged = staged.withColumn(f"_{name}", typed(text(name)).cast("string"))
    return parsed_once(staged.drop("_value", "_plain"))


def repair_messages(messages: DataFrame) -> DataFrame:
    """Messages with their payload repaired, and ``repairs``, the kinds of repair in order. Others stay as they are."""
    staged = _with_numbers(_with_field_names(_unwrapped(messages)))
    fields = ["position", *_NUMBERS]
    names = F.array_compact(F.array(*[F.when(F.col(f"_{f}").isNotNull(), F.lit(f)) for f in fields]))
    values = F.concat_ws(",", *[F.concat(F.lit(f'"{f}":'), F.col(f"_{f}")) for f in fields])
    # The old values get names that no field has.
    old = F.regexp_replace("_text", F.concat(F.lit('"('), F.array_join(names, "|"), F.lit(r')"(\s*:)')), F.lit('"$1 as sent"$2'))
    text = F.when(F.size(names) == 0, F.col("_text")).otherwise(F.concat(F.regexp_replace(old, r"\}\s*$", ","), values, F.lit("}")))
    in_text = F.col("_spelt") | F.coalesce(*[F.col(f"_{f}") for f in _NUMBERS]).isNotNull()
    found = {"unwrapped": F.col("_unwrapped"), "key_case": F.size("_renamed") > 0, "flat_position": F.col("_flat"), "text_number": in_text}
    repairs = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in found.items()]))
    repaired = parsed_once(staged.withColumn("repairs", repairs).withColumn("_text", text))
    payload = F.when(F.size("repairs") > 0, F.col("_text").cast("binary")).otherwise(F.col("payload"))
    return repaired.withColumn("payload", payload).select(*messages.columns, "repairs")


def run_message_recovery(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Batch job: publish repaired reports again and set aside what stays wrong.

    Writes under ``out_dir``: ``repaired``, the reports that needed a repair with their place in the topic;
    ``messages``, the same as messages to send; and ``quarantine``, every
    landed message that still has a fault, with the reason. A report that was repaired in one field and is wrong in another is in all three.
    """
    out = {name: f"{out_dir}/{name}" for name in ("repaired", "messages", "quarantine")}
    decoded = with_decode(repair_messages(read_table(spark, data_dir, "flight_messages", spread=True)))
    odd = cut_lineage(decoded.where((F.size("repairs") > 0) | F.col("reason").isNotNull()).drop("payload"))
    repaired = odd.where(F.size("repairs") > 0).select(*MESSAGE_ID_COLUMNS, "repairs", *report_fields())
    repaired.write.mode("overwrite").parquet(out["repaired"])
    publish(as_messages(repaired, MESSAGE_ID_COLUMNS), out["messages"])
    odd.where(F.col("reason").isNotNull()).select(*MESSAGE_ID_COLUMNS, "reason").write.mode("overwrite").parquet(out["quarantine"])
    return out
