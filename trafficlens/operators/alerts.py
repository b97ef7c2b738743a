"""Alert payloads -> audit lines, decoded tolerantly.

A payload is UTF-8 JSON with the string fields ``country``, ``path``,
``object_name`` and ``timestamp``.  Each field prints as its string value,
``None`` for JSON null, other scalars as Python prints them (``42``,
``True``) and ``?`` when absent.  Bytes that are not UTF-8 or not JSON print
``?`` for all four fields; valid JSON that is not an object yields no line.
A repeated key keeps its last value.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.text import rtrim_ws

FIELDS = ("country", "path", "object_name", "timestamp")
_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def duplicate_json_keys_last_wins(spark: SparkSession) -> Iterator[None]:
    """Let JSON parsing keep the last value of a repeated key while plans are built."""
    previous = spark.conf.get(_DUPLICATE_KEYS, None)
    spark.conf.set(_DUPLICATE_KEYS, "true")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_DUPLICATE_KEYS)
        else:
            spark.conf.set(_DUPLICATE_KEYS, previous)


def _python_text(field: Column) -> Column:
    """How Python's str() prints a JSON scalar held in a variant; ``?`` for none."""
    kind = F.schema_of_variant(field)
    as_double = F.try_variant_get(field, "$", "double")
    whole = as_double == F.floor(as_double)
    java = as_double.cast("string")  # with an exponent like 1.5E20 or 5.0E-4 beyond 1e7 and below 1e-3
    mantissa = F.regexp_replace(F.substring_index(java, "E", 1), r"\.0$", "")
    power = F.substring_index(java, "E", -1)
    small = F.concat(F.when(as_double < 0, F.lit("-")).otherwise(F.lit("")), F.lit("0.000"), F.regexp_replace(mantissa, r"[-.]", ""))
    number = (F.when(kind.rlike(r",\s*0\)$") & (F.abs(as_double) >= 2.0**63), F.try_variant_get(field, "$", "string"))
              .when(whole & (F.abs(as_double) < 1e16),
                     F.concat(as_double.cast("decimal(38,0)").cast("string"), F.lit(".0")))
              .when(F.abs(as_double) >= 1e16, F.concat(mantissa, F.lit("e+"), power))
              .when(F.abs(as_double) < 1e-4, F.concat(mantissa, F.lit("e-"), F.lpad(F.ltrim(power, F.lit("-")), 2, "0")))
              .when(F.abs(as_double) < 1e-3, small)
              .when(java.contains("E"), F.rtrim(as_double.cast("decimal(38,18)").cast("string"), F.lit("0")))
              .otherwise(java))
    text = (F.when(kind == "STRING", F.try_variant_get(field, "$", "string"))
            .when(F.is_variant_null(field), F.lit("None"))
            .when(kind == "BOOLEAN",
                  F.when(F.try_variant_get(field, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
            .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(field, "$", "string"))
            .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), number)
            .otherwise(F.try_variant_get(field, "$", "string")))
    return F.coalesce(text, F.lit("?"))


def render_audit_lines(messages: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``line`` of each message whose ``data`` yields a line.

    A JSON parser stops at the end of the first value.  So the payload is parsed
    in a list, before its own hash: only if that comes second was all of the
    payload one value.  Each step is a column of its own, so nothing is parsed
    twice, and the lines are exploded rather than filtered, because a filter
    would be moved before the parsing and repeat it.
    """
    text = F.col("data").cast("string")
    mark = F.md5("data")
    parsed = messages.select(*keep, F.when(F.is_valid_utf8(text), mark).alias("_mark"), F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))).alias("_list"))
    docs = parsed.select(*keep, F.when(F.try_variant_get("_list", "$[1]", "string") == F.col("_mark"),
                                       F.try_variant_get("_list", "$[0]", "variant")).alias("_doc"))
    fields = F.array(*[F.try_variant_get("_doc", f"$.{name}", "variant") for name in FIELDS])
    values = docs.select(*keep, F.when(F.col("_doc").isNull() | F.schema_of_variant("_doc").startswith("OBJECT"),
                                       F.transform(fields, _python_text)).alias("_values"))
    value = F.col("_values")
    line = rtrim_ws(F.concat(F.lit("Forbidden request from country="), value[0], F.lit(" path="), value[1],
                             F.lit(" object_name="), value[2], F.lit(" at "), value[3]))
    return values.select(*keep, F.explode(F.when(value.isNotNull(), F.array(line))).alias("line"))


def audit_lines(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """``(message_id, line)``: one line per distinct message that yields one."""
    with duplicate_json_keys_last_wins(spark):
        return render_audit_lines(messages.select("message_id", "data").distinct(), "message_id")
