"""Strict JSON-object parsing with a fixed schema.

A message parses when it is one JSON object in double quotes; text after the
object is ignored, unknown fields are ignored and field names match exactly.
Anything else (null, empty text, a top-level array or number, truncated or
single-quoted text) is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
}


def parsed_once(rows: DataFrame, text: str, schema: T.StructType, into: str) -> DataFrame:
    """Add ``into``: the column ``text`` parsed into ``schema`` plus a corrupt-record field.

    A field of another type than in ``schema`` is null and doesn't spoil the
    message. Messages are read in one go. Only those that this can't read are
    taken apart level by level, each field as text first.

    As the one element of an exploded array, a message is read once for each
    row. A plain column would be computed again wherever it is used.
    """
    whole = F.from_json(text, T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())]), JSON_OPTIONS)
    read = F.from_json(text, _as_text(schema), JSON_OPTIONS)
    apart = F.when(read.isNotNull(), F.struct(*_typed(read, schema), read.getField(CORRUPT).alias(CORRUPT)))
    plain = F.col(into).isNotNull() & F.col(into).getField(CORRUPT).isNull()
    return (rows.select("*", F.explode(F.array(whole)).alias(into))
            .select(*rows.columns, F.explode(F.array(F.when(plain, F.col(into)).otherwise(apart))).alias(into)))


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in [*schema.names, CORRUPT]])


def _typed(read: Column, schema: T.StructType) -> list[Column]:
    """The fields of ``schema``, from an object whose fields were read as text."""
    out = []
    for field in schema.fields:
        value = read.getField(field.name)
        if isinstance(field.dataType, T.StructType):
            inner = F.from_json(value, _as_text(field.dataType), JSON_OPTIONS)
            value = F.when(value.startswith("{"), F.struct(*_typed(inner, field.dataType)))
        elif not isinstance(field.dataType, T.StringType):
            value = value.try_cast(field.dataType)
        out.append(value.alias(field.name))
    return out


def is_malformed(text: Column, parsed: Column) -> Column:
    """True for null or empty text, and for text that is not one JSON object."""
    return (text.isNull() | (F.trim(text) == F.lit("")) | parsed.isNull()
            | parsed.getField(CORRUPT).isNotNull())


def to_whole_number(text: Column, kind: str = "bigint") -> Column:
    """A number written as a JSON number or as text, truncated toward zero;
    null when unreadable or out of range."""
    # A decimal rounds what it can't hold, so longer fractions are cut first.
    short = F.when(F.length(text) < 20, text).otherwise(F.regexp_replace(text, r"(\.\d{18})\d+", "$1"))
    return short.try_cast(T.DecimalType(38, 18)).try_cast(kind)
