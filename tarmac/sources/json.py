"""JSON-lines input under inferred or declared schemas, with corrupt lines set aside.

Declared schemas are read through ``read.text`` and ``from_json`` rather than
the JSON file source: the file source refuses queries that select only the
corrupt-record column, and which lines it calls corrupt depends on the columns
selected. Parsing each line against the full declared schema makes the split
between good and corrupt lines a property of the line alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def read_json(spark: SparkSession, path: str | Sequence[str], schema: StructType | str | None = None) -> DataFrame:
    """JSON lines with an inferred schema (the union of all records' fields) or a declared one."""
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path if isinstance(path, str) else list(path))


def _with_corrupt_field(schema: StructType) -> StructType:
    if CORRUPT in schema.fieldNames():
        return schema
    return StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])


def parse_json_lines(lines: DataFrame, schema: StructType, text_col: str = "value") -> Column:
    """Struct column parsing ``text_col`` against ``schema`` plus a corrupt-record field.

    The corrupt field holds the line's text when the line is not one complete
    JSON object, or when a declared value has another type or overflows.
    """
    full = _with_corrupt_field(schema)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    return F.from_json(F.col(text_col), full, options)


def is_one_value(text: Column) -> Column:
    """Whether a line holds one JSON value and nothing after it, which the parser does not check.

    The line becomes the first of two array elements. The second is the line's own digest, which a line
    cannot hold, so neither a second value nor a closing bracket after the first one passes.
    """
    digest = F.md5(text)
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(', "'), digest, F.lit('"]')), "array<string>")
    return F.coalesce((F.size(pair) == 2) & (F.try_element_at(pair, F.lit(2)) == digest), F.lit(False))


def holds_text(text: Column, name: str) -> Column:
    """Whether a field of a JSON line is text, null or absent; the parser would turn other values into text."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{name}", "variant"))
    return F.coalesce(kind, F.lit("VOID")).isin("STRING", "VOID")


def parse_lines(
    lines: DataFrame, schema: StructType, text_col: str = "value", keep: Sequence[str] = (), text_fields: Sequence[str] = ()
) -> DataFrame:
    """Each line with its parsed record and a ``__bad`` flag; input to :func:`good_and_bad`.

    A line is bad when the parser flags it, yields no object at all, finds anything after the
    object, or when one of ``text_fields`` holds something other than text.
    """
    parsed = lines.select(*keep, F.col(text_col).alias("__line"), parse_json_lines(lines, schema, text_col).alias("__rec"))
    bad = F.col("__rec").isNull() | F.col(f"__rec.{CORRUPT}").isNotNull() | ~is_one_value(F.col("__line"))
    for name in text_fields:
        bad = bad | ~holds_text(F.col("__line"), name)
    return parsed.withColumn("__bad", bad)


def good_and_bad(parsed: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(good rows under ``schema``, bad lines as ``_corrupt_record`` text) from :func:`parse_lines`."""
    good = parsed.filter(~F.col("__bad")).select(*keep, *[F.col("__rec").getField(f.name).alias(f.name) for f in schema.fields])
    bad = parsed.filter(F.col("__bad")).select(*keep, F.col("__line").alias(CORRUPT))
    return good, bad


def split_corrupt_records(
    lines: DataFrame,
    schema: StructType,
    text_col: str = "value",
    keep: Sequence[str] = (),
    text_fields: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (good rows under ``schema``, corrupt lines with their text).

    ``lines`` has one row per input line; ``keep`` names extra columns (such as
    the file name) carried to both outputs. A line is corrupt when the parser
    flags it or yields no object at all. Good and corrupt rows add up to the
    input lines.
    """
    return good_and_bad(parse_lines(lines, schema, text_col, keep, text_fields), schema, keep)


def json_fields_as_text(names: Sequence[str]) -> StructType:
    """A schema declaring each named field as text, which keeps nested objects as their JSON."""
    return StructType([StructField(n, StringType(), True) for n in names])
