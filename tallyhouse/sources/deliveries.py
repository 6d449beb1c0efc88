"""Strict parsing of delivered CSV lines. Invalid lines are flagged rather than coerced.

Each line is one record. A field either has no double quotes or is fully quoted with inner quotes
doubled. Empty fields are null and whitespace is preserved. Spark's CSV parser accepts malformed
quoting and numbers like ``1e3``, so regexes validate each line before and after it is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.text import first_matching_label, surround
from tallyhouse.sources import schemas

LOADED = "loaded"

_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


class ExtractError(ValueError):
    """An input is missing, is not a single file, or does not match its declared schema."""


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the header line of each file."""
    return lines.filter(F.col("line_no") > 1)


def parse_lines(lines: DataFrame, extract_name: str) -> DataFrame:
    """Parse the non-header lines of one extract with :func:`parse_records`."""
    extract_lines = drop_header_lines(lines).filter(
        F.col("extract_name") == extract_name
    )
    return parse_records(extract_lines, schemas.EXTRACT_SCHEMAS[extract_name])


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text``, adding an ``outcome`` and, for ``loaded`` lines, a typed ``record``.

    Invalid lines get the first outcome that applies: ``malformed`` (invalid quoting or a wrong
    field count), ``bad_value`` (such as an invalid date or number), or ``missing_key``.
    """
    text, raw = F.col("line_text"), F.col("raw")
    is_well_formed = text.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(schema) - 1}}}\z"
    )
    split_df = lines.withColumn(
        "raw", F.when(is_well_formed, _split_fields(text, schema.names))
    )

    typed_columns = {
        field.name: _cast_strict(raw[field.name], field) for field in schema
    }
    cast_failures = [
        raw[field.name].isNotNull() & typed_columns[field.name].isNull()
        for field in schema
        if not isinstance(field.dataType, StringType)
    ]
    rejection_reason = first_matching_label(
        {
            "malformed": raw.isNull(),
            "bad_value": F.greatest(F.lit(False), *cast_failures),
            "missing_key": raw[schema.names[0]].isNull(),
        }
    )
    record = F.struct(*(value.alias(name) for name, value in typed_columns.items()))
    return split_df.withColumn(
        "outcome", F.coalesce(rejection_reason, F.lit(LOADED))
    ).select(
        *lines.columns,
        "outcome",
        F.when(F.col("outcome") == LOADED, record).alias("record"),
    )


def read_lines(
    spark: SparkSession, path: str, extract_name: str, file_id: int
) -> DataFrame:
    """Read one file as numbered lines. Large files are still read in parallel blocks."""
    block = F.col("_metadata.file_block_start").alias("block")
    # These IDs are consecutive within a block and stable when the block is re-read.
    row_id = F.monotonically_increasing_id().alias("id")
    lines = spark.read.text(path).select("value", block, row_id)
    if len(lines.inputFiles()) > 1:
        raise ExtractError(
            f"{path} holds several files; deliver each under an id of its own"
        )
    block_stats = lines.groupBy("block").agg(
        F.count("*").alias("size"), F.max("id").alias("last_id")
    )
    last_line_no = F.sum("size").over(Window.orderBy("block"))
    offsets = block_stats.select(
        "block", (last_line_no - F.col("last_id")).alias("shift")
    )
    return lines.join(F.broadcast(offsets), "block").select(
        F.lit(file_id).cast("bigint").alias("file_id"),
        (F.col("id") + F.col("shift")).cast("int").alias("line_no"),
        F.lit(extract_name).alias("extract_name"),
        F.col("value").alias("line_text"),
    )


def _split_fields(text: Column, field_names: list[str]) -> Column:
    """Split a well-formed CSV line into a struct of strings."""
    # from_csv treats an unquoted U+FFFF as the end of the record and drops the rest.
    all_quoted = F.regexp_replace(
        surround("", text, ","), f"{_FIELD_PATTERN},", '"$1$2",'
    )
    return F.from_csv(
        F.when(text.contains("\uffff"), all_quoted).otherwise(text),
        ", ".join(f"{name} string" for name in field_names),
        {"escape": '"', "nullValue": "", "emptyValue": ""},
    )


def _cast_strict(text: Column, field: StructField) -> Column:
    """Cast ``text`` to the field's type, returning null unless it matches the accepted format."""
    match field.dataType:
        case StringType():
            return text
        case DateType():
            pattern = _DATE_PATTERN
        case TimestampNTZType():
            pattern = _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
        case BooleanType():
            pattern = "(?i:true|false)"
        case DoubleType():
            pattern = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
        case DecimalType(scale=scale):
            pattern = rf"-?[0-9]++(?:\.[0-9]{{1,{scale}}})?"
        case _:
            pattern = "-?[0-9]++"
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(field.dataType))
