"""Lossless CSV reading and writing: values round-trip exactly.

The files are UTF-8 with a header. Null is written as ``%N``; percent signs, line breaks and NUL characters are
percent-encoded. This keeps null distinct from any string and each record on one line, so large files are splittable.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fibreledger.functions.text import quoted
from fibreledger.sources.files import glob_literal
from fibreledger.sources.schemas import SchemaError

CORRUPT_FLAG_COLUMN = "_unreadable"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "%N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D", "\0": "%00"}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame of atomic-typed columns to a new folder as CSV, with upper-case column names."""
    serialized_df = df.select(
        *(_serialize_field(field).alias(field.name.upper()) for field in df.schema)
    )
    serialized_df.write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files with the given schema, flagging corrupt records in ``CORRUPT_FLAG_COLUMN``.

    A record is corrupt if it has too few or too many fields, or an invalid value.
    The header must contain exactly the schema's columns, in any order and case, and be the same in all files.
    """
    path = glob_literal(folder)
    header_columns = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    if sorted(map(str.lower, header_columns)) != sorted(map(str.lower, schema.names)):
        mismatched_columns = set(map(str.lower, header_columns)) ^ set(
            map(str.lower, schema.names)
        )
        raise SchemaError(
            f"{folder} has other columns than expected: {', '.join(sorted(mismatched_columns))}"
        )
    raw_schema = StructType(
        [
            StructField(name, StringType())
            for name in (*header_columns, CORRUPT_FLAG_COLUMN)
        ]
    )
    reader = spark.read.options(
        **_CSV_OPTIONS,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_FLAG_COLUMN,
    )
    parsed_columns = [_parse_field(field).alias(field.name) for field in schema]
    is_corrupt = reduce(
        or_, map(_is_corrupt_field, schema), F.isnotnull(CORRUPT_FLAG_COLUMN)
    )
    return reader.csv(path, raw_schema).select(
        *parsed_columns, is_corrupt.alias(CORRUPT_FLAG_COLUMN)
    )


def _serialize_field(field: StructField) -> Column:
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, TimestampType):
        return F.date_format(value, _TIMESTAMP_FORMAT)
    if isinstance(field.dataType, StringType):
        for character, escape in _ESCAPES.items():
            value = F.replace(value, F.lit(character), F.lit(escape))
    return value


def _parse_field(field: StructField) -> Column:
    raw_value = F.col(quoted(field.name))
    if isinstance(field.dataType, StringType):
        for character, escape in reversed(_ESCAPES.items()):
            raw_value = F.replace(raw_value, F.lit(escape), F.lit(character))
    return raw_value.try_cast(field.dataType)


def _is_corrupt_field(field: StructField) -> Column:
    """Check whether a non-null string fails to cast to the field's type, or is a decimal that would be rounded."""
    raw_value = F.col(quoted(field.name))
    cast_value = raw_value.try_cast(field.dataType)
    is_rounded = (
        cast_value != raw_value.try_cast("decimal(38,18)")
        if isinstance(field.dataType, DecimalType)
        else F.lit(False)
    )
    return raw_value.isNotNull() & (cast_value.isNull() | is_rounded)
