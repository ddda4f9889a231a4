"""String expressions for keys, ids and tags."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_text(value: Column | str) -> Column:
    """Trim surrounding spaces and convert to upper case."""
    return F.upper(F.trim(value))


def non_empty(column: str) -> Column:
    """Replace empty strings with null."""
    return F.when(F.col(column) != "", F.col(column))


def is_integer_id(column: str) -> Column:
    """Check whether an id is 1 to 18 ASCII digits, which always fit in a ``bigint``. Returns null for a null id."""
    return F.col(column).cast("string").rlike(r"\A[0-9]{1,18}\z")


def parse_integer_id(column: str) -> Column:
    """Cast an id to ``bigint``, or return null if it is not 1 to 18 ASCII digits."""
    return F.when(is_integer_id(column), F.col(column).try_cast("long"))


def concat_key(*columns: str) -> Column:
    """Concatenate the columns without a separator. Returns null if any of them is null."""
    return F.concat(*(F.col(column).cast("string") for column in columns))


def hash_columns(*columns: str) -> Column:
    """Hash string and integer columns with SHA-256. Unlike Spark's ``hash``, this is sensitive to null positions."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def label_if_not_null(column: str, label: str) -> Column:
    """Return ``label`` if the column is not null, otherwise null."""
    return F.when(F.isnotnull(column), label)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark reads dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def is_in(column: str, values: Iterable[str]) -> Column:
    """Build a string ``Column.isin`` predicate, passed to Spark as one SQL expression instead of value by value."""
    literals = ", ".join(map(sql_text, values))
    return F.expr(f"{column} in ({literals})" if literals else "false")
