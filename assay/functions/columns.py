"""Resolve user-facing column names (``field`` or ``struct.field``) to Columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(df: DataFrame | None, name: str) -> Column:
    """A column by name; a top-level name containing dots wins over a struct path."""
    if df is not None and name in df.columns:
        return F.col(_quote(name))
    return F.col(".".join(_quote(p) for p in name.split(".")))


def to_col(df: DataFrame | None, c: str | Column) -> Column:
    return c if isinstance(c, Column) else column(df, c)


def has_column(schema: StructType, name: str) -> bool:
    """True when ``name`` is a top-level field or a path of nested struct fields (exact case)."""
    if name in schema.fieldNames():
        return True
    current = schema
    for part in name.split("."):
        if not isinstance(current, StructType) or part not in current.fieldNames():
            return False
        current = current[part].dataType
    return True


def column_type(schema: StructType, name: str):
    """The data type of a top-level or nested column, looked up in the schema without a Spark call."""
    if name in schema.fieldNames():
        return schema[name].dataType
    current = schema
    for part in name.split("."):
        if not isinstance(current, StructType) or part not in current.fieldNames():
            return None
        current = current[part].dataType
    return current


def sql_ref(df: DataFrame | None, name: str) -> str:
    """A column name as SQL text: a top-level name with dots is one identifier, else a struct path."""
    if df is not None and name in df.columns:
        return _quote(name)
    return ".".join(_quote(p) for p in name.split("."))


def sql_string(text: str) -> str:
    """A Python string as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
