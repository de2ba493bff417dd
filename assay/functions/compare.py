"""Compare nested values with all they contain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def holds_map(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return any(holds_map(f.dataType) for f in dtype.fields)
    return isinstance(dtype, MapType) or isinstance(dtype, ArrayType) and holds_map(dtype.elementType)


def comparable(value: Column, dtype: DataType) -> Column:
    """``value`` in a form that Spark can compare: every map, at any depth, as the sorted list of its entries.

    Lists keep their order and null stays apart from everything else, empty lists and texts included.
    """
    if not holds_map(dtype):
        return value
    if isinstance(dtype, MapType):
        return F.array_sort(F.transform(F.map_entries(value), lambda e: F.struct(
            e["key"].alias("key"), comparable(e["value"], dtype.valueType).alias("value"))))
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda x: comparable(x, dtype.elementType))
    return F.when(value.isNotNull(), F.struct(*[comparable(value.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]))
