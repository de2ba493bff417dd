"""Every field that landed JSON files hold, whether declared or not."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from assay.sources.raw_json import record_values

FIELDS = "path string, records long, types array<string>, first long, last long, declared boolean"

# Declared nodes below which every field counts as declared: maps, and texts that take nested values whole.
ANYTHING = "anything"

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _node(dtype: DataType):
    """The declared schema as plain values that travel to the tasks."""
    if isinstance(dtype, StructType):
        return {f.name: _node(f.dataType) for f in dtype.fields}
    if isinstance(dtype, ArrayType):
        return [_node(dtype.elementType)]
    return ANYTHING if isinstance(dtype, (MapType, StringType)) else None


def _below(value, path: str, node):
    """(path, value, declared node or None, whether declared) of the members of an object or list."""
    if isinstance(value, dict):
        for key, member in value.items():
            known = node == ANYTHING or isinstance(node, dict) and key in node
            yield f"{path}.{key}" if path else key, member, node if node == ANYTHING else node[key] if known else None, known
    elif isinstance(value, list):
        known = node == ANYTHING or isinstance(node, list)
        for member in value:
            yield f"{path}[]", member, node if node == ANYTHING else node[0] if known else None, known


def record_fields(record: dict, node) -> dict[str, tuple[set, bool]]:
    """JSON types and declaration of every path in a record."""
    found: dict = {}
    left = [("", record, node, True)]
    while left:
        path, value, own, _ = left.pop()
        for member in _below(value, path, own):
            types, declared = found.get(member[0], (set(), False))
            found[member[0]] = types | {_TYPES[type(member[1])]}, declared or member[3]
            left.append(member)
    return found


def landed_fields(raw: DataFrame, declared: StructType) -> DataFrame:
    """(path, records, types, first_landed, last_landed, declared) for every path in the records of ``raw``.

    ``raw`` has ``body`` and ``modified_at``.  A path joins keys by ``.``;
    ``[]`` after a list's key means its elements.  Every task sends one row a
    path and batch of files; files without records are passed over.
    """
    schema = _node(declared)

    def run(batches):
        for batch in batches:
            totals: dict = {}
            for body, modified in zip(batch.column("body").to_pylist(), batch.column("modified").to_pylist()):
                for record in record_values(body):
                    for path, (types, known) in record_fields(record, schema).items():
                        n, seen, first, last, before = totals.get(path, (0, set(), modified, modified, False))
                        totals[path] = n + 1, seen | types, min(first, modified), max(last, modified), before or known
            rows = [(path, n, sorted(types), first, last, known) for path, (n, types, first, last, known) in totals.items()]
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.string(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["path", "records", "types", "first", "last", "declared"])

    found = raw.select("body", F.unix_micros("modified_at").alias("modified")).mapInArrow(run, FIELDS)
    return found.groupBy("path").agg(
        F.sum("records").alias("records"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"),
        F.timestamp_micros(F.min("first")).alias("first_landed"), F.timestamp_micros(F.max("last")).alias("last_landed"),
        F.bool_or("declared").alias("declared"))
