"""Infer the key paths and value types of JSON lines with arbitrary structure.

Spark parses each line as a variant and expands it level by level. Its parser has depth and size
limits, and expressions cannot recurse. The few lines that it rejects, or that are nested deeper
than any export, therefore fall back to a Python scanner, which has no such limits.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    flatten,
    get,
    inline,
    lit,
    map_entries,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    when,
)

from tagcrate.plans.staging import materialize

# Song fields are at nesting level five of a document.
_MAX_DEPTH = 7
_END_SENTINEL = "tagcrate: end of line"
_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_COUNTS = "path string, json_type string, occurrences bigint, documents bigint"

_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")(?P<key>[ \t\n\r]*+:)?
        |(?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)
        |(?P<boolean>true|false)|(?P<null>null)|(?P<object>\{)|(?P<array>\[)
        |(?P<end_of_object>\})|(?P<end_of_array>\])|(?P<comma>,)|(?P<end_of_line>\Z)
    )""",
    re.VERBOSE,
)
_JSON_TYPES = frozenset({"object", "array", "string", "number", "boolean", "null"})

# Pickle this module into task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def schema_report(lines: DataFrame) -> DataFrame:
    """Count each (`path`, `json_type`) pair across lines that are exactly one valid JSON object.

    Paths separate keys with `.` and append `[]` for each array level.
    """
    counts = materialize(_summed(_count_levels(lines)))
    needs_fallback = col("json_type").isNull()
    fallback_counts = counts.where(needs_fallback).mapInArrow(
        _count_fallback_lines, _COUNTS
    )
    return _summed(counts.where(~needs_fallback).union(fallback_counts))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")
    )


def _count_levels(lines: DataFrame) -> DataFrame:
    """Count each line's values. Fallback lines have their full text in `path` and a null type."""
    # The parser ignores trailing content, so append a sentinel. It is the second and last array
    # element only if the line contains exactly one value.
    wrapped = concat(lit("["), "line_text", lit(f',"{_END_SENTINEL}"]'))
    # Unlike a projection, a generator is not inlined into later filters, so a line is parsed once.
    parsed = explode(array(try_parse_json(wrapped).try_cast(_ARRAY)))
    is_valid = (size("parsed") == 2) & (
        get("parsed", 1).try_cast("string") == _END_SENTINEL
    )
    top_level = when(is_valid, _members(lit(""), get("parsed", 0).try_cast(_OBJECT)))
    expanded = lines.withColumn("parsed", parsed).select(
        "line_text", top_level.alias("level")
    )

    path_types = array()
    for _ in range(_MAX_DEPTH):
        level_types = transform(
            "level", lambda node: struct(node["path"].alias("path"), _json_type(node))
        )
        children = flatten(transform("level", _children))
        expanded = expanded.withColumns(
            {"found": concat(path_types, level_types), "level": children}
        )
        path_types = col("found")

    def with_counts(pairs: Column, occurrences: int, documents: int) -> Column:
        counts = lit(occurrences), lit(documents)
        rows = transform(
            pairs, lambda pair: struct(pair["path"], pair["json_type"], *counts)
        )
        return rows.cast(f"array<struct<{_COUNTS}>>")

    fallback = array(
        struct(col("line_text").alias("path"), lit(None).alias("json_type"))
    )
    path_counts = concat(
        with_counts(path_types, 1, 0), with_counts(array_distinct(path_types), 0, 1)
    )
    return expanded.select(
        inline(
            when(size("level") == 0, path_counts).otherwise(with_counts(fallback, 0, 1))
        )
    )


def _node(path: Column, value: Column) -> Column:
    return struct(
        path.alias("path"),
        value.alias("value"),
        value.try_cast(_OBJECT).alias("members"),
        value.try_cast(_ARRAY).alias("items"),
    )


def _members(prefix: Column, members: Column) -> Column:
    entries = map_entries(members)
    return transform(
        entries, lambda entry: _node(concat(prefix, entry["key"]), entry["value"])
    )


def _children(node: Column) -> Column:
    members = _members(concat(node["path"], lit(".")), node["members"])
    item_path = concat(node["path"], lit("[]"))
    items = transform(node["items"], lambda item: _node(item_path, item))
    return coalesce(members, items, array())


def _json_type(node: Column) -> Column:
    type_map = create_map(
        *map(lit, ["STRING", "string", "BOOLEAN", "boolean", "VOID", "null"])
    )
    scalar = coalesce(type_map[schema_of_variant(node["value"])], lit("number"))
    is_object = node["members"].isNotNull()
    is_array = node["items"].isNotNull()
    return (
        when(is_object, "object")
        .when(is_array, "array")
        .otherwise(scalar)
        .alias("json_type")
    )


def _count_fallback_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for line, num_docs in zip(
            batch["path"].to_pylist(), batch["documents"].to_pylist()
        ):
            if counts := scan_line(line):
                yield pa.record_batch(
                    {
                        # A key may contain an escaped lone surrogate, which UTF-8 cannot encode.
                        "path": [
                            path.encode(errors="replace").decode() for path, _ in counts
                        ],
                        "json_type": [json_type for _, json_type in counts],
                        "occurrences": [count * num_docs for count in counts.values()],
                        "documents": [num_docs] * len(counts),
                    }
                )


def scan_line(line: str) -> Counter[tuple[str, str]]:
    """Count nested values by (path, type); empty unless the line is exactly one JSON object."""
    counts = Counter()
    # Stack of open containers, each with the path prefix of its children.
    stack = [("line", None)]
    expected, path, position = {"object"}, None, 0
    while (token := _TOKEN.match(line, position)) and (
        kind := token.lastgroup
    ) in expected:
        position = token.end()
        if kind == "end_of_line":
            return counts
        if kind == "key":
            expected = _JSON_TYPES
            path = stack[-1][1] + json.loads(token["string"])
            continue
        if kind in _JSON_TYPES and path is not None:
            counts[path, kind] += 1
        if kind == "object":
            stack.append((kind, "" if path is None else f"{path}."))
        elif kind == "array":
            stack.append((kind, f"{path}[]"))
        elif kind.startswith("end_of"):
            stack.pop()
        container, path = stack[-1]
        child_kinds = {"key"} if container == "object" else _JSON_TYPES
        end_kind = f"end_of_{container}"
        if kind == "comma":
            expected = child_kinds
        elif kind == container:
            expected = {*child_kinds, end_kind}
        else:
            expected = {end_kind} if container == "line" else {"comma", end_kind}
    return Counter()
