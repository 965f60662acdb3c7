"""Inference of a merged, nested schema from the distinct skeletons of JSON lines.

A feed of any size usually has only a few dozen skeletons. Each is flattened into (path, type) pairs, such as
"the elements of ``tags`` can be strings", and the distinct pairs fully determine the schema.
"""

import json
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from wordtide import settings

# A value's key path (None denotes an array element) and its type name.
_PathType = tuple[tuple[str | None, ...], str | None]

_JSON_TYPE_NAMES = {
    dict: "struct",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "bigint",
    float: "double",
}


def infer_field_types(
    skeletons: DataFrame, size_bytes: int
) -> dict[Hashable, dict[str, str]]:
    """Infer the type of each top-level key per ``group``, from distinct ``skeleton`` rows totalling ``size_bytes``.

    If the input is too large to collect, it is flattened on the executors. The result is the same either way.
    """
    path_types = defaultdict(set)
    skeletons = skeletons.select("group", "skeleton")
    if size_bytes <= settings.broadcast_bytes(skeletons.sparkSession):
        for group, skeleton in skeletons.collect():
            path_types[group].update(_extract_path_types(skeleton))
    else:
        for group, serialized in (
            skeletons.mapInArrow(_serialize_path_types, skeletons.schema)
            .distinct()
            .collect()
        ):
            path, value_type = json.loads(serialized)
            path_types[group].add((tuple(path), value_type))
    return {group: _top_level_types(pairs) for group, pairs in path_types.items()}


def format_struct_type(types: Mapping[str, str]) -> str:
    """Format keys and their types as ``struct<key:type,...>``, with keys sorted in UTF-8 byte order."""
    return f"struct<{','.join(f'{key}:{types[key]}' for key in sorted(types))}>"


def _extract_path_types(skeleton: str) -> Iterator[_PathType]:
    def to_numeric_placeholder(digits: str) -> int | float:
        return 0 if -(2**63) <= int(digits) < 2**63 else 0.0

    stack = [((), json.loads(skeleton, parse_int=to_numeric_placeholder))]
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPE_NAMES.get(type(value))
        if isinstance(value, dict):
            stack += [
                ((*path, key.encode(errors="replace").decode()), child)
                for key, child in value.items()
            ]
        elif isinstance(value, list):
            stack += [((*path, None), child) for child in value]


def _serialize_path_types(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each group's skeletons with their JSON-serialized (path, type) pairs."""
    for batch in batches:
        entries = {
            (row["group"], pair)
            for row in batch.to_pylist()
            for pair in _extract_path_types(row["skeleton"])
        }
        rows = [
            {"group": group, "skeleton": json.dumps(pair)} for group, pair in entries
        ]
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _top_level_types(path_types: Iterable[_PathType]) -> dict[str, str]:
    """Resolve field types bottom-up. Mixed-type and all-null fields fall back to ``string``."""
    types_by_path = defaultdict(set)
    child_types = defaultdict(dict)
    for path, value_type in path_types:
        types_by_path[path] |= {value_type} - {None}
    for path in sorted(types_by_path.keys() - {()}, key=len, reverse=True):
        if types_by_path[path] == {"struct"}:
            resolved_type = format_struct_type(child_types[path])
        elif types_by_path[path] == {"array"}:
            resolved_type = f"array<{child_types[path].get(None, 'string')}>"
        elif types_by_path[path] == {"bigint", "double"}:
            resolved_type = "double"
        else:
            resolved_type = (
                min(types_by_path[path]) if len(types_by_path[path]) == 1 else "string"
            )
        child_types[path[:-1]][path[-1]] = resolved_type
    return child_types[()]
