"""Schema drift profiling for the JSON payloads of the undocumented feed."""

import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
FIELD_COUNTS_TYPE = pa.list_(
    pa.struct(
        [("json_path", pa.string()), ("json_type", pa.string()), ("values", pa.int64())]
    )
)


def profile_schema_drift(payloads_df: DataFrame) -> DataFrame:
    """Return occurrence counts and first and last fetch times for each JSON path and value type.

    Neither keys nor depth are known in advance. Built-in functions need a job per nesting level,
    so tasks count the fields of each body in Python and Spark sums the counts. A body nested too
    deeply to parse (many thousands of levels) fails the job with an error naming its ``payload_id``.
    """
    field_counts_df = payloads_df.select("payload_id", "fetched_at", "body").mapInArrow(
        _count_fields,
        "fetched_at timestamp_ntz, "
        "fields array<struct<json_path string, json_type string, values bigint>>",
    )
    return (
        field_counts_df.select("fetched_at", F.inline("fields"))
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("values").alias("value_count"),
            F.count("*").alias("payload_count"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        documents = map(
            _parse_json_object,
            batch["payload_id"].to_pylist(),
            batch["body"].to_pylist(),
        )
        field_counts = pa.array(
            map(_count_document_fields, documents), FIELD_COUNTS_TYPE
        )
        yield pa.record_batch(
            {"fetched_at": batch["fetched_at"], "fields": field_counts}
        )


def _count_document_fields(document: dict) -> list[tuple[bytes, str, int]]:
    """Count a document's values by JSON path and type.

    Values are batched by path, as most are leaves of similarly structured array elements.
    """
    counts = defaultdict(int)
    stack = [(key, [value]) for key, value in document.items()]
    while stack:
        path, values = stack.pop()
        value_types = list(map(type, values))
        for value_type in set(value_types):
            counts[path, value_type] += value_types.count(value_type)
        if list in value_types:
            arrays = [value for value in values if type(value) is list]
            stack.append((f"{path}[]", list(chain.from_iterable(arrays))))
        if dict in value_types:
            objects = [value for value in values if type(value) is dict]
            children_by_key = defaultdict(list)
            for key, child in chain.from_iterable(map(dict.items, objects)):
                children_by_key[key].append(child)
            stack += [
                (f"{path}.{key}", children) for key, children in children_by_key.items()
            ]
    # A key may contain an unpaired surrogate, which can't be encoded as UTF-8.
    return [
        (path.encode(errors="replace"), JSON_TYPES[value_type], count)
        for (path, value_type), count in counts.items()
    ]


def _parse_json_object(payload_id: int, body: str | None) -> dict:
    if not (body or "").lstrip().startswith("{"):
        return {}
    try:
        return json.loads(body, parse_int=float, parse_constant=_reject_json_constant)
    except ValueError:
        return {}
    except RecursionError:
        raise ValueError(
            f"payload {payload_id} is nested too deeply to list its fields"
        ) from None


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")
