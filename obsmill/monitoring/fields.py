"""Profile the fields and types that publishers actually send, regardless of the schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import evaluate_once, alias_columns
from obsmill.functions.documents import parse_json

_CONTAINERS_TYPE = (
    "array<struct<path:string,members:map<string,variant>,items:array<variant>>>"
)
_OCCURRENCES_TYPE = "array<struct<path:string,json_type:string>>"

# The direct children of the containers in `walk.open`, each parsed as a map or array if it is one.
_NEXT_LEVEL_SQL = """transform(
    flatten(transform(walk.open, parent -> coalesce(
        transform(map_entries(parent.members),
            member -> struct(concat(parent.path, '/', member.key) AS path, member.value AS value)),
        transform(parent.items,
            item -> struct(concat(parent.path, '/*') AS path, item AS value))))),
    node -> struct(node.path AS path, node.value AS value,
        try_variant_get(node.value, '$', 'map<string,variant>') AS members,
        try_variant_get(node.value, '$', 'array<variant>') AS items))"""
_JSON_TYPE_SQL = """CASE
    WHEN node.members IS NOT NULL THEN 'object'
    WHEN node.items IS NOT NULL THEN 'array'
    WHEN node.value IS NULL OR is_variant_null(node.value) THEN 'null'
    WHEN try_variant_get(node.value, '$', 'binary') IS NOT NULL THEN 'string'
    WHEN schema_of_variant(node.value) = 'BOOLEAN' THEN 'boolean'
    ELSE 'number' END"""
_DESCEND_SQL = f"""transform(array({_NEXT_LEVEL_SQL}), level -> struct(
    transform(filter(level, node -> node.members IS NOT NULL OR node.items IS NOT NULL),
        node -> struct(node.path AS path, node.members AS members, node.items AS items)) AS open,
    concat(walk.seen, transform(level,
        node -> struct(node.path AS path, {_JSON_TYPE_SQL} AS json_type))) AS seen))[0]"""
# The number of opening brackets is an upper bound on the nesting depth.
_ALL_OCCURRENCES_SQL = f"""aggregate(
    sequence(1, regexp_count(record_json, r'[\\[{{]')),
    struct(
        CAST(array(struct('', members, NULL)) AS {_CONTAINERS_TYPE}) AS open,
        CAST(array() AS {_OCCURRENCES_TYPE}) AS seen),
    (walk, depth) -> if(size(walk.open) = 0, walk, {_DESCEND_SQL}),
    walk -> sort_array(walk.seen))"""


def profile_json_fields(log_df: DataFrame) -> DataFrame:
    """Return occurrences, record counts and first/last seen times per topic, path and JSON type.

    Paths are `/`-separated keys, with `*` for any array item. The ingestion metadata in `_meta`
    is excluded. Each record is traversed breadth-first within its own row, so the log is scanned
    once regardless of nesting depth, and only partial aggregates are shuffled.
    """
    records_df, notification = parse_json(log_df)
    members = F.map_filter(notification.members(), lambda key, _: key != "_meta")
    objects_df = records_df.filter(notification.is_object()).select(
        "logged_at",
        "record_json",
        *alias_columns(topic=notification["_meta"]["topic"].text(), members=members),
    )
    flagged_occurrences_sql = """transform(seen, (each, at) ->
        struct(each.path, each.json_type, NOT each <=> get(seen, at - 1) AS is_first))"""
    aggregations = alias_columns(
        occurrences=F.count("*"),
        records=F.count_if("is_first"),
        first_seen=F.min("logged_at"),
        last_seen=F.max("logged_at"),
    )
    return (
        evaluate_once(objects_df, seen=F.expr(_ALL_OCCURRENCES_SQL))
        .selectExpr(
            "topic",
            "logged_at",
            f"inline({flagged_occurrences_sql}) AS (path, json_type, is_first)",
        )
        .groupBy("topic", "path", "json_type")
        .agg(*aggregations)
    )
