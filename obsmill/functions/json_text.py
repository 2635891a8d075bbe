"""Serialise columns to JSON and add members to existing JSON strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsmill.functions.times import ISO_MICROS

_WRITE_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": ISO_MICROS}


def to_json_text(value: Column) -> Column:
    """Serialise a struct or variant to JSON, preserving null fields and microsecond precision."""
    return F.to_json(value, _WRITE_OPTIONS)


def with_member(
    text: Column, key: str, value: Column, parent: str | None = None
) -> Column:
    """Set `key` to `value` in a JSON object string, nested under `parent` if given.

    All other members are preserved, including unknown and null ones. The fast path inserts the new
    member after the opening brace. If the key may already exist or the target brace is ambiguous,
    the object is parsed and reserialised, which is several times more expensive.
    """
    quoted_parent = f'"{parent}"'
    brace_pattern = (rf"{quoted_parent}\s*:" if parent else r"\A") + r'\s*\{(?=\s*")'
    # Either key could also be written with Unicode escapes.
    can_splice = (
        text.rlike(brace_pattern) & ~text.rlike(f'"{key}"') & ~text.rlike(r"\\u00")
    )
    member = F.regexp_replace(to_json_text(F.struct(value.alias(key))), r"\}\z", ",")
    if parent:
        is_top_level = F.isnotnull(F.get_json_object(text, f"$.{parent}"))
        can_splice &= (F.regexp_count(text, F.lit(quoted_parent)) == 1) & is_top_level
        member = F.concat(F.lit(f"{quoted_parent}:"), member)
    spliced = F.call_function("array_join", F.split(text, brace_pattern), member)
    return F.when(can_splice, spliced).otherwise(
        _reserialise_with_member(text, key, value, parent)
    )


def _reserialise_with_member(
    text: Column, key: str, value: Column, parent: str | None
) -> Column:
    document = F.try_parse_json(text)

    def upsert_member(path: str, name: str, member: Column) -> Column:
        members = F.try_variant_get(document, path, "map<string,variant>")
        other_members = F.coalesce(
            F.map_filter(members, lambda k, _: k != name), F.create_map()
        )
        return F.to_variant_object(
            F.map_concat(other_members, F.create_map(F.lit(name), member))
        )

    # `to_variant_object` rejects a plain string, but accepts any value wrapped in an array.
    variant = F.variant_get(F.to_variant_object(F.array(value)), "$[0]", "variant")
    if parent:
        return to_json_text(
            upsert_member("$", parent, upsert_member(f"$.{parent}", key, variant))
        )
    return to_json_text(upsert_member("$", key, variant))
