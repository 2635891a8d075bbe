"""Named validation rules for the notification schema, and reports of rule violations.

A rule is a boolean column that is true for valid values. Formats are not checked: any string passes
as an ID, timestamp or link. A key with a null value counts as present, and extra keys are allowed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import all_of, is_true
from obsmill.functions.documents import Json, parse_json
from obsmill.functions.payloads import DIGEST_METHODS, ENCODINGS
from obsmill.operators.link_security import is_valid_security
from obsmill.schemas import NOTIFICATION_JSON, POSITION_COLUMNS

Rules = dict[str, Column]

# Constants defined by the notification format.
NOTIFICATION_TYPE = "Feature"
LEGACY_VERSION = "v04"
MAX_INLINE_SIZE = 4096


def _optional(value: Json, predicate: Callable[[Json], Column]) -> Column:
    return value.is_absent() | predicate(value)


def envelope_rules(notice: Json) -> Rules:
    conforms_to = notice["conformsTo"]
    version = notice["version"]
    return {
        "id": notice["id"].is_text(),
        "type": notice["type"].text() == NOTIFICATION_TYPE,
        "geometry": notice["geometry"].is_present(),
        "properties": notice["properties"].is_object(),
        "links": notice["links"].is_present(),
        "edition": conforms_to.is_present() != version.is_present(),
        "conforms_to": _optional(
            conforms_to, lambda value: value.is_array_of(Json.is_text)
        ),
        "version": _optional(version, lambda value: value.text() == LEGACY_VERSION),
    }


def property_rules(properties: Json) -> Rules:
    datetime_field = properties["datetime"]
    has_range = (
        properties["start_datetime"].is_present()
        & properties["end_datetime"].is_present()
    )
    optional_string_keys = ("start_datetime", "end_datetime", "metadata_id", "producer")
    return {
        "pubtime": properties["pubtime"].is_text(),
        "data_id": properties["data_id"].is_text(),
        "time_choice": datetime_field.is_present() != has_range,
        "datetime": _optional(
            datetime_field, lambda value: value.is_text() | value.is_null()
        ),
        **{
            key: _optional(properties[key], Json.is_text)
            for key in optional_string_keys
        },
        "cache": _optional(properties["cache"], Json.is_boolean),
    }


def payload_rules(properties: Json) -> Rules:
    integrity = properties["integrity"]
    content = properties["content"]
    has_integrity = integrity.is_object()
    has_content = content.is_object()
    size = content["size"]
    return {
        "integrity": has_integrity | integrity.is_absent(),
        "integrity_method": ~has_integrity
        | integrity["method"].text().isin(*DIGEST_METHODS),
        "integrity_value": ~has_integrity | integrity["value"].is_text(),
        "content": has_content | content.is_absent(),
        "content_encoding": ~has_content | content["encoding"].text().isin(*ENCODINGS),
        "content_size": ~has_content
        | size.is_whole_number() & (size.number() <= MAX_INLINE_SIZE),
        "content_value": ~has_content
        | (F.length(content["value"].text()) <= MAX_INLINE_SIZE),
    }


def link_rules(link: Json) -> Rules:
    return {
        "rel": link["rel"].is_text(),
        "href": link["href"].is_text(),
        **{
            key: _optional(link[key], Json.is_text)
            for key in ("type", "hreflang", "title")
        },
        "length": _optional(link["length"], Json.is_whole_number),
    }


def is_valid_geometry(geometry: Json) -> Column:
    """Accept null, a Point or a Polygon. Coordinate ranges and ring closure are not checked."""

    def is_position(value: Json) -> Column:
        return value.is_array_of(Json.is_number, at_least=2)

    def is_ring(value: Json) -> Column:
        return value.is_array_of(is_position, at_least=4)

    geometry_type = geometry["type"].text()
    coordinates = geometry["coordinates"]
    return is_true(
        F.when(geometry_type == "Point", is_position(coordinates))
        .when(geometry_type == "Polygon", coordinates.is_array_of(is_ring))
        .otherwise(geometry.is_null())
    )


@lru_cache
def is_valid_notification(notice: Json, id_column: str | None = None) -> Column:
    """Check whether a notification passes every rule. The expression is large, so it is cached.

    Pass `id_column` when data IDs were assigned at ingestion and are not yet in the documents.
    """

    def is_valid_link(link: Json) -> Column:
        return all_of(link_rules(link).values()) & _optional(
            link["security"], is_valid_security
        )

    properties = notice["properties"]
    rules = (
        envelope_rules(notice) | property_rules(properties) | payload_rules(properties)
    )
    rules["geometry"] = is_valid_geometry(notice["geometry"])
    rules["links"] = notice["links"].is_array_of(is_valid_link, at_least=1)
    if id_column:
        rules["data_id"] = F.isnotnull(id_column)
    return is_true(all_of(rules.values()))


def _failed_rules(rules: Rules, prefix: str = "") -> Column:
    """Return an array of failed rule names, with a null for each rule that passes."""
    return F.array(
        *(F.when(rule, None).otherwise(prefix + name) for name, rule in rules.items())
    )


def _single_violation(rule_name: str) -> Column:
    return F.array(F.lit(rule_name))


def _explode_violations(df: DataFrame, violations: Column, *keys: str) -> DataFrame:
    return df.select(
        *POSITION_COLUMNS, *keys, F.explode(violations).alias("rule")
    ).filter("rule IS NOT NULL")


def find_envelope_violations(log_df: DataFrame) -> DataFrame:
    """Return one row per record and violated top-level rule."""
    records_df, notice = parse_json(log_df)
    violations = F.when(notice.is_object(), _failed_rules(envelope_rules(notice)))
    return _explode_violations(
        records_df, violations.otherwise(_single_violation("not_object"))
    )


def find_property_violations(log_df: DataFrame) -> DataFrame:
    """Return one row per record and violated rule for IDs, timestamps and optional properties."""
    return _check_property_rules(log_df, property_rules)


def find_payload_violations(log_df: DataFrame) -> DataFrame:
    """Return one row per record and violated checksum or inline content rule."""
    return _check_property_rules(log_df, payload_rules)


def _check_property_rules(
    log_df: DataFrame, build_rules: Callable[[Json], Rules]
) -> DataFrame:
    records_df, notice = parse_json(log_df)
    properties = notice["properties"]
    return _explode_violations(
        records_df.filter(properties.is_object()),
        _failed_rules(build_rules(properties)),
    )


def validate_geometries(log_df: DataFrame) -> DataFrame:
    """Return the geometry type and a validity flag for each record with a `geometry` key."""
    records_df, notice = parse_json(log_df)
    geometry = notice["geometry"]
    geometry_type = geometry["type"].text()
    shape = F.when(geometry_type.isin("Point", "Polygon"), geometry_type).when(
        geometry.is_null(), "null"
    )
    return records_df.filter(geometry.is_present()).select(
        *POSITION_COLUMNS,
        shape.otherwise("other").alias("shape"),
        is_valid_geometry(geometry).alias("valid"),
    )


def find_link_violations(log_df: DataFrame) -> DataFrame:
    """Return one row per record, link and violated rule; a record without links has `link_no` -1."""
    links_df = _evaluate_per_link(log_df, _failed_link_rules, "broken").fillna(
        {"link_no": -1}
    )
    return _explode_violations(
        links_df, F.coalesce("broken", _single_violation("no_links")), "link_no"
    )


def validate_link_security(log_df: DataFrame) -> DataFrame:
    """Return a validity flag for the security schemes of each link that declares them."""

    def check_security(link: Json) -> Column:
        return F.when(
            link["security"].is_present(), is_valid_security(link["security"])
        )

    return _evaluate_per_link(log_df, check_security, "valid").filter(
        "valid IS NOT NULL"
    )


def summarize_violations(log_df: DataFrame) -> DataFrame:
    """Count the records that violate each rule per topic, to show publishers what to fix.

    Rules nested in `properties` and `links` are prefixed accordingly. A record counts once per rule.
    """
    records_df, notice = NOTIFICATION_JSON.parse(log_df)
    properties = notice["properties"]
    links = notice["links"]
    top_level_rules = envelope_rules(notice)
    top_level_rules |= {
        "geometry": is_valid_geometry(notice["geometry"]),
        "links": links.length() > 0,
    }
    property_violations = _failed_rules(
        property_rules(properties) | payload_rules(properties), "properties."
    )

    def get_link_violations(link: Json) -> Column:
        rules = link_rules(link) | {
            "security": _optional(link["security"], is_valid_security)
        }
        return F.when(link.is_object(), _failed_rules(rules, "links.")).otherwise(
            _single_violation("links")
        )

    violations = F.concat(
        _failed_rules(top_level_rules),
        F.when(properties.is_object(), property_violations).otherwise(F.array()),
        F.flatten(links.gather(get_link_violations)),
    )
    distinct_violations = F.when(
        notice.is_object(), F.array_distinct(violations)
    ).otherwise(_single_violation("not_object"))
    with_topic_df = records_df.withColumn("topic", notice["_meta"]["topic"].text())
    violations_df = _explode_violations(with_topic_df, distinct_violations, "topic")
    return violations_df.groupBy("topic", "rule").agg(F.count("*").alias("records"))


def _failed_link_rules(link: Json) -> Column:
    return F.when(link.is_object(), _failed_rules(link_rules(link))).otherwise(
        _single_violation("not_object")
    )


def _evaluate_per_link(
    log_df: DataFrame, evaluate_link: Callable[[Json], Column], output_column: str
) -> DataFrame:
    records_df, notice = parse_json(log_df)
    links = notice["links"]
    exploded_results = F.posexplode_outer(links.each(evaluate_link)).alias(
        "link_no", output_column
    )
    return records_df.filter(links.is_present()).select(
        *POSITION_COLUMNS, exploded_results
    )
