"""Stage 5: flatten each feature and its notification into one row, and parse the flat log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import is_true, alias_columns
from obsmill.functions.documents import Json
from obsmill.functions.json_text import to_json_text
from obsmill.operators.stage import Stage
from obsmill.schemas import (
    FEATURE_PAIR_JSON,
    FLAT_JSON,
    FLAT_OBSERVATION,
    OBSERVATION,
    POSITION_COLUMNS,
)

MISSING_KEY_PLACEHOLDER = "None"

COUNTERS = {"records_not_parsed_total": "count(reason)"}


def _source_fields(pair: Json, latitude_first: bool) -> dict[str, Json]:
    """Map each flat column to its source field in a `{notification, data}` pair."""
    feature_properties = pair["data"]["properties"]
    coordinates = pair["data"]["geometry"]["coordinates"]
    notification_properties = pair["notification"]["properties"]
    metadata = pair["notification"]["_meta"]
    return {
        "wigos_id": feature_properties["wigos_station_identifier"],
        "result_time": feature_properties["resultTime"],
        "phenomenon_time": feature_properties["phenomenonTime"],
        "latitude": coordinates[0 if latitude_first else 1],
        "longitude": coordinates[1 if latitude_first else 0],
        "altitude": coordinates[2],
        "observed_property": feature_properties["name"],
        "observed_value": feature_properties["value"],
        "observed_unit": feature_properties["units"],
        "notification_data_id": notification_properties["data_id"],
        "notification_pubtime": notification_properties["pubtime"],
        "notification_datetime": notification_properties["datetime"],
        "notification_wigos_id": notification_properties["wigos_station_identifier"],
        "meta_broker": metadata["broker"],
        "meta_topic": metadata["topic"],
        "meta_time_received": metadata["time_received"],
    }


def flatten_stage(latitude_first: bool = False) -> Stage:
    """Build the stage that flattens features with exactly three coordinates and rejects the rest.

    GeoJSON puts longitude first. `latitude_first` swaps the two, for appending to a table that was
    populated that way. The record key routes a report's rows to one partition; it is not unique.
    """

    def apply(log: DataFrame) -> DataFrame:
        records, pair = FEATURE_PAIR_JSON.parse(log)
        sources = _source_fields(pair, latitude_first)
        has_coordinates = is_true(pair["data"]["geometry"]["coordinates"].length() == 3)
        key_parts = (
            sources[name]
            for name in ("wigos_id", "notification_data_id", "result_time")
        )
        key = F.concat_ws(
            "-",
            *(F.coalesce(p.text(), F.lit(MISSING_KEY_PLACEHOLDER)) for p in key_parts),
        )
        fields = alias_columns(
            record_key=key,
            reason=F.when(~has_coordinates, "not parsed"),
            **{
                name: sources[name].typed(data_type)
                for name, data_type in FLAT_OBSERVATION.items()
            },
        )
        flat_json = F.when(
            F.isnull("reason"), to_json_text(F.struct(*FLAT_OBSERVATION))
        )
        flattened = records.select(
            *POSITION_COLUMNS, "logged_at", "record_json", *fields
        )
        return flattened.withColumn(
            "record_json", flat_json.otherwise(F.col("record_json"))
        )

    return Stage("flatten", apply, COUNTERS)


def read_flat_records(log: DataFrame) -> DataFrame:
    """Parse every flat log record into typed columns; `readable` is true only for JSON objects."""
    records, record = FLAT_JSON.parse(log)
    fields = alias_columns(
        ktimestamp=F.unix_millis("logged_at"),
        **{
            name: record[name].typed(data_type)
            for name, data_type in FLAT_OBSERVATION.items()
        },
        readable=record.is_object(),
    )
    return records.select(
        *POSITION_COLUMNS, *fields, "logged_at", "record_key", "record_json"
    )


def parse_observations(log: DataFrame) -> DataFrame:
    """Return the readable flat log records in the observation table's schema."""
    return read_flat_records(log).filter("readable").select(*OBSERVATION)
