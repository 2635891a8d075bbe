"""Schemas for the feed's tables and the expected structure of its JSON records."""

from __future__ import annotations

from collections.abc import Mapping

from obsmill.functions.documents import JsonReader

Schema = Mapping[str, str]

POSITION_COLUMNS = ("partition_id", "koffset")

RAW_MESSAGE = {
    "message_id": "bigint",
    "topic": "string",
    "payload": "binary",
    "broker": "string",
    "received_at": "timestamp",
}

LOG_RECORD = {
    "partition_id": "bigint",
    "koffset": "bigint",
    "logged_at": "timestamp",
    "record_key": "string",
    "record_json": "string",
}

FLAT_OBSERVATION = {
    "wigos_id": "string",
    "result_time": "timestamp",
    "phenomenon_time": "string",
    "latitude": "double",
    "longitude": "double",
    "altitude": "double",
    "observed_property": "string",
    "observed_value": "double",
    "observed_unit": "string",
    "notification_data_id": "string",
    "notification_pubtime": "timestamp",
    "notification_datetime": "timestamp",
    "notification_wigos_id": "string",
    "meta_broker": "string",
    "meta_topic": "string",
    "meta_time_received": "timestamp",
}

OBSERVATION = {
    "partition_id": "bigint",
    "koffset": "bigint",
    "ktimestamp": "bigint",
    **FLAT_OBSERVATION,
}

LOAD_OFFSET = {
    "partition_id": "bigint",
    "max_offset": "bigint",
    "insert_time": "timestamp",
}

DEAD_LETTER = {
    "stage": "string",
    "reason": "string",
    "detail": "string",
    "data": "string",
}

MIRROR_RESPONSE = {
    "url": "string",
    "requested_at": "timestamp",
    "http_status": "int",
    "latency_ms": "double",
    "response_body": "binary",
}

BUFR_ELEMENT = {
    "fxxyyy": "string",
    "element_name": "string",
    "element_unit": "string",
    "bit_width": "int",
    "decimal_scale": "int",
    "reference_value": "bigint",
}

BUFR_SEQUENCE = {"fxxyyy": "string", "members": "array<string>"}

BUFR_CODE = {"fxxyyy": "string", "code_figure": "int", "meaning": "string"}

BUFR_VERSION = {
    **BUFR_ELEMENT,
    **BUFR_SEQUENCE,
    "centre": "int",
    "table_version": "int",
}

STORED_FOLDER = {
    "folder_id": "bigint",
    "table_name": "string",
    "folder_path": "string",
    "kind": "string",
    "size_bytes": "bigint",
    "written_at": "timestamp",
    "published_at": "timestamp",
    "covers_until": "timestamp",
}

TABLE_READER = {
    "reader_id": "bigint",
    "table_name": "string",
    "opened_at": "timestamp",
    "lease_until": "timestamp",
}

# The input logs of stages 2 to 6, in order.
LOGS = (
    "notification_log",
    "pending_log",
    "content_log",
    "feature_log",
    "observation_log",
)

TABLES: Mapping[str, Schema] = {
    "raw_messages": RAW_MESSAGE,
    **dict.fromkeys(LOGS, LOG_RECORD),
    "mirror_responses": MIRROR_RESPONSE,
    "observations": OBSERVATION,
    "load_offsets": LOAD_OFFSET,
    "bufr_elements": BUFR_ELEMENT,
    "bufr_sequences": BUFR_SEQUENCE,
    "bufr_codes": BUFR_CODE,
    "bufr_versions": BUFR_VERSION,
    "mixed_content_log": LOG_RECORD,
    "stored_folders": STORED_FOLDER,
    "table_readers": TABLE_READER,
}


def _string_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


NOTIFICATION_JSON = JsonReader(
    {
        **_string_fields("id", "type", "version"),
        "conformsTo": ["string"],
        "geometry": {"type": "string", "coordinates": ["double"]},
        "properties": {
            **_string_fields("data_id", "metadata_id", "producer"),
            **_string_fields("pubtime", "datetime", "start_datetime", "end_datetime"),
            "cache": "boolean",
            "integrity": _string_fields("method", "value"),
            "content": {**_string_fields("encoding", "value"), "size": "double"},
        },
        # Security schemes are rare and free-form. Declaring them as strings defers to variant parsing.
        "links": [
            {
                **_string_fields(
                    "rel", "href", "type", "hreflang", "title", "security"
                ),
                "length": "double",
            }
        ],
        "_meta": _string_fields("topic"),
    }
)

FEATURE_PAIR_JSON = JsonReader(
    {
        "notification": {
            "properties": _string_fields(
                "data_id", "pubtime", "datetime", "wigos_station_identifier"
            ),
            "_meta": _string_fields("time_received", "broker", "topic"),
        },
        "data": {
            "geometry": {"coordinates": ["double"]},
            "properties": {
                **_string_fields(
                    "wigos_station_identifier", "resultTime", "phenomenonTime"
                ),
                **_string_fields("name", "units"),
                "value": "double",
            },
        },
    },
    null_is_absent=True,
)

FLAT_JSON = JsonReader(
    {
        name: "string" if data_type == "timestamp" else data_type
        for name, data_type in FLAT_OBSERVATION.items()
    },
    null_is_absent=True,
)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string that Spark's readers accept."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
