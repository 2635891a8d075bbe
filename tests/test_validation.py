import pytest

from obsmill.plans import inspection
from tests.support import plain_json as plain
from tests.support.plain_feed import records
from tests.support.plain_json import (
    ABSENT,
    as_number,
    as_text,
    as_time,
    get_path,
    is_object,
)
from tests.support.tables import assert_rows


def members(data, key):
    """Return a (record, value) pair for each notification that has the given top-level key."""
    pairs = (
        (row, get_path(row["value"], key)) for row in records(data, "notification_log")
    )
    return [(row, value) for row, value in pairs if value is not ABSENT]


def test_envelope(spark, data):
    expected = [
        row | {"rule": rule}
        for row in records(data, "notification_log")
        for rule in plain.find_envelope_violations(row["value"])
    ]
    assert_rows(inspection.check_envelope(spark, data.path), expected)


def test_geometry(spark, data):
    expected = [
        row | dict(zip(("shape", "valid"), plain.validate_geometry(geometry)))
        for row, geometry in members(data, "geometry")
    ]
    assert_rows(inspection.check_geometry(spark, data.path), expected)


@pytest.mark.parametrize(
    ("job", "faults"),
    [
        (inspection.check_properties, plain.property_faults),
        (inspection.check_payload_fields, plain.payload_faults),
    ],
)
def test_property_and_payload_rules(spark, data, job, faults):
    expected = [
        row | {"rule": rule}
        for row, properties in members(data, "properties")
        if is_object(properties)
        for rule in faults(properties)
    ]
    assert_rows(job(spark, data.path), expected)


def test_links(spark, data):
    expected = [
        row | {"link_no": link_no, "rule": rule}
        for row, links in members(data, "links")
        for link_no, rule in plain.find_link_violations(links)
    ]
    assert_rows(inspection.check_links(spark, data.path), expected)


def test_link_security(spark, data):
    expected = [
        row | {"link_no": link_no, "valid": valid}
        for row, links in members(data, "links")
        for link_no, valid in plain.validate_link_security(links)
    ]
    assert_rows(inspection.check_link_security(spark, data.path), expected)


def test_parses_notifications_into_typed_columns(spark, data):
    def extract_fields(notification):
        properties = get_path(notification, "properties")
        geometry = get_path(notification, "geometry")
        point = (
            get_path(geometry, "coordinates")
            if get_path(geometry, "type") == "Point"
            else None
        )
        has_datetime = get_path(properties, "datetime") is not ABSENT
        return {
            "notice_id": as_text(get_path(notification, "id")),
            "pubtime": as_time(get_path(properties, "pubtime")),
            "start_time": as_time(
                get_path(properties, "datetime" if has_datetime else "start_datetime")
            ),
            "end_time": as_time(
                get_path(properties, "datetime" if has_datetime else "end_datetime")
            ),
            "geometry_type": as_text(get_path(geometry, "type")),
            "longitude": as_number(get_path(point, 0)),
            "latitude": as_number(get_path(point, 1)),
            "integrity_method": as_text(get_path(properties, "integrity", "method")),
            "content_encoding": as_text(get_path(properties, "content", "encoding")),
            "topic": as_text(get_path(notification, "_meta", "topic")),
            "canonical_links": plain.canonical_links(notification),
        }

    object_rows = [
        row for row in records(data, "notification_log") if is_object(row["value"])
    ]
    expected = [row | extract_fields(row["value"]) for row in object_rows]
    assert_rows(inspection.parse_notifications(spark, data.path), expected)
