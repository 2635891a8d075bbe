"""Tests for the rule violation, field loss, unknown descriptor and position mismatch reports."""

from collections import Counter

from obsmill.monitoring.reports import count_position_mismatches
from obsmill.plans import inspection, monitoring
from obsmill.schemas import FLAT_OBSERVATION
from obsmill.sources.descriptors import DescriptorTables
from tests.support import plain_feed as plain
from tests.support import plain_json as rules
from tests.support.builders import TOPIC, make_log_record, make_notification
from tests.support.plain_json import ABSENT, as_number, as_text, get_path, is_object
from tests.support.plain_reports import read_header
from tests.support.plain_weather import haversine_metres
from tests.support.tables import assert_rows, make_df


def find_rule_violations(notification):
    violations = set(rules.find_envelope_violations(notification))
    if not is_object(notification):
        return violations
    properties = get_path(notification, "properties")
    links = get_path(notification, "links")
    if not rules.validate_geometry(get_path(notification, "geometry"))[1]:
        violations.add("geometry")
    if is_object(properties):
        property_violations = [
            *rules.property_faults(properties),
            *rules.payload_faults(properties),
        ]
        violations.update(f"properties.{rule}" for rule in property_violations)
    for _, rule in rules.find_link_violations(links):
        violations.add(
            "links" if rule in ("no_links", "not_object") else f"links.{rule}"
        )
    if not all(valid for _, valid in rules.validate_link_security(links)):
        violations.add("links.security")
    return violations


def test_counts_rule_violations_by_topic(spark, data):
    notifications = [row["value"] for row in plain.records(data, "notification_log")]
    assert all(
        bool(find_rule_violations(notification)) != rules.is_valid(notification)
        for notification in notifications
    )
    counts = Counter(
        (as_text(get_path(notification, "_meta", "topic")), rule)
        for notification in notifications
        for rule in find_rule_violations(notification)
    )
    expected = [
        {"topic": topic, "rule": rule, "records": n}
        for (topic, rule), n in counts.items()
    ]
    assert_rows(inspection.schema_fault_summary(spark, data.path), expected)


def test_counts_missing_and_unreadable_fields(spark, data):
    expected = []
    for topic, rows in plain.group_by(
        plain.flat_rows(data), lambda row: row["meta_topic"]
    ).items():
        for name in FLAT_OBSERVATION:
            missing_flags = [
                get_path(row["value"], name) in (ABSENT, None)
                for row in rows
                if row[name] is None
            ]
            counts = {
                "missing": missing_flags.count(True),
                "unreadable": missing_flags.count(False),
            }
            if missing_flags:
                expected.append(
                    counts
                    | {"meta_topic": topic, "column_name": name, "records": len(rows)}
                )
    assert_rows(monitoring.flat_field_losses(spark, data.path), expected)


def test_counts_unknown_descriptors_by_centre(spark, data):
    known_descriptors = {
        row["fxxyyy"] for row in data["bufr_elements"] + data["bufr_sequences"]
    }
    counts = Counter(
        (header["centre"], code)
        for header in (read_header(row["payload"]) for row in plain.reports(data))
        for code in set((header["descriptors"] or "").split(",")) - known_descriptors
        if code.startswith(("0", "3"))
    )
    expected = [
        {"centre": key[0], "fxxyyy": key[1], "reports": n} for key, n in counts.items()
    ]
    assert_rows(monitoring.unknown_descriptors(spark, data.path), expected)


def test_counts_position_mismatches_in_decodable_reports(spark, data):
    decodable_reports = [
        row for row in plain.reports(data) if row["subsets"] is not None
    ]
    counts_by_topic = {}
    for row in (row for row in decodable_reports if len(row["subsets"]) == 1):
        first_values, geometry = dict(reversed(row["subsets"][0])), get_path(
            row["value"], "geometry"
        )
        report_position = first_values.get("005001"), first_values.get("006001")
        point = [as_number(get_path(geometry, "coordinates", axis)) for axis in (1, 0)]
        if get_path(geometry, "type") == "Point" and None not in (
            *report_position,
            *point,
        ):
            within_tolerance = [
                haversine_metres(report_position, candidate) <= 1000
                for candidate in (point, point[::-1])
            ]
            match_status = (
                "agreeing"
                if within_tolerance[0]
                else "swapped" if within_tolerance[1] else "elsewhere"
            )
            topic = as_text(get_path(row["value"], "_meta", "topic"))
            counts_by_topic.setdefault(topic, Counter(topic=topic)).update(
                [match_status, "reports"]
            )
    tables = DescriptorTables.read(spark, data.path)
    assert_rows(
        count_position_mismatches(
            make_df(spark, "content_log", decodable_reports), tables
        ),
        counts_by_topic.values(),
    )


def test_distinguishes_swapped_coordinates_from_distant_points(spark, sample):
    points = [
        [-80.644, 40.17],
        [279.356, 40.17],
        [40.17, -80.644],
        [-80.6, 40.2],
        [-80.644, "40"],
    ]
    notifications = [
        make_notification() | {"geometry": {"type": "Point", "coordinates": p}}
        for p in points
    ]
    log_df = make_df(
        spark,
        "content_log",
        [make_log_record(*entry) for entry in enumerate(notifications)],
    )
    result_df = count_position_mismatches(
        log_df, DescriptorTables.read(spark, sample.path)
    )
    assert result_df.collect() == [(TOPIC, 4, 2, 1, 1)]
