import json

from obsmill.operators.flatten import flatten_stage, parse_observations
from obsmill.operators.stage import run_stage
from obsmill.plans import inspection, stages
from obsmill.schemas import FLAT_OBSERVATION
from obsmill.sources.logs import FolderSink
from obsmill.sources.tables import read_table
from tests.support import plain_feed as plain
from tests.support.builders import make_log_record
from tests.support.tables import assert_rows, make_df, collect_rows


def expected_flattened_rows(data):
    pairs = (
        (row, plain.flatten(row["value"])) for row in plain.records(data, "feature_log")
    )
    return [row | flattened for row, flattened in pairs if flattened]


def test_flattens_observations(spark, data):
    assert_rows(
        stages.flatten_observations(spark, data.path), expected_flattened_rows(data)
    )


def test_typed_view_of_observation_log(spark, data):
    assert_rows(
        inspection.scan_observation_log(spark, data.path), plain.flat_rows(data)
    )


def test_observation_log_round_trips_with_explicit_nulls(spark, awkward, folder):
    sink = FolderSink(folder)
    expected = expected_flattened_rows(awkward)

    counters = run_stage(
        flatten_stage(), read_table(spark, awkward.path, "feature_log"), sink
    )

    assert counters["records_not_parsed_total"] == len(awkward["feature_log"]) - len(
        expected
    )
    assert_rows(parse_observations(sink.accepted()).drop("ktimestamp"), expected)
    for record in collect_rows(sink.accepted()):
        assert list(json.loads(record["record_json"])) == list(FLAT_OBSERVATION)


def test_supports_latitude_first_coordinates(spark):
    feature = make_log_record(0, {"data": {"geometry": {"coordinates": [1, 2, 3]}}})
    row = (
        flatten_stage(latitude_first=True)
        .apply(make_df(spark, "feature_log", [feature]))
        .first()
    )
    assert (row.latitude, row.longitude, row.altitude) == (1, 2, 3)
