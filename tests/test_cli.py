import pytest

from obsmill.cli import build_parser, main
from obsmill.warehouse.feed_runs import FeedRuns
from obsmill.warehouse.loader import Warehouse
from tests.support.builders import (
    HEADER_DESCRIPTORS,
    START,
    TOPIC,
    encode_header_bits,
    make_log_record,
    make_notification,
    make_raw_message,
)
from tests.support.plain_reports import bits_of, encode_bufr_report
from tests.support.tables import append_file, collect_rows, write_table


def test_parser_rejects_invalid_arguments(capsys):
    for invalid_args in (
        "wind_roses data --output out",
        "wind_roses",
        "no_such_job data",
    ):
        with pytest.raises(SystemExit):
            build_parser().parse_args(invalid_args.split())
    assert "unrecognized arguments: --output" in capsys.readouterr().err


def test_feed_run_applies_cli_options(sample, tmp_path, folder, capsys):
    for name in ("bufr_elements", "bufr_sequences", "mirror_responses"):
        write_table(tmp_path, name, sample[name])
    topics = ("wanted/here", TOPIC)
    edition_3_report = encode_bufr_report(
        [*HEADER_DESCRIPTORS, "012101"],
        encode_header_bits() + bits_of(28_535, 16),
        edition=3,
    )
    messages = [
        make_raw_message(
            message_id, make_notification(topic, edition_3_report), topic=topic
        )
        for message_id, topic in enumerate(topics)
    ]
    write_table(tmp_path, "raw_messages", messages)
    options = [
        "--output",
        folder.uri,
        "--subscription",
        "x, wanted/#",
        "--clock",
        "2024-02-27",
    ]

    main(["messages_to_observations", str(tmp_path), *options, "--any-template"])

    assert "air_temperature" in capsys.readouterr().out
    runs = FeedRuns(folder)
    assert [row.meta_topic for row in runs.observations().collect()] == ["wanted/here"]
    assert {row["run_at"] for row in collect_rows(runs.counters())} == {START}


@pytest.mark.parametrize("job", ["stream_load_observations"])
def test_second_run_resumes_from_last_offset(spark, tmp_path, folder, job):
    high_water_mark = {"partition_id": 0, "max_offset": 1, "insert_time": START}
    write_table(tmp_path, "load_offsets", [high_water_mark])
    write_table(tmp_path, "observations", [])
    for run, offsets in enumerate([(1, 2), (3,)]):
        append_file(
            tmp_path,
            "observation_log",
            [make_log_record(offset, {}) for offset in offsets],
        )
        result_path = str(tmp_path / f"result-{run}")
        main([job, str(tmp_path), "--output", folder.uri, "--save", result_path])
        assert spark.read.parquet(result_path).first().partition_id == 0
    assert sorted(
        row.koffset for row in Warehouse(folder).observations().collect()
    ) == [2, 3]
