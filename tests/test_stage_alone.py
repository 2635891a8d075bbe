"""Tests for standalone stage runs and the shared error log."""

import json
import math
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from obsmill.operators import stage as stage_module
from obsmill.operators.decode import PROFILE
from obsmill.operators.stage import run_stage
from obsmill.plans import streams
from obsmill.plans.inputs import build_stage
from obsmill.sources.folders import Folder
from obsmill.sources.logs import ErrorLog, FolderSink, read_dead_letters
from obsmill.sources.tables import read_table
from tests.support import plain_feed as plain
from tests.support.builders import make_log_record, make_notification
from tests.support.tables import assert_rows, make_df, append_file, collect_rows


def test_standalone_decode_runs_in_four_batches(spark, data):
    outputs = [
        row
        | {"destination": "output", "conforms_to": [PROFILE]}
        | {
            "record_key": (
                None
                if row["data_id"] is None
                else "{data_id}-{feature_no}".format(**row)
            )
        }
        for row in plain.features(data)
    ]
    null_fields = dict.fromkeys(
        "record_key feature_id report_id conforms_to observed_value".split()
    )
    failed = (row for row in plain.reports(data) if row["subsets"] is None)
    errors = [
        row | null_fields | {"destination": "error", "feature_no": -1} for row in failed
    ]
    result = streams.run_stage_alone(spark, data.path)
    assert_rows(result.drop("batch_no"), outputs + errors)

    consumed = sorted(
        {(*plain.position(row), row["batch_no"]) for row in collect_rows(result)}
    )
    batch_sizes = Counter(batch_no for _, _, batch_no in consumed)
    assert len(batch_sizes) == 4 and max(batch_sizes.values()) <= math.ceil(
        len(data["content_log"]) / 4
    )
    for previous, current in pairwise(consumed):
        assert previous[0] < current[0] or (
            previous[1] < current[1] and previous[2] <= current[2]
        )


def test_chained_stages_resume_and_share_error_log(spark, sample, tmp_path):
    def run(stage, input_log):
        logs = {"input_log": input_log, "output_log": stage, "error_log": "errors"}
        paths = {
            name: str(tmp_path / log)
            for name, log in (logs | {"output": "state"}).items()
        }
        written = streams.run_stage_alone(
            spark, sample.path, stage=stage, batch_size=2, **paths
        )
        return sorted((row.batch_no, row.destination) for row in written.collect())

    valid = make_notification("good")
    invalid = make_notification("noise", b"no report")
    append_file(
        tmp_path,
        "content_log",
        [make_log_record(*entry) for entry in enumerate([valid, invalid, valid])],
    )
    assert run("decode", "content_log.parquet") == [
        (0, "error"),
        (0, "output"),
        (1, "output"),
    ]
    # Simulate a crash before the micro-batch was committed to the checkpoint.
    for commit_file in Path(
        tmp_path, "state/positions/decode/checkpoint/commits"
    ).iterdir():
        commit_file.unlink()
    append_file(tmp_path, "content_log", [make_log_record(3, valid)])
    assert run("decode", "content_log.parquet")[2:] == [(1, "output"), (2, "output")]
    assert run("flatten", "decode") == [(0, "output"), (0, "output"), (1, "output")]
    dead_letters = read_dead_letters(
        ErrorLog(Folder(spark, f"{tmp_path}/errors")).read()
    ).collect()
    assert [(row.stage, json.loads(row.data)) for row in dead_letters] == [
        ("decode", invalid)
    ]


def test_dead_letters_are_published_to_error_log_after_restart(
    spark, folder, monkeypatch
):
    original_publish = Folder.publish_as
    error_log = ErrorLog(folder / "errors")

    def publish_or_fail(staged, target):
        if "/errors/" in target.uri:
            raise InterruptedError
        original_publish(staged, target)

    stage = build_stage(spark, "", "flatten")
    log = make_df(spark, "feature_log", [make_log_record(0, {})])
    sink = FolderSink(folder / "flat", error_log.part_of(stage.name))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_as", publish_or_fail)
        run_stage(stage, log, sink)
    assert error_log.read().count() == 0
    run_stage(stage, log, sink)
    assert (error_log.read().count(), sink.rejected().count()) == (1, 0)


def test_feature_positions_are_independent_of_partitioning(
    spark, sample, folder, monkeypatch
):
    monkeypatch.setattr(stage_module, "OFFSETS_PER_INPUT", 8)
    stage = build_stage(spark, sample.path, "decode")
    logs = []
    for num_partitions in (2, 7):
        sink = FolderSink(folder / str(num_partitions))
        run_stage(
            stage,
            read_table(spark, sample.path, "content_log").repartition(num_partitions),
            sink,
        )
        logs.append(sorted(collect_rows(sink.accepted()), key=plain.position))
    assert logs[0] == logs[1]
    assert len(set(map(plain.position, logs[0]))) == len(plain.features(sample))
