import time
from datetime import timedelta

import pytest

from obsmill.operators.flatten import parse_observations
from obsmill.schemas import OBSERVATION
from obsmill.sources.folders import Folder
from obsmill.sources.leases import LeaseHeldError
from obsmill.sources.tables import read_table
from obsmill.warehouse import audit, offsets, repair
from obsmill.warehouse.catalog import LOG_VIEW
from obsmill.warehouse.loader import Warehouse
from tests.support import plain_feed as plain
from tests.support.builders import START, after_start, make_log_record
from tests.support.tables import assert_rows, make_df, collect_rows, write_table

# The second record's JSON is intentionally truncated.
RECORDS = [
    make_log_record(5, {"wigos_id": "a"}),
    make_log_record(6, "{"),
    make_log_record(2, {}, partition=1),
]
LATER_RECORDS = [
    make_log_record(9, {"wigos_id": "b"}),
    make_log_record(0, None, partition=7),
]


def collect_positions(df):
    return sorted(map(plain.position, collect_rows(df)))


def collect_marks(warehouse):
    return {
        row["partition_id"]: row["max_offset"]
        for row in collect_rows(warehouse.marks())
    }


def test_load_is_idempotent_across_reruns_and_offset_resets(spark, folder):
    warehouse = Warehouse(folder)
    log = make_df(spark, "observation_log", RECORDS)
    warehouse.set_up(log, clock=START)
    table = spark.table(warehouse.catalog.observations)
    assert (
        table.columns == [*OBSERVATION, "batch", "result_date"] and table.count() == 0
    )
    assert spark.table(LOG_VIEW).count() == 2

    warehouse.load(log)
    warehouse.load(log, clock=after_start(hours=1))
    assert {row["insert_time"] for row in collect_rows(warehouse.marks())} == {
        after_start(hours=1)
    }
    warehouse.set_up(log)
    assert collect_marks(warehouse) == {0: 4, 1: 1}
    warehouse.load(log)

    assert collect_positions(warehouse.observations()) == [(0, 5), (1, 2)]
    assert collect_positions(warehouse.quarantine.read()) == [(0, 6)]
    assert collect_marks(warehouse) == {0: 6, 1: 2}


@pytest.mark.parametrize("stop_before", ["observations", "quarantine", "offsets"])
def test_interrupted_load_is_recovered(spark, folder, monkeypatch, stop_before):
    original_publish = Folder.publish_as

    def publish_or_fail(staged, target):
        if f"/{stop_before}/" in target.uri:
            raise InterruptedError
        original_publish(staged, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_as", publish_or_fail)
        Warehouse(folder).load(make_df(spark, "observation_log", RECORDS))
    warehouse = Warehouse(folder)

    warehouse.load(make_df(spark, "observation_log", RECORDS + LATER_RECORDS))

    assert collect_positions(warehouse.observations()) == [(0, 5), (0, 9), (1, 2)]
    assert collect_positions(warehouse.quarantine.read()) == [(0, 6), (7, 0)]
    assert collect_marks(warehouse) == {0: 9, 1: 2, 7: 0}


def test_concurrent_load_is_rejected_until_lease_expires(spark, folder):
    log = make_df(spark, "observation_log", RECORDS)
    with Warehouse(folder).exclusive():
        with pytest.raises(LeaseHeldError):
            Warehouse(folder).load(log)
        Warehouse(folder, lease=timedelta(0)).load(log)
    assert collect_marks(Warehouse(folder)) == {0: 6, 1: 2}


def test_long_running_load_renews_lease(folder):
    lease_duration = timedelta(seconds=2)
    with Warehouse(folder, lease=lease_duration).exclusive():
        time.sleep(3)
        with pytest.raises(LeaseHeldError), Warehouse(
            folder, lease=lease_duration
        ).exclusive():
            pass


def test_high_water_marks_separate_new_and_loaded_records(spark, awkward):
    log, marks = (
        read_table(spark, awkward.path, t) for t in ("observation_log", "load_offsets")
    )
    new_rows = plain.filter_unloaded_rows(awkward, awkward["observation_log"])
    assert_rows(offsets.filter_beyond_marks(log, marks), new_rows)
    loaded_rows = [row for row in awkward["observation_log"] if row not in new_rows]
    assert_rows(offsets.filter_within_marks(log, marks), loaded_rows)


def test_offset_filters_are_pushed_down(spark, awkward, capsys):
    log, marks = (
        read_table(spark, awkward.path, t) for t in ("observation_log", "load_offsets")
    )
    parse_observations(offsets.filter_beyond_marks(log, marks)).explain("formatted")
    assert (
        "GreaterThan(koffset,6100)"
        in capsys.readouterr().out.partition("PushedFilters")[2]
    )


@pytest.mark.parametrize("count", [65, 1000])
def test_offset_filters_are_pushed_down_for_many_partitions(
    spark, tmp_path, capsys, count
):
    records = [
        make_log_record(7000 + partition + partition % 4, None, partition=partition)
        for partition in range(-1, 2 * count)
    ]
    write_table(tmp_path, "observation_log", records)
    marks = [
        {"partition_id": partition, "max_offset": 7001 + partition}
        for partition in range(0, 2 * count, 2)
    ]
    log = read_table(spark, str(tmp_path), "observation_log")
    new_df = offsets.filter_beyond_marks(log, make_df(spark, "load_offsets", marks))
    new_df.explain("formatted")
    pushed_filters = (
        capsys.readouterr().out.partition("PushedFilters")[2].splitlines()[0]
    )
    assert pushed_filters.count("GreaterThan(koffset,") == count
    assert_rows(new_df, [record for record in records if record["partition_id"] % 4])


def test_counts_recent_records_as_of_given_time(spark):
    times = [
        after_start(microseconds=999),
        after_start(milliseconds=1),
        after_start(days=1),
    ]
    log = make_df(
        spark,
        "observation_log",
        [make_log_record(n, None, t) for n, t in enumerate(times)],
    )
    as_of = after_start(minutes=10, milliseconds=900)
    expected = {"as_of": as_of, "cut_off": START, "recent_records": 2}
    assert collect_rows(audit.count_recent(log, as_of)) == [expected]
    assert tuple(audit.count_recent(log.limit(0)).first()) == (None, None, 0)


def test_repair_preserves_row_count_and_fixes_all_positions(spark, awkward):
    repaired = repair.repair_positions(read_table(spark, awkward.path, "observations"))
    assert repaired.count() == len(awkward["observations"])
    assert repair.get_position_fixes(repaired).count() == 0
