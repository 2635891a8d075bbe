from operator import itemgetter
from obsmill.sources.tables import read_table
from obsmill.warehouse.compaction import (
    DELIVERY_COLUMNS,
    REPORT_KEY,
    CompactedTable,
    compact,
)
from tests.support import plain_feed as plain
from tests.support.builders import START, after_start, make_observation
from tests.support.tables import assert_rows, make_df, collect_rows


def group_by_report(rows):
    reports = plain.group_by(rows, itemgetter(*REPORT_KEY))
    return {key: group for key, group in reports.items() if None not in key and key[2]}


def select_best_delivery(rows):
    for column, agg_func in zip(DELIVERY_COLUMNS, (max, min)):
        best = agg_func((row[column] for row in rows if row[column]), default=None)
        rows = [row for row in rows if row[column] == best]
    return rows


def test_merge_matches_full_compaction_and_is_idempotent(spark, awkward, folder):
    observations_df = read_table(spark, awkward.path, "observations")
    changes_df = observations_df.filter("koffset % 5 = 0").distinct()
    expected = collect_rows(compact(observations_df))
    table = CompactedTable(folder)
    table.rebuild(observations_df.filter("koffset % 5 != 0"))

    table.merge(changes_df)
    assert_rows(table.read(), expected)
    assert table.merge(changes_df).filter("action != 'kept'").count() == 0
    assert_rows(table.read(), expected)
    table.rebuild(table.read())
    assert_rows(table.read(), expected)


def test_late_correction_rewrites_only_its_date_partition(spark, folder):
    original = make_observation(1, "a", START, 1.0)
    other_day = make_observation(2, "a", after_start(days=3), 2.0)
    correction = make_observation(
        3, "a", START, 9.0, notification_pubtime=after_start(days=5)
    )
    table = CompactedTable(folder)
    table.rebuild(make_df(spark, "observations", [original, other_day]))
    pre_merge_df = table.read()

    actions_df = table.merge(make_df(spark, "observations", [correction]))

    assert [row.action for row in actions_df.collect()] == ["replaced"]
    assert_rows(table.read(), [correction, other_day])
    assert_rows(pre_merge_df, [original, other_day])
    (shared_file,) = set(table.read().inputFiles()) & set(pre_merge_df.inputFiles())
    assert "2024-03-01" in shared_file
