from datetime import date
from obsmill.sources.tables import read_table
from obsmill.warehouse.lookup import Lookup, LookupTable
from tests.support.builders import after_start
from tests.support.tables import assert_rows


def test_filters_are_combined_and_pushed_down(spark, awkward, folder, capsys):
    table = LookupTable(folder)
    table.rebuild(read_table(spark, awkward.path, "observations"))
    start = after_start(hours=30)
    end = after_start(hours=54)

    result_df = table.find(
        Lookup(station="town-0", topic="topic-0", observed=(start, end))
    )

    matching_rows = [
        row for row in awkward["observations"] if row["wigos_id"] == "town-0"
    ]
    matching_rows = [row for row in matching_rows if row["meta_topic"] == "topic-0"]
    assert_rows(
        result_df,
        [row for row in matching_rows if start <= (row["result_time"] or end) < end],
    )
    assert table.find().count() == len(awkward["observations"])
    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(wigos_id,town-0)" in plan
    assert "report_date" in plan.partition("PartitionFilters")[2].partition("\n")[0]
