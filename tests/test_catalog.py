"""Tests for querying warehouse tables by name through the Spark SQL catalog."""

from obsmill.sources.folders import Folder
from obsmill.sources.tables import read_table
from obsmill.warehouse.loader import Warehouse
from tests.support import plain_feed as plain
from tests.support.builders import make_log_record
from tests.support.tables import append_file


def expected_partition_stats(phase, source, rows):
    by_date = plain.group_by(
        rows, lambda row: row["result_time"] and row["result_time"].date()
    )
    return [
        {
            "moment": phase,
            "source": source,
            "result_date": date,
            "row_count": len(group),
            "log_partitions": len({row["partition_id"] for row in group}),
            "stations": len({row["wigos_id"] for row in group} - {None}),
            "greatest_offset": max(row["koffset"] for row in group),
        }
        for date, group in by_date.items()
    ]


def test_catalog_refreshes_after_load_and_date_filter_prunes_partitions(
    spark, tmp_path, capsys
):
    def append_and_read_log(offset, result_time):
        append_file(
            tmp_path,
            "observation_log",
            [make_log_record(offset, {"result_time": result_time})],
        )
        return read_table(spark, str(tmp_path), "observation_log")

    def query_values(query):
        return sorted(row[0] for row in warehouse.catalog.sql(query).collect())

    warehouse = Warehouse(
        Folder(spark, f"{tmp_path}/it's a warehouse"), database="named"
    )
    warehouse.set_up(append_and_read_log(1, "2024-02-26T23:59:59Z"))
    assert query_values("SELECT count(*) FROM observations") == [0]
    for offset, result_time in (2, "2024-02-27T00:00:00Z"), (3, None):
        warehouse.load(append_and_read_log(offset, result_time))
        for name in ("observations", "typed_observation_log"):
            assert query_values(f"SELECT koffset FROM {name}") == list(
                range(1, offset + 1)
            )
        assert query_values("SELECT max_offset FROM load_offsets") == [offset]
    tables = {
        table.name
        for table in spark.catalog.listTables("named")
        if not table.isTemporary
    }
    assert tables == {"observations", "load_offsets"}

    single_day_df = spark.sql(
        "SELECT koffset FROM named.observations WHERE result_date = '2024-02-27'"
    )
    single_day_df.explain("formatted")
    assert (
        "2024-02-27"
        in capsys.readouterr().out.partition("PartitionFilters")[2].splitlines()[0]
    )
    assert [row.koffset for row in single_day_df.collect()] == [2]

    # A session with an empty catalog can re-register the stored tables.
    spark.sql("DROP TABLE named.observations")
    warehouse.declare(read_table(spark, str(tmp_path), "observation_log"))
    assert query_values(
        "SELECT koffset FROM observations WHERE result_date IS NULL"
    ) == [3]
