"""Input and output helpers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmill.operators import content, decode, dedup, flatten
from obsmill.operators.feed import FeedConfig
from obsmill.operators.ingest import SURFACE_REPORTS_SUBSCRIPTION
from obsmill.operators.reports import EXTENDED_DIALECT, STANDARD_DIALECT
from obsmill.operators.stage import Stage
from obsmill.schemas import LOGS
from obsmill.sources.descriptors import DescriptorTables
from obsmill.sources.folders import Folder, create_scratch_folder
from obsmill.sources.http_mirrors import HttpMirrors
from obsmill.sources.mirrors import Mirrors, RecordedMirrors
from obsmill.sources.tables import read_table
from obsmill.warehouse.loader import Warehouse

# Stages 2 to 5, in pipeline order.
STAGE_NAMES = ("validate", "content", "decode", "flatten")


def resolve_output_folder(spark: SparkSession, output: str | None) -> Folder:
    return Folder(spark, output) if output else create_scratch_folder(spark, "output")


def read_stored_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def load_recorded_mirrors(spark: SparkSession, data_dir: str) -> RecordedMirrors:
    return RecordedMirrors(read_table(spark, data_dir, "mirror_responses"))


def build_feed_config(
    spark: SparkSession,
    data_dir: str,
    subscription: str = SURFACE_REPORTS_SUBSCRIPTION,
    live_mirrors: bool = False,
    any_template: bool = False,
) -> FeedConfig:
    tables = DescriptorTables.read(spark, data_dir, versions=any_template)
    dialect = EXTENDED_DIALECT if any_template else STANDARD_DIALECT
    return FeedConfig(
        _mirrors(spark, data_dir, live_mirrors), tables, subscription, dialect
    )


def build_stages_by_input(
    spark: SparkSession, data_dir: str, live_mirrors: bool = False
) -> dict[str, Stage]:
    """Build stages 2 to 5, keyed by input log name."""
    stages = (
        build_stage(spark, data_dir, stage_name, live_mirrors)
        for stage_name in STAGE_NAMES
    )
    return dict(zip(LOGS, stages))


def build_stage(
    spark: SparkSession, data_dir: str, stage_name: str, live_mirrors: bool = False
) -> Stage:
    """Build one of the stages in `STAGE_NAMES`, reading only the tables it needs from `data_dir`."""
    match stage_name:
        case "validate":
            return dedup.dedup_stage()
        case "content":
            return content.content_stage(_mirrors(spark, data_dir, live_mirrors))
        case "decode":
            return decode.decode_stage(
                DescriptorTables.read(spark, data_dir, meanings=True)
            )
        case "flatten":
            return flatten.flatten_stage()
    raise ValueError(f"the stage must be one of {', '.join(STAGE_NAMES)}")


def open_warehouse_with_offsets(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    history_df: DataFrame | None = None,
    database: str | None = None,
) -> Warehouse:
    """Open a warehouse, seeding its offsets from `load_offsets` if it has none committed."""
    warehouse = Warehouse(
        resolve_output_folder(spark, output), history_df, database=database
    )
    if not warehouse.offsets.batches():
        warehouse.set_marks(read_table(spark, data_dir, "load_offsets"))
    return warehouse


def _mirrors(spark: SparkSession, data_dir: str, live_mirrors: bool) -> Mirrors:
    return HttpMirrors() if live_mirrors else load_recorded_mirrors(spark, data_dir)
