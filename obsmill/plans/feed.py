"""Jobs that run the feed pipeline end to end on raw messages, in a single batch."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from obsmill.analytics.stations import summarise_properties
from obsmill.monitoring import traffic
from obsmill.operators import feed as steps
from obsmill.operators.feed import FeedConfig
from obsmill.operators.ingest import SURFACE_REPORTS_SUBSCRIPTION
from obsmill.plans.inputs import build_feed_config, resolve_output_folder
from obsmill.sources.folders import materialize
from obsmill.sources.tables import read_for_parsing, read_table
from obsmill.warehouse.feed_runs import FeedRuns


def _process_feed(
    spark: SparkSession, data_dir: str
) -> tuple[FeedConfig, DataFrame, DataFrame]:
    config = build_feed_config(spark, data_dir)
    messages_df = read_for_parsing(spark, data_dir, "raw_messages")
    screened_df = materialize(steps.screen(messages_df, config), "screened")
    return config, screened_df, steps.process_screened_messages(screened_df, config)


def messages_to_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    subscription: str = SURFACE_REPORTS_SUBSCRIPTION,
    clock: datetime | None = None,
    live_mirrors: bool = False,
    any_template: bool = False,
) -> DataFrame:
    """Write the verified, deduplicated observations from all raw messages, and read them back.

    Also writes the dead letters from all stages and the run's counters, timestamped with `clock`.
    """
    config = build_feed_config(
        spark, data_dir, subscription, live_mirrors, any_template
    )
    feed_runs = FeedRuns(resolve_output_folder(spark, output))
    feed_runs.run(read_for_parsing(spark, data_dir, "raw_messages"), config, clock)
    return feed_runs.observations()


def station_property_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observation count, range and mean per station and property from the raw messages."""
    config, _, processed_df = _process_feed(spark, data_dir)
    return summarise_properties(
        steps.observations_with_first_flag(processed_df, config)
    )


def stage_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped, repaired and stored by each stage of a full run."""
    _, screened_df, processed_df = _process_feed(spark, data_dir)
    return steps.counters(screened_df, processed_df)


def message_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final outcome of each raw message, to trace reports missing from the table."""
    config, screened_df, processed_df = _process_feed(spark, data_dir)
    messages_df = read_table(spark, data_dir, "raw_messages")
    outcomes_df = steps.append_unsubscribed_messages(
        steps.fates(screened_df, processed_df), messages_df, config
    )
    return outcomes_df.select("message_id", "fate", "survivor_id", "stored_rows")


def publisher_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored, duplicate and dropped messages per topic and day, with drops split by stage."""
    _, screened_df, processed_df = _process_feed(spark, data_dir)
    return traffic.build_publisher_scorecard(steps.fates(screened_df, processed_df))
