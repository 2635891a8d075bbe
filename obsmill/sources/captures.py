"""Reader for broker messages captured to text files by an MQTT client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmill.functions.columns import alias_columns
from obsmill.session import configure


def read_capture(
    spark: SparkSession, path: str, broker: str, first_id: int = 0
) -> DataFrame:
    """Parse `<epoch seconds><tab><topic><tab><payload>` lines into the `raw_messages` schema.

    The payload is hex-encoded to preserve line breaks and invalid bytes. Message IDs start at
    `first_id` and depend on the input splits, so write the result to storage before using it.
    """
    fields = F.split("value", "\t")
    columns = alias_columns(
        message_id=F.monotonically_increasing_id() + first_id,
        topic=fields[1],
        payload=F.to_binary(fields[2], F.lit("hex")),
        broker=F.lit(broker),
        received_at=F.timestamp_seconds(F.floor(fields[0].cast("decimal(21,9)"), 6)),
    )
    return configure(spark).read.text(path).select(*columns)
