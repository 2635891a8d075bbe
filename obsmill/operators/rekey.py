"""A stage that rekeys notifications by mirror, and a template for writing custom stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import alias_columns
from obsmill.functions.documents import parse_json
from obsmill.functions.text import link_host
from obsmill.schemas import POSITION_COLUMNS


def rekey_by_mirror(log: DataFrame) -> DataFrame:
    """Key each record by the host of its first mirror link, leaving its JSON unchanged."""
    records, notification = parse_json(log)
    host = link_host(notification["_meta"]["cache_links"][0].text())
    reason = (
        F.when(host != "", None)
        .when(notification.is_object(), "no link")
        .otherwise("unreadable")
    )
    return records.select(
        *POSITION_COLUMNS,
        "logged_at",
        "record_json",
        *alias_columns(record_key=host, reason=reason),
    )
