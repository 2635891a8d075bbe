"""Typed views of notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import evaluate_once, alias_columns
from obsmill.functions.documents import Json, parse_json
from obsmill.functions.times import parse_timestamp
from obsmill.operators.validation import is_valid_notification
from obsmill.schemas import LOG_RECORD, NOTIFICATION_JSON, POSITION_COLUMNS


def canonical_links(notification: Json) -> Column:
    """Return the `href` of each link whose `rel` is `canonical`, in order, or an empty array."""
    return notification["links"].gather(
        lambda link: F.when(link["rel"].text() == "canonical", link["href"].text())
    )


def parse_notification_log(log: DataFrame) -> DataFrame:
    """Extract the main fields from every record that is a JSON object, valid or not."""
    records, notification = parse_json(log)
    properties = notification["properties"]
    geometry = notification["geometry"]
    instant = properties["datetime"]
    is_point = geometry["type"].text() == "Point"

    def parse_time_bound(key: str) -> Column:
        text = F.when(instant.is_present(), instant.text()).otherwise(
            properties[key].text()
        )
        return parse_timestamp(text)

    fields = alias_columns(
        notice_id=notification["id"].text(),
        data_id=properties["data_id"].text(),
        pubtime=properties["pubtime"].timestamp(),
        start_time=parse_time_bound("start_datetime"),
        end_time=parse_time_bound("end_datetime"),
        geometry_type=geometry["type"].text(),
        longitude=F.when(is_point, geometry["coordinates"][0].number()),
        latitude=F.when(is_point, geometry["coordinates"][1].number()),
        integrity_method=properties["integrity"]["method"].text(),
        content_encoding=properties["content"]["encoding"].text(),
        topic=notification["_meta"]["topic"].text(),
        canonical_links=canonical_links(notification),
    )
    return records.filter(notification.is_object()).select(*POSITION_COLUMNS, *fields)


def validate_notifications(log: DataFrame) -> DataFrame:
    """Return every record with a `valid` flag and the fields used to compare duplicates."""
    records, notification = NOTIFICATION_JSON.parse(log)
    properties = notification["properties"]
    fields = alias_columns(
        data_id=properties["data_id"].text(),
        pubtime=properties["pubtime"].text(),
        method=properties["integrity"]["method"].text(),
        announced=properties["integrity"]["value"].text(),
        links=canonical_links(notification),
    )
    validated = evaluate_once(records, valid=is_valid_notification(notification))
    return validated.select(*LOG_RECORD, "valid", *fields)


def get_valid_notifications(log: DataFrame) -> DataFrame:
    return validate_notifications(log).filter("valid").drop("valid")
