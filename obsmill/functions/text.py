"""Helpers for decoding message text, matching topic subscriptions and extracting URL hosts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsmill.functions.columns import any_of

# Patterns for well-formed multi-byte UTF-8 sequences (RFC 3629), one character per byte.
_UTF8_SEQUENCES = (
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes but preserving any U+FFFD in the input."""
    text = payload.cast("string")
    non_ascii_pattern = rf"({'|'.join(_UTF8_SEQUENCES)})|[\x80-\xFF]"
    cleaned_latin1 = F.regexp_replace(
        F.decode(payload, "ISO-8859-1"), non_ascii_pattern, "$1"
    )
    cleaned_text = F.encode(cleaned_latin1, "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(cleaned_text)


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"(?U)\S")


def link_host(url: Column | str) -> Column:
    """Extract a URL's authority, preserving case and port, or an empty string if it has none."""
    return F.regexp_extract(url, r"://([^/?#]*)", 1)


def parse_subscription(subscription: str) -> list[str]:
    """Split a comma-separated subscription into trimmed topic filters."""
    return [pattern.strip() for pattern in subscription.split(",")]


def topic_matches(topic: Column, pattern: str) -> Column:
    """Match an MQTT topic filter: `+` matches one level and a trailing `#` matches zero or more."""
    if pattern == "#":
        return F.lit(True)
    levels = pattern.removesuffix("/#").split("/")
    levels_regex = "/".join(
        "[^/]*" if level == "+" else re.escape(level) for level in levels
    )
    suffix_regex = r"(?:/|\z)" if pattern.endswith("/#") else r"\z"
    # A prefix filter can be pushed down to the file scan to skip row groups; a regex cannot.
    prefix = re.split(r"/?[+#]", pattern, maxsplit=1)[0]
    return topic.startswith(prefix) & topic.rlike(rf"\A{levels_regex}{suffix_regex}")


def is_subscribed(topic: Column, subscription: str) -> Column:
    return any_of(
        topic_matches(topic, pattern) for pattern in parse_subscription(subscription)
    )
