"""Utilities for half-open `[start, end)` text spans."""

from __future__ import annotations

from collections.abc import Iterable

from obsmill.session import register_module_by_value

register_module_by_value(__name__)

SPANS_TYPE = "array<struct<start: long, end: long>>"

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: bytes, spans: list[Span]) -> bytes:
    """Remove `spans` from `text`. The spans must be sorted and non-overlapping."""
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
