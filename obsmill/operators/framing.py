"""Parse the section framing of binary reports (WMO FM 94 BUFR) using column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.operators.content import decode_inline_payload, read_payload_metadata
from obsmill.schemas import POSITION_COLUMNS
from obsmill.sources.descriptors import ALL_CENTRES, table_key

CURRENT_EDITION = (4,)
ALL_EDITIONS = (2, 3, 4)


def _unsigned_int_sql(source: str, offset: int | str, size: int) -> str:
    """Build SQL to read a big-endian unsigned integer at a 0-based byte offset; null past the end."""
    return f"int(conv(hex(substring({source}, {offset} + 1, {size})), 16, 10))"


IS_COMPRESSED = f"({_unsigned_int_sql('description', 6, 1)} & 64) != 0"
SUBSET_COUNT = _unsigned_int_sql("description", 4, 2)


def split_sections(
    rows: DataFrame, editions: Sequence[int] = CURRENT_EDITION
) -> DataFrame:
    """Validate the framing of each `payload`, adding `status` and, if it is ok, three sections.

    These are `identification` (section 1), `description` (section 3) and `data_bits` (section 4
    without its header). Section 1 also provides `centre`, `table_version` and `local_version`;
    before edition 4 it was shorter and had a different layout.
    """
    frame_exprs = {
        "edition": _unsigned_int_sql("payload", 7, 1),
        "size_1": _unsigned_int_sql("payload", 8, 3),
        "has_2": f"{_unsigned_int_sql('payload', '8 + if(edition < 4, 7, 9)', 1)} >= 128",
        "size_2": f"if(has_2, {_unsigned_int_sql('payload', '8 + size_1', 3)}, 0)",
        "start_3": "8 + size_1 + size_2",
        "size_3": _unsigned_int_sql("payload", "start_3", 3),
        "size_4": _unsigned_int_sql("payload", "start_3 + size_3", 3),
        "status": f"""CASE
            WHEN payload IS NULL THEN 'no_bytes'
            WHEN length(payload) < 8 OR substring(payload, 1, 4) != binary('BUFR') THEN 'not_bufr'
            WHEN edition NOT IN ({", ".join(map(str, editions))}) THEN 'bad_edition'
            WHEN {_unsigned_int_sql("payload", 4, 3)} = length(payload)
                AND size_1 >= if(edition < 4, 17, 22)
                AND (size_2 >= 4 OR NOT has_2) AND size_3 >= 7 AND size_4 >= 4
                AND start_3 + size_3 + size_4 + 4 = length(payload)
                AND substring(payload, -4) = binary('7777') THEN 'ok'
            ELSE 'bad_frame' END""",
    }
    section_exprs = {
        "identification": "substring(payload, 9, size_1)",
        "description": "substring(payload, start_3 + 1, size_3)",
        "data_bits": "substring(payload, start_3 + size_3 + 5, size_4 - 4)",
        "centre": f"{_unsigned_int_sql('identification', 4, 2)} & if(edition = 3, 255, 65535)",
        "table_version": _unsigned_int_sql(
            "identification", "if(edition < 4, 10, 13)", 1
        ),
        "local_version": _unsigned_int_sql(
            "identification", "if(edition < 4, 11, 14)", 1
        ),
    }
    validated = rows.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in frame_exprs.items())
    )
    section_columns = (
        f"if(status = 'ok', {sql}, NULL) AS {name}"
        for name, sql in section_exprs.items()
    )
    return validated.selectExpr(*rows.columns, "status", *section_columns)


def table_keys() -> Column:
    """Return the descriptor table keys for a `split_sections` row, in order of precedence."""
    local_key = table_key(F.col("centre"), F.col("local_version"))
    return F.array(local_key, table_key(ALL_CENTRES, F.col("table_version")))


def logged_payloads(log: DataFrame) -> DataFrame:
    """Return every record with its inline content decoded to `payload` bytes, or null if absent."""
    payload = decode_inline_payload().alias("payload")
    return read_payload_metadata(log).select(
        *POSITION_COLUMNS, "logged_at", "record_json", "data_id", payload
    )


def parse_report_headers(log: DataFrame) -> DataFrame:
    """Return each record's framing status and the origin and template fields from its header."""
    hex_words = "regexp_extract_all(hex(substring(description, 8)), '.{4}', 0)"
    descriptors = f"""transform(
        transform({hex_words}, word -> int(conv(word, 16, 10))),
        bits -> format_string('%d%02d%03d', bits >> 14, (bits >> 8) & 63, bits & 255))"""
    return split_sections(logged_payloads(log)).selectExpr(
        *POSITION_COLUMNS,
        "status",
        "centre",
        f"{_unsigned_int_sql('identification', 8, 1)} AS update_no",
        "table_version",
        f"{_unsigned_int_sql('description', 4, 2)} AS subsets",
        f"{IS_COMPRESSED} AS compressed",
        f"array_join({descriptors}, ',') AS descriptors",
    )
