"""Tests for BUFR editions, operators and table versions. Reports built here, including malformed ones, are synthetic."""

from collections import Counter
from functools import cache

import pyarrow as pa
import pytest

from obsmill.functions.bits import Table, make_unpacker
from obsmill.functions.templates import Field
from obsmill.operators import decode, framing, reports
from obsmill.plans import inspection, monitoring, stages
from obsmill.sources.descriptors import DescriptorTables
from tests.support import plain_feed as plain
from tests.support.builders import (
    HEADER_DESCRIPTORS,
    encode_header_bits,
    make_log_record,
    make_notification,
    make_temperature_report,
)
from tests.support.plain_reports import Decoder, bits_of, encode_bufr_report
from tests.support.plain_wider import ExtendedDecoder
from tests.support.tables import assert_rows, collect_rows, write_table

TEMPERATURE_BITS = bits_of(28_535, 16)


def make_report(descriptors, bits, **options):
    return encode_bufr_report(descriptors.split(), bits, **options)


def wide_increments(width):
    bits = bits_of(28_000, 16) + bits_of(width, 6) + bits_of(535, width) + "1" * width
    return make_report("012101", bits, subsets=2, compressed=True), [285.35, None]


CASES = [
    (
        make_report("012101", TEMPERATURE_BITS, edition=3, local=b"x", pad=b"\0"),
        [285.35],
    ),
    (make_report("012101", TEMPERATURE_BITS, edition=2), [285.35]),
    (make_report("012101", TEMPERATURE_BITS, edition=1), "bad_edition"),
    (
        make_report(
            "201131 202129 012101 020003 202000 201000 012101",
            bits_of(285_351, 19) + bits_of(10, 9) + TEMPERATURE_BITS,
        ),
        [285.351, 10, 285.35],
    ),
    (make_report("207001 013011 207000", bits_of(135, 18)), [1.25]),
    (
        make_report(
            "208002 001015 205001 012101", bits_of("ABC", 24) + TEMPERATURE_BITS
        ),
        ["AB", 285.35],
    ),
    (
        make_report(
            "204002 012101 204003 012101 204000 012101 204000 012101",
            f"01{TEMPERATURE_BITS}10101{TEMPERATURE_BITS}11{TEMPERATURE_BITS}{TEMPERATURE_BITS}",
        ),
        [285.35] * 4,
    ),
    (
        make_report("206005 048201 206015 012101", "00011" + TEMPERATURE_BITS[1:]),
        [285.35],
    ),
    (
        make_report(
            "203008 012101 203255 012101 203000 012101",
            "10100011" + TEMPERATURE_BITS * 2,
        ),
        [285.0, 285.35],
    ),
    (
        make_report(
            "203008 012101 203255 012101",
            f"00000001 000010 00 10 {TEMPERATURE_BITS} 000000".replace(" ", ""),
            subsets=2,
            compressed=True,
        ),
        [285.36, 285.38],
    ),
    (
        make_report("101000 031001 201129 012101", bits_of(0, 8) + TEMPERATURE_BITS),
        [0, 285.35],
    ),
    (
        make_report(
            "101000 031001 204001 012101", f"{bits_of(2, 8)}11{TEMPERATURE_BITS}"
        ),
        [2, 285.35],
    ),
    (make_report("012101 201129", TEMPERATURE_BITS * 2, subsets=2), [285.35, 285.35]),
    (make_report("201200 012101", bits_of(28_535, 88)), [285.35]),
    (make_report("201100 207013 006001", bits_of(0, 42)), [-180.0]),
    *map(wide_increments, (49, 57, 58, 63)),
    (
        make_report("012101 222000 236000 031001", TEMPERATURE_BITS + "00000010"),
        [285.35, 2],
    ),
    (
        make_report("012101 048201 012101", TEMPERATURE_BITS * 3),
        "unknown descriptor 048201",
    ),
    (make_report("221001 012101", TEMPERATURE_BITS), "unknown descriptor 221001"),
    (make_report("012101 012101", TEMPERATURE_BITS), "too few bits"),
    (
        make_report("201100 012101", TEMPERATURE_BITS),
        "no bits left for descriptor 012101",
    ),
    (make_report("102255 101255 204001", TEMPERATURE_BITS), "marks that never end"),
    (
        make_report("101255 012101", "0" * 6000, subsets=65_535, compressed=True),
        "too many values",
    ),
]


@cache
def mixed_reports(data):
    rows = plain.records(data, "mixed_content_log")
    return [
        row | {"payload": plain.decode_inline_content(row["value"])[1]} for row in rows
    ]


def test_each_report_decodes_fully_or_returns_fault(spark, sample):
    payloads = [(index, payload) for index, (payload, _) in enumerate(CASES)]
    payloads_df = spark.createDataFrame(
        payloads, "number int, payload binary"
    ).coalesce(1)
    tables = DescriptorTables.read(spark, sample.path)
    for row in reports.unpack_reports(
        payloads_df, tables, reports.EXTENDED_DIALECT
    ).collect():
        expected = CASES[row.number][1]
        if isinstance(expected, str):
            assert row.subsets is None and row.fault.startswith(expected), row
        else:
            pairs = (
                pair
                for subset in row.subsets
                for pair in zip(subset.texts, subset.numbers)
            )
            assert [text or number for text, number in pairs] == expected, row


def test_oversized_bulletin_is_decoded_in_subset_ranges(spark, sample, monkeypatch):
    subset_count = 20_000
    increments = "".join(bits_of(subset_no, 15) for subset_no in range(subset_count))
    bits = (
        bits_of(10_000, 16) + bits_of(15, 6) + increments + ("1" * 16 + "0" * 6) * 109
    )
    complete, truncated = (
        make_report("101110 012101", data_bits, subsets=subset_count, compressed=True)
        for data_bits in (bits, bits[:-99])
    )
    schema = "partition_id long, koffset long, payload binary"
    payloads_df = spark.createDataFrame(
        [(0, 0, complete), (0, 1, truncated)], schema
    ).coalesce(1)
    for module in framing, decode:
        monkeypatch.setattr(module, "logged_payloads", lambda log: payloads_df)
    elements_df = inspection.decode_compressed_bulletins(spark, sample.path)
    match_count_expr = "count_if(round(number_value * 100) = 10000 + subset_no)"
    assert elements_df.selectExpr("count(*)", match_count_expr).first() == (
        110 * subset_count,
        subset_count,
    )
    features_df = inspection.decode_any_template(spark, sample.path).select(
        "subset_no", "feature_no"
    )
    assert sorted(features_df.collect()) == [
        (subset_no, subset_no) for subset_no in range(subset_count)
    ]


def test_unpacker_decodes_batch_in_bounded_chunks(spark):
    bulletin_count, subset_count = 200, 1000
    description = bytes(4) + subset_count.to_bytes(2) + bytes([0x40, 12, 101])
    streams = [number.to_bytes(2) + bytes(1) for number in range(bulletin_count)]
    batch = (
        pa.array([description] * bulletin_count),
        pa.array(streams),
        pa.nulls(bulletin_count),
    )
    unpack = make_unpacker(Table({12_101: Field(12_101, 16)}, {}), {}, True).func
    chunks = [
        chunk.field("subsets").flatten().field("numbers")
        for chunk in unpack(iter([batch]))
    ]
    assert max(map(len, chunks)) < 50 * subset_count
    numbers = pa.concat_arrays(chunks).flatten().to_pylist()
    assert numbers == [
        number for number in range(bulletin_count) for _ in range(subset_count)
    ]


def test_mixed_reports_are_decoded_with_matching_tables(spark, data):
    decoder = ExtendedDecoder(data)
    expected, faults_by_centre = [], Counter()
    for row in mixed_reports(data):
        subsets = decoder.subsets(row["payload"])
        expected += [
            row | measurement for measurement in decoder.measurements(subsets or [])
        ]
        faults_by_centre[decoder.centre] += subsets is None
    assert_rows(inspection.decode_mixed_reports(spark, data.path), expected)
    fault_counts_df = (
        inspection.mixed_decoding_faults(spark, data.path)
        .groupBy("centre")
        .sum("reports")
    )
    assert dict(fault_counts_df.collect()) == +faults_by_centre


def test_corrections_match_diff_between_base_and_extended_decoders(spark, data):
    def index_measurements(decoder, subsets):
        rows = decoder.measurements(subsets or [])
        return {
            (row["subset_no"], row["element_index"], row["fxxyyy"]): row for row in rows
        }

    base_decoder = Decoder(data)
    extended_decoder = ExtendedDecoder(data)
    expected = []
    for row in mixed_reports(data):
        if (subsets := base_decoder.subsets(row["payload"])) is None:
            continue
        old, new = index_measurements(base_decoder, subsets), index_measurements(
            extended_decoder, extended_decoder.subsets(row["payload"])
        )
        report_fields = row | {
            "centre": extended_decoder.centre,
            "table_version": extended_decoder.version,
        }
        for key, measurement in (old | new).items():
            old_value, new_value = (
                measurements.get(key, {}).get("observed_value")
                for measurements in (old, new)
            )
            change = (
                "added"
                if old_value is None
                else "withdrawn" if new_value is None else "changed"
            )
            if change != "changed" or abs(new_value - old_value) > 1e-6:
                correction = {
                    "change": change,
                    "old_value": old_value,
                    "new_value": new_value,
                }
                expected.append(report_fields | measurement | correction)
    assert expected
    assert_rows(inspection.table_version_corrections(spark, data.path), expected)


@pytest.fixture
def troubled(tmp_path, sample):
    """Write five reports: one valid, one with an extreme scale, two partially decodable and one header-only."""
    payloads = [
        make_temperature_report(),
        make_report("201100 207013 006001", bits_of(0, 42)),
        encode_bufr_report(
            [*HEADER_DESCRIPTORS, "048201", "012101"],
            encode_header_bits() + TEMPERATURE_BITS * 2,
        ),
        encode_bufr_report(
            [*HEADER_DESCRIPTORS, "012101", "048201", "012101"],
            encode_header_bits() + TEMPERATURE_BITS * 3,
        ),
        encode_bufr_report(HEADER_DESCRIPTORS, encode_header_bits(), edition=3),
    ]
    log = [
        make_log_record(offset, make_notification(str(offset), payload))
        for offset, payload in enumerate(payloads)
    ]
    write_table(tmp_path, "content_log", log)
    for name in ("bufr_elements", "bufr_sequences", "bufr_codes"):
        write_table(tmp_path, name, sample[name])
    return str(tmp_path)


def test_replay_returns_one_row_per_dead_letter(spark, troubled):
    replayed = collect_rows(
        stages.replay_decoding_failures(spark, troubled).orderBy("koffset")
    )
    assert [tuple(row.values())[1:] for row in replayed] == [
        (1, True, 0, None),
        (2, False, 0, "unknown descriptor 048201"),
        (3, False, 0, "unknown descriptor 048201"),
        (4, True, 0, None),
    ]


def test_report_with_extreme_scale_does_not_fail_jobs(spark, troubled):
    assert [
        row.koffset for row in inspection.decode_any_template(spark, troubled).collect()
    ] == [0]
    assert monitoring.notice_position_mismatches(spark, troubled).first().reports == 2
