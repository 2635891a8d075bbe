"""Unpack the bit streams of BUFR reports, one Arrow batch at a time.

This is the only decoding step that column expressions cannot handle, because a replication count in
the data shifts the offsets of all later fields. Python only resolves those offsets; NumPy then
decodes the values of many reports in one vectorised pass. The values are interpreted in Spark.
"""

from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from obsmill.functions.templates import (
    NEW_REFERENCE,
    PLAIN,
    REBASED,
    REPEAT_COUNTS,
    SKIPPED,
    Field,
    OperatorState,
    Repeat,
    DecodeError,
    expand_template,
    resolve_fields,
)
from obsmill.session import register_module_by_value

register_module_by_value(__name__)

SUBSETS_TYPE = (
    "array<struct<codes:array<int>,numbers:array<double>,texts:array<string>>>"
)
# Keep batches small enough for the intermediate arrays to fit in the CPU cache.
REPORTS_PER_BATCH = 512
VALUES_PER_BATCH = 1 << 15
INCREMENT_WIDTH_BITS = 6
COMPRESSED_FLAG = 0x40
# Doubles are exact within these limits. The rare values beyond them fall back to Python integers.
EXACT_BITS, EXACT_DIGITS = 50, 22
# A small compressed report can expand to more values than fit in a row, so it is read in ranges.
MAX_VALUES_PER_ROW = 1 << 21
VALUES_PER_RANGE = 1 << 16
# Guard against malformed templates that loop indefinitely without consuming any bits.
MAX_IDLE_REPEATS = 1 << 21
MAX_CACHED_FIELDS = 1 << 16


class Table(NamedTuple):
    """The element and sequence descriptors of one table version."""

    fields: Mapping[int, Field]
    sequences: Mapping[int, Sequence[int]]


class _FieldRun(NamedTuple):
    """Contiguous template fields, stored in the field table starting at row `first`."""

    first: int
    fields: list[Field]
    bits: int
    operators_after: OperatorState | None


class _Span(NamedTuple):
    """The location of `size` contiguous field values in the bit stream.

    Each compressed value has its own span: an increment of `stored_width` bits that is added to
    the base value at offset `base_bit`.
    """

    first: int
    size: int
    bit: int
    stored_width: int = 0
    base_bit: int = 0


def make_unpacker(
    common: Table, versions: Mapping[int, Table], extended: bool
) -> Callable[[Column, Column, Column], Column]:
    """Build a UDF that maps a report's section 3, payload and table keys to `subsets` or a `fault`.

    Each subset holds its elements in three parallel arrays. Decoding is all-or-nothing per report.
    Each descriptor resolves to the first of the report's `versions` that defines it, falling back
    to the `common` table. Set `extended` to apply operator descriptors.
    """

    @F.arrow_udf(f"struct<subsets:{SUBSETS_TYPE},fault:string>")
    def unpack_bits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        reader = _Reader(common, versions, extended)
        for _, decoded in _decode_in_batches(reader, batches):
            yield decoded

    return unpack_bits


def make_dual_unpacker(
    common: Table, versions: Mapping[int, Table]
) -> Callable[[Column, Column, Column], Column]:
    """Like `make_unpacker`, but decode both `ordinary` and `extended` subsets in one worker.

    Ordinary decoding uses only the `common` table. Each result is null if its decoding fails.
    """

    @F.arrow_udf(f"struct<ordinary:{SUBSETS_TYPE},extended:{SUBSETS_TYPE}>")
    def unpack_twice(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        ordinary_reader = _Reader(common, {}, False)
        extended_reader = _Reader(common, versions, True)
        for reports, extended in _decode_in_batches(extended_reader, batches):
            ordinary = pa.concat_arrays(
                [decoded for _, decoded in ordinary_reader.passes(reports)]
            )
            subset_arrays = [result.field("subsets") for result in (ordinary, extended)]
            yield pa.StructArray.from_arrays(subset_arrays, ["ordinary", "extended"])

    return unpack_twice


def make_range_planner(
    common: Table, versions: Mapping[int, Table], extended: bool
) -> Callable[[Column, Column, Column], Column]:
    """Build a UDF that returns the number of subsets per range for a compressed report.

    The UDF takes the same columns as the one from `make_unpacker`. It returns null if the report
    fits in one row or cannot be decoded.
    """

    @F.arrow_udf("int")
    def plan_ranges(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        reader = _Reader(common, versions, extended)
        for columns in batches:
            reports = zip(*(column.to_pylist() for column in columns))
            yield pa.array(
                [reader.range_size(*report) for report in reports], pa.int32()
            )

    return plan_ranges


def unpack_ranges(
    common: Table,
    versions: Mapping[int, Table],
    extended: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each `report` with `range_size` decoded `subsets`, starting at `first_subset`."""
    reader = _Reader(common, versions, extended)
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(len(batch))):
            start, size = (
                row[name][0].as_py() for name in ("first_subset", "range_size")
            )
            report = tuple(row["report"][0].as_py().values())
            subsets = reader.read([report], slice(start, start + size)).field("subsets")
            yield row.drop_columns("report").append_column("subsets", subsets)


def _decode_in_batches(
    reader: "_Reader", batches: Iterator[tuple[pa.Array, ...]]
) -> Iterator[tuple[list, pa.Array]]:
    """Yield (reports, decoded) in small batches, as decoding greatly increases memory use."""
    for columns in batches:
        for start in range(0, len(columns[0]), REPORTS_PER_BATCH):
            chunks = (
                column.slice(start, REPORTS_PER_BATCH).to_pylist() for column in columns
            )
            yield from reader.passes(list(zip(*chunks)))


class _DescriptorSegment(dict):
    """A lazy cache of the field runs for a list of descriptors, keyed by operator state."""

    def __init__(
        self, codes: Sequence[int], fields: Mapping[int, Field], table: list[Field]
    ):
        self._codes = codes
        self._fields = fields
        self._table = table

    def __missing__(self, state: OperatorState | None) -> _FieldRun:
        fields, next_state = resolve_fields(self._codes, self._fields, state)
        self[state] = _FieldRun(
            len(self._table), fields, sum(f.width for f in fields), next_state
        )
        self._table.extend(fields)
        return self[state]


class _Reader:
    """A per-task report decoder whose field table grows as new field runs are resolved."""

    def __init__(self, common: Table, versions: Mapping[int, Table], extended: bool):
        self._common = common
        self._versions = versions
        self._extended = extended
        self._templates, self._table = {}, []

    def range_size(
        self, section3: bytes, payload: bytes, keys: list | None
    ) -> int | None:
        """Return the subsets per range, or None if the report fits in one row or is undecodable.

        All subsets of a compressed report have the same fields, so only the first is measured.
        """
        self._trim_cache()
        cursor = _Cursor(payload, 0, 8 * len(payload))
        try:
            values_per_subset = sum(
                map(len, self._locate(section3, keys or (), cursor, slice(1)))
            )
        except (DecodeError, RecursionError):
            return None
        if values_per_subset * _subset_count(section3) <= MAX_VALUES_PER_ROW:
            return None
        return max(VALUES_PER_RANGE // values_per_subset, 1)

    def passes(self, reports: list) -> Iterator[tuple[list, pa.Array]]:
        """Decode all reports in order, yielding (reports, decoded) for each batch."""
        while reports:
            decoded = self.read(reports)
            yield reports[: len(decoded)], decoded
            reports = reports[len(decoded) :]

    def read(
        self,
        reports: list[tuple[bytes | None, bytes | None, list | None]],
        subset_range: slice | None = None,
    ) -> pa.Array:
        """Decode reports in order, stopping after the one that reaches `VALUES_PER_BATCH`."""
        self._trim_cache()
        # Pad the buffer so that the last value can also be read as part of a 64-bit word.
        data = b"".join(payload or b"" for _, payload, _ in reports) + bytes(8)
        spans = []
        subset_ends = [0]
        report_ends = [0]
        errors = []
        end = 0
        num_values = 0
        for section3, payload, keys in reports:
            start, end = end, end + 8 * len(payload or b"")
            cursor = _Cursor(data, start, end)
            try:
                for subset in self._locate(section3, keys or (), cursor, subset_range):
                    spans += subset
                    subset_ends.append(len(spans))
                    num_values += sum(span.size for span in subset) or 1
                errors.append(None)
            except (DecodeError, RecursionError) as exc:
                errors.append(str(exc))
            report_ends.append(len(subset_ends) - 1)
            if num_values >= VALUES_PER_BATCH:
                break
        spans = np.fromiter(chain.from_iterable(spans), np.int64).reshape(
            -1, len(_Span._fields)
        )
        is_element, values = self._values(data, spans)
        value_ends = np.append(0, spans[:, 1].cumsum())[subset_ends]
        offsets = pa.array(np.append(0, is_element.cumsum())[value_ends], pa.int32())
        columns = [
            pa.ListArray.from_arrays(offsets, array.filter(is_element))
            for array in values
        ]
        subsets = pa.StructArray.from_arrays(columns, ["codes", "numbers", "texts"])
        errors = pa.array(errors, pa.string())
        report_subsets = pa.ListArray.from_arrays(
            report_ends, subsets, mask=errors.is_valid()
        )
        return pa.StructArray.from_arrays(
            [report_subsets, errors], ["subsets", "fault"]
        )

    def _trim_cache(self) -> None:
        if len(self._table) > MAX_CACHED_FIELDS:
            self._templates, self._table = {}, []

    def _locate(
        self,
        section3: bytes | None,
        keys: Sequence[int],
        cursor: "_Cursor",
        subset_range: slice | None,
    ) -> list:
        """Return the spans of each subset of a report, or of a compressed one's `subset_range`."""
        if section3 is None:
            raise DecodeError("not a report of this kind")
        num_subsets = _subset_count(section3)
        indices = (
            range(num_subsets)[subset_range] if subset_range else range(num_subsets)
        )
        subsets = [[] for _ in indices]
        steps = self._template(section3[7:], *keys) if subsets else []
        state = OperatorState() if self._extended else None
        if section3[6] & COMPRESSED_FLAG:
            add_spans = partial(cursor.place_columns, num_subsets, indices.start)
            cursor.follow(steps, state, add_spans, subsets)
        else:
            for subset in subsets:
                cursor.follow(steps, state, cursor.place_row, subset)
        return subsets

    def _template(self, packed: bytes, *keys: int) -> list:
        if (packed, keys) not in self._templates:
            version_tables = [
                self._versions[key] for key in keys if key in self._versions
            ]
            fields, sequences = (
                ChainMap(*maps) for maps in zip(*version_tables, self._common)
            )
            byte_pairs = zip(packed[::2], packed[1::2])
            codes = [
                (high >> 6) * 100_000 + (high & 63) * 1000 + low
                for high, low in byte_pairs
            ]
            self._templates[packed, keys] = self._bound(
                expand_template(codes, sequences), fields
            )
        return self._templates[packed, keys]

    def _bound(self, steps: list, fields: Mapping[int, Field]) -> list:
        return [
            (
                Repeat(step.times, self._bound(step.body, fields))
                if isinstance(step, Repeat)
                else _DescriptorSegment(step, fields, self._table)
            )
            for step in steps
        ]

    def _values(
        self, data: bytes, spans: np.ndarray
    ) -> tuple[np.ndarray, list[pa.Array]]:
        """Decode the fields in `spans` into an element mask and code, number and text arrays."""
        table = np.array(list(map(_to_field_table_row, self._table)), np.int64).reshape(
            -1, 7
        )
        code, width, role, is_text, is_exact, scale, reference = table.T

        # Expand the spans to one entry per field, with its field table row and bit offset.
        sizes = spans[:, 1]
        first_row, _, start, increment_width, base_offset = np.repeat(
            spans.T, sizes, axis=1
        )
        row = (
            first_row
            + np.arange(len(first_row))
            - np.repeat(sizes.cumsum() - sizes, sizes)
        )
        bits_before = width.cumsum() - width
        offset = start + bits_before[row] - bits_before[first_row]
        stored_width = np.where(increment_width > 0, increment_width, width[row])

        raw, all_ones = _words(data, offset, stored_width)
        missing = raw == all_ones
        increment_idx = np.flatnonzero(increment_width)
        base, all_ones = _words(
            data, base_offset[increment_idx], width[row[increment_idx]]
        )
        raw[increment_idx] += base
        missing[increment_idx] |= raw[increment_idx] == all_ones
        if self._extended:
            missing &= ~np.isin(code, REPEAT_COUNTS)[row]
        # Dividing by 100 rounds correctly, whereas multiplying by 0.01 doesn't.
        multiplier = 10.0 ** np.maximum(-scale, 0)
        divisor = 10.0 ** np.maximum(scale, 0)
        numbers = (raw + reference[row]) * multiplier[row] / divisor[row]

        is_number = ((is_text == 0) & (role != SKIPPED))[row]
        references = {}
        for i in np.flatnonzero(
            is_number & ((is_exact[row] == 0) | (increment_width > EXACT_BITS))
        ):
            location = int(offset[i]), int(increment_width[i]), int(base_offset[i])
            numbers[i], missing[i] = _read_number(
                data, self._table[row[i]], *location, references
            )

        is_element = ((role == PLAIN) | (role == REBASED))[row]
        text_mask = is_element & ~is_number
        locations = zip(offset[text_mask].tolist(), stored_width[text_mask].tolist())
        texts = pa.array(
            [_read_text(data, *location) for location in locations], pa.string()
        )
        return is_element, [
            pa.array(code[row], pa.int32()),
            pa.array(numbers, mask=missing | text_mask),
            texts.take(pa.array(text_mask.cumsum() - 1, mask=~text_mask)),
        ]


class _Cursor:
    """Tracks the read position in one report's bit stream."""

    def __init__(self, data: bytes, start: int, end: int):
        self._data = data
        self._bit = start
        self._end = end
        self._idle_repeats = 0
        # The width, bit offset, increment width and base offset of the most recent value.
        self._latest = None

    def follow(
        self,
        steps: list,
        state: OperatorState | None,
        add_spans: Callable,
        target: list,
    ):
        """Call `add_spans` for each field run in a template and return the final operator state."""
        for step in steps:
            if type(step) is Repeat:
                repeat_count = step.times or _stored(self._data, *self._latest)[0]
                for _ in range(repeat_count):
                    start = self._bit
                    state = self.follow(step.body, state, add_spans, target)
                    if self._bit == start:
                        self._note_idle_repeat()
            else:
                run = step[state]
                state = run.operators_after
                if run.fields:
                    add_spans(run, target)
        return state

    def place_row(self, run: _FieldRun, subset: list) -> None:
        """Append one span for an uncompressed run, whose fields are stored contiguously."""
        subset.append(_Span(run.first, len(run.fields), self._take(run.bits)))
        self._latest = run.fields[-1].width, self._bit - run.fields[-1].width, 0, 0

    def place_columns(
        self, num_subsets: int, first_subset: int, run: _FieldRun, subsets: list
    ) -> None:
        """Append one span per field of a compressed run to each subset.

        A compressed field is stored as a base value, an increment width and one increment per
        subset.
        """
        num_values = (len(subsets[0]) + len(run.fields)) * len(subsets)
        if num_values > MAX_VALUES_PER_ROW and len(subsets) > 1:
            raise DecodeError("too many values for one row")
        for row, field in enumerate(run.fields, run.first):
            base_offset = self._take(field.width)
            stride = _read_bits(
                self._data, self._take(INCREMENT_WIDTH_BITS), INCREMENT_WIDTH_BITS
            )
            stride *= 8 if field.is_text else 1
            # Without increments, every subset reads the base value.
            start = self._take(stride * num_subsets) if stride else base_offset
            for i, subset in enumerate(subsets, first_subset):
                subset.append(_Span(row, 1, start + stride * i, stride, base_offset))
            self._latest = field.width, start, stride, base_offset

    def _take(self, num_bits: int) -> int:
        self._bit += num_bits
        if self._bit > self._end:
            raise DecodeError("too few bits")
        return self._bit - num_bits

    def _note_idle_repeat(self) -> None:
        self._idle_repeats += 1
        if self._idle_repeats > MAX_IDLE_REPEATS:
            raise DecodeError("too many repeats of nothing")


def _subset_count(section3: bytes) -> int:
    return int.from_bytes(section3[4:6], "big")


def _to_field_table_row(field: Field) -> tuple[int, ...]:
    """Convert a field to a field table row, without scaling if NumPy cannot decode it exactly."""
    fits_double = max(field.width, field.reference.bit_length()) <= EXACT_BITS
    is_exact = field.role == PLAIN and fits_double and abs(field.scale) <= EXACT_DIGITS
    scaling = (field.scale, field.reference) if is_exact else (0, 0)
    return field.code, field.width, field.role, field.is_text, is_exact, *scaling


def _words(
    data: bytes, offset: np.ndarray, width: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the integers at the given bit offsets and the all-ones masks for their widths.

    Each is extracted from the 64-bit word at its first byte, so widths are capped at `EXACT_BITS`.
    """
    words = np.ndarray(len(data) - 7, ">i8", data, strides=1)[offset >> 3]
    capped_width = np.minimum(width, EXACT_BITS)
    all_ones = (1 << capped_width) - 1
    return (words >> (64 - capped_width - (offset & 7))) & all_ones, all_ones


def _read_number(
    data: bytes,
    field: Field,
    offset: int,
    increment_width: int,
    base_offset: int,
    references: dict[int, int],
) -> tuple[float, bool]:
    """Decode a number of any width as (value, missing), recording new values in `references`."""
    value, missing = _stored(data, field.width, offset, increment_width, base_offset)
    if field.role == NEW_REFERENCE:
        sign_bit, magnitude = divmod(value, 1 << (field.width - 1))
        references[field.code] = -magnitude if sign_bit else magnitude
    reference = field.reference * (
        references[field.code] if field.role == REBASED else 1
    )
    return float(f"{value + reference}e{-field.scale}"), missing


def _stored(
    data: bytes, width: int, offset: int, increment_width: int, base_offset: int
) -> tuple[int, bool]:
    """Read a field's unscaled integer as (value, missing), adding its base value if it has one."""
    raw = _read_bits(data, offset, increment_width or width)
    value = raw + _read_bits(data, base_offset, width) if increment_width else raw
    return (
        value,
        raw == (1 << (increment_width or width)) - 1 or value == (1 << width) - 1,
    )


def _read_bits(data: bytes, start: int, width: int) -> int:
    stop = start + width
    whole_bytes = int.from_bytes(data[start >> 3 : (stop + 7) >> 3], "big")
    return (whole_bytes >> (-stop & 7)) & ((1 << width) - 1)


def _read_text(data: bytes, start: int, width: int) -> str | None:
    value = _read_bits(data, start, width)
    if value == (1 << width) - 1:
        return None
    return value.to_bytes((width + 7) // 8, "big").rstrip(b" \0").decode("latin-1")
