"""Resolve a BUFR report's descriptors into a bit layout.

A template consists of descriptor segments separated by replications. A segment's layout depends
on the operators active when the decoder reaches it, so the two are resolved together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from obsmill.session import register_module_by_value

register_module_by_value(__name__)

REPEAT_COUNTS = (31000, 31001, 31002)
UNCHANGEABLE_CLASS = 31
MAX_UNROLLED_FIELDS = 4096
MAX_NESTED_ASSOCIATED_FIELDS = 255

# Descriptor types, given by the first digit (F).
ELEMENT, REPEAT, OPERATOR = 0, 1, 2

# XX values of the BUFR operator descriptors (2XXYYY).
CHANGE_WIDTH = 1
CHANGE_SCALE = 2
CHANGE_REFERENCE = 3
ADD_MARK = 4
INSERT_TEXT = 5
LOCAL_WIDTH = 6
RAISE_PRECISION = 7
TEXT_WIDTH = 8
END_OF_REFERENCES = 255
# Operators that introduce quality information and its bitmaps. They occupy no bits themselves.
MARKERS = (222_000, 235_000, 236_000, 237_000, 237_255)

# Field roles: a regular element, an element whose reference value is overridden by the data, the
# new reference value itself, or skipped bits. Only the first two appear in the decoded output.
PLAIN, REBASED, NEW_REFERENCE, SKIPPED = range(4)


class DecodeError(Exception):
    """Raised when a single report cannot be decoded."""


class Field(NamedTuple):
    """The encoding of one value. If `REBASED`, `reference` multiplies the new reference value."""

    code: int
    width: int
    scale: int = 0
    reference: int = 0
    is_text: bool = False
    is_coded: bool = False
    role: int = PLAIN


class Repeat(NamedTuple):
    """A replication of `body`. If `times` is None (delayed), the preceding field has the count."""

    times: int | None
    body: list


class OperatorState(NamedTuple):
    """The combined effect of the active operators. Each subset starts with none active."""

    wider: int = 0
    finer: int = 0
    digits: int = 0
    text_bytes: int = 0
    marks: tuple[int, ...] = ()
    reference_bits: int = 0
    rebased: frozenset[int] = frozenset()
    next_width: int | None = None


def expand_template(
    descriptors: Sequence[int], sequences: Mapping[int, Sequence[int]]
) -> list[tuple[int, ...] | Repeat]:
    """Expand a template's sequence descriptors and unroll its short fixed replications."""
    return _group_into_segments(_expand_descriptors(descriptors, sequences))


def resolve_fields(
    segment: Sequence[int], fields: Mapping[int, Field], state: OperatorState | None
) -> tuple[list[Field], OperatorState | None]:
    """Return a segment's fields and the updated operator state.

    If `state` is None, operators are treated as unknown descriptors.
    """
    layout = []
    for code in segment:
        kind = code // 100_000
        if state is not None and kind == OPERATOR:
            if code // 1000 % 100 == INSERT_TEXT:
                layout.append(
                    Field(code, 8 * (code % 1000), is_text=True, role=SKIPPED)
                )
            elif code not in MARKERS:
                state = _apply_operator(state, code)
        elif code in fields:
            resolved, state = _apply_operators_to_field(fields[code], state)
            layout += resolved
        elif state is not None and state.next_width is not None and kind == ELEMENT:
            layout += [
                *_associated_fields(state),
                Field(code, state.next_width, role=SKIPPED),
            ]
            state = state._replace(next_width=None)
        else:
            raise _unknown_descriptor_error(code)
    return layout, state


def _expand_descriptors(
    descriptors: Sequence[int], sequences: Mapping[int, Sequence[int]]
) -> list:
    steps, pending = [], list(reversed(descriptors))
    while pending:
        code = pending.pop()
        kind, body_size, count = code // 100_000, code // 1000 % 100, code % 1000
        if code in sequences:
            steps += _expand_descriptors(sequences[code], sequences)
        elif kind == REPEAT and (count or (pending and pending[-1] in REPEAT_COUNTS)):
            steps += [] if count else [pending.pop()]
            body = _expand_descriptors(
                [pending.pop() for _ in range(min(body_size, len(pending)))], sequences
            )
            if 0 < count * len(body) <= MAX_UNROLLED_FIELDS and Repeat not in map(
                type, body
            ):
                steps += body * count
            elif body:
                steps.append(Repeat(count or None, _group_into_segments(body)))
        else:
            steps.append(code)
    return steps


def _group_into_segments(steps: list) -> list:
    grouped = groupby(steps, lambda step: isinstance(step, Repeat))
    return [
        step
        for is_repeat, group in grouped
        for step in (group if is_repeat else [tuple(group)])
    ]


def _apply_operator(state: OperatorState, code: int) -> OperatorState:
    operator = code // 1000 % 100
    operand = code % 1000
    updates = {
        CHANGE_WIDTH: {"wider": operand and operand - 128},
        CHANGE_SCALE: {"finer": operand and operand - 128},
        CHANGE_REFERENCE: {
            "reference_bits": 0 if operand == END_OF_REFERENCES else operand,
            "rebased": state.rebased if operand else frozenset(),
        },
        ADD_MARK: {"marks": (*state.marks, operand) if operand else state.marks[:-1]},
        LOCAL_WIDTH: {"next_width": operand},
        RAISE_PRECISION: {"digits": operand},
        TEXT_WIDTH: {"text_bytes": operand},
    }
    if operator not in updates:
        raise _unknown_descriptor_error(code)
    if len(state.marks) > MAX_NESTED_ASSOCIATED_FIELDS:
        raise DecodeError("marks that never end")
    return state._replace(**updates[operator])


def _apply_operators_to_field(
    field: Field, state: OperatorState | None
) -> tuple[list[Field], OperatorState | None]:
    """Return the fields that encode an element, and the updated operator state."""
    if state is None or field.code // 1000 == UNCHANGEABLE_CLASS:
        return [field], state
    if state.reference_bits:
        reference_field = Field(field.code, state.reference_bits, role=NEW_REFERENCE)
        return [reference_field], state._replace(rebased=state.rebased | {field.code})
    if field.is_text:
        field = field._replace(width=8 * state.text_bytes or field.width)
    elif field.code in state.rebased:
        field = field._replace(reference=1, role=REBASED)
    if not field.is_text and not field.is_coded:
        field = field._replace(
            width=field.width + state.wider + (10 * state.digits + 2) // 3,
            scale=field.scale + state.finer + state.digits,
            reference=field.reference * 10**state.digits,
        )
    if state.next_width is not None:
        field = field._replace(width=state.next_width)
    if field.width <= 0:
        raise DecodeError(f"no bits left for descriptor {field.code:06}")
    return [*_associated_fields(state), field], state._replace(next_width=None)


def _associated_fields(state: OperatorState) -> list[Field]:
    return [Field(0, sum(state.marks), role=SKIPPED)] if state.marks else []


def _unknown_descriptor_error(code: int) -> DecodeError:
    return DecodeError(f"unknown descriptor {code:06}")
