"""Sequential reference decoder for BUFR editions 2-4, with operators and versioned tables."""

from collections import Counter

from tests.support.plain_reports import Decoder, DecodeError

REPLICATION_COUNT_DESCRIPTORS = ("031000", "031001", "031002")


def split_sections(payload):
    if (
        not payload
        or len(payload) < 8
        or payload[:4] != b"BUFR"
        or payload[7] not in (2, 3, 4)
    ):
        return None
    sections = {}
    remaining = payload[8:]
    is_edition_4 = payload[7] == 4
    for section_no, min_size in {
        1: 22 if is_edition_4 else 17,
        2: 4,
        3: 7,
        4: 4,
    }.items():
        if section_no != 2 or sections[1][9 if is_edition_4 else 7] & 0x80:
            size = int.from_bytes(remaining[:3])
            if not min_size <= size <= len(remaining):
                return None
            sections[section_no], remaining = remaining[:size], remaining[size:]
    return (
        sections
        if remaining == b"7777" and int.from_bytes(payload[4:7]) == len(payload)
        else None
    )


class ExtendedDecoder(Decoder):
    """Decoder whose tables, `centre` and `version` reflect the last report passed to `subsets`."""

    def __init__(self, data):
        super().__init__(data)
        self.common = (self.elements, self.sequences)
        self.entries = data["bufr_versions"]

    def subsets(self, payload):
        self.centre = None
        if not (sections := split_sections(payload)):
            return None
        self._choose_tables(sections[1], payload[7])
        byte_pairs = zip(sections[3][7::2], sections[3][8::2])
        descriptors = [f"{high >> 6}{high & 63:02}{low:03}" for high, low in byte_pairs]
        self.bits, self.cursor = "".join(f"{byte:08b}" for byte in sections[4][4:]), 0
        self.compressed = sections[3][6] & 0x40
        subsets = [[] for _ in range(int.from_bytes(sections[3][4:6]))]
        try:
            for self.group in (
                [subsets] if self.compressed and subsets else zip(subsets)
            ):
                self.operands, self.marks, self.references = Counter(), [], {}
                self._follow(descriptors)
        except (DecodeError, RecursionError):
            return None
        return subsets

    def _choose_tables(self, identification, edition):
        self.centre = int.from_bytes(identification[5 if edition == 3 else 4 : 6])
        self.version, local_version = (
            identification[13:15] if edition == 4 else identification[10:12]
        )
        self.elements, self.sequences = map(dict, self.common)
        for table_key in (-1, self.version), (self.centre, local_version):
            for row in (
                e
                for e in self.entries
                if (e["centre"], e["table_version"]) == table_key
            ):
                if row["fxxyyy"][0] == "3":
                    self.sequences[row["fxxyyy"]] = row["members"]
                else:
                    self.elements[row["fxxyyy"]] = row

    def _follow(self, descriptors):
        while descriptors:
            code, *descriptors = descriptors
            if code in self.sequences:
                self._follow(self.sequences[code])
            elif code[0] == "2":
                self._operate(code[:3], int(code[3:]))
            elif code[0] != "1":
                self._element(code)
            elif (
                not int(code[3:])
                and (descriptors or [None])[0] not in REPLICATION_COUNT_DESCRIPTORS
            ):
                raise DecodeError
            else:
                for _ in range(int(code[3:]) or self._element(descriptors.pop(0))):
                    self._follow(descriptors[: int(code[1:3])])
                descriptors = descriptors[int(code[1:3]) :]

    def _operate(self, operator, operand):
        if not "201" <= operator <= "208":
            raise DecodeError
        self.operands[operator] = operand
        if operator == "203" and not operand:
            self.references = {}
        elif operator == "204":
            self.marks = [*self.marks, operand] if operand else self.marks[:-1]
        elif operator == "205":
            self._column(8 * operand, textual=True)

    def _column(self, width, textual=False):
        """Read a (raw integer, bit width, is missing) tuple for each subset in the current group."""
        base_bits = self._take(width)
        increment_width = int(self._take(6), 2) if self.compressed else 0
        column = []
        for _ in self.group:
            bits = (
                self._take(8 * increment_width if textual else increment_width)
                if increment_width
                else base_bits
            )
            value = int(bits or "0", 2) + (
                int(base_bits, 2) if increment_width and not textual else 0
            )
            column.append((value, len(bits), "0" not in bits or value == 2**width - 1))
        return column

    def _element(self, code):
        operators_apply = not code.startswith("031")
        operands = self.operands if operators_apply else Counter()
        element = self.elements.get(code)
        width_override = operands.pop("206", None)
        if element is None and width_override is None:
            raise DecodeError
        if operands["203"] not in (0, 255):
            sign_bit = 2 ** (operands["203"] - 1)
            raw = (value for value, _, _ in self._column(operands["203"]))
            self.references[code] = [
                value if value < sign_bit else sign_bit - value for value in raw
            ]
            return None
        if self.marks and operators_apply:
            self._column(sum(self.marks))
        if element is None:
            return self._column(width_override)[0][0]
        width = element["bit_width"]
        scale = element["decimal_scale"]
        reference_factor = 1
        textual = element["element_unit"] == "CCITT IA5"
        if textual:
            width = 8 * operands["208"] or width
        elif element["element_unit"] not in ("CODE TABLE", "FLAG TABLE"):
            width += (operands["201"] or 128) - 128 + (10 * operands["207"] + 2) // 3
            scale += (operands["202"] or 128) - 128 + operands["207"]
            reference_factor = 10 ** operands["207"]
        references = self.references.get(
            code, [element["reference_value"]] * len(self.group)
        )
        column = self._column(width_override or width, textual)
        for subset, reference, (raw, bit_count, is_missing) in zip(
            self.group, references, column
        ):
            if is_missing and code not in REPLICATION_COUNT_DESCRIPTORS:
                subset.append((code, None))
            elif textual:
                subset.append(
                    (code, raw.to_bytes(bit_count // 8).decode("latin-1").rstrip(" \0"))
                )
            else:
                subset.append(
                    (code, float(f"{raw + reference * reference_factor}e{-scale}"))
                )
        return column[0][0]
