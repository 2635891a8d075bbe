"""Reference BUFR encoder and decoder that operate on strings of "0" and "1" characters."""

from datetime import UTC, datetime, timedelta

PERIOD_MINUTES = {"004024": 60, "004025": 1}
FIXED_ROLE_DESCRIPTORS = (
    "001001 001002 001125 001126 001127 001128 005001 006001 007030".split()
)


class DecodeError(Exception):
    pass


def bits_of(value, width):
    """Encode a value as bits: None as missing (all ones), strings space-padded, integers as is."""
    if value is None:
        return "1" * width
    if isinstance(value, str):
        value = int.from_bytes(value.encode("latin-1").ljust(width // 8))
    return format(value, f"0{width}b")


def encode_bufr_report(
    descriptors,
    bits,
    subsets=1,
    compressed=False,
    edition=4,
    local=None,
    pad=b"",
    versions=(0, 0),
):
    def encode_section(body):
        return (len(body) + 3).to_bytes(3) + body

    identification = bytearray(19 if edition == 4 else 15)
    identification[1:3] = (901).to_bytes(2)
    identification[6 if edition == 4 else 4] = 0 if local is None else 0x80
    identification[slice(10, 12) if edition == 4 else slice(7, 9)] = versions
    packed_descriptors = [
        int(code[0]) << 14 | int(code[1:3]) << 8 | int(code[3:]) for code in descriptors
    ]
    description = b"\0" + subsets.to_bytes(2) + (b"\xc0" if compressed else b"\x80")
    data = bytes(int(bits[i : i + 8].ljust(8, "0"), 2) for i in range(0, len(bits), 8))
    body = (
        encode_section(bytes(identification))
        + (b"" if local is None else encode_section(b"\0" + local))
        + encode_section(
            description
            + b"".join(packed.to_bytes(2) for packed in packed_descriptors)
            + pad
        )
        + encode_section(b"\0" + data)
        + b"7777"
    )
    return b"BUFR" + (len(body) + 8).to_bytes(3) + bytes([edition]) + body


def read_header(payload):
    fields = "centre update_no table_version subsets compressed descriptors".split()
    empty_header = dict.fromkeys(fields)
    if payload is None:
        return empty_header | {"status": "no_bytes"}
    if len(payload) < 8 or not payload.startswith(b"BUFR"):
        return empty_header | {"status": "not_bufr"}
    if payload[7] != 4:
        return empty_header | {"status": "bad_edition"}
    sections, remaining = {}, payload[8:]
    for section_no, min_size in {1: 22, 2: 4, 3: 7, 4: 4}.items():
        if section_no != 2 or sections[1][9] & 0x80:
            size = int.from_bytes(remaining[:3])
            if not min_size <= size <= len(remaining):
                return empty_header | {"status": "bad_frame"}
            sections[section_no], remaining = remaining[:size], remaining[size:]
    if remaining != b"7777" or int.from_bytes(payload[4:7]) != len(payload):
        return empty_header | {"status": "bad_frame"}
    byte_pairs = zip(sections[3][7::2], sections[3][8::2])
    return {
        "status": "ok",
        "centre": int.from_bytes(sections[1][4:6]),
        "update_no": sections[1][8],
        "table_version": sections[1][13],
        "subsets": int.from_bytes(sections[3][4:6]),
        "compressed": bool(sections[3][6] & 0x40),
        "descriptors": ",".join(
            f"{high >> 6}{high & 63:02}{low:03}" for high, low in byte_pairs
        ),
        "bits": "".join(format(byte, "08b") for byte in sections[4][4:]),
    }


class Decoder:
    def __init__(self, data):
        self.elements = {row["fxxyyy"]: row for row in data["bufr_elements"]}
        self.sequences = {
            row["fxxyyy"]: row["members"] for row in data["bufr_sequences"]
        }
        self.meanings = {
            (row["fxxyyy"], row["code_figure"]): row["meaning"]
            for row in data["bufr_codes"]
        }

    def subsets(self, payload, compressed=False):
        """Decode each subset to a list of (descriptor, value) pairs, or return None on failure.

        Each value is a number, a string or None.
        """
        header = read_header(payload)
        if header["status"] != "ok" or header["compressed"] != compressed:
            return None
        self.bits, self.cursor = header["bits"], 0
        descriptors = [code for code in header["descriptors"].split(",") if code]
        subsets = [[] for _ in range(header["subsets"])]
        try:
            for group in (
                [subsets]
                if compressed and subsets
                else [[subset] for subset in subsets]
            ):
                self._walk(descriptors, group, compressed)
        except DecodeError:
            return None
        return subsets

    def _take(self, width):
        self.cursor += width
        if self.cursor > len(self.bits):
            raise DecodeError
        return self.bits[self.cursor - width : self.cursor]

    def _walk(self, descriptors, subsets, compressed):
        while descriptors:
            code, *descriptors = descriptors
            if code in self.sequences:
                self._walk(self.sequences[code], subsets, compressed)
            elif code[0] != "1":
                self._read(code, subsets, compressed)
            else:
                descriptor_count = int(code[1:3])
                replication_count = int(code[3:])
                if not replication_count:
                    if descriptors[:1] != ["031001"]:
                        raise DecodeError
                    replication_count = self._read(
                        descriptors.pop(0), subsets, compressed
                    )
                for _ in range(replication_count):
                    self._walk(descriptors[:descriptor_count], subsets, compressed)
                descriptors = descriptors[descriptor_count:]

    def _read(self, code, subsets, compressed):
        if code not in self.elements:
            raise DecodeError
        element = self.elements[code]
        width = element["bit_width"]
        textual = element["element_unit"] == "CCITT IA5"
        base_bits = self._take(width)
        increment_width = int(self._take(6), 2) if compressed else 0
        raw_values = []
        for subset in subsets:
            bits = (
                self._take(8 * increment_width if textual else increment_width)
                if increment_width
                else base_bits
            )
            if increment_width and not textual:
                bits = bits_of(
                    int(base_bits, 2) + int(bits, 2) if "0" in bits else None, width
                )
            raw_values.append(int(bits, 2))
            if "0" not in bits:
                value = None
            elif textual:
                value = (
                    raw_values[-1]
                    .to_bytes(len(bits) // 8)
                    .decode("latin-1")
                    .rstrip(" \0")
                )
            else:
                unscaled_value = raw_values[-1] + element["reference_value"]
                value = float(f"{unscaled_value}e{-element['decimal_scale']}")
            subset.append((code, value))
        return raw_values[0]

    def measurements(self, subsets):
        rows = []
        for subset_no, subset in enumerate(subsets):
            report_fields = _build_report_fields(dict(reversed(subset)))
            for index, (code, value) in enumerate(subset):
                if isinstance(value, float) and 10 <= int(code[1:3]) <= 30:
                    index_fields = {"subset_no": subset_no, "element_index": index}
                    row = (
                        report_fields
                        | index_fields
                        | self._named(code, value)
                        | {"feature_no": len(rows)}
                    )
                    row["feature_id"] = (
                        report_fields["report_id"]
                        and f"{report_fields['report_id']}-{index}"
                    )
                    row["qualifiers"] = self._qualifiers(subset[:index])
                    rows.append(
                        row
                        | _build_period_fields(
                            subset[:index], report_fields["result_time"]
                        )
                    )
        return rows

    def _named(self, code, value):
        unit = self.elements[code]["element_unit"]
        is_absolute_temperature = unit == "K" and code != "012049"
        return {
            "fxxyyy": code,
            "observed_property": self.elements[code]["element_name"],
            "observed_value": (
                round(value - 273.15, 2) if is_absolute_temperature else value
            ),
            "observed_unit": "Celsius" if is_absolute_temperature else unit,
            "description": self.meanings.get((code, value)),
        }

    def _qualifiers(self, preceding_elements):
        return [
            {
                "qualifier": code,
                "qualifier_name": self.elements[code]["element_name"],
                "qualifier_unit": self.elements[code]["element_unit"],
                "qualifier_value": None if isinstance(value, str) else value,
                "description": (
                    value
                    if isinstance(value, str)
                    else self.meanings.get((code, value))
                ),
            }
            for code, value in dict(preceding_elements).items()
            if value is not None and "001" <= code[:3] <= "009"
            if code[:3] != "004" and code not in FIXED_ROLE_DESCRIPTORS
        ]


def _build_report_fields(first_values):
    id_parts = [
        first_values.get(code) for code in ("001125", "001126", "001127", "001128")
    ]
    wigos_id = None if None in id_parts else "{:.0f}-{:.0f}-{:.0f}-{}".format(*id_parts)
    try:
        result_time = datetime(
            *(int(first_values.get(f"00400{part}")) for part in range(1, 6)), tzinfo=UTC
        )
    except (TypeError, ValueError):
        result_time = None
    return {
        "wigos_id": wigos_id,
        "result_time": result_time,
        "report_id": wigos_id
        and result_time
        and f"WIGOS_{wigos_id}_{result_time:%Y%m%dT%H%M%S}",
        "latitude": first_values.get("005001"),
        "longitude": first_values.get("006001"),
        "altitude": first_values.get("007030"),
    }


def _build_period_fields(preceding_elements, result_time):
    if result_time is None:
        return dict.fromkeys(["period_start", "period_end", "phenomenon_time"])
    consecutive_offsets = []
    previous_was_period = False
    for code, value in preceding_elements:
        if code in PERIOD_MINUTES:
            consecutive_offsets = [
                *(consecutive_offsets if previous_was_period else []),
                value and value * PERIOD_MINUTES[code],
            ]
        previous_was_period = code in PERIOD_MINUTES
    offsets = [0, 0, *consecutive_offsets][-2:]
    start, end = sorted(
        result_time + timedelta(minutes=0 if None in offsets else offset)
        for offset in offsets
    )
    phenomenon_time = "/".join(
        f"{bound:%Y-%m-%dT%H:%M:%SZ}" for bound in sorted({start, end})
    )
    return {
        "period_start": start,
        "period_end": end,
        "phenomenon_time": phenomenon_time,
    }
