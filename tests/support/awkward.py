"""Generate a small dataset of edge cases.

All data is synthetic, and the malformed texts, reports and security schemes are intentional.
No value is a real credential, host or measurement.
"""

import base64
import copy
import math
import random
from datetime import timedelta

from obsmill.schemas import FLAT_OBSERVATION, TABLES
from tests.support import builders as build
from tests.support.builders import (
    HEADER_DESCRIPTORS,
    TOPIC,
    after_start,
    encode_header_bits,
    make_notification,
    make_temperature_report,
)
from tests.support.plain_json import ABSENT, HASH_METHODS, as_text, get_path
from tests.support.plain_reports import bits_of, encode_bufr_report
from tests.support.tables import write_table

SUBSTITUTES = [ABSENT, None, True, 7, 4.0, 1.5, "7", "", [], {}, ["x"], {"x-note": 1}]
MALFORMED_TEXTS = [
    *(
        None,
        "",
        " \t\n",
        "\u2003\u00a0",
        "null",
        "12",
        '"text"',
        "[{}]",
        "{",
        '{"id": "cut',
    ),
    *("{}{}", "{},{}", "{}]", "{} x", "{'id': 'x'}", '{"a": NaN}', '{"a": 1,}'),
    *("\ufeff{}", " {}\n"),
]
TIMES = [
    *(
        "2024-02-27 06:00:00.123",
        "2024-02-27T06:00:00.123456789Z",
        "2024-02-27T06:00:00-05:30",
    ),
    *(
        "2024-02-27T06:00:00.12345678901234Z",
        "2024-02-27T06:00:00+19:00",
        "1969-12-31T23:59:58.5Z",
    ),
    *(
        "2024-02-30T06:00:00Z",
        "2024-02-27T24:00:00Z",
        "2024-02-27T06:00:60Z",
        "2024-02-27",
    ),
    *("2024-02-27T06:00Z", " 2024-02-27T06:00:00Z", "2024-02-27T06:00:00Z\n"),
    "0000-01-01T00:00:00",
    *(
        "2024-02-27t06:00:00z",
        "2024-02-27T06:00:00+0100",
        "2024-02-27T06:00:00.Z",
        "now",
    ),
]
TOPICS = [
    TOPIC.replace("xx-test", "xx/test"),
    TOPIC.replace("xx-test", ""),
    TOPIC.replace("xx-test", "a/b/c"),
    TOPIC.replace("cache", "origin"),
    TOPIC.upper(),
    *(
        TOPIC + "/",
        TOPIC + "\n",
        "cache/a/wxnet",
        "cache/a/wxnet2",
        "origin/a/wxnet/x/data",
        "",
    ),
]
SECURITY_SCHEMES = [
    {"$ref": "#/schemes/shared"},
    {"type": "apiKey", "name": "key", "in": "header", "description": "made up"},
    {"type": "http", "scheme": "bearer", "bearerFormat": "JWT"},
    {"type": "http", "scheme": "basic", "x-note": 1},
    {
        "type": "openIdConnect",
        "openIdConnectUrl": "https://id.example",
        "name": "extra",
    },
    {
        "type": "oauth2",
        "flows": {"implicit": {"authorizationUrl": "u", "scopes": {"read": "r"}}},
    },
    {
        "type": "oauth2",
        "flows": {"password": {"tokenUrl": "u", "refreshUrl": "u"}, "x-flow": 1},
    },
    {
        "type": "oauth2",
        "flows": {"authorizationCode": {"authorizationUrl": "u", "tokenUrl": "u"}},
    },
    {
        "type": "oauth2",
        "flows": {"clientCredentials": {"tokenUrl": "u", "other": "u"}, "odd": {}},
    },
]
POLYGON_RINGS = [
    [[[0, 0], [40, 0], [40, 40], [0, 40]]],
    [
        [[0, 0], [40, 0], [40, 40], [0, 40]],
        [[19, 9], [20.1, 9], [20.1, 11], [19, 11], [19, 9]],
    ],
    [[[-999, -999], [999, -999], [999, 999, 5], [-999, 999]]],
    [[[19, 9], [21.3, 11.1], [21.3, 9], [19, 11.1]]],
    [
        [
            [19.99999, 9.99999],
            [20.00001, 9.99999],
            [20.00001, 10.00001],
            [19.99999, 10.00001],
        ]
    ],
    [[[500, 0], [600, 0], [600, 9], [500, 9]]],
    [[[1, 1]] * 4],
    [[[0, 0], [40, 0], [40, 40]]],
    [],
]


def mutate_member(document, path, substitute):
    """Return a copy of `document` with the member at `path` replaced, added or removed."""
    document = copy.deepcopy(document)
    parent = get_path(document, *path[:-1])
    if substitute is not ABSENT:
        parent[path[-1]] = substitute
    elif get_path(parent, path[-1]) is not ABSENT:
        del parent[path[-1]]
    return document


def generate_mutations(document, root=()):
    """Yield copies of `document`, each with one member under `root` replaced or removed."""
    parent = get_path(document, *root)
    keys = range(len(parent)) if isinstance(parent, list) else parent
    for key in keys if isinstance(parent, dict | list) else ():
        yield from (
            mutate_member(document, (*root, key), substitute)
            for substitute in SUBSTITUTES
        )
        yield from generate_mutations(document, (*root, key))


def generate_notifications():
    base = make_notification()
    full = mutate_member(base, ["version"], ABSENT) | {
        "conformsTo": ["urn:example:core"]
    }
    full["properties"] |= {"metadata_id": "m", "producer": "p", "cache": False}
    full["links"][0] |= {"type": "t", "hreflang": "en", "title": "t"}
    with_interval = mutate_member(base, ["properties", "datetime"], ABSENT)
    with_interval["properties"] |= {
        "start_datetime": TIMES[0],
        "end_datetime": TIMES[1],
    }
    yield from [
        *MALFORMED_TEXTS,
        *generate_mutations(full),
        *generate_mutations(with_interval, ["properties"]),
    ]
    yield from (
        mutate_member(base, ["version"], version) for version in [*SUBSTITUTES, "V04"]
    )
    yield from (mutate_member(base, ["properties", "pubtime"], time) for time in TIMES)
    yield from (
        full | {"version": "v04"},
        mutate_member(with_interval, ["properties", "datetime"], None),
    )
    yield mutate_member(base, ["properties", "start_datetime"], "lone")
    yield build.as_json(base)[:-1] + ', "id": 5}'
    yield '{"type": 5, ' + build.as_json(base)[1:]
    for size in (4096, 4097, -1, 1e3, 10**30):
        yield mutate_member(base, ["properties", "content", "size"], size)
    for length in (4096, 4097):
        yield mutate_member(
            base, ["properties", "content", "value"], "\U0001f327" * length
        )
    polygons = [
        base | {"geometry": {"type": "Polygon", "coordinates": rings}}
        for rings in POLYGON_RINGS
    ]
    yield from [*polygons, *polygons, *generate_mutations(polygons[0], ["geometry"])]
    for scheme in SECURITY_SCHEMES:
        security = {"main": scheme, "not checked": 1, "": 1}
        secured = mutate_member(base, ["links", 0, "security"], security)
        yield from [
            secured,
            *generate_mutations(secured, ["links", 0, "security", "main"]),
        ]
    for substitute in SUBSTITUTES:
        yield mutate_member(base, ["links", 1, "security"], substitute)
        yield mutate_member(secured, ["links", 0, "security", "main"], substitute)


def generate_payloads():
    valid = make_temperature_report()
    yield from (
        valid,
        b"",
        b"BUFR",
        b"plain text, no report",
        valid[:-9],
        valid + b"\0",
    )
    yield from (
        valid[:7] + b"\3" + valid[8:],
        valid[:-1] + b"6",
        valid[:10] + b"\5" + valid[11:],
    )
    yield from (make_temperature_report(None), make_temperature_report(27_315))
    yield make_temperature_report(height=None)
    yield from (
        make_temperature_report(station=name) for name in (None, "", "A B\0", "\xe5")
    )
    yield from (
        make_temperature_report(date=date)
        for date in [(2023, 2, 29), (0, 1, 1), (None, 1, 1)]
    )
    reading = encode_header_bits() + bits_of(28_000, 16)
    missing_latitude = encode_header_bits(latitude=None) + bits_of(29_000, 16)
    template = [*HEADER_DESCRIPTORS, "012101"]
    yield encode_bufr_report(
        template,
        reading + missing_latitude + reading,
        subsets=3,
        local=b"local",
        pad=b"\0",
    )
    yield from (
        encode_bufr_report(template, reading, subsets=count) for count in (0, 2)
    )
    yield from (
        encode_bufr_report([*template, "048201"], reading + "0" * 8, count)
        for count in (0, 1)
    )
    yield from (
        encode_bufr_report([], "", 2),
        encode_bufr_report(["012101"], bits_of(28_000, 16) + "0" * 40),
    )
    yield encode_bufr_report([*template, "201130"], reading)
    yield encode_bufr_report([*template, "101000", "012101"], reading + "0" * 64)
    for count in (0, 1):
        yield encode_bufr_report(
            [*template, "101000", "031001", "063255"], reading + bits_of(count, 8)
        )
    inner_bits = [bits_of(2, 8), bits_of(3, 6), bits_of(None, 6), bits_of(0, 8)]
    nested_descriptors = ["103000", "031001", "101000", "031001", "020012", "012049"]
    yield encode_bufr_report(
        HEADER_DESCRIPTORS + nested_descriptors,
        "".join([encode_header_bits(), bits_of(2, 8), *inner_bits, bits_of(28, 6)]),
    )
    rng = random.Random(5)
    widths = {
        "004024": 12,
        "004025": 12,
        "007032": 16,
        "008002": 6,
        "013011": 14,
        "020003": 9,
    }
    for _ in range(12):
        codes = rng.choices(list(widths), k=25)
        raw_values = [
            rng.choice([None, 1, 5, 2040 if code < "005" else 60]) for code in codes
        ]
        bits = "".join(
            bits_of(value, widths[code]) for value, code in zip(raw_values, codes)
        )
        name_bits = bits_of("Test Hill", 160)
        yield encode_bufr_report(
            [*HEADER_DESCRIPTORS, "001015", *codes],
            encode_header_bits() + name_bits + bits,
        )
    columns = [
        bits_of(0, 128)
        + bits_of(2, 6)
        + bits_of("AB", 16)
        + bits_of(None, 16)
        + bits_of("C", 16),
        bits_of("Same", 160) + bits_of(0, 6),
        bits_of(2, 8) + bits_of(0, 6),
        bits_of(28_000, 16) + bits_of(3, 6) + "000" + "111" + "101",
        bits_of(None, 16) + bits_of(0, 6),
    ]
    bulletin = ["001128", "001015", "101000", "031001", "012101"]
    for descriptors, num_columns in (
        (bulletin, 5),
        (bulletin, 4),
        ([*bulletin, "048201"], 5),
    ):
        yield encode_bufr_report(
            descriptors, "".join(columns[:num_columns]), subsets=3, compressed=True
        )


def mirror_responses():
    payload = make_temperature_report()
    yield build.make_response("https://a.example/good", payload)
    yield build.make_response(
        "https://B.example:8443?good", payload, status=399, latency_ms=10_000.0
    )
    yield build.make_response("https://a.example/altered", payload[:-1])
    yield build.make_response("https://a.example/blank", None)
    yield build.make_response("https://a.example/denied", payload, status=400)
    yield build.make_response("https://a.example/dropped", payload, status=None)
    yield build.make_response("https://c.example#slow", payload, latency_ms=10_000.5)
    yield build.make_response("no-scheme/good", payload)
    rng = random.Random(1)
    for i in range(400):
        minutes = rng.randrange(600)
        status = 503 if minutes % 200 > 120 or rng.random() < 0.3 else 200
        url = f"https://flaky-{i % 2}.example/{i}"
        yield build.make_response(
            url,
            payload,
            status,
            requested_at=after_start(days=10, minutes=1140 + minutes),
        )


def generate_pending_notifications():
    urls = [row["url"] for row in mirror_responses()][:8] + [
        "https://a.example/absent",
        "x:///y",
    ]
    inline = make_notification(links=urls[2:3] + urls[:1])
    linked = make_notification(links=urls[4:6] + urls[:1], encoding=None)
    yield from [
        *MALFORMED_TEXTS,
        *generate_mutations(inline, ["properties"]),
        *generate_mutations(linked),
    ]
    rng = random.Random(2)
    for i in range(120):
        links = rng.choices(urls, k=rng.randrange(5))
        method = rng.choice([*HASH_METHODS, "SHA3-256"])
        encoding = rng.choice([None, None, None, "gzip"])
        yield make_notification(
            f"linked-{i // 2}", None, links, method=method, encoding=encoding
        )
    yield make_notification("text", "plain \u00e9 text".encode(), encoding="utf-8")
    yield mutate_member(inline, ["properties", "integrity", "method"], "md5")
    hex_digest = base64.b64decode(inline["properties"]["integrity"]["value"]).hex()
    for value in (hex_digest, hex_digest.upper()):
        yield mutate_member(inline, ["properties", "integrity", "value"], value)
    gzipped = make_notification(encoding="gzip")["properties"]["content"]["value"]
    values = ["QQ", "QQ=", "QQ==", "QR==", "Q Q\n=*=", "QUJD="]
    values += ["Q===", "QQ==QQ==", "QUJD\u00e9", "===="]
    for encoding in ("BASE64", "gzip", "UTF8", "rot13"):
        for value in [
            *values,
            gzipped,
            gzipped[:40],
            gzipped[:20] + "AAAA" + gzipped[24:],
        ]:
            content = {"encoding": encoding, "value": value, "size": 1}
            yield mutate_member(inline, ["properties", "content"], content)


def generate_feature_pairs():
    properties = {
        "wigos_station_identifier": "0-31001-0-ALPHA",
        "phenomenonTime": "2024-02-27T05:00:00Z/2024-02-27T06:00:00Z",
        "resultTime": "2024-02-27T06:00:00Z",
        "name": "air_temperature",
        "value": 22.700000000000003,
        "units": "Celsius",
    }
    feature = {
        "geometry": {"coordinates": [-80.64444, 40.17028, 364]},
        "properties": properties,
    }
    pair = {
        "notification": mutate_member(make_notification(encoding=None), ["links"], []),
        "data": feature,
    }
    yield from [*MALFORMED_TEXTS, *generate_mutations(pair)]
    yield from (
        mutate_member(pair, ["data", "properties", "resultTime"], time)
        for time in TIMES
    )
    for coordinates in ([1, 2, 3, 4], "abc", {"a": 1, "b": 2, "c": 3}):
        yield mutate_member(pair, ["data", "geometry", "coordinates"], coordinates)


def generate_flat_records():
    def serialize_row(row):
        return {
            name: (
                row[name].isoformat()
                if data_type == "timestamp" and row[name]
                else row[name]
            )
            for name, data_type in FLAT_OBSERVATION.items()
        }

    record = serialize_row(
        build.make_observation(0, "flat", after_start(hours=-3), 1.5)
    )
    yield from [
        *MALFORMED_TEXTS,
        *generate_mutations(record),
        record | {"WIGOS_ID": "other", "extra": [1]},
    ]
    yield from (record | {"result_time": time} for time in TIMES)
    yield from (record | {"observed_value": zero} for zero in (0, 0.0, -0.0))
    for length in (10, 11):
        yield record | {"observed_unit": "\U0001f327" * length}
        yield record | {
            "meta_topic": "\U0001f327" * (length + 245),
            "meta_broker": "padded  ",
        }
    rng = random.Random(3)
    for row in rng.sample(observations(), 150):
        if row["notification_pubtime"]:
            row["notification_pubtime"] += timedelta(seconds=rng.choice([-1, 0, 1]))
        yield serialize_row(row)


def stations():
    """Return coordinates by station, including clustered, co-located, date line, polar and invalid ones."""
    rng = random.Random(4)
    locations = {
        f"town-{n}": (10 + rng.gauss(0, 0.3), 20 + rng.gauss(0, 0.3)) for n in range(14)
    }
    locations |= {f"roof-{n}": (10.0, 20.0) for n in range(8)}
    locations |= {
        "east": (-17.0, 179.99),
        "west": (-17.01, -179.98),
        "line": (-17.2, 180.0),
    }
    locations |= {
        "north": (90.0, 0.0),
        "north-2": (89.95, 100.0),
        "south": (-90.0, -180.0),
    }
    locations |= {
        "swapped": (120.0, 45.0),
        "wrapped": (45.0, 350.0),
        "lost": (95.0, 400.0),
    }
    locations |= {"": (10.5, 20.5), "nan": (math.nan, 1.0)}
    return locations | {"\uff5e": (0, 0), "\U0001f327": (0, 0)}


def observations():
    rng, rows = random.Random(6), []
    value_generators = {
        "air_temperature": lambda: rng.choice(
            [round(rng.gauss(5, 3), 1)] * 9 + [70.0, -0.0]
        ),
        "dewpoint_temperature": lambda: rng.choice([3.0] * 9 + [5.5]),
        "relative_humidity": lambda: float(rng.randrange(100)),
        "sea_level_pressure": lambda: rng.gauss(101_000, 900),
        "wind_speed": lambda: rng.choice([-1.0, 0.0, 0.5, 3.2, 11.0]),
        "wind_direction": lambda: rng.choice(
            [-5.0, 0.0, 14.9, 15.0, 345.0, 360.0, 361.0]
        ),
        "present_weather": lambda: rng.choice(
            [-1.0, 0.0, 10.0, 10.5, 510.0, 511.0, 1e12]
        ),
        "precipitation": lambda: rng.choice([-0.1, 0.0, 0.0, 2.5, 7.0]),
    }
    times = {
        name: [after_start(hours=h) for h in range(0, 96, 6)] for name in stations()
    }
    times["town-0"] += [
        after_start(seconds=rng.uniform(0, 2 * 86_400)) for _ in range(150)
    ]
    times["town-1"] = [
        after_start(days=-19_780, minutes=97 * step - 200) for step in range(5)
    ]
    times["town-2"] = times["town-2"][6:9]
    for station, (latitude, longitude) in stations().items():
        notification_wigos_ids = [station] * 40 + [f" {station.upper()}", "east"]
        for time in [time for time in times[station] if rng.random() < 0.9]:
            period_start = time - timedelta(hours=rng.choice([0, 1, 6, 12, 24]))
            common_fields = {
                "latitude": latitude + (0.001 if rng.random() < 0.1 else 0),
                "longitude": longitude,
                "altitude": rng.choice([len(station) * 90.0] * 9 + [None]),
                "phenomenon_time": f"{period_start:%Y-%m-%dT%H:%M:%SZ}/{time:%Y-%m-%dT%H:%M:%SZ}",
                "notification_wigos_id": rng.choice(notification_wigos_ids),
                "meta_topic": f"topic-{len(station) % 3}",
            }
            for delay in rng.choice([[60]] * 6 + [[-5, 60], [60, 60], [3600, 3601]]):
                delivery_fields = {
                    "notification_pubtime": time + timedelta(seconds=delay),
                    "meta_time_received": time
                    + timedelta(seconds=delay + rng.random()),
                    "ktimestamp": int(time.timestamp() + delay) * 1000,
                }
                for name, generate_value in value_generators.items():
                    rows.append(
                        build.make_observation(
                            len(rows), station, time, generate_value(), name
                        )
                    )
                    rows[-1] |= common_fields | delivery_fields
    faults = [(name, None) for name in FLAT_OBSERVATION] + [
        ("notification_data_id", "")
    ]
    faults += [
        ("observed_value", math.nan),
        ("observed_value", math.inf),
        ("altitude", math.nan),
    ]
    faults += [("phenomenon_time", "2024-02-30T00:00:00Z/2024-03-01T00:00:00Z")]
    for row in rng.sample(rows, 400):
        row.update([rng.choice(faults)])
    return rows + rng.sample(rows, 60)


def to_log_records(values):
    """Build log records in four partitions with tied, out-of-order and session-boundary timestamps."""
    rng = random.Random(7)
    return [
        build.make_log_record(
            offset=(1 << 40) + 1000 * i if i % 4 == 3 else 5800 + 3 * i + i % 4,
            value=value,
            logged_at=after_start(
                minutes=10 * rng.randrange(40), microseconds=rng.choice([0, 0, 999])
            ),
            partition=i % 4,
            key=as_text(get_path(value, "properties", "data_id")),
        )
        for i, value in enumerate(values)
    ]


def with_shared_ids(values, group_size):
    """Replace the default data ID with one shared by each `group_size` consecutive notifications.

    The first 13 groups get an empty ID.
    """
    for i, value in enumerate(values):
        if get_path(value, "properties", "data_id") == "report-1":
            group = i // group_size
            value = mutate_member(
                value, ["properties", "data_id"], f"id-{group}" if group > 12 else ""
            )
            if get_path(value, "links", 0, "href") == "https://a.example/1":
                value["links"][0]["href"] = f"https://{'aBc'[i % 3]}.example/{group}"
        yield value


def raw_messages():
    reports = [
        make_notification(f"report/{n}", payload)
        for n, payload in enumerate(generate_payloads())
    ]
    text = build.as_json(make_notification("caf\u00e9 \ufffd")).encode()
    corrupted = text.replace(b"caf", b"c\xffa\xe2\x82f\xed\xa0\x80")
    invalid_bytes = [corrupted, b"\xff \xfe", b"\xc3" + text]
    values = [
        *with_shared_ids(
            [*generate_notifications(), *generate_pending_notifications()], 3
        ),
        *reports,
        *invalid_bytes,
    ]
    rng = random.Random(8)
    for i, value in enumerate(values):
        seconds = i // 3 * 40 + rng.choice([0, 0, 9.999999, 10, 60, 600, 600.000001])
        topic = rng.choice([TOPIC] * 30 + TOPICS + [TOPICS[3]] * 4)
        yield build.make_raw_message(i, value, after_start(seconds=seconds), topic)


def generate_versioned_reports():
    """Build report notifications for BUFR table versions that rename, rescale, shift or widen fields."""
    bits = encode_header_bits() + bits_of(None, 16) + bits_of(28_535, 16)
    return [
        make_notification(
            f"versioned/{versions}", encode_bufr_report(template, bits, **options)
        )
        for template in (
            [*HEADER_DESCRIPTORS, "012101", "012101"],
            [*HEADER_DESCRIPTORS, "012101"],
        )
        for versions in ((0, 0), (1, 0), (1, 1), (2, 0), (3, 9), (4, 0))
        for options in ({"versions": versions}, {"versions": versions, "edition": 2})
    ]


def generate_table_versions():
    temperature = {"fxxyyy": "012101", "element_name": "dry_bulb", "element_unit": "K"}
    temperature |= {
        "bit_width": 16,
        "decimal_scale": 2,
        "reference_value": 0,
        "members": [],
    }
    overrides = {
        (-1, 1): {"decimal_scale": 1},
        (901, 1): {"element_unit": "Celsius"},
        (-1, 2): {"bit_width": 17},
        (-1, 3): {"fxxyyy": "301021", "members": ["005001", "006001", "012101"]},
        (-1, 4): {"fxxyyy": "301021", "members": ["301021"]},
    }
    return [
        temperature | override | {"centre": centre, "table_version": version}
        for (centre, version), override in overrides.items()
    ]


def generate_folders_and_readers():
    """Generate folder and reader rows with timestamps at 30-minute intervals to force many ties."""
    rng = random.Random(0)

    def sample_time(null_rate=0.0):
        return (
            None
            if rng.random() < null_rate
            else after_start(minutes=30 * rng.randrange(-12, 12))
        )

    folders = [
        {"folder_id": i, "table_name": rng.choice("aaaAb"), "folder_path": f"/{i}"}
        | {"kind": "batch", "written_at": sample_time() - timedelta(hours=1)}
        | {"published_at": sample_time(0.2), "covers_until": sample_time(0.8)}
        for i in range(300)
    ]
    readers = [
        {"reader_id": i, "table_name": rng.choice("aAbc")}
        | {"opened_at": sample_time(), "lease_until": sample_time(0.3)}
        for i in range(40)
    ]
    return {"stored_folders": folders, "table_readers": readers}


def write_edge_case_tables(folder, descriptors_from):
    encodings = ("base64", "base64", "gzip")
    reports = [
        make_notification(f"report/{i}", payload, encoding=encodings[i % 3])
        for i, payload in enumerate(generate_payloads())
    ]
    max_offsets = {0: 6100, 1: 10**6, 2: 0, 9: 5}
    tables = {
        "raw_messages": raw_messages(),
        "notification_log": to_log_records(
            with_shared_ids(generate_notifications(), 8)
        ),
        "pending_log": to_log_records(generate_pending_notifications()),
        "content_log": to_log_records(
            [
                *MALFORMED_TEXTS,
                *reports,
                *generate_mutations(reports[0], ["properties"]),
            ]
        ),
        "feature_log": to_log_records(generate_feature_pairs()),
        "observation_log": to_log_records(generate_flat_records()),
        "mirror_responses": mirror_responses(),
        "observations": observations(),
        "load_offsets": [
            {
                "partition_id": partition,
                "max_offset": max_offset,
                "insert_time": after_start(),
            }
            for partition, max_offset in max_offsets.items()
        ],
        **{name: descriptors_from[name] for name in TABLES if name.startswith("bufr_")},
        "bufr_versions": generate_table_versions(),
        "mixed_content_log": to_log_records(
            [*MALFORMED_TEXTS, *reports, *generate_versioned_reports()]
        ),
        **generate_folders_and_readers(),
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
