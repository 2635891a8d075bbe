"""Plain Python reference implementation of per-record notification parsing and validation."""

import json
import re
from datetime import UTC, datetime

ABSENT = object()
HASH_METHODS = ("sha256", "sha384", "sha512", "sha3-256", "sha3-384", "sha3-512")
TIME = re.compile(
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?", re.A
)


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return ABSENT


def get_path(value, *path):
    for key in path:
        if isinstance(value, dict) and key in value:
            value = value[key]
        elif isinstance(value, list) and isinstance(key, int) and key < len(value):
            value = value[key]
        else:
            return ABSENT
    return value


def is_text(value):
    return isinstance(value, str)


def is_object(value):
    return isinstance(value, dict)


def is_number(value):
    return type(value) in (int, float)


def is_integer(value):
    return is_number(value) and float(value).is_integer()


def as_text(value):
    return value if is_text(value) else None


def as_number(value):
    return float(value) if is_number(value) else None


def as_list(value):
    return value if isinstance(value, list) else []


def as_time(value):
    if not (is_text(value) and TIME.fullmatch(value)):
        return None
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def typed(value, data_type):
    return {"string": as_text, "double": as_number, "timestamp": as_time}[data_type](
        value
    )


def canonical_links(notification):
    links = [
        link
        for link in as_list(get_path(notification, "links"))
        if get_path(link, "rel") == "canonical"
    ]
    return [link["href"] for link in links if is_text(get_path(link, "href"))]


def parse_host(url):
    return re.split("[/?#]", url.partition("://")[2])[0]


def list_failed_rules(**rule_results):
    return [rule for rule, passed in rule_results.items() if not passed]


def find_envelope_violations(notification):
    if not is_object(notification):
        return ["not_object"]
    conforms_to = notification.get("conformsTo", [])
    return list_failed_rules(
        id=is_text(notification.get("id")),
        type=notification.get("type") == "Feature",
        geometry="geometry" in notification,
        properties=is_object(notification.get("properties")),
        links="links" in notification,
        edition=("conformsTo" in notification) != ("version" in notification),
        conforms_to=isinstance(conforms_to, list) and all(map(is_text, conforms_to)),
        version=notification.get("version", "v04") == "v04",
    )


def validate_geometry(geometry):
    def is_array(value, min_length, predicate):
        return (
            isinstance(value, list)
            and len(value) >= min_length
            and all(map(predicate, value))
        )

    def is_position(value):
        return is_array(value, 2, is_number)

    coordinates = get_path(geometry, "coordinates")
    if geometry is None:
        return "null", True
    if get_path(geometry, "type") == "Point":
        return "Point", is_position(coordinates)
    if get_path(geometry, "type") == "Polygon":
        return "Polygon", is_array(
            coordinates, 0, lambda ring: is_array(ring, 4, is_position)
        )
    return "other", False


def property_faults(properties):
    has_range = {"start_datetime", "end_datetime"} <= properties.keys()
    string_fields = ("start_datetime", "end_datetime", "metadata_id", "producer")
    return list_failed_rules(
        pubtime=is_text(properties.get("pubtime")),
        data_id=is_text(properties.get("data_id")),
        time_choice=("datetime" in properties) != has_range,
        datetime=isinstance(properties.get("datetime"), str | None),
        cache=isinstance(properties.get("cache", True), bool),
        **{key: is_text(properties.get(key, "")) for key in string_fields},
    )


def payload_faults(properties):
    integrity = properties.get("integrity")
    content = properties.get("content")
    violations = list_failed_rules(
        **{key: is_object(properties.get(key, {})) for key in ("integrity", "content")}
    )
    if is_object(integrity):
        violations += list_failed_rules(
            integrity_method=integrity.get("method") in HASH_METHODS,
            integrity_value=is_text(integrity.get("value")),
        )
    if is_object(content):
        violations += list_failed_rules(
            content_encoding=content.get("encoding") in ("utf-8", "base64", "gzip"),
            content_size=is_integer(content.get("size")) and content["size"] <= 4096,
            content_value=is_text(content.get("value"))
            and len(content["value"]) <= 4096,
        )
    return violations


def find_link_violations(links):
    def find_violations(link):
        if not is_object(link):
            return ["not_object"]
        return list_failed_rules(
            length=is_integer(link.get("length", 0)),
            **{key: is_text(link.get(key)) for key in ("rel", "href")},
            **{
                key: is_text(link.get(key, "")) for key in ("type", "hreflang", "title")
            },
        )

    if not as_list(links):
        return [(-1, "no_links")]
    return [
        (index, rule)
        for index, link in enumerate(links)
        for rule in find_violations(link)
    ]


def validate_link_security(links):
    return [
        (index, _is_valid_security(link["security"]))
        for index, link in enumerate(as_list(links))
        if get_path(link, "security") is not ABSENT
    ]


def _matches_schema(value, required, optional, **validators):
    if not is_object(value) or not set(required.split()) <= value.keys():
        return False
    return all(
        key in f"{required} {optional}".split()
        and validators.get(key, is_text)(field_value)
        for key, field_value in value.items()
        if not key.startswith("x-")
    )


def _is_valid_flows(flows):
    def is_valid_scopes(scopes):
        return is_object(scopes) and all(map(is_text, scopes.values()))

    def make_flow_validator(required):
        return lambda flow: _matches_schema(
            flow, required, "refreshUrl scopes", scopes=is_valid_scopes
        )

    flow_validators = {
        "implicit": make_flow_validator("authorizationUrl scopes"),
        "password": make_flow_validator("tokenUrl"),
        "clientCredentials": make_flow_validator("tokenUrl"),
        "authorizationCode": make_flow_validator("authorizationUrl tokenUrl"),
    }
    return _matches_schema(flows, "", " ".join(flow_validators), **flow_validators)


def _is_valid_scheme(scheme):
    match get_path(scheme, "type"):
        case "apiKey":
            has_valid_location = scheme.get("in") in ("header", "query", "cookie")
            return has_valid_location and _matches_schema(
                scheme, "type name in", "description"
            )
        case "http" if scheme.get("scheme") == "bearer":
            return _matches_schema(scheme, "type scheme", "description bearerFormat")
        case "http":
            return _matches_schema(scheme, "type scheme", "description")
        case "openIdConnect":
            return _matches_schema(scheme, "type openIdConnectUrl", "description")
        case "oauth2":
            return _matches_schema(
                scheme, "type flows", "description", flows=_is_valid_flows
            )
    return False


def _is_valid_security(security):
    return is_object(security) and all(
        is_text(get_path(entry, "$ref")) or _is_valid_scheme(entry)
        for name, entry in security.items()
        if re.fullmatch(r"[\w.-]+", name, re.A)
    )


def is_valid(notification):
    return (
        not find_envelope_violations(notification)
        and validate_geometry(notification["geometry"])[1]
        and not property_faults(notification["properties"])
        and not payload_faults(notification["properties"])
        and not find_link_violations(notification["links"])
        and all(valid for _, valid in validate_link_security(notification["links"]))
    )
