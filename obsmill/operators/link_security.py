"""Validate the OpenAPI 3 security schemes declared on a link."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsmill.functions.columns import typed_literal, is_true
from obsmill.functions.documents import Json

# Required and optional keys of each scheme type and each OAuth flow.
SCHEME_KEYS = {
    "apiKey": (("type", "name", "in"), ("description",)),
    "http": (("type", "scheme"), ("bearerFormat", "description")),
    "oauth2": (("type", "flows"), ("description",)),
    "openIdConnect": (("type", "openIdConnectUrl"), ("description",)),
}
FLOW_KEYS = {
    "implicit": (("authorizationUrl", "scopes"), ("refreshUrl",)),
    "password": (("tokenUrl",), ("refreshUrl", "scopes")),
    "clientCredentials": (("tokenUrl",), ("refreshUrl", "scopes")),
    "authorizationCode": (("authorizationUrl", "tokenUrl"), ("refreshUrl", "scopes")),
}
API_KEY_LOCATIONS = ("header", "query", "cookie")
SCHEME_NAME_PATTERN = r"\A[A-Za-z0-9._-]+\z"
EXTENSION_PREFIX = "x-"


def is_valid_security(security: Json) -> Column:
    """Check that `security` is an object whose validly named entries are all schemes or `$ref`s."""

    def is_valid_entry(name: Column, value: Json) -> Column:
        return (
            ~name.rlike(SCHEME_NAME_PATTERN)
            | value["$ref"].is_text()
            | _is_scheme(value)
        )

    return is_true(security.is_object_of(is_valid_entry))


def _is_scheme(scheme: Json) -> Column:
    location = scheme["in"]
    bearer_format = scheme["bearerFormat"]
    flows = scheme["flows"]
    return (
        _has_valid_fields(scheme, SCHEME_KEYS, scheme["type"].text(), nested="flows")
        & (location.is_absent() | location.text().isin(*API_KEY_LOCATIONS))
        & (bearer_format.is_absent() | (scheme["scheme"].text() == "bearer"))
        & (flows.is_absent() | flows.is_object_of(_is_flow_or_extension))
    )


def _is_flow_or_extension(kind: Column, flow: Json) -> Column:
    scopes = flow["scopes"]
    return kind.startswith(EXTENSION_PREFIX) | (
        _has_valid_fields(flow, FLOW_KEYS, kind, nested="scopes")
        & (scopes.is_absent() | scopes.is_object_of(lambda _, scope: scope.is_text()))
    )


def _has_valid_fields(
    value: Json, keys_by_kind: Mapping, kind: Column, nested: str
) -> Column:
    """Check that an object has all required keys for its `kind`, and only allowed or extension keys.

    Values must be strings, except for the `nested` field and extensions.
    """
    keys = F.try_element_at(
        typed_literal(keys_by_kind, "map<string,array<array<string>>>"), kind
    )
    required, allowed = keys[0], F.flatten(keys)

    def is_allowed(name: Column, member: Json) -> Column:
        is_known = F.array_contains(allowed, name) & (
            member.is_text() | (name == nested)
        )
        return is_known | name.startswith(EXTENSION_PREFIX)

    return value.is_object_of(is_allowed) & (
        F.size(F.array_except(required, value.keys())) == 0
    )
