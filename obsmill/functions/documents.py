"""Strict, type-aware access to JSON documents.

Spark has two JSON parsers. The variant parser preserves types and distinguishes a missing key from
a null value, but each field extraction is expensive. `from_json` returns all fields at once, but
coerces numbers to strings and treats nulls as missing keys.

`parse_json` uses only the variant, which is fastest for reading a few fields. For reading most of a
document, `JsonReader` tries `from_json` first and falls back to a variant only for rows where that
may have been lossy. `Json` reads from whichever representation a row has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import evaluate_once
from obsmill.functions.times import parse_timestamp

# A schema: a Spark type name (scalar), a single-item list (array) or a mapping (object).
Shape = str | list | Mapping

_SENTINEL_CHECK_SQL = (
    "if(try_variant_get(_careful, '$[1]', 'bigint') = _seal, _careful, NULL)"
)
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', '_misread')"""
# All string fields are scanned in one regex search. A long separator lets the search skip ahead.
_SEPARATOR = r"\n" * 8
# Matches a field that `from_json` may have coerced from a non-string JSON value.
_COERCED_VALUE_PATTERN = (
    _SEPARATOR + r'(?:[\[{"]|(?:true|false|-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?)\n)'
)


@dataclass(frozen=True, eq=False)
class Json:
    """An accessor for a JSON value, backed by a path in `variant` or the typed column `usual`.

    The typed getters return null if the path is missing or holds a different JSON type. Numbers
    are never coerced to strings, nor strings to numbers.
    """

    variant: Column | None = None
    path: str = "$"
    usual: Column | None = None
    shape: Shape | None = None

    def __getitem__(self, step: str | int) -> Json:
        path = f"{self.path}[{step!r}]"
        if isinstance(self.shape, Mapping):
            return Json(self.variant, path, self.usual[step], self.shape[step])
        if isinstance(self.shape, list):
            return Json(self.variant, path, F.get(self.usual, step), self.shape[0])
        return Json(self.variant, path)

    def text(self) -> Column:
        # Strings are the only JSON values that Spark will cast to binary.
        return self._usual_if(
            self.shape == "string", self._cast("binary").cast("string")
        )

    def number(self) -> Column:
        is_number = F.substring_index(self._kind(), "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
        return self._usual_if(
            self.shape == "double", F.when(is_number, self._cast("double"))
        )

    def timestamp(self) -> Column:
        return parse_timestamp(self.text())

    def typed(self, data_type: str) -> Column:
        """Return the value as a `string`, `double` or `timestamp`."""
        getters = {
            "string": self.text,
            "double": self.number,
            "timestamp": self.timestamp,
        }
        return getters[data_type]()

    def each(self, func: Callable[[Json], Column]) -> Column:
        """Map `func` over the array items; return null for non-arrays."""
        return self._over_items(F.transform, func, "array<void>")

    def gather(self, func: Callable[[Json], Column]) -> Column:
        """Like `each`, but drop nulls and return an empty array for non-arrays."""
        return F.coalesce(F.array_compact(self.each(func)), F.array())

    def length(self) -> Column:
        """Return the array length, or null for non-arrays."""
        return F.array_size(self.each(lambda _: F.lit(0)))

    def members(self) -> Column:
        """Return a schemaless object (one not described by `shape`) as a map of variants."""
        return self._cast("map<string,variant>")

    def keys(self) -> Column:
        return F.map_keys(self.members())

    def is_present(self) -> Column:
        """Check whether the path exists; an explicit JSON null counts as present."""
        return self._is_set(self.usual is not None, "variant")

    def is_absent(self) -> Column:
        return ~self.is_present()

    def is_null(self) -> Column:
        return F.is_variant_null(self._cast("variant"))

    def is_text(self) -> Column:
        return self._is_set(self.shape == "string", "binary")

    def is_object(self) -> Column:
        return self._is_set(isinstance(self.shape, Mapping), "struct<>")

    def is_boolean(self) -> Column:
        in_variant = self._kind() == "BOOLEAN"
        return (
            self.usual.isNotNull() | in_variant
            if self.shape == "boolean"
            else in_variant
        )

    def is_number(self) -> Column:
        return self.number().isNotNull()

    def is_whole_number(self) -> Column:
        return self.number() % 1 == 0

    def is_array_of(
        self, predicate: Callable[[Json], Column], at_least: int = 0
    ) -> Column:
        """Check for an array of `at_least` or more items that all satisfy `predicate`."""
        all_match = self._over_items(F.forall, predicate, "boolean")
        return all_match & self[at_least - 1].is_present() if at_least else all_match

    def is_object_of(self, predicate: Callable[[Column, Json], Column]) -> Column:
        """Check for a schemaless object whose key-value pairs all satisfy `predicate`."""
        if self.variant is None:
            return F.lit(False)
        entries = F.map_entries(self.members())
        return F.forall(
            entries, lambda entry: predicate(entry["key"], Json(entry["value"]))
        )

    def _cast(self, data_type: str) -> Column:
        if self.variant is None:
            return F.lit(None).cast(data_type)
        return F.try_variant_get(self.variant, self.path, data_type)

    def _kind(self) -> Column:
        return F.schema_of_variant(self._cast("variant"))

    def _usual_if(self, shape_matches: bool, fallback: Column) -> Column:
        return F.coalesce(self.usual, fallback) if shape_matches else fallback

    def _is_set(self, shape_matches: bool, data_type: str) -> Column:
        in_variant = self._cast(data_type).isNotNull()
        return self.usual.isNotNull() | in_variant if shape_matches else in_variant

    def _over_items(
        self, array_op: Callable, func: Callable[[Json], Column], data_type: str
    ) -> Column:
        if self.variant is None:
            result = F.lit(None).cast(data_type)
        else:
            result = array_op(
                self._cast("array<variant>"), lambda item: func(Json(item))
            )
        if isinstance(self.shape, list):
            typed = array_op(
                self.usual, lambda item: func(Json(usual=item, shape=self.shape[0]))
            )
            result = F.coalesce(typed, result)
        return result


# Takes a DataFrame and its JSON column name; returns the parsed DataFrame and a document accessor.
Parser = Callable[[DataFrame, str], tuple[DataFrame, Json]]


def parse_json(rows: DataFrame, source: str = "record_json") -> tuple[DataFrame, Json]:
    """Parse a string column. The document is absent unless the input is exactly one JSON value.

    Spark's parsers stop after the first value, so they would accept two concatenated messages. To
    detect this, the input's hash is appended as a sentinel, which the parser returns only if it
    consumed the whole input.
    """
    parsed_df = rows.selectExpr(
        "*",
        f"xxhash64({source}) AS _seal",
        f"{_parse_with_sentinel_sql(source)} AS _careful",
    )
    return evaluate_once(parsed_df, _variant=F.expr(_SENTINEL_CHECK_SQL)), Json(
        F.col("_variant"), "$[0]"
    )


@dataclass(frozen=True, eq=False)
class JsonReader:
    """Parses arbitrary input, with a fast path for JSON objects that match the schema `shape`.

    The schema must list every key that will be read and may omit the rest. Set `null_is_absent` if
    callers don't distinguish nulls from missing keys, so records with nulls stay on the fast path.
    """

    shape: Mapping[str, Shape]
    null_is_absent: bool = False

    def parse(
        self, rows: DataFrame, source: str = "record_json"
    ) -> tuple[DataFrame, Json]:
        """Parse a string column, with the same result as `parse_json`."""
        unclosed_sql = (
            f"string(substring(binary({source}), 1, octet_length({source}) - 1))"
        )
        with_sentinel_sql = f"""concat({unclosed_sql}, ',"_seal":', _seal, '}}')"""
        schema = _to_spark_type({**self.shape, "_seal": "bigint", "_misread": "string"})
        fields_sql = ", ".join(_text_fields(self.shape, "_quick"))
        lossless_checks = [
            f"endswith({source}, '}}') AND _quick._seal <=> _seal AND _quick._misread IS NULL",
            f"NOT concat_ws('{_SEPARATOR}', '', {fields_sql}, '') RLIKE r'{_COERCED_VALUE_PATTERN}'",
            *([] if self.null_is_absent else [f"NOT {source} RLIKE 'null'"]),
        ]
        parsed_df = rows.selectExpr(
            "*",
            f"xxhash64({source}) AS _seal",
            f"from_json({with_sentinel_sql}, '{schema}', {_STRICT_JSON_OPTIONS}) AS _quick",
            f"{' AND '.join(lossless_checks)} AS _faithful",
            f"if(_faithful, NULL, {_parse_with_sentinel_sql(source)}) AS _careful",
        )
        typed = F.expr("if(_faithful, _quick, NULL)")
        return (
            evaluate_once(
                parsed_df, _usual=typed, _variant=F.expr(_SENTINEL_CHECK_SQL)
            ),
            self._document,
        )

    @cached_property
    def _document(self) -> Json:
        return Json(F.col("_variant"), "$[0]", F.col("_usual"), self.shape)


def _parse_with_sentinel_sql(source: str) -> str:
    """Build SQL that parses `[document, sentinel]` as a variant."""
    return f"try_parse_json(concat('[', {source}, ',', _seal, ']'))"


def _to_spark_type(shape: Shape) -> str:
    if isinstance(shape, Mapping):
        fields = (
            f"`{key}`: {_to_spark_type(field_shape)}"
            for key, field_shape in shape.items()
        )
        return f"struct<{', '.join(fields)}>"
    return f"array<{_to_spark_type(shape[0])}>" if isinstance(shape, list) else shape


def _text_fields(shape: Shape, field_path: str) -> Iterator[str]:
    """Yield the SQL path of each string or string array field under `field_path`."""
    if isinstance(shape, Mapping):
        for key, field_shape in shape.items():
            yield from _text_fields(field_shape, f"{field_path}.`{key}`")
    elif isinstance(shape, list):
        yield from _text_fields(shape[0], field_path)
    elif shape == "string":
        yield field_path
