from collections import Counter, defaultdict

from obsmill.monitoring.fields import profile_json_fields
from obsmill.plans import inspection
from tests.support.builders import make_log_record
from tests.support.plain_json import as_text, get_path, is_object, parse
from tests.support.tables import assert_rows, make_df

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def walk_json_fields(container, path=""):
    children = (
        container.items()
        if is_object(container)
        else (("*", item) for item in container)
    )
    for key, value in children:
        if path or key != "_meta":
            yield f"{path}/{key}", JSON_TYPES.get(type(value), "number")
            if isinstance(value, dict | list):
                yield from walk_json_fields(value, f"{path}/{key}")


def expected_field_profile(log):
    occurrences = defaultdict(list)
    for row in log:
        if is_object(notification := parse(row["record_json"])):
            topic = as_text(get_path(notification, "_meta", "topic"))
            for field, count in Counter(walk_json_fields(notification)).items():
                occurrences[topic, *field].append((row["logged_at"], count))
    return [
        dict(zip(("topic", "path", "json_type"), key))
        | {"occurrences": sum(count for _, count in group), "records": len(group)}
        | {"first_seen": min(group)[0], "last_seen": max(group)[0]}
        for key, group in occurrences.items()
    ]


def test_profiles_notification_log_fields(spark, data):
    profile_df = inspection.notification_field_census(spark, data.path)
    assert_rows(profile_df, expected_field_profile(data["notification_log"]))


def test_profiles_deep_nesting_and_path_like_keys(spark):
    texts = [
        '{"a/b": 1, "a": {"b": 2.5, "*": [], "_meta": null}, "": {"": true}}',
        '{"a": [1, "[{", [null, {}]], "a": [[1e999]], "\\u00e9\\"": "x", "_meta": {"topic": 7}}',
        '{"deep":' + "[" * 200 + "]" * 200 + "}",
        "{}",
    ]
    log = [make_log_record(*args) for args in enumerate(texts)]
    assert_rows(
        profile_json_fields(make_df(spark, "notification_log", log)),
        expected_field_profile(log),
    )
