"""Tests for HTTP mirror downloads, using a fake session to avoid network requests."""

import io
from itertools import count
from types import SimpleNamespace

import pytest
import requests

from obsmill.operators.content import fetch_and_verify
from obsmill.plans.stages import fetch_and_verify_content
from obsmill.sources import http_mirrors
from obsmill.sources.http_mirrors import HttpMirrors
from tests.support.builders import make_log_record, make_notification
from tests.support.replayed_mirrors import fetch_from_replayed_mirrors
from tests.support.tables import assert_rows, make_df, collect_rows


def make_fake_session_factory(request_log_path):
    """Return a session class that logs each request to a file and responds based on URL suffix."""

    class Session(requests.Session):
        def send(self, request, timeout, **_):
            assert timeout == 10
            with open(request_log_path, "a") as file:
                file.write(request.url + "\n")
            if request.url.endswith("timeout"):
                raise requests.Timeout(request.url)
            response = requests.Response()
            response.status_code = 500 if request.url.endswith("error") else 200
            response.raw = io.BytesIO(b"report")
            return response

    return Session


@pytest.fixture
def tiny_arrow_batches(spark):
    """Reduce the Arrow batch size so that a record's links span multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_each_link_is_tried_once_until_one_succeeds(
    spark, tmp_path, tiny_arrow_batches
):
    failover_suffixes = ["timeout", "error", "good", "spare", "spare-too", "last"]
    suffix_groups = [failover_suffixes, ["good", "spare"], ["error"], []]
    links = [
        [f"https://m.example/{n}/{suffix}" for suffix in group]
        for n, group in enumerate(suffix_groups)
    ]
    notifications = [
        make_notification("id", b"report", urls, encoding=None) for urls in links
    ]
    notifications.append(
        make_notification("inline", b"report", ["https://m.example/unneeded"])
    )
    log_df = make_df(
        spark,
        "pending_log",
        [make_log_record(*args) for args in enumerate(notifications)],
    )
    request_log_path = tmp_path / "requests.txt"

    verified_df = fetch_and_verify(
        log_df,
        HttpMirrors(
            tasks=2, open_session=make_fake_session_factory(str(request_log_path))
        ),
    )

    outcomes_df = verified_df.orderBy("koffset").select(
        "outcome", "source_url", "failed_tries"
    )
    assert list(map(tuple, outcomes_df.collect())) == [
        ("ok", links[0][2], 2),
        ("ok", links[1][0], 0),
        ("no_mirror", None, 1),
        ("no_mirror", None, 0),
        ("ok", None, None),
    ]
    assert sorted(request_log_path.read_text().split()) == sorted(
        links[0][:3] + links[1][:1] + links[2]
    )


def test_request_each_returns_result_for_every_link(spark, tmp_path):
    expected = {
        "https://a.example/good": (True, 200, b"report"),
        "https://b.example/good": (True, 200, b"report"),
        "https://c.example/error": (False, 500, None),
        "no-scheme/good": (False, None, None),
        None: (False, None, None),
    }
    links_df = spark.createDataFrame([(url,) for url in expected], "url string")
    mirrors = HttpMirrors(
        tasks=1, open_session=make_fake_session_factory(str(tmp_path / "requests.txt"))
    )
    responses = mirrors.request_each(links_df).collect()
    assert {
        row.url: (row.ok, row.http_status, row.body) for row in responses
    } == expected


def test_slow_response_body_times_out(tmp_path, monkeypatch):
    monkeypatch.setattr(
        http_mirrors, "time", SimpleNamespace(monotonic=count(step=11).__next__)
    )
    session = make_fake_session_factory(tmp_path / "requests.txt")()
    response = http_mirrors._fetch_url(session, "https://a.example/good")
    assert (response["ok"], response["body"]) == (False, None)


def test_replayed_downloads_match_recorded_outcomes(spark, sample):
    recorded = collect_rows(fetch_and_verify_content(spark, sample.path))
    assert any(row["source_url"] for row in recorded)
    assert_rows(fetch_from_replayed_mirrors(spark, sample.path), recorded)
