"""All responses here are made up for the tests, and no request leaves the process."""

import email
import io
import urllib.request
import urllib.response
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import PySparkException

from patchmine.plans.fetch import fetch_commits, make_fetching_text_provider
from patchmine.schemas import COMMIT_TEXT, INPUT_SCHEMAS
from patchmine.sources.request_budget import Clock, HostThrottled, get_retry_delay
from patchmine.sources.responses import (
    LiveResponses,
    RecordedResponses,
    decode_responses,
)
from patchmine.sources.store import save_table
from tests.helpers import create_df, get_plan_metrics, rows, settings
from tests.samples import START_TIME


def urls(spark, *names):
    return create_df(spark, "url string", [(name,) for name in names])


def recording(spark, *tries):
    responses = [
        (index, url, status, charset, body, START_TIME + timedelta(minutes=minute))
        for index, (url, status, charset, body, minute) in enumerate(tries)
    ]
    return RecordedResponses(
        create_df(spark, INPUT_SCHEMAS["http_responses"], responses)
    )


def test_the_earliest_success_is_decoded_by_its_charset(spark, store):
    source = recording(
        spark,
        ("a.diff", 429, "utf-8", b"slow down", 0),
        ("a.diff", 200, "utf-8", b"later", 2),
        ("a.diff", 200, None, "é".encode(), 1),
        ("a.diff", 200, "utf-8", b"same time, larger id", 1),
        ("a.patch", 200, "Windows-1252", b"\x80", 0),
        ("b.diff", 200, "UTF-8", b"\xe9", 0),
        ("b.patch", 200, "ISO-8859-1", b"\xe9", 0),
        ("c.diff", 200, "utf-8", None, 0),
        ("c.diff", 200, "utf-8", b"too late", 1),
        ("c.patch", 200, "no-such-charset", b"", 0),
        ("a.patch.diff", 200, "utf-8", b"\xef\xbb\xbf\r\n", 0),
        ("a.patch.patch", 200, "hex", b"41", 0),
    )
    links = urls(spark, "a", "a", "b", "c", "a.patch", "unrecorded", "known")
    assert rows(fetch_commits(store, links, source, known=urls(spark, "known"))) == [
        ("a", "é", "€", None),
        ("a.patch", "﻿\r\n", None, "patch"),
        ("b", None, "é", "diff"),
        ("c", None, None, "both"),
        ("unrecorded", None, None, "both"),
    ]


def test_a_restart_asks_only_for_what_is_not_written_yet(spark, store):
    names = [f"u{index}" for index in range(12)]
    asked = []
    answer = recording(
        spark, ("u0.diff", 200, None, b"d", 0), ("u0.patch", 200, None, b"p", 0)
    )

    def source(batch):
        asked.append(rows(batch))
        if len(asked) == 2:
            raise ConnectionError("stopped in the second wave")
        return answer(batch)

    with pytest.raises(ConnectionError):
        fetch_commits(store, urls(spark, *names), source, waves=2)
    assert rows(fetch_commits(store, urls(spark, *names), source), "url") == rows(
        urls(spark, *names)
    )
    assert asked[0] and asked[2] == asked[1]

    fetch_commits(store, urls(spark, *names), source)
    assert len(asked) == 3
    assert (
        fetch_commits(store, urls(spark, *names), source, retry_failed=True).count()
        == 12
    )
    assert len(asked[3]) == 11


def make_mock_https_handler(answer):
    """A handler that answers HTTPS requests in place of the network, with a status, headers and a body."""

    class ScriptedHost(urllib.request.BaseHandler):
        handler_order = 1

        def https_open(self, request):
            status, header_lines, body = answer(request.full_url)
            response = urllib.response.addinfourl(
                io.BytesIO(body),
                email.message_from_string(header_lines),
                request.full_url,
                status,
            )
            response.msg = "scripted"
            return response

    return ScriptedHost()


def make_fake_clock() -> Clock:
    """Time that passes only by sleeping, and then at once."""
    slept = []
    return Clock(partial(sum, slept), slept.append)


def test_live_requests_stay_on_allowed_hosts_and_retry_only_what_may_pass():
    calls = []

    def answer(url):
        calls.append(url)
        if url.endswith("slow"):
            raise TimeoutError
        return int(url[-3:]), "Location: https://intranet.example/200", b""

    live = LiveResponses(
        ["code.example"],
        attempts=3,
        handlers=[make_mock_https_handler(answer)],
        clock=make_fake_clock(),
    )
    expected_calls = {
        "https://code.example/404": 1,
        "https://code.example/503": 3,
        "https://code.example/slow": 3,
        "https://code.example/302": 1,
        "https://intranet.example/200": 0,
        "https://code.example.test/404": 0,
        "file://code.example/404": 0,
        "https://[code.example/404": 0,
    }
    assert {live.request(url) for url in expected_calls} == {(None, None)}
    assert {url: calls.count(url) for url in expected_calls} == expected_calls


def test_live_requests_run_in_a_limited_number_of_tasks(spark):
    def answer(url):
        return (
            404 if url.endswith("0.patch") else 200,
            "Content-Type: text/plain; charset=ISO-8859-1",
            b"\xe9",
        )

    live = LiveResponses(
        ["code.example"], max_concurrent=2, handlers=[make_mock_https_handler(answer)]
    )
    responses = live(
        urls(spark, *[f"https://code.example/{index}" for index in range(5)])
    )
    assert responses.rdd.getNumPartitions() == 2
    assert rows(decode_responses(responses), "diff", "error") == [("é", None)] * 4 + [
        ("é", "patch")
    ]


def test_texts_are_fetched_on_demand_and_only_once(spark, store):
    asked = []
    answer = recording(
        spark, ("a.diff", 200, None, b"A", 0), ("b.diff", 200, None, b"B", 0)
    )
    texts = make_fetching_text_provider(
        store, lambda batch: asked.extend(rows(batch)) or answer(batch)
    )
    assert rows(texts(urls(spark, "a", "c")), "url", "diff") == [
        ("a", "A"),
        ("c", None),
    ]
    assert rows(texts(urls(spark, "a", "b")), "url", "diff") == [("a", "A"), ("b", "B")]
    assert asked == [("a",), ("c",), ("b",)]


@pytest.mark.parametrize(
    ("header_lines", "seconds"),
    [
        ("Retry-After: 120", 120),
        ("Retry-After: Thu, 01 Jan 1970 00:20:00 GMT", 200),
        (
            "Retry-After: Fri, 01 Mar 2024 10:00:30 GMT\nDate: Fri, 01 Mar 2024 10:00:00 GMT",
            30,
        ),
        ("X-RateLimit-Remaining: 0\nX-RateLimit-Reset: 1060", 60),
        ("X-RateLimit-Remaining: 5\nX-RateLimit-Reset: 1060", None),
        ("Retry-After: soon", None),
        ("", None),
    ],
)
def test_the_pause_that_a_host_asks_for(header_lines, seconds):
    assert get_retry_delay(email.message_from_string(header_lines), now=1000) == seconds


def test_each_host_gets_its_budget_and_a_throttled_one_holds_up_no_other():
    clock = make_fake_clock()
    sent = {"busy": [], "calm": []}

    def answer(url):
        sent[url[8:12]].append(clock.now())
        return (
            (429, "Retry-After: 600", b"")
            if "busy" in url and clock.now() < 1500
            else (200, "", url.encode())
        )

    hosts = ["busy.example", "calm.example"]
    handlers = [make_mock_https_handler(answer)]
    live = LiveResponses(
        hosts,
        4,
        handlers=handlers,
        requests_per_second=2,
        host_budgets={hosts[0]: 1},
        clock=clock,
    )
    fetched = list(
        live.fetch(f"https://{host}/{number}" for host in hosts for number in range(2))
    )
    assert sent == {
        "busy": [0, 600, 1200, 1800, 1804, 1808, 1812],
        "calm": [0, 2, 4, 6],
    }
    assert [row["url"][8:12] for row in fetched] == ["calm", "calm", "busy", "busy"]
    assert all(
        row[f"{kind}_body"] == f"{row['url']}.{kind}".encode()
        for row in fetched
        for kind in ("diff", "patch")
    )


def test_a_throttled_host_loses_no_commit_even_if_it_outlasts_the_job(spark, store):
    def throttled_for_an_hour(patience_seconds: float) -> LiveResponses:
        clock = make_fake_clock()
        handler = make_mock_https_handler(
            lambda url: (429, "", b"") if clock.now() < 3600 else (200, "", b"text")
        )
        return LiveResponses(
            ["code.example"],
            2,
            handlers=[handler],
            patience_seconds=patience_seconds,
            clock=clock,
        )

    commits = urls(spark, *[f"https://code.example/{index}" for index in range(6)])
    with pytest.raises(PySparkException, match=HostThrottled.__name__):
        fetch_commits(store, commits, throttled_for_an_hour(patience_seconds=60))
    fetched = fetch_commits(
        store, commits, throttled_for_an_hour(patience_seconds=7200)
    )
    assert rows(fetched, "diff", "patch", "error") == [("text", "text", None)] * 6


def test_a_few_commits_are_found_without_reading_the_rest_of_the_cache(spark, store):
    columns = (
        "md5(string(id)) AS url",
        "string(id) AS diff",
        "'' AS patch",
        "string(NULL) AS error",
    )
    cached = spark.range(0, 8_000, numPartitions=8).selectExpr(*columns)
    save_table(store, COMMIT_TEXT, cached)
    (url,) = cached.filter("diff = '4321'").select("url").first()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        texts = make_fetching_text_provider(
            store, recording(spark, ("new.diff", 200, None, b"d", 0))
        )
        found = texts(urls(spark, url, "new")).select("url", "diff")
        assert dict(found.collect()) == {url: "4321", "new": "d"}
        assert sum(get_plan_metrics(found, "Scan parquet", "numOutputRows")) <= 1_001
    assert store.snapshot().report["fetched"] == 1
