"""Tests for HTTP fetching. All URLs and responses are fake; no network requests are made."""

import io
import time
import urllib.error
from email.message import Message
from email.utils import formatdate
from itertools import pairwise
from unittest import mock

import pytest

from lakeferry.sources import http
from lakeferry.sources.fetching import fetch_payloads
from tests.building import table
from tests.comparing import assert_rows_equal

NO_BACKOFF_LIMITS = http.FetchLimits(backoff_seconds=0, max_in_flight=2)


class FakeResponse(io.BytesIO):
    status = 200
    headers = Message()


def urls(spark, *url_values):
    return table(spark, "url string", zip(url_values))


def test_each_url_is_retried_independently(spark):
    def fake_get(request, attempt, timeout):
        if request["url"] == "unreachable":
            raise TimeoutError
        should_fail = request["url"] == "gone" or (
            request["url"] == "flaky" and attempt < 3
        )
        return http.Response(503 if should_fail else 200, f"try {attempt}")

    requests_df = urls(spark, "fine", "fine", "flaky", "gone", "unreachable")
    expected = [
        ("fine", 1, True, 200, "try 1"),
        ("flaky", 3, True, 200, "try 3"),
        ("gone", 3, False, 503, None),
        ("unreachable", 3, False, None, None),
    ]
    assert_rows_equal(
        fetch_payloads(requests_df, fake_get, NO_BACKOFF_LIMITS), expected
    )
    with pytest.raises(http.FetchFailed, match="2 urls.*gone"):
        fetch_payloads(requests_df, fake_get, NO_BACKOFF_LIMITS, strict=True)


def test_requests_are_rate_limited_and_sent_once(spark):
    def fake_get(request, attempt, timeout):
        return http.Response(200, str(time.monotonic()))

    limits = http.FetchLimits(max_in_flight=1, requests_per_second=10)
    pages_df = fetch_payloads(urls(spark, *"abcd"), fake_get, limits)
    request_times = sorted(float(page.body) for page in pages_df.collect())
    assert all(later - earlier >= 0.09 for earlier, later in pairwise(request_times))
    assert sorted(float(page.body) for page in pages_df.collect()) == request_times


@pytest.mark.parametrize(
    ("outcome", "seconds", "expected"),
    [
        (FakeResponse("é".encode()), 5, (200, "é")),
        (FakeResponse(b"too slow"), -1, (None, None)),
        (urllib.error.HTTPError("", 429, "", Message(), None), 5, (429, None)),
        (urllib.error.URLError("no route"), 5, (None, None)),
    ],
)
def test_http_get_maps_results_and_errors_to_responses(outcome, seconds, expected):
    with mock.patch("urllib.request.urlopen", side_effect=[outcome]):
        response = http.http_get({"url": "https://feed.example/1"}, 1, seconds)
    assert response == http.Response(*expected)


@pytest.mark.parametrize(
    ("header", "seconds"), [("60", 60), ("in a minute", 60), ("soon", 0)]
)
def test_retry_after_is_parsed_as_seconds_or_date(header, seconds):
    headers = Message()
    headers["Retry-After"] = header.replace("in a minute", formatdate(time.time() + 60))
    rate_limit_error = urllib.error.HTTPError("", 429, "", headers, None)
    with mock.patch("urllib.request.urlopen", side_effect=rate_limit_error):
        response = http.http_get({"url": "https://feed.example/1"}, 1, 5)
    assert response.retry_after == pytest.approx(seconds, abs=5)


def test_no_request_is_sent_until_retry_after_elapses():
    responses = iter(
        [(429, None, 0.2), (429, None, 0.2), (200, "b"), (429, None, 3_600)]
    )
    request_times = []

    def fake_get(request, attempt, timeout):
        request_times.append(time.monotonic())
        return http.Response(*next(responses))

    limits = http.FetchLimits(max_attempts=2, backoff_seconds=0)
    pages = http.fetch_sequentially([{"url": url} for url in "abcd"], fake_get, limits)
    expected = [("a", 2, False), ("b", 1, True), ("c", 1, False), ("d", 0, False)]
    assert [page[:3] for page in pages] == expected
    assert all(
        later - earlier >= 0.19 for earlier, later in pairwise(request_times[:3])
    )


def test_http_get_rejects_file_urls():
    assert http.http_get({"url": f"file://{__file__}"}, 1, 5) == http.Response(None)
