"""Per-task HTTP fetching. Shipped to executors, so it must not import other project modules."""

import email.utils
import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

FIRST_ERROR_STATUS = 400


class Response(NamedTuple):
    """An HTTP response. ``status_code`` is None if the request timed out or could not complete.

    ``retry_after`` is the delay, in seconds, that the server asks for before the next request.
    """

    status_code: int | None
    body: str | None = None
    retry_after: float = 0.0


class Page(NamedTuple):
    """The final result of fetching one URL, after any retries."""

    url: str
    attempts: int
    succeeded: bool
    status_code: int | None
    body: str | None


# Sends one request, given the request row, the 1-based attempt number and the timeout in seconds.
# Returns None if the request cannot be attempted at all.
Transport = Callable[[dict[str, Any], int, float], Response | None]


@dataclass(frozen=True)
class FetchLimits:
    """Retry settings and cluster-wide rate and concurrency limits for one API.

    A task sends no requests during a Retry-After delay. If the delay exceeds
    ``longest_pause_seconds``, the task reports its remaining pages as failed instead of waiting.
    """

    max_attempts: int = 3
    max_in_flight: int = 8
    timeout_seconds: float = 30.0
    backoff_seconds: float = 1.0
    requests_per_second: float = float("inf")
    longest_pause_seconds: float = 900.0


class FetchFailed(RuntimeError):
    """Raised in strict mode when a page cannot be fetched."""


def http_get(request: dict[str, Any], attempt: int, timeout: float) -> Response:
    """GET the row's ``url``, sending the row's ``headers`` map if it has one."""
    if not request["url"].startswith(("http://", "https://")):
        return Response(None)
    deadline = time.monotonic() + timeout
    try:
        http_request = urllib.request.Request(
            request["url"], headers=dict(request.get("headers") or {})
        )
        with urllib.request.urlopen(http_request, timeout=timeout) as response:
            content = bytearray()
            while chunk := response.read1(1 << 16):
                if time.monotonic() > deadline:
                    return Response(None)
                content += chunk
            charset = response.headers.get_content_charset("utf-8")
            return Response(response.status, content.decode(charset, errors="replace"))
    except urllib.error.HTTPError as error:
        return Response(
            error.code, None, _parse_retry_after(error.headers.get("Retry-After", ""))
        )
    except (OSError, ValueError, LookupError, http.client.HTTPException):
        return Response(None)


def replay(request: dict[str, Any], attempt: int, timeout: float) -> Response | None:
    """Replay this attempt's recorded status and body from the row's ``answers`` array, if any."""
    if attempt > len(request["answers"]):
        return None
    response = request["answers"][attempt - 1]
    return Response(response["status_code"], response["body"])


def fetch_sequentially(
    requests: Iterable[dict[str, Any]], transport: Transport, limits: FetchLimits
) -> Iterator[Page]:
    """Fetch URLs sequentially, throttled to one task's share of the rate limit."""
    limiter = _RateLimiter(limits.max_in_flight / limits.requests_per_second)
    return (
        _fetch_with_retries(request, transport, limits, limiter) for request in requests
    )


def _parse_retry_after(retry_after: str) -> float:
    """Parse a Retry-After header, given as seconds or an HTTP date, into a delay in seconds."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    date = email.utils.parsedate_tz(retry_after)
    return max(email.utils.mktime_tz(date) - time.time(), 0.0) if date else 0.0


class _RateLimiter:
    """Enforces a minimum interval between one task's requests."""

    def __init__(self, interval_seconds: float) -> None:
        self._seconds = interval_seconds
        self._next_turn = self._paused_until = time.monotonic()

    def pause(self, seconds: float) -> None:
        self._paused_until = time.monotonic() + seconds

    def pause_left(self) -> float:
        return self._paused_until - time.monotonic()

    def wait(self, at_least: float) -> None:
        time.sleep(max(self._next_turn - time.monotonic(), self.pause_left(), at_least))
        self._next_turn = time.monotonic() + self._seconds


def _fetch_with_retries(
    request: dict[str, Any],
    transport: Transport,
    limits: FetchLimits,
    limiter: _RateLimiter,
) -> Page:
    page = Page(request["url"], 0, False, None, None)
    for attempt in range(1, limits.max_attempts + 1):
        if limiter.pause_left() > limits.longest_pause_seconds:
            break
        limiter.wait(at_least=limits.backoff_seconds * (2 ** (attempt - 1) - 1))
        try:
            response = transport(request, attempt, limits.timeout_seconds)
        except OSError:
            response = Response(None)
        if response is None:
            break
        limiter.pause(response.retry_after)
        status = response.status_code
        if status is not None and status < FIRST_ERROR_STATUS:
            return Page(page.url, attempt, True, status, response.body)
        page = Page(page.url, attempt, False, status, None)
    return page
