"""Sources of commit diffs and patch emails: live HTTP requests to the code hosts, or recorded responses."""

import codecs
import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, min_by, regexp_replace, struct, when

from patchmine.functions.urls import CODE_HOST_DOMAINS
from patchmine.sources.request_budget import (
    Clock,
    HostRateLimiter,
    get_retry_delay,
    is_rate_limited,
)

# Takes distinct commit URLs and returns one ``RESPONSE_SCHEMA`` row per URL. A failed request has a null body.
ResponseSource = Callable[[DataFrame], DataFrame]

RESPONSE_SCHEMA = "url string, diff_charset string, diff_body binary, patch_charset string, patch_body binary"

_RESPONSE_KINDS = ("diff", "patch")
_ARROW_RESPONSE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "diff_charset": pa.string(),
        "diff_body": pa.binary(),
        "patch_charset": pa.string(),
        "patch_body": pa.binary(),
    }
)
_TRANSIENT_STATUSES = (408, 500, 502, 503, 504)


@dataclass(frozen=True)
class RecordedResponses:
    """Looks up the earliest successful response to each request in a table of recorded HTTP responses."""

    recording: DataFrame

    def __call__(self, urls: DataFrame) -> DataFrame:
        successful_df = self.recording.filter(col("status") == 200).withColumn(
            "url", regexp_replace("request_url", r"\.(?:diff|patch)\z", "")
        )
        earliest_response_aggs = [
            min_by(
                struct(
                    col("charset").alias(f"{kind}_charset"),
                    col("body").alias(f"{kind}_body"),
                ),
                when(
                    col("request_url").endswith(f".{kind}"),
                    struct("fetched_at", "response_id"),
                ),
            ).alias(kind)
            for kind in _RESPONSE_KINDS
        ]
        responses_df = successful_df.groupBy("url").agg(*earliest_response_aggs)
        return urls.join(responses_df, "url", "left").select("url", "diff.*", "patch.*")


@dataclass
class _Request:
    url: str
    failures: int = 0
    charset: str | None = None
    body: bytes | None = None


@dataclass(frozen=True)
class LiveResponses:
    """Fetches from the code hosts, with at most ``max_concurrent`` requests in flight across the cluster.

    Each host has a cluster-wide rate limit of ``requests_per_second``, unless overridden in ``host_budgets``, which is
    split evenly across tasks. When a host throttles a request, the task backs off for the requested delay and fetches
    from other hosts meanwhile. Throttled requests do not count toward ``attempts``, so they never fail a commit. If
    throttling lasts for ``patience_seconds``, the job fails with ``HostThrottled`` and can be restarted later.

    The URLs are untrusted because anyone can submit a record, so requests and redirects are restricted to
    HTTP(S) URLs on ``allowed_hosts``. Use ``handlers`` to add a proxy or credentials.
    """

    allowed_hosts: Sequence[str] = CODE_HOST_DOMAINS
    max_concurrent: int = 8
    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 2.0
    handlers: Sequence[urllib.request.BaseHandler] = ()
    requests_per_second: float = 10.0
    host_budgets: Mapping[str, float] = field(default_factory=dict)
    patience_seconds: float = 7_200.0
    clock: Clock = Clock()

    def __post_init__(self) -> None:
        if (
            min(
                self.requests_per_second,
                self.max_concurrent,
                *self.host_budgets.values(),
            )
            <= 0
        ):
            raise ValueError("a budget must allow some requests")

    def __call__(self, urls: DataFrame) -> DataFrame:
        # Send a fresh copy to the executors, because an opener cached on the driver cannot be pickled.
        return urls.repartition(self.max_concurrent, "url").mapInArrow(
            replace(self)._fetch_batches, RESPONSE_SCHEMA
        )

    def request(self, url: str) -> tuple[str | None, bytes | None]:
        """Fetch one URL and return its charset and body, or ``(None, None)`` on permanent failure."""
        request = _Request(url)
        while not self._try(request):
            pass
        return request.charset, request.body

    def fetch(self, urls: Iterable[str]) -> Iterator[dict]:
        """Yield one ``RESPONSE_SCHEMA`` row per commit URL, always requesting from the host that is ready first."""
        queues = defaultdict(deque)
        partial_rows = defaultdict(dict)
        for url in urls:
            queues[self._pace(url).host].extend(
                (url, kind, _Request(f"{url}.{kind}")) for kind in _RESPONSE_KINDS
            )
        while pending_hosts := [host for host, queue in queues.items() if queue]:
            queue = queues[
                min(pending_hosts, key=lambda host: self._paces[host].ready_at)
            ]
            url, kind, request = queue[0]
            if self._try(request):
                queue.popleft()
                partial_rows[url] |= {
                    f"{kind}_charset": request.charset,
                    f"{kind}_body": request.body,
                }
                if kind == _RESPONSE_KINDS[-1]:
                    yield {"url": url, **partial_rows.pop(url)}

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in self.fetch(batch["url"].to_pylist())
        )
        return (
            pa.RecordBatch.from_pylist([row], _ARROW_RESPONSE_SCHEMA) for row in rows
        )

    def _try(self, request: _Request) -> bool:
        """Make one rate-limited attempt. Return ``True`` on success or permanent failure, ``False`` to retry."""
        limiter = self._pace(request.url)
        retry_delay = None
        limiter.take_turn()
        try:
            with self._opener.open(
                request.url, timeout=self.timeout_seconds
            ) as response:
                request.charset, request.body = (
                    response.headers.get_content_charset(),
                    response.read(),
                )
                retry_delay, retryable = (
                    get_retry_delay(response.headers, self.clock.now()),
                    False,
                )
        except urllib.error.HTTPError as error:
            retry_delay, retryable = (
                get_retry_delay(error.headers, self.clock.now()),
                error.code in _TRANSIENT_STATUSES,
            )
            if is_rate_limited(error.code, error.headers):
                limiter.refused(retry_delay)
                return False
        except (ValueError, http.client.InvalidURL):
            retryable = False
        except (OSError, http.client.HTTPException):
            retryable = True
        limiter.served()
        request.failures += retryable
        should_retry = retryable and request.failures < self.attempts
        limiter.pause(
            retry_delay
            or should_retry * self.backoff_seconds * 2 ** (request.failures - 1)
        )
        return not should_retry

    def _pace(self, url: str) -> HostRateLimiter:
        return self._paces.get(
            url.partition("://")[2].partition("/")[0], self._paces[""]
        )

    @cached_property
    def _paces(self) -> dict[str, HostRateLimiter]:
        """Rate limiters by allowed host. Other hosts are never contacted, so they share the one keyed by ``""``."""
        rate_limits = {
            host: self.host_budgets.get(host, self.requests_per_second)
            for host in self.allowed_hosts
        }
        intervals = {"": 0.0} | {
            host: self.max_concurrent / rate for host, rate in rate_limits.items()
        }
        return {
            host: HostRateLimiter(host, interval, self.patience_seconds, self.clock)
            for host, interval in intervals.items()
        }

    @cached_property
    def _opener(self) -> urllib.request.OpenerDirector:
        return urllib.request.build_opener(
            _HostGuardHandler(self.allowed_hosts), *self.handlers
        )


class _HostGuardHandler(urllib.request.BaseHandler):
    """Validates the scheme and host of every request before another handler can send it."""

    def __init__(self, allowed_hosts: Sequence[str]):
        self._allowed_hosts = allowed_hosts

    def default_open(self, request: urllib.request.Request) -> None:
        parsed_url = urllib.parse.urlsplit(request.full_url)
        if (
            parsed_url.scheme not in ("http", "https")
            or parsed_url.netloc not in self._allowed_hosts
        ):
            raise ValueError(f"{request.full_url} is not on an allowed host")


def decode_responses(responses_df: DataFrame) -> DataFrame:
    """Decode responses into ``url``, ``diff``, ``patch`` and ``error``, which names the part that failed, if any."""
    # Spark's built-in ``decode`` supports only a few charsets and fails the job on invalid bytes.
    decode_udf = arrow_udf(_decode_bodies, "string")
    decoded_df = responses_df.select(
        "url",
        *[
            decode_udf(f"{kind}_body", f"{kind}_charset").alias(kind)
            for kind in _RESPONSE_KINDS
        ],
    )
    diff_missing = col("diff").isNull()
    patch_missing = col("patch").isNull()
    error = (
        when(diff_missing & patch_missing, "both")
        .when(diff_missing, "diff")
        .when(patch_missing, "patch")
    )
    return decoded_df.withColumn("error", error)


def _decode_bodies(bodies: pa.Array, charsets: pa.Array) -> pa.Array:
    return pa.array(
        map(_transcode_to_utf8, bodies.to_pylist(), charsets.to_pylist()), pa.string()
    )


def _transcode_to_utf8(body: bytes | None, charset: str | None) -> bytes | None:
    if body is None:
        return None
    try:
        return body.decode(
            codecs.lookup("utf-8" if charset is None else charset).name
        ).encode()
    except (LookupError, ValueError):
        return None
