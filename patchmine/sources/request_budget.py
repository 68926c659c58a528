"""Per-host rate limiting and backoff that honors server-requested retry delays."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from email.message import Message
from email.utils import mktime_tz, parsedate_tz
from typing import NamedTuple

# Initial and maximum exponential backoff in seconds, used when a throttled response specifies no retry delay.
_FIRST_PAUSE, _LONGEST_PAUSE = 1, 300


class HostThrottled(RuntimeError):
    """Raised when a host throttles requests beyond the job's maximum wait. Its commits are retried in the next run."""


class Clock(NamedTuple):
    """Injectable functions for reading the Unix time in seconds and for sleeping."""

    now: Callable[[], float] = time.time
    sleep: Callable[[float], None] = time.sleep


@dataclass
class HostRateLimiter:
    """Rate limiter for a single task's requests to a single host."""

    host: str
    interval: float
    patience: float
    clock: Clock
    ready_at: float = 0.0
    refused_since: float | None = None

    def take_turn(self) -> None:
        """Block until a request is allowed, and count it against the rate limit."""
        self.clock.sleep(max(self.ready_at - self.clock.now(), 0))
        self.ready_at = self.clock.now() + self.interval

    def pause(self, seconds: float) -> None:
        self.ready_at = max(
            self.ready_at, self.clock.now() + min(seconds, self.patience)
        )

    def served(self) -> None:
        self.refused_since = None

    def refused(self, retry_delay: float | None) -> None:
        """Back off all requests to the host. Raise ``HostThrottled`` if the total wait would exceed ``patience``."""
        if self.refused_since is None:
            self.refused_since = self.clock.now()
        elapsed = self.clock.now() - self.refused_since
        delay = max(retry_delay or min(elapsed, _LONGEST_PAUSE), _FIRST_PAUSE)
        if elapsed + delay > self.patience:
            raise HostThrottled(
                f"{self.host} takes no requests for more than {self.patience:g} seconds"
            )
        self.pause(delay)


def is_rate_limited(status: int, headers: Message) -> bool:
    """Return whether a response indicates rate limiting, in which case it says nothing about the requested resource."""
    return status == 429 or (
        status == 403
        and ("Retry-After" in headers or _parse_quota_reset(headers) is not None)
    )


def get_retry_delay(headers: Message, now: float) -> float | None:
    """Return the seconds to wait, from ``Retry-After`` (seconds or HTTP date) or an exhausted quota's reset time."""
    retry_after = headers.get("Retry-After", "").strip()
    if retry_after.isdecimal():
        return float(retry_after)
    retry_at = _parse_http_date(retry_after) or _parse_quota_reset(headers)
    # Compare against the server's ``Date`` header when available, so that clock skew does not affect the delay.
    return (
        None
        if retry_at is None
        else max(retry_at - (_parse_http_date(headers.get("Date", "")) or now), 0)
    )


def _parse_quota_reset(headers: Message) -> float | None:
    for prefix in ("X-RateLimit", "RateLimit"):
        reset = headers.get(f"{prefix}-Reset", "").strip()
        if headers.get(f"{prefix}-Remaining", "").strip() == "0" and reset.isdecimal():
            return float(reset)
    return None


def _parse_http_date(http_date: str) -> float | None:
    try:
        parts = parsedate_tz(http_date)
        return parts and mktime_tz(parts)
    except (ValueError, OverflowError):
        return None
