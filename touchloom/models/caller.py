"""Rate limiting and retries for model calls made inside a Spark task."""

import random
import threading
import time
from itertools import count
from typing import NamedTuple

from touchloom.models.interface import Service

# The heuristic that services use to estimate a request's token count for rate limiting.
_CHARS_PER_TOKEN = 4


class CallResult(NamedTuple):
    """The response body or the last error, plus the number of attempts made.

    If both ``response`` and ``error`` are None, the request should be retried.
    """

    response: str | None
    attempts: int
    error: str | None


class ModelClient:
    """A per-task model client that can be shared across the task's threads."""

    def __init__(self, model: Service):
        self._client = model.connect()
        self._request_type = model.request_type
        self._policy = model.policy
        self._next_turn = None
        self._lock = threading.Lock()

    def __call__(self, fields: dict) -> CallResult:
        """Send a request, retrying until it succeeds, fails permanently or runs out of attempts."""
        results = (self.try_once(fields, attempt) for attempt in count(1))
        return next(
            result for result in results if result.response is not None or result.error
        )

    def try_once(self, fields: dict, attempt: int) -> CallResult:
        """Make a single attempt. If a retry is needed, back off before returning."""
        self._wait_for_turn(self._spacing(fields))
        try:
            request = self._request_type(**fields, attempt=attempt)
            return CallResult(self._client(request) or "", attempt, None)
        except Exception as error:
            if attempt >= self._policy.max_attempts or not getattr(
                error, "retryable", True
            ):
                return CallResult(None, attempt, f"{type(error).__name__}: {error}")
            backoff = self._policy.backoff_seconds * 2 ** (attempt - 1)
            time.sleep(
                getattr(error, "retry_after", None) or backoff * random.uniform(0.5, 1)
            )
            return CallResult(None, attempt, None)

    def _spacing(self, fields: dict) -> float:
        """Return the seconds to reserve for a request under this task's share of the rate limits."""
        chars = sum(len(value) for value in fields.values() if isinstance(value, str))
        chars += fields.get("history_chars", 0)
        tokens = chars / _CHARS_PER_TOKEN + fields.get("max_tokens", 0)
        minutes = max(
            1 / self._policy.calls_per_minute, tokens / self._policy.tokens_per_minute
        )
        return 60 * minutes * (self._policy.tasks or 1)

    def _wait_for_turn(self, interval_seconds: float) -> None:
        if not interval_seconds:
            return
        with self._lock:
            now = time.monotonic()
            if self._next_turn is None:
                # Tasks start at the same time, so add jitter to stagger their calls.
                self._next_turn = now + random.uniform(0, interval_seconds)
            scheduled_at = max(now, self._next_turn)
            self._next_turn = scheduled_at + interval_seconds
        time.sleep(scheduled_at - now)
