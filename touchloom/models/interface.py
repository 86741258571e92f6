"""Interfaces for plugging in a custom chat or image model.

A client is a callable that takes a request and returns the JSON response body, or raises. A
model's ``connect`` builds one client per Spark task, so clients themselves need not be picklable.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import ClassVar, NamedTuple


@dataclass
class ChatRequest:
    """One summarization attempt. Expects ``{"choices": [{"message": {"content": ...}}]}``.

    ``pieces`` holds the history as ordered chunks. For long histories it is a lazy, single-use
    iterator, so a client can stream a history that would not fit in memory.
    """

    instruction: str
    pieces: Iterable[str]
    history_chars: int
    max_tokens: int
    customer_id: str | None
    attempt: int

    @property
    def history(self) -> str:
        """The full history as a single string."""
        self.pieces = ["".join(self.pieces)]
        return self.pieces[0]


class ImageRequest(NamedTuple):
    """One image generation attempt. Expects ``{"data": [{"url": ...}]}``."""

    prompt: str
    size: str
    attempt: int


class FetchRequest(NamedTuple):
    """One image download attempt. Expects the image bytes."""

    address: str
    attempt: int


class ModelError(Exception):
    """A call failure that specifies whether to retry and how many seconds to wait.

    Any other exception raised by a client is treated as retryable.
    """

    def __init__(
        self, message: str, retryable: bool = True, retry_after: float | None = None
    ):
        super().__init__(message)
        self.retryable = retryable
        self.retry_after = retry_after


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, rate limit and retry settings for a service.

    Each Spark task makes about ``calls_per_task`` calls, ``threads`` at a time, which bounds the
    work lost if a task fails. ``tasks`` caps the number of concurrent tasks by running them in
    sequential waves; if None, the cluster runs as many as it can.
    ``calls_per_minute`` and ``tokens_per_minute`` apply across all tasks and include retries.
    The retry backoff starts at ``backoff_seconds`` and doubles with each attempt.
    """

    max_attempts: int = 3
    backoff_seconds: float = 1.0
    tasks: int | None = None
    threads: int = 1
    calls_per_task: int = 1000
    calls_per_minute: float = math.inf
    tokens_per_minute: float = math.inf

    def __post_init__(self):
        if min(self.max_attempts, self.threads, self.calls_per_task) < 1:
            raise ValueError(
                "max_attempts, threads and calls_per_task must be at least 1"
            )
        limit = min(self.calls_per_minute, self.tokens_per_minute)
        if limit <= 0 or (limit < math.inf and not self.tasks):
            raise ValueError(
                "A rate limit must be positive and needs a fixed number of tasks"
            )


@dataclass(frozen=True)
class ChatModel:
    """A summarization model. By default, each history is sent in one call regardless of length.

    For models with a limited context window, set ``split_above`` to the maximum characters per
    call. Longer histories are split into chunks and summarized hierarchically. Cached responses are
    only reused for a model with the same ``name``.
    """

    name: str
    connect: Callable[[], Callable[[ChatRequest], str]]
    max_tokens: int = 100
    split_above: int | None = None
    policy: CallPolicy = CallPolicy()
    request_type: ClassVar[type] = ChatRequest


@dataclass(frozen=True)
class ImageModel:
    """A model that generates an image from a summary."""

    name: str
    connect: Callable[[], Callable[[ImageRequest], str]]
    size: str = "1024x1024"
    policy: CallPolicy = CallPolicy()
    request_type: ClassVar[type] = ImageRequest


@dataclass(frozen=True)
class Fetcher:
    """An image downloader with the same rate limiting and retry handling as a model."""

    name: str
    connect: Callable[[], Callable[[FetchRequest], bytes]]
    policy: CallPolicy = CallPolicy()
    request_type: ClassVar[type] = FetchRequest


Service = ChatModel | ImageModel | Fetcher
