"""HTTPS clients for hosted models that use the common chat completion and image JSON APIs."""

import json
import os
import pkgutil
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from touchloom.models.interface import (
    CallPolicy,
    ChatModel,
    ChatRequest,
    Fetcher,
    FetchRequest,
    ImageModel,
    ImageRequest,
    ModelError,
)

# Retryable client errors: Request Timeout and Too Many Requests.
_TRANSIENT_STATUSES = (408, 429)

# Histories longer than this are streamed using chunked transfer encoding.
_BUFFERED_CHARS = 4_000_000


class NotConfiguredError(LookupError):
    """Raised when the Spark session has no endpoint configured for a model."""


@dataclass(frozen=True)
class Endpoint:
    """Connection settings for a hosted model.

    The API key is read on the executor from the environment variable named by
    ``key_variable``, so it never appears in a serialized task, query plan or log.
    """

    url: str
    model: str
    key_variable: str | None = None
    key_header: str = "Authorization"
    timeout_seconds: float = 120.0
    open_url: Callable = urllib.request.urlopen

    def connect(self) -> Callable[[bytes | Iterable[bytes]], str]:
        """Return a function that posts JSON. A missing API key fails the job, not each call."""
        auth_headers = {}
        if self.key_variable:
            api_key = os.environ[self.key_variable]
            is_bearer = self.key_header.lower() == "authorization"
            auth_headers[self.key_header] = (
                f"Bearer {api_key}" if is_bearer else api_key
            )

        def post(body: bytes | Iterable[bytes]) -> str:
            request = urllib.request.Request(self.url, body)
            request.add_header("Content-Type", "application/json")
            for name, value in auth_headers.items():
                request.add_unredirected_header(name, value)
            try:
                with self.open_url(request, timeout=self.timeout_seconds) as response:
                    return response.read().decode()
            except urllib.error.HTTPError as error:
                raise _as_model_error(error) from None

        return post


def _as_model_error(error: urllib.error.HTTPError) -> ModelError:
    retry_after = error.headers.get("Retry-After", "")
    return ModelError(
        f"HTTP {error.code} {error.reason}",
        retryable=error.code in _TRANSIENT_STATUSES or error.code >= 500,
        retry_after=float(retry_after) if retry_after.isdecimal() else None,
    )


def create_chat_model(
    endpoint: Endpoint, policy: CallPolicy, split_above: int | None = None
) -> ChatModel:
    """Create a hosted chat model. Customer text is sent as user content, never as instructions."""

    def iter_body(request: ChatRequest) -> Iterator[bytes]:
        system = {"role": "system", "content": request.instruction}
        user = {"role": "user"}
        fields = {"model": endpoint.model, "max_tokens": request.max_tokens}
        template = json.dumps(fields | {"messages": [system, user | {"content": ""}]})
        prefix, _, suffix = template.rpartition('""')
        yield f'{prefix}"'.encode()
        yield from (json.dumps(chunk)[1:-1].encode() for chunk in request.pieces)
        yield f'"{suffix}'.encode()

    def connect() -> Callable[[ChatRequest], str]:
        post = endpoint.connect()
        return lambda req: post(
            iter_body(req)
            if req.history_chars > _BUFFERED_CHARS
            else b"".join(iter_body(req))
        )

    return ChatModel(endpoint.model, connect, split_above=split_above, policy=policy)


def create_image_model(endpoint: Endpoint, policy: CallPolicy) -> ImageModel:
    """Create a hosted image model that requests one image URL per call."""

    def connect() -> Callable[[ImageRequest], str]:
        post = endpoint.connect()
        base_fields = {"model": endpoint.model, "n": 1, "response_format": "url"}
        return lambda request: post(
            json.dumps(
                base_fields | {"prompt": request.prompt, "size": request.size}
            ).encode()
        )

    return ImageModel(endpoint.model, connect, policy=policy)


def create_https_fetcher(
    policy: CallPolicy = CallPolicy(threads=4),
    open_url: Callable = urllib.request.urlopen,
) -> Fetcher:
    """Create an image fetcher. URLs come from input data, so only HTTPS is allowed."""

    def fetch(request: FetchRequest) -> bytes:
        if not request.address.startswith("https://"):
            raise ModelError("Not an HTTPS address", retryable=False)
        try:
            with open_url(
                request.address, timeout=Endpoint.timeout_seconds
            ) as response:
                return response.read()
        except urllib.error.HTTPError as error:
            raise _as_model_error(error) from None

    return Fetcher("https", lambda: fetch, policy)


def configured_chat(spark: SparkSession) -> ChatModel:
    """The chat model that the ``spark.touchloom.chat.*`` settings describe."""
    limit = spark.conf.get("spark.touchloom.chat.splitAbove", None)
    return create_chat_model(
        *_load_endpoint_config(spark, "chat"), split_above=int(limit) if limit else None
    )


def configured_image(spark: SparkSession) -> ImageModel:
    """The image model that the ``spark.touchloom.image.*`` settings describe."""
    return create_image_model(*_load_endpoint_config(spark, "image"))


def _load_endpoint_config(
    spark: SparkSession, kind: str
) -> tuple[Endpoint, CallPolicy]:
    prefix = f"spark.touchloom.{kind}"

    def get_conf(name: str, default: str | None = None) -> str | None:
        return spark.conf.get(f"{prefix}.{name}", default)

    if not get_conf("url"):
        raise NotConfiguredError(f"{prefix}.url is not set")
    endpoint = Endpoint(
        url=get_conf("url"),
        model=spark.conf.get(f"{prefix}.model"),
        key_variable=get_conf("keyVariable"),
        key_header=get_conf("keyHeader", "Authorization"),
        open_url=pkgutil.resolve_name(get_conf("transport", "urllib.request:urlopen")),
    )
    policy = CallPolicy(
        max_attempts=int(get_conf("maxAttempts", "3")),
        tasks=int(get_conf("tasks", "8")),
        threads=int(get_conf("threads", "4")),
        calls_per_minute=float(get_conf("callsPerMinute", "600")),
        tokens_per_minute=float(get_conf("tokensPerMinute", "inf")),
    )
    return endpoint, policy
