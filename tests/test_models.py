"""Tests for retries, rate limiting and hosted model clients. No network access is required."""

import io
import json
import urllib.error
import urllib.request
import uuid

import pytest

from tests.support import to_multiset, run_sql, settings, touchpoints
from touchloom.models import CallPolicy, ChatModel, ModelError, caller, hosted
from touchloom.models.caller import ModelClient
from touchloom.queries import enrichment, enrichment_sql
from touchloom.session import WORK_FOLDER_CONF

REQUEST = {
    "instruction": "Sum up.",
    "pieces": ["La", "te"],
    "history_chars": 4,
    "max_tokens": 100,
    "customer_id": "c1",
}


class FakeTime:
    def __init__(self):
        self.now = 0.0
        self.sleeps = []

    def monotonic(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.sleeps.append(seconds)
        self.now += seconds


@pytest.fixture
def time(monkeypatch):
    monkeypatch.setattr(caller, "time", FakeTime())
    return caller.time


def make_scripted_caller(outcomes: list, **policy_kwargs) -> ModelClient:
    """Build a ModelClient backed by a stub that returns or raises one outcome per attempt."""

    def stub_client(request):
        outcome = outcomes[request.attempt - 1]
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    return ModelClient(
        ChatModel("scripted", lambda: stub_client, policy=CallPolicy(**policy_kwargs))
    )


def test_retries_errors_with_exponential_backoff(time):
    reply = make_scripted_caller([OSError(), OSError(), "{}"], backoff_seconds=8)(
        REQUEST
    )
    assert reply == ("{}", 3, None)
    assert 4 <= time.sleeps[0] <= 8 <= time.sleeps[1] <= 16


def test_stops_after_max_attempts(time):
    assert make_scripted_caller([OSError("down")] * 9)(REQUEST) == (
        None,
        3,
        "OSError: down",
    )
    assert len(time.sleeps) == 2


def test_respects_retry_after_and_retryable_flag(time):
    outcomes = [
        ModelError("busy", retry_after=42),
        ModelError("refused", retryable=False),
        "{}",
    ]
    assert make_scripted_caller(outcomes)(REQUEST) == (None, 2, "ModelError: refused")
    assert time.sleeps == [42]


def test_rate_limit_is_divided_across_tasks(time):
    client = make_scripted_caller(["{}"], tasks=4, calls_per_minute=120)
    for _ in range(31):
        client(REQUEST)
    assert 60 <= time.now <= 62


def test_token_rate_limit_throttles_long_histories(time):
    client = make_scripted_caller(
        ["{}"], tasks=2, calls_per_minute=6000, tokens_per_minute=20_000
    )
    for _ in range(11):
        client(REQUEST | {"pieces": ["four"] * 900, "history_chars": 3600})
    assert 60 <= time.now <= 67


def test_rate_limit_requires_task_count():
    with pytest.raises(ValueError, match="number of tasks"):
        CallPolicy(calls_per_minute=60)


def test_hosted_chat_sends_history_as_user_content(monkeypatch):
    # Dummy API key for testing.
    monkeypatch.setenv("CHAT_KEY", "not-a-real-key")
    sent_requests = []

    def open_url(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(b"{}")

    endpoint = hosted.Endpoint(
        "https://chat.invalid", "small", "CHAT_KEY", open_url=open_url
    )
    assert ModelClient(hosted.create_chat_model(endpoint, CallPolicy()))(REQUEST) == (
        "{}",
        1,
        None,
    )
    assert sent_requests[0].get_header("Authorization") == "Bearer not-a-real-key"
    assert "not-a-real-key" not in repr(endpoint)
    # The chat messages are synthetic test data.
    assert json.loads(sent_requests[0].data) == {
        "model": "small",
        "messages": [
            {"role": "system", "content": "Sum up."},
            {"role": "user", "content": "Late"},
        ],
        "max_tokens": 100,
    }


def test_hosted_image_requests_one_image_of_given_size():
    def echo(request, timeout):
        return io.BytesIO(request.data)

    endpoint = hosted.Endpoint("https://image.invalid", "painter", open_url=echo)
    model = hosted.create_image_model(endpoint, CallPolicy())
    body = json.loads(
        ModelClient(model)({"prompt": "A kettle", "size": model.size}).response
    )
    assert (body["prompt"], body["size"], body["n"]) == ("A kettle", "1024x1024", 1)


@pytest.mark.parametrize(
    ("status", "attempts"), [(400, 1), (401, 1), (429, 3), (502, 3)]
)
def test_only_transient_http_errors_are_retried(time, status, attempts):
    def open_url(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, status, "No", {"Retry-After": "7"}, None
        )

    endpoint = hosted.Endpoint("https://chat.invalid", "small", open_url=open_url)
    reply = ModelClient(hosted.create_chat_model(endpoint, CallPolicy()))(REQUEST)
    assert reply == (None, attempts, f"ModelError: HTTP {status} No")
    assert time.sleeps == [7] * (attempts - 1)


def test_hosted_models_are_configured_from_spark_conf(spark):
    with pytest.raises(hosted.NotConfiguredError):
        hosted.configured_chat(spark)
    options = {
        "url": "https://chat.invalid",
        "model": "small",
        "tasks": 3,
        "splitAbove": 9000,
    }
    with settings(
        spark, {f"spark.touchloom.chat.{name}": v for name, v in options.items()}
    ):
        chat = hosted.configured_chat(spark)
    assert (chat.name, chat.policy.tasks, chat.split_above) == ("small", 3, 9000)


def test_history_exceeding_buffer_limit_is_streamed(monkeypatch):
    def echo(request, timeout):
        assert not isinstance(request.data, bytes)
        return io.BytesIO(b"".join(request.data))

    monkeypatch.setattr(hosted, "_BUFFERED_CHARS", 3)
    endpoint = hosted.Endpoint("https://chat.invalid", "small", open_url=echo)
    overrides = {"pieces": iter(['"é\n', "😀\\"])}
    body = json.loads(
        ModelClient(hosted.create_chat_model(endpoint, CallPolicy()))(
            REQUEST | overrides
        ).response
    )
    assert body["messages"][1] == {"role": "user", "content": '"é\n😀\\'}


def test_only_https_urls_are_fetched():
    fetch = ModelClient(
        hosted.create_https_fetcher(
            open_url=lambda url, timeout: io.BytesIO(b"picture")
        )
    )
    assert fetch({"address": "https://images.invalid/a.png"}).response == b"picture"
    assert fetch({"address": "file:///etc/hostname"})[:2] == (None, 1)


parametrize_hosted_queries = pytest.mark.parametrize(
    ("kind", "query", "statement", "key", "answer"),
    [
        (
            "chat",
            enrichment.summarize_with_hosted_model,
            enrichment_sql.ENRICH_CUSTOMERS,
            "regarding",
            "generatedtext",
        ),
        (
            "image",
            enrichment.illustrate_with_hosted_model,
            enrichment_sql.ILLUSTRATE_SUMMARIES,
            "generatedtext",
            "imageurl",
        ),
    ],
    ids=["chat", "image"],
)


@parametrize_hosted_queries
def test_missing_endpoint_marks_all_rows_not_configured(
    spark, odd_folder, kind, query, statement, key, answer
):
    result_df = query(spark, odd_folder)
    assert to_multiset(result_df, key) == to_multiset(
        run_sql(statement, odd_folder).select([key])
    )
    expected = (None, "not_configured", f"spark.touchloom.{kind}.url is not set")
    assert set(to_multiset(result_df, answer, "outcome", "error")) == {expected}


@parametrize_hosted_queries
def test_endpoint_is_called_once_per_row_across_reruns(
    spark, odd_folder, tmp_path, monkeypatch, kind, query, statement, key, answer
):
    # Synthetic response from the stubbed endpoint.
    long_text = "word " * 31
    body = json.dumps(
        {"choices": [{"message": {"content": long_text}}], "data": [{"url": long_text}]}
    )

    def open_url(request, timeout):
        (tmp_path / f"call-{uuid.uuid4().hex}").touch()
        return io.BytesIO(body.encode())

    monkeypatch.setattr(urllib.request, "in_process", open_url, raising=False)
    options = {
        "url": "https://a.invalid",
        "model": "m",
        "transport": "urllib.request:in_process",
    }
    conf = {f"spark.touchloom.{kind}.{name}": value for name, value in options.items()}
    conf |= {
        f"spark.touchloom.{kind}.callsPerMinute": "inf",
        WORK_FOLDER_CONF: str(tmp_path),
    }
    row_count = run_sql(statement, odd_folder).num_rows
    with settings(spark, conf):
        for _ in range(2):
            result_df = query(spark, odd_folder)
            assert to_multiset(result_df, answer, "outcome", "model") == {
                (long_text, "ok", "m"): row_count
            }
            assert (
                len(list(tmp_path.glob("call-*")))
                == len(to_multiset(result_df, key))
                == row_count
            )
    assert result_df.dtypes == query(spark, odd_folder).dtypes
    assert kind == "image" or set(to_multiset(result_df, "too_long")) == {(True,)}
