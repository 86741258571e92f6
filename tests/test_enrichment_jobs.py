"""Tests for model enrichment jobs: request contents, duplicate calls and failure handling."""

import hashlib
import json
import time
from dataclasses import replace

import pytest

from tests.support import (
    CallRecorder,
    activities,
    timestamp_at,
    to_multiset,
    run_sql,
    touchpoints,
)
from touchloom.operators import inference
from touchloom.queries import enrichment, enrichment_sql
from touchloom.sources.tables import read_table


@pytest.fixture
def chats(tmp_path):
    return CallRecorder(tmp_path)


@pytest.fixture
def images(tmp_path):
    return CallRecorder(tmp_path)


@pytest.fixture
def contacts(spark):
    return touchpoints(
        spark,
        ("c4", "Ada", "Refund issued"),
        ("c4", "Ada", "Order is late"),
        ("c5", "Sam", "Zip broke"),
        ("c6", "Kim", "Thanks"),
        ("c7", None, "No name"),
    )


@pytest.fixture
def short_pieces(monkeypatch):
    monkeypatch.setattr(inference, "PIECE_CHARS", 9000)


def take_requested_ids(recorder: CallRecorder) -> list[str]:
    return sorted(request["customer_id"] for request in recorder.take())


def test_chunking_does_not_change_retry_outcomes(spark, odd_folder, monkeypatch):
    monkeypatch.setattr(inference, "PIECE_CHARS", 70)
    result_df = enrichment.summarize_with_retries(spark, odd_folder)
    assert to_multiset(result_df) == to_multiset(
        run_sql(enrichment_sql.SUMMARIZE_WITH_RETRIES, odd_folder)
    )
