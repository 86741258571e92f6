"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from tests.support import get_executed_plan
from touchloom import schemas
from touchloom.operators import activities, events, histories
from touchloom.queries.catalog import all_queries
from touchloom.sources.dataset import Dataset


@pytest.fixture
def data(spark, odd_folder):
    return Dataset(spark, odd_folder)


@pytest.fixture
def plan(spark, odd_folder):
    return lambda name: get_executed_plan(all_queries()[name](spark, odd_folder))


def test_encoding_activities_avoids_shuffles_and_python_udfs(data):
    executed_plan = get_executed_plan(
        events.encode_touchpoints(activities.to_touchpoints(data.activities()))
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", executed_plan)
    assert executed_plan.count("PushedFilters: [IsNotNull(regardingobjectid.id)]") == 3
    assert "torecipients" not in executed_plan


def test_payload_is_parsed_once_and_not_shuffled(data):
    executed_plan = get_executed_plan(
        events.get_valid_events(data.read("touchpoint_events"), schemas.TOUCHPOINT_KEYS)
    )
    assert executed_plan.count("from_json(") == 1
    assert not any(
        "payload" in line for line in executed_plan.splitlines() if "Aggregate" in line
    )


def test_packing_sends_no_payload_to_python(data):
    assert "payload" not in get_executed_plan(
        events.pack_batches(data.read("touchpoint_events"), 600)
    )


def test_single_chunk_histories_use_one_scan_and_one_shuffle(data):
    executed_plan = get_executed_plan(
        histories.histories_by_name(data.touchpoints(), 1_000_000)
    )
    assert (executed_plan.count("FileScan"), executed_plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(
    ("name", "column"),
    [("feedback_by_id", "customerid"), ("descriptions_for_name", "regarding")],
)
def test_point_lookups_use_predicate_pushdown(plan, name, column):
    assert f"EqualTo({column}," in plan(name)
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize(
    "name",
    ["first_feedback_per_customer", "budget_histories", "sample_feedback_for_review"],
)
def test_group_limits_apply_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "count_activities",
        "customer_overview",
        "heavy_customer_names",
        "approx_model_calls",
    ],
)
def test_key_only_reports_prune_description_column(plan, name):
    assert "description" not in plan(name)
