"""End-to-end tests for the CLI commands."""

import json

import pytest
from pyspark.errors import AnalysisException

from tests.odd_data import HOT_ID
from tests.support import to_multiset, run_sql
from touchloom import cli
from touchloom.queries import histories_sql
from touchloom.sources.dataset import Dataset


def run(command: str, **options) -> int:
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    return cli.main([command, *flags])


def test_no_match_returns_not_found_and_missing_path_raises(
    spark, empty_folder, tmp_path, capsys
):
    empty_path = Dataset(spark, empty_folder).location("generated_text")
    assert (
        run("export", feedback=empty_path, output=tmp_path / "list")
        == cli.EXIT_NOT_FOUND
    )
    assert (
        run("lookup", feedback=empty_path, customer_id="' OR '1'='1")
        == cli.EXIT_NOT_FOUND
    )
    assert capsys.readouterr().out == "not found\n" * 2
    with pytest.raises(AnalysisException):
        run("lookup", feedback=tmp_path / "missing", customer_id=HOT_ID)


def test_size_limited_replay_repair_archive_and_erase(
    spark, odd_folder, empty_folder, tmp_path
):
    table_path = Dataset(spark, odd_folder).location
    stream_path = tmp_path / "stream"
    touchpoints_path = table_path("activity_touchpoints")
    run_options = {"folder": tmp_path, "run_id": "r1"}
    run(
        "replay",
        touchpoints=touchpoints_path,
        stream=stream_path,
        **run_options,
        max_bytes=500,
    )
    counts = [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("stream", "oversized")
    ]
    assert sum(counts) == spark.read.parquet(touchpoints_path).count() > max(counts)
    assert run("repair", folder=tmp_path / "landed", stream_name="touchpoint") == 0

    empty_path = Dataset(spark, empty_folder).location("generated_text")
    archive_options = {
        "archive": tmp_path / "pictures",
        "address": "https://archive.invalid/",
    }
    assert (
        run(
            "archive-images",
            feedback=empty_path,
            output=tmp_path / "out",
            **run_options,
            **archive_options,
        )
        == 0
    )

    sources = {
        f"{kind}_calls": table_path(f"{kind}_responses") for kind in ("chat", "image")
    }
    sources |= {
        "touchpoints": touchpoints_path,
        "feedback": table_path("generated_text"),
    }
    run(
        "erase",
        requests=table_path("erasure_requests"),
        **sources,
        output=tmp_path,
        chat="offline",
    )
    assert ("c1",) not in to_multiset(
        spark.read.parquet(f"{tmp_path}/activity_touchpoints"), "customerid"
    )


def test_query_command_runs_named_query(spark, odd_folder, tmp_path):
    run("query", name="customer_rollup", data=odd_folder, output=tmp_path / "out")
    expected = run_sql(histories_sql.CUSTOMER_ROLLUP, odd_folder)
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out")) == to_multiset(expected)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert "usage: touchloom" in capsys.readouterr().out
