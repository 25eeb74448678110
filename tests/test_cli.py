"""End-to-end tests of the daily workflow through the CLI."""

from __future__ import annotations

import pandas as pd
import pytest

from gridhouse import ACTUAL_LOAD, FEEDS, Landing
from gridhouse.cli import main
from gridhouse.named_queries import named_queries
from tests.compare import assert_same_rows
from tests.samples import parse_ts, data_file_mtimes, make_response, responses

DAY = parse_ts("2016-03-09").date()


@pytest.fixture
def inbox(spark, tmp_path):
    response_rows = [
        make_response(i, "DE", DAY, [10, 20], feed) for i, feed in enumerate(FEEDS)
    ]
    responses(spark, *response_rows).write.parquet(f"{tmp_path}/inbox/responses")
    return f"{tmp_path}/inbox"


def test_ingest_refresh_and_query_by_name(spark, inbox, landing, warehouse, tmp_path):
    landing_args = ["--landing", landing.root.path]
    path_args = [*landing_args, "--warehouse", warehouse.root.path]
    assert main(["refresh", *path_args, "--as-of", "2016-03-09T07:00"]) == 1
    assert main(["ingest", "--responses", f"{inbox}/responses", *landing_args]) == 0
    assert main(["check", *path_args, "--as-of", "2016-03-11T01:00+01:00"]) == 0
    assert main(["check", *path_args]) == 1
    assert (
        main(["refresh", *path_args, "--as-of", "2016-03-09T07:00", "--by-country"])
        == 0
    )

    statement = (
        "SELECT country_code, load FROM cli_dw.vw_forecast_by_type WHERE type = 'solar'"
    )
    output_args = [
        "--output",
        f"{tmp_path}/report",
        "--namespaces",
        "cli_raw",
        "cli_dw",
    ]
    assert main(["sql", statement, *path_args, *output_args]) == 0
    assert sorted(spark.read.parquet(f"{tmp_path}/report").collect()) == [
        ("DE", 10),
        ("DE", 20),
    ]

    expire_args = ["expire", *path_args[2:], "--tables", "fct_forecast", "--as-of"]
    assert main([*expire_args, "2016-03-12", "--retention-days", "2"]) == 0
    assert spark.table("cli_dw.fct_forecast").count() == 2
    assert main([*expire_args, "2016-03-13"]) == 0
    assert spark.table("cli_dw.fct_forecast").count() == 0
    for command in ("mart", "dictionary"):
        assert main([command, *path_args, *output_args[2:]]) == 0
    assert spark.table("cli_dw.hourly_grid_mart").count() == 4


def test_adopt_check_and_refresh_from_pandas_written_partitions(
    spark, inbox, landing, warehouse, tmp_path
):
    ts = pd.to_datetime([f"{DAY} 05:00"], utc=True)
    for feed in FEEDS:
        partition_dir = (
            tmp_path / f"old/their_{feed.name}/{DAY:year=%Y/month=%m/day=%d}"
        )
        partition_dir.mkdir(parents=True)
        for code, value in (("DE", 1), ("FR", 2.5)):
            pdf = pd.DataFrame(
                {"ts": ts, feed.measures[0]: value, "country_code": code}
            )
            pdf.to_parquet(partition_dir / f"{code}.parquet")
    path_args = ["--landing", landing.root.path, "--warehouse", warehouse.root.path]
    adopt_args = ["adopt", "--source", f"{tmp_path}/old", *path_args[:2], "--folders"]
    folder_args = [f"{x.name}=their_{x.name}" for x in FEEDS]
    source_mtimes = data_file_mtimes(tmp_path / "old")

    with pytest.raises(FileNotFoundError, match="generation"):
        main([*adopt_args, *folder_args[:-1]])
    assert not data_file_mtimes(landing.root.path)
    assert main([*adopt_args, *folder_args]) == 0
    assert main(["check", *path_args, "--as-of", f"{DAY}T07:00"]) == 0
    assert main(["refresh", *path_args, "--as-of", f"{DAY}T07:00", "--test"]) == 0
    assert main(["propagate", "--responses", f"{inbox}/responses", *path_args]) == 0
    landing_mtimes = data_file_mtimes(landing.root.path)
    assert main([*adopt_args, *folder_args]) == 0
    assert (
        data_file_mtimes(landing.root.path),
        data_file_mtimes(tmp_path / "old"),
    ) == (landing_mtimes, source_mtimes)
    assert sorted(row[1] for row in warehouse.read("fct_actual_load").collect()) == [
        2.5,
        10,
        20,
    ]


def test_stream_to_landing_zone_then_adopt_and_compact(spark, inbox, landing, tmp_path):
    stream_args = ["--inbox", inbox, "--checkpoint", f"{tmp_path}/checkpoint"]
    target_args = ["--landing", f"{tmp_path}/copy", "--feeds", "actual_load"]
    assert main(["stream-landing", *stream_args, "--landing", landing.root.path]) == 0
    assert main(["adopt", "--source", landing.root.path, *target_args]) == 0
    assert main(["compact", *target_args]) == 0
    target_landing = Landing(spark, f"{tmp_path}/copy")
    assert target_landing.compacted_months(ACTUAL_LOAD) == {DAY.replace(day=1)}
    assert_same_rows(target_landing.read(ACTUAL_LOAD), landing.read(ACTUAL_LOAD))


def test_adopt_rejects_same_source_and_target(landing):
    with pytest.raises(SystemExit, match="different folders"):
        main(
            [
                "adopt",
                "--source",
                landing.root.path,
                "--landing",
                f"{landing.root.path}/",
            ]
        )


def test_named_queries_are_listed_and_run(spark, odd_dir, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(named_queries())
    assert main(["query", "request_grid", "--data", odd_dir]) == 0
    assert "object_name" in capsys.readouterr().out
