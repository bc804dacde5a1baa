"""Test the command-line interface."""

import re
from pathlib import Path

import pytest

from tillsight.catalogue import discover_jobs
from tillsight.cli import main


def test_every_job_is_listed_with_description(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_every_job_is_documented():
    page = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", page, re.MULTILINE)) == sorted(
        discover_jobs()
    )


def test_job_writes_to_specified_paths(
    spark, small_dir, warehouse, warehouse_dir, tmp_path
):
    path_args = [
        "--data",
        small_dir,
        "--warehouse",
        warehouse_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(["run", "governed_feedback_sample", *path_args]) == 0
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.count() == warehouse.table("feedback_sample").read().count() > 0


def test_metrics_command_filters_by_role_and_rejects_fan_out(spark, small_dir, capsys):
    command = [
        "metrics",
        "TPV",
        "--data",
        small_dir,
        "--role",
        "SOUTHERN_EUROPE_MANAGER",
        "--by",
    ]
    assert main([*command, "region"]) == 0
    stdout = capsys.readouterr().out
    assert "Southern Europe" in stdout and "DACH" not in stdout
    assert main([*command, "fee type"]) == 1
    assert "more than once" in capsys.readouterr().err


def test_set_option_overrides_job_parameters(spark, small_dir, tmp_path):
    command = [
        "run",
        "top_merchants_by_volume",
        "--data",
        small_dir,
        "--set",
        "limit=2",
    ]
    assert main([*command, "--output", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


@pytest.mark.parametrize(
    "command, hint",
    [
        (["orphan_key"], "try orphan_keys"),
        (["top_merchants_by_volume", "--set", "size=2"], "takes limit"),
        (["late_row_restatement", "--set", "last_refresh=soon"], "soon"),
    ],
)
def test_invalid_arguments_exit_with_usage_error(capsys, command, hint):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *command, "--data", "anywhere"])
    assert hint in capsys.readouterr().err
