"""Test the command-line interface."""

import pytest

from driftgauge.catalog import JOBS
from driftgauge.cli import main
from tests.comparing import to_row_multiset
from tests.made_up import write_weeks


@pytest.fixture
def source(spark, tmp_path) -> str:
    return write_weeks(
        tmp_path / "source",
        "member bigint, f_tier string",
        [(1, "a"), (2, "b")],
        [(1, "b"), (2, "b")],
    )


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)


def test_weekly_loads_settings_from_file(spark, source, tmp_path, capsys):
    command = ["weekly", "--source", source, "--output", str(tmp_path / "published")]
    assert main(command) == 1

    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        'id_column = "member"\nthreshold = 50\n[rules]\nprefixes = "f_"\n'
    )
    assert main([*command, "--settings", str(settings_path)]) == 0
    assert "1 drift columns, 1 categorical columns" in capsys.readouterr().out
    summary_df = spark.read.parquet(str(tmp_path / "published" / "drift_summary"))
    assert to_row_multiset(summary_df, "drift_flag") == {("No Significant Change",): 2}


def test_run_writes_job_output(spark, source, tmp_path):
    assert (
        main(
            [
                "run",
                "monday_snapshots",
                "--source",
                source,
                "--output",
                str(tmp_path / "weeks"),
            ]
        )
        == 0
    )
    assert set(
        to_row_multiset(spark.read.parquet(str(tmp_path / "weeks")), "rn", "total_rows")
    ) == {(1, 2), (2, 2)}


def test_run_passes_arguments_to_the_job(spark, odd_tables, capsys):
    arguments = [
        "--set",
        "percentiles=[100]",
        "--set",
        'variables=["hh_affluence_scr"]',
    ]
    assert (
        main(["run", "numeric_quantiles_approx", "--source", odd_tables, *arguments])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "9.0|" in stdout and "ind_churn_scr" not in stdout


@pytest.mark.parametrize(
    "option",
    [["--tables", "somewhere"], ["--settings", "missing.toml"], ["--set", "places=1"]],
)
def test_run_rejects_invalid_options(option):
    with pytest.raises(SystemExit):
        main(["run", "monday_snapshots", "--source", "anywhere", *option])
