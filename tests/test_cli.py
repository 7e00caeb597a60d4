import pytest

from fornada.cli import main
from fornada.registry import all_jobs
from tests.support import collect_sorted_rows


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_report_applies_dimension_filters(tidy_mart, capsys):
    filter_args = ["--only", "product", "Pão", "--only", "year", "2024"]
    assert (
        main(
            ["report", "periods", "--mart", str(tidy_mart.warehouse.root), *filter_args]
        )
        == 0
    )
    output = capsys.readouterr().out
    assert "04/2024|8.0" in output and "2023" not in output


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (["members", "--levels", "product"], "|product|Tarte|3|"),
        (["rollup", "--grain", "year"], "|year|2|2024|46.0|57.5|"),
        (["pivot", "--axes", "year", "product"], '"2024",17.00,13.00,16.00'),
    ],
)
def test_report_prints_members_rollups_and_pivots(tidy_mart, capsys, report, expected):
    assert main(["report", *report, "--mart", str(tidy_mart.warehouse.root)]) == 0
    assert expected in capsys.readouterr().out.replace(" ", "")


def test_failed_strict_load_returns_nonzero_exit_code(spark, awkward_dir, tmp_path):
    path_args = ["--data", awkward_dir, "--mart", str(tmp_path)]
    assert main(["load", *path_args, "--load-time", "2025-06-01", "--strict"]) == 1


def test_run_command_saves_job_output(spark, tidy_dir, tmp_path):
    command = ["run", "sales_by_year", "--data", tidy_dir]
    assert main([*command, "--save", str(tmp_path / "rows")]) == 0
    saved_df = spark.read.parquet(str(tmp_path / "rows"))
    assert collect_sorted_rows(saved_df, "period", "total_sales") == [
        ("2023", 11.5),
        ("2024", 46.0),
    ]
    with pytest.raises(SystemExit, match="--save"):
        main([*command, "--out", str(tmp_path)])
