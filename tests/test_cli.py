import pytest

from fundloom import cli
from tests.support import collect_sorted_rows, write_tables


def test_accepts_job_options_as_flags_and_writes_output(spark, tmp_path):
    navs = [
        ("a", nav_date, 1, value)
        for nav_date, value in [("2024-01-05", 1), ("2024-01-12", 2), ("2024-01-19", 3)]
    ]
    data_dir = write_tables(tmp_path / "data", fund_navs=navs)
    output_dir = str(tmp_path / "report")
    cli.main(
        [
            "performance_report",
            "--data",
            data_dir,
            "--start",
            "2024-01-12",
            "--output",
            output_dir,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "start_date", "period_return"
    ) == [("2024-01-12", 0.5)]


def test_jobs_share_a_warehouse(tmp_path, capsys):
    path_args = [
        "--data",
        write_tables(tmp_path / "data"),
        "--warehouse",
        str(tmp_path / "written"),
    ]
    cli.main(["fund_stats_refresh", *path_args, "--force"])
    cli.main(["compact_table", *path_args, "--table", "funds"])
    assert "superseded_folder" in capsys.readouterr().out
    assert sorted(path.name for path in (tmp_path / "written" / "funds").iterdir()) == [
        "000000001-merge",
        "000000002-compaction",
    ]


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.get_commands():
        assert name in parser.format_help()
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--data" in capsys.readouterr().out
