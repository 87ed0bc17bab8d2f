"""Tests for the command-line interface."""

import pytest

from fundloom.cli import main
from tests.support import read_csv_records, list_visible_names, write_file

JOB_MODULE_SOURCE = """
from fundloom.operators.validation import Rule, Severity
from fundloom.plans.job import Job
from fundloom.plans.load import Load

JOB = Job("app", "job", load=Load([], rules=[Rule("not_null", [0])], severity=Severity.FAIL))
"""


def test_report_command_applies_options(spark, sample_books, tmp_path):
    output_path = str(tmp_path / "top.csv")
    options = [
        "--books",
        sample_books,
        "--count",
        "2",
        "--to",
        output_path,
        "--format",
        "csv",
    ]
    assert main(["report", "top_holdings", *options]) == 0
    assert {record[1] for record in read_csv_records(output_path)} == {"1", "2"}


def test_help_lists_reports(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert "fund_positions" in capsys.readouterr().out


def test_job_runs_by_name_and_exits_nonzero_on_failed_files(
    spark, exchange, tmp_path, monkeypatch
):
    write_file(tmp_path, "described_jobs.py", JOB_MODULE_SOURCE)
    monkeypatch.syspath_prepend(tmp_path)
    arguments = ["described_jobs:JOB", "--exchange", exchange.root, "--env", "dev"]
    assert main(["watch", *arguments]) == main(["run", *arguments]) == 0
    write_file(exchange.input_folder("app"), "job_1.csv", "a,b", "1,2")
    write_file(exchange.input_folder("app"), "job_2.csv", "a,b", ",2")
    assert main(["run", *arguments]) == 1
    assert list_visible_names(exchange.input_folder("app")) == ["job_2.csv"]


def test_builtin_jobs_run_by_name(spark, sample_books, exchange, tmp_path):
    arguments = ["--exchange", exchange.root, "--env", "dev"]
    write_file(
        tmp_path / "vendor",
        "a_prices_1.csv",
        "ISIN|PRICE_TIME|PRICE|VOLUME|CCY",
        "A|2024-01-02|1.5|2|USD",
    )
    assert (
        main(["run", "central_prices", *arguments, "--input", str(tmp_path / "vendor")])
        == 0
    )
    assert [
        record[3]
        for record in read_csv_records(
            exchange.delivery_path("prices_dev/a_prices_1.csv")
        )
    ] == ["A"]
    assert (
        main(
            [
                "run",
                "central_ledger",
                *arguments,
                "--books",
                sample_books,
                "--run-time",
                "2024-07-01",
            ]
        )
        == 0
    )
    assert list_visible_names(exchange.input_folder("central")) == [
        "central_ledger_2024-07-01-00-00-00-000000.csv"
    ]
    with pytest.raises(ValueError, match="no other input"):
        main(["run", "central_ledger", *arguments, "--input", str(tmp_path / "vendor")])
    with pytest.raises(SystemExit, match="choose from central_ledger"):
        main(["run", "central_unknown", *arguments])


def test_pnl_command_totals_trade_files(spark, tmp_path):
    write_file(tmp_path / "trades", "book.txt", "qty price ", "10 5 ", "-4 6 ")
    assert main(["pnl", str(tmp_path / "trades"), str(tmp_path / "pnl.csv")]) == 0
    assert [record[-1] for record in read_csv_records(tmp_path / "pnl.csv")] == [
        "50.00",
        "26.00",
    ]
