"""Test the command-line interface."""

from pathlib import Path

import pytest

from liftline import cli
from liftline.streaming.runner import Pace


def test_runs_job_with_options(spark, awkward_dir, capsys, monkeypatch):
    captured_conf = {}
    monkeypatch.setattr(
        cli, "build_session", lambda conf: captured_conf.update(conf) or spark
    )
    cli.main(
        [
            "table_audit",
            awkward_dir,
            "--tables",
            "products",
            "coupons",
            "--conf",
            "a.b=c=d",
        ]
    )
    assert captured_conf == {"a.b": "c=d"}
    stdout = capsys.readouterr().out
    assert "products" in stdout and "coupons" in stdout and "uplift_train" not in stdout


def test_jobs_accept_only_their_own_options():
    parser = cli.build_parser()
    args = parser.parse_args(["stream_receipts", "data", "--every", "1 minute"])
    assert args.pace == Pace(every="1 minute")
    with pytest.raises(SystemExit):
        parser.parse_args(["response_rates", "data", "--out-dir", "out"])


def test_help_and_readme_list_every_job():
    usage = cli.build_parser().format_help()
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in cli.discover_jobs()
        if name not in usage or f"`{name}`" not in readme
    ] == []
