"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from gridledger import cli
from gridledger.jobs import JOBS


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_streaming_job_accepts_files_per_batch(small_dir, out_dir):
    arguments = [
        "stream_price_upsert",
        small_dir,
        "--out-dir",
        out_dir,
        "--files-per-batch",
        "1",
    ]
    assert cli.main(arguments) == 0
    assert Path(out_dir, "live", "current_prices").is_dir()


@pytest.mark.parametrize("job", ["price_kpis", "stream_price_upsert", "warehouse_run"])
def test_missing_input_fails_and_logs_path(tmp_path, caplog, job):
    assert cli.main([job, str(tmp_path)]) == 2
    assert "_raw.parquet doesn't exist" in caplog.text


def test_counts_must_be_positive(small_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["cheapest_run_window", small_dir, "--hours", "0"])
    assert "--hours: 0 isn't positive" in capsys.readouterr().err


def test_every_job_is_documented():
    job_docs = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in job_docs] == []
