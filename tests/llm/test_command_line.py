"""Tests for running a corpus job from the command line."""

from gridledger.llm import __main__ as command_line
from gridledger.llm.queries import secret_spans
from tests.compare import assert_same_table


def test_job_writes_full_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["secret_spans", small_dir, str(tmp_path / "spans")])
    assert_same_table(
        spark.read.parquet(str(tmp_path / "spans")), secret_spans(spark, small_dir)
    )
