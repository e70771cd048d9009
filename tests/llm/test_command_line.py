"""Tests for listing and running jobs from the command line."""

import pytest

from cofre.llm import __main__ as command_line


def test_job_writes_output(spark, sample_data, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output = str(tmp_path / "result")
    command_line.main(
        ["token_counts", "--data", str(sample_data / "sf0.001"), "--output", output]
    )
    assert spark.read.parquet(output).count() == 200


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in command_line.JOBS)
