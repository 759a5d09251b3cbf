"""The command line lists the jobs and writes a job's result as a table version."""

from __future__ import annotations

from batchlens.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "sensor_batch_windows:" in out and "stage_quality_report:" in out
    assert len(available_jobs()) >= 55
