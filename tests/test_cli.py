"""The command-line runner."""

from __future__ import annotations

import subprocess
import sys


def test_runs_a_job_and_prints_rows(sf0001):
    out = subprocess.run(
        [sys.executable, "-m", "chartwise", "song_total_streams", sf0001, "--show", "1",
         "--param", "chart=top200", "--param", "out_dir=" + __import__("tempfile").mkdtemp()],
        capture_output=True, text=True, timeout=600,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "number_of_streams" in out.stdout


def test_unknown_job_is_an_error(sf0001):
    out = subprocess.run(
        [sys.executable, "-m", "chartwise", "no_such_job", sf0001], capture_output=True, text=True, timeout=120
    )
    assert out.returncode != 0 and "unknown job" in out.stderr
