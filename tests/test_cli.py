"""The command line runs the data tests and reports failures through its exit status."""

from __future__ import annotations

import os
import subprocess
import sys

from conftest import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_quality_exit_status():
    # The smallest tables hold a holiday listed under two variants and rows without a country, so
    # some declared tests fail and the command must say so through its exit status.
    done = subprocess.run(
        [sys.executable, "-m", "skyledger", "quality", data_dir("sf0.001")],
        cwd=ROOT,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 1, done.stderr[-2000:]
    assert "not_null" in done.stdout and "relationships" in done.stdout


def test_usage_without_arguments():
    done = subprocess.run([sys.executable, "-m", "skyledger"], cwd=ROOT, capture_output=True, text=True, timeout=60)
    assert done.returncode == 2
    assert "python -m skyledger build" in done.stdout


def test_the_whole_run_from_a_shell(tmp_path):
    for command in ("run", "load"):
        done = subprocess.run(
            [sys.executable, "-m", "skyledger", command, data_dir("sf0.001"), str(tmp_path / command)],
            cwd=ROOT,
            capture_output=True,
            text=True,
            timeout=900,
        )
        assert done.returncode == 0, done.stderr[-2000:]
        assert str(tmp_path / command) in done.stdout
