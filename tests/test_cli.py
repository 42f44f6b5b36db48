"""The command-line runner lists every job and runs one end to end."""

import os
import subprocess
import sys
import tempfile

from cardmetrics.__main__ import jobs


def test_every_job_is_listed():
    names = set(jobs())
    assert {"daily_metrics", "run_data_tests", "merge_acceptance_updates", "stream_daily_counts",
            "decline_propensity_model", "incremental_refresh"} <= names
    assert len(names) >= 65


def test_runs_a_job_and_writes_parquet(spark, tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "over")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    subprocess.run([sys.executable, "-m", "cardmetrics", "declined_over_threshold", tiny, "--param",
                    "threshold=100000", "--output", out], check=True, env=env, cwd=repo, timeout=600,
                   capture_output=True)
    assert spark.read.parquet(out).columns[:2] == ["country", "currency"]
