"""The command line runs a job by name and stores its result."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_runs_a_job(sf0001, scratch):
    out = os.path.join(scratch, "cli_out")
    cmd = [sys.executable, "-m", "barwise", "complete_anchors", sf0001, out,
           "--conf", "spark.ui.enabled=false", "--conf", "spark.sql.shuffle.partitions=4",
           "--conf", f"spark.checkpoint.dir={os.path.join(scratch, 'cli_checkpoints')}"]
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    subprocess.run(cmd, check=True, cwd=ROOT, env=env, capture_output=True, timeout=600)
    table = pq.read_table(out)
    assert table.column_names == ["symbol", "ts", "i"] and table.num_rows > 0
