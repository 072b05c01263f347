"""Test that the jobs run when this library is not importable on the executors."""

import os
import subprocess
import sys
from pathlib import Path

from tests.support import sample_dir

SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])
from macrofeeds.llm.__main__ import JOBS
from macrofeeds.session import build_session, in_parallel

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "2"})
assert all(in_parallel(spark, *[lambda job=job: job(spark, sys.argv[2]).collect() for job in JOBS]))
"""


def test_tasks_and_broadcasts_ship_their_code_to_executors(tmp_path):
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(Path(__file__).parents[2]),
        sample_dir("sf0.001"),
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=600)
