"""The command line runs the reports into new folders."""

from __future__ import annotations

import glob
import os
import tempfile

from jobtrail.__main__ import main


def _out() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="jobtrail-cli-"), "out")


def test_failure_report_for_one_task(spark, small_dir):
    from jobtrail.sources import readers

    task = readers.jobs_from_dir(spark, small_dir).where("final_status = 'failed'").first()["task_id"]
    out = _out()
    assert main(["failure-report", "--data", small_dir, "--out", out, "--task", str(task), "--limit", "5"], spark) == 0
    for part in ["all", "pre_failed", "slowest"]:
        assert glob.glob(f"{out}/{part}/*.csv")
    assert glob.glob(f"{out}/sequences/task={task}/sequence_id=*/*.csv")


def test_slowest_tasks_and_exploration(spark, small_dir):
    out = _out()
    assert main(["slowest-tasks", "--data", small_dir, "--out", out], spark) == 0
    assert open(glob.glob(f"{out}/*.csv")[0]).readline().startswith("rank,task_id,duration_days")
    out = _out()
    assert main(["exploration", "--data", small_dir, "--out", out], spark) == 0
    assert glob.glob(f"{out}/cohorts/columns/*.json") and glob.glob(f"{out}/rows/cohort=*")
