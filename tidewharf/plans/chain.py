"""Run jobs sequentially, resuming from the first incomplete job on restart."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tidewharf.run import Run
from tidewharf.sources.journal import Journal

log = logging.getLogger(__name__)

SUCCEEDED, FAILED = "succeeded", "failed"

Jobs = Mapping[str, Callable[[Run], object]]


def run_chain(run: Run, chain_name: str, jobs: Jobs) -> None:
    """Run the jobs in order, recording each outcome and re-raising the first failure.

    Jobs that already succeeded for this run timestamp are skipped. A crash can occur after a job
    finishes but before its outcome is recorded, so each job must be idempotent.
    """
    journal = _journal(run, chain_name)
    last_entry = journal.latest()
    completed_jobs = {
        entry["job"]
        for entry in journal.newest_first()
        if entry["outcome"] == SUCCEEDED
    }
    for job_name, job in jobs.items():
        if job_name in completed_jobs:
            continue
        try:
            job(run)
        except Exception as error:
            journal.add(
                {"job": job_name, "outcome": FAILED, "error": str(error)},
                after=last_entry,
            )
            raise
        last_entry = journal.add(
            {"job": job_name, "outcome": SUCCEEDED}, after=last_entry
        )
        log.info("%s: %s succeeded", chain_name, job_name)


def read_chain_log(run: Run, chain_name: str) -> DataFrame:
    """Return the chain's recorded job outcomes for this run timestamp, across all attempts."""
    return _journal(run, chain_name).read("job string, outcome string, error string")


def _journal(run: Run, chain_name: str) -> Journal:
    return run.journal(f"{chain_name}_log/{run.at:%Y%m%dT%H%M%S.%f}")
