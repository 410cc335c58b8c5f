"""Run Spark jobs in dependency order, executing independent jobs concurrently."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

MAX_CONCURRENT_JOBS = 8


@dataclass(frozen=True)
class Job:
    """A job that writes the table ``name`` from the tables in ``inputs``. ``run`` must be idempotent."""

    name: str
    inputs: tuple[str, ...]
    run: Callable[[], object]


class JobsFailedError(RuntimeError):
    """Raised when jobs still fail after a retry. All jobs that do not depend on them have completed."""

    def __init__(self, failed: dict[str, Exception], skipped: list[str]):
        super().__init__(
            f"failed: {', '.join(failed)}; skipped because of that: {', '.join(skipped) or 'none'}"
        )
        self.failed = failed
        self.skipped = skipped


def run_jobs(
    spark: SparkSession, jobs: Sequence[Job], max_concurrency: int = MAX_CONCURRENT_JOBS
) -> None:
    """Run ``jobs`` in dependency order, breaking ties by list order. Inputs that no job writes must already exist."""
    pending = list(jobs)
    unwritten_tables = {job.name for job in jobs}
    running: dict[Future, Job] = {}
    failed: dict[str, Exception] = {}
    with ThreadPoolExecutor(max_concurrency) as pool:
        while True:
            ready = [job for job in pending if unwritten_tables.isdisjoint(job.inputs)]
            for job in ready[: max_concurrency - len(running)]:
                pending.remove(job)
                running[
                    pool.submit(
                        inheritable_thread_target(spark)(_run_with_one_retry), job
                    )
                ] = job
            if not running:
                break
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                job = running.pop(future)
                try:
                    future.result()
                    unwritten_tables.remove(job.name)
                except Exception as error:
                    failed[job.name] = error
    if failed:
        raise JobsFailedError(failed, [job.name for job in pending]) from next(
            iter(failed.values())
        )
    if pending:
        raise ValueError(
            f"these jobs wait for each other: {', '.join(job.name for job in pending)}"
        )


def _run_with_one_retry(job: Job) -> None:
    try:
        job.run()
    except Exception:
        logger.warning("%s failed; trying once more", job.name, exc_info=True)
        job.run()
    logger.info("%s is written", job.name)
