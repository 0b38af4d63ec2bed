"""Track a job's completed stages per run date, so that a restart can skip them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from threadpulse.storage import JsonStateStore


class ProgressTracker:
    """Persists the progress of one job in ``<output>/_progress``.

    A stage is marked complete only after all its output is written. The presence of output files
    never implies completion, as they may be partial output from an interrupted run.
    """

    def __init__(self, spark: SparkSession, output: str, job: str) -> None:
        self._journal = JsonStateStore(spark, f"{output}/_progress/{job}")

    def unfinished(self, stage: str, dates: Sequence[date]) -> list[date]:
        """Return the ``dates`` for which ``stage`` has not completed."""
        completed_stages = self._journal.read()
        return [
            day
            for day in dates
            if stage not in completed_stages.get(day.isoformat(), [])
        ]

    def finish(self, stage: str, dates: Sequence[date]) -> None:
        """Mark ``stage`` as complete for ``dates``."""
        completed_stages = self._journal.read()
        for day in dates:
            completed_stages.setdefault(day.isoformat(), []).append(stage)
        self._journal.write(completed_stages)

    def forget(self, dates: Sequence[date]) -> None:
        """Reset the progress for ``dates`` so that all stages run again."""
        self._journal.write(
            self._journal.read() | {day.isoformat(): [] for day in dates}
        )
