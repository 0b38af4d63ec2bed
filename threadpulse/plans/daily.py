"""Resumable end-to-end daily pipeline: the harvest job followed by the insight job."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from threadpulse.operators.calendar import resolve_run_dates
from threadpulse.plans import harvest, insight
from threadpulse.plans.progress import ProgressTracker
from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.sources.dictionaries import Dictionaries
from threadpulse.sources.link_sheets import read_link_sheets

log = logging.getLogger(__name__)


def run_daily(
    pages: DataFrame,
    forums: DataFrame,
    dictionaries: Dictionaries,
    output: str,
    run_dates: Sequence[date] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    rerun: bool = False,
) -> DataFrame:
    """Run all stages, from fetched pages to reports, for ``run_dates`` or all dates in ``pages``.

    Each stage reads the previous stage's output for the same run date, regardless of wall-clock
    time. Stages completed by an earlier run are skipped. Set ``rerun`` to run them again, for
    example after more pages have arrived. Returns the `insight.report_table` rows for those dates.
    """
    spark = pages.sparkSession

    def run_links_stage(dates: Sequence[date]) -> None:
        harvest.ingest_links(pages, forums, output, dates, settings)

    def run_comments_stage(dates: Sequence[date]) -> None:
        entries = read_link_sheets(spark, dates, output)
        harvest.ingest_comments(entries, pages, forums, output, dates, settings)

    def run_report_stage(dates: Sequence[date]) -> None:
        insight.publish_harvested_reports(spark, dictionaries, output, dates, settings)

    all_dates = resolve_run_dates(pages, run_dates, "fetched pages")
    progress = ProgressTracker(spark, output, "daily")
    if rerun:
        progress.forget(all_dates)
    for stage, run_stage in {
        "links": run_links_stage,
        "comments": run_comments_stage,
        "report": run_report_stage,
    }.items():
        if pending_dates := progress.unfinished(stage, all_dates):
            log.info(
                "stage %s: %d of %d days to do",
                stage,
                len(pending_dates),
                len(all_dates),
            )
            run_stage(pending_dates)
            progress.finish(stage, pending_dates)
    return insight.report_table(output).read(spark, all_dates)
