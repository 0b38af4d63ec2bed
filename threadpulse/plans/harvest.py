"""Harvest job: ingest fetched pages into daily link sheets and comment documents."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from threadpulse.operators.calendar import (
    resolve_run_dates,
    cross_join_forum_dates,
    filter_by_run_dates,
)
from threadpulse.operators.comments import compute_forum_totals, with_comments
from threadpulse.operators.listings import get_posts_to_crawl
from threadpulse.operators.pages import extract_listing_links, extract_thread_comments
from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.sources.comment_files import write_documents
from threadpulse.sources.day_folders import DailyPartitionedDataset
from threadpulse.sources.link_sheets import write_link_sheets
from threadpulse.storage import materialize

log = logging.getLogger(__name__)


def ingest_links(
    pages: DataFrame,
    forums: DataFrame,
    output_dir: str,
    dates: Sequence[date],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the post links from the followed forums' listings to link sheets and read them back."""
    return write_link_sheets(
        extract_listing_links(filter_by_run_dates(pages, dates), forums, settings),
        dates,
        output_dir,
    )


def ingest_comments(
    entries: DataFrame,
    pages: DataFrame,
    forums: DataFrame,
    output_dir: str,
    dates: Sequence[date],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the first comments of every listed post as nested JSON and return the posts.

    Also writes link, post and comment counts per forum to ``<output_dir>/harvest_counts``.
    """
    entries = filter_by_run_dates(entries, dates)
    listed_posts = get_posts_to_crawl(entries, forums)
    comments = extract_thread_comments(
        filter_by_run_dates(pages, dates), settings, listed_posts
    )
    posts = materialize(with_comments(listed_posts, comments, settings))
    write_documents(posts, forums, dates, output_dir)
    _write_harvest_counts(entries, posts, forums, output_dir, dates)
    return posts


def run_harvest(
    pages: DataFrame,
    forums: DataFrame,
    output_dir: str,
    run_dates: Sequence[date] | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest links and comments into ``output_dir`` for ``run_dates`` or all dates in ``pages``.

    Returns the posts, each with up to ``settings.comments_per_post`` comments. Every step
    overwrites whole daily partitions, so a failed or interrupted run is safe to retry.
    """
    dates = resolve_run_dates(pages, run_dates, "fetched pages")
    entries = ingest_links(pages, forums, output_dir, dates, settings)
    return ingest_comments(entries, pages, forums, output_dir, dates, settings)


def harvest_counts(output_dir: str) -> DailyPartitionedDataset:
    """Return the table of link, post and comment counts per forum and run date."""
    schema = "forum string, n_links bigint, n_posts bigint, n_comments bigint"
    return DailyPartitionedDataset(f"{output_dir}/harvest_counts", "csv", schema)


def _write_harvest_counts(
    entries: DataFrame,
    posts: DataFrame,
    forums: DataFrame,
    output_dir: str,
    dates: Sequence[date],
) -> None:
    join_keys = ["run_date", "forum"]
    link_counts = entries.groupBy(*join_keys).agg(F.count("*").alias("n_links"))
    counts = (
        cross_join_forum_dates(forums, dates)
        .join(link_counts, join_keys, "left")
        .join(compute_forum_totals(posts), join_keys, "left")
        .fillna(0)
    )
    observation = Observation()
    metrics = (
        F.expr(f"coalesce(sum({col_name}), 0) AS {col_name}")
        for col_name in ("n_links", "n_comments")
    )
    harvest_counts(output_dir).replace(counts.observe(observation, *metrics), dates)
    if dates:
        log.info(
            "harvested %(n_links)d links and %(n_comments)d comments", observation.get
        )
