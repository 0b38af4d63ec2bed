"""Operators for listing entries: ``(run_date, forum, pos, link)`` rows that may have duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.functions import links
from threadpulse.functions.arrays import collect_in_order
from threadpulse.operators.calendar import get_run_dates, cross_join_forum_dates
from threadpulse.operators.ranking import latest_per_key, with_row_number

ENTRY_KEY = ["run_date", "forum", "pos"]
POST_KEY = ["run_date", "forum", "link"]


def _filter_eligible_entries(entries: DataFrame, forums: DataFrame) -> DataFrame:
    """Filter to post links in tracked forums and normalize ``link`` to the thread URL."""
    posts = entries.filter(links.is_post_link(F.col("link"))).join(
        forums, "forum", "semi"
    )
    return posts.withColumn("link", links.thread_url(F.col("link")))


def get_posts_to_crawl(entries: DataFrame, forums: DataFrame) -> DataFrame:
    """Deduplicate listed posts by thread URL, returning each post's ``first_pos`` in the listing."""
    return (
        _filter_eligible_entries(entries, forums)
        .groupBy(*POST_KEY)
        .agg(F.min("pos").alias("first_pos"))
    )


def get_eligible_links(entries: DataFrame, forums: DataFrame) -> DataFrame:
    """Deduplicate listed posts by thread URL, keeping each post's last entry in the listing."""
    return latest_per_key(
        _filter_eligible_entries(entries, forums), POST_KEY, ["pos"]
    ).select(
        *POST_KEY,
        "pos",
        links.post_code(F.col("link")).alias("post_code"),
        links.shown_comments(F.col("caption")).alias("shown_comments"),
    )


def assign_post_row_ids(entries: DataFrame, forums: DataFrame) -> DataFrame:
    """Assign each listed post a consecutive ``row_id`` in crawl order."""
    posts = (
        get_eligible_links(entries, forums)
        .select(*POST_KEY, "pos")
        .join(forums, "forum")
    )
    return with_row_number(posts, ["run_date", "ord", "forum", "pos"], "row_id").select(
        "row_id", *POST_KEY
    )


def build_link_lists(entries: DataFrame, forums: DataFrame) -> DataFrame:
    """Collect the ``links`` of each tracked forum and day in listing order, with their count.

    Each output row holds an entire listing. Use `pivot_links` for rows of bounded size.
    """
    link_lists = (
        entries.filter(F.col("link").isNotNull())
        .join(forums, "forum", "semi")
        .select(*ENTRY_KEY, "link")
        .distinct()
        .groupBy("run_date", "forum")
        .agg(collect_in_order(F.col("link"), F.col("pos")).alias("links"))
    )
    return (
        cross_join_forum_dates(forums, get_run_dates(entries))
        .join(link_lists, ["run_date", "forum"], "left")
        .withColumn("links", F.coalesce("links", F.array()))
        .select(
            "run_date",
            "forum",
            F.size("links").cast("bigint").alias("n_links"),
            "links",
        )
    )


def link_columns(width: int) -> list[str]:
    """Return the position column names for the wide format."""
    return [f"link_{i}" for i in range(width)]


def pivot_links(entries: DataFrame, width: int) -> DataFrame:
    """Pivot entries to a row per day and forum with a column per position.

    A listing longer than ``width`` is split across rows, identified by a zero-based ``band`` index.
    """
    pivot_keys = {
        "band": F.floor(F.col("pos") / width).cast("int"),
        "column": F.concat(F.lit("link_"), F.col("pos") % width),
    }
    return (
        entries.filter("link IS NOT NULL AND pos >= 0")
        .withColumns(pivot_keys)
        .groupBy("run_date", "forum", "band")
        .pivot("column", link_columns(width))
        .agg(F.first("link"))
    )
