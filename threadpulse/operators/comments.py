"""Deduplicate comment captures and aggregate them per post.

A thread position may be captured several times; the latest capture is used, even if its body is
null. Captures can be heavily skewed toward one thread, so no operator here collects a whole
thread: rows are first aggregated by position or filtered to the few that are needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.arrays import (
    collect_in_order,
    smallest_missing_index,
    take_until_null,
)
from threadpulse.functions.text import join_comments
from threadpulse.operators.listings import POST_KEY
from threadpulse.operators.ranking import latest_per_key, top_n_per_group
from threadpulse.settings import DEFAULT_SETTINGS, Settings

RECENCY_COLUMNS = ("fetched_at", "capture_id")


def get_latest_comments(captures: DataFrame) -> DataFrame:
    """Return the latest ``body`` per post and ``pos``, dropping positions where it is null."""
    latest = latest_per_key(
        captures.filter("pos >= 1"), [*POST_KEY, "pos"], RECENCY_COLUMNS
    )
    return latest.filter(F.col("body").isNotNull()).select(*POST_KEY, "pos", "body")


def get_capture_texts(captures: DataFrame) -> DataFrame:
    """Return the non-null ``text`` of each distinct capture, including superseded captures."""
    return (
        captures.filter("body IS NOT NULL")
        .selectExpr("capture_id", "body AS text")
        .distinct()
    )


def get_distinct_texts(captures: DataFrame) -> DataFrame:
    """Return each distinct non-null ``text``, deduplicating repeats such as bot comments."""
    return captures.filter("body IS NOT NULL").selectExpr("body AS text").distinct()


def get_top_comments(
    captures: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each post's top comments by position with their ``rank``, skipping missing positions."""
    top = top_n_per_group(
        get_latest_comments(captures), POST_KEY, ["pos"], settings.comments_per_post
    )
    return top.select(*POST_KEY, "rank", "pos", "body")


def slot_columns(settings: Settings) -> list[str]:
    """Return the slot column names produced by `pivot_comment_slots`."""
    return [f"slot_{pos}" for pos in range(1, settings.comments_per_post + 1)]


def pivot_comment_slots(
    captures: DataFrame,
    settings: Settings,
    key_columns: Sequence[str] = tuple(POST_KEY),
    recency_columns: Sequence[str] = RECENCY_COLUMNS,
) -> DataFrame:
    """Pivot to one row per post, with a column for the latest capture of each leading position.

    Rows have a fixed width, and partial aggregates merge by taking the maximum of each slot.
    """
    capture_struct = f"struct({', '.join([*recency_columns, 'body'])})"
    slot_aggs = [
        F.expr(f"max(if(pos = {pos}, {capture_struct}, NULL)) AS {name}")
        for pos, name in enumerate(slot_columns(settings), start=1)
    ]
    return captures.groupBy(*key_columns).agg(*slot_aggs)


def merge_slots_to_array(posts: DataFrame, settings: Settings) -> DataFrame:
    """Replace the slot columns with a ``comments`` array, truncated at the first missing comment."""
    slots = slot_columns(settings)
    bodies = F.array(*(f"{slot}.body" for slot in slots))
    return posts.withColumn("comments", take_until_null(bodies)).drop(*slots)


def with_comments(
    posts: DataFrame, captures: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each post's leading ``comments`` up to the first gap, or an empty array if it has none.

    ``captures`` may also be comments parsed from pages, which have no forum or timestamp column.
    """
    join_keys = [name for name in POST_KEY if name in captures.columns]
    recency_columns = [name for name in RECENCY_COLUMNS if name in captures.columns]
    leading = captures.filter(F.col("pos").between(1, settings.comments_per_post))
    comment_lists = merge_slots_to_array(
        pivot_comment_slots(leading, settings, join_keys, recency_columns), settings
    )
    comments = F.coalesce("comments", F.array()).alias("comments")
    return posts.join(comment_lists, join_keys, "left").select(*posts.columns, comments)


def with_text(posts: DataFrame) -> DataFrame:
    """Add a ``text`` column that concatenates each post's ``comments``."""
    return posts.withColumn("text", join_comments(F.col("comments")))


def find_comment_gaps(
    captures: DataFrame, settings: Settings = DEFAULT_SETTINGS, block_size: int = 4096
) -> DataFrame:
    """Find each post's first missing position and count the comments lost by truncating there.

    Positions are bucketed into blocks; the first gap is in the first incomplete block.
    """
    limit = settings.comments_per_post
    body_flags = captures.select(
        *POST_KEY, "pos", *RECENCY_COLUMNS, F.col("body").isNotNull().alias("has_body")
    )
    positions = latest_per_key(
        body_flags, [*POST_KEY, "pos"], RECENCY_COLUMNS
    ).selectExpr(*POST_KEY, "if(has_body AND pos >= 1, pos, NULL) AS pos")
    block_stats = positions.groupBy(
        *POST_KEY, F.expr(f"(pos - 1) div {block_size} AS block")
    ).agg(
        F.count("pos").alias("n_present"),
        smallest_missing_index(F.collect_list((F.col("pos") - 1) % block_size)).alias(
            "gap"
        ),
        F.collect_list(F.when(F.col("pos") <= limit, F.col("pos"))).alias("leading"),
    )
    is_full = F.col("n_present") == block_size
    post_stats = block_stats.groupBy(*POST_KEY).agg(
        F.sum("n_present").alias("n_present"),
        smallest_missing_index(F.collect_list(F.when(is_full, F.col("block")))).alias(
            "open_block"
        ),
        F.min(F.when(~is_full, F.col("block") * block_size + F.col("gap"))).alias(
            "gap"
        ),
        F.flatten(F.collect_list("leading")).alias("leading"),
    )
    is_gap_in_open_block = F.floor(F.col("gap") / block_size) == F.col("open_block")
    first_missing = (
        F.when(is_gap_in_open_block, F.col("gap")).otherwise(
            F.col("open_block") * block_size
        )
        + 1
    )
    return post_stats.withColumn("first_missing", first_missing).selectExpr(
        *POST_KEY,
        "n_present",
        "first_missing",
        f"least(first_missing - 1, {limit}) AS n_kept",
        "bigint(size(filter(leading, pos -> pos > first_missing))) AS n_lost",
    )


def compute_forum_totals(posts: DataFrame) -> DataFrame:
    """Count posts and their ``comments`` per day and forum."""
    n_comments = F.size("comments")
    return posts.groupBy("run_date", "forum").agg(
        F.count("*").alias("n_posts"),
        F.count_if(n_comments == 0).alias("n_without_comments"),
        F.sum(n_comments).alias("n_comments"),
    )


def harvest_totals(posts: DataFrame) -> DataFrame:
    """Aggregate `compute_forum_totals` at each ``level``: 'forum', 'day' and 'all'.

    Unlike a rollup, this returns the 'all' row even if the input is empty.
    """
    count_columns = ["n_posts", "n_without_comments", "n_comments"]
    sum_aggs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns]
    forum_totals = compute_forum_totals(posts).withColumn("level", F.lit("forum"))
    daily_totals = (
        forum_totals.groupBy("run_date")
        .agg(*sum_aggs)
        .withColumn("level", F.lit("day"))
    )
    grand_total = forum_totals.agg(*sum_aggs).withColumn("level", F.lit("all"))
    return (
        forum_totals.unionByName(daily_totals, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
        .select("level", "run_date", "forum", *count_columns)
    )


def top_comment_churn(
    captures: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each post's top comments with those from its previous crawl date."""
    crawls = (
        get_top_comments(captures, settings)
        .groupBy(*POST_KEY)
        .agg(collect_in_order(F.col("body"), F.col("rank")).alias("bodies"))
    )
    history_window = Window.partitionBy("forum", "link").orderBy("run_date")
    lag_columns = {
        "previous_date": F.lag("run_date").over(history_window),
        "before": F.lag("bodies").over(history_window),
    }
    return (
        crawls.withColumns(lag_columns)
        .filter(F.col("previous_date").isNotNull())
        .selectExpr(
            *POST_KEY,
            "previous_date",
            "size(array_intersect(bodies, before)) AS n_kept",
            "size(array_except(bodies, before)) AS n_new",
            "size(array_except(before, bodies)) AS n_gone",
            "bodies = before AS unchanged",
        )
    )
