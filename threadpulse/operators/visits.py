"""Match listed posts to the comment captures made within an hour of being listed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.links import is_post_link, thread_url
from threadpulse.operators.listings import ENTRY_KEY
from threadpulse.operators.partitioning import prepare_for_skew_join

# Durations in microseconds.
_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE

THREAD_KEY = ["run_date", "forum", "thread"]


def count_visits(entries: DataFrame, captures: DataFrame) -> DataFrame:
    """Count the captures of each listing entry's thread in the hour starting at ``seen_at``.

    Returns the count as ``n_captures`` and the earliest capture time as ``first_fetched_at``. A
    range join would pair every entry of a thread with every capture of it. Instead, the start and
    end of each interval are added as events to the thread's timeline, and the count is the
    difference between the running totals at those two events.
    """
    post_entries = (
        entries.filter(is_post_link(F.col("link")))
        .select(*ENTRY_KEY, "link", F.unix_micros("seen_at").alias("seen"))
        .distinct()
        .withColumn("thread", thread_url(F.col("link")))
    )
    # On timestamp ties, interval starts sort first and ends last, so both bounds are inclusive.
    boundary_events = (
        post_entries.select(*THREAD_KEY, "seen")
        .distinct()
        .selectExpr(
            "*",
            "0L AS n",
            f"stack(2, seen, -1, seen + {_MICROS_PER_HOUR}, 1) AS (instant, side)",
        )
    )
    fetch_events = (
        captures.withColumns(
            {"thread": F.col("link"), "instant": F.unix_micros("fetched_at")}
        )
        .groupBy(*THREAD_KEY, "instant")
        .agg(F.count_distinct("capture_id").alias("n"), F.lit(0).alias("side"))
    )
    interval_counts = (
        _scan_timelines(
            boundary_events.unionByName(fetch_events, allowMissingColumns=True)
        )
        .groupBy(*THREAD_KEY, "seen")
        .agg(
            F.expr("sum(side * so_far) AS n_captures"),
            F.min("next_fetch").alias("next_fetch"),
        )
    )
    return post_entries.join(
        prepare_for_skew_join(interval_counts), [*THREAD_KEY, "seen"]
    ).selectExpr(
        *ENTRY_KEY,
        "link",
        "n_captures",
        "if(n_captures > 0, timestamp_micros(next_fetch), NULL) AS first_fetched_at",
    )


def _scan_timelines(events: DataFrame) -> DataFrame:
    """Return boundary events with the running capture count (``so_far``) and ``next_fetch`` time.

    Windows are partitioned by minute so that a high-volume thread is processed in parallel. A
    per-minute aggregate supplies the count from earlier minutes and the next fetch in later ones.
    """
    minute_key = [*THREAD_KEY, "minute"]
    events = events.selectExpr(
        "*",
        f"instant div {_MICROS_PER_MINUTE} AS minute",
        "if(side = 0, instant, NULL) AS fetched",
    )

    thread_window = Window.partitionBy(*THREAD_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    minute_summary = (
        events.groupBy(*minute_key)
        .agg(F.sum("n").alias("n"), F.min("fetched").alias("fetched"))
        .select(
            *minute_key,
            F.sum("n").over(thread_window.orderBy("minute")).alias("earlier"),
            F.min("fetched")
            .over(thread_window.orderBy(F.desc("minute")))
            .alias("fetched_later"),
        )
    )
    minute_window = Window.partitionBy(*minute_key)
    running_totals = events.withColumns(
        {
            "n": F.sum("n").over(minute_window.orderBy("instant", "side")),
            "fetched": F.min("fetched").over(
                minute_window.orderBy(F.desc("instant"), F.desc("side"))
            ),
        }
    )
    return (
        running_totals.filter("side <> 0")
        .join(minute_summary, minute_key)
        .selectExpr(
            *THREAD_KEY,
            "seen",
            "side",
            "n + coalesce(earlier, 0) AS so_far",
            "coalesce(fetched, fetched_later) AS next_fetch",
        )
    )
