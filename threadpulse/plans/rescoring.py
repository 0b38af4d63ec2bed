"""Rescore all published reports with a new sentiment lexicon, without re-extracting keywords."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.operators.calendar import get_run_dates
from threadpulse.operators.sentiment import (
    SCORE_COLUMN,
    compute_phrase_polarity,
    score_posts,
    site_posts,
)
from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.sources.day_folders import DailyPartitionedDataset
from threadpulse.sources.dictionaries import Dictionaries
from threadpulse.sources.reports import get_daily_reports_dataset
from threadpulse.storage import materialize


def keyword_table(output_dir: str) -> DailyPartitionedDataset:
    """Return the table of keywords and current scores per post in ``<output_dir>/keywords``.

    Posts without keywords are not stored.
    """
    schema = (
        f"post_id bigint, link string, keywords array<string>, {SCORE_COLUMN} double"
    )
    return DailyPartitionedDataset(f"{output_dir}/keywords", "parquet", schema)


def publish_with_keywords(
    posts: DataFrame,
    dictionaries: Dictionaries,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Publish a report for each run date in ``posts`` and store the keywords in `keyword_table`."""
    dates = get_run_dates(posts)
    table = keyword_table(output_dir)
    scored = score_posts(site_posts(posts, settings), dictionaries, settings)
    table.replace(scored.filter("keywords IS NOT NULL"), dates)
    get_daily_reports_dataset(output_dir).replace(
        table.read(posts.sparkSession, dates).filter(f"{SCORE_COLUMN} > 0"), dates
    )


def rescore_with_lexicon(
    lexicon: DataFrame,
    lemmas: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rescore all of `keyword_table` with a new ``lexicon`` and overwrite the reports that change.

    Returns the posts reported before or after rescoring, with ``old_score``, ``new_score``, and a
    ``change`` of 'added', 'withdrawn', 'rescored' or 'kept'. The stored scores are updated last, so
    retrying an interrupted run still detects which dates need to be republished.
    """
    posts = keyword_table(output_dir).read(lexicon.sparkSession)
    keywords = posts.select(
        "run_date", "post_id", F.explode("keywords").alias("keyword")
    )
    new_scores = (
        compute_phrase_polarity(keywords, lemmas, materialize(lexicon), settings)
        .groupBy("run_date", "post_id")
        .agg(F.sum("contribution").alias(SCORE_COLUMN))
    )
    old_posts = posts.withColumnRenamed(SCORE_COLUMN, "old_score")
    rescored = materialize(old_posts.join(new_scores, ["run_date", "post_id"]))
    old_score = F.col("old_score")
    new_score = F.col(SCORE_COLUMN)
    reported = rescored.filter((old_score > 0) | (new_score > 0))

    if changed_dates := get_run_dates(reported.filter(old_score != new_score)):
        get_daily_reports_dataset(output_dir).replace(
            rescored.filter(new_score > 0), changed_dates
        )
    if changed_dates := get_run_dates(rescored.filter(old_score != new_score)):
        keyword_table(output_dir).replace(rescored, changed_dates)

    change_type = (
        F.when(old_score <= 0, "added")
        .when(new_score <= 0, "withdrawn")
        .when(old_score != new_score, "rescored")
    )
    return reported.select(
        "post_id",
        "run_date",
        "link",
        old_score,
        new_score.alias("new_score"),
        change_type.otherwise("kept").alias("change"),
    )
