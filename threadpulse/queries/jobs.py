"""Publishing jobs, each run over all dates in its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions.days import day_label
from threadpulse.functions.links import thread_url
from threadpulse.learning import lexicon
from threadpulse.operators.calendar import (
    get_run_dates,
    filter_by_run_dates,
    with_run_date_from_file_name,
)
from threadpulse.operators.sentiment import SCORE_COLUMN
from threadpulse.plans import archive, harvest, insight, rescoring
from threadpulse.plans.daily import run_daily
from threadpulse.plans.registry import PostRegistry
from threadpulse.sources.data_folder import DataFolder
from threadpulse.sources.link_sheets import parse_sheet_lines
from threadpulse.sources.raw_files import load_table
from threadpulse.storage import make_scratch_path


def harvest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract post links from the tracked forums' listing pages and write them as link sheets."""
    data = DataFolder(spark, data_dir)
    output_path = make_scratch_path(spark, "links")
    pages, forums = data.tables("fetched_pages", "forums")
    return harvest.ingest_links(
        pages, forums, output_path, get_run_dates(pages), data.settings
    )


def harvest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first comments of each post in the input link sheets and write them as JSON."""
    data = DataFolder(spark, data_dir)
    output_path = make_scratch_path(spark, "comments")
    link_lines, pages, forums = data.tables("link_lines", "fetched_pages", "forums")
    links = parse_sheet_lines(link_lines)
    run_dates = get_run_dates(with_run_date_from_file_name(link_lines))
    posts = harvest.ingest_comments(
        links, pages, forums, output_path, run_dates, data.settings
    )
    return posts.drop("first_pos").withColumn("n_comments", F.size("comments"))


def harvest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the harvest stage, from fetched pages through link sheets to comment documents."""
    data = DataFolder(spark, data_dir)
    output_path = make_scratch_path(spark, "harvest")
    pages, forums = data.tables("fetched_pages", "forums")
    return harvest.run_harvest(pages, forums, output_path, settings=data.settings)


def prepare_post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the comment files into one text per post and write the texts as CSV."""
    files = DataFolder(spark, data_dir).table("comment_files")
    run_dates = get_run_dates(with_run_date_from_file_name(files))
    return insight.prepare_texts(
        files, make_scratch_path(spark, "texts"), run_dates
    ).drop("post_id")


def report_positive_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily reports of the posts with a positive keyword sentiment score."""
    data = DataFolder(spark, data_dir)
    output_path = make_scratch_path(spark, "report")
    posts = data.table("post_texts").select("post_id", "run_date", "link", "text")
    return insight.publish_reports(
        posts, data.dictionaries, output_path, get_run_dates(posts), data.settings
    )


def insight_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the insight stage on comment files: extract keywords, score sentiment and publish."""
    data = DataFolder(spark, data_dir)
    output_path = make_scratch_path(spark, "insight")
    files = data.table("comment_files")
    return insight.run_insight(
        files, data.dictionaries, output_path, settings=data.settings
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the harvest and insight stages end to end, from fetched pages to published reports."""
    data = DataFolder(spark, data_dir)
    output_path = make_scratch_path(spark, "daily")
    pages, forums = data.tables("fetched_pages", "forums")
    report = run_daily(
        pages, forums, data.dictionaries, output_path, settings=data.settings
    )
    return report.select("run_date", "forum", "link", SCORE_COLUMN)


def reload_harvest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the harvest stage, reload its output as raw crawler files, and report on each link."""
    data = DataFolder(spark, data_dir)
    harvest_path = make_scratch_path(spark, "harvest")
    harvest.run_harvest(
        *data.tables("fetched_pages", "forums"), harvest_path, settings=data.settings
    )
    reloaded_data = DataFolder(spark, make_scratch_path(spark, "loaded"))
    load_table(spark, reloaded_data.path, "link_lines", f"{harvest_path}/link_sheets")
    load_table(
        spark, reloaded_data.path, "comment_files", f"{harvest_path}/comments_json"
    )

    link_lines, files = reloaded_data.tables("link_lines", "comment_files")
    run_dates = get_run_dates(with_run_date_from_file_name(files))
    output_path = make_scratch_path(spark, "insight")
    texts = insight.prepare_texts(files, output_path, run_dates)
    report = insight.publish_reports(
        texts, data.dictionaries, output_path, run_dates, data.settings
    )
    posts = texts.join(report.select("post_id", SCORE_COLUMN), "post_id", "left")
    return (
        parse_sheet_lines(link_lines)
        .withColumn("thread", thread_url(F.col("link")))
        .join(
            posts.withColumnRenamed("link", "thread"),
            ["run_date", "forum", "thread"],
            "left",
        )
        .select("run_date", "forum", "pos", "link", "text", SCORE_COLUMN)
    )


def report_from_comment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily reports from the link and comment tables and write them as a table."""
    data = DataFolder(spark, data_dir)
    output_path = make_scratch_path(spark, "report")
    tables = data.tables("post_links", "post_comments", "forums")
    return insight.build_report_from_tables(
        *tables, data.dictionaries, output_path, settings=data.settings
    )


def rerun_overwrite_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import published reports, overwrite the rescored dates, and return the full archive."""
    data = DataFolder(spark, data_dir)
    output_path = make_scratch_path(spark, "rerun")
    archive.import_reports(data.table("report_lines"), output_path)
    archive.rerun_days(
        data.table("post_texts"), data.dictionaries, output_path, data.settings
    )
    return (
        archive.archive_table(output_path)
        .read(spark)
        .select("run_date", "link", SCORE_COLUMN, "origin")
    )


def rescore_after_lexicon_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the lexicon with words learned from verdicts, rescore, and return the report diff."""
    data = DataFolder(spark, data_dir)
    output_path = make_scratch_path(spark, "rescore")
    posts, stop_words = data.tables("post_texts", "stop_words")
    rescoring.publish_with_keywords(
        posts, data.dictionaries, output_path, data.settings
    )
    learned_lexicon = lexicon.to_sentiment_lexicon(
        lexicon.learn_lexicon_from_verdicts(posts, stop_words, data.lemmas)
    )
    extended_lexicon = lexicon.extend_lexicon(data.lexicon, learned_lexicon)
    return rescoring.rescore_with_lexicon(
        extended_lexicon, data.lemmas, output_path, data.settings
    )


def backfill_missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill reports for dates that have comment files but no published report."""
    data = DataFolder(spark, data_dir)
    output_path = make_scratch_path(spark, "backfill")
    files, report_lines = data.tables("comment_files", "report_lines")
    published_dates = archive.get_published_days(report_lines)
    return archive.backfill(
        files, published_dates, data.dictionaries, output_path, data.settings
    )


def latest_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report for the run date of the most recently written comment file."""
    data = DataFolder(spark, data_dir)
    output_path = make_scratch_path(spark, "latest")
    files = data.table("comment_files")
    report = insight.publish_latest_report(
        files, data.dictionaries, output_path, data.settings
    )
    day_label_col = day_label(F.col("run_date")).alias("day_label")
    return report.select(
        "file_id", "forum", "link", "run_date", day_label_col, SCORE_COLUMN
    )


def upsert_post_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load links from all earlier run dates into the registry, then upsert the latest date."""
    links = DataFolder(spark, data_dir).table("post_links")
    run_dates = get_run_dates(links)
    registry = PostRegistry(spark, make_scratch_path(spark, "registry"))
    registry.merge(filter_by_run_dates(links, run_dates[:-1]))
    registry.merge(filter_by_run_dates(links, run_dates[-1:]))
    return registry.read()
