"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threadpulse.learning import lexicon, verdicts
from threadpulse.operators.calendar import (
    get_run_dates,
    resolve_run_dates,
    filter_by_run_dates,
    with_run_date_from_file_name,
)
from threadpulse.plans import archive, rescoring
from threadpulse.plans.daily import run_daily
from threadpulse.plans.harvest import run_harvest
from threadpulse.plans.insight import (
    build_report_from_tables,
    publish_harvested_reports,
    publish_latest_report,
    run_insight,
)
from threadpulse.plans.registry import PostRegistry
from threadpulse.plans.vocabulary import write_daily_sketches
from threadpulse.queries.catalog import get_all_queries
from threadpulse.settings import Settings
from threadpulse.sources.data_folder import DataFolder
from threadpulse.sources.dictionaries import parse_lexicon, write_lexicon
from threadpulse.sources.raw_files import load_table, read_concatenated_lines
from threadpulse.sources.reports import get_daily_reports_dataset
from threadpulse.streaming.captures import (
    CaptureIngestJob,
    DeliveryMonitorJob,
    ForumSentimentJob,
    PostTextsJob,
)
from threadpulse.streaming.files import FileReportsJob
from threadpulse.streaming.job import StreamJob
from threadpulse.streaming.posts import KeywordTrendsJob, PositivePostsJob
from threadpulse.streaming.visits import VisitCountsJob, union_crawl_events


@dataclass(frozen=True)
class Run:
    """Context for one CLI invocation: input data, settings and parsed arguments."""

    data: DataFolder
    settings: Settings
    args: Namespace

    @property
    def spark(self) -> SparkSession:
        return self.data.spark

    @property
    def output(self) -> str:
        return self.args.output

    @property
    def dates(self) -> list[date] | None:
        return self.args.date

    def on_dates(self, table: str) -> DataFrame:
        """Read a table filtered to the requested run dates, each of which must have rows."""
        df = self.data.table(table)
        return filter_by_run_dates(
            df, resolve_run_dates(df, self.dates, f"rows in {table}")
        )


STREAMS: dict[str, Callable[[Run], tuple[StreamJob, DataFrame]]] = {
    "captures": lambda run: (
        CaptureIngestJob(run.spark, run.output),
        run.data.stream("post_comments"),
    ),
    "deliveries": lambda run: (
        DeliveryMonitorJob(run.spark, run.output),
        run.data.stream("post_comments"),
    ),
    "post-texts": lambda run: (
        PostTextsJob(run.spark, run.output, run.settings),
        run.data.stream("post_comments"),
    ),
    "forum-mood": lambda run: (
        ForumSentimentJob(
            run.spark, run.output, run.data.lemmas, run.data.lexicon, run.settings
        ),
        run.data.stream("post_comments"),
    ),
    "positive-posts": lambda run: (
        PositivePostsJob(run.spark, run.output, run.data.dictionaries, run.settings),
        run.data.stream("post_texts"),
    ),
    "keyword-trends": lambda run: (
        KeywordTrendsJob(
            run.spark, run.output, run.data.table("stop_words"), run.settings
        ),
        run.data.stream("post_texts"),
    ),
    "file-reports": lambda run: (
        FileReportsJob(run.spark, run.output, run.data.dictionaries, run.settings),
        run.data.stream("comment_files"),
    ),
    "visits": lambda run: (
        VisitCountsJob(run.spark, run.output),
        union_crawl_events(
            run.data.stream("post_links"), run.data.stream("post_comments")
        ),
    ),
}


def load(run: Run) -> None:
    """Load raw files into one of the input tables."""
    load_table(run.spark, run.data.path, run.args.table, run.args.source)


def daily(run: Run) -> None:
    """Run the harvest and report stages, resuming after the last completed stage."""
    inputs = *run.data.tables("fetched_pages", "forums"), run.data.dictionaries
    run_daily(*inputs, run.output, run.dates, run.settings, run.args.rerun)


def harvest(run: Run) -> None:
    """Extract link sheets and comment documents from fetched pages."""
    run_harvest(
        *run.data.tables("fetched_pages", "forums"), run.output, run.dates, run.settings
    )


def report(run: Run) -> None:
    """Publish reports for dates already harvested into the same output folder."""
    publish_harvested_reports(
        run.spark, run.data.dictionaries, run.output, run.dates, run.settings
    )


def insight(run: Run) -> None:
    """Build reports from delivered comment files."""
    files = run.data.table("comment_files")
    run_insight(files, run.data.dictionaries, run.output, run.dates, run.settings)


def latest(run: Run) -> None:
    """Publish the report for the run date of the most recently written comment file."""
    files = run.data.table("comment_files")
    publish_latest_report(files, run.data.dictionaries, run.output, run.settings)


def backfill(run: Run) -> None:
    """Backfill dates that have comment files but no report in the output or the archive."""
    files = run.data.table("comment_files")
    reports = get_daily_reports_dataset(run.output)
    published_dates = reports.written(
        run.spark, get_run_dates(with_run_date_from_file_name(files))
    )
    if run.data.has("report_lines"):
        published_dates += archive.get_published_days(run.data.table("report_lines"))
    archive.backfill(
        files, published_dates, run.data.dictionaries, run.output, run.settings
    )


def report_table(run: Run) -> None:
    """Build a report table from the link and comment tables."""
    tables = run.data.tables("post_links", "post_comments", "forums")
    build_report_from_tables(
        *tables, run.data.dictionaries, run.output, run.dates, run.settings
    )


def import_reports(run: Run) -> None:
    """Import reports from the report_lines table into a single typed archive."""
    archive.import_reports(run.data.table("report_lines"), run.output)


def rescore(run: Run) -> None:
    """Rescore post texts, e.g. after a dictionary change, and update the archive."""
    archive.rerun_days(
        run.on_dates("post_texts"), run.data.dictionaries, run.output, run.settings
    )


def publish(run: Run) -> None:
    """Publish reports from post texts and save their keywords for later rescoring."""
    posts = run.on_dates("post_texts")
    rescoring.publish_with_keywords(
        posts, run.data.dictionaries, run.output, run.settings
    )


def adopt(run: Run) -> None:
    """Rescore the keywords saved by 'publish' with a new lexicon and overwrite changed reports."""
    new_lexicon = parse_lexicon(read_concatenated_lines(run.spark, run.args.lexicon))
    if run.args.extend:
        new_lexicon = lexicon.extend_lexicon(run.data.lexicon, new_lexicon)
    changes = rescoring.rescore_with_lexicon(
        new_lexicon, run.data.lemmas, run.output, run.settings
    )
    changes.groupBy("change").count().show()


def register(run: Run) -> None:
    """Upsert post links into the post registry."""
    PostRegistry(run.spark, run.output).merge(run.on_dates("post_links"))


def sketch(run: Run) -> None:
    """Write a compact vocabulary sketch per forum and day."""
    write_daily_sketches(
        *run.data.tables("post_comments", "stop_words"), run.output, run.dates
    )


def learn(run: Run) -> None:
    """Train a model and a sentiment lexicon on verdict labels and save to a new output folder."""
    posts, stop_words = run.data.tables("post_texts", "stop_words")
    verdicts.train_and_evaluate(posts, run.output)
    learned_lexicon = lexicon.learn_lexicon_from_verdicts(
        posts, stop_words, run.data.lemmas
    )
    write_lexicon(
        lexicon.to_sentiment_lexicon(learned_lexicon), f"{run.output}/lexicon"
    )


def predict(run: Run) -> None:
    """Predict the verdict for each post with a saved model."""
    model = verdicts.VerdictModel.load(run.spark, run.args.model)
    verdicts.write_daily_predictions(model, run.on_dates("post_texts"), run.output)


def stream(run: Run) -> None:
    """Run a streaming job. Each job needs its own output folder."""
    job, stream_df = STREAMS[run.args.job](run)
    job.start(stream_df, run.args.every).awaitTermination()


def query(run: Run) -> None:
    """Run a predefined query and show its first rows or save the full result."""
    result = get_all_queries()[run.args.name](run.spark, run.data.path)
    if run.output:
        result.write.parquet(run.output)
    else:
        result.show(truncate=80)
