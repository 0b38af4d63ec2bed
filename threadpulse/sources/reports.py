"""Daily reports listing the links and scores of positive posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.delimited import parse_csv_fields
from threadpulse.functions.text import null_if_empty
from threadpulse.operators.calendar import with_run_date_from_file_name
from threadpulse.sources.day_folders import DailyPartitionedDataset, NumberedFileDataset

REPORT_COLUMNS = ("link", "result_score_double")

_PLAIN_DECIMAL_PATTERN = r"^-?\d+(?:\.\d+)?\z"


def get_daily_reports_dataset(output_dir: str) -> DailyPartitionedDataset:
    """Return the dataset of published CSV reports in ``<output_dir>/reports``."""
    schema = "link string, result_score_double double"
    header = ",".join(REPORT_COLUMNS)
    return NumberedFileDataset(
        f"{output_dir}/reports", "csv", schema, "results_{}.csv", blank=f"{header}\n"
    )


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of published report files into typed rows.

    Malformed lines never fail the job. A score that is missing, malformed or followed by extra
    fields becomes null, and a line with malformed quoting is used whole as the link. Files with no
    date in their name are skipped.
    """
    df = with_run_date_from_file_name(
        lines.filter("line_no > 1 AND line <> ''")
    ).filter("run_date IS NOT NULL")
    fields = F.col("fields")
    score = F.get(fields, 1)
    has_valid_score = (F.size(fields) == 2) & score.rlike(_PLAIN_DECIMAL_PATTERN)
    return df.withColumn(
        "fields", F.coalesce(parse_csv_fields(F.col("line")), F.array("line"))
    ).select(
        "file_name",
        "line_no",
        "run_date",
        null_if_empty(fields[0]).alias("link"),
        F.when(has_valid_score, score.try_cast("double")).alias("result_score_double"),
    )
