"""Date-partitioned outputs, so that a rerun overwrites only its own partitions."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F

from threadpulse.functions.days import (
    resolve_day_label,
    parse_date_prefix,
    day_label,
    run_date_in,
    format_day_label,
)
from threadpulse.operators.calendar import MissingInputError
from threadpulse.sources.tables import empty_table
from threadpulse.storage import exists, list_file_names, rename, write_small_file

# Standard CSV that round-trips any string: quotes are doubled and whitespace is not trimmed.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_read_options() -> dict[str, object]:
    """Return `CSV_OPTIONS` set to read an empty field as null and ``""`` as an empty string.

    Spark reads any value equal to ``nullValue`` as null, so it must never occur in the data.
    """
    return CSV_OPTIONS | {"nullValue": uuid.uuid4().hex}


@dataclass(frozen=True)
class DailyPartitionedDataset:
    """A dataset with one partition directory per day.

    Parquet tables are partitioned by ``run_date=yyyy-mm-dd``. User-facing CSV and text files are
    partitioned by ``day=dd_mm_yy``.

    Attributes:
        path: The root directory of the dataset.
        format: 'parquet', 'csv' or 'text'.
        schema: The DDL schema of the data files, excluding ``run_date``.
    """

    path: str
    format: str
    schema: str

    def folder_of(self, day: date) -> str:
        """Return the partition path for ``day``."""
        partition_name = (
            f"run_date={day.isoformat()}"
            if self._is_table
            else f"day={format_day_label(day)}"
        )
        return f"{self.path}/{partition_name}"

    def written(self, spark: SparkSession, days: Sequence[date]) -> list[date]:
        """Return the subset of ``days`` whose partitions exist."""
        return [day for day in days if exists(spark, self.folder_of(day))]

    def replace(
        self, df: DataFrame, days: Sequence[date], keep_empty: bool = True
    ) -> None:
        """Overwrite the partitions for ``days`` with their rows in ``df``, leaving other days as is.

        A day with no rows gets a zero-row file. If ``keep_empty`` is false, this happens only when
        its partition already exists. Rows with a null date go to Spark's default partition.
        """
        spark = df.sparkSession
        empty_df = empty_table(spark, self.schema)
        df = df.filter(run_date_in(days) | F.col("run_date").isNull())
        df = df.select("run_date", *empty_df.columns)
        if len(days) > 1:
            # Rebalance so that each task does not write a small file to every partition.
            df = df.hint("rebalance", "run_date")
        observation = Observation()
        df = df.observe(observation, F.collect_set("run_date").alias("days"))
        if not self._is_table:
            df = df.select(day_label(F.col("run_date")).alias("day"), *empty_df.columns)
        writer = self._writer(df).partitionBy(df.columns[0])
        writer.option("partitionOverwriteMode", "dynamic").save(self.path)

        empty_days = sorted(set(days) - set(observation.get["days"]))
        for day in empty_days if keep_empty else self.written(spark, empty_days):
            self._writer(empty_df).save(self.folder_of(day))

    def read(
        self, spark: SparkSession, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Read the partitions for ``days``, which must all exist, or every partition by default."""
        if days is None:
            paths = [self.path] if exists(spark, self.path) else []
        elif missing_days := sorted(set(days) - set(self.written(spark, days))):
            raise MissingInputError(f"folder in {self.path}", missing_days)
        else:
            paths = [self.folder_of(day) for day in sorted(set(days))]
        if not paths:
            return empty_table(spark, f"{self.schema}, run_date date")

        reader = self._reader(spark).option("basePath", self.path)
        if self._is_table:
            return reader.schema(f"{self.schema}, run_date date").load(paths)
        df = reader.schema(f"{self.schema}, day string").load(paths)
        run_date = (
            resolve_day_label(F.col("day"), days)
            if days
            else parse_date_prefix(F.col("day"))
        )
        return df.withColumn("run_date", run_date).drop("day")

    @property
    def _is_table(self) -> bool:
        return self.format == "parquet"

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = csv_read_options() if self.format == "csv" else {}
        return spark.read.format(self.format).options(**options)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = CSV_OPTIONS if self.format == "csv" else {}
        return df.write.format(self.format).options(**options).mode("overwrite")


@dataclass(frozen=True)
class NumberedFileDataset(DailyPartitionedDataset):
    """`DayFolders` whose files are named like a crawler's, such as ``28_02_24_links_0.csv``.

    A rerun writes the same names again, so that whoever loads its files replaces the earlier ones.

    Attributes:
        name: What follows the day in a file's name, with ``{}`` for its number.
        blank: The content of a file that a rerun has no more rows for.
    """

    name: str
    blank: str

    def replace(
        self, df: DataFrame, days: Sequence[date], keep_empty: bool = True
    ) -> None:
        spark = df.sparkSession
        file_glob = f"??_??_??_{self.name.format('*')}"
        previous_counts = {
            day: len(list_file_names(spark, self.folder_of(day), file_glob))
            for day in days
        }
        super().replace(df, days, keep_empty)
        for day in days:
            part_files = list_file_names(spark, self.folder_of(day), "part-*")
            for index, part_file in enumerate(part_files):
                rename(
                    spark, f"{self.folder_of(day)}/{part_file}", self._file(day, index)
                )
            for index in range(len(part_files), previous_counts[day]):
                write_small_file(spark, self._file(day, index), self.blank)

    def _file(self, day: date, index: int) -> str:
        return (
            f"{self.folder_of(day)}/{format_day_label(day)}_{self.name.format(index)}"
        )
