"""A merge-on-read Parquet table with one row per key and support for upserts."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadpulse.sources.tables import empty_table
from threadpulse.storage import JsonStateStore, list_file_names


class UpsertTable:
    """Upserts on plain Parquet, without rewriting the table for every small change.

    ``aggregate_fn`` reduces rows with the table's schema to one row per key, using aggregates such
    as sum or max. A merge writes a new part and then commits it to the journal, so readers see the
    previous snapshot until the merge completes. Parts covering the same number of merges are
    compacted on write, which keeps both the part count and the write amplification logarithmic.

    Parts that the journal no longer references are retained for in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._combine = aggregate_fn
        self._journal = JsonStateStore(spark, f"{path}/_journal")

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        parts = self._journal.read().get("parts", [])
        df = self._read_parts(parts)
        return self._combine(df) if len(parts) > 1 else df

    def merge(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``updates_df``, which must have one row per key.

        Streaming callers pass ``batch_id`` to make replayed micro-batches idempotent.
        """
        state = self._journal.read()
        last_batch_id = state.get("last_batch", -1)
        if batch_id is not None and batch_id <= last_batch_id:
            return

        retained_parts = state.get("parts", [])
        parts_to_compact = []
        merge_count = 1
        while retained_parts and retained_parts[-1]["merges"] <= merge_count:
            parts_to_compact.append(retained_parts.pop())
            merge_count += parts_to_compact[-1]["merges"]
        df = self._read_parts(parts_to_compact).unionByName(updates_df)
        new_part = {"folder": f"part-{uuid.uuid4().hex}", "merges": merge_count}
        (self._combine(df) if parts_to_compact else df).write.parquet(
            f"{self._path}/{new_part['folder']}"
        )
        self._journal.write(
            {
                "parts": [*retained_parts, new_part],
                "last_batch": last_batch_id if batch_id is None else batch_id,
            }
        )

    def superseded_parts(self) -> list[str]:
        """Return the paths of parts that new readers do not need and can be deleted between merges."""
        active_dirs = {part["folder"] for part in self._journal.read().get("parts", [])}
        all_dirs = list_file_names(self._spark, self._path, "part-*")
        return [f"{self._path}/{name}" for name in all_dirs if name not in active_dirs]

    def _read_parts(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return empty_table(self._spark, self._schema)
        paths = [f"{self._path}/{part['folder']}" for part in parts]
        return self._spark.read.schema(self._schema).parquet(*paths)
