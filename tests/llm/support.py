"""Helpers for building small test corpora from synthetic words."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.tables import make_df

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row node block bytes rank count size number first end token address winner space digest shard "
    "copies features draw pieces each step target targets example n_turns group tile fingerprint "
    "component_id leaks secrets score licenses rule verdict offset sequence_id kept n_links"
).split()

_SYLLABLES = "ka lo mi ren tu sha vo pel di an ös ñe".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(seed: int, count: int = 120) -> str:
    return " ".join(words(seed, count))


def make_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def reference_component_ids(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest id in each node's connected component. Edges are pairs of indices."""
    components = [{index} for index in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for member in components[dst]:
                components[member] = components[src]
    return [min(ids[member] for member in component) for component in components]
