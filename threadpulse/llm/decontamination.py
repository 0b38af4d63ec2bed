"""Detect benchmark contamination in documents using an exact inverted index of shingles.

The index uses prefix filtering: a window that is similar enough to an item must contain one of the
item's highest-weight shingles. These are looked up at every word position of a document, and all
windows around a match are verified against the actual words. The corpus is scanned once per
benchmark partition.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.arrays import (
    iter_batch_slices,
    sizes_to_offsets,
    flatten_string_bytes,
    sizes_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    find_true_runs,
)
from threadpulse.llm.hashing import hash_ngrams, hash_spans
from threadpulse.llm.pigeonhole import (
    FINGERPRINT_BITS,
    to_bit_matrix,
    generate_flip_masks,
)
from threadpulse.llm.tasks import hash_bucket, map_texts, cache_per_worker
from threadpulse.operators.partitioning import as_lookup
from threadpulse.storage import materialize

# Larger benchmarks are split into partitions of about this size, each broadcast for its own scan.
PART_BYTES = 8 * 1024 * 1024
_MATCH_BATCH_SIZE = 256 * 1024
# Fixed-point unit for weight bounds, which are rounded conservatively to avoid false negatives.
_WEIGHT_UNIT = 2.0**-30
_BLOCKS, _BLOCK_BITS = 4, 16

# In scripts without spaces, each character is a word. Non-ASCII punctuation and symbols split words.
_NON_ASCII_BREAK_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pM\pN]"
)
_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, similarity: double, first_word: int, end_word: int>>"
)
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "similarity": pa.float64(),
            "first_word": pa.int32(),
            "end_word": pa.int32(),
        }
    )
)


def with_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``leaks``, listing the ``benchmark`` items ``(item_id, text)`` found in each ``text``.

    Words are case-insensitive runs of letters and digits, so punctuation and whitespace are
    ignored. A leak is a window with the same word count as the item whose weighted Jaccard
    ``similarity`` to it, computed over shingles, is at least ``min_similarity``. Each shingle is
    weighted by the inverse of the number of items containing it, which down-weights shared
    templates. Each item is listed once, ordered by ``item_id``, with its earliest best-scoring
    window ``[first_word, end_word)``.

    The search is exact: however an item was edited, the result equals a brute-force comparison
    with all windows. Windows are truncated at both ends of a text, so an excerpt can count as a
    leak, and each row's result is independent of other rows.

    Null and empty texts have no leaks, and items shorter than one shingle never match. Duplicate
    rows and items are safe. An existing ``leaks`` column is replaced; all others are preserved.
    """
    spark, text = docs.sparkSession, F.col("text")

    def build_leaks_column(items: list[tuple], doc_freqs: dict[bytes, int]) -> Column:
        get_index = cache_per_worker(
            spark, _ItemIndex, items, doc_freqs, shingle_words, min_similarity
        )
        return map_texts(lambda texts: get_index().leaks(texts), text, _LEAKS_SCHEMA)

    first_col, *other_cols = starmap(
        build_leaks_column, _partition_benchmark(benchmark, shingle_words, part_bytes)
    )
    input_df = docs.drop("leaks")
    digest = F.sha2(text, 256).alias("digest")
    result = input_df.select(
        F.struct(input_df["*"]).alias("row"), digest, first_col.alias("leaks")
    )
    if other_cols:
        scans = (
            docs.select(digest, F.explode(leaks).alias("leak")) for leaks in other_cols
        )
        by_digest = reduce(DataFrame.union, scans).groupBy("digest")
        other_leaks = materialize(by_digest.agg(F.collect_set("leak").alias("more")))
        result = result.join(as_lookup(other_leaks), "digest", "left")
        result = result.withColumn(
            "leaks", F.concat("leaks", F.coalesce("more", F.array()))
        )
    return result.select("row.*", F.sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop rows in which `with_benchmark_leaks` finds a leak, preserving all input columns."""
    texts = docs.select("text", F.struct(docs["*"]).alias("row"))
    annotated = with_benchmark_leaks(texts, benchmark, **options)
    return annotated.filter("size(leaks) = 0").select("row.*")


def _partition_benchmark(
    benchmark: DataFrame, shingle_words: int, part_bytes: int
) -> Iterator[tuple[list[tuple], dict[bytes, int]]]:
    """Yield each partition's items and the document frequencies of their non-unique shingles."""
    items = (
        benchmark.filter(F.col("text").isNotNull())
        .select(
            F.col("item_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
        )
        .distinct()
    )
    num_parts = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / part_bytes
    )
    items = items.withColumn("part", hash_bucket(num_parts, "text"))

    def extract_distinct_shingles(texts: pa.Array) -> pa.Array:
        tokens = _TokenizedTexts(texts.to_pylist(), shingle_words)
        shingles = [
            list(set(tokens.shingles(*span))) for span in pairwise(tokens.bounds)
        ]
        return pa.array(shingles, pa.list_(pa.binary()))

    shingles = map_texts(extract_distinct_shingles, F.col("text"), "array<binary>")
    shared_shingles = materialize(
        items.select("part", F.explode(shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.collect_set("part").alias("parts"))
        .filter("holders > 1")
    )
    for part in range(num_parts):
        part_items = (
            items.filter(F.col("part") == part).select("item_id", "text").collect()
        )
        doc_freqs = (
            shared_shingles.filter(F.array_contains("parts", part))
            .drop("parts")
            .collect()
        )
        yield list(map(tuple, part_items)), {
            bytes(shingle): count for shingle, count in doc_freqs
        }


def window_fingerprints(
    features: np.ndarray, window_sizes: list[int]
) -> Iterator[np.ndarray]:
    """For each window size, yield the SimHash of every sliding window of feature hashes."""
    counter_dtype = np.min_scalar_type(max(window_sizes))
    votes = np.zeros((len(features) + 1, FINGERPRINT_BITS), counter_dtype)
    votes[1:] = to_bit_matrix(features)
    # Sum several packed counters per uint64. Carries cancel when two prefix sums are subtracted.
    prefix_sums = votes.view(np.uint64).cumsum(axis=0)
    for size in window_sizes:
        majority = (prefix_sums[size:] - prefix_sums[:-size]).view(
            counter_dtype
        ) > size // 2
        yield np.packbits(majority, bitorder="little").view(np.uint64)


class MultiIndex:
    """Multi-index hashing for Hamming radius search (Norouzi, Punjani and Fleet, 2012).

    If two fingerprints differ in at most ``radius`` bits, one of their four blocks differs in at
    most ``radius // 4``. Each fingerprint is indexed under every block value within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = generate_flip_masks(
            list(range(_BLOCK_BITS)), radius // _BLOCKS
        ).view(np.int64)
        keys = (self._keys(fingerprints)[:, None] ^ flip_masks).ravel()
        self._filed = (keys.argsort() // (_BLOCKS * len(flip_masks))).astype(np.int32)
        bucket_sizes = np.bincount(keys, minlength=_BLOCKS << _BLOCK_BITS)
        self._bounds = sizes_to_offsets(bucket_sizes).astype(np.int32)
        self._is_filled = bucket_sizes > 0

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query and stored indices of all pairs within the radius. Pairs may repeat."""
        keys = self._keys(queries)
        probes = np.flatnonzero(self._is_filled.take(keys))
        starts = self._bounds[keys[probes]]
        sizes = self._bounds[keys[probes] + 1] - starts
        query_idx = (probes // _BLOCKS).repeat(sizes)
        stored_idx = self._filed[concat_ranges(starts, sizes)]
        in_radius = (
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[stored_idx])
            <= self._radius
        )
        return query_idx[in_radius], stored_idx[in_radius]

    @staticmethod
    def _keys(fingerprints: np.ndarray) -> np.ndarray:
        keys = fingerprints.view(np.uint16).astype(np.int64)
        for block in range(1, _BLOCKS):
            keys[block::_BLOCKS] += block << _BLOCK_BITS
        return keys


class _TokenizedTexts:
    """The concatenated words of a batch of texts, with a shingle hash for each word position."""

    def __init__(self, texts: list[str], shingle_words: int) -> None:
        casefolded = pa.array(
            [text.casefold() + " " for text in texts], pa.large_string()
        )
        self._data, offsets = flatten_string_bytes(
            pc.replace_substring_regex(casefolded, _NON_ASCII_BREAK_PATTERN, r" \1 ")
        )
        self._starts, self._ends = find_true_runs(_IS_WORD_BYTE.take(self._data))
        self._length = shingle_words
        self.bounds = np.searchsorted(self._starts, offsets)
        self.hashes = hash_ngrams(
            hash_spans(self._data, self._starts, self._ends), shingle_words
        )

    def shingles(self, start_word: int, end_word: int) -> list[bytes]:
        """Return the shingles in the word range ``[start_word, end_word)``, in order."""
        spans = zip(
            self._starts[start_word:end_word].tolist(),
            self._ends[start_word:end_word].tolist(),
        )
        words = [self._data[start:stop].tobytes() for start, stop in spans]
        return list(
            map(b" ".join, zip(*(words[offset:] for offset in range(self._length))))
        )


class _ItemIndex:
    """Inverted index of one benchmark partition, keyed by each item's highest-weight shingles.

    A leak shares at least ``min_similarity`` of an item's total weight. The lowest-weight shingles
    whose combined weight is below that threshold cannot produce a leak alone, so the item is not
    indexed under them.
    """

    def __init__(
        self,
        items: list[tuple],
        doc_freqs: dict[bytes, int],
        shingle_words: int,
        min_similarity: float,
    ) -> None:
        self._ids = [item_id for item_id, _ in items]
        self._words = tokens = _TokenizedTexts(
            [text for _, text in items], shingle_words
        )
        self._holders = doc_freqs
        self._shingle_words = shingle_words
        self._min_similarity = min_similarity
        self._sizes = np.maximum(np.diff(tokens.bounds) - shingle_words + 1, 0)
        hashes = tokens.hashes[concat_ranges(tokens.bounds[:-1], self._sizes)]
        self._hashes, hash_idx = np.unique(hashes, return_inverse=True)
        self._weights = np.zeros(len(self._hashes), np.int64)
        self._needed = np.zeros(len(items), np.int64)
        is_key = np.zeros(len(hashes), bool)
        for item_idx, (start, end) in enumerate(
            pairwise(sizes_to_offsets(self._sizes).tolist())
        ):
            counts = np.array(
                [doc_freqs.get(shingle, 1) for shingle in self._shingles(item_idx)]
            )
            weights = np.ceil(1 / _WEIGHT_UNIT / counts).astype(np.int64)
            np.maximum.at(self._weights, hash_idx[start:end], weights)
            self._needed[item_idx] = int(min_similarity * (weights - 1).sum())
            order = weights.argsort(kind="stable")
            is_key[start + order] = weights[order].cumsum() >= self._needed[item_idx]
        keys, self._filed = np.unique(
            np.stack([hash_idx, sizes_to_parent_indices(self._sizes)])[:, is_key],
            axis=1,
        )
        self._bounds = sizes_to_offsets(np.bincount(keys, minlength=len(self._hashes)))
        # Prefilter with a sparse table of hash prefixes so most shingles skip the binary search.
        self._shift = FINGERPRINT_BITS - (len(self._hashes).bit_length() + 4)
        self._is_filled = np.zeros(1 << (FINGERPRINT_BITS - self._shift), bool)
        self._is_filled[self._hashes >> self._shift] = True

    def leaks(self, texts: pa.Array) -> pa.Array:
        """For each text, return the earliest best-scoring window of every item it contains."""
        tokens = _TokenizedTexts(texts.to_pylist(), self._shingle_words)
        best_ranks: list[dict] = [{} for _ in range(len(texts))]
        for text_idx, item_idx, *match_range in self._candidates(tokens):
            for similarity, start, end in self._similar_windows(
                tokens, text_idx, item_idx, *match_range
            ):
                item_id, rank = self._ids[item_idx], (-similarity, start, end)
                best_ranks[text_idx][item_id] = min(
                    rank, best_ranks[text_idx].get(item_id, rank)
                )
        leaks = [
            [(item_id, -rank[0], *rank[1:]) for item_id, rank in ranks.items()]
            for ranks in best_ranks
        ]
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _shingles(self, item_idx: int) -> list[bytes]:
        return self._words.shingles(*self._words.bounds[item_idx : item_idx + 2])

    def _matches(
        self, tokens: _TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word position and hash index of each shingle found in any item."""
        positions = np.flatnonzero(
            self._is_filled.take((tokens.hashes >> self._shift).view(np.int64))
        )
        hash_idx = np.searchsorted(self._hashes, tokens.hashes[positions])
        text_idx = np.searchsorted(tokens.bounds, positions, "right") - 1
        is_match = self._hashes.take(hash_idx, mode="clip") == tokens.hashes[positions]
        is_match &= positions + self._shingle_words <= tokens.bounds[text_idx + 1]
        return text_idx[is_match], positions[is_match], hash_idx[is_match]

    def _candidates(self, tokens: _TokenizedTexts) -> Iterator[list[int]]:
        """Yield the text index, item index, and first and last match of each candidate run."""
        text_idx, positions, hash_idx = self._matches(tokens)
        prefix_sums = sizes_to_offsets(self._weights[hash_idx])
        counts = np.diff(self._bounds)[hash_idx]
        for batch in iter_batch_slices(counts, _MATCH_BATCH_SIZE):
            match_idx = batch.start + sizes_to_parent_indices(counts[batch])
            item_idx = self._filed[
                concat_ranges(self._bounds[hash_idx[batch]], counts[batch])
            ]
            pos = positions[match_idx]
            sizes = self._sizes[item_idx]
            # The total weight of matches within one item length bounds any window's intersection.
            upper_bound = (
                prefix_sums[positions.searchsorted(pos + sizes)]
                - prefix_sums[positions.searchsorted(pos - sizes + 1)]
            )
            candidates = np.stack([text_idx[match_idx], item_idx, pos])[
                :, upper_bound >= self._needed[item_idx]
            ]
            candidate_texts, item_idx, pos = candidates[:, np.lexsort(candidates[::-1])]
            run_offsets = find_run_offsets(
                candidate_texts,
                item_idx,
                (np.diff(pos, prepend=0) > self._sizes[item_idx]).cumsum(),
            )
            first = run_offsets[:-1]
            last = run_offsets[1:] - 1
            yield from np.stack(
                [candidate_texts[first], item_idx[first], pos[first], pos[last]], axis=1
            ).tolist()

    def _similar_windows(
        self,
        tokens: _TokenizedTexts,
        text_idx: int,
        item_idx: int,
        first_match: int,
        last_match: int,
    ) -> Iterator[tuple[float, int, int]]:
        """Slide a window over a run of matches, yielding each leak's similarity and word range."""
        missing = Counter(self._shingles(item_idx))
        overlap = self._shingle_words - 1
        size, (text_start, text_end) = (
            missing.total(),
            tokens.bounds[text_idx : text_idx + 2].tolist(),
        )
        base = max(first_match - size + 1, text_start)
        shingles = tokens.shingles(base, min(last_match + size + overlap, text_end))
        # Scale weights to a common denominator so that running sums and ties are exact.
        doc_freqs = {
            shingle: self._holders.get(shingle, 1) for shingle in (*missing, *shingles)
        }
        denominator = math.lcm(*set(doc_freqs.values()))
        weights = {
            shingle: denominator // count for shingle, count in doc_freqs.items()
        }
        intersection = 0
        total_weight = sum(
            weights[shingle] * count for shingle, count in missing.items()
        )
        for right in range(last_match + size - base):
            if right < len(shingles):
                entering = shingles[right]
                total_weight += weights[entering]
                intersection += weights[entering] * (missing[entering] > 0)
                missing[entering] -= 1
            if right >= size:
                leaving = shingles[right - size]
                missing[leaving] += 1
                intersection -= weights[leaving] * (missing[leaving] > 0)
                total_weight -= weights[leaving]
            similarity = intersection / (total_weight - intersection)
            if base + right >= first_match and similarity >= self._min_similarity:
                start = max(right + 1 - size, 0)
                end = min(right + 1, len(shingles)) + overlap
                yield similarity, base + start - text_start, base + end - text_start
