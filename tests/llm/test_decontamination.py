import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.support import make_docs_df, random_prose, with_colliding_columns, words
from tests.support.tables import (
    assert_rows_equal,
    make_df,
    collect_rows,
    read_table_rows,
)
from threadpulse.llm.decontamination import (
    MultiIndex,
    drop_contaminated,
    window_fingerprints,
    with_benchmark_leaks,
)
from threadpulse.llm.queries import benchmark_leaks
from threadpulse.llm.tables import SCHEMAS


def leaks(spark, texts, items, **options):
    docs_df = make_docs_df(spark, enumerate(texts))
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], items)
    leaks_by_doc_id = dict(
        collect_rows(
            with_benchmark_leaks(docs_df, benchmark_df, **options).select(
                "doc_id", "leaks"
            )
        )
    )
    return [
        [tuple(leak.values()) for leak in leaks_by_doc_id[doc_id]]
        for doc_id in range(len(texts))
    ]


def brute_force_leaks(texts, items, min_similarity=0.8):
    """Find leaks by comparing every window of every text with every benchmark item."""

    def count_shingles(tokens):
        return Counter(zip(*(tokens[offset:] for offset in range(5))))

    def sum_weights(shingles):
        return sum(
            Fraction(count, shingle_item_counts[shingle] or 1)
            for shingle, count in shingles.items()
        )

    def find_leaks(tokens):
        for item_id, item in items:
            item_shingles, size = count_shingles(item.split()), len(item.split())
            if item_shingles & count_shingles(tokens):
                spans = [
                    (max(n, 0), min(n + size, len(tokens)))
                    for n in range(-size, len(tokens))
                ]
                windows = (count_shingles(tokens[start:end]) for start, end in spans)
                scores = [
                    float(
                        sum_weights(item_shingles & window)
                        / sum_weights(item_shingles | window)
                    )
                    for window in windows
                ]
                if max(scores) >= min_similarity:
                    yield item_id, max(scores), *spans[np.argmax(scores)]

    shingle_item_counts = Counter(
        shingle for _, item in items for shingle in count_shingles(item.split())
    )
    return [list(find_leaks(text.split())) for text in texts]


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_index_returns_exactly_the_fingerprints_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 12, False)) for n in range(2000)
    ]
    queries = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*MultiIndex(fingerprints, radius).search(queries))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("size", [1, 12, 255, 320])
def test_window_fingerprints_match_bitwise_majority(size):
    features = np.random.default_rng(size).integers(
        0, 2**64, 1500, np.uint64
    ) | np.uint64(5)
    bits = (features[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    expected = [
        sum(
            1 << int(bit)
            for bit in np.flatnonzero(2 * bits[start : start + size].sum(axis=0) > size)
        )
        for start in range(len(features) - size + 1)
    ]
    assert next(window_fingerprints(features, [size])).tolist() == expected


@pytest.mark.parametrize("part_bytes", [2000, 1_000_000])
def test_detects_items_of_any_size_at_any_offset(spark, part_bytes):
    items = [(size, random_prose(size, size)) for size in (5, 9, 18, 37, 64, 400)]
    texts = [
        f"{random_prose(1, 8185)} {text} {random_prose(2, 3)}" for _, text in items
    ]
    reformatted_item = items[2][1].upper().replace(" ", "!!\n“")
    texts += [reformatted_item, f"{random_prose(3, 50_000)} {items[1][1]}"]
    assert leaks(spark, texts, items, part_bytes=part_bytes) == [
        *([(size, 1.0, 8185, 8185 + size)] for size, _ in items),
        [(18, 1.0, 0, 18)],
        [(9, 1.0, 50_000, 50_009)],
    ]


def test_detects_edited_item_but_not_shuffled_or_halved_item(spark):
    item = words(1, 100)
    edited = [*item[:50], "other", *item[51:]]
    shuffled = sorted(item)
    texts = [" ".join(tokens) for tokens in (edited, shuffled, item[:50], item[50:])]
    assert leaks(spark, texts, [(1, " ".join(item))]) == [
        [(1, 91 / 101, 0, 100)],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize("part_bytes", [4000, 1_000_000])
def test_downweights_shared_template(spark, part_bytes):
    template = random_prose(0, 100)
    items = [(n, f"{template} {random_prose(n, 6)}") for n in range(1, 21)]
    texts = [f"{template} {random_prose(99, 6)}", items[4][1]]
    texts.append(items[4][1].partition(" ")[2])
    total_weight = 96 / 20 + 6
    truncated_leak = (5, pytest.approx((total_weight - 1 / 20) / total_weight), 0, 105)
    assert leaks(spark, texts, items, part_bytes=part_bytes) == [
        [],
        [(5, 1.0, 0, 106)],
        [truncated_leak],
    ]


@pytest.mark.parametrize("min_similarity", [0.6, 0.8])
def test_edited_items_near_threshold_match_brute_force(spark, min_similarity):
    # Synthetic edits: replaced suffixes and single-word substitution, insertion or deletion.
    items = [
        (n, random_prose(n, size))
        for n, size in enumerate([25, 33, 40, 41, 49, 57] * 2)
    ]
    texts = []
    for _, item in items:
        tokens = item.split()
        edits = [tokens[:-count] + ["other"] * count for count in range(2, 7)]
        edits += [
            tokens[:12] + replacement + tokens[13:]
            for replacement in (["other"], ["other", tokens[12]], [])
        ]
        texts += [" ".join(words(100, 9) + edit + words(101, 9)) for edit in edits]
    expected = brute_force_leaks(texts, items, min_similarity)
    assert len(texts) / 3 < sum(map(bool, expected)) < len(texts)
    assert leaks(spark, texts, items, min_similarity=min_similarity) == expected


def test_repeated_and_shared_shingles_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["ka", "lo"], k=rng.randint(3, 30))) for _ in range(50)
    ]
    items = list(enumerate(texts[:10]))
    assert leaks(spark, texts, items, min_similarity=0.4) == brute_force_leaks(
        texts, items, 0.4
    )


def test_detects_excerpts_regardless_of_row_order_and_partitioning(spark):
    items, texts = [], []
    for n, (size, excerpt_size) in enumerate([(41, 35), (49, 42), (33, 28)] * 3):
        tokens = words(n, size)
        items.append((n, " ".join(tokens)))
        texts += [
            " ".join(tokens[start : start + excerpt_size])
            for start in range(size - excerpt_size + 1)
        ]
        texts += [" ".join(tokens[: size // 2]), "", " ".join(tokens[size // 2 :])]
    expected = brute_force_leaks(texts, items)
    assert sum(map(bool, expected)) == len(texts) - 3 * len(items)
    rows = list(enumerate(texts))
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], items)
    for n_partitions in (1, 2, 5):
        result_df = with_benchmark_leaks(
            make_docs_df(spark, rows).coalesce(n_partitions), benchmark_df
        )
        sorted_rows = sorted(collect_rows(result_df.select("doc_id", "leaks")))
        assert [
            [tuple(leak.values()) for leak in doc_leaks] for _, doc_leaks in sorted_rows
        ] == expected
        random.Random(n_partitions).shuffle(rows)


def test_handles_edge_case_rows(spark):
    item = random_prose(1, 20)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, random_prose(2, 20)),
        (3, None),
        (4, ""),
        (5, "ka lo"),
    ]
    assert leaks(
        spark, [None, "", "ka lo", f"{item} {item}", random_prose(2, 20)], items
    ) == [
        *([], [], []),
        [(1, 1.0, 0, 20), (2, 1.0, 0, 20)],
        [(None, 1.0, 0, 20)],
    ]
    assert leaks(spark, [item], []) == [[]]
    assert leaks(spark, [], items) == []


def test_drop_contaminated_preserves_columns_and_duplicate_rows(spark):
    clean_rows = [(None, None), (1, random_prose(5)), (1, random_prose(5))]
    docs_df = with_colliding_columns(
        make_docs_df(spark, [*clean_rows, (2, random_prose(1))])
    )
    result_df = drop_contaminated(
        docs_df,
        with_colliding_columns(
            make_df(spark, SCHEMAS["benchmark"], [(1, random_prose(1, 20))])
        ),
    )
    assert result_df.columns == docs_df.columns
    assert_rows_equal(
        result_df, collect_rows(with_colliding_columns(make_docs_df(spark, clean_rows)))
    )


def test_sample_leaks_match_substring_search(spark, sample_dir):
    items = sorted(read_table_rows(sample_dir, "benchmark"))
    expected = [
        (
            doc_id,
            ",".join(
                str(item_id)
                for item_id, item in items
                if item.casefold() in text.casefold()
            ),
        )
        for doc_id, text, *_ in read_table_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        benchmark_leaks(spark, sample_dir).select("doc_id", "items"), expected
    )
