import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import make_docs_df, random_prose, with_colliding_columns
from tests.support.tables import (
    assert_rows_equal,
    make_df,
    collect_rows,
    session_settings,
    read_table_rows,
)
from threadpulse.llm import recipe
from threadpulse.llm.packing import assemble_sequences, pack_pieces
from threadpulse.llm.packing_patterns import (
    best_fit_decreasing,
    enumerate_exact_patterns,
    fit_pattern_counts,
    plan_patterns,
)
from threadpulse.llm.queries import packed_pieces
from threadpulse.llm.tokenization import tokenize_pieces

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  ΟΔΟΣ e\u0301 \u0301x\u00a0y\x1c1.5<|endoftext|>😀",
    "a " * 7,
    "a " * 8,
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, tokenizer_name, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            piece_tokens = ids[start : start + max_tokens]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def validate_and_count_sequences(placements, capacity):
    """Validate (sequence, offset, length) placements and return the number of sequences.

    Pieces must be contiguous and fit within ``capacity``; sequence ids must be consecutive from 0.
    """
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize(
    ("name", "by_word"), [(recipe.TOKENIZER_NAME, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "same"),
        (9, "same"),
        (9, "same"),
        (10, random_prose(1, 30_000)),
    ]
    pieces_df = tokenize_pieces(
        with_colliding_columns(make_docs_df(spark, rows)),
        tokenizer_path(name),
        8,
        0,
        by_word,
    )
    assert_rows_equal(pieces_df, reference_pieces(rows, name, 8))


def test_word_cache_returns_same_ids_across_batches(spark):
    rows = [(n, random_prose(n % 150, 30)) for n in range(300)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_rows(recipe.tokenize_documents(make_docs_df(spark, rows)))
    assert_rows_equal(actual, reference_pieces(rows, recipe.TOKENIZER_NAME, 2048))


@pytest.mark.parametrize("seed", range(8))
def test_patterns_cover_histogram_exactly(seed):
    rng = np.random.default_rng(seed)
    histogram = np.append(0, rng.integers(0, 10**seed + 1, 60) * (rng.random(60) < 0.6))
    packed_counts = np.zeros_like(histogram)
    for sizes, repeats in plan_patterns(histogram):
        assert sum(sizes) <= 60 and repeats > 0
        np.add.at(packed_counts, list(sizes), repeats)
    assert packed_counts.tolist() == histogram.tolist()


def test_least_squares_finds_perfect_packing_missed_by_best_fit():
    histogram = np.bincount(
        [51, 26, 23] * 6000 + [27, 27, 46] * 3000 + [40, 30, 30] * 2000, minlength=101
    )
    assert fit_pattern_counts(
        enumerate_exact_patterns(histogram), histogram
    ).sum() == pytest.approx(11_000, abs=0.1)
    assert (
        sum(n for _, n in plan_patterns(histogram))
        == 11_000
        < sum(n for _, n in best_fit_decreasing(histogram))
    )


@pytest.mark.parametrize("capacity", [10, 5001])
def test_handles_edge_case_pieces(spark, capacity):
    valid_pieces = [
        (None, None, capacity),
        *[(1, 0, capacity // 2 - 3)] * 50,
        (2, 0, 1),
        (3, 0, capacity - 1),
    ]
    invalid_pieces = [(4, 0, None), (5, 0, 0), (6, 0, capacity + 1)]
    packed_df = pack_pieces(
        with_colliding_columns(
            make_df(spark, PIECES_SCHEMA, valid_pieces + invalid_pieces)
        ),
        capacity,
    )
    rows = collect_rows(
        packed_df.select("sequence_id", "offset", "length", "doc_id", "size")
    )
    assert_rows_equal(
        [row[2:] for row in rows],
        [
            (length, doc_id, "extra")
            for doc_id, _, length in valid_pieces + invalid_pieces
        ],
    )
    assert {row[3] for row in rows if row[:2] == (None, None)} == {4, 5, 6}
    assert (
        validate_and_count_sequences(
            [row[:3] for row in rows if row[0] is not None], capacity
        )
        <= 27
    )


def test_handles_empty_input(spark):
    assert_rows_equal(
        pack_pieces(recipe.tokenize_documents(make_docs_df(spark, []))), []
    )


def test_pieces_round_trip_through_assembled_sequences(spark):
    rows = [(n, random_prose(n, n)) for n in range(40)]
    pieces_df = tokenize_pieces(
        make_docs_df(spark, rows), tokenizer_path(recipe.TOKENIZER_NAME), 32
    )
    unpacked = [
        (part["doc_id"], part["piece"], ids[4 * part["offset"] :][: 4 * part["length"]])
        for _, ids, parts in collect_rows(
            assemble_sequences(pack_pieces(pieces_df, 32))
        )
        for part in parts
    ]
    assert_rows_equal(
        unpacked,
        [
            (*row[:2], row[4])
            for row in reference_pieces(rows, recipe.TOKENIZER_NAME, 32)
        ],
    )


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_dir):
    rows = collect_rows(packed_pieces(spark, sample_dir))
    expected = reference_pieces(
        read_table_rows(sample_dir, "documents"), recipe.TOKENIZER_NAME, 2048
    )
    assert_rows_equal(
        [row[:5] for row in rows], [(*row[:4], zlib.crc32(row[4])) for row in expected]
    )
    min_sequences = math.ceil(sum(row[3] for row in rows) / 2048)
    assert (
        validate_and_count_sequences([(*row[5:], row[3]) for row in rows], 2048)
        <= min_sequences * 1.005
    )
