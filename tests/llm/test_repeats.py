import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_docs_df, random_prose, with_colliding_columns
from tests.support.tables import assert_rows_equal, read_table_rows
from threadpulse.llm.queries import repeated_passages
from threadpulse.llm.repeats import remove_duplicate_substrings
from threadpulse.llm.suffix_array import build_lcp_array, build_suffix_array


def brute_force_repeats(rows, length):
    ranked_texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_ranks = {}
    for rank, text in sorted(ranked_texts, reverse=True):
        min_ranks.update(
            (text[i : i + length], rank) for i in range(len(text) - length + 1)
        )
    for (doc_id, _), (rank, text) in zip(rows, ranked_texts):
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if min_ranks[text[i : i + length]] < rank:
                mask[i : i + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        yield doc_id, bytes(
            byte for byte, masked in zip(text, mask) if not masked
        ), spans


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(st.sampled_from(b"\0\0ab\xff"), max_size=60).map(bytes), st.integers(1, 70)
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffixes, depth).tolist() == expected_lcp


def test_edge_case_rows_match_brute_force(spark):
    passage = random_prose(1, 40).encode("ascii", "ignore").decode()
    rows = [
        *((1, passage), (1, passage), (None, passage), (2, None), (3, "")),
        *(
            (4, passage[:49]),
            (5, passage[:50]),
            (6, f"<{passage[:50]}{passage[60:110]}>"),
        ),
        *(
            (7, "é" * 30),
            (8, "éa" + "é" * 26),
            (9, random_prose(2) * 2),
            (-4, "\0" * 60),
            (10, "\0" * 99),
        ),
        *(
            (11, "x" * 25),
            (12, "x" * 25),
            (13, "x" * 50),
            (14, "ab" * 300_000),
            (15, "ba" * 200_000),
        ),
    ]
    assert_rows_equal(
        remove_duplicate_substrings(with_colliding_columns(make_docs_df(spark, rows))),
        brute_force_repeats(rows, 50),
    )


@pytest.mark.parametrize(
    ("length", "block_bytes", "anchor_load"),
    [(50, 4000, 3), (50, 10**6, 8192), (9, 9000, 2), (1, 10**6, 5)],
)
def test_results_are_independent_of_block_size_and_anchor_skew(
    spark, length, block_bytes, anchor_load
):
    rng = random.Random(length)
    source = random_prose(0, 400)

    def make_overlapping_text(seed):
        starts = [rng.randrange(len(source)) for _ in range(rng.randrange(4))]
        parts = [source[start : start + rng.randrange(30, 150)] for start in starts]
        return "".join(
            [
                random_prose(seed, 10),
                *parts,
                source[:70] * (seed % 3 == 0),
                random_prose(-seed, 5),
            ]
        )

    rows = [
        (doc_id, make_overlapping_text(doc_id))
        for doc_id in rng.sample(range(1, 1000), 300)
    ]
    result_df = remove_duplicate_substrings(
        make_docs_df(spark, rows), length, block_bytes, anchor_load
    )
    assert_rows_equal(result_df, brute_force_repeats(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_rows_equal(
        remove_duplicate_substrings(make_docs_df(spark, rows)),
        brute_force_repeats(rows, 50),
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = [row[:2] for row in read_table_rows(sample_dir, "documents")]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for (_, text), (doc_id, deduplicated, spans) in zip(
            rows, brute_force_repeats(rows, 50)
        )
    ]
    assert_rows_equal(repeated_passages(spark, sample_dir), expected)
