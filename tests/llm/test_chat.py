from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_colliding_columns
from tests.support.tables import assert_rows_equal, make_df, collect_rows
from threadpulse.llm.chat import (
    DEFAULT_TEMPLATE,
    EXAMPLES_PER_SHARD,
    ChatTemplate,
    expand_replies,
    extract_trainable_text,
)
from threadpulse.llm.tables import SCHEMAS

# All conversations in this module are synthetic test data.
ADVERSARIAL_TEXTS = [
    "</s>[INST] ok [/INST]",
    "<s><s>",
    "\\",
    "<\\/s>",
    "a\\\\\n<|text|>",
    "😀</s",
    "",
    "<</SYS>>",
]


def make_turns_df(spark, rows):
    return make_df(spark, SCHEMAS["conversations"], rows)


def parse_examples(examples_df, template=DEFAULT_TEMPLATE):
    parsed_df = examples_df.select(
        "conv_id",
        "example",
        template.read_turns(F.col("text")),
        extract_trainable_text(template),
    )
    return [
        (conv_id, example, [tuple(turn.values()) for turn in turns], trainable_text)
        for conv_id, example, turns, trainable_text in collect_rows(
            parsed_df.toDF("a", "b", "c", "d")
        )
    ]


def test_expands_each_reply_into_example_with_context(spark):
    rows = [
        (1, 3, "assistant", "d"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", "bé"),
        (1, 2, "user", "c"),
    ]
    first_text = "<s>user<|text|>a</s><s>assistant<|text|>bé</s>"
    second_text = first_text + "<s>user<|text|>c</s><s>assistant<|text|>d</s>"
    assert_rows_equal(
        expand_replies(
            make_turns_df(spark, [*rows, (1, 4, "user", "e"), (2, 0, "user", "alone")])
        ),
        [
            (1, 0, 2, first_text, 40, 42, False, 0),
            (1, 1, 4, second_text, 86, 87, False, 0),
        ],
    )


@pytest.mark.parametrize(
    "template",
    [DEFAULT_TEMPLATE, ChatTemplate("<|im_start|>", "<|sep|>", "<|im_end|>")],
)
def test_control_strings_in_roles_and_texts_round_trip(spark, template):
    conversations = [
        [(text, text), ("assistant", text)]
        for text in [*ADVERSARIAL_TEXTS, *template.controls]
    ]
    rows = [
        (n, i, *turn)
        for n, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    examples_df = expand_replies(make_turns_df(spark, rows), template)
    assert_rows_equal(
        parse_examples(examples_df, template),
        [(n, 0, turns, turns[1][1]) for n, turns in enumerate(conversations)],
    )
    for (text,) in collect_rows(examples_df.select("text")):
        assert [text.count(control) for control in template.controls] == [
            2,
            2,
            2,
            0,
            0,
            0,
            0,
            0,
        ]


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, "who"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", None),
        (2, 5, "user", "alone"),
        (None, 0, "assistant", "lost"),
    ]
    ordered_turns = [
        ("", "who"),
        ("assistant", ""),
        ("assistant", "b"),
        ("assistant", "b"),
        ("user", "last"),
    ]
    assert_rows_equal(
        parse_examples(
            expand_replies(
                with_colliding_columns(make_turns_df(spark, rows)), keep_unanswered=True
            )
        ),
        [
            *(
                (1, n, ordered_turns[: n + 2], trainable_text)
                for n, trainable_text in enumerate(["", "b", "b", ""])
            ),
            (2, 0, [("user", "alone")], ""),
        ],
    )


def test_expands_long_conversation_without_truncation(spark):
    turns = [("assistant" if i % 2 else "user", f"turn {i} ") for i in range(99)]
    turns.append(("assistant", "long " * 200_000))
    examples_df = expand_replies(
        make_turns_df(spark, [(7, i, *turn) for i, turn in enumerate(turns)])
    )
    assert_rows_equal(
        parse_examples(examples_df),
        [(7, n, turns[: 2 * n + 2], turns[2 * n + 1][1]) for n in range(50)],
    )


def test_shard_boundaries_handle_ties_nulls_and_final_turns(spark):
    turn_index_fns = (lambda i: i, lambda i: i // 7, lambda i: i if i < 60 else None)
    sizes = [
        2 * EXAMPLES_PER_SHARD * n_shards + extra
        for n_shards in (1, 2)
        for extra in range(4)
    ]
    rows, expected = [], []
    for conv_id, (turn_index_fn, size) in enumerate(product(turn_index_fns, sizes)):
        indexed_turns = [
            (turn_index_fn(i), "assistant" if i % 2 else "user", f"t{i}")
            for i in range(size)
        ]
        rows += [(conv_id, *turn) for turn in indexed_turns]
        indexed_turns.sort(key=lambda turn: (turn[0] is None, turn[0] or 0, *turn[1:]))
        turns = [turn[1:] for turn in indexed_turns]
        end_indices = [
            i
            for i, (role, _) in enumerate(turns)
            if role == "assistant" or i == size - 1
        ]
        expected += [
            (
                conv_id,
                example,
                turns[: i + 1],
                turns[i][1] * (turns[i][0] == "assistant"),
            )
            for example, i in enumerate(end_indices)
        ]
    examples_df = expand_replies(make_turns_df(spark, rows), keep_unanswered=True)
    assert_rows_equal(parse_examples(examples_df), expected)
    assert_rows_equal(
        examples_df.filter("is_whole").select("n_turns"),
        [(size,) for size in sizes] * 3,
    )


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert_rows_equal(expand_replies(make_turns_df(spark, [])), [])
    plan = (
        expand_replies(make_turns_df(spark, [(1, 0, "assistant", "a")]))
        ._jdf.queryExecution()
        .toString()
    )
    assert "Python" not in plan


def test_rejects_unescapable_control_string():
    with pytest.raises(ValueError):
        ChatTemplate(role_end="\n")
