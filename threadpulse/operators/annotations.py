"""Locate keyword occurrences in the text of each post.

Occurrences are matched against plain words and sentences, so keywords are always extracted with
the 'plain' tokenization.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions import text
from threadpulse.operators.keywords import repartition_posts, extract_keyword_lists
from threadpulse.operators.ranking import top_n_per_group
from threadpulse.settings import DEFAULT_SETTINGS, Settings


def annotate_keywords(
    posts: DataFrame, stop_words: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each post's ``annotations``, one per keyword occurrence, in text order.

    Each holds the keyword as ``result``, its ``rank``, the sentence id, and the code point offsets
    of its first and last character. ``unique_keywords`` lists the keywords by first occurrence.
    """
    annotation = F.struct("result", "rank", "sent_id", "first_char", "last_char").alias(
        "entry"
    )
    keyed_by_offset = F.struct("first_char", "last_char", annotation)
    post_annotations = (
        _find_keyword_occurrences(posts, stop_words, settings)
        .groupBy("post_id")
        .agg(
            F.sort_array(F.collect_list(keyed_by_offset))["entry"].alias("annotations")
        )
    )
    return (
        posts.select("post_id")
        .join(post_annotations, "post_id", "left")
        .withColumn("annotations", F.coalesce("annotations", F.array()))
        .withColumn("unique_keywords", F.array_distinct("annotations.result"))
    )


def extract_key_sentences(
    posts: DataFrame, stop_words: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a summary ``sentence`` for each post with keywords, to display next to its link.

    Sentences are ranked by distinct keyword count, then best keyword rank, then earliest position.
    """
    sentence_stats = (
        _find_keyword_occurrences(posts, stop_words, settings)
        .groupBy("post_id", "sent_id")
        .agg(
            F.count_distinct("rank").alias("n_keywords"),
            F.min("rank").alias("best_rank"),
        )
    )
    top_sentences = top_n_per_group(
        sentence_stats, ["post_id"], [F.desc("n_keywords"), "best_rank", "sent_id"], 1
    )
    sentence = F.trim(text.sentences(F.col("text"))[F.col("sent_id")]).alias("sentence")
    return _join_text(top_sentences, posts).select(
        "post_id", "sent_id", sentence, "n_keywords"
    )


def _join_text(df: DataFrame, posts: DataFrame) -> DataFrame:
    """Join ``text`` onto a DataFrame with one row per post, reusing keyword extraction's shuffle."""
    texts = repartition_posts(posts.select("post_id", "text"))
    return df.join(texts.hint("merge"), "post_id")


def _find_keyword_occurrences(
    posts: DataFrame, stop_words: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per keyword occurrence in each post, with the keyword in ``result``."""
    plain_settings = replace(settings, tokenization="plain")
    texts = _join_text(extract_keyword_lists(posts, stop_words, plain_settings), posts)
    candidate_tokens = _tokenize_with_offsets(texts).filter("keywords IS NOT NULL")
    return (
        _build_phrases_with_offsets(candidate_tokens, settings)
        .withColumn("rank", F.array_position("keywords", F.col("result")).cast("int"))
        .filter("rank > 0")
    )


def _tokenize_with_offsets(texts: DataFrame) -> DataFrame:
    """Tokenize texts, computing offsets from a running sum of token and separator lengths.

    ``keywords`` is set to null for tokens that cannot be part of a keyword, so only candidate
    tokens carry the array through the sort.
    """
    is_candidate = F.array_join("keywords", " ").contains(F.lower("token"))
    pieces = text.find_all_matches(
        F.col("text"), rf"\G[^\p{{L}}\p{{N}}]*+{text.WORD_PATTERN}"
    )
    tokens = (
        texts.select(
            "post_id", "keywords", F.posexplode(pieces).alias("index", "piece")
        )
        .withColumn("token", F.regexp_extract("piece", text.WORD_PATTERN, 0))
        .withColumn("starts_chunk", F.col("piece").rlike(text.CHUNK_END_PATTERN))
        .withColumn("keywords", F.when(is_candidate, F.col("keywords")))
    )
    # Prepend a placeholder for the previous token; its sentence is not counted as a new one.
    prefixed_piece = F.concat(F.when(F.col("index") > 0, "x").otherwise(""), "piece")
    num_new_sentences = F.when(
        F.col("starts_chunk"), F.size(text.sentences(prefixed_piece)) - 1
    )
    post_window = Window.partitionBy("post_id").orderBy("index")
    running_window = post_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return tokens.select(
        "*",
        F.sum(F.coalesce(num_new_sentences, F.lit(0)))
        .over(running_window)
        .cast("int")
        .alias("sent_id"),
        F.sum(F.length("piece")).over(running_window).cast("int").alias("characters"),
    ).selectExpr(
        "post_id",
        "keywords",
        "index",
        "sent_id",
        "starts_chunk",
        "lower(token) AS term",
        "characters - length(token) AS first_char",
        "characters - 1 AS last_char",
    )


def _build_phrases_with_offsets(tokens: DataFrame, settings: Settings) -> DataFrame:
    """Build n-grams of consecutive ``tokens`` within a chunk for each allowed keyword length."""
    over_clause = "OVER (PARTITION BY post_id ORDER BY index)"
    lead_exprs = ["term AS term_0", "last_char AS last_char_0"]
    for i in range(1, settings.max_words):
        is_contiguous = (
            f"lead(if(starts_chunk, NULL, index), {i}) {over_clause} = index + {i}"
        )
        lead_exprs.append(
            f"if({is_contiguous}, lead(term, {i}) {over_clause}, NULL) AS term_{i}"
        )
        lead_exprs.append(f"lead(last_char, {i}) {over_clause} AS last_char_{i}")
    ngram_exprs = [
        " || ' ' || ".join(f"term_{i}" for i in range(length))
        + f", last_char_{length - 1}"
        for length in settings.phrase_lengths
    ]
    stack_expr = (
        f"stack({len(ngram_exprs)}, {', '.join(ngram_exprs)}) AS (result, last_char)"
    )
    return tokens.selectExpr("*", *lead_exprs).selectExpr(
        "post_id", "keywords", "sent_id", "first_char", stack_expr
    )
