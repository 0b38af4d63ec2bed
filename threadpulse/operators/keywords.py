"""Keyword extraction for posts, given as rows with a unique ``post_id`` and a ``text``.

Texts are shuffled once, by post, before tokenization expands them. Every later operation is a
window or aggregation within a post, so extraction runs in a single stage and, apart from the sorts,
in time linear in the text length. See `thread_keywords` for threads too large for one row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions import text
from threadpulse.functions.arrays import collect_in_order
from threadpulse.operators import yake
from threadpulse.operators.partitioning import repartition_texts, repartition_if_small
from threadpulse.operators.ranking import top_n_per_group
from threadpulse.operators.tokens import (
    mark_content,
    phrase_columns,
    split_terms,
    tokenize,
)
from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.storage import materialize

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_PEER_ROWS_FRAME = "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"

# Keyword extraction takes five sorts; comparing or locating keywords adds about three to the stage.
_NUM_SORTS = 8


def with_post_id(posts: DataFrame) -> DataFrame:
    """Add a surrogate ``post_id`` so that token rows do not have to carry a wide key.

    The result is materialized because the generated IDs would change on recomputation.
    """
    return materialize(posts.withColumn("post_id", F.monotonically_increasing_id()))


def repartition_posts(
    posts: DataFrame, key: str = "post_id", text_column: str = "text"
) -> DataFrame:
    """Repartition posts so that every sort in keyword extraction fits in task memory."""
    return repartition_texts(posts, key, text_column, _NUM_SORTS)


def compute_term_features(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return one row per post and content term, with its counts, `yake.FEATURES` and ``score``.

    Column pruning skips the computation of any columns the caller does not select.
    """
    tokens = _tokenize_with_positions(posts, stop_words, longest=2).filter("is_content")
    return _score_terms(_count_phrases(tokens, longest=2)).filter("place = term_id")


def compute_term_totals(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute each post's sentence, token and content term counts and term frequency statistics."""
    texts = _repartition_post_texts(posts, stop_words)
    content_tf = F.when(F.col("is_content"), F.col("count"))
    totals = (
        mark_content(split_terms(texts), stop_words)
        .groupBy("post_id", "term", "is_content")
        .count()
        .groupBy("post_id")
        .agg(
            F.sum("count").alias("n_tokens"),
            F.count(content_tf).alias("n_terms"),
            F.avg(content_tf).alias("mean_tf"),
            F.stddev_pop(content_tf).alias("std_tf"),
            F.max(content_tf).alias("max_tf"),
        )
    )
    n_sentences = F.array_size(text.sentences(F.col("text"))).cast("bigint")
    return (
        texts.select("post_id", n_sentences.alias("n_sentences"))
        .join(totals, "post_id", "left")
        .fillna(0, ["n_sentences", "n_tokens", "n_terms"])
    )


def extract_keyword_candidates(
    posts: DataFrame, stop_words: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each post's distinct candidate phrases with their frequency, first position and score.

    A candidate lies within one chunk, and starts and ends with a content word. Its count is set
    only on its first occurrence, which deduplicates candidates without a ``groupBy``.
    """

    def candidate_sql(length: int) -> str:
        tf_column = f"uses_{length}"
        score_sql = yake.phrase_score_sql(length)
        term_columns = ", ".join(f"term_{i}" for i in range(length))
        is_contiguous = f"place_{length - 1} = place_0 + {length - 1}"
        return f"{length}, concat_ws(' ', {term_columns}), {tf_column}, if({is_contiguous}, {score_sql} / {tf_column}, NULL)"

    longest = max(settings.max_words, 2)
    tokens = _tokenize_with_positions(posts, stop_words, longest, settings.tokenization)
    # After counting, drop the stop words that cannot occur inside a phrase (about half of them).
    may_be_in_phrase = "follows_content" if longest <= 3 else "previous IS NOT NULL"
    candidate_exprs = [candidate_sql(length) for length in settings.phrase_lengths]
    return (
        mark_content(tokens, stop_words, "previous", "follows_content")
        .transform(_count_phrases, longest)
        .filter(f"is_content OR {may_be_in_phrase}")
        .transform(_score_terms)
        .transform(_with_phrase_features, longest)
        .filter("score_0 IS NOT NULL")
        .selectExpr(
            "post_id",
            "place_0 AS place",
            "int(shiftright(place_0, 32)) AS first_sent",
            "int(place_0 & 4294967295) AS first_pos",
            f"stack({len(candidate_exprs)}, {', '.join(candidate_exprs)}) AS (n_words, keyword, tf, score)",
        )
        .filter("score IS NOT NULL")
    )


def extract_top_keywords(
    posts: DataFrame, stop_words: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top keywords as ``(post_id, rank, keyword, score)``, still partitioned by post."""
    candidates = extract_keyword_candidates(posts, stop_words, settings)
    return yake.get_top_candidates(candidates, settings.keyword_count)


def distinct_keywords(
    posts: DataFrame, stop_words: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Like `extract_top_keywords`, but drop phrases sharing a content word with a better candidate.

    A post's top candidates are often near-duplicates of one phrase, which crowd out its other
    topics.
    """
    candidates = extract_keyword_candidates(posts, stop_words, settings)
    terms = candidates.withColumn("term", F.explode(F.split("keyword", " ")))
    flagged_terms = mark_content(terms, stop_words)
    is_best = (
        F.rank().over(
            Window.partitionBy("post_id", "term").orderBy(*yake.candidate_sort_order())
        )
        == 1
    )
    non_overlapping = (
        flagged_terms.filter("is_content")
        .withColumn("is_best", is_best)
        .groupBy(*candidates.columns)
        .agg(F.every("is_best").alias("is_best"))
        .filter("is_best")
    )
    return yake.get_top_candidates(non_overlapping, settings.keyword_count)


def extract_keyword_lists(
    posts: DataFrame, stop_words: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Collect each post's ``keywords`` in rank order, omitting posts that have none."""
    return (
        extract_top_keywords(posts, stop_words, settings)
        .groupBy("post_id")
        .agg(collect_in_order(F.col("keyword"), F.col("rank")).alias("keywords"))
    )


def with_keywords(
    posts: DataFrame, stop_words: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace each post's ``text`` with an array of its ``keywords`` in rank order."""
    joined = posts.drop("text").join(
        extract_keyword_lists(posts, stop_words, settings), "post_id", "left"
    )
    return joined.withColumn("keywords", F.coalesce("keywords", F.array()))


def extract_keyword_mentions(
    posts: DataFrame, stop_words: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per post and ``keyword``, with all post columns except ``text``."""
    keywords = extract_top_keywords(posts, stop_words, settings).select(
        "post_id", "keyword"
    )
    return keywords.join(posts.drop("text"), "post_id")


def keyword_string(keywords: Column) -> Column:
    """Format a keyword array as the comma-separated string used in reports."""
    return F.concat_ws(",", keywords)


def build_stop_words_by_language(
    texts: DataFrame, english_stop_words: DataFrame, top_n: int = 30
) -> DataFrame:
    """Build ``(lang, term)`` stop words: the given list for 'en', else the most frequent terms."""
    non_english_texts = repartition_if_small(
        texts.filter("NOT lang <=> 'en'").select("lang", "text")
    )
    term_counts = split_terms(non_english_texts).groupBy("lang", "term").count()
    top_terms = top_n_per_group(term_counts, ["lang"], [F.desc("count"), "term"], top_n)
    return materialize(
        top_terms.select("lang", "term").union(
            english_stop_words.selectExpr("'en'", "term")
        )
    )


def _repartition_post_texts(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    join_keys = [name for name in stop_words.columns if name != "term"]
    return repartition_posts(posts.select("post_id", "text", *join_keys))


def _tokenize_with_positions(
    posts: DataFrame, stop_words: DataFrame, longest: int, tokenization: str = "plain"
) -> DataFrame:
    """Tokenize posts, adding casing flags and packing sentence ID and position into ``place``."""
    tokens = tokenize(
        _repartition_post_texts(posts, stop_words), longest - 1, tokenization
    )
    return mark_content(tokens, stop_words).selectExpr(
        "*",
        "shiftleft(bigint(sent_id), 32) + pos AS place",
        f"{yake.IS_ACRONYM} AS is_acronym",
        f"{yake.IS_CAPITALIZED} AS is_capital",
    )


def _count_phrases(tokens: DataFrame, longest: int) -> DataFrame:
    """Count each term, flag its distinct right neighbours, and count the longer n-grams it starts.

    A term's first ``place`` is used as its ``term_id``, which is cheaper to sort on than a string.
    An n-gram's count, ``uses_n``, is set only on its first occurrence.
    """

    def window_spec(length: int) -> str:
        return f"PARTITION BY post_id, term ORDER BY {', '.join(phrase_columns(length)[1:])}"

    def phrase_count_sql(length: int) -> str:
        phrase_window = f"OVER ({window_spec(length)} {_PEER_ROWS_FRAME})"
        is_first = (
            f"next_{length - 1} IS NOT NULL AND place = min(place) {phrase_window}"
        )
        return f"if({is_first}, count(*) {phrase_window}, NULL) AS uses_{length}"

    term_window = f"OVER ({window_spec(longest)} {_UNBOUNDED_FRAME})"
    return tokens.selectExpr(
        "*",
        f"min(place) {term_window} AS term_id",
        f"count(*) {term_window} AS tf",
        f"count_if(is_acronym) {term_window} AS tf_acronym",
        f"count_if(is_capital) {term_window} AS tf_capital",
        f"next_1 <> coalesce(lag(next_1) OVER ({window_spec(longest)}), '') AS is_new_right",
        *(phrase_count_sql(length) for length in range(longest, 2, -1)),
    )


def _score_terms(tokens: DataFrame) -> DataFrame:
    """Add the remaining term statistics and the term score to each row from `_count_phrases`.

    Window functions do not support distinct counts, so a term's tokens are sorted by sentence and
    then by left neighbour, and each pass also computes any other statistics that can share its
    sort. The cost of a pass is proportional to row width, so counts are converted to features as
    early as possible, letting Spark prune the count columns.
    """
    return (
        yake.add_features(tokens, "casing")
        .transform(_with_sentence_stats)
        .transform(yake.add_features, "frequency")
        .transform(_with_left_neighbour_stats)
        .transform(yake.add_features, "spread")
        .transform(_with_term_totals)
        .transform(yake.add_features, "position", "relatedness")
        .transform(yake.add_term_score)
    )


def _with_sentence_stats(tokens: DataFrame) -> DataFrame:
    """Rank the distinct (term, sentence) pairs and add per-post term frequency statistics."""
    window_spec = "PARTITION BY post_id ORDER BY term_id, shiftright(place, 32)"
    post_window = f"OVER ({window_spec} {_UNBOUNDED_FRAME})"
    term_tf = F.expr("if(is_content AND place = term_id, tf, NULL)")
    return tokens.withColumn("term_tf", term_tf).selectExpr(
        "*",
        f"dense_rank() OVER ({window_spec}) AS nth_sentence",
        f"avg(term_tf) {post_window} AS mean_tf",
        f"stddev_pop(term_tf) {post_window} AS std_tf",
        f"max(term_tf) {post_window} AS max_tf",
    )


def _with_left_neighbour_stats(tokens: DataFrame) -> DataFrame:
    """Flag and count each term's distinct left neighbours, and flag its median sentences."""
    window_spec = "PARTITION BY post_id, term_id ORDER BY previous"
    bigram_window = f"OVER ({window_spec} {_PEER_ROWS_FRAME})"
    min_rank, max_rank = (
        f"{agg}(nth_sentence) OVER ({window_spec} {_UNBOUNDED_FRAME})"
        for agg in ("min", "max")
    )
    return tokens.selectExpr(
        "*",
        f"count(*) {bigram_window} AS left_pair_tf",
        f"if(previous IS NULL, NULL, place = min(place) {bigram_window}) AS is_new_left",
        f"bigint({max_rank} - {min_rank} + 1) AS term_sentences",
        f"abs(2 * nth_sentence - {min_rank} - {max_rank}) <= 1 AS is_middle",
    )


def _with_term_totals(tokens: DataFrame) -> DataFrame:
    term_window = "OVER (PARTITION BY post_id, term_id)"
    middle_sentence_id = F.expr("if(is_middle, shiftright(place, 32), NULL)")
    return tokens.withColumn("middle", middle_sentence_id).selectExpr(
        "*",
        f"count(is_new_left) {term_window} AS n_left",
        f"count_if(is_new_left) {term_window} AS distinct_left",
        f"count(is_new_right) {term_window} AS n_right",
        f"count_if(is_new_right) {term_window} AS distinct_right",
        f"(min(middle) {term_window} + max(middle) {term_window}) / 2 AS median_sent",
    )


def _with_phrase_features(tokens: DataFrame, longest: int) -> DataFrame:
    """Add the columns `yake.phrase_score_sql` needs for the phrases starting at each token."""
    position_window = "OVER (PARTITION BY post_id ORDER BY place)"
    token_columns = ("term", "place", "score", "tf")
    offsets = range(1, longest)
    return tokens.selectExpr(
        "*",
        "if(place = term_id, tf, NULL) AS uses_1",
        f"lead(if(is_new_left, left_pair_tf, NULL)) {position_window} AS uses_2",
        *(
            f"lead(left_pair_tf, {i}) {position_window} AS pair_tf_{i - 1}"
            for i in offsets
        ),
        *(
            f"lead({c}, {i}) {position_window} AS {c}_{i}"
            for i in offsets
            for c in token_columns
        ),
    ).withColumnsRenamed({name: f"{name}_0" for name in token_columns})
