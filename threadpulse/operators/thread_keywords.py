"""Extract keywords from all comments in a thread, regardless of its size.

Comments are concatenated into blocks of bounded size. A thread that fits in one block is processed
like a regular post. For larger threads, the same statistics are computed per block and aggregated
by term, so no task has to process an entire thread or every occurrence of one of its words.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.arrays import collect_in_order
from threadpulse.operators import yake
from threadpulse.operators.keywords import with_post_id, extract_top_keywords
from threadpulse.operators.listings import POST_KEY
from threadpulse.operators.partitioning import (
    as_lookup,
    prepare_for_skew_join,
    repartition_if_small,
)
from threadpulse.operators.tokens import (
    TOKENIZATIONS,
    mark_content,
    phrase_columns,
    tokenize,
)
from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.storage import materialize

_TERM_KEY = ["post_id", "term"]


def thread_keywords(
    comments: DataFrame,
    stop_words: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    block_size: int = 1024,
) -> DataFrame:
    """Return ranked keywords for each post, treating its comments as one newline-separated text.

    ``comments`` has one ``body`` per post and ``pos``. ``block_size`` is the number of comment
    positions per block.
    """
    blocks = with_post_id(
        comments.groupBy(*POST_KEY, F.expr(f"pos div {block_size} AS block")).agg(
            F.array_join(collect_in_order(F.col("body"), F.col("pos")), "\n").alias(
                "text"
            )
        )
    )
    threads = blocks.groupBy(*POST_KEY).agg(
        F.min("post_id").alias("post_id"), F.count("*").alias("n")
    )
    large_threads = materialize(threads.filter("n > 1").drop("n"))

    keywords = extract_top_keywords(
        blocks.join(as_lookup(large_threads), POST_KEY, "anti"), stop_words, settings
    )
    if not large_threads.isEmpty():
        large_thread_blocks = (
            blocks.drop("post_id")
            .join(as_lookup(large_threads), POST_KEY)
            .drop(*POST_KEY)
        )
        candidates = _candidates(
            _with_block_offsets(large_thread_blocks, settings), stop_words, settings
        )
        keywords = keywords.union(
            yake.get_top_candidates(candidates, settings.keyword_count)
        )
    post_keys = blocks.select("post_id", *POST_KEY)
    return keywords.join(post_keys, "post_id").select(
        *POST_KEY, "rank", "keyword", "score"
    )


def _with_block_offsets(blocks: DataFrame, settings: Settings) -> DataFrame:
    """Add each block's sentence offset within its thread and the thread's total sentence count.

    Also adds ``max_tokens``, an upper bound on the token count of any sentence in the thread.
    """
    # Filter nulls first so both join sides reuse this shuffle; a one-sided filter would prevent that.
    blocks = blocks.filter("block IS NOT NULL").repartition("post_id", "block")
    thread_window = Window.partitionBy("post_id")
    sentence_count = F.size(
        TOKENIZATIONS[settings.tokenization].sentences(F.col("text"))
    ).alias("size")
    offsets = blocks.select(
        "post_id", "block", sentence_count, F.length("text").alias("length")
    ).select(
        "post_id",
        "block",
        (F.sum("size").over(thread_window.orderBy("block")) - F.col("size")).alias(
            "sentences_before"
        ),
        F.sum("size").over(thread_window).alias("thread_sentences"),
        F.max("length").over(thread_window).alias("max_tokens"),
    )
    return materialize(repartition_if_small(blocks.join(offsets, ["post_id", "block"])))


def _candidates(
    blocks: DataFrame, stop_words: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the equivalent of `keywords.extract_keyword_candidates` on each thread's concatenated blocks."""
    longest = max(settings.max_words, 2)
    raw_tokens = tokenize(blocks, longest - 1, settings.tokenization)
    tokens = mark_content(raw_tokens, stop_words).withColumn(
        "sent_id", F.col("sentences_before") + F.col("sent_id")
    )
    # Each consumer reads only some phrase types; sorting lets Parquet predicate pushdown skip the rest.
    phrases = materialize(
        _count_phrases(tokens, stop_words, longest).sortWithinPartitions(
            "n_words", "is_candidate"
        )
    )
    terms = materialize(_score_terms(tokens, phrases))
    # Phrase scoring only needs the counts of bigrams on either side of a stop word.
    bigrams = phrases.filter("n_words = 2 AND NOT is_candidate").selectExpr(
        "post_id",
        "substring_index(keyword, ' ', 1) AS term",
        "substring_index(keyword, ' ', -1) AS next_1",
        "tf AS pair_tf",
    )

    phrase_cols = ["post_id", "keyword", "n_words", "occurrences", "place"]
    words = (
        phrases.filter(
            F.col("is_candidate") & F.col("n_words").isin(*settings.phrase_lengths)
        )
        .withColumnRenamed("tf", "occurrences")
        .withColumn("words", F.split("keyword", " "))
        .selectExpr(*phrase_cols, "words", "posexplode_outer(words) AS (i, term)")
        .selectExpr(
            *phrase_cols, "i", "term", "coalesce(get(words, i + 1), '') AS next_1"
        )
        .join(as_lookup(terms), _TERM_KEY)
        .join(as_lookup(bigrams), [*_TERM_KEY, "next_1"], "left")
    )
    pivot_exprs = [
        F.expr(f"max(if(i = {i}, {name}, NULL)) AS {name}_{i}")
        for i in range(settings.max_words)
        for name in ("score", "tf", "pair_tf")
    ]
    score_cases_sql = " ".join(
        f"WHEN {length} THEN {yake.phrase_score_sql(length)}"
        for length in settings.phrase_lengths
    )
    return (
        words.groupBy(*phrase_cols)
        .agg(*pivot_exprs)
        .selectExpr(
            *phrase_cols, f"CASE n_words {score_cases_sql} END / occurrences AS score"
        )
        .filter("score IS NOT NULL")
    )


def _count_phrases(tokens: DataFrame, stop_words: DataFrame, longest: int) -> DataFrame:
    """Return the count and first position of each thread's unigrams, bigrams and longer candidates.

    ``is_candidate`` is true if the phrase starts and ends with a content word.
    """
    spans = [phrase_columns(length) for length in range(1, longest + 1)]
    stack_args = ", ".join(
        f"{len(span)}, {span[-1]}, " + " || ' ' || ".join(span) for span in spans
    )
    ngrams = tokens.selectExpr(
        "*", f"stack({longest}, {stack_args}) AS (n_words, last_term, keyword)"
    )
    return (
        mark_content(
            ngrams.filter("keyword IS NOT NULL"),
            stop_words,
            "last_term",
            "ends_in_content",
        )
        .withColumn("is_candidate", F.expr("is_content AND ends_in_content"))
        .filter("n_words <= 2 OR is_candidate")
        .groupBy("post_id", "keyword", "n_words", "is_candidate")
        .agg(
            F.count("*").alias("tf"), F.expr("min(sent_id * max_tokens + pos) AS place")
        )
    )


def _score_terms(tokens: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each term's frequency ``tf`` per thread, and its ``score`` if it is a content word."""
    content_words = phrases.filter("n_words = 1 AND is_candidate")
    tf_stats = content_words.groupBy("post_id").agg(
        F.avg("tf").alias("mean_tf"),
        F.stddev_pop("tf").alias("std_tf"),
        F.max("tf").alias("max_tf"),
    )
    term_features = (
        _count_terms(phrases)
        .join(
            _compute_content_term_stats(tokens).withColumn("is_content", F.lit(True)),
            _TERM_KEY,
            "left",
        )
        .join(prepare_for_skew_join(tf_stats), "post_id")
        .transform(yake.add_features, *yake.FEATURES)
    )
    return yake.add_term_score(term_features).select(*_TERM_KEY, "tf", "score")


def _count_terms(phrases: DataFrame) -> DataFrame:
    """Compute term frequencies and left/right neighbour counts in one pass over unigrams and bigrams."""
    is_bigram = F.col("n_words") == 2
    side_conditions = {
        "left": is_bigram & (F.col("i") == 1),
        "right": is_bigram & (F.col("i") == 0),
    }

    def sum_tf_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("tf")).otherwise(0))

    return (
        phrases.filter("n_words <= 2")
        .selectExpr("*", "posexplode_outer(split(keyword, ' ')) AS (i, term)")
        .groupBy(*_TERM_KEY)
        .agg(
            sum_tf_if(~is_bigram).alias("tf"),
            *(
                sum_tf_if(condition).alias(f"n_{side}")
                for side, condition in side_conditions.items()
            ),
            *(
                F.count_if(condition).alias(f"distinct_{side}")
                for side, condition in side_conditions.items()
            ),
        )
    )


def _compute_content_term_stats(tokens: DataFrame) -> DataFrame:
    """Compute each content term's casing counts, sentence count and exact median sentence position.

    The window that sums the per-block counts also identifies which block contains the median.
    """
    block_stats = materialize(
        tokens.filter("is_content")
        .groupBy(*_TERM_KEY, "block", F.col("thread_sentences").alias("n_sentences"))
        .agg(
            F.count_if(F.expr(yake.IS_ACRONYM)).alias("tf_acronym"),
            F.count_if(F.expr(yake.IS_CAPITALIZED)).alias("tf_capital"),
            F.sort_array(F.collect_set("sent_id")).alias("sent_ids"),
        )
        .withColumn("size", F.size("sent_ids"))
    )
    term_window = Window.partitionBy(*_TERM_KEY)
    term_totals = {
        "tf_acronym": F.sum("tf_acronym").over(term_window),
        "tf_capital": F.sum("tf_capital").over(term_window),
        "term_sentences": F.sum("size").over(term_window),
    }
    count_cols = ["n_sentences", *term_totals]
    median_positions = (
        block_stats.withColumns(term_totals)
        .withColumn(
            "before", F.sum("size").over(term_window.orderBy("block")) - F.col("size")
        )
        .selectExpr(
            "*", "explode(array(term_sentences - 1, term_sentences)) AS twice_middle"
        )
        .withColumn("index", F.expr("twice_middle div 2 - before"))
        .filter("index >= 0 AND index < size")
        .selectExpr(*_TERM_KEY, "block", "int(index) AS index", *count_cols)
    )
    return (
        median_positions.join(
            block_stats.select(*_TERM_KEY, "block", "sent_ids"), [*_TERM_KEY, "block"]
        )
        .groupBy(*_TERM_KEY)
        .agg(
            F.expr("avg(sent_ids[index]) AS median_sent"),
            *(F.max(c).alias(c) for c in count_cols),
        )
    )
