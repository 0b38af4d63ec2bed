"""Find synonymous words and keywords by distributional similarity.

Each word is represented by the adjacent words that co-occur with it more often than expected by
chance (positive pointwise mutual information; Levy, Goldberg and Dagan, "Improving
distributional similarity with lessons learned from word embeddings", 2015). This only needs counts,
so unlike a trained embedding, the vocabulary does not have to fit on one machine. Like any
distributional method, it can mistake antonyms such as "hot" and "cold" for synonyms.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.arrays import collect_in_order
from threadpulse.operators.graphs import connected_components
from threadpulse.operators.partitioning import (
    as_lookup,
    prepare_for_skew_join,
    repartition_if_small,
)
from threadpulse.operators.ranking import top_n_per_group
from threadpulse.operators.tokens import mark_content, tokenize
from threadpulse.storage import materialize

# Critical value of the log-likelihood ratio for p = 0.0001 at one degree of freedom.
SIGNIFICANCE_THRESHOLD = 15.14


def build_context_vectors(
    texts: DataFrame, stop_words: DataFrame, min_count: int = 3, min_contexts: int = 5
) -> DataFrame:
    """Build sparse unit vectors ``(term, context, weight)`` for the content words of ``texts``.

    A context is kept if it co-occurs with the word at least ``min_count`` times and significantly
    more often than expected by chance; otherwise all rare words would look similar just from
    appearing next to "the" a few times. Words with fewer than ``min_contexts`` such contexts are
    dropped. The ``uses`` column holds the word's frequency.
    """
    counts = materialize(
        mark_content(tokenize(repartition_if_small(texts.select("text"))), stop_words)
        .filter("is_content")
        .selectExpr(
            "term", "explode(array(previous || ' _', '_ ' || next_1)) AS context"
        )
        .filter("context IS NOT NULL")
        .groupBy("term", "context")
        .count()
    )
    (total,) = counts.agg(F.sum("count")).first()
    term_totals = counts.groupBy("term").agg(F.sum("count").alias("uses"))
    context_totals = counts.groupBy("context").agg(F.sum("count").alias("context_uses"))
    observed = F.col("count")
    expected = F.col("uses") / F.lit(total) * F.col("context_uses")
    pmi = F.log(observed / expected)
    log_likelihood_ratio = 2 * (observed * pmi - observed + expected)
    weights = materialize(
        counts.filter(observed >= min_count)
        .join(as_lookup(term_totals), "term")
        .join(as_lookup(context_totals), "context")
        .filter(
            (observed > expected) & (log_likelihood_ratio >= SIGNIFICANCE_THRESHOLD)
        )
        .select("term", "uses", "context", pmi.alias("weight"))
    )
    norms = (
        weights.groupBy("term")
        .agg(
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"),
            F.count("*").alias("n_contexts"),
        )
        .filter(F.col("n_contexts") >= min_contexts)
    )
    return weights.join(as_lookup(norms), "term").selectExpr(
        "term", "uses", "context", "weight / norm AS weight"
    )


def find_similar_pairs(
    context_vectors: DataFrame, min_similarity: float = 0.7, words_per_task: int = 1000
) -> DataFrame:
    """Pair each ``term`` with every more frequent ``synonym`` that meets ``min_similarity``.

    Prefix filtering finds every pair without an all-pairs comparison (Anastasiu and Karypis,
    "L2AP", 2014). With each word's contexts ordered rarest first, the cosine ``similarity`` of two
    words is at most the product of their suffix norms from the first shared context, so they only
    need to be joined on contexts where that product is large enough. Contexts that still hold many
    words are salted across several tasks to limit skew.
    """
    vectors = materialize(context_vectors)
    context_counts = vectors.groupBy("context").agg(F.count("*").alias("reach"))
    suffix_window = Window.partitionBy("term").orderBy(F.desc("reach"), "context")
    threshold = min_similarity - 1e-9
    prefixes = materialize(
        vectors.join(as_lookup(context_counts), "context")
        .withColumn("rest", F.sqrt(F.sum(F.col("weight") ** 2).over(suffix_window)))
        .filter(F.col("rest") >= threshold)
        .selectExpr("context", "struct(uses, term, rest) AS word")
    )
    salt_counts = prefixes.groupBy("context").agg(
        F.ceil(F.count("*") / words_per_task).alias("shares")
    )
    with_salt_counts = prefixes.join(as_lookup(salt_counts), "context")
    salted = with_salt_counts.selectExpr(
        "context", "pmod(xxhash64(word.term), shares) AS share", "word AS a"
    )
    replicated = with_salt_counts.selectExpr(
        "context", "explode(sequence(0, shares - 1)) AS share", "word AS b"
    )
    candidates = (
        salted.join(replicated, ["context", "share"])
        .filter(
            (F.col("a") < F.col("b")) & (F.col("a.rest") * F.col("b.rest") >= threshold)
        )
        .selectExpr("a.term", "b.term AS synonym")
        .distinct()
    )
    synonym_vectors = vectors.selectExpr(
        "term AS synonym", "context", "weight AS other_weight"
    )
    return (
        vectors.join(prepare_for_skew_join(candidates), "term")
        .join(synonym_vectors, ["synonym", "context"])
        .groupBy("term", "synonym")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("other_weight")), 9).alias(
                "similarity"
            )
        )
        .filter(F.col("similarity") >= min_similarity)
    )


def find_nearest_synonyms(
    context_vectors: DataFrame, min_similarity: float = 0.7
) -> DataFrame:
    """Return the most similar ``synonym`` for each ``term`` from `find_similar_pairs`."""
    pairs = find_similar_pairs(context_vectors, min_similarity)
    return top_n_per_group(pairs, ["term"], [F.desc("similarity"), "synonym"], 1).drop(
        "rank"
    )


def canonicalize_keywords(mentions: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Map each keyword to its group's ``canonical`` form, the keyword with the most posts.

    Keywords share a group if they match word for word, treating synonyms from
    `find_nearest_synonyms` as equal. Aggregating by ``canonical`` keeps a trend from being split
    across variants; ``group_size`` is 1 for a keyword without synonyms.
    """
    components = connected_components(synonyms.selectExpr("term AS a", "synonym AS b"))
    normalized_word = F.coalesce("component", "node")
    keywords = materialize(
        mentions.groupBy("keyword")
        .agg(F.count("*").alias("n_posts"))
        .select("*", F.posexplode(F.split("keyword", " ")).alias("word_pos", "node"))
        .join(as_lookup(components), "node", "left")
        .groupBy("keyword", "n_posts")
        .agg(
            F.array_join(
                collect_in_order(normalized_word, F.col("word_pos")), " "
            ).alias("meaning")
        )
    )
    groups = keywords.groupBy("meaning").agg(
        F.expr("min_by(keyword, struct(-n_posts, keyword)) AS canonical"),
        F.count("*").alias("group_size"),
    )
    joined = keywords.join(as_lookup(groups), "meaning")
    return joined.select("keyword", "n_posts", "canonical", "group_size")
