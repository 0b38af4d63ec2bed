"""Unsupervised topic modeling of posts with latent Dirichlet allocation (LDA)."""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.arrays import collect_in_order
from threadpulse.operators.partitioning import repartition_texts
from threadpulse.operators.ranking import top_n_per_group
from threadpulse.operators.tokens import extract_content_terms
from threadpulse.storage import materialize


def fit_daily_topics(
    posts: DataFrame,
    stop_words: DataFrame,
    n_topics: int = 10,
    n_top_terms: int = 5,
    n_features: int = 2**16,
    max_iter: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Fit an LDA model and return each topic's ``name`` and ``share`` of posts per day.

    Each post is a mixture of topics, and ``n_posts`` counts the posts in which a topic is dominant.
    Posts without content words get a null topic, so each day's shares sum to 1 and its counts sum
    to its number of posts. Rare terms are not pruned: terms are hashed into ``n_features`` buckets
    to keep the model size fixed, and topics are named from the original terms of their posts.
    """
    texts = repartition_texts(posts.select("post_id", "text"), "post_id")
    post_terms = materialize(
        extract_content_terms(texts, stop_words)
        .groupBy("post_id")
        .agg(F.collect_list("term").alias("terms"))
        .sortWithinPartitions("post_id")
    )
    if post_terms.isEmpty():
        post_topics = post_terms.withColumn(
            "mixture", F.lit(None).cast("array<double>")
        )
    else:
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=n_features
        )
        term_counts = hashing_tf.transform(post_terms)
        lda = LDA(
            k=n_topics,
            maxIter=max_iter,
            subsamplingRate=1.0,
            learningOffset=1.0,
            seed=seed,
        )
        mixture = vector_to_array("topicDistribution").alias("mixture")
        post_topics = materialize(
            lda.fit(term_counts)
            .transform(term_counts)
            .select(*post_terms.columns, mixture)
        )

    topic_weights = (
        posts.select("post_id", "run_date")
        .join(post_topics.drop("terms"), "post_id", "left")
        .selectExpr("*", "array_position(mixture, array_max(mixture)) - 1 AS strongest")
        .selectExpr(
            "run_date", "strongest", "posexplode_outer(mixture) AS (topic, part)"
        )
    )
    daily_topics = topic_weights.groupBy("run_date", "topic").agg(
        F.expr("count_if(topic <=> strongest) AS n_posts"),
        F.expr("sum(coalesce(part, 1)) AS mass"),
    )
    share = F.col("mass") / F.sum("mass").over(Window.partitionBy("run_date"))
    # Safe to broadcast: the lookup has one row per topic.
    named_topics = daily_topics.join(
        F.broadcast(_top_terms_per_topic(post_topics, n_topics, n_top_terms)),
        "topic",
        "left",
    )
    return named_topics.select(
        "run_date", "topic", "name", "n_posts", share.alias("share")
    )


def _top_terms_per_topic(
    post_topics: DataFrame, n_topics: int, n_top_terms: int
) -> DataFrame:
    """Name each topic by its top terms: those both frequent and overrepresented in it."""

    def build_topic_array_expr(template: str) -> str:
        return (
            f"array({', '.join(template.format(topic) for topic in range(n_topics))})"
        )

    shares_expr = build_topic_array_expr(
        "sum(size(terms) * mixture[{}]) / sum(size(terms))"
    )
    (corpus_shares,) = post_topics.selectExpr(shares_expr).first()
    expected = (
        F.col("total") * F.lit(corpus_shares).cast("array<double>")[F.col("topic")]
    )
    term_weights = (
        post_topics.select(F.explode("terms").alias("term"), "mixture")
        .groupBy("term")
        .agg(
            F.count("*").alias("total"),
            F.expr(build_topic_array_expr("sum(mixture[{}])")).alias("uses"),
        )
        .selectExpr("term", "total", "posexplode(uses) AS (topic, uses)")
        .withColumn(
            "weight", F.round(F.col("uses") * F.log(F.col("uses") / expected), 6)
        )
    )
    return (
        top_n_per_group(
            term_weights, ["topic"], [F.desc("weight"), "term"], n_top_terms
        )
        .groupBy("topic")
        .agg(
            F.array_join(collect_in_order(F.col("term"), F.col("rank")), ", ").alias(
                "name"
            )
        )
    )
