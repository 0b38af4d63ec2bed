"""Train a classifier on human-assigned verdicts to predict which posts are positive.

The model is a Bernoulli naive Bayes over word features, restricted to those with a statistically
significant association with the verdict. Training is a per-word count aggregation and the weights
are a DataFrame, so neither the posts nor the vocabulary have to fit on one machine.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.functions import text
from threadpulse.operators.calendar import get_run_dates, filter_by_run_dates
from threadpulse.operators.evaluation import verdict_count_aggs, filter_labeled_posts
from threadpulse.operators.partitioning import as_lookup, repartition_if_small
from threadpulse.sources.day_folders import DailyPartitionedDataset
from threadpulse.storage import materialize

log = logging.getLogger(__name__)

# Words that negate the next token; "t" comes from tokenizing "isn't" and "don't".
NEGATIONS = ("hardly", "never", "no", "not", "t")

# Chi-squared critical value for p = 0.05 at one degree of freedom.
SIGNIFICANCE_THRESHOLD = 3.84

# Decimal sums are order-independent, so identical texts get identical probabilities.
_WEIGHT_TYPE = "decimal(18, 12)"


@dataclass(frozen=True)
class VerdictModel:
    """Naive Bayes classifier for post verdicts.

    The log odds of a positive verdict are ``bias`` plus the ``weight`` of each ``feature`` present.
    """

    weights: DataFrame
    bias: float

    @classmethod
    def train(cls, posts: DataFrame, min_posts: int = 3) -> "VerdictModel":
        """Train on labeled posts. Unless both classes occur, every predicted probability is 0.5."""
        labeled_posts = filter_labeled_posts(posts)
        total_liked, total_disliked = (
            float(count) for count in labeled_posts.agg(*verdict_count_aggs()).first()
        )
        total = total_liked + total_disliked

        doc_freq = F.col("n_liked") + F.col("n_disliked")
        chi_squared = F.try_divide(
            total
            * (F.col("n_liked") * total_disliked - F.col("n_disliked") * total_liked)
            ** 2,
            total_liked * total_disliked * doc_freq * (total - doc_freq),
        )
        # Smooth both likelihoods with two pseudo-counts, split according to the class prior.
        p_given_liked = (F.col("n_liked") + 2 * total_liked / max(total, 1)) / (
            total_liked + 2
        )
        p_given_disliked = (
            F.col("n_disliked") + 2 * total_disliked / max(total, 1)
        ) / (total_disliked + 2)
        absent_weight = F.log((1 - p_given_liked) / (1 - p_given_disliked))
        features = materialize(
            repartition_if_small(labeled_posts)
            .select(
                "verdict", F.explode(_extract_features(F.col("text"))).alias("feature")
            )
            .groupBy("feature")
            .agg(*verdict_count_aggs())
            .filter((doc_freq >= min_posts) & (chi_squared >= SIGNIFICANCE_THRESHOLD))
            .select(
                "feature",
                (F.log(p_given_liked / p_given_disliked) - absent_weight)
                .cast(_WEIGHT_TYPE)
                .alias("weight"),
                absent_weight.cast(_WEIGHT_TYPE).alias("if_absent"),
            )
        )
        prior_log_odds = (
            math.log(total_liked / total_disliked)
            if total_liked and total_disliked
            else 0.0
        )
        (total_absent_weight,) = features.agg(F.sum("if_absent")).first()
        return cls(
            features.drop("if_absent"), prior_log_odds + float(total_absent_weight or 0)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VerdictModel":
        """Load a model written to ``folder`` by `save`."""
        (bias,) = spark.read.schema("bias double").json(f"{folder}/bias").first()
        return cls(spark.read.parquet(f"{folder}/weights"), bias)

    def save(self, folder: str) -> None:
        """Write the model to ``folder``, which must not already contain one."""
        self.weights.write.parquet(f"{folder}/weights")
        _write_json_record(self.weights.sparkSession, f"{folder}/bias", bias=self.bias)

    def predict(self, posts: DataFrame) -> DataFrame:
        """Replace ``text`` with the ``probability`` of verdict 1 and the ``predicted`` verdict.

        The remaining columns must uniquely identify a post and do not affect the prediction.
        """
        key_columns = posts.drop("text").columns
        log_odds = self.bias + F.coalesce(F.sum("weight").cast("double"), F.lit(0.0))
        return (
            repartition_if_small(posts)
            .select(
                *key_columns,
                F.explode_outer(_extract_features(F.col("text"))).alias("feature"),
            )
            .join(as_lookup(self.weights), "feature", "left")
            .groupBy(*key_columns)
            .agg((1 / (1 + F.exp(-log_odds))).alias("probability"))
            .withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))
        )


def train_and_evaluate(
    posts: DataFrame, output_path: str, test_days: int = 3
) -> DataFrame:
    """Hold out the latest ``test_days`` run dates, train on the rest and return test predictions.

    Writes the model to ``<output_path>/model`` and its `quality` metrics on the test set to
    ``<output_path>/quality``.
    """
    run_dates = get_run_dates(posts)
    model = VerdictModel.train(filter_by_run_dates(posts, run_dates[:-test_days]))
    model.save(f"{output_path}/model")

    test_posts = filter_by_run_dates(posts, run_dates[-test_days:]).select(
        "post_id", "verdict", "text"
    )
    predictions = materialize(model.predict(test_posts))
    metrics = quality(predictions)
    _write_json_record(posts.sparkSession, f"{output_path}/quality", **metrics)
    log.info("verdict model on the %d newest days: %s", test_days, metrics)
    return predictions


def write_daily_predictions(
    model: VerdictModel, posts: DataFrame, output_path: str
) -> None:
    """Let the days of ``posts`` replace their predictions in ``<output>/predictions``."""
    predictions = model.predict(posts.select("run_date", "post_id", "link", "text"))
    schema = "post_id bigint, link string, probability double, predicted int"
    DailyPartitionedDataset(f"{output_path}/predictions", "parquet", schema).replace(
        predictions, get_run_dates(posts)
    )


def quality(predictions: DataFrame) -> dict[str, float | None]:
    """Compute accuracy and area under the ROC curve over the predictions for labeled posts."""
    labeled_predictions = filter_labeled_posts(predictions)
    is_correct = (F.col("predicted") == F.col("verdict")).cast("int")
    n_liked, n_disliked, accuracy = labeled_predictions.agg(
        *verdict_count_aggs(), F.avg(is_correct)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="verdict"
    )
    auc = evaluator.evaluate(labeled_predictions) if n_liked and n_disliked else None
    return {
        "n_posts": n_liked + n_disliked,
        "accuracy": accuracy,
        "area_under_roc": auc,
    }


def _extract_features(text_col: Column) -> Column:
    """Extract distinct lowercase words, merging negations such as "not good" into ``not_good``."""
    normalized = F.lower(F.array_join(text.tokenize_with_chunk_breaks(text_col), " "))
    with_negations = F.regexp_replace(
        normalized, rf"(?<!\S)(?:{'|'.join(NEGATIONS)}) (?=\S)", "not_"
    )
    return F.array_remove(F.array_distinct(F.split(with_negations, " ")), "")


def _write_json_record(
    spark: SparkSession, folder: str, **values: float | None
) -> None:
    columns = [F.lit(value).alias(name) for name, value in values.items()]
    spark.range(1, numPartitions=1).select(*columns).write.json(folder)
