"""``pyspark.ml.Pipeline`` stages for sentences, tokens, lemmas, keywords and sentiment.

Each stage is a transformer that adds a column to any DataFrame and needs no fitting. Saving and
loading a pipeline preserves the params and dictionaries of its stages::

    Pipeline(stages=[
        SentenceSplitter(inputCol="text", outputCol="sentences"),
        KeywordExtractor(inputCol="sentences", outputCol="keywords"),
        SentimentScorer(inputCol="keywords", outputCol="score", lemmaPath=..., lexiconPath=...),
    ])
"""

from abc import abstractmethod
from typing import Any, ClassVar

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from threadpulse.functions.arrays import collect_in_order
from threadpulse.functions.text import find_all_matches
from threadpulse.operators.keywords import (
    repartition_posts,
    extract_keyword_lists,
    keyword_string,
)
from threadpulse.operators.partitioning import repartition_if_small
from threadpulse.operators.sentiment import lemmatize, score_texts, sentiment_label
from threadpulse.operators.tokens import TOKENIZATIONS
from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.sources.dictionaries import (
    Dictionaries,
    parse_lemmas,
    parse_lexicon,
    build_stop_words_df,
)
from threadpulse.sources.raw_files import read_concatenated_lines
from threadpulse.storage import materialize

_ROW_ID_COLUMN = "_threadpulse_row"


def _make_param(name: str, doc: str, converter: Any) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _BaseStage(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base stage that accepts params and lookup DataFrames (`TABLES`) as keyword arguments."""

    DEFAULT_PARAMS: ClassVar[dict[str, Any]] = {}
    TABLES: ClassVar[tuple[str, ...]] = ()

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self.tables = {name: params.pop(name) for name in self.TABLES if name in params}
        self._setDefault(**self.DEFAULT_PARAMS)
        self._set(**params)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Return the supplied or saved lookup table, or else build it from the params."""
        if name in self.tables:
            return self.tables[name]
        if name == "stop_words":
            return build_stop_words_df(spark, self.getOrDefault("stopWords"))
        parse, path_param = (
            (parse_lemmas, "lemmaPath")
            if name == "lemmas"
            else (parse_lexicon, "lexiconPath")
        )
        return parse(read_concatenated_lines(spark, self.getOrDefault(path_param)))

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        for name in self.instance.TABLES:
            self.instance.table(self.sparkSession, name).write.parquet(f"{path}/{name}")


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> _BaseStage:
        stage = super().load(path)
        stage.tables = {
            name: self.sparkSession.read.parquet(f"{path}/{name}")
            for name in stage.TABLES
        }
        return stage


class _HasTokenization(Params):
    tokenization = _make_param(
        "tokenization", "'plain' or 'natural'", TypeConverters.toString
    )


class _HasLemmaPath(Params):
    lemmaPath = _make_param(
        "lemmaPath", "lines 'lemma -> form<TAB>form'", TypeConverters.toString
    )


class _JoinByRowIdStage(_BaseStage):
    """Base stage that computes a value per row from exploded words and joins it back by row ID."""

    idCol = _make_param(
        "idCol",
        "a column of unique ids that are never null; without one, the rows are numbered and stored",
        TypeConverters.toString,
    )

    @abstractmethod
    def _compute(self, df: DataFrame) -> DataFrame:
        """Map ``(post_id, given)`` rows to ``post_id`` and the output value.

        For array outputs, missing rows are filled with an empty array after the join.
        """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.isDefined(self.idCol):
            keyed_df = dataset.withColumn(
                _ROW_ID_COLUMN, F.col(self.getOrDefault(self.idCol))
            )
        else:
            keyed_df = materialize(
                dataset.withColumn(_ROW_ID_COLUMN, F.monotonically_increasing_id())
            )
        output_col = self.getOutputCol()
        values_df = self._compute(
            keyed_df.select(_ROW_ID_COLUMN, self.getInputCol()).toDF("post_id", "given")
        )
        joined_df = keyed_df.join(
            values_df.toDF(_ROW_ID_COLUMN, output_col), _ROW_ID_COLUMN, "left"
        ).drop(_ROW_ID_COLUMN)
        if isinstance(joined_df.schema[output_col].dataType, ArrayType):
            return joined_df.withColumn(output_col, F.coalesce(output_col, F.array()))
        return joined_df


class SentenceSplitter(_BaseStage, _HasTokenization):
    """Splits a text into an array of sentences. Null input yields an empty array."""

    idCol = _make_param(
        "idCol",
        "the id column of later stages; texts are partitioned by it, so their lists need not move",
        TypeConverters.toString,
    )

    DEFAULT_PARAMS = {"tokenization": DEFAULT_SETTINGS.tokenization}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.isDefined(self.idCol):
            dataset = repartition_posts(
                dataset, self.getOrDefault(self.idCol), self.getInputCol()
            )
        split_sentences = TOKENIZATIONS[self.getOrDefault(self.tokenization)].sentences
        sentences = split_sentences(F.coalesce(self.getInputCol(), F.lit("")))
        return dataset.withColumn(
            self.getOutputCol(), F.transform(sentences, lambda s: F.trim(s))
        )


class WordTokenizer(_BaseStage, _HasTokenization):
    """Tokenizes a text or an array of sentences into an array of words, preserving case."""

    DEFAULT_PARAMS = {"tokenization": DEFAULT_SETTINGS.tokenization}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        word_pattern = TOKENIZATIONS[self.getOrDefault(self.tokenization)].word
        return dataset.withColumn(
            self.getOutputCol(),
            find_all_matches(F.concat_ws(" ", self.getInputCol()), word_pattern),
        )


class Lemmatizer(_JoinByRowIdStage, _HasLemmaPath):
    """Lemmatizes an array of words. Unknown words fall back to their lowercase form."""

    TABLES = ("lemmas",)

    def _compute(self, df: DataFrame) -> DataFrame:
        tokens = df.selectExpr("post_id", "posexplode_outer(given) AS (pos, token)")
        lemmas = self.table(df.sparkSession, "lemmas")
        lemmatized_df = lemmatize(
            tokens.withColumn("term", F.lower("token")), lemmas, "term"
        )
        return lemmatized_df.groupBy("post_id").agg(
            collect_in_order(F.col("lemma"), F.col("pos"))
        )


class KeywordExtractor(_JoinByRowIdStage, _HasTokenization):
    """Extracts an array of keywords from a text or an array of sentences, highest ranked first.

    The result is materialized so that downstream stages do not recompute it.
    """

    keywordCount = _make_param(
        "keywordCount", "keywords per text at most", TypeConverters.toInt
    )
    minWords = _make_param(
        "minWords", "words in the shortest keyword", TypeConverters.toInt
    )
    maxWords = _make_param(
        "maxWords", "words in the longest keyword", TypeConverters.toInt
    )
    stopWords = _make_param(
        "stopWords",
        "words that cannot start or end a keyword; by default Spark's list for English",
        TypeConverters.toListString,
    )

    TABLES = ("stop_words",)
    DEFAULT_PARAMS = {
        "tokenization": DEFAULT_SETTINGS.tokenization,
        "keywordCount": DEFAULT_SETTINGS.keyword_count,
        "minWords": DEFAULT_SETTINGS.min_words,
        "maxWords": DEFAULT_SETTINGS.max_words,
        "stopWords": None,
    }

    def _compute(self, df: DataFrame) -> DataFrame:
        settings = Settings(
            tokenization=self.getOrDefault(self.tokenization),
            keyword_count=self.getOrDefault(self.keywordCount),
            min_words=self.getOrDefault(self.minWords),
            max_words=self.getOrDefault(self.maxWords),
        )
        text = F.col("given")
        if isinstance(df.schema["given"].dataType, ArrayType):
            # One sentence per line. The leading space preserves punctuation-only sentences.
            text = F.concat_ws("\n ", F.lit(""), text)
        posts = df.select("post_id", text.alias("text"))
        stop_words = self.table(df.sparkSession, "stop_words")
        return materialize(extract_keyword_lists(posts, stop_words, settings))


class SentimentScorer(_JoinByRowIdStage, _HasLemmaPath):
    """Scores the sentiment of a text or an array of keywords. Input with no words yields null."""

    lexiconPath = _make_param(
        "lexiconPath", "lines 'word,label'", TypeConverters.toString
    )
    asLabel = _make_param(
        "asLabel",
        "give 'positive' or 'negative', not a score",
        TypeConverters.toBoolean,
    )
    increment = _make_param(
        "increment", "factor after a word like 'very'", TypeConverters.toFloat
    )
    decrement = _make_param(
        "decrement", "factor after a word like 'slightly'", TypeConverters.toFloat
    )
    revert = _make_param(
        "revert", "factor after a word like 'not'", TypeConverters.toFloat
    )

    TABLES = ("lemmas", "lexicon")
    DEFAULT_PARAMS = {
        "asLabel": False,
        "increment": DEFAULT_SETTINGS.increment,
        "decrement": DEFAULT_SETTINGS.decrement,
        "revert": DEFAULT_SETTINGS.revert,
    }

    def _compute(self, df: DataFrame) -> DataFrame:
        settings = Settings(
            increment=self.getOrDefault(self.increment),
            decrement=self.getOrDefault(self.decrement),
            revert=self.getOrDefault(self.revert),
        )
        # Array elements are joined with commas, so a modifier never affects the next phrase.
        texts = repartition_if_small(
            df.select("post_id", keyword_string(F.col("given")).alias("text"))
        )
        lemmas, lexicon = (self.table(df.sparkSession, name) for name in self.TABLES)
        score = F.col("score")
        sentiment = sentiment_label(score) if self.getOrDefault(self.asLabel) else score
        return score_texts(texts, ["post_id"], lemmas, lexicon, settings).select(
            "post_id", sentiment
        )


def build_annotation_pipeline(
    dictionaries: Dictionaries, settings: Settings = DEFAULT_SETTINGS
) -> PipelineModel:
    """Build a pipeline of all five stages for ``(post_id, text)`` rows.

    It adds the columns ``sentences``, ``tokens``, ``lemmas``, ``keywords`` and ``sentiment``.
    """
    tokenization_params = {"tokenization": settings.tokenization}
    return PipelineModel(
        [
            SentenceSplitter(
                inputCol="text",
                outputCol="sentences",
                idCol="post_id",
                **tokenization_params,
            ),
            WordTokenizer(
                inputCol="sentences", outputCol="tokens", **tokenization_params
            ),
            Lemmatizer(
                inputCol="tokens",
                outputCol="lemmas",
                idCol="post_id",
                lemmas=dictionaries.lemmas,
            ),
            KeywordExtractor(
                inputCol="sentences",
                outputCol="keywords",
                idCol="post_id",
                stop_words=dictionaries.stop_words,
                keywordCount=settings.keyword_count,
                minWords=settings.min_words,
                maxWords=settings.max_words,
                **tokenization_params,
            ),
            SentimentScorer(
                inputCol="keywords",
                outputCol="sentiment",
                idCol="post_id",
                asLabel=True,
                lemmas=dictionaries.lemmas,
                lexicon=dictionaries.lexicon,
                increment=settings.increment,
                decrement=settings.decrement,
                revert=settings.revert,
            ),
        ]
    )
