"""YAKE scoring formulas, applied to the statistics computed by the keyword operators.

Campos et al., "YAKE! Keyword extraction from single documents using multiple local features",
Information Sciences 509 (2020). Each text is scored using only its own statistics, and a lower
score means a more important term or phrase.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.operators.ranking import top_n_per_group

# Scores equal to this many significant digits are treated as ties, to ignore floating-point noise.
SIGNIFICANT_DIGITS = 8

# Predicates on the output of `tokenize`. Lowercase ASCII tokens skip the regex evaluation.
_MAY_HAVE_CAPITALS = "(token <> term OR octet_length(token) > length(token))"
IS_ACRONYM = (
    rf"{_MAY_HAVE_CAPITALS} AND token RLIKE r'(?s)^(?=\P{{Ll}}{{2,}}+\z).*\p{{Lu}}'"
)
IS_CAPITALIZED = rf"pos > 0 AND {_MAY_HAVE_CAPITALS} AND token RLIKE r'^\p{{Lu}}'"

FEATURES = {
    "casing": "greatest(tf_acronym, tf_capital) / (1 + ln(tf))",
    "position": "ln(ln(3 + median_sent))",
    "frequency": "tf / (mean_tf + std_tf)",
    "relatedness": """
        1 + (distinct_left / greatest(n_left, 1) + distinct_right / greatest(n_right, 1))
            * tf / max_tf""",
    "spread": "term_sentences / n_sentences",
}
_TERM_SCORE = (
    "relatedness * position / (casing + frequency / relatedness + spread / relatedness)"
)


def add_features(terms: DataFrame, *names: str) -> DataFrame:
    """Add a column for each of the named `FEATURES`."""
    return terms.selectExpr("*", *(f"{FEATURES[name]} AS {name}" for name in names))


def add_term_score(terms: DataFrame) -> DataFrame:
    """Add a ``score`` column computed from all `FEATURES`; it is null unless ``is_content``."""
    return terms.selectExpr("*", f"if(is_content, {_TERM_SCORE}, NULL) AS score")


def phrase_score_sql(n_words: int) -> str:
    """Build the SQL expression for a phrase's score, before division by the phrase frequency.

    The score is null unless the first and last words are content words.

    Word ``i`` (zero-based) is described by three columns: ``score_i``, its term frequency ``tf_i``,
    and ``pair_tf_i``, the frequency of the bigram it forms with the next word. An interior stop word
    has no score and is instead weighted by the bigram probabilities with its two neighbours. With
    four or more words, several weakly associated stop words can make the denominator non-positive,
    in which case the score is null.
    """
    factors, summands = [], []
    for i in range(n_words):
        if i in (0, n_words - 1):
            factors.append(f"score_{i}")
            summands.append(f"score_{i}")
        else:
            bigram_prob = f"(pair_tf_{i - 1} / tf_{i - 1}) * (pair_tf_{i} / tf_{i})"
            factors.append(f"coalesce(score_{i}, 2 - {bigram_prob})")
            summands.append(f"coalesce(score_{i}, {bigram_prob} - 1)")
    return (
        f"try_divide({' * '.join(factors)}, greatest(1 + ({' + '.join(summands)}), 0))"
    )


def candidate_sort_order() -> list[Column | str]:
    """Return the candidate sort keys: rounded score, with ties broken by position, then length."""
    scale = f"pow(10, {SIGNIFICANT_DIGITS - 1} - floor(log10(score)))"
    return [F.expr(f"rint(score * {scale}) / {scale}"), "place", "n_words"]


def get_top_candidates(candidates: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` candidates for each post, with their ``rank``."""
    top_candidates = top_n_per_group(candidates, ["post_id"], candidate_sort_order(), n)
    return top_candidates.select("post_id", "rank", "keyword", "score")
