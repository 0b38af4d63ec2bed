"""Data quality checks on the report inputs: the crawl, the forum list, and the dictionaries.

Problems in these inputs do not fail any job. They silently reduce report coverage, so they need
explicit checks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions import links, text
from threadpulse.operators.calendar import get_run_dates
from threadpulse.operators.comments import pivot_comment_slots, merge_slots_to_array
from threadpulse.operators.partitioning import as_lookup
from threadpulse.settings import DEFAULT_SETTINGS, Settings
from threadpulse.sources import dictionaries
from threadpulse.storage import materialize


def compute_crawl_health(pages: DataFrame) -> DataFrame:
    """Count fetch attempts and URLs by final state, per run date and page ``kind``.

    A URL is 'unfetched' if no attempt returned a page. Otherwise its latest page sets the state:
    'cut_off' if it does not end in ``</html>``, 'error' if it has no links, and 'usable' otherwise.
    Pages are classified before the shuffle, so only their state is shuffled, not the HTML.
    """
    html = F.col("html")
    state = (
        F.when(~html.rlike(r"(?i)</html>\s*+\z"), "cut_off")
        .when(~html.rlike(r"(?i)<a\s"), "error")
        .otherwise("usable")
    )
    fetched_page = F.when(
        html.isNotNull(), F.struct("fetched_at", "page_id", state.alias("state"))
    )
    url_stats = pages.groupBy("run_date", "url").agg(
        F.count("*").alias("n_attempts"),
        F.count_if(html.isNull()).alias("n_failed"),
        F.coalesce(F.max(fetched_page)["state"], F.lit("unfetched")).alias("state"),
    )
    page_kind = F.when(links.is_thread_url(F.col("url")), "thread").otherwise("listing")
    return url_stats.groupBy("run_date", page_kind.alias("kind")).agg(
        F.sum("n_attempts").alias("n_attempts"),
        F.sum("n_failed").alias("n_failed_attempts"),
        F.count("*").alias("n_addresses"),
        *(
            F.count_if(F.col("state") == state_name).alias(f"n_{state_name}")
            for state_name in ("unfetched", "cut_off", "error", "usable")
        ),
    )


def find_boilerplate_replies(
    captures: DataFrame, settings: Settings = DEFAULT_SETTINGS, min_posts: int = 3
) -> DataFrame:
    """Return each comment ``body`` that appears in the text of at least ``min_posts`` posts.

    A bot notice pinned to every thread biases the keywords and sentiment of all those posts,
    especially as early words have the most weight. ``n_first`` counts the posts where it is the
    first comment. Captures that were superseded or follow a missing position are never part of a
    post's text, so they are excluded.
    """
    top_captures = captures.filter(F.col("pos").between(1, settings.comments_per_post))
    return (
        merge_slots_to_array(pivot_comment_slots(top_captures, settings), settings)
        .selectExpr("run_date", "link", "posexplode(comments) AS (pos, body)")
        .filter(F.col("body") != "")
        .groupBy("body", "link")
        .agg(F.min("pos").alias("best_pos"), F.max("run_date").alias("last_date"))
        .groupBy("body")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_if(F.col("best_pos") == 0).alias("n_first"),
            F.max("last_date").alias("last_date"),
        )
        .filter(F.col("n_posts") >= min_posts)
    )


def recommend_forum_list_changes(
    entries: DataFrame, forums: DataFrame, quiet_runs: int = 7
) -> DataFrame:
    """Return a recommendation (``advice``) for each forum that is followed or appears in listings.

    A forum is active if its ``last_date`` with a listed post is among the last ``quiet_runs`` run
    dates. A followed forum gets 'keep' if it is active and 'drop' otherwise. An unfollowed forum
    gets 'respelling' if its name differs from a followed one only by case, 'follow' if it is active
    and its mean comment count is at least the average across followed forums, and 'ignore'
    otherwise.
    """
    is_active = F.col("last_date").isin(get_run_dates(entries)[-quiet_runs:])
    last_date = F.max("last_date").alias("last_date")
    listing_stats = (
        entries.filter(links.is_post_link(F.col("link")))
        .withColumnRenamed("run_date", "last_date")
        .groupBy("forum", "link")
        .agg(F.max(links.shown_comments(F.col("caption"))).alias("shown"), last_date)
        .groupBy("forum")
        .agg(
            F.count("*").alias("n_posts"),
            F.avg("shown").alias("mean_comments"),
            last_date,
        )
    )
    followed = forums.select("forum", F.lit(True).alias("is_followed"))
    forum_stats = materialize(
        followed.join(listing_stats, "forum", "full").fillna(
            {"is_followed": False, "n_posts": 0}
        )
    )
    (baseline_comments,) = (
        forum_stats.filter("is_followed").agg(F.avg("mean_comments")).first()
    )
    lowercase_names = forums.select(F.lower("forum").alias("folded")).distinct()
    advice = (
        F.when(F.col("is_followed"), F.when(is_active, "keep").otherwise("drop"))
        .when(F.col("folded").isNotNull(), "respelling")
        .when(
            is_active & (F.col("mean_comments") >= F.lit(baseline_comments)), "follow"
        )
        .otherwise("ignore")
    )
    joined = forum_stats.join(
        as_lookup(lowercase_names), F.lower("forum") == F.col("folded"), "left"
    )
    return joined.select(*forum_stats.columns, advice.alias("advice"))


def audit_dictionaries(lemma_lines: DataFrame, sentiment_lines: DataFrame) -> DataFrame:
    """Return every line of both dictionaries with a ``status``, as parsing silently skips bad lines.

    The status is 'blank', 'malformed', 'overridden' (by later lines), 'unreachable' (no token can
    match it), or 'used'. A sentiment entry is unreachable if it is not a single word or is
    lemmatized to a different word, unless another word form is lemmatized to it.
    """
    forms = _flag_last_entry_per_key(
        dictionaries.parse_lemma_entries(lemma_lines), "form"
    )
    forms = forms.withColumn("is_reachable", _is_word("form"))

    lemmas = dictionaries.parse_lemmas(lemma_lines)
    mapped_forms = lemmas.selectExpr("form AS word", "true AS is_form")
    single_word_forms = lemmas.filter(_is_word("form"))
    reachable_lemmas = single_word_forms.selectExpr(
        "lemma AS word", "true AS is_lemma"
    ).distinct()
    sentiment_entries = (
        _flag_last_entry_per_key(
            dictionaries.parse_lexicon_entries(sentiment_lines), "word"
        )
        .join(as_lookup(mapped_forms), "word", "left")
        .join(as_lookup(reachable_lemmas), "word", "left")
        .withColumn(
            "is_reachable",
            F.col("is_lemma").isNotNull()
            | (_is_word("word") & F.col("is_form").isNull()),
        )
    )
    return _with_line_status("lemmas", lemma_lines, forms).union(
        _with_line_status("sentiment", sentiment_lines, sentiment_entries)
    )


def _is_word(col_name: str) -> Column:
    return F.col(col_name).rlike(rf"^{text.WORD_PATTERN}\z")


def _flag_last_entry_per_key(entries: DataFrame, key: str) -> DataFrame:
    last_lines = entries.groupBy(key).agg(F.max("line_no").alias("last_line"))
    return entries.join(as_lookup(last_lines), key).withColumn(
        "wins", F.expr("line_no = last_line")
    )


def _with_line_status(
    dictionary_name: str, lines: DataFrame, entries: DataFrame
) -> DataFrame:
    line_flags = entries.groupBy("line_no").agg(
        F.expr("any(wins) AS wins"), F.expr("any(wins AND is_reachable) AS is_used")
    )
    status = (
        F.when(text.strip(F.col("line")) == "", "blank")
        .when(F.col("wins").isNull(), "malformed")
        .when(~F.col("wins"), "overridden")
        .when(~F.col("is_used"), "unreachable")
        .otherwise("used")
    )
    return lines.join(line_flags, "line_no", "left").select(
        F.lit(dictionary_name).alias("dictionary"),
        "line_no",
        "line",
        status.alias("status"),
    )
