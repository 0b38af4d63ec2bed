"""Extract listing links and thread comments from fetched pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadpulse.functions import links, markup
from threadpulse.functions.arrays import collect_in_order
from threadpulse.operators.calendar import get_run_dates, cross_join_forum_dates
from threadpulse.operators.partitioning import (
    as_materialized_lookup,
    repartition_if_small,
)
from threadpulse.operators.ranking import latest_per_key, top_n_per_group
from threadpulse.settings import DEFAULT_SETTINGS, Settings

# Relative XPath from a comment to the element that contains its paragraphs.
COMMENT_BODY_PATH = "/div[2]/form/div/div"

_PAGE_KEY = ["run_date", "url"]
_RECENCY_COLUMNS = ["fetched_at", "page_id"]
# Every comment is followed by a spacer div, so match only odd-numbered divs.
_COMMENT_STEP = r"/div \d*[13579]"


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the latest successful fetch for each run date and URL."""
    fetched = pages.filter(F.col("html").isNotNull())
    return latest_per_key(fetched, _PAGE_KEY, _RECENCY_COLUMNS)


def get_thread_pages(pages: DataFrame, posts: DataFrame | None = None) -> DataFrame:
    """Return the latest successful fetch of each thread per run date, optionally limited to ``posts``.

    Pages are selected with a semi join on ``page_id``. This avoids sorting the HTML, and also
    avoids shuffling it as long as the IDs are small enough to broadcast.
    """
    fetched = pages.filter(
        links.is_thread_url(F.col("url")) & F.col("html").isNotNull()
    )
    latest = latest_per_key(fetched.drop("html"), _PAGE_KEY, _RECENCY_COLUMNS)
    if posts is not None:
        latest = latest.join(
            posts.selectExpr("run_date", "link AS url"), _PAGE_KEY, "semi"
        )
    page_ids = as_materialized_lookup(latest.select("page_id"))
    return repartition_if_small(fetched.join(page_ids, "page_id", "semi"), "url")


def extract_links(pages: DataFrame, css_class: str | None = None) -> DataFrame:
    """Explode ``html`` into one ``(pos, href, anchor_text)`` row per anchor that has an href.

    If ``css_class`` is given, only anchors with that class are kept and numbered.
    """
    exploded_anchors = F.posexplode(markup.links(F.col("html"), css_class)).alias(
        "pos", "anchor"
    )
    anchor = F.col("anchor")
    link_cols = {
        "href": markup.get_attribute(anchor, "href"),
        "anchor_text": markup.visible_text(anchor),
    }
    return (
        pages.select("*", exploded_anchors)
        .withColumns(link_cols)
        .drop("html", "anchor")
    )


def page_paragraphs(pages: DataFrame) -> DataFrame:
    """Explode ``html`` into one ``(pos, paragraph)`` row per paragraph."""
    exploded_paragraphs = F.posexplode(markup.extract_paragraphs(F.col("html"))).alias(
        "pos", "paragraph"
    )
    text = markup.extract_visible_text(F.col("paragraph"))
    return (
        pages.select("*", exploded_paragraphs)
        .withColumn("paragraph", text)
        .drop("html")
    )


def extract_listing_links(
    pages: DataFrame, forums: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the listing entries of ``forums`` as ``(run_date, forum, pos, link, caption)``."""
    listing_urls = forums.select(
        "forum", links.listing_url(F.col("forum"), settings).alias("url")
    )
    # Thread pages make up most of the data, so filter them out before the join can shuffle them.
    non_thread_pages = pages.filter(~links.is_thread_url(F.col("url")))
    listings = get_latest_pages(non_thread_pages.join(listing_urls, "url")).select(
        "run_date", "forum", "html"
    )
    return extract_links(listings, settings.post_link_class).select(
        "run_date",
        "forum",
        "pos",
        links.to_absolute_url(F.col("href"), settings).alias("link"),
        F.col("anchor_text").alias("caption"),
    )


def extract_thread_comments(
    pages: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    posts: DataFrame | None = None,
) -> DataFrame:
    """Return the first paragraph of each top-level comment as ``(run_date, link, pos, body)``.

    If ``posts`` is given, only pages matching its ``run_date`` and ``link`` are parsed.
    """
    comment_path_regex = (
        f"{markup.xpath_to_regex(settings.comment_list_path)}({_COMMENT_STEP})"
    )
    pos = F.expr("shiftright(int(substring_index(place, ' ', -1)), 1) + 1")
    threads = get_thread_pages(pages, posts)
    paragraphs = _extract_comment_paragraphs(threads, comment_path_regex).withColumn(
        "pos", pos
    )
    return top_n_per_group(paragraphs, [*_PAGE_KEY, "pos"], ["order"], 1).select(
        "run_date",
        F.col("url").alias("link"),
        "pos",
        markup.extract_visible_text(F.col("markup")).alias("body"),
    )


def extract_reply_trees(
    pages: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all comments and replies of each thread, with a 1-based ``comment_no`` in page order.

    ``parent_no`` identifies the parent comment, ``depth`` counts ancestors and ``n_replies`` counts
    descendants. ``body`` has one line for each of the comment's own paragraphs that is inside a form
    and outside any blockquote. It is null for a deleted comment, whose replies are still returned.
    """
    elements = markup.extract_containers_and_paragraphs(
        F.col("html"), settings.comment_class
    )
    is_container = F.col("markup").isNull()
    is_body_paragraph = F.col("note").contains("/form ") & ~F.col("note").contains(
        "/blockquote "
    )
    # Emit a comment once for itself and once per ancestor, and a paragraph only for its own comment.
    comment_elements = (
        get_thread_pages(pages)
        .select(*_PAGE_KEY, F.posexplode(elements).alias("order", "found"))
        .select(*_PAGE_KEY, "order", "found.*")
        .filter(is_container | is_body_paragraph)
        .withColumn(
            "chain", F.split(F.substring_index("note", "/", 1), ",").cast("array<int>")
        )
        .selectExpr(
            "*", "size(chain) - 1 AS depth", "try_element_at(chain, -2) AS parent_no"
        )
        .select("*", F.posexplode_outer("chain").alias("level", "comment_no"))
    )
    is_own_container = is_container & (F.col("level") == F.col("depth"))
    lines = collect_in_order(F.col("line"), F.col("order"))
    return (
        comment_elements.withColumn(
            "line", markup.extract_visible_text(F.col("markup"))
        )
        .groupBy(*_PAGE_KEY, "comment_no")
        .agg(
            F.max(F.when(is_own_container, F.col("parent_no"))).alias("parent_no"),
            F.max(F.when(is_own_container, F.col("depth"))).alias("depth"),
            (F.count_if(is_container) - 1).cast("int").alias("n_replies"),
            F.when(F.size(lines) > 0, F.array_join(lines, "\n")).alias("body"),
        )
        .withColumnRenamed("url", "link")
    )


def detect_thread_layouts(
    pages: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count thread pages and comments by run date and comment list XPath (``list_path``).

    A layout change such as an extra banner moves the comments, and extraction then silently returns
    nothing. Rows where ``is_expected`` is false show how much data is missed and which
    ``comment_list_path`` would extract it.
    """
    list_path = F.col("list_path")
    comment_lists = (
        _extract_comment_paragraphs(get_thread_pages(pages), f"(.*{_COMMENT_STEP})")
        .groupBy(
            *_PAGE_KEY,
            F.regexp_replace("place", f"{_COMMENT_STEP}$", "").alias("list_path"),
        )
        .agg(F.count_distinct("place").alias("n_comments"))
    )
    # Nested replies match the same pattern, so keep only the shallowest list on each page.
    outermost = top_n_per_group(
        comment_lists, _PAGE_KEY, [F.regexp_count(list_path, F.lit("/")), list_path], 1
    )
    is_expected = list_path.rlike(
        f"^{markup.xpath_to_regex(settings.comment_list_path)}$"
    )
    return outermost.groupBy(
        "run_date",
        markup.path_to_xpath(list_path).alias("list_path"),
        is_expected.alias("is_expected"),
    ).agg(F.count("*").alias("n_pages"), F.sum("n_comments").alias("n_comments"))


def find_pending_fetches(
    pages: DataFrame,
    forums: DataFrame,
    saved_links: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the listing and thread URLs with no successful fetch, with their failed attempt counts.

    Thread URLs come from the listings fetched so far and from ``saved_links``.
    """
    listings = cross_join_forum_dates(forums, get_run_dates(pages)).select(
        "run_date",
        F.lit("listing").alias("kind"),
        links.listing_url(F.col("forum"), settings).alias("url"),
    )
    link_cols = ["run_date", "forum", "link"]
    threads = (
        extract_listing_links(pages, forums, settings)
        .select(*link_cols)
        .union(saved_links.join(forums, "forum", "semi").select(*link_cols))
        .filter(links.is_post_link(F.col("link")))
        .select("run_date", F.lit("thread"), links.thread_url(F.col("link")))
    )
    attempts = pages.groupBy(*_PAGE_KEY).agg(
        F.count("*").alias("failed_attempts"), F.count("html").alias("successes")
    )
    return (
        listings.union(threads)
        .distinct()
        .join(attempts, _PAGE_KEY, "left")
        .fillna(0, ["failed_attempts", "successes"])
        .filter("successes = 0")
        .select("run_date", "kind", "url", "failed_attempts")
    )


def _extract_comment_paragraphs(pages: DataFrame, comment_path_regex: str) -> DataFrame:
    """Return the ``place`` and ``markup`` of each paragraph in comments whose path matches the regex."""
    parent_regex = f"^{comment_path_regex}{markup.xpath_to_regex(COMMENT_BODY_PATH)}$"
    paragraphs = F.posexplode(
        markup.extract_paragraphs_under(F.col("html"), parent_regex)
    ).alias("order", "found")
    return pages.select(*_PAGE_KEY, paragraphs).select(*_PAGE_KEY, "order", "found.*")
