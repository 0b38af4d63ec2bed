"""Column expressions for building and classifying forum URLs and parsing listing captions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadpulse.settings import Settings

# URL components used by the forum site.
FORUM_PATH = "/r/"
POST_PATH = "/comments/"
USER_PATH = "/user/"
SORT_BY_TOP_QUERY = "?sort=top"

_COMMENT_COUNT_PATTERN = r"^(\d(?:,*+\d){0,14}) comments?\z"


def listing_url(forum: Column, settings: Settings) -> Column:
    """Build the URL of a forum's post listing page."""
    return F.concat(F.lit(settings.site_address + FORUM_PATH), forum)


def thread_url(link: Column) -> Column:
    """Build the URL of a post with its top comments sorted first."""
    return F.concat(link, F.lit(SORT_BY_TOP_QUERY))


def is_thread_url(url: Column) -> Column:
    """Check whether a URL was built by `thread_url`."""
    return url.endswith(SORT_BY_TOP_QUERY)


def to_absolute_url(href: Column, settings: Settings) -> Column:
    """Prepend the site's base URL to an href that starts with a slash."""
    absolute_url = F.concat(F.lit(settings.site_address), href)
    return F.when(href.startswith("/"), absolute_url).otherwise(href)


def is_post_link(link: Column) -> Column:
    """Check whether a listing link should be crawled, which excludes promoted user pages."""
    return ~link.contains(USER_PATH)


def is_internal_link(link: Column, settings: Settings) -> Column:
    """Check whether a link belongs to the site, as opposed to another host or non-URL text."""
    return link.contains(settings.site_marker)


def post_code(url: Column) -> Column:
    """Extract the site's post identifier from a thread URL, or null if it has none."""
    link = F.left(url, F.length(url) - len(SORT_BY_TOP_QUERY))
    return F.when(
        link.contains(POST_PATH), F.regexp_extract(link, f"{POST_PATH}([^/]*)", 1)
    )


def shown_comments(caption: Column) -> Column:
    """The number in a caption such as "1,204 comments"; a bare "comment" means none so far."""
    digits = F.translate(F.regexp_extract(caption, _COMMENT_COUNT_PATTERN, 1), ",", "")
    return F.when(caption == "comment", 0).otherwise(digits.try_cast("bigint"))
