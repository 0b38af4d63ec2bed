"""Allow or block URLs using large rule sets, evaluating only a few candidate rules per URL.

A rule is a regular expression plus its *tokens*: alphanumeric runs that every matching URL must
contain. Each rule is indexed by its least frequent token among the input URLs. URLs are joined to
the index on their tokens, and only the resulting candidates' expressions are evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.text import empty_if_null
from threadpulse.operators.partitioning import as_lookup, prepare_for_skew_join
from threadpulse.storage import materialize

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_AFTER_SCHEME = r"(?s)://([^/?#]*)(([^?#]*).*)"
_ANY_SUBDOMAIN = r"^(?:[^/?#]*?\.)??"
# Filter list lines that cannot be evaluated on a URL alone: comments, the header, element-hiding
# rules, and rules with options.
_NON_URL_RULE = r"^[!\[]|#[@?]?#|\$"
# Every URL has the empty token, so it is the fallback index key for rules without tokens.
_UNIVERSAL_TOKEN = ""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: from the first ``://`` up to a ``/``, ``?`` or ``#``."""
    return _ascii_lower(F.regexp_extract(empty_if_null(url), _AFTER_SCHEME, 1))


def url_path(url: Column) -> Column:
    """Extract the path after `url_host`, up to a ``?`` or ``#``. Both are empty without ``://``."""
    return F.regexp_extract(empty_if_null(url), _AFTER_SCHEME, 3)


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``(host, path, verdict)`` rows, named by the concatenated host and path.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. A null
    path is treated as empty. Site rules take precedence over those from `build_pattern_rules`.
    """
    host = _ascii_lower(F.col("host"))
    path = empty_if_null(F.col("path"))
    expression = F.concat(
        F.lit(_ANY_SUBDOMAIN),
        _escape_regex(host),
        F.lit("(?![^/?#])"),
        _escape_regex(path),
    )
    return sites.select(
        F.concat(host, path).alias("rule"),
        F.lit("site").alias("rule_kind"),
        "verdict",
        expression.alias("expression"),
        _complete_tokens(F.concat(host, F.lit("/"), path, F.lit("*"))).alias("tokens"),
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from ``(pattern, verdict)`` rows written in Adblock filter syntax.

    A pattern matches anywhere after the ``://``, ignoring ASCII case. ``*`` is a wildcard, and
    ``^`` matches a non-alphanumeric character or the end of the URL. A leading ``||`` anchors the
    pattern to the start of the host or one of its labels, and a trailing ``|`` to the end of the
    URL. Empty and anchor-only patterns are ignored; use ``*`` to match every URL.
    """
    pattern = _ascii_lower(F.col("pattern"))
    body = F.nullif(
        F.regexp_extract(pattern, r"(?s)^(?:\|\|)?(.*?)\|?\z", 1), F.lit("")
    )
    host_anchored = pattern.startswith("||")
    end_anchored = pattern.endswith("|")
    # Wrap each segment between wildcards in an atomic group to avoid catastrophic backtracking.
    segments = F.replace(_escape_regex(body), F.lit(r"\*"), F.lit(")(?>.*?"))
    expression = F.concat(
        F.when(host_anchored, f"(?is)^(?>{_ANY_SUBDOMAIN}").otherwise("(?is)^(?>.*?"),
        F.replace(segments, F.lit(r"\^"), F.lit(r"(?:[^a-z0-9]|\z)")),
        F.when(end_anchored, r"\z)").otherwise(")"),
    )
    glob = F.concat(
        F.when(host_anchored, "").otherwise("*"),
        body,
        F.when(end_anchored, "").otherwise("*"),
    )
    return patterns.select(
        F.col("pattern").alias("rule"),
        F.lit("pattern").alias("rule_kind"),
        "verdict",
        expression.alias("expression"),
        _complete_tokens(glob).alias("tokens"),
    )


def parse_filter_list(lines: DataFrame) -> DataFrame:
    """Parse an Adblock filter list, one line per ``value``, into rules via `build_pattern_rules`.

    Lines starting with ``@@`` are allow rules; the rest are block rules. Blank lines, comments,
    element-hiding rules, and rules with ``$`` options (which need more than the URL) are skipped.
    """
    line = F.btrim("value", F.lit(" \t\r"))
    patterns = lines.filter(~line.rlike(_NON_URL_RULE)).select(
        F.regexp_replace(line, "^@@", "").alias("pattern"),
        F.when(line.startswith("@@"), "allow").otherwise("block").alias("verdict"),
    )
    return build_pattern_rules(patterns)


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Index each distinct rule without null fields by its least frequent ``token`` in ``pages``."""
    tokens = pages.select(F.explode(_url_tokens(F.col("url"))).alias("token"))
    token_counts = tokens.groupBy("token").count()
    rule_cols = ["rule", "rule_kind", "verdict", "expression"]
    rule_tokens = rules.dropna(subset=rule_cols).select(
        *rule_cols, F.explode_outer("tokens").alias("token")
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rule_tokens.join(prepare_for_skew_join(token_counts), "token", "left")
        .groupBy(*rule_cols)
        .agg(F.coalesce(F.min(sort_key).token, F.lit(_UNIVERSAL_TOKEN)).alias("token"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the best matching ``rule`` for each row's ``url``, its ``rule_kind`` and the ``verdict``.

    ``rules`` is any union of `build_site_rules` and `build_pattern_rules` outputs. Matches are
    ranked by site rules before patterns, then the longer rule, then ``block`` before ``allow``,
    then the name that sorts last. If nothing matches, the rule is null and the verdict ``default``.

    Null URLs and URLs without ``://`` are treated as empty. Rules with a null host, pattern or
    verdict are ignored, and duplicate rows are preserved. Existing columns with the three output
    names are replaced and all others are kept. Pass only the columns you need, since the verdicts
    are joined back on the URL.
    """
    index = materialize(index_rules(rules, pages))
    urls = pages.select(empty_if_null(F.col("url")).alias("url"))
    url_tokens = urls.withColumn("address", _normalize_url(urls.url)).withColumn(
        "token", F.explode(_url_tokens(urls.url))
    )
    matches = url_tokens.join(as_lookup(index), "token").filter(
        F.regexp_like("address", "expression")
    )
    precedence = F.struct("rule_kind", F.length("rule"), "verdict", "rule")
    best_matches = matches.groupBy("url").agg(F.max(precedence).alias("winner"))
    base_df = pages.drop("rule", "rule_kind", "verdict")
    keyed_df = base_df.select(
        empty_if_null(F.col("url")).alias("url"), F.struct(base_df["*"]).alias("row")
    )
    return keyed_df.join(prepare_for_skew_join(best_matches), "url", "left").select(
        "row.*",
        "winner.rule",
        "winner.rule_kind",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _normalize_url(url: Column) -> Column:
    """Return the string that rules are matched against: the `url_host` and everything after it."""
    return F.concat(url_host(url), F.regexp_extract(url, _AFTER_SCHEME, 2))


def _url_tokens(url: Column) -> Column:
    # Only ASCII alphanumerics and spaces remain after the replace, so lower() affects only A-Z.
    words = F.lower(
        F.regexp_replace(empty_if_null(url), "(?s)^.*?://|[^A-Za-z0-9]+", " ")
    )
    return F.array_union(F.split(words, " "), F.array(F.lit(_UNIVERSAL_TOKEN)))


def _complete_tokens(pattern: Column) -> Column:
    """Extract alphanumeric runs, skipping those next to a ``*``, which may be partial tokens."""
    token_regex = F.lit("(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])")
    return F.array_distinct(F.regexp_extract_all(_ascii_lower(pattern), token_regex, 0))


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
