"""Extract anchors and paragraphs from HTML that may be malformed or truncated.

Real pages are not valid XML, so Spark's ``xpath`` functions fail on them. These patterns scan a
page once from left to right using possessive quantifiers and atomic groups, so no input can cause
backtracking or a stack overflow. Long runs use ``(?>x+)``, which Java scans faster than ``x++``.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadpulse.functions.arrays import bind
from threadpulse.functions.entities import decode_entities
from threadpulse.functions.text import find_all_matches

# Elements that have neither content nor an end tag.
_VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr"
# Inline elements that can appear in paragraph text.
_INLINE_TAGS = "a|b|br|code|em|i|img|span|strong"
# Elements whose start or end tag implicitly closes an open paragraph in a browser.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|body|dd|details|div|dl|dt|fieldset|figure|footer|form|"
    "h[1-6]|header|hr|html|li|main|menu|nav|ol|p|pre|section|table|td|th|tr|ul"
)

_BLOCK_SIZE = 128

_TAG_NAME = r"[a-z](?>[^\s/>]*)"
_TAG_NAME_END = r"(?![^\s/>])"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*"?|'[^']*'?|[^\s>]*)"""
_ATTRIBUTE = rf"(?>[^\s/>][^\s/>=]*(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?)"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"


def _start_tag_pattern(names: str) -> str:
    return f"<(?:{names}){_TAG_NAME_END}{_ATTRIBUTES}>"


def _raw_text_element_pattern(name: str) -> str:
    return rf"{_start_tag_pattern(name)}.*?(?:</{name}{_TAG_NAME_END}[^>]*+>?|\z)"


_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"
_DECLARATION = r"<(?:[!?]|/(?=[^a-z]))[^>]*+>?"
_TAG = f"</?{_TAG_NAME}{_ATTRIBUTES}>?"
_MARKUP = "|".join(
    [
        _COMMENT,
        _raw_text_element_pattern("script"),
        _raw_text_element_pattern("style"),
        _TAG,
        _DECLARATION,
    ]
)


def _skip_until_pattern(stop: str) -> str:
    """Build a regex that skips text and complete markup up to a ``<`` followed by ``stop``."""
    return f"(?>[^<]+|(?!<{stop})(?:{_MARKUP}|<))*+"


# Patterns for what follows the "<" of a tag that affects nesting, and of a complete paragraph.
_NESTING_TAG = f"(?!(?:/?(?:{_VOID_TAGS}|script|style)|/p){_TAG_NAME_END})/?[a-z]"
_PARAGRAPH = f"p{_TAG_NAME_END}{_ATTRIBUTES}>" + _skip_until_pattern(
    f"/?(?:{_BLOCK_TAGS}){_TAG_NAME_END}"
)


def _extract_elements(html: Column, name: str, stop_tags: str) -> Column:
    element = _start_tag_pattern(name) + _skip_until_pattern(
        f"/?(?:{stop_tags}){_TAG_NAME_END}"
    )
    return find_all_matches(
        html, rf"(?is)\G{_skip_until_pattern(name + _TAG_NAME_END)}({element})", 1
    )


def links(html: Column, css_class: str | None = None) -> Column:
    """Extract the markup of every anchor with an ``href``, up to the next ``<a>`` or ``</a>``.

    If ``css_class`` is given, only anchors with that class are returned.
    """

    def matches_filter(anchor: Column) -> Column:
        has_href = anchor.rlike(_attribute_pattern("href"))
        if css_class is None:
            return has_href
        return has_href & _has_class(anchor, css_class)

    return F.filter(_extract_elements(html, "a", "a"), matches_filter)


def extract_paragraphs(html: Column) -> Column:
    """Extract the markup of every paragraph, up to the next non-inline tag."""
    return _extract_elements(
        html, "p", f"(?!(?:{_INLINE_TAGS}){_TAG_NAME_END}){_TAG_NAME}"
    )


def get_attribute(element: Column, name: str) -> Column:
    """Return the decoded value of an attribute in an element's start tag, or null if absent."""
    raw_value = F.get(find_all_matches(element, _attribute_pattern(name), 1), 0)
    return decode_entities(raw_value, in_attribute=True)


def _has_class(element: Column, css_class: str) -> Column:
    return F.array_contains(F.split(get_attribute(element, "class"), r"\s"), css_class)


def _attribute_pattern(name: str) -> str:
    target_name = rf"{name}(?![^\s/>=])"
    other_attributes = rf"(?:[\s/]++|(?!{target_name}){_ATTRIBUTE})*+"
    value = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return rf"(?i)^<{_TAG_NAME}{other_attributes}{target_name}(?:\s*+=\s*+{value})?"


def visible_text(element: Column) -> Column:
    """Return an element's visible text as a single line with whitespace collapsed."""
    text = decode_entities(F.regexp_replace(element, f"(?is)(?=<)(?:{_MARKUP})", ""))
    return F.trim(F.regexp_replace(text, r"\s++", " "))


def extract_visible_text(element: Column) -> Column:
    """Return an element's visible text with a newline for each ``<br>``."""
    line_pattern = rf"(?is)\G(?:\A|{_start_tag_pattern('br')})({_skip_until_pattern('br' + _TAG_NAME_END)})"
    return F.array_join(
        F.transform(find_all_matches(element, line_pattern, 1), visible_text), "\n"
    )


def extract_paragraphs_under(html: Column, parent_path: str) -> Column:
    """Extract paragraphs whose parent path matches, as ``(place, markup)`` in document order.

    A path looks like ``/html 0/body 0/div 4/form 0``. Each segment names an open element and counts
    the divs among its siblings up to and including itself, so ``div 4`` is the fourth div.
    ``parent_path`` is a regex matched against this path, and ``place`` is its first capture group.

    An end tag also closes any unclosed elements nested in its element. End tags with no matching
    open element are ignored.
    """

    def to_struct(location: Column, piece: Column) -> Column:
        return F.struct(
            location.alias("place"), F.concat(F.lit("<"), piece).alias("markup")
        )

    def locate_paragraphs(tokens: Column) -> Column:
        locations = _fold_tokens(
            tokens, lambda walk, piece: _paragraph_fold_step(walk, piece, parent_path)
        )
        return F.zip_with(locations, F.filter(tokens, _is_paragraph), to_struct)

    return F.filter(
        bind(_tokenize_structure(html), locate_paragraphs),
        lambda paragraph: paragraph.place != "",
    )


def extract_containers_and_paragraphs(html: Column, css_class: str) -> Column:
    """Extract containers (divs with ``css_class``) and paragraphs as ``(note, markup)``.

    Results are in document order, and containers are numbered from 1. A container has null markup,
    and its ``note`` lists the numbers of its ancestor containers and its own, e.g. ``1,4,5``. A
    paragraph's ``note`` is the number of its nearest enclosing container followed by the elements
    in between, e.g. ``5/div /form ``. Paragraphs outside any container have an empty ``note`` and
    are dropped. End tags are handled as in `extract_paragraphs_under`.
    """

    def parse_token(markup: Column) -> Column:
        tag = F.lower(F.regexp_extract(markup, f"(?i)^<(/?{_TAG_NAME})", 1))
        may_have_class = markup.contains(css_class) | markup.contains("&")
        is_div = markup.rlike(f"(?i)^{_start_tag_pattern('div')}")
        is_container = F.coalesce(
            may_have_class & is_div & _has_class(markup, css_class), F.lit(False)
        )
        return F.struct(
            tag.alias("tag"), is_container.alias("is_box"), markup.alias("markup")
        )

    def to_struct(annotation: Column, piece: Column) -> Column:
        return F.struct(
            annotation.alias("note"),
            F.when(~piece.is_box, piece.markup).alias("markup"),
        )

    def annotate_tokens(tokens: Column) -> Column:
        output_tokens = F.filter(
            tokens, lambda piece: piece.is_box | (piece.tag == "p")
        )
        return F.zip_with(
            _fold_tokens(tokens, _container_fold_step), output_tokens, to_struct
        )

    token_pattern = f"<{_PARAGRAPH}|</?{_TAG_NAME}{_ATTRIBUTES}>"
    tokens = F.transform(
        find_all_matches(
            html, rf"(?is)\G{_skip_until_pattern(_NESTING_TAG)}({token_pattern})", 1
        ),
        parse_token,
    )
    return F.filter(bind(tokens, annotate_tokens), lambda entry: entry.note != "")


def xpath_to_regex(xpath: str) -> str:
    """The regular expression for the paths that an XPath like ``/html/body/div[4]`` selects."""
    segments = re.findall(r"/(\w+)(?:\[(\d+)\])?", xpath)
    return "".join(f"/{name} " + (index or r"\d+") for name, index in segments)


def path_to_xpath(path: Column) -> Column:
    """Convert a path in the `extract_paragraphs_under` format to the equivalent XPath."""
    return F.regexp_replace(
        F.regexp_replace(path, r"/div (\d+)", "/div[$1]"), r" \d+", ""
    )


def _tokenize_structure(html: Column) -> Column:
    """Tokenize a page's nesting structure, keeping tokens as few and as short as possible.

    A token is a tag name such as ``div`` or ``/div``, a complete paragraph without its leading
    ``<``, or the empty string for a div that contains only text.
    """
    text_only_div = f"div{_TAG_NAME_END}{_ATTRIBUTES}>(?>[^<]*)</div>"
    rest_of_tag = f"(?:(?!<){_ATTRIBUTES}>?)?"
    token_pattern = f"<(?:{text_only_div}|({_PARAGRAPH}|/?{_TAG_NAME}){rest_of_tag})"
    return find_all_matches(
        html, rf"(?is)\G{_skip_until_pattern(_NESTING_TAG)}{token_pattern}", 1
    )


def _is_paragraph(piece: Column) -> Column:
    return piece.contains(">")


def _walk(path: Column, div_count: Column, annotations: Column) -> Column:
    """Build the parser state: the open-element path, a div count and one line per annotation."""
    return F.struct(
        path.alias("path"), div_count.alias("divs"), annotations.alias("notes")
    )


def _fold_tokens(tokens: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Fold ``step`` over the tokens and return the annotation lines it emits.

    Spark copies the accumulator at every step. To keep that cost from growing with page size,
    tokens are folded in two levels of nested blocks. Each block starts with no annotations and
    appends its own to the outer state once, at the end.
    """

    def split_into_blocks(items: Column) -> Column:
        def slice_array(array: Column) -> Column:
            starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_BLOCK_SIZE))
            return F.transform(starts, lambda start: F.slice(array, start, _BLOCK_SIZE))

        return bind(items, slice_array)

    def make_block_step(
        inner_step: Callable[[Column, Column], Column],
    ) -> Callable[[Column, Column], Column]:
        return lambda walk, block: F.aggregate(
            block,
            _walk(walk.path, walk.divs, F.lit("")),
            inner_step,
            lambda acc: _walk(acc.path, acc.divs, F.concat(walk.notes, acc.notes)),
        )

    initial_state = _walk(F.lit(""), F.lit(0), F.lit(""))
    final_state = F.aggregate(
        split_into_blocks(split_into_blocks(tokens)),
        initial_state,
        make_block_step(make_block_step(step)),
    )
    return F.split(final_state.notes, "\n")


def _match_end_tag(path: Column, end_tag: Column) -> tuple[Column, Column, Column]:
    """Return whether an end tag's element is open, its parent path, and the path after its name."""
    segment_prefix = F.concat(end_tag, F.lit(" "))
    suffix = F.call_function("substring_index", path, segment_prefix, F.lit(-1))
    outer_path = F.left(
        path, F.length(path) - F.length(segment_prefix) - F.length(suffix)
    )
    return path.contains(segment_prefix), outer_path, suffix


def _paragraph_fold_step(walk: Column, piece: Column, parent_path: str) -> Column:
    """Process one token for `extract_paragraphs_under`.

    The state's ``divs`` field counts the divs seen so far in the innermost open element.
    """
    path = walk.path
    annotations = walk.notes
    tag = F.lower(piece)

    div_count = walk.divs + (tag == "div").cast("int")
    after_start_tag = _walk(
        F.concat(path, F.lit("/"), tag, F.lit(" "), div_count), F.lit(0), annotations
    )

    is_open, outer_path, suffix = _match_end_tag(path, tag)
    after_end_tag = _walk(
        outer_path, F.substring_index(suffix, "/", 1).cast("int"), annotations
    )

    updated_annotations = F.concat(
        annotations, F.regexp_extract(path, parent_path, 1), F.lit("\n")
    )
    return (
        F.when(piece.startswith("/"), F.when(is_open, after_end_tag).otherwise(walk))
        .when(piece == "", _walk(path, walk.divs + 1, annotations))
        .when(_is_paragraph(piece), _walk(path, walk.divs, updated_annotations))
        .otherwise(after_start_tag)
    )


def _container_fold_step(walk: Column, piece: Column) -> Column:
    """Process one token for `extract_containers_and_paragraphs`.

    The state's ``divs`` field counts all containers so far. In a path, container 5 is ``/div >5``.
    """
    path = walk.path
    container_count = walk.divs
    annotations = walk.notes
    is_open, outer_path, _ = _match_end_tag(path, piece.tag)
    container_path = F.concat(path, F.lit("/div >"), container_count + 1)
    container_ids = F.array_join(find_all_matches(container_path, r">(\d+)", 1), ",")
    relative_path = F.when(
        path.contains(">"), F.substring_index(path, ">", -1)
    ).otherwise("")
    return (
        F.when(
            piece.is_box,
            _walk(
                container_path,
                container_count + 1,
                F.concat(annotations, container_ids, F.lit("\n")),
            ),
        )
        .when(
            piece.tag == "p",
            _walk(
                path, container_count, F.concat(annotations, relative_path, F.lit("\n"))
            ),
        )
        .when(
            ~piece.tag.startswith("/"),
            _walk(
                F.concat(path, F.lit("/"), piece.tag, F.lit(" ")),
                container_count,
                annotations,
            ),
        )
        .when(is_open, _walk(outer_path, container_count, annotations))
        .otherwise(walk)
    )
