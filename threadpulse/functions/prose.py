"""Rule-based sentence segmentation that handles periods which do not end a sentence."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadpulse.functions.text import find_all_matches, strip

# Abbreviations that introduce the following text and therefore never end a sentence.
LEADING_ABBREVIATIONS = (
    "approx",
    "capt",
    "cf",
    "dr",
    "e.g",
    "esp",
    "i.e",
    "incl",
    "mr",
    "mrs",
    "mt",
    "p.s",
    "prof",
    "sgt",
    "viz",
    "vs",
)
# Abbreviations that end a sentence only if a capital letter follows.
CLOSING_ABBREVIATIONS = (
    "al",
    "ave",
    "corp",
    "dept",
    "etc",
    "ft",
    "inc",
    "jr",
    "lb",
    "lbs",
    "ltd",
    "ms",
    "oz",
    "ph.d",
    "sr",
    "st",
    "tbsp",
    "tsp",
)
# Words that are abbreviations only if a number follows.
NUMBER_ABBREVIATIONS = (
    "ca",
    "ch",
    "ep",
    "fig",
    "no",
    "p",
    "pp",
    "vol",
    "jan",
    "feb",
    "mar",
    "apr",
    "jun",
    "jul",
    "aug",
    "sep",
    "sept",
    "oct",
    "nov",
    "dec",
)
# Nouns after which a single capital letter is a label rather than a name initial.
LABELLED_NOUNS = (
    "appendix",
    "class",
    "exhibit",
    "grade",
    "group",
    "model",
    "option",
    "part",
    "plan",
    "point",
    "series",
    "side",
    "team",
    "tier",
    "type",
    "vitamin",
)

_WORD_START = r"(?<![\p{L}\p{N}'’./&])"
# A new sentence starts with a capital letter or the first item of a list.
_OPENING_FOLLOWS = r"""\h++(?:["“(]?\p{Lu}|1\.\h)"""
_LABELLED = rf"\b(?i:{'|'.join(LABELLED_NOUNS)})"
_CLOSERS = r"""["”'’)\]»]*+"""
_STOPS = ".!?…"
# Chinese and Japanese sentence terminators, which need no trailing space.
_WIDE_STOPS = "。！？"


def _abbreviation_pattern(abbreviations: tuple[str, ...]) -> str:
    return (
        _WORD_START
        + "(?i:"
        + "|".join(abbr.replace(".", r"\.") for abbr in abbreviations)
        + r")\."
    )


_ITEM = r"(?:\d{1,3}|[a-z])\.(?=\h)"
_IN_PLAIN_QUOTES = r'(?<![\p{L}\p{N}])"(?=\S)[^"\n]*+(?<=\S)"'
_QUOTATION = rf"(?:{_IN_PLAIN_QUOTES}|“[^“”\n]*+”|«[^«»\n]*+»|\([^()\n]*+\))"
_ENDS_WITH_QUOTATION = rf"{_QUOTATION}(?<=[{_STOPS}].)(?={_OPENING_FOLLOWS})"

# Patterns that do not end a sentence, in order of precedence.
_INNER = "|".join(
    [
        _QUOTATION,
        _abbreviation_pattern(LEADING_ABBREVIATIONS),
        _abbreviation_pattern(CLOSING_ABBREVIATIONS) + f"(?!{_OPENING_FOLLOWS})",
        _abbreviation_pattern(NUMBER_ABBREVIATIONS) + r"(?=\h++\d)",
        # Treat "Ms." as a title unless it is a unit after a number, and "St." unless it ends a name.
        _abbreviation_pattern(("ms",)) + r"(?<!\d\hms\.)",
        _abbreviation_pattern(("st",))
        + r"(?<![\p{Ll}\d]\h[\p{Lu}\d][\p{L}\d]{1,30}\h..\.)",
        # Dotted acronyms such as "a.m." and "U.S.", and name initials.
        rf"{_WORD_START}(?:\p{{L}}\.){{2,}}+(?!{_OPENING_FOLLOWS})",
        rf"{_WORD_START}(?!I)\p{{Lu}}\.(?=\h++\p{{Lu}})(?<!{_LABELLED}\h..)",
        # Inline list markers: "1. mix 2. bake", or any marker after a colon or semicolon.
        rf"{_WORD_START}1\.(?=\h)(?:[^{_STOPS}\n]*?\h{_ITEM})++",
        rf"[:;]\h++{_ITEM}",
        # An ellipsis followed by a lowercase continuation.
        r"(?:\.{2,}+|…)(?=\h++\p{Ll})",
        # Terminators with no trailing space, as in decimals, URLs and file names.
        rf"[{_STOPS}]++(?!{_CLOSERS}(?:[\s\h]|\z))",
        rf"[\p{{L}}\p{{N}}]++|[^{_STOPS}{_WIDE_STOPS}\n]",
    ]
)
# Fast path: only the last pattern above can start at a space, a comma, or a word with no trailing
# period. These make up most of any text, so they are consumed before the other patterns are tried.
_ORDINARY = r"[\p{L}\p{N}]++(?!\.)[ ,]*+|[ ,]++"
_SENTENCE = (
    rf"(?=[^\s\h])(?:{_ITEM}(?:[^{_STOPS}\n]*?\h{_ITEM})*+)?+"
    rf"(?:{_ORDINARY}|(?!{_ENDS_WITH_QUOTATION})(?:{_INNER}))*+"
    rf"(?:{_QUOTATION}|[{_STOPS}{_WIDE_STOPS}]++{_CLOSERS})?+"
)


def natural_sentences(text: Column) -> Column:
    """Split text into sentences, dropping only the whitespace between them.

    A newline always ends a sentence. Forum users often start sentences in lowercase, so a
    terminator followed by a space also ends one, unless it is part of an abbreviation, an initial,
    a list marker, a quotation or a parenthetical.
    """
    return F.transform(find_all_matches(text, _SENTENCE), strip)
