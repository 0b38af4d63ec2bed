"""Report configuration and defaults."""

import re
from dataclasses import dataclass, fields

# Forums to follow unless a run specifies its own list, in crawl order.
DEFAULT_FORUMS = (
    "memes",
    "gaming",
    "lol",
    "pics",
    "food",
    "funny",
    "Damnthatsinteresting",
    "interestingasfuck",
    "technology",
    "clevercomebacks",
    "videos",
    "space",
    "aww",
    "Art",
    "gifs",
    "InternetIsBeautiful",
    "travel",
)


@dataclass(frozen=True)
class Settings:
    """Configuration for crawling, keyword extraction and sentiment scoring.

    Attributes:
        site_address: Base URL (scheme and host) of the forum site, without a trailing slash.
        site_marker: Substring that a link must contain to be treated as an on-site post.
        post_link_class: CSS class of the post links on a listing page.
        comment_list_path: Absolute XPath of the element containing a thread's top-level comments.
            It must list every element from the root, and only ``div`` steps may have an index.
        comment_class: CSS class of the div that wraps each comment and each reply.
        comments_per_post: Number of top-level comments concatenated into a post's text.
        tokenization: Tokenization mode for keyword extraction. 'plain' splits sentences at every
            terminator and words at every punctuation mark. 'natural' detects sentence boundaries
            from context, and keeps contractions, decimals and URLs intact.
        keyword_count: Maximum number of keywords per post.
        min_words: Minimum keyword length, in words.
        max_words: Maximum keyword length, in words.
        increment: Polarity multiplier for the word after an intensifier such as "very".
        decrement: Polarity multiplier for the word after a diminisher such as "slightly".
        revert: Polarity multiplier for the word after a negation such as "not".
    """

    site_address: str = "https://old.forum.example"
    site_marker: str = "old.forum"
    post_link_class: str = "bylink"
    comment_list_path: str = "/html/body/div[4]/div[2]/div[3]"
    comment_class: str = "comment"
    comments_per_post: int = 8
    tokenization: str = "plain"
    keyword_count: int = 7
    min_words: int = 1
    max_words: int = 3
    increment: float = 2.0
    decrement: float = 0.5
    revert: float = -1.0

    def __post_init__(self) -> None:
        for field in fields(self):
            expected_type = int | float if field.type is float else field.type
            if not isinstance(getattr(self, field.name), expected_type):
                raise TypeError(f"{field.name} must be of type {field.type.__name__}")
        if self.comments_per_post < 1 or self.keyword_count < 1:
            raise ValueError("comments_per_post and keyword_count must be at least 1")
        if self.tokenization not in ("plain", "natural"):
            raise ValueError("tokenization must be 'plain' or 'natural'")
        if not 1 <= self.min_words <= self.max_words:
            raise ValueError("keyword lengths must satisfy 1 <= min_words <= max_words")
        if not re.fullmatch(r"(/div\[\d+\]|/[a-z0-9]+)+", self.comment_list_path):
            raise ValueError("comment_list_path must read like /html/body/div[4]")

    @property
    def phrase_lengths(self) -> range:
        """The range of allowed keyword lengths, in words."""
        return range(self.min_words, self.max_words + 1)


DEFAULT_SETTINGS = Settings()
