"""Synthetic pages in the forum site's layout, and a reference parser built on `html.parser`."""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from pathlib import Path

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
INLINE_TAGS = {"a", "b", "br", "code", "em", "i", "img", "span", "strong"}


def make_listing_page(*hrefs: str) -> str:
    list_items = "".join(
        f'<li><a class="bylink" href="{href}">3 comments</a>' for href in hrefs
    )
    return f"<html><body><ul>{list_items}</ul></body></html>"


def comment(content: str, replies: str = "") -> str:
    return (
        "<div class='own comment'><div></div><div><p>author</p><form><input type=hidden>"
        f"<div><div>{content}</div></div></form></div><div>{replies}</div></div><div></div>"
    )


def make_thread_page(*comments: str, banner: str = "") -> str:
    return (
        f"<!DOCTYPE html><html><head><meta charset=utf-8></head><body>{banner}"
        "<div></div><div><form><div><div><p>rules</p></div></div></form></div><div></div>"
        f"<div><div></div><div><div></div><div></div><div>{''.join(comments)}</div></div></div>"
        "</body></html>"
    )


def make_simple_thread_page(*bodies: str) -> str:
    return make_thread_page(*(comment(f"<p>{body}</p>") for body in bodies))


def save_pages(output_dir: Path, rows: list[tuple]) -> str:
    """Write ``fetched_pages`` rows as crawler output, using file names that require escaping."""
    (output_dir / "pages").mkdir(parents=True)
    with (output_dir / "manifest.jsonl").open("w") as manifest:
        for page_id, run_date, fetched_at, url, html in rows:
            path = f"pages/{page_id} é+%41.html"
            time_fields = {
                "run_date": run_date.isoformat(),
                "fetched_at": fetched_at.isoformat(),
            }
            print(
                json.dumps(
                    {"page_id": page_id, "url": url, "path": path} | time_fields
                ),
                file=manifest,
            )
            if html is not None:
                (output_dir / path).write_bytes(html.encode())
    return str(output_dir)


class HtmlEventParser(HTMLParser):
    """Parse HTML into ``(kind, value, attributes)`` events, skipping script and style content."""

    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, html: str) -> None:
        super().__init__()
        self.items: list[tuple[str, str, dict]] = []
        self.feed(html)
        # Browsers discard truncated markup at the end of a page; `close` would emit it as text.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()

    def handle_starttag(self, tag, attrs):
        self.items.append(
            ("start", tag, {name: value or "" for name, value in attrs[::-1]})
        )

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.items.append(("end", tag, {}))

    def handle_data(self, data):
        if self.cdata_elem is None:
            self.items.append(("text", data, {}))


def shown(events: list[tuple], breaks: bool) -> str:
    lines = [""]
    for kind, value, _ in events:
        if kind == "text":
            lines[-1] += value
        elif breaks and (kind, value) == ("start", "br"):
            lines.append("")
    return "\n".join(
        re.sub(r"\s+", " ", line, flags=re.ASCII).strip(" ") for line in lines
    )


def _iter_elements(
    html: str, tag_name: str, is_boundary
) -> Iterator[tuple[dict, list[tuple]]]:
    events = HtmlEventParser(html).items
    for i, (kind, tag, attributes) in enumerate(events):
        if (kind, tag) == ("start", tag_name):
            stop = i + 1
            while stop < len(events) and (
                events[stop][0] == "text" or not is_boundary(events[stop][1])
            ):
                stop += 1
            yield attributes, events[i + 1 : stop]


def anchors(html: str, css_class: str | None = None) -> list[tuple[str, str]]:
    return [
        (attributes["href"], shown(content, breaks=False))
        for attributes, content in _iter_elements(html, "a", lambda tag: tag == "a")
        if "href" in attributes
        and (not css_class or css_class in attributes.get("class", "").split())
    ]


def extract_paragraphs(html: str) -> list[str]:
    paragraphs = _iter_elements(html, "p", lambda tag: tag not in INLINE_TAGS)
    return [shown(content, breaks=True) for _, content in paragraphs]


@dataclass
class Element:
    tag: str
    classes: list[str] = field(default_factory=list)
    children: list["Element"] = field(default_factory=list)
    content: list[tuple] = field(default_factory=list)

    def find_all(self, xpath: str) -> list["Element"]:
        matches = [self]
        for tag, nth in re.findall(r"(\w+)(?:\[(\d+)])?", xpath):
            child_slice = slice(int(nth) - 1, int(nth)) if nth else slice(None)
            matches = [
                child
                for parent in matches
                for child in [child for child in parent.children if child.tag == tag][
                    child_slice
                ]
            ]
        return matches


def parse_html(html: str) -> Element:
    root = Element("")
    stack = [root]
    for event in HtmlEventParser(html).items:
        kind, tag, attributes = event
        for element in stack:
            element.content.append(event)
        if kind == "start" and tag not in VOID_TAGS:
            stack[-1].children.append(Element(tag, attributes.get("class", "").split()))
            stack.append(stack[-1].children[-1])
        elif kind == "end" and any(element.tag == tag for element in stack):
            while stack.pop().tag != tag:
                pass
    return root


def extract_reply_tree(html: str) -> list[tuple]:
    """Return the ID, parent ID, depth, descendant count and body of each comment."""
    comments = []

    def visit(
        element: Element, ancestor_ids: list[int], enclosing_tags: set[str]
    ) -> None:
        if element.tag == "div" and "comment" in element.classes:
            comments.append((ancestor_ids, []))
            ancestor_ids = [*ancestor_ids, len(comments)]
            enclosing_tags = set()
        if (
            element.tag == "p"
            and ancestor_ids
            and "form" in enclosing_tags
            and "blockquote" not in enclosing_tags
        ):
            comments[ancestor_ids[-1] - 1][1].append(shown(element.content, True))
        for child in element.children:
            visit(child, ancestor_ids, enclosing_tags | {element.tag})

    visit(parse_html(html), [], set())
    return [
        (
            comment_id,
            ancestor_ids[-1] if ancestor_ids else None,
            len(ancestor_ids),
            sum(comment_id in other_ancestor_ids for other_ancestor_ids, _ in comments),
            "\n".join(lines) if lines else None,
        )
        for comment_id, (ancestor_ids, lines) in enumerate(comments, 1)
    ]


def extract_top_level_comments(
    html: str, list_xpath: str = "/html/body/div[4]/div[2]/div[3]"
) -> dict:
    siblings = parse_html(html).find_all(f"{list_xpath}/div")
    comment_paragraphs = [
        sibling.find_all("div[2]/form/div/div/p") for sibling in siblings[::2]
    ]
    return {
        pos: shown(paragraphs[0].content, True)
        for pos, paragraphs in enumerate(comment_paragraphs, 1)
        if paragraphs
    }
