"""Edge-case input tables. All data, including the malformed records, is synthetic."""

import json
import random
from datetime import timedelta

from tests.support.pages import (
    comment,
    make_listing_page,
    make_simple_thread_page,
    make_thread_page,
)
from tests.support.scoring import random_text
from tests.support.tables import DAY_1, DAY_2, DAY_3, SITE, STOP_WORDS, at, link, thread

EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "?!... \n",
    " . ! good",
    "the of and 42",
    "good",
    "Really good cats, never good dogs (slightly bad) and not very good.",
    "King of Spain. King of Spain, king of cats! NASA and the King of Spain",
    "cat cat cat cat cat",
    'He said "good, really" \\ and\tleft.\r\nsnake_case don\'t 3.14 (a.b,c)? ',
    "😀 Good 😀😀 café café 猫雲 Ölfeld ÖL ½ ٣ good",
    ",,(good)) ,better\n\n\nloved loved!!!really.good",
    '"',
]


def _make_line_rows(lines_by_file: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    ]


def _make_post_texts() -> list[tuple]:
    rng = random.Random(7)
    texts = (
        EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS[6:10] * 3
        + [random_text(rng, rng.randrange(3, 40)) for _ in range(90)]
    )
    links = [
        *map(thread, ["a", "b", "a,b"]),
        None,
        "https://elsewhere.example/",
        "old.forum",
    ]
    return [
        (
            post_id - 5,
            DAY_1 + timedelta(days=rng.choice([0, 1, 2, 6, 7, 8, 20])),
            rng.choice(["pets", "Pets", "food"]),
            thread("a") if post_id < len(EDGE_CASE_TEXTS) else rng.choice(links),
            text,
            at(rng.choice([0, 5.999, 6, 23, 24, 30])),
            rng.choice([0, 1, 1, None, 2]),
        )
        for post_id, text in enumerate(texts)
    ]


def _make_post_links() -> list[tuple]:
    rows = [
        (DAY_1, "pets", 0, link("a"), "comment", at(1)),
        (DAY_1, "pets", 1, link("b"), "1,204 comments", at(1)),
        (DAY_1, "pets", 2, link("a"), "1 comment", at(2)),
        (DAY_1, "pets", 3, None, "5 comments", at(1)),
        (DAY_1, "pets", 4, f"{SITE}/user/x/comments/u/", "", at(1)),
        (DAY_1, "pets", 25, link("c"), "1234567890123456 comments", at(1)),
        (DAY_1, "pets", 77, f"{SITE}/r/pets/comments/end", "7 Comments", at(1)),
        (DAY_1, "pets", -1, link("d"), "2 comments\n", at(1)),
        (DAY_1, "pets", 2**31 - 1, f"{SITE}/r/pets/comments/", None, at(1)),
        (DAY_1, "Pets", 0, link("a"), "9 comments", at(1)),
        (DAY_1, "food", 0, "https://elsewhere.example/x", "٣ comments", at(1)),
        (DAY_1, "food", 1, "", "007 comments", at(1)),
        (DAY_2, "food", 0, None, None, at(25)),
        (DAY_3, "pets", 5, link("a"), None, at(49)),
        (DAY_3, "food", 5, link("a"), "8 comments", at(49)),
    ]
    return rows + rows[:3]


def _make_post_comments() -> list[tuple]:
    captures = [
        *((DAY_1, "a", pos, f"good cat {pos}", 1 + pos / 10) for pos in range(1, 12)),
        (DAY_1, "a", 2, "captured again, really good", 3),
        (DAY_1, "a", 2, "same time, higher id: never bad", 3),
        (DAY_1, "b", 1, "", 0.999),
        (DAY_1, "b", 2, "loved it", 1),
        (DAY_1, "b", 3, "soon unreadable", 2),
        (DAY_1, "b", 3, None, 2.001),
        (DAY_1, "b", 4, "behind the gap", 1),
        (DAY_1, "c", 2, "no first comment", 1),
        (DAY_1, "c", 0, "position zero", 1),
        (DAY_1, "c", 2**31 - 1, "last possible position", 1),
        (DAY_1, "d", 1, "", 1),
        (DAY_1, "unlisted", -3, "only an invalid position", 1),
        (DAY_2, "a", 1, None, 25),
        (DAY_3, "a", 1, "good cat 1", 49),
        (DAY_3, "a", 2, "good cat 1", 49.5),
        (DAY_3, "d", 9, "", 49),
    ]
    rows = [
        (
            i,
            day,
            "pets",
            thread(thread_id),
            pos,
            body,
            at(hour),
            at(hour + [0, 1, 1.001][i % 3]),
        )
        for i, (day, thread_id, pos, body, hour) in enumerate(captures)
    ]
    return rows[::-1] + rows[::4]


def _make_comment_files() -> list[tuple]:
    valid_json = json.dumps(
        {"pets": {thread("a"): ["Good cat,", 'really "good"\n😀'], thread("b"): []}}
    )
    duplicate_keys = (
        f'"{thread("a")}": ["bad"], "x": ["", ""], "{thread("a")}": ["good"]'
    )
    malformed_bodies = [
        None,
        "",
        valid_json[:-1],
        valid_json + "x",
        valid_json + valid_json,
        f"[{valid_json}]",
        "null",
        '{"pets": null}',
        '{"pets": "{}"}',
        '{"pets": {"x": null}}',
        '{"pets": {"x": [1]}}',
        '{"pets": {"x": [null]}}',
        '{"pets": {"x": [["good"]]}}',
        '{"pets": {"x": ["raw\nline feed"]}}',
        '{"pets": {"x": ["bad \\q escape"]}}',
        "{'pets': {}}",
    ]
    files = [
        ("28_02_24_kept.json", 2, valid_json),
        ("28_02_24_kept.json", 1, None),
        ("28_02_24_spoilt.json", 1, valid_json),
        ("28_02_24_spoilt.json", 1, "{"),
        ("29_02_24_empty.json", 25, " {\n}\t"),
        (
            "29_02_24_keys.json",
            25,
            f'{{"pets": {{"gone": []}}, "": {{}}, "p\\u0065ts": {{{duplicate_keys}}}}}',
        ),
        (
            "01_03_24_copy.json",
            80,
            json.dumps(json.loads(valid_json), indent=2, ensure_ascii=False),
        ),
        ("05_03_99_far.json", 3, valid_json),
        ("30_02_24_no_such_day.json", 99, valid_json),
        ("notes.json", 99, valid_json),
        *(
            (f"02_03_24_broken_{i}.json", 73, body)
            for i, body in enumerate(malformed_bodies)
        ),
    ]
    return [(i, name, at(hour), body) for i, (name, hour, body) in enumerate(files)]


def _make_fetched_pages() -> list[tuple]:
    edge_case_listing = (
        "<script>'<a class=bylink href=/script>'</script><!-- <a class=bylink href=/comment> -->"
        f"<A title='a > b' HREF={link('a')} CLASS='x\tbylink'> <b>1,204</b>\n comments</A>"
        "<a class=bylink>no address</a><a class='bylink-off Bylink' href=/no>no</a>"
        '<a data-href="/no" href="/r/pets/comments/b/title/" class="bylink">comment</a>'
        '<a class="bylink" href=\'/r/pets/comments/q"&amp;,&#13;&#10;/\'></a>'
        + make_listing_page(
            link("a"), "/user/x/", "", *(link(f"n{i}") for i in range(45))
        )
        + f'<a class="bylink" href="{link("c")}">left&nbsp;open'
    )
    edge_case_thread = make_thread_page(
        comment(
            "<blockquote><p>quote</p></blockquote><p> good <em>cat</em> </p><p>second</p>"
        ),
        comment(
            "<P class='>'><br>really &lt;good&gt; <BR/>\n x<!-- </p> --><br></p></span>"
        ),
        comment("<p></p>", replies=comment("<p>reply</p>")),
        comment("[deleted]"),
        comment(
            "<ul><li>open<li>items</ul><p>after the gap<script>'</div>'</script>!</p>"
        ),
    )
    complete_html = make_simple_thread_page("good", "loved <b>it</b> too")
    pages = [
        (DAY_1, 1, f"{SITE}/r/pets", make_listing_page(link("old"))),
        (DAY_1, 1, f"{SITE}/r/pets", edge_case_listing),
        (DAY_1, 2, f"{SITE}/r/pets", None),
        (DAY_1, 1, f"{SITE}/r/Pets", make_listing_page(link("z"))),
        (DAY_1, 1, f"{SITE}/r/food", make_listing_page(link("a"))),
        (DAY_1, 25, thread("a"), edge_case_thread),
        (DAY_1, 1, thread("a"), make_simple_thread_page("older attempt")),
        (DAY_1, 1, thread("b"), complete_html[: complete_html.index("</b>")]),
        (
            DAY_1,
            1,
            thread("c"),
            make_thread_page(comment("<p>good</p>"), banner="<div></div>"),
        ),
        (DAY_1, 1, thread("n1"), None),
        (DAY_1, 2, thread("n1"), None),
        (
            DAY_1,
            1,
            thread("n44"),
            make_simple_thread_page(*(f"good {i}" for i in range(11))),
        ),
        (DAY_2, 25, thread("b"), ""),
        (DAY_2, 25, thread("a"), make_simple_thread_page("next day")),
    ]
    return [
        (i, day, at(hour), url, html) for i, (day, hour, url, html) in enumerate(pages)
    ]


def _make_web_pages() -> list[tuple]:
    pages = [
        None,
        "",
        "no markup & 1 < 2",
        "<p>one<p>two <b>bold<div>out</div><P\nid=x>three</p ><p></p><pre>no</pre><p/>four",
        "<p>&amp;lt; &copy &copy; &notit; &#233;&#xE9;&#X1F600; &#150; &#0; &#xD800; &bogus; &#; &",
        "<p>&#99999999999; &#0000065 &#xFEFF;&apos;&nbsp;&#10;&#32; a <  b <3</p>",
        "<p>a<style>p{}</p></style>b<!---->c<!-- <p> -- -->d<br>  <br/> e <img alt='<p>'>f<br>",
        "<a href='?a=1&c=2&amp;b=3&#38;'>x<a href=\" y \" href=no>y</a>z<a name=n>w<a href>v",
        "<a href=/plain/>one<br>line<p>on</a><abbr href=no>no</abbr><a\nHREF\n=\n'z'><i>t</i>",
        "<p>cut in a tag <a href='x",
        "<p>cut in a comment <!-- <a href=x>",
        "<a href=x>cut in a script <script><p>no",
    ]
    return [(i, f"https://example.org/{i}", html) for i, html in enumerate(pages)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    header = "link,result_score_double"
    lemma_lines = [
        "good -> better\tbest",
        " LOVE->Loved\t\t loves \r",
        "cat -> cats",
        "well -> best",
        "",
        "no arrow",
        " -> orphan",
        "a -> b -> c",
        "empty ->",
        "nice -> good enough",
    ]
    sentiment_lines = [
        "good,negative",
        " GOOD , Positive\r",
        "good,neutral",
        "love,positive",
        "loved,negative",
        "bad,negative",
        "bad,positive,",
        "really,increment",
        "very,increment",
        "slightly,decrement",
        "never,revert",
        "not,revert",
        "well made,positive",
        "!,revert",
        ",positive",
        "cat",
    ]
    documents = [
        (
            i,
            " ".join(
                [random_text(rng, 30), *(f"w{rng.randrange(60)}" for _ in range(20))]
            ),
            lang,
        )
        for i, lang in enumerate(["en", "de", None, "", "EN"] * 3)
    ]
    return {
        "forums": [("pets", 1), ("food", 1), ("quiet", 0)],
        "stop_words": [(term,) for term in STOP_WORDS],
        "lemma_lines": list(enumerate(lemma_lines, start=1)),
        "sentiment_lines": list(enumerate(sentiment_lines, start=1)),
        "fetched_pages": _make_fetched_pages(),
        "pages": _make_web_pages(),
        "post_links": _make_post_links(),
        "post_comments": _make_post_comments(),
        "comment_files": _make_comment_files(),
        "post_texts": _make_post_texts(),
        "documents": [*documents, (98, None, "de"), (99, "one two", "xx")],
        "link_lines": _make_line_rows(
            {
                "28_02_24_links.csv": [
                    ",0,1,2",
                    f'pets,{link("a")},,"{link("a,b")}","say ""x""",in"side,"", ',
                    f'"food",{link("a")},{SITE}/user/x/',
                    "",
                    f",{link('b')}",
                    f'pets,"{link("b")}',
                    f'pets,"{link("b")}"x,y',
                    "quiet,,",
                    f"Pets,{link('b')}",
                ],
                "29_02_24_links.csv": [
                    f"pets,{link('c')}",
                    f"pets,{link('a')},{link('a')}",
                ],
                "31_04_24_links.csv": [",0", f"pets,{link('a')}"],
            }
        ),
        "text_lines": _make_line_rows(
            {
                "28_02_24_texts.csv": [
                    "link,text",
                    "before the first record",
                    f"{thread('a')},good, but bad bad bad",
                    "",
                    f"see {thread('b')},good",
                    f"{link('b')} {thread('b')},still the same record",
                    f"{thread('b')},",
                    f"{thread('a,good')},bad",
                    f"{thread('c')},",
                    "good on its second line",
                    f'{thread("d")}{thread("d")},"good?sort=top,good',
                    "https://elsewhere.example/?sort=top,good",
                ],
                "29_02_24_texts.csv": ["link,text"],
                "texts.csv": [f"{thread('a')},header", f"{thread('a')},good"],
            }
        ),
        "report_lines": _make_line_rows(
            {
                "26_02_24_results/0.csv": [
                    header,
                    f"{thread('a')},1.0",
                    f'"{thread("a,b")}","2"',
                ],
                "27_02_24_results/0.csv": [
                    header,
                    *(
                        f"{thread('a')},{score}"
                        for score in ["3", "-1.5", "0", "", "NaN", "1.", "1e3", " 1"]
                    ),
                    f"{thread('b')},1.0,2.0",
                    f'"{thread("b")},1.0',
                    "",
                    ",4.0",
                    "https://elsewhere.example/,1.0",
                ],
                "27_02_24_results/1.csv": ["link,score", f"{thread('a')},3"],
                "28_02_24_results/0.csv": [header],
                "29_02_24_results/0.csv": [header, f"{thread('a')},1.0"],
                "31_12_23_results/0.csv": [header, f"{thread('a')},1.0"],
                "01_01_24_results/0.csv": [header, f"{thread('a')},2.5"],
                "latest/0.csv": [header, f"{thread('a')},9.0"],
            }
        ),
    }
