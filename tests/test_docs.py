from pathlib import Path

from threadpulse.queries.catalog import render_overview


def test_query_docs_are_up_to_date():
    assert (
        Path(__file__).parent.parent / "docs/queries.md"
    ).read_text() == render_overview() + "\n"
