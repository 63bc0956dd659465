"""Malformed pages, made up for the test: each is read once, whatever is left open."""

from __future__ import annotations

import time

import pytest

from strata.llm.main_text import main_text, tags

ARTICLE = "<p>" + "The river and the market are old, and this is the story of how they met in the town. " * 3 + "</p>"


@pytest.mark.parametrize("piece", [
    "<script", '<a "', "<a '\"", "<!", "<!--", "<title", "</script ", "<p class='", '<a href="x>y</a> ', "<div class=ad>", "<div>", "</div>", "&#1",
])
def test_time_grows_with_the_page_only(piece):
    def seconds(size):
        page = piece * (size // len(piece))
        start = time.process_time()
        main_text(page)
        main_text(page + ">")
        return time.process_time() - start

    assert seconds(1 << 20) < 30 * max(seconds(1 << 17), 0.02)


def test_a_tag_ends_behind_its_quotes_or_at_the_next_bracket():
    page = """<p title="a > b" class='x'>one<a href="y>two</a>"""
    assert [page[t.start : t.end] for t in tags(page)] == ["""<p title="a > b" class='x'>""", '<a href="y>', "</a>"]


def test_article_survives_what_is_broken_around_it():
    story = main_text(ARTICLE)
    assert story.startswith("The river")
    assert main_text("<div class='ad>Buy now</div>" + ARTICLE) .endswith(story)
    assert main_text(ARTICLE + '<a href="x') == story
    assert main_text(f"<p>&#{'0' * 9000}65;&#{'9' * 9000};</p>{ARTICLE}").startswith("A�")
