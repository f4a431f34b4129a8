"""Pages with broken tags keep their text and take linear time.  All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from orchard.llm.page_tree import features, parse


@pytest.mark.parametrize("tag", ["video", "button", "object", "select", "svg"])
def test_text_after_an_unclosed_element_stays(tag):
    assert [text for _, text in parse(f"<p>one</p><{tag}><p>two</p>")[1]] == ["one", "two"]
    assert [text for _, text in parse(f"<p>one</p><{tag}>gone</{tag}><p>two</p>")[1]] == ["one", "two"]


def test_an_unclosed_script_hides_the_rest():
    assert [text for _, text in parse("<p>one</p><script>let x = 2<p>two")[1]] == ["one"]


def test_marks_that_are_no_tags():
    assert [text for _, text in parse('a < b<!-- <p> --><p>5 <6 <a title="x > y">link</a>')[1]] == ["a < b", "5 <6 link"]


@pytest.mark.parametrize("page", ["<a " * 350_000, "<a '" * 250_000, "<a \"'" * 200_000 + ">", "<div>" * 200_000, "<video>x" * 120_000, "<center>" * 60_000 + "</b2>" * 60_000,
                                  "<p>x" * 250_000, "<!--" * 250_000, "".join(f"<x{i}></x{i}>" for i in range(70_000))])
def test_a_megabyte_of_broken_tags_takes_seconds(page):
    start = time.process_time()
    features(parse(page)[0])
    assert time.process_time() - start < 30
