"""Main text of web pages.

Boosted trees judge every block element of a page by its words, density, links, depth and siblings;
then the likeliest consistent choice is taken for the page as a whole, so that nothing is kept
inside a part that is left out.

The trees are fitted on pages that this module composes from the usual parts of web pages in
random order and nesting, with and without telling names, as real pages carry no labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.boosting import BoostedTrees, fit
from orchard.llm.page_tree import chosen, features, parse

_NEUTRAL = ["", "", "", ' class="row"', ' class="c4"', ' id="x1"', ' class="wrapper"', ' class="col-8"', ' class="inner box"']
_ASIDES = {
    "nav": ["", ' class="menu"', ' id="nav"'], "header": ["", ' class="masthead"'], "footer": ["", ' class="site-footer"'], "aside": ["", ' class="sidebar"'],
    "form": ["", ' class="newsletter"', ' id="search"'],
    "div": [f' class="{x}"' for x in ("ad", "ads top", "advert", "sidebar", "cookie-notice", "comments", "comment-list", "share social", "related", "menu", "footer", "header", "breadcrumbs", "promo banner",
                                      "subscribe", "login-form")],
    "section": [' id="comments"', ' class="comments"', ' class="related-posts"', ' class="notice"'],
}
_MAINS = [("article", ""), ("article", ""), ("article", ' class="post"'), ("main", ""), ("div", ' class="content"'), ("div", ' id="main-content"'), ("div", ' class="entry-content"'), ("div", ' class="article-body"'), ("div", ""),
          ("section", ' class="story"')]


def composed_page(random: np.random.Generator) -> str:
    """A page of made-up words whose main-text elements carry the attribute ``data-main``."""
    def pick(options):
        return options[random.integers(len(options))]

    def words(low: int, high: int) -> str:
        count = int(np.exp(random.uniform(np.log(low), np.log(high))))
        text = " ".join("x" * n for n in random.integers(2, 10, count))
        return text.replace("xxx xx", "xxx, xx").replace("xxxxxx xxx", "xxxxxx. Xxx") + pick([".", ".", ""])

    def aside() -> str:
        tag = pick(list(_ASIDES))
        links = "".join(f"<li><a href=#>{words(1, 4)}</a></li>" for _ in range(random.integers(1, 9)))
        prose = "".join(pick(["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}"]).format(words(1, 60)) for _ in range(random.integers(1, 5)))
        inner = pick([f"<ul>{links}</ul>", f"<ul>{links}</ul>", prose, prose, f"<h3>{words(1, 4)}</h3>{prose}", words(1, 30), f"<div{pick(_NEUTRAL)}>{prose}</div>"])
        return f"<{tag}{pick(_ASIDES[tag])}>{inner}</{tag}>"

    def main() -> str:
        parts = [pick([f"<h1 data-main>{words(2, 12)}</h1>", f"<h1 data-main>{words(2, 12)}</h1>", f"<header data-main><h1 data-main>{words(2, 12)}</h1></header>", ""])]
        for _ in range(random.integers(1, 14)):
            kind = random.random()
            if kind < 0.75:
                parts.append(f"<p data-main>{words(1, 150)}</p>")
            elif kind < 0.8:
                parts.append(f"<h2 data-main>{words(1, 8)}</h2>")
            elif kind < 0.86:
                parts.append("<ul data-main>" + "".join(f"<li data-main>{words(1, 30)}</li>" for _ in range(random.integers(1, 6))) + "</ul>")
            elif kind < 0.9:
                parts.append(f"<blockquote data-main><p data-main>{words(3, 60)}</p></blockquote>")
            elif kind < 0.93:
                parts.append("<table data-main>" + f"<tr data-main><td data-main>{words(1, 5)}</td><td data-main>{words(1, 5)}</td></tr>" * random.integers(1, 4) + "</table>")
            else:
                parts.append(aside())
        tag, names = pick(_MAINS)
        inner = f"<{tag}{names} data-main>{''.join(parts)}</{tag}>"
        return f"<div{pick(_NEUTRAL)} data-main>{inner}</div>" if random.random() < 0.3 else inner

    before, after = ("".join(aside() for _ in range(random.integers(0, 4))) for _ in range(2))
    return f"<html><body data-main>{before}{main()}{after}</body></html>"


@cache
def fitted(pages: int = 1_500, seed: int = 9) -> BoostedTrees:
    random = np.random.default_rng(seed)
    rows, truth = [], []
    for _ in range(pages):
        nodes, _ = parse(composed_page(random))
        rows += features(nodes)[1:]
        truth += [n.marked for n in nodes[1:]]
    return fit(np.array(rows), np.array(truth, float))


def main_texts(pages: list[str], trees: BoostedTrees) -> list[str]:
    """The kept blocks of each page, joined by line ends."""
    parsed = [parse(page) for page in pages]
    odds = trees.log_odds(np.array([row for nodes, _ in parsed for row in features(nodes)])).tolist() if parsed else []
    texts, start = [], 0
    for nodes, blocks in parsed:
        kept = chosen(nodes, odds[start : start + len(nodes)])
        start += len(nodes)
        texts.append("\n".join(text for k, text in blocks if kept[k]))
    return texts


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; null and empty pages, and those without main text, have an empty text."""
    trees = fitted()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                rows = batch.slice(start, 100)
                yield pa.record_batch([rows.column(0), rows.column(1), pa.array(main_texts([x or "" for x in rows.column(2).to_pylist()], trees), pa.string())], names=["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))
