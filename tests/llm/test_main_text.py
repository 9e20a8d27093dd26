"""Main text of pages: held-out labelled layouts, hand-written pages and damaged markup."""

import itertools
import re
from collections import Counter

import pytest

from reelhouse.llm.main_text import FRAME, MAIN, OTHER, ContentModel, extract, extract_text, parse, train
from reelhouse.llm.page_layouts import labelled_pages

# Texts made up for this test; the second kind belongs to no article.
TRUE = "The harbour opened again on Monday, and the first boats left before sunrise with all their crews on board."
FALSE = "Somebody else wrote this long sentence, which reads like prose but has no place in the article at all."


@pytest.fixture(scope="module")
def model(spark):
    return train(labelled_pages(spark))


def labelled_text(html):
    page, states, parts, skipped = parse(html), [], [], False
    for parent, text, gap, label in zip(page.parents, page.texts, page.gaps, page.labels):
        states.append({"true": True, "false": False}.get(label, parent >= 0 and states[parent]))
        if text is not None:
            parts.append(f" {text}" if states[-1] and (gap or skipped) else text if states[-1] else "")
            skipped = not states[-1]
    return " ".join("".join(parts).split())


def test_held_out_layouts(spark, model):
    missed = extra = total = 0
    for row in labelled_pages(spark, 300, seed=77).collect():
        want = Counter(labelled_text(row.html).split())
        got = Counter(extract_text(re.sub(r' data-main="\w+"', "", row.html), model).split())
        missed, extra, total = missed + (want - got).total(), extra + (got - want).total(), total + want.total()
    assert missed < 0.04 * total and extra < 0.04 * total


@pytest.mark.parametrize("around", [
    "<nav><a href=/>Home</a> <a href=/n>News</a></nav><article>{}</article><footer>&copy; Site</footer>",
    "<div><a href=/>Home</a> <a href=/n>News</a></div><div>{}</div><div>&copy; 2024 Site</div>",
    "<div class=cookie-notice>{no}<button>OK</button></div><main>{}</main><aside class=sidebar><p>{no}</aside>",
    "<div id=content>{}</div><div id=comments><h2>Comments</h2>{nos}</div>",
    "<header><h2>Site</h2></header><article>{}<section class=comments><h2>Comments</h2>{nos}</section></article>",
    "<div class=site><div class=entry-content>{}<div class='ad'>{no}</div></div><form><label>Search</label><input></form></div>"])
def test_hand_written_pages(model, around):
    page = around.format(f"<h1>Harbour</h1><p>{TRUE}<p>Short.</p>", no=FALSE, nos=f"<div class=comment><p>{FALSE}</p></div>" * 40)
    assert extract_text(f"<html><head><title>Title</title></head><body>{page}</body></html>", model) == f"Harbour {TRUE} Short."


def test_damaged_and_odd_pages(spark, model):
    cases = {None: "", "": "", "Just words": "Just words", f"<p>{TRUE}": TRUE, "<article><p>a&nbsp;&amp;\n &lt;b&gt;<b>c</b>d<br>e": "a & <b>cd e",
             f"<article><p>{TRUE}<script>var a='<p>no</p>'</SCRIPT ><style>p{{}}</style><!-- <p>no --><p title='a>b' class=x>x</i></p>": f"{TRUE} x",
             "<article>" + "<div>" * 40 + TRUE: TRUE, "<article><p>" + "word " * 400_000: ("word " * 400_000).strip()}
    pages = spark.createDataFrame([(i, h, "old") for i, h in enumerate(cases)], "page_id int, html string, text string")
    assert [r.text for r in extract(pages, model).orderBy("page_id").collect()] == list(cases.values())
    assert extract(pages.limit(0), model).isEmpty()


def test_messages_give_the_exact_marginals():
    counts = {("tag", p, s, t): 1 + (p * 7 + s * 3 + len(t)) % 5 for p in range(3) for s in range(3) for t in ("div", "p", "#page")}
    counts |= {("kind", p, s, k): 1 + (p + s * 5 + len(k)) % 4 for p in range(3) for s in range(3) for k in ("long", "short")}
    model = ContentModel(counts)
    nodes = ((-1, ("#page", "long")), (0, ("div", "long")), (0, ("p", "short")), (1, ("p", "long")), (1, ("div", "short")))
    weights = Counter()
    for states in itertools.product((FRAME, MAIN, OTHER), repeat=len(nodes)):
        weight = float(states[0] != OTHER)  # a page is a frame or main text itself
        for (parent, look), state in zip(nodes, states):
            weight *= model._potential(look)[states[parent] if parent >= 0 else FRAME][state]
        weights[None] += weight
        weights.update({i: weight for i, s in enumerate(states) if s == MAIN})
    assert model.main_probabilities(nodes) == pytest.approx([weights[i] / weights[None] for i in range(len(nodes))])
