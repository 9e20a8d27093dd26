"""Labelled pages to train the main-text model on: common page layouts filled with made-up words.

Every page is a frame with one article and some other parts around and within it. Parts are named
and nested as sites do, in many combinations; the elements where an article begins, and where
something else does, carry ``data-main``. The pages hold no text of any real site.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

PAGES = 1500

#: What surrounds articles: possible tags, names, and what is inside.
OTHER_PARTS = {
    "menu": ("nav nav nav div ul", "menu nav navigation navbar breadcrumb topnav pagination", "links"),
    "header": ("header header div", "header masthead topbar branding logo", "short links"),
    "footer": ("footer footer div", "footer copyright legal bottom colophon", "short links"),
    "sidebar": ("aside aside div section", "sidebar related widget recommended popular trending teaser rail more", "links teasers long short"),
    "notice": ("div div section p aside", "cookie consent notice gdpr privacy alert popup modal overlay newsletter subscribe paywall warning disclaimer", "long short action"),
    "advert": ("div div div aside section ins p", "ad ads advert advertisement advertising sponsor sponsored promo promotion banner", "short long links"),
    "form": ("form form form div", "form login search signup contact feedback", "fields"),
    "comments": ("section div ol div", "comments comment replies reply discussion responses reactions disqus respond", "comments"),
    "share": ("div ul p", "share sharing social follow buttons tags meta byline author", "links short action"),
}
MAIN_NAMES = "content article post entry story text body main copy page-content post-content article-body entry-content story-text post-body".split()
FRAME_NAMES = "wrapper container page site layout row grid inner app root outer".split()
SYLLABLES = "ba den fi gor hul jan kes lo mir nup or pet qua ris sto tev un vas wim xo yat zel".split()


class _Writer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.random
        text = " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 3))) for _ in range(r.randint(low, high)))
        return text.capitalize() + r.choice([".", ".", "", "!", "?"])

    def element(self, tag: str, inside: str, name: str = "", main: bool | None = None) -> str:
        attributes = f' {self.random.choice(["class", "class", "class", "id"])}="{name}"' if name else ""
        if main is not None:
            attributes += f' data-main="{str(main).lower()}"'
        return f"<{tag}{attributes}>{inside}</{tag}>"

    def named(self, names: str) -> str:
        """One of the names, plain or as part of a longer one, or none at all."""
        r, name = self.random, self.random.choice(names.split())
        around = r.choice(["post", "site", "article", "main", "page", "content", "entry", "top", "bottom", "block"])
        return r.choice([name, name, name, f"{around}-{name}", f"{name}-{around}", f"{name} {around}", f"{name}-{r.choice(FRAME_NAMES)}", "", ""])

    def links(self) -> str:
        r = self.random
        tag = r.choice(["li", "li", "span", ""])
        links = [f'<a href="#">{self.words(1, 4)}</a>' for _ in range(r.randint(2, 9))]
        items = " ".join(self.element(tag, link) if tag else link for link in links)
        return self.element("ul", items) if tag == "li" else items

    def paragraphs(self, low: int, high: int) -> str:
        return "".join(self.element("p", self.words(*self.random.choice([(1, 5), (15, 60), (15, 60)]))) for _ in range(self.random.randint(low, high)))

    def heading(self, inside: str) -> str:
        return self.element(self.random.choice(["h1", "h2", "h2", "h3", "h3", "h4", "h5", "p"]), inside)

    def inside(self, kind: str) -> str:
        r = self.random
        if kind == "links":
            return self.links()
        if kind == "short":
            return r.choice([self.words(1, 8), self.element("p", self.words(1, 8)), self.element("span", self.words(1, 5)), self.heading(self.words(1, 5))])
        if kind == "long":
            return r.choice([self.words(15, 50), self.paragraphs(1, 3), self.heading(self.words(1, 4)) + self.element("p", self.words(15, 40))])
        if kind == "action":
            return self.element("p", self.words(3, 30)) + self.element("button", self.words(1, 2))
        if kind == "teasers":
            tag = r.choice(["article", "div", "li"])
            return "".join(self.element(tag, self.heading(f'<a href="#">{self.words(2, 6)}</a>') + r.choice(["", self.element("p", self.words(5, 30))]))
                           for _ in range(r.randint(1, 5)))
        if kind == "fields":
            return "".join(self.element("label", self.words(1, 3)) + r.choice(["<input>", "<textarea></textarea>", "<select><option>One<option>Two</select>"])
                           for _ in range(r.randint(1, 4))) + self.element("button", self.words(1, 2)) + r.choice(["", self.element("p", self.words(3, 25))])
        tag = r.choice(["div", "li", "article"])
        name = r.choice(["comment", "comment", "reply", "comment-body", ""])
        return self.heading(self.words(1, 3)) + "".join(
            self.element(tag, r.choice(["", self.element("b", self.words(1, 2)), self.element("header", self.words(1, 2))]) + self.paragraphs(1, 3), name)
            for _ in range(r.randint(1, 6))) + r.choice(["", self.element("form", self.inside("fields"))])

    def other(self, *parts: str) -> str:
        tags, names, kinds = OTHER_PARTS[self.random.choice(parts or list(OTHER_PARTS))]
        tag = self.random.choice(tags.split())
        inside = self.words(2, 40) if tag == "p" else self.inside(self.random.choice(kinds.split()))  # a block would end the paragraph
        return self.element(tag, inside, self.named(names), False)

    def article(self) -> str:
        r = self.random
        blocks = [self.element("h1", self.words(2, 9))] if r.random() < 0.8 else []
        stub = r.random() < 0.2  # an article of a few words
        if stub:
            blocks += [self.element("p", self.words(1, 9)) for _ in range(r.randint(1, 3))]
        for _ in range(0 if stub else r.randint(1, 9)):
            sentence, word = self.words(15, 60), self.words(1, 3)
            blocks.append(r.choice([
                self.element("p", sentence), self.element("p", sentence), self.element("p", sentence), self.element("p", self.words(1, 6)),
                self.element("p", f"<b>{word}</b> {sentence}"), self.element("p", f'{sentence} <a href="#">{word}</a> {self.words(3, 20)}'),
                self.element("h2", self.words(2, 7)), self.element("div", sentence), self.element("blockquote", self.element("p", sentence)),
                self.element("ul", "".join(self.element("li", self.words(2, 20)) for _ in range(r.randint(2, 6)))),
                self.element("figure", "<img>" + self.element("figcaption", self.words(3, 12))), self.element("pre", self.words(3, 20)),
                self.element("section", self.element("h2", self.words(2, 6)) + self.paragraphs(1, 4)), f"{sentence}<br><br>{word}",
                self.element("table", self.element("tr", self.element("td", word) + self.element("td", self.words(1, 9))))]))
        for _ in range(r.choice([0, 0, 0, 1, 2])):
            blocks.insert(r.randint(0, len(blocks)), self.other())
        return "".join(blocks)

    def page(self) -> str:
        r = self.random
        before = [self.other("menu", "header", "notice", "advert", "form", "sidebar") for _ in range(r.randint(0, 4))]
        after = [self.other("sidebar", "comments", "footer", "advert", "share", "notice", "form", "menu") for _ in range(r.randint(0, 5))]
        head = self.element("head", '<meta charset="utf-8">' + self.element("title", self.words(2, 9)), main=False)
        if r.random() < 0.06:  # hardly any markup
            return f'<body data-main="true">{"<br>".join(self.words(1, 40) for _ in range(r.randint(1, 3)))}</body>'
        if r.random() < 0.08:  # the article stands in the body itself
            return f'<html>{head}<body data-main="true">{"".join(before)}{self.article()}{"".join(after)}</body></html>'
        tag = r.choice(["article", "article", "main", "div", "div", "section", "td"])
        name = r.choice(["", *MAIN_NAMES]) if tag in ("article", "main") else r.choice(["", *MAIN_NAMES, *MAIN_NAMES])
        inner = self.article()
        if r.random() < 0.3:
            inner = self.element("div", inner, r.choice(["", *MAIN_NAMES]))
        body = "".join(before) + self.element(tag, inner, name, True) + "".join(after)
        for _ in range(r.choice([0, 0, 1, 2])):
            body = self.element(r.choice(["div", "div", "main", "section"]), body, r.choice(["", *FRAME_NAMES, *MAIN_NAMES]))
        return f"<!DOCTYPE html><html>{head}<body>{body}{r.choice(['', self.other('footer')])}</body></html>"


def labelled_pages(spark: SparkSession, pages: int = PAGES, seed: int = 1) -> DataFrame:
    """``html``: that many labelled pages, the same for the same seed. The model needs no more for more input."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"html": [_Writer(seed * 1_000_003 + i).page() for i in batch["id"]]})

    return spark.range(pages).mapInPandas(write, "html string")
