"""Labelled web pages that the block model of page texts learns from.

The pages are made up: layouts, element names and texts are drawn at random
from the lists below, with a fixed seed.  Every piece of main text starts with
the mark ``MAIN_TEXT``.
"""

from __future__ import annotations

import random

MAIN_TEXT = "\x02"

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo xu za kel tor min dar".split()

# Names that sites give to the parts of a page, by what the part holds.
MAIN_NAMES = "article content post entry story main text body page-content post-body entry-content article-body".split()
OTHER_NAMES = {
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs topbar toolbar pagination pager tabs".split(),
    "header": "header masthead site-header banner logo top branding".split(),
    "footer": "footer site-footer copyright bottom colophon legal credits".split(),
    "sidebar": "sidebar side aside widget related recommended popular trending more-stories tags archive".split(),
    "notice": "cookie cookie-notice consent gdpr notice alert popup modal overlay message privacy warning".split(),
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion banner-ad adsense commercial".split(),
    "form": "form newsletter subscribe signup login search contact register".split(),
    "comments": "comments comment comment-list discussion replies reply responses disqus feedback".split(),
    "share": "share social sharing follow author-box byline-links print-links".split(),
}
OTHER_TAGS = {
    "menu": ["nav", "div", "ul"],
    "header": ["header", "div"],
    "footer": ["footer", "div"],
    "sidebar": ["aside", "div", "section"],
    "notice": ["div", "section", "p", "dialog"],
    "advert": ["div", "aside", "section", "p"],
    "form": ["form"],
    "comments": ["section", "div", "ol"],
    "share": ["div", "ul"],
}

# Names of elements around a whole page, many of which tell what parts it has.
FRAME_NAMES = (
    "page wrapper container site layout single-post has-sidebar with-sidebar no-sidebar comments-open comments-closed"
    " has-header fixed-header has-footer with-ads no-ads menu-open search-form-on cookie-ok page-form aspnet-form"
).split()


class _Writer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, least: int, most: int, end: str = ".") -> str:
        count = self.random.randint(least, most)
        words = ["".join(self.random.choices(SYLLABLES, k=self.random.randint(1, 3))) for _ in range(count)]
        return " ".join(words).capitalize() + end

    def named(self, tag: str, name: str, content: str) -> str:
        how = self.random.choice(["class", "class", "id"])
        return f'<{tag} {how}="{name}">{content}</{tag}>'

    def main_block(self) -> str:
        kind = self.random.random()
        if kind < 0.7:
            return f"<p>{MAIN_TEXT}{self.words(1, 80)}</p>"
        if kind < 0.8:
            return f"<h2>{MAIN_TEXT}{self.words(1, 7, '')}</h2>"
        if kind < 0.87:
            items = "".join(f"<li>{MAIN_TEXT}{self.words(1, 15)}</li>" for _ in range(3))
            return f"<ul>{items}</ul>"
        if kind < 0.92:
            return f"<blockquote><p>{MAIN_TEXT}{self.words(5, 30)}</p></blockquote>"
        if kind < 0.96:
            cells = "".join(f"<td>{MAIN_TEXT}{self.words(1, 3, '')}</td>" for _ in range(3))
            return f"<table><tr>{cells}</tr></table>"
        return f"<pre>{MAIN_TEXT}{self.words(3, 20, ';')}</pre>"

    def other(self, kind: str) -> str:
        tag = self.random.choice(OTHER_TAGS[kind])
        links = "".join(f'<li><a href="/">{self.words(1, 3, "")}</a></li>' for _ in range(self.random.randint(2, 7)))
        text = f"<p>{self.words(2, 40)}</p>"
        if kind in ("menu", "share"):
            content = links if tag == "ul" else f"<ul>{links}</ul>"
        elif kind == "sidebar":
            content = f"<h3>{self.words(1, 3, '')}</h3>" + self.random.choice([f"<ul>{links}</ul>", text])
        elif kind == "footer":
            content = self.random.choice([f"&copy; {self.words(2, 20)}", text, f"<ul>{links}</ul>"])
        elif kind == "header":
            content = self.random.choice([self.words(1, 6, ""), f"<h1>{self.words(1, 4, '')}</h1>{text}"])
        elif kind == "form":
            content = f"<label>{self.words(1, 5, '')}</label><input name=a>{text}"
        elif kind == "comments":
            content = "".join(self.named("div", "comment", f"<p>{self.words(2, 50)}</p>") for _ in range(3))
        else:
            content = self.random.choice([self.words(2, 30), text])
        if tag == "p":
            content = self.words(2, 30)
        if self.random.random() < 0.15 and tag not in ("div", "section", "p", "ul", "ol"):
            return f"<{tag}>{content}</{tag}>"
        return self.named(tag, self.random.choice(OTHER_NAMES[kind]), content)

    def page(self) -> str:
        title = f"<h1>{MAIN_TEXT}{self.words(2, 12, '')}</h1>"
        if self.random.random() < 0.2:
            title = f"<header>{title}</header>"
        blocks = [title] + [self.main_block() for _ in range(self.random.randint(1, 12))]
        for kind in ("advert", "share", "form", "notice", "sidebar", "comments"):
            if self.random.random() < 0.25:
                blocks.insert(self.random.randint(1, len(blocks)), self.other(kind))
        main = "".join(blocks)
        layout = self.random.random()
        if layout < 0.45:
            main = f"<article>{main}</article>"
        elif layout < 0.55:
            main = f"<main>{main}</main>"
        elif layout < 0.9:
            main = self.named("div", self.random.choice(MAIN_NAMES), main)
        before = [k for k in ("notice", "header", "menu", "advert", "form") if self.random.random() < 0.6]
        after = [k for k in ("share", "comments", "sidebar", "advert", "form", "footer") if self.random.random() < 0.6]
        parts = [self.other(k) for k in before] + [main] + [self.other(k) for k in after]
        body = "".join(parts)
        for _ in range(self.random.choice([0, 0, 0, 1, 1, 2])):
            tag = self.random.choice(["div", "div", "form"])
            body = self.named(tag, " ".join(self.random.sample(FRAME_NAMES, self.random.randint(1, 3))), body)
        return f"<html><body>{body}</body></html>"


def labelled_pages(count: int = 3_000, seed: int = 1) -> list[str]:
    """``count`` pages, always the same for one seed."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(count)]
