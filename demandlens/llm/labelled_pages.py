"""Labelled pages from which the default main-text model learns.

The pages are made up: layouts common on the web, filled with meaningless words.  Every
leaf block is labelled by the part of the layout that it stands in.
"""

from __future__ import annotations

import random

#: Parts of a page that aren't main text: their markup, with a block of words at each "{}".
FURNITURE = {
    "menu": ["<nav><ul>{l}</ul></nav>", "<nav>{s}</nav>", "<nav>{a}</nav>", "<nav><ul><li>{w}</li><li>{s}</li></ul></nav>", '<div class="menu">{l}</div>', '<ul class="nav navbar">{l}</ul>', '<div id="navigation">{l}</div>', '<div class="breadcrumbs">{a}</div>'],
    "header": ["<header>{s}</header>", "<header><h1>{s}</h1></header>", "<header><nav>{l}</nav></header>", '<header><a href="/">{s}</a><p>{s}</p></header>', '<div id="header"><div class="logo">{s}</div>{l}</div>', '<div class="masthead">{s}</div>', '<div class="topbar">{a}</div>'],
    "footer": ["<footer>© {m}</footer>", '<footer><p>{m}</p>{l}</footer>', '<div class="footer">© {s}</div>', '<div id="footer"><p>{m}</p></div>', '<div class="copyright">{s}</div>'],
    "sidebar": ["<aside><h3>{s}</h3>{l}</aside>", '<aside><p>{m}</p></aside>', '<div class="sidebar"><h4>{s}</h4><p>{m}</p>{l}</div>', '<div class="widget related"><h3>{s}</h3>{l}</div>'],
    "notice": ['<div class="cookie notice">{m}</div>', '<div class="consent banner"><p>{m}</p></div>', '<div role="alert"><p>{m}</p></div>', '<div class="notice"><p>{m}</p></div>', '<div class="popup modal">{m}</div>'],
    "advert": ['<div class="ad">{m}</div>', '<div class="ads">{s}</div>', '<div class="advert sponsored"><p>{m}</p></div>', '<div class="promo"><a href="/x">{s}</a></div>', '<div class="advertisement"><p>{m}</p></div>'],
    "form": ["<form><p>{s}</p><input><button>{s}</button></form>", '<form class="search"><label>{s}</label></form>', '<div class="newsletter subscribe"><p>{m}</p></div>', '<div class="login"><p>{s}</p></div>'],
    "share": ['<div class="share social">{l}</div>', '<div class="tags">{a}</div>', '<div class="pagination">{a}</div>'],
    "comments": ['<section class="comments"><h3>{s}</h3><p>{t}</p><p>{m}</p></section>', '<div id="comments"><div class="comment"><p>{t}</p></div><div class="comment">{m}</div></div>',
                 '<ol class="comment-list"><li>{t}</li><li>{m}</li></ol>', '<div class="replies"><div class="reply"><p>{t}</p></div></div>'],
}
ARTICLES = ["<article>{}</article>", "<main><article>{}</article></main>", '<main>{}</main>', '<div class="content">{}</div>', '<div id="content"><div class="post">{}</div></div>',
            '<div class="article body">{}</div>', '<div class="entry-content">{}</div>', '<section class="story">{}</section>', '<article class="post">{}</article>', "<div>{}</div>"]
PARAGRAPHS = ["<p>{t}</p>"] * 8 + ["<p>{w}</p>", "<p>{m}</p>", "<p><b>{t}<br>", "<h2>{s}</h2>", "<ul><li>{m}</li><li>{t}</li></ul>", "<blockquote>{t}</blockquote>", "<pre>{m}</pre>",
                                     "<table><tr><td>{w}</td><td>{s}</td></tr></table>", '<p>{s} <a href="/y">{s}</a> {t}</p>', "<div>{t}</div>", "<figure><figcaption>{m}</figcaption></figure>"]


def _words(rng: random.Random, low: int, high: int) -> str:
    found = ["".join(rng.choice(("an", "er", "ti", "so", "ma", "le", "ou", "in", "ka")) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    return " ".join(found).capitalize() + rng.choice(("", ".", ".", ".", "!", "?"))


def _fill(rng: random.Random, markup: str, label: str) -> str:
    """Put words into a piece of markup; the first character of each block tells its label."""
    link = '<a href="/z">{}</a>'
    while "{" in markup:
        kind = markup[markup.index("{") + 1]
        if kind == "l":
            text = "".join(f"<li>{link.format(label + _words(rng, 1, 3))}</li>" for _ in range(rng.randint(2, 7)))
        elif kind == "a":
            text = label + " ".join(link.format(_words(rng, 1, 2)) for _ in range(rng.randint(2, 5)))
        else:
            text = label + _words(rng, *{"w": (1, 1), "s": (1, 6), "m": (4, 25), "t": (10, 150)}[kind])
        markup = markup.replace("{" + kind + "}", text, 1)
    return markup


def labelled_pages(count: int, marks: tuple[str, str], seed: int = 0) -> list[str]:
    """``count`` pages whose blocks hold ``marks[1]`` where they are main text, and ``marks[0]`` elsewhere."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        def some(*parts: str) -> str:
            return "".join(_fill(rng, rng.choice(FURNITURE[p]), marks[0]) for p in parts if rng.random() < 0.5)

        body = ["<h1>{s}</h1>"] * (rng.random() < 0.8) + rng.choices(PARAGRAPHS, k=rng.randint(1, 14))
        inside = [_fill(rng, b, marks[1]) for b in body]
        for part in ("share", "advert", "sidebar", "form", "comments"):
            if rng.random() < 0.15:
                inside.insert(len(inside) if part == "comments" else rng.randint(1, len(inside)), some(part))
        pages.append("<html><body>" + some("notice", "header", "menu", "advert", "form") + rng.choice(ARTICLES).format("".join(inside))
                     + some("share", "comments", "sidebar", "advert", "form", "footer", "notice") + "</body></html>")
    return pages
