"""Small web pages whose main text is marked, for training the extractor.

Pages are put together from parts as sites have them: a wrapper with the main
text, and menus, notices and adverts around and inside it. An element with
``data-main="1"`` starts main text, one with ``data-main="0"`` ends it.
"""

from __future__ import annotations

import random

MAIN = (
    "<article {m}>{text}</article>",
    "<main {m}><h1>{title}</h1>{text}</main>",
    '<main><article class="post" {m}>{text}</article></main>',
    '<div class="content" {m}>{text}</div>',
    '<div id="main-content" {m}><h1>{title}</h1>{text}</div>',
    '<div class="wrapper"><div class="article-body" {m}>{text}</div></div>',
    '<section class="post entry" {m}><h2>{title}</h2>{text}</section>',
    '<div id="page"><div class="story text" {m}>{text}</div></div>',
    "<div {m}>{text}</div>",
    "<div {m}><p>{long}</p><p>{long}</p></div>",
    "<div {m}>{long}</div>",
    "<div><div {m}><h1>{title}</h1>{text}</div></div>",
)
AROUND = (
    '<nav {o}><ul><li><a href="/">{link}</a></li><li><a href="/a">{link}</a></li><li><a href="/b">{link}</a></li></ul></nav>',
    '<ul class="menu" {o}><li><a href="/">{link}</a></li><li><a href="/c">{link}</a></li></ul>',
    "<header {o}><h1>{link}</h1><p>{short}</p></header>",
    '<div class="header banner" {o}><a href="/">{link}</a></div>',
    "<footer {o}><p>{short}</p></footer>",
    '<div id="footer" {o}>{short} <a href="/terms">{link}</a></div>',
    "<aside {o}><h3>{link}</h3><p>{short}</p></aside>",
    '<div class="sidebar related" {o}><p>{short}</p><ul><li><a href="/d">{link}</a></li></ul></div>',
    '<div class="ad" {o}>{short}</div>',
    '<div class="ads sponsored promo" {o}><p>{short}</p></div>',
    '<div class="cookie notice consent" {o}><p>{short}</p></div>',
    '<form {o}><label>{link}</label><p>{short}</p></form>',
    '<div class="newsletter subscribe share social" {o}><p>{short}</p></div>',
    '<div class="comments" {o}><h3>{link}</h3><div class="comment"><p>{short}</p><p>{long}</p></div></div>',
    '<section id="comments" {o}><ol><li><p>{long}</p></li><li><p>{short}</p></li></ol></section>',
    '<div class="breadcrumb navigation" {o}><a href="/">{link}</a></div>',
    '<div {o}><a href="/">{link}</a> <a href="/e">{link}</a></div>',
)
TEXT = (
    "<p>{long}</p>",
    "<p>{short}</p>",
    "<h2>{title}</h2>",
    "<ul><li>{short}</li><li>{long}</li></ul>",
    "<blockquote><p>{long}</p></blockquote>",
    "<table><tr><td>{link}</td><td>{short}</td></tr></table>",
    "<pre>{short}</pre>",
    "<div><p>{long}</p></div>",
    "<section><h3>{title}</h3><p>{long}</p></section>",
    "{long}",
)
WORDS = "the harbour opened again after heavy rain and two boats left for the islands before noon".split()


def training_pages(count: int = 400, seed: int = 1) -> list[str]:
    """``count`` pages, the same for the same seed."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join(rng.choices(WORDS, k=rng.randint(low, high)))

    def fill(part: str, **more: str) -> str:
        marks = {"m": 'data-main="1"', "o": 'data-main="0"'}
        return part.format(link=words(1, 3), title=words(3, 9), short=words(4, 20), long=words(25, 90), **marks, **more)

    pages = []
    for _ in range(count):
        text = [fill(rng.choice(TEXT)) for _ in range(rng.choice((1, 1, 2, 3, 5, 8)))]
        if rng.random() < 0.4:
            text.insert(rng.randrange(len(text) + 1), fill(rng.choice(AROUND[6:])))
        around = [fill(part) for part in rng.sample(AROUND, rng.randint(2, 7))]
        around.insert(rng.randrange(len(around) + 1), fill(rng.choice(MAIN), text="".join(text)))
        pages.append(f"<html><body>{''.join(around)}</body></html>")
    return pages
