"""Invented web pages with marked main text, from which the extraction model learns.

Every element with ``data-main`` says whether the text in it, down to the next
such element, belongs to the article; on ``<body>`` it speaks of the text directly
in it. The pages vary in layout, names and lengths; none is taken from a real site.
"""

from __future__ import annotations

import random

WORDS = "river stone market window garden paper morning winter letter bridge harbour ticket copper basket lantern".split()

# Surroundings of an article, by the element's opening tag. {} takes short texts or links.
MENUS = ["<nav>", '<div class="menu">', '<ul class="nav main-menu">', '<div id="navigation">', '<div class="breadcrumb">']
HEADERS = ["<header>", '<div id="header">', '<div class="site-header">', '<div class="top-bar">']
FOOTERS = ["<footer>", '<div id="footer">', '<div class="site-footer">', '<div class="copyright">']
SIDES = ["<aside>", '<div class="sidebar">', '<div class="widget">', '<div class="related">', '<section class="recommended">']
NOTICES = [
    '<div class="ad">', '<div class="advert">', '<div class="ads banner">', '<div class="sponsored promo">',
    '<div class="cookie notice">', '<div class="newsletter subscribe">', '<div class="share social">',
    '<div class="alert">', '<div role="alert">', '<div class="popup consent">', '<p class="disclaimer">',
]
FORMS = ["<form>", '<form class="search">', '<form id="login">']
COMMENTS = ['<section class="comments">', '<div id="comments">', '<div class="comment-list">', '<ol class="comment replies">']
ARTICLES = [
    "<article>", "<main>", '<div class="content">', '<div class="post entry">', '<div id="article-body">',
    '<div id="main">', '<div class="site-main">', '<div class="main-content">', '<div class="top-story">', '<div class="page site">',
    '<section class="top">', "<section>", *["<div>"] * 8, "", "",
]


def _close(opening: str) -> str:
    return f"</{opening[1:].split()[0].rstrip('>')}>" if opening else ""


def _marked(opening: str, inner: str, main: int) -> str:
    return f'{opening[:-1]} data-main="{main}">{inner}{_close(opening)}' if opening else inner


def _text(rng: random.Random, least: int, most: int) -> str:
    words = rng.choices(WORDS, k=rng.randint(least, most))
    return " ".join(words).capitalize() + rng.choice([".", ".", "", "!"])


def _side_part(rng: random.Random, opening: str) -> str:
    links = "".join(f'<li><a href="/x">{_text(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 7)))
    prose = "".join(f"<p>{_text(rng, 3, 40)}</p>" for _ in range(rng.randint(1, 3)))
    level = rng.randint(2, 4)
    title = f"<h{level}>{_text(rng, 1, 3)}</h{level}>"
    return _marked(opening, rng.choice([f"<ul>{links}</ul>", prose, _text(rng, 2, 30), title + prose]), 0)


def _article(rng: random.Random) -> str:
    parts = [f"<h1>{_text(rng, 2, 9)}</h1>"]
    if rng.random() < 0.3:
        parts = [f"<header>{parts[0]}</header>"]
    elif rng.random() < 0.4:
        parts = []
    for _ in range(rng.choice([1, 2, 2, 3, rng.randint(4, 9)])):
        text, k = _text(rng, *rng.choice([(1, 12), (10, 90), (30, 200)])), rng.randint(2, 4)
        parts.append(
            rng.choice(
                [f"<p>{text}</p>"] * 6
                + [f"<p>{text} <a href='/y'>{_text(rng, 1, 2)}</a></p>", f"<h{k}>{_text(rng, 1, 6)}</h{k}>"]
                + [f"<blockquote><p>{text}</p></blockquote>", f"<pre>{text}</pre>", f"<div>{text}</div>"]
                + [f"<ul><li>{text}</li><li>{_text(rng, 1, 12)}</li></ul>", f"<section><p>{text}</p></section>"]
                + [f"<table><tr><td>{_text(rng, 1, 4)}</td><td>{_text(rng, 1, 4)}</td></tr></table>"]
            )
        )
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        parts.insert(rng.randint(min(1, len(parts)), len(parts)), _side_part(rng, rng.choice(NOTICES + SIDES + FORMS)))
    if rng.random() < 0.3:
        parts.append(_side_part(rng, rng.choice(COMMENTS)))
    opening = rng.choice(ARTICLES)
    if opening == "<div>" and rng.random() < 0.5:  # a name that says nothing
        opening = f'<div class="{"".join(rng.choices("bcdfgklmnprst", k=5))}">'
    if opening and rng.random() < 0.2:
        return _marked("<div>", _marked(opening, "".join(parts), 1), 1)
    if opening:
        return _marked(opening, "".join(parts), 1)
    return "".join(p if "data-main" in p[:60] else p.replace(">", ' data-main="1">', 1) for p in parts)


def _bare_page(rng: random.Random) -> str:
    """A page with text directly in its body: the article's, or a row of links beside an article."""
    before, after = (_side_part(rng, rng.choice(rng.choice(k))) for k in ((HEADERS, MENUS), (SIDES, FOOTERS)))
    if rng.random() < 0.3:
        links = " | ".join(f'<a href="/x">{_text(rng, 1, 3)}</a>' for _ in range(rng.randint(2, 7)))
        return f"<html><body>{before}{links}{_article(rng)}{links}{after}</body></html>"
    runs = [_text(rng, *rng.choice([(1, 12), (10, 90), (30, 200)])) for _ in range(rng.randint(1, 6))]
    breaks = ["<br><br>", "<hr>", f'<h2 data-main="1">{_text(rng, 1, 6)}</h2>', f'<p data-main="1">{_text(rng, 10, 90)}</p>']
    inner = "".join(run + rng.choice(breaks) for run in runs)
    return f'<html><body data-main="1">{before}{inner}{after}</body></html>'


def labelled_pages(count: int = 400, seed: int = 3) -> list[str]:
    """Pages with an article among menus, headers, sidebars, notices, forms, comments and footers.

    To ``count`` pages whose text is all in elements come an eighth as many with text directly in the body.
    """
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        before = [_side_part(rng, rng.choice(kind)) for kind in (HEADERS, MENUS, NOTICES, SIDES) if rng.random() < 0.6]
        after = [_side_part(rng, rng.choice(k)) for k in (SIDES, NOTICES, FORMS, COMMENTS, FOOTERS) if rng.random() < 0.5]
        inner = "".join([*before, _article(rng), *after])
        if rng.random() < 0.3:
            inner = f'<div class="{rng.choice(["page", "wrapper", "container"])}">{inner}</div>'
        pages.append(f"<html><head><title>{_text(rng, 2, 6)}</title></head><body>{inner}</body></html>")
    return pages + [_bare_page(rng) for _ in range(count // 8)]
