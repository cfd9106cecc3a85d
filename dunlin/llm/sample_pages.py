"""Generated web pages with known main text, to train the block labeller on.

The words are made up; what matters is the layout: where an article may sit and
what surrounds or interrupts it.
"""

from __future__ import annotations

import random

SYLLABLES = "an be co de en fi ga he in jo ka le mi no or pe qu ra se ti un va we xi yo zé ß ñ".split()
ARTICLES = [
    "article", "article", "article", "main", 'div class="post-content"', 'div class="entry-content"', 'div class="article-body"',
    'div id="content"', 'div class="story"', 'section class="content"', 'article class="post"', 'div role="main"',
]
MENUS = ["nav", 'ul class="menu"', 'div class="navigation"', 'div class="breadcrumbs"', 'div id="menu"', 'nav class="navbar"']
TOPS = ["header", 'div class="header"', 'header class="site-header"', 'div id="masthead"']
ENDS = ["footer", 'div class="footer"', 'div id="footer"', 'footer class="site-footer"']
ASIDES = [
    "aside", 'div class="sidebar"', 'div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="banner"', 'div class="promo"',
    'div class="sponsored"', 'div class="cookie-notice"', 'div class="consent"', 'div class="notice"', 'div class="newsletter"',
    'div class="related"', 'div class="share"', 'div class="social"', 'div class="widget"', "form", 'form class="search"', 'div id="popup"',
]
COMMENTS = ['section class="comments"', 'div id="comments"', 'div class="comment-list"', 'ol class="comments"', 'div class="reader-comments"']


def sample_page(seed: int) -> tuple[str, set[str]]:
    """A page and the texts of its main blocks."""
    rng = random.Random(seed)
    main: set[str] = set()

    def words(low: int, high: int) -> str:
        n = int(low * (high / low) ** rng.random())
        text = " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)).capitalize()
        return text + rng.choice([".", ".", ".", "", "!", " ***"]) + rng.choice(["", "", " |", " 2024"])[: rng.randint(0, 5)]

    def inside(tag: str, content: str) -> str:
        return f"<{tag}>{content}</{tag.split()[0]}>"

    def menu() -> str:
        links = "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(rng.randint(2, 9)))
        return inside(rng.choice(MENUS), links if rng.random() < 0.5 else f"<ul>{links}</ul>")

    def aside() -> str:
        tag = rng.choice(ASIDES)
        parts = [rng.choice(["{}", "<p>{}</p>", "<p>{}</p>", "<h3>{}</h3>", '<a href="/y">{}</a>', "<label>{}</label>"]).format(words(1, 50)) for _ in range(rng.randint(1, 4))]
        return inside(tag, "".join(parts))

    def said(low: int, high: int) -> str:
        text = " ".join(words(low, high).split())
        main.add(text)
        return text

    def article() -> str:
        parts = [rng.choice(["<h1>{}</h1>", "<header><h1>{}</h1></header>", "<h1>{}</h1>", "<h2>{}</h2>"]).format(said(1, 14))]
        for _ in range(rng.randint(1, 14)):
            form = rng.choice(["<p>{}</p>"] * 8 + ["<p><b>{}</b><br></p>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<div>{}</div>", "<table><tr><td>{}</td></tr></table>"])
            parts.append(form.format(said(1, 120)))
            if rng.random() < 0.06:
                parts.append(aside())
        return inside(rng.choice(ARTICLES), "".join(parts))

    def comments() -> str:
        return inside(rng.choice(COMMENTS), "".join(rng.choice(["<p>{}</p>", '<div class="comment">{}</div>', "<li>{}</li>"]).format(words(1, 60)) for _ in range(rng.randint(1, 8))))

    def some(part, chance: float) -> str:
        return part() if rng.random() < chance else ""

    body = [
        some(lambda: inside(rng.choice(TOPS), words(1, 8) + some(menu, 0.5)), 0.5), some(menu, 0.7), some(aside, 0.6), some(aside, 0.2),
        article(), some(comments, 0.35), some(aside, 0.4), some(aside, 0.2),
        some(lambda: inside(rng.choice(ENDS), rng.choice(["&copy; ", ""]) + words(1, 30)), 0.8),
    ]
    if rng.random() < 0.3:
        return f"<html><body>{inside('div class=\"wrapper\"', ''.join(body))}</body></html>", main
    return f"<html><head><title>{words(2, 8)}</title></head><body>{''.join(body)}</body></html>", main
