"""Made-up pages with known main text, to train the block labeller on varied markup."""

from __future__ import annotations

import random

from logweave.llm.html_blocks import Block, blocks

_MARK = "\N{SECTION SIGN}"  # stands before each main-text block until the labels are read
_SYLLABLES = "an be ca de el fi go ha in jo ka lu me no or pa qui re sa ta un ver wi xo ya zen tion ment ung ado".split()
_MAIN = ('article', 'main', 'article class="post"', 'div class="content"', 'div id="article-body"', 'section class="entry-content"', 'div class="story text"')
_AROUND = {  # element, and phrases its text is made of besides ordinary words
    'nav': "home about contact news", 'ul class="menu"': "home products login search", 'header': "welcome menu subscribe",
    'div class="header site-header"': "home sign in", 'aside': "related most read popular", 'div class="sidebar widget"': "archive tags recent posts",
    'div class="cookie notice"': "we use cookies accept", 'div class="banner consent"': "privacy settings agree", 'div class="ad"': "", 'div class="advert sponsored"': "buy now offer",
    'div class="promo ads"': "", 'form': "email name send submit", 'form class="newsletter"': "subscribe to our newsletter", 'footer': "\N{COPYRIGHT SIGN} all rights reserved",
    'div class="footer"': "\N{COPYRIGHT SIGN} imprint privacy terms", 'div class="share social"': "share tweet like", 'div class="breadcrumb"': "home news",
    'section class="comments"': "reply says", 'div id="comments"': "reply wrote on", 'ol class="comment-list"': "reply", 'div class="related"': "read more",
}
_AFTER = ('footer', 'div class="footer"', 'section class="comments"', 'div id="comments"', 'ol class="comment-list"', 'div class="related"', 'aside', 'form class="newsletter"', 'div class="share social"')


def _sentence(chance: random.Random, most: int) -> str:
    words = ["".join(chance.choices(_SYLLABLES, k=chance.randint(1, 3))) for _ in range(chance.randint(1, most))]
    return " ".join(words).capitalize() + chance.choice((".", ".", ",", ""))


def _paragraph(chance: random.Random) -> str:
    return " ".join(_sentence(chance, 14) for _ in range(int(chance.paretovariate(0.8)) % 12 + 1))


def _around(chance: random.Random, element: str) -> str:
    hint = _AROUND[element].split()
    items = []
    for _ in range(chance.randint(1, 7)):
        text = " ".join(chance.sample(hint, min(len(hint), chance.randint(0, 3)))) + " " + (_sentence(chance, 12) if chance.random() < 0.7 else "")
        if "comment" in element and chance.random() < 0.7:
            text += _paragraph(chance)
        items.append(f"<a href='/'>{text}</a>" if chance.random() < 0.4 else text)
    tag = chance.choice(("li", "p", "div", "span"))
    return f"<{element}>" + "".join(f"<{tag}>{x}</{tag}>" for x in items) + f"</{element.split()[0]}>"


def _page(chance: random.Random) -> str:
    kind = chance.choice(_MAIN)
    body = [f"<h1>{_MARK}{_sentence(chance, 12)}</h1>"] if chance.random() < 0.8 else []
    for _ in range(chance.randint(1, 14)):
        tag = chance.choices(("p", "h2", "li", "blockquote", "div", "pre", "td"), (20, 2, 2, 1, 1, 1, 1))[0]
        body.append(f"<{tag}>{_MARK}{_paragraph(chance)}" + f"</{tag}>" * (chance.random() < 0.9))
        if chance.random() < 0.06:
            body.append(_around(chance, chance.choice(list(_AROUND))))
    if chance.random() < 0.15:  # a short line many times over, as in lists and broken pages
        body += [f"<p>{_MARK}{_sentence(chance, 3)}</p>"] * chance.randint(3, 40)
    if chance.random() < 0.25:
        body.append(_around(chance, chance.choice(_AFTER)))
    before = [_around(chance, x) for x in chance.sample(list(_AROUND)[:16], chance.randint(0, 4))]
    after = [_around(chance, x) for x in chance.sample(_AFTER, chance.randint(0, 4))]
    main = f"<{kind}>{''.join(body)}</{kind.split()[0]}>"
    if chance.random() < 0.3:
        main = f'<div class="wrapper">{main}</div>'
    return f"<html><body>{''.join(before)}{main}{''.join(after)}</body></html>"


def example_pages(count: int, seed: int = 3) -> list[tuple[list[Block], list[bool]]]:
    """Blocks of made-up pages, and whether each is main text."""
    chance = random.Random(seed)
    pages = []
    for _ in range(count):
        found = blocks(_page(chance))
        marks = [_MARK in block.text for block in found]
        pages.append(([block._replace(text=block.text.replace(_MARK, "") or ".") for block in found], marks))
    return pages
