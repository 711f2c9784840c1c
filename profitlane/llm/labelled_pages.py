"""Labelled web pages for training the main-text model.

The pages are made up: common layouts with random filler words. In them, ``data-main``
marks what belongs to the main text (1) and what does not (0); the label holds for
everything inside, up to the next mark.
"""

from __future__ import annotations

import random

MENUS = ["<nav>{links}</nav>", "<ul class='menu'>{links}</ul>", "<div id='navigation'>{links}</div>", "<div class='breadcrumbs'>{links}</div>",
         "<div>{links}</div>", "<div role='navigation'>{links}</div>", "<table><tr><td>{links}</td></tr></table>"]
HEADS = ["<header><h1>{short}</h1><p>{line}</p>{links}</header>", "<div id='header'><h2>{short}</h2>{line}</div>", "<div class='masthead'>{short}</div>",
         "<div class='top-bar'>{links} {short}</div>"]
NOTICES = ["<div class='cookie-notice'><p>{text}</p><button>{short}</button></div>", "<div class='ad'>{line}</div>", "<div class='advert'><p>{text}</p></div>",
           "<div id='banner-ad'><p>{line}</p></div>", "<div class='newsletter'><h3>{short}</h3><p>{line}</p></div>", "<aside class='promo'>{text}</aside>",
           "<div class='consent-banner'>{text}</div>", "<div class='share-buttons'>{links}</div>", "<div role='alert'><p>{line}</p></div>",
           "<div class='sponsored'><h3>{short}</h3><p>{text}</p></div>", "<div class='notice'>{line}</div>", "<div class='popup modal'><p>{text}</p></div>"]
FORMS = ["<form><label>{short}</label><input><p>{line}</p><button>{short}</button></form>", "<div class='login'><form>{line}<input></form></div>",
         "<form class='search'>{short}<input></form>"]
SIDES = ["<aside><h3>{short}</h3><p>{text}</p>{links}</aside>", "<div class='sidebar'><h3>{short}</h3><p>{text}</p><ul>{items}</ul></div>",
         "<div id='related'><h2>{short}</h2>{links}</div>", "<div class='widget'>{text}</div>", "<section class='recommended'><h3>{short}</h3>{links}</section>"]
COMMENTS = ["<section class='comments'><h2>{short}</h2><div class='comment'><p>{text}</p></div><div class='comment'><p>{line}</p></div></section>",
            "<div id='comments'><ol><li><p>{text}</p><li><p>{text}</p></ol></div>", "<div class='comment-list'><article><p>{text}</p></article><article><p>{line}</p></article></div>",
            "<ul class='replies'><li>{text}</li><li>{line}</li></ul>", "<div class='user-reviews'><p>{text}</p><p>{text}</p></div>"]
FEET = ["<footer>{line}</footer>", "<footer><p>&copy; {short}</p>{links}</footer>", "<div id='footer'>&copy; {line} {links}</div>", "<div class='copyright'>{line}</div>",
        "<footer><p>{text}</p></footer>"]
BODIES = ["<article data-main='1'>{main}</article>", "<main data-main='1'>{main}</main>", "<main><article data-main='1'>{main}</article></main>",
          "<div class='content' data-main='1'>{main}</div>", "<div id='post' data-main='1'>{main}</div>", "<section data-main='1'>{main}</section>",
          "<div data-main='1'>{main}</div>", "<div class='page'><div class='article-body' data-main='1'>{main}</div></div>",
          "<table><tr><td data-main='1'>{main}</td></tr></table>", "<div class='entry' data-main='1'><div>{main}</div></div>"]
PARTS = ["<p>{text}</p>", "<p>{text}</p>", "<p>{text}</p>", "<p>{line}</p>", "<p>{short}</p>", "<p><b>{line}<br><p>{text}</p>", "<h2>{short}</h2>", "<ul>{items}</ul>",
         "<blockquote><p>{text}</p></blockquote>", "<pre>{line}</pre>", "<p>{text} <a href='#'>{short}</a> {line}</p>", "<table><tr><td>{short}</td><td>{line}</td></tr></table>",
         "<figure><img><figcaption>{line}</figcaption></figure>", "<div>{text}</div>"]


def labelled_pages(count: int = 160, seed: int = 5) -> list[str]:
    """``count`` made-up pages with their labels; equal seeds give equal pages."""
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        made = " ".join("".join(draw.choice("aeioubdklmnrst") for _ in range(draw.randint(2, 9))) for _ in range(draw.randint(low, high)))
        return made.capitalize()

    def filled(pattern: str) -> str:
        links = lambda n: "".join(f"<a href='/{k}'>{words(1, 3)}</a> " for k in range(n))
        return pattern.format(short=words(1, 4), line=words(3, 12) + ".", text=" ".join(words(4, 18) + "." for _ in range(draw.randint(1, 6))),
                              links=links(draw.randint(2, 8)), items="".join(f"<li>{words(2, 14)}</li>" for _ in range(draw.randint(2, 5))), main="{main}")

    def some(patterns: list[str], most: int) -> list[str]:
        return [filled(draw.choice(patterns)) for _ in range(draw.randint(0, most))]

    pages = []
    for _ in range(count):
        title = draw.choice(["<h1>{short}</h1>", "<h1>{line}</h1>", "<header><h1>{short}</h1></header>", ""])
        main = [filled(title), *[filled(draw.choice(PARTS)) for _ in range(draw.randint(1, 9))]]
        for part in some(NOTICES + COMMENTS + SIDES + FORMS + MENUS[:4], 2):
            main.insert(draw.randint(1, len(main)), f"<div data-main='0'>{part}</div>" if draw.random() < 0.2 else part.replace(">", " data-main='0'>", 1))
        body = draw.choice(BODIES).replace("{main}", "".join(main))
        before, after = some(MENUS + HEADS + NOTICES + FORMS, 4), some(SIDES + COMMENTS + NOTICES + FORMS + MENUS, 3) + some(FEET, 1)
        pages.append(f"<html><head><title>{words(2, 6)}</title></head><body>{''.join(before)}{body}{''.join(after)}</body></html>")
    return pages
