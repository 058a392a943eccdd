"""Synthetic labelled pages for fitting the block classifier when no training data is available.

Pages are random combinations of common site sections in one of three markup styles: HTML5
landmarks, ``div`` elements with class names, or plain ``div`` elements. The classifier uses word
counts rather than the words themselves, so all text is placeholder tokens.
"""

from __future__ import annotations

import random
from itertools import count

_STYLES = ("landmarks", "names", "bare")


class _SyntheticPageGenerator:
    def __init__(self, rng: random.Random, style: str):
        self.chance = rng
        self.style = style
        self.serial = count()
        self.clutter = rng.choice([0.2, 1.0, 1.0])
        self.content: list[str] = []

    def words(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self.chance.random())
        return " ".join(f"w{next(self.serial)}" for _ in range(n_words))

    def box(self, landmark: str, class_name: str, inner_html: str) -> str:
        if self.style == "landmarks" and landmark != "div":
            return f"<{landmark}>{inner_html}</{landmark}>"
        attributes = "" if self.style == "bare" else f' class="{class_name}"'
        return f"<div{attributes}>{inner_html}</div>"

    def maybe(self, probability: float, html: str) -> str:
        return html if self.chance.random() < probability * self.clutter else ""

    def line(self, text: str) -> str:
        return self.chance.choice([text, f"<p>{text}</p>"])

    def links(self, max_words: int) -> str:
        n_links = self.chance.randint(2, 6)
        links = [f'<a href="/">{self.words(1, max_words)}</a>' for _ in range(n_links)]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self.chance.choice([list_html, f"<div>{' | '.join(links)}</div>"])

    def kept(self, tag: str, min_words: int, max_words: int) -> str:
        text = self.words(min_words, max_words)
        link_text = self.maybe(0.25 * (text.count(" ") > 3), " " + self.words(1, 4))
        self.content.append(text + link_text)
        return f'<{tag}>{text}<a href="/">{link_text}</a></{tag}>'

    def aside(self, class_name: str) -> str:
        """Generate a notice or ad. In bare markup, only its link distinguishes it from content."""
        link = f' <a href="/">{self.words(2, 6)}</a>'
        if self.style == "bare":
            return self.box("div", class_name, self.words(3, 20) + link)
        return self.box(
            "div", class_name, self.line(self.words(3, 50) + self.maybe(0.5, link))
        )

    def article(self) -> str:
        title = self.kept("h1", 1, 16) if self.chance.random() < 0.85 else ""
        parts = []
        paragraph_tag = self.chance.choice(["p", "p", "p", "div"])
        for _ in range(self.chance.randint(1, 9)):
            random_value = self.chance.random()
            if random_value < 0.12:
                parts.append(self.kept("h2", 1, 10))
            elif random_value < 0.2:
                parts.append(
                    f"<ul>{''.join(self.kept('li', 1, 25) for _ in range(3))}</ul>"
                )
            elif random_value < 0.24 and self.style != "bare":
                cells = "".join(self.kept("td", 1, 8) for _ in range(3))
                parts.append(f"<table><tr>{cells}</tr></table>")
            elif random_value < 0.3:
                parts.append(self.aside("ad"))
            parts.append(
                self.kept(
                    paragraph_tag, *self.chance.choice([(1, 30), (15, 200), (30, 200)])
                )
            )
        parts.append(self.maybe(0.2, self.box("footer", "share", self.links(2))))
        parts.append(self.maybe(0.1, self.links(8)))
        outer_title, inner_title = (
            (title, "") if self.chance.random() < 0.2 else ("", title)
        )
        landmark = self.chance.choice(["article", "article", "main"])
        return outer_title + self.box(landmark, "post", inner_title + "".join(parts))

    def comments(self) -> str:
        comment_items = (
            f'<div><a href="/">{self.words(1, 2)}</a></div>{self.line(self.words(3, 90))}'
            for _ in range(self.chance.randint(1, 4))
        )
        return self.box(
            "div", "comments", f"<h3>{self.words(1, 3)}</h3>{''.join(comment_items)}"
        )

    def page(self) -> str:
        has_semantic_markup = self.style != "bare"
        site_title = self.words(1, 4)
        site_title = self.chance.choice(
            [
                f"<div>{site_title}</div>",
                f'<h1><a href="/">{site_title}</a></h1>',
                f"<h1>{site_title}</h1>" * has_semantic_markup,
            ]
        )
        blurb = self.maybe(0.5 * has_semantic_markup, f"<p>{self.words(8, 80)}</p>")
        sidebar = f"<h3>{self.words(1, 3)}</h3>{blurb}{self.links(9)}"
        footer = self.maybe(0.6, self.links(2))
        footer += (
            self.line(self.words(2, 80)) if has_semantic_markup else self.words(3, 16)
        )
        before_article = [
            self.maybe(0.4, self.aside("cookie-notice")),
            self.maybe(0.7, self.box("header", "site-header", site_title)),
            self.maybe(0.9, self.box("nav", "menu", self.links(2))),
            self.maybe(0.3, self.aside("ad")),
            self.maybe(
                0.2 * has_semantic_markup, f"<div>{self.line(self.words(3, 80))}</div>"
            ),
        ]
        after_article = [
            self.maybe(
                0.3 * has_semantic_markup, f"<div>{self.line(self.words(3, 120))}</div>"
            ),
            self.maybe(0.4 * has_semantic_markup, self.comments()),
            self.maybe(0.5, self.box("aside", "sidebar", sidebar)),
            self.maybe(0.2, f"<form>{self.line(self.words(2, 25))}<input></form>"),
            self.maybe(0.9, self.box("footer", "footer", footer)),
        ]
        return f"<html><body>{''.join(before_article)}{self.article()}{''.join(after_article)}</body></html>"


def generate_labelled_pages(n_pages: int = 600, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``(html, text)`` pairs, where ``text`` is the page's main content."""
    rng, pages = random.Random(seed), []
    for page_index in range(n_pages):
        generator = _SyntheticPageGenerator(rng, _STYLES[page_index % len(_STYLES)])
        pages.append((generator.page(), "\n\n".join(generator.content)))
    return pages
