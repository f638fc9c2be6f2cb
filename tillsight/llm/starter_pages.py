"""Synthetic labelled pages for training the block classifier until real labelled data is available.

The classifier uses only word counts and the surrounding markup, never the words themselves. The
pages therefore contain placeholder text and vary in which sections they have, how long those are,
and whether they are identified by semantic tags, by CSS classes or not at all.
"""

from __future__ import annotations

from itertools import count, cycle, islice
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tillsight.runtime import create_local_dataframe

NUM_PAGES = 600
# "nested" pages wrap their sections in plain divs; "flat" pages put every block directly in the body.
STYLES = ("tags", "classes", "mixed", "nested", "flat")


def generate_starter_pages(
    spark: SparkSession, num_pages: int = NUM_PAGES, seed: int = 42
) -> DataFrame:
    """Generate ``html`` and ``main_text`` rows for :func:`tillsight.llm.html_extraction.label_blocks`."""
    rng = Random(seed)
    rows = [
        _PageGenerator(rng, style).page() for style in islice(cycle(STYLES), num_pages)
    ]
    return create_local_dataframe(spark, rows, "html string, main_text string")


class _PageGenerator:
    def __init__(self, rng: Random, style: str) -> None:
        self.random = rng
        self.style = style
        self.numbers = count()
        self.main_text = []
        self.is_named = style in ("tags", "classes")
        self.paragraph_tag = rng.choice(["p", "p", "p", "div"])

    def page(self) -> tuple[str, str]:
        site_name = self.maybe(0.5 * self.is_named, f"<h1>{self.words(1, 3)}</h1>")
        top_sections = [
            self.maybe(
                0.3,
                self.part(
                    "dialog",
                    "cookie-notice",
                    self.remark(8, 200 if self.is_named else 30),
                ),
            ),
            self.maybe(
                0.5, self.part("header", "masthead", site_name + self.remark(1, 6))
            ),
            self.maybe(0.7, self.part("nav", "menu", self.links(1, 2))),
            self.maybe(0.5, self.part("aside", "advert", self.remark(3, 18))),
        ]
        article = (
            self.article()
            if self.style == "nested" or self.random.random() < 0.95
            else ""
        )
        comments = "".join(
            self.part("div", "comment", self.comment())
            for _ in range(self.random.randint(1, 3))
        )
        bottom_sections = [
            self.maybe(
                0.4 * (self.style != "flat"), self.part("div", "comments", comments)
            ),
            self.maybe(
                0.6,
                self.part(
                    "aside", "sidebar", f"<h3>{self.words(1, 3)}</h3>{self.links(2, 9)}"
                ),
            ),
            self.maybe(
                0.2, self.part("form", "newsletter", self.remark(4, 16) + "<input>")
            ),
            self.maybe(
                0.7,
                self.part(
                    "footer",
                    "footer",
                    self.maybe(0.5, self.links(1, 2)) + self.remark(4, 20),
                ),
            ),
        ]
        body = (
            self.maybe(0.7, "".join(top_sections))
            + article
            + self.maybe(0.7, "".join(bottom_sections))
        )
        return f"<html><body>{body}</body></html>", "\n".join(self.main_text)

    def article(self) -> str:
        title = self.kept("h1", 1, 14) if self.random.random() < 0.8 else ""
        title_position = self.random.choices(
            ["above", "header", "inside"], [1, self.is_named, 3]
        )[0]
        blocks = [
            {
                "above": "",
                "header": f"<header>{title}{self.remark(2, 8)}</header>",
                "inside": title,
            }[title_position]
        ]
        for _ in range(self.random.randint(1, 16)):
            block_type = self.random.choices(
                ["long", "short", "heading", "list", "inset", "links"],
                [12, 4, 1, 1, 1, 1],
            )[0]
            if block_type == "long":
                blocks.append(
                    self.kept(
                        self.paragraph_tag,
                        15,
                        150,
                        linked=self.random.choice([0, 0, 0, 2, 5, 14]),
                    )
                )
            elif block_type == "short":
                blocks.append(
                    self.kept(
                        self.paragraph_tag,
                        1,
                        14,
                        linked=self.random.choice([0, 0, 0, 0, 1, 2]),
                    )
                )
            elif block_type == "heading":
                blocks.append(
                    self.kept("h2", 1, 8) + self.kept(self.paragraph_tag, 15, 150)
                )
            elif block_type == "list":
                blocks.append(
                    f"<ul>{''.join(self.kept('li', 1, 20) for _ in range(3))}</ul>"
                )
            elif block_type == "links":
                blocks.append(self.links(1, 8))
            elif self.is_named:
                blocks.append(self.part("aside", "promo", self.remark(3, 200)))
        return title * (title_position == "above") + self.part(
            "article", "post", "".join(blocks)
        )

    def kept(self, tag: str, min_words: int, max_words: int, linked: int = 0) -> str:
        """Generate a content block ending in a link of ``linked`` words, and append its text to ``main_text``."""
        text = self.words(min_words, max_words)
        link_text = self.words(linked, linked)
        self.main_text.append(f"{text} {link_text}".strip())
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def part(self, tag: str, css_class: str, content: str) -> str:
        style = (
            self.random.choice(["tags", "classes", "nested"])
            if self.style == "mixed"
            else self.style
        )
        if style == "tags" and tag != "div":
            return f"<{tag}>{content}</{tag}>"
        return {"nested": f"<div>{content}</div>", "flat": content}.get(
            style, f'<div class="{css_class}">{content}</div>'
        )

    def remark(self, min_words: int, max_words: int) -> str:
        tag = "div" if self.style == "flat" else self.random.choice(["div", "p"])
        link = f' <a href="/">{self.words(1, 3)}</a>'
        return (
            f"<{tag}>{self.words(min_words, max_words)}{self.maybe(0.4, link)}</{tag}>"
        )

    def comment(self) -> str:
        author = self.maybe(
            0.5, f'<div><a href="/">{self.words(1, 2)}</a> {self.words(0, 4)}</div>'
        )
        return author + "".join(
            self.remark(3, self.random.choice([30, 150]))
            for _ in range(self.random.randint(1, 2))
        )

    def links(self, min_words: int, max_words: int) -> str:
        links = [
            f'<a href="/">{self.words(min_words, max_words)}</a>'
            for _ in range(self.random.randint(2, 6))
        ]
        if self.random.random() < 0.3:
            return f"<div>{self.words(0, 1)} {' '.join(links)}</div>"
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            [f"w{next(self.numbers)}"] * self.random.randint(min_words, max_words)
        )

    def maybe(self, probability: float, html: str) -> str:
        return html if self.random.random() < probability else ""
