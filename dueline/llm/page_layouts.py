"""Synthetic web pages with known main text, for training when no labelled pages are available.

Each page surrounds an article of random words with menus, adverts, comments and other boilerplate.
Real sites differ in how informative their markup is, so pages range from semantic tags through
descriptive class names to generic containers.
"""

import random
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dueline.llm.dom import HINT_GROUPS

_SEMANTIC_TAGS = {
    "content": ("article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
}


def generate_synthetic_pages(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Deterministically generate ``count`` pages with their ``html`` and main ``text``."""

    def generate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = random.Random(0)
        words = [
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(5000)
        ]
        for batch in batches:
            rows = [
                _SyntheticPage(seed, words).row() for seed in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows)

    return spark.range(count).mapInArrow(generate_partition, "html string, text string")


class _SyntheticPage:
    def __init__(self, seed: int, words: list[str]):
        self._random = random.Random(seed)
        self._vocabulary = words
        self._semantic = self._random.choice((0, 0, 0.6, 1))
        self._telling = self._random.choice((0, 0.6, 1))
        self._paragraph_tag = self._random.choice(("p", "p", "p", "p", "div", "br"))
        self._boxes_paragraphs = self._chance(0.08)
        self._main: list[str] = []

    def row(self) -> dict[str, str]:
        article = self._article() if self._chance(0.96) else ""
        column = article + self._some(
            0.35, self._comments, self._sidebar, self._advert, self._form
        )
        columns = [self._wrap(column), self._some(0.4, self._sidebar)]
        self._random.shuffle(columns)
        if self._chance(0.1):
            middle = f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in columns)}</tr></table>"
        else:
            middle = self._wrap("".join(columns))
        top = self._some(0.55, self._header, self._menu, self._notice, self._advert)
        bottom = self._some(0.15, self._advert, self._menu) + self._some(
            0.85, self._footer
        )
        page = self._wrap(top + middle + bottom) + self._some(0.15, self._notice)
        return {
            "html": article if self._chance(0.04) else page,
            "text": "\n".join(self._main),
        }

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _count(self, low: int, high: int) -> int:
        """Sample an integer log-uniformly between ``low`` and ``high``, favouring small values."""
        return round(low * (high / low) ** self._random.random())

    def _words(self, low: int, high: int) -> str:
        return " ".join(
            self._random.choices(self._vocabulary, k=self._count(low, high))
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        shuffled = self._random.sample(builders, len(builders))
        return "".join(build() for build in shuffled if self._chance(probability))

    def _several(self, build: Callable[[], str], low: int, high: int) -> str:
        return "".join(build() for _ in range(self._count(low, high)))

    def _in_any(self, tags: str, inner: str) -> str:
        tag = self._random.choice(tags.split())
        return f"<{tag}>{inner}</{tag}>"

    def _box(self, role: str, inner: str, is_marked: bool = False) -> str:
        """Build an element whose tag or class may indicate its role (always if ``is_marked``)."""
        tag = self._random.choice(("div", "div", "div", "section"))
        css_class = ""
        if role in _SEMANTIC_TAGS and self._chance(self._semantic):
            tag = self._random.choice(_SEMANTIC_TAGS[role])
            is_marked = False
        if is_marked or self._chance(self._telling):
            css_class = self._random.choice(
                HINT_GROUPS[role].split()
            ) + "-content" * self._chance(0.15)
            if "<" not in inner and tag == "div" and self._chance(0.3):
                tag = "p"
        return f'<{tag} class="{css_class}">{inner}</{tag}>'

    def _wrap(self, inner: str) -> str:
        """Wrap ``inner`` in zero or more layout containers, occasionally with misleading names."""
        while self._chance(0.4):
            opening_tag = self._random.choices(
                ("div", 'div id="content"', "main", 'div class="has-sidebar"', "form"),
                (10, 4 * self._telling, 3 * self._semantic, self._telling, 0.3),
            )[0]
            inner = f"<{opening_tag}>{inner}</{opening_tag.split()[0]}>"
        return inner

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a> '

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._several(lambda: self._link(max_words), 2, 10)
        return (
            f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}', 2, 20)}</ul>"
        )

    def _remark(self, low: int, high: int) -> str:
        text = self._words(low, high) + self._some(0.3, lambda: " " + self._link(3))
        return text if self._chance(0.5) else self._in_any("p p div", text)

    def _title(self) -> str:
        return self._in_any("h2 h3 h4 div", self._words(1, 4))

    def _menu(self) -> str:
        return self._box("menu", self._links(2))

    def _header(self) -> str:
        site_name = self._link(3) if self._chance(0.6) else self._words(1, 3)
        title = self._in_any("div div p h1", site_name)
        return self._box(
            "header", title + self._some(0.5, self._menu, lambda: self._remark(3, 12))
        )

    def _footer(self) -> str:
        return self._box(
            "footer", self._remark(4, 60) + self._some(0.3, self._menu, self._title)
        )

    def _notice(self) -> str:
        button = self._some(0.5, lambda: f"<button>{self._words(1, 2)}</button>")
        return self._box("notice", self._remark(6, 70) + button)

    def _advert(self) -> str:
        return self._box(
            "advert", self._link(12) if self._chance(0.3) else self._remark(3, 50)
        )

    def _form(self) -> str:
        fields = self._several(
            lambda: self._in_any("label button p", self._words(1, 6)), 1, 4
        )
        return f"<form>{self._some(0.5, self._title, lambda: self._remark(5, 40))}{fields}</form>"

    def _sidebar(self) -> str:
        tag = self._random.choice(("div", "article", "li"))

        def build_teaser() -> str:
            return self._in_any(tag, f"<h4>{self._link(8)}</h4>{self._remark(6, 40)}")

        builders = (lambda: self._links(9), lambda: self._several(build_teaser, 2, 5))
        inner = self._some(0.6, self._title) + self._some(
            0.3, lambda: self._remark(10, 80)
        )
        return self._box("sidebar", inner + self._random.choice(builders)())

    def _comments(self, is_marked: bool = False) -> str:
        tag = self._random.choice(("div", "div", "li", "article"))
        css_class = "comment" * self._chance(self._telling)
        author = self._random.choice(
            ("<div>{}</div>", "<b>{}</b> ", '<a href="/">{}</a> ', "")
        )

        def build_comment() -> str:
            text = self._several(lambda: f"<p>{self._words(4, 120)}</p>", 1, 2)
            reply = self._some(0.2, lambda: self._link(1))
            return f'<{tag} class="{css_class}">{author.format(self._words(1, 4))}{text}{reply}</{tag}>'

        inner = self._some(0.6, self._title) + self._several(build_comment, 1, 12)
        return self._box("comment", inner + self._some(0.3, self._form), is_marked)

    def _main_words(self, low: int, high: int, most_linked: float = 0.4) -> str:
        text = self._words(low, high)
        self._main.append(text)
        words = text.split()
        if len(words) * most_linked >= 1 and self._chance(0.25):
            num_linked = self._count(1, int(len(words) * most_linked))
            return f'<a href="/">{" ".join(words[:num_linked])}</a> {" ".join(words[num_linked:])}'
        return text

    def _paragraph(self) -> str:
        text = (
            self._main_words(1, 12)
            if self._chance(0.2)
            else self._main_words(10, 200, 0.7)
        )
        tag = self._paragraph_tag
        paragraph = f"{text}<br>" if tag == "br" else self._in_any(tag, text)
        return (
            self._in_any("div section", paragraph)
            if self._boxes_paragraphs
            else paragraph
        )

    def _insert(self) -> str:
        """Build in-article boilerplate that is identifiable by its markup or link density."""
        role = self._random.choice(
            ("advert", "advert", "sidebar", "notice", "hidden", "footer")
        )
        builders = (
            lambda: self._box(role, self._remark(3, 60), is_marked=True),
            lambda: self._box(role, self._link(12)),
            lambda: self._box("sidebar", self._some(0.5, self._title) + self._links(8)),
            self._menu,
            self._form,
        )
        return self._random.choices(builders, (6, 1, 2, 1, 1))[0]()

    def _article_part(self) -> str:
        def build_table_row() -> str:
            return "<tr>" + self._several(lambda: f"<td>{self._main_words(1, 8)}", 2, 4)

        builders = (
            self._paragraph,
            lambda: self._in_any("h2 h3", self._main_words(1, 10)),
            lambda: self._in_any("blockquote pre figure", self._main_words(3, 80)),
            lambda: f"<ul>{self._several(lambda: f'<li>{self._main_words(1, 40)}', 1, 7)}</ul>",
            lambda: f"<table>{self._several(build_table_row, 1, 4)}</table>",
            lambda: self._in_any("div section", self._several(self._paragraph, 1, 5)),
            self._insert,
        )
        return self._random.choices(builders, (30, 3, 2, 2, 0.6, 1, 4))[0]()

    def _article(self) -> str:
        def build_passage() -> str:
            lead = self._paragraph()
            return lead + self._some(
                0.8, lambda: self._several(self._article_part, 1, 30)
            )

        tags = "h1 " * 7 + "h2 h2 div"
        head = self._some(
            0.9, lambda: self._in_any(tags, self._main_words(1, 16, most_linked=1))
        )
        head += self._some(
            0.15, lambda: self._box("sidebar", self._remark(2, 8), is_marked=True)
        )
        if self._chance(0.15):
            head = self._box("header", head)
        if self._chance(0.1):
            body = self._several(
                lambda: self._in_any("div section", build_passage()), 2, 4
            )
        else:
            body = (
                self._box("content", build_passage())
                if self._chance(0.25)
                else build_passage()
            )
        html = (
            head
            + body
            + self._some(0.12, self._insert, lambda: self._comments(is_marked=True))
        )
        return html if self._chance(0.06) else self._box("content", html)
