"""Generate labelled pages automatically by placing corpus paragraphs in synthetic layouts with known main text.

A layout marks its sections with semantic tags, with descriptive class names or not at all. The model therefore learns
to use these signals where a site provides them, and to fall back on text density and position otherwise.
"""

import html
import random
from collections.abc import Sequence

from quintet.llm.extraction.features import NAME_GROUPS, TAG_GROUPS

MAX_BLOCKS = 50
MAX_BLOCK_WORDS = 400
MAX_WORD_CHARS = 30
CONTENT_BLOCK_TAGS = ["p"] * 14 + [
    "h2",
    "h3",
    "ul",
    "ol",
    "blockquote",
    "pre",
    "table",
    "figure",
]
PARAGRAPH_TEMPLATES = (
    ["<p>{}</p>"] * 5 + ["<div>{}</div>"] * 2 + ["<div><p>{}</p></div>", "{}<br><br>"]
)
FILLER_TEXT = "lorem ipsum dolor sit amet."


def excerpt_blocks(blocks: Sequence[str]) -> list[str]:
    """Truncate a page's text blocks for use in layouts, so that large pages do not produce oversized examples."""
    selected = [block for block in blocks if block][:MAX_BLOCKS]
    return [
        " ".join(word[:MAX_WORD_CHARS] for word in block.split()[:MAX_BLOCK_WORDS])
        for block in selected
    ]


class SyntheticPage:
    """A random page generated from text blocks, with its HTML in ``page`` and ground-truth blocks in ``main_text``."""

    def __init__(self, blocks: Sequence[str], seed: int):
        self._random = rng = random.Random(seed)
        self._words = " ".join(blocks).split() or FILLER_TEXT.split()
        self._paragraphs = [block for block in blocks if " " in block] or [FILLER_TEXT]
        self._semantic, self._named = rng.choice(
            [(1, 1), (1, 1), (0.5, 1), (0, 1), (0.5, 0.7), (1, 0), (0, 0)]
        )
        self._paragraph = rng.choice(PARAGRAPH_TEMPLATES)
        self.main_text = []

        main_column = [
            self._some(0.2, self._menu),
            self._some(0.4, self._advert),
            self._story(),
        ]
        main_column += [
            self._some(0.25, builder)
            for builder in (self._advert, self._teasers, self._form)
        ]
        main_column += [self._some(0.5, self._comments)]
        main = self._maybe(
            0.4, self._part, "content", self._nested("".join(main_column))
        )
        middle = [main, self._some(0.5, self._sidebar)]
        top = [
            self._some(0.3, self._notice),
            self._some(0.6, self._masthead),
            self._some(0.8, self._menu),
        ]
        bottom = [self._some(0.9, self._footer), self._some(0.2, self._notice)]
        rng.shuffle(middle)
        if rng.random() < 0.1:
            rows = (
                "".join(self._tag("td", cell) for cell in row if cell)
                for row in (top, middle, bottom)
            )
            body = self._tag("table", "".join(self._tag("tr", row) for row in rows))
        else:
            body = self._nested("".join([*top, self._nested("".join(middle)), *bottom]))
        self.page = f"<html><body>{body}</body></html>"

    def _story(self) -> str:
        rng, headline = self._random, ""
        if rng.random() < 0.88:
            headline = self._tag(
                rng.choice(["h1"] * 8 + ["h2", "h2", "div"]),
                self._main(self._phrase(1, 14)),
            )
            headline = self._maybe(0.2, self._tag, "div", headline)
        blocks = [
            self._story_block(first=not i)
            for i in range(rng.choice([1, 1, 2, 3, 4, 6, 9, 14, 24]))
        ]
        boilerplate_builders = [self._teasers, self._form] + [
            self._advert,
            self._notice,
            self._sidebar,
        ] * (self._named == 1)
        for builder in boilerplate_builders:
            blocks.insert(rng.randint(0, len(blocks)), self._some(0.12, builder))
        split_idx = rng.randint(1, len(blocks))
        sections = ["".join(blocks[:split_idx]), "".join(blocks[split_idx:])]
        if rng.random() < 0.2:
            sections = [
                self._tag(rng.choice(["section", "div"]), section)
                for section in sections
            ]
        body = self._maybe(0.3, self._tag, "div", "".join(sections))
        if self._named == 1:
            headline = self._maybe(0.25, self._part, "heading", headline)
            body += self._some(0.15, self._footer) + self._some(0.15, self._comments)
        if rng.random() < 0.15:
            return self._tag("div", headline + self._part("content", body))
        return self._part("content", headline + body)

    def _story_block(self, first: bool) -> str:
        rng = self._random
        tag = "p" if first else rng.choice(CONTENT_BLOCK_TAGS)
        if tag in ("h2", "h3"):
            return self._tag(tag, self._main(self._phrase(1, 9))) + self._story_block(
                first=True
            )
        if tag in ("ul", "ol"):
            return self._tag(
                tag,
                self._several(
                    2, 5, lambda: self._tag("li", self._main(self._phrase(1, 20)))
                ),
            )
        if tag == "table":
            rows = (
                self._several(
                    2, 3, lambda: self._tag("td", self._main(self._phrase(1, 5)))
                )
                for _ in range(2)
            )
            return self._tag(tag, "".join(self._tag("tr", row) for row in rows))
        text = self._main(
            rng.choice(self._paragraphs) if rng.random() < 0.85 else self._phrase(1, 6)
        )
        if tag != "p":
            return self._tag(
                tag,
                self._maybe(
                    0.5, self._tag, "figcaption" if tag == "figure" else "p", text
                ),
            )
        return self._paragraph.format(text)

    def _main(self, text: str) -> str:
        """Append a block to ``main_text`` and return its HTML, occasionally wrapping a few words in a link."""
        self.main_text.append(text)
        words = html.escape(text).split()
        if len(words) > 3 and self._random.random() < 0.25:
            start = self._random.randrange(len(words) - 2)
            stop = start + self._random.randint(1, min(8, len(words) * 2 // 3))
            words[start:stop] = [self._tag("a", " ".join(words[start:stop]))]
        return " ".join(words)

    def _menu(self) -> str:
        return self._part("navigation", self._links(1, 2))

    def _masthead(self) -> str:
        site_name = self._maybe(0.5, self._tag, "a", self._other(1, 4))
        site_name = self._tag(
            self._random.choice(["div", "div", "p", "h2", "h1"]), site_name
        )
        return self._part(
            "heading",
            site_name + self._some(0.4, self._remark) + self._some(0.5, self._menu),
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._some(0.4, self._links, 1, 3) + self._several(1, 2, self._remark),
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._maybe(
                0.3 if self._named == 1 else 0.9, self._tag, "a", self._remark()
            ),
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._remark() + self._some(0.5, self._tag, "a", self._other(1, 3)),
        )

    def _form(self) -> str:
        return self._tag(
            "form",
            self._some(0.6, self._remark)
            + self._tag("label", self._other(1, 5))
            + "<input>",
        )

    def _teasers(self) -> str:
        return self._part(
            "sidebar", self._some(0.6, self._subheading) + self._links(2, 10)
        )

    def _sidebar(self) -> str:
        builders = [
            self._subheading,
            self._remark,
            self._remark,
            self._teasers,
            self._advert,
        ]
        return self._part(
            "sidebar", "".join(self._some(0.55, builder) for builder in builders)
        )

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        has_author = self._random.random() < 0.8

        def build_comment() -> str:
            author = (
                self._tag("div", self._maybe(0.5, self._tag, "a", self._other(1, 4)))
                if has_author
                else ""
            )
            return self._tag(tag, author + self._tag("p", self._other(4, 90)))

        return self._part(
            "comments",
            self._some(0.6, self._subheading) + self._several(1, 6, build_comment),
        )

    def _subheading(self) -> str:
        return self._tag(self._random.choice(["h2", "h3", "h4"]), self._other(1, 3))

    def _remark(self) -> str:
        return self._maybe(
            0.5, self._tag, "p", self._other(1, self._random.choice([8, 20, 60])) + " "
        )

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            self._tag("a", self._other(min_words, max_words))
            for _ in range(self._random.randint(2, 6))
        ]
        if self._random.random() < 0.35:
            return self._tag("div", " | ".join(links))
        return self._tag("ul", "".join(self._tag("li", link) for link in links))

    def _part(self, group: str, inner_html: str) -> str:
        rng = self._random
        if group in TAG_GROUPS and rng.random() < self._semantic:
            return self._tag(rng.choice(TAG_GROUPS[group].split()), inner_html)
        class_name = (
            rng.choice(NAME_GROUPS[group].split()) if rng.random() < self._named else ""
        )
        return f'<div class="{class_name}">{inner_html}</div>'

    def _nested(self, inner_html: str) -> str:
        return self._maybe(
            0.4, self._tag, "div", self._maybe(0.2, self._tag, "div", inner_html)
        )

    def _maybe(
        self, probability: float, wrapper, tag_or_group: str, inner_html: str
    ) -> str:
        return (
            wrapper(tag_or_group, inner_html)
            if self._random.random() < probability
            else inner_html
        )

    def _some(self, probability: float, builder, *args) -> str:
        return builder(*args) if self._random.random() < probability else ""

    def _several(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _other(self, min_words: int, max_words: int) -> str:
        """Generate boilerplate text. A marker that affects no feature prevents collisions with main text blocks."""
        return html.escape("\u2063" + self._phrase(min_words, max_words)[1:])

    def _phrase(self, min_words: int, max_words: int) -> str:
        words = self._random.choices(
            self._words, k=self._random.randint(min_words, max_words)
        )
        return " ".join(words) + self._random.choice(["", "."])

    @staticmethod
    def _tag(tag: str, inner_html: str) -> str:
        return (
            f"<a href=#>{inner_html}</a>"
            if tag == "a"
            else f"<{tag}>{inner_html}</{tag}>"
        )
