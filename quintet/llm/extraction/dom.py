"""Parse possibly malformed HTML into a tree of block-level elements with text blocks as leaves."""

import html
import re
from collections import Counter
from typing import NamedTuple

# HTML elements grouped by layout and parsing behaviour.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !--(?: -?> | .*? (?:-->|\Z) )
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class _OpenElement(NamedTuple):
    """An open element, its nearest block node (itself or an ancestor) and the state that its text inherits."""

    tag: str
    node: int
    inline_names: str
    linked: bool
    hidden: bool


class Dom:
    """A page's nodes in document order, stored as parallel lists. Node 0 is the root, and text blocks have no tag.

    ``names`` holds each element's class, id and role. A text block inherits the names of inline elements that fully
    enclose it. Text in scripts, styles, controls and hidden elements is skipped.
    """

    def __init__(self, source: str):
        self.parents = [-1]
        self.tags = ["html"]
        self.names = [""]
        self.texts = [""]
        self.link_chars = [0]
        self._open = [_OpenElement("html", 0, "", False, False)]
        self._n_open = Counter()
        self._pieces = []
        position = 0
        while markup := MARKUP_PATTERN.search(source, position):
            if markup.start() > position:
                self._text(source[position : markup.start()])
            (closing, tag, attributes), position = markup.groups(""), markup.end()
            tag = tag.lower()
            if tag in ("br", "hr"):
                self._end_block()
            elif closing:
                self._close(tag)
            elif tag in RAW_TEXT_END_PATTERNS:
                position = (
                    position
                    if attributes.endswith("/")
                    else RAW_TEXT_END_PATTERNS[tag].search(source, position).end()
                )
            elif (
                tag
                and tag not in VOID_TAGS
                and not (tag in NON_TEXT_TAGS and attributes.endswith("/"))
            ):
                self._start(tag, attributes)
        self._text(source[position:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        if tag in BLOCK_TAGS:
            self._close("p")
            while self.tags[self._open[-1].node] in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self.tags[self._open[-1].node])
            self._end_block()
        elif tag == "a":
            self._close("a")
        _, node, inline_names, in_link, in_hidden = self._open[-1]
        if tag in BLOCK_TAGS:
            node = self._add(node, tag, names, "", 0)
            inline_names = ""
        else:
            inline_names = inline_names or names
        is_link = tag == "a" and "href" in attributes.lower()
        self._open.append(
            _OpenElement(
                tag,
                node,
                inline_names,
                in_link or is_link,
                in_hidden or is_hidden or tag in NON_TEXT_TAGS,
            )
        )
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close an element and its unclosed descendants. An inline formatting end tag never closes a block."""
        if not self._n_open[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            if (closed_tag := self._open[-1].tag) in BLOCK_TAGS:
                if tag not in BLOCK_TAGS and tag not in NON_TEXT_TAGS and tag != "a":
                    return
                self._end_block()
            self._open.pop()
            self._n_open[closed_tag] -= 1

    def _text(self, text: str) -> None:
        _, _, inline_names, in_link, in_hidden = self._open[-1]
        if not in_hidden and (self._pieces or not text.isspace()):
            text = (
                html.unescape(OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._pieces.append((text, inline_names, in_link))

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        if text := " ".join(
            "".join([fragment for fragment, _, _ in fragments]).split()
        ):
            names = {names for fragment, names, _ in fragments if fragment.strip()}
            link_chars = min(
                len(text),
                sum([len(fragment) for fragment, _, in_link in fragments if in_link]),
            )
            self._add(
                self._open[-1].node,
                "",
                names.pop() if len(names) == 1 else "",
                text,
                link_chars,
            )

    def _add(
        self, parent: int, tag: str, names: str, text: str, link_chars: int
    ) -> int:
        self.parents.append(parent)
        self.tags.append(tag)
        self.names.append(names)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.tags) - 1


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's space-separated class, id, role and itemprop values, and whether it is hidden."""
    values = {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in ATTRIBUTE_PATTERN.findall(
            attributes
        )
    }
    is_hidden = (
        "hidden" in values
        or "style" in values
        and bool(HIDDEN_STYLE_PATTERN.search(values["style"]))
    )
    return (
        " ".join(
            [
                values[name]
                for name in ("class", "id", "role", "itemprop")
                if name in values
            ]
        ),
        is_hidden,
    )
