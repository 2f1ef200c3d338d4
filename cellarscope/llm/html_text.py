"""Extract the main text of a web page using its line-block distribution.

With markup stripped, a page is a list of lines: long and dense in the article, short or blank
around it. A block's length is the sum of line lengths over a sliding window. The article is found
where block length reaches a threshold, and extends in both directions until it drops to zero.
"""

import html
import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass, replace
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from cellarscope.llm.columns import map_texts

# Layout tags divide the page into sections; line-break tags only start a new line of text.
_LAYOUT_TAGS = frozenset(
    "article aside body div footer form header main nav section".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LINE_BREAK_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote br caption center dd details dl dt figcaption figure hr li ol p pre "
    "summary table td th tr ul".split()
)
# Void elements have no content; implicitly closed ones end at the next start tag of the same name.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Tags, and words in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)

# Matches a comment, raw-text element, tag or declaration, even if truncated by the end of input.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)"
    r"""(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A decimal character reference far outside Unicode, which may exceed Python's int parsing limit.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Names such as "has-sidebar", "tag-social" and "post-header" describe the article and are skipped.
_NAME_WORD = re.compile(
    r"\b(?:has|no|with|without|tag|category)[-_]\S*|(?:article|entry|post)[-_]+header|([a-z]+)"
)


@dataclass(frozen=True)
class LineBlockConfig:
    """Parameters for line-block text extraction.

    A block spans ``window`` lines. It counts as content if it is the page's largest block, or
    reaches both ``surge_chars`` and ``surge_share`` of the largest. If the page marks up an
    article, the lengths of lines outside it are scaled by ``outside_weight``.
    """

    window: int = 3
    surge_chars: int = 100
    surge_share: float = 0.25
    outside_weight: float = 0.1


def extract_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add ``text`` by applying ``extract_main_text`` to each full ``html``, without a shuffle.

    Null, empty or boilerplate-only HTML yields an empty string. Malformed markup is parsed on a
    best-effort basis. Rows are not deduplicated. An existing ``text`` column is replaced; other
    columns pass through.
    """

    def extract_batch(sources: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(source, config) for source in sources.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", map_texts(pages, lambda: extract_batch, "string", text="html")
    )


def extract_main_text(source: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Return the text of each run of nonzero blocks that reaches the threshold, in page order.

    Character references are decoded, and whitespace within a line is collapsed to single spaces.
    """
    parser = _PageLineParser(source, config.window)
    if parser.wrappers:
        parser = _PageLineParser(source, config.window, spared=parser.wrappers)
    lines = parser.lines
    max_depth = max((line.depth for line in lines), default=0)
    lengths = [
        line.length * (1 if line.depth == max_depth else config.outside_weight)
        for line in lines
    ]
    block_lengths = [
        sum(lengths[start : start + config.window]) for start in range(len(lines))
    ]
    peak = max(block_lengths, default=0)
    threshold = min(peak, max(config.surge_chars, config.surge_share * peak))

    content_lines: list[_Line] = []
    for is_nonzero, run in groupby(
        range(len(lines)), lambda start: block_lengths[start] > 0
    ):
        starts = list(run)
        if is_nonzero and any(block_lengths[start] >= threshold for start in starts):
            first = next(start for start in starts if lengths[start])
            content_lines += lines[first : starts[-1] + 1]
    return "\n".join(line.text for line in content_lines if line.text)


@dataclass(frozen=True)
class _Line:
    """A line of page text.

    ``length`` excludes link text. ``depth`` is 2 in an article, 1 in the main element, otherwise 0.
    """

    text: str = ""
    length: int = 0
    depth: int = 0


@dataclass(frozen=True)
class _Element:
    tag: str = ""
    position: int = -1
    is_furniture: bool = False
    is_link: bool = False
    depth: int = 0


_IN_MAIN, _IN_ARTICLE = 1, 2


class _PageLineParser:
    """Strips markup and boilerplate, inserting blank lines at layout boundaries.

    Some pages wrap all their content in a form or a misleading class. If every ``h1`` and
    ``article`` is inside boilerplate, ``wrappers`` holds the positions of the first one's
    ancestors. Pass these as ``spared`` in a second pass to exempt them from those heuristics.
    """

    def __init__(self, source: str, window: int, spared: Set[int] = frozenset()):
        self.lines: list[_Line] = []
        self.wrappers: set[int] | None = None
        self._window, self._spared = window, spared
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = self._layout_edges = 0
        self._broke_line = False
        position = 0
        for markup in _MARKUP.finditer(source):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._start(
                    markup["tag"].lower(), markup["attributes"].lower(), position
                )
        self._add_text(source[position:])
        self._end_line()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_furniture:
            self._parts.append(
                text := html.unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text))
            )
            self._link_chars += self._open[-1].is_link * len(text.strip())

    def _start(self, tag: str, attributes: str, position: int) -> None:
        if (
            tag != "br"
            and (tag in _LAYOUT_TAGS or tag in _LINE_BREAK_TAGS)
            and self._open_tags["p"]
        ):
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        element = _build_child_element(
            self._open[-1], tag, attributes, position, position in self._spared
        )
        if tag in ("h1", "article") and not element.is_furniture:
            self.wrappers = set()
        elif tag in ("h1", "article") and self.wrappers is None:
            self.wrappers = {ancestor.position for ancestor in self._open}
        self._edge(element)
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self._open.append(element)
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self._edge(replace(self._open[-1], tag=tag))
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            self._edge(self._open[-1])
            self._open_tags[self._open.pop().tag] -= 1

    def _edge(self, element: _Element) -> None:
        if element.tag not in _LAYOUT_TAGS and element.tag not in _LINE_BREAK_TAGS:
            return
        self._end_line()
        if element.is_furniture:
            return
        if element.tag in _LINE_BREAK_TAGS:
            self._broke_line = True
        elif element.tag in ("article", "main"):
            self._layout_edges += self._window
        elif not element.depth:
            self._layout_edges += 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            depth = self._open[-1].depth
            blank_lines = self._layout_edges and self._layout_edges + self._broke_line
            if self.lines and self.lines[-1].depth != depth:
                blank_lines = self._window
            # Link-heavy lines count as blank, but get length 1 in an article to avoid splitting it.
            non_link_chars = len(text) - self._link_chars
            length = (
                non_link_chars
                if non_link_chars > self._link_chars
                else int(depth == _IN_ARTICLE)
            )
            self.lines += [_Line()] * min(blank_lines, self._window) + [
                _Line(text, length, depth)
            ]
            self._layout_edges, self._broke_line = 0, False
        self._parts, self._link_chars = [], 0


def _build_child_element(
    parent: _Element, tag: str, raw_attrs: str, position: int, spared: bool
) -> _Element:
    attrs = {name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(raw_attrs)}
    if tag == "main" or attrs.get("role") == "main":
        return _Element(tag, position, depth=max(parent.depth, _IN_MAIN))
    # The id of a heading usually repeats its text, and says nothing about its role.
    hint_attrs = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    hints = (
        ""
        if tag in ("html", "body")
        else " ".join(attrs.get(name, "") for name in hint_attrs)
    )
    words = set(_NAME_WORD.findall(hints))
    # A header inside an article holds its title; a nested article is a user comment.
    is_definite_boilerplate = (
        parent.is_furniture
        or tag in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        or (tag == "header" and not parent.depth)
        or (tag == "article" and parent.depth == _IN_ARTICLE)
    )
    is_page_header = "header" in words and not parent.depth
    is_likely_boilerplate = (
        tag == "form" or is_page_header or not words.isdisjoint(_BOILERPLATE_WORDS)
    )
    return _Element(
        tag,
        position,
        is_furniture=is_definite_boilerplate or (is_likely_boilerplate and not spared),
        is_link=parent.is_link or (tag == "a" and "href" in attrs),
        depth=_IN_ARTICLE if tag == "article" else parent.depth,
    )
