"""Parse a web page into containers and text blocks in a single pass, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

CONTAINER_TAGS = set("article center div main section table td".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | set(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
        "form header hgroup hr li menu nav ol p pre summary tbody tfoot th thead tr ul".split()
    )
)

# Void elements, which have no content, and document-level tags, which are optional in HTML.
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
IMPLIED_TAGS = set("html head body".split())

# Tags whose content isn't markup.
RAW_TEXT_TAGS = set("script style textarea title".split())

# Maps each start tag to the open elements it implicitly closes.
AUTO_CLOSE_RULES = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate markers: tag names, plus whole words and stems matched in a class, id or role.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select "
    "svg template video".split()
)
BOILERPLATE_WORDS = set(
    "ad ads alert aside foot gdpr modal nav promo related replies reply respond share side social "
    "tags teaser".split()
)
BOILERPLATE_STEMS = (
    "advert banner breadcrumb comment complementary consent contentinfo cookie copyright disqus "
    "footer header login masthead menu navbar navigation newsletter notice pagination popup "
    "sidebar signup sponsor subscri toolbar topbar widget".split()
)

# Layouts also put these markers on full-page wrappers, so a main or article tag clears them.
WRAPPER_MARKERS = set("ad ads form side sidebar".split())

# A container inherits this fraction of each child's score, or the full score of a child section.
# To keep a headline with its text, a container that only adds headings also inherits the full
# score, and an article gets a bonus on top.
INHERITED_SHARE, ARTICLE_BONUS = 0.6, 1.25

_TAG_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z) | [!?][^>]*>? | /?\Z
        | (/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
_BOILERPLATE_STEM_PATTERN = re.compile(f"(?:{'|'.join(BOILERPLATE_STEMS)})(?!ary)")
_MODIFIER_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_].*")


class TextBlock(NamedTuple):
    """A run of text between block boundaries, with its count of non-link characters."""

    container: int
    text: str
    own_chars: int
    is_heading: bool


class _OpenElement(NamedTuple):
    tag: str
    container: int
    marks: frozenset[str]


class Outline:
    """A page's containers in document order (the root is 0) and its non-boilerplate text blocks.

    A container's step is its tag and classes with numbers masked, so it is identical across pages
    that share a layout. Its path is the sequence of steps from the root to the container.
    """

    def __init__(self, html: str):
        self.parents = [0]
        self.steps = [""]
        self.blocks = []
        self._stack = [_OpenElement("", 0, frozenset())]
        self._open = Counter()
        self._parts = []
        self._unlinked = []
        self._links = 0
        pos = 0
        html = _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
        while tag_match := _TAG_PATTERN.search(html, pos):
            self._text(html[pos : tag_match.start()])
            pos = tag_match.end()
            name = (tag_match[2] or "").lower()
            if tag_match[1]:
                self._close(name)
            elif name in RAW_TEXT_TAGS and not tag_match[3].endswith("/"):
                end_tag_pattern = re.compile(rf"</{name}\b|\Z", re.IGNORECASE)
                pos = end_tag_pattern.search(html, pos).start()
            elif name and name not in IMPLIED_TAGS:
                self._start(name, tag_match[3])
        self._text(html[pos:])
        self._end_block()

    def best_container(self, paths: Sequence[str] = ()) -> int:
        """Return the highest-scoring container at the first of ``paths`` that contains text.

        Falls back to the highest-scoring container on the page.
        """
        scores = self._scores()
        children = defaultdict(list)
        for index, edge in enumerate(zip(self.parents, self.steps)):
            children[edge].append(index)
        for path in paths:
            matches = [0]
            for step in path.split():
                matches = [
                    child for parent in matches for child in children[parent, step]
                ]
            if any(scores[index] for index in matches):
                return max(matches, key=scores.__getitem__)
        return max(range(len(scores)), key=scores.__getitem__)

    def path(self, container: int) -> str:
        """Return the space-separated steps from the root to a container."""
        steps = []
        while container:
            steps.append(self.steps[container])
            container = self.parents[container]
        return " ".join(reversed(steps))

    def text(self, container: int) -> str:
        """Return the text blocks of a container and its descendants, joined by spaces."""
        end = container + 1
        while end < len(self.parents) and self.parents[end] >= container:
            end += 1
        return " ".join(
            block.text for block in self.blocks if container <= block.container < end
        )

    def _scores(self) -> list[float]:
        """Score containers by non-link character count, aggregating bottom-up."""
        body_chars = [0] * len(self.parents)
        heading_chars = [0] * len(self.parents)
        for block in self.blocks:
            (heading_chars if block.is_heading else body_chars)[
                block.container
            ] += block.own_chars
        scores = [float(sum(counts)) for counts in zip(body_chars, heading_chars)]
        largest_child = [0] * len(scores)
        for index in range(len(scores) - 1, 0, -1):
            parent = self.parents[index]
            child = largest_child[index]
            tag = self.steps[index].partition(".")[0]
            if tag == "article":
                scores[index] = ARTICLE_BONUS * (
                    body_chars[index] + heading_chars[index]
                )
            elif (
                child
                and body_chars[child] == body_chars[index]
                and heading_chars[child] < heading_chars[index]
            ):
                scores[index] = (
                    scores[child] + heading_chars[index] - heading_chars[child]
                )
            if (
                not largest_child[parent]
                or body_chars[index] > body_chars[largest_child[parent]]
            ):
                largest_child[parent] = index
            body_chars[parent] += body_chars[index]
            heading_chars[parent] += heading_chars[index]
            weight = 1 if parent and tag == "section" else INHERITED_SHARE
            scores[parent] += weight * scores[index]
        return scores

    def _start(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self._close("p")
        while self._stack[-1].tag in AUTO_CLOSE_RULES.get(name, ()):
            self._close(self._stack[-1].tag)
        if name == "br":
            self._text(" ")
        if name in VOID_TAGS or attributes.endswith("/") and name != "a":
            return
        _, container, markers = self._stack[-1]
        if (
            name in ("main", "article")
            and markers <= WRAPPER_MARKERS
            and not self._open["article"]
        ):
            markers = frozenset()
        classes, element_markers = (
            _parse_attributes(attributes) if attributes else ([], set())
        )
        element_markers |= {name} & BOILERPLATE_TAGS
        # A header inside an article contains the headline, so it isn't boilerplate.
        markers |= (
            element_markers - {"header"} if self._open["article"] else element_markers
        )
        self._links += name == "a" and not markers
        if name in CONTAINER_TAGS and not markers:
            self.parents.append(container)
            self.steps.append(
                ".".join([name, *sorted({re.sub(r"\d+", "#", c) for c in classes})])
            )
            container = len(self.parents) - 1
        self._stack.append(_OpenElement(name, container, markers))
        self._open[name] += 1

    def _close(self, name: str) -> None:
        """Close the innermost open ``name`` element and its descendants.

        An unmatched ``</p>`` still ends the current block.
        """
        if name == "p":
            self._end_block()
        open_count = self._open[name]
        while open_count and self._open[name] == open_count:
            if self._stack[-1].tag in BLOCK_TAGS:
                self._end_block()
            self._open[self._stack.pop().tag] -= 1

    def _text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].marks:
            self._parts.append(unescape(raw_text))
            if not self._open["a"]:
                self._unlinked.append(self._parts[-1])

    def _end_block(self) -> None:
        """Flush the buffered text as a block, discarding navigation menus.

        A menu has no words outside links, and either has multiple links or is a link in a list.
        """
        if text := " ".join("".join(self._parts).split()):
            non_link_text = "".join(self._unlinked).strip()
            is_menu = self._links >= (1 if self._open["li"] else 2) and not re.search(
                r"\w", non_link_text
            )
            if not is_menu:
                is_heading = any(map(self._open.__getitem__, HEADING_TAGS))
                self.blocks.append(
                    TextBlock(
                        self._stack[-1].container, text, len(non_link_text), is_heading
                    )
                )
        self._parts, self._unlinked, self._links = [], [], 0


def _parse_attributes(attributes: str) -> tuple[list[str], set[str]]:
    """Return an element's classes and boilerplate markers, ignoring modifiers like "has-sidebar"."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    classes = [
        _MODIFIER_PATTERN.sub("", name) for name in values.get("class", "").split()
    ]
    names = " ".join([*classes, values.get("id", ""), values.get("role", "")])
    markers = BOILERPLATE_WORDS.intersection(re.findall("[a-z]+", names)).union(
        _BOILERPLATE_STEM_PATTERN.findall(names)
    )
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        markers.add("hidden")
    return [name for name in classes if name], markers
