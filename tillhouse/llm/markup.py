"""Parse an HTML page into a tree of text containers, each scored as an article candidate.

Like a browser, the parser tolerates malformed HTML: an end tag closes any unclosed descendants,
unmatched end tags are ignored, and input may be truncated. Parsing is linear in the page size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from html import unescape
from zlib import crc32

# Tag categories: inline, void, implicitly closed by the same start tag, potential article
# containers, and boilerplate.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr img".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_NESTING_TAGS = frozenset("p li dt dd td th tr option a".split())
_CONTAINER_TAGS = frozenset("page div article main section td".split())
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select svg template object audio video".split()
)
# Words in a class, id or role that indicate boilerplate, and words that override such a match.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar search "
    "header masthead topbar footer contentinfo side sidebar aside complementary widget related "
    "recommended share sharing social comment comments reply replies disqus cookie cookies consent "
    "gdpr notice alert popup modal dialog newsletter subscribe signup login copyright legal".split()
)
_LAYOUT_WORDS = frozenset("has with no without tag category hljs".split())

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?![\w-]).*?(?:</\1[^>]*>?|\Z)"
    rf"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?"
    r"|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD_WITH_DIGIT = re.compile(r"(?<![^\W_])[^\W_]*\d[^\W_]*")
_OVERLONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")

WILDCARD = "*"
_PATH_STEPS = 8

# Score decay per level of container nesting, and the multiplier for text inside an article
# element or next to the headline.
_DECAY, _ARTICLE_BONUS = 0.6, 2.0


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's text runs from ``start`` to ``end`` (exclusive).

    Its metrics exclude descendants flagged as boilerplate (``furniture``). ``weight`` is the
    length of its own non-link text and ``nested`` is the decayed weight of its nested containers.
    Identical texts have the same ``digest``.
    """

    tag: str
    parent: Element | None
    start: int
    end: int = 0
    classes: str = ""
    steps: tuple[str, ...] = ()
    furniture: bool = False
    buried: bool = False
    has_headline: bool = False
    owns_headline: bool = False
    characters: int = 0
    linked: int = 0
    links: int = 0
    digest: int = 0
    weight: float = 0.0
    nested: float = 0.0

    @property
    def is_box(self) -> bool:
        return self.tag in _CONTAINER_TAGS or (
            self.tag not in _INLINE_TAGS and bool(self.classes)
        )

    @property
    def path(self) -> str:
        """The CSS-style path of tags and classes through the nearest boxes to this element."""
        return ">".join(self.steps)

    @property
    def paths(self) -> set[str]:
        """The ``path`` and a variant with a wildcard for each word containing a digit."""
        return {self.path, _WORD_WITH_DIGIT.sub(WILDCARD, self.path)}

    @property
    def beside_headline(self) -> bool:
        return (
            bool(self.parent)
            and self.parent.owns_headline
            and self.parent.tag != "article"
        )

    @property
    def score(self) -> float:
        if self.tag == "article" or self.beside_headline:
            return _ARTICLE_BONUS * (self.weight + self.nested)
        return (_ARTICLE_BONUS if self.owns_headline else 1) * self.weight + self.nested


class Page:
    def __init__(self, html: str):
        self._runs: list[str] = []
        self._elements = [Element("page", None, 0, steps=("page",))]
        self._open = self._elements[:]
        self._open_tags = Counter()
        position = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            if match["tag"]:
                self._add_tag(
                    match["tag"].lower(), match["attributes"], match["closing"]
                )
        self._add_text(html[position:])
        for element in self._open:
            element.end = len(self._runs)
        self._measure()

    def containers(self) -> list[Element]:
        """Return the article candidates in document order, always including the page root."""
        return [
            element
            for element in self._elements
            if element.tag in _CONTAINER_TAGS and not element.buried
        ]

    def paths(self) -> set[str]:
        """Return the paths of all boxes that contain non-boilerplate text."""
        boxes = (
            element
            for element in self._elements
            if element.is_box and not element.buried
        )
        return {path for box in boxes if box.characters for path in box.paths}

    def article_parts(self, container: Element) -> list[Element]:
        """Return the container, its matching siblings, and any preceding headline and lead."""
        if not container.classes and not container.beside_headline:
            return [container]
        return [
            element
            for element in self._elements
            if element.parent is container.parent and not element.buried
            if (element.tag, element.classes) == (container.tag, container.classes)
            or (
                container.beside_headline
                and element.tag in ("h1", "p")
                and element.start < container.start
            )
        ]

    def boxes_in(self, roots: Iterable[Element]) -> list[Element]:
        """Return the boxes (containers or blocks with a class) contributing text to ``roots``."""
        visited, boxes = set(roots), []
        for element in self._elements:
            if element.parent in visited and not element.buried:
                visited.add(element)
                if element.is_box and element.characters:
                    boxes.append(element)
        return boxes

    def text(self, parts: Iterable[Element], without: Sequence[Element] = ()) -> str:
        """Return whitespace-normalised text of ``parts``, excluding boilerplate and ``without``."""
        runs = self._runs[:]
        excluded = set(without)
        masked_end = 0
        for element in self._elements:
            if (element.furniture or element in excluded) and element.end > masked_end:
                runs[element.start : element.end] = [" "] * (
                    element.end - element.start
                )
                masked_end = element.end
        return " ".join(
            " ".join("".join(runs[part.start : part.end]) for part in parts).split()
        )

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_NUMBER.sub(r"&#\1", text))
        if text:
            self._runs.append(text)
            self._open[-1].characters += len(stripped := text.strip())
            self._open[-1].digest += crc32(stripped.encode())

    def _add_tag(self, tag: str, attributes: str, closing: str) -> None:
        if tag not in _INLINE_TAGS:
            self._runs.append(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if closing:
            self._close(tag)
            return
        if tag not in _INLINE_TAGS and tag not in ("button", "select", "svg"):
            self._close("p")
        if tag in _NON_NESTING_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if tag != "svg" or not attributes.endswith("/"):
            self._elements.append(
                _parse_element(tag, attributes, self._open[-1], len(self._runs))
            )
            self._open.append(self._elements[-1])
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        while self._open_tags[tag] == open_count > 0:
            element = self._open.pop()
            element.end = len(self._runs)
            self._open_tags[element.tag] -= 1

    def _measure(self) -> None:
        """Aggregate text metrics bottom-up, skipping elements classified as boilerplate."""
        page_characters = sum(element.characters for element in self._elements)
        for element in self._elements:
            element.weight = element.characters
        for element in reversed(self._elements[1:]):
            parent = element.parent
            if element.tag == "a":
                element.links, element.linked, element.weight, element.nested = (
                    1,
                    element.characters,
                    0,
                    0,
                )
            if (
                element.tag in ("article", "div", "section", "form")
                and element.has_headline
            ):
                # An element with the headline and most of the text is content, even if flagged.
                element.furniture &= 2 * element.characters <= page_characters
            elif (
                element.tag in ("div", "section", "ul", "ol", "td")
                and element.links >= 3
            ):
                element.furniture |= element.linked > 0.7 * element.characters
            if element.furniture:
                continue
            parent.characters += element.characters
            parent.linked += element.linked
            parent.links += element.links
            parent.digest += element.digest
            if element.tag in _CONTAINER_TAGS and (
                element.tag != "section" or element.classes
            ):
                parent.nested += _DECAY * (element.weight + element.nested)
            else:
                parent.weight += element.weight
                parent.nested += element.nested
            parent.has_headline |= element.has_headline
            parent.owns_headline |= element.tag == "h1" and parent.parent is not None
        for element in self._elements[1:]:
            element.buried = element.furniture or element.parent.buried


def _parse_element(
    tag: str, raw_attributes: str, parent: Element, start: int
) -> Element:
    element = Element(
        tag, parent, start, steps=parent.steps, furniture=tag in _BOILERPLATE_TAGS
    )
    element.has_headline = tag in ("h1", "main")
    if raw_attributes:
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attributes)
        }
        # The id of a div or td describes its layout role; other ids are mostly anchors.
        layout_id = attributes.get("id", "") if tag in ("div", "td") else ""
        element.classes = attributes.get("class") or layout_id
        element.furniture |= tag not in ("main", "h1") and _has_boilerplate_attributes(
            attributes
        )
    if element.is_box:
        classes = sorted(set(element.classes.split()))
        element.steps = (*parent.steps[1 - _PATH_STEPS :], ".".join([tag, *classes]))
    return element


def _has_boilerplate_attributes(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return True
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    word_sets = ({word.lower() for word in _NAME_WORD.findall(name)} for name in names)
    return any(
        words & _BOILERPLATE_WORDS and not words & _LAYOUT_WORDS for words in word_sets
    )
