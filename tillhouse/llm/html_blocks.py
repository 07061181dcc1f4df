"""Split a page's visible text into blocks and classify each block by its enclosing markup."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML elements and ARIA roles, grouped by how they affect main text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BLOCK_TAGS = _BOILERPLATE_TAGS | frozenset(
    """address article blockquote body caption center dd details div dl dt fieldset figcaption figure
    h1 h2 h3 h4 h5 h6 hr li main ol p pre section summary table td th tr ul""".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option p td th tr".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Keywords in class names and ids that indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<!\S)(?!(?:has|no|with|tag|category)-)(?:\S*[-_])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notice|pagination|popup|promo|related|share|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])"
)
_HEADER_NAME_PATTERN = re.compile(r"(?<!\S)(?:(?:site|page|top|main)[-_])?header(?!\S)")
_LINK_DENSITY_THRESHOLD = 0.7

# Matches markup and the text after it. Unterminated markup consumes the rest of the page, so nothing is rescanned.
_HTML_TOKEN_PATTERN = re.compile(
    r"""(?: <!--.*?(?:-->|\Z)
          | <(script|style|textarea|title)(?![^\s/>]).*?(?:</\1[^>]*+>?|\Z)
          | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
          | <[!?/][^>]*+>?
          | \A )
        ((?:[^<]++|<(?![a-z!?/]))*+)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)


class Zone(IntEnum):
    """A block's location: outside the main content, on a page with no main-content markup, or inside such markup."""

    AROUND, UNMARKED, MARKED = range(3)


def extract_blocks(html: str) -> list[tuple[Zone, str]]:
    """Return blocks in document order, with entities decoded and whitespace collapsed. Tolerates malformed HTML."""
    parser = _BlockParser()
    for _, closing, tag, attributes, text in _HTML_TOKEN_PATTERN.findall(html):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(unescape(text))
    parser.end_block()
    max_depth = max(
        (context.depth for context, _, _ in parser.blocks if not context.furniture),
        default=0,
    )

    def classify_block(context: _ElementContext, link_density: float) -> Zone:
        if context.furniture or context.depth < max_depth:
            return Zone.AROUND
        return (
            Zone.MARKED
            if max_depth
            else (
                Zone.AROUND if link_density > _LINK_DENSITY_THRESHOLD else Zone.UNMARKED
            )
        )

    return [
        (classify_block(context, link_density), text)
        for context, link_density, text in parser.blocks
    ]


class _ElementContext(NamedTuple):
    """State inherited from the enclosing elements.

    `depth` is 1 inside <main> and 2 inside <article>. `furniture` is the boilerplate type, or empty for content.
    """

    depth: int = 0
    furniture: str = ""
    unseen: bool = False
    linked: bool = False


@lru_cache(maxsize=1024)
def _child_context(
    outer: _ElementContext, tag: str, attribute_text: str
) -> _ElementContext:
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    role = attributes.get("role")
    boilerplate_type = outer.furniture
    is_article = "article" in (tag, role) or attributes.get("itemprop") == "articlebody"
    depth = max(outer.depth, 2 if is_article else int("main" in (tag, role)))
    # Ignore classes and ids on top-level containers, since they describe the whole page's layout.
    class_and_id = (
        ""
        if tag in ("html", "body", "main")
        else f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    if "main" in (tag, role) or is_article and boilerplate_type == "form":
        boilerplate_type = ""  # Some sites wrap the whole page in a form, or in a container named after its sidebar.
    elif tag == "form":
        boilerplate_type = boilerplate_type or "form"
    elif tag == "header" or _HEADER_NAME_PATTERN.search(class_and_id):
        boilerplate_type = boilerplate_type or ("title" if outer.depth else "header")
    elif (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or _BOILERPLATE_NAME_PATTERN.search(class_and_id)
    ):
        boilerplate_type = "other"
    elif tag == "h1" and boilerplate_type == "title":
        boilerplate_type = ""
    hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    return _ElementContext(
        depth,
        boilerplate_type,
        outer.unseen or hidden or tag in _HIDDEN_TAGS,
        outer.linked or tag == "a",
    )


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[tuple[_ElementContext, float, str]] = []
        self._open = [("", _ElementContext())]
        self._open_counts = Counter()
        self._parts = []
        self._linked_chars = 0
        self._place = _ElementContext()

    def open(self, tag: str, attributes: str) -> None:
        current_tag = self._open[-1][0]
        if (
            current_tag == tag in _IMPLICITLY_CLOSED_TAGS
            or current_tag == "p"
            and tag in _BLOCK_TAGS
        ):
            self.close(current_tag)
        if tag in _BLOCK_TAGS and not self._open[-1][1].unseen:
            self.close("p")
        if tag == "br":
            self.add_text(" ")
        elif tag not in _VOID_TAGS and not (
            tag in _HIDDEN_TAGS and attributes.endswith("/")
        ):
            self._open.append((tag, _child_context(self._open[-1][1], tag, attributes)))
            self._open_counts[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1][1].unseen:
            self.end_block()
        while self._open_counts[tag]:
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    def add_text(self, data: str) -> None:
        context = self._open[-1][1]
        if (
            context.unseen
            or self._parts
            and context.furniture
            and not self._place.furniture
        ):
            return
        if self._parts and self._place.furniture and not context.furniture:
            self.end_block()
        if self._parts or data.strip():
            self._parts.append(data)
            self._linked_chars += len(data) * context.linked
            self._place = context

    def end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            self.blocks.append((self._place, self._linked_chars / len(text), text))
            self._parts, self._linked_chars = [], 0
