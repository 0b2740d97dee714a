"""Lightweight HTML parser for finding elements and extracting their visible text.

Spark's XML functions reject real-world HTML, so this step runs in Python. It dominates the cost of the
scrape stage, so pages are tokenized with a single regex and no DOM tree is built: attributes and entities
are decoded lazily, only for the requested elements. Unclosed tags are closed implicitly, as in a browser.
"""

from __future__ import annotations

import re
from html import unescape

from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML element categories.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_LINE_BREAK_TAGS = _HEADING_TAGS | {"br", "p", "div", "ul", "ol", "dl", "li"}
_CELL_TAGS = {"td", "th", "caption"}
_ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
_BLOCK_TAGS = (_LINE_BREAK_TAGS - {"br"}) | _CELL_TAGS | _ROW_GROUP_TAGS
_BLOCK_TAGS |= set(
    "article aside blockquote dd dt fieldset figure footer form header hr main nav pre section table tr".split()
)
_ITEM_CONTAINER_TAGS = _BLOCK_TAGS - {"div", "p"}
_TABLE_TAGS = {"table"}
# Maps each start tag to ordered pairs of (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, [({"p"}, _BLOCK_TAGS)]),
    **dict.fromkeys(
        ("dd", "dt"), [({"dd", "dt"}, _ITEM_CONTAINER_TAGS), ({"p"}, _BLOCK_TAGS)]
    ),
    **dict.fromkeys(_CELL_TAGS, [(_CELL_TAGS, _TABLE_TAGS)]),
    **dict.fromkeys(
        _ROW_GROUP_TAGS,
        [
            (_CELL_TAGS, _TABLE_TAGS),
            ({"tr"}, _TABLE_TAGS),
            (_ROW_GROUP_TAGS, _TABLE_TAGS),
        ],
    ),
    "tr": [(_CELL_TAGS, _TABLE_TAGS), ({"tr"}, _TABLE_TAGS)],
    "li": [({"li"}, _ITEM_CONTAINER_TAGS), ({"p"}, _BLOCK_TAGS)],
    "a": [({"a"}, _BLOCK_TAGS)],
}
# Void elements, plus document-level elements, whose end tags should not close anything.
_EMPTY_TAGS = set(
    "area base body br col embed head hr html img input link meta source title track wbr".split()
)

_ATTRIBUTE_VALUE_REGEX = r"""(?:"[^"]*"?|'[^']*'?|[^\s>]*)"""
_MARKUP_RE = re.compile(
    rf"""<(?: (script|style|textarea|title(?![^<>]*/>))[\s/>]               # neither markup nor page text,
              .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)                               # but an icon's <title/> is empty
            | (/?[a-z][^\s/>]*) ([^>=]*(?:=\s*{_ATTRIBUTE_VALUE_REGEX}[^>=]*)*) (>?)         # a tag, perhaps cut off
            | !-- (?:-?>|.*?(?:--!?>|\Z))                                    # a comment
            | (?:[!?]|/(?=.)) [^>]*>?                                        # a declaration, or debris
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    rf"([^\s/=]+)(?:\s*=\s*({_ATTRIBUTE_VALUE_REGEX}))?", re.ASCII
)

# Named entities in attributes require a semicolon, so that '&copy=1' in a URL is left intact.
_ENTITY_RE = re.compile(r"&\w+;|&#\w+;?")

# Python treats the four control characters U+001C to U+001F as whitespace; Unicode does not.
_WORD_RE = re.compile(r"[\S\x1c-\x1f]+")


class _TokenizedPage:
    """A page tokenized into parallel lists of tag names, raw attributes and the text following each tag.

    Index 0 is the document root. End tags have a leading slash, as in '/p'. Comments, scripts and
    template contents have an empty tag name.
    """

    def __init__(self, html: str):
        parts = _MARKUP_RE.split(html)
        self.tags = [
            "",
            *[
                name.lower() if is_complete else ""
                for name, is_complete in zip(parts[2::5], parts[4::5])
            ],
        ]
        self.attributes = ["", *parts[3::5]]
        self.texts = parts[::5]
        self.parents: dict[int, int] = {}
        self.ends: dict[int, int] = {}
        self.line_breaks: set[int] = set()
        if "template" in self.tags:
            self._blank_templates()
        self._nest()

    def _blank_templates(self) -> None:
        depth = 0
        for index, tag in enumerate(self.tags):
            depth += tag == "template"
            if depth:
                depth -= tag == "/template"
                self.tags[index] = ""
            if depth:
                self.texts[index] = ""

    def _nest(self) -> None:
        tags, stack = self.tags, [0]
        # Track the innermost open element per tag name, and each element's nearest ancestor with the same
        # name, so that lookups never have to scan the stack.
        innermost_by_name: dict[str, int] = {}
        same_name_ancestors: dict[int, int] = {}
        open_names = innermost_by_name.keys()

        def find_innermost(names: set[str]) -> int:
            return max([innermost_by_name.get(name, 0) for name in names])

        def close_in_scope(names: set[str], boundaries: set[str]) -> bool:
            """Close the innermost open element in `names`, unless a scope boundary is open inside it."""
            target = stack[-1] if tags[stack[-1]] in names else find_innermost(names)
            if (
                not target
                or target != stack[-1]
                and find_innermost(boundaries) > target
            ):
                return False
            while stack[-1] >= target:
                close_innermost()
            return True

        def close_innermost() -> None:
            name = tags[stack.pop()]
            if name in _LINE_BREAK_TAGS:
                self.line_breaks.add(index)
            closed_index = innermost_by_name.pop(name)
            self.ends[closed_index] = index
            if closed_index in same_name_ancestors:
                innermost_by_name[name] = same_name_ancestors[closed_index]

        for index, tag in enumerate(tags):
            if tag[:1] == "/":
                name = tag[1:]
                if name == tags[stack[-1]]:
                    close_innermost()
                    continue
                boundaries = (
                    {"ul", "ol", "table"}
                    if name == "li"
                    else _TABLE_TAGS if name in _BLOCK_TAGS else _BLOCK_TAGS
                )
                if not close_in_scope(
                    _HEADING_TAGS if name in _HEADING_TAGS else {name}, boundaries
                ) and name in ("p", "br"):
                    self.line_breaks.add(index)
            elif tag:
                if tag in _IMPLIED_END_TAGS:
                    for names, boundaries in _IMPLIED_END_TAGS[tag]:
                        if not open_names.isdisjoint(names):
                            close_in_scope(names, boundaries)
                    if tag in _HEADING_TAGS and tags[stack[-1]] in _HEADING_TAGS:
                        close_innermost()
                if tag in _LINE_BREAK_TAGS:
                    self.line_breaks.add(index)
                self.parents[index] = stack[-1]
                if tag in _EMPTY_TAGS:
                    self.ends[index] = index
                else:
                    stack.append(index)
                    if tag in innermost_by_name:
                        same_name_ancestors[index] = innermost_by_name[tag]
                    innermost_by_name[tag] = index


class Element:
    """An HTML element, represented as the token range from its start tag to the tag that closes it."""

    __slots__ = ("page", "number", "end")

    def __init__(self, page: _TokenizedPage, index: int):
        self.page = page
        self.number = index
        self.end = page.ends.get(index, len(page.tags))

    def find(self, tag: str, *classes: str) -> list[Element]:
        """Return descendants with the given tag and all the given classes, in document order."""
        page = self.page
        tags = self.page.tags
        first_class = classes[0] if classes else ""
        matches = [
            Element(page, index)
            for index in range(self.number + 1, self.end)
            if tags[index] == tag and first_class in page.attributes[index]
        ]
        for class_name in classes:
            matches = [
                element
                for element in matches
                if class_name in (element.attribute("class") or "").split()
            ]
        return matches

    def find_id(self, element_id: str) -> list[Element]:
        """Return descendants with the given id, in document order."""
        page = self.page
        candidates = [
            index for index in page.parents if element_id in page.attributes[index]
        ]
        descendants = [
            Element(page, index)
            for index in candidates
            if self.number < index < self.end
        ]
        return [
            element for element in descendants if element.attribute("id") == element_id
        ]

    def children(self, tag: str) -> list[Element]:
        return [
            element
            for element in self.find(tag)
            if self.page.parents[element.number] == self.number
        ]

    def attribute(self, name: str) -> str | None:
        for raw_name, value in _ATTRIBUTE_RE.findall(self.page.attributes[self.number]):
            if raw_name.lower() == name:
                unquoted = value[1:-1] if value.startswith(("'", '"')) else value
                return (
                    _ENTITY_RE.sub(lambda entity: unescape(entity[0]), unquoted)
                    if "&" in unquoted
                    else unquoted
                )
        return None

    def text(self) -> str:
        """Return the visible text as one trimmed, non-empty line per block, with whitespace collapsed."""
        lines: list[list[str]] = [[]]
        for index, fragment in enumerate(
            self.page.texts[self.number : self.end], self.number
        ):
            if index in self.page.line_breaks and lines[-1]:
                lines.append([])
            if fragment:
                lines[-1].append(unescape(fragment))
        line_words = [
            line.split() if line.isprintable() else _WORD_RE.findall(line)
            for line in map("".join, lines)
        ]
        return "\n".join([" ".join(words) for words in line_words if words])


def parse_html(html: str | None) -> Element:
    """Parse a page and return its root element. Markup inside scripts and comments is ignored."""
    return Element(_TokenizedPage(html or ""), 0)
