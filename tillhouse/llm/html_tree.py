"""Parse HTML into an element tree, inferring omitted optional tags as browsers do."""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard's parsing rules.
VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
BLOCK_TAGS = HEADING_TAGS | LIST_TAGS
BLOCK_TAGS |= tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li listing main nav p pre search section summary table xmp"
)
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")

_HEAD_TAGS = tag_set("base link meta noscript script style template title")
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | tag_set("table tr")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption tr")
_TABLE_SCOPE = tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELL_TAGS | tag_set("button caption object")
_FOREIGN_TAGS = tag_set("math svg")
_BOUNDARY_TAGS = BLOCK_TAGS | _TABLE_PART_TAGS
_FORMATTING_TAGS = tag_set(
    "a b big code em font i nobr s small span strike strong tt u"
)

# Maps a start tag to (tags it implicitly closes, scope tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), _SCOPE | LIST_TAGS),
    "option": (tag_set("option"), _SCOPE | tag_set("select")),
    "optgroup": (tag_set("optgroup"), _SCOPE | tag_set("select")),
    **dict.fromkeys(["dd", "dt"], (tag_set("dd dt"), _SCOPE | tag_set("dl"))),
    **dict.fromkeys(["rp", "rt"], (tag_set("rp rt"), _SCOPE | tag_set("ruby"))),
}

# Matches a comment, tag or declaration. A match cannot fail once started, so any input is tokenised in one pass.
_VALUE = r""""[^"]*"?|'[^']*'?|[^\s>]*"""
_MARKUP = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*(?:{_VALUE}))*)>?|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(rf"([^\s/=]+)\s*(?:=\s*({_VALUE}))?")
# Elements whose content is parsed as text up to the end tag. Only RCDATA elements decode character references.
_RCDATA_TAGS = tag_set("textarea title")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in _RCDATA_TAGS
    | tag_set("iframe noembed noframes noscript script style xmp")
}


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    # Foster-parented nodes: content inside a table but outside any cell, rendered before the table.
    strays: list["Element | str"] = field(default_factory=list)


class _TreeBuilder:
    """Builds the element tree, indexing the depth of each open tag to avoid scanning the stack on deep pages."""

    def __init__(self) -> None:
        self.root = Element("body")
        self._stack = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._barriers = [0]
        self._overdue: set[Element] = set()

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close_to(self, depth: int) -> None:
        while len(self._stack) > depth or self._stack[-1] in self._overdue:
            tag = self._stack.pop().tag
            self._depths[tag].pop()
            if tag in _BOUNDARY_TAGS:
                self._barriers.pop()

    def _close(self, tags: Collection[str], scope: Collection[str]) -> bool:
        depth = self._innermost(tags)
        in_scope = depth > 0 and (
            depth >= self._barriers[-1] or depth >= self._innermost(scope)
        )
        if in_scope:
            self._close_to(depth)
        return in_scope

    def _add(self, node: Element | str, is_table_part: bool = False) -> None:
        parent = self._stack[-1]
        needs_foster_parent = parent.tag in _TABLE_STRUCTURE_TAGS and not is_table_part
        (
            self._stack[self._depths["table"][-1]].strays
            if needs_foster_parent
            else parent.children
        ).append(node)

    def _open(self, element: Element) -> None:
        self._add(element, element.tag in _TABLE_PART_TAGS)
        if element.tag not in VOID_TAGS:
            self._depths[element.tag].append(len(self._stack))
            if element.tag in _BOUNDARY_TAGS:
                self._barriers.append(len(self._stack))
            self._stack.append(element)

    def _open_table_part(self, element: Element) -> None:
        if self._innermost(["table"]) <= self._innermost(["template"]):
            return
        parent_tags = (
            _TABLE_STRUCTURE_TAGS
            if element.tag in CELL_TAGS
            else _TABLE_STRUCTURE_TAGS - {"tr"} if element.tag == "tr" else ["table"]
        )
        self._close_to(self._innermost(parent_tags) + 1)
        if element.tag in CELL_TAGS | {"tr"} and self._stack[-1].tag == "table":
            self._open(Element("tbody"))
        if element.tag in CELL_TAGS and self._stack[-1].tag != "tr":
            self._open(Element("tr"))
        self._open(element)

    def start(self, element: Element) -> None:
        tag = element.tag
        if self._stack[-1].tag == "head" and tag not in _HEAD_TAGS:
            self._close_to(len(self._stack) - 1)
        if tag in _TABLE_PART_TAGS:
            self._open_table_part(element)
        elif tag not in ("html", "body", "colgroup"):
            if tag in _IMPLIED_END_TAGS:
                self._close(*_IMPLIED_END_TAGS[tag])
            if tag in BLOCK_TAGS:
                self._close(["p"], _SCOPE)
            if tag in HEADING_TAGS and self._stack[-1].tag in HEADING_TAGS:
                self._close(HEADING_TAGS, _SCOPE)
            if tag == "table" and self._stack[-1].tag in _TABLE_STRUCTURE_TAGS:
                self._close(["table"], _TABLE_SCOPE)
            self._open(element)

    def may_close_itself(self, tag: str) -> bool:
        """Return whether ``<tag/>`` is treated as self-closing. Plain HTML ignores the trailing slash."""
        return tag not in VOID_TAGS and (
            tag in _RAW_TEXT_END_PATTERNS or self._innermost(_FOREIGN_TAGS) > 0
        )

    def end(self, tag: str) -> None:
        depths = self._depths[tag]
        if tag in _FORMATTING_TAGS and depths and depths[-1] < self._barriers[-1]:
            # Misnested tags, e.g. <b><p>one</b>two</p>: defer closing the formatting element until the block ends.
            self._overdue.add(self._stack[depths[-1]])
        elif tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE:
            self._close([tag], () if tag == "template" else _TABLE_SCOPE)
        elif not self._close(
            HEADING_TAGS if tag in HEADING_TAGS else [tag], _SCOPE
        ) and tag in ("br", "p"):
            self._add(Element(tag))

    def text(self, data: str) -> None:
        if self._stack[-1].tag == "head" and data.strip():
            self._close_to(len(self._stack) - 1)
        self._add(data)


def decode_character_references(text: str) -> str:
    # Truncate decimal references to eight digits (already outside Unicode), as ``int`` rejects thousands of digits.
    return unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in reversed(_ATTRIBUTE.findall(source))
    }


def parse(html: str) -> Element:
    """Parse HTML into an element tree, tolerating malformed markup."""
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            builder.text(decode_character_references(html[pos : match.start()]))
        (is_end_tag, name, attributes), pos = match.groups(""), match.end()
        tag = name.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(
                Element(tag, _parse_attributes(attributes) if attributes else {})
            )
            if attributes.endswith("/") and builder.may_close_itself(tag):
                builder.end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                content = html[
                    pos : _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
                ]
                builder.text(
                    decode_character_references(content)
                    if tag in _RCDATA_TAGS
                    else content
                )
                pos += len(content)
    builder.text(decode_character_references(html[pos:]))
    return builder.root
