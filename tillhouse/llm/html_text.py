"""Extract the visible text of HTML pages as formatted plain text.

All visible content is kept, with no boilerplate removal. Block elements start new lines, paragraphs
are separated by blank lines, list items get markers and indentation, and table columns are aligned.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import whole_text
from tillhouse.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
    decode_character_references,
    tag_set,
)
from tillhouse.llm.tasks import Columns, derive_columns
from tillhouse.schemas import STRING, columns

# Elements whose content browsers do not render.
HIDDEN_TAGS = tag_set(
    "audio canvas datalist defs desc head iframe metadata noembed noframes noscript rp script style template title "
    "video"
)
PARAGRAPH_TAGS = HEADING_TAGS | tag_set("blockquote dl figure hr p pre table")
PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")

# These limits prevent excessive padding in the output. They never truncate text.
MAX_INDENT = 64
MAX_COLUMN_WIDTH = 60
MAX_COLUMNS = 100
CELL_GAP = "  "

_LINE_BREAK_TAGS = BLOCK_TAGS | tag_set("caption legend optgroup option")
_SPACES = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)\s*(!\s*important)?"
)
_SELECTOR = re.compile(r"[a-z0-9]*(?:[.#][\w-]+)*")
# Input types that do not display their value as text.
_NON_TEXT_INPUT_TYPES = tag_set("checkbox color file hidden image password radio range")
_ROMAN = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)


class _Styles:
    """Resolves inline styles and unconditional CSS rules for selectors such as ``p``, ``.ad.top`` and ``div#menu``."""

    def __init__(self, stylesheet: str):
        # Declarations indexed by the selector's last component, then by its full set of components.
        self._rules: dict[str, dict[frozenset[str], list[tuple]]] = defaultdict(
            lambda: defaultdict(list)
        )
        tokens = re.split("([{}])", re.sub(r"(?s)/\*.*?(?:\*/|\Z)", "", stylesheet))
        depth = 0
        for i in range(1, len(tokens), 2):
            if tokens[i] == "{" and depth == 0:
                for selector in map(
                    str.strip, tokens[i - 1].rpartition(";")[2].split(",")
                ):
                    if selector and _SELECTOR.fullmatch(selector):
                        parts = re.findall(r"[.#]?[\w-]+", selector)
                        specificity = (
                            0,
                            selector.count("#"),
                            selector.count("."),
                            selector[0].isalpha(),
                        )
                        if declarations := self._declared(
                            tokens[i + 1], specificity, i
                        ):
                            self._rules[parts[-1]][frozenset(parts)] += declarations
            depth = max(0, depth + (1 if tokens[i] == "{" else -1))

    @staticmethod
    def _declared(block: str, specificity: tuple[int, ...], order: int) -> list[tuple]:
        matches = enumerate(_DECLARATION.findall(block.lower()))
        return [
            (bool(important), specificity, order, i, name, value)
            for i, (name, value, important) in matches
        ]

    def of(self, element: Element) -> dict[str, str]:
        tag, attributes = element.tag, element.attributes
        if tag in HIDDEN_TAGS:
            return {"display": "none"}
        if not attributes and tag != "dialog" and not self._rules.get(tag):
            return {}
        selectors = {
            tag,
            f"#{attributes.get('id', '')}",
            *[f".{name}" for name in attributes.get("class", "").split()],
        }
        declarations = self._declared(attributes.get("style", ""), (1,), 0)
        for key in selectors & self._rules.keys():
            declarations += [
                decl
                for parts, rule in self._rules[key].items()
                if parts <= selectors
                for decl in rule
            ]
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        return ({"display": "none"} if is_hidden else {}) | {
            name: value for *_, name, value in sorted(declarations)
        }


class _LineBuffer:
    """Output buffer that defers line breaks, spaces and list markers until more text is written."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._breaks, self._space = 0, False
        self.indent, self.marker = 0, ""

    def end_block(self, num_breaks: int) -> None:
        self._breaks = max(self._breaks, num_breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def write(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        self._space |= text.startswith(" ")
        self._emit(text.strip(" "))
        self._space |= text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            self._breaks += i > 0
            self._emit(line)

    def write_lines(self, text: str) -> None:
        for i, line in enumerate(text.split("\n")):
            self._breaks += i > 0
            self.write(line)

    def _emit(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._parts:
            self._parts.append("\n" * self._breaks * bool(self._parts))
            self._parts.append(self.marker.rjust(min(self.indent, MAX_INDENT)))
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text)
        self._breaks, self._space, self.marker = 0, False, ""

    def __str__(self) -> str:
        return "".join(self._parts)


# Write method for each CSS ``white-space`` value.
_WRITERS = {
    **dict.fromkeys(["normal", "nowrap"], _LineBuffer.write),
    **dict.fromkeys(["pre", "pre-wrap", "break-spaces"], _LineBuffer.write_verbatim),
    "pre-line": _LineBuffer.write_lines,
}


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number for an ordered list's ``type``, falling back to decimal if that type cannot represent it."""
    letters = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            letters = chr(ord("a") + letter_index) + letters
    elif list_type in ("i", "I") and 0 < number < 4000:
        for symbol, value in _ROMAN.items():
            count, number = divmod(number, value)
            letters += symbol * count
    return (letters.upper() if list_type.isupper() else letters) or str(number)


@dataclass
class _Markers:
    """Generates a list's item markers: numbers in the ``kind`` style, or dashes if ``kind`` is None."""

    kind: str | None = None
    number: int = 1
    step: int = 1

    @classmethod
    def of(cls, element: Element) -> "_Markers":
        if element.tag != "ol":
            return cls()
        num_items = sum(
            isinstance(node, Element) and node.tag == "li" for node in element.children
        )
        default_start, step = (
            (num_items, -1) if "reversed" in element.attributes else (1, 1)
        )
        return cls(
            element.attributes.get("type", "1"),
            _parse_int_attribute(element, "start", default_start),
            step,
        )

    def take(self, item: Element) -> str:
        if self.kind is None:
            return "- "
        number = _parse_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{_format_list_number(number, self.kind)}. "


class _RenderContext(NamedTuple):
    """Rendering state inherited by an element's children."""

    lines: _LineBuffer
    visible: bool = True
    white_space: str = "normal"
    markers: _Markers | None = None


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the width of a line in monospace columns."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


def _format_table(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, aligning each column after the widest preceding cell."""
    widths_by_end = defaultdict(list)
    for cell in (cell for row in rows for cell in row):
        widths_by_end[cell.column + cell.span].append(
            (cell.column, min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH))
        )
    offsets = [0]
    for column in range(1, max(widths_by_end, default=0)):
        offsets.append(
            max(
                [
                    offsets[-1],
                    *(
                        offsets[start] + width + len(CELL_GAP)
                        for start, width in widths_by_end[column]
                    ),
                ]
            )
        )
    for row in rows:
        for texts in zip_longest(*[cell.lines for cell in row]):
            parts, line_width = [], 0
            for cell, text in zip(row, texts):
                if text:
                    padding = max(
                        offsets[cell.column] - line_width, len(CELL_GAP) * bool(parts)
                    )
                    parts.append(" " * padding + text)
                    line_width += padding + _display_width(text)
            yield "".join(parts)


class _Renderer:
    """Renders an element tree as text, using a stack of generators to avoid the recursion limit on deep pages."""

    def __init__(self, styles: _Styles):
        self._styles = styles

    def render(self, root: Element) -> str:
        buffer = _LineBuffer()
        stack = [self._content(root.children, _RenderContext(buffer))]
        while stack:
            if child_generator := next(stack[-1], None):
                stack.append(child_generator)
            else:
                stack.pop()
        return str(buffer)

    def _enter(
        self, element: Element, context: _RenderContext
    ) -> tuple[str | None, _RenderContext]:
        """Return the element's declared ``display`` value and the render context for its children."""
        style = self._styles.of(element)
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            context = context._replace(visible=style["visibility"] == "visible")
        if (
            white_space := style.get(
                "white-space", "pre" if element.tag in PREFORMATTED_TAGS else None
            )
        ) in _WRITERS:
            context = context._replace(white_space=white_space)
        return style.get("display"), context

    def _shown(
        self, parent: Element, tags: frozenset[str], context: _RenderContext
    ) -> Iterator[tuple[Element, _RenderContext]]:
        for child in parent.children:
            display, child_context = self._enter(child, context)
            if child.tag in tags and display != "none":
                yield child, child_context

    def _content(
        self, nodes: list[Element | str], context: _RenderContext
    ) -> Iterator[Iterator]:
        write = _WRITERS[context.white_space]
        for node in nodes:
            if isinstance(node, Element):
                if node.strays:
                    yield self._content(node.strays, context)
                display, child_context = self._enter(node, context)
                if display != "none":
                    yield self._element(node, display, child_context)
            elif context.visible:
                write(context.lines, node)

    def _element(
        self, element: Element, display: str | None, context: _RenderContext
    ) -> Iterator[Iterator]:
        tag, nodes, buffer = element.tag, element.children, context.lines
        num_breaks = (
            2
            if tag in PARAGRAPH_TAGS or (tag in LIST_TAGS and not context.markers)
            else int(tag in _LINE_BREAK_TAGS)
        )
        if display in ("block", "flex", "grid", "list-item", "table"):
            num_breaks = max(num_breaks, 1)
        elif display and display.startswith("inline"):
            num_breaks = 0

        if tag in LIST_TAGS:
            context = context._replace(markers=_Markers.of(element))
        elif (
            tag == "input"
            and element.attributes.get("type", "").lower() not in _NON_TEXT_INPUT_TYPES
        ):
            input_text = element.attributes.get("value") or element.attributes.get(
                "placeholder", ""
            )
            nodes = [f" {decode_character_references(input_text)} "]
        elif tag == "details" and "open" not in element.attributes:
            nodes = [
                node
                for node in nodes
                if isinstance(node, Element) and node.tag == "summary"
            ][:1]
        elif tag in PREFORMATTED_TAGS and nodes and isinstance(nodes[0], str):
            nodes = [nodes[0].removeprefix("\n"), *nodes[1:]]

        buffer.end_block(num_breaks)
        if tag == "br":
            buffer.break_line()
        elif tag == "table":
            yield from self._table(element, context)
        elif tag in ("li", "dd") and num_breaks:
            marker = (
                "  " if tag == "dd" else (context.markers or _Markers()).take(element)
            )
            buffer.indent, buffer.marker = (
                buffer.indent + len(marker),
                buffer.marker[-MAX_INDENT:] + marker,
            )
            yield from self._content(nodes, context)
            buffer.indent, buffer.marker = buffer.indent - len(
                marker
            ), buffer.marker.removesuffix(marker)
        else:
            yield from self._content(nodes, context)
        buffer.end_block(num_breaks)

    def _table(self, table: Element, context: _RenderContext) -> Iterator[Iterator]:
        yield self._content(
            [child for child in table.children if child.tag == "caption"], context
        )
        rows: list[list[_Cell]] = []
        groups = self._shown(table, ROW_GROUP_TAGS, context)
        for group, group_context in sorted(
            groups, key=lambda pair: ["thead", "tbody", "tfoot"].index(pair[0].tag)
        ):
            # Maps the start column of a row-spanning cell to (exclusive end row, colspan).
            rowspans: dict[int, tuple[int, int]] = {}
            for row_index, (row, row_context) in enumerate(
                self._shown(group, tag_set("tr"), group_context)
            ):
                rows.append([])
                column = 0
                for cell, cell_context in self._shown(row, CELL_TAGS, row_context):
                    while (
                        column < MAX_COLUMNS
                        and column in rowspans
                        and rowspans[column][0] > row_index
                    ):
                        column += rowspans[column][1]
                    colspan = max(
                        min(
                            _parse_int_attribute(cell, "colspan", 1),
                            MAX_COLUMNS - column,
                        ),
                        1,
                    )
                    rowspans[column] = (
                        row_index + _parse_int_attribute(cell, "rowspan", 1),
                        colspan,
                    )
                    buffer = _LineBuffer()
                    yield self._content(
                        cell.children, cell_context._replace(lines=buffer, markers=None)
                    )
                    if text := str(buffer):
                        rows[-1].append(_Cell(column, colspan, text.split("\n")))
                    column += colspan
        context.lines.write_verbatim("\n".join(_format_table(rows)))


def _extract_title_and_stylesheet(root: Element) -> tuple[str | None, str]:
    texts_by_tag = {"title": [], "style": []}
    stack = [root]
    while stack:
        element = stack.pop()
        if element.tag in texts_by_tag and element.attributes.get("media") != "print":
            texts_by_tag[element.tag].append(
                "".join(node for node in element.children if isinstance(node, str))
            )
        elif element.tag not in ("noscript", "svg", "template"):
            stack += [
                node
                for node in reversed(element.strays + element.children)
                if isinstance(node, Element)
            ]
    return (
        " ".join(texts_by_tag["title"][0].split()) if texts_by_tag["title"] else None
    ), "\n".join(texts_by_tag["style"])


def render(html: str) -> tuple[str | None, str]:
    """Return a page's title (None if missing) and its visible text."""
    root = parse(html)
    title, stylesheet = _extract_title_and_stylesheet(root)
    return title, _Renderer(_Styles(stylesheet)).render(root)


def _render_block(pages: pa.StringArray) -> Columns:
    return dict(zip(["title", "text"], zip(*map(render, pages.tolist()))))


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``title`` and visible ``text`` for each row of ``pages`` (``page_id``, ``html``).

    Rows are rendered independently, without a shuffle, even if their IDs are null or duplicated. Null or
    empty HTML yields a null title and empty text. Pages are rendered in full regardless of length or nesting
    depth. Other columns are ignored, and empty input returns an empty DataFrame. Scripts are not executed
    and linked stylesheets are not fetched.
    """
    html_df = pages.select("page_id", whole_text(F.col("html")).alias("html"))
    return derive_columns(
        html_df, "html", _render_block, columns(title=STRING, text=STRING)
    )
