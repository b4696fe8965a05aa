"""Extract the visible text from HTML pages, laid out as in a text browser."""

import re
from collections.abc import Iterator
from itertools import count, zip_longest
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tickertone.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    ROW_GROUPS,
    Element,
    parse_html,
)

_COLUMN_SEPARATOR = " | "

# Wider cells overflow their column and larger spans are clamped, which bounds a row's padding.
_MAX_COLUMN_WIDTH, _MAX_SPAN = 60, 50

_LINE_BREAKING_TAGS = BLOCKS | {"caption", "option", "textarea", "tr"}
_CONTAINER_TAGS = CELLS | {"li"}
_BLOCK_DISPLAYS = {"block", "flex", "grid", "list-item", "table", "table-row"}

# Whitespace other than a single space, which is by far the most common case and needs no change.
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with its visible ``text``, overwriting any ``text`` column.

    Blocks start on a new line and paragraphs are separated by a blank line. List items get a bullet
    or a number and a hanging indent, and table cells are aligned in columns. Preformatted text
    keeps its whitespace. Scripts, styles and comments are removed, as is content that is definitely
    hidden by attributes, inline styles or embedded style sheets. All visible content is kept,
    including menus and footers.

    Null and empty pages produce an empty string, and malformed or very long markup is accepted.
    Rows are rendered independently, so duplicates are preserved and there is no shuffle.
    """

    @arrow_udf("string")
    def render_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            (render_text(page.as_py() or "") for page in html),
            pa.string(),
            size=len(html),
        )

    return pages_df.withColumn("text", render_text_udf("html")).drop("html")


def render_text(html: str) -> str:
    """Return the visible text of one HTML page."""
    return "\n".join(_render_lines(parse_html(html))).strip("\n")


def _render_lines(element: Element, in_list: bool = False) -> list[str]:
    flow = _TextFlow(in_list)
    flow.add_children(element)
    flow.end_line()
    return flow.lines


class _TextFlow:
    """Accumulates the rendered lines of one layout box, such as a page, list item or table cell."""

    def __init__(self, in_list: bool):
        self.lines = []
        self._in_list = in_list
        self._pieces = []
        self._wants_blank = False
        self._numbers = None

    def add_children(self, element: Element) -> None:
        for child in element.children:
            if isinstance(child, str):
                self._add_text(child, element.white_space)
            else:
                self._add_element(child)

    def end_line(self, even_if_empty: bool = False) -> None:
        line = (
            _COLLAPSIBLE_WHITESPACE.sub(" ", "".join(self._pieces))
            .strip(" ")
            .replace("\xa0", " ")
            .rstrip()
        )
        self._pieces = []
        if line or even_if_empty:
            self._add_lines([line])

    def _add_lines(self, lines: list[str], first_prefix: str = "") -> None:
        if lines:
            if self._wants_blank and self.lines and self.lines[-1] and lines[0]:
                self.lines.append("")
            self._wants_blank = False
            indent = " " * len(first_prefix)
            self.lines.append((first_prefix + lines[0]).rstrip())
            self.lines.extend(line and indent + line for line in lines[1:])

    def _add_text(self, text: str, white_space: str | None) -> None:
        if white_space not in ("pre", "pre-wrap", "pre-line", "break-spaces"):
            self._pieces.append(text)
            return
        if white_space != "pre-line":
            text = text.expandtabs().replace(" ", "\xa0")
        for line_idx, line in enumerate(text.split("\n")):
            if line_idx:
                self.end_line(even_if_empty=True)
            self._pieces.append(line)

    def _add_element(self, element: Element) -> None:
        tag = element.tag
        display = element.style.get("display")
        if tag == "br":
            self.end_line(even_if_empty=True)
        elif tag == "table" or (
            display in _BLOCK_DISPLAYS if display else tag in _LINE_BREAKING_TAGS
        ):
            needs_blank_line = tag in PARAGRAPHS and not (
                self._in_list and tag in LISTS
            )
            self._end_block(needs_blank_line)
            self._add_block(element)
            self._end_block(needs_blank_line)
        else:
            # Pad adjacent boxes, such as menu bar items, so that their words don't run together.
            is_box = tag in _CONTAINER_TAGS or display == "table-cell"
            separator = " " * (
                is_box or (tag in _LINE_BREAKING_TAGS and display != "inline")
            )
            self._pieces.append(separator)
            self.add_children(element)
            self._pieces.append(separator)

    def _end_block(self, needs_blank_line: bool) -> None:
        self.end_line()
        self._wants_blank |= needs_blank_line

    def _add_block(self, element: Element) -> None:
        if element.tag == "table":
            rows = list(self._rows(element))
            self.end_line()
            self._add_lines(_format_table(rows))
        elif element.tag in LISTS:
            outer_counter = self._numbers
            self._numbers = (
                count(_get_int_attribute(element, "start", 1))
                if element.tag == "ol"
                else None
            )
            self.add_children(element)
            self._numbers = outer_counter
        elif element.tag == "li":
            if self._numbers:
                self._numbers = count(
                    _get_int_attribute(element, "value", next(self._numbers))
                )
            marker = f"{next(self._numbers)}. " if self._numbers else "* "
            self._add_lines(_render_lines(element, in_list=True), marker)
        elif element.tag in ("blockquote", "dd"):
            self._add_lines(_render_lines(element), "  ")
        else:
            self.add_children(element)

    def _rows(self, element: Element) -> Iterator[list[Element]]:
        """Yield each row's cells, rendering captions and other non-cell content above the table."""
        cells = []
        for child in element.children:
            if isinstance(child, str):
                self._add_text(child, None)
            elif child.tag in CELLS:
                cells.append(child)
            elif child.tag in ROW_GROUPS or child.tag in ("tr", "form"):
                yield from self._rows(child)
            else:
                self._add_element(child)
        if cells:
            yield cells


def _format_table(rows: list[list[Element]]) -> list[str]:
    """Format a table as aligned lines. A spanning cell appears in its first row and column."""
    grid, occupied_until, widths = [], {}, {}
    for row_idx, cells in enumerate(rows):
        row = []
        for cell in cells:
            while occupied_until.get(len(row), 0) > row_idx:
                row.append([])
            colspan = min(_get_int_attribute(cell, "colspan", 1), _MAX_SPAN)
            rowspan = min(_get_int_attribute(cell, "rowspan", 1), _MAX_SPAN)
            for lines in [_render_lines(cell)] + [[]] * (colspan - 1):
                col_idx = len(row)
                fitting_widths = (
                    width
                    for width in map(_display_width, lines)
                    if width <= _MAX_COLUMN_WIDTH
                )
                widths[col_idx] = max([widths.get(col_idx, 0), *fitting_widths])
                occupied_until[col_idx] = row_idx + rowspan
                row.append(lines)
        grid.append(row)

    def format_line(parts: tuple[str, ...]) -> str:
        num_columns = max(
            (col_idx + 1 for col_idx, part in enumerate(parts) if part), default=0
        )
        padded = (
            part + " " * (widths[col_idx] - _display_width(part))
            for col_idx, part in enumerate(parts[:num_columns])
        )
        return _COLUMN_SEPARATOR.join(padded).rstrip()

    return [
        format_line(parts) for row in grid for parts in zip_longest(*row, fillvalue="")
    ]


def _display_width(text: str) -> int:
    """Return the number of columns that the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(1 + (east_asian_width(c) in "WF") for c in text if not combining(c))


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
