"""Extract visible text from HTML pages, preserving their visual layout."""

import re
import textwrap
from collections.abc import Collection, Generator, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from chargetrace.llm.batches import Columns, text_or_empty, with_derived_columns
from chargetrace.llm.html_boxes import Box, Row, layout_rows, render_box
from chargetrace.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    INLINE_BLOCK,
    LISTS,
    PREFORMATTED,
    ROW_GROUPS,
    TABLE_FRAME,
    Element,
    build_tree,
)

# Blocks that browsers render with vertical margins, and other elements that force a line break.
_PARAGRAPH_TAGS = (
    HEADINGS | LISTS | PREFORMATTED | {"blockquote", "dl", "figure", "hr", "p", "table"}
)
_LINE_BREAKING_TAGS = BLOCKS | {"caption", "optgroup", "option"}
_GRID_TAGS = CELLS | {*ROW_GROUPS, "tr"}
_INDENT = 2
_COLUMN_GAP = 2
# Cells with content to their right wrap at this width. The last cell in a row overflows its column instead.
_CELL_WIDTH = 80
_WRAPPER = textwrap.TextWrapper(
    _CELL_WIDTH, break_long_words=False, break_on_hyphens=False
)
_SPACES = re.compile("  +")

# Layout is trampolined: each task yields a subtask per child element, so deeply nested pages need no recursion.
_LayoutTask = Iterator["_Work"]


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``title`` and visible ``text`` columns extracted from ``html``, without removing boilerplate.

    Paragraphs and headings are separated by a blank line, list items get markers and indentation, preformatted text
    keeps its whitespace and table cells are aligned. There is no limit on page length or nesting depth. A sparse table
    or list loses its padding if that would exceed 32 times the size of its markup, but keeps all its text.

    Malformed or truncated HTML is parsed on a best-effort basis, and null or empty HTML gives empty text. All rows,
    including duplicates, are preserved without a shuffle, and empty input gives empty output. Existing ``title`` and
    ``text`` columns are overwritten, and other columns pass through.
    """

    def render_batch(html_batch: pa.Array) -> Columns:
        return list(map(list, zip(*map(render_page, html_batch.to_pylist()))))

    return with_derived_columns(
        pages, render_batch, "title string, text string", text_or_empty("html")
    )


def render_page(html: str) -> tuple[str, str]:
    """Return the title and visible text of one page."""
    (root, title), page_flow = build_tree(html), _Flow()
    stack = [page_flow.fill(root)]
    while stack:
        if subtask := next(stack[-1], None):
            stack.append(subtask)
        else:
            stack.pop()
    return title, render_box(page_flow.box)


class _Cell(NamedTuple):
    """A laid-out table cell and the ``width`` it requires across the columns it spans."""

    element: Element
    box: Box
    width: int


class _Flow:
    """A top-to-bottom flow layout. Inline content stays on one line until a block element or line break ends it."""

    def __init__(
        self, in_list: bool = False, in_table: bool = False, wraps: bool = False
    ) -> None:
        self.box = Box()
        self._in_list = in_list
        self._in_table = in_table
        self._wraps = wraps
        self._line: list[str] = []
        self._verbatim = self._set_off = False
        self._empty_lines = 0
        self._item_number: int | None = None
        self._item_step = 1

    def fill(self, element: Element) -> _LayoutTask:
        yield self._add_children(element)
        self._end_line()

    def _add_children(self, parent: Element) -> _LayoutTask:
        """Lay out an element's children. Consecutive rows and cells form a table regardless of the parent tag."""
        table_elements: list[Element] = []
        for index, child in enumerate(parent.children):
            if isinstance(child, Element) and child.role in _GRID_TAGS:
                table_elements.append(child)
            elif not (table_elements and _is_blank(child)):
                if table_elements and parent.tag != "table":
                    yield self._add_table(table_elements)
                    table_elements = []
                if isinstance(child, Element):
                    yield self._add_element(child)
                elif parent.preformatted:
                    self._add_verbatim(
                        child.removeprefix("\n")
                        if index == 0 and parent.tag in PREFORMATTED
                        else child
                    )
                else:
                    self._add_text(child)
        if table_elements:
            yield self._add_table(table_elements)

    def _add_text(self, text: str) -> None:
        text = _SPACES.sub(
            " ", text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        )
        if text := (
            text
            if self._line and not self._line[-1].endswith(" ")
            else text.lstrip(" ")
        ):
            self._line.append(text)

    def _add_verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            if index:
                self._end_line(even_if_empty=True)
            if line:
                self._line.append(line)
                self._verbatim = True

    def _end_line(self, even_if_empty: bool = False) -> None:
        if self._line or even_if_empty:
            text = "".join(self._line).rstrip(" ")
            should_wrap = self._wraps and not self._verbatim and len(text) > _CELL_WIDTH
            self._empty_lines += not text
            self._line, self._verbatim = [], False
            for line in filter(None, _WRAPPER.wrap(text) if should_wrap else [text]):
                self._add_box(Box.line(line, self._in_table))

    def _add_box(self, box: Box) -> None:
        if box.height:
            self.box.place(
                0,
                self.box.height
                and self.box.height + max(self._empty_lines, self._set_off),
                box,
            )
            self._empty_lines, self._set_off = 0, False

    def _add_element(self, element: Element) -> _LayoutTask:
        if element.role == "br":
            self._end_line(even_if_empty=True)
        elif element.role == INLINE_BLOCK:
            self._add_text(" ")
            yield from self._add_children(element)
            self._add_text(" ")
        elif element.role not in _LINE_BREAKING_TAGS:
            yield from self._add_children(element)
        else:
            has_margin = element.role in _PARAGRAPH_TAGS and not (
                self._in_list and element.role in LISTS
            )
            self._end_line()
            self._set_off |= has_margin
            yield from self._add_block(element)
            self._end_line()
            self._set_off |= has_margin

    def _add_block(self, block: Element) -> _LayoutTask:
        if block.role in LISTS:
            return self._add_list(block)
        return (
            self._add_indented(block)
            if block.role in ("blockquote", "dd", "li")
            else self._add_children(block)
        )

    def _add_list(self, block: Element) -> _LayoutTask:
        outer_numbering = (self._item_number, self._item_step)
        is_reversed = "reversed" in block.attributes
        default_start = (
            sum(
                isinstance(child, Element) and child.role == "li"
                for child in block.children
            )
            if is_reversed
            else 1
        )
        self._item_number = (
            _parse_int_attribute(block, "start", default_start)
            if block.role == "ol"
            else None
        )
        self._item_step = -1 if is_reversed else 1
        yield from self._add_children(block)
        self._item_number, self._item_step = outer_numbering

    def _add_indented(self, block: Element) -> _LayoutTask:
        marker = self._next_marker(block) if block.role == "li" else ""
        block_flow = _Flow(bool(marker), self._in_table, self._wraps)
        yield block_flow.fill(block)
        if block_flow.box.height:
            row = (
                [(0, Box.line(marker)), (len(marker) + 1, block_flow.box)]
                if marker
                else [(_INDENT, block_flow.box)]
            )
            self._add_box(layout_rows([row]))

    def _next_marker(self, item: Element) -> str:
        if self._item_number is None:
            return "-"
        number = _parse_int_attribute(item, "value", self._item_number)
        self._item_number = number + self._item_step
        return f"{number}."

    def _add_table(self, table_elements: list[Element]) -> _LayoutTask:
        rows = []
        for group in sorted(
            _add_implied_elements(table_elements, ROW_GROUPS, "tbody"),
            key=lambda group: ROW_GROUPS.index(group.role),
        ):
            for row in _add_implied_elements(
                (yield from self._parts(group)), ["tr"], "tr"
            ):
                cells, has_content_to_right = [], False
                for element in reversed(
                    _add_implied_elements((yield from self._parts(row)), CELLS, "td")
                ):
                    cell_flow = _Flow(
                        in_table=True, wraps=has_content_to_right or self._wraps
                    )
                    yield cell_flow.fill(element)
                    width = cell_flow.box.width
                    cells.append(
                        _Cell(
                            element,
                            cell_flow.box,
                            width if has_content_to_right else min(width, _CELL_WIDTH),
                        )
                    )
                    has_content_to_right |= cell_flow.box.height > 0
                rows.append(cells[::-1])
        self._end_line()
        self._add_box(layout_rows(_align_columns(rows)))

    def _parts(
        self, parent: Element
    ) -> Generator[_LayoutTask, None, list[Element | str]]:
        """Return the children of a row or row group.

        Misplaced content inside structural table tags is emitted immediately, so it appears before the table
        (HTML foster parenting).
        """
        children = []
        for child in parent.children:
            if (
                parent.tag not in TABLE_FRAME
                or isinstance(child, Element)
                and child.role in _GRID_TAGS
            ):
                children.append(child)
            elif isinstance(child, Element):
                yield self._add_element(child)
            else:
                self._add_text(child)
        return children


def _add_implied_elements(
    children: list[Element | str], roles: Collection[str], implied_role: str
) -> list[Element]:
    """Keep children with one of ``roles`` and wrap each non-blank run of the rest in an ``implied_role`` element."""
    elements = []
    for has_role, run in groupby(
        children, lambda child: isinstance(child, Element) and child.role in roles
    ):
        run = list(run)
        if not all(map(_is_blank, run)):
            elements += (
                run if has_role else [Element("", {}, implied_role, children=run)]
            )
    return elements


def _resolve_column_spans(
    rows: list[list[_Cell]],
) -> Iterator[list[tuple[int, int, _Cell]]]:
    """Yield each row's cells with their half-open column ranges, skipping columns occupied by a rowspan from above."""
    spans_by_column = {}
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for cell in row:
            while column in spans_by_column and spans_by_column[column][0] > row_index:
                column = spans_by_column[column][1]
            end = column + max(_parse_int_attribute(cell.element, "colspan", 1), 1)
            spans_by_column[column] = (
                row_index
                + (_parse_int_attribute(cell.element, "rowspan", 1) or len(rows)),
                end,
            )
            cells.append((column, end, cell))
            column = end
        yield cells


def _align_columns(rows: list[list[_Cell]]) -> list[Row]:
    """Position the cell boxes so that all cells in a column start at the same offset."""
    grid = list(_resolve_column_spans(rows))
    spans_by_end: dict[int, list[tuple[int, int]]] = {}
    for start, end, cell in (span for row in grid for span in row):
        if cell.box.height:
            spans_by_end.setdefault(start, [])
            spans_by_end.setdefault(end, []).append((start, cell.width))
    offsets, offset = {}, 0
    for column, spans in sorted(spans_by_end.items()):
        offsets[column] = offset = max(
            [offset, *(offsets[start] + width + _COLUMN_GAP for start, width in spans)]
        )
    return [
        [(offsets.get(start, 0), cell.box) for start, _, cell in row] for row in grid
    ]


def _is_blank(child: Element | str) -> bool:
    return isinstance(child, str) and child.isspace()


def _parse_int_attribute(element: Element, name: str, default: int) -> int:
    match = re.match(r"\s*([-+]?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(match[1]) if match else default
