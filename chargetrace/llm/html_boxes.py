"""Nested text layout boxes, rendered in a single pass so that text is not copied at each nesting level."""

import unicodedata
from dataclasses import dataclass, field
from typing import Self

# Skip aligning or indenting a table or list if it would need more than this many spaces per character of markup.
MAX_PADDING = 32
_SHORTEST_TAG = len("<p>")


@dataclass(slots=True)
class Box:
    """A layout box holding either one line of ``text`` or child boxes (``parts``) at column and line offsets.

    ``markup`` is a lower bound on the length of its source markup, and ``padding`` an upper bound on the spaces added.
    """

    text: str = ""
    width: int = 0
    height: int = 0
    markup: int = 0
    padding: int = 0
    parts: list[tuple[int, int, "Box"]] = field(default_factory=list)

    @classmethod
    def line(cls, text: str, use_display_width: bool = False) -> Self:
        """Create a single-line box. Terminal display width is only needed if another box will be placed beside it."""
        return cls(
            text,
            _display_width(text) if use_display_width else len(text),
            1,
            len(text) + 1,
        )

    def place(self, column: int, line: int, child: "Box") -> None:
        """Add a child box to the right of or below the existing children."""
        self.parts.append((column, line, child))
        self.width, self.height = max(self.width, column + child.width), max(
            self.height, line + child.height
        )
        self.markup += child.markup
        self.padding += child.padding


Row = list[tuple[int, Box]]


def layout_rows(rows: list[Row]) -> Box:
    """Stack rows, placing each box at its column offset. Boxes are left unaligned if padding would exceed the limit."""
    boxes = [box for row in rows for _, box in row]
    padding = sum(map(_estimate_padding, rows))
    container = Box(markup=_SHORTEST_TAG * len(boxes))
    should_align = (
        padding + sum(box.padding - MAX_PADDING * box.markup for box in boxes)
        <= MAX_PADDING * container.markup
    )
    container.padding = padding if should_align else 0
    for row in rows:
        line = container.height
        for column, box in row:
            container.place(column if should_align and box.height else 0, line, box)
    return container


def render_box(root: Box) -> str:
    """Render a box as text. Boxes on the same line are always separated by at least one space."""
    lines = [[] for _ in range(root.height)]
    line_widths = [0] * root.height
    stack = [(0, 0, root)]
    while stack:
        column, line, box = stack.pop()
        if box.text:
            gap = max(column - line_widths[line], 1 if lines[line] else 0)
            lines[line].append(" " * gap + box.text)
            line_widths[line] += gap + box.width
        else:
            stack += [
                (column + dx, line + dy, child) for dx, dy, child in reversed(box.parts)
            ]
    return "\n".join(map("".join, lines))


def _estimate_padding(row: Row) -> int:
    """Return an upper bound on a row's padding: each line is padded at most to the last box that spans it."""
    padding = covered_height = 0
    for column, box in reversed(row):
        padding += column * max(box.height - covered_height, 0)
        covered_height = max(covered_height, box.height)
    return padding


def _display_width(text: str) -> int:
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(ch) in ("F", "W"))
        for ch in text
        if not unicodedata.combining(ch)
    )
