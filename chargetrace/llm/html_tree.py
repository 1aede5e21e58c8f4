"""A lenient HTML tree builder that keeps only the content a browser would render.

It follows the HTML standard's rules for implied tags: a block element closes an open paragraph, a list item or table
cell closes the previous one, and missing rows and row groups are inserted around cells. Visibility is determined by the
tag, attributes, inline style and embedded style sheets. External style sheets are not fetched and scripts are not run.
The root is therefore always treated as visible, since a page that hides its body does so only until a script loads.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

from chargetrace.llm.html_style import (
    Selector,
    StyleSheet,
    media_applies,
    compute_style,
)

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
PREFORMATTED = frozenset("listing plaintext pre textarea xmp".split())
BLOCKS = (HEADINGS | LISTS | PREFORMATTED) | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header"
    " hgroup hr legend li main nav p search section summary table".split()
)
CELLS = frozenset(["td", "th"])
ROW_GROUPS = ("thead", "tbody", "tfoot")
TABLE_FRAME = frozenset(["table", *ROW_GROUPS, "tr"])
_TABLE_PARTS = CELLS | {"caption", "col", "colgroup", *ROW_GROUPS, "tr"}
_VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset(
    "iframe noembed noframes noscript plaintext script style textarea title xmp".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title"
    " video".split()
)
_METADATA = frozenset("base link meta noscript script style title".split())
_SCOPE_BOUNDARIES = frozenset(
    "applet caption marquee object table td template th".split()
)
_LIST_ITEM_BOUNDARIES = (BLOCKS | _SCOPE_BOUNDARIES) - {"address", "div", "p"}
# Start tag -> (open tags that it implicitly closes, scope boundaries that stop the search for them).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, _LIST_ITEM_BOUNDARIES),
    "dd": ({"dd", "dt"}, _LIST_ITEM_BOUNDARIES),
    "dt": ({"dd", "dt"}, _LIST_ITEM_BOUNDARIES),
    "option": ({"option"}, BLOCKS),
    "optgroup": ({"option"}, BLOCKS),
    "rp": ({"rp", "rt"}, {"ruby"}),
    "rt": ({"rp", "rt"}, {"ruby"}),
    "a": ({"a"}, BLOCKS | _SCOPE_BOUNDARIES),
    "button": ({"button"}, _SCOPE_BOUNDARIES),
    "table": ({"table"}, _SCOPE_BOUNDARIES),
}
INLINE_BLOCK = "inline block"
# CSS "display" values, grouped by layout: block-level, inline-block, and values that are equivalent to the default
# layout of another tag.
_BLOCK_DISPLAYS = frozenset("block flex flow-root grid table table-caption".split())
_INLINE_BLOCK_DISPLAYS = frozenset("inline-block inline-flex inline-grid".split())
_DISPLAY_TO_TAG = {
    "contents": "span",
    "inline": "span",
    "list-item": "li",
    "table-cell": "td",
    "table-footer-group": "tfoot",
    "table-header-group": "thead",
    "table-row": "tr",
    "table-row-group": "tbody",
}
_IS_VISIBLE = {"collapse": False, "hidden": False, "visible": True}

_MARKUP = re.compile(
    r"""<(?: (/?)([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !--(?:-?>|.*?(?:--!?>|\Z)) | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_CHAR_REF = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True)
class Element:
    """A tree node. ``displayed`` is false if the whole subtree is omitted, ``visible`` if only the text is.

    ``hides`` marks an element where either flag turns false. ``role`` is the tag whose layout its styles imply.
    """

    tag: str
    attributes: dict[str, str]
    role: str = ""
    displayed: bool = True
    visible: bool = True
    hides: bool = False
    preformatted: bool = False
    matches: list[Selector] = field(default_factory=list)
    children: list["Element | str"] = field(default_factory=list)


def build_tree(html: str) -> tuple[Element, str]:
    """Parse a page and return the root of its rendered content tree and its title."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder = _TreeBuilder()
    title = _parse_markup(html, builder)
    if builder.styled_late:
        _parse_markup(html, builder := _TreeBuilder(builder.sheet))
    return builder.root, title


def _parse_markup(html: str, builder: "_TreeBuilder") -> str:
    """Tokenize a page, feed its tags and text to the builder, and return the title."""
    title, position = None, 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(_decode_char_refs(html[position : markup.start()]))
        (closing, tag, attributes), position = markup.groups(), markup.end()
        if closing:
            builder.end(tag.lower())
        elif tag and builder.start(tag := tag.lower(), attributes) and tag in _RAW_TEXT:
            start = position
            position = _RAW_TEXT_END[tag].search(html, position).start()
            text = (
                _decode_char_refs(html[start:position])
                if tag in ("textarea", "title")
                else html[start:position]
            )
            builder.add_text(text)
            if tag == "title" and title is None:
                title = " ".join(text.split())
    builder.add_text(_decode_char_refs(html[position:]))
    return title or ""


class _OpenElements:
    """The stack of open elements, indexed by tag so that lookup cost is independent of nesting depth."""

    def __init__(self, root: Element) -> None:
        self.innermost = root
        # Reference counts of selectors that match an open element and continue with a descendant combinator.
        self.matches: Counter[Selector] = Counter()
        # An inline element that is closed before its nested blocks leaves a None placeholder.
        self._stack: list[Element | None] = [root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._inline_depths: list[int] = []

    def __contains__(self, tag: str) -> bool:
        return bool(self._depths.get(tag))

    def push(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._stack))
        if element.tag not in BLOCKS:
            self._inline_depths.append(len(self._stack))
        self._stack.append(element)
        self.innermost = element
        self.count_matches(element, 1)

    def count_matches(self, element: Element, delta: int) -> None:
        for selector in element.matches:
            if selector.descendants:
                self.matches[selector] += delta
                if not self.matches[selector]:
                    del self.matches[selector]

    def depth_of(self, tags: Collection[str], boundaries: Collection[str]) -> int:
        """Return the depth of the innermost element matching ``tags``, or 0 if there is none within ``boundaries``."""
        if self.innermost.tag in tags:
            return len(self._stack) - 1
        depth = self._deepest(tags)
        return depth if depth and depth >= self._deepest(boundaries) else 0

    def close(self, tags: Collection[str], boundaries: Collection[str]) -> None:
        if depth := self.depth_of(tags, boundaries):
            self.close_from(depth)

    def close_from(self, depth: int) -> list[Element]:
        """Close all elements at ``depth`` or deeper and return them, innermost first."""
        closed = []
        while len(self._stack) > depth or self._stack[-1] is None:
            if element := self._stack.pop():
                closed.append(self._forget(element))
        self.innermost = self._stack[-1]
        return closed

    def close_inline_from(self, depth: int) -> list[Element]:
        """Close and return the inline elements at ``depth`` or deeper, leaving block elements open."""
        closed = []
        while (
            self._inline_depths and (inline_depth := self._inline_depths[-1]) >= depth
        ):
            closed.append(self._forget(self._stack[inline_depth]))
            self._stack[inline_depth] = None
        return closed + self.close_from(len(self._stack))

    def _deepest(self, tags: Collection[str]) -> int:
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )

    def _forget(self, element: Element) -> Element:
        self._depths[element.tag].pop()
        if element.tag not in BLOCKS:
            self._inline_depths.pop()
        self.count_matches(element, -1)
        return element


class _TreeBuilder:
    """Builds the element tree, collecting style rules during parsing unless a complete ``sheet`` is supplied.

    ``styled_late`` is set when rules appear after rendered content, which must then be parsed again to apply them.
    """

    def __init__(self, sheet: StyleSheet | None = None) -> None:
        self.root = Element("body", {})
        self._page = Element("html", {})
        self.sheet = sheet or StyleSheet()
        self.styled_late = False
        self._gathers_rules = sheet is None
        self._open = _OpenElements(self.root)
        self._has_content = False
        self._match_page()

    def add_text(self, text: str) -> None:
        parent = self._open.innermost
        if parent.tag == "style":
            self._add_rules(text, parent.attributes.get("media", ""))
        elif text and parent.displayed and parent.visible and not _is_collapsed(parent):
            if parent.tag not in TABLE_FRAME or not text.isspace():
                parent.children.append(text)

    def start(self, tag: str, attribute_text: str = "") -> bool:
        """Handle a start tag and return whether its element was pushed onto the stack."""
        if tag in ("html", "body"):
            page_element = self.root if tag == "body" else self._page
            page_element.attributes = page_element.attributes or _parse_attributes(
                attribute_text
            )
            self._match_page()
        if (
            tag in ("html", "head", "body", "col", "colgroup")
            or tag in _TABLE_PARTS
            and "table" not in self._open
        ):
            return False
        if tag in _TABLE_PARTS:
            self._prepare_table(tag)
        elif tag in _IMPLICIT_CLOSE_RULES:
            self._open.close(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in BLOCKS and "p" in self._open:
            self._open.close(("p",), _SCOPE_BOUNDARIES)
        if tag in HEADINGS and self._open.innermost.tag in HEADINGS:
            self._open.close(HEADINGS, ())
        element = self._add_element(tag, _parse_attributes(attribute_text))
        is_self_closing = attribute_text.endswith("/") and any(
            tag == x or x in self._open for x in ("math", "svg")
        )
        if tag in _VOID or is_self_closing:
            return False
        self._open.push(element)
        return True

    def end(self, tag: str) -> None:
        if tag == "br" or tag == "p" and "p" not in self._open:
            self.start(tag)
        if tag in HEADINGS:
            self._open.close(HEADINGS, _SCOPE_BOUNDARIES)
        elif tag not in self._open:
            return
        elif tag in _TABLE_PARTS or tag in _SCOPE_BOUNDARIES:
            self._open.close((tag,), () if tag == "template" else ("table", "template"))
        elif (
            tag in BLOCKS
            or tag in _NON_RENDERED_TAGS
            or tag == self._open.innermost.tag
        ):
            self._open.close(
                (tag,), _SCOPE_BOUNDARIES | LISTS if tag == "li" else _SCOPE_BOUNDARIES
            )
        else:
            self._end_inline(tag)

    def _add_rules(self, css: str, media: str) -> None:
        if (
            self._gathers_rules
            and "template" not in self._open
            and media_applies(media)
            and self.sheet.add(css)
        ):
            self.styled_late |= self._has_content
            self._match_page()

    def _match_page(self) -> None:
        """Rematch selectors for ``html`` and ``body``, which are open before their attributes and rules are known."""
        parent_matches: list[Selector] = []
        for element in (self._page, self.root):
            self._open.count_matches(element, -1)
            parent_matches = element.matches = self.sheet.matches(
                element, parent_matches, parent_matches
            )
            self._open.count_matches(element, 1)

    def _add_element(self, tag: str, attributes: dict[str, str]) -> Element:
        """Create a child of the innermost open element and resolve its own and inherited styles."""
        parent = self._open.innermost
        element = Element(tag, attributes)
        matches = self.sheet.matches(element, parent.matches, self._open.matches)
        element.matches, style = [
            x for x in matches if x.descendants or x.children
        ], compute_style(element, matches)
        hidden = (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attributes
            or tag == "dialog"
            and "open" not in attributes
        )
        collapsed = tag != "summary" and _is_collapsed(parent)
        element.displayed = (
            parent.displayed
            and not hidden
            and not collapsed
            and style.get("display") != "none"
        )
        element.visible = _IS_VISIBLE.get(style.get("visibility"), parent.visible)
        element.hides = (
            element.displayed < parent.displayed or element.visible < parent.visible
        )
        white_space = style.get(
            "white-space",
            "pre" if parent.preformatted or tag in PREFORMATTED else "normal",
        )
        element.preformatted = white_space.startswith("pre")
        element.role = (
            _layout_role(tag, style["display"])
            if "display" in style and tag != "br"
            else tag
        )
        self._has_content |= tag not in _METADATA
        if element.displayed:
            parent.children.append(element)
        return element

    def _end_inline(self, tag: str) -> None:
        """Close an inline element. Nested blocks stay open and no longer inherit its hidden state."""
        depth = self._open.depth_of((tag,), _SCOPE_BOUNDARIES)
        if depth and any(
            element.hides for element in self._open.close_inline_from(depth)
        ):
            for block in reversed(self._open.close_from(depth)):
                self._open.push(self._add_element(block.tag, block.attributes))

    def _prepare_table(self, tag: str) -> None:
        """Close elements that cannot contain this table tag, then open any implied row group and row."""
        container_tags = (
            TABLE_FRAME
            if tag in CELLS
            else TABLE_FRAME - {"tr"} if tag == "tr" else ("table",)
        )
        if depth := self._open.depth_of(container_tags, ("template",)):
            self._open.close_from(depth + 1)
        if tag in CELLS and self._open.innermost.tag != "tr":
            self.start("tr")
        elif tag == "tr" and self._open.innermost.tag == "table":
            self.start("tbody")


def _layout_role(tag: str, display: str) -> str:
    if display in _BLOCK_DISPLAYS:
        return tag if tag in BLOCKS else "div"
    if display in _INLINE_BLOCK_DISPLAYS:
        return INLINE_BLOCK if tag in BLOCKS or tag in CELLS else tag
    return _DISPLAY_TO_TAG.get(display, tag)


def _decode_char_refs(text: str) -> str:
    """Decode character references. Overlong numeric values are truncated but remain invalid code points."""
    return unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(text: str) -> dict[str, str]:
    return (
        {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(text))
        }
        if text
        else {}
    )


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes
