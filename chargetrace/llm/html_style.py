"""The subset of the CSS cascade that determines text visibility and layout.

Supports type, class, id and attribute selectors with descendant and child combinators. Unsupported selectors, such as
``:hover``, never match. Media queries are evaluated for a desktop screen.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

SCREEN_WIDTH = 1280
_PIXELS_PER_EM = 16
_PROPERTIES = ("display", "visibility", "white-space")

_STRING = r""""[^"\n]*+"?|'[^'\n]*+'?"""
_COMMENT = re.compile(rf"({_STRING})|/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(rf"""((?:{_STRING}|[^{{}}"']++)*+)([{{}}]?)""")
_SELECTOR_PART = re.compile(
    r"""\s*+(?P<child>>)\s*+ | (?P<descendant>\s++) | (?P<name>[.#]?[-\w]++|\*)
      | \[ (?P<attribute>[-\w]++) (?: =["']?(?P<value>[^"'\[\]]*+)["']? )? \] | (?P<unknown>.)""",
    re.VERBOSE | re.DOTALL,
)
_WIDTH_CONDITION = re.compile(
    r"\(\s*(min|max)-width\s*:\s*([0-9]+(?:\.[0-9]+)?)(px|r?em)?\s*\)"
)


class Node(Protocol):
    """The element interface required for selector matching."""

    tag: str
    attributes: dict[str, str]


class _CompoundSelector(NamedTuple):
    """The simple selectors that one element must match, and whether a child combinator precedes them."""

    names: set[str]
    is_child: bool


class _Declaration(NamedTuple):
    """A CSS declaration, ordered by cascade precedence: for each property, the one that sorts last wins."""

    important: bool
    inline: bool
    specificity: tuple[int, ...]
    place: int
    name: str
    value: str


@dataclass(eq=False, slots=True)
class Selector:
    """A trie node for a selector or shared prefix, with the winning ``declarations`` of the selectors that end here.

    The next nodes in ``descendants`` and ``children`` are each indexed by one of the ``names`` they require.
    """

    names: frozenset[str] = frozenset()
    declarations: dict[str, _Declaration] = field(default_factory=dict)
    descendants: dict[str, dict[frozenset[str], "Selector"]] = field(
        default_factory=dict
    )
    children: dict[str, dict[frozenset[str], "Selector"]] = field(default_factory=dict)


class StyleSheet:
    """A page's CSS rules as a selector trie. A selector is only tested if an ancestor matches its prefix."""

    def __init__(self) -> None:
        self._root, self._count = Selector(), 0

    def add(self, css: str) -> bool:
        """Append a stylesheet's rules and return whether any of them affects text rendering."""
        initial_count = self._count
        for selectors, body in _iter_active_rules(css):
            declarations = {
                declaration.name: declaration
                for declaration in sorted(_parse_declarations(body))
            }
            for compounds in _parse_selector_list(selectors) if declarations else ():
                self._count += 1
                cascaded = self._selector_of(compounds).declarations
                for name, declaration in declarations.items():
                    ranked = declaration._replace(
                        inline=False,
                        specificity=_specificity(compounds),
                        place=self._count,
                    )
                    cascaded[name] = max(ranked, cascaded.get(name, ranked))
        return self._count > initial_count

    def matches(
        self,
        element: Node,
        parent_matches: Iterable[Selector],
        ancestor_matches: Iterable[Selector],
    ) -> list[Selector]:
        """Return the selectors matching an element, given those matching its parent and any of its ancestors."""
        if not self._count:
            return []
        indexes = [
            self._root.descendants,
            *(x.descendants for x in ancestor_matches),
            *(x.children for x in parent_matches),
        ]
        names = _simple_selectors(element)
        candidates = (
            selector
            for index in indexes
            for name in index.keys() & names
            for selector in index[name].values()
        )
        return [selector for selector in candidates if selector.names <= names]

    def _selector_of(self, compounds: list[_CompoundSelector]) -> Selector:
        selector = self._root
        for compound in compounds:
            names = frozenset(compound.names)
            index = selector.children if compound.is_child else selector.descendants
            selector = index.setdefault(
                min(sorted(names), key=_specificity_category), {}
            ).setdefault(names, Selector(names))
        return selector


def compute_style(element: Node, matches: Iterable[Selector]) -> dict[str, str]:
    """Return the cascaded value of each property set by the element's inline style or matching selectors."""
    declarations = (
        _parse_declarations(element.attributes["style"])
        if "style" in element.attributes
        else []
    )
    declarations += [
        declaration
        for selector in matches
        for declaration in selector.declarations.values()
    ]
    return {declaration.name: declaration.value for declaration in sorted(declarations)}


def media_applies(queries: str) -> bool:
    """Return whether a media query list matches the screen. Media features other than width never match."""

    def term_matches(term: str) -> bool:
        if not (width_match := _WIDTH_CONDITION.fullmatch(term)):
            return term.removeprefix("only").strip() in ("", "all", "screen")
        pixels = float(width_match[2]) * (
            1 if width_match[3] == "px" else _PIXELS_PER_EM
        )
        return (
            pixels <= SCREEN_WIDTH
            if width_match[1] == "min"
            else pixels >= SCREEN_WIDTH
        )

    terms_by_query = (
        re.split(r"\band\b", query) for query in queries.lower().split(",")
    )
    return any(
        all(term_matches(term.strip()) for term in terms) for terms in terms_by_query
    )


def _iter_active_rules(css: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and body of each active rule. End of input closes an unterminated rule."""
    open_blocks = [("@", True)]
    for token in _UP_TO_BRACE.finditer(_COMMENT.sub(r"\1", css)):
        if token[2] == "{":
            prelude = token[1].rpartition(";")[2].strip()
            open_blocks.append(
                (prelude, open_blocks[-1][1] and _is_active_at_rule(prelude.lower()))
            )
        elif len(open_blocks) > 1:
            prelude, _ = open_blocks.pop()
            if open_blocks[-1][1] and not prelude.startswith("@"):
                yield prelude, token[1]


def _is_active_at_rule(prelude: str) -> bool:
    return (
        media_applies(prelude.removeprefix("@media"))
        if prelude.startswith("@media")
        else prelude.startswith("@layer")
    )


def _parse_declarations(body: str) -> list[_Declaration]:
    """Parse the declarations that affect text rendering, giving them inline-style precedence."""
    declarations = []
    for position, text in enumerate(body.lower().split(";")):
        text, _, priority = text.partition("!")
        name, _, value = (part.strip() for part in text.partition(":"))
        if name in _PROPERTIES and value:
            declarations.append(
                _Declaration(
                    priority.strip() == "important", True, (), position, name, value
                )
            )
    return declarations


def _parse_selector_list(selectors: str) -> Iterator[list[_CompoundSelector]]:
    """Parse each supported selector in a comma-separated list. Commas inside parentheses are not separators."""
    depth = 0
    for selector in selectors.split(","):
        if not depth and (compounds := _parse_selector(selector)):
            yield compounds
        depth += selector.count("(") - selector.count(")")


def _parse_selector(selector: str) -> list[_CompoundSelector] | None:
    """Parse a selector into compound selectors, outermost first, or return None if it is unsupported."""
    compounds = [_CompoundSelector(set(), False)]
    for token in _SELECTOR_PART.finditer(selector.strip()):
        if token["unknown"]:
            return None
        if name := token["name"]:
            compounds[-1].names.add(name if name[0] in ".#" else name.lower())
        elif name := token["attribute"]:
            compounds[-1].names.add(
                f"[{name.lower()}]"
                if token["value"] is None
                else f"[{name.lower()}={token['value']}]"
            )
        else:
            compounds.append(_CompoundSelector(set(), bool(token["child"])))
    return compounds if all(compound.names for compound in compounds) else None


def _simple_selectors(element: Node) -> set[str]:
    """Return every simple selector that matches the element."""
    attributes = element.attributes
    names = {"*", element.tag, "#" + attributes.get("id", "")}
    names.update("." + name for name in attributes.get("class", "").split())
    names.update(
        selector
        for name, value in attributes.items()
        for selector in (f"[{name}]", f"[{name}={value}]")
    )
    return names


def _specificity_category(name: str) -> int:
    """Rank a simple selector, most specific first: 0 for id, 1 for class or attribute, 2 for type, 3 for universal."""
    return {"#": 0, ".": 1, "[": 1, "*": 3}.get(name[0], 2)


def _specificity(compounds: list[_CompoundSelector]) -> tuple[int, ...]:
    categories = [
        _specificity_category(name) for compound in compounds for name in compound.names
    ]
    return tuple(map(categories.count, range(3)))
