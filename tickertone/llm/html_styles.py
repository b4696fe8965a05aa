"""Resolve the CSS properties that control text visibility and layout from a page's own styles.

Tag, class and id selectors are matched exactly. A rule that also depends on other elements, on a
pseudo-class or on a media query is treated as uncertain: it can unhide text but never hides it.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_PROPERTIES = ("display", "visibility", "white-space")
_HIDDEN_VALUES = ("none", "hidden", "collapse")

# Matches style elements and the regions in which they have no effect. Anything left unclosed
# extends to the end of the input.
_STYLE_ELEMENT = re.compile(
    r"<!--.*?(?:-->|\Z)|<(noscript|script|style|template|textarea)(?=[\s/>])([^>]*+)>?(.*?)"
    r"(?:</\1|\Z)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_CONDITIONAL_MEDIA = re.compile(
    r"""\smedia\s*+=\s*+["']?+(?!(?:all|screen)?(?:["']|$))""", re.I
)
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_ARGUMENTS = re.compile(r"\([^)]*+\)?|\[[^]]*+]?")
_WORD = r"(?:[\w-]|\\.)++"
_NAME = re.compile(f"[.#:]?{_WORD}")
_SIMPLE_SELECTOR = re.compile(rf"(?:\*|[.#]?{_WORD})++")


class _Declaration(NamedTuple):
    """A CSS declaration. Instances sort in ascending order of cascade precedence."""

    is_important: bool
    is_inline: bool
    specificity: tuple[int, ...]
    order: int
    is_doubtful: bool
    name: str
    value: str


class StyleSheet:
    """The CSS rules from all style elements in a page, regardless of their position."""

    def __init__(self, html: str):
        # Index each rule by one of its required names, so each element checks only a few rules.
        self._rules = defaultdict(list)
        for order, (selectors, block, is_conditional) in enumerate(_parse_rules(html)):
            declarations = _parse_declarations(block)
            for selector in (
                _ARGUMENTS.sub(":", selectors).split(",") if declarations else ()
            ):
                is_uncertain = is_conditional or not _SIMPLE_SELECTOR.fullmatch(
                    selector.strip()
                )
                subject = re.split(r"[\s>+~]", selector.strip())[-1]
                required_names = {
                    "*",
                    *(name for name in _names(subject) if name[0] != ":"),
                }
                key = min(
                    required_names - {"*"},
                    key=lambda name: len(self._rules[name]),
                    default="*",
                )
                for name, (is_important, value) in declarations.items():
                    precedence = is_important, False, _specificity(selector), order
                    self._rules[key].append(
                        (
                            required_names,
                            _Declaration(*precedence, is_uncertain, name, value),
                        )
                    )

    def style_of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Resolve an element's style from the matching rules and its inline ``style`` attribute."""
        if not self._rules and "style" not in attributes:
            return {}
        classes = (f".{name}" for name in attributes.get("class", "").split())
        element_names = {"*", tag, f"#{attributes.get('id', '')}", *classes}
        declarations = [
            decl
            for key in element_names
            for required_names, decl in self._rules.get(key, ())
            if required_names <= element_names
        ]
        for name, (is_important, value) in _parse_declarations(
            attributes.get("style", "")
        ).items():
            declarations.append(
                _Declaration(is_important, True, (), 0, False, name, value)
            )
        style = {}
        for decl in sorted(declarations):
            may_unhide = (
                decl.value == "visible" or style.get(decl.name) in _HIDDEN_VALUES
            )
            if may_unhide or not decl.is_doubtful:
                style[decl.name] = decl.value
        return style


def _parse_rules(html: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each CSS rule's selectors, its declaration block and whether it is conditional."""
    for tag, raw_attributes, css in _STYLE_ELEMENT.findall(html):
        if tag.lower() != "style":
            continue
        is_conditional = bool(_CONDITIONAL_MEDIA.search(raw_attributes))
        preludes = []
        parts = re.split("([{}])", _COMMENT_OR_STRING.sub("", css))
        for text, brace in zip(parts[::2], parts[1::2], strict=False):
            if brace == "{":
                preludes.append(text.rpartition(";")[2].strip())
            elif preludes and not (selectors := preludes.pop()).startswith("@"):
                yield selectors, text, is_conditional or bool(preludes)


def _parse_declarations(block: str) -> dict[str, tuple[bool, str]]:
    """Map each supported property to ``(is_important, value)`` from its last declaration."""
    pairs = (
        part.partition(":")[::2] for part in "".join(block.lower().split()).split(";")
    )
    return {
        name: (value.endswith("!important"), value.removesuffix("!important"))
        for name, value in pairs
        if name in _PROPERTIES
    }


def _names(selector: str) -> list[str]:
    """Extract a selector's tags, classes, ids and pseudo-classes.

    Classes and ids are case-sensitive; all other names are lowercased.
    """
    names = (re.sub(r"\\(.)", r"\1", name) for name in _NAME.findall(selector))
    return [name if name[0] in ".#" else name.lower() for name in names]


def _specificity(selector: str) -> tuple[int, int, int]:
    prefixes = [name[0] for name in _names(selector)]
    return prefixes.count("#"), prefixes.count(".") + selector.count(":"), len(prefixes)
