"""Parse HTML into a tree of visible content, inferring the optional tags that authors may omit."""

import re
from collections import defaultdict
from collections.abc import Iterable

from tickertone.functions.markup import decode_references
from tickertone.llm.html_styles import StyleSheet


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, based on the parsing and rendering sections of the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
PARAGRAPHS = HEADINGS | LISTS | _tag_set("blockquote dl figure hr p pre table xmp")
BLOCKS = PARAGRAPHS | _tag_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header "
    "hgroup legend li main nav search section summary"
)
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption tr")
_VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")
_RAW_TEXT = _tag_set("iframe noembed noframes noscript script style textarea title xmp")
_PREFORMATTED = _tag_set("pre textarea xmp")
_HIDDEN_TAGS = (_RAW_TEXT - _PREFORMATTED) | _tag_set(
    "audio canvas datalist defs desc rp template video"
)
_SCOPE_BOUNDARIES = CELLS | _tag_set("caption object table template")

# Tags that don't affect the visible output. Everything allowed in <head> is already hidden.
_SKIPPED = _tag_set("body colgroup head html")

# Start tag -> (tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": (["a"], _SCOPE_BOUNDARIES),
    "li": (["li"], LISTS | _SCOPE_BOUNDARIES),
    "tr": (["tr", "caption"], ["table", "template"]),
    "option": (["option"], ["select", "datalist"]),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], {"dl"} | _SCOPE_BOUNDARIES)),
    **dict.fromkeys(["rp", "rt"], (["rp", "rt"], ["ruby"])),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, ["table", "template"])),
    **dict.fromkeys(ROW_GROUPS, (_TABLE_PARTS, ["table", "template"])),
}

# Elements nested deeper than this become siblings of their parents, as in browsers. No text is lost.
_MAX_DEPTH = 128

# Unterminated markup matches to the end of the input, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)|'([^']*+)|(\S*+)))?["']?"""
)

# Default for synthetic elements created by the tree builder.
_EMPTY_STYLESHEET = StyleSheet("")


class Element:
    """An HTML element with its children (elements and text nodes) and inherited styles."""

    def __init__(
        self,
        tag: str,
        raw_attrs: str = "",
        parent: "Element | None" = None,
        stylesheet: StyleSheet = _EMPTY_STYLESHEET,
    ):
        self.tag, self.children = tag, []
        attr_matches = reversed(_ATTRIBUTE.findall(raw_attrs))
        self.attributes = {
            name.lower(): "".join(values) for name, *values in attr_matches
        }
        self.style = stylesheet.style_of(tag, self.attributes)
        self.is_removed = bool(
            tag in _HIDDEN_TAGS
            or "hidden" in self.attributes
            or self.style.get("display") == "none"
            or (tag == "dialog" and "open" not in self.attributes)
            or (
                parent
                and (parent.is_removed or (parent.is_folded and tag != "summary"))
            )
        )
        self.is_folded = tag == "details" and "open" not in self.attributes
        self.visibility = self.style.get("visibility", parent and parent.visibility)
        inherited = "pre" if tag in _PREFORMATTED else parent and parent.white_space
        self.white_space = self.style.get("white-space", inherited)

    def add_text(self, text: str) -> None:
        """Append a text node unless this element's text is hidden."""
        is_hidden = (
            self.is_removed
            or self.is_folded
            or self.visibility in ("hidden", "collapse")
        )
        if text and not is_hidden:
            self.children.append(text if self.tag == "xmp" else decode_references(text))


def parse_html(html: str) -> Element:
    """Parse HTML into an element tree in linear time, tolerating any malformed input."""
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    builder, pos = _OpenElements(StyleSheet(html)), 0
    while match := _MARKUP.search(html, pos):
        builder.current.add_text(html[pos : match.start()])
        pos = match.end()
        is_end_tag, tag, raw_attrs = match.groups("")
        if not tag or (tag := tag.lower()) in _SKIPPED:
            continue
        if is_end_tag:
            builder.end(tag)
            continue
        builder.start(tag, raw_attrs)
        pos += tag in _PREFORMATTED and html.startswith("\n", pos)
        if tag in _RAW_TEXT and builder.current.tag == tag:
            end_match = re.compile(
                rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE
            ).search(html, pos)
            builder.current.add_text(html[pos : end_match.start()])
            pos = end_match.start()
    builder.current.add_text(html[pos:])
    return builder.root


class _OpenElements:
    """Tree builder that tracks the stack of open elements and indexes their depths by tag."""

    def __init__(self, stylesheet: StyleSheet):
        self._sheet = stylesheet
        self.root = self.current = Element("body")
        self._stack = [self.root]
        self._depths = defaultdict(list)

    def start(self, tag: str, raw_attrs: str = "") -> None:
        if tag in _TABLE_PARTS and not self._depths["table"]:
            return
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in BLOCKS:
            self._close(["p"], _SCOPE_BOUNDARIES)
        if tag in HEADINGS and self.current.tag in HEADINGS:
            self._close(HEADINGS, _SCOPE_BOUNDARIES)
        if tag in CELLS and self._innermost(["tr"]) < self._innermost(["table"]):
            self.start("tr")

        element = Element(tag, raw_attrs, self.current, self._sheet)
        if not element.is_removed:
            self._stack[min(len(self._stack), _MAX_DEPTH) - 1].children.append(element)
        is_foreign = (
            tag in ("math", "svg") or self._depths["math"] or self._depths["svg"]
        )
        if tag in _VOID or (is_foreign and raw_attrs.endswith("/")):
            self._resume()
        else:
            self._depths[tag].append(len(self._stack))
            self._stack.append(element)
            self.current = element

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag == "template":
            self._close([tag], [])
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close([tag], ["table", "template"])
        elif tag in HEADINGS:
            self._close(HEADINGS, _SCOPE_BOUNDARIES)
        elif tag in BLOCKS or tag in _HIDDEN_TAGS or tag in ("a", "button"):
            if not self._close([tag], _SCOPE_BOUNDARIES) and tag == "p":
                self.start(tag)
                self.end(tag)
        else:
            # An inline end tag must not close an open block element.
            self._close(
                [tag], [] if self.current.tag == tag else BLOCKS | _SCOPE_BOUNDARIES
            )

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(self, tags: Iterable[str], boundaries: Iterable[str]) -> bool:
        """Close the innermost of ``tags`` and its descendants, unless a boundary is open inside it."""
        depth = self._innermost(tags)
        if not depth or (
            depth < len(self._stack) - 1 and self._innermost(boundaries) > depth
        ):
            return False
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()
        self._resume()
        return True

    def _resume(self) -> None:
        """Resume in the innermost open element, or after its children if they were flattened."""
        self.current = self._stack[-1]
        if len(self._stack) > _MAX_DEPTH:
            self.current = Element("span", parent=self.current)
            self._stack[_MAX_DEPTH - 1].children.append(self.current)
