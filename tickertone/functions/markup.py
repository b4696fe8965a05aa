"""Extract headings and their text from HTML pages.

Full pages are scanned in the JVM with a single regex. Only the short content of each heading is
sent to Python, whose standard library decodes HTML's 2,231 named character references.
"""

import html
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    replace,
)

from tickertone.functions import ColumnOrName

# All group quantifiers are possessive, so matching is linear and stack-safe on long pages.
_NAME_END = r"(?=[\s/>])"
_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"?+|=\s*+'[^']*+'?+|=)*+(?:>|$)"""

# Patterns for each type of markup, excluding the opening "<".
_COMMENT = r"!--(?:-?>|.*?(?:-->|$))"
_SCRIPT = rf"script{_NAME_END}{_TAG_REST}.*?(?:</script{_NAME_END}[^>]*+>|$)"
_STYLE = rf"style{_NAME_END}{_TAG_REST}.*?(?:</style{_NAME_END}[^>]*+>|$)"
_TAG = rf"/?[a-z]{_TAG_REST}|[!?][^>]*+>"
_MARKUP = f"(?:{_COMMENT}|{_SCRIPT}|{_STYLE}|{_TAG})"

# The characters with Unicode's White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Capture up to eight significant digits of a decimal reference, enough to exceed any code point.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")


def decode_references(text: str) -> str:
    """Decode HTML character references. ``html.unescape`` alone raises on very long ones."""
    return html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def elements(page: ColumnOrName, tag: str) -> Column:
    """Extract each ``tag`` element's inner HTML in order, skipping comments, scripts and styles.

    An element ends at its closing tag, the next opening tag of the same name or the end of the page.
    """
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9-]*", tag):
        raise ValueError(f"not an HTML tag name: {tag!r}")

    def match_until(tag_pattern: str) -> str:
        return f"(?:[^<]++|<(?!{tag_pattern}{_NAME_END}){_MARKUP}?+)*+"

    # Anchor each match to the end of the previous one so it can't start in a comment or script.
    pattern = rf"(?is)\G{match_until(tag)}<{tag}{_TAG_REST}({match_until(f'/?{tag}')})"
    return regexp_extract_all(page, lit(pattern), 1)


def joined_text(element: ColumnOrName) -> Column:
    """Trim and concatenate an element's text nodes: ``A <b>b</b>`` becomes ``Ab``."""
    markup_pattern = re.compile(f"(?ais)<{_MARKUP}")

    def join_text_nodes(inner_html: str) -> str:
        text_nodes = map(decode_references, markup_pattern.split(inner_html))
        return "".join(node.strip(_WHITE_SPACE) for node in text_nodes)

    return _map_text(join_text_nodes, element)


def readable_text(element: ColumnOrName) -> Column:
    """Extract an element's text as a browser renders it: ``A <b>b</b>`` becomes ``A b``."""
    markup_pattern = re.compile(f"(?ais)(<br{_NAME_END}{_TAG_REST})|<{_MARKUP}")
    whitespace_pattern = re.compile(f"[{_WHITE_SPACE}]+")

    def render(inner_html: str) -> str:
        parts = markup_pattern.split(inner_html)
        parts[0::2] = map(decode_references, parts[0::2])
        parts[1::2] = (" " if line_break else "" for line_break in parts[1::2])
        return whitespace_pattern.sub(" ", "".join(parts)).strip(" ")

    return _map_text(render, element)


def escape_xml(text: ColumnOrName) -> Column:
    """Escape text for XML content, replacing control and XML-invalid characters with spaces."""
    escaped = regexp_replace(text, r"[\p{Cntrl}\uFFFE\uFFFF]", " ")
    for character in "&<>":
        escaped = replace(escaped, lit(character), lit(html.escape(character)))
    return escaped


def _map_text(convert: Callable[[str], str], text: ColumnOrName) -> Column:
    @pandas_udf("string")
    def element_text(batch: pd.Series) -> pd.Series:
        return batch.map(convert, na_action="ignore")

    # Mark the UDF nondeterministic so Catalyst won't inline it into later filters and run it twice.
    return element_text.asNondeterministic()(text)
