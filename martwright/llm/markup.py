"""Tokenize HTML into tags and text in linear time, even when the markup is malformed.

The standard library's parser rescans the rest of the page for each unterminated tag, so one
malformed page could stall a task for hours. Here, as in browsers, an unterminated tag or comment
extends to the end of the page.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<slash>/?) (?P<name>[a-zA-Z][^\s/>]*)
        (?P<rest>(?: [^>=]+ | =\s*"[^"]*"? | =\s*'[^']*'? | = )*) >?
      | !-- (?: -?> | .*? (?: --!?> | \Z ) )
      | [!?/] [^>]* >?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII
)
# These elements contain neither markup nor readable text, so skip ahead to their end tag.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]", re.ASCII | re.IGNORECASE)
    for name in "iframe noembed noframes script style textarea title".split()
}
# Truncate to eight digits: already out of Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class StartTag(NamedTuple):
    """A start tag. Names are lowercased, and duplicate attributes keep their first value."""

    name: str
    attributes: dict[str, str]


class EndTag(NamedTuple):
    """An end tag, also emitted after the start tag of a self-closing element."""

    name: str


def tokenize_html(html: str) -> Iterator[StartTag | EndTag | str]:
    """Yield tags and decoded text in order, skipping comments, declarations, scripts and styles."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield _decode_entities(html[pos : match.start()])
        pos = match.end()
        slash, name, attribute_text = match.groups()
        if not name:
            continue
        name = name.lower()
        if not slash:
            yield StartTag(name, _parse_attributes(attribute_text))
        if slash or _is_self_closing(attribute_text):
            yield EndTag(name)
        elif name in _RAW_TEXT_END_PATTERNS:
            end_match = _RAW_TEXT_END_PATTERNS[name].search(html, pos)
            pos = end_match.start() if end_match else len(html)
    yield _decode_entities(html[pos:])


def _parse_attributes(attribute_text: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(attribute_text))
    }


def _is_self_closing(attribute_text: str) -> bool:
    """Check for a trailing slash, unless it ends an unquoted value as in ``<a href=/news/>``."""
    return attribute_text.endswith("/") and not attribute_text[-2:-1].strip(
        "\"' \t\n\f\r"
    )


def _decode_entities(text: str) -> str:
    return (
        unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
