"""A lenient HTML parser that builds a minimal element tree for main text extraction."""

import html
import re
from collections import Counter
from collections.abc import Iterator

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "p pre li dt dd address caption figcaption summary".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """article aside blockquote center details dialog div dl fieldset figure footer form header
    hgroup main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)

_TEXT_BREAK_TAGS = BLOCK_TAGS | {"br", "hr"}
_RAW_TEXT_TAGS = "script style title textarea iframe noscript noembed noframes".split()
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
# Omitted from the tree: void tags, document structure tags, and formatting tags (often unclosed).
_IGNORED_TAGS = frozenset(
    """area base br col embed hr img input link meta param source track wbr html head body
    b big em font i s small strike strong tt u""".split()
)
# Open blocks that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("p", *HEADING_TAGS), HEADING_TAGS),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{32,};?")


class Element:
    """An HTML element; ``block`` is its nearest block-level ancestor, or itself if it is a block."""

    def __init__(
        self, number: int, tag: str, attributes: dict, parent: "Element | None"
    ):
        self.number = number
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.block = self if parent is None or tag in BLOCK_TAGS else parent.block
        self.in_link = (
            tag == "a" and "href" in attributes or bool(parent and parent.in_link)
        )


def parse_page(page: str) -> tuple[list[Element], list[list[tuple[Element, str]]]]:
    """Return the elements in document order (root first) and text runs between block boundaries.

    Each run is a list of ``(element, text)`` fragments with character references decoded.
    Missing end tags are inferred and unmatched ones ignored; nesting depth is unlimited.
    """
    current = Element(0, "body", {}, None)
    elements, text_runs, open_tags = [current], [[]], Counter()

    def close_element(tag: str) -> None:
        nonlocal current
        closed_tag = None
        while closed_tag != tag:
            closed_tag, current = current.tag, current.parent
            open_tags[closed_tag] -= 1

    for text, is_end_tag, tag, raw_attrs in _tokenise_html(page):
        if text:
            text_runs[-1].append(
                (current, html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)))
            )
        if tag == "br":
            text_runs[-1].append((current, " "))
        elif tag in _TEXT_BREAK_TAGS and text_runs[-1]:
            text_runs.append([])
        if not tag or tag in _IGNORED_TAGS:
            continue
        if open_tags[tag] and (is_end_tag or tag == "a"):
            close_element(tag)
        if (
            is_end_tag
            or raw_attrs.endswith("/")
            and tag != "a"
            and tag not in BLOCK_TAGS
        ):
            continue
        while tag in BLOCK_TAGS and current.block.tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            close_element(current.block.tag)
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        current = Element(len(elements), tag, attrs, current)
        elements.append(current)
        open_tags[tag] += 1
    return elements, text_runs


def _tokenise_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text; comments, scripts, etc. get an empty tag name."""
    position = 0
    while markup := _MARKUP.search(page, position):
        text, (slash, tag, raw_attrs) = page[position : markup.start()], markup.groups(
            ""
        )
        tag, position = tag.lower(), markup.end()
        if tag in _RAW_TEXT_END_PATTERNS and not slash:
            if not raw_attrs.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
            tag = ""
        yield text, bool(slash), tag, raw_attrs
    yield page[position:], False, "", ""
