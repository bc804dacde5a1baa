"""Main content extraction from web pages by scoring the DOM tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is then penalised by its link density. The highest-scoring
container is selected, along with any siblings that appear to belong to the same article.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillsight.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Element, parse_page
from tillsight.llm.tasks import with_text_columns

_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label map object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Words in class names and ids that indicate boilerplate; _ARTICLE_WORDS indicate main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert aside banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer discussion
    disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply respond share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Prefixes that also indicate boilerplate in concatenated names, such as cookiebar.
_BOILERPLATE_STEM = re.compile(
    "ads?(?=box|by|slot|unit|wrap)|comment(?!a[rt]|ed)|cookie|footer|newsletter|sidebar|sponsor"
    "|nav(?=links|menu)|share(?=bar|box|buttons|daddy|this)"
)
_COMMENT_WORDS = frozenset("comment commentlist comments disqus replies".split())
# Captions that introduce a boilerplate section.
_BOILERPLATE_CAPTION = re.compile(
    r"\W*(?:(?:\d+ |no |reader |recent |user )?comments?|\d+ (?:reply|replies|responses?)"
    r"|(?:add|leave|post) a (?:comment|reply)|join the (?:conversation|discussion)"
    r"|advertisement|sponsored(?: content| links)?|share this(?: \w+)?|most (?:popular|read)"
    r"|(?:popular|recommended|related) (?:articles|links|posts|stories)"
    r"|you (?:may|might) also like)[\W\d]*",
    re.IGNORECASE,
)
_ARTICLE_WORDS = frozenset(
    "article blog body content entry main post story text".split()
)
# Class names such as has-sidebar describe a state, not the element.
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:category|tag)-\S*|(?<![^\s_-])(?:has|no|with|without)[_-]\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMA = re.compile("[,،、，]")

_PROSE_TAGS = PARAGRAPH_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "hgroup",
    "ol",
    "table",
    "ul",
}
_GROUPING_TAGS = frozenset("body center div dl ol section table ul".split())
_CAPTION_TAGS = HEADING_TAGS - {"h1"} | {"div", "p", "section"}
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_PARAGRAPH_LENGTH = 25
_TITLED_SCORE = 4
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_MENU_LINK_DENSITY = 0.6
_MAX_BYLINE_LENGTH = 50
_MAX_NOTICE_LENGTH = 300
_COMMENT_THREAD_WEIGHT = 0.02


class TextBlock(NamedTuple):
    """A run of visible text with its enclosing block element, link count and link text length."""

    element: Element
    text: str
    links: int
    link_chars: int


def extract_main_text(pages: DataFrame, *, html_column: str = "html") -> DataFrame:
    """Add ``text``, the article text of each page, and ``n_chars``, its length in code points.

    Menus, page headers and footers, sidebars, notices, adverts, forms, scripts, hidden elements and
    reader comments are removed; article headings are preserved. Character references are decoded,
    whitespace is collapsed, and blocks are joined with spaces in document order. Ties between
    containers are broken by document order.

    All rows are preserved, including duplicates, and each page is processed independently and in
    full. Null or empty HTML and pages without an article produce an empty string. Malformed markup
    is repaired regardless of length or nesting depth. Empty input produces empty output, and
    existing columns with the two output names are overwritten.
    """
    return with_text_columns(
        pages,
        html_column,
        "text string, n_chars long",
        lambda html_batch: [(text, len(text)) for text in map(main_text, html_batch)],
    )


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    return " ".join(block.text for block in _ParsedPage(html).article())


class _ParsedPage:
    """A parsed page, with per-element features stored in lists indexed by element number."""

    def __init__(self, html: str):
        self.elements, runs = parse_page(html)
        self.names = [_extract_name_words(element) for element in self.elements]
        self.in_article = self._inherited(
            element.tag == "article" for element in self.elements
        )
        self.headlines = self._summed(
            (element, element.tag == "h1") for element in self.elements
        )
        self.headings = self._summed((x, x.tag in HEADING_TAGS) for x in self.elements)
        excluded = self._inherited(self._furniture(runs))
        blocks = (
            _build_text_block(
                [fragment for fragment in run if not excluded[fragment[0].number]]
            )
            for run in runs
        )
        self.blocks = list(self._uncaptioned([block for block in blocks if block]))
        self.chars = self._summed(
            (block.element, len(block.text)) for block in self.blocks
        )
        self.links = self._summed((block.element, block.links) for block in self.blocks)
        self.link_chars = self._summed(
            (block.element, block.link_chars) for block in self.blocks
        )
        self.threads, self.signed_threads = self._threads()

    def article(self) -> list[TextBlock]:
        """Return the blocks of the highest-scoring container and its related siblings.

        Embedded menus, teasers and comment threads with linked bylines are excluded.
        """
        scores = self._points()
        if not any(scores):
            return []
        top_candidate = self.elements[scores.index(max(scores))]
        container = self._whole_container(top_candidate)
        threshold = max(
            _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * scores[top_candidate.number]
        )
        selected = self._inherited(
            element is container
            or element.parent is container.parent
            and self._continues(container, element, scores[element.number] >= threshold)
            for element in self.elements
        )
        excluded = self._inherited(
            selected[x.number]
            and x not in (container, top_candidate)
            and self._is_insert(x)
            for x in self.elements
        )
        keep_mask = [
            include and not exclude for include, exclude in zip(selected, excluded)
        ]
        return [block for block in self.blocks if keep_mask[block.element.number]]

    def _furniture(self, runs: list[list[tuple[Element, str]]]) -> Iterable[bool]:
        """Flag hidden and non-text elements, and boilerplate that does not wrap the main content."""
        fragments = [
            fragment for run in runs for fragment in run if not fragment[0].in_link
        ]
        prose_chars = self._summed(
            (element, len(text.strip())) for element, text in fragments
        )
        landmarks = self._summed(
            (element, self._is_landmark(element)) for element in self.elements
        )
        content_hints = self._summed(
            (element, self._is_named(element)) for element in self.elements
        )
        articles = (
            x.number
            for x in self.elements
            if x.tag == "article" and self._is_landmark(x)
        )
        first_article = next(articles, len(self.elements))
        for element in self.elements:
            idx = element.number
            role = element.attributes.get("role", "").lower()
            markers = self.names[idx] & _BOILERPLATE_WORDS | _BOILERPLATE_TAGS & {
                element.tag
            }
            markers |= _BOILERPLATE_ROLES & {role}
            if self.in_article[idx] or self.names[idx] & {"article", "entry", "post"}:
                markers -= {"header"}
            if element.tag == "article" and self.in_article[element.parent.number]:
                markers |= {"nested"}
            ratio = prose_chars[idx] / max(prose_chars[0], 1)
            is_wrapper = (
                self.headlines[idx]
                and ratio > 0.5
                or content_hints[idx]
                and ratio > 0.9
            )
            is_wrapper = (
                landmarks[idx]
                or is_wrapper
                and not markers & {"header", "masthead", "banner"}
            )
            is_wrapper = (
                is_wrapper
                or markers == {"form"}
                and ratio > 0.9
                and prose_chars[idx] > _MAX_NOTICE_LENGTH
            )
            if markers & _COMMENT_WORDS and not self.names[idx] & _ARTICLE_WORDS:
                is_wrapper = is_wrapper and idx <= first_article
            yield _is_hidden_or_non_text(element) or bool(markers) and not is_wrapper

    def _uncaptioned(self, blocks: list[TextBlock]) -> Iterator[TextBlock]:
        """Filter out boilerplate captions such as "3 comments" and the sections they introduce.

        A heading's section runs to the end of its container or the next heading of the same or a
        higher level. A non-heading caption applies only to a small container that starts with it.
        A section is preserved if it may be the article itself, that is, it contains most of the
        page's text and no paragraph precedes it.
        """
        if not any(map(_is_boilerplate_caption, blocks)):
            yield from blocks
            return
        char_counts = self._summed((block.element, len(block.text)) for block in blocks)
        subtree_sizes = self._summed((element, 1) for element in self.elements)
        idx, follows_prose = 0, False
        while idx < len(blocks):
            block, idx = blocks[idx], idx + 1
            container = block.element
            is_heading = block.element.tag in HEADING_TAGS
            if not _is_boilerplate_caption(block):
                prose_chars = len(block.text) - block.link_chars
                follows_prose |= not is_heading and prose_chars > _MAX_BYLINE_LENGTH
                yield block
                continue
            while container.parent and char_counts[container.number] == len(block.text):
                container = container.parent
            subtree = range(
                container.number, container.number + subtree_sizes[container.number]
            )
            is_first_block = idx == 1 or blocks[idx - 2].element.number not in subtree
            if (
                is_heading
                or is_first_block
                and char_counts[container.number] <= _MAX_NOTICE_LENGTH
            ):
                end = _find_section_end(
                    blocks, idx, subtree, block.element.tag if is_heading else "h1"
                )
                is_minor = (
                    2 * sum(len(x.text) for x in blocks[idx:end]) < char_counts[0]
                )
                if is_minor or is_heading and follows_prose:
                    idx = end

    def _is_landmark(self, element: Element) -> bool:
        markers = {
            element.tag,
            element.attributes.get("role"),
            element.attributes.get("itemprop"),
        }
        is_titled_article = (
            element.tag == "article" and self.headlines[element.number] > 0
        )
        return is_titled_article or bool(markers & {"main", "articleBody"})

    def _is_named(self, element: Element) -> bool:
        """Return whether the markup unambiguously identifies the element as article content."""
        names = self.names[element.number]
        has_article_name = (
            bool(names & _ARTICLE_WORDS) and not names & _BOILERPLATE_WORDS
        )
        return (
            has_article_name or element.tag == "article" or self._is_landmark(element)
        )

    def _threads(self) -> list[list[bool]]:
        """Return per-element flags for comment threads, and for threads with linked bylines.

        A thread consists mostly of posts: containers that start with a short non-heading byline
        followed by more text. This detects reader comments that have no identifying class or id.
        """
        first_blocks = {}
        for block in self.blocks:
            element = block.element
            while element.parent and element not in first_blocks:
                first_blocks[element], element = block, element.parent
        posts = [
            element
            for element, (block_element, text, *_) in first_blocks.items()
            if element.tag in ("div", "li", "section")
            and block_element.tag not in HEADING_TAGS
            if len(text) < min(_MAX_BYLINE_LENGTH, self.chars[element.number] / 2)
            if text[-1] not in ".!?"
        ]

        def flag_threads(candidates: list[Element]) -> list[bool]:
            count = Counter(post.parent for post in candidates)
            chars = Counter()
            for post in candidates:
                chars[post.parent] += self.chars[post.number]
            return [
                count[x] > 1 and chars[x] > 0.7 * self.chars[x.number]
                for x in self.elements
            ]

        linked_posts = [
            post for post in posts if first_blocks[post].links and post.tag != "li"
        ]
        return [flag_threads(posts), flag_threads(linked_posts)]

    def _points(self) -> list[float]:
        scores = [0.0] * len(self.elements)
        features = zip(self.threads, self.headlines)
        in_thread = self._inherited(
            is_thread and not has_title for is_thread, has_title in features
        )
        for element, text, _, link_chars in self.blocks:
            block_score = 1 + len(_COMMA.findall(text)) + min(len(text) / 100, 3)
            if len(text) < _MIN_PARAGRAPH_LENGTH or element.tag in HEADING_TAGS:
                block_score = min(len(text) / 100, 1)
            if in_thread[element.number]:
                block_score *= _COMMENT_THREAD_WEIGHT
            while element.tag in _PROSE_TAGS:
                element = element.parent
            for weight in _ANCESTOR_SCORE_WEIGHTS:
                scores[element.number] += (
                    weight * block_score * (1 - link_chars / len(text))
                )
                if not (element := element.parent):
                    break
        for title in (element for element in self.elements if element.tag == "h1"):
            # Apply a minimum score so even a short article with an h1 outranks an unrelated notice.
            if 0 < self.chars[title.number] < self.chars[title.parent.number]:
                scores[title.parent.number] = max(
                    scores[title.parent.number], _TITLED_SCORE
                )
        for element in self.elements[1:]:
            is_content = self._is_named(element) or self.in_article[element.number]
            scores[element.number] *= (1 + is_content) * (
                1.5 if self.headlines[element.number] else 1
            )
        return [
            score * (1 - self._link_density(x))
            for score, x in zip(scores, self.elements)
        ]

    def _whole_container(self, element: Element) -> Element:
        """Expand a candidate to its enclosing article element, or to wrappers that add no text."""
        while self.in_article[element.number] and element.tag != "article":
            element = element.parent
        while (
            element.parent
            and self.chars[element.parent.number] == self.chars[element.number]
        ):
            if element.tag in ("article", "main"):
                break
            element = element.parent
        return element

    def _continues(
        self, container: Element, sibling: Element, meets_threshold: bool
    ) -> bool:
        """Return whether a sibling of the selected container belongs to the same article."""
        css_class = container.attributes.get("class")
        same_markup = (
            sibling.tag == container.tag
            and sibling.attributes.get("class") == css_class
        )
        if container.tag in ("article", "main"):
            return same_markup and meets_threshold
        is_title = (
            self.headlines[sibling.number] and not self.headlines[container.number]
        )
        is_body = (
            same_markup
            and bool(css_class or container.tag == "section")
            or sibling.tag in _PROSE_TAGS
        )
        return (
            meets_threshold
            or bool(is_title or is_body)
            and self._link_density(sibling) < 0.5
        )

    def _is_insert(self, element: Element) -> bool:
        is_link_group = element.tag in _GROUPING_TAGS and self.links[element.number] > 1
        is_menu = is_link_group and self._link_density(element) > _MENU_LINK_DENSITY
        is_teaser = element.tag == "div" and self._link_density(element) == 1
        is_teaser = is_teaser and not self.headings[element.number]
        return is_menu or is_teaser or self.signed_threads[element.number]

    def _link_density(self, element: Element) -> float:
        return self.link_chars[element.number] / max(self.chars[element.number], 1)

    def _summed(self, values: Iterable[tuple[Element, int]]) -> list[int]:
        """Sum the values over each element's subtree, including the element itself."""
        totals = [0] * len(self.elements)
        for element, value in values:
            totals[element.number] += value
        for element in self.elements[:0:-1]:
            totals[element.parent.number] += totals[element.number]
        return totals

    def _inherited(self, flags: Iterable[bool]) -> list[bool]:
        """Propagate each element's flag to all of its descendants."""
        flags = list(flags)
        for element in self.elements[1:]:
            flags[element.number] = (
                flags[element.number] or flags[element.parent.number]
            )
        return flags


def _extract_name_words(element: Element) -> set[str]:
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}"
    words = {word.lower() for word in _NAME_WORD.findall(_STATE_CLASS.sub("", names))}
    return words | {stem[0] for stem in map(_BOILERPLATE_STEM.match, words) if stem}


def _is_boilerplate_caption(block: TextBlock) -> bool:
    is_short = (
        block.element.tag in _CAPTION_TAGS and len(block.text) < _MAX_BYLINE_LENGTH
    )
    return is_short and bool(_BOILERPLATE_CAPTION.fullmatch(block.text))


def _find_section_end(
    blocks: list[TextBlock], start: int, subtree: range, level: str
) -> int:
    """Return the exclusive end index of the section beginning at ``start``.

    The section ends at the first block outside ``subtree`` or heading of ``level`` or higher.
    """
    for idx in range(start, len(blocks)):
        element = blocks[idx].element
        if (
            element.number not in subtree
            or element.tag in HEADING_TAGS
            and element.tag <= level
        ):
            return idx
    return len(blocks)


def _is_hidden_or_non_text(element: Element) -> bool:
    attributes = element.attributes
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    hidden_by_style = "style" in attributes and bool(
        _INVISIBLE_STYLE.search(attributes["style"])
    )
    return hidden or hidden_by_style or element.tag in _NON_TEXT_TAGS


def _build_text_block(fragments: list[tuple[Element, str]]) -> TextBlock | None:
    text = " ".join("".join(part for _, part in fragments).split())
    if not text:
        return None
    link_lengths = [
        len(" ".join(part.split())) for element, part in fragments if element.in_link
    ]
    is_link_only = link_lengths and not any(
        part.strip() for x, part in fragments if not x.in_link
    )
    link_chars = len(text) if is_link_only else sum(link_lengths)
    return TextBlock(
        fragments[0][0].block, text, sum(map(bool, link_lengths)), link_chars
    )
