"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is then discounted by its link density. The top-scoring
container is kept, along with any siblings that appear to continue the content.
"""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column

from lakeferry.functions.columns import ColumnOrName
from lakeferry.llm.html_tree import HEADINGS, Element, Page
from lakeferry.llm.steps import make_text_udf

# Tags, ARIA roles and class/id keywords that identify boilerplate, comments and content.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs consent
    cookie cookies copyright footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related share sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Prose elements pass their full score to their container and are never containers themselves.
_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_CONTENT_BONUS = 25
_SIBLING_SHARE, _MIN_SIBLING_SCORE = 0.2, 6
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.5


def extract_main_text(html: ColumnOrName) -> Column:
    """Extract a page's article text, with whitespace collapsed and blank lines between blocks.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Null, empty and textless pages return an empty string, and malformed markup is
    parsed on a best-effort basis. Rows are processed independently, so duplicate rows and other
    columns don't affect the result.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            (_ScoredPage(html).article() for html in pages.to_pylist()), pa.string()
        )

    return make_text_udf(extract_batch, "string")(html)


class _ScoredPage:
    """A parsed page with per-element statistics, stored in lists indexed by `Element.number`."""

    def __init__(self, html: str):
        page = Page(html)
        self._elements = page.elements
        self._attributes = [element.attributes() for element in page.elements]
        self._names = list(map(_name_words, self._attributes))
        self._is_content = [
            element.tag in ("article", "main") or not names.isdisjoint(_CONTENT_WORDS)
            for element, names in zip(page.elements, self._names)
        ]
        pruned = self._within(self._furniture(page.blocks))
        blocks = (
            [(text, e) for text, e in block if not pruned[e.number]]
            for block in page.blocks
        )
        self._blocks = [block for block in blocks if block]
        self._plain_chars = self._chars(self._blocks, in_link=False)
        self._link_chars = self._chars(self._blocks, in_link=True)

    def article(self) -> str:
        paragraphs = [
            (text, block[0][1].block)
            for block in self._blocks
            if (text := " ".join("".join(fragment for fragment, _ in block).split()))
        ]
        content_roots = self._best_with_siblings(self._scores(paragraphs))
        in_content = self._within(content_roots)
        nested = (
            element
            for element in self._elements[1:]
            if in_content[element.parent.number]
        )
        in_menu = self._within(filter(self._is_link_list, nested))
        return "\n\n".join(
            text
            for text, e in paragraphs
            if in_content[e.number] and not in_menu[e.number]
        )

    def _furniture(self, blocks: list) -> Iterator[Element]:
        """Yield boilerplate elements, except forms or layout containers that wrap the article."""
        char_counts = self._chars(blocks, in_link=False)
        hints = [
            content or e.tag == "h1"
            for e, content in zip(self._elements, self._is_content)
        ]
        subtree_hints = self._summed_upwards(hints)
        in_article = self._within(
            e for e in self._elements if e.tag in ("article", "main")
        )
        for element, attributes, names in zip(
            self._elements, self._attributes, self._names
        ):
            index = element.number
            keep_header = in_article[index] and names & _BOILERPLATE_WORDS <= {"header"}
            if element.tag in ("html", "body", "main"):
                continue
            if (
                _is_non_content(element, attributes)
                or element.tag == "header"
                and not keep_header
            ):
                yield element
            elif names & _COMMENT_WORDS and names.isdisjoint(("has", "with", "no")):
                yield element
            elif (
                element.tag == "form" or names & _BOILERPLATE_WORDS and not keep_header
            ):
                has_content = (
                    subtree_hints[index] > hints[index] or element.tag == "article"
                )
                if not (has_content and 2 * char_counts[index] > char_counts[0]):
                    yield element

    def _scores(self, paragraphs: list[tuple[str, Element]]) -> dict[Element, float]:
        containers = [self._elements[0]]
        for element in self._elements[1:]:
            is_container = element.block is element and element.tag not in _PROSE_TAGS
            containers.append(
                element if is_container else containers[element.parent.number]
            )

        scores: dict[Element, float] = {}
        for text, block_element in paragraphs:
            score = _score_text(text)
            container = containers[block_element.number]
            for weight in _ANCESTOR_WEIGHTS:
                scores[container] = scores.get(container, 0) + weight * score
                if container.parent is None:
                    break
                container = containers[container.parent.number]
        for container, score in scores.items():
            bonus = (
                _CONTENT_BONUS * min(score, 1)
                if self._is_content[container.number]
                else 0
            )
            scores[container] = (score + bonus) * (1 - self._link_density(container))
        return scores

    def _best_with_siblings(self, scores: dict[Element, float]) -> list[Element]:
        """Select the top-scoring container and its related siblings.

        Ties go to the first container. An enclosing <article> is always selected in full.
        """
        best = max(scores, key=scores.get, default=None)
        if best is None or scores[best] <= 0:
            return []
        if article := next(
            (e for e in _iter_self_and_ancestors(best) if e.tag == "article"), None
        ):
            return [article]

        threshold = _SIBLING_SHARE * (
            scores[best] - _CONTENT_BONUS * self._is_content[best.number]
        )
        char_counts = self._plain_chars
        while (
            best.parent and char_counts[best.parent.number] == char_counts[best.number]
        ):
            best = best.parent
        subtree_max = self._summed_upwards(
            [scores.get(e, 0) for e in self._elements], max
        )

        def is_continuation(sibling: Element) -> bool:
            if self._link_density(sibling) >= _PROSE_LINK_DENSITY:
                return False
            if sibling.tag in _PROSE_TAGS or sibling.tag == "table":
                return True
            names = self._names[sibling.number]
            names_match = bool(names) and names == self._names[best.number]
            return names_match or subtree_max[sibling.number] >= max(
                threshold, _MIN_SIBLING_SCORE
            )

        siblings = (
            element for element in self._elements if element.parent is best.parent
        )
        return [
            e
            for e in siblings
            if e is best or best.tag != "main" and is_continuation(e)
        ]

    def _is_link_list(self, element: Element) -> bool:
        is_group = element.tag in ("div", "ol", "section", "table", "ul")
        return is_group and self._link_density(element) > _MENU_LINK_DENSITY

    def _link_density(self, element: Element) -> float:
        link_chars = self._link_chars[element.number]
        return link_chars / max(link_chars + self._plain_chars[element.number], 1)

    def _chars(self, blocks: list, in_link: bool) -> list[int]:
        """Count the link or non-link characters in each element's subtree, per `in_link`."""
        char_counts = [0] * len(self._elements)
        for block in blocks:
            for text, element in block:
                if element.in_link == in_link:
                    char_counts[element.number] += len(text.strip())
        return self._summed_upwards(char_counts)

    def _summed_upwards(self, values: list, combine=lambda a, b: a + b) -> list:
        totals = list(values)
        for element in reversed(self._elements[1:]):
            parent_index = element.parent.number
            totals[parent_index] = combine(totals[parent_index], totals[element.number])
        return totals

    def _within(self, roots: Iterable[Element]) -> list[bool]:
        """Return a per-element mask marking `roots` and their descendants."""
        mask = [False] * len(self._elements)
        for root in roots:
            mask[root.number] = True
        for element in self._elements[1:]:
            mask[element.number] |= mask[element.parent.number]
        return mask


def _score_text(text: str) -> float:
    commas = sum(map(text.count, ",，、،"))
    return min(len(text) / _FULL_PARAGRAPH_CHARS, 1) + commas + min(len(text) / 100, 3)


def _name_words(attributes: dict[str, str]) -> frozenset[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    return frozenset(map(str.lower, _NAME_WORD.findall(names)))


def _is_non_content(element: Element, attributes: dict[str, str]) -> bool:
    return (
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent
