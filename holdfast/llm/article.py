"""Extract a page's main article, given which of its subtrees recur on other pages of the same site."""

from collections import Counter
from collections.abc import Callable, Collection
from itertools import groupby
from operator import attrgetter

from holdfast.llm.html_tree import (
    CONTENT,
    FURNITURE,
    HEADER,
    NAMED_FURNITURE,
    PROSE_TAGS,
    Element,
    Page,
    TextRun,
)

# Per-character weights of recurring and site-wide text when scoring article candidates. Other text has weight 1.
_RECURRING_WEIGHT = 0.02
_SITE_WIDE_WEIGHT = 0.0001
# Minimum fraction of the page-specific text an element must contain to qualify as the article, with and without a
# marker (a headline or an `<article>` tag).
_MIN_MARKED_SHARE = 0.2
_MIN_UNMARKED_SHARE = 0.6
# Minimum link count and link density (fraction of text inside links) to classify a list or container as a menu.
_MENU_MIN_LINKS = 3
_MENU_LINK_DENSITY = 0.8


def extract_article_text(
    page: Page, recurring: Collection[int], site_wide: Collection[int]
) -> str:
    """Return the article text, one block per line. `recurring` and its subset `site_wide` contain element numbers.

    Locates the article by its non-recurring text and drops everything outside it. Within the article, removes
    site-wide subtrees, recurring containers and elements marked up as boilerplate. Paragraphs shared by only some
    pages, such as quotations or licences, are kept. If template removal would empty a clearly marked article, it is
    assumed to be the site's only article and is kept.
    """
    is_boilerplate = _boilerplate_mask(page)
    is_recurring = _match_self_or_ancestor(
        page, lambda element: element.number in recurring
    )
    is_site_wide = _match_self_or_ancestor(
        page, lambda element: element.number in site_wide
    )
    in_header = _match_self_or_ancestor(page, lambda element: element.role == HEADER)

    def compute_run_weight(run: TextRun) -> float:
        index = run.element.number
        if is_boilerplate[index] or (in_header[index] and run.element.tag != "h1"):
            return 0
        char_weight = (
            _SITE_WIDE_WEIGHT
            if is_site_wide[index]
            else _RECURRING_WEIGHT if is_recurring[index] else 1
        )
        return len(run.text.strip()) * char_weight

    weights = _subtree_sums(page, compute_run_weight)
    # Signatures of elements with page-specific text. Siblings with the same signature are also treated as content.
    content_signatures = Counter(
        _element_signature(e)
        for e in page.elements
        if weights[e.number] and not is_recurring[e.number]
    )
    article = _find_article(page, weights, content_signatures)

    def is_template(element: Element) -> bool:
        if element.number not in recurring or element.holds(article):
            return False
        is_widget = (
            element.tag not in PROSE_TAGS
            and not content_signatures[_element_signature(element)]
        )
        return element.number in site_wide or (
            is_widget and not is_recurring[article.number]
        )

    in_template = _match_self_or_ancestor(page, is_template)
    is_whole_page = article.tag in ("", "body")
    runs = [
        run
        for run in page.runs
        if article.holds(run.element)
        and not is_boilerplate[run.element.number]
        and not (
            in_header[run.element.number] and (is_whole_page or run.element.tag != "h1")
        )
    ]
    content_text = _render_lines(
        [run for run in runs if not in_template[run.element.number]]
    )
    is_marked_article = article.role == CONTENT or (
        not is_whole_page and any(run.element.tag == "h1" for run in runs)
    )
    return content_text or (_render_lines(runs) if is_marked_article else "")


def _boilerplate_mask(page: Page) -> list[bool]:
    """Return a mask, indexed by element number, of elements marked up as boilerplate and their descendants."""
    chars = _subtree_sums(page, lambda run: len(run.text.strip()))
    link_chars = _subtree_sums(page, lambda run: len(run.text.strip()) * run.is_link)
    link_counts = _subtree_sums(page, attrgetter("is_link"))
    contains_main, contains_article, contains_headline = (
        _elements_containing_tag(page, tag) for tag in ("main", "article", "h1")
    )

    def is_boilerplate(element: Element) -> bool:
        index = element.number
        if element.role == NAMED_FURNITURE:
            # Some sites wrap the whole page in a form, or in a container that is named after its sidebar.
            has_primary_content = (
                index in contains_article
                or 2 * (chars[index] - link_chars[index]) > chars[0] - link_chars[0]
            )
            return not (
                index in contains_main
                or (index in contains_headline and has_primary_content)
            )
        is_menu = (
            link_counts[index] >= _MENU_MIN_LINKS
            and link_chars[index] >= _MENU_LINK_DENSITY * chars[index]
        )
        is_menu_candidate = (
            element.tag in ("ul", "ol", "div", "section", "td")
            and index not in contains_headline
        )
        return element.role == FURNITURE or (is_menu and is_menu_candidate)

    return _match_self_or_ancestor(page, is_boilerplate)


def _find_article(
    page: Page, weights: list[float], content_signatures: Counter
) -> Element:
    """Return the article's root element.

    Prefers the highest-weighted `<article>`. Falls back to the smallest element that contains the headline or longest
    block and meets the weight threshold.
    """

    def get_weight(element: Element) -> float:
        return weights[element.number]

    def find_highest_weighted(tag: str) -> Element | None:
        return max(
            (e for e in page.elements if e.tag == tag and get_weight(e)),
            key=get_weight,
            default=None,
        )

    root = page.elements[0]
    headline = find_highest_weighted("h1")
    article = find_highest_weighted("article")
    if article and (
        (headline and article.holds(headline))
        or get_weight(article) >= _MIN_MARKED_SHARE * get_weight(root)
    ):
        return article
    if headline and get_weight(headline) >= 1:
        element, min_weight = headline.parent, get_weight(
            headline
        ) + _MIN_MARKED_SHARE * (get_weight(root) - get_weight(headline))
    else:
        element, min_weight = _find_longest_block_container(
            page, weights
        ), _MIN_UNMARKED_SHARE * get_weight(root)
    while element.parent and element.role != CONTENT:
        is_fragment = content_signatures[_element_signature(element)] > 1 and (
            element.classes or element.tag == "section"
        )
        if (
            get_weight(element) >= min_weight
            and not is_fragment
            and _is_container(element)
        ):
            break
        element = element.parent
    return element


def _find_longest_block_container(page: Page, weights: list[float]) -> Element:
    """Return the parent of the element with the most direct text, or that element if `<br>` splits it into blocks."""
    direct_weights = list(weights)
    for element in page.elements[1:]:
        direct_weights[element.parent.number] -= weights[element.number]
    longest = max(page.elements, key=lambda element: direct_weights[element.number])
    lines = {
        run.line for run in page.runs if run.element is longest and run.text.strip()
    }
    return (
        longest
        if not longest.parent or (len(lines) > 1 and _is_container(longest))
        else longest.parent
    )


def _is_container(element: Element) -> bool:
    """Return whether the element is a container. Includes table cells, since older sites use table-based layouts."""
    return element.tag not in PROSE_TAGS or element.tag == "td"


def _element_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.classes


def _match_self_or_ancestor(
    page: Page, predicate: Callable[[Element], bool]
) -> list[bool]:
    """Return a mask, indexed by element number, of whether each element or any ancestor matches `predicate`."""
    mask: list[bool] = []
    for element in page.elements:
        mask.append(
            bool(element.parent and mask[element.parent.number]) or predicate(element)
        )
    return mask


def _elements_containing_tag(page: Page, tag: str) -> set[int]:
    """Return the element numbers of all elements with this tag and their ancestors."""
    indices = set()
    for element in reversed(page.elements):
        if element.tag == tag or element.number in indices:
            indices.update((element.number, (element.parent or element).number))
    return indices


def _subtree_sums(page: Page, value_func: Callable[[TextRun], float]) -> list[float]:
    """Return the sum of `value_func` over the text runs in each subtree, indexed by element number."""
    sums = [0.0] * len(page.elements)
    for run in page.runs:
        sums[run.element.number] += value_func(run)
    for element in reversed(page.elements[1:]):
        sums[element.parent.number] += sums[element.number]
    return sums


def _render_lines(runs: list[TextRun]) -> str:
    blocks = (
        "".join(run.text for run in block).split()
        for _, block in groupby(runs, attrgetter("line"))
    )
    return "\n".join(" ".join(words) for words in blocks if words)
