"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a tag path from the root, and that path has a lot of text and punctuation per node. Menus,
notices and comments have little, or spread it across many parents (based on Wu, Li, Hu and Wu, "Web news extraction
via path ratios", CIKM 2013). For each page:

1. Sum the non-link text length and punctuation per path, and fuse the two ratios into one score.
2. Weight the scores using markup hints: exclude boilerplate (``nav``, ``comments``) and boost text near the headline.
3. Smooth the scores across blocks in the same container, so that headings, lists and quotes stay with the body text.
4. Keep the blocks that reach at least half of the maximum score.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, takewhile

from pyspark.sql import DataFrame

from millrace.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from millrace.llm.slabs import with_text_columns
from millrace.llm.words import to_strings

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog discussion foot footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo recommended related replies reply respond share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Names such as ``has-comments`` describe the article or the page layout, so they do not indicate boilerplate.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]|(?:article|entry|post|story)[-_]+head)\S*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")

# Elements that contain paragraphs but are not paragraphs themselves.
_CONTAINERS = frozenset("article body center div form main section td".split())

_HINT_WEIGHT = 4.0
_THRESHOLD = 0.5
_MAX_LINK_DENSITY = 0.7

# A headline can precede its body text by this many blocks. In between, a minimum length separates leads from bylines.
_MAX_PREAMBLE_BLOCKS = 4
_MIN_LEAD_CHARS = 80

# Scores keyed by block index within the page.
_Scores = dict[int, float]


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article blocks in document order, one per line. Requires no shuffle.

    Character references are decoded and whitespace is collapsed. Malformed markup is parsed on a best-effort basis.
    The text is empty if the page is null or contains only boilerplate.
    """
    return with_text_columns(
        pages,
        html,
        lambda chunk: [list(map(main_text, to_strings(chunk)))],
        "text string",
    )


def main_text(html: str) -> str:
    """Extract the main text of a single page. See ``extract_main_text``."""
    blocks, elements = parse_blocks(html)
    boilerplate = _find_boilerplate(blocks, elements)
    candidates = [
        index for index, block in enumerate(blocks) if block.element not in boilerplate
    ]
    scores = _score_blocks_by_path(
        blocks,
        _assign_tag_path_ids(elements),
        _compute_block_weights(blocks, candidates, elements),
    )
    threshold = _THRESHOLD * max(scores.values(), default=0)
    smoothed = _smooth_scores(blocks, scores)
    return "\n".join(
        blocks[index].text
        for index in sorted(smoothed)
        if smoothed[index] >= threshold > 0
    )


def _assign_tag_path_ids(elements: Sequence[Element]) -> dict[Element, int]:
    """Map each element to an id for its tag path from the root. Containers are also distinguished by class."""
    ids_by_key, path_ids = {}, {}
    for element in elements:
        key = (
            path_ids.get(element.parent),
            element.tag,
            element.tag in _CONTAINERS and element.attributes.get("class"),
        )
        path_ids[element] = ids_by_key.setdefault(key, len(ids_by_key))
    return path_ids


def _score_blocks_by_path(
    blocks: Sequence[Block],
    path_ids: Mapping[Element, int],
    weights: Mapping[int, float],
) -> _Scores:
    """Group the weighted blocks by tag path and weight, and assign each block its group's score."""
    groups, scores = defaultdict(list), {}
    for index, weight in weights.items():
        groups[path_ids[blocks[index].element], weight].append(index)
    for (_, weight), indices in groups.items():
        scores |= dict.fromkeys(
            indices, weight * _fused_ratio([blocks[index] for index in indices])
        )
    return scores


def _smooth_scores(blocks: Sequence[Block], scores: _Scores) -> _Scores:
    """Propagate the maximum score of each article or container to its content and preamble blocks."""
    max_scores = defaultdict(float)
    smoothed = dict(scores)
    for index, score in scores.items():
        container = _find_container(blocks[index].element)
        scope = next(filter(_is_article, container.lineage()), container)
        max_scores[scope] = max(max_scores[scope], score)
    for scope, score in max_scores.items():
        content_indices = [
            index
            for index in range(scope.start, scope.end)
            if _is_content_block(blocks[index], scope)
        ]
        for index in filter(
            scores.__contains__, content_indices + _find_preamble(blocks, scope)
        ):
            smoothed[index] = max(smoothed[index], score)
    return smoothed


def _fused_ratio(blocks: Sequence[Block]) -> float:
    """Return the geometric mean of a path's text length and punctuation, normalized by node and container counts."""
    text_length = sum(len(block.text) - block.linked for block in blocks)
    punctuation = sum(
        len(_PUNCTUATION.findall(block.text)) * (1 - block.linked / len(block.text))
        for block in blocks
    )
    normalizer = math.sqrt(
        len(blocks) * len({_find_container(block.element) for block in blocks})
    )
    return math.sqrt(text_length / normalizer * (punctuation + 1) / normalizer)


def _find_container(element: Element) -> Element:
    """Return the nearest paragraph container. A ``div`` wrapping a single text block counts as a paragraph."""
    if element.tag == "div" and element.end - element.start == 1:
        element = element.parent
    return next(node for node in element.lineage() if node.tag in _CONTAINERS)


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _find_boilerplate(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> set[Element]:
    """Return the elements marked as boilerplate, including their descendants.

    A form or a class such as ``sidebar-layout`` may wrap the whole page. An element is treated as a page wrapper, and
    its markers are ignored, if it contains the main element, or the first headline and most of the text.
    """
    offsets = list(accumulate((len(block.text) for block in blocks), initial=0))
    main_ancestors = next(
        (set(element.lineage()) for element in elements if _is_main(element)), set()
    )
    headline_ancestors = next(
        (set(element.lineage()) for element in elements if element.tag == "h1"), set()
    )
    boilerplate = set()
    for element in elements[1:]:
        markers = _get_boilerplate_markers(element)
        if element in headline_ancestors and element.tag not in _BOILERPLATE_TAGS:
            if (
                _is_article(element)
                or 2 * (offsets[element.end] - offsets[element.start]) > offsets[-1]
            ):
                markers = set()
        if markers == {"header"} and any(
            _is_article(node) or _is_main(node) for node in element.lineage()
        ):
            markers = set()
        if element.parent in boilerplate or markers and element not in main_ancestors:
            boilerplate.add(element)
    return boilerplate


def _get_boilerplate_markers(element: Element) -> set[str]:
    markers = (
        {element.tag}
        if element.tag in _BOILERPLATE_TAGS or element.tag == "form"
        else set()
    )
    if attributes := element.attributes:
        names = _DESCRIPTIVE_NAME.sub(
            "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        )
        if element.tag not in HEADING_TAGS:
            markers |= _BOILERPLATE_WORDS.intersection(
                word.lower() for word in _NAME_WORD.findall(names)
            )
        if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
            markers.add("hidden")
    return markers


def _compute_block_weights(
    blocks: Sequence[Block], candidates: Sequence[int], elements: Sequence[Element]
) -> dict[int, float]:
    """Return a markup-based weight for each block that may belong to the article, keyed by block index.

    If an article element contains the only headline plus other text, only its blocks are returned. Otherwise, blocks
    are boosted inside an article or main element, and again inside the smallest element that contains both the
    headline and other text.
    """
    headlines = [
        blocks[index].element
        for index in candidates
        if blocks[index].element.tag == "h1"
    ]
    if len(headlines) == 1:
        article = next(filter(_is_article, headlines[0].lineage()), None)
        if article and article.end - article.start > 1:
            return {
                index: 1.0
                for index in candidates
                if article.start <= index < article.end
            }

    boosted = set()
    for element in elements:
        if element.parent in boosted or _is_article(element) or _is_main(element):
            boosted.add(element)
    ancestors = (
        node
        for headline in headlines[-1:]
        for node in headline.lineage()
        if node.end - node.start > 2
    )
    headline_scope = next(ancestors, elements[0])
    return {
        index: _HINT_WEIGHT
        ** (
            (blocks[index].element in boosted)
            + (headline_scope.start <= index < headline_scope.end)
        )
        for index in candidates
    }


def _is_content_block(block: Block, scope: Element) -> bool:
    """Return whether the block counts as content of ``scope``.

    Blocks with high link density are excluded, except for headlines. Unless ``scope`` is an article, so are blocks
    with their own ``div`` and, if ``scope`` is the body, blocks in any nested container.
    """
    element = block.element
    if block.linked > _MAX_LINK_DENSITY * len(block.text) and element.tag != "h1":
        return False
    if element is scope or _is_article(scope):
        return True
    return element.tag != "div" and (
        scope.parent is not None or _find_container(element) is scope
    )


def _find_preamble(blocks: Sequence[Block], scope: Element) -> list[int]:
    """Return the indices of the headline and lead preceding a container that does not start with a headline.

    Falls back to the headings immediately before the container if no headline is found.
    """
    if blocks[scope.start].element.tag == "h1":
        return []
    preceding = range(
        scope.start - 1, max(scope.start - _MAX_PREAMBLE_BLOCKS, 0) - 1, -1
    )
    headings = [
        index for index in preceding if blocks[index].element.tag in HEADING_TAGS
    ]
    headline = next(
        (index for index in headings if blocks[index].element.tag == "h1"), None
    )
    if headline is None:
        return list(takewhile(headings.__contains__, preceding))
    leads = [
        index
        for index in preceding
        if len(blocks[index].text) - blocks[index].linked >= _MIN_LEAD_CHARS
    ]
    return [index for index in headings + leads if index >= headline]
