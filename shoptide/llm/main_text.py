"""Extract the main text of a web page using tag path ratios.

An article's paragraphs share a tag path from the root, and that path contains long, punctuated
text. Text length and punctuation counts are aggregated per path, converted to ratios and combined
into a single score. Smoothing over the DOM tree propagates scores from prose to nearby headings,
lists and short paragraphs, and a threshold selects the blocks. See Wu et al., "Web News Extraction
via Path Ratios".
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from shoptide.llm.batches import Columns, sanitize_utf8, with_computed_columns
from shoptide.llm.html_blocks import (
    HEADINGS,
    PROSE_TAGS,
    TABLE_TAGS,
    Block,
    Element,
    Page,
    read_page,
)

THRESHOLD = 0.6

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？؟،।]")

# Paths above this link density are treated as menus or teaser lists.
_MENU_LINK_DENSITY = 0.7

# Decay factors for propagating a score into or out of a container that may hold unrelated content,
# and for propagating it up to the headline's parent.
_CONTAINER_STEP = 0.3
_TITLED_STEP = 0.5

# Fraction of the threshold that prose between selected blocks must reach.
_WITHIN_ARTICLE_RATIO = 0.2

# Score multipliers for paths inside <article>, inside <main>, or far from the headline.
_ARTICLE_FACTOR = 4.0
_MAIN_FACTOR = 2.0
_FAR_FACTOR = 0.25

# Distance from the headline, in non-link characters, at which a path's score is halved.
_HALVING_DISTANCE = 200


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``text`` (the article) and ``title`` columns extracted from each page's ``html``.

    A block is kept if its smoothed score is at least ``threshold`` times the page's top score.
    Character references are decoded, whitespace is collapsed, and blocks are joined in page order.

    Null, empty or boilerplate-only HTML yields empty text. Pages are parsed in full regardless of
    length, nesting depth or malformed markup. Tied paths are all kept. Duplicate rows are
    preserved, and existing columns with the same names are overwritten.
    """

    def extract_batch(html: pa.Array) -> Columns:
        columns = {"text": [], "title": []}
        for page in map(read_page, html.to_pylist()):
            columns["text"].append(
                " ".join(block.text for block in select_content_blocks(page, threshold))
            )
            columns["title"].append(page.title)
        return columns

    return with_computed_columns(
        pages, extract_batch, "text string, title string", sanitize_utf8("html")
    )


def select_content_blocks(page: Page, threshold: float = THRESHOLD) -> list[Block]:
    """Return the page's article blocks, including the headline."""
    boilerplate = _find_boilerplate(page)
    headline = _find_headline(page, boilerplate)
    blocks = [b for b in page.blocks if b.element not in boilerplate or b is headline]
    path_stats = _compute_path_stats(blocks, headline)
    blocks = [
        b
        for b in blocks
        if b is headline or not path_stats[b.element.path].has_as_menu_item(b)
    ]
    if not blocks:
        return []
    raw_scores = {
        b.element: path_stats[b.element.path].score(b.element) for b in blocks
    }
    smoothed_scores = _smooth_scores(page, raw_scores, path_stats, headline)
    min_score = threshold * max(raw_scores.values())
    selected = [
        b is headline or smoothed_scores[b.element] >= min_score for b in blocks
    ]
    start = selected.index(True)
    end = len(selected) - selected[::-1].index(True)

    def is_wrapped_content(element: Element) -> bool:
        """Apply a lower threshold, since quotes, code and tables often have their own container."""
        is_content = element.tag in PROSE_TAGS or element.tag in TABLE_TAGS
        return (
            is_content and smoothed_scores[element] >= min_score * _WITHIN_ARTICLE_RATIO
        )

    candidates = zip(blocks[start:end], selected[start:end], strict=True)
    return [
        block
        for block, is_selected in candidates
        if is_selected or is_wrapped_content(block.element)
    ]


@dataclass
class _TagPathStats:
    """Text statistics for one tag path. ``holders`` maps each parent element to its text length."""

    nearness: float
    nodes: int = 0
    length: int = 0
    link_length: int = 0
    punctuation: int = 0
    fullest_holder: int = 0
    holders: Counter = field(default_factory=Counter)

    def add(self, block: Block) -> None:
        self.nodes += 1
        self.length += len(block.text)
        self.link_length += block.link_length
        self.punctuation += len(_PUNCTUATION.findall(block.text))
        self.holders[block.element.parent] += len(block.text)
        self.fullest_holder = max(
            self.fullest_holder, self.holders[block.element.parent]
        )

    def has_as_menu_item(self, block: Block) -> bool:
        return (
            block.link_length > 0
            and self.link_length > _MENU_LINK_DENSITY * self.length
        )

    def score(self, element: Element) -> float:
        """Score an element on this path using a weighted geometric mean of the path's ratios.

        Only the largest parent's share of the text counts, discounted by the number of parents.
        This distinguishes an article, whose paragraphs share a parent, from a comment thread.
        """
        prose_length = self.length - self.link_length
        share = self.fullest_holder / self.length / len(self.holders) ** 0.25
        length = prose_length * share
        avg_length = prose_length / self.nodes
        punctuation = self.punctuation * share
        raw_score = length**0.5 * avg_length**0.2 * (1 + punctuation) ** 0.3
        # Outside an article, unnamed containers share a path regardless of their purpose.
        parent = element.parent
        if (
            parent
            and not parent.name
            and (parent.tag == "article" or not parent.in_article)
        ):
            raw_score *= self.holders[parent] / self.fullest_holder
        raw_score *= _ARTICLE_FACTOR**element.in_article * _MAIN_FACTOR**element.in_main
        return raw_score * self.nearness


def _compute_path_stats(
    blocks: list[Block], headline: Block | None
) -> dict[int, _TagPathStats]:
    path_stats, distance = {}, None
    for block in blocks:
        if block.element.path not in path_stats:
            proximity = (
                0 if distance is None else 1 / (1 + distance / _HALVING_DISTANCE)
            )
            path_stats[block.element.path] = _TagPathStats(max(proximity, _FAR_FACTOR))
        path_stats[block.element.path].add(block)
        if block is headline:
            distance = 0
        elif distance is not None:
            distance += len(block.text) - block.link_length
    return path_stats


def _smooth_scores(
    page: Page,
    raw_scores: dict[Element, float],
    path_stats: dict[int, _TagPathStats],
    headline: Block | None,
) -> dict[Element, float]:
    """Propagate scores bottom-up and then top-down, keeping the maximum for each element."""
    root, *elements = page.elements
    headline_parent = headline.element.parent if headline else None
    parents = {element.parent for element in elements}
    path_counts = Counter(element.path for element in elements)

    def is_part_of_parent(element: Element) -> bool:
        if element.tag in PROSE_TAGS:
            return True
        if element.parent is root:
            return False
        if element.tag == "section":
            return element.parent.in_article or not element.name
        if stats := path_stats.get(element.path):
            # Treat sibling text-only divs as paragraphs.
            is_leaf_div = element.tag == "div" and element not in parents
            return is_leaf_div and stats.nodes > len(stats.holders)
        return element.parent.in_article and path_counts[element.path] == 1

    scores = defaultdict(float, raw_scores)
    for element in reversed(elements):
        decay = _TITLED_STEP if element.parent is headline_parent else _CONTAINER_STEP
        skip_decay = is_part_of_parent(element) or element.parent.in_article
        propagated = scores[element] * (1 if skip_decay else decay)
        scores[element.parent] = max(scores[element.parent], propagated)
    for element in elements:
        skip_decay = is_part_of_parent(element) or element.tag in TABLE_TAGS
        propagated = scores[element.parent] * (1 if skip_decay else _CONTAINER_STEP)
        scores[element] = max(scores[element], propagated)
    return scores


def _find_boilerplate(page: Page) -> dict[Element, Element]:
    """Map each element in boilerplate markup to the root of its outermost boilerplate subtree.

    The boilerplate flag is ignored on wrappers that contain the headline and most of the text,
    such as a form around the whole page.
    """
    root, *elements = page.elements
    prose_lengths = Counter()
    for block in page.blocks:
        prose_lengths[block.element] += len(block.text) - block.link_length
    main_elements = {e for e in elements if e.tag in ("h1", "main")}
    main_elements.update(
        block.element for block in page.blocks if _repeats_title(block, page)
    )
    for element in reversed(elements):
        prose_lengths[element.parent] += prose_lengths[element]
        if element in main_elements:
            main_elements.add(element.parent)
    boilerplate_roots = {}
    for element in elements:
        is_candidate = element in main_elements or (
            element.tag == "form" and not main_elements
        )
        is_wrapper = is_candidate and 2 * prose_lengths[element] > prose_lengths[root]
        if element.parent in boilerplate_roots:
            boilerplate_roots[element] = boilerplate_roots[element.parent]
        elif element.is_furniture and not is_wrapper:
            boilerplate_roots[element] = element
    return boilerplate_roots


def _find_headline(page: Page, boilerplate: dict[Element, Element]) -> Block | None:
    """Find the article's headline, which may be in an article header but not the site header."""

    def is_candidate(block: Block) -> bool:
        if block.element.tag != "h1" and not _repeats_title(block, page):
            return False
        container = boilerplate.get(block.element)
        if container is None:
            return True
        is_header = container.tag == "header" or "head" in container.name.lower()
        return is_header and (
            container.in_article or container.in_main or _repeats_title(block, page)
        )

    def rank(block: Block) -> tuple:
        return (
            _repeats_title(block, page),
            block.element.in_article,
            block.element.tag == "h1",
        )

    return max(filter(is_candidate, page.blocks), key=rank, default=None)


def _repeats_title(block: Block, page: Page) -> bool:
    """Return whether the block is a heading that makes up at least half of the page title."""
    if block.element.tag not in HEADINGS:
        return False
    return 2 * len(block.text) >= len(page.title) and block.text in page.title
