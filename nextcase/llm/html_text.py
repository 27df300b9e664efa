"""Extract the main text of web pages with two-pass, rule-based block classification (based on Pomikálek, 2011).

The first pass classifies each block independently by length, stop word density and link density. The second resolves
ambiguous blocks from their nearest good or bad neighbours. Both use the markup: boilerplate such as menus, footers and
comments is bad regardless of its text, and the article's boundaries count as good neighbours for the blocks inside it.

Between the passes, the page is narrowed to the article's containers, if the markup identifies an article.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from nextcase.llm.html_blocks import HEADING_TAGS, Block, Element, extract_blocks
from nextcase.llm.text import sanitize_text
from nextcase.session import use_small_batches

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he his in is it not of on or that the they this to was we with
    als auch auf das dem den der des die ein eine einen er es für im ist mit nicht sich sie sind und von wird zu
    à au avec ce dans de du en est et il la le les ne par pas plus pour que qui se sont sur un une
    al como con del el las lo los más no o para pero por su sus una y
    """.split())

# Tags that structure text rather than act as its container, and the maximum nesting depth to traverse through them.
_CONTENT_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption hgroup".split()
)
_MAX_CONTENT_DEPTH = 6

# Tags that carry no semantic information about their text.
_GENERIC_CONTAINER_TAGS = {"div", "td", "section", "body", "center"}

# Score multiplier for explicit articles, and the fraction of the top score a container with a headline must reach.
_DECLARED_WEIGHT, _FAIR_PART = 3, 0.1


class Label(Enum):
    GOOD = "good"
    BAD = "bad"
    NEARLY_GOOD = "nearly good"
    SHORT = "short"


# Per-character weight of each block label in a container's prose score.
_PROSE_WEIGHTS = {
    Label.GOOD: 1,
    Label.NEARLY_GOOD: 1,
    Label.SHORT: 0.5,
    Label.BAD: 0.25,
}


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds.

    Lengths are in characters. Stop word density is a fraction of words; link density is a fraction of characters.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    max_link_density: float = 0.25
    max_link_density_in_article: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS

    def judge(self, block: Block) -> Label:
        """Classify a block independently of its neighbours (first pass)."""
        if (
            block.element.furniture
            or block.link_share > self.max_link_density
            or "©" in block.text
        ):
            return Label.BAD
        if len(block.text) < self.short_length:
            return Label.SHORT
        words = block.text.lower().replace(",", " ").replace(".", " ").split()
        density = sum(map(self.stop_words.__contains__, words)) / max(len(words), 1)
        if density >= self.high_stop_density and len(block.text) >= self.long_length:
            return Label.GOOD
        return Label.NEARLY_GOOD if density >= self.low_stop_density else Label.BAD

    def within_article(self, block: Block, label: Label) -> Label:
        """Reclassify an article block: some links or few stop words (as in tables) make it ambiguous instead of bad."""
        if block.element.tag == "h1":
            return Label.GOOD
        if (
            label is not Label.BAD
            or block.element.furniture
            or block.link_share > self.max_link_density_in_article
        ):
            return label
        return Label.SHORT if len(block.text) < self.short_length else Label.NEARLY_GOOD


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the ``html`` column with ``text``, the good blocks joined by newlines. Requires no shuffle.

    Pages are parsed in full, however long or malformed. The text is empty if ``html`` is null or has no good blocks.
    All rows and other columns are preserved, except that an existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [extract_page_text(html.as_py(), rules) for html in batch], pa.string()
            )

    use_small_batches(pages.sparkSession)
    return pages.withColumn("text", extract_text_udf(sanitize_text("html"))).drop(
        "html"
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of one page's good blocks, joined by newlines."""
    blocks = extract_blocks(html)
    labels = [rules.judge(block) for block in blocks]
    if article_indices := _find_article_blocks(blocks, labels, rules):
        labels = [rules.within_article(blocks[i], labels[i]) for i in article_indices]
        blocks = [blocks[i] for i in article_indices]
    return "\n".join(
        block.text
        for block in _filter_blocks_by_context(
            blocks, labels, edge=Label.GOOD if article_indices else Label.BAD
        )
    )


def _find_article_blocks(
    blocks: list[Block], labels: list[Label], rules: BlockRules
) -> list[int]:
    """Return the indices of the article's headline and other blocks, or an empty list if no article is identified."""
    containers = [_find_container(block.element) for block in blocks]
    headlines = [
        i
        for i, block in enumerate(blocks)
        if block.element.tag == "h1" and not containers[i].furniture
    ]
    scores = Counter()
    for block, label, container in zip(blocks, labels, containers):
        if (
            block.element.tag != "h1"
            and rules.within_article(block, label) is not Label.BAD
        ):
            scores[container] += (
                len(block.text)
                * _PROSE_WEIGHTS[label]
                * (_DECLARED_WEIGHT if container.article else 1)
            )
    if not (
        main_container := _find_main_container(
            scores, [containers[i] for i in headlines]
        )
    ):
        return []

    good_indices = {i for i, label in enumerate(labels) if label is Label.GOOD}
    main_headlines = [i for i in headlines if containers[i] is main_container]
    sections = [
        main_container,
        *(
            containers[i]
            for i in good_indices
            if not main_headlines
            and _are_matching_siblings(containers[i], main_container)
        ),
    ]
    span = range(
        min(section.first for section in sections),
        max(section.stop for section in sections),
    )
    headline = (
        main_headlines[:1]
        or [i for i in headlines if i < span.start and labels[i] is not Label.BAD][-1:]
    )
    body_indices = {i for i in span if not blocks[i].element.furniture}
    is_explicit = main_container.article or main_container.tag == "main"
    if len(span) == len(blocks) and not is_explicit:
        # On a page without containers, use only the paragraphs after a headline, provided they contain the prose.
        headline = [i for i in headlines if i in body_indices][:1]
        body_indices = {
            i
            for i in body_indices
            if headline
            and i > headline[0]
            and blocks[i].element.tag not in _GENERIC_CONTAINER_TAGS
        }
        if not body_indices or (good_indices and not good_indices & body_indices):
            return []
    if not (is_explicit or headline or good_indices & body_indices):
        return []

    comment_containers = _find_comment_containers(
        blocks, set(containers[span.stop :]), span.stop, rules
    )
    enclosing = (
        _find_enclosing_element(main_container, span)
        if headline
        else (main_container.parent or main_container).block
    )

    def belongs_to_article(i: int) -> bool:
        """Check whether a prose block is the lead, is in a higher-scoring container, or is good and in a sibling."""
        container = containers[i]
        if (
            labels[i] not in (Label.GOOD, Label.NEARLY_GOOD)
            or container in comment_containers
        ):
            return False
        if (
            headline
            and i < span.start
            and (i in good_indices or container is containers[headline[0]])
        ):
            return True
        return not is_explicit and (
            scores[container] > scores[main_container]
            or (i in good_indices and enclosing.first <= i < enclosing.stop)
        )

    expanded_span = _expand_span(
        span,
        filter(belongs_to_article, range(headline[0] if headline else 0, len(blocks))),
        containers,
    )
    extra_indices = (
        i
        for i in expanded_span
        if i not in span
        and not blocks[i].element.furniture
        and containers[i] not in comment_containers
    )
    return sorted(body_indices.union(headline, extra_indices))


def _find_enclosing_element(container: Element, span: range) -> Element:
    """Walk up from ``container`` to the first element that extends past ``span`` or is a ``main`` element."""
    while container.parent and container.stop <= span.stop and container.tag != "main":
        container = container.parent.block
    return container


def _expand_span(
    span: range, indices: Iterable[int], containers: list[Element]
) -> range:
    """Expand ``span`` to cover the containers of the blocks at ``indices``.

    A container that encloses the span could be the whole page, so in that case only the block itself is added.
    """
    start, stop = span.start, span.stop
    for i in indices:
        container = containers[i]
        encloses = container.first <= span.start and span.stop <= container.stop
        start = min(start, i if encloses else container.first)
        stop = max(stop, i + 1 if encloses else container.stop)
    return range(start, stop)


def _find_comment_containers(
    blocks: list[Block], containers: set[Element], start: int, rules: BlockRules
) -> set[Element]:
    """Return the ``containers`` that form a comment thread at or after ``start``.

    A thread is two or more siblings under one heading, each starting with a byline.
    """

    def looks_like_comment(container: Element) -> bool:
        if (
            not container.parent
            or not start <= container.parent.block.first < container.first
        ):
            return False
        title = blocks[container.parent.block.first]
        first_block = blocks[container.first]
        is_byline = (
            first_block.element.tag in _GENERIC_CONTAINER_TAGS
            and len(first_block.text) < rules.short_length
        )
        return title.element.tag in HEADING_TAGS and is_byline

    candidates = list(filter(looks_like_comment, containers))
    thread_sizes = Counter(container.parent for container in candidates)
    return {container for container in candidates if thread_sizes[container.parent] > 1}


def _find_main_container(
    scores: Counter, headline_containers: list[Element]
) -> Element | None:
    """Return the best headline container if it is an explicit article or scores high enough, else the top scorer."""
    best_with_headline = max(
        headline_containers,
        key=lambda container: (bool(container.article), scores[container]),
        default=None,
    )
    best_overall = max(scores, key=scores.get, default=best_with_headline)
    if (
        best_with_headline
        and scores[best_with_headline]
        and (
            best_with_headline.article
            or scores[best_with_headline] >= _FAIR_PART * scores[best_overall]
        )
    ):
        return best_with_headline
    return best_overall


def _are_matching_siblings(left: Element, right: Element) -> bool:
    return (left.parent, left.tag, left.classes) == (
        right.parent,
        right.tag,
        right.classes,
    )


def _find_container(element: Element) -> Element:
    """Return the element's enclosing article, or else its nearest container, skipping paragraphs, lists and the like."""
    if element.article:
        return element.article
    if (
        element.parent
        and element.stop - element.first <= 1
        and element.tag not in ("main", "td")
    ):
        element = element.parent.block
    for _ in range(_MAX_CONTENT_DEPTH):
        if element.tag in _CONTENT_TAGS or (element.furniture and element.has_headline):
            element = element.parent.block
    return element


def _filter_blocks_by_context(
    blocks: list[Block], labels: list[Label], edge: Label
) -> list[Block]:
    """Keep blocks that are good, or are reclassified as good from their nearest good or bad neighbours (second pass).

    Nearly good blocks are resolved first and need one good neighbour. Short blocks then need two, except that a heading
    takes the label that follows it and a paragraph in an article needs only one. ``edge`` is the label assumed before
    the first block and after the last.
    """
    labels = [
        (
            (Label.GOOD if Label.GOOD in neighbours else Label.BAD)
            if label is Label.NEARLY_GOOD
            else label
        )
        for label, neighbours in zip(labels, _find_neighbour_labels(labels, edge))
    ]

    def should_keep_short_block(block: Block, before: Label, after: Label) -> bool:
        if block.element.tag in HEADING_TAGS:
            return after is Label.GOOD
        if edge is Label.GOOD and block.element.tag != "div":
            return Label.GOOD in (before, after)
        return before is after is Label.GOOD

    return [
        block
        for block, label, neighbours in zip(
            blocks, labels, _find_neighbour_labels(labels, edge)
        )
        if label is Label.GOOD
        or (label is Label.SHORT and should_keep_short_block(block, *neighbours))
    ]


def _find_neighbour_labels(
    labels: Sequence[Label], edge: Label
) -> Iterator[tuple[Label, Label]]:
    def get_preceding_labels(ordered_labels: Sequence[Label]) -> list[Label]:
        resolved = (Label.GOOD, Label.BAD)
        return list(
            accumulate(
                ordered_labels,
                lambda last, label: label if label in resolved else last,
                initial=edge,
            )
        )[:-1]

    return zip(
        get_preceding_labels(labels), reversed(get_preceding_labels(labels[::-1]))
    )
