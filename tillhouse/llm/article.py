"""Article extraction from a page's lines, given the lines it shares with neighbouring pages.

Diffing pages has two failure modes, both corrected using the markup. Menus, adverts and comments that vary
between pages are never shared, so lines outside the article or marked as boilerplate are also dropped. Two
articles may quote the same sentence, so a shared line is retained if it is a regular paragraph of the article.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from itertools import accumulate

from tillhouse.llm.html_lines import HEADING_TAGS, Block, Line, Page, Role

_PROSE_TAGS = HEADING_TAGS | {
    "blockquote",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
    "td",
    "th",
}
_PROSE_CONTAINER_TAGS = frozenset(
    (
        "blockquote",
        "dl",
        "figure",
        "li",
        "ol",
        "section",
        "table",
        "tbody",
        "thead",
        "tr",
        "ul",
    )
)
# Text next to a headline with fewer characters than this may be a summary rather than the body.
_MIN_BODY_LENGTH = 300
_ROOT_TAGS = ("", "html", "body")
_NON_CONTENT_ROLES = (Role.HEADER, Role.LIKELY_FURNITURE, Role.FURNITURE)


class _TextWeights:
    """Character counts per block, excluding ignored lines and lines that are mostly links."""

    def __init__(self, lines: Sequence[Line], ignored_indices: Collection[int]) -> None:
        self.of_line = [
            0 if index in ignored_indices or line.mostly_links else len(line.text)
            for index, line in enumerate(lines)
        ]
        self._before = list(accumulate(self.of_line, initial=0))

    def __call__(self, block: Block) -> int:
        return self._before[block.stop] - self._before[block.start]


def find_article_lines(page: Page, shared_indices: Collection[int]) -> list[int]:
    """Return the indices of the article's lines, given the indices of lines shared with neighbouring pages."""
    boilerplate = _find_boilerplate_blocks(page, shared_indices)
    boilerplate_indices = {
        index for index, line in enumerate(page.lines) if line.block in boilerplate
    }
    weight = _TextWeights(page.lines, {*shared_indices, *boilerplate_indices})
    regions = _find_article_regions(page, boilerplate, weight)
    return sorted(
        {
            index
            for region in regions
            for index in _filter_content_lines(page, region, shared_indices, weight)
        }
        - boilerplate_indices
    )


def _filter_content_lines(
    page: Page, region: Block, shared_indices: Collection[int], weight: _TextWeights
) -> Iterator[int]:
    """Yield the region's line indices, skipping unmarked menus and shared lines that are not article paragraphs."""
    content_indices = [
        index for index in range(region.start, region.stop) if weight.of_line[index]
    ]
    containers = {
        region,
        *(
            page.lines[index].block.parent
            for index in content_indices
            if page.lines[index].block.tag in _PROSE_TAGS
        ),
    }
    for block in page.blocks:
        if (
            block.parent in containers
            and block.role is Role.PLAIN
            and block.tag in _PROSE_CONTAINER_TAGS
        ):
            containers.add(block)
    # Some sites mark up each paragraph as an element with a CSS class, or as just a line within such an element.
    body_slot = (
        page.lines[max(content_indices, key=weight.of_line.__getitem__)].block.slot
        if content_indices
        else None
    )

    for index in range(region.start, region.stop):
        _, block, mostly_links = page.lines[index]
        is_paragraph = (
            block.tag in _PROSE_TAGS
            and block.role is Role.PLAIN
            and block.parent in containers
        )
        if index in shared_indices:
            is_enclosed = region.tag not in _ROOT_TAGS or (
                content_indices and content_indices[0] < index < content_indices[-1]
            )
            if (
                is_enclosed
                and not mostly_links
                and (is_paragraph or block.tag == "h1" or block.slot == body_slot)
            ):
                yield index
        elif (
            not mostly_links
            or region.role is Role.ARTICLE
            or block.tag == "h1"
            or (is_paragraph and block.tag != "li")
        ):
            yield index


def _find_headline(page: Page, blocks: Sequence[Block]) -> Block | None:
    """Return the longest heading that appears in the page title, falling back to the first ``h1``."""

    def title_match_length(heading: Block) -> int:
        text = page.lines[heading.start].text
        return len(text) if text in page.title else 0

    headings = (
        block
        for block in blocks
        if block.tag in HEADING_TAGS and block.start < block.stop
    )
    candidates = [
        block
        for block in headings
        if block.tag == "h1" or 2 * title_match_length(block) > len(page.title)
    ]
    return max(candidates, key=title_match_length, default=None)


def _contains(outer: Block, inner: Block | None) -> bool:
    return inner is not None and outer.start <= inner.start and inner.stop <= outer.stop


def _find_boilerplate_blocks(page: Page, shared_indices: Collection[int]) -> set[Block]:
    """Return the blocks that the markup identifies as boilerplate, excluding a header's top-level heading."""
    weight = _TextWeights(page.lines, shared_indices)
    headline = _find_headline(page, [block for block in page.blocks if weight(block)])
    main_block = next((block for block in page.blocks if block.role is Role.MAIN), None)

    def wraps_article(block: Block) -> bool:
        """Check whether apparent boilerplate, such as a form or a ``has-sidebar`` block, wraps the article itself."""
        if block.role is Role.FURNITURE or block.tag == "header":
            return False
        if _contains(block, main_block) or (
            block.tag == "form" and _contains(block, page.blocks[0])
        ):
            return True
        return _contains(block, headline) and (
            block.tag == "article"
            or 3 * (weight(block) - weight(headline)) > weight(page.blocks[0])
        )

    boilerplate = set()
    header_blocks = set()
    article_blocks = set()
    for block in page.blocks:
        # A nested article is a comment on the outer article or a teaser for another one.
        is_nested = (
            block.role is Role.ARTICLE
            and block.parent in article_blocks
            and not _contains(block, headline)
        )
        if block.role is Role.ARTICLE or block.parent in article_blocks:
            article_blocks.add(block)
        if block.parent in header_blocks or (
            block.role is Role.HEADER and block.parent not in boilerplate
        ):
            header_blocks.add(block)
        if (
            block.parent in boilerplate
            or is_nested
            or (block.role in _NON_CONTENT_ROLES and not wraps_article(block))
        ):
            is_title = block is headline or (
                block.tag in HEADING_TAGS and block in article_blocks
            )
            if not (is_title and block in header_blocks):
                boilerplate.add(block)
    return boilerplate


def _find_article_regions(
    page: Page, boilerplate: Collection[Block], weight: _TextWeights
) -> list[Block]:
    """Return the block marked up as the article, falling back to the blocks of the headline and the body after it."""
    blocks = [
        block
        for block in page.blocks
        if block not in boilerplate and block.start < block.stop
    ]
    scope = next((block for block in blocks if block.role is Role.MAIN), page.blocks[0])
    blocks = [block for block in blocks if _contains(scope, block)]
    headline = _find_headline(
        page, [block for block in blocks if weight(block)]
    ) or _find_headline(page, blocks)

    articles = [block for block in blocks if block.role is Role.ARTICLE]
    best_article = max(
        articles,
        key=lambda block: (_contains(block, headline), weight(block)),
        default=None,
    )
    is_only_candidate = len(articles) == 1 and not headline
    if best_article and (
        is_only_candidate
        or _contains(best_article, headline)
        or 3 * weight(best_article) >= weight(scope)
    ):
        return [best_article]

    headline = headline if headline and weight(headline) else None
    prose_weights: Counter[Block] = Counter()
    for index in range(headline.stop if headline else scope.start, scope.stop):
        block = page.lines[index].block
        if weight.of_line[index] and block.tag not in HEADING_TAGS:
            is_paragraph = block.tag in _PROSE_TAGS and (
                block.tag != "td" or block.stop - block.start == 1
            )
            prose_weights[block.parent if is_paragraph else block] += weight.of_line[
                index
            ]
    if not prose_weights:
        return [headline.parent if headline else scope]

    # Comments follow the body, so prefer an earlier block unless it is much shorter.
    max_weight = max(prose_weights.values())
    body = _expand_to_container(
        next(
            block for block in prose_weights if 2 * prose_weights[block] >= max_weight
        ),
        blocks,
        weight,
    )
    if not headline:
        return [body]
    headline_parent = headline.parent
    if _contains(headline_parent, body):
        return [headline_parent]
    # Text next to the headline may be the body, or just a date or summary. In the latter case the body comes next,
    # whereas comments appear later or are nested more deeply, each in its own block.
    next_prose = next(
        block for block in prose_weights if not _contains(headline_parent, block)
    )
    adjacent_weight = weight(headline_parent) - weight(headline)
    if not adjacent_weight:
        return [
            headline_parent,
            (
                _expand_to_container(next_prose, blocks, weight)
                if prose_weights[next_prose] >= _MIN_BODY_LENGTH
                else body
            ),
        ]
    has_paragraphs = any(
        block.tag == "p" and block.role is Role.PLAIN
        for block in blocks
        if _contains(headline_parent, block)
    )
    if adjacent_weight < _MIN_BODY_LENGTH <= weight(body) and (
        body.parent is headline_parent.parent or not has_paragraphs
    ):
        return [headline_parent, body]
    return [_expand_to_container(headline_parent, blocks, weight)]


def _expand_to_container(
    region: Block, blocks: Sequence[Block], weight: _TextWeights
) -> Block:
    """Return the container of a paragraph, list or section and its similar siblings, or else the given block."""
    while region.parent and (
        region.tag in _PROSE_CONTAINER_TAGS - {"section"}
        or _contains(region, region.parent)
    ):
        region = region.parent
    may_repeat = (
        region.tag == "section"
        or region.role is Role.NAMED
        or region.stop - region.start == 1
    )
    siblings = (
        block
        for block in blocks
        if block.parent is region.parent and block is not region
    )
    return (
        region.parent
        if may_repeat
        and any(block.slot == region.slot and weight(block) for block in siblings)
        else region
    )
