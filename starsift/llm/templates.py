"""Extract the main text of web pages by removing each site's template.

The first pass hashes every subtree and counts the pages it appears on per host. The second pass
removes recurring subtrees. Frequency cannot detect boilerplate that varies by page, such as reader
comments, or any boilerplate on a single-page host. Those cases rely on markup heuristics.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, compress

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm import html_tree
from starsift.llm.frames import map_rows, deduplicate_by_id, saved_steps, utf8
from starsift.llm.html_tree import (
    ARTICLE,
    FURNITURE,
    HEADINGS,
    MAIN,
    SUSPECT,
    Element,
    Page,
)
from starsift.operators.keys import with_group_aggregates
from starsift.sources.tables import materialize

_HOST = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^]]*]|[^/?#:]+)")

# Sentinel digest emitted for every page, so its count is the host's page count.
_ANY_PAGE = 0

_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dl dt li ol p pre table tbody td th thead tr ul".split()
)


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying a subtree as template. Pages with the same article count once.

    A subtree on at least `min_pages` pages of a host is removed unless it is article prose, which
    authors may legitimately repeat. Prose is also removed if it appears on at least `site_share`
    of the host's pages and on at least `min_site_pages` pages.
    """

    min_pages: int = 3
    site_share: float = 0.8
    min_site_pages: int = 5


def extract_text(pages: DataFrame, rules: TemplateRules = TemplateRules()) -> DataFrame:
    """Extract the main text from pages with `page_id`, `url` and `html` columns.

    Returns `page_id`, `url`, `text` and `n_template_blocks`. `text` holds the article's blocks in
    document order, one per line, with character references decoded and whitespace collapsed.
    `n_template_blocks` counts the blocks removed as recurring.

    Null or empty HTML produces empty text. Pages with no host in their URL have no template. Null
    and duplicate ids are handled by `deduplicate_by_id`, and empty input returns no rows.
    """
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id")
    pages = pages.withColumn("html", utf8("html"))
    with saved_steps(pages.sparkSession, "templates") as save:
        recurring = materialize(
            _find_recurring_subtrees(save(_hash_subtrees(pages)), rules),
            "recurring-subtrees",
        )

    def remove_template(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html, digests, counts in rows:
            page_counts = (
                {} if digests is None else dict(zip(digests.tolist(), counts.tolist()))
            )
            page = html_tree.parse(html.decode(errors="replace"))
            yield page_id, url, *_extract_main_text(page, page_counts, rules)

    schema = "page_id long, url string, text string, n_template_blocks long"
    return map_rows(
        pages.join(recurring, "page_id", "left"), remove_template, schema, 256
    )


def _hash_subtrees(pages: DataFrame) -> DataFrame:
    """Hash each page's subtrees and its article text, as extracted from markup alone."""

    def hash_subtrees(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html in rows:
            if host := _HOST.match((url or "").strip().lower()):
                page = html_tree.parse(html.decode(errors="replace"))
                article, _ = _extract_main_text(page, {}, TemplateRules())
                digests = {_ANY_PAGE, *(element.digest for element in page.elements)}
                yield page_id, host[1], xxhash.xxh64_intdigest(article.encode()) >> 1, [
                    *digests
                ]

    schema = "page_id long, host string, article long, digests array<long>"
    return map_rows(pages, hash_subtrees, schema)


def _find_recurring_subtrees(subtrees: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each page's subtree digests that recur on its host, with their page counts."""
    exploded = subtrees.select(
        "page_id",
        F.xxhash64("host").alias("host"),
        "article",
        F.explode("digests").alias("digest"),
    )
    recurring = with_group_aggregates(
        exploded,
        ["host", "digest"],
        F.count_distinct("article").alias("n_pages"),
        salt="page_id",
        having=F.col("n_pages") >= min(rules.min_pages, rules.min_site_pages),
    )
    digest_counts = F.collect_list(F.struct("digest", "n_pages")).alias("listed")
    per_page = recurring.groupBy("page_id").agg(digest_counts)
    return per_page.select("page_id", "listed.digest", "listed.n_pages")


class _RemainingBlocks:
    """Tracks which blocks of a page have not been deleted."""

    def __init__(self, page: Page) -> None:
        self._page = page
        self.kept = bytearray([1]) * len(page.blocks)
        self.delete([])

    def delete(self, elements: Iterable[Element]) -> None:
        for element in elements:
            self.kept[element.first : element.end] = bytes(element.end - element.first)
        sizes = (
            block.plain_chars * kept
            for block, kept in zip(self._page.blocks, self.kept)
        )
        self._chars_before = list(accumulate(sizes, initial=0))

    def chars(self, element: Element) -> int:
        """Return the number of non-link characters remaining in an element."""
        return self._chars_before[element.end] - self._chars_before[element.first]

    def elements(self) -> list[Element]:
        return [
            e for e in self._page.elements if self.kept.find(1, e.first, e.end) >= 0
        ]


def _extract_main_text(
    page: Page, page_counts: Mapping[int, int], rules: TemplateRules
) -> tuple[str, int]:
    """Return a page's main text and the number of template blocks removed."""
    remaining = _RemainingBlocks(page)
    site_threshold = max(
        rules.min_site_pages, rules.site_share * page_counts.get(_ANY_PAGE, 0)
    )
    template = [
        e for e in page.elements if page_counts.get(e.digest, 0) >= site_threshold
    ]
    remaining.delete(template)
    _remove_boilerplate(remaining)

    scope, paragraphs = _find_article(page, remaining)
    protected = _with_ancestors(paragraphs)
    recurring = [
        e for e in page.elements if page_counts.get(e.digest, 0) >= rules.min_pages
    ]
    template += [element for element in recurring if element not in protected]
    remaining.delete(template)

    blocks = [
        page.blocks[i] for i in sorted(_block_numbers(scope)) if remaining.kept[i]
    ]
    lines = [
        b.text
        for b in blocks
        if b.owner in paragraphs or 2 * b.plain_chars > len(b.text)
    ]
    without_template = _RemainingBlocks(page)
    without_template.delete(template)
    return "\n".join(lines), without_template.kept.count(0)


def _remove_boilerplate(remaining: _RemainingBlocks) -> None:
    """Remove boilerplate identified by markup.

    Suspected boilerplate is preserved if it wraps the title (or main content) and most of the text.
    """
    remaining.delete(e for e in remaining.elements() if e.kind == FURNITURE)
    elements = remaining.elements()
    content_markers = [e for e in elements if e.tag == "h1" or e.kind == MAIN]
    content_markers = content_markers or [e for e in elements if e.kind == ARTICLE]

    def wraps_article(element: Element) -> bool:
        has_most_text = 2 * remaining.chars(element) > remaining.chars(elements[-1])
        return has_most_text and any(map(element.holds, content_markers))

    remaining.delete(
        [e for e in elements if e.kind == SUSPECT and not wraps_article(e)]
    )


def _find_article(
    page: Page, remaining: _RemainingBlocks
) -> tuple[list[Element], set[Element]]:
    """Return the article's container elements and its high-confidence paragraph elements."""
    elements = remaining.elements()
    if not elements:
        return [], set()
    titles = [e for e in elements if e.tag == "h1"]
    articles = [e for e in elements if e.kind == ARTICLE]
    mains = [e for e in elements if e.kind == MAIN]
    largest = max(articles or mains or elements[-1:], key=remaining.chars)
    body, paragraph_tag = _body(page, remaining, largest)

    if articles:
        # Treat articles much smaller than the main one as teasers.
        scope = roots = [
            e for e in articles if 4 * remaining.chars(e) >= remaining.chars(largest)
        ]
    elif mains:
        scope, roots = [largest], [body]
    else:
        # Use the smallest element with a title and most of the text, or else the whole page.
        candidates = [
            e for e in elements if 2 * remaining.chars(e) > remaining.chars(largest)
        ]
        titled = [e for e in candidates if e.holds(body) and any(map(e.holds, titles))]
        scope, roots = [*titled, largest][:1], [body]
    if not any(root.holds(title) for root in roots for title in titles):
        title = [e for e in titles if e.first <= body.first][-1:]
        scope, roots = scope + title, roots + title

    content_blocks = _block_numbers(roots)
    tags = _PROSE_TAGS | {paragraph_tag}
    return scope, {e for e in elements if e.tag in tags and e.first in content_blocks}


def _block_numbers(elements: Iterable[Element]) -> set[int]:
    return {i for element in elements for i in range(element.first, element.end)}


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _body(
    page: Page, remaining: _RemainingBlocks, container: Element
) -> tuple[Element, str]:
    """Return the (parent element, child tag) pair with the most non-link text in `container`."""
    sizes = Counter()
    block_range = slice(container.first, container.end)
    for _, owner, plain_chars in compress(
        page.blocks[block_range], remaining.kept[block_range]
    ):
        sizes[owner.parent or owner, owner.tag] += plain_chars
    return max(sizes, key=sizes.get)
