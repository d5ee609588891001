"""Extract article text from a site's pages using slot statistics from their inferred wrapper.

Template text is the same on every page, menus are links, and reader comments are repeated records
with a short field such as a name. The article *body* is the element whose slots contain the most
text outside these categories. Scores are aggregated across all pages, so a very short article is
extracted from the same template position as the others.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from starmart.llm.markup import FLOW_TAGS, TABLE_TAGS, TEXT, Node, walk
from starmart.llm.wrappers import Term, infer_wrapper

_PROSE_TAGS = FLOW_TAGS | {TEXT}
_RECORD_TAGS = frozenset(["article", "div", "li"])
_PLAIN_LABELS = _PROSE_TAGS | TABLE_TAGS

_FIELD_LENGTH_THRESHOLD = 40
# Weights that discount prose inside a nested container and inside a repeated record.
_NESTED_WORTH, _RECORD_WORTH = 0.5, 0.1
# Thresholds relative to the body: freshness of any article part, and size of parts outside it.
_FRESH_ENOUGH, _LARGE_ENOUGH = 0.55, 0.3
_LINK_DENSITY_THRESHOLD = 0.7
_LEAD_LENGTH_THRESHOLD = 100
_MIN_PAGES_FOR_STATIC_TEXT = 5

# Captions that identify ad and comment sections.
_ADVERT_PATTERN = re.compile(
    r"\W*(?:ads?|advert(?:isement)?s?|sponsored(?: \w+)?)\W*", re.IGNORECASE
)
_COMMENTS_PATTERN = re.compile(r"(?:\w+ )?(?:comments|replies)[\W\d]*", re.IGNORECASE)


@dataclass
class _TermStats:
    """Text statistics for one term across all pages, in characters, excluding nested boilerplate.

    ``fresh`` counts non-link text, deduplicated within each slot. ``prose`` is the same count,
    discounted for each container between the text and this term. ``constants`` are strings that
    appear on every page in a slot whose other text varies.
    """

    pages: int
    characters: int = 0
    linked: int = 0
    fresh: float = 0
    prose: float = 0
    slots: int = 0
    short_fields: int = 0
    is_record: bool = False
    constants: frozenset[str] = frozenset()

    @property
    def freshness(self) -> float:
        return self.fresh / max(self.characters, 1)


def _compute_slot_stats(
    blocks: list[Node], page_by_node: dict[Node, Node], stats: _TermStats
) -> None:
    stats.characters = sum(len(block.text) for block in blocks)
    stats.linked = sum(block.linked for block in blocks)
    stats.fresh = sum(
        {block.text: len(block.text) - block.linked for block in blocks}.values()
    )
    stats.prose, stats.slots = stats.fresh, 1
    if stats.characters < _FIELD_LENGTH_THRESHOLD * len(blocks):
        stats.short_fields = len(blocks)
    if stats.pages >= _MIN_PAGES_FOR_STATIC_TEXT and stats.freshness > _FRESH_ENOUGH:
        page_counts = Counter(
            text for text, _ in {(block.text, page_by_node[block]) for block in blocks}
        )
        stats.constants = frozenset(
            text for text in page_counts if page_counts[text] == stats.pages
        )


def _compute_term_stats(
    term: Term, page_by_node: dict[Node, Node], stats_by_node: dict[Node, _TermStats]
) -> None:
    """Aggregate a term's statistics from its children and store them for each of its nodes."""
    stats = _TermStats(len({page_by_node[node] for node in term.nodes}))
    if term.tag == TEXT:
        _compute_slot_stats(term.nodes, page_by_node, stats)
    for child in term.children():
        child_stats = stats_by_node[child.nodes[0]]
        if not child.furniture:
            weight = _RECORD_WORTH if child_stats.is_record else 1
            stats.characters += child_stats.characters
            stats.linked += child_stats.linked
            stats.fresh += child_stats.fresh * weight
            stats.prose += (
                child_stats.prose
                * weight
                * (1 if child.tag in _PROSE_TAGS else _NESTED_WORTH)
            )
            stats.slots += child_stats.slots
            if child.tag not in ("h1", "h2", "h3", "ul", "ol", "dl", "table", "figure"):
                stats.short_fields += child_stats.short_fields
    is_repeated = term.tag in _RECORD_TAGS and len(term.nodes) > stats.pages
    stats.is_record = (
        is_repeated and stats.slots > 1 and stats.short_fields >= len(term.nodes)
    )
    stats_by_node.update(dict.fromkeys(term.nodes, stats))


class _ArticleExtractor:
    """Extract one page's article using the statistics of the terms that its nodes matched."""

    def __init__(self, page: Node, stats_by_node: dict[Node, _TermStats]):
        self._page, self._usages = page, stats_by_node
        self._places = {node: position for position, node in enumerate(walk(page))}
        self._parents = {
            child: node for node in self._places for child in node.children
        }
        self._titles = [
            node for node in self._places if node.tag == "h1" and node.children
        ]
        # Map each element with exactly one child to the end of its single-child chain.
        self._chain_ends = {}
        for node in reversed(self._places):
            if len(node.children) == 1:
                self._chain_ends[node] = self._chain_ends.get(
                    node.children[0], node.children[0]
                )
        self._above_titles = self._lineages(self._titles)
        self._trusted = self._around_article()

    def _lineage(self, node: Node) -> list[Node]:
        path = [node]
        while path[-1] is not self._page:
            path.append(self._parents[path[-1]])
        return path

    def _lineages(self, nodes: Iterable[Node]) -> set[Node]:
        visited = set()
        for node in nodes:
            while node and node not in visited:
                visited.add(node)
                node = self._parents.get(node)
        return visited

    def _is_captioned(self, element: Node, *patterns: re.Pattern) -> bool:
        """Check whether the element's first child fully matches one of the caption patterns."""
        first_child = next(iter(element.children), element)
        text = self._chain_ends.get(first_child, first_child).text
        return len(text) < _FIELD_LENGTH_THRESHOLD and any(
            p.fullmatch(text) for p in patterns
        )

    def _around_article(self) -> set[Node]:
        """Return the elements that clearly contain the article, even if flagged as boilerplate."""

        def contains_article(node: Node) -> bool:
            is_ambiguous = node.furniture and node.tag not in ("header", "nav")
            return (
                node.tag == "article"
                or is_ambiguous
                and 2 * non_link_chars[node] > non_link_chars[self._page]
            )

        non_link_chars = {node: len(node.text) - node.linked for node in self._places}
        for node, parent in reversed(self._parents.items()):
            non_link_chars[parent] += non_link_chars[node]
        containers = [node for node in self._places if node.tag == "main"]
        containers += filter(contains_article, self._above_titles)
        return self._lineages(containers)

    def _is_furniture(self, node: Node) -> bool:
        return node.furniture and node not in self._trusted

    def _containers(self) -> Iterator[tuple[float, Node]]:
        """Yield ``(score, node)`` body candidates, scored by the term's weighted prose per page."""
        stack = [(self._page, 1.0)]
        while stack:
            node, weight = stack.pop()
            stats = self._usages[node]
            is_comment_section = node not in self._above_titles and self._is_captioned(
                node, _COMMENTS_PATTERN
            )
            weight *= _RECORD_WORTH if stats.is_record or is_comment_section else 1
            if node.tag == "article" and node in self._trusted:
                weight /= _RECORD_WORTH
            if node.tag not in _PROSE_TAGS:
                yield weight * stats.prose / stats.pages, node
            for child in reversed(node.children):
                if child.tag != TEXT and not self._is_furniture(child):
                    stack.append((child, weight))

    def _headline(self, body: Node, min_freshness: float) -> Node | None:
        """Find the main heading in the article body, falling back to a preceding heading.

        The freshness threshold filters out the site name, which is the same on every page.
        """
        body_h1s = [node for node in walk(body) if node.tag == "h1" and node.children]
        preceding_h1s = [
            title for title in self._titles if self._places[title] < self._places[body]
        ]
        siblings = self._parents[body].children if body is not self._page else [body]
        preceding_h2s = [
            node for node in siblings[: siblings.index(body)] if node.tag == "h2"
        ]
        candidates = [*body_h1s, *reversed(preceding_h1s), *preceding_h2s[-1:]]
        boilerplate, non_header_boilerplate = set(), set()
        for node in sorted(self._lineages(candidates), key=self._places.get):
            parent = self._parents.get(node)
            is_boilerplate = self._is_furniture(node)
            if parent in boilerplate or is_boilerplate:
                boilerplate.add(node)
            if (
                parent in non_header_boilerplate
                or is_boilerplate
                and "header" not in node.label.lower()
            ):
                non_header_boilerplate.add(node)
        for title in candidates:
            stats = self._usages[title]
            allow_header = (
                stats.pages > 1 or title in body_h1s and body is not self._page
            )
            is_eligible = title not in (
                non_header_boilerplate if allow_header else boilerplate
            )
            if is_eligible and stats.freshness > min_freshness:
                return title
        return None

    def blocks(self) -> Iterator[str]:
        """Yield the article's text blocks in document order."""
        candidates = list(self._containers())
        body_stats = self._usages[
            max(candidates, key=lambda candidate: candidate[0])[1]
        ]
        body_nodes = [
            node for _, node in candidates if self._usages[node] is body_stats
        ]
        min_freshness = _FRESH_ENOUGH * body_stats.freshness
        headline = self._headline(body_nodes[0], min_freshness)
        seed_nodes = {headline, *body_nodes} - {None}
        paths = [self._lineage(node) for node in seed_nodes]
        path_nodes = set().union(*paths)
        shared_nodes = set(paths[0]).intersection(*paths)
        common_ancestors = [node for node in paths[0] if node in shared_nodes]
        article_root = next(
            (node for node in common_ancestors if node.tag == "article"),
            common_ancestors[0],
        )
        start_pos = self._places[
            headline or (body_nodes[0] if article_root is self._page else article_root)
        ]
        end_pos = (
            self._places[body_nodes[-1]]
            if article_root is self._page
            else len(self._places)
        )

        def is_article_content(node: Node, in_article: bool) -> bool:
            stats = self._usages[node]
            if (
                self._is_furniture(node)
                or stats.is_record
                or node.text in stats.constants
            ):
                return False
            if node.label not in _PLAIN_LABELS and self._is_captioned(
                node, _ADVERT_PATTERN, _COMMENTS_PATTERN
            ):
                return False
            if (
                node.tag in ("ul", "ol")
                and stats.linked > _LINK_DENSITY_THRESHOLD * stats.characters
            ):
                return False
            if in_article:
                return node.label in _PLAIN_LABELS or stats.freshness > min_freshness
            min_prose = _LARGE_ENOUGH * body_stats.prose / body_stats.pages
            if self._places[node] < self._places[body_nodes[0]]:
                min_prose = min(min_prose, _LEAD_LENGTH_THRESHOLD)
            is_text = node.tag in _PROSE_TAGS or node.label in ("table", "tr", "thead")
            has_content = is_text or stats.prose / stats.pages > min_prose
            in_range = start_pos <= self._places[node] <= end_pos
            return in_range and has_content and stats.freshness > min_freshness

        stack = [(article_root, article_root.tag == "article")]
        while stack:
            node, in_article = stack.pop()
            in_article = in_article or node in seed_nodes or node not in path_nodes
            if node.tag == TEXT:
                yield node.text
            for child in reversed(node.children):
                if child in path_nodes or is_article_content(child, in_article):
                    stack.append((child, in_article))


def article_texts(pages: Sequence[Node]) -> list[str]:
    """Extract the article text from each of a site's pages, separating blocks with a blank line."""
    page_by_node = {node: page for page in pages for node in walk(page)}
    stats_by_node = {}
    terms = [infer_wrapper(pages)]
    for term in terms:
        terms.extend(term.children())
    for term in reversed(terms):
        _compute_term_stats(term, page_by_node, stats_by_node)
    return [
        "\n\n".join(_ArticleExtractor(page, stats_by_node).blocks()) for page in pages
    ]
