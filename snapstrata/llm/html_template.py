"""Model a site's template as nested equivalence classes and extract article text from a page's slots."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from snapstrata.llm.html_page import HEADING_TAGS, Block, Page, Role

# Elements that structure body text rather than page layout.
_PROSE_TAGS = HEADING_TAGS.union(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody tfoot th thead tr ul".split()
)
_NON_WRAPPER_TAGS = frozenset(("aside", "footer", "header", "nav"))
# Score multiplier, applied once for text inside an article element and once for text next to a headline.
_BONUS = 3
# An element with more occurrences per page than this is treated as repeating.
_REPETITION_THRESHOLD = 1.25
# A subtree of the main region is low-content if it appears on at least _COMMON_FRACTION of the region's pages
# and less than _MIN_CONTENT_FRACTION of its text is content.
_COMMON_FRACTION = 0.5
_MIN_CONTENT_FRACTION = 0.2


class Slot(NamedTuple):
    """An element's page count and its averages over those pages. ``fresh_chars`` excludes links and boilerplate phrases."""

    pages: float
    occurrences: float
    chars: float
    fresh_chars: float


@dataclass(frozen=True)
class Template:
    """The structure and text shared by a host's pages. With an empty template, extraction relies on markup alone.

    Attributes:
        slots: Statistics for each template element, keyed by its token.
        texts: For each equivalence class with static text, its outermost element and its text tokens in page order.
        stock: The tokens of boilerplate phrases, which repeat in the same slot on many pages.
    """

    slots: Mapping[int, Slot] = field(default_factory=dict)
    texts: Iterable[tuple[int, list[int]]] = ()
    stock: frozenset[int] = frozenset()

    def article(self, page: Page) -> str:
        """Extract the text of the page's main region, one line per block.

        The region is the element with the most prose, expanded to the ancestor that also contains its
        headline. Repeating records added by the expansion are dropped as reader comments or teasers. A
        template inferred from versions of a single article is overfitted to it and is ignored. Low-content
        slots lose their links and boilerplate phrases but keep page-specific text.
        """
        static_tokens = self._fixed_text(page)
        boilerplate = _find_boilerplate(page)
        blocks = [block for block in page.blocks if block.token not in static_tokens]
        content = [block for block in blocks if block.role not in boilerplate]
        headline_parents = {
            block.role.parent for block in content if block.role.tag == "h1"
        }
        content_root = self._core(page, boilerplate, content, headline_parents)
        if content_root is None:
            return Template().article(page) if self.slots else ""

        region = next(
            (
                role
                for role in _lineage(content_root)
                if role in headline_parents or role.tag == "article"
            ),
            content_root,
        )
        region_roles = _descendants(page, {region})
        if self._swallows(
            block
            for block in page.blocks
            if block.token in static_tokens and block.role.parent is content_root
        ):
            return Template().article(page)
        records = {
            role
            for role in region_roles - _descendants(page, {content_root})
            if self._is_record(role)
        }
        article_roles = (
            region_roles
            - boilerplate
            - _descendants(page, records.difference(_lineage(content_root)))
        )
        low_content = _descendants(page, self._stale(page, region, region_roles))
        article_blocks = [
            block
            for block in blocks
            if block.role in article_roles
            and (block.role not in low_content or self._is_fresh(block))
        ]
        if article_blocks and not any(
            block.role.tag == "h1" for block in article_blocks
        ):
            article_blocks[:0] = _find_headline(
                page, blocks[: blocks.index(article_blocks[0])], region, boilerplate
            )
        return "\n".join(block.text for block in article_blocks)

    def _fixed_text(self, page: Page) -> set[int]:
        """Return the static text tokens of equivalence classes that appear on the page in full and in template order.

        A class in an unnamed list, table or quotation is not part of the layout: it belongs to an article
        that is duplicated on the host.
        """
        first_positions = {
            block.token: position
            for position, block in reversed(list(enumerate(page.blocks)))
        }
        static_tokens = set()
        for element, tokens in self.texts:
            positions = [first_positions.get(token, -1) for token in tokens]
            role = page.roles.get(element)
            if (
                role
                and (role.name or role.tag not in _PROSE_TAGS)
                and positions[0] >= 0
                and positions == sorted(positions)
            ):
                static_tokens.update(tokens)
        return static_tokens

    def _swallows(self, static_blocks: Iterable[Block]) -> bool:
        """Detect overfitting: return whether ``static_blocks`` make up most of an unnamed paragraph slot site-wide."""
        chars = Counter()
        for block in static_blocks:
            if block.role.tag == "p" and not block.role.name:
                chars[block.role.token] += block.plain
        slots = (
            (self.slots[token], static_chars) for token, static_chars in chars.items()
        )
        return any(
            slot.fresh_chars and slot.chars < 2 * static_chars
            for slot, static_chars in slots
        )

    def _core(
        self,
        page: Page,
        boilerplate: set[Role],
        content: list[Block],
        headline_parents: set[Role],
    ) -> Role | None:
        """Return the layout element with the highest content score, using site-wide statistics if available, else the page's."""
        page_chars = Counter()
        for block in content:
            page_chars[block.role] += block.plain
        scores, containers, articles = Counter(), {}, {}
        for role in page.roles.values():
            is_prose = (
                role.tag in _PROSE_TAGS
                or role.tag == "td"
                and page_chars[role]
                and self._repeats(role) > _REPETITION_THRESHOLD
            )
            containers[role] = containers[role.parent] if is_prose else role
            is_article = (
                role.tag == "article" and self._repeats(role) <= _REPETITION_THRESHOLD
            )
            articles[role] = articles.get(role.parent) or (role if is_article else None)
            if role not in boilerplate:
                content_chars = (
                    self.slots[role.token].fresh_chars
                    if role.token in self.slots
                    else page_chars[role]
                )
                candidate = articles[role] or containers[role]
                scores[candidate] += content_chars * _BONUS ** (
                    bool(articles[role]) + (candidate in headline_parents)
                )
        content_root = max(
            +scores, key=lambda role: scores[role] / self._repeats(role), default=None
        )
        while (
            content_root
            and content_root.parent
            and self._repeats(content_root) > _REPETITION_THRESHOLD
        ):
            content_root = content_root.parent
        return content_root

    def _stale(self, page: Page, region: Role, region_roles: set[Role]) -> set[Role]:
        """Return the region's common subtrees that are mostly links and boilerplate and hold little of its content.

        Without a template, link lists are kept as possible article content, unless the region is the body itself.
        """
        if region.token not in self.slots and region.parent:
            return set()
        candidates = [
            role
            for role in page.roles.values()
            if role in region_roles and role.tag not in HEADING_TAGS
        ]
        page_counts = Counter()
        chars = Counter()
        content_chars = Counter()
        for block in page.blocks:
            chars[block.role] += len(block.text)
            content_chars[block.role] += block.plain
        for role in candidates:
            if role.token in self.slots:
                page_counts[role], _, chars[role], content_chars[role] = self.slots[
                    role.token
                ]
        for role in reversed(candidates):
            chars[role.parent] += chars[role]
            content_chars[role.parent] += content_chars[role]
        common_roles = (
            role
            for role in candidates
            if page_counts[role] >= _COMMON_FRACTION * page_counts[region]
        )
        return {
            role
            for role in common_roles
            if content_chars[role]
            < _MIN_CONTENT_FRACTION * min(chars[role], content_chars[region])
        }

    def _is_fresh(self, block: Block) -> bool:
        """Return whether a block is neither a boilerplate phrase nor mostly links. Always false without a template."""
        return (
            bool(self.slots)
            and block.token not in self.stock
            and 2 * block.plain > len(block.text)
        )

    def _is_record(self, role: Role) -> bool:
        return (
            role.tag in ("article", "div")
            and self._repeats(role) > _REPETITION_THRESHOLD
        )

    def _repeats(self, role: Role) -> float:
        """Return the element's mean count on pages containing it, or its count on this page if not in the template."""
        return (
            self.slots[role.token].occurrences
            if role.token in self.slots
            else role.count
        )


def _find_boilerplate(page: Page) -> set[Role]:
    """Return subtrees marked up as boilerplate, except wrappers (e.g. a form) around the headline and most of the text."""
    non_link_chars = Counter()
    headline_ancestors = set()
    for block in page.blocks:
        non_link_chars[block.role] += block.plain
    for role in reversed(page.roles.values()):
        non_link_chars[role.parent] += non_link_chars[role]
        if role.tag in ("h1", "main") or role in headline_ancestors:
            headline_ancestors.update((role, role.parent))
    candidates = {role for role in page.roles.values() if role.is_furniture}
    wrappers = {
        role
        for role in candidates & headline_ancestors
        if 2 * non_link_chars[role] > non_link_chars[page.root]
    }
    return _descendants(
        page,
        {
            role
            for role in candidates
            if role not in wrappers or role.tag in _NON_WRAPPER_TAGS
        },
    )


def _find_headline(
    page: Page, preceding_blocks: list[Block], region: Role, boilerplate: set[Role]
) -> list[Block]:
    """Return the last ``h1`` before the article text that is in the region's own header or under the region's parent."""
    region_roles = _descendants(page, {region}) if region.parent else set()
    parent_subtree = _descendants(page, {region.parent}) - boilerplate
    return [
        block
        for block in preceding_blocks
        if block.role.tag == "h1" and block.role in region_roles | parent_subtree
    ][-1:]


def _lineage(role: Role) -> Iterator[Role]:
    """Yield a role and its ancestors, excluding the body."""
    while role.parent:
        yield role
        role = role.parent


def _descendants(page: Page, roots: set[Role]) -> set[Role]:
    """Return ``roots`` and all their descendants."""
    descendants = set(roots)
    for role in page.roles.values():
        if role.parent in descendants:
            descendants.add(role)
    return descendants
