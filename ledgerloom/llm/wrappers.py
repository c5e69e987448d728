"""Wrapper induction: align the DOM trees of a host's pages to separate the site template from the content.

The wrapper is a tree of slots. Each layout is aligned with it using simple tree matching (Yang, "Identifying
syntactic differences between two programs", 1991), and unmatched nodes become new slots. Text that repeats
across pages in the same slot is template text. The article is in the slot that varies most. Other variable
content, such as ads and comments, either lies outside that slot or is marked as boilerplate by the markup.
"""

import json
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from operator import itemgetter

from xxhash import xxh3_64_intdigest

from ledgerloom.llm.dom import (
    FLOW_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Node,
    Page,
)

# Sentinel key for slot-level totals. Text keys are never negative, so it cannot collide with one.
WHOLE_SLOT = -1
# Above this count, siblings with the same label are treated as list items and share a slot.
_MAX_DISTINCT_SIBLINGS = 8
# Text is constant if it appears on at least this fraction of pages. Different articles can share a paragraph by
# chance, so classifying a paragraph as template requires more pages than classifying a standalone node.
_CONSTANT_THRESHOLD = 0.9
_MIN_PAGES_FOR_CONSTANT_NODE = 2
_MIN_PAGES_FOR_CONSTANT_PARAGRAPH = 8
_SEMANTIC_MARKUP_BONUS = 4
_LANDMARK_TAGS = ("nav", "header", "footer", "aside")


@dataclass(eq=False)
class Shape:
    """A page's DOM tree, with the items of each list collapsed into a single node."""

    label: tuple[str, str]
    children: list["Shape"]


@dataclass(eq=False)
class Slot:
    """A node in the wrapper tree. Its ``number`` is always greater than its parent's."""

    label: tuple[str, str]
    children: list["Slot"] = field(default_factory=list)
    number: int = 0


@dataclass(eq=False)
class SlotCounts:
    """Statistics for one slot, aggregated over a host's pages."""

    pages: int = 0
    instances: int = 0
    chars: int = 0
    linked: int = 0
    pages_with_text: Counter = field(default_factory=Counter)
    recurring: int = 0
    variation: float = 0.0


@dataclass
class TextStats:
    """One page's statistics for a layout position (``place``), either in total or for the text with a given key.

    ``usable`` counts non-boilerplate characters. Those outside links are attributed either to the position
    itself (``own``) or to its enclosing container, ``home`` (``lifted``).
    """

    place: int
    key: int
    home: int
    instances: int = 0
    chars: int = 0
    linked: int = 0
    usable: int = 0
    own: int = 0
    lifted: int = 0


def match_trees(left: Shape | Slot, right: Shape | Slot) -> tuple[int, list[tuple]]:
    """Return ``(size, matching)`` for the maximum matching of two trees that preserves labels, ancestry and order.

    Each entry of the matching is ``(left child index, right child index, subtree matching)``. Only children with
    equal labels are compared, using a Pareto frontier of the best size for each prefix of ``right``'s children.
    """
    if not left.children or not right.children:
        return 1, []
    positions_by_label = defaultdict(list)
    for position, child in enumerate(right.children):
        positions_by_label[child.label].append(position)
    frontier = [(-1, 0, None)]
    for index, child in enumerate(left.children):
        for position in reversed(positions_by_label.get(child.label, ())):
            insert_at = bisect_left(frontier, position, key=itemgetter(0))
            _, size, previous = frontier[insert_at - 1]
            subtree_size, subtree_matching = match_trees(
                child, right.children[position]
            )
            size = size + subtree_size
            dominated_end = insert_at
            while dominated_end < len(frontier) and (
                frontier[dominated_end][1],
                -frontier[dominated_end][0],
            ) < (size, -position):
                dominated_end += 1
            if dominated_end == len(frontier) or frontier[dominated_end][0] > position:
                frontier[insert_at:dominated_end] = [
                    (position, size, (previous, (index, position, subtree_matching)))
                ]
    _, size, backpointer = frontier[-1]
    matching = []
    while backpointer:
        backpointer, pair = backpointer
        matching.append(pair)
    return size + 1, matching[::-1]


def align_layouts(layouts: Iterable[str]) -> dict[str, list[int]]:
    """Align a host's distinct layouts, largest first, and map each layout to the slot numbers of its positions."""
    sizes, remaining_labels = {}, Counter()
    for layout in set(layouts):
        entries = json.loads(layout)
        sizes[layout] = len(entries)
        remaining_labels.update((tag, name) for _, tag, name in entries)
    root, slot_counter = Slot(("body", "")), count(1)

    def merge(shape: Shape, slot: Slot, matching: list[tuple]) -> list[int]:
        remaining_labels[shape.label] -= 1
        matches, merged, cursor, slot_numbers = (
            {index: rest for index, *rest in matching},
            [],
            0,
            [slot.number],
        )
        for index, child in enumerate(shape.children):
            position, subtree_matching = matches.get(index, (None, []))
            if position is None:
                merged.append(Slot(child.label, number=next(slot_counter)))
            else:
                merged += slot.children[cursor : position + 1]
                cursor = position + 1
            slot_numbers += merge(child, merged[-1], subtree_matching)
        # Prune slots whose label is in no remaining layout: they cannot match again and would only slow the search.
        slot.children = [
            child
            for child in merged + slot.children[cursor:]
            if remaining_labels[child.label]
        ]
        return slot_numbers

    aligned = {}
    for layout in sorted(sizes, key=lambda layout: (-sizes[layout], layout)):
        shape = _parse_layout_shape(layout)
        aligned[layout] = merge(shape, root, match_trees(shape, root)[1])
    return aligned


def _parse_layout_shape(layout: str) -> Shape:
    shapes = []
    for parent, tag, name in json.loads(layout):
        shapes.append(Shape((tag, name), []))
        if parent >= 0:
            shapes[parent].children.append(shapes[-1])
    return shapes[0]


def _build_layout(page: Page) -> tuple[str, dict[int, int]]:
    """Return a page's layout and the layout position of every node whose subtree contains text.

    A layout is a JSON list of ``(parent, tag, name)`` entries in document order. List items share one position.
    """
    children = defaultdict(list)
    has_text = {block.node for block in page.blocks}
    layout = []
    node_positions = {}
    for index in range(len(page.nodes) - 1, 0, -1):
        if index in has_text:
            has_text.add(page.nodes[index].parent)
            children[page.nodes[index].parent].append(index)

    def add_subtree(parent: int, label: tuple[str, str], nodes: list[int]) -> None:
        position = len(layout)
        layout.append((parent, *label))
        node_positions.update(dict.fromkeys(nodes, position))
        child_nodes = (
            child for node in nodes for child in reversed(children.get(node, ()))
        )
        labelled_children = [(page.nodes[child].label, child) for child in child_nodes]
        if not labelled_children:
            return
        label_counts = Counter(map(itemgetter(0), labelled_children))
        groups = defaultdict(list)
        for child_label, child in labelled_children:
            is_list_item = (
                len(nodes) > 1
                or child_label[0] in FLOW_TAGS
                or label_counts[child_label] > _MAX_DISTINCT_SIBLINGS
            )
            groups[child_label, None if is_list_item else child].append(child)
        for (child_label, _), members in groups.items():
            add_subtree(position, child_label, members)

    add_subtree(-1, page.nodes[0].label, [0])
    return json.dumps(layout, separators=(",", ":")), node_positions


class Wrapper:
    """The template shared by one host's pages, induced in memory."""

    def __init__(self, pages: list[Page]):
        self._pages = list(map(PageLayout, pages))
        aligned = align_layouts(page.layout for page in self._pages)
        slots = defaultdict(SlotCounts)
        for page in self._pages:
            page.take_slots([slots[number] for number in aligned[page.layout]])
        distinct_pages = list(
            {page.usable_text_keys(): page for page in self._pages}.values()
        )
        for page in distinct_pages:
            page.count_texts()
        for page in distinct_pages:
            page.count_variation()

    def main_texts(self) -> list[str]:
        """Return the article text of each page, with blocks joined by newlines."""
        return [page.main_text() for page in self._pages]


class PageLayout:
    """A page and its ``layout``. Call ``take_slots`` before extracting the article."""

    def __init__(self, page: Page):
        self._nodes, self._blocks = page
        self.layout, self._places = _build_layout(page)
        self._slots: dict[int, SlotCounts] = {}
        self._keys = [
            xxh3_64_intdigest(block.text.encode()) >> 1 for block in self._blocks
        ]
        self._furniture = self._outermost_furniture()
        self._usable = [
            index
            for index, block in enumerate(self._blocks)
            if not self._furniture[block.node]
        ]
        self._parts = Counter(block.node for block in self._blocks)
        self._parts.update(self._nodes[node].parent for node in self._places)

    def take_slots(self, slots: list[SlotCounts]) -> None:
        """Assign each node its slot, given one slot per layout position."""
        self._slots = {node: slots[position] for node, position in self._places.items()}

    def tallies(self) -> list[TextStats]:
        """Return this page's contribution to the host statistics: one record per position and per distinct text in it."""
        totals = {
            position: TextStats(position, WHOLE_SLOT, position, n)
            for position, n in Counter(self._places.values()).items()
        }
        stats_by_text = {}
        for block, key in zip(self._blocks, self._keys):
            position = self._places[block.node]
            totals[position].chars += len(block.text)
            totals[position].linked += block.linked
            stats = stats_by_text.setdefault(
                (position, key), TextStats(position, key, position)
            )
            if not self._furniture[block.node]:
                stats.usable += len(block.text)
                if (container_position := self._places[self._home(block)]) == position:
                    stats.own += len(block.text) - block.linked
                else:
                    stats.home = container_position
                    stats.lifted += len(block.text) - block.linked
        return [*totals.values(), *stats_by_text.values()]

    def usable_text_keys(self) -> tuple[int, ...]:
        """Return the hashes of the non-boilerplate blocks, for deduplicating pages.

        Duplicate pages must be counted only once, or their article would look constant.
        """
        return tuple(self._keys[index] for index in self._usable)

    def count_texts(self) -> None:
        for slot, instances in Counter(self._slots.values()).items():
            slot.pages += 1
            slot.instances += instances
        for slot, key in {
            (self._slots[block.node], key)
            for block, key in zip(self._blocks, self._keys)
        }:
            slot.pages_with_text[key] += 1
        for block in self._blocks:
            self._slots[block.node].chars += len(block.text)
            self._slots[block.node].linked += block.linked

    def count_variation(self) -> None:
        """Add non-link text to the variation score of its container's slot, down-weighted by document frequency."""
        for index in self._usable:
            block = self._blocks[index]
            doc_frequency = self._sharing(index)
            self._slots[block.node].recurring += (
                len(block.text) if doc_frequency > 1 else 0
            )
            self._slots[self._home(block)].variation += (
                len(block.text) - block.linked
            ) / doc_frequency**3

    def main_text(self) -> str:
        return "\n".join(block.text for block in self.article())

    def article(self) -> list[Block]:
        """Return the blocks in and around the node whose slot varies most, minus template, links and boilerplate."""
        first_blocks = {
            self._home(self._blocks[index]): index for index in reversed(self._usable)
        }
        if not first_blocks:
            return []
        headlines = self._headlines("h1") or self._headlines("h2")
        titled_nodes = {self._home(self._blocks[index]) for index in headlines}
        best_node = max(
            sorted(first_blocks),
            key=lambda container: self._merit(container, container in titled_nodes),
        )
        region = self._region(best_node, first_blocks, titled_nodes)
        body = [index for index in self._usable if self._blocks[index].node in region]
        titles = [index for index in headlines if self._blocks[index].node in region]
        if not titles and (
            preceding := [
                index
                for index in headlines
                if index < body[0] and self._can_head(index, best_node)
            ]
        ):
            titles = preceding[-1:]
            body = self._lead(preceding[-1], body[0]) + body
        content = (index for index in body if not self._is_template(index, best_node))
        return [self._blocks[index] for index in sorted({*titles, *content})]

    def _can_head(self, headline: int, best_node: int) -> bool:
        return self._blocks[headline].tag == "h1" or self._home(
            self._blocks[headline]
        ) in self._lineage(best_node)

    def _lead(self, headline: int, body_start: int) -> list[int]:
        """Return the blocks between a detached headline and the article body that share the headline's container."""
        container = self._home(self._blocks[headline])
        between = (index for index in self._usable if headline < index < body_start)
        return [
            index for index in between if self._home(self._blocks[index]) == container
        ]

    def _merit(self, container: int, is_titled: bool) -> float:
        ancestor_tags = {self._nodes[node].tag for node in self._lineage(container)}
        num_signals = (
            ("article" in ancestor_tags) + ("main" in ancestor_tags) + is_titled
        )
        return (
            self._slots[container].variation
            / max(1, self._slots[container].instances)
            * _SEMANTIC_MARKUP_BONUS**num_signals
        )

    def _region(
        self, best_node: int, first_blocks: dict[int, int], titled_nodes: set[int]
    ) -> set[int]:
        """Return all nodes in the ``<article>`` enclosing ``best_node``, or else in it and its related sections."""
        article = next(
            (
                node
                for node in self._lineage(best_node)
                if self._nodes[node].tag == "article"
            ),
            None,
        )
        region = (
            {article}
            if article
            else {best_node, *self._sections(best_node, first_blocks, titled_nodes)}
        )
        for index, node in enumerate(self._nodes):
            if node.parent in region:
                region.add(index)
        return region

    def _sections(
        self, best_node: int, first_blocks: dict[int, int], titled_nodes: set[int]
    ) -> set[int]:
        """Return sibling containers structured like ``best_node``, if a name or headings show they form one article."""

        def get_signature(container: int) -> tuple[tuple, Node]:
            outer = container
            while outer > 0 and self._parts[self._nodes[outer].parent] == 1:
                outer = self._nodes[outer].parent
            return self._nodes[container].label, self._nodes[outer]

        ancestors = {
            node
            for container in first_blocks
            for node in self._lineage(self._nodes[container].parent)
        }
        (tag, name), outer = signature = get_signature(best_node)
        similar = {
            container
            for container in first_blocks.keys() - ancestors
            if get_signature(container) == signature
        }
        if titled_nodes & {best_node, *similar}:
            return {
                container
                for container in similar
                if self._is_own_heading(first_blocks[container])
            }
        return (
            similar
            if name or tag == "section" or outer.parent in titled_nodes - {0}
            else set()
        )

    def _is_template(self, index: int, best_node: int) -> bool:
        """Return whether a block is constant text, a link list, or a widget that rotates through a few texts."""
        node = self._blocks[index].node
        slot = self._slots[node]
        article_slot = self._slots[best_node]
        if node != best_node and 2 * slot.linked > slot.chars:
            return True
        if 2 * article_slot.recurring > article_slot.chars:
            # The pages are versions of the same articles, so repeated text is not evidence of a template.
            return False
        is_widget = node != best_node and self._nodes[node].tag not in FLOW_TAGS
        min_pages = (
            _MIN_PAGES_FOR_CONSTANT_PARAGRAPH
            if slot is article_slot
            else _MIN_PAGES_FOR_CONSTANT_NODE
        )
        page_threshold = max(min_pages, _CONSTANT_THRESHOLD * article_slot.pages)
        is_rotating = (
            is_widget
            and slot.pages >= page_threshold
            and 2 * slot.recurring > slot.chars
        )
        return is_rotating or self._sharing(index) >= page_threshold

    def _headlines(self, tag: str) -> list[int]:
        return [
            index
            for index, block in enumerate(self._blocks)
            if block.tag == tag and self._is_headline(index)
        ]

    def _is_headline(self, index: int) -> bool:
        """Return whether a heading belongs to the article rather than the site.

        A site heading is constant across pages or, when there is only one page, is in the page header.
        """
        node = self._blocks[index].node
        boilerplate_root = self._furniture[node]
        slot = self._slots[node]
        in_article = any(
            self._nodes[ancestor].tag in ("article", "main")
            for ancestor in self._lineage(boilerplate_root or node)
        )
        varies = self._sharing(index) < max(2, _CONSTANT_THRESHOLD * slot.pages)
        if boilerplate_root:
            is_header = "header" in "".join(self._nodes[boilerplate_root].label).lower()
            return is_header and (in_article or varies and slot.pages > 1)
        return varies or in_article and self._blocks[index].tag == "h1"

    def _is_own_heading(self, index: int) -> bool:
        return self._blocks[index].tag in HEADING_TAGS and self._is_headline(index)

    def _sharing(self, index: int) -> int:
        return self._slots[self._blocks[index].node].pages_with_text[self._keys[index]]

    def _home(self, block: Block) -> int:
        """Return a block's content container, skipping lists, tables and nodes with only a single bare text."""
        node = block.node
        is_single_text = block.tag not in PARAGRAPH_TAGS and self._parts[node] == 1
        if is_single_text and self._nodes[node].tag not in ("body", "article", "main"):
            node = self._nodes[node].parent
        while self._nodes[node].tag in FLOW_TAGS:
            node = self._nodes[node].parent
        return node

    def _lineage(self, node: int) -> Iterator[int]:
        while node >= 0:
            yield node
            node = self._nodes[node].parent

    def _outermost_furniture(self) -> list[int]:
        """Return each node's outermost enclosing boilerplate node, or 0. Nodes wrapping the whole article are exempt."""
        non_link_chars = [0] * len(self._nodes)
        titled_nodes = set()
        for block in self._blocks:
            non_link_chars[block.node] += len(block.text) - block.linked
            if block.tag == "h1":
                titled_nodes.update(self._lineage(block.node))
        for index in range(len(self._nodes) - 1, 0, -1):
            non_link_chars[self._nodes[index].parent] += non_link_chars[index]
        exempt_nodes = {
            node
            for node in titled_nodes
            if 2 * non_link_chars[node] > non_link_chars[0]
            and self._nodes[node].tag not in _LANDMARK_TAGS
        }
        exempt_nodes.update(
            *(
                self._lineage(index)
                for index, node in enumerate(self._nodes)
                if node.tag == "main"
            )
        )
        outermost = [0]
        for index, node in enumerate(self._nodes[1:], start=1):
            outermost.append(
                outermost[node.parent]
                or (index if node.furniture and index not in exempt_nodes else 0)
            )
        return outermost
