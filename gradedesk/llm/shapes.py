"""Tree alignment and main content extraction for page shapes (serialized DOM structures)."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

# DP tables with more cells than this are worth trimming, and are never held in memory in full.
_SMALL_TABLE = 2**14
_DOMINANT_SHARE = 0.6
_TEMPLATE_WEIGHT = 1e-3


@dataclass
class Node:
    """A shape tree node. `path` is unique within the tree, and `leaves` holds the leaf indices of its subtree."""

    label: str
    path: str
    children: list["Node"] = field(default_factory=list)
    leaves: list[int] = field(default_factory=list)


def parse_shape(shape: str) -> list[Node]:
    """Parse a shape into its nodes in document order, starting with the root."""
    nodes = []
    ancestors = []
    leaf_index = 0
    ordinals = {}
    for line in shape.split("\n"):
        depth, label = line.split(" ")
        del ancestors[int(depth) :]
        base_path = f"{ancestors[-1].path if ancestors else ''}/{label}"
        ordinals[base_path] = ordinals.get(base_path, 0) + 1
        nodes.append(Node(label, f"{base_path}[{ordinals[base_path]}]"))
        if ancestors:
            ancestors[-1].children.append(nodes[-1])
        ancestors.append(nodes[-1])
        if label == "#":
            for node in ancestors:
                node.leaves.append(leaf_index)
            leaf_index += 1
    return nodes


class _TreeMatcher:
    """Computes maximum subtree matchings. Identical subtrees share an integer id (*form*) and are compared once."""

    def __init__(self):
        self._forms: dict[tuple[str, tuple[int, ...]], int] = {}
        self._matched: dict[tuple[int, int], int] = {}
        self.labels: list[str] = []
        self.children: list[tuple[int, ...]] = []

    def form_of(self, node: Node) -> int:
        children = tuple([self.form_of(child) for child in node.children])
        form = self._forms.setdefault((node.label, children), len(self.labels))
        if form == len(self.labels):
            self.labels.append(node.label)
            self.children.append(children)
            self._matched[form, form] = 1 + sum(
                self._matched[child, child] for child in children
            )
        return form

    def size(self, left: int, right: int) -> int:
        """Return the number of pairs in a maximum matching of two forms with the same label."""
        if (left, right) not in self._matched:
            table = _MatchingTable(self, self.children[right])
            scores = table.last_row
            for child in reversed(self.children[left]):
                scores = table.row_above(scores, child)
            self._matched[left, right] = 1 + int(scores[0])
        return self._matched[left, right]

    def aligned(
        self, rows: Sequence[int], columns: Sequence[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield matched index pairs for two full sibling lists. Matching a common prefix or suffix is always optimal."""
        start, height, width = 0, len(rows), len(columns)
        while start < min(height, width) and rows[start] == columns[start]:
            yield start, start
            start += 1
        if height * width > _SMALL_TABLE:
            while start < min(height, width) and rows[height - 1] == columns[width - 1]:
                height, width = height - 1, width - 1
                yield height, width
        rows = rows[start:height]
        columns = columns[start:width]
        j = 0
        if not rows or not columns:
            return
        for i, (scores, scores_below) in enumerate(
            _MatchingTable(self, columns).downwards(rows)
        ):
            while scores[j]:
                gain = (
                    self.size(rows[i], columns[j])
                    if self.labels[rows[i]] == self.labels[columns[j]]
                    else 0
                )
                if scores[j] == scores_below[j + 1] + gain:
                    if gain:
                        yield start + i, start + j
                    j += 1
                    break
                if scores[j] == scores_below[j]:
                    break
                j += 1


class _MatchingTable:
    """Dynamic programming table where cell (i, j) is the maximum matching size of `rows[i:]` and `columns[j:]`."""

    def __init__(self, matcher: _TreeMatcher, columns: Sequence[int]):
        index_by_form = {
            form: index for index, form in enumerate(dict.fromkeys(columns))
        }
        self._matcher = matcher
        self._distinct = len(index_by_form)
        self._places = np.array([index_by_form[form] for form in columns], np.intp)
        self._by_label: dict[str, list[tuple[int, int]]] = {}
        for form, index in index_by_form.items():
            self._by_label.setdefault(matcher.labels[form], []).append((form, index))
        self.last_row = np.zeros(len(columns) + 1, np.int32)

    def row_above(self, scores_below: np.ndarray, form: int) -> np.ndarray:
        if not (candidates := self._by_label.get(self._matcher.labels[form])):
            return scores_below
        gains = np.zeros(self._distinct, np.int32)
        scores = scores_below.copy()
        for candidate, index in candidates:
            gains[index] = self._matcher.size(form, candidate)
        np.maximum(
            scores_below[:-1], scores_below[1:] + gains[self._places], out=scores[:-1]
        )
        return np.maximum.accumulate(scores[::-1])[::-1]

    def downwards(self, rows: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each row with the row below it. Large tables store only checkpoint rows and recompute the rest."""
        stride = (
            math.isqrt(len(rows))
            if len(rows) * len(self._places) > _SMALL_TABLE
            else len(rows)
        )
        checkpoints = {len(rows): (scores := self.last_row)}
        for i in reversed(range(stride, len(rows))):
            scores = self.row_above(scores, rows[i])
            if i % stride == 0:
                checkpoints[i] = scores
        for start in range(0, len(rows), stride):
            block = [checkpoints.pop(min(start + stride, len(rows)))]
            for form in reversed(rows[start : start + stride]):
                block.append(self.row_above(block[-1], form))
            yield from pairwise(reversed(block))


def simple_tree_matching(left: Node, right: Node) -> list[tuple[Node, Node]]:
    """Return a maximum set of node pairs that preserves labels, parents and sibling order (Yang, 1991)."""
    matcher, pairs = _TreeMatcher(), []

    def collect_pairs(
        left_node: Node, right_node: Node, left_form: int, right_form: int
    ) -> None:
        pairs.append((left_node, right_node))
        rows = matcher.children[left_form]
        columns = matcher.children[right_form]
        for i, j in sorted(matcher.aligned(rows, columns)):
            collect_pairs(
                left_node.children[i], right_node.children[j], rows[i], columns[j]
            )

    if left.label == right.label:
        collect_pairs(left, right, matcher.form_of(left), matcher.form_of(right))
    return pairs


def assign_leaf_slots(shape: str, pivot: str) -> list[str]:
    """Return the slot of each leaf in `shape`: the path of the matching node in `pivot`.

    An unmatched leaf gets a path relative to its nearest matched ancestor, so that pages which differ from the
    pivot in the same way still share slots.
    """
    nodes = parse_shape(shape)
    slots = {
        left.path: right.path
        for left, right in simple_tree_matching(nodes[0], parse_shape(pivot)[0])
    }
    for node in nodes:
        for child in node.children:
            slots.setdefault(
                child.path, f"{slots[node.path]}+{child.path[len(node.path) :]}"
            )
    return [slots[node.path] for node in nodes if node.label == "#"]


def find_content_region(
    shape: str, sizes: Sequence[int], is_constant: Sequence[bool]
) -> dict[int, bool]:
    """Find the main content element and map each of its leaves to whether it is template text.

    `sizes` holds each leaf's character count across all pages with this shape. The search descends towards most of
    the variable text, but doesn't separate a headline from its body or a section from its siblings, and stops at an
    article. If the markup declares the main content, its headline and largest leaf aren't template even if constant.
    """
    nodes = parse_shape(shape)
    weights = [
        size * (_TEMPLATE_WEIGHT if constant else 1)
        for size, constant in zip(sizes, is_constant, strict=True)
    ]
    h1_leaves = {
        leaf for node in nodes if node.label.startswith("h1.") for leaf in node.leaves
    }
    headlines = {leaf for leaf in h1_leaves if not is_constant[leaf]}
    declared_leaves = {
        leaf for node in nodes if node.label.endswith("!") for leaf in node.leaves
    }
    article_leaves = {
        leaf
        for node in nodes
        if node.label.startswith("article.")
        for leaf in node.leaves
    }
    teasers_only = (
        headlines
        and headlines.isdisjoint(declared_leaves)
        and 4 * sum(weights[n] for n in declared_leaves) < sum(weights)
    )
    has_declared_content = (
        any(node.label.endswith("!") for node in nodes) and not teasers_only
    )
    if has_declared_content:
        if not declared_leaves:
            return {}
        weights = [
            weight if leaf in declared_leaves else 0
            for leaf, weight in enumerate(weights)
        ]
        headlines &= declared_leaves

    def sum_weights(node: Node) -> float:
        return sum(weights[leaf] for leaf in node.leaves)

    region = nodes[0]
    while region.children and not region.label.startswith("article."):
        child = max(region.children, key=sum_weights)
        has_same_label_sibling = (
            sum(sibling.label == child.label for sibling in region.children) > 1
        )
        may_drop_content = has_same_label_sibling or not headlines.isdisjoint(
            region.leaves
        )
        if (
            child.label == "#"
            or child.label.startswith("h1.")
            or sum_weights(child) < _DOMINANT_SHARE * sum_weights(region)
            or (may_drop_content and headlines.isdisjoint(child.leaves))
            or (region.label.endswith("!") and article_leaves.isdisjoint(child.leaves))
        ):
            break
        region = child
    leaves = [leaf for leaf in region.leaves if weights[leaf]]
    protected_leaves = (
        {max(leaves, key=sizes.__getitem__), *h1_leaves & article_leaves}
        if has_declared_content
        else set()
    )
    return {leaf: is_constant[leaf] and leaf not in protected_leaves for leaf in leaves}
