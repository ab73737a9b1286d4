"""Best-fit-decreasing bin packing over groups of identical items.

The best-fit bin for an item remains the best fit for the next item of that size until it is full. Identical items
are therefore placed in bulk, and consecutive bins in the same state are stored as one entry. The result matches
placing items one at a time, but the cost scales with the number of distinct sizes.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class ItemGroup(NamedTuple):
    """A group of ``count`` items of the same ``size``, each occupying ``slots`` positions in its bin."""

    size: int
    slots: int
    count: int


class BinGroup(NamedTuple):
    """A group of ``count`` bins numbered from ``first``, each with free capacity ``room`` and ``used_slots`` filled."""

    room: int
    first: int
    count: int
    used_slots: int


class Placement(NamedTuple):
    """Assignment of a group's items from ``first_item``: ``per_bin`` to each of ``bins`` bins from ``first_bin``."""

    size: int
    slots: int
    first_item: int
    per_bin: int
    first_bin: int
    bins: int
    first_slot: int


@dataclass
class _TreapNode:
    bins: BinGroup
    priority: float
    left: _TreapNode | None = None
    right: _TreapNode | None = None


def _split(
    node: _TreapNode | None, key: tuple
) -> tuple[_TreapNode | None, _TreapNode | None]:
    """Split a treap into the entries less than ``key`` and those greater than or equal to it."""
    if node is None:
        return None, None
    if node.bins < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _TreapNode | None, right: _TreapNode | None) -> _TreapNode | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


class OpenBins:
    """Bins ordered by free capacity, then index, in a treap (a search tree balanced by random priorities)."""

    def __init__(self) -> None:
        self._root: _TreapNode | None = None
        self._priorities = random.Random(0)

    def add(self, bins: BinGroup) -> None:
        if bins.count:
            left, right = _split(self._root, bins)
            self._root = _merge(
                _merge(left, _TreapNode(bins, self._priorities.random())), right
            )

    def pop_tightest(self, size: int) -> BinGroup | None:
        """Remove and return the entry with the smallest free capacity that fits ``size``, if any."""
        left, right = _split(self._root, (size,))
        node = right
        while node and node.left:
            node = node.left
        if node:
            _, right = _split(right, (node.bins.room, node.bins.first + 1))
        self._root = _merge(left, right)
        return node.bins if node else None

    def pop_emptiest(self) -> BinGroup:
        """Remove and return the entry with the largest free capacity, which may be negative."""
        node = self._root
        while node.right:
            node = node.right
        return self.pop_tightest(node.bins.room)


def best_fit_decreasing(
    groups: Sequence[ItemGroup], capacity: int, max_bins: float = math.inf
) -> Iterator[Placement]:
    """Place all items, largest first. An item that fits no open bin gets a new one, even if it exceeds ``capacity``.

    Once ``max_bins`` bins are open, such an item overfills the least-loaded bin instead.
    """
    open_bins, n_open = OpenBins(), 0
    for size, slots, count in sorted(groups, reverse=True):
        n_placed = 0
        while remaining := count - n_placed:
            target = open_bins.pop_tightest(size) or (
                open_bins.pop_emptiest() if n_open == max_bins else None
            )
            free, first_bin, n_bins, used_slots = target or BinGroup(
                capacity, n_open, min(remaining, max_bins - n_open), 0
            )
            per_bin = max(1, min(free // size, remaining)) if size else remaining
            n_filled = min(n_bins, remaining // per_bin)
            yield Placement(
                size, slots, n_placed, per_bin, first_bin, n_filled, used_slots
            )
            n_placed += per_bin * n_filled
            open_bins.add(
                BinGroup(
                    free - per_bin * size,
                    first_bin,
                    n_filled,
                    used_slots + per_bin * slots,
                )
            )
            if target:
                open_bins.add(
                    BinGroup(free, first_bin + n_filled, n_bins - n_filled, used_slots)
                )
            else:
                n_open += n_filled


def balanced_capacity(groups: Sequence[ItemGroup], n_bins: int) -> int:
    """Return the average load per bin after giving each item larger than that average a bin of its own.

    When packed at this capacity, the loads of the remaining bins differ by at most the largest item size.
    """
    remaining_size = sum(group.size * group.count for group in groups)
    for group in sorted(groups, reverse=True):
        if group.size * n_bins <= remaining_size:
            break
        remaining_size = remaining_size - group.size * group.count
        n_bins = n_bins - group.count
    return remaining_size // n_bins
