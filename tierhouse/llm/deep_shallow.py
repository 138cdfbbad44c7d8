"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort orders the suffixes that differ early. Those still tied at the shallow depth are
likely to share much longer prefixes, so each such group is sorted with a blind trie, which inserts a
suffix with a single comparison regardless of the common prefix length.
"""

from collections.abc import Sequence
from typing import NamedTuple

SHALLOW_DEPTH = 32
KEY_BYTES = 8


class _Branch(NamedTuple):
    """Internal trie node that stores the branching depth but not the shared prefix. Leaves are lists of indices."""

    depth: int
    children: dict[bytes, "_Branch | list[int]"]


def sort_suffixes(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> list[int]:
    """Return the indices that sort the suffixes in ascending byte order. The sort is stable."""
    order: list[int] = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= shallow_depth:
            order += _blind_trie_order(suffixes, group)
        else:
            next_depth = depth + KEY_BYTES
            keys = [suffixes[index][depth:next_depth] for index in group]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            if keys.count(pivot) == len(keys):
                stack.append((group, next_depth))
                continue
            stack.append(
                ([index for index, key in zip(group, keys) if key > pivot], depth)
            )
            stack.append(
                ([index for index, key in zip(group, keys) if key == pivot], next_depth)
            )
            stack.append(
                ([index for index, key in zip(group, keys) if key < pivot], depth)
            )
    return order


def common_prefix(first: bytes, second: bytes) -> int:
    min_length = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:min_length]) ^ int.from_bytes(second[:min_length])
    return min_length - (diff_bits.bit_length() + 7) // 8


def _blind_trie_order(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    trie = {b"": group[:1]}
    for index in group[1:]:
        _insert(trie, suffixes, index)
    order, stack = [], [trie[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, _Branch):
            stack += [
                node.children[label] for label in sorted(node.children, reverse=True)
            ]
        else:
            order += node
    return order


def _insert(trie: dict, suffixes: Sequence[bytes], index: int) -> None:
    """Insert a suffix into the blind trie.

    Following only the branching bytes reaches a leaf with the longest common prefix, which gives the split depth.
    """
    suffix, node = suffixes[index], trie[b""]
    while isinstance(node, _Branch):
        node = node.children.get(suffix[node.depth : node.depth + 1]) or next(
            iter(node.children.values())
        )
    nearest = suffixes[node[0]]
    if nearest == suffix:
        node.append(index)
        return

    depth = common_prefix(nearest, suffix)
    siblings, label = trie, b""
    while isinstance(node := siblings[label], _Branch) and node.depth < depth:
        siblings = node.children
        label = suffix[node.depth : node.depth + 1]
    if not (isinstance(node, _Branch) and node.depth == depth):
        node = siblings[label] = _Branch(depth, {nearest[depth : depth + 1]: node})
    node.children[suffix[depth : depth + 1]] = [index]
