"""Deep-shallow sorting of many suffixes by their first bytes.

Suffixes are first split by multikey quicksort, eight bytes a step and all
groups at once, down to a shallow depth. Groups that still agree there mostly
share much more. Each of them is ordered by a blind trie, which looks only at
the bytes in which its strings part, and compares each new string with a single
other one in full.
"""

from __future__ import annotations

import numpy as np

#: Bytes that quicksort looks at before the tries take over; a multiple of eight.
SHALLOW = 64


def trie_order(strings: list[bytes]) -> list[list[int]]:
    """Places of strings of one length in sorted order, equal strings together.

    An inner node is ``[depth, children by byte]``, a leaf ``[-1, string, places]``.
    """
    root = [-1, strings[0], [0]]
    for place in range(1, len(strings)):
        string = strings[place]
        node = root
        while node[0] >= 0:  # blind: a byte that no child has leads anywhere
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        other = node[1]
        if other == string:
            node[2].append(place)
            continue
        differing = int.from_bytes(string) ^ int.from_bytes(other)
        depth = len(string) - (differing.bit_length() + 7) // 8
        parent, node = None, root
        while 0 <= node[0] < depth:
            parent, node = node, node[1][string[node[0]]]
        leaf = [-1, string, [place]]
        if node[0] == depth:
            node[1][string[depth]] = leaf
            continue
        split = [depth, {other[depth]: node, string[depth]: leaf}]
        if parent is None:
            root = split
        else:
            parent[1][string[parent[0]]] = split
    ordered, stack = [], [root]
    while stack:
        node = stack.pop()
        if node[0] < 0:
            ordered.append(node[2])
        else:
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
    return ordered


def sort_suffixes(data: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order the strings of ``length`` bytes that begin at ``starts``.

    Returns their places in sorted order and, for each, whether it equals the
    one before it. Equal strings keep their order.
    """
    padded = data + bytes(8)
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    order = np.arange(len(starts))
    same = np.zeros(len(starts), bool)
    slots, group = order.copy(), np.zeros(len(starts), np.int64)
    for depth in range(0, min(length, SHALLOW), 8):
        if not len(slots):
            break
        places = order[slots]
        word = words[starts[places] + depth].astype(np.uint64)
        if length - depth < 8:
            word >>= np.uint64(8 * (8 - length + depth))
        sorted_ = np.lexsort((word, group))
        order[slots], word = places[sorted_], word[sorted_]
        new = np.ones(len(slots), bool)
        new[1:] = (word[1:] != word[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new) - 1
        shared = np.bincount(group)[group] > 1
        slots, group = slots[shared], group[shared]
    if length <= SHALLOW:
        same[slots[1:]] = group[1:] == group[:-1]
        return order, same
    places = order[slots]
    rest = [data[at + SHALLOW : at + length] for at in starts[places].tolist()]
    cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(slots)).tolist()
    ordered, repeats = [], []
    for low, high in zip(cuts, cuts[1:]):
        for equal in trie_order(rest[low:high]):
            ordered += [low + place for place in equal]
            repeats += [False] + [True] * (len(equal) - 1)
    order[slots] = places[np.array(ordered, np.int64)]
    same[slots] = repeats
    return order, same
