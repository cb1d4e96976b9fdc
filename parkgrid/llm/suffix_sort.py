"""Deep-shallow sorting of equally long byte strings that lie in one buffer.

The shallow phase is a multikey quicksort that takes eight bytes at a time:
it orders all groups of strings with an equal start at once.  Groups that are
still together at the shallow depth have long common prefixes; comparing them
eight bytes at a time would look at every byte of every string again and again.
They are ordered by blind tries: all members are compared with one of them,
and only the place and the byte where a member first differs decide its branch.
"""

from __future__ import annotations

import numpy as np


def _word(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Eight bytes at each position as one number that sorts like the bytes."""
    value = np.zeros(len(at), np.uint64)
    for k in range(8):
        value = (value << np.uint64(8)) | data[at + k]
    return value


def _numbered(*keys: np.ndarray) -> np.ndarray:
    """Group numbers of a sorted sequence: a new one where any key changes."""
    new = np.zeros(len(keys[0]), bool)
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.cumsum(new)


def _shared(groups: np.ndarray) -> np.ndarray:
    """Marks members of groups of two or more in a sorted sequence."""
    same = groups[1:] == groups[:-1]
    out = np.zeros(len(groups), bool)
    out[1:] |= same
    out[:-1] |= same
    return out


def deep_shallow_sort(
    data: np.ndarray, at: np.ndarray, groups: np.ndarray, width: int, shallow: int = 24
) -> tuple[np.ndarray, np.ndarray]:
    """Order the strings ``data[at : at + width]`` within each group.

    Returns the order and, in that order, a number that is the same for equal
    strings of one group only.  Equal strings keep their input order.  ``data``
    must have at least eight bytes behind the last string.
    """
    order = np.argsort(groups, kind="stable")
    part = _numbered(groups[order])
    for depth in range(0, min(shallow, width // 8 * 8), 8):
        open_ = np.flatnonzero(_shared(part))
        if not len(open_):
            break
        words = _word(data, at[order[open_]] + depth)
        moved = np.lexsort((words, part[open_]))
        order[open_] = order[open_][moved]
        full = np.zeros(len(part), np.uint64)
        full[open_] = words[moved]
        part = _numbered(part, full)
    equal = np.zeros(len(part), bool)
    pending = np.flatnonzero(_shared(part))
    while len(pending):
        members, tries = order[pending], part[pending]
        heads = np.searchsorted(tries, tries)  # each group's first member is its pivot
        pivot = members[heads]
        differs, greater, byte = _first_difference(data, at[members], at[pivot], width)
        # Smaller strings come first, those that part early before those that part late.
        rank = np.where(greater, 2 * width - differs, differs)
        rank = np.where(differs == width, width, rank)
        moved = np.lexsort((byte, rank, tries))
        order[pending] = members[moved]
        fine = np.zeros((2, len(part)), np.int64)
        fine[:, pending] = rank[moved], byte[moved]
        equal[pending] = differs[moved] == width
        part = _numbered(part, *fine)
        pending = np.flatnonzero(_shared(part) & ~equal)
    return order, part


def _first_difference(data: np.ndarray, a: np.ndarray, b: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where ``a``'s strings first differ from ``b``'s (``width``: nowhere), whether they are greater, and their byte there."""
    differs = np.full(len(a), width)
    left = np.flatnonzero(a != b)
    for depth in range(0, width, 8):
        if not len(left):
            break
        x, y = _word(data, a[left] + depth), _word(data, b[left] + depth)
        if depth + 8 > width:
            drop = np.uint64(8 * (depth + 8 - width))
            x, y = x >> drop << drop, y >> drop << drop
        other = x != y
        apart = (x ^ y)[other]
        zero_bytes = np.zeros(len(apart), np.int64)
        for k in range(7, 0, -1):
            zero_bytes += apart < (np.uint64(1) << np.uint64(8 * k))
        differs[left[other]] = depth + zero_bytes
        left = left[~other]
    inside = differs < width
    place = np.where(inside, differs, 0)
    byte = np.where(inside, data[a + place], 0).astype(np.int64)
    return differs, inside & (byte > data[b + place]), byte
