"""Burrows-Wheeler transforms of string collections, merged without sorting suffixes again."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass
class Shard:
    """Transform of some byte strings: the symbols before every suffix, in suffix order.

    The suffix at place ``i`` starts at byte ``offset[i]`` of string
    ``string[i]``, and ``before[i]`` packs the ``step`` symbols that precede it,
    -1 if there are fewer.  Symbol 0 stands for a string's end; bytes are
    numbered from 1 on.  ``first`` packs the symbols that every suffix begins with.
    ``short`` packs the suffixes of under ``step`` bytes; any longer one
    precedes another by ``step`` bytes.  Both are filled up with 0.
    """

    before: np.ndarray
    first: np.ndarray
    short: np.ndarray
    string: np.ndarray
    offset: np.ndarray


def byte_numbers(strings: list[bytes]) -> np.ndarray:
    """Number from 1 on for every byte that occurs, in byte order."""
    used = np.bincount(np.frombuffer(b"".join(strings), np.uint8), minlength=256) > 0
    return np.where(used, np.cumsum(used), 0)


def _pack(text: np.ndarray, left: np.ndarray, length: int, bits: int) -> np.ndarray:
    """The first ``length`` symbols of every suffix in one integer; those past its end are 0."""
    key = np.zeros(len(text), np.int64)
    for i in range(length):
        key <<= bits
        reach = max(0, len(text) - i)
        key[:reach] |= np.where(left[:reach] >= i, text[i:], 0)
    return key


def _sort(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of up to ``bits`` bits and where each stood; sorting place and key as one integer is fastest."""
    places = len(key).bit_length()
    if bits + places > 63:
        order = np.argsort(key)
        return key[order], order
    both = np.sort((key << places) | np.arange(len(key)))
    return both >> places, both & ((1 << places) - 1)


def build_shard(strings: list[bytes], numbers: np.ndarray, depth: int, head: int, step: int) -> Shard:
    """Sort the suffixes of ``strings`` by ``depth`` bytes: first by a few packed symbols, then by doubling the compared length."""
    size = np.fromiter((len(s) + 1 for s in strings), np.int64, len(strings))
    end = np.cumsum(size) - 1
    text = np.zeros(int(size.sum()), np.int64)
    inside = np.ones(len(text), bool)
    inside[end] = False
    text[inside] = numbers[np.frombuffer(b"".join(strings), np.uint8)]
    string = np.repeat(np.arange(len(strings)), size)
    left = end[string] - np.arange(len(text))  # bytes before the end of the string
    bits, places = int(numbers.max(initial=1)).bit_length(), len(text).bit_length()
    ahead = _pack(text, left, step, bits)
    length = max(1, (63 - places) // bits)
    key, order = _sort(_pack(text, left, length, bits), length * bits)
    while length < depth:
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        if new.all():
            break
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(new)
        key = rank << places
        reaches = np.flatnonzero(left >= length)
        key[reaches] |= rank[reaches + length]
        key, order = _sort(key, 2 * places)
        length *= 2
    offset = order - (end - size + 1)[string[order]]
    return Shard(np.where(offset >= step, ahead[np.maximum(order - step, 0)], -1), _pack(text, left, head, bits)[order],
                 ahead[left < step], string[order], offset)


def _members(key: np.ndarray) -> np.ndarray:
    """Twice the number of each key's group, plus 1 for the second shard, in sorted order; keys have the shard as last bit."""
    key = np.sort(key)
    group = key >> 1
    member = np.zeros(len(key), np.int64)
    np.cumsum(group[1:] != group[:-1], out=member[1:])
    return (member << 1) | (key & 1)


def merge_shards(a: Shard, b: Shard, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave two shards and find which suffixes share their first bytes.

    Returns, in merged order, which shard each suffix comes from, and a group
    number that is equal for suffixes that begin with the same bytes: those in
    ``first`` and ``step`` more for every round.
    A round refines an interleave that is right for h bytes: every suffix deals
    out the one that starts ``step`` bytes earlier, by the symbols between them,
    which makes it right for h + ``step`` bytes.  Neighbours part in the round in
    which their common prefix ends, which gives the common prefixes without
    comparing text.
    """
    n = len(a.before) + len(b.before)
    places = (2 * n + 1).bit_length()
    short = np.concatenate([a.short << places, (b.short << places) | 1])
    # Within a group, a shard's own suffixes keep their order.
    member = _members(np.concatenate([a.first << 1, (b.first << 1) | 1]))
    before = np.empty(n, np.int64)
    for _ in range(rounds):
        from_b = (member & 1).astype(bool)
        before[~from_b], before[from_b] = a.before, b.before
        dealt = before >= 0
        member = _members(np.concatenate([short, ((before << places) | member)[dealt]]))
    return (member & 1).astype(bool), member >> 1


def shared_prefixes(strings: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """String, offset and group of every suffix of at least ``depth`` bytes; groups share ``depth`` bytes.

    The strings are transformed in two shards, which are then merged.
    """
    half = (len(strings) + 1) // 2
    numbers, size = byte_numbers(strings), np.fromiter((len(s) for s in strings), np.int64, len(strings))
    bits = int(numbers.max(initial=1)).bit_length()
    # As many symbols as fit into an integer: at first beside the shard, in a round beside the group.
    step = max(1, min(depth, (62 - int(2 * (size + 1).sum() + 1).bit_length()) // bits))
    rounds = math.ceil((depth - min(depth, 62 // bits)) / step)
    head = depth - rounds * step
    a, b = (build_shard(part, numbers, depth, head, step) for part in (strings[:half], strings[half:]))
    source, group = merge_shards(a, b, rounds)
    string, offset = np.empty(len(source), np.int64), np.empty(len(source), np.int64)
    string[~source], string[source] = a.string, b.string + half
    offset[~source], offset[source] = a.offset, b.offset
    whole = offset + depth <= size[string]
    return string[whole], offset[whole], group[whole]
