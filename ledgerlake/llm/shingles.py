"""Hashed word shingles of texts, their bitmaps and the tiles in which similar sets meet."""

from __future__ import annotations

import numpy as np

SHINGLE = 5
#: A tile key joins the least hashes of a set under this many random orders.
AGREE = 3
_random = np.random.default_rng(20)
_odd = lambda *shape: _random.integers(0, 1 << 62, shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE, STEP, PLACE = _odd(256), _odd(1)[0], _odd(SHINGLE)
BYTE[[9, 10, 11, 12, 13, 32]] = 0
ORDERS = _odd(256 * AGREE)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(32))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles.

    Words are runs without white space, with A to Z in lower case. A text with
    fewer than five words has its whole sequence as one shingle; one without
    words has none.
    """
    coded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer((b" ".join(coded) + b" ").lower(), dtype=np.uint8)
    value = BYTE[data]
    begins = np.flatnonzero((value != 0) & (np.concatenate(([0], value[:-1])) == 0))
    if not len(begins):
        return [np.zeros(0, np.uint64)] * len(texts)
    lengths = np.diff(np.append(begins, len(data)))
    place = np.arange(begins[0], len(data)) - np.repeat(begins, lengths)
    powers = np.cumprod(np.full(lengths.max(), STEP))
    words = mixed(np.add.reduceat(value[begins[0] :] * powers[place], begins - begins[0])) | np.uint64(1)
    doc = np.searchsorted(np.cumsum([len(c) + 1 for c in coded]), begins, side="right")
    ahead, their = np.append(words, np.zeros(SHINGLE, np.uint64)), np.append(doc, np.full(SHINGLE, -1))
    n = len(words)
    total = sum(np.where(their[j : n + j] == doc, ahead[j : n + j], np.uint64(0)) * PLACE[j] for j in range(SHINGLE))
    whole = their[SHINGLE - 1 : n + SHINGLE - 1] == doc
    first = np.concatenate(([True], doc[1:] != doc[:-1]))
    used = whole | first
    hashes, doc = mixed(total[used]), doc[used]
    cuts = np.searchsorted(doc, np.arange(len(texts) + 1))
    sets = []
    for a, b in zip(cuts, cuts[1:], strict=False):
        s = np.sort(hashes[a:b])
        sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))] if len(s) else s)
    return sets


def size_bands(n: int, percent: int) -> set[int]:
    """Bands in which a set of ``n`` meets all that are like it: its own, and that of the smallest such set."""
    return {(n.bit_length() - 1) // 2, ((-(-n * percent // 100)).bit_length() - 1) // 2}


def tile_keys(sets: list[np.ndarray], tiles: int, percent: int) -> list[np.ndarray]:
    """Keys of the tiles that each set enters, ``tiles`` in every size band of its own.

    Two sets of similarity s share the least element under a random order with
    chance s, so one tile with chance s^3.
    """
    full = [s for s in sets if len(s)]
    if not full:
        return [np.zeros(0, np.int64)] * len(sets)
    every, starts = np.concatenate(full), np.cumsum([0, *map(len, full[:-1])])
    least = np.stack([np.minimum.reduceat(every * order, starts) for order in ORDERS[: tiles * AGREE]])
    joined = sum(least[j::AGREE] * PLACE[j] for j in range(AGREE)) + np.arange(tiles, dtype=np.uint64)[:, None]
    keys, at = [], 0
    for s in sets:
        if not len(s):
            keys.append(np.zeros(0, np.int64))
            continue
        keys.append(np.concatenate([mixed(joined[:, at] + np.full(1, band, np.uint64) * STEP).view(np.int64) for band in sorted(size_bands(len(s), percent))]))
        at += 1
    return keys


def bitmap(s: np.ndarray) -> bytes:
    """A set as bits at hashed places, between four and sixteen for each element."""
    if not len(s):
        return b""
    bits = np.zeros(4 ** ((len(s).bit_length() - 1) // 2 + 3), bool)
    bits[s & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def most_common(a: np.ndarray, size_a: np.ndarray, b: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Upper bounds for the elements that sets share, from the bits that only one of them has.

    ``a`` and ``b`` hold a bitmap per row as 64-bit words; the wider ones are
    folded to the width of the others. Rows broadcast.
    """
    width = min(a.shape[-1], b.shape[-1])
    a, b = (np.bitwise_or.reduce(x.reshape(*x.shape[:-1], -1, width), axis=-2) for x in (a, b))
    only = lambda x, y: np.bitwise_count(x & ~y).sum(axis=-1, dtype=np.int64)
    return np.minimum(size_a - only(a, b), size_b - only(b, a))


def alike(shared: np.ndarray | int, size_a: np.ndarray | int, size_b: np.ndarray | int, percent: int) -> np.ndarray | bool:
    """Whether ``shared`` common elements make ``percent`` of the union or more."""
    return 100 * shared >= percent * (size_a + size_b - shared)
