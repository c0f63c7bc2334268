"""An adaptive range coder for token ids that codes many blocks at once.

A segment of ids is cut into blocks of equal length.  Every block is coded by
itself, from a reset model, and has its own checksum, so a damaged block harms
no other.  All blocks of a segment advance together, one id at a time, which
turns each step of the model and the coder into a few array operations.

The range of an id is split between three predictions in proportion to how
often they came true lately: the id that followed the last two ids the last
time (order 2), the one that followed the last id (order 1), and the share of
each id in the segment (order 0), which is written before the blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1024
SLOTS = 512
MIX_BITS = 12
SHARE_BITS = 20  # at most: a range has 32 bits or more, of which the mix takes 12
U = np.uint64
MIX, WORD, FULL = U(MIX_BITS), U(32), U(1 << 32)
NEXT_STREAK = np.array([1, 2, 3, 4, 5, 6, 7, 7])
AIMS = np.array([32, (1 << MIX_BITS) - 32])  # what trust moves to after a miss and a hit: never none or all of the range
HEADER = "<IIIII"  # ids, ids in a block, blocks, different ids, bits of the order-0 shares


class Predictor:
    """The last successor of a context in every block, and how far such predictions can be trusted."""

    def __init__(self, blocks: int):
        self.rows = np.arange(blocks) * SLOTS
        self.seen = np.zeros(blocks * SLOTS, dtype=np.int64)  # the successor, and in the last 3 bits the length of its streak
        self.levels = np.arange(blocks) * 8
        self.trust = np.full(blocks * 8, 1 << MIX_BITS - 2)

    def predict(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The guess, and how often guesses came true at the length of its streak so far, of 2**MIX_BITS."""
        self.slot = (context & SLOTS - 1) + self.rows
        seen = self.seen[self.slot]
        self.streak = seen & 7
        self.level = self.streak + self.levels
        self.said = seen >> 3
        self.trusted = self.trust[self.level]
        return self.said, self.trusted

    def learn(self, symbol: np.ndarray) -> None:
        hit = self.said == symbol
        self.seen[self.slot] = (symbol << 3) + NEXT_STREAK[self.streak] * hit
        self.trust[self.level] = self.trusted + (AIMS[hit.view(np.int8)] - self.trusted >> 4)


class Model:
    def __init__(self, blocks: int):
        self.orders = Predictor(blocks), Predictor(blocks)
        self.last = self.before = np.zeros(blocks, dtype=np.int64)

    def split(self, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The guesses of orders 2 and 1, where their parts of the range ``size`` end, and the length of the rest, which order 0 has."""
        two, part_two = self.orders[1].predict(self.last * 31 + self.before * 7919)
        one, part_one = self.orders[0].predict(self.last)
        left = (1 << MIX_BITS) - part_two
        rest = left - (left * part_one >> MIX_BITS) * (one != two)
        unit = size >> MIX
        end_two = unit * part_two.view(U)
        rest = unit * rest.view(U)
        return two, one, end_two, (unit << MIX) - rest, rest

    def learn(self, symbol: np.ndarray) -> None:
        for order in self.orders:
            order.learn(symbol)
        self.before, self.last = self.last, symbol


def shares(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Whole-number shares of a power of two, at least 1 each, in proportion to ``counts``."""
    if len(counts) > 1 << SHARE_BITS:
        raise ValueError(f"a segment can hold {1 << SHARE_BITS} different ids, not {len(counts)}")
    bits = min(SHARE_BITS, max(16, len(counts).bit_length() + 2))
    share = 1 + counts * ((1 << bits) - len(counts)) // max(1, counts.sum())
    share[share.argmax()] += (1 << bits) - share.sum()
    return share, bits


def numbered(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids, the place of each id among them, and their counts."""
    if ids.max() >= 1 << 22:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    return known.astype(ids.dtype), (np.cumsum(counts > 0) - 1)[ids], counts[known]


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """A segment of ids (unsigned 32-bit) as bytes."""
    if not len(ids):
        return struct.pack(HEADER, 0, block_ids, 0, 0, 0)
    known, symbols, counts = numbered(ids)
    share, bits = shares(counts)
    first = np.cumsum(share) - share
    blocks = -(-len(ids) // block_ids)
    steps = np.zeros(blocks * block_ids, dtype=np.int64)
    steps[:len(ids)] = symbols
    del symbols
    checks = [zlib.crc32(part) for part in known[steps].reshape(blocks, block_ids)]
    steps = np.ascontiguousarray(steps.reshape(blocks, block_ids).T)

    model = Model(blocks)
    low, size = np.zeros(blocks, dtype=U), np.full(blocks, ~U(0))
    words = np.zeros((blocks, block_ids + 3), dtype=U)  # an id takes 32 bits at most; the first word is there for carries only
    flat, begin = words.reshape(-1), np.arange(blocks) * words.shape[1] + 1
    at, first, share, share_bits = begin.copy(), first.view(U), share.view(U), U(bits)
    for symbol in steps:
        two, one, end_two, end_one, rest = model.split(size)
        unit = rest >> share_bits
        start, size = end_one + first[symbol] * unit, share[symbol] * unit
        own = ((one == symbol) & (end_one > end_two)).nonzero()[0]
        start[own], size[own] = end_two[own], end_one[own] - end_two[own]
        own = (two == symbol).nonzero()[0]
        start[own], size[own] = 0, end_two[own]
        low = low + start
        if len(own := (low < start).nonzero()[0]):
            flat[at[own] - 1] += U(1)
        own = (size < FULL).nonzero()[0]
        place = at[own]
        flat[place] = low[own] >> WORD
        at[own] = place + 1
        low[own] <<= WORD
        size[own] <<= WORD
        model.learn(symbol)
    flat[at], flat[at + 1] = low >> WORD, low & FULL - U(1)
    used = at + 2 - begin
    words = words[:, :used.max() + 1]
    while (carry := words[:, 1:] >> WORD).any():
        words &= FULL - U(1)
        words[:, :-1] += carry
    return b"".join([struct.pack(HEADER, len(ids), block_ids, blocks, len(known), bits), known.astype("<u4").tobytes(), share.astype("<u4").tobytes(),
                     np.array(checks, dtype="<u4").tobytes(), used.astype("<u4").tobytes(),
                     words[:, 1:][np.arange(words.shape[1] - 1) < used[:, None]].astype("<u4").tobytes()])


def decode(data: bytes) -> np.ndarray:
    """The ids of a segment.  Raises ``ValueError`` if a block's checksum is wrong."""
    n, block_ids, blocks, different, bits = struct.unpack_from(HEADER, data)
    if not n:
        return np.zeros(0, dtype="<u4")
    sizes = np.cumsum([struct.calcsize(HEADER), *[4 * different] * 2, *[4 * blocks] * 2])
    known, share, checks, used = (np.frombuffer(data[a:b], dtype="<u4") for a, b in zip(sizes, sizes[1:], strict=False))
    share, used = share.astype(np.int64), used.astype(np.int64)
    first = (np.cumsum(share) - share).view(U)
    at_share = np.repeat(np.arange(different), share)
    words = np.frombuffer(data[sizes[-1]:], dtype="<u4").astype(U)
    at = np.cumsum(used) - used

    model = Model(blocks)
    size, code = np.full(blocks, ~U(0)), words.take(at, mode="clip") << WORD | words.take(at + 1, mode="clip")
    at += 2
    share, share_bits = share.view(U), U(bits)
    steps = np.zeros((block_ids, blocks), dtype=np.int64)
    for symbol in steps:
        two, one, end_two, end_one, rest = model.split(size)
        unit = rest >> share_bits
        # Codes of orders 2 and 1 lie before ``end_one``: their difference wraps to a large number and is cut.
        symbol[:] = at_share.take(((code - end_one) // unit).view(np.int64), mode="clip")
        start, size = end_one + first[symbol] * unit, share[symbol] * unit
        own = (code < end_one).nonzero()[0]
        symbol[own], start[own], size[own] = one[own], end_two[own], end_one[own] - end_two[own]
        own = (code < end_two).nonzero()[0]
        symbol[own], start[own], size[own] = two[own], 0, end_two[own]
        code -= start
        own = (size < FULL).nonzero()[0]
        place = at[own]
        code[own] = code[own] << WORD | words.take(place, mode="clip")
        at[own] = place + 1
        size[own] <<= WORD
        model.learn(symbol)
    ids = known[steps.T]
    for k, check in enumerate(checks):
        if zlib.crc32(ids[k].tobytes()) != check:
            raise ValueError(f"block {k} of {blocks} is damaged")
    return ids.reshape(-1)[:n]
