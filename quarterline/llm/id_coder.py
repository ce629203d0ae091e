"""Lossless coding of token ids by mixed predictions and a range coder.

Ids are cut into blocks.  In every block two tables start empty: what followed
the last id, and what followed the last two.  For the next id, each table names
one candidate.  How often such candidates were right, given how sure their
tables were, sets their shares of the coder's range; the rest goes to all ids
by how common they are in the frame (order 0).  All shares follow the ids as
they come, so the decoder can repeat them.

A block is coded on its own and carries a checksum.  All blocks of a frame are
coded side by side, one id of each at a time, as array operations.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 2048
BLOCKS = 2048  # side by side in one frame
FRAME_IDS = BLOCK * BLOCKS
SLOTS = 512  # of each table
RARE_BITS = 18
MAGIC = b"QID1"
U = np.uint64
LOW = U(0xFFFFFFFF)
WORD = U(32)
PARTS = 15
WHOLE = 1 << PARTS
LEAST, MOST = 32, 30_000  # bounds of a candidate's share


class Predictor:
    """Candidates of order 1 and 2 for the next id of every block."""

    def __init__(self, lanes: int):
        self.one = np.zeros(lanes * SLOTS, np.uint32)
        self.two = np.zeros(lanes * SLOTS, np.uint32)
        self.start = np.arange(lanes, dtype=np.uint32) * np.uint32(SLOTS)
        self.seen = np.arange(lanes, dtype=np.uint32) * np.uint32(32)
        # Per block and state of the tables: the share of each candidate.
        self.right = np.full((2, lanes * 32), WHOLE // 16, np.int32)
        self.last = np.zeros(lanes, np.uint32)
        self.before = np.zeros(lanes, np.uint32)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Candidates of order 2 and 1, and where their shares end."""
        mixed = self.last * np.uint32(2654435761)
        self.at_one = self.start + (mixed >> np.uint32(23))
        self.at_two = self.start + ((mixed + self.before * np.uint32(2246822519)) * np.uint32(3266489917) >> np.uint32(23))
        self.was_one, self.was_two = self.one[self.at_one], self.two[self.at_two]
        first, second = self.was_two >> np.uint32(2), self.was_one >> np.uint32(2)
        self.state = self.seen + ((self.was_two & np.uint32(3)) << np.uint32(2) | self.was_one & np.uint32(3)
                                  | (first == second).astype(np.uint32) << np.uint32(4))
        self.shares = self.right[0][self.state], self.right[1][self.state]
        a = self.shares[0]
        return first, second, a, a + ((WHOLE - a) * self.shares[1] >> PARTS)

    def learn(self, ids: np.ndarray, is_first: np.ndarray, is_second: np.ndarray) -> None:
        """Take in the ids that came; `is_second` includes both being right."""
        for table, at, was, right in ((self.two, self.at_two, self.was_two, is_first),
                                      (self.one, self.at_one, self.was_one, is_second)):
            sure = was & np.uint32(3)
            table[at] = np.where(right, was + (sure < 3), np.where(sure > 0, was - np.uint32(1), ids << np.uint32(2)))
        for k, (share, right) in enumerate(zip(self.shares, (is_first, is_second))):
            self.right[k][self.state] = np.clip(share + ((right * np.int32(WHOLE) - share) >> 5), LEAST, MOST)
        self.before, self.last = self.last, ids


def _common(counts: np.ndarray) -> np.ndarray:
    """Shares of all ids that occur, which add up to 2^18, at least 1 each."""
    used = counts > 0
    spare = (1 << RARE_BITS) - int(used.sum())
    shares = np.where(used, 1 + counts * spare // max(1, int(counts.sum())), 0)
    shares[int(counts.argmax())] += (1 << RARE_BITS) - int(shares.sum())
    return shares.astype(np.int64)


def encode_frame(ids: np.ndarray) -> bytes:
    """Code up to FRAME_IDS ids, each under 2^16."""
    n = len(ids)
    lanes = max(1, -(-n // BLOCK))
    width = -(-n // lanes)
    grid = np.zeros(lanes * width, np.uint32)
    grid[:n] = ids
    steps = np.ascontiguousarray(grid.reshape(lanes, width).T)
    counts = np.bincount(grid, minlength=1)
    shares = _common(counts)
    ends = np.cumsum(shares)
    begin, share = (ends - shares).astype(U), shares.astype(U)
    model = Predictor(lanes)
    low, span = np.zeros(lanes, U), np.full(lanes, 0xFFFFFFFFFFFFFFFF, U)
    out = np.zeros((lanes, width + 2), np.uint32)
    flat, used = out.reshape(-1), np.arange(lanes) * (width + 2)
    for now in steps:
        first, second, a, b = model.predict()
        is_first, is_second = now == first, now == second
        unit = span >> U(PARTS)
        rare = ~(is_first | is_second)
        from_ = np.where(is_first, 0, np.where(rare, b, a)).astype(U)
        to = np.where(is_first, a, np.where(rare, WHOLE, b)).astype(U)
        low += unit * from_
        span = unit * (to - from_)
        at = np.flatnonzero(rare)
        if len(at):
            unit, id_ = span[at] >> U(RARE_BITS), now[at]
            low[at] += unit * begin[id_]
            span[at] = unit * share[id_]
        model.learn(now, is_first, is_second)
        at = np.flatnonzero(span < U(1 << 32))
        if len(at):
            here = low[at]
            tail = here & LOW
            flat[used[at]] = here >> WORD
            used[at] += 1
            low[at] = tail << WORD
            span[at] = np.minimum(span[at], U(1 << 32) - tail) << WORD
    flat[used], flat[used + 1] = low >> WORD, low & LOW
    sizes = used + 2 - np.arange(lanes) * (width + 2)
    blocks = [out[k, :size].astype("<u4").tobytes() for k, size in enumerate(sizes.tolist())]
    present = np.flatnonzero(counts)
    table = zlib.compress(present.astype("<u2").tobytes() + shares[present].astype("<u4").tobytes(), 1)
    head = struct.pack("<4sIIII", MAGIC, n, lanes, width, len(table))
    checks = np.array([zlib.crc32(b) for b in blocks], "<u4")
    return b"".join([head, table, sizes.astype("<u4").tobytes(), checks.tobytes(), *blocks])


def decode_frame(coded: bytes) -> np.ndarray:
    """The ids of a frame, as 32-bit integers.

    Raises ValueError if the frame or one of its blocks is damaged.
    """
    magic, n, lanes, width, size = struct.unpack_from("<4sIIII", coded)
    if magic != MAGIC:
        raise ValueError("not a frame of coded ids")
    at = struct.calcsize("<4sIIII")
    table = zlib.decompress(coded[at:at + size])
    present = np.frombuffer(table, "<u2", len(table) // 6)
    shares = np.frombuffer(table, "<u4", len(present), 2 * len(present)).astype(np.int64)
    at += size
    sizes, checks = np.frombuffer(coded, "<u4", 2 * lanes, at).reshape(2, lanes).astype(np.int64)
    starts = at + 8 * lanes + 4 * (np.cumsum(sizes) - sizes)
    for k, (start, count) in enumerate(zip(starts.tolist(), sizes.tolist())):
        if zlib.crc32(coded[start:start + 4 * count]) != checks[k]:
            raise ValueError(f"block {k} is damaged")
    words = np.frombuffer(coded, "<u4", int(sizes.sum()), at + 8 * lanes)
    words = np.concatenate([words, np.zeros(1, "<u4")]).astype(U)
    used = np.cumsum(sizes) - sizes
    symbols = np.repeat(present, shares).astype(np.uint32)
    begin, share = np.zeros(1 << 16, U), np.zeros(1 << 16, U)
    begin[present], share[present] = np.cumsum(shares) - shares, shares
    model = Predictor(lanes)
    # `left` is how far the coded number lies above the range's lower end.
    low, span = np.zeros(lanes, U), np.full(lanes, 0xFFFFFFFFFFFFFFFF, U)
    left = words[used] << WORD | words[used + 1]
    used += 2
    out = np.empty((width, lanes), np.uint32)
    for step in range(width):
        first, second, a, b = model.predict()
        unit = span >> U(PARTS)
        a, b = a.astype(U), b.astype(U)
        to_a, to_b = unit * a, unit * b
        in_first, rare = left < to_a, left >= to_b
        from_ = np.where(in_first, U(0), np.where(rare, to_b, to_a))
        low += from_
        left -= from_
        span = np.where(in_first, to_a, np.where(rare, unit * (U(WHOLE) - b), to_b - to_a))
        now = np.where(in_first, first, second)
        at = np.flatnonzero(rare)
        if len(at):
            unit = span[at] >> U(RARE_BITS)
            id_ = symbols[np.minimum(left[at] // unit, U((1 << RARE_BITS) - 1)).astype(np.int64)]
            now[at] = id_
            start = unit * begin[id_]
            low[at] += start
            left[at] -= start
            span[at] = unit * share[id_]
        out[step] = now
        model.learn(now, now == first, now == second)
        at = np.flatnonzero(span < U(1 << 32))
        if len(at):
            tail = low[at] & LOW
            left[at] = left[at] << WORD | words[np.minimum(used[at], len(words) - 1)]
            used[at] += 1
            low[at] = tail << WORD
            span[at] = np.minimum(span[at], U(1 << 32) - tail) << WORD
    return out.T.reshape(-1)[:n]
