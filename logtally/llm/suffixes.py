"""Find long repeats in a text by external induced suffix sorting.

Suffixes at the beginnings of falling-then-rising stretches are ordered first; all others follow
from them. A suffix is handled when everything that sorts before it is known, and then
hands on the suffix that begins one byte earlier, together with the length of the prefix that this
one shares with its neighbour. The suffixes in waiting lie in queues, one per first byte, that
move to disk when they outgrow memory, so a text needs little more memory than its
own size. Prefix lengths beyond the wanted ``length`` are not told apart.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Ends a piece of text; no UTF-8 text has this byte.
SEPARATOR = 0xFF


class Queue:
    """First-in, first-out blocks of (position, shared prefix), on disk beyond ``budget`` rows."""

    def __init__(self, budget: int):
        self.budget, self.held, self.file = budget, 0, None
        self.blocks: list[list] = [[] for _ in range(256)]

    def put(self, byte: int, positions: np.ndarray, shared: np.ndarray) -> None:
        if self.held + len(positions) > self.budget:
            self.file = self.file or tempfile.TemporaryFile()
            at = self.file.seek(0, 2)
            self.file.write(positions.astype(np.int64).tobytes() + shared.astype(np.int32).tobytes())
            self.blocks[byte].append((at, len(positions)))
        else:
            self.held += len(positions)
            self.blocks[byte].append((positions, shared))

    def take(self, byte: int) -> tuple[np.ndarray, np.ndarray] | None:
        """The next rows of a queue: a block from disk, or all blocks in memory before the next such."""
        blocks = self.blocks[byte]
        if not blocks:
            return None
        if isinstance(blocks[0][0], int):
            at, count = blocks.pop(0)
            self.file.seek(at)
            return np.frombuffer(self.file.read(8 * count), np.int64), np.frombuffer(self.file.read(4 * count), np.int32)
        count = next((i for i, block in enumerate(blocks) if isinstance(block[0], int)), len(blocks))
        taken, self.blocks[byte] = blocks[:count], blocks[count:]
        positions, shared = (np.concatenate(x) for x in zip(*taken, strict=True))
        self.held -= len(positions)
        return positions, shared


def _sampled(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each suffix sorts before the next one, and the first positions of such stretches."""
    ends = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)
    rises = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    rising = np.repeat(rises, np.diff(ends, prepend=-1))
    return rising, np.flatnonzero(rising[1:] & ~rising[:-1]) + 1


def _shared_prefix(text: np.ndarray, one: np.ndarray, other: np.ndarray, length: int) -> np.ndarray:
    """Equal bytes from each pair of positions on, up to ``length``."""
    shared = np.full(len(one), length, np.int32)
    padded = np.concatenate([text, np.zeros(length + 8, np.uint8)])
    words = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    rest = np.arange(len(one))
    for at in range(0, length, 8):
        differ = words[one[rest] + at] ^ words[other[rest] + at]
        found = differ != 0
        low = differ[found] & (~differ[found] + np.uint64(1))
        shared[rest[found]] = np.minimum(length, at + np.log2(low.astype(np.float64)).astype(np.int32) // 8)
        rest = rest[~found]
        if not len(rest):
            break
    end = len(text) - np.maximum(one, other)
    return np.minimum(shared, end).astype(np.int32)


def _order_sampled(text: np.ndarray, rising: np.ndarray, sampled: np.ndarray, length: int) -> np.ndarray:
    """The sampled positions in the order of their suffixes' first ``length`` bytes.

    The stretches from one to the next are named in their order; the order of names, pairs
    of names, pairs of pairs and so on gives that of ever longer prefixes.
    """
    if not len(sampled):
        return sampled
    # A stretch as one number: six symbols of ten bits. Longer ones are told apart by a second number.
    code = np.append(text.astype(np.uint16) * 2 + rising + 1, np.zeros(6, np.uint16))
    ends = np.append(sampled[1:], len(text) - 1)
    head = np.zeros(len(sampled), np.int64)
    for k in range(6):
        head = head << 10 | np.where(sampled + k <= ends, code[sampled + k], 0)
    long = np.flatnonzero(ends - sampled >= 6)
    coded = code.astype(">u2").tobytes()
    parts = [coded[2 * a : 2 * b + 2] for a, b in zip(sampled[long].tolist(), ends[long].tolist(), strict=True)]
    numbers = {part: i for i, part in enumerate(sorted(set(parts)), 1)}
    name = np.unique(head, return_inverse=True)[1] * (len(numbers) + 1)
    name[long] += np.fromiter(map(numbers.__getitem__, parts), np.int64, len(parts))
    name = np.unique(name, return_inverse=True)[1]
    # The rank of a suffix is the number of smaller ones; only ties are looked at again.
    sizes = np.bincount(name)
    rank = (np.cumsum(sizes) - sizes)[name]
    tied = np.flatnonzero(sizes[name] > 1)
    step = 1
    while step < length and len(tied):
        later = np.zeros_like(tied)
        inside = tied + step < len(rank)
        later[inside] = rank[tied[inside] + step] + 1
        key = rank[tied] * (len(rank) + 1) + later
        order = np.argsort(key, kind="stable")
        tied, key, old = tied[order], key[order], rank[tied[order]]
        at = np.arange(len(tied))
        new = np.diff(key, prepend=-1) != 0
        group = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, at, 0))
        rank[tied] = old + np.maximum.accumulate(np.where(new, at, 0)) - group
        tied = tied[~(new & np.append(new[1:], True))]
        step *= 2
    return sampled[np.argsort(rank, kind="stable")]


def repeated_starts(text: np.ndarray, length: int, budget: int = 1 << 20) -> np.ndarray:
    """Positions whose next ``length`` bytes also start elsewhere in ``text``.

    ``text`` holds pieces that each end with ``SEPARATOR``; the bytes of a piece alone count.
    ``budget`` is the number of waiting suffixes kept in memory.
    """
    repeated = np.zeros(len(text), bool)
    if not len(text):
        return repeated
    rising, sampled = _sampled(text)
    ordered = _order_sampled(text, rising, sampled, length)
    del rising
    common = np.zeros(len(ordered), np.int32)
    common[1:] = _shared_prefix(text, ordered[:-1], ordered[1:], length)
    bounds = np.searchsorted(text[ordered], np.arange(257))
    most = np.iinfo(np.int32).max

    def run(position: int) -> int:
        part = text[position : position + length]
        differ = np.flatnonzero(part != part[0])
        return int(differ[0]) if len(differ) else len(part)

    def hand_on(queue: Queue, low: np.ndarray, positions: np.ndarray, shared: np.ndarray, wanted) -> None:
        """Queue the suffixes one byte before ``positions`` whose first byte is ``wanted``."""
        before = positions - 1
        byte = text[before]
        use = np.flatnonzero((before >= 0) & wanted(byte))
        after = np.append(np.minimum.accumulate(shared[::-1])[::-1], most).astype(np.int32)
        if not len(use):
            np.minimum(low, after[0], out=low)
            return
        use = use[np.argsort(byte[use], kind="stable")]
        key = byte[use]
        first = np.flatnonzero(np.diff(key.astype(np.int16), prepend=-1))
        begin = np.append(0, use[:-1] + 1)
        begin[first] = 0
        spans = np.stack([begin, use + 1], axis=1).ravel()
        least = np.minimum.reduceat(np.append(shared, most), spans)[::2]
        last = np.append(first[1:], len(use)) - 1
        least[first] = np.minimum(least[first], low[key[first]])
        np.minimum(low, after[0], out=low)
        low[key[last]] = after[use[last] + 1]
        least = np.minimum(least, length - 1) + 1
        for a, b in zip(first.tolist(), (last + 1).tolist(), strict=True):
            queue.put(int(key[a]), before[use[a:b]], least[a:b].astype(np.int32))

    def mark(positions: np.ndarray, shared: np.ndarray, previous: int | None) -> None:
        same = np.flatnonzero(shared >= length)
        repeated[positions[same]] = True
        repeated[positions[same[same > 0] - 1]] = True
        if len(same) and same[0] == 0 and previous is not None:
            repeated[previous] = True

    # Upwards: suffixes that sort after the next one.
    queue, kept = Queue(budget), Queue(budget)
    queue.put(int(text[-1]), np.array([len(text) - 1]), np.zeros(1, np.int32))
    largest: dict[int, int] = {}
    for byte in range(256):
        low = np.zeros(256, np.int32)
        previous = None
        while block := queue.take(byte):
            positions, shared = block
            if previous is None:
                shared = np.append(np.int32(0), shared[1:])
            mark(positions, shared, previous)
            previous = int(positions[-1])
            kept.put(byte, positions, shared)
            hand_on(queue, low, positions, shared, lambda b, byte=byte: b >= byte)
        if previous is not None:
            largest[byte] = previous
        a, b = bounds[byte], bounds[byte + 1]
        if a < b:
            shared = common[a:b].copy()
            shared[0] = 0 if previous is None else min(run(previous), run(int(ordered[a])))
            hand_on(queue, low, ordered[a:b], shared, lambda b, byte=byte: b > byte)

    # Downwards: the others, and again what each of them hands on.
    queue = Queue(budget)
    for byte in range(255, -1, -1):
        low = np.zeros(256, np.int32)
        previous = None
        while block := queue.take(byte):
            positions, shared = block
            if previous is None:
                shared = np.append(np.int32(0), shared[1:])
            mark(positions, shared, previous)
            previous = int(positions[-1])
            hand_on(queue, low, positions, shared, lambda b, byte=byte: b <= byte)
        falling = []
        while block := kept.take(byte):
            falling.append(block)
        if falling:
            positions = np.concatenate([p for p, _ in falling])[::-1]
            shared = np.concatenate([s for _, s in falling])
            link = 0 if previous is None else min(run(previous), run(int(positions[0])))
            shared = np.append(np.int32(link), shared[:0:-1])
            if link >= length:
                repeated[[previous, positions[0]]] = True
            hand_on(queue, low, positions, shared, lambda b, byte=byte: b < byte)
    return repeated
