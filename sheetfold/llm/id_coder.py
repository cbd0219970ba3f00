"""Range coder for token ids that mixes predictions from the ids before.

A block of ids is cut into lanes of equal length. All lanes advance together, one id each at a time,
so every step is a handful of numpy calls, and all of them teach one model. The model gives an id the
sum of three shares: how often the id occurred so far (order 0), whether it last followed the id
before it (order 1), and whether it last followed the two ids before it (order 2). How much each order
counts is learned from how often its predictions came true. The share is the width of the id's
interval in the range coder of its lane.

A block starts with an untrained model and holds a checksum of its ids, so it can be read alone and a
damaged one is noticed.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# Ids of one block and of one lane in it.
BLOCK_IDS = 1_000_000
LANE_IDS = 250
# Shares are counted in units: occurrences add up to 2^20 of them, the weights of the orders to 2^10.
UNIT_BITS, WEIGHT_BITS = 20, 10
UNITS = 1 << UNIT_BITS
MAX_VOCABULARY = UNITS // 2
# Pairs of ids share 2^16 places for what followed them.
PAIR_BITS = 16
# The shares of order 0 and the weights are renewed at steps that are powers of two and at every 64th.
RENEWAL = 64

# The coder keeps 64 bits per lane and writes the upper half when the range fits the lower one.
HALF, SHARES = np.uint64(32), np.uint64(UNIT_BITS + WEIGHT_BITS)
NARROW = np.uint64(1 << 32)

# Number of ids, their checksum and the size of the vocabulary, each as four bytes, little-endian.
HEADER = struct.Struct("<III")


class _IdModel:
    """Shares of all ids for the next id of every lane."""

    def __init__(self, vocabulary: int, lanes: int):
        self.vocabulary = vocabulary
        self.counts = np.zeros(vocabulary, np.int64)
        self.uncounted = [np.zeros(0, np.int32)]
        self.after_one = np.zeros(vocabulary, np.int32)
        self.after_two = np.zeros(1 << PAIR_BITS, np.int32)
        self.seen, self.hits_one, self.hits_two = 3, 1, 1
        self.last = np.zeros(lanes, np.int32)
        self.one, self.two = self.last, self.last
        self.pair = np.zeros(lanes, np.int32)
        self.step = 0
        self._renew()

    def _renew(self) -> None:
        """Bring the shares of order 0 and the weights of the orders up to date."""
        self.counts += np.bincount(np.concatenate(self.uncounted), minlength=self.vocabulary)
        self.uncounted = []
        width = 1 + self.counts * (UNITS - self.vocabulary) // max(int(self.counts.sum()), 1)
        width[np.argmax(width)] += UNITS - width.sum()
        self.width, self.start = width, np.cumsum(width) - width
        self.id_at = None
        orders = (1 << WEIGHT_BITS) - 1
        one, two = (1 + (orders - 2) * hits // self.seen for hits in (self.hits_one, self.hits_two))
        self.plain, self.of_one, self.of_two = orders + 1 - one - two, one << UNIT_BITS, two << UNIT_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each lane's id in parts of the whole range."""
        start = self.start.take(ids)
        start *= self.plain
        start += (self.one < ids) * self.of_one
        start += (self.two < ids) * self.of_two
        width = self.width.take(ids)
        width *= self.plain
        self.hit_one, self.hit_two = self.one == ids, self.two == ids
        width += self.hit_one * self.of_one
        width += self.hit_two * self.of_two
        return start.view(np.uint64), width.view(np.uint64)

    def id_of(self, place: np.ndarray) -> np.ndarray:
        """The id whose interval holds each lane's place: the inverse of ``interval``."""
        if self.id_at is None:
            self.id_at = np.repeat(np.arange(self.vocabulary, dtype=np.int32), self.width)
        # What a prediction adds comes first in its id's interval, that of order 1 before that of order 2.
        # Without these parts, order 0 alone names the id.
        found = place
        for guess, own, before in ((self.one, self.of_one, (self.two < self.one) * self.of_two),
                                   (self.two, self.of_two, (self.one <= self.two) * self.of_one)):
            begin = self.start.take(guess)
            begin *= self.plain
            begin += before
            np.subtract(place, begin, out=begin)
            found = found - np.clip(begin, 0, own, out=begin)
        found //= self.plain
        return self.id_at.take(found, mode="clip")

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that ``interval`` was last asked for."""
        self.seen += len(ids)
        self.hits_two += int(np.count_nonzero(self.hit_two))
        self.hits_one += int(np.count_nonzero(self.hit_one & ~self.hit_two))
        self.uncounted.append(ids)
        self.after_one[self.last] = ids
        self.after_two[self.pair] = ids
        self.pair = (self.last * np.int32(40503) + ids * np.int32(30011)) & np.int32((1 << PAIR_BITS) - 1)
        self.last = ids
        self.one, self.two = self.after_one.take(ids), self.after_two.take(self.pair)
        self.step += 1
        if self.step & (self.step - 1) == 0 or self.step % RENEWAL == 0:
            self._renew()


def encode_ids(ids: np.ndarray) -> bytes:
    """One block of ids as bytes; a block holds at most ``BLOCK_IDS``."""
    ids = np.asarray(ids, np.uint32)
    vocabulary = int(ids.max(initial=0)) + 1
    if vocabulary > MAX_VOCABULARY or len(ids) > BLOCK_IDS:
        raise ValueError(f"a block takes {BLOCK_IDS} ids below {MAX_VOCABULARY}")
    lanes = -(-len(ids) // LANE_IDS)
    rows = np.zeros(lanes * LANE_IDS, np.int32)
    rows[:len(ids)] = ids
    model = _IdModel(vocabulary, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    written = np.zeros(lanes, np.int64)
    words, owners, carries = [], [], []
    for now in np.ascontiguousarray(rows.reshape(lanes, LANE_IDS).T) if lanes else ():
        start, width = model.interval(now)
        unit = span >> SHARES
        start *= unit
        low += start
        over = np.flatnonzero(low < start)
        if len(over):  # the sum passed 64 bits: one more belongs to the word written before
            carries.append((over, written[over] - 1))
        span = unit * width
        at = np.flatnonzero(span < NARROW)
        settled = low[at]
        words.append(settled >> HALF)
        owners.append(at)
        written[at] += 1
        low[at] = settled << HALF
        span[at] <<= HALF
        model.learn(now)
    every = np.arange(lanes)
    owner = np.concatenate([*owners, every, every]).astype(np.uint16)
    by_lane = np.concatenate([*words, low >> HALF, low & (NARROW - np.uint64(1))])[np.argsort(owner, kind="stable")]
    written += 2
    first = np.cumsum(written) - written
    for lane, place in carries:
        np.add.at(by_lane, first[lane] + place, np.uint64(1))
    while len(over := np.flatnonzero(by_lane >= NARROW)):
        by_lane[over] -= NARROW
        np.add.at(by_lane, over - 1, np.uint64(1))
    return b"".join([HEADER.pack(len(ids), zlib.crc32(ids.astype("<u4")), vocabulary),
                     written.astype("<u2").tobytes(), by_lane.astype("<u4").tobytes()])


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of one block, as unsigned 32-bit integers; raises ``ValueError`` on a damaged block."""
    count, checksum, vocabulary = HEADER.unpack_from(block)
    lanes = -(-count // LANE_IDS)
    written = np.frombuffer(block, "<u2", lanes, HEADER.size).astype(np.int64)
    words = np.frombuffer(block, "<u4", offset=HEADER.size + 2 * lanes).astype(np.uint64)
    place = np.cumsum(written) - written + 2
    code = words.take(place - 2, mode="clip") << HALF | words.take(place - 1, mode="clip") if lanes else words
    model = _IdModel(vocabulary, lanes)
    span = np.full(lanes, 2**64 - 1, np.uint64)
    steps = np.empty((LANE_IDS, lanes), np.int32)
    for step in range(LANE_IDS if lanes else 0):
        unit = span >> SHARES
        now = model.id_of((code // unit).view(np.int64))
        start, width = model.interval(now)
        start *= unit
        code -= start
        span = unit * width
        at = np.flatnonzero(span < NARROW)
        code[at] = code[at] << HALF | words.take(place[at], mode="clip")
        place[at] += 1
        span[at] <<= HALF
        steps[step] = now
        model.learn(now)
    ids = steps.T.reshape(-1)[:count].astype("<u4")
    if zlib.crc32(ids) != checksum:
        raise ValueError("a block of token ids is damaged")
    return ids
