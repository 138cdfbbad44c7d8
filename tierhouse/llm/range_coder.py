"""An adaptive range coder for one block of token ids, mixing order-0, order-1 and order-2 context models.

A block is split into lanes of consecutive ids. Each lane has its own coder state, but all lanes share
one model and advance in lockstep so that every operation is vectorized. Only integer arithmetic is
used, so the output is byte-identical across platforms.
"""

import numpy as np

from tierhouse.llm.arrays import lengths_to_offsets, ranges

IDS_PER_LANE = 500
MAX_VOCABULARY = 2**21

_WEIGHT_BITS = 8
_MAX_ORDER_0_BITS = 22
_ORDER_2_BITS = 18
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = 2**_CONFIDENCE_BITS - 1
_CONFIDENCE_PER_HIT = 4
_NUM_MIXER_CONTEXTS = 2 ** (2 * _CONFIDENCE_BITS + 1)
_WORD = 2**32
# Both prediction weights are packed into one integer, so a single lookup returns both.
_WEIGHT_SHIFTS = np.array([[0], [_WEIGHT_BITS]], np.int32)


class _ContextMixer:
    """P(id) = w0 * (frequency of the id) + w1 * [order 1 predicts it] + w2 * [order 2 predicts it].

    The previous id and the previous two ids each index a slot holding a predicted id and its confidence.
    Hits increase the confidence, misses decrease it, and a miss at zero confidence replaces the prediction.
    Weights are learned per mixer context: the two confidences and whether the predictions agree.
    Frequencies and weights are recomputed at increasing intervals.
    """

    def __init__(self, num_lanes: int, vocab_size: int):
        self._vocabulary = vocab_size
        self._order_0_bits = min(
            max(vocab_size.bit_length() + 4, 16), _MAX_ORDER_0_BITS
        )
        self.bits = self._order_0_bits + _WEIGHT_BITS
        self._counts = np.zeros(vocab_size, np.int64)
        self._outcomes = np.zeros((_NUM_MIXER_CONTEXTS, 4), np.int64)
        self._table = np.zeros(vocab_size + 2**_ORDER_2_BITS, np.int32)
        self._slots = np.zeros((2, num_lanes), np.int64)
        self._slots[1] = vocab_size
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._renew()

    def predict(self) -> None:
        self._entries = self._table.take(self._slots)
        self._guesses, self._trust = (
            self._entries >> _CONFIDENCE_BITS,
            self._entries & _MAX_CONFIDENCE,
        )
        predictions_agree = self._guesses[0] == self._guesses[1]
        self._situation = (
            self._trust[0] << _CONFIDENCE_BITS | self._trust[1]
        ) << 1 | predictions_agree
        weights = self._weights.take(self._situation) >> _WEIGHT_SHIFTS & (
            2**_WEIGHT_BITS - 1
        )
        self._scale, self._bonus = (
            2**_WEIGHT_BITS - weights[0] - weights[1],
            weights << self._order_0_bits,
        )

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the coding interval for each lane's id, out of a total of ``2 ** bits``."""
        self._hits = (self._guesses == ids).astype(np.int32)
        mass_below = self._bonus & (self._guesses - ids >> 31)
        hit_mass = self._bonus * self._hits
        indices = ids.astype(np.intp)
        start = self._scale * self._below.take(indices) + mass_below[0] + mass_below[1]
        size = self._scale * self._frequencies.take(indices) + hit_mass[0] + hit_mass[1]
        return start.astype(np.uint64), size.astype(np.uint64)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each target, by subtracting the predictions' mass and using the order-0 table."""
        if self._holders is None:
            ids = np.arange(
                self._vocabulary, dtype=np.min_scalar_type(self._vocabulary)
            )
            self._holders = np.repeat(ids, self._frequencies)
        offsets = targets - self._scale * self._below.take(self._guesses)
        order2_is_lower = self._guesses[1] < self._guesses[0]
        offsets[0] -= self._bonus[1] * order2_is_lower
        offsets[1] -= self._bonus[0] * ~order2_is_lower
        mass_below = np.minimum(np.maximum(offsets, 0), self._bonus)
        return self._holders.take(
            (targets - mass_below[0] - mass_below[1]) // self._scale
        ).astype(np.int32)

    def learn(self, ids: np.ndarray) -> None:
        gain = np.minimum(_MAX_CONFIDENCE - self._trust, _CONFIDENCE_PER_HIT)
        entries = self._entries + self._hits * (gain + 1) - 1
        should_replace = self._trust | self._hits == 0
        entries += should_replace * ((ids << _CONFIDENCE_BITS | 1) - entries)
        self._table[self._slots.ravel()] = entries.ravel()

        self._slots[1] = (
            (self._slots[0] * 40503 + ids) & (2**_ORDER_2_BITS - 1)
        ) + self._vocabulary
        self._slots[0] = ids
        self._recent.append(
            (ids, (self._situation << 1 | self._hits[1]) << 1 | self._hits[0])
        )
        self._steps += 1
        if 2 * len(self._recent) >= self._steps:
            self._renew()

    def _renew(self) -> None:
        """Recompute frequencies and weights. Order 0 is the fallback, so it counts only ids that both predictions missed."""
        if self._recent:
            ids, outcomes = map(np.concatenate, zip(*self._recent))
            self._counts += np.bincount(
                ids.compress(outcomes & 3 == 0), minlength=self._vocabulary
            )
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._recent.clear()
        remaining_mass = 2**self._order_0_bits - self._vocabulary
        self._frequencies = (
            1 + self._counts * remaining_mass // max(self._counts.sum(), 1)
        ).astype(np.int32)
        self._below = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._holders = None

        _, order1_hits, order2_hits, shared_hits = self._outcomes.T
        doubled_hits = np.stack(
            (2 * order1_hits + shared_hits, 2 * order2_hits + shared_hits)
        )
        weights = (doubled_hits << _WEIGHT_BITS) // (2 * self._outcomes.sum(axis=1) + 2)
        self._weights = (weights << _WEIGHT_SHIFTS).sum(axis=0, dtype=np.int32)


def encode(ids: np.ndarray) -> bytes:
    """Encode token ids as 32-bit words: the vocabulary size, each lane's word count, then each lane's data."""
    vocab_size = int(ids.max()) + 1
    if vocab_size > MAX_VOCABULARY:
        raise ValueError(f"token ids must be below {MAX_VOCABULARY}")
    num_lanes, num_steps = _get_lane_shape(len(ids))
    rows = (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)), "edge")
        .reshape(num_lanes, num_steps)
        .T.astype(np.int32, order="C")
    )
    model = _ContextMixer(num_lanes, vocab_size)
    low, range_size, carry = (
        np.zeros(num_lanes, np.uint64),
        np.full(num_lanes, 2**64 - 1, np.uint64),
        np.zeros(num_lanes, bool),
    )
    lane_offsets = np.arange(num_lanes) * (num_steps + 2)
    words = np.zeros(num_lanes * (num_steps + 2), np.uint32)
    carries = np.zeros(num_lanes * (num_steps + 2), bool)
    cursors = lane_offsets.copy()

    def emit_words(lanes: np.ndarray) -> None:
        positions, value = cursors[lanes], low[lanes]
        words[positions], carries[positions] = value >> 32, carry[lanes]
        cursors[lanes], low[lanes], carry[lanes] = positions + 1, value << 32, False
        range_size[lanes] <<= 32

    for row in rows:
        model.predict()
        start, size = model.interval(row)
        range_size >>= model.bits
        start *= range_size
        low += start
        carry |= low < start
        range_size *= size
        emit_words(np.flatnonzero(range_size < _WORD))
        model.learn(row)
    emit_words(np.arange(num_lanes))
    emit_words(np.arange(num_lanes))

    written_indices = ranges(lane_offsets, cursors - lane_offsets)
    stream = words[written_indices]
    carry_indices = np.flatnonzero(carries[written_indices]) - 1
    while len(carry_indices):
        stream[carry_indices] += 1
        carry_indices = carry_indices[stream[carry_indices] == 0] - 1
    return (
        np.concatenate(([vocab_size], cursors - lane_offsets, stream))
        .astype("<u4")
        .tobytes()
    )


def decode(encoded: bytes, count: int) -> np.ndarray:
    """Decode the output of ``encode``. ``count`` must be the original number of token ids."""
    num_lanes, num_steps = _get_lane_shape(count)
    words = np.frombuffer(encoded, "<u4")
    model = _ContextMixer(num_lanes, int(words[0]))
    cursors = lengths_to_offsets(words[1 : num_lanes + 1])[:-1] + num_lanes + 1
    code = words[cursors].astype(np.uint64) << 32 | words[cursors + 1]
    cursors += 2
    range_size = np.full(num_lanes, 2**64 - 1, np.uint64)
    rows = np.empty((num_steps, num_lanes), "<u4")
    for step in range(num_steps):
        model.predict()
        range_size >>= model.bits
        rows[step] = ids = model.find((code // range_size).astype(np.int32))
        start, size = model.interval(ids)
        code -= start * range_size
        range_size *= size
        refill_lanes = np.flatnonzero(range_size < _WORD)
        positions = cursors[refill_lanes]
        code[refill_lanes], cursors[refill_lanes] = (
            code[refill_lanes] << 32 | words[positions],
            positions + 1,
        )
        range_size[refill_lanes] <<= 32
        model.learn(ids)
    return rows.T.ravel()[:count]


def _get_lane_shape(count: int) -> tuple[int, int]:
    num_lanes = -(-count // IDS_PER_LANE)
    return num_lanes, -(-count // num_lanes)
