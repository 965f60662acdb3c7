"""Task-local context mixing: hashed context counters, the mixer and online training.

Each n-gram is packed into an integer, with the target byte in the highest position and the preceding
bytes below it. The number of preceding bytes equals the maximum context order.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordtide.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    raw_bytes,
    split_words,
    is_run_start,
)
from wordtide.llm.blocks import MEGABYTE

# End-of-text marker, also used to left-pad the context. Never occurs in valid UTF-8.
_END_BYTE = 0xFF

_PRIOR_COUNT = np.float32(0.2)
_CONFIDENCE_LEVELS = 8
_KNOTS = 25
_LEARNING_RATE = 0.05
_NGRAMS_PER_BATCH = 2048
_INITIAL_CHUNK_BYTES = 256
_WINDOW_BYTES = 4 * MEGABYTE


class ContextBitCounts:
    """Counts of 0 and 1 bits per context for one ``order``, built from n-gram counts.

    Storage is sparse: only observed contexts are stored, keyed by a 55-bit hash.
    """

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, order: int, longest: int
    ):
        self._order, self._longest = order, longest
        keys = self._keys_of(ngrams)
        sort_idx = np.argsort(keys)
        self._keys = keys[sort_idx]
        self._totals = lengths_to_offsets(counts[sort_idx])

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        """Look up the 0 and 1 counts for each bit of each n-gram's target byte.

        Within a context, bytes that share a bit prefix form a contiguous key range.
        """
        shifts = np.arange(8, 0, -1, dtype=np.uint64)[:, None]
        range_start = self._keys_of(ngrams) >> shifts << shifts
        half_width = 1 << (shifts - 1)
        boundaries = np.stack(
            [range_start, range_start + half_width, range_start + 2 * half_width],
            axis=-1,
        )
        return np.diff(self._totals[np.searchsorted(self._keys, boundaries)])

    def _keys_of(self, ngrams: np.ndarray) -> np.ndarray:
        ngrams = ngrams.astype(np.uint64)
        return _context(
            ngrams, self._order, self._longest
        ) * GOLDEN_RATIO_64 >> 9 << 8 | ngrams >> (8 * self._longest)


@dataclass(frozen=True)
class Mixer:
    """A logistic mixer with ``weights`` per gate and a log-odds ``refinement`` per partial byte and knot."""

    orders: tuple[int, ...]
    weights: np.ndarray
    refinement: np.ndarray

    @classmethod
    def untrained(cls, orders: tuple[int, ...]) -> "Mixer":
        """Create a mixer with uniform weights across context orders."""
        num_gates = len(orders) * _CONFIDENCE_LEVELS * 2
        weights = np.full((num_gates, len(orders)), 1 / len(orders), np.float32)
        return cls(orders, weights, np.zeros(256 * _KNOTS, np.float32))

    def code_lengths(
        self, ngrams: np.ndarray, counters: Sequence[ContextBitCounts]
    ) -> np.ndarray:
        """Return the code length in bits of each n-gram's target byte, given one counter per order."""
        lengths = np.empty(len(ngrams))
        for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
            batch = slice(start, start + _NGRAMS_PER_BATCH)
            counts = np.stack([counter.of(ngrams[batch]) for counter in counters])
            lengths[batch] = _Prediction(self, ngrams[batch], counts).code_lengths()
        return lengths


class _Prediction:
    """The mixer's forward pass over a batch of n-grams. Arrays are indexed by [order,] bit position and n-gram."""

    def __init__(self, mixer: Mixer, ngrams: np.ndarray, counts: np.ndarray):
        byte = _byte_with_sentinel_bit(ngrams, max(mixer.orders))
        shifts = np.arange(8, 0, -1, dtype=np.int32)[:, None]
        partial_byte = byte >> shifts
        self.bits = byte >> (shifts - 1) & 1

        counts = counts.astype(np.float32)
        zeros, ones = counts[..., 0], counts[..., 1]
        self.inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        self.gates = _select_weight_sets(zeros, ones)
        logits = np.einsum(
            "obg,bgo->bg", self.inputs, mixer.weights.take(self.gates, axis=0)
        )

        position = np.clip(logits + _KNOTS // 2, 0, _KNOTS - 1.001)
        knot = np.floor(position)
        self.knots = partial_byte * _KNOTS + knot.astype(np.int32)
        self.upper_share = position - knot
        lower = mixer.refinement.take(self.knots)
        upper = mixer.refinement.take(self.knots + 1)
        self.log_odds = np.clip(
            logits + lower + self.upper_share * (upper - lower), -16, 16
        )

    def errors(self) -> np.ndarray:
        """Return the residuals: each bit minus its predicted probability of being 1."""
        return self.bits.astype(np.float32) - 1 / (1 + np.exp(-self.log_odds))

    def code_lengths(self) -> np.ndarray:
        """Return the code length in bits of each n-gram's target byte."""
        neg_margins = np.where(self.bits, -self.log_odds, self.log_odds)
        return np.log1p(np.exp(neg_margins)).sum(axis=0, dtype=np.float64) / math.log(2)


class OnlineTrainer:
    """Single-pass mixer trainer. Each chunk is predicted before it is counted, to avoid target leakage.

    Predictions use only the task's own text, whose contexts are hashed into ``2 ** table_bits`` counters.
    """

    def __init__(self, orders: tuple[int, ...], table_bits: int):
        self.mixer = Mixer.untrained(orders)
        self.bytes_read = 0
        self.gate_uses = np.zeros(len(self.mixer.weights))
        self._counts = np.zeros((1 << table_bits, 2), np.uint32)
        self._weight_squares = np.ones(self.mixer.weights.shape)
        self._knot_squares = np.ones(self.mixer.refinement.shape)

    def read(self, ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Train on ``ngrams`` in chunks that grow as training progresses; return each chunk's n-gram counts."""
        chunk_counts = []
        while len(ngrams):
            chunk_size = min(
                max(_INITIAL_CHUNK_BYTES, self.bytes_read // 4), _WINDOW_BYTES
            )
            chunk = np.sort(ngrams[:chunk_size])
            ngrams = ngrams[chunk_size:]
            run_starts = np.flatnonzero(is_run_start(chunk))
            chunk_counts.append(
                (
                    chunk[run_starts],
                    np.diff(run_starts, append=len(chunk)).astype(np.uint32),
                )
            )
            self._learn(*chunk_counts[-1])
            self.bytes_read += len(chunk)
        return chunk_counts

    def _learn(self, ngrams: np.ndarray, frequencies: np.ndarray) -> None:
        orders = self.mixer.orders
        num_steps = math.ceil(len(ngrams) / _NGRAMS_PER_BATCH)
        pending_updates = []
        for step in range(num_steps):
            batch, batch_freqs = ngrams[step::num_steps], frequencies[step::num_steps]
            byte = _byte_with_sentinel_bit(batch, max(orders))
            slots = np.stack(
                [
                    _slots(batch, byte, order, max(orders), len(self._counts))
                    for order in orders
                ]
            )
            prediction = _Prediction(
                self.mixer, batch, self._counts.take(slots, axis=0)
            )
            self._adapt(prediction, batch_freqs.astype(np.float32))
            pending_updates.append((2 * slots + prediction.bits, batch_freqs))
        for indices, batch_freqs in pending_updates:
            np.add.at(
                self._counts.reshape(-1),
                indices.ravel(),
                np.broadcast_to(batch_freqs, indices.shape).ravel(),
            )

    def _adapt(self, prediction: _Prediction, frequencies: np.ndarray) -> None:
        """Apply one AdaGrad step to the mixing weights and the probability map, minimizing code length."""
        mixer = self.mixer
        errors = (prediction.errors() * frequencies).ravel()
        gates = prediction.gates.ravel().astype(np.intp)
        knots = prediction.knots.ravel().astype(np.intp)
        self.gate_uses += np.bincount(
            gates, np.tile(frequencies, 8), len(self.gate_uses)
        )

        gradients = [
            np.bincount(gates, errors * inputs.ravel(), len(mixer.weights))
            for inputs in prediction.inputs
        ]
        _adagrad_update(
            mixer.weights, np.stack(gradients, axis=1), self._weight_squares
        )
        upper_grad = np.bincount(
            knots, errors * prediction.upper_share.ravel(), len(mixer.refinement)
        )
        lower_grad = np.bincount(knots, errors, len(mixer.refinement)) - upper_grad
        _adagrad_update(
            mixer.refinement, lower_grad + np.roll(upper_grad, 1), self._knot_squares
        )


def iter_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield windows of packed n-grams (a target byte plus ``order`` context bytes) and their source row indices."""
    data, offsets = raw_bytes(pc.binary_join(split_words(texts), " "))
    pad_positions = np.concatenate(
        [np.repeat(offsets[:-1], order), offsets[1:], np.full(7, len(data))]
    )
    stream = np.insert(data, pad_positions, _END_BYTE)
    lengths = np.diff(offsets) + order + 1
    rows = np.repeat(np.arange(len(texts), dtype=np.uint16), lengths)
    is_ngram_start = np.ones(len(rows), bool)
    is_ngram_start[(np.cumsum(lengths)[:, None] - np.arange(1, order + 1)).ravel()] = (
        False
    )

    uint64_view = np.ndarray(len(rows), "<u8", stream, strides=(1,))
    for start in range(0, len(rows) - order, _WINDOW_BYTES):
        window = slice(start, start + _WINDOW_BYTES)
        ngrams = uint64_view[window][is_ngram_start[window]]
        ngrams &= (1 << 8 * (order + 1)) - 1
        yield ngrams, rows[window][is_ngram_start[window]]


def _context(ngrams: np.ndarray, order: int, longest: int) -> np.ndarray:
    return ngrams >> (8 * (longest - order)) & ((1 << 8 * order) - 1)


def _byte_with_sentinel_bit(ngrams: np.ndarray, longest: int) -> np.ndarray:
    """Return each target byte with a leading 1 bit, so that every bit prefix also encodes its length."""
    return (ngrams >> (8 * longest)).astype(np.int32) | 256


def _slots(
    ngrams: np.ndarray, byte: np.ndarray, order: int, longest: int, table_size: int
) -> np.ndarray:
    """Return each bit's counter slot for one context order. A nibble's slots are adjacent for CPU cache locality."""
    context = _context(ngrams, order, longest)
    shifts = np.arange(4, 0, -1, dtype=np.int32)[:, None]
    nibble_slots = []
    for prefix, nibble in (
        (np.zeros_like(byte), byte >> 4),
        (byte >> 4, byte & 15 | 16),
    ):
        hashed = (
            context << 8 | (prefix << 3 | order).astype(np.uint64)
        ) * GOLDEN_RATIO_64
        base_slot = (hashed ^ hashed >> 32) * GOLDEN_RATIO_64 >> (
            65 - table_size.bit_length()
        )
        nibble_slots.append(base_slot.astype(np.int32) ^ nibble >> shifts)
    return np.concatenate(nibble_slots)


def _select_weight_sets(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Select weight sets by the longest observed context, its frequency, and whether it is deterministic."""
    depth = np.zeros(zeros.shape[1:], np.int32)
    min_counts = np.minimum(zeros, ones)
    max_counts = np.maximum(zeros, ones)
    minority, majority = min_counts[0], max_counts[0]
    for level in range(1, len(zeros)):
        seen = max_counts[level] > 0
        depth[seen] = level
        minority = np.where(seen, min_counts[level], minority)
        majority = np.where(seen, max_counts[level], majority)
    confidence = np.minimum(np.log(2 * majority + 1), _CONFIDENCE_LEVELS - 1).astype(
        np.int32
    )
    return (depth * _CONFIDENCE_LEVELS + confidence) * 2 + (minority > 0)


def _adagrad_update(
    params: np.ndarray, gradients: np.ndarray, sq_grad_sums: np.ndarray
) -> None:
    sq_grad_sums += gradients * gradients
    params += _LEARNING_RATE * gradients / np.sqrt(sq_grad_sums)
