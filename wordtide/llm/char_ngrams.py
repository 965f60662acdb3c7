"""Extract hashed, case-insensitive character n-grams, treating whitespace and punctuation as spaces."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordtide.llm.arrays import (
    UNICODE_PLANE_SIZE,
    code_points,
    lengths_to_offsets,
    python_strings,
)

HASH_BITS = 22

_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW_CHARS = 1 << 16


class NgramExtractor:
    """Extract n-grams of the given ``orders``, optionally restricted to the hash buckets in ``slots``.

    An n-gram's feature ID is its index in ``slots``, or its hash bucket if ``slots`` is omitted. Lookup
    tables are built lazily to keep the extractor small when it is serialized to executors.
    """

    def __init__(self, orders: tuple[int, ...], slots: np.ndarray | None = None):
        self._orders, self._slots = orders, slots
        self._folded = self._features = self._is_feature = None

    def find(
        self, texts: pa.Array, max_count: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and feature IDs, sorted by pair, with each pair appearing at most ``max_count`` times."""
        chunks = [np.empty(0, np.int64)]
        for rows, features, _ in self._occurrences(texts):
            chunks.append(_cap_occurrences(rows << HASH_BITS | features, max_count))
        pairs = _cap_occurrences(np.concatenate(chunks), max_count)
        return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)

    def locate(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each occurrence's row index, feature ID and position as a fraction of the text length."""
        rows, features, positions = map(
            np.concatenate, zip(np.empty((3, 0), np.int32), *self._occurrences(texts))
        )
        lengths = pc.utf8_length(texts).to_numpy() + max(self._orders) - 1
        return (
            rows,
            features,
            (positions - lengths_to_offsets(lengths)[rows]) / lengths[rows],
        )

    def _occurrences(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, feature IDs and positions in the concatenated text for each window's n-grams."""
        if self._folded is None:
            self._build_tables()
        # Pad with spaces so that no n-gram spans two texts.
        padding = " " * (max(self._orders) - 1)
        strings = python_strings(texts)
        points = code_points(padding.join(["", *strings, ""]))
        rows = np.repeat(
            np.arange(len(strings), dtype=np.int32),
            [len(padding) + len(text) for text in strings],
        )

        for start in range(0, len(rows), _WINDOW_CHARS):
            window = points[start : start + _WINDOW_CHARS + len(padding)]
            for slots in self._hashed(
                np.where(
                    window < UNICODE_PLANE_SIZE,
                    self._folded.take(window, mode="clip"),
                    window,
                )
            ):
                matches = np.flatnonzero(self._is_feature.take(slots))
                positions = start + matches
                yield rows[positions].astype(np.int64), self._features[
                    slots[matches]
                ], positions

    def _build_tables(self) -> None:
        self._folded = np.array(
            [ord(_normalize_char(chr(point))) for point in range(UNICODE_PLANE_SIZE)],
            np.uint32,
        )
        slots = (
            np.arange(1 << HASH_BITS, dtype=np.int32)
            if self._slots is None
            else self._slots
        )
        self._features = np.full(1 << HASH_BITS, -1, np.int32)
        self._features[slots] = np.arange(len(slots), dtype=np.int32)
        self._is_feature = self._features >= 0

    def _hashed(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """For each order, yield the n-gram hash buckets at every position where the highest order fits."""
        num_positions = len(points) - max(self._orders) + 1
        hashes = np.ones(num_positions, np.uint32)
        for order in range(1, max(self._orders) + 1):
            hashes = (
                hashes ^ (hashes >> 15) ^ points[order - 1 : order - 1 + num_positions]
            ) * _MULTIPLIER
            if order in self._orders:
                yield hashes >> (32 - HASH_BITS)


def _normalize_char(character: str) -> str:
    is_separator = character.isspace() or unicodedata.category(character).startswith(
        "P"
    )
    return " " if is_separator else character.lower()[0]


def _cap_occurrences(values: np.ndarray, max_count: int) -> np.ndarray:
    """Sort the values and keep at most ``max_count`` occurrences of each."""
    values = np.sort(values)
    return np.concatenate(
        [
            values[:max_count],
            values[max_count:][values[max_count:] != values[:-max_count]],
        ]
    )
