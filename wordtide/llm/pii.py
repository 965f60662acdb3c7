"""Detect and mask PII with validated regex patterns, plus a conditional random field (CRF) for what they miss."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from wordtide.llm.arrays import even_slices, python_strings, run_indices
from wordtide.llm.blocks import MEGABYTE, apply_text_udf, sanitize_text
from wordtide.llm.crf import Crf, train_crf
from wordtide.llm.pii_patterns import PREFILTER_PATTERN, PATTERN_KINDS, pattern_spans
from wordtide.llm.word_shapes import Tokens, character_classes, tokenize

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_BLOCK_BYTES = MEGABYTE
_LINE_CHUNK_PATTERN = re.compile(r".{1,200000}[^\n]*", re.DOTALL)

# Context window for each token attribute (shape, size, word): the relative positions used as features.
_WINDOWS = ((-2, -1, 0, 1, 2), (-1, 0, 1), (-3, -2, -1, 0, 1, 2))

# Minimum frequency for a value to get its own feature. Rarer values train the out-of-vocabulary feature.
_MIN_OCCURRENCES = 4

Span = tuple[str, int, int, bool]


@dataclass(frozen=True)
class PiiTagger:
    """CRF tagger with BIO states: 0 is outside any span, 2i + 1 begins kind i, and 2i + 2 continues it."""

    kinds: Sequence[str]
    known_values: Sequence[np.ndarray]
    classes: np.ndarray
    crf: Crf

    def tag(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Return the ``(kind, start, end)`` spans of each text.

        Each line is tagged as one sequence, so long texts are chunked at line boundaries.
        """
        chunks = [
            (row, chunk)
            for row, text in enumerate(texts)
            for chunk in _LINE_CHUNK_PATTERN.finditer(text)
        ]
        spans: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        for batch in even_slices(
            [chunk.end() - chunk.start() for _, chunk in chunks], _BLOCK_BYTES
        ):
            for index, kind, start, end in self._decode(
                [chunk[0] for _, chunk in chunks[batch]]
            ):
                row, chunk = chunks[batch.start + index]
                spans[row].append((kind, chunk.start() + start, chunk.start() + end))
        return spans

    def _decode(self, texts: list[str]) -> Iterator[tuple[int, str, int, int]]:
        tokens = tokenize(texts, self.classes)
        states = self.crf.decode(
            _features(tokens, self.known_values), tokens.line_lengths
        )
        is_inside = (states > 0) & (states % 2 == 0)
        first_tokens = np.flatnonzero(states % 2)
        last_tokens = np.flatnonzero((states > 0) & ~np.roll(is_inside, -1))
        rows = (
            np.searchsorted(
                tokens.text_offsets, tokens.starts[first_tokens], side="right"
            )
            - 1
        )
        starts = tokens.starts[first_tokens] - tokens.text_offsets[rows]
        ends = tokens.ends[last_tokens] - tokens.text_offsets[rows]
        return zip(
            rows.tolist(),
            [self.kinds[state // 2] for state in states[first_tokens]],
            starts.tolist(),
            ends.tolist(),
        )


def train_tagger(
    examples: DataFrame, max_characters: int = 2_000_000, epochs: int = 4
) -> PiiTagger:
    """Train a PII tagger on a small labelled table of ``text`` and ``spans``.

    ``spans`` is an array of ``kind``, ``start`` and ``end``, with offsets in code points. Training runs on
    the driver, so input larger than ``max_characters`` raises ``ValueError``.

    Null texts are treated as empty, null spans are skipped, rows are not deduplicated, and row order does
    not matter. Where spans overlap, the later one takes precedence. A tagger trained without any spans
    detects nothing.
    """
    examples = examples.select(sanitize_text("text"), "spans")
    if (examples.agg(F.sum(length("text") + 1)).first()[0] or 0) > max_characters:
        raise ValueError(
            f"The labelled table has over {max_characters} characters; sample it or raise max_characters"
        )

    def normalize_spans(spans) -> list[tuple[int, int, str]]:
        triples = [
            (span["start"], span["end"], span["kind"]) for span in spans or [] if span
        ]
        return sorted(triple for triple in triples if None not in triple)

    rows = sorted(
        (row["text"], normalize_spans(row["spans"])) for row in examples.collect()
    )
    kinds = sorted({kind for _, spans in rows for *_, kind in spans})
    char_classes = character_classes()
    tokens = tokenize([text for text, _ in rows], char_classes)
    value_counts = [
        np.unique(values, return_counts=True) for values in tokens.attributes
    ]
    vocabularies = [
        values[counts >= _MIN_OCCURRENCES] for values, counts in value_counts
    ]

    to_state, from_state = np.meshgrid(*[np.arange(2 * len(kinds) + 1)] * 2)
    allowed_transitions = (
        (to_state == 0)
        | (to_state % 2 == 1)
        | (from_state == to_state)
        | (from_state == to_state - 1)
    )
    states = _spans_to_states(tokens, [spans for _, spans in rows], kinds)
    feature_count = sum(
        len(window) * (len(vocab) + 2) for vocab, window in zip(vocabularies, _WINDOWS)
    )
    crf = train_crf(
        _features(tokens, vocabularies),
        states,
        tokens.line_lengths,
        feature_count,
        allowed_transitions,
        epochs,
    )
    return PiiTagger(kinds, vocabularies, char_classes, crf)


def detect_pii(docs: DataFrame, tagger: PiiTagger, text: str = "text") -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and exclusive ``end`` (in code points) of detected PII.

    It contains the pattern matches (``by_pattern`` is true) and the tagger spans that overlap none of them.
    Spans are sorted by kind, with pattern kinds first, and then by start. No shuffle is required.

    Null or empty texts have no spans, duplicate rows get identical spans, and empty input gives empty output.
    Other columns pass through, except that an existing ``spans`` column is overwritten.
    """
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
    spans = _apply_span_udf(
        text,
        tagger,
        lambda _, text_spans: pa.array(text_spans, pa.list_(span_type)),
        _SPANS_SCHEMA,
    )
    return docs.withColumn("spans", spans)


def mask_pii(docs: DataFrame, tagger: PiiTagger, text: str = "text") -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged. All other text and columns are unchanged, and null texts stay null.
    """
    masked = _apply_span_udf(
        text,
        tagger,
        lambda texts, text_spans: pa.array(
            map(_mask_spans, texts, text_spans), pa.string()
        ),
        "string",
    )
    return docs.withColumn(text, when(col(text).isNotNull(), masked))


def _apply_span_udf(
    text: str,
    tagger: PiiTagger,
    build_output: Callable[[list[str], list[list[Span]]], pa.Array],
    return_type: str,
) -> Column:
    """Return a column computed by applying ``build_output`` to each block's texts and their detected spans."""

    def process_block(texts: pa.Array) -> pa.Array:
        strings = python_strings(texts)
        prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        regex_spans = [
            pattern_spans(string) if may_match else []
            for string, may_match in zip(strings, prefilter_mask)
        ]
        return build_output(
            strings, list(map(_combine_spans, regex_spans, tagger.tag(strings)))
        )

    return apply_text_udf(text, process_block, return_type, _BLOCK_BYTES)


def _combine_spans(
    regex_spans: list[tuple[str, int, int]], crf_spans: list[tuple[str, int, int]]
) -> list[Span]:
    if regex_spans and crf_spans:
        is_covered = np.zeros(max(end for *_, end in regex_spans), bool)
        for _, start, end in regex_spans:
            is_covered[start:end] = True
        crf_spans = [
            (kind, start, end)
            for kind, start, end in crf_spans
            if not is_covered[start:end].any()
        ]
    spans = [(*span, True) for span in regex_spans] + [
        (*span, False) for span in crf_spans
    ]
    return sorted(
        spans, key=lambda span: ((*PATTERN_KINDS, span[0]).index(span[0]), span)
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _features(tokens: Tokens, vocabularies: Sequence[np.ndarray]) -> np.ndarray:
    """Build a matrix of feature ids with one row per attribute and context window position.

    Each row reserves an id per vocabulary value, one for out-of-vocabulary values, and one for padding
    beyond the line boundary.
    """
    max_shift = max(abs(shift) for window in _WINDOWS for shift in window)
    positions = np.arange(len(tokens.starts)) + max_shift * (
        run_indices(tokens.line_lengths) + 1
    )
    rows, feature_offset = [], 0
    for values, vocab, window in zip(tokens.attributes, vocabularies, _WINDOWS):
        padded = np.zeros(
            len(positions) + max_shift * (len(tokens.line_lengths) + 1), np.int32
        )
        padded[positions] = (
            pc.index_in(values, value_set=pa.array(vocab)).fill_null(-1).to_numpy() + 2
        )
        for shift in window:
            rows.append(padded.take(positions + shift) + feature_offset)
            feature_offset += len(vocab) + 2
    return np.stack(rows)


def _spans_to_states(
    tokens: Tokens, text_spans: list[list[tuple[int, int, str]]], kinds: list[str]
) -> np.ndarray:
    """Convert each text's spans to per-token BIO states. A multi-line span restarts on each line."""
    span_ids = np.zeros(len(tokens.starts), np.intp)
    kind_ids = [0]
    for offset, text_end, spans in zip(
        tokens.text_offsets, tokens.text_offsets[1:], text_spans
    ):
        for start, end, kind in spans:
            first_token = np.searchsorted(
                tokens.ends, offset + max(start, 0), side="right"
            )
            span_ids[
                first_token : np.searchsorted(
                    tokens.starts, min(offset + end, text_end)
                )
            ] = len(kind_ids)
            kind_ids.append(kinds.index(kind) + 1)
    line_ids = run_indices(tokens.line_lengths)
    is_begin = (span_ids > 0) & (
        (np.diff(span_ids, prepend=0) != 0) | (np.diff(line_ids, prepend=-1) != 0)
    )
    return 2 * np.array(kind_ids)[span_ids] - is_begin
