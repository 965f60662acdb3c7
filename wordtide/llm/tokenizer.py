"""Run a pretrained tokenizer on executors, splitting texts at safe boundaries and caching encoded segments."""

import os
import unicodedata
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from wordtide.llm.arrays import (
    UNICODE_PLANE_SIZE,
    code_points,
    lengths_to_offsets,
    pack_binary,
    lookup_indices,
    python_strings,
    raw_bytes,
)
from wordtide.llm.blocks import MEGABYTE, release_memory, text_slices

BLOCK_BYTES = 2 * MEGABYTE

# The tokenizer library holds about 100 bytes per token until a batch returns.
_BATCH_BYTES = MEGABYTE // 2
_REMEMBERED_BYTES = 32 * MEGABYTE

_ONE_WORD = r"^[ \n][\p{Latin}\p{Greek}\p{Cyrillic}]+$"
_WORDS_PER_RUN = 50

_OTHER, _LETTER, _STOP, _BLANK, _RARE_SPACE = range(5)

# Covers every type of boundary at which texts are split.
_PROBE = (
    "It's one,  two...\n\n Thrée. \u00a0 4.5 <|endoftext|> 中文。字，x\n'll ΟΔΟΣ, end "
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class Encoder:
    """Caching encoder whose ids exactly match the library's for whole texts, with no special tokens added.

    A boundary is safe if no token ever spans it. Under common pre-tokenization rules, this holds where
    a space or newline follows a visible character, and where a comma or period follows a letter.
    If splitting changes the ids of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, vocabulary: bytes, suffix: str):
        self._encode_batch, self._ends_word = _load_tokenizer(vocabulary, suffix)
        self._kinds = np.array(
            [_classify_char(chr(codepoint)) for codepoint in range(UNICODE_PLANE_SIZE)],
            np.uint8,
        )
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        expected_ids, *segment_ids = self._encode_batch(
            [_PROBE, *python_strings(self.cut(pa.array([_PROBE]))[0])]
        )
        self.cuts_are_safe = expected_ids == list(chain.from_iterable(segment_ids))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        cache_indices, text_offsets = self._look_up(texts)
        return np.diff(
            lengths_to_offsets(
                pc.list_value_length(self._ids).to_numpy()[cache_indices]
            )[text_offsets]
        )

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        cache_indices, text_offsets = self._look_up(texts)
        ids = self._ids.take(cache_indices)
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets[1:-1]]
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at safe boundaries, returning the segments and each text's offset into them."""
        data, offsets = raw_bytes(texts)
        char_classes = self._kinds.take(code_points(str(data, "utf-8")), mode="clip")
        before = char_classes[:-1]
        after = char_classes[1:]
        is_safe = ((after == _BLANK) & (before < _BLANK)) | (
            (after == _STOP) & (before == _LETTER)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1][data[1:] & 0xC0 != 0x80] = is_safe
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack_binary(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``cut``, but return each segment's cache index, encoding and caching any misses."""
        segments, text_offsets = (
            self.cut(texts)
            if self.cuts_are_safe
            else (texts, np.arange(len(texts) + 1))
        )
        while self._pieces.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent segments are cached early, so evict the newer half.
            self._pieces, self._ids = (
                self._pieces[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )

        dict_encoded = segments.dictionary_encode()
        cache_indices = lookup_indices(self._pieces, dict_encoded.dictionary)
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._remember(
            misses,
            [self._encode(misses[rows]) for rows in text_slices(misses, _BATCH_BYTES)],
        )
        return cache_indices[dict_encoded.indices.to_numpy()], text_offsets

    def _remember(self, segments: pa.Array, ids: list[pa.Array]) -> None:
        """Append to the cache. Each copy is larger than the last, so Arrow's default pool would retain unused ones."""
        self._pieces = pa.concat_arrays(
            [self._pieces, segments], pa.system_memory_pool()
        )
        self._ids = pa.concat_arrays([self._ids, *ids], pa.system_memory_pool())
        release_memory()

    def _encode(self, segments: pa.Array) -> pa.Array:
        """Encode a batch of segments into token ids.

        The library's per-text overhead is as high as the cost of encoding a word. So if tokens have
        end-of-word markers, single-word segments are concatenated, encoded, and split at those markers.
        """
        if self._ends_word is not None and self.cuts_are_safe:
            is_word = pc.match_substring_regex(segments, _ONE_WORD).to_numpy(
                zero_copy_only=False
            )
            words = python_strings(segments.filter(is_word))
            runs = [
                "".join(words[start : start + _WORDS_PER_RUN])
                for start in range(0, len(words), _WORDS_PER_RUN)
            ]
            ids = np.fromiter(chain.from_iterable(self._encode_batch(runs)), np.uint32)
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(word_ends) == len(words):
                non_word_ids = pa.array(
                    self._encode_batch(python_strings(segments.filter(~is_word))),
                    self._ids.type,
                )
                all_ids = pa.concat_arrays(
                    [
                        non_word_ids,
                        pa.ListArray.from_arrays(np.append(0, word_ends), ids),
                    ]
                )
                return all_ids.take(np.argsort(np.argsort(is_word, kind="stable")))
        return pa.array(self._encode_batch(python_strings(segments)), self._ids.type)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file and return a getter for its encoder.

    The file is read on the driver. Each Python worker builds one encoder and caches it in the
    broadcast value, so it is reused by all tasks of the job and released with them.
    """
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})
    suffix = Path(path).suffix
    if suffix not in (".json", ".model"):
        raise ValueError(f"Expected a .json or .model tokenizer, not {path}")

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["file"], suffix)
        return broadcast.value["encoder"]

    return get_encoder


def _load_tokenizer(
    vocabulary: bytes, suffix: str
) -> tuple[Callable[[list[str]], list[list[int]]], np.ndarray | None]:
    """Return the library's batch encode function and, if available, an end-of-word mask indexed by token id.

    Encoding is single-threaded because Spark already runs a task on every core.
    """
    if suffix == ".model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=vocabulary)
        return lambda texts: processor.encode(texts, num_threads=1), None

    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    is_word_end = None
    if end_marker := getattr(tokenizer.model, "end_of_word_suffix", None):
        token_to_id = tokenizer.get_vocab()
        is_word_end = (
            np.bincount(
                list(token_to_id.values()),
                [token.endswith(end_marker) for token in token_to_id],
            )
            > 0
        )
    return (
        lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        is_word_end,
    )


def _classify_char(character: str) -> int:
    # Some letters end in a combining mark after normalization, and the mark merges with following punctuation.
    if (
        character.isalpha()
        and unicodedata.normalize("NFC", character).lower().isalpha()
    ):
        return _LETTER
    if character in " \n":
        return _BLANK
    if character in ".,。，":
        return _STOP
    return _OTHER if character.isprintable() else _RARE_SPACE
