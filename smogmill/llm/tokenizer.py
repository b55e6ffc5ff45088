"""Segment-level tokenization with a per-task cache, so each distinct word is encoded once."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from smogmill.llm.arrays import build_binary_array, to_byte_buffers, lengths_to_offsets
from smogmill.llm.words import byte_mask

MOST_REMEMBERED_BYTES = 12 * 2**20

# Larger slices contain more duplicate words, and segments need little working memory.
ENCODER_SLICE_BYTES = 4 * 2**20

_SEGMENTS_PER_CALL = 2_000
_WHITESPACE_MASK = bytes(bytes([byte]).isspace() for byte in range(256))
_LETTER_MASK = bytes(bytes([byte]).isalpha() for byte in range(256))
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = f"^ ?[{_LATIN_LETTERS}]+$"
_PROBE_TEXT = (
    "It's 2.5 o'clock,  isn't it?\n\n\tYes... \N{NO-BREAK SPACE} naïve, ΟΔΟΣ. x \n"
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class EncodedSegments(NamedTuple):
    """Segments in text order, their token IDs (little-endian uint32), and per-text offsets."""

    segments: pa.Array
    ids: pa.Array
    offsets: np.ndarray


class SegmentEncoder:
    """A caching wrapper for a ``tokenizers`` BPE tokenizer that pre-tokenizes at word boundaries.

    The tokenizer file is read once on the driver and serialized with each task. Raises
    ``ValueError`` if encoding a probe text by segment differs from encoding it whole.
    """

    def __init__(self, path: str):
        self.__setstate__(Path(path).read_text(encoding="utf-8"))
        probe_ids = (
            to_byte_buffers(self.encode(pa.array([_PROBE_TEXT])).ids)[0]
            .view("<u4")
            .tolist()
        )
        if (
            probe_ids
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(f"the pre-tokens of {path} don't end where words end")

    def __getstate__(self) -> str:
        return self._definition

    def __setstate__(self, tokenizer_json: str) -> None:
        self._definition, self._tokenizer = tokenizer_json, Tokenizer.from_str(
            tokenizer_json
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = _build_pretoken_char_map(self._tokenizer)
        self._known, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> EncodedSegments:
        """Encode non-null texts without adding special tokens."""
        segments, offsets = split_segments(texts)
        dict_encoded = segments.dictionary_encode()
        # Frequent segments tend to be cached first, so evict the newer half of the cache.
        while self._known.nbytes > MOST_REMEMBERED_BYTES:
            half = len(self._known) // 2
            self._known, self._ids = self._known[:half], self._ids[:half]
        self._learn(
            dict_encoded.dictionary.filter(self._places(dict_encoded.dictionary) < 0)
        )
        ids = self._ids.take(self._places(dict_encoded.dictionary)).take(
            dict_encoded.indices
        )
        return EncodedSegments(segments, ids, offsets)

    def _places(self, unique_segments: pa.Array) -> np.ndarray:
        """Return each segment's cache index, or -1 on a miss. Only the smaller side is hashed."""
        matches = pc.index_in(self._known, unique_segments)
        cache_indices = np.full(len(unique_segments), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        return cache_indices

    def _learn(self, segments: pa.Array) -> None:
        is_word = pc.and_(
            pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN),
            bool(self._spelling),
        )
        words = segments.filter(is_word)
        other_segments = segments.filter(pc.invert(is_word))
        encoded_batches = [
            encode(
                group.slice(start, _SEGMENTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for group, encode in (
                (words, self._encode_words),
                (other_segments, self._encode_any),
            )
            for start in range(0, len(group), _SEGMENTS_PER_CALL)
        ]
        self._known = pa.concat_arrays([self._known, words, other_segments])
        self._ids = pa.concat_arrays([self._ids, *encoded_batches])

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode plain words directly. Each is one pre-token, so slow preprocessing is skipped."""
        pre_tokens = "\n".join(words).translate(self._spelling).split("\n")
        tokens = list(map(self._tokenizer.model.tokenize, pre_tokens))
        return _pack_token_ids(
            [token.id for word in tokens for token in word], list(map(len, tokens))
        )

    def _encode_any(self, segments: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        segment_indices = np.array(encoding.word_ids, np.int64)
        return _pack_token_ids(
            encoding.ids, np.bincount(segment_indices, minlength=len(segments))
        )


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries; return the segments and per-text offsets.

    A boundary falls before whitespace that follows other text, and before a period or comma that
    follows a letter. Each boundary depends only on the two adjacent characters.
    """
    data, offsets = to_byte_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary[1:-1] = byte_mask(data, _WHITESPACE_MASK)[1:] & (data[:-1] > ord(" "))
    is_boundary[1:-1] |= is_punctuation[1:] & byte_mask(data, _LETTER_MASK)[:-1]
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _pack_token_ids(ids: list[int], counts: Sequence[int]) -> pa.Array:
    return build_binary_array(
        np.array(ids, "<u4").view(np.uint8), 4 * lengths_to_offsets(counts)
    )


def _build_pretoken_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter and a leading space to its pre-token form. Return an empty map unless the
    tokenizer converts a plain word to a single pre-token, character by character."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    added_tokens = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(
        not text or text.isalpha() for text in added_tokens
    ):
        return {}
    char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LATIN_LETTERS}
    char_map[ord(" ")] = "".join(pre_tokenize(" a")).removesuffix("a")
    probe_word = f" {_LATIN_LETTERS}{_LATIN_LETTERS[::-1]}"
    return (
        char_map if pre_tokenize(probe_word) == [probe_word.translate(char_map)] else {}
    )
