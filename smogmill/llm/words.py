"""Vectorized word tokenization with ASCII lowercasing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smogmill.llm.arrays import (
    Ranges,
    build_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
)

# Lookup tables of the byte values that count as word characters. All non-ASCII bytes are included.
ALPHANUMERIC_BYTES = bytes(
    byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)
)
NON_WHITESPACE_BYTES = bytes(not bytes([byte]).isspace() for byte in range(256))


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts in order, their byte ranges, and per-text word offsets."""

    values: pa.Array
    places: Ranges
    offsets: np.ndarray

    def ids(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's 1-based index in ``vocabulary``, or 0 if it is out of vocabulary."""
        return pc.index_in(self.values, vocabulary).fill_null(-1).to_numpy() + 1

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte buffer and offsets of all words, each prefixed with one space."""
        return to_byte_buffers(pc.binary_join_element_wise(b"", self.values, b" "))


def byte_mask(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Map each byte to a boolean using a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def split_words(
    texts: pa.Array, word_bytes: bytes = ALPHANUMERIC_BYTES
) -> TokenizedTexts:
    """Lowercase ASCII letters and split each text into maximal runs of ``word_bytes``."""
    data, offsets = to_byte_buffers(pc.ascii_lower(texts))
    is_word_byte = byte_mask(data, word_bytes)
    spans = Ranges.from_mask(is_word_byte, offsets)
    values = build_binary_array(
        data[is_word_byte], lengths_to_offsets(spans.end - spans.start)
    )
    return TokenizedTexts(
        values, spans, np.searchsorted(spans.row, np.arange(len(offsets)))
    )
