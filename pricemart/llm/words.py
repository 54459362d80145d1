"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricemart.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_counts,
    mix64,
    counts_to_offsets,
    slice_by_budget,
)

# An alphabet is a lookup table that flags which byte values are word characters.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

SLICE_BYTES = 2**18
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of texts tokenized into ASCII-lowercased words. Null texts have no words.

    Word ``w`` is ``lowered[starts[w]:ends[w]]``. Text ``t`` begins at byte ``text_starts[t]`` and
    contains the words from index ``first[t]`` to ``first[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, alphabet: bytes):
        self.texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # The padding lets the last word be read eight bytes at a time.
        self.lowered = b"\n".join([b"", *self.texts, b" " * 8]).lower()
        self.text_starts = counts_to_offsets([len(text) + 1 for text in self.texts]) + 1
        in_word = np.frombuffer(self.lowered.translate(alphabet), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(
            len(self.lowered) - 7, "<u8", self.lowered, strides=(1,)
        )
        lengths = self.ends - self.starts
        values = uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        values += lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_words = np.flatnonzero(lengths > 8)
        parent_idx, chunk_idx = expand_counts((lengths[long_words] - 1) // 8)
        word_idx = long_words[parent_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        chunks = uint64_view[self.starts[word_idx] + byte_offsets]
        chunks &= LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        np.add.at(
            values,
            word_idx,
            mix64(chunks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return mix64(values)

    def spelled(self, start: int, end: int) -> list[bytes]:
        """Return the lowercased words from index ``start`` to ``end`` (exclusive)."""
        bounds = zip(self.starts[start:end].tolist(), self.ends[start:end].tolist())
        return [self.lowered[low:high] for low, high in bounds]


def tokenize_in_slices(texts: pa.Array, alphabet: bytes) -> Iterator[Words]:
    """Tokenize in slices of whole texts to keep intermediate arrays small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 64
    return (
        Words(texts[rows], alphabet) for rows in slice_by_budget(sizes, SLICE_BYTES)
    )


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash of each n-gram of ``length`` consecutive words."""
    count = max(len(word_hashes) - length + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, length):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + count]
    return hashes
