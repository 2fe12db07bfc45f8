"""Vectorized tokenization and hashing. Dictionary encoding lets word features be computed once per distinct word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterlake.llm import ragged

# SplitMix64 constants, all odd.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts. Text ``i`` consists of the words ``distinct[index[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def encode(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )

    def total(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``word_values``, which holds one number or flag per distinct word, over the words of each text."""
        return ragged.reduce(np.asarray(word_values).take(self.index), self.offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    return _filter_words(tokens, pc.not_equal(pc.binary_length(tokens.values), 0))


def split_lines(texts: pa.Array) -> Words:
    """Split texts on line feeds only, dropping blank lines and leaving the rest unchanged."""
    lines = pc.split_pattern(texts, "\n")
    return _filter_words(
        lines, pc.not_equal(pc.ascii_ltrim_whitespace(lines.values), "")
    )


def split_normalized_words(
    texts: pa.Array, word_chars: str = string.ascii_letters
) -> Words:
    """Split texts into lowercase words, treating every ASCII character not in ``word_chars`` as a delimiter."""
    translation_table = np.array(
        [
            byte if byte > 127 or chr(byte) in word_chars else ord(" ")
            for byte in range(256)
        ],
        np.uint8,
    )
    data, offsets = ragged.from_strings(texts)
    cased = split_words(
        ragged.to_binary(translation_table.take(data), offsets).view(pa.large_string())
    )
    lowercased = Words.encode(pc.utf8_lower(cased.distinct), cased.offsets)
    return Words(lowercased.distinct, lowercased.index.take(cased.index), cased.offsets)


def hashes(words: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values = (values ^ (values >> 27)) * MIX_SECOND
    return values ^ (values >> 31)


def hash_byte_ngrams(
    words: pa.Array, n: int, n_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``n_bits``-bit hashes of the space-padded n-gram centred on each byte, and the per-word offsets."""
    data, offsets = ragged.from_strings(words)
    positions = np.arange(len(data)) + ragged.parent_indices(offsets) * n
    padded = np.full(len(data) + (len(words) + 1) * n, ord(" "), np.uint64)
    padded[positions + n // 2] = data
    ngrams = np.zeros(len(padded) - n, np.uint64)
    for shift in range(n):
        ngrams <<= 8
        ngrams |= padded[shift : shift - n]
    return (mix_hash(ngrams.take(positions)) >> (64 - n_bits)).view(np.int64), offsets


def hash_prefixes(words: pa.Array, shortest: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all prefixes of at least ``shortest`` bytes, and the per-word offsets.

    A shorter word gets a single hash of the whole word.
    """
    data, offsets = ragged.from_strings(words)
    word_indices = ragged.parent_indices(offsets)
    lengths = np.diff(offsets)
    positions = np.arange(len(data)) - offsets[word_indices]
    cumulative_hashes = np.append(
        np.uint64(0),
        mix_hash((positions.astype(np.uint64) << 8 | data) + GOLDEN).cumsum(),
    )
    min_lengths = np.minimum(lengths, shortest)
    ends, prefix_offsets = ragged.expand_spans(
        offsets[:-1] + min_lengths, lengths - min_lengths + 1
    )
    return (
        cumulative_hashes[ends]
        - cumulative_hashes[offsets[ragged.parent_indices(prefix_offsets)]],
        prefix_offsets,
    )


def _filter_words(tokens: pa.ListArray, keep_mask: pa.Array) -> Words:
    dropped_indices = np.flatnonzero(~np.asarray(keep_mask))
    offsets = tokens.offsets.to_numpy()
    return Words.encode(
        tokens.values.filter(keep_mask),
        offsets - np.searchsorted(dropped_indices, offsets),
    )
