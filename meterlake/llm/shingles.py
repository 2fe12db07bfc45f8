"""Word shingle sets, their MinHash signatures, and clustering by exact Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterlake.llm import ragged
from meterlake.llm.batches import Columns, iter_chunk_slices
from meterlake.llm.linking import union_find
from meterlake.llm.words import GOLDEN, hashes, mix_hash, split_words

SIGNATURE_LENGTH = 128
# Number of cells of the set-by-shingle incidence matrix held in memory at once while counting intersections.
CELLS_PER_BLOCK = 2**21


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near duplicates if the Jaccard similarity of their ``words``-word shingles is at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles have at least one word, and near duplicates share 50 to 100 percent"
            )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text without words yields none.
    """
    sets = []
    for chunk in iter_chunk_slices(texts):
        words = split_words(pc.ascii_lower(texts[chunk]))
        n_words = np.diff(words.offsets)
        # Zero-pad each text so that a short text's only shingle does not include words from the next text.
        starts = words.offsets[:-1] + np.arange(len(n_words)) * width
        padded = np.zeros(len(words.index) + len(n_words) * width, np.uint64)
        padded[ragged.expand_spans(starts, n_words)[0]] = hashes(words.distinct).take(
            words.index
        )
        shingles = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            shingles *= GOLDEN
            shingles += padded[shift : shift - width]
        shingles = mix_hash(shingles)
        ends = starts + np.maximum(n_words - width + 1, n_words > 0)
        sets += [
            _deduplicate_sorted(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    return sets


def sketch(texts: pa.Array, width: int) -> Columns:
    """Return each text's shingle count, a 128-bit ``digest`` of its set, and a MinHash ``signature`` of 16-bit values."""
    sets = shingle_sets(texts, width)
    sizes = np.array([*map(len, sets)], np.int64)
    values = np.concatenate(sets).astype(np.uint32)
    starts = ragged.lengths_to_offsets(sizes[sizes > 0])[:-1]
    permutations = (
        mix_hash(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64) * GOLDEN)
        .view(np.uint32)
        .reshape(-1, 2)
    )
    min_hashes = np.empty((SIGNATURE_LENGTH, len(starts)), np.uint32)
    permuted = np.empty_like(values)
    for row, (xor_mask, multiplier) in zip(min_hashes, permutations):
        np.multiply(
            np.bitwise_xor(values, xor_mask, out=permuted), multiplier | 1, out=permuted
        )
        np.minimum.reduceat(permuted, starts, out=row)
    signatures = np.zeros((len(sets), SIGNATURE_LENGTH), np.uint16)
    signatures[sizes > 0] = mix_hash(min_hashes.T.astype(np.uint64))
    return {
        "n_shingles": sizes,
        "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "signature": pa.array([row.tobytes() for row in signatures], pa.binary()),
    }


def signatures_to_matrix(signatures: pa.Array) -> np.ndarray:
    """Convert binary signatures to a matrix with one row of MinHash values per signature."""
    return (
        ragged.from_strings(signatures)[0].view(np.uint16).reshape(-1, SIGNATURE_LENGTH)
    )


def cluster_by_jaccard(sets: list[np.ndarray], threshold_percent: int) -> np.ndarray:
    """Cluster sets by all-pairs Jaccard similarity. Return the lowest index in each set's connected component."""
    sizes = np.array([*map(len, sets)])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_idx = np.repeat(np.arange(len(sets)), sizes)[order]
    equals_previous = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_idx = set_idx[is_shared]
    col_idx = np.cumsum(~equals_previous[is_shared]) - 1
    intersection_sizes = np.zeros((len(sets), len(sets)))
    n_columns = col_idx.max(initial=-1) + 1
    block_width = CELLS_PER_BLOCK // len(sets) + 1
    for block_start in range(0, n_columns, block_width):
        block = slice(
            *np.searchsorted(col_idx, [block_start, block_start + block_width])
        )
        incidence = np.zeros(
            (len(sets), min(block_width, n_columns - block_start)), np.float32
        )
        incidence[set_idx[block], col_idx[block] - block_start] = 1
        intersection_sizes += incidence @ incidence.T
    is_similar = (
        100 + threshold_percent
    ) * intersection_sizes >= threshold_percent * np.add.outer(sizes, sizes)
    return union_find(np.arange(len(sets)), *np.nonzero(np.triu(is_similar, 1)))


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
