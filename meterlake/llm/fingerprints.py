"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003), using only Spark SQL functions.

Every k-gram of tokens is hashed, and the minimum of every ``window`` consecutive hashes is selected with its position;
ties go to the rightmost. Two texts that share ``k + window - 1`` consecutive tokens are therefore guaranteed to share a
fingerprint within that passage, while only about ``2 / (window + 1)`` of the hashes are stored.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from meterlake.llm.expressions import let

# Matches a whitespace-delimited word, or a single Japanese or Chinese character, since those scripts don't use spaces.
WORD_PATTERN = r"[^\s\u3040-\u9fff]+|[\u3040-\u9fff]"
CHARACTER_PATTERN = r"\S"

HASH_BITS = 64


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters. ``token`` is a Java regex matched against the lowercased text."""

    k: int = 5
    window: int = 8
    token: str = WORD_PATTERN

    def __post_init__(self):
        if not 0 < self.k < HASH_BITS or self.window < 1:
            raise ValueError(
                f"k lies between 1 and {HASH_BITS - 1}, and a window holds at least one hash"
            )

    @property
    def guarantee(self) -> int:
        """Minimum length, in tokens, at which a shared passage is guaranteed to be detected."""
        return self.k + self.window - 1


def with_fingerprints(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprints",
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Add a column of fingerprints, an array of ``hash, position`` structs in text order. Requires no shuffle.

    A position is the zero-based token offset of the k-gram. Null texts and texts without tokens have no fingerprints.
    A text with fewer than ``k`` tokens is treated as one k-gram, and one with fewer than ``window`` k-grams as one
    window. Identical texts, such as those in duplicate rows, have identical fingerprints.
    """
    tokens = regexp_extract_all(
        lower(coalesce(text_col, lit(""))), lit(winnowing.token), 0
    )
    hashes = let(
        transform(tokens, lambda token: xxhash64(token)),
        lambda token_hashes: rolling_hashes(token_hashes, winnowing.k),
    )
    return df.withColumn(
        output_col,
        let(hashes, lambda kgram_hashes: winnow(kgram_hashes, winnowing.window)),
    )


def rolling_hashes(token_hashes: Column, k: int) -> Column:
    """Compute the cyclic-polynomial rolling hash of each k-gram.

    The recurrence is ``H(i + 1) = rotate(H(i), 1) ^ rotate(h(i), k) ^ h(i + k)``. Array functions carry no state
    between elements, so the same values are computed by combining the hashes of shorter n-grams instead.
    """

    def hash_ngrams(length: int) -> Column:
        if length == 1:
            return token_hashes
        if length % 2:
            return zip_with(
                hash_ngrams(length - 1),
                _slice_from(token_hashes, length - 1),
                make_combiner(1),
            )
        return let(
            hash_ngrams(length // 2),
            lambda half: zip_with(
                half, _slice_from(half, length // 2), make_combiner(length // 2)
            ),
        )

    def make_combiner(n_tokens: int) -> Callable[[Column, Column], Column]:
        def combine(prefix_hash: Column, suffix_hash: Column) -> Column:
            rotated = shiftleft(prefix_hash, n_tokens).bitwiseOR(
                shiftrightunsigned(prefix_hash, HASH_BITS - n_tokens)
            )
            return rotated.bitwiseXOR(coalesce(suffix_hash, lit(0)))

        return combine

    return F.slice(hash_ngrams(k), 1, greatest(size(token_hashes) - k + 1, lit(1)))


def winnow(hashes: Column, window: int) -> Column:
    """Select the rightmost minimum hash of each window with its position, deduplicated by position."""

    def argmin(left: Column, right: Column) -> Column:
        return when(get(hashes, right) <= get(hashes, left), right).otherwise(left)

    def widen_windows(step: int) -> Callable[[Column], Column]:
        return lambda indices: zip_with(indices, _slice_from(indices, step), argmin)

    # A window's minimum is the smaller of the minima of two narrower windows that cover it.
    min_indices = transform(hashes, lambda _, position: position)
    width = 1
    while width < window:
        step = min(width, window - width)
        min_indices = let(min_indices, widen_windows(step))
        width = width + step
    positions = array_distinct(
        F.slice(min_indices, 1, greatest(size(hashes) - window + 1, lit(1)))
    )
    return transform(
        positions,
        lambda pos: struct(get(hashes, pos).alias("hash"), pos.alias("position")),
    )


def likeness(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity of two texts' fingerprint hashes, from 0 to 1. Two empty texts score 1."""
    jaccard = try_divide(
        size(array_intersect(a["hash"], b["hash"])),
        size(array_union(a["hash"], b["hash"])),
    )
    return coalesce(jaccard, lit(1.0))


def match_fingerprints(a: Column, b: Column) -> Column:
    """Return ``hash, position, other_position`` for each fingerprint of ``a``, paired with its first match in ``b``.

    Unmatched fingerprints are dropped. Binary search avoids a quadratic cost when both texts are very long.
    """

    def find_matches(sorted_b: Column) -> Column:
        exponents = sequence(F.length(F.bin(size(sorted_b))) - 1, lit(0))

        def with_other_position(fingerprint: Column) -> Column:
            def search_step(lower_bound: Column, exponent: Column) -> Column:
                next_bound = lower_bound + F.pow(lit(2), exponent).cast("int")
                return when(
                    get(sorted_b, next_bound - 1)["hash"] < fingerprint["hash"],
                    next_bound,
                ).otherwise(lower_bound)

            def get_match_position(index: Column) -> Column:
                candidate = get(sorted_b, index)
                return when(
                    candidate["hash"] == fingerprint["hash"], candidate["position"]
                )

            other_pos = aggregate(exponents, lit(0), search_step, get_match_position)
            return struct(
                fingerprint["hash"].alias("hash"),
                fingerprint["position"].alias("position"),
                other_pos.alias("other_position"),
            )

        return F.filter(
            transform(a, with_other_position),
            lambda match: match["other_position"].isNotNull(),
        )

    return let(sort_array(b), find_matches)


def digest(fingerprints: Column) -> Column:
    """Return the SHA-256 hex digest of a text's fingerprints, including their positions."""
    return sha2(fingerprints.cast("string"), 256)


def _slice_from(values: Column, start: int) -> Column:
    return F.slice(values, start + 1, size(values))
