r"""Vectorized pre-tokenization for byte-level BPE: split a batch of texts into the words that merges apply within.

Splits match the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from meterlake.llm import ragged
from meterlake.llm.words import Words

UNSEEN, LETTER, NUMBER, OTHER, SPACE = range(5)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
N_CODE_POINTS = 0x110000


class Pretokenizer:
    """Splits texts into byte-string pre-tokens. Each occurrence of one of the ``special_tokens`` is its own pre-token."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._kinds = np.zeros(N_CODE_POINTS, np.uint8)
        self._kinds_of(np.arange(128))

    def __call__(self, texts: pa.Array) -> Words:
        data, offsets = ragged.from_strings(texts)
        special_spans = self._find_special(data, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[special_spans] = True
        char_classes = self._byte_kinds(data)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
        _split_whitespace(data, char_classes == SPACE, is_hard_boundary, is_boundary)
        _split_contractions(data, is_hard_boundary, is_boundary)
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        boundaries = np.flatnonzero(is_boundary)
        return Words.encode(
            ragged.to_binary(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def _find_special(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._special and self._special.search(data):
            text_spans = zip(offsets[:-1], offsets[1:])
            spans = [
                match.span()
                for start, end in text_spans
                for match in self._special.finditer(data, start, end)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._kinds[:256].tobytes()), np.uint8
        )
        non_ascii_idx = np.flatnonzero(data > 127)
        code_points = np.frombuffer(
            data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii_idx] = np.repeat(
            self._kinds_of(code_points),
            2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
        )
        return char_classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point, caching the results.

        Unicode versions disagree on what counts as a letter, so the tokenizers library classifies each new character.
        """
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[self._kinds[code_points] == UNSEEN]):
            probes = ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!"))
            self._kinds[code_point] = next(
                (
                    char_class
                    for char_class, probe in probes
                    if len(pre_tokenize(probe + chr(code_point))) == 1
                ),
                SPACE,
            )
        return self._kinds[code_points]


def _split_whitespace(
    data: np.ndarray,
    is_space: np.ndarray,
    is_hard_boundary: np.ndarray,
    is_boundary: np.ndarray,
) -> None:
    """Split the last whitespace character before a word from its run, updating ``is_boundary`` in place.

    If that character is a plain space, it becomes the word's prefix.
    """
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    is_prefix_space = is_last_space & (data[:-1] == ord(" "))
    is_boundary[:-2] |= is_prefix_space
    is_boundary[1:-1] &= ~is_prefix_space
    starts = np.flatnonzero(is_last_space & ~is_prefix_space)
    while (is_continuation_byte := data[starts] >> 6 == 0b10).any():
        starts -= is_continuation_byte
    is_boundary[starts] = True


def _split_contractions(
    data: np.ndarray, is_hard_boundary: np.ndarray, is_boundary: np.ndarray
) -> None:
    """Make each contraction whose apostrophe starts a pre-token its own pre-token, updating ``is_boundary`` in place."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for contraction in CONTRACTIONS:
        starts = apostrophes
        for shift in range(1, len(contraction)):
            starts = starts[~is_hard_boundary[starts + shift]]
            starts = starts[data[starts + shift] == contraction[shift]]
        is_boundary[starts + 1] = False
        is_boundary[starts + len(contraction)] = True
