"""Count tokens under a unigram tokenizer by running the Viterbi algorithm over a trie of pre-tokens.

A prefix's forward score (the score of its best segmentation) doesn't depend on what follows, so it can be shared. Each
task inserts the distinct pre-tokens of a chunk of texts into a trie, one level at a time, and scores each node once on
creation. A pre-token's count is read from its terminal node, and a text's count is the sum over its pre-tokens. Tokens
are never materialized, and no shuffle is needed.
"""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from meterlake.llm import ragged
from meterlake.llm.batches import Columns, sanitize_text, with_computed_columns
from meterlake.llm.words import Words

SPACE_MARK = "▁"
# An unknown character scores this much below the lowest-scoring piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
# Past this depth, once few pre-tokens remain, they rarely share prefixes and are processed individually.
SHARED_DEPTH = 64
FEW_PRETOKENS = 64

# An edge key packs the parent id into the high bits and a code point into the low bits.
CODE_POINT_BITS = 21
# The smallest code points that take one, two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = (0, 0x80, 0x800, 0x10000)


@dataclass(frozen=True)
class UnigramModel:
    """Maps each piece to its log-probability. Pieces use plain spaces, which may only appear at the start."""

    scores: Mapping[str, float]

    def __post_init__(self):
        if not self.scores or any(re.search("[^ ] ", piece) for piece in self.scores):
            raise ValueError("a model needs pieces, none of which spans two words")

    @classmethod
    def read(cls, path: str) -> "UnigramModel":
        """Load a SentencePiece model file. BPE models store ranks, which are converted to scores using Zipf's law."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        reserved_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        ]
        scores = np.array([processor.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        return cls(
            dict(
                zip(
                    [
                        processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
                        for piece_id in ids
                    ],
                    scores.tolist(),
                )
            )
        )

    @cached_property
    def pieces(self) -> "_Pieces":
        return _Pieces(self.scores)


class _Pieces:
    """Vocabulary trie with one state per piece prefix. State 0 is the empty prefix; only complete pieces have scores."""

    def __init__(self, scores: Mapping[str, float]):
        self.edges: dict[int, int] = {}
        self.scores: dict[int, float] = {}
        for piece in filter(None, scores):
            state = 0
            for character in piece:
                state = self.edges.setdefault(
                    state << CODE_POINT_BITS | ord(character), len(self.edges) + 1
                )
            self.scores[state] = scores[piece]
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._edge_index = pd.Index(list(self.edges), dtype="int64")
        self._score_table = np.array(
            [self.scores.get(state, -math.inf) for state in range(len(self.edges) + 1)]
        )

    def follow(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one code point, and return the next states and their scores.

        The next state is 0 if there is no transition. The score is ``-inf`` unless the state completes a piece.
        """
        next_states = (
            self._edge_index.get_indexer(states << CODE_POINT_BITS | code_points) + 1
        )
        return next_states, self._score_table.take(next_states)


@dataclass(frozen=True)
class _Level:
    """The trie nodes at one depth. Each node lists the partial piece matches active at its prefix, longest first.

    An entry holds the match's state, plus the forward score and token count of the text before the match. A node's last
    entry is the empty match, so it holds the node's own score and count. Children need no other state from ancestors.
    """

    states: np.ndarray
    scores: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def counts_of(self, nodes: np.ndarray) -> np.ndarray:
        return self.counts[self.offsets[nodes + 1] - 1]

    def children(
        self, vocab_trie: _Pieces, parents: np.ndarray, code_points: np.ndarray
    ) -> "_Level":
        """Build the next level, scoring each child by the best piece ending at its character. Ties go to the longest."""
        entries, offsets = ragged.expand_spans(
            self.offsets[parents], np.diff(self.offsets)[parents]
        )
        child_idx = ragged.parent_indices(offsets)
        starts = offsets[:-1]
        last_idx = offsets[1:] - 1
        scores = self.scores.take(entries)
        counts = self.counts.take(entries)
        states, piece_scores = vocab_trie.follow(
            self.states.take(entries), code_points.take(child_idx)
        )
        is_unknown = np.isneginf(piece_scores[last_idx])
        n_tokens = np.ones_like(counts)
        piece_scores[last_idx[is_unknown]] = vocab_trie.unknown_score
        n_tokens[last_idx[is_unknown]] = np.searchsorted(
            UTF8_LENGTH_BOUNDARIES, code_points[is_unknown], "right"
        )
        path_scores = scores + piece_scores
        is_best = path_scores == np.maximum.reduceat(path_scores, starts).take(
            child_idx
        )
        best_idx = np.minimum.reduceat(
            np.where(is_best, np.arange(len(path_scores)), len(path_scores)), starts
        )
        active_idx = np.flatnonzero(states)
        ends = np.cumsum(states > 0)[last_idx]
        return _Level(
            np.insert(states[active_idx], ends, 0),
            np.insert(scores[active_idx], ends, path_scores[best_idx]),
            np.insert(counts[active_idx], ends, counts[best_idx] + n_tokens[best_idx]),
            np.append(0, ends) + np.arange(len(offsets)),
        )

    def count_after(self, vocab_trie: _Pieces, node: int, suffix: str) -> int:
        """Count the tokens in a node's prefix plus ``suffix``, using the same recurrence without storing trie nodes."""
        node_slice = slice(*self.offsets[node : node + 2])
        entries = list(
            zip(
                self.states[node_slice].tolist(),
                self.scores[node_slice].tolist(),
                self.counts[node_slice].tolist(),
            )
        )
        for character in suffix:
            code_point = ord(character)
            active_entries = []
            best = (0, -math.inf, 0)
            for state, score, count in entries:
                if next_state := vocab_trie.edges.get(
                    state << CODE_POINT_BITS | code_point
                ):
                    active_entries.append((next_state, score, count))
                piece_score = vocab_trie.scores.get(next_state)
                n_tokens = 1
                if piece_score is None and not state:
                    piece_score = vocab_trie.unknown_score
                    n_tokens = len(character.encode())
                if piece_score is not None and score + piece_score > best[1]:
                    best = (0, score + piece_score, count + n_tokens)
            entries = [*active_entries, best]
        return entries[-1][2]


class ScoredTrie:
    """Inserts and scores pre-tokens, storing their token counts in ``terminal_counts``. Holds one level at a time."""

    def __init__(
        self, model: UnigramModel, pretokens: pa.Array, shared_depth: int = SHARED_DEPTH
    ):
        text = ragged.from_strings(pretokens)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        lengths = pc.utf8_length(pretokens).to_numpy()
        starts = ragged.lengths_to_offsets(lengths)
        self.terminal_counts = np.zeros(len(pretokens), np.int64)
        self.n_nodes = 1

        level = _Level(np.array([0]), np.array([0.0]), np.array([0]), np.array([0, 1]))
        pending, depth = np.flatnonzero(lengths), 0
        nodes = np.zeros_like(pending)
        while len(pending) > (0 if depth < shared_depth else FEW_PRETOKENS):
            nodes, edges = pd.factorize(
                nodes << CODE_POINT_BITS | code_points[starts[pending] + depth]
            )
            level = level.children(model.pieces, *np.divmod(edges, 2**CODE_POINT_BITS))
            depth = depth + 1
            self.n_nodes += len(edges)
            is_terminal = lengths[pending] == depth
            self.terminal_counts[pending[is_terminal]] = level.counts_of(
                nodes[is_terminal]
            )
            pending = pending[~is_terminal]
            nodes = nodes[~is_terminal]
        for pretoken_idx, node in zip(pending, nodes):
            suffix = text[starts[pretoken_idx] + depth : starts[pretoken_idx + 1]]
            self.terminal_counts[pretoken_idx] = level.count_after(
                model.pieces, node, suffix
            )


def count_tokens(
    df: DataFrame,
    model: UnigramModel,
    text_col: str = "text",
    shared_depth: int = SHARED_DEPTH,
) -> DataFrame:
    """Add ``n_pretokens`` and ``n_tokens`` for each text.

    Each text is prefixed with a space and split before every run of spaces. Out-of-vocabulary characters fall back to
    one token per UTF-8 byte. Ties between segmentations go to the one with the longest last piece. A null or empty text
    gets 0 for both counts, and duplicate rows are preserved. Pre-tokens are never truncated, whatever ``shared_depth`` is.
    """
    count_fn = partial(_count_batch_tokens, model, shared_depth)
    return with_computed_columns(
        df, sanitize_text(text_col), count_fn, "n_pretokens bigint, n_tokens bigint"
    )


def aggregate_token_counts(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the document count, token count and fertility (tokens per pre-token) per group, including null keys."""
    return counts_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        try_divide(F.sum("n_tokens"), F.sum("n_pretokens")).alias("fertility"),
    )


def _count_batch_tokens(
    model: UnigramModel, shared_depth: int, texts: pa.Array
) -> Columns:
    pretokens = _pretokenize(texts)
    trie = ScoredTrie(model, pretokens.distinct, shared_depth)
    return {
        "n_pretokens": np.diff(pretokens.offsets),
        "n_tokens": pretokens.total(trie.terminal_counts),
    }


def _pretokenize(texts: pa.Array) -> Words:
    data, offsets = ragged.from_strings(pc.replace_substring(texts, SPACE_MARK, " "))
    lengths = np.diff(offsets)
    data = np.insert(data, offsets[:-1][lengths > 0], ord(" "))
    offsets = ragged.lengths_to_offsets(lengths + (lengths > 0))
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.encode(
        ragged.to_binary(data, boundaries).view(pa.large_string()),
        np.searchsorted(boundaries, offsets),
    )
