"""Vocabulary, merge rules and exact word merging for a byte-level BPE tokenizer."""

import heapq
import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np

from meterlake.llm import ragged
from meterlake.llm.words import GOLDEN

# Words up to this many bytes are merged in vectorized steps. That is quadratic in length, so longer words use a heap.
MAX_SHORT_WORD_BYTES = 64
SLOT_BITS = 20

# Bytes that map to their own code point in a vocabulary file. All other bytes map to code points from 256 upwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class MergeRules:
    """Rule ``i`` merges the token IDs packed in ``pairs[i]`` into ``joined[i]``. The last rule is a no-match sentinel."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    joined: np.ndarray
    special: dict[bytes, int]
    token_bytes: np.ndarray
    token_offsets: np.ndarray

    @classmethod
    def read(cls, path: str) -> "MergeRules":
        """Load a Hugging Face ``tokenizers`` JSON file, rejecting options that would change the token IDs."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_decoder = {byte: byte for byte in PRINTABLE_BYTES} | dict(
            enumerate(non_printable, 256)
        )
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        token_to_id = {
            token.translate(byte_decoder).encode("latin-1", "replace"): token_id
            for token, token_id in vocabulary.items()
        }
        id_to_token = {
            token_id: token
            for token, token_id in (token_to_id | special_tokens).items()
        }
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        rules = [
            (vocabulary[a] << 32 | vocabulary[b], rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(merges)
        ]
        return cls(
            np.array(
                [
                    vocabulary[chr(code_point)]
                    for code_point in sorted(byte_decoder, key=byte_decoder.get)
                ]
            ),
            *np.array([*sorted(rules), (2**63 - 1, len(rules), -1)]).T.copy(),
            special_tokens,
            np.frombuffer(b"".join(tokens), np.uint8),
            ragged.lengths_to_offsets(np.array([*map(len, tokens)])),
        )

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words as token IDs and offsets by repeatedly applying the lowest-rank rule, leftmost first."""
        symbols = self.byte_ids.take(data)
        lengths = np.diff(offsets)
        is_short = lengths <= MAX_SHORT_WORD_BYTES
        self._merge_in_step(
            symbols,
            ragged.expand_spans(offsets[:-1][is_short], lengths[is_short])[0],
            lengths[is_short],
        )
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            self._merge_by_heap(memoryview(symbols[start:end]))
        is_token = symbols >= 0
        return symbols[is_token], ragged.lengths_to_offsets(
            ragged.reduce(is_token, offsets)
        )

    def _rules_for(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        rule_indices = self._rules_by_slot.take(_hash_slots(pair_keys))
        collisions = np.flatnonzero(rule_indices < 0)
        rule_indices[collisions] = np.searchsorted(self.pairs, pair_keys[collisions])
        return np.where(
            self.pairs.take(rule_indices) == pair_keys,
            rule_indices,
            len(self.pairs) - 1,
        )

    @cached_property
    def _rules_by_slot(self) -> np.ndarray:
        """Hash table of rule indices. Slots with collisions hold -1, and their lookups fall back to binary search."""
        slots, rules, n_rules = np.unique(
            _hash_slots(self.pairs), return_index=True, return_counts=True
        )
        table = np.full(2**SLOT_BITS, len(self.pairs) - 1, np.int32)
        table[slots] = np.where(n_rules == 1, rules, -1)
        return table

    def _merge_in_step(
        self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge the words at ``positions`` in place, one merge per word per step. Consumed symbols are set to -1."""
        no_rule = len(self.pairs) - 1
        rules = self._rules_for(symbols[positions], symbols[np.roll(positions, -1)])
        rules[np.cumsum(lengths) - 1] = no_rule
        while len(positions):
            offsets = ragged.lengths_to_offsets(lengths)
            best_idx = (
                np.minimum.reduceat(
                    self.ranks.take(rules) << 32 | np.arange(len(rules)), offsets[:-1]
                )
                & 0xFFFFFFFF
            )
            can_merge = rules[best_idx] != no_rule
            merge_idx = best_idx[can_merge]
            symbols[positions[merge_idx]], symbols[positions[merge_idx + 1]] = (
                self.joined[rules[merge_idx]],
                -1,
            )
            with_prev = merge_idx[merge_idx > offsets[:-1][can_merge]]
            with_next = merge_idx[merge_idx + 2 < offsets[1:][can_merge]]
            rules[merge_idx] = no_rule
            rules[with_prev - 1] = self._rules_for(
                symbols[positions[with_prev - 1]], symbols[positions[with_prev]]
            )
            rules[with_next] = self._rules_for(
                symbols[positions[with_next]], symbols[positions[with_next + 2]]
            )
            is_active = np.repeat(can_merge, lengths)
            is_active[merge_idx + 1] = False
            positions = positions[is_active]
            rules = rules[is_active]
            lengths = lengths[can_merge] - 1

    @cached_property
    def _rule_table(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.joined.tolist()))
        )

    def _merge_by_heap(self, symbols: memoryview) -> None:
        """Merge one word in place. Each heap entry packs rank (high bits) and position into one int to save memory."""
        end, rules = len(symbols), self._rule_table
        prev_pos, next_pos = (
            memoryview(np.arange(start, end + 1, dtype=np.int32)) for start in (-1, 1)
        )

        def get_rule(pos: int) -> tuple[int, int] | None:
            return (
                rules.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if pos >= 0 and next_pos[pos] < end
                else None
            )

        heap = [rule[0] << 32 | pos for pos in range(end) if (rule := get_rule(pos))]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            if (rule := get_rule(pos)) and rule[0] == rank:
                symbols[pos], symbols[next_pos[pos]] = rule[1], -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if rule := get_rule(changed_pos):
                        heapq.heappush(heap, rule[0] << 32 | changed_pos)


def _hash_slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * GOLDEN >> (64 - SLOT_BITS)).view(np.int64)


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *[
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
