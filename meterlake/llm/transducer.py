"""A minimal acyclic finite-state transducer from words to token ids, stored as a single memory-mappable array.

Token ids are emitted as soon as the input prefix determines them. The remaining output then depends only on the rest
of the word, so states are shared across common suffixes as well as common prefixes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np

from meterlake.llm import ragged

END_OF_WORD = 256
# Number of 32-bit masks in each state's bitmap of outgoing arc symbols.
MASKS_PER_STATE = 9

TokenIds = tuple[int, ...]


@dataclass(frozen=True)
class Transducer:
    """Bitmap-indexed transducer whose last state is the start state.

    An arc's index is the ``first_arcs`` entry for its mask plus the popcount of the mask's lower bits.
    """

    masks: np.ndarray
    first_arcs: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, TokenIds]) -> "Transducer":
        """Build the transducer bottom-up, deduplicating equivalent states."""
        states: dict[tuple, int] = {(): 0}

        def build_state(words: Sequence[bytes], depth: int) -> tuple[int, TokenIds]:
            """Return the state reached after the words' shared ``depth``-byte prefix, and the ids it determines."""
            arcs = []
            for next_byte, group in groupby(
                words, lambda word: word[depth : depth + 1]
            ):
                arcs.append(
                    (next_byte[0], *build_state([*group], depth + 1))
                    if next_byte
                    else (END_OF_WORD, 0, lexicon[words[0]])
                )
            output_prefix = (
                ()
                if depth == 0
                else (
                    arcs[0][2]
                    if len(arcs) == 1
                    else commonprefix([ids for *_, ids in arcs])
                )
            )
            state = tuple(
                (symbol, target, ids[len(output_prefix) :])
                for symbol, target, ids in sorted(arcs)
            )
            return states.setdefault(state, len(states)), output_prefix

        build_state(sorted(lexicon), 0)
        arcs = list(chain.from_iterable(states))
        symbols = np.array([symbol for symbol, _, _ in arcs], np.int64)
        mask_indices = np.repeat(
            np.arange(len(states)), [*map(len, states)]
        ) * MASKS_PER_STATE + (symbols >> 5)
        masks = np.zeros(len(states) * MASKS_PER_STATE, np.int64)
        np.bitwise_or.at(masks, mask_indices, 1 << (symbols & 31))
        arrays = (
            masks,
            ragged.lengths_to_offsets(np.bitwise_count(masks)),
            [target for _, target, _ in arcs],
            ragged.lengths_to_offsets(
                np.array([len(ids) for *_, ids in arcs], np.int64)
            ),
            [token for *_, ids in arcs for token in ids],
        )
        return cls(*[np.array(array, np.uint32) for array in arrays])

    @property
    def n_states(self) -> int:
        return len(self.masks) // MASKS_PER_STATE

    def to_bytes(self) -> bytes:
        """Serialize as little-endian uint32: a header with the five array lengths, followed by the arrays."""
        arrays = (
            self.masks,
            self.first_arcs,
            self.targets,
            self.output_offsets,
            self.outputs,
        )
        return np.concatenate([[*map(len, arrays)], *arrays]).astype("<u4").tobytes()

    @classmethod
    def map_file(cls, path: str) -> "Transducer":
        """Memory-map a serialized transducer so that all workers on a machine share one copy."""
        buffer = np.asarray(np.memmap(path, "<u4", "r"))
        return cls(*np.split(buffer[5:], np.cumsum(buffer[:4], dtype=np.int64)))

    def translate(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up all words in one vectorized traversal. Return a mask of known words and their ids and offsets."""
        lengths = np.diff(offsets)
        symbols = np.insert(data.astype(np.uint32), offsets[1:], END_OF_WORD)
        arc_path = np.zeros(len(symbols), np.uint32)
        is_matched = np.zeros(len(symbols), bool)
        positions = starts = offsets[:-1] + np.arange(len(lengths))
        states = np.full(len(positions), self.n_states - 1, np.uint32)
        while len(positions):
            symbol = symbols.take(positions)
            mask_indices = states * MASKS_PER_STATE + (symbol >> 5)
            bit = np.uint32(1) << (symbol & 31)
            masks = self.masks.take(mask_indices)
            arc_path[positions] = arcs = self.first_arcs.take(
                mask_indices
            ) + np.bitwise_count(masks & (bit - 1))
            is_matched[positions] = has_arc = masks & bit != 0
            active = np.flatnonzero(has_arc & (symbol != END_OF_WORD))
            positions = positions.take(active) + 1
            states = self.targets.take(arcs.take(active))
        is_known = is_matched[starts + lengths]
        ids, arc_offsets = ragged.take(
            self.outputs,
            self.output_offsets,
            arc_path[np.repeat(is_known, lengths + 1)],
        )
        return (
            is_known,
            ids,
            arc_offsets[ragged.lengths_to_offsets(lengths[is_known] + 1)],
        )
