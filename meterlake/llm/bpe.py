"""Byte-level BPE encoding and decoding, with the corpus's frequent words compiled into a transducer.

Spark counts words across all texts. The most frequent are encoded once and compiled into a lexicon file, which each
executor fetches once and its workers memory-map. Other words are encoded on the fly, so the token ids match those of
the tokenizers library regardless of the lexicon's contents.
"""

import uuid
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc

from meterlake.llm import ragged
from meterlake.llm.batches import (
    Batches,
    Columns,
    map_batches,
    iter_chunk_slices,
    sanitize_text,
    with_computed_columns,
)
from meterlake.llm.merges import MAX_SHORT_WORD_BYTES, MergeRules
from meterlake.llm.pretokens import Pretokenizer
from meterlake.llm.transducer import Transducer
from meterlake.sources import folders
from meterlake.workspace import materialize, resolve_output_dir

LEXICON_WORDS = 100_000
# A task aggregates and flushes its partial word counts once it has buffered this many rows.
COUNTS_PER_FLUSH = 1_000_000


@dataclass(frozen=True)
class Encoder:
    """A BPE encoder, defined by its merge rules and the ``SparkFiles`` name of its lexicon."""

    rules: MergeRules
    lexicon_name: str

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts inside a task, returning the flattened token ids and each text's offset into them."""
        words = self._pretokenize(texts)
        data, offsets = ragged.from_strings(words.distinct)
        is_known, known_ids, known_offsets = self._lexicon.translate(data, offsets)
        new_ids, new_offsets = self.rules.merge(
            *ragged.take(data, offsets, np.flatnonzero(~is_known))
        )
        entry_index = (
            np.where(
                is_known, np.cumsum(is_known), is_known.sum() + np.cumsum(~is_known)
            )
            - 1
        )
        ids, word_offsets = ragged.take(
            np.concatenate([known_ids, new_ids]).astype("<i4"),
            np.concatenate([known_offsets[:-1], len(known_ids) + new_offsets]),
            entry_index.take(words.index),
        )
        return ids, word_offsets[words.offsets]

    @cached_property
    def _pretokenize(self) -> Pretokenizer:
        return Pretokenizer(self.rules.special)

    @cached_property
    def _lexicon(self) -> Transducer:
        return Transducer.map_file(SparkFiles.get(self.lexicon_name))


def compile_encoder(
    corpus: DataFrame,
    rules: MergeRules,
    text_col: str = "text",
    n_words: int = LEXICON_WORDS,
    out_dir: str | None = None,
) -> Encoder:
    """Compile the special tokens and up to ``n_words`` frequent short words into a lexicon in shared storage."""
    texts = corpus.select(sanitize_text(text_col).alias("text"))
    count_words = partial(_count_words, tuple(rules.special))
    counts = (
        map_batches(texts, count_words, "word binary, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    top_words = _most_frequent_words(materialize(counts.filter("n > 1")), n_words)
    ids, offsets = (
        array.tolist() for array in rules.merge(*ragged.from_strings(top_words))
    )
    lexicon = {
        word: tuple(ids[start:end])
        for word, start, end in zip(top_words.to_pylist(), offsets, offsets[1:])
    }
    lexicon |= {word: (token_id,) for word, token_id in rules.special.items()}
    spark = corpus.sparkSession
    file_name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = f"{resolve_output_dir(spark, out_dir)}/{file_name}"
    spark.sparkContext.addFile(
        folders.write_bytes(spark, path, Transducer.compile(lexicon).to_bytes())
    )
    return Encoder(rules, file_name)


def encode(
    df: DataFrame, encoder: Encoder, text_col: str = "text", and_decode: bool = False
) -> DataFrame:
    """Add each text's token ``ids`` without a shuffle. Null or empty texts get an empty list; duplicate rows are kept.

    Special tokens are not inserted, but any that appear literally in a text are mapped to their ids. ``and_decode``
    also adds the output of ``decode``, without starting a second Python worker per task.
    """

    def encode_chunk(texts: pa.Array) -> Columns:
        ids, offsets = encoder(texts)
        lists = pa.ListArray.from_arrays(offsets, ids)
        return {"ids": lists} | (_decode(encoder.rules, lists) if and_decode else {})

    schema = "ids array<int>, decoded string" if and_decode else "ids array<int>"
    return with_computed_columns(df, sanitize_text(text_col), encode_chunk, schema)


def decode(df: DataFrame, rules: MergeRules, ids_col: str = "ids") -> DataFrame:
    """Add the ``decoded`` text, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    lists = coalesce(col(ids_col).cast("array<int>"), F.array())
    return with_computed_columns(df, lists, partial(_decode, rules), "decoded string")


def _decode(rules: MergeRules, lists: pa.Array) -> Columns:
    empty_token_id = len(rules.token_offsets) - 1
    token_offsets = np.append(rules.token_offsets, rules.token_offsets[-1])
    ids = np.minimum(
        lists.flatten().fill_null(empty_token_id).to_numpy().view(np.uint32),
        empty_token_id,
    )
    data, offsets = ragged.take(rules.token_bytes, token_offsets, ids.astype(np.int64))
    texts = ragged.to_binary(
        data, offsets[ragged.lengths_to_offsets(pc.list_value_length(lists).to_numpy())]
    )
    return {
        "decoded": pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
    }


def _most_frequent_words(counts: DataFrame, n_words: int) -> pa.Array:
    """Return up to ``n_words`` of the most frequent words, excluding all words tied at the count that overflows it.

    The cutoff comes from a histogram, because a sort with a limit would send every partition's top rows to one task.
    """
    histogram = (
        counts.groupBy("n").count().orderBy(desc("n")).limit(n_words + 1).toArrow()
    )
    excluded_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > n_words
    ]
    return (
        counts.filter(col("n") > int(excluded_counts.max(initial=0)))
        .toArrow()["word"]
        .combine_chunks()
    )


def _count_words(special: tuple[bytes, ...], batches: Batches) -> Batches:
    pretokenize, buffer = Pretokenizer(special), []

    def flush() -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(buffer)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        buffer.clear()
        return totals.rename_columns(["word", "n"]).to_batches(2**16)

    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            words = pretokenize(batch["text"][chunk])
            counts = pa.table(
                {
                    "word": words.distinct.cast(pa.binary()),
                    "n": np.bincount(words.index),
                }
            )
            buffer.append(
                counts.filter(
                    pc.less_equal(
                        pc.binary_length(words.distinct), MAX_SHORT_WORD_BYTES
                    )
                )
            )
            if sum(map(len, buffer)) >= COUNTS_PER_FLUSH:
                yield from flush()
    if buffer:
        yield from flush()
