"""Tests for byte-level BPE, using the ``tokenizers`` library as the reference."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from meterlake.llm import ragged
from meterlake.llm.bpe import compile_encoder, decode, encode
from meterlake.llm.merges import MergeRules
from meterlake.llm.pretokens import Pretokenizer
from meterlake.llm.queries import bpe_round_trip
from meterlake.llm.tables import resolve_tokenizer_path
from meterlake.llm.transducer import Transducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered,
    get_executed_plan,
    run_corpus_sql,
    make_texts_df,
    with_conflicting_columns,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    "  '''stdmrevlS1!\n\t\x1c\x85\u00a0\u3000é²漢\U0001f600", max_size=20
)


def split(values: np.ndarray, offsets: np.ndarray) -> list[list]:
    return [part.tolist() for part in np.split(values, offsets[1:])[:-1]]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@examples(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(max_size=9), min_size=1, max_size=6
    )
)
def test_pretokenization_matches_reference(tokenizer, texts):
    words = Pretokenizer(())(pa.array(texts))
    expected = [
        [
            text[start:end].encode()
            for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]
        for text in texts
    ]
    assert (
        split(words.distinct.to_numpy(zero_copy_only=False)[words.index], words.offsets)
        == expected
    )


@examples(deadline=None)
@given(
    words=st.lists(
        st.text("aatheé", min_size=1, max_size=9)
        | st.text("aatheé", min_size=60, max_size=200)
    )
)
def test_merges_match_reference_for_short_and_long_words(rules, ids_of, words):
    assert split(
        *rules.merge(*ragged.from_strings(pa.array(words, pa.string())))
    ) == list(map(ids_of, words))


@examples(deadline=None)
@given(
    st.dictionaries(
        st.text("ab\x00ÿ", max_size=4),
        st.lists(st.integers(0, 2), max_size=3) | st.none(),
    )
)
def test_transducer_accepts_exactly_the_lexicon_words(entries):
    lexicon = {
        word.encode(): tuple(ids) for word, ids in entries.items() if ids is not None
    }
    in_lexicon, *outputs = Transducer.compile(lexicon).translate(
        *ragged.from_strings(pa.array(list(entries), pa.string()))
    )
    assert in_lexicon.tolist() == [ids is not None for ids in entries.values()]
    assert split(*outputs) == list(map(list, lexicon.values()))


def test_common_suffixes_share_states_in_memory_mapped_transducer(tmp_path):
    stems = {b"walk": 1, b"talk": 2, b"jump": 3}
    suffixes = {b"ed": 4, b"ing": 5}
    lexicon = {
        stem + suffix: (stems[stem], suffixes[suffix])
        for stem in stems
        for suffix in suffixes
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(lexicon).to_bytes())
    transducer = Transducer.map_file(str(tmp_path / "lexicon"))
    # One start state, three each for "alk" and "ump", one after the stems, two in "ing", one in "ed", two at the end.
    assert transducer.n_states == 13
    assert not transducer.outputs.flags.writeable
    assert split(
        *transducer.translate(*ragged.from_strings(pa.array(["talking", "jumped"])))[1:]
    ) == [[2, 5], [3, 4]]


@pytest.mark.parametrize("n_words", [0, 50, 100_000])
def test_token_ids_do_not_depend_on_lexicon_size(spark, rules, ids_of, n_words):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endof",
        "text|>'s",
        "  <|endoftext|>'s  <|endoftext|>",
    ]
    df = with_conflicting_columns(
        make_texts_df(spark, texts).coalesce(1), "ids", "decoded"
    )
    round_trip_df = decode(
        encode(df, compile_encoder(df, rules, n_words=n_words)), rules
    )
    assert collect_ordered(round_trip_df, "ids", "decoded") == [
        (ids_of(text), text or "") for text in texts
    ]
    assert "Exchange" not in get_executed_plan(round_trip_df)


def test_decoding_arbitrary_ids_matches_reference(spark, rules, tokenizer):
    rng = np.random.default_rng(0)
    id_lists = [*rng.integers(90, 260, (200, 6)).tolist(), [], [50256, 60_000, 64]]
    df = spark.createDataFrame(
        [*enumerate([*id_lists, None, [None, -1, 64]])], "doc_id bigint, ids array<int>"
    )
    expected = tokenizer.decode_batch(id_lists, skip_special_tokens=False)
    assert collect_ordered(decode(df, rules), "decoded") == [*expected, "", "a"]


def test_round_trip_job_hashes_match_reference(spark, sample_dir, ids_of):
    texts = run_corpus_sql(sample_dir, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    assert collect_ordered(
        bpe_round_trip(spark, sample_dir), "n_tokens", "ids_sha256", "decoded_sha256"
    ) == [
        (len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for text, ids in zip(texts, map(ids_of, texts))
    ]


def test_encode_handles_empty_table_and_null_text(spark, rules):
    encoder = compile_encoder(make_texts_df(spark, []), rules)
    assert encode(make_texts_df(spark, []), encoder).isEmpty()
    null_text_df = make_texts_df(spark, [None])
    assert encode(
        null_text_df, compile_encoder(null_text_df, rules), and_decode=True
    ).select("ids", "decoded").first() == ([], "")


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeRules.read(resolve_tokenizer_path("word_bpe_49k.json"))
