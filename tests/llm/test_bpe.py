"""Test byte-pair encoding against the tokenizers library and a naive reference implementation."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import jobs
from hazeline.llm.arrays import unpack
from hazeline.llm.bpe import Tokenizer
from hazeline.llm.merges import MergeTable
from hazeline.sources.small import create_local_df
from tests.helpers import executed_plan, load_table, sorted_tuples
from tests.llm.corpus import make_documents_df, with_conflicting_columns

FRAGMENTS = [
    *"'sStdm ea1½!\n\t\r\0\x1c\x85\xa0\u2003é\u0301語😀",
    *("re", "ve", "ll", " the", "ing", "  ", "<|endoftext|>", "<|endof", "text|>"),
]


@pytest.fixture(scope="module")
def ours(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return tokenizers.Tokenizer.from_file(str(tokenizer_file))


def split(values, offsets):
    return [part.tolist() for part in np.split(values, offsets[1:-1])]


def encode_with_library(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
        min_size=1,
        max_size=12,
    )
)
def test_encoding_matches_library_and_round_trips(ours, library, texts):
    ids, offsets = ours.encode_batch(pa.array(texts))
    assert split(ids, offsets) == encode_with_library(library, texts)
    assert ours.decode_batch(ids, offsets).to_pylist() == texts


def test_character_classes_match_library_across_unicode_planes(ours, library):
    code_points = [
        code_point
        for code_point in range(0, 0x32000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["".join(f"{chr(code_point)}'s " for code_point in code_points)]
    assert split(*ours.encode_batch(pa.array(texts))) == encode_with_library(
        library, texts
    )


@pytest.mark.parametrize("seed", range(12))
def test_encoding_matches_reference_for_random_vocabularies(seed):
    """Random merges produce many ties, as well as tokens whose bytes do not encode back to the same token."""
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices([*b"ab", *range(256, len(tokens))], k=2)
        if (merged_token := tokens[left] + tokens[right]) not in tokens and len(
            merged_token
        ) < 8:
            merges.append((left, right, len(tokens)))
            tokens.append(merged_token)

    def encode_naive(word):
        ids = list(word)
        ranks = {merge[:2]: rank for rank, merge in enumerate(merges)}
        while candidates := [
            (ranks[pair], pos)
            for pos, pair in enumerate(itertools.pairwise(ids))
            if pair in ranks
        ]:
            rank, pos = min(candidates)
            ids[pos : pos + 2] = [merges[rank][2]]
        return ids

    merge_table = MergeTable(tokens, merges)
    words = [
        bytes(rng.choices(b"ab", k=length)) for length in [*range(1, 13)] * 12 + [140]
    ]
    assert split(*merge_table.encode(*unpack(pa.array(words), np.uint8))) == [
        encode_naive(word) for word in words
    ]

    reachable_tokens = [
        token
        for token in [*b"ab", *range(256, len(tokens))]
        if encode_naive(tokens[token]) == [token]
    ]
    pairs = list(itertools.product(reachable_tokens, repeat=2))
    expected = [
        encode_naive(tokens[left] + tokens[right]) == [left, right]
        for left, right in pairs
    ]
    assert merge_table.compatible(*np.array(pairs).T).tolist() == expected


def test_falls_back_to_merging_only_when_candidate_encoding_fails(ours, monkeypatch):
    merged_words = []
    original_merge = ours.merges.merge

    def merge_spy(data, starts, lengths):
        merged_words.extend(
            data[start : start + length].tobytes()
            for start, length in zip(starts, lengths)
        )
        return original_merge(data, starts, lengths)

    monkeypatch.setattr(ours.merges, "merge", merge_spy)
    ours.encode_batch(pa.array(["The plain words pass but not untokenizable"]))
    assert merged_words == [b" untokenizable"]


def test_digests_match_library_for_edge_case_and_sample_documents(
    spark, library, small_tables
):
    long_word = "".join(random.Random(1).choices("abcdefgh", k=30_000))
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "a" * 100_001,
        long_word,
        "many words " * 250_000,
    ]
    texts += load_table(small_tables, "documents")["text"].to_pylist()
    tokenized_df = jobs.tokenize_documents(
        with_conflicting_columns(make_documents_df(spark, texts))
    )

    expected = []
    for doc_id, (text, ids) in enumerate(
        zip(texts, encode_with_library(library, texts))
    ):
        packed_ids = np.array(ids, "<u4").tobytes()
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed_ids, (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests, packed_ids))
    assert sorted_tuples(tokenized_df) == expected
    plan = executed_plan(tokenized_df)
    assert "Exchange" not in plan and plan.count("apply(") == 1


def test_column_functions_encode_text_and_decode_arbitrary_ids(spark, ours, library):
    texts = ["It's <|endoftext|>", None]
    encoded_df = make_documents_df(spark, texts).select("doc_id", ours.encode("text"))
    assert [ids for _, ids in sorted_tuples(encoded_df)] == encode_with_library(
        library, texts
    )

    rng = random.Random(2)
    id_lists = [
        [],
        [50256, 99_999],
        *(rng.choices(range(300), k=30) for _ in range(40)),
    ]
    ids_df = create_local_df(
        spark, enumerate([*id_lists, None, [None, -5]]), "number int, ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [
        text for _, text in sorted_tuples(ids_df.select("number", ours.decode("ids")))
    ] == [*expected, "", ""]


def test_rejects_unsupported_vocabulary_type(tokenizer_file):
    with pytest.raises(ValueError, match="only plain byte-level"):
        Tokenizer.from_file(tokenizer_file.with_name("word_bpe_49k.json"))
