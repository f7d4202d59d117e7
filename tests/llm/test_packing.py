"""Tests that token pieces match the reference tokenizer's ids and are each packed exactly once."""

import random
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tillbook.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_documents,
    pack_pieces,
)
from tillbook.llm.tokens import Encoder, token_pieces, tokenizer_file

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "\x85",
    "a",
    "Zé",
    "'s",
    "'",
    "7",
    "!",
    "—",
]
TRICKY_TEXT = st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>", "日本"])).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(TRICKY_TEXT | st.text(), min_size=1, max_size=6))
    def assert_encodings_match(texts):
        encoded = encoder.encode(pa.array([text.encode() for text in texts]))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoded] == expected

    assert_encodings_match()


def test_best_two_fit_replaces_smallest_item_with_better_fitting_pair():
    lengths = [5, 4, 3, 3, 3, 2]
    bins = [[lengths[i] for i in indices] for indices in best_two_fit(lengths, 10)]
    assert bins == [[5, 3, 2], [4, 3, 3]]


def naive_best_two_fit(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        available = capacity - sum(current_bin[:-1])
        pairs = [
            (a + b, b, a) for i, a in enumerate(remaining) for b in remaining[i + 1 :]
        ]
        if candidates := [
            pair for pair in pairs if current_bin[-1] < pair[0] <= available
        ]:
            _, shorter, longer = max(candidates)
            remaining.remove(shorter)
            remaining.remove(longer)
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            current_bin += [longer, shorter]
        yield current_bin


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_best_two_fit_matches_naive_implementation(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(i for indices in bins for i in indices) == list(range(len(lengths)))
    assert [[lengths[i] for i in indices] for indices in bins] == list(
        naive_best_two_fit(lengths, 30)
    )


@pytest.mark.parametrize("length", [0, 11, None])
def test_best_two_fit_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="does not fit"):
        list(best_two_fit([length], 10))


def in_hashed_pools(docs, vocabulary):
    pieces = token_pieces(docs, vocabulary, end_id=2, piece_tokens=64)
    packed = pack_pieces(
        pieces.selectExpr("*", "7 AS pool", "'x' AS offset"), 64, pool_pieces=400
    )
    return packed.filter("pool = 7")


def in_one_pass(docs, vocabulary):
    return pack_documents(docs, vocabulary, end_id=2, capacity=64, pool_pieces=400)


@pytest.mark.parametrize("pack", [in_hashed_pools, in_one_pass])
def test_packing_round_trips_all_documents(spark, vocabulary, pack):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, prose(0, 20_000), " a" * 63, " a" * 64, " a" * 127]
    texts += [prose(seed, rng.randint(1, 40)) for seed in range(300)]
    rows = [*enumerate(texts), (11, texts[11]), (None, "no id")]
    packed = pack(documents(spark, rows), vocabulary)

    tokenizer = Tokenizer.from_file(str(vocabulary))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -64))):
            start = max(end - 64, 0)
            expected[doc_id, piece, start, tuple(ids[start:end])] += 1
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in packed.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        actual[row.doc_id, row.piece, row.start, tuple(ids)] += 1
    assert actual == expected
    assert max(sequence_lengths.values()) <= 64
    assert len(sequence_lengths) <= 1.02 * ceil(sum(sequence_lengths.values()) / 64)


@pytest.mark.parametrize("pack", [in_hashed_pools, in_one_pass])
def test_empty_input_returns_no_sequences(spark, vocabulary, pack):
    assert assemble_sequences(pack(documents(spark, []), vocabulary)).collect() == []


@pytest.mark.parametrize("pack", [in_hashed_pools, in_one_pass])
def test_duplicate_documents_are_packed_into_different_sequences(
    spark, vocabulary, pack
):
    rows = [(doc_id, " a" * 15) for doc_id in [*range(19), None]]
    packed = pack(documents(spark, rows * 2).coalesce(1), vocabulary).collect()
    assert len({row.sequence_id for row in packed}) == 10
    assert len({(row.sequence_id, row.doc_id) for row in packed}) == 40
