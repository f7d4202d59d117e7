"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import count_rows
from tillbook.llm import substrings
from tillbook.llm.extension import WindowRuns, WordSequence, expand_runs
from tillbook.llm.packets import PacketRouter
from tillbook.llm.substrings import _collapse_duplicates, remove_repeats, shard_size


def brute_force_substring_dedup(rows, width):
    seen, results = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), deduped_text.decode()] += 1
    return results


def found(spark, rows, width, shard_bytes=8 << 20):
    deduped_df = remove_repeats(documents(spark, rows), width, shard_bytes)
    return count_rows(deduped_df, "doc_id", "n_words", "n_removed", "text")


@pytest.mark.parametrize("width", [1, 2, 7, 12])
def test_matches_brute_force_on_two_word_vocabulary(spark, width):
    rng = random.Random(width)
    texts = (" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(80))
    rows = list(zip(rng.sample(range(-500, 500), 80), texts))
    assert found(spark, rows, width) == brute_force_substring_dedup(rows, width)


def test_matches_brute_force_at_every_alignment_with_edge_case_rows(spark):
    source_words = prose(0, 30_000).split()
    excerpts = [
        " ".join(
            [
                prose(start, start % 11),
                *source_words[start : start + size],
                prose(-start, 3),
            ]
        )
        for size in (19, 20, 21, 55)
        for start in range(size * 300, size * 300 + 60 * 21, 61)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *excerpts[::2],
        "\n".join(source_words),
        *excerpts[1::2],
        "again " * 500,
    ]
    rows = [
        *enumerate(texts + [prose(1, 45)] * 60),
        (7, texts[7]),
        (None, prose(1, 30)),
    ]
    assert found(spark, rows, 20, shard_bytes=20_000) == brute_force_substring_dedup(
        rows, 20
    )


def test_matches_brute_force_when_relaying_between_many_small_shards(spark):
    rows = [
        (n, f"{prose(n, 20)} {prose(n % 7, 25)} {prose(n // 2, 12)}") for n in range(90)
    ]
    assert found(spark, rows, 10, shard_bytes=600) == brute_force_substring_dedup(
        rows, 10
    )


def test_relay_bounds_packet_count_and_preserves_senders():
    router = PacketRouter(stations=95, side=10)
    payload_schema = {"note": np.int64}
    shard_ids = np.arange(95)

    def group_by_receiver(tables):
        packets = pa.concat_tables(tables)
        assert len(packets) <= 10 * 100
        receivers = sorted(set(packets["receiver"].to_pylist()))
        return [
            packets.filter(pc.field("receiver") == receiver) for receiver in receivers
        ]

    sent = group_by_receiver(
        router.pack(sender, shard_ids, note=100 * sender + shard_ids)
        for sender in range(95)
    )
    delivered = group_by_receiver(
        router._relay(packets, [payload_schema]) for packets in sent
    )
    assert [
        sorted(zip(*router.unpack(packets, payload_schema))) for packets in delivered
    ] == [
        [(sender, 100 * sender + receiver) for sender in shard_ids]
        for receiver in shard_ids
    ]


def test_merges_adjacent_repeats_and_matches_against_original_text(spark):
    rows = [(1, "a b c x d e f"), (2, "y a b c d e f z"), (3, "q b c d q a b")]
    deduped_rows = (
        remove_repeats(documents(spark, rows), window_words=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.text, [tuple(span) for span in row.spans]) for row in deduped_rows
    ] == [
        ("a b c x d e f", []),
        ("y z", [(1, 7)]),
        ("q q a b", [(1, 4)]),
    ]


def test_doc_id_tie_break_is_independent_of_shard_count(spark):
    rows = [(1, f"own{n} shared by all") for n in range(30)]
    few_shards_result = found(spark, rows, 3)
    many_shards_result = found(spark, rows, 3, shard_bytes=60)
    assert few_shards_result == many_shards_result
    assert (
        sorted(n_removed for _, _, n_removed, _ in few_shards_result.elements())
        == [0] + [3] * 29
    )


def test_identical_rows_collapse_to_two_for_search_and_are_restored_in_output(spark):
    duplicate_text = prose(1, 8)
    rows = [(5, duplicate_text)] * 70_000 + [(None, "too short")] * 3 + [(6, None)] * 2
    rows += [(1, " ".join(duplicate_text.split()[:4])), (9, f"new {duplicate_text}")]
    assert found(spark, rows, 4, shard_bytes=20_000) == brute_force_substring_dedup(
        rows, 4
    )
    collapsed_df, _ = _collapse_duplicates(
        documents(spark, rows).select("doc_id", "text"), shard_bytes=20_000
    )
    assert count_rows(collapsed_df.filter("doc_id = 5"), "copies") == Counter(
        [(1,), (69_999,)]
    )


def test_texts_are_shuffled_once(spark, test_data):
    deduped_df = remove_repeats(
        spark.read.parquet(str(test_data / "sf0.001/documents.parquet"))
    )
    deduped_df.collect()
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert found(spark, [], 20) == Counter()


def run_passes_locally(texts, width, stations):
    """Run the job's passes in one process and return the results and the window run count per bucket."""
    router = PacketRouter(stations)
    block_words = (width + 1) // 2
    ids = np.arange(len(texts))
    encoded = pa.array([text.encode() for text in texts])
    docs = pa.table(
        [ids, ids, ids % stations, encoded], ["doc_id", "draw", "shard", "text"]
    )
    docs = docs.append_column("copies", pa.array(np.ones_like(ids)))
    shard_tables = [
        docs.filter(pc.field("shard") == shard_id) for shard_id in range(stations)
    ]
    shards = [substrings._Shard(table, block_words, router) for table in shard_tables]

    def group_by_receiver(tables):
        packets = pa.concat_tables(tables, promote_options="default")
        return [
            packets.filter(pc.field("receiver") == receiver)
            for receiver in range(stations)
        ]

    probes = group_by_receiver(shard.probes() for shard in shards)
    hits = group_by_receiver(
        substrings._find_hits(batch, router) for batch in probes if batch
    )
    runs = group_by_receiver(
        shard.extend(batch, width) for shard, batch in zip(shards, hits)
    )
    repeats = group_by_receiver(
        substrings._find_repeats(batch, router, block_words, width)
        for batch in runs
        if batch
    )
    positions = (
        expand_runs(*router.unpack(batch, substrings._REPEATS)[1:]) for batch in repeats
    )
    deduped_tables = [
        substrings._without_repeats(*shard, width)
        for shard in zip(shard_tables, positions)
    ]
    bucket_sizes = [
        len(router.unpack(batch, substrings._STRETCHES)[0]) for batch in runs
    ]
    results = count_rows(
        pa.concat_tables(deduped_tables), "doc_id", "n_words", "n_removed", "text"
    ).elements()
    return Counter((*fields, text.decode()) for *fields, text in results), bucket_sizes


@pytest.mark.parametrize("seed", range(40))
def test_matches_brute_force_for_random_width_vocabulary_and_skew_thresholds(
    monkeypatch, seed
):
    rng = random.Random(seed)
    monkeypatch.setattr(substrings, "_CROWD_IN_SHARD", rng.choice([1, 3, 64]))
    monkeypatch.setattr(substrings, "_CROWD_OF_SHARDS", rng.choice([1, 2, 1_024]))
    width = rng.randint(1, 14)
    vocabulary = "abcde"[: rng.randint(1, 5)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(60)]
    texts += [f"{rng.choice(texts)[8:]} {rng.choice(texts)}" for _ in range(30)]
    actual, _ = run_passes_locally(texts, width, stations=rng.randint(1, 7))
    assert actual == brute_force_substring_dedup(list(enumerate(texts)), width)


def test_matches_brute_force_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        WordSequence, "hashes", lambda words: np.ones(len(words.numbers), np.uint64)
    )
    texts = [f"{prose(n, 30)} {prose(100 + n % 4, 19 + n % 3)}" for n in range(40)]
    assert run_passes_locally(texts, 20, stations=5)[0] == brute_force_substring_dedup(
        list(enumerate(texts)), 20
    )


def test_shared_boilerplate_does_not_skew_buckets():
    texts = [
        f"{prose(n, 10 + n % 10)} {prose(0, 10)} {prose(9_000 + n, 12)}"
        for n in range(4_000)
    ]
    actual, bucket_sizes = run_passes_locally(texts, 20, stations=16)
    assert actual == brute_force_substring_dedup(list(enumerate(texts)), 20)
    assert max(bucket_sizes) < 2 * np.mean(bucket_sizes)


def test_duplicate_texts_shuffle_at_most_one_run_per_block_per_shard():
    _, bucket_sizes = run_passes_locally([prose(1, 1_000)] * 20, 20, stations=2)
    assert sum(bucket_sizes) <= 2 * 100


def test_hit_can_match_different_texts_on_left_and_right():
    words = WordSequence(
        pa.array([b"a b X Y p q", b" r\ts X Y \xff d\n", b"a b X Y \xff d"])
    )
    runs = WindowRuns(np.array([0, 6, 12]), np.array([3, 3, 3]), np.array([2, 8, 14]))
    assert runs.repeats(words, block_words=2, window_words=4).tolist() == [12, 14]


@pytest.mark.parametrize("corpus_bytes", [10**9, 10**11, 10**12, 10**13, 10**14])
def test_shard_size_is_bounded_and_avoids_small_packets(corpus_bytes):
    shard_bytes = shard_size(corpus_bytes)
    assert shard_bytes <= 128 << 20
    assert shard_bytes / (corpus_bytes / shard_bytes) > 128
