"""Encoding, token files, the token store and packing against the plain tokenizer."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm.packing import pack, plan_packing
from farebox.llm.separators import boundaries, count_tokens, scan_token_files
from farebox.llm.tables import new_folder
from farebox.llm.token_store import _sampled_ids, read_document, shard_of, summarize_store, write_token_store
from farebox.llm.tokens import Encoder, vocabulary_path

ODD = [None, "", " ", "  two  spaces ", "a \n b", "\n\n x", "x" * 5000, "don't  stop , now", "<|endoftext|> a", "日本 語\u3000x \u00a0y", "e\u0301 ß\x1c z", "tab\t here"]
SCHEMA = "doc_id long, text string, n_tokens string"


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), most_words=50)


def test_words_encode_like_whole_texts(encoder, encode, odd_corpus):
    for text in [*ODD, *(row.text for row in odd_corpus.limit(60).collect())]:
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == encode(text)[:-1]


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=" \n\t\u00a0\u2003ab'sD1.,é×α中\u200b🙂", max_size=30))
def test_any_white_space_encodes_the_same(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = test_any_white_space_encodes_the_same.__dict__.setdefault("encoder", Encoder(path))
    assert encoder.encode(text) == encoder._encode(text)


def test_boundaries_do_not_depend_on_blocks():
    ids = np.array([5, 2, 2, 7, 8, 9, 2, 4], "<u2").tobytes()
    for block in (1, 2, 3, 100):
        count, ends = boundaries(ids, 2, block)
        assert (count, ends.tolist()) == (8, [2, 3, 7])


def test_documents_may_span_token_files(spark):
    folder = new_folder(spark, "flat")
    for name, ids in {"a": [5, 2, 7], "b": [8], "c": [2, 2, 9]}.items():
        # Spark's own writer, so that the files lie where its reader looks.
        raw = np.array(ids, "<u2").tobytes()
        spark.createDataFrame([(raw[:-2],)], "value binary").selectExpr("cast(value as string)").coalesce(1).write.option("lineSep", raw[-2:].decode("latin-1")).text(f"{folder}/{name}")
    rows = scan_token_files(spark, folder).orderBy("start", "n_tokens").collect()
    assert [(row.start, row.n_tokens) for row in rows] == [(0, 2), (2, 3), (5, 1)]


def test_token_counts(spark, odd_corpus, encode):
    documents = odd_corpus.select("doc_id", "text").limit(300).union(spark.createDataFrame([(k, text) for k, text in enumerate(ODD)], "doc_id long, text string"))
    rows = count_tokens(documents, new_folder(spark, "tokens")).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == Counter((row.doc_id, len(encode(row.text))) for row in documents.collect())
    placed = sorted((row.start, row.n_tokens) for row in rows)
    assert [start for start, _ in placed] == np.cumsum([0, *(n for _, n in placed[:-1])]).tolist()


def test_dictionary_samples_come_from_all_parts_of_long_texts(spark, encode):
    documents = spark.createDataFrame([(k, "early " * 2000 + "later " * 8000) for k in range(20)], "doc_id long, text string")
    samples = [np.frombuffer(ids, "<u2") for ids in _sampled_ids(documents, vocabulary_path(None), 20)]
    assert len(samples) == 20 and any(encode("x later")[-2] in ids for ids in samples)


def test_store_gives_back_every_document(spark, corpus, encode):
    documents = corpus.select("doc_id", "text").union(spark.createDataFrame([(1000 + k // 2, text) for k, text in enumerate(ODD)] + [(None, "no id")], "doc_id long, text string"))
    folder = new_folder(spark, "store")
    write_token_store(documents.withColumn("frame", documents["text"]), folder, bundle_bytes=20_000)
    rows = summarize_store(spark, folder).orderBy("start").collect()
    expected = Counter((row.doc_id, len(encode(row.text)), crc(encode(row.text))) for row in documents.collect())
    assert Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    order = [-1 if row.doc_id is None else row.doc_id for row in rows]
    assert order == sorted(order)
    assert [row.start for row in rows] == np.cumsum([0, *(row.n_tokens for row in rows[:-1])]).tolist()
    assert sorted(read_document(spark, folder, 1000)) == sorted([encode(ODD[0]), encode(ODD[1])])
    assert read_document(spark, folder, 987654) == []


def test_a_frequent_doc_id_is_dealt_over_its_shards():
    bounds = np.array([3, 7, 7, 7, 9], "f8")
    assert set(shard_of(np.full(100, 7), bounds, np.arange(100)).tolist()) == {1, 2, 3, 4}
    assert shard_of(np.array([1, 8, 20]), bounds, np.zeros(3, "i8")).tolist() == [0, 4, 5]


def check_plan(counts: dict[int, int], capacity: int) -> int:
    """Every piece has a place and no sequence overflows or has gaps; returns the sequences."""
    slots, filled = sorted(plan_packing(dict(counts), capacity)), defaultdict(list)
    for slot, following in zip(slots, [*slots[1:], None]):
        end = following.rank if following and following.length == slot.length else counts[slot.length]
        for k in range(end - slot.rank):
            filled[slot.sequence + k].append((slot.offset, slot.length))
    assert Counter(length for own in filled.values() for _, length in own) == Counter(counts)
    for own in filled.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(filled)


def test_plans_are_valid_and_tight():
    chance = random.Random(5)
    for capacity in (1, 2, 10, 64, 1024):
        for _ in range(25):
            counts = Counter(chance.choices(range(1, capacity + 1), k=chance.randrange(1, 400)))
            used = check_plan(counts, capacity)
            least = max(-(-sum(k * n for k, n in counts.items()) // capacity), sum(n for k, n in counts.items() if 2 * k > capacity))
            assert used <= 1.12 * least + 1


def test_packing_places_every_piece(spark, corpus, encode):
    documents = corpus.select("doc_id", "text").union(spark.createDataFrame([(1000 + k, text) for k, text in enumerate(ODD)], "doc_id long, text string"))
    texts = {row.doc_id: encode(row.text) for row in documents.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack(documents, 1024).collect():
        ids = texts[row.doc_id][row.start : row.start + row.length]
        assert crc(ids) == row.ids_crc32 and len(ids) == row.length
        pieces[row.doc_id].append((row.piece, row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, ids in texts.items():
        own = sorted(pieces[doc_id])
        assert [piece for piece, _, _ in own] == list(range(-(-len(ids) // 1024)))
        assert all(length == 1024 for _, _, length in own[1:]) and sum(length for *_, length in own) == len(ids)
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == np.cumsum([0, *(length for _, length in own[:-1])]).tolist()
        assert own[-1][0] + own[-1][1] <= 1024


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    folder = new_folder(spark, "store")
    write_token_store(nothing, folder)
    assert summarize_store(spark, folder).count() == 0
    assert count_tokens(nothing, new_folder(spark, "tokens")).count() == 0
    assert pack(nothing).count() == 0
