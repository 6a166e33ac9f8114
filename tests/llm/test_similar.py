"""Near copies, components, vector search and toxicity against brute force and held-out labels."""

import os
import random
from collections import Counter

import numpy as np
import xxhash

from farebox.llm import toxicity
from farebox.llm.components import connected_components, local_forest
from farebox.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups, trie_join
from farebox.llm.topk import best_of_block, top_inner_products, whole_numbers


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ")
    words = [word for line in words.split("\n") for word in line.split(" ") if word]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_brute_force(values):
    """Smallest key linked to each key over steps of at most 2 bits."""
    root = {key: key for key, _ in values}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for k, (a, x) in enumerate(values):
        for b, y in values[:k]:
            if (x ^ y).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: find(key) for key in root}


def test_fingerprints(corpus):
    for text in [None, "", " \t\n", "one", "Two words", "ÄB c\u00a0d e f", *(row.text for row in corpus.limit(40).collect())]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_trie_join_finds_all_close_pairs():
    chance = random.Random(3)
    centers = [chance.getrandbits(64) for _ in range(60)]
    values = {c ^ sum(1 << b for b in chance.sample(range(64), chance.randrange(5))) for c in centers for _ in range(12)}
    a = np.array(sorted(values), "u8")
    for most in (1 << 20, 7):
        got = [pair for i, j in trie_join(a, a, 2, most) for pair in zip(i.tolist(), j.tolist())]
        assert len(got) == len(set(got))
        assert set(got) == {(i, j) for j in range(len(a)) for i in range(j) if (int(a[i]) ^ int(a[j])).bit_count() <= 2}
    b = np.array(sorted({int(x) ^ 1 << 5 for x in a[::3]}), "u8")
    got = {pair for i, j in trie_join(a, b, 2) for pair in zip(i.tolist(), j.tolist())}
    assert got == {(i, j) for i in range(len(a)) for j in range(len(b)) if (int(a[i]) ^ int(b[j])).bit_count() <= 2}


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(500, 560)] + [(3, 3), (9, 8), (8, 9)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {k: 100 for k in range(100, 141)} | {k: 7 for k in [7, *range(500, 560)]} | {8: 8, 9: 8}
    assert len(rows) == len(expected) and {row.node: row.component for row in rows} == expected
    nodes, roots = local_forest(*np.array(edges, "i8").T)
    assert dict(zip(nodes.tolist(), roots.tolist())) == {k: v for k, v in expected.items() if k != v}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies(spark, corpus):
    texts = [(row.doc_id, row.text) for row in corpus.collect()]
    long_text = max(texts, key=lambda row: len(row[1] or ""))[1]
    texts += [(1000 + k, long_text + f" ending{k}") for k in range(12)] + [(1020, None), (1021, ""), (1022, " ")]
    documents = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "text AS bits", "doc_id AS component")
    rows = near_duplicate_groups(documents).collect()
    prints = [(doc_id, plain_fingerprint(text)) for doc_id, text in texts]
    assert {row.doc_id: row.fingerprint for row in rows} == {doc_id: f"{value:016x}" for doc_id, value in prints}
    expected = groups_by_brute_force(prints)
    assert {row.doc_id: row.component_id for row in rows} == expected and len(rows) == len(texts)
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(expected.values()))
    assert near_duplicate_groups(documents.limit(0)).count() == 0 and drop_near_duplicates(documents.limit(0)).count() == 0


def test_one_row_stays_of_repeated_ones(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "other text altogether"), (None, "a b c d"), (None, "without id"), (None, "without id")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, drop_near_duplicates(documents).collect())) == Counter([rows[0], rows[2], rows[4]])


def test_best_inner_products(spark):
    chance = np.random.default_rng(1)
    vectors = chance.integers(-90, 90, (700, 16)) / 256
    vectors[5] = vectors[6]
    rows = [(k, vector.tolist(), 0) for k, vector in enumerate(vectors)]
    rows += [(900, None, 0), (None, [1.0] * 16, 0), (901, [float("nan")] * 16, 0), (902, [None] * 16, 0), (903, [float("inf")] * 16, 0), (950, [1.0, 2.0], 0)]
    table = whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").drop("x"))
    assert table.count() == 701
    found = top_inner_products(table.where("vec_id % 50 = 0"), table, 5, query_rows=4, vector_rows=100).collect()
    whole = np.floor(vectors.astype("f4").astype("f8") * 256).astype("i8")
    expected = []
    for query in range(0, 700, 50):
        order = sorted((-int(whole[query] @ whole[k]), k) for k in range(700) if k != query)[:5]
        expected += [(query, rank, k, -score) for rank, (score, k) in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == expected
    assert top_inner_products(table.limit(0), table).count() == 0


def test_bounds_prune_but_keep_the_best():
    chance = np.random.default_rng(2)
    vectors = np.floor(chance.standard_normal((2000, 8)) ** 3 * 50)
    queries = vectors[:20]
    query, vector, score = best_of_block(queries, vectors, 6)
    assert len(query) < 20 * 2000 / 4
    for k in range(20):
        own = np.sort(score[query == k])[::-1][:6]
        assert (own == np.sort(vectors @ queries[k])[::-1][:6]).all()


def test_toxicity_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.train(documents, labels.where("doc_id % 3 <> 1"))
    assert 0 < len(model.index) < 2000
    scored = toxicity.score_documents(documents, model).join(labels.where("doc_id % 3 = 1"), "doc_id").collect()
    hits = Counter((row.toxic, row.score >= 0.7) for row in scored)
    assert hits[1, True] / (hits[1, True] + hits[1, False]) > 0.8
    assert hits[0, True] / (hits[0, True] + hits[0, False]) < 0.01


def test_toxicity_of_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "x", 5), (2, "word " * 50_000, 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    assert [row.score for row in toxicity.score_documents(documents, model).collect()] == [0.5] * 4
    assert toxicity.drop_toxic(documents, model).columns == documents.columns
    assert toxicity.drop_toxic(documents, model).count() == 4
