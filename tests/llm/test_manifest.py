"""The corpus manifest against a plain model of the same tree."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farebox.llm import manifest

LEAVES = "doc_id long, lang string, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The last node above the nodes, and each node's siblings on the way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 8 * 8
            paths[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 8])))
            at[i] = place // 8
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def model(rows):
    languages = defaultdict(list)
    for doc_id, lang, leaf in rows:
        languages[lang].append((doc_id is not None, doc_id or 0, leaf, doc_id))
    order = sorted(languages, key=lambda lang: (lang is not None, (lang or "").encode()))
    subtrees = [tree([row[2] for row in sorted(languages[lang], key=lambda row: row[:3])]) for lang in order]
    root, above = tree([subroot for subroot, _ in subtrees])
    return [
        (row[3], lang, row[2], subroot, root, path + top)
        for lang, (subroot, paths), top in zip(order, subtrees, above)
        for row, path in zip(sorted(languages[lang], key=lambda row: row[:3]), paths)
    ]


def proven(spark, rows):
    found = manifest.prove_documents(spark.createDataFrame(rows, LEAVES))
    return [(*row[:5], [tuple(step) for step in row.path]) for row in found.collect()]


@pytest.mark.parametrize("group_bits", [2, 12])
def test_trees_equal_a_plain_model(spark, monkeypatch, group_bits):
    """Dense and far-apart ids, repeated ones, rows alike, and languages of one leaf."""
    monkeypatch.setattr(manifest, "GROUP_BITS", group_bits)
    draw = random.Random(3)
    ids = [*range(-70, 500), *draw.sample(range(-(2**40), 2**40), 60), None, None, 5, 5, 5, 63, 64, -1]
    rows = [(doc_id, draw.choice(["en", "en", "de", "", None]), digest(str(i))) for i, doc_id in enumerate(ids)]
    rows += [rows[3], rows[3], (7, "ä", digest("a")), (7, "z", digest("b"))]
    assert sorted(proven(spark, rows), key=repr) == sorted(model(rows), key=repr)


def test_one_document_is_its_own_root(spark):
    assert proven(spark, [(1, None, "aa")]) == [(1, None, "aa", "aa", "aa", [])]
    assert proven(spark, []) == []


def test_only_the_same_document_leads_to_the_root(spark, odd_corpus):
    leaves = odd_corpus.select("doc_id", "lang", manifest.document_digest().alias("leaf"), "source", F.lit(1).alias("slots"))
    found = manifest.prove_documents(leaves)
    own, other = (manifest.fold(leaf, F.col("path")) == F.col("root") for leaf in (F.col("leaf"), F.lit("0")))
    checks = found.select(own.alias("own"), other.alias("other"))
    assert checks.groupBy("own", "other").count().collect() == [(True, False, odd_corpus.count())]


def test_leaf_tells_nulls_from_texts(spark):
    rows = spark.createDataFrame([(1, None, "en", 2, "né"), (1, "-", "en", 2, "né"), (None, None, None, None, None)], "doc_id long, source string, lang string, n_chars long, text string")
    leaves = [row[0] for row in rows.select(manifest.document_digest()).collect()]
    assert leaves == [digest("1:1", "-", "2:en", "1:2", "3:né"), digest("1:1", "1:-", "2:en", "1:2", "3:né"), digest("-----")]
