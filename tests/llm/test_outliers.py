"""Quality rules: text statistics, robust estimates and verdicts."""

from itertools import combinations

import numpy as np
import pytest

from farebox.llm import outliers, queries

SPACES = " \t\n\r\x0b\x0c"


def counted(text):
    """The statistics by the plainest way there is."""
    text, words = text or "", [""]
    for char in text:
        words = [*words, ""] if char in SPACES else [*words[:-1], words[-1] + char]
    words = [word for word in words if word]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines), repeated, len(covered)


def test_counts_equal_a_plain_model(corpus, odd_corpus):
    texts = [row.text for row in corpus.union(odd_corpus.select(corpus.columns)).select("text").collect()]
    texts = [text for text in texts if len(text or "") < 3000]
    texts += [None, "", " \n\t", "a b c d e a b c d e f", "a a a a a a", "é é   |", "x\n\nx\nx \n y", "a b c d e"]
    assert len(texts) > 500
    for text in texts:
        assert outliers.count_text(text) == counted(text)


def test_a_very_long_text():
    words = [str(i % 70_001) for i in range(200_000)]
    assert outliers.count_text(" ".join(words))[5] == 200_000
    assert outliers.count_text(" ".join(map(str, range(200_000))))[5] == 0


def test_closest_half_equals_trying_every_half():
    points = np.random.default_rng(5).normal(size=(12, 4)) * [0.3, 0.1, 0.4, 0.5]
    floor = np.diag(outliers.STEPS**2)
    best = min(np.linalg.det(np.cov(points[list(half)].T, bias=True) * outliers.HALF_FACTOR + floor) for half in combinations(range(12), 6))
    assert np.linalg.det(outliers.closest_half(points, np.ones(12))[1]) == pytest.approx(best)


def test_a_third_of_junk_does_not_shift_the_estimate():
    draw = np.random.default_rng(1)
    usual, junk = draw.normal([1.6, 0.1, 0.2, 0.3], 0.2, (4000, 4)), draw.normal([2.4, 2.0, 2.0, 2.0], 0.1, (2000, 4))
    centre, scatter = outliers.robust_scatter(np.concatenate([usual, junk]), np.ones(6000))
    assert np.allclose(centre, usual.mean(0), atol=0.02)
    assert np.allclose(scatter - np.diag(outliers.STEPS**2), np.cov(usual.T), atol=0.006)


def test_verdicts_agree_with_held_labels(spark, data_folder):
    """No label is used by the rules, so all of them measure it."""
    verdicts = queries.quality_verdicts(spark, data_folder("sf0.01"))
    labels = spark.read.parquet(f"{data_folder('sf0.01')}/labels.parquet")
    rows = verdicts.where("not base_failed").join(labels, "doc_id").select("quality", "kept").collect()
    good, bad = ([row.kept for row in rows if row.quality == quality] for quality in (1, 0))
    assert sum(good) / len(good) > 0.99 and sum(bad) / len(bad) < 0.3


def test_odd_rows(spark, odd_corpus):
    rows = outliers.judge_quality(odd_corpus.selectExpr("*", "1 as n_words", "2 as distance", "3 as of_lang"))
    assert rows.count() == odd_corpus.count()
    assert rows.where("kept is null or base_failed is null or (base_failed and kept)").isEmpty()
    assert outliers.judge_quality(odd_corpus.limit(0)).isEmpty()
    few = spark.createDataFrame([(1, "one two three four five six seven eight nine ###########", None, None)], "doc_id long, text string, lang string, source string")
    assert outliers.judge_quality(few).select("base_failed", "kept").collect() == [(False, True)]
