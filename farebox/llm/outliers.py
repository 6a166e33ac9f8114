"""Documents whose statistics are unlike those of their language and source.

Plain limits find texts that are too short or repeat themselves. The rest is
judged against what is usual among its own kind: for every language and source,
the minimum covariance determinant gives the centre and scatter of the half of
the documents that lie closest together, so junk does not shift the measure it
is judged by. Documents far from that centre (Mahalanobis distance) are rejected.

The estimates see all documents, as counts on a grid of statistic vectors. The
grid has a fixed number of cells, so a group of any size is estimated in one
task with bounded memory, after a shuffle of counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import stored
from farebox.operators.marts import small_side

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
# The judged statistics: what is counted, among what, and the difference that begins to matter.
SHARES = {
    "word_length": ("word_chars", "n_words", 0.05),  # as a logarithm
    "symbols": ("n_symbols", "word_chars", 0.015),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1),
    "repeated_words": ("n_repeat_words", "n_words", 0.1),
}
STEPS = np.array([step for _, _, step in SHARES.values()])
# Words, characters or lines of the language's average text that each text is mixed with.
AVERAGE = {"n_words": 50, "word_chars": 250, "n_lines": 3}
# Logarithms of word lengths above this count as this.
LONGEST_WORD = 6.0
# Points of the chi-square distribution with four degrees of freedom, and what the
# covariance of the points inside them must be multiplied by to be that of all.
HALF, HALF_FACTOR = 3.357, 2.11
MOST, MOST_FACTOR = 11.143, 1.065
FAR = 18.467  # 99.9 %


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words that lie in a run of ``window`` words found twice or more."""
    if len(words) <= window:
        return 0
    known: dict[bytes, int] = {}
    codes = np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))
    runs = codes
    for width in range(1, window):
        # Numbers for runs one word longer, equal where the runs are.
        _, runs = np.unique(runs[:-1] * len(known) + codes[width:], return_inverse=True)
    again = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one text; null counts as empty."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(SPACE)]
    chars = len(text or "") - sum(data.count(space) for space in SPACE)
    symbols = sum(data.count(symbol) for symbol in SYMBOLS.encode())
    return len(words), chars, symbols, len(lines), len(lines) - len(set(lines)), repeated_words(words)


def count_texts(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the COUNTS of every document."""
    rows = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), F.col("text").cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([count_text(text.as_py()) for text in batch["text"]], np.int64).reshape(-1, len(COUNTS))
            columns = [batch["doc_id"], batch["lang"], batch["source"], *(pa.array(column) for column in counts.T)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "source", *COUNTS])

    return rows.mapInArrow(count, "doc_id long, lang string, source string, " + ", ".join(f"{name} long" for name in COUNTS))


def with_shares(counts: DataFrame) -> DataFrame:
    """Add the judged statistics, each text mixed with a little of its language's average.

    A mean over few words strays far by chance; the mixture keeps short texts
    from standing out for that.
    """
    totals = counts.groupBy(F.col("lang").alias("of_lang")).agg(*[F.sum(name).alias(f"all_{name}") for name in COUNTS])
    rows = counts.join(small_side(totals), F.col("lang").eqNullSafe(F.col("of_lang")), "left")

    def share(part: str, whole: str) -> Column:
        average = F.coalesce(F.try_divide(f"all_{part}", f"all_{whole}"), F.lit(0.0))
        return (F.col(part) + average * AVERAGE[whole]) / (F.col(whole) + AVERAGE[whole])

    shares = {name: share(part, whole) for name, (part, whole, _) in SHARES.items()}
    shares["word_length"] = F.least(F.log(F.greatest(shares["word_length"], F.lit(1.0))), F.lit(LONGEST_WORD))
    return rows.select(*counts.columns, *[value.alias(name) for name, value in shares.items()])


def _moments(points: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    centre = weights @ points / weights.sum()
    away = points - centre
    return centre, (away * weights[:, None]).T @ away / weights.sum()


def _distances(points: np.ndarray, centre: np.ndarray, scatter: np.ndarray) -> np.ndarray:
    away = points - centre
    return np.einsum("ij,jk,ik->i", away, np.linalg.inv(scatter), away)


def _nearest(distances: np.ndarray, weights: np.ndarray, wanted: float) -> np.ndarray:
    """Weights of the nearest points that sum to ``wanted``; the last point may count in part."""
    order = np.argsort(distances, kind="stable")
    before = np.cumsum(weights[order]) - weights[order]
    kept = np.zeros(len(weights))
    kept[order] = np.clip(wanted - before, 0, weights[order])
    return kept


def closest_half(points: np.ndarray, weights: np.ndarray, starts: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Centre and scatter of the half of the points whose covariance is smallest.

    ``weights`` says how often each point occurs. From many small random
    subsets, the half of the points nearest to the present centre is taken
    again and again; the best subsets go on until they stay the same. STEPS
    bounds the scatter from below, so equal points give a usable covariance.
    """
    floor, half, draw = np.diag(STEPS**2), weights.sum() / 2, np.random.default_rng(0)

    def concentrate(centre: np.ndarray, scatter: np.ndarray, rounds: int) -> tuple[float, np.ndarray, np.ndarray]:
        size = np.inf
        for _ in range(rounds):
            centre, spread = _moments(points, _nearest(_distances(points, centre, scatter), weights, half))
            scatter, before = spread * HALF_FACTOR + floor, size
            size = np.linalg.slogdet(scatter)[1]
            if size >= before - 1e-9:
                break
        return size, centre, scatter

    tries = []
    for _ in range(starts):
        some = draw.choice(len(points), len(STEPS) + 1, p=weights / weights.sum())
        centre, spread = _moments(points[some], np.ones(len(some)))
        tries.append(concentrate(centre, spread + floor, 2))
    tries.sort(key=lambda found: found[0])
    return min((concentrate(centre, scatter, 100) for _, centre, scatter in tries[:5]), key=lambda found: found[0])[1:]


def robust_scatter(points: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of all points that are no outliers to the closest half."""
    centre, spread = _moments(points, weights * (_distances(points, *closest_half(points, weights)) <= MOST))
    return centre, spread * MOST_FACTOR + np.diag(STEPS**2)


def estimate_groups(rows: DataFrame, fewest: int) -> DataFrame:
    """Centre and inverse covariance for every language and source among ``rows``.

    A source with fewer than ``fewest`` documents in a language takes the
    estimate of the whole language; a language with fewer has none (nulls).
    """
    places = [F.round(F.col(name) / step).cast("int").alias(name) for name, (_, _, step) in SHARES.items()]
    cells = stored(rows.groupBy("lang", "source", *places).count(), "statistic-cells")

    def estimate(cells: pd.DataFrame) -> pd.DataFrame:
        counts, known = cells["count"].to_numpy(float), []
        if counts.sum() >= fewest:
            centre, scatter = robust_scatter(cells[list(SHARES)].to_numpy(float) * STEPS, counts)
            known.append((cells["lang"].iloc[0], cells["source"].iloc[0], centre, np.linalg.inv(scatter).ravel()))
        return pd.DataFrame(known, columns=["of_lang", "of_source", "centre", "inverse"])

    result = "of_lang string, of_source string, centre array<double>, inverse array<double>"
    by_source = stored(cells.groupBy("lang", "source").applyInPandas(estimate, result), "source-estimates")
    languages = cells.groupBy("lang", *SHARES).agg(F.sum("count").alias("count")).withColumn("source", F.lit(None).cast("string"))
    by_language = stored(languages.groupBy("lang").applyInPandas(estimate, result), "language-estimates")
    same_lang = F.col("lang").eqNullSafe(F.col("of_lang"))
    found = cells.select("lang", "source").distinct()
    found = found.join(by_source, same_lang & F.col("source").eqNullSafe(F.col("of_source")), "left")
    found = found.select("lang", "source", F.struct("centre", "inverse").alias("own")).join(by_language, same_lang, "left")
    return found.select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        *[F.coalesce(f"own.{name}", name).alias(name) for name in ("centre", "inverse")],
    )


def squared_distance(centre: Column, inverse: Column) -> Column:
    """Mahalanobis distance of a row's statistics, squared; null without an estimate."""
    away = [F.col(name) - centre[i] for i, name in enumerate(SHARES)]
    return sum(inverse[len(away) * i + j] * a * b for i, a in enumerate(away) for j, b in enumerate(away))


def judge_quality(documents: DataFrame, fewest: int = 50) -> DataFrame:
    """Which documents to keep: doc_id, the COUNTS, base_failed, distance and kept.

    Words are separated by ASCII white space. A document fails outright
    (``base_failed``) with fewer than 10 words or more than a fifth of them in
    repeated runs of five; otherwise it is kept unless its squared distance
    exceeds FAR. Null texts count as empty, null languages and sources form
    groups of their own, and each row gives one row. Groups are estimated from
    documents that have not failed outright.
    """
    counts = count_texts(documents)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = stored(counts.withColumn("base_failed", failed), "text-statistics")
    shares = with_shares(rows)
    groups = small_side(estimate_groups(shares.where(~F.col("base_failed")), fewest))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    judged = shares.join(groups, same, "left").withColumn("distance", squared_distance(F.col("centre"), F.col("inverse")))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FAR)
    return judged.select("doc_id", *COUNTS, "base_failed", "distance", kept.alias("kept"))
