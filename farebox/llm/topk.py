"""Exact top-k inner-product search over sorted lists, without random access.

Every dimension of a block of vectors is a list sorted by value. The lists are
read in step, from the end that suits the sign of the query's component. What
was read so far bounds each candidate's score from below and above: unread
components lie between the last value read and the end of their list. Reading
stops for a query once no outsider's upper bound reaches the k-th best lower
bound; the scores of those left are then resolved exactly.

All bounds of one reading step are two matrix products over the block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts of the sorted lists that have been read when the bounds are taken.
DEPTHS = (0.5, 0.85)


def best_of_block(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers (query, vector) and scores of all that can be among the k best of a block.

    Whole-number components whose products stay below 2**53 in sum, so that
    floating-point sums are exact. Ties with the k-th best are all returned.
    """
    n = len(vectors)
    alive = np.ones((len(queries), n), bool)
    if n > k:
        lists = np.sort(vectors, axis=0)
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        for depth in DEPTHS:
            read = min(n - 1, int(depth * n))
            high, low = lists[n - 1 - read], lists[read]
            upper = up @ np.maximum(vectors, high).T + down @ np.minimum(vectors, low).T
            lower = up @ np.where(vectors >= high, vectors, lists[0]).T + down @ np.where(vectors <= low, vectors, lists[-1]).T
            kth = np.partition(lower, n - k, axis=1)[:, n - k]
            alive &= upper >= kth[:, None]
            if alive.sum() <= 4 * k * len(queries):
                break
    query, vector = np.nonzero(alive)
    scores = np.concatenate([np.einsum("ij,ij->i", queries[query[at : at + 65536]], vectors[vector[at : at + 65536]]) for at in range(0, len(query), 65536)] or [np.empty(0)])
    return query, vector, scores


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors of one length packed side by side: length, block, ids, values (64-bit integers)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def full(length: int) -> pa.RecordBatch:
            own = waiting.pop(length)
            ids, values = np.array([x for x, _ in own], "<i8"), np.concatenate([x for _, x in own])
            return pa.RecordBatch.from_pydict({"length": pa.array([length], pa.int32()), f"{name}_ids": [ids.tobytes()], name: [values.tobytes()]})

        for batch in batches:
            lists = batch.column(1)
            offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
            for vec_id, start, end in zip(batch.column(0).to_numpy(), offsets, offsets[1:]):
                waiting.setdefault(int(end - start), []).append((vec_id, flat[start:end]))
                if len(waiting[int(end - start)]) >= rows:
                    yield full(int(end - start))
        for length in list(waiting):
            yield full(length)

    return vectors.mapInArrow(pack, f"length int, {name}_ids binary, {name} binary")


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 5, query_rows: int = 1024, vector_rows: int = 4096) -> DataFrame:
    """The k best-scoring vectors of each query: query_id, rank (from 1), vec_id, score.

    Both tables hold ``vec_id`` (long, not null) and ``embedding`` (array of
    long without nulls). A vector is no candidate of a query with its own id;
    equal scores rank by vec_id; a repeated vec_id is a candidate once per row
    and a query once, with the smallest of its vectors. Only vectors of equal
    length are compared.

    The stated queries meet all vectors block by block: each task gets a block
    of each side and returns k rows per query, so its memory does not grow.
    """
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    left = _blocks(queries, query_rows, "queries")
    right = _blocks(vectors.select("vec_id", "embedding"), vector_rows, "vectors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, ids = (np.frombuffer(row[f"{side}_ids"], "<i8") for side in ("queries", "vectors"))
                q, v = (np.frombuffer(row[side], "<i8").reshape(-1, row["length"]) for side in ("queries", "vectors"))
                largest = float(np.abs(q).max(initial=1)) * float(np.abs(v).max(initial=1)) * max(1, row["length"])
                if largest < 2**53:
                    # Rows with a query's own id may take places beside the k.
                    more = int(np.unique(ids, return_counts=True)[1].max())
                    query, vector, score = best_of_block(q.astype("f8"), v.astype("f8"), k + more)
                else:  # too large for exact floating-point sums: resolve every score
                    query, vector = (x.ravel() for x in np.indices((len(q), len(v))))
                    score = (q @ v.T).ravel()
                found = pd.DataFrame({"query_id": own[query], "vec_id": ids[vector], "score": score.astype("i8")})
                found = found[found.query_id != found.vec_id].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                yield pa.RecordBatch.from_pandas(found.groupby("query_id").head(k), preserve_index=False)

    # A grid of cells: a block of queries goes to one row of cells, a block of
    # vectors to one column, so each pair of blocks meets in exactly one cell.
    side = math.isqrt(int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1) + 1
    every = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    left = left.withColumn("row", F.pmod(F.xxhash64("queries_ids"), F.lit(side)).cast("int")).withColumn("column", every)
    right = right.withColumn("column", F.pmod(F.xxhash64("vectors_ids"), F.lit(side)).cast("int")).withColumn("row", every)
    found = right.join(left, ["length", "row", "column"]).mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Vectors with each component x as floor(scale * x).

    Rows whose vec_id or vector is null, or whose vector holds a null, NaN or
    infinite component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("embedding"))
