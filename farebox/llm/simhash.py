"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are joined with themselves as binary tries: two subtrees are
walked down together, the bits in which they differ are added up, and a pair of
subtrees is dropped as soon as the sum exceeds the allowed distance. The upper
levels of the trie are cells that Spark deals out, so each task walks one pair
of cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import connected_components, local_forest
from farebox.llm.tables import free_name, stored

SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text, as an unsigned 64-bit integer.

    ASCII letters are lower-cased and words end at ASCII white space. A bit is
    set if it is set in more than half of the shingles' hashes. A text with
    fewer words has one shingle; one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), "i8", len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends)], ">u8")
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[at : at + 4096].view("u1")).reshape(-1, 64).sum(0, dtype="i8")
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(documents: DataFrame, shingle: int, column: str) -> DataFrame:
    """The documents with their fingerprints (as signed 64-bit integers) in a new last column."""
    at = documents.columns.index("text")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text, shingle) for text in batch.column(at).to_pylist()], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*batch.schema.names, column])

    return documents.mapInArrow(add, documents.withColumn(column, F.lit(0).cast("long")).schema)


def trie_join(a: np.ndarray, b: np.ndarray, distance: int, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs into two sorted arrays of distinct fingerprints within ``distance`` bits.

    If both are the same array, each pair comes once and none with itself.
    """
    same = a is b
    waiting = [(63, np.array([[0, len(a), 0, len(b)]], "i8"))]
    while waiting:
        bit, nodes = waiting.pop()
        if len(nodes) > most:  # go on with one half, so that memory stays bounded
            waiting += [(bit, half) for half in np.array_split(nodes, 2)]
            continue
        n_a, n_b = nodes[:, 1] - nodes[:, 0], nodes[:, 3] - nodes[:, 2]
        small = (n_a * n_b <= 32) | (bit < 0)
        if small.any():
            leaf, width = nodes[small], n_b[small]
            sizes = n_a[small] * width
            node = np.repeat(np.arange(len(leaf)), sizes)
            place = np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            i, j = leaf[node, 0] + place // width[node], leaf[node, 2] + place % width[node]
            near = (np.bitwise_count(a[i] ^ b[j]) <= distance) & (not same or i < j)
            if near.any():
                yield i[near], j[near]
            nodes = nodes[~small]
        if not len(nodes):
            continue
        # Each node is a run of the sorted array; its right child starts where the bit is first set.
        middle = []
        for side, (lo, hi) in ((a, (0, 1)), (b, (2, 3))):
            prefix = side[nodes[:, lo]] >> np.uint64(bit) >> np.uint64(1) << np.uint64(1) | np.uint64(1)
            middle.append(np.clip(np.searchsorted(side, prefix << np.uint64(bit)), nodes[:, lo], nodes[:, hi]))
        (a_lo, a_hi, b_lo, b_hi), (a_mid, b_mid) = nodes.T, middle
        left, right = ((a_lo, a_mid), (a_mid, a_hi)), ((b_lo, b_mid), (b_mid, b_hi))
        children = np.concatenate([np.stack([*left[x], *right[y]], 1) for x in (0, 1) for y in (0, 1)])
        children = children[(children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3])]
        if same:
            children = children[children[:, 0] <= children[:, 2]]
        # Bits above the next level are common to a node: compare those of its first fingerprints.
        above = np.uint64(bit)
        differ = np.bitwise_count(a[children[:, 0]] >> above ^ b[children[:, 2]] >> above)
        waiting.append((bit - 1, children[differ <= distance]))


def near_links(fingerprints: DataFrame, distance: int, cell_rows: int = 20_000) -> DataFrame:
    """Links between distinct fingerprints within ``distance`` bits: node, root.

    ``fingerprints`` has one column of distinct 64-bit integers. Links that
    others of the same pair of cells imply are left out, none that connects.
    """
    (name,) = fingerprints.columns
    bits = max(2, (fingerprints.count() // cell_rows).bit_length())
    flips = [0, *(sum(1 << bit for bit in chosen) for n in range(1, min(distance, bits) + 1) for chosen in combinations(range(bits), n))]
    cell = F.shiftrightunsigned(name, 64 - bits)
    dealt = fingerprints.select(F.col(name).alias("node"), cell.alias("own"), F.explode(F.array(*map(F.lit, flips)).cast("array<long>")).alias("flip"))
    other = F.col("own").bitwiseXOR(F.col("flip"))
    dealt = dealt.select("node", "own", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"))

    def join(group: pa.Table) -> pa.Table:
        values = group.column("node").to_numpy().view("u8")
        low = group.column("own").to_numpy() == group.column("low").to_numpy()
        a = np.sort(values[low])
        b = a if low.all() and group.column("low")[0] == group.column("high")[0] else np.sort(values[~low])
        nodes, roots = np.empty(0, "u8"), np.empty(0, "u8")
        if len(a) and len(b):
            for i, j in trie_join(a, b, distance):
                nodes, roots = local_forest(np.concatenate([nodes, a[i]]), np.concatenate([roots, b[j]]))
        return pa.table({"node": nodes.view("i8"), "root": roots.view("i8")})

    return dealt.groupBy("low", "high").applyInArrow(join, "node long, root long")


def link_fingerprints(rows: DataFrame, fingerprint: str, doc_id: str, distance: int) -> DataFrame:
    """Group of each distinct fingerprint: the fingerprint column, component and component_id.

    component is the group's smallest fingerprint; component_id is the smallest doc_id whose fingerprint is reachable over
    steps of at most ``distance`` bits (null if all of them are null).
    """
    distinct = stored(rows.groupBy(fingerprint).agg(F.min(doc_id).alias("first")), "fingerprints")
    components = connected_components(near_links(distinct.select(fingerprint), distance))
    linked = distinct.join(components, distinct[fingerprint] == components["node"], "left")
    root = F.coalesce("component", fingerprint)
    firsts = linked.where("node IS NOT NULL").groupBy("component").agg(F.min("first").alias("smallest"))
    named = linked.select(fingerprint, "first", root.alias("component")).join(firsts, "component", "left")
    return named.select(fingerprint, "component", F.coalesce("smallest", "first").alias("component_id"))


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The group of near copies of each document: doc_id, fingerprint (16 hex digits), component_id.

    One row per input row. component_id is the smallest doc_id of the group, the
    document's own if it has no copies. Texts that are null or without words
    share the fingerprint zero and are linked like any other; repeated rows are
    copies of each other.
    """
    prints = with_fingerprints(documents.select(F.col("doc_id").cast("long"), "text"), shingle, "bits").select("doc_id", "bits")
    prints = stored(prints, "fingerprints")
    groups = stored(link_fingerprints(prints, "bits", "doc_id", distance), "groups")
    hexadecimal = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return prints.join(groups, "bits").select("doc_id", hexadecimal, "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id.

    All columns are kept. Among rows that share that doc_id and fingerprint any
    one stays; documents without doc_id stay only if their group has no other.
    """
    prints = with_fingerprints(documents.select("doc_id", "text"), shingle, "bits").select("doc_id", "bits")
    prints = stored(prints, "fingerprints")
    groups = stored(link_fingerprints(prints, "bits", "doc_id", distance), "groups")
    # A doc_id may stand for several texts of its group: one of them stays.
    first = prints.join(groups, "bits").where("doc_id <=> component_id")
    kept = first.groupBy("component").agg(F.min("bits").alias("kept_bits"), F.first("doc_id").alias("kept_id"))
    bits = free_name(documents, "bits")
    marked = with_fingerprints(documents, shingle, bits)
    own = marked["doc_id"].eqNullSafe(kept["kept_id"]) & (marked[bits] == kept["kept_bits"])
    return marked.join(kept, own, "left_semi").dropDuplicates(["doc_id", bits]).drop(bits)
