"""A Merkle manifest of a corpus: one digest that proves every document.

Each document is a leaf. Runs of 8 consecutive leaves of a language, ordered by
doc_id, are hashed into one node, runs of those nodes likewise, until one is
left; the languages' last nodes are joined in the same way into the root. With
the siblings on its way up, a document can be checked against the root alone.

Leaves are never sorted to find their places. Every language keeps a bitmap of
its doc_ids, in words of 64 bits of which only used ones are stored, and a
directory of the number of documents before each word. The place of a leaf is
that number plus the bits below its own. Its run is the place divided by 8.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tables import stored
from farebox.operators.marts import small_side

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
# Nodes of a run, as a power of 2, and the hexadecimal digits of a digest.
RUN_BITS, DIGITS = 3, 64
# Neighbouring words (or groups of them) whose counts are summed up in one task, as a power of 2.
GROUP_BITS = 12
PATH = "array<struct<left:string,right:string>>"


# ---------------------------------------------------------------- digests


def document_digest(**changed: Column) -> Column:
    """The leaf of a row of FIELDS, with the named fields replaced by other values.

    The SHA-256 of all fields, each written as its length in bytes, a colon and
    its value, or as a dash if null.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of a proof."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


# ---------------------------------------------------------------- places


def _from_bit(bits: int) -> Column:
    """``bits``, moved up to the bit of the id in its 64-bit word."""
    return F.call_function("shiftleft", F.lit(bits).cast("long"), F.col("id").bitwiseAND(F.lit(63)).cast("int"))


def _directory(words: DataFrame, span: int) -> DataFrame:
    """tree, word and ``before``: the rows in smaller words of the tree.

    ``span`` is the greatest distance of two words. Counts are summed up within
    groups of neighbouring words, and the groups' totals in the same way, so a
    task never needs more than 2 ** GROUP_BITS words in a row.
    """
    words = words.select("tree", "word", "rows", F.shiftright("word", GROUP_BITS).alias("group"))
    earlier = Window.partitionBy("tree", "group").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    within = words.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    groups = words.groupBy("tree", F.col("group").alias("word")).agg(F.sum("rows").alias("rows"))
    if span >> GROUP_BITS:
        groups = _directory(groups, (span >> GROUP_BITS) + 1)
    else:  # Two groups at most.
        earlier = Window.partitionBy("tree").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
        groups = groups.select("tree", "word", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    groups = groups.select("tree", F.col("word").alias("group"), F.col("before").alias("outside"))
    return within.join(groups, ["tree", "group"]).select("tree", "word", (F.col("before") + F.col("outside")).alias("before"))


def with_places(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its tree, from 0, and the tree's ``last`` place.

    ``leaves`` has tree, id and digest. Null ids come first; leaves with the same
    id follow each other in the order of their digests.
    """
    leaves = leaves.withColumn("word", F.shiftright("id", 6))
    words = stored(leaves.groupBy("tree", "word").agg(F.bit_or(_from_bit(1)).alias("bits"), F.count("*").alias("rows")), "id-bitmaps")
    low, high = words.agg(F.coalesce(F.min("word"), F.lit(0)), F.coalesce(F.max("word"), F.lit(0))).first()
    # Null ids share a word below all others.
    word = F.coalesce("word", F.lit(low - 1))
    words, leaves = words.withColumn("word", word), leaves.withColumn("word", word)
    totals = words.groupBy("tree").agg((F.sum("rows") - 1).alias("last"))
    words = words.join(_directory(words, high - low + 1), ["tree", "word"]).join(totals, "tree")
    full = F.coalesce(F.bit_count("bits"), F.lit(0)) == F.col("rows")
    below = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(_from_bit(-1))))
    single = leaves.join(words.where(full), ["tree", "word"]).withColumn("place", F.col("before") + below)
    # A bit cannot count an id that occurs again: leaves of such words are numbered.
    number = F.row_number().over(Window.partitionBy("tree", "word").orderBy("id", "digest")) - 1
    repeated = leaves.join(words.where(~full), ["tree", "word"]).withColumn("place", F.col("before") + number)
    return single.unionByName(repeated).drop("word", "bits", "rows", "before")


# ---------------------------------------------------------------- levels


def _runs(nodes: DataFrame) -> DataFrame:
    """The nodes in runs, each with its parent's place and digest."""
    slots = F.array_sort(F.collect_list(F.struct("place", "digest", *[name for name in nodes.columns if name not in ("tree", "place", "digest", "last")])))
    runs = nodes.groupBy("tree", "last", F.shiftright("place", RUN_BITS).alias("parent")).agg(slots.alias("slots"))
    return runs.withColumn("digest", F.sha2(F.array_join("slots.digest", ""), 256))


def build_levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of runs above the nodes, and each tree's single last node (tree, top).

    A level has an eighth of the nodes of the one below; each is written before
    the next is built from it.
    """
    levels = []
    while True:
        runs = stored(_runs(nodes), "manifest-level")
        levels.append(runs)
        higher = runs.where("last > 0")
        if higher.isEmpty():
            break
        nodes = higher.select("tree", F.col("parent").alias("place"), "digest", F.shiftright("last", RUN_BITS).alias("last"))
    tops = [runs.where("last = 0").select("tree", F.col("slots")[0]["digest"].alias("top")) for runs in levels]
    for other in tops[1:]:
        tops[0] = tops[0].union(other)
    return levels, tops[0]


def _with_siblings(runs: DataFrame) -> DataFrame:
    """One row per node again, with the digests beside it put before its ``path``."""
    others, at = F.array_join("slots.digest", ""), F.col("at")
    left, right = F.substring(others, F.lit(1), at * DIGITS), F.substring(others, (at + 1) * DIGITS + 1, F.length(others))
    rows = runs.select("*", F.posexplode("slots").alias("at", "slot"))
    step = F.array(F.struct(left.alias("left"), right.alias("right")))
    path = F.when(F.col("last") > 0, F.concat(step, "path")).otherwise(F.col("path"))
    return rows.select("tree", "slot.*", path.alias("path"))


def find_paths(levels: list[DataFrame]) -> DataFrame:
    """The nodes of the lowest level with their siblings up to the top of their tree (``path``)."""
    nodes = None
    for runs in reversed(levels):
        if nodes is not None:
            above = nodes.select("tree", F.col("place").alias("parent"), F.col("path").alias("above"))
            runs = runs.join(above, ["tree", "parent"], "left")
        path = F.coalesce("above", F.array().cast(PATH)) if nodes is not None else F.array().cast(PATH)
        nodes = _with_siblings(runs.withColumn("path", path))
    return nodes


def prove_documents(leaves: DataFrame) -> DataFrame:
    """Each leaf with ``subroot`` (of its language), ``root`` and ``path``, its proof.

    ``leaves`` has doc_id (a whole number), lang and leaf, and any other columns,
    which are returned too. Every row is a leaf, repeated ones and ones without
    doc_id included; a null language is a language of its own. Without leaves
    there are no rows.
    """
    # A name for every language that is never null and sorts like the language, null first.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("id"), F.col("leaf").alias("digest"), F.struct(*leaves.columns).alias("row"))
    levels, subroots = build_levels(with_places(stored(rows, "leaves")))
    # One row per language.
    place = F.row_number().over(Window.orderBy("tree")).cast("long") - 1
    last = F.count("*").over(Window.partitionBy()) - 1
    languages = subroots.select(F.lit("").alias("tree"), place.alias("place"), last.alias("last"), F.col("top").alias("digest"), F.col("tree").alias("of"))
    upper, top = build_levels(languages)
    root = top.first()
    above = find_paths(upper).select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("above"))
    proven = find_paths(levels).join(small_side(above), "tree")
    return proven.select("row.*", "subroot", F.lit(root and root["top"]).cast("string").alias("root"), F.concat("path", "above").alias("path"))
