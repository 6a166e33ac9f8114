"""Token ids in compressed bundles that give access to single documents.

Documents are short, and short inputs compress badly alone. All of them
therefore share one zstandard dictionary, trained on the id arrays of a bounded
sample, and each document is its own frame. A bundle holds the frames of
neighbouring doc_ids one after another with the offset of each, so one document
is read by slicing its frame out and decompressing only that.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tokens import END_ID, as_uint32, shared_encoder, vocabulary_path

BUNDLE = (
    "shard int, number int, dictionary string, n_before long, n_ids long, "
    "doc_ids array<long>, offsets array<long>, frames binary"
)
_END = np.array([END_ID], "<u2").tobytes()


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A zstandard dictionary for serialized id arrays; empty if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if samples else b""
    except zstandard.ZstdError:
        return b""


def dictionary_hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def _sampled_ids(documents: DataFrame, path: str, most: int) -> list[bytes]:
    """Ids of at most ``most`` documents spread over the table, at most 4 KB of each, from any part of the text."""
    every = max(1, documents.count() // most)
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.lit(1), F.length("text") - 8191)).cast("int") + 1
    picked = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select(F.substring("text", start, F.lit(8192)).alias("text")).limit(most)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(path)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"ids": pa.array([encoder.encode(text)[:4096] for text in batch.column(0).to_pylist()], pa.binary())})

    return [bytes(row.ids) for row in picked.mapInArrow(encode, "ids binary").collect() if row.ids]


def _shard_bounds(documents: DataFrame, shards: int) -> np.ndarray:
    """Doc_ids that cut the table into shards of about as many rows."""
    steps = [k / shards for k in range(1, shards)]
    return np.array(documents.approxQuantile("doc_id", steps, 0.1 / shards) if steps else [], "f8")


def shard_of(doc_ids: np.ndarray, bounds: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Shard of each doc_id; one that fills several shards is dealt over them by ``spread``."""
    first, last = np.searchsorted(bounds, doc_ids, "left"), np.searchsorted(bounds, doc_ids, "right")
    return (first + spread % (last - first + 1)).astype("i4")


def write_token_store(
    documents: DataFrame, folder: str, vocabulary: str | None = None, sample: int = 2000, bundle_bytes: int = 4 << 20
) -> None:
    """Encode every whole text and write bundles in ascending doc_id order.

    ``folder/dictionary`` holds the shared dictionary with its SHA-256 hash,
    ``folder/bundles`` the documents; each bundle names the hash of the
    dictionary it needs. Every document ends with the end id; null texts count
    as empty, null doc_ids come first, rows with the same doc_id stand side by
    side in any order. The dictionary is fitted on at most ``sample`` documents.
    """
    spark, path = documents.sparkSession, vocabulary_path(vocabulary)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _shard_bounds(documents, shards)
    raw = train_dictionary(_sampled_ids(documents, path, sample))
    key = dictionary_hash(raw)
    spark.createDataFrame([(key, raw)], "hash string, dictionary binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shared = shared_encoder(path), _dictionary(raw)
        packer = zstandard.ZstdCompressor(level=3, dict_data=shared, write_dict_id=False)
        for batch in batches:
            ids = [encoder.encode(text) + _END for text in batch.column(1).to_pylist()]
            frames = [packer.compress(part) for part in ids]
            order = batch.column(0).fill_null(np.iinfo("i8").min).to_numpy()
            spread = np.fromiter(map(zlib.crc32, frames), "i8", len(frames))
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(shard_of(order, bounds, spread)), "doc_id": batch.column(0),
                "n_ids": pa.array([len(part) // 2 for part in ids], pa.int64()), "frame": pa.array(frames, pa.binary()),
            })

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, before, names, frames, counts = None, 0, 0, [], [], []

        def full() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])
            row = (shard, number, key, before, sum(counts), names, offsets.tolist(), b"".join(frames))
            return pa.RecordBatch.from_pylist([dict(zip(_FIELDS.names, row))], _FIELDS)

        size = 0
        for batch in batches:
            for at, name, count, frame in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if frames and (at != shard or size >= bundle_bytes):
                    yield full()
                    number, before = (number + 1, before + sum(counts)) if at == shard else (0, 0)
                    names, frames, counts, size = [], [], [], 0
                shard = at
                names.append(name)
                frames.append(frame)
                counts.append(count)
                size += len(frame)
        if frames:
            yield full()

    rows = documents.mapInArrow(compress, "shard int, doc_id long, n_ids long, frame binary")
    rows = rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "doc_id")
    rows.mapInArrow(bundle, BUNDLE).write.option("compression", "none").parquet(f"{folder}/bundles")


_FIELDS = pa.schema([
    ("shard", pa.int32()), ("number", pa.int32()), ("dictionary", pa.string()), ("n_before", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("frames", pa.binary()),
])


def _open(spark: SparkSession, folder: str) -> tuple[DataFrame, str, bytes]:
    key, raw = spark.read.parquet(f"{folder}/dictionary").first()
    if dictionary_hash(bytes(raw)) != key:
        raise ValueError(f"{folder}: the dictionary does not match its hash")
    return spark.read.schema(BUNDLE).parquet(f"{folder}/bundles"), key, bytes(raw)


def _check(needed: str, key: str) -> None:
    if needed != key:
        raise ValueError(f"a bundle needs dictionary {needed}, the store has {key}")


def summarize_store(spark: SparkSession, folder: str) -> DataFrame:
    """Decompress every document: doc_id, start (ids before it), n_tokens, ids_crc32, n_bytes (its frame).

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    bundles, key, raw = _open(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(raw))
        for batch in batches:
            for row in batch.to_pylist():
                _check(row["dictionary"], key)
                frames, offsets = memoryview(row["frames"]), row["offsets"]
                ids = [unpacker.decompress(frames[a:b]) for a, b in zip(offsets, offsets[1:])]
                counts = np.array([len(part) // 2 for part in ids], "i8")
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([row["shard"]] * len(ids), pa.int32()), "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "place": row["n_before"] + np.cumsum(counts) - counts, "n_tokens": counts,
                    "ids_crc32": pa.array([zlib.crc32(as_uint32(part)) for part in ids], pa.int64()), "n_bytes": np.diff(offsets),
                })

    rows = bundles.mapInArrow(read, "shard int, doc_id long, place long, n_tokens long, ids_crc32 long, n_bytes long")
    # One row per shard, and the number of shards is a setting: safe to broadcast.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = bundles.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shards = shards.select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    joined = rows.join(F.broadcast(shards), "shard")
    return joined.select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", "n_bytes")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[list[int]]:
    """Ids of the documents with this doc_id, found by the offset index; no other is decompressed."""
    bundles, key, raw = _open(spark, folder)
    place = F.explode(F.filter(F.sequence(F.lit(1), F.size("doc_ids")), lambda k: F.element_at("doc_ids", k) == doc_id)).alias("k")
    found = bundles.where(F.array_contains("doc_ids", F.lit(doc_id).cast("long"))).select("dictionary", "offsets", "frames", place)
    start, end = F.element_at("offsets", F.col("k")), F.element_at("offsets", F.col("k") + 1)
    unpacker, texts = zstandard.ZstdDecompressor(dict_data=_dictionary(raw)), []
    for needed, frame in found.select("dictionary", F.substring("frames", start.cast("int") + 1, (end - start).cast("int"))).collect():
        _check(needed, key)
        texts.append(np.frombuffer(unpacker.decompress(bytes(frame)), "<u2").tolist())
    return texts
