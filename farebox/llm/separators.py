"""Token counts per document from flat token files that have no index.

A token file is a plain sequence of 16-bit ids in which an end id closes each
document. Files are read whole by Spark's binary reader, searched for the end
id block by block with vectorised comparisons, and the boundaries found in the
blocks and files are stitched together with prefix sums, so a document may
start in one block or file and end in another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tokens import END_ID, shared_encoder, vocabulary_path


def write_token_files(documents: DataFrame, folder: str, vocabulary: str | None = None, file_bytes: int = 8 << 20) -> None:
    """Encode every text and write flat token files, each with a list of its documents.

    ``folder/part=tokens/file=F`` holds ids only; ``folder/part=names/file=F``
    holds the doc_ids in the same order as 64-bit integers (null: the smallest
    one). A null text is written as an empty one. Files are written by Spark's
    committer, so a lost task leaves none behind.
    """
    path, end = vocabulary_path(vocabulary), np.array([END_ID], "<u2").tobytes()

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, number = shared_encoder(path), TaskContext.get().partitionId(), 0
        names, parts, size = [], [], 0

        def full() -> pa.RecordBatch:
            file = f"{task:08d}-{number:06d}"
            # Spark's text writer closes each value with the end id itself.
            values = [end.join(parts), np.array(names, "<i8").tobytes()]
            return pa.RecordBatch.from_pydict({"part": ["tokens", "names"], "file": [file, file], "value": pa.array(values, pa.binary())})

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text)
                names.append(np.iinfo("i8").min if name is None else name)
                parts.append(ids)
                size += len(ids) + len(end)
                if size >= file_bytes:
                    yield full()
                    names, parts, size, number = [], [], 0, number + 1
        if names:
            yield full()

    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(files, "part string, file string, value binary")
    rows.withColumn("value", F.col("value").cast("string")).write.partitionBy("part", "file").option("lineSep", end.decode("latin-1")).text(folder)


def boundaries(content: bytes, end_id: int = END_ID, block: int = 1 << 20) -> tuple[int, np.ndarray]:
    """Number of ids in a token file and the positions just after each end id."""
    ids = np.frombuffer(content, "<u2", count=len(content) // 2)
    starts = range(0, len(ids), block)
    found = [np.flatnonzero(ids[at : at + block] == end_id) for at in starts]
    before = np.cumsum([0, *(len(ids[at : at + block]) for at in starts)])
    return len(ids), np.concatenate([np.empty(0, "i8"), *(at + part + 1 for at, part in zip(before, found))]).astype("i8")


def scan_token_files(spark: SparkSession, folder: str, end_id: int = END_ID) -> DataFrame:
    """One row per document of the ``*`` files below ``folder``, read as one stream.

    Files follow each other in the order of their paths. Columns: path of the
    file in which the document ends, number (from 0) within it, start (ids of
    the stream before the document), n_tokens (with the end id). Ids after the
    last end id of the stream belong to no finished document and are left out.
    Files without ids, or a stream without an end id, give no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                n_ids, ends = boundaries(memoryview(content.as_buffer()), end_id)
                yield pa.RecordBatch.from_pydict({"path": [path.as_py()], "n_ids": pa.array([n_ids], pa.int64()), "ends": pa.array([ends], pa.list_(pa.int64()))})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(folder)
    found = files.select("path", "content").mapInArrow(scan, "path string, n_ids long, ends array<long>")
    # One small row per file, whatever the number of documents.
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("path", "n_ids", F.try_element_at("ends", F.lit(-1)).alias("last"))
    sums = sums.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    sums = sums.withColumn("open", F.coalesce(F.max(F.col("before") + F.col("last")).over(earlier), F.lit(0)))
    placed = found.select("path", "ends").join(sums.select("path", "before", "open"), "path")
    ends = F.transform("ends", lambda end: end + F.col("before"))
    bounds = placed.select("path", ends.alias("ends"), F.concat(F.array("open"), ends).alias("starts"))
    spans = F.arrays_zip(F.slice("starts", 1, F.size("ends")).alias("start"), F.col("ends").alias("end"))
    rows = bounds.select("path", F.posexplode(spans).alias("number", "span"))
    return rows.select("path", "number", "span.start", (F.col("span.end") - F.col("span.start")).alias("n_tokens"))


def document_names(spark: SparkSession, folder: str) -> DataFrame:
    """The doc_ids beside the token files: file, number, doc_id."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = memoryview(content.as_buffer())
                ids = np.frombuffer(raw, "<i8", count=len(raw) // 8)
                missing = ids == np.iinfo("i8").min
                yield pa.RecordBatch.from_pydict({"path": [path] * len(ids), "number": pa.array(np.arange(len(ids), dtype="i4")), "doc_id": pa.array(ids, mask=missing)})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(names, "path string, number int, doc_id long")


def count_tokens(documents: DataFrame, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write the documents as flat token files under ``folder`` and count from those.

    Returns file, number (place in the file), doc_id, start (ids before the
    document in the whole stream) and n_tokens (with the end id). Every input
    row gives one row, repeated and null doc_ids included; an empty table none.
    """
    spark = documents.sparkSession
    write_token_files(documents, folder, vocabulary)
    file = F.regexp_extract("path", r"/file=([^/]+)/", 1).alias("file")
    if documents.isEmpty():
        return spark.createDataFrame([], "file string, number int, doc_id long, start long, n_tokens long")
    counts = scan_token_files(spark, f"{folder}/part=tokens").select(file, "number", "start", "n_tokens")
    names = document_names(spark, f"{folder}/part=names").select(file, "number", "doc_id")
    return counts.join(names, ["file", "number"]).select("file", "number", "doc_id", "start", "n_tokens")
