"""Corpus token files: documents as token ids in compressed, checksummed binary blocks.

A token file is one Parquet part whose rows are stripes. A stripe holds whole documents, at
least ``stripe_ids`` ids of them unless the part ends first, coded by
:mod:`airmesh.llm.range_coder` into blocks that decode independently. Parts follow each other in
ascending ``doc_id`` order, and so do stripes and documents inside them. Spark's writer commits
the parts, so a lost executor or a repeated task leaves no half-written file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmesh.llm.range_coder import decode_stripe, encode_stripe
from airmesh.llm.token_ids import encoder

STRIPE_IDS = 1 << 22
_BATCH_CHARS = 2_000_000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

_STRIPE = pa.schema([
    ("part", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("dictionary", pa.binary()), ("payloads", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64()))])
_STRIPE_DDL = ("part int, first_id bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
               "dictionary binary, payloads array<binary>, checksums array<bigint>")


def send_few_texts(spark: SparkSession) -> None:
    """Lets Spark send Python 1000 rows at a time unless the session says otherwise: the default
    of 10,000 is meant for numbers, and whole texts of that many rows fill a worker's memory."""
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, "1000")


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about 2 million characters, so that memory follows neither the
    batch size nor the number of long texts in a batch."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        groups = (np.cumsum(sizes) - sizes) // _BATCH_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      stripe_ids: int = STRIPE_IDS) -> None:
    """Encodes ``doc_id, text`` and writes the token files to the new folder ``path``.

    Null texts count as empty, so every document has at least its end id. Rows with a null
    ``doc_id`` come first, repeated ids next to each other; other columns are ignored. An empty
    table gives a folder without stripes.
    """
    def encode(batches):
        part, first_id = TaskContext.get().partitionId(), 0
        doc_ids, ids, lengths, waiting = [], [], [], 0

        def row():
            own = np.concatenate(ids)
            coded = encode_stripe(own)
            return pa.RecordBatch.from_pylist([{
                "part": part, "first_id": first_id, "n_ids": len(own), "doc_ids": doc_ids,
                "lengths": np.concatenate(lengths).tolist(), **coded}], schema=_STRIPE)

        for batch in text_slices(batches):
            own, sizes = encoder(tokenizer_path, end_id).encode(batch.column("text"))
            doc_ids += batch.column("doc_id").to_pylist()
            ids.append(own)
            lengths.append(sizes)
            waiting += len(own)
            if waiting >= stripe_ids:
                yield row()
                first_id += waiting
                doc_ids, ids, lengths, waiting = [], [], [], 0
        if doc_ids:
            yield row()

    send_few_texts(documents.sparkSession)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, _STRIPE_DDL).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files: ``doc_id, start, ids`` with the ids as one binary of
    little-endian unsigned 32-bit integers, and ``start`` the number of ids of all documents
    before it. Raises if a block fails its checksum.

    Stripes know their place in their part, so only the sizes of the parts, one row for each task
    that wrote them, are broadcast, and no ids are shuffled."""
    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_stripe(row["dictionary"], row["payloads"], row["checksums"], row["n_ids"])
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                data = memoryview(ids.astype("<u4", copy=False)).cast("B")
                for a in range(0, len(ends), 1000):
                    some = list(zip(begins[a:a + 1000], ends[a:a + 1000]))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["part"]] * len(some), pa.int32()), pa.array(row["doc_ids"][a:a + 1000], pa.int64()),
                        pa.array(begins[a:a + 1000] + row["first_id"], pa.int64()),
                        pa.array([bytes(data[4 * x:4 * y]) for x, y in some], pa.binary())],
                        names=["part", "doc_id", "begins", "ids"])

    files = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    documents = files.mapInArrow(decode, "part int, doc_id bigint, begins bigint, ids binary")
    return (documents.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("before") + F.col("begins")).alias("start"), "ids"))
