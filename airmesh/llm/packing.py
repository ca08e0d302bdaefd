"""Packs tokenized documents into training sequences of fixed capacity."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airmesh.llm.packing_plan import GROUPS, SequencePlan
from airmesh.llm.token_files import send_few_texts, text_slices
from airmesh.llm.token_ids import encoder
from airmesh.session import materialize


def cut_pieces(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Documents of ``sizes`` ids in pieces of at most ``capacity``: for each piece its document's
    position, its number, where it starts in the document, and its length. Only the first piece
    of a document may be shorter than ``capacity``."""
    pieces = -(-sizes // capacity)
    document = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = (sizes - (pieces - 1) * capacity)[document]
    return document, number, np.where(number == 0, 0, first + (number - 1) * capacity), np.where(number == 0, first, capacity)


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int,
                   groups: int = GROUPS) -> DataFrame:
    """Assigns every piece of every document a place in a sequence of at most ``capacity`` ids.

    Takes ``doc_id, text``; a null text counts as empty and still has its end id. Repeated rows
    are packed as often as they occur, null ids stay null, other columns are ignored, and an
    empty table gives no pieces. Returns the spans ``doc_id, piece, start, length, sequence_id,
    offset`` and ``ids_crc32``, the checksum of the span's ids.

    Pieces are numbered among those of equal length by task, and tasks by running totals, so no
    length, however common, meets in one task. Only the number of pieces of each length, at most
    ``capacity`` rows, reaches the driver, where :class:`SequencePlan` uses them.
    """
    def cut(batches):
        part, ranks = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in text_slices(batches):
            ids, sizes = encoder(tokenizer_path, end_id).encode(batch.column("text"))
            document, piece, start, length = cut_pieces(sizes, capacity)
            begins = (np.cumsum(sizes) - sizes)[document] + start
            data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order)) - np.searchsorted(ordered, ordered)
            rank += ranks[length]
            ranks += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(start),
                pa.array(length), pa.array([zlib.crc32(data[4 * a:4 * (a + n)]) for a, n in zip(begins, length)], pa.int64()),
                pa.array(np.full(len(piece), part), pa.int32()), pa.array(rank)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"])

    send_few_texts(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = materialize(texts.mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, rank bigint"), "pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = per_part.groupBy("length").agg(F.sum("n").alias("n"))
    plan = SequencePlan({row["length"]: row["n"] for row in counts.collect()}, capacity, groups)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (pieces.join(before, ["length", "part"])
            .withColumn("place", place("length", F.col("rank") + F.col("before")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
