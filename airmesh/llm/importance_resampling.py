"""Draws documents that resemble a target collection, by importance over hashed word runs.

Texts of the raw and of the target collection become bags of hashed features; a document weighs
the sum of its features' log ratios between both, and Gumbel noise turns the highest scores into
a sample without replacement (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023).

Features are hashed in bulk: the distinct ones of a slice of texts are laid out by length as
matrices of bytes, and one table lookup per column moves all their checksums on. What reaches
Spark's driver is one count per bucket, and one count per score range when ranks are given.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airmesh.llm.token_files import send_few_texts, text_slices
from airmesh.llm.word_arrays import byte_map, longer_runs, mapped, numbered, split_parts
from airmesh.session import materialize

# Everything but digits, letters and non-ASCII text separates words.
_WORDS_ONLY = byte_map(blank=bytes(b for b in range(128) if not chr(b).isalnum()))
_LONGEST_COLUMNWISE = 512
_SCORE_RANGES = 1024


def _crc_steps() -> np.ndarray:
    """What one byte does to a CRC-32 checksum, for all 256 bytes."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_CRC_STEPS = _crc_steps()


def crc32_of_each(values: pa.Array) -> np.ndarray:
    """The unsigned CRC-32 of every value's UTF-8 bytes.

    Values of equal length form one matrix with a row for each, and all checksums move on by one
    column at a time. The few longer than 512 bytes are summed up one by one.
    """
    sizes = pc.binary_length(values).to_numpy(zero_copy_only=False).astype(np.int64)
    own = values.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join(own), np.uint8)
    begins = np.cumsum(sizes) - sizes
    out = np.empty(len(sizes), np.uint32)
    order = np.argsort(sizes, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        if not len(rows):
            continue
        if sizes[rows[0]] > _LONGEST_COLUMNWISE:
            out[rows] = [zlib.crc32(own[i]) for i in rows]
            continue
        matrix = data[begins[rows, None] + np.arange(sizes[rows[0]])]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _CRC_STEPS[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[rows] = ~crc
    return out


def _features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one word, of two and so on: the bucket of every run, and the text it is in."""
    parts, row = split_parts(mapped(texts, _WORDS_ONLY), " ")
    codes, words = numbered(parts)
    runs, names = codes, words
    for length in range(1, longest + 1):
        if length > 1:
            runs, names = longer_runs(runs, names, length - 1, codes, words, row)
        there = runs >= 0
        yield (crc32_of_each(names) % buckets)[runs[there]], row[there]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Every task sends one row per bucket
    it has met at most."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in text_slices(batches):
            for own, _ in _features(batch.column("text"), longest, buckets):
                total += np.bincount(own, minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["bucket", "n"])

    found = (texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(buckets, np.int64)
    out[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in the target to that in the
    raw collection, rounded down."""
    n, total, target_total = len(raw), int(raw.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (total + n) / ((s + 1) * (target_total + n))))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def _weighed(documents: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    def weigh(batches):
        for batch in text_slices(batches):
            texts = batch.column("text")
            sums, sizes = np.zeros(len(texts)), []
            for own, row in _features(texts, longest, len(gains)):
                sums += np.bincount(row, gains[own], len(texts))
                sizes.append(np.bincount(row, minlength=len(texts)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes[0]), pa.array(sum(sizes)),
                                              pa.array(sums.astype(np.int64))], names=["doc_id", "n_words", "n_features", "weight"])

    return (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint"))


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def rank_highest(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """All rows of ``scored`` (``doc_id, score`` and more), with the ``rank`` of the highest
    ``percent`` of the eligible ones by score, ties to the smaller ``doc_id``; others have null.

    Rows are dealt to ranges of scores that hold about equally many, and only ranges that reach
    into the drawn share are sorted, each by itself; the sizes of the ranges give the ranks before.
    """
    entrants = scored.filter(eligible)
    shares = [i / _SCORE_RANGES for i in range(1, _SCORE_RANGES)]
    borders = sorted(set(entrants.approxQuantile("score", shares, 0.25 / _SCORE_RANGES))) or [0.0]
    ranges = Bucketizer(splits=[-math.inf, *borders, math.inf], inputCol="score", outputCol="score_range")
    dealt = ranges.transform(entrants)
    sizes = sorted((-r["score_range"], r["count"]) for r in dealt.groupBy("score_range").count().collect())
    drawn = percent * sum(n for _, n in sizes) // 100
    before, top = 0, []
    for place, n in sizes:
        if before < drawn:
            top.append((-place, before))
        before += n
    reached = scored.sparkSession.createDataFrame(top, "score_range double, ahead bigint")
    inside = Window.partitionBy("score_range").orderBy(F.col("score").desc(), "doc_id")
    rank = F.col("ahead") + F.row_number().over(inside)
    lowest = top[-1][0] if top else math.inf
    ranked = (dealt.join(F.broadcast(reached), "score_range")
              .withColumn("rank", F.when(rank <= drawn, rank)).select(*scored.columns, "rank"))
    rest = (dealt.filter(F.col("score_range") < lowest).select(*scored.columns)
            .unionByName(scored.filter(~eligible)).withColumn("rank", F.lit(None).cast("bigint")))
    return ranked.unionByName(rest)


def resample_documents(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000,
                       min_words: int = 20, percent: int = 10, seed: int = 0) -> DataFrame:
    """Scores ``documents`` (``doc_id, text``) by likeness to ``target`` (``text``) and draws
    ``percent`` of those with ``min_words`` or more: ``doc_id, n_words, n_features, weight, score, rank``.

    Words are lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII text; features are runs
    of up to ``longest`` of them. ``rank`` counts from 1 and is null for documents not drawn. Null
    and empty texts have no features and weigh 0. The noise depends on ``seed`` and ``doc_id`` only;
    repeated rows all take part, those without an id are scored but never drawn. Texts of any length
    are read whole, within memory of a few times the longest. Other columns are ignored. An empty
    ``documents`` gives no rows, an empty ``target`` weighs rare features highest.
    """
    send_few_texts(documents.sparkSession)
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    scored = materialize(_weighed(documents, gains, longest)
                         .withColumn("score", F.col("weight") + _gumbel_noise(F.col("doc_id"), seed)), "importance")
    return rank_highest(scored, F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words), percent)
