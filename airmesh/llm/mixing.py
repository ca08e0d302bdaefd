"""Mixes the sources of a corpus to target weights, in blocks of fixed length.

The words of each source, its documents one after another, are cut into blocks of equal length.
Output shards get slots; a multinomial draw says how many slots of a shard go to each source. The
k-th slot of a source takes the block that a pseudorandom permutation of the source's block
numbers puts in k-th place, so every block is taken once before any is taken twice. Joining slots
and documents by block number gives the taken span of every document.

Everything is seeded by names and positions: repeated runs take the same words.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airmesh.llm.token_files import send_few_texts
from airmesh.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Places are summed up within buckets of a source: at least so many, and more beyond so many rows each.
_BUCKETS, _BUCKET_ROWS = 256, 50_000
_CHUNK = 1 << 16


def source_targets(sizes: dict[str | None, int], weight_of: Callable[[int], float], share: float,
                   max_repeats: float) -> dict[str | None, float]:
    """Words to take from each source. Sources are ordered by code point, null last;
    ``weight_of`` gives the weight of the source in a place. Together they get ``share`` of all
    words; no source gets more than ``max_repeats`` times its size, and what it cannot take goes
    to the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {source: weight_of(i) for i, source in enumerate(order)}
    left, targets = share * sum(sizes.values()), {}
    while len(targets) < len(order):
        open_ = [s for s in order if s not in targets]
        unit = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if weights[s] * unit > max_repeats * sizes[s]]
        for s in full or open_:
            targets[s] = max_repeats * sizes[s] if full else weights[s] * unit
            left -= targets[s] if full else 0
    return targets


def shard_draws(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many slots each shard gives to each source: multinomial draws in proportion to what
    each source still has to place, so that the shards together place exactly ``quotas``."""
    rng, left = np.random.default_rng(seed), quotas.astype(np.int64).copy()
    draws = np.zeros((shards, len(quotas)), np.int64)
    for k in range(shards):
        room = int(left.sum()) // (shards - k)
        while room:
            some = np.minimum(rng.multinomial(room, left / left.sum()), left) if k < shards - 1 else left.copy()
            draws[k] += some
            left -= some
            room -= int(some.sum())
    return draws


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a keyed pseudorandom permutation of ``range(size)`` sends ``index``: a four-round
    Feistel network over the next power of four, repeated for values that fall outside."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    key, size = key.astype(np.uint64), size.astype(np.uint64)
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + key[todo] + np.uint64(turn * 0x9E3779B1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        out[todo] = left << half[todo] | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def mix_sources(documents: DataFrame, weight_of: Callable[[int], float], share: float, max_repeats: int,
                block_words: int, shards: int = 64, seed: int = 7) -> DataFrame:
    """The columns of ``documents`` and what the mixture takes of each row.

    * ``mix_size``: words of ``text`` (null: 0); ``mix_source_size`` and ``mix_target``: words
      and target of its source;
    * ``mix_spans``: array of ``(copy, shard, first, words)``, the runs of words taken, counted
      from 0; null if none is taken. ``copy`` 0 takes every word at most once, and so on.

    Rows without words stay and give nothing. Repeated rows are documents of their own, a null
    source is a source, and an empty table gives no rows. Columns of these four names are replaced,
    all others stay as they are.
    One row per source reaches the driver: a mixture is given by weights per source.
    """
    spark = documents.sparkSession
    documents = documents.drop("mix_size", "mix_source_size", "mix_target", "mix_spans")
    buckets = max(_BUCKETS, documents.count() // _BUCKET_ROWS)
    # The given columns travel as one struct, so that none can clash with those used here.
    sized = documents.select(
        F.struct("*").alias("given"), "doc_id",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("mix_size"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("mix_source"),
        F.xxhash64("doc_id", "text").alias("mix_hash")).withColumn("mix_bucket", F.pmod("mix_hash", F.lit(buckets)))
    per_bucket = materialize(sized.groupBy("mix_source", "mix_bucket").agg(F.sum("mix_size").alias("n")), "source-sizes")
    sizes = {row[0][1:] if row[0] else None: row[1] for row in per_bucket.groupBy("mix_source").agg(F.sum("n")).collect()}
    targets = source_targets(sizes, weight_of, share, max_repeats)

    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    blocks = np.array([-(-sizes[s] // block_words) for s in names], np.int64)
    whole = np.array([int(targets[s] // sizes[s]) if sizes[s] else 0 for s in names], np.int64)
    rest = np.array([targets[s] - w * sizes[s] for s, w in zip(names, whole)])
    quotas = np.minimum(whole * blocks + np.rint(rest / block_words).astype(np.int64), max_repeats * blocks)
    draws = shard_draws(quotas, shards, seed)
    firsts = np.cumsum(draws, axis=0) - draws
    label = [f"={s}" if s is not None else "" for s in names]
    per_shard = spark.createDataFrame(
        [(label[i], k, int(firsts[k, i]), int(draws[k, i]), int(blocks[i]), zlib.crc32(f"{seed}{label[i]}".encode()))
         for k in range(shards) for i in range(len(names)) if draws[k, i]],
        "mix_source string, shard int, first bigint, n bigint, blocks bigint, key bigint")
    per_source = spark.createDataFrame([(label[i], sizes[s], float(targets[s])) for i, s in enumerate(names)],
                                       "mix_source string, mix_source_size bigint, mix_target double")

    @F.pandas_udf("bigint")
    def block_at(slot: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        slot, size = slot.to_numpy(), size.to_numpy()
        return pd.Series(permuted(slot % size, size, key.to_numpy() + slot // size))

    slots = (per_shard
             .withColumn("start", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1, F.lit(_CHUNK))))
             .withColumn("slot", F.explode(F.sequence("start", F.least(F.col("start") + _CHUNK, F.col("first") + F.col("n")) - 1)))
             .select("mix_source", "shard", (F.col("slot") / F.col("blocks")).cast("bigint").alias("copy"),
                     block_at("slot", "blocks", "key").alias("block")))

    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select("mix_source", "mix_bucket", F.coalesce(F.sum("n").over(
        earlier.partitionBy("mix_source").orderBy("mix_bucket")), F.lit(0)).alias("before"))
    in_bucket = earlier.partitionBy("mix_source", "mix_bucket").orderBy("doc_id", "mix_size", "mix_hash")
    placed = (sized.withColumn("mix_begins", F.coalesce(F.sum("mix_size").over(in_bucket), F.lit(0)))
              .join(before, ["mix_source", "mix_bucket"])
              .withColumn("mix_begins", F.col("mix_begins") + F.col("before")).drop("before", "mix_bucket"))

    key = ["mix_source", "mix_begins", "mix_size"]
    begins, size, block = F.col("mix_begins"), F.col("mix_size"), F.col("block")
    spans = (placed.select(*key).filter(size > 0)
             .withColumn("block", F.explode(F.sequence(F.floor(begins / block_words), F.floor((begins + size - 1) / block_words))))
             .join(slots, ["mix_source", "block"])
             .withColumn("first", F.greatest(block * block_words - begins, F.lit(0)))
             .withColumn("words", F.least((block + 1) * block_words - begins, size) - F.col("first"))
             .groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("copy", "first", "words", "shard"))).alias("mix_spans")))
    return (placed.join(spans, key, "left").join(F.broadcast(per_source), "mix_source")
            .select("given.*", "mix_size", "mix_source_size", "mix_target", "mix_spans"))


def taken_texts(mixed: DataFrame) -> DataFrame:
    """The mixture as documents: one row per document and copy, ``text`` cut to the taken words.

    Takes the result of :func:`mix_sources` and drops its added columns. A copy that takes all
    words keeps the text as it is; runs that do not touch are joined by a line break. If there
    is a column ``n_chars``, it is set to the new length.
    """
    import re

    import pyarrow as pa

    word = re.compile(r"[^ \t-\r]+")
    columns = [c for c in mixed.columns if c not in ("mix_size", "mix_source_size", "mix_target", "mix_spans")]

    def cut(batches):
        for batch in batches:
            rows, texts = [], []
            sizes, spans = batch.column("mix_size").to_pylist(), batch.column("mix_spans").to_pylist()
            for i, (text, size, own) in enumerate(zip(batch.column("text").to_pylist(), sizes, spans)):
                copies: dict[int, list[list[int]]] = {}
                for span in own:
                    runs = copies.setdefault(span["copy"], [])
                    if runs and runs[-1][1] == span["first"]:
                        runs[-1][1] += span["words"]
                    else:
                        runs.append([span["first"], span["first"] + span["words"]])
                edges = None
                for runs in copies.values():
                    if runs != [[0, size]] and edges is None:
                        edges = [m.span() for m in word.finditer(text)]
                    rows.append(i)
                    texts.append(text if runs == [[0, size]] else "\n".join(text[edges[a][0]:edges[b - 1][1]] for a, b in runs))
            out = batch.select(columns).take(pa.array(rows, pa.int64()))
            out = out.set_column(columns.index("text"), "text", pa.array(texts, pa.string()))
            yield out

    send_few_texts(mixed.sparkSession)
    taken = mixed.filter(F.col("mix_spans").isNotNull())
    schema = documents_schema(mixed, columns)
    out = taken.mapInArrow(cut, schema)
    return out.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) if "n_chars" in columns else out


def documents_schema(frame: DataFrame, columns: list[str]):
    """The schema of some columns of ``frame``, in that order."""
    return frame.select(*columns).schema
