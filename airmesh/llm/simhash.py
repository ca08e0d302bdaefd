"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Two fingerprints within ``radius`` bits differ by at most ``radius`` in the population counts of
their four quarters taken together. Distinct fingerprints therefore form cells by these four
counts, cells are cut into tiles, and only tiles of cells whose counts are that close are
compared: one exclusive-or and bit count over all pairs of the two tiles. Each comparison passes
on a spanning forest of its links rather than all of them, so a dense group of near copies gives
as many rows as it has members. Groups are the connected components of the links.
"""

from __future__ import annotations

from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airmesh.llm.token_files import send_few_texts
from airmesh.operators.components import connected_components
from airmesh.session import materialize

TILE = 2048
_QUARTERS, _BASE = 4, 32
_HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text: bit by bit, whether over half of its shingles' hashes
    have the bit. Words are lower-cased (A-Z) runs without ASCII white space; repeated shingles
    count again, and a text with fewer words than a shingle is one shingle. No words: 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), map(b" ".join, runs)), "<u8")
    ones = np.zeros(64, np.int64)
    for a in range(0, len(hashes), _HASHES_AT_ONCE):
        some = hashes[a:a + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def tile_links(left: np.ndarray, right: np.ndarray, radius: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever pairs of the two tiles within ``radius`` bits connect."""
    i, j = np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= radius)
    if same:
        i, j = i[i < j], j[i < j]
    if len(i) < len(left) + len(right):
        return left[i], right[j]
    values = left if same else np.concatenate([left, right])
    j = j if same else j + len(left)
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[i], label[j])
        if (label[i] == low).all() and (label[j] == low).all():
            break
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
    linked = np.flatnonzero(label != np.arange(len(values)))
    return values[linked], values[label[linked]]


def fingerprint_links(fingerprints: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """``src, dst``: links between distinct ``fingerprint`` values (64-bit integers) such that any
    two within ``radius`` bits are connected."""
    quarter = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(_QUARTERS)]
    cell = sum(((_BASE ** k) * q for k, q in enumerate(quarter)), F.lit(0)).cast("bigint")
    celled = fingerprints.select("fingerprint", cell.alias("cell"))
    cells = celled.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / tile).alias("chunks"))
    tiles = (celled.join(cells, "cell")
             .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).alias("chunk"))
             .agg(F.collect_list("fingerprint").alias("members")))

    steps = [d for d in product(range(-radius, radius + 1), repeat=_QUARTERS) if sum(map(abs, d)) <= radius]
    shifts = sorted({sum(_BASE ** k * x for k, x in enumerate(d)) for d in steps})
    ahead = F.array(*(F.lit(s).cast("bigint") for s in shifts if s >= 0))
    left = (tiles.select(F.col("cell").alias("own_cell"), F.col("chunk").alias("own_chunk"), F.col("members").alias("own"),
                         F.explode(F.transform(ahead, lambda s: F.col("cell") + s)).alias("cell"))
            .join(cells, "cell")
            .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)))
            .filter((F.col("cell") != F.col("own_cell")) | (F.col("chunk") >= F.col("own_chunk"))))
    pairs = left.join(tiles, ["cell", "chunk"]).select(
        "own", "members", ((F.col("cell") == F.col("own_cell")) & (F.col("chunk") == F.col("own_chunk"))).alias("same"))

    def compare(batches):
        for batch in batches:
            found = []
            own, other = batch.column("own"), batch.column("members")
            a, b = own.values.to_numpy().view(np.uint64), other.values.to_numpy().view(np.uint64)
            ends_a, ends_b = own.offsets.to_numpy(), other.offsets.to_numpy()
            for k, same in enumerate(batch.column("same").to_pylist()):
                links = tile_links(a[ends_a[k]:ends_a[k + 1]], b[ends_b[k]:ends_b[k + 1]], radius, same)
                if len(links[0]):
                    found.append(links)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)],
                                                 names=["src", "dst"])

    return pairs.mapInArrow(compare, "src bigint, dst bigint")


def simhash_groups(documents: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents`` (``doc_id, text``).

    Rows belong to one component if a chain of fingerprints links them, each within ``radius``
    bits of the next; ``component_id`` is the lowest ``doc_id`` among them (null if all are
    null). Null and empty texts have fingerprint 0. Repeated rows stay; other columns are
    ignored; an empty table gives no rows.
    """
    def fingerprint(batches):
        for batch in batches:
            own = np.array([simhash(text, shingle_words) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own.view(np.int64))], names=["doc_id", "fingerprint"])

    send_few_texts(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hashed = materialize(texts.mapInArrow(fingerprint, "doc_id bigint, fingerprint bigint"), "fingerprints")
    distinct = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "fingerprints")
    links = fingerprint_links(distinct, radius)
    members = (connected_components(distinct.select(F.col("fingerprint").alias("id")), links)
               .withColumnRenamed("id", "fingerprint").join(distinct, "fingerprint"))
    lowest = members.groupBy("component").agg(F.min("lowest").alias("component_id"))
    labelled = members.join(lowest, "component").select("fingerprint", "component_id")
    return hashed.join(labelled, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
