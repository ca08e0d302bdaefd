"""Finds phrases whose words occur together far more often than by chance.

Counting goes over the texts three times: for words, for pairs and for all phrases. A phrase can
only be frequent if every part of it is. Most pairs of frequent words are rare, so pairs are first
counted by a checksum, which is shorter than their words; the last pass then names and counts only
phrases whose words and pairs may be frequent. Bitmaps of fixed size, made from the counts before,
tell which. They never miss a frequent one, so the counts are exact.

The counts are then two streams, as in stream-based language model estimation (Heafield et al.,
"Scalable Modified Kneser-Ney Language Model Estimation", 2013): one in the order of the phrases'
first parts, one in the order of their rests. Merge joins walk each along the phrases in step, which gives
the counts of both parts of every cut and of the extensions by a word on either side. Spark sorts
the streams, spills them to disk and splits the stretch of a part that very many phrases share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airmesh.llm.importance_resampling import crc32_of_each
from airmesh.llm.token_files import send_few_texts, text_slices
from airmesh.llm.word_arrays import byte_map, joined, longer_runs, mapped, numbered, split_parts
from airmesh.session import materialize

_PIECES = byte_map(blank=b"\t", line_end=b".,;:!?\n\x0b\x0c\r")
_MARKS = 1 << 25
_BITMAP = 1 << 15
_TOP_SHARES = 64


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in text_slices(batches):
        langs = batch.column("lang")
        for lang in langs.unique().to_pylist():
            yield lang, batch.column("text").filter(pc.equal(langs, lang))


def _words_in(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The number of every word in order, the distinct words, and the piece of text each word is in."""
    pieces, _ = split_parts(mapped(texts, _PIECES), "\n")
    parts, piece = split_parts(pieces, " ")
    return *numbered(parts), piece


def _word_sums(lang: str, words: pa.Array) -> np.ndarray:
    """A checksum of every word and its language, the same as in ``mark_phrases``."""
    return crc32_of_each(joined(pa.scalar(lang, pa.large_string()), words))


def _pair_sums(sums: np.ndarray) -> np.ndarray:
    """Checksums of every two words in a row, from those of the words."""
    return sums[:-1] * np.uint32(31) + sums[1:]


def _marked(marks: np.ndarray, sums: np.ndarray) -> np.ndarray:
    place = sums % _MARKS
    return (marks[place >> 3] >> (place & 7)) & 1 == 1


def count_phrases(documents: DataFrame, shortest: int, longest: int, marks: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """``lang, words, phrase, n`` for phrases of ``shortest`` to ``longest`` words. ``marks`` has
    bitmaps for words and for pairs; phrases that hold one without a mark are left out."""
    shared = documents.sparkSession.sparkContext.broadcast(marks)

    def count(batches):
        for lang, texts in _by_language(batches):
            codes, words, piece = _words_in(texts)
            runs, names, pairs = codes, words, None
            if shared.value:
                sums = _word_sums(lang, words)[codes]
                runs = np.where(_marked(shared.value[0], sums), runs, -1)
                pairs = _marked(shared.value[1], _pair_sums(sums))
            for length in range(1, longest + 1):
                if length > 1:
                    runs, names = longer_runs(runs, names, length - 1, codes, words, piece, pairs if length == 2 else None)
                if length >= shortest:
                    n = np.bincount(runs[runs >= 0], minlength=len(names))
                    met = np.flatnonzero(n)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([lang] * len(met), pa.string()), pa.array(np.full(len(met), length, np.int32)),
                        names.take(pa.array(met)).cast(pa.string()), pa.array(n[met])], names=["lang", "words", "phrase", "n"])

    return (_texts(documents).mapInArrow(count, "lang string, words int, phrase string, n bigint")
            .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")))


def count_pair_sums(documents: DataFrame, marks: np.ndarray) -> DataFrame:
    """``sum, n``: how often pairs of marked words occur, by checksum. Pairs that share one are counted together."""
    shared = documents.sparkSession.sparkContext.broadcast(marks)

    def count(batches):
        for lang, texts in _by_language(batches):
            codes, words, piece = _words_in(texts)
            own = _word_sums(lang, words)
            marked = _marked(shared.value, own)[codes]
            pairs = marked[:-1] & marked[1:] & (piece[:-1] == piece[1:])
            sums, n = np.unique(_pair_sums(own[codes])[pairs], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(sums.astype(np.int64)), pa.array(n)], names=["sum", "n"])

    return _texts(documents).mapInArrow(count, "sum bigint, n bigint").groupBy("sum").agg(F.sum("n").alias("n"))


def mark_sums(sums: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a mark at every checksum ``sum``."""
    place = F.col("sum") % _MARKS
    found = (sums.groupBy(F.floor(place / _BITMAP).alias("part")).agg(F.bitmap_construct_agg(place % _BITMAP).alias("bits")).toArrow())
    out = np.zeros((_MARKS // _BITMAP, _BITMAP // 8), np.uint8)
    for part, bits in zip(found.column("part").to_pylist(), found.column("bits").to_pylist()):
        out[part] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def mark_phrases(words: DataFrame) -> np.ndarray:
    """A bitmap with a mark at the checksum of every word (``lang, phrase``)."""
    return mark_sums(words.select(F.crc32(F.concat_ws(" ", "lang", "phrase")).alias("sum")))


def frequent_phrases(documents: DataFrame, longest: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words that occur ``min_count`` times or more within one
    language, as ``lang, words, phrase, n``; and all word occurrences by language, as ``lang, total``."""
    often = F.col("n") >= min_count
    words = materialize(count_phrases(documents, 1, 1), "words")
    found = words.filter(often)
    if longest > 1:
        marked = mark_phrases(found)
        pairs = mark_sums(count_pair_sums(documents, marked).filter(often))
        found = found.unionByName(materialize(count_phrases(documents, 2, longest, (marked, pairs)).filter(often), "phrases"))
    return found, words.groupBy("lang").agg(F.sum("n").alias("total"))


def _words(begin: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), F.lit(begin), F.lit(size)), " ")


def cut_score(a: str, total: str, l: str, r: str) -> Column:
    """``1000 * a * total / (l * r)`` rounded down, exact beyond 64 bits for counts of up to 18 digits."""
    a, total, l, r = (f"cast({c} as decimal(18,0))" for c in (a, total, l, r))
    return F.expr(f"(cast(1000 as decimal(4,0)) * {a} * {total}) div ({l} * {r})")


def collocations(documents: DataFrame, longest: int = 5, min_count: int = 100, part_of_longer: int = 100,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language by score: ``lang, rank, phrase, a, l, r, n, score``.

    Texts (``text, lang``) are lower-cased (A-Z), cut at punctuation and line breaks, then at blanks.
    A phrase of two or more words that occurs ``a >= min_count`` times scores ``1000 * a * n / (l * r)``,
    rounded down, at the cut into a first part and a rest with the lowest score (then the earliest);
    ``l`` and ``r`` are the parts' counts, ``n`` all words of the language. Phrases that lie in a
    longer one at least ``part_of_longer`` percent as frequent are left out.

    A null language is ``und``, null and empty texts have no words, repeated rows count as often as
    they occur, other columns are ignored, and without frequent phrases there are no rows. Texts are
    read whole, within memory of some times the longest.
    """
    send_few_texts(documents.sparkSession)
    found, totals = frequent_phrases(documents, longest, min_count)
    phrases = materialize(found, "phrases")
    at = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = (phrases.filter(F.col("words") > 1).select("lang", "phrase", "words", F.col("n").alias("a"), at)
            .withColumn("first", _words(1, F.col("cut"))).withColumn("rest", _words(F.col("cut") + 1, F.col("words") - F.col("cut"))))

    def stream(part: str, count: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)).hint("merge")

    scored = (cuts.join(stream("first", "l"), ["lang", "first"]).join(stream("rest", "r"), ["lang", "rest"])
              .join(F.broadcast(totals), "lang")
              .withColumn("score", cut_score("a", "total", "l", "r")))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("low")
    best = scored.groupBy("lang", "phrase", "a", "total").agg(lowest)

    by_last = cuts.filter(F.col("cut") == F.col("words") - 1).select("lang", F.col("first").alias("phrase"), "a")
    by_first = cuts.filter(F.col("cut") == 1).select("lang", F.col("rest").alias("phrase"), "a")
    extended = by_last.unionByName(by_first).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = (best.join(extended.hint("merge"), ["lang", "phrase"], "left")
             .filter(F.col("longer").isNull() | (100 * F.col("longer") < part_of_longer * F.col("a")))
             .select("lang", "phrase", "a", F.col("low.l").alias("l"), F.col("low.r").alias("r"), F.col("total").alias("n"),
                     F.col("low.score").alias("score")))

    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_TOP_SHARES))).orderBy(*order)
    near_top = whole.withColumn("rank", F.row_number().over(share)).filter(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")
    return near_top.withColumn("rank", rank).filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
