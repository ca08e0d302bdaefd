"""Class-based bigram language model with classes found by exchange clustering.

The model (Brown et al., "Class-Based n-gram Models of Natural Language", 1992) predicts the class
of the next word from the class of the last one, and the word from its class. Both are smoothed,
so every text has a probability. Words are lower-cased (A-Z) runs without ASCII white space, and
every text ends with an end token, which also stands in front of its first word.

Classes are found in two steps. First the most frequent words exchange classes, together with
groups of all other words that end alike. Then every word seen at least ``OWN_CLASS_COUNT`` times
moves to the class that its own contexts make likeliest, so the number of words with a class of
their own grows with the corpus. Rarer and unseen words keep the class of their ending, and as
the context of the next word all but the most frequent words count under that class.

Counting, clustering and scoring read the whole corpus. Contexts, counts and classes of words are
tables on the executors. What leaves them is bounded by shares of the corpus, not by its size: at
most ``1 / CLUSTERED_SHARE`` words and 65,536 endings take part in the first step, and at most
``1 / CARRIED_SHARE`` words are carried by every task. Counts and classes of all others are joined.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmesh.llm.token_files import send_few_texts, text_slices
from airmesh.session import materialize

# The first must not be below the second: words that take part in the first step are always carried.
CLUSTERED_SHARE, CARRIED_SHARE = 5e-5, 2e-6
CLASSES, PASSES = 64, 12
OWN_CLASS_COUNT, WORD_PASSES = 3, 3
_END = b" "
_GROUPS = 64
_PENDING = 400_000


def _tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), _END]


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n`` over all texts, the end token (a space) included."""
    def count(batches):
        counts: Counter = Counter()

        def flush():
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(_tokens(text))
                if len(counts) > _PENDING:
                    yield flush()
                    counts.clear()
        yield flush()

    return documents.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """Units of clustering, and the counts of words that every task carries."""

    total: int
    distinct: int
    units: dict[bytes, int]
    unit_n: np.ndarray
    unit_words: np.ndarray
    carried: dict[bytes, int]
    carried_n: np.ndarray
    carried_unit: np.ndarray

    def unit_of(self, word: bytes) -> int:
        """A frequent word is its own unit, others share that of their last two bytes; the last
        unit is for endings never seen."""
        unit = self.units.get(word)
        return self.units.get(_END + word[-2:], len(self.units)) if unit is None else unit

    def single_words(self) -> np.ndarray:
        """Which units are one word, not an ending."""
        return np.array([*(u == _END or not u.startswith(_END) for u in self.units), False])

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """All tokens, their places in ``carried`` (-1: none), their units, and tokens per text."""
        words, sizes = [], np.empty(len(texts), np.int64)
        for i, text in enumerate(texts):
            own = _tokens(text)
            sizes[i] = len(own)
            words += own
        place = np.fromiter(map(self.carried.get, words, repeat(-1)), np.int64, len(words))
        unit = self.carried_unit[place]
        rare = np.flatnonzero(place < 0)
        unit[rare] = [self.unit_of(words[i]) for i in rare.tolist()]
        return words, place, unit, sizes


def build_lexicon(words: DataFrame) -> Lexicon:
    """From ``word, n``. Without any words, all tokens are unseen."""
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    own = F.col("n") >= CLUSTERED_SHARE * total
    name = F.when(own, F.col("word")).otherwise(F.concat(F.lit(_END), F.substring("word", -2, 2)))
    units = words.groupBy(name.alias("unit")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
    units = units.sort_by([("n", "descending"), ("unit", "ascending")])
    carried = words.filter(F.col("n") >= CARRIED_SHARE * total).toArrow()
    names = carried.column("word").to_pylist()
    out = Lexicon(total, distinct, {u: i for i, u in enumerate(units.column("unit").to_pylist())},
                  np.append(units.column("n").to_numpy(), 0), np.append(units.column("words").to_numpy(), 0),
                  {w: i for i, w in enumerate(names)}, np.append(carried.column("n").to_numpy(), 0), np.zeros(len(names) + 1, np.int64))
    out.carried_unit[:-1] = [out.unit_of(w) for w in names]
    return out


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)


def unit_contexts(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """How often units follow each other, as one row of packed arrays per group of units:
    ``unit``, the neighbour (plus the number of units if it stands after the unit) and ``n``."""
    n_units = len(lexicon.unit_n)
    end = lexicon.unit_of(_END)

    def pairs(batches):
        keys, counts, waiting = [], [], 0
        for batch in text_slices(batches):
            _, _, unit, sizes = lexicon.encode(batch.column("text").to_pylist())
            before = np.concatenate([[end], unit[:-1]])
            before[np.cumsum(sizes)[:-1]] = end
            own, n = np.unique(before * n_units + unit, return_counts=True)
            keys.append(own)
            counts.append(n)
            waiting += len(own)
            if waiting > 4 * _PENDING:
                keys, counts = ([x] for x in _merge(keys, counts))
                waiting = 0 if len(keys[0]) < 2 * _PENDING else waiting
                if waiting:
                    yield from rows(keys[0], counts[0])
                    keys, counts, waiting = [], [], 0
        if keys:
            yield from rows(*_merge(keys, counts))

    def rows(keys, counts):
        yield pa.RecordBatch.from_arrays([pa.array(keys // n_units), pa.array(keys % n_units), pa.array(counts)], names=["a", "b", "n"])

    def pack(table: pa.Table) -> pa.Table:
        return pa.table({c: pa.array([table.column(c).to_numpy().astype(np.int64).tobytes()]) for c in ("unit", "near", "n")})

    seen = documents.select("text").mapInArrow(pairs, "a bigint, b bigint, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("unit"), (F.col("b") + n_units).alias("near")),
                              F.struct(F.col("b").alias("unit"), F.col("a").alias("near"))))
    return (seen.select(sides.alias("side"), "n").select("side.*", "n", (F.col("side.unit") % _GROUPS).alias("group"))
            .groupBy("group").applyInArrow(pack, "unit binary, near binary, n binary"))


def _gain(follow: np.ndarray) -> np.ndarray:
    """What an occurrence after each class adds to the log probability of a word in each class."""
    smooth = follow + 0.1
    return np.log(smooth) - np.log(smooth.sum(1, keepdims=True)) - np.log(smooth.sum(0, keepdims=True))


def _classes_before(kinds: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    """The class in front of every token; texts start after an end token."""
    before = np.concatenate([[end], kinds[:-1]])
    before[np.cumsum(sizes) - sizes] = end
    return before


def exchange_classes(contexts: DataFrame, single: np.ndarray, classes: int, passes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A class for every unit, how often classes follow each other, and how often those units
    that are ``single`` words follow each class.

    Starts with units dealt to classes by frequency. In each pass the executors count the classes
    around every unit, and half of the units move to the class under which these neighbours are
    likeliest; the last pass only counts.
    """
    n_units = len(single)
    member = np.arange(n_units) % classes

    def around(batches):
        for batch in batches:
            for row in batch.to_pylist():
                unit, near, n = (np.frombuffer(row[c], np.int64) for c in ("unit", "near", "n"))
                own, place = np.unique(unit, return_inverse=True)
                side = member[near % n_units] + classes * (near >= n_units)
                table = np.bincount(place * 2 * classes + side, n, len(own) * 2 * classes).reshape(len(own), -1)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array([x.tobytes() for x in table], pa.binary())], names=["unit", "counts"])

    for turn in range(passes + 1):
        found = contexts.mapInArrow(around, "unit bigint, counts binary").toArrow()
        units = found.column("unit").to_numpy()
        counts = np.frombuffer(b"".join(found.column("counts").to_pylist()), np.float64).reshape(-1, 2 * classes)
        follow = np.zeros((classes, classes))
        np.add.at(follow.T, member[units], counts[:, :classes])
        if turn == passes:
            by_words = np.zeros((classes, classes))
            np.add.at(by_words.T, member[units[single[units]]], counts[single[units], :classes])
            return member, follow, by_words
        gain = _gain(follow)
        best = (counts @ np.concatenate([gain, gain.T])).argmax(1)
        moving = (units + turn) % 2 == 0
        member = member.copy()
        member[units[moving]] = best[moving]


def word_contexts(documents: DataFrame, lexicon: Lexicon, member: np.ndarray, classes: int) -> DataFrame:
    """``word, n, near`` of all words that are no unit of their own: how often each occurs, and
    how often after which class, as an array of ``(before, n)`` with an entry per class at most."""
    single, end = lexicon.single_words(), member[lexicon.unit_of(_END)]

    def occurrences(batches):
        names, kinds = [], []

        def flush():
            words = pa.array(names, pa.binary()).dictionary_encode()
            keys, n = np.unique(words.indices.to_numpy().astype(np.int64) * classes + np.concatenate(kinds), return_counts=True)
            return pa.RecordBatch.from_arrays([words.dictionary.take(pa.array(keys // classes)), pa.array(keys % classes), pa.array(n)],
                                              names=["word", "before", "n"])

        for batch in text_slices(batches):
            words, _, unit, sizes = lexicon.encode(batch.column("text").to_pylist())
            rarer = np.flatnonzero(~single[unit])
            names += [words[i] for i in rarer.tolist()]
            kinds.append(_classes_before(member[unit], sizes, end)[rarer])
            if len(names) > 2 * _PENDING:
                yield flush()
                names, kinds = [], []
        if names:
            yield flush()

    # Dealt by word alone, so that both groupings share one shuffle.
    return (documents.select("text").mapInArrow(occurrences, "word binary, before bigint, n bigint").repartition("word")
            .groupBy("word", "before").agg(F.sum("n").alias("n"))
            .groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("before", "n")).alias("near")))


def word_classes(contexts: DataFrame, lexicon: Lexicon, member: np.ndarray, follow: np.ndarray, by_words: np.ndarray,
                 own_count: int, passes: int = WORD_PASSES) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """``word, n, kind`` for the words of :func:`word_contexts`, how often classes follow each
    other, and the number of distinct words in every class.

    In each pass all words seen ``own_count`` times or more choose their class anew from the class
    counts of the pass before; only these counts return to the driver.
    """
    classes = len(follow)
    single = lexicon.single_words()

    def chosen(batch: pa.RecordBatch, gain: np.ndarray):
        near = batch.column("near")
        owner = np.repeat(np.arange(batch.num_rows), np.diff(near.offsets.to_numpy()))
        before, n = (near.flatten().field(c).to_numpy() for c in ("before", "n"))
        table = np.bincount(owner * classes + before, n, batch.num_rows * classes).reshape(-1, classes)
        kind = (table @ gain).argmax(1)
        rare = np.flatnonzero(batch.column("n").to_numpy() < own_count)
        kind[rare] = [member[lexicon.unit_of(w)] for w in batch.column("word").take(pa.array(rare)).to_pylist()]
        return kind, table

    def counting(gain: np.ndarray):
        def count(batches):
            pairs, words = np.zeros((classes, classes)), np.zeros(classes, np.int64)
            for batch in batches:
                kind, table = chosen(batch, gain)
                np.add.at(pairs.T, kind, table)
                words += np.bincount(kind, minlength=classes)
            before, kind = np.nonzero(pairs)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(before, np.full(classes, classes))), pa.array(np.append(kind, np.arange(classes))),
                pa.array(np.append(pairs[before, kind].astype(np.int64), words))], names=["before", "kind", "n"])
        return count

    def naming(gain: np.ndarray):
        def name(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(chosen(batch, gain)[0])],
                                                 names=["word", "n", "kind"])
        return name

    for _ in range(passes):
        gain = _gain(follow)
        sums = (contexts.mapInArrow(counting(gain), "before bigint, kind bigint, n bigint")
                .groupBy("before", "kind").agg(F.sum("n").alias("n")).toArrow())
        found = np.zeros((classes + 1, classes))
        found[sums.column("before").to_numpy(), sums.column("kind").to_numpy()] = sums.column("n").to_numpy()
        follow = by_words + found[:classes]
    distinct = found[classes] + np.bincount(member[single], minlength=classes)
    return contexts.mapInArrow(naming(gain), "word binary, n bigint, kind bigint"), follow, distinct


def score_texts(documents: DataFrame, is_training: Column, classes: int = CLASSES, passes: int = PASSES,
                own_count: int = OWN_CLASS_COUNT) -> DataFrame:
    """Learns from the rows of ``documents`` (``doc_id, text``) for which ``is_training`` holds and
    scores all: ``doc_id, n_tokens, n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word frequencies) and ``score`` (log10
    probability under the class model). Perplexity is ``10 ** (-score / n_tokens)``.

    Null texts are empty and consist of the end token; repeated rows count as often as they occur
    and all stay, as do null ids; other columns are ignored; an empty table gives no rows.
    """
    spark = documents.sparkSession
    send_few_texts(spark)
    training = documents.filter(is_training)
    lexicon = build_lexicon(materialize(count_words(training), "words"))
    single = lexicon.single_words()
    member, follow, by_words = exchange_classes(materialize(unit_contexts(training, lexicon), "contexts"), single, classes, passes)
    contexts = materialize(word_contexts(training, lexicon, member, classes), "word-contexts")
    named, follow, class_words = word_classes(contexts, lexicon, member, follow, by_words, own_count)
    words = materialize(named, "word-classes")

    step = np.log10((follow + 0.5) / (follow + 0.5).sum(1, keepdims=True))
    gain = step - np.log10(follow.sum(0) + 0.1 * (class_words + 1))
    end = member[lexicon.unit_of(_END)]
    carried_log = np.log10(lexicon.carried_n + 0.1)
    carried_kind = member[lexicon.carried_unit]
    is_carried = F.col("n") >= CARRIED_SHARE * lexicon.total
    own = words.filter(is_carried).select("word", "kind").toArrow()
    carried_kind[[lexicon.carried[w] for w in own.column("word").to_pylist()]] = own.column("kind").to_numpy()

    def score(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in text_slices(batches):
            tokens, place, unit, sizes = lexicon.encode(batch.column("text").to_pylist())
            context, first = member[unit], np.cumsum(sizes) - sizes
            before = _classes_before(context, sizes, end)
            carried = place >= 0
            logs = np.add.reduceat(np.where(carried, carried_log[place], 0.0), first)
            model = np.add.reduceat(np.where(carried, gain[before, carried_kind[place]], 0.0), first)
            rows = row + np.arange(len(sizes))
            row += len(sizes)
            yield pa.RecordBatch.from_arrays([
                pa.array(rows), pa.array([_END + str(r).encode() for r in rows], pa.binary()),
                *[pa.nulls(len(rows), pa.int64())] * 2, batch.column("doc_id"), pa.array(sizes),
                pa.array(np.add.reduceat(carried.astype(np.int64), first)), pa.array(logs), pa.array(model)], names=names)
            rare = np.flatnonzero(~carried)
            owner = np.repeat(rows, sizes)[rare]
            yield pa.RecordBatch.from_arrays([
                pa.array(owner), pa.array([tokens[i] for i in rare.tolist()], pa.binary()), pa.array(before[rare]), pa.array(context[rare]),
                *(pa.nulls(len(rare), t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names=names)

    names = ["row", "word", "before", "ending", "doc_id", "n_tokens", "known", "logs", "model"]
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = texts.mapInArrow(score, "row bigint, word binary, before bigint, ending bigint, doc_id bigint, n_tokens bigint, "
                                    "known bigint, logs double, model double")
    gains = spark.createDataFrame(pa.table({"before": np.repeat(np.arange(classes), classes), "kind": np.tile(np.arange(classes), classes),
                                            "gain": gain.ravel()}))
    seen = F.coalesce(F.col("known"), F.col("n").isNotNull().cast("bigint"))
    log = F.coalesce(F.col("logs"), F.log10(F.coalesce(F.col("n"), F.lit(0)) + 0.1))
    found = (parts.join(words.filter(~is_carried), "word", "left").withColumn("kind", F.coalesce("kind", "ending"))
             .join(F.broadcast(gains), ["before", "kind"], "left")
             .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.sum(seen).alias("n_known"),
                                 F.sum(log).alias("logs"), F.sum(F.coalesce("model", "gain")).alias("model")))
    spread = float(np.log10(lexicon.total + 0.1 * (lexicon.distinct + 1)))
    return found.select("doc_id", "n_tokens", "n_known", F.lit(lexicon.total).cast("bigint").alias("train_tokens"),
                        (F.col("logs") - spread * F.col("n_tokens")).alias("base_score"), (F.col("logs") + F.col("model")).alias("score"))
