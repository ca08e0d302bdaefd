"""Document quality by attention-based multiple-instance learning.

Labels say whether a document is good, not which passage makes it so. Every passage is encoded,
a gated attention network weighs the passages of a document, and the weighted mean of their
encodings is scored (Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance
Learning", ICML 2018). Encoder, attention and score are learned together from document labels.

A passage is a stretch of 1024 bytes; its features are the shares of pairs of neighbouring
character classes, which show case, punctuation, digits, symbols and layout in any language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmesh.llm.token_files import send_few_texts, text_slices

PASSAGE_BYTES = 1024
TRAINING_ROWS = 2000
_HIDDEN, _GATES, _STEPS, _RATE, _DECAY = 16, 8, 150, 0.02, 1e-4


def _byte_classes() -> np.ndarray:
    """Lower-case and capital letters, digits, space, line break, parts of longer characters,
    other control characters, and each ASCII punctuation mark by itself."""
    out = np.full(256, 6, np.int64)
    out[ord("a"):ord("z") + 1], out[ord("A"):ord("Z") + 1], out[ord("0"):ord("9") + 1] = 0, 1, 2
    out[ord(" ")], out[ord("\n")], out[128:] = 3, 4, 5
    marks = [i for i in range(33, 127) if not chr(i).isalnum()]
    out[marks] = np.arange(7, 7 + len(marks))
    return out


_CLASSES = _byte_classes()
_N_CLASSES = int(_CLASSES.max()) + 1
N_FEATURES = _N_CLASSES * _N_CLASSES


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of the texts, and the number of passages of each text. A null or
    empty text is one passage without characters."""
    texts = texts.fill_null("").cast(pa.large_string())
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    data = np.frombuffer("".join(texts.to_pylist()).encode("utf-8", "surrogatepass"), np.uint8)
    first = np.cumsum(passages) - passages
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    cell = (np.repeat(first, sizes) + place // PASSAGE_BYTES) * N_FEATURES
    kind = _CLASSES[data]
    inside = place[1:] > 0
    pairs = (cell[:-1] + kind[:-1] * _N_CLASSES + kind[1:])[inside]
    counts = np.bincount(pairs, minlength=int(passages.sum()) * N_FEATURES).reshape(-1, N_FEATURES)
    return np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True))).astype(np.float32), passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class AttentionScorer:
    """Passage encoder, gated attention and document score."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.encode = rng.normal(0, 0.3, (N_FEATURES, _HIDDEN))
        self.gate_a, self.gate_b = rng.normal(0, 0.3, (2, _HIDDEN, _GATES))
        self.attend, self.score, self.bias = rng.normal(0, 0.3, _GATES), np.zeros(_HIDDEN), np.zeros(1)

    def _forward(self, x: np.ndarray, passages: np.ndarray) -> dict:
        first, owner = np.cumsum(passages) - passages, np.repeat(np.arange(len(passages)), passages)
        h = np.tanh(x @ self.encode)
        a, b = np.tanh(h @ self.gate_a), _sigmoid(h @ self.gate_b)
        weight = np.exp((a * b) @ self.attend)
        weight /= np.add.reduceat(weight, first)[owner]
        z = np.add.reduceat(h * weight[:, None], first, axis=0)
        return {"first": first, "owner": owner, "h": h, "a": a, "b": b, "weight": weight, "z": z,
                "p": _sigmoid(z @ self.score + self.bias)}

    def predict(self, x: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """A score from 0 to 1 for each document."""
        return self._forward(x, passages)["p"]

    def fit(self, x: np.ndarray, passages: np.ndarray, labels: np.ndarray) -> "AttentionScorer":
        """Learns from documents labelled 0 or 1, both labels counting alike in total."""
        share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
        names = ("encode", "gate_a", "gate_b", "attend", "score", "bias")
        mean, square = {n: 0.0 for n in names}, {n: 0.0 for n in names}
        for step in range(1, _STEPS + 1):
            s = self._forward(x, passages)
            error = (s["p"] - labels) * share
            to_z = (error[:, None] * self.score)[s["owner"]]
            pull = (to_z * s["h"]).sum(1)
            to_logit = s["weight"] * (pull - np.add.reduceat(s["weight"] * pull, s["first"])[s["owner"]])
            to_gates = to_logit[:, None] * self.attend
            to_a, to_b = to_gates * s["b"] * (1 - s["a"] ** 2), to_gates * s["a"] * s["b"] * (1 - s["b"])
            to_h = to_z * s["weight"][:, None] + to_a @ self.gate_a.T + to_b @ self.gate_b.T
            slopes = {"encode": x.T @ (to_h * (1 - s["h"] ** 2)), "gate_a": s["h"].T @ to_a, "gate_b": s["h"].T @ to_b,
                      "attend": (s["a"] * s["b"]).T @ to_logit, "score": s["z"].T @ error, "bias": error.sum(keepdims=True)}
            for n in names:
                slope = slopes[n] + _DECAY * getattr(self, n)
                mean[n] = 0.9 * mean[n] + 0.1 * slope
                square[n] = 0.99 * square[n] + 0.01 * slope ** 2
                change = mean[n] / (1 - 0.9 ** step) / (np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-8)
                setattr(self, n, getattr(self, n) - _RATE * change)
        return self


def fit_scorer(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> AttentionScorer:
    """Fits a scorer on at most ``training_rows`` documents, half of them of either label if there
    are as many: those of ``labels`` (``doc_id, label``) with the lowest hashed ids. Rows with a
    null id or label are left out; without labelled documents every score is 0.5."""
    some = [labels.filter((F.col("label") == value) & F.col("doc_id").isNotNull())
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows // 2) for value in (0, 1)]
    chosen = documents.select("doc_id", "text").join(F.broadcast(some[0].unionByName(some[1])), "doc_id")

    def encode(batches):
        for batch in text_slices(batches):
            x, passages = passage_features(batch.column("text"))
            cuts = np.cumsum(passages)[:-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([own.astype("<f2").tobytes() for own in np.split(x, cuts)])],
                names=["doc_id", "label", "passages"])

    rows = (chosen.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.col("label").cast("int").alias("label"))
            .mapInArrow(encode, "doc_id bigint, label int, passages binary").collect())
    scorer = AttentionScorer()
    if not rows:
        return scorer
    rows.sort(key=lambda row: (row["doc_id"], row["label"], row["passages"]))
    own = [np.frombuffer(row["passages"], "<f2").reshape(-1, N_FEATURES) for row in rows]
    return scorer.fit(np.concatenate(own).astype(np.float32), np.array([len(x) for x in own]),
                      np.array([row["label"] for row in rows], float))


def score_documents(documents: DataFrame, scorer: AttentionScorer) -> DataFrame:
    """``doc_id, score`` for every row of ``documents``, repeated rows and null ids included; the
    higher the score, the likelier label 1. Null and empty texts get the score of no characters."""
    def judge(batches):
        for batch in text_slices(batches):
            score = scorer.predict(*passage_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64())], names=["doc_id", "score"])

    send_few_texts(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        judge, "doc_id bigint, score double")
