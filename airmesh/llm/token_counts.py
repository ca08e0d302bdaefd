"""Counts the tokens of texts under a byte-pair vocabulary without making the tokens.

Merging starts from single characters. The adjacent pair that ranks first joins, then the next,
until no pair is in the vocabulary; every merge leaves one symbol less, so the count is the number
of characters (of bytes for characters that the vocabulary lacks) minus the number of merges.

No piece of the vocabulary reaches over the start of a word or over a line break. Lines are split
into words, the distinct words of a slice of texts are looked up once, and a worker merges a word
only if it hasn't met it lately.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from airmesh.llm.token_files import send_few_texts, text_slices
from airmesh.llm.word_arrays import numbered

_REMEMBERED_WORDS = 400_000
_LONG_WORD = 64
_SPACE = "▁"
_WORD = re.compile(" *[^ ]+| +")


class TokenCounter:
    """Token counts for one vocabulary file.

    The file must leave texts as they are (but for the space it puts in front), spell characters it
    lacks as bytes, and have no pieces with spaces after other characters or with line breaks.
    """

    def __init__(self, tokenizer_path: str):
        model = SentencePieceProcessor(model_file=tokenizer_path)
        ids = range(model.get_piece_size())
        pieces = {model.id_to_piece(i).replace(_SPACE, " "): -model.get_score(i) for i in ids
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        if (model.normalize("ﬁ  x ") != "▁ﬁ▁▁x▁" or not any(map(model.is_byte, ids))
                or any("\n" in p or " " in p.lstrip(" ") for p in pieces)):
            raise ValueError("the vocabulary joins words or lines, or changes texts")
        self._rank = pieces
        self._neighbours = {pair for p in pieces for pair in zip(p, p[1:])}
        self.word_tokens = lru_cache(_REMEMBERED_WORDS)(self._word_tokens)

    def _word_tokens(self, word: str) -> int:
        """Tokens of a word with the spaces in front of it. Two characters that stand next to each
        other in no piece never join, so long words are cut there first."""
        if len(word) <= _LONG_WORD:
            return self._merged(word)
        total = begin = 0
        for i, pair in enumerate(zip(word, word[1:]), 1):
            if pair not in self._neighbours:
                total += self._merged(word[begin:i])
                begin = i
        return total + self._merged(word[begin:])

    def _merged(self, word: str) -> int:
        rank, n = self._rank, len(word)
        symbols = list(word)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        waiting = []
        for i in range(n - 1):
            order = rank.get(word[i:i + 2])
            if order is not None:
                waiting.append((order, i, 2))
        heapify(waiting)
        merges = 0
        while waiting:
            _, i, size = heappop(waiting)
            own, j = symbols[i], right[i]
            if not own or j >= n or len(own) + len(symbols[j]) != size:
                continue
            symbols[i], symbols[j] = own + symbols[j], ""
            merges += 1
            after = right[i] = right[j]
            if after < n:
                left[after] = i
                order = rank.get(symbols[i] + symbols[after])
                if order is not None:
                    heappush(waiting, (order, i, size + len(symbols[after])))
            before = left[i]
            if before >= 0:
                order = rank.get(symbols[before] + symbols[i])
                if order is not None:
                    heappush(waiting, (order, before, size + len(symbols[before])))
        return sum(1 if c in rank else len(c.encode()) for c in word) - merges

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of every text; nulls count as empty."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), _SPACE, " ")
        split = pc.split_pattern(texts, "\n")
        lines, n_lines = split.flatten(), pc.list_value_length(split).to_numpy(zero_copy_only=False)
        text_of = np.repeat(np.arange(len(texts)), n_lines)
        opens = np.zeros(len(lines), bool)
        opens[(np.cumsum(n_lines) - n_lines)] = pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)

        words = pc.split_pattern(lines, " ")
        sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        codes, names = numbered(words.flatten())
        firsts = np.cumsum(sizes) - sizes
        after_space = np.ones(len(codes), bool)
        after_space[firsts] = opens
        empty = pc.equal(pc.binary_length(names), 0).to_numpy(zero_copy_only=False)[codes]
        odd = np.logical_or.reduceat(empty, firsts) if len(codes) else np.zeros(0, bool)

        names, found = names.to_pylist(), np.zeros((2, len(names)), np.int64)
        for spaced in (0, 1):
            for code in np.unique(codes[(after_space == spaced) & ~empty]).tolist():
                found[spaced, code] = self.word_tokens(" " + names[code] if spaced else names[code])
        per_line = np.add.reduceat(found[after_space.astype(int), codes], firsts) if len(codes) else np.zeros(0, np.int64)
        for i in np.flatnonzero(odd).tolist():
            line = (" " if opens[i] else "") + lines[i].as_py()
            per_line[i] = sum(self.word_tokens(m.group()) for m in _WORD.finditer(line))
        return np.bincount(text_of, per_line, len(texts)).astype(np.int64) + n_lines - 1


@lru_cache(maxsize=2)
def counter(tokenizer_path: str) -> TokenCounter:
    """One counter per Python worker, kept from task to task."""
    return TokenCounter(tokenizer_path)


def default_pieces() -> str:
    """The word-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``documents`` (``doc_id, text``).

    Null and empty texts have no tokens. Begin and end tokens are not counted, and their strings
    inside texts are ordinary text. Repeated rows and null ids stay, other columns are ignored, an
    empty table gives no rows. Texts are counted whole; one of many million characters takes memory
    of some times its length.
    """
    def count(batches):
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("n_bytes"), pa.array(counter(tokenizer_path).count(batch.column("text")))],
                names=["doc_id", "n_bytes", "n_tokens"])

    send_few_texts(documents.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.octet_length(text).cast("bigint").alias("n_bytes"),
                               text.alias("text")).mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
