"""Rule-based quality filter that runs its rules as a short-circuit cascade.

A rule looks at one measure of a text and says whether to reject it. Rules differ in cost (the
number of characters is free, repeated passages are not) and in how often they reject. Both are
estimated on a sample, and the rules run in the order of rejections per second, so most bad texts
leave after a cheap look. A text is kept if no rule rejects it: the order changes the time
taken, never the verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airmesh.llm.token_files import send_few_texts

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"
_SAMPLE_CHARS = 100_000


class Measures:
    """Measures of one text, each computed when first asked for. Words are runs of characters
    other than ASCII white space; null counts as an empty text."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, _SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.text.split("\n") if line.strip(_SPACES)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a run of three words that the text holds twice or more."""
        runs = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(runs)
        if len(counts) == len(runs):
            return 0
        covered, end = 0, 0
        for i, run in enumerate(runs):
            if counts[run] > 1:
                covered += i + 3 - max(i, end)
                end = i + 3
        return covered

    @cached_property
    def n_capital_letters(self) -> int:
        return sum(map(str.isupper, self.text))

    @cached_property
    def n_letters(self) -> int:
        return sum(map(str.isalpha, self.text))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


RULES = (
    Rule("too_short", lambda m: m.n_words < 50),
    Rule("repetitive", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("odd_word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > (m.text.count("\n") + 1)),
    Rule("capitals", lambda m: 2 * m.n_capital_letters > m.n_letters),
    Rule("few_letters", lambda m: 2 * m.n_letters < m.word_chars),
)


def order_rules(rules: tuple[Rule, ...], texts: list[str | None]) -> tuple[Rule, ...]:
    """The rules by estimated rejections per second on ``texts``, best first."""
    value = {}
    for rule in rules:
        start = time.perf_counter()
        rejected = sum(rule.rejects(Measures(text)) for text in texts)
        value[rule.name] = rejected / max(time.perf_counter() - start, 1e-9)
    return tuple(sorted(rules, key=lambda rule: -value[rule.name]))


def apply_rules(documents: DataFrame, rules: tuple[Rule, ...] = RULES, measures: tuple[str, ...] = (),
                sample_rows: int = 200) -> DataFrame:
    """The columns of ``documents`` and ``rejected_by``: the first rule of the cascade that
    rejects the row's ``text``, null if it is kept.

    ``measures`` names measures to return as columns for every row, rejected or not. Costs are
    estimated on ``sample_rows`` texts of up to 100,000 characters. A null text is an empty one;
    existing columns of the added names are replaced; repeated rows get equal verdicts.
    """
    documents = documents.drop("rejected_by", *measures)
    send_few_texts(documents.sparkSession)
    sample = documents.filter(F.length("text") <= _SAMPLE_CHARS).select("text").take(sample_rows)
    cascade = order_rules(rules, [row["text"] for row in sample])

    def judge(batches):
        for batch in batches:
            verdicts, values = [], []
            for text in batch.column("text").to_pylist():
                own = Measures(text)
                verdicts.append(next((rule.name for rule in cascade if rule.rejects(own)), None))
                values.append([getattr(own, name) for name in measures])
            added = [pa.array(column, pa.int64()) for column in zip(*values)] if values else [pa.array([], pa.int64())] * len(measures)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(verdicts, pa.string()), *added],
                                             names=[*batch.schema.names, "rejected_by", *measures])

    schema = T.StructType([*documents.schema.fields, T.StructField("rejected_by", T.StringType()),
                           *(T.StructField(name, T.LongType()) for name in measures)])
    return documents.mapInArrow(judge, schema)
