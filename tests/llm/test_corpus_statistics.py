"""Token counts, importance resampling and collocations against the tokenizer library and plain
Python on small rows; the texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from airmesh.compare import diff
from airmesh.llm import collocations as phrases
from airmesh.llm.collocations import collocations, cut_score
from airmesh.llm.importance_resampling import crc32_of_each, resample_documents
from airmesh.llm.token_counts import TokenCounter, count_tokens, default_pieces

ODD_TEXTS = [None, "", " ", "\n", " \n\n ", "a  b ", "▁x▁▁ y", "\x00a", "<s>hi</s> <unk> <0x0A>", "漢字かな交じり文 " * 30,
             "é\r\n\t x", "ab" * 5000, "word " * 60_000 + "end", "SAME words, same words. Same", "SAME words, same words. Same"]
# Extra columns named like those the operators make.
SCHEMA = "doc_id bigint, text string, lang string, weight string, n int, words string, rank int"


def rows_of(texts):
    return [(i, t, ("en", None, "")[i % 3], "extra", 1, "extra", 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([*rows_of(ODD_TEXTS), (None, "no id at all", "en", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(spark, odd, empty):
    library = SentencePieceProcessor(model_file=default_pieces())
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(odd, default_pieces(), 4096).collect()}
    for i, text in [*enumerate(ODD_TEXTS), (None, "no id at all")]:
        n = len(library.encode(text or ""))
        assert got[i] == (len((text or "").encode()), n, n > 4096)
    assert count_tokens(empty, default_pieces(), 4096).collect() == []


def test_token_counts_of_random_texts():
    draw = random.Random(3)
    texts = ["".join(draw.choices(" \n▁abcthe.,\r\t漢é😀<>s/ 0", k=draw.randint(1, 300))) for _ in range(1500)]
    library = SentencePieceProcessor(model_file=default_pieces())
    assert TokenCounter(default_pieces()).count(pa.array(texts)).tolist() == [len(ids) for ids in library.encode(texts)]


def test_checksums_by_columns():
    values = ["", "a", "bc", "é漢", "x" * 511, "x" * 512, "y" * 513, "z" * 5000, "bc"]
    assert crc32_of_each(pa.array(values)).tolist() == [zlib.crc32(v.encode()) for v in values]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def resampled(documents, target, longest, buckets, min_words, percent, seed):
    """The same draw, one word at a time."""
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % buckets
                            for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    raw, wanted = Counter(), Counter()
    for _, text in documents:
        raw.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    total, target_total = sum(raw.values()), sum(wanted.values())
    rows = []
    for i, text in documents:
        n_words, own = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (total + buckets) / ((raw[b] + 1) * (target_total + buckets)))) for b in own)
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, n_words, len(own), weight, weight + noise, None])
    entrants = sorted((r for r in rows if r[0] is not None and r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    for place, row in enumerate(entrants[:percent * len(entrants) // 100], 1):
        row[5] = place
    return rows


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_one_word_at_a_time(spark, odd, empty, longest):
    draw = random.Random(longest)
    texts = [" ".join(draw.choices("one Two three, four-five été 7 the a".split(), k=draw.randint(0, 12))) for _ in range(300)]
    target = ["two three été", None, "seven the"]
    documents = odd.unionByName(spark.createDataFrame([(100 + i, *r[1:]) for i, r in enumerate(rows_of(texts))], SCHEMA))
    settings = dict(longest=longest, buckets=97, min_words=3, percent=30, seed=5)
    got = resample_documents(documents, spark.createDataFrame([(t,) for t in target], "text string"), **settings).collect()
    plain = [(None, "no id at all"), *enumerate(ODD_TEXTS), *((100 + i, t) for i, t in enumerate(texts))]
    assert not diff(got, resampled(plain, target, **settings))
    assert resample_documents(empty, empty).collect() == []
    assert resample_documents(odd, empty, min_words=10**6).filter("rank is not null").collect() == []


def phrases_by_counting(rows, longest, min_count, part_of_longer, top):
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= part_of_longer * own[p[i:i + k]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.mark.parametrize("part_of_longer", [100, 60])
def test_collocations_match_counting_all_phrases(spark, odd, empty, part_of_longer):
    draw = random.Random(7)
    texts = [" ".join(draw.choices(["New York", "new york city", "the", "a\tb.", "x,", "é", "the the", "\x01 z"], k=draw.randint(0, 30))) for _ in range(200)]
    documents = odd.unionByName(spark.createDataFrame(rows_of(texts), SCHEMA))
    settings = dict(longest=4, min_count=5, part_of_longer=part_of_longer, top=25)
    got = collocations(documents, **settings).collect()
    plain = [(r[1], r[2]) for r in rows_of(ODD_TEXTS) + rows_of(texts)] + [("no id at all", "en")]
    assert got and not diff(got, phrases_by_counting(plain, **settings))
    assert collocations(empty).collect() == []


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_rare_pairs_are_not_counted_by_name(spark, monkeypatch, longest):
    draw = random.Random(8)
    rows = [(" ".join(draw.choices("abcdefghijklmnopqrst", k=20)) + draw.choice([" new york", ". x", ""]), draw.choice(["en", None])) for _ in range(100)]
    counted, count = [], phrases.count_phrases
    monkeypatch.setattr(phrases, "count_phrases", lambda *args: counted.append(count(*args)) or counted[-1])
    settings = dict(longest=longest, min_count=12, part_of_longer=100, top=25)
    got = collocations(spark.createDataFrame([*rows, (None, "en"), ("", None)], "text string, lang string"), **settings).collect()
    assert not diff(got, phrases_by_counting(rows, **settings)) and bool(got) == (longest > 1)
    pairs = [r.n for df in counted for r in df.filter("words = 2").collect()]
    assert all(n >= 12 for n in pairs) and bool(pairs) == (longest > 1)


def test_scores_past_64_bits(spark):
    a, total, left, right = 9 * 10**12, 10**13, 9 * 10**12, 9 * 10**12 + 1
    counts = spark.createDataFrame([(a, total, left, right)], "a bigint, total bigint, l bigint, r bigint")
    assert counts.select(cut_score("a", "total", "l", "r")).first()[0] == 1000 * a * total // (left * right)
