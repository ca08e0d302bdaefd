"""Corpus operators against brute force on small rows built here; texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airmesh.llm import class_ngrams
from airmesh.llm.class_ngrams import score_texts
from airmesh.llm.licenses import SIMILARITY, TemplateIndex, scan_licenses
from airmesh.llm.line_templates import drop_recurring_lines
from airmesh.llm.mixing import mix_sources, permuted, shard_draws, source_targets, taken_texts
from airmesh.llm.packing import pack_documents
from airmesh.llm.packing_plan import SequencePlan
from airmesh.llm.passage_classifier import fit_scorer, score_documents
from airmesh.llm.quality_rules import MEASURES, apply_rules
from airmesh.llm.range_coder import decode_stripe, encode_stripe
from airmesh.llm.simhash import simhash, simhash_groups
from airmesh.llm.token_files import read_token_files, write_token_files
from airmesh.llm.token_ids import TokenEncoder, default_tokenizer
from airmesh.llm.topk import top_inner_products

ODD_TEXTS = [None, "", " ", "a  b", "x \n y", "\n\n", " lead", "trail ", "a  b", "it's <|endoftext|> 12,5", "word " * 3000 + "end", "same", "same"]
SCHEMA = "doc_id bigint, text string, source string, word string, size int, n_chars int"


def documents(spark, texts, sources=("a", None, "b")):
    """Rows with extra columns named like the operators' own."""
    rows = [(i, t, sources[i % len(sources)], "extra", 1, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD_TEXTS).unionByName(spark.createDataFrame([(None, "no id", "a", None, None, None)], SCHEMA))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("ids", [[], [7], [0] * 5000, list(range(70_000)), random.Random(1).choices(range(2**32), k=3000)])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, "<u4")
    coded = encode_stripe(ids)
    assert (decode_stripe(coded["dictionary"], coded["payloads"], coded["checksums"], len(ids)) == ids).all()


def test_range_coder_finds_damage():
    coded = encode_stripe(np.arange(3000, dtype="<u4") % 50)
    coded["payloads"][1] = bytes([coded["payloads"][1][0] ^ 1]) + coded["payloads"][1][1:]
    with pytest.raises(ValueError):
        decode_stripe(coded["dictionary"], coded["payloads"], coded["checksums"], 3000)


def test_words_encode_like_whole_texts():
    encoder = TokenEncoder(default_tokenizer(), 2, remembered=3)
    texts = [t or "" for t in ODD_TEXTS]
    for _ in range(2):
        ids, sizes = encoder.encode(texts)
        assert [own.tolist() for own in np.split(ids, np.cumsum(sizes)[:-1])] == [ids_of(t) for t in texts]


def test_token_files_round_trip(spark, odd, empty, tmp_path):
    write_token_files(odd, str(tmp_path / "odd"), default_tokenizer(), 2, stripe_ids=50)
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in read_token_files(spark, str(tmp_path / "odd")).collect()}
    start = 0
    for doc_id, text in [(None, "no id"), *enumerate(ODD_TEXTS)]:
        ids = ids_of(text)
        assert got.pop(doc_id) == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert not got
    write_token_files(empty, str(tmp_path / "empty"), default_tokenizer(), 2)
    assert read_token_files(spark, str(tmp_path / "empty")).count() == 0


def test_packing_fills_sequences_without_gaps(odd, empty):
    rows = pack_documents(odd, default_tokenizer(), 2, 64).collect()
    places, pieces = {}, {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = np.array(ids_of(text), "<u4")
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids) and all(r.length == 64 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    assert pack_documents(empty, default_tokenizer(), 2, 64).count() == 0


def test_packing_plan_is_close_to_the_bound():
    rng = random.Random(2)
    items = [min(1024, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000)]
    assert SequencePlan(dict(Counter(items)), 1024).n_sequences <= 1.01 * sum(items) / 1024


def test_mixing_targets_and_permutations():
    sizes = {"a": 100, "b": 1000, None: 400}
    targets = source_targets(sizes, lambda i: (3, 1, 2)[i % 3], 1.5, 2)
    assert targets["a"] == 200 and targets[None] == 800 and targets["b"] == pytest.approx(1250)
    for n in (1, 2, 5, 1000):
        assert sorted(permuted(np.arange(n), np.full(n, n), np.full(n, 9))) == list(range(n))
    quotas = np.array([5, 0, 1000])
    assert (shard_draws(quotas, 7, 1).sum(0) == quotas).all()


def test_mixture_takes_what_it_says(spark, odd, empty):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(0, 300))) for _ in range(90)]
    mixed = mix_sources(documents(spark, texts), lambda i: (3, 1, 2)[i % 3], 1.5, 2, 8)
    rows = mixed.collect()
    taken = {r.doc_id: sum(s.words for s in r.mix_spans or []) for r in rows}
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert sum(taken[r.doc_id] for r in own) == pytest.approx(own[0].mix_target, rel=0.02)
    assert all(taken[r.doc_id] <= 2 * r.mix_size == 2 * len(texts[r.doc_id].split()) for r in rows)
    words = Counter()
    for r in taken_texts(mixed).collect():
        words[r.doc_id] += len(r.text.split())
        assert r.n_chars == len(r.text)
    assert all(words[i] == n for i, n in taken.items())
    own_names = ["before", "mix_source", "mix_bucket", "mix_begins", "given", "block"]
    crowded = mix_sources(odd.withColumns({c: F.lit(c) for c in own_names}), lambda i: 1, 1.5, 2, 8).collect()
    assert len(crowded) == len(ODD_TEXTS) + 1 and all(r[c] == c for r in crowded for c in own_names)
    assert taken_texts(mix_sources(empty, lambda i: 1, 1.5, 2, 8)).count() == 0


def test_language_model_counts_and_beats_word_frequencies(spark, odd, empty):
    rng = random.Random(5)
    words = [["ba", "be", "bi", "bo"], ["tak", "tek", "tik", "tok"]]
    texts = [" ".join(rng.choice(words[(i + j) % 2]) for j in range(60)) for i in range(60)]
    rows = score_texts(documents(spark, texts), F.col("doc_id") % 5 != 0, classes=4).collect()
    held_out = [r for r in rows if r.doc_id % 5 == 0]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)
    assert all(r.n_tokens == r.n_known == 61 and r.train_tokens == 48 * 61 for r in rows)
    assert score_texts(odd, F.col("doc_id") > 3).count() == len(ODD_TEXTS) + 1
    assert score_texts(empty, F.lit(True)).count() == 0


def turns(rng, n_texts, length=30):
    """Texts in which two frequent words take turns, each followed by words of its own: a frequent
    one, and rarer ones that are spelt no differently from those of the other."""
    follow = {"the": ["cat"] * 8 + [f"{a}{b}xx" for a in "bcdfgh" for b in "ae"],
              "of": ["dogs"] * 8 + [f"{a}{b}xx" for a in "bcdfgh" for b in "io"]}
    return [" ".join(f"{first} {rng.choice(follow[first])}" for _ in range(length // 2) for first in follow) for _ in range(n_texts)]


def test_word_frequencies_match_counting(spark):
    texts = [*ODD_TEXTS, *turns(random.Random(3), 20), "Never SEEN before", "never seen"]
    def tokens(i):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (texts[i] or "").lower()), " "]
    counts = Counter(t for i in range(len(texts)) if i % 3 for t in tokens(i))
    spread = np.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    for r in score_texts(documents(spark, texts), F.col("doc_id") % 3 != 0, classes=4).collect():
        own = tokens(r.doc_id)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), sum(counts.values()))
        assert r.base_score == pytest.approx(sum(np.log10(counts[t] + 0.1) - spread for t in own))


def test_rarer_words_find_their_own_class(spark, monkeypatch):
    docs = documents(spark, [*turns(random.Random(5), 60), "unseen words only", None])

    def scores(**settings):
        return {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 5 != 0, classes=6, **settings).collect()}

    monkeypatch.setattr(class_ngrams, "CLUSTERED_SHARE", 0.1)
    carried = scores()
    by_ending = scores(own_count=10**9)
    assert sum(carried[i] for i in range(0, 60, 5)) > 0.95 * sum(by_ending[i] for i in range(0, 60, 5))
    monkeypatch.setattr(class_ngrams, "CARRIED_SHARE", 0.1)
    assert scores() == pytest.approx(carried)


def test_class_model_is_a_distribution(spark, monkeypatch):
    monkeypatch.setattr(class_ngrams, "CLUSTERED_SHARE", 0.1)
    texts = turns(random.Random(6), 30, 20)
    words = sorted({w for t in texts for w in t.split()})
    docs = documents(spark, texts + ["", *words])
    score = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 30, classes=4).collect()}
    # A text of one word has the probability of that word after an end token, times that of the end.
    assert 10 ** score[30] + sum(10 ** score[31 + i] for i in range(len(words))) < 1


def test_quality_measures_and_verdicts(spark, odd, empty):
    rng = random.Random(6)
    clean = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))
    texts = [clean, clean + " #" * 40, "too short", "one two three " * 40, clean.upper()]
    assert [r.rejected_by for r in apply_rules(documents(spark, texts)).orderBy("doc_id").collect()][0] is None
    for r in apply_rules(odd, measures=MEASURES).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = list(zip(words, words[1:], words[2:]))
        repeated = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in (i, i + 1, i + 2)} if len(words) < 50 else None
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words)) and r.rejected_by
        assert repeated is None or r.n_repeat_words == len(repeated)
    assert apply_rules(documents(spark, texts)).filter("rejected_by is null").count() == 1
    assert apply_rules(empty, measures=MEASURES).count() == 0


def test_simhash_groups_match_all_pairs(spark, odd, empty):
    rng = random.Random(7)
    base = [" ".join(rng.choices("abcdefghij", k=400)) for _ in range(12)]
    texts = [t[:2 * k] + "z" + t[2 * k + 1:] for t in base for k in range(12)] + [None, "", base[0]]
    marks = np.array([simhash(t, 3) for t in texts], np.uint64)
    lowest = list(range(len(texts)))
    for _ in range(len(texts)):
        near = np.bitwise_count(marks[:, None] ^ marks[None]) <= 2
        lowest = [min(lowest[j] for j in np.flatnonzero(row)) for row in near]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(documents(spark, texts), 3, 2).collect()}
    assert got == {i: (f"{int(marks[i]):016x}", lowest[i]) for i in range(len(texts))}
    assert simhash_groups(odd, 3, 2).count() == len(ODD_TEXTS) + 1 and simhash_groups(empty, 3, 2).count() == 0


def test_recurring_lines_stay_once(spark, odd, empty):
    shared = "this passage stands in many documents and nobody wrote it for any of them"
    texts = [f"first own line\n{shared}\nlast own line", f"other words here\n{shared}", f"{shared}",
             "visited 12 times since 2019 by readers", "visited 7 times since 2021 by readers", "first different line"]
    got = [r.text for r in drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [texts[0], "other words here", "", texts[3], "", texts[5]]
    rest = {r.doc_id: r.text for r in drop_recurring_lines(odd).collect()}
    assert rest[0] is None and rest[5] == "\n\n" and (rest[11], rest[12]) == ("same", "")
    assert drop_recurring_lines(empty).count() == 0


def test_lines_of_other_texts_under_one_id_stay(spark):
    rows = [(1, "a shared line\nfirst"), (None, "a shared line\nsecond"), (None, "unique text\nthird"), (7, "a shared line\nx"), (7, "only here\ny")]
    got = {r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {rows[0][1], "second", rows[2][1], "x", rows[4][1]}


def test_classifier_separates_labels_and_scores_odd_texts(spark, odd, empty):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) + ("" if i % 2 else "###") for _ in range(300)) for i in range(60)]
    docs = documents(spark, texts)
    labels = docs.filter("doc_id < 40").select("doc_id", (F.col("doc_id") % 2).alias("label"))
    scorer = fit_scorer(docs, labels)
    assert all((r.score > 0.7) == (r.doc_id % 2 == 1) for r in score_documents(docs, scorer).collect())
    assert all(0 <= r.score <= 1 for r in score_documents(odd, scorer).collect())
    assert score_documents(empty, fit_scorer(docs, labels.limit(0))).count() == 0


def test_licenses_come_from_notices_or_directories(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "plain text about nothing"), ("a/b/LICENSE.txt", "All rights reserved."),
             ("a/y.py", "# Licensed under the Apache License, Version 2.0\ncode"), ("z.py", None), (None, "Released under the MIT License."), ("a/y2.py", "")]
    got = {r.path: (r.license, r.license_path) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["a/b/c/x.py"] == ("LicenseRef-All-Rights-Reserved", "a/b/LICENSE.txt") and got["a/y.py"] == ("Apache-2.0", None)
    assert got["z.py"] == (None, None) and got[None] == ("MIT", None) and got["a/y2.py"] == ("MIT", "a/LICENSE")


@pytest.mark.parametrize("notice, license", [
    ("GNU General Public License, version 2", "GPL-2.0"), ("GNU Affero General Public License, version 3", "AGPL-3.0"),
    ("Licensed under CC BY 4.0", "CC-BY-4.0"), ("Eclipse Public License, Version 2.0", "EPL-2.0"), ("SPDX-License-Identifier: MIT", "MIT"),
    ("GNU Library General Public License, version 2", "LGPL-2.0"), ("Released under the MIT License by its authors", "MIT"),
    ("Licensed under GPLv2+", "GPL-2.0-or-later"), ("Sun Public License, Version 1.0", None),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted\nRedistributions in binary form must "
     "reproduce the notice", "BSD-2-Clause")])
def test_notices_name_their_own_licence(notice, license):
    assert TemplateIndex().find(notice, SIMILARITY)[0] == license


def test_top_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(0, 0.2, (400, 16)).round(1)
    rows = [(i, [float(x) for x in v], "extra") for i, v in enumerate(vectors)]
    rows += [(1000, None, ""), (1100, [None] * 16, ""), (1200, [float("nan")] * 16, ""), (1300, [], "")]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, vector string")
    whole = np.floor(vectors * 1024).astype(int)
    want = []
    for q in range(0, 400, 100):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        want += [(q, k + 1, i, scores[i]) for k, i in enumerate(order)]
    got = top_inner_products(frame, F.col("vec_id") % 100 == 0, 10, 1024, block_rows=90).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert top_inner_products(frame.limit(0), F.lit(True), 10, 1024).count() == 0
