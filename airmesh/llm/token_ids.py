"""Token ids of whole texts, with every distinct part of a word encoded once per Python worker.

Byte-level tokenizers split a text in front of each single space, and between a letter and a
punctuation mark, before they merge anything, so the ids of a text are the ids of such parts put
together. Parts repeat, so the tokenizer only sees those that the worker has not met lately. Texts in
which white space touches a space or that spell out a special token, and tokenizers of any other
kind, are encoded whole.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airmesh.llm.word_arrays import numbered

_REMEMBERED_PARTS = 150_000
_JOINED_PARTS = 2000
# Stands between parts while a text is split; texts that hold it are encoded whole.
_CUT = "\x1f"
_WORD_END = r"([A-Za-z])([!-/:-@\[-`{-~])"
_SPACE = "\u0120"


class _Codes(dict):
    """Numbers the parts of texts; those it has not seen get the next number and wait in ``new``."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, part):
        self[part] = code = len(self)
        self.new.append(part)
        return code


class TokenEncoder:
    """Encodes texts with one tokenizer file and closes each with ``end_id``."""

    def __init__(self, tokenizer_path: str, end_id: int, remembered: int = _REMEMBERED_PARTS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._in_parts = (type(self._tokenizer.pre_tokenizer).__name__ == "ByteLevel" and self._tokenizer.normalizer is None
                          and self._encode(["ab, b's"])[0] == [i for ids in self._encode(["ab", ",", " b", "'s"]) for i in ids]
                          and self._merge(_SPACE + "ab") == self._encode([" ab"])[0])
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._opens_part = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._opens_part[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True
        self._whole = [_CUT, *(token.content for token in self._tokenizer.get_added_tokens_decoder().values())]
        self._end_id, self._remembered = end_id, remembered
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merge(self, letters: str) -> list[int]:
        """Ids of a part that needs no splitting, from the tokenizer's model alone."""
        return [token.id for token in self._tokenizer.model.tokenize(letters)]

    def _forget(self) -> None:
        self._codes = _Codes()
        self._flat = array("I")
        self._starts, self._sizes, self._unsafe = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def _learn(self) -> None:
        """Encodes the parts met for the first time. Parts with white space at an end are unsafe: the
        tokenizer would join it with the space beside it."""
        new, self._codes.new = self._codes.new, []
        unsafe = np.zeros(len(new), bool)
        starts, sizes = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        spaced, bare = [], []
        for i, part in enumerate(new):
            word = part[1:] if part[:1] == " " else part
            if word.isascii() and word.isalpha():
                own = self._merge(_SPACE + word if word is not part else word)
                starts[i], sizes[i] = len(self._flat), len(own)
                self._flat.extend(own)
            elif word is part:
                unsafe[i] = word != word.rstrip()
                bare.append(i)
            elif not word or word != word.strip():
                unsafe[i] = True
            else:
                spaced.append(i)
        for i, own in zip(bare, self._encode([new[i] for i in bare])):
            starts[i], sizes[i] = len(self._flat), len(own)
            self._flat.extend(own)
        for a in range(0, len(spaced), _JOINED_PARTS):
            some = spaced[a:a + _JOINED_PARTS]
            joined = np.array(self._encode(["".join([new[i] for i in some])])[0], np.uint32)
            begins = np.flatnonzero(self._opens_part[joined])
            if len(begins) != len(some):
                raise ValueError("the tokenizer does not split a text in front of every space")
            starts[some], sizes[some] = len(self._flat) + begins, np.diff(begins, append=len(joined))
            self._flat.frombytes(joined.tobytes())
        self._starts = np.concatenate([self._starts, starts])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._unsafe = np.concatenate([self._unsafe, unsafe])

    def encode(self, texts: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text, end ids included. Null texts
        count as empty."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())).cast(pa.large_string()).fill_null("")
        if not len(texts):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        if not self._in_parts:
            own = [np.array(ids + [self._end_id], np.uint32) for ids in self._encode(texts.to_pylist())]
            return np.concatenate(own), np.array([len(ids) for ids in own])
        if len(self._codes) > self._remembered:
            self._forget()
        cut = pc.replace_substring_regex(pc.replace_substring(texts, " ", _CUT + " "), _WORD_END, "\\1" + _CUT + "\\2")
        parts = pc.split_pattern(cut, _CUT)
        counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        local, names = numbered(parts.flatten())
        codes = np.fromiter(map(self._codes.__getitem__, names.to_pylist()), np.int64, len(names))
        if self._codes.new:
            self._learn()
        codes = codes[local]
        firsts = np.cumsum(counts) - counts
        sizes = self._sizes[codes]
        lengths = np.add.reduceat(sizes, firsts) + 1
        # Every id comes from its part's place in the flat list, and the last place of a text is its end id.
        ends = np.cumsum(lengths)
        text_of = np.repeat(np.arange(len(counts)), counts)
        shift = self._starts[codes] - (np.cumsum(sizes) - sizes)
        flat = np.frombuffer(self._flat, np.uint32) if len(self._flat) else np.zeros(0, np.uint32)
        ids = np.full(ends[-1], self._end_id, np.uint32)
        within = np.ones(len(ids), bool)
        within[ends - 1] = False
        ids[within] = flat[np.arange(sizes.sum()) + np.repeat(shift, sizes)]
        odd = np.zeros(len(counts), bool)
        odd[text_of[self._unsafe[codes]]] = True
        for token in self._whole:
            odd |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        whole = np.flatnonzero(odd)
        del flat
        if not len(whole):
            return ids, lengths
        own = np.split(ids, ends[:-1])
        for i, replaced in zip(whole, self._encode(texts.take(pa.array(whole)).to_pylist())):
            own[i] = np.array(replaced + [self._end_id], np.uint32)
        return np.concatenate(own), np.array([len(x) for x in own])


@lru_cache(maxsize=2)
def encoder(tokenizer_path: str, end_id: int) -> TokenEncoder:
    """One encoder per Python worker, kept from task to task."""
    return TokenEncoder(tokenizer_path, end_id)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
