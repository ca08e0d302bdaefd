"""Adaptive context-mixing range coder for token ids.

A stripe of ids is cut into blocks of equal length. Every block is coded from a fresh state, so
blocks decode independently; all blocks of a stripe advance together, one id per step, which
turns each step into a few numpy operations over all blocks.

The prediction for the next id mixes three orders:

* order 2: the id that last followed the previous two ids;
* order 1: the id that last followed the previous id;
* order 0: how often ids of each frequency class have occurred in the block so far. The stripe
  lists its ids by falling frequency; class k holds the 2**k ids from place 2**k on. The shares
  of the classes are renewed every 16 ids.

The weights of orders 2 and 1 follow how often each was right in the block. The mixture drives a
range coder with 64-bit state that writes 16-bit words.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

BLOCK_IDS = 1024
_SLOTS = 512
_CHOICE_BITS, _CLASS_BITS = 12, 14
_RIGHT, _WRONG, _RATE = 4000, 64, 5
_RENEW, _GAIN = 16, 24
_LEAST_WIDTH = 32
_FULL = np.uint64(1 << 48)
_WORD, _TOP = np.uint64(16), np.uint64(48)
_CHOICE, _CLASS = np.uint64(_CHOICE_BITS), np.uint64(_CLASS_BITS)


class _Mixture:
    """Predictions and adaptive weights of ``n`` blocks that advance together."""

    def __init__(self, n: int, n_ranks: int):
        self.n, self.lanes = n, np.arange(n)
        self.slots = self.lanes * _SLOTS
        slot_type = np.uint16 if n_ranks <= 1 << 16 else np.int32
        self.next1, self.next2 = np.zeros(n * _SLOTS, slot_type), np.zeros(n * _SLOTS, slot_type)
        self.at1, self.at2 = self.slots.copy(), self.slots.copy()
        self.weight1, self.weight2 = np.full(n, 1024, np.int32), np.full(n, 1024, np.int32)
        self.last = np.zeros(n, np.int64)
        self.classes = max(1, int(n_ranks).bit_length())
        self.seen = np.ones((self.classes, n), np.int32)
        self.recent = np.empty((_RENEW, n), np.int8)
        self.steps = 0
        self._renew()

    def _renew(self) -> None:
        """Interval bounds of the classes, one row per bound, from what each block has seen."""
        room = (1 << _CLASS_BITS) - self.classes * _LEAST_WIDTH
        total = self.classes + self.steps * _GAIN
        bounds = np.zeros((self.classes + 1, self.n), np.int32)
        np.cumsum(self.seen, axis=0, out=bounds[1:])
        bounds = (bounds * np.float32(room / total)).astype(np.int32)
        bounds += np.arange(self.classes + 1, dtype=np.int32)[:, None] * _LEAST_WIDTH
        bounds[-1] = 1 << _CLASS_BITS
        self.bounds, self.flat_bounds = bounds, bounds.reshape(-1).astype(np.uint64)

    def predict(self) -> None:
        """Sets the predicted ranks ``guess2`` and ``guess1`` and the shares of the three orders."""
        self.guess2, self.guess1 = self.next2.take(self.at2), self.next1.take(self.at1)
        rest = (1 << _CHOICE_BITS) - self.weight2
        share1 = rest * self.weight1 >> _CHOICE_BITS
        self.share2, self.share1, self.share0 = (x.astype(np.uint64) for x in (self.weight2, share1, rest - share1))

    def update(self, rank: np.ndarray, kind: np.ndarray) -> None:
        """Learns the coded ``rank``: its class, which order was right, and what followed what."""
        self.weight2 += (self.guess2 == rank) * np.int32(_RIGHT - _WRONG) + _WRONG - self.weight2 >> _RATE
        self.weight1 += (self.guess1 == rank) * np.int32(_RIGHT - _WRONG) + _WRONG - self.weight1 >> _RATE
        self.next2[self.at2] = rank
        self.next1[self.at1] = rank
        self.at1 = (rank & _SLOTS - 1) + self.slots
        self.at2 = (rank * 40503 + self.last >> 4 & _SLOTS - 1) + self.slots
        self.last = rank * 30011
        self.recent[self.steps % _RENEW] = kind
        self.steps += 1
        if self.steps % _RENEW == 0:
            for k in range(self.classes):
                self.seen[k] += (self.recent == k).sum(0, dtype=np.int8) * np.int32(_GAIN)
            self._renew()


def _classes_of(n_ranks: int) -> np.ndarray:
    return (np.frexp(np.arange(1, n_ranks + 1, dtype=np.float64))[1] - 1).astype(np.int8)


def encode_stripe(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> dict:
    """Codes unsigned 32-bit ``ids``; an empty array gives no blocks.

    Returns ``dictionary`` (ids by falling frequency), and per block ``payloads`` and
    ``checksums`` (crc32 of the block's ids as little-endian unsigned 32-bit integers).
    """
    ids = np.ascontiguousarray(ids, "<u4")
    if not len(ids):
        return {"dictionary": b"", "payloads": [], "checksums": []}
    coded = pa.array(ids).dictionary_encode()
    distinct, inverse = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    order = np.argsort(-np.bincount(inverse), kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    n, steps = -(-len(ids) // block_ids), min(block_ids, len(ids))
    ranks = np.zeros((n, steps), np.int64)
    ranks.reshape(-1)[: len(ids)] = place[inverse]
    ranks = np.ascontiguousarray(ranks.T)
    classes = _classes_of(len(distinct))

    model = _Mixture(n, len(distinct))
    low, width = np.zeros(n, np.uint64), np.full(n, (1 << 64) - 1, np.uint64)
    cap = 3 * steps + 5
    words, used = np.zeros(n * cap, np.uint16), model.lanes * cap + 1
    for rank in ranks:
        model.predict()
        kind = classes.take(rank)
        hit2 = model.guess2 == rank
        known = hit2 | (model.guess1 == rank)
        unit = width >> _CHOICE
        at = kind * np.int64(n) + model.lanes
        left, shift = model.flat_bounds.take(at), kind.astype(np.uint64)
        inner = unit * model.share0 >> _CLASS
        size = inner * (model.flat_bounds.take(at + n) - left) >> shift
        add = inner * left + size * ((rank + 1).astype(np.uint64) - (np.uint64(1) << shift))
        add = unit * (model.share2 * ~hit2 + model.share1 * ~known) + add * ~known
        width = np.where(known, unit * np.where(hit2, model.share2, model.share1), size)
        low += add
        carry = used[low < add] - 1
        while len(carry):
            words[carry] += np.uint16(1)
            carry = carry[words[carry] == 0] - 1
        thin = np.flatnonzero(width < _FULL)
        while len(thin):
            here, much, at = low[thin], width[thin] << _WORD, used[thin]
            words[at] = here >> _TOP
            used[thin], low[thin], width[thin] = at + 1, here << _WORD, much
            thin = thin[much < _FULL]
        model.update(rank, kind)
    for _ in range(4):
        words[used] = low >> _TOP
        used += 1
        low <<= _WORD
    words = words.astype("<u2")
    return {"dictionary": distinct[order].astype("<u4").tobytes(),
            "payloads": [words[a + 1:b].tobytes() for a, b in zip(model.lanes * cap, used)],
            "checksums": [zlib.crc32(ids[a:a + block_ids]) for a in range(0, len(ids), block_ids)]}


def decode_stripe(dictionary: bytes, payloads: list[bytes], checksums: list[int], n_ids: int,
                  block_ids: int = BLOCK_IDS) -> np.ndarray:
    """The ids of a stripe; raises ``ValueError`` if a block does not match its checksum."""
    if not n_ids:
        return np.empty(0, "<u4")
    distinct = np.frombuffer(dictionary, "<u4")
    n, steps = len(payloads), min(block_ids, n_ids)
    cap = max(map(len, payloads)) // 2 + 3 * steps
    words = np.zeros((n, cap), np.uint16)
    for row, payload in zip(words, payloads):
        row[: len(payload) // 2] = np.frombuffer(payload, "<u2")
    code = np.zeros(n, np.uint64)
    for i in range(4):
        code = code << _WORD | words[:, i]
    words = words.reshape(-1)
    classes = _classes_of(1 << int(len(distinct)).bit_length())

    model = _Mixture(n, len(distinct))
    used = model.lanes * cap + 4
    width = np.full(n, (1 << 64) - 1, np.uint64)
    out = np.empty((steps, n), np.int64)
    for t in range(steps):
        model.predict()
        unit = width >> _CHOICE
        end2 = unit * model.share2
        end1 = end2 + unit * model.share1
        hit2, known = code < end2, code < end1
        inner = unit * model.share0 >> _CLASS
        rest = code - end1
        value = np.minimum(rest // inner, np.uint64((1 << _CLASS_BITS) - 1)).astype(np.int32)
        kind = (model.bounds[1:] <= value).sum(0, dtype=np.int8)
        at, shift = kind * np.int64(n) + model.lanes, kind.astype(np.uint64)
        left = model.flat_bounds.take(at)
        size = inner * (model.flat_bounds.take(at + n) - left) >> shift
        rest -= inner * left
        first = np.uint64(1) << shift
        place = np.minimum(rest // size, first - np.uint64(1))
        code = np.where(known, code - end2 * ~hit2, rest - size * place)
        width = np.where(known, unit * np.where(hit2, model.share2, model.share1), size)
        rank = np.where(known, np.where(hit2, model.guess2, model.guess1), (place + first).astype(np.int64) - 1)
        thin = np.flatnonzero(width < _FULL)
        while len(thin):
            at, much = used[thin], width[thin] << _WORD
            code[thin] = code[thin] << _WORD | words[at]
            used[thin], width[thin] = at + 1, much
            thin = thin[much < _FULL]
        model.update(rank, classes.take(rank))
        out[t] = rank
    ranks = out.T.reshape(-1)[:n_ids]
    if ranks.max(initial=0) >= len(distinct):
        raise ValueError("a block of token ids is damaged")
    ids = distinct[ranks]
    for a, checksum in zip(range(0, n_ids, block_ids), checksums, strict=True):
        if zlib.crc32(ids[a:a + block_ids]) != checksum:
            raise ValueError("a block of token ids does not match its checksum")
    return ids
