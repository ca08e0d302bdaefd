"""Words of whole text columns as Arrow arrays, split and numbered without a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_map(blank: bytes = b"", line_end: bytes = b"") -> bytes:
    """A table for ``bytes.translate``: lower-cases A-Z, then turns the bytes of ``blank`` into
    spaces and those of ``line_end`` into newlines. All are ASCII, so UTF-8 stays valid."""
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    return lower.translate(bytes.maketrans(blank + line_end, b" " * len(blank) + b"\n" * len(line_end)))


def mapped(texts: pa.Array, table: bytes) -> pa.Array:
    """The texts with every byte replaced by ``table``; nulls become empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return texts
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    own = memoryview(data)[ends[0]:ends[-1]].tobytes() if data else b""
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(own.translate(table)))


def split_parts(texts: pa.Array, separator: str) -> tuple[pa.Array, np.ndarray]:
    """All non-empty parts of the texts one after another, and for each the row it comes from."""
    parts = pc.split_pattern(texts, separator)
    flat = parts.flatten()
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    filled = pc.not_equal(pc.binary_length(flat), 0)
    return flat.filter(filled), row[filled.to_numpy(zero_copy_only=False)]


def numbered(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for every word, and the distinct words in the order of their numbers."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def joined(first: pa.Array | pa.Scalar, rest: pa.Array) -> pa.Array:
    """Both texts of every row with a space between them."""
    return pc.binary_join_element_wise(first, rest, pa.scalar(" ", pa.large_string()))


def longer_runs(runs: np.ndarray, names: pa.Array, length: int, codes: np.ndarray, words: pa.Array,
                group: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, pa.Array]:
    """Numbers and names of runs of ``length + 1`` words, from those of ``length``.

    ``runs`` has the number of the run that starts at each word, or -1 for none. A longer run is
    there if both runs inside it are, and if all its words are of one ``group``. ``wanted`` says for
    each place where a longer run can start whether that run is needed; others are left out.
    """
    n = max(0, len(codes) - length)
    both = (runs[:n] >= 0) & (runs[1:n + 1] >= 0) & (group[:n] == group[length:length + n])
    if wanted is not None:
        both &= wanted
    at = np.flatnonzero(both)
    keys, place = np.unique(runs[at] * len(words) + codes[at + length], return_inverse=True)
    longer = np.full(len(codes), -1, np.int64)
    longer[at] = place
    distinct = max(len(words), 1)
    return longer, joined(names.take(pa.array(keys // distinct)), words.take(pa.array(keys % distinct)))
