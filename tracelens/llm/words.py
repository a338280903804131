"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts stay in the UTF-8 buffer that Arrow delivers; no Python string is made
per word. A word is a maximal run of word bytes within one text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, which bounds the memory of a task.
SLICE_BYTES = 1_000_000

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Digits, ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)
#: Everything but ASCII white space.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))

_BASE = 0x9E3779B97F4A7C15 | 3
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of about ``max_bytes``, or of one longer text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (and the last ends)."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    return tuple(np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, inverse))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never reaches from one text into the next."""
    inside = np.concatenate(([False], word_bytes[data], [False]))
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = inside[1:] & (~inside[:-1] | border)
    ends = inside[:-1] & (~inside[1:] | border)
    return np.flatnonzero(starts), np.flatnonzero(ends)


def hashed_words(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, A to Z taken as a to z, and where each text's words start."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets, word_bytes)
    powers, inverses = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[data] * powers[: len(data)])))
    return mixed((sums[ends] - sums[starts]) * inverses[starts]), np.searchsorted(starts, offsets)


def by_slices(function: Callable[[pa.Array], pa.Array], texts: pa.Array, kind: pa.DataType) -> pa.Array:
    """``function`` applied to a column of texts in slices of bounded size."""
    parts = [function(part).cast(kind) for part in text_slices(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)
