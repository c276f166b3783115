"""Text columns as byte arrays: whole Arrow batches are cut into slices of bounded size for array code inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Bytes of text that a task turns into arrays at once; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS: dict[int, np.ndarray] = {}

#: The characters that separate words: space and the ASCII controls from tab to carriage return.
WHITESPACE = bytes([32, *range(9, 14)])
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(WHITESPACE)] = True
#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Texts:
    """UTF-8 texts back to back: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Null texts are empty."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def as_bytes(self) -> list[bytes]:
        whole, at = self.data.tobytes(), self.offsets.tolist()
        return [whole[a:b] for a, b in zip(at, at[1:])]

    def as_strings(self) -> list[str]:
        return [b.decode("utf-8", "replace") for b in self.as_bytes()]

    @staticmethod
    def of(texts: Sequence[str | bytes | None]) -> Texts:
        raw = [t.encode() if isinstance(t, str) else t or b"" for t in texts]
        return Texts(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw], dtype=np.int64)]).astype(np.int64))


def slices(column: pa.Array, most: int) -> Iterator[tuple[int, int, Texts]]:
    column = column.fill_null("").cast(pa.large_string())
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        own = offsets[first : last + 1]
        yield first, last, Texts(data[own[0] : own[-1]], own - own[0])
        first = last


def map_texts(df: DataFrame, text: str | Column, keep: Sequence[str], fields: Sequence[StructField], start: Callable[[], Callable[[Texts], Sequence]], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The columns ``keep`` of ``df`` and, beside them, what array code makes of each text.

    ``start()`` runs once per task and returns a function from ``Texts`` to one
    array per field. Columns that are not kept never reach Python, so their names can't clash.
    """
    text = F.col(text) if isinstance(text, str) else text
    source = df.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], text.cast("string").alias("t"))
    schema = StructType([*[StructField(c, df.schema[c].dataType) for c in keep], *fields])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for first, last, texts in slices(batch.column(batch.num_columns - 1), slice_bytes):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(texts)]
                yield pa.RecordBatch.from_arrays([*[batch.column(i).slice(first, last - first) for i in range(len(keep))], *made], names=names)

    return source.mapInArrow(run, schema)


def trim(known: dict, most: int) -> None:
    """Keep a memory of words bounded: beyond ``most`` the later half goes, since frequent words are met first."""
    if len(known) > most:
        for key in list(islice(known, most // 2, None)):
            del known[key]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_POWERS.get(0, ())) < n:
        for k, base in ((0, _BASE), (1, _BASE_INVERSE)):
            row = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            row[0] = 1
            _POWERS[k] = np.cumprod(row, dtype=np.uint64)
    return _POWERS[0][:n], _POWERS[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Spans:
    """Hashes of any byte spans of one array, from prefix sums: equal spans have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray):
        self.inverse = powers(len(data) + 1)[1]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data))[0], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def word_spans(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the maximal runs of True that stay inside one text."""
    n = len(is_word)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], is_word[:-1]]) if n else is_word
    after = np.concatenate([is_word[1:], [False]]) if n else is_word
    starts = np.flatnonzero(is_word & (~before | edge[:-1]))
    ends = np.flatnonzero(is_word & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def word_pieces(texts: Texts, is_word: np.ndarray, overlap: int = 0, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """``texts`` as they are, or a single long text in pieces of about ``most`` bytes that are cut between words.

    ``is_word`` tells for every byte value whether it belongs to a word. Each piece
    begins with the last ``overlap`` words of the piece before it.
    """
    size = len(texts.data)
    if len(texts) > 1 or size <= most:
        yield texts
        return
    start = cut = 0
    while cut < size:
        looked, end = cut, min(cut + most, size)
        while end < size:
            gaps = np.flatnonzero(~is_word[texts.data[looked:end]])
            if len(gaps):
                end = looked + int(gaps[-1]) + 1
                break
            looked, end = end, min(end + most, size)
        piece = Texts(texts.data[start:end], np.array([0, end - start]))
        yield piece
        cut = end
        if overlap:
            starts = word_spans(is_word[piece.data], piece.offsets)[0]
            start += int(starts[-overlap]) if len(starts) >= overlap else 0
        else:
            start = end
