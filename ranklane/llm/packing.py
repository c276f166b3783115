"""Packing of tokenized documents into fixed-length training sequences: concatenate and cut.

All documents form one long run of tokens, cut every ``window`` tokens, so only
the last sequence can need padding. The place of a document follows from two
passes: tasks write their token ids with offsets that start at zero, then the
sums of the tasks before are added. A document that crosses a cut becomes
several pieces; a sequence's boundary records are its pieces.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from ranklane.llm.texts import Texts, map_texts, trim
from ranklane.session import materialize
from ranklane.sources.tables import read_table

WINDOW = 2048
#: Words whose ids a Python worker remembers, at about 200 bytes each.
REMEMBERED = 1_000_000
#: Marks that always form tokens apart from a letter or digit before them.
_MARKS = b'.,;:!?#$%&*|()"'


class WordEncoder:
    """Token ids of texts, for tokenizers that lower-case A-Z and drop white space.

    Such a tokenizer treats the words between blanks one by one, so each distinct
    word is given to it once. Marks at a word's end are looked up apart.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        #: Ids that close a word, if the vocabulary marks them.
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix := json.loads(tokenizer)["model"].get("end_of_word_suffix"):
            self.closes[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {b"": b""}

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word. Words of letters go as one text, cut where a word closes."""
        text = b" ".join(words).decode()
        if self.closes.any() and text.replace(" ", "").isalpha():
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids)
            ends = [0, *(self.kind.itemsize * (np.flatnonzero(self.closes[ids]) + 1)).tolist()]
            if len(ends) == len(words) + 1:
                flat = ids.astype(self.kind).tobytes()
                return [flat[a:b] for a, b in zip(ends, ends[1:])]
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]

    def _learn(self, words: set[bytes]) -> None:
        trim(self.known, REMEMBERED)
        whole, parts, known = set(), [], self.known
        for w in [w for w in words if w not in known]:
            core = w.rstrip(_MARKS)
            if core and len(core) < len(w) and core.decode().lower()[-1].isalnum():
                parts.append((w, core, w[len(core) :]))
                whole.update((core, w[len(core) :]))
            else:
                whole.add(w)
        letters, others = [], []
        for w in [w for w in whole if w not in known]:
            (letters if w.decode().isalpha() else others).append(w)
        for new in (letters, others):
            for k in range(0, len(new), 1000):
                self.known.update(zip(new[k : k + 1000], self._ids(new[k : k + 1000])))
        for w, core, marks in parts:
            self.known[w] = self.known[core] + self.known[marks]

    def encode(self, texts: Texts) -> list[bytes]:
        split = [t.lower().replace(b"\n", b" ").split(b" ") for t in texts.as_bytes()]
        self._learn({w for words in split for w in words} | {b""})
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


_ENCODERS: dict[int, WordEncoder] = {}


def token_runs(df: DataFrame, tokenizer_file: str, text: str | Column, keep: Sequence[str], end_id: int) -> DataFrame:
    """First pass: ``keep``, the packed token ids of each text with ``end_id`` last, and the text's place in its task."""
    with open(tokenizer_file, encoding="utf-8") as f:
        model = df.sparkSession.sparkContext.broadcast(f.read())

    def start() -> Callable[[Texts], list]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        content = model.value
        if (key := zlib.crc32(content.encode())) not in _ENCODERS:
            _ENCODERS[key] = WordEncoder(content)
        encoder, part, seen = _ENCODERS[key], TaskContext.get().partitionId(), 0
        end = np.array([end_id], encoder.kind).tobytes()

        def compute(texts: Texts) -> list:
            nonlocal seen
            ids = [x + end for x in encoder.encode(texts)]
            sizes = np.array([len(x) // encoder.kind.itemsize for x in ids], np.int64)
            begins = seen + np.cumsum(sizes) - sizes
            seen += int(sizes.sum())
            return [pa.array(ids, pa.binary()), sizes, begins, np.full(len(ids), part, np.int32), np.full(len(ids), encoder.kind.itemsize, np.int32)]

        return compute

    fields = [StructField("ids", BinaryType()), StructField("size", LongType()), StructField("begin", LongType()), StructField("part", IntegerType()), StructField("width", IntegerType())]
    renamed = [f"r{i}" for i in range(len(keep))]
    source = df.select(*[F.col(c).alias(r) for c, r in zip(keep, renamed)], (F.col(text) if isinstance(text, str) else text).alias("text"))
    return materialize(map_texts(source, "text", renamed, fields, start), "token_runs")


def pack(df: DataFrame, tokenizer_file: str, text: str | Column = "text", keep: Sequence[str] = ("doc_id",), window: int = WINDOW, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``keep``, then ``start`` (the document's tokens before the piece), ``length``,
    ``ids_crc32`` (of the ids as unsigned little-endian 32-bit numbers),
    ``doc_tokens`` (with the end token), ``sequence_id``, ``offset`` (in the
    sequence) and, if asked for, ``ids``. Null and empty texts are an end token
    alone. Repeated rows are packed each. An empty table gives no pieces. Only
    one sum per task reaches the driver.
    """
    runs = token_runs(df, tokenizer_file, text, keep, end_id)
    sums = runs.groupBy("part").agg(F.sum("size").alias("n")).orderBy("part").collect()
    before = dict(zip([r["part"] for r in sums], np.concatenate([[0], np.cumsum([r["n"] for r in sums])]).tolist()))
    fields = [*[StructField(c, LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")], *[StructField("ids", ArrayType(IntegerType()))] * with_ids]
    schema = StructType([*[StructField(c, df.schema[c].dataType) for c in keep], *fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces, cuts = [], [], []
            ids, begin, part, width = (batch.column(len(keep) + i) for i in range(4))
            for k, (raw, at, p, w) in enumerate(zip(ids, begin.to_pylist(), part.to_pylist(), width.to_pylist())):
                own = np.frombuffer(raw.as_buffer(), f"<u{w}").astype("<u4")
                at += before[p]
                edges = [0, *range(window - at % window, len(own), window), len(own)]
                for a, b in zip(edges, edges[1:]):
                    rows.append(k)
                    pieces.append((a, b - a, zlib.crc32(own[a:b].tobytes()), len(own), (at + a) // window, (at + a) % window))
                    if with_ids:
                        cuts.append(own[a:b].astype(np.int32))
            columns = [batch.column(i).take(pa.array(rows, pa.int64())) for i in range(len(keep))]
            columns += [pa.array(c, pa.int64()) for c in (zip(*pieces) if pieces else [[]] * 6)]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum([len(c) for c in cuts])]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(cuts) if cuts else np.zeros(0, np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return runs.select(*[f"r{i}" for i in range(len(keep))], "ids", "begin", "part", "width").mapInArrow(cut, schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, joined from pieces in order; the last may be short."""
    run = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(run, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, sf_dir, "documents"), model, with_ids=False)
