"""SentencePiece encoding and decoding by batched dynamic programming.

All new words of one length advance together, character by character. Hashes of
the substrings that end at a character probe the sorted keys of the vocabulary;
a piece can follow the best segmentation before it only if byte-pair merging
would leave the border between the two alone. Exactly one piece passes at each
character, and its length is the backpointer. The result equals merging pair by
pair, so ids are those of the model's own library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField
from sentencepiece import SentencePieceProcessor

from ranklane.llm.texts import Texts, map_texts, mix, trim
from ranklane.sources.tables import read_table

SPACE = "▁"
#: Words whose ids a Python worker remembers, at about 200 bytes each.
REMEMBERED = 250_000
#: Longer words are first cut between characters that no piece holds side by side.
LONG = 24
_MARKS = ".,;:!?#$%&*|"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SLOTS = 21


def _powers(base: int, n: int) -> np.ndarray:
    row = np.full(n, base, np.uint64)
    row[:1] = 1
    return np.cumprod(row, dtype=np.uint64)


@dataclass
class Vocabulary:
    """What encoding needs of a model, as arrays over its mergeable pieces; made once, sent to every task."""

    ids: np.ndarray
    texts: list[str]
    left: np.ndarray
    right: np.ndarray
    #: When merging forms a piece: later pieces have higher numbers, single characters 0.
    formed: np.ndarray
    #: When merging would join two neighbours to this piece.
    rank: np.ndarray
    runs: dict[int, int]
    byte_ids: list[int]
    surface: list[bytes]

    @staticmethod
    def load(model_file: str) -> Vocabulary:
        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        piece = {i: model.id_to_piece(i) for i in every}
        surface = [b"" if i in special else piece[i].replace(SPACE, " ").encode() for i in every]
        for b, i in enumerate(byte_ids):
            surface[i] = bytes([b])
        runs = {len(p): i for i, p in piece.items() if i not in special and set(p) == {SPACE}}
        normal = [i for i in every if i not in special and (len(piece[i]) == 1 or set(piece[i]) != {SPACE})]
        rank = {piece[i]: -model.get_score(i) for i in normal}
        tree, ids, texts = {}, [], []
        for i in sorted(normal, key=lambda i: (len(piece[i]) > 1, rank[piece[i]])):
            parts, merged = list(piece[i]), {}
            while len(parts) > 1:
                joins = [(rank[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in rank]
                if not joins:
                    break
                k = min(joins)[1]
                merged[parts[k] + parts[k + 1]] = (parts[k], parts[k + 1])
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            if len(parts) == 1:  # else merging never forms the piece
                tree[piece[i]] = merged.get(piece[i])
                ids.append(i)
                texts.append(piece[i])
        number = {t: k for k, t in enumerate(texts)}
        left, right, formed = np.full(len(ids), -1), np.full(len(ids), -1), np.zeros(len(ids))
        for t in sorted(texts, key=len):
            if tree[t]:
                left[number[t]], right[number[t]] = a, b = number[tree[t][0]], number[tree[t][1]]
                formed[number[t]] = max(rank[t], formed[a], formed[b])
        return Vocabulary(np.array(ids), texts, left, right, formed, np.array([rank[t] for t in texts]), runs, byte_ids, surface)


class PieceEncoder:
    """Encodes texts; keeps what it has learnt about words and about borders between pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.longest = max(map(len, vocabulary.texts))
        self.size = np.array([len(t) for t in vocabulary.texts])
        self.power, self.inverse = _powers(_BASE, 4096), _powers(_INVERSE, 4096)
        self.raw = np.array([int((np.array([ord(c) + 1 for c in t], np.uint64) * self.power[: len(t)]).sum(dtype=np.uint64)) for t in vocabulary.texts], np.uint64)
        self.order = np.argsort(self.raw)
        self.keys = self.raw[self.order]
        self.maybe = np.zeros(1 << _SLOTS, bool)
        self.maybe[mix(self.raw) >> np.uint64(64 - _SLOTS)] = True
        self.borders = {t[i : i + 2] for t in vocabulary.texts for i in range(len(t) - 1)}
        self.pairs, self.verdicts = np.full(1 << _SLOTS, -1), np.zeros(1 << _SLOTS, bool)
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def find(self, raw: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        out = np.full(len(raw), -1)
        some = np.flatnonzero(self.maybe[mix(raw) >> np.uint64(64 - _SLOTS)])
        at = np.minimum(np.searchsorted(self.keys, raw[some]), len(self.keys) - 1)
        out[some] = np.where(self.keys[at] == raw[some], self.order[at], -1)
        return out

    def _stays(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between neighbours a and b alone.

        Goes back in time from both pieces, undoing the later merge first. If the
        two symbols at the border could have merged before one of them went into
        a larger piece, they would have.
        """
        stays, open_ = np.ones(len(a), bool), np.arange(len(a))
        until, from_right = np.full(len(a), np.inf), np.zeros(len(a), bool)
        while len(open_):
            joined = self.find(self.raw[a] + self.raw[b] * self.power[self.size[a]])
            when = np.where(joined >= 0, self.v.rank[joined], np.inf)
            broken = (when < until) | ((when == until) & from_right & (joined >= 0))
            stays[open_[broken]] = False
            go = ~broken & ((self.v.left[a] >= 0) | (self.v.left[b] >= 0))
            open_, a, b = open_[go], a[go], b[go]
            from_right = self.v.formed[b] >= self.v.formed[a]
            until = np.where(from_right, self.v.formed[b], self.v.formed[a])
            a, b = np.where(from_right, a, self.v.right[a]), np.where(from_right, self.v.left[b], b)
        return stays

    def stays(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``_stays`` with a memory of the pairs seen last."""
        pair = (a << 32) | b
        slot = (mix(pair.astype(np.uint64)) >> np.uint64(64 - _SLOTS)).astype(np.int64)
        new = self.pairs[slot] != pair
        out = self.verdicts[slot]
        if new.any():
            fresh, back = np.unique(pair[new], return_inverse=True)
            verdict = self._stays(fresh >> 32, fresh & 0xFFFFFFFF)
            out[new] = verdict[back]
            slot = (mix(fresh.astype(np.uint64)) >> np.uint64(64 - _SLOTS)).astype(np.int64)
            last = np.unique(slot[::-1], return_index=True)[1]
            last = len(slot) - 1 - last
            self.pairs[slot[last]], self.verdicts[slot[last]] = fresh[last], verdict[last]
        return out

    def segment(self, words: Sequence[str]) -> list[bytes]:
        """The packed ids of words of one length."""
        n, length = len(words), len(words[0])
        if length >= len(self.power):
            self.power, self.inverse = _powers(_BASE, 2 * length), _powers(_INVERSE, 2 * length)
        codes = np.array(words, f"<U{length}").view(np.uint32).reshape(n, length).T.astype(np.uint64)
        sums = np.zeros((length + 1, n), np.uint64)
        np.cumsum((codes + np.uint64(1)) * self.power[:length, None], axis=0, out=sums[1:])
        last, step = np.full((length + 1, n), -1), np.ones((length + 1, n), np.int64)
        for end in range(1, length + 1):
            best = np.zeros(n, np.int64)
            for size in range(1, min(end, self.longest) + 1):
                piece = self.find((sums[end] - sums[end - size]) * self.inverse[end - size])
                at = np.flatnonzero(piece >= 0)
                if end > size and len(at):
                    before = last[end - size, at]
                    free = before < 0
                    free[~free] = self.stays(before[~free], piece[at[~free]])
                    at = at[free]
                best[at] = np.maximum(best[at], (size << 32) | (piece[at] + 1))
            last[end] = (best & 0xFFFFFFFF) - 1
            step[end] = np.maximum(best >> 32, 1)
        word, place, words_back, pieces_back = np.arange(n), np.full(n, length), [], []
        while len(word):
            piece = last[place, word]
            words_back.append(word)
            pieces_back.append(np.where(piece >= 0, self.v.ids[piece], -1 - codes[place - 1, word].astype(np.int64)))
            place = place - step[place, word]
            word, place = word[place > 0], place[place > 0]
        word, ids = np.concatenate(words_back)[::-1], np.concatenate(pieces_back)[::-1]
        order = np.argsort(word, kind="stable")
        word, ids = word[order], ids[order]
        if (ids < 0).any():  # characters without a piece are written as their UTF-8 bytes
            each = [[self.v.byte_ids[b] for b in chr(-1 - i).encode()] if i < 0 else [i] for i in ids.tolist()]
            word, ids = np.repeat(word, [len(e) for e in each]), np.array([i for e in each for i in e])
        ends = [0, *(4 * np.cumsum(np.bincount(word, minlength=n))).tolist()]
        flat = ids.astype("<i4").tobytes()
        return [flat[a:b] for a, b in zip(ends, ends[1:])]

    def _cut(self, word: str) -> list[str]:
        """A word in parts that merging keeps apart, so that words share what is learnt."""
        if len(word) > LONG or "\n" in word:
            at = [0, *[i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.borders], len(word)]
            return [word[a:b] for a, b in zip(at, at[1:])]
        end = len(word.rstrip(_MARKS))
        return [word[:end], word[end:]] if 0 < end < len(word) and word[end - 1 : end + 1] not in self.borders else [word]

    def _learn(self, new: list[str]) -> None:
        """Ids of words; each has one space before it that is not written, and maybe more that are."""
        cut = [self._cut(SPACE + w.lstrip(" ")) for w in new]
        by_length: dict[int, list[str]] = {}
        for p in {p for parts in cut for p in parts if p not in self.parts}:
            by_length.setdefault(len(p), []).append(p)
        for same in by_length.values():
            for k in range(0, len(same), block := max(1, (1 << 18) // len(same[0]))):
                self.parts.update(zip(same[k : k + block], self.segment(same[k : k + block])))
        for w, parts in zip(new, cut):
            out = self.parts[parts[0]] if len(parts) == 1 else b"".join([self.parts[p] for p in parts])
            if w[:1] == " ":
                alone = out[:4] == np.array(self.v.runs[1], "<i4").tobytes()
                out = np.array(self._spaces(len(w) - len(w.lstrip(" ")) + alone), "<i4").tobytes() + out[4 * alone :]
            self.known[w] = out

    def _spaces(self, n: int) -> list[int]:
        """A run of spaces merges from the left into the longest pieces."""
        most = max(self.v.runs)
        out = []
        while n:
            out.append(self.v.runs[size := next(k for k in range(min(n, most), 0, -1) if k in self.v.runs)])
            n -= size
        return out

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit numbers."""
        split = []
        for t in texts:
            t = t.replace(SPACE, " ")
            if "  " in t or t[:1] == " " or t[-1:] == " ":
                split.append([c[1:] for c in re.findall(" +[^ ]*", " " + t)])
            else:
                split.append(t.split(" ") if t else [])
        trim(self.known, REMEMBERED)
        trim(self.parts, REMEMBERED)
        self._learn([w for w in set().union(*split) if w not in self.known])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


_ENCODERS: dict[str, PieceEncoder] = {}


def _lists(packed: Sequence[bytes]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def _decode(surface: Sequence[bytes], ids: Sequence[int]) -> str:
    return b"".join(map(surface.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


def encode_pieces(df: DataFrame, model_file: str, text: str | Column = "text", keep: Sequence[str] = ("doc_id",), check: bool = False) -> DataFrame:
    """``keep`` and ``ids``, the piece ids of each whole text; null and empty texts have none.

    With ``check``, ``restored`` says whether decoding the ids gives the text
    back. Repeated rows are encoded each; an empty table stays empty. Columns
    that are not kept are not read. A text is worked on as a whole, so it must
    fit a task's memory about 50 times over.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    def start():
        if model_file not in _ENCODERS:
            _ENCODERS[model_file] = PieceEncoder(vocabulary.value)
        encoder = _ENCODERS[model_file]

        def compute(texts: Texts) -> list:
            strings = texts.as_strings()
            packed = encoder.encode(strings)
            same = [_decode(encoder.v.surface, np.frombuffer(p, "<i4").tolist()) == t for p, t in zip(packed, strings)] if check else []
            return [_lists(packed), *[pa.array(same, pa.bool_())] * check]

        return compute

    return map_texts(df, text, keep, [StructField("ids", ArrayType(IntegerType())), *[StructField("restored", BooleanType())] * check], start, slice_bytes=2 << 20)


def decode_pieces(df: DataFrame, model_file: str, ids: str = "ids", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``decoded``, the text of each list of ids; a null list gives an empty text. Broken UTF-8 becomes U+FFFD.

    Repeated rows are decoded each; an empty table stays empty.
    """
    surface = df.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file).surface)
    schema = df.select(*keep, F.lit("").alias("decoded")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_decode(surface.value, own.values.to_numpy().tolist() if own.is_valid else []) for own in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(texts, pa.string())], names=schema.fieldNames())

    return df.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.col(ids).alias("ids")).mapInArrow(run, schema)


def document_pieces(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, sf_dir, "documents"), model, check=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "restored")
