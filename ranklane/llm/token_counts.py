"""Token counts of byte-level BPE by merging many words at once.

The distinct words of a slice of texts lie in one ragged array of symbols. In each
step every word merges its own lowest-ranked pair, all words at the same time,
until no word has a pair left to merge; the symbols that survive are its tokens.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Sequence

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from ranklane.llm.texts import Texts, map_texts, trim
from ranklane.sources.tables import read_table

#: How byte-level BPE splits a text before merging: contractions, letters, digits, other marks, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose counts a Python worker remembers, at about 150 bytes each.
REMEMBERED = 1_000_000
_WORDS = regex.compile(SPLIT).findall
_GAP = regex.compile(r"\s\s|^\s|\s$")
_GAPS = regex.compile(r"((?: ?\S+)?\s{2,}\S*|^\s\S*|(?: ?\S+)?\s$)")
_NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class MergeTable:
    """The merges of a tokenizer file (JSON text), as sorted keys of symbol pairs. A merge's rank names its result."""

    def __init__(self, tokenizer: str):
        content = json.loads(tokenizer)
        letters = byte_letters()
        symbol = {letter: b for letter, b in letters.items()}
        pairs = []
        for rank, (left, right) in enumerate(x if isinstance(x, list) else x.split(" ") for x in content["model"]["merges"]):
            pairs.append((symbol[left] << 32) | symbol[right])
            symbol.setdefault(left + right, 256 + rank)
        order = np.argsort(pairs)
        self.pairs = np.append(np.array(pairs, np.int64)[order], _NEVER)
        self.results = np.append(order + 256, 0)
        special = [t["content"] for t in content["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.known: dict[str, int] = {}
        self.known_after_space: dict[str, int] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What each pair of neighbours merges to, or _NEVER; lower merges first."""
        pair = (left << 32) | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.results[at], _NEVER)

    def count(self, words: Sequence[bytes]) -> np.ndarray:
        """Tokens of each word."""
        sizes = np.array([len(w) for w in words], np.int64)
        counts, word = np.zeros(len(words), np.int64), np.repeat(np.arange(len(words)), sizes)
        symbols = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        rank = np.full(len(symbols), _NEVER)
        if len(symbols) > 1:
            rank[:-1] = np.where(word[1:] == word[:-1], self.ranks(symbols[:-1], symbols[1:]), _NEVER)
        while len(symbols):
            begins = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(begins, len(word)))
            least = np.minimum.reduceat(rank, begins)
            done = least == _NEVER
            counts[word[begins[done]]] = sizes[done]
            if done.all():
                break
            hit = (rank == np.repeat(least, sizes)) & (rank != _NEVER)
            at = np.flatnonzero(hit)
            # In a row of overlapping pairs (aaaa) every second one merges, from the left.
            row = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1]))
            at = at[(np.arange(len(at)) - np.repeat(row, np.diff(np.append(row, len(at))))) % 2 == 0]
            symbols[at] = rank[at]
            keep = np.repeat(~done, sizes)
            keep[at + 1] = False
            merged = np.zeros(len(symbols), bool)
            merged[at] = True
            symbols, word, rank, merged = symbols[keep], word[keep], rank[keep], merged[keep]
            stale = np.flatnonzero(merged | np.append(merged[1:], False))
            last = stale == len(symbols) - 1
            rank[stale[last]] = _NEVER
            stale = stale[~last]
            rank[stale] = np.where(word[stale] == word[stale + 1], self.ranks(symbols[stale], symbols[stale + 1]), _NEVER)
        return counts

    def _learn(self, known: dict[str, int], pieces: set[str], before: str) -> None:
        """Count the tokens of pieces not seen so far, each with ``before`` in front."""
        trim(known, REMEMBERED)
        new = list(pieces - known.keys())
        words = [_WORDS(before + p) for p in new]
        number = {w: k for k, w in enumerate(set().union(*words))}
        counts = self.count([w.encode() for w in number]).tolist()
        known.update((p, sum([counts[number[w]] for w in own])) for p, own in zip(new, words))

    def tokens(self, texts: Sequence[str]) -> np.ndarray:
        """Tokens of each text. A special token's own string counts as that one token.

        A single space between two words always starts a word, so texts are cut
        there, and each distinct piece is counted once. Longer runs of white
        space stay whole, with the words beside them.
        """
        split, extra = [], []
        for t in texts:
            parts = self.special.split(t) if self.special else [t]
            extra.append(len(parts) - 1)
            whole, after_space = [], []
            for part in parts:
                for k, run in enumerate(_GAPS.split(part) if _GAP.search(part) else [part]):
                    if k % 2:
                        whole.append(run)
                    elif run:
                        words = run.split(" ")
                        whole.append(words[0])
                        after_space += words[1:]
            split.append((whole, after_space))
        self._learn(self.known, set().union(*[w for w, _ in split]), "")
        self._learn(self.known_after_space, set().union(*[a for _, a in split]), " ")
        one, other = self.known.__getitem__, self.known_after_space.__getitem__
        return np.array([sum(map(one, w)) + sum(map(other, a)) + e for (w, a), e in zip(split, extra)], np.int64)


_TABLES: dict[int, MergeTable] = {}


def count_tokens(df: DataFrame, tokenizer_file: str, text: str | Column = "text", keep: Sequence[str] = ("doc_id",), limit: int = 512) -> DataFrame:
    """``keep``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each whole text.

    Null and empty texts have no tokens. Repeated rows count alike; an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = df.sparkSession.sparkContext.broadcast(f.read())

    def start():
        content = model.value
        if (key := zlib.crc32(content.encode())) not in _TABLES:
            _TABLES[key] = MergeTable(content)
        return lambda texts: [np.diff(texts.offsets), _TABLES[key].tokens(texts.as_strings())]

    renamed = [f"r{i}" for i in range(len(keep))]
    source = df.select(*[F.col(c).alias(r) for c, r in zip(keep, renamed)], (F.col(text) if isinstance(text, str) else text).alias("text"))
    made = map_texts(source, "text", renamed, [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())], start)
    return made.withColumn("over_limit", F.col("n_tokens") > limit).toDF(*keep, "n_bytes", "n_tokens", "over_limit")


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds 512 tokens."""
    return count_tokens(read_table(spark, sf_dir, "documents"), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
