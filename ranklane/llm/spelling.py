"""Spelling variants: every word with the far more frequent word one letter away, found by pivotal grams.

Of each word, the rarest pairs of neighbouring letters (bigrams) are taken as its
prefix, and two of them that don't overlap as its pivots. One edit spoils at most
one pivot, so of two words that differ by one edit, a pivot of one lies in the
prefix of the other. It also leaves all letters on one side of that pivot alone.
Words therefore meet by a prefix bigram together with the letters before it, or
those after it, and only words that meet are compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklane.llm.texts import mix, powers
from ranklane.session import materialize

#: Words are runs of these letters, one byte each in Latin-1: A-Z becomes a-z, every other character separates words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
#: Distinct words a task counts before it sends them on.
COUNTED_AT_ONCE = 400_000
#: Words that may meet by the same letters before they are dealt out further, and about as many rows for each task.
MOST_MEETING = 200_000
_KEYS_PER_WORD = 6
_HEAD, _TAIL, _ONE_OUT, _SHORTER = (np.uint64(k) for k in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3))


def letter_runs(text: str | None) -> list[bytes]:
    """The words of a text in Latin-1, with A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(df: DataFrame, text: str | Column = "text", least_length: int = 7) -> DataFrame:
    """``word`` (in Latin-1) and ``n``, its occurrences in all whole texts; null texts have no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        told = lambda: pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])
        for batch in batches:
            for value in batch.column(0):
                found.update([w for w in letter_runs(value.as_py()) if len(w) >= least_length])
                if len(found) > COUNTED_AT_ONCE:
                    yield told()
                    found.clear()
        yield told()

    text = F.col(text) if isinstance(text, str) else text
    return df.select(text.cast("string").alias("text")).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letters (a row per word) of the words of each length."""
    data = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        for k in range(0, len(rows), block := max(1, (1 << 21) // size)):
            own = rows[k : k + block]
            yield own, data[starts[own][:, None] + np.arange(size)]


def _sums(letters: np.ndarray) -> np.ndarray:
    """Column k hashes the first k letters of each word; differences give the hash of any span."""
    out = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * powers(letters.shape[1])[0], axis=1, out=out[:, 1:])
    return out


def _grams(letters: np.ndarray) -> np.ndarray:
    return letters[:, :-1].astype(np.int64) << 8 | letters[:, 1:]


def gram_counts(words: DataFrame) -> np.ndarray:
    """How many words have each bigram, repeats included. There are under 10,000 different ones, whatever the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for _, letters in _by_length(batch.column(0)):
                found += np.bincount(_grams(letters).ravel(), minlength=1 << 16)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], names=["gram", "n"])

    told = words.select("word").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << 16, np.int64)
    out[told["gram"].to_numpy()] = told["n"].to_numpy()
    return out


def prefixes_and_pivots(letters: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bigrams of words of one length are in the prefix, and which are pivots.

    The prefix holds the three rarest bigrams and all as rare as the third. The
    pivots are the two among them that don't overlap and are rarest together,
    found from left to right: the best pair that ends here joins this bigram to
    the rarest one that ended before it.
    """
    cost = counts[_grams(letters)] * (1 << 16) + _grams(letters)
    prefix = cost <= np.partition(cost, 2, axis=1)[:, [2]]
    cost = np.where(prefix, cost.astype(float), np.inf)
    least, places = np.minimum.accumulate(cost, axis=1), np.arange(cost.shape[1])
    rarest = np.maximum.accumulate(np.where(cost <= least, places, 0), axis=1)
    rows = np.arange(len(cost))
    second = np.argmin(cost[:, 2:] + least[:, :-2], axis=1) + 2
    pivots = np.zeros_like(prefix)
    pivots[rows, second] = pivots[rows, rarest[rows, second - 2]] = True
    return prefix, pivots


def crowded_ends(words: DataFrame, most: int) -> np.ndarray:
    """Hashes of the word beginnings and endings that more than ``most`` words share; their number is bounded by words / most for each length."""
    found = []
    for tag, end in ((_HEAD, lambda k: F.substring("word", 1, k)), (_TAIL, lambda k: F.substring("word", -k, k))):
        left, size = words.select("word"), 2
        while shared := [bytes(r["end"]) for r in left.groupBy(end(size).alias("end")).count().filter(F.col("count") > most).collect()]:
            found += [mix(_sums(np.frombuffer(s, np.uint8)[None])[:, -1] + tag) for s in shared]
            left = left.join(F.broadcast(words.sparkSession.createDataFrame([(s,) for s in shared], "end binary")), end(size) == F.col("end"), "left_semi").filter(F.length("word") > size)
            size += 1
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _one_out(letters: np.ndarray, sums: np.ndarray, key: np.ndarray, place: np.ndarray, tail: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of words with one letter left out, on the side of the bigram at ``place`` where the edit is, for each word under its ``key``.

    Equal codes in ``replaced`` mean the same key, and the same letters but for one in the same place. ``shorter`` holds
    the codes of what is left, to be compared with whole words. Each comes with its row numbers.
    """
    size = letters.shape[1]
    at = np.arange(size)
    first = np.where(tail, 0, place + 2)
    open_ = (at >= first[:, None]) & (at < np.where(tail, place, size)[:, None])
    rest = sums[:, :-1] + (sums[:, [-1]] - sums[:, 1:]) * powers(2)[1][1] + key[:, None]
    new = np.ones_like(open_)
    new[:, 1:] = letters[:, 1:] != letters[:, :-1]
    row, k = np.nonzero(open_)
    some = np.nonzero(open_ & (new | (at == first[:, None])))
    return mix(rest[row, k] * _ONE_OUT + k.astype(np.uint64)), row, mix(rest[some] * _SHORTER), some[0]


def meeting_rows(words: DataFrame, counts: np.ndarray, crowded: np.ndarray) -> DataFrame:
    """A row per word and side of each prefix bigram, with the hash of the letters up to it or from it on as ``key``.

    Under crowded beginnings and endings, words are dealt out by what is left without one letter, a row for each.
    """
    names = ["key", "word", "id", "n", "place", "tail", "pivot"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in _by_length(batch.column(0)):
                prefix, pivots = prefixes_and_pivots(letters, counts)
                sums, (row, place) = _sums(letters), np.nonzero(prefix)
                head = mix(sums[row, place + 2] + _HEAD)
                tail = mix((sums[row, -1] - sums[row, place]) * powers(letters.shape[1])[1][place] + _TAIL)
                key, row, place = np.concatenate([head, tail]), np.tile(row, 2), np.tile(place, 2)
                side = np.arange(len(key)) >= len(head)
                if len(crowded) and (full := np.isin(key, crowded)).any():
                    at = np.flatnonzero(full)
                    replaced, a, shorter, b = _one_out(letters[row[at]], sums[row[at]], key[at], place[at], side[at])
                    whole = mix((sums[row[at], -1] + key[at]) * _SHORTER)
                    key, at = np.concatenate([key[~full], replaced, shorter, whole]), np.concatenate([np.flatnonzero(~full), at[a], at[b], at])
                    row, place, side = row[at], place[at], side[at]
                own = pa.array(rows[row])
                columns = [pa.array(key.view(np.int64)), *[batch.column(k).take(own) for k in range(3)], pa.array(place.astype(np.int32)), pa.array(side), pa.array(pivots[row, place])]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return words.select("word", "id", "n").mapInArrow(run, "key long, word binary, id long, n long, place int, tail boolean, pivot boolean")


def near_pairs(words: DataFrame, most_meeting: int = MOST_MEETING) -> DataFrame:
    """``a``, ``b`` (ids, a < b), ``n_a`` and ``n_b`` of all pairs of words that differ by one letter replaced, added or left out.

    ``words`` has ``word`` (Latin-1, four letters or more), ``id`` and ``n``. Words
    that meet are matched by hashes of what is left without one letter, so a task
    works on as many numbers as its words have letters, however many meet.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if len(b)]
        if not found:
            return
        rows = pa.Table.from_batches(found).combine_chunks()
        key, place, tail, pivot, ids, n = (rows[c].to_numpy() for c in ("key", "place", "tail", "pivot", "id", "n"))
        replaced, shorter, whole = [], [], []
        for own, letters in _by_length(rows["word"].combine_chunks()):
            sums, keys = _sums(letters), key[own].view(np.uint64)
            same, a, less, b = _one_out(letters, sums, keys, place[own], tail[own])
            replaced.append((same, own[a]))
            shorter.append((less, own[b]))
            whole.append((mix((sums[:, -1] + keys) * _SHORTER), own))
        (same, a), (less, b), (all_, c) = (tuple(map(np.concatenate, zip(*x))) for x in (replaced, shorter, whole))
        pairs, order = [], np.argsort(same)
        same, a = same[order], a[order]
        for apart in range(1, len(same)):
            equal = np.flatnonzero(same[apart:] == same[:-apart])
            if not len(equal):
                break
            pairs.append((a[equal], a[equal + apart]))
        order = np.argsort(all_)
        all_, c = all_[order], c[order]
        at = np.minimum(np.searchsorted(all_, less), len(all_) - 1)
        hit = all_[at] == less
        pairs.append((c[at[hit]], b[hit]))
        x, y = map(np.concatenate, zip(*pairs))
        keep = (pivot[x] | pivot[y]) & (ids[x] != ids[y])
        x, y = x[keep], y[keep]
        x, y = np.where(ids[x] < ids[y], x, y), np.where(ids[x] < ids[y], y, x)
        once = np.unique(np.stack([ids[x], ids[y]]), axis=1, return_index=True)[1]
        x, y = x[once], y[once]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (ids[x], ids[y], n[x], n[y])], names=["a", "b", "n_a", "n_b"])

    crowded = crowded_ends(words, most_meeting)
    tasks = max(1, words.count() * _KEYS_PER_WORD // most_meeting)
    met = meeting_rows(words, gram_counts(words), crowded).repartition(tasks, "key")
    return met.mapInArrow(match, "a long, b long, n_a long, n_b long").distinct()


def follow(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``: where following ``form`` from each id ends. Every round doubles the steps taken."""
    steps = materialize(forms.select("id", F.col("form").alias("root")), "spelling_roots")
    while True:
        after = steps.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if steps.join(after, "root", "left_semi").isEmpty():
            return steps
        steps = materialize(steps.join(after, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "spelling_roots")


def spelling_forms(df: DataFrame, text: str | Column = "text", least_length: int = 7, least_count: int = 2, times: int = 10, most_meeting: int = MOST_MEETING) -> DataFrame:
    """Every word of at least ``least_length`` letters and ``least_count`` occurrences, with the word it is likely meant to be.

    ``word``, ``form`` (of the words one edit away the most frequent one, ties by
    code-point order, if it is at least ``times`` as frequent; else null),
    ``root`` (where following forms ends), ``n`` (occurrences), ``n_near`` (words
    one edit away) and ``form_n``. Null and empty texts have no words; repeated
    rows count each; an empty table gives no rows. Other columns of ``df`` are
    not read. ``least_length`` is 4 at least, for two pivots to fit.
    """
    if least_length < 4:
        raise ValueError("words need four letters at least")
    # In the order of code points, so that the smaller id is the smaller word.
    counted = count_words(df, text, least_length).filter(F.col("n") >= least_count)
    words = materialize(counted.repartitionByRange("word").sortWithinPartitions("word").withColumn("id", F.monotonically_increasing_id()), "spelling_words")
    pairs = near_pairs(words, most_meeting)
    both = pairs.select(F.col("a").alias("id"), F.col("b").alias("near"), F.col("n_b").alias("n")).union(pairs.select("b", "a", "n_a"))
    best = F.max(F.struct("n", (-F.col("near")).alias("near")))
    near = both.groupBy("id").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = materialize(near.select("id", "n_near", F.col("best.n").alias("form_n"), (-F.col("best.near")).alias("form")), "spelling_near")
    own = words.join(near, "id", "left")
    changed = materialize(own.filter(F.col("form_n") >= times * F.col("n")).select("id", "form", "form_n"), "spelling_forms")
    spelled = F.decode("word", "ISO-8859-1")
    name = lambda c: words.select(F.col("id").alias(c), spelled.alias(f"{c}_word"))
    told = changed.join(follow(changed), "id").join(name("form"), "form").join(name("root"), "root")
    out = words.join(near.select("id", "n_near"), "id", "left").join(told.drop("form", "root"), "id", "left")
    return out.select(spelled.alias("word"), F.col("form_word").alias("form"), F.coalesce("root_word", spelled).alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
