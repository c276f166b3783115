"""Document quality from rules that vote or abstain.

No single rule decides. Each rule looks at one measure of a text and votes good,
votes bad or abstains. Expectation-maximisation over the counts of all vote
patterns estimates, without labels, how often each rule votes either way on good
and on bad documents; the votes then combine to a probability that a document is
good. Everything runs as DataFrame expressions; only the table of vote patterns,
which has at most 3**rules rows whatever the corpus, reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklane.session import materialize
from ranklane.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")

#: name: (measure per word or line, votes good up to, votes bad from). Between the two a rule abstains.
RULES = {
    "symbols": ("n_symbols / n_words", 0.02, 0.10),
    "repeated_lines": ("n_dup_lines / n_lines", 0.10, 0.30),
    "repeated_phrases": ("n_repeat_words / n_words", 0.15, 0.30),
    "capitals": ("n_capitals / word_chars", 0.15, 0.40),
    "marks": ("n_marks / n_words", 0.05, 0.30),
    "long_words": ("word_chars / n_words", 10.0, 14.0),
}

#: What is believed before any vote is seen, and how many documents that is worth, as a share of the corpus:
#: nine in ten documents are good, and a rule votes bad on one in a hundred of them. Votes that say otherwise
#: outweigh this; it decides where they could mean either, as when a single rule ever votes bad.
GOOD_SHARE, GOOD_WEIGHT = 0.9, 0.05
FALSE_ALARM, FALSE_ALARM_WEIGHT = 0.01, 0.02


def measure(df: DataFrame, text: str | Column, keep: Sequence[str]) -> DataFrame:
    """``keep`` and the MEASURES of each whole text; a null text counts as one without words.

    Repeated phrases are found by sorting the hashes of a text's three-word
    windows together with their places, so a text of n words costs n log n.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    kept = [F.col(c).alias(f"k{i}") for i, c in enumerate(keep)]
    own = [f"k{i}" for i in range(len(keep))]
    out = df.select(*kept, text.alias("text")).select(*own, "text", F.array_remove(F.split("text", SPACES), "").alias("words"), F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\f\r"))) > 0).alias("lines"))
    windows = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    out = out.select(
        *own, F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"), F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"), F.regexp_count("text", F.lit("[!?]")).cast("long").alias("n_marks"),
        windows.alias("windows"),
    )
    rest = [*own, *[c for c in MEASURES if c != "n_repeat_words"]]
    placed = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    out = out.select(*rest, placed.alias("placed"))
    twice = F.filter("placed", lambda x, i: (x["h"] == F.get("placed", i - 1)["h"]) | (x["h"] == F.get("placed", i + 1)["h"]))
    out = out.select(*rest, F.sort_array(F.transform(twice, lambda x: x["i"])).alias("at"))
    covered = F.aggregate(F.transform("at", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("at", i + 1) - p, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    out = out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return out.select(*own, *MEASURES).toDF(*keep, *MEASURES)


def votes() -> Column:
    """One letter per rule: g (good), b (bad) or - (abstains), also where the measure has no value."""
    each = [F.when(F.expr(f"try_divide({m.replace(' / ', ', ')})") <= low, "g").when(F.expr(f"try_divide({m.replace(' / ', ', ')})") >= high, "b").otherwise("-") for m, low, high in RULES.values()]
    return F.concat(*each)


def estimate_rates(patterns: dict[str, int], rounds: int = 100) -> tuple[float, list[tuple[float, float]]]:
    """The share of good documents, and how often each rule votes bad on bad and on good ones if it votes.

    ``patterns`` counts the documents of each vote pattern. Starts from "bad if
    any rule says so", then alternates between judging the patterns and
    estimating the rates. Abstaining says nothing.
    """
    total = sum(patterns.values())
    good = {p: 0.02 if "b" in p else 0.98 for p in patterns}
    share, rates = GOOD_SHARE, [(0.5, FALSE_ALARM)] * len(RULES)
    for _ in range(rounds if total else 0):
        share = (sum(n * good[p] for p, n in patterns.items()) + GOOD_SHARE * GOOD_WEIGHT * total) / (total * (1 + GOOD_WEIGHT))
        rates = []
        for k in range(len(RULES)):
            bad = {v: sum(n * (1 - good[p]) for p, n in patterns.items() if p[k] == v) for v in "gb"}
            fine = {v: sum(n * good[p] for p, n in patterns.items() if p[k] == v) for v in "gb"}
            weight = FALSE_ALARM_WEIGHT * total
            rates.append(((bad["b"] + 1e-3) / (bad["b"] + bad["g"] + 2e-3), (fine["b"] + FALSE_ALARM * weight) / (fine["b"] + fine["g"] + weight)))
        prior, weights = log_odds(share, rates)
        good = {p: 1 / (1 + math.exp(-prior - sum(weights[k].get(v, 0.0) for k, v in enumerate(p)))) for p in patterns}
    return share, rates


def log_odds(share: float, rates: Sequence[tuple[float, float]]) -> tuple[float, list[dict[str, float]]]:
    """The prior log-odds that a document is good, and for each rule what either vote adds to them."""
    return math.log(share / (1 - share)), [{"g": math.log((1 - alarm) / (1 - hit)), "b": math.log(alarm / hit)} for hit, alarm in rates]


def learn_accuracies(patterns: dict[str, int]) -> tuple[float, list[dict[str, float]]]:
    """Log-odds from the votes of a corpus; without documents, those of the prior beliefs."""
    return log_odds(*estimate_rates(patterns))


def posterior(votes: Column, prior: float, weights: Sequence[dict[str, float]]) -> Column:
    """The probability that a document with these votes is good."""
    odds = F.lit(prior)
    for k, w in enumerate(weights):
        vote = F.substring(votes, k + 1, 1)
        odds = odds + F.when(vote == "g", w["g"]).when(vote == "b", w["b"]).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge_quality(df: DataFrame, text: str | Column = "text", keep: Sequence[str] = ("doc_id",), threshold: float = 0.5) -> DataFrame:
    """``keep``, the MEASURES, ``base_failed``, ``quality`` (probability of being good) and ``kept``.

    Texts of under 50 words, or with over half of their words in repeated
    three-word phrases, fail outright; so do null and empty texts. The others
    teach the rules' accuracies. Repeated rows
    are judged alike. An empty table gives an empty result.
    """
    renamed = [f"k{i}" for i in range(len(keep))]
    measured = measure(df.select(*[F.col(c).alias(k) for c, k in zip(keep, renamed)], (F.col(text) if isinstance(text, str) else text).alias("text")), "text", renamed)
    measured = materialize(measured.withColumn("votes", votes()), "quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    prior, weights = learn_accuracies({r["votes"]: r["count"] for r in measured.filter(~failed).groupBy("votes").count().collect()})
    out = measured.withColumn("base_failed", failed).withColumn("quality", posterior(F.col("votes"), prior, weights))
    out = out.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    return out.select(*renamed, *MEASURES, "base_failed", "quality", "kept").toDF(*keep, *MEASURES, "base_failed", "quality", "kept")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(read_table(spark, sf_dir, "documents")).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
