"""Feature columns built from whole tables with built-in expressions only (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklane.functions.exprs import java_string_hash


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def one_hot(df: DataFrame, col: str, values: Sequence[str], prefix: str | None = None) -> DataFrame:
    """One 0/1 column ``<prefix>_<value>`` per listed value; unknown and null give all zeros."""
    prefix = prefix or col
    return df.withColumns(
        {f"{prefix}_{v}": F.coalesce(F.col(col).eqNullSafe(F.lit(v)).cast("int"), F.lit(0)) for v in values}
    )


def frequency_encode(df: DataFrame, col: str, out: str) -> DataFrame:
    """Raw row count of each value (not its share), null for a null value."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))
    return df.join(counts, col, "left")


def hash_bucket(col: str | Column, buckets: int) -> Column:
    """abs(Java string hash mod buckets), the remainder keeping the hash's sign."""
    h = java_string_hash(col)
    return F.abs(h % F.lit(buckets)).cast("int")


def text_stats(text: str | Column) -> dict[str, Column]:
    """Word count (runs of non-space), length in code points, letter and decimal-digit ratios."""
    t = _c(text)
    length = F.length(t)
    return {
        "word_count": F.regexp_count(t, F.lit(r"\S+")).cast("int"),
        "length": length.cast("int"),
        "letter_ratio": F.when(length > 0, F.regexp_count(t, F.lit(r"\p{L}")) / length),
        "digit_ratio": F.when(length > 0, F.regexp_count(t, F.lit(r"\p{Nd}")) / length),
    }


def tokens(text: str | Column) -> Column:
    """White-space tokens (maximal runs of non-space characters), case and punctuation kept."""
    return F.regexp_extract_all(_c(text), F.lit(r"(\S+)"), 1)


def bigrams(token_array: Column) -> Column:
    """Space-joined consecutive token pairs in order; empty when there are fewer than 2 tokens.

    Pass a column reference (tokens computed once in an earlier projection):
    the two slices are zipped element-wise, linear in the number of tokens.
    """
    size = F.size(token_array)
    pairs = F.zip_with(
        F.slice(token_array, 1, F.greatest(size - 1, F.lit(1))),
        F.slice(token_array, 2, F.greatest(size - 1, F.lit(1))),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.when(size >= 2, pairs).otherwise(F.array().cast("array<string>"))


def lexicon_hits(token_array: Column, words: Sequence[str]) -> Column:
    lexicon = F.array(*[F.lit(w) for w in words])
    return F.size(F.filter(token_array, lambda t: F.array_contains(lexicon, t))).cast("int")


def product_skipping_nulls(cols: Sequence[str | Column]) -> Column:
    """Product of the columns with a null factor counted as 1."""
    out = F.lit(1.0)
    for c in cols:
        out = out * F.coalesce(_c(c).cast("double"), F.lit(1.0))
    return out


def pairwise_products(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``a_x_b`` for every unordered pair of the listed columns."""
    out = {}
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            out[f"{a}_x_{b}"] = F.col(a).cast("double") * F.col(b).cast("double")
    return df.withColumns(out)


def polynomial(col: str, degree: int) -> dict[str, Column]:
    return {f"{col}_poly_{d}": F.pow(F.col(col).cast("double"), F.lit(d)) for d in range(1, degree + 1)}


def population_variances(columns: Sequence[tuple[str, DataFrame, str]], threshold: float) -> DataFrame:
    """One row per (name, table, column): population variance over non-null values and whether it reaches the threshold."""
    parts = []
    for name, df, col in columns:
        parts.append(df.agg(F.var_pop(F.col(col).cast("double")).alias("variance")).select(F.lit(name).alias("column_name"), "variance"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("kept", F.coalesce(F.col("variance") >= F.lit(threshold), F.lit(False)))


def merge_feature_sets(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Full outer join on the key; where both sets have a column, the later set's value wins if it has the entity."""
    shared = [c for c in earlier.columns if c in later.columns and c != key]
    a = earlier.select(key, *[F.col(c).alias(f"_a_{c}") if c in shared else F.col(c) for c in earlier.columns if c != key])
    b = later.select(key, F.lit(True).alias("_in_b"), *[F.col(c).alias(f"_b_{c}") if c in shared else F.col(c) for c in later.columns if c != key])
    joined = a.join(b, key, "full")
    cols = [F.col(key)]
    for c in earlier.columns:
        if c == key:
            continue
        if c in shared:
            cols.append(F.when(F.col("_in_b").isNotNull(), F.col(f"_b_{c}")).otherwise(F.col(f"_a_{c}")).alias(c))
        else:
            cols.append(F.col(c))
    cols += [F.col(c) for c in later.columns if c != key and c not in shared]
    return joined.select(*cols)


def cross_string(a: str | Column, b: str | Column) -> Column:
    """``a_b`` string cross of two columns (null when either is null)."""
    return F.concat(_c(a).cast("string"), F.lit("_"), _c(b).cast("string"))


def numeric_by_category_map(number: str | Column, category: str | Column, name: str) -> Column:
    """A one-entry map ``{"<name>_x_<category>": number * length(category)}``; empty when either is null."""
    key = F.concat(F.lit(f"{name}_x_"), _c(category))
    value = _c(number).cast("double") * F.length(_c(category))
    return F.when(key.isNotNull() & value.isNotNull(), F.create_map(key, value)).otherwise(F.create_map().cast("map<string,double>"))
