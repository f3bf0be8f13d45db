"""Generic table operators: counts, distinct records, previews and samples."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the row count."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def count_by(df: DataFrame, keys, name: str = "n") -> DataFrame:
    """Rows per key, NULL measures included."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def value_counts(df: DataFrame, columns: list[str] | None = None, name: str = "n") -> DataFrame:
    """Occurrences of each whole record (NULL equals NULL, NaN equals NaN)."""
    return count_by(df, columns or df.columns, name)


def distinct_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each distinct record once."""
    return df.select(*(columns or df.columns)).distinct()


def preview(df: DataFrame, n: int, *order) -> DataFrame:
    """The first n rows in the given order (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def uniform_draw(seed: int, key_cols: list[str]):
    """A uniform number in [0, 1) drawn from the row's key: the first 32 bits
    of MD5(seed | key...) divided by 2^32.

    It depends only on the seed and the row's key, never on partitioning or
    task order, so the same seed gives the same sample on any cluster layout,
    and any SQL engine with MD5 can state the same draw.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in key_cols])
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return bits.cast("double") / float(1 << 32)


def poisson_cdf(fraction: float) -> list[float]:
    """P(K <= k) for K ~ Poisson(fraction), k from 0 until the rest is far below
    the resolution of a draw (one in 2^32)."""
    if fraction == 0:
        return [1.0]
    last = int(fraction + 12 * math.sqrt(fraction) + 24)
    terms = (math.exp(k * math.log(fraction) - fraction - math.lgamma(k + 1)) for k in range(last))
    return list(accumulate(terms))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key_cols: list[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a hash of (seed, key), so rows with distinct keys are
    independent draws and the sample is the same for any layout.
    """
    return df.where(uniform_draw(seed, key_cols or df.columns) < F.lit(fraction))


def poisson_sample(df: DataFrame, fraction: float, seed: int, key_cols: list[str] | None = None) -> DataFrame:
    """Sample with replacement: each row appears Poisson(``fraction``) times.

    The count is drawn by inverting the Poisson distribution function at a
    per-row hashed uniform, then the row is repeated that many times.
    """
    if fraction < 0:
        raise ValueError("fraction must be non-negative")
    draw = uniform_draw(seed, key_cols or df.columns)
    steps = F.array(*[F.lit(p) for p in poisson_cdf(fraction)])
    copies = F.size(F.filter(steps, lambda p: p <= draw))
    with_count = df.withColumn("_copies", copies)
    return (with_count.where(F.col("_copies") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .drop("_copies", "_copy"))


def spark_sample(df: DataFrame, fraction: float, seed: int, with_replacement: bool = False) -> DataFrame:
    """Spark's own sampler: reproducible for the same seed and partition layout."""
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def drop_null_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows where none of the given columns (default: all) is NULL, e.g. the
    rows a per-row function rejected by returning NULL."""
    return df.dropna(how="any", subset=columns)


def nest(df: DataFrame, keys: list[str], name: str = "value") -> DataFrame:
    """Pack the non-key columns into one struct column next to the keys."""
    rest = [c for c in df.columns if c not in keys]
    return df.select(*keys, F.struct(*rest).alias(name))


def unnest(df: DataFrame, name: str = "value") -> DataFrame:
    """Spread a struct column back into top-level columns."""
    others = [c for c in df.columns if c != name]
    return df.select(*others, f"{name}.*")
