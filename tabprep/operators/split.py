"""Exact-size, repeatable random splits and folds.

Rows are ordered by a seeded 64-bit hash of their whole content, so membership depends only
on the rows and the seed, never on partitioning or file order, and identical rows are
interchangeable.  Cuts at exact row counts come from the distributed rank search in
``order_stats``: a few small aggregations, no global sort, no single-partition window.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.operators.order_stats import group_extents, segment_rows

DEFAULT_SEED = 42


def content_hash(columns: list[str], seed: int | Column) -> Column:
    """Seeded xxhash64 of the row's values; null flags keep (null, 5) apart from (5, null)."""
    parts = []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    s = seed if isinstance(seed, Column) else F.lit(seed)
    return F.xxhash64(s, *parts)


def fold_sizes(n: int, k: int) -> list[int]:
    """k near-equal sizes; the first n mod k are one larger."""
    return [n // k + (1 if i < n % k else 0) for i in range(k)]


def _cumulative(sizes: list[int]) -> list[int]:
    out, run = [], 0
    for s in sizes[:-1]:
        run += s
        out.append(run)
    return out


def _labelled(df: DataFrame, cuts: dict, labels: list[str] | None, seed, name: str,
              group: str | None = None, content: list[str] | None = None) -> DataFrame:
    content = content or list(df.columns)
    hashed = df.withColumn("_h", content_hash(content, seed)).persist(StorageLevel.MEMORY_AND_DISK)
    extents = group_extents(hashed, "_h", group)
    cut_map = {g: [c for c in cs] for g, cs in cuts(extents).items()}
    seg = segment_rows(hashed, "_h", cut_map, [c for c in hashed.columns if c not in ("_h", group)],
                       group, extents, "_segment")
    value = (F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("_segment") + 1)
             if labels else F.col("_segment"))
    return seg.withColumn(name, value).drop("_h", "_segment")


def test_size(n: int, fraction: float) -> int:
    """ceil(fraction * n) in exact arithmetic (0.2 * 35 is 7, not 8), the held-out row count."""
    return math.ceil(Fraction(str(fraction)) * n)


def random_split(df: DataFrame, test_fraction: float = 0.2, seed: int = DEFAULT_SEED,
                 name: str = "split", content: list[str] | None = None) -> DataFrame:
    """Every row once with ``name`` = test (exactly ceil(fraction * n) rows) or train."""
    def cuts(ext):
        n = ext.get(0, (0,))[0]
        return {0: [test_size(n, test_fraction)]}
    return _labelled(df, cuts, ["test", "train"], seed, name, content=content)


def train_valid_test_split(df: DataFrame, test_fraction: float = 0.2, valid_fraction: float = 0.25,
                           seed: int = DEFAULT_SEED, name: str = "split") -> DataFrame:
    """test = ceil(0.2 n) rows, valid = ceil(0.25 m) of the remaining m, the rest train."""
    def cuts(ext):
        n = ext.get(0, (0,))[0]
        t = test_size(n, test_fraction)
        v = test_size(n - t, valid_fraction)
        return {0: [t, t + v]}
    return _labelled(df, cuts, ["test", "valid", "train"], seed, name)


def stratified_quotas(class_counts: dict, test_fraction: float) -> dict:
    """Test rows per class: floor shares of ceil(fraction * n), then largest remainders.

    Remaining rows go one each to the classes with the largest fractional remainder; ties
    go to the smaller class value (a null class, if any, counts as its own class, last).
    """
    n = sum(class_counts.values())
    t = test_size(n, test_fraction)
    quotas = {c: (t * m) // n for c, m in class_counts.items()}
    left = t - sum(quotas.values())
    order = sorted(class_counts, key=lambda c: (-((t * class_counts[c]) % n), c is None, c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label: str, test_fraction: float = 0.2, seed: int = DEFAULT_SEED,
                     name: str = "split") -> DataFrame:
    """Random split that keeps class shares: per-class test quotas by largest remainder."""
    def cuts(ext):
        counts = {g: v[0] for g, v in ext.items()}
        return {g: [q] for g, q in stratified_quotas(counts, test_fraction).items()}
    return _labelled(df, cuts, ["test", "train"], seed, name, group=label,
                     content=list(df.columns))


def kfold(df: DataFrame, k: int = 5, seed: int = DEFAULT_SEED, name: str = "fold",
          content: list[str] | None = None) -> DataFrame:
    """Every row in one of ``k`` shuffled folds; the first n mod k folds are one row larger."""
    def cuts(ext):
        n = ext.get(0, (0,))[0]
        return {0: _cumulative(fold_sizes(n, k))}
    return _labelled(df, cuts, None, seed, name, content=content)


def repeated_kfold(df: DataFrame, k: int = 5, repeats: int = 2, seed: int = DEFAULT_SEED,
                   name: str = "fold", repeat: str = "repeat",
                   content: list[str] | None = None) -> DataFrame:
    """``repeats`` independent shuffles of ``k`` folds: one row per (row, repeat)."""
    copies = df.withColumn(repeat, F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    content = content or list(df.columns)

    def cuts(ext):
        return {g: _cumulative(fold_sizes(v[0], k)) for g, v in ext.items()}
    seed_col = F.xxhash64(F.lit(seed), F.col(repeat))
    return _labelled(copies, cuts, None, seed_col, name, group=repeat, content=content)


def contiguous_folds(df: DataFrame, position: str, k: int = 5, name: str = "fold") -> DataFrame:
    """Folds of consecutive rows by ``position`` (unique), the first n mod k one row larger."""
    extents = group_extents(df, position)
    n = extents.get(0, (0,))[0]
    seg = segment_rows(df, position, {0: _cumulative(fold_sizes(n, k))}, [c for c in df.columns if c != position],
                       None, extents, name)
    return seg
