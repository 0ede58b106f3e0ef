"""Exact order statistics and exact-size cuts of a table, without sorting it.

The k-th smallest value of a column is found by counting rows per value range.  One
aggregation splits the current range into buckets and returns each bucket's row count, minimum
and maximum; the bucket that holds rank k becomes the next range.  When a range holds few rows (or
few possible values) its distinct values are counted directly.  Each pass is a partial aggregation
whose result is bounded by the bucket count, so no task and not the driver ever holds a whole
group, however large or skewed the table is.

Quantiles begin with buckets that are the same for every column: by sign and order of magnitude,
with the infinities apart.  No pass has to find the range first, and later ranges span about one
doubling, so six passes reach any rank of any column of doubles; most need two.

The same search gives exact-size random splits: order rows by a seeded hash of their content
and cut at the wanted row counts.  Rows with equal content are interchangeable, so when a cut
falls inside a group of identical rows the group's copies are counted and re-emitted with
their segment instead of being numbered one by one.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Buckets per refinement pass, and the most distinct values fetched for one range.
BUCKETS = 4096
FETCH_LIMIT = 100_000
# Rows per task when a group of identical rows is re-emitted.
REPLICATE_CHUNK = 1 << 16
# The most distinct rows of equal keys that are cut by a list of them; more are ordered by a second hash.
LISTED_TIES = 10_000
SECOND_KEY = "_second_hash"


@dataclass(frozen=True)
class RankHit:
    """The value at a rank, with the number of smaller and equal values in its group."""

    value: object
    below: int
    ties: int


@dataclass(frozen=True)
class _Range:
    group: object
    lo: object
    hi: object
    below: int
    n: int


def _group_col(group: str | None) -> Column:
    return F.col(group) if group else F.lit(0)


def group_extents(df: DataFrame, value: str, group: str | None = None) -> dict:
    """Per group: (row count, min, max) of ``value`` over rows where it is not null."""
    rows = (df.where(F.col(value).isNotNull())
            .groupBy(_group_col(group).alias("_g"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"))
            .collect())
    return {r["_g"]: (int(r["n"]), r["lo"], r["hi"]) for r in rows}


def _integral(df: DataFrame, value: str) -> bool:
    return isinstance(df.schema[value].dataType, T.IntegralType)


def locate_ranks(df: DataFrame, value: str, ranks: dict, group: str | None = None,
                 extents: dict | None = None) -> dict:
    """Find the value at each 0-based rank of ``value`` (ascending) per group.

    ``ranks`` maps a group key (0 when ``group`` is None) to the ranks wanted in it.  Nulls
    are ignored; NaN must have been removed by the caller.  Returns {(group, rank): RankHit}.
    """
    if extents is None:
        extents = group_extents(df, value, group)
    result: dict = {}
    pending: dict = {}
    for g, ks in ranks.items():
        n, lo, hi = extents.get(g, (0, None, None))
        for k in ks:
            if not 0 <= k < n:
                raise ValueError(f"rank {k} outside 0..{n - 1} in group {g!r}")
            if lo == hi:
                result[(g, k)] = RankHit(lo, 0, n)
            else:
                pending[(g, k)] = _Range(g, lo, hi, 0, n)
    return result | _search(df, value, pending, group)


def _search(df: DataFrame, value: str, pending: dict, group: str | None) -> dict:
    """{(group, rank): RankHit} for ranks whose ranges, all finite, are known."""
    result: dict = {}
    integral = _integral(df, value)
    gcol, v, xcol = _group_col(group), F.col(value), F.col("_x")
    while pending:
        ranges = sorted(set(pending.values()), key=lambda r: (str(r.group), r.lo))
        # What one pass may fetch is shared by its ranges.
        most = max(BUCKETS, FETCH_LIMIT // len(ranges))
        fetch = {r: r.n <= most or (integral and r.hi - r.lo <= most) for r in ranges}
        rid = bucket = exact = None
        for i, r in enumerate(ranges):
            inside = gcol.eqNullSafe(F.lit(r.group)) & (v >= F.lit(r.lo)) & (v <= F.lit(r.hi))
            rid = F.when(inside, F.lit(i)) if rid is None else rid.when(inside, F.lit(i))
            if fetch[r]:
                b, x = F.lit(None).cast("long"), xcol
            else:
                lo_d, hi_d = float(r.lo), float(r.hi)
                scaled = (xcol.cast("double") - F.lit(lo_d)) / F.lit(hi_d - lo_d) * F.lit(BUCKETS)
                b, x = F.least(F.floor(scaled), F.lit(BUCKETS - 1)), F.lit(None).cast(df.schema[value].dataType)
            this = F.col("_i") == F.lit(i)
            bucket = F.when(this, b) if bucket is None else bucket.when(this, b)
            exact = F.when(this, x) if exact is None else exact.when(this, x)
        counted = (df.select(rid.alias("_i"), v.alias("_x"))
                   .where(F.col("_i").isNotNull())
                   .select("_i", "_x", bucket.alias("_b"), exact.alias("_v"))
                   .groupBy("_i", "_b", "_v")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("_x").alias("lo"), F.max("_x").alias("hi"))
                   .collect())
        per_range = defaultdict(list)
        for row in counted:
            per_range[row["_i"]].append((row["lo"], row["hi"], int(row["n"])))
        for cells in per_range.values():
            cells.sort(key=lambda c: c[0])
        nxt = {}
        for (g, k), r in pending.items():
            want, seen = k - r.below, 0
            for lo, hi, n in per_range[ranges.index(r)]:
                if seen + n > want:
                    if lo == hi:
                        result[(g, k)] = RankHit(lo, r.below + seen, n)
                    else:
                        nxt[(g, k)] = _Range(g, lo, hi, r.below + seen, n)
                    break
                seen += n
            else:
                raise RuntimeError("rank search lost its row; the input changed between passes")
        pending = nxt
    return result


def _magnitude_bucket(x: Column) -> Column:
    """A number that never falls as the double ``x`` rises: sign and order of magnitude.

    The smallest positive double is 2**-1074, the largest below 2**1024.
    """
    order = F.floor(F.log2(F.abs(x))) + 1076
    infinite = F.abs(x) == float("inf")
    return F.signum(x).cast("int") * F.when(infinite, 3000).when(x == 0, 0).otherwise(order).cast("int")


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict:
    """Exact quantiles by linear interpolation at position p(n - 1) of the sorted values.

    Nulls and NaN are skipped, infinities count.  Returns {column: [q for p in probs]}, None where
    a column has no value.  All columns are searched together: the table is unpivoted to (column,
    value) pairs, so every pass is one aggregation whatever the number of columns.
    """
    if not columns:
        return {}
    long_form = _values_long(df, columns)
    counted = (long_form.groupBy("_c", _magnitude_bucket(F.col("_x")).alias("_b"))
               .agg(F.count(F.lit(1)).alias("n"), F.min("_x").alias("lo"), F.max("_x").alias("hi")).collect())
    cells = {c: sorted((r["lo"], r["hi"], int(r["n"])) for r in counted if r["_c"] == c) for c in columns}
    sizes = {c: sum(n for _, _, n in cells[c]) for c in columns}
    hits, pending = {}, {}
    for c in columns:
        ranks = {k for p in probs for k in _neighbours(p, sizes[c])} if sizes[c] else set()
        below = 0
        for lo, hi, n in cells[c]:
            for k in (k for k in ranks if below <= k < below + n):
                if lo == hi:
                    hits[(c, k)] = RankHit(lo, below, n)
                else:
                    pending[(c, k)] = _Range(c, lo, hi, below, n)
            below += n
    hits |= _search(long_form, "_x", pending, "_c")

    def quantile(c: str, p: float) -> float | None:
        if not sizes[c]:
            return None
        low, high = (float(hits[(c, k)].value) for k in _neighbours(p, sizes[c]))
        share = p * (sizes[c] - 1) % 1
        return low + (high - low) * share if share and low != high else low

    return {c: [quantile(c, p) for p in probs] for c in columns}


def _neighbours(p: float, n: int) -> tuple[int, int]:
    """The ranks on both sides of position p(n - 1)."""
    low = int(p * (n - 1))
    return low, min(low + 1, n - 1)


def _values_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column name, value as double) for every present, non-NaN value of ``columns``."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("_c"), F.col(c).cast("double").alias("_x")) for c in columns
    ])).alias("_p")
    return (df.select(pairs).select("_p._c", "_p._x")
            .where(F.col("_x").isNotNull() & ~F.isnan("_x")))


def segment_rows(df: DataFrame, key: str, cuts: dict, content: list[str], group: str | None = None,
                 extents: dict | None = None, segment: str = "_segment") -> DataFrame:
    """Label each row with the segment of ascending ``key`` order it falls in.

    ``cuts`` maps a group key to increasing row counts c_1 < c_2 < ...: rows ranked below c_1
    get segment 0, rows ranked in [c_1, c_2) get 1, and so on.  Segment sizes are exact.
    ``content`` names the columns that make a row what it is; rows equal in ``key`` and
    ``content`` are interchangeable, and a cut inside such a group re-emits the group's copies
    per segment in parallel rather than numbering them in one task.
    """
    if extents is None:
        extents = group_extents(df, key, group)
    inner = {g: [c for c in cs if 0 < c < extents.get(g, (0,))[0]] for g, cs in cuts.items()}
    hits = locate_ranks(df, key, inner, group, extents)
    gcol, k = _group_col(group), F.col(key)
    seg = F.lit(0)
    split_ties = {}
    for g, cs in cuts.items():
        n = extents.get(g, (0,))[0]
        in_group = gcol.eqNullSafe(F.lit(g))
        for c in cs:
            if c <= 0:
                seg = seg + F.when(in_group, 1).otherwise(0)
            elif c < n:
                h = hits[(g, c)]
                seg = seg + F.when(in_group & (k >= F.lit(h.value)), 1).otherwise(0)
                if c - h.below > 0:
                    split_ties[(g, h.value)] = h
    labelled = df.withColumn(segment, seg.cast("int"))
    if not split_ties:
        return labelled
    tie_cond = None
    for (g, t) in split_ties:
        cond = gcol.eqNullSafe(F.lit(g)) & (k == F.lit(t))
        tie_cond = cond if tie_cond is None else tie_cond | cond
    plain = labelled.where(~tie_cond)
    regrouped = _reemit_ties(df.where(tie_cond), key, cuts, content, group, split_ties, segment)
    return plain.unionByName(regrouped.select(*plain.columns))


def _reemit_ties(ties: DataFrame, key: str, cuts: dict, content: list[str], group: str | None,
                 split_ties: dict, segment: str) -> DataFrame:
    """Re-emit tied rows cut by one or more boundaries, with exact copies per segment."""
    cols = list(dict.fromkeys(([group] if group else []) + [key] + content))
    extra = [c for c in ties.columns if c not in cols]
    if extra:
        raise ValueError(f"columns {extra} are not part of the row content")
    groups = ties.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    rows = groups.limit(LISTED_TIES + 1).collect()
    if len(rows) > LISTED_TIES:
        return _order_ties(ties, key, cuts, cols, group, split_ties, segment)
    rows.sort(key=lambda r: tuple(repr(r[c]) for c in cols))
    plan = []
    offset: dict = defaultdict(int)
    for r in rows:
        g = r[group] if group else 0
        h = split_ties[(g, r[key])]
        start = h.below + offset[(g, r[key])]
        copies = int(r["_copies"])
        offset[(g, r[key])] += copies
        edges = sorted(cuts[g])
        for s in range(len(edges) + 1):
            lo = edges[s - 1] if s else 0
            hi = edges[s] if s < len(edges) else None
            a = max(start, lo)
            b = start + copies if hi is None else min(start + copies, hi)
            if b > a:
                plan.append(tuple(r[c] for c in cols) + (s, b - a))
    schema = T.StructType([ties.schema[c] for c in cols] + [
        T.StructField(segment, T.IntegerType(), False), T.StructField("_copies", T.LongType(), False)])
    counts = ties.sparkSession.createDataFrame(plan, schema)
    return replicate(counts, "_copies").drop("_copies")


def _order_ties(ties: DataFrame, key: str, cuts: dict, content: list[str], group: str | None,
                split_ties: dict, segment: str) -> DataFrame:
    """Cut rows of equal keys where a second hash of their content, independent of the first, puts them."""
    if key == SECOND_KEY:
        raise RuntimeError(f"over {LISTED_TIES} distinct rows share both hash values")
    parts = [x for c in content for x in (F.col(c), F.col(c).isNull())]
    low = F.hash(F.lit(1), *reversed(parts)).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    hashed = ties.withColumn(SECOND_KEY, F.shiftleft(F.hash(*parts).cast("long"), 32).bitwiseOR(low))
    out = None
    for (g, value), hit in split_ties.items():
        own = hashed.where(_group_col(group).eqNullSafe(F.lit(g)) & (F.col(key) == F.lit(value)))
        # Cuts before these rows raise all their segments, cuts behind them none.
        cut = segment_rows(own, SECOND_KEY, {0: [c - hit.below for c in cuts[g]]}, content, segment=segment)
        out = cut if out is None else out.unionByName(cut)
    return out.drop(SECOND_KEY)


def replicate(df: DataFrame, copies: str, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Emit each row ``copies`` times, in pieces of at most ``chunk`` rows per task."""
    pieces = df.withColumn("_piece", F.explode(F.sequence(
        F.lit(0), ((F.col(copies) - 1) / F.lit(chunk)).cast("long").cast("int"))))
    total = pieces.count()
    if total > 1:
        pieces = pieces.repartition(min(total, 4096), "_piece", *[c for c in df.columns if c != copies])
    size = F.least(F.lit(chunk).cast("long"), F.col(copies) - F.col("_piece") * F.lit(chunk))
    return (pieces.withColumn("_one", F.explode(F.sequence(F.lit(1), size.cast("int"))))
            .drop("_piece", "_one"))
