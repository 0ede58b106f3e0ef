import numpy as np
import pandas as pd
import pytest

from tabprep.operators.comparables import neighbour_median

SCHEMA = "rooms int, kind string, area double, price double"


def brute_force(rows):
    out = []
    for i, (rooms, kind, area, price) in enumerate(rows):
        near = [p for j, (r, k, a, p) in enumerate(rows) if i != j and (r, k) == (rooms, kind)
                and None not in (area, price, a, p) and 10 * abs(a - area) <= area]
        out.append((rooms, kind, area, price, len(near), float(np.median(near)) if near else None))
    return sorted(out, key=repr)


def found(spark, rows, **options):
    df = neighbour_median(spark.createDataFrame(rows, SCHEMA), ["rooms", "kind"], "area", "price", **options)
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("slice_cells", [7, 20_000])
def test_equals_brute_force_when_one_group_holds_most_rows(spark, slice_cells):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(1, 4)) if i % 3 else 2, "flat" if i % 2 else None, float(rng.integers(20, 60)),
             float(rng.integers(1, 30) * 100)) for i in range(600)]
    rows += [(2, "flat", 40.0, 500.0)] * 200  # copies count each
    assert found(spark, rows, slice_cells=slice_cells) == brute_force(rows)


def test_bounds_gaps_and_lonely_rows(spark):
    rows = [(1, "a", 100.0, 1.0), (1, "a", 90.0, 2.0), (1, "a", 110.0, 4.0), (1, "a", 110.5, 8.0), (1, "b", 100.0, 3.0),
            (1, "a", None, 5.0), (1, "a", 100.0, None), (None, None, 0.0, 0.0), (None, None, 0.0, 0.0)]
    out = found(spark, rows)
    assert out == brute_force(rows)
    assert (1, "a", 100.0, 1.0, 2, 3.0) in out and (1, "b", 100.0, 3.0, 0, None) in out
    assert found(spark, rows[:1]) == [(1, "a", 100.0, 1.0, 0, None)]
    assert neighbour_median(spark.createDataFrame([], SCHEMA), ["rooms", "kind"], "area", "price").count() == 0


def test_an_extra_zero_changes_only_the_rows_own_ratio(spark):
    rows = [(1, "a", 50.0 + i, 100.0 + i) for i in range(5)]
    before = pd.DataFrame(found(spark, rows)).iloc[:, 5]
    typed = [(1, "a", 50.0, 1000.0), *rows[1:]]
    after = {r[2]: r[5] for r in found(spark, typed)}
    assert after[50.0] == before[0]
