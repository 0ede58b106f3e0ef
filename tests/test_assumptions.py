import numpy as np
import pandas as pd
import pytest

from tabprep.plans import study


def explained(x, y):
    """R2 of least squares with an intercept."""
    design = np.column_stack([np.ones(len(y)), x])
    left = y - design @ np.linalg.lstsq(design, y, rcond=None)[0]
    return 1 - left @ left / ((y - y.mean()) ** 2).sum(), left


def test_measures_equal_direct_fits(spark, tiny_dir):
    df = pd.read_parquet(f"{tiny_dir}/study_log.parquet").drop_duplicates().dropna()
    x, y = df[study.FEATURES].to_numpy(float), df[study.TARGET].to_numpy(float)
    r2, e = explained(x, y)
    m2, m3, m4 = (np.mean(e ** k) for k in (2, 3, 4))
    skewness, kurtosis = m3 / m2 ** 1.5, m4 / m2 ** 2 - 3
    squares = np.column_stack([x[:, i] * x[:, j] for i in range(3) for j in range(i, 3)])
    expected = {f"vif_{c}": 1 / (1 - explained(np.delete(x, i, 1), x[:, i])[0]) for i, c in enumerate(study.FEATURES)}
    expected |= {"skewness": skewness, "excess_kurtosis": kurtosis,
                 "jarque_bera": len(y) / 6 * (skewness ** 2 + kurtosis ** 2 / 4),
                 "breusch_pagan": len(y) * explained(x, e ** 2)[0],
                 "curvature": explained(np.column_stack([x, squares]), y)[0] - r2}
    got = {r["measure"]: r["value"] for r in study.regression_assumptions(spark, tiny_dir).collect()}
    assert got == pytest.approx(expected, rel=1e-6, abs=1e-9)
