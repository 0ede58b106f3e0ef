from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabprep.functions.columns import numeric_columns
from tabprep.operators.outliers import remove_outliers
from tabprep.plans import listings, pricing


def test_prices_of_unseen_listings(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    priced = pricing.listing_prices(spark, folder, str(tmp_path))
    cleaned = listings.cleaned_listings(spark, folder)
    kept = remove_outliers(cleaned, numeric_columns(cleaned))
    rows = Counter(tuple(r) for r in priced.drop("predicted").collect())
    assert not rows - Counter(tuple(r) for r in kept.collect())
    assert rows.total() == -(-kept.count() // 5)
    assert priced.where("predicted IS NULL OR isnan(predicted)").isEmpty()
    errors = {r["model"]: r["mse"] for r in spark.read.parquet(f"{tmp_path}/validation").collect()}
    assert set(errors) == set(pricing.candidates())
    quality = spark.read.parquet(f"{tmp_path}/quality").first()
    assert quality["r2"] >= 0.4 and quality["n"] == rows.total()
    again = PipelineModel.load(f"{tmp_path}/model").transform(priced.drop("predicted")).agg(F.sum("predicted")).first()[0]
    assert again == pytest.approx(priced.agg(F.sum("predicted")).first()[0])


def test_choice_follows_validation_rows_and_takes_gaps(spark):
    rows = [(float(3 * a), float(a), "yes" if a % 2 else None) for a in range(40)]
    train = spark.createDataFrame(rows, "price double, area double, garden string")
    valid = spark.createDataFrame([(300.0, 100.0, "unseen"), (330.0, 110.0, None)], train.schema)
    model, errors = pricing.choose_model(train, valid, pricing.candidates())
    assert min(errors, key=errors.get) == "linear, penalty 0"
    assert [r["predicted"] for r in model.transform(valid).collect()] == pytest.approx([300, 330], rel=1e-3)
