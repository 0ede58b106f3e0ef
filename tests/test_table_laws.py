import os

from tabprep.plans import listings, tables


def test_features_target_round_trip(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    out = listings.listings_features_target(spark, folder)
    assert out.select("row_id").distinct().count() == out.count()
    features = out.drop("target")
    target = out.select("row_id", "target")
    back = features.join(target, "row_id").withColumnRenamed("target", "price").drop("row_id")
    raw = listings.listings(spark, folder)
    assert sorted(map(repr, back.select(*raw.columns).collect())) == sorted(map(repr, raw.collect()))


def test_shapes_count_every_row(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {r["table_name"]: (r["row_count"], r["column_count"]) for r in tables.table_shapes(spark, folder).collect()}
    for name, (rows, cols) in got.items():
        df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        assert (rows, cols) == (df.count(), len(df.columns))
