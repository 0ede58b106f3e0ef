from pyspark.sql import functions as F

from tabprep.operators import ranking
from tabprep.operators.ranking import rank_rows
from tabprep.sources.tables import with_table_position


def test_table_position_across_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(0, 30, numPartitions=3).withColumn("v", F.col("id") * 10).write.parquet(path)
    df = with_table_position(spark.read.parquet(path), "pos")
    rows = df.collect()
    assert sorted(r["pos"] for r in rows) == list(range(30))
    files = sorted(spark.read.parquet(path).select(F.input_file_name().alias("f"), "id").collect())
    order = [r["id"] for r in files]
    by_pos = [r["id"] for r in sorted(rows, key=lambda r: r["pos"])]
    assert by_pos == order


def test_rank_rows_distributed_path_matches_local(spark, monkeypatch):
    df = spark.range(0, 500, numPartitions=6).select(
        (F.col("id") % 37).alias("k"), (F.col("id") * 7 % 500).alias("v"))
    local = {(r["k"], r["v"]): r["rank"] for r in rank_rows(df, [F.desc("k"), F.asc("v")]).collect()}
    monkeypatch.setattr(ranking, "LOCAL_RANK_LIMIT", 10)
    spread = {(r["k"], r["v"]): r["rank"] for r in rank_rows(df, [F.desc("k"), F.asc("v")]).collect()}
    assert sorted(local.values()) == list(range(1, 501))
    assert local == spread
