from pyspark.sql import functions as F

from tabprep.plans.register import FIELDS, merge_entries

SCHEMA = """source int, file_name string, line_no long, passenger_id long, survived long, pclass long, name string, sex string,
age double, sib_sp long, parch long, ticket string, fare double, cabin string, embarked string"""


def entry(source, number, name, age=30.0, line=0):
    return source, "f" if source else "", line, number, 1, 2, name, "male", age, 0, 0, "t", 7.5, None, "S"


def test_numbers_lead_to_the_kept_one_after_one_shuffle(spark):
    entries = spark.createDataFrame([
        entry(0, 5, "Ann"), entry(0, 5, "Ann"), entry(1, 3, " ANN ", line=2), entry(1, None, "ann", line=3),
        entry(1, None, "Bo", float("nan"), 5), entry(1, None, "Bo", None, 4), entry(0, 5, "Cy")], SCHEMA)
    merged = merge_entries(entries)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    rows = merged.orderBy(F.col("first.name"), "merged_id").collect()
    assert sorted((r["merged_id"] or 0, r["kept_id"] or 0) for r in rows) == [(0, 0), (3, 3), (5, 3), (5, 5)]
    people = {r["first"]["name"]: r for r in rows if r["first"]}
    assert {n: (r["id_count"], r["in_passengers"], r["in_manifests"]) for n, r in people.items()} == {
        " ANN ": (2, True, True), "Bo": (0, False, True), "Cy": (1, True, False)}
    assert people["Bo"]["first"].asDict().keys() == set(FIELDS)
