import datetime as dt

import pytest

from tabprep.operators.clean import to_numeric
from tabprep.sources import manifest
from tabprep.sources.csv import read_csv, write_csv
from tabprep.streaming import manifest_stream

HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
# Made-up manifest lines for the test: a BOM header, CRLF endings, quoted commas and quotes,
# null tokens, and broken lines of each kind.
LINES = [
    ("f1.csv", 1, "﻿" + HEADER + "\r"),
    ("f1.csv", 2, '1,0,3,"Doe, Mr. John",male,22.5,1,0,A/5 21171,7.25,,S\r'),
    ("f1.csv", 3, '2,1,1,"Roe, Mrs. Ann ""Annie""",female,NA,1,0,"PC, 17599",71.2833,C85,C\r'),
    ("f1.csv", 4, "\r"),
    ("f1.csv", 5, '3,1,third,"Poe, Miss. Lu",female,26,0,0,STON/O2. 3101282,7.925,,S'),
    ("f1.csv", 6, '4,1,1,"Moe, Mrs. Jo",female,about thirty,1,0,113803,53.1,C123,S'),
    ("f1.csv", 7, '5,0,3,"Unclosed, Mr. X,male,35,0,0,373450,8.05,,S'),
    ("f1.csv", 8, '6,0,3,"Few, Mr. Y",male,,0,0,330877'),
    ("f1.csv", 9, '7,0,1,"Null, Mr. Z",None,NaN,0,0,17463,#N/A,E46,n/a'),
]


def _lines(spark, rows, landed=dt.datetime(2026, 1, 3, 10, 0)):
    data = [(i, f, n, t, landed + dt.timedelta(seconds=i)) for i, (f, n, t) in enumerate(rows)]
    return spark.createDataFrame(data, manifest_stream.LINES_SCHEMA)


def test_ingest_typed_rows_and_quarantine(spark):
    typed, quarantine = manifest.ingest(_lines(spark, LINES))
    rows = {r["line_no"]: r for r in typed.collect()}
    assert sorted(rows) == [2, 3, 9]
    assert rows[2]["name"] == "Doe, Mr. John" and rows[2]["age"] == 22.5 and rows[2]["cabin"] is None
    assert rows[3]["name"] == 'Roe, Mrs. Ann "Annie"' and rows[3]["age"] is None
    assert rows[3]["ticket"] == "PC, 17599" and rows[3]["fare"] == 71.2833
    assert rows[9]["sex"] is None and rows[9]["fare"] is None and rows[9]["embarked"] is None
    bad = {r["line_no"]: r["reason"] for r in quarantine.collect()}
    assert set(bad) == {5, 6, 7, 8}
    assert "Pclass" in bad[5] and "Age" in bad[6]


def test_second_landing_counts_once(spark):
    twice = LINES + [(f, n, t) for f, n, t in LINES]
    typed, _ = manifest.ingest(_lines(spark, twice))
    assert typed.count() == 3
    audit = manifest.file_audit(_lines(spark, twice)).first()
    assert (audit["landings"], audit["lines"], audit["data_lines"], audit["valid"], audit["invalid"]) == (2, 9, 7, 3, 4)


def test_numbers_are_strict_and_other_text_is_set_aside(spark):
    numbers, aside = manifest.split_numbers(_lines(spark, LINES))
    assert [tuple(r) for r in aside.collect()] == [(5, "age", "about thirty")]
    out = {r["line_id"]: (r["age"], r["fare"]) for r in to_numeric(numbers, ["age", "fare"]).collect()}
    assert out == {1: (22.5, 7.25), 2: (None, 71.2833), 4: (26.0, 7.925), 8: (None, None)}
    for text in ("22d", "Infinity", "about thirty", "1,5", " 1", "1\n"):
        with pytest.raises(Exception, match="is not a number"):
            to_numeric(spark.createDataFrame([(text,)], "age string"), ["age"]).collect()


def test_any_line_is_parsed_or_set_apart(spark):
    # Made-up hostile lines for the test.
    long = "x" * 1_000_000
    line = "%s,0,3,%s,male,1,0,0,t,1,,S"
    rows = [("h.csv", 2, line % (1, f'"{long}"')), ("h.csv", 3, line % (2, f'"{long}')),
            ("h.csv", 4, line % (3, '"' + '""' * 300_000 + '"')), ("h.csv", 5, line % ("9" * 30, "n")),
            ("h.csv", 6, line % (5, '"a\u2028b, \x01c \x01"')), ("h.csv", 7, line % (6, 'a"b"')),
            ("h.csv", 8, line % (7, '"a"b"')), ("h.csv", 9, line % (8, '"a","')), ("h.csv", 10, line % (9, '""'))]
    typed, quarantine = manifest.ingest(_lines(spark, rows))
    assert {r["line_no"]: r["name"] for r in typed.collect()} == {
        2: long, 4: '"' * 300_000, 6: "a\u2028b, \x01c \x01", 10: None}
    assert {r["line_no"] for r in quarantine.collect()} == {3, 5, 7, 8, 9}


def test_types_follow_the_values_of_each_file(spark):
    big = [("big.csv", 1, HEADER), ("big.csv", 2, f"{'9' * 30},1,2,n,m,3,0,0,t,,,"), ("empty.csv", 1, HEADER)]
    lines = _lines(spark, LINES + LINES + big)
    types = manifest.column_types(lines)
    out = {(r["file_name"], r["column_name"]): (r["data_type"], r["non_null"], r["null_count"]) for r in types.collect()}
    assert len(out) == 36
    assert out["f1.csv", "PassengerId"] == ("bigint", 5, 0) and out["f1.csv", "Pclass"] == ("string", 5, 0)
    assert out["f1.csv", "Age"] == ("string", 3, 2) and out["f1.csv", "Fare"] == ("double", 4, 1)
    assert out["big.csv", "PassengerId"] == ("double", 1, 0) and out["big.csv", "Cabin"] == ("double", 0, 1)
    assert out["empty.csv", "Age"] == ("double", 0, 0)
    table = manifest.typed_by_values(lines, types)
    kinds = dict(table.dtypes)
    assert (kinds["passenger_id"], kinds["survived"], kinds["age"]) == ("double", "bigint", "string")
    assert table.count() == 6


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Made-up awkward values for the test.
    rows = [(1, 'Comma, "quoted" name', "\ttab", " lead", float("nan")),
            (2, "", None, "trail ", 1.0000000000000002),
            (3, "Zoë Ünïcode " + "x" * 300, "line\nbreak", None, None)]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, x double")
    path = str(tmp_path / "csv")
    write_csv(df, path)
    write_csv(df, path)  # overwrites
    back = read_csv(spark, path, df.schema).collect()
    assert sorted(map(repr, back)) == sorted(map(repr, df.collect()))


def test_stream_restart_neither_loses_nor_doubles(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    later = LINES[:5]
    second = [(f.replace("f1", "f2"), n, t) for f, n, t in LINES]
    _lines(spark, later).write.parquet(str(source / "part1"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = manifest_stream.start_ingest(spark, str(source), out, ckpt)
    q.awaitTermination()
    # More files land, including a repeat landing of the first file; the job restarts.
    _lines(spark, LINES[5:] + LINES[:3], dt.datetime(2026, 1, 3, 14, 0)).write.parquet(str(source / "part2"))
    _lines(spark, second, dt.datetime(2026, 1, 9, 8, 0)).write.parquet(str(source / "part3"))
    q = manifest_stream.start_ingest(spark, str(source), out, ckpt)
    q.awaitTermination()
    got = sorted((r["file_name"], r["line_no"]) for r in manifest_stream.read_ingested(spark, out).collect())
    assert got == [("f1.csv", 2), ("f1.csv", 3), ("f1.csv", 9), ("f2.csv", 2), ("f2.csv", 3), ("f2.csv", 9)]


def test_quality_stream_matches_batch_counts_across_restart(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    first_day = dt.datetime(2026, 1, 3, 23, 0)
    # The repeat landing of f1 crosses midnight; its lines must stay on the first day.
    _lines(spark, LINES + LINES, first_day).write.parquet(str(source / "part1"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    manifest_stream.start_quality(spark, str(source), out, ckpt).awaitTermination()
    again = [(f, n, t) for f, n, t in LINES]
    _lines(spark, again, dt.datetime(2026, 1, 4, 3, 0)).write.parquet(str(source / "part2"))
    later = [(f.replace("f1", "f3"), n, t) for f, n, t in LINES]
    _lines(spark, later, dt.datetime(2026, 1, 6, 9, 0)).write.parquet(str(source / "part3"))
    manifest_stream.start_quality(spark, str(source), out, ckpt).awaitTermination()
    got = {r["day"].isoformat(): (r["rows"], r["null_age"], r["null_fare"], r["null_embarked"], r["invalid"])
           for r in manifest_stream.read_quality(spark, out).collect()}
    assert got == {"2026-01-03": (3, 2, 1, 1, 4), "2026-01-06": (3, 2, 1, 1, 4)}


def test_quality_moves_lines_to_an_earlier_landing_that_arrives_later(spark, tmp_path):
    source, out, ckpt = tmp_path / "source", str(tmp_path / "out"), str(tmp_path / "ckpt")
    source.mkdir()
    broken = [(f, n, "x" if n == 2 else t) for f, n, t in LINES]
    for name, rows, day in (("a", LINES, 5), ("b", broken, 2), ("c", LINES, 3)):
        _lines(spark, rows, dt.datetime(2026, 1, day, 12)).write.parquet(str(source / name))
        manifest_stream.start_quality(spark, str(source), out, ckpt).awaitTermination()
    days = [(r["day"].isoformat(), r["rows"], r["invalid"]) for r in manifest_stream.read_quality(spark, out).collect()]
    assert days == [("2026-01-02", 2, 5)]


def test_read_csv_with_null_tokens(spark, tmp_path):
    from pyspark.sql import types as T
    path = tmp_path / "raw"
    path.mkdir()
    # Made-up raw CSV for the test, with several spellings of "missing".
    (path / "part.csv").write_text('id,age,name\n1,22.5,"Doe, J"\n2,NA,null\n3,NaN,\n4,,"NA"\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("age", T.DoubleType()),
                           T.StructField("name", T.StringType())])
    rows = read_csv(spark, str(path), schema, null_tokens=["NA", "NaN", "null", ""]).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, 22.5, "Doe, J"), (2, None, None), (3, None, None), (4, None, None)]
    inferred = read_csv(spark, str(path), null_tokens=["NA", "NaN", "null", ""])
    assert [kind for _, kind in inferred.dtypes] == ["bigint", "double", "string"]
    assert sorted(inferred.collect()) == sorted(rows)


def test_streams_lose_no_late_line_and_count_in_utc(spark, tmp_path):
    source = tmp_path / "lines.parquet"
    source.mkdir()
    out = str(tmp_path)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        def land(name, rows, when):
            _lines(spark, rows, when).write.parquet(str(source / name))
            manifest_stream.start_ingest(spark, str(source), f"{out}/a", f"{out}/ca").awaitTermination()
            manifest_stream.start_quality(spark, str(source), f"{out}/b", f"{out}/cb").awaitTermination()

        utc = dt.timezone.utc
        land("one", LINES[:2], dt.datetime(2026, 1, 9, 20, tzinfo=utc))
        land("two", LINES[2:], dt.datetime(2026, 1, 3, 20, tzinfo=utc))  # older lines in a later batch
        land("three", LINES, dt.datetime(2026, 1, 19, 20, tzinfo=utc))  # the file again, ten days later
        rows = manifest_stream.read_ingested(spark, f"{out}/a").collect()
        assert sorted(r["line_no"] for r in rows) == [2, 3, 9]
        days = {r["day"].isoformat(): (r["rows"], r["invalid"]) for r in manifest_stream.read_quality(spark, f"{out}/b").collect()}
        assert days == {"2026-01-09": (1, 0), "2026-01-03": (2, 4)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
