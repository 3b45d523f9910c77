"""CSV and JSON dumps come back typed by name."""

from pyspark.sql import types as T

from ringside.sources.raw import read_career_records_json, read_csv, write_csv, write_json

SCHEMA = T.StructType([T.StructField("EVENT", T.StringType()), T.StructField("ROUND", T.IntegerType()),
                       T.StructField("NOTE", T.StringType())])


def test_columns_bind_by_name(spark, tmp_path):
    df = spark.createDataFrame([(0, 3, "5' 11\"", "x"), (1, None, "a, b", "y")], "idx int, ROUND int, EVENT string, MORE string")
    write_csv(df, str(tmp_path / "c"))
    got = read_csv(spark, str(tmp_path / "c"), SCHEMA)
    assert got.schema == SCHEMA
    assert {tuple(r) for r in got.collect()} == {("5' 11\"", 3, None), ("a, b", None, None)}


def test_index_column_of_an_untyped_scan_goes(spark, tmp_path):
    (tmp_path / "c.csv").write_text(",EVENT\n0,one\n")
    assert [r.asDict() for r in read_csv(spark, str(tmp_path / "c.csv")).collect()] == [{"EVENT": "one"}]


def test_career_records_round_trip(spark, tmp_path):
    write_json(spark.createDataFrame([("more", "Ana Réed", "3")], "extra string, name string, wins string"), str(tmp_path / "j"))
    row = read_career_records_json(spark, str(tmp_path / "j")).first()
    assert (row.name, row.wins, row.losses) == ("Ana Réed", "3", None)
