"""CSV files come back as they were written, and columns are found by name."""

from terrace.sources import csv as CSV
from terrace.sources import schemas


def test_texts_survive_a_round_trip(spark, tmp_path):
    texts = ["a,b", 'say "hi"', '"', "back\\slash", "end\\", 'both \\" of them', "two\nlines", "cr\r\nlf", " spaces ", "NA", "#x", "é", None]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "name string, n bigint")
    CSV.csv_export(df.repartition(3), str(tmp_path / "t"))
    got = CSV.csv_scan(spark, str(tmp_path / "t"), df.schema).orderBy("n").collect()
    assert [r.name for r in got] == texts


def test_columns_are_found_by_name_and_bad_numbers_are_missing(spark, tmp_path):
    (tmp_path / "q.csv").write_text("ticker,volume,date,open,high,low,close\nA,100.0,2024-01-02,1,2,3,4\nB,100.7,d,1,2,3,4\nC,1e20,d,1,2,3,4\n")
    got = CSV.csv_scan(spark, str(tmp_path), schemas.QUOTES_CSV).orderBy("ticker").collect()
    assert (got[0].date, got[0].ticker, got[0].open, got[0].close) == ("2024-01-02", "A", 1.0, 4.0)
    assert [r.volume for r in got] == [100, None, None]
