"""Stored layouts: file skipping, file counts, folder placement; content never changes."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark import StorageLevel
from pyspark.sql import functions as F

from terrace.plans import gold as G
from terrace.plans import runs
from terrace.plans import bronze as B
from terrace.sources import raw, schemas
from terrace.sources import storage as st
from tests.compare import _key


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def file_ranges(path, column):
    out = []
    for f in st.data_files_local(path):
        meta = pq.ParquetFile(f).metadata
        idx = meta.schema.to_arrow_schema().get_field_index(column)
        lo, hi = None, None
        for g in range(meta.num_row_groups):
            s = meta.row_group(g).column(idx).statistics
            if s is None or not s.has_min_max:
                continue
            lo = s.min if lo is None else min(lo, s.min)
            hi = s.max if hi is None else max(hi, s.max)
        out.append((lo, hi))
    return out


def test_zorder_files_skip_on_ticker_and_on_date(spark, sf_dir, tmp_path):
    gold = G.quotes_moving_avg(runs.silver_quotes_frame(spark, sf_dir))
    path = str(tmp_path / "clustered")
    st.zorder_write(gold, path, ["ticker", "date"], n_files=16)
    stored = st.read_table(spark, path)
    assert rows(stored) == rows(gold)
    tickers = file_ranges(path, "ticker")
    dates = file_ranges(path, "date")
    assert len(tickers) >= 8
    some_ticker = gold.groupBy("ticker").count().orderBy(F.desc("count")).first().ticker
    some_date = gold.select(F.max("date")).first()[0]
    ticker_share = sum(1 for lo, hi in tickers if lo <= some_ticker <= hi) / len(tickers)
    date_share = sum(1 for lo, hi in dates if lo <= some_date <= hi) / len(dates)
    assert ticker_share <= 0.5 and date_share <= 0.5


def test_zorder_write_computes_its_rows_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    given = [(f"T{i % 7}" if i % 9 else None, dt.date(2024, 1, 1 + i % 28) if i % 11 else None, i % 50) for i in range(400)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(given, 4).map(counted), "ticker string, day date, n int")
    st.zorder_write(df, str(tmp_path / "t"), ["ticker", "day"], n_files=4)
    assert computed.value == len(given)
    assert rows(st.read_table(spark, str(tmp_path / "t"))) == sorted(given, key=_key)
    assert df.storageLevel == StorageLevel.NONE
    df.persist()
    st.zorder_write(df, str(tmp_path / "again"), ["ticker", "day"], n_files=4)
    assert df.storageLevel != StorageLevel.NONE  # rows that the caller keeps stay kept
    df.unpersist()


def test_compaction_caps_files_and_keeps_source(spark, small_dir, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    st.write_table(B.bronze_quotes(raw.quotes(spark, small_dir)).repartition(7), src)
    before = sorted(os.listdir(src))
    st.compact_table(spark, src, dst, 2)
    assert len(st.data_files_local(dst)) <= 2
    assert sorted(os.listdir(src)) == before
    assert rows(st.read_table(spark, dst)) == rows(st.read_table(spark, src))


def test_partitioned_write_places_rows_in_their_year(spark, small_dir, tmp_path):
    silver = runs.silver_quotes_frame(spark, small_dir)
    path = str(tmp_path / "by_year")
    st.partitioned_write(silver, path, ["year"], cluster_by=["date", "ticker"])
    stored = st.read_partitioned(spark, path, schemas.STOCKS_CLEAN)
    placed = stored.select("year", F.input_file_name().alias("f")).collect()
    for r in placed:
        folder = "year=__HIVE_DEFAULT_PARTITION__" if r.year is None else f"year={r.year}"
        assert f"/{folder}/" in r.f
    cols = [c for c in stored.columns if c != "processed_timestamp"]
    assert rows(stored.select(cols)) == rows(silver.select(cols))


def test_bucketed_tables_of_two_roots_do_not_mix(spark, tmp_path):
    rows = spark.createDataFrame([("A", 1), ("B", 2)], "ticker string, n int")
    first, one = st.bucketed_overwrite(rows, str(tmp_path / "one"), "silver", "two_roots", "ticker")
    _, two = st.bucketed_overwrite(rows.filter("n = 2"), str(tmp_path / "two"), "silver", "two_roots", "ticker")
    assert first.row_count == 2 and spark.table(one).count() == 2
    assert spark.table(two).count() == spark.table("silver.two_roots").count() == 1
    st.bucketed_overwrite(rows.filter("n = 1"), str(tmp_path / "one"), "silver", "two_roots", "ticker")
    assert [r.ticker for r in spark.table(one).collect()] == ["A"]
