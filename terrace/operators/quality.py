"""Data-quality checks and source profiles; each returns a DataFrame of findings.

Every check is one aggregate per table (a single scan with map-side partial
aggregation); results are reshaped with ``unpivot``/``explode`` on the
aggregated row, so nothing is collected to the driver. Distinct counts group
by the value first, so a value that holds a third of the rows is reduced
map-side before it reaches a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, StructType

from terrace.functions import columns as C


def is_missing(c: str | Column, dtype=None) -> Column:
    """Null, or NaN for floating-point columns."""
    col = C.col_(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


# ------------------------------------------------------------------ profiles


def profile(df: DataFrame, dataset: str, entity: str, period: Column) -> DataFrame:
    """Rows, distinct non-null entities and the earliest and latest valid period of one table.

    ``period`` is a text column that sorts chronologically (``yyyy-MM-dd`` or
    ``yyyy``), null where the value is invalid. Grouping on the entity first
    makes the distinct count a count of groups.
    """
    per_entity = df.groupBy(entity).agg(
        F.count(F.lit(1)).alias("n"), F.min(period).alias("lo"), F.max(period).alias("hi")
    )
    return per_entity.agg(
        F.sum("n").cast("long").alias("row_count"),
        F.count(entity).alias("entity_count"),
        F.min("lo").alias("first_period"),
        F.max("hi").alias("last_period"),
    ).select(F.lit(dataset).alias("dataset"), "row_count", "entity_count", "first_period", "last_period")


def source_profile(quotes: DataFrame, esg: DataFrame, energy: DataFrame) -> DataFrame:
    """Profile of the three raw sources: rows, distinct entities, first and last period."""
    stocks = profile(quotes, "stocks", "ticker", C.format_date(C.parse_date("date")))
    scores = profile(esg, "esg", "ticker", C.format_date(C.parse_date("last_processing_date")))
    capacity = profile(energy, "energy", "country", year_text(F.col("year")))
    return stocks.unionByName(scores).unionByName(capacity)


def distinct_values(df: DataFrame, col: str, count_name: str = "rows") -> DataFrame:
    """Every distinct non-null value of ``col`` exactly as stored, with its row count."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def grand_totals(df: DataFrame, cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Row count and ungrouped sums of ``cols`` (NaN ignored like null), unrounded."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(C.nan_to_null(c)).alias(n) for c, n in zip(cols, names)],
    )


def source_totals(datasets: Mapping[str, tuple[DataFrame | None, str]]) -> DataFrame:
    """Rows and distinct entities per dataset plus a ``total`` row; absent datasets are skipped.

    ``datasets`` maps a name to ``(frame or None, entity column)``.
    """
    parts = [
        df.groupBy(entity)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum("n").cast("long").alias("row_count"), F.count(entity).alias("entity_count"))
        .select(F.lit(name).alias("dataset"), "row_count", "entity_count")
        for name, (df, entity) in datasets.items()
        if df is not None
    ]
    if not parts:
        raise ValueError("no dataset is present")
    per = parts[0]
    for p in parts[1:]:
        per = per.unionByName(p)
    total = per.agg(
        F.lit("total").alias("dataset"),
        F.sum("row_count").cast("long").alias("row_count"),
        F.lit(None).cast("long").alias("entity_count"),
    )
    return per.unionByName(total)


def orphan_keys(child: DataFrame, parent: DataFrame, key: str, count_name: str = "rows") -> DataFrame:
    """Distinct non-null child keys with no parent row, with their child row counts.

    The child is counted per key before the anti-join, so the join sees one
    row per key rather than every child row.
    """
    counts = distinct_values(child, key, count_name)
    return counts.join(parent.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


# ------------------------------------------------------------------ null shares


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Null count and share of every column of ``df``, one scan; NaN counts as null, '' does not."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f"__n{i}") for i, f in enumerate(fields)],
    )
    long = agg.select(
        "__rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("c"),
    )
    return long.select(
        F.lit(table_name).alias("table_name"),
        F.col("c.column_name").alias("column_name"),
        F.col("__rows").alias("row_count"),
        F.col("c.null_count").alias("null_count"),
        C.count_ratio_pct(F.col("c.null_count"), F.col("__rows"), 2).alias("null_pct"),
    )


def null_percentages(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null shares of every column of every table, one aggregate per table."""
    frames = [null_counts(df, name) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------------ value rules


@dataclass(frozen=True)
class Rule:
    """A row-level rule over the columns it reads; a row breaks it when ``ok()`` is false."""

    name: str
    reads: tuple[str, ...]
    ok: Callable[[], Column]


def between(c: str, lo: float, hi: float) -> Column:
    return (F.col(c) >= lo) & (F.col(c) <= hi)


def ordered(*cols: str) -> Column:
    """Each column at most the next one."""
    cond = F.lit(True)
    for a, b in zip(cols, cols[1:]):
        cond = cond & (F.col(a) <= F.col(b))
    return cond


def positive(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) > 0)
    return cond


# Documented value ranges (bounds inclusive) and price-consistency rules.
ESG_RULES = (
    Rule("total_score_15_45", ("total_esg_risk_score",), lambda: between("total_esg_risk_score", 15, 45)),
    Rule("environmental_5_20", ("environmental_risk",), lambda: between("environmental_risk", 5, 20)),
    Rule("social_5_15", ("social_risk",), lambda: between("social_risk", 5, 15)),
    Rule("governance_5_15", ("governance_risk",), lambda: between("governance_risk", 5, 15)),
    Rule("controversy_0_5", ("controversy_score",), lambda: between("controversy_score", 0, 5)),
)
ENERGY_RULES = (
    Rule("capacity_factor_005_095", ("capacity_factor",), lambda: between("capacity_factor", 0.05, 0.95)),
)
QUOTE_RULES = (
    Rule("close_within_low_high", ("low", "close", "high"), lambda: ordered("low", "close", "high")),
    Rule("open_within_low_high", ("low", "open", "high"), lambda: ordered("low", "open", "high")),
    Rule("prices_positive", ("open", "high", "low", "close"), lambda: positive("open", "high", "low", "close")),
    Rule("volume_non_negative", ("volume",), lambda: F.col("volume") >= 0),
)


def rule_violations(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """Rows checked and rows breaking each rule, one scan of ``df``.

    A row is checked by a rule when every column the rule reads is present
    (NaN counts as missing).
    """
    from terrace.sources.raw import nan_as_null

    clean = nan_as_null(df)
    aggs = []
    for i, r in enumerate(rules):
        checked = F.lit(True)
        for c in r.reads:
            checked = checked & F.col(c).isNotNull()
        aggs += [F.count_if(checked).alias(f"__c{i}"), F.count_if(checked & ~r.ok()).alias(f"__v{i}")]
    agg = clean.agg(*aggs)
    long = agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r.name).alias("rule"), F.col(f"__c{i}").alias("checked"), F.col(f"__v{i}").alias("violations"))
                    for i, r in enumerate(rules)
                ]
            )
        ).alias("r")
    )
    return long.select(
        F.col("r.rule").alias("rule"),
        F.lit(table_name).alias("table_name"),
        F.col("r.checked").alias("checked"),
        F.col("r.violations").alias("violations"),
        C.count_ratio_pct(F.col("r.violations"), F.col("r.checked"), 2).alias("violation_pct"),
    )


def range_checks(quotes: DataFrame, esg: DataFrame, energy: DataFrame) -> DataFrame:
    """Violations of the value-range and price-consistency rules across the raw sources."""
    return (
        rule_violations(esg, "esg_scores", ESG_RULES)
        .unionByName(rule_violations(energy, "energy_capacity", ENERGY_RULES))
        .unionByName(rule_violations(quotes, "quotes", QUOTE_RULES))
    )


# ------------------------------------------------------------------ schemas


def _fits(c: str, actual, expected) -> Column:
    """True when a non-null value converts to the expected type."""
    col = F.col(c)
    if isinstance(expected, DateType) and not isinstance(actual, DateType):
        return C.parse_date(col.cast("string")).isNotNull()
    return col.try_cast(expected).isNotNull()


def schema_check(df: DataFrame, expected: StructType) -> DataFrame:
    """Missing, unexpected and mistyped columns, with counts of values that do not fit.

    One row per column of either schema. ``bad_values`` counts non-null
    values that do not convert to the expected type (dates must be valid
    ``yyyy-MM-dd`` text); it is null for missing and unexpected columns.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in expected.fields}
    names = list(wanted) + [n for n in actual if n not in wanted]
    aggs = [
        F.count_if(F.col(n).isNotNull() & ~_fits(n, actual[n], wanted[n])).alias(f"__b{i}")
        for i, n in enumerate(names)
        if n in actual and n in wanted
    ]
    agg = df.agg(*aggs) if aggs else df.limit(1).select(F.lit(0).alias("__none"))
    rows = []
    for i, n in enumerate(names):
        exp_t = wanted[n].simpleString() if n in wanted else None
        act_t = actual[n].simpleString() if n in actual else None
        if act_t is None:
            status = "missing"
        elif exp_t is None:
            status = "unexpected"
        elif act_t != exp_t:
            status = "mistyped"
        else:
            status = "ok"
        bad = F.col(f"__b{i}").cast("long") if (n in actual and n in wanted) else F.lit(None).cast("long")
        rows.append(
            F.struct(
                F.lit(n).alias("column_name"),
                F.lit(exp_t).cast("string").alias("expected_type"),
                F.lit(act_t).cast("string").alias("actual_type"),
                F.lit(status).alias("status"),
                bad.alias("bad_values"),
            )
        )
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


QUOTES_EXPECTED = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "date", "type": "date", "nullable": True, "metadata": {}},
            {"name": "ticker", "type": "string", "nullable": True, "metadata": {}},
            {"name": "open", "type": "double", "nullable": True, "metadata": {}},
            {"name": "high", "type": "double", "nullable": True, "metadata": {}},
            {"name": "low", "type": "double", "nullable": True, "metadata": {}},
            {"name": "close", "type": "double", "nullable": True, "metadata": {}},
            {"name": "volume", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)


def quote_failures(quotes: DataFrame) -> DataFrame:
    """Raw quotes with ``failed_columns``: the checks each row fails, in the order date, close, volume.

    A row fails on date when it is null or not a valid ``yyyy-MM-dd`` date, on
    close when it is null or NaN, on volume when it is null.
    """
    failed = F.array_compact(
        F.array(
            F.when(C.parse_date("date").isNull(), F.lit("date")),
            F.when(F.col("close").isNull() | F.isnan("close"), F.lit("close")),
            F.when(F.col("volume").isNull(), F.lit("volume")),
        )
    )
    return quotes.withColumn("failed_columns", failed)


def split_quarantine(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with typed date, quarantined rows with all input columns and failed_columns)."""
    flagged = quote_failures(quotes)
    valid = flagged.where(F.size("failed_columns") == 0).drop("failed_columns").withColumn(
        "date", C.parse_date("date")
    )
    quarantine = flagged.where(F.size("failed_columns") > 0)
    return valid, quarantine


# ------------------------------------------------------------------ coverage and counts


def period_bounds(df: DataFrame, dataset: str, period: Column, formatted) -> DataFrame:
    """Observed first and last non-null period of one table, as text."""
    return df.agg(F.min(period).alias("lo"), F.max(period).alias("hi")).select(
        F.lit(dataset).alias("dataset"), formatted(F.col("lo")).alias("observed_first"), formatted(F.col("hi")).alias("observed_last")
    )


def year_text(c: Column) -> Column:
    """A year as four-digit text."""
    return F.lpad(c.cast("string"), 4, "0")


def date_coverage(
    stocks: DataFrame, esg: DataFrame, energy: DataFrame, expected: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Observed first and last period of each silver table against the expected ones.

    ``expected`` maps ``stocks``, ``esg`` and ``energy`` to (first, last) as
    text in the same form as the observed values (``yyyy-MM-dd`` or ``yyyy``).
    """
    observed = (
        period_bounds(stocks, "stocks", F.col("date"), C.format_date)
        .unionByName(period_bounds(esg, "esg", F.col("last_processing_date"), C.format_date))
        .unionByName(period_bounds(energy, "energy", F.col("year"), year_text))
    )
    exp = F.create_map(
        *[x for name, (lo, hi) in expected.items() for x in (F.lit(name), F.array(F.lit(lo), F.lit(hi)))]
    )
    with_exp = observed.select(
        "*",
        exp[F.col("dataset")][0].alias("expected_first"),
        exp[F.col("dataset")][1].alias("expected_last"),
    )
    ok = F.coalesce(
        (F.col("observed_first") == F.col("expected_first")) & (F.col("observed_last") == F.col("expected_last")),
        F.lit(False),
    )
    return with_exp.withColumn("status", F.when(ok, "PASS").otherwise("FAIL"))


def reconcile_counts(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows in, out and lost between two layers per dataset, with PASS or FAIL.

    PASS when ``0 < rows_out <= rows_in``.
    """
    parts = []
    for name, (before, after) in pairs.items():
        parts.append(before.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows_in"), F.lit(0).cast("long").alias("rows_out")))
        parts.append(after.agg(F.lit(name).alias("dataset"), F.lit(0).cast("long").alias("rows_in"), F.count(F.lit(1)).alias("rows_out")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.groupBy("dataset").agg(F.sum("rows_in").alias("rows_in"), F.sum("rows_out").alias("rows_out"))
    ok = (F.col("rows_out") > 0) & (F.col("rows_out") <= F.col("rows_in"))
    return out.select(
        "dataset",
        "rows_in",
        "rows_out",
        (F.col("rows_in") - F.col("rows_out")).alias("rows_lost"),
        C.count_ratio_pct(F.col("rows_in") - F.col("rows_out"), F.col("rows_in"), 2).alias("lost_pct"),
        F.when(ok, "PASS").otherwise("FAIL").alias("status"),
    )
