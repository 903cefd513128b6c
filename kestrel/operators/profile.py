"""Profiling and data-quality operators: null profiles, value domains, rule audits and summaries.

Every profile is one aggregate over the input followed by an unpivot of its single result row, so a
table is scanned once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.stats import exact_quantiles


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def missing_flag(df: DataFrame, column: str, sentinels: Sequence[str] = ()) -> Column:
    """True when the value is null, or, for a string column, equal to one of ``sentinels``."""
    col = F.col(_quote(column))
    if sentinels and isinstance(df.schema[column].dataType, T.StringType):
        return col.isNull() | col.isin(list(sentinels))
    return col.isNull()


def missing_profile(df: DataFrame, sentinels: Sequence[str] = ()) -> DataFrame:
    """Per column: Spark type name, rows, nulls, non-nulls and percent null.

    Strings listed in ``sentinels`` (such as ``'?'``) count as missing in string columns.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(missing_flag(df, c, sentinels)).alias(f"__n{i}") for i, c in enumerate(cols)])
    entries = ", ".join(f"{_sql_text(c)}, {_sql_text(df.schema[c].dataType.simpleString())}, __n{i}"
                        for i, c in enumerate(cols))
    long_form = counts.selectExpr("__rows", f"stack({len(cols)}, {entries}) AS (column_name, data_type, nulls)")
    return long_form.select(
        "column_name", "data_type", F.col("__rows").alias("rows"), "nulls",
        (F.col("__rows") - F.col("nulls")).alias("non_nulls"),
        F.try_divide(F.col("nulls") * F.lit(100.0), F.col("__rows")).alias("pct_null"))


def missing_patterns(df: DataFrame, cols: Sequence[str], sentinels: Sequence[str] = ()) -> DataFrame:
    """Rows per null pattern: a string with '1' where the column is missing and '0' where present."""
    pattern = F.concat(*[F.when(missing_flag(df, c, sentinels), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return df.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("rows"))


def correlation_pairs(df: DataFrame, cols: Sequence[str], min_rows: int = 2) -> DataFrame:
    """Pearson r for every pair (a before b) over rows where both are non-null, in one aggregate.

    r is null when fewer than ``min_rows`` rows pair up or when either side is constant.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    if not pairs:
        return df.sparkSession.createDataFrame([], "col_a STRING, col_b STRING, r DOUBLE")
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(_quote(a)).cast("double"), F.col(_quote(b)).cast("double")
        aggs += [F.corr(x, y).alias(f"r{i}"), F.count_if(x.isNotNull() & y.isNotNull()).alias(f"n{i}")]
    row = df.agg(*aggs)
    entries = ", ".join(f"{_sql_text(a)}, {_sql_text(b)}, r{i}, n{i}" for i, (a, b) in enumerate(pairs))
    long_form = row.selectExpr(f"stack({len(pairs)}, {entries}) AS (col_a, col_b, r, n)")
    return long_form.select("col_a", "col_b",
                            F.when(F.col("n") >= min_rows, F.nanvl(F.col("r"), F.lit(None))).alias("r"))


def missing_correlation(df: DataFrame, cols: Sequence[str], sentinels: Sequence[str] = ()) -> DataFrame:
    """Pearson r between the null flags of column pairs; always-full and always-empty columns skipped."""
    flags = df.select(*[missing_flag(df, c, sentinels).cast("int").alias(c) for c in cols])
    stats = flags.agg(*[F.sum(c).alias(c) for c in cols], F.count(F.lit(1)).alias("__rows")).first()
    varying = [c for c in cols if stats[c] is not None and 0 < stats[c] < stats["__rows"]]
    return correlation_pairs(flags, varying)


def domain_profile(df: DataFrame, max_levels: int = 30) -> DataFrame:
    """Per column: distinct values (null counted as one) and, below ``max_levels``, the sorted values.

    Values are text; null sorts first, then numbers numerically and text by byte order. Only columns
    with fewer than ``max_levels`` values collect a list, so no large group is gathered in one task.
    """
    cols = df.columns
    entries = []
    for c in cols:
        dtype = df.schema[c].dataType
        key = f"CAST({_quote(c)} AS DOUBLE)" if isinstance(dtype, T.NumericType) else "CAST(NULL AS DOUBLE)"
        entries.append(f"{_sql_text(c)}, CAST({_quote(c)} AS STRING), {key}")
    values = (df.selectExpr(f"stack({len(cols)}, {', '.join(entries)}) AS (column_name, value, num_key)")
              .distinct())
    values = values.persist()
    counts = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    small = counts.where(F.col("distinct_values") < max_levels).select("column_name")
    listed = (values.join(F.broadcast(small), "column_name", "left_semi")
              .groupBy("column_name")
              .agg(F.sort_array(F.collect_list(F.struct(F.col("value").isNotNull().alias("present"),
                                                        "num_key", "value"))).alias("sorted")))
    return (counts.join(listed, "column_name", "left")
            .select("column_name", "distinct_values",
                    F.transform("sorted", lambda s: s["value"]).alias("values")))


def rule_counts(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Rows for which each rule (a SQL predicate) is true, unknown counted as false; one row per rule."""
    names = list(rules)
    counts = df.agg(*[F.count_if(F.coalesce(F.expr(rules[n]), F.lit(False))).alias(f"c{i}")
                      for i, n in enumerate(names)])
    entries = ", ".join(f"{_sql_text(n)}, c{i}" for i, n in enumerate(names))
    return counts.selectExpr(f"stack({len(names)}, {entries}) AS (rule, rows)")


def rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """One output row per input row and rule it breaks, with the rule's name in ``rule``."""
    broken = F.array_compact(F.array(*[F.when(F.coalesce(F.expr(cond), F.lit(False)), F.lit(name))
                                       for name, cond in rules.items()]))
    return df.select("*", F.explode(broken).alias("rule"))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max of each column."""
    cols = list(cols)
    stats = df.agg(*[agg for i, c in enumerate(cols) for agg in (
        F.count(_quote(c)).alias(f"n{i}"), F.avg(F.col(_quote(c)).cast("double")).alias(f"mean{i}"),
        F.stddev_samp(F.col(_quote(c)).cast("double")).alias(f"std{i}"),
        F.min(F.col(_quote(c)).cast("double")).alias(f"min{i}"),
        F.max(F.col(_quote(c)).cast("double")).alias(f"max{i}"))])
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    entries = []
    for i, c in enumerate(cols):
        q = quartiles[c] or [None, None, None]
        lits = ", ".join("CAST(NULL AS DOUBLE)" if v is None else f"CAST({float(v)!r} AS DOUBLE)" for v in q)
        entries.append(f"{_sql_text(c)}, n{i}, mean{i}, std{i}, min{i}, {lits}, max{i}")
    return stats.selectExpr(
        f"stack({len(cols)}, {', '.join(entries)}) AS (column_name, count, mean, std, min, p25, p50, p75, max)")


def approx_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles (values that occur) of each column, in one aggregate."""
    cols = list(cols)
    stats = df.agg(*[agg for i, c in enumerate(cols) for agg in (
        F.count(_quote(c)).alias(f"n{i}"),
        F.percentile_approx(F.col(_quote(c)).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))])
    entries = ", ".join(f"{_sql_text(c)}, n{i}, q{i}[0], q{i}[1], q{i}[2]" for i, c in enumerate(cols))
    return stats.selectExpr(f"stack({len(cols)}, {entries}) AS (column_name, count, p25, p50, p75)")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations occurring more than once, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
