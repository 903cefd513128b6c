"""General table operators: shaping, filters, joins, grouping, ordering and set operations.

Each is one or two DataFrame calls, named for what it does, so plans read as a sequence of steps and
Catalyst still sees one declarative plan (filters and projections push down, joins pick their strategy).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when a count proves it at most this many rows.
BROADCAST_ROWS = 1_000_000


def shape_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                  rename: Mapping[str, str] | None = None, first: Sequence[str] = ()) -> DataFrame:
    """Select, drop, rename and reorder columns in one projection."""
    rename = dict(rename or {})
    cols = [c for c in (keep if keep is not None else df.columns) if c not in set(drop)]
    front = [c for c in cols if c in set(first) or rename.get(c) in set(first)]
    ordered = front + [c for c in cols if c not in set(front)]
    return df.select(*[F.col(f"`{c}`").alias(rename.get(c, c)) for c in ordered])


def filter_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose column equals any listed value."""
    return df.where(F.col(col).isin(list(values)))


def drop_where(df: DataFrame, *conditions: Column) -> DataFrame:
    """Remove rows where any condition is true; an unknown (null) condition keeps the row."""
    drop = F.lit(False)
    for cond in conditions:
        drop = drop | F.coalesce(cond, F.lit(False))
    return df.where(~drop)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a null in any column, or in the named ones."""
    return df.na.drop(subset=list(subset) if subset else None)


def with_row_id(df: DataFrame, name: str = "row_id", key: Sequence[str] | None = None) -> DataFrame:
    """A unique id per row: the hash-free natural key when given, else a unique (not consecutive) number."""
    if key:
        return df.withColumn(name, F.concat_ws("|", *[F.col(k).cast("string") for k in key]))
    return df.withColumn(name, F.monotonically_increasing_id())


def _bounded(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def join_dimensions(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """Chain of inner equi-joins to lookup tables, broadcasting each that a count proves small."""
    out = fact
    for dim, key in dims:
        out = out.join(_bounded(dim), key if isinstance(key, str) else list(key), "inner")
    return out


def join_labels(df: DataFrame, labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on a composite key; duplicated label keys multiply rows (see ``duplicate_keys``)."""
    return df.join(labels, list(keys), "inner")


def keep_matching(df: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Semi join: rows with a match in ``other``."""
    return df.join(other, key if isinstance(key, str) else list(key), "left_semi")


def drop_matching(df: DataFrame, other: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Anti join: rows without a match in ``other``."""
    return df.join(other, key if isinstance(key, str) else list(key), "left_anti")


def attach_lookup(df: DataFrame, table: DataFrame, where: Column, order_by: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Add the first matching lookup row's columns (such as a hub location) to every row as literals.

    The lookup is one row found by a filter and an ordered limit; it is an error when nothing matches.
    """
    row = table.where(where).orderBy(*order_by).select(*columns).limit(1).collect()
    if not row:
        raise ValueError("no lookup row matches")
    return df.withColumns({c: F.lit(row[0][c]) for c in columns})


def frequency(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group, largest first; rows with a null key are left out."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    keyed = df.where(present)
    return keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).orderBy(F.desc(name), *keys)


def non_null_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Non-null count of every other column per group."""
    return df.groupBy(*by).agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns if c not in set(by)])


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column, null included."""
    return df.select(col).distinct()


def distinct_count(df: DataFrame, col: str, name: str = "distinct") -> DataFrame:
    """Exact number of distinct non-null values."""
    return df.agg(F.count_distinct(col).alias(name))


def group_totals(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sums of many measures by key (or overall with no keys); an all-null sum is 0."""
    aggs = [F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def conversion_rate(df: DataFrame, by: str, success: Column, attempt: Column, digits: int = 4) -> DataFrame:
    """Per group with a success: successes, attempts and 100 × successes / attempts, half-even rounded."""
    per = df.where(F.col(by).isNotNull()).groupBy(by).agg(F.count_if(success).alias("successes"),
                                                         F.count_if(attempt).alias("attempts"))
    return (per.where(F.col("successes") > 0)
            .withColumn("pct", F.bround(F.try_divide(F.col("successes") * F.lit(100.0),
                                                     F.col("attempts").cast("double")), digits)))


def category_share(df: DataFrame, col: str, digits: int = 4) -> DataFrame:
    """Rows per category and (share rounded half-even) × 100, with the total from one aggregate."""
    total = df.count()
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("pct", F.bround(F.col("rows") / F.lit(float(total)), digits) * 100)


def top_rows(df: DataFrame, order_by: Sequence[Column], k: int | None = None) -> DataFrame:
    """Sort (nulls last when descending) with an optional limit; give a unique tie-breaker last."""
    out = df.orderBy(*order_by)
    return out.limit(k) if k else out


def top_groups_by_mean(df: DataFrame, by: str, col: str, k: int = 5) -> DataFrame:
    """Groups with the highest mean of ``col`` over their non-null rows, ties by group key."""
    means = df.groupBy(by).agg(F.avg(col).alias(f"mean_{col}")).where(F.col(f"mean_{col}").isNotNull())
    return means.orderBy(F.desc(f"mean_{col}"), F.asc(by)).limit(k)


def ratio_leaders(df: DataFrame, by: Sequence[str], num: str, den: str, k: int = 30) -> DataFrame:
    """Groups with the highest ratio of totals; zero denominators are dropped."""
    totals = df.groupBy(*by).agg(F.coalesce(F.sum(num), F.lit(0)).alias(num),
                                 F.coalesce(F.sum(den), F.lit(0)).alias(den))
    return (totals.withColumn("ratio", F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")))
            .where(F.col("ratio").isNotNull()).orderBy(F.desc("ratio"), *by).limit(k))


def stack_tables(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; columns absent from a table become null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def common_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both tables."""
    return a.intersect(b)
