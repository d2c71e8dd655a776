"""Operators over history tables: many rows per parent key, ordered by a day or month column.

Design notes for large, skewed inputs (one key may hold a large share of all rows):

* ``latest`` finds each key's top order value with a partially aggregated ``max`` (map-side
  combine shrinks a hot key to one row per input partition) and keeps rows by a semi-join on
  ``(key, order value)``. The join hashes on the order value too, so a hot key's rows spread over
  as many tasks as it has distinct order values, and adaptive execution may split what remains.
  A window partitioned by the key would instead sort every row of a hot key in one task.
* ``combine_children`` reproduces the averages and modes of a parent row joined to all rows of
  several child tables without ever materialising the child-by-child product: each child is
  first reduced per link (sums, counts, value counts), and those reduced rows are weighted by
  the number of rows the other children contribute.
* ``attach`` is a left join written as an inner join plus the unmatched parents, so a hot key
  on the child side can be split by adaptive execution.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.columns import is_fractional, is_integral, quote, sql_string, stack_expr


def _as_list(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def group_max(df: DataFrame, keys, order_col: str) -> DataFrame:
    """Per key group: the largest non-null ``order_col`` (a hash aggregate, partial before the
    shuffle). Columns: the keys and ``order_col``."""
    keys = _as_list(keys)
    return df.where(F.col(order_col).isNotNull()).groupBy(*keys).agg(F.max(order_col).alias(order_col))


def _latest_one(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    top = group_max(df, keys, order_col).select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], F.col(order_col).alias("__o")
    )
    cond = [df[k].eqNullSafe(top[f"__k{i}"]) for i, k in enumerate(keys)]
    cond.append(df[order_col] == top["__o"])
    # Only the few top rows are held in memory; the history itself is neither sorted nor broadcast to.
    return df.join(top.hint("shuffle_hash"), reduce(lambda a, b: a & b, cond), "left_semi")


def latest(df: DataFrame, keys, order_by) -> DataFrame:
    """Rows at their key group's most recent order value; all ties stay.

    ``order_by`` is one column or a cascade: with ``[first, second]`` the rows at the largest
    ``first`` are kept, then among them the rows at the largest ``second``. Rows with a null
    order value never survive, so a group whose top rows all lack ``second`` vanishes rather
    than falling back to older rows. A null key forms a group of its own.

    Each step is a hash aggregate of the maximum and a semi-join on ``(key, order value)``;
    later steps of a cascade only see the rows the earlier steps kept.
    """
    keys = _as_list(keys)
    out = df
    for order_col in _as_list(order_by):
        out = _latest_one(out, keys, order_col)
    return out


def with_group_max(df: DataFrame, keys, col: str, out: str) -> DataFrame:
    """Attach the group's maximum of ``col`` to every row.

    This is a key-partitioned window, so every row of a group meets in one task; it suits
    groups of bounded size. ``latest`` selects rows at the maximum without it.
    """
    from pyspark.sql import Window

    return df.withColumn(out, F.max(col).over(Window.partitionBy(*_as_list(keys))))


def tied_latest(df: DataFrame, keys, order_col: str) -> DataFrame:
    """Keys whose latest order value is held by two or more rows (exact repeats count).

    Columns: the keys, ``latest_value``, ``n_tied_rows``. Rows are first counted per
    ``(key, order value)``; the per-key maximum is then matched against those counts, so only
    reduced data is joined and no window is needed.
    """
    keys = _as_list(keys)
    per_value = (
        df.where(F.col(order_col).isNotNull())
        .groupBy(*keys, order_col)
        .agg(F.count(F.lit(1)).alias("n_tied_rows"))
    )
    top = per_value.groupBy(*keys).agg(F.max(order_col).alias("latest_value")).select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], "latest_value"
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]
    cond.append(F.col(order_col) == F.col("latest_value"))
    joined = per_value.join(top, reduce(lambda a, b: a & b, cond), "inner")
    return joined.select(*keys, "latest_value", "n_tied_rows").where(F.col("n_tied_rows") >= 2)


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Keys that occur more than once, with their row counts."""
    keys = _as_list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def duplicate_rows(df: DataFrame, keys) -> DataFrame:
    """Rows whose non-null key occurs more than once."""
    keys = _as_list(keys)
    return df.join(duplicate_keys(df, keys).select(*keys), keys, "left_semi")


def unique_rows(df: DataFrame, keys) -> DataFrame:
    """Rows whose key occurs exactly once, plus every row with a null key."""
    keys = _as_list(keys)
    return df.join(duplicate_keys(df, keys).select(*keys), keys, "left_anti")


def collapse_mean(df: DataFrame, keys) -> DataFrame:
    """One row per key: every other column becomes the mean of its non-null values (double)."""
    keys = _as_list(keys)
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in rest])


def collapse_by_type(df: DataFrame, keys) -> DataFrame:
    """One row per key: integral columns take their most frequent non-null value (ties to the
    smallest), fractional columns their mean; other columns are not carried."""
    keys = _as_list(keys)
    aggs = []
    for f in df.schema.fields:
        if f.name in keys:
            continue
        if is_integral(f.dataType):
            aggs.append(F.mode(f.name, True).alias(f.name))
        elif is_fractional(f.dataType):
            aggs.append(F.avg(f.name).cast("double").alias(f.name))
    return df.groupBy(*keys).agg(*aggs)


def enrich(parent: DataFrame, child: DataFrame, keys, suffix: str) -> DataFrame:
    """Left-join child columns onto the parent; clashing child names get ``suffix``."""
    from featurelab.functions.columns import suffix_collisions

    keys = _as_list(keys)
    child = suffix_collisions(child, parent.columns, keys, suffix)
    return parent.join(child, keys, "left")


def attach(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Left join of child rows onto parent rows, as an inner join plus the unmatched parents.

    Adaptive execution can split a hot key of an inner join on either side, while a left
    outer join only allows splitting its left side; a child key holding a large share of the
    child's rows would otherwise land in one task. Parents whose key matches no child row
    (null keys included) appear once with null child columns.
    """
    child_cols = [f for f in child.schema.fields if f.name != key]
    matched = parent.join(child, key, "inner")
    keys = child.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = parent.join(keys, key, "left_anti").select(
        *parent.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in child_cols]
    )
    return matched.unionByName(unmatched)


def combine_children(
    parent: DataFrame,
    children: dict[str, DataFrame],
    link: str,
    group: str,
    how: str = "by_type",
) -> DataFrame:
    """Collapse each parent row joined to all rows of several child tables, per ``group``.

    The result equals: left-join ``parent`` to every child on ``link`` (a parent row with t_c
    rows in child c yields the product of max(1, t_c) rows), then per ``group`` take, column by
    column, the mean of non-null values, or with ``how='by_type'`` the most frequent non-null
    value of integral columns (ties to the smallest) and the mean of the others.

    Nothing is multiplied out and no raw child row is joined. Every child is first reduced per
    link by partial aggregation: row counts, sums and non-null counts for means, value counts
    for modes. Only those reduced rows meet the parent's ``(link, group)`` pairs, where each is
    weighted by the row counts of the other children (and a parent row by all of them). A link
    holding a large share of a child's rows therefore costs one row per input partition before
    the shuffle.

    Column names must be unique across the parent and the children apart from ``link``.
    Output columns: ``group``, then parent columns, then each child's columns, in order; the
    link column is not carried. Modes keep their column type; means are double.
    """
    if how not in ("by_type", "mean"):
        raise ValueError("how must be 'by_type' or 'mean'")
    frames = {"__parent": parent, **children}
    cols = {
        name: [c for c in df.columns if c not in (group, link)] for name, df in frames.items()
    }
    types = {c: frames[n].schema[c].dataType for n in frames for c in cols[n]}
    order = [c for n in frames for c in cols[n]]
    mode_cols = {c for c in order if how == "by_type" and is_integral(types[c])}
    mean_cols = {c for c in order if c not in mode_cols and (is_fractional(types[c]) or is_integral(types[c]))}

    # One aggregation per child and link: its row count, and sums and non-null counts of its
    # mean columns. Every parent row carries max(1, count) of each child; a null link matches
    # nothing, so it weighs 1.
    child_means = {n: [c for c in cols[n] if c in mean_cols] for n in children}
    child_modes = {n: [c for c in cols[n] if c in mode_cols] for n in children}
    per_child = {}
    for name, df in children.items():
        aggs = ["count(1) AS __n"]
        for i, c in enumerate(child_means[name]):
            aggs.append(f"sum(CAST({quote(c)} AS DOUBLE)) AS __s_{i}")
            aggs.append(f"count({quote(c)}) AS __c_{i}")
        per_child[name] = df.where(F.col(link).isNotNull()).groupBy(link).agg(*[F.expr(a) for a in aggs])
    weighted = parent
    for name in children:
        weighted = weighted.join(
            per_child[name].select(link, F.col("__n").alias(f"__n_{name}")), link, "left"
        )
    weighted = weighted.selectExpr(
        *[quote(c) for c in parent.columns],
        *[f"CAST(greatest(coalesce(__n_{n}, 0), 1) AS BIGINT) AS __m_{n}" for n in children],
    )

    def weight(names) -> str:
        return " * ".join([f"__m_{n}" for n in names] or ["CAST(1 AS BIGINT)"])

    per_link = weighted.where(F.col(link).isNotNull()).select(group, link, *[f"__m_{n}" for n in children])

    mean_parts, mode_parts = [], []
    # The parent's own rows, each weighted by the product of all child sizes.
    w_all = weight(children)
    p_means = [c for c in cols["__parent"] if c in mean_cols]
    p_modes = [c for c in cols["__parent"] if c in mode_cols]
    mean_parts.append(
        weighted.selectExpr(
            quote(group),
            *[f"CAST({quote(c)} AS DOUBLE) * ({w_all}) AS {quote('__s_' + c)}" for c in p_means],
            *[f"CASE WHEN {quote(c)} IS NOT NULL THEN {w_all} END AS {quote('__c_' + c)}" for c in p_means],
        )
    )
    if p_modes:
        mode_parts.append(
            weighted.selectExpr(
                quote(group),
                f"{w_all} AS w",
                stack_expr([(sql_string(c), f"CAST({quote(c)} AS BIGINT)") for c in p_modes], ("column_name", "value")),
            ).where(F.col("value").isNotNull())
        )
    for name, child in children.items():
        w_others = weight([n for n in children if n != name])
        if child_means[name]:
            mean_parts.append(
                per_child[name].join(per_link, link, "inner").selectExpr(
                    quote(group),
                    *[f"__s_{i} * ({w_others}) AS {quote('__s_' + c)}" for i, c in enumerate(child_means[name])],
                    *[f"__c_{i} * ({w_others}) AS {quote('__c_' + c)}" for i, c in enumerate(child_means[name])],
                )
            )
        if child_modes[name]:
            counts = (
                child.where(F.col(link).isNotNull())
                .selectExpr(
                    quote(link),
                    stack_expr(
                        [(sql_string(c), f"CAST({quote(c)} AS BIGINT)") for c in child_modes[name]],
                        ("column_name", "value"),
                    ),
                )
                .where(F.col("value").isNotNull())
                .groupBy(link, "column_name", "value")
                .agg(F.count(F.lit(1)).alias("__k"))
            )
            mode_parts.append(
                counts.join(per_link, link, "inner").selectExpr(
                    quote(group), "column_name", "value", f"__k * ({w_others}) AS w"
                )
            )

    means_long = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), mean_parts)
    # The parent contributes a row for each of its groups, so every group appears here.
    means = means_long.groupBy(group).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[
            F.expr(f"try_divide(sum({quote('__s_' + c)}), CAST(sum({quote('__c_' + c)}) AS DOUBLE))").alias(c)
            for c in order
            if c in mean_cols
        ],
    )
    out = means
    if mode_parts:
        value_weights = (
            reduce(lambda a, b: a.unionByName(b), mode_parts)
            .groupBy(group, "column_name", "value")
            .agg(F.sum("w").alias("w"))
        )
        best = value_weights.groupBy(group, "column_name").agg(
            F.min(F.struct((-F.col("w")).alias("nw"), F.col("value").alias("value"))).alias("b")
        )
        modes = (
            best.groupBy(group)
            .pivot("column_name", [c for c in order if c in mode_cols])
            .agg(F.first(F.col("b")["value"]))
            .withColumnRenamed(group, "__g")
        )
        out = means.join(modes, F.col(group).eqNullSafe(F.col("__g")), "left")
    return out.select(
        group,
        *[
            F.col(c).cast(types[c]).alias(c) if c in mode_cols else F.col(c).cast("double").alias(c)
            for c in order
            if c in mode_cols or c in mean_cols
        ],
    )
