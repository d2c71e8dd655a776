"""The credit feature recipe: seven tables to one numeric, null-free row per applicant.

Stages, each a DataFrame transformation:

1. drop redundant columns and spare foreign keys;
2. sum the twenty document flags into ``flag_documents`` (before pruning, so the total always
   covers all twenty; a null flag makes the total null and the fill step supplies its mode);
3. prune columns with at least 1% nulls (six tables; installment payments are only counted);
4. encode string columns with code dictionaries fitted on the whole pruned tables;
5. bureau: latest monthly status rows per credit, joined to each applicant's latest credits
   (by credit day, then update day), ties averaged;
6. previous loans: each applicant's latest applications with their latest cash and card
   balance rows and missed-payment counts, ties collapsed by type (mode for integral columns,
   mean for fractional ones) without materialising the cash-by-card product;
7. left-join both onto the applicants, tagging clashing names;
8. fill what is still missing by column role.

Pruning and code fitting see whole tables before any latest-row filter, and the only values that
reach the driver are per-column statistics and pruned column names. Category dictionaries and
latest rows are written once and read from there by all later steps; the joined table is
checkpointed once so that the fill statistics and the final write do not recompute the joins.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.columns import (
    combine_flags,
    missed_payment,
    string_columns,
    tag_shared_columns,
)
from featurelab.operators.encode import CategoryCodes
from featurelab.operators.history import combine_children, latest
from featurelab.operators.impute import fill_values, impute
from featurelab.operators.profile import sparse_report
from featurelab.sources.tables import (
    APPLICANT_KEY,
    APPLICATION,
    BUREAU,
    BUREAU_BALANCE,
    BUREAU_KEY,
    CREDIT_CARD,
    INSTALLMENTS,
    LABEL,
    POS_CASH,
    PREVIOUS,
    PREVIOUS_KEY,
    PROTECTED_COLUMNS,
    PRUNED_TABLES,
)
from featurelab.workspace import saved_together

# Per history table, the key and the order columns of its latest rows.
LATEST_BY = {
    BUREAU: (APPLICANT_KEY, ["days_credit", "days_credit_update"]),
    BUREAU_BALANCE: (BUREAU_KEY, ["months_balance"]),
    PREVIOUS: (APPLICANT_KEY, ["days_decision"]),
    POS_CASH: (PREVIOUS_KEY, ["months_balance"]),
    CREDIT_CARD: (PREVIOUS_KEY, ["months_balance"]),
}

# The twenty document flags of an application, summed into one count.
DOCUMENT_FLAGS = [f"flag_document_{i}" for i in range(2, 22)]


@dataclass(frozen=True)
class Recipe:
    """Settings of the credit feature job."""

    drop: dict = field(
        default_factory=lambda: {
            APPLICATION: ["flag_work_phone", "region_rating_client"],
            POS_CASH: [APPLICANT_KEY],
            CREDIT_CARD: [APPLICANT_KEY],
            INSTALLMENTS: [APPLICANT_KEY],
        }
    )
    sparse_threshold: float = 0.01
    document_flags: tuple = tuple(DOCUMENT_FLAGS)
    document_total: str = "flag_documents"
    code_suffix: str = "_indexed"
    # Suffixes for names shared by previous applications and their cash and card balances.
    sibling_tags: dict = field(
        default_factory=lambda: {PREVIOUS: "_prev_app", POS_CASH: "_pos_cash", CREDIT_CARD: "_credit_card"}
    )
    bureau_suffix: str = "_bureau"
    previous_suffix: str = "_prev"
    missed_column: str = "num_missed_payments"


def drop_columns(tables: dict[str, DataFrame], recipe: Recipe) -> dict[str, DataFrame]:
    """Remove the recipe's redundant columns; absent names are ignored."""
    return {n: df.drop(*recipe.drop.get(n, [])) for n, df in tables.items()}


def prune_tables(tables: dict[str, DataFrame], recipe: Recipe) -> tuple[dict[str, DataFrame], dict[str, list[str]]]:
    """Drop sparse columns of the pruned tables; returns the tables and what was dropped.

    Keys, the label and the document total (a derived feature that replaces the flags) are
    never pruned.
    """
    protect = PROTECTED_COLUMNS + (recipe.document_total,)
    names = [n for n in PRUNED_TABLES if n in tables]
    # All tables are profiled in one job; only the pruned column names reach the driver.
    reports = [sparse_report(tables[n], n, recipe.sparse_threshold, protect) for n in names]
    rows = reduce(lambda a, b: a.unionByName(b), reports).select("table_name", "column_name").collect()
    dropped = {n: [] for n in names}
    for r in rows:
        dropped[r["table_name"]].append(r["column_name"])
    out = dict(tables)
    for n in names:
        out[n] = tables[n].drop(*dropped[n])
    return out, dropped


@dataclass(frozen=True)
class Fitted:
    """What whole tables decide before any row is turned into features: which columns are pruned and
    the codes of those string columns that stay."""

    pruned: dict[str, list[str]]
    codes: dict[str, CategoryCodes]


def _prepared(tables: dict[str, DataFrame], recipe: Recipe) -> dict[str, DataFrame]:
    """Tables without redundant columns and with the document flags summed, so the total always
    covers all of them."""
    t = drop_columns(tables, recipe)
    if APPLICATION in t:
        t[APPLICATION] = document_total(t[APPLICATION], recipe)
    return t


def prune_and_fit(
    tables: dict[str, DataFrame], recipe: Recipe, codes_path: str | None = None
) -> tuple[dict[str, DataFrame], dict[str, list[str]], dict[str, CategoryCodes]]:
    """Prepared tables without their sparse columns, what was dropped, and the category codes.

    Codes are fitted for the columns that stay, so the values of a pruned one are never counted.
    They are written to ``codes_path`` if given.
    """
    t, dropped = prune_tables(_prepared(tables, recipe), recipe)
    strings = {n: (t[n], string_columns(t[n])) for n in PRUNED_TABLES if n in t}
    return t, dropped, CategoryCodes.fit_tables(strings, recipe.code_suffix, codes_path)


def document_total(app: DataFrame, recipe: Recipe) -> DataFrame:
    """Replace the document flags by their row-wise sum (null when any flag is null)."""
    flags = [c for c in recipe.document_flags if c in app.columns]
    if not flags:
        return app
    return app.withColumn(recipe.document_total, combine_flags(flags)).drop(*flags)


def missed_counts(inst: DataFrame, out: str = "num_missed_payments") -> DataFrame:
    """Per non-null loan id: ``out`` (late or short payment rows, int) and ``n_payment_rows``."""
    flag = missed_payment("days_instalment", "days_entry_payment", "amt_instalment", "amt_payment")
    return (
        inst.where(F.col(PREVIOUS_KEY).isNotNull())
        .groupBy(PREVIOUS_KEY)
        .agg(F.sum(flag).cast("int").alias(out), F.count(F.lit(1)).alias("n_payment_rows"))
    )


def latest_rows(tables: dict[str, DataFrame], codes: dict[str, CategoryCodes] | None = None) -> dict[str, DataFrame]:
    """The latest rows of each history table, encoded when codes are given, written once."""
    rows = {n: latest(tables[n], *by) for n, by in LATEST_BY.items() if n in tables}
    return saved_together({n: codes[n].transform(df) if codes else df for n, df in rows.items()})


def bureau_block(latest_credit: DataFrame, latest_balance: DataFrame) -> DataFrame:
    """Each applicant's latest credits with their latest balance rows, averaged to one row."""
    # Equal to averaging the credits left-joined to their balance rows, without the join.
    return combine_children(
        latest_credit, {BUREAU_BALANCE: latest_balance}, link=BUREAU_KEY, group=APPLICANT_KEY, how="mean"
    )


def previous_block(rows: dict[str, DataFrame], inst: DataFrame, recipe: Recipe) -> DataFrame:
    """Each applicant's latest previous loans, their latest cash and card balances and missed
    payments, collapsed by type to one row. ``rows`` has the latest rows of the three tables."""
    tagged = tag_shared_columns(
        {n: rows[n] for n in (PREVIOUS, POS_CASH, CREDIT_CARD)},
        recipe.sibling_tags,
        keys=(PREVIOUS_KEY, APPLICANT_KEY),
    )
    missed = missed_counts(inst, recipe.missed_column).select(PREVIOUS_KEY, recipe.missed_column)
    return combine_children(
        tagged[PREVIOUS],
        {POS_CASH: tagged[POS_CASH], CREDIT_CARD: tagged[CREDIT_CARD]} | saved_together({"missed": missed}),
        link=PREVIOUS_KEY,
        group=APPLICANT_KEY,
    )


def _suffix_map(cols, taken, keys, suffix) -> dict[str, str]:
    return {c: (c + suffix if c in taken and c not in keys else c) for c in cols}


@dataclass
class FeatureTable:
    """The joined table before filling, with the column roles the fill rules need and, for
    every column, the table and column it came from."""

    joined: DataFrame
    code_columns: list[str]
    entity_columns: list[str]
    pruned: dict[str, list[str]]
    codes: dict[str, CategoryCodes]
    sources: dict[str, tuple[str, str]]


def _sibling_names(frames: dict[str, list[str]], tags: dict[str, str], keys) -> dict[str, tuple[str, str]]:
    """Names the sibling tables' columns get from ``tag_shared_columns``, with their origin."""
    counts: dict[str, int] = {}
    for cols in frames.values():
        for c in cols:
            if c not in keys:
                counts[c] = counts.get(c, 0) + 1
    out = {}
    for name, cols in frames.items():
        for c in cols:
            if c not in keys:
                out[c + tags[name] if counts[c] > 1 else c] = (name, c)
    return out


def assemble(
    tables: dict[str, DataFrame], recipe: Recipe = Recipe(), fitted: Fitted | None = None, codes_path: str | None = None
) -> FeatureTable:
    """Stages 1 to 7: the joined, not yet filled feature table and its column roles.

    With ``fitted``, pruned columns and codes are taken from there and nothing is fitted.
    """
    if fitted:
        pruned, codes = fitted.pruned, fitted.codes
        t = {n: df.drop(*pruned.get(n, [])) for n, df in _prepared(tables, recipe).items()}
    else:
        t, pruned, codes = prune_and_fit(tables, recipe, codes_path)
    enc = {APPLICATION: codes[APPLICATION].transform(t[APPLICATION])} | latest_rows(t, codes)

    app = enc[APPLICATION]
    entity = [c for c in app.columns if c not in (APPLICANT_KEY, LABEL)]
    code_names = {c for cc in codes.values() for c in cc.code_columns()}
    sources = {c: (APPLICATION, c) for c in app.columns}

    bureau = bureau_block(enc[BUREAU], enc[BUREAU_BALANCE])
    b_map = _suffix_map(bureau.columns, set(app.columns), {APPLICANT_KEY}, recipe.bureau_suffix)
    bureau = bureau.select(*[F.col(c).alias(b_map[c]) for c in bureau.columns])
    for c, new in b_map.items():
        if c != APPLICANT_KEY:
            sources[new] = (BUREAU if c in enc[BUREAU].columns else BUREAU_BALANCE, c)

    prev = previous_block(enc, t[INSTALLMENTS], recipe)
    taken = set(app.columns) | set(bureau.columns)
    p_map = _suffix_map(prev.columns, taken, {APPLICANT_KEY}, recipe.previous_suffix)
    prev = prev.select(*[F.col(c).alias(p_map[c]) for c in prev.columns])
    origin = _sibling_names(
        {n: enc[n].columns for n in (PREVIOUS, POS_CASH, CREDIT_CARD)},
        recipe.sibling_tags,
        (PREVIOUS_KEY, APPLICANT_KEY),
    )
    origin[recipe.missed_column] = (INSTALLMENTS, recipe.missed_column)
    for c, new in p_map.items():
        if c != APPLICANT_KEY:
            sources[new] = origin[c]

    joined = app.join(bureau, APPLICANT_KEY, "left").join(prev, APPLICANT_KEY, "left")
    code_columns = [c for c in joined.columns if c in sources and sources[c][1] in code_names]
    return FeatureTable(joined, code_columns, entity, pruned, codes, sources)


def build_features(tables: dict[str, DataFrame], recipe: Recipe = Recipe(), checkpoint: bool = True) -> DataFrame:
    """The filled feature table: key, label and numeric features, one row per applicant."""
    ft = assemble(tables, recipe)
    joined = ft.joined.checkpoint(eager=True) if checkpoint else ft.joined
    fills = fill_values(joined, APPLICANT_KEY, LABEL, ft.code_columns, ft.entity_columns)
    return impute(joined, fills)
