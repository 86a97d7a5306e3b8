"""Feature preparation: raw customer table to all-numeric training table.

Fitting (medians, category codes) is a pair of small aggregates; applying the fitted state is
a single projection, so it is stateless and works the same on a table and on a stream.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.contract import (
    CATEGORY_COLUMNS,
    DIRTY_NUMBER_COLUMN,
    FEATURES,
    ID_COLUMN,
    LABEL_COLUMN,
    MISSING_CATEGORY,
)
from riskframe.functions.labels import strict_label
from riskframe.functions.numeric import parse_plain_decimal
from riskframe.functions.ordered import running_totals

# Above this many (column, value) codes the codes are applied by join instead of a literal map.
MAX_LITERAL_CODES = 50_000


def drop_columns(df: DataFrame, columns: list[str], strict: bool) -> DataFrame:
    """Remove columns; with ``strict`` (training) a missing column is an error, otherwise
    (scoring) it is ignored."""
    missing = [c for c in columns if c not in df.columns]
    if strict and missing:
        raise ValueError(f"columns to drop are missing: {missing}")
    return df.drop(*[c for c in columns if c in df.columns])


def coerce_total_charges(df: DataFrame, source: str = DIRTY_NUMBER_COLUMN, target: str = "total_charges") -> DataFrame:
    """Add the parsed number of a text column (null when unparsable) and an ``is_missing`` flag."""
    return df.withColumn(target, parse_plain_decimal(source)).withColumn("is_missing", F.col(target).isNull())


def exact_median(df: DataFrame, value_col: str, group_cols: list[str] | None = None) -> DataFrame:
    """Exact median of the non-null values per group: the middle value, or the mean of the two.

    Values are counted per distinct value, ranked with distributed running sums and the one or
    two middle ranks picked out, so no task ever holds all values of a group.
    """
    group_cols = list(group_cols or [])
    gkey = group_cols or ["__all"]
    values = df.where(F.col(value_col).isNotNull())
    if not group_cols:
        values = values.withColumn("__all", F.lit(0))
    counts = values.groupBy(*gkey, value_col).agg(F.count(F.lit(1)).alias("n"))
    ranked = running_totals(counts, gkey, value_col, ["n"])
    sizes = counts.groupBy(*gkey).agg(F.sum("n").alias("total"))
    ranked = ranked.join(sizes, gkey)
    k1 = F.floor((F.col("total") - 1) / 2) + 1
    k2 = F.floor(F.col("total") / 2) + 1

    def holds(k):
        return (F.col("cum_n") - F.col("n") < k) & (k <= F.col("cum_n"))

    picked = ranked.groupBy(*gkey).agg(
        F.max(F.when(holds(k1), F.col(value_col))).alias("__lo"),
        F.max(F.when(holds(k2), F.col(value_col))).alias("__hi"),
        F.first("total").alias("n_values"),
    )
    out = picked.select(*gkey, ((F.col("__lo") + F.col("__hi")) / 2).alias("median"), "n_values")
    return out.drop("__all") if not group_cols else out


def fit_total_charges_median(df: DataFrame, source: str = DIRTY_NUMBER_COLUMN) -> float | None:
    """The exact median of the parsed TotalCharges values of all rows (repeats included)."""
    parsed = df.select(parse_plain_decimal(source).alias("v"))
    row = exact_median(parsed, "v").first()
    return None if row is None else row["median"]


def category_codes(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Code table: one row per (column_name, value) with code 0..k-1 in code-point order of value.

    Values compare exactly (case and spaces matter); null is the ordinary category 'nan'.
    The unpivot is aggregated map-side, so only distinct values are shuffled.
    """
    columns = columns or CATEGORY_COLUMNS
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(MISSING_CATEGORY)).alias("value"))
                    for c in columns
                ]
            )
        ).alias("kv")
    ).select("kv.column_name", "kv.value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    rank = Window.partitionBy("column_name").orderBy("value")
    return counts.select(
        "column_name", "value", (F.dense_rank().over(rank) - 1).cast("int").alias("code"), "n_rows"
    )


@dataclass
class PreparationState:
    """Fitted preparation: the TotalCharges median and the code of every category value."""

    median: float | None
    codes: dict[str, dict[str, int]] = field(default_factory=dict)
    # Set instead of ``codes`` when the code table is too large to inline as literals.
    codes_table: DataFrame | None = None

    def unseen_code(self, column: str) -> int:
        return len(self.codes.get(column, {}))


def fit_preparation(df: DataFrame, columns: list[str] | None = None) -> PreparationState:
    """Fit medians and codes on a raw table. Only these per-column summaries reach the driver."""
    columns = columns or CATEGORY_COLUMNS
    codes_df = category_codes(df, columns)
    n_codes = codes_df.count()
    if n_codes > MAX_LITERAL_CODES:
        return PreparationState(median=fit_total_charges_median(df), codes_table=codes_df)
    codes: dict[str, dict[str, int]] = {}
    for r in codes_df.select("column_name", "value", "code").collect():
        codes.setdefault(r["column_name"], {})[r["value"]] = r["code"]
    return PreparationState(median=fit_total_charges_median(df), codes=codes)


def encode_column(column: str, codes: dict[str, int], unseen: int | None = None):
    """Projection that maps a category column to its code; an unseen value gets ``unseen``."""
    if not codes:
        return F.lit(unseen if unseen is not None else 0).cast("int")
    mapping = F.create_map(*[x for kv in sorted(codes.items()) for x in (F.lit(kv[0]), F.lit(kv[1]))])
    key = F.coalesce(F.col(column), F.lit(MISSING_CATEGORY))
    code = F.try_element_at(mapping, key) if unseen is None else F.coalesce(F.try_element_at(mapping, key), F.lit(unseen))
    return code.cast("int")


def apply_codes_by_join(df: DataFrame, codes_df: DataFrame, columns: list[str]) -> DataFrame:
    """Encode with a shuffle join per column: the path for code tables too large to inline.

    An unseen value gets the number of the column's codes, as in ``encode_column``.
    """
    out = df
    unseen = {r["column_name"]: r["n"] for r in codes_df.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    for c in columns:
        table = codes_df.where(F.col("column_name") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__code_{c}")
        )
        out = out.join(table, F.coalesce(F.col(c), F.lit(MISSING_CATEGORY)) == F.col(f"__v_{c}"), "left")
        out = out.withColumn(c, F.coalesce(f"__code_{c}", F.lit(unseen.get(c, 0)))).drop(f"__v_{c}", f"__code_{c}")
    return out


def prepare_table(
    df: DataFrame,
    state: PreparationState,
    keep_id: bool = True,
    with_label: bool = True,
    carry: dict[str, str] | None = None,
) -> DataFrame:
    """Apply fitted preparation: codes for categories, parsed and imputed TotalCharges, 0/1 label.

    SeniorCitizen, tenure and MonthlyCharges pass unchanged. Column order is id, the 19
    features in contract order, then the label, then any raw columns named in ``carry``
    (output name to raw column).
    """
    carry = dict(carry or {})
    if state.codes_table is not None:
        for out_name, raw_name in carry.items():  # joined codes replace the raw columns
            df = df.withColumn(f"__raw_{out_name}", F.col(raw_name))
            carry[out_name] = f"__raw_{out_name}"
        df = apply_codes_by_join(df, state.codes_table, CATEGORY_COLUMNS)
    cols = []
    if keep_id:
        cols.append(F.col(ID_COLUMN))
    for c in FEATURES:
        if state.codes_table is not None and c in CATEGORY_COLUMNS:
            cols.append(F.col(c).cast("int"))
        elif c in state.codes or c in CATEGORY_COLUMNS:
            cols.append(encode_column(c, state.codes.get(c, {}), state.unseen_code(c)).alias(c))
        elif c == DIRTY_NUMBER_COLUMN:
            parsed = parse_plain_decimal(c)
            fill = F.lit(state.median).cast("double")
            cols.append(F.coalesce(parsed, fill).alias(c))
        else:
            cols.append(F.col(c))
    if with_label:
        cols.append(strict_label(LABEL_COLUMN).alias(LABEL_COLUMN))
    for out_name, raw_name in carry.items():
        cols.append(F.col(raw_name).alias(out_name))
    return df.select(*cols)


def prepare(df: DataFrame) -> tuple[DataFrame, PreparationState]:
    """Fit on the input and apply: raw table to all-numeric table, losing no rows."""
    state = fit_preparation(df)
    return prepare_table(df, state), state


def upload_matrix(df: DataFrame, state: PreparationState, carry: dict[str, str] | None = None) -> DataFrame:
    """Align a raw upload to the contract as doubles: absent features 0.0, missing values 0.0.

    ``carry`` keeps raw columns next to the features (output name to raw column).
    """
    prepared = prepare_table(
        _with_absent_features(df), state, keep_id=ID_COLUMN in df.columns, with_label=False, carry=carry
    )
    cols = [F.col(ID_COLUMN)] if ID_COLUMN in df.columns else []
    values = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES if c in df.columns}
    cols += [values.get(c, F.lit(0.0)).alias(c) for c in FEATURES]
    cols += [F.col(name) for name in (carry or {})]
    return prepared.select(*cols)


def _with_absent_features(df: DataFrame) -> DataFrame:
    for c in FEATURES:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def align_features(df: DataFrame, names: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Select the contract features by name as doubles: absent ones 0.0, unparsable ones 0.0."""
    names = names or FEATURES
    cols = [F.col(k) for k in (keep or [])]
    for c in names:
        if c in df.columns:
            cols.append(F.coalesce(F.col(c).try_cast("double"), F.lit(0.0)).alias(c))
        else:
            cols.append(F.lit(0.0).alias(c))
    return df.select(*cols)


def positional_features(df: DataFrame, width: int, keep: list[str] | None = None) -> DataFrame:
    """Take the first ``width`` non-key columns by position as an array of doubles.

    A row with a null value is not usable: ``ok`` is false and ``features`` is null.
    """
    keep = keep or []
    value_cols = [c for c in df.columns if c not in keep][:width]
    if len(value_cols) < width:
        raise ValueError(f"expected {width} feature columns, found {len(value_cols)}")
    arr = F.array(*[F.col(c).cast("double") for c in value_cols])
    ok = F.lit(True)
    for c in value_cols:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.select(*keep, F.when(ok, arr).alias("features"), ok.alias("ok"))


def profile(prepared: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """Row count, column count and positive rate of a prepared table."""
    return prepared.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(prepared.columns)).alias("n_columns"),
        F.avg(label).alias("positive_rate"),
    )


def state_frames(spark: SparkSession, state: PreparationState) -> tuple[DataFrame, DataFrame]:
    """The fitted state as two small tables, for persisting with a model bundle."""
    medians_df = spark.createDataFrame([(DIRTY_NUMBER_COLUMN, state.median)], "column_name string, median double")
    if state.codes_table is not None:
        return state.codes_table.select("column_name", "value", "code"), medians_df
    codes = [(c, v, k) for c, m in state.codes.items() for v, k in m.items()]
    codes_df = spark.createDataFrame(codes, "column_name string, value string, code int")
    return codes_df, medians_df


def state_from_frames(codes_df: DataFrame, medians_df: DataFrame) -> PreparationState:
    median_row = medians_df.where(F.col("column_name") == DIRTY_NUMBER_COLUMN).first()
    median = None if median_row is None else median_row["median"]
    if codes_df.count() > MAX_LITERAL_CODES:
        return PreparationState(median=median, codes_table=codes_df)
    codes: dict[str, dict[str, int]] = {}
    for r in codes_df.collect():
        codes.setdefault(r["column_name"], {})[r["value"]] = r["code"]
    return PreparationState(median=median, codes=codes)
