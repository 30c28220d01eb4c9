"""Encoders that build a model's ``features`` column. Each is fitted on training data only."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    asinh,
    avg,
    coalesce,
    col,
    concat,
    equal_null,
    expr,
    from_json,
    get,
    lit,
    lower,
    pmod,
    posexplode,
    substr,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from driftmill.functions.columns import quoted
from driftmill.functions.numbers import finite_or_null, nan_to_null
from driftmill.ml.stages import FEATURES, Learner, Step
from driftmill.operators.cleaning import float_columns
from driftmill.operators.joins import fits_broadcast, join_lookup
from driftmill.operators.ordering import with_row_id
from driftmill.session import collect_bounded, materialize


def _append_features(df: DataFrame, new_features: Column) -> DataFrame:
    return df.withColumn(
        FEATURES,
        concat(FEATURES, new_features) if FEATURES in df.columns else new_features,
    )


@dataclass(eq=False)
class Numbers(Step):
    """Appends numeric columns as features, imputing missing values with ``fill`` if it is set."""

    columns: Sequence[str]
    fill: float | None = None

    def feature_names(self) -> list[str]:
        return list(self.columns)

    def _transform(self, df: DataFrame) -> DataFrame:
        fill_sql = "NULL" if self.fill is None else f"{float(self.fill)}D"
        features_sql = ", ".join(
            f"coalesce(nanvl(double({name}), NULL), {fill_sql})"
            for name in self.columns
        )
        return _append_features(df, expr(f"array({features_sql})"))


@dataclass(eq=False)
class Standardize(Learner):
    """Standardizes the existing features using their mean and population standard deviation."""

    def _fit(self, df: DataFrame) -> Standardizer:
        values_df = df.select(posexplode(FEATURES)).select(
            "pos", finite_or_null("col").alias("x")
        )
        stats_df = values_df.groupBy("pos").agg(
            expr("if(min(x) = max(x), min(x), avg(x)) AS mean"),
            expr("if(min(x) < max(x), nullifzero(stddev_pop(x)), NULL) AS deviation"),
        )
        stats = sorted(stats_df.collect())
        return Standardizer(
            [row.mean for row in stats], [row.deviation or 1.0 for row in stats]
        )


@dataclass(eq=False)
class Standardizer(Step):
    """Applies fitted means and standard deviations; constant features use a deviation of 1."""

    means: list[float | None]
    deviations: list[float]

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled = [
            try_divide(get(FEATURES, i) - mean, lit(stddev))
            for i, (mean, stddev) in enumerate(zip(self.means, self.deviations))
        ]
        return df.withColumn(FEATURES, array(*scaled).cast("array<double>"))


@dataclass(eq=False)
class Indicators(Learner):
    """Dummy-encodes string columns as named 0/1 features.

    Each column's first category in sort order is dropped by default. Fitting fails on more than
    ``max_values`` categories in total; ``OneHot`` and ``CategoryMeans`` have no cardinality limit.
    """

    columns: Sequence[str]
    drop_first: bool = True
    max_values: int = 10_000

    def _fit(self, df: DataFrame) -> IndicatorEncoder:
        values_df = (
            df.unpivot([], list(self.columns), "name", "value").dropna().distinct()
        )
        rows = sorted(
            collect_bounded(values_df, self.max_values, "values to make indicators of")
        )
        by_column = {
            name: [row.value for row in rows if row.name == name]
            for name in self.columns
        }
        return IndicatorEncoder(
            {name: values[self.drop_first :] for name, values in by_column.items()}
        )


@dataclass(eq=False)
class IndicatorEncoder(Step):
    """Appends one indicator per retained category; null, dropped and unseen values encode as 0."""

    categories: dict[str, list[str]]

    def feature_names(self) -> list[str]:
        return [
            f"{name}_{value}"
            for name, values in self.categories.items()
            for value in values
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        indicators = [
            equal_null(name, lit(value))
            for name, values in self.categories.items()
            for value in values
        ]
        return _append_features(df, array(*indicators).cast("array<double>"))


def _category_keys(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Build a null-safe string join key per column; null and NaN form a single category."""
    float_cols = float_columns(df)
    values = {
        name: nan_to_null(name) + 0.0 if name in float_cols else col(name)
        for name in columns
    }
    return {
        name: coalesce(concat(lit("="), value.cast("string")), lit(""))
        for name, value in values.items()
    }


def _unpivot_categories(
    df: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    keyed_df = df.select(*id_cols, *columns).withColumns(_category_keys(df, columns))
    return keyed_df.unpivot(list(id_cols), list(columns), "column_name", "category")


def _look_up_codes(
    df: DataFrame,
    lookup_df: DataFrame,
    columns: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``_codes``, an array of each column's ``code`` in ``lookup_df`` (null if unmatched)."""
    can_broadcast = fits_broadcast(lookup_df)
    encoded_df = df
    for name, join_key in _category_keys(df, columns).items():
        codes_df = lookup_df.where(col("column_name") == name)
        codes_df = codes_df.selectExpr(
            "category AS _category", f"code AS _code_{name}", *extra_keys
        )
        keyed_df = encoded_df.withColumn("_category", join_key)
        encoded_df = join_lookup(
            keyed_df, codes_df, ["_category", *extra_keys], is_small=can_broadcast
        )
    return encoded_df.select(
        *df.columns, array(*(f"_code_{n}" for n in columns)).alias("_codes")
    )


@dataclass(eq=False)
class OneHot(Learner):
    """Builds a sparse vector of the numeric columns followed by the one-hot encoded categories.

    Strings are sorted by code point and numbers by value, with nulls last. The vocabulary remains
    a DataFrame, so there is no cardinality limit.
    """

    numeric: Sequence[str]
    categorical: Sequence[str]

    def _fit(self, df: DataFrame) -> OneHotEncoder:
        non_string_cols = [
            name for name, data_type in df.dtypes if data_type != "string"
        ]
        numeric_value = substr("category", lit(2)).try_cast("double")
        sort_keys = {
            "_block": array_position(lit(list(self.categorical)), col("column_name")),
            "_is_null": col("category") == "",
            "_number": when(col("column_name").isin(non_string_cols), numeric_value),
        }
        categories_df = (
            _unpivot_categories(df, self.categorical).distinct().withColumns(sort_keys)
        )
        vocab_df = with_row_id(
            categories_df, [*sort_keys, "category"], "code", len(self.numeric)
        )
        vocab_df = vocab_df.selectExpr("column_name", "category", "int(code)")
        vector_size = len(self.numeric) + vocab_df.count()
        return OneHotEncoder(
            list(self.numeric), list(self.categorical), vocab_df, vector_size
        )


@dataclass(eq=False)
class OneHotEncoder(Step):
    """Adds a sparse ``features`` vector, plus its non-zero ``positions`` and ``entries``.

    A category not seen during fitting is encoded as all zeros.
    """

    numeric: list[str]
    categorical: list[str]
    vocabulary: DataFrame
    size: int

    def feature_names(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def _transform(self, df: DataFrame) -> DataFrame:
        values = [f"nullifzero(double({name}))" for name in self.numeric]
        indices = [f"if({value} IS NULL, NULL, {i})" for i, value in enumerate(values)]
        encoded_df = _look_up_codes(df, self.vocabulary, self.categorical)
        sparse_df = encoded_df.withColumn("_codes", array_compact("_codes")).selectExpr(
            *df.columns,
            f"concat(array_compact(array({', '.join(indices)})), _codes) AS positions",
            f"concat(array_compact(array({', '.join(values)})), array_repeat(1D, size(_codes))) "
            "AS entries",
        )
        # JSON is the only built-in way to create a sparse MLlib vector without leaving the JVM.
        fields_sql = (
            f"'type', 0, 'size', {self.size}, 'indices', positions, 'values', entries"
        )
        vector_json = expr(
            f"to_json(named_struct('vector', named_struct({fields_sql})))"
        )
        vector = from_json(vector_json, StructType().add("vector", VectorUDT()))[
            "vector"
        ]
        return sparse_df.withColumn(FEATURES, vector)


def _append_means(
    df: DataFrame,
    means_df: DataFrame,
    columns: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    codes = [zeroifnull(get("_codes", i)) for i in range(len(columns))]
    return _append_features(
        _look_up_codes(df, means_df, columns, extra_keys), array(*codes)
    ).drop("_codes")


@dataclass(eq=False)
class CategoryMeans(Learner):
    """Target-encodes each categorical column as the category's label mean minus the global mean.

    Ordering categories by label lets a regression tree separate any number of them in one split,
    whereas one-hot encoding needs a split and a column for each. Labels are averaged on a log-like
    (asinh) scale to limit the effect of outliers, and ``smoothing`` pseudo-observations at the
    global mean prevent overfitting on rare categories. The next stage is trained on out-of-fold
    means to avoid target leakage.
    """

    columns: Sequence[str]
    label: str
    smoothing: float = 20.0
    folds: int = 5

    def _fit(self, df: DataFrame) -> CategoryMeanEncoder:
        return self.fit_transform(df)[0]

    def fit_transform(self, df: DataFrame) -> tuple[CategoryMeanEncoder, DataFrame]:
        fold_id = pmod(xxhash64(*map(quoted, df.columns)), self.folds)
        folds_df = df.withColumn("_fold", fold_id)
        target = asinh(col(self.label).cast("double"))
        centred_df = folds_df.withColumn(
            "_level", target - df.agg(avg(target)).first()[0]
        )
        totals_df = materialize(
            _unpivot_categories(centred_df, self.columns, "_level", "_fold")
            .groupBy("column_name", "category", "_fold")
            .agg(F.sum("_level").alias("total"), F.count("_level").alias("size"))
        )

        def smoothed_mean(total: Column, count: Column) -> Column:
            return F.round(try_divide(total, count + self.smoothing), 9).alias("code")

        keys = ["column_name", "category"]
        means_df = materialize(
            totals_df.groupBy(keys).agg(smoothed_mean(F.sum("total"), F.sum("size")))
        )
        oof_totals = (
            F.sum(x).over(Window.partitionBy(keys)) - col(x) for x in ("total", "size")
        )
        oof_means_df = materialize(
            totals_df.select(*keys, "_fold", smoothed_mean(*oof_totals))
        )
        encoded_df = _append_means(
            folds_df, oof_means_df, self.columns, ["_fold"]
        ).drop("_fold")
        return CategoryMeanEncoder(list(self.columns), means_df), encoded_df


@dataclass(eq=False)
class CategoryMeanEncoder(Step):
    """Appends the fitted target encodings; unseen categories get 0, the centred global mean."""

    columns: list[str]
    means: DataFrame

    def feature_names(self) -> list[str]:
        return list(self.columns)

    def _transform(self, df: DataFrame) -> DataFrame:
        return _append_means(df, self.means, self.columns)


def align_features(
    df: DataFrame,
    feature_names: Sequence[str],
    defaults: Mapping[str, Any] | None = None,
    ignore_case: Collection[str] = (),
) -> Column:
    """Build an array column with exactly the features in ``feature_names``, in that order.

    Each name resolves to the column of that name, then to a ``<string column>_<value>`` indicator,
    and otherwise to 0. ``defaults`` supplies values for nulls and missing columns.
    """
    defaults = defaults or {}
    values = {name: lit(default) for name, default in defaults.items()}
    values |= {name: coalesce(name, lit(defaults.get(name))) for name in df.columns}
    string_cols = {name for name, data_type in df.dtypes if data_type == "string"}
    string_cols |= {
        name for name, default in defaults.items() if isinstance(default, str)
    }

    def resolve_feature(name: str) -> Column:
        if name in values:
            return values[name]
        source_col = max(
            (c for c in string_cols if name.startswith(f"{c}_")), key=len, default=None
        )
        if source_col is None:
            return lit(0)
        category = name.removeprefix(f"{source_col}_")
        if source_col in ignore_case:
            return lower(values[source_col]).eqNullSafe(category.lower())
        return values[source_col].eqNullSafe(category)

    return array(*(resolve_feature(name).cast("double") for name in feature_names))
