"""Fit and apply a separate scaler and logistic regression model for each series.

Each model is stored as a row with the series keys, ``train_size``, ``scaler_means``, ``scaler_scales``,
``weights`` and ``intercept``. The arrays follow the model's feature order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    lit,
    sqrt,
    struct,
    transform,
    udf,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratecast.functions.decisions import predicted_class, sigmoid
from ratecast.models import newton
from ratecast.models.candidates import LOGISTIC, Logistic
from ratecast.operators.features import feature_array
from ratecast.operators.skew import HotKeys, get_min_hot_rows
from ratecast.session import cached, pin
from ratecast.spec import QUOTES, FeatureSpec

# Maximum rows per matrix block when a large series is distributed across tasks.
BLOCK_ROWS = 4096

_FITTED_SCHEMA = "train_size bigint, scaler_means array<double>, scaler_scales array<double>, coefficients array<double>"


def fit_per_series(
    train_df: DataFrame,
    hot_keys: HotKeys,
    spec: FeatureSpec = QUOTES,
    candidate: Logistic = LOGISTIC,
) -> DataFrame:
    """Fit a model for each series that contains both classes.

    Series whose row count is within the hot-key threshold are each fitted in memory by a single task. All larger
    series are fitted together in a few distributed passes, regardless of how many there are.
    """
    counts_df = train_df.groupBy(*spec.keys).count()
    large_keys_df = pin(
        counts_df.where(col("count") > get_min_hot_rows(train_df.sparkSession)).drop(
            "count"
        )
    )
    if large_keys_df.isEmpty():
        fitted_df = _fit_in_memory(train_df, spec, candidate)
    else:
        small_df, large_df = (
            hot_keys.join(train_df, large_keys_df, how)
            for how in ("left_anti", "left_semi")
        )
        fitted_df = _fit_in_memory(small_df, spec, candidate).unionByName(
            _fit_distributed(large_df, hot_keys, spec, candidate)
        )
    n_features = len(spec.names)
    model_cols = {
        "weights": F.slice("coefficients", 1, n_features),
        "intercept": get("coefficients", n_features),
    }
    return fitted_df.withColumns(model_cols).drop("coefficients")


def predict_per_series(
    df: DataFrame, models_df: DataFrame, hot_keys: HotKeys, spec: FeatureSpec = QUOTES
) -> DataFrame:
    """Add ``rise_prob`` and ``predicted_class`` using each series' model. Series without a model are dropped."""
    terms = transform(
        feature_array(spec.names),
        lambda value, i: col("weights")[i]
        * (value - col("scaler_means")[i])
        / col("scaler_scales")[i],
    )
    margin = aggregate(terms, col("intercept"), lambda acc, term: acc + term)
    scored_df = hot_keys.join(df, models_df).withColumn("rise_prob", sigmoid(margin))
    return scored_df.withColumn("predicted_class", predicted_class(col("rise_prob")))


def _fit_in_memory(df: DataFrame, spec: FeatureSpec, candidate: Logistic) -> DataFrame:
    keys = list(spec.keys)
    n_features = len(spec.names)
    c = candidate.c
    max_iter = candidate.max_iter
    schema = _schema_with_keys(df, keys, _FITTED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fit_series(series: pa.Table) -> pa.Table:
        labels = series["label"].to_numpy().astype(float)
        if labels.min() == labels.max():
            return arrow_schema.empty_table()
        values = (
            series["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_features)
        )
        means = values.mean(axis=0)
        scales = newton.scales_of(means, values.std(axis=0))
        design = newton.design_matrix(values, means, scales)
        state = newton.start(n_features, max_iter)
        while state.steps_left:
            state = newton.advance(
                state, newton.loss_sums(design, labels, state.coefficients), c
            )
        model = (len(labels), means, scales, state.coefficients)
        return pa.table(
            [*(series[key][:1] for key in keys), *([field] for field in model)],
            schema=arrow_schema,
        )

    examples_df = df.select(
        *keys, feature_array(spec.names).alias("values"), col(spec.label).alias("label")
    )
    return examples_df.groupBy(*keys).applyInArrow(fit_series, schema)


def _fit_distributed(
    df: DataFrame, hot_keys: HotKeys, spec: FeatureSpec, candidate: Logistic
) -> DataFrame:
    """Fit large series with Newton's method, keeping the solver state in a DataFrame.

    Each iteration joins the state to the blocks, aggregates their partial sums and takes one Newton step.
    """
    keys = list(spec.keys)
    n_cols = len(spec.names) + 1
    c = candidate.c
    states_df = pin(_init_solver_states(df, spec, candidate))
    sums_schema = _schema_with_keys(df, keys, "sums array<double>")

    def compute_block_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            states = batch.drop_columns("block").to_pylist()
            for block, state in zip(batch["block"], states, strict=True):
                matrix = block.values.to_numpy().reshape(-1, n_cols)
                design = newton.design_matrix(
                    matrix[:, :-1], state["scaler_means"], state["scaler_scales"]
                )
                sums.append(
                    newton.loss_sums(
                        design, matrix[:, -1], state["search"]["coefficients"]
                    )
                )
            yield batch.select(keys).append_column("sums", pa.array(sums))

    @udf(states_df.schema["search"].dataType, useArrow=True)
    def update_state(state, sums):
        return (
            newton.advance(newton.Search(*state), np.array(sums), c)
            if state.steps_left
            else state
        )

    total = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    block = flatten(collect_list(feature_array([*spec.names, spec.label]))).alias(
        "block"
    )
    partitioned_df = df.withColumn(
        "block_no", expr(f"pos div {BLOCK_ROWS}")
    ).repartition(*keys, "block_no")
    with cached(partitioned_df.groupBy(*keys, "block_no").agg(block)) as blocks_df:
        while not (active_df := states_df.where("search.steps_left > 0")).isEmpty():
            sums_df = (
                hot_keys.join(blocks_df, active_df)
                .mapInArrow(compute_block_sums, sums_schema)
                .groupBy(*keys)
                .agg(total)
            )
            states_df = pin(
                states_df.join(sums_df, keys, "left")
                .withColumn("search", update_state("search", "sums"))
                .drop("sums")
            )
    return states_df.select(
        *spec.keys, "train_size", "scaler_means", "scaler_scales", "search.coefficients"
    )


def _init_solver_states(
    df: DataFrame, spec: FeatureSpec, candidate: Logistic
) -> DataFrame:
    """Return the scaler and initial solver state for each series that contains both classes."""
    moments = Summarizer.metrics("mean", "variance").summary(
        array_to_vector(feature_array(spec.names))
    )
    size = col("train_size")
    means = vector_to_array(col("moments.mean"))
    scales = zip_with(
        means,
        transform(
            vector_to_array(col("moments.variance")),
            lambda variance: sqrt(variance * (size - 1) / size),
        ),
        lambda mean, stddev: when(
            stddev <= newton.CONSTANT_BELOW * F.abs(mean), 1.0
        ).otherwise(stddev),
    )
    initial_state = newton.start(len(spec.names), candidate.max_iter)._asdict()
    state_col = struct(
        *(lit(value).alias(name) for name, value in initial_state.items())
    )
    has_both_classes = (F.min(spec.label) < F.max(spec.label)).alias("has_both")
    return (
        df.groupBy(*spec.keys)
        .agg(count("*").alias("train_size"), moments.alias("moments"), has_both_classes)
        .where("has_both")
        .withColumns(
            {"scaler_means": means, "scaler_scales": scales, "search": state_col}
        )
        .drop("moments", "has_both")
    )


def _schema_with_keys(df: DataFrame, keys: list[str], columns_ddl: str) -> StructType:
    return StructType([*df.select(*keys).schema, *StructType.fromDDL(columns_ddl)])
