"""Validate and load the ``model_bundles`` table, which holds one saved linear model per row, possibly invalid."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    inline_outer,
    lit,
    size,
    struct,
    transform,
    when,
)

from ratecast.errors import NoModelError
from ratecast.functions.numbers import finite
from ratecast.models.bundle import Bundle, LinearModel
from ratecast.models.scaler import Scaler
from ratecast.operators.features import feature_array
from ratecast.spec import QUOTES, FeatureSpec

# Bundles are embedded in the query plan sent to tasks, so larger catalogs are processed in batches of this size.
BUNDLES_PER_PASS = 32

log = logging.getLogger(__name__)


def bundle_status(spec: FeatureSpec = QUOTES) -> Column:
    """Return a column with each bundle's first validation failure, or 'usable' if it passes all checks."""
    names, means, scales, weights = map(
        col, ("feature_names", "scaler_means", "scaler_scales", "weights")
    )
    lengths = array_distinct(array(*map(size, (names, means, scales, weights))))
    params = concat(means, scales, weights, array("intercept"))
    return (
        when(weights.isNull() | col("intercept").isNull(), "no_model")
        .when(means.isNull() | scales.isNull(), "no_scaler")
        .when(names.isNull(), "no_feature_names")
        .when((size(lengths) > 1) | (size(names) == 0), "bad_length")
        .when(size(array_except(names, lit(list(spec.names)))) > 0, "unknown_feature")
        .when(exists(params, lambda param: finite(param).isNull()), "bad_number")
        .when(exists(scales, lambda scale: scale == 0), "bad_number")
        .otherwise("usable")
    )


def check_bundles(bundles: DataFrame, spec: FeatureSpec = QUOTES) -> DataFrame:
    """Return each bundle's validation ``status``, feature count and ``is_serving`` flag."""
    n_features = array_size("feature_names").alias("n_features")
    status_df = bundles.select(
        "bundle_id", bundle_status(spec).alias("status"), n_features
    )
    serving_id = status_df.where("status = 'usable'").agg(F.max("bundle_id")).scalar()
    return status_df.withColumn("is_serving", col("bundle_id").eqNullSafe(serving_id))


def require_usable(
    bundles: DataFrame, required_ids: Collection[int], spec: FeatureSpec = QUOTES
) -> None:
    """Validate all bundles. Raise ``NoModelError`` for a failure in ``required_ids`` and log other failures."""
    for bundle_id, status in bundles.select(
        "bundle_id", bundle_status(spec)
    ).toLocalIterator():
        if status != "usable":
            if bundle_id in required_ids:
                raise NoModelError(f"bundle {bundle_id} is not usable: {status}")
            log.info("bundle %d is not usable: %s", bundle_id, status)


def serving_bundle(bundles: DataFrame, spec: FeatureSpec = QUOTES) -> Bundle:
    """Return the latest usable bundle. Jobs call this first so they fail before writing if there is none."""
    latest_row = (
        bundles.where(bundle_status(spec) == "usable")
        .orderBy(desc("bundle_id"))
        .first()
    )
    if latest_row is None:
        raise NoModelError("no saved bundle is usable")
    return _to_bundle(latest_row)


def usable_bundles(
    bundles: DataFrame, spec: FeatureSpec = QUOTES
) -> Iterator[tuple[Bundle, ...]]:
    """Return the usable bundles, latest first, in batches small enough to score in a single scan."""
    usable_df = bundles.where(bundle_status(spec) == "usable").orderBy(
        desc("bundle_id")
    )
    return batched(map(_to_bundle, usable_df.toLocalIterator()), BUNDLES_PER_PASS)


def select_available_features(
    rows: DataFrame, bundles: DataFrame, spec: FeatureSpec = QUOTES
) -> DataFrame:
    """Project feature rows onto each bundle's feature list, logging a warning for unknown features.

    Bundles without a feature list default to ``spec.names``. Each input row produces one row per bundle, with
    ``bundle_id``, ``used_default``, ``used_names``, ``absent_names`` and the ``feature_values`` for ``used_names``.
    """
    known_names = lit(list(spec.names))
    requested_names = coalesce("feature_names", known_names)
    used_names = F.filter(
        requested_names, lambda name: array_contains(known_names, name)
    )
    selections_df = bundles.select(
        "bundle_id",
        col("feature_names").isNull().alias("used_default"),
        used_names.alias("used_names"),
        F.filter(
            requested_names, lambda name: ~array_contains(known_names, name)
        ).alias("absent_names"),
        transform(used_names, lambda name: array_position(known_names, name) - 1).alias(
            "_places"
        ),
    )
    ids = []
    for bundle_id, absent_names in selections_df.select(
        "bundle_id", "absent_names"
    ).toLocalIterator():
        ids.append(bundle_id)
        if absent_names:
            log.warning(
                "bundle %d names features that do not exist: %s",
                bundle_id,
                absent_names,
            )

    def project(batch: tuple[int, ...]) -> DataFrame:
        batch_selections = (
            selections_df.where(col("bundle_id").isin(list(batch)))
            .agg(collect_list(struct("*")))
            .scalar()
        )
        return rows.withColumn("_values", feature_array(spec.names)).select(
            "*", inline_outer(batch_selections)
        )

    batch_dfs = [project(batch) for batch in batched(ids, BUNDLES_PER_PASS)] or [
        project(()).where(lit(False))
    ]
    values = transform("_places", lambda index: col("_values")[index])
    return (
        reduce(DataFrame.unionByName, batch_dfs)
        .withColumn("feature_values", values)
        .drop("_places", "_values")
    )


def _to_bundle(row: Row) -> Bundle:
    scaler = Scaler(
        tuple(row.feature_names), tuple(row.scaler_means), tuple(row.scaler_scales)
    )
    return Bundle(
        row.model_name,
        scaler,
        LinearModel(tuple(row.weights), row.intercept),
        row.bundle_id,
    )
