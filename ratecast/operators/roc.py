"""Ranking metrics: the ROC curve and ROC AUC.

Rows are first aggregated by distinct score, so ties add no cost and no pairwise comparison is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    greatest,
    inline,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from ratecast.functions.decisions import RISE_THRESHOLD, is_rise
from ratecast.operators.metrics import CONFUSION, with_quality
from ratecast.operators.ordering import BoundedWindowColumns, OrderedRows, order_series
from ratecast.operators.skew import HotKeys, find_hot_keys, num_narrow_tasks

# The largest window group limit that Spark still applies per input partition, before the shuffle.
EDGES_PER_CLASS = 1000

# Scores sampled per task to compute the band edges. The edges affect only load balancing, not the result.
SAMPLES_PER_BAND = 500


def rank_scores(
    scored_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
    for_curve: bool = False,
) -> OrderedRows:
    """Return one row per group and distinct score, in descending score order.

    ``positives`` and ``negatives`` count the outcomes at the score; ``true_positives`` and
    ``false_positives`` count those at or above it. Set ``for_curve`` to add the column that ``roc_curve`` requires.
    """
    if keys and hot_keys is None:
        hot_keys = find_hot_keys(scored_df, keys)
        scored_df = hot_keys.colocate(scored_df)
    counts_df = scored_df.groupBy(*keys, "score").agg(
        expr("sum(outcome) positives"), expr("sum(1 - outcome) negatives")
    )

    def compare_next_step(window: WindowSpec) -> dict[str, Column]:
        same_positives, same_negatives = (
            lead(c).over(window).eqNullSafe(col(c)) for c in ("positives", "negatives")
        )
        return {"same_step_next": same_positives & same_negatives}

    window_columns = (
        BoundedWindowColumns(compare_next_step, ahead=1) if for_curve else None
    )
    ranked = order_series(
        counts_df,
        keys,
        [desc("score")],
        "rank",
        window_columns,
        hot_keys,
        ties_matter=False,
    )
    return ranked.running_sums(
        {"true_positives": col("positives"), "false_positives": col("negatives")}
    )


def summarise(
    ranked: OrderedRows, keys: Sequence[str], threshold: float = RISE_THRESHOLD
) -> DataFrame:
    """Compute the ``metrics.confusion_metrics`` columns and the exact ``roc_auc`` per group of ``rank_scores``.

    AUC is the fraction of concordant (positive, negative) pairs, with ties counting as half. It is
    null unless both classes are present. Without keys, the result always has one row.
    """
    auc = _roc_auc(_count_concordant_pairs())
    return with_quality(
        ranked.to_frame().groupBy(*keys).agg(*_confusion_aggregates(threshold), auc)
    )


def evaluate(
    scored_df: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute all evaluation metrics for a scored table, one row per group."""
    return summarise(rank_scores(scored_df, keys, hot_keys), keys)


def evaluate_in_bands(
    scored_df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Compute the ``evaluate`` metrics for a few large groups totalling ``row_count`` rows. Pin the input first.

    Each task ranks one score band. A score equal to an edge gets its own bin. A very frequent score spans several edges,
    and its rows are salted across the empty bands between them. Pairs from different bins are ordered by bin alone.
    """
    num_tasks = num_narrow_tasks(scored_df.sparkSession, row_count)
    bin_no = col("bin_no")
    sample_df = scored_df.sample(
        min(SAMPLES_PER_BAND * num_tasks / max(row_count, 1), 1.0), seed=0
    )
    edges = sample_df.approxQuantile(
        "score", [k / num_tasks for k in range(1, num_tasks)], 0.05 / num_tasks
    )
    binned_df = _with_bin_no(
        scored_df.withColumn("edges", lit(edges).cast("array<double>")), len(edges)
    )
    salt = F.hash(monotonically_increasing_id())
    band = shiftright(bin_no + 1, 1)
    first_band = array_position("edges", col("score")).cast("int")
    salted_band = coalesce(
        first_band + pmod(salt, greatest(band - first_band, lit(1))),
        pmod(salt, lit(num_tasks)),
    )
    task_id = when(bin_no % 2 == 0, band).otherwise(salted_band)
    partitioned_df = binned_df.select(
        *keys, "bin_no", "outcome", "score", task_id.alias("task")
    ).repartitionById(num_tasks, "task")

    partial_keys = ("task", "bin_no", *keys)
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    # Concordant pairs in a partial aggregate, minus the half of its pairs credited by treating the bin as a tie.
    correction = _count_concordant_pairs() - positives.cast("double") * negatives / 2
    aggregates = (
        *_confusion_aggregates(),
        positives.alias("positives"),
        negatives.alias("negatives"),
        correction.alias("surplus"),
    )
    partials_df = (
        rank_scores(partitioned_df, partial_keys, HotKeys(partial_keys))
        .to_frame()
        .groupBy(*partial_keys)
        .agg(*aggregates)
    )
    bins_df = partials_df.groupBy(*keys, "bin_no").agg(
        *(F.sum(name).alias(name) for name in partials_df.columns[len(partial_keys) :])
    )
    bins_df = bins_df.withColumn(
        "above", positives.over(Window.partitionBy(*keys).orderBy(bin_no.desc()))
    )
    auc = _roc_auc(_count_concordant_pairs("above") + F.sum("surplus"))
    return with_quality(
        bins_df.groupBy(*keys).agg(
            *(F.sum(cell).alias(cell) for cell in CONFUSION), auc
        )
    )


def estimate_roc_auc(
    scored_df: DataFrame, id_column: str, hot_keys: HotKeys
) -> DataFrame:
    """Compute exact class counts and an approximate AUC from a histogram of all scores, per ``hot_keys.keys`` group.

    The bin edges are the scores of ``EDGES_PER_CLASS`` rows per class, sampled by a hash of ``id_column``, so bins
    are narrowest where scores are dense. Each edge gets its own bin, which keeps frequent ties exact. Only pairs
    between the same two edges are miscounted as ties: about 0.1% of all pairs, for an error below 0.001.

    All groups use the same method, and each group's AUC depends only on its own rows.
    """
    keys = hot_keys.keys
    sample_rank = row_number().over(
        Window.partitionBy(*keys, "outcome").orderBy(xxhash64(id_column), "score")
    )
    sample_df = scored_df.withColumn("drawn", sample_rank).where(
        col("drawn") <= EDGES_PER_CLASS
    )
    edges_df = sample_df.groupBy(*keys).agg(
        sort_array(collect_list("score")).alias("edges")
    )
    binned_df = _with_bin_no(hot_keys.join(scored_df, edges_df), 2 * EDGES_PER_CLASS)
    metrics_df = evaluate(
        binned_df.select(*keys, "outcome", col("bin_no").alias("score")),
        keys,
        HotKeys(keys),
    )
    return metrics_df.select(*keys, "class_0_count", "class_1_count", "roc_auc")


def roc_curve(ranked: OrderedRows, keys: Sequence[str]) -> DataFrame:
    """Return each group's ROC curve points, starting at the origin. Single-class groups produce no points.

    An interior point is dropped as collinear if its incoming and outgoing steps are equal.
    """
    has_both_classes = (col("true_positives_total") > 0) & (
        col("false_positives_total") > 0
    )
    corners = ranked.where(
        has_both_classes & ((col("rank") == 0) | ~col("same_step_next"))
    )
    point = expr(
        "struct(corner_no + 1 AS point_no, score AS threshold, false_positives, true_positives)"
    )
    origin = expr(
        "struct(0L AS point_no, double(NULL) AS threshold, 0L AS false_positives, 0L AS true_positives)"
    )
    points = when(col("rank") == 0, array(origin, point)).otherwise(array(point))
    return (
        corners.renumber("corner_no", "corners")
        .to_frame()
        .select(*keys, inline(points), "false_positives_total", "true_positives_total")
        .withColumns(
            {
                "fpr": col("false_positives") / col("false_positives_total"),
                "tpr": col("true_positives") / col("true_positives_total"),
            }
        )
        .drop("false_positives_total", "true_positives_total")
    )


def _confusion_aggregates(threshold: float = RISE_THRESHOLD) -> list[Column]:
    predicts_rise = is_rise(col("score"), threshold)
    cells = (
        when(condition, col(column))
        for column in ("negatives", "positives")
        for condition in (~predicts_rise, predicts_rise)
    )
    return [
        coalesce(F.sum(cell), lit(0)).alias(name)
        for cell, name in zip(cells, CONFUSION, strict=True)
    ]


def _count_concordant_pairs(cumulative_column: str = "true_positives") -> Column:
    """Count concordant pairs, with ties as half. Uses doubles because a bigint overflows beyond a few billion rows."""
    return F.sum(col("negatives") * (col(cumulative_column) - col("positives") / 2))


def _roc_auc(concordant_pairs: Column) -> Column:
    return try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    ).alias("roc_auc")


def _with_bin_no(scored_df: DataFrame, max_edges: int) -> DataFrame:
    """Add ``bin_no``, increasing with the score: odd if the score equals one of the sorted ``edges``, otherwise even."""
    score = col("score")
    edge_count = col("reached")
    # Binary search for the number of edges at or below each score.
    search_df = scored_df.withColumn("reached", lit(0))
    for bit in reversed(range(max_edges.bit_length())):
        candidate_count = edge_count + 2**bit
        next_count = when(
            get("edges", candidate_count - 1) <= score, candidate_count
        ).otherwise(edge_count)
        search_df = search_df.withColumn("reached", next_count)
    return search_df.withColumn(
        "bin_no",
        2 * edge_count - get("edges", edge_count - 1).eqNullSafe(score).cast("int"),
    )
