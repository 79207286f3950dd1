"""Toxicity severity scoring using cumulative-link ordinal regression on sparse word features.

Each text's score is the sum of ``weight * log2(1 + count)`` over the model's terms, and
``P(grade > grades[k]) = sigmoid(score - thresholds[k])``. The thresholds are increasing and share the same weights.
Weights are non-negative, so no amount of non-toxic text can lower the score of a toxic passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    create_map,
    lit,
    sqrt,
    try_divide,
    when,
)

from ratecast.llm.frames import (
    broadcast_if_small,
    clean_text,
    map_text_batches,
    sample_per_label,
    materialize,
    with_text_columns,
)
from ratecast.llm.near_duplicates import group_near_duplicates
from ratecast.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    find_segment_indices,
    slice_batch,
    split_words,
)

MAX_GRADES = 10
# Fitting on the driver uses about 50 bytes per count. Above this limit, the same model is fitted on the executors.
MAX_COLLECTED_COUNTS = 4_000_000

# A term is a whole word, or a prefix of one of these lengths followed by "*" to cover unseen inflections.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Latin-1, general and CJK punctuation.
_WIDE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_STEPS = 600
_MIN_THRESHOLD_GAP = 1e-3
# In large samples even common words differ significantly between grades, so also require a minimum effect size.
_MIN_ODDS_RATIO = 3

# Maps (weights, thresholds) to the gradient of the summed log loss with respect to both.
Gradient = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression parameters. The default instance is untrained and predicts grade 0 for every text."""

    terms: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    grades: tuple[int, ...] = (0,)
    thresholds: tuple[float, ...] = ()


class TermCounts(NamedTuple):
    """Sparse document-term matrix in COO format: term ``terms[i]`` occurs ``counts[i]`` times in text ``rows[i]``."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def fit_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    grade: str = "grade",
    escalate_at: Sequence[int] = (),
    sample_size: int = 10_000,
    min_z_score: float = 4.5,
    l1_penalty: float = 5e-4,
) -> SeverityModel:
    """Fit a severity model on ``labels(doc_id, grade)``, where 0 is non-toxic and higher integers are more severe.

    Exact and near-duplicates with the same grade are deduplicated, so repetition cannot make ordinary words look
    discriminative. Up to ``sample_size`` texts are sampled per grade and reweighted to the overall grade distribution.
    Candidate terms must be overrepresented above the lowest grade by at least ``min_z_score`` standard errors. The
    lasso then selects among them, applying the full ``l1_penalty`` at that cutoff and less at higher z-scores. If no
    term qualifies, the model predicts the grade distribution of the labelled documents, including duplicates.

    ``escalate_at`` derives grades from binary labels: a flagged text moves up one grade for each of these thresholds
    that its abusive word count reaches. A word is abusive if it matches a selected term that is rare in non-toxic texts.

    Null ids, null grades and labels with no matching document are ignored. If a document has multiple labels, the
    highest grade is used. With fewer than two distinct grades, the default untrained model is returned.
    """
    texts_df = documents.select(col(doc_id).alias("id"), clean_text(text).alias("text"))
    max_grades_df = labels.groupBy(col(doc_id).alias("id")).agg(
        F.max(col(grade).cast("int")).alias("grade")
    )
    grades_df = materialize(
        max_grades_df.dropna().join(
            texts_df.select("id").distinct(), "id", "left_semi"
        ),
        "grades",
    )
    if grades_df.select("grade").distinct().count() < 2:
        return SeverityModel()
    sampled_ids_df, grade_counts = sample_per_label(
        _deduplicate_graded(grades_df, texts_df), "grade", "id", sample_size, MAX_GRADES
    )
    deduplicated_df = (
        texts_df.join(broadcast(sampled_ids_df), "id")
        .groupBy("id", "grade")
        .agg(F.min("text").alias("text"))
    )
    sample_df = materialize(deduplicated_df, "graded-texts")

    is_flagged = (col("grade") > min(grade_counts)).cast("int")
    term_stats = _select_discriminative_terms(
        sample_df.withColumn("flagged", is_flagged), min_z_score
    )
    terms = term_stats["term"].to_pylist()
    penalties = l1_penalty * (min_z_score / term_stats["excess"].to_numpy()) ** 2
    if not terms:
        grade_counts = dict(grades_df.groupBy("grade").count().collect())
    examples_df, grades = _build_examples(
        _count_terms(sample_df, term_stats), grade_counts, escalate_at
    )
    if term_stats["holders"].to_numpy().sum() <= MAX_COLLECTED_COUNTS:
        features, levels, sample_weights = _unpack_examples(
            examples_df.toArrow().sort_by("id")
        )
        weights, thresholds = fit_cumulative_link(
            features, len(terms), levels, sample_weights, penalties
        )
    else:
        weights, thresholds = _fit_in_spark(examples_df, len(terms), penalties)
    nonzero_indices = np.flatnonzero(weights)
    return SeverityModel(
        tuple(terms[i] for i in nonzero_indices),
        tuple(weights[nonzero_indices].tolist()),
        tuple(grades),
        tuple(thresholds.tolist()),
    )


def fit_to_flags(documents: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit on binary ``labels(doc_id, toxic)``. Flagged texts get grade 1, rising to 2 at 4 abusive words and 3 at 12."""
    return fit_severity_model(documents, labels, grade="toxic", escalate_at=(4, 12))


def grade_toxicity(
    documents: DataFrame,
    model: SeverityModel,
    *,
    text: str = "text",
    max_probability: float = 0.5,
) -> DataFrame:
    """Score the full text of each document and add the following columns:

    - ``grade_probabilities``, one per entry in ``model.grades``, and ``expected_severity``, the mean grade.
    - ``severity_grade``, the median grade, with ties resolved to the lower grade.
    - ``toxic_probability``, the probability of a grade above 0, and ``toxic``, whether it exceeds ``max_probability``.

    Null or empty text has no terms, so it gets the lowest severity the model can predict.
    """
    grades = np.array(model.grades)
    weights = np.array(model.weights)

    def predict(texts: pa.Array) -> dict:
        features, _ = _build_term_matrix(texts, model.terms)
        scores = np.bincount(
            features.rows,
            weights[features.terms] * np.log2(1 + features.counts),
            len(texts),
        )
        prob_above = _sigmoid(scores[:, None] - np.array(model.thresholds))
        probabilities = np.abs(np.diff(prob_above, prepend=1.0, append=0.0))
        toxic_probability = np.minimum(probabilities[:, grades > 0].sum(axis=1), 1.0)
        return {
            "toxic": toxic_probability > max_probability,
            "toxic_probability": toxic_probability,
            "expected_severity": probabilities @ grades,
            "severity_grade": grades[(prob_above > 0.5).sum(axis=1)],
            "grade_probabilities": probabilities.tolist(),
        }

    schema = (
        "toxic boolean, toxic_probability double, expected_severity double, severity_grade int,"
        " grade_probabilities array<double>"
    )
    return with_text_columns(documents, text, schema, lambda: predict)


def fit_cumulative_link(
    features: TermCounts,
    n_terms: int,
    levels: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float | np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds that minimize the L1-regularized mean log loss.

    ``levels`` encodes the grades as consecutive integers from 0. The problem is convex and solved with projected Adam.
    """
    return _run_projected_adam(
        _build_loss_gradient(features, levels, sample_weights),
        n_terms,
        np.bincount(levels, sample_weights),
        l1_penalty,
    )


def _fit_in_spark(
    examples_df: DataFrame, n_terms: int, l1_penalty: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a distributed ``fit_cumulative_link`` on data too large to collect. Each task returns one gradient per step."""
    n_partitions = examples_df.sparkSession.sparkContext.defaultParallelism
    examples_df = materialize(
        examples_df.drop("id").repartition(n_partitions), "examples"
    )
    level_totals = np.array(
        [
            total
            for _, total in sorted(
                examples_df.groupBy("level").sum("importance").collect()
            )
        ]
    )

    def compute_gradient(weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        def sum_batch_gradients(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_grad = np.zeros(n_terms + len(thresholds))
            for batch in batches:
                partition_grad += _build_loss_gradient(*_unpack_examples(batch))(
                    weights, thresholds
                )
            yield pa.record_batch({"slopes": [partition_grad.tobytes()]})

        return sum(
            np.frombuffer(grad_bytes)
            for (grad_bytes,) in map_text_batches(
                examples_df, sum_batch_gradients, "slopes binary"
            ).collect()
        )

    return _run_projected_adam(compute_gradient, n_terms, level_totals, l1_penalty)


def _build_loss_gradient(
    features: TermCounts, levels: np.ndarray, sample_weights: np.ndarray
) -> Gradient:
    """Build the loss gradient function for a batch of examples. Batch gradients sum to the full-sample gradient."""
    log_counts = np.log2(1 + features.counts)

    def compute_gradient(weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        scores = np.bincount(
            features.rows, weights[features.terms] * log_counts, len(levels)
        )
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        prob_below = _sigmoid(cutpoints[levels] - scores)
        prob_above = _sigmoid(scores - cutpoints[levels + 1])
        gap_term = 1 / np.expm1(np.diff(cutpoints))[levels]
        lower_cutpoint_sums = np.bincount(
            levels, sample_weights * (prob_below + gap_term), len(thresholds) + 1
        )
        upper_cutpoint_sums = np.bincount(
            levels, sample_weights * (prob_above + gap_term), len(thresholds) + 1
        )
        weight_grad = np.bincount(
            features.terms,
            (sample_weights * (prob_above - prob_below))[features.rows] * log_counts,
            len(weights),
        )
        return np.concatenate(
            [weight_grad, lower_cutpoint_sums[1:] - upper_cutpoint_sums[:-1]]
        )

    return compute_gradient


def _run_projected_adam(
    loss_gradient: Gradient,
    n_terms: int,
    level_totals: np.ndarray,
    l1_penalty: float | np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run projected Adam, initialized with zero weights and thresholds matching the class priors in ``level_totals``."""
    spacing = _MIN_THRESHOLD_GAP * np.arange(len(level_totals) - 1)
    cumulative_probs = np.cumsum(level_totals)[:-1] / level_totals.sum()
    parameters = np.concatenate(
        [np.zeros(n_terms), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    weights = parameters[:n_terms]
    thresholds = parameters[n_terms:]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        gradient = loss_gradient(weights, thresholds) / level_totals.sum()
        gradient[:n_terms] += l1_penalty
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        parameters -= 0.2 * (1 - (step - 1) / _STEPS) * direction
        np.maximum(weights, 0, out=weights)
        thresholds[:] = np.maximum.accumulate(thresholds - spacing) + spacing
    return weights, thresholds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def _build_term_matrix(
    texts: pa.Array, terms: Sequence[str] | None
) -> tuple[TermCounts, pa.Array]:
    """Return the document-term matrix and its terms. If ``terms`` is None, count every term that occurs."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "),
        PUNCTUATION_SPLIT_TABLE,
    )
    vocabulary = words.vocabulary.cast(pa.string())
    lengths = pc.utf8_length(vocabulary)
    word_forms = [vocabulary]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        word_forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    candidate_terms = pa.concat_arrays(word_forms)
    terms = (
        candidate_terms.unique().drop_null()
        if terms is None
        else pa.array(terms, pa.string())
    )
    term_ids = (
        pc.index_in(candidate_terms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(word_forms), -1)
    )
    positions = np.flatnonzero((term_ids >= 0).any(axis=0)[words.ids])
    matched_ids = term_ids[:, words.ids[positions]]
    row_term_keys, counts = np.unique(
        (find_segment_indices(words.offsets, positions) << 32 | matched_ids)[
            matched_ids >= 0
        ],
        return_counts=True,
    )
    return TermCounts(*np.divmod(row_term_keys, 1 << 32), counts), terms


def _deduplicate_graded(grades_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Keep the smallest id per near-duplicate group and grade, since one added word can change a text's grade."""
    labelled_df = texts_df.join(
        broadcast_if_small(grades_df.select("id")), "id", "left_semi"
    )
    groups_df = group_near_duplicates(labelled_df, doc_id="id").withColumnRenamed(
        "doc_id", "id"
    )
    deduplicated_df = (
        grades_df.join(groups_df, "id")
        .groupBy("component_id", "grade")
        .agg(F.min("id").alias("id"))
    )
    return materialize(deduplicated_df.select("id", "grade"), "distinct-grades")


def _select_discriminative_terms(sample: DataFrame, min_z_score: float) -> pa.Table:
    """Return terms overrepresented in ``flagged`` texts, with document frequency (``holders``) and z-score (``excess``)."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[row_slice]
            for full_batch in batches
            for row_slice in slice_batch(full_batch["text"])
        ):
            features, terms = _build_term_matrix(batch["text"], None)
            flagged_freq = np.bincount(
                features.terms[batch["flagged"].to_numpy()[features.rows] == 1],
                minlength=len(terms),
            )
            doc_freq = np.bincount(features.terms, minlength=len(terms))
            yield pa.record_batch(
                {"term": terms, "holders": doc_freq, "flagged": flagged_freq}
            )

    n_docs, base_rate = sample.agg(count("*"), avg("flagged")).first()
    partial_counts_df = map_text_batches(
        sample.select("text", "flagged"),
        count_doc_freqs,
        "term string, holders bigint, flagged bigint",
    )
    totals_df = partial_counts_df.groupBy("term").agg(
        F.sum("holders").alias("holders"), F.sum("flagged").alias("flagged")
    )
    doc_freq = col("holders")
    flagged_freq = col("flagged")
    std_error = sqrt(doc_freq * base_rate * (1 - base_rate) * (1 - doc_freq / n_docs))
    z_score = try_divide(flagged_freq - doc_freq * base_rate, std_error)
    meets_odds_ratio = (
        flagged_freq * (1 - base_rate)
        >= _MIN_ODDS_RATIO * (doc_freq - flagged_freq) * base_rate
    )
    selected_terms_df = totals_df.withColumn("excess", z_score).where(
        meets_odds_ratio & (col("excess") >= min_z_score)
    )
    return selected_terms_df.toArrow().sort_by(
        [("excess", "descending"), ("term", "ascending")]
    )


def _count_terms(sample: DataFrame, term_stats: pa.Table) -> DataFrame:
    """Replace ``text`` with the ids (``terms``) and ``counts`` of its selected terms, and an ``abusive_words`` count."""
    terms = term_stats["term"].to_pylist()
    is_abusive = _abusive_term_mask(term_stats)

    def vectorize(texts: pa.Array) -> dict:
        features, _ = _build_term_matrix(texts, terms)
        offsets = np.searchsorted(features.rows, range(len(texts) + 1))
        return {
            "terms": pa.ListArray.from_arrays(offsets, features.terms.astype(np.int32)),
            "counts": pa.ListArray.from_arrays(
                offsets, features.counts.astype(np.int32)
            ),
            "abusive_words": np.bincount(
                features.rows, features.counts * is_abusive[features.terms], len(texts)
            ),
        }

    schema = "terms array<int>, counts array<int>, abusive_words double"
    return materialize(
        with_text_columns(sample, "text", schema, lambda: vectorize).drop("text"),
        "term-counts",
    )


def _abusive_term_mask(term_stats: pa.Table) -> np.ndarray:
    """Mark terms that identify flagged texts with at least 95% precision, keeping only the shortest such term per word."""
    is_high_precision = (
        term_stats["flagged"].to_numpy() >= 0.95 * term_stats["holders"].to_numpy()
    )
    abusive_terms = set(term_stats["term"].filter(is_high_precision).to_pylist())

    def is_shortest_abusive_term(term: str) -> bool:
        stems = {f"{term[:length]}*" for length in _STEM_LENGTHS} - {term}
        return term in abusive_terms and not stems & abusive_terms

    return np.array(
        [is_shortest_abusive_term(term) for term in term_stats["term"].to_pylist()],
        bool,
    )


def _build_examples(
    term_counts_df: DataFrame, grade_counts: dict[int, int], escalate_at: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Return training examples with a class index (``level``) and sample weight (``importance``).

    Also returns the escalated grade that corresponds to each level.
    """
    grade = col("grade")
    grade_increment = sum(
        (col("abusive_words") >= threshold).cast("int") for threshold in escalate_at
    )
    escalated_grade = grade + when(grade > 0, grade_increment).otherwise(0)
    sample_stats = (
        term_counts_df.groupBy("grade")
        .agg(count("*"), collect_set(escalated_grade))
        .collect()
    )
    grades = sorted(
        {value for _, _, escalated_grades in sample_stats for value in escalated_grades}
    )
    sample_weight = create_map(
        *(
            lit(x)
            for label, n_sampled, _ in sample_stats
            for x in (label, grade_counts[label] / n_sampled)
        )
    )[grade]
    level = array_position(lit(grades), escalated_grade) - 1
    return (
        term_counts_df.select(
            "id",
            "terms",
            "counts",
            level.alias("level"),
            sample_weight.alias("importance"),
        ),
        grades,
    )


def _unpack_examples(
    examples: pa.Table | pa.RecordBatch,
) -> tuple[TermCounts, np.ndarray, np.ndarray]:
    terms = examples["terms"]
    counts = examples["counts"]
    columns = (
        pc.list_parent_indices(terms),
        pc.list_flatten(terms),
        pc.list_flatten(counts),
    )
    features = TermCounts(*(column.to_numpy() for column in columns))
    return features, examples["level"].to_numpy(), examples["importance"].to_numpy()
