import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from ratecast.llm import queries, toxicity
from ratecast.llm.tables import load_corpus_table
from ratecast.llm.toxicity import (
    SeverityModel,
    TermCounts,
    fit_cumulative_link,
    fit_severity_model,
    fit_to_flags,
    grade_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    apply_random_edits,
)
from tests.support import collect, read_rows

# Synthetic insults, keyed by severity grade.
INSULTS = {1: "blorg", 2: "zxiff", 3: "qwump"}
RARE_SYLLABLES = "ba ce di fo gu ha je ky ob ul ar en is wy"


def make_graded_text(seed, grade, suffix=""):
    return f"{generate_text(seed, 20 + seed % 60)} {INSULTS[grade] + suffix if grade else ''}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_graded_text(i, i % 4, random.Random(i).choice("aeiou")) for i in range(600)
    ]
    labels = [
        *((i, i % 4) for i in range(600)),
        (3, 0),
        (4, None),
        (None, 2),
        (9999, 7),
    ]
    return fit_severity_model(
        documents(spark, texts),
        spark.createDataFrame(labels, "doc_id bigint, grade int"),
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.6, (30_000, 4))
    weights = np.array([2.0, 0.7, 0.0, 1.2])
    thresholds = np.array([1, 2.5, 4])
    levels = np.digitize(
        np.log2(1 + counts) @ weights + rng.logistic(size=len(counts)), thresholds
    )
    features = TermCounts(*np.nonzero(counts), counts[counts > 0])
    fitted_weights, fitted_thresholds = fit_cumulative_link(
        features, 4, levels, np.ones(len(levels)), 0
    )
    assert fitted_weights == pytest.approx(weights, abs=0.08)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.08)


def test_grades_unseen_texts_and_inflections(spark, model):
    assert model.grades == (0, 1, 2, 3) and list(model.thresholds) == sorted(
        model.thresholds
    )
    texts = [make_graded_text(1000 + i, i % 4, "ish").upper() + "…" for i in range(40)]
    for doc_id, row in collect_by_id(
        grade_toxicity(documents(spark, texts), model)
    ).items():
        assert (row["severity_grade"], row["toxic"]) == (doc_id % 4, doc_id % 4 > 0)
        assert sum(row["grade_probabilities"]) == pytest.approx(1)
        assert row["expected_severity"] == pytest.approx(
            np.dot(row["grade_probabilities"], model.grades)
        )
        assert row["expected_severity"] == pytest.approx(doc_id % 4, abs=0.3)


def test_flags_insult_at_end_of_long_text_but_not_edge_case_texts(spark, model):
    texts = [
        f"{generate_text(1, 400_000)} blorg",
        generate_text(1, 400_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    graded = collect_by_id(
        grade_toxicity(
            documents(spark, texts, toxic=["clash"] * len(texts)), model
        ).drop("text")
    )
    assert [graded[i]["toxic"] for i in range(len(texts))] == [True] + [False] * (
        len(texts) - 1
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, None)]])
def test_fewer_than_two_grades_yield_default_model(spark, labels):
    docs_df = documents(spark, ["one", "two"])
    fitted = fit_to_flags(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    assert fitted == SeverityModel()
    assert {
        (row["toxic"], row["expected_severity"])
        for row in collect(grade_toxicity(docs_df, fitted))
    } == {(False, 0)}


def test_predicts_base_rate_without_informative_terms(spark):
    docs_df = documents(spark, [None, "", "same", "same"])
    fitted = fit_to_flags(
        docs_df,
        spark.createDataFrame(
            [(0, 1), (1, 0), (2, 0), (3, 0)], "doc_id bigint, toxic int"
        ),
    )
    probabilities = [
        row["toxic_probability"] for row in collect(grade_toxicity(docs_df, fitted))
    ]
    assert probabilities == pytest.approx([0.25] * 4, abs=0.01)


def make_labelled_tables(spark, clean, toxic):
    flags = list(enumerate([0] * len(clean) + [1] * len(toxic)))
    return documents(spark, clean + toxic), spark.createDataFrame(
        flags, "doc_id bigint, toxic int"
    )


def test_duplicates_of_long_toxic_text_count_once(spark):
    long_text = f"{generate_text('rant', 2500, RARE_SYLLABLES)} zxiff"
    duplicates = [long_text] * 150 + [
        apply_random_edits(long_text, i, 3) for i in range(150)
    ]
    clean = [make_graded_text(i, 0) for i in range(600)]
    toxic = [make_graded_text(i, 1 + i % 2) for i in range(80)]
    fitted = fit_to_flags(*make_labelled_tables(spark, clean, toxic + duplicates))
    test_texts = [
        make_graded_text(1000, 1),
        long_text,
        long_text.removesuffix("zxiff"),
        make_graded_text(1000, 0),
    ]
    graded = collect_by_id(grade_toxicity(documents(spark, test_texts), fitted))
    assert [graded[i]["toxic"] for i in range(4)] == [True, True, False, False]
    assert {term[:3] for term in fitted.terms} == {"blo", "zxi"}


def test_detects_insult_despite_many_more_predictive_terms(spark):
    jargon = generate_text("jargon", 2500, RARE_SYLLABLES).split()
    jargon_texts = [
        " ".join(random.Random(i).sample(jargon, len(jargon))) for i in range(40)
    ]
    clean = [make_graded_text(i, 0) for i in range(300)]
    toxic = [make_graded_text(300 + i, 1) for i in range(20)]
    fitted = fit_to_flags(*make_labelled_tables(spark, clean, toxic + jargon_texts))
    graded = collect_by_id(
        grade_toxicity(
            documents(spark, [make_graded_text(1000, 0), make_graded_text(1000, 1)]),
            fitted,
        )
    )
    assert [graded[i]["toxic"] for i in range(2)] == [False, True]


def test_distributed_fit_matches_local_fit(spark, monkeypatch):
    toxic = [make_graded_text(100 + i, 1) + " zxiff" * (i % 15) for i in range(60)]
    tables = make_labelled_tables(
        spark, [make_graded_text(i, 0) for i in range(100)], toxic
    )
    # Limit the iterations: each runs a Spark job, and the two fits must agree at any iteration count.
    monkeypatch.setattr(toxicity, "_STEPS", 10)
    local = fit_to_flags(*tables)
    monkeypatch.setattr(toxicity, "MAX_COLLECTED_COUNTS", 0)
    distributed = fit_to_flags(*tables)
    assert local.terms and (distributed.terms, distributed.grades) == (
        local.terms,
        (0, 1, 2, 3),
    )
    assert distributed.weights + distributed.thresholds == pytest.approx(
        local.weights + local.thresholds
    )


def test_holdout_recall_and_false_positive_rate_on_sample(spark, sample_dir):
    docs_df, labels_df = (
        load_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_holdout = col("doc_id") % 4 == 0
    graded = collect_by_id(
        grade_toxicity(
            docs_df, fit_to_flags(docs_df, labels_df.where(~is_holdout))
        ).drop("text")
    )
    outcomes = [
        (row["toxic"], graded[row["doc_id"]]["toxic"])
        for row in collect(labels_df.where(is_holdout))
    ]
    assert outcomes.count((1, True)) >= 2 * outcomes.count((1, False))
    assert outcomes.count((0, True)) <= 0.02 * outcomes.count((0, False))


def test_query_covers_all_documents_and_severity_grades(spark, sample_dir):
    rows = collect(queries.toxicity_grades(spark, sample_dir))
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    assert {row["severity_grade"] for row in rows} == {0, 1, 2, 3}
