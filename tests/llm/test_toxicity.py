import random

import numpy as np
import pytest

from tallywatch.llm.corpus import Corpus
from tallywatch.llm.ordinal import OrdinalRegression
from tallywatch.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import documents, make_edge_case_rows, generate_words
from tests.support import assert_rows_equal, make_df

# Synthetic placeholder insults, keyed by toxicity grade.
INSULTS = {0: "", 1: "twerpish", 2: "scrattle", 3: "vexwyrm"}


def make_labels_df(spark, rows):
    return make_df(spark, rows, {"doc_id": "bigint", "grade": "int"})


def generate_text(seed, grade, length=30):
    words = generate_words(seed, length)
    words.insert(random.Random(seed).randint(0, length), INSULTS[grade])
    return " ".join(words)


def test_ordinal_regression_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(8)
    weights = np.array([0.0, 1.0, 2.5])
    thresholds = np.array([0.5, 1.5, 3.0])
    features = rng.random((8000, 3)) < 0.4
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    model = OrdinalRegression.fit(*features.nonzero(), grades, width=3, penalty=0.1)
    assert model.weights == pytest.approx(weights, abs=0.15)
    assert model.thresholds == pytest.approx(thresholds, abs=0.15)
    probabilities = model.probabilities(*features.nonzero(), 8000)
    assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(1)


def test_predicts_grades_for_unseen_texts_and_edge_cases(spark):
    texts = [(n, generate_text(n, n % 4, length=10 + n)) for n in range(400)]
    train_df = documents(spark, texts + make_edge_case_rows())
    labels = [(n, n % 4) for n in range(400)] + [
        (3, 0),
        (9001, 0),
        (9002, None),
        (None, 3),
    ]
    model = fit_toxicity(train_df, make_labels_df(spark, labels), max_examples=300)

    toxic_rows = [
        (n, generate_text(n, n % 4).upper().replace(" ", "*** "))
        for n in (1001, 1002, 1003)
    ]
    toxic_rows.append((1007, generate_text(1007, 3, length=50_000)))
    clean_rows = [(1000, generate_text(1000, 0)), *make_edge_case_rows()]
    scored_rows = score_toxicity(
        documents(spark, toxic_rows + clean_rows), model
    ).collect()
    expected = [(n, n % 4, True) for n, _ in toxic_rows] + [
        (n, 0, False) for n, _ in clean_rows
    ]
    assert_rows_equal(
        [(row.doc_id, row.grade, row.toxic) for row in scored_rows], expected
    )
    assert all(abs(row.severity - row.grade) < 0.2 for row in scored_rows)
    assert_rows_equal(
        drop_toxic(documents(spark, toxic_rows + clean_rows), model),
        documents(spark, clean_rows),
    )


def test_binary_labels_yield_graded_severity_and_high_held_out_accuracy(
    spark, large_dir
):
    docs_df = Corpus(spark, large_dir).documents
    labels_df = Corpus(spark, large_dir).toxicity_labels
    model = fit_toxicity(docs_df, labels_df.filter("doc_id % 4 != 0"))
    assert model.regression.grades.tolist() == [0, 1, 2, 3]
    held_out_df = docs_df.join(
        labels_df.filter("doc_id % 4 = 0").toDF("doc_id", "flag"), "doc_id"
    )
    y_pred, y_true = np.array(
        score_toxicity(held_out_df, model).select("toxic", "flag").collect()
    ).T
    assert y_pred[y_true == 1].mean() > 0.85
    assert y_pred[y_true == 0].mean() < 0.01


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    model = fit_toxicity(documents(spark), make_labels_df(spark, []))
    scored_df = score_toxicity(documents(spark, [(1, INSULTS[3])]), model)
    assert_rows_equal(scored_df.select("severity", "grade", "toxic"), [(0.0, 0, False)])
    assert score_toxicity(documents(spark), model).collect() == []
