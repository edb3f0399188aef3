"""Tests for boosting, calibration and toxicity scoring. The abusive texts are synthetic test data."""

import pickle
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_values
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from wickline.llm.boosting import BoostingParams, fit_classifier, isotonic_curve
from wickline.llm.frames import sql_let
from wickline.llm.toxicity import drop_toxic, fit_toxicity_model, with_toxicity
from wickline.llm.toxicity_features import FEATURES, Lexicon, NormalizedTexts

LABELS_SCHEMA = "doc_id bigint, toxic int"


def sample_text(seed: int) -> str:
    """Generate a text that is toxic for every fifth seed, using known insults or variants of an unlisted word."""
    rng = Random(seed)
    words = random_text(seed, rng.randint(20, 200)).split()
    if seed % 5 == 0:
        insults = (
            ["idiot", "m0ron"]
            if seed % 2
            else [f"zorgub{random_text(seed, 1)}", "zorgub"]
        )
        for _ in range(1 + len(words) // 40):
            words[rng.randrange(len(words))] = rng.choice(insults)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, sample_text(n)) for n in range(400)] + [
        (1, sample_text(1)),
        (400, None),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (400, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    return fit_toxicity_model(
        df, with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    )


def test_isotonic_regression_pools_violators_and_ties():
    knots, levels = isotonic_curve(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert knots.tolist() == [1, 2, 3, 4, 5]
    assert levels.tolist() == [0, 1 / 3, 1 / 3, 1, 1]


def test_classifier_probabilities_are_calibrated_and_match_sql_scoring(spark):
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3))
    true_probs = np.where((features[:, 0] > 0.3) & (features[:, 1] < 0.6), 0.8, 0.1)
    labels = (rng.random(6000) < true_probs).astype(int)
    folds = np.arange(6000) % 3
    classifier, _ = fit_classifier(
        features[500:], labels[500:], folds[500:], BoostingParams(12, 2)
    )
    predicted_probs = classifier.probabilities(features[:500])
    assert np.abs(predicted_probs - true_probs[:500]).mean() < 0.04
    sql = sql_let(
        classifier.probability_sql("m"), m=classifier.margin_sql(["a", "b", "c"])
    )
    scored_df = spark.createDataFrame(
        features[:500].tolist(), ["a", "b", "c"]
    ).selectExpr(sql)
    assert [row[0] for row in scored_df.collect()] == pytest.approx(
        predicted_probs.tolist()
    )


def test_features_match_hand_computed_values():
    texts = pa.array(
        ["YOU 1diot!!", "you a b c d e f “idiot”", "you", "idiot$$$", None]
    )
    empty_lexicon = Lexicon(np.empty(0, int), np.empty(0))
    features = dict(
        zip(
            FEATURES,
            NormalizedTexts(texts)
            .features([empty_lexicon], np.zeros(5, int))
            .T.tolist(),
        )
    )
    assert features["insult_density"] == [1 / 2, 1 / 8, 0, 1, 0]
    assert features["abuse_near_second_person"] == [1 / 2, 0, 0, 0, 0]
    assert features["capitals_rate"] == [3 / 12, 0, 0, 0, 0]
    assert features["exclamation_rate"] == [2 / 12, 0, 0, 0, 0]
    assert features["obfuscation_rate"] == [1 / 12, 0, 0, 0, 0]


def test_drops_toxic_and_keeps_clean_texts_in_holdout_set(spark, model):
    holdout_df = with_conflicting_columns(
        documents(spark, [(n, sample_text(n)) for n in range(1000, 1300)])
    )
    filtered_df = drop_toxic(holdout_df, pickle.loads(pickle.dumps(model)))
    assert filtered_df.columns == holdout_df.columns
    expected = {(n, "mine") for n in range(1000, 1300) if n % 5}
    assert (
        len(set(collect_sorted_values(filtered_df, "doc_id", "score")) ^ expected) <= 3
    )


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    text_with_toxic_suffix = (
        f"{random_text(1, 100_000)} {' '.join([sample_text(5)] * 2000)}"
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, text_with_toxic_suffix]),
        (None, "a"),
        (3, "a"),
    ]
    scored_df = with_toxicity(with_conflicting_columns(documents(spark, rows)), model)
    scores = collect_sorted_values(scored_df, "text", "score")
    assert len(scores) == len(rows) and len(set(scores)) == len(EDGE_CASE_TEXTS) + 1
    assert dict(scores)[None] == dict(scores)[""]
    assert [text for text, score in scores if not 0 <= score < 0.7] == [
        text_with_toxic_suffix
    ]


def test_model_fitted_without_labels_scores_zero(spark):
    df = documents(spark, [(1, "you idiot")])
    untrained_model = fit_toxicity_model(df, spark.createDataFrame([], LABELS_SCHEMA))
    assert with_toxicity(df, untrained_model).first().score == 0
    assert drop_toxic(documents(spark, []), untrained_model).count() == 0
