"""Toxicity scoring with calibrated gradient-boosted trees over dense text features.

The features use fixed word lists and a lexicon learned from the labels. Training features use
out-of-fold lexicons to avoid target leakage, so they match what the trees will see on unseen
texts. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import run_start_mask, chunk_slices, iter_chunks
from wickline.llm.boosting import Classifier, BoostingParams, fit_classifier
from wickline.llm.frames import (
    Batches,
    Columns,
    bounded_sample,
    broadcast_if_small,
    map_batches,
    save,
)
from wickline.llm.toxicity_features import FEATURES, Lexicon, NormalizedTexts
from wickline.storage.workspace import ship_library

TOXICITY_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 30_000
MAX_LEXICON_TERMS = 50_000

_FOLDS = range(4)
_BOOSTING_PARAMS = BoostingParams(n_trees=30, depth=2, rising=True)
_MIN_TOXIC_FOLDS = 2
_CHUNK_BYTES = 1 << 19

# One document frequency column per label and fold.
_COUNT_COLUMNS = [f"{label}_{fold}" for label in ("clean", "toxic") for fold in _FOLDS]


@dataclass(frozen=True)
class ToxicityModel:
    """Picklable model: a learned lexicon and the classifier over the features that use it."""

    lexicon: Lexicon
    classifier: Classifier

    def scores(self, texts: pa.Array) -> np.ndarray:
        scores = np.empty(len(texts))
        for rows in chunk_slices(texts, _CHUNK_BYTES):
            features = NormalizedTexts(texts[rows]).features(
                [self.lexicon], np.zeros_like(scores[rows], int)
            )
            scores[rows] = self.classifier.probabilities(features)
        return scores


def _assign_fold() -> Column:
    """Assign folds by the MinHash of long words, so near-duplicates usually share a fold."""
    long_words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{8,}+"), 0)
    hashes = F.transform(
        F.array_append(long_words, F.col("text")), lambda word: F.xxhash64(word)
    )
    return F.pmod(F.array_min(hashes), F.lit(len(_FOLDS)))


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a deterministic sample of labelled texts, deduplicated by text."""
    valid_labels = labels.filter(
        F.col("toxic").cast("int").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = bounded_sample(
        valid_labels, F.xxhash64("doc_id"), max_rows, valid_labels.count()
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return save(
        texts.join(broadcast_if_small(sampled_labels, max_rows), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("fold", _assign_fold())
    )


def _count_terms(batches: Batches) -> Iterator[Columns]:
    """Yield each term's document frequency by label and fold, one chunk at a time."""
    for chunk in iter_chunks(batches):
        normalized = NormalizedTexts(chunk["text"])
        column_indices = (
            chunk["toxic"].to_numpy() * len(_FOLDS) + chunk["fold"].to_numpy()
        )
        for terms in normalized.terms():
            order = np.argsort(terms, kind="stable")
            terms = terms[order]
            text_ids = normalized.words.texts[order]
            is_new_term = run_start_mask(terms)
            is_new_pair = run_start_mask(terms, text_ids)
            bins = (
                (np.cumsum(is_new_term) - 1) * len(_COUNT_COLUMNS)
                + column_indices[text_ids]
            )[is_new_pair]
            counts = np.bincount(
                bins, minlength=is_new_term.sum() * len(_COUNT_COLUMNS)
            )
            yield terms[is_new_term], *counts.reshape(-1, len(_COUNT_COLUMNS)).T


def _term_weight(folds: list[int], n_texts: np.ndarray) -> Column:
    """Return a term's toxic-to-clean log frequency ratio in ``folds``, minus one standard error.

    Terms that are toxic in only one fold are excluded: they may just be rare words from a heavily
    duplicated text.
    """
    clean = sum(F.col(f"clean_{fold}") for fold in folds)
    toxic = sum(F.col(f"toxic_{fold}") for fold in folds)
    n_clean, n_toxic = (n_texts[:, folds].sum(1) + 1).tolist()
    ratio = (toxic / n_toxic) / ((clean + 0.5) / n_clean)
    std_error = F.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    n_folds = sum(F.sign(f"toxic_{fold}") for fold in folds)
    return F.when(
        n_folds >= _MIN_TOXIC_FOLDS, F.greatest(F.log(ratio) - std_error, F.lit(0.0))
    )


def _fit_lexicons(train_df: DataFrame) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon fitted on all folds."""
    n_texts = np.zeros((2, len(_FOLDS)), int)
    for toxic, fold, count in train_df.groupBy("toxic", "fold").count().collect():
        n_texts[toxic, fold] = count
    fold_sets = [
        [other for other in _FOLDS if other != fold] for fold in [*_FOLDS, None]
    ]
    weights = F.array(
        *[F.coalesce(_term_weight(folds, n_texts), F.lit(0.0)) for folds in fold_sets]
    )
    schema = ", ".join(f"{name} bigint" for name in ["term", *_COUNT_COLUMNS])
    top_terms = (
        map_batches(train_df, _count_terms, schema)
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        .select("term", weights.alias("weights"))
        .filter(F.array_max("weights") > 0)
        .orderBy(F.array_max("weights").desc(), "term")
        .limit(MAX_LEXICON_TERMS)
        .collect()
    )
    terms = np.array([row["term"] for row in top_terms], np.int64)
    weight_matrix = np.array([row["weights"] for row in top_terms]).reshape(
        -1, len(fold_sets)
    )
    return [Lexicon(terms, column) for column in weight_matrix.T]


def _extract_features(
    lexicons: Broadcast[list[Lexicon]], batches: Batches
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        features = NormalizedTexts(chunk["text"]).features(
            lexicons.value, chunk["fold"].to_numpy()
        )
        yield chunk["toxic"], chunk["fold"], *features.T


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model on the full text of at most ``max_training_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``. Labels other than 0 or 1, or with no matching document,
    are ignored. Conflicting labels for a document or text resolve to toxic. Only one text is used
    per ``doc_id``. If there are no toxic examples, the model scores every text 0.
    """
    train_df = _sample_training_texts(documents, labels, max_training_rows)
    *out_of_fold_lexicons, lexicon = _fit_lexicons(train_df)
    featurize = partial(
        _extract_features,
        documents.sparkSession.sparkContext.broadcast(out_of_fold_lexicons),
    )
    schema = "toxic int, fold bigint, " + ", ".join(
        f"{name} double" for name in FEATURES
    )
    feature_table = map_batches(train_df, featurize, schema).toArrow()
    toxic, folds, *features = (column.to_numpy() for column in feature_table.columns)
    classifier, _ = fit_classifier(
        np.column_stack(features), toxic, folds, _BOOSTING_PARAMS
    )
    return ToxicityModel(lexicon, classifier)


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    ship_library(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return toxicity("text")


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` is toxic.

    The score depends only on the text, and null is treated as empty. An existing ``score`` column
    is overwritten; other columns and duplicate rows are preserved.
    """
    return documents.withColumn("score", _score(documents, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``with_toxicity`` score is below ``threshold``, unchanged."""
    return documents.filter(_score(documents, model) < threshold)
