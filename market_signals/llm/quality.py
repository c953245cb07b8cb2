"""Score document quality by co-training a content classifier and a metadata classifier.

Both are logistic regressions initially trained on a bounded sample of the labelled documents. In
every iteration each scores all unlabelled documents on the cluster, and passes its most confident
predictions to the other as pseudo-labels (Blum and Mitchell, "Combining Labeled and Unlabeled Data
with Co-Training", 1998). Each view is calibrated on held-out true labels, both before
pseudo-labelling and after the last iteration, and a final regression combines the two. A weak view
is therefore never confident enough to produce pseudo-labels, and cannot degrade a strong one.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_signals.llm.joins import without
from market_signals.llm.quality_views import (
    METADATA_COLUMNS,
    VIEW_PENALTIES,
    extract_view_features,
    unpack_features,
)
from market_signals.session import materialize

_TEACHER_BY_VIEW = {"content": "metadata", "metadata": "content"}
_CALIBRATION_FOLDS = 4
_PSEUDO_LABEL_WEIGHT = 0.5


@dataclass(frozen=True)
class CoTrainingConfig:
    """Settings for co-training and quality filtering.

    Classifiers train on a hash-based sample of at most ``max_labelled`` labelled documents. In each
    of ``iterations``, a view pseudo-labels at most ``picks`` documents per class, each with a
    probability of at least ``confidence``. Together these bound the training rows held on the
    driver. Ties in confidence are broken by a hash of the id. The metadata view reads the
    ``metadata`` columns. Documents that score at least ``threshold`` are kept.
    """

    max_labelled: int = 20_000
    iterations: int = 3
    picks: int = 250
    confidence: float = 0.95
    threshold: float = 0.5
    metadata: tuple[str, ...] = METADATA_COLUMNS


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``content_score``, ``metadata_score``, ``score`` and ``kept`` per row.

    Scores are the predicted probability that ``quality`` in ``labels`` is 1. Documents with labels
    other than 0 and 1, or with conflicting labels, count as unlabelled. Null and blank texts score
    0 and are not kept. Unless both classes are present no model is trained, and all other documents
    score 1. Duplicate rows get identical results. Rows with a null ``doc_id`` are dropped, columns
    that no view uses are ignored, and empty input returns no rows.
    """
    views = materialize(
        extract_view_features(documents, config.metadata), "quality-views"
    )
    model = co_train(views.filter("NOT is_blank"), labels, config)
    score_cols = [*(f"{view}_score" for view in VIEW_PENALTIES), "score"]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                model.probabilities(batch)
                if model
                else np.ones((len(score_cols), len(batch)))
            )
            scores[:, batch["is_blank"].to_numpy(zero_copy_only=False)] = 0
            yield pa.record_batch(
                [batch["doc_id"], *scores.round(6)], ["doc_id", *score_cols]
            )

    scored = views.mapInArrow(
        score_batches, f"doc_id BIGINT, {', '.join(f'{n} DOUBLE' for n in score_cols)}"
    )
    return scored.withColumn("kept", F.col("score") >= config.threshold)


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Drop all rows of each ``doc_id`` that ``score_quality`` rejects, preserving all columns."""
    return without(
        documents, score_quality(documents, labels, config).filter("NOT kept")
    )


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        penalties: np.ndarray | float = 1.0,
    ) -> "Logistic":
        """Fit by Newton's method on standardised features; an L2 penalty keeps the fit finite."""
        design = np.column_stack([features, np.ones(len(labels))])
        values = design[:, :-1]
        mean = values.mean(axis=0)
        scale = values.std(axis=0) + 0.01
        values -= mean
        values /= scale
        ridge = np.append(np.broadcast_to(penalties, len(scale)), 1.0)

        def loss(coefs: np.ndarray) -> float:
            log_losses = np.logaddexp(0, (1 - 2 * labels) * (design @ coefs))
            return weights @ log_losses + ridge @ coefs**2 / 2

        coefs = np.zeros(design.shape[1])
        for _ in range(50):
            probs = _sigmoid(design @ coefs)
            hessian = (design.T * (weights * probs * (1 - probs))) @ design
            gradient = design.T @ (weights * (probs - labels)) + ridge * coefs
            step = np.linalg.solve(hessian + np.diag(ridge), gradient)
            if gradient @ step < 1e-6:
                break
            while loss(coefs - step) > loss(coefs):
                step /= 2
            coefs -= step
        return cls(coefs[:-1] / scale, coefs[-1] - coefs[:-1] @ (mean / scale))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.slopes + self.intercept

    def scaled(self, calibrator: "Logistic") -> "Logistic":
        """Compose this model with a calibrator whose only feature is this model's log-odds."""
        [factor] = calibrator.slopes
        return Logistic(
            factor * self.slopes, factor * self.intercept + calibrator.intercept
        )


@dataclass(frozen=True)
class QualityModel:
    """The calibrated classifier of each view, and the regression that combines them."""

    classifiers: Mapping[str, Logistic]
    combiner: Logistic
    n_pseudo_labels: Mapping[str, int]

    def probabilities(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return one array of probabilities per view, followed by the combined probabilities."""
        logits = [
            self.classifiers[view].log_odds(unpack_features(rows, view))
            for view in VIEW_PENALTIES
        ]
        return _sigmoid(
            np.array([*logits, self.combiner.log_odds(np.column_stack(logits))])
        )


def co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel | None:
    """Fit a model to ``extract_view_features`` output; return None unless both classes occur."""
    labelled = (
        labels.filter("quality IN (0, 1)")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
    )
    labelled = materialize(
        labelled.join(views, "doc_id", "left_semi"), "quality-labels"
    )
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(config.max_labelled)
    examples = _collect_examples(views, sample.withColumn("teacher", F.lit("")))
    if len(examples["label"].unique()) < 2:
        return None
    unlabelled = without(views, labelled)
    calibrators = {
        view: _fit_platt_scaling(examples, view)[0]
        for view in VIEW_PENALTIES
        if config.iterations
    }
    for _ in range(config.iterations):
        classifiers = {
            view: _fit_view(examples, view).scaled(calibrators[view])
            for view in VIEW_PENALTIES
        }
        pseudo_labels = materialize(
            _select_pseudo_labels(unlabelled, classifiers, config), "pseudo-labels"
        )
        new_examples = _collect_examples(views, pseudo_labels)
        if not len(new_examples):
            break
        examples = pa.concat_tables([examples, new_examples], promote_options="default")
        unlabelled = unlabelled.join(F.broadcast(pseudo_labels), "doc_id", "left_anti")
    return _fit_calibrated_model(examples)


def _collect_examples(views: DataFrame, labels: DataFrame) -> pa.Table:
    """Collect deduplicated features for a bounded table of ``doc_id``, ``label``, ``teacher``."""
    grouped = views.join(F.broadcast(labels), "doc_id").groupBy(
        "doc_id", "label", "teacher"
    )
    deduplicated = grouped.agg(
        *(F.max(view).alias(view) for view in VIEW_PENALTIES)
    ).toArrow()
    return deduplicated.sort_by(
        [(name, "ascending") for name in ("label", "doc_id", "teacher")]
    )


def _teacher_mask(examples: pa.Table, teacher: str) -> np.ndarray:
    """Return a mask of the examples labelled by ``teacher``, which is empty for true labels."""
    return examples["teacher"].to_numpy() == teacher


def _fit_view(examples: pa.Table, view: str) -> Logistic:
    is_pseudo_label = _teacher_mask(examples, _TEACHER_BY_VIEW[view])
    weights = _teacher_mask(examples, "") + _PSEUDO_LABEL_WEIGHT * is_pseudo_label
    labels = examples["label"].to_numpy()
    return Logistic.fit(
        unpack_features(examples, view), labels, weights, VIEW_PENALTIES[view]
    )


def _select_pseudo_labels(
    unlabelled: DataFrame, classifiers: Mapping[str, Logistic], config: CoTrainingConfig
) -> DataFrame:
    """Select one iteration's pseudo-labels: each view's most confident predictions per class."""

    def predict_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [
                classifiers[view].log_odds(unpack_features(batch, view)).round(6)
                for view in VIEW_PENALTIES
            ]
            yield pa.record_batch(
                [batch["doc_id"], *logits], ["doc_id", *VIEW_PENALTIES]
            )

    schema = "doc_id BIGINT, content DOUBLE, metadata DOUBLE"
    predictions = materialize(
        unlabelled.mapInArrow(predict_logits, schema), "quality-odds"
    )
    min_logit = math.log(config.confidence / (1 - config.confidence))
    selections = [
        predictions.filter(sign * F.col(view) >= min_logit)
        .orderBy(-sign * F.col(view), F.xxhash64("doc_id"))
        .limit(config.picks)
        .select("doc_id", F.lit(label).alias("label"), F.lit(view).alias("teacher"))
        for view in VIEW_PENALTIES
        for label, sign in ((0.0, -1), (1.0, 1))
    ]
    return reduce(DataFrame.unionByName, selections)


def _fit_platt_scaling(examples: pa.Table, view: str) -> tuple[Logistic, np.ndarray]:
    """Fit a view's calibrator to the true labels; also return the calibrated out-of-fold logits."""
    is_true_label = _teacher_mask(examples, "")
    labels = examples["label"].to_numpy()[is_true_label]
    folds = np.where(is_true_label, np.arange(len(examples)) % _CALIBRATION_FOLDS, -1)
    logits = np.zeros((len(examples), 1))
    for fold in range(_CALIBRATION_FOLDS):
        held_out = unpack_features(examples.filter(folds == fold), view)
        logits[folds == fold, 0] = _fit_view(
            examples.filter(folds != fold), view
        ).log_odds(held_out)
    calibrator = Logistic.fit(logits[is_true_label], labels, np.ones(len(labels)))
    return calibrator, calibrator.log_odds(logits[is_true_label])


def _fit_calibrated_model(examples: pa.Table) -> QualityModel:
    """Calibrate each view and fit the combiner, using out-of-fold logits and the true labels."""
    labels = examples["label"].to_numpy()[_teacher_mask(examples, "")]
    calibrators, logits = zip(
        *(_fit_platt_scaling(examples, view) for view in VIEW_PENALTIES)
    )
    classifiers = {
        v: _fit_view(examples, v).scaled(calibrator)
        for v, calibrator in zip(VIEW_PENALTIES, calibrators)
    }
    combiner = Logistic.fit(np.column_stack(logits), labels, np.ones(len(labels)))
    n_pseudo_labels = {
        view: int(_teacher_mask(examples, _TEACHER_BY_VIEW[view]).sum())
        for view in VIEW_PENALTIES
    }
    return QualityModel(classifiers, combiner, n_pseudo_labels)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
