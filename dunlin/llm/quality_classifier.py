"""Positive-unlabelled quality classifier.

Only trusted good documents are labelled; everything else is plain web text of
unknown quality.  A small network over text-shape features minimises the
non-negative unbiased risk

    prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives)),

so unlabelled text counts as negative only as far as the estimated share of
good text (``prior``) does not explain it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.frames import documents, map_rows

HASH_RANGE = 1_000_000


@dataclass(frozen=True)
class Training:
    """Bounds of the training sample and settings of the fit."""

    max_positives: int = 8_000
    max_unlabelled: int = 16_000
    hidden: int = 16
    steps: int = 500
    learning_rate: float = 0.02
    weight_decay: float = 1e-4
    seed: int = 7


@dataclass(frozen=True)
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that each row of ``features`` is good text."""
        x = np.clip((features - self.mean) / self.scale, -6, 6)
        return _sigmoid(_forward(self.weights, x)[1])


def _classes() -> np.ndarray:
    """For each UTF-8 byte, the character class it counts towards."""
    groups = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"()-", "!", "|>", "#*$%&<", " \t\r\n\x0b\x0c"]
    of = np.full(256, len(groups) + 1)
    of[128:] = len(groups)
    for k, chars in enumerate(groups):
        of[list(chars.encode())] = k
    return of


CLASS_OF = _classes()
N_CLASSES = int(CLASS_OF.max()) + 1


def features(text: str) -> list[float]:
    """Shape of the whole text: length, character classes, repetition, lines and sentences."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = max(len(words), 1)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = np.bincount(CLASS_OF, weights=counts, minlength=N_CLASSES) / max(len(raw), 1)
    lines = raw.split(b"\n")
    return [
        float(np.log1p(len(words))),
        len(raw) / n,
        *np.sqrt(shares).tolist(),
        len(set(words)) / n**0.9,
        sum(map(bytes.__eq__, words[1:], words)) / n,
        float(np.sqrt(raw.count(b".") / n)),
        len(set(lines)) / len(lines),
        float(np.log1p(len(raw) / len(lines))),
    ]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _forward(weights: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.tanh(x @ w1 + b1)
    return hidden, hidden @ w2 + b2[0]


def _train(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, t: Training) -> tuple[np.ndarray, ...]:
    """Adam on the non-negative risk; without a prior, on plain positive-against-unlabelled loss."""
    rng = np.random.default_rng(t.seed)
    x = np.vstack([positive, unlabelled])
    n_pos, n_unl = len(positive), len(unlabelled)
    weights = [
        rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], t.hidden)), np.zeros(t.hidden),
        rng.normal(0, 1 / np.sqrt(t.hidden), t.hidden), np.zeros(1),
    ]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, t.steps + 1):
        hidden, z = _forward(tuple(weights), x)
        p = _sigmoid(z)
        as_good, as_bad = p - 1, p  # gradients of the logistic loss for either label
        grad = np.empty(len(x))
        if prior is None:
            grad[:n_pos], grad[n_pos:] = as_good[:n_pos] / n_pos, as_bad[n_pos:] / n_unl
        else:
            bad_loss = np.logaddexp(0, z)
            negative_risk = bad_loss[n_pos:].mean() - prior * bad_loss[:n_pos].mean()
            if negative_risk >= 0:
                grad[:n_pos] = prior * (as_good[:n_pos] - as_bad[:n_pos]) / n_pos
                grad[n_pos:] = as_bad[n_pos:] / n_unl
            else:  # the estimate fell below zero, which only over-fitting explains: step back up
                grad[:n_pos] = prior * as_bad[:n_pos] / n_pos
                grad[n_pos:] = -as_bad[n_pos:] / n_unl
        back = np.outer(grad, weights[2]) * (1 - hidden**2)
        grads = [x.T @ back, back.sum(0), hidden.T @ grad, np.array([grad.sum()])]
        for k, g in enumerate(grads):
            g = g + t.weight_decay * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            weights[k] = weights[k] - t.learning_rate * (first[k] / (1 - 0.9**step)) / (
                np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8
            )
    return tuple(weights)


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Share of good text among the unlabelled.

    Above any score, unlabelled text holds at least ``prior`` times the positives'
    share; the smallest ratio over all score cuts, with a margin of two standard
    errors, comes from the cut that leaves almost only good text.
    """
    cuts = np.unique(positive_scores)
    above_pos = 1 - np.searchsorted(np.sort(positive_scores), cuts) / len(positive_scores)
    above_unl = 1 - np.searchsorted(np.sort(unlabelled_scores), cuts) / len(unlabelled_scores)
    errors = [np.sqrt(p * (1 - p) / n) + 1 / n for p, n in ((above_pos, len(positive_scores)), (above_unl, len(unlabelled_scores)))]
    best = np.argmin((above_unl + 2 * (errors[0] + errors[1])) / above_pos)
    return float(np.clip(above_unl[best] / above_pos[best], 0.01, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, training: Training = Training(), prior: float | None = None) -> Model:
    """Fit on feature rows; ``prior`` is estimated on a held-back half when not given.

    Without positives or without unlabelled text there is nothing to learn: every score is the prior (0.5 if unknown).
    """
    both = np.vstack([positive, unlabelled]) if len(positive) and len(unlabelled) else np.zeros((1, len(features(""))))
    mean, scale = both.mean(0), both.std(0) + 1e-6
    if not len(positive) or not len(unlabelled):
        p = 0.5 if prior is None else prior
        width = both.shape[1]
        flat = (np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array([np.log(p / (1 - p))]))
        return Model(mean, scale, flat, p)
    pos, unl = (np.clip((x - mean) / scale, -6, 6) for x in (positive, unlabelled))
    if prior is None:
        half = _train(pos[::2], unl[::2], None, training)
        held_pos, held_unl = (x[1::2] if len(x) > 1 else x for x in (pos, unl))
        prior = estimate_prior(_forward(half, held_pos)[1], _forward(half, held_unl)[1])
    return Model(mean, scale, _train(pos, unl, prior, training), prior)


def fit_on(docs: DataFrame, trusted: DataFrame, training: Training = Training(), web: DataFrame | None = None) -> Model:
    """Fit on ``docs``: ``trusted`` holds ids (doc_id) of good documents, ``web`` (default ``docs``) the unlabelled text.

    Both samples are bounded by ``training`` and drawn by a hash of the id, so a rerun draws the same rows.
    """
    texts, web = documents(docs), documents(docs if web is None else web)
    ids = trusted.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct()
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training.max_positives)
    share = min(1.0, training.max_unlabelled / max(web.count(), 1))
    drawn = web.where(F.pmod(F.xxhash64("doc_id", F.lit(training.seed)), F.lit(HASH_RANGE)) < int(share * HASH_RANGE))
    # The id list is bounded by max_positives, so it is safe to broadcast.
    good = texts.join(F.broadcast(ids), "doc_id", "left_semi")
    sample = good.select(F.lit(True).alias("good"), "text").unionAll(drawn.select(F.lit(False), "text"))

    def rows(docs: Iterator[tuple]) -> Iterator[tuple]:
        for good, text in docs:
            yield good, features(text)

    found = sorted((r.good, tuple(r.features)) for r in map_rows(sample, rows, "good boolean, features array<double>").collect())
    width = len(features(""))
    pos, unl = (np.array([f for g, f in found if g is k]).reshape(-1, width) for k in (True, False))
    return fit(pos, unl, training)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and quality score (0 to 1) of every row; NULL and empty texts are scored as empty text."""

    def rows(docs: Iterator[tuple]) -> Iterator[tuple]:
        held: list[tuple] = []
        for doc_id, text in docs:
            held.append((doc_id, features(text)))
            if len(held) == 1000:
                yield from scored(held)
                held = []
        if held:
            yield from scored(held)

    def scored(held: list[tuple]) -> Iterator[tuple]:
        yield from zip((d for d, _ in held), model.score(np.array([f for _, f in held])).tolist(), strict=True)

    return map_rows(documents(docs), rows, "doc_id long, score double")


def accepted(docs: DataFrame, model: Model, least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            if texts:
                yield batch.filter(pa.array(model.score(np.array([features(t or "") for t in texts])) >= least))

    return docs.mapInArrow(keep, docs.schema)
