"""A toxicity classifier that learns from confirmed toxic texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catseek.llm.text import read_documents

#: Size of the hashed feature space.
FEATURE_BITS = 18
#: Bound of each of the two training samples.
MOST_EXAMPLES = 6000
#: Bound of the distinct words whose features a Python worker remembers.
KNOWN_WORDS = 500_000
PUNCTUATION = ".,;:!?'\"()[]*#$%&|<>"
_NO_BREAKS = str.maketrans({c: " " for c in "\t\n\x0b\x0c\r"})


class Features:
    """Which hashed words, word beginnings and word ends a text contains."""

    def __init__(self) -> None:
        self._known: dict[str, tuple[int, ...]] = {}

    def _of_word(self, word: str) -> tuple[int, ...]:
        bare = word.strip(PUNCTUATION)
        parts = {f"={bare}", *(f"^{bare[:n]}" for n in (3, 4, 5, 6) if len(bare) > n), *(f"{bare[-n:]}$" for n in (4, 5) if len(bare) > n)}
        return tuple(crc32(p.encode("utf-8", "replace")) >> (32 - FEATURE_BITS) for p in parts)

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        found: set[int] = set()
        for word in set((text or "").lower().translate(_NO_BREAKS).split(" ")):
            if word:
                if word not in self._known:
                    self._known[word] = self._of_word(word)
                found.update(self._known[word])
        return np.fromiter(found, np.int32, len(found))


@dataclass
class Model:
    """A linear classifier over ``Features``."""

    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        """Probability from 0 to 1 that a text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[features].sum(), -30, 30))))


def _sums(weights: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    lengths = np.array([len(x) for x in texts])
    ends = np.cumsum(lengths)
    total = np.concatenate([[0.0], np.cumsum(weights[np.concatenate(texts)])])
    return total[ends] - total[ends - lengths]


def telling_features(positive: list[np.ndarray], unlabelled: list[np.ndarray], least: float = 4.0) -> np.ndarray:
    """Mark the features that toxic texts have more often than chance allows.

    Most of a long text says nothing about toxicity.  Left in, its hundreds of
    features would outweigh the few that do.
    """
    size = 1 << FEATURE_BITS
    in_positive, in_unlabelled = (np.bincount(np.concatenate(x), minlength=size) for x in (positive, unlabelled))
    usual = (in_unlabelled + 1) / (len(unlabelled) + 2)
    expected = len(positive) * usual
    return in_positive - expected > least * np.sqrt(expected * (1 - usual) + 1 / 4)


def train(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, epochs: int = 30, rate: float = 0.05, decay: float = 1e-5
) -> Model:
    """Fit a linear classifier by the non-negative risk estimator of Kiryo et al. (2017).

    ``prior`` is the share of toxic texts among the unlabelled.  Their risk as
    clean texts, less the part that toxic ones among them cause, estimates the risk
    on clean texts.  That difference can't be negative; where a batch makes it so,
    the model has begun to fit single texts, and the step goes back.  Both samples
    are walked through in batches, with Adam steps and a fixed seed.
    """
    telling = telling_features(positive, unlabelled)
    positive, unlabelled = ([x[telling[x]] for x in texts] for texts in (positive, unlabelled))
    rng = np.random.default_rng(0)
    size = 1 << FEATURE_BITS
    weights, bias = np.zeros(size), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    batches = max(1, len(unlabelled) // 250)
    for step in range(1, epochs * batches + 1):
        if step % batches == 1 or batches == 1:
            orders = [np.array_split(rng.permutation(len(x)), batches) for x in (positive, unlabelled)]
        p, u = ([x[i] for i in order[step % batches]] for x, order in zip((positive, unlabelled), orders, strict=True))
        if not p or not u:
            continue
        chance = [1 / (1 + np.exp(-np.clip(_sums(weights, x) + bias, -30, 30))) for x in (p, u)]
        as_clean = [-np.log1p(-np.minimum(c, 1 - 1e-12)).mean() for c in chance]
        # Gradients of the logistic loss by text: as toxic, chance - 1; as clean, chance.
        if as_clean[1] - prior * as_clean[0] >= 0:
            slopes = [prior * (chance[0] - 1) / len(p) - prior * chance[0] / len(p), chance[1] / len(u)]
        else:
            slopes = [prior * chance[0] / len(p), -chance[1] / len(u)]
        gradient = np.zeros(size + 1)
        for texts, slope in zip((p, u), slopes, strict=True):
            gradient[:-1] += np.bincount(np.concatenate(texts), np.repeat(slope, [len(x) for x in texts]), size)
            gradient[-1] += slope.sum()
        gradient[:-1] += decay * weights
        gradient[:-1][~telling] = 0
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient**2 - square)
        change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights -= change[:-1]
        bias -= change[-1]
    return Model(weights.astype(np.float32), bias)


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learned: a fixed quarter by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _order():
    return F.xxhash64("doc_id", F.lit(7))


def _about_first(part: DataFrame, n: int) -> DataFrame:
    """At least ``n`` rows that come first by hash, and about twice as many at most: hashes are spread evenly."""
    return part.where(_order() <= min(2**63 - 1, -(2**63) + 2**65 * n // max(1, part.count())))


def toxic_candidates(learnable: DataFrame, known: DataFrame, n: int) -> DataFrame:
    """About ``2 * n`` documents labelled toxic, chosen by id alone, so that other texts are not moved."""
    toxic = learnable.select("doc_id").join(known.where("toxic = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    return learnable.join(F.broadcast(_about_first(toxic, n).distinct()), "doc_id", "left_semi")


def fit(df: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> Model:
    """Train on at most ``most`` toxic and ``2 * most`` other documents outside the held-out quarter.

    The unlabelled sample is drawn from all documents, labelled or not, whose label
    is not used.  The share of toxic documents among the labelled ones is the prior.
    Without toxic examples every text scores the prior.
    """
    known = labels.where(~held_out()).where("toxic is not null")
    toxic, total = known.agg(F.sum("toxic"), F.count("*")).first()
    prior = min(0.5, max(0.001, (toxic or 0) / max(1, total)))
    learnable = df.where(~held_out())
    features = Features()

    def sample(part: DataFrame, n: int) -> list[np.ndarray]:
        return [features(row.text) for row in part.select("text").orderBy(_order()).limit(n).toLocalIterator()]

    samples = [sample(toxic_candidates(learnable, known, most), most), sample(_about_first(learnable, 2 * most), 2 * most)]
    samples = [[x for x in sample if len(x)] for sample in samples]
    if not all(samples):
        return Model(np.zeros(1 << FEATURE_BITS, np.float32), float(np.log(prior / (1 - prior))))
    return train(*samples, prior)


def score(df: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every text; null and empty texts get the score of the bias."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = Features()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [shared.value.score(features(text)) for text in batch["text"]]})

    kind = df.schema["doc_id"].dataType.simpleString()
    return df.select("doc_id", "text").mapInPandas(apply, f"doc_id {kind}, score double")


def scored_documents(spark: SparkSession, path: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document of a corpus, learned from its ``labels`` table."""
    documents = read_documents(spark, path)
    model = fit(documents, spark.read.parquet(f"{path}/labels.parquet"))
    return score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
