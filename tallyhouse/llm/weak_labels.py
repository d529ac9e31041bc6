"""A weakly supervised quality classifier that needs no labelled data.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates
each function's confusion matrix from their agreement alone (Dawid and Skene, 1979), which gives
each document a probability of being good. These soft labels train a logistic regression on hashed
features, which also scores documents on which the labelling functions abstain.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import to_utf8_bytes, with_struct_fields
from tallyhouse.llm.shingles import hash_windows, hash_words
from tallyhouse.llm.tasks import make_broadcast_udf
from tallyhouse.runtime import materialize

BAD, GOOD, ABSTAIN = range(3)
# Vote pattern counts are collected to the driver, and n functions produce up to 3**n patterns.
MAX_LABELLING_FUNCTIONS = 12


class TextMetrics(NamedTuple):
    """Inputs to the labelling functions. Character shares are fractions of non-whitespace bytes."""

    words: float = 0.0
    word_length: float = 0.0
    letter_share: float = 0.0
    capital_share: float = 0.0
    symbols_per_word: float = 0.0
    plain_word_share: float = 0.0
    stops_per_word: float = 0.0
    top_word_share: float = 0.0
    echo_share: float = 0.0
    repeated_phrase_share: float = 0.0
    repeated_line_share: float = 0.0


TEXT_METRICS_SCHEMA = ", ".join(f"{name} double" for name in TextMetrics._fields)


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic defined by two SQL predicates on `TextMetrics`. It abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("length", bad="words < 10", good="words >= 50"),
    LabellingFunction("word length", bad="word_length NOT BETWEEN 3 AND 12"),
    LabellingFunction("letters", bad="letter_share < 0.8", good="letter_share > 0.92"),
    LabellingFunction(
        "capitals",
        bad="capital_share > 0.3",
        good="capital_share BETWEEN 0.005 AND 0.1",
    ),
    LabellingFunction(
        "symbols", bad="symbols_per_word > 0.1", good="symbols_per_word < 0.01"
    ),
    LabellingFunction(
        "plain words", bad="plain_word_share < 0.55", good="plain_word_share > 0.7"
    ),
    LabellingFunction(
        "sentences", bad="stops_per_word NOT BETWEEN 0.01 AND 0.4", good="true"
    ),
    LabellingFunction(
        "one word", bad="top_word_share > 0.2", good="top_word_share < 0.12"
    ),
    LabellingFunction("echoes", bad="echo_share > 0.2", good="echo_share < 0.05"),
    LabellingFunction(
        "phrases",
        bad="repeated_phrase_share > 0.25",
        good="repeated_phrase_share < 0.05",
    ),
    LabellingFunction("lines", bad="repeated_line_share > 0.3"),
)


@dataclass(frozen=True)
class LabelModel:
    """Class priors (bad, good) and each labelling function's vote probabilities given the class."""

    priors: np.ndarray
    vote_chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        likelihoods = self.vote_chances[:, np.arange(votes.shape[1]), votes]
        joint_bad, joint_good = self.priors[:, None] * likelihoods.prod(axis=2)
        return joint_good / (joint_bad + joint_good)

    def accuracies(self) -> np.ndarray:
        """Return each labelling function's estimated accuracy, excluding abstentions."""
        joint = self.priors[:, None, None] * self.vote_chances
        return (joint[BAD, :, BAD] + joint[GOOD, :, GOOD]) / joint[:, :, :ABSTAIN].sum(
            axis=(0, 2)
        )

    def chance_of_good(self, votes: Sequence[int]) -> float:
        return float(self.posterior(np.array([votes]))[0])


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 1000
) -> LabelModel:
    """Fit the model to distinct rows of `votes` by EM, starting from their share of good votes."""
    one_hot_votes = np.eye(3)[votes]
    p_good = ((votes == GOOD).sum(axis=1) + 0.5) / ((votes != ABSTAIN).sum(axis=1) + 1)
    for _ in range(max_iter):
        class_counts = np.stack([1 - p_good, p_good]) * counts
        vote_counts = np.einsum("cp,plv->clv", class_counts, one_hot_votes) + 1
        model = LabelModel(
            (class_counts.sum(axis=1) + 1) / (counts.sum() + 2),
            vote_counts / vote_counts.sum(2, keepdims=True),
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
            break
    return model


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier with one weight per hash bucket, and the label model used to train it."""

    weights: np.ndarray
    intercept: float
    labels: LabelModel

    def assess(self, text: bytes) -> tuple[float, bool]:
        """Return the probability that `text` is good, and whether it is at least 0.5."""
        indices, values = extract_hashed_features(text, len(self.weights))
        if not len(indices):
            return 0.0, False
        log_odds = self.intercept + self.weights[indices] @ values
        return float(1 + np.tanh(log_odds / 2)) / 2, bool(log_odds >= 0)


def fit_quality(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_size: int = 20_000,
    buckets: int = 2**16,
    reg_param: float = 0.02,
) -> QualityModel:
    """Fit the label model on every `text` in `docs`, then train the classifier on its soft labels.

    The classifier is trained on about `sample_size` distinct texts, sampled by hash. If no training
    text contains words, it predicts 0.5.
    """
    if not 0 < len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"Give 1 to {MAX_LABELLING_FUNCTIONS} labellers.")
    spark = docs.sparkSession
    metrics_udf = make_broadcast_udf(spark, measures, TEXT_METRICS_SCHEMA)
    votes = F.array(*(lf.vote() for lf in labelling_functions))

    def with_votes(texts: DataFrame) -> DataFrame:
        metrics = with_struct_fields(texts, metrics_udf(F.col("text"))).filter(
            F.col("words") > 0
        )
        return metrics.select("text", votes.alias("votes"))

    texts = docs.select(to_utf8_bytes("text").alias("text"))
    vote_patterns = sorted(with_votes(texts).groupBy("votes").count().collect())
    counts = np.array([count for _, count in vote_patterns])
    label_model = fit_label_model(
        np.array([row for row, _ in vote_patterns], int).reshape(
            -1, len(labelling_functions)
        ),
        counts,
    )

    is_sampled = (
        F.pmod(F.xxhash64("text"), F.lit(max(int(counts.sum()), 1))) < sample_size
    )
    p_good = make_broadcast_udf(spark, label_model.chance_of_good, "double")(
        F.col("votes")
    )
    features = make_broadcast_udf(
        spark, partial(_build_feature_vector, buckets), VectorUDT()
    )(F.col("text"))
    examples = materialize(
        with_votes(texts.filter(is_sampled).distinct()).select(
            p_good.alias("good"), features.alias("features")
        )
    )
    if examples.isEmpty():
        return QualityModel(np.zeros(buckets), 0.0, label_model)
    weighted_labels = F.posexplode(F.array(1 - F.col("good"), "good")).alias(
        "label", "weight"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        elasticNetParam=0.5,
        maxIter=40,
        family="binomial",
    )
    classifier = estimator.fit(examples.select("features", weighted_labels))
    return QualityModel(
        classifier.coefficients.toArray(), classifier.intercept, label_model
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add or replace `score`, the probability that a text is good, and `kept` (`score` >= 0.5).

    Each row is scored independently on its full text; no rows are shuffled or dropped. A text that
    is null or has no words scores 0.
    """
    score_udf = make_broadcast_udf(
        docs.sparkSession, model.assess, "score double, kept boolean"
    )
    return with_struct_fields(docs, score_udf(to_utf8_bytes(text)))


# Word shapes use "a" for a lowercase letter or non-ASCII byte, "A" for uppercase, "0" for a digit,
# "." for sentence-ending punctuation, "," for other prose punctuation and "#" for any other symbol.
_CHAR_CLASSES = {
    "#": bytes(set(range(128)) - set(string.whitespace.encode())),
    "a": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "A": string.ascii_uppercase.encode(),
    "0": string.digits.encode(),
    ".": b".!?",
    ",": b",;:'\"()-",
}
_WORD_SHAPE_TABLE = bytes.maketrans(
    b"".join(_CHAR_CLASSES.values()),
    b"".join(shape.encode() * len(chars) for shape, chars in _CHAR_CLASSES.items()),
)


def measures(text: bytes) -> TextMetrics:
    words = text.split()
    shapes = text.translate(_WORD_SHAPE_TABLE)
    if not words:
        return TextMetrics()
    lowercase, uppercase, digits, sentence_ends, punctuation, symbols = map(
        shapes.count, b"aA0.,#"
    )
    word_bytes = lowercase + uppercase + digits + sentence_ends + punctuation + symbols
    plain_word_count = sum(
        count
        for shape, count in Counter(shapes.split()).items()
        if shape.strip(b".,").isalpha() and shape.islower()
    )
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_hashes = hash_words(words)
    return TextMetrics(
        words=len(words),
        word_length=word_bytes / len(words),
        letter_share=(lowercase + uppercase) / word_bytes,
        capital_share=uppercase / word_bytes,
        symbols_per_word=symbols / len(words),
        plain_word_share=plain_word_count / len(words),
        stops_per_word=sentence_ends / len(words),
        top_word_share=max(Counter(words).values()) / len(words),
        echo_share=np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / len(words),
        repeated_phrase_share=_count_repeated_trigrams(word_hashes) / len(words),
        repeated_line_share=1 - len(set(lines)) / len(lines),
    )


def extract_hashed_features(text: bytes, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket indices and values of a text's hashed features.

    The features are words, word shapes, repeated trigrams and an end-of-text marker. Each value is
    sqrt(occurrences in the bucket / word count).
    """
    word_hashes = hash_words(text.split())
    if not len(word_hashes):
        return np.empty(0, int), np.empty(0)
    extra_counts = Counter(text.translate(_WORD_SHAPE_TABLE).split())
    extra_counts.update({b"repeat": _count_repeated_trigrams(word_hashes), b"end": 1})
    hashes = np.append(
        word_hashes,
        np.repeat(~hash_words(list(extra_counts)), list(extra_counts.values())),
    )
    indices, counts = np.unique((hashes % buckets).astype(np.int32), return_counts=True)
    return indices, np.sqrt(counts / len(word_hashes))


def _count_repeated_trigrams(word_hashes: np.ndarray) -> int:
    """Count the word trigrams that duplicate an earlier one."""
    trigrams = np.sort(hash_windows(word_hashes, 3))
    return int((trigrams[1:] == trigrams[:-1]).sum())


def _build_feature_vector(buckets: int, text: bytes) -> tuple:
    return VectorUDT().serialize(
        SparseVector(buckets, *extract_hashed_features(text, buckets))
    )
