"""Detect toxic passages as the maximal scoring segments of a text.

A token's score is its log-odds of coming from a toxic text, under an informative Dirichlet prior
(Monroe, Colaresi and Quinn, 2008), minus a fixed cost. One linear scan finds all maximal segments
(Ruzzo and Tompa, 1999). In clean text their scores follow an extreme value distribution (Karlin and
Altschul, 1990), which gives each passage a p-value. A text's evidence score sums the surprisal of
its passages, and is calibrated to the probability that the text is toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    sample_labelled_docs,
    to_utf8_bytes,
    with_struct_fields,
)
from tallyhouse.llm.shingles import hash_shingles
from tallyhouse.llm.tasks import make_broadcast_udf
from tallyhouse.runtime import materialize, scratch_scope

PREDICTION_SCHEMA = (
    "score double, predicted int,"
    " passages array<struct<start: bigint, end: bigint, score: double, p_value: double>>"
)
SCAN_SCHEMA = "tokens bigint, scores array<double>"

# Longer words are also counted by a prefix of this length, so unseen inflections are scored.
STEM_LENGTH = 5
# The prior is the whole sample's word distribution, at this fraction of the sample's weight.
PRIOR_WEIGHT = 0.1
# Subtract this many standard errors from the log-odds, so rare words do not get spurious scores.
STANDARD_ERRORS = 2.0
# Per-token penalty that stops a passage from extending past its toxic tokens.
TOKEN_COST = 0.25

_TOKEN_PATTERN = re.compile(r"\w+")


class Segment(NamedTuple):
    """A half-open range of positions `[start, end)` and its total score."""

    start: int
    end: int
    score: float


def find_maximal_segments(
    scores: Iterable[tuple[int, float]], cost: float = 0.0
) -> list[Segment]:
    """Return all maximal scoring segments in order, in linear time.

    `scores` holds (position, score) pairs sorted by position. `cost` applies to every position,
    listed or not. A segment is maximal if it outscores all its proper subsegments and no enclosing
    segment has that property.
    """
    # Each candidate holds its start, end, cumulative score before and after it, and the index of
    # the nearest earlier candidate with a lower starting score. Following these back pointers
    # skips all candidates it cannot merge with.
    candidates: list[tuple[int, int, float, float, int]] = []
    running_total = 0.0
    for position, score in scores:
        start, start_total = position, running_total - cost * position
        running_total += score
        end_total = running_total - cost * (position + 1)
        if end_total <= start_total:
            continue
        prev_idx = len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx][2] >= start_total:
                prev_idx = candidates[prev_idx][4]
            if prev_idx < 0 or candidates[prev_idx][3] >= end_total:
                break
            start, _, start_total, _, back_pointer = candidates[prev_idx]
            del candidates[prev_idx:]
            prev_idx = back_pointer
        candidates.append((start, position + 1, start_total, end_total, prev_idx))
    return [
        Segment(start, end, end_total - start_total)
        for start, end, start_total, end_total, _ in candidates
    ]


@dataclass(frozen=True)
class Lexicon:
    """Positive word and stem scores. A token gets the higher of its word and stem scores."""

    words: Mapping[str, float]
    stems: Mapping[str, float]

    def scan(self, tokens: Sequence[str]) -> list[Segment]:
        """Score the tokens and return their maximal segments."""
        words, stems = self.words, self.stems
        scores = [
            (position, max(words.get(token, 0.0), stems.get(_stem(token), 0.0)))
            for position, token in enumerate(tokens)
            if token in words or token[:STEM_LENGTH] in stems
        ]
        return find_maximal_segments(scores, TOKEN_COST)


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """The null distribution of segment scores.

    A clean text of n tokens has `rate * n * exp(-decay * x)` segments scoring above x, on average.
    """

    rate: float
    decay: float
    significance: float

    def surprise(self, score: float, num_tokens: int) -> float:
        """Return the surprisal (negative log p-value) of a score in a clean text of this length."""
        log_expected = math.log(self.rate * num_tokens) - self.decay * score
        if log_expected < -30:
            return -log_expected
        return -math.log(-math.expm1(-math.exp(log_expected)))

    def is_significant(self, score: float, num_tokens: int) -> bool:
        return self.surprise(score, num_tokens) >= -math.log(self.significance)

    def evidence(self, scores: Sequence[float], num_tokens: int) -> float:
        """Return log1p of the total surprisal of the significant segments.

        Falls back to the highest-scoring segment if none is significant.
        """
        selected = [score for score in scores if self.is_significant(score, num_tokens)]
        selected = selected or sorted(scores)[-1:]
        return math.log1p(sum(self.surprise(score, num_tokens) for score in selected))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of segment scores, and logistic calibration coefficients."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    def assess(
        self, text: bytes
    ) -> tuple[float, int, list[tuple[int, int, float, float]]]:
        """Return a UTF-8 text's toxicity probability, predicted label and significant passages."""
        lowercased = _fold_case(text)
        tokens = _TOKEN_PATTERN.findall(lowercased)
        segments = self.lexicon.scan(tokens)
        evidence = self.law.evidence(
            [segment.score for segment in segments], len(tokens)
        )
        probability = float(_sigmoid(self.intercept + self.slope * evidence))

        significant = [
            segment
            for segment in segments
            if self.law.is_significant(segment.score, len(tokens))
        ]
        spans = (
            [token.span() for token in _TOKEN_PATTERN.finditer(lowercased)]
            if significant
            else []
        )
        passages = [
            (spans[start][0], spans[end - 1][1], score, math.exp(-surprisal))
            for start, end, score in significant
            for surprisal in [self.law.surprise(score, len(tokens))]
        ]
        return probability, int(probability >= 0.5), passages


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 50_000,
    lexicon_size: int = 100_000,
    significance: float = 0.01,
) -> ToxicityModel:
    """Fit a model on the texts of up to `sample_size` ids with non-null `toxic` (0/1) in `labels`.

    Exact duplicates and most near-duplicates are counted once. The model keeps the top
    `lexicon_size` words and stems. The null distribution and calibration are fitted on
    leave-one-out scores, which exclude each text's own words from the counts. Without labels, no
    text is predicted to be toxic.
    """
    spark = docs.sparkSession
    labels_df = labels.select("doc_id", F.col("toxic").cast("boolean").alias("label"))
    dedup_key = make_broadcast_udf(spark, _minhash_key, "binary")(
        to_utf8_bytes("text")
    ).alias("family")
    with scratch_scope(spark):
        duplicate_groups = sample_labelled_docs(docs, labels_df, sample_size).groupBy(
            "label", dedup_key
        )
        sample = materialize(
            duplicate_groups.agg(F.min(to_utf8_bytes("text")).alias("text"))
        )
        lexicon, *leave_one_out_lexicons = _fit_lexicons(sample, lexicon_size)
        scan_udf = make_broadcast_udf(
            spark, partial(_scan_leave_one_out, leave_one_out_lexicons), SCAN_SCHEMA
        )
        scored_df = with_struct_fields(sample, scan_udf(F.struct("label", "text")))
        examples = sorted(scored_df.select("label", "tokens", "scores").collect())

    clean_scores = [
        score for example in examples if not example.label for score in example.scores
    ]
    num_clean_tokens = sum(example.tokens for example in examples if not example.label)
    null_dist = ExtremeValueDistribution(
        rate=(len(clean_scores) + 1) / (num_clean_tokens + 1),
        decay=(len(clean_scores) + 1) / (sum(clean_scores) + 1),
        significance=significance,
    )
    evidence = np.array(
        [null_dist.evidence(example.scores, example.tokens) for example in examples]
    )
    is_toxic = np.array([example.label for example in examples], bool)
    return ToxicityModel(lexicon, null_dist, *_calibrate(evidence, is_toxic))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace `score` (0 to 1), `predicted` (1 if `score` >= 0.5) and `passages`.

    Each significant passage has `start` and `end` (0-based character offsets), `score` and
    `p_value`. Each row is scored independently on its full text, so there is no shuffle and no rows
    are dropped. Null or empty text gets no passages and the lowest score. Passages exclude any
    prefix or suffix that does not increase their score.
    """
    return with_struct_fields(
        docs,
        make_broadcast_udf(docs.sparkSession, model.assess, PREDICTION_SCHEMA)(
            to_utf8_bytes(text)
        ),
    )


def _fit_lexicons(sample: DataFrame, lexicon_size: int) -> list[Lexicon]:
    """Return the full lexicon, followed by its clean and toxic leave-one-out variants.

    Each variant subtracts one document of that class from every feature's count.
    """
    features = make_broadcast_udf(
        sample.sparkSession, _extract_features, "array<array<string>>"
    )(F.col("text"))
    counts = materialize(
        sample.select("label", F.posexplode(features).alias("is_stem", "features"))
        .select("label", "is_stem", F.explode("features").alias("feature"))
        .groupBy("is_stem", "feature")
        .agg(
            F.count_if("label").alias("toxic"),
            F.count_if(~F.col("label")).alias("clean"),
        )
    )
    toxic_total, clean_total = (
        n or 0 for n in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    prior_total = PRIOR_WEIGHT * (toxic_total + clean_total) + 1
    base_log_odds = math.log((toxic_total + prior_total) / (clean_total + prior_total))

    def log_odds(toxic: Column, clean: Column) -> Column:
        prior = PRIOR_WEIGHT * (toxic + clean)
        estimate = F.log((toxic + prior) / (clean + prior)) - base_log_odds
        std_error = F.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
        return F.when(
            (toxic > 0) & (clean >= 0), estimate - STANDARD_ERRORS * std_error
        ).otherwise(0.0)

    toxic, clean = F.col("toxic"), F.col("clean")
    scores = F.array(
        log_odds(toxic, clean), log_odds(toxic, clean - 1), log_odds(toxic - 1, clean)
    )
    top_features = (
        counts.select("is_stem", "feature", scores.alias("scores"))
        .filter(F.array_max("scores") > 0)
        .orderBy(F.col("scores")[0].desc(), "is_stem", "feature")
        .take(lexicon_size)
    )
    lexicons = [({}, {}) for _ in range(3)]
    for is_stem, feature, variant_scores in top_features:
        for lexicon, score in zip(lexicons, variant_scores):
            if score > 0:
                lexicon[is_stem][feature] = score
    return [Lexicon(*lexicon) for lexicon in lexicons]


def _calibrate(evidence: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling intercept and slope using damped Newton steps.

    Adds one clean pseudo-example with zero evidence. A small L2 penalty keeps the coefficients
    finite when the classes are perfectly separable.
    """
    design = np.column_stack([np.ones(len(evidence) + 1), np.append(evidence, 0.0)])
    labels = np.append(is_toxic, False)
    coef = np.zeros(2)
    penalty = 0.1 * np.eye(2)
    for _ in range(100):
        probs = _sigmoid(design @ coef)
        gradient = design.T @ (probs - labels) + penalty @ coef
        hessian = (design.T * probs * (1 - probs)) @ design + penalty
        coef -= np.linalg.solve(hessian, gradient) / 2
    return float(coef[0]), max(float(coef[1]), 0.0)


def _sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2


def _fold_case(text: bytes) -> str:
    """Decode and lowercase the text, preserving character offsets.

    U+0130 is replaced first because it is the only character that lowercases to two code points.
    """
    return text.decode(errors="replace").replace("İ", "i").lower()


def _stem(word: str) -> str | None:
    return word[:STEM_LENGTH] if len(word) > STEM_LENGTH else None


def _extract_features(text: bytes) -> list[list[str]]:
    """Return the distinct words and distinct stems of a text."""
    words = set(_TOKEN_PATTERN.findall(_fold_case(text)))
    return [list(words), list(set(map(_stem, words)) - {None})]


def _minhash_key(text: bytes) -> bytes:
    """Return a key that two texts share with probability equal to their Jaccard similarity."""
    return hash_shingles(text, 4)[:1].tobytes()


def _scan_leave_one_out(
    without_own: Sequence[Lexicon], example: dict
) -> tuple[int, list[float]]:
    tokens = _TOKEN_PATTERN.findall(_fold_case(example["text"]))
    return len(tokens), [
        segment.score for segment in without_own[example["label"]].scan(tokens)
    ]
