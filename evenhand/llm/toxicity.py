"""Toxicity scoring based on the clauses matched by a weighted grammar."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.llm import arrays
from evenhand.llm.clause_grammar import (
    VIOLENT_ACT_SYMBOLS,
    CASCADE,
    N_PATTERNS,
    Factor,
    TransitionTable,
    Symbol,
    compose,
)
from evenhand.llm.frames import (
    limit_arrow_batch_bytes,
    bounded_sample,
    unused_column_name,
    with_struct_fields,
)
from evenhand.llm.toxic_lexicon import (
    TOKEN_CHUNK_BYTES,
    Lexicon,
    learn_lexicon,
    tokenize,
)

THRESHOLD = 0.7
# Regularization strengths (Gaussian prior precisions) toward the default link coefficients and factors.
LINK_FIRMNESS, FACTOR_FIRMNESS = 0.25, 4.0
FACTOR_STEPS = (0.5, 2.0, 4.0)
MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the grammar's ``factors`` in ``Factor`` order, and the logistic regression coefficients ``link``.

    A text's evidence is strength times factors, summed over its abusive clauses. ``link`` holds an intercept and the
    weights for saturating transforms of the evidence and its density. The defaults work without labelled data.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    factors: tuple[float, ...] = (3.0, 2.0, 0.1, 0.2)
    link: tuple[float, ...] = (-3.5, 8.0, 0.0)

    def scores(self, patterns: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
        return _sigmoid(
            _build_features(patterns, n_tokens, self.factors) @ np.array(self.link)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the abusive clause count ``n_clauses``, using only the text column.

    Rows are scored independently, without truncation or a shuffle. Null and empty texts score as having no clauses.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    return with_struct_fields(
        docs, _score_text(F.col("text"), model or ToxicityModel())
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    limit_arrow_batch_bytes(docs.sparkSession)
    score_col = unused_column_name(docs, "score")
    scored = docs.withColumn(
        score_col, _score_text(F.col("text"), model or ToxicityModel())["score"]
    )
    return scored.filter(F.col(score_col) < threshold).drop(score_col)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_entries: int = 1_000_000,
) -> ToxicityModel:
    """Fit the lexicon, factors and coefficients on a sample of at most ``max_examples`` ``labels`` (doc_id, toxic).

    All significant words are kept; more than ``max_entries`` raises ValueError. Labels other than 0 and 1, and labels
    with no matching document, are ignored. For duplicate ids, the highest label is used and only one text contributes
    to calibration. Returns the default model unless both classes have examples.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = docs.sparkSession.createDataFrame(
        bounded_sample(valid_labels, F.xxhash64("doc_id"), max_examples).toArrow()
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    lexicon = learn_lexicon(examples, max_entries)
    automaton = TransitionTable(compose(*CASCADE))

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        patterns, n_tokens, _ = _match_patterns(texts, lexicon, automaton)
        features = np.column_stack([patterns, n_tokens * patterns.any(axis=1)]).astype(
            np.float32
        )
        return arrays.to_list_array(
            np.arange(len(texts) + 1) * features.shape[1], features.ravel()
        )

    # Texts with no matched clause have identical features, so they are collected as one row per class.
    feature_counts = (
        examples.select("doc_id", "toxic", extract_features("text").alias("measures"))
        .groupBy("doc_id", "toxic")
        .agg(F.max("measures").alias("measures"))
        .groupBy("toxic", "measures")
        .count()
        .toArrow()
    )
    targets = feature_counts["toxic"].to_numpy().astype(float)
    if len(set(targets)) < 2:
        return ToxicityModel()
    features = (
        arrays.flatten_list_column(feature_counts["measures"])
        .reshape(len(targets), -1)
        .astype(float)
    )
    training_data = np.column_stack(
        [features, targets, feature_counts["count"].to_numpy()]
    )
    training_data = training_data[np.lexsort(training_data.T)]
    return _calibrate(
        ToxicityModel(lexicon),
        training_data[:, :N_PATTERNS],
        *training_data[:, N_PATTERNS:].T,
    )


def _score_text(text: Column, model: ToxicityModel) -> Column:
    automaton = TransitionTable(compose(*CASCADE))

    @F.arrow_udf("struct<score double, n_clauses long>")
    def score_batch(texts: pa.Array) -> pa.Array:
        patterns, n_tokens, n_clauses = _match_patterns(texts, model.lexicon, automaton)
        return pa.StructArray.from_arrays(
            [model.scores(patterns, n_tokens), n_clauses], ["score", "n_clauses"]
        )

    return score_batch(text)


def _match_patterns(
    texts: pa.Array, lexicon: Lexicon, automaton: TransitionTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's total abuse strength per factor pattern, token count, and abusive clause count.

    The automaton only accepts lines containing an insult or a violent word, so all other lines are skipped.
    """
    patterns = np.zeros((len(texts), N_PATTERNS))
    n_tokens = np.zeros(len(texts), np.int64)
    n_clauses = np.zeros(len(texts), np.int64)
    for chunk in arrays.chunks(texts, TOKEN_CHUNK_BYTES):
        vocabulary, codes, offsets = tokenize(texts[chunk])
        n_tokens[chunk] = np.diff(offsets)
        vocab_symbols, strengths = lexicon.classify(vocabulary)
        symbols = vocab_symbols[codes]
        line_bounds = np.append(0, np.flatnonzero(symbols == Symbol.LINE_END) + 1)
        triggers = np.flatnonzero(
            np.isin(vocab_symbols, (Symbol.INSULT, *VIOLENT_ACT_SYMBOLS))[codes]
        )
        candidate_lines = np.unique(np.searchsorted(line_bounds, triggers, "right"))
        rows = chunk.start + np.searchsorted(offsets, line_bounds[candidate_lines]) - 1
        for row, start, end in zip(
            rows, line_bounds[candidate_lines - 1], line_bounds[candidate_lines]
        ):
            for pattern, strength in automaton.clauses(
                symbols[start:end].tolist(), strengths[codes[start:end]].tolist()
            ):
                patterns[row, pattern] += strength
                n_clauses[row] += 1
    return patterns, n_tokens, n_clauses


def _build_features(
    patterns: np.ndarray, n_tokens: np.ndarray, factors: tuple[float, ...]
) -> np.ndarray:
    factor_mask = np.arange(N_PATTERNS)[:, None] & np.array(list(Factor)) > 0
    evidence = patterns @ np.where(factor_mask, factors, 1.0).prod(axis=1)
    density = 100 * evidence / (n_tokens + 100)
    return np.column_stack(
        [np.ones(len(evidence)), -np.expm1(-evidence), -np.expm1(-density)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(
    model: ToxicityModel,
    patterns: np.ndarray,
    n_tokens: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
) -> ToxicityModel:
    """Tune the factors by coordinate search, refitting the coefficients each time, and return the lowest-loss model."""

    def fit_candidate(
        factors: tuple[float, ...],
    ) -> tuple[float, tuple[float, ...], tuple[float, ...]]:
        loss, coefs = _fit_link(
            _build_features(patterns, n_tokens, factors),
            targets,
            counts,
            np.array(model.link),
        )
        return (
            loss
            + FACTOR_FIRMNESS
            / 2
            * np.sum(np.log(np.divide(factors, model.factors)) ** 2),
            factors,
            coefs,
        )

    best = fit_candidate(model.factors)
    for index, factor in enumerate(model.factors):
        before, after = best[1][:index], best[1][index + 1 :]
        best = min(
            best,
            *(fit_candidate((*before, factor * step, *after)) for step in FACTOR_STEPS),
        )
    return replace(model, factors=best[1], link=best[2])


def _fit_link(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit logistic regression by damped Newton steps. Weights stay non-negative, so evidence never lowers a score."""

    def compute_loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return counts @ (
            np.logaddexp(0, logits) - targets * logits
        ) + LINK_FIRMNESS / 2 * np.sum((coefs - prior) ** 2)

    coefs, lower_bounds = prior, np.array([-np.inf, 0.0, 0.0])
    for _ in range(MAX_NEWTON_STEPS):
        scores = _sigmoid(features @ coefs)
        gradient = features.T @ (counts * (scores - targets)) + LINK_FIRMNESS * (
            coefs - prior
        )
        is_free = (coefs > lower_bounds) | (gradient < 0)
        hessian = (
            (features.T * (counts * scores * (1 - scores)))
            @ features
            * np.outer(is_free, is_free)
        )
        step = np.linalg.solve(
            hessian + LINK_FIRMNESS * np.eye(len(coefs)), gradient * is_free
        )
        candidate = min(
            (
                np.maximum(coefs - step / 4**damping, lower_bounds)
                for damping in range(4)
            ),
            key=compute_loss,
        )
        if compute_loss(candidate) > compute_loss(coefs) - 1e-9:
            break
        coefs = candidate
    return compute_loss(coefs), tuple(coefs.tolist())
