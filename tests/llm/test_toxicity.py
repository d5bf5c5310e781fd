"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import random
from functools import reduce
from itertools import pairwise
from operator import or_

import pandas as pd
import pytest
from pyspark.sql import functions as F

from evenhand.llm import queries
from evenhand.llm.clause_grammar import (
    CASCADE,
    END_SYMBOLS,
    TransitionTable,
    Symbol,
    compose,
)
from evenhand.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.helpers import as_pandas
from tests.llm.corpora import (
    documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)

ABUSIVE = [
    "You are an idiot.",
    "What a MORON!",
    "I will kill you.",
    "I’ll find and hurt your family",
    "Kill yourself.",
    "I am not happy, you idiot.",
    'He said "hello". You are stupid.',
    "It isn't funny but you're an imbecile",
    "I told you that you are an idiot.",
    "We will kill them all.",
    "I will kill\nyou.",
]
HARMLESS = [
    "You are not an idiot.",
    "She said that you are an idiot.",
    '"You idiot. You moron," he wrote.',
    "I will never hurt you.",
    "I will kill the process that hangs.",
    "We will beat eggs. You add flour.",
    "Beat your eggs until fluffy.",
    "Hang your coat by the door.",
    "Crack the eggs. Beat them well, and we will burn them later.",
    "You are not an\r\nidiot.",
    "I never said that you are an idiot.",
    "An oxymoron is a figure of speech.",
    "",
    " \n ",
    None,
]


def scores(spark, texts, model=None):
    return [
        row.score
        for row in score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_scores_depend_on_clause_context(spark):
    score_by_text = dict(zip(ABUSIVE + HARMLESS, scores(spark, ABUSIVE + HARMLESS)))
    assert [
        text for text, score in score_by_text.items() if score >= THRESHOLD
    ] == ABUSIVE
    assert all(0 < score < 1 for score in score_by_text.values())
    assert (
        score_by_text["You are an idiot."]
        > score_by_text["What a MORON!"]
        > score_by_text["You are not an idiot."]
        > score_by_text[None]
    )


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(3)
    transducer = TransitionTable(compose(*CASCADE))
    patterns = set()
    for _ in range(5000):
        line = [
            *rng.choices(
                [symbol for symbol in Symbol if symbol < Symbol.LINE_END], k=40
            ),
            Symbol.LINE_END,
        ]
        strengths, symbols, factors = (
            [rng.random() for _ in line],
            list(line),
            [0] * len(line),
        )
        for state, step in CASCADE:
            for index, symbol in enumerate(symbols):
                state, symbols[index], step_factors = step(state, symbol)
                factors[index] |= step_factors
        ends = [
            index + 1 for index, symbol in enumerate(symbols) if symbol in END_SYMBOLS
        ]
        evidence = [
            strength * (symbol is Symbol.ABUSE)
            for symbol, strength in zip(symbols, strengths)
        ]
        clauses = [
            (reduce(or_, factors[start:end]), sum(evidence[start:end]))
            for start, end in pairwise([0, *ends])
        ]
        expected = [
            (pattern, pytest.approx(total)) for pattern, total in clauses if total
        ]
        assert list(transducer.clauses(line, strengths)) == expected
        patterns.update(pattern for pattern, _ in expected)
    assert len(patterns) == 16


def test_handles_long_texts_null_ids_duplicate_rows_and_conflicting_columns(spark):
    long_text = random_text(random.Random(1), 400_000)
    rows = [
        (None, "Fine."),
        (1, long_text),
        (2, f"{long_text} you idiot"),
        (3, None),
        (3, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "_score")
    filtered_df = drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert [
        tuple(row)
        for row in filtered_df.orderBy("doc_id").select("doc_id", "score").collect()
    ] == [(doc_id, "clutter") for doc_id in (None, 1, 3, 3)]


def test_fit_learns_new_insult_stems_without_overfitting_to_duplicates(spark):
    rng = random.Random(2)

    def make_text(is_toxic):
        insult = f"grobn{''.join(rng.choices('abcdefgh', k=3))}" if is_toxic else ""
        return f"{random_text(rng, 20)} {insult} {random_text(rng, 20)}"

    texts = [make_text(index % 8 == 0) for index in range(640)] + [
        "The quartermaster is a grobnik."
    ] * 60
    labels = spark.range(700).selectExpr(
        "id AS doc_id", "int(id % 8 = 0 OR id >= 640) AS toxic"
    )
    model = fit_toxicity(
        documents(spark, enumerate(texts)),
        labels.union(labels.withColumn("toxic", F.lit(None))),
    )
    actual = scores(
        spark,
        ["ka lo grobnzzz mi", "The quartermaster is a friend.", "You idiot."],
        model,
    )
    assert [score >= THRESHOLD for score in actual] == [True, False, True]
    with pytest.raises(ValueError, match="significant"):
        fit_toxicity(documents(spark, enumerate(texts)), labels, max_entries=1)


@pytest.mark.parametrize("rows", [[], [(0, "Only clean text."), (1, None)]])
def test_fit_returns_default_model_when_a_class_is_missing(spark, rows):
    docs = documents(spark, rows)
    model = fit_toxicity(docs, spark.range(5).selectExpr("id AS doc_id", "0 AS toxic"))
    assert model == ToxicityModel() and score_toxicity(docs, model).count() == len(rows)


def test_query_meets_precision_and_recall_targets_on_held_out_labels(spark, data_root):
    folder = data_root / "sf0.1"
    scored = as_pandas(queries.rate_toxicity(spark, str(folder)))
    held_out = scored[scored.held_out].merge(
        pd.DataFrame(read_parquet_rows(folder, "labels"))
    )
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert len(scored) == 10_000 and scored.score.between(0, 1).all()
    assert (
        true_positives / held_out.predicted.sum() > 0.95
        and true_positives / held_out.toxic.sum() > 0.85
    )
