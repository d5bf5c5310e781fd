"""Paragraph-level detection of licence notices in documents, with no Python on the executors.

A multinomial logistic regression over binary unigram and bigram features predicts a paragraph's licence family,
or the unknown class: ordinary prose, or a licence of no known family. The model is fitted with Spark ML on a bounded
training set, calibrated on held-out examples, and applied as SQL expressions. A prediction is confirmed if the
paragraph also contains most of the bigrams of one of that family's templates. A paragraph may contain several
notices, so its sentences, lines and clauses are classified in the same way.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, pairwise, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenhand.llm import license_templates
from evenhand.llm.frames import bounded_sample, nested_literal, let, text_or_empty
from evenhand.llm.license_templates import RESTRICTIONS, UNKNOWN
from evenhand.llm.scratch import ScratchDirectory

# A paragraph ends at a blank line, or at a line break after the end of a sentence. Wrapped lines stay together.
PARAGRAPH_BREAK = r"\n(?:[ \t\r]*\n|(?<=[.!?]\r?\n))"
# Sentence, line and clause delimiters within a paragraph. A name wrapped at a hyphen is not split.
_PART_BREAKS = (
    r"(?<!\bv)[.!?]\s",
    r"(?<!-\r?)\n",
    r"(?<!-\r?)\n|(?<!\bv)[.!?;,|]\s|\s(?i:and|or)\s",
)
# Matches a negated licence statement, up to the end of its clause.
_NEGATION_PATTERN = (
    r"(?i)n(?:ot|['’]t|ever|o longer)\s(?:[\w.-]+[\s-])?(?:licen[cs]ed|released|available|distributed|published"
    r"|covered|governed|subject|in the public domain)\b.*?(?=[.!?;]\s|\sbut\s|\n|\z)"
)
# Matches an SPDX operand and the operator after it. The operator is replaced with a new tag for the next operand.
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_OPERAND = rf"((?:{_SPDX_TAG}|\G(?!\A)).*?) (?:AND|OR) "
_NOT_WORD = r"[^a-z0-9\u00c0-\u1fff]+"
# Sampled paragraphs that match might be notices, so they aren't used as negative examples.
_LEGAL_WORDS = r"(?i)licen[cs]|copyright|rights|permi[st]|public domain|distribut|proprietary|prohibited|\bunder\b"

EXAMPLES_PER_FAMILY = 300
HOLDOUT_INTERVAL = 5
MIN_FAMILIES_FOR_NEUTRAL_WORD = 5
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
UNKNOWN_BIASES = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
# Applied during calibration so that perfectly separable examples don't make the model overconfident.
LABEL_SMOOTHING = 0.005


@dataclass(frozen=True)
class LicenseModel:
    """``weights`` has a row per n-gram of the ``vocabulary``, and a column per family. The unknown class is first."""

    templates: Mapping[str, Sequence[str]]
    families: Sequence[str]
    vocabulary: Sequence[str]
    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]
    temperature: float = 1.0
    unknown_bias: float = 0.0

    def margins(self, ngrams: Column) -> Column:
        vocabulary = nested_literal(self.vocabulary, "array<string>")
        weights = nested_literal(self.weights, "array<array<double>>")

        def add_weights(margins: Column, ngram: Column) -> Column:
            ngram_weights = F.element_at(
                weights, F.array_position(vocabulary, ngram).cast("int")
            )
            return F.zip_with(
                margins, ngram_weights, lambda margin, weight: margin + weight
            )

        return F.aggregate(
            ngrams, nested_literal(self.intercepts, "array<double>"), add_weights
        )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Add ``notices``, the licence predictions for each paragraph, and ``licenses``, the confirmed families.

    A notice has the zero-based ``paragraph`` index, the ``family``, its ``probability``, the ``similarity`` to the
    nearest template, and a ``confirmed`` flag. A paragraph gets a notice for its most likely family, and one for
    every other family predicted and confirmed in one of its sentences, lines or clauses. Each licence in an SPDX
    expression counts, negated licences are ignored, and a family is not confirmed if a stricter variant is named.

    Every paragraph of every row is classified map-side, with no shuffle. A null or empty text has no notices,
    and empty input gives empty output.
    """
    bigrams = [
        [_pairs(_tokenize_text(text)) for text in model.templates[family]]
        for family in model.families
    ]
    template_bigrams = nested_literal(bigrams, "array<array<array<string>>>")
    families = nested_literal(model.families, "array<string>")
    restrictions = nested_literal(
        [RESTRICTIONS.get(family, ()) for family in model.families],
        "array<array<string>>",
    )
    trigger_bigrams = _prefilter_bigrams(
        chain.from_iterable(bigrams[1:]), min_similarity
    )

    def extract_ngrams(text: Column) -> Column:
        return _vocabulary_ngrams(_tokenize_column(text), model.vocabulary)

    def classify_text(text: Column, ngrams: Column, paragraph_index: Column) -> Column:
        def build_notice(probabilities: Column) -> Column:
            probability = F.array_max(probabilities)
            family = (F.array_position(probabilities, probability) - 1).cast("int")
            fields = [
                paragraph_index.alias("paragraph"),
                families[family].alias("family"),
                probability.alias("probability"),
            ]
            is_allowed = (
                F.size(
                    F.array_intersect(
                        restrictions[family], let(_tokenize_column(text), _bigrams)
                    )
                )
                == 0
            )
            notice = let(
                _similarity(text, template_bigrams[family]),
                lambda score: F.struct(
                    *fields,
                    score.alias("similarity"),
                    ((score >= min_similarity) & is_allowed).alias("confirmed"),
                ),
            )
            return F.when((family > 0) & (probability >= min_probability), notice)

        return let(
            _probabilities(
                model.margins(ngrams),
                F.lit(model.temperature),
                F.lit(model.unknown_bias),
            ),
            build_notice,
        )

    def classify_part(part: Column, paragraph_index: Column) -> Column:
        """Return the confirmed notice for a sentence, line or clause, or null if there is none or it is ambiguous.

        A part that ends in the middle of a name, such as after "the GNU", can match several families.
        """

        def keep_if_unambiguous(notice: Column) -> Column:
            matches = F.filter(
                template_bigrams,
                lambda templates: _similarity(part, templates) >= notice.similarity,
            )
            return F.when(
                notice.confirmed,
                F.when((notice.similarity == 1) | (F.size(matches) == 1), notice),
            )

        return let(
            classify_text(part, extract_ngrams(part), paragraph_index),
            keep_if_unambiguous,
        )

    def scan_paragraph(paragraph: Column, paragraph_index: Column) -> Column:
        def find_notices(ngrams: Column) -> Column:
            tagged = F.regexp_replace(paragraph, _SPDX_OPERAND, f"$1\n{_SPDX_TAG} ")
            parts = F.array_distinct(
                F.concat(*[F.split(tagged, pattern) for pattern in _PART_BREAKS])
            )
            part_notices = F.transform(
                parts, lambda part: classify_part(part, paragraph_index)
            )
            extra_notices = F.when(
                F.exists(ngrams, lambda ngram: ngram.isin(*trigger_bigrams)),
                part_notices,
            ).otherwise(F.array())
            return F.array_compact(
                F.concat(
                    F.array(classify_text(paragraph, ngrams, paragraph_index)),
                    extra_notices,
                )
            )

        return _best_per_family(let(extract_ngrams(paragraph), find_notices))

    cleaned_text = F.regexp_replace(text_or_empty(), _NEGATION_PATTERN, "not")
    notices = F.flatten(
        F.transform(F.split(cleaned_text, PARAGRAPH_BREAK), scan_paragraph)
    )
    confirmed = F.filter("notices", lambda notice: notice.confirmed)["family"]
    return docs.withColumn("notices", notices).withColumn(
        "licenses", F.sort_array(F.array_distinct(confirmed))
    )


def fit_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    max_prose: int = 2000,
) -> LicenseModel:
    """Fit the classifier on variations of each family's ``templates`` and up to ``max_prose`` sampled paragraphs.

    The paragraphs are negative examples from this corpus; fitting also works without any. Templates under the
    family ``unknown`` are additional examples of that class.
    """
    templates = {UNKNOWN: [], **(templates or license_templates.templates())}
    families = list(templates)
    ngram_counts = Counter(
        ngram
        for texts in templates.values()
        for words in map(_tokenize_text, texts)
        for ngram in words + _pairs(words)
    )
    vocabulary = [ngram for ngram, _ in ngram_counts.most_common()]
    with ScratchDirectory(docs.sparkSession, "licenses") as scratch:
        examples = scratch.store(
            _build_examples(
                docs,
                {
                    **templates,
                    UNKNOWN: [*templates[UNKNOWN], *_neutral_templates(templates)],
                },
                max_prose,
            ).select(
                "label",
                "held_out",
                _vocabulary_ngrams(F.col("words"), vocabulary).alias("grams"),
            )
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        estimator = LogisticRegression(
            family="multinomial",
            regParam=1e-4,
            standardization=False,
            maxIter=60,
            tol=1e-4,
        )
        fitted = estimator.fit(
            vectorizer.transform(examples.filter("NOT held_out")).coalesce(1)
        )
        weights = fitted.coefficientMatrix.toArray().T.round(3).tolist()
        model = LicenseModel(
            templates,
            families,
            vocabulary,
            weights,
            fitted.interceptVector.toArray().round(3).tolist(),
        )
        return _calibrate(model, examples.filter("held_out"))


def _tokenize_text(text: str) -> list[str]:
    return [
        word
        for word in re.split(_NOT_WORD, text.lower().replace("licence", "license"))
        if word
    ]


def _pairs(words: list[str]) -> list[str]:
    return list(dict.fromkeys(map(" ".join, pairwise(words))))


def _tokenize_column(text: Column) -> Column:
    """Tokenize a column like :func:`_tokenize_text`, but possibly with an empty token at either end."""
    return F.split(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")), _NOT_WORD
    )


def _bigrams(words: Column) -> Column:
    return F.transform(
        words, lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1))
    )


def _vocabulary_ngrams(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return the distinct unigrams and bigrams in the vocabulary. Bigrams are only built from in-vocabulary words."""

    def in_vocabulary(ngram: Column) -> Column:
        return ngram.isin(*vocabulary)

    def build_ngrams(known_words: Column) -> Column:
        return F.array_distinct(
            F.filter(F.concat(known_words, _bigrams(known_words)), in_vocabulary)
        )

    return let(
        F.transform(words, lambda word: F.when(in_vocabulary(word), word)), build_ngrams
    )


def _probabilities(
    margins: Column, temperature: Column, unknown_bias: Column
) -> Column:
    def softmax(logits: Column) -> Column:
        return let(
            F.array_max(logits),
            lambda max_logit: let(
                F.transform(logits, lambda x: F.exp(x - max_logit)), normalize
            ),
        )

    def normalize(exp_logits: Column) -> Column:
        total = F.aggregate(exp_logits, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: F.transform(
                exp_logits, lambda value: value / denominator
            ),
        )

    def scale(margin: Column, family: Column) -> Column:
        return margin / temperature + F.when(family == 0, unknown_bias).otherwise(0.0)

    return let(F.transform(margins, scale), softmax)


def _similarity(paragraph: Column, templates: Column) -> Column:
    """Return the highest containment score: the fraction of a template's bigrams found in the paragraph."""

    def max_containment(bigrams: Column) -> Column:
        scores = F.transform(
            templates,
            lambda template: F.try_divide(
                F.size(F.array_intersect(bigrams, template)), F.size(template)
            ),
        )
        return F.coalesce(F.array_max(scores), F.lit(0.0))

    return let(let(_tokenize_column(paragraph), _bigrams), max_containment)


def _prefilter_bigrams(
    templates: Iterable[Sequence[str]], min_similarity: float
) -> list[str]:
    """Return bigrams of which a text must contain at least one to be confirmed.

    Each template contributes one more bigram than a matching text may lack. Any subset of that size is correct;
    the longest bigrams are chosen because they are the rarest in prose.
    """
    trigger_bigrams = set()
    for bigrams in templates:
        trigger_bigrams.update(
            sorted(bigrams, key=len)[
                max(math.ceil(min_similarity * len(bigrams) - 1e-9) - 1, 0) :
            ]
        )
    return sorted(trigger_bigrams)


def _best_per_family(notices: Column) -> Column:
    """Deduplicate notices by family, keeping the first confirmed notice, or the only one if none is confirmed."""

    def merge_notice(acc: Column, notice: Column) -> Column:
        others = F.filter(
            acc, lambda other: other.confirmed | (other.family != notice.family)
        )
        return F.when(F.array_contains(others["family"], notice.family), acc).otherwise(
            F.array_append(others, notice)
        )

    return let(
        notices,
        lambda items: F.aggregate(
            items, F.slice(F.array(F.get(items, 0)), 1, 0), merge_notice
        ),
    )


def _neutral_templates(templates: Mapping[str, Sequence[str]]) -> list[str]:
    """Reduce the templates to the words that many families share.

    These are negative examples, so that boilerplate wording alone doesn't predict a family.
    """
    n_families = Counter(
        word
        for texts in templates.values()
        for word in set(_tokenize_text(" ".join(texts)))
    )
    texts = (
        text for family_templates in templates.values() for text in family_templates
    )
    return sorted(
        {
            " ".join(
                word
                for word in _tokenize_text(text)
                if n_families[word] >= MIN_FAMILIES_FOR_NEUTRAL_WORD
            )
            for text in texts
        }
    )


def _holdout_flags(texts: Sequence[str]) -> Iterator[bool]:
    """Yield whether each whole template is held out for calibration. One that introduces a new word never is."""
    seen: set[str] = set()
    for index, words in enumerate(map(_tokenize_text, texts)):
        yield index % HOLDOUT_INTERVAL == 0 and seen.issuperset(words)
        seen.update(words)


def _build_examples(
    docs: DataFrame, templates: Mapping[str, Sequence[str]], max_prose: int
) -> DataFrame:
    """Build labelled ``words`` examples from sampled prose and augmented templates.

    Word dropout is applied to long templates, and up to about half of all variants are prefixed with prose.
    """
    paragraphs = F.split("text", PARAGRAPH_BREAK)
    prose = (
        bounded_sample(
            docs.select("doc_id", "text"), F.xxhash64("doc_id", "text"), max_prose
        )
        .select(
            F.get(paragraphs, F.pmod(F.hash("doc_id"), F.size(paragraphs))).alias(
                "text"
            )
        )
        .filter(~F.col("text").rlike(_LEGAL_WORDS))
        .select(
            _tokenize_column(F.col("text")).alias("prose"),
            F.row_number().over(Window.orderBy("text")).alias("slot"),
        )
    )
    template_rows = [
        {
            "label": label,
            "text": text,
            "n_variants": max(
                EXAMPLES_PER_FAMILY // len(texts), len(text) // 4, HOLDOUT_INTERVAL
            ),
            "held_out": held_out,
        }
        for label, texts in enumerate(templates.values())
        for text, held_out in zip(texts, _holdout_flags(texts))
    ]
    variant_hash = F.xxhash64("text", "variant")
    words = _tokenize_column(F.col("text"))
    augmented_words = F.filter(
        words,
        lambda _, index: (F.size(words) < 20)
        | (F.pmod(F.xxhash64(variant_hash, index), F.lit(8)) > 0),
    )
    notices = (
        docs.sparkSession.range(0, 1, 1, 1)
        .select(
            F.inline(
                nested_literal(
                    template_rows,
                    "array<struct<label int, text string, n_variants int, held_out boolean>>",
                )
            )
        )
        .withColumn("variant", F.explode(F.sequence(F.lit(1), "n_variants")))
        .withColumn("slot", F.pmod(variant_hash, F.lit(2 * max_prose)))
    )
    is_held_out = F.coalesce("held_out", F.col("slot") % HOLDOUT_INTERVAL == 0)
    empty = F.array().cast("array<string>")
    template_examples = notices.join(F.broadcast(prose), "slot", "left").select(
        "label",
        "held_out",
        "slot",
        F.concat(F.coalesce("prose", empty), augmented_words).alias("words"),
    )
    prose_examples = prose.select(
        F.lit(0).alias("label"), "slot", F.col("prose").alias("words")
    )
    return template_examples.unionByName(
        prose_examples, allowMissingColumns=True
    ).withColumn("held_out", is_held_out)


def _calibrate(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Grid search for the temperature and unknown-class bias with the lowest log loss on held-out examples."""
    grid = [
        {"temperature": temperature, "bias": bias}
        for temperature, bias in product(TEMPERATURES, UNKNOWN_BIASES)
    ]
    losses = F.transform(
        _probabilities(F.col("margins"), F.col("temperature"), F.col("bias")),
        lambda probability, family: -F.log(probability + 1e-300)
        * F.when(family == F.col("label"), 1 - LABEL_SMOOTHING).otherwise(
            LABEL_SMOOTHING / (len(model.families) - 1)
        ),
    )
    best = (
        held_out.select("label", model.margins(F.col("grams")).alias("margins"))
        .select(
            "*",
            F.inline(
                nested_literal(grid, "array<struct<temperature double, bias double>>")
            ),
        )
        .groupBy("temperature", "bias")
        .agg(
            F.avg(F.aggregate(losses, F.lit(0.0), lambda acc, loss: acc + loss)).alias(
                "loss"
            )
        )
        .orderBy("loss", "temperature", "bias")
        .first()
    )
    return (
        replace(model, temperature=best.temperature, unknown_bias=best.bias)
        if best
        else model
    )
