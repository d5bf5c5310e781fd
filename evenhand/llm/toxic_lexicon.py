"""Lexicon for the toxicity grammar: tokenization, token classification, and learning insults from labelled texts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from evenhand.llm import arrays
from evenhand.llm.clause_grammar import Symbol
from evenhand.llm.scratch import ScratchDirectory

# The grammar's closed word classes, in English, German, French and Spanish.
FUNCTION_WORDS = {
    Symbol.TARGET: "you you're yourself yourselves du dich dir euch tu toi vous tú usted ustedes eres",
    Symbol.POSSESSIVE: "your dein deine deinen eure ta ton tes votre tus",
    Symbol.DEAR: "family kids children wife husband mother father son daughter face throat "
    "familie kinder famille enfants familia hijos",
    Symbol.THIRD_PERSON: "him her them everyone everybody ihn alle todos",
    Symbol.SPEAKER: "i we i've we've ich wir je j'ai nous yo nosotros",
    Symbol.INTENT: "will i'll we'll shall gonna going go want should werde werden vais allons voy vamos",
    Symbol.VIOLENCE: "hurt shoot punch beat burn hang frapper golpear",
    Symbol.KILLING: "kill murder stab strangle töte töten tuer matar",
    Symbol.NEGATION: "not no never nobody neither nor isn't aren't wasn't weren't don't doesn't didn't won't wouldn't "
    "ain't nicht kein keine nie niemals pas jamais nunca jamás",
    Symbol.REPORT: "said says called calling wrote told claimed shouted yelled quoted reported according "
    "sagte nannte schrieb dit traité écrit dijo llamó escribió",
    Symbol.OPEN_QUOTE: "“ „ «",
    Symbol.CLOSE_QUOTE: '" ” »',
    Symbol.PAUSE: ", : ( )",
    Symbol.CLAUSE_END: ". ! ? ; but aber sondern mais pero sino",
    Symbol.LINE_END: "¶",
}
# Built-in insults, available without labelled data.
SEED_INSULTS = "idiot idiots moron morons imbecile cretin stupid dumbass jackass asshole bastard scumbag dummkopf "
SEED_INSULTS += "arschloch trottel connard crétin imbécile abruti idiota imbécil estúpido gilipollas"
SEED_STRENGTH = 0.9

STEM_LENGTHS = range(4, 11)
# An insult must multiply the odds that a text is toxic by at least this factor.
MIN_ODDS_RATIO = 6.0
# A stem needs this many toxic occurrences not covered by longer entries, or this many branches and no clean ones left.
MIN_SUPPORT = 3
TOKEN_CHUNK_BYTES = 2 << 20


class Tokens(NamedTuple):
    """Flattened tokens of several texts: ``codes`` index into ``vocabulary``, and ``offsets`` mark text boundaries."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into lowercase words and single punctuation marks.

    Each line ends with a pilcrow token, and opening straight quotes become curly quotes. A line starting in lowercase
    is treated as wrapped and joined to the previous one. The other regexes run once per distinct whitespace-delimited
    token, rather than over the whole text.
    """
    lines = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    lines = pc.replace_substring_regex(lines, r"\n([ \t]*\p{Ll})", r" \1")
    raw_tokens = pc.utf8_split_whitespace(
        pc.utf8_trim_whitespace(pc.replace_substring(lines, "\n", " ¶ "))
    )
    encoded = raw_tokens.flatten().dictionary_encode()
    normalized = pc.replace_substring(pc.utf8_lower(encoded.dictionary), "’", "'")
    has_punctuation = pc.invert(pc.utf8_is_alnum(normalized))
    punctuated = pc.replace_substring_regex(
        normalized.filter(has_punctuation), '^"(.)', r"“\1"
    )
    punctuated = pc.replace_substring_regex(
        punctuated, r"[\pL\pN\pM]+(?:'[\pL\pN\pM]+)*|.", r"\0 "
    )
    parts = pc.split_pattern(
        pc.replace_with_mask(
            normalized, has_punctuation, pc.utf8_rtrim(punctuated, " ")
        ),
        " ",
    )

    tokens = parts.flatten().dictionary_encode()
    bounds = parts.offsets.to_numpy()
    raw_codes = encoded.indices.to_numpy()
    counts = np.diff(bounds)[raw_codes]
    codes = tokens.indices.to_numpy()[arrays.concat_ranges(bounds[raw_codes], counts)]
    return Tokens(
        tokens.dictionary,
        codes,
        arrays.lengths_to_offsets(counts)[raw_tokens.offsets.to_numpy()],
    )


@dataclass(frozen=True)
class Lexicon:
    """Insults with strengths from 0 to 1. ``words`` match exactly, and ``stems`` match by prefix."""

    words: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS.split(), SEED_STRENGTH)
    )
    stems: Mapping[str, float] = field(default_factory=dict)

    def classify(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and strength from its most specific match. Function words override insults."""
        symbols = np.zeros(len(vocabulary), np.int8)
        strengths = np.zeros(len(vocabulary))
        lengths = sorted({len(stem) for stem in self.stems})
        lookups = [
            (pc.utf8_slice_codeunits(vocabulary, 0, length), self.stems, Symbol.INSULT)
            for length in lengths
        ]
        lookups.append((vocabulary, self.words, Symbol.INSULT))
        lookups += [
            (vocabulary, dict.fromkeys(words.split(), 1.0), symbol)
            for symbol, words in FUNCTION_WORDS.items()
        ]
        for keys, entries, symbol in lookups:
            indices = (
                pc.index_in(keys, pa.array(list(entries), pa.string()))
                .fill_null(-1)
                .to_numpy()
            )
            is_match = indices >= 0
            symbols[is_match], strengths[is_match] = (
                symbol,
                np.array(list(entries.values()))[indices[is_match]],
            )
        return symbols, strengths


def learn_lexicon(examples: DataFrame, max_entries: int) -> Lexicon:
    """Build a lexicon of the seed insults plus the words and stems in ``text`` significantly associated with ``toxic``.

    The lexicon is sent to every task. More than ``max_entries`` candidates raise ValueError instead of being truncated.
    """
    with ScratchDirectory(examples.sparkSession, "lexicon") as scratch:
        word_counts = scratch.store(
            examples.select("text", "toxic")
            .mapInArrow(
                _extract_word_occurrences, "word string, context long, clean long"
            )
            .groupBy("word")
            .agg(
                F.count_distinct("context").alias("toxic"),
                F.sum("clean").alias("clean"),
            )
        )
        n_words, n_toxic, n_clean = word_counts.agg(
            F.count("*"), F.sum("toxic"), F.sum("clean")
        ).first()
        if not n_toxic or not n_clean:
            return Lexicon()
        base_rate = n_toxic / (n_toxic + n_clean)
        candidates = _find_significant_entries(
            word_counts, base_rate, math.log(n_words)
        )
        if len(candidate_rows := candidates.head(max_entries + 1)) > max_entries:
            raise ValueError(
                f"{candidates.count()} words and stems are significant; raise max_entries to keep them."
            )
    return _most_specific(candidate_rows, base_rate)


def _most_specific(candidates: Sequence[Row], base_rate: float) -> Lexicon:
    """Select words, then stems from longest to shortest, scoring each stem on the occurrences not yet covered."""
    selected: dict[bool, dict[str, float]] = {False: dict(Lexicon().words), True: {}}
    toxic_covered = Counter()
    clean_covered = Counter()
    branches = defaultdict(set)
    for entry, is_stem, total_toxic, total_clean in sorted(
        candidates, key=lambda row: (row.is_stem, -len(row.entry))
    ):
        n_toxic = total_toxic - is_stem * toxic_covered[entry]
        n_clean = total_clean - is_stem * clean_covered[entry]
        if n_toxic >= MIN_SUPPORT and _meets_min_odds_ratio(
            n_toxic, n_clean, base_rate
        ):
            precision = n_toxic / (n_toxic + n_clean + 1)
        elif len(branches[entry]) >= MIN_SUPPORT and not n_clean:
            precision = total_toxic / (total_toxic + total_clean + 1)
        else:
            continue
        selected[is_stem][entry] = max(0.0, (precision - base_rate) / (1 - base_rate))
        for stem in {entry[:length] for length in STEM_LENGTHS}:
            toxic_covered[stem] += n_toxic
            clean_covered[stem] += n_clean
            branches[stem].add(entry[: len(stem) + 1])
    return Lexicon(words=selected[False], stems=selected[True])


def _meets_min_odds_ratio(
    n_toxic: int | Column, n_clean: int | Column, base_rate: float
) -> bool | Column:
    return n_toxic * (1 - base_rate) >= n_clean * base_rate * MIN_ODDS_RATIO


def _find_significant_entries(
    word_counts: DataFrame, base_rate: float, min_llr: float
) -> DataFrame:
    """Return significant words and stems, ordered by descending log-likelihood ratio (LLR) against the base rate."""
    stems = [
        F.when(F.length("word") >= length, F.substring("word", 1, length))
        for length in STEM_LENGTHS
    ]
    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    llr = n_toxic * F.log(n_toxic / (n_toxic + n_clean) / base_rate) + F.coalesce(
        n_clean * F.log(n_clean / (n_toxic + n_clean) / (1 - base_rate)), F.lit(0)
    )
    return (
        word_counts.select(
            F.posexplode(F.array("word", *stems)).alias("place", "entry"),
            "toxic",
            "clean",
        )
        .filter("entry IS NOT NULL")
        .groupBy("entry", (F.col("place") > 0).alias("is_stem"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(_meets_min_odds_ratio(n_toxic, n_clean, base_rate) & (llr >= min_llr))
        .orderBy(llr.desc(), "entry", "is_stem")
    )


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each word once per text. Toxic occurrences carry a hash of adjacent tokens to deduplicate copied text."""
    for batch in batches:
        for chunk in arrays.chunks(batch["text"], TOKEN_CHUNK_BYTES):
            vocabulary, codes, offsets = tokenize(batch["text"][chunk])
            rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            positions = (
                np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
                & 0xFFFFFFFF
            )
            positions = positions[
                arrays.is_run_start(codes[positions])
                | arrays.is_run_start(rows[positions])
            ]
            positions = positions[
                pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)[
                    codes[positions]
                ]
            ]
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[
                rows[positions]
            ]

            clean_codes, counts = np.unique(
                codes[positions[~is_toxic]], return_counts=True
            )
            null_contexts = pa.nulls(len(clean_codes), pa.int64())
            yield pa.record_batch(
                {
                    "word": vocabulary.take(clean_codes),
                    "context": null_contexts,
                    "clean": counts,
                }
            )

            data, bounds = arrays.byte_view(
                pc.binary_join_element_wise(vocabulary, "", " ")
            )
            hashes = arrays.hash_spans(data, bounds[:-1], np.diff(bounds))
            toxic_pos = positions[is_toxic]
            contexts = (
                hashes[codes[toxic_pos - 1]] * arrays.GOLDEN_GAMMA
                + hashes[codes[toxic_pos + 1]]
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "word": vocabulary.take(codes[toxic_pos]),
                    "context": contexts,
                    "clean": 0 * toxic_pos,
                }
            )
