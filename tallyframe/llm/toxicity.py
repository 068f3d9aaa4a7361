"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    left,
    lit,
    log,
    when,
)

from tallyframe.llm.columns import make_text_udf, with_struct_fields
from tallyframe.llm.folding import TextNormalizer
from tallyframe.llm.hyperminhash import shingle_set
from tallyframe.llm.sampling import sample_per_label
from tallyframe.operators.joins import first_per_key
from tallyframe.session import stage

# Common English insults that seed the lexicon. A trailing * is a wildcard for any suffix.
INSULTS = (
    *"asshole* bastard* bitch* clown cretin* disgusting dumbass* idiot* imbecile* jerk".split(),
    *"loser* moron* pathetic scum scumbag* stupid trash worthless".split(),
    *("kill yourself", "shut up"),
)
# Harmless phrases that contain one of the insults.
EXCEPTIONS = (
    *(
        "circus clown",
        "clown fish",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pathetic fallacy",
    ),
    *(
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash bin*",
        "trash can*",
    ),
)
INSULT_WEIGHT = 6.0

# Matches are counted per 100 words, with 100 words added to each text's length for smoothing. This
# keeps one mild word from making a short text toxic, and rare matches from adding up in a long one.
_SMOOTHING_WORDS = 100
_STEM_LENGTHS = range(4, 9)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems, plus exception phrases in which matches are ignored.

    A text's log-odds of being toxic are ``bias`` plus its weighted matches per 100 words.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    bias: float = -4.0


class _LexiconMatcher:
    """Finds all terms and exceptions in one pass over a text."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]) -> None:
        self._folder = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for term_index, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := " ".join(self._folder.words(term)):
                pattern = f" {normalized}" if term.endswith("*") else f" {normalized} "
                self._automaton.add_word(pattern, (term_index, len(pattern)))
        self._automaton.make_automaton()

    def densities(self, text: str | None) -> dict[int, float]:
        """Return matches per 100 words by term index, ignoring matches inside exceptions."""
        words = self._folder.words(text)
        matches = []
        excluded = []
        if len(self._automaton):
            for end, (term_index, length) in self._automaton.iter(
                f" {' '.join(words)} "
            ):
                (excluded if term_index is None else matches).append(
                    (end - length, end, term_index)
                )
        excluded.sort()
        starts = [start for start, _, _ in excluded]
        max_ends = list(accumulate((end for _, end, _ in excluded), max, initial=-1))
        counts = Counter(
            i
            for start, end, i in matches
            if max_ends[bisect_right(starts, start)] < end
        )
        return {
            i: 100 * count / (len(words) + _SMOOTHING_WORDS)
            for i, count in counts.items()
        }


def _sigmoid(logit: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(logit / 2)


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled texts and drop near-duplicates, whose words would all look discriminative."""
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("label")
    )
    # Safe to broadcast: at most max_rows ids, regardless of corpus size.
    sampled_ids = broadcast(sample_per_label(binary_labels, max_rows))
    minhash = make_text_udf(
        lambda: lambda text: shingle_set(text)[:1].tobytes(), pa.binary()
    )
    texts = documents.select("doc_id", "text").join(sampled_ids, "doc_id")
    sample = first_per_key(
        texts.withColumn("family", minhash("text")), ["label", "family"], "draw"
    )
    return stage(sample.select("draw", "label", "text"))


def _select_discriminative_terms(sample: DataFrame) -> list[str]:
    """Return words and stems that are, with high confidence, much more frequent in toxic texts."""

    def make_word_extractor() -> Callable[[str | None], list[str]]:
        normalizer = TextNormalizer()
        return lambda text: list(set(normalizer.words(text)))

    label, word = col("label"), col("word")
    toxic_rows, total_rows = sample.agg(count_if(label), F.count("*")).first()
    if toxic_rows in (0, total_rows):
        return []
    words = explode(
        make_text_udf(make_word_extractor, pa.list_(pa.string()))("text")
    ).alias("word")
    stems = [
        when(F.length(word) > length, concat(left(word, lit(length)), lit("*")))
        for length in _STEM_LENGTHS
    ]
    terms = (
        sample.select(label, words)
        .groupBy(word)
        .agg(count_if(label).alias("toxic"), count_if(~label).alias("clean"))
        .withColumn("term", explode(array_compact(array(word, *stems))))
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.count("*").alias("n"),
        )
        .where("n > 1 OR term NOT LIKE '%*'")
    )
    toxic = col("toxic")
    clean = col("clean")
    base_rate = toxic_rows / total_rows
    term_rate = (toxic + base_rate) / (toxic + clean + 1)
    llr = toxic * log(term_rate / base_rate) + clean * log(
        (1 - term_rate) / (1 - base_rate)
    )
    selected_terms = terms.where(
        (toxic / base_rate > 4 * clean / (1 - base_rate)) & (llr > 4)
    )
    return [row.term for row in selected_terms.orderBy(llr.desc(), "term").collect()]


def _fit_weights(
    features: pa.ListArray, is_toxic: np.ndarray, prior: np.ndarray, steps: int = 600
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights, regularized towards ``prior``."""
    rows = pc.list_parent_indices(features).to_numpy()
    terms, densities = (field.to_numpy() for field in features.flatten().flatten())
    initial = np.append(prior, Lexicon.bias)
    params = initial.copy()
    momentum = np.zeros(len(initial))
    mean_sq_grad = np.zeros(len(initial))
    for step in range(steps):
        logits = (
            np.bincount(rows, params[terms] * densities, len(is_toxic)) + params[-1]
        )
        errors = _sigmoid(logits) - is_toxic
        grad = np.append(
            np.bincount(terms, errors[rows] * densities, len(prior)), errors.sum()
        )
        grad += 0.01 * (params - initial) + 0.05 * (initial == 0)
        momentum = 0.9 * momentum + 0.1 * grad
        mean_sq_grad = 0.99 * mean_sq_grad + 0.01 * grad**2
        params -= 0.5 * (1 - step / steps) * momentum / (np.sqrt(mean_sq_grad) + 1e-9)
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    *,
    start: Lexicon | None = None,
    max_rows: int = 30_000,
) -> Lexicon:
    """Extend and reweight a seed lexicon (``INSULTS`` by default) to predict ``labels.toxic``.

    Trains on the full text of at most ``max_rows`` documents, up to half from each class, sampled
    by the hash of ``doc_id``. Spark counts their words and stems and selects all that are
    predictive of toxicity; only their match densities are collected to fit the weights. Null
    labels are ignored. Returns ``start`` if either class has no examples.
    """
    start = start or Lexicon(dict.fromkeys(INSULTS, INSULT_WEIGHT))
    sample = _sample_training_data(documents, labels, max_rows)
    if not (learned_terms := _select_discriminative_terms(sample)):
        return start
    normalizer = TextNormalizer()
    seeds = {
        " ".join(normalizer.words(term)) + "*" * term.endswith("*")
        for term in start.weights
    }
    prior = dict(start.weights) | {
        term: 0.0 for term in learned_terms if term not in seeds
    }

    def make_featurizer() -> Callable[[str | None], list[tuple[int, float]]]:
        matcher = _LexiconMatcher(prior, start.exceptions)
        return lambda text: list(matcher.densities(text).items())

    featurize = make_text_udf(
        make_featurizer,
        pa.list_(pa.struct({"term": pa.int32(), "density": pa.float64()})),
    )
    train = (
        sample.select("draw", "label", featurize("text").alias("hits"))
        .toArrow()
        .sort_by("draw")
    )
    weights, bias = _fit_weights(
        train["hits"].combine_chunks(),
        train["label"].to_numpy(),
        np.array([*prior.values()]),
    )
    pruned_weights = {
        term: float(weight) for term, weight in zip(prior, weights) if weight > 0.01
    }
    return Lexicon(pruned_weights, start.exceptions, bias)


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score each document's toxicity from its full ``text`` alone, without a shuffle.

    Adds or replaces ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5, else 0) and
    ``terms`` (the matched lexicon entries, sorted). Terms match whole normalized words, not
    substrings, unless they end in ``*``. Every match and every word is counted, including
    consecutive repeats. Null or empty text has no matches and gets the lowest score. Duplicate rows
    get the same score, and empty input returns an empty DataFrame.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    def make_scorer() -> Callable[[str | None], tuple[float, int, list[str]]]:
        matcher = _LexiconMatcher(terms, lexicon.exceptions)

        def score_text(text: str | None) -> tuple[float, int, list[str]]:
            densities = matcher.densities(text)
            prob = float(
                _sigmoid(
                    lexicon.bias + sum(weights[i] * densities[i] for i in densities)
                )
            )
            return prob, int(prob >= 0.5), sorted(terms[i] for i in densities)

        return score_text

    fields = {
        "score": pa.float64(),
        "predicted": pa.int32(),
        "terms": pa.list_(pa.string()),
    }
    return with_struct_fields(
        documents, make_text_udf(make_scorer, pa.struct(fields))("text")
    )
