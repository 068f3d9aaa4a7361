"""Language identification from averaged embeddings of hashed subwords.

The classifier follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyframe.llm.columns import make_text_udf, with_struct_fields
from tallyframe.llm.sampling import sample_per_label

UNDETERMINED = "und"

_BUCKET_BITS = 18
_BUCKETS = 2**_BUCKET_BITS
_MAX_SUBWORD_LENGTH = 4
_CHARS_PER_STEP = 2**18
_ODD_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_STRIDE = 5


class SubwordBag(NamedTuple):
    """The distinct subword buckets of a text, and how often each occurs."""

    buckets: np.ndarray
    counts: np.ndarray


class SubwordHasher:
    """Hashes every run of two to four characters of a word, whose two ends count as characters."""

    def __init__(self) -> None:
        points = np.arange(sys.maxunicode + 1, dtype="<u4")
        self._letters = np.where(np.strings.isalpha(points.view("<U1")), points, 0)

    def buckets(self, text: str | None) -> Iterator[np.ndarray]:
        """The bucket of every subword of the whole text, a bounded stretch at a time."""
        padded = f" {text or ''}{' ' * _MAX_SUBWORD_LENGTH}".lower()
        for start in range(0, len(padded) - _MAX_SUBWORD_LENGTH, _CHARS_PER_STEP):
            stretch = padded[start : start + _CHARS_PER_STEP + _MAX_SUBWORD_LENGTH - 1]
            chars = self._letters.take(
                np.frombuffer(stretch.encode("utf-32-le"), "<u4")
            )
            size = len(chars) - _MAX_SUBWORD_LENGTH + 1
            is_letter = chars > 0
            hashes = (chars[:size] + 1) * _ODD_MULTIPLIER
            found = []
            in_word = is_letter[:size] | is_letter[1 : size + 1]
            for last in range(1, _MAX_SUBWORD_LENGTH):
                hashes = (
                    hashes ^ (hashes >> 15) ^ chars[last : size + last]
                ) * _ODD_MULTIPLIER
                found.append(hashes.compress(in_word))
                in_word &= is_letter[last : size + last]
            yield np.concatenate(found) >> (32 - _BUCKET_BITS)

    def bag(self, text: str | None) -> SubwordBag:
        """Its size is bounded by the number of buckets, however long the text is."""
        found = np.concatenate(list(self.buckets(text)))
        return SubwordBag(
            *(part.astype(np.int32) for part in np.unique(found, return_counts=True))
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    mass = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return mass / mass.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier, with the limits below which its predictions are rejected.

    ``table`` has a row per bucket. Averaging and the output layer are both linear, so it holds each
    embedding already multiplied by that layer. A last column is 1 where training saw the bucket.
    An average over few subwords is noisy, so it is diluted by ``blank_subwords`` that say nothing.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    temperature: float = 1.0
    blank_subwords: int = 0
    min_score: float = 0.5
    min_familiarity: float = 0.0

    def predict(self, buckets: Iterator[np.ndarray]) -> tuple[str, float, float, bool]:
        """A text's language, its probability, the share of known subwords, and the rejection."""
        total, count = np.zeros(self.table.shape[1]), 0
        for some in buckets:
            total += np.ones(len(some), np.float32) @ self.table.take(some, axis=0)
            count += len(some)
        if not count or not self.languages:
            return UNDETERMINED, 0.0, 0.0, True
        chances = _softmax(
            total[:-1] / (count + self.blank_subwords) / self.temperature
        )
        best = chances.argmax()
        familiarity = total[-1] / count
        rejected = chances[best] < self.min_score or familiarity < self.min_familiarity
        return (
            self.languages[best],
            float(chances[best]),
            float(familiarity),
            bool(rejected),
        )


def _subsample_bag(bag: SubwordBag, random: np.random.Generator) -> SubwordBag:
    """A random part of a bag, as a short text in the same language would give."""
    size = int(2 ** random.uniform(2, 8))
    ends = np.cumsum(bag.counts)
    drawn = np.searchsorted(ends, random.integers(ends[-1], size=size), side="right")
    return SubwordBag(*np.unique(bag.buckets[drawn], return_counts=True))


def _fit_sgd(
    examples: Sequence[tuple[SubwordBag, int]],
    classes: int,
    dimensions: int,
    steps: int,
    random: np.random.Generator,
) -> np.ndarray:
    """Stochastic gradient descent on the cross-entropy; gives a ``LanguageModel.table``.

    Most steps see a thinned bag, or the model would learn only what tells long texts apart.
    """
    embeddings = np.zeros((_BUCKETS, dimensions), np.float32)
    output = random.normal(size=(dimensions, classes)).astype(np.float32)
    for step, chosen in enumerate(random.integers(len(examples), size=steps)):
        bag, label = examples[chosen]
        buckets, counts = _subsample_bag(bag, random) if step % 4 else bag
        shares = (counts / counts.sum()).astype(np.float32)
        rate = 1 - step / steps
        rows = embeddings.take(buckets, axis=0)
        hidden = shares @ rows
        error = _softmax(hidden @ output)
        error[label] -= 1
        embeddings[buckets] = rows - np.outer(shares, 2 * rate * (output @ error))
        output -= np.outer(hidden, 0.01 * rate * error)
    seen = np.zeros((_BUCKETS, 1), np.float32)
    for bag, _ in examples:
        seen[bag.buckets] = 1
    return np.hstack([embeddings @ output, seen])


def _calibrate(
    model: LanguageModel,
    examples: Sequence[tuple[SubwordBag, int]],
    max_error: float,
    max_rejection: float,
    random: np.random.Generator,
) -> LanguageModel:
    """Fit the temperature and the limits on texts, whole and thinned, that training didn't see."""
    bags = [bag for bag, _ in examples] + [
        _subsample_bag(bag, random) for bag, _ in examples
    ]
    labels = np.array([label for _, label in examples] * 2)
    totals = np.array([counts @ model.table[buckets] for buckets, counts in bags])
    sizes = np.array([[bag.counts.sum()] for bag in bags])
    familiarity = (totals / sizes)[: len(examples), -1]

    def chances(temperature: float, blanks: int) -> np.ndarray:
        return _softmax(totals[:, :-1] / (sizes + blanks) / temperature)

    # Targets just short of certainty keep the temperature above 0 when nothing is mistaken.
    classes = len(model.languages)
    targets = (np.eye(classes)[labels] * len(labels) + 1) / (len(labels) + classes)
    temperature, blanks = min(
        product(np.geomspace(0.1, 10, 31), (0, 4, 16, 64)),
        key=lambda tried: -(targets * np.log(chances(*tried) + 1e-300)).sum(),
    )
    fitted = chances(temperature, blanks)
    whole_scores, scores = np.split(fitted.max(axis=1), 2)
    wrong = (fitted.argmax(axis=1) != labels)[len(examples) :]
    limits = np.linspace(0.5, 0.99, 50)
    safe = (
        x for x in limits if wrong[scores >= x].sum() <= max_error * (scores >= x).sum()
    )
    highest = max(limits[0], np.quantile(whole_scores, max_rejection, method="lower"))
    return replace(
        model,
        temperature=float(temperature),
        blank_subwords=blanks,
        min_score=float(min(next(safe, limits[-1]), highest)),
        min_familiarity=0.8 * float(np.quantile(familiarity, max_rejection)),
    )


@dataclass(frozen=True)
class _Trainer:
    """Fits a model to the rows of a sample, in the task that holds them."""

    dimensions: int
    steps_per_language: int
    max_error: float
    max_rejection: float
    seed: int

    def fit(self, bags: dict[str, list[SubwordBag]]) -> LanguageModel:
        training, calibration = [], []
        for label, own in enumerate(bags.values()):
            for number, found in enumerate(own, start=1):
                (training if number % _CALIBRATION_STRIDE else calibration).append(
                    (found, label)
                )
        random = np.random.default_rng(self.seed)
        steps = self.steps_per_language * len(bags)
        table = _fit_sgd(training, len(bags), self.dimensions, steps, random)
        model = LanguageModel(tuple(bags), table)
        if not calibration:
            return model
        return _calibrate(
            model, calibration, self.max_error, self.max_rejection, random
        )

    def pickled_fields(
        self, sample: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """One row with the fitted model; none if there is nothing to learn from."""
        examples = [
            (
                (label.as_py(), draw.as_py()),
                SubwordBag(*(part.values.to_numpy() for part in bag.values())),
            )
            for batch in sample
            for label, draw, bag in zip(*batch.columns)
        ]
        bags: dict[str, list[SubwordBag]] = {}
        for (label, _), bag in sorted(examples, key=itemgetter(0)):
            if len(bag.buckets):
                bags.setdefault(label, []).append(bag)
        if bags:
            yield pa.record_batch({"fields": [pickle.dumps(vars(self.fit(bags)))]})


def train_language_model(
    documents: DataFrame,
    *,
    max_rows: int = 4000,
    dimensions: int = 16,
    steps_per_language: int = 4000,
    max_error: float = 0.01,
    max_rejection: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``; rows without a label or a letter teach nothing.

    It learns from at most ``max_rows`` whole texts, shared evenly among the languages and drawn by
    ``doc_id``. One task fits the model to their bags of subwords, and only the model is collected.

    A fifth of the texts is kept from training and calibrates the scores, and two limits. One is the
    least score at which at most ``max_error`` of the accepted short texts are wrong, unless that
    would cost more than ``max_rejection`` of all texts, as wrong labels can make it. The other is a
    share of known subwords well below that of nearly all texts in the learned languages.
    """
    labelled = documents.select(
        "doc_id", "text", col("lang").cast("string").alias("label")
    )
    bag = pa.struct([(name, pa.list_(pa.int32())) for name in SubwordBag._fields])
    trainer = _Trainer(dimensions, steps_per_language, max_error, max_rejection, seed)
    fitted = (
        sample_per_label(labelled, max_rows)
        .select(
            "label",
            "draw",
            make_text_udf(lambda: SubwordHasher().bag, bag)("text").alias("bag"),
        )
        .repartition(1)
        .mapInArrow(lambda sample: trainer.pickled_fields(sample), "fields binary")
        .collect()
    )
    if not fitted:
        return LanguageModel((), np.zeros((_BUCKETS, 1), np.float32))
    return LanguageModel(**pickle.loads(fitted[0].fields))


def _prediction_column(model: LanguageModel) -> Column:
    def predictor() -> Callable[[str | None], tuple]:
        subwords = SubwordHasher()
        return lambda text: model.predict(subwords.buckets(text))

    prediction = pa.struct(
        {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "familiarity": pa.float64(),
            "rejected": pa.bool_(),
        }
    )
    return make_text_udf(predictor, prediction)("text")


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each whole ``text``, from nothing else and without a shuffle.

    Adds, or replaces, ``lang_pred``, its calibrated probability ``score``, ``familiarity`` (the
    share of subwords that training saw) and ``rejected``, true if either is below the model's
    limit. A tie goes to the first language in the alphabet. A text that is null or has no letter
    is ``und`` with score 0 and rejected, as is every text if the model has learned no language.
    Repeated rows get the same prediction, and no rows give no rows.
    """
    return with_struct_fields(documents, _prediction_column(model))


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel
) -> DataFrame:
    """The documents, unchanged, that ``identify_language`` doesn't reject."""
    return documents.where(~_prediction_column(model)["rejected"])
