"""Hierarchical language identification: first the family, then the language within it.

Both levels are one-vs-one linear SVMs over hashed byte n-grams of the whole text. A classifier for two similar
languages is trained on only those two, so its weights focus on the features that distinguish them. Each classifier
is fitted in a separate task. Prediction is a single pass without a shuffle.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklake.llm.arrays import Ragged, sliding_view
from ranklake.llm.linear import (
    SparseRows,
    sample_per_group,
    fit_calibration,
    fit_svm,
    probability,
)
from ranklake.llm.tables import to_valid_utf8
from ranklake.workspace import materialize, scratch_scope

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are easily confused, by family. Any other label forms its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

# Each classifier has 2^_HASH_BITS float32 weights, so a model with the maximum number of classifiers takes 128 MiB.
_HASH_BITS = 14
MAX_PAIRWISE_CLASSIFIERS = 2048

# Byte n-grams of one to four bytes are the low bytes of a 32-bit word.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_LETTER_TRANSLATION_TABLE = bytes(
    byte if chr(byte).islower() or byte > 0x7F else 0x20 for byte in range(256)
)
_SVM_COST = 10.0
# Each sampled text also provides a short training example: an excerpt of up to this many bytes from its middle.
_EXCERPT_BYTES = 128


class OneVsOneClassifier(NamedTuple):
    """Class ``labels`` and one row of ``weights`` per label pair, in order, giving the log odds of its first label."""

    labels: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[str, float]:
        """Return the label with the most votes, and its probability by pairwise coupling (Price et al., 1994).

        Ties are broken by highest probability, then by label order.
        """
        log_odds = np.zeros((len(self.labels),) * 2)
        log_odds[~np.tri(len(log_odds), dtype=bool)] = self.weights @ features
        log_odds -= log_odds.T
        probs = probability(
            -np.logaddexp.reduce(-log_odds - np.diag([np.inf] * len(log_odds)), axis=1)
        )
        best_idx = np.lexsort([-probs, -(log_odds > 0).sum(axis=1)])[0]
        return self.labels[best_idx], float(probs[best_idx])


class LanguageModel(NamedTuple):
    """A classifier over ``families``, and one classifier per family over its ``languages``."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, text_col: str = "text") -> Column:
        """Return a struct of the predicted ``lang`` and its ``score``, the joint probability of family and language.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty. Long
        texts are not truncated. The result depends only on the text, not on ids, other columns or duplicate rows.
        """
        return F.arrow_udf(self._predict_batches, "lang string, score double")(
            to_valid_utf8(text_col)
        )

    def _predict_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
            predictions = [
                (
                    self._identify(text.as_py())
                    if has_letter and self.languages
                    else (UNDETERMINED, 0.0)
                )
                for text, has_letter in zip(texts, letter_mask)
            ]
            yield pa.array(
                predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
            )

    def _identify(self, text: str) -> tuple[str, float]:
        features = _ngram_features(_normalize_letters(text))
        family, family_prob = self.families.decide(features)
        language, language_prob = self.languages[family].decide(features)
        return language, family_prob * language_prob


def train_language_model(
    examples: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    examples_per_class: int = 1000,
) -> LanguageModel:
    """Train on ``text`` and ``lang``. Each binary classifier samples at most ``examples_per_class`` rows per class.

    Rows with no label or no letters are dropped. If only one language remains, the model always predicts it.
    Raises ``ValueError`` if the labels need over ``MAX_PAIRWISE_CLASSIFIERS`` classifiers; group them in ``families``.
    """
    valid_examples = examples.where(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    with scratch_scope():
        hashed_examples = valid_examples.select(
            "lang", to_valid_utf8(), F.xxhash64("text").alias("draw")
        )
        sample = materialize(
            sample_per_group(hashed_examples, "lang", examples_per_class)
        )
        labels = [
            row.lang
            for row in sample.select("lang")
            .distinct()
            .head(MAX_PAIRWISE_CLASSIFIERS + 2)
        ]
        members = _group(sorted(labels), families)
        class_sets = [
            list(members.values()),
            *([(language,) for language in group] for group in members.values()),
        ]
        if (
            sum(math.comb(len(classes), 2) for classes in class_sets)
            > MAX_PAIRWISE_CLASSIFIERS
        ):
            raise ValueError(
                f"These labels need over {MAX_PAIRWISE_CLASSIFIERS} machines. Group more of them into families."
            )
        class_pairs = [list(combinations(classes, 2)) for classes in class_sets]
        weights = _fit_pairwise_classifiers(
            sample,
            [pair for pairs in class_pairs for pair in pairs],
            examples_per_class,
        )

    family_weights, *language_weights = np.split(
        weights, np.cumsum([len(pairs) for pairs in class_pairs])[:-1]
    )
    return LanguageModel(
        OneVsOneClassifier(tuple(members), family_weights),
        {
            family: OneVsOneClassifier(members[family], rows)
            for family, rows in zip(members, language_weights)
        },
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score`` and is in ``languages``, if given.

    All columns are preserved. The default threshold keeps a text split evenly between two known languages, which
    scores just under 0.5. An empty model can't identify languages, so it drops only texts without letters.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prediction = model.predict()
    is_allowed = (
        prediction["lang"] != UNDETERMINED
        if languages is None
        else prediction["lang"].isin(*languages)
    )
    return docs.where(is_allowed & (prediction["score"] >= min_score))


def _group(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> dict[str, tuple[str, ...]]:
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    members: dict[str, tuple[str, ...]] = {}
    for language in languages:
        family = family_by_language.get(language, language)
        members[family] = (*members.get(family, ()), language)
    return members


def _fit_pairwise_classifiers(
    sample: DataFrame,
    class_pairs: Sequence[tuple[tuple[str, ...], ...]],
    examples_per_class: int,
) -> np.ndarray:
    """Fit one row of weights per class pair. Each class is a set of languages that split its example quota evenly."""
    quotas = [
        (
            classifier_id,
            language,
            class_idx == 0,
            max(1, examples_per_class // len(languages)),
        )
        for classifier_id, pair in enumerate(class_pairs)
        for class_idx, languages in enumerate(pair)
        for language in languages
    ]
    quotas = sample.sparkSession.createDataFrame(
        quotas, "machine int, lang string, is_first boolean, quota int"
    )
    examples = (
        sample.join(quotas, "lang")
        .where("position <= quota")
        .select("machine", "is_first", "draw", "text")
    )
    grouped = examples.repartitionById(max(1, len(class_pairs)), "machine").groupBy(
        "machine"
    )
    fitted = (
        grouped.applyInArrow(_fit_binary_classifier, "machine int, weights binary")
        .toArrow()
        .sort_by("machine")
    )
    return Ragged.of(fitted["weights"], "<f4").values.reshape(
        len(class_pairs), 1 << _HASH_BITS
    )


def _fit_binary_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("draw", "ascending"), ("is_first", "ascending")])
    indices, values = [], []
    for i, text in enumerate(examples["text"]):
        normalized = _normalize_letters(text.as_py())
        excerpt = normalized[len(normalized) // 2 :][: _EXCERPT_BYTES >> i % 4]
        for features in (_ngram_features(normalized), _ngram_features(excerpt)):
            indices.append(np.flatnonzero(features))
            values.append(features[indices[-1]])
    vectors = SparseRows(
        Ragged.of_lengths(np.concatenate(indices), list(map(len, indices))),
        np.concatenate(values),
    )
    is_positive = np.repeat(examples["is_first"].to_numpy(), 2)

    def fit_subset(mask: np.ndarray) -> np.ndarray:
        return fit_svm(
            vectors.take(np.flatnonzero(mask)),
            is_positive[mask],
            1 << _HASH_BITS,
            _SVM_COST,
        )

    # Calibrate margins on held-out texts, unless either class has too few examples for a holdout set.
    weights = fit_subset(np.ones(len(is_positive), bool))
    is_held_out = np.arange(len(is_positive)) // 2 % 3 == 0
    if min(is_positive[is_held_out].sum(), (~is_positive[is_held_out]).sum()) >= 10:
        margins, is_positive = (
            vectors.dot(fit_subset(~is_held_out))[is_held_out],
            is_positive[is_held_out],
        )
    else:
        margins = vectors.dot(weights)
    slope = max(fit_calibration(margins[:, None], is_positive)[0], 1e-3)
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": [(slope * weights).astype("<f4").tobytes()],
        }
    )


def _normalize_letters(text: str) -> bytes:
    """Lowercase the text, encode it as UTF-8, and collapse each run of non-letter ASCII characters to one space."""
    return b" ".join(text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split())


def _ngram_features(normalized: bytes) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed n-grams: a unit vector for any text length."""
    words = sliding_view(np.frombuffer(b" " + normalized + b"  \0", np.uint8), "<u4")
    counts = np.zeros(1 << _HASH_BITS, np.float32)
    for start in range(0, len(words), 1 << 16):
        hashes = (words[start : start + (1 << 16)].copy() & _NGRAM_MASKS) * np.uint32(
            0x9E3779B1
        ) >> (32 - _HASH_BITS)
        counts += np.bincount(hashes.ravel(), minlength=len(counts))
    return np.sqrt(counts / (len(words) * len(_NGRAM_MASKS)))
