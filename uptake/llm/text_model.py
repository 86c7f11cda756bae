"""A logistic text quality model using surface features, for any space-delimited language."""

import math
import operator
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from uptake.llm.documents import iter_values

# Character classes whose relative frequencies are used as features: uppercase letters, digits,
# common punctuation, exclamation and question marks, and symbols.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>=+~^_{}[]\\",
)
FEATURE_COUNT = len(CHARACTER_CLASSES) + 7

_CHARACTER_CLASS_LOOKUP = np.array(
    [[chr(code) in chars for chars in CHARACTER_CLASSES] for code in range(256)], int
)


class TextModel(NamedTuple):
    """A linear model that maps features to a log-likelihood ratio of good versus bad quality."""

    weights: tuple[float, ...] = (0.0,) * FEATURE_COUNT
    bias: float = 0.0
    good_share: float = 0.5

    def evidence(self, features: Column) -> Column:
        """Return the log-likelihood ratio of good quality, excluding the training class prior."""
        terms = (features[index] * weight for index, weight in enumerate(self.weights))
        return sum(terms, F.lit(self.bias))


def extract_features(text: bytes) -> list[float]:
    """Compute character class ratios, length statistics and repetition ratios for a text.

    The denominators are smoothed with pseudocounts to avoid extreme values for very short texts.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_count = len(words)
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _CHARACTER_CLASS_LOOKUP
    )
    return [
        *(class_counts / (len(text) + 20)).tolist(),
        math.log1p(word_count),
        math.log((len(text) + 20) / (word_count + 4)),
        math.log((word_count + 4) / (len(lines) + 1)),
        (word_count - len(set(words))) / (word_count + 4),
        (max(word_count - 1, 0) - len(set(zip(words, words[1:])))) / (word_count + 4),
        sum(map(operator.eq, words, words[1:])) / (word_count + 4),
        (len(lines) - len(set(lines))) / (len(lines) + 1),
    ]


def text_features(text_bytes: Column) -> Column:
    """Apply `extract_features` to a column of UTF-8 bytes."""

    @F.arrow_udf("array<float>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_features(text) for text in iter_values(texts)],
            pa.list_(pa.float32()),
        )

    return extract_features_udf(text_bytes)


def fit_text_model(
    features: np.ndarray, is_good: np.ndarray, l2_penalty: float = 1.0
) -> TextModel:
    """Fit a ridge logistic regression by Newton's method.

    Returns the neutral default model unless the training data contains both classes.
    """
    if is_good.all() or not is_good.any():
        return TextModel()
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    ridge = np.diag([l2_penalty] * features.shape[1] + [1e-6])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - is_good * logits
        ).sum() + weights @ ridge @ weights / 2

    coefs = np.zeros(design.shape[1])
    for _ in range(100):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + ridge
        step = np.linalg.solve(hessian, design.T @ (is_good - probs) - ridge @ coefs)
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
        if abs(step).max() < 1e-8:
            break

    weights = coefs[:-1] / scale
    prior = float(is_good.mean())
    bias = coefs[-1] - weights @ mean - math.log(prior / (1 - prior))
    return TextModel(tuple(weights.tolist()), float(bias), prior)
