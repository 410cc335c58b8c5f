"""License detection with a trained paragraph classifier.

A multinomial logistic regression over unigrams and bigrams predicts each paragraph's license family. L1
regularization leaves a few hundred nonzero weights, which are compiled into built-in Spark expressions, so a scan is a
single pass with no shuffle or Python UDF. ``unknown`` is the reference class for all families; its probability is
calibrated on held-out paragraphs. A prediction is confirmed when the paragraph contains most of the bigrams from one
of the family's templates.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import let, matches, text_or_empty, total, with_struct_fields
from tillhouse.llm.corpus import bounded_sample
from tillhouse.llm.license_catalog import TEMPLATES, UNKNOWN
from tillhouse.llm.optimizers import Adam
from tillhouse.storage.scratch import materialize

# Stop words carry no signal alone, so they are only used in bigrams with a content word.
_STOP_WORDS = frozenset(
    "a an and any are as at be been by can for from has he her if in is it its los not of on one or she that the this "
    "to was who with you".split()
)


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated log-odds of each family against ``unknown``: ``biases`` plus the ``weights`` of each n-gram present.

    ``templates`` holds the bigrams of each template, grouped by family.
    """

    families: list[str]
    biases: list[float]
    weights: dict[str, list[float]]
    templates: list[list[list[str]]]


def sample_corpus_examples(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    text_col: str = "text",
    max_examples: int = 3_000,
) -> DataFrame:
    """Sample up to ``max_examples`` distinct paragraphs from ``docs`` as (``text``, ``family``) training examples.

    Each paragraph is labeled with the family of the longest template it contains word for word, or null if none
    matches. These supplement the catalog examples with the real prose needed to calibrate ``unknown``.
    """
    texts = bounded_sample(
        docs.select(text_or_empty(text_col).alias("text")), "text", max_examples
    )
    paragraphs = materialize(
        texts.select(F.explode(F.split("text", "\n")).alias("text")).distinct()
    )
    family_by_phrase = {
        phrase: family for family, phrases in templates.items() for phrase in phrases
    }

    def normalize(text: Column) -> Column:
        return F.concat(F.lit(" "), F.array_join(_tokenize(text), " "), F.lit(" "))

    def match_family(paragraph: Column) -> Column:
        longest_first = sorted(family_by_phrase, key=len, reverse=True)
        return F.coalesce(
            *(
                F.when(paragraph.contains(normalize(F.lit(p))), family_by_phrase[p])
                for p in longest_first
            )
        )

    sample = bounded_sample(paragraphs, "text", max_examples)
    return sample.withColumn("family", let(normalize(F.col("text")), match_family))


def train_license_model(
    examples: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_examples: int = 10_000,
    max_features: int = 2_000,
    l1: float = 2e-4,
) -> LicenseModel:
    """Train the classifier on up to ``max_examples`` distinct (``text``, ``family``) examples.

    A null family means ``unknown``, and null texts are skipped. Candidate features are the ``max_features`` n-grams
    with the highest document frequency in license paragraphs, and ``l1`` controls sparsity. Every fourth paragraph is
    held out for calibration. A family without ``templates`` can be predicted, but never confirmed.
    """
    labeled = examples.filter(F.col("text").isNotNull()).select(
        "text", F.coalesce("family", F.lit(UNKNOWN))
    )
    sample = bounded_sample(
        labeled.toDF("text", "family").distinct(), "text", max_examples
    )
    featurized = materialize(
        sample.withColumn("ngrams", let(_tokenize(F.col("text")), _ngrams))
    )
    vocabulary = {
        ngram: i
        for i, ngram in enumerate(_select_candidate_ngrams(featurized, max_features))
    }
    candidates = F.array_intersect(
        "ngrams", _nested_literal(list(vocabulary), "array<string>")
    ).alias("ngrams")
    rows = sorted(featurized.select(F.xxhash64("text"), "family", candidates).collect())
    families = sorted({row.family for row in rows} - {UNKNOWN})
    if not families:
        raise ValueError("the examples name no licence family")

    features = np.zeros((len(rows), len(vocabulary)), np.float32)
    for feature_vector, row in zip(features, rows):
        feature_vector[[vocabulary[ngram] for ngram in row.ngrams]] = 1
    labels = np.array(
        [[row.family == family for family in families] for row in rows], np.float32
    )

    is_holdout = np.arange(len(rows)) % 4 == 3
    weights, biases = _fit_weights(features[~is_holdout], labels[~is_holdout], l1)
    scale, shift = _calibrate(
        features[is_holdout] @ weights + biases, labels[is_holdout]
    )
    nonzero_weights = {
        ngram: (scale * weights[i]).tolist()
        for ngram, i in vocabulary.items()
        if weights[i].any()
    }

    template_texts = _nested_literal(
        [list(templates.get(family, ())) for family in families], "array<array<string>>"
    )
    bigrams = F.transform(
        template_texts,
        lambda texts: F.transform(
            texts, lambda text: let(_tokenize(text), _word_pairs)
        ),
    )
    template_bigrams = examples.sparkSession.range(1).select(bigrams).first()[0]
    return LicenseModel(
        families, (scale * biases + shift).tolist(), nonzero_weights, template_bigrams
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    text_col: str = "text",
    separator: str = "\n",
    min_template_share: float = 0.7,
) -> DataFrame:
    """Split each text on the ``separator`` regular expression and classify every paragraph.

    Adds ``n_paragraphs``, ``findings`` and ``licenses``. Each paragraph whose predicted class is not ``unknown`` yields
    a finding with ``paragraph`` (zero-based), ``family``, ``probability``, ``unknown_probability``, ``template_share``
    and ``confirmed``. Ties go to the first family by name. ``licenses`` is the sorted list of confirmed families.
    A null or empty text counts as one empty paragraph with no findings, and long texts are never truncated.
    Duplicate rows and null ids get no special handling, and empty input produces empty output. Existing columns with
    the three output names are overwritten; all others pass through.
    """
    keywords = sorted(
        {word for ngram in model.weights for word in _content_words(ngram)}
    )

    def scan_paragraph(paragraph: Column, index: Column) -> Column:
        def classify(tokens: Column) -> Column:
            # With no model keywords present the log-odds equal the biases, so most paragraphs can skip bigrams.
            has_evidence = F.exists(tokens, lambda token: token.isin(keywords)) | F.lit(
                max(model.biases) > 0
            )
            prediction = let(
                _log_odds(tokens, model),
                lambda logits: _predict_license(
                    logits, tokens, model, min_template_share
                ),
            )
            return F.when(has_evidence, prediction)

        return F.struct(
            index.alias("paragraph"),
            let(_tokenize(paragraph), classify).alias("verdict"),
        )

    def summarize(paragraphs: Column) -> Column:
        findings = F.transform(
            F.filter(paragraphs, lambda result: result["verdict"].isNotNull()),
            lambda result: result["verdict"].withField(
                "paragraph", result["paragraph"]
            ),
        )
        confirmed = F.filter(findings, lambda finding: finding["confirmed"])["family"]
        return F.struct(
            F.size(paragraphs).cast("long").alias("n_paragraphs"),
            F.sort_array(F.array_distinct(confirmed)).alias("licenses"),
            findings.alias("findings"),
        )

    return with_struct_fields(
        docs,
        let(
            F.transform(F.split(text_or_empty(text_col), separator), scan_paragraph),
            summarize,
        ),
    )


def _select_candidate_ngrams(examples: DataFrame, max_features: int) -> list[str]:
    """Return the top n-grams by document frequency in license paragraphs, excluding those with only stop words."""
    ngrams = examples.filter(F.col("family") != UNKNOWN).select(
        F.explode("ngrams").alias("ngram")
    )
    has_content_word = F.exists(
        F.split("ngram", " "), lambda word: ~word.isin(*_STOP_WORDS)
    )
    counts = ngrams.groupBy("ngram").count().filter(has_content_word)
    return [
        row.ngram
        for row in counts.orderBy(F.desc("count"), "ngram")
        .limit(max_features)
        .collect()
    ]


def _log_odds(tokens: Column, model: LicenseModel) -> Column:
    weights = _nested_literal(model.weights, "map<string,array<double>>")
    known_ngrams = F.filter(
        _ngrams(tokens), lambda ngram: ngram.isin(list(model.weights))
    )
    return F.aggregate(
        known_ngrams,
        _nested_literal(model.biases, "array<double>"),
        lambda sums, ngram: F.zip_with(
            sums, weights[ngram], lambda acc, weight: acc + weight
        ),
    )


def _predict_license(
    logits: Column, tokens: Column, model: LicenseModel, min_template_share: float
) -> Column:
    max_logit = F.array_max(logits)
    family_idx = F.array_position(logits, max_logit).cast("int") - 1
    normalizer = F.exp(-max_logit) + total(
        F.transform(logits, lambda logit: F.exp(logit - max_logit)), "double"
    )

    def compute_template_share(bigrams: Column) -> Column:
        templates = _nested_literal(model.templates, "array<array<array<string>>>")[
            family_idx
        ]
        shares = F.transform(
            templates,
            lambda t: F.try_divide(F.size(F.array_intersect(bigrams, t)), F.size(t)),
        )
        return F.coalesce(F.array_max(shares), F.lit(0.0))

    def build_prediction(share: Column) -> Column:
        return F.struct(
            _nested_literal(model.families, "array<string>")[family_idx].alias(
                "family"
            ),
            (1 / normalizer).alias("probability"),
            (F.exp(-max_logit) / normalizer).alias("unknown_probability"),
            share.alias("template_share"),
            (share >= min_template_share).alias("confirmed"),
        )

    return F.when(
        max_logit > 0,
        let(let(_word_pairs(tokens), compute_template_share), build_prediction),
    )


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, l1: float, steps: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by projected gradient descent. Weights stay non-negative so surrounding prose never masks a notice."""
    weights = np.zeros((features.shape[1], labels.shape[1]), np.float32)
    biases = np.zeros(labels.shape[1], np.float32)
    optimizer = Adam([weights, biases], rate=0.3)
    for _ in range(steps):
        errors = (_odds_to_probabilities(features @ weights + biases) - labels) / len(
            labels
        )
        optimizer.step([features.T @ errors + l1, errors.sum(axis=0)])
        np.maximum(weights, 0, out=weights)
    return weights, biases


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, steps: int = 200
) -> tuple[float, float]:
    """Fit Platt scaling on smoothed labels: one scale for all logits and one shift relative to ``unknown``."""
    smoothing = 1 / (len(labels) + 2)
    targets = labels * (1 - smoothing) + smoothing / (labels.shape[1] + 1)
    params = np.array([1.0, 0.0])
    optimizer = Adam([params], rate=0.02)
    for _ in range(steps):
        errors = _odds_to_probabilities(params[0] * logits + params[1]) - targets
        optimizer.step([np.array([(errors * logits).sum(), errors.sum()])])
    return float(params[0]), float(params[1])


def _odds_to_probabilities(logits: np.ndarray) -> np.ndarray:
    """Return each family's softmax probability; the remaining probability mass belongs to ``unknown``."""
    max_logit = logits.max(axis=1, keepdims=True, initial=0)
    exp_logits = np.exp(logits - max_logit)
    return exp_logits / (exp_logits.sum(axis=1, keepdims=True) + np.exp(-max_logit))


def _tokenize(text: Column) -> Column:
    return matches(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"[\p{L}\p{N}]+"
    )


def _word_pairs(tokens: Column) -> Column:
    bigrams = F.transform(
        tokens, lambda token, i: F.concat(token, F.lit(" "), F.get(tokens, i + 1))
    )
    return F.array_distinct(F.filter(bigrams, lambda bigram: bigram.isNotNull()))


def _ngrams(tokens: Column) -> Column:
    return F.concat(F.array_distinct(tokens), _word_pairs(tokens))


def _content_words(ngram: str) -> list[str]:
    return [word for word in ngram.split(" ") if word not in _STOP_WORDS]


def _nested_literal(value: object, schema: str) -> Column:
    """Encode a nested value as a single JSON literal, which Spark parses during query planning."""
    return F.from_json(F.lit(json.dumps(value)), schema)
