"""A text quality classifier that uses attention to weight the passages of each document.

Based on Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). A text is a bag of
passages and only the bag has a label. A learned layer encodes each passage, gated attention weights the encodings,
and a logistic unit scores their weighted mean. Training uses a bounded sample; scoring is one scan with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import lengths_to_offsets, segment_positions, portions
from tillhouse.llm.columns import text_or_empty, with_struct_fields
from tillhouse.llm.corpus import sample_labelled_texts
from tillhouse.llm.lexicon import Lexicon, learn_lexicon
from tillhouse.llm.optimizers import Adam
from tillhouse.llm.passages import N_FEATURES, encode_passages
from tillhouse.storage.scratch import materialize

THRESHOLD = 0.7

_BATCH_BYTES = 1 << 20


class GatedAttention:
    """Gated attention network. A batch is the concatenated passages of its bags, with bag ``lengths`` of at least 1."""

    def __init__(
        self, n_features: int, n_hidden: int = 16, n_attention: int = 8, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        shapes = {
            "encoder": (n_features, n_hidden),
            "encoder_bias": (n_hidden,),
            "content": (n_hidden, n_attention),
            "gate": (n_hidden, n_attention),
            "attention": (n_attention,),
            "output": (n_hidden,),
            "output_bias": (1,),
        }
        self.weights = {
            name: rng.normal(0, 0.1, shape).astype(np.float32)
            for name, shape in shapes.items()
        }

    def predict(
        self, passages: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each passage's attention weight within its bag."""
        *_, attention, _, scores = self._forward(passages, lengths)
        return scores, attention

    def gradients(
        self, passages: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each entry of ``weights``."""
        weights = self.weights
        encoded, content, gate, attention, pooled, scores = self._forward(
            passages, lengths
        )
        d_logit = ((scores - labels) / len(labels)).astype(passages.dtype)
        d_passage = np.repeat(d_logit, lengths) * attention
        d_energy = d_passage * (
            encoded @ weights["output"] - np.repeat(pooled @ weights["output"], lengths)
        )
        d_gated = np.outer(d_energy, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_attention_input = (
            d_content @ weights["content"].T + d_gate @ weights["gate"].T
        )
        d_encoded = (np.outer(d_passage, weights["output"]) + d_attention_input) * (
            1 - encoded**2
        )
        return {
            "encoder": passages.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_energy @ (content * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _forward(
        self, passages: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = self.weights
        bag_starts = lengths_to_offsets(lengths)[:-1]
        encoded = np.tanh(passages @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        energy = (content * gate) @ weights["attention"]
        exp_energy = np.exp(
            energy - np.repeat(np.maximum.reduceat(energy, bag_starts), lengths)
        )
        attention = exp_energy / np.repeat(
            np.add.reduceat(exp_energy, bag_starts), lengths
        )
        pooled = np.add.reduceat(encoded * attention[:, None], bag_starts)
        scores = _sigmoid(
            (pooled @ weights["output"] + weights["output_bias"]).astype(float)
        )
        return encoded, content, gate, attention, pooled, scores


@dataclass(frozen=True)
class QualityModel:
    """A trained network with the passage length, lexicon and feature scaling used to train it."""

    network: GatedAttention
    passage_words: int
    lexicon: Lexicon
    centre: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return (features.astype(np.float32) - self.centre) / self.spread


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 5_000,
    max_passages: int = 50_000,
    max_words: int = 5_000,
    passage_words: int = 64,
    steps: int = 150,
) -> QualityModel:
    """Train on at most ``max_examples`` labelled ``docs``, with at most ``max_passages`` passages in total.

    Texts are never truncated. Features come only from the text: its surface form and up to ``max_words`` words that
    discriminate between the labels. See ``sample_labelled_texts`` for how null and duplicate ids and labels are handled.
    Unless both classes are present, the score is constant: the fraction of positive examples, or 1 for an empty sample.
    """
    texts = materialize(sample_labelled_texts(docs, labels, label, max_examples))
    lexicon = learn_lexicon(texts, max_words)
    features, lengths, targets = _collect_training_examples(
        texts, passage_words, lexicon, max_passages
    )
    network = GatedAttention(N_FEATURES)
    if targets.all() or not targets.any():
        network.weights["output"][:] = 0
        network.weights["output_bias"][:] = 100 if targets.all() else -100
        return QualityModel(network, passage_words, lexicon)

    # Add a constant to the standard deviation so that scaling does not amplify noise in low-variance features.
    mean = features.mean(axis=0, dtype=np.float32)
    scale = _feature_std(features) + 64
    model = QualityModel(network, passage_words, lexicon, mean, scale)
    passages = model.scaled(features)
    optimizer = Adam(list(network.weights.values()), rate=0.03)
    weight_decay = 0.3 / len(targets)
    for _ in range(steps):
        gradients = network.gradients(passages, lengths, targets)
        optimizer.step(
            [
                gradients[name] + weight_decay * weights
                for name, weights in network.weights.items()
            ]
        )
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better), ``n_passages``, ``top_passage`` and ``top_attention`` to every row.

    The last two are the zero-based index and weight of the passage with the highest attention; ties go to the first.
    Null text is treated as empty and scored as a single empty passage. Long texts are not truncated. Duplicate rows
    and null ids are scored normally, and empty input gives empty output. Existing columns with these four names are
    overwritten; all others pass through.
    """
    return with_struct_fields(docs, _predict_quality(text_or_empty(text), model))


def filter_by_quality_score(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return docs.filter(
        _predict_quality(text_or_empty(text), model)["score"] >= threshold
    )


def _predict_quality(text: Column, model: QualityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        features, lengths = encode_passages(texts, model.passage_words, model.lexicon)
        scores, attention = model.network.predict(
            model.scaled(features).astype(float), lengths
        )
        bag_starts = lengths_to_offsets(lengths)[:-1]
        top_attention = np.maximum.reduceat(attention, bag_starts)
        top_positions = np.where(
            attention == np.repeat(top_attention, lengths),
            segment_positions(lengths),
            len(attention),
        )
        columns = [
            scores.round(9),
            lengths,
            np.minimum.reduceat(top_positions, bag_starts),
            top_attention.round(9),
        ]
        return pa.StructArray.from_arrays(
            columns, ["score", "n_passages", "top_passage", "top_attention"]
        )

    @F.arrow_udf(
        "score double, n_passages long, top_passage long, top_attention double"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_batch(texts[row_slice])
                for row_slice in portions(texts, _BATCH_BYTES)
            ]
        )

    return score_texts(text)


def _collect_training_examples(
    texts: DataFrame, passage_words: int, lexicon: Lexicon, max_passages: int
) -> tuple[np.ndarray, ...]:
    """Collect features, bag lengths and labels for the whole texts that fit in ``max_passages``, in id hash order."""

    @F.arrow_udf("binary")
    def encode_bags(batch: pa.Array) -> pa.Array:
        bags = []
        for row_slice in portions(batch, _BATCH_BYTES):
            features, lengths = encode_passages(
                batch[row_slice], passage_words, lexicon
            )
            bags += [
                bag.tobytes()
                for bag in np.split(features, lengths_to_offsets(lengths)[1:-1])
            ]
        return pa.array(bags, pa.binary())

    bags = materialize(
        texts.select(
            F.xxhash64("doc_id").alias("lot"), "good", encode_bags("text").alias("bag")
        )
    )
    remaining_bytes = max_passages * N_FEATURES
    selected_hashes = []
    for id_hash, bag_bytes in sorted(bags.select("lot", F.length("bag")).collect()):
        if bag_bytes <= remaining_bytes:
            remaining_bytes -= bag_bytes
            selected_hashes.append(id_hash)
    selected_keys = texts.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected_hashes, pa.int64())})
    )
    rows = sorted(bags.join(F.broadcast(selected_keys), "lot").collect())
    features = np.frombuffer(b"".join(row.bag for row in rows), np.uint8).reshape(
        -1, N_FEATURES
    )
    return (
        features,
        np.array([len(row.bag) // N_FEATURES for row in rows]),
        np.array([row.good for row in rows]),
    )


def _feature_std(features: np.ndarray) -> np.ndarray:
    return np.array([column.std() for column in features.T], np.float32)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
