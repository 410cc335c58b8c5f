"""Split texts into passages and encode each passage as a fixed-length feature vector."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm.batches import (
    hash_values,
    lengths_to_offsets,
    segment_positions,
    split_words,
)
from tillhouse.llm.lexicon import Lexicon

# Character classes by byte. An implicit final class covers all other bytes, in practice non-ASCII letters.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:",
    "!?",
    "#*$%&|<>",
    "\"'()+-/=@[\\]^_`{}~",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_WORD_LENGTHS = 12
_WORD_BUCKETS = 64
# Bin edges for word log-ratios, from near-certain indicators of low-quality text to those of high-quality text.
_LOG_RATIO_BIN_EDGES = (-4.5, -3, -2, -1, -0.25, 0.25, 1, 2, 3, 4.5)
_N_LOG_RATIO_BINS = len(_LOG_RATIO_BIN_EDGES) + 1

N_FEATURES = (
    _N_CHAR_CLASSES**2 + _WORD_LENGTHS + _WORD_BUCKETS + 2 * _N_LOG_RATIO_BINS + 3
)


def encode_passages(
    texts: pa.Array, passage_words: int, lexicon: Lexicon = Lexicon()
) -> tuple[np.ndarray, np.ndarray]:
    """Return a uint8 matrix with ``N_FEATURES`` features per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``passage_words`` words; a text with no words yields one passage.
    Features are square roots of proportions: the distributions of character-class bigrams, word lengths, word hash
    buckets and ``lexicon`` log-ratio bins, the rates of duplicate words within the passage and of word bigrams seen
    earlier in the text, and the passage length relative to the maximum. Binary features also flag which log-ratio bins
    are present, so that a single highly predictive word is not diluted.
    """
    words = split_words(texts)
    passage_counts = np.maximum(-(-words.counts // passage_words), 1)
    text_indices = np.repeat(np.arange(len(texts)), passage_counts)
    positions = segment_positions(passage_counts)
    word_offsets = (
        words.bounds[text_indices]
        + positions * words.counts[text_indices] // passage_counts[text_indices]
    )
    n_words = np.diff(word_offsets, append=len(words.codes))
    byte_offsets = np.append(words.starts, 0)[word_offsets]
    byte_offsets[lengths_to_offsets(passage_counts)[:-1]] = words.offsets[:-1]
    n_bytes = np.diff(byte_offsets, append=len(words.data))

    def compute_frequencies(
        bins: np.ndarray, n_bins: int, lengths: np.ndarray
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(len(lengths)) * n_bins, lengths) + bins
        counts = np.bincount(flat_indices, minlength=len(lengths) * n_bins).reshape(
            -1, n_bins
        )
        return (counts / np.maximum(lengths, 1)[:, None]).astype(np.float32)

    char_classes = np.frombuffer(
        (b" " + words.data.tobytes()).translate(_build_char_class_table()), np.uint8
    )
    codes = words.codes.astype(np.int64)
    n_codes = len(words.vocabulary) + 1
    prev_codes = np.roll(codes, 1)
    prev_codes[words.bounds[:-1][words.counts > 0]] = n_codes - 1
    passage_word_keys = np.repeat(np.arange(len(n_words)), n_words) * n_codes + codes
    text_bigram_keys = (
        np.repeat(np.arange(len(texts)), words.counts) * n_codes + prev_codes
    ) * n_codes + codes
    log_ratio_freqs = compute_frequencies(
        np.digitize(lexicon.leanings_of(words.vocabulary), _LOG_RATIO_BIN_EDGES)[codes],
        _N_LOG_RATIO_BINS,
        n_words,
    )
    features = [
        compute_frequencies(
            char_classes[:-1] * _N_CHAR_CLASSES + char_classes[1:],
            _N_CHAR_CLASSES**2,
            n_bytes,
        ),
        compute_frequencies(
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
            n_words,
        ),
        compute_frequencies(
            (hash_values(words.vocabulary) % _WORD_BUCKETS).astype(np.uint8)[codes],
            _WORD_BUCKETS,
            n_words,
        ),
        log_ratio_freqs,
        log_ratio_freqs > 0,
        compute_frequencies(
            pd.Series(passage_word_keys).duplicated().to_numpy(), 2, n_words
        )[:, 1:],
        compute_frequencies(
            pd.Series(text_bigram_keys).duplicated().to_numpy(), 2, n_words
        )[:, 1:],
        (n_words / passage_words).astype(np.float32)[:, None],
    ]
    return np.rint(np.sqrt(np.hstack(features)) * 255).astype(np.uint8), passage_counts


def _build_char_class_table() -> bytes:
    class_by_byte = {
        ord(char): class_index
        for class_index, chars in enumerate(_CHAR_CLASSES)
        for char in chars
    }
    return bytes(class_by_byte.get(byte, len(_CHAR_CLASSES)) for byte in range(256))
