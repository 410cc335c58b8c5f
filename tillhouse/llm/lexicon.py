"""Lexicon of words that discriminate good examples from bad, used for the quality classifier's content features."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.llm.columns import matches
from tillhouse.storage.scratch import materialize

# Minimum document frequency and chi-square statistic for a word. One in ten million reaches the latter by chance.
_MIN_EXAMPLES = 10
_MIN_CHI_SQUARE = 28


@dataclass(frozen=True)
class Lexicon:
    """Selected ``words`` and their log-likelihood ratios (``leanings``) for good versus bad texts."""

    words: tuple[str, ...] = ()
    leanings: tuple[float, ...] = ()

    def leanings_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Look up each lowercase word's log-likelihood ratio, ignoring surrounding punctuation. Unknown words get 0."""
        stripped_words = pc.ascii_trim(
            vocabulary.view(pa.large_string()), string.punctuation
        )
        indices = (
            pc.index_in(stripped_words, pa.array(self.words, pa.large_string()))
            .fill_null(-1)
            .to_numpy()
        )
        return np.array([*self.leanings, 0], np.float32)[indices]


def learn_lexicon(examples: DataFrame, max_words: int) -> Lexicon:
    """Select up to ``max_words`` words from ``text`` by chi-square against ``good``. Duplicate examples count once."""
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    distinct_words = F.explode_outer(
        F.array_distinct(matches(lowercase_text, r"[^\s\p{Punct}]+"))
    ).alias("word")
    by_word = (
        examples.select("text", "good")
        .distinct()
        .select("good", distinct_words)
        .dropna()
        .groupBy("word")
    )
    counts = materialize(
        by_word.agg(
            F.count_if("good").alias("in_good"),
            F.count_if(~F.col("good")).alias("in_bad"),
        )
    )
    total_good, total_bad = counts.agg(total("in_good"), total("in_bad")).first()
    if not total_good or not total_bad:
        return Lexicon()

    good_freq = F.col("in_good")
    bad_freq = F.col("in_bad")
    good_share = total_good / (total_good + total_bad)
    doc_freq = good_freq + bad_freq
    chi_square = (good_freq - doc_freq * good_share) ** 2 / (
        doc_freq * good_share * (1 - good_share)
    )
    log_ratio = F.ln(1 + good_freq / good_share) - F.ln(1 + bad_freq / (1 - good_share))
    significant = counts.filter(
        (doc_freq >= _MIN_EXAMPLES) & (chi_square >= _MIN_CHI_SQUARE)
    )
    return Lexicon(
        *zip(
            *significant.orderBy(chi_square.desc(), "word")
            .limit(max_words)
            .select("word", log_ratio)
            .collect()
        )
    )
