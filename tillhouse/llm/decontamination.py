"""Detection and removal of benchmark contamination in training texts.

A ``SuffixAutomaton`` is built from the normalised words of the benchmark items and broadcast. Every text is streamed
through it in one scan with no shuffle. A benchmark too large for one automaton is split into parts, with one scan each.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.batches import TokenizedTexts, portions, split_words
from tillhouse.llm.columns import (
    text_or_empty,
    make_temp_column_name,
    with_struct_fields,
)
from tillhouse.llm.corpus import measure_text_bytes
from tillhouse.llm.parcels import compute_shard_count
from tillhouse.llm.suffix_automaton import SuffixAutomaton
from tillhouse.storage.scratch import materialize

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)
_BATCH_BYTES = 2 << 20


class _Span(NamedTuple):
    """A run of matched words, as zero-based, end-exclusive word and UTF-8 byte offsets."""

    first_word: int
    end_word: int
    first_byte: int
    end_byte: int


# Scan result for one text. ``rest`` is the text with its spans removed; it is null unless ``cut`` is set and spans exist.
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": pa.list_(pa.struct(dict.fromkeys(_Span._fields, pa.int64()))),
        "item_ids": pa.list_(pa.string()),
        "rest": pa.string(),
        "rest_matches": pa.bool_(),
    }
)


@dataclass(frozen=True)
class BenchmarkIndex:
    """One broadcast per benchmark part, holding its vocabulary and the automaton over its token ids."""

    parts: tuple[Broadcast, ...]


def index_benchmark(
    items: DataFrame,
    id_col: str = "item_id",
    text: str = "text",
    window: int = 10,
    part_bytes: int = 2 << 20,
) -> BenchmarkIndex:
    """Index all benchmark items, with about ``part_bytes`` of text per automaton.

    A match must be at least ``window`` words long or cover a whole item. Matching ignores ASCII case and punctuation.
    Items without words match nothing, and rows with the same id count as one item. An item with a null id still
    matches but is never listed in ``item_ids``.
    """
    distinct_items_df = items.select(
        F.col(id_col).cast("string").alias("id"), text_or_empty(text).alias("text")
    ).distinct()
    n_parts = compute_shard_count(
        measure_text_bytes(distinct_items_df, "text"), part_bytes
    )

    def broadcast_matcher(part_index: int) -> Broadcast:
        part_items = distinct_items_df.where(
            F.pmod(F.xxhash64("id", "text"), F.lit(n_parts)) == part_index
        ).toArrow()
        words = split_words(part_items["text"].combine_chunks(), _SEPARATORS)
        tokens = [
            words.codes[start:end].tolist()
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        automaton = SuffixAutomaton(
            list(zip(part_items["id"].to_pylist(), tokens)), window
        )
        return items.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(_Matcher(words.vocabulary, automaton))
        )

    return BenchmarkIndex(tuple(map(broadcast_matcher, range(n_parts))))


def find_overlaps(
    docs_df: DataFrame, index: BenchmarkIndex, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` to every row.

    ``n_hit`` counts the words covered by a match. ``spans`` are the maximal runs of matched words, as zero-based,
    end-exclusive word and UTF-8 byte offsets. ``item_ids`` are the sorted string ids of all matched items. Null or
    empty texts have no words, and long texts are not truncated. Duplicate rows and null ids get no special handling,
    and empty input gives empty output. Existing columns with these four names are replaced; all others pass through.
    """
    findings_col = make_temp_column_name()
    scanned_df = _with_findings(docs_df, index.parts, text, findings_col)
    return with_struct_fields(
        scanned_df, F.col(findings_col).dropFields("rest", "rest_matches")
    ).drop(findings_col)


def decontaminate(
    docs_df: DataFrame,
    index: BenchmarkIndex,
    text: str = "text",
    max_coverage: float = 0.5,
    length: str | None = None,
) -> DataFrame:
    """Remove the ``find_overlaps`` spans from ``text``. Clean rows, null texts and other columns are unchanged.

    A row is dropped if its fraction of matched words exceeds ``max_coverage``, or if removing spans creates a new
    match, so no output row contains a match. If ``length`` names a column of ``docs_df``, it is updated for modified
    texts to the number of remaining code points.
    """
    findings_col = make_temp_column_name()
    rescan_col = make_temp_column_name()
    findings = F.col(findings_col)
    cleaned_text = F.col(findings_col)["rest"]
    within_max_coverage = findings["n_hit"] <= max_coverage * findings["n_words"]
    clean_df = _with_findings(docs_df, index.parts, text, findings_col, cut=True).where(
        within_max_coverage & ~findings["rest_matches"]
    )
    if parts_to_rescan := index.parts[:-1]:
        clean_df = _with_findings(
            materialize(clean_df), parts_to_rescan, f"{findings_col}.rest", rescan_col
        ).where(F.col(rescan_col)["n_hit"] == 0)
    if length in docs_df.columns:
        clean_df = clean_df.withColumn(
            length,
            F.coalesce(
                F.length(cleaned_text).cast(docs_df.schema[length].dataType), length
            ),
        )
    return clean_df.withColumn(text, F.coalesce(cleaned_text, text)).drop(
        findings_col, rescan_col
    )


def _with_findings(
    df: DataFrame,
    parts: Sequence[Broadcast],
    text: str,
    output_col: str,
    cut: bool = False,
) -> DataFrame:
    """Add scan results as ``output_col``, materializing between parts so each task holds one automaton at a time.

    If ``cut`` is set, the final scan removes the spans and rechecks the remaining text against the last part only.
    """
    for part_number, part in enumerate(parts, start=1):
        prior_findings = (
            F.col(output_col)
            if part_number > 1
            else F.lit(None).cast(from_arrow_type(_FINDINGS_TYPE))
        )
        findings = _scan_benchmark_part(
            text_or_empty(text), prior_findings, part, cut and part_number == len(parts)
        )
        df = with_struct_fields(
            materialize(df) if part_number > 1 else df,
            F.struct(findings.alias(output_col)),
        )
    return df


def _scan_benchmark_part(
    text: Column, prior_findings: Column, part: Broadcast, cut: bool
) -> Column:
    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        matcher = cloudpickle.loads(part.value)
        for texts, prior in batches:
            chunks = portions(texts, _BATCH_BYTES)
            yield pa.concat_arrays(
                [
                    _compute_findings(texts[chunk], prior[chunk], matcher, cut)
                    for chunk in chunks
                ]
            )

    return scan(text, prior_findings)


def _compute_findings(
    texts: pa.Array, prior_findings: pa.Array, matcher: "_Matcher", cut: bool
) -> pa.Array:
    rows = []
    for text, prior, (n_words, spans, item_ids) in zip(
        texts, prior_findings.to_pylist(), matcher.matches(texts)
    ):
        if prior:
            spans = _merge_spans([*spans, *(_Span(**span) for span in prior["spans"])])
            item_ids |= set(prior["item_ids"])
        n_hit = sum(span.end_word - span.first_word for span in spans)
        rows.append(
            (
                n_words,
                n_hit,
                spans,
                sorted(item_ids - {None}),
                _remove_spans(text, spans) if cut and spans else None,
            )
        )
    residual_matches = (
        matcher.matches(pa.array([row[-1] for row in rows], pa.string()))
        if cut
        else repeat((0, [], set()))
    )
    return pa.array(
        [(*row, bool(spans)) for row, (_, spans, _) in zip(rows, residual_matches)],
        _FINDINGS_TYPE,
    )


@dataclass(frozen=True)
class _Matcher:
    """The vocabulary of one benchmark part and the suffix automaton over its token ids."""

    vocabulary: pa.Array
    automaton: SuffixAutomaton

    def matches(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, list[_Span], set[str | None]]]:
        """Return the word count, matched spans and matched item ids for each text."""
        words = split_words(texts, _SEPARATORS)
        tokens = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        spans = [[] for _ in words.counts]
        item_ids = [set() for _ in words.counts]
        for run_start, run_end in _find_known_token_runs(
            tokens, words.bounds, self.automaton.shortest
        ):
            for start, end, matched_ids in self.automaton.windows(
                tokens[run_start:run_end].tolist()
            ):
                text_index = words.bounds.searchsorted(run_start, "right") - 1
                spans[text_index].append(
                    _locate_span(words, text_index, run_start + start, run_start + end)
                )
                item_ids[text_index] |= matched_ids
        return zip(words.counts.tolist(), map(_merge_spans, spans), item_ids)


def _find_known_token_runs(
    tokens: np.ndarray, bounds: np.ndarray, min_length: int
) -> Iterator[tuple[int, int]]:
    """Find runs of at least ``min_length`` known tokens. Only these can match, as unknown ones reset the automaton."""
    is_known = tokens >= 0
    continues_run = np.zeros(len(tokens) + 1, bool)
    continues_run[1:-1] = is_known[1:] & is_known[:-1]
    continues_run[bounds] = False
    starts = np.flatnonzero(is_known & ~continues_run[:-1])
    ends = np.flatnonzero(is_known & ~continues_run[1:]) + 1
    long_enough = ends - starts >= min_length
    return zip(starts[long_enough].tolist(), ends[long_enough].tolist())


def _locate_span(words: TokenizedTexts, text_index: int, start: int, end: int) -> _Span:
    """Convert the batch-level word range ``start:end`` to a span relative to the text at ``text_index``."""
    word_offset = words.bounds[text_index]
    byte_offset = words.offsets[text_index]
    return _Span(
        start - word_offset,
        end - word_offset,
        words.starts[start] - byte_offset,
        words.ends[end - 1] - byte_offset,
    )


def _merge_spans(spans: Iterable[_Span]) -> list[_Span]:
    """Merge overlapping or adjacent spans."""
    merged = []
    for span in sorted(spans):
        if not merged or merged[-1].end_word < span.first_word:
            merged.append(span)
        elif merged[-1].end_word < span.end_word:
            merged[-1] = merged[-1]._replace(
                end_word=span.end_word, end_byte=span.end_byte
            )
    return merged


def _remove_spans(text: pa.Scalar, spans: Sequence[_Span]) -> str:
    data = text.as_buffer().to_pybytes()
    starts = [0, *(span.end_byte for span in spans)]
    ends = [*(span.first_byte for span in spans), len(data)]
    return b"".join(data[start:end] for start, end in zip(starts, ends)).decode()
