"""Substring deduplication: remove long passages that already appear in an earlier document.

Shuffling one hash per window would move several times the corpus size. Instead, recompression gives
each window an anchor symbol, and each *span* (a run of windows with one anchor) becomes one row:

1. Drop anchors that occur in only one document, which filters out nearly all text.
2. Flag spans that appear in full in an earlier document. This handles the interior of every long
   duplicate and leaves one occurrence of each distinct span, however often it was copied.
3. Compare individual windows where different spans share an anchor, at the edges of duplicates.

Texts are treated as equal if both a 58-bit anchor and a 64-bit fingerprint match. Every grouping is
pre-aggregated and every join salted to handle skew, so a passage may be in any share of documents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    struct,
)

from reelstream.llm import arrays
from reelstream.llm.corpus import (
    ROW_KEY,
    ScratchStore,
    pack_with_row_key,
    join_key_counts,
    join_on_row_key,
    unpack_with_text,
)
from reelstream.llm.recompression import find_window_anchors

WINDOW_WORDS = 50

_SPAN_SCHEMA = (
    "doc bigint, version bigint, anchor bigint, content bigint, start int, windows int"
)
_REMOVAL_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>"


def remove_duplicate_passages(
    documents: DataFrame, *, window: int = WINDOW_WORDS, report_as: str | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and duplicates within one id are kept. If a text has words removed,
    the rest are joined by single spaces; other texts, including nulls, are unchanged.
    ``report_as`` names an optional output column with ``n_words``, ``n_removed`` and the
    ``removed`` word index ranges (end-exclusive).
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    rows = pack_with_row_key(documents)
    scratch = ScratchStore(documents.sparkSession, "repeats")
    duplicates = _find_duplicate_spans(
        rows.select(*ROW_KEY, "row.text"), window, scratch
    )
    word_range = struct(
        "start", (col("start") + col("windows") + window - 1).alias("end")
    )
    removals = scratch.store(
        "cuts", duplicates.groupBy(ROW_KEY).agg(collect_set(word_range).alias("cuts"))
    )
    scratch.discard_all_but("cuts")
    deduplicated = join_on_row_key(rows, removals).withColumn(
        "cut", _apply_removals(col("row.text"), col("cuts"))
    )
    return unpack_with_text(
        deduplicated, col("cut.text"), col("cut").dropFields("text"), report_as
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, scratch: ScratchStore
) -> DataFrame:
    """Return spans covering exactly the windows that also occur in an earlier document."""
    spans = scratch.store(
        "spans",
        arrays.map_text_batches(
            texts, partial(_extract_spans, window=window), _SPAN_SCHEMA
        ),
    )
    anchors = spans.groupBy("anchor").agg(
        count("*").alias("count"),
        (F.min("doc") < F.max("doc")).alias("shared"),
        (F.min("content") < F.max("content")).alias("varied"),
    )
    anchors = scratch.store("anchors", anchors.filter("shared").drop("shared"))
    candidates = scratch.store(
        "shared", join_key_counts(spans, anchors, ["anchor"]).drop("count")
    )
    scratch.discard("spans", "anchors")

    flagged_spans = scratch.store("judged", _flag_duplicate_spans(candidates, scratch))
    scratch.discard("shared", "firsts")

    unresolved = flagged_spans.filter(col("varied") & ~col("repeated")).groupBy(
        *ROW_KEY
    )
    spans_to_expand = unresolved.agg(
        collect_set(struct("anchor", "start", "windows")).alias("spans")
    )
    texts_with_spans = join_on_row_key(
        texts, scratch.store("wanted", spans_to_expand), "inner"
    )
    windows = arrays.map_text_batches(
        texts_with_spans, partial(_expand_spans_to_windows, window=window), _SPAN_SCHEMA
    )
    flagged_windows = _flag_duplicate_spans(scratch.store("windows", windows), scratch)
    output_columns = [*ROW_KEY, "start", "windows"]
    return (
        flagged_spans.filter("repeated")
        .select(output_columns)
        .union(flagged_windows.filter("repeated").select(output_columns))
    )


def _flag_duplicate_spans(spans: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Add a ``repeated`` flag for spans that also occur in an earlier document."""
    join_keys = ["anchor", "content"]
    first_seen = spans.groupBy(join_keys).agg(
        count("*").alias("count"), F.min("doc").alias("first")
    )
    first_seen = scratch.store("firsts", first_seen.filter(col("count") > 1))
    is_duplicate = coalesce(col("first") < col("doc"), lit(False))
    return join_key_counts(spans, first_seen, join_keys, "left").select(
        *spans.columns, is_duplicate.alias("repeated")
    )


def _extract_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Extract all spans from a batch of texts."""
    words = arrays.split_words(batch["text"])
    tokens = arrays.hash_strings(words.strings)
    rolling_hash = arrays.RollingHash(tokens)
    row_indices, starts = words.windows(window)
    offsets = words.bounds[row_indices] + starts
    anchors = find_window_anchors(tokens, rolling_hash, window)[offsets]
    run_starts, window_counts = arrays.find_runs(row_indices, anchors)
    content_hashes = rolling_hash.between(
        offsets[run_starts], offsets[run_starts] + window_counts + window - 1
    )
    return _build_span_batch(
        batch,
        row_indices[run_starts],
        anchors[run_starts],
        content_hashes,
        starts[run_starts],
        window_counts,
    )


def _expand_spans_to_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Expand ``spans`` to one row per window, merging consecutive identical windows."""
    words = arrays.split_words(batch["text"])
    rolling_hash = arrays.RollingHash(arrays.hash_strings(words.strings))
    row_indices, anchors, starts, window_counts = _flatten_struct_lists(batch["spans"])
    span_indices, window_indices = arrays.ragged_indices(window_counts)
    row_indices, anchors, starts = (
        row_indices[span_indices],
        anchors[span_indices],
        starts[span_indices] + window_indices,
    )
    offsets = words.bounds[row_indices] + starts
    content_hashes = rolling_hash.between(offsets, offsets + window)
    run_starts, window_counts = arrays.find_runs(span_indices, content_hashes)
    return _build_span_batch(
        batch,
        *(c[run_starts] for c in (row_indices, anchors, content_hashes, starts)),
        window_counts
    )


def _build_span_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    anchors: np.ndarray,
    content_hashes: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> pa.RecordBatch:
    span_columns = {
        "anchor": anchors.view(np.int64),
        "content": content_hashes.view(np.int64),
        "start": starts.astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in ROW_KEY} | span_columns
    )


def _flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into their parent row indices, followed by one array per field."""
    row_indices, _ = arrays.ragged_indices(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return [row_indices, *(field.to_numpy() for field in lists.flatten().flatten())]


def _apply_removals(text: Column, removals: Column) -> Column:
    @arrow_udf(_REMOVAL_RESULT_SCHEMA)
    def remove_words(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        chunks = arrays.slice_by_size(pc.binary_length(texts))
        return pa.concat_arrays(
            [_remove_word_ranges(texts[chunk], ranges[chunk]) for chunk in chunks]
        )

    return remove_words(text, removals)


def _remove_word_ranges(texts: pa.Array, ranges: pa.ListArray) -> pa.StructArray:
    """Remove the given word ranges from each text. Ranges may overlap."""
    words = arrays.split_words(texts)
    row_indices, starts, ends = _flatten_struct_lists(ranges)
    start_counts, end_counts = (
        np.bincount(
            words.bounds[row_indices] + positions, minlength=len(words.strings) + 1
        )
        for positions in (starts, ends)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    kept_offsets = arrays.counts_to_offsets(keep_mask)[words.bounds]
    kept_words = pa.ListArray.from_arrays(kept_offsets, words.strings.filter(keep_mask))
    n_words = np.diff(words.bounds)
    n_removed = n_words - np.diff(kept_offsets)
    cleaned_texts = pc.if_else(
        n_removed > 0, pc.binary_join(kept_words, pa.scalar(" ", texts.type)), texts
    )

    row_indices, word_indices = words.windows(1)
    run_starts, run_lengths = arrays.find_runs(row_indices, keep_mask)
    run_starts, run_lengths = (
        run_starts[~keep_mask[run_starts]],
        run_lengths[~keep_mask[run_starts]],
    )
    range_bounds = [
        pa.array(word_indices[run_starts] + offset, pa.int32())
        for offset in (0, run_lengths)
    ]
    removed_ranges = pa.ListArray.from_arrays(
        np.searchsorted(run_starts, words.bounds),
        pa.StructArray.from_arrays(range_bounds, ["start", "end"]),
    )
    return pa.StructArray.from_arrays(
        [cleaned_texts, n_words, n_removed, removed_ranges],
        ["text", "n_words", "n_removed", "removed"],
    )
