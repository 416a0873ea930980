"""Read CSV files with headers as numbered records, in parallel even with multiline fields.

Spark's CSV reader assigns an entire multiline file to one task and exposes neither a record's
position nor its raw text, which keep-first deduplication and the quarantine need. This module
reads files as splittable text instead. A line terminates a record unless it ends inside a quoted
field, which for a given line depends only on its starting quote state. The first scan reduces
each split locally to one summary row covering both start states. These summaries determine each
split's actual start state, and the second scan assigns a record number to each line.

A path is either a single file or a folder of files with the same header, read in name order.
"""

import csv
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    lead,
    lit,
    pmod,
    raise_error,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelstream.frames import repartition_for_compute
from reelstream.sources.tables import materialize

Batches = Iterator[pa.RecordBatch]

# A quoted field that exceeds this size is treated as corrupt input.
MAX_RECORD_BYTES = 2**28

# One column per starting quote state: 1 if the line or split then ends inside quotes.
_START_STATES = ("from_outside", "from_inside")
_SPLIT_SUMMARY_SCHEMA = (
    "split bigint, file string, offset bigint, bytes bigint, from_outside bigint, "
    "from_inside bigint, ends_from_outside bigint, ends_from_inside bigint"
)
_NUMBERED_LINE_SCHEMA = "record_no bigint, offset bigint, line bigint, text string"

# Only a quote at the start of a field opens a quoted field; elsewhere it is a literal character.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_ALL_QUOTES_CLOSED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the field names from the header line."""
    header_row = _read_lines(spark, path).filter(col("offset") == 0).first()
    if header_row is None:
        raise ValueError(f"{path} has no header line")
    return next(csv.reader(header_row["text"].splitlines()), [])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty records after the header as ``record_no`` (file order) and ``record``.

    The first scan runs eagerly, so this call fails if a file is unreadable, ends inside a quoted
    field, or has a quoted field exceeding ``MAX_RECORD_BYTES``. The text is shuffled once, by
    ``record_no``, so a downstream join on that column needs no additional shuffle.
    """
    summarize_splits, assign_record_numbers = _make_split_readers()
    lines = _read_lines(spark, path)
    split_summaries = lines.drop("text").mapInArrow(
        summarize_splits, _SPLIT_SUMMARY_SCHEMA
    )
    # Small enough to broadcast: three numbers per input split, under a million rows for 100 TB.
    split_starts = broadcast(
        materialize(_compute_split_starts(split_summaries), "csv-splits")
    )
    numbered_lines = lines.drop("file", "bytes").join(split_starts, "split", "left")
    numbered_lines = numbered_lines.mapInArrow(
        assign_record_numbers, _NUMBERED_LINE_SCHEMA
    )
    record_lines = sort_array(collect_list(struct("offset", "line", "text")))
    return (
        repartition_for_compute(numbered_lines, "record_no")
        .groupBy("record_no")
        .agg(
            regexp_replace(array_join(record_lines["text"], "\n"), r"\r\z", "").alias(
                "record"
            )
        )
        .filter(col("record") != "")
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    text = col("value")
    metadata_fields = ["file_path", "file_block_start", "file_block_length"]
    file, offset, length = (col(f"_metadata.{name}") for name in metadata_fields)

    def ends_in_quotes(prefix: str) -> Column:
        has_open_quote = ~concat(lit(prefix), text).rlike(_ALL_QUOTES_CLOSED)
        return (
            when(text.contains('"'), has_open_quote)
            .otherwise(bool(prefix))
            .cast("tinyint")
        )

    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        xxhash64(file, offset, length).alias("split"),
        file.alias("file"),
        offset.alias("offset"),
        length.alias("bytes"),
        ends_in_quotes("").alias("from_outside"),
        ends_in_quotes('"').alias("from_inside"),
        text.alias("text"),
    )


def _make_split_readers() -> (
    tuple[Callable[[Batches], Batches], Callable[[Batches], Batches]]
):
    """Build each scan's ``mapInArrow`` function as a closure, so workers don't need this package."""

    def group_by_split(batches: Batches) -> Iterator[Batches]:
        def slice_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
            for batch in filter(len, batches):
                split_ids = batch["split"].to_numpy()
                boundaries = np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1
                for start, end in pairwise([0, *boundaries, len(batch)]):
                    yield split_ids[start], batch[start:end]

        return (
            map(itemgetter(1), group)
            for _, group in groupby(slice_batches(), itemgetter(0))
        )

    def compute_end_states(lines: pa.RecordBatch, start_state: int) -> np.ndarray:
        outside, inside = (lines[name].to_numpy() for name in _START_STATES)
        flips = np.cumsum(outside > inside)
        last_reset_index = np.maximum.accumulate(
            np.where(outside == inside, np.arange(len(lines)), -1)
        )
        return (flips + np.append(outside - flips, start_state)[last_reset_index]) % 2

    def summarize_splits(batches: Batches) -> Batches:
        for split in group_by_split(batches):
            states, record_counts = [0, 1], [0, 0]
            for lines in split:
                for i, end_states in enumerate(
                    [compute_end_states(lines, state) for state in states]
                ):
                    states[i], record_counts[i] = (
                        end_states[-1],
                        record_counts[i] + (end_states == 0).sum(),
                    )
            metadata = lines[:1].drop_columns(list(_START_STATES))
            names = [
                *metadata.column_names,
                *_START_STATES,
                *(f"ends_{name}" for name in _START_STATES),
            ]
            yield pa.record_batch(
                [*metadata.columns, *([value] for value in states + record_counts)],
                names,
            )

    def assign_record_numbers(batches: Batches) -> Batches:
        for split in group_by_split(batches):
            line_count = 0
            for lines in split:
                if not line_count:
                    state, record_count = (
                        lines[name][0].as_py() for name in ("state", "records_before")
                    )
                if state is None:
                    raise RuntimeError(
                        "the files were split in another way than a moment ago"
                    )
                end_states = compute_end_states(lines, state)
                positions = line_count + np.arange(len(lines))
                record_totals = record_count + np.cumsum(end_states == 0)
                columns = {
                    "record_no": record_totals - (end_states == 0),
                    "offset": lines["offset"],
                }
                rows = pa.record_batch(
                    columns | {"line": positions, "text": lines["text"]}
                )
                yield (
                    rows[1:] if line_count == lines["offset"][0].as_py() == 0 else rows
                )
                state = end_states[-1]
                record_count = record_totals[-1]
                line_count = line_count + len(lines)

    return summarize_splits, assign_record_numbers


def _compute_split_starts(split_summaries: DataFrame) -> DataFrame:
    """Compute each split's start ``state`` (1 if inside quotes) and count of preceding records.

    The window functions here process one row per input split, not per line.
    """
    file_window = Window.partitionBy("file").orderBy("offset")
    file = col("file")
    record_count = when(col("state") == 1, col("ends_from_inside"))
    record_count = record_count.otherwise(col("ends_from_outside"))
    records_before = (
        F.sum(record_count).over(Window.orderBy("file", "offset")) - record_count
    )
    open_record_bytes = F.sum(when(record_count == 0, col("bytes"))).over(
        Window.partitionBy("records_before")
    )
    error_message = coalesce(
        when(col("is_last") & (col("closing") == 1), " ends inside a quoted field"),
        when(
            open_record_bytes > MAX_RECORD_BYTES, " has a quoted field that is too long"
        ),
    )
    raise_if_invalid = when(
        col("problem").isNotNull(), raise_error(concat(file, "problem"))
    )
    return (
        _with_closing_state(split_summaries, file_window)
        .withColumn("state", lag("closing", default=0).over(file_window))
        .withColumn("is_last", lead("offset").over(file_window).isNull())
        .withColumn("records_before", records_before)
        .withColumn("problem", error_message)
        .select(
            "split",
            raise_if_invalid.otherwise(col("state")).alias("state"),
            "records_before",
        )
    )


def _with_closing_state(split_summaries: DataFrame, order: WindowSpec) -> DataFrame:
    """Add ``closing``: 1 if a split ends inside quotes, assuming the first starts outside them.

    Each split preserves the quote state, flips it, or resets it to a fixed value. The end state
    is therefore the value of the last reset, inverted once for each subsequent flip.
    """
    outside, inside = map(col, _START_STATES)
    reset_baseline = last(
        when(outside == inside, outside - col("flips")), ignorenulls=True
    )
    closing_state = pmod(col("flips") + zeroifnull(reset_baseline.over(order)), 2)
    flips = count_if(outside > inside).over(order)
    return split_summaries.withColumn("flips", flips).withColumn(
        "closing", closing_state
    )
