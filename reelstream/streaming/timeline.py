"""Event-time watermarking and late-data handling for streams whose results must be final.

The *watermark* lags the latest event time by the allowed lateness, and all results before it have
been written. A row is *late* if its arrival delay exceeds the allowed lateness, or if its file
landed so far out of order that it is behind the watermark. Late rows are routed to a separate
table. On-time rows are buffered, and whenever the watermark advances, the job's batch logic runs
over the newly finalized interval. The final output therefore equals the batch result for the
on-time rows.

The watermark is tracked here because Spark's built-in one drops late rows without identifying them.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_millis
from pyspark.sql.types import StructType

from reelstream.frames import create_empty_df
from reelstream.functions.times import (
    is_late_arrival,
    from_millis,
    timestamp_literal,
    to_millis,
)
from reelstream.operators.series import Grid
from reelstream.session import run_concurrently
from reelstream.sources import files
from reelstream.sources.tables import read_parquet, replace_table, table_path
from reelstream.streaming.stream import Stream, Until

_MILLISECOND = timedelta(milliseconds=1)
_DAWN, _END_OF_TIME = (
    to_millis(datetime(year, 1, 1, tzinfo=UTC)) for year in (1901, 9000)
)


class StreamInput(NamedTuple):
    """A landing directory, with its schema and event-time column.

    Rows matching the ``wanted`` filter stay buffered for ``reach`` after the watermark passes them.
    """

    source: str
    schema: StructType
    time: str
    wanted: Column | None = None
    reach: timedelta = timedelta(0)
    late_table: str = "late"


class _WatermarkState(NamedTuple):
    """State after a batch: each input's maximum event time and the watermark, in milliseconds."""

    batch: int
    advances: int
    newest: list[int]
    watermark: int


@dataclass(frozen=True)
class WatermarkAdvance:
    """One advance of the watermark from ``start`` to ``end``, reproduced exactly on replay.

    For each input, ``arrived`` holds this batch's on-time rows and ``buffered`` the full buffer.
    ``newest`` is the maximum event time seen so far.
    """

    stream: Stream
    number: int
    start: datetime
    end: datetime
    newest: datetime
    arrived: list[DataFrame]
    buffered: list[DataFrame]

    def passed(self, time_col: str) -> Column:
        """Return a predicate matching the timestamps finalized by this advance."""
        return (col(time_col) >= timestamp_literal(self.start)) & (
            col(time_col) < timestamp_literal(self.end)
        )

    def steps(self, grid: Grid) -> Grid:
        """Restrict a grid to the steps finalized by this advance."""
        start_ms = max(to_millis(self.start), to_millis(grid.start or self.start))
        end_ms = min(to_millis(self.end) - 1, to_millis(grid.end or self.end))
        return replace(grid, start=from_millis(start_ms), end=from_millis(end_ms))

    def carried(self, name: str, schema: StructType) -> DataFrame:
        """Load the state that the previous advance saved with :meth:`carry` (initially empty)."""
        if not self.number:
            return create_empty_df(self.stream.spark, schema)
        return read_parquet(
            self.stream.spark, table_path(self._folder(-1), name), schema
        )

    def carry(self, name: str, df: DataFrame) -> DataFrame:
        """Save a DataFrame as state for the next advance, and return the stored copy."""
        return replace_table(df, self._folder(0), name)

    def _folder(self, offset: int) -> str:
        """Return one of two alternating state directories, keeping prior state intact for replay."""
        return f"{self.stream.output}/_state/carried-{(self.number + offset) % 2}"


class WatermarkTracker:
    """Tracks a stream's watermark. With multiple inputs, the slowest input determines it."""

    def __init__(self, stream: Stream, *inputs: StreamInput):
        self._stream, self._inputs = stream, inputs
        self._clock = _WatermarkState(-1, 0, [_DAWN] * len(inputs), _DAWN)
        self._end_marker = f"{stream.output}/_state/ended"
        self._late = [
            stream.sink(i.late_table, i.schema, by_day="received_at") for i in inputs
        ]
        self._buffers = [
            stream.sink(
                f"_state/buffer-{n}", i.schema, current=partial(self._still_needed, i)
            )
            for n, i in enumerate(inputs)
        ]

    def for_each_advance(
        self, write: Callable[[WatermarkAdvance], None], every: timedelta
    ) -> None:
        """Call ``write`` when the watermark passes a multiple of ``every``, and at end of input."""
        spark = self._stream.spark
        if not files.exists(spark, self._end_marker):
            self._run(partial(self._admit, write=write, every=every, always=False))
            if self._stream.options.until is not Until.END_OF_INPUT:
                return
            files.touch(spark, self._end_marker)
        else:
            self._run(self._set_all_aside)
        self._clock = max([self._clock, *filter(None, map(self._stored_clock, (0, 1)))])
        write(self._advance_to(self._clock._replace(watermark=_END_OF_TIME), []))

    def for_each_batch(self, write: Callable[[WatermarkAdvance], None]) -> None:
        """Call ``write`` on every batch, even if the watermark is unchanged, for provisional results."""
        self._run(partial(self._admit, write=write, every=_MILLISECOND, always=True))

    def _run(self, process_batch: Callable[[list[DataFrame], int], None]) -> None:
        def split_by_input(batch_df: DataFrame, batch_id: int) -> None:
            input_dfs = [
                batch_df.filter(col("input") == n).select(i.schema.names)
                for n, i in enumerate(self._inputs)
            ]
            process_batch(input_dfs, batch_id)

        tagged_streams = [
            self._stream.arrivals(i.source, i.schema).withColumn("input", lit(n))
            for n, i in enumerate(self._inputs)
        ]
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        self._stream.for_each_batch(reduce(union, tagged_streams), split_by_input)

    def _set_all_aside(self, input_dfs: list[DataFrame], batch_id: int) -> None:
        for late_sink, df in zip(self._late, input_dfs):
            late_sink.append(batch_id, df)

    def _admit(
        self,
        input_dfs: list[DataFrame],
        batch_id: int,
        write: Callable[[WatermarkAdvance], None],
        every: timedelta,
        always: bool,
    ) -> None:
        prev_state = self._clock = (
            self._stored_clock(batch_id - 1) if batch_id else self._clock
        )
        on_time_dfs, batch_max_times = zip(
            *(self._sort_out(n, df, batch_id) for n, df in enumerate(input_dfs))
        )
        max_event_times = list(map(max, prev_state.newest, batch_max_times))
        raw_watermark = min(max_event_times) - to_millis(self._stream.options.lateness)
        watermark = max(
            prev_state.watermark, raw_watermark - raw_watermark % to_millis(every)
        )
        should_advance = always or watermark > prev_state.watermark
        new_state = _WatermarkState(
            batch_id, prev_state.advances + should_advance, max_event_times, watermark
        )
        if should_advance:
            write(self._advance_to(new_state, list(on_time_dfs)))
        files.write_json(
            self._stream.spark, self._clock_file(batch_id), new_state._asdict()
        )

    def _sort_out(
        self, input_index: int, df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, int]:
        """Write an input's late and buffered rows; return on-time rows and their max event time."""
        stream_input = self._inputs[input_index]
        behind_watermark = unix_millis(stream_input.time) < self._clock.watermark
        is_late = coalesce(
            is_late_arrival(stream_input.time, self._stream.options.lateness), lit(True)
        )
        on_time_df = df.filter(~(is_late | behind_watermark))
        filtered_df = (
            on_time_df
            if stream_input.wanted is None
            else on_time_df.filter(stream_input.wanted)
        )
        max_event_time, *_ = run_concurrently(
            self._stream.spark,
            lambda: on_time_df.agg(unix_millis(F.max(stream_input.time))).first()[0],
            lambda: self._late[input_index].append(
                batch_id, df.filter(is_late | behind_watermark)
            ),
            lambda: self._buffers[input_index].append(batch_id, filtered_df),
        )
        return on_time_df, _DAWN if max_event_time is None else max_event_time

    def _advance_to(
        self, new_state: _WatermarkState, on_time_dfs: list[DataFrame]
    ) -> WatermarkAdvance:
        times = map(
            from_millis,
            (self._clock.watermark, new_state.watermark, max(new_state.newest)),
        )
        buffered_dfs = [buffer.read() for buffer in self._buffers]
        return WatermarkAdvance(
            self._stream, self._clock.advances, *times, on_time_dfs, buffered_dfs
        )

    def _still_needed(self, stream_input: StreamInput, df: DataFrame) -> DataFrame:
        retention_cutoff = from_millis(self._clock.watermark) - stream_input.reach
        return df.filter(col(stream_input.time) >= timestamp_literal(retention_cutoff))

    def _stored_clock(self, batch_id: int) -> _WatermarkState | None:
        spark = self._stream.spark
        path = self._clock_file(batch_id)
        return (
            _WatermarkState(**files.read_json(spark, path))
            if files.exists(spark, path)
            else None
        )

    def _clock_file(self, batch_id: int) -> str:
        return f"{self._stream.output}/_state/clock-{batch_id % 2}.json"
