"""Streaming jobs that update catalogue tables from incoming records and ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.types import StructType

from reelstream import schemas
from reelstream.frames import cached, create_empty_df, semi_join_keys, filter_new_rows
from reelstream.operators.records import check_records, rejected_records, typed_rows
from reelstream.plans.catalogue import layouts
from reelstream.sources import files
from reelstream.sources.tables import Tables, read_table, replace_table
from reelstream.streaming.sinks import keep_latest_by_key
from reelstream.streaming.stream import UNTIL_STOPPED, Stream, StreamOptions


def load_credits(
    spark: SparkSession,
    source: str,
    tables: Tables,
    output: str,
    options: StreamOptions = UNTIL_STOPPED,
) -> DataFrame:
    """Insert incoming credits records with new ids into a copy of the existing credits table.

    Returns the target table, in which ``record_no`` is null for pre-existing rows.
    """
    layout = layouts.CREDITS
    stream = Stream(spark, output, options)
    if not files.exists(spark, seed_marker := f"{output}/_state/seeded"):
        existing_df = read_table(spark, tables, layout.table)
        seed_df = existing_df.withColumn("record_no", lit(None).cast("long"))
        replace_table(seed_df, output, layout.table)
        files.touch(spark, seed_marker)
    output_schema = StructType(list(layout.schema)).add("record_no", "long")
    target_sink = stream.sink(layout.table, output_schema)
    rejected_df = rejected_records(
        check_records(create_empty_df(spark, schemas.RECORDS), layout), layout
    )
    quarantine_sink = stream.sink(f"quarantine/{layout.table}", rejected_df.schema)

    def insert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(check_records(batch_df, layout)) as checked_df:
            quarantine_sink.append(batch_id, rejected_records(checked_df, layout))
            valid_df = typed_rows(checked_df, layout).select(output_schema.names)
            target_sink.append(
                batch_id, filter_new_rows(valid_df, target_sink.read(), ["id"])
            )

    stream.for_each_batch(stream.arrivals(source, schemas.RECORDS), insert_batch)
    return target_sink.read()


def movie_rating_totals(
    spark: SparkSession,
    source: str,
    tables: Tables,
    output: str,
    options: StreamOptions = UNTIL_STOPPED,
) -> DataFrame:
    """Maintain the rating count, mean rating and latest rating time for each catalogue movie.

    Totals are held in Spark's checkpointed state, one entry per movie, so a batch is never counted
    twice. Each batch appends a row per updated movie; the row with the highest count is current.
    """
    stream = Stream(spark, output, options)
    totals_df = (
        stream.arrivals(source, schemas.RATINGS)
        .dropna(subset=["movieid", "rating"])
        .groupBy(col("movieid").alias("id"))
        .agg(
            count("*").alias("rating_count"),
            avg("rating").alias("avg_user_rating"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )

    def read_titles() -> DataFrame:
        return read_table(spark, tables, "movies_metadata").select("id", "title")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only when a partition is fully consumed. A join may short-circuit,
        # but computing the size of the key set forces a full read.
        with cached(batch_df) as updates_df:
            sink.append(
                batch_id,
                semi_join_keys(read_titles(), updates_df.select("id")).join(
                    updates_df, "id"
                ),
            )

    output_schema = read_titles().join(totals_df, "id").schema
    sink = stream.sink(
        "rating_totals",
        output_schema,
        current=keep_latest_by_key(["id"], "rating_count"),
    )
    stream.for_each_batch(totals_df, upsert_batch, mode="update")
    return sink.read()
