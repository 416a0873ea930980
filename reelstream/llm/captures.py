"""Assemble WARC records into captures, with one nested row per page fetch.

The records of a fetch may span multiple files, and any of them may reference any other through
``WARC-Concurrent-To``. Links are resolved using ids only, so payloads are shuffled just once.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    lit,
    lower,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from reelstream.frames import broadcast_if_small
from reelstream.llm.corpus import ScratchStore, join_key_counts

_RESPONSE_TYPES = ("response", "revisit", "resource")
_COMPANION_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame, *, records_per_row: int = 1000) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``part``, ``response``, ``requests``, ``metadata``.

    Every response, revisit or resource record produces a capture, including duplicates. A request
    or metadata record is assigned to the response it references, or else to the nearest linked
    capture, with ties broken by smallest id. If no capture is reachable, it produces one with a
    null ``response``, identified by the first id it references or else by its own id. Records of
    other types are dropped.

    Nested records retain all input columns, so drop unneeded columns first. ``part`` is 0 unless
    a capture has more than ``records_per_row`` request and metadata records, in which case they
    are split across multiple rows to avoid unbounded row sizes.
    """
    scratch = ScratchStore(records.sparkSession, "captures")
    record_type = lower("record_type")
    records = records.filter(
        record_type.isin(*_RESPONSE_TYPES, *_COMPANION_TYPES)
    ).select(
        coalesce("record_id", concat_ws("#", "archive", "ordinal")).alias("id"),
        record_type.alias("kind"),
        struct("*").alias("record"),
    )
    records = scratch.store("records", records)
    is_response = col("kind").isin(*_RESPONSE_TYPES)

    companions = _assign_companion_records(records, scratch)
    num_parts = ceil(F.count("*") / records_per_row)
    part_counts = companions.groupBy("capture_id").agg(num_parts.alias("parts"))
    oversized_captures = broadcast_if_small(
        scratch.store("crowded", part_counts.filter(col("parts") > 1))
    )
    part = pmod(xxhash64("id", "record.ordinal"), coalesce("parts", lit(1))).alias(
        "part"
    )
    type_by_column = {"requests": "request", "metadata": "metadata"}
    grouped = companions.join(oversized_captures, "capture_id", "left").groupBy(
        "capture_id", part
    )
    grouped = grouped.agg(
        *(
            collect_list(when(col("kind") == record_type, col("record"))).alias(name)
            for name, record_type in type_by_column.items()
        )
    )

    responses = records.filter(is_response).select(
        col("id").alias("capture_id"),
        lit(0).alias("part"),
        col("record").alias("response"),
    )
    sorted_arrays = {
        name: array_sort(coalesce(name, array()), _compare_file_order)
        for name in type_by_column
    }
    return responses.join(grouped, ["capture_id", "part"], "full").withColumns(
        sorted_arrays
    )


def resolve_revisits(df: DataFrame) -> DataFrame:
    """Add an ``original`` struct with the row whose ``record_id`` matches this row's ``refers_to``.

    It is null if ``refers_to`` is null or the referenced record is missing. Rows with the same
    ``record_id`` are treated as duplicates. Any number of rows may reference the same original.
    """
    scratch = ScratchStore(df.sparkSession, "revisits")
    df = scratch.store(
        "rows", df.select("record_id", "refers_to", struct("*").alias("row"))
    )
    revisits = df.filter(col("refers_to").isNotNull())
    lookup = df.select(
        col("record_id").alias("refers_to"), col("row").alias("original")
    )
    originals = revisits.groupBy("refers_to").count().join(lookup, "refers_to", "left")
    originals = scratch.store("originals", originals.dropDuplicates(["refers_to"]))
    resolved = join_key_counts(
        revisits, originals, ["refers_to"], "left", by="record_id"
    )
    non_revisits = df.filter(col("refers_to").isNull())
    combined = resolved.unionByName(non_revisits, allowMissingColumns=True)
    return combined.select(
        col("row").withField("original", col("original")).alias("row")
    ).select("row.*")


def _compare_file_order(one: Column, other: Column) -> Column:
    left_key, right_key = (
        struct(record["archive"], record["ordinal"]) for record in (one, other)
    )
    return (left_key > right_key).cast("int") - (left_key < right_key).cast("int")


def _assign_companion_records(records: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Return the request and metadata records, each assigned a ``capture_id``.

    Nearly all reference their response directly and resolve in one join. Only the rest need a
    graph traversal.
    """
    is_response = col("kind").isin(*_RESPONSE_TYPES)
    responses = records.filter(is_response).select("id", col("id").alias("capture_id"))
    single_reference = when(
        size("record.concurrent_to") == 1, get("record.concurrent_to", 0)
    )
    companions = records.filter(~is_response).withColumn(
        "capture_id", coalesce(single_reference, "id")
    )
    reference_counts = companions.groupBy("capture_id").count()
    dangling = scratch.store(
        "dangling", reference_counts.join(responses, "capture_id", "left_anti")
    )
    if dangling.isEmpty():
        return companions

    matched = companions.join(dangling, "capture_id", "left_anti")
    unmatched = join_key_counts(companions, dangling, ["capture_id"], by="id").drop(
        "capture_id", "count"
    )
    unmatched = scratch.store("others", unmatched)
    frontier = responses.union(matched.select(responses.columns))
    assigned = unmatched.join(
        _find_nearest_captures(records, unmatched, frontier, scratch), "id", "left"
    )
    capture_id = coalesce("capture_id", get("record.concurrent_to", 0), "id")
    return matched.unionByName(assigned.withColumn("capture_id", capture_id))


def _find_nearest_captures(
    records: DataFrame, unmatched: DataFrame, frontier: DataFrame, scratch: ScratchStore
) -> DataFrame:
    """Map each reachable unmatched ``id`` to a ``capture_id`` by undirected breadth-first search."""
    references = records.select("id", explode("record.concurrent_to").alias("other"))
    edges = references.union(references.select("other", "id")).join(
        unmatched, "id", "left_semi"
    )
    assignments = []
    for hop in count():
        edges = scratch.store(f"links-{hop}", edges)
        neighbors = edges.join(
            frontier.withColumnRenamed("id", "other"), "other"
        ).groupBy("id")
        frontier = scratch.store(
            f"hop-{hop}", neighbors.agg(F.min("capture_id").alias("capture_id"))
        )
        assignments.append(frontier)
        if frontier.isEmpty():
            return reduce(DataFrame.union, assignments)
        edges = edges.join(frontier, "id", "left_anti")
