"""Near-duplicate detection with SimHash fingerprints and a segment-popcount embedding.

Each fingerprint is split into segments, whose popcounts are the coordinates of a point on a grid.
Flipping a bit moves the point by one step, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints. Each point is replicated to all cells
within half the maximum distance. Points that share a cell are candidate pairs, which are then
verified by exact Hamming distance.

Fingerprints are deduplicated first, so any number of exact duplicates maps to a single point.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    arrow_udf,
    bit_count,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from reelstream.functions.evaluation import evaluate_once
from reelstream.llm import arrays
from reelstream.llm.corpus import (
    ROW_KEY,
    ScratchStore,
    pack_with_row_key,
    join_key_counts,
    join_on_row_key,
)
from reelstream.llm.text import index_range, let, lower_ascii, split_on_whitespace
from reelstream.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Unrelated fingerprints share a cell with probability about 3e-11 in 32 dimensions, and 6e-7 in 16.
SEGMENTS = 32

_HASHES_PER_SLICE = 2**16


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Return each document's ``fingerprint``, ``component_id`` and ``component_size`` (row count).

    Fingerprints that differ in at most ``max_distance`` bits are connected. A connected component
    is identified by its smallest ``doc_id``, which is null only if all its ids are null. Texts
    without words get fingerprint zero and are matched like any other.
    """
    scratch = ScratchStore(documents.sparkSession, "simhash")
    fingerprints = scratch.store(
        "fingerprints",
        _compute_row_fingerprints(pack_with_row_key(documents), shingle_words),
    )
    clustered = _cluster_fingerprints(fingerprints, max_distance, segments, scratch)
    components = clustered.groupBy("component").agg(
        count("*").alias("count"),
        F.min("first")["doc_id"].alias("component_id"),
        F.sum("rows").alias("component_size"),
    )
    components = scratch.store("components", components)
    output_columns = ["fingerprint", "component_id", "component_size"]
    component_lookup = join_key_counts(
        clustered, components, ["component"], by="fingerprint"
    )
    component_lookup = scratch.store(
        "named", component_lookup.select(*output_columns, col("rows").alias("count"))
    )
    scratch.discard_all_but("fingerprints", "named")
    return join_key_counts(fingerprints, component_lookup, ["fingerprint"]).select(
        "doc_id", *output_columns
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`find_near_duplicates` component.

    If several rows share that id, exactly one is chosen deterministically.
    """
    rows = pack_with_row_key(documents)
    scratch = ScratchStore(documents.sparkSession, "simhash")
    clustered = _cluster_fingerprints(
        _compute_row_fingerprints(rows, shingle_words), max_distance, segments, scratch
    )
    representatives = clustered.groupBy("component").agg(F.min("first").alias("first"))
    representatives = scratch.store(
        "firsts", representatives.select("first.doc", "first.version")
    )
    scratch.discard_all_but("firsts")

    # Each task deduplicates its rows before the shuffle, which the join then reuses.
    # Spark would push a semi join below that step and send all duplicates of a row to one task.
    other_columns = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy(ROW_KEY).orderBy(xxhash64(other_columns))
    )
    deduplicated = rows.withColumn("copy", row_number).filter(col("copy") == 1)
    return join_on_row_key(deduplicated, representatives, "inner").select("row.*")


def with_fingerprints(
    texts: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Replace ``text`` with its SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A-Z are lowercased
    and duplicate shingles count each time. A text with too few words is treated as one shingle.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return xxhash64(concat_ws(" ", F.slice(words, start + 1, shingle_words)))

        n_shingles = greatest(
            size(words) - shingle_words + 1, least(size(words), lit(1))
        )
        return transform(index_range(n_shingles), hash_shingle_at)

    @arrow_udf("bigint")
    def majority_bits(hash_lists: pa.Array) -> pa.Array:
        chunks = arrays.slice_by_size(
            pc.list_value_length(hash_lists), _HASHES_PER_SLICE
        )
        return pa.array(
            np.concatenate([_majority_bits(hash_lists[chunk]) for chunk in chunks])
        )

    words = split_on_whitespace(lower_ascii(col("text")))
    # Spark can fail to plan a Python UDF whose argument contains a lambda, so pass a plain column.
    hashed = texts.select("*", evaluate_once(hashes=let(words, hash_shingles)))
    return hashed.withColumn("fingerprint", majority_bits("hashes")).drop(
        "text", "hashes"
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    *,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Return the distinct ``fingerprint`` pairs ``a < b`` within Hamming distance ``max_distance``.

    The number of cells per point grows as ``segments`` to the power of half the distance, so
    use fewer segments for larger distances.
    """
    if segments not in (2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segments must be 2, 4, 8, 16 or 32, and the distance at least 0"
        )
    left = _explode_neighbour_cells(
        fingerprints, (max_distance + 1) // 2, segments
    ).toDF("a", "cell")
    right = _explode_neighbour_cells(fingerprints, max_distance // 2, segments).toDF(
        "b", "cell"
    )
    a, b = col("a"), col("b")
    # Spark estimates an exploded table's size from its input, so might broadcast it without the hint.
    candidates = left.join(right.hint("merge"), "cell")
    verified = candidates.filter((a < b) & (bit_count(a.bitwiseXOR(b)) <= max_distance))
    return verified.select(a, b).distinct()


def _compute_row_fingerprints(rows: DataFrame, shingle_words: int) -> DataFrame:
    return with_fingerprints(
        rows.select(*ROW_KEY, "row.doc_id", "row.text"), shingle_words
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, segments: int, scratch: ScratchStore
) -> DataFrame:
    """Return each distinct fingerprint with its row count, first row and connected component."""
    points = fingerprints.groupBy("fingerprint").agg(
        count("*").alias("rows"), F.min(struct(*ROW_KEY, "doc_id")).alias("first")
    )
    points = scratch.store("points", points)

    edges = find_hamming_pairs(points, max_distance=max_distance, segments=segments)
    edges = scratch.store("links", edges)
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clustered = points.join(labels, "fingerprint", "left")
    clustered = clustered.withColumn("component", coalesce("component", "fingerprint"))
    return scratch.store("placed", clustered)


def _explode_neighbour_cells(
    fingerprints: DataFrame, radius: int, segments: int
) -> DataFrame:
    """Explode each fingerprint into the grid cells within a Manhattan ``radius`` of its point.

    A cell is encoded as an integer with one digit per segment popcount.
    """
    segment_bits = 64 // segments
    strides = [
        lit((segment_bits + 1) ** segment).cast("bigint") for segment in range(segments)
    ]
    point = sum(
        bit_count(
            shiftrightunsigned("fingerprint", segment_bits * i).bitwiseAND(
                2**segment_bits - 1
            )
        )
        * stride
        for i, stride in enumerate(strides)
    )
    cell = col("cell")

    def get_axis_neighbours(stride: Column) -> Column:
        popcount = call_function("div", cell, stride) % (segment_bits + 1)
        return array(
            when(popcount > 0, cell - stride),
            when(popcount < segment_bits, cell + stride),
        )

    neighbours = array_compact(flatten(transform(array(strides), get_axis_neighbours)))
    cells = fingerprints.select("fingerprint", point.alias("cell"))
    for step in range(radius):
        cells = cells.withColumn("cell", explode(array_append(neighbours, cell)))
        cells = cells.distinct() if step else cells
    return cells


def _majority_bits(hash_lists: pa.ListArray) -> np.ndarray:
    counts = pc.list_value_length(hash_lists).to_numpy()
    row_indices, _ = arrays.ragged_indices(counts)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(256 * row_indices + byte, minlength=256 * len(hash_lists)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hash_lists.flatten().to_numpy().view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > counts[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view(np.int64).ravel()
