"""Benchmark decontamination: find documents that contain a test item, verbatim or edited.

1. Scan the corpus once, keeping n-grams that pass a Bloom filter of the benchmark n-grams. The
   filter's size is capped, and its false positives are dropped by the next join.
2. Use every matching n-gram as a seed. Seeds that occur in the same set of items are grouped into
   a passage, which is looked up once.
3. Join documents to items on passage. A document with two seeds from an item is a candidate.
4. Verify candidates with Smith-Waterman alignment of the words around the seeds.

Corpus counts are only used to salt joins, so a document's result never depends on other documents.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    flatten,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelstream.frames import broadcast_if_small
from reelstream.llm import arrays
from reelstream.llm.alignment import MATCH, Tokenizer, align_near_seeds
from reelstream.llm.corpus import (
    ROW_KEY,
    ScratchStore,
    pack_with_row_key,
    join_key_counts,
    join_on_row_key,
)

_MAX_FILTER_SLOTS = 2**22
_NGRAM_SCHEMA = "gram bigint, position int"
_ALIGNMENT_SCHEMA = "doc bigint, version bigint, item_id bigint, item_words int, score int, start int, end int"


@dataclass(frozen=True)
class MatchConfig:
    """Seed length and match thresholds.

    Every n-gram of ``seed_words`` words is a seed, regardless of document or item frequency.

    A match must score at least ``min_similarity`` of the item's maximum score; 0.5 allows a third
    of the words to be substituted. Measured in matched words, this threshold has a floor of
    ``min_words`` (or the item length, if shorter) and is capped at ``enough_words`` so that
    excerpts also match.

    N-grams shared by more than ``template_above`` items are treated as an item's template (such as
    an instruction) if they cover less than ``min_similarity`` of its words. A template is not an
    excerpt, so the cap only applies to documents with two of the item's non-template seeds.
    """

    seed_words: int = 3
    template_above: int = 20
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def words_needed(self, item_words: Column, allow_excerpts: Column) -> Column:
        """Return the minimum alignment score for a match, expressed in matched words."""
        threshold = ceil(self.min_similarity * item_words)
        threshold = least(threshold, when(allow_excerpts, self.enough_words))
        return greatest(threshold, least(item_words, lit(self.min_words)))


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, *, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag and its ``matches``, most similar first.

    Each match has the ``item_id``, the alignment ``score``, its fraction of the item's maximum
    score (``similarity``), and zero-based ``start`` and ``end`` character offsets into the text.
    Items are deduplicated by text, keeping the smallest id. Items that are null or shorter than a
    seed never match, and null or empty documents are never flagged.
    """
    packed = pack_with_row_key(documents)
    sort_key = struct(-col("similarity"), "item_id")
    match = struct("item_id", "score", "similarity", "start", "end")
    ranked = sort_array(collect_list(struct(sort_key, match.alias("match"))))
    matches = _find_benchmark_matches(packed, benchmark, matching)
    matches_by_doc = matches.groupBy(ROW_KEY).agg(ranked["match"].alias("matches"))
    matches_by_doc = ScratchStore(packed.sparkSession, "contamination").store(
        "matches", matches_by_doc
    )
    return join_on_row_key(packed, matches_by_doc).select(
        "row.doc_id",
        col("matches").isNotNull().alias("contaminated"),
        coalesce("matches", array()).alias("matches"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`detect_contamination` flags and return the rest unchanged."""
    packed = pack_with_row_key(documents)
    contaminated_keys = _find_benchmark_matches(packed, benchmark, matching).select(
        ROW_KEY
    )
    return packed.join(
        broadcast_if_small(contaminated_keys), ROW_KEY, "left_anti"
    ).select("row.*")


def _find_benchmark_matches(
    packed: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Materialize the best alignment of each document-item pair that meets the score threshold."""
    scratch = ScratchStore(packed.sparkSession, "decontamination")
    tokenizer = Tokenizer()
    extract_ngrams = partial(
        _extract_ngrams, tokenizer=tokenizer, size=matching.seed_words
    )
    texts = packed.select(*ROW_KEY, make_valid_utf8("row.text").alias("text"))
    items = benchmark.groupBy(make_valid_utf8("text").alias("text")).agg(
        F.min("item_id").cast("bigint").alias("item_id")
    )
    items = scratch.store("items", items.withColumn("item", xxhash64("text")))
    item_ngrams = arrays.map_text_batches(
        items.select("item", "text"), extract_ngrams, f"item bigint, {_NGRAM_SCHEMA}"
    )
    item_ngrams = scratch.store("item-grams", item_ngrams)

    probe = partial(extract_ngrams, bloom=_build_bloom_filter(item_ngrams))
    hits = arrays.map_text_batches(
        texts, probe, f"doc bigint, version bigint, {_NGRAM_SCHEMA}"
    )
    hits = scratch.store("hits", hits)
    candidates = scratch.store(
        "candidates", _find_candidate_pairs(item_ngrams, hits, matching, scratch)
    )
    scratch.discard("hits", "held")

    candidate_items = scratch.store(
        "wanted", items.join(candidates.groupBy("item").count(), "item")
    )
    items_by_doc = join_key_counts(candidates, candidate_items, ["item"]).groupBy(
        ROW_KEY
    )
    item_struct = struct("item_id", "text", "seeds", "words_needed")
    items_by_doc = items_by_doc.agg(collect_list(item_struct).alias("items"))
    candidate_docs = texts.join(
        broadcast_if_small(scratch.store("listed", items_by_doc)), ROW_KEY
    )
    schema = to_arrow_schema(StructType.fromDDL(_ALIGNMENT_SCHEMA))
    align = partial(_align_batch, tokenizer=tokenizer, schema=schema)
    similarity = col("score") / (MATCH * col("item_words"))
    matches = arrays.map_text_batches(
        candidate_docs, align, _ALIGNMENT_SCHEMA
    ).withColumn("similarity", similarity)
    matches = scratch.store("copies", matches.distinct())
    scratch.discard_all_but("copies")
    return matches


def _find_candidate_pairs(
    item_ngrams: DataFrame,
    hits: DataFrame,
    matching: MatchConfig,
    scratch: ScratchStore,
) -> DataFrame:
    """Return document-item pairs to align, with seed positions (``seeds``) and ``words_needed``."""
    items_by_ngram = item_ngrams.select("gram", "item").distinct().groupBy("gram")
    is_shared = count("*") > matching.template_above
    ngrams = items_by_ngram.agg(
        bit_xor("item").alias("passage"), is_shared.alias("shared")
    )
    ngrams = scratch.store("grams", ngrams)
    seeds = scratch.store("seeds", ngrams.join(hits.groupBy("gram").count(), "gram"))
    doc_passages = join_key_counts(hits, seeds, ["gram"]).groupBy(*ROW_KEY, "passage")
    doc_passages = doc_passages.agg(
        collect_set("position").alias("seeds"),
        F.size(collect_set("gram")).alias("found"),
    )
    doc_passages = scratch.store("held", doc_passages)

    item_passages = _get_item_passages(item_ngrams.join(ngrams, "gram"), matching)
    item_passages = scratch.store(
        "members",
        item_passages.join(doc_passages.groupBy("passage").count(), "passage"),
    )
    min_seeds = least(F.max("distinct_grams"), lit(2))
    allow_excerpts = (
        F.sum(when(col("template"), 0).otherwise(col("found"))) >= min_seeds
    )
    pairs = join_key_counts(doc_passages, item_passages, ["passage"]).groupBy(
        *ROW_KEY, "item"
    )
    pairs = pairs.agg(
        sort_array(flatten(collect_list("seeds"))).alias("seeds"),
        matching.words_needed(F.max("item_words"), allow_excerpts).alias(
            "words_needed"
        ),
        (F.sum("found") >= min_seeds).alias("promising"),
    )
    return pairs.where("promising").drop("promising")


def _get_item_passages(item_ngrams: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return each item's passages with a ``template`` flag and the item's word and n-gram counts."""
    item_window = Window.partitionBy("item")
    ngram_size = matching.seed_words
    position = col("position")
    is_shared = col("shared")
    preceding_window = item_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    gap = position - F.max(when(is_shared, position)).over(preceding_window)
    coverage = item_ngrams.select(
        "*",
        when(is_shared, least(gap, lit(ngram_size))).otherwise(0).alias("covers"),
        dense_rank().over(item_window.orderBy("gram")).alias("rank"),
    )
    item_words = F.max(position).over(item_window) + ngram_size
    has_low_shared_coverage = (
        F.sum("covers").over(item_window) < matching.min_similarity * item_words
    )
    return coverage.select(
        "passage",
        "item",
        (is_shared & has_low_shared_coverage).alias("template"),
        item_words.alias("item_words"),
        F.max("rank").over(item_window).alias("distinct_grams"),
    ).distinct()


def _build_bloom_filter(ngrams: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of at most 32 MB. Each n-gram sets four bits of one 64-bit slot."""

    @arrow_udf("bigint")
    def compute_bit_masks(hashes: pa.Array) -> pa.Array:
        return pa.array(_bloom_bit_masks(hashes.to_numpy()))

    slots = np.zeros(
        min(2 ** (2 * ngrams.count()).bit_length(), _MAX_FILTER_SLOTS), np.int64
    )
    slot = col("gram").bitwiseAND(len(slots) - 1).alias("slot")
    entries = ngrams.select(slot, compute_bit_masks("gram").alias("bits"))
    slot_masks = entries.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return slots


def _bloom_bit_masks(ngrams: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [1 << (ngrams >> shift & 63) for shift in (32, 38, 44, 50)]
    )


def _extract_ngrams(
    batch: pa.RecordBatch,
    tokenizer: Tokenizer,
    size: int,
    bloom: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Return one row per n-gram, keeping only those that pass the Bloom filter if one is given."""
    tokens = tokenizer(batch["text"].to_pylist())
    row_indices, positions = arrays.ragged_indices(
        np.maximum(np.diff(tokens.bounds) - size + 1, 0)
    )
    starts = tokens.bounds[row_indices] + positions
    ngrams = (
        arrays.RollingHash(tokens.hashes).between(starts, starts + size).view(np.int64)
    )
    if bloom is not None:
        masks = _bloom_bit_masks(ngrams)
        hits = np.flatnonzero(bloom[ngrams & len(bloom) - 1] & masks == masks)
        row_indices = row_indices[hits]
        positions = positions[hits]
        ngrams = ngrams[hits]
    result = (
        batch.drop_columns("text")
        .take(row_indices)
        .append_column("gram", pa.array(ngrams))
    )
    return result.append_column("position", pa.array(positions, pa.int32()))


def _align_batch(
    batch: pa.RecordBatch, tokenizer: Tokenizer, schema: pa.Schema
) -> pa.RecordBatch:
    """Align each text with its candidate ``items``, keeping alignments that meet ``words_needed``.

    Words absent from the text cannot match, so items that differ only in those words share a
    cached alignment. Items with too few words in common with the text are skipped.
    """
    matches = []
    for row in batch.to_pylist():
        tokens = tokenizer([row["text"], *(item["text"] for item in row["items"])])
        in_document = np.isin(tokens.hashes, tokens.hashes[: tokens.bounds[1]])
        _, *overlap_counts = np.diff(
            arrays.counts_to_offsets(in_document)[tokens.bounds]
        )
        doc_hashes, *hashes_by_item = np.split(
            np.where(in_document, tokens.hashes, 0), tokens.bounds[1:-1]
        )
        alignment_cache = {}
        for item, item_hashes, overlap_count in zip(
            row["items"], hashes_by_item, overlap_counts
        ):
            if overlap_count < item["words_needed"]:
                continue
            if (key := (item_hashes.tobytes(), *item["seeds"])) not in alignment_cache:
                alignment_cache[key] = align_near_seeds(
                    item_hashes, doc_hashes, np.array(item["seeds"])
                )
            score, start, end = alignment_cache[key]
            if score < MATCH * item["words_needed"]:
                continue
            span = int(tokens.starts[start]), int(tokens.ends[end - 1])
            matches.append(
                (
                    row["doc"],
                    row["version"],
                    item["item_id"],
                    len(item_hashes),
                    score,
                    *span,
                )
            )
    return pa.record_batch(
        [[row[i] for row in matches] for i in range(len(schema))], schema=schema
    )
