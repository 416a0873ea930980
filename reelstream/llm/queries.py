"""Queries that run each operator on a full stored table with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality).
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    crc32,
    get,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    zeroifnull,
)

from reelstream.llm import (
    captures,
    decontamination,
    licenses,
    pieces,
    quality_model,
    quality_rules,
    repeats,
    simhash,
    surrogates,
    url_filter,
    warc_records,
    warc_writer,
)
from reelstream.llm.corpus import read_input
from reelstream.llm.text import WHITESPACE_PATTERN, null_to_empty
from reelstream.sources.files import resolve_output_folder
from reelstream.sources.tables import Tables

# Spark redacts settings with "secret" in their names from its logs.
SURROGATE_KEY_SETTING = "spark.reelstream.surrogates.secret"

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

_DEFAULT_SURROGATE_KEY = "reelstream"
_NUM_FOLDS = 5


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key, or a public default that keeps trial runs reproducible."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is unset: using a public key", SURROGATE_KEY_SETTING
    )
    return _DEFAULT_SURROGATE_KEY


def pseudonymized_texts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's pseudonymized text, with the count and kinds of PII replaced."""
    documents = read_input(spark, tables, "documents")
    pseudonymized = surrogates.replace_personal_data(
        documents, get_surrogate_key(spark), report_as="edits"
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        size("edits").cast("bigint").alias("n_replaced"),
        array_join(sort_array(array_distinct("edits.kind")), ",").alias("kinds"),
    )


def url_verdicts(
    spark: SparkSession, tables: Tables, *, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a tree model fit on weak labels."""
    pages = read_input(spark, tables, "pages")
    model = url_filter.fit_url_model(url_filter.generate_weak_labels(pages, rules))
    return url_filter.classify_urls(pages, rules, model)


def archived_pages(
    spark: SparkSession, tables: Tables, *, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``<output>/archives`` and summarize the records read back."""
    folder = f"{resolve_output_folder(spark, output, 'warc')}/archives"
    warc_writer.write_archives(read_input(spark, tables, "pages"), folder)
    records = warc_records.read_records(spark, folder).drop(
        "payload", "warc_head", "http_head"
    )
    page_captures = captures.assemble_captures(records).select(
        get("metadata", 0)["fields"][warc_writer.PAGE_ID_FIELD]
        .cast("bigint")
        .alias("page_id"),
        "response.record_id",
        "response.record_type",
        "response.refers_to",
        "response.payload_bytes",
        "response.payload_sha1",
        get("requests", 0)["target_uri"].alias("requested_uri"),
    )
    return captures.resolve_revisits(
        page_captures.filter(col("record_id").isNotNull())
    ).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        coalesce("original.payload_sha1", "payload_sha1").alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "requested_uri",
    )


def repeated_passages(spark: SparkSession, tables: Tables) -> DataFrame:
    """Deduplicate 50-word passages and return each document's word counts and output text hash."""
    deduplicated = repeats.remove_duplicate_passages(
        read_input(spark, tables, "documents"), report_as="cut"
    )
    normalized_text = trim(
        regexp_replace(
            null_to_empty("text"), rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "cut.n_words",
        "cut.n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, tables: Tables) -> DataFrame:
    """Flag benchmark contamination in each document and locate the best-matching item."""
    inputs = (read_input(spark, tables, name) for name in ("documents", "benchmark"))
    best_match = get("matches", 0)
    return decontamination.detect_contamination(*inputs).select(
        "doc_id",
        "contaminated",
        size("matches").cast("bigint").alias("n_items"),
        zeroifnull(best_match["similarity"]).alias("similarity"),
        best_match["item_id"].alias("item_id"),
        best_match["start"].alias("start_char"),
        best_match["end"].alias("end_char"),
    )


def near_duplicate_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_input(spark, tables, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def license_findings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the licenses and rights reservations declared in each document."""
    return licenses.summarize_licenses(read_input(spark, tables, "documents"))


def quality_verdicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return quality_rules.evaluate_quality(read_input(spark, tables, "documents"))


def encoded_texts(
    spark: SparkSession,
    tables: Tables,
    *,
    model_file: str | None = None,
    dropout: float = pieces.DROPOUT,
    seed: int = 0,
) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE dropout, verified by decoding them."""
    documents = read_input(spark, tables, "documents")
    vocabulary = pieces.load_vocabulary(model_file)
    return pieces.encode_documents(documents, vocabulary, dropout=dropout, seed=seed)


def quality_scores(
    spark: SparkSession, tables: Tables, *, threshold: float = 0.3
) -> DataFrame:
    """Train a quality model, holding out a fifth of the ids, and score every document."""
    documents = read_input(spark, tables, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0
    train_labels = read_input(spark, tables, "labels").filter(~is_held_out)
    model = quality_model.fit_quality_model(documents, train_labels)
    return quality_model.score_quality(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )
