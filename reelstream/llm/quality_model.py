"""Train a byte-level quality classifier on labeled documents and use it to score the corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64, zeroifnull

from reelstream.llm import arrays, byte_network
from reelstream.llm.byte_network import Chunks, Network
from reelstream.llm.corpus import hash_sample
from reelstream.sources import files


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 8_000,
    sample_bytes: int = 2**26,
    steps: int = 700,
    seed: int = 0,
) -> Network:
    """Train a model to predict ``quality`` (0 or 1) from text alone, joining labels on ``doc_id``.

    Training uses the full text of at most ``sample_rows`` labeled documents, sampled by hash.
    Sampling also stops after the text that brings the total to ``sample_bytes``, which bounds the
    data collected to the driver. Labels other than 0 or 1 and labels without a matching document
    are ignored; if none remain, every score is 0.5.
    """
    quality = col("quality")
    valid_labels = labels.filter(quality.isin(0, 1)).select(
        "doc_id", quality.cast("int")
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(hash_sample(matched_labels, sample_rows, seed))
    labeled_texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    candidates = labeled_texts.select(
        xxhash64(*labeled_texts.columns).alias("draw"), "quality", "text"
    )

    sizes = candidates.select("draw", zeroifnull(octet_length("text")).alias("bytes"))
    sizes = sizes.orderBy("draw").limit(sample_rows).toArrow()
    within_budget = (
        arrays.counts_to_offsets(sizes["bytes"].to_numpy())[:-1] < sample_bytes
    )
    sample_hashes = sizes["draw"].filter(within_budget).to_pylist()
    sample = candidates.filter(col("draw") <= max(sample_hashes, default=0))
    sample = sample.orderBy("draw").limit(len(sample_hashes)).toArrow()
    examples = [
        Chunks(pa.array([text]))[:] for text in sample["text"].cast(pa.large_binary())
    ]
    return byte_network.train(examples, sample["quality"].to_numpy(), steps, seed)


def score_quality(documents: DataFrame, model: Network) -> DataFrame:
    """Return each document's ``score``: the probability that quality is 1, given its full text.

    A null or empty text is scored as one chunk of padding. Scores are rounded to nine decimals.
    """

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = byte_network.predict_probabilities(model, batch["text"]).round(9)
        return pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    return arrays.map_text_batches(texts, score_batch, "doc_id bigint, score double")


def save_quality_model(spark: SparkSession, model: Network, path: str) -> None:
    """Save a model as a single JSON file."""
    files.write_json(
        spark,
        path,
        {name: weights.tolist() for name, weights in model._asdict().items()},
    )


def load_quality_model(spark: SparkSession, path: str) -> Network:
    """Load a model written by :func:`save_quality_model`."""
    model = Network(
        **{
            name: np.array(weights)
            for name, weights in files.read_json(spark, path).items()
        }
    )
    return model._replace(filters=model.filters.astype(np.float32))
