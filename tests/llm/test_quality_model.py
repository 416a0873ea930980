"""Tests for the byte-level classifier: gradients, full-text coverage and held-out accuracy."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from reelstream.llm import byte_network, quality_model, queries
from reelstream.llm.byte_network import FILTER_BYTES, PADDING, Chunks
from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.building import make_documents, make_prose, read_shared_table

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize("length", [0, 1, 191, 192, 193, 376, 377, 5000])
def test_chunks_cover_every_convolution_window(length):
    def get_windows(values):
        return {
            tuple(values[i : i + FILTER_BYTES])
            for i in range(len(values) - FILTER_BYTES + 1)
        }

    data = np.random.default_rng(length).bytes(length)
    chunks = Chunks(pa.array([b"before", data, b"after"]))[1:-1]
    assert set().union(
        *(get_windows(chunk[chunk != PADDING]) for chunk in chunks)
    ) == get_windows(data)


def test_gradients_match_finite_differences():
    texts = pa.array([make_prose(80, 1), "SHORT!"])
    labels = np.array([1, 0])
    examples = [Chunks(texts[n : n + 1])[:] for n in range(2)]
    network = byte_network.train(examples, labels, steps=2, seed=0)
    network = network._replace(filters=network.filters.astype(float))

    def compute_loss(model):
        scores = byte_network.predict_probabilities(model, texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, grad in (
        byte_network.compute_gradients(network, examples, labels)._asdict().items()
    ):
        delta = np.random.default_rng(0).normal(0, 1e-8, grad.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (grad * delta).sum(), rel=1e-3
        )


def test_held_out_predictions_are_accurate_without_label_leakage(spark):
    tables = {name: read_shared_table(spark, name) for name in ("documents", "labels")}
    scores = collect_rows(queries.quality_scores(spark, tables))
    labels = dict(collect_rows(tables["labels"].select("doc_id", "quality")))
    for doc_id, held_out, score, predicted in scores:
        assert held_out == (crc32(str(doc_id).encode()) % 5 == 0) and predicted == (
            score >= 0.3
        )
    held_out = {row[0]: row[3] for row in scores if row[1] and row[0] in labels}
    assert (
        np.mean(
            [labels[doc_id] == prediction for doc_id, prediction in held_out.items()]
        )
        > 0.95
    )

    flipped_label = col("quality").bitwiseXOR(col("doc_id").isin(*held_out).cast("int"))
    tables["labels"] = tables["labels"].withColumn("quality", flipped_label)
    tables["documents"] = tables["documents"].select("doc_id", "text").repartition(3)
    assert_rows(queries.quality_scores(spark, tables), scores, tolerance=1e-5)


def test_saved_model_scores_edge_case_rows_on_full_text(spark, tmp_path):
    good = make_prose(200, 1)
    bad = make_prose(200, 2).upper()
    rows = [
        (n, make_prose(60, n) if n % 2 else make_prose(60, n).upper())
        for n in range(40)
    ]
    labels = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (99, 0),
    ]
    edge_cases = [
        (50, None),
        (51, ""),
        (52, good),
        (52, good),
        (None, good),
        (53, good + bad * 1000),
    ]
    model = quality_model.fit_quality_model(
        make_documents(spark, rows + edge_cases),
        make_df(spark, LABELS_SCHEMA, labels),
        sample_rows=30,
        steps=40,
    )
    quality_model.save_quality_model(spark, model, f"{tmp_path}/model.json")
    loaded_model = quality_model.load_quality_model(spark, f"{tmp_path}/model.json")
    assert all(np.array_equal(*pair) for pair in zip(model, loaded_model))
    scored_rows = collect_rows(
        quality_model.score_quality(make_documents(spark, edge_cases), loaded_model)
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(edge_cases) and 0 <= scores[50] == scores[51] <= 1
    assert scores[52] == scores[None] > 0.9 and scores[53] < 0.1


def test_learns_label_determined_by_one_span_of_long_text(spark):
    # The low-quality span is synthetic.
    good = make_prose(400, 1)[:2000]
    texts = [good[:240] + "#$" * 80 + good[400:], good]
    documents_df = make_documents(spark, enumerate(texts))
    model = quality_model.fit_quality_model(
        documents_df, make_df(spark, LABELS_SCHEMA, [(0, 0), (1, 1)]), steps=100
    )
    scores = dict(collect_rows(quality_model.score_quality(documents_df, model)))
    assert scores[0] < 0.1 and scores[1] > 0.9


@pytest.mark.parametrize(
    ("bounds", "taken"),
    [
        ({}, 10),
        ({"sample_rows": 4}, 4),
        ({"sample_bytes": 6000}, 3),
        ({"sample_bytes": 1}, 1),
    ],
)
def test_sample_respects_row_and_byte_limits_without_truncating_texts(
    spark, monkeypatch, bounds, taken
):
    monkeypatch.setattr(byte_network, "train", lambda examples, *_: examples)
    documents_df = make_documents(
        spark, [(n, make_prose(400, n)[:2000]) for n in range(10)]
    )
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(10)])
    examples = quality_model.fit_quality_model(documents_df, labels_df, **bounds)
    assert [len(chunks) for chunks in examples] == [11] * taken


def test_training_treats_labelled_null_and_empty_texts_as_padding(spark):
    documents_df = make_documents(spark, [(0, None), (1, ""), (2, make_prose(30, 1))])
    labels_df = make_df(spark, LABELS_SCHEMA, [(0, 0), (1, 0), (2, 1)])
    model = quality_model.fit_quality_model(documents_df, labels_df, steps=40)
    scores = dict(collect_rows(quality_model.score_quality(documents_df, model)))
    assert scores[0] == scores[1] < 0.1 and scores[2] > 0.9


def test_score_defaults_to_one_half_without_labels(spark):
    documents_df = make_documents(spark, [(1, "text")])
    model = quality_model.fit_quality_model(
        documents_df, make_df(spark, LABELS_SCHEMA, [])
    )
    assert_rows(quality_model.score_quality(documents_df, model), [(1, 0.5)])
