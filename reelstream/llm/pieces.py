"""Encode and decode documents with a SentencePiece BPE model.

Without dropout, token ids match the SentencePiece library's. One exception keeps decoding lossless:
the library treats a literal ``▁`` as a space, while this module encodes it with byte fallback.
"""

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from reelstream.llm import arrays
from reelstream.llm.merges import ABSENT, MergeTable, apply_merges

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1

_SPACE_MARK = "▁"
_PROBE_TEXT = "  Unbelievably,  the ﬁrst 1234 tokenizers\tsurvived Ａ \U00010348\n"


class Vocabulary:
    """An array-backed SentencePiece vocabulary. Its size depends on the model, not the corpus."""

    def __init__(self, model: SentencePieceProcessor):
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        self._merges = MergeTable(
            ids, {piece: model.get_score(i) for piece, i in ids.items()}
        )
        self._prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else ""
        )
        self._unknown = model.unk_id()

        text_by_id = {i: piece.replace(_SPACE_MARK, " ") for piece, i in ids.items()}
        id_by_code_point = {
            ord(piece): i for i, piece in text_by_id.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(id_by_code_point) + 2, self._unknown)
        self._character_ids[list(id_by_code_point)] = list(id_by_code_point.values())
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        piece_bytes = [text_by_id.get(i, "").encode() for i in range(len(pieces))]
        for byte, i in enumerate(self._byte_ids):
            piece_bytes[i] = bytes([byte])
        self._spellings = pa.array(piece_bytes, pa.large_binary())

    def encode(
        self, texts: pa.Array, dropout_seeds: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode texts as lists of token ids, using one dropout seed per text."""
        prefixed_texts = [
            self._prefix + text if text else "" for text in texts.to_pylist()
        ]
        code_points = np.frombuffer(
            "\0".join([*prefixed_texts, ""]).encode("utf-32-le"), np.uint32
        )
        lengths = np.array([len(text) + 1 for text in prefixed_texts])
        text_offsets = arrays.counts_to_offsets(lengths)
        symbols = self._character_ids.take(code_points, mode="clip")
        symbols[text_offsets[1:] - 1] = ABSENT
        salts = arrays.mix64(
            np.repeat(dropout_seeds - text_offsets[:-1], lengths)
            + np.arange(len(code_points))
        )
        apply_merges(symbols, salts, self._merges, dropout)

        unknown_positions = np.flatnonzero(symbols == self._unknown)
        token_counts = (symbols != ABSENT).astype(np.int8)
        token_counts[unknown_positions] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[unknown_positions], side="right"
        )
        ids = np.repeat(symbols.astype(np.int32), token_counts)
        fallback_bytes = (
            code_points[unknown_positions].tobytes().decode("utf-32-le").encode()
        )
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        token_offsets = arrays.counts_to_offsets(token_counts)[text_offsets]
        return pa.ListArray.from_arrays(token_offsets, ids, mask=texts.is_null())

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids into texts."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        data, piece_offsets = arrays.get_string_buffers(self._spellings.take(ids))
        text_offsets = piece_offsets[
            arrays.counts_to_offsets(
                pc.list_value_length(token_ids).fill_null(0).to_numpy()
            )
        ]
        texts = [
            str(data[start:end], "utf-8", "replace").removeprefix(self._prefix)
            for start, end in zip(text_offsets, text_offsets[1:])
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(token_ids.is_null()))


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load and validate a local model file, defaulting to the 32k model in ``$TOKENIZER_DIR``."""
    path = model_file or os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=path)
    vocabulary = Vocabulary(model)
    expected = model.encode(_PROBE_TEXT)
    actual = vocabulary.encode(pa.array([_PROBE_TEXT]), np.zeros(1, np.int64), 0.0)
    if actual.to_pylist() != [expected] or model.decode(expected) != _PROBE_TEXT:
        raise ValueError(
            f"{path} is not a BPE model with byte fallback and no normalization"
        )
    return vocabulary


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    dropout: float = DROPOUT,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, returning ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Each candidate merge is skipped with probability ``dropout``, based on a hash of the seed, the
    ``doc_id`` and the candidate. A different seed or ``doc_id`` therefore gives a different
    segmentation, while duplicate rows are segmented identically. An empty text yields an empty
    array and a null text yields null; both count as 0 tokens. Invalid UTF-8 is read as U+FFFD.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")
    doc_id = col("doc_id").cast("bigint")
    dropout_seed = xxhash64(lit(seed), doc_id).alias("key")
    texts = documents.select(
        doc_id, dropout_seed, make_valid_utf8("text").alias("text")
    )
    encode = partial(_encode_batch, vocabulary=vocabulary, dropout=dropout)
    schema = "doc_id bigint, token_ids array<int>, n_tokens bigint, lossless boolean"
    return arrays.map_text_batches(texts, encode, schema)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    A null array yields a null text. Control ids, null elements and out-of-vocabulary ids are
    skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slice_by_size(
                pc.list_value_length(batch["token_ids"])
            ):
                texts = vocabulary.decode(batch["token_ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    tokens = encoded.select(col("doc_id").cast("bigint"), "token_ids")
    return tokens.mapInArrow(decode_batches, "doc_id bigint, text string")


def _encode_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, dropout: float
) -> pa.RecordBatch:
    token_ids = vocabulary.encode(batch["text"], batch["key"].to_numpy(), dropout)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "token_ids": token_ids,
            "n_tokens": pc.list_value_length(token_ids).fill_null(0).cast(pa.int64()),
            "lossless": pc.equal(vocabulary.decode(token_ids), batch["text"]).fill_null(
                True
            ),
        }
    )
