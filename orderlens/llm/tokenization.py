"""Encode text columns to SentencePiece token ids and decode them, without a shuffle."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from orderlens.llm.batches import to_list_array, map_chunks, map_texts, share
from orderlens.llm.expressions import unique_column_name
from orderlens.llm.piece_normaliser import SPACE
from orderlens.llm.piece_transducer import PieceModel, PieceTransducer, parse_model

MODEL_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL_NAME = "piece_bpe_32k.model"

_SURROGATE_ESCAPE = re.compile(r"[\udc80-\udcff]")


def default_model_path() -> str:
    """Return the path of the default model in the ``TOKENIZER_DIR`` directory."""
    model_dir = os.environ.get(MODEL_DIR_ENV_VAR)
    if not model_dir:
        raise ValueError(
            f"Give the path of a SentencePiece model, or set {MODEL_DIR_ENV_VAR}"
        )
    return f"{model_dir.rstrip('/')}/{DEFAULT_MODEL_NAME}"


class PieceDecoder:
    """Inverse transducer that maps token ids to bytes and restores the normalised spaces."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._prefix = SPACE if model.adds_prefix else ""

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        piece_bytes = self._surfaces.take(id_lists.flatten()).fill_null(b"")
        joined = pc.binary_join(
            to_list_array(piece_bytes, id_lists.value_lengths().to_numpy()), b""
        )
        texts = map(_decode_utf8, joined.to_pylist())
        return pa.array(
            [text.removeprefix(self._prefix).replace(SPACE, " ") for text in texts]
        )


class PieceTokenizer:
    """A SentencePiece model, compiled once and broadcast. Its size is bounded by the vocabulary.

    `model_path` is a local path on the submitting machine, or any URI that Spark can read.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        model = parse_model(_read_bytes(spark, model_path or default_model_path()))
        self._transducer = share(spark, PieceTransducer(model))
        self._decoder = share(spark, PieceDecoder(model))

    def encode(self, text: Column) -> Column:
        """Encode each text to token ids, without truncation or BOS/EOS tokens.

        Null and empty texts produce no ids. Special tokens such as ``<s>`` are read as plain text.
        """
        transducer = self._transducer

        def encode_pieces(texts: pa.Array) -> pa.Array:
            return _encode_batch(transducer.value, texts)

        return map_texts(encode_pieces, "array<int>", text)

    def decode(self, ids: Column) -> Column:
        """Decode each array of token ids to text. A null array decodes to an empty string.

        Null and control ids are skipped, invalid UTF-8 bytes become U+FFFD, and out-of-vocabulary
        ids raise an error. With byte fallback, the round trip is lossless except for normalisation:
        character map replacements are not reversed, and a literal U+2581, the model's whitespace
        marker, decodes to a space.
        """
        decoder = self._decoder

        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return decoder.value.decode(id_lists)

        return map_chunks(
            decode_pieces, "string", coalesce(ids.cast("array<int>"), array())
        )

    def encode_rows(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``token_ids``, ``n_tokens`` and ``round_trip`` columns, replacing any existing ones.

        ``round_trip`` is true if the ids decode to the original text. All rows are kept, including
        duplicates.

        Merge ties are resolved leftmost first. Texts are never truncated, other columns pass
        through, and empty input returns no rows.
        """
        transducer = self._transducer
        decoder = self._decoder
        output_cols = ["token_ids", "n_tokens", "round_trip"]

        # A single UDF for both steps uses one Python worker per task and transfers the ids once.
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = _encode_batch(transducer.value, texts)
            round_trips = pc.equal(decoder.value.decode(ids), texts)
            return pa.StructArray.from_arrays(
                [ids, ids.value_lengths(), round_trips], output_cols
            )

        result_type = "struct<token_ids:array<int>,n_tokens:long,round_trip:boolean>"
        result_col = unique_column_name(docs, "both_ways")
        encoded = docs.withColumn(
            result_col, map_texts(encode_and_decode, result_type, col(text_col))
        )
        return encoded.withColumns(
            {name: col(result_col)[name] for name in output_cols}
        ).drop(result_col)


def _encode_batch(transducer: PieceTransducer, texts: pa.Array) -> pa.ListArray:
    token_ids = transducer.encode(texts.to_pylist())
    return to_list_array(np.concatenate(token_ids), list(map(len, token_ids)))


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _SURROGATE_ESCAPE.sub("�", content.decode(errors="surrogateescape"))


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    if "://" in str(path):
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()
