"""Test that the transducer's token IDs and decoded text match the SentencePiece library."""

import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from orderlens.llm import piece_transducer
from orderlens.llm.piece_transducer import PieceTransducer, parse_model
from orderlens.llm.tokenization import PieceTokenizer, default_model_path
from orderlens.plans.literals import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, table, with_extra_columns

FRAGMENTS = [*" ▁\n\rae=-.1я", "  ", "the", "in", "ing", "<s>"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_path())


@pytest.fixture(scope="module")
def transducer(library):
    return PieceTransducer(parse_model(library.serialized_model_proto()))


def make_unigram_model():
    """Build a small hand-written unigram model without byte fallback."""
    model = ModelProto()
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    scores = {
        "▁": -2.1,
        "a": -3.03,
        "b": -3.507,
        "ab": -4.2,
        "▁a": -3.9,
        "ba": -2.75,
        "b▁b": -1.3,
    }
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return model


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=40).map("".join)
)
def test_shortest_path_matches_bpe_encoding(library, transducer, text):
    assert list(*transducer.encode([text])) == library.encode(text)


def test_tied_merges_and_full_cache_do_not_affect_encoding(
    library, transducer, monkeypatch
):
    monkeypatch.setattr(piece_transducer, "CACHE_ENTRIES", 5)
    for text in (f"{char * count}end" for char in " =a" for count in range(70)):
        assert list(*transducer.encode([text])) == library.encode(text)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.text("ab  c", max_size=12))
def test_shortest_path_matches_most_likely_unigram_encoding(text):
    model_bytes = make_unigram_model().SerializeToString()
    (ids,) = PieceTransducer(parse_model(model_bytes)).encode([text])
    assert sorted(ids) == sorted(
        SentencePieceProcessor(model_proto=model_bytes).encode(text)
    )


@pytest.mark.parametrize(
    ("rule", "squeezes"), [("nmt_nfkc", True), ("nmt_nfkc_cf", False), ("nfkc", True)]
)
def test_charsmap_normalization_matches_sentencepiece(library, rule, squeezes):
    model = ModelProto.FromString(library.serialized_model_proto())
    normalizer_model = ModelProto.FromString(
        SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    )
    model.normalizer_spec.precompiled_charsmap = (
        normalizer_model.normalizer_spec.precompiled_charsmap
    )
    model.normalizer_spec.remove_extra_whitespaces = squeezes
    model_bytes = model.SerializeToString()
    rng = random.Random(rule)
    # Ligatures, width variants, unusual spaces, control characters, combining accents and jamo.
    fragments = [
        *FRAGMENTS,
        *"ﬁ½ＡÉẞｶﾞ¨\u00a0\u200b\t\x00\x07\u0301\u0302\u0323\u1100\u1161\u11a8",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    texts.append("a" + "\u0323\u0302" * 2000)
    actual = PieceTransducer(parse_model(model_bytes)).encode(texts)
    assert list(map(list, actual)) == SentencePieceProcessor(
        model_proto=model_bytes
    ).encode(texts)


def test_rejects_unsupported_models():
    model = make_unigram_model()
    model.denormalizer_spec.precompiled_charsmap = b"made up"
    with pytest.raises(ValueError, match="a character map"):
        parse_model(model.SerializeToString())


def test_encode_rows_returns_token_ids_and_round_trip_flag(spark, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "  two  spaces ", "</s>", "a▁b"]),
        *[(None, generate_prose(1))] * 2,
    ]
    docs_df = with_extra_columns(table(spark, "documents", rows), "token_ids", "_0")
    encoded_df = PieceTokenizer(spark).encode_rows(docs_df)
    assert_same_rows(
        encoded_df.select("doc_id", "token_ids", "round_trip", "_0"),
        [
            (doc_id, library.encode(text or ""), text != "a▁b", "mine")
            for doc_id, text in rows
        ],
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    truncated_ids = library.encode("🥝")[:-1]
    id_sequences = [
        [],
        [1, *library.encode("Hello you"), 2],
        [0],
        truncated_ids,
        [3 + 0x20, 3 + 0x41],
    ]
    rows = [(ids, library.decode(ids)) for ids in id_sequences] + [
        (None, ""),
        ([None], ""),
    ]
    tokenizer = PieceTokenizer(spark, Path(default_model_path()).as_uri())
    df = create_literal_df(spark, rows, "ids array<int>, text string")
    assert_same_rows(df.select("ids", tokenizer.decode(col("ids"))), rows)
