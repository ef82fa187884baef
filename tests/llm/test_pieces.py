"""Tests comparing token IDs, offsets and decoded text with the sentencepiece library."""

from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.building import create_df
from tests.comparing import records, rows
from tests.llm.texts import assert_columns_intact, documents, with_conflicting_columns
from trailsift.llm.jobs import default_piece_model
from trailsift.llm.pieces import PieceModel, decode_pieces, encode_pieces

FRAGMENTS = [
    *(" ", "  ", "▁", "\n", "\t", "\x00", "\x01", "\u200b", "\u3000", "\xa0", "¨", "�"),
    *("the", "ing", "A", "12", "e", "\u0301", "\u0323", "ﬁ", "㈱", "ｶ", "ﾞ"),
    *("\u1100", "\u1161", "\u11a8", "\ufdfa", "😀", "𒐫", "中文", "<s>", "<0x41>", "①②"),
]


@cache
def models(variant: str) -> tuple[PieceModel, SentencePieceProcessor]:
    """Load both tokenizers from the default model, or a variant with NFKC and other settings."""
    model_bytes = Path(default_piece_model()).read_bytes()
    if variant != "given":
        proto = pytest.importorskip(
            "sentencepiece.sentencepiece_model_pb2"
        ).ModelProto()
        proto.ParseFromString(model_bytes)
        spec = proto.normalizer_spec
        normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc")
        spec.ParseFromString(normalizer.serialized_normalizer_spec())
        spec.add_dummy_prefix = spec.escape_whitespaces = True
        spec.remove_extra_whitespaces = variant != "untrimmed"
        proto.trainer_spec.treat_whitespace_as_suffix = variant == "suffix"
        if variant == "symbols":
            proto.pieces.add(piece="①②", type="USER_DEFINED")
            proto.pieces.add(piece="e▁", score=5.0)
        if variant == "no bytes":
            proto.trainer_spec.byte_fallback = False
            del proto.pieces[3:259]
        model_bytes = proto.SerializeToString()
    return PieceModel(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


@pytest.mark.parametrize(
    "variant", ["given", "nfkc", "untrimmed", "suffix", "symbols", "no bytes"]
)
@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_token_ids_and_byte_spans_match_sentencepiece(variant, texts):
    model, reference = models(variant)
    encoded = model.encode(pa.array(texts), with_decoded=True)
    for text, row in zip(texts, pa.table(encoded).to_pylist(), strict=True):
        expected = reference.encode_as_offset_mapping(text)
        byte_spans = [
            tuple(len(text[:offset].encode()) for offset in span)
            for span in expected["offsets"]
        ]
        assert row["token_ids"] == expected["ids"]
        assert list(pairwise(row["byte_offsets"])) == byte_spans
        assert row["decoded"] == reference.decode(expected["ids"])


def test_edge_case_rows_round_trip(spark):
    texts = [
        None,
        "",
        " ",
        *["Héllo  wörld\n"] * 2,
        "x" * 50_000,
        "long text " * 250_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "token_ids"
    )
    model_path = default_piece_model()
    actual = records(
        decode_pieces(encode_pieces(docs.coalesce(1), model_path), model_path)
    )
    assert_columns_intact(actual)
    expected_texts = [text or "" for text in texts]
    assert [row["decoded"] for row in actual] == expected_texts
    assert [row["token_ids"] for row in actual] == models("given")[1].encode(
        expected_texts
    )
    assert encode_pieces(docs.limit(0), model_path).count() == 0


def test_null_and_out_of_range_ids_decode_as_unknown_token(spark):
    token_ids_df = create_df(
        spark, [(None,), ([None, -1, 10**6],)], "token_ids array<bigint>"
    )
    unknown_text = models("given")[1].decode([0, 0, 0])
    assert rows(decode_pieces(token_ids_df, default_piece_model()), "decoded") == [
        ("",),
        (unknown_text,),
    ]
