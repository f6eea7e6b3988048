import os
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from epipanel.errors import ModelError
from epipanel.llm import piece_model, queries
from epipanel.llm.piece_model import PieceModel
from epipanel.llm.pieces import PieceCodec, decode_pieces, encode_pieces, load_codec
from epipanel.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_column_by_doc_id,
    prose,
    read_sample_table,
    with_ids,
)


def encode_protobuf_field(field_number, value):
    def encode_varint(n):
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, bytes):
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    return encode_varint(8 * field_number) + encode_varint(value)


def build_sentencepiece_model(
    algorithm,
    byte_fallback=True,
    dummy_prefix=True,
    squeeze=False,
    extra=(),
    character_map=b"",
):
    """Return a serialized SentencePiece model with a small, handwritten test vocabulary.

    The scores sum without rounding error, so both implementations see the same segmentation ties.
    """
    normal_pieces = [
        "▁ab",
        "ab",
        "▁a",
        "bc",
        "▁▁",
        "abc",
        *extra,
        "▁",
        "a",
        "b",
        "c",
        "<",
        "s",
        ">",
    ]
    pieces = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    pieces += [
        (f"<0x{n:02X}>", 0.0, piece_model.BYTE) for n in range(256 * byte_fallback)
    ]
    pieces += [
        (piece, -2 - n * n / 32, piece_model.NORMAL)
        for n, piece in enumerate(normal_pieces)
    ]
    entries = [
        encode_protobuf_field(1, text.encode())
        + encode_protobuf_field(2, score)
        + encode_protobuf_field(3, piece_type)
        for text, score, piece_type in pieces
    ]
    trainer_spec = encode_protobuf_field(3, algorithm) + encode_protobuf_field(
        35, byte_fallback
    )
    normalizer_spec = (
        encode_protobuf_field(2, character_map)
        + encode_protobuf_field(3, dummy_prefix)
        + encode_protobuf_field(4, squeeze)
    )
    return (
        b"".join(encode_protobuf_field(1, entry) for entry in entries)
        + encode_protobuf_field(2, trainer_spec)
        + encode_protobuf_field(3, normalizer_spec)
    )


@pytest.fixture(scope="module")
def awkward_texts():
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "c",
        "ab",
        " ",
        " ",
        "  ",
        "\n",
        "é",
        "😀",
        "<s>",
        "<unk>",
        "<0x41>",
        "12",
    ]
    fragments += ["▁", " " * 17, "the"]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(500)]


@pytest.fixture(scope="module")
def original():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    )


def test_token_ids_match_sentencepiece(spark, original, awkward_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        *awkward_texts,
        *(f"a{' ' * n}b" for n in range(70)),
        prose(200_000),
    ]
    codec = queries.load_default_codec(spark)
    round_trip_df = decode_pieces(encode_pieces(documents(spark, texts), codec), codec)
    rows = round_trip_df.orderBy("doc_id").collect()
    assert [row.ids for row in rows] == original.encode([text or "" for text in texts])
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert all(row.parity for row in rows)
    assert [row.round_trip for row in rows] == [
        "▁" not in (text or "") for text in texts
    ]


@pytest.mark.parametrize("memory_bytes", [1, 10**9])
def test_token_ids_do_not_depend_on_word_cache_size(
    spark, original, monkeypatch, memory_bytes
):
    monkeypatch.setattr("epipanel.llm.pieces._MEMORY_BYTES", memory_bytes)
    codec = queries.load_default_codec(spark)
    for texts in ([prose(50), ""], [prose(90)], [prose(50)], [""]):
        assert codec.encode(pa.array(texts))["ids"].to_pylist() == original.encode(
            texts
        )


def test_parity_fails_only_for_texts_with_mismatched_encodings(spark):
    codec = PieceCodec(
        spark.sparkContext.broadcast(build_sentencepiece_model(piece_model.BPE)),
        threads=1,
    )
    # The reference model has "cb" where the rebuilt model has "bc".
    modified_proto = build_sentencepiece_model(piece_model.BPE).replace(
        encode_protobuf_field(1, b"bc"), encode_protobuf_field(1, b"cb")
    )
    codec._original = SentencePieceProcessor(model_proto=modified_proto)
    texts = ["a ab c", "a bc a", "", "c  a", "ab  cb"]
    assert codec.encode(pa.array(texts))["parity"].tolist() == [
        True,
        False,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize("algorithm", [piece_model.UNIGRAM, piece_model.BPE])
@pytest.mark.parametrize(
    "options",
    [
        {},
        {"squeeze": True},
        {"dummy_prefix": False},
        {"byte_fallback": False},
        {"extra": ["c▁"]},
    ],
    ids=str,
)
def test_model_variants_match_sentencepiece(
    spark, tmp_path, awkward_texts, algorithm, options
):
    (tmp_path / "model").write_bytes(
        proto := build_sentencepiece_model(algorithm, **options)
    )
    codec = load_codec(spark, str(tmp_path / "model"))
    expected = SentencePieceProcessor(model_proto=proto).encode(awkward_texts)
    assert (
        collect_column_by_doc_id(
            encode_pieces(documents(spark, awkward_texts), codec), "ids"
        )
        == expected
    )


@pytest.mark.parametrize("algorithm", [piece_model.UNIGRAM, piece_model.BPE])
@pytest.mark.parametrize(
    "options", [{}, {"squeeze": True}, {"dummy_prefix": False}], ids=str
)
def test_character_map_normalization_matches_sentencepiece(
    spark, awkward_texts, algorithm, options
):
    nfkc_proto = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    character_map = dict(
        piece_model._parse_protobuf_fields(
            dict(piece_model._parse_protobuf_fields(nfkc_proto))[3]
        )
    )[2]
    proto = build_sentencepiece_model(algorithm, character_map=character_map, **options)
    # Cover full-width letters, combining marks, a ligature, whitespace variants and a control character.
    fragments = [
        "a",
        " ",
        "ａ",
        "ｂ",
        "e\u0301",
        "ﬁ",
        "½",
        "¨",
        "\t",
        "\u00a0",
        "\u3000",
        "\x01",
    ]
    texts = [*awkward_texts, *fragments, *map("".join, product(fragments, repeat=3))]

    codec = PieceCodec(spark.sparkContext.broadcast(proto), threads=1)
    reference = SentencePieceProcessor(model_proto=proto)
    encoded = codec.encode(pa.array(texts))
    assert (
        encoded["ids"].to_pylist() == reference.encode(texts)
        and encoded["parity"].all()
    )
    expected_texts = [reference.decode(ids) for ids in reference.encode(texts)]
    assert codec.decode(encoded["ids"]).to_pylist() == expected_texts


@pytest.mark.parametrize(
    "proto",
    [
        b"",
        b"plain text",
        build_sentencepiece_model(1)[:-3],
        build_sentencepiece_model(3),
    ],
    ids=range(4),
)
def test_rejects_malformed_or_unsupported_models(proto):
    with pytest.raises(ModelError):
        PieceModel.parse(proto)


def test_decoding_skips_null_control_and_out_of_range_ids(spark, original):
    hello_ids = original.encode("Hello you")
    id_lists = [None, [], [1, *hello_ids, 2], [None, -5, *hello_ids, 32_000, 10**9]]
    ids_df = create_small_dataframe(
        spark, enumerate(id_lists), "doc_id long, ids array<int>"
    )
    decoded_df = decode_pieces(ids_df, queries.load_default_codec(spark))
    assert collect_column_by_doc_id(decoded_df, "decoded") == [
        "",
        "",
        "Hello you",
        "Hello you",
    ]


def test_handles_edge_case_inputs(spark, original):
    codec = queries.load_default_codec(spark)
    docs = with_ids(spark, [(None, "a b"), (1, "a b"), (1, "a b")]).withColumn(
        "IDS", lit("x")
    )
    assert [row.ids for row in encode_pieces(docs, codec).collect()] == original.encode(
        ["a b"] * 3
    )
    assert decode_pieces(encode_pieces(docs.limit(0), codec), codec).isEmpty()


def test_sample_report_matches_sentencepiece(spark, sample_dir, original):
    texts = {doc["doc_id"]: doc["text"] or "" for doc in read_sample_table(sample_dir)}
    report = queries.piece_encodings(spark, str(sample_dir)).collect()
    assert {row.doc_id: row.ids for row in report} == {
        doc_id: original.encode(texts[doc_id]) for doc_id in texts
    }
    assert all(
        row.parity and row.round_trip and row.n_tokens == len(row.ids) for row in report
    )
