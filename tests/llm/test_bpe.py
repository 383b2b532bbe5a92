"""Test that BPE encoding matches tiktoken and that decoding restores the original text."""

import os
import struct
from hashlib import sha256

import pytest
import tiktoken

from tallyhouse.llm.bpe import (
    SPLIT_PATTERN,
    bpe_round_trip,
    decode,
    encode,
    load_ranks,
    encode_word,
)
from tests.llm.texts import (
    RandomTextGenerator,
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    with_edge_case_rows,
)
from tests.support import make_df

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def edge_case_texts():
    generator = RandomTextGenerator(0)
    fragments = [
        *" \t\n\r\x1c\x85  　'.1à²é漢🙂",
        "  ",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
    ]
    fuzzed_texts = ["".join(generator.choices(fragments, k=40)) for _ in range(200)]
    return [
        *(generator.prose(300) for _ in range(20)),
        *fuzzed_texts,
        generator.prose(30_000),
        "ab" * 3000,
    ]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the public vocabularies"
)
def test_round_trip_with_public_vocabulary(spark, small_blocks, tmp_path):
    rows = with_edge_case_rows(edge_case_texts())
    reference_encode = make_reference_encoder(load_ranks())
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def compute_digests(text):
        token_ids = reference_encode(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), (text or "").encode()
        return len(token_ids), *(sha256(payload).hexdigest() for payload in payloads)

    expected = sort_rows((doc_id, *compute_digests(text)) for doc_id, text in rows)
    assert collect_sorted_rows(bpe_round_trip(spark, str(tmp_path))) == expected


def test_encode_supports_ids_over_16_bits_and_reuses_exchange(spark, capsys):
    ranks = BYTE_RANKS | {b"ba": 65_535, b"ko": 65_536, b"bako": 70_000}
    rows = with_edge_case_rows([RandomTextGenerator(1).prose(200)])
    encoded = encode(make_documents_df(spark, rows), ranks)
    assert collect_sorted_rows(encoded) == sort_rows(
        (doc_id, make_reference_encoder(ranks)(text)) for doc_id, text in rows
    )
    encoded.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_encode_word_merges_leftmost_pair_on_tie():
    assert encode_word(b"aaa", BYTE_RANKS | {b"aa": 256}) == [256, 97]


def test_decode_maps_unknown_ids_to_replacement_character(spark):
    rows = [(1, [104, 105]), (2, None), (3, []), (4, [None, -1, 999, 33])]
    decoded = decode(make_df(spark, "row int, token_ids array<int>", rows), BYTE_RANKS)
    assert collect_sorted_rows(decoded) == [
        (1, b"hi"),
        (2, b""),
        (3, b""),
        (4, "���!".encode()),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_round_trip_with_empty_or_null_input(spark, rows):
    decoded = decode(encode(make_documents_df(spark, rows), BYTE_RANKS), BYTE_RANKS)
    assert collect_sorted_rows(decoded) == [(doc_id, b"") for doc_id, _ in rows]


def test_encode_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every single byte"):
        encode(make_documents_df(spark, []), {b"a": 0})
