"""Test memoised tokenization and token files against direct tokenization of the full text."""

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.helpers import rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tillhouse.llm import tokens
from tillhouse.llm.plane_format import ShardReader, ShardWriter
from tillhouse.llm.queries import token_file_contents
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokens import Vocabulary, tokenizer_file

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r\x0b\u00a0\u0085\u2003~.'sA1éΣ\u0301中\x00",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def encode_texts(vocabulary: Vocabulary, texts: list[str | None]) -> list[list[int]]:
    batches = vocabulary.encode(pa.array(texts, pa.string()))
    return [
        doc_tokens.tolist()
        for _, ids, lengths in batches
        for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_per_word_encoding_matches_full_text_encoding_on_cache_overflow(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 200)
    monkeypatch.setattr(tokens, "_BATCH_BYTES", 100)
    vocabulary = Vocabulary(spark, tokenizer_file(name), end_id=7)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
            max_size=6,
        )
    )
    def assert_matches_reference(texts: list[str | None]) -> None:
        assert encode_texts(vocabulary, texts) == [
            reference_token_ids(name, text, 7) for text in texts
        ]

    assert_matches_reference()


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    prefix_tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_LEVEL))
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(str(tmp_path / "other.json"))
    vocabulary = Vocabulary(spark, str(tmp_path / "other.json"), end_id=70_000)
    assert encode_texts(vocabulary, ["a\nb"]) == [
        [*prefix_tokenizer.encode("a\nb").ids, 70_000]
    ]


@pytest.mark.parametrize("id_type", ["<u2", "<u4"])
def test_shard_reader_reads_ranges_and_detects_truncation(id_type):
    ids = np.random.default_rng(1).zipf(1.3, 5000).astype(id_type)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, np.dtype(id_type), block_ids=1024)
    writer.add(pa.array([None, -5], pa.int64()), ids[:3000], np.array([1, 2999]))
    writer.add(pa.array([2**63 - 1]), ids[3000:], np.array([2000]))
    writer.finish()
    content = sink.getvalue().to_pybytes()

    shard = ShardReader(pa.BufferReader(content))
    assert (shard.doc_ids.to_pylist(), shard.lengths.tolist()) == (
        [None, -5, 2**63 - 1],
        [1, 2999, 2000],
    )
    for start, stop in [(0, 5000), (1023, 1025), (1024, 2048), (4999, 5000)]:
        assert np.array_equal(shard.read(start, stop), ids[start:stop])
    assert len(content) < 0.7 * ids.nbytes
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_documents_round_trip_across_shards_in_id_order(spark, tmp_path):
    rows = [(n * 7919 % 503, generate_prose(n, n)) for n in range(150)] + [
        row[:2] for row in EDGE_CASE_ROWS
    ]
    vocabulary = Vocabulary(spark, tokenizer_file(BYTE_LEVEL), end_id=2)
    path = str(tmp_path / "tokens")
    write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        vocabulary,
        path,
        block_ids=500,
        shard_ids=1,
    )
    # Simulate a partial shard left by a failed task attempt.
    (tmp_path / "tokens/shards/00000000-00000-lost.tokens").write_bytes(b"half")

    expected, offset = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1])
    ):
        ids = reference_token_ids(BYTE_LEVEL, text, 2)
        expected.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    assert rows_of(read_token_files(spark, path)) == expected
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), vocabulary, path)


@pytest.mark.parametrize("texts", [[], [None, "Hello world"]], ids=["empty", "two"])
def test_token_file_contents_returns_checksums_of_32_bit_ids(spark, tmp_path, texts):
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (0, 0, 1, zlib.crc32(np.array([2], "<u4"))),
        (1, 1, 3, zlib.crc32(np.array([15496, 995, 2], "<u4"))),
    ]
    assert rows_of(token_file_contents(spark, str(tmp_path))) == expected[: len(texts)]
