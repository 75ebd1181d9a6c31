"""Tests that token shards round-trip the tokenizer's token IDs in order."""

import io
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import packed_file, queries, token_shards, tokenizing
from riskloom.llm.packed_file import PackedReader, PackedWriter
from tests.llm.corpora import generate_text, read_rows, table


@pytest.fixture(scope="module")
def tokenizer():
    return token_shards.load_tokenizer(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizing.CachingEncoder(tokenizer, tokenizing.build_split_table(tokenizer))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches_reference(encoder, tokenizer, texts):
    ids, lengths = encoder.encode(pa.array(["skipped", *texts])[1:])
    actual = [part.tolist() for part in np.split(ids, np.cumsum(lengths))[:-1]]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_tokens_round_trip_in_doc_id_order(spark, any_corpus, tokenizer):
    expected = Counter()
    for doc_id, text, *_ in read_rows(any_corpus, "documents"):
        ids = np.array([*reference_token_ids(tokenizer, text), 2], "<u4")
        expected[doc_id, len(ids), zlib.crc32(ids.tobytes())] += 1
    rows = sorted(
        queries.packed_tokens(spark, any_corpus).collect(), key=lambda row: row.start
    )
    doc_ids = [row.doc_id for row in rows]
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


FRAGMENTS = [*" \n\r\t'.,!<|>_7aé中\u00a0\u2003\x85\x1c\0"]
FRAGMENTS += ["  ", "'s", "'ll", "the", "<|endoftext|>"]


@settings(max_examples=400, database=None, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_splitting_preserves_token_ids(encoder, tokenizer, texts):
    assert_encoding_matches_reference(encoder, tokenizer, texts)


def test_cache_eviction_preserves_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_MEMO_BYTES", 500)
    for seed in range(20):
        assert_encoding_matches_reference(
            encoder, tokenizer, [generate_text(seed), generate_text(seed + 1)]
        )


def test_shards_handle_other_tokenizers_bit_widths_and_orphaned_files(spark, tmp_path):
    word_tokenizer = token_shards.load_tokenizer("word_bpe_49k.json")
    output_dir = tmp_path / "token shards"
    rows = [(n, generate_text(n)) for n in range(30)]
    docs_df = table(spark, "documents", rows)
    assert tokenizing.build_split_table(word_tokenizer) is None
    manifest = token_shards.write_shards(
        docs_df, str(output_dir), word_tokenizer, end_id=70_000
    ).collect()
    (output_dir / "shard-000000-of-a-lost-task.ids").write_bytes(b"half-written")

    stored_df = token_shards.read_shards(spark, str(output_dir)).select("doc_id", "ids")
    assert sorted(stored_df.collect()) == [
        (n, [*reference_token_ids(word_tokenizer, text), 70_000]) for n, text in rows
    ]
    with (output_dir / manifest[0].file).open("rb") as file:
        assert PackedReader(file).bits == 17
    with pytest.raises(FileExistsError):
        token_shards.write_shards(docs_df, str(output_dir), word_tokenizer, end_id=0)


def test_token_offsets_are_contiguous_across_shards(spark, tmp_path, tokenizer):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = table(session, "documents", [(-n, "a b c") for n in range(200)])
    assert (
        token_shards.write_shards(docs_df, str(tmp_path), tokenizer, end_id=2).count()
        == 8
    )
    offsets_df = token_shards.read_shards(session, str(tmp_path)).select(
        "doc_id", "start"
    )
    assert sorted(offsets_df.collect()) == [(n - 199, 4 * n) for n in range(200)]


def test_large_shard_is_split_into_size_limited_part_files(
    spark, tmp_path, tokenizer, monkeypatch
):
    monkeypatch.setattr(token_shards, "_ENCODED_BYTES_AT_ONCE", 500)
    rows = [(n, generate_text(n, 20) if n < 100 else None) for n in range(400)]
    docs_df = table(spark, "documents", rows)
    output_dir = str(tmp_path)
    manifest = token_shards.write_shards(
        docs_df, output_dir, tokenizer, 2, file_bytes=3_000
    ).collect()
    assert max(row.part for row in manifest) > 3
    assert all((tmp_path / row.file).stat().st_size < 4_000 for row in manifest)

    expected = [[*reference_token_ids(tokenizer, text), 2] for _, text in rows]
    stored_rows = sorted(token_shards.read_shards(spark, output_dir).collect())
    assert [row.ids for row in stored_rows] == expected
    assert [row.start for row in stored_rows] == [0, *accumulate(map(len, expected))][
        :-1
    ]


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 25, 32])
def test_reader_supports_random_access_at_any_bit_width(bits, monkeypatch):
    monkeypatch.setattr(packed_file, "BLOCK_IDS", 37)
    rng = np.random.default_rng(bits)
    file = io.BytesIO()
    ids = np.append(rng.integers(1 << bits, size=499), (1 << bits) - 1)
    writer = PackedWriter(file, bits)
    writer.add(
        np.array([5, 6]), np.array([False, False]), np.array([1, 202]), ids[:203]
    )
    writer.add(np.array([0]), np.array([True]), np.array([297]), ids[203:])
    assert writer.finish() == (3, 500)
    assert writer.size == file.tell()

    reader = PackedReader(file)
    assert list(reader.is_null) == [False, False, True]
    assert np.array_equal(reader.document(1), ids[1:203])
    for start, stop in [
        (0, 500),
        (500, 500),
        *np.sort(rng.integers(501, size=(50, 2))),
    ]:
        assert np.array_equal(reader.ids(start, stop), ids[start:stop])
    with pytest.raises(IndexError):
        reader.ids(0, 501)


def test_bit_packing_layout_and_input_validation():
    assert list(map(packed_file.bits_for, (1, 2, 32_000, 65_536, 65_537))) == [
        1,
        1,
        15,
        16,
        17,
    ]
    assert packed_file.pack_ids(np.array([0b001, 0b111, 0b110]), 3) == bytes(
        [0b10_111_001, 0b1]
    )
    with pytest.raises(ValueError, match="does not fit"):
        packed_file.pack_ids(np.array([8]), 3)
    with pytest.raises(ValueError, match="not a complete file"):
        PackedReader(io.BytesIO(b"cut short"))
