"""Tests for BPE encoding and decoding, and for writing token IDs to training shards."""

import base64
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from fornada.llm import bpe
from fornada.llm.shards import permute, read_sequences, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    preserves_conflicting_columns,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def plain():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANKS).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def tokenizer(spark):
    return bpe.Tokenizer(spark)


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer, plain):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> isn't special",
        " ".join(generate_words(1, 60_000)),
    ]
    rows = [*enumerate(texts), (None, "one"), (None, "one")]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, rows), "token_ids", "N_TOKENS", "decoded"
    )
    actual = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer).collect()
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    for row in actual:
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == plain(row["text"])
        assert row["n_tokens"] == len(plain(row["text"]))
        assert row["decoded"] == (row["text"] or "").encode()


def test_splitting_at_every_safe_boundary_preserves_token_ids(spark, plain):
    small_chunk_tokenizer = bpe.Tokenizer(spark, piece_chars=1)
    rng = random.Random(0)
    fragments = [*"aZ09'.,;，。中é \n\t\u00a0\x1c\x85\u2028😀", "'ll", "'s"]
    fragments += ["  ", " " * 1030, "\n" * 1024]
    for _ in range(1500):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert small_chunk_tokenizer.encode(text.encode()).tolist() == plain(
            text
        ), repr(text)


def test_long_whitespace_run_does_not_overflow_regex_engine(tokenizer):
    text = b"start" + b" " * 1_200_000 + b"end"
    assert tokenizer.decode(tokenizer.encode(text)) == text


def test_partial_utf8_character_decodes_to_raw_bytes(spark, tokenizer):
    token_ids = tokenizer.encode("𓀀".encode())
    tokens_df = create_df(
        spark, "token_ids binary", [(token_ids[:1].tobytes(),), (None,)]
    )
    assert collect_sorted_rows(bpe.decode(tokens_df, tokenizer), "decoded") == [
        (None,),
        (b"\xf0",),
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 64, 1000, 4097])
def test_permute_returns_valid_permutation(size):
    assert sorted(permute(np.arange(size), size, key=7)) == list(range(size))


def test_permute_shuffles_deterministically_by_key():
    indices = np.arange(10_000)
    first, second = (permute(indices, len(indices), key) for key in (0, 1))
    assert (first == second).mean() < 0.01
    assert abs(np.corrcoef(indices, first)[0, 1]) < 0.05
    assert (
        permute(indices[123:125], len(indices), 0).tolist() == first[123:125].tolist()
    )


def test_shards_contain_full_token_stream_and_resume_from_any_slot(
    spark, as_if_large, tokenizer, plain, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *(" ".join(generate_words(n, 3 * n)) for n in range(40))]
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, "last")]
    eos_id = tokenizer.first_free_id
    expected_tokens = [
        token for _, text in rows if text for token in [*plain(text), eos_id]
    ]
    output_dir = str(tmp_path / "with a space")

    docs_df = with_conflicting_columns(create_corpus_df(spark, rows), "slot", "ids")
    index_df = write_shards(
        docs_df, tokenizer, output_dir, sequence_length=64, sequences_per_shard=50
    )
    index_rows = sorted(index_df.collect())
    sequences = list(read_sequences(output_dir))
    assert [row["slot"] for row in index_rows] == list(range(len(sequences)))
    assert sum(row["n_tokens"] for row in index_rows) == len(expected_tokens)
    rows_in_stream_order = sorted(index_rows, key=lambda row: row["sequence_no"])
    actual_tokens = np.concatenate(
        [sequences[row["slot"]] for row in rows_in_stream_order]
    ).tolist()
    assert actual_tokens == expected_tokens + [eos_id] * (-len(expected_tokens) % 64)
    assert rows_in_stream_order[0]["doc_ids"][:3] == [2, 3, 4]

    for slot in (0, 49, 50, 173, len(index_rows) - 1):
        row = index_rows[slot]
        shard_bytes = Path(output_dir, f"shard-{row['shard']:08d}.bin").read_bytes()
        assert (
            hashlib.sha256(shard_bytes[row["byte_offset"] :][:128]).hexdigest()
            == row["sha256"]
        )
        assert np.array_equal(list(read_sequences(output_dir, slot)), sequences[slot:])
    with pytest.raises(FileExistsError):
        write_shards(docs_df, tokenizer, output_dir)


def test_long_document_is_not_copied_per_sequence(spark, tokenizer, tmp_path):
    docs_df = create_corpus_df(spark, [(1, "a " * 2_000_000)])
    index_df = write_shards(docs_df, tokenizer, str(tmp_path), sequence_length=256)
    assert (
        sum(n_tokens for (n_tokens,) in collect_sorted_rows(index_df, "n_tokens"))
        == 2_000_002
    )
