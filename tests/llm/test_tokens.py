"""Compare token ids with the output of the tiktoken and tokenizers libraries on full texts."""

import hashlib
import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gazetile.llm import tokens

# Synthetic texts that stress the split pattern and the tree encoder's joins.
ALPHABET = [
    *"ab'stdlm  \n\t\r.,1é€中😀",
    "'ll",
    " the",
    *map(chr, (0, 0x1C, 0x85, 0xA0, 0x301, 0x1680, 0x2028, 0x3000)),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  ",
    "b",
    "it's   'quoted' \n\n ok<|endoftext|>\r\n",
    " " + "a" * 20_001,
    "=-" * 5_000 + "abc" * 3_000 + " " * 999 + "0" * 3_001,
    "Some words again and again. " * 100_000,
    *("".join(random.Random(seed).choices(ALPHABET, k=seed)) for seed in range(300)),
]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def library_bpe(ranks_path) -> tiktoken.Encoding:
    ranks = tokens.read_ranks(ranks_path)
    return tiktoken.Encoding(
        "test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tree(ranks_path) -> tokens.TreeEncoder:
    return tokens.TreeEncoder(tokens.read_ranks(ranks_path))


def reference_token_ids(file_name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    text=st.text("aeinrst", max_size=200)
    | st.lists(st.sampled_from(ALPHABET)).map("".join)
)
def test_tree_encoder_matches_standard_bpe(tree, library_bpe, text):
    assert tree.encode(text) == library_bpe.encode_ordinary(text)


def test_join_expands_window_to_cover_cascading_boundary_merges():
    encoder = tokens.TreeEncoder({b"a": 0, b"aa": 1})
    assert encoder.join((b"a",), (b"aa",) * 50) == (b"aa",) * 50 + (b"a",)
    assert encoder.join((), (b"a",)) == encoder.join((b"a",), ()) == (b"a",)


def test_edge_case_texts_round_trip_without_truncation(spark, ranks_path, library_bpe):
    rows = [
        (None, text, "old", "old", i)
        for i, text in enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:6])
    ]
    documents = spark.createDataFrame(
        rows, "doc_id long, text string, token_ids string, decoded string, `n.o` int"
    )
    result = tokens.decode_bpe(
        tokens.encode_bpe(documents.coalesce(2), ranks_path), ranks_path
    ).collect()
    assert [row["n.o"] for row in result] == list(range(len(rows)))
    for row in result:
        assert row.token_ids == library_bpe.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_decode_skips_null_ids_and_encode_handles_empty_input(spark, ranks_path):
    encoded = spark.createDataFrame(
        [(None,), ([64, None, 65],)], "token_ids array<int>"
    )
    assert [
        row.decoded for row in tokens.decode_bpe(encoded, ranks_path).collect()
    ] == [b"", b"ab"]
    assert (
        tokens.encode_bpe(
            spark.createDataFrame([], "text string"), ranks_path
        ).collect()
        == []
    )


def test_bpe_round_trip(spark, folder, corpus, library_bpe):
    expected = []
    for document in corpus:
        text = document["text"] or ""
        ids = library_bpe.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), text.encode())
        )
        expected.append((document["doc_id"], len(ids), *digests))
    assert sorted(tokens.bpe_round_trip(spark, folder).collect()) == expected


@pytest.mark.parametrize("widths", [tokens.CHUNK_WIDTHS, (1, 2, 4, 8, 8, 8)])
@pytest.mark.parametrize("n_ids", [1, 511, 512, 513, 3001])
def test_packed_ids_support_random_access(widths, n_ids):
    rng = np.random.default_rng(n_ids)
    ids = (rng.integers(2**31, size=n_ids) >> rng.integers(32, size=n_ids)).astype(
        np.int32
    )
    levels = tokens.pack_ids(ids, widths)
    assert tokens.unpack_ids(levels, n_ids).tolist() == ids.tolist()
    assert [tokens.id_at(levels, position) for position in range(n_ids)] == ids.tolist()


def test_small_ids_use_one_level_and_oversized_ids_raise():
    assert [len(level["chunks"]) for level in tokens.pack_ids(np.arange(256))] == [256]
    with pytest.raises(ValueError, match="12 bits"):
        tokens.pack_ids(np.array([4096]), (8, 4))


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_store_edge_case_rows_in_order(
    spark, many_partitions, tmp_path, file_name
):
    rows = [
        (-5, "again"),
        (-5, "again"),
        (-5, "tie"),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
    ]
    shuffled = random.Random(0).sample([(*row, "clash") for row in rows], len(rows))
    documents = spark.createDataFrame(
        shuffled, "doc_id long, text string, shard string"
    )
    path = f"{tmp_path}/out"
    tokens.write_token_files(
        documents, path, os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    )

    ids = reference_token_ids(file_name, [text for _, text in rows])
    expected = list(
        zip([doc_id for doc_id, _ in rows], accumulate(map(len, ids), initial=0), ids)
    )
    assert tokens.read_token_files(spark, path).orderBy("start").collect() == expected
    assert spark.read.parquet(f"{path}/shards").count() > 1

    stream = [token for doc_tokens in ids for token in doc_tokens]
    valid_positions = {
        0,
        len(stream) - 1,
        *random.Random(1).sample(range(len(stream)), 500),
    }
    positions = spark.createDataFrame(
        [(pos,) for pos in [*valid_positions, 0, None, -1, len(stream)]],
        "position long",
    )
    assert sorted(tokens.tokens_at(positions, path).collect()) == [
        (pos, stream[pos]) for pos in sorted(valid_positions)
    ]


def test_token_files_on_empty_input(spark, tmp_path):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens.write_token_files(
        spark.createDataFrame([], "doc_id long, text string"),
        f"{tmp_path}/out",
        tokenizer_path,
    )
    assert tokens.read_token_files(spark, f"{tmp_path}/out").collect() == []


def test_token_file_round_trip(spark, folder, corpus):
    ids = reference_token_ids(
        "byte_bpe_50k.json", [document["text"] for document in corpus]
    )
    expected = [
        (
            document["doc_id"],
            start,
            len(doc_tokens),
            zlib.crc32(pack_token_ids(doc_tokens)),
        )
        for document, doc_tokens, start in zip(
            corpus, ids, accumulate(map(len, ids), initial=0)
        )
    ]
    assert sorted(tokens.token_file_round_trip(spark, folder).collect()) == expected
