import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from fundloom.llm import queries
from fundloom.llm.bpe import BpeVocabulary
from tests.llm.support import TEXT_SCHEMA, generate_text
from tests.support import make_df, collect_sorted_rows

FRAGMENTS = [
    "a",
    "the",
    " ",
    "\n",
    "'",
    "s",
    "'ll",
    "0",
    "=",
    "é",
    "語",
    "🙂",
    " ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def pairs(path) -> BpeVocabulary:
    return BpeVocabulary.load(path)


@pytest.fixture(scope="module")
def library(path) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(path))


def encode_in_chunks(vocab: BpeVocabulary, text: str, chunk_size: int) -> list[int]:
    chunks = [
        vocab.encode(text[start : start + chunk_size])
        for start in range(0, len(text), chunk_size)
    ]
    return vocab.concatenate(chunks).tolist()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 2, 3, 701])),
        min_size=1,
    ),
    st.sampled_from([37, 333, 1001]),
)
def test_chunked_encoding_matches_full_text_encoding(pairs, library, runs, chunk_size):
    text = "".join(fragment * count for fragment, count in runs)
    assert (
        encode_in_chunks(pairs, text, chunk_size)
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("unit", ["a", "ab", "\n", "0", "'s", "語", " \n"])
def test_realigns_tokens_when_chunk_boundary_splits_repeated_run(pairs, library, unit):
    text = f"x{unit * 30_000}y"
    assert (
        encode_in_chunks(pairs, text, 7001)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_very_long_whitespace_run_round_trips(pairs):
    assert pairs.decode(pairs.encode(text := "\n" * 2_000_001 + "a")) == text


def test_unicode_character_classes_match_reference_tokenizer(pairs, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 37),
    ]
    text = "".join(
        f"{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points
    )
    assert (
        pairs.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_token_digests_match_reference_tokenizer(spark, corpus_dir, library):
    def build_expected_row(doc):
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        hash_inputs = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        )

    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    assert collect_sorted_rows(queries.token_digests(spark, corpus_dir)) == sorted(
        map(build_expected_row, docs)
    )


def test_tree_merge_preserves_duplicate_and_null_keys(spark, library):
    first_text = generate_text(1, 300, "cc")
    second_text = generate_text(2, 200) + "<|endoftext|>"
    rows = [
        (None, first_text),
        (1, first_text),
        (1, first_text),
        (1, second_text),
        (2, None),
        (3, "short"),
    ]
    tokenizer = queries.load_tokenizer(spark)
    encoded_df = tokenizer.encode(
        make_df(f"{TEXT_SCHEMA}, ids string", rows), leaf_chars=100
    )
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    actual = encoded_df.withColumn("text", tokenizer.decoded("ids")).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert tokenizer.encode(make_df(TEXT_SCHEMA, [])).isEmpty()


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, library):
    truncated_ids = library.encode("a🙂").ids[:-1]
    ids_df = make_df(
        "n int, ids array<int>",
        [(1, None), (2, [64, None, 99_999, 50256]), (3, truncated_ids)],
    )
    decoded_df = ids_df.select("n", queries.load_tokenizer(spark).decoded("ids"))
    assert collect_sorted_rows(decoded_df) == [
        (1, ""),
        (2, "a<|endoftext|>"),
        (3, library.decode(truncated_ids)),
    ]


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        BpeVocabulary.load(path.with_name("word_bpe_49k.json"))
