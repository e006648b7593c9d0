import base64
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col
from tokenizers import Tokenizer

from searoom.errors import MissingInputError
from searoom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode, encode, round_trip
from searoom.llm.corpus import get_tokenizer_path
from searoom.llm.token_counts import PrefixCounter, count_tokens, longest_prefix
from tests.llm.builders import documents, collect_ordered, random_text

TEXT_FRAGMENTS = [
    *" \n\t\0\x1c\x85\xa0'.-aeé中😀𝐀1",
    "  ",
    "'re",
    "'ll",
    "'s",
    "the",
    "ing",
    "00",
    "<|endoftext|>",
    "<|",
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library_ids(ranks):
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def finely_cut(ranks):
    return ByteBpe(ranks, part_chars=2)


@settings(deadline=None, database=None, max_examples=400)
@given(text=EDGE_CASE_TEXTS)
def test_prefix_counts_match_encoding_each_prefix(counter, library_count, text):
    assert counter.prefix_counts(text).tolist() == [
        library_count(text[:end]) for end in range(len(text) + 1)
    ]


def test_token_counts_match_reference_tokenizer(spark, counter, library_count):
    texts = [
        None,
        "",
        random_text(1, 200_000),
        "a" * 100_001,
        " " * 5000 + "x",
        "=" * 3001,
        "<|endoftext|>" * 3,
    ]
    assert collect_ordered(
        count_tokens(documents(spark, texts), counter), "n_tokens"
    ) == list(map(library_count, texts))


def test_prefix_table_gives_longest_prefix_within_token_budget(
    spark, counter, library_count
):
    texts = ["An internationalization   problem\n\nfor 😀 everyone", ""]
    budgets = [0, 2, 7, 99]
    counts_df = count_tokens(documents(spark, texts), counter, budgets, keep_table=True)
    prefix_lengths = array(
        *(longest_prefix(col("prefix_tokens"), budget) for budget in budgets)
    )
    for text, actual in zip(
        texts,
        collect_ordered(
            counts_df.withColumn("later", prefix_lengths), "fitting_chars", "later"
        ),
    ):
        expected = [
            max(n for n in range(len(text) + 1) if library_count(text[:n]) <= budget)
            for budget in budgets
        ]
        assert actual == (expected, expected)


def test_rejects_unsupported_tokenizer_and_unset_tokenizer_dir(monkeypatch):
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(get_tokenizer_path("word_bpe_49k.json"))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(MissingInputError):
        get_tokenizer_path("byte_bpe_50k.json")


@settings(deadline=None, database=None, max_examples=400)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_chunking_preserves_token_ids(finely_cut, library_ids, text):
    assert np.frombuffer(finely_cut.encode(text), "<u4").tolist() == library_ids(text)


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, library_ids):
    texts = [None, "", "Grüße  aus\n\n東京 <|endoftext|>", random_text(1, 200_000)]
    docs = documents(spark, texts)
    bpe = ByteBpe(ranks)
    expected = [
        (np.array(ids, "<u4").tobytes(), len(ids), (text or "").encode())
        for text in texts
        for ids in [library_ids(text or "")]
    ]
    assert (
        collect_ordered(
            decode(encode(docs, bpe), bpe), "token_ids", "n_tokens", "decoded"
        )
        == expected
    )
    assert (
        collect_ordered(round_trip(docs, bpe), "token_ids", "n_tokens", "decoded")
        == expected
    )


@pytest.mark.parametrize("sign", ["a", " ", "7", "漢"])
def test_million_character_run_round_trips(ranks, sign):
    bpe, text = ByteBpe(ranks), sign * 1_100_000 + "x"
    assert bpe.decode(bpe.encode(text)) == text.encode()


def test_decode_returns_raw_bytes_and_null_for_invalid_ids(spark, ranks):
    partial_utf8_ids = np.array([ranks[b"\xe6"]], "<u4").tobytes()
    docs = documents(
        spark, [""] * 5, token_ids=[partial_utf8_ids, b"", None, b"\1\2\3", b"\xff" * 4]
    )
    assert collect_ordered(decode(docs, ByteBpe(ranks)), "decoded") == [
        b"\xe6",
        b"",
        None,
        None,
        None,
    ]
