import random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searoom.llm import bucket_pointers
from searoom.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.builders import (
    documents,
    replace_random_words,
    collect_ordered,
    random_text,
)


def removed(docs, **options):
    rows = collect_ordered(
        remove_repeated_passages(docs, **options), "removed_spans", "kept_bytes"
    )
    return [(list(map(tuple, spans)), bytes(kept_bytes)) for spans, kept_bytes in rows]


def test_removed_spans_match_brute_force(spark, either_scale):
    passage = random_text(1, 70)
    line = random_text(2, 14)
    texts = [
        *(
            f"{random_text(seed, seed % 40)} {passage} {random_text(-seed, seed % 30)}"
            for seed in range(10, 40)
        ),
        *(
            f"{random_text(seed)}\n{line}\n{random_text(seed + 100)}"
            for seed in range(40, 70)
        ),
        *(replace_random_words(random_text(3, 300), seed, 4) for seed in range(8)),
        *(f"{delimiter}{random_text(4)[:199]}{delimiter}" for delimiter in "XY"),
        *(f"{delimiter}{random_text(5)[:200]}{delimiter}" for delimiter in "XY"),
        *(
            f"{delimiter}{random_text(6, 40, 'äöü漢字')}{delimiter}"
            for delimiter in "éè"
        ),
        f"{random_text(7)}|{random_text(8)}|{random_text(7)}",
        *[
            "z" * 200,
            "y" * 201,
            "ab" * 100 + "a",
            "cd" * 101,
            random_text(9),
            random_text(9),
            "short",
            "short",
            "",
            None,
        ],
    ]
    assert removed(documents(spark, texts)) == brute_force.repeated_passages(texts, 200)


@pytest.mark.parametrize("length", [8, 21])
def test_handles_repetitive_texts_with_two_letter_alphabet(spark, either_scale, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randrange(15 * length)))
        for _ in range(2 * length)
    ]
    assert removed(
        documents(spark, texts), min_bytes=length
    ) == brute_force.repeated_passages(texts, length)


def test_handles_long_texts_and_null_or_duplicate_ids(spark):
    long_text = random_text(1, 40_000)
    texts = [
        long_text,
        long_text[32_600:33_100],
        long_text[-300:],
        "-" * 150_000,
        random_text(2),
        random_text(2),
        random_text(3),
        random_text(4),
        random_text(4),
    ]
    docs = documents(spark, texts, ids=[None, None, 1, 1, 2, 2, 2, None, None])
    assert removed(docs) == brute_force.repeated_passages(texts, 200)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"abababab", b"aaaaaaaaaaa"]),
        min_size=1,
        max_size=40,
    ).map(b"".join)
)
def test_bucket_pointer_refinement_sorts_suffixes(text):
    with patch.object(bucket_pointers, "_SUFFIXES_AT_ONCE", 4):
        suffix_array, _ = bucket_pointers.sort_suffixes(
            bucket_pointers.encode_q_grams(text), len(text) + 1
        )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
