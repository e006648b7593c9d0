import random

import pytest

from searoom.llm import line_dedup
from searoom.llm.line_dedup import drop_repeated_lines
from tests.llm import brute_force
from tests.llm.builders import documents, collect_ordered, random_text

RESULT_COLUMNS = ("n_lines", "n_dropped", "kept_text")


def corpus() -> list:
    rng = random.Random(1)
    shared_lines = [
        "Menu",
        " menu\r",
        "\tMENU\v",
        "menu ",
        "É",
        "é",
        "",
        " ",
        *(random_text(seed, 3) for seed in range(25)),
    ]
    texts = [
        "\n".join([random_text(100 + seed, 5), *rng.choices(shared_lines, k=5)])
        for seed in range(60)
    ]
    return [
        *texts,
        *["in nine"] * 9,
        *["in ten\n"] * 10,
        "\n".join(["in one"] * 30),
        "",
        None,
        "\n",
    ]


@pytest.mark.parametrize("keep_first", [False, True])
def test_line_dedup_matches_brute_force(spark, either_scale, keep_first):
    cleaned = drop_repeated_lines(documents(spark, corpus()), keep_first=keep_first)
    assert collect_ordered(cleaned, *RESULT_COLUMNS) == brute_force.repeated_lines(
        corpus(), 10, keep_first
    )


def test_undersized_filters_do_not_affect_results(spark):
    cleaned = drop_repeated_lines(
        documents(spark, corpus()), min_documents=2, bits_per_line=0.01
    )
    assert collect_ordered(cleaned, *RESULT_COLUMNS) == brute_force.repeated_lines(
        corpus(), 2
    )


def test_few_unique_lines_are_shuffled(spark, either_scale, monkeypatch):
    candidate_counts = []
    original_confirm = line_dedup._confirm

    def confirm_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_confirm(candidates, *args)

    monkeypatch.setattr(line_dedup, "_confirm", confirm_spy)
    texts = [
        "\n".join(["shared", *(f"line {doc} {line}" for line in range(100))])
        for doc in range(50)
    ]
    assert (
        collect_ordered(drop_repeated_lines(documents(spark, texts)), "n_dropped")
        == [1] * 50
    )
    assert 50 <= candidate_counts[0] < 150


def test_handles_long_texts_short_lines_and_null_or_duplicate_ids(spark):
    long_line = "x" * 1_200_000
    docs = documents(
        spark,
        [f"{long_line}\néé", f"éé\n{long_line}", "yes\n" * 100_000, "yes"],
        ids=[None, 3, 3, 1],
    )
    cleaned = drop_repeated_lines(docs, min_documents=2, min_chars=3, keep_first=True)
    assert collect_ordered(cleaned, *RESULT_COLUMNS) == [
        (2, 1, "éé"),
        (2, 0, f"éé\n{long_line}"),
        (100_001, 100_000, ""),
        (1, 0, "yes"),
    ]
