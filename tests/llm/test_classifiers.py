"""Tests for the language and toxicity classifiers. All languages and insults are fictional."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from searoom.llm.language_id import NetworkSettings, fit_network, identify_languages
from searoom.llm.sampling import sample_by_label
from searoom.llm.string_kernel import SubsequenceKernel
from searoom.llm.toxicity import fit_toxicity, score_toxicity, with_labels
from tests.llm.builders import documents, collect_ordered, random_text

ALPHABETS = {"north": "aeiklmnst", "south": "aeolmnrsu", "east": "абвгдежз"}
INSULTS = ["grobnik", "zlurgish", "snarfwit"]


@pytest.fixture(scope="module")
def network(spark):
    languages = [*ALPHABETS] * 60
    texts = [
        random_text(seed, 30, ALPHABETS[language])
        for seed, language in enumerate(languages)
    ]
    labelled_docs = documents(
        spark,
        [*texts, None, "123", "unlabelled"],
        lang=[*languages, "void", "digits", None],
    )
    return fit_network(labelled_docs, NetworkSettings(steps=200))


@pytest.fixture(scope="module")
def toxicity(spark):
    clean = [f"{random_text(seed, 12)}." for seed in range(300)]
    toxic = [
        f"{random_text(seed, 5)} {INSULTS[seed % 3]} {random_text(-seed, 6)}!"
        for seed in range(300, 390)
    ]
    return fit_toxicity(
        documents(
            spark, [*clean, *toxic, None, "x"], toxic=[0] * 300 + [1] * 90 + [1, None]
        )
    )


def test_identifies_language_of_unseen_texts(spark, network):
    languages = [*ALPHABETS] * 30
    texts = [
        random_text(1000 + seed, 6 + seed, ALPHABETS[language])
        for seed, language in enumerate(languages)
    ]
    assert (
        collect_ordered(
            identify_languages(documents(spark, texts), network), "lang_pred"
        )
        == languages
    )
    assert network.languages == sorted(ALPHABETS)


def test_aggregates_all_windows_and_marks_texts_without_letters_undetermined(
    spark, network
):
    mixed_text = f"{random_text(1, 50_000, ALPHABETS['north'])} {random_text(2, 150_000, ALPHABETS['south'])}"
    predictions = identify_languages(
        documents(spark, [mixed_text, None, "", "12 + 3 😀\n"]), network
    )
    assert collect_ordered(predictions, "lang_pred", "score") == [
        ("south", pytest.approx(0.75, abs=0.02)),
        *[("und", 0.0)] * 3,
    ]


def test_predictions_are_independent_of_batching(network):
    texts = [random_text(seed, 40 * seed) for seed in range(1, 20)]
    assert network.predict(texts) == [network.predict([text])[0] for text in texts]


def test_handles_empty_or_single_language_training_set(spark):
    docs = documents(spark, ["some text"], lang=["only"])
    assert fit_network(docs.limit(0)).predict(["text"]) == [("und", 0.0)]
    assert fit_network(docs, NetworkSettings(steps=2)).predict(["text"]) == [
        ("only", 1.0)
    ]


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("int(id < 7) label", "string(id) example")
    samples = [
        sample_by_label(df.repartition(n), lit(1), {0: 50, 1: 50}, {0: 4993, 1: 7})
        for n in (1, 5)
    ]
    assert samples[0] == samples[1]
    assert Counter(label for label, _ in samples[0]) == {0: 50, 1: 7}


def test_subsequence_kernel_matches_brute_force():
    kernel = SubsequenceKernel()
    rng = random.Random(1)

    def vectorize(word: str) -> Counter:
        weights, padded = Counter(), f" {word} "
        for indices in (
            combo
            for n in kernel.lengths
            for combo in combinations(range(len(padded)), n)
        ):
            if (gaps := indices[-1] - indices[0] + 1 - len(indices)) <= kernel.max_gaps:
                weights["".join(padded[i] for i in indices)] += kernel.decay**gaps
        return weights

    words = ["".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(25)]
    vectors = list(map(vectorize, words))
    gram_matrix = np.array(
        [[sum(a[subseq] * b[subseq] for subseq in a) for b in vectors] for a in vectors]
    )
    expected = gram_matrix / np.sqrt(
        np.outer(gram_matrix.diagonal(), gram_matrix.diagonal())
    )
    assert kernel.matrix(words, words) == pytest.approx(expected)
    coefficients = np.linspace(-1, 2, len(words))
    assert kernel.against(words, kernel.fold(words, coefficients)) == pytest.approx(
        expected @ coefficients, abs=1e-5
    )


def test_detects_obfuscated_insults_with_few_false_positives(spark, toxicity):
    variants = [
        *INSULTS,
        "GROBNIK!!",
        "grobbnik",
        "zluurgish",
        "snarfxwit",
        "g.r.o.b.n.i.k",
        "z l u r g i s h",
    ]
    toxic = [
        f"{random_text(seed + 500, 20)} {word} {random_text(seed + 600, 20)}"
        for seed, word in enumerate(variants)
    ]
    clean = [random_text(seed, 40) for seed in range(700, 800)]
    scores = np.array(
        collect_ordered(
            score_toxicity(documents(spark, toxic + clean), toxicity), "score"
        )
    )
    assert (scores[: len(toxic)] >= 0.3).all()
    assert (scores[len(toxic) :] >= 0.3).mean() <= 0.02


def test_detects_insult_at_end_of_long_text(spark, toxicity):
    texts = [
        f"{random_text(1, 12)} " * 20_000 + "grobnik",
        "grobnik",
        "x" * 300_000,
        None,
        "",
        "?!",
    ]
    results = collect_ordered(
        score_toxicity(documents(spark, texts), toxicity), "score", "worst_word"
    )
    assert [(score >= 0.3, word) for score, word in results[:2]] == [
        (True, "grobnik")
    ] * 2
    assert results[2][0] < 0.3
    assert results[3:] == [(0.0, None)] * 3


@pytest.mark.parametrize("labels", [[None, None], [0, 0], [1, 1], [0, 1]])
def test_flags_nothing_when_labels_are_uninformative(spark, labels):
    docs = spark.createDataFrame(
        [("the same words", label) for label in labels], "text string, toxic int"
    )
    assert all(
        row.score < 0.3 for row in score_toxicity(docs, fit_toxicity(docs)).collect()
    )


def test_resolves_duplicate_and_conflicting_labels(spark):
    labels = spark.createDataFrame(
        [(0, 0), (0, 1), (1, 0), (1, 0), (2, None), (None, 1)], "doc_id long, toxic int"
    )
    assert sorted(with_labels(documents(spark, ["a", "b", "c"]), labels).collect()) == [
        ("a", 1),
        ("b", 0),
    ]
