"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, element_at, size

from searoom.llm.boosting import BoostedTrees
from searoom.llm.personal_data import (
    calibrate_threshold,
    find_personal_data,
    fit_span_model,
)
from searoom.llm.pii_examples import generate_example_sentences
from tests.llm.brute_force import find_pii_spans
from tests.llm.builders import documents, collect_ordered, random_text


def certain(spans) -> list[tuple]:
    return sorted((span.kind, span.start, span.end) for span in spans if span.certain)


def test_rule_based_spans_match_brute_force(spark, span_model):
    chars = "ab@.-+ ()1é😀\n\x01\ufeff"
    fragments = [
        *chars,
        "x@y.zz",
        "1.2.3.4",
        "255",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "+49 30 1234",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(1500)] + [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]
    actual = collect_ordered(
        find_personal_data(documents(spark, texts), span_model), "pii"
    )
    assert list(map(certain, actual)) == [
        sorted(find_pii_spans(text)) for text in texts
    ]
    assert {span.kind for spans in actual for span in spans if span.certain} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_ambiguous_candidates_are_classified_by_format_and_context(spark, span_model):
    redactions = {
        "Please call 2025550143 tonight": "Please call [PHONE] tonight",
        "Your order number 2025550143 is late": None,
        "She was born 14/03/1985 by the sea": "She was born [BIRTH_DATE] by the sea",
        "The bridge opened 14/03/1985 at 10:30:15": None,
        "😀 jo [at] example [dot] com é": "😀 [EMAIL] é",
        "\ufeffso +1 (202) 555-0143 4111111111111111 then": "\ufeffso [PHONE] [CARD] then",
        "under 900-12-3456, with password=0badc0ffee15900d11": "under [NATIONAL_ID], with password=[SECRET]",
        "pay to DE00 1234 5678 9012 3456 78 soon": "pay to [IBAN] soon",
        "from 192.0.2.1@example.com only": "from [EMAIL] only",
        "In 1984 some 12 000 people read version 3.10.1234.5": None,
        random_text(1): None,
        "": None,
        None: None,
    }
    actual = collect_ordered(
        find_personal_data(documents(spark, list(redactions)), span_model),
        "redacted_text",
    )
    assert actual == [redacted or text for text, redacted in redactions.items()]


def test_precision_and_recall_on_unseen_values(spark, span_model):
    unseen = generate_example_sentences(spark, per_pattern=19).subtract(
        generate_example_sentences(spark)
    )
    rows = find_personal_data(unseen, span_model).collect()
    true_positives = [
        tuple(row.spans[0]) in [span[:3] for span in row.pii]
        for row in rows
        if row.spans
    ]
    false_positives = [
        any(not span.certain for span in row.pii) for row in rows if not row.spans
    ]
    assert np.mean(true_positives) > 0.95
    assert np.mean(false_positives) < 0.03


def test_handles_long_runs_and_many_spans(spark, span_model):
    texts = [
        f"{fragment * 200_000} a@b.cd" for fragment in ("x", "1", "1 ", "a.", "+1")
    ] + ["é a@b.cd" * 10_000]
    result = find_personal_data(documents(spark, texts), span_model).withColumn(
        "last", element_at("pii", -1)
    )
    assert collect_ordered(result.withColumn("n", size("pii")), "n", "last.end") == [
        (text.count("@"), len(text)) for text in texts
    ]


def test_rules_apply_without_training_examples(spark):
    model = fit_span_model(generate_example_sentences(spark).limit(0))
    result = find_personal_data(documents(spark, ["a@b.cd, call 202-555-0143"]), model)
    assert collect_ordered(result, "redacted_text") == ["[EMAIL], call 202-555-0143"]


def test_physical_plan_has_no_python_udfs_or_shuffles(spark, span_model):
    result = find_personal_data(
        spark.range(3).selectExpr("string(id) text"), span_model
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert [
        node for node in ("Python", "Arrow", "Exchange", "RDD") if node in plan
    ] == []


def test_boosted_trees_learn_interaction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(1).integers(0, 10, (400, 4))
    labels = (features[:, 0] > 3) != (features[:, 2] > 6)
    trees = BoostedTrees.fit(features[:300], labels[:300])
    assert ((trees.probabilities(features) > 0.5) == labels).all()
    features_df = documents(spark, [""] * len(features), features=features.tolist())
    scores = collect_ordered(
        features_df.withColumn("score", trees.probability(col("features"))), "score"
    )
    assert scores == pytest.approx(trees.probabilities(features))


def test_thresholds_trade_recall_for_precision():
    scores = np.array([0.1, 0.3, 0.5, 0.7, 0.9])
    labels = np.array([False, True, False, True, True])
    assert [
        calibrate_threshold(scores, labels, precision) for precision in (0.75, 1)
    ] == pytest.approx([0.2, 0.6])
    assert calibrate_threshold(scores, ~labels, 0.9) > 1
