import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from searoom.llm.decontamination import decontaminate, flag_contaminated
from searoom.llm.edit_search import EditDistanceIndex, myers_distance
from tests.llm.brute_force import substring_distance
from tests.llm.builders import documents, collect_ordered, random_text


def add_typos(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index] + rng.choice(["", "a", "á"]) + text[index + rng.randrange(2) :]
        )
    return text


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


@settings(deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
def test_myers_distance_matches_brute_force(pattern, text):
    assert myers_distance(pattern, text) == substring_distance(pattern, text)


def test_index_filters_have_no_false_negatives():
    rng, n_matches = random.Random(1), 0
    for error_rate in (0, 0.01, 0.1, 0.1, 0.1, 0.3):
        patterns = [
            "".join(rng.choices("abcá", k=size)) for size in (1, 9, 30, 64, 65, 150)
        ]
        texts = [
            add_typos(
                "bc" * rng.randrange(3) + pattern,
                rng.randrange(int(2.5 * error_rate * len(pattern)) + 2),
                rng,
            )
            for pattern in patterns * 5
        ]
        distances = [
            dict(enumerate(substring_distance(pattern, text) for pattern in patterns))
            for text in texts
        ]
        expected = [
            {
                i: edits
                for i, edits in row.items()
                if edits <= int(error_rate * len(patterns[i]))
            }
            for row in distances
        ]
        assert EditDistanceIndex(patterns, error_rate).find(texts) == expected
        n_matches += sum(edits > 3 for row in expected for edits in row.values())
    assert n_matches > 20


def test_flags_documents_within_edit_distance_threshold(spark, either_scale):
    first_item = random_text(1)[:100]
    second_item = random_text(2, 40)

    def corrupt_first_item(n_edits: int) -> str:
        return "".join(
            "#" if i % 9 == 4 and i // 9 < n_edits else char
            for i, char in enumerate(first_item)
        )

    benchmark = items(
        spark,
        [
            (7, first_item),
            (7, first_item),
            (8, second_item),
            (3, second_item),
            (9, None),
            (10, ""),
            (11, "ab"),
        ],
    )
    texts = [
        f"{random_text(3)} {first_item} {random_text(4)}",
        first_item.upper().replace(" ", " \n "),
        corrupt_first_item(10),
        corrupt_first_item(11),
        f"{random_text(5, 200_000)} {corrupt_first_item(2)} {second_item}",
        first_item[:50],
        first_item[50:],
        "",
        None,
    ]
    docs = documents(spark, texts)
    leaks = [
        list(map(tuple, matches))
        for matches in collect_ordered(flag_contaminated(docs, benchmark), "leaks")
    ]
    assert leaks == [
        [(0, 7)],
        [(0, 7)],
        [(10, 7)],
        [],
        [(0, 3), (0, 8), (2, 7)],
        [],
        [],
        [],
        [],
    ]
    assert collect_ordered(decontaminate(docs, benchmark), "doc_id") == [3, 5, 6, 7, 8]


def test_handles_empty_benchmark_and_null_item_id(spark):
    docs = documents(spark, [random_text(1)])
    assert collect_ordered(
        flag_contaminated(docs, items(spark, [])), "contaminated"
    ) == [False]
    assert collect_ordered(
        flag_contaminated(docs, items(spark, [(None, random_text(1))])), "contaminated"
    ) == [True]


def test_reports_minimum_distance_for_duplicate_item_ids(spark, either_scale):
    item = random_text(1, 40)
    variants = [(5, "#" * n_edits + item[n_edits:]) for n_edits in (4, 2, 3, 6)]
    docs = documents(spark, [item, item, random_text(2)], ids=[1, 1, None]).withColumn(
        "tags", expr("map('a', 1)")
    )
    flagged = flag_contaminated(docs, items(spark, [*variants, (None, item)]))
    assert [
        list(map(tuple, matches)) for matches in collect_ordered(flagged, "leaks")
    ] == [[(0, None), (2, 5)]] * 2 + [[]]
    assert [
        row.text
        for row in decontaminate(docs.select("text"), items(spark, variants)).collect()
    ] == [random_text(2)]
