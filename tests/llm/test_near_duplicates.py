import pytest
from pyspark.sql.functions import col, collect_list, count_if, when

from searoom.llm import near_duplicates, tiles
from searoom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from searoom.llm.odd_sketch import MinHashSettings, sketch_distances
from tests.llm import brute_force
from tests.llm.builders import (
    documents,
    replace_random_words,
    collect_ordered,
    random_text,
    words,
)


def test_groups_match_brute_force(spark, either_scale):
    loose_group = [
        replace_random_words(random_text(1, 120), seed, seed % 5) for seed in range(90)
    ]
    chain = [
        " ".join(words(2, 400)[start : start + 100]) for start in range(0, 300, 12)
    ]
    at_threshold = [random_text(3, 34), random_text(3, 44)]
    below_threshold = [random_text(4, 78), random_text(4, 103)]
    short_texts = [
        "one two",
        "ONE\t\vtwo\n",
        "two one",
        "one",
        "É a",
        "é a",
        "a b",
        "a b",
        "a a a a a",
        "a " * 9,
    ]
    texts = [
        *loose_group,
        *chain,
        *at_threshold,
        *below_threshold,
        *short_texts,
        None,
        "",
        " \n",
        None,
        "",
    ]
    grouped = group_near_duplicates(documents(spark, texts))
    expected = brute_force.near_duplicates(texts)
    assert collect_ordered(grouped, "n_shingles", "component_id", "kept") == [
        (n_shingles, component_id, component_id == doc_id)
        for doc_id, (n_shingles, component_id) in enumerate(expected)
    ]
    assert [component_id for _, component_id in expected[114:119]] == [
        90,
        115,
        115,
        117,
        118,
    ]


def test_long_texts_are_compared_without_truncation(spark):
    prefix = random_text(1, 60_000)
    texts = [
        f"{prefix} {random_text(2, 60_000)}",
        f"{prefix} {random_text(3, 60_000)}",
        f"x {prefix} {random_text(3, 59_000)}",
    ]
    assert collect_ordered(
        group_near_duplicates(documents(spark, texts)), "component_id"
    ) == [0, 1, 1]


def test_handles_null_and_duplicate_ids(spark):
    texts = [
        random_text(1),
        random_text(1),
        random_text(1),
        random_text(2),
        random_text(3),
        random_text(3),
        random_text(4),
        None,
        None,
    ]
    docs = documents(spark, texts, ids=[5, 5, None, 5, None, None, None, 7, 7])
    assert collect_ordered(group_near_duplicates(docs), "component_id", "kept") == [
        *[(5, True), (5, True), (5, False), (5, True)],
        *[(None, True)] * 3,
        *[(7, True)] * 2,
    ]
    deduplicated_texts = sorted(
        collect_ordered(drop_near_duplicates(docs), "text"), key=str
    )
    assert deduplicated_texts == sorted(
        [random_text(1), random_text(2), random_text(3), random_text(4), None, None],
        key=str,
    )


def test_large_group_avoids_all_pairs_comparison(spark, monkeypatch):
    comparison_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(group_members, *args):
        pair_counts = (
            group_members.distinct()
            .groupBy("group")
            .agg(count_if("is_host") * count_if(~col("is_host")))
        )
        comparison_counts.extend(count for _, count in pair_counts.collect())
        return original_confirm(group_members, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    texts = [replace_random_words(random_text(1, 200), seed, 1) for seed in range(1500)]
    assert collect_ordered(drop_near_duplicates(documents(spark, texts)), "doc_id") == [
        0
    ]
    assert sum(comparison_counts) < 10 * len(texts)


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    settings = MinHashSettings()

    def compute_distance(seed: int, n_shared: int) -> int:
        shingle_sets = (
            settings.shingles(random_text(seed, size + 4).encode())
            for size in (n_shared, 200)
        )
        (_, left_sketch), (_, right_sketch) = map(settings.signature, shingle_sets)
        return sketch_distances(left_sketch, right_sketch)

    assert (
        max(compute_distance(seed, 150) for seed in range(500))
        <= settings.max_sketch_distance
    )
    assert (
        min(compute_distance(seed, 100) for seed in range(500))
        > settings.max_sketch_distance
    )


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 10)
    members = spark.range(120).selectExpr(
        "id node",
        "0L bucket",
        "id < 30 is_left",
        "id >= 20 is_right",
        "30L n_left",
        "100L n_right",
    )
    side_aggs = (
        collect_list(when(col(side), col("node"))) for side in ("on_left", "on_right")
    )
    tile_rows = tiles.assign_tiles(members).groupBy("tile").agg(*side_aggs).collect()
    pairs = sorted((a, b) for _, left, right in tile_rows for a in left for b in right)
    assert pairs == [(a, b) for a in range(30) for b in range(20, 120)]
    assert max(len(left) + len(right) for _, left, right in tile_rows) < 40


def test_settings_reject_too_few_samples_for_bands():
    with pytest.raises(ValueError):
        MinHashSettings(n_samples=64)
