import numpy as np
import pyarrow as pa
import pytest

from searoom.llm.cross_polytope import CrossPolytope, hadamard_transform
from searoom.llm.similar_vectors import group_similar_vectors
from tests.llm import brute_force
from tests.llm.builders import collect_ordered


def embeddings(spark, vectors, labels, ids=None):
    row_numbers = list(range(len(vectors)))
    columns = {"row": row_numbers, "vec_id": ids or row_numbers, "label": labels}
    table = pa.table(
        columns | {"embedding": pa.array(list(vectors), pa.list_(pa.float64()))}
    )
    return spark.createDataFrame(table).repartition(3)


def test_link_counts_and_components_match_brute_force(spark, either_scale):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 48))
    cluster = centres[0] + 0.14 * rng.normal(size=(70, 48))
    chain = [
        np.cos(angle) * centres[1] + np.sin(angle) * centres[2]
        for angle in np.arange(0, 3, 0.13)
    ]
    vectors = np.array([*centres, *cluster, *chain, *cluster[:9], *(3 * cluster[:9])])
    labels = np.array([index % 11 == 0 for index in range(len(vectors))], int)
    actual = collect_ordered(
        group_similar_vectors(embeddings(spark, vectors, labels)),
        "n_links",
        "component_id",
    )
    assert actual == brute_force.similar_vectors(vectors, labels)
    assert len(set(actual)) > 60


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    vectors = [
        *invalid_vectors,
        *[[1.0, 2.0]] * 4,
        [1e300, 2e300],
        [1e-300, 2e-300],
        [1.0, 2.0, 0.0],
        [-1.0, -2.0],
    ]
    labels = [1] * 12 + [None, None] + [1] * 6
    ids = [*range(14), 14, 14, None, 17, 18, 19]
    actual = collect_ordered(
        group_similar_vectors(embeddings(spark, vectors, labels, ids)),
        "n_links",
        "component_id",
        "kept",
    )
    assert actual[:14] == [(0, vec_id, True) for vec_id in range(14)]
    assert actual[14:] == [
        (3, 14, True),
        (3, 14, True),
        (3, 14, False),
        (3, 14, False),
        (0, 18, True),
        (0, 19, True),
    ]


def test_cosine_threshold_is_inclusive_and_label_column_is_optional(spark):
    embeddings_df = embeddings(spark, [[4.0, 3.0], [1.0, 0.0]], labels=[1, 2])
    assert collect_ordered(
        group_similar_vectors(embeddings_df, 0.8, label_column=None), "n_links"
    ) == [1, 1]


def test_recall_at_threshold_and_multiprobe_gain():
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.normal(size=(3000, 64, 2)))[0]
    vectors = axes[..., 0]
    neighbours = 0.98 * axes[..., 0] + np.sqrt(1 - 0.98**2) * axes[..., 1]
    lsh = CrossPolytope()
    collisions = lsh.probes(vectors) == lsh.probes(neighbours)[:, :, :1]
    assert collisions.any(axis=(1, 2)).all()
    assert collisions.any(axis=2).mean() > 1.5 * collisions[:, :, 0].mean()
    assert (lsh.probes(vectors) == lsh.probes(axes[..., 1])[:, :, :1]).mean() < 1e-4


@pytest.mark.parametrize(
    ("size", "n_vectors", "cosine"),
    [(64, 10**9, 0.98), (300, 10**4, 0.95), (3, 100, 0.9)],
)
def test_tuned_lsh_tables_maintain_recall_and_sparsity(size, n_vectors, cosine):
    axes = np.linalg.qr(np.random.default_rng(3).normal(size=(300, size, 2))).Q
    lsh = CrossPolytope.suited_to({size: n_vectors}, cosine)
    collisions = (
        lsh.probes(axes[..., 0])
        == lsh.probes(axes @ [cosine, np.sqrt(1 - cosine**2)])[:, :, :1]
    )
    assert collisions.any(axis=(1, 2)).all()
    assert (2 * max(size, 32)) ** lsh.hashes_per_table > 10 * n_vectors


def test_fast_transform_yields_orthonormal_hadamard_matrix():
    transform = hadamard_transform(np.eye(16))
    assert np.allclose(np.abs(transform), 0.25)
    assert np.allclose(transform @ transform.T, np.eye(16))
