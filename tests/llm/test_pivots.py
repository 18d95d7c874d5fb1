import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lendlake.llm import ragged
from lendlake.llm.pivots import (
    PivotIndexConfig,
    quantize_int8,
    cosine_ceilings,
    find_near_duplicates,
)
from tests.llm.corpus import groups, table, with_conflicting_columns
from tests.support import collect_multiset, collect_dict


def embeddings(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_exact_adjacency(vectors):
    return (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


@pytest.mark.parametrize("width", [1, 2, 3, 64, 1000])
def test_int8_quantization_causes_no_false_negatives(width):
    rng = np.random.default_rng(width)
    gaussian = rng.normal(size=(200, width))
    # One large component sets the scale, so all others have a rounding error of almost 0.5.
    worst_case = rng.choice([-0.499, 0.499, 0.501], (200, width))
    worst_case[:, 0] = 127
    vectors = np.vstack([gaussian, worst_case, rng.standard_cauchy((200, width))])

    quantized = ragged.unpack_matrix(quantize_int8(pa.array(vectors.tolist())), np.int8)
    slack = (
        cosine_ceilings(quantized, quantized)
        - normalize_vectors(vectors) @ normalize_vectors(vectors).T
    )
    assert slack.min() >= 0 and slack[:200, :200].max() < 0.05


def test_pairs_near_threshold_have_high_recall_and_no_false_positives(spark):
    base, noise = np.random.default_rng(1).normal(size=(2, 3000, 64))
    base = normalize_vectors(base)
    orthogonal = normalize_vectors(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    cosines = np.resize([0.9001, 0.8999], (3000, 1))
    vectors = np.vstack(
        [base, 3 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )

    result_df = find_near_duplicates(embeddings(spark, enumerate(vectors.tolist())))
    degrees = np.array(
        [
            degree
            for _, degree in sorted(
                collect_dict(result_df, "vec_id", "n_links").items()
            )
        ]
    )
    expected_degrees = compute_exact_adjacency(vectors).sum(axis=1)
    assert expected_degrees.sum() == 3000 and (degrees <= expected_degrees).all()
    assert degrees.sum() / expected_degrees.sum() > 0.98


def test_cluster_spanning_many_tiles_has_exact_link_counts(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=8) + 0.3 * rng.normal(size=(150, 8))
    vectors = np.vstack([rng.normal(size=(100, 8)), cluster, cluster[[0] * 120]])
    config = PivotIndexConfig(max_pivots=8, block_vectors=64)
    result_df = find_near_duplicates(
        embeddings(spark, enumerate(vectors.tolist())), config
    )

    adjacency = compute_exact_adjacency(vectors)
    components = groups(range(len(vectors)), np.argwhere(adjacency).tolist())
    assert collect_multiset(result_df) == Counter(
        (n, adjacency[n].sum(), min(component), n == min(component))
        for n, component in components.items()
    )


def test_invalid_vectors_are_unmatched_and_duplicates_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e-300]),
        (None, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [0.0, 0.0, 1.0]),
        (24, [0.0, 0.0, 2.0]),
        (None, [0.0, -1.0]),
    ]
    expected = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 22, None)]
    expected += [(20, 3, 20, True)] * 2 + [(21, 3, 20, False), (None, 3, 20, False)]
    expected += [(23, 1, 23, True), (24, 1, 23, False)]
    assert collect_multiset(find_near_duplicates(embeddings(spark, rows))) == Counter(
        expected
    )
