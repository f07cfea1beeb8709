"""Robust estimates against plain steps and a search through all subsets, and groups of any size judged without a jump."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from flowcut.llm.outliers import CONSISTENCY, COVERAGE, FLOORS, LEAST_FALL, judge_documents, robust_estimates

ROWS = "grp string, " + ", ".join(f"{name} double" for name in FLOORS)


LEAST = np.diag([floor * floor for floor in FLOORS.values()])


def _spread(points: np.ndarray) -> np.ndarray:
    return CONSISTENCY * np.cov(points.T, bias=True) + LEAST


def _log_det(points: np.ndarray) -> float:
    return np.linalg.slogdet(_spread(points))[1]


def _plain_estimate(points: np.ndarray) -> float:
    """Concentration steps from the three quartiles; the smallest determinant on the way."""
    ordered, found = np.sort(points, axis=0), []
    low, middle, high = (ordered[int(np.ceil(part * len(points))) - 1] for part in (0.25, 0.5, 0.75))
    for centre in (low, middle, high):
        inverse, before = np.diag(1 / (((high - low) / 1.35) ** 2 + np.diag(LEAST))), np.inf
        while True:
            far = np.einsum("ij,jk,ik->i", points - centre, inverse, points - centre)
            near = points[far <= np.sort(far)[int(np.ceil(COVERAGE * len(points))) - 1] * (1 + 1e-9)]
            found.append(_log_det(near))
            if not found[-1] < before - LEAST_FALL:
                break
            before, centre, inverse = found[-1], near.mean(axis=0), np.linalg.inv(_spread(near))
    return min(found)


def test_estimates_equal_plain_steps_and_leave_out_far_points(spark):
    """In groups of 12 with three far points, no nine documents have a smaller determinant.

    With fewer far points the steps may end beside the smallest determinant, as in any
    such search; there the estimates only have to equal the plain version.
    """
    draw, groups = np.random.default_rng(5), {}
    for k in range(16):
        points = draw.normal(size=(12 if k < 12 else 301, 4)) * [1.0, 0.1, 0.3, 0.3]
        points[: k % 4] += draw.choice([-9, 9], size=(k % 4, 4))
        groups[str(k)] = points
    groups["one"], groups["equal"] = np.ones((1, 4)), np.ones((7, 4))
    rows = spark.createDataFrame([(k, *map(float, p)) for k, points in groups.items() for p in points], ROWS)
    found = {r["grp"]: r for r in robust_estimates(rows).collect()}
    assert set(found) == set(groups)
    for k in map(str, range(16)):
        assert abs(found[k]["log_det"] - _plain_estimate(groups[k])) < 1e-6
    for k in ("3", "7", "11"):
        assert abs(found[k]["log_det"] - min(_log_det(groups[k][list(chosen)]) for chosen in combinations(range(12), 9))) < 1e-6
    assert np.allclose([found["one"][f"m{i}"] for i in range(4)], 1) and np.allclose(found["equal"]["spread"], 0)


def test_one_more_document_hardly_changes_a_group(spark):
    """Distances in a group of 199, 200 and 201 documents beside a large source of the same language."""
    draw = np.random.default_rng(3)

    def text(length: int) -> str:
        return " ".join("".join(draw.choice(list("abcdefghij"), size=max(1, n))) for n in draw.poisson(length, 80))

    large, small, distances = [text(5) for _ in range(400)], [text(7) for _ in range(201)], []
    for size in (199, 200, 201):
        rows = [(k, t, "xx", "large") for k, t in enumerate(large)] + [(1000 + k, t, "xx", "small") for k, t in enumerate(small[:size])]
        judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
        assert all(r["kept"] for r in judged)
        distances.append(np.array([r["distance"] for r in sorted(judged, key=lambda r: r["doc_id"])][:599]))
    assert np.abs(distances[0] - distances[1]).max() < 0.2 and np.abs(distances[1] - distances[2]).max() < 0.2
