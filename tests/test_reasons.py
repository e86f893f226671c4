"""Test per-feature score contributions for a batch, using a hand-built decision tree."""

import sys

import numpy as np
import pyarrow as pa

from duecast.models.reasons import _make_explainer

# The root splits on the numeric feature, and its right child on the second indicator feature.
TREE_NODES = {
    "roots": [0],
    "place": [0, -1, 2, -1, -1],
    "input": [1, 0, 3, 0, 0],
    "threshold": [5, 0, 0.5, 0, 0],
    "left": [1, -1, 3, -1, -1],
    "right": [2, -1, 4, -1, -1],
    "value": [0.0, -1.0, 1.0, 0.5, 3.0],
}


def explain_with_line_count(n_copies: int) -> tuple[list[dict], int]:
    """Return explanations for `n_copies` of three loans, and the number of UDF lines executed."""
    nodes = {name: np.array(values) for name, values in TREE_NODES.items()}
    explain = _make_explainer(nodes, {0: "arrears", 2: "trade"}, 3).func
    events = []
    batch = pa.array([[1.0], [9.0], [9.0]] * n_copies), pa.array(
        [[3], [], [3, 2]] * n_copies
    )

    def record_event(frame, event, _):
        events.append(event)
        return record_event if frame.f_code is explain.__code__ else None

    previous_tracer = sys.gettrace()
    sys.settrace(record_event)
    try:
        result = explain(*batch)
    finally:
        sys.settrace(previous_tracer)
    return result.to_pylist(), events.count("line")


def test_explainer_is_vectorized_over_batch():
    (small_result, small_lines), (large_result, large_lines) = explain_with_line_count(
        1
    ), explain_with_line_count(100)
    assert small_result == [
        {"contributions": [-1, 0, 0], "top_reasons": []},
        {"contributions": [1, 0, -0.5], "top_reasons": ["arrears"]},
        {"contributions": [1, 0, 2], "top_reasons": ["trade", "arrears"]},
    ]
    assert large_result == small_result * 100 and large_lines == small_lines
