"""Brute-force reference implementations of the library's distributed algorithms."""

import re
from collections.abc import Hashable, Iterable
from statistics import fmean, pstdev


def cleaned(text: str | None) -> str | None:
    return None if text is None else " ".join(text.lower().split())


def parse_positive_number(text: str | None) -> float | None:
    normalised = (text or "").strip(" ").replace(",", ".")
    match = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", normalised, re.ASCII)
    return float(normalised) if match and 0 < float(normalised) < float("inf") else None


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        current_row = [i]
        for j, b in enumerate(right):
            current_row.append(
                min(
                    previous_row[j] + (a != b),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def groups(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def clipping_passes(values: dict[Hashable, float]) -> dict[Hashable, int | None]:
    """Map each key to the three-sigma clipping pass that removes its value, or None if it is never removed."""
    removal_pass = dict.fromkeys(values)
    for pass_number in range(1, len(values) + 1):
        remaining = {
            key: value for key, value in values.items() if removal_pass[key] is None
        }
        mean, stddev = fmean(remaining.values()), pstdev(remaining.values())
        outliers = [
            key
            for key, value in remaining.items()
            if abs(value - mean) - 3 * stddev > 1e-6
        ]
        if not outliers:
            break
        removal_pass.update(dict.fromkeys(outliers, pass_number))
    return removal_pass
