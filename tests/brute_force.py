"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

import itertools
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import datetime
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import numpy as np
import pyarrow as pa


class _Document(HTMLParser):
    """HTML parser that builds an element tree of a page's tables and inputs."""

    def __init__(self, html: str):
        super().__init__()
        self.path = [Element("page")]
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag == "table":
            self.path.append(element)

    def handle_endtag(self, tag):
        if tag == "table" and len(self.path) > 1:
            self.path.pop()


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def _parse_reading(station: str, entry: dict, counts: Counter) -> list[tuple]:
    measure = next(
        (key for key in entry if not re.match(r"DATE_TIME\Z|STATUS", key)), None
    )
    if measure is None:
        counts["n_no_measure"] += 1
        return []
    try:
        ts = datetime.strptime(
            str(entry.get("DATE_TIME")).replace("T", " "), "%Y-%m-%d %H:%M:%S"
        )
    except ValueError:
        counts["n_bad_time"] += 1
        return []
    counts["n_readings"] += 1
    is_number = re.fullmatch(r"[+-]?[\d.]+(e[+-]?\d+)?", str(entry[measure]))
    return [(ts, station, measure, float(entry[measure]) if is_number else None)]


def parse_page(html: str | None) -> tuple[list[tuple], Counter]:
    """Parse a page and return its readings along with the element and parse error counts."""
    readings, counts = [], Counter()
    tables = [
        table
        for table in _Document(html or "").path[0].iter("table")
        if "talbe_" in table.get("id", "")
    ]
    counts["n_tables"] = len(tables)
    for table, field in (
        (table, field)
        for table in tables
        for field in table.findall(".//input[@onclick]")
    ):
        counts["n_inputs"] += 1
        payloads = re.findall(r"\[\{.*?\}\]", field.get("onclick"))
        try:
            entries = json.loads(
                payloads[0].replace("&quot;", '"'), parse_constant=_reject_json_constant
            )
        except (IndexError, ValueError):
            counts["n_bad_json" if payloads else "n_no_payload"] += 1
            continue
        counts["n_entries"] += len(entries)
        for entry in entries:
            fields = entry if isinstance(entry, dict) else {}
            readings += _parse_reading(
                table.get("id").replace("talbe_", ""), fields, counts
            )
    return readings, counts


def build_trees(nodes: pa.Table) -> list[dict[int, dict]]:
    """Convert a node table to a list of trees, each a mapping from node number to node."""
    trees = defaultdict(dict)
    for node in nodes.to_pylist():
        trees[node["tree_no"]][node["node_no"]] = node
    return [trees[tree_no] for tree_no in sorted(trees)]


def expected_scores(
    tree: dict[int, dict],
    row: Sequence[float],
    coalition: Sequence[int],
    node_no: int = 0,
) -> np.ndarray:
    """Return a tree's expected scores for a row, conditioning only on the features in ``coalition``."""
    node = tree[node_no]
    if node["feature_no"] < 0:
        return np.array(node["scores"])
    children = node["left_no"], node["right_no"]
    if node["feature_no"] in coalition:
        return expected_scores(
            tree,
            row,
            coalition,
            children[int(row[node["feature_no"]] > node["threshold"])],
        )
    return (
        sum(
            tree[child]["cover"] * expected_scores(tree, row, coalition, child)
            for child in children
        )
        / node["cover"]
    )


def shapley_values(trees: list[dict[int, dict]], row: Sequence[float]) -> np.ndarray:
    """Compute the (feature, category) Shapley values by enumerating every subset of each tree's features."""
    values = np.zeros((len(row), 5))
    for tree in trees:
        features = sorted({node["feature_no"] for node in tree.values()} - {-1})
        subsets = (
            frozenset(s)
            for size in range(len(features) + 1)
            for s in itertools.combinations(features, size)
        )
        subset_scores = {
            subset: expected_scores(tree, row, subset) for subset in subsets
        }
        for subset, feature in itertools.product(subset_scores, features):
            if feature not in subset:
                inverse_weight = len(features) * math.comb(
                    len(features) - 1, len(subset)
                )
                values[feature] += (
                    subset_scores[subset | {feature}] - subset_scores[subset]
                ) / inverse_weight
    return values


def weighted_f1(labels: Sequence[int], predictions: Sequence[int] | int) -> float:
    labels, predictions = np.broadcast_arrays(labels, predictions)
    return sum(
        (labels == category).mean()
        * 2
        * ((labels == category) & (predictions == category)).sum()
        / ((labels == category).sum() + (predictions == category).sum())
        for category in np.unique(labels)
    )


def fit_reference_boosting(
    features: np.ndarray,
    labels: np.ndarray,
    bin_edges: Sequence[np.ndarray],
    n_rounds: int,
    max_depth: int,
    learning_rate: float,
) -> list:
    """Fit softmax boosting node by node. A split is (feature, threshold, left, right); a leaf is its row count."""

    def grow_tree(rows: np.ndarray, category: int, remaining_depth: int):
        def structure_score(node_rows: np.ndarray) -> float:
            return gradient[node_rows, category].sum() ** 2 / (
                hessian[node_rows, category].sum() + 1
            )

        best_split, best_gain = None, 1e-6
        for feature, threshold in candidate_splits if remaining_depth else ():
            children = (
                rows[features[rows, feature] <= threshold],
                rows[features[rows, feature] > threshold],
            )
            gain = (
                structure_score(children[0])
                + structure_score(children[1])
                - structure_score(rows)
            )
            if (
                gain > best_gain
                and min(hessian[child, category].sum() for child in children) >= 1
            ):
                best_split, best_gain = (feature, threshold, children), gain
        if best_split:
            return *best_split[:2], *(
                grow_tree(child, category, remaining_depth - 1)
                for child in best_split[2]
            )
        margins[rows, category] -= (
            learning_rate
            * gradient[rows, category].sum()
            / (hessian[rows, category].sum() + 1)
        )
        return len(rows)

    candidate_splits = [
        (feature, threshold)
        for feature, thresholds in enumerate(bin_edges)
        for threshold in thresholds
    ]
    margins, trees = np.zeros((len(labels), 5)), []
    margins[:, np.setdiff1d(range(5), labels)] = -30
    for _ in range(n_rounds):
        probs = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
        # Quantise to multiples of 2^-16 so sums are exact and equally good splits tie without rounding error.
        gradient, hessian = (
            np.rint(
                np.stack([probs - np.eye(5)[labels], 2 * probs * (1 - probs)]) * 2**16
            )
            / 2**16
        )
        trees += [
            grow_tree(np.arange(len(labels)), category, max_depth)
            for category in range(5)
        ]
    return trees
