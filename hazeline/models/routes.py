"""Bitset traversal of a tree's upper levels, 64 rows at a time.

Binned trees have few distinct split conditions. Each condition is evaluated once per block of rows, with one
bit per row. The rows at a node form a bitset, which a single AND with that mask splits between its children.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# The number of bitsets doubles with every level. Beyond this depth, per-row traversal is faster.
_MAX_LEVELS = 9


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values.take(indices)`` in half the time. The indices must be in bounds."""
    return values.take(indices, mode="clip")


def pack_decisions(decisions: Iterable[np.ndarray]) -> np.ndarray:
    """Pack split decisions into a (condition, word) matrix. A set bit means the row goes right."""
    packed = np.stack([np.packbits(goes_right) for goes_right in decisions])
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class RoutingTable(NamedTuple):
    """Split conditions by level and position (``questions``), and the nodes reached after the last level (``ends``).

    Bit ``d`` of a position encodes the branch taken at depth ``d``.
    """

    questions: list[np.ndarray]
    ends: np.ndarray

    @classmethod
    def of(
        cls, root: int, condition_ids: np.ndarray, children: np.ndarray
    ) -> RoutingTable:
        """Build the table from each node's condition and (left, right) children. A leaf always routes to itself."""
        level_conditions, nodes = [], np.array([root])
        while (
            len(level_conditions) < _MAX_LEVELS
            and ((next_nodes := children.take(nodes, axis=0).T) != nodes).any()
        ):
            level_conditions.append(condition_ids.take(nodes))
            nodes = next_nodes.ravel()
        return cls(level_conditions, nodes)

    def places(self, decisions: np.ndarray, n_rows: int) -> np.ndarray:
        """Return each row's position in ``ends``."""
        bitsets = np.empty((len(self.ends), decisions.shape[1]), np.uint64)
        bitsets[0], positions = ~np.uint64(0), np.zeros(n_rows, np.uint16)
        for conditions in self.questions:
            left = bitsets[: len(conditions)]
            right = bitsets[len(conditions) : 2 * len(conditions)]
            decisions.take(conditions, axis=0, out=right, mode="clip")
            right &= left
            left ^= right
            positions += np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), count=n_rows
            ) * np.uint16(len(conditions))
        return positions
