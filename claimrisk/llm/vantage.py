"""Vantage-point trees over 64-bit fingerprints under Hamming distance."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class VantageTree(NamedTuple):
    """A complete binary tree: node i has the children 2i + 1 and 2i + 2.

    Fingerprints within ``radius[i]`` bits of ``point[i]`` lie left, others right.
    The tree may be deeper than its arrays: a node further down has a point made
    from its number, and the radius of its last ancestor in them.
    """

    point: np.ndarray
    radius: np.ndarray
    depth: int


def distance(fingerprints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(fingerprints ^ point).astype(np.int16)


def build_tree(sample: np.ndarray, depth: int, measured: int | None = None, seed: int = 5) -> VantageTree:
    """A tree of ``depth`` levels; the radii of the first ``measured`` (all by default) halve ``sample`` at each node."""
    rng = np.random.default_rng(seed)
    nodes = (1 << (depth if measured is None else min(depth, measured))) - 1
    point, radius = np.zeros(nodes, np.uint64), np.full(nodes, 64, np.int16)
    parts = {0: sample}
    for node in range(len(point)):
        part = parts.pop(node)
        if len(part):
            point[node] = rng.choice(part)
            far = distance(part, point[node])
            radius[node] = np.median(far)
            parts[2 * node + 1], parts[2 * node + 2] = part[far <= radius[node]], part[far > radius[node]]
        else:
            parts[2 * node + 1] = parts[2 * node + 2] = part
    return VantageTree(point, radius, depth)


def made_points(nodes: np.ndarray) -> np.ndarray:
    """A fingerprint for each node number, with bits as good as random."""
    mixed = (nodes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def route(tree: VantageTree, fingerprints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf in which a fingerprint has to be compared.

    By the triangle inequality, two fingerprints within ``bits`` of each other
    differ by at most ``bits`` in their distance to any point. So of a pair that
    a node parts, the left one lies within ``bits`` of the radius. Such
    fingerprints go right as well, and every pair meets in some leaf.
    """
    row, node = np.arange(len(fingerprints)), np.zeros(len(fingerprints), np.int64)
    measured = len(tree.point).bit_length()
    for level in range(tree.depth):
        if level < measured:
            point, radius = tree.point[node], tree.radius[node]
        else:
            point, radius = made_points(node), tree.radius[((node + 1) >> (level - measured + 1)) - 1]
        far = np.bitwise_count(fingerprints[row] ^ point).astype(np.int16)
        left, right = far <= radius, far > radius - bits
        row, node = np.concatenate((row[left], row[right])), np.concatenate((2 * node[left] + 1, 2 * node[right] + 2))
    return row, node - ((1 << tree.depth) - 1)


def linked(fingerprints: np.ndarray, bits: int, leaf: int = 1024, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Edges (fingerprint, root) that connect all distinct fingerprints within ``bits`` of each other.

    Shards over ``leaf`` fingerprints are split by further vantage points. In
    what remains, a search spreads from a root to all it reaches, so even a
    dense cluster gives one edge for each fingerprint and no list of pairs.
    """
    rng, found = np.random.default_rng(seed), []
    todo = [fingerprints]
    while todo:
        part = todo.pop()
        if len(part) > leaf:
            far = distance(part, rng.choice(part))
            radius = int(np.median(far))
            left, right = part[far <= radius], part[far > radius - bits]
            if max(len(left), len(right)) < 0.9 * len(part):
                todo += [left, right]
                continue
        while len(part) > 1:
            root, part = part[0], part[1:]
            front = [root]
            while front and len(part):
                near = distance(part, front.pop()) <= bits
                if near.any():
                    reached, part = part[near], part[~near]
                    front.extend(reached)
                    found.append(np.stack((reached, np.full(len(reached), root))))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    edges = np.concatenate(found, axis=1)
    return edges[0], edges[1]
