"""Two skipping optimizations used within Jaccard join tasks (Wang, Qin, Lin, Zhang and Chang, 2017).

* Index-level skipping (``probe_list``): a posting list is split into blocks by set size and sorted by
  position, so the first entry that fails the position filter prunes the rest of its block.
* Answer-level skipping (``compare_families``): a set's overlaps are computed incrementally from those
  of a similar set, probing only the shingles in which the two differ.
"""

from itertools import groupby

import numpy as np

Ratio = tuple[int, int]

MEMBERS_TYPE = "array<struct<set_id: bigint, copies: bigint, size: bigint, derived: boolean, added: binary, removed: binary>>"


def probe_list(
    ratio: Ratio, probes: list[dict], entries: list[dict]
) -> list[tuple[int, int]]:
    """Return the family pairs that may contain a match whose first common shingle is this posting list's.

    Each entry has a ``family``, a set ``size`` and the shingle's ``position`` in that set. The overlap
    of two sets is bounded by the shorter of their suffixes starting at those positions.
    """
    numerator, denominator = ratio
    sorted_entries = sorted(
        (entry["size"], entry["position"], entry["family"]) for entry in entries
    )
    blocks = [
        (size, list(block))
        for size, block in groupby(sorted_entries, key=lambda entry: entry[0])
    ]
    pairs = set()
    for probe in probes:
        for size, block in blocks:
            min_overlap = -(
                -numerator * (probe["size"] + size) // (numerator + denominator)
            )
            if probe["size"] - probe["position"] < min_overlap:
                break
            for _, position, family in block:
                if size - position < min_overlap:
                    break
                if family != probe["family"]:
                    pairs.add(
                        (min(family, probe["family"]), max(family, probe["family"]))
                    )
    return sorted(pairs)


def chain_family(sets: list[dict]) -> list[tuple]:
    """Encode a family as ``MEMBERS_TYPE``, delta-encoding each set against the previous one when that is smaller."""
    members = []
    previous = np.empty(0, np.uint64)
    for member in sorted(
        sets, key=lambda member: (len(member["shingles"]), member["shingles"])
    ):
        shingles = _unpack_shingles(member["shingles"])
        added = np.setdiff1d(shingles, previous, assume_unique=True)
        removed = np.setdiff1d(previous, shingles, assume_unique=True)
        use_delta = len(added) + len(removed) < len(shingles)
        changes = (
            (added.tobytes(), removed.tobytes())
            if use_delta
            else (member["shingles"], b"")
        )
        members.append(
            (member["set_id"], member["copies"], len(shingles), use_delta, *changes)
        )
        previous = shingles
    return members


def compare_families(
    ratio: Ratio, families: list[list[dict]]
) -> list[tuple[int, int, int]]:
    """Summarize the matches between two delta-encoded families, or within one, without emitting every pair.

    Returns one tuple per matched set: its id, the smallest id in its connected component of these
    matches, and the number of documents it matches.
    """
    left, right = families[0], families[-1]
    (left_ids, left_copies, left_sizes), (right_ids, right_copies, right_sizes) = (
        np.array(
            [(member["set_id"], member["copies"], member["size"]) for member in side]
        ).T
        for side in (left, right)
    )
    overlaps = count_overlaps(left, right)
    is_match = ratio[1] * overlaps >= ratio[0] * (
        left_sizes[:, None] + right_sizes - overlaps
    )
    left_roots, right_roots = _propagate_min_labels(is_match, left_ids, right_ids)
    if left is right:
        sides = [(left_ids, left_roots, is_match @ right_copies - left_copies)]
    else:
        sides = [
            (left_ids, left_roots, is_match @ right_copies),
            (right_ids, right_roots, left_copies @ is_match),
        ]
    return [
        tuple(row)
        for side in sides
        for row in np.stack(side, axis=1).tolist()
        if row[2]
    ]


def count_overlaps(left: list[dict], right: list[dict]) -> np.ndarray:
    """Count the shingles shared by each member of ``left`` (rows) and each member of ``right`` (columns)."""
    sets = _decode_member_sets(right)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles, set_indices = (
        shingles[order],
        np.repeat(np.arange(len(sets)), list(map(len, sets)))[order],
    )

    def count_hits(packed: bytes) -> np.ndarray:
        starts, ends = (
            np.searchsorted(shingles, _unpack_shingles(packed), side)
            for side in ("left", "right")
        )
        lengths = ends - starts
        hit_indices = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(
            lengths.sum()
        )
        return np.bincount(set_indices[hit_indices], minlength=len(sets))

    overlaps = np.empty((len(left), len(sets)), np.int64)
    for row, member in enumerate(left):
        overlaps[row] = count_hits(member["added"])
        if member["derived"]:
            overlaps[row] += overlaps[row - 1] - count_hits(member["removed"])
    return overlaps


def _decode_member_sets(members: list[dict]) -> list[np.ndarray]:
    sets: list[np.ndarray] = []
    for member in members:
        parts = [_unpack_shingles(member["added"])]
        if member["derived"]:
            parts.append(
                np.setdiff1d(
                    sets[-1], _unpack_shingles(member["removed"]), assume_unique=True
                )
            )
        sets.append(np.concatenate(parts))
    return sets


def _propagate_min_labels(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    while True:
        right = np.minimum(right, np.where(adjacency, left[:, None], right).min(axis=0))
        next_left = np.minimum(
            left, np.where(adjacency, right, left[:, None]).min(axis=1)
        )
        if np.array_equal(next_left, left):
            return left, right
        left = next_left


def _unpack_shingles(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint64)
