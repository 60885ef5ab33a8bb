"""Tests for SimHash near-duplicate grouping against an all-pairs reference."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from macropanel.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from macropanel.llm.queries import simhash_groups
from macropanel.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    document,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support.compare import assert_same_rows, collect_rows


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_corpus() -> list[tuple]:
    base_text = generate_text(1, 1500)
    near_duplicates = [
        document(i, f"{base_text} {generate_text(i, 3 * i)}") for i in range(30)
    ]
    duplicate_text = generate_text(2, 40)
    duplicates = [
        document(i, duplicate_text.upper() if i % 2 else duplicate_text)
        for i in range(40, 60)
    ]
    return near_duplicates + duplicates + make_edge_case_documents()


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(row[1]) for row in rows]
    roots = connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 4)
    )
    return [
        (row, fingerprint, roots[fingerprint])
        for row, fingerprint in zip(rows, fingerprints)
    ]


def test_groups_match_all_pairs_reference(spark, tmp_path):
    groups = expected_groups(make_corpus())
    assert len({fingerprint for _, fingerprint, _ in groups}) > len(
        {root for _, _, root in groups}
    )

    def get_min_doc_id(root):
        return min(
            (r[0] for r, _, x in groups if x == root and r[0] is not None), default=None
        )

    assert_same_rows(
        simhash_groups(
            spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, make_corpus())
        ),
        [
            (row[0], f"{fingerprint:016x}", get_min_doc_id(root))
            for row, fingerprint, root in groups
        ],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(frame):
    docs = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, make_corpus()), "fingerprint", "document", "position"
    )
    sorted_by_id = sorted(
        expected_groups(make_corpus()),
        key=lambda g: -np.inf if g[0][0] is None else g[0][0],
    )
    first_row_by_group = {
        root: (*row, *["mine"] * 5) for row, _, root in reversed(sorted_by_id)
    }
    assert_same_rows(drop_near_duplicates(docs), first_row_by_group.values())


@pytest.mark.parametrize("distance, tile_rows", [(0, 1000), (4, 200), (7, 1000)])
def test_tiling_preserves_connected_components_for_skewed_fingerprints(
    frame, distance, tile_rows
):
    rng, fingerprints = Random(distance), [0]
    for _ in range(900):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
        )
        fingerprints.append(
            rng.choice(
                [rng.getrandbits(20), rng.choice(fingerprints) ^ flip_mask, flip_mask]
            )
        )
    signed = {fingerprint - 2**63 for fingerprint in fingerprints}
    edges_df = find_hamming_edges(
        frame("fingerprint bigint", zip(signed)), distance, tile_rows
    )
    assert connected_components(signed, collect_rows(edges_df)) == connected_components(
        signed, find_near_duplicate_pairs(signed, distance)
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = list(np.random.default_rng(0).lognormal(0, 2, (3, 6, 40)).cumsum(axis=1))
    valid_allocations = [
        units for units in product(range(6), repeat=3) if sum(units) == 5
    ]
    for i, thresholds in enumerate(allocate_thresholds(costs).T):
        cheapest = min(
            valid_allocations,
            key=lambda units: sum(c[u, i] for c, u in zip(costs, units)),
        )
        assert tuple(thresholds + 1) == cheapest
        assert thresholds.sum() == 4 - 3 + 1


def test_correlated_bits_share_a_partition():
    group_ids = np.arange(64) % 4
    groups = group_correlated_bits(
        np.where(group_ids[:, None] == group_ids, -0.8, 0.05), 4
    )
    assert sorted(map(sorted, groups)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_empty_table_has_no_groups(frame):
    assert find_near_duplicate_groups(frame(DOCUMENTS_SCHEMA, [])).count() == 0
