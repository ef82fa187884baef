"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.building import create_df
from tests.comparing import get_final_plan, records, rows
from tests.llm.texts import (
    assert_columns_intact,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from trailsift.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)


def fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0bTWO",
        "Élan  élan\xa0x y",
        "a b c d",
        "a a a a a b",
    ]
    texts.append(generate_text(rng, 40_000))
    for _ in range(6):
        tokens = words(rng, 300)
        for _ in range(12):
            tokens[rng.randrange(300)] = "changed"
            texts += [" ".join(tokens)] * rng.choice([1, 1, 3])
    rng.shuffle(texts)
    fingerprints = list(map(fingerprint, texts))
    ids = range(len(texts))
    near_pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    groups = find_connected_components(ids, near_pairs)
    assert any(len({fingerprints[i] for i in group}) > 2 for group in groups.values())

    actual = rows(
        find_near_duplicate_groups(
            with_conflicting_columns(documents(spark, enumerate(texts)))
        )
    )
    assert [(i, f % 2**64, c) for i, f, c in actual] == [
        (i, fingerprints[i], min(groups[i])) for i in ids
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_connect_exactly_the_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    bits = [1 << bit for bit in range(0, 63, 5)] + [-(2**63)]
    fingerprints = {sum(rng.sample(bits, rng.randrange(8))) for _ in range(70)}
    edges = rows(
        link_fingerprints(
            create_df(spark, zip(fingerprints), "fingerprint bigint"), radius
        )
    )
    near_pairs = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    ]
    assert all(0 < distance(*edge) <= radius for edge in edges)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, near_pairs
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_text(random.Random(seed), 50) for seed in range(4))
    texts = [
        (2, a),
        (2, a),
        (3, a.upper()),
        (None, a),
        (None, b),
        (None, b),
        (2, c),
        (7, None),
    ]
    texts += [(8, ""), (None, d)]
    actual = records(
        drop_near_duplicates(with_conflicting_columns(documents(spark, texts)))
    )
    assert_columns_intact(actual)
    assert sorted(((row["doc_id"], row["text"]) for row in actual), key=repr) == sorted(
        [(2, a), (None, b), (2, c), (7, None), (None, d)], key=repr
    )


def test_dropping_few_duplicates_does_not_shuffle_documents(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(1, "a b c"), (2, "A B C"), (3, "d e f")])
    )
    assert "hashpartitioning" not in get_final_plan(deduplicated_df)
    assert rows(deduplicated_df, "doc_id") == [(1,), (3,)]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
