"""Test the persisted index for exact similar-user pairs against a brute-force reference."""

import random
from collections import defaultdict
from fractions import Fraction
from functools import partial
from itertools import combinations

from tests.building import create_df
from tests.comparing import rows, get_shuffle_write_bytes
from trailsift.incremental import similarity
from trailsift.operators import setjoin

THRESHOLD = Fraction(4, 5)


def refresh(store, urls_by_client):
    visit_rows = [
        (client, url) for client in urls_by_client for url in urls_by_client[client]
    ]
    visits = create_df(store.spark, visit_rows, "client string, url_id bigint")
    update = partial(similarity.add_to_exact_pairs, visits=visits, threshold=THRESHOLD)
    store.apply(store.new_batch_id("week"), update)
    return rows(store.read(similarity.PAIRS), "user_a", "user_b", "n_common", "n_union")


def brute_force_pairs(sets):
    pairs = combinations(sorted(user for user in sets if len(sets[user]) > 10), 2)
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs
    )
    return [pair for pair in overlaps if THRESHOLD <= Fraction(*pair[2:]) < 1]


def test_pairs_stay_exact_when_rare_urls_become_frequent(spark, limits):
    store = similarity.open_store(spark, None)
    sets = defaultdict(set)
    rng = random.Random(3)
    users = [f"u{i}" for i in range(24)]
    weekly_batches = [
        {user: rng.sample(range(15), rng.randint(10, 14)) for user in users}
        | {"early": range(10, 22), "twin": range(10, 22), "alone": range(50, 62)},
        {user: rng.sample(range(19, 23), 3) for user in users[::2]}
        | {"twin": [22], "alone": [62], "heir": range(50, 62)},
    ]
    for batch in weekly_batches:
        for user in batch:
            sets[user].update(batch[user])
        assert refresh(store, batch) == brute_force_pairs(sets) != []


def test_refresh_processes_only_changed_sets_and_their_neighbours(spark, monkeypatch):
    def record_owners(sets, *args, step):
        processed_owners.append(
            sorted(owner for (owner,) in rows(sets.members, "owner"))
        )
        return step(sets, *args)

    store = similarity.open_store(spark, None)
    processed_owners = []
    unrelated_users = {f"u{n}": range(100 * n, 100 * n + 12) for n in range(1, 30)}
    refresh(store, {"a": range(20), "b": range(21), **unrelated_users})
    for name in ("index_entries", "verified"):
        monkeypatch.setattr(
            setjoin, name, partial(record_owners, step=getattr(setjoin, name))
        )

    assert refresh(store, {"b": [21], "u1": [100]}) == [("a", "b", 20, 22)]
    assert processed_owners == [["b"], ["a", "b"]]
    assert set(rows(store.read(similarity.PREFIXES), "size")) == {(12,), (20,), (22,)}


def test_shuffle_bytes_per_stored_visit_are_bounded(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    store = similarity.open_store(spark, None)
    history, latest = (
        spark.range(*span).selectExpr(
            "sha1(string(id % 2000)) AS client", "id DIV 2000 AS url_id"
        )
        for span in ((0, 100_000), (100_000, 102_000))
    )
    store.apply("history", partial(similarity._add_visits, visits=history))
    bytes_before = get_shuffle_write_bytes(spark)
    store.apply("latest", partial(similarity._add_visits, visits=latest))
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 25 * 100_000
    assert store.read(similarity.VISITS).count() == 102_000
