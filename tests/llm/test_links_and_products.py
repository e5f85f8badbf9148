"""Near-duplicate links, components and product search against brute force on made-up values."""

import numpy as np
from pyspark.sql import functions as F

from cobertura.llm import simhash, top_products
from cobertura.llm.components import connected_components


def _near_keys():
    rng, keys = np.random.default_rng(1), set()
    for base in rng.integers(0, 2**63, 40):
        for _ in range(20):
            key = int(base)
            for bit in rng.integers(0, 64, rng.integers(0, 4)):
                key ^= 1 << int(bit)
            keys.add(key)
    return np.array(sorted(keys), np.uint64)


def test_trie_pairs_equal_all_pairs():
    keys = _near_keys()
    distance = np.bitwise_count(keys[:, None] ^ keys[None, :])
    for shared in (0, 5):
        prefix = keys >> np.uint64(64 - shared) if shared else keys * np.uint64(0)
        for budget in (0, 1, 2, 3):
            left, right = simhash.trie_pairs(keys, shared, budget)
            expected = (distance <= budget) & (prefix[:, None] == prefix[None, :])
            assert {tuple(sorted(p)) for p in zip(left.tolist(), right.tolist(), strict=True)} == set(
                zip(*np.nonzero(np.triu(expected, 1)), strict=True))


def _groups(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_split_tries_lose_no_link(spark):
    keys = _near_keys()
    frame = spark.createDataFrame([(int(k),) for k in keys.view(np.int64)], "fingerprint long")
    close = np.argwhere(np.triu(np.bitwise_count(keys[:, None] ^ keys[None, :]) <= 2, 1))
    signed = keys.view(np.int64)
    expected = _groups((int(signed[a]), int(signed[b])) for a, b in close)
    for size in (16, 20_000):
        assert _groups(map(tuple, simhash.fingerprint_links(frame, 2, trie_size=size).collect())) == expected


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (200, None), (130, 129), (101, 100)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {**dict.fromkeys(range(2, 41), 1), **dict.fromkeys(range(101, 131), 100)}
    assert {r.node: r.root for r in found.collect()} == expected


def test_near_duplicate_groups_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (9, text.upper()), (7, "something else entirely"), (3, None), (4, ""), (4, ""), (None, text), (8, "two words")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    found = sorted(simhash.near_duplicate_groups(docs).collect(), key=str)
    assert {(r.doc_id, r.component_id) for r in found} == {(5, 5), (9, 5), (None, 5), (7, 7), (3, 3), (4, 3), (8, 8)}
    assert len(found) == len(rows) and {r.fingerprint for r in found if r.component_id == 3} == {"0" * 16}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_largest_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BUCKET_VECTORS", 100)
    monkeypatch.setattr(top_products, "QUERY_BLOCK", 30)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 8))
    rows = [(i, ((centres[i % 20] + rng.normal(size=8) * .02) * 10 ** rng.uniform(-1, 1.5)).tolist()) for i in range(1500)]
    odd = [(3000, None), (3030, []), (3060, [1.0, None]), (3090, [float("nan")] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, rank int")
    found = sorted(map(tuple, top_products.largest_products(vectors, F.col("vec_id") % 30 == 0, 7).collect()))
    ids, matrix, expected = np.arange(1500), np.floor(64 * np.array([v for _, v in rows])), []
    for query in range(0, 1500, 30):
        scores = (matrix @ matrix[query]).astype(int)
        best = [i for i in np.lexsort((ids, -scores)) if i != query][:7]
        expected += [(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert found == expected
    assert top_products.largest_products(vectors.limit(0), F.lit(True), 3).count() == 0
