"""Sharding and near-duplicate groups against brute force."""

import random

import xxhash

from churnforge.llm import simhash
from churnforge.llm.graphs import components
from churnforge.llm.sharding import balanced_shards


def roots(links):
    """Least reachable node by repeated relabelling."""
    label = {n: n for pair in links for n in pair}
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    links = [(a, b) for a, b in links if a != b] + [(0, 1)]
    found = components(spark.createDataFrame([*links, (900, 900)], "a long, b long"))
    assert {r["node"]: r["root"] for r in found.collect()} == roots(links)


def test_links_join_exactly_what_lies_within_reach(spark):
    rng = random.Random(5)
    values = {0}
    for _ in range(25):
        centre = rng.getrandbits(64)
        for _ in range(12):
            value = centre
            for bit in rng.sample(range(64), rng.randrange(6)):
                value ^= 1 << bit
            values.add(value)
    signed = {simhash._signed(v): v for v in values}
    for reach in range(4):
        near = [(a, b) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= reach]
        prints = simhash._with_possible_partner(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
        found = [tuple(r) for r in simhash.links(prints, reach).collect()]
        assert all((signed[a] ^ signed[b]).bit_count() <= reach for a, b in found)
        assert roots([tuple(sorted(p)) for p in found]) == roots(near)


def test_simhash_counts_bits_of_shingle_hashes():
    text = "The quick  brown\tfox the quick brown fox"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.simhash(text, 3) % 2**64 == expected
    assert simhash.simhash(None, 3) == simhash.simhash(" \n", 3) == 0
    assert simhash.simhash("One two", 3) % 2**64 == xxhash.xxh64_intdigest("one two", 42)


def test_groups_of_odd_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (3, "A b  c d"), (9, None), (7, ""), (8, "other words stand here"), (8, "other words stand here"), (None, "")], "doc_id long, text string")
    rows = simhash.near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in rows) == [(0, 7), (3, 3), (5, 3), (7, 7), (8, 8), (8, 8), (9, 7)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def check_law(rows, shards, slack):
    sizes = [0] * shards
    slots = [[] for _ in range(shards)]
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert max(sizes) - min(sizes) <= slack, sizes


def test_shards_have_near_equal_bytes(spark):
    rng = random.Random(1)
    texts = ["x" * rng.randrange(400) for _ in range(900)] + ["copy " * 10] * 700 + [None, "", "é" * 30]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = balanced_shards(docs).collect()
    assert len(rows) == len(texts) and {r["doc_id"] for r in rows} == set(range(len(texts)))
    assert all(r["size"] == len((r["text"] or "").encode()) + 1 for r in rows)
    check_law(rows, 8, 2 * 400 + 2 * 0.01 * sum(r["size"] for r in rows) / 8)
    assert balanced_shards(docs.limit(0)).count() == 0
    assert [r["slot"] for r in balanced_shards(docs.limit(1)).collect()] == [0]


def test_shards_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, f"text {i}", i, "a", -i, i) for i in range(50)], "doc_id long, text string, start int, text_key string, slot_bucket int, size int")
    rows = balanced_shards(docs, shards=3).collect()
    assert {(r["doc_id"], r["start"], r["text_key"], r["slot_bucket"]) for r in rows} == {(i, i, "a", -i) for i in range(50)}
    assert all(r["size"] == len(r["text"]) + 1 for r in rows)
