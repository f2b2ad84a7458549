"""Vector clusters, fingerprint groups and the filter audit against brute force on small rows made up for the tests."""

import hashlib
import math
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridlens.llm import audit, centroids, simhash
from gridlens.llm.graph import components

WORD = r"[^\x20\x09-\x0D]+"


def plain_clusters(vectors: list[tuple[int, list[int]]], clusters: int, rounds: int):
    """The same clustering with Python's whole numbers."""
    middle = [v for _, v in sorted(vectors, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle)) for _, v in vectors]

    for _ in range(rounds):
        near = assign()
        for k in range(len(middle)):
            own = [v for (_, v), (_, cluster) in zip(vectors, near) if cluster == k]
            if own:
                middle[k] = [sum(column) // len(own) for column in zip(*own)]
    return assign(), middle


def test_clusters_match_whole_number_arithmetic(spark):
    random.seed(1)
    rows = [(i, [random.choice([-1, 0, 1]) + random.gauss(0, 0.1) for _ in range(4)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)] + [(5, rows[5][1])]
    odd = [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 0.0, 0.0]), (903, [math.nan, 0.0, 0.0, 0.0]), (904, [math.inf, 0.0, 0.0, 0.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("a clashing name")).repartition(5)
    found = sorted((r.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) for r in centroids.cluster_vectors(frame, clusters=7, rounds=3, dimensions=4).collect())
    vectors = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    near, middle = plain_clusters(vectors, 7, 3)
    total = {k: sum(d for d, c in near if c == k) for k in range(7)}
    assert found == sorted((i, k, d, total[k], sum(total.values()), hashlib.sha256(",".join(map(str, middle[k])).encode()).hexdigest()) for (i, _), (d, k) in zip(vectors, near))


def test_clusters_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 0.25]), (None, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert sorted((r.vec_id or 0, r.distance) for r in centroids.cluster_vectors(few, dimensions=2).collect()) == [(0, 0), (1, 0)]
    assert centroids.cluster_vectors(few.limit(0), dimensions=2).count() == 0
    with pytest.raises(Exception, match="a component is not within"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0])], few.schema), dimensions=2).count()


def plain_fingerprint(text: str | None, width: int) -> int:
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in range(max(1, len(words) - width + 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes: dict[int, int], distance: int) -> dict[int, int]:
    """For each id the smallest one reachable over fingerprints that differ in few bits."""
    component = {}
    for start in sorted(codes):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in component:
                component[node] = start
                waiting += [o for o in codes if o not in component and (codes[o] ^ codes[node]).bit_count() <= distance]
    return component


def test_fingerprint_groups(spark):
    random.seed(2)
    words = ["".join(random.choices("abcdeéñ", k=random.randint(1, 9))) for _ in range(300)]
    texts = {i: " ".join(random.choices(words, k=random.randint(1, 150))) for i in range(60)}
    for i in range(60, 120):  # near copies of long texts
        near = texts[i % 6].split(" ") * 8
        near[random.randrange(len(near))] = "changed"
        texts[i] = random.choice([" ", "\t\n "]).join(near)
    texts |= {120: None, 121: "", 122: " \n", -5: "One  two", 124: " one two ", 125: " ".join(random.choices(words, k=150000)), 126: texts[3]}
    frame = spark.createDataFrame([(k, t, "clashing") for k, t in texts.items()], "doc_id long, text string, fingerprint string").repartition(3)
    codes = {k: plain_fingerprint(t, 4) for k, t in texts.items()}
    expected = plain_components(codes, 4)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copies(frame, width=4).collect()}
    assert found == {k: (f"{codes[k]:016x}", expected[k]) for k in codes}
    assert simhash.near_copies(frame.limit(0)).count() == 0


@pytest.mark.parametrize("distance,most_candidates", [(4, 20000), (4, 0), (3, 0), (3, 250), (4, 250)])
def test_no_link_is_lost_whether_crowded_or_not(spark, distance, most_candidates):
    """Families of fingerprints at every distance around the limit; without candidates allowed, all are crowded."""
    random.seed(distance)
    codes = {random.getrandbits(64) for _ in range(30)}
    for code in list(codes):
        for _ in range(6):
            code ^= sum(1 << b for b in random.sample(range(64), random.randint(1, 6)))
            codes.add(code)
    numbered = dict(enumerate(sorted(codes, key=lambda c: c - (c >> 63 << 64))))
    frame = spark.createDataFrame([(c - (c >> 63 << 64),) for c in codes], "fingerprint long").repartition(3)
    joined = {r.node: r.component for r in components(simhash.link_fingerprints(frame, distance, most_candidates)).collect()}
    signed = {k: c - (c >> 63 << 64) for k, c in numbered.items()}
    expected = plain_components(numbered, distance)
    assert {k: joined.get(signed[k], signed[k]) for k in numbered} == {k: signed[expected[k]] for k in numbered}


def test_thresholds_cost_least():
    random_ = np.random.default_rng(4)
    costs = np.cumsum(random_.integers(1, 100, (simhash.PARTS, simhash.MOST + 2, 1 << simhash.WIDTH)), axis=1).astype(np.float32)
    costs[:, 0] = 0
    values = random_.integers(0, 1 << simhash.WIDTH, (50, simhash.PARTS))
    units, cost = simhash.thresholds(values, costs, 4)
    ways = [w for w in np.ndindex(*(simhash.MOST + 2,) * simhash.PARTS) if sum(w) == 5]
    for row, own in enumerate(values):
        total = {w: sum(costs[p, u, own[p]] for p, u in enumerate(w)) for w in ways}
        assert cost[row] == min(total.values()) == total[tuple(units[row])]


def test_merging_posting_lists():
    random.seed(5)
    for size in (0, 1, 5, 100, 3000):
        one, other = (np.array(sorted(random.sample(range(5000), random.randint(0, size))), np.int64) for _ in range(2))
        assert audit.gallop(one, other).tolist() == np.searchsorted(one, other).tolist()
        assert audit.merge(one, other).tolist() == sorted({*one.tolist(), *other.tolist()})


def test_every_order_of_the_filters(spark):
    random.seed(6)
    words = ["word", "Word", "a", "B", "é", "x|y", "50%", "THE", "end."] + [f"w{i}" for i in range(150)]
    texts = [" ".join(random.choices(words[: random.choice([9, 159])], k=random.choice([0, 3, 199, 200, 260]))) for _ in range(120)]
    rows = [(i, random.choice(texts + [None]), random.choice(["aa", "bb", None])) for i in range(300)] + [(5, texts[0], "aa"), (5, texts[1], "aa"), (None, texts[0], "bb"), (None, texts[0], "bb")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    checked = audit.check_documents(frame).withColumn("good", F.col("id") % 3 == 0)
    found = {(r.part, r.filter_order, r.step): r for r in audit.audit_filters(checked, "ABCDE", ("good",)).collect()}

    smallest = {}
    for key, text, _ in rows:
        if key is not None:
            smallest[text or ""] = min(key, smallest.get(text or "", key))
    documents = []
    for key, text, part in rows:
        own = re.findall(WORD, text or "")
        fails = {
            "A": len(own) < 200,
            "B": 100 * len(set(own)) < 50 * len(own),
            "C": 100 * len(re.findall("[A-Z]", text or "")) > 3 * len(text or ""),
            "D": bool(re.search("[#$%&*|]", text or "")),
            "E": key is not None and smallest[text or ""] < key,
        }
        documents.append((part or "", {name for name, failed in fails.items() if failed}, key is not None and key % 3 == 0))
    assert len(found) == 3 * 120 * 5
    removed_in_all = {}
    for part in ("aa", "bb", ""):
        for order in permutations("ABCDE"):
            left = [(fails, good) for p, fails, good in documents if p == part]
            everyone = left
            for step, name in enumerate(order, 1):
                row = found[part, "".join(order), step]
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                assert (row.kept, row.removed, row.good_lost) == (len(left), len(gone), sum(good for _, good in gone))
                assert row.redundant == sum(name in fails for fails, _ in everyone) - len(gone)
                assert row.unique_fails == sum(fails == {name} for fails, _ in everyone)
                removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(gone)
    assert all(row.shapley == removed_in_all[row.part, row.filter_order[row.step - 1]] for row in found.values())
    assert audit.audit_filters(checked.limit(0), "ABCDE", ("good",)).count() == 0
