import random
import re
from collections import Counter

import numpy as np
from changeyard.llm.components import connected_components
from changeyard.llm.exact_dedup import exact_duplicates
from changeyard.llm.simhash import fingerprint, link_fingerprints, near_duplicates


def groups(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_components_match_union_find(llm_spark):
    random.seed(2)
    edges = [(random.randrange(300), random.randrange(300)) for _ in range(160)] + [(i, i + 1) for i in range(400, 440)]
    found = connected_components(llm_spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {x: r for x, r in groups(edges).items() if x != r}
    assert {row["node"]: row["root"] for row in found} == expected
    assert connected_components(llm_spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_connect_what_all_pairs_connect(llm_spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    near = [c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, 2, replace=False))) for c in centres for _ in range(3)]
    crowd = [centres[0] ^ (np.uint64(1) << np.uint64(b)) for b in range(64)]
    bits = np.unique(np.array([*centres, *near, *crowd], np.uint64))
    table = llm_spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long")
    signed = bits.view(np.int64).tolist()
    close = [(signed[i], signed[j]) for i, j in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= 3) if i < j]
    for block_rows in (4096, 7):
        found = link_fingerprints(table, block_rows=block_rows).collect()
        assert {(min(r), max(r)) for r in found} <= {(min(p), max(p)) for p in close}
        assert groups([(r["a"], r["b"]) for r in found]) == groups(close)


def test_fingerprint_of_odd_texts():
    assert fingerprint(b"", 3) == fingerprint(b" \n", 3) == 0
    assert fingerprint(b"Two Words", 3) == fingerprint(b"two\twords ", 3) != 0


def test_near_duplicates_of_odd_rows(odd_docs):
    found = near_duplicates(odd_docs)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    rows = Counter((r["doc_id"], r["component_id"]) for r in found.collect())
    assert rows[0, 0] == rows[1, 0] == rows[2, 0] == 1
    assert rows[3, 3] == 2 and rows[4, 3] == 1 and rows[9, 8] == 1
    assert sum(rows.values()) == odd_docs.count()
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_exact_duplicates_of_odd_rows(odd_docs):
    rows = odd_docs.collect()
    texts = {}
    for row in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", row["text"] or "")
        texts.setdefault(bare, []).append((-len(row["text"] or ""), row["doc_id"]))
    expected = Counter((i, min(same)[1], len(same), i == min(same)[1]) for same in texts.values() for _, i in same)
    for salts in (1, 16):
        found = exact_duplicates(odd_docs, salts).drop("text_sha256").collect()
        assert Counter(map(tuple, found)) == expected
    assert exact_duplicates(odd_docs.limit(0)).count() == 0


def test_exact_duplicates_keep_extreme_ids(llm_spark):
    ids = [-(2**63) + 1, 2**63 - 1, 0]
    found = exact_duplicates(llm_spark.createDataFrame([(i, "a b") for i in ids], "doc_id long, text string"))
    assert {r["keep_id"] for r in found.collect()} == {ids[0]}
