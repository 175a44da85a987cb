import random

import pytest
import xxhash

from ordertide.llm.components import components, node_key
from ordertide.llm.simhash import fingerprint, links, near_duplicates


def plain_fingerprint(text, size=3):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lower).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points, bits):
    """Least member of the component of each point, by brute force."""
    root = {p: p for p in points}
    changed = True
    while changed:
        changed = False
        for p in points:
            for q in points:
                if (p ^ q).bit_count() <= bits and root[q] < root[p]:
                    root[p], changed = root[q], True
    return root


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_fingerprint_equals_its_definition():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "One two", "ÀB c\x85d e  f\x0bg", "a a a a a b"]
    texts += [" ".join(rng.choice("ab cd Ef é".split()) for _ in range(n)) for n in (3, 4, 254, 257, 258, 1000, 70_000)]
    for text in texts:
        assert fingerprint(text, 3) == signed(plain_fingerprint(text)), text and text[:30]


@pytest.mark.parametrize("bits,max_leaf", [(2, 10_000), (2, 20), (1, 20)])
def test_links_join_what_brute_force_joins(spark, bits, max_leaf):
    rng = random.Random(bits + max_leaf)
    points = {rng.getrandbits(64) for _ in range(150)} | {0, 1 << 63}
    for centre in list(points)[:20]:  # clusters and chains
        for _ in range(12):
            centre ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            points.add(centre)
    frame = spark.createDataFrame([(signed(p),) for p in points], "fp long")
    found = components(links(frame, bits, leaf_rows=50, max_leaf_rows=max_leaf))
    rows = frame.withColumn("key", node_key(frame.fp)).join(found, "key", "left").selectExpr("fp", "coalesce(root, key) root").collect()
    plain = plain_groups(points, bits)
    groups = lambda pairs: sorted(sorted(g) for g in _grouped(pairs).values())
    assert groups([(r.fp, r.root) for r in rows]) == groups([(signed(p), r) for p, r in plain.items()])


def _grouped(pairs):
    out = {}
    for member, root in pairs:
        out.setdefault(root, []).append(member)
    return out


def test_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(7, base), (3, base.upper()), (9, base + " end"), (2, "another text of its own"), (5, None), (4, ""), (8, " \n"), (7, base)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, fp int")
    out = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert near_duplicates(docs).count() == len(rows)
    assert {i: r.component_id for i, r in out.items()} == {7: 3, 3: 3, 9: 3, 2: 2, 5: 4, 4: 4, 8: 4}
    assert out[5].fingerprint == 0
    assert near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("id a", "id + 1 b")
    assert components(edges).select("root").distinct().count() == 1
    assert components(edges.limit(0)).count() == 0
