from collections import Counter
from math import comb

from pyspark.sql import functions as F

from ordertide.llm.sharding import communication_matrix, deal, hypergeometric


def test_draws_follow_the_distribution(spark):
    total, marked, drawn, tries = 60, 22, 17, 40_000
    value = hypergeometric(F.lit(total), F.lit(marked), F.lit(drawn), F.rand(3))
    found = {r.n: r["count"] for r in spark.range(tries).select(value.alias("n")).groupBy("n").count().collect()}
    for n in range(drawn + 1):
        likely = comb(marked, n) * comb(total - marked, drawn - n) / comb(total, drawn)
        assert abs(found.get(n, 0) / tries - likely) < 5 * (likely / tries) ** 0.5 + 1e-4


def test_draws_at_the_edges(spark):
    cases = [(10, 0, 4), (10, 10, 4), (10, 4, 0), (10, 4, 10), (1, 1, 1), (0, 0, 0), (30_000_000_000, 3_750_000_000, 40_000)]
    rows = spark.createDataFrame(cases, "total long, marked long, drawn long")
    for chance in (0.0, 0.5, 1 - 2**-53):
        drawn = [r[0] for r in rows.select(hypergeometric(*map(F.col, rows.columns), F.lit(chance))).collect()]
        assert drawn[:6] == [0, 4, 0, 4, 1, 0]
        assert 4000 < drawn[6] < 6000


def test_matrix_has_exact_margins(spark):
    counts = [(i, 1 + i * i % 50) for i in range(23) if i % 5]
    sizes = [100, 0, 7, sum(n for _, n in counts) - 107]
    matrix = communication_matrix(spark.createDataFrame(counts, "part long, rows long"), sizes, seed=4).collect()
    assert {r.part: sum(r.sent) for r in matrix} == dict(counts)
    assert [sum(r.sent[i] for r in matrix) for i in range(4)] == sizes


def check_shards(rows, shards):
    by_shard = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(shards)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    sizes = [len(slots) for slots in by_shard.values()]
    assert max(sizes) - min(sizes) <= 1
    assert sum(sizes) == len(rows)


def test_every_row_gets_one_place(spark):
    docs = spark.range(0, 2003, 1, 7).withColumn("text", F.lit("a copy")).withColumn("shard", F.lit("old"))
    rows = deal(docs, 8, seed=1, rows_per_range=30).collect()
    assert sorted(r.id for r in rows) == list(range(2003))
    check_shards(rows, 8)
    # neighbours are spread: each shard has rows of every partition, and the order isn't that of the input
    assert all(len({r.id * 7 // 2003 for r in rows if r.shard == s}) == 7 for s in range(8))
    follows = Counter(b.id - a.id == 1 for a, b in zip(*[sorted(rows, key=lambda r: (r.shard, r.slot))[i:] for i in (0, 1)]))
    assert follows[True] < 20
    again = {(r.id, r.shard, r.slot) for r in deal(docs, 8, seed=2).collect()}
    assert len(again & {(r.id, r.shard, r.slot) for r in rows}) < 20


def test_odd_tables(spark):
    few = spark.createDataFrame([(None, None), (1, "a"), (1, "a")], "doc_id long, slot string")
    rows = deal(few, 8).collect()
    assert Counter(r.doc_id for r in rows) == {1: 2, None: 1}
    check_shards(rows, 8)
    assert deal(few.limit(0), 8).count() == 0
