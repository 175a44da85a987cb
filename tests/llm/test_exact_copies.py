import re
import uuid
from hashlib import sha256

from ordertide.llm import jobs
from ordertide.llm.exact_copies import deduplicate

ROWS = [
    (5, "a  b\tc"), (3, "a b c"), (9, "a b c "), (4, None), (2, ""), (7, " "), (8, "\n\n"), (1, "A b c"),
    (6, "x" * 100_000), (10, "x" * 100_000), (11, "a b c"), (12, "a b\x0bc"), (12, "a b\x0bc"),
]


def expected(rows):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    out = []
    for i, _ in rows:
        same = [j for j, _ in rows if plain[j] == plain[i]]
        out.append((i, min(same), len(same), i == min(same), sha256(plain[i].encode()).hexdigest()))
    return sorted(out)


def result(df):
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in df.collect())


def test_first_load_equals_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, digest string")
    assert result(deduplicate(docs, f"index_{uuid.uuid4().hex}")) == expected(ROWS)


def test_later_loads_know_earlier_texts(spark):
    index = f"index_{uuid.uuid4().hex}"
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    deduplicate(frame([(5, "one"), (6, "two")]), index)
    second = [(1, "one"), (2, "three"), (3, "three")]
    once = result(deduplicate(frame(second), index))
    assert [(r[0], r[1], r[3]) for r in once] == [(1, 5, False), (2, 2, True), (3, 2, False)]
    assert result(deduplicate(frame(second), index)) == once
    assert spark.table(index).count() == 3


def test_hot_group_and_empty_table(spark):
    rows = [(i, "same" if i % 3 else f"own {i}") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = deduplicate(docs, f"index_{uuid.uuid4().hex}")
    assert out.count() == 5000
    assert out.where("kept").count() == len({t for _, t in rows})
    assert deduplicate(docs.limit(0), f"index_{uuid.uuid4().hex}").count() == 0


def test_documents_are_loaded_in_batches(spark, tmp_path, monkeypatch):
    known = []  # whether the index was there already, at each load

    def load(docs, index):
        known.append(spark.catalog.tableExists(index))
        return deduplicate(docs, index)

    monkeypatch.setattr(jobs.exact_copies, "deduplicate", load)
    rows = [(None, "b"), (9, "a"), (1, "a"), (8, "b"), (7, "c"), (2, "d"), (3, "d")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in jobs.text_copies(spark, str(tmp_path)).collect()}
    assert known == [False, True]
    assert found == {None: (8, 2, False), 9: (1, 2, False), 1: (1, 2, True), 8: (8, 2, True), 7: (7, 1, True), 2: (2, 2, True), 3: (2, 2, False)}
