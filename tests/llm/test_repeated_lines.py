import random

import pytest

from ordertide.llm.repeated_lines import remove_repeated_lines


def plain(docs, min_words):
    """Lines to remove, by looking for an earlier copy of every run of enough words."""
    lines = [(i, j, line) for i, text in sorted(docs.items()) for j, line in enumerate((text or "").split("\n"))]
    seen, removed = {}, {i: set() for i in docs}
    runs = []
    for at, (i, j, _) in enumerate(lines):
        words = 0
        for end in range(at, len(lines)):
            if lines[end][0] != i:
                break
            words += len(lines[end][2].split())
            if words >= min_words:
                run = tuple(line for _, _, line in lines[at : end + 1])
                seen.setdefault(run, at)
                runs.append((run, at, i, j))
    for run, at, i, j in runs:
        if seen[run] < at:
            removed[i].update(range(j, j + len(run)))
    return removed


@pytest.mark.parametrize("seed", range(2))
def test_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    docs = {i: "\n".join(rng.choice(["a", "b c", "", "d e f", "g", f"unique {i}"]) for _ in range(rng.randrange(1, 14))) for i in range(40)}
    docs |= {50 + i: docs[i] for i in range(8)} | {90: None, 91: "", 92: "a\n" * 60, 93: "x y\n" + docs[3]}
    frame = spark.createDataFrame([(i, t, i) for i, t in docs.items()], "doc_id long, text string, line int")
    out = {r.doc_id: r for r in remove_repeated_lines(frame, min_words=6).collect()}
    expected = plain(docs, 6)
    assert out.keys() == docs.keys()
    for i, text in docs.items():
        assert set(out[i].removed_lines or ()) == expected[i], i
        left = None if text is None else "\n".join(line for j, line in enumerate(text.split("\n")) if j not in expected[i])
        assert (out[i].text, out[i].line) == (left, i)


def test_odd_tables(spark):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, long), (1, long), (2, f"own line\n{long}\nend"), (None, "short"), (3, "short"), (4, long)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted((r.doc_id or 0, r.text) for r in remove_repeated_lines(frame).collect())
    assert out == [(0, "short"), (1, long), (1, long), (2, "own line\nend"), (3, "short"), (4, "")]
    assert remove_repeated_lines(frame.limit(0)).count() == 0
