import random
import re
from collections import Counter

from ordertide.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measurements_equal_their_definition(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "one two", "a a a", "a a a a", "\x0b\x0c a\r\nb \x85 c", "x\n\nx\nx \n", "#a *b* | <c> 100%"]
    texts += [rng.choice(" \n").join(rng.choice("ab cd éf ## 𝄞x".split()) + rng.choice(["", "\t", "\n"]) for _ in range(n)) for n in (3, 9, 40, 400, 30_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, "one", "x")], "doc_id long, text string, n_words string")
    rows = quality.measure(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(texts[r.doc_id]), texts[r.doc_id]
    assert quality.ledger(docs.limit(0)).count() == 0


def test_no_window_of_a_very_long_text_is_taken_for_another(spark):
    # All words differ, but for three at the end that stand at the beginning as well.
    text = " ".join(map(str, range(4_000_000))) + " 0 1 2"
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert quality.measure(rows).first().n_repeat_words == 6


def test_bits_policies_and_ablations(spark):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [good, good.upper(), good.replace(" ", " # "), "short", "AB! " * 60, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality.ledger(docs).withColumn("kept", quality.passes(quality.POLICIES["v3"]))
    failed = {r.doc_id: {name for i, name in enumerate(quality.RULES) if r.failures >> i & 1} for r in rows.collect()}
    assert failed == {0: set(), 1: {"capitals"}, 2: {"symbols"}, 3: {"few_words"}, 4: {"capitals", "repeated_words", "exclamations"}, 5: {"few_words"}}
    assert [r.doc_id for r in rows.where("kept").collect()] == [0]
    for r in quality.ablations(rows).collect():
        rules = set(quality.POLICIES[r.policy])
        assert r.kept == sum(not f & rules for f in failed.values())
        assert r.kept + r.more_kept == sum(not f & (rules - {r.rule}) for f in failed.values())
