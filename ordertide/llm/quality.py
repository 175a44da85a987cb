"""Quality rules as a ledger of failure bits.

``ledger`` reads each text once.  It stores the measurements of the text and one
bit for every rule that the text fails.  Everything after that is arithmetic on
the bits, so no text is read again:

* A policy is a version's set of rules, as a mask.  A text is kept if none of the
  mask's bits is set.
* ``ablations`` counts the texts per combination of bits, inside each task before
  the shuffle, and says for every policy and rule how much more would be kept
  without the rule.

Only built-in functions are used, and no text is shuffled.

Results for odd input: a null or empty text has zero measurements and fails the
rule on the number of words; repeated rows are judged each by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.expressions import words

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

#: Words in the windows that are searched for repetitions.
WINDOW = 3

#: Each rule and when a text fails it, by its measurements.  A rule's place is its bit, so new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 3 and 100 * n_dup_lines > 30 * n_lines",
    "capitals": "100 * n_capitals > 30 * word_chars",
    "long_words": "word_chars > 15 * n_words",
    "exclamations": "10 * n_exclamations > n_words",
}

#: The rules of each version of the policy.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": ("few_words", "repeated_words"),
    "v2": ("few_words", "repeated_words", "symbols", "repeated_lines"),
    "v3": tuple(RULES),
}


def _repeated_windows(rows: DataFrame) -> DataFrame:
    """``tokens`` replaced by ``windows``: the sorted places of all windows of three words that the text has twice or more.

    A window is one number: its hash in the high bits and its place, for which a text of n words
    needs log n bits, in the low ones.  Once they are sorted, equal windows are neighbours.
    In a long text different windows can share what is left of the hash, so those found are
    sorted again, by their words.
    """
    place = F.length(F.bin(F.size("tokens")))
    hashed = F.transform("tokens", lambda word, i: F.call_function(
        "shiftleft", F.xxhash64(word, F.get("tokens", i + 1), F.get("tokens", i + 2)), F.col("bits")).bitwiseOR(i.cast("long")))
    sorted_windows = F.sort_array(F.slice(hashed, 1, F.greatest(F.size("tokens") - (WINDOW - 1), F.lit(0))))
    rows = rows.withColumn("bits", place).withColumn("windows", sorted_windows)
    high = lambda window: F.call_function("shiftrightunsigned", window, F.col("bits"))
    same = lambda window, i: high(window) == high(F.get("windows", i))
    repeated = F.filter("windows", lambda window, i: same(window, i + 1) | same(window, i - 1))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    rows = rows.withColumn("windows", F.transform(repeated, lambda window: window.bitwiseAND(low).cast("int")))

    in_full = lambda at: F.struct(F.slice("tokens", at + 1, WINDOW).alias("words"), at.alias("at"))
    rows = rows.withColumn("windows", F.sort_array(F.transform("windows", in_full))).drop("tokens", "bits")
    same = lambda window, i: F.coalesce(window["words"] == F.get("windows", i)["words"], F.lit(False))
    repeated = F.filter("windows", lambda window, i: same(window, i + 1) | same(window, i - 1))
    return rows.withColumn("windows", F.sort_array(F.transform(repeated, lambda window: window["at"])))


def _count(text: Column, characters: str) -> Column:
    """How often the given ASCII characters stand in a text."""
    return sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters), F.lit(0)).cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of each text, which the rules go by."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    read = docs.select(
        F.col(id_col),
        words(F.col(text_col)).alias("tokens"),
        lines.alias("lines"),
        _count(text, SYMBOLS).alias("n_symbols"),
        _count(text, "!").alias("n_exclamations"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
    )
    counted = read.select(
        id_col, "tokens", "n_symbols", "n_exclamations", "n_capitals",
        F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    # each repeated window adds the words up to the next one, three at most
    new = F.transform("windows", lambda at, i: F.least(F.coalesce(F.get("windows", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    repeated = F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)
    return _repeated_windows(counted).withColumn("n_repeat_words", repeated).drop("windows")


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements of each text and ``failures``, with a bit for each rule that it fails."""
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(0).cast("long") for i, fails in enumerate(RULES.values())]
    return measure(docs, id_col, text_col).withColumn("failures", sum(bits[1:], bits[0]))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def passes(rules: tuple[str, ...]) -> Column:
    """Whether a row of the ledger fails none of the rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(rules))) == 0


def ablations(rows: DataFrame, policies: dict[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """For every policy and each of its rules, the texts that stay (``kept``) and those that would
    also stay without the rule (``more_kept``), from the bits of a ledger."""
    counts = rows.groupBy("failures").agg(F.count("*").alias("n"))
    cases = [F.struct(F.lit(name).alias("policy"), F.lit(rule).alias("rule"), F.lit(mask(rules)).cast("long").alias("all"), F.lit(mask((rule,))).cast("long").alias("bit"))
             for name, rules in policies.items() for rule in rules]
    failed = F.col("failures").bitwiseAND(F.col("all"))
    cases = counts.select("failures", "n", F.inline(F.array(*cases)))
    return cases.groupBy("policy", "rule").agg(
        F.sum(F.when(failed == 0, F.col("n")).otherwise(0)).alias("kept"),
        F.sum(F.when(failed == F.col("bit"), F.col("n")).otherwise(0)).alias("more_kept"))
