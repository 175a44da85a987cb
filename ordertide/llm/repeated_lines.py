"""Removing runs of lines that the corpus has had before.

The corpus is a sequence of line ids, and every line begins a suffix of it.  A run
of lines is repeated if two suffixes begin with it, that is, if both lie in one
interval of the suffix array whose longest common prefix covers the run.  Of each
interval the first run in corpus order (by id, then line) stays; later copies go.

* The suffix array is kept as ranks, made by prefix doubling.  Rank k orders the
  suffixes by their first 2^k lines; pairs of rank k, sorted over the cluster, are
  numbered anew as rank k + 1.  Suffixes that nothing shares drop out of each round.
* An interval of any depth d is named by two overlapping ranks: those of the first
  and of the last 2^k lines of the run, with 2^k <= d < 2^(k+1).
* A run counts from ``min_words`` words on.  So only the shortest runs of that size
  are looked up, one that begins and one that ends at each line.  Every line of a
  longer repeated run, up to its maximal extent, lies in one of those, and the
  number of rounds follows from the lines that ``min_words`` words take.

Only line ids and ranks are shuffled until the texts are rewritten.  A line that
many documents share is counted inside each task first and its rows are joined
with a written table, so that Spark can split them.

Results for odd input: null and empty texts have no line to remove; a text that is
nothing but later copies becomes empty; rows repeated with one id and text are one
document; a null id comes before all others; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.session import cut_lineage

#: Words in the shortest run that is removed.
MIN_WORDS = 50


def shortest_runs(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and length of the shortest runs with ``min_words`` words that begin or end at each line."""
    before = np.concatenate([[0], np.cumsum(words)])
    starts, ends = np.arange(len(words)), np.arange(1, len(words) + 1)
    end_of = np.searchsorted(before, before[starts] + min_words)
    start_of = np.searchsorted(before, before[ends] - min_words, "right") - 1
    forward, backward = end_of <= len(words), start_of >= 0
    pairs = np.concatenate([
        np.stack([starts, end_of - starts], axis=1)[forward],
        np.stack([start_of, ends - start_of], axis=1)[backward],
    ])
    pairs = np.unique(pairs, axis=0)
    return pairs[:, 0], pairs[:, 1]


def _lines(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """A row per line: its document, number and digest, and the lengths of the shortest runs that begin there."""
    for batch in batches:
        for row in range(batch.num_rows):
            lines = batch.column("text")[row].as_py().encode().split(b"\n")
            starts, lengths = shortest_runs(np.array([len(line.split()) for line in lines]), min_words)
            if not len(starts):
                continue
            offsets = np.concatenate([[0], np.cumsum(np.bincount(starts, minlength=len(lines)))])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc").take(pa.array(np.zeros(len(lines), np.int64) + row)),
                pa.array(np.arange(len(lines)), pa.int32()),
                pa.array([xxhash.xxh3_128_digest(line) for line in lines], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(lengths, pa.int32())),
            ], ["doc", "line", "digest", "lengths"])


def _rank(rows: DataFrame, *keys: str) -> DataFrame:
    """``rank`` in place of the keys: the number of their values in sorted order.  Values that occur once drop out."""
    shared = rows.groupBy(*keys).count().where("count > 1").select(*keys)
    numbered = cut_lineage(shared.orderBy(*keys).withColumn("number", F.monotonically_increasing_id()))
    return rows.join(numbered, list(keys)).select("doc", "line", F.col("number").alias("rank"), "lengths")


def _runs(ranked: DataFrame, size: int) -> DataFrame:
    """The runs of ``size`` to 2 * ``size`` - 1 lines, with the two ranks that name their interval."""
    lengths = F.filter("lengths", lambda n: (n >= size) & (n < 2 * size))
    runs = ranked.select("doc", "line", F.col("rank").alias("head"), F.explode(lengths).alias("length"))
    if size == 1:
        return runs.withColumn("tail", F.col("head"))
    tails = ranked.select("doc", (F.col("line") + size).alias("end"), F.col("rank").alias("tail"))
    return runs.withColumn("end", F.col("line") + F.col("length")).join(tails, ["doc", "end"]).drop("end")


def later_copies(lines: DataFrame) -> DataFrame:
    """The runs (``doc``, ``line``, ``length``) of which the corpus has an earlier copy."""
    ranked = cut_lineage(_rank(lines, "digest").distinct())
    longest = ranked.agg(F.max(F.array_max("lengths"))).first()[0] or 0
    found, size = [_runs(ranked, 1)], 1
    while 2 * size <= longest:
        after = Window.partitionBy("doc").orderBy("line").rangeBetween(size, size)
        pairs = cut_lineage(ranked.withColumn("next", F.max("rank").over(after)).where("next is not null"))
        ranked, size = cut_lineage(_rank(pairs, "rank", "next")), 2 * size
        found.append(_runs(ranked, size))
    runs = cut_lineage(reduce(DataFrame.unionByName, found))
    place = F.struct("doc", "line")
    interval = ["length", "head", "tail"]
    first = cut_lineage(runs.groupBy(*interval).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return runs.join(first, interval).where(place > F.col("first")).select("doc", "line", "length")


def _covered(runs: Column) -> Column:
    """The numbers of all lines in a document's runs.  A run never ends before an earlier one,
    so each is followed only up to the next."""
    def upto_next(run: Column, i: Column) -> Column:
        end = F.least(run["line"] + run["length"], F.get(runs, i + 1)["line"]) - 1
        return F.when(end >= run["line"], F.sequence(run["line"], end)).otherwise(F.array().cast("array<int>"))

    return F.flatten(F.transform(runs, upto_next))


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, removed_col: str = "removed_lines"
) -> DataFrame:
    """``docs`` without later copies of runs of ``min_words`` words or more; ``removed_col`` has
    the numbers of the lines that went (from 0), or null."""
    def document(rows: DataFrame) -> Column:
        return F.struct(rows[id_col].alias("id"), F.xxhash64(rows[text_col]).alias("text"))

    texts = docs.where(docs[text_col].isNotNull()).select(document(docs).alias("doc"), docs[text_col].alias("text"))
    key = texts.schema["doc"].dataType.simpleString()
    lines = texts.mapInArrow(lambda batches: _lines(batches, min_words), f"doc {key}, line int, digest binary, lengths array<int>")
    copies = later_copies(cut_lineage(lines)).groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("line", "length"))).alias("runs"))
    removed = cut_lineage(copies.select("doc", _covered(F.col("runs")).alias("removed")))

    old = F.split(docs[text_col], "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(old) - 1), removed["removed"])
    text = F.when(removed["removed"].isNull(), docs[text_col]).otherwise(F.array_join(F.transform(stay, lambda i: F.get(old, i)), "\n"))
    columns = [text.alias(c) if c == text_col else docs[c] for c in docs.columns]
    joined = docs.join(removed.hint("shuffle_hash"), document(docs) == removed["doc"], "left")
    return joined.select(*columns, removed["removed"].alias(removed_col))
