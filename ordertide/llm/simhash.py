"""Near-duplicate groups by SimHash fingerprints, searched with a vantage-point tree.

A fingerprint has 64 bits.  Each bit is what most hashes of the text's word
shingles have there, so texts with nearly the same shingles differ in few bits.

The search for all pairs within a few bits runs over the distinct fingerprints:

* A vantage-point tree splits them by their Hamming distance to a vantage point,
  at the median.  By the triangle inequality, two fingerprints within ``bits`` of
  each other can only lie on both sides of a boundary if the outer one is within
  ``bits`` of it, so those are also sent inwards and the rest of the other side
  is never looked at.  All nodes of a level share one vantage point, so the whole
  tree is a few dozen numbers, however many fingerprints there are.
* Each leaf compares its fingerprints exactly.
* A leaf that stays far too large holds a tight cluster that no distance can
  split.  Its members are linked through their common neighbours instead: two
  fingerprints within two bits share a point within one bit of both, and at most
  65 fingerprints lie around such a point.

Texts are read once; everything after that moves 8-byte fingerprints.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.components import components, node_key
from ordertide.session import cut_lineage

#: Fingerprints that a leaf of the tree holds on average, and at most before it counts as a tight cluster.
LEAF_ROWS = 2_000
MAX_LEAF_ROWS = 10_000

#: Fingerprints are added up in rows of 255, as many as fit in a byte.
_BYTE_ROWS = 255
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the XXH64 hashes (seed 42) of a text's word shingles, as a signed long.

    A-Z are read as lower case; repeated shingles count each time; a text with
    fewer words is one shingle, and one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()  # bytes are split at ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    count = max(1, len(words) - shingle_words + 1)
    starts = [0, *(blanks[: count - 1] + 1).tolist()]
    ends = [*blanks[shingle_words - 1 :].tolist(), len(line)]
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _BYTE_ROWS * 256):
        part = [xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[at : at + _BYTE_ROWS * 256], ends[at : at + _BYTE_ROWS * 256])]
        hashes = np.zeros(-(-len(part) // _BYTE_ROWS) * _BYTE_ROWS, np.uint64)
        hashes[: len(part)] = part
        for bit in range(8):  # this bit of all eight bytes at once
            sums = ((hashes.reshape(-1, _BYTE_ROWS) >> np.uint64(bit)) & _LOW_BITS).sum(axis=1)
            ones[bit::8] += sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _below(nodes: Column, sides: Column) -> Column:
    """The nodes on the given sides of each of ``nodes``."""
    return F.flatten(F.transform(nodes, lambda node: F.transform(sides, lambda side: node * 2 + side)))


def _leaves(points: DataFrame, count: int, bits: int, leaf_rows: int) -> DataFrame:
    """``points`` (column ``fp``) with the leaves of a vantage-point tree in which to look for neighbours."""
    depth = max(0, math.ceil(math.log(max(count, 1) / leaf_rows) / math.log(1 / 0.6)))  # a level leaves about 0.6 on each side
    if not depth:
        return points.select("fp", F.lit(0).cast("long").alias("leaf"))
    vantage = [row.fp for row in points.orderBy(F.xxhash64("fp")).limit(depth).collect()]
    distance = [F.bit_count(F.col("fp").bitwiseXOR(F.lit(v))) for v in vantage]
    medians = points.agg(*[F.percentile_approx(d, 0.5).alias(str(i)) for i, d in enumerate(distance)]).first()
    leaf = F.array(F.lit(0).cast("long"))
    for d, median in zip(distance, medians):
        sides = F.when(d <= median, F.array(F.lit(0))).when(d <= median + bits, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))
        leaf = _below(leaf, sides)
    return points.select("fp", F.explode(leaf).alias("leaf"))


def _close_pairs(leaf: pd.DataFrame, bits: int) -> pd.DataFrame:
    """All pairs of one leaf within ``bits``, in blocks of rows."""
    fps = leaf["fp"].to_numpy()
    found = [np.zeros((2, 0), np.int64)]
    for at in range(0, len(fps), 256):
        rows, columns = np.nonzero(np.bitwise_count((fps[at : at + 256, None] ^ fps[None, at:]).view(np.uint64)) <= bits)
        later = columns > rows
        found.append(np.stack([fps[at + rows[later]], fps[at + columns[later]]]))
    a, b = np.concatenate(found, axis=1)
    return pd.DataFrame({"a": a, "b": b})


def _through_common_neighbours(points: DataFrame, bits: int) -> DataFrame:
    """Links that join all fingerprints within ``bits`` (1 or 2) of each other."""
    flips = [F.col("fp").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64)]
    around = points.select("fp", F.explode(F.array("fp", *flips)).alias("centre"))
    groups = around.groupBy("centre").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    if bits == 1:  # only a centre that is itself a fingerprint is near enough to the others
        return groups.where(F.array_contains("fps", F.col("centre"))).select(F.col("centre").alias("a"), F.explode("fps").alias("b"))
    return groups.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b"))


def links(points: DataFrame, bits: int, leaf_rows: int = LEAF_ROWS, max_leaf_rows: int = MAX_LEAF_ROWS) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that join exactly those within ``bits``."""
    if bits not in (1, 2):
        raise ValueError("fingerprints are linked at 1 or 2 different bits")
    leaves = cut_lineage(_leaves(points, points.count(), bits, leaf_rows))
    large = F.broadcast(leaves.groupBy("leaf").count().where(F.col("count") > max_leaf_rows).select("leaf"))
    compared = leaves.join(large, "leaf", "left_anti").groupBy("leaf").applyInPandas(
        lambda leaf: _close_pairs(leaf, bits), "a long, b long")
    return compared.union(_through_common_neighbours(leaves.join(large, "leaf").select("fp").distinct(), bits))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, bits: int = 2,
    leaf_rows: int = LEAF_ROWS, max_leaf_rows: int = MAX_LEAF_ROWS,
) -> DataFrame:
    """The near-duplicate group of each row: the id, ``fingerprint`` (long) and ``component_id``,
    the least id that is reachable over fingerprints with at most ``bits`` different bits.

    Null and empty texts, and those of white space only, have fingerprint zero and
    so form one group.  Rows repeated with one id are in one group if their texts
    are; an empty table gives an empty result.
    """
    rows = cut_lineage(docs.select(id_col, fingerprints(F.col(text_col), shingle_words).alias("fp")))
    points = cut_lineage(rows.groupBy("fp").agg(F.min(id_col).alias("least")))
    roots = components(links(points.select("fp"), bits, leaf_rows, max_leaf_rows))
    named = points.withColumn("key", node_key(F.col("fp"))).join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    named = cut_lineage(named.select("fp", "root", "least"))
    groups = named.groupBy("root").agg(F.min("least").alias("component_id"))
    # written once more, so that the join below is between two plain tables, whose hot keys Spark can split
    component = cut_lineage(named.join(groups, "root").select("fp", "component_id"))
    return rows.join(component, "fp").select(id_col, F.col("fp").alias("fingerprint"), "component_id")
