"""Exact de-duplication against a persistent index of text digests.

The index is a table with one row per distinct text: its SHA-256 digest and the
id of the document that stays.  It is bucketed and sorted by digest, so new data
is compared with it by a sort-merge anti-join that moves only the new side, and
the texts it lacks are appended.  Texts are equal when they are identical after
each run of white space becomes one blank; a null text counts as empty.

Size and skew: only digests are shuffled, never texts.  A group of copies is
counted inside each task before the shuffle.  Its rows find the document that
stays through a join; digests with more than a thousandth of all rows (so fewer
than a thousand) are sent to every task instead, which keeps a hot group spread
over the cluster.

Results for odd input: rows repeated with one id are copies of one document and
get the same answer; a null id never stays while another row of its group has
an id; an empty table gives an empty result and leaves the index as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.session import cut_lineage

#: White space that is not told apart: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE_RUN = r"[\x20\x09-\x0D]+"

#: A digest with more than this share of all rows is hot.
HOT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of a text with every run of white space as one blank."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")
    return F.unhex(F.sha2(plain.cast("binary"), 256))


def _append(index: str, groups: DataFrame, buckets: int) -> None:
    writer = groups.select("digest", "keep_id").repartition(buckets, "digest").write
    writer.mode("append").format("parquet").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(index)


def deduplicate(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text", buckets: int | None = None) -> DataFrame:
    """Add the new texts of ``docs`` to the index table ``index`` (made if missing) and
    say of each row which document stays.

    Returns the id, ``digest``, ``keep_id`` (from the index, for texts that it
    already held; else the smallest id with this text), ``group_size`` (rows of
    ``docs`` with this text) and ``kept``.  Running a batch again changes nothing:
    its texts are known by then, under the same ids.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = cut_lineage(docs.select(id_col, text_digest(F.col(text_col)).alias("digest")))
    groups = cut_lineage(rows.groupBy("digest").agg(F.min(id_col).alias("keep_id"), F.count("*").alias("group_size")))
    if spark.catalog.tableExists(index):
        new = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
        _append(index, cut_lineage(new), buckets)
    else:
        _append(index, groups, buckets)

    known = groups.drop("keep_id").join(spark.table(index).hint("merge"), "digest")
    hot_rows = F.lit(HOT_SHARE * rows.count())
    hot = F.broadcast(known.where(F.col("group_size") > hot_rows))
    rest = known.where(F.col("group_size") <= hot_rows)
    joined = rows.join(hot, "digest").unionByName(rows.join(hot, "digest", "left_anti").join(rest, "digest"))
    return joined.select(id_col, "digest", "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"))
