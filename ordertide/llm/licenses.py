"""Finding license notices in texts, by MinHash bands over overlapping windows.

A notice is a set of five-word shingles, and a text has it if one of its windows
contains 80 % of them.

* A shingle that no notice has can't count, so only the known ones leave the scan.
* Notices of about the same length share windows: with s the next power of two to
  their number of shingles, windows of 2 s shingles begin at every s-th word, so each
  stretch of s shingles lies whole in one of them.
* Each window is looked up by ``BANDS`` bands of one MinHash.  A window that contains
  a notice has at most 2 s shingles, and at least 0.4 s of them are the notice's, so
  their Jaccard similarity is 0.18 or more, and all bands miss it with a probability
  of less than 0.82 ^ 64, or 3 in a million.
* The notices found are checked by the exact share of their shingles in the window.
* Notices of other licenses with half of the same shingles are rivals.  Where a notice
  stands, there must be more of its shingles than of any rival's: version 3 is not
  version 2, also if another notice nearby has the shingles that are missing here.

Only built-in functions are used.  What is broadcast follows from the notices, not
from the texts, and no text is shuffled.

Results for odd input: null and empty texts have no notice; rows repeated with one id
and text give one row; texts with one id are searched each by itself; an empty table,
or one without notices, gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.license_notices import NOTICES

SHINGLE = 5
CONTAINED = 0.8
BANDS = 64


def _tokens(text: Column) -> Column:
    """The words of letters and digits, in lower case."""
    plain = F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.split(plain, " ")


def _shingles(tokens: Column) -> Column:
    """The hash of every run of five words."""
    hashed = F.transform(tokens, lambda word, i: F.xxhash64(word, *[F.get(tokens, i + k) for k in range(1, SHINGLE)]))
    return F.slice(hashed, 1, F.greatest(F.size(tokens) - (SHINGLE - 1), F.lit(0)))


def _bands(shingles: Column) -> Column:
    """The least hash of the shingles by each of ``BANDS`` orders."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band))))


def templates(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """``license``, the distinct ``wanted`` shingles of its notice, those of each of its ``rivals``, and the ``span`` of its windows."""
    rows = spark.createDataFrame(list(notices), "license string, notice string").withColumn("tokens", _tokens(F.col("notice")))
    rows = rows.select("license", F.array_distinct(_shingles(F.col("tokens"))).alias("wanted")).where(F.size("wanted") > 0).collect()
    known = []
    for row in rows:
        wanted = set(row.wanted)
        shared = [(other.wanted, len(wanted.intersection(other.wanted))) for other in rows if other.license != row.license]
        rivals = [other for other, n in shared if len(wanted) / 2 <= n < len(wanted)]
        known.append((row.license, row.wanted, rivals, 1 << (len(wanted) - 1).bit_length()))
    return spark.createDataFrame(known, "license string, wanted array<bigint>, rivals array<array<bigint>>, span int")


def _stands_out(found: Column, wanted: Column, rivals: Column) -> Column:
    """Whether the notice is somewhere in ``found`` (places and shingles) with more shingles than any rival has there."""
    its = F.filter(found, lambda f: F.array_contains(wanted, f["shingle"]))
    starts = F.array_distinct(F.transform(its, lambda f: f["at"] - F.array_position(wanted, f["shingle"]) + 1))
    # as long as the notice, and a quarter for words put in
    length = F.size(wanted) + F.floor(F.size(wanted) / 4)
    stretches = F.transform(starts, lambda start: F.transform(
        F.filter(found, lambda f: (f["at"] >= start) & (f["at"] < start + length)), lambda f: f["shingle"]))
    sized = F.transform(stretches, lambda here: F.struct(F.size(F.array_intersect(here, wanted)).alias("n"), here.alias("here")))
    enough = F.least(F.array_max(F.transform(sized, lambda s: s["n"])), F.ceil(CONTAINED * F.size(wanted)))
    best = F.filter(sized, lambda s: s["n"] >= enough)
    return F.exists(best, lambda s: F.forall(rivals, lambda rival: F.size(F.array_intersect(s["here"], rival)) < s["n"]))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licenses in each text: the id, ``license``, ``contained`` (the greatest share of a notice's
    shingles in a window) and ``first_word`` (where the first such window has its first known shingle)."""
    known = templates(docs.sparkSession, notices)
    places = known.select("span", F.explode(F.flatten(F.concat(F.array("wanted"), "rivals"))).alias("shingle")).distinct()
    any_place = F.array(*[F.lit(row.shingle) for row in places.select("shingle").distinct().collect()]).cast("array<bigint>")

    read = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"), _tokens(F.col(text_col)).alias("tokens"))
    hashed = read.select("id", "text", _shingles(F.col("tokens")).alias("shingles"))
    # the outer form keeps Spark from hashing each text a second time to filter it
    found = hashed.select("id", "text", F.posexplode_outer(F.when(F.arrays_overlap("shingles", any_place), F.col("shingles"))).alias("at", "shingle"))

    placed = found.join(F.broadcast(places), "shingle").withColumn("window", F.floor(F.col("at") / F.col("span")))
    windows = placed.withColumn("window", F.explode(F.array(F.col("window") - 1, F.col("window"))))
    windows = windows.groupBy("id", "text", "span", "window").agg(F.collect_list(F.struct("at", "shingle")).alias("found"), F.min("at").alias("at"))
    windows = windows.withColumn("shingles", F.array_distinct(F.col("found.shingle")))

    banded = known.select("license", "wanted", "rivals", "span", F.posexplode(_bands(F.col("wanted"))).alias("band", "least"))
    candidates = windows.select("*", F.posexplode(_bands(F.col("shingles"))).alias("band", "least")).join(F.broadcast(banded), ["span", "band", "least"])
    share = F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted")
    matches = candidates.withColumn("contained", share).where(F.col("contained") >= CONTAINED)
    # a window meets a notice in many bands
    matches = matches.dropDuplicates(["id", "text", "window", "license", "wanted"])
    matches = matches.where((F.size("rivals") == 0) | _stands_out(F.col("found"), F.col("wanted"), F.col("rivals")))
    return matches.groupBy(F.col("id").alias(id_col), "text", "license").agg(
        F.max("contained").alias("contained"), F.min("at").alias("first_word")).drop("text")
