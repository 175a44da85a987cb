"""Dealing rows into shards: a uniform random order, cut into shards of exact sizes.

Sending each row to a random shard gives sizes that differ by chance.  Here the
sizes are fixed first, and then it is drawn how many rows of each partition go
where:

1. The rows of each partition are put in random order where they are.
2. The communication matrix says how many rows each partition sends to each
   shard.  It is drawn from the multivariate hypergeometric distribution, which
   is how a uniform shuffle of all rows would divide them.  The draw halves the
   partitions again and again, so each level is drawn in parallel.
3. The first rows of a partition go to the first shard, the next to the second,
   and so on, as the matrix says.
4. Each shard puts its rows in random order once more.  It does so by ranges of
   a random number, so a shard may be far larger than a task.

Only built-in functions are used.  A hot value can't fill a shard or a task, as
no value of a row decides where it goes.  Orders are drawn from ``seed``: the
same files, read in the same partitions, give the same shards.

Results for odd input: nulls and repeated rows are rows like all others; with
fewer rows than shards the last shards are empty; an empty table gives an empty
result.  Input columns named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.expressions import let
from ordertide.session import cut_lineage

#: Rows of a shard that one task orders.
ROWS_PER_RANGE = 1 << 20

#: A monotonically increasing id has the row's place in these low bits, and the partition above them.
_PLACE_BITS = 33


def _uniform(seed: int, *parts: Column) -> Column:
    """A number from 0 up to 1 for each combination of the parts."""
    return F.call_function("shiftrightunsigned", F.xxhash64(F.lit(seed), *parts), F.lit(11)) / float(1 << 53)


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` rows are marked, if ``marked`` of all ``total`` rows are: the value at ``chance``.

    The possible numbers are gone through from the likeliest one outwards.  Each one's
    probability follows from its neighbour's by a ratio, so no factorial is needed.
    Numbers beyond ten standard deviations are too unlikely for a double to tell from 0.
    """
    total, marked, drawn = (c.cast("double") for c in (total, marked, drawn))
    least, most = F.greatest(F.lit(0.0), drawn + marked - total), F.least(drawn, marked)
    middle = F.least(F.greatest(F.floor((drawn + 1) * (marked + 1) / (total + 2)).cast("double"), least), most)
    spread = F.sqrt(drawn * marked / total * (1 - marked / total) * (total - drawn) / F.greatest(total - 1, F.lit(1.0)))
    reach = F.least(F.greatest(most - middle, middle - least), F.ceil(10 * spread) + 40)

    def outwards(known: Column) -> Column:
        total, marked, drawn, middle = (known[name] for name in ("total", "marked", "drawn", "middle"))
        steps = F.when(known["reach"] > 0, F.sequence(F.lit(1), known["reach"].cast("int"))).otherwise(F.array().cast("array<int>"))
        up = lambda k: (drawn - k) * (marked - k) / ((k + 1) * (total - marked - drawn + k + 1))
        down = lambda k: k * (total - marked - drawn + k) / ((drawn - k + 1) * (marked - k + 1))

        def walk(limit: Column) -> Column:
            """The sum of the weights until it passes the limit, and the number at which it does."""
            start = F.struct(F.lit(1.0).alias("above"), F.lit(1.0).alias("below"), F.lit(1.0).alias("sum"),
                             F.when(limit < 1, middle).alias("found"))

            def step(state: Column, i: Column) -> Column:
                above = F.greatest(state["above"] * up(middle + i - 1), F.lit(0.0))
                below = F.greatest(state["below"] * down(middle - i + 1), F.lit(0.0))
                found = F.when(state["sum"] + above > limit, middle + i).when(state["sum"] + above + below > limit, middle - i)
                return F.struct(above.alias("above"), below.alias("below"), (state["sum"] + above + below).alias("sum"),
                                F.coalesce(state["found"], found).alias("found"))
            return F.aggregate(steps, start, step)

        whole = walk(F.lit(float("inf")))["sum"]
        return let(whole * known["chance"], lambda limit: F.coalesce(walk(limit)["found"], middle)).cast("long")

    named = {"total": total, "marked": marked, "drawn": drawn, "middle": middle, "reach": reach, "chance": chance}
    return F.when(least == most, least.cast("long")).otherwise(let(F.struct(*[c.alias(n) for n, c in named.items()]), outwards))


def _draw(quotas: Column, rows: Column, shards: int, chance) -> Column:
    """How many of ``rows`` rows go to each shard, if ``quotas`` are the rows that each shard gets of a larger group."""
    start = F.struct(rows.cast("long").alias("left"), F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q).alias("total"),
                     F.array().cast("array<long>").alias("drawn"))

    def deal(state: Column, shard: Column) -> Column:
        quota = F.get(quotas, shard)
        n = hypergeometric(state["total"], quota, state["left"], chance(shard))
        return let(n, lambda n: F.struct((state["left"] - n).alias("left"), (state["total"] - quota).alias("total"),
                                         F.concat(state["drawn"], F.array(n)).alias("drawn")))
    return F.aggregate(F.sequence(F.lit(0), F.lit(shards - 1)), start, deal)["drawn"]


def communication_matrix(counts: DataFrame, sizes: list[int], seed: int = 0) -> DataFrame:
    """How many rows each partition sends to each shard.

    ``counts`` has the columns ``part`` (from 0) and ``rows``; ``sizes`` are the rows of each
    shard.  Returns ``part`` and ``sent``, an array with a number per shard.
    """
    top = counts.agg(F.max("part")).first()[0] or 0
    whole = F.array(*[F.lit(size).cast("long") for size in sizes])
    nodes = counts.select(F.lit(0).cast("long").alias("node"), whole.alias("sent")).limit(1)
    for level in reversed(range(top.bit_length())):
        # of the two halves of each group, the first is drawn and the second gets the rest
        first = counts.where(F.expr(f"shiftright(part, {level}) % 2 = 0"))
        first = first.groupBy(F.expr(f"shiftright(part, {level + 1})").cast("long").alias("node")).agg(F.sum("rows").alias("rows"))
        drawn = _draw(F.col("sent"), F.coalesce("rows", F.lit(0)), len(sizes), lambda shard: _uniform(seed, F.lit(level), F.col("node"), shard))
        halves = nodes.join(first, "node", "left").select("node", "sent", drawn.alias("drawn")).select(F.inline(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("drawn").alias("sent")),
            F.struct((F.col("node") * 2 + 1).alias("node"), F.zip_with("sent", "drawn", lambda all_, a: all_ - a).alias("sent")))))
        nodes = cut_lineage(halves.where(F.exists("sent", lambda n: n > 0)))
    return nodes.withColumnRenamed("node", "part")


def deal(docs: DataFrame, shards: int, seed: int = 0, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """The rows of ``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0,
    without gaps).  Shard sizes differ by one row at most, and every order of the rows is equally likely."""
    data = docs.drop("shard", "slot")
    mixed = data.select(F.struct("*").alias("row")).sortWithinPartitions(F.rand(seed))
    placed = cut_lineage(mixed.select("row", F.monotonically_increasing_id().alias("at")))
    part, place = F.call_function("shiftright", "at", F.lit(_PLACE_BITS)), F.col("at").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))

    counts = cut_lineage(placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows")))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    matrix = communication_matrix(counts, [total // shards + (i < total % shards) for i in range(shards)], seed)
    # the places at which the rows for each shard end
    ends = matrix.select("part", F.transform("sent", lambda _, i: F.aggregate(F.slice("sent", 1, i + 1), F.lit(0).cast("long"), lambda a, n: a + n)).alias("ends"))
    sent = placed.withColumn("part", part).join(ends, "part").select(
        "row", F.size(F.filter("ends", lambda end: end <= place)).alias("shard"),
        # the hash of a single number is another number for each, so no two rows are equal here
        F.xxhash64(F.xxhash64("at").bitwiseXOR(F.lit(seed))).alias("key"))

    ranges = max(1, total // shards // rows_per_range)
    sent = cut_lineage(sent.withColumn("range", F.floor(_uniform(0, F.col("key")) * ranges)))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "range").agg(F.count("*").alias("n")).select(
        "shard", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "range").orderBy("key")) - 1
    ordered = sent.withColumn("place", place).join(starts, ["shard", "range"])
    return ordered.select("row.*", "shard", (F.col("start") + F.col("place")).alias("slot"))
