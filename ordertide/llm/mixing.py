"""Sampling a corpus to target weights.

A training mix names the share of the tokens that each source, each language and
each topic should have.  Iterative proportional fitting (raking) finds one
probability per combination of the three, so that all the shares come out at once:
it scales the probabilities to one set of shares after the other until they settle.
Each document is then drawn by the probability of its combination and a hash, so a
repeated or resumed run draws the same documents.

The corpus is reduced to tokens per combination inside each task, and every value
keeps its own share, however small it is.  Up to ``AT_ONCE`` combinations are raked in
memory and sent to every task.  More than that stay a table, which is raked by a sum
and a join per column; there only the combinations and values with many rows are sent
to every task, which keeps them spread over the cluster.  Both ways give the same
probabilities.

Results for odd input: a null value is a value like any other; null and empty texts
weigh nothing and are drawn by the probability of their combination; repeated rows
are drawn together; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.expressions import words
from ordertide.session import cut_lineage, has_shared_dir

#: So many combinations are raked in memory.
AT_ONCE = 100_000

#: A key with more than this share of all rows is hot.
HOT_SHARE = 0.001

MISSING = "(none)"


def kind_of_text(text: Column) -> Column:
    """A coarse topic, for corpora that come without one: what sort of text it is, by its marks."""
    size = F.octet_length(text)
    many = lambda mark, share: size - F.octet_length(F.replace(text, F.lit(mark), F.lit(""))) > share * size
    return (F.when(many("|", 0.01), "table").when(many("#", 0.01) | many("$", 0.01), "markup").when(many("!", 0.01), "exclamation")
            .when(many("\n", 0.02), "list").otherwise("prose"))


def rake(tokens: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray], keep: float, rounds: int = 200) -> np.ndarray:
    """The probability for each combination, such that the expected tokens are ``keep`` of all and the
    groups of each column get their target shares.  ``groups``: the combination's group in each column.

    No document can be drawn more than once.  Where a target asks for more tokens than there are,
    all of them are taken and the others keep their proportions."""
    chance = np.full(len(tokens), keep)
    for _ in range(rounds):
        before = chance
        for group, target in zip(groups, targets):
            drawn = np.bincount(group, tokens * chance, len(target))
            factor = np.divide(target * keep * tokens.sum(), drawn, out=np.ones(len(target)), where=drawn > 0)
            chance = np.minimum(1, chance * factor[group])
        if np.allclose(before, chance, rtol=1e-6):
            break
    return chance


def tempered(tokens: np.ndarray, power: float) -> np.ndarray:
    """Target shares that follow the sizes to a power: 1 leaves them as they are, 0 makes them equal."""
    shares = (tokens / max(tokens.sum(), 1)) ** power * (tokens > 0)
    return shares / max(shares.sum(), 1e-300)


def target_shares(names: list[str], tokens: np.ndarray, wanted: Mapping[str, float] | float) -> np.ndarray:
    """The share each value should have: as given, with what is left for the values that aren't named, or tempered."""
    if not isinstance(wanted, Mapping):
        return tempered(tokens, wanted)
    given = np.array([wanted.get(name, np.nan) for name in names], dtype=float)
    rest = np.isnan(given)
    given[rest] = tempered(tokens[rest], 1) * max(0.0, 1 - np.nansum(given))
    return given / max(given.sum(), 1e-300)


def _joined(rows: DataFrame, found: DataFrame, names: list[str]) -> DataFrame:
    """Each row with what was ``found`` for its key; ``found`` has the number of ``rows`` of each key."""
    limit = HOT_SHARE * (found.agg(F.sum("rows")).first()[0] or 0)
    hot, rest = found.where(F.col("rows") > limit).drop("rows"), found.where(F.col("rows") <= limit).drop("rows")
    others = rows.join(F.broadcast(hot.select(*names)), names, "left_anti")
    return rows.join(F.broadcast(hot), names).unionByName(others.join(rest, names))


def _target_table(cells: DataFrame, name: str, wanted: Mapping[str, float] | float) -> DataFrame:
    """``target_shares`` of a column's values as a table."""
    sizes = cells.groupBy(name).agg(F.sum("tokens").alias("tokens"))
    power, left = wanted, 1.0
    if isinstance(wanted, Mapping):
        given = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in wanted.items()], f"`{name}` string, given double")
        sizes = sizes.join(F.broadcast(given), name, "left")
        power, left = 1.0, max(0.0, 1 - (sizes.agg(F.sum("given")).first()[0] or 0))
    else:
        sizes = sizes.withColumn("given", F.lit(None).cast("double"))
    size = F.when(F.col("given").isNull() & (F.col("tokens") > 0), F.pow(F.col("tokens").cast("double"), F.lit(float(power)))).otherwise(0.0)
    total = sizes.agg(F.sum(size)).first()[0] or 1.0
    shares = sizes.select(name, F.coalesce("given", size / total * left).alias("target"))
    return shares.withColumn("target", F.col("target") / ((shares.agg(F.sum("target")).first()[0]) or 1.0))


def rake_table(cells: DataFrame, weights: Mapping[str, Mapping[str, float] | float], keep: float, rounds: int = 200) -> DataFrame:
    """``rake`` for combinations that don't fit in memory: ``cells`` with the ``probability`` of each."""
    def cut(table: DataFrame) -> DataFrame:
        return cut_lineage(table) if has_shared_dir(table.sparkSession) else table.localCheckpoint()

    wanted = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    targets = {name: cut(_target_table(cells, name, weight)) for name, weight in weights.items()}
    cells = cut(cells.withColumn("probability", F.lit(float(keep))))
    chance = F.col("probability")
    for _ in range(rounds):
        cells = cells.withColumn("before", chance)
        for name, target in targets.items():
            drawn = cells.groupBy(name).agg(F.sum(F.col("tokens") * chance).alias("drawn"), F.count("*").alias("rows")).join(target, name)
            factor = F.when(F.col("drawn") > 0, F.col("target") * wanted / F.col("drawn")).otherwise(1.0)
            factors = cut(drawn.select(name, "rows", factor.alias("factor")))
            cells = cut(_joined(cells, factors, [name]).withColumn("probability", F.least(F.lit(1.0), chance * F.col("factor"))).drop("factor"))
        moved = F.abs(F.col("before") - chance) > 1e-8 + 1e-6 * chance
        settled = cells.where(moved).isEmpty()
        cells = cells.drop("before")
        if settled:
            break
    return cells


def sample(
    docs: DataFrame, columns: Mapping[str, Column], weights: Mapping[str, Mapping[str, float] | float], keep: float,
    id_col: str = "doc_id", text_col: str = "text", seed: int = 0, mix_col: str = "mix",
) -> DataFrame:
    """The documents drawn, with ``mix_col``: their value in each mixed column, and their ``probability``.

    ``columns`` has the expression of each column to mix by.  ``weights`` gives for each either the
    target shares of its values, or a power for ``tempered``.  ``keep`` is the share of all tokens to draw.
    """
    names = list(weights)
    value = {name: F.coalesce(columns[name].cast("string"), F.lit(MISSING)) for name in names}
    sized = docs.select(*[value[name].alias(name) for name in names], F.size(words(F.col(text_col))).alias("n"))
    cells = cut_lineage(sized.groupBy(*names).agg(F.sum("n").alias("tokens"), F.count("*").alias("rows")))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), draw.alias("draw"), *[value[name].alias(name) for name in names])

    table = cells.limit(AT_ONCE + 1).collect()
    if len(table) > AT_ONCE:
        found = rake_table(cells, weights, keep).select(*names, "rows", "probability")
        drawn = _joined(rows, found, names)
    else:
        tokens = np.array([row.tokens for row in table], dtype=float)
        groups, targets = [], []
        for name in names:
            values, group = np.unique([row[name] for row in table] or np.array([], str), return_inverse=True)
            groups.append(group)
            targets.append(target_shares(values.tolist(), np.bincount(group, tokens, len(values)), weights[name]))
        chances = [(*row[: len(names)], float(p)) for row, p in zip(table, rake(tokens, groups, targets, keep))]
        found = docs.sparkSession.createDataFrame(chances, ", ".join(f"`{name}` string" for name in names) + ", probability double")
        drawn = rows.join(F.broadcast(found), names)
    return drawn.where("draw < probability").select("row.*", F.struct(*names, "probability").alias(mix_col))
