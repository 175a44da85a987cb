"""Ranked lexical search: the best documents for each of many queries, found together.

A set of queries shares most of its terms, so it is evaluated as one expression:

1. Terms that several queries have are mined for shared sets.  Each query is a
   list of terms, the commonest first; neighbours that two queries have in
   common become one node, again and again, until no pair is shared.
2. What is left is a graph: a node stands for a set of terms, and its score in a
   document is the sum of two smaller nodes.  Each task adds up every node once
   for a block of documents, however many queries use it.
3. A query's score is the sum of the few nodes that are left of it.

The documents are read twice: for the counts that weigh the terms, and for the
scores.  No text is shuffled.  A task keeps the best documents of each query
only, so the last step sorts that many rows per task and query.

Queries are taken in blocks with a bounded number of terms, as each task holds
the graph of one block.  Results for odd input: a null text has no terms; a
query without terms, or none of whose terms occurs, has no result; the different
texts of one query id are one query, and their repeats count once; documents
repeated under one id are ranked one by one; a document without an id comes last
among equals.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Terms are runs of letters and digits; every character beyond ASCII counts as a letter.  Only A-Z are lower-cased.
_AS_TERMS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

#: How much a document's length counts, in percent.
LENGTH_WEIGHT = 75

#: Different terms in a block of queries, or in one query that has more.
BLOCK_TERMS = 20_000

#: Numbers in the table of nodes and documents that a task fills at a time.
CELLS = 2_000_000

#: Stands for a missing id.
_NO_ID = 2**63 - 1


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return text.translate(_AS_TERMS).split()


@dataclass(frozen=True)
class Graph:
    """The score of each query as sums of nodes that queries share.

    The first nodes are the ``leaves``: a term, by its place in ``vocabulary``, and how
    often a query has it.  Each of ``steps`` adds nodes that are the sum of two earlier ones.
    Query ``i`` is the sum of the nodes ``parts[starts[i]:starts[i + 1]]``.
    """

    queries: list[int]
    vocabulary: dict[bytes, int]
    leaves: np.ndarray
    steps: list[np.ndarray]
    parts: np.ndarray
    starts: np.ndarray

    def nodes(self) -> int:
        return len(self.leaves) + sum(map(len, self.steps))

    def scores(self, by_term: np.ndarray) -> np.ndarray:
        """Queries by documents, from the scores of terms by documents."""
        sums = np.empty((self.nodes(), by_term.shape[1]), np.int64)
        end = len(self.leaves)
        np.multiply(by_term[self.leaves[:, 0]], self.leaves[:, 1:], out=sums[:end])
        for step in self.steps:
            np.add(sums[step[:, 0]], sums[step[:, 1]], out=sums[end:end + len(step)])
            end += len(step)
        return np.add.reduceat(sums[self.parts], self.starts, axis=0)


def share(queries: dict[int, Counter[bytes]]) -> Graph:
    """Mine the term sets that queries share (each query has a term at least)."""
    users: dict[tuple[bytes, int], list[int]] = {}
    for query, counts in queries.items():
        for leaf in counts.items():
            users.setdefault(leaf, []).append(query)
    # the commonest first; terms of the same queries are neighbours, so that they become one node
    order = {leaf: i for i, leaf in enumerate(sorted(users, key=lambda leaf: (-len(users[leaf]), users[leaf], leaf)))}
    left = [sorted(order[leaf] for leaf in counts.items()) for counts in queries.values()]

    steps, size = [], len(order)
    while True:
        used = Counter(pair for nodes in left for pair in zip(nodes, nodes[1:]))
        made: dict[tuple[int, int], int] = {}
        for i, nodes in enumerate(left):
            kept, at = [], 0
            while at < len(nodes):
                pair = tuple(nodes[at:at + 2])
                # the next pair overlaps this one; the one with more users is joined
                if used[pair] > 1 and used[pair] >= used[tuple(nodes[at + 1:at + 3])]:
                    kept.append(made.setdefault(pair, size + len(made)))
                    at += 2
                else:
                    kept.append(nodes[at])
                    at += 1
            left[i] = kept
        if not made:
            break
        steps.append(np.array(list(made), np.int64))
        size += len(made)

    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(term for term, _ in order))}
    leaves = np.array([(vocabulary[term], times) for term, times in order], np.int64)
    starts = np.cumsum([0, *map(len, left)])[:-1]
    return Graph(list(queries), vocabulary, leaves, steps, np.concatenate(left).astype(np.int64), starts)


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[Graph]:
    """The queries, a bounded block at a time."""
    texts = queries.where(F.col(text_col).isNotNull()).groupBy(id_col).agg(F.array_sort(F.collect_set(text_col)).alias("texts"))
    block, size = {}, 0
    for query, parts in texts.toLocalIterator():
        counts = Counter(terms(" ".join(parts).encode()))
        if block and size + len(counts) > BLOCK_TERMS:
            yield share(block)
            block, size = {}, 0
        if counts:
            block[_NO_ID if query is None else query] = counts
            size += len(counts)
    if block:
        yield share(block)


def _term_counts(batch: pa.RecordBatch, vocabulary: dict[bytes, int], block: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of documents: their ids, their numbers of terms, and a table of documents by terms of the vocabulary."""
    ids = batch.column("id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
    size = len(vocabulary)
    for start in range(0, batch.num_rows, block):
        texts = batch.column("text")[start:start + block]
        lengths, found = np.zeros(len(texts), np.int64), np.zeros((len(texts), size), np.int64)
        for i, text in enumerate(texts):
            words = terms(text.as_py() or b"")
            lengths[i] = len(words)
            places = np.fromiter(map(vocabulary.get, words, repeat(size)), np.int64, len(words))
            found[i] = np.bincount(places, minlength=size + 1)[:size]
        yield ids[start:start + block], lengths, found


@dataclass(frozen=True)
class Corpus:
    """What the weights go by: documents with a term, terms in all, and documents per term of a vocabulary."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) for df in self.holding.tolist()], np.int64)

    def term_scores(self, lengths: np.ndarray, found: np.ndarray) -> np.ndarray:
        """The score of each term in each document (terms by documents)."""
        size = [100 - LENGTH_WEIGHT + LENGTH_WEIGHT * n * self.documents // self.terms for n in lengths.tolist()]
        often = found.T
        return self.weights()[:, None] * (1_000_000_000 * often // (1000 * often + 8 * np.array(size, np.int64)))


def count(docs: DataFrame, vocabulary: dict[bytes, int]) -> Corpus:
    """Count the corpus for some terms (``docs`` has the columns ``id`` and ``text``, in bytes)."""
    size = len(vocabulary)

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, lengths, found in _term_counts(batch, vocabulary, max(1, CELLS // size)):
                sums += [*(found > 0).sum(axis=0), (lengths > 0).sum(), lengths.sum()]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(sums)], ["place", "total"])

    rows = docs.mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
    sums = np.zeros(size + 2, np.int64)
    for row in rows:
        sums[row.place] = row.total
    return Corpus(int(sums[size]), int(sums[size + 1]), sums[:size])


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` rows of each query; rows are query, score and document id."""
    rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
    first = np.searchsorted(rows[0], rows[0])
    return rows[:, np.arange(rows.shape[1]) - first < k]


def _search_block(docs: DataFrame, graph: Graph, k: int) -> DataFrame:
    corpus = count(docs, graph.vocabulary)
    block = max(k, CELLS // graph.nodes())

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)
        bar = np.ones((len(graph.queries), 1), np.int64)  # a document below it can't be among the best of a query
        for batch in batches:
            for ids, lengths, found in _term_counts(batch, graph.vocabulary, block):
                scores = graph.scores(corpus.term_scores(lengths, found))
                if len(ids) >= k:
                    bar = np.maximum(bar, np.partition(scores, -k, axis=1)[:, -k:-k + 1 or None])
                query, doc = np.nonzero(scores >= bar)
                best = _best(np.concatenate([best, [query, scores[query, doc], ids[doc]]], axis=1), k)
        yield pa.RecordBatch.from_arrays([pa.array(np.array(graph.queries, np.int64)[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query", "score", "doc"])

    return docs.mapInArrow(search, "query long, score long, doc long")


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query (all, if there are
    fewer), equal scores by ascending id: the query's id, ``rank`` from 1, the document's id and ``score``."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = docs.sparkSession.createDataFrame([], "query long, score long, doc long")
    for graph in query_blocks(queries, query_id, query_text):
        found = found.union(_search_block(texts, graph, k))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.nullif("query", F.lit(_NO_ID)).alias(query_id), "rank", F.nullif("doc", F.lit(_NO_ID)).alias(id_col), "score")
