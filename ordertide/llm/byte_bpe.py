"""Byte-level BPE encoding and decoding.

A text is cut by the tokenizer's split pattern into words, and every word is
merged on its own: the adjacent pair of pieces with the lowest rank becomes one
piece, until no pair has a rank.  The same words come back all the time, so the
merging runs on distinct words:

1. The words that most documents have are counted: ``COMMON_WORDS`` at most,
   however large the corpus.
2. Higher-order functions fold the ranked merges over the bytes of each of these
   words.  The ranks are a row that is joined to lists of words, so its size is
   bounded by the tokenizer's vocabulary.  Every task gets the ids of the common words.
3. Spark splits the texts, and Arrow turns each block of documents into its
   distinct words.  The few that aren't common are merged where they are, with a
   heap: they are nearly as many as there are new words in a corpus, and the fold
   takes ten times as long for a word.
4. The ids of the words are laid out again in the order of each text.

No text is shuffled: a block never leaves its task, a lost task is simply run
again, and the work grows with the text.  A block holds ``block_bytes`` of text
or one document, which bounds the memory of a task.

Results for odd input: a null or empty text has no tokens; repeated rows are
encoded as often as they occur; other columns of the input are ignored.
"""

from __future__ import annotations

import base64
import heapq
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.expressions import let
from ordertide.session import cut_lineage

#: White space as Unicode defines it, which is what the split pattern means by \s.
SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"

#: Letters and numbers that Unicode has had since version 13, which a Java runtime may not know yet (code points in hexadecimal).
NEW_LETTERS = """
    870-887 889-88E 8B5 8C8-8C9 C5D CDD 170D 171F 1B4C 1C89-1C8A 2C2F 2C5F 9FFD-9FFF A7C0-A7C1 A7CB-A7CD A7D0-A7D1
    A7D3 A7D5-A7DC A7F2-A7F4 10570-1057A 1057C-1058A 1058C-10592 10594-10595 10597-105A1 105A3-105B1 105B3-105B9
    105BB-105BC 105C0-105F3 10780-10785 10787-107B0 107B2-107BA 10D4A-10D65 10D6F-10D85 10EC2-10EC4 10F70-10F81
    11071-11072 11075 1123F-11240 11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11740-11746 11AB0-11ABF
    11BC0-11BE0 11F02 11F04-11F10 11F12-11F33 12F90-12FF0 1342F 13441-13446 13460-143FA 16100-1611D 16A70-16ABE
    16D40-16D6C 18CFF 1AFF0-1AFF3 1AFF5-1AFFB 1AFFD-1AFFE 1B11F-1B122 1B132 1B155 1DF00-1DF1E 1DF25-1DF2A
    1E030-1E06D 1E290-1E2AD 1E4D0-1E4EB 1E5D0-1E5ED 1E5F0 1E7E0-1E7E6 1E7E8-1E7EB 1E7ED-1E7EE 1E7F0-1E7FE
    2A6DE-2A6DF 2B735-2B739 2EBF0-2EE5D 31350-323AF
"""
NEW_NUMBERS = """
    10D40-10D49 116D0-116E3 11BF0-11BF9 11F50-11F59 16130-16139 16AC0-16AC9 16D70-16D79 1CCF0-1CCF9 1D2C0-1D2D3
    1E4F0-1E4F9 1E5F1-1E5FA
"""


def _class(kind: str, new: str) -> str:
    """A part of a character class: a kind of characters and newer ones, which are looked up beyond U+0870 only."""
    ranges = "".join("-".join(rf"\x{{{end}}}" for end in span.split("-")) for span in new.split())
    return rf"\p{{{kind}}}[\x{{870}}-\x{{323AF}}&&[{ranges}]]"


_LETTER, _NUMBER = _class("L", NEW_LETTERS), _class("N", NEW_NUMBERS)

#: Contractions, words, numbers, other characters and white space, each with one leading blank at most.
SPLIT = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+"
    rf"| ?[^{SPACE}{_LETTER}{_NUMBER}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

#: Words of more bytes are left to the heap, as the fold takes time by the square of the length.
LONG_WORD = 64

#: Words whose ids every task holds, about 50 bytes each.
COMMON_WORDS = 300_000

#: Common words that one task merges at a time, and those in a row.
WORDS_PER_TASK, WORDS_PER_ROW = 10_000, 1_000

#: Stands around each piece of a word; no byte is written as this character.
BAR = "\u0100"


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank file: a line per token with its bytes in base64 and its rank, which is its id."""
    with open(path, "rb") as file:
        lines = (line.split() for line in file)
        return {base64.b64decode(line[0]): int(line[1]) for line in lines if line}


def rank_table(spark: SparkSession, ranks: dict[bytes, int]) -> DataFrame:
    """The ranks in one row: small maps from a token (a character per byte) to its rank,
    chosen by the token's checksum, as Spark finds a key in a map by scanning it.

    As a literal they would stand in each description of a plan, megabytes long, and
    Spark's driver keeps the descriptions of past queries.
    """
    size = 2 * len(ranks) + 1
    buckets: list[dict[str, int]] = [{} for _ in range(size)]
    for token, rank in ranks.items():
        text = token.decode("latin-1")
        buckets[zlib.crc32(text.encode()) % size][text] = rank
    return cut_lineage(spark.createDataFrame([(buckets,)], "ranks array<map<string,int>>", verifySchema=False).coalesce(1))


def merged(words: Column, ranks: Column) -> Column:
    """Token ids of each word in an array, by the ``ranks`` of a ``rank_table``; null for words of over ``LONG_WORD`` bytes.

    The state of the fold is the word, a character per byte, with bars around
    each piece.  A step joins the first pair of the lowest rank, and the same
    pair wherever else it stands.
    """
    def encode(word: Column, table: Column) -> Column:
        def rank(piece: Column) -> Column:
            return F.element_at(F.get(table, F.crc32(piece.cast("binary")) % F.size(table)), piece)

        def pieces(state: Column) -> Column:
            return F.split(F.btrim(F.replace(state, F.lit(BAR + BAR), F.lit(BAR)), F.lit(BAR)), BAR)

        def join_pair(state: Column, a: Column, b: Column) -> Column:
            bar = F.lit(BAR)
            return F.replace(state, F.concat(bar, a, bar, bar, b, bar), F.concat(bar, a, b, bar))

        def step(state: Column, _: Column) -> Column:
            bar = F.lit(BAR)

            def merge(parts: Column) -> Column:
                # the rank in the high digits and the place in the low ones: the least is the first pair to merge
                pairs = F.transform(parts, lambda a, i: rank(F.concat(a, F.get(parts, i + 1))) * LONG_WORD + i)
                return let(F.array_min(pairs), lambda first: F.when(first.isNull(), F.btrim(state, bar)).otherwise(
                    join_pair(state, F.get(parts, first % LONG_WORD), F.get(parts, first % LONG_WORD + 1))))
            return F.when(F.startswith(state, bar), let(pieces(state), merge)).otherwise(state)

        letters = F.split(word, "")
        start = F.concat(F.lit(BAR), F.array_join(letters, BAR + BAR), F.lit(BAR))
        folded = F.aggregate(letters, start, step, lambda state: F.transform(pieces(state), rank))
        whole = rank(word)
        return F.when(whole.isNotNull(), F.array(whole)).when(F.length(word) <= LONG_WORD, folded)

    as_bytes = lambda word: F.decode(word.cast("binary"), "ISO-8859-1")
    return let(ranks, lambda table: F.transform(words, lambda w: encode(as_bytes(w), table)))


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for one word of any length: the next pair comes from a heap of ranked pairs."""
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, len(word) + 1))  # ends[i]: where the piece that begins at i ends; 0 once it is merged away
    before = list(range(-1, len(word)))  # before[i]: where the piece before the one at i begins

    def pair(i: int) -> tuple[int, int, int] | None:
        if i < 0 or ends[i] >= len(word):
            return None
        end = ends[ends[i]]
        rank = ranks.get(word[i:end])
        return None if rank is None else (rank, i, end)

    heap = [p for p in map(pair, range(len(word))) if p]
    heapq.heapify(heap)
    while heap:
        rank, i, end = heapq.heappop(heap)
        if not ends[i] or ends[i] >= len(word) or ends[ends[i]] != end:
            continue  # one of the two has changed since
        ends[ends[i]], ends[i], before[end] = 0, end, i
        for changed in filter(None, (pair(before[i]), pair(i))):
            heapq.heappush(heap, changed)
    return [ranks[word[i:end]] for i, end in enumerate(ends) if end]


def common_words(words: DataFrame, ranks: dict[bytes, int], most: int = COMMON_WORDS) -> pa.Table:
    """``word`` and ``tokens`` of the words that most rows of ``words`` (arrays of words) have: all words that
    more than a certain number of rows have, with the least number that gives ``most`` words or fewer."""
    counts = cut_lineage(words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count().where("count > 1"))
    larger = Window.orderBy(F.desc("count"))
    steps = counts.groupBy("count").agg(F.count("*").alias("words")).withColumn("so_far", F.sum("words").over(larger))
    least, number = steps.where(F.col("so_far") <= most).agg(F.min("count"), F.max("so_far")).first()
    tasks, rows = (1 + (number or 0) // size for size in (WORDS_PER_TASK, WORDS_PER_ROW))
    lists = counts.where(F.col("count") >= F.lit(least)).groupBy(F.xxhash64("word") % rows).agg(F.collect_list("word").alias("word"))
    # written first, so that the lists are dealt out to as many tasks as they need
    lists = cut_lineage(lists.select("word").repartition(tasks))
    found = lists.crossJoin(rank_table(words.sparkSession, ranks)).select("word", merged(F.col("word"), F.col("ranks")).alias("tokens")).toArrow()
    found = pa.table({name: found[name].combine_chunks().flatten() for name in found.column_names})
    return found.filter(found["tokens"].is_valid())


def _encode_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int, ranks: dict[bytes, int], words: pa.Array, tokens: pa.Array) -> Iterator[pa.RecordBatch]:
    """One row per document with its token ids; the common ``words`` have their ``tokens`` already."""
    for table in _blocks(batches, block_bytes):
        lists = table["words"].combine_chunks()
        coded = lists.flatten().dictionary_encode()
        numbers = pc.index_in(coded.dictionary, words)
        rare = coded.dictionary.filter(numbers.is_null())
        numbers = pc.replace_with_mask(numbers, numbers.is_null(), pa.array(len(words) + np.arange(len(rare)), pa.int32()))
        merged_now = pa.array([merge(word.encode(), ranks) for word in rare.to_pylist()], tokens.type)
        known, places = pa.concat_arrays([tokens, merged_now]), numbers.take(coded.indices)

        first = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
        # documents are laid out a few at a time, so that a block's tokens are never all in memory
        for a, b in _spans(first):
            taken = known.take(places[first[a]:first[b]])
            lengths = pc.list_value_length(taken).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(lengths)])[first[a:b + 1] - first[a]]
            yield pa.RecordBatch.from_arrays(
                [table["id"].slice(a, b - a).combine_chunks(), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), taken.flatten())],
                ["id", "token_ids"])
        pa.default_memory_pool().release_unused()


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.Table]:
    """The documents in blocks of at most so many bytes, or of one document."""
    held, size = [], 0
    for batch in batches:
        sizes = np.cumsum(batch.column("size").to_numpy(zero_copy_only=False)) // block_bytes
        for cut in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(sizes)) + 1):
            if not len(cut):
                continue
            part = batch.slice(cut[0], len(cut))
            more = pc.sum(part.column("size")).as_py()
            if held and size + more > block_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(part)
            size += more
    if held:
        yield pa.Table.from_batches(held)


def _spans(first: np.ndarray, words: int = 100_000) -> Iterator[tuple[int, int]]:
    """Neighbouring documents with about so many words, or one document."""
    a = 0
    while a < len(first) - 1:
        b = max(a + 1, int(np.searchsorted(first, first[a] + words, "right")) - 1)
        yield a, b
        a = b


def encode(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 2 << 20
) -> DataFrame:
    """Token ids of every text: the id column and ``token_ids`` (array of int)."""
    id_type = docs.schema[id_col].dataType.simpleString()
    words = docs.select(
        F.col(id_col).alias("id"),
        F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(SPLIT), F.lit(0)).alias("words"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("size"),
    )
    known = common_words(words, ranks)
    send = docs.sparkSession.sparkContext.broadcast
    common, tokens = (send(known[name].combine_chunks()) for name in ("word", "tokens"))
    encoded = words.mapInArrow(
        lambda batches: _encode_blocks(batches, block_bytes, ranks, common.value, tokens.value), f"id {id_type}, token_ids array<int>")
    return encoded.withColumnRenamed("id", id_col)


def decode(token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of a text from its token ids: the tokens' bytes, concatenated."""
    by_id = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        by_id[rank] = token.hex()
    literal = F.from_json(F.lit(json.dumps(by_id)), "array<string>")
    return F.unhex(let(literal, lambda pieces: F.array_join(F.transform(token_ids, lambda i: F.get(pieces, i)), "")))
