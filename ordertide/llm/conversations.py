"""Repair of the structure of chat conversations.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn.  Captured ones lose turns, repeat them, break off in the middle
of a sentence or name the wrong speaker.  ``repair`` finds the cheapest edits that
make a conversation sound, and among equally cheap ones the first in the alphabet:

* Keep a turn, Delete it, Rerole it to the speaker whose turn it is, or Insert an
  empty turn; ``audit`` is the row of initials.
* What has been read so far leaves one of four speakers last (nobody, system, user,
  assistant).  Conversations are paths through a graph with these four nodes after
  every turn.
* The weight of a path is one integer.  Its high digits are the cost; below them,
  every turn has three digits of its own for the letters of the edits there, with
  zeros where there are fewer.  So the least integer is the cheapest path, and the
  first in the alphabet, and it says itself which edits it stands for.

Turns are moved to the task of their conversation and read there in order.  What a
task holds are the weights, a running digest for each of the four paths, and 16
bytes for each turn of the conversation at hand, but never its texts.  Every 32
turns the letters are set aside and the four paths numbered in their order, so the
integers stay small however long a conversation is.

Results for odd input: turns are taken by number, those without one first, and
equal numbers by role and text; a null role or text is read as one blank; turns
without a conversation id are one conversation; a role counts by its first
character, and a turn without one can't be kept as it is; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The price of each edit, and of leaving a turn in that breaks off.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3

#: The speakers' initials that may follow each last speaker (``""``: nobody yet), and where a conversation may end.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

_LETTERS = "\0DIKR"  # a letter's digit is its place; zero pads
_DIGIT = 3  # bits of a digit
_SLOT = 3 * _DIGIT  # a turn has two insertions before it at most
_BLOCK = 32  # turns until the letters are set aside
_PATH = _SLOT * (_BLOCK + 1)  # above the letters: the number of the path that the block began with
_COST = _PATH + 2

SCHEMA = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _code(letters: str) -> int:
    """The digits of a turn's letters."""
    return sum(_LETTERS.index(letter) << _DIGIT * (2 - i) for i, letter in enumerate(letters))


def _inserted(last: str) -> Iterator[tuple[str, str]]:
    """The speakers of up to two inserted turns, and who is last after them."""
    speakers = ""
    for _ in range(3):
        yield speakers, last
        last = FOLLOWS[last][-1]
        speakers += last


def _edges(initial: str, fault: str) -> list[tuple[str, str, int, int, str, str]]:
    """The best edits of a turn between each two last speakers: from, to, cost, code, inserted speakers, new speaker
    (``K``: the turn's own, ``D``: none)."""
    best: dict[tuple[str, str], tuple] = {}
    for start in FOLLOWS:
        for speakers, last in _inserted(start):
            options = [("D", last, "D")]
            if fault not in ("blank", "duplicate"):
                options.append(("R", FOLLOWS[last][-1], FOLLOWS[last][-1]))
                if initial and initial in FOLLOWS[last]:
                    options.append(("K", initial, "K"))
            for letter, end, speaker in options:
                cost = len(speakers) * COSTS["I"] + COSTS[letter] + (TRUNCATED_COST if fault == "truncated" and letter != "D" else 0)
                edge = (cost, _code("I" * len(speakers) + letter), speakers, speaker)
                best[start, end] = min(edge, best.get((start, end), edge))
    return [(start, end, *edge) for (start, end), edge in best.items()]


#: For the first character of a role (``""``: any that no conversation has) and the fault of a turn.
EDGES = {key: _edges(*key) for key in product(["", "s", "u", "a"], ["", "blank", "duplicate", "truncated"])}


class Repair:
    """The repair of one conversation, whose turns are added in order."""

    def __init__(self) -> None:
        self.faults = {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = 0
        self.turns: list[int] | None = None  # the least and greatest number, and how many there are
        self.previous: tuple[int | None, str | None] = (None, None)
        self.seen: set[bytes] = set()
        self.paths = {"": (0, hashlib.sha256())}
        self.letters: list[tuple | None] = [None]  # per path at the start of the block: (its earlier letters, the last block's)
        self.slot = 0

    def _fault(self, role: str, text: str) -> str:
        digest = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
        known = digest in self.seen
        self.seen.add(digest)
        said = text.strip(" \t\n\x0b\x0c\r")
        return "blank" if not said else "duplicate" if known else "" if said[-1] in ".!?" else "truncated"

    def add(self, turn: int | None, role: str, text: str) -> None:
        last_turn, last_initial = self.previous
        initial = role[:1]
        if turn is not None:
            least, _, number = self.turns or (turn, turn, 0)
            self.turns = [least, turn, number + (turn != last_turn)]
        if last_initial is not None and last_initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.previous = (turn, initial)

        fault = self._fault(role, text)
        self.faults[fault] += 1
        shift = _SLOT * (_BLOCK - self.slot)
        best: dict[str, tuple] = {}
        for start, end, cost, code, speakers, speaker in EDGES[initial if initial in ("s", "u", "a") else "", fault]:
            if start in self.paths:
                weight = self.paths[start][0] + (cost << _COST) + (code << shift)
                if end not in best or weight < best[end][0]:
                    best[end] = (weight, start, speakers, speaker)
        self.paths = {end: (weight, self._written(start, speakers, role if speaker == "K" else ROLES.get(speaker), text))
                      for end, (weight, start, speakers, speaker) in best.items()}
        self.slot += 1
        if self.slot == _BLOCK:
            self._set_letters_aside()

    def _written(self, start: str, speakers: str, role: str | None, text: str = ""):
        """The digest of a path after inserted turns and, with a role, the turn itself."""
        digest = self.paths[start][1]
        lines = [f"{ROLES[speaker]}:" for speaker in speakers] + ([] if role is None else [f"{role}:{text}"])
        if lines:
            digest = digest.copy()
            digest.update(("\n" * (start != "") + "\n".join(lines)).encode())
        return digest

    def _trail(self, weight: int) -> tuple:
        """The letters that a weight stands for, after those that were set aside."""
        digits = [weight >> at & 7 for at in range(_PATH - _DIGIT, -1, -_DIGIT)]
        return self.letters[weight >> _PATH & 3], "".join(_LETTERS[d] for d in digits if d)

    def _set_letters_aside(self) -> None:
        order = sorted(self.paths, key=lambda end: self.paths[end][0] & (1 << _COST) - 1)
        self.letters = [self._trail(self.paths[end][0]) for end in order]
        self.paths = {end: (self.paths[end][0] >> _COST << _COST | i << _PATH, self.paths[end][1]) for i, end in enumerate(order)}
        self.slot = 0

    def result(self) -> tuple:
        """The columns of ``SCHEMA``."""
        ends = []
        for last, (weight, _) in self.paths.items():
            speakers = next(speakers for speakers, end in _inserted(last) if end in ENDS)
            code = _code("I" * len(speakers)) << _SLOT * (_BLOCK - self.slot)
            ends.append((weight + (len(speakers) * COSTS["I"] << _COST) + code, last, speakers))
        weight, last, speakers = min(ends)
        parts, trail = [], self._trail(weight)
        while trail:
            trail, part = trail
            parts.append(part)
        least, most, number = self.turns or (0, -1, 0)
        faults = [self.faults[fault] for fault in ("blank", "duplicate", "truncated")]
        digest = self._written(last, speakers, None).hexdigest()
        return most - least + 1 - number, *faults, self.illegal, weight >> _COST, "".join(reversed(parts)), digest


def _repair_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from the turns in order."""
    current, repair, done = None, None, []

    def finished(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * 9
        types = [batch.schema.field(0).type, *[pa.int64()] * 6, pa.string(), pa.string()]
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["id", *[column.split()[0] for column in SCHEMA.split(", ")]]
    for batch in batches:
        for conversation, turn, role, text in zip(*[column.to_pylist() for column in batch.columns]):
            if repair is None or conversation != current:
                if repair is not None:
                    done.append((current, *repair.result()))
                current, repair = conversation, Repair()
            repair.add(turn, role, text)
        yield finished(batch)
    if repair is not None:
        done.append((current, *repair.result()))
        yield finished(batch)


def _turns(conversations: DataFrame, id_col: str) -> DataFrame:
    blank = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    return conversations.select(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))


def repair(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation (a row per turn, with ``turn``, ``role`` and ``text``): the turn numbers
    missing between others (``gaps``), the turns whose first fault is to be blank, a duplicate or truncated,
    the neighbours that may not follow each other (``illegal``), the cost and the letters of the edits, and
    the digest of the repaired turns, a line ``role:text`` each."""
    turns = _turns(conversations, id_col).repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    id_type = turns.schema["id"].dataType.simpleString()
    return turns.mapInArrow(_repair_all, f"id {id_type}, {SCHEMA}").withColumnRenamed("id", id_col)


def repaired_turns(conversations: DataFrame, repairs: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns after the edits that ``repair`` found: the id, ``turn`` (from 1), ``role`` and ``text``."""
    number = F.row_number().over(Window.partitionBy("id").orderBy("turn", "role", "text"))
    turns = _turns(conversations, id_col).withColumn("number", number).drop("turn")
    so_far = Window.partitionBy("id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    edits = repairs.where("audit <> ''").select(F.col(id_col).alias("id"), F.length(F.replace("audit", F.lit("D"), F.lit(""))).alias("turns"),
                                               F.posexplode(F.split("audit", "")).alias("at", "edit"))
    edits = edits.select("id", "turns", "edit", F.count_if(F.col("edit") != "I").over(so_far).alias("number"), F.count_if(F.col("edit") != "D").over(so_far).alias("place"))
    edits = edits.where("edit <> 'D'").withColumnRenamed("id", "of").withColumnRenamed("number", "row")
    same = F.col("of").eqNullSafe(F.col("id")) & (F.col("row") == F.col("number")) & (F.col("edit") != "I")
    # sound conversations end with an assistant, so the speaker follows from the turns that are left
    speaker = F.when((F.col("turns") - F.col("place")) % 2 == 0, ROLES["a"]).otherwise(ROLES["u"])
    return edits.join(turns, same, "left").select(
        F.col("of").alias(id_col), F.col("place").alias("turn"), F.when(F.col("edit") == "K", F.col("role")).otherwise(speaker).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
