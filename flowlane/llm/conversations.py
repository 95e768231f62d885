"""Repair conversations so that user and assistant speak in turn.

A sound conversation is empty, or an optional system turn followed by one or more pairs of a
user and an assistant turn. A turn's role counts by its first letter (``s``, ``u``, ``a``).
Its first fault of these counts: it is blank, repeats an earlier turn of the conversation
(role and text), or is truncated (does not end in ``.``, ``!`` or ``?``).

Repairs delete a turn, give it the role of a user or an assistant, or insert an empty turn.
The cheapest ones are found by aligning the turns with the sound conversations of every
length (Wagner and Fischer's edit distance), within the band of lengths and cells that can
still beat the cheapest repair so far (Ukkonen). Of repairs that cost the same, the one whose
edits, written as letters, come first counts.

Texts take no part in this, only their hashes and endings. A long conversation is cut into
blocks of a few turns, in parallel; each is aligned for every role that may stand before and
after it, and one pass over the blocks picks the cheapest chain.

Turns are ordered by number, those without one first, then by role, the text's beginning
and its hash. Null roles and texts count as empty; a turn without a role is never kept as it
is. Equal rows are repeated turns. Rows without a conversation id form one conversation.
An empty table gives empty tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowlane.llm.arrow import map_batches
from flowlane.llm.storage import stored

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLOCK_TURNS = 16
HEAD_CHARACTERS = 64
FAULTS = ("blank", "duplicate", "truncated")
SOUND_STEPS = ("su", "ua", "au")
BLANKS = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
OPEN_ENDS = ("", "s", "u", "a")  # the role that stands last so far; none, at the start
SOUND_ENDS = ("", "a")
Repair = tuple[int, str]


def align(turns: str, target: str, most: int) -> Repair | None:
    """The cheapest edits that turn ``turns`` into ``target``, if they cost at most ``most``.

    ``turns`` has each turn's role letter, as a capital if the turn is truncated.
    """
    above: dict[int, Repair] = {}
    for i in range(len(turns) + 1):
        line: dict[int, Repair] = {}
        for j in range(max(0, i - most // DELETE_COST), min(len(target), i + most // INSERT_COST) + 1):
            ways = [(0, "")] if i == j == 0 else []
            if i and j in above:
                ways.append((above[j][0] + DELETE_COST, above[j][1] + "D"))
            if i and j and j - 1 in above:
                cost, edits = above[j - 1]
                cost += TRUNCATED_COST * turns[i - 1].isupper()
                if turns[i - 1].lower() == target[j - 1]:
                    ways.append((cost, edits + "K"))
                elif target[j - 1] in ROLES:
                    ways.append((cost + REROLE_COST, edits + "R"))
            if j - 1 in line and target[j - 1] in ROLES:
                ways.append((line[j - 1][0] + INSERT_COST, line[j - 1][1] + "I"))
            if ways and min(ways)[0] <= most:
                line[j] = min(ways)
        above = line
    return above.get(len(target))


def targets(before: str, after: str, longest: int) -> Iterator[str]:
    """Every run of roles up to ``longest`` that leads from one open end to another."""
    for system in ("", "s") if before == "" else ("",):
        pair = "au" if before == "u" else "ua"
        for length in range(longest + 1 - len(system)):
            run = system + (pair * length)[:length]
            if (before + run)[-1:] == after:
                yield run


@lru_cache(1 << 16)
def cheapest(turns: str, before: str, after: str) -> Repair | None:
    """The cheapest edits that lead from ``before`` to ``after``, over all lengths."""
    found, most = None, DELETE_COST * len(turns) + 2 * INSERT_COST
    for target in sorted(targets(before, after, len(turns) + 2), key=lambda t: abs(len(t) - len(turns))):
        spare = len(turns) - len(target)
        if max(DELETE_COST * spare, -INSERT_COST * spare) <= most:
            repair = align(turns, target, most)
            if repair and (found is None or repair < found):
                found, most = repair, repair[0]
    return found


def turn_marks(turns: DataFrame) -> DataFrame:
    """Each distinct turn without its text: hash, first fault, and number of equal rows."""
    whole = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(whole == "", "blank").when(~F.right(whole, F.lit(1)).isin(*".!?"), "truncated")
    marks = turns.select("conv", "turn", "role", F.left("text", F.lit(HEAD_CHARACTERS)).alias("head"),
                         F.xxhash64("text").alias("hash"), fault.alias("fault"))
    distinct = marks.groupBy(marks.columns).agg(F.count("*").alias("copies"))
    # What repeats an earlier turn is found among the few bytes of these rows.
    earlier = Window.partitionBy("conv", "role", "hash").orderBy(F.col("turn").asc_nulls_first())
    seen = (F.row_number().over(earlier) > 1) & ~F.col("fault").eqNullSafe("blank")
    return distinct.withColumn("fault", F.when(seen, "duplicate").otherwise(F.col("fault")))


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def summary(block: list[dict]) -> dict:
    """Counts of a block's turns and faults, and what its neighbours need to know."""
    count = dict.fromkeys(FAULTS, 0)
    for row in block:
        if row["fault"]:
            count[row["fault"]] += 1
        # Of equal rows, all but the first repeat it.
        count["blank" if row["fault"] == "blank" else "duplicate"] += row["copies"] - 1
    numbers = [row["turn"] for row in block if row["turn"] is not None]
    initials = [row["role"][:1] for row in block]
    broken = sum(a + b not in SOUND_STEPS for a, b in zip(initials, initials[1:]))
    return count | {
        "low": min(numbers, default=None), "high": max(numbers, default=None),
        "numbers": len(set(numbers)), "first": initials[0], "last": initials[-1],
        "illegal": broken + sum(row["copies"] - 1 for row in block)}


COUNTS = ("blank long, duplicate long, truncated long, low long, high long, numbers long, "
          "first string, last string, illegal long")
TURNS = "turns array<struct<turn:long,role:string,hash:long,fault:string,copies:long>>"
REPAIRS = ("block long, edits string, kept array<struct<place:long,role:string,turn:long,was:string,"
           "hash:long>>, gaps long, blank long, duplicate long, truncated long, illegal long, cost long")


def with_key(df: DataFrame, columns: str) -> StructType:
    return StructType([df.schema["conv"], *StructType.fromDDL(columns).fields])


def in_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, 1000):
        yield pa.RecordBatch.from_pylist(list(part), schema)


def cut_into_blocks(marks: DataFrame) -> DataFrame:
    """The turns of each conversation in order, a few to a row."""
    schema = with_key(marks, f"block long, {COUNTS}, {TURNS}")
    arrow = to_arrow_schema(schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        number = TaskContext.get().partitionId() << 32
        for conv, rows in groupby(rows_of(batches), lambda row: row["conv"]):
            for block in batched(rows, BLOCK_TURNS):
                yield {"conv": conv, "block": number, "turns": block} | summary(block)
                number += 1

    order = ["conv", F.col("turn").asc_nulls_first(), "role", "head", "hash"]
    return marks.repartitionByRange(*order).sortWithinPartitions(*order).transform(
        map_batches, lambda batches: in_batches(blocks(batches), arrow), schema)


class Chain:
    """The cheapest repairs of a conversation read so far, one for each role it may end in.

    A block's edits are given out once all of them agree on it, so few blocks wait.
    """

    def __init__(self):
        self.ends = {"": (0, 0)}  # cost, and place among the repairs in order of their edits
        self.waiting: list[tuple[dict, dict[str, tuple[str, str]]]] = []
        self.total = dict.fromkeys((*FAULTS, "illegal", "numbers"), 0)
        self.low = self.high = self.last = None
        self.places = 0

    def add(self, block: dict) -> Iterator[dict]:
        self.count(block)
        free = "".join(letter(turn) for turn in block["turns"] if may_stay(turn))
        forced = DELETE_COST * (sum(turn["copies"] for turn in block["turns"]) - len(free))
        best = {}
        for after in OPEN_ENDS:
            ways = [(cost + forced + repair[0], rank, repair[1], before)
                    for before, (cost, rank) in self.ends.items()
                    if (repair := cheapest(free, before, after))]
            if ways:
                best[after] = min(ways)
        ranks = {way: i for i, way in enumerate(sorted({way[1:3] for way in best.values()}))}
        self.ends = {after: (way[0], ranks[way[1:3]]) for after, way in best.items()}
        self.waiting.append((block, {after: (way[3], way[2]) for after, way in best.items()}))
        ends = set(self.ends)
        for i in range(len(self.waiting) - 1, -1, -1):
            ends = {self.waiting[i][1][end][0] for end in ends}
            if len(ends) == 1 and i:
                yield from self.give_out(i, ends.pop())
                break

    def count(self, block: dict) -> None:
        for name in self.total:
            self.total[name] += block[name]
        if self.last is not None:
            self.total["illegal"] += self.last + block["first"] not in SOUND_STEPS
        if block["low"] is not None:
            self.total["numbers"] -= block["low"] == self.high
            self.low = block["low"] if self.low is None else self.low
            self.high = block["high"]
        self.last = block["last"]

    def give_out(self, blocks: int, end: str) -> list[dict]:
        """The edits of the first waiting blocks, the last of which ends in ``end``."""
        chosen = []
        for block, ways in reversed(self.waiting[:blocks]):
            before, edits = ways[end]
            chosen.append((block, before, edits))
            end = before
        del self.waiting[:blocks]
        return [self.apply(*choice) for choice in reversed(chosen)]

    def apply(self, block: dict, end: str, edits: str) -> dict:
        """A block's edits for all its turns, and the turns that it keeps."""
        written, kept, moves = [], [], iter(edits)

        def keep(role: str, turn: dict) -> None:
            nonlocal end
            end = role[:1]
            kept.append({"place": self.places, "role": role, "turn": turn.get("turn"),
                         "was": turn.get("role"), "hash": turn.get("hash")})
            self.places += 1

        def next_role() -> str:
            return ROLES["a" if end == "u" else "u"]

        def insert_until_used() -> str:
            for move in moves:
                written.append(move)
                if move != "I":
                    return move
                keep(next_role(), {})
            return ""

        for turn in block["turns"]:
            extra = turn["copies"]
            if may_stay(turn):
                extra -= 1
                move = insert_until_used()
                if move != "D":
                    keep(turn["role"] if move == "K" else next_role(), turn)
            written.append("D" * extra)
        insert_until_used()
        return {"block": block["block"], "edits": "".join(written), "kept": kept}

    def finish(self) -> Iterator[dict]:
        cost, _, end = min((*self.ends[end], end) for end in SOUND_ENDS if end in self.ends)
        *earlier, last = self.give_out(len(self.waiting), end)
        yield from earlier
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.total["numbers"]
        yield last | {"gaps": gaps, "cost": cost} | {
            name: self.total[name] for name in (*FAULTS, "illegal")}


def may_stay(turn: dict) -> bool:
    return turn["fault"] in (None, "truncated")


def letter(turn: dict) -> str:
    """A turn's role letter, a capital if it is truncated; ``x`` for any other role."""
    role = turn["role"][:1] if turn["role"][:1] in ("s", "u", "a") else "x"
    return role.upper() if turn["fault"] else role


def plan_repairs(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The cheapest repair of each conversation, a row for every few turns.

    ``edits`` has a letter per turn in order (K keep, R new role, D delete) and for each
    inserted one (I), ``kept`` the turns that remain. A conversation's last row has its counts.
    """
    blocks = cut_into_blocks(turn_marks(plain_turns(turns, key)))
    schema = with_key(blocks, REPAIRS)
    arrow = to_arrow_schema(schema)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv, rows in groupby(rows_of(batches), lambda row: row["conv"]):
            chain = Chain()
            for block in rows:
                yield from ({"conv": conv} | row for row in chain.add(block))
            yield from ({"conv": conv} | row for row in chain.finish())

    return stored(blocks.repartition("conv").sortWithinPartitions("conv", "block").transform(
        map_batches, lambda batches: in_batches(choose(batches), arrow), schema), "repairs")


def plain_turns(turns: DataFrame, key: str) -> DataFrame:
    return turns.select(F.col(key).alias("conv"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")))


def repair_reports(repairs: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and its repair's cost and edits (``audit``)."""
    parts = F.sort_array(F.collect_list(F.struct("block", "edits")))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return repairs.groupBy("conv").agg(
        *(F.max(name).alias(name) for name in counts),
        F.array_join(F.transform(parts, lambda part: part["edits"]), "").alias("audit"))


def repaired_turns(turns: DataFrame, repairs: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns of the repaired conversations: ``conv``, ``place`` (from 0), ``role``, ``text``."""
    kept = repairs.select("conv", F.inline("kept"))
    texts = plain_turns(turns, key).withColumn("hash", F.xxhash64("text")).groupBy(
        F.col("conv").alias("of"), F.col("turn").alias("number"), F.col("role").alias("had"),
        F.col("hash").alias("text_hash")).agg(F.first("text").alias("text"))
    same = (F.col("conv").eqNullSafe(F.col("of")) & F.col("turn").eqNullSafe(F.col("number"))
            & (F.col("was") == F.col("had")) & (F.col("hash") == F.col("text_hash")))
    return kept.join(texts, same, "left").select("conv", "place", "role",
                                                 F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, joined by line feeds.

    A digest reads its conversation in order, so a task holds one turn at a time.
    """
    schema = with_key(repaired, "repaired_sha256 string")
    arrow = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv, rows in groupby(rows_of(batches), lambda row: row["conv"]):
            state, between = sha256(), ""
            for row in rows:
                state.update(f"{between}{row['role']}:{row['text']}".encode())
                between = "\n"
            yield {"conv": conv, "repaired_sha256": state.hexdigest()}

    return repaired.repartition("conv").sortWithinPartitions("conv", "place").transform(
        map_batches, lambda batches: in_batches(digest(batches), arrow), schema)
