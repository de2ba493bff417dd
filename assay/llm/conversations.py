"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Which turns to keep, give another role, delete
or insert is a weighted deduction: an item says "the first n turns are settled
and the last role was r", an edit derives the next item, and an agenda pops
the lightest item first.  Weights are pairs of cost and audit, the edits'
initials; adding an edit never makes a pair smaller, so an item is final once
it is popped.

Long conversations are cut into blocks that are solved side by side for every
role they may start after.  The solutions of neighbouring blocks are then
joined two by two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.llm.text import written

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# Turns of one conversation that are solved at once, as a power of two.
BLOCK_BITS = 9

BLANKS = " \t\n\x0b\x0c\r"

# What came last: nothing, system, user or assistant; the states that a role leads to; where a conversation may end.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NEEDED = {START: "u", SYSTEM: "u", ASSISTANT: "u", USER: "a"}
SOUND_ENDS = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}

_BLOCK = ("conv_id long, block long, place long, turns int, blank long, duplicate long, truncated long, illegal long, "
          "first string, last string, low long, high long, distinct long, "
          "moves array<struct<start:int,stop:int,cost:long,audit:string>>")
_PLAN = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "cuts array<struct<place:long,start:int,step:long,edits:string>>")


def lightest(turns: list[str], start: int) -> dict[int, tuple[int, str]]:
    """The lightest (cost, audit) for every state that ``turns`` can end in, beginning in state ``start``.

    A turn is two characters: its role's initial and its fault (``b`` blank,
    ``d`` duplicate, ``t`` truncated, ``-`` none).  Of two equally cheap items
    the one with fewer settled turns is popped first, then the smaller audit.
    All derivations of one item settle the same turns, so neither audit can
    begin with the other at equal cost, and the order survives further edits.
    """
    agenda: list[tuple[int, int, str, int]] = [(0, 0, "", start)]
    final, ends = set(), {}
    while agenda:
        cost, at, audit, state = heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        needed = NEXT[state, NEEDED[state]]
        heappush(agenda, (cost + INSERT, at, audit + "I", needed))
        if at == len(turns):
            ends[state] = cost, audit
            continue
        role, fault = turns[at]
        heappush(agenda, (cost + DELETE, at + 1, audit + "D", state))
        if fault in "-t":
            extra = TRUNCATED * (fault == "t")
            heappush(agenda, (cost + REROLE + extra, at + 1, audit + "R", needed))
            if (state, role) in NEXT:
                heappush(agenda, (cost + KEEP + extra, at + 1, audit + "K", NEXT[state, role]))
    return ends


def _rows(batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _batches(rows: Iterator[tuple], schema: pa.Schema, letters: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size; the last string of a row counts as its size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + sum(len(x) for x in row if isinstance(x, str))
        if size > letters:
            yield _table(held, schema)
            held, size = [], 0
    if held:
        yield _table(held, schema)


_MOVES = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
_CUTS = pa.list_(pa.struct([("place", pa.int64()), ("start", pa.int32()), ("step", pa.int64()), ("edits", pa.string())]))


def _schema(ddl: str, lists: pa.DataType | None = None) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [part.split(" ") for part in ddl.split(", ")]
    return pa.schema([(name, types.get(kind, lists)) for name, kind in fields])


def _solve_blocks(block_bits: int):
    """One row for each block of a conversation: its faults, and the lightest way from each state to each other."""

    def solved(batches):
        for (conv, block), rows in groupby(_rows(batches), key=lambda row: row[:2]):
            _, _, places, numbers, codes = zip(*rows)
            roles, faults = [c[0] for c in codes], [c[1] for c in codes]
            known = [n for n in numbers if n is not None]
            # another conversation before it in the same stretch of places means that this one begins here
            starts = (START,) if places[0] % (1 << block_bits) else range(4)
            moves = [{"start": p, "stop": q, "cost": cost, "audit": audit}
                     for p in starts for q, (cost, audit) in lightest(codes, p).items()]
            yield (conv, block, places[0], len(codes), faults.count("b"), faults.count("d"), faults.count("t"),
                   sum(a + b not in SOUND_PAIRS for a, b in zip(roles, roles[1:])), roles[0], roles[-1],
                   known[0] if known else None, known[-1] if known else None, len(set(known)), moves)

    return lambda batches: _batches(solved(batches), _schema(_BLOCK, _MOVES))


def _joined(left: dict, right: dict) -> dict:
    """The lightest moves over two neighbouring stretches, with the state between them and both parts."""
    out = {}
    for (start, middle), (cost, audit, *_) in left.items():
        for stop in range(4):
            if (middle, stop) in right:
                more, letters, *_ = right[middle, stop]
                found = (cost + more, audit + letters, middle)
                if (start, stop) not in out or found[:2] < out[start, stop][:2]:
                    out[start, stop] = found
    return {key: (*found, left, right) for key, found in out.items()}


def _parts(moves: dict, start: int, stop: int) -> Iterator[tuple[int, str]]:
    """State before and edits of each block along the chosen moves."""
    cost, audit, *split = moves[start, stop]
    if split:
        middle, left, right = split
        yield from _parts(left, start, middle)
        yield from _parts(right, middle, stop)
    else:
        yield start, audit


def _join_blocks(batches):
    """One row for each conversation: its faults, the cheapest repair, and the part of it that falls to each block."""

    def joined():
        for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
            gaps, illegal, low, high, distinct, last = 0, 0, None, None, 0, None
            sums, places, level = [0, 0, 0], [], []
            for _, _, place, _, blank, duplicate, truncated, inner, first, end, lowest, highest, turns, moves in rows:
                sums = [a + b for a, b in zip(sums, (blank, duplicate, truncated))]
                illegal += inner + (last is not None and last + first not in SOUND_PAIRS)
                last = end
                if turns:
                    distinct += turns - (high == lowest)
                    low, high = lowest if low is None else low, highest
                places.append(place)
                level.append({(m["start"], m["stop"]): (m["cost"], m["audit"]) for m in moves})
            if distinct:
                gaps = high - low + 1 - distinct
            while len(level) > 1:
                level = [_joined(*level[i:i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
            cost, audit, stop = min((*level[0][START, end][:2], end) for end in SOUND_ENDS if (START, end) in level[0])
            cuts, step = [], 0
            for place, (state, edits) in zip(places, _parts(level[0], START, stop)):
                cuts.append({"place": place, "start": state, "step": step, "edits": edits})
                step += len(edits)
            yield conv, gaps, *sums, illegal, cost, audit, cuts

    return _batches(joined(), _schema(_PLAN, _CUTS))


def _replay(batches):
    """One row for each edit but deletions: its number, the place of its turn and the role it gives; codes as text."""

    def edits():
        for conv, place, state, step, letters, codes in _rows(batches):
            at = 0
            for i, letter in enumerate(letters):
                role = NEEDED[state] if letter in "IR" else codes[2 * at] if letter == "K" else None
                if role:
                    state = NEXT[state, role]
                    yield conv, step + i, letter, None if letter == "I" else place + at, ROLES[role] if letter in "IR" else None
                at += letter != "I"

    return _batches(edits(), _schema("conv_id long, step long, edit string, place long, new_role string"))


def repair(conversations: DataFrame, block_bits: int = BLOCK_BITS) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation, and the repaired turns.

    The first table has one row for each conv_id: ``gaps`` (turn numbers
    missing between the smallest and largest), turns by first fault
    (``blank``, ``duplicate`` of an earlier role and text, ``truncated``
    without a closing mark), ``illegal`` neighbours, ``cost`` and ``audit``.
    Blank and duplicate turns must go.  The second has conv_id, step, edit,
    turn, role and text; an inserted turn has no number and empty text.

    ``conversations`` has conv_id, turn, role and text.  Turns are taken by
    number, missing numbers first, equal numbers by role and text.  A null role
    or text counts as one space; turns without conv_id form one conversation.
    An empty table gives two empty ones.

    A conversation is solved in blocks of ``2 ** block_bits`` turns, which
    never changes the result.  Its audit is one value, so one task holds a few letters
    for each of its turns; texts are never gathered.
    """
    space = F.lit(" ")
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                 F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", F.md5("text")]
    # equal turns may be many: their place in the input deals them to several partitions
    ordered = written(turns.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order, "row")
                      .sortWithinPartitions(*order).drop("row").withColumn("place", F.monotonically_increasing_id()), "turns")

    body = F.rtrim("text", F.lit(BLANKS))
    facts = ordered.select("conv_id", "place", "turn", F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"),
                           F.when(body == "", "b").when(~F.right(body, F.lit(1)).isin(*".!?"), "t").otherwise("-").alias("fault"),
                           F.md5(F.concat(F.length("role").cast("string"), space, "role", "text")).alias("mark"))
    repeats = (facts.where("fault != 'b'").groupBy("conv_id", "mark").agg(F.min("place").alias("earliest"), F.count("*").alias("n"))
               .where("n > 1").select(F.col("conv_id").alias("own"), F.col("mark").alias("seen"), "earliest"))
    again = (F.col("fault") != "b") & F.coalesce(F.col("place") > F.col("earliest"), F.lit(False))
    code = F.concat("initial", F.when(again, "d").otherwise(F.col("fault")))
    coded = written(facts.join(repeats, F.col("conv_id").eqNullSafe(F.col("own")) & (F.col("mark") == F.col("seen")), "left")
                    .select("conv_id", F.shiftright("place", block_bits).alias("block"), "place", "turn", code.alias("code")), "turns")
    blocks = coded.repartition("conv_id", "block").sortWithinPartitions("conv_id", "place").mapInArrow(_solve_blocks(block_bits), _BLOCK)
    plans = written(blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(_join_blocks, _PLAN), "turns")

    packed = coded.groupBy("block", F.col("conv_id").alias("own")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "code"))), lambda x: x["code"]), "").alias("codes"))
    cuts = plans.select("conv_id", F.inline("cuts")).withColumn("part", F.shiftright("place", block_bits))
    cuts = cuts.join(packed, (F.col("part") == F.col("block")) & F.col("conv_id").eqNullSafe(F.col("own")))
    edits = (cuts.select("conv_id", "place", "start", "step", "edits", "codes")
             .mapInArrow(_replay, "conv_id long, step long, edit string, place long, new_role string"))
    repaired = edits.join(ordered.drop("conv_id"), "place", "left").select(
        "conv_id", "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return plans.drop("cuts"), repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines in order of step, joined by line feeds.

    A digest is read in order, so one task reads a conversation; it holds one batch of turns at a time.
    """

    def run(batches):
        def digests():
            for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
                digest, joint = hashlib.sha256(), b""
                for _, role, text in rows:
                    digest.update(joint + f"{role}:{text}".encode())
                    joint = b"\n"
                yield conv, digest.hexdigest()

        return _batches(digests(), _schema("conv_id long, sha256 string"))

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "role", "text")
            .mapInArrow(run, "conv_id long, sha256 string"))
