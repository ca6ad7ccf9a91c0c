"""Cheapest repair of conversations whose turns are missing, empty, repeated, cut off or misattributed."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Price of each edit: keep, rerole, delete, insert.
PRICES = {"K": 0, "R": 2, "D": 3, "I": 2}
#: Added for a turn that stays although its text is cut off.
CUT_PRICE = 1
ROLES = {"u": "user", "a": "assistant"}
_WHITE = " \t\n\x0b\x0c\r"
#: The role grammar ``(s?(ua)+)?``, read from its end.  Tops of the stack: ``-`` nothing read, ``a`` an answer that
#: awaits its question, ``p`` whole pairs, ``s`` a system turn before them.
_SHIFTS = {("-", "a"): "a", ("p", "a"): "a", ("a", "u"): "p", ("p", "s"): "s"}
_COMPLETE = "-ps"
#: What stands behind the last turn for each first top: top, cost, rank among the audits.
_END = (("-", 0, 0), ("a", PRICES["I"], 1), ("p", 2 * PRICES["I"], 2))
_TAIL = {"-": "", "a": "Ia", "p": "IuIa"}
_REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edit each conversation at least cost until its roles read: system at most once and first, then user and assistant in turn.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Returns one row per edit: ``conv_id``, ``place`` (from 1, in reading order), ``turn``,
    ``role`` and ``text`` after the edit, ``edit`` (``K`` keep, ``R`` rerole, ``D`` delete, ``I``
    insert an empty turn), ``fault`` (``blank``, ``duplicate``, ``truncated`` or null),
    ``illegal`` (whether the original roles of this turn and the one before it may not follow
    each other) and ``cost``.  The repaired conversation is what is left without ``D``.

    Turns are read by ``turn``, nulls first, equal ones by role and text.  Null roles and texts
    count as empty.  Blank turns and repeats of an earlier role and text must go.  Among repairs
    of equal cost the one whose edits, in order, are least in ASCII order is taken.

    The parser keeps a graph-structured stack: for each turn every possible top with a link to
    the one below, equal tops merged by minimum (cost, audit).  The links travel with the turns
    as a column; a second reading in the opposite direction follows them from the cheapest
    complete top.  Both read sorted rows as a stream, so a conversation of any length takes no
    more memory than a batch.
    """
    return _linked(turns).mapInArrow(_follow, _schema(turns))


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` on its faults and its cheapest repair.

    ``gaps`` (turn numbers missing between the first and last), ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` count what `repair_conversations` found; ``cost`` and
    ``audit`` are those of its edits, and ``repaired_sha256`` is the digest of the repaired turns
    as lines ``role:text``.  A digest is made in one piece, so one task reads each conversation.
    """
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return _linked(turns).mapInArrow(lambda batches: _report(_follow(batches)), f"conv_id {conv_type}, {_REPORT}")


def _schema(turns: DataFrame) -> str:
    kind = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    return (f"conv_id {kind['conv_id']}, place long, turn {kind['turn']}, role string, text string, edit string, "
            "fault string, illegal boolean, cost long")


def _linked(turns: DataFrame) -> DataFrame:
    """All turns in reading order with their faults and stack links."""
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("digest", F.unhex(F.sha2("text", 256))).repartition("conv_id")
    # A conversation's rows are together already, so neither the window nor the sorts below move them again.
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    bare = F.rtrim("text", F.lit(_WHITE))
    marked = rows.withColumn("copy", F.row_number().over(same)).withColumn(
        "fault", F.when(bare == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "truncated"))
    order = ["role", "digest", "copy"]
    backward = marked.sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), *map(F.desc, order))
    linked = backward.mapInArrow(_link, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in marked.schema) + ", links string")
    return linked.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), *order)


@lru_cache(maxsize=100_000)
def _parse(live: tuple, initial: str, fault: str | None) -> tuple[tuple, str]:
    """Read one turn, from the end of the conversation: the new tops, and their links as text.

    ``live`` has (top, cost, rank of its audit among those of all tops).  The links begin with
    the cheapest complete top; then follow, for each top, its name, the one below and the edits
    as pairs of letter and role.
    """
    cut = CUT_PRICE if fault == "truncated" else 0
    found: dict[str, tuple] = {}

    def reach(top: str, cost: int, letters: str, rank: int, below: str, edits: str) -> None:
        new = (cost, letters, rank, below, edits)
        if top not in found or new[:3] < found[top][:3]:
            found[top] = new

    for top, cost, rank in live:
        reach(top, cost + PRICES["D"], "D", rank, top, "D-")
        if fault in ("blank", "duplicate"):
            continue
        if (top, initial) in _SHIFTS:
            reach(_SHIFTS[top, initial], cost + cut, "K", rank, top, "K-")
        for role in ROLES:
            if (top, role) in _SHIFTS:
                reach(_SHIFTS[top, role], cost + PRICES["R"] + cut, "R", rank, top, f"R{role}")
    for _ in range(2):  # a third insertion in a row would lead back to the top that the first left
        for top, (cost, letters, rank, below, edits) in list(found.items()):
            for role in ROLES:
                if (top, role) in _SHIFTS:
                    reach(_SHIFTS[top, role], cost + PRICES["I"], f"I{letters}", rank, below, f"I{role}{edits}")
    least = min(x[0] for x in found.values())
    ranks = {x: k for k, x in enumerate(sorted({x[1:3] for x in found.values()}))}
    new = tuple(sorted((top, x[0] - least, ranks[x[1:3]]) for top, x in found.items()))
    best = min((cost, rank, top) for top, cost, rank in new if top in _COMPLETE)[2]
    return new, ";".join([best, *(top + x[3] + x[4] for top, x in found.items())])


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the stack links to turns that come conversation by conversation, last turn first."""
    current, live = object(), _END
    for batch in batches:
        links = []
        columns = (batch.column(k).to_pylist() for k in ("conv_id", "role", "fault"))
        for conv, role, fault in zip(*columns):
            if conv != current:
                current, live = conv, _END
            live, text = _parse(live, role[:1], fault)
            links.append(text)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(links, pa.string())], names=[*batch.schema.names, "links"])


@lru_cache(maxsize=100_000)
def _edits(links: str, top: str) -> tuple[str, list[tuple[str, str]]]:
    """The top below ``top``, and the edits between them."""
    entry = next(x for x in links.split(";")[1:] if x[0] == top)
    return entry[1], list(zip(entry[2::2], entry[3::2]))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of turns that come conversation by conversation, first turn first."""
    none = object()
    current, top, place, before = none, "", 0, ""
    kinds = None
    for batch in batches:
        kinds = batch.schema.field("conv_id").type, batch.schema.field("turn").type
        out: list[tuple] = []  # conversation, place, row in the batch, role, edit, fault, illegal, cost

        def insert(role: str) -> None:
            nonlocal place
            place += 1
            out.append((current, place, None, ROLES[role], "I", None, False, PRICES["I"]))

        columns = (batch.column(k).to_pylist() for k in ("conv_id", "role", "fault", "links"))
        for k, (conv, role, fault, links) in enumerate(zip(*columns)):
            if conv != current:
                if current is not none:
                    for new in _TAIL[top][1::2]:
                        insert(new)
                current, top, place, before = conv, links[0], 0, ""
            illegal = place > 0 and before != "" and before + role[:1] not in ("su", "ua", "au")
            top, edits = _edits(links, top)
            for edit, new in edits:
                if edit == "I":
                    insert(new)
                    continue
                place += 1
                cost = PRICES[edit] + (CUT_PRICE if fault == "truncated" and edit != "D" else 0)
                out.append((conv, place, k, ROLES.get(new, role), edit, fault, illegal, cost))
            before = role[:1] or "?"
        yield _batch(out, batch.column("turn"), batch.column("text"), kinds)
    if current is not none:
        out = [(current, place + k, None, ROLES[new], "I", None, False, PRICES["I"]) for k, new in enumerate(_TAIL[top][1::2], 1)]
        yield _batch(out, pa.array([], kinds[1]), pa.array([], pa.string()), kinds)


def _batch(out: list[tuple], turn: pa.Array, text: pa.Array, kinds: tuple[pa.DataType, pa.DataType]) -> pa.RecordBatch:
    conv, place, rows, role, edit, fault, illegal, cost = zip(*out) if out else [()] * 8
    rows = pa.array(rows, pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(conv, kinds[0]), pa.array(place, pa.int64()), turn.take(rows), pa.array(role, pa.string()),
         text.take(rows).fill_null(""), pa.array(edit, pa.string()), pa.array(fault, pa.string()),
         pa.array(illegal, pa.bool_()), pa.array(cost, pa.int64())],
        names=["conv_id", "place", "turn", "role", "text", "edit", "fault", "illegal", "cost"])


class _Tally:
    """What is known of a conversation after its edits so far."""

    def __init__(self) -> None:
        self.first = self.last = None
        self.turns = self.cost = self.illegal = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.audit: list[str] = []
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, turn, role: str, text: str, edit: str, fault: str | None, illegal: bool, cost: int) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if fault:
            self.faults[fault] += 1
        self.illegal += illegal
        self.cost += cost
        self.audit.append(edit)
        if edit != "D":
            self.digest.update(f"{'\n' if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    none = object()
    current, tally, kind = none, _Tally(), None

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) if done else [()] * 9
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        names = ["conv_id", *(x.split()[0] for x in _REPORT.split(", "))]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        columns = (batch.column(k).to_pylist() for k in ("conv_id", "turn", "role", "text", "edit", "fault", "illegal", "cost"))
        for conv, *edit in zip(*columns):
            if conv != current:
                if current is not none:
                    done.append((current, *tally.row()))
                current, tally = conv, _Tally()
            tally.add(*edit)
        yield rows(done)
    if current is not none:
        yield rows([(current, *tally.row())])
