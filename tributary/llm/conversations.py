"""Repair of chat transcripts: the cheapest edits after which every conversation alternates as it should.

A sound conversation is empty, or may open with a system turn and then alternates user and assistant,
ending with the assistant.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import reliable

BLANKS = " \t\n\x0b\x0c\r"
LEGAL_PAIRS = {"su", "ua", "au"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
NEVER = 1 << 60

# Grammar states: nothing yet, after system, after user, after assistant.  A new or re-labelled turn is
# the user's in every state but the third, where it is the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
MOVES = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
WANTED = [USER, USER, ASSISTANT, USER]
NAMES = {USER: "user", ASSISTANT: "assistant"}
MUST_GO = "x"

Node = tuple[tuple[int, str], ...]


def with_insertions(found: list[tuple[int, str]]) -> Node:
    """The best cost and edit of each state when turns may also be inserted first."""
    def inserted(state: int, best: list[tuple[int, str]]) -> tuple[int, str]:
        return min(best[state], (COSTS[INSERT] + best[WANTED[state]][0], INSERT))

    after = [*found[:USER], inserted(USER, found), inserted(ASSISTANT, found)]
    return inserted(START, after), inserted(SYSTEM, after), after[USER], after[ASSISTANT]


END: Node = with_insertions([(0, ""), (NEVER, ""), (NEVER, ""), (0, "")])


def node_before(mark: str, following: Node) -> Node:
    """The node of a suffix that is one turn longer: for each state the cost to go and the first edit.

    The edits open to a state have different letters, so the least letter among the cheapest ones gives
    the least audit, and the rest of it is that of the node the edit leads to.
    """
    found = []
    role, extra = mark.lower(), TRUNCATED_COST if mark.isupper() else 0
    for state in range(4):
        options = [(COSTS[DELETE] + following[state][0], DELETE)]
        if mark != MUST_GO:
            options.append((COSTS[REROLE] + extra + following[WANTED[state]][0], REROLE))
            after = MOVES.get(role, {}).get(state)
            if after is not None:
                options.append((COSTS[KEEP] + extra + following[after][0], KEEP))
        found.append(min(options))
    return with_insertions(found)


def cheapest_edits(signatures: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """Each signature with the cost of its cheapest edits and their letters in order.

    Signatures come sorted from their ends, so those with a common suffix follow each other.  The nodes
    on the path of the last signature are kept, and a node that the next one shares is not made again:
    every distinct suffix costs one step, however many conversations end in it.
    """
    path, last = [END], ""
    for signature in signatures:
        ending = signature[::-1]
        shared = next((i for i, (a, b) in enumerate(zip(ending, last, strict=False)) if a != b), min(len(ending), len(last)))
        del path[shared + 1:]
        for mark in ending[shared:]:
            path.append(node_before(mark, path[-1]))
        last = ending
        state, edits, at = START, [], len(ending)
        while edit := path[at][state][1]:
            edits.append(edit)
            if edit in (REROLE, INSERT):
                state = WANTED[state]
            elif edit == KEEP:
                state = MOVES[ending[at - 1].lower()][state]
            at -= edit != INSERT
        yield signature, path[-1][START][0], "".join(edits)


class Transcript:
    """Faults and signature of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.marks: list[str] = []
        self.seen: set[tuple[str, bytes]] = set()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.turn = self.role = None

    def add(self, turn: int | None, role: str, digest: bytes, blank: bool, finished: bool) -> None:
        if self.role is not None:
            self.illegal += self.role[:1] + role[:1] not in LEGAL_PAIRS
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turns, self.turn = self.turns + 1, turn
        self.role = role
        mark = role[:1] if role[:1] in MOVES else "o"
        if blank:
            self.blank, mark = self.blank + 1, MUST_GO
        elif (role, digest) in self.seen:
            self.duplicate, mark = self.duplicate + 1, MUST_GO
        elif not finished:
            self.truncated, mark = self.truncated + 1, mark.upper()
        self.seen.add((role, digest))
        self.marks.append(mark)

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, "".join(self.marks)


def read_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each conversation of sorted turns; texts have been replaced by their digests."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "signature"]
    conv, open_one, done = None, None, []
    for batch in batches:
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if open_one is None or conv_id != conv:
                if open_one is not None:
                    done.append((conv, *open_one.row()))
                conv, open_one = conv_id, Transcript()
            open_one.add(*turn)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=names)
            done = []
    if open_one is not None:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (conv, *open_one.row())], names=names)


def edit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = cheapest_edits(s for batch in batches for s in batch.column(0).to_pylist())
    rows = []
    for row in found:
        rows.append(row)
        if len(rows) == 1_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["signature", "cost", "audit"])
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["signature", "cost", "audit"])


def clean_turns(turns: DataFrame) -> DataFrame:
    """The four columns in use, with a null role or text read as a space and without rows that name no conversation."""
    return turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.  Turns follow
    each other by ``turn``, nulls first, then by role and text.  Returned for each ``conv_id``:

    - ``gaps``: turn numbers missing between the first and the last;
    - ``blank``, ``duplicate`` (role and text came before), ``truncated`` (the last visible character ends
      no sentence): turns by their first fault;
    - ``illegal``: neighbours whose roles do not follow each other in a sound conversation;
    - ``cost`` and ``audit``: the edits as letters, K keep, R give the other role, D delete, I insert an empty
      turn.  Blank and duplicate turns must go.  Of equally cheap edits the least in ASCII order are taken.

    Null roles and texts count as a space, repeated rows as duplicates; rows without a ``conv_id``
    are left out.  Texts stay out of the tasks that assemble conversations; of a turn they hold a mark
    and a digest.  Conversations with equal marks are repaired once.
    """
    visible = F.rtrim("text", F.lit(BLANKS))
    order = ["conv_id", "turn", "role", "text"]
    rows = (clean_turns(turns).repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "turn", "role", F.unhex(F.md5(F.encode("text", "utf-8"))).alias("digest"),
                    (visible == "").alias("blank"), F.right(visible, F.lit(1)).isin(".", "!", "?").alias("finished")))
    found = reliable(rows.mapInArrow(read_transcripts, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                                       "illegal long, signature string"))
    # Neighbours in this order share their longest suffixes, so most shared nodes are made in one task only.
    ending = F.reverse("signature")
    edits = (found.select("signature").distinct().repartitionByRange(ending).sortWithinPartitions(ending)
             .mapInArrow(edit_signatures, "signature string, cost long, audit string"))
    return found.join(edits, "signature").drop("signature")


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns, each conversation led by its audit, as repaired turns in order."""
    conv, edits, state, place, out = None, "", START, 0, []

    def put(role: str, text: str) -> None:
        nonlocal place
        out.append((conv, place, role, text))
        place += 1

    def insert(at: int) -> int:
        nonlocal state
        while edits[at:at + 1] == INSERT:
            state = WANTED[state]
            put(NAMES[state], "")
            at += 1
        return at

    def flush() -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [[]] * 4
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)], names=["conv_id", "place", "role", "text"])
        out.clear()
        return batch

    at = 0
    for batch in batches:
        for conv_id, audit, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if audit is not None:
                insert(at)
                conv, edits, state, place, at = conv_id, audit, START, 0, 0
                continue
            at = insert(at)
            edit, at = edits[at], at + 1
            if edit == KEEP:
                state = MOVES[role[0]][state]
                put(role, text)
            elif edit == REROLE:
                state = WANTED[state]
                put(NAMES[state], text)
        yield flush()
    insert(at)
    yield flush()


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that remain after the edits of ``audits``: ``conv_id``, ``place`` from 0, ``role``, ``text``.

    The turns of a conversation lie in one partition, in order.  They pass through it one batch at a
    time, so a very long conversation needs no more memory than its audit.
    """
    rows = clean_turns(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text")
    heads = audits.select("conv_id", "audit", *(F.lit(None).cast(t).alias(c) for c, t in
                                                (("turn", "long"), ("role", "string"), ("text", "string"))))
    return (rows.unionByName(heads).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(apply_edits, "conv_id long, place long, role string, text string"))


def digest_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest, done = None, None, []
    for batch in batches:
        for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not place:
                if digest is not None:
                    done.append((conv, digest.hexdigest()))
                conv, digest = conv_id, sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=["conv_id", "repaired_sha256"])
            done = []
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The audit of every conversation of ``conv_ids`` with a digest of its repaired turns.

    The digest is the SHA-256 of the turns as ``role:text``, joined by line feeds.  A conversation without
    turns has no faults and an empty audit.
    """
    audits = reliable(audit_conversations(turns))
    digests = repaired_turns(turns, audits).mapInArrow(digest_turns, "conv_id long, repaired_sha256 string")
    joined = conv_ids.select("conv_id").where("conv_id is not null").distinct().join(audits, "conv_id", "left").join(digests, "conv_id", "left")
    return joined.fillna(0).fillna({"audit": "", "repaired_sha256": sha256().hexdigest()})
