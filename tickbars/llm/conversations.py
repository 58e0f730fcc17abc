"""Cheapest repair of damaged conversations, worked out once for every ending that they share.

A conversation is written as one letter per row: who speaks, and what is wrong with the row.
Sorted from their last letter, conversations with equal endings lie side by side. Their endings
form an automaton whose nodes are shared by all conversations that end alike, and the cheapest
repair of an ending is found once per node and state of the role grammar.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.tables import bound_batches, written

# A good conversation may open with a system row; then users and assistants take turns, the
# assistant last. Per state: which speaker (s, u, a) may follow, and the state it leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = {START, ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}

# Edits by their initials: keep a row, give it another role, delete it, insert an empty one.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1
# The letter of a row that must go; others are the speaker's initial, in capitals if truncated.
MUST_GO = "x"


def _shifted(state: int) -> int:
    """The state after a row by the user or the assistant, of whom only one is ever allowed."""
    return NEXT[state]["u" if "u" in NEXT[state] else "a"]


class Ending:
    """The cheapest repair of one ending of conversations, from each state of the grammar.

    ``cost[state]`` is its cost and ``edits[state]`` the edits in order, as a chain of
    ``(initial, rest)``. Of equally cheap repairs the first in ASCII order counts. All edits
    open to a state differ in their initials, so comparing the first one decides.
    """

    __slots__ = ("cost", "edits")

    def __init__(self, letter: str | None, after: Ending | None):
        found = [self._options(state, letter, after) for state in NEXT]
        cost = [min((c for c, _, _ in options), default=float("inf")) for options in found]
        for _ in NEXT:
            # One empty row may call for another before the next row fits.
            cost = [min(cost[s], COSTS["I"] + cost[_shifted(s)]) for s in NEXT]
        self.cost, self.edits = cost, [None] * len(NEXT)
        pending = []
        for state, options in enumerate(found):
            fitting = [(edit, rest) for c, edit, rest in options if c == cost[state]]
            if cost[state] == COSTS["I"] + cost[_shifted(state)]:
                fitting.append(("I", None))
            edit, rest = min(fitting, key=lambda f: f[0])
            if edit == "I":
                pending.append(state)
            elif edit:
                self.edits[state] = (edit, rest)
        # An insertion leads to a cheaper state of the same ending, which is settled before it.
        for state in sorted(pending, key=lambda s: cost[s]):
            self.edits[state] = ("I", self.edits[_shifted(state)])

    @staticmethod
    def _options(state: int, letter: str | None, after: Ending | None) -> list[tuple]:
        """``cost, edit, later edits`` for everything but an insertion."""
        if letter is None:
            return [(0, "", None)] if state in COMPLETE else []
        options = [(COSTS["D"] + after.cost[state], "D", after.edits[state])]
        if letter != MUST_GO:
            extra = TRUNCATED_COST if letter.isupper() else 0
            then = _shifted(state)
            options.append((COSTS["R"] + extra + after.cost[then], "R", after.edits[then]))
            kept = NEXT[state].get(letter.lower())
            if kept is not None:
                options.append((COSTS["K"] + extra + after.cost[kept], "K", after.edits[kept]))
        return options


class SharedEndings:
    """Repairs signatures that come sorted by their letters from the last on.

    Only the endings of the latest signature are held: the next one shares some and replaces
    the rest.
    """

    def __init__(self):
        self.path, self.backwards, self.answer = [Ending(None, None)], "", (0, "")

    def repair(self, backwards: str) -> tuple[int, str]:
        """Cost and edits of the signature with these letters, given from the last to the first."""
        if backwards != self.backwards:
            shared = len(os.path.commonprefix([backwards, self.backwards]))
            del self.path[shared + 1:]
            for letter in backwards[shared:]:
                self.path.append(Ending(letter, self.path[-1]))
            edits, chain = [], self.path[-1].edits[START]
            while chain:
                edits.append(chain[0])
                chain = chain[1]
            self.backwards, self.answer = backwards, (self.path[-1].cost[START], "".join(edits))
        return self.answer


def _marked(rows: DataFrame) -> DataFrame:
    """Rows without nulls in role and text, with their digest, speaker and faults of their own."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    speaker = F.substring(role, 1, 1)
    return rows.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).select(
        "*", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))).alias("print"),
        F.when(speaker.isin("s", "u", "a"), speaker).otherwise("o").alias("speaker"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z")).alias("open_end"))


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The faults of each conversation, counted, and its letters from the last to the first."""
    for batch in batches:
        found = []
        for conv_id, rows in zip(batch["conv_id"], batch["rows"]):
            seen, letters, illegal, before = set(), [], 0, None
            count = {"blank": 0, "duplicate": 0, "truncated": 0}
            turns = {row["turn"] for row in rows if row["turn"] is not None}
            for row in rows:
                fault = ("blank" if row["blank"] else "duplicate" if row["print"] in seen
                         else "truncated" if row["open_end"] else None)
                seen.add(row["print"])
                speaker = row["speaker"]
                letters.append(speaker.upper() if fault == "truncated" else MUST_GO if fault else speaker)
                if fault:
                    count[fault] += 1
                illegal += before is not None and before + speaker not in ("su", "ua", "au")
                before = speaker
            gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
            found.append((conv_id, gaps, *count.values(), illegal, "".join(reversed(letters))))
        yield pd.DataFrame(found, columns=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "backwards"])


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted signatures with the cost and the edits of their repair."""
    endings = SharedEndings()
    for batch in batches:
        answers = [endings.repair(b) for b in batch["backwards"]]
        yield batch.drop(columns="backwards").assign(cost=[c for c, _ in answers], audit=[e for _, e in answers])


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of each repaired conversation.

    Rows come sorted: first the edits of a conversation, then its rows in order. The hash grows
    row by row, so a long conversation needs no more memory than a short one.
    """
    conv_id, edits, at, state, digest, lines = None, None, 0, START, None, 0

    def say(role: str, text: str) -> None:
        nonlocal state, lines
        digest.update((("\n" if lines else "") + f"{role}:{text}").encode("utf-8", "replace"))
        state, lines = NEXT[state][role[0]], lines + 1

    def insert() -> None:
        nonlocal at
        while edits[at:at + 1] == "I":
            say(ROLES["u" if "u" in NEXT[state] else "a"], "")
            at += 1

    def ended() -> tuple:
        insert()
        return conv_id, digest.hexdigest()

    for batch in batches:
        done = []
        for key, audit, role, text in zip(batch["conv_id"], batch["audit"], batch["role"], batch["text"]):
            if isinstance(audit, str):
                if digest:
                    done.append(ended())
                conv_id, edits, at, state, digest, lines = key, audit, 0, START, hashlib.sha256(), 0
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit == "R":
                say(ROLES["u" if "u" in NEXT[state] else "a"], text)
            elif edit == "K":
                say(role, text)
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if digest:
        yield pd.DataFrame([ended()], columns=["conv_id", "repaired_sha256"])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``rows`` (``conv_id, turn, role, text``), and its cheapest repair.

    Rows count in order of ``turn``, nulls first; rows of one turn by role and a digest of the
    text. Each has at most one fault: ``blank``, else ``duplicate`` of an earlier row, else
    ``truncated``, which is a text that does not end a sentence. ``gaps`` counts missing turn
    numbers and ``illegal`` neighbours that should not follow each other. ``audit`` holds the
    initials of the edits (``COSTS``), ``cost`` what they cost, and ``repaired_sha256`` the hash
    of the repaired rows, written ``role:text`` on lines of their own.

    A null role or text counts as empty. Other columns are left out; an empty table gives no rows.
    """
    bound_batches(rows.sparkSession)
    rows = _marked(rows)
    # One conversation's rows come together without their texts: about as much as its audit needs.
    small = F.sort_array(F.collect_list(F.struct("turn", "role", "print", "speaker", "blank", "open_end")))
    counts = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long"
    signed = written(rows.groupBy("conv_id").agg(small.alias("rows"))
                     .mapInPandas(_signatures, f"{counts}, backwards string"), "signatures")
    # Ids in the order let a signature that very many conversations share span several tasks.
    repairs = written(signed.repartitionByRange("backwards", "conv_id").sortWithinPartitions("backwards", "conv_id")
                      .mapInPandas(_repaired, f"{counts}, cost long, audit string"), "repairs")
    texts = rows.select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "print", "text")
    hashes = (repairs.select("conv_id", "audit").unionByName(texts, allowMissingColumns=True)
              .repartition("conv_id")
              .sortWithinPartitions("conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "print")
              .select("conv_id", "audit", "role", "text").mapInPandas(_hashed, "conv_id long, repaired_sha256 string"))
    return repairs.join(hashes, "conv_id")
