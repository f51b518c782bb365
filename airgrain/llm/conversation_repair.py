"""Repair the order of roles in conversations at the least cost of edits.

A repaired conversation is empty, or an optional system message and then pairs
of a user's and an assistant's message. Which edits lead there most cheaply is
a shortest path through the messages, with four states between them. The costs
from each state to the end are found backwards, and the edits are then read off
forwards.

A long conversation lies in several parts, which are searched side by side.
Each part starts from the costs that would hold if the conversation ended with
it. Where the next part turns out to give other costs, a part is searched
again, but only back to the message from where on both costs differ by the same
amount in all states, as the best edits before it are then the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airgrain.llm.storage import stored, text_slices

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # costs; the last one is for a truncated message that stays
BLANKS = " \t\n\x0b\x0c\r"

# States between messages: nothing so far, after the system's, after a user's, and after an assistant's message.
START, SYSTEM, USER, ASSISTANT = range(4)
SPOKEN = (USER, USER, ASSISTANT, USER)  # who speaks next, by state
ALLOWED = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}
INITIALS = "sua-"  # a message's kind is its initial's place here, and 4 more if it is truncated
LEGAL = {"su", "ua", "au"}
MUST_GO = ("blank", "duplicate")

PART_ROWS = 10_000
PART_BYTES = 4_000_000
ROWS_AT_ONCE = 100

MESSAGES = "array<struct<turn:bigint,role:string,text:string,edit:string,fault:string,copies:bigint>>"

Costs = tuple[int, int, int, int]
NEVER = 1 << 30


def _with_inserts(costs: list[int]) -> list[int]:
    once = [min(costs[s], INSERT + costs[SPOKEN[s]]) for s in range(4)]
    return [min(once[s], INSERT + once[SPOKEN[s]]) for s in range(4)]


AT_END: Costs = tuple(_with_inserts([0, NEVER, NEVER, 0]))


@cache
def _message(kind: int, after: Costs) -> tuple[Costs, tuple[tuple[str, int], ...]]:
    """The costs before a message, less their minimum, and each state's best edit there with the state it leads to.

    ``after`` are the costs after the message. Of equally good edits the first by letter is taken.
    """
    stays, allowed = TRUNCATED * (kind > 3), ALLOWED.get(INITIALS[kind & 3], (None,) * 4)
    edits: list[dict[str, tuple[int, int]]] = []
    for state in range(4):
        edits.append({"D": (DELETE + after[state], state), "R": (REROLE + stays + after[SPOKEN[state]], SPOKEN[state])})
        if allowed[state] is not None:
            edits[state]["K"] = stays + after[allowed[state]], allowed[state]
    before = _with_inserts([min(e.values())[0] for e in edits])
    for state in range(4):
        edits[state]["I"] = INSERT + before[SPOKEN[state]], SPOKEN[state]
    best = tuple(min((letter, to) for letter, (cost, to) in edits[s].items() if cost == before[s]) for s in range(4))
    return tuple(cost - min(before) for cost in before), best


def costs_before(kinds: bytes, after: Costs, known: tuple[Costs, Costs] | None = None) -> Costs:
    """The costs before the first of ``kinds``, given those after the last.

    ``known`` has the costs after and before them of an earlier search, whose
    result is taken as soon as the two searches meet.
    """
    earlier = known[0] if known else None
    for kind in reversed(kinds):
        if after == earlier:
            return known[1]
        after = _message(kind, after)[0]
        if earlier:
            earlier = _message(kind, earlier)[0]
    return after


def best_edits(kinds: bytes, after: Costs, state: int) -> tuple[list[str], int]:
    """The letters of each message's edits, with the inserts before it, and the state after the last message."""
    found = []
    for kind in reversed(kinds):
        after, best = _message(kind, after)
        found.append(best)
    edits = []
    for best in reversed(found):
        letters = ""
        while letters.endswith("I") or not letters:
            letter, state = best[state]
            letters += letter
        edits.append(letters)
    return edits, state


def _initial(role: str) -> str:
    return role[:1] if role[:1] in ALLOWED else "-"


def _fault(text: str, repeated: bool) -> str | None:
    said = text.strip(BLANKS)
    if not said:
        return "blank"
    return "duplicate" if repeated else None if said[-1] in ".!?" else "truncated"


def _fold_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count equal rows of a batch in ``copies`` of one of them, so that later steps never meet them in masses."""
    for batch in batches:
        number = batch.column("row_key").dictionary_encode().indices.to_numpy()
        _, first, copies = np.unique(number, return_index=True, return_counts=True)
        columns = batch.take(pa.array(first)).drop_columns(["row_key"])
        yield columns.append_column("copies", pa.array(copies, pa.int64()))


def _in_order(messages: DataFrame) -> DataFrame:
    """Messages sorted by conversation and turn over all partitions, and whether each was ``repeated`` from an earlier turn."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = messages.select("conv_id", F.col("turn").cast("bigint"), text("role"), text("text"))
    said = F.concat_ws(":", F.col("conv_id").isNull(), F.col("conv_id").cast("string"), F.char_length("role"), "role", "text")
    rows = rows.withColumn("said", F.md5(said)).withColumn("row_key", F.concat_ws(":", "said", "turn"))
    schema = StructType([f for f in rows.schema.fields if f.name != "row_key"]).add("copies", "long")
    rows = rows.mapInArrow(_fold_repeats, schema)
    when = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    repeats = rows.groupBy("said").agg(F.sum("copies").alias("n"), F.min(when).alias("earliest")).where("n > 1")
    # Stored first, its size is known, and Spark can split the join where one message is very frequent.
    rows = rows.join(stored(repeats.drop("n"), "repeated-messages"), "said", "left")
    rows = rows.withColumn("repeated", F.coalesce(F.col("earliest") < when, F.lit(False))).drop("earliest")
    keys = ["conv_id", "turn", "role", F.substring("text", 1, 64), "said"]
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def _mapped(df: DataFrame, change: Callable[[dict], dict], fields: str) -> DataFrame:
    """Apply ``change`` to each row of ``df``; ``fields`` declares what it returns beside conv_id and part."""
    schema = StructType([df.schema["conv_id"], df.schema["part"], *StructType.fromDDL(fields).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [{"conv_id": r["conv_id"], "part": r["part"]} | change(r) for r in rows], arrow
                )

    return df.mapInArrow(run, schema)


def _parts(rows: DataFrame, part_rows: int) -> DataFrame:
    """Sorted messages as one row for each part of a conversation, ``is_open`` if others may belong to it."""
    fields = "part bigint, is_open boolean, kinds binary, costs array<int>, last_turn bigint, last_role string, messages "
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(fields + MESSAGES).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33

        def closed(is_open: bool) -> dict:
            nonlocal number
            number += 1
            free = [r for r in held if r["fault"] not in MUST_GO]
            kinds = bytes(INITIALS.index(_initial(r["role"])) + 4 * (r["fault"] == "truncated") for r in free)
            return {
                "conv_id": held[0]["conv_id"], "part": number, "is_open": is_open, "kinds": kinds,
                "costs": costs_before(kinds, AT_END) if kinds else None, "last_turn": held[-1]["turn"],
                "last_role": _initial(held[-1]["role"]), "messages": held,
            }

        held: list[dict] = []
        size, is_open = 0, True  # the first conversation may have begun in an earlier partition
        for batch in text_slices(batches):
            done = []
            for row in batch.to_pylist():
                same = bool(held) and held[0]["conv_id"] == row["conv_id"]
                if same and (held[-1]["said"], held[-1]["turn"]) == (row["said"], row["turn"]):
                    held[-1]["copies"] += row["copies"]
                    continue
                if held and (not same or len(held) >= part_rows or size >= PART_BYTES):
                    done.append(closed(is_open or same))
                    held, size, is_open = [], 0, same
                held.append(row | {"edit": None, "fault": _fault(row["text"], row["repeated"])})
                size += len(row["text"])
            if done:
                yield pa.RecordBatch.from_pylist(done, arrow)
        if held:
            yield pa.RecordBatch.from_pylist([closed(True)], arrow)

    return rows.mapInArrow(run, schema)


def _beside(column: str, function: str) -> Column:
    """The value of the nearest part of the conversation before (``lag``) or after (``lead``) that has one."""
    return F.expr(f"{function}({column}) IGNORE NULLS OVER (PARTITION BY conv_id ORDER BY part)")


def _links(parts: DataFrame) -> DataFrame:
    """What the search of a part needs to know of the others: the costs after it and the state before it.

    Parts whose messages all have to go change neither, and are passed over.
    A pass is repeated until no part gives its neighbours anything new. Costs
    of different ends soon differ by constants alone, so few passes are needed
    as a rule. Only parts of conversations that may have several take part.
    """
    at_end, fields = F.array(*map(F.lit, AT_END)), "kinds binary, costs array<int>, after array<int>, changed boolean"

    def search_again(row: dict) -> dict:
        wanted, costs = tuple(row["wanted"]), row["costs"] and tuple(row["costs"])
        new = costs_before(row["kinds"], wanted, (tuple(row["after"]), costs)) if costs else None
        return {"kinds": row["kinds"], "costs": new, "after": wanted, "changed": new != costs}

    opened = parts.where("is_open")
    links, changed = opened.select("conv_id", "part", "kinds", "costs", at_end.alias("after")), True
    while changed:
        links = links.withColumn("wanted", F.coalesce(_beside("costs", "lead"), at_end))
        links = stored(_mapped(links, search_again, fields), "part-costs")
        changed = not links.where("changed").isEmpty()

    def leads_to(row: dict) -> dict:
        ends = [best_edits(row["kinds"], tuple(row["after"]), s)[1] for s in range(4)] if row["kinds"] else None
        return {"after": row["after"], "ends": ends, "state": START}

    states, changed = _mapped(links, leads_to, "after array<int>, ends array<int>, state int"), True
    while changed:
        entered = F.coalesce(_beside("ends[state]", "lag"), F.lit(START))
        states = stored(states.withColumn("entered", entered), "part-states")
        changed = not states.where("entered <> state").isEmpty()
        states = states.drop("state").withColumnRenamed("entered", "state")

    around = opened.select(
        "part",
        _beside("last_turn", "lag").alias("turn_before"),
        _beside("last_role", "lag").alias("role_before"),
        _beside("part", "lead").isNull().alias("is_last"),
    )
    return states.select("part", "after", "state").join(around, "part")


def _repaired(row: dict) -> dict:
    """A part's messages after the best edits, with deleted ones, and its counts."""
    kinds, state, turn, role = row["kinds"], row["state"], row["turn_before"], row["role_before"]
    edits, _ = best_edits(kinds, tuple(row["after"]), state)
    edits, out, gaps, illegal, cost = iter(edits), [], 0, 0, 0

    def add(edit: str, message: dict) -> None:
        nonlocal state, cost
        if edit in "IR":
            message = message | {"role": "user" if SPOKEN[state] == USER else "assistant"}
            state = SPOKEN[state]
        elif edit == "K":
            state = ALLOWED[_initial(message["role"])][state]
        cost += {"D": DELETE * message["copies"], "I": INSERT, "R": REROLE, "K": 0}[edit]
        cost += TRUNCATED * (edit != "D" and message["fault"] == "truncated")
        out.append(message | {"edit": edit})

    inserted = {"turn": None, "text": "", "fault": None, "copies": 1}
    for message in row["messages"]:
        here, copies = _initial(message["role"]), message["copies"]
        if turn is not None and message["turn"] > turn:
            gaps += message["turn"] - turn - 1
        illegal += (role is not None and role + here not in LEGAL) + copies - 1
        turn, role = message["turn"], here
        if message["fault"] in MUST_GO:
            add("D", message)
            continue
        for edit in next(edits):
            add(edit, inserted if edit == "I" else message | {"copies": 1})
        if copies > 1:
            add("D", message | {"copies": copies - 1, "fault": "duplicate"})
    while row["is_last"] and state not in (START, ASSISTANT):
        add("I", inserted)
    return {"is_whole": row["is_whole"], "gaps": gaps, "illegal": illegal, "cost": cost, "messages": out}


def repair_conversations(messages: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Find the cheapest edits that put the roles of each conversation in order.

    ``messages`` has ``conv_id, turn, role, text``; other columns are ignored.
    A message is kept, given the role of a user or an assistant, or deleted, or
    an empty one is inserted before it. It must go if it is blank or repeats an
    earlier message's role and text. Of equally cheap repairs, the one whose
    letters (D, I, K, R) come first is taken.

    Returns a row for each part of a conversation, in order of ``part``. Only
    conversations of more than ``part_rows`` messages or several megabytes, or
    at the border of two partitions, have more than one (``is_whole`` is false
    then). ``messages`` lists the messages by turn with their ``edit`` and
    ``fault``, deleted ones included; where a message is repeated on the spot,
    ``copies`` counts the deleted repeats. ``gaps`` counts missing turns,
    ``illegal`` the neighbours whose roles don't follow each other, and
    ``cost`` adds up the edits.

    Messages with a null turn come first; those of one turn are ordered by
    role, then by text. A null role is one that no message may keep, a null
    text is blank, and a null conv_id is a conversation of its own. An empty
    table gives an empty result.
    """
    parts = stored(_parts(_in_order(messages), part_rows), "conversation-parts")
    alone = {"after": F.array(*map(F.lit, AT_END)), "state": F.lit(START), "is_last": F.lit(True)}
    joined = parts.join(stored(_links(parts), "part-links"), "part", "left").withColumns(
        {name: F.coalesce(name, value) for name, value in alone.items()}
    )
    joined = joined.withColumn("is_whole", F.col("is_last") & F.col("role_before").isNull())
    columns = ["conv_id", "part", "kinds", "after", "state", "turn_before", "role_before", "is_last", "is_whole", "messages"]
    fields = f"is_whole boolean, gaps bigint, illegal bigint, cost bigint, messages {MESSAGES}"
    return _mapped(joined.select(*columns), _repaired, fields)


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation: counts of its faults, the cost, all edits' letters, and a digest of what is left.

    The digest is the SHA-256 of the lines ``role:text``. Texts move between
    executors for conversations in several parts only, and are digested one
    part after another.
    """
    count = lambda fault: F.aggregate(
        F.filter("messages", lambda m: m["fault"] == fault), F.lit(0).cast("bigint"), lambda n, m: n + m["copies"]
    )
    left = F.filter("messages", lambda m: m["edit"] != "D")
    lines = F.transform(left, lambda m: F.concat_ws(":", m["role"], m["text"]))
    letters = F.transform("messages", lambda m: F.repeat(m["edit"], m["copies"].cast("int")))
    slim = repaired.select(
        "conv_id", "part", "gaps", *[count(f).alias(f) for f in ("blank", "duplicate", "truncated")], "illegal", "cost",
        F.array_join(letters, "").alias("audit"),
        F.when(F.col("is_whole"), F.sha2(F.array_join(lines, "\n"), 256)).alias("repaired_sha256"),
        F.when(~F.col("is_whole"), lines).alias("lines"),
    )
    schema = slim.drop("part", "lines").schema
    arrow, counts = to_arrow_schema(schema), ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        for conv_id, parts in groupby(rows, key=lambda r: r["conv_id"]):
            total, audit, digest, found, separator = dict.fromkeys(counts, 0), [], hashlib.sha256(), None, b""
            for part in parts:
                total = {c: total[c] + part[c] for c in counts}
                audit.append(part["audit"])
                found = part["repaired_sha256"]
                for line in part["lines"] or ():
                    digest.update(separator + line.encode())
                    separator = b"\n"
            row = {"conv_id": conv_id, "audit": "".join(audit), "repaired_sha256": found or digest.hexdigest()}
            yield pa.RecordBatch.from_pylist([total | row], arrow)

    return slim.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(run, schema)
