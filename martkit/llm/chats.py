"""Repairing and rendering chats with the fewest changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.stored import stored

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)  # states: the role that spoke last
# Which roles may follow each state.
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1.0, 1.5, 2.0
OTHER = len(ROLES)  # the code of a missing or unknown role
OPEN, CLOSE = "<|{}|>\n", "\n<|end|>\n"


def _insertions(state: int, role: int) -> list[int] | None:
    """The fewest empty turns after which ``role`` may follow ``state``."""
    paths = [(state, [])]
    for _ in range(3):
        for at, path in paths:
            if role in NEXT[at]:
                return path
        paths = [(n, [*path, n]) for at, path in paths for n in NEXT[at]]
    return None


def _steps(code: int) -> dict[tuple[int, int], tuple[float, tuple]]:
    """For a turn with this role, the cheapest step between any two states."""
    best: dict[tuple[int, int], tuple[float, tuple]] = {}
    for state in range(4):
        for role in (SYSTEM, USER, ASSISTANT):
            change = 0 if code + 1 == role else RELABEL
            options = []
            if state == role:
                options.append((MERGE + change, ("merge",)))
            if (path := _insertions(state, role)) is not None:
                options.append((INSERT * len(path) + change, ("add", *path)))
            if options:
                best[state, role] = min(options, key=lambda o: o[0])
    return best


STEPS = [_steps(code) for code in range(OTHER + 1)]
COSTS = np.full((OTHER + 1, 4, 4), np.inf)
for _code, _found in enumerate(STEPS):
    for (_from, _to), (_cost, _) in _found.items():
        COSTS[_code, _from, _to] = _cost
# A chat ends with the assistant; otherwise an empty answer is added.
LAST = {START: 0.0, ASSISTANT: 0.0, USER: INSERT, SYSTEM: 2 * INSERT}
FINAL = np.array([LAST[s] for s in range(4)])


def _through(codes: list[int]) -> np.ndarray:
    """Least cost from any state before these turns to any state after them."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for code in codes:
        total = (total[:, :, None] + COSTS[code]).min(axis=1)
    return total


def _path(codes: list[int], first: int, last: int) -> list[int]:
    """The states of the cheapest way from ``first`` to ``last``."""
    costs, back = np.where(np.arange(4) == first, 0.0, np.inf), []
    for code in codes:
        step = costs[:, None] + COSTS[code]
        back.append(step.argmin(axis=0))
        costs = step.min(axis=0)
    states = [last]
    for came in reversed(back):
        states.append(int(came[states[-1]]))
    return states[::-1]


def render(codes: list[int], texts: list[str], first: int, last: int, ends: bool) -> tuple[str, int, int, int]:
    """The rendered turns, and how many were merged, relabelled and inserted.

    A turn is closed when the next one begins, so that pieces of a long chat
    can be put one behind the other.  Markers inside a text are broken up."""
    out, merged, relabelled, inserted = [], 0, 0, 0
    states = _path(codes, first, last)
    begin = lambda state, role: (CLOSE if state != START else "") + OPEN.format(ROLES[role - 1])
    for code, text, state, role in zip(codes, texts, states, states[1:], strict=False):
        what, *empty = STEPS[code][state, role][1]
        text = text.replace("<|", "< |")
        if what == "merge":
            merged += 1
            out.append("\n" + text)
        else:
            for turn in empty:
                out.append(begin(state, turn))
                state = turn
            inserted += len(empty)
            out.append(begin(state, role) + text)
        relabelled += code + 1 != role
    if ends and last != START:
        empty = [] if last == ASSISTANT else [USER, ASSISTANT] if last == SYSTEM else [ASSISTANT]
        for turn in empty:
            out.append(begin(last, turn))
            last = turn
        inserted += len(empty)
        out.append(CLOSE)
    return "".join(out), merged, relabelled, inserted


def _cut(block_turns: int):
    """Cut each partition's sorted turns into blocks of one chat."""
    def block(chat, codes, texts, no):
        return pd.DataFrame({"chat": [chat], "part": [no], "codes": [codes], "texts": [texts],
                             "costs": [_through(codes).ravel()]})

    def cut(batches):
        no, chat, codes, texts = TaskContext.get().partitionId() << 33, None, [], []
        for pdf in batches:
            for c, code, text in zip(pdf.chat, pdf.code, pdf.text, strict=True):
                if codes and (c != chat or len(codes) == block_turns):
                    yield block(chat, codes, texts, no)
                    no, codes, texts = no + 1, [], []
                chat = c
                codes.append(code)
                texts.append(text)
        if codes:
            yield block(chat, codes, texts, no)
    return cut


def _ends(pdf: pd.DataFrame) -> pd.DataFrame:
    """The states between the blocks of one long chat on its cheapest way."""
    pdf = pdf.sort_values("part", ignore_index=True)
    costs, back = np.where(np.arange(4) == START, 0.0, np.inf), []
    for c in pdf.costs:
        step = costs[:, None] + np.reshape(c, (4, 4))
        back.append(step.argmin(axis=0))
        costs = step.min(axis=0)
    states = [int((costs + FINAL).argmin())]
    for came in reversed(back):
        states.append(int(came[states[-1]]))
    states.reverse()
    return pd.DataFrame({"part": pdf.part, "first": states[:-1], "last": states[1:],
                         "no": range(len(pdf)), "ends": pdf.index == len(pdf) - 1})


def repair_chats(df: DataFrame, chat: str, turn: str, role: str, text: str, block_turns: int = 512) -> DataFrame:
    """Render each chat as legal turns at the least cost of changes.

    Legal is: a system turn or none, then user and assistant in turn, the
    assistant last.  A turn may be merged into the one before, given another
    role, or preceded by empty turns; dynamic programming over the role that
    spoke last finds the cheapest repair of the whole chat.

    Returns ``chat``, part, turns, merged, relabelled, inserted and rendered.
    A chat of up to ``block_turns`` turns is one row, part 0, unless Spark's
    sort cut it; longer ones take several, to be joined in order of part.
    Blocks know only their cost from any state to any other, so a chat with a
    third of all turns is repaired by many tasks, and just these small tables
    meet in one.

    Turns follow ``turn``, null last, then role and text, so repeated turns
    have an order too.  Null text is empty, a null or unknown role is given the
    role that costs least, and turns of a null chat form one chat."""
    name = F.lower(F.trim(role))
    code = F.coalesce(*[F.when(name == r, F.lit(i)) for i, r in enumerate(ROLES)], F.lit(OTHER))
    order = ["chat", "at", "code", "text"]
    turns = df.select(F.col(chat).cast("string").alias("chat"), code.alias("code"),
                      F.coalesce(text, F.lit("")).alias("text"),
                      F.struct(F.col(turn).isNull(), F.col(turn)).alias("at"))
    blocks = stored(
        turns.withColumn("hash", F.xxhash64("text")).repartitionByRange("chat", "at", "code", "hash")
        .sortWithinPartitions(*order).select("chat", "code", "text")
        .mapInPandas(_cut(block_turns), "chat string, part long, codes array<int>, texts array<string>, "
                                        "costs array<double>"), "chats")
    known = F.coalesce("chat", F.lit("")).alias("known")
    long = (blocks.groupBy(known, F.col("chat").isNull().alias("none")).count().where("count > 1")
            .select("known", "none"))
    ends = (blocks.select("part", "costs", known, F.col("chat").isNull().alias("none")).join(long, ["known", "none"])
            .groupBy("known", "none").applyInPandas(_ends, "part long, first int, last int, no int, ends boolean"))

    def repaired(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples():
                codes = list(r.codes)
                first, last, no, ends = (START, int((_through(codes)[START] + FINAL).argmin()), 0, True) \
                    if pd.isna(r.no) else (int(r.first), int(r.last), int(r.no), bool(r.ends))
                rendered, *changes = render(codes, list(r.texts), first, last, ends)
                out.append((r.chat, no, len(codes), *changes, rendered))
            yield pd.DataFrame(out, columns=["chat", "part", "turns", "merged", "relabelled", "inserted", "rendered"])

    done = blocks.drop("costs").join(ends, "part", "left").select("chat", "codes", "texts", "first", "last", "no", "ends")
    return done.mapInPandas(repaired, "chat string, part int, turns int, merged int, relabelled int, inserted int, "
                                      "rendered string").select(
        F.col("chat").cast(df.schema[chat].dataType).alias(chat), "part", "turns", "merged", "relabelled",
        "inserted", "rendered")
