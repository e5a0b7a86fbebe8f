"""Chat conversations repaired to a legal order of roles and rendered for training.

A conversation may open with a system message; then user and assistant alternate, the user first. A
turn that breaks this is merged into the message before it, given another role, or preceded by an
empty message. Dynamic programming over the roles finds the cheapest repair of the whole conversation.

Conversations are cut into blocks of equally many turns. A block's costs between any role before it and any role
at its end form a small table; adding up the tables gives the roles at the borders, and then every
block is repaired by itself. So no task holds a whole conversation, however long.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtline.llm.shared import join_evenly, store

ROLES = ("system", "user", "assistant")
START = ""  # before the first message
LEGAL = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, INSERT, RELABEL = 2, 3, 4
BLOCK_TURNS = 1024
OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"
COSTS = "conv_id string, block bigint, costs array<double>"
BORDERS = "conv_id string, block bigint, role_before string, role_after string, is_last boolean"
REPAIRED = "conv_id string, block bigint, place int, turn bigint, role string, given_role string, action string, rendered string"


def choices(before: str, given: str | None) -> Iterator[tuple[int, str, str]]:
    """(cost, role after the turn, action) of every way to fit a turn in after a message of role ``before``."""
    if before != START:
        yield MERGE + (RELABEL if given != before else 0), before, "merge"
    for role in LEGAL[before]:
        yield (0 if role == given else RELABEL), role, "keep" if role == given else "relabel"
        for after in LEGAL[role]:
            yield INSERT + (0 if after == given else RELABEL), after, f"insert {role}" if after == given else f"insert {role}, relabel"


STEPS = {(before, given): tuple(choices(before, given)) for before in LEGAL for given in (*ROLES, None)}


def cheapest(given: list[str | None], before: str) -> tuple[dict[str, float], list[dict[str, tuple[str, str]]]]:
    """Cost of ending in each role, and per turn the role before and the action that lead to each role."""
    cost, back = {before: 0.0}, []
    for role in given:
        new: dict[str, float] = {}
        how: dict[str, tuple[str, str]] = {}
        for state, so_far in cost.items():
            for price, after, action in STEPS[state, role if role in ROLES else None]:
                if so_far + price < new.get(after, inf):
                    new[after], how[after] = so_far + price, (state, action)
        cost = new
        back.append(how)
    return cost, back


def trace(back: list[dict[str, tuple[str, str]]], end: str) -> list[tuple[str, str, str]]:
    """(role before, action, role after) of each turn of the repair that ends in role ``end``."""
    path = []
    for how in reversed(back):
        before, action = how[end]
        path.append((before, action, end))
        end = before
    return path[::-1]


def render(path: list[tuple[str, str, str]], texts: list[str | None], is_last: bool) -> list[str]:
    """One piece per turn; the pieces of a conversation, joined, are its training text.

    A marker inside a text is broken up, so no text can end its own message.
    """
    pieces = []
    for (before, action, role), text in zip(path, texts):
        text = (text or "").replace("<|", "< |")
        if action == "merge":
            pieces.append("\n" + text)
            continue
        empty = OPEN.format(action.split(",")[0].split()[1]) + CLOSE if action.startswith("insert") else ""
        pieces.append((CLOSE if before != START else "") + empty + OPEN.format(role) + text)
    if is_last and pieces:
        pieces[-1] += CLOSE
    return pieces


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 1000):
            yield from batch.slice(lo, 1000).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    lot = []
    for row in rows:
        lot.append(row)
        if len(lot) == 1000:
            yield pa.RecordBatch.from_pylist(lot, schema)
            lot = []
    yield pa.RecordBatch.from_pylist(lot, schema)


def _block_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.string()), ("block", pa.int64()), ("costs", pa.list_(pa.float64()))])

    def rows() -> Iterator[dict]:
        for (conv, block), turns in groupby(_rows(batches), lambda r: (r["conv_id"], r["block"])):
            given = [t["role"] for t in turns]
            tables = [cheapest(given, before)[0] for before in LEGAL]
            yield {"conv_id": conv, "block": block, "costs": [t.get(after, inf) for t in tables for after in ROLES]}

    return _batches(rows(), schema)


def _border_roles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.string()), ("block", pa.int64()), ("role_before", pa.string()), ("role_after", pa.string()), ("is_last", pa.bool_())])

    def rows() -> Iterator[dict]:
        for conv, group in groupby(_rows(batches), lambda r: r["conv_id"]):
            best, blocks, came = {START: 0.0}, [], []
            for block in group:
                price = {(b, a): block["costs"][i * len(ROLES) + j] for i, b in enumerate(LEGAL) for j, a in enumerate(ROLES)}
                reach = {a: min((best[b] + price[b, a], b) for b in best) for a in ROLES}
                best = {a: cost for a, (cost, _) in reach.items() if cost < inf}
                blocks.append(block["block"])
                came.append({a: b for a, (_, b) in reach.items()})
            after, out = min(best, key=lambda a: (best[a], ROLES.index(a))), []
            for k in range(len(blocks) - 1, -1, -1):
                out.append({"conv_id": conv, "block": blocks[k], "role_before": came[k][after], "role_after": after, "is_last": k == len(blocks) - 1})
                after = came[k][after]
            yield from out

    return _batches(rows(), schema)


def _repair_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.string()), ("block", pa.int64()), ("place", pa.int32()), ("turn", pa.int64()), ("role", pa.string()),
                        ("given_role", pa.string()), ("action", pa.string()), ("rendered", pa.string())])

    def rows() -> Iterator[dict]:
        for (conv, block), group in groupby(_rows(batches), lambda r: (r["conv_id"], r["block"])):
            turns = list(group)
            _, back = cheapest([t["role"] for t in turns], turns[0]["role_before"])
            path = trace(back, turns[0]["role_after"])
            for i, (turn, step, piece) in enumerate(zip(turns, path, render(path, [t["text"] for t in turns], turns[0]["is_last"]))):
                yield {"conv_id": conv, "block": block, "place": i, "turn": turn["turn"], "role": step[2], "given_role": turn["role"], "action": step[1], "rendered": piece}

    return _batches(rows(), schema)


def in_blocks(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The turns with their block and their place in it, both counted from 0 within the conversation.

    A sort over all tasks gives the order, so neither a long conversation nor many turns with one
    number meet in a task; each task then adds the number of turns that the tasks before it hold.
    """
    order = ["conv_id", F.asc_nulls_last("turn"), "role", F.xxhash64("text"), "repeat"]
    # Equal rows have nothing else to tell them apart, and are spread by this number.
    rows = turns.withColumn("repeat", F.rand(5))
    row = F.monotonically_increasing_id()  # task number above the lower 33 bits, place in the task in them
    ordered = store(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("repeat").withColumn("row", row), "turns")
    ordered = ordered.withColumn("task", F.shiftright("row", 33))
    pieces = ordered.groupBy("conv_id", "task").agg(F.min("row").alias("first_row"), F.count("*").alias("turns"))
    earlier = F.sum("turns").over(Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    placed = join_evenly(ordered, pieces.withColumn("earlier", F.coalesce(earlier, F.lit(0))), ["conv_id", "task"], "turns")
    position = F.col("row") - F.col("first_row") + F.col("earlier")
    return placed.select("conv_id", "turn", "role", "text", F.floor(position / block_turns).alias("block"), (position % block_turns).cast("int").alias("place"))


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every turn with its repaired role, the repair and its rendered piece; one row per turn.

    ``turns`` has the columns conv_id, turn, role and text. The pieces of a conversation in order of
    block and place, joined, are its training text. Ties go to the repair found first. Roles other
    than system, user and assistant, and NULL, always get a new role. NULL texts count as empty. Turns
    with the same number stand in order of role and then in one that their texts' hashes give, those
    without a number come last, and repeated turns stay; NULL conversation ids form one conversation.
    A text may be as long as a row can hold; a block of ``block_turns`` texts has to fit in a task.
    """
    id_type = turns.schema["conv_id"].dataType
    rows = in_blocks(turns.select(F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text"), block_turns)
    rows = store(rows, "blocks")
    costs = (rows.select("conv_id", "block", "place", "role").repartition("conv_id", "block")
             .sortWithinPartitions("conv_id", "block", "place").mapInArrow(_block_costs, COSTS))
    borders = costs.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(_border_roles, BORDERS)
    borders = borders.withColumnsRenamed({"conv_id": "of_conv", "block": "of_block"})
    joined = rows.join(borders, F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("block") == F.col("of_block"))).drop("of_conv", "of_block")
    repaired = (joined.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "place")
                .mapInArrow(_repair_blocks, REPAIRED))
    return repaired.withColumn("conv_id", F.col("conv_id").cast(id_type))


def training_texts(repaired: DataFrame) -> DataFrame:
    """conv_id and the whole training text of each conversation, for conversations that fit in a row."""
    pieces = F.array_sort(F.collect_list(F.struct("block", "place", "rendered")))
    return repaired.groupBy("conv_id").agg(F.array_join(F.transform(pieces, lambda p: p["rendered"]), "").alias("text"))
