"""Formats conversations as one prefix tree, so that shared beginnings are trained on once.

A turn is written as

    <|im_start|>role
    text<|im_end|>

with a line feed after it.  Conversations that begin with the same turns share these turns'
nodes.  Nodes are laid out depth first in one long sequence.  Each node carries the position
its first token has in its conversations, and the intervals of the sequence that its tokens
may attend to: its ancestors and itself.  A token is one code point of the formatted text.

A control string inside a role or text gets a backslash after its `<`; one more is added to
those already there, so that removing one from each restores the text.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from colloscope.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Keep control strings in a text from being read as such."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


class ChatTree(NamedTuple):
    """segments: one row for each node of the tree; turns: the node of each turn of each conversation."""

    segments: DataFrame
    turns: DataFrame


@F.arrow_udf(ArrayType(StringType()))
def _prefix_ids(turns: pa.Array) -> pa.Array:
    """For each turn of a conversation a hash of all turns up to it."""
    found = []
    for conversation in turns.to_pylist():
        prefix, ids = hashlib.sha256(), []
        for turn in conversation:
            data = turn.encode()
            prefix.update(len(data).to_bytes(8, "little") + data)
            ids.append(prefix.hexdigest()[:32])
        found.append(ids)
    return pa.array(found, pa.list_(pa.string()))


def format_chats(conversations: DataFrame) -> ChatTree:
    """Merge `conversations` (conv_id, turn, role, text) into one tree of formatted turns.

    Turns follow their number, then role and text where numbers repeat; repeated rows are
    turns of their own.  Null roles and texts count as empty; rows with a null conv_id form
    one conversation.  Other columns are ignored, and an empty table gives an empty tree.
    A conversation must fit into one task; equal ones share all their nodes.

    segments: node_id, parent_id (null for a first turn), start and length in the sequence,
    position (tokens before it in its conversations), text, loss_start and loss_length (the
    part of its text that is trained on, an assistant's words), attends (the intervals, as
    start and end, from the first turn to the node itself; adjoining ones are merged).
    turns: conv_id, place (from 0), node_id.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    # A line feed ends the role, so one within it is written as a control string of its own.
    shown_role = F.replace(escape(role), F.lit("\n"), F.lit("<|lf|>"))
    segment = F.concat(F.lit(START), shown_role, F.lit("\n"), escape(text), F.lit(END))
    trained = role == TRAINED_ROLE
    turn = F.struct(F.col("turn"), role.alias("role"), text.alias("plain"), segment.alias("text"),
                    F.when(trained, len(START) + F.length(shown_role) + 1).otherwise(0).alias("loss_start"),
                    F.when(trained, F.length(escape(text))).otherwise(0).alias("loss_length"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    chats = stored(chats.select("conv_id", F.transform("turns", lambda t: t.dropFields("turn", "role", "plain")).alias("turns"))
                   .withColumn("path", _prefix_ids(F.transform("turns", lambda t: t["text"]))), "chats")
    return ChatTree(_segments(_lay_out(chats)), chats.select("conv_id", F.posexplode("path").alias("place", "node_id")))


def _lay_out(chats: DataFrame) -> DataFrame:
    """The distinct conversations in order of their paths, which is depth-first order.

    `shared` is the number of turns that a conversation has in common with the one before it;
    the others are its own nodes, which begin at `first` in the sequence.
    """
    leaf = F.element_at("path", -1).alias("leaf")
    distinct = chats.select(leaf, "path", "turns").dropDuplicates(["leaf"])
    parts = stored(distinct.repartitionByRange("path").withColumn("part", F.spark_partition_id()), "chat-paths")
    # One row for each partition: few enough for one task.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = parts.groupBy("part").agg(F.max("path").alias("last")).select("part", F.max("last").over(earlier).alias("last"))
    in_order = Window.partitionBy("part").orderBy("path")
    before = F.coalesce(F.lag("path").over(in_order), "last", F.array().cast("array<string>"))
    same = F.filter(F.zip_with(before, "path", lambda a, b: a.eqNullSafe(b)), lambda equal: equal)
    marked = parts.join(F.broadcast(last), "part").withColumn("shared", F.size(same)).drop("last")
    own = F.slice("turns", F.col("shared") + 1, F.size("turns"))
    marked = stored(marked.withColumn("own_length", F.aggregate(own, F.lit(0).cast("long"), lambda n, t: n + F.length(t["text"]))), "chat-order")
    offsets = marked.groupBy("part").agg(F.sum("own_length").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    running = F.sum("own_length").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (marked.join(F.broadcast(offsets), "part")
            .withColumn("first", F.col("offset") + running - F.col("own_length")).drop("part", "offset", "own_length"))


def _segments(laid_out: DataFrame) -> DataFrame:
    """One row for each node, from the first conversation that has it."""
    along = Window.partitionBy("leaf").orderBy("place")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = laid_out.select("leaf", "shared", "first", F.posexplode(F.arrays_zip("path", "turns")).alias("place", "at")).select(
        "leaf", "shared", "first", "place", F.col("at.path").alias("node_id"), "at.turns.*")
    turns = turns.withColumn("length", F.length("text").cast("long"))
    turns = turns.withColumns({"position": F.sum("length").over(so_far) - F.col("length"), "parent_id": F.lag("node_id").over(along)})
    is_own = F.col("place") >= F.col("shared")
    own_from = F.min(F.when(is_own, F.col("position"))).over(Window.partitionBy("leaf"))
    turns = stored(turns.withColumn("start", F.when(is_own, F.col("first") + F.col("position") - own_from)).drop("first"), "chat-turns")
    nodes = turns.where("start is not null").drop("leaf", "shared", "place")

    # Where a turn does not follow its parent in the sequence, a new interval begins.
    starts = nodes.select("node_id", "start", (F.col("start") + F.col("length")).alias("end"))
    placed = turns.select("leaf", "shared", "place", "node_id").join(starts, "node_id")
    placed = placed.withColumn("end_before", F.lag("end").over(along))
    breaks = F.col("end_before").isNull() | (F.col("start") != F.col("end_before"))
    placed = placed.withColumn("interval", F.last(F.when(breaks, F.col("start")), ignorenulls=True).over(so_far))
    closed = F.when(breaks & F.col("end_before").isNotNull(), F.struct(F.col("interval_before").alias("start"), F.col("end_before").alias("end")))
    placed = placed.withColumn("interval_before", F.lag("interval").over(along)).withColumn("closed", F.collect_list(closed).over(so_far))
    attends = placed.where(is_own).select(
        "node_id", F.concat("closed", F.array(F.struct(F.col("interval").alias("start"), "end"))).alias("attends"))
    return nodes.join(attends, "node_id").select(
        "node_id", "parent_id", "start", "length", "position", "text", "loss_start", "loss_length", "attends")


def read_back(tree: ChatTree) -> DataFrame:
    """Each conversation's turns as they stand in the tree.

    Returns conv_id and turns, an array in order of place, role, text, trained (whether the text
    is under the loss) and length (in tokens).  A null conv_id stays null.
    """
    body = F.substring("text", F.lit(len(START) + 1), F.col("length").cast("int") - len(START) - len(END))
    cut = F.instr(body, "\n")
    loss = F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))
    read = tree.segments.select(
        "node_id", "length", unescape(F.replace(F.substring(body, F.lit(1), cut - 1), F.lit("<|lf|>"), F.lit("\n"))).alias("role"),
        unescape(F.when(F.col("loss_start") > 0, loss).otherwise(F.substring(body, cut + 1, F.length(body)))).alias("text"),
        (F.col("loss_start") > 0).alias("trained"))
    return (tree.turns.join(read, "node_id").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("place", "role", "text", "trained", "length"))).alias("turns")))
