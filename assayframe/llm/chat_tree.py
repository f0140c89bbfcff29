"""Formatting conversations as prefix trees of shared turns.

Conversations that begin with the same turns share those turns' tokens.  A tree has
one node per distinct beginning and is written depth first as one token sequence.
Each node carries the position of its first token within its conversation and the
intervals of the sequence that it attends to: its ancestors and itself.  Training
on a tree gives every conversation the loss it would have alone.

A beginning belongs to the smallest conversation that has it.  What a conversation
owns is its tail and stands in one piece, so a node needs one interval per branch
above it, and depth-first order is the order of the branches taken.

Template: ``<s>text</s>`` for the assistant and ``[INST]role``, a line end,
``text[/INST]`` for others.  Marks inside texts get a tilde after their first
character, one more than they had, which reading takes away.  Only assistant texts
are under the loss mask.

Defined cases: turns are ordered by number, NULL first, then role and text; a NULL
text or role is empty; turns with NULL ``conv_id`` belong to no conversation and
are left out; repeated rows are turns of their own; an empty table gives
empty results; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.functions.ranking import running_sum_within
from assayframe.session import work_dir

ASSISTANT = "assistant"
_MARK = re.compile(r"([<\[])(~*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])~(~*)(/?s>|/?INST\])")


class ChatTree(NamedTuple):
    """``nodes(node, tree, start, position, ids, loss_from, loss_to, attention)`` and
    ``turns(conv_id, step, node)``, which tells the nodes of every conversation."""

    nodes: DataFrame
    turns: DataFrame


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the text, the escaped text, and what stands after it."""
    escaped = _MARK.sub(r"\1~\2\3", text)
    return ("<s>", escaped, "</s>") if role == ASSISTANT else (f"[INST]{quote(role)}\n", escaped, "[/INST]")


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    if formatted.startswith("<s>"):
        role, text = ASSISTANT, formatted[len("<s>"):-len("</s>")]
    else:
        role, _, text = formatted[len("[INST]"):-len("[/INST]")].partition("\n")
    return unquote(role), _ESCAPED.sub(r"\1\2\3", text)


def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Whole conversations in one task each, row after row, so that none has to fit into memory."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _tokenised(turns: DataFrame, definition: str) -> DataFrame:
    """Turns with their step, their token ids and the hash of the conversation up to them."""
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, current, step, node = _tokenizer(definition), None, 0, b""
        for batch in batches:
            parts = [format_turn(role, text) for role, text in zip(batch["role"], batch["text"], strict=True)]
            encoded = [e.ids for e in tokenizer.encode_batch_fast([p for turn in parts for p in turn], add_special_tokens=False)]
            rows = []
            for n, (conversation, role) in enumerate(zip(batch["conv_id"], batch["role"], strict=True)):
                if conversation != current:
                    current, step, node = conversation, 0, b""
                before, text, after = encoded[3 * n:3 * n + 3]
                node = hashlib.blake2b(node + "".join(parts[n]).encode(), digest_size=16).digest()
                end = len(before) + len(text) * (role == ASSISTANT)
                rows.append((conversation, step, node, before + text + after, len(before), end))
                step += 1
            yield pd.DataFrame(rows, columns=["conv_id", "step", "node", "ids", "loss_from", "loss_to"])

    filled = turns.filter(F.col("conv_id").isNotNull()).select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return _in_order(filled, "turn", "role", "text").mapInPandas(
        run, "conv_id long, step int, node binary, ids array<int>, loss_from int, loss_to int")


def _branches(owned: DataFrame) -> DataFrame:
    """For every node, from its owner's turns: tree, branches taken, position, and tokens used above."""
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, runs, position = None, [], 0
        for batch in batches:
            rows = []
            for conversation, step, node, owner, length in batch.itertuples(index=False, name=None):
                if conversation != current:
                    current, runs, position = conversation, [], 0
                if not runs or runs[-1][1] != owner:
                    runs.append([step, owner, 0])
                if owner == conversation:
                    rows.append((conversation, step, node, runs[0][1], [{"back": -s, "owner": o} for s, o, _ in runs], position, length,
                                 [{"owner": o, "used": used} for _, o, used in runs[:-1]] if step == runs[-1][0] else None))
                runs[-1][2] += length
                position += length
            yield pd.DataFrame(rows, columns=["conv_id", "step", "node", "tree", "path", "position", "length", "above"])

    return _in_order(owned.select("conv_id", "step", "node", "owner", "length"), "step").mapInPandas(
        run, "conv_id long, step int, node binary, tree long, path array<struct<back int, owner long>>, "
             "position long, length long, above array<struct<owner long, used long>>")


def merge_conversations(turns: DataFrame, tokenizer_file: str) -> ChatTree:
    """Prefix trees of ``turns(conv_id, turn, role, text)``, tokenised by a byte-level tokeniser."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    spark = turns.sparkSession
    path = work_dir(spark, "chat", uuid.uuid4().hex)
    _tokenised(turns, definition).write.parquet(path)
    tokenised = spark.read.parquet(path)
    owners = tokenised.groupBy("node").agg(F.min("conv_id").alias("owner"))
    nodes = _branches(tokenised.withColumn("length", F.size("ids").cast("long")).join(owners, "node"))
    placed = running_sum_within(nodes, ["tree"], ["path", "step"], "length", "start").checkpoint()
    tails = placed.filter("above is not null").select(F.col("conv_id").alias("owner"), F.col("start").alias("tail"))
    above = (placed.filter("above is not null").select("conv_id", F.explode("above").alias("a")).select("conv_id", "a.*")
             .join(tails, "owner").groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct(F.col("tail").alias("from"), (F.col("tail") + F.col("used")).alias("to")))).alias("intervals")))
    own = F.struct(F.col("tail").alias("from"), (F.col("start") + F.col("length")).alias("to"))
    attention = F.concat(F.coalesce("intervals", F.array().cast("array<struct<from:bigint,to:bigint>>")), F.array(own))
    found = (placed.join(tails.withColumnRenamed("owner", "conv_id"), "conv_id").join(above, "conv_id", "left")
             .select("conv_id", "step", "node", "tree", "start", "position", attention.alias("attention"))
             .join(tokenised.drop("node"), ["conv_id", "step"])
             .select("node", "tree", "start", "position", "ids", "loss_from", "loss_to", "attention"))
    return ChatTree(found, tokenised.select("conv_id", "step", "node"))


def read_conversations(tree: ChatTree, tokenizer_file: str) -> DataFrame:
    """``(conv_id, step, role, text, loss_text, formatted_chars)``, decoded from the tree's token ids."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition)
        for batch in batches:
            formatted = tokenizer.decode_batch([ids.tolist() for ids in batch["ids"]], skip_special_tokens=False)
            masked = tokenizer.decode_batch([ids[a:b].tolist() for ids, a, b in zip(
                batch["ids"], batch["loss_from"], batch["loss_to"], strict=True)], skip_special_tokens=False)
            turns = [read_turn(f) for f in formatted]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "step": batch["step"], "role": [r for r, _ in turns],
                                "text": [t for _, t in turns], "loss_text": [_ESCAPED.sub(r"\1\2\3", m) for m in masked],
                                "formatted_chars": [len(f) for f in formatted]})

    return tree.turns.join(tree.nodes.select("node", "ids", "loss_from", "loss_to"), "node").mapInPandas(
        run, "conv_id long, step int, role string, text string, loss_text string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and checksums per conversation of the rows of :func:`read_conversations`.

    A conversation is hashed turn by turn and never held as a whole.
    """
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, done = None, []
        for batch in batches:
            for conversation, role, text, loss, chars in batch.itertuples(index=False, name=None):
                if current is None or conversation != current[0]:
                    if current:
                        done.append(current)
                    current = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(loss)
                current[4].update(loss.encode())
                current[5] += chars
            yield _digests(done)
            done = []
        yield _digests([current] if current else [])

    ordered = _in_order(turns, "step").select("conv_id", "role", "text", "loss_text", "formatted_chars")
    return ordered.mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digests(done: list[list]) -> pd.DataFrame:
    rows = [(c, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars) for c, n, turns, loss_chars, loss, chars in done]
    return pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
