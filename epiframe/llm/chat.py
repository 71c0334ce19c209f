"""Chat formatting: conversations that start alike share their first tokens in a prefix tree."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from epiframe.llm.common import map_batches, partitions, running_total, stored


@dataclass(frozen=True)
class Template:
    """Marks around each turn, and the control strings that texts may not contain as such.

    A control string inside a role or text gets a backslash after its first
    character, one more if it already had some, so reading back restores it.
    """

    turn: str = "<s>"
    body: str = "[INST]"
    end: str = "</s>"
    control: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def _pattern(self, escaped: str) -> re.Pattern:
        each = sorted({self.turn, self.body, self.end, *self.control}, key=lambda c: (-len(c), c))
        return re.compile("|".join(f"(?<={re.escape(c[0])}){escaped}(?={re.escape(c[1:])})" for c in each))

    def escape(self, text: str) -> str:
        return self._pattern(r"\\*").sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._pattern(r"\\+").sub(lambda m: m[0][1:], text)

    def format(self, role: str, text: str) -> tuple[str, int]:
        """The formatted turn and where its text starts."""
        head = f"{self.turn}{self.escape(role)}{self.body}"
        return f"{head}{self.escape(text)}{self.end}", len(head)

    def parse(self, formatted: str) -> Iterable[tuple[str, str]]:
        """Roles and texts of formatted turns in a row."""
        for part in formatted.split(self.end)[:-1]:
            role, text = part[len(self.turn):].split(self.body)
            yield self.unescape(role), self.unescape(text)


_TURN = "struct<node:binary,text:string,size:bigint,loss_from:bigint,loss_to:bigint>"


@dataclass(frozen=True)
class ChatTree:
    """The formatted corpus.

    ``branches``: a row per distinct conversation in depth-first order with
    the tokens it adds: branch, start (place of its first token among all
    tokens), position (position id of that token, which counts the tokens
    before it in its own conversation), text, loss (spans of ``text`` to train
    on) and ancestors (branch, start, end of every interval of earlier tokens
    that the new tokens attend to, besides those before them in the branch).
    ``conversations``: conv_id and the branch that completes it.
    """

    branches: DataFrame
    conversations: DataFrame


def format_conversations(turns: DataFrame, template: Template = Template()) -> ChatTree:
    """Format conversations and merge those that share their first turns.

    Tokens are characters, so any tokenizer can follow. Every turn is named by
    the turns up to it; sorting conversations by these names puts each right
    behind those it shares most with, which is the depth-first order of the
    tree. A turn's tokens are emitted with the first conversation that has it.

    Rows of a conversation are ordered by turn, then role and text, null
    first; repeated rows are turns of their own. Null roles and texts are
    empty. Rows without a conv_id are left out.
    """
    gathered = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                 F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def render(batch: pa.RecordBatch) -> dict[str, object]:
        paths, nodes = [], []
        for rows in batch.column("turns").to_pylist():
            name, path, out = b"", [], []
            for row in rows:
                text, at = template.format(row["role"], row["text"])
                name = hashlib.blake2b(name + text.encode("utf-8"), digest_size=16).digest()
                trained = row["role"] == "assistant"
                path.append(name)
                out.append({"node": name, "text": text, "size": len(text), "loss_from": at if trained else None,
                            "loss_to": len(text) - len(template.end) if trained else None})
            paths.append(b"".join(path))
            nodes.append(out)
        kind = pa.list_(pa.struct([("node", pa.binary()), ("text", pa.string()), ("size", pa.int64()),
                                   ("loss_from", pa.int64()), ("loss_to", pa.int64())]))
        return {"conv_id": batch.column("conv_id"), "leaf": pa.array([p[-16:] for p in paths], pa.binary()),
                "path": pa.array(paths, pa.binary()), "nodes": pa.array(nodes, kind)}

    rendered = stored(map_batches(gathered, f"conv_id long, leaf binary, path binary, nodes array<{_TURN}>", render),
                      "chat-rendered")
    # Whole copies of a conversation are one branch.
    branches = stored(rendered.groupBy("leaf").agg(F.first("path").alias("path"), F.first("nodes").alias("nodes"))
                      .repartitionByRange(partitions(turns), "path").sortWithinPartitions("path")
                      .withColumn("branch", F.monotonically_increasing_id()), "chat-branches")

    steps = branches.select("branch", F.posexplode("nodes").alias("depth", "turn")).select(
        "branch", "depth", "turn.node", "turn.size")
    owners = steps.groupBy("node").agg(F.min("branch").alias("owner"), F.first("depth").alias("depth"),
                                       F.first("size").alias("size"))
    placed = running_total(owners, ["owner", "depth"], "size", "start", "chat-places")
    spans = (steps.select("branch", "node").join(placed, "node").groupBy("branch", "owner")
             .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("size")).alias("end"),
                  F.min("depth").alias("depth")))
    own = F.col("owner") == F.col("branch")
    layout = spans.groupBy("branch").agg(
        F.max(F.when(own, F.col("start"))).alias("start"), F.max(F.when(own, F.col("depth"))).alias("depth"),
        F.sort_array(F.collect_list(F.when(~own, F.struct("start", "end", F.col("owner").alias("branch")))))
        .alias("before"))
    new = F.slice("nodes", F.col("depth") + 1, F.size("nodes"))
    sizes = F.transform(new, lambda t: t.size)
    offset = lambda i: F.aggregate(F.slice(sizes, 1, i), F.lit(0).cast("long"), lambda a, x: a + x)
    return ChatTree(
        branches=branches.join(layout, "branch").select(
            "branch", "start",
            F.aggregate("before", F.lit(0).cast("long"), lambda a, s: a + s.end - s.start).alias("position"),
            F.array_join(F.transform(new, lambda t: t.text), "").alias("text"),
            F.filter(F.transform(new, lambda t, i: F.struct((offset(i) + t.loss_from).alias("from"),
                                                            (offset(i) + t.loss_to).alias("to"))),
                     lambda s: s["from"].isNotNull()).alias("loss"),
            F.transform("before", lambda s: F.struct(s.branch.alias("branch"), s.start.alias("start"),
                                                     s.end.alias("end"))).alias("ancestors")),
        conversations=rendered.join(branches.select("leaf", "branch"), "leaf").select("conv_id", "branch"))


def read_conversations(tree: ChatTree, template: Template = Template()) -> DataFrame:
    """Read every conversation back from the tree and sum it up.

    Returns conv_id, n_turns, turns_sha256 (over role, newline, text, newline
    of each turn), loss_chars and loss_sha256 (over the text under the loss
    mask) and formatted_chars.
    """
    branches = stored(tree.branches, "chat-tree")
    size = F.length("text").cast("long")
    parts = (branches.select("branch", F.explode("ancestors").alias("part"))
             .select("branch", F.col("part.branch").alias("owner"), "part.start", "part.end")
             .union(branches.select("branch", "branch", "start", F.col("start") + size)))
    texts = branches.select(F.col("branch").alias("owner"), F.col("start").alias("owner_start"), "text", "loss")
    pieces = (parts.join(texts, "owner").withColumn("at", F.col("start") - F.col("owner_start"))
              .withColumn("until", F.col("end") - F.col("owner_start"))
              .select("branch", F.struct(
                  "start", F.expr("substring(text, int(at) + 1, int(until - at))").alias("text"),
                  F.transform(F.filter("loss", lambda s: (s["from"] >= F.col("at")) & (s["to"] <= F.col("until"))),
                              lambda s: F.struct((s["from"] - F.col("at")).alias("from"),
                                                 (s["to"] - F.col("at")).alias("to"))).alias("loss")).alias("piece"))
              .groupBy("branch").agg(F.sort_array(F.collect_list("piece")).alias("pieces")))

    def sum_up(batch: pa.RecordBatch) -> dict[str, object]:
        out: dict[str, list] = {c: [] for c in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                                "formatted_chars")}
        for row in batch.column("pieces").to_pylist():
            turns = list(template.parse("".join(p["text"] for p in row)))
            trained = "".join(template.unescape(p["text"][s["from"]:s["to"]]) for p in row for s in p["loss"])
            out["n_turns"].append(len(turns))
            out["turns_sha256"].append(hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest())
            out["loss_chars"].append(len(trained))
            out["loss_sha256"].append(hashlib.sha256(trained.encode()).hexdigest())
            out["formatted_chars"].append(sum(len(p["text"]) for p in row))
        return {"branch": batch.column("branch"), **{c: pa.array(v) for c, v in out.items()}}

    read = map_batches(pieces, "branch long, n_turns long, turns_sha256 string, loss_chars long, "
                               "loss_sha256 string, formatted_chars long", sum_up)
    return tree.conversations.join(read, "branch").select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
