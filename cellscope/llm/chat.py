"""Chat conversations as training examples, one for each reply.

Every assistant turn becomes an example of its own: all turns before it are context, and only the
reply is trained on. Turns after the last reply make one more example without anything to learn,
so that no turn is lost.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Strings that chat templates and tokenizers read as control signs.
CONTROL = r"\|[a-z_]*\||/?s>|/?INST\]|<SYS>>|</SYS>>"
_escape = re.compile(rf"([<\[])(\\*)(?={CONTROL})")
_unescape = re.compile(rf"([<\[])\\(\\*)(?={CONTROL})")


def escape(text: str) -> str:
    """Put a backslash into every control string, behind its first character."""
    return _escape.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _unescape.sub(r"\1\2", text)


def examples(turns: list[tuple[str, str]]) -> list[tuple[str, int, int]]:
    """The examples of one conversation: text, and from where to where it is trained on."""
    out, text, open_turns = [], "", False
    for role, said in turns:
        head, said = f"{TURN}{escape(role)}{TEXT}", escape(said)
        text += head + said + END
        open_turns = role != "assistant"
        if not open_turns:
            out.append((text, len(text) - len(END) - len(said), len(text) - len(END)))
    return out + [(text, 0, 0)] * open_turns


def turns_of(text: str) -> list[tuple[str, str]]:
    """Read the turns back from an example's text."""
    return [tuple(map(unescape, part.removesuffix(END).split(TEXT))) for part in text.split(TURN)[1:]]


def format_conversations(conversations: DataFrame) -> DataFrame:
    """All examples of all conversations: conv_id, example (from 0), text, loss_start and loss_end
    (the code points of ``text`` to train on; equal where there is no reply).

    Takes conv_id, turn, role and text. Rows are ordered by turn (null first), then role and text.
    A null role or text is empty; rows without conv_id are one conversation; repeated rows are
    turns of their own; an empty table gives no examples."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def form(batches):
        for batch in batches:
            for conv, turns in zip(batch.column("conv_id"), batch.column("turns")):
                made = examples([(t["role"], t["text"]) for t in turns.as_py()])
                columns = [pa.array([conv.as_py()] * len(made), pa.int64()), pa.array(range(len(made)), pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c, t) for c, t in zip(zip(*made), (pa.string(), pa.int64(), pa.int64())))], names=["conv_id", "example", "text", "loss_start", "loss_end"])

    return whole.mapInArrow(form, "conv_id long, example long, text string, loss_start long, loss_end long")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text: the number and digest
    of its turns, the length and digest of what is trained on, and the length of all its examples."""
    whole = formatted.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("example", "text", "loss_start", "loss_end"))).alias("examples"))

    def digest(batches):
        sha = lambda s: hashlib.sha256(s.encode("utf-8", "replace")).hexdigest()
        for batch in batches:
            rows = []
            for conv, made in zip(batch.column("conv_id").to_pylist(), batch.column("examples")):
                made = made.as_py()
                turns = turns_of(made[-1]["text"])  # the last example has every turn
                loss = "".join(unescape(e["text"][e["loss_start"] : e["loss_end"]]) for e in made)
                rows.append((conv, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss), sum(len(e["text"]) for e in made)))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return whole.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
