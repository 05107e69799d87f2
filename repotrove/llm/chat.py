"""Turn a log of chat events into formatted training conversations.

The log records what happened while people chatted: messages were opened, streamed piece by piece,
edited, and generated again.  Folding the log gives the final messages; each is then rendered with a
template that marks turns, so that a text can never pretend to be a turn of its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The template: <s>[INST] user text [/INST], then assistant text</s>; any other role is written out
# as <s>[TURN] role [TEXT] text [/TURN].
CONTROL = r"(?:s>|INST\]|TURN\]|TEXT\])"
TURN = re.compile(
    r"<s>\[INST\] (?P<user>.*) \[/INST\]|<s>\[TURN\] (?P<role>.*) \[TEXT\] (?P<other>.*) \[/TURN\]|(?P<assistant>.*)</s>", re.S)


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages (conv_id, turn, role, text) of a log of events.

    ``events`` has conv_id, seq (order within the conversation), turn (the message's number), kind,
    role and text.  ``delta`` appends its text, ``edit`` replaces all text so far, ``regenerate``
    empties the message and removes the later messages that had been opened by then.  Any other kind
    only opens the message.  A message's role is the first one logged for it; null roles and texts
    count as empty.  Events without a ``seq`` come before all others, in order of their texts.  A
    repeated ``delta`` row appends twice.  Extra columns are ignored.
    """
    events = events.withColumn("seq", F.coalesce("seq", F.lit(-(1 << 63))))
    message = Window.partitionBy("conv_id", "turn")
    resets = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).over(message)
    is_text = F.col("kind").isin("delta", "edit") & (F.col("seq") >= F.coalesce("_reset", "seq"))
    piece = F.when(is_text, F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))
    messages = (
        events.select("conv_id", "turn", "seq", "kind", "role", "text").withColumn("_reset", resets)
        .groupBy("conv_id", "turn").agg(
            F.coalesce(F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
            F.array_join(F.transform(F.array_sort(F.collect_list(piece)), lambda p: p["text"]), "").alias("text"),
            F.min("seq").alias("_opened"),
            F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("_regenerated"))
    )
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    return (
        messages.withColumn("_cut", F.max("_regenerated").over(earlier))
        .where("_cut is null or _opened > _cut").select("conv_id", "turn", "role", "text")
    )


def escape(text: str) -> Column:
    """The text with a backslash inside every control string; one more if there are some already."""
    return F.regexp_replace(text, rf"([<\[])(\\*/?{CONTROL})", r"$1\\$2")


def unescape(text: str) -> str:
    return re.sub(rf"([<\[])\\(\\*/?{CONTROL})", r"\1\2", text)


def render(messages: DataFrame) -> DataFrame:
    """One row per message: conv_id, turn, formatted, loss_start, loss_end.

    A conversation's training text is its ``formatted`` values in order of ``turn``.  The loss covers
    the characters from ``loss_start`` to before ``loss_end``: the texts of assistants, without marks.
    """
    text, role = escape("text"), F.col("role")
    formatted = (
        F.when(role == "user", F.concat(F.lit("<s>[INST] "), text, F.lit(" [/INST]")))
        .when(role == "assistant", F.concat(text, F.lit("</s>")))
        .otherwise(F.concat(F.lit("<s>[TURN] "), escape("role"), F.lit(" [TEXT] "), text, F.lit(" [/TURN]")))
    )
    trained = F.when(role == "assistant", F.length(text)).otherwise(0)
    return messages.select("conv_id", "turn", formatted.alias("formatted"), F.lit(0).alias("loss_start"), trained.alias("loss_end"))


def read_back(formatted: str) -> tuple[str, str]:
    """The role and text that a rendered message was made from."""
    found = TURN.fullmatch(formatted)
    for role in ("user", "assistant"):
        if found[role] is not None:
            return role, unescape(found[role])
    return unescape(found["role"]), unescape(found["other"])


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """One row per conversation: what its rendered messages say when they are read back.

    n_turns, turns_sha256 (role, line feed, text, line feed for each turn), loss_chars and loss_sha256
    (all text under the loss), formatted_chars.  Messages are streamed in order, so a conversation of
    any length needs no more memory than a batch of messages.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, turns = None, 0
        result = lambda: pd.DataFrame(
            [(conv, turns, all_text.hexdigest(), loss_chars, loss.hexdigest(), chars)],
            columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
        for batch in batches:
            done = []
            for conv_id, text, start, end in zip(batch["conv_id"], batch["formatted"], batch["loss_start"], batch["loss_end"]):
                if conv_id != conv or not turns:
                    if turns:
                        done.append(result())
                    conv, turns, loss_chars, chars = conv_id, 0, 0, 0
                    all_text, loss = hashlib.sha256(), hashlib.sha256()
                role, said = read_back(text)
                trained = unescape(text[start:end])
                turns, loss_chars, chars = turns + 1, loss_chars + len(trained), chars + len(text)
                all_text.update(f"{role}\n{said}\n".encode())
                loss.update(trained.encode())
            if done:
                yield pd.concat(done)
        if turns:
            yield result()

    in_order = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    # keys pass Python as text, since a column with nulls would turn whole numbers into floats
    return in_order.withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(
        run, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ).withColumn("conv_id", F.col("conv_id").cast(rendered.schema["conv_id"].dataType))


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold a log of chat events, render the messages and summarise each formatted conversation."""
    return conversation_digests(render(fold_events(events)))
