"""Format conversations for training and read formatted text back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import append_columns
from encore.llm.chat_template import compile_template, unescape, unescape_line

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"

TURN_TEMPLATE = (
    "{% for m in messages %}<|im_start|>{{ m.role | escape_line }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE, conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``(conversation, formatted string, loss_spans array<struct<start,stop>>)``.

    One row per conversation, with its rows in the order of ``turn`` (null
    first; equal turns by role and text, repeated rows kept).  Null roles and
    texts are empty.  ``loss_spans`` are the code points that the template
    marks for learning.  Rows without a conversation id form one conversation.
    """
    part = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))
    whole = turns.groupBy(conversation).agg(F.sort_array(F.collect_list(part)).alias("_turns"))

    def start():
        render = compile_template(template)

        def compute(conversations):
            done = [render(messages=m) for m in conversations.to_pylist()]
            return [t for t, _ in done], [[{"start": a, "stop": b} for a, b in s] for _, s in done]
        return compute

    return append_columns(whole, ["_turns"], "formatted string, "
                          "loss_spans array<struct<start:long,stop:long>>", start).drop("_turns")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn of a text that ``TURN_TEMPLATE`` made."""
    turns = []
    for block in formatted.split(TURN_START)[1:]:
        role, _, text = block.removesuffix(TURN_END).partition("\n")
        turns.append((unescape_line(role), unescape(text)))
    return turns


def read_back(formatted: DataFrame) -> DataFrame:
    """Formatted conversations plus ``turns array<struct<role,text>>`` and ``learned string``.

    Both come from the formatted text alone; ``learned`` is what the loss
    spans cover, unescaped.
    """
    def start():
        def compute(texts, spans):
            turns, learned = [], []
            for text, marked in zip(texts.to_pylist(), spans.to_pylist()):
                turns.append([{"role": r, "text": t} for r, t in read_turns(text)])
                learned.append("".join(unescape(text[s["start"]:s["stop"]]) for s in marked))
            return turns, learned
        return compute

    return append_columns(formatted, ["formatted", "loss_spans"],
                          "turns array<struct<role:string,text:string>>, learned string", start)
