"""Conversations as training text, with the spans a model should learn, and back."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from bazaar.llm.templates import compile_template

TEMPLATE = (
    "{% for message in messages %}"
    "{{ '<|im_start|>' }}{{ message.role | line | escape }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}"
    "<|im_end|>\n"
    "{% endfor %}"
)
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str | None) -> str:
    r"""The text without control strings: <| becomes <\|, and <\| becomes <\\|, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text or "")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def one_line(text: str | None) -> str:
    return (text or "").replace("\\", "\\\\").replace("\n", "\\n")


def many_lines(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS = {"escape": escape, "line": one_line}


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """conv_id, formatted text and learn, the (start, end) character spans to learn.

    `turns` has conv_id, turn, role and text; rows are ordered by turn, then role and
    text, nulls first, and repeated rows stay. A null role or text is an empty one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template, FILTERS)
        for batch in batches:
            done = [render(messages=[{"role": m["role"], "text": m["text"]} for m in messages]) for messages in batch["messages"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "formatted": [d[0] for d in done],
                                "learn": [[{"start": a, "end": b} for a, b in d[1]] for d in done]})

    message = F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    return grouped.mapInPandas(run, "conv_id long, formatted string, learn array<struct<start: int, end: int>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """conv_id, messages (role and text in order) and learned, the texts under the learn
    spans, all read from the output of `format_conversations` with its own template."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "conv_id": batch["conv_id"],
                "formatted_chars": batch["formatted"].str.len(),
                "messages": [[{"role": many_lines(unescape(r)), "text": unescape(t)} for r, t in _TURN.findall(text)] for text in batch["formatted"]],
                "learned": [[unescape(text[s["start"] : s["end"]]) for s in spans] for text, spans in zip(batch["formatted"], batch["learn"])]})

    return formatted.mapInPandas(run, "conv_id long, formatted_chars long, messages array<struct<role: string, text: string>>, learned array<string>")
