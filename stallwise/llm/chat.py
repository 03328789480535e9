"""Format conversations as training text with a loss mask by sorting turns and rendering them with a compiled template.

Conversations of any length are processed in parts of bounded size, and nearly all fit in one part. For longer ones,
concatenating the parts in `first_turn` order gives the full text.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from stallwise.llm.chat_template import ChatTemplate, Turn, unescape
from stallwise.llm.frames import (
    compute_hot_key_threshold,
    text_or_empty,
    with_source_partition,
)
from stallwise.llm.tasks import make_batch_udf, slices
from stallwise.operators.ranking import with_running_totals
from stallwise.session import pin

INSTRUCT_TEMPLATE_SOURCE = """
{{- bos -}}
{%- for message in messages -%}
    {%- if message.role == 'user' -%}
        [INST] {{ message.text }} [/INST]
    {%- elif message.role == 'assistant' -%}
        [ANSWER]{% generation %}{{ message.text }}{% endgeneration %}{{ eos }}
    {%- else -%}
        [ROLE]{{ message.role }}[/ROLE]{{ message.text }}[/TURN]
    {%- endif -%}
{%- endfor -%}
{%- if add_generation_prompt %}[ANSWER]{% endif -%}
"""
INSTRUCT_CONTROL_TOKENS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[ANSWER]",
    "[ROLE]",
    "[/ROLE]",
    "[/TURN]",
)
_INSTRUCT_TURN_PATTERN = re.compile(
    r"\[INST] (?P<user>.*?) \[/INST]|\[ANSWER](?P<assistant>.*?)</s>"
    r"|\[ROLE](?P<role>.*?)\[/ROLE](?P<other>.*?)\[/TURN]",
    re.DOTALL,
)
# Approximate size of a turn excluding its role and text, so that empty turns also count towards the part size.
_TURN_OVERHEAD_CHARS = 32
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_SUMMARY_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def build_instruct_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Build the default template, whose loss mask covers only the text of assistant messages."""
    settings = {
        "bos": "<s>",
        "eos": "</s>",
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatTemplate(INSTRUCT_TEMPLATE_SOURCE, INSTRUCT_CONTROL_TOKENS, **settings)


def _with_conversation_totals(turns_df: DataFrame, min_hot_turns: int) -> DataFrame:
    """Add running and total `turns` and `chars` per conversation. Hot keys are sorted across tasks to avoid skew."""
    order_by = [F.asc_nulls_last("turn"), F.col("role"), F.xxhash64("text")]
    measures = ["turns", "chars"]
    hot_threshold = max(compute_hot_key_threshold(turns_df.count()), min_hot_turns)
    hot_keys_df = F.broadcast(
        pin(
            turns_df.groupBy("conversation")
            .count()
            .where(F.col("count") > hot_threshold)
        )
    )
    sized_df = turns_df.withColumns(
        {
            "turns": F.lit(1),
            "chars": F.length("role") + F.length("text") + _TURN_OVERHEAD_CHARS,
        }
    )
    window = Window.partitionBy("conversation").orderBy(*order_by)
    frame_ends = {"running": Window.currentRow, "total": Window.unboundedFollowing}
    sum_cols = {
        f"{prefix}_{measure}": F.sum(measure).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )
        for prefix, end in frame_ends.items()
        for measure in measures
    }
    if not hot_keys_df.count():
        return sized_df.withColumns(sum_cols)
    hot_turns_df = with_source_partition(
        sized_df.join(hot_keys_df, "conversation", "semi")
    )
    hot_totals_df = with_running_totals(
        hot_turns_df, measures, [*order_by, F.col("origin")], by=["conversation"]
    ).drop("origin")
    return (
        sized_df.join(hot_keys_df, "conversation", "anti")
        .withColumns(sum_cols)
        .unionByName(hot_totals_df)
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate,
    part_chars: int = 1 << 20,
    min_hot_turns: int = 10_000,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text`; other columns are ignored.

    Returns one row per part of about `part_chars` characters, or per oversized turn: `conv_id`, `first_turn`
    (zero-based), `is_whole`, `text` and `loss_spans` (start and end offsets in code points). Null roles and texts are
    treated as empty, and null ids as a single conversation. Turns are not deduplicated. Null turn numbers sort last,
    and ties are broken by role and then by a hash of the text.
    """

    def render(parts: pa.ListArray) -> pa.StructArray:
        texts, spans = zip(
            *(
                template.render(Turn(**turn) for turn in part)
                for part in parts.to_pylist()
            )
        )
        return pa.StructArray.from_arrays(
            [pa.array(texts), pa.array(spans, _SPANS_TYPE)], ["text", "loss_spans"]
        )

    cleaned_df = turns_df.select(
        F.struct("conv_id"), "turn", text_or_empty("role"), text_or_empty("text")
    )
    totals_df = _with_conversation_totals(
        cleaned_df.toDF("conversation", "turn", "role", "text"), min_hot_turns
    )
    turn = F.struct(
        (F.col("running_turns") - 1).alias("number"),
        F.col("total_turns").alias("of"),
        "role",
        "text",
    )
    parts_df = totals_df.groupBy(
        "conversation",
        (F.col("total_chars") <= part_chars).alias("is_whole"),
        F.expr(f"(running_chars - chars) DIV {part_chars}"),
    ).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    rendered = make_batch_udf(
        render, "text string, loss_spans array<struct<start: int, end: int>>"
    )(F.col("turns"))
    first_turn = F.col("turns")[0]["number"].alias("first_turn")
    formatted_df = parts_df.select(
        "conversation.conv_id", first_turn, "is_whole", rendered.alias("rendered")
    )
    return formatted_df.select("conv_id", "first_turn", "is_whole", "rendered.*")


def parse_instruct_turns(text: str) -> Iterator[tuple[str, str]]:
    """Parse the output of the default template back into (role, text) pairs."""
    for turn in _INSTRUCT_TURN_PATTERN.finditer(text):
        role = unescape(turn["role"]) if turn.lastgroup == "other" else turn.lastgroup
        yield role, unescape(turn[turn.lastgroup])


def _summarise_conversation(parts: Iterable[dict]) -> dict:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns = [
            f"{role}\n{text}\n" for role, text in parse_instruct_turns(part["text"])
        ]
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_digest.update("".join(turns).encode())
        loss_digest.update(loss_text.encode())
        for metric, items in zip(counts, (turns, loss_text, part["text"])):
            counts[metric] += len(items)
    return counts | {
        "turns_sha256": turns_digest.hexdigest(),
        "loss_sha256": loss_digest.hexdigest(),
    }


def audit_formatted_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and checksums from the default template's output to detect lost, altered or injected turns.

    Returns one row per conversation: `n_turns`; `turns_sha256` over each turn's newline-terminated role and text;
    `loss_chars` and `loss_sha256` of the unescaped text in the loss spans; and `formatted_chars`. Hashing is
    order-dependent, so multi-part conversations are repartitioned, sorted and streamed; the rest are not shuffled.
    """
    schema = StructType(
        [
            StructField("conv_id", formatted_df.schema["conv_id"].dataType),
            *StructType.fromDDL(_SUMMARY_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = chain.from_iterable(
            chunk.to_pylist() for batch in batches for chunk in slices(batch)
        )
        summaries = (
            {"conv_id": key, **_summarise_conversation(group)}
            for key, group in groupby(parts, itemgetter("conv_id"))
        )
        while chunk := list(islice(summaries, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    multipart_df = (
        formatted_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return (
        formatted_df.where("is_whole")
        .mapInArrow(summarise, schema)
        .union(multipart_df.mapInArrow(summarise, schema))
    )
