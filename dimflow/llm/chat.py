"""Format conversations as training text with a loss mask, using a compiled chat template."""

import hashlib
import re
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dimflow.llm.arrays import rows_to_batches, iter_rows
from dimflow.llm.corpus import text_or_empty
from dimflow.llm.templates import PartialList, compile_template, unescape_controls
from dimflow.operators.joins import lookup, union_all
from dimflow.operators.numbering import with_position
from dimflow.scratch import materialize

SEGMENT_TURNS = 1000

CHATML = r"""
{%- for message in messages -%}
    {{ '<|im_start|>' }}{{ message.role | urlencode }}{{ '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content | escape_controls }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape_controls }}
    {%- endif -%}
    {{ '<|im_end|>' ~ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ '<|im_start|>assistant\n' }}{% endif -%}
"""

_CHATML_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_TURN_ORDER = ["unnumbered", "turn", "role", "content"]
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns: DataFrame,
    template: str = CHATML,
    constants: Mapping[str, Any] | None = None,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as `conv_id`, `segment`, `text` and `loss_spans`.

    The template receives `messages`, each with a `role` and `content`, plus `constants`. `loss_spans` are the
    [start, stop) code point ranges of `text` rendered inside `generation` blocks. Each conversation produces one
    row (segment 0) unless it exceeds `segment_turns` turns. Longer ones are rendered in parallel as segments that
    concatenate to the full text; see `templates.PartialList` for the template operations supported in that case.

    Turns are sorted by `turn` (nulls last), then role and text. Duplicate rows are kept as separate turns. Null
    roles and texts are treated as empty, and long ones are never split or truncated. Rows with a null `conv_id`
    form one conversation. Other columns are ignored. Empty input yields empty output.
    """
    render = compile_template(
        template, {"add_generation_prompt": False, **(constants or {})}
    )

    def format_segment(row: dict) -> tuple:
        messages = row["messages"]
        if row["n_turns"] is not None:
            messages = PartialList(
                messages, row["segment"] * segment_turns, row["n_turns"], row["opening"]
            )
        rendered = render(messages=messages)
        return row["conv_id"], row["segment"], rendered.text, rendered.spans

    def format_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            map(format_segment, iter_rows(batches)), _FORMATTED_SCHEMA
        )

    return _segment_conversations(turns, segment_turns).mapInArrow(
        format_segments, from_arrow_schema(_FORMATTED_SCHEMA)
    )


def parse_chatml(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with `CHATML` back into (role, text) turns."""
    return [
        (unquote(role), unescape_controls(content))
        for role, content in _CHATML_TURN.findall(text)
    ]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation checksums from the `CHATML` output alone, for reconciliation with the source.

    `turns_sha256` hashes role, newline, text, newline for all `n_turns` turns. `loss_chars` and `loss_sha256` cover
    the unescaped text in the loss spans. SHA-256 is sequential, so each conversation's segments are hashed
    in order, one in memory at a time.
    """

    def compute_digest(conv_id: int | None, segments: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for segment in segments:
            text = segment["text"]
            turns = parse_chatml(text)
            loss_text = "".join(
                unescape_controls(text[span["start"] : span["stop"]])
                for span in segment["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(iter_rows(batches), itemgetter("conv_id"))
        return rows_to_batches(
            (compute_digest(*conversation) for conversation in conversations),
            _DIGEST_SCHEMA,
        )

    sorted_segments = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_segments.mapInArrow(
        digest_partition, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _segment_conversations(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Group turns into rows of up to `segment_turns` messages. Split conversations also get `n_turns` and `opening`."""
    turns = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("content"),
    )
    message = F.struct(*_TURN_ORDER)
    messages = F.sort_array(F.collect_list(message)).alias("messages")

    long_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .where(F.col("count") > segment_turns)
        .select("conv_id")
    )
    unsplit = (
        lookup(turns, long_ids, ["conv_id"], "left_anti")
        .groupBy("conv_id")
        .agg(messages, F.lit(0).alias("segment"))
    )
    if long_ids.isEmpty():
        return unsplit.withColumn("n_turns", F.lit(None).cast("bigint"))

    indexed_turns = with_position(
        lookup(turns, long_ids, ["conv_id"], "left_semi"), ["conv_id", *_TURN_ORDER]
    )
    conv_metadata = indexed_turns.groupBy("conv_id").agg(
        F.min("position").alias("start"),
        F.count("*").alias("n_turns"),
        F.min(message).alias("opening"),
    )
    conv_metadata = materialize(conv_metadata)
    with_start = lookup(
        indexed_turns, conv_metadata.select("conv_id", "start"), ["conv_id"]
    )
    segments = with_start.groupBy(
        "conv_id", F.expr(f"(position - start) div {segment_turns} AS segment")
    ).agg(messages)
    return union_all(
        [
            unsplit,
            lookup(materialize(segments), conv_metadata.drop("start"), ["conv_id"]),
        ]
    )
