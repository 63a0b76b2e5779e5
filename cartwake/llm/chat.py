"""Render conversations as training text with loss mask spans."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    floor,
    isnull,
    octet_length,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from cartwake.functions.measures import alias_columns
from cartwake.llm.batches import map_partitions
from cartwake.llm.columns import sanitize_text
from cartwake.llm.template_compiler import Template
from cartwake.llm.template_syntax import TemplateError
from cartwake.operators.ordered import position, running_sum, with_ordered_windows
from cartwake.operators.skew import null_safe_join, with_group_aggregates

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

CHATML = r"""
{%- for message in messages -%}
    {{ turn_start }}{{ message.role | urlencode }}{{ '\n' }}
    {%- if message.role in trained_roles -%}
        {% generation %}{{ message.content | escape }}{{ turn_end if train_on_end }}
        {%- endgeneration %}{{ turn_end if not train_on_end }}
    {%- else -%}
        {{ message.content | escape }}{{ turn_end }}
    {%- endif -%}
    {{ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start ~ 'assistant\n' }}{% endif -%}
"""

_CHATML_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_BYTES_PER_TURN = 64
_TURN_ORDER = ["unnumbered", "turn", "role", "content"]


class Escaper:
    """Reversibly escapes control strings to prevent markup injection.

    A backslash is inserted after the first character of each control string, even if it already
    has backslashes there. All other text is left unchanged.
    """

    def __init__(self, *control_strings: str):
        tails = [text[1:] for text in control_strings]
        reserved_chars = {"\\", *(text[:1] for text in control_strings)}
        if not tails or not all(tails) or reserved_chars & set("".join(tails)):
            raise ValueError(
                "Control strings need two characters, no backslash and no overlap"
            )
        patterns = [
            (re.escape(text[0]), re.escape(text[1:])) for text in control_strings
        ]
        self._plain = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in patterns)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in patterns)
        )

    def escape(self, text: str) -> str:
        """Escape all control strings in ``text``."""
        return self._plain.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape` and return the original text."""
        return self._escaped.sub(lambda match: match[0][0], text)


_CHATML_ESCAPER = Escaper(TURN_START, TURN_END)


def chatml_template(
    trained_roles: Iterable[str] = ("assistant",),
    train_on_end: bool = False,
    add_generation_prompt: bool = False,
) -> Template:
    """Build a ChatML template that escapes content and percent-encodes special characters in roles.

    Args:
        trained_roles: Roles whose content is included in the loss.
        train_on_end: Whether the loss also includes the end-of-turn marker for those roles.
        add_generation_prompt: Whether to append the start of an assistant turn.
    """
    constants = {
        "turn_start": TURN_START,
        "turn_end": TURN_END,
        "trained_roles": tuple(trained_roles),
        "train_on_end": train_on_end,
        "add_generation_prompt": add_generation_prompt,
    }
    return Template(CHATML, constants, {"escape": _CHATML_ESCAPER.escape})


def format_conversations(
    turns: DataFrame, template: Template, part_bytes: int = 1 << 20
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns ``conv_id``, ``first_turn``, ``text`` and ``loss_spans``, where each span has ``start``
    and ``end`` offsets in code points. A conversation of up to about ``part_bytes`` produces one
    row with ``first_turn`` 0. Longer ones are split at turn boundaries to bound task memory.
    ``first_turn`` is the number of turns before each part; concatenating the parts in that order
    gives the full text.

    A null role or text is treated as empty, and null IDs are grouped into one conversation. Rows
    are ordered by turn (nulls last), then by role and text, and are not deduplicated. If the
    template rejects a conversation, the job fails with an error that includes its ID.
    """
    messages = turns.select(
        "conv_id",
        "turn",
        *alias_columns(
            unnumbered=isnull("turn"),
            role=sanitize_text("role"),
            content=sanitize_text("text"),
        ),
    )
    with_turn_counts = with_group_aggregates(
        messages.withColumn("row_hash", xxhash64("turn", "content")),
        (["conv_id"], {"n_turns": count("*")}),
        row_id="row_hash",
    )
    turn_bytes = octet_length("content") + octet_length("role") + _BYTES_PER_TURN
    with_positions = with_ordered_windows(
        with_turn_counts,
        ["conv_id"],
        _TURN_ORDER,
        {"place": position(), "bytes_so_far": running_sum(turn_bytes)},
        sample_from=messages,
    )
    part_idx = floor((col("bytes_so_far") - turn_bytes) / part_bytes)
    parts = with_positions.groupBy("conv_id", "n_turns", part_idx.alias("part")).agg(
        (F.min("place") - 1).alias("first_turn"),
        sort_array(collect_list(struct("place", "role", "content"))).alias("messages"),
    )
    if template.needs_ends:
        parts = null_safe_join(parts, _first_and_last_messages(messages), ["conv_id"])

    def render_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            conv_id = row["conv_id"]
            first_turn = row["first_turn"]
            try:
                output = template.render(
                    row["messages"], first_turn, row["n_turns"], row.get("ends")
                )
            except TemplateError as error:
                raise TemplateError(f"Conversation {conv_id}: {error}") from error
            yield conv_id, first_turn, output.text, output.spans

    columns_ddl = (
        "first_turn long, text string, loss_spans array<struct<start long, end long>>"
    )
    return map_partitions(
        parts, render_partition, _schema_with_conv_id(turns, columns_ddl)
    )


def _first_and_last_messages(messages: DataFrame) -> DataFrame:
    """The first and the last message of each conversation."""
    first_and_last = array(F.min(struct(*_TURN_ORDER)), F.max(struct(*_TURN_ORDER)))
    ends = transform(first_and_last, lambda turn: turn.dropFields("unnumbered", "turn"))
    return messages.groupBy("conv_id").agg(ends.alias("ends"))


def audit_chatml(formatted_df: DataFrame) -> DataFrame:
    """Parse rendered ChatML and compute checksums to detect lost, injected or wrongly masked turns.

    Returns for each ``conv_id``: ``n_turns``; ``turns_sha256`` over each role and unescaped text,
    both followed by a newline; ``loss_chars`` and ``loss_sha256`` over the unescaped text in the
    loss spans; and ``formatted_chars``. A conversation's parts are hashed incrementally, in order.
    """

    def audit_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            yield conv_id, *_compute_digests(parts)

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    columns_ddl = """
        n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long
    """
    return map_partitions(
        sorted_df, audit_partition, _schema_with_conv_id(formatted_df, columns_ddl)
    )


def _compute_digests(parts: Iterator[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        text = part["text"]
        formatted_chars += len(text)
        for role, content in _CHATML_TURN.findall(text):
            turns_hash.update(
                f"{unquote(role)}\n{_CHATML_ESCAPER.unescape(content)}\n".encode()
            )
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = _CHATML_ESCAPER.unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _schema_with_conv_id(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType(
        [df.schema["conv_id"], *StructType.fromDDL(columns_ddl)]
    ).toNullable()
