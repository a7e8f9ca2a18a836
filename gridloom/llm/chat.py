"""Format conversations as training text with loss mask spans.

Conversations are rendered in *parts*. A typical conversation fits in one part, while a very long
one is split into several across tasks, so it never has to be held in memory in full.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridloom.llm.arrays import iter_slices
from gridloom.llm.documents import sanitize_text
from gridloom.llm.templates import Segments, compile_template
from gridloom.scratch import materialize

CHATML_TEMPLATE = """
{%- for message in messages -%}
    <|im_start|>{{ escape_line(message.role) + '\\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ escape(message.content) }}{% endgeneration %}
    {%- else -%}
        {{ escape(message.content) }}
    {%- endif -%}
    <|im_end|>{{ '\\n' }}
{%- endfor -%}
{% if add_generation_prompt %}<|im_start|>assistant{{ '\\n' }}{% endif -%}
"""
_CHATML_TURN_PATTERN = re.compile(
    r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL
)

TURNS_PER_TASK = 1024
PART_CHARS = 1 << 20
ROWS_PER_BATCH = 2048

PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "is_whole": pa.bool_(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def escape(text: str) -> str:
    """Insert an extra backslash between ``<`` and ``|`` so the text contains no control tokens."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def escape_line(text: str) -> str:
    """Apply ``escape`` and percent-encode line feeds so the text stays on one line."""
    return escape(text).replace("%", "%25").replace("\n", "%0A")


def unescape_line(text: str) -> str:
    """Reverse ``escape_line``."""
    return unescape(text.replace("%0A", "\n").replace("%25", "%"))


TEMPLATE_GLOBALS = {
    "add_generation_prompt": False,
    "escape": escape,
    "escape_line": escape_line,
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
}


def _rows(batches: Iterable[pa.RecordBatch], text_column: str) -> Iterator[dict]:
    for batch in batches:
        for row_slice in iter_slices(batch[text_column]):
            yield from batch[row_slice].to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_chars = [], 0
    for row in rows:
        buffer.append(row)
        n_chars += len(row.get("formatted", ""))
        if len(buffer) == ROWS_PER_BATCH or n_chars >= PART_CHARS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _join_turns_into_parts(header: dict, turns: Iterable[Segments]) -> Iterator[dict]:
    """Concatenate rendered turns into parts of about ``PART_CHARS`` characters."""
    first_turn = header["n_before"]
    texts = []
    spans = []
    n_chars = 0
    for end_turn, segments in enumerate(turns, first_turn + 1):
        for text, is_generated in segments:
            if is_generated and text:
                start = spans.pop()[0] if spans and spans[-1][1] == n_chars else n_chars
                spans.append((start, n_chars + len(text)))
            texts.append(text)
            n_chars += len(text)
        if n_chars >= PART_CHARS or end_turn == header["n_before"] + header["count"]:
            is_whole = end_turn - first_turn == header["n_turns"]
            values = header["conv_id"], first_turn, is_whole, "".join(texts), spans
            yield dict(zip(PART_SCHEMA.names, values, strict=True))
            first_turn = end_turn
            texts = []
            spans = []
            n_chars = 0


def format_conversations(
    turns: DataFrame,
    template: str = CHATML_TEMPLATE,
    turns_per_task: int = TURNS_PER_TASK,
    **template_vars: object,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows; ``template_vars`` extend ``TEMPLATE_GLOBALS``.

    Returns ``conv_id, first_turn, is_whole, formatted, loss_spans`` for each part. Concatenating
    parts by ``first_turn`` gives the full conversation. Spans are code point offsets within a part.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Every row is a turn, including duplicates, ordered by ``turn`` (nulls last), then role and text.
    Other columns are ignored, and empty input produces empty output.
    """
    render_turn = compile_template(template, **TEMPLATE_GLOBALS | template_vars)
    section_keys = ["conv_id", "section"]

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, section_rows in groupby(
            _rows(batches, "text"), itemgetter(*section_keys)
        ):
            header = next(section_rows)
            rendered_turns = (
                render_turn(row["role"], row["text"], index, header["n_turns"])
                for index, row in enumerate(section_rows, header["n_before"])
            )
            yield from _join_turns_into_parts(header, rendered_turns)

    sectioned_turns = turns.select(
        F.col("conv_id").cast("long"),
        F.floor(F.col("turn") / turns_per_task).alias("section"),
        "turn",
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    # Precede each section's turns with a header row that holds their offset in the conversation.
    conversation_window = Window.partitionBy("conv_id")
    cumulative_count = F.sum("count").over(
        conversation_window.orderBy(F.asc_nulls_last("section"))
    )
    headers = sectioned_turns.groupBy(*section_keys).count()
    headers = headers.withColumns(
        {
            "n_before": cumulative_count - F.col("count"),
            "n_turns": F.sum("count").over(conversation_window),
        }
    )
    return (
        sectioned_turns.unionByName(headers, allowMissingColumns=True)
        .repartition(*section_keys)
        .sortWithinPartitions(
            *section_keys, F.isnull("count"), F.asc_nulls_last("turn"), "role", "text"
        )
        .mapInArrow(
            lambda batches: _to_record_batches(render_parts(batches), PART_SCHEMA),
            from_arrow_schema(PART_SCHEMA),
        )
    )


def _compute_digests(parts: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conversation_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in conversation_parts:
            formatted_chars += len(part["formatted"])
            for role, text in _CHATML_TURN_PATTERN.findall(part["formatted"]):
                turns_hash.update(f"{unescape_line(role)}\n{unescape(text)}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                text = unescape(part["formatted"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        yield dict(zip(DIGEST_SCHEMA.names, values, strict=True))


def audit_chatml(parts: DataFrame) -> DataFrame:
    """Compute per-conversation digests of the unescaped content of ``CHATML_TEMPLATE`` output.

    Returns ``DIGEST_SCHEMA`` rows with two hashes: one of each turn's role and text, each followed
    by a line feed, and one of all text under the loss mask. ``parts`` is scanned once. Only
    multi-part conversations have their text materialized and shuffled, and are hashed part by part.
    """
    combined_schema = pa.unify_schemas([DIGEST_SCHEMA, PART_SCHEMA])

    def digest_single_part(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches, "formatted")
        return _to_record_batches(
            (next(_compute_digests([row])) if row["is_whole"] else row for row in rows),
            combined_schema,
        )

    def digest_multi_part(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _compute_digests(_rows(batches, "formatted")), DIGEST_SCHEMA
        )

    staged_df = materialize(
        parts.mapInArrow(digest_single_part, from_arrow_schema(combined_schema))
    )
    multi_part_df = staged_df.where("formatted IS NOT NULL").repartition("conv_id")
    sorted_parts = multi_part_df.sortWithinPartitions("conv_id", "first_turn")
    single_part_digests = staged_df.where("formatted IS NULL").select(
        DIGEST_SCHEMA.names
    )
    return single_part_digests.union(
        sorted_parts.mapInArrow(digest_multi_part, from_arrow_schema(DIGEST_SCHEMA))
    )
