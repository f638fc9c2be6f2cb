"""Format conversations for training using a declarative chat template.

A template defines each role's markers and loss flags, plus the transitions of a finite-state machine
whose state is the previous turn's role. Both are compiled to Spark expressions, so formatting runs
in the JVM. The data stays at one row per turn, and long conversations are split into sections that
are validated in parallel.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.arrays import get_byte_buffers
from tillsight.llm.text import quoted_column, sanitize_text

# Turn numbers per section. Each section of a conversation is validated by a single task.
SECTION_TURNS = 1024


@dataclass(frozen=True)
class Role:
    """A role's turn markers, loss mask flags and allowed transitions."""

    opening: str
    closing: str
    followed_by: tuple[str, ...]
    may_start: bool = False
    may_end: bool = False
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template.

    Attributes:
        begin: prefix emitted before the first turn.
        other_role: fallback markers for a role that is not in ``roles``, placed before the role name,
            before the text and after the text.
        controls: control strings reserved for the template. In turn text, each is escaped with a
            backslash after its first character, and literal backslashes are doubled.
    """

    begin: str
    roles: Mapping[str, Role]
    other_role: tuple[str, str, str]
    controls: tuple[str, ...]

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )
        openings = [role.opening for role in self.roles.values()] + [self.other_role[0]]
        if any(
            longer.startswith(shorter) for shorter, longer in pairwise(sorted(openings))
        ):
            raise ValueError("no opening marker may begin with another")
        for marker in (*openings, self.other_role[1]):
            if not any(control in marker for control in self.controls):
                raise ValueError(
                    f"a text could forge the marker {marker!r}, which holds no control string"
                )

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(re.escape(control) for control in self.controls)
        return F.regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


INSTRUCTION_TEMPLATE = Template(
    begin="<s>",
    roles={
        "system": Role(
            "<<SYS>>\n", "\n<</SYS>>\n", followed_by=("user",), may_start=True
        ),
        "user": Role("[INST] ", " [/INST]", followed_by=("assistant",), may_start=True),
        "assistant": Role(
            "[ANSWER] ", "</s>", followed_by=("user",), may_end=True, learn_text=True
        ),
    },
    other_role=("[ROLE] ", " [TEXT] ", " [/ROLE]"),
    controls=(
        "<s>",
        "</s>",
        "<<SYS>>",
        "<</SYS>>",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[ROLE]",
        "[TEXT]",
        "[/ROLE]",
    ),
)


def format_conversations(
    turns_df: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format and validate each turn (``conv_id``, ``turn``, ``role``, ``text``), ignoring other columns.

    Returns one row per input row. ``position`` is the zero-based index within the conversation, ordered
    by turn (nulls last), role and text. ``segments`` holds the markers and escaped text, each with a
    ``loss`` flag; concatenating them gives the transcript. ``problem`` is null for a valid turn, otherwise
    the first that applies of ``unknown_role``, ``unnumbered``, ``repeated_number``, ``out_of_order`` and
    ``unfinished``. The result is partitioned by ``conv_id`` and ``section``; ``is_split`` flags
    conversations with multiple sections.

    Invalid turns are still formatted, and the state machine continues from their role. A null role or
    text is treated as an empty string, and rows with a null ``conv_id`` form one conversation.
    """
    role = F.col("role")
    previous_role = F.col("previous_role")
    start_roles = [
        name for name, role_spec in template.roles.items() if role_spec.may_start
    ]
    end_roles = [
        name for name, role_spec in template.roles.items() if role_spec.may_end
    ]
    is_valid_transition = F.when(previous_role.isNull(), role.isin(start_roles))
    for name, role_spec in template.roles.items():
        is_valid_transition = is_valid_transition.when(
            previous_role == name, role.isin(*role_spec.followed_by)
        )
    problem = (
        F.when(~role.isin(*template.roles), "unknown_role")
        .when(F.isnull("turn"), "unnumbered")
        .when(F.col("turn") == F.col("previous_turn"), "repeated_number")
        .when(~is_valid_transition, "out_of_order")
        .when(F.col("is_last") & ~role.isin(end_roles), "unfinished")
    )

    def build_style(
        opening: Column,
        closing: str,
        learn_text: bool = False,
        learn_closing: bool = False,
    ) -> Column:
        fields = {
            "closing": closing,
            "learn_text": learn_text,
            "learn_closing": learn_closing,
        }
        return F.struct(
            opening.alias("opening"),
            *(F.lit(value).alias(name) for name, value in fields.items()),
        )

    role_prefix, text_prefix, text_suffix = template.other_role
    style = build_style(
        F.concat(F.lit(role_prefix), template.escape(role), F.lit(text_prefix)),
        text_suffix,
    )
    for name, role_spec in template.roles.items():
        role_style = build_style(
            F.lit(role_spec.opening),
            role_spec.closing,
            role_spec.learn_text,
            role_spec.learn_closing,
        )
        style = F.when(role == name, role_style).otherwise(style)
    segment_specs = (
        (F.when(F.col("position") == 0, template.begin).otherwise(""), F.lit(False)),
        (F.col("style.opening"), F.lit(False)),
        (template.escape(F.col("text")), F.col("style.learn_text")),
        (F.col("style.closing"), F.col("style.learn_closing")),
    )
    segments = F.array(
        *(
            F.struct(text.alias("text"), loss.alias("loss"))
            for text, loss in segment_specs
        )
    )
    segments = F.filter(segments, lambda segment: segment["text"] != "")
    styled_df = _order_turns(turns_df).withColumn("style", style)
    output_cols = problem.alias("problem"), segments.alias("segments")
    return styled_df.select(
        "conv_id", "position", "turn", *output_cols, "section", "is_split"
    )


def validate_conversations(formatted_df: DataFrame) -> DataFrame:
    """Return each conversation's ``valid`` flag and its ``first_problem``, if any."""
    first_problem = F.min_by(
        "problem", F.when(F.isnotnull("problem"), F.col("position"))
    )
    return formatted_df.groupBy("conv_id").agg(
        first_problem.isNull().alias("valid"), first_problem.alias("first_problem")
    )


def parse_turns(
    formatted_df: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Build each row's ``transcript`` and parse it back into ``role``, ``text`` and ``loss_text``."""

    def strip_markers(text: Column, prefix: str, suffix: str) -> Column:
        return F.substring(
            text, len(prefix) + 1, F.length(text) - len(prefix) - len(suffix)
        )

    def build_turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), text.alias("text"))

    transcript = F.col("transcript")
    marked_text = F.col("marked")
    role_prefix, text_prefix, text_suffix = template.other_role
    role_and_text = F.split(
        strip_markers(marked_text, role_prefix, text_suffix), re.escape(text_prefix), 2
    )
    turn = build_turn(
        template.unescape(F.get(role_and_text, 0)), F.get(role_and_text, 1)
    )
    for name, role_spec in template.roles.items():
        role_turn = build_turn(
            F.lit(name),
            strip_markers(marked_text, role_spec.opening, role_spec.closing),
        )
        turn = F.when(marked_text.startswith(role_spec.opening), role_turn).otherwise(
            turn
        )
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    without_begin = F.when(
        F.col("position") == 0, strip_markers(transcript, template.begin, "")
    ).otherwise(transcript)
    transcripts_df = formatted_df.withColumn(
        "transcript", F.array_join("segments.text", "")
    ).withColumn("marked", without_begin)
    return transcripts_df.withColumn("spoken", turn).select(
        *formatted_df.drop("segments").columns,
        "transcript",
        "spoken.role",
        template.unescape(F.col("spoken.text")).alias("text"),
        template.unescape(loss_text).alias("loss_text"),
    )


def transcript_digests(
    formatted_df: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Compute sizes and SHA-256 digests of the :func:`parse_turns` output per integer ``conv_id``, for auditing.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline; ``loss_sha256``
    hashes the text included in the loss. SHA-256 is sequential, so each conversation streams through a
    single task, one batch at a time. Only multi-section conversations need an extra shuffle for this.
    """
    turns_df = parse_turns(formatted_df, template).select(
        F.col("conv_id").cast("long"),
        "section",
        "is_split",
        "position",
        F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("spoken"),
        "loss_text",
        F.length("loss_text").alias("loss_chars"),
        F.length("transcript").alias("formatted_chars"),
        F.isnotnull("problem").cast("int").alias("n_problems"),
    )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            _iter_conversation_chunks(batches), lambda chunk: chunk[0]
        )
        for rows in batched(
            (
                _digest_conversation(conv_id, chunks)
                for conv_id, chunks in conversations
            ),
            10_000,
        ):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)

    numeric_cols = ("conv_id", "n_turns", *_SIZE_COLUMNS)
    digest_cols = ("turns_sha256", "loss_sha256")
    arrow_schema = pa.schema(
        [(name, pa.int64()) for name in numeric_cols]
        + [(name, pa.string()) for name in digest_cols]
    )
    spark_schema = ", ".join(
        [f"{name} long" for name in numeric_cols]
        + [f"{name} string" for name in digest_cols]
    )
    unsplit_df = turns_df.repartition("conv_id", "section").where("NOT is_split")
    split_df = turns_df.where("is_split").repartition("conv_id")
    sorted_dfs = (
        df.sortWithinPartitions("conv_id", "position") for df in (unsplit_df, split_df)
    )
    digests_df = DataFrame.union(
        *(df.mapInArrow(digest_partition, spark_schema) for df in sorted_dfs)
    )
    return digests_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        *_SIZE_COLUMNS[1:],
    )


def _order_turns(turns_df: DataFrame) -> DataFrame:
    """Add ``position``, ``previous_role``, ``previous_turn``, ``is_last`` and ``is_split`` to each turn.

    In a multi-section conversation, each section gets a header row that carries over the previous
    section's last role and the running turn count. Headers are aggregated without reading the text column.
    """
    turn = quoted_column("turn").cast("long")
    section = F.coalesce(F.floor(turn / SECTION_TURNS), F.lit(2**63 - 1))
    text_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    sectioned_df = turns_df.select(
        "conv_id", section.alias("section"), turn.alias("turn"), *text_cols
    )
    last_role = F.max(F.struct("turn", "role"))["role"]
    section_stats_df = sectioned_df.groupBy("conv_id", "section").agg(
        F.count("*").alias("size"), last_role.alias("last_role")
    )
    section_window = Window.partitionBy("conv_id").orderBy("section")
    headers_df = section_stats_df.select(
        "conv_id",
        "section",
        F.lag("last_role").over(section_window).alias("role"),
        (F.sum("size").over(section_window) - F.col("size")).alias("before"),
        F.lead("section").over(section_window).isNotNull().alias("continues"),
    ).where("before > 0 OR continues")

    sort_keys = [F.isnull("before"), "turn", "role", "text"]
    turn_window = Window.partitionBy("conv_id", "section").orderBy(*sort_keys)
    running_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    section_offset, has_next_section = (
        F.first(name).over(running_window) for name in ("before", "continues")
    )
    context_cols = {
        "position": F.coalesce(section_offset, F.lit(0))
        + F.count("text").over(running_window)
        - 1,
        "previous_role": F.lag("role").over(turn_window),
        "previous_turn": F.lag("turn").over(turn_window),
        "is_last": F.lead("role").over(turn_window).isNull()
        & ~F.coalesce(has_next_section, F.lit(False)),
        "is_split": section_offset.isNotNull(),
    }
    return (
        sectioned_df.unionByName(headers_df, allowMissingColumns=True)
        .withColumns(context_cols)
        .where("before IS NULL")
    )


_SIZE_COLUMNS = ("loss_chars", "formatted_chars", "n_problems")


def _iter_conversation_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield ``(conv_id, counts, turn_bytes, loss_bytes)`` for each conversation within each batch."""
    for batch in filter(len, batches):
        starts = np.union1d(0, np.flatnonzero(batch["position"].to_numpy() == 0))
        counts = np.column_stack(
            [
                np.ones(len(batch), np.int64),
                *(batch[name].to_numpy() for name in _SIZE_COLUMNS),
            ]
        )
        buffers = (get_byte_buffers(batch[name]) for name in ("spoken", "loss_text"))
        chunks = [np.split(data, offsets[starts[1:]]) for data, offsets in buffers]
        yield from zip(
            batch["conv_id"].take(starts).to_pylist(),
            np.add.reduceat(counts, starts),
            *chunks,
            strict=True,
        )


def _digest_conversation(conv_id: int | None, chunks: Iterator[tuple]) -> tuple:
    totals = 0
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for _, counts, turn_bytes, loss_bytes in chunks:
        totals += counts
        turns_hash.update(turn_bytes)
        loss_hash.update(loss_bytes)
    return conv_id, *totals.tolist(), turns_hash.hexdigest(), loss_hash.hexdigest()
