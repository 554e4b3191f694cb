"""Format conversations for training: validate role order, apply the chat template and build the loss mask."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.adjacent import with_adjacent_rows
from riskloom.llm.documents import text_or_empty
from riskloom.operators.reshaping import union_by_name

# Sort turns in buckets of 4,096 turn numbers, so validating a very long conversation is spread across tasks.
_TURN_BUCKET_SQL = "shiftright(turn, 12)"
_ROWS_PER_BATCH = 1_024
_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, violation string"
)


@dataclass(frozen=True)
class RoleStateMachine:
    """Finite-state machine of valid role transitions. The state is the role of the previous turn."""

    opening: tuple[str, ...] = ("system", "user")
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    closing: tuple[str, ...] = ("assistant",)

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether ``role`` is a valid transition from ``state``, which is null for the first turn."""
        allowed = F.when(state.isNull(), role.isin(*self.opening))
        for previous_role, next_roles in self.transitions.items():
            allowed = allowed.when(state == previous_role, role.isin(*next_roles))
        return allowed.otherwise(False)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end`` and ``separator``.

    Roles and texts are escaped by doubling the escape character and inserting it after the first character of every
    control string. Escaped content therefore contains no control strings, and :meth:`unescape` restores the original.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    other_controls: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "\\"
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    roles: RoleStateMachine = field(default_factory=RoleStateMachine)

    def __post_init__(self):
        if (
            len(self.escape) != 1
            or len(self.role_end) != 1
            or self.escape == self.role_end
        ):
            raise ValueError(
                "The escape and the end of a role must be two different single characters."
            )
        if any(
            len(control) < 2 or {self.escape, self.role_end} & set(control)
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs two characters, and may hold neither the escape nor the role end."
            )
        if any(
            control[0] in other[1:]
            for control in self.controls
            for other in self.controls
        ):
            raise ValueError(
                "Control strings could overlap: the first character of one occurs inside one."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings reserved for the template."""
        return self.turn_start, self.turn_end, *self.other_controls

    def segments(self, role: Column, text: Column) -> Column:
        """Render one turn as an array of structs with ``text`` and a ``loss`` flag."""
        has_loss = role.isin(*self.loss_roles)
        no_loss = F.lit(False)
        escaped_role = F.replace(
            self._escaped(role),
            F.lit(self.role_end),
            F.lit(self.escape + self.role_end),
        )
        parts = [
            (
                F.concat(F.lit(self.turn_start), escaped_role, F.lit(self.role_end)),
                no_loss,
            ),
            (self._escaped(text), has_loss),
            (F.lit(self.turn_end), has_loss if self.loss_on_turn_end else no_loss),
            (F.lit(self.separator), no_loss),
        ]
        return F.array(
            *[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts]
        )

    def unescape(self, text: str) -> str:
        """Restore an escaped role or text to its original value."""
        return (
            re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)
            if self.escape in text
            else text
        )

    def parse(self, chunks: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a formatted conversation. Chunk boundaries may fall anywhere."""
        start, role_end, escape = map(
            re.escape, (self.turn_start, self.role_end, self.escape)
        )
        header_pattern = re.compile(
            f"(?s){start}((?:{escape}.|[^{escape}{role_end}])*){role_end}"
        )
        remainder = ""
        for chunk in chunks:
            *turns, remainder = (remainder + chunk).split(
                self.turn_end + self.separator
            )
            for turn in turns:
                if not (match := header_pattern.match(turn)):
                    raise ValueError(f"A turn starts with {turn[:40]!r}.")
                yield self.unescape(match[1]), self.unescape(turn[match.end() :])
        if remainder:
            raise ValueError(f"The last turn has no end: {remainder[:40]!r}.")

    def _escaped(self, text: Column) -> Column:
        replacements = [
            (self.escape, self.escape * 2),
            *[(old, old[0] + self.escape + old[1:]) for old in self.controls],
        ]
        return reduce(
            lambda acc, replacement: F.replace(acc, *map(F.lit, replacement)),
            replacements,
            text,
        )


class FormattedChats(NamedTuple):
    """Formatted ``turns`` (``conv_id``, ``turn``, ``role``, ``segments``) and ``violations``, one row per invalid turn.

    A conversation's text is its segments concatenated in order of ``turn`` (nulls last), ``role`` and ``segments``.
    """

    turns: DataFrame
    violations: DataFrame


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> FormattedChats:
    """Format and validate rows of ``conv_id``, ``turn``, ``role`` and ``text`` without shuffling the text.

    A null role or text is treated as empty, rows with a null id form one conversation, and other columns are ignored.
    All rows are kept, including duplicates. ``violation`` is the first match among ``unnumbered_turn``,
    ``repeated_turn``, ``unknown_role``, ``unexpected_role`` and, for the last turn, ``unfinished``.
    """
    role = F.col("role")
    state_machine = template.roles
    formatted = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        F.coalesce(role.cast("string"), F.lit("")).alias("role"),
        "text",
    ).select(
        "conv_id",
        "turn",
        "role",
        template.segments(role, text_or_empty()).alias("segments"),
    )
    violation = (
        F.when(F.isnull("turn"), "unnumbered_turn")
        .when(F.col("previous.turn") == F.col("turn"), "repeated_turn")
        .when(~role.isin(*state_machine.transitions), "unknown_role")
        .when(~state_machine.allows(F.col("previous.role"), role), "unexpected_role")
        .when(F.isnull("next") & ~role.isin(*state_machine.closing), "unfinished")
    )
    with_adjacent = with_adjacent_rows(
        formatted.drop("segments"), ["conv_id"], ["turn", "role"], _TURN_BUCKET_SQL
    )
    violations = with_adjacent.select(
        "conv_id", "turn", "role", violation.alias("violation")
    )
    return FormattedChats(formatted, violations.where("violation IS NOT NULL"))


def audit_conversations(
    chats: FormattedChats, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations as plain text and summarise the content a trainer would read.

    Returns one row per conversation: ``n_turns``; ``turns_sha256`` over each turn's role and text, both terminated by
    a line feed; ``loss_chars`` and ``loss_sha256`` of the unescaped text selected by the loss mask;
    ``formatted_chars``; and the first ``violation``.
    Hashing is sequential, so each conversation streams through a single task, with one batch in memory at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(_AUDIT_SCHEMA))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        reports = (
            {"conv_id": key} | _audit_conversation(turns, template)
            for key, turns in groupby(rows, itemgetter("conv_id"))
        )
        for report_batch in batched(reports, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(report_batch), schema)

    sort_keys = F.asc_nulls_last("turn"), "role", "segments", F.desc("violation")
    sorted_turns = (
        union_by_name(chats)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", *sort_keys)
    )
    return sorted_turns.select("conv_id", "segments", "violation").mapInArrow(
        audit_partition, _AUDIT_SCHEMA
    )


def _audit_conversation(rows: Iterable[dict], template: ChatTemplate) -> dict:
    report = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "violation": None}
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()

    def iter_chunks() -> Iterator[str]:
        for row in rows:
            segments = row["segments"] or []
            chunk = "".join(segment["text"] for segment in segments)
            loss_text = template.unescape(
                "".join(segment["text"] for segment in segments if segment["loss"])
            )
            loss_digest.update(loss_text.encode())
            report["loss_chars"] += len(loss_text)
            report["formatted_chars"] += len(chunk)
            report["violation"] = report["violation"] or row["violation"]
            yield chunk

    for role, text in template.parse(iter_chunks()):
        turns_digest.update(f"{role}\n{text}\n".encode())
        report["n_turns"] += 1
    return report | {
        "turns_sha256": turns_digest.hexdigest(),
        "loss_sha256": loss_digest.hexdigest(),
    }
