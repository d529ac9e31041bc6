"""Chat template formatting for training data, using only built-in Spark SQL functions.

A template defines a finite-state machine whose states are the roles. Its transitions define the
valid role order, and entering a state emits the turn's segments, each with a loss mask flag. The
output depends only on the current state, so turn order is validated on roles alone, and no text is
shuffled until full conversations are assembled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import text_or_empty
from tallyhouse.operators.sequences import SLICE_COLUMN, SLICE_BITS, with_running_values


@dataclass(frozen=True)
class Role:
    """A state: its allowed next roles, whether its text is trained on, and whether it is final."""

    followers: Sequence[str]
    loss: bool = False
    final: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `turn_start`, role, `role_end`, text, `turn_end` and `separator`.

    Within roles and text, the markers, the `reserved` strings and `escape` itself are escaped as
    `escape` followed by a number and a semicolon. All other text is unchanged.
    """

    roles: Mapping[str, Role]
    openers: Sequence[str]
    turn_start: str
    turn_end: str
    role_end: str = "\n"
    separator: str = "\n"
    reserved: Sequence[str] = ()
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    loss_on_turn_end: bool = False

    def __post_init__(self):
        referenced_roles = {
            *self.openers,
            *(name for role in self.roles.values() for name in role.followers),
        }
        if not referenced_roles <= set(self.roles):
            raise ValueError(
                f"Undeclared roles: {sorted(referenced_roles - set(self.roles))}"
            )
        if len(self.escape) != 1 or self.escape in "0123456789;":
            raise ValueError(
                "The escape must be one character, and no digit or semicolon."
            )
        for control in self._controls(in_role=True)[1:]:
            if (
                not control.strip("0123456789")
                or self.escape in control
                or ";" in control
            ):
                raise ValueError(f"{control!r} could be part of an escape sequence.")

    def escaped(self, text: Column, in_role: bool = False) -> Column:
        for index, control in enumerate(self._controls(in_role)):
            text = F.replace(text, F.lit(control), F.lit(f"{self.escape}{index};"))
        return text

    def unescaped(self, text: Column, in_role: bool = False) -> Column:
        for index, control in reversed(list(enumerate(self._controls(in_role)))):
            text = F.replace(text, F.lit(f"{self.escape}{index};"), F.lit(control))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether `state` has a transition to `role`. The initial state is null."""
        allowed = F.when(state.isNull(), role.isin(*self.openers))
        for name, role_spec in self.roles.items():
            allowed = allowed.when(state == name, role.isin(*role_spec.followers))
        return allowed.otherwise(False)

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's segments as an array of structs with `text` and `loss` fields."""
        has_loss = role.isin(
            [name for name, role_spec in self.roles.items() if role_spec.loss]
        )
        header = F.concat(
            F.lit(self.turn_start), self.escaped(role, True), F.lit(self.role_end)
        )
        parts = [
            (header, F.lit(False)),
            (self.escaped(text), has_loss),
            (F.lit(self.turn_end), has_loss & F.lit(self.loss_on_turn_end)),
            (F.lit(self.separator), F.lit(False)),
        ]
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the unescaped `role` and `text` of each turn."""

        def parse_turn(raw_turn: Column) -> Column:
            role = F.substring_index(raw_turn, self.role_end, 1)
            header_length = F.length(role) + len(self.role_end)
            text_length = (
                F.length(raw_turn) - header_length - len(self.turn_end + self.separator)
            )
            text = self.unescaped(F.substring(raw_turn, header_length + 1, text_length))
            return F.struct(
                self.unescaped(role, True).alias("role"), text.alias("text")
            )

        start_pattern = "".join(
            f"\\x{{{ord(character):x}}}" for character in self.turn_start
        )
        return F.transform(
            F.filter(F.split(formatted, start_pattern), lambda _, i: i > 0), parse_turn
        )

    def _controls(self, in_role: bool) -> list[str]:
        text_controls = [self.escape, self.turn_start, self.turn_end, *self.reserved]
        return [*text_controls, self.role_end] if in_role else text_controls


CHATML = ChatTemplate(
    roles={
        "system": Role(followers=["user"]),
        "user": Role(followers=["assistant"], final=True),
        "assistant": Role(followers=["user", "tool"], loss=True, final=True),
        "tool": Role(followers=["assistant", "tool"]),
    },
    openers=["system", "user"],
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    reserved=["<|endoftext|>"],
)


def emit_segments(turns_df: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Return `conv_id`, `turn` and `segments` for each row, without grouping by conversation."""
    segments = template.segments(text_or_empty("role"), text_or_empty("text"))
    return turns_df.select("conv_id", "turn", segments.alias("segments"))


def validate_turn_order(
    turns_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Validate each conversation and return its `conv_id`, first `error` and `error_turn`.

    `error` is `unnumbered turn`, `repeated turn`, `unexpected role` or `unfinished`, or null for a
    valid conversation. Long conversations are split into slices that are validated in parallel.
    """
    turn, role = F.col("turn"), F.col("role")
    transitions_df = turns_df.groupBy(
        F.struct("conv_id").alias("key"), "turn", text_or_empty("role").alias("role")
    ).count()
    transitions_df = with_running_values(
        transitions_df.withColumn(
            SLICE_COLUMN, F.shiftright(F.coalesce(turn, F.lit(-(2**63))), SLICE_BITS)
        ),
        ["key"],
        ["turn", "role"],
        previous={"state": role, "previous_turn": turn},
    )
    error = (
        F.when(turn.isNull(), "unnumbered turn")
        .when((F.col("count") > 1) | (turn == F.col("previous_turn")), "repeated turn")
        .when(~template.allows(F.col("state"), role), "unexpected role")
    )
    validation_df = transitions_df.groupBy("key").agg(
        F.min(F.when(error.isNotNull(), F.struct(turn, error.alias("error")))).alias(
            "first"
        ),
        F.max(F.struct(turn, role)).alias("last"),
    )
    is_finished = F.col("last.role").isin(
        [name for name, role_spec in template.roles.items() if role_spec.final]
    )
    unfinished_error = F.struct("last.turn", F.lit("unfinished").alias("error"))
    first_error = F.coalesce("first", F.when(~is_finished, unfinished_error))
    return validation_df.select(
        "key.conv_id",
        first_error["error"].alias("error"),
        first_error["turn"].alias("error_turn"),
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Format `turns_df` (`conv_id`, `turn`, `role`, `text`) into one row per conversation.

    The output has `conv_id`, the formatted `text`, its `segments`, and the `error` and `error_turn`
    from `validate_turn_order`. Invalid conversations are also formatted, so nothing is silently
    dropped. For conversations too large for one row, use `emit_segments`.

    Null roles and text are treated as empty, and rows with a null `conv_id` form one conversation.
    Rows with a null `turn` sort first, ties are broken by formatted content, and duplicates are
    preserved. Other columns are ignored, and empty input gives empty output.
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "segments")))
    conversations_df = (
        emit_segments(turns_df, template)
        .groupBy(F.struct("conv_id").alias("key"))
        .agg(F.flatten(sorted_turns["segments"]).alias("segments"))
    )
    validation_df = validate_turn_order(turns_df, template).withColumn(
        "key", F.struct("conv_id")
    )
    text = F.array_join("segments.text", "").alias("text")
    return conversations_df.join(validation_df, "key").select(
        "conv_id", text, "segments", "error", "error_turn"
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Compute counts and SHA-256 digests to reconcile formatted conversations with the source.

    Turns are parsed from `text`, and the text to train on is selected by the `loss` flags in
    `segments`.
    """
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.parse(F.col("text")),
            "learned": template.unescaped(loss_text),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
        "error",
    )
