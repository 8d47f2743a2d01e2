"""Preference pairs for chat models: one shared prompt and two completions with loss masks.

Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Conversations are split into sections spanning this many turn numbers, one row per section.
SECTION_TURNS = 1024

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the roles that contribute to the loss. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>"
    after_turn: str = "\n"
    learned_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(F.transform(turns, lambda turn: self._written(turn)), "")

    def mask(self, turns: Column) -> Column:
        """Return loss mask spans covering the text and end marker of turns in ``learned_roles``.

        Spans are zero-based character offsets into the rendered text, and ``end`` is exclusive.
        """

        def add_turn(acc: Column, turn: Column) -> Column:
            start = (
                acc.position
                + len(self.before_role + self.after_role)
                + F.length(turn.role)
            )
            end = start + F.length(turn.text) + len(self.after_text)
            appended = F.array_append(
                acc.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn.role.isin(*self.learned_roles), appended).otherwise(
                acc.spans
            )
            return F.struct(
                (end + len(self.after_turn)).alias("position"), spans.alias("spans")
            )

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        initial = F.struct(F.lit(0).alias("position"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial, add_turn, lambda acc: acc.spans)

    def _written(self, turn: Column) -> Column:
        header = F.concat(F.lit(self.before_role), turn.role, F.lit(self.after_role))
        return F.concat(header, turn.text, F.lit(self.after_text + self.after_turn))


CHATML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHATML,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Render each conversation pair as a prompt (the common prefix) and two completions.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has ``conv_id``, ``section``, ``prompt``, ``prompt_turns``, the completions ``chosen``
    and ``rejected`` with their ``_turns`` and ``_mask`` columns, and ``trainable``, which is true
    when both loss masks are non-empty.

    A conversation produces one row (section 0) unless its turn numbers reach ``section_turns``.
    Longer conversations are split across rows to bound task memory; concatenate their texts in
    section order. Both versions must use the same turn numbers for their shared turns.

    Null roles and texts are treated as empty, null turns sort first, and null ids form one
    conversation. Rows are deduplicated, and ties on turn number are broken by role and text.
    Identical versions yield only a prompt; if one is missing, the other yields only a completion.
    """
    section = F.floor(F.greatest("turn", F.lit(0)) / section_turns)
    section_key = F.struct("conv_id", section.alias("section"))
    content = [
        F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")
    ]
    entry = F.struct(F.col("turn").cast("long").alias("turn"), *content)
    chosen_turns, rejected_turns = (
        df.select(
            section_key.alias("part"), F.lit(side).alias("side"), entry.alias("entry")
        )
        for side, df in zip(_SIDES, (chosen, rejected), strict=True)
    )
    turn_arrays = [
        F.sort_array(
            F.collect_set(F.when(F.col("side") == side, F.col("entry")))
        ).alias(side)
        for side in _SIDES
    ]
    sections = chosen_turns.union(rejected_turns).groupBy("part").agg(*turn_arrays)
    sections = sections.withColumn(
        "common", _count_common_prefix_turns(*map(F.col, _SIDES))
    )

    n_prompt_turns = F.col("prompt_turns")
    completion_cols = []
    for side in _SIDES:
        completion = F.slice(side, n_prompt_turns + 1, F.size(side))
        completion_cols += [
            template.render(completion).alias(side),
            F.size(completion).alias(f"{side}_turns"),
            template.mask(completion).alias(f"{side}_mask"),
        ]
    return (
        sections.join(_flag_common_prefix(sections), "part")
        .withColumn(
            "prompt_turns", F.when(F.col("agreeing"), F.col("common")).otherwise(0)
        )
        .select(
            "part.*",
            template.render(F.slice("chosen", 1, n_prompt_turns)).alias("prompt"),
            n_prompt_turns,
            *completion_cols,
        )
        .withColumn(
            "trainable", F.least(F.size("chosen_mask"), F.size("rejected_mask")) > 0
        )
    )


def _count_common_prefix_turns(chosen: Column, rejected: Column) -> Column:
    """Count the leading turns that have the same role and text in both arrays."""
    matches = F.zip_with(
        chosen,
        rejected,
        lambda a, b: a.role.eqNullSafe(b.role) & a.text.eqNullSafe(b.text),
    )
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _flag_common_prefix(sections: DataFrame) -> DataFrame:
    """Flag sections whose preceding sections are all identical in both versions.

    The window processes only one flag per section, so it doesn't shuffle any text.
    """
    window = Window.partitionBy("part.conv_id").orderBy("part.section")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_common = F.col("common") == F.greatest(*map(F.size, _SIDES))
    return sections.select("part", is_common.alias("is_common")).select(
        "part",
        F.coalesce(F.min("is_common").over(window), F.lit(True)).alias("agreeing"),
    )
