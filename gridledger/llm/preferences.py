"""Format preference pairs for training using only built-in DataFrame functions.

Two conversations with the same id are compared turn by turn. Their longest common prefix is
rendered once as the prompt. The remainder of each is rendered as a completion with a
character-level loss mask.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.sinks.scratch import materialize_result

SIDES = ("chosen", "rejected")
TURNS_PER_CHUNK = 512
MASK_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, `separator`, text, `closing`, `gap`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def defused(self, text: Column) -> Column:
        """Escape turn markers by inserting a space, so a message cannot inject a new turn."""
        for marker in (self.opening, self.closing):
            if len(marker) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        return text

    def header(self, message: Column) -> Column:
        return F.concat(F.lit(self.opening), message.role, F.lit(self.separator))

    def render(self, messages: Column) -> Column:
        suffix = F.lit(self.closing + self.gap)
        turns = F.transform(
            messages, lambda msg: F.concat(self.header(msg), msg.text, suffix)
        )
        return F.array_join(turns, "")

    def mask(self, messages: Column) -> Column:
        """Return loss mask spans covering the trained role's texts and closing markers.

        Spans are code point offsets into the output of `render`.
        """

        def add_message(acc: Column, message: Column) -> Column:
            start = acc.length + F.length(self.header(message))
            end = start + F.length(message.text) + len(self.closing)
            appended = F.array_append(
                acc.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(message.role == self.trained_role, appended).otherwise(
                acc.spans
            )
            return F.struct((end + len(self.gap)).alias("length"), spans.alias("spans"))

        initial = F.struct(
            F.lit(0).alias("length"), F.array().cast(MASK_TYPE).alias("spans")
        )
        return F.aggregate(messages, initial, add_message, lambda acc: acc.spans)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_piece: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Render each pair of conversations, given as rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `piece`, `prompt_turns`, `prompt`, `chosen`, `chosen_mask`, `rejected`,
    `rejected_mask` and `is_trainable`, which is true if both completions contain a turn by the
    trained role. A pair produces a single row, with `piece` 0, unless its turn numbers reach
    `turns_per_piece`. It is then split into one chunk per range of that many turn numbers, so a
    conversation never has to fit in one task. Concatenate the chunks' texts in `piece` order; mask
    offsets are relative to their own chunk.

    Turns are aligned by number, and a turn missing from either side ends the prompt. Identical
    conversations have empty completions, and an unpaired conversation has an empty prompt. Null
    text is treated as empty, and a null role becomes the template's unknown role. Rows with a null
    id or turn are dropped. Rows for the same turn are deduplicated by taking the maximum by role,
    then text. Other columns are ignored.
    """
    turns = materialize_result(
        chosen.sparkSession, lambda: _align_turns(chosen, rejected, template)
    )
    turns = turns.withColumn("piece", F.floor(F.col("turn") / turns_per_piece))

    def collect_sorted_messages(side: str, condition: Column) -> Column:
        keyed_message = F.when(
            condition & F.col(side).isNotNull(), F.struct("turn", side)
        )
        return F.sort_array(F.collect_list(keyed_message))[side]

    is_prompt = F.col("fork").isNull() | (F.col("turn") < F.col("fork"))
    # The aggregation reuses the join's partitioning, so they share a shuffle.
    chunks = (
        turns.join(_find_divergence_points(turns), ["conv_id", "piece"])
        .withColumn("rejected", F.expr("if(is_same, chosen, rejected)"))
        .groupBy("conv_id", "piece", "is_trainable")
        .agg(
            collect_sorted_messages("chosen", is_prompt).alias("prompt"),
            *(collect_sorted_messages(side, ~is_prompt).alias(side) for side in SIDES),
        )
    )
    return chunks.select(
        "conv_id",
        "piece",
        F.size("prompt").alias("prompt_turns"),
        template.render(F.col("prompt")).alias("prompt"),
        template.render(F.col("chosen")).alias("chosen"),
        template.mask(F.col("chosen")).alias("chosen_mask"),
        template.render(F.col("rejected")).alias("rejected"),
        template.mask(F.col("rejected")).alias("rejected_mask"),
        "is_trainable",
    )


def _find_divergence_points(turns: DataFrame) -> DataFrame:
    """Return each chunk with its pair's first differing turn (`fork`) and `is_trainable` flag.

    A pair is trainable if the trained role replies on both sides at or after that turn.
    """
    chunks = turns.groupBy("conv_id", "piece").agg(
        F.min(F.when(~F.col("is_same"), F.col("turn"))).alias("fork"),
        *(
            F.max(F.when(F.col(f"{side}_replies"), F.col("turn"))).alias(side)
            for side in SIDES
        ),
    )
    first_diff = F.min("fork")
    is_trainable = (
        (F.max("chosen") >= first_diff) & (F.max("rejected") >= first_diff)
    ).eqNullSafe(True)
    pairs = chunks.groupBy("conv_id").agg(
        first_diff.alias("fork"), is_trainable.alias("is_trainable")
    )
    return chunks.select("conv_id", "piece").join(pairs, "conv_id")


def _align_turns(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Return one row per turn with each side's message, or null where it is missing.

    Identical messages (`is_same`) are stored only once, in `chosen`.
    """
    message = F.struct(
        template.defused(F.coalesce("role", F.lit(template.unknown_role))).alias(
            "role"
        ),
        template.defused(F.coalesce("text", F.lit(""))).alias("text"),
    )
    chosen_turns, rejected_turns = (
        df.select("conv_id", "turn", message.alias(side))
        for df, side in zip((chosen, rejected), SIDES)
    )
    return (
        chosen_turns.unionByName(rejected_turns, allowMissingColumns=True)
        .dropna(subset=["conv_id", "turn"])
        .groupBy("conv_id", "turn")
        .agg(*(F.max(side).alias(side) for side in SIDES))
        .withColumns(
            {f"{s}_replies": F.col(s).role == template.trained_role for s in SIDES}
        )
        .withColumn("is_same", F.equal_null(*SIDES))
        .withColumn("rejected", F.when(~F.col("is_same"), F.col("rejected")))
    )
