"""Perspective rotation: every dialogue once from each participant's point of view.

For every participant of a dialogue, the same turns are rendered again with
that speaker as the assistant and all others as named users. Only the
assistant's words are to be learned, so each turn comes with the mask for that.
The turns of one view, in order, are one training example; they stay separate
rows, so a dialogue of any length needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Speakers who set the scene: they are shown as they are and have no view of their own.
NARRATORS = ("system",)
_OPEN, _CLOSE, _END = "<|", "|>", "<|end|>\n"


def rotate_perspectives(
    turns: DataFrame, dialogue: str = "conv_id", turn: str = "turn", speaker: str = "role",
    text: str = "text", narrators: tuple[str, ...] = NARRATORS,
) -> DataFrame:
    """One row per dialogue, participant and turn.

    Columns: the dialogue and turn as given, ``perspective`` (the participant
    whose view it is), ``speaker``, ``rendered`` (the turn in chat format),
    ``learn`` (whether its words are to be learned) and ``mask_start`` and
    ``mask_end``, the code points of ``rendered`` that the mask covers (equal
    where there is nothing to learn). Turn openers inside a text are broken up,
    so a text cannot pose as another turn. A turn without a speaker is by
    "unknown"; a null text is empty. Rows without a dialogue key form no
    dialogue and give no rows. A dialogue in which only narrators speak gives
    none either. Repeated rows are rendered each. Turns with equal numbers stand
    in order of ``speaker``, then of ``rendered``.
    """
    said = turns.where(F.col(dialogue).isNotNull()).select(
        F.col(dialogue).alias("dialogue"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
        F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(_OPEN), F.lit("< |")).alias("said"),
    )
    views = (
        said.select("dialogue", F.col("speaker").alias("perspective"))
        .where(~F.col("perspective").isin(*narrators))
        .distinct()
    )
    learn = F.col("speaker") == F.col("perspective")
    header = (
        F.when(learn, F.lit(f"{_OPEN}assistant{_CLOSE}\n"))
        .when(F.col("speaker").isin(*narrators), F.concat(F.lit(_OPEN), "speaker", F.lit(f"{_CLOSE}\n")))
        .otherwise(
            F.concat(
                F.lit(f"{_OPEN}user{_CLOSE}"), F.replace("speaker", F.lit(_OPEN), F.lit("< |")), F.lit("\n")
            )
        )
    )
    start = F.char_length("header")
    return (
        said.join(views, "dialogue")
        .withColumn("learn", learn)
        .withColumn("header", header)
        .select(
            F.col("dialogue").alias(dialogue),
            F.col("turn").alias(turn),
            "perspective",
            "speaker",
            F.concat("header", "said", F.lit(_END)).alias("rendered"),
            "learn",
            start.alias("mask_start"),
            F.when(F.col("learn"), start + F.char_length("said") + len(_END) - 1)
            .otherwise(start)
            .alias("mask_end"),
        )
    )
