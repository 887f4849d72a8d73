r"""Conversations as training examples, one per assistant turn. Built-in functions only.

A turn is written ``<turn><role>user</role>Hello</turn>`` and a line break. Where a role or text holds one of those
four markers itself, a backslash goes after its ``<``. So does one more where backslashes already stand there, which
makes the escape reversible, and all other text stays as it is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lead,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from fleetposture.llm.corpus import or_empty
from fleetposture.operators.frames import union_by_name

TRAINED_ROLE = "assistant"
EXAMPLES_PER_BLOCK = 32

_MARKER_LOOKAHEAD = r"(?=\\*/?(?:turn|role)>)"
_TURN = r"(?s)<turn><role>(.*?)</role>(.*?)</turn>\n"
_TURN_END = "</turn>\n"


def escape_markers(text: Column) -> Column:
    return regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def build_prefix_target_examples(
    turns: DataFrame, keep_unanswered: bool = False
) -> DataFrame:
    """One example per assistant row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with all turns before it.

    Returns ``conv_id``, ``n_turns`` in the example, its ``text``, whether it ``is_whole`` conversation, and the loss
    mask ``loss_start`` to ``loss_end``: the code points, counted from 0, of the last reply and of nothing else. With
    ``keep_unanswered``, a conversation that does not end in a reply also gives one whole example with an empty mask.

    Null roles and texts are empty. Rows go by ``turn`` with null last, then by role and text; a repeated row is a
    turn of its own. Rows without ``conv_id`` are one conversation. Other columns are ignored.
    """
    return union_by_name(build_examples_by_length(turns, keep_unanswered))


def build_examples_by_length(
    turns: DataFrame, keep_unanswered: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The ``prefix_target_examples`` of the short conversations, and those of the long ones.

    A conversation has to fit in a row, since its last example holds all of it. Its examples together grow with the
    square of its length, so those of a long one are dealt out to tasks in blocks. Those of a short one stay in the task
    that formatted it, where a caller can group them by ``conv_id`` without shuffling the text again.
    """
    transcripts = _build_transcripts(turns, keep_unanswered)
    is_long = size("targets") > EXAMPLES_PER_BLOCK
    firsts = sequence(lit(1), size("targets"), lit(EXAMPLES_PER_BLOCK))
    blocks = transcripts.filter(is_long).withColumn("first", explode(firsts))
    blocks = blocks.withColumn(
        "targets", F.slice("targets", col("first"), EXAMPLES_PER_BLOCK)
    )
    return _explode_examples(transcripts.filter(~is_long)), _explode_examples(
        blocks.repartition("conv_id", "first")
    )


def parse_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of every turn of a formatted example, as they were before formatting."""
    roles, texts = (
        transform(regexp_extract_all(text, lit(_TURN), group), unescape)
        for group in (1, 2)
    )
    return zip_with(
        roles, texts, lambda role, said: struct(role.alias("role"), said.alias("text"))
    )


def extract_target_text() -> Column:
    """What lies under an example's loss mask, as it was before formatting."""
    return unescape(expr("substring(text, loss_start + 1, loss_end - loss_start)"))


def _build_transcripts(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Each conversation formatted once, with ``targets``: where in it each example and its mask end."""
    plain = turns.select(
        "conv_id",
        "turn",
        *(or_empty(col(name)).alias(name) for name in ("role", "text"))
    )
    # Left to the window, the shuffle would carry each text three times: plain, escaped and written.
    escaped = plain.repartition("conv_id").withColumn(
        "body", escape_markers(col("text"))
    )
    written = concat(
        lit("<turn><role>"),
        escape_markers(col("role")),
        lit("</role>"),
        col("body"),
        lit(_TURN_END),
    )
    along = Window.partitionBy("conv_id").orderBy(
        col("turn").asc_nulls_last(), "role", "text"
    )
    placed = escaped.withColumn("written", written).withColumns(
        {
            "n_turns": row_number().over(along),
            "end": F.sum(length("written")).over(
                along.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "is_whole": lead("role").over(along).isNull(),
        }
    )
    is_reply = col("role") == TRAINED_ROLE
    loss_end = col("end") - len(_TURN_END)
    loss_start = loss_end - when(is_reply, length("body")).otherwise(0)
    target = struct(
        "n_turns",
        "end",
        "is_whole",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
    )
    wanted = is_reply | col("is_whole") & lit(keep_unanswered)
    return placed.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "written")))["written"], ""
        ).alias("transcript"),
        sort_array(collect_list(when(wanted, target))).alias("targets"),
    )


def _explode_examples(transcripts: DataFrame) -> DataFrame:
    return transcripts.select("conv_id", "transcript", inline("targets")).selectExpr(
        "conv_id",
        "n_turns",
        "left(transcript, end) AS text",
        "is_whole",
        "loss_start",
        "loss_end",
    )
