"""Convert multi-speaker dialogues into chat training examples using only Spark SQL.

A dialogue is rendered once per participant. That speaker is the assistant, all others are named
users, and the loss mask covers the assistant's turns::

    <|im_start|>user name=ada
    Ready?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

Turns are never truncated, and empty input returns no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import null_to_empty
from starmart.operators.joins import lookup_join
from starmart.operators.ordered import scan_in_order
from starmart.sources.scratch import materialise

MAX_TURNS = 512
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
# The turn markers of the ChatML format.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_SORT_COLUMNS = ("is_unnumbered", "turn", "speaker", "text")


def rotate_perspectives(
    turns: DataFrame, speaker_col: str = "role", max_turns: int = MAX_TURNS
) -> DataFrame:
    """Build one example per dialogue and participant from ``conv_id``, ``turn`` and ``text`` rows.

    The output columns are ``conv_id``, ``part``, the participant as ``assistant``, the rendered
    ``text``, ``n_turns`` and ``loss_spans``. Each loss span is a zero-based, end-exclusive
    character range covering the content and closing marker of one assistant turn.

    Dialogues longer than ``max_turns`` are split into parts to bound memory use per task, and each
    part is rendered once per participant who speaks in it. ``system`` is not a participant; a part
    with only system turns is rendered once, with a null assistant and no spans.

    A null speaker becomes ``unknown``, null text becomes empty, and rows with a null ``conv_id``
    form one dialogue. Null turn numbers sort last, ties are broken by speaker and then text, and
    duplicate rows are kept as separate turns. Turn markers inside the text are escaped by inserting
    a space. Other columns are ignored.
    """
    clean_turns = turns.select(
        "conv_id",
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        null_to_empty("text").alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS)))
    parts = _assign_part_numbers(clean_turns, max_turns)
    dialogues = parts.groupBy("conv_id", "part").agg(
        F.transform(sorted_turns, _format_message).alias("turns")
    )

    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    examples = dialogues.withColumn("assistant", F.explode_outer(participants))
    rendered = F.transform(
        "turns", lambda turn: F.concat(_format_header(turn), turn.body, F.lit("\n"))
    )
    return examples.select(
        "conv_id",
        "part",
        "assistant",
        F.array_join(rendered, "").alias("text"),
        F.size("turns").alias("n_turns"),
        _compute_loss_spans(F.col("turns")).alias("loss_spans"),
    )


def _assign_part_numbers(turns: DataFrame, max_turns: int) -> DataFrame:
    """Assign each turn a ``part`` number. Only dialogues longer than ``max_turns`` need a sort."""
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialise(
        turn_counts.filter(F.col("count") > max_turns).select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return turns.withColumn("part", F.lit(0).cast("long"))

    short_convs, long_convs = (
        lookup_join(turns, long_conv_ids, ["conv_id"], how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    # Use the partition id as a tiebreaker so the sort can split identical rows across partitions.
    numbered = scan_in_order(
        long_convs.withColumn("task", F.spark_partition_id()),
        [*_TURN_SORT_COLUMNS, "task"],
        group=["conv_id"],
        totals={"number": F.lit(1)},
    )
    part = F.call_function("div", F.col("number") - 1, F.lit(max_turns))
    return numbered.select(*turns.columns, part.alias("part")).union(
        short_convs.select("*", F.lit(0))
    )


def _format_message(turn: Column) -> Column:
    """Build a turn's role-independent fields, escaping name and content against marker injection."""
    content = F.replace(turn.text, F.lit("<|im_"), F.lit("< |im_"))
    return F.struct(
        turn.speaker.alias("speaker"),
        F.regexp_replace(turn.speaker, r"[\s<|>]", "_").alias("label"),
        F.concat(content, F.lit(TURN_END)).alias("body"),
    )


def _format_header(turn: Column) -> Column:
    role = (
        F.when(turn.speaker == SYSTEM, SYSTEM)
        .when(turn.speaker == F.col("assistant"), "assistant")
        .otherwise(F.concat(F.lit("user name="), turn.label))
    )
    return F.concat(F.lit(TURN_START), role, F.lit("\n"))


def _compute_loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(_format_header(turn))
        end = start + F.length(turn.body)
        appended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.speaker == F.col("assistant"), appended).otherwise(
            acc.spans
        )
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    initial_value = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial_value, accumulate_spans, lambda acc: acc.spans)
