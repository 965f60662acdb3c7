"""Convert conversations into training examples, one per assistant reply.

Each turn is formatted as ``<turn role>``, a newline, the text, ``</turn>`` and a newline. Angle brackets
in roles and texts are escaped so that content cannot be mistaken for a turn delimiter.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lead,
    least,
    left,
    length,
    lit,
    replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from wordtide import settings

_OPEN = "<turn "
_AFTER_ROLE = ">\n"
_CLOSE = "</turn>\n"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    """Escape ampersands and angle brackets. ``unescape`` is the exact inverse."""
    for plain, escaped in _ESCAPES:
        text = replace(text, lit(plain), lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Restore the original text from the output of ``escape``."""
    for plain, escaped in reversed(_ESCAPES):
        text = replace(text, lit(escaped), lit(plain))
    return text


def prefix_examples(
    turns: DataFrame,
    assistant: str = "assistant",
    keep_unanswered: bool = False,
    chars_per_task: int = 1 << 24,
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per assistant turn.

    Each example's ``text`` contains the ``n_turns`` formatted turns up to and including that reply. The
    loss mask covers only the reply, as zero-based code point offsets ``[loss_start, loss_end)``.
    ``is_last`` marks a conversation's longest example. Turns after the last reply contribute no loss
    and are dropped, unless ``keep_unanswered`` is set, which adds a final example with an empty mask.

    Each conversation is aggregated into one row, since its last example needs the full transcript anyway.
    Output size is quadratic in conversation length, so output above ``chars_per_task`` is split across tasks.

    Null texts and roles are treated as empty. Turns are ordered by ``turn`` (nulls last), then role and
    text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    Empty input produces no examples, and other columns are ignored.
    """
    conversations = _build_transcripts(turns, assistant, keep_unanswered)
    num_splits = ceil(
        size("targets").cast("bigint") * length("transcript") / chars_per_task
    )
    conversations = conversations.withColumn(
        "shares", least(num_splits, size("targets"))
    )

    oversized = conversations.filter(col("shares") > 1).withColumn(
        "share", explode(sequence(lit(1), "shares"))
    )
    split_targets = F.filter(
        "targets", lambda _, index: index % col("shares") + 1 == col("share")
    )
    oversized = oversized.withColumn("targets", split_targets)
    oversized = oversized.repartition(
        settings.shuffle_partitions(turns.sparkSession), "conv_id", "share"
    ).drop("share")

    examples = (
        conversations.filter(col("shares") <= 1)
        .unionByName(oversized)
        .select("*", inline("targets"))
    )
    return examples.select(
        "conv_id",
        "n_turns",
        left("transcript", col("end").cast("int")).alias("text"),
        "loss_start",
        "loss_end",
        (col("n_turns") == col("last_target")).alias("is_last"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(_OPEN) + 1)), _AFTER_ROLE, 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(text, _CLOSE), ""), parse_turn)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation checksums to verify that turns are unchanged and each reply is trained on once.

    Returns ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline for each turn), parsed
    from the last example; ``loss_chars`` and ``loss_sha256`` for the text covered by the loss masks,
    unescaped and in order; and the total ``formatted_chars`` across all ``n_examples`` examples.
    """
    loss_text = substr(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    parsed = examples.select(
        "conv_id",
        struct("n_turns", unescape(loss_text).alias("text")).alias("reply"),
        when(col("is_last"), parse_turns(col("text"))).alias("turns"),
        length("text").alias("chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _build_transcripts(
    turns: DataFrame, assistant: str, keep_unanswered: bool
) -> DataFrame:
    """Build each conversation's formatted ``transcript`` and ``targets`` (example end and loss mask offsets)."""
    turns = turns.select(
        "conv_id",
        "turn",
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    body = escape(col("text"))
    is_reply = col("role") == assistant
    formatted = concat(
        lit(_OPEN), escape(col("role")), lit(_AFTER_ROLE), body, lit(_CLOSE)
    )
    turns_with_offsets = turns.select(
        "conv_id",
        formatted.alias("written"),
        row_number().over(turn_window).alias("n_turns"),
        F.sum(length(formatted))
        .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("end"),
        when(is_reply, length(body)).otherwise(0).alias("trained"),
        (
            is_reply | (lit(keep_unanswered) & lead("role").over(turn_window).isNull())
        ).alias("is_target"),
    )
    loss_end = col("end") - len(_CLOSE)
    target = struct(
        "n_turns",
        "end",
        (loss_end - col("trained")).alias("loss_start"),
        loss_end.alias("loss_end"),
    )
    return turns_with_offsets.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "written")))["written"], ""
        ).alias("transcript"),
        sort_array(collect_list(when(col("is_target"), target))).alias("targets"),
        F.max(when(col("is_target"), col("n_turns"))).alias("last_target"),
    )
