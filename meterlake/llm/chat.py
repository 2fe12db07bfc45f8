r"""Convert conversations to training examples by prefix-target expansion, and reconstruct them from those examples.

Each assistant turn becomes one example: all preceding turns are the context, and the loss covers only its text. A turn
is serialized as ``<turn><role>ROLE</role>TEXT</turn>`` plus a newline. Roles and texts are escaped by doubling each
backslash and inserting one after the ``<`` of a control tag, which prevents turn injection and round-trips exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    length,
    lit,
    max_by,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

TURN_START = "<turn><role>"
ROLE_END = "</role>"
TURN_END = "</turn>\n"
TRAINED_ROLE = "assistant"

# Output grows quadratically with conversation length. Above this size, a conversation's examples are split across tasks.
CHARS_PER_TASK = 8 * 2**20


def escape(text: Column) -> Column:
    return regexp_replace(text, r"\\|<(?=/?(?:turn|role)>)", r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_conversations(
    turns: DataFrame, keep_tails: bool = False, chars_per_task: int = CHARS_PER_TASK
) -> DataFrame:
    """Expand ``conv_id, turn, role, text`` rows into ``conv_id, n_turns, text, loss_start, loss_length`` examples.

    The loss covers ``loss_length`` code points of ``text`` from zero-based offset ``loss_start``. Trailing turns with
    no assistant reply are dropped, unless ``keep_tails`` adds the full conversation as an example with an empty loss.

    Rows are ordered by turn (nulls first), then by role and text. Duplicate rows count as separate turns, a null role
    or text is treated as empty, and a row with a null ``conv_id`` is its own conversation. Other columns are ignored.
    Turns are shuffled once, before expansion. Each conversation must fit in a single row, as its last example does.
    """
    turn_struct = struct(
        "turn", *[coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    )
    grouped = (
        turns.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(sort_array(collect_list(turn_struct)).alias("turns"))
    )
    turn_arrays = grouped.union(
        turns.filter("conv_id IS NULL").select("conv_id", array(turn_struct))
    )

    def render_turn(turn: Column) -> Column:
        return concat(
            lit(TURN_START),
            escape(turn["role"]),
            lit(ROLE_END),
            escape(turn["text"]),
            lit(TURN_END),
        )

    def build_target(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == TRAINED_ROLE
        is_last = index + 1 == size("turns")
        loss_length = (
            when(is_reply, length(escape(turn["text"]))).otherwise(0).cast("bigint")
        )
        example = struct((index + 1).alias("n_turns"), loss_length.alias("loss_length"))
        return when(is_reply | (is_last & lit(keep_tails)), example)

    conversations = turn_arrays.select(
        "conv_id",
        transform("turns", render_turn).alias("rendered"),
        array_compact(transform("turns", build_target)).alias("targets"),
    )
    n_bytes = aggregate(
        "rendered", lit(0).cast("bigint"), lambda acc, turn: acc + octet_length(turn)
    )
    sized = conversations.withColumn(
        "per_task", ceil(lit(chars_per_task) / n_bytes).cast("int")
    )
    is_long = size("targets") > col("per_task")
    repartitioned = (
        sized.filter(is_long)
        .withColumn("first", explode(sequence(lit(1), size("targets"), "per_task")))
        .repartition(
            int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "conv_id",
            "first",
        )
        .withColumn("targets", F.slice("targets", "first", "per_task"))
        .drop("first")
    )
    examples = (
        sized.filter(~is_long)
        .union(repartitioned)
        .select("conv_id", "rendered", inline("targets"))
    )
    return examples.withColumn(
        "text", array_join(F.slice("rendered", 1, "n_turns"), "")
    ).select(
        "conv_id",
        "n_turns",
        "text",
        (length("text") - len(TURN_END) - col("loss_length")).alias("loss_start"),
        "loss_length",
    )


def parse_turns(text: Column) -> Column:
    """Parse an example into an array of unescaped ``role, text`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, ROLE_END, 1)
        content = substring_index(turn, ROLE_END, -1)
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(
        regexp_extract_all(text, lit(f"(?s){TURN_START}(.*?){TURN_END}"), 1), parse_turn
    )


def reconstruct_conversations(examples: DataFrame) -> DataFrame:
    """Rebuild each conversation's ``turns``, ordered ``trained`` texts and ``formatted_chars`` from its examples.

    Examples with a null ``conv_id`` are dropped.
    """
    target_text = unescape(
        substring(
            "text", (col("loss_start") + 1).cast("int"), col("loss_length").cast("int")
        )
    )
    return (
        examples.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(
            parse_turns(max_by("text", "n_turns")).alias("turns"),
            sort_array(collect_list(struct("n_turns", target_text.alias("text"))))[
                "text"
            ].alias("trained"),
            F.sum(length("text")).alias("formatted_chars"),
        )
    )
