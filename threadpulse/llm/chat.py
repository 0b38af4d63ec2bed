"""Expand conversations into one training example per reply, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.text import empty_if_null
from threadpulse.operators.partitioning import as_lookup
from threadpulse.storage import materialize

# Conversations with more examples are split across tasks, in shards of this many examples.
EXAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Serialization format of a turn: ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Delimiters and ``reserved`` strings inside a role or text are escaped by inserting a backslash
    after their first character, and existing backslashes are doubled. This prevents a text from
    injecting a fake turn and keeps the encoding reversible.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear in an escaped role or text."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        control_pattern = "|".join(map(_escape_regex, self.controls))
        return F.regexp_replace(text, f"(?s)(?={control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            header = F.substring_index(turn, self.role_end, 1)
            return F.struct(
                self.unescape(F.substr(header, F.lit(len(self.turn_start) + 1))).alias(
                    "role"
                ),
                self.unescape(F.substring_index(turn, self.role_end, -1)).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, _escape_regex(self.turn_end)), ""),
            parse_turn,
        )


DEFAULT_TEMPLATE = ChatTemplate()


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one training example per reply from rows of ``(conv_id, turn, role, text)``.

    Each example has its ``conv_id``, a zero-based ``example`` index, and a ``text`` containing the
    ``n_turns`` turns up to and including the reply. The loss mask covers only the reply's text: the
    zero-based code point range ``[loss_start, loss_end)``. ``is_whole`` flags examples that span
    the full conversation. With ``keep_unanswered``, every conversation gets such an example, with
    an empty loss mask if necessary. The output is partitioned by ``conv_id`` and ``share``, the
    zero-based index of a shard of consecutive examples.

    Null roles and texts are treated as empty strings. Turns with a null ``turn`` sort last; ties
    are all kept and ordered by role and text. Rows with a null ``conv_id`` are dropped. Extra
    columns are ignored, and empty input produces empty output. Nothing is truncated: an example
    stores its full context in a single value, and no task aggregates more than that.
    """
    shards = _render_conversations(
        _shard_conversations(turns, trained_role),
        template,
        trained_role,
        keep_unanswered,
    )
    shard_offset = F.col("share") * EXAMPLES_PER_SHARD
    targets = F.posexplode(F.slice("targets", shard_offset + 1, EXAMPLES_PER_SHARD))
    return shards.select(
        "conv_id", "share", "text", targets.alias("step", "target")
    ).select(
        "conv_id",
        (shard_offset + F.col("step")).alias("example"),
        "target.n_turns",
        F.left("text", "target.end").alias("text"),
        "target.loss_start",
        "target.loss_end",
        "target.is_whole",
        "share",
    )


def extract_trainable_text(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Return the unescaped text covered by the loss mask of an `expand_replies` example."""
    return template.unescape(
        F.expr("substr(text, loss_start + 1, loss_end - loss_start)")
    )


def _shard_conversations(turns: DataFrame, trained_role: str) -> DataFrame:
    """Replicate each turn to every shard (``share``) that needs it, which is usually just one.

    A conversation's output grows quadratically with its length, too fast for a single task. Each
    shard gets the turns through the next shard's first reply, so it can tell that more turns follow.
    """
    valid_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        *(empty_if_null(F.col(name)).alias(name) for name in ("role", "text")),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"))
    replies = valid_turns.filter(F.col("role") == trained_role).select(
        "conv_id", "turn", (F.row_number().over(turn_window) - 1).alias("example")
    )
    is_shard_start = (F.col("example") > 0) & (
        F.col("example") % EXAMPLES_PER_SHARD == 0
    )
    shard_bounds = replies.groupBy("conv_id").agg(
        F.floor(F.count("*") / EXAMPLES_PER_SHARD).cast("int").alias("last"),
        F.collect_list(F.when(is_shard_start, F.col("turn"))).alias("openers"),
    )
    first_shard_sql = "size(filter(openers, opener -> turn IS NULL OR opener < turn))"
    return valid_turns.join(
        as_lookup(materialize(shard_bounds.filter("last > 0"))), "conv_id", "left"
    ).select(
        *valid_turns.columns,
        F.expr(
            f"explode(coalesce(sequence({first_shard_sql}, last), array(0))) AS share"
        ),
    )


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, trained_role: str, keep_unanswered: bool
) -> DataFrame:
    """Render each conversation shard as ``text``, with the offsets of its examples in ``targets``."""
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    shard_window = Window.partitionBy("conv_id", "share")
    turn_window = shard_window.orderBy(F.asc_nulls_last("turn"), "role", "text")
    numbered = turns.withColumns(
        {
            "n_turns": F.row_number().over(turn_window),
            "is_whole": F.lead("role").over(turn_window).isNull(),
        }
    )
    escaped = numbered.withColumn("text", template.escape(F.col("text")))
    is_reply = F.col("role") == trained_role
    rendered = escaped.select(
        "conv_id",
        "share",
        "n_turns",
        "is_whole",
        (is_reply | (F.col("is_whole") & F.lit(keep_unanswered))).alias("is_target"),
        F.when(is_reply, F.length("text")).otherwise(0).alias("loss_chars"),
        F.concat(header, "text", F.lit(template.turn_end)).alias("text"),
    )
    end_offset = F.sum(F.length("text")).over(shard_window.orderBy("n_turns"))
    loss_end = F.col("end") - len(template.turn_end)
    target = F.struct(
        "n_turns",
        "end",
        (loss_end - F.col("loss_chars")).alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_whole",
    )
    texts = F.sort_array(F.collect_list(F.struct("n_turns", "text"))).text
    targets = F.sort_array(F.collect_list(F.when(F.col("is_target"), target)))
    return (
        rendered.withColumn("end", end_offset.cast("int"))
        .groupBy("conv_id", "share")
        .agg(F.array_join(texts, "").alias("text"), targets.alias("targets"))
    )


def _escape_regex(text: str) -> str:
    """Return a regex that matches ``text`` literally. ``text`` must not contain a backslash."""
    return rf"\Q{text}\E"
