"""Rebuild conversations from event logs and render them for training, using only built-in functions.

An event has ``conv_id``, ``turn`` (the zero-based message position), ``seq``, ``kind``, ``role`` and
``text``. Its ``kind`` determines how it affects that turn's message:

- ``message`` starts a new message;
- ``delta`` appends a streamed chunk;
- ``edit`` replaces the text;
- ``regenerate`` discards the current attempt and restarts from the event's text;
- ``delete`` removes the message.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    desc,
    floor,
    lag,
    length,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split_part,
    struct,
    transform,
    when,
)

from examlake.llm.documents import text_or_empty
from examlake.operators.joins import join_lookup

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
_PART_COLUMNS = ("conv_id", "part", "n_parts")
_LAST_PART = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing``.

    Roles and texts are escaped so they cannot inject a turn: backslashes are doubled, and a backslash
    is inserted after the first character of each delimiter and ``reserved`` string.
    """

    opening: str = "<s>"
    separator: str = "<sep>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {marker[:1] for marker in self.marks}
        if any(
            len(marker) < 2 or "\\" in marker or first_chars & set(marker[1:])
            for marker in self.marks
        ):
            raise ValueError(
                "A mark has two characters or more, no backslash, and no mark's start inside."
            )

    @property
    def marks(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        text = replace(text, lit("\\"), lit("\\\\"))
        for marker in self.marks:
            text = replace(text, lit(marker), lit(f"{marker[0]}\\{marker[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse ``formatted`` back into an array of (``role``, ``text``) structs."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                self.unescape(split_part(turn, lit(self.separator), lit(n)))
                for n in (1, 2)
            )
            return struct(role.alias("role"), text.alias("text"))

        turn_pattern = rf"(?s)\Q{self.opening}\E(.*?)\Q{self.closing}\E"
        return transform(
            regexp_extract_all(formatted, lit(turn_pattern), 1), parse_turn
        )

    def loss_text(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the training target: the ``loss_mask`` spans, unescaped and joined without a separator."""
        spans = transform(
            loss_mask, lambda span: formatted.substr(span["start"] + 1, span["length"])
        )
        return self.unescape(array_join(spans, ""))


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert each completed turn (``conv_id``, ``turn``, ``role``, ``text``) to a ``message`` event."""
    seq = lit(None).cast("long").alias("seq")
    kind = lit("message").alias("kind")
    return turns.select("conv_id", "turn", seq, kind, "role", "text")


def replay_events(events: DataFrame, turns_per_part: int = 128) -> DataFrame:
    """Replay the event log and return the final state of each message.

    Output columns are ``conv_id``, ``part``, ``n_parts``, ``turn``, ``message``, ``role`` and ``text``.
    Conversations are partitioned into parts of ``turns_per_part`` turns so that very long ones are
    distributed across tasks. Null turns go into a final part.

    Events are applied in ``seq`` order, nulls last, with ties broken by kind (descending), role, then
    text. Events with the same non-null ``seq`` in a turn are redeliveries and are deduplicated. Unknown
    kinds are ignored. Multiple messages in a turn are all retained and numbered by ``message``. Each
    message takes the first non-null role among its events. Null roles and texts become empty strings,
    and rows with a null ``conv_id`` form a single conversation.
    """
    turn = col("turn").cast("long")
    events_with_part = events.where(col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        coalesce(floor(turn / turns_per_part), lit(_LAST_PART)).alias("part"),
        turn,
        "seq",
        "kind",
        col("role").cast("string"),
        text_or_empty().alias("text"),
    )
    multipart_convs = (
        events_with_part.groupBy("conv_id")
        .agg(count_distinct("part").alias("n_parts"))
        .where("n_parts > 1")
    )
    event_log = (
        join_lookup(events_with_part, multipart_convs, ["conv_id"])
        .fillna({"n_parts": 1})
        .repartition(*_PART_COLUMNS)
    )

    turn_window = Window.partitionBy(*_PART_COLUMNS, "turn")
    ordered_window = turn_window.orderBy(
        asc_nulls_last("seq"), desc("kind"), asc_nulls_last("role"), "text"
    )
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    versioned_events = (
        event_log.withColumn(
            "redelivered", lag("seq").over(ordered_window) == col("seq")
        )
        .where("redelivered IS NOT TRUE")
        .withColumns(
            {
                "step": row_number().over(ordered_window),
                "message": count_if(col("kind") == "message").over(cumulative_window),
                "version": count_if(col("kind") != "delta").over(cumulative_window),
            }
        )
    )
    latest_version = F.max("version").over(
        Window.partitionBy(*_PART_COLUMNS, "turn", "message")
    )
    return (
        versioned_events.withColumn("stands", col("version") == latest_version)
        .groupBy(*_PART_COLUMNS, "turn", "message")
        .agg(
            min_by("role", when(col("role").isNotNull(), col("step"))).alias("role"),
            concat_in_order(when(col("stands"), col("text")), col("step")).alias(
                "text"
            ),
            bool_or(col("stands") & (col("kind") == "delete")).alias("deleted"),
        )
        .where("NOT deleted")
        .drop("deleted")
        .fillna({"role": ""})
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    turns_per_part: int = 128,
) -> DataFrame:
    """Render messages from :func:`replay_events` as ``formatted`` text, one row per ``conv_id`` and ``part``.

    ``n_parts`` is 1 for a typical conversation; concatenate the parts in order to rebuild a longer one.
    ``loss_mask`` lists the spans of ``target_role`` text in ``formatted``, each as a zero-based ``start``
    and a ``length`` in code points. A part whose messages are all deleted produces no row.
    """
    opening, separator, closing = map(
        lit, (template.opening, template.separator, template.closing)
    )
    escaped_messages = replay_events(events, turns_per_part).withColumn(
        "text", template.escape(col("text"))
    )
    turns = escaped_messages.withColumn(
        "rendered",
        concat(opening, template.escape(col("role")), separator, "text", closing),
    )
    part_window = Window.partitionBy(*_PART_COLUMNS).orderBy(
        asc_nulls_last("turn"), "message"
    )
    turns_with_offsets = turns.withColumn(
        "end", F.sum(length("rendered")).over(part_window).cast("int")
    )
    start = col("end") - len(template.closing) - length("text")
    span = struct(start.alias("start"), length("text").alias("length"))
    return turns_with_offsets.groupBy(*_PART_COLUMNS).agg(
        concat_in_order(col("rendered"), col("end")).alias("formatted"),
        sort_array(collect_list(when(col("role") == target_role, span))).alias(
            "loss_mask"
        ),
    )


def concat_in_order(text: Column, sort_key: Column) -> Column:
    """Build an aggregate that concatenates a group's non-null texts in ascending ``sort_key`` order."""
    sorted_chunks = sort_array(
        collect_list(struct(sort_key.alias("order"), text.alias("text")))
    )
    return array_join(sorted_chunks["text"], "")
