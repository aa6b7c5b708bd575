"""Format conversations as training text with a loss mask and parse them back, using only native Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_subtract,
    when,
)

from tillmark.llm.frames import find_hot_keys, indices, let, salted_join, text_or_empty
from tillmark.operators.ordering import with_running_totals
from tillmark.runtime import materialise

TURNS_PER_SEGMENT = 1024
MAX_BROADCAST_CONVERSATIONS = 100_000


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


@dataclass(frozen=True)
class ChatTemplate:
    """The markers (special tokens) that define a chat format.

    Formatted text starts with ``begin``. Each message is wrapped in its role's opening and closing markers, with
    ``separator`` between merged turns. For a role not in ``roles``, its name is written between the first two
    ``other_role`` markers. Markers are bracketed names, so joining text to a marker cannot form another marker.
    """

    begin: str
    separator: str
    roles: Mapping[str, tuple[str, str]]
    other_role: tuple[str, str, str]
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        all_bracketed = all(
            re.fullmatch(r"[\[<][^\[\]<>&]+[\]>]", marker) for marker in self.markers
        )
        if not all_bracketed or len(set(self.markers)) < len(self.markers):
            raise ValueError(
                "markers must be distinct names in angle or square brackets"
            )

    @property
    def markers(self) -> list[str]:
        return [
            self.begin,
            self.separator,
            *(tag for pair in self.roles.values() for tag in pair),
            *self.other_role,
        ]

    def escape(self, text: Column) -> Column:
        """Encode the first character of each marker and of ``&#`` as a numeric reference. Other brackets are kept."""
        for reserved in ("&#", *self.markers):
            text = replace(
                text, lit(reserved), lit(_to_char_reference(reserved[0]) + reserved[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        for character in "[<&":
            text = replace(text, lit(_to_char_reference(character)), lit(character))
        return text

    def opening(self, role: Column) -> Column:
        fallback = concat(
            lit(self.other_role[0]), self.escape(role), lit(self.other_role[1])
        )
        return coalesce(
            *(when(role == name, pair[0]) for name, pair in self.roles.items()),
            fallback,
        )

    def closing(self, role: Column) -> Column:
        role_cases = (when(role == name, pair[1]) for name, pair in self.roles.items())
        return coalesce(*role_cases, lit(self.other_role[2]))


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    separator="[SEP]",
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANS]", "</s>"),
    },
    other_role=("[ROLE]", "[TEXT]", "[/TEXT]"),
)


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into messages with ``role`` and ``texts`` fields."""

    def append_boundary(starts: Column, index: Column) -> Column:
        same_role = get(turns, index - 1)["role"] == get(turns, index)["role"]
        return when(same_role, starts).otherwise(concat(starts, array(index)))

    def build_messages(starts: Column) -> Column:
        def build_message(start: Column, index: Column) -> Column:
            message_turns = F.slice(
                turns,
                start + 1,
                coalesce(get(starts, index + 1), F.size(turns)) - start,
            )
            return struct(
                get(turns, start)["role"].alias("role"),
                message_turns["text"].alias("texts"),
            )

        return transform(starts, build_message)

    return aggregate(
        indices(turns), array().cast("array<int>"), append_boundary, build_messages
    )


def _build_turn_parts(message: Column, template: ChatTemplate) -> Column:
    """Build one struct per turn of a message, with its surrounding markers, escaped text and training flag."""
    role, texts = message["role"], message["texts"]
    return transform(
        texts,
        lambda text, index: struct(
            when(index == 0, template.opening(role))
            .otherwise(template.separator)
            .alias("before"),
            template.escape(text).alias("text"),
            when(index == F.size(texts) - 1, template.closing(role))
            .otherwise("")
            .alias("after"),
            role.isin(list(template.trained_roles)).alias("trained"),
        ),
    )


def _render_with_loss_spans(parts: Column, template: ChatTemplate) -> Column:
    """Concatenate turn parts into one string and compute the loss spans for trained roles."""

    def accumulate_spans(acc: Column, part: Column) -> Column:
        start = acc["position"] + length(part["before"])
        end = start + length(part["text"])
        extended_spans = concat(
            acc["spans"], array(struct(start.alias("start"), end.alias("end")))
        )
        spans = when(part["trained"], extended_spans).otherwise(acc["spans"])
        return struct(
            (end + length(part["after"])).alias("position"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial = struct(
        lit(len(template.begin)).alias("position"), empty_spans.alias("spans")
    )
    body = array_join(
        transform(
            parts, lambda part: concat(part["before"], part["text"], part["after"])
        ),
        "",
    )
    return struct(
        concat(lit(template.begin), body).alias("text"),
        aggregate(parts, initial, accumulate_spans)["spans"].alias("loss_spans"),
    )


def _find_long_conversations(df: DataFrame, max_turns: int) -> DataFrame:
    """Find conversations over ``max_turns``. ``first_number`` is null if turn numbers have gaps or duplicates."""
    n_turns = F.sum("count")
    first_number = F.min("number")
    is_consecutive = (F.max("count") == 1) & (
        try_subtract(F.max("number"), first_number) == n_turns - 1
    )
    return materialise(
        df.groupBy("conversation", col("turn.number").alias("number"))
        .count()
        .groupBy("conversation")
        .agg(
            n_turns.alias("count"),
            when(is_consecutive, first_number).alias("first_number"),
        )
        .where(col("count") > max_turns)
    )


def _assign_segments(df: DataFrame, size: int) -> DataFrame:
    """Assign each ``turn`` a ``segment`` of at most ``size`` turns, its ``copies`` in that segment and ``n_segments``.

    Short conversations form one segment. Long ones with consecutive turn numbers are split by number. Only the
    remaining long ones need a range-partitioned sort, for which duplicate rows are counted rather than shuffled.
    """

    def get_segment(position: Column) -> Column:
        return coalesce(call_function("div", position, lit(size)), lit(0))

    long_convs_df = _find_long_conversations(df, size)
    n_long, n_consecutive = long_convs_df.agg(count("*"), count("first_number")).first()
    if n_long <= MAX_BROADCAST_CONVERSATIONS:
        df = df.join(broadcast(long_convs_df), "conversation", "left")
    else:
        df = salted_join(
            df,
            long_convs_df,
            find_hot_keys(long_convs_df, "conversation"),
            spread_by="turn",
            how="left",
        )
    df = df.withColumn("n_segments", get_segment(col("count") - 1) + 1)
    cols = ("conversation", "n_segments", "turn")
    needs_sorting = col("count").isNotNull() & col("first_number").isNull()
    segment_by_number = get_segment(col("turn.number") - col("first_number")).alias(
        "segment"
    )
    assigned_df = df.where(~needs_sorting).select(
        *cols, segment_by_number, lit(1).alias("copies")
    )
    if n_consecutive == n_long:
        return assigned_df

    start = col("cum_count") - col("count")
    end = col("cum_count")
    segment = col("segment")
    copies = least(end, (segment + 1) * size) - greatest(start, segment * size)
    return assigned_df.unionByName(
        with_running_totals(
            df.where(needs_sorting).groupBy(*cols).count(),
            ["conversation"],
            ["turn"],
            ["count"],
        )
        .withColumn(
            "segment", explode(sequence(get_segment(start), get_segment(end - 1)))
        )
        .select(*cols, "segment", copies.cast("int").alias("copies"))
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Returns ``conv_id``, ``segment``, ``n_segments``, the formatted ``text``, and ``loss_spans``: the half-open
    code point ranges covering the text of trained roles. Consecutive same-role turns are merged into one message.

    Each example has at most ``turns_per_segment`` turns, regardless of numbering. Most conversations fit in one
    example; longer ones are split across tasks as segments 0, 1, ... without dropping turns. Text is shuffled once,
    unless a long conversation has gaps or duplicates in its turn numbers, or there are too many long conversations
    to broadcast.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are kept as separate turns. Rows with a null id form one conversation. Empty input
    produces no rows, and extra columns are ignored.
    """
    if turns_per_segment < 1:
        raise ValueError("a segment must have room for a turn")
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    turn = struct(
        turn_number.alias("number"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    df = turns.select(struct("conv_id").alias("conversation"), turn.alias("turn"))
    sorted_turns = flatten(
        transform(sort_array("turns"), lambda x: array_repeat(x["turn"], x["copies"]))
    )
    parts = flatten(
        transform(
            let(sorted_turns, _merge_adjacent_turns),
            lambda x: _build_turn_parts(x, template),
        )
    )
    example = let(parts, lambda x: _render_with_loss_spans(x, template))
    return (
        _assign_segments(df, turns_per_segment)
        .groupBy("conversation.conv_id", "segment", "n_segments")
        .agg(collect_list(struct("turn", "copies")).alias("turns"))
        .select("conv_id", "segment", "n_segments", inline(array(example)))
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Parse formatted text back into an array of structs with ``role`` and ``text`` fields."""
    role_start, role_end, other_closing = map(re.escape, template.other_role)
    opening_pattern = "|".join(
        re.escape(opening) for opening, _ in template.roles.values()
    )
    closing_pattern = "|".join(
        [*(re.escape(closing) for _, closing in template.roles.values()), other_closing]
    )
    header_pattern = f"(?s)^(?:{re.escape(template.begin)})?(?:({opening_pattern})|{role_start}(.*?){role_end})"

    def parse_message(message: Column) -> Column:
        opening = regexp_extract(message, header_pattern, 1)
        role_cases = (
            when(opening == pair[0], name) for name, pair in template.roles.items()
        )
        role = coalesce(
            *role_cases, template.unescape(regexp_extract(message, header_pattern, 2))
        )
        texts = split(
            split(message, header_pattern, 2)[1], re.escape(template.separator)
        )
        return let(
            role,
            lambda name: transform(
                texts,
                lambda escaped: struct(
                    name.alias("role"), template.unescape(escaped).alias("text")
                ),
            ),
        )

    return flatten(
        transform(array_remove(split(text, closing_pattern), ""), parse_message)
    )


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> Column:
    """Extract and unescape the text in each loss span, then concatenate the results without a separator."""
    parts = transform(
        loss_spans,
        lambda span: substring(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return array_join(transform(parts, lambda part: template.unescape(part)), "")
