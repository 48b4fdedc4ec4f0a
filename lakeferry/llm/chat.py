"""Split conversations into token-budgeted training windows, with a loss mask on assistant turns.

Cumulative token counts split a conversation into spans of whole turns. A window is a span,
preceded by the system turn and as much recent history as fits. These repeated turns are excluded
from the loss mask, so every assistant turn is a training target exactly once.

Very long conversations are first partitioned into segments by turn number. Each segment gets a
copy of the system turn and of the turns just before it, and is then processed independently. As a
result, texts are shuffled once and no task holds more than a segment. Turn numbers should therefore
be consecutive: large gaps do not drop any turns, but they end windows early.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.columns import ColumnOrName, floor_div, zero_if_null
from lakeferry.llm.steps import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn template overhead: two markers, the role and two line breaks.
TEMPLATE_TOKENS = 5


def estimated_tokens(text: Column) -> Column:
    """Estimate subword tokens by counting symbols and runs of up to six letters or three digits."""
    return F.regexp_count(text, F.lit(r"[A-Za-z\u00C0-\u052F]{1,6}|[0-9]{1,3}|\S"))


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the size of a window and on how much history it repeats."""

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    segment_turns: int = 4096
    count_tokens: Callable[[Column], Column] = estimated_tokens

    def __post_init__(self):
        if not 0 <= 2 * self.history_tokens <= self.tokens:
            raise ValueError("history may take up to half of a window's tokens")
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError("a segment must be longer than the history")

    def segment(self, turn: Column) -> Column:
        """Return the segment for a turn number. Null turn numbers map to the last segment."""
        return F.coalesce(
            floor_div(turn.cast("bigint"), self.segment_turns), F.lit(2**63 - 1)
        )


def escape(text: ColumnOrName) -> Column:
    r"""Escape special tokens: `<|` becomes `<\|`, `<\|` becomes `<\\|`, and so on."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(window_text: ColumnOrName) -> Column:
    """Parse a window's text into the `role` and original `text` of each turn."""
    chunks = F.split(window_text, rf"\Q{TURN_START}\E")

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.left(turn, F.length(turn) - len(TURN_END)), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(F.filter(chunks, lambda _, index: index > 0), parse_turn)


def chat_windows(turns: DataFrame, budget: WindowBudget = WindowBudget()) -> DataFrame:
    """Build training windows from `conv_id`, `turn`, `role` and `text`, ignoring other columns.

    Each window has `conv_id`, its position as `segment` and `span`, the formatted `text`,
    `n_tokens`, `repeated_turns` (the number of leading turns repeated as context) and `loss_spans`
    (the code point offsets of its new assistant texts, from `start` to `end`, exclusive).

    Texts are never truncated: a single turn that exceeds the budget left after the system turn gets
    its own window, flagged `over_budget`. A null text or role is treated as empty, a null turn
    sorts last, and rows with a null `conv_id` form one conversation. Ties on turn number are broken
    by role and text, and duplicate rows are kept. An empty input produces no windows.
    """
    turns_with_spans = _assign_spans(_assign_segments(turns, budget), budget)
    spans = _collect_window_turns(turns_with_spans, budget)
    window_turns = F.col("turns")
    n_tokens = F.aggregate(
        window_turns, F.lit(0).cast("bigint"), lambda acc, t: acc + t.tokens
    )
    return spans.select(
        "conv_id",
        "segment",
        "span",
        F.array_join(F.transform(window_turns, _render_turn), "").alias("text"),
        n_tokens.alias("n_tokens"),
        F.size(F.filter(window_turns, lambda turn: ~turn.is_new)).alias(
            "repeated_turns"
        ),
        _loss_spans(window_turns).alias("loss_spans"),
    ).withColumn("over_budget", F.col("n_tokens") > budget.tokens)


def _assign_segments(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a `segment`, adding `borrowed` copies to later ones that may repeat it."""
    turns = turns.select(
        "conv_id",
        F.col("turn").cast("bigint").alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
        budget.segment(F.col("turn")).alias("home"),
    )
    is_system = F.col("role") == "system"
    is_segment_tail = (
        F.pmod(-1 - F.col("turn"), budget.segment_turns) < budget.history_turns
    )
    segments = F.when(is_segment_tail & ~is_system, F.array("home", F.col("home") + 1))
    exploded = turns.withColumn(
        "segment", F.explode(segments.otherwise(F.array("home")))
    )

    first_system = F.min(F.struct("home", "turn", "role", "text")).alias("first")
    system_turns = turns.where(is_system).groupBy("conv_id").agg(first_system)
    system_turns = system_turns.select(F.col("conv_id").alias("of_conv"), "first.*")
    is_later = F.col("conv_id").eqNullSafe(F.col("of_conv")) & (
        F.col("segment") > F.col("home")
    )
    all_segments = turns.select("conv_id", F.col("home").alias("segment")).distinct()
    system_copies = all_segments.join(system_turns, is_later).drop("of_conv")
    return exploded.unionByName(system_copies).withColumn(
        "borrowed", F.col("segment") != F.col("home")
    )


def _assign_spans(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Add each turn's `start` and `end` token offsets, and use them to assign its span.

    The system turn does not advance the offsets but reduces `room`, the available token budget.
    Span 2k contains the turns that start in the k-th `stride`, which is `room` minus `history`. If
    the last of these turns overflows `room`, it moves to span 2k + 1.
    """
    sort_keys = F.asc_nulls_last("turn"), "role", "text"
    segment_window = Window.partitionBy("conv_id", "segment").orderBy(*sort_keys)
    running_frame = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    position = F.col("place")
    tokens = F.col("tokens")
    system = F.col("system")
    with_counts = turns.withColumns(
        {
            "tokens": budget.count_tokens(F.col("text")).cast("bigint")
            + TEMPLATE_TOKENS,
            "place": F.row_number().over(segment_window),
        }
    )
    system_struct = F.when(
        F.col("role") == "system", F.struct(position, "text", tokens)
    )
    with_counts = with_counts.withColumn(
        "system", F.first(system_struct, ignorenulls=True).over(full_frame)
    )
    offset_tokens = F.when(position == system.place, 0).otherwise(tokens)
    with_offsets = with_counts.withColumns(
        {
            "end": F.sum(offset_tokens).over(running_frame),
            "total": F.sum(offset_tokens).over(full_frame),
            "room": F.greatest(budget.tokens - zero_if_null(system.tokens), F.lit(1)),
        }
    ).withColumn("start", F.col("end") - offset_tokens)

    capacity = F.col("room")
    history = F.least(F.lit(budget.history_tokens), floor_div(capacity, 2))
    stride = F.when(F.col("total") <= capacity, capacity + 1).otherwise(
        capacity - history
    )
    with_stride = with_offsets.withColumns({"history": history, "stride": stride})
    with_stride = with_stride.withColumn(
        "step", floor_div(F.col("start"), F.col("stride"))
    )
    overflows = F.col("end") > F.col("step") * F.col("stride") + capacity
    return with_stride.withColumn("own_span", 2 * F.col("step") + overflows.cast("int"))


def _collect_window_turns(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Collect each window's `turns` in order. A group is budget-sized or holds a single turn."""
    start, step, stride, total = map(F.col, ("start", "step", "stride", "total"))
    own_span = F.col("own_span")
    system = F.col("system")
    can_repeat = (F.col("end") > start) & (F.col("tokens") <= F.col("history"))
    is_near_boundary = start + F.col("history") >= (step + 1) * stride
    last_span = F.when(
        can_repeat & (total > F.col("room")),
        2 * step + F.when(is_near_boundary, 3).otherwise(1),
    )
    candidates = turns.withColumn(
        "span", F.explode(F.sequence(own_span, F.nvl(last_span, own_span)))
    )

    is_new = (F.col("span") == own_span) & ~F.col("borrowed")
    escaped = escape("text").alias("text")
    turn = F.struct("place", start, "role", escaped, "tokens", is_new.alias("is_new"))
    spans = candidates.groupBy("conv_id", "segment", "span", "room", "history").agg(
        F.array_sort(F.collect_list(turn)).alias("offered"),
        F.min(F.when(is_new, F.col("place"))).alias("first_place"),
        F.min(F.when(is_new, start)).alias("first_start"),
        F.max(F.when(is_new, F.col("end"))).alias("last_end"),
        F.first(system).alias("system"),
    )

    first_position, first_start, last_end = map(
        F.col, ("first_place", "first_start", "last_end")
    )
    min_start = F.greatest(first_start - F.col("history"), last_end - F.col("room"))

    def is_included(turn: Column) -> Column:
        is_recent = (turn.start >= min_start) & (
            turn.place >= first_position - budget.history_turns
        )
        return turn.is_new | is_recent & ~turn.place.eqNullSafe(system.place)

    included = F.filter("offered", is_included)
    repeated_system = F.struct(
        system.place.alias("place"),
        F.lit(0).cast("bigint").alias("start"),
        F.lit("system").alias("role"),
        escape(system.text).alias("text"),
        system.tokens.alias("tokens"),
        F.lit(False).alias("is_new"),
    )
    with_system = F.when(
        system.place < first_position, F.array_prepend(included, repeated_system)
    )
    return spans.where(first_position.isNotNull()).withColumn(
        "turns", with_system.otherwise(included)
    )


def _render_turn_header(turn: Column) -> Column:
    """Render the header, percent-encoding the role so it cannot contain a marker or line break."""
    return F.concat(F.lit(TURN_START), F.url_encode(turn.role), F.lit("\n"))


def _render_turn(turn: Column) -> Column:
    return F.concat(_render_turn_header(turn), turn.text, F.lit(TURN_END))


def _loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.offset + F.length(_render_turn_header(turn))
        end = start + F.length(turn.text)
        appended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.is_new & (turn.role == "assistant"), appended).otherwise(
            acc.spans
        )
        return F.struct((end + len(TURN_END)).alias("offset"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial, accumulate_spans, lambda acc: acc.spans)
