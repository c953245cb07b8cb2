r"""Render conversations as training text that is verified to parse back into the same turns.

The grammar is::

    conversation = turn*
    turn         = "### " role ": " text "</turn>" newline

Within a role or text, ``\h``, ``\e``, ``\c`` and ``\b`` escape the header, the end marker, the
colon after a role and a backslash. Each conversation is first rendered unescaped and parsed again.
If the parsed turns differ from the source, the escape level is raised until the round trip
succeeds. Ordinary text, including its backslashes, therefore reaches the model unchanged.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_signals.llm.joins import skew_safe_join
from market_signals.llm.texts import coalesce_to_empty

HEADER, COLON, END = "### ", ": ", "</turn>"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 512

_DELIMITER_ESCAPES = {HEADER: r"\h", END: r"\e"}
_ROLE_ESCAPES = {COLON: r"\c"}
_BACKSLASH_ESCAPES = {"\\": r"\b"}

# (role escapes, text escapes) for each level, applied in order. The last level handles any content.
_ESCAPE_LEVELS = (
    ({}, {}),
    (_DELIMITER_ESCAPES | _ROLE_ESCAPES, _DELIMITER_ESCAPES),
    (
        _BACKSLASH_ESCAPES | _DELIMITER_ESCAPES | _ROLE_ESCAPES,
        _BACKSLASH_ESCAPES | _DELIMITER_ESCAPES,
    ),
)


def format_conversations(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    The result has ``conv_id``, ``part``, the rendered ``text``, its ``escape_level`` and
    ``loss_spans``: the 0-based start and the length, in code points, of each assistant text. Each
    part covers ``turns_per_part`` consecutive turn numbers, so very long conversations are split
    across tasks. Concatenating the parts in order gives the full text.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by role
    and text, and duplicate rows are rendered again. Rows with a null ``conv_id`` form one
    conversation. Texts are never truncated or split across parts. Other columns are ignored, and
    empty input returns no rows.
    """
    numbered_turn = F.struct(
        "turn",
        _turn_struct(coalesce_to_empty("role"), coalesce_to_empty("text")).alias(
            "said"
        ),
    )
    parts_df = turns_df.groupBy(
        "conv_id", F.floor(F.col("turn") / turns_per_part).alias("part")
    ).agg(F.sort_array(F.collect_list(numbered_turn))["said"].alias("source"))
    attempts = [
        _render_with_round_trip_check(F.col("source"), level)
        for level in range(len(_ESCAPE_LEVELS))
    ]
    first_valid = F.coalesce(
        *attempts, F.raise_error("A conversation does not parse back")
    )
    rendered_df = parts_df.select("conv_id", "part", F.inline(F.array(first_valid)))
    return rendered_df.withColumn("loss_spans", _compute_loss_spans(F.col("text")))


def compute_conversation_digests(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render the turns, parse them back, and compute digests and counts for each conversation.

    ``turns_sha256`` hashes one role line and one text line per turn, and ``loss_sha256`` hashes the
    text under the loss mask. Nulls and duplicates are handled as in ``format_conversations``.

    Conversations with at most ``turns_per_part`` rows are shuffled once. Longer ones are rendered
    and parsed in parts across tasks, and combined only for hashing, because a SHA-256 digest
    cannot be derived from partial digests.
    """
    keyed_df = turns_df.select(
        "conv_id", "turn", "role", "text", F.struct("conv_id").alias("key")
    )
    long_counts_df = (
        keyed_df.groupBy("key").count().filter(F.col("count") > turns_per_part)
    )
    joined_df = skew_safe_join(keyed_df, long_counts_df, "key", "turn", "left")
    short_digests_df, long_digests_df = (
        _aggregate_digests(format_conversations(df, turns_per_part))
        for df in (
            joined_df.filter("count IS NULL").repartition("conv_id"),
            joined_df.filter("count > 0"),
        )
    )
    return short_digests_df.unionByName(long_digests_df)


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of unescaped ``role`` and ``text`` structs."""
    return F.transform(
        _pieces(text),
        lambda segment: _turn_struct(
            _unescape(_extract_role(segment)), _unescape(_extract_body(segment))
        ),
    )


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated."""
    span_texts = F.transform(
        spans, lambda span: _unescape(text.substr(span["start"] + 1, span["length"]))
    )
    return F.array_join(span_texts, "")


def _aggregate_digests(parts_df: DataFrame) -> DataFrame:
    text, spans = F.col("text"), F.col("loss_spans")
    parsed_cols = parse_turns(text).alias("turns"), extract_loss_text(
        text, spans
    ).alias("loss")
    conversations_df = parts_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("part", *parsed_cols))).alias("parts"),
        F.sum(F.length(text)).alias("formatted_chars"),
        F.max("escape_level").alias("escape_level"),
    )
    lines_expr = r"transform(flatten(parts.turns), turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return conversations_df.selectExpr(
        "conv_id",
        "bigint(size(flatten(parts.turns))) AS n_turns",
        f"sha2(array_join({lines_expr}, ''), 256) AS turns_sha256",
        "bigint(length(array_join(parts.loss, ''))) AS loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
        "escape_level",
    )


def _render_with_round_trip_check(source: Column, level: int) -> Column:
    """Return the rendered text and escape level, or null if it does not parse to ``source``."""
    escape_role, escape_text = (
        partial(_replace_all, changes=escapes) for escapes in _ESCAPE_LEVELS[level]
    )

    def render_turn(turn: Column) -> Column:
        role = escape_role(turn["role"])
        text = escape_text(turn["text"])
        return F.concat(F.lit(HEADER), role, F.lit(COLON), text, F.lit(f"{END}\n"))

    def check_round_trip(text: Column) -> Column:
        result = F.struct(text.alias("text"), F.lit(level).alias("escape_level"))
        return F.when(parse_turns(text) == source, result)

    return F.transform(
        F.array(F.array_join(F.transform(source, render_turn), "")), check_round_trip
    )[0]


def _compute_loss_spans(text: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["at"] + len(HEADER + TRAINED_ROLE + COLON)
        span = F.struct(
            start.alias("start"), F.length(_extract_body(segment)).alias("length")
        )
        spans = F.when(
            _extract_role(segment) == TRAINED_ROLE, F.array_append(acc["spans"], span)
        )
        next_offset = acc["at"] + len(HEADER) + F.length(segment)
        return F.struct(
            next_offset.alias("at"), spans.otherwise(acc["spans"]).alias("spans")
        )

    acc_type = "STRUCT<at: INT, spans: ARRAY<STRUCT<start: INT, length: INT>>>"
    return F.aggregate(
        _pieces(text), F.struct(F.lit(0), F.array()).cast(acc_type), accumulate_spans
    )["spans"]


def _pieces(text: Column) -> Column:
    """Split rendered text into the segments that follow each header."""
    return F.filter(F.split(text, HEADER), lambda _, index: index > 0)


def _extract_role(segment: Column) -> Column:
    return F.substring_index(segment, COLON, 1)


def _extract_body(segment: Column) -> Column:
    return F.substring_index(
        F.substr(segment, F.instr(segment, COLON) + len(COLON)), END, 1
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _unescape(text: Column) -> Column:
    all_escapes = _ESCAPE_LEVELS[-1][0]
    return _replace_all(
        text, {escaped: raw for raw, escaped in reversed(all_escapes.items())}
    )


def _replace_all(text: Column, changes: dict[str, str]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), changes.items(), text
    )
