"""Render multi-party dialogues as chat training text, once from each participant's perspective.

Only built-in Spark functions are used, and without windowing the text is shuffled once. Each
rendered dialogue is a single output row, so it must fit in one task's memory; use
``Windows`` to split longer dialogues.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from footreach.functions.sql import literal, null_safe_in, quoted
from footreach.operators.frames import aggregate, join_lookup, with_running_offset
from footreach.sources.scratch import stage


@dataclass(frozen=True)
class ChatTemplate:
    """The message format: ``start``, the role, a newline, the text, ``end`` and ``separator``.

    The role is ``assistant``, ``system``, or ``user`` followed by the speaker's name. The defaults
    follow ChatML. Text containing ``start`` or ``end`` can inject extra messages, so for untrusted
    dialogues set ``marker_stand_in`` to replace those markers in message text.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    separator: str = "\n"
    assistant: str = "assistant"
    system: str = "system"
    user: str = "user name="
    unknown_speaker: str = "unknown"
    system_speakers: tuple[str, ...] = ("system",)
    marker_stand_in: str | None = None

    def __post_init__(self):
        replacement = self.marker_stand_in
        if replacement is not None and (
            not replacement or set(replacement) & set(self.start + self.end)
        ):
            raise ValueError(
                "a stand-in needs characters, and none that the markers have"
            )


CHAT_ML = ChatTemplate()


@dataclass(frozen=True)
class Windows:
    """Settings for splitting dialogues into windows of size ``messages``, despite gaps in ``turn``.

    Each window is prefixed with the dialogue's opening system message, if any, and the preceding
    ``context`` messages. These repeated messages are excluded from the loss.
    """

    messages: int = 512
    context: int = 16

    def __post_init__(self):
        if self.messages < 1 or self.context < 0:
            raise ValueError(
                "a window needs a message, and its context cannot be negative"
            )


def rotate_perspectives(
    turns: DataFrame,
    speaker_column: str = "role",
    template: ChatTemplate = CHAT_ML,
    windows: Windows | None = None,
) -> DataFrame:
    """Render each conversation once per speaker, with that speaker as the assistant.

    The input has ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_column``. The
    other speakers are rendered as named users. The output columns are:

    - ``conv_id`` and ``perspective``: the speaker rendered as the assistant.
    - ``part``: the window index, or 0 without windowing. A window is rendered only for the
      participants who speak in it.
    - ``n_messages`` and ``text``.
    - ``loss_spans``: the loss mask, as end-exclusive code point spans to train on. Each span
      covers one assistant message, including its end marker.

    System speakers keep their role, and a null speaker is rendered as an unknown user. Neither gets
    a perspective; a conversation with no other speakers is rendered once, with a null perspective.
    Null text is treated as empty. Null turns sort last, and ties are broken by speaker and text.
    Rows are deduplicated on all four columns. Rows with a null ``conv_id`` form one conversation.
    In speaker names, any character other than letters, digits, ``.`` and ``-`` becomes ``_``. No
    other columns are read, and empty input gives empty output.
    """
    messages_df = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "turn IS NULL AS is_last",
        "bigint(turn) AS turn",
        f"string({quoted(speaker_column)}) AS speaker",
        "coalesce(string(text), '') AS text",
    )
    if windows:
        messages_df = _in_windows(messages_df, windows, template)
    else:
        messages_df = messages_df.selectExpr("*", "0L AS part", "false AS is_context")
    sorted_messages = "sort_array(collect_set(struct(is_last, turn, speaker, text, is_context))) messages"
    is_participant = f"NOT m.is_context AND NOT {null_safe_in('m.speaker', template.system_speakers)}"
    participants = f"array_compact(array_distinct(filter(messages, m -> {is_participant}).speaker))"
    group_keys = ["conversation", "perspective", "part"]
    separator = literal(template.separator)
    window_spec = (
        f"PARTITION BY {', '.join(group_keys)} ORDER BY place ROWS UNBOUNDED PRECEDING"
    )
    rendered_df = (
        aggregate(messages_df, ["conversation", "part"], sorted_messages)
        .selectExpr("*", f"explode_outer({participants}) AS perspective")
        .selectExpr(*group_keys, "posexplode(messages) AS (place, m)")
        .selectExpr(*group_keys, "place", *_render_message(template))
        .selectExpr("*", f"header || body || {separator} AS line")
        .selectExpr(
            "*", f"sum(length(line)) OVER ({window_spec}) - length({separator}) AS end"
        )
    )
    loss_span = "if(is_own, struct(end - length(body) AS start, end), NULL)"
    dialogues_df = aggregate(
        rendered_df,
        group_keys,
        "count(*) AS n_messages",
        "array_join(sort_array(collect_list(struct(place, line))).line, '') AS text",
        f"sort_array(collect_list({loss_span})) AS loss_spans",
    )
    return dialogues_df.selectExpr("conversation.conv_id", "* EXCEPT (conversation)")


def _in_windows(
    messages_df: DataFrame, windows: Windows, template: ChatTemplate
) -> DataFrame:
    """Deduplicate messages and assign each to its window (``part``).

    A message is repeated, with ``is_context`` set, in every later window that uses it as context.
    """
    distinct_df = stage(messages_df.distinct(), "messages")
    window_size = windows.messages
    sort_keys = ["is_last", "turn", "speaker", "text"]
    ranked_df = with_running_offset(
        distinct_df, ["conversation"], sort_keys, window_rows=0
    )
    last_parts_df = aggregate(
        distinct_df, ["conversation"], f"(count(*) - 1) DIV {window_size} AS last_part"
    )
    is_system_prompt = (
        f"position = 0 AND {null_safe_in('speaker', template.system_speakers)}"
    )
    last_context_part = (
        f"least(last_part, (position + {windows.context}) DIV {window_size})"
    )
    end_part = f"if({is_system_prompt}, last_part, {last_context_part})"
    return (
        join_lookup(ranked_df, last_parts_df, ["conversation"])
        .selectExpr(
            "*", f"explode(sequence(position DIV {window_size}, {end_part})) AS part"
        )
        .selectExpr("*", f"part > position DIV {window_size} AS is_context")
    )


def _render_message(template: ChatTemplate) -> list[str]:
    """Return SQL expressions for the ``header``, ``body`` and ``is_own`` flag of message ``m``."""
    unsafe_pattern = literal(r"[^\p{L}\p{M}\p{N}.-]")
    unknown_speaker = literal(template.unknown_speaker)
    sanitized_name = (
        f"regexp_replace(coalesce(m.speaker, {unknown_speaker}), {unsafe_pattern}, '_')"
    )
    role = f"""CASE
        WHEN m.speaker = perspective THEN {literal(template.assistant)}
        WHEN {null_safe_in("m.speaker", template.system_speakers)} THEN {literal(template.system)}
        ELSE {literal(template.user)} || {sanitized_name} END"""
    text = "m.text"
    for marker in (template.start, template.end) if template.marker_stand_in else ():
        text = (
            f"replace({text}, {literal(marker)}, {literal(template.marker_stand_in)})"
        )
    return [
        f"{literal(template.start)} || {role} || char(10) AS header",
        f"{text} || {literal(template.end)} AS body",
        "m.speaker = perspective AND NOT m.is_context AS is_own",
    ]
