"""Chat logs to training text: fold events into final messages, render them, and read them back. All in SQL."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldsmith.functions.sql import literal
from foldsmith.llm.expressions import slice_fixed_width, encode_fixed_width, let
from foldsmith.llm.texts import text_sql
from foldsmith.operators.ordering import CUMULATIVE_FRAME, over
from foldsmith.sources.tables import require_columns

EVENT_COLUMNS = ("conv_id", "turn", "message_id", "seq", "kind", "role", "text")

_SEGMENT_KEYS = ("conv_id", "segment")
_MESSAGE_KEYS = (*_SEGMENT_KEYS, "turn", "message_id")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn reads ``turn_start role role_end text turn_end``.

    Those three markers and the ``reserved`` strings are control strings. Inside a role or text, one gets a
    backslash after its first character, and one that has backslashes there already gets one more. That can be
    undone exactly and leaves all other text as it is.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        barred = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or barred & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no first character inside it"
            )
        markers = self.controls[:3]
        if sum(one.startswith(other) for one in markers for other in markers) > len(
            markers
        ):
            raise ValueError("no marker may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All strings that never appear inside a rendered role or text."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def _openings(self, consumed: str) -> str:
        whole = "|".join(
            f"{re.escape(control[0])}\\\\*+{re.escape(control[1:])}"
            for control in self.controls
        )
        firsts = "".join(sorted({re.escape(control[0]) for control in self.controls}))
        return literal(f"(?=[{firsts}])(?={whole})(?s)(.){consumed}")

    def escape(self, text: str) -> str:
        """SQL for a text with its control strings made harmless."""
        return f"regexp_replace({text}, {self._openings('')}, {literal(r'$1\\')})"

    def unescape(self, text: str) -> str:
        """SQL that undoes :meth:`escape`."""
        return f"regexp_replace({text}, {self._openings(r'\\')}, {literal('$1')})"


def reconstruct_messages(events: DataFrame, segment_turns: int = 256) -> DataFrame:
    """The final messages of an event log: ``conv_id``, ``segment``, ``turn``, ``message_id``, ``role``, ``text``.

    Events of one message (``conv_id``, ``turn``, ``message_id``) apply in order of ``seq``. By ``kind``, a
    ``message``, ``edit`` or ``regenerate`` replaces the text so far, a ``delta`` appends to it, and a ``delete``
    withdraws the message until it is replaced. The latest role named holds. The log is partitioned by conversation
    and ``segment``, a range of ``segment_turns`` turns, so that a huge conversation is spread over many tasks.

    An event delivered twice counts once. Events of a null or unknown kind are ignored. A null ``seq`` comes first;
    on ties replacements come before deltas, then texts ascend. Null texts and roles are empty, null is a
    conversation like any other, and other columns are not read.
    """
    require_columns(events, EVENT_COLUMNS, "the event log")
    if segment_turns < 1:
        raise ValueError("segment_turns must be at least 1")
    log = events.where(
        "kind IN ('message', 'edit', 'regenerate', 'delta', 'delete')"
    ).selectExpr(
        "conv_id",
        f"bigint(turn) DIV {segment_turns} AS segment",
        "turn",
        "message_id",
        "string(role) AS role",
        f"struct(seq, kind = 'delta' AS appends, {text_sql('text')} AS text, kind = 'delete' AS deletes) AS event",
    )
    marked = log.repartition(*_SEGMENT_KEYS).selectExpr(
        "*", f"max(if(event.appends, NULL, event)) {over(_MESSAGE_KEYS)} AS base"
    )
    folded = marked.groupBy(*_MESSAGE_KEYS).agg(
        expr("sort_array(collect_set(if(event < base, NULL, event))) AS live"),
        expr("max(if(role IS NULL, NULL, struct(event.seq, role))).role AS role"),
    )
    return folded.where("NOT live[0].deletes").selectExpr(
        *_MESSAGE_KEYS,
        f"{text_sql('role')} AS role",
        "array_join(live.text, '') AS text",
    )


def format_chats(
    events: DataFrame, template: ChatTemplate = ChatTemplate(), segment_turns: int = 256
) -> DataFrame:
    """Render the messages of :func:`fold_events` whole, in order of turn (null last) and ``message_id``.

    Returns ``conv_id``, ``segment``, ``formatted`` and ``loss_spans``: the start and end, in code points, of every
    text of the trained role. Most conversations are one segment; a longer one is its segments joined in order, null
    last. A conversation without messages has no row. The log is shuffled once.
    """
    head = f"concat({literal(template.turn_start)}, {template.escape('role')}, {literal(template.role_end)})"
    turns = reconstruct_messages(events, segment_turns).selectExpr(
        *_MESSAGE_KEYS,
        f"role = {literal(template.trained_role)} AS trained",
        f"{head} AS head",
        f"{template.escape('text')} AS body",
    )
    tail = len(template.turn_end)
    so_far = f"sum(length(head) + length(body) + {tail}) {over(_SEGMENT_KEYS, 'turn, message_id', CUMULATIVE_FRAME)}"
    placed = turns.selectExpr("*", f"int({so_far}) - {tail} AS end")
    text = f"concat(head, body, {literal(template.turn_end)})"
    turn = f"struct(end - length(body) AS start, end, trained, {text} AS text)"
    return (
        placed.groupBy(*_SEGMENT_KEYS)
        .agg(expr(f"sort_array(collect_list({turn})) AS turns"))
        .selectExpr(
            *_SEGMENT_KEYS,
            "array_join(turns.text, '') AS formatted",
            "transform(filter(turns, one -> one.trained), one -> named_struct('start', one.start, 'end', one.end))"
            " AS loss_spans",
        )
    )


def parse_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Add what the output of :func:`format_chats` says, unescaped: ``turns`` (role and text) and ``loss_text``."""
    start, role_end, end = (
        literal(re.escape(marker)) for marker in template.controls[:3]
    )
    turn = let(
        f"named_struct('role', {template.unescape('parts[0]')}, 'text', {template.unescape('parts[1]')})",
        parts=f"split(rendered, concat({role_end}, '|', {end}))",
    )
    masked = template.unescape(slice_fixed_width("fixed", "span.start", "span.end"))
    loss_text = let(
        f"array_join(transform(loss_spans, span -> {masked}), '')",
        fixed=encode_fixed_width("formatted"),
    )
    turns = f"transform(filter(split(formatted, {start}), rendered -> rendered != ''), rendered -> {turn})"
    return chats.withColumns({"turns": expr(turns), "loss_text": expr(loss_text)})


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """One row per conversation with counts and SHA-256 digests of what :func:`read_back` finds, to audit an export.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn and ``loss_sha256`` the text under the
    loss mask. Segments are parsed apart, but SHA-256 cannot be merged from parts: this audit, unlike the
    formatting, needs each conversation to fit in one row.
    """
    segments = parse_chats(chats, template).selectExpr(
        "conv_id",
        "size(turns) AS n_turns",
        "length(formatted) AS formatted_chars",
        "struct(segment IS NULL AS last, segment, loss_text,"
        " array_join(transform(turns, one -> concat(one.role, '\\n', one.text, '\\n')), '') AS plain) AS part",
    )
    whole = segments.groupBy("conv_id").agg(
        expr("sum(n_turns) AS n_turns"),
        expr("sum(length(part.loss_text)) AS loss_chars"),
        expr("sum(formatted_chars) AS formatted_chars"),
        expr("sort_array(collect_list(part)) AS parts"),
    )
    return whole.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.plain, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(parts.loss_text, ''), 256) AS loss_sha256",
        "formatted_chars",
    )
