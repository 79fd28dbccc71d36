"""Chat formatting for JSON records with heterogeneous schemas.

A record's schema fingerprint is the hash of its nested field paths. Each distinct fingerprint maps to one declarative
layout, which normalizes its records to canonical turns. A template then renders the turns as a single string with a
loss mask.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    inline,
    length,
    lit,
    map_entries,
    nullif,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from starledger.functions import let_binding, evaluate_once
from starledger.llm.columns import extract_spans, prefix_sums, text_or_empty
from starledger.sources.scratch import set_aside

DEFAULT_PATH_DEPTH = 5


@dataclass(frozen=True)
class MessageLayout:
    """Layout for records with a message list at the dotted path `messages`.

    `roles` maps source roles to canonical roles. A message's `text` is either a string or a list of parts whose
    `text` fields are concatenated.
    """

    name: str
    messages: str
    role: str
    text: str
    roles: Sequence[tuple[str, str]] = ()

    @property
    def required(self) -> Sequence[str]:
        """The field paths a record must have to match this layout."""
        return [f"{self.messages}[].{field}" for field in (self.role, self.text)]

    def turns(self, record: Column) -> Column:
        """Return an array with one turn per message."""

        def to_turn(message: Column) -> Column:
            role = _get_string_at_path(message, self.role)
            mapped_role = coalesce(
                *(when(role == source, target) for source, target in self.roles), role
            )
            parts = try_variant_get(
                message, f"$.{self.text}", "array<struct<text string>>"
            )
            return _build_turn(
                mapped_role,
                coalesce(
                    array_join(parts["text"], ""),
                    _get_string_at_path(message, self.text),
                ),
            )

        return transform(
            try_variant_get(record, f"$.{self.messages}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class ExchangeLayout:
    """Layout for records with one request and answer, plus an optional request `context` and `system` prompt."""

    name: str
    request: str
    answer: str
    context: str = "context"
    system: str = "system"

    @property
    def required(self) -> Sequence[str]:
        """The field paths a record must have to match this layout."""
        return [self.request, self.answer]

    def turns(self, record: Column) -> Column:
        """Return a system turn (if the system prompt is non-empty), a user turn and an assistant turn."""
        system, context = (
            nullif(_get_string_at_path(record, path), lit(""))
            for path in (self.system, self.context)
        )
        return array_compact(
            array(
                when(system.isNotNull(), _build_turn(lit("system"), system)),
                _build_turn(
                    lit("user"),
                    concat_ws(
                        "\n\n", _get_string_at_path(record, self.request), context
                    ),
                ),
                _build_turn(lit("assistant"), _get_string_at_path(record, self.answer)),
            )
        )


Layout = MessageLayout | ExchangeLayout

LAYOUTS = (
    MessageLayout("messages", "messages", "role", "content"),
    MessageLayout(
        "speakers",
        "conversations",
        "from",
        "value",
        roles=[("human", "user"), ("gpt", "assistant")],
    ),
    MessageLayout("parts", "contents", "role", "parts", roles=[("model", "assistant")]),
    ExchangeLayout("instruction", "instruction", "output", context="input"),
    ExchangeLayout("instruction_response", "instruction", "response"),
    ExchangeLayout("completion", "prompt", "completion"),
    ExchangeLayout("prompt_response", "prompt", "response"),
    ExchangeLayout("question", "question", "answer"),
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, `separator`, text and `closing`.

    The delimiters must not contain backslashes or digits. Within roles and texts, backslashes and delimiters are
    escaped as a backslash followed by a digit. This prevents content from injecting a turn and makes rendering
    reversible.
    """

    opening: str = "### "
    separator: str = ":\n"
    closing: str = "</turn>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Return a struct of the `formatted` text and its `loss_spans`, which cover the texts of `trained_role`."""

        def render_turn(turn: Column) -> Column:
            role = _escape(turn["role"], self._role_controls)
            text = _escape(turn["text"], self._text_controls)
            rendered = concat(
                lit(self.opening), role, lit(self.separator), text, lit(self.closing)
            )
            trained_chars = when(turn["role"] == self.trained_role, length(text))
            return struct(rendered.alias("whole"), trained_chars.alias("trained_chars"))

        def to_loss_span(part: Column, part_end: Column) -> Column:
            end = part_end - len(self.closing)
            return struct(
                (end - part["trained_chars"]).alias("start"), end.alias("end")
            )

        def concat_turns(parts: Column) -> Column:
            spans = zip_with(
                parts,
                prefix_sums(transform(parts, lambda part: length(part["whole"]))),
                to_loss_span,
            )
            return struct(
                array_join(parts["whole"], "").alias("formatted"),
                F.filter(spans, lambda span: span["start"].isNotNull()).alias(
                    "loss_spans"
                ),
            )

        return let_binding(transform(turns, render_turn), concat_turns)

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted text back into its original turns."""

        def parse_turn(part: Column) -> Column:
            fields = split(
                substr(part, lit(len(self.opening) + 1)), rf"\Q{self.separator}\E", 2
            )
            return _build_turn(
                _unescape(fields[0], self._role_controls),
                _unescape(fields[1], self._text_controls),
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.closing}\E"), ""), parse_turn
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped texts covered by the loss mask."""
        return transform(
            extract_spans(formatted, loss_spans),
            lambda text: _unescape(text, self._text_controls),
        )

    @property
    def _text_controls(self) -> list[str]:
        return [
            "\\",
            *(
                delimiter.strip() or delimiter
                for delimiter in (self.opening, self.closing)
            ),
        ]

    @property
    def _role_controls(self) -> list[str]:
        return [*self._text_controls, self.separator]


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
    conv_id_col: str = "conv_id",
    record_col: str = "record",
) -> DataFrame:
    """Return `conv_id`, `fingerprint`, `layout`, canonical `turns`, `formatted` text and `loss_spans` per record.

    Each input row produces one output row, including duplicates and rows with a null id. Empty input gives empty
    output. `layout` and all later columns are null if the record is null, is invalid JSON, has no messages or matches
    no layout. If several layouts match, the first is used. Null roles and texts become empty strings, and texts are
    never truncated. Other fields and columns are ignored.
    """
    # Materialize the schema table so that Spark knows its size and broadcasts it if and only if it is small.
    schemas_df = set_aside(
        profile_schemas(records_df, layouts, record_col).select("fingerprint", "layout")
    )
    parsed_df = records_df.select(
        col(conv_id_col).alias("conv_id"), try_parse_json(record_col).alias("record")
    )
    paths = extract_field_paths(col("record"), _required_path_depth(layouts))
    fingerprinted_df = parsed_df.select(
        "*", evaluate_once(_schema_fingerprint(paths)).alias("fingerprint")
    )
    turns = coalesce(
        *(
            when(col("layout") == layout.name, layout.turns(col("record")))
            for layout in layouts
        )
    )
    return (
        fingerprinted_df.join(schemas_df, "fingerprint", "left")
        .select("conv_id", "fingerprint", "layout", evaluate_once(turns).alias("turns"))
        .select("*", inline(array(template.render(col("turns")))))
    )


def profile_schemas(
    records_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    record_col: str = "record",
) -> DataFrame:
    """Return each distinct `fingerprint` with its `paths`, `n_records` and `layout` (null if it needs a new one)."""
    paths = col("paths")
    matches = (
        when(size(array_except(lit(layout.required), paths)) == 0, layout.name)
        for layout in layouts
    )
    return (
        records_df.groupBy(
            extract_field_paths(
                try_parse_json(record_col), _required_path_depth(layouts)
            ).alias("paths")
        )
        .agg(count("*").alias("n_records"))
        .select(
            _schema_fingerprint(paths).alias("fingerprint"),
            "paths",
            "n_records",
            coalesce(*matches).alias("layout"),
        )
    )


def collect_turns(turns_df: DataFrame) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into one ordered `turns` array per conversation.

    Null turn numbers sort last, ties are broken by role and text, and duplicates are kept. Rows with a null id are
    grouped into one conversation. Null roles and texts become empty strings. Each conversation is one training
    example, so it must fit in a single row.
    """
    sortable_turn = struct(
        col("turn").isNull(),
        "turn",
        _build_turn(col("role"), col("text")).alias("said"),
    )
    return turns_df.groupBy("conv_id").agg(
        sort_array(collect_list(sortable_turn))["said"].alias("turns")
    )


def extract_field_paths(record: Column, max_depth: int = DEFAULT_PATH_DEPTH) -> Column:
    """Return the sorted, distinct field paths of a variant, such as `messages[].role`, up to `max_depth` levels."""

    def build_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        entries = map_entries(
            try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        elements = try_variant_get(parent["value"], "$", "array<variant>")
        return coalesce(
            transform(
                entries,
                lambda entry: build_node(
                    concat_ws(".", parent["path"], entry["key"]), entry["value"]
                ),
            ),
            transform(
                elements,
                lambda element: build_node(
                    concat_ws("", parent["path"], lit("[]")), element
                ),
            ),
            array(),
        )

    def collect_paths(parents: Column, depth: int) -> Column:
        children = flatten(transform(parents, get_children))
        if depth == 1:
            return children["path"]
        return let_binding(
            children,
            lambda nodes: concat(nodes["path"], collect_paths(nodes, depth - 1)),
        )

    return sort_array(
        array_distinct(
            collect_paths(
                array(build_node(lit(None).cast("string"), record)), max_depth
            )
        )
    )


def _required_path_depth(layouts: Sequence[Layout]) -> int:
    """Return the depth of the deepest path required by any layout, and at least `DEFAULT_PATH_DEPTH`."""
    required_paths = (path for layout in layouts for path in layout.required)
    return max(
        DEFAULT_PATH_DEPTH,
        *(1 + path.count(".") + path.count("[]") for path in required_paths),
    )


def _schema_fingerprint(paths: Column) -> Column:
    return sha2(to_json(paths), 256)


def _get_string_at_path(record: Column, path: str) -> Column:
    return try_variant_get(record, f"$.{path}", "string")


def _build_turn(role: Column, text: Column) -> Column:
    return struct(text_or_empty(role).alias("role"), text_or_empty(text).alias("text"))


def _escape(text: Column, control_sequences: Sequence[str]) -> Column:
    for digit, sequence in enumerate(control_sequences):
        text = replace(text, lit(sequence), lit(f"\\{digit}"))
    return text


def _unescape(text: Column, control_sequences: Sequence[str]) -> Column:
    for digit, sequence in reversed(list(enumerate(control_sequences))):
        text = replace(text, lit(f"\\{digit}"), lit(sequence))
    return text
