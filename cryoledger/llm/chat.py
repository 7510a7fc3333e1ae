"""Convert conversations into training examples, one per assistant reply."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cryoledger.functions.codes import map_lookup
from cryoledger.llm.tables import read_corpus_table, sanitize_text
from cryoledger.operators.projection import union_by_name
from cryoledger.operators.sizing import shuffle_partitions

# A conversation whose examples total more characters than this is expanded across multiple tasks.
CHARACTERS_PER_TASK = 2**24


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a turn for each role.

    Any other role uses three: before the role name, before the text and at the end of the turn.
    A control string inside a message is escaped by inserting a backslash after its first character,
    even if it is already escaped. This prevents turn injection and leaves other text unchanged.
    """

    system: tuple[str, str] = ("[SYS]", "[/SYS]")
    user: tuple[str, str] = ("[INST]", "[/INST]")
    assistant: tuple[str, str] = ("<s>", "</s>")
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    def __post_init__(self):
        first_chars = {control[:1] for control in self._controls}
        for control in self._controls:
            prefix_matches = sum(other.startswith(control) for other in self._controls)
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or prefix_matches > 1
            ):
                raise ValueError(f"The control string {control!r} could be misread.")

    @property
    def _roles(self) -> dict[str, tuple[str, str]]:
        return {"system": self.system, "user": self.user, "assistant": self.assistant}

    @property
    def _controls(self) -> tuple[str, ...]:
        return (*self.system, *self.user, *self.assistant, *self.other)

    def _leads(self, backslashes: str) -> str:
        """Build a regex for the first character of a control string escaped with ``backslashes``."""
        suffixes_by_char: dict[str, list[str]] = {}
        for control in self._controls:
            suffixes_by_char.setdefault(re.escape(control[0]), []).append(control[1:])
        return "|".join(
            f"{char}(?={backslashes}{_regex_alternation(*suffixes)})"
            for char, suffixes in suffixes_by_char.items()
        )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, "(" + self._leads(r"\\*+") + ")", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, "(" + self._leads(r"\\++") + r")\\", "$1")

    def render(self, role: Column, text: Column) -> Column:
        """Render a single turn as formatted text."""
        other_header = F.concat(
            F.lit(self.other[0]), self.escape(role), F.lit(self.other[1])
        )
        opening = map_lookup(
            role, {name: delimiters[0] for name, delimiters in self._roles.items()}
        )
        closing = map_lookup(
            role, {name: delimiters[1] for name, delimiters in self._roles.items()}
        )
        return F.concat(
            F.coalesce(opening, other_header),
            self.escape(text),
            F.coalesce(closing, F.lit(self.other[2])),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs, one per turn."""
        roles = {delimiters[0]: name for name, delimiters in self._roles.items()}
        closing_pattern = _regex_alternation(
            self.other[2], *(delimiters[1] for delimiters in self._roles.values())
        )
        other_header_pattern = (
            f"{re.escape(self.other[0])}(.*?){re.escape(self.other[1])}"
        )
        opening_pattern = (
            f"(?s)^(?:{_regex_alternation(*roles)}|{other_header_pattern})"
        )

        def parse_turn(turn: Column) -> Column:
            header = F.regexp_extract(turn, opening_pattern, 0)
            other_role = self.unescape(F.regexp_extract(header, opening_pattern, 1))
            role = F.coalesce(map_lookup(header, roles), other_role)
            text = self.unescape(F.substr(turn, F.length(header) + 1))
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, closing_pattern), ""), parse_turn
        )


def _regex_alternation(*strings: str) -> str:
    return "(?:" + "|".join(map(re.escape, strings)) + ")"


TEMPLATE = ChatTemplate()


def expand_replies(
    turns: DataFrame, template: ChatTemplate = TEMPLATE, keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per assistant turn.

    The output columns are ``conv_id, n_turns, text, loss_start, loss_end, is_whole``. ``text``
    holds the first ``n_turns`` turns, ending with the reply. The loss mask covers only the reply
    text, from code point ``loss_start`` up to ``loss_end``. ``is_whole`` flags the example that
    contains every turn. With ``keep_unanswered``, a conversation that does not end in a reply also
    gets such an example, with an empty loss mask, so that no turn is dropped.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows count as
    separate turns. A null text or role is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces no examples.

    The output format requires each conversation to fit in one row. Total example size is quadratic
    in conversation length, so long conversations are expanded across multiple tasks.
    """
    return union_by_name(_build_examples_by_length(turns, template, keep_unanswered))


def _build_examples_by_length(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> list[DataFrame]:
    """Return examples for short conversations (still partitioned by ``conv_id``) and long ones."""
    transcripts = _format_transcripts(turns, template, keep_unanswered)
    estimated_chars = F.size("examples").cast("bigint") * F.length("transcript")
    num_partitions = shuffle_partitions(turns.sparkSession)
    # Cap the splits: each replicates the transcript, and a few per task are enough to balance load.
    num_splits = F.least(
        F.ceil(estimated_chars / CHARACTERS_PER_TASK), F.lit(8 * num_partitions)
    )
    transcripts = transcripts.withColumn("shares", num_splits)
    split_transcripts = (
        transcripts.filter("shares > 1")
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .withColumn(
            "examples", F.expr("filter(examples, (example, n) -> n % shares = share)")
        )
        .repartition(num_partitions, "conv_id", "share")
    )
    return [
        part.select("conv_id", "transcript", F.inline("examples"))
        .withColumn("text", F.expr("left(transcript, end)"))
        .select("conv_id", "n_turns", "text", "loss_start", "loss_end", "is_whole")
        for part in (transcripts.filter("shares <= 1"), split_transcripts)
    ]


def _format_transcripts(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Render each conversation once and compute the end offsets of its examples."""
    rendered = (
        turns.select("conv_id", "turn", "role", "text")
        .withColumns({"role": sanitize_text("role"), "text": sanitize_text()})
        .repartition("conv_id")
        .withColumn("piece", template.render(F.col("role"), F.col("text")))
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = rendered.withColumns(
        {
            "n_turns": F.count("*").over(cumulative_window),
            "end": F.sum(F.length("piece")).over(cumulative_window),
            "is_whole": F.lead(F.lit(False), 1, True).over(turn_window),
        }
    )
    is_reply = F.col("role") == "assistant"
    end = F.col("end")
    opening_len, closing_len = map(len, template.assistant)
    example = F.struct(
        "n_turns",
        "end",
        F.when(is_reply, end - F.length("piece") + opening_len)
        .otherwise(end)
        .alias("loss_start"),
        F.when(is_reply, end - closing_len).otherwise(end).alias("loss_end"),
        "is_whole",
    )
    ends_example = is_reply | (F.col("is_whole") & F.lit(keep_unanswered))
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "piece")))["piece"]
    return with_offsets.groupBy("conv_id").agg(
        F.array_join(sorted_turns, "").alias("transcript"),
        F.sort_array(F.collect_list(F.when(ends_example, example))).alias("examples"),
    )


def digest_examples(
    examples: DataFrame, template: ChatTemplate = TEMPLATE
) -> DataFrame:
    """Parse examples and compute per-conversation digests to validate against the source.

    ``turns_sha256`` hashes each turn's newline-terminated role and text, parsed from the
    ``is_whole`` example. ``loss_sha256`` hashes all trainable text, unescaped and in turn order.
    """
    loss_text = F.expr("substr(text, loss_start + 1, loss_end - loss_start)")
    parsed = examples.select(
        "conv_id",
        F.length("text").alias("characters"),
        F.struct("n_turns", template.unescape(loss_text).alias("text")).alias("reply"),
        F.when(F.col("is_whole"), template.parse(F.col("text"))).alias("turns"),
    )
    lines = F.expr(
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    return (
        parsed.groupBy("conv_id")
        .agg(
            F.max(F.array_size("turns")).cast("bigint").alias("n_turns"),
            F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
            F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
                "trained"
            ),
            F.sum("characters").alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("trained").cast("bigint").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_examples",
        )
    )


def round_trip_digests(
    turns: DataFrame, template: ChatTemplate = TEMPLATE
) -> DataFrame:
    """Build examples as in ``expand_replies``, keeping unanswered turns, and compute digests.

    Examples are parsed in the task that built them. Replies are shuffled a second time only for
    conversations that were expanded across multiple tasks.
    """
    parts = _build_examples_by_length(turns, template, keep_unanswered=True)
    return union_by_name(digest_examples(part, template) for part in parts)


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training examples from all conversations."""
    return expand_replies(read_corpus_table(spark, data_dir, "conversations"))
