"""Format conversation pairs as preference examples using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenlake.llm.frames import let, alias_columns

SIDES = ("chosen", "rejected")

_PAGE_KEY = ["pair_id", "page"]
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as opening, role, separator, text, closing and a newline.

    The ``reserved`` special-token prefix is replaced with ``harmless`` in roles and text, so that
    content cannot terminate its own turn. The loss mask covers the text and closing token of the
    ``trained`` roles.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    reserved: str = "<|"
    harmless: str = "< |"
    trained: tuple[str, ...] = ("assistant",)

    def _safe(self, text: Column) -> Column:
        return F.replace(text, F.lit(self.reserved), F.lit(self.harmless))

    def _header(self, turn: Column) -> Column:
        return F.concat(
            F.lit(self.opening), self._safe(turn["role"]), F.lit(self.separator)
        )

    def _body(self, turn: Column) -> Column:
        return F.concat(self._safe(turn["text"]), F.lit(self.closing))

    def _written(self, turn: Column) -> Column:
        return F.concat(self._header(turn), self._body(turn), F.lit("\n"))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(F.transform(turns, self._written), "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the rendered text's loss spans as 0-based ``start``/``end`` character offsets."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._header(turn))
            end = start + F.length(self._body(turn))
            updated = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"].isin(*self.trained), updated).otherwise(
                acc["spans"]
            )
            return F.struct((end + 1).alias("length"), spans.alias("spans"))

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        initial = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial, accumulate_spans)["spans"]


def common_prefix_length(a: Column, b: Column) -> Column:
    """Return the length of the longest common prefix of two arrays of turns."""
    matches = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _collect_pages(turns: DataFrame, content: Column) -> DataFrame:
    """Collect each side's ``content`` into one array per page, ordered by turn."""

    def collect_side(side: str) -> Column:
        entry = F.struct("turn", "role", F.xxhash64("text"), content.alias("content"))
        return F.sort_array(F.collect_set(F.when(F.col("side") == side, entry)))[
            "content"
        ]

    return turns.groupBy(*_PAGE_KEY).agg(
        *(collect_side(side).alias(side) for side in SIDES)
    )


def _find_pages_after_divergence(turns: DataFrame) -> DataFrame:
    """Return the pages after the first page on which the two sides' turn hashes differ."""
    hashes = _collect_pages(turns, F.xxhash64("role", "text"))
    diffs = (
        hashes.where("chosen <> rejected")
        .groupBy("pair_id")
        .agg(F.min("page").alias("fork"))
    )
    later_pages = turns.select(*_PAGE_KEY).where("page > 0").distinct()
    return later_pages.join(diffs, "pair_id").where("page > fork")


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_page: int = 1024,
) -> DataFrame:
    """Split each conversation pair into a shared prompt and two completions with loss masks.

    ``turns`` has columns ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role`` and
    ``text``. The output for each pair has ``prompt``, ``n_prompt_turns``, the ``chosen`` and
    ``rejected`` completions, and their :meth:`ChatTemplate.loss_spans` as ``chosen_mask`` and
    ``rejected_mask``. ``usable`` is true when both masks are non-empty, so it is false for
    identical conversations or a missing side.

    Conversations are paginated by turn number, ``turns_per_page`` per output row, so that none has
    to fit in a single task. Concatenating the rows in ``page`` order gives the pair's full texts.

    Null roles default to "unknown" and null text to an empty string. Turns with a null turn number
    go on a separate final page. Ties on turn number are broken by role and then by text hash, and
    duplicate rows are removed. Rows with a null ``pair_id`` or an invalid ``side`` are dropped.
    Other columns are ignored.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN))
    turns = turns.where(
        F.col("pair_id").isNotNull() & F.col("side").isin(*SIDES)
    ).select(
        "pair_id",
        "side",
        turn.alias("turn"),
        F.call_function("div", F.greatest(turn, F.lit(0)), F.lit(turns_per_page)).alias(
            "page"
        ),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )

    def build_example(n_shared: Column) -> Column:
        suffixes = {side: F.slice(side, n_shared + 1, F.size(side)) for side in SIDES}
        columns = {
            "n_prompt_turns": n_shared,
            "prompt": template.render(F.slice("chosen", 1, n_shared)),
            **{side: template.render(suffix) for side, suffix in suffixes.items()},
            **{
                f"{side}_mask": template.loss_spans(suffix)
                for side, suffix in suffixes.items()
            },
        }
        return F.struct(*alias_columns(columns))

    n_shared = F.when(
        F.col("fork").isNull(), common_prefix_length(*map(F.col, SIDES))
    ).otherwise(0)
    return (
        _collect_pages(turns, F.struct("role", "text"))
        .join(_find_pages_after_divergence(turns), _PAGE_KEY, "left")
        .select(*_PAGE_KEY, F.inline(F.array(let(n_shared, build_example))))
        .withColumn(
            "usable", F.expr("size(chosen_mask) > 0 AND size(rejected_mask) > 0")
        )
    )
