"""Reassemble multiline CSV records (quoted line breaks) while keeping file reads splittable.

A split may start inside or outside quotes, so it is scanned for both initial states. One summary
row per split then resolves its actual initial state and the number of preceding records.

The scan needs only a few flags per line, packed into bitmasks of 64 lines per word. The result is
broadcast back to the lines, so only the lines of multiline records are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.csv_fields import has_unclosed_quote, strip_byte_order_mark
from starmart.operators.joins import join_on, lookup_join
from starmart.sources.export_listing import file_name
from starmart.sources.scratch import materialise

SPLIT = ("file_uri", "split_start")
# A page encodes 1,024 lines in about 600 bytes. Above this threshold, fall back to a shuffle join.
MAX_BROADCAST_PAGES = 250_000
_PAGE = (*SPLIT, "page")
# Initial quote states: 0 is outside quotes, 1 is inside. Array columns hold one value per state.
_CASES = (0, 1)
_WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)


def join_spanning_lines(lines: DataFrame) -> DataFrame:
    """Return one ``line`` per record, with ``file_uri``, 0-based ``record_no`` and ``source_seq``.

    Blank lines between records are dropped. If a quote is still open at the end of a file, the
    lines of that record remain separate rows sharing one ``record_no``, so they are not absorbed
    into a single field. ``lines`` is read several times, so its splits must be deterministic.
    """
    indexed_lines = lines.withColumn(
        "place", F.monotonically_increasing_id()
    ).withColumns(
        {
            "page": F.shiftright("place", 10),
            "word": F.shiftright("place", 6),
            "bit": F.expr("shiftleft(1L, int(place & 63))"),
        }
    )
    word_states = materialise(_scan_quote_states(indexed_lines))
    pages = materialise(
        _pages(
            lookup_join(
                word_states, materialise(_resolve_split_states(word_states)), SPLIT
            )
        )
    )
    pages = pages.hint(
        "broadcast" if pages.count() <= MAX_BROADCAST_PAGES else "shuffle_hash"
    )
    last_record_no, start_mask, multiline_mask = (
        F.get(name, (F.col("word") - F.col("first_word")).cast("int"))
        for name in ("last_no", "begins", "spans")
    )
    later_starts = F.bit_count(
        start_mask.bitwiseAND(F.expr("shiftleft(-2L, int(place & 63))"))
    )
    numbered = join_on(indexed_lines, pages, _PAGE).select(
        "file_uri",
        "line",
        "unclosed_no",
        (last_record_no - later_starts).alias("record_no"),
        (F.col("place") + F.col("shift")).alias("source_seq"),
        (multiline_mask.bitwiseAND(F.col("bit")) != 0).alias("spans"),
    )
    is_fragment = F.col("spans") & ~F.col("record_no").eqNullSafe(F.col("unclosed_no"))
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("source_seq", "line"))).line, "\n"
    )
    reassembled = materialise(
        numbered.filter(is_fragment)
        .groupBy("file_uri", "record_no")
        .agg(F.min("source_seq").alias("source_seq"), record_text.alias("line"))
    )
    return (
        numbered.filter(~is_fragment & (F.trim("line") != ""))
        .select(*reassembled.columns)
        .union(reassembled)
    )


def _scan_quote_states(indexed_lines: DataFrame) -> DataFrame:
    """Compute each word's end state (``after``) and running ``records`` count per initial state.

    The ``begins`` bitmask flags lines that start a record; ``spans`` flags multiline record lines.
    """
    split_window = Window.partitionBy(*SPLIT).orderBy("word")
    transition = F.array(
        *((_open_quote_mask(F.lit(state)) < 0).cast("int") for state in _CASES)
    )
    start_masks, multiline_masks = [], []
    for state in _CASES:
        start = F.col("before")[state]
        open_after = _open_quote_mask(start)
        open_before = F.shiftleft(open_after, 1).bitwiseOR(start)
        start_masks.append(F.col("filled").bitwiseAND(F.bitwise_not(open_before)))
        multiline_masks.append(open_before.bitwiseOR(open_after))
    return _with_states(
        _pack_line_bitmasks(indexed_lines).withColumn("step", transition), split_window
    ).select(
        *_PAGE,
        "word",
        "last_place",
        "after",
        F.array(*start_masks).alias("begins"),
        F.array(*multiline_masks).alias("spans"),
        F.array(
            *(F.sum(F.bit_count(mask)).over(split_window) for mask in start_masks)
        ).alias("records"),
        F.sum("lines").over(split_window).alias("line_no"),
    )


def _pack_line_bitmasks(indexed_lines: DataFrame) -> DataFrame:
    """Pack every 64 lines into one row of bitmasks, with one bit per line.

    ``filled`` flags non-blank lines, ``open`` flags lines that end inside quotes when the word
    starts outside, and ``depends`` flags lines whose end state flips when the word starts inside.
    """
    line = F.col("line")
    text_by_state = {
        "outside": strip_byte_order_mark(line),
        "inside": F.concat(F.lit('"'), line),
    }

    def build_bitmask(condition: Column) -> Column:
        return F.bit_or(F.when(condition, F.col("bit")).otherwise(0))

    words = (
        indexed_lines.withColumns(
            {name: has_unclosed_quote(text) for name, text in text_by_state.items()}
        )
        .groupBy(*_PAGE, "word")
        .agg(
            F.count("*").alias("lines"),
            F.max("place").alias("last_place"),
            build_bitmask(F.trim(line) != "").alias("filled"),
            build_bitmask(F.col("outside")).alias("open"),
            F.bitwise_not(build_bitmask(F.col("outside") == F.col("inside"))).alias(
                "depends"
            ),
        )
    )
    # Parallel prefix scan: each bit initially covers one line, and each pass doubles the lookback.
    for stride in (1, 2, 4, 8, 16, 32):
        words = words.withColumns(
            {
                "open": F.expr(f"open ^ (depends & shiftleft(open, {stride}))"),
                "depends": F.expr(f"depends & ~shiftleft(~depends, {stride})"),
            }
        )
    return words


def _open_quote_mask(start: Column) -> Column:
    """Return a bitmask of lines that end inside quotes, given the word's ``start`` state."""
    return F.col("open").bitwiseXOR(F.col("depends") * start)


def _pages(resolved_words: DataFrame) -> DataFrame:
    """Group words by page, keeping their bitmasks and last record number for the resolved state."""
    initial_state = F.col("case")
    word_metadata = F.struct(
        "word",
        (F.col("records_before") + F.col("records")[initial_state] - 1).alias(
            "last_no"
        ),
        *(F.col(name)[initial_state].alias(name) for name in ("begins", "spans")),
    )
    sorted_words = F.sort_array(F.collect_list(word_metadata))
    return resolved_words.groupBy(*_PAGE, "unclosed_no").agg(
        F.min("word").alias("first_word"),
        F.min(F.col("lines_before") + F.col("line_no") - F.col("last_place")).alias(
            "shift"
        ),
        *(sorted_words[name].alias(name) for name in ("last_no", "begins", "spans")),
    )


def _resolve_split_states(word_states: DataFrame) -> DataFrame:
    """Resolve each split's initial state and offsets, and its file's unclosed record, if any."""
    file_window = Window.partitionBy("file_uri").orderBy("split_start")
    global_window = Window.orderBy(file_name(F.col("file_uri")), *SPLIT)
    splits = word_states.groupBy(*SPLIT).agg(
        F.max("line_no").alias("lines"),
        F.array(
            *(F.max_by(F.col("after")[state], "line_no") for state in _CASES)
        ).alias("step"),
        F.array(*(F.max(F.col("records")[state]) for state in _CASES)).alias("records"),
    )
    record_count = F.col("records")[F.col("case")]
    unclosed_record_no = F.when(
        F.col("after")[0] == 1, F.col("records_before") + record_count - 1
    )
    return (
        _with_states(splits, file_window)
        .withColumn("case", F.col("before")[0])
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
        .select(
            *SPLIT,
            "case",
            "records_before",
            (F.sum("lines").over(global_window) - F.col("lines")).alias("lines_before"),
            F.last(unclosed_record_no)
            .over(file_window.rowsBetween(*_WHOLE))
            .alias("unclosed_no"),
        )
    )


def _with_states(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``before`` and ``after`` quote states by composing ``step`` transitions over ``window``.

    A transition preserves, flips or resets the state. The current state is therefore the latest
    reset value (or the initial state if there is none), with all subsequent flips applied.
    """
    from_outside, from_inside = (F.col("step")[state] for state in _CASES)
    flips = F.col("flips")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside - flips), ignorenulls=True
    ).over(window)
    end_states = (
        F.pmod(F.coalesce("last_set", F.lit(state)) + flips, 2).cast("int")
        for state in _CASES
    )
    return (
        steps.withColumn("flips", F.count_if(from_outside > from_inside).over(window))
        .withColumn("last_set", last_reset)
        .withColumn("after", F.array(*end_states))
        .withColumn(
            "before", F.coalesce(F.lag("after").over(window), F.lit(list(_CASES)))
        )
    )
