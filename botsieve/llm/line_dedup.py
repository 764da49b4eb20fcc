"""Line-level deduplication of repeated passages, such as boilerplate and copied paragraphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.columns import let, exclude_spans
from botsieve.llm.frames import remove_spans
from botsieve.operators.joins import skew_aware_join
from botsieve.workspace import materialize

# Use two 64-bit hashes, since a single one would collide across the windows of a large corpus.
_WINDOW_HASH_COLUMNS = ["hash_a", "hash_b"]


def remove_repeated_lines(
    docs: DataFrame,
    window_lines: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every line covered by a window of consecutive lines that duplicates an earlier one.

    Windows are ordered by id and then by position, so duplicates within a document are removed too.
    They overlap and are computed on the original text. Lines are split on line feeds and trimmed
    before comparison. Blank lines do not count towards the window size, and are removed only when
    they fall inside a duplicate window.

    All rows are returned, with the deduplicated text and ``removed_lines``, the merged spans of
    zero-based line numbers. Null texts, texts with too few lines and rows with a null id are
    unchanged. Rows that share an id are treated as one document and get the same result.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be at least 1")
    corpus = docs.select(
        F.col(id_col).alias("doc"), F.col(text_col).alias("text")
    ).dropna()
    windows = materialize(
        corpus.select("doc", F.inline(_build_line_windows(window_lines))),
        "line-windows",
    )
    position = F.struct("doc", "start")
    repeated_windows = materialize(
        windows.groupBy(*_WINDOW_HASH_COLUMNS)
        .agg(F.min(position).alias("first"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1),
        "repeated-windows",
    )
    duplicates = skew_aware_join(
        windows, repeated_windows, _WINDOW_HASH_COLUMNS, busyness="copies"
    )
    duplicates = duplicates.filter(position != F.col("first"))
    return remove_spans(
        docs, duplicates, _remove_line_spans, id_col, text_col, "removed_lines"
    )


def _build_line_windows(window_size: int) -> Column:
    def index_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"), F.btrim(line, F.lit(" \t\v\f\r")).alias("line")
        )

    def hash_window(lines: Column) -> Column:
        content = F.array_join(lines["line"], "\n")
        return F.struct(
            lines[0]["number"].alias("start"),
            (lines[window_size - 1]["number"] + 1).alias("end"),
            *(
                F.xxhash64(F.lit(hash_col), content).alias(hash_col)
                for hash_col in _WINDOW_HASH_COLUMNS
            ),
        )

    def build_windows(lines: Column) -> Column:
        starts = F.when(
            F.size(lines) >= window_size,
            F.sequence(F.lit(1), F.size(lines) - window_size + 1),
        )
        return F.transform(
            starts, lambda start: let(F.slice(lines, start, window_size), hash_window)
        )

    lines = F.transform(F.split("text", "\n"), index_line)
    return let(F.filter(lines, lambda line: line["line"] != ""), build_windows)


def _remove_line_spans(text: Column, spans: Column) -> Column:
    return F.array_join(exclude_spans(F.split(text, "\n"), spans), "\n")
