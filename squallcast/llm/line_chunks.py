"""Passage deduplication by content-defined chunking of lines, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squallcast.llm.storage import materialize
from squallcast.operators.skew import skew_aware_join

# Base and prime modulus of the polynomial rolling hash.
_BASE, _MODULUS = 1_000_003, 2**31 - 1
# Passage position: ``line`` and ``lines`` count all lines, while ``start`` and ``end`` index only non-blank lines.
_EXTENT_FIELDS = ("line", "lines", "start", "end")


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, min_lines: int = 2
) -> DataFrame:
    """Return ``doc_id`` and ``text`` without passages of ``min_lines`` or more lines that occur earlier in the corpus.

    Occurrences are ordered by ``doc_id`` and line number. Blank lines are not counted and belong to the preceding
    line. Texts with fewer than ``min_lines`` lines are left unchanged.

    A chunk starts at a line where the rolling hash of the last ``window`` line hashes is a local minimum over the
    ``min_lines - 1`` lines on either side. Boundaries depend only on those lines, so a passage is chunked the same way
    wherever it occurs, and no chunk is shorter than ``min_lines``. Duplicate chunks are removed first, which compares
    each line once. Short passages and the edges of long ones share a chunk with other text, so a second pass counts
    the remaining sliding windows of ``min_lines`` lines and also removes runs of duplicate windows.

    Chunks and windows are matched by fingerprint and removed only if their lines are byte-identical to the first
    occurrence. ``removed`` lists the zero-based ``line`` and number of ``lines`` of each removed span, and
    ``removed_lines`` is their total.

    Each input row produces one output row. Null text becomes an empty string, and null IDs sort first. Duplicate rows
    are treated as one document and are not deduplicated against each other. Texts are never truncated, other columns
    are ignored, and empty input produces no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.struct("doc_id", F.hash(text).alias("variant")).alias("doc"),
        text.alias("text"),
    )
    lines = F.split("text", "\n")

    chunks = rows.select(
        "doc",
        F.inline(
            _evaluate_once(
                lines, lambda arr: _fingerprint_chunks(arr, window, min_lines)
            )
        ),
    )
    duplicate_chunks = _find_duplicate_passages(rows, chunks)
    # Skip windows inside a duplicate chunk: they are already removed and cannot be a first occurrence.
    covered_starts = duplicate_chunks.select(
        "doc", F.explode(F.sequence("start", F.col("end") - min_lines)).alias("start")
    )
    line_windows = rows.select(
        "doc",
        F.inline(
            _evaluate_once(lines, lambda arr: _fingerprint_line_windows(arr, min_lines))
        ),
    )
    duplicate_windows = _find_duplicate_passages(
        rows,
        line_windows.join(
            covered_starts.hint("shuffle_hash"), ["doc", "start"], "left_anti"
        ),
    )
    removals = materialize(
        duplicate_chunks.unionByName(duplicate_windows)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(F.struct("line", "lines"))).alias("spans"))
        .select("doc", _evaluate_once(F.col("spans"), _merge_spans).alias("removed"))
    )
    removed_spans = F.coalesce(
        "removed", F.array().cast(removals.schema["removed"].dataType)
    )
    deduplicated_text = _evaluate_once(
        lines, lambda arr: _remove_spans(arr, F.col("removed"))
    )
    return _join_spans(rows, removals, "left").select(
        "doc.doc_id",
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        removed_spans.alias("removed"),
        F.aggregate(
            removed_spans, F.lit(0), lambda acc, span: acc + span["lines"]
        ).alias("removed_lines"),
    )


def _find_duplicate_passages(rows: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the ``passages`` that start after the first occurrence of the same content ends."""
    passages = materialize(passages)
    duplicate_fingerprints = materialize(
        passages.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    )
    candidates = materialize(
        skew_aware_join(
            passages,
            duplicate_fingerprints.hint("shuffle_hash"),
            ["fingerprint"],
            "doc",
            "left_semi",
        )
        .groupBy("doc")
        .agg(F.collect_set(F.struct(*_EXTENT_FIELDS, "fingerprint")).alias("suspects"))
    )

    def add_content(lines: Column) -> Column:
        def extract_content(passage: Column) -> Column:
            passage_lines = _slice_array(
                lines, passage["line"], passage["line"] + passage["lines"]
            )
            return F.array_join(F.filter(passage_lines, _has_text), "\n").cast("binary")

        return F.transform(
            "suspects",
            lambda passage: passage.withField("content", extract_content(passage)),
        )

    candidates_with_content = _evaluate_once(F.split("text", "\n"), add_content)
    contents = materialize(
        _join_spans(rows, candidates, "inner").select(
            "doc", F.inline(candidates_with_content)
        )
    )
    end_position = F.struct("doc", (F.col("line") + F.col("lines")).alias("line"))
    first_occurrences = materialize(
        contents.groupBy("fingerprint", "content").agg(
            F.min(end_position).alias("first_ending")
        )
    )
    return materialize(
        skew_aware_join(
            contents,
            first_occurrences.hint("merge"),
            ["fingerprint", "content"],
            "doc",
            "inner",
        )
        .where(F.struct("doc", "line") >= F.col("first_ending"))
        .select("doc", *_EXTENT_FIELDS)
    )


def _join_spans(rows: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join documents to their spans with a shuffle hash join to avoid sorting the texts.

    The spans grow with the corpus but compress so well that Spark would otherwise underestimate and broadcast them.
    """
    return rows.join(spans.hint("shuffle_hash"), "doc", how)


def _fingerprint_chunks(lines: Column, window: int, min_lines: int) -> Column:
    """Return the position and ``fingerprint`` of each chunk, or null if there are too few lines."""

    def rolling_hash(hashes: Column, idx: Column) -> Column:
        value = F.lit(0).cast("long")
        for lag in range(window - 1, -1, -1):
            value = (
                value * _BASE + F.coalesce(F.get(hashes, idx - lag), F.lit(0))
            ) % _MODULUS
        return value

    def is_chunk_start(rolling_hashes: Column, idx: Column) -> Column:
        is_local_min = idx.between(min_lines, F.size(rolling_hashes) - min_lines)
        for offset in range(1, min_lines):
            is_local_min &= (
                rolling_hashes[idx] < F.get(rolling_hashes, idx - offset)
            ) & (rolling_hashes[idx] <= F.get(rolling_hashes, idx + offset))
        return is_local_min

    def find_boundaries(hashes: Column) -> Column:
        reduced_hashes = F.transform(hashes, lambda value: F.pmod(value, _MODULUS))
        rolling_hashes = _evaluate_once(
            reduced_hashes,
            lambda arr: F.transform(arr, lambda _, idx: rolling_hash(arr, idx)),
        )
        cut_points = _evaluate_once(
            rolling_hashes,
            lambda arr: F.filter(
                _array_indices(arr), lambda idx: is_chunk_start(arr, idx)
            ),
        )
        return F.concat(F.array(F.lit(0)), cut_points, F.array(F.size(hashes)))

    def to_ranges(boundaries: Column) -> Column:
        return F.transform(
            F.slice(boundaries, 2, F.size(boundaries)),
            lambda end, idx: F.array(boundaries[idx], end),
        )

    return _passages(
        lines,
        min_lines,
        lambda hashes: _evaluate_once(find_boundaries(hashes), to_ranges),
    )


def _fingerprint_line_windows(lines: Column, min_lines: int) -> Column:
    """Return the position and ``fingerprint`` of each ``min_lines``-line window, or null if there are too few lines."""

    def sliding_ranges(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - min_lines),
            lambda idx: F.array(idx, idx + min_lines),
        )

    return _passages(lines, min_lines, sliding_ranges)


def _passages(
    lines: Column, min_lines: int, choose: Callable[[Column], Column]
) -> Column:
    """Build a passage struct for each (start, end) range that ``choose`` derives from the non-blank lines' hashes."""

    def build_passages(nonblank_indices: Column, hashes: Column) -> Column:
        def build_passage(bounds: Column) -> Column:
            start, end = bounds[0], bounds[1]
            line = F.when(start > 0, nonblank_indices[start]).otherwise(0)
            return F.struct(
                line.alias("line"),
                (F.coalesce(F.get(nonblank_indices, end), F.size(lines)) - line).alias(
                    "lines"
                ),
                start.alias("start"),
                end.alias("end"),
                F.xxhash64(_slice_array(hashes, start, end)).alias("fingerprint"),
            )

        return F.when(
            F.size(nonblank_indices) >= min_lines,
            F.transform(choose(hashes), build_passage),
        )

    def hash_and_build_passages(nonblank_indices: Column) -> Column:
        return _evaluate_once(
            F.transform(nonblank_indices, lambda idx: F.xxhash64(lines[idx])),
            lambda hashes: build_passages(nonblank_indices, hashes),
        )

    return _evaluate_once(
        F.filter(_array_indices(lines), lambda idx: _has_text(lines[idx])),
        hash_and_build_passages,
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping ``spans``. The spans must be sorted, and none may be nested in another."""

    def span_end(span: Column) -> Column:
        return span["line"] + span["lines"]

    def merge(first: Column, last: Column) -> Column:
        return F.struct(
            first["line"].alias("line"), (span_end(last) - first["line"]).alias("lines")
        )

    first_spans = F.filter(
        spans,
        lambda span, idx: F.coalesce(
            span_end(F.get(spans, idx - 1)) < span["line"], F.lit(True)
        ),
    )
    last_spans = F.filter(
        spans,
        lambda span, idx: F.coalesce(
            span_end(span) < F.get(spans, idx + 1)["line"], F.lit(True)
        ),
    )
    return F.zip_with(first_spans, last_spans, merge)


def _slice_array(array: Column, start: Column, end: Column) -> Column:
    """Return the non-empty range ``[start, end)``. Inside a lambda, ``slice`` is linear in the full array's size."""
    return F.transform(F.sequence(start, end - 1), lambda idx: array[idx])


def _array_indices(array: Column) -> Column:
    return F.transform(array, lambda _, idx: idx)


def _has_text(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) != ""


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Drop the sorted ``spans`` from ``lines`` and join the remaining lines into text."""
    starts = F.concat(
        F.array(F.lit(0)), F.transform(spans, lambda span: span["line"] + span["lines"])
    )
    ends = F.concat(spans["line"], F.array(F.size(lines)))
    retained_segments = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return F.array_join(F.flatten(retained_segments), "\n")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. A direct reference in a lambda is re-evaluated per element."""
    return F.transform(F.array(value), func)[0]
