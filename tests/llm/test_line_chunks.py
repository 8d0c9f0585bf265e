import random
from itertools import groupby, pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from squallcast.llm import line_chunks, queries
from squallcast.llm.line_chunks import remove_repeated_chunks
from tests.llm.corpus import documents, sort_rows


def split_chunks(
    lines: list[str], window: int, min_lines: int
) -> list[tuple[int, list[str]]]:
    modulus = 2**31 - 1
    nonblank = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
    hashes = [
        int.from_bytes(xxhash.xxh64_digest(lines[i].encode(), 42), signed=True)
        % modulus
        for i in nonblank
    ]
    rolling_hashes = [
        sum(
            value * 1_000_003**lag
            for lag, value in enumerate(hashes[max(end - window, 0) : end][::-1])
        )
        % modulus
        for end in range(1, len(nonblank) + 1)
    ]
    boundaries = [
        nonblank[pos]
        for pos in range(min_lines, len(nonblank) - min_lines + 1)
        if pos
        == min(
            range(pos - min_lines + 1, pos + min_lines), key=rolling_hashes.__getitem__
        )
    ]
    return [
        (start, lines[start:end])
        for start, end in pairwise([0, *boundaries, len(lines)])
    ]


def reference_line_dedup(rows, min_lines: int = 2) -> list[tuple]:
    """Remove each previously seen run of ``min_lines`` non-blank lines, without fingerprinting or chunking."""
    first_seen_ends, results = {}, {}
    for doc_index, (doc_id, text) in enumerate(
        sorted(set(rows), key=lambda row: (row[0] is not None, row[0]))
    ):
        lines, removed = (text or "").split("\n"), set()
        nonblank = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        bounds = [0, *nonblank[1:], len(lines)]
        for pos in range(len(nonblank) - min_lines + 1):
            passage = tuple(lines[i] for i in nonblank[pos : pos + min_lines])
            if first_seen_ends.setdefault(passage, (doc_index, pos + min_lines)) <= (
                doc_index,
                pos,
            ):
                removed.update(range(bounds[pos], bounds[pos + min_lines]))
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(lines)), removed.__contains__)
            if is_removed
        ]
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id] = (
            doc_id,
            deduped_text,
            [(run[0], len(run)) for run in runs],
            len(removed),
        )
    return [results[doc_id] for doc_id, _ in rows]


def plain(df) -> list[tuple]:
    return sort_rows(
        (*row[:2], [tuple(span) for span in row.removed], row.removed_lines)
        for row in df.collect()
    )


def corpus_with_duplicates() -> list[tuple]:
    rng = random.Random(7)
    passage = [f"shared line {i}" for i in range(40)]

    def unique_lines(count: int) -> list[str]:
        return [f"own {rng.random()}" for _ in range(count)]

    texts = [
        "\n".join(unique_lines(offset) + passage + unique_lines(3))
        for offset in range(25)
    ]
    texts += [
        None,
        "",
        "\n" * 40,
        "\n" * 40,
        "one line",
        "one line",
        "\n".join(unique_lines(20) * 3),
        "é\r\nü\r\n" * 9,
    ]
    texts += [
        "\n".join(unique_lines(30_000) + passage),
        "\n".join(line.upper() for line in passage),
    ]
    rows = list(enumerate(texts))
    return [*rows, rows[0], rows[5], (None, "\n".join(unique_lines(4)))]


@pytest.mark.parametrize(("window", "min_lines"), [(2, 2), (3, 3)])
def test_removals_match_sequential_reference(spark, either_way, window, min_lines):
    rows = corpus_with_duplicates()
    result = remove_repeated_chunks(documents(spark, rows), window, min_lines)
    assert plain(result) == sort_rows(reference_line_dedup(rows, min_lines))
    removed_counts = dict(
        result.where("doc_id < 25").select("doc_id", "removed_lines").collect()
    )
    assert removed_counts.pop(0) == 0 and set(removed_counts.values()) == {40}


def test_fully_removes_duplicate_documents_and_passages(spark):
    texts = [
        sep.join(f"{size} {len(sep)} {n}" for n in range(size))
        for sep in ("\n", "\n\n")
        for size in range(2, 30)
    ]
    text_with_quote = f"before\n\n{texts[-1]}\n\nafter"
    rows = list(enumerate([*texts, *texts, text_with_quote]))
    *results, quote_row = sorted(
        remove_repeated_chunks(documents(spark, rows)).collect()
    )
    assert [row.text for row in results] == texts + [""] * len(texts)
    assert (
        quote_row.text == "before\n\nafter"
        and quote_row.removed == [(2, 58)]
        and quote_row.removed_lines == 58
    )


def test_fully_removes_short_passages_when_source_is_duplicated(spark):
    source = [f"source line {i}" for i in range(12)]
    quotes = [source[start : start + size] for size in (2, 3, 4) for start in range(9)]
    texts = [
        source,
        source,
        *([f"before {n}", *quote, f"after {n}"] for n, quote in enumerate(quotes)),
    ]
    texts += [
        ["three lines", *source[3:5]],
        ["a single line", source[3], "stays"],
        ["again"] * 5,
    ]
    result = remove_repeated_chunks(
        documents(spark, list(enumerate(map("\n".join, texts))))
    )
    expected = [
        source,
        [""],
        *([f"before {n}", f"after {n}"] for n in range(len(quotes))),
    ]
    expected += [["three lines"], texts[-2], ["again"] * 2]
    assert [row.text.split("\n") for row in sorted(result.collect())] == expected


@pytest.mark.parametrize(("window", "min_lines"), [(2, 2), (3, 3)])
def test_chunks_start_at_local_minima_of_rolling_hash(spark, window, min_lines):
    lines = [f"line {i}" if i % 7 else "" for i in range(200)]
    chunks_df = spark.range(1).select(
        F.inline(line_chunks._fingerprint_chunks(F.lit(lines), window, min_lines))
    )
    expected = [
        (start, len(chunk)) for start, chunk in split_chunks(lines, window, min_lines)
    ]
    assert chunks_df.select("line", "lines").collect() == expected


def test_fingerprint_collisions_do_not_remove_distinct_content(spark, monkeypatch):
    original_passages = line_chunks._passages

    def colliding_passages(*args):
        return F.transform(
            original_passages(*args),
            lambda chunk: chunk.withField("fingerprint", F.lit(0)),
        )

    monkeypatch.setattr(line_chunks, "_passages", colliding_passages)
    rows = corpus_with_duplicates()[:33]
    assert plain(remove_repeated_chunks(documents(spark, rows))) == sort_rows(
        reference_line_dedup(rows)
    )


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    rows = sort_rows(
        queries.read(spark, small_dir, "documents").select("doc_id", "text")
    )
    assert plain(queries.texts_without_repeated_chunks(spark, small_dir)) == sort_rows(
        reference_line_dedup(rows)
    )
