import hashlib
import random
from collections import defaultdict

import duckdb
import pytest
from pyarrow import fs

from squallcast.llm import exact_dedup, queries
from squallcast.llm.exact_dedup import find_exact_duplicates, assign_canonical_ids
from tests.llm.corpus import documents, edge_case_documents, sort_rows
from tests.support import assert_same_rows


def reference_exact_dedup(rows, normalize, select_canonical) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[normalize((text or "").encode())].append(doc_id)
    return [
        (
            doc_id,
            select_canonical(ids),
            len(ids),
            doc_id == select_canonical(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize(
    ("folded", "table_bytes"), [(False, 1 << 20), (True, 1 << 20), (True, 400)]
)
def test_duplicate_groups_match_reference_implementation(spark, folded, table_bytes):
    rng = random.Random(2)
    texts = [
        "Élan",
        "éLAN",
        "ÉLAN",
        "élan ",
        *["the same"] * 150,
        *(f"Text {rng.randrange(150)}" for _ in range(300)),
    ]
    rows = [*edge_case_documents(), *enumerate(rng.sample(texts, len(texts)), -1_000)]
    result = find_exact_duplicates(
        documents(spark, rows), folded, keep_largest=folded, table_bytes=table_bytes
    )
    expected = (
        reference_exact_dedup(rows, bytes.lower, max)
        if folded
        else reference_exact_dedup(rows, bytes, min)
    )
    assert sort_rows(result) == sort_rows(expected)


def test_splits_oversized_buckets_without_merging_hash_collisions(
    tmp_path, monkeypatch
):
    spill_reads = []
    read_spill = exact_dedup._read_spill
    monkeypatch.setattr(
        exact_dedup,
        "_read_spill",
        lambda *args: spill_reads.append(args) or read_spill(*args),
    )
    records = [(doc_id, 7, b"x" * (doc_id % 500)) for doc_id in range(1_500)]
    result = assign_canonical_ids(
        iter(records), 2_000, fs.LocalFileSystem(), str(tmp_path)
    )
    assert {record[0]: canonical_id for record, canonical_id in result} == {
        doc_id: doc_id % 500 for doc_id in range(1_500)
    }
    assert len(spill_reads) > 100 and not list(tmp_path.iterdir())


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    conn = duckdb.connect()
    conn.register("documents", queries.read(spark, small_dir, "documents").toArrow())
    assert_same_rows(
        queries.exact_duplicate_groups(spark, small_dir),
        conn.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table(),
    )
