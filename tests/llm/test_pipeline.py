import random

import pytest
from pyspark import TaskContext

import corpus_pipeline
from squallcast.llm import queries
from squallcast.llm.storage import materialize
from tests.llm.corpus import documents, prose, sort_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write 200 clean documents plus, from ID 200, cases for each stage to filter. The spam is synthetic."""
    rng = random.Random(9)
    data_dir = tmp_path_factory.mktemp("planted")
    clean_texts = [prose(rng, 120) for _ in range(199)] + [prose(rng, 20_000)]
    low_quality_texts = ["WIN!! $$$ CLICK!! " * 40, None, ""]
    texts = [
        *clean_texts,
        *low_quality_texts,
        clean_texts[0].capitalize(),
        f"{clean_texts[1]} w1 w2",
        f"w3 {clean_texts[1]}",
    ]
    rows = [(n, text, "en", None, None) for n, text in enumerate(texts)]
    rows += [
        rows[7],
        (None, prose(rng, 120), "en", "a", 1),
        (300, "text of no language", None, "a", 19),
    ]
    documents(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame([(n, 1, 0) for n in range(150)], LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents_despite_task_retries(spark, planted_dir):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 10)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost for the test")
            yield batch.slice(10)

    docs_df = source_df = queries.read(spark, planted_dir, "documents")
    removed_ids = {
        "quality": {200, 201, 202, None},
        "exact_dedup": {0},
        "near_dedup": {204, 205},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_rows = set(docs_df.collect())
        docs_df = materialize(
            stage(
                spark,
                docs_df.mapInArrow(fail_first_attempt, docs_df.schema),
                planted_dir,
            )
        )
        assert docs_df.dtypes == source_df.dtypes
        assert sort_rows(docs_df) == sort_rows(
            row for row in input_rows if row.doc_id not in removed_ids[name]
        )


def test_packs_retained_documents(spark, planted_dir):
    pieces = corpus_pipeline.run(spark, planted_dir).collect()
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == [
        *range(1, 200),
        203,
        300,
    ]
    assert {row.doc_id for row in pieces if row.piece} == {199}


def test_handles_empty_input(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
    }.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
