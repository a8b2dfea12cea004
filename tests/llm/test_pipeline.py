"""Test the corpus pipeline on a dataset seeded with one case per stage. The low-quality text is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfledger.llm.corpus import DOCUMENT_COLUMNS, read_documents
from shelfledger.sources.scratch import materialize_as_parquet
from tests.builders import values
from tests.llm.rows import generate_text, with_clashing_columns

ITEM = generate_text(900, 30)
FOOTER = generate_text(901, 6)
CLEAN_DOC_IDS = range(60)
JUNK_DOC_IDS = range(100, 120)
COPY, NEAR_COPY, LEAK, NULL_TEXT, EMPTY_TEXT, LONG = range(200, 206)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = [
        (doc_id, f"{generate_text(doc_id, 100)}\n{FOOTER}") for doc_id in CLEAN_DOC_IDS
    ]
    rows += [
        (doc_id, generate_text(doc_id).upper().replace(" ", "?? "))
        for doc_id in JUNK_DOC_IDS
    ]
    rows += [
        (COPY, generate_text(0, 100)),
        (NEAR_COPY, generate_text(1, 98)),
        (LEAK, f"{generate_text(800)} {ITEM}"),
        rows[2],
    ]
    rows += [
        (NULL_TEXT, None),
        (EMPTY_TEXT, ""),
        (LONG, generate_text(801, 100_000)),
        (None, generate_text(802)),
    ]
    doc_ids, texts = zip(*rows)
    column_types = {"lang": "string", "source": "string", "n_chars": "int64"}
    null_columns = {
        name: pa.nulls(len(doc_ids), dtype) for name, dtype in column_types.items()
    }
    tables = {
        "documents": {"doc_id": doc_ids, "text": texts, **null_columns},
        "labels": {
            "doc_id": [*CLEAN_DOC_IDS, *JUNK_DOC_IDS],
            "quality": [1] * len(CLEAN_DOC_IDS) + [0] * len(JUNK_DOC_IDS),
        },
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_each_stage_removes_expected_documents(spark, folder):
    docs_df = read_documents(spark, folder)
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_as_parquet(
            stage(spark, with_clashing_columns(docs_df), folder)
        )
        assert (
            output_df.columns == DOCUMENT_COLUMNS and output_df.dtypes == docs_df.dtypes
        )
        removed_ids[name], docs_df = (
            values(docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))),
            output_df,
        )

    assert removed_ids == {
        "quality": list(JUNK_DOC_IDS),
        "line_dedup": [],
        "near_dedup": [2, COPY, NEAR_COPY, EMPTY_TEXT],
        "decontamination": [LEAK],
    }
    assert values(docs_df.filter("doc_id = 0"), "text", "n_chars") == [
        (generate_text(0, 100), len(generate_text(0, 100)))
    ]
    expected = values(docs_df.selectExpr("doc_id", "sha2(text, 256)"))
    assert (
        values(corpus_pipeline.run(spark, folder), "doc_id", "decoded_sha256")
        == expected
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_produces_empty_output(spark, folder, stage):
    assert stage(spark, read_documents(spark, folder).limit(0), folder).isEmpty()
