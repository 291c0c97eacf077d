"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from reelwise.llm.frames import store
from reelwise.llm.tables import DOCUMENT_COLUMNS
from tests.llm.corpus import replace_words, make_random_text
from tests.support import collect_tuples

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, score int",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture
def write_tables(frame, tmp_path):
    def write(**rows_by_table):
        for name, schema in SCHEMAS.items():
            frame(rows_by_table.get(name, []), schema).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return str(tmp_path)

    return write


def test_each_stage_drops_only_expected_documents(spark, write_tables):
    texts = {
        n: "\n".join(make_random_text((n, line), 20) for line in range(12))
        for n in range(30)
    }
    texts |= {
        30: make_random_text("one line", 200),
        31: make_random_text("long", 20_000),
        32: None,
        None: make_random_text(0, 200),
    }
    # Synthetic text, deliberately corrupted for this test.
    texts |= {
        n: make_random_text(n, 200).upper().replace(" ", " $$$ ")
        for n in range(100, 112)
    }
    texts |= {
        40: texts[0],
        41: f"{texts[1]}\nA new end.",
        42: replace_words(texts[30], 50),
        43: "",
    }
    texts[44] = (
        f"{make_random_text('before', 100)} {make_random_text('item', 25)} {make_random_text('after', 100)}"
    )
    texts[45] = (
        f"{make_random_text('start', 100)}\n{make_random_text('answer', 20)} {make_random_text('finish', 100)}"
    )
    documents = [
        (doc_id, text, None, "web", text and len(text) or 0, 0)
        for doc_id, text in texts.items()
    ]
    tables_dir = write_tables(
        documents=[*documents, documents[5]],
        labels=[(n, int(n < 100), 0) for n in [*range(25), 32, 43, *range(100, 110)]],
        benchmark=[
            (1, make_random_text("item", 25)),
            (
                2,
                f"{make_random_text('question', 30)}\n{make_random_text('answer', 20)}",
            ),
        ],
    )
    docs_df, remaining_ids = spark.read.parquet(f"{tables_dir}/documents.parquet"), set(
        texts
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    expected_drops = [range(100, 112), [40], [42, 43], [44, 45]]
    for (name, stage), dropped_ids in zip(filter_stages, expected_drops, strict=True):
        docs_df = store(stage(spark, docs_df, tables_dir), name)
        remaining_ids -= set(dropped_ids)
        assert docs_df.columns == list(DOCUMENT_COLUMNS)
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids, name

    final_docs = {row.doc_id: row for row in docs_df.collect()}
    assert docs_df.count() == len(remaining_ids)
    assert {
        doc_id for doc_id, row in final_docs.items() if row.text != texts[doc_id]
    } == {41}
    assert final_docs[41].text.endswith("A new end.") and final_docs[41].n_chars == len(
        final_docs[41].text
    )
    assert {
        row.doc_id for row in pack_stage(spark, docs_df, tables_dir).collect()
    } == remaining_ids


def test_empty_tables_produce_empty_output(spark, write_tables):
    result = corpus_pipeline.run(spark, write_tables())
    assert "sequence_id" in result.columns
    assert collect_tuples(result) == []
