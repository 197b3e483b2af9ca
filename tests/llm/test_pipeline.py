import pytest

import corpus_pipeline
from candlelake.llm.corpus import read_table
from candlelake.session import materialize
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_multiset,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def test_each_stage_removes_only_expected_content(spark, corpus_dir):
    labelled_df = read_table(spark, corpus_dir, "documents").join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    toxic_text = " ".join(
        row.text for row in labelled_df.where("toxic = 1").orderBy("doc_id").take(10)
    )
    # The password is synthetic test data.
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (30, toxic_text),
            (31, f"{generate_text(31, 40)} password=hunter22"),
        ],
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    ids_by_stage = [
        to_multiset(df.select("doc_id"))
        for df in (*stage_dfs[:-1], stage_dfs[-1].where("piece = 0"))
    ]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [
        to_multiset(zip(ids))
        for ids in ([30], [1, 2, 6, 6, None, None, None], [2**62], [], [])
    ]
    assert stage_dfs[4].where("doc_id = 31").first().text.endswith(" password=[SECRET]")


def test_end_to_end_run_deduplicates_and_packs_most_documents(
    spark, corpus_dir, corpus
):
    retained_ids = {
        doc_id
        for (doc_id,) in corpus_pipeline.run(spark, corpus_dir)
        .select("doc_id")
        .collect()
    }
    texts = [text for doc_id, text in corpus if doc_id in retained_ids]
    assert 0.75 * len(corpus) < len(texts) == len(set(texts)) < 0.9 * len(corpus)


def test_each_stage_handles_empty_input(spark, corpus_dir, no_documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents, corpus_dir).isEmpty()
