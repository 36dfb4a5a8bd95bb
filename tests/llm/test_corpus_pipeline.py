import pytest

import corpus_pipeline
from aftercast.storage import materialize
from tests.llm.support import documents, prose, stored, with_conflicting_columns
from tests.support import collect_sorted_rows

PASSAGE = prose(100, 60)
ITEM = prose(101, 12)
LONG = prose(102, 50_000)

# Synthetic documents: odd IDs below 40 are deliberately corrupted; later rows cover specific cases.
ROWS = [(i, prose(i).replace(" ", "$$$ " if i % 2 else " ")) for i in range(40)]
ROWS += [
    (50, LONG),
    (51, LONG),
    (52, f"{LONG} more"),
    (53, f"{prose(53)} {PASSAGE}"),
    (54, f"{prose(54)}\n{PASSAGE}"),
    (55, f"{prose(55)} {ITEM}"),
    ROWS[0],
    (None, prose(56)),
]


@pytest.fixture(scope="module")
def folder(build, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(i, 1 - i % 2) for i in range(40)] + [(i, 1) for i in (50, 51, 52)]
    tables = {
        "labels": build.frame("doc_id long, quality int", labels),
        "benchmark": build.frame("item_id long, text string", [(1, ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_removes_expected_content(spark, build, folder):
    docs_df = with_conflicting_columns(documents(build, ROWS))
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize(stage(spark, outputs[-1] if outputs else docs_df, folder))
        )

    clean_ids = list(range(0, 40, 2))
    assert [sorted(row.doc_id for row in df.collect()) for df in outputs[:4]] == [
        [0, *clean_ids, 50, 51, 52, 53, 54, 55],
        [*clean_ids, 50, 53, 54, 55],
        [*clean_ids, 50, 53, 54, 55],
        [*clean_ids, 50, 53, 54],
    ]
    assert all(df.dtypes == docs_df.dtypes for df in outputs[:4])
    expected_texts = dict(ROWS) | {54: f"{prose(54)}\n"}
    for doc_id, text, n_chars in collect_sorted_rows(
        outputs[3], "doc_id", "text", "n_chars"
    ):
        assert (text, n_chars) == (expected_texts[doc_id], len(text))
    assert {row.doc_id for row in outputs[4].collect()} == {*clean_ids, 50, 53, 54}


def test_detects_contamination_after_prompt_is_deduplicated(spark, build, tmp_path):
    item = f"{PASSAGE} {prose(103, 30)}"
    input_dir = str(tmp_path)
    benchmark_df = build.frame("item_id long, text string", [(1, item)])
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    docs_df = documents(build, [PASSAGE, f"{prose(1)} {item}", prose(2)])
    deduped_df = materialize(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, input_dir)
    )
    assert item not in dict(collect_sorted_rows(deduped_df, "doc_id", "text"))[1]
    assert collect_sorted_rows(
        corpus_pipeline.drop_contaminated(spark, deduped_df, input_dir), "doc_id"
    ) == [(2,)]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_nulls_and_empty_input(spark, build, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    nulls_df = documents(build, [(70, None), (None, None)], source=None)
    assert collect_sorted_rows(stage(spark, nulls_df, folder), "doc_id") == [(70,)]
    assert stage(spark, documents(build, []), folder).count() == 0


def test_pipeline_packs_most_high_quality_and_no_low_quality_documents(spark, data_dir):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()}
    labels = stored(data_dir, "labels", "doc_id", "quality")
    high_quality_ids = {doc_id for doc_id, label in labels.items() if label}
    assert packed_ids & labels.keys() <= high_quality_ids
    assert len(packed_ids & high_quality_ids) > 0.8 * len(high_quality_ids)
