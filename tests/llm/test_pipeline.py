"""End-to-end pipeline tests on a corpus with injected test cases. The toxic text is synthetic."""

import random

import pytest

import corpus_pipeline
from clickreel.llm.mixing import with_draws
from clickreel.llm.stages import production_mixture, remove_toxic
from clickreel.llm.tables import read_corpus_table
from clickreel.storage.scratch import materialize
from tests.support import rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def dataset(frame, tmp_path):
    def write_dataset(documents, labels, benchmark):
        frame(documents, DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        frame(labels, "doc_id bigint, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        items_df = frame(benchmark, "item_id bigint, text string")
        items_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_dataset


def test_each_stage_removes_only_expected_documents(spark, dataset, with_clashes):
    rng = random.Random(6)
    vocabulary = [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(400)
    ]
    texts = {n: " ".join(rng.choices(vocabulary, k=80)) + "." for n in range(300)}
    toxic_ids = set(range(0, 300, 5))
    benchmark_text = " ".join(rng.choices(vocabulary, k=30))
    for n in toxic_ids:
        texts[n] += f" {rng.choice(vocabulary)} blockhead {rng.choice(vocabulary)}."
    texts[1] += f" {benchmark_text.upper()}"
    texts[2] = " ".join(rng.choices(vocabulary, k=20_000))
    texts |= {300: texts[3], 301: f"{texts[2]} extra", 302: None, 303: ""}
    data_dir = dataset(
        [
            (n, text, rng.choice(["en", "de", None]), f"s{n % 3}", 0)
            for n, text in texts.items()
        ],
        [(n, int(n in toxic_ids)) for n in range(200)],
        [(1, benchmark_text)],
    )

    docs_df = with_clashes(read_corpus_table(spark, data_dir, "documents"))
    removed_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == input_df.columns + ["shard", "slot"] * (
            name == "sharding"
        )
        removed_rows = set(rows(input_df)) - set(rows(docs_df, *input_df.columns))
        assert docs_df.count() == input_df.count() - len(removed_rows)
        removed_ids_by_stage[name] = {row[0] for row in removed_rows}
        if name == "mixing":
            unsampled_df = with_draws(input_df, production_mixture()).filter(
                "draw.copies = 0"
            )
    assert removed_ids_by_stage["mixing"] and removed_ids_by_stage == {
        "toxicity": toxic_ids,
        "near_duplicates": {300, 301, 303},
        "decontamination": {1},
        "mixing": {doc_id for (doc_id,) in rows(unsampled_df, "doc_id")},
        "sharding": set(),
    }


def test_toxicity_filter_classifies_documents_added_after_labelling(
    spark, dataset, docs
):
    phrases = ["what a fine day on the quiet river", "blockhead"]
    labelled_rows = [(n, f"{phrases[n % 2]} {n}", "en", "web", 0) for n in range(80)]
    data_dir = dataset(labelled_rows, [(n, n % 2) for n in range(80)], [])
    unlabelled_df = docs([(500, "what a blockhead"), (501, "a quiet day")])
    assert rows(remove_toxic(spark, unlabelled_df, data_dir)) == [(501, "a quiet day")]


def test_handles_empty_corpus(spark, dataset):
    result_df = corpus_pipeline.run(spark, dataset([], [], []))
    assert rows(result_df) == [] and result_df.columns[-2:] == ["shard", "slot"]
