"""Test the corpus pipeline with synthetic documents that target each filtering stage."""

import pytest

import corpus_pipeline
from airledger.llm.queries import PACKING_TOKENIZER
from airledger.sources.inputs import input_path
from tests.building import add_parquet_file
from tests.comparing import collect_rows
from tests.llm.corpus import encode_texts, unpack_token_ids, prose
from tests.llm.test_toxicity import make_toxic_text

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, key string"
)


def write_input_tables(
    data_dir, texts: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0, None)
        for doc_id, text in texts
    ]
    add_parquet_file(input_path(data_dir, "documents"), rows, DOCUMENTS_SCHEMA)
    add_parquet_file(input_path(data_dir, "labels"), labels, "doc_id bigint, toxic int")
    add_parquet_file(
        input_path(data_dir, "benchmark"),
        benchmark_items,
        "item_id bigint, text string",
    )
    return str(data_dir)


@pytest.fixture
def stage_inputs(monkeypatch) -> dict:
    """Capture the first input DataFrame each stage receives, keyed by stage name."""
    captured_inputs = {}

    def wrap_stage(name, stage):
        return name, lambda spark, docs_df, data_dir: stage(
            spark, captured_inputs.setdefault(name, docs_df), data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return captured_inputs


def test_stages_drop_expected_documents_and_pack_clean_documents(
    spark, tmp_path, stage_inputs
):
    clean_docs = {n: prose(n, 60 + 5 * n) for n in range(100)} | {
        100: prose(100, 30_000),
        None: prose(101, 96),
    }
    dropped_by_stage = {
        "toxicity": {n: make_toxic_text(n) for n in range(200, 240)},
        "quality_rules": {
            300: None,
            301: "",
            302: "ba de " * 80,
            303: prose(303, 90).replace(" ", " | "),
        },
        "near_dedup": {
            400: clean_docs[50],
            401: f"Ba {clean_docs[60]}",
            402: f"Home | News | Sport\n{clean_docs[70]}",
        },
        "decontamination": {500: f"{prose(500, 96)} {prose(501, 30)}"},
    }
    texts = [
        *clean_docs.items(),
        (0, clean_docs[0]),
        *(row for rows in dropped_by_stage.values() for row in rows.items()),
    ]
    labels = [(n, 0) for n in range(70)] + [(n, 1) for n in range(200, 230)]
    pieces_df = corpus_pipeline.run(
        spark,
        write_input_tables(tmp_path, texts, labels, [(1, prose(501, 30)), (2, None)]),
    )

    assert len({tuple(docs_df.dtypes) for docs_df in stage_inputs.values()}) == 1
    input_ids = [
        {doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id"))}
        for docs_df in stage_inputs.values()
    ]
    assert [before - after for before, after in zip(input_ids, input_ids[1:])] == [
        set(rows) for rows in dropped_by_stage.values()
    ]
    tokens_by_doc = {doc_id: [] for doc_id in clean_docs}
    for doc_id, packed_ids in collect_rows(
        pieces_df.orderBy("piece").select("doc_id", "ids")
    ):
        tokens_by_doc[doc_id] += unpack_token_ids(packed_ids)
    assert list(tokens_by_doc.values()) == encode_texts(
        list(clean_docs.values()), PACKING_TOKENIZER
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(tmp_path, [], [], [])
    ).isEmpty()
