from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import create_corpus_df, make_edge_case_documents, generate_text
from tests.llm.test_packing import assert_contiguous_packing
from tests.llm.test_quality import generate_corrupted_text, make_labelled_examples
from tests.support import create_arrow_table, collect_rows
from tillwise.sources.scratch import write_scratch_table


def write_auxiliary_tables(
    output_dir: Path, labels: list[tuple], items: list[tuple]
) -> str:
    pq.write_table(
        create_arrow_table("doc_id bigint, quality int", labels),
        output_dir / "labels.parquet",
    )
    pq.write_table(
        create_arrow_table("item_id bigint, text string", items),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    examples = make_labelled_examples(range(100))
    original = generate_text(201, 200)
    boilerplate = generate_text(202, 8)
    question = generate_text(203, 25)
    injected_docs = {
        200: generate_corrupted_text(200),
        201: original,
        202: original,
        203: f"{original} changed",
        204: f"{boilerplate}\n{generate_text(204, 40)}",
        205: f"{boilerplate}\n{generate_text(205, 40)}",
        206: f"{generate_text(206, 40)} {question}",
    }
    data_dir = write_auxiliary_tables(
        tmp_path, [row[::2] for row in examples], [(1, question)]
    )
    docs = create_corpus_df(
        spark,
        [
            *(row[:2] for row in examples),
            *injected_docs.items(),
            *make_edge_case_documents(),
        ],
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))

    dropped_ids = {}
    *filter_stages, (_, pack_sequences) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df, docs = docs, write_scratch_table(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        dropped_ids[name] = sorted(
            doc_id
            for (doc_id,) in collect_rows(
                input_df[["doc_id"]].exceptAll(docs[["doc_id"]])
            )
        )
    assert dropped_ids == {
        "quality_filter": [*range(0, 100, 4), 200],
        "line_dedup": [202],
        "near_dedup": [203, 9008],
        "decontamination": [206],
    }
    assert collect_rows(docs.filter("doc_id = 205").select("text", "n_chars")) == [
        (generate_text(205, 40), len(generate_text(205, 40)))
    ]

    packed_df = pack_sequences(spark, docs, data_dir)
    assert packed_df.filter("piece = 0").count() == docs.count()
    assert_contiguous_packing(
        collect_rows(packed_df.select("sequence_id", "offset", "length")), 2048
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    pq.write_table(
        create_arrow_table("doc_id bigint, text string", []),
        tmp_path / "documents.parquet",
    )
    packed_df = corpus_pipeline.run(spark, write_auxiliary_tables(tmp_path, [], []))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert collect_rows(packed_df) == []
