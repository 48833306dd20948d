import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_table,
    make_edge_case_rows,
    generate_words,
)

# Synthetic test data: a placeholder insult and a boilerplate line.
INSULT = "vexwyrm"
FOOTER = "Subscribe to our newsletter"


def generate_text(seed, length=80):
    return " ".join(generate_words(seed, length))


def write_corpus(output_dir, rows=(), toxic_ids=(), clean_ids=(), benchmark_texts=()):
    docs_table = make_documents_table(rows)
    for name in CONFLICTING_COLUMNS:
        docs_table = docs_table.append_column(name, pa.repeat("extra", len(docs_table)))
    labels = {
        "doc_id": [*toxic_ids, *clean_ids],
        "toxic": [1] * len(toxic_ids) + [0] * len(clean_ids),
    }
    tables = {
        "documents": docs_table,
        "labels": pa.table(
            labels, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
        ),
        "benchmark": make_documents_table(enumerate(benchmark_texts)).rename_columns(
            {"doc_id": "item_id"}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = {n: generate_text(n) for n in range(100)}
    texts |= {n: f"{texts[n]} {INSULT}" for n in range(20)}
    texts |= {n: f"{texts[n]}\n{FOOTER}" for n in range(30, 45)}
    texts |= {45: FOOTER, 51: texts[50], 52: texts[50] + " more", 53: generate_text(30)}
    texts[60] += " " + generate_text(500, 12)
    rows = [
        (n, text, f"source{n % 2}") for n, text in texts.items()
    ] + make_edge_case_rows()
    data_dir = write_corpus(
        tmp_path, rows, range(15), range(61, 100), [generate_text(500, 30)]
    )
    removed_ids_by_stage = {
        "toxicity": [*range(20)],
        "line_dedup": [45],
        "near_duplicates": [51, 52, 53, 9005, 9008],
        "decontamination": [60],
    }

    docs_df, expected_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), [
        row[0] for row in rows
    ]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs_df, data_dir)
        assert filtered_df.dtypes == docs_df.dtypes
        filtered_df.write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        for doc_id in removed_ids_by_stage[name]:
            expected_ids.remove(doc_id)
        assert sorted(str(row.doc_id) for row in docs_df.collect()) == sorted(
            map(str, expected_ids)
        )

    mixed_rows = corpus_pipeline.source_mixing(spark, docs_df, data_dir).collect()
    assert {row.doc_id for row in mixed_rows} <= set(expected_ids) and {
        row.epoch for row in mixed_rows
    } == {1, 2, 3}
    assert all(
        FOOTER not in row.text and row.n_chars == len(row.text) for row in mixed_rows
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
