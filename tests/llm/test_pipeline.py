"""Tests for the corpus pipeline, checking each stage relative to its input. The insult is synthetic."""

from collections import Counter

import corpus_pipeline
from tablework.workspace import stage
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def write_tables(frame, output_dir, rows, labels, benchmark_items):
    with_conflicting_columns(frame(DOCUMENT_SCHEMA, rows)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    frame("doc_id long, quality int, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    frame("item_id long, text string", benchmark_items).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_produces_expected_output(spark, frame, tmp_path):
    benchmark_text = generate_text(9000, 30)
    clean = [(n, generate_text(n + 2000, 120), "abc"[n % 3]) for n in range(200)]
    toxic = [
        (n, generate_text(n + 2000, 120) + " you blargh", "a") for n in range(200, 260)
    ]
    duplicates = [(300, clean[0][1], "b"), (301, clean[1][1] + " more", None)]
    contaminated = [(400, f"{generate_text(400, 80)} {benchmark_text.upper()}", "c")]
    edge_cases = [(*row, None) for row in make_edge_case_rows()]
    labels = [(n, 1, int(n >= 200)) for n in range(0, 260, 2)]
    input_dir = write_tables(
        frame,
        tmp_path,
        clean + toxic + duplicates + contaminated + edge_cases,
        labels,
        [(1, benchmark_text)],
    )

    docs, outputs = spark.read.parquet(f"{input_dir}/documents.parquet"), {}
    columns = docs.columns
    for name, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, input_dir))
        assert docs.columns == columns
        outputs[name] = [row[:3] for row in docs.collect()]
    distinct_edge_cases = [
        row for row in dict.fromkeys(edge_cases) if row[1] is None or row[1].strip()
    ]
    assert_rows_equal(
        outputs["toxicity"], clean + duplicates + contaminated + edge_cases
    )
    assert_rows_equal(
        outputs["near_duplicates"], clean + contaminated + distinct_edge_cases
    )
    assert_rows_equal(outputs["decontamination"], clean + distinct_edge_cases)
    assert (
        set(outputs["mixing"]) < set(outputs["decontamination"])
        and max(Counter(outputs["mixing"]).values()) > 1
    )

    index = (
        corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).orderBy("start").collect()
    )
    assert Counter(row.doc_id for row in index) == Counter(
        row[0] for row in outputs["mixing"]
    )
    assert [row.start for row in index] == [
        0,
        *(row.start + row.n_tokens for row in index[:-1]),
    ]


def test_empty_tables(spark, frame, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(frame, tmp_path, [], [], [])).collect()
        == []
    )
