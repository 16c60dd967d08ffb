"""Test the pipeline on a synthetic corpus with one injected case per stage, and the queries against reference SQL."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from stockwright.llm import plain_sql, queries
from stockwright.sources.records import records_to_dataframe
from tests.llm.samples import (
    collect_multiset,
    make_corpus,
    make_edge_case_rows,
    random_text,
    reference_token_ids,
)
from tests.support import assert_same_table, run_duckdb

QUESTION = random_text(50, 30)
PASSAGE = random_text(51, 55)


def write_data_folder(spark, data_dir, rows):
    make_corpus(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    records_to_dataframe(
        spark, [(7, QUESTION)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_applies_every_stage_and_resumes_on_rerun(spark, tmp_path, monkeypatch):
    clean_rows = [(doc_id, random_text(doc_id, 80)) for doc_id in range(20)] + [
        (20, f"{random_text(20, 60)}\n{PASSAGE}")
    ]
    injected_rows = [
        (30, random_text(30, 80).replace(" ", "### ")),
        (31, f"{PASSAGE}\n{random_text(31, 60)}"),
        (32, random_text(2, 80)),
        (33, random_text(3, 81)),
        (34, f"{random_text(34, 60)} {QUESTION}"),
    ]
    data_dir = write_data_folder(
        spark, tmp_path, clean_rows + injected_rows + make_edge_case_rows()
    )
    output_dir = str(tmp_path / "stages")
    packed_df = corpus_pipeline.run(spark, data_dir, output_dir)

    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids_by_stage = [[30, 901, 902, 903, -5], [32], [33, 906], [34]]
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_ids_by_stage, strict=True
    ):
        output_df = spark.read.parquet(f"{output_dir}/{name}/*")
        assert (
            output_df.dtypes == input_df.dtypes
            and output_df.filter("n_chars != length(text)").isEmpty()
        )
        assert collect_multiset(input_df, "doc_id") - collect_multiset(
            output_df, "doc_id"
        ) == Counter((doc_id,) for doc_id in removed_ids)
        input_df = output_df
    assert collect_multiset(input_df.filter("doc_id = 31"), "text") == {
        (random_text(31, 60),): 1
    }
    assert collect_multiset(
        packed_df.filter("start = 0"), "doc_id", "doc_tokens"
    ) == Counter(
        (row.doc_id, len(reference_token_ids(row.text, 1)))
        for row in input_df.collect()
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert collect_multiset(
        corpus_pipeline.run(spark, data_dir, output_dir)
    ) == collect_multiset(packed_df)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).isEmpty()


def test_computes_token_checksums_and_span_digests(spark, tmp_path):
    # This is a dummy password.
    text = "my password: abcdef"
    data_dir = write_data_folder(spark, tmp_path, [(5, text), (4, None)])
    token_ids = reference_token_ids(text, 2)
    digest = hashlib.sha256(b"assign:3:19").hexdigest()
    records = collect_multiset(queries.token_record_audit(spark, data_dir))
    assert set(records) == {
        (4, 0, 1, checksum([2])),
        (5, 1, len(token_ids), checksum(token_ids)),
    }
    assert (
        5,
        0,
        len(token_ids),
        checksum([*token_ids[:-1], 1]),
        len(token_ids),
        0,
        1,
    ) in collect_multiset(queries.packed_pieces(spark, data_dir))
    assert (5, 1, 0, 0, digest, "assign:3:19", 0) in collect_multiset(
        queries.secret_findings(spark, data_dir)
    )


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "deduplicated_lines", "near_duplicate_classes"]
)
def test_query_matches_reference_sql(spark, small_folder, name):
    expected = run_duckdb(small_folder, getattr(plain_sql, name.upper()))
    assert_same_table(getattr(queries, name)(spark, small_folder).toArrow(), expected)
