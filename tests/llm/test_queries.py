"""Tests for the corpus jobs and pipeline on sample data, using independent reference results."""

import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import (
    assert_same_rows,
    group_rows,
    collect_rows,
    run_concurrently,
    collect_sorted_values,
)
from tests.llm.brute_force import (
    find_rule_based_spans,
    brute_force_top_k,
    make_reference_encoder,
    remove_repeated_spans,
)
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from wickline.llm import queries, statements
from wickline.llm.frames import save


def table(data_dir: str, name: str) -> list[dict]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def sql_rows(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in "documents", "embeddings":
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = conn.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def sorted_tuples(rows: list[dict]) -> list[tuple]:
    return sorted(tuple(row.values()) for row in rows)


def check_personal_data(rows, data_dir):
    for row, document in zip(
        sorted_tuples(rows), table(data_dir, "documents"), strict=True
    ):
        spans = find_rule_based_spans(document["text"])
        entries, counts = [":".join(map(str, s)) for s in spans], Counter(
            s[0] for s in spans
        )
        assert row[1:5] == tuple(
            counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert row[5] == sha256(",".join(entries).encode()).hexdigest()
        assert set(entries) <= set(row[6].split(","))


def check_coded_tokens(rows, data_dir):
    corpus = table(data_dir, "documents")
    encode = make_reference_encoder("word_bpe_49k.json")
    ids = [[*encode(document["text"]), 1] for document in corpus]
    offsets = accumulate(map(len, ids), initial=0)
    tokenized = zip(corpus, offsets, ids)
    assert sorted_tuples(rows) == [
        (d["doc_id"], offset, len(tokens), checksum(tokens))
        for d, offset, tokens in tokenized
    ]


def check_packed_pieces(rows, data_dir):
    encode = make_reference_encoder("byte_bpe_50k.json")
    chunks_by_doc = group_rows(rows, "doc_id")
    for document in table(data_dir, "documents"):
        ids, end = [*encode(document["text"]), 0], 0
        for _, start, length, crc, total, _, offset in sorted_tuples(
            chunks_by_doc[(document["doc_id"],)]
        ):
            assert (start, crc, total) == (
                end,
                checksum(ids[end : end + length]),
                len(ids),
            )
            assert offset + length <= 1024
            end += length
        assert end == len(ids)
    assert sum(row["length"] for row in rows) > 0.995 * 1024 * len(
        group_rows(rows, "sequence_id")
    )


def check_toxicity_scores(rows, data_dir):
    labels = {label["doc_id"]: label["toxic"] for label in table(data_dir, "labels")}
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    confusion = Counter(
        (labels.get(r["doc_id"]), r["predicted"]) for r in rows if r["held_out"]
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )


def check_repeated_passages(rows, data_dir):
    texts = [
        (document["doc_id"], document["text"])
        for document in table(data_dir, "documents")
    ]
    assert sorted_tuples(rows) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in remove_repeated_spans(texts, 100)
    ]


def check_jaccard_classes(rows, data_dir):
    assert_same_rows(rows, sql_rows(data_dir, statements.JACCARD_CLUSTERS_SQL))


def check_license_scan(rows, data_dir):
    license_keywords = {
        "mit licen": "MIT",
        "apache": "Apache-2.0",
        "gnu general": "GPL-3.0",
    }
    license_keywords |= {
        "by-nc": "CC-BY-NC-4.0",
        "rights reserved": "All-Rights-Reserved",
    }
    for row, document in zip(
        sorted_tuples(rows), table(data_dir, "documents"), strict=True
    ):
        expected = {
            name
            for keyword, name in license_keywords.items()
            if keyword in document["text"].lower()
        }
        assert set(row[-1].split(",")) - {""} == expected


def check_exact_top_k(rows, data_dir):
    assert_same_rows(rows, sql_rows(data_dir, statements.EXACT_TOP_K_SQL))


def check_source_mix(rows, data_dir):
    sizes = [
        (d["doc_id"], len(d["text"].encode().split()))
        for d in table(data_dir, "documents")
    ]
    assert [row[:2] for row in sorted_tuples(rows)] == sizes
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in rows)
    sources = group_rows(rows, "source_size", "target")
    assert sum(target for _, target in sources) == pytest.approx(
        sum(dict(sizes).values())
    )
    for (_, target), source_rows in sources.items():
        assert sum(row["taken"] for row in source_rows) == pytest.approx(target, 0.02)


def check_approximate_neighbours(rows, data_dir):
    vectors = np.array([row["embedding"] for row in table(data_dir, "embeddings")])
    ground_truth = {
        row[::2] for row in brute_force_top_k(vectors, 100, 10, by_distance=True)
    }
    assert len(rows) == len(ground_truth)
    assert len({row[::2] for row in sorted_tuples(rows)} & ground_truth) >= 0.9 * len(
        ground_truth
    )


CHECKS = {
    n.removeprefix("check_"): f for n, f in globals().items() if n.startswith("check_")
}


@pytest.fixture(scope="module")
def results(request, spark, medium_data):
    return run_concurrently(
        request, lambda name: getattr(queries, name)(spark, medium_data)
    )


@pytest.mark.parametrize("name", CHECKS)
def test_query_matches_reference_on_sample_data(results, medium_data, name):
    CHECKS[name](results[name].result(), medium_data)


def run_pipeline_stages(spark, docs, data_dir) -> dict:
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert not outputs or docs.dtypes == outputs["toxicity"].dtypes
        outputs[name] = docs = save(stage(spark, docs, data_dir))
    return outputs


def test_each_stage_processes_previous_stage_output(spark, medium_data):
    # The insults and email address are synthetic test data.
    clean = random_text(1, 300)
    toxic = " ".join(f"{random_text(n, 30)} idiot" for n in range(5))
    texts = [
        clean,
        replace_random_words(clean, 1, 1),
        toxic,
        f"{random_text(2, 90)} jo@example.org",
        *EDGE_CASE_TEXTS,
    ]
    rows = [(n, text, "a") for n, text in enumerate(texts)] + [
        (0, clean, "a"),
        (None, "x y", None),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )
    outputs = run_pipeline_stages(spark, docs, medium_data)
    ids = {
        name: Counter(r["doc_id"] for r in collect_rows(df))
        for name, df in outputs.items()
    }
    assert outputs["toxicity"].dtypes == docs.dtypes
    assert Counter(row[0] for row in rows) - ids["toxicity"] == {2: 1}
    assert ids["toxicity"] - ids["near_duplicates"] == {0: 1, 1: 1}
    redacted = collect_sorted_values(
        outputs["personal_data"].filter("doc_id = 3"), "text", "n_chars"
    )
    assert redacted == [(f"{random_text(2, 90)} [EMAIL]", len(random_text(2, 90)) + 8)]
    assert ids["personal_data"] == ids["near_duplicates"] and ids["mixing"][None] == 3
    packed = Counter(
        row["doc_id"] for row in collect_rows(outputs["packing"].filter("start = 0"))
    )
    assert packed == ids["mixing"]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
