"""Tests for source mixing: hand-computed targets, sampling rates and rounding to copy counts."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import group_rows, collect_rows, collect_sorted_values
from tests.llm.building import documents, with_conflicting_columns
from wickline.llm.mixing import cycling_weights, mix_sources, repeat_copies


def test_caps_targets_and_redistributes_excess(spark):
    sizes = {"B": 100, "a": 3, "é": 22, None: 25}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    rows += [(None, None, "B"), (None, None, "B"), (9, " \t", None)]
    docs = with_conflicting_columns(documents(spark, rows))
    mixed = mix_sources(docs, cycling_weights([1, 2, 3]))
    # Of 150 words, "a" is capped at 9. Its excess pushes "é" past its cap of 66, leaving 75 for the rest.
    assert set(collect_sorted_values(mixed, "source", "source_size", "target")) == {
        ("B", 100, 37.5),
        ("a", 3, 9.0),
        ("é", 22, 66.0),
        (None, 25, 37.5),
    }
    assert set(mixed.columns) == {
        *docs.columns,
        "source_size",
    } and mixed.count() == len(rows)
    copies = Counter(collect_sorted_values(repeat_copies(mixed), "doc_id", "cut"))
    assert copies == {(1, "mine"): 3, (2, "mine"): 3, (3, "mine"): 2}


def test_exponential_tilting_preserves_strata_and_copies_meet_targets(spark):
    rng = Random(0)
    sources = rng.choices(["hot", "b", "c", "unweighted"], [6, 2, 2, 1], k=3000)
    rows = [
        (n, ("x " if rng.random() < (0.8 if s == "hot" else 0.3) else "y ") * size, s)
        for n, (s, size) in enumerate(
            (s, 1 + int(rng.lognormvariate(3, 1))) for s in sources
        )
    ]
    source_weights = {"hot": 1, "b": 1, "c": 1, "absent": 5}
    weights_df = spark.createDataFrame(
        list(source_weights.items()), ["source", "weight"]
    )

    def mix_and_collect(docs):
        mixed = mix_sources(
            docs, lambda _: weights_df, budget=0.6, strata=F.left("text", F.lit(1))
        )
        return collect_rows(
            mixed.withColumn("letter", F.left("text", F.lit(1))).orderBy("doc_id")
        )

    mixed = mix_and_collect(documents(spark, rows))
    mixed_repartitioned = mix_and_collect(documents(spark, rows[::-1]).repartition(5))
    assert [row["copies"] for row in mixed] == [
        row["copies"] for row in mixed_repartitioned
    ]
    assert all(abs(row["copies"] - row["rate"]) < 1 for row in mixed)
    total_size = sum(row["size"] for row in mixed)
    for (source,), source_rows in group_rows(mixed, "source").items():
        target = 0 if source == "unweighted" else 0.2 * total_size
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target
        )
        assert sum(row["copies"] * row["size"] for row in source_rows) == pytest.approx(
            target, 0.005
        )
    for stratum_rows in group_rows(mixed, "letter").values():
        stratum_target = 0.6 * sum(row["size"] for row in stratum_rows)
        assert sum(row["rate"] * row["size"] for row in stratum_rows) == pytest.approx(
            stratum_target, 0.02
        )
    rates = {(row["source"], row["letter"]): row["rate"] for row in mixed}
    rate_ratios = [
        rates[source, "x"] / rates[source, "y"] for source in ("hot", "b", "c")
    ]
    assert np.allclose(rate_ratios, rate_ratios[0]) and rate_ratios[0] > 1.3


def test_assigns_weights_in_source_order_across_partitions(spark):
    sources_df = spark.createDataFrame(
        [(f"{n:03}",) for n in range(200)] + [(None,)], ["source"]
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        weights = dict(
            collect_sorted_values(
                cycling_weights([1, 2, 3])(sources_df), "source", "weight"
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert weights == {f"{n:03}": 1 + n % 3 for n in range(200)} | {None: 3}


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_words_produces_no_copies(spark, rows):
    mixed = mix_sources(documents(spark, rows), cycling_weights([1]))
    assert collect_sorted_values(mixed, "size", "target", "copies") == [
        (0, 0, 0)
    ] * len(rows)
