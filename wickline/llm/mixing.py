"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

A document's sampling *rate* is its expected number of copies. Among all rates that meet each
source's target, the solver picks those closest to 1 in per-token relative entropy, while keeping
each stratum's share (by default, stratified by document length) close to its original value. The
solution is an exponential tilt, ``min(cap, exp(source multiplier + stratum multiplier))``, and
Newton's method finds the multipliers on the convex dual.

Sources can have high cardinality, such as one per web host, so they are never collected to the
driver. Each source's multiplier is solved within its row, and only the gradient and Hessian over
the few strata are aggregated for the next step. Documents are never shuffled by source; they are
counted map-side and then joined to their sampling decisions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.frames import broadcast_if_small, literal_table, save
from wickline.session import evaluate_once

MAX_STRATA = 64

# Regularization: how far stratum shares may deviate when they conflict with the source targets.
_RIDGE = 0.02
_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 25

# Copies are allocated per size class. Document sizes within a class differ by less than 10%.
_CLASSES_PER_DOUBLING = 8
_BUCKET_BITS = 12

WeightFunction = Callable[[DataFrame], DataFrame]


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin by source name, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = F.col("source").asc_nulls_last()
        partitioned = save(
            sources.repartitionByRange(order).withColumn("part", F.spark_partition_id())
        )
        sizes = sorted(partitioned.groupBy("part").count().collect())
        offsets = accumulate((size for _, size in sizes), initial=0)
        rows = [
            {"part": part, "earlier": offset}
            for (part, _), offset in zip(sizes, offsets)
        ]
        offsets_df = literal_table(
            sources.sparkSession, rows, "part int, earlier bigint"
        )
        rank = F.col("earlier") + F.row_number().over(
            Window.partitionBy("part").orderBy(order)
        )
        weight = F.get(
            F.lit(list(map(float, weights))), ((rank - 1) % len(weights)).cast("int")
        )
        return partitioned.join(offsets_df, "part").select(
            "source", weight.alias("weight")
        )

    return assign_weights


def _with_sampling_keys(
    documents: DataFrame, size: Column, strata: Column | None, seed: int
) -> DataFrame:
    """Pack each document into a ``row`` struct and add the columns used for sampling.

    The source is wrapped in a struct to make it a null-safe join key.
    """
    keyed_docs = documents.select(
        F.struct("*").alias("row"),
        F.struct("source").alias("key"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        *([] if strata is None else [strata.alias("stratum")]),
        # Catalyst does not inline expressions through a generator, so size is computed only once.
        F.explode(F.array(F.greatest(size.cast("bigint"), F.lit(0)))).alias("size"),
    )
    stratum = F.floor(F.log2("size") / 2) if strata is None else F.col("stratum")
    size_class = F.floor(F.log2("size") * _CLASSES_PER_DOUBLING)
    return keyed_docs.withColumns(
        {"stratum": stratum.cast("string"), "size_class": size_class}
    )


def _index_strata(doc_stats: DataFrame) -> tuple[Column, np.ndarray]:
    """Return an expression for a row's stratum index, and each stratum's share of all tokens."""
    totals = doc_stats.groupBy("stratum").agg(F.sum("size")).orderBy("stratum")
    names, token_counts = zip(*totals.limit(MAX_STRATA + 1).collect() or [(None, 0)])
    if len(names) > MAX_STRATA:
        raise ValueError(f"more than {MAX_STRATA} strata")
    index_exprs = [
        F.when(F.col("stratum").eqNullSafe(name), n) for n, name in enumerate(names)
    ]
    return F.coalesce(*index_exprs), np.array(token_counts) / max(sum(token_counts), 1)


def _summarize_sources(
    doc_stats: DataFrame, n_strata: int, weight_fn: WeightFunction
) -> DataFrame:
    """Return each source's ``weight``, ``tokens`` per stratum and size class totals (``cells``)."""
    cell = F.struct("size_class", "stratum", "n_docs", "tokens")
    stratum_tokens = [
        F.when(F.col("stratum") == n, F.col("tokens")) for n in range(n_strata)
    ]
    sources = save(
        doc_stats.groupBy("key", "stratum", "size_class")
        .agg(F.count("*").alias("n_docs"), F.sum("size").alias("tokens"))
        .groupBy("key")
        .agg(
            F.sum("tokens").alias("source_size"),
            F.sort_array(
                F.collect_list(F.when(F.col("tokens") > 0, cell)), False
            ).alias("cells"),
            F.array(*[F.sum(tokens.otherwise(0)) for tokens in stratum_tokens]).alias(
                "tokens"
            ),
        )
    )
    weights = (
        weight_fn(sources.select("key.source"))
        .groupBy(F.struct("source").alias("key"))
        .agg(F.max(F.nanvl(F.col("weight").cast("double"), F.lit(0.0))).alias("weight"))
    )
    weighted_sources = sources.join(weights, "key", "left")
    return save(weighted_sources.withColumn("weight", F.greatest("weight", F.lit(0.0))))


def _with_targets(sources: DataFrame, budget: float, cap: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    weight = F.col("weight")
    max_tokens = cap * F.col("source_size")
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (tokens_per_weight * weight >= max_tokens) & (weight > 0)
        total_tokens, capped_tokens, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_tokens).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(tokens_per_weight * weight, max_tokens.cast("double"))
            )
        tokens_per_weight = (budget * total_tokens - capped_tokens) / uncapped_weight
        prev_n_capped = n_capped


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _with_rates(sources: DataFrame, multipliers: np.ndarray, cap: int) -> DataFrame:
    """Solve for the multiplier that meets each source's target and add its per-stratum ``rates``.

    The sampled token count is concave and piecewise linear in the exponential of that multiplier,
    so Newton's method converges exactly from zero, needing at most one step per stratum.
    """
    tilts = F.lit(np.exp(multipliers).tolist())

    def compute_rates(scale: Column) -> Column:
        return F.transform(tilts, lambda tilt: F.least(scale * tilt, F.lit(float(cap))))

    def newton_step(scale: Column, _: Column) -> Column:
        sampled_tokens = _total(
            F.zip_with("tokens", compute_rates(scale), lambda n, rate: n * rate)
        )
        slopes = F.zip_with(
            "tokens", tilts, lambda n, t: F.when(scale * t < cap, n * t)
        )
        step = F.try_divide(
            F.col("target") - sampled_tokens, _total(F.array_compact(slopes))
        )
        return scale + F.coalesce(step, F.lit(0.0))

    solved = evaluate_once(sources, scale=F.aggregate(tilts, F.lit(0.0), newton_step))
    return solved.withColumn("rates", compute_rates(F.col("scale")))


def _stratum_multipliers(
    sources: DataFrame, shares: np.ndarray, cap: int
) -> np.ndarray:
    """Solve the dual by damped Newton iteration, with the source multipliers eliminated."""
    multipliers = best_multipliers = np.zeros(len(shares))
    best_error = np.inf
    sampled_tokens = F.zip_with("tokens", "rates", lambda n, rate: n * rate)
    uncapped_tokens = F.zip_with(
        "tokens", "rates", lambda n, r: F.when(r < cap, n * r).otherwise(0.0)
    )
    diag_term = F.get("movable", "stratum")
    cross_terms = [
        F.try_divide(diag_term * F.get("movable", s), "all_movable")
        for s in range(len(shares))
    ]
    for _ in range(_MAX_NEWTON_STEPS):
        stratum_sums = (
            _with_rates(sources, multipliers, cap)
            .select(
                uncapped_tokens.alias("movable"),
                F.posexplode(sampled_tokens).alias("stratum", "taken"),
            )
            .withColumn("all_movable", _total(F.col("movable")))
            .groupBy("stratum")
            .agg(
                *[
                    F.coalesce(F.sum(value), F.lit(0.0))
                    for value in ["taken", diag_term, *cross_terms]
                ]
            )
            .collect()
        )
        stats = np.array(sorted(stratum_sums)).reshape(-1, 3 + len(shares))[:, 1:]
        if not (total := stats[:, 0].sum()):
            break
        stats /= total
        gradient = shares * (1 - _RIDGE * multipliers) - stats[:, 0]
        if (error := np.abs(gradient).sum()) >= best_error:
            multipliers = (multipliers + best_multipliers) / 2
            continue
        best_multipliers, best_error = multipliers, error
        if error < _TOLERANCE:
            break
        hessian = np.diag(stats[:, 1] + _RIDGE * shares) - stats[:, 2:]
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        multipliers = best_multipliers + step / max(1, np.abs(step).max())
    return best_multipliers


def _allocate_copies(sources: DataFrame) -> DataFrame:
    """Return each size class's ``rate`` and ``n_extra``, the number of documents that round it up.

    A source's classes are processed from longest to shortest documents, carrying the rounding
    error forward, so the source misses its target by less than one document.
    """

    def round_class(state: Column, cell: Column) -> Column:
        rate = F.get("rates", cell.stratum)
        extra_tokens = state.owed + (rate - F.floor(rate)) * cell.tokens
        fraction = F.greatest(
            F.lit(0.0), F.least(F.lit(1.0), extra_tokens / cell.tokens)
        )
        n_extra = F.round(fraction * cell.n_docs).cast("bigint")
        residual = extra_tokens - n_extra / cell.n_docs * cell.tokens
        return F.struct(
            residual.alias("owed"),
            F.array_append(state.extras, n_extra).alias("extras"),
        )

    initial_state = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<bigint>").alias("extras")
    )
    extras = F.aggregate("cells", initial_state, round_class).extras
    return (
        sources.withColumn("n_extra", extras)
        .select(
            "key",
            "rates",
            F.inline(F.arrays_zip(F.col("cells").alias("cell"), "n_extra")),
        )
        .select("key", "cell.stratum", "cell.size_class", "n_extra", "rates")
        .withColumn("rate", F.get("rates", "stratum"))
        .drop("rates")
    )


def _with_sampling_thresholds(
    classes: DataFrame, n_classes: int, doc_stats: DataFrame
) -> DataFrame:
    """Add the threshold ``cut``, the ``n_extra``-th smallest hash (``draw``) in each size class.

    A histogram of the hashes locates the bucket containing it, so only that bucket is sorted.
    """
    keys = ["key", "stratum", "size_class"]
    bucketed = doc_stats.withColumn("bucket", F.shiftright("draw", 64 - _BUCKET_BITS))
    initial_state = F.struct(
        F.col("n_extra").alias("wanted"), F.lit(None).cast("bigint").alias("bucket")
    )

    def scan_bucket(state: Column, entry: Column) -> Column:
        return (
            F.when(state.bucket.isNotNull(), state)
            .when(state.wanted <= entry.n, state.withField("bucket", entry.bucket))
            .otherwise(state.withField("wanted", state.wanted - entry.n))
        )

    threshold_buckets = (
        bucketed.groupBy(*keys, "bucket")
        .agg(F.count("*").alias("n"))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias("counts"))
        .join(classes.filter(F.col("n_extra") > 0), keys)
        .select(
            *keys, F.inline(F.array(F.aggregate("counts", initial_state, scan_bucket)))
        )
    )
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy("draw")
    thresholds = (
        bucketed.join(
            broadcast_if_small(save(threshold_buckets), n_classes), [*keys, "bucket"]
        )
        .withColumn("rank", F.row_number().over(bucket_window))
        .filter(F.col("rank") == F.col("wanted"))
        .select(*keys, F.col("draw").alias("cut"))
    )
    return classes.join(thresholds, keys, "left")


def mix_sources(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    strata: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weight_fn`` takes a DataFrame of distinct ``source`` values and returns one with ``source``
    and ``weight``. A total of ``budget`` times the corpus size is allocated to sources by weight,
    with each capped at ``max_copies`` times its own size. ``size`` defaults to ``word_count``;
    ``strata`` may have up to ``MAX_STRATA`` distinct values.

    Returns every row with ``size``, ``source_size``, ``target`` (for its source), ``rate`` and
    ``copies`` (the rate rounded up or down), replacing any input columns with these names.
    The result is deterministic for the same rows and seed, regardless of order or partitioning.

    A null source or stratum forms its own group. Sources without a positive weight are not sampled.
    A null size is treated as 0, and documents of size 0 are not sampled. Rows with the same
    ``doc_id`` and ``text`` are all counted and rounded the same way. Empty input produces empty
    output.
    """
    keyed_docs = _with_sampling_keys(
        documents, word_count() if size is None else size, strata, seed
    )
    doc_stats = save(keyed_docs.drop("row"))
    stratum_index, shares = _index_strata(doc_stats)
    keyed_docs, doc_stats = (
        df.withColumn("stratum", stratum_index) for df in (keyed_docs, doc_stats)
    )

    sources = _with_targets(
        _summarize_sources(doc_stats, len(shares), weight_fn), budget, max_copies
    )
    source_rates = _with_rates(
        sources, _stratum_multipliers(sources, shares, max_copies), max_copies
    )
    classes = save(_allocate_copies(source_rates))
    n_classes = classes.count()
    classes = broadcast_if_small(
        save(_with_sampling_thresholds(classes, n_classes, doc_stats)), n_classes
    )
    targets = broadcast_if_small(
        sources.select("key", "source_size", "target"), sources.count()
    )

    rate = F.coalesce("rate", F.lit(0.0))
    copies = F.floor(rate) + F.when(F.col("draw") <= F.col("cut"), 1).otherwise(0)
    added_cols = ["size", "source_size", "target", "rate", "copies"]
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in documents.drop(*added_cols).columns
    ]
    return (
        keyed_docs.join(targets, "key")
        .join(classes, ["key", "stratum", "size_class"], "left")
        .withColumns({"rate": rate, "copies": copies.cast("int")})
        .select(*passthrough_cols, *added_cols)
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``copies`` times."""
    repeated_rows = F.array_repeat(F.struct("*"), F.col("copies"))
    return mixed.select(F.inline(repeated_rows))
