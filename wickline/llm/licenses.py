"""Licence detection by the Dice coefficient over word bigrams, using only Spark SQL functions.

A licence is usually a small part of its document, so templates are matched against passages: the
whole text, consecutive paragraphs, lines and sentences. Matching is per row and needs no shuffle.
Two exact filters prune most comparisons: a match must contain one of a template's keywords, and
two sets can reach a Dice coefficient of ``t`` only if the smaller has at least ``t / 2`` of their
combined size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.frames import sql_let, literal_table, sql_string
from wickline.llm.license_templates import TEMPLATES, Template

_MAX_PARAGRAPHS = 4
_ROUNDING_ERROR = 1e-9
_NON_WORD = r"[^\p{L}\p{N}]++"
_PARAGRAPH_BREAK = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
_SENTENCE_BREAK = r"\.[^\p{L}\p{N}\s.]*+\s"
_MATCHES_TYPE = (
    "array<struct<n_shared: int, dice: double, license: string, category: string>>"
)


def _words_sql(text: str) -> str:
    """Build SQL that tokenizes text into lowercase words, normalizing "licence" to "license"."""
    normalized = f"regexp_replace(lower({text}), {sql_string(_NON_WORD)}, ' ')"
    return f"split(trim(replace({normalized}, 'licenc', 'licens')), ' ')"


def _array_sql(values: Sequence[str]) -> str:
    return f"split({sql_string(','.join(values))}, ',')"


def _compile_templates(
    spark: SparkSession, templates: Sequence[Template], min_dice: float
) -> tuple[str, str]:
    """Build two SQL constants: the templates with their bigrams, and their combined keywords.

    If a match can miss at most ``k`` of a template's bigrams, it must contain one of any ``k + 1``.
    The ``k + 1`` bigrams with the longest words each contribute their longer word as a keyword.
    """
    texts = literal_table(spark, ({"text": t.text} for t in templates), "text string")
    words_by_text = dict(texts.selectExpr("text", _words_sql("text")).collect())
    entries, keywords = [], set()
    for license_id, category, text in templates:
        bigrams = sorted(set(pairwise(words_by_text[text])))
        if not bigrams:
            raise ValueError(f"a template of {license_id} has fewer than two words")
        min_overlap = math.ceil(
            len(bigrams) * min_dice / (2 - min_dice) - _ROUNDING_ERROR
        )
        longer_words = sorted((max(bigram, key=len) for bigram in bigrams), key=len)
        keywords.update(longer_words[max(min_overlap - 1, 0) :])
        fields = (
            f"'license', {sql_string(license_id)}, 'category', {sql_string(category)}"
        )
        entries.append(
            f"named_struct({fields}, 'bigrams', {_array_sql(list(map(' '.join, bigrams)))})"
        )
    return f"array({', '.join(entries)})", _array_sql(sorted(keywords))


def _passages_sql(text: str) -> str:
    paragraph_windows = (
        f"transform(paragraphs, (p, i) -> array_join(slice(paragraphs, i + 1, {n}), ' '))"
        for n in range(1, _MAX_PARAGRAPHS + 1)
    )
    delimiters = r"\n", _SENTENCE_BREAK, rf"\n|{_SENTENCE_BREAK}"
    splits = (f"split({text}, {sql_string(pattern)})" for pattern in delimiters)
    return sql_let(
        f"array_distinct(concat(array({text}), {', '.join([*paragraph_windows, *splits])}))",
        paragraphs=f"split({text}, {sql_string(_PARAGRAPH_BREAK)})",
    )


def _best_match_sql(words: str, templates: str, min_dice: float) -> str:
    """Build SQL for a passage's best-matching template, or null if none passes the size filter."""
    sizes = "size(bigrams), size(t.bigrams)"
    total_size = "(size(bigrams) + size(t.bigrams))"
    match = sql_let(
        f"named_struct('dice', 2 * n / {total_size}, 'n_shared', n, 'license', t.license, "
        "'category', t.category)",
        n="size(array_intersect(bigrams, t.bigrams))",
    )
    candidates = (
        f"filter({templates}, t -> 2 * least({sizes}) / {total_size} >= {min_dice!r}D)"
    )
    bigrams = f"transform(slice({words}, 2, size({words})), (w, i) -> concat({words}[i], ' ', w))"
    return sql_let(
        f"array_max(transform({candidates}, t -> {match}))",
        bigrams=f"array_distinct({bigrams})",
    )


def with_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column with the best-matching licences for passages anywhere in ``text``.

    Each entry has ``n_shared`` (the shared bigram count), ``dice``, ``license`` and ``category``.
    Each licence is listed once with its longest match, sorted longest first; ties are broken by
    Dice coefficient and then by name, both descending. The templates are embedded in the query
    plan as a constant, so there should be at most a few thousand.

    A null or empty text has no licences. An existing ``licenses`` column is replaced; all other
    columns and any duplicate rows are preserved.
    """
    templates_sql, keywords_sql = _compile_templates(
        documents.sparkSession, templates, min_dice
    )
    entry_sql = "struct(m.n_shared, m.dice, m.license, m.category)"
    matches_sql = sql_let(
        "filter(ranked, (m, i) -> array_position(names, m.license) = i + 1)",
        passages=f"transform({_passages_sql('text')}, passage -> {_words_sql('passage')})",
        promising=f"filter(passages, words -> arrays_overlap(words, {keywords_sql}))",
        best=f"transform(promising, words -> {_best_match_sql('words', templates_sql, min_dice)})",
        good=f"transform(filter(best, m -> m.dice >= {min_dice!r}D), m -> {entry_sql})",
        ranked=f"sort_array(array_distinct(cast(good AS {_MATCHES_TYPE})), false)",
        names="ranked.license",
    )
    licenses_sql = f"if(arrays_overlap({_words_sql('text')}, {keywords_sql}), {matches_sql}, array())"
    return documents.withColumn("licenses", F.expr(licenses_sql))
