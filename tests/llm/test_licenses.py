"""Tests for license detection, using hand-computed cases and brute-force template matching."""

import re
from itertools import pairwise
from random import Random

import pytest

from tests.comparing import collect_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from wickline.llm.license_templates import TEMPLATES, Template
from wickline.llm.licenses import with_licenses


def scan_licenses(spark, texts, *args) -> list[list[dict]]:
    scanned = with_licenses(
        with_conflicting_columns(documents(spark, enumerate(texts))), *args
    )
    return [
        row["licenses"]
        for row in collect_rows(scanned.orderBy("doc_id").select("licenses"))
    ]


def bigrams(text: str) -> set[tuple]:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def test_detects_notices_in_lines_sentences_and_wrapped_comments(spark):
    mit_text = max((t.text for t in TEMPLATES if t.license == "MIT"), key=len)
    mit_header = "".join(f"# {line}\n" for line in mit_text.splitlines())
    cases = {
        f"{random_text(1, 50_000)}\nReleased under the MIT Licence.\n{random_text(2, 9)}": [
            "MIT"
        ],
        f"{random_text(1, 9)}. LICENSED | UNDER | CC | BY-NC | 4.0.! {random_text(2, 9)}": [
            "CC-BY-NC-4.0"
        ],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        f"# Made up. All rights reserved.\n#\n{mit_header}\n{random_text(3, 900)}": [
            "MIT",
            "All-Rights-Reserved",
        ],
        "Released under the MIT License.\nLicensed under the MIT License.": ["MIT"],
        "She lost the license that she was released under.": [],
        "Released under the Foo License.": [],
    } | {text: [] for text in EDGE_CASE_TEXTS}
    results = scan_licenses(spark, cases)
    assert [[match["license"] for match in matches] for matches in results] == list(
        cases.values()
    )


def test_dice_threshold_is_inclusive_at_both_size_bounds(spark):
    templates = [Template("X", "made_up", "a b c d e f g")]
    texts = ["a b c d e", "a b c d", "a b c d e f g h i j", "a b c d e f g h i j k"]
    results = scan_licenses(spark, texts, templates, 0.8)
    assert [[match["dice"] for match in matches] for matches in results] == [
        [0.8],
        [],
        [0.8],
        [],
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng = Random(0)
    template_bigrams = [bigrams(template.text) for template in TEMPLATES]
    lines = [" ".join(re.findall(r"[^\W_]+", template.text)) for template in TEMPLATES]
    texts = [
        replace_random_words(line, n, rng.randrange(2 + len(line) // 30))
        for n, line in enumerate(lines)
    ]
    for text, matches in zip(texts, scan_licenses(spark, texts, TEMPLATES, min_dice)):
        text_bigrams = bigrams(text)
        best_dice = max(
            2 * len(text_bigrams & other) / (len(text_bigrams) + len(other))
            for other in template_bigrams
        )
        assert [match["dice"] for match in matches] == [best_dice] * (
            best_dice >= min_dice
        )


def test_preserves_row_count(spark):
    assert (
        with_licenses(documents(spark, [(None, "All rights reserved")] * 2)).count()
        == 2
    )
    assert with_licenses(documents(spark, [])).count() == 0
