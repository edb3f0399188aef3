"""Candidate span generators and feature extraction for PII detection.

All SQL built here is evaluated per row. The regexes use possessive quantifiers and match only from
the start of a character run, so they take linear time and no stack space on any input.
"""

from __future__ import annotations

from dataclasses import dataclass

from wickline.llm.frames import sql_let, sql_string

_CONTEXT_BYTES = 32

_LUHN = """aggregate(
    transform(split(reverse(digits), ''), (d, i) ->
        if(i % 2 = 0, int(d), 2 * int(d) - if(d > '4', 9, 0))),
    0, (total, d) -> total + d) % 10 = 0"""
_MOD_97 = """aggregate(
    split(replace(concat(substr(found, 5), left(found, 4)), ' ', ''), ''),
    0, (rest, c) -> if(c > '9', rest * 100 + ascii(c) - 55, rest * 10 + ascii(c) - 48) % 97) = 1"""
_OCTETS = (
    "forall(split(found, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"
)
_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_NUMBER_START = r"(?<![0-9A-Za-z])"
_NUMBER_END = r"(?![0-9A-Za-z])"


def _rlike_sql(name: str, pattern: str) -> str:
    return f"{name} RLIKE {sql_string(pattern)}"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of a regex.

    ``hint`` is a cheap SQL prefilter on ``body`` that every text with a match passes. ``check``
    validates the format of the match (``found``) and may use its ``digits``. If ``certain`` is set,
    a match that passes the check is treated as PII regardless of the classifier.
    """

    kind: str
    pattern: str
    hint: str = "has_digit"
    check: str = "true"
    certain: bool = False


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="contains(body, '@')",
        certain=True,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", check=_OCTETS, certain=True
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        check=f"length(digits) BETWEEN 14 AND 19 AND {_LUHN}",
        certain=True,
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check="length(digits) BETWEEN 10 AND 15",
        certain=True,
    ),
    CandidateGenerator(
        "mailbox",
        rf"(?i)(?<![\w.+-])[\w.+-]++{_AT}[a-z0-9-]++(?:{_DOT}[a-z]{{2,}}+)++",
        hint=_rlike_sql("body", rf"(?i)(?:at[ )}}\]]|@ ) ?[a-z0-9-]++{_DOT}[a-z]"),
        check="found RLIKE '(?i)[^a-z](?:com|org|net|edu|gov|info|[a-z]{2})$'",
    ),
    CandidateGenerator(
        "host",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])",
        hint="contains(body, ':')",
        check="contains(found, '::') OR size(split(found, ':')) IN (6, 8)",
    ),
    CandidateGenerator(
        "account",
        rf"{_NUMBER_START}(?:[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}|[0-9]{{9,19}}+){_NUMBER_END}",
        check=_LUHN,
    ),
    CandidateGenerator(
        "telephone",
        rf"{_NUMBER_START}(?:\([0-9]{{2,5}}\) ?|[0-9]{{2,5}}[ ./-])[0-9]{{2,8}}"
        rf"(?:[ .-][0-9]{{2,4}}){{0,3}}{_NUMBER_END}",
        check="length(digits) BETWEEN 9 AND 12",
    ),
    CandidateGenerator(
        "identity",
        rf"{_NUMBER_START}[0-9]{{3}}[ -][0-9]{{2}}[ -][0-9]{{4}}{_NUMBER_END}",
        check="digits NOT RLIKE '^(?:000|666|9|...00|.....0000)'",
    ),
    CandidateGenerator(
        "iban",
        rf"{_NUMBER_START}[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?[0-9]{{1,3}})?"
        rf"{_NUMBER_END}",
        check=_MOD_97,
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}",
        check="found RLIKE '^[0-9A-Fa-f]++$'",
    ),
)
KINDS = tuple(generator.kind for generator in GENERATORS)
RULE_BASED_KINDS = tuple(
    generator.kind for generator in GENERATORS if generator.certain
)

# Context keywords that typically precede PII, secrets, and non-PII numbers or codes.
_PERSONAL_CUES = (
    "mail|contact|write|reach|call|phone|tel|mobile|cell|fax|card|visa|account|iban|bank|ssn|"
    "social|passport|address|client|login"
)
_SECRET_CUES = "token|secret|key|passw|bearer|auth|credential"
_NON_PII_CUES = (
    "order|invoice|tracking|serial|part|item|isbn|sku|version|build|commit|sha|md5|hash|checksum|"
    "time|date|page|total|price|ticket|file|look|available"
)

# Boolean and numeric SQL features over the match (``found``), its ``digits``, its check result
# (``valid``), and the text immediately before (``ahead``) and after (``behind``) it.
FEATURES = {
    "is_valid": "valid",
    "length": "length(found)",
    "n_digits": "length(digits)",
    "digit_share": "length(digits) / length(found)",
    "n_groups": "regexp_count(found, '[0-9A-Za-z]++')",
    "first_group_length": "length(regexp_extract(found, '[0-9A-Za-z]++', 0))",
    "has_long_repeat": _rlike_sql("found", r"(.)\1{5}"),
    "has_mixed_case": "found != lower(found) AND found != upper(found)",
    "has_bracket": _rlike_sql("found", r"[\[({]"),
    "spells_dot": _rlike_sql("found", r"(?i)\bdot\b"),
    "starts_with_zero": "startswith(digits, '0')",
    "has_year": _rlike_sql("found", r"\b(?:19|20)[0-9]{2}\b"),
    "personal_cue": _rlike_sql("ahead", rf"(?i)\b(?:e-?)?(?:{_PERSONAL_CUES})"),
    "secret_cue": _rlike_sql("ahead", f"(?i){_SECRET_CUES}"),
    "harmless_cue": _rlike_sql("ahead", rf"(?i)\b(?:{_NON_PII_CUES})(?:s|[0-9]*)\b"),
    "continues_number": f"{_rlike_sql('ahead', '[0-9][.,]$')} OR {_rlike_sql('behind', '^[.,][0-9]')}",
    "has_unit": _rlike_sql("behind", r"(?i)^ ?(?:usd|eur|bytes|ms|km|kg|views)\b"),
}
N_FEATURES = len(FEATURES) + len(KINDS)


def prefix_scan_sql(values: str, combine: str) -> str:
    """Build SQL for a prefix scan of non-negative longs, where ``combine`` merges ``a`` and ``b``.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def scan_sql(items: str, initial: str) -> str:
        step = f"array_append(done, {sql_let(combine, a='element_at(done, -1)')})"
        return f"aggregate({items}, array({initial}), (done, b) -> {step})"

    block_totals = (
        f"transform(blocks, block -> aggregate(block, 0L, (a, b) -> {combine}))"
    )
    block_scan = f"slice({scan_sql('block', 'starts[i]')}, 2, width)"
    return sql_let(
        f"flatten(transform(blocks, (block, i) -> {block_scan}))",
        items=values,
        width="int(sqrt(size(items))) + 8",
        blocks="transform(sequence(0, int(size(items) div width)), "
        "i -> slice(items, i * width + 1, width))",
        starts=scan_sql(block_totals, "0L"),
    )


def _matches_sql(generator: CandidateGenerator) -> str:
    """Build SQL that extracts a generator's matches from ``body`` and the gap before each one."""
    pattern = sql_string(generator.pattern)
    gaps = f"if(size(matches) = 0, array(), split(body, {pattern}))"
    return sql_let(
        f"""named_struct(
            'rank', {KINDS.index(generator.kind)}, 'kind', '{generator.kind}',
            'certain', {generator.certain}, 'matches', matches, 'gaps', {gaps})""",
        matches=f"if({generator.hint}, regexp_extract_all(body, {pattern}, 0), array())",
    )


def _generator_candidates_sql() -> str:
    """Build SQL for one ``generator``'s candidates. Offsets are cumulative match and gap sizes."""
    kind_indicators = [f"generator.kind = '{kind}'" for kind in KINDS]
    features = ", ".join(
        f"double({feature})" for feature in [*FEATURES.values(), *kind_indicators]
    )
    checks = " ".join(
        f"WHEN '{generator.kind}' THEN {generator.check}" for generator in GENERATORS
    )
    candidate = sql_let(
        f"""named_struct(
            'start', ends[i] - length(found), 'rank', generator.rank, 'end', ends[i],
            'kind', generator.kind, 'byte_start', byte_start, 'byte_end', byte_ends[i],
            'certain', generator.certain, 'valid', valid,
            'features', if(generator.certain, null, array({features})))""",
        digits="regexp_replace(found, '[^0-9]+', '')",
        valid=f"CASE generator.kind {checks} END",
        byte_start="byte_ends[i] - octet_length(found)",
        ahead=f"string(substr(bytes, int(greatest(byte_start - {_CONTEXT_BYTES}, 0)) + 1, "
        f"int(least(byte_start, {_CONTEXT_BYTES}))))",
        behind=f"string(substr(bytes, int(byte_ends[i]) + 1, {_CONTEXT_BYTES}))",
    )
    deltas = "transform(generator.matches, (m, i) -> bigint({0}(generator.gaps[i]) + {0}(m)))"
    return sql_let(
        f"transform(generator.matches, (found, i) -> {candidate})",
        ends=prefix_scan_sql(deltas.format("length"), "a + b"),
        byte_ends=prefix_scan_sql(deltas.format("octet_length"), "a + b"),
    )


def candidates_sql(text: str) -> str:
    """Build SQL that extracts all generators' candidate spans from ``text``. Spans may overlap.

    ``start`` and ``end`` are code point offsets; ``byte_start`` and ``byte_end`` are UTF-8 byte
    offsets. ``rank`` is the generator's index in ``GENERATORS``. ``features`` is null for
    ``certain`` candidates.
    """
    return sql_let(
        "filter(flatten(proposals), span -> span.valid OR NOT span.certain)",
        body=f"coalesce({text}, '')",
        bytes="binary(body)",
        has_digit="body RLIKE '[0-9]'",
        fruitful=f"filter(array({', '.join(map(_matches_sql, GENERATORS))}), g -> size(g.matches) > 0)",
        proposals=f"transform(fruitful, generator -> {_generator_candidates_sql()})",
    )
