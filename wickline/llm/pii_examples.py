"""Synthetic training sentences for the PII classifier, for corpora without annotations.

Each sentence contains one random value: either PII or a hard negative that the candidate generators
also match. Some formats appear in both classes, so only the preceding words determine the label.
"""

from __future__ import annotations

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from wickline.llm.frames import literal_table

# Character set for each template placeholder. In addition, ``~`` is a random word, ``?`` is an IBAN
# check digit and ``!`` is a card's Luhn check digit.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
_CARD_FORMATS = ["#### #### #### ####", "####-####-####-####"]
_PHONE_FORMATS = [
    "(%##) %##-####",
    "%##-%##-####",
    "%##.%##.####",
    "0# ## ## ## ##",
    "0### #######",
]
_NATIONAL_ID_FORMATS = ["4##-%#-%###", "2## %# %###"]
_DIGEST_FORMATS = ["&" * 32, "&" * 40, "&" * 64]
_LONG_NUMBER_FORMATS = ["%" + "#" * n for n in (8, 9, 11, 12, 15, 17)]

# Each entry is (is PII, value templates, context cues that may precede the value).
_FAMILIES = [
    (
        True,
        ["~ at ~ dot com", "~.~ [at] ~ [dot] org", "~(at)~.de"],
        ["", "write to", "mail"],
    ),
    (True, ["~ at ~.com", "~ @ ~.net"], ["e-mail:", "contact"]),
    (
        True,
        [":".join(["&&&&"] * 8), "fe80::&&&:&&&&", ":".join(["&&"] * 6)],
        ["", "address"],
    ),
    (True, _CARD_FORMATS, ["", "", "card", "visa no."]),
    (True, ["#" * 15 + "!"], ["", "", "card"]),
    (
        True,
        _LONG_NUMBER_FORMATS,
        ["account", "bank account no.", "card", "passport", "phone"],
    ),
    (True, _PHONE_FORMATS, ["", "call", "tel.", "fax:"]),
    (True, ["%##-####"], ["call", "phone"]),
    (True, _NATIONAL_ID_FORMATS, ["", "ssn", "social security no."]),
    (True, ["DE??" + "#" * 18, "GB?? ^^^^ #### #### #### ##"], ["", "iban"]),
    (True, _DIGEST_FORMATS, ['token = "', "api_key=", "secret:", "Bearer"]),
    (True, ["*" * 32, "*" * 44, "~_" + "*" * 24], ["", 'token = "', "password:"]),
    (False, ["~ at ~.~", "~ at ~.com"], ["", "look", "available"]),
    (False, ["##:##:##", "#:##:##", "##:##:##:##"], ["", "time"]),
    (
        False,
        _CARD_FORMATS + _PHONE_FORMATS + _NATIONAL_ID_FORMATS,
        ["order", "invoice no.", "tracking", "part", "serial"],
    ),
    (False, _LONG_NUMBER_FORMATS, ["", "", "ticket", "isbn", "total"]),
    (False, ["0." + "#" * 16, "%" + "0" * 15, "#" * 16 + " bytes"], [""]),
    (
        False,
        ["20##-0%-1#", "1#.0%.19##", "19##-20##", "%##-%##", "%#.##", "%# ### ###"],
        [""],
    ),
    (
        False,
        ["## ## ##", "##.####", "%##.##.##.##", "^^##" + "^#" * 7],
        ["", "version", "item"],
    ),
    (False, _DIGEST_FORMATS, ["", "commit", "sha256", "checksum:"]),
    (
        False,
        ["~-~-~-~-20##", "~/~/~_~/v#", "~_~_~_~_#", "&" * 8 + "-&&&&" * 4],
        ["", "file"],
    ),
]
_ENDINGS = ["", "", ".", ",", '"', ")", "!", "*"]


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))


def _random_value(template: str, rng: Random) -> str:
    parts = (
        _random_word(rng) if c == "~" else rng.choice(_ALPHABETS.get(c, c))
        for c in template
    )
    value = "".join(parts)
    if "??" in value:
        number = "".join(
            str(int(c, 36)) for c in value[4:].replace(" ", "") + value[:2] + "00"
        )
        value = value.replace("??", f"{98 - int(number) % 97:02}")
    if value.endswith("!"):
        weighted_digits = (
            int(digit) * (2 - i % 2) for i, digit in enumerate(value[-2::-1])
        )
        value = value.replace(
            "!", str(-sum(sum(divmod(n, 10)) for n in weighted_digits) % 10)
        )
    return value


def _generate_example(number: int) -> dict:
    rng = Random(number)
    is_pii, templates, cues = _FAMILIES[number % len(_FAMILIES)]
    prefix = f"{_random_word(rng)} {rng.choice(cues)}".rstrip()
    prefix += "" if prefix.endswith(('"', "=")) else " "
    value = _random_value(rng.choice(templates), rng)
    text = f"{prefix}{value}{rng.choice(_ENDINGS)} {_random_word(rng)}"
    spans = [{"start": len(prefix), "end": len(prefix) + len(value)}] if is_pii else []
    return {"text": text.upper() if rng.random() < 0.1 else text, "spans": spans}


def generate_examples(spark: SparkSession, n_examples: int = 3000) -> DataFrame:
    """Generate a deterministic set of annotated sentences with ``text`` and its PII ``spans``."""
    schema = "text string, spans array<struct<start bigint, end bigint>>"
    return literal_table(spark, map(_generate_example, range(n_examples)), schema)
