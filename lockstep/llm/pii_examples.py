"""Generate synthetic sentences to train the PII model without labelled data.

Synthetic values are inserted between corpus phrases, along with hard negatives that only resemble PII.
Values are generated from formats with these placeholders:

    9     digit
    c     leading digit of a card number
    N     number of up to four digits
    B     number up to 255
    h, H  lowercase or uppercase hexadecimal digit
    x     letter or digit
    A     uppercase letter
    X     uppercase letter or digit
    w, W  lowercase or capitalised word
    G     given name
    S     street suffix

Text in angle brackets is literal. If a format contains braces, only the text between them is labelled as PII.
"""

import random
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from lockstep.llm.pii_features import GIVEN_NAMES
from lockstep.llm.pii_patterns import Span, passes_luhn


class FormatFamily(NamedTuple):
    """Formats for one PII kind (None for hard negatives), the cue words that may precede them, and the cue probability."""

    kind: str | None
    formats: tuple[str, ...]
    cues: tuple[str, ...] = ("",)
    cued_share: float = 0.4


# Honorifics and password keywords in English, German, French and Spanish.
_TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Mme", "Sr", "Sra")
_PASSWORD_WORDS = ("password", "passphrase", "pwd", "Passwort", "contraseña")
# Common English street suffixes.
_STREET_SUFFIXES = ("Street", "St", "Road", "Avenue", "Lane", "Drive")
# Country-specific and generic IBAN formats, with 00 as a placeholder for the check digits.
_IBAN_FORMATS = (
    "<BE>00" + "9" * 12,
    "<CH>00" + "9" * 17,
    "<DE>00" + "9" * 18,
    "<ES>00" + "9" * 20,
    "<FR>00" + "9" * 10 + "X" * 11 + "99",
    "<GB>00AAAA" + "9" * 14,
    "<IT>00A" + "9" * 22,
    "<NL>00AAAA" + "9" * 10,
    "<NO>00" + "9" * 11,
    "<PL>00" + "9" * 24,
    *(
        f"AA00{placeholder * length}"
        for placeholder in "9X"
        for length in range(12, 31, 3)
    ),
)
FORMAT_FAMILIES = (
    FormatFamily(
        "email",
        (
            "w@w.<com>",
            "w.w@w.<org>",
            "w.99@w9.w.<com>",
            "w_w@w-w.<de>",
            "w [<at>] w [<dot>] <com>",
            "w(<at>)w.<net>",
            "w.w [<at>] w.<fr>",
            "w @ w.<com>",
            "w[<at>]w[<dot>]<org>",
            "w (<at>) w (<dot>) <com>",
            "w <at> w <dot> <com>",
            "w <dot> w <at> w <dot> <com>",
            "w <at> w <dot> <org>",
        ),
        ("email", "mail:", "contact", "write to", "correo", "courriel"),
    ),
    FormatFamily(
        "ip",
        (
            "B.B.B.B",
            "B.B.B.B",
            "<2001>:hhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh",
            "<fe80>::hhhh:hhhh",
        ),
        ("IP", "address", "host", "server"),
    ),
    FormatFamily(
        "card",
        (
            "c999999999999999",
            "c999 9999 9999 9999",
            "c999-9999-9999-9999",
            "c999.9999.9999.9999",
            "3999 999999 99999",
        ),
        ("card", "Visa", "card number:", "Kreditkarte", "carte", "tarjeta"),
    ),
    FormatFamily(
        "phone",
        (
            "+1 (999) 999-9999",
            "+99 99 9999 9999",
            "+99999999999",
            "(999) 999-9999",
            "999-999-9999",
            "999.999.9999",
            "09 99 99 99 99",
            "0999 9999999",
            "099-999 99 99",
        ),
        ("call", "phone:", "Tel.", "fax", "mobile", "Telefon", "téléphone", "teléfono"),
    ),
    FormatFamily(
        "iban", _IBAN_FORMATS, ("IBAN", "IBAN:", "account", "Konto", "compte", "cuenta")
    ),
    FormatFamily("ssn", ("999-99-9999",), ("SSN", "SSN:", "social security number")),
    FormatFamily(
        "secret",
        (
            "h" * 40,
            "h" * 32,
            "<sk_>" + "x" * 24 + "9",
            "<AK>" + "X" * 17 + "9",
            "x" * 31 + "9",
        ),
        ("token =", "api key =", "secret:", "password =", "key:", "Bearer"),
        cued_share=1,
    ),
    FormatFamily(
        "secret",
        ("ww", "wwww", "w99", "W9999", "WwW9", "w-w-w"),
        tuple(
            f"{word}{separator}"
            for word in _PASSWORD_WORDS
            for separator in (":", " =")
        ),
        cued_share=1,
    ),
    FormatFamily(
        "secret",
        tuple(
            f"<eyJ>{'x' * header_length}.<eyJ>{'x' * payload_length}.{'x' * 43}"
            for header_length, payload_length in ((17, 24), (33, 70), (33, 120))
        ),
        ("Bearer", "token =", "jwt:"),
    ),
    FormatFamily(
        "secret",
        (
            "w://w:{ww}@w/w",
            "w://w:{w99}@w:9999",
            "w://w:{W9w}@w:9999/w",
            "w://w:{w9w}@w",
            "w://w:{xxxxxxxxxxx9}@w",
        ),
        cued_share=0,
    ),
    FormatFamily(
        "street",
        (
            "N W S",
            "N W W S",
            "N W S",
            "N G W S",
            "N <rue> W",
            "N <rue de la> W",
            "<Calle> W N",
            "W <Straße> N",
        ),
        ("at", "lives at", "Address:", "to", "Adresse:", "en"),
    ),
    FormatFamily(
        "mac",
        tuple(
            separator.join([octet] * 6) for separator in ":-" for octet in ("hh", "HH")
        ),
        ("MAC", "mac", "ether"),
    ),
    FormatFamily(
        "name",
        ("W", "W W", "G W", "W W W", "W W-W"),
        (
            *_TITLES,
            *(f"{title}." for title in _TITLES),
            "Herr",
            "Frau",
            "name is",
            "heiße",
            "m'appelle",
            "me llamo",
        ),
        cued_share=1,
    ),
    FormatFamily("name", ("G W", "G W", "G A. W", "G W-W"), cued_share=0),
    FormatFamily(
        None,
        (
            "9",
            "99",
            "999",
            "1999",
            "2099",
            "99999",
            "9999999",
            "9.9",
            "9.9.9",
            "9.99.9",
            "<v>9.9",
            "99.99",
            "99,99",
            "$9,999.99",
            "9,999,999",
            "999 999",
            "99%",
            "2099-09-19",
            "19/09/2099",
            "19.09.2099",
            "19:59",
            "19:59:59",
            "1999-2099",
            "999-999",
            "9 99 9 999 99 9",
            "99.9999, -99.9999",
            "9.9999999999999999",
            "w9",
            "99<th>",
            "[99]",
            "(1999)",
            "@w",
            "X9",
            "#hhhhhh",
            "2099-09-19 19:59:59",
            "1999 1999 2099",
            "w9_w_w",
            "w_w9.w:999",
        ),
        ("version", "Version", "page", "in", "on", "section", "about", "total", "No."),
    ),
    FormatFamily(
        None,
        (
            "9" * 10,
            "9" * 16,
            "978-9-99-999999-9",
            "999-9999999-9999999",
            "h" * 40,
            "h" * 32,
            "9.9.9.9999",
        ),
        (
            "order",
            "invoice",
            "ISBN",
            "serial",
            "tracking",
            "commit",
            "sha1:",
            "checksum",
            "build",
        ),
        cued_share=1,
    ),
    FormatFamily(
        None,
        ("9" * 16, "1" + "9" * 12, "AA" + "9" * 20, "9A999AA" + "9" * 11, "AA99 9999"),
        cued_share=0,
    ),
    FormatFamily(
        None,
        ("w", "ww", "W", "w_w"),
        ("key =", "key:", "token =", "type:", "mode =", "Note:"),
        cued_share=1,
    ),
    FormatFamily(None, ("w://w:9999/w", "w://w.w/w", "w <at> w"), cued_share=0),
    FormatFamily(
        None,
        (
            "N W",
            "N W w",
            "N W W",
            "N W W W",
            "W N",
            "W W N",
            "19 W 1999",
            "W 9, 2099",
            "<the> S",
        ),
        ("on", "at"),
    ),
    FormatFamily(
        None,
        (*map(" ".join, ("N" * 4, "N" * 9, "N" * 18, "W" * 18)), "| w | ww | N |"),
        cued_share=0,
    ),
    FormatFamily(
        None,
        ("W", "W W", "W W W", "W-W", "AA AA-AA", "A. W", "w", "ww", "w-w"),
        (
            "the",
            "title:",
            "mode =",
            "key",
            "token",
            "name",
            "is",
            "me",
            *_PASSWORD_WORDS,
        ),
    ),
)
_PLACEHOLDER_CHOICES = {
    "9": string.digits,
    "c": "3456",
    "N": [
        str(number % 10**digits)
        for number in range(0, 10_000, 7)
        for digits in (1, 2, 3, 4)
    ],
    "B": [str(number) for number in range(256)],
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "x": string.ascii_letters + string.digits,
    "A": string.ascii_uppercase,
    "X": string.ascii_uppercase + string.digits,
    "G": GIVEN_NAMES,
    "S": _STREET_SUFFIXES,
}
_FILLER_PHRASES = (
    "the",
    "and for",
    "with",
    "please see here",
    "today. Thanks",
    "below.",
    "again,",
)


def generate_synthetic_examples(
    phrases: Sequence[str],
    corpus_values: Sequence[tuple[str, str]],
    count: int,
    seed: int = 0,
    families: Sequence[FormatFamily] = FORMAT_FAMILIES,
) -> list[tuple[str, list[Span]]]:
    """Generate `count` (text, spans) examples from `phrases`, mixing in real (kind, value) pairs from `corpus_values`."""
    rng = random.Random(seed)
    phrases = [*phrases, *_FILLER_PHRASES]
    words = [
        word.lower()
        for phrase in phrases
        for word in phrase.split()
        if word.isalpha() and len(word) > 3
    ]
    choices = _PLACEHOLDER_CHOICES | {
        "w": words,
        "W": [word.capitalize() for word in words if word.islower()],
    }

    def sample_filler(min_phrases: int) -> str:
        return "".join(
            f"{phrase} "
            for phrase in rng.choices(phrases, k=rng.randint(min_phrases, 2))
        )

    examples = []
    weights = [2 + len(family.formats) ** 0.5 for family in families]
    for _ in range(count):
        text, spans = sample_filler(0), []
        for kind, formats, cues, cue_probability in rng.choices(
            families, weights, k=rng.choice((1, 2, 2))
        ):
            placeholder_pattern = f"<(.*?)>|[{''.join(choices)}]"
            value = re.sub(
                placeholder_pattern,
                lambda match: match[1] or rng.choice(choices[match[0]]),
                rng.choice(formats),
            )
            has_cue = rng.random() < cue_probability
            value = _augment_value(kind, value, rng, has_cue)
            if has_cue:
                text += f"{rng.choice(cues)} "
            elif corpus_values and kind and rng.random() < 0.1:
                kind, value = rng.choice(corpus_values)
            quote = '"' if rng.random() < (0.5 if kind == "secret" else 0.07) else ""
            prefix, value, suffix = (
                re.split("[{}]", value) if "{" in value else ("", value, "")
            )
            text += quote + prefix
            if kind:
                spans.append(Span(len(text), len(text + value), kind))
            separator = rng.choices(
                (" ", ". ", ", ", "\n", "!! ", "*** "), (12, 4, 3, 2, 1, 1)
            )[0]
            text += (
                value
                + suffix
                + quote
                + separator
                + (sample_filler(1).lower() if kind == "name" else sample_filler(0))
            )
        examples.append(
            (text[: spans[-1].end] if spans and rng.random() < 0.1 else text, spans)
        )
    return examples


def _augment_value(
    kind: str | None, value: str, rng: random.Random, has_cue: bool
) -> str:
    """Set a valid checksum and randomly regroup digits where applicable, so the model generalizes beyond the formats.

    Only a card number preceded by a cue word may have an invalid checksum, which simulates a typo.
    """
    if kind == "iban":
        remainder = (
            int("".join(str(int(character, 36)) for character in value[4:] + value[:4]))
            % 97
        )
        value = f"{value[:2]}{98 - remainder:02}{value[4:]}"
        return rng.choice(("", " ")).join(re.findall(".{1,4}", value))
    if kind == "card" and not has_cue:
        value = next(
            card for digit in string.digits if passes_luhn(card := value[:-1] + digit)
        )
    if (
        kind == "card" or (kind == "phone" and value[0] in "+0")
    ) and rng.random() < 0.5:
        remaining = re.sub("[^+0-9]", "", value)
        groups = []
        while len(remaining) > (group_size := rng.choice((2, 3, 4, 4, 4, 6))) + 1:
            groups = [*groups, remaining[:group_size]]
            remaining = remaining[group_size:]
        return rng.choice((" ", " ", "-", ".", "")).join([*groups, remaining])
    return value
