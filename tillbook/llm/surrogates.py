"""Deterministic, stateless generation of entity surrogates from a secret key."""

import hmac
import re
from collections.abc import Sequence
from hashlib import shake_256
from string import ascii_lowercase, ascii_uppercase, digits, hexdigits

from tillbook.llm.entities import iban_remainder, luhn_remainder
from tillbook.llm.names import SCRIPTS, get_script_name

# Each format has a finite value space. After this many attempts surrogates get longer, so an unused
# value always exists.
STRICT_ATTEMPTS = 8
# Given names are sampled from a list of common names for this many attempts, then synthesised.
_LISTED_ATTEMPTS = 3
_SEPARATED_KINDS = {"card", "iban", "national_id", "phone"}
# Addresses preserve only the generic words that indicate the street type.
_ADDRESS_PART = re.compile(
    r"(?P<kept>(?:allee|gasse|platz|stra(?:ss|ß)e|str|weg)\b"
    r"|\b(?:avenida|avenue|boulevard|calle|de|des|du|la|rue)\b)"
    r"|\d+|[^\W\d]+?(?=(?:allee|gasse|platz|stra(?:ss|ß)e|str|weg)?\b)"
)
_OCTETS = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}


class _KeyedSampler:
    """Deterministic sampler seeded by the key, the entity and the attempt number."""

    def __init__(self, key: bytes, kind: str, value: str, attempt: int) -> None:
        seed = hmac.digest(key, f"{kind}\0{attempt}\0{value}".encode(), "sha256")
        stream = shake_256(seed).digest(4 * (len(value) + 2 * attempt + 16))
        self._numbers = (
            int.from_bytes(stream[i : i + 4]) for i in range(0, len(stream), 4)
        )

    def pick[T](self, choices: Sequence[T]) -> T:
        return choices[next(self._numbers) % len(choices)]


def surrogate(
    key: bytes,
    kind: str,
    value: str,
    attempt: int = 0,
    strict_attempts: int = STRICT_ATTEMPTS,
) -> str:
    """Generate a value of the same kind, gender, script and format. Each `attempt` resamples."""
    sampler = _KeyedSampler(key, kind, value, attempt)
    if kind.endswith("_name"):
        return _name(sampler, kind.removesuffix("_name"), value, attempt)
    if kind == "ipv4":
        is_strict = attempt < strict_attempts
        octet_ranges = (
            _OCTETS[len(octet)] if is_strict else range(1, 224)
            for octet in value.split(".")
        )
        return ".".join(str(sampler.pick(choices)) for choices in octet_ranges)

    extra_digits = max(attempt + 1 - strict_attempts, 0)
    template = value + "0" * extra_digits
    if kind == "card":
        body = value[0] + _generate_lookalike(sampler, template[1:-1])
        return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)
    if kind in ("street", "town"):
        return _generate_address(sampler, value, extra_digits)
    if kind == "iban":
        country = value[:2]
        body = _generate_lookalike(sampler, template[4:])
        return f"{country}{98 - iban_remainder(f'{country}00{body}'):02}{body}"
    return _generate_lookalike(sampler, template)


def match_mention_format(mention: str, kind: str, replacement: str) -> str:
    """Apply the separators and letter case of `mention` to the surrogate `replacement`."""
    if kind in _SEPARATED_KINDS:
        chars = iter(replacement.upper())
        return "".join(
            [*(next(chars) if old.isalnum() else old for old in mention), *chars]
        )
    if kind == "secret" or mention.islower():
        return replacement
    if mention.isupper():
        return replacement.upper()
    if kind.endswith("_name"):
        return replacement.capitalize()
    pairs = zip(mention.ljust(len(replacement)), replacement)
    return "".join(new.upper() if old.isupper() else new for old, new in pairs)


def _name(sampler: _KeyedSampler, role: str, value: str, attempt: int) -> str:
    if not (script := SCRIPTS.get(get_script_name(value[0]))):
        return _generate_lookalike(sampler, value + value[0] * attempt)
    if role in script.given and attempt < _LISTED_ATTEMPTS:
        return sampler.pick(script.given[role])
    syllables = [script.consonants, script.vowels] * (2 + attempt // 4)
    parts = [*syllables, script.consonants, script.given_endings.get(role, [""])]
    return "".join(map(sampler.pick, parts))


def _generate_address(sampler: _KeyedSampler, value: str, extra_digits: int) -> str:
    """Generate pronounceable words of the original lengths and numbers `extra_digits` longer."""
    letter_sets = SCRIPTS["LATIN"].consonants, SCRIPTS["LATIN"].vowels

    def replace_part(match: re.Match) -> str:
        digit_choices = [digits[1:], *[digits] * (len(match[0]) - 1 + extra_digits)]
        template = (
            digit_choices
            if match[0].isdigit()
            else [letter_sets[i % 2] for i in range(len(match[0]))]
        )
        return match["kept"] or "".join(map(sampler.pick, template))

    return _ADDRESS_PART.sub(replace_part, value)


def _generate_lookalike(sampler: _KeyedSampler, value: str) -> str:
    """Replace digits with digits and letters with same-script letters. Hex values stay hex."""
    alphabet_size = 6 if all(char in hexdigits or char == ":" for char in value) else 26

    def get_candidates(char: str) -> Sequence[str]:
        for alphabet in (
            digits,
            ascii_lowercase[:alphabet_size],
            ascii_uppercase[:alphabet_size],
        ):
            if char in alphabet:
                return alphabet
        if not char.isalnum():
            return char
        nearby_chars = map(chr, range(max(ord(char) - 32, 128), ord(char) + 32))
        return [
            other
            for other in nearby_chars
            if _character_class(other) == _character_class(char)
        ]

    return "".join(sampler.pick(get_candidates(char)) for char in value)


def _character_class(char: str) -> tuple:
    return get_script_name(char), char.isalpha(), char.isalnum(), char.isupper()
