"""Detect personally identifiable information (PII) in text.

A mention spans only the identifying part of an entity. It excludes generic parts such as a
country code, a top-level domain, a key prefix or a family name's gender suffix.
"""

import ipaddress
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import regex

from tillbook.llm.names import (
    FUNCTION_WORDS,
    GENDER_BY_NAME,
    NON_PREDICATE_WORDS,
    PARTICLES,
    SCRIPTS,
    SELF_INTRODUCTIONS,
    NON_PERSON_WORDS,
    TITLES,
    get_script_name,
)

_Spans = list[tuple[int, int]]


class Mention(NamedTuple):
    """A character span of PII. Mentions with equal `kind` and `value` refer to the same entity."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_ip_address(text: str) -> bool:
    try:
        ipaddress.ip_address(text)
    except ValueError:
        return False
    return any(map(str.isdigit, text))


def _normalise_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text)).lower()


def _has_letter_or_digit(text: str) -> bool:
    return any(map(str.isalnum, text))


class _EntityFormat(NamedTuple):
    """A detection rule whose `pattern` captures the mention in its only group.

    `value_of` normalises the captured text, and `may_follow` checks the context before the match.
    """

    kind: str
    pattern: str
    value_of: Callable[[str], str] = _normalise_alphanumeric
    is_valid: Callable[[str], bool] = bool
    may_follow: Callable[[str], object] = lambda context: True


def _not_preceded_by(labels: str) -> Callable[[str], bool]:
    label_pattern = re.compile(rf"(?i)\b(?:{labels})(?: id)?{_LABEL_END}$")
    return lambda context: not label_pattern.search(context)


_PASSWORD_LABEL = r"""(?i)passw(?:or)?d["']?"""
_STREET_TYPES = (
    "Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Ln|Place|Rd|Road|St|Street|Way"
)
_PLACE = r"[A-ZÀ-Þ][a-zß-ÿ]++(?:[ -][A-ZÀ-Þ][a-zß-ÿ]++){0,2}"
_STREET_WORD = re.compile(
    r"(?:allee|gasse|platz|stra(?:ss|ß)e|str\.|weg|\b(?:Avenida|avenue|boulevard|Calle|rue)) "
)
_CONTEXT_CHARACTERS = 48
# Numbers with no distinctive format are identified by the preceding label.
_PHONE_LABELS = (
    "(?:call|dial|ring)(?: (?:me|us))?(?: (?:at|on))?"
    "|fax|mobile|phone|t[eé]l|t[eé]l[eé]phone|tel[eé]fono?"
)
_SECRET_LABEL = re.compile(
    r"(?i)auth\b|cookie|credential|key|passw|secret|session|token"
)
_ID_LABELS = "driver['’]?s licen[cs]e|passport|social security|ssn|tax id"
_LABEL_END = r"\.?(?: (?:no\.?|number))?(?: is)? ?[:#]? ?"

# Listed in priority order: when matches overlap, the earlier format wins.
_FORMATS = [
    _EntityFormat(
        "secret", r"://([^\s:/@]{1,64}:[^\s/@]{1,128})@", str, _has_letter_or_digit
    ),
    _EntityFormat(
        "secret",
        _PASSWORD_LABEL + r""" ?[:=] ?["']([^\s"'][^"']{5,127})["']""",
        str,
        _has_letter_or_digit,
    ),
    _EntityFormat("secret", _PASSWORD_LABEL + r"""=([^\s"'&,;<>]{5,}[^\W_])""", str),
    _EntityFormat(
        "email",
        r"(?<![\w.%+-])[.%+-]*+(\w[\w.%+-]*+@[\w-]++(?:\.[\w-]++)*)\.[^\W\d_]{2,}",
        str.lower,
    ),
    _EntityFormat("secret", r"(?a)\b(?:AKIA|ASIA)([A-Z0-9]{16})\b", str),
    _EntityFormat(
        "secret",
        r"(?a)(?<![\w-])eyJ[\w-]{8,}+\.([\w-]{8,}+\.[\w-]{8,}+)",
        str,
        _has_letter_or_digit,
    ),
    _EntityFormat(
        "secret",
        r"(?a)\b(?:gh[opsru]_|sk-|xox[abp]-)([\w-]{20,})",
        str,
        _has_letter_or_digit,
    ),
    _EntityFormat(
        "secret",
        r"""(?ai)(?:password|passwd|secret|token|api[_-]?key)["']?(?:=| ?[:=] ?["']|"""
        r" ?[:=] ?(?=[\w+/-]{0,64}\d))([\w+/-]{6,})",
        str,
        _has_letter_or_digit,
    ),
    _EntityFormat("secret", r"(?a)\bBearer (?=\S{0,64}\d)([\w.~+/-]{19,}[^\W_])", str),
    # An unlabelled long hex string is far more likely to be a checksum than a key.
    _EntityFormat(
        "secret",
        r"(?a)\b(?=\d*+[a-fA-F])(?=[a-fA-F]*+\d)([\da-fA-F]{32,}+)\b",
        str,
        may_follow=_SECRET_LABEL.search,
    ),
    _EntityFormat(
        "iban",
        r"(?a)\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?)\b",
        is_valid=lambda value: iban_remainder(value) == 1,
    ),
    _EntityFormat(
        "phone", r"(?a)(?<![\w+])\+1[ .-]?(\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4})(?!\d)"
    ),
    _EntityFormat(
        "phone",
        r"(?a)(?<![\w-])((?:\(\d{3}\) ?\d{3}[ .-]|(?:\d{3}[.-]){2})\d{4})(?!-?\d)",
    ),
    # A mistyped card number still leaks most of the real one, so 16-digit numbers skip the Luhn
    # check and are exempt only after a non-card label.
    _EntityFormat(
        "card",
        r"(?a)(?<!\d\.)\b(\d{16}|\d{4}(?:-\d{4}){3})\b",
        may_follow=_not_preceded_by(
            "booking|invoice|order|parcel|reference|serial|ticket|tracking"
        ),
    ),
    _EntityFormat(
        "card",
        r"(?a)(?<!\d\.)\b([2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5})\b",
        is_valid=lambda value: luhn_remainder(value) == 0,
    ),
    _EntityFormat("national_id", r"(?a)(?<![\w-])(\d{3}-\d\d-\d{4})(?!-?\d)"),
    _EntityFormat(
        "ipv4",
        r"(?a)(?<!\d\.)\b(\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)",
        str,
        _is_ip_address,
        _not_preceded_by("build|chapter|clause|firmware|release|section|v|ver|version"),
    ),
    _EntityFormat(
        "ipv6",
        r"(?ai)(?<![\w:])([\da-f]{1,4}(?:::?[\da-f]{1,4}){2,7})(?![\w:])",
        str.lower,
        _is_ip_address,
    ),
    _EntityFormat(
        "mac", r"(?ai)(?<![\w:])([\da-f]{2}(?::[\da-f]{2}){5})(?![\w:])", str.lower
    ),
    _EntityFormat(
        "street",
        rf"(?a)\b([1-9]\d{{0,4}}(?: [A-Z][a-z]++){{1,3}}) (?:{_STREET_TYPES})\b",
        str.lower,
    ),
    _EntityFormat(
        "street",
        r"\b([A-ZÄÖÜ][a-zß-ÿ]+?(?:allee|gasse|platz|stra(?:ss|ß)e|str\.|weg) [1-9]\d{0,3})\b",
        str.lower,
    ),
    _EntityFormat(
        "street",
        rf"\b([1-9]\d{{0,3}},? (?:avenue|boulevard|rue) (?:(?:de|des|du|la) ){{0,2}}{_PLACE})",
        str.lower,
    ),
    _EntityFormat(
        "street",
        rf"\b((?:Avenida|Calle) (?:de )?{_PLACE},? [1-9]\d{{0,3}})\b",
        str.lower,
    ),
    _EntityFormat(
        "town",
        rf"\b(?:{_STREET_TYPES})\.?, ({_PLACE},? [A-Z]{{2}} \d{{5}})\b",
        str.lower,
    ),
    _EntityFormat(
        "town",
        rf"[^\W_], (\d{{5}} {_PLACE})",
        str.lower,
        may_follow=_STREET_WORD.search,
    ),
    _EntityFormat(
        "phone", r"(?a)(?<![\w+.,-])(?<!\d )(0\d{2,4} \d{3,4} \d{3,4})(?! ?\d)"
    ),
    _EntityFormat(
        "phone", r"(?a)(?<![\w+])\+[2-9]\d?[ .-]?(\(?\d(?:\)?[ .-]?\d){6,11})(?!\d)"
    ),
    _EntityFormat(
        "phone",
        rf"(?ai)\b(?:{_PHONE_LABELS}){_LABEL_END}(\(?\d(?:\)?[ ./-]?\d){{8,13}})(?!\d)",
    ),
    _EntityFormat(
        "national_id",
        rf"(?a)\b(?i:(?:{_ID_LABELS}){_LABEL_END})([A-Z]{{0,2}}\d(?:[ -]?\d){{5,13}})\b",
    ),
]
_PATTERNS = [re.compile(fmt.pattern) for fmt in _FORMATS]

# Every format contains one of these markers, so lines without any can be skipped.
_FORMAT_PREFILTER = re.compile(r"[0-9@=:_-]|A[KS]IA")

_PRIVATE_KEY = re.compile(
    r"(?a)-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([\w+/=]++(?:\s++[\w+/=]++)*+)\s*+-----END"
)

_NAME_PART = r"\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?"
NAME = rf"(?:\p{{L}}['’])?{_NAME_PART}(?:-{_NAME_PART}){{0,2}}"
_REST_OF_NAME = (
    rf"(?:(?P<given>{NAME}) ){{0,2}}(?:\p{{Lu}}\. ?){{0,3}}"
    rf"(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}(?P<family>{NAME})\b"
)
_CAPITALISED = regex.compile(r"\p{Lu}\p{L}++")
# `re` scans much faster than `regex`, but does not support Unicode property classes.
_CAPITAL = f"[{''.join(filter(str.isupper, map(chr, range(1 << 16))))}]"
_NAME_START = re.compile(
    rf"{_CAPITAL}(?<!{_CAPITAL}.)"
    rf"(?=[\w'’-]{{1,64}}+[.,]? (?:\w{{2,5}} ){{0,2}}(?:\w['’])?{_CAPITAL})"
)
_CUE = regex.compile(r"\p{Lu}\p{Ll}++(?=(?:-\p{L}++|\.)? (?:\p{Ll}{2,5} ){0,2}\p{Lu})")
_NAME_AFTER_TITLE = regex.compile(rf"\.? {_REST_OF_NAME}")
_NAME_AFTER_GIVEN = regex.compile(rf"(?:-(?P<given>{_NAME_PART}))? {_REST_OF_NAME}")
_HYPHENATED_PREFIX = regex.compile(rf"(?r)\b({_NAME_PART})-")
_SELF_INTRODUCED = regex.compile(
    rf"\b(?i:{'|'.join(SELF_INTRODUCTIONS)}) {_REST_OF_NAME}"
)
_NAMED_MAILBOX = regex.compile(r"(\p{L}{2,})[._](\p{L}{2,})@(.+)")
_NAME_STOPWORDS = FUNCTION_WORDS | NON_PERSON_WORDS | set(TITLES)
_WORD_BEFORE = regex.compile(r"(?r)(\p{L}+)[,:]?\s{1,3}")
_WORD_AFTER = regex.compile(r",? (\p{L}+)")
_SENTENCE_START = regex.compile(r"""(?r)(?:^|[.!?:\n"“«])[\s'‘(\[*-]{0,8}""")


def find_mentions(text: str) -> list[Mention]:
    """Return the sorted, non-overlapping mentions detectable from this text alone.

    Covers names introduced in the text; postal, email, IP and MAC addresses; phone, card, bank
    account and identity numbers; passwords, access tokens and private keys.
    """
    introduced = find_introduced_names(text, find_name_starts(text))
    parts = [part for name in introduced for part in iter_name_parts(text, *name)]
    names = [
        *(build_name_mention(text, *part) for part in parts),
        *find_name_recurrences(text, parts),
    ]
    return remove_overlaps([*find_structured_mentions(text), *names], len(text))


def remove_overlaps(mentions: Iterable[Mention], text_length: int) -> list[Mention]:
    """Return non-overlapping mentions sorted by position, preferring those listed first."""
    selected, covered = [], bytearray(text_length)
    for mention in mentions:
        if not any(covered[mention.start : mention.end]):
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            selected.append(mention)
    return sorted(selected)


def find_structured_mentions(text: str) -> list[Mention]:
    """Return mentions of every entity type except personal names."""
    keys = (
        Mention(*key.span(1), "secret", key[1]) for key in _PRIVATE_KEY.finditer(text)
    )
    return remove_overlaps([*keys, *_match_known_formats(text)], len(text))


def extract_email_name_parts(text: str, mention: Mention) -> list[Mention]:
    """Return name and domain mentions if the email address looks like mary.quill@example."""
    match = mention.kind == "email" and _NAMED_MAILBOX.fullmatch(
        text, mention.start, mention.end
    )
    if not match:
        return []
    names = iter_name_parts(text, None, [match.span(1)], [match.span(2)])
    domain = Mention(*match.span(3), "domain", match[3].lower())
    return [*(build_name_mention(text, *name) for name in names), domain]


def find_name_starts(text: str) -> list[int]:
    """Return candidate name offsets: capitalised words closely followed by another one."""
    return [match.start() for match in _NAME_START.finditer(text)]


def iter_matches_at(matcher: Callable, text: str, starts: list[int]) -> Iterator:
    """Yield the matches at `starts`, skipping offsets covered by an earlier match."""
    end = 0
    for start in starts:
        if start >= end and (match := matcher(text, start)):
            end = match.end()
            yield match


def find_introduced_names(
    text: str, starts: list[int]
) -> Iterator[tuple[str | None, _Spans, _Spans]]:
    """Yield names introduced by a title, a known given name or a self-introduction phrase.

    Each result holds the gender (None if unknown), the given name spans and the family name spans.
    """
    for cue in iter_matches_at(_CUE.match, text, starts):
        word = cue[0].lower()
        if word in TITLES and (
            spans := _match_rest_of_name(_NAME_AFTER_TITLE.match, text, cue.end())
        ):
            yield TITLES[word], *spans
        elif word in GENDER_BY_NAME and (
            spans := _match_rest_of_name(_NAME_AFTER_GIVEN.match, text, cue.end())
        ):
            prefix = _HYPHENATED_PREFIX.match(text, endpos=cue.start())
            given_spans = [*([prefix.span(1)] if prefix else []), cue.span(), *spans[0]]
            yield GENDER_BY_NAME[word], given_spans, spans[1]
    lower_text = text.lower()
    if any(phrase in lower_text for phrase in SELF_INTRODUCTIONS):
        for phrase in _SELF_INTRODUCED.finditer(text):
            if spans := _match_rest_of_name(
                _SELF_INTRODUCED.match, text, phrase.start()
            ):
                # Treat a single name in a self-introduction as a given name.
                yield None, *(spans if spans[0] else reversed(spans))


def iter_name_parts(
    text: str, gender: str | None, given_spans: _Spans, family_spans: _Spans
) -> Iterator[tuple[int, int, str]]:
    """Yield `(start, end, kind)` for each word of a name."""
    for start, end in given_spans:
        yield start, end, f"{GENDER_BY_NAME.get(text[start:end].lower(), gender) or 'given'}_name"
    for start, end in family_spans:
        yield start, end, "family_name"


def build_name_mention(text: str, start: int, end: int, kind: str) -> Mention:
    """Build a mention for one name part, excluding a family name's gender or case suffix."""
    name = text[start:end].lower()
    script = SCRIPTS.get(get_script_name(text[start]))
    if script and kind == "family_name":
        suffixes = (
            suffix for suffix in script.family_endings if name[2:].endswith(suffix)
        )
        end -= max(map(len, suffixes), default=0)
    return Mention(start, end, kind, text[start:end].lower())


def find_name_recurrences(
    text: str, parts: list[tuple[int, int, str]]
) -> Iterator[Mention]:
    """Yield capitalised occurrences of the `parts` produced by `iter_name_parts`.

    Skips obvious place names and ordinary words. Family names also match with a different suffix.
    """
    kind_by_name, family_stems = {}, set()
    for start, end, kind in parts:
        mention = build_name_mention(
            text, start, end, kind_by_name.setdefault(text[start:end].lower(), kind)
        )
        if mention.end < end:
            family_stems.add(mention.value)
    for word in _CAPITALISED.finditer(text) if kind_by_name else ():
        kind = kind_by_name.get(word[0].lower())
        mention = build_name_mention(text, *word.span(), kind or "family_name")
        if kind or (mention.end < word.end() and mention.value in family_stems):
            next_word = text.startswith(" ", word.end()) and word_after(
                text, word.end()
            )
            is_place_name = (
                next_word in NON_PERSON_WORDS and text[word.end() + 1].isupper()
            )
            is_common_word = next_word in NON_PREDICATE_WORDS and opens_sentence(
                text, word.start()
            )
            if not (is_place_name or is_common_word):
                yield mention


def split_word_spans(text: str, spans: _Spans) -> _Spans:
    """Split compound names into one span per part, so hyphens and apostrophes are preserved."""
    return [
        word.span() for span in spans for word in _CAPITALISED.finditer(text, *span)
    ]


def word_before(text: str, offset: int) -> str | None:
    match = _WORD_BEFORE.match(text, endpos=offset)
    return match and match[1].lower()


def word_after(text: str, offset: int) -> str | None:
    match = _WORD_AFTER.match(text, offset)
    return match and match[1].lower()


def opens_sentence(text: str, offset: int) -> bool:
    return bool(_SENTENCE_START.match(text, endpos=offset))


def _match_known_formats(text: str) -> Iterator[Mention]:
    line_end = 0
    while marker := _FORMAT_PREFILTER.search(text, line_end):
        line_start = text.rfind("\n", 0, marker.start()) + 1
        line_end = text.find("\n", marker.start()) % (len(text) + 1)
        for fmt, pattern in zip(_FORMATS, _PATTERNS):
            for match in pattern.finditer(text, line_start, line_end):
                context = text[
                    max(line_start, match.start() - _CONTEXT_CHARACTERS) : match.start()
                ]
                if fmt.is_valid(value := fmt.value_of(match[1])) and fmt.may_follow(
                    context
                ):
                    yield Mention(*match.span(1), fmt.kind, value)


def _match_rest_of_name(
    matcher: Callable, text: str, start: int
) -> tuple[_Spans, _Spans] | None:
    """Return the given and family name spans found by `matcher`, up to the first stopword."""
    end = len(text)
    while match := matcher(text, start, end):
        given, family = match.spans("given"), match.spans("family")
        stopword_starts = (
            lo for lo, hi in given + family if text[lo:hi].lower() in _NAME_STOPWORDS
        )
        if (end := next(stopword_starts, None)) is None:
            return split_word_spans(text, given), split_word_spans(text, family)
    return None
