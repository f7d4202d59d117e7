"""Extract person name candidates from individual texts for corpus-level resolution.

Two capitalised words may be a person, a product or a headline. Each text therefore yields
*candidate mentions*, to be confirmed against the corpus. It also yields each *occurrence* of a
possible full name, with its contextual evidence. Words and full names are *terms*, keyed by hash.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import regex

from tillbook.llm import entities
from tillbook.llm.bit_filter import BitFilter
from tillbook.llm.entities import Mention, build_name_mention
from tillbook.llm.names import (
    PERSON_CUES_AFTER,
    PERSON_CUES_BEFORE,
    NON_PERSON_CUES_BEFORE,
    FUNCTION_WORDS,
    GENDER_BY_NAME,
    PARTICLES,
    NON_PERSON_WORDS,
    TITLES,
)
from tillbook.llm.texts import all_characters, offsets_from_lengths, code_points

CANDIDATE_MENTIONS_SCHEMA = (
    "array<struct<precedence: int, start: long, end: long, kind: string, value: string,"
    " name: long, unless_common: long>>"
)
NAME_OCCURRENCES_SCHEMA = (
    "array<struct<name: long, given: long, family: long, gender: string, evidence: int,"
    " opens_sentence: boolean>>"
)

_TERM_MASK = (1 << 63) - 1
_HASH_BASE = 0x1E3779B97F4A7C15
_MAX_NAME_WORDS = 3

_PARTICLE = "|".join(PARTICLES)
_CAPITALISED_RUN = regex.compile(
    rf"(?<![\w'’-])(?P<word>{entities.NAME})"
    rf"(?: (?P<initial>\p{{Lu}}\. ?){{0,3}}(?:(?:van|von|bin) (?:de[nr] )?)?"
    rf"(?P<word>{entities.NAME})\b)++"
)
_UPPERCASE_OR_INVERTED_NAME = regex.compile(
    r"\b(?:(?P<given>\p{Lu}{3,}+) (?=(?P<family>\p{Lu}{2,}+)\b)"
    r"|(?P<family>\p{Lu}\p{L}++), (?=(?P<given>\p{Lu}\p{L}++)\b(?! \p{Lu}\p{L})))"
)
_NAME_SEPARATOR = regex.compile(
    rf"(?i)[._-]|\s+(?:(?:\p{{L}}\.|{_PARTICLE})\s+)*(?:\p{{L}}['’])?"
)
_INVERTED_NAME_SEPARATOR = re.compile(r",?\s+")

_Terms = int | np.ndarray


class Evidence:
    """Levels of evidence that a full name refers to a person, from weakest to strongest."""

    THING, ODD_FORM, CAPITALS, CONTEXT, CERTAIN = range(5)


class Precedence:
    """Priority for resolving overlapping candidates; the lowest value wins."""

    MAILBOX_NAME, CERTAIN, FULL_NAME, LONE_WORD = range(4)


class CandidateMention(NamedTuple):
    """A mention, valid if the corpus has `name` as a person and mostly capitalises `unless_common`."""

    precedence: int
    start: int
    end: int
    kind: str
    value: str
    name: int | None = None
    unless_common: int | None = None


class NameOccurrence(NamedTuple):
    name: int
    given: int
    family: int
    gender: str | None
    evidence: int
    opens_sentence: bool


def word_term(word: str) -> int:
    """Return a case-insensitive polynomial hash of `word`, matching the one in `TermScanner`."""
    hash_value = 0
    for letter in reversed(word):
        hash_value = (
            hash_value * _HASH_BASE + _casefold_code_point(letter)
        ) & _TERM_MASK
    return _mix_hash(hash_value)


def hash_full_name(given: _Terms, family: _Terms) -> _Terms:
    return _mix_hash(given * _HASH_BASE + family)


def extract_candidates(
    text: str,
) -> tuple[list[CandidateMention], list[NameOccurrence]]:
    """Extract candidate mentions and distinct name occurrences from a single text."""
    candidates, occurrences, parts = [], set(), []

    def record_occurrence(
        given: list, family: list, gender: str | None, evidence: int
    ) -> int:
        terms = word_term(text[slice(*given[0])]), word_term(text[slice(*family[0])])
        opens_sentence = entities.opens_sentence(text, given[0][0])
        occurrences.add(
            NameOccurrence(
                hash_full_name(*terms), *terms, gender, evidence, opens_sentence
            )
        )
        return hash_full_name(*terms)

    name_starts = entities.find_name_starts(text)
    for gender, given, family in entities.find_introduced_names(text, name_starts):
        parts += [
            (*part, None)
            for part in entities.iter_name_parts(text, gender, given, family)
        ]
        # Record single-word names too, so that the word's usage is counted across the corpus.
        evidence = Evidence.CERTAIN if given and family else Evidence.THING
        record_occurrence(given or family, family or given, gender, evidence)
    structured = entities.find_structured_mentions(text)
    introduced_starts = {start for start, *_ in parts}
    covered_offsets = {
        offset for mention in structured for offset in range(mention.start, mention.end)
    }
    for given, family, evidence in _find_name_candidates(text, name_starts):
        starts = {start for start, _ in given + family}
        if not (starts <= introduced_starts or starts & covered_offsets):
            name = record_occurrence(given, family, None, evidence)
            parts += [
                (*part, name)
                for part in entities.iter_name_parts(text, None, given, family)
            ]
    for mention in structured:
        candidates.append(CandidateMention(Precedence.CERTAIN, *mention))
        if email_parts := entities.extract_email_name_parts(text, mention):
            given, family, domain = email_parts
            family_word = text[family.start : domain.start - 1]
            name = hash_full_name(word_term(given.value), word_term(family_word))
            required_name = None if given.value in GENDER_BY_NAME else name
            candidates += [
                CandidateMention(Precedence.MAILBOX_NAME, *part, required_name)
                for part in email_parts
            ]
    return candidates + _build_name_candidates(text, parts), list(occurrences)


class TermScanner:
    """Scans texts for terms that pass `term_filter`."""

    def __init__(self, term_filter: BitFilter) -> None:
        characters = all_characters()
        self._sought = term_filter
        self._powers = np.empty((2, 0), np.int64)
        self._particles = list(map(word_term, PARTICLES))
        self._letters = np.where(
            np.strings.isalpha(characters), characters.view(np.int32), 0
        )
        cased = np.flatnonzero(
            np.strings.isupper(characters) | np.strings.islower(characters)
        )
        self._letters[cased] = list(map(_casefold_code_point, characters[cased]))

    def read(
        self, texts: list[str]
    ) -> tuple[dict[int, list[CandidateMention]], np.ndarray]:
        """Return candidates for matching full names, keyed by text index, and all term *usages*.

        Names match in any case and word order. Usages are each text's distinct matching terms,
        bitwise complemented where they appear in lowercase.
        """
        joined = "\0".join(texts)
        offsets = offsets_from_lengths([len(text) + 1 for text in texts])
        spans, terms, is_lower = self._words(joined)
        text_indices = np.searchsorted(offsets, spans[:, 0], "right") - 1
        matched = np.flatnonzero(self._sought.passes(terms))
        usages = [
            np.column_stack(
                [text_indices[matched], np.where(is_lower, ~terms, terms)[matched]]
            )
        ]
        pairs = matched[:-1][np.diff(matched) == 1]
        candidates = {}
        parts = {}
        for separator, given_idx, family_idx in (
            (_NAME_SEPARATOR, pairs, pairs + 1),
            (_INVERTED_NAME_SEPARATOR, pairs + 1, pairs),
        ):
            names = hash_full_name(terms[given_idx], terms[family_idx])
            name_matches = np.column_stack([names, pairs, given_idx, family_idx])[
                self._sought.passes(names)
            ]
            for name, first, *words in name_matches.tolist():
                if not separator.fullmatch(
                    joined, spans[first, 1], spans[first + 1, 0]
                ):
                    continue
                text_idx = int(text_indices[first])
                lowercase_terms = terms[words][is_lower[words]].tolist()
                text, (given, family) = (
                    texts[text_idx],
                    (spans[words] - offsets[text_idx]).tolist(),
                )
                name_parts = entities.iter_name_parts(text, None, [given], [family])
                text_candidates = candidates.setdefault(text_idx, [])
                usages.append([[text_idx, ~name if lowercase_terms else name]])
                if lowercase_terms:
                    ambiguous_term = (
                        lowercase_terms[0] if len(lowercase_terms) == 1 else name
                    )
                    mentions = (build_name_mention(text, *part) for part in name_parts)
                    text_candidates += [
                        CandidateMention(
                            Precedence.FULL_NAME, *part, name, ambiguous_term
                        )
                        for part in mentions
                    ]
                else:
                    parts.setdefault(text_idx, []).extend(
                        (*part, name) for part in name_parts
                    )
        for text_idx, name_parts in parts.items():
            candidates[text_idx] += _build_name_candidates(texts[text_idx], name_parts)
        usage_text_indices, signed_terms = np.concatenate(usages).T
        return (
            candidates,
            signed_terms[
                np.unique(
                    signed_terms + usage_text_indices * _HASH_BASE, return_index=True
                )[1]
            ],
        )

    def _words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's span, hash and lowercase flag, excluding initials and particles."""
        points = code_points(text + " ")
        letters = self._letters[points]
        spans = np.flatnonzero(np.diff(letters > 0, prepend=False)).reshape(-1, 2)
        if self._powers.shape[1] < len(points):
            factors = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, _TERM_MASK + 1)]])
            self._powers = np.cumprod(
                np.broadcast_to(factors, (2, len(points) * 5 // 4)), axis=1
            )
        (powers, inverse_powers), starts = self._powers, spans[:, 0]
        terms = _mix_hash(
            np.add.reduceat(letters * powers[: len(points)], starts)
            * inverse_powers[starts]
        )
        is_lower = letters[starts] == points[starts]
        keep_mask = (spans[:, 1] - starts > 1) & ~(
            is_lower & np.isin(terms, self._particles)
        )
        return spans[keep_mask], terms[keep_mask], is_lower[keep_mask]


def _casefold_code_point(letter: str) -> int:
    return ord(letter.casefold()[0])


def _mix_hash(hash_value: _Terms) -> _Terms:
    mixed = hash_value * _HASH_BASE & _TERM_MASK
    return mixed ^ mixed >> 31


def _build_name_candidates(
    text: str, parts: list[tuple[int, int, str, int | None]]
) -> list[CandidateMention]:
    """Build candidates for the `parts` of full names and for their standalone recurrences."""
    candidates, kinds_by_value = [], {}
    for start, end, kind, name in parts:
        mention = build_name_mention(text, start, end, kind)
        candidates.append(
            CandidateMention(
                Precedence.FULL_NAME if name else Precedence.CERTAIN, *mention, name
            )
        )
        kinds_by_value.setdefault(mention.value, {}).setdefault(name, kind)
    confirmed_starts = {
        candidate.start for candidate in candidates if candidate.name is None
    }
    for mention in entities.find_name_recurrences(text, [part[:3] for part in parts]):
        if mention.start not in confirmed_starts:
            candidates += _build_single_word_candidates(
                text, mention, kinds_by_value[mention.value]
            )
    return candidates


def _build_single_word_candidates(
    text: str, mention: Mention, kinds: dict[int | None, str]
) -> list[CandidateMention]:
    start, end, _, value = mention
    # Capitalisation is uninformative at the start of a sentence or in an all-caps word.
    is_case_informative = not (
        entities.opens_sentence(text, start) or text[start:end].isupper()
    )
    ambiguous_term = None if is_case_informative else word_term(value)
    return [
        CandidateMention(
            Precedence.LONE_WORD, start, end, kinds[name], value, name, ambiguous_term
        )
        for name in ([None] if None in kinds else kinds)
    ]


def _find_name_candidates(
    text: str, starts: list[int]
) -> Iterator[tuple[list, list, int]]:
    """Yield the given name spans, family name spans and evidence for each possible full name."""
    for run in entities.iter_matches_at(_CAPITALISED_RUN.match, text, starts):
        spans = run.spans("word")
        words = [text[start:end].lower() for start, end in spans]
        has_sentence_opener = len(words) > 2 and entities.opens_sentence(
            text, run.start()
        )
        if has_sentence_opener or any(
            words[0] in lexicon
            for lexicon in (FUNCTION_WORDS, PERSON_CUES_BEFORE, TITLES)
        ):
            spans, words = spans[1:], words[1:]
        if not 2 <= len(set(words)) == len(words) <= _MAX_NAME_WORDS:
            continue
        if any(
            word in lexicon
            for word in words
            for lexicon in (FUNCTION_WORDS, NON_PERSON_WORDS, TITLES)
        ):
            continue
        before = entities.word_before(text, spans[0][0])
        after = entities.word_after(text, run.end())
        if before in NON_PERSON_CUES_BEFORE:
            evidence = Evidence.THING
        elif (
            before in PERSON_CUES_BEFORE or after in PERSON_CUES_AFTER or run["initial"]
        ):
            evidence = Evidence.CONTEXT
        else:
            evidence = Evidence.CAPITALS
        yield *(
            entities.split_word_spans(text, part_spans)
            for part_spans in (spans[:-1], spans[-1:])
        ), evidence
    for pair in entities.iter_matches_at(
        _UPPERCASE_OR_INVERTED_NAME.match, text, starts
    ):
        family = pair["family"].lower()
        is_excluded = any(
            family in lexicon
            for lexicon in (
                FUNCTION_WORDS,
                PERSON_CUES_BEFORE,
                NON_PERSON_WORDS,
                GENDER_BY_NAME,
            )
        )
        if pair["given"].lower() in GENDER_BY_NAME and not is_excluded:
            yield [pair.span("given")], [pair.span("family")], Evidence.ODD_FORM
