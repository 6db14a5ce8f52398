"""PII type definitions and the labeling functions that vote on each candidate span.

Each labeling function is a weak signal that votes 1 (PII), -1 (not PII) or 0 (abstain).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Gazetteers, in lower case.
GIVEN_NAMES = """ahmed alice andrea anna barbara camille carlos carmen charles daniel david elizabeth emily emma
    fatima francisco hans isabel james jane javier jean jennifer john jorge jose joseph juan julia klaus laura linda
    lucia luis manuel maria marie mary michael michel miguel mohammed nathalie nicolas olivia patricia paul peter
    philippe pierre priya richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang""".split()
SURNAMES = """anderson becker bernard brown chen davis doe dubois durand fernandez fischer garcia gonzalez hernandez
    hoffmann jackson johnson jones khan kim kumar lee leroy lopez martin martinez meyer miller moore moreau müller
    nguyen patel perez petit rodriguez sanchez schmidt schneider singh smith taylor thompson wagner wang weber white
    williams wilson""".split()
STREET_TYPES = "avenue ave boulevard blvd court drive lane place road rd square street st way".split()
TOP_LEVEL_DOMAINS = "com org net edu gov io info de fr es uk in ca au".split()
CALLING_CODES = (
    "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 54 55 61 81 82 86 91".split()
)
CARD_ISSUERS = "34 35 37 4 51 52 53 54 55 6011 62 65".split()
IBAN_COUNTRIES = "at be ch de dk es fi fr gb ie it nl no pl pt se".split()
KEY_PREFIXES = "akia aiza ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-".split()

_CONTEXT_CHARS = 40
_NON_PII_CONTEXT = re.compile(
    r"\b(version|v|release|build|section|isbn|order|invoice|serial|tracking|ticket|sku|commit|checksum|sha\d*|md5)"
    r"( (number|no|id))?\W{0,4}$",
    re.IGNORECASE,
)
_UNIT = re.compile(
    r" ?([%€$](?![%€$])|(kg|km|mb|gb|bytes|usd|eur|dollars|euros)\b)", re.IGNORECASE
)
_GLUED_BEFORE = re.compile(r"(\w|\d[.,/-])\Z")
_GLUED_AFTER = re.compile(r"\w|[.,/-]\d")
_TITLES = r"Mr\.?|Mrs\.?|Ms\.?|Dr\.|Prof\.|Herr|Frau|Mme|Señora?|[Nn]ame is|[Nn]ame:"
_CAPITALIZED = "[A-Z][a-zà-ÿ]{1,20}"
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL = rf"{_LOCAL_PART}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_NEVER_MATCH = "(?!)"


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_social_security_number(value: str) -> bool:
    return not re.search("^(000|666|9)|-00-|-0000", value)


def _any_of(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


class PiiType(NamedTuple):
    """Detection rules for one PII type. All patterns except `candidates` and `hint` are case-insensitive."""

    name: str
    # Regex for candidate spans. The span is the capture group that matched, if any, or else the full match.
    candidates: str
    # Cheap RE2 prefilter that must match every text containing a candidate.
    hint: str
    # Context keywords that indicate this type when they appear shortly before a span.
    cues: str
    layout: str = _NEVER_MATCH
    gazetteer: str = _NEVER_MATCH
    is_valid: Callable[[str], bool] | None = None
    # If true, valid spans are always treated as PII, regardless of the votes.
    certain: bool = False
    # If true, spans get a negative vote unless the layout, a context keyword or the gazetteer matches.
    ambiguous: bool = False
    # Negative lookbehind that keeps the search linear. Skipped for a match starting where the previous one ended.
    not_after: str = _NEVER_MATCH


_NAME_START = rf"\b{_any_of([name.title() for name in GIVEN_NAMES])} "
_SECRET_LABEL = r"(?i:password|passwd|pwd|secret|token|api[_ -]?key|access[_ -]?key)"
PII_TYPES = (
    PiiType(
        "email",
        candidates=_EMAIL,
        hint="@",
        cues="e-?mail|mailto|contact|write to|courriel|correo",
        layout=r"[\w.%+-]{1,64}@.*\.[a-z]{2,}",
        gazetteer=rf".*\.{_any_of(TOP_LEVEL_DOMAINS)}",
        certain=True,
        not_after=_LOCAL_PART,
    ),
    PiiType(
        "ip",
        candidates=r"[0-9]+(?:\.[0-9]+){3}",
        hint=r"[0-9]\.[0-9]+\.[0-9]",
        cues="ip|address|host|client|server|login",
        layout=r"\d{1,3}(\.\d{1,3}){3}",
        is_valid=_is_ip_address,
        certain=True,
        not_after="[0-9]",
    ),
    PiiType(
        "card",
        candidates="[0-9](?:[ -]?[0-9]){11,}",
        hint="[0-9]([ -]?[0-9]){11}",
        cues="card|visa|mastercard|amex|karte|carte|tarjeta",
        layout=r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{4}([ -]?)\d{6}\2\d{5}",
        gazetteer=rf"{_any_of(CARD_ISSUERS)}.{{12,18}}",
        is_valid=_is_card_number,
        certain=True,
    ),
    PiiType(
        "phone",
        candidates=r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        cues="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        layout=r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?([ .-]?\d){6,10}",
        gazetteer=rf"\+{_any_of(CALLING_CODES)}.{{8,18}}",
        is_valid=_is_phone_number,
        certain=True,
    ),
    PiiType(
        "local_phone",
        candidates=r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\b0[0-9]{1,4}(?:[ /.-]?[0-9]){7,9}\b",
        hint="[0-9]([ /.-]?[0-9]){6}",
        cues="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        layout=r"\(\d{3}\) ?\d{3}-\d{4}|\d{3}([.-])\d{3}\1\d{4}",
        ambiguous=True,
    ),
    PiiType(
        "account_number",
        candidates=r"\b[0-9]{12,19}\b",
        hint="[0-9]{12}",
        cues="account|acct|konto|compte|cuenta",
        layout=r"\d{15,16}",
        ambiguous=True,
    ),
    PiiType(
        "ssn",
        candidates="[0-9]{3}-[0-9]{2}-[0-9]{4}",
        hint="[0-9]-[0-9]{2}-[0-9]{4}",
        cues="ssn|social security",
        layout=".*",
        is_valid=_is_social_security_number,
    ),
    PiiType(
        "iban",
        candidates=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        hint="[A-Z]{2}[0-9]{2}",
        cues="iban|account|konto|compte|cuenta",
        gazetteer=rf"{_any_of(IBAN_COUNTRIES)}.*",
        is_valid=_is_iban,
    ),
    PiiType(
        "secret",
        candidates=rf"""{_SECRET_LABEL}["']? ?[=:] ?["']?([^\s"',;]{{6,}})|(?<![\w-])(?=[\w-]*[0-9])([\w-]{{20,}})""",
        hint=rf"{_SECRET_LABEL}|[0-9][\w-]{{10}}|[\w-]{{10}}[0-9]",
        cues="password|passwd|pwd|secret|token|key|bearer",
        gazetteer=rf"{_any_of(KEY_PREFIXES)}.*",
        ambiguous=True,
    ),
    PiiType(
        "name",
        candidates=rf"\b(?:{_TITLES}) ({_CAPITALIZED}(?: {_CAPITALIZED})?)\b|({_NAME_START}{_CAPITALIZED})\b",
        hint=rf"({_TITLES}) [A-Z]|{_NAME_START}[A-Z]",
        cues="mr|mrs|ms|dr|prof|herr|frau|mme|señora?|name|dear|regards|signed",
        gazetteer=rf"{_any_of(GIVEN_NAMES)} {_any_of(SURNAMES)}",
        ambiguous=True,
    ),
    PiiType(
        "address",
        candidates=rf"\b[0-9]{{1,5}}(?: {_CAPITALIZED}){{2,4}}\b",
        hint="[0-9] [A-Z]",
        cues="address|lives? at|ship to|deliver to",
        gazetteer=rf".* {_any_of(STREET_TYPES)}\b.*",
        ambiguous=True,
    ),
    PiiType(
        "birth_date",
        candidates=r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        hint="[0-9][./-][0-9]{1,2}[./-][0-9]",
        cues="born|birth|birthday|dob|geboren|née? le|nacid[oa]",
        ambiguous=True,
    ),
)
LABELING_FUNCTIONS = (
    "layout",
    "validity",
    "boundary",
    "gazetteer",
    "cue",
    "impersonal_context",
    "unsupported",
)
# Cardinality of each span feature: length bucket, digit ratio bucket, and previous and next character class.
FEATURE_CARDINALITIES = (4, 3, 4, 4)


class Candidate(NamedTuple):
    """A candidate span in code points, with one vote per entry in `LABELING_FUNCTIONS` and its classifier features."""

    start: int
    kind: int
    end: int
    certain: bool
    votes: tuple[int, ...]
    traits: tuple[int, ...]


def find_candidates(text: str, type_index: int) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping candidates for `PII_TYPES[type_index]`."""
    pii_type = PII_TYPES[type_index]
    match_pattern = re.compile(pii_type.candidates)
    search_pattern = re.compile(f"(?<!{pii_type.not_after})(?:{pii_type.candidates})")
    position = 0
    while match := match_pattern.match(text, position) or search_pattern.search(
        text, position
    ):
        position = match.end()
        start, end = match.span(match.lastindex or 0)
        before = text[max(start - _CONTEXT_CHARS, 0) : start]
        value = text[start:end]
        after = text[end : end + _CONTEXT_CHARS]
        votes = _apply_labeling_functions(pii_type, before, value, after)
        is_certain = pii_type.certain and votes["validity"] >= 0
        yield Candidate(
            start,
            type_index,
            end,
            is_certain,
            tuple(map(votes.get, LABELING_FUNCTIONS)),
            _extract_features(before, value, after),
        )


def _apply_labeling_functions(
    pii_type: PiiType, before: str, value: str, after: str
) -> dict[str, int]:
    matches_layout = bool(re.fullmatch(pii_type.layout, value, re.IGNORECASE))
    in_gazetteer = bool(re.fullmatch(pii_type.gazetteer, value, re.IGNORECASE))
    has_cue = bool(
        re.search(
            rf"(?<![^\W_])({pii_type.cues})\b(\W+\w+){{0,3}}\W*$", before, re.IGNORECASE
        )
    )
    is_partial_token = _GLUED_BEFORE.search(before[-2:]) or _GLUED_AFTER.match(after)
    return {
        "layout": int(matches_layout),
        "validity": (
            0 if pii_type.is_valid is None else 1 if pii_type.is_valid(value) else -1
        ),
        "boundary": -1 if is_partial_token else int(matches_layout),
        "gazetteer": int(in_gazetteer),
        "cue": int(has_cue),
        "impersonal_context": (
            -1 if _NON_PII_CONTEXT.search(before) or _UNIT.match(after) else 0
        ),
        "unsupported": (
            -1
            if pii_type.ambiguous and not (matches_layout or in_gazetteer or has_cue)
            else 0
        ),
    }


def _extract_features(before: str, value: str, after: str) -> tuple[int, ...]:
    def classify_char(char: str) -> int:
        return (
            0
            if not char.strip()
            else 1 if char.isalnum() else 2 if char in "\"'<>()[]" else 3
        )

    digit_count = len(_extract_digits(value))
    digit_ratio_bucket = (digit_count > 0) + (2 * digit_count > len(value))
    return (
        min(len(value) // 8, 3),
        digit_ratio_bucket,
        classify_char(before[-1:]),
        classify_char(after[:1]),
    )
