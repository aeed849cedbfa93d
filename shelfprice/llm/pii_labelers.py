"""PII span patterns and the labelers (labeling functions) used for weak supervision.

Four kinds are rule-based: a match is accepted once it passes validation. Matches of all other kinds are only
candidates. Each labeler votes for a candidate, votes against it, or abstains, and is allowed to be noisy.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

FOR, ABSTAIN, AGAINST = 1, 0, -1

_EMAIL_DOMAIN_PATTERN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
RULE_BASED_PATTERNS = {
    "email": f"[A-Za-z0-9._%+-]+{_EMAIL_DOMAIN_PATTERN}",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_CAPITALISED_WORD_PATTERN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}"
_TITLE_PATTERN = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Sr|Sra|Dear)\.?"
_TITLED_NAME_PATTERN = f"(?:{_CAPITALISED_WORD_PATTERN} ){{0,3}}{_TITLE_PATTERN} ({_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN})?)"
_STREET_SUFFIX_PATTERN = "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way)"
# In order of precedence. If a pattern has capture groups, the last matched group is the candidate span.
CANDIDATE_PATTERNS = {
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "secret": r"\b(?:[0-9a-f]{32}[0-9a-f]*|(?:AKIA|ghp_|xoxb-|sk[-_])[A-Za-z0-9_-]{16}[A-Za-z0-9_-]*)",
    "spelled_email": r"\b[A-Za-z0-9._]{1,40} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,40}(?:(?: ?[\[(]dot[\])] ?|\.)[a-z]{2,20})+",
    "national_id": r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    "birth_date": r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    "local_phone": r"(?:\([0-9]{2,4}\) ?|\b[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}\b",
    "account": r"\b[0-9]{8,19}\b",
    "address": rf"\b[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{1,3}} {_STREET_SUFFIX_PATTERN}\b",
    "name": rf"\b(?:{_TITLED_NAME_PATTERN}|({_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{1,3}}))\b",
}

# Common given names and family names in English, Spanish, German and French.
_GIVEN_NAMES = frozenset(
    """alice ana anna anne carlos carmen charles claire daniel david elena elizabeth emily emma hans james jane
    jean jennifer john jorge josé juan julia klaus laura linda lucía luis maria marie maría mary michael paul
    pedro peter pierre robert sarah sofía sophie susan thomas ursula william""".split()
)
_FAMILY_NAMES = frozenset(
    """becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía gonzález gómez johnson
    jones lópez martin martínez meyer miller moreau müller petit pérez rodríguez schmidt schneider smith sánchez
    taylor wagner weber williams wilson""".split()
)
# Words that mark a capitalised phrase as an organisation, a place or a document.
_NON_PERSON_WORDS = frozenset(
    """all bank city commons company copyright corporation foundation general inc institute licence license ltd
    national new north policy public reserved rights river san software south states the united university
    version""".split()
)
# Known substrings for each kind: API key prefixes, email providers, country codes and street suffixes.
_KNOWN_SUBSTRING_PATTERNS = {
    "secret": re.compile("^(?:AKIA|ghp_|xoxb-|sk[-_])"),
    "spelled_email": re.compile("gmail|hotmail|outlook|proton|yahoo|(?:com|net|org)$"),
    "iban": re.compile("^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)"),
    "address": re.compile("(?:Street|Avenue|Road|Lane|Boulevard)$"),
}
# Keywords that typically precede a value of each kind.
_CONTEXT_KEYWORDS = {
    "iban": "iban account transfer konto cuenta compte",
    "secret": "token key secret password passwd bearer credential",
    "spelled_email": "email mail contact write reach",
    "national_id": "ssn social security taxpayer",
    "birth_date": "born birth birthday dob geboren nacido nacida né née",
    "local_phone": "call phone tel telephone mobile cell fax telefon teléfono téléphone",
    "account": "account passport dni konto cuenta compte",
    "address": "live lives lived address resides home deliver",
    "name": "mr mrs ms miss dr prof herr frau mme sr sra dear name named signed regards patient",
}
_CONTEXT_KEYWORDS = {
    kind: frozenset(words.split()) for kind, words in _CONTEXT_KEYWORDS.items()
}
_PERSONAL_WORDS = frozenset("i me my his her your mein meine mi mon".split())
_TECHNICAL_WORDS = frozenset(
    "build checksum commit hash invoice isbn order part published released serial sha sku updated version".split()
)
_STRICT_FORMATS = {
    "national_id": re.compile("(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "local_phone": re.compile(
        r"\([0-9]+\) ?[0-9]+[ -][0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[0-9 ]+"
    ),
}
_PLACEHOLDER_PATTERN = re.compile(
    r"(\w)(?:\W?\1){7}|1\W?2\W?3\W?4\W?5\W?6\W?7\W?8|EXAMPLE"
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 60, 4


class Span(NamedTuple):
    """A text span with offsets in code points and `end` exclusive."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    """A candidate span with its `value`, its lowercased `words`, and the lowercased context words `before` and `after`."""

    span: Span
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def find_rule_based_spans(kind: str, text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of a rule-based kind that pass validation, in linear time."""
    if kind == "email":
        yield from _find_email_spans(text)
        return
    # Use possessive and anchored variants of the patterns to avoid rescanning long digit runs.
    pattern = {"ip": "(?<![0-9]){}", "card": "{}+", "phone": "{}"}[kind].format(
        RULE_BASED_PATTERNS[kind]
    )
    is_valid = {"ip": _is_ip_address, "card": _is_card_number, "phone": _is_phone}[kind]
    yield from (
        Span(kind, *match.span())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans, matching the domain before the local part so that long words are scanned only once."""
    min_start = 0
    for domain in re.finditer(_EMAIL_DOMAIN_PATTERN, text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = value.replace(" ", "").replace("-", "")
    luhn_products = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(product, 10)) for product in luhn_products) % 10 == 0
    )


def _is_phone(value: str) -> bool:
    return 10 <= sum(map(str.isdigit, value)) <= 15


def find_candidate_spans(kind: str, text: str) -> Iterator[Span]:
    """Yield the matches of a candidate kind. Name spans are trimmed to start at the first known given name, if any."""
    for match in re.finditer(CANDIDATE_PATTERNS[kind], text):
        start, end = match.span(match.lastindex or 0)
        if kind == "name":
            name_starts = (
                word.start()
                for word in _WORD_PATTERN.finditer(text, start, end)
                if word[0].lower() in _GIVEN_NAMES
            )
            start = next(name_starts, start)
        yield Span(kind, start, end)


def build_candidate(span: Span, text: str) -> Candidate:
    """Extract a span's value and context words as input for the labelers and the classifier."""
    value = text[span.start : span.end]
    before = _WORD_PATTERN.findall(
        text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].lower()
    )
    after = _WORD_PATTERN.findall(
        text[span.end : span.end + _CONTEXT_CHARACTERS].lower()
    )
    words = (
        _WORD_PATTERN.findall(value.lower()) if span.kind in ("name", "address") else []
    )
    return Candidate(
        span, value, words, before[-_CONTEXT_WORDS:], after[:_CONTEXT_WORDS]
    )


def strict_format(candidate: Candidate) -> int:
    """Regex: vote FOR if the value passes its kind's strict format or checksum validation, and AGAINST if it fails."""
    if candidate.span.kind == "iban":
        compact = candidate.value.replace(" ", "")
        number = "".join(
            str(int(character, 36)) for character in compact[4:] + compact[:4]
        )
        return FOR if int(number) % 97 == 1 else AGAINST
    if pattern := _STRICT_FORMATS.get(candidate.span.kind):
        return FOR if pattern.fullmatch(candidate.value) else AGAINST
    return ABSTAIN


def placeholder(candidate: Candidate) -> int:
    """Regex: vote AGAINST if the value contains a run of one character, sequential digits or "EXAMPLE"."""
    return AGAINST if _PLACEHOLDER_PATTERN.search(candidate.value) else ABSTAIN


def given_name(candidate: Candidate) -> int:
    """Gazetteer: vote FOR if a name contains a known given name."""
    return (
        FOR
        if candidate.span.kind == "name" and _GIVEN_NAMES.intersection(candidate.words)
        else ABSTAIN
    )


def family_name(candidate: Candidate) -> int:
    """Gazetteer: vote FOR if a name ends in a known family name."""
    return (
        FOR
        if candidate.span.kind == "name" and candidate.words[-1] in _FAMILY_NAMES
        else ABSTAIN
    )


def impersonal_name(candidate: Candidate) -> int:
    """Gazetteer: vote AGAINST if a name contains a word that indicates an organisation, a place or a document."""
    return (
        AGAINST
        if candidate.span.kind == "name"
        and _NON_PERSON_WORDS.intersection(candidate.words)
        else ABSTAIN
    )


def known_part(candidate: Candidate) -> int:
    """Gazetteer: vote FOR if the value contains a known key prefix, email provider, country code or street suffix."""
    pattern = _KNOWN_SUBSTRING_PATTERNS.get(candidate.span.kind)
    return FOR if pattern and pattern.search(candidate.value) else ABSTAIN


def announced(candidate: Candidate) -> int:
    """Context: vote FOR if a keyword for the candidate's kind appears shortly before the value."""
    return (
        FOR
        if _CONTEXT_KEYWORDS[candidate.span.kind].intersection(candidate.before)
        else ABSTAIN
    )


def owned(candidate: Candidate) -> int:
    """Context: vote FOR if a personal or possessive pronoun appears shortly before the value.

    Names and dates are excluded because they follow such words too often for this to be a useful signal.
    """
    is_applicable = candidate.span.kind not in ("name", "birth_date")
    return (
        FOR
        if is_applicable and _PERSONAL_WORDS.intersection(candidate.before)
        else ABSTAIN
    )


def technical(candidate: Candidate) -> int:
    """Context: vote AGAINST if the value follows a technical keyword such as "version" or "order"."""
    return AGAINST if _TECHNICAL_WORDS.intersection(candidate.before[-2:]) else ABSTAIN


LABELERS = (
    strict_format,
    placeholder,
    given_name,
    family_name,
    impersonal_name,
    known_part,
    announced,
    owned,
    technical,
)
