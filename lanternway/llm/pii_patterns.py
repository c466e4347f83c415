"""Regex-based PII detection with match validation. All scans run in linear time."""

import re
import string
from collections.abc import Callable, Iterator

Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9]++(?:[ -][0-9]++)*")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile("[^0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return `(kind, start, end)` spans in `PATTERN_KINDS` order, then by start.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is
    discarded entirely.
    """
    spans = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in string.digits):
        spans += _find_valid_matches("ip", _IP_PATTERN, _is_ip, text)
        spans += _find_valid_matches("card", _CARD_PATTERN, _is_card, text)
        spans += _find_valid_matches("phone", _PHONE_PATTERN, _is_phone, text)
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for its local part, to avoid rescanning long words."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def _find_valid_matches(
    kind: str, pattern: re.Pattern, is_valid: Callable, text: str
) -> list[Span]:
    return [
        (kind, *match.span()) for match in pattern.finditer(text) if is_valid(match[0])
    ]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", match)
    if not 13 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= 15
