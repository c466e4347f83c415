"""Naive reference implementations used to verify the production operators."""

import math
import re
from collections import Counter, defaultdict

import xxhash

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
END_SYMBOL = 255


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words(text)
    shingles = [
        tokens[i : i + shingle_size]
        for i in range(max(1, len(tokens) - shingle_size + 1))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest()
        for shingle in shingles
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid_match(pii_type: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_sum = sum(
            sum(map(int, str(d * (1 + i % 2)))) for i, d in enumerate(reversed(digits))
        )
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if pii_type == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 9 <= len(digits) <= 15

    return [
        (pii_type, *match.span())
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(pii_type, match[0])
    ]


class PpmModel:
    """Textbook PPM with escape method C and exclusion."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self._events(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def _events(self, text: str | None) -> list[tuple[bytes, int]]:
        padded = (
            bytes([END_SYMBOL] * self.order)
            + (text or "").encode()
            + bytes([END_SYMBOL])
        )
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                s: n
                for s, n in self.followers[context[start:]].items()
                if s not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        events = Counter(self._events(text))
        return sum(
            count * math.log10(self.probability(*event))
            for event, count in events.items()
        )


class UnigramModel:
    def __init__(self, texts: list[str | None]):
        self.counts = Counter(token for text in texts for token in [*words(text), None])
        self.total = sum(self.counts.values())

    def figures(self, text: str | None) -> tuple[int, int, float]:
        """Return the token count, in-vocabulary token count and log10 probability."""
        counts = [self.counts[token] for token in [*words(text), None]]
        denominator = self.total + 0.1 * (len(self.counts) + 1)
        log_prob = sum(math.log10((count + 0.1) / denominator) for count in counts)
        return len(counts), sum(count > 0 for count in counts), log_prob


def max_share_deviation(sources, weights):
    """Return the largest gap between a source's count and its weighted share over all prefixes."""
    total_weight = sum(weights.values())
    counts = Counter()
    max_deviation = 0
    for position, source in enumerate(sources):
        surplus = counts[source] - position * weights[source] / total_weight
        max_deviation = max(
            max_deviation, -surplus, surplus + 1 - weights[source] / total_weight
        )
        counts[source] += 1
    deficits = (
        len(sources) * weight / total_weight - counts[name]
        for name, weight in weights.items()
    )
    return max(max_deviation, *deficits)
