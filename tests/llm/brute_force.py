"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, groupby

WHITESPACE = " \t\n\x0b\x0c\r"

HIGH_CONFIDENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines, and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def remove_repeated_lines(
    texts: list[str], min_lines: int, min_words: int
) -> list[str]:
    """Remove duplicate non-blank lines, keeping the first occurrence.

    A repeated run that reaches ``min_lines`` or ``min_words`` is removed in full, including
    any blank lines inside it.
    """
    docs = [
        [
            (line_no, line.strip(WHITESPACE))
            for line_no, line in enumerate(text.split("\n"))
            if split_words(line)
        ]
        for text in texts
    ]
    positions_by_line = defaultdict(list)
    for doc_id, lines in enumerate(docs):
        for index, (_, line) in enumerate(lines):
            positions_by_line[line].append((doc_id, index))
    deleted = set()
    for positions in positions_by_line.values():
        for (earlier_id, i), (later_id, j) in combinations(positions, 2):
            deleted.add((later_id, docs[later_id][j][0]))
            run = []
            for (_, original), (line_no, line) in zip(
                docs[earlier_id][i:], docs[later_id][j:]
            ):
                if line != original:
                    break
                run.append((line_no, line))
            if (
                len(run) >= min_lines
                or sum(len(split_words(line)) for _, line in run) >= min_words
            ):
                deleted |= {
                    (later_id, line_no) for line_no in range(run[0][0], run[-1][0] + 1)
                }
    return [
        "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in deleted
        )
        for doc_id, text in enumerate(texts)
    ]


def remove_repeated_bytes(
    texts: list[str | None], width: int
) -> list[tuple[int, bytes]]:
    """Remove repeated byte windows and return (removed span count, remaining bytes) per text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + width] for data in encoded for i in range(len(data) - width + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                removal_mask[i : i + width] = b"\1" * width
        span_count = sum(is_removed for is_removed, _ in groupby(removal_mask))
        results.append(
            (
                span_count,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def count_shingles(text: str | None, width: int = 5) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def cluster_near_duplicates(
    texts: list[str | None], threshold: float = 0.8, width: int = 5
) -> list[int]:
    """Label each text with the smallest index in its connected component of similar texts."""
    bags, cluster_ids = [count_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if not bags[i].keys().isdisjoint(bags[j]):
            if weighted_jaccard(bags[i], bags[j]) >= threshold:
                min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
    return cluster_ids


def find_high_confidence_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, pattern) in enumerate(HIGH_CONFIDENCE_PII_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]
    return [(kind, start, stop) for start, _, kind, stop in sorted(matches)]


def _is_valid(kind: str, value: str) -> bool:
    digits = [int(character) for character in value if character.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def allocate_sainte_lague(votes: list[int], seats: int) -> list[int]:
    """Allocate seats one at a time using the Sainte-Lague divisors 1, 3, 5 and so on."""
    allocation = [0] * len(votes)
    for _ in range(seats):
        allocation[
            max(
                range(len(votes)),
                key=lambda party: votes[party] / (2 * allocation[party] + 1),
            )
        ] += 1
    return allocation


def enumerate_segmentations(
    text: str, piece_ids: dict[str, int]
) -> Iterator[list[int]]:
    """Yield every segmentation of the text as SentencePiece IDs, with byte fallback."""
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        piece = text[:length].replace(" ", "▁")
        if piece in piece_ids or length == 1:
            fallback_ids = [piece_ids[f"<0x{byte:02X}>"] for byte in text[0].encode()]
            head = [piece_ids[piece]] if piece in piece_ids else fallback_ids
            yield from (
                head + rest
                for rest in enumerate_segmentations(text[length:], piece_ids)
            )
