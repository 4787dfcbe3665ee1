"""Brute-force reference implementations of the corpus queries over ``(doc_id, text)`` tuples.

They share no code with the library.
"""

import hashlib
import os
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(words: list[str], width: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(width))))


def secret_counts(docs: list[tuple]) -> list[tuple]:
    result = []
    for doc_id, text in docs:
        spans = sorted(
            (match.start(), pattern_idx, f"{kind}:{match.start()}:{match.end()}")
            for pattern_idx, (kind, pattern, group, min_length) in enumerate(
                SECRET_PATTERNS
            )
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        )
        counts = Counter(pattern_idx for _, pattern_idx, _ in spans)
        result.append(
            (
                doc_id,
                counts[0],
                counts[1],
                counts[2],
                sha256(",".join(span for _, _, span in spans)),
            )
        )
    return result


def quality_measures(docs: list[tuple]) -> list[tuple]:
    result = []
    for doc_id, text in docs:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        counts = Counter(windows := sliding_windows(words, 3))
        repeats = len(
            {
                i + offset
                for i, window in enumerate(windows)
                if counts[window] > 1
                for offset in range(3)
            }
        )
        symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(words) < 50 or 100 * repeats > 50 * len(words)
        result.append(
            (
                doc_id,
                len(words),
                sum(map(len, words)),
                symbols,
                len(lines) - len({*lines}),
                repeats,
                failed,
            )
        )
    return result


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_digests(docs: list[tuple]) -> list[tuple]:
    result = []
    for doc_id, text in docs:
        ids = tokenizer().encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer().decode(ids, skip_special_tokens=False)
        result.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    return result


def remove_repeated_windows(
    docs: list[tuple], width: int = 20
) -> dict[tuple, list[str]]:
    """Map each document to the words that remain after removing duplicate windows.

    Distinct texts with the same ID must not share a window.
    """
    seen, remaining = set(), {}
    for doc in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)):
        words, removed_positions = split_words(doc[1]), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        remaining[doc] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return remaining


def removal_digests(docs: list[tuple]) -> list[tuple]:
    remaining = remove_repeated_windows(docs)
    word_counts = [len(split_words(text)) for _, text in docs]
    return [
        (doc[0], n, n - len(remaining[doc]), sha256(" ".join(remaining[doc])))
        for doc, n in zip(docs, word_counts)
    ]


def contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    inverted_index = defaultdict(set)
    for item_id, text in items:
        for window in sliding_windows(tokenize(text), min(13, len(tokenize(text)))):
            inverted_index[window].add(item_id)
    widths, result = set(map(len, inverted_index)), []
    for doc_id, text in docs:
        words = tokenize(text)
        hits = set()
        item_ids = set()
        for width in widths:
            for start, window in enumerate(sliding_windows(words, width)):
                if window in inverted_index:
                    hits.update(range(start, start + width))
                    item_ids |= inverted_index[window] - {None}
        digest = sha256(",".join(sorted(map(str, item_ids))))
        result.append(
            (
                doc_id,
                len(words),
                len(hits),
                len(item_ids),
                digest,
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return result


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(sliding_windows(words, min(width, len(words))))


def find_similar_pairs(
    sets: list[frozenset], percent: int = 75
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair of sets that meets the threshold, keyed by their indexes."""
    inverted_index = defaultdict(list)
    for index, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(index)
    overlaps = Counter(
        pair for indexes in inverted_index.values() for pair in combinations(indexes, 2)
    )
    unions = {
        (left, right): len(sets[left]) + len(sets[right]) - size
        for (left, right), size in overlaps.items()
    }
    return {
        pair: size / unions[pair]
        for pair, size in overlaps.items()
        if 100 * size >= percent * unions[pair]
    }


def components(docs: list[tuple], width: int = 5, percent: int = 75) -> list[tuple]:
    shingle_sets = [shingle_set(text, width) for _, text in docs]
    groups = [{index} for index in range(len(docs))]
    for left, right in find_similar_pairs(shingle_sets, percent):
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            for index in merged:
                groups[index] = merged
    return [
        (
            doc_id,
            len(shingles),
            min({docs[index][0] for index in group} - {None}, default=None),
        )
        for (doc_id, _), shingles, group in zip(docs, shingle_sets, groups)
    ]
