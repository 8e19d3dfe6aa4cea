"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from tests.support import edit_distance

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def build_shingles(text, shingle_size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def near_duplicate_groups(texts, shingle_size, threshold_pct=80):
    """Group `texts` (keyed by doc ID) into connected components by all-pairs Jaccard similarity.

    Return sorted (doc ID, shingle count, smallest doc ID in the component, is kept) tuples.
    """
    shingles = {
        doc_id: build_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        is_similar = overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        )
        if is_similar and groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def measure_contamination(texts, items, ngram_size=10):
    """Map each doc ID to (word count, count of words covered by a benchmark n-gram, matched item IDs)."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    result = {}
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= ngram_index[ngram]
        result[doc_id] = (len(words), len(matched_positions), matched_item_ids)
    return result


def weighted_jaccard(left, right):
    left_counts = Counter(tokenize_words(left))
    right_counts = Counter(tokenize_words(right))
    return (
        (left_counts & right_counts).total() / (left_counts | right_counts).total()
        if left_counts or right_counts
        else 1.0
    )


def remove_near_duplicate_lines(texts, max_edits, min_tokens, tokenize=str.split):
    """Deduplicate lines across `texts` (keyed by doc ID) by comparing each line with every earlier line."""
    seen, result = [], {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        for line in (text or "").split("\n"):
            tokens = tokenize(line)
            is_duplicate = any(
                tokens == previous
                or min(len(tokens), len(previous)) >= min_tokens
                and abs(len(tokens) - len(previous)) <= max_edits
                and edit_distance(tokens, previous) <= max_edits
                for previous in seen
            )
            retained_lines += [] if is_duplicate else [line]
            seen += [tokens] if tokens else []
        result[doc_id] = None if text is None else "\n".join(retained_lines)
    return result


def find_secret_matches(text):
    """Return (kind, start, end) for each match of the three secret rules, ordered by start offset and then by rule."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    findings = [
        ("assign", *match.span())
        for match in re.finditer(
            assignment_pattern, text.translate(_ASCII_LOWERCASE_TABLE)
        )
        if len(match[2]) >= 6
    ]
    findings += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    findings += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(findings, key=lambda finding: finding[1])
