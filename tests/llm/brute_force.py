"""Exact pure-Python reference implementations of the corpus operators, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def build_shingles(text, size=5):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    } - {()}


def near_duplicate_groups(docs, threshold_pct):
    sets = {doc["doc_id"]: build_shingles(doc["text"]) for doc in docs}
    inverted_index = defaultdict(list)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * (len(sets[a]) + len(sets[b]) - n)
    ]
    components = find_connected_components(sets, edges)
    return [
        {
            "doc_id": id_,
            "n_shingles": len(sets[id_]),
            "component_id": components[id_],
            "kept": components[id_] == id_,
        }
        for id_ in (doc["doc_id"] for doc in docs)
    ]


def remove_repeated_spans(docs, window_size):
    """Return the words remaining for each (doc_id, text) after removing repeated spans."""
    seen, words_by_doc = set(), {}
    for doc_id, text in sorted({(doc["doc_id"], doc["text"] or "") for doc in docs}):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(window)
        words_by_doc[doc_id, text] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return words_by_doc


def capped_targets(sizes, weights, epochs, scale=1):
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its epoch cap."""
    capped = set()
    while True:
        budget = scale * sum(sizes.values()) - sum(
            epochs * sizes[source] for source in capped
        )
        weight = sum(weights[source] for source in sizes if source not in capped) or 1
        targets = {
            name: (
                epochs * sizes[name]
                if name in capped
                else budget * weights[name] / weight
            )
            for name in sizes
        }
        over_cap = {
            source for source in sizes if targets[source] > epochs * sizes[source]
        }
        if not over_cap:
            return targets
        capped |= over_cap


def allocate_by_highest_quotient(votes, seats):
    """Allocate seats one at a time using the Sainte-Laguë (Webster) method."""
    allocation = dict.fromkeys(sorted(votes), 0)
    for _ in range(seats):
        allocation[
            max(
                allocation,
                key=lambda party: Fraction(votes[party], 2 * allocation[party] + 1),
            )
        ] += 1
    return allocation


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def find_pattern_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value):
        luhn_terms = (
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (*match.span(), pii_type)
        for pii_type, pattern, is_valid in patterns
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }
