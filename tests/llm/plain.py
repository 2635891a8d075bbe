"""Brute-force reference implementations of the corpus operators."""

import hashlib
import os
import re
from collections import defaultdict
from functools import cache

import tokenizers
import xxhash


@cache
def library(name):
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def tokenize(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def contamination(text, items, window=13):
    """Return the positions of contaminated words and the ids of the matching benchmark items."""
    text_words = words(text)
    hit_positions = set()
    matched_ids = set()
    ngram_spans = defaultdict(list)
    for size in {min(window, len(words(item))) for _, item in items} - {0}:
        for start in range(len(text_words) - size + 1):
            ngram_spans[tuple(text_words[start : start + size])].append(
                range(start, start + size)
            )
    for item_id, item in items:
        item_words = words(item)
        for start in range(max(len(item_words) - window, 0) + 1):
            for span in ngram_spans.get(tuple(item_words[start : start + window]), ()):
                hit_positions.update(span)
                matched_ids.add(item_id)
    return hit_positions, sorted(map(str, matched_ids - {None}))


def compute_simhash(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (
        sum(hash_value >> bit & 1 for hash_value in hashes) for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def find_connected_components(fingerprints, radius=3):
    """Map each id to its component's smallest id, linking fingerprints within a Hamming radius."""
    components = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in components else [root_id]
        components.setdefault(root_id, root_id)
        while stack:
            current = fingerprints[stack.pop()]
            for other_id, value in fingerprints.items():
                if (
                    other_id not in components
                    and ((value ^ current) % 2**64).bit_count() <= radius
                ):
                    components[other_id] = root_id
                    stack.append(other_id)
    return components


def deduplicate_lines(rows):
    """Return the lines left in each (id, text) row after cross-document deduplication."""

    def dedup_key(line):
        return lowercase_ascii(line).strip(" \t\n\x0b\x0c\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[dedup_key(line)] |= {doc_id} - {None}
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    return [
        [
            line
            for line in (text or "").split("\n")
            if canonical_ids.get(dedup_key(line), doc_id) == doc_id
        ]
        for doc_id, text in rows
    ]


def find_nearest_neighbours(vectors, queries, k):
    """Yield rows for each query's top `k` (id, weights) vectors, with scores clamped to int64."""
    for query_id, query in queries:
        scored = [
            (
                max(
                    min(sum(a * b for a, b in zip(query, weights)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, weights in vectors
            if vec_id != query_id
        ]
        top_k = sorted(scored, key=lambda pair: (-pair[0], pair[1]))[:k]
        for rank, (score, vec_id) in enumerate(top_k, 1):
            yield {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}


def find_repeated_word_positions(rows, window, other_documents_only=False):
    """Map each id to the byte spans of its words in `window`-word passages that occur earlier."""
    first_occurrences = {}
    repeated_spans = defaultdict(set)
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        spans = [match.span() for match in re.finditer(rb"\S+", data)]
        for start in range(len(spans) - window + 1):
            passage = data[spans[start][0] : spans[start + window - 1][1]]
            occurrence = doc_id, 0 if other_documents_only else start
            if first_occurrences.setdefault(passage, occurrence) != occurrence:
                repeated_spans[doc_id].update(spans[start : start + window])
    return repeated_spans
