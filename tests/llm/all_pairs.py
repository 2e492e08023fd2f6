"""Brute-force reference for the Jaccard similarity join, comparing every pair of documents."""

import re
from collections import Counter
from itertools import combinations


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def cluster_by_brute_force(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    degrees = Counter()
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right) if 0.8 <= len(left) / len(right) <= 1.25 else 0
        if 5 * overlap >= 4 * (len(left) + len(right) - overlap):
            degrees.update((left_id, right_id))
            if clusters[left_id] is not clusters[right_id]:
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(ids), len(ids), degrees[doc_id], doc_id == min(ids))
        for doc_id, ids in sorted(clusters.items())
    ]
