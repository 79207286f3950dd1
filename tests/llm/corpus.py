"""Synthetic texts for the corpus tests and pure-Python reference implementations of the operators."""

import random
import re
import string
from itertools import combinations

import pyarrow as pa

from tests.support import collect

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "12345 !?",
    "\x00\x01",
    "naïve café 東京 🙂 end",
    "same " * 3000,
    "a" * 50_000,
]


def generate_text(seed, n_words, syllables="ka lo mi ne su ta ri vo pe du"):
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def documents(spark, texts, **columns):
    """Build a three-partition DataFrame of the texts, with sequential ids from 0 unless ``doc_id`` is given."""
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    return spark.createDataFrame(table).repartition(3)


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in collect(df)}


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def near_duplicate_rows(texts_by_id, width, threshold_pct):
    """Compute the expected near-duplicate groups using all-pairs Jaccard similarity."""
    shingles = {
        doc_id: shingle_set(text, width) for doc_id, text in texts_by_id.items()
    }

    def is_similar(left, right):
        n_common = len(left & right)
        return n_common and 100 * n_common >= threshold_pct * (
            len(left) + len(right) - n_common
        )

    roots = reference_connected_components(
        shingles,
        [
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ],
    )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in roots.items()
    ]


def benchmark_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )
    )


def benchmark_hits(texts, items, width=13):
    """Yield the word count, matched word positions and matching benchmark item ids for each text."""
    ngram_index = {}
    for item_id, item_text in items:
        words = benchmark_words(item_text)
        for start in range(max(len(words) - width + 1, bool(words))):
            ngram_index.setdefault(words[start : start + width], set()).add(item_id)
    for words in map(benchmark_words, texts):
        hit_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(words), sorted(hit_positions), sorted(
            str(item_id) for item_id in matched_ids if item_id is not None
        )
