"""Brute-force reference implementations of the corpus operators: slow but easy to verify."""

import os
import re
import struct
from functools import cache

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest


@cache
def _tokenizer(file):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def encode_text(text, file="byte_bpe_50k.json"):
    return _tokenizer(file).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def simhash(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    num_shingles = max(1, len(words) - shingle_size + 1) if words else 0
    shingles = [
        " ".join(words[start : start + shingle_size]) for start in range(num_shingles)
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) & (1 << 64) - 1).bit_count()


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def has_matching_window(text, item, window_size=13, max_substitutions=2, min_words=8):
    """Return whether any alignment of the text and benchmark item has a window with enough matching words."""
    text_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    for shift in range(-len(item_words), len(text_words)):
        matches = [
            0 <= shift + i < len(text_words) and text_words[shift + i] == word
            for i, word in enumerate(item_words)
        ]
        max_matches = max(
            sum(matches[start : start + window_size])
            for start in range(len(item_words) + 1)
        )
        if len(item_words) >= min_words and max_matches >= min(
            len(item_words), window_size - max_substitutions
        ):
            return True
    return False
