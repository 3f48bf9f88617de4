"""Pure Python reference implementations of the text operators, applied to one text at a time."""

import math
import re
import string
from collections import Counter

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def normalised_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def shingle_weights(text):
    words = normalised_words(text)
    counts = Counter(ngrams(words, 5) or [tuple(words) or text or ""])
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def weighted_jaccard(left, right):
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap and overlap / (sum(left.values()) + sum(right.values()) - overlap)
