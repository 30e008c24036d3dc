"""The word-list scoring rules in plain Python, to compare the Spark scorer with."""

import re


class WordScorer:
    def __init__(self, positive, negative):
        self.positive, self.negative = set(positive), set(negative)

    def __call__(self, texts):
        scored = []
        for text in texts:
            words = re.findall("[a-z]+", text[:512].lower())
            p = sum(w in self.positive for w in words)
            n = sum(w in self.negative for w in words)
            label = "POSITIVE" if p > n else "NEGATIVE" if p < n else "NEUTRAL"
            scored.append((label, (max(p, n) + 1) / (p + n + 2)))
        return scored
