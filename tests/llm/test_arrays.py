"""Fingerprints of spans tell texts apart, regular ones too."""

import numpy as np

from tillroll.llm.arrays import Spans, Words


def regular(length):
    """Two texts of a and b in the order in which sums of powers are equal for both."""
    odd = [bin(i).count("1") % 2 for i in range(length)]
    return bytes(97 + x for x in odd), bytes(98 - x for x in odd)


def test_regular_texts_differ():
    for length in (8, 1024, 4096):
        text = b" ".join(regular(length))
        names = Words(np.frombuffer(text, np.uint8), np.array([0, len(text)])).name
        assert len(names) == 2 and names[0] != names[1]
        every = Spans.of_bytes(np.frombuffer(text, np.uint8)).every(length)
        assert every[0] != every[length + 1]


def test_spans_depend_on_their_own_bytes_only():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    spans = Spans.of_bytes(data)
    for length in (1, 3, 7, 8, 9, 12):
        start = np.arange(len(data) - length + 1)
        names = spans.span(start, start + length)
        assert (names == spans.every(length)).all()
        texts = [data[i : i + length].tobytes() for i in start]
        assert len(set(zip(texts, names.tolist()))) == len(set(texts)) == len(set(names.tolist()))
