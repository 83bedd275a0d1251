"""Suffix arrays and common prefixes against sorting all suffixes."""

import random

import numpy as np

from pricelens.llm.suffixes import common_prefixes, suffix_array


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(1)
    texts = ["", "a", "aa", "aaaa", "ab", "ba", "banana", "mississippi", "a" * 300, "ab" * 200, "abc" * 50 + "abd" * 50]
    texts += ["".join(rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(1, 300))) for _ in range(300)]
    for t in texts:
        data = np.frombuffer(t.encode(), np.uint8)
        order = suffix_array(data)
        want = sorted(range(len(t)), key=lambda i: t[i:])
        assert order.tolist() == want, t
        assert order.dtype == np.int32  # half the memory and much of the time of long numbers
        before, length = common_prefixes(data, order, 1000)
        for a, b in zip(want, want[1:]):
            n = 0
            while max(a, b) + n < len(t) and t[a + n] == t[b + n]:
                n += 1
            assert (before[b], length[b]) == (a, n), (t, a, b)
