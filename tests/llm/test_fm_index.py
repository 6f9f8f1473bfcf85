import numpy as np
import pytest

from barforge.llm.fm_index import FMIndex


@pytest.mark.parametrize("size, symbols", [(1, 1), (6, 1), (50, 3), (400, 4), (1500, 40)])
def test_search_finds_every_occurrence(size, symbols):
    length = min(size, 5)
    ids = np.append(np.random.default_rng(size).integers(1, symbols + 1, size), 0)
    index = FMIndex(ids, length)
    begins = np.arange(size - length + 1)
    matched, low, high = index.search(ids, begins, length)
    for begin, n, a, b in zip(begins, matched, low, high):
        for tried in range(1, length + 1):  # one more word in front until one place is left
            end = ids[begin + length - tried:begin + length]
            places = [i for i in range(size - tried + 1) if (ids[i:i + tried] == end).all()]
            if len(places) == 1:
                break
        assert n == tried and sorted(index.order[a:b]) == places
