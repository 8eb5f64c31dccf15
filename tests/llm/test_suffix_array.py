import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tideline.llm.suffix_array import common_prefixes, repeated, suffix_array

texts = st.one_of(
    st.lists(st.integers(0, 2), max_size=60), st.lists(st.integers(0, 255), max_size=60),
    st.tuples(st.lists(st.integers(97, 99), min_size=1, max_size=7), st.integers(1, 9)).map(lambda x: x[0] * x[1]),
)


@settings(max_examples=600, deadline=None)
@given(texts)
def test_matches_plain_sorting(values):
    data, text = bytes(values), np.array(values, np.uint8)
    order = suffix_array(text)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    want = [0] * len(data)
    for a, b in zip(order, order[1:]):
        while max(a, b) + want[b] < len(data) and data[a + want[b]] == data[b + want[b]]:
            want[b] += 1
    assert common_prefixes(text, order).tolist() == want
    starts = [data[i : i + 3] for i in range(len(data) - 2)]
    assert repeated(text, 3).tolist() == [len(data) - i >= 3 and starts.count(data[i : i + 3]) > 1 for i in range(len(data))]
