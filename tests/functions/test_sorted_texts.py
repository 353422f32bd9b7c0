import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clusterframe.functions.sorted_texts import is_strictly_increasing, binary_search

TEXTS = st.lists(st.sampled_from([b"\x00", b"a", b"b", b"\xff"]), max_size=4).map(
    b"".join
)


@given(st.sets(TEXTS, min_size=1).map(sorted), st.lists(st.none() | TEXTS))
@settings(deadline=None)
def test_binary_search_matches_list_index(entries, keys):
    indices = binary_search(pa.array(entries), pa.array(keys, pa.binary()))
    assert indices.type == pa.int32()
    assert indices.to_pylist() == [
        entries.index(key) if key in entries else None for key in keys
    ]


@given(st.lists(TEXTS, min_size=1, max_size=4))
@settings(deadline=None)
def test_strictly_increasing_means_sorted_and_distinct(entries):
    assert is_strictly_increasing(pa.array(entries)) == (
        entries == sorted(set(entries))
    )
