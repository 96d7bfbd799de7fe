from rivulet.plans import patterns
from tests.support import assert_same


def test_matches_reference_sql(spark, sf001):
    assert_same(patterns.pattern_matches(spark, sf001), patterns.PATTERN_MATCHES_SQL, sf001)


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, 1, id_, name, sub, vol) for i, (id_, name, sub, vol) in enumerate(rows, start=1)],
        "event_seq bigint, stream_id bigint, id int, name string, is_sub boolean, volume double")


def test_single_match(spark):
    # Ids 1..6; id 4 is a sub-event with volume 53; only id 5 is named wah.
    rows = [(1, "a", False, None), (2, "b", False, None), (3, "c", False, None),
            (4, "d", True, 53.0), (5, "wah", False, None), (6, "f", False, None)]
    out = patterns.pattern_matches_of(_events(spark, rows), block=2).collect()
    assert [(list(r.start_seqs), r.middle_seq, r.end_seq) for r in out] == [([3], 4, 5)]
    assert [tuple(e) for e in out[0].events] == [(3, "c", 0.0), (4, "d", 53.0), (5, "wah", 0.0)]


def test_overlapping_matches(spark):
    # Stage marks A - A A B - C C: starts at 1, 3, 4; middle 5; ends at 6 and 7, the first wins.
    rows = [(5, "x", False, None), (1, "y", False, None), (6, "z", False, None), (7, "q", False, None),
            (1, "m", True, 11.0), (1, "wah", False, None), (1, "wah", False, None)]
    out = patterns.pattern_matches_of(_events(spark, rows), block=3).collect()
    got = sorted((tuple(r.start_seqs), r.middle_seq, r.end_seq) for r in out)
    assert got == [((1, 3, 4), 5, 6), ((3, 4), 5, 6), ((4,), 5, 6)]


def _brute_force(rows):
    """All matches by direct search over one stream in order."""
    out = set()
    for m, (mid, name, sub, vol) in enumerate(rows):
        if not (sub and vol is not None and vol > 10) or m == 0:
            continue
        p = m - 1
        if rows[p][0] is None or rows[p][0] <= 2:
            continue
        ends = [e for e in range(m + 1, len(rows)) if rows[e][1] == "wah"]
        if not ends:
            continue
        starts = [s for s in range(0, p + 1) if rows[s][0] is not None and rows[s][0] > 2]
        for n in range(1, 4):
            if len(starts) >= n:
                out.add((tuple(s + 1 for s in starts[-n:]), m + 1, ends[0] + 1))
    return out


def test_random_streams_match_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    event = st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.sampled_from(["wah", "foo", None]),
                      st.booleans(), st.one_of(st.none(), st.sampled_from([5.0, 11.0, 20.0])))

    @settings(max_examples=8, deadline=None)
    @given(rows=st.lists(event, min_size=1, max_size=25), block=st.integers(1, 8))
    def check(rows, block):
        out = patterns.pattern_matches_of(_events(spark, rows), block=block).collect()
        got = {(tuple(r.start_seqs), r.middle_seq, r.end_seq) for r in out}
        assert got == _brute_force(rows)

    check()
