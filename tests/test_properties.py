"""Properties of the blocked scans and the as-of join against brute force.

Inputs are random, made up by Hypothesis; results must not depend on the
block size that splits a key's history over tasks.
"""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airtrace.operators.asof import asof_backward
from airtrace.operators.ordered import change_runs, neighbour_values, row_ordinal, time_block

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

events = st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.integers(0, 40),
                            st.sampled_from(["A", "B", None])), min_size=1, max_size=30)


def frame(spark, data):
    rows = [(i, k, t, ap) for i, (k, t, ap) in enumerate(data)]
    return spark.createDataFrame(rows, "rid long, k string, t long, ap string")


@SETTINGS
@given(data=events, block=st.integers(1, 50))
def test_blocked_scans_match_single_window(spark, data, block):
    df = frame(spark, data).withColumn("blk", time_block("t", block))
    order = ["t", "rid"]
    pdf = pd.DataFrame([(i, k, t, ap) for i, (k, t, ap) in enumerate(data)],
                       columns=["rid", "k", "t", "ap"]).sort_values(["k", "t", "rid"])
    want_prev, want_ord, want_run = {}, {}, {}
    for _, g in pdf.groupby("k"):
        prev, run = None, 0
        for n, r in enumerate(g.itertuples(), start=1):
            want_prev[r.rid] = prev
            want_ord[r.rid] = n
            if n == 1 or r.ap is None or prev is None or prev[1] is None or prev[1] != r.ap:
                run += 1
            want_run[r.rid] = run
            prev = (r.t, r.ap)
    got = neighbour_values(df, ["k"], "blk", order, ["t", "ap"], "prev").collect()
    assert {r.rid: (None if r.prev is None else (r.prev.t, r.prev.ap)) for r in got} == want_prev
    got = row_ordinal(df, ["k"], "blk", order, "n").collect()
    assert {r.rid: r.n for r in got} == want_ord
    got = change_runs(df, ["k"], "blk", order, "ap", "run").collect()
    assert {r.rid: r.run for r in got} == want_run


@SETTINGS
@given(left=events, right=events, block=st.integers(1, 50))
def test_asof_never_looks_ahead(spark, left, right, block):
    lhs = frame(spark, left).select("rid", "k", "t")
    rhs = frame(spark, right).withColumnRenamed("rid", "seq")
    got = asof_backward(lhs, rhs, ["k"], "t", "t", ["ap"], right_order=["seq"],
                        block_ms=block).collect()
    assert len(got) == len(left)
    for r in got:
        cands = [(t, seq, ap) for seq, (k, t, ap) in enumerate(right) if k == r.k and t <= r.t]
        want = max(cands)[2] if cands else None
        assert r.ap == want


polls = st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(0, 60)), min_size=1, max_size=40)


@SETTINGS
@given(data=polls, window=st.integers(0, 20), chunk=st.integers(1, 7))
def test_ttl_chunks_match_sequential_rule(spark, data, window, chunk):
    from airtrace.plans.ingest import ttl_decisions
    # Each id is sighted at some poll times; a poll's previous poll is the
    # time before it in the sorted set of all polls (none for the first).
    times = sorted({t for _, t in data})
    prev = {t: (times[i - 1] if i else None) for i, t in enumerate(times)}
    rows = [("s", "T", rid, t, prev[t]) for rid, t in set(data)]
    df = spark.createDataFrame(rows, "site string, record_type string, record_id long, "
                                     "poll_ts long, prev_poll_ts long")
    got = {(r.record_id, r.poll_ts): r.emitted
           for r in ttl_decisions(df, window_ms=window, chunk=chunk).collect()}
    want = {}
    for rid in {r for r, _ in data}:
        last = None
        for t in sorted({t for r, t in data if r == rid}):
            p = prev[t]
            emit = last is None or (p is not None and last < p - window)
            if emit:
                last = t
            want[(rid, t)] = emit
    assert got == want


# A detail block as a random tree: values and titled sub-blocks whose names
# repeat, so later entries replace earlier ones. Names and values are made up.
entry_names = st.sampled_from(["Mode", "Power", "Channel"])
words = st.sampled_from(["auto", "6", "max", "x y", "-70 dBm"])
detail_trees = st.recursive(
    st.lists(st.tuples(st.just("value"), entry_names, words), min_size=1, max_size=3),
    lambda inner: st.lists(st.one_of(st.tuples(st.just("value"), entry_names, words),
                                     st.tuples(st.just("block"), entry_names, inner)),
                           min_size=1, max_size=3),
    max_leaves=10)


def _render(entries, depth=0):
    lines = []
    for kind, name, body in entries:
        if kind == "value":
            lines.append("  " * depth + f"{name}........ {body}")
        else:
            lines.append("  " * depth + name)
            lines.extend(_render(body, depth + 1))
    return lines


def _assign(entries):
    """Apply the entries in order to a dict: the last write of a key wins."""
    m = {}
    for kind, name, body in entries:
        m[name] = body if kind == "value" else _assign(body)
    return m


def _leaves(m, path=()):
    out = {}
    for k, v in m.items():
        if isinstance(v, dict):
            out.update(_leaves(v, path + (k,)))
        else:
            out[(path, k)] = v
    return out


@SETTINGS
@given(tree=detail_trees)
def test_detail_blocks_match_ordered_assignment(spark, tree):
    from airtrace.plans.commands import capture_lines, detail_items
    text = "\n".join(["show client detail 02:00:00:00:00:01", *_render(tree)])
    caps = spark.createDataFrame(
        [(1, "wlc", 1, "show client detail 02:00:00:00:00:01", text, None)],
        "capture_id long, controller string, cycle long, command string, output string, "
        "error string")
    got = {(tuple(r.path), r.name): r.value for r in detail_items(capture_lines(caps)).collect()}
    assert got == _leaves(_assign(tree))
