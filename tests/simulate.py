"""Sequential reference models of the stream semantics, used to check the Spark operators.

They replay rows one micro-batch at a time in arrival order, exactly as a stream would see them,
so they are slow and only meant for the small inputs of the tests.
"""

from __future__ import annotations

import math
from collections import defaultdict


def watermarks(batches, rows):
    """batch -> greatest event_ms among rows of strictly earlier batches (None at first)."""
    by_batch = defaultdict(list)
    for r in rows:
        by_batch[r["batch"]].append(r["event_ms"])
    out, cur = {}, None
    for b in sorted(set(batches)):
        out[b] = cur
        if by_batch.get(b):
            m = max(by_batch[b])
            cur = m if cur is None else max(cur, m)
    return out


def early_late_panes(batches, rows, size_ms, lateness_ms, early=10, late=20):
    """rows: dicts with batch, seq, key, event_ms, score. Returns pane tuples
    (key, window_start_ms, pane_index, timing, total, emitted_batch)."""
    wm = watermarks(batches, rows)
    order = sorted(set(batches))
    final = order[-1] + 1
    wm[final] = math.inf
    order.append(final)
    rows_by_batch = defaultdict(list)
    for r in rows:
        rows_by_batch[r["batch"]].append(r)
    state = {}
    panes = []

    def emit(k, st, timing, b):
        panes.append((k[0], k[1], st["idx"], timing, st["sum"], b))
        st["idx"] += 1

    for b in order:
        w = wm[b]
        w_val = -math.inf if w is None else w
        # windows whose end the watermark reaches fire ON_TIME before this batch's rows
        for k, st in list(state.items()):
            end = k[1] + size_ms
            if not st["fired"] and w_val >= end:
                st["fired"] = True
                if st["n_on"] > 0:
                    emit(k, st, "ON_TIME", b)
        for r in sorted(rows_by_batch.get(b, []), key=lambda r: r["seq"]):
            start = r["event_ms"] - (r["event_ms"] % size_ms)
            end = start + size_ms
            k = (r["key"], start)
            if w_val >= end + lateness_ms:
                continue
            st = state.setdefault(k, {"n_on": 0, "n_late": 0, "since": 0, "sum": 0, "idx": 0,
                                      "fired": False, "expired": False})
            if st["expired"]:
                continue
            st["sum"] += r["score"]
            if w_val < end:
                st["n_on"] += 1
                if st["n_on"] % early == 0:
                    emit(k, st, "EARLY", b)
            else:
                if not st["fired"]:
                    st["fired"] = True
                st["n_late"] += 1
                st["since"] += 1
                if st["n_late"] % late == 0:
                    st["since"] = 0
                    emit(k, st, "LATE", b)
        for k, st in list(state.items()):
            end = k[1] + size_ms
            if not st["expired"] and w_val >= end + lateness_ms:
                st["expired"] = True
                if st["since"] > 0:
                    emit(k, st, "LATE", b)
                del state[k]
    return panes


def every_nth(rows, n):
    """rows: dicts with key, order, score. Pane tuples (key, pane_index, events, total, order)."""
    out, counts, sums = [], defaultdict(int), defaultdict(int)
    for r in sorted(rows, key=lambda r: r["order"]):
        counts[r["key"]] += 1
        sums[r["key"]] += r["score"]
        if counts[r["key"]] % n == 0:
            out.append((r["key"], counts[r["key"]] // n - 1, counts[r["key"]], sums[r["key"]], r["order"]))
    return out
