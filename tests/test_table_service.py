"""The replayed table service against a plain dictionary of tables that takes one request at a time."""

from __future__ import annotations

import json
import random
from collections import Counter

from quarry.operators.tables import Replay


def made_up_requests(seed: int):
    """Invented requests: valid ones, unknown tables, unknown columns and bodies that are no records."""
    rng = random.Random(seed)
    columns = {"a": ["x", "y"], "b": ["x"], "é": ["y", "z"]}
    for n in range(300):
        table = rng.choice(["a", "a", "a", "b", "é", "never created"])
        method = rng.choice(["POST", "PUT", "PUT", "PUT", "GET"]) if n % 12 else "DELETE"
        body = None
        if method == "POST":
            body = rng.choice([json.dumps({"columns": columns.get(table)}), "{}", "[1", None])
        elif method == "PUT":
            names = [*columns.get(table, ["x"]), *(["unknown"] if rng.random() < 0.1 else [])]
            records = [{c: rng.choice([1.5, -2.0, None]) for c in names if rng.random() < 0.8} for _ in range(rng.randrange(4))]
            body = rng.choice([json.dumps(records)] * 8 + ["", "nonsense", None])
        yield n, method, table, body


def replay(requests):
    """(final rows, rows read, drops, outcomes) of the requests taken in order."""
    tables, read, drops, outcomes = {}, Counter(), Counter(), {}
    for n, method, name, body in requests:
        table = tables.get(name)
        try:
            sent = json.loads(body or "null")
        except ValueError:
            sent = None
        ok = table is not None
        if method == "POST":
            names = sent.get("columns") if isinstance(sent, dict) else None
            ok = names is not None
            if ok and table is None:
                tables[name] = (names, [])
        elif method == "PUT":
            ok = ok and isinstance(sent, list) and all(set(r) <= set(table[0]) for r in sent)
            if ok:
                table[1].extend(sent)
        elif method == "GET" and ok:
            read.update((n, i, c, r.get(c)) for i, r in enumerate(table[1]) for c in table[0])
        elif method == "DELETE":
            drops[n, name, ok, len(table[1]) if ok else 0] += 1
            tables.pop(name, None)
        outcomes[n] = ok
    final = Counter((t, i + 1, c, r.get(c)) for t, (names, rows) in tables.items() for i, r in enumerate(rows) for c in names)
    return final, read, drops, outcomes


def test_replay_equals_one_request_at_a_time(spark):
    requests = list(made_up_requests(5))
    final, read, drops, outcomes = replay(requests)
    assert final and read and len(set(outcomes.values())) == 2
    got = Replay(spark.createDataFrame(requests, "request_id BIGINT, method STRING, table_name STRING, body STRING"))

    def rows(df):
        return Counter(map(tuple, df.collect()))

    assert rows(got.final_rows()) == final
    assert rows(got.reads()) == read
    assert rows(got.drops()) == drops
    assert {r.request_id: r.ok for r in got.outcomes().collect()} == outcomes
