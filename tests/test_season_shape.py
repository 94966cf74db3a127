"""Season dashboards against plain SQL, and the payload shape profile against a brute-force walk."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from touchline.plans import feeds as FD


def _kind(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def brute_force_shape(rows):
    acc = defaultdict(lambda: [0, [], set()])
    for endpoint, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        for key, val in doc.items():
            k = (endpoint, key, _kind(val))
            a = acc[k]
            a[0] += 1
            if isinstance(val, list):
                a[1].append(len(val))
                for e in val:
                    if isinstance(e, dict):
                        a[2].update(e.keys())
            elif isinstance(val, dict):
                a[2].update(val.keys())
    return {k: (n, (sum(ls) / len(ls)) if ls else None, sorted(ck)) for k, (n, ls, ck) in acc.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_shape_profile_matches_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {(r.endpoint, r.key, r.kind): (r.payloads, r.avg_length, list(r.child_keys))
           for r in FD.feed_shape_profile(spark, base).collect()}
    raw = spark.read.parquet(f"{base}/feed_payloads.parquet").select("endpoint", "body").collect()
    want = brute_force_shape([(r.endpoint, r.body) for r in raw])
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][2] == want[k][2], k
        assert (got[k][1] is None) == (want[k][1] is None)
        if want[k][1] is not None:
            assert abs(got[k][1] - want[k][1]) < 1e-9
