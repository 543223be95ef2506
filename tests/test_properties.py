"""Randomized checks against plain-Python brute force on small generated
inputs, with repeats, ties and nulls."""

from collections import Counter, deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import graph, orders, pageviews

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

edges_st = st.lists(st.tuples(st.integers(1, 9), st.integers(1, 9)), min_size=0, max_size=25)


def _bfs(edges, start, max_hops):
    adj = {}
    for s, d in set(edges):
        adj.setdefault(s, set()).add(d)
    dist = {start: 0}
    queue = deque([start])
    while queue:
        u = queue.popleft()
        if dist[u] == max_hops:
            continue
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist, adj


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(edges=edges_st, start=st.integers(1, 9), dest=st.integers(1, 9), max_hops=st.integers(1, 4))
def test_bfs_and_shortest_path_equal_brute_force(spark, edges, start, dest, max_hops):
    dist, adj = _bfs(edges, start, max_hops)
    want = {(start, None, 0)}
    for v, d in dist.items():
        for u, targets in adj.items():
            if d > 0 and v in targets and dist.get(u) == d - 1:
                want.add((v, u, d))
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {tuple(r) for r in graph.bfs_distances(df, start, max_hops).collect()}
    assert got == want
    path = [r.node for r in graph.shortest_path(df, start, dest, max_hops).orderBy("step").collect()]
    if dest not in dist:
        assert path == []
    else:
        best = [start]
        # Smallest path: all shortest paths from start, compared as sequences.
        paths = [[start]]
        for _ in range(dist[dest]):
            paths = [p + [v] for p in paths for v in sorted(adj.get(p[-1], ())) if dist.get(v) == len(p)]
        best = min(p for p in paths if p[-1] == dest)
        assert path == best


change_st = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["U", "D"]), st.integers(1, 6), st.integers(0, 99)), max_size=12
)


@SETTINGS
@given(base_keys=st.sets(st.integers(1, 6)), changes=change_st)
def test_upsert_equals_brute_force(spark, base_keys, changes):
    import datetime as dt
    from decimal import Decimal

    from quarry.sources.schemas import ORDER_SCHEMA

    def order(k, price):
        return (k, 1, "O", Decimal(price), dt.date(2024, 1, 1), "1", "c", 0, None)

    base = spark.createDataFrame([order(k, 1000 + k) for k in sorted(base_keys)], ORDER_SCHEMA)
    rows, seen = [], set()
    for seq, op, k, price in changes:
        if seq in seen:
            continue  # rows sharing a change_seq are copies of one change
        seen.add(seq)
        full = order(k, price) if op == "U" else (k,) + (None,) * 8
        rows.append((seq, op, dt.datetime(2025, 1, 1), *full))
        rows.append(rows[-1])
    feed = spark.createDataFrame(
        rows,
        "change_seq bigint, op string, changed_at timestamp, orderkey bigint, custkey bigint, orderstatus string, "
        "totalprice decimal(12,2), orderdate date, order_priority string, clerk string, ship_priority int, comment string",
    )
    want = {k: Decimal(1000 + k) for k in base_keys}
    for seq, op, _, k, _, _, price, *_ in sorted(rows):
        if op == "U":
            want[k] = price
        else:
            want.pop(k, None)
    for bound in (0, 100):
        got = {r.orderkey: r.totalprice for r in orders.order_upsert(base, feed, bound).collect()}
        assert got == want


page_st = st.lists(
    st.tuples(
        st.sampled_from(["pagecounts-20240101-000000.gz", "pagecounts-20240101-010001.gz"]),
        st.sampled_from(["en", "EN", "fr", "en.b"]),
        st.sampled_from(["A", "B", '"C', "Main_Page", "Special:X", "Spécial:Y"]),
        st.one_of(st.none(), st.integers(0, 5)),
    ),
    max_size=30,
)


@SETTINGS
@given(rows=page_st, k=st.integers(1, 3))
def test_top_k_per_hour_equals_brute_force(spark, rows, k):
    df = spark.createDataFrame([(*r, 1) for r in rows], "file_name string, language string, title string, views bigint, bytes bigint")
    kept = [
        (f[11:22], t, v)
        for f, lang, t, v in rows
        if lang == "en" and t != "Main_Page" and not t.startswith("Special:") and v is not None
    ]
    want = Counter()
    for h, t, v in kept:
        rank = 1 + sum(1 for h2, _, v2 in kept if h2 == h and v2 > v)
        if rank <= k:
            want[(h, t, v, rank)] += 1
    got = Counter(tuple(r) for r in pageviews.hourly_top_pages_k(df, k).collect())
    assert got == want


version_st = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.integers(1, 3),
        st.one_of(st.none(), st.integers(-2, 2)),
        st.sampled_from(["x", "y", None]),
    ),
    min_size=1,
    max_size=15,
)


@SETTINGS
@given(rows=version_st)
def test_latest_versions_pick_a_newest_row_per_id(spark, rows):
    from pyspark.sql import Row

    from quarry.operators import comments
    from quarry.sources.schemas import COMMENT_SCHEMA

    blank = {f.name: None for f in COMMENT_SCHEMA.fields}
    data = [Row(**(blank | {"id": i, "retrieved_on": r, "score": s, "body": b})) for i, r, s, b in rows]
    df = spark.createDataFrame(data * 2, COMMENT_SCHEMA)
    got = {r.id: (r.retrieved_on, r.score, r.body) for r in comments.latest_versions(df).collect()}
    assert set(got) == {i for i, _, _, _ in rows}
    for i, (r, s, b) in got.items():
        mine = [(rr, ss, bb) for ii, rr, ss, bb in rows if ii == i]
        best_r = max(rr for rr, _, _ in mine)
        scores = [ss for rr, ss, _ in mine if rr == best_r]
        best_s = max((x for x in scores if x is not None), default=None)
        assert r == best_r and s == best_s
        assert (r, s, b) in mine


obs_st = st.lists(
    st.tuples(
        st.sampled_from(["S1", "S2", "S3"]),
        st.sampled_from(["d1", "d2"]),
        st.sampled_from(["TMAX", "TMIN", "PRCP"]),
        st.integers(-50, 50),
        st.sampled_from([None, None, None, "X"]),
    ),
    max_size=25,
)


@SETTINGS
@given(rows=obs_st)
def test_daily_range_leaders_equal_brute_force(spark, rows):
    from quarry.operators import weather
    from quarry.sources.schemas import OBSERVATION_SCHEMA

    df = spark.createDataFrame([(s, d, o, v, None, q, None, None) for s, d, o, v, q in rows], OBSERVATION_SCHEMA)
    kept = [(s, d, o, v) for s, d, o, v, q in rows if q is None]
    pairs = [
        (d, s, hi - lo)
        for s, d, o, hi in kept
        if o == "TMAX"
        for s2, d2, o2, lo in kept
        if o2 == "TMIN" and (s2, d2) == (s, d)
    ]
    best = {}
    for d, _, diff in pairs:
        best[d] = max(best.get(d, diff), diff)
    want = Counter((d, s, diff / 10) for d, s, diff in pairs if diff == best[d])
    assert Counter(tuple(r) for r in weather.daily_max_range(df).collect()) == want
    assert Counter(tuple(r) for r in weather.daily_max_range_sql(spark, df).collect()) == want


token_st = st.sampled_from(["1", "2", "17", "+3", "-4", "x", "1.5", "", " ", "\t", "  "])
line_st = st.one_of(
    st.builds(lambda s, ts: s + ":" + "".join(ts), st.sampled_from(["1", "22", " 3", "a", "", "+5"]), st.lists(token_st, max_size=6)),
    st.sampled_from(["", "no colon", "7", "::"]),
)


@SETTINGS
@given(lines=st.lists(line_st, max_size=12))
def test_adjacency_edges_equal_python_parse(spark, lines):
    import re

    def node(t):
        return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None

    want = Counter()
    for line in lines:
        if ":" not in line:
            continue
        head, rest = line.split(":", 1)
        src = node(head)
        if src is None:
            continue
        for tok in re.split(r"[ \t]+", rest):
            dst = node(tok)
            if dst is not None:
                want[(src, dst)] += 1
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert Counter(tuple(r) for r in graph.adjacency_edges(df).collect()) == want


value_st = st.lists(
    st.sampled_from(["1 2", "0 1", "2 5", "-1.5 2e1", "NaN 1", "1,5 2", "3", "", "4 5 6", " 1 2", "1  2", "7 -0"]),
    max_size=12,
)


@SETTINGS
@given(values=value_st)
def test_decoded_points_equal_python_parse(spark, values):
    import re

    from quarry.sources.schemas import MESSAGE_SCHEMA
    from quarry.streaming.regression import decode_points

    number = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
    want = Counter()
    for v in values:
        f = v.split(" ")
        if len(f) >= 2 and number.fullmatch(f[0]) and number.fullmatch(f[1]):
            want[(float(f[0]), float(f[1]))] += 1
    df = spark.createDataFrame([(0, i, None, None, v.encode()) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    assert Counter(tuple(r) for r in decode_points(df).collect()) == want


@SETTINGS
@given(hosts=st.lists(st.tuples(st.integers(1, 50), st.integers(0, 10**12)), max_size=10))
def test_moments_and_correlation_equal_exact_arithmetic(spark, hosts):
    import math

    from quarry.operators import logs

    df = spark.createDataFrame([(f"h{i}", x, y) for i, (x, y) in enumerate(hosts)], "host string, requests bigint, total_bytes bigint")
    m = logs.moments(df).collect()[0]
    n = len(hosts)
    sx, sy = sum(x for x, _ in hosts), sum(y for _, y in hosts)
    sx2, sy2 = sum(x * x for x, _ in hosts), sum(y * y for _, y in hosts)
    sxy = sum(x * y for x, y in hosts)
    if n == 0:
        assert tuple(m) == (0, None, None, None, None, None)
    else:
        assert (m.n, m.x, int(m.x2), m.y, int(m.y2), int(m.xy)) == (n, sx, sx2, sy, sy2, sxy)
    r = logs.correlation(df).collect()[0].r
    vx, vy = n * sx2 - sx * sx, n * sy2 - sy * sy
    if n < 2 or vx == 0 or vy == 0:
        assert r is None
    else:
        want = (n * sxy - sx * sy) / (math.sqrt(vx) * math.sqrt(vy))
        assert abs(r - max(-1.0, min(1.0, want))) <= 1e-9
        assert -1.0 <= r <= 1.0
