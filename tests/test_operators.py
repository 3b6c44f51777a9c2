"""Properties of the reusable operators against direct Python computations."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transit_lakehouse.functions.payload import parse_trip_update, utf8_text
from transit_lakehouse.operators.components import connected_components
from transit_lakehouse.operators.latest import keep_first, newest_first
from transit_lakehouse.operators.sequence import with_max_before, with_previous
from transit_lakehouse.plans import bronze as bronze_plans
from transit_lakehouse.plans import silver as silver_plans
from transit_lakehouse.schemas import BRONZE_UPDATES
from transit_lakehouse.session import use_utc
from transit_lakehouse.streaming.silver import SilverSink, read_silver_stops

SETTINGS = settings(max_examples=8, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# (key, time, value) rows; key "hot" is drawn far more often than the others
ROWS = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
              st.integers(min_value=0, max_value=400),
              st.one_of(st.none(), st.integers(min_value=-50, max_value=50))),
    min_size=1, max_size=60)


def _frame(spark, rows):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, t long, i long, v long")


@SETTINGS
@given(rows=ROWS, width=st.sampled_from([1, 7, 50, 1000]))
def test_with_previous_matches_a_sorted_scan(spark, rows, width):
    df = _frame(spark, rows)
    got = {r.i: (r.prev_v, r.prev_i) for r in with_previous(
        df, ["k"], ["t", "i"], ["v", "i"], chunk=F.floor(F.col("t") / width)).collect()}
    want = {}
    by_key = {}
    for i, (k, t, v) in enumerate(rows):
        by_key.setdefault(k, []).append((t, i, v))
    for items in by_key.values():
        prev = (None, None)
        for t, i, v in sorted(items):
            want[i] = prev
            prev = (v, i)
    assert got == want


@SETTINGS
@given(rows=ROWS, width=st.sampled_from([1, 13, 1000]))
def test_with_max_before_matches_a_sorted_scan(spark, rows, width):
    df = _frame(spark, rows)
    got = {r.i: r.best for r in with_max_before(
        df, ["k"], ["t", "i"], "v", chunk=F.floor(F.col("t") / width), out="best").collect()}
    want = {}
    by_key = {}
    for i, (k, t, v) in enumerate(rows):
        by_key.setdefault(k, []).append((t, i, v))
    for items in by_key.values():
        best = None
        for t, i, v in sorted(items):
            want[i] = best
            if v is not None:
                best = v if best is None else max(best, v)
    assert got == want


@SETTINGS
@given(rows=ROWS)
def test_keep_first_is_an_arg_max_with_null_versions_last(spark, rows):
    df = _frame(spark, rows)
    got = {r.k: r.i for r in keep_first(df, ["k"], newest_first("v", "i")).collect()}
    want = {}
    for i, (k, t, v) in enumerate(rows):
        cur = want.get(k)
        rank = (v is not None, v if v is not None else 0, i)
        if cur is None or rank > cur[0]:
            want[k] = (rank, i)
    assert got == {k: i for k, (_, i) in want.items()}


@SETTINGS
@given(edges=st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40),
       extra=st.lists(st.integers(0, 40), max_size=5))
def test_components_match_union_find(spark, edges, extra):
    def names(n):
        return f"s{n:02d}"

    vertices = sorted({names(x) for e in edges for x in e} | {names(x) for x in extra})
    if not vertices:
        return
    v_df = spark.createDataFrame([(v,) for v in vertices], "id string")
    e_df = spark.createDataFrame([(names(a), names(b)) for a, b in edges], "u string, v string")
    got = {r.id: r.component for r in connected_components(v_df, e_df).collect()}
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(names(a)), find(names(b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {v: find(v) for v in vertices}


# --- properties of the silver upsert and the message codec ---------------------------

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
STOPS = st.lists(st.one_of(st.none(), st.tuples(
    st.sampled_from(["s1", "s2", "s2 ", None]), st.integers(-300, 300),
    st.one_of(st.none(), st.integers(0, 2_000_000_000)))), max_size=4)
UPDATES = st.lists(st.tuples(
    st.sampled_from(["t1", "t2", "", None]), st.sampled_from(["A", "07", "7", "", None]),
    st.one_of(st.none(), st.integers(0, 5)), STOPS), min_size=1, max_size=25)


@SETTINGS
@given(updates=UPDATES, n_batches=st.integers(1, 4), seed=st.integers(0, 1000))
def test_silver_upsert_ignores_batching_order_and_repeats(spark, updates, n_batches, seed):
    import random

    use_utc(spark)
    rows = [(seq, 0, T0, trip, route, ts, stops, None)
            for seq, (trip, route, ts, stops) in enumerate(updates)]
    rng = random.Random(seed)
    batches = [[] for _ in range(n_batches)]
    for row in rows:
        batches[rng.randrange(n_batches)].append(row)
    order = list(range(n_batches)) + [rng.randrange(n_batches)]  # one batch delivered twice
    rng.shuffle(order)
    path = os.path.join(tempfile.mkdtemp(prefix="run-prop-", dir="/tmp"), "silver")
    sink = SilverSink(path, None, grain="stop")
    for i, b in enumerate(order):
        if batches[b]:
            sink(spark.createDataFrame(batches[b], BRONZE_UPDATES), i)
    whole = silver_plans.silver_stops(spark.createDataFrame(rows, BRONZE_UPDATES))
    if not os.path.exists(path):
        assert whole.count() == 0
        return
    got = read_silver_stops(spark, path).select(*silver_plans.SILVER_STOP_COLUMNS)
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


@SETTINGS
@given(updates=st.lists(st.tuples(
    st.one_of(st.none(), st.text(max_size=12)), st.one_of(st.none(), st.text(max_size=4)),
    st.one_of(st.none(), st.integers(-2**62, 2**62)),
    st.one_of(st.none(), st.lists(st.one_of(st.none(), st.tuples(
        st.one_of(st.none(), st.text(max_size=6)), st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
        st.one_of(st.none(), st.integers(-2**62, 2**62)))), max_size=3))), min_size=1, max_size=10))
def test_encode_then_parse_returns_the_row(spark, updates):
    rows = [(seq, 0, T0, trip, route, ts, stops, None)
            for seq, (trip, route, ts, stops) in enumerate(updates)]
    df = spark.createDataFrame(rows, BRONZE_UPDATES)
    enc = bronze_plans.encode_messages(df)
    back = enc.select("seq", parse_trip_update(utf8_text("value")).alias("p")).select(
        "seq", "p.trip_id", "p.route_id", "p.timestamp", "p.stop_time_updates", "p.corrupt_record")
    assert back.where("corrupt_record IS NOT NULL").count() == 0
    want = df.select("seq", "trip_id", "route_id", "timestamp", "stop_time_updates")
    back = back.drop("corrupt_record")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_delay_forecast_is_scored_on_held_out_trips(spark, sf001):
    from transit_lakehouse.plans import forecast
    from transit_lakehouse.sources.tables import bronze_updates

    bronze = bronze_updates(spark, sf001)
    examples = forecast.forecast_examples(bronze)
    train, held = forecast.split_by_trip(examples)
    train_trips = {r.trip_id for r in train.select("trip_id").distinct().collect()}
    held_trips = {r.trip_id for r in held.select("trip_id").distinct().collect()}
    assert train_trips and held_trips and not (train_trips & held_trips)
    report = forecast.delay_forecast_report(bronze).collect()
    n = sum(r.n_heldout for r in report)
    assert n == held.count()
    mae_model = sum(r.mae_model_s * r.n_heldout for r in report) / n
    mae_naive = sum(r.mae_naive_s * r.n_heldout for r in report) / n
    # the delays carry little signal beyond "no further change": the model must
    # stay close to that forecast rather than chase individual trips
    assert mae_model <= 1.10 * mae_naive


def test_stop_network_stars_give_the_same_components_as_links(spark, odd):
    from transit_lakehouse.plans import network
    from transit_lakehouse.sources.tables import bronze_updates

    bronze = bronze_updates(spark, odd)
    ids = network.stop_ids(bronze)
    by_links = connected_components(ids, network.stop_links(bronze))
    by_stars = connected_components(ids, network.stop_stars(bronze))
    assert by_links.exceptAll(by_stars).count() == 0 and by_stars.exceptAll(by_links).count() == 0
