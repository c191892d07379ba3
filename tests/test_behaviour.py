"""Price history, web visits, customer reach, purchase patterns, level shifts and identities against plain versions."""

import datetime as dt
import itertools
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillpoint.operators.identities import customer_identities
from tillpoint.operators.level_shifts import best_cuts, sales_level_shifts
from tillpoint.operators.price_history import previous_sale_prices
from tillpoint.operators.purchase_patterns import next_purchase_patterns
from tillpoint.operators.store import store_lines
from tillpoint.operators.visits import web_visits
from tillpoint.plans.customer_reach import CustomerReach
from tillpoint.sources.tables import read_order_lines, read_table

TABLES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=TABLES)
def store(spark, request):
    """Store lines of one set of tables, as a DataFrame and as rows."""
    lines = store_lines(read_order_lines(spark, data_dir(request.param))).cache()
    yield lines, lines.collect()
    lines.unpersist()


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_previous_price_is_the_latest_of_an_earlier_day(store):
    lines, rows = store

    def price(row):
        usable = row.discount is not None and row.discount < 1
        return abs(row.sales) / row.quantity / (1 - row.discount) if usable else None

    sold = defaultdict(list)
    for row in rows:
        if price(row) is not None:
            sold[row.product_id, row.product_name].append((row.order_date, row.row_id, price(row)))
    found = {row.row_id: row for row in previous_sale_prices(lines).collect()}
    assert len(found) == len(rows)
    for row in rows:
        before = max((s for s in sold[row.product_id, row.product_name] if s[0] < row.order_date), default=(None,) * 3)
        got = found[row.row_id]
        assert (got.product_id, got.order_date, got.previous_date) == (row.product_id, row.order_date, before[0])
        assert close(got.price, price(row)) and close(got.previous_price, before[2])
        known = got.price is not None and before[2]
        assert close(got.price_ratio, got.price / before[2] if known else None)


def test_visits_are_runs_of_events_without_a_long_pause(spark):
    events = read_table(spark, data_dir("odd"), "events")
    start = dt.datetime(2024, 1, 4, 23, 45)
    # Made-up user: a pause of exactly half an hour over midnight, a longer one by a microsecond, and equal times.
    steps = [0, 30 * 60, 60 * 60 + 1e-6, 60 * 60 + 1e-6, 3 * 3600]
    own = [(at, start + dt.timedelta(seconds=step), -1, None if at == 3 else f"e{at}", 0.0, "") for at, step in enumerate(steps)]
    events = events.union(spark.createDataFrame(own, events.schema))
    by_user = defaultdict(set)
    for row in events.collect():
        if row.user_id is not None and row.ts is not None:
            by_user[row.user_id].add(tuple(row))
    want = {}
    for user, rows in by_user.items():
        ordered = sorted(rows, key=lambda r: (r[1], r[0], r[3] is not None, r[3] or ""))
        visits = []
        for row in ordered:
            if not visits or row[1] - visits[-1][-1][1] > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(row)
        for number, visit in enumerate(visits, 1):
            want[user, number] = (visit[0][1], (visit[-1][1] - visit[0][1]).total_seconds(), [r[3] for r in visit])
    got = {(r.user_id, r.visit_no): (r.started_at, r.duration_seconds, r.path) for r in web_visits(events).collect()}
    assert got == want
    assert [got[-1, number][2] for number in (1, 2, 3)] == [["e0", "e1"], ["e2", None], ["e4"]]


def test_reach_is_near_the_exact_number_for_any_mix(spark, store, scratch_dir):
    lines, rows = store
    reach = CustomerReach(spark, os.path.join(scratch_dir, "reach"))
    reach.save(lines)
    want = defaultdict(list)
    for row in rows:
        values = (row.order_date.replace(day=1), row.region, row.category)
        for split in itertools.product([True, False], repeat=3):
            want[(*split, *(v if s else None for v, s in zip(values, split)))].append(row.customer_id)
    got = {tuple(row)[:6]: (row.lines, row.customers) for row in reach.breakdowns().collect()}
    assert got.keys() == want.keys()
    errors = []
    for key, customers in want.items():
        exact = len(set(customers))
        assert got[key][0] == len(customers)
        errors.append(max(abs(got[key][1] - exact) - 1, 0) / exact)
    assert max(errors) <= 0.1 and np.quantile(errors, 0.95) <= 0.05
    mix = reach.count(F.col("region").isin("East", "West") & (F.year("month") == 2024)).first()
    exact = {r.customer_id for r in rows if r.region in ("East", "West") and r.order_date.year == 2024}
    assert abs(mix.customers - len(exact)) <= 1 + 0.1 * len(exact)
    assert tuple(reach.count(F.lit(False)).first()) == (0, 0)


def test_patterns_are_followed_by_a_tenth_of_all_customers(store):
    lines, rows = store
    bought = defaultdict(lambda: defaultdict(set))
    for row in rows:
        if row.sub_category is not None:
            bought[row.customer_id][row.sub_category].add(row.order_date)
    items = sorted({item for own in bought.values() for item in own})

    def follows(own, pattern):
        day = dt.date.min
        for item in pattern:
            day = min((d for d in own.get(item, ()) if d > day), default=None)
            if day is None:
                return False
        return True

    counts = Counter()
    for size in (1, 2, 3):
        for pattern in itertools.product(items, repeat=size):
            # A beginning that too few follow can't have a frequent end.
            if size < 3 or counts[pattern[:2]] * 10 >= len(bought):
                counts[pattern] = sum(follows(own, pattern) for own in bought.values())
    want = {p: n for p, n in counts.items() if len(p) > 1 and n * 10 >= len(bought)}
    got = {tuple(row.pattern): row for row in next_purchase_patterns(lines).collect()}
    assert {pattern: row.customers for pattern, row in got.items()} == want
    for pattern, row in got.items():
        assert close(row.support, row.customers / len(bought))
        assert close(row.confidence, row.customers / counts[pattern[:-1]])


def least_cost(series):
    """The least cost of all ways to cut a series, and how many segments the shortest of these has."""
    months = len(series)
    price = 2 * math.log(months) * (np.diff(series) ** 2).mean() / 2
    best = []
    for size in range(months // 3):
        for cuts in itertools.combinations(range(3, months - 2), size):
            parts = np.split(series, cuts)
            if min(map(len, parts)) >= 3:
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(parts)
                best.append((round(cost, 9), len(parts), cuts))
    return min(best)


def test_cuts_have_the_least_cost():
    rng = np.random.default_rng(8)
    series = rng.normal(size=(40, 14)) * 3
    series[10:20, 5:] += 20
    series[20:30, 4:9] -= 30
    series[30:35] = 7.1
    cuts = best_cuts(series)
    assert cuts == [[0, *least_cost(row)[2]] for row in series]
    assert [0] in cuts and [0, 5] in cuts
    assert best_cuts(series[:2, :5]) == [[0], [0]]


def test_shifts_tell_the_levels_before_and_after(spark, store):
    months = [dt.date(2023 + at // 12, at % 12 + 1, 9) for at in range(20)]
    rows = [("p", day, 100.0 if at < 8 else 10.0) for at, day in enumerate(months)]
    rows += [("late", months[-1], 5.0), (None, months[3], 50.0)]
    made = spark.createDataFrame(rows, "product_id string, order_date date, sales float")
    found = {row.product_id: tuple(row)[1:] for row in sales_level_shifts(made).collect()}
    # Sales in the last month alone end in the shortest possible segment.
    assert found == {"p": (dt.date(2023, 9, 1), 100.0, 10.0), "late": (dt.date(2024, 6, 1), 0.0, pytest.approx(5 / 3))}
    assert sales_level_shifts(made.limit(0)).collect() == []
    found = sales_level_shifts(store[0])
    assert found.count() == found.select("product_id", "month").distinct().count()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


@pytest.mark.parametrize("folder", TABLES)
def test_accounts_of_one_person_share_an_id(spark, folder):
    accounts = read_table(spark, data_dir(folder), "customer_accounts")
    # Made-up accounts with a form's default date: short names, and errors of two and three edits.
    names = ["Ann", "A", "Zoë  Quill", "ZOE QUIL ", "Zoa Quik", "Bartholomew", "Bratholomew", "Bartolomeus", "Mo", "Jo"]
    made = [(10**9 + at, name, dt.date(1900, 1, 1), "00000", "none") for at, name in enumerate(names)]
    columns = ["account_id", "full_name", "birth_date", "postal_code", "email"]
    accounts = accounts.select(*columns).union(spark.createDataFrame(made, accounts.select(*columns).schema))
    rows = accounts.collect()
    person = {row.account_id: row.account_id for row in rows}

    def head(account):
        while person[account] != account:
            account = person[account]
        return account

    groups = defaultdict(list)
    for row in rows:
        email = (row.email or "").strip(" ").lower()
        if "@" in email:
            groups[email].append((row.account_id, ""))
        if row.birth_date is not None and row.postal_code is not None:
            groups[row.birth_date, row.postal_code].append((row.account_id, " ".join(row.full_name.lower().split(" ")).strip()))
    for own in groups.values():
        for (a, name), (b, other) in itertools.combinations(own, 2):
            if edits(" ".join(name.split()), " ".join(other.split())) <= 2:
                low, high = sorted((head(a), head(b)))
                person[high] = low
    sizes = Counter(head(account) for account in person)
    got = {row.account_id: (row.person_id, row.accounts) for row in customer_identities(accounts).collect()}
    assert got == {account: (head(account), sizes[head(account)]) for account in person}
    assert max(sizes.values()) > 1
