import itertools

import pytest

from tablesmith.plans import invoices as inv
from tests.oracle import assert_same, duck

CASES = [
    ("late_arrival_report", inv.LATE_ARRIVAL_REPORT_SQL),
    ("customer_running_spend", inv.CUSTOMER_RUNNING_SPEND_SQL),
    ("daily_sales_rollup", inv.DAILY_SALES_ROLLUP_SQL),
    ("country_month_pivot", inv.COUNTRY_MONTH_PIVOT_SQL),
    ("top_items_by_quantity", inv.TOP_ITEMS_BY_QUANTITY_SQL),
    ("invoice_duplicate_report", inv.INVOICE_DUPLICATE_REPORT_SQL),
    ("sql_country_revenue", inv.SQL_COUNTRY_REVENUE_SQL),
    ("item_description_variants", inv.ITEM_DESCRIPTION_VARIANTS_SQL),
    ("customer_key_lookup", inv.CUSTOMER_KEY_LOOKUP_SQL),
    ("basket_item_lists", inv.BASKET_ITEM_LISTS_SQL),
    ("country_return_rates", inv.COUNTRY_RETURN_RATES_SQL),
    ("item_companions", inv.ITEM_COMPANIONS_SQL),
    ("return_purchase_match", inv.RETURN_PURCHASE_MATCH_SQL),
    ("invoice_running_ledger", inv.INVOICE_RUNNING_LEDGER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, sql):
    assert_same(getattr(inv, name)(spark, sf), sf, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(inv, name)(spark, odd), odd, sql)


def test_approx_customers_within_five_percent(spark, sf):
    got = {r.country: r for r in inv.approx_customers_by_country(spark, sf).collect()}
    want = duck(sf, inv.APPROX_CUSTOMERS_EXACT_SQL)
    assert len(got) == len(want)
    for row in want.itertuples():
        assert got[row.country].n_lines == row.n_lines
        assert abs(got[row.country].customers_approx - row.customers_approx) <= 0.05 * row.customers_approx


def test_approx_price_quantiles_rank_bound(spark, sf):
    got = inv.approx_price_quantiles(spark, sf).collect()
    prices = duck(sf, "SELECT country, unit_price FROM invoice_lines WHERE country IS NOT NULL AND unit_price IS NOT NULL")
    for r in got:
        vals = sorted(prices[prices.country == r.country].unit_price)
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            lo, hi = vals.index(v) + 1, n - vals[::-1].index(v)
            # the nearest integer rank may itself miss the bound in small groups
            bound = max(0.01 * n, min(abs(k - q * n) for k in range(1, n + 1))) + 1e-9
            assert min(abs(lo - q * n), abs(hi - q * n)) <= bound or lo <= q * n <= hi


def test_customer_sample_exact_and_repeatable(spark, sf):
    a = inv.customer_sample(spark, sf)
    rows = a.collect()
    pop = duck(sf, "SELECT customer_id, COUNT(*) AS n FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY 1")
    assert len(rows) == min(1000, len(pop))
    counts = dict(zip(pop.customer_id, pop.n))
    assert all(counts[r.customer_id] == r.n_lines for r in rows)
    again = inv.customer_sample(spark, sf).collect()
    assert sorted(rows) == sorted(again)


def _brute_itemsets(baskets, min_support):
    n = len(baskets)
    out = {}
    level = {frozenset([i]) for b in baskets for i in b}
    k = 1
    while level:
        counts = {s: sum(1 for b in baskets if s <= b) for s in level}
        keep = {s: c for s, c in counts.items() if c / n >= min_support}
        out.update(keep)
        k += 1
        items = sorted({i for s in keep for i in s})
        level = {a | b for a in keep for b in keep if len(a | b) == k}
    return out, n


def test_itemsets_and_rules_match_brute_force(spark, sf):
    baskets = [frozenset(r.items) for r in inv._all_baskets(spark, sf).collect()]
    want, n = _brute_itemsets(baskets, 0.02)
    got = {frozenset(r.items): r.n_baskets for r in inv.frequent_itemsets_all(spark, sf).collect()}
    assert got == want
    rules = {(tuple(r.antecedents), tuple(r.consequents)): r for r in inv.association_rules_all(spark, sf).collect()}
    expect = 0
    for s, c in want.items():
        for k in range(1, len(s)):
            for a in itertools.combinations(sorted(s), k):
                b = tuple(sorted(s - set(a)))
                conf = c / want[frozenset(a)]
                lift = conf / (want[frozenset(b)] / n)
                if lift >= 1:
                    expect += 1
                    r = rules[(a, b)]
                    assert r.confidence == pytest.approx(conf)
                    assert r.lift == pytest.approx(lift)
    assert expect == len(rules)


def test_country_rules_respect_thresholds(spark, sf):
    rows = inv.basket_rules_by_country(spark, sf).collect()
    assert rows
    for r in rows:
        supp, lift, conf = inv.SEGMENTS[r.country]
        assert r.support >= supp and r.lift >= lift and r.confidence >= conf


def test_quantity_matrix_matches_brute_force(spark, sf, tmp_path):
    inv.basket_quantity_matrix(spark, sf).write.parquet(str(tmp_path / "matrix"))
    got = spark.read.parquet(str(tmp_path / "matrix")).toPandas()
    want = duck(sf, """
        SELECT invoice_no, regexp_replace(description, '^\\s+|\\s+$', '', 'g') AS item, SUM(quantity) AS q
        FROM invoice_lines WHERE description IS NOT NULL AND NOT contains(invoice_no, 'C') GROUP BY ALL""")
    cells = {(r.invoice_no, i): q for r in got.itertuples() for i, q in zip(r.items, r.quantities)}
    assert cells == {(r.invoice_no, r.item): r.q for r in want.itertuples() if r.q != 0}
    assert set(got.invoice_no) == set(want.invoice_no)
    assert set(got.n_items) == {want.item.nunique()}


def test_customer_rfm(spark, odd):
    assert_same(inv.invoice_customer_rfm(spark, odd), odd, inv.INVOICE_CUSTOMER_RFM_SQL)


def test_days_between_invoices_ignore_the_time_of_day(spark, tmp_path):
    spark.sql("""SELECT id AS invoice_no, 'x' AS stock_code, 'X' AS description, 1L AS quantity, at AS invoice_date, 1.0D AS unit_price, 5L AS customer_id,
        'France' AS country, at AS loaded_at FROM VALUES ('1', timestamp_ntz'2023-01-02 18:00:00'), ('2', timestamp_ntz'2023-01-03 09:00:00'),
        ('3', timestamp_ntz'2023-01-03 23:00:00') AS t(id, at)""").write.parquet(str(tmp_path / "invoice_lines.parquet"))
    got = {r.invoice_no: r.prev_gap_days for r in inv.customer_running_spend(spark, str(tmp_path)).collect()}
    assert got == {"1": None, "2": 1, "3": 0}
