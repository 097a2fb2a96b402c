"""Invoice-line jobs: a web shop's invoice lines (the largest table), its daily sales, customers,
data-quality reports and market-basket mining.

The table is skewed: one wholesale customer holds about a tenth of all lines and one country
about two thirds. Aggregations combine map-side before shuffling; ordered per-customer
statistics use block-wise windows (``running_stats``) so the hot customer is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions import strip_ws
from tablesmith.operators import baskets as bk
from tablesmith.operators.asof import asof_join
from tablesmith.operators.ordering import exact_sample, top_k
from tablesmith.operators.stats import nearest_rank_quantiles
from tablesmith.operators.windows import running_stats
from tablesmith.session import run_dir
from tablesmith.sources import read_table

#: The jobs of this module, by name.
JOBS = (
    "invoice_customer_rfm",
    "late_arrival_report",
    "customer_running_spend",
    "approx_price_quantiles",
    "approx_customers_by_country",
    "customer_sample",
    "daily_sales_rollup",
    "country_month_pivot",
    "top_items_by_quantity",
    "invoice_duplicate_report",
    "sql_country_revenue",
    "item_description_variants",
    "customer_key_lookup",
    "basket_item_lists",
    "basket_quantity_matrix",
    "frequent_itemsets_all",
    "association_rules_all",
    "basket_rules_by_country",
    "strong_rule_item_quantities",
    "country_return_rates",
    "item_companions",
    "return_purchase_match",
    "invoice_running_ledger",
)



def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "invoice_lines")


def _micros(col: str):
    return F.unix_micros(F.col(col).cast("timestamp"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: lines, lines that arrived 24 hours or more after their invoice time, and
    the largest delay in hours."""
    lines = invoice_lines(spark, root)
    delay_h = (_micros("loaded_at") - _micros("invoice_date")) / F.lit(3_600_000_000.0)
    return lines.groupBy(F.to_date("loaded_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(delay_h >= 24.0).alias("n_late"),
        F.max(delay_h).alias("max_delay_hours"),
    )


def customer_running_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, invoice totals in time order with running total, running maximum,
    three-invoice rolling sum and calendar days since the previous invoice."""
    lines = invoice_lines(spark, root).where(F.col("customer_id").isNotNull())
    invoices = lines.groupBy("customer_id", "invoice_no").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("total"),
    ).withColumn("_day", F.to_date("invoice_date"))
    stats = running_stats(
        invoices, ["customer_id"], ["invoice_date", "invoice_no"], "_day", "total",
        rolling=3, lag_cols=["invoice_date"],
    )
    gap_days = F.datediff(F.to_date("invoice_date"), F.to_date("prev_invoice_date"))
    return stats.select(
        "customer_id", "invoice_no", "invoice_date", "total",
        F.col("running_sum").alias("running_total"),
        F.col("running_max"),
        F.col("rolling_sum").alias("roll3"),
        gap_days.alias("prev_gap_days"),
    )


def invoice_running_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All invoices of the shop as one sequence in time order, each with its place, the running total,
    smallest and largest total so far, and its total together with the one before."""
    invoices = invoice_lines(spark, root).groupBy("invoice_no").agg(
        F.min("invoice_date").alias("invoice_date"), F.sum(F.col("quantity") * F.col("unit_price")).alias("total"))
    ledger = running_stats(invoices, [], ["invoice_date", "invoice_no"], F.date_trunc("hour", "invoice_date"), "total", rolling=2)
    return ledger.select(
        "invoice_no", "invoice_date", "place", "total", F.col("running_sum").alias("running_total"), "running_min", "running_max",
        F.col("rolling_sum").alias("rolling2"), (F.col("total") + F.coalesce("prev_total", F.lit(0.0))).alias("rolling2_partial"))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of unit price per country, each a stored price.

    Prices have few distinct values, so lines are first counted per (country, price); the rank
    intervals of those distinct prices are then numbered in value ranges (a hot country spreads
    over many tasks) and each percentile is the price at the rank nearest ``q * n``. A sketch
    (``percentile_approx``) would return rank ``ceil(q * n)``, up to one rank off, which breaks
    a one-percent rank bound in countries with fewer than a hundred lines.
    """
    lines = invoice_lines(spark, root).where(F.col("country").isNotNull())
    return nearest_rank_quantiles(lines, "unit_price", [0.5, 0.9, 0.99], "country",
                                  ["p50", "p90", "p99"])


def approx_customers_by_country(spark: SparkSession, root: str, precision: int = 14) -> DataFrame:
    """Exact line count and HyperLogLog estimate of distinct customers per country."""
    lines = invoice_lines(spark, root).where(F.col("country").isNotNull())
    customers = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(precision)))
    return lines.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(customers, F.lit(0)).cast("double").alias("customers_approx"),
    )


def customer_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """Exactly ``min(n, customers)`` distinct customers chosen by a seeded hash of their id,
    with their line counts."""
    counts = (
        invoice_lines(spark, root)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    return exact_sample(counts, "customer_id", n, seed)


def daily_sales_rollup(spark: SparkSession, root: str, country: str = "United Kingdom") -> DataFrame:
    """Daily lines, invoices, units and revenue of one country; days without lines stay absent."""
    lines = invoice_lines(spark, root).where(F.col("country") == country)
    return lines.groupBy(F.to_date("invoice_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
    )


def country_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean quantity per line with countries as rows and calendar months m01..m12 as columns.

    The month values are given, so the pivot needs no pass to discover them.
    """
    lines = invoice_lines(spark, root).where(F.col("country").isNotNull())
    months = list(range(1, 13))
    wide = (
        lines.withColumn("m", F.month("invoice_date"))
        .groupBy("country")
        .pivot("m", months)
        .agg(F.avg("quantity"))
    )
    return wide.select("country", *[F.col(str(m)).alias(f"m{m:02d}") for m in months])


def top_items_by_quantity(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` stock codes with the largest net quantity (credits and adjustments included)."""
    net = invoice_lines(spark, root).groupBy("stock_code").agg(
        F.sum("quantity").alias("net_quantity")
    )
    top = top_k(net, [F.col("net_quantity").desc(), F.col("stock_code").asc()], k)
    return top.select("rank", "stock_code", "net_quantity")


def invoice_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after removing whole-row duplicates, and how many rows repeat."""
    lines = invoice_lines(spark, root)
    groups = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(
        F.sum("_c").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("_c") - F.count(F.lit(1))).cast("long").alias("n_repeats"),
        F.count_if(F.col("_c") > 1).alias("n_repeated_groups"),
    ).select(
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "n_distinct",
        F.coalesce("n_repeats", F.lit(0)).alias("n_repeats"), "n_repeated_groups",
    )


def item_companions(spark: SparkSession, root: str) -> DataFrame:
    """For every item of the catalogue, the ten items most often found in the same baskets."""
    lines = bk.clean_lines(invoice_lines(spark, root))
    return bk.companions(bk.build_baskets(lines, ["invoice_no"], exclude=["POSTAGE", "DOTCOM POSTAGE"]))


def return_purchase_match(spark: SparkSession, root: str) -> DataFrame:
    """Every returned item with the purchase it most likely came from: the customer's latest invoice
    with that item dated no later than the return."""
    by = ["invoice_no", "customer_id", "stock_code"]
    lines = invoice_lines(spark, root).where(F.col("customer_id").isNotNull())
    credit = F.col("invoice_no").contains("C")
    returns = lines.where(credit & (F.col("quantity") < 0)).groupBy(*by).agg(
        F.min("invoice_date").alias("return_date"), (-F.sum("quantity")).alias("units_returned"))
    bought = lines.where(~credit & (F.col("quantity") > 0)).groupBy(*by).agg(
        F.min("invoice_date").alias("purchase_date"), F.sum("quantity").alias("units_bought"))
    matched = asof_join(returns, bought.withColumnRenamed("invoice_no", "purchase_invoice"), ["customer_id", "stock_code"],
                        "return_date", "purchase_date", ["purchase_invoice"])
    return matched.select(
        *by, "return_date", "units_returned", "purchase_invoice", "purchase_date", "units_bought",
        F.datediff(F.to_date("return_date"), F.to_date("purchase_date")).alias("days_between"))


#: SQL text run by :func:`sql_country_revenue` against the registered ``invoice_lines`` view.
COUNTRY_REVENUE_SQL = (
    "SELECT country, COUNT(DISTINCT invoice_no) AS n_invoices, "
    "SUM(quantity*unit_price) AS revenue FROM invoice_lines WHERE country IS NOT NULL "
    "GROUP BY country HAVING SUM(quantity*unit_price) > 1000"
)


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register ``tables`` as temporary views under their names and run ``sql`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def sql_country_revenue(spark: SparkSession, root: str, sql: str = COUNTRY_REVENUE_SQL) -> DataFrame:
    """Run SQL text over the registered invoice table (revenue and invoices per country)."""
    return run_sql(spark, {"invoice_lines": invoice_lines(spark, root)}, sql)


def item_description_variants(spark: SparkSession, root: str) -> DataFrame:
    """Stock codes sold under two or more trimmed descriptions, with lines per (code, text)."""
    pairs = (
        invoice_lines(spark, root)
        .select("stock_code", strip_ws("description").alias("description"))
        .where(F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    multi = pairs.groupBy("stock_code").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2)
    return pairs.join(multi.select("stock_code"), "stock_code")


def customer_key_lookup(
    spark: SparkSession, root: str, customers=(14911,),
    start: str = "2023-03-01 00:00:00", end: str = "2023-03-31 23:59:59.999999",
) -> DataFrame:
    """Lines of the given customers with invoice time in [start, end], both ends included.

    Both predicates reach the Parquet scan as pushed filters.
    """
    lines = invoice_lines(spark, root)
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return lines.where(
        F.col("customer_id").isin(list(customers))
        & (F.col("invoice_date") >= lo) & (F.col("invoice_date") <= hi)
    )


# Market-basket jobs ---------------------------------------------------------------------------

#: Postage items removed from baskets after presence is decided.
POSTAGE = ["POSTAGE"]
POSTAGE_ALL = ["POSTAGE", "DOTCOM POSTAGE"]

#: Per-country mining settings: minimum support, minimum lift, minimum confidence.
SEGMENTS = {"France": (0.07, 6.0, 0.8), "Germany": (0.05, 4.0, 0.5)}


def basket_item_lists(spark: SparkSession, root: str) -> DataFrame:
    """One sorted item list per invoice of every country (postage removed, empty baskets kept)."""
    lines = bk.clean_lines(invoice_lines(spark, root)).where(F.col("country").isNotNull())
    baskets = bk.build_baskets(lines, ["country", "invoice_no"], exclude=POSTAGE)
    return baskets.select(
        "country", "invoice_no", "items", F.size("items").cast("int").alias("n_items")
    )


def _all_baskets(spark: SparkSession, root: str) -> DataFrame:
    lines = bk.clean_lines(invoice_lines(spark, root))
    return bk.build_baskets(lines, ["invoice_no"], exclude=POSTAGE_ALL)


def frequent_itemsets_all(spark: SparkSession, root: str, min_support: float = 0.02) -> DataFrame:
    """Frequent itemsets of any size over all invoices at ``min_support``."""
    baskets = _all_baskets(spark, root).cache()
    return bk.frequent_itemsets(baskets, min_support, baskets.count())


def association_rules_all(spark: SparkSession, root: str, min_support: float = 0.02) -> DataFrame:
    """Every rule with lift >= 1 from the frequent itemsets of all invoices."""
    baskets = _all_baskets(spark, root).cache()
    n = baskets.count()
    sets = bk.frequent_itemsets(baskets, min_support, n).cache()
    return bk.association_rules(sets, n).where(F.col("lift") >= 1.0)


def mine_segment(
    lines: DataFrame, country: str, min_support: float, min_lift: float, min_conf: float,
) -> tuple[DataFrame, DataFrame]:
    """Itemsets and kept rules of one country's invoices."""
    baskets = bk.build_baskets(
        lines.where(F.col("country") == country), ["invoice_no"], exclude=POSTAGE
    ).cache()
    n = baskets.count()
    sets = bk.frequent_itemsets(baskets, min_support, n).cache()
    rules = bk.association_rules(sets, n).where(
        (F.col("lift") >= min_lift) & (F.col("confidence") >= min_conf)
    )
    return sets, rules


def basket_rules_by_country(
    spark: SparkSession, root: str, out: str | None = None, segments: dict | None = None,
) -> DataFrame:
    """Clean the lines, write them, mine each country with its own thresholds, write each
    segment's itemsets and rules, and return the kept rules of all segments."""
    out = out or run_dir(spark, "basket_rules")
    segments = segments or SEGMENTS
    bk.clean_lines(invoice_lines(spark, root)).write.parquet(f"{out}/clean_lines")
    lines = spark.read.parquet(f"{out}/clean_lines")
    parts = []
    for country, (supp, lift, conf) in segments.items():
        sets, rules = mine_segment(lines, country, supp, lift, conf)
        tag = country.replace(" ", "_")
        sets.write.parquet(f"{out}/itemsets/{tag}")
        rules.write.parquet(f"{out}/rules/{tag}")
        parts.append(
            spark.read.parquet(f"{out}/rules/{tag}").select(
                F.lit(country).alias("country"), "antecedents", "consequents",
                "support", "confidence", "lift",
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def strong_rule_item_quantities(spark: SparkSession, root: str, country: str = "France") -> DataFrame:
    """Total quantity sold, over the country's cleaned lines, of the items each strong rule names."""
    supp, lift, conf = SEGMENTS[country]
    lines = bk.clean_lines(invoice_lines(spark, root)).where(F.col("country") == country)
    _, rules = mine_segment(lines, country, supp, lift, conf)
    totals = lines.groupBy(F.col("description").alias("item")).agg(F.sum("quantity").alias("_q"))
    items = rules.select(
        "antecedents", "consequents",
        F.explode(F.array_distinct(F.concat("antecedents", "consequents"))).alias("item"),
    )
    return items.join(totals, "item", "left").groupBy("antecedents", "consequents").agg(
        F.coalesce(F.sum("_q"), F.lit(0)).cast("long").alias("quantity")
    )


def basket_quantity_matrix(spark: SparkSession, root: str, country: str | None = None) -> DataFrame:
    """Invoice-by-item quantities as one sparse row per invoice, of one country or of all.

    ``items`` and ``quantities`` hold the non-zero cells in item order; every other of the
    ``n_items`` items of the table is zero. A column per item would neither fit a wide catalogue
    nor keep apart names that differ in case only.
    """
    lines = bk.clean_lines(invoice_lines(spark, root))
    if country is not None:
        lines = lines.where(F.col("country") == country)
    cells = lines.groupBy("invoice_no", "description").agg(F.sum("quantity").alias("q"))
    rows = cells.groupBy("invoice_no").agg(F.sort_array(F.collect_list(F.when(
        F.col("q") != 0, F.struct("description", "q")))).alias("cells"))
    n_items = lines.select("description").distinct().count()
    return rows.select(
        "invoice_no", F.lit(n_items).cast("long").alias("n_items"), F.col("cells.description").alias("items"), F.col("cells.q").alias("quantities"))


def invoice_customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per customer, credit invoices netted.

    Recency counts calendar days from the latest purchase to the latest invoice of the table; a
    customer with credits only has none.
    """
    lines = invoice_lines(spark, root)
    latest = lines.agg(F.to_date(F.max("invoice_date")).alias("d")).first()[0]
    purchase = ~F.col("invoice_no").contains("C")
    return lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.datediff(F.lit(latest), F.to_date(F.max(F.when(purchase, F.col("invoice_date"))))).alias("recency_days"),
        F.count_distinct(F.when(purchase, F.col("invoice_no"))).alias("frequency"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("monetary"))



def country_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per country: invoices, credit (return) invoices, their share, and units returned
    (negative quantities on credit invoices), from the lines as stored."""
    lines = invoice_lines(spark, root).where(F.col("country").isNotNull())
    credit = F.col("invoice_no").startswith("C")
    per_invoice = lines.groupBy("country", "invoice_no").agg(
        F.max(credit.cast("int")).alias("_credit"),
        F.sum(F.when(credit & (F.col("quantity") < 0), -F.col("quantity")).otherwise(0)).alias("_ret"),
    )
    return per_invoice.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.sum("_credit").cast("long").alias("n_credit_invoices"),
        F.avg("_credit").alias("credit_share"),
        F.sum("_ret").cast("long").alias("units_returned"),
    )

# Equivalent SQL (DuckDB dialect) stating what the jobs above return; tests compare against it.

LATE_ARRIVAL_REPORT_SQL = """
SELECT loaded_at::DATE AS arrival_day, COUNT(*) AS n_lines,
       COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(invoice_date) >= 86400000000) AS n_late,
       MAX((epoch_us(loaded_at) - epoch_us(invoice_date)) / 3600000000.0) AS max_delay_hours
FROM invoice_lines GROUP BY 1
"""

CUSTOMER_RUNNING_SPEND_SQL = """
WITH inv AS (SELECT customer_id, invoice_no, MIN(invoice_date) AS invoice_date,
                    SUM(quantity * unit_price) AS total
             FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY ALL),
w AS (SELECT *,
        SUM(total) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_no
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
        MAX(total) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_no
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max,
        COUNT(*) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_no
                       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3,
        SUM(total) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_no
                         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
        LAG(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_no) AS prev
      FROM inv)
SELECT customer_id, invoice_no, invoice_date, total, running_total, running_max,
       CASE WHEN c3 >= 3 THEN s3 END AS roll3,
       (invoice_date::DATE - prev::DATE)::INT AS prev_gap_days
FROM w
"""

APPROX_CUSTOMERS_EXACT_SQL = """
SELECT country, COUNT(*) AS n_lines, COUNT(DISTINCT customer_id)::DOUBLE AS customers_approx
FROM invoice_lines WHERE country IS NOT NULL GROUP BY 1
"""

DAILY_SALES_ROLLUP_SQL = """
SELECT invoice_date::DATE AS day, COUNT(*) AS n_lines, COUNT(DISTINCT invoice_no) AS n_invoices,
       SUM(quantity)::BIGINT AS units, SUM(quantity * unit_price) AS revenue
FROM invoice_lines WHERE country = 'United Kingdom' GROUP BY 1
"""

COUNTRY_MONTH_PIVOT_SQL = """
SELECT country,
""" + ",\n".join(
    f"       AVG(quantity) FILTER (WHERE month(invoice_date) = {m}) AS m{m:02d}" for m in range(1, 13)
) + """
FROM invoice_lines WHERE country IS NOT NULL GROUP BY country
"""

TOP_ITEMS_BY_QUANTITY_SQL = """
SELECT (ROW_NUMBER() OVER (ORDER BY net_quantity DESC, stock_code))::INT AS rank, stock_code,
       net_quantity
FROM (SELECT stock_code, SUM(quantity)::BIGINT AS net_quantity FROM invoice_lines GROUP BY 1)
ORDER BY net_quantity DESC, stock_code LIMIT 20
"""

INVOICE_DUPLICATE_REPORT_SQL = """
SELECT SUM(c)::BIGINT AS n_rows, COUNT(*) AS n_distinct, (SUM(c) - COUNT(*))::BIGINT AS n_repeats,
       COUNT(*) FILTER (WHERE c > 1) AS n_repeated_groups
FROM (SELECT COUNT(*) AS c FROM invoice_lines GROUP BY ALL_COLUMNS_PLACEHOLDER)
""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, "
    "country, loaded_at",
)

SQL_COUNTRY_REVENUE_SQL = COUNTRY_REVENUE_SQL

ITEM_DESCRIPTION_VARIANTS_SQL = """
WITH p AS (SELECT stock_code, regexp_replace(description, '^\\s+|\\s+$', '', 'g') AS description,
                  COUNT(*) AS n_lines
           FROM invoice_lines WHERE description IS NOT NULL GROUP BY ALL)
SELECT * FROM p WHERE stock_code IN (SELECT stock_code FROM p GROUP BY 1 HAVING COUNT(*) >= 2)
"""

CUSTOMER_KEY_LOOKUP_SQL = """
SELECT * FROM invoice_lines WHERE customer_id IN (14911)
  AND invoice_date BETWEEN TIMESTAMP '2023-03-01 00:00:00' AND TIMESTAMP '2023-03-31 23:59:59.999999'
"""

_CLEAN_LINES_SQL = """(SELECT * REPLACE (regexp_replace(description, '^\\s+|\\s+$', '', 'g') AS description)
  FROM invoice_lines WHERE description IS NOT NULL AND NOT contains(invoice_no, 'C'))"""

BASKET_ITEM_LISTS_SQL = f"""
WITH q AS (SELECT country, invoice_no, description, SUM(quantity) AS q FROM {_CLEAN_LINES_SQL}
           WHERE country IS NOT NULL GROUP BY ALL)
SELECT country, invoice_no,
       COALESCE(list_sort(list_distinct(list(description) FILTER (WHERE q >= 1 AND description <> 'POSTAGE'))), []) AS items,
       COALESCE(len(list_distinct(list(description) FILTER (WHERE q >= 1 AND description <> 'POSTAGE'))), 0)::INT AS n_items
FROM q GROUP BY country, invoice_no
"""

COUNTRY_RETURN_RATES_SQL = """
WITH i AS (SELECT country, invoice_no, MAX(starts_with(invoice_no, 'C')::INT) AS c,
                  SUM(CASE WHEN starts_with(invoice_no, 'C') AND quantity < 0 THEN -quantity ELSE 0 END) AS r
           FROM invoice_lines WHERE country IS NOT NULL GROUP BY ALL)
SELECT country, COUNT(*) AS n_invoices, SUM(c)::BIGINT AS n_credit_invoices, AVG(c) AS credit_share,
       SUM(r)::BIGINT AS units_returned
FROM i GROUP BY 1
"""

INVOICE_CUSTOMER_RFM_SQL = """
SELECT customer_id,
       date_diff('day', MAX(invoice_date) FILTER (NOT contains(invoice_no, 'C'))::DATE,
                 (SELECT MAX(invoice_date)::DATE FROM invoice_lines)) AS recency_days,
       COUNT(DISTINCT invoice_no) FILTER (NOT contains(invoice_no, 'C')) AS frequency,
       SUM(quantity * unit_price) AS monetary
FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY 1
"""

ITEM_COMPANIONS_SQL = """
WITH clean AS (SELECT invoice_no, regexp_replace(description, '^\\s+|\\s+$', '', 'g') AS item, quantity FROM invoice_lines
               WHERE description IS NOT NULL AND NOT contains(invoice_no, 'C')),
b AS (SELECT invoice_no, item FROM clean WHERE item NOT IN ('POSTAGE', 'DOTCOM POSTAGE') GROUP BY ALL HAVING SUM(quantity) >= 1),
n AS (SELECT item, COUNT(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.item, y.item AS companion, COUNT(*) AS n_both FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.item <> y.item GROUP BY ALL),
r AS (SELECT p.*, i.n AS n_item, c.n AS n_companion,
             ROW_NUMBER() OVER (PARTITION BY p.item ORDER BY n_both DESC, c.n, companion) AS place
      FROM p JOIN n i ON i.item = p.item JOIN n c ON c.item = companion)
SELECT item, place::INT AS place, companion, n_both, n_both / n_item AS confidence,
       (n_both / n_item) / (n_companion / (SELECT COUNT(DISTINCT invoice_no) FROM clean)) AS lift
FROM r WHERE place <= 10
"""

RETURN_PURCHASE_MATCH_SQL = """
WITH r AS (SELECT invoice_no, customer_id, stock_code, MIN(invoice_date) AS return_date, -SUM(quantity)::BIGINT AS units_returned
           FROM invoice_lines WHERE customer_id IS NOT NULL AND contains(invoice_no, 'C') AND quantity < 0 GROUP BY ALL),
p AS (SELECT invoice_no, customer_id, stock_code, MIN(invoice_date) AS purchase_date, SUM(quantity)::BIGINT AS units_bought
      FROM invoice_lines WHERE customer_id IS NOT NULL AND NOT contains(invoice_no, 'C') AND quantity > 0 GROUP BY ALL)
SELECT r.*, p.invoice_no AS purchase_invoice, purchase_date, units_bought, (return_date::DATE - purchase_date::DATE)::INT AS days_between
FROM r LEFT JOIN p ON p.customer_id = r.customer_id AND p.stock_code = r.stock_code AND purchase_date <= return_date
QUALIFY ROW_NUMBER() OVER (PARTITION BY r.invoice_no, r.customer_id, r.stock_code ORDER BY purchase_date DESC NULLS LAST, p.invoice_no DESC) = 1
"""

INVOICE_RUNNING_LEDGER_SQL = """
WITH i AS (SELECT invoice_no, MIN(invoice_date) AS invoice_date, SUM(quantity * unit_price) AS total
           FROM invoice_lines GROUP BY 1)
SELECT *, ROW_NUMBER() OVER w AS place, SUM(total) OVER w AS running_total, MIN(total) OVER w AS running_min,
       MAX(total) OVER w AS running_max, total + LAG(total) OVER w AS rolling2,
       total + COALESCE(LAG(total) OVER w, 0) AS rolling2_partial
FROM i WINDOW w AS (ORDER BY invoice_date, invoice_no ROWS UNBOUNDED PRECEDING)
"""
