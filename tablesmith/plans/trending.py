"""Trending-video jobs: daily snapshots of trending videos per country, with a nested
per-country category document.

Every job that counts rows first removes exact whole-row repeats, because the export re-sends
rows. The category documents are tiny (one per country); joins to them are left to the
planner, which broadcasts them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesmith.functions import cut_bins, parse_yy_dd_mm, split_literal, strip_ws, utc_date_of_iso
from tablesmith.operators.frame import concat_columns
from tablesmith.operators.relational import distinct_rows, filter_by_group_extreme, row_digest128
from tablesmith.operators.stats import exact_quantiles
from tablesmith.session import run_dir
from tablesmith.sources import read_table, schema_of
from tablesmith.sources.files import NULL_MARKER, read_json_documents, write_csv
from tablesmith.sources.inference import read_cells, typed

#: The jobs of this module, by name.
JOBS = (
    "trending_channel_streaks",
    "video_category_views",
    "category_lookup_flat",
    "category_join_audit",
    "music_daily_trend",
    "tag_frequency",
    "days_to_trend_summary",
    "views_level_counts",
    "popular_trending_rows",
    "title_keyword_rows",
    "top_trending_titles",
    "max_views_rows",
    "channel_group_stats",
    "video_daily_changes",
    "approx_videos_per_channel",
    "trending_export_by_country",
    "category_engagement",
    "video_tag_index",
    "us_gb_trending_by_day",
)



def trending(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trending_videos")


def trending_distinct(spark: SparkSession, root: str, keep=None) -> DataFrame:
    """Trending rows with exact whole-row repeats removed, keeping only ``keep`` columns (all by
    default). Rows are compared by a 128-bit digest, so long descriptions are never shuffled."""
    return distinct_rows(trending(spark, root), keep)


def flatten_categories(categories: DataFrame) -> DataFrame:
    """One row per element of each country's ``items``: country, category_id, title, assignable.

    ``category_id`` is the element's id as a long (null when it is not an integer). Empty or
    null item lists give no rows.
    """
    return categories.select("country", F.explode("items").alias("it")).select(
        "country",
        F.col("it.id").try_cast("long").alias("category_id"),
        F.col("it.snippet.title").alias("title"),
        F.col("it.snippet.assignable").alias("assignable"),
    )


def category_lookup_flat(spark: SparkSession, root: str) -> DataFrame:
    """The nested category documents as a plain (country, category_id) lookup table."""
    return flatten_categories(read_table(spark, root, "video_categories"))


def _with_category(spark: SparkSession, root: str, keep) -> DataFrame:
    lookup = category_lookup_flat(spark, root).select(
        "country", "category_id", F.col("title").alias("category")
    )
    rows = trending_distinct(spark, root, ["country", "category_id", *keep])
    return rows.join(lookup, ["country", "category_id"], "inner")


def video_category_views(spark: SparkSession, root: str) -> DataFrame:
    """Whole wrangling job: deduplicate, attach category titles, describe views per category."""
    joined = _with_category(spark, root, ["views"]).select("category", "views")
    basic = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("views").alias("views_sum"),
        F.avg("views").alias("views_mean"),
        F.stddev_samp("views").alias("views_std"),
        F.min("views").alias("views_min"),
        F.max("views").alias("views_max"),
    )
    quant = exact_quantiles(
        joined, "views", [0.25, 0.5, 0.75], "category", ["views_p25", "views_p50", "views_p75"]
    ).drop("n")
    return basic.join(quant, "category", "left").select(
        "category", "n", "views_sum", "views_mean",
        F.when(F.col("n") > 1, F.col("views_std")).alias("views_std"),
        "views_min", "views_p25", "views_p50", "views_p75", "views_max",
    )


def category_join_audit(spark: SparkSession, root: str) -> DataFrame:
    """Full outer match of trending keys and category keys, with the side each key came from.

    Trending rows are counted per key before the join, so the join sees one row per key.
    """
    counts = trending_distinct(spark, root, ["country", "category_id"]).groupBy(
        "country", "category_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    lookup = category_lookup_flat(spark, root).select(
        "country", "category_id", F.lit(True).alias("_in_cat"), "title"
    )
    j = counts.withColumn("_in_rows", F.lit(True)).join(
        lookup, ["country", "category_id"], "full"
    )
    side = (
        F.when(F.col("_in_rows") & F.col("_in_cat"), "both")
        .when(F.col("_in_rows"), "left_only")
        .otherwise("right_only")
    )
    return j.select(
        "country", "category_id",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        "title", side.alias("side"),
    )


def music_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily trending rows and total likes for the Music category (absent days stay absent)."""
    rows = _with_category(spark, root, ["video_id", "trending_date", "likes"]).where(
        F.col("category") == "Music")
    return rows.groupBy(parse_yy_dd_mm("trending_date").alias("trending_day")).agg(
        F.count("video_id").alias("n_rows"), F.sum("likes").alias("likes_sum")
    )


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each cleaned tag over all rows.

    Tags are split on the literal ``|`` (empty pieces kept), stripped of surrounding white space,
    then quotes, apostrophes and full stops become blanks (no second strip).
    """
    tags = trending_distinct(spark, root, ["tags"]).select(
        F.explode(split_literal("tags", "|")).alias("raw")
    )
    tag = F.regexp_replace(strip_ws("raw"), "[\"'.]", " ")
    return tags.groupBy(tag.alias("tag")).agg(F.count(F.lit(1)).alias("n"))


def days_to_trend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Describe the days between a video's publication (UTC date) and each day it trends."""
    rows = trending_distinct(spark, root, ["trending_date", "publish_time"]).select(
        F.datediff(parse_yy_dd_mm("trending_date"), utc_date_of_iso("publish_time")).alias("days"),
        utc_date_of_iso("publish_time").isNull().alias("unparsed"),
    )
    basic = rows.agg(
        F.count("days").alias("n"),
        F.count_if("unparsed").alias("n_unparsed"),
        F.avg("days").alias("mean"),
        F.stddev_samp("days").alias("std"),
        F.min("days").alias("min"),
        F.max("days").alias("max"),
    )
    q = exact_quantiles(rows, "days", [0.25, 0.5, 0.75], None, ["p25", "p50", "p75"])
    qs = q.select(F.struct("p25", "p50", "p75")).scalar()
    return basic.select(
        "n", "n_unparsed", "mean", F.when(F.col("n") > 1, F.col("std")).alias("std"),
        F.col("min").cast("int").alias("min"), qs["p25"].alias("p25"), qs["p50"].alias("p50"),
        qs["p75"].alias("p75"), F.col("max").cast("int").alias("max"),
    )


#: View-count levels: right-closed edges and their labels.
VIEW_LEVEL_EDGES = [0, 1_000_000, 5_000_000, 10_000_000]
VIEW_LEVEL_LABELS = ["some views", "more views", "lots of views"]


def views_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per labelled views level; views of 0 or above ten million get a null level."""
    level = cut_bins("views", VIEW_LEVEL_EDGES, VIEW_LEVEL_LABELS)
    return trending_distinct(spark, root, ["views"]).groupBy(level.alias("views_level")).agg(
        F.count(F.lit(1)).alias("n")
    )


def popular_trending_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows with more than three million views and more than one hundred thousand likes."""
    return (
        trending_distinct(spark, root, ["video_id", "country", "trending_date", "title", "views", "likes"])
        .where((F.col("views") > 3_000_000) & (F.col("likes") > 100_000))
        .select(
            "video_id", "country", "trending_date", "title", "views", "likes",
            F.try_divide(F.col("likes").cast("double"), F.col("views")).alias("like_ratio"),
        )
    )


def title_keyword_rows(spark: SparkSession, root: str, keyword: str = "AI") -> DataFrame:
    """Rows whose title contains ``keyword`` case-sensitively, with lower-cased title and length."""
    return (
        trending_distinct(spark, root, ["video_id", "country", "trending_date", "title"])
        .where(F.col("title").contains(keyword))
        .select(
            "video_id", "country", "trending_date", "title",
            F.lower("title").alias("title_lower"),
            F.char_length("title").cast("int").alias("title_chars"),
        )
    )


def top_trending_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` titles on most rows, ties by title; a top-k, so only k rows leave each task."""
    counts = trending_distinct(spark, root, ["title"]).groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("title").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("title").asc()))
    return top.select(rank.cast("int").alias("rank"), "title", "n")


def max_views_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows (repeats kept) holding their country's largest view count; ties all kept."""
    rows = trending(spark, root).select("video_id", "country", "trending_date", "title", "views")
    return filter_by_group_extreme(rows, "country", "views", largest=True).select(
        "video_id", "country", "trending_date", "title", "views"
    )


def channel_group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: views spread, first and last title by trending day, most-viewed video."""
    rows = trending_distinct(
        spark, root, ["channel_title", "video_id", "title", "views", "trending_date"]
    ).select(
        "channel_title", "video_id", "title", "views",
        parse_yy_dd_mm("trending_date").alias("day"),
    )
    day_num = F.datediff("day", F.lit("1970-01-01").cast("date"))
    basic = rows.groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("views").alias("std_views"),
        F.var_samp("views").alias("var_views"),
        F.min_by("title", F.struct(F.col("day").isNull(), F.col("day"), "video_id", "title")
                 ).alias("first_title"),
        F.min_by("title", F.struct(F.col("day").isNull(), -day_num, "video_id", "title")
                 ).alias("last_title"),
        F.min_by("video_id", F.struct(-F.col("views"), F.col("video_id"))).alias("top_video"),
    )
    med = exact_quantiles(rows, "views", [0.5], "channel_title", ["median_views"]).drop("n")
    one = F.col("n") > 1
    return basic.join(med, "channel_title", "left").select(
        "channel_title", "n", "median_views",
        F.when(one, F.col("std_views")).alias("std_views"),
        F.when(one, F.col("var_views")).alias("var_views"),
        "first_title", "last_title", "top_video",
    )


def video_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per video and country: day-on-day change, percent change, 3-row rolling sum, running max.

    One row per (video, country, day), keeping the largest views when a day repeats. Windows are
    partitioned by video and country, so each task holds one video's trending days.
    """
    daily = (
        trending_distinct(spark, root, ["video_id", "country", "trending_date", "views"])
        .select("video_id", "country", parse_yy_dd_mm("trending_date").alias("trending_day"), "views")
        .groupBy("video_id", "country", "trending_day")
        .agg(F.max("views").alias("views"))
    )
    w = Window.partitionBy("video_id", "country").orderBy("trending_day")
    w3 = w.rowsBetween(-2, Window.currentRow)
    prev = F.lag("views").over(w)
    diff = F.col("views") - prev
    return daily.select(
        "video_id", "country", "trending_day", "views",
        diff.alias("views_diff"),
        F.try_divide(diff.cast("double"), F.when(prev != 0, prev)).alias("views_pct"),
        F.when(F.count("views").over(w3) >= 3, F.sum("views").over(w3)).alias("views_roll3"),
        F.max("views").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                            ).alias("views_cummax"),
    )


def approx_videos_per_channel(spark: SparkSession, root: str, precision: int = 14) -> DataFrame:
    """Approximate distinct videos per channel with a HyperLogLog sketch (mergeable, map-side).

    The sketch counts small channels exactly and has ``2 ** precision`` registers for large ones.
    """
    sketch = F.hll_sketch_agg("video_id", F.lit(precision))
    return trending(spark, root).groupBy("channel_title").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("n_videos_approx")
    )


def trending_channel_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive trending days per channel and country; the earliest of equals.

    Days are made distinct before the window, so a channel has a row per day at most.
    """
    keys = ["channel_title", "country"]
    days = trending(spark, root).select(*keys, parse_yy_dd_mm("trending_date").alias("day")).where(
        F.col("day").isNotNull()).distinct()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", place)).groupBy(*keys, "run").agg(
        F.count(F.lit(1)).cast("int").alias("n"), F.min("day").alias("a"), F.max("day").alias("b"))
    best = runs.groupBy(*keys).agg(F.min(F.struct((-F.col("n")).alias("n"), "a", "b")).alias("r"))
    return best.select(*keys, (-F.col("r.n")).alias("longest_streak"), F.col("r.a").alias("streak_start"),
                       F.col("r.b").alias("streak_end"))


def export_csv_by_country(df: DataFrame, out: str) -> None:
    """Write header-bearing CSV with one folder per country, quoting text so it reads back intact."""
    write_csv(df, out, partition_by=["country"])


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV export written by :func:`export_csv_by_country` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_MARKER)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def trending_export_by_country(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Write distinct trending rows as CSV folders per country, read them back and verify.

    Fails when any row read back differs from the row written (compared as multisets of 128-bit row
    digests). The distinct rows are stored once, for the export and for the check.
    """
    out = out or run_dir(spark, "trending_export")
    stored = run_dir(spark, "trending_distinct")
    trending_distinct(spark, root).write.parquet(stored)
    rows = spark.read.parquet(stored)
    export_csv_by_country(rows, out)
    schema = schema_of("trending_videos")
    back = read_csv_export(spark, out, schema).select(*rows.columns)
    digests = [df.select(*[h.alias(name) for h, name in zip(row_digest128(rows.columns), ("h1", "h2"))], F.lit(sign).alias("sign"))
               for df, sign in ((rows, 1), (back, -1))]
    if not digests[0].union(digests[1]).groupBy("h1", "h2").agg(F.sum("sign").alias("n")).where("n <> 0").isEmpty():
        raise ValueError(f"CSV export under {out} does not read back unchanged")
    written = rows.groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"))
    read = back.groupBy("country").agg(F.count(F.lit(1)).alias("n_read_back"))
    return written.join(read, written["country"].eqNullSafe(read["country"]), "full").select(
        F.coalesce(written["country"], read["country"]).alias("country"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_read_back", F.lit(0)).cast("long").alias("n_read_back"),
    )



def category_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per category title: rows, and likes, dislikes and comments per thousand views over rows
    with views (ratings-disabled rows count towards comments only)."""
    rows = _with_category(spark, root, ["views", "likes", "dislikes", "comment_count",
                                        "ratings_disabled"])
    seen = F.col("views") > 0
    rated = seen & ~F.col("ratings_disabled")

    def per_k(num: str, cond):
        total = F.sum(F.when(cond, F.col(num))).cast("double")
        return F.try_divide(1000.0 * total, F.sum(F.when(cond, F.col("views"))))

    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        per_k("likes", rated).alias("likes_per_1k_views"),
        per_k("dislikes", rated).alias("dislikes_per_1k_views"),
        per_k("comment_count", seen).alias("comments_per_1k_views"),
    )

def video_tag_index(spark: SparkSession, root: str) -> DataFrame:
    """One row per country, video and cleaned tag; a video without any tag has one row with a null tag.

    Tags are gathered per video, a set that only its own tags can fill, before they are unfolded.
    """
    rows = trending(spark, root).select("country", "video_id", "tags")
    pieces = F.when(F.col("tags") != "[none]", split_literal("tags", "|"))
    cleaned = F.transform(pieces, lambda raw: F.regexp_replace(strip_ws(raw), "[\"'.]", " "))
    tags = F.filter(cleaned, lambda tag: strip_ws(tag) != "")
    each = rows.select("country", "video_id", F.explode_outer(tags).alias("tag")).groupBy("country", "video_id")
    return each.agg(F.collect_set("tag").alias("tags")).select("country", "video_id", F.explode_outer("tags").alias("tag"))


def us_gb_trending_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Videos and views per trending day in the US and GB tables, side by side."""
    rows = trending_distinct(spark, root, ["country", "video_id", "trending_date", "views"]).withColumn(
        "trending_day", parse_yy_dd_mm("trending_date")).where(F.col("trending_day").isNotNull())
    markets = [
        rows.where(F.col("country") == country.upper()).groupBy("trending_day").agg(
            F.count_distinct("video_id").alias(f"{country}_videos"), F.sum("views").alias(f"{country}_views"))
        for country in ("us", "gb")]
    return concat_columns(markets, "trending_day")


def load_country_files(spark: SparkSession, videos: str, categories: str, table: str) -> DataFrame:
    """Stack one trending export per country into the Parquet ``table``, with category titles.

    ``videos`` holds a folder ``country=XX`` of CSV files for each country and ``categories`` one of JSON
    documents. Missing-value words become null in every column; other text stays as it is. A category is the
    title of the country's element with the row's id (the smallest if it has several), so no row is
    lost or multiplied.
    """
    cells = read_cells(spark, videos)
    types = {f.name: f.dataType.simpleString() for f in schema_of("trending_videos")}
    rows = typed(cells, types, keep=["country"])
    documents = read_json_documents(spark, categories, schema_of("video_categories"))
    lookup = flatten_categories(documents).groupBy("country", "category_id").agg(F.min("title").alias("category"))
    stacked = rows.join(lookup, ["country", "category_id"], "left").select(
        "country", "video_id", parse_yy_dd_mm("trending_date").alias("trending_day"), "title", "channel_title", "category_id", "category",
        *[c for c in rows.columns if c not in ("country", "video_id", "trending_date", "title", "channel_title", "category_id")])
    stacked.write.parquet(table)
    return spark.read.parquet(table)


# Equivalent SQL (DuckDB dialect) stating what the jobs above return; tests compare against it.

_DISTINCT_TRENDING_SQL = "(SELECT DISTINCT * FROM trending_videos)"
_CATEGORY_FLAT_SQL = (
    "(SELECT country, TRY_CAST(it.id AS BIGINT) AS category_id, it.snippet.title AS title, "
    "it.snippet.assignable AS assignable FROM (SELECT country, UNNEST(items) AS it "
    "FROM video_categories))"
)

CATEGORY_LOOKUP_FLAT_SQL = f"SELECT * FROM {_CATEGORY_FLAT_SQL}"

VIDEO_CATEGORY_VIEWS_SQL = f"""
SELECT c.title AS category, COUNT(*) AS n, SUM(views)::BIGINT AS views_sum, AVG(views) AS views_mean,
       STDDEV_SAMP(views) AS views_std, MIN(views) AS views_min,
       QUANTILE_CONT(views, 0.25) AS views_p25, QUANTILE_CONT(views, 0.5) AS views_p50,
       QUANTILE_CONT(views, 0.75) AS views_p75, MAX(views) AS views_max
FROM {_DISTINCT_TRENDING_SQL} t JOIN {_CATEGORY_FLAT_SQL} c
  ON t.country = c.country AND t.category_id = c.category_id
GROUP BY c.title
"""

CATEGORY_JOIN_AUDIT_SQL = f"""
WITH r AS (SELECT country, category_id, COUNT(*) AS n_rows FROM {_DISTINCT_TRENDING_SQL}
           GROUP BY ALL)
SELECT COALESCE(r.country, c.country) AS country, COALESCE(r.category_id, c.category_id) AS category_id,
       COALESCE(r.n_rows, 0)::BIGINT AS n_rows, c.title,
       CASE WHEN r.country IS NOT NULL AND c.country IS NOT NULL THEN 'both'
            WHEN r.country IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS side
FROM r FULL JOIN {_CATEGORY_FLAT_SQL} c ON r.country = c.country AND r.category_id = c.category_id
"""

MUSIC_DAILY_TREND_SQL = f"""
SELECT strptime(trending_date, '%y.%d.%m')::DATE AS trending_day, COUNT(video_id) AS n_rows,
       SUM(likes)::BIGINT AS likes_sum
FROM {_DISTINCT_TRENDING_SQL} t JOIN {_CATEGORY_FLAT_SQL} c
  ON t.country = c.country AND t.category_id = c.category_id
WHERE c.title = 'Music' GROUP BY 1
"""

TAG_FREQUENCY_SQL = f"""
SELECT regexp_replace(regexp_replace(tag, '^\\s+|\\s+$', '', 'g'), '["''.]', ' ', 'g') AS tag,
       COUNT(*) AS n
FROM (SELECT UNNEST(string_split(tags, '|')) AS tag FROM {_DISTINCT_TRENDING_SQL}) GROUP BY 1
"""

DAYS_TO_TREND_SUMMARY_SQL = f"""
WITH d AS (SELECT strptime(trending_date, '%y.%d.%m')::DATE
                  - (TRY_CAST(publish_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC')::DATE AS days,
                  TRY_CAST(publish_time AS TIMESTAMPTZ) IS NULL AS unparsed
           FROM {_DISTINCT_TRENDING_SQL})
SELECT COUNT(days) AS n, COUNT(*) FILTER (WHERE unparsed) AS n_unparsed, AVG(days) AS mean,
       STDDEV_SAMP(days) AS std, MIN(days)::INT AS min, QUANTILE_CONT(days, 0.25) AS p25,
       QUANTILE_CONT(days, 0.5) AS p50, QUANTILE_CONT(days, 0.75) AS p75, MAX(days)::INT AS max
FROM d
"""

VIEWS_LEVEL_COUNTS_SQL = f"""
SELECT CASE WHEN views > 0 AND views <= 1000000 THEN 'some views'
            WHEN views > 1000000 AND views <= 5000000 THEN 'more views'
            WHEN views > 5000000 AND views <= 10000000 THEN 'lots of views' END AS views_level,
       COUNT(*) AS n
FROM {_DISTINCT_TRENDING_SQL} GROUP BY 1
"""

POPULAR_TRENDING_ROWS_SQL = f"""
SELECT video_id, country, trending_date, title, views, likes,
       CASE WHEN views = 0 THEN NULL ELSE likes / views END AS like_ratio
FROM {_DISTINCT_TRENDING_SQL} WHERE views > 3000000 AND likes > 100000
"""

TITLE_KEYWORD_ROWS_SQL = f"""
SELECT video_id, country, trending_date, title, lower(title) AS title_lower,
       length(title)::INT AS title_chars
FROM {_DISTINCT_TRENDING_SQL} WHERE contains(title, 'AI')
"""

TOP_TRENDING_TITLES_SQL = f"""
SELECT (ROW_NUMBER() OVER (ORDER BY n DESC, title))::INT AS rank, title, n
FROM (SELECT title, COUNT(*) AS n FROM {_DISTINCT_TRENDING_SQL} GROUP BY title)
ORDER BY n DESC, title LIMIT 10
"""

MAX_VIEWS_ROWS_SQL = """
SELECT video_id, country, trending_date, title, views FROM trending_videos
WHERE views = (SELECT MAX(views) FROM trending_videos t2 WHERE t2.country = trending_videos.country)
"""

CHANNEL_GROUP_STATS_SQL = f"""
WITH t AS (SELECT *, strptime(trending_date, '%y.%d.%m')::DATE AS day FROM {_DISTINCT_TRENDING_SQL})
SELECT channel_title, COUNT(*) AS n, QUANTILE_CONT(views, 0.5) AS median_views,
       STDDEV_SAMP(views) AS std_views, VAR_SAMP(views) AS var_views,
       arg_min(title, (day, video_id, title)) AS first_title,
       arg_min(title, (-(day - DATE '1970-01-01'), video_id, title)) AS last_title,
       arg_min(video_id, (-views, video_id)) AS top_video
FROM t GROUP BY channel_title
"""

VIDEO_DAILY_CHANGES_SQL = f"""
WITH d AS (SELECT video_id, country, strptime(trending_date, '%y.%d.%m')::DATE AS trending_day,
                  MAX(views) AS views FROM {_DISTINCT_TRENDING_SQL} GROUP BY ALL),
w AS (SELECT *, LAG(views) OVER (PARTITION BY video_id, country ORDER BY trending_day) AS prev,
             COUNT(*) OVER (PARTITION BY video_id, country ORDER BY trending_day
                            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3,
             SUM(views) OVER (PARTITION BY video_id, country ORDER BY trending_day
                              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
             MAX(views) OVER (PARTITION BY video_id, country ORDER BY trending_day
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cm
      FROM d)
SELECT video_id, country, trending_day, views, views - prev AS views_diff,
       CASE WHEN prev = 0 THEN NULL ELSE (views - prev) / prev END AS views_pct,
       CASE WHEN c3 >= 3 THEN s3 END::BIGINT AS views_roll3, cm AS views_cummax
FROM w
"""

CATEGORY_ENGAGEMENT_SQL = f"""
SELECT c.title AS category, COUNT(*) AS n,
       1000.0 * SUM(likes) FILTER (WHERE views > 0 AND NOT ratings_disabled)
              / SUM(views) FILTER (WHERE views > 0 AND NOT ratings_disabled) AS likes_per_1k_views,
       1000.0 * SUM(dislikes) FILTER (WHERE views > 0 AND NOT ratings_disabled)
              / SUM(views) FILTER (WHERE views > 0 AND NOT ratings_disabled) AS dislikes_per_1k_views,
       1000.0 * SUM(comment_count) FILTER (WHERE views > 0)
              / SUM(views) FILTER (WHERE views > 0) AS comments_per_1k_views
FROM {_DISTINCT_TRENDING_SQL} t JOIN {_CATEGORY_FLAT_SQL} c
  ON t.country = c.country AND t.category_id = c.category_id
GROUP BY c.title
"""

TRENDING_EXPORT_BY_COUNTRY_SQL = f"""
SELECT country, COUNT(*) AS n_rows, COUNT(*) AS n_read_back FROM {_DISTINCT_TRENDING_SQL} GROUP BY 1
"""

TRENDING_CHANNEL_STREAKS_SQL = """
WITH days AS (SELECT DISTINCT channel_title, country, strptime(trending_date, '%y.%d.%m')::DATE AS day
              FROM trending_videos),
runs AS (SELECT *, day - CAST(ROW_NUMBER() OVER (PARTITION BY channel_title, country ORDER BY day) AS INT) AS run FROM days),
sizes AS (SELECT channel_title, country, COUNT(*) AS n, MIN(day) AS a, MAX(day) AS b FROM runs GROUP BY 1, 2, run)
SELECT channel_title, country, n AS longest_streak, a AS streak_start, b AS streak_end FROM sizes
QUALIFY ROW_NUMBER() OVER (PARTITION BY channel_title, country ORDER BY n DESC, a) = 1
"""

VIDEO_TAG_INDEX_SQL = """
WITH pieces AS (SELECT country, video_id, UNNEST(string_split(tags, '|')) AS raw FROM trending_videos WHERE tags <> '[none]'),
t AS (SELECT DISTINCT country, video_id, regexp_replace(regexp_replace(raw, '^\\s+|\\s+$', '', 'g'), '["''.]', ' ', 'g') AS tag FROM pieces),
k AS (SELECT * FROM t WHERE NOT regexp_full_match(tag, '\\s*'))
SELECT v.country, v.video_id, k.tag FROM (SELECT DISTINCT country, video_id FROM trending_videos) v LEFT JOIN k
ON k.country = v.country AND k.video_id = v.video_id
"""

US_GB_TRENDING_BY_DAY_SQL = """
WITH d AS (SELECT DISTINCT * FROM trending_videos),
g AS (SELECT strptime('20' || trending_date, '%Y.%d.%m')::DATE AS trending_day, country, COUNT(DISTINCT video_id) AS videos, SUM(views)::BIGINT AS views
      FROM d GROUP BY ALL)
SELECT COALESCE(u.trending_day, b.trending_day) AS trending_day, u.videos AS us_videos, u.views AS us_views, b.videos AS gb_videos, b.views AS gb_views
FROM (FROM g WHERE country = 'US') u FULL JOIN (FROM g WHERE country = 'GB') b ON u.trending_day = b.trending_day
"""
