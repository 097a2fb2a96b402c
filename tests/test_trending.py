import pytest

from tablesmith.plans import trending as tr
from tests.oracle import assert_same

CASES = [
    ("category_lookup_flat", tr.CATEGORY_LOOKUP_FLAT_SQL),
    ("video_category_views", tr.VIDEO_CATEGORY_VIEWS_SQL),
    ("category_join_audit", tr.CATEGORY_JOIN_AUDIT_SQL),
    ("music_daily_trend", tr.MUSIC_DAILY_TREND_SQL),
    ("tag_frequency", tr.TAG_FREQUENCY_SQL),
    ("days_to_trend_summary", tr.DAYS_TO_TREND_SUMMARY_SQL),
    ("views_level_counts", tr.VIEWS_LEVEL_COUNTS_SQL),
    ("popular_trending_rows", tr.POPULAR_TRENDING_ROWS_SQL),
    ("title_keyword_rows", tr.TITLE_KEYWORD_ROWS_SQL),
    ("top_trending_titles", tr.TOP_TRENDING_TITLES_SQL),
    ("max_views_rows", tr.MAX_VIEWS_ROWS_SQL),
    ("channel_group_stats", tr.CHANNEL_GROUP_STATS_SQL),
    ("video_daily_changes", tr.VIDEO_DAILY_CHANGES_SQL),
    ("category_engagement", tr.CATEGORY_ENGAGEMENT_SQL),
    ("video_tag_index", tr.VIDEO_TAG_INDEX_SQL),
    ("us_gb_trending_by_day", tr.US_GB_TRENDING_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf, name, sql):
    assert_same(getattr(tr, name)(spark, sf), sf, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(tr, name)(spark, odd), odd, sql)


def test_approx_videos_per_channel(spark, sf):
    from tests.oracle import duck

    got = {r.channel_title: r.n_videos_approx for r in tr.approx_videos_per_channel(spark, sf).collect()}
    want = duck(sf, "SELECT channel_title, COUNT(DISTINCT video_id) AS n FROM trending_videos GROUP BY 1")
    assert len(got) == len(want)
    for row in want.itertuples():
        assert abs(got[row.channel_title] - row.n) <= 0.05 * row.n


def test_export_reads_back(spark, sf):
    rows = {r.country: (r.n_rows, r.n_read_back) for r in tr.trending_export_by_country(spark, sf).collect()}
    assert rows and all(a == b and a > 0 for a, b in rows.values())


def test_channel_streaks(spark, odd):
    assert_same(tr.trending_channel_streaks(spark, odd), odd, tr.TRENDING_CHANNEL_STREAKS_SQL)


def test_small_channels_are_counted_within_five_percent(spark):
    from pyspark.sql import functions as F

    rows = spark.range(20_000 * 15).select((F.col("id") % 20_000).alias("g"), F.col("id").cast("string").alias("v"))
    n = rows.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("v", F.lit(14))).alias("n"))
    assert n.where("abs(n - 15) > 0.75").count() == 0


def test_publication_date_is_utc_in_any_session(spark):
    from tablesmith.functions import utc_date_of_iso

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.createDataFrame([("2023-11-11T20:18:09.000Z",)], "t string")
        assert str(df.select(utc_date_of_iso("t")).first()[0]) == "2023-11-11"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
