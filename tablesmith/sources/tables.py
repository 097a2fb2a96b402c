"""Reading the workload's tables by name, with declared schemas for streams and CSV read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_INVOICE_LINES = (
    "invoice_no string, stock_code string, description string, quantity bigint, "
    "invoice_date timestamp_ntz, unit_price double, customer_id bigint, country string, "
    "loaded_at timestamp_ntz"
)
_TRENDING_VIDEOS = (
    "video_id string, trending_date string, title string, channel_title string, "
    "category_id bigint, publish_time string, tags string, views bigint, likes bigint, "
    "dislikes bigint, comment_count bigint, comments_disabled boolean, ratings_disabled boolean, "
    "video_error_or_removed boolean, description string, country string"
)
_VIDEO_CATEGORIES = (
    "country string, kind string, etag string, items array<struct<kind: string, etag: string, "
    "id: string, snippet: struct<channel_id: string, title: string, assignable: boolean>>>"
)
_PASSENGERS = (
    "passenger_id bigint, survived bigint, pclass bigint, name string, sex string, age double, "
    "sib_sp bigint, parch bigint, ticket string, fare double, cabin string, embarked string"
)
_HOUSING = (
    "listing_id bigint, avg_area_income double, avg_area_house_age double, "
    "avg_area_number_of_rooms double, avg_area_number_of_bedrooms double, "
    "area_population double, price double, address string"
)
_CREDIT = (
    "row_id bigint, serious_dlqin2yrs bigint, revolving_utilization_of_unsecured_lines double, "
    "age bigint, number_of_time30_59_days_past_due_not_worse bigint, debt_ratio double, "
    "monthly_income double, number_of_open_credit_lines_and_loans bigint, "
    "number_of_times90_days_late bigint, number_real_estate_loans_or_lines bigint, "
    "number_of_time60_89_days_past_due_not_worse bigint, number_of_dependents double"
)

#: Declared schemas of the tables whose layout the jobs rely on.
SCHEMAS: dict[str, str] = {
    "invoice_lines": _INVOICE_LINES,
    "trending_videos": _TRENDING_VIDEOS,
    "video_categories": _VIDEO_CATEGORIES,
    "passengers": _PASSENGERS,
    "housing_listings": _HOUSING,
    "credit_applicants": _CREDIT,
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of table ``name`` as a StructType."""
    return T.StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
