"""Reports over the star schema and the operational store.

Scale notes.  Fact rows are reduced per business (or per business and a
small grouping value) with map-side partial aggregation before they meet a
many-to-many dimension such as addresses, categories or attributes, so the
fact itself is never shuffled whole and a business holding a large share of
reviews costs one partial row per task.  Date and weather dimensions are
bounded by the weather calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfold.functions import casts
from rainfold.functions.text import split_pieces
from rainfold.operators.ranking import top_k_per_group
from rainfold.plans import ods


def _star_sums(df: DataFrame, by: list[str]) -> DataFrame:
    """Per group: fact rows, sum of stars and non-NULL stars, for exact means after re-grouping."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.sum("star").alias("_s"),
                               F.count("star").alias("_ns"))


def _regroup(df: DataFrame, by: list[str]) -> DataFrame:
    return df.groupBy(*by).agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"), F.sum("_ns").alias("_ns"))


def _finish(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, F.col("_n").cast("bigint").alias("reviews"),
                     (F.col("_s").cast("double") / F.col("_ns")).alias("avg_star"))


def with_dates(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    d = F.broadcast(dim_date.select(F.col("id").alias("_date_id"), F.col("date")))
    return fact.join(d, fact["date_id"] == d["_date_id"], "inner").drop("_date_id")


def with_weather(fact: DataFrame, dim_atmospheric: DataFrame) -> DataFrame:
    a = F.broadcast(dim_atmospheric.select(F.col("id").alias("_atm_id"),
                                                  *[c for c in dim_atmospheric.columns if c not in ("id", "date")]))
    return fact.join(a, fact["atmospheric_condition_id"] == a["_atm_id"], "inner").drop("_atm_id")


def wet_label(precipitation: Column) -> Column:
    return (F.when(precipitation.isNull(), F.lit("unknown"))
            .when(precipitation > 0, F.lit("wet")).otherwise(F.lit("dry")))


# --- OLAP ------------------------------------------------------------------------------------

def olap_aggregate(fact: DataFrame, dim_business: DataFrame, dim_date: DataFrame | None = None,
                   dim_atmospheric: DataFrame | None = None,
                   by: tuple[str, ...] = ("business_id", "business_name")) -> DataFrame:
    """Review count, mean star and vote totals per group of dimension columns.

    ``by`` may name any column of the dimensions given; one that two dimensions
    have is taken from the first.  The fact is summed by key before it meets them.
    """
    dims = [(dim_business, "business_id", "business_id"), (dim_date, "date_id", "id"),
            (dim_atmospheric, "atmospheric_condition_id", "id")]
    left, used = list(by), []
    for dim, key, own in dims:
        if dim is not None and (found := [c for c in left if c in dim.columns]):
            used.append((dim.select(F.col(own).alias(f"_{key}"), *found), key))
            left = [c for c in left if c not in found]
    rows = fact.groupBy(*[F.col(key).alias(f"_{key}") for _, key in used]).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("star").alias("_s"), F.count("star").alias("_ns"),
        F.sum("cool").alias("_cool"), F.sum("funny").alias("_funny"), F.sum("useful").alias("_useful"),
        F.count("cool").alias("_ncool"), F.count("funny").alias("_nfunny"), F.count("useful").alias("_nuseful"))
    for dim, key in used:
        rows = rows.join(dim, f"_{key}")
    g = rows.groupBy(*by).agg(*[F.sum(c).alias(c) for c in
                                ["_n", "_s", "_ns", "_cool", "_funny", "_useful", "_ncool", "_nfunny", "_nuseful"]])
    return g.select(*by, F.col("_n").cast("bigint").alias("reviews"),
                    (F.col("_s").cast("double") / F.col("_ns")).alias("avg_star"),
                    *[F.when(F.col(f"_n{v}") > 0, F.col(f"_{v}")).cast("bigint").alias(f"total_{v}")
                      for v in ("cool", "funny", "useful")])


_LEVELS = {0: "day", 1: "month", 3: "year", 7: "all"}


def olap_drill_down(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Subtotals along year → month → day, with a grand total (``rollup``)."""
    per_date = fact.groupBy("date_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("star").alias("_s"),
                                           F.count("star").alias("_ns"), F.sum("useful").alias("_u"))
    dated = with_dates(per_date, dim_date).select(
        F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        "_n", "_s", "_ns", "_u")
    g = dated.rollup("year", "month", "day").agg(
        F.sum("_n").alias("_n"), F.sum("_s").alias("_s"), F.sum("_ns").alias("_ns"), F.sum("_u").alias("_u"),
        F.grouping_id().alias("_gid"))
    level = F.lit(None).cast("string")
    for gid, name in _LEVELS.items():
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
    return g.select(level.alias("level"), F.col("year").cast("int"), F.col("month").cast("int"),
                    F.col("day").cast("int"), F.col("_n").cast("bigint").alias("reviews"),
                    (F.col("_s").cast("double") / F.col("_ns")).alias("avg_star"),
                    F.col("_u").cast("bigint").alias("total_useful"))


def olap_slice_dice(fact: DataFrame, dim_date: DataFrame, address: DataFrame,
                    date_from: str = "2018-01-01", date_to: str = "2019-12-31",
                    states: tuple[str, ...] = ("NV", "AZ")) -> DataFrame:
    """Restrict to a date range and a set of states, then count reviews by state, year and star."""
    d = dim_date.where(F.col("date").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date")))
    kept = with_dates(fact, d)
    per_biz = kept.groupBy("business_id", F.year("date").alias("year"), "star").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("useful").alias("_u"))
    where = (address.where(F.col("state").isin(*states))
                               .select("business_id", "state").distinct())
    rows = per_biz.join(where, "business_id", "inner")
    g = rows.groupBy("state", "year", "star").agg(F.sum("_n").alias("_n"), F.sum("_u").alias("_u"))
    return g.select("state", F.col("year").cast("int"), F.col("star").cast("bigint"),
                    F.col("_n").cast("bigint").alias("reviews"), F.col("_u").cast("bigint").alias("total_useful"))


# --- weather ---------------------------------------------------------------------------------

def temperature_band(tmax: Column, edges: tuple[float, float, float] = (50, 70, 90)) -> Column:
    lo, mid, hi = edges
    return (F.when(tmax.isNull(), F.lit("unknown"))
            .when(tmax < lo, F.lit(f"below_{lo:g}"))
            .when(tmax < mid, F.lit(f"{lo:g}_to_{mid - 1:g}"))
            .when(tmax < hi, F.lit(f"{mid:g}_to_{hi - 1:g}"))
            .otherwise(F.lit(f"{hi:g}_plus")))


def weather_impact(fact: DataFrame, dim_atmospheric: DataFrame,
                   edges: tuple[float, float, float] = (50, 70, 90)) -> DataFrame:
    """Reviews, mean star and five-star share by wet/dry/unknown day and temperature band."""
    per_cond = fact.groupBy("atmospheric_condition_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("star").alias("_s"), F.count("star").alias("_ns"),
        F.count_if(F.col("star") == 5).alias("_five"))
    rows = with_weather(per_cond, dim_atmospheric).select(
        wet_label(F.col("precipitation")).alias("wet"), temperature_band(F.col("temperature_max"), edges).alias("band"),
        "_n", "_s", "_ns", "_five")
    g = rows.groupBy("wet", "band").agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"),
                                        F.sum("_ns").alias("_ns"), F.sum("_five").alias("_five"))
    return g.select("wet", "band", F.col("_n").cast("bigint").alias("reviews"),
                    (F.col("_s").cast("double") / F.col("_ns")).alias("avg_star"),
                    (F.col("_five").cast("double") / F.col("_n")).alias("share_5_star"))


def business_wet_dry_gap(fact: DataFrame, dim_atmospheric: DataFrame, dim_business: DataFrame) -> DataFrame:
    """Per business: reviews and mean star on wet and on dry days, and the wet-minus-dry gap.

    Days with unknown rainfall are left out.  The gap is NULL unless the
    business has rated reviews on both kinds of day.
    """
    per_cond = _star_sums(fact, ["business_id", "atmospheric_condition_id"])
    rows = with_weather(per_cond, dim_atmospheric).where(F.col("precipitation").isNotNull()).select(
        "business_id", (F.col("precipitation") > 0).alias("_wet"), "_n", "_s", "_ns")
    g = rows.groupBy("business_id").agg(
        F.sum(F.when(F.col("_wet"), F.col("_n")).otherwise(0)).alias("wet_reviews"),
        F.sum(F.when(~F.col("_wet"), F.col("_n")).otherwise(0)).alias("dry_reviews"),
        (F.sum(F.when(F.col("_wet"), F.col("_s"))) / F.sum(F.when(F.col("_wet"), F.col("_ns")))).alias("wet_avg_star"),
        (F.sum(F.when(~F.col("_wet"), F.col("_s"))) / F.sum(F.when(~F.col("_wet"), F.col("_ns")))).alias("dry_avg_star"))
    names = dim_business.groupBy("business_id").agg(F.min("business_name").alias("business_name"))
    out = g.join(names, "business_id", "left")
    return out.select("business_id", "business_name", F.col("wet_reviews").cast("bigint"),
                      F.col("dry_reviews").cast("bigint"), F.col("wet_avg_star").cast("double"),
                      F.col("dry_avg_star").cast("double"),
                      (F.col("wet_avg_star") - F.col("dry_avg_star")).cast("double").alias("gap"))


def temperature_anomaly_ratings(fact: DataFrame, dim_atmospheric: DataFrame) -> DataFrame:
    """Ratings by the daily maximum's departure from normal, in 5 °F buckets (rounded down)."""
    per_cond = _star_sums(fact, ["atmospheric_condition_id"])
    anomaly = F.col("temperature_max") - F.col("temperature_normal_max")
    rows = with_weather(per_cond, dim_atmospheric).select(
        (F.floor(anomaly / 5) * 5).cast("bigint").alias("anomaly_bucket"), "_n", "_s", "_ns")
    return _finish(_regroup(rows, ["anomaly_bucket"]), ["anomaly_bucket"])


def business_categories(category_business: DataFrame, category: DataFrame) -> DataFrame:
    """Distinct ``(business_id, category)`` names of every business."""
    names = category.select(F.col("id").alias("_cid"), F.col("name").alias("category"))
    return (category_business.join(names, category_business["category_id"] == names["_cid"], "inner")
            .select("business_id", "category").distinct())


def category_weather_impact(fact: DataFrame, dim_atmospheric: DataFrame, category_business: DataFrame,
                            category: DataFrame) -> DataFrame:
    """Reviews and mean star per category on wet, dry and unknown days."""
    per_cond = _star_sums(fact, ["business_id", "atmospheric_condition_id"])
    rows = with_weather(per_cond, dim_atmospheric).select(
        "business_id", wet_label(F.col("precipitation")).alias("wet"), "_n", "_s", "_ns")
    per_biz = _regroup(rows, ["business_id", "wet"])
    cats = business_categories(category_business, category)
    joined = per_biz.join(cats, "business_id", "inner")
    return _finish(_regroup(joined, ["category", "wet"]), ["category", "wet"])


def city_rating_summary(fact: DataFrame, address: DataFrame) -> DataFrame:
    """Businesses, reviews and mean star per state and city as written (no trimming or case folding)."""
    per_biz = _star_sums(fact, ["business_id"])
    addr = address.select("business_id", "state", "city")
    joined = per_biz.join(addr, "business_id", "inner")
    g = joined.groupBy("state", "city").agg(F.count_distinct("business_id").alias("businesses"),
                                            F.sum("_n").alias("_n"), F.sum("_s").alias("_s"),
                                            F.sum("_ns").alias("_ns"))
    return g.select("state", "city", F.col("businesses").cast("bigint"),
                    F.col("_n").cast("bigint").alias("reviews"),
                    (F.col("_s").cast("double") / F.col("_ns")).alias("avg_star"))


ATTRIBUTE_COLUMNS = ["wifi", "noise_level", "alcohol", "restaurants_price_range", "has_tv"]


def attribute_rating_impact(fact: DataFrame, other_attribute: DataFrame,
                            attributes: list[str] = ATTRIBUTE_COLUMNS) -> DataFrame:
    """Reviews and mean star for each value of selected business attributes (NULL is a value)."""
    per_biz = _star_sums(fact, ["business_id"])
    attrs = other_attribute.select("business_id", *attributes)
    joined = per_biz.join(attrs, "business_id", "inner")
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                      for a in attributes])
    long = joined.select(F.explode(pairs).alias("_a"), "_n", "_s", "_ns").select("_a.*", "_n", "_s", "_ns")
    return _finish(_regroup(long, ["attribute", "value"]), ["attribute", "value"])


WEATHER_MEASURES = ["temperature_max", "temperature_min", "precipitation"]


def star_weather_correlation(fact: DataFrame, dim_atmospheric: DataFrame,
                             measures: list[str] = WEATHER_MEASURES) -> DataFrame:
    """Pearson correlation of star with each weather measure; NULL when n < 2 or a variance is zero."""
    rows = with_weather(fact.select("atmospheric_condition_id", "star"), dim_atmospheric)
    parts = []
    for m in measures:
        x, y = F.col(m).cast("double"), F.col("star").cast("double")
        both = rows.where(F.col(m).isNotNull() & F.col("star").isNotNull())
        stats = both.agg(F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("_c"),
                         F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"))
        corr = F.when((F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
                      F.col("_c") / F.sqrt(F.col("_vx") * F.col("_vy")))
        parts.append(stats.select(F.lit(m).alias("measure"), F.col("n").cast("bigint"), corr.alias("correlation")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def business_monthly_rating_trend(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly reviews and mean star per business with a three-calendar-month rolling mean.

    The rolling window is over month numbers, so a month without reviews
    counts as empty and the window never reaches further back than two months.
    """
    per_day = _star_sums(fact, ["business_id", "date_id"])
    dated = with_dates(per_day, dim_date).select(
        "business_id", F.trunc("date", "month").alias("month"), "_n", "_s", "_ns")
    monthly = _regroup(dated, ["business_id", "month"])
    idx = (F.year("month") * 12 + F.month("month")).cast("long")
    w = Window.partitionBy("business_id").orderBy(idx).rangeBetween(-2, 0)
    return monthly.select(
        "business_id", "month", F.col("_n").cast("bigint").alias("reviews"),
        (F.col("_s").cast("double") / F.col("_ns")).alias("avg_star"),
        (F.sum("_s").over(w).cast("double") / F.sum("_ns").over(w)).alias("rolling_avg_star"))


def top_businesses_per_category(fact: DataFrame, category_business: DataFrame, category: DataFrame,
                                k: int = 10) -> DataFrame:
    """The ``k`` most reviewed businesses of every category (ties by business id)."""
    per_biz = _finish(_star_sums(fact, ["business_id"]), ["business_id"])
    cats = business_categories(category_business, category)
    rows = cats.join(per_biz, "business_id", "inner")
    ranked = top_k_per_group(rows, ["category"], [F.col("reviews").desc(), F.col("business_id").asc()], k,
                             spread_by="business_id")
    return ranked.select("category", F.col("rank").cast("int"), "business_id", "reviews", "avg_star")


def category_cooccurrence(category_business: DataFrame, category: DataFrame) -> DataFrame:
    """Businesses listing each unordered pair of distinct category names together.

    Pairs come from a self-join of each business's distinct names, so the
    work per business is the square of its own (short) category list, and
    each produced pair is a row of the answer.
    """
    cats = business_categories(category_business, category)
    a = cats.select("business_id", F.col("category").alias("category_a"))
    b = cats.select(F.col("business_id").alias("_b"), F.col("category").alias("category_b"))
    pairs = a.join(b, (a["business_id"] == b["_b"]) & (a["category_a"] < b["category_b"]), "inner")
    return pairs.groupBy("category_a", "category_b").agg(
        F.count_distinct("business_id").cast("bigint").alias("businesses"))


# --- reviews, users, check-ins, tips -----------------------------------------------------------

def review_count_consistency(ods_business: DataFrame, stg_review: DataFrame, fact: DataFrame) -> DataFrame:
    """Stated review count against distinct staged and rated review ids per business."""
    stated = (ods_business.where(F.col("business_id").isNotNull()).groupBy("business_id")
              .agg(F.max("review_count").alias("stated_review_count")))
    staged_ids = ods.review_documents(stg_review).select("business_id", "review_id")
    staged = (staged_ids.where(F.col("business_id").isNotNull()).groupBy("business_id")
              .agg(F.count_distinct("review_id").alias("staged_reviews")))
    rated = fact.groupBy("business_id").agg(F.count_distinct("review_id").alias("rated_reviews"))
    out = stated.join(staged, "business_id", "left").join(rated, "business_id", "left")
    return out.select(
        "business_id", F.col("stated_review_count").cast("bigint"),
        F.coalesce("staged_reviews", F.lit(0)).cast("bigint").alias("staged_reviews"),
        F.coalesce("rated_reviews", F.lit(0)).cast("bigint").alias("rated_reviews"),
        (F.col("stated_review_count") - F.coalesce("staged_reviews", F.lit(0))).cast("bigint").alias("difference"))


def user_rating_summary(ods_user: DataFrame, ods_review: DataFrame) -> DataFrame:
    """Stated profile figures beside the reviews actually loaded for each user."""
    users = (ods_user.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.max("review_count").alias("stated_review_count"),
                  F.max("average_stars").alias("stated_average_stars")))
    loaded = ods_review.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("business_id").alias("distinct_businesses"),
        F.avg("star").alias("avg_star"))
    out = users.join(loaded, "user_id", "left")
    return out.select("user_id", F.col("stated_review_count").cast("bigint"), "stated_average_stars",
                      F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                      F.coalesce("distinct_businesses", F.lit(0)).cast("bigint").alias("distinct_businesses"),
                      F.col("avg_star").cast("double"))


def user_cohort_ratings(ods_user: DataFrame, ods_review: DataFrame) -> DataFrame:
    """Reviews and mean star by the year users joined and the year they reviewed."""
    cohorts = (ods_user.where(F.col("user_id").isNotNull() & F.col("yelping_since").isNotNull())
               .groupBy("user_id").agg(F.year(F.min("yelping_since")).alias("cohort_year")))
    per_user = ods_review.groupBy("user_id", F.year("date").alias("review_year")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("star").alias("_s"), F.count("star").alias("_ns"))
    rows = per_user.join(cohorts, "user_id", "inner")
    g = rows.groupBy("cohort_year", "review_year").agg(
        F.count_distinct("user_id").alias("users"), F.sum("_n").alias("_n"), F.sum("_s").alias("_s"),
        F.sum("_ns").alias("_ns"))
    return g.select(F.col("cohort_year").cast("int"), F.col("review_year").cast("int"),
                    F.col("users").cast("bigint"), F.col("_n").cast("bigint").alias("reviews"),
                    (F.col("_s").cast("double") / F.col("_ns")).alias("avg_star"))


def elite_rating_by_year(ods_review: DataFrame, user_elite: DataFrame) -> DataFrame:
    """Ratings written in the user's elite years against all others, per review year."""
    elite_years = (user_elite.select(F.col("user_id").alias("_u"), F.col("elite").alias("_y"))
                                     .distinct())
    per_user = ods_review.groupBy("user_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("star").alias("_s"), F.count("star").alias("_ns"))
    flagged = per_user.join(elite_years, (per_user["user_id"] == elite_years["_u"])
                            & (per_user["year"] == elite_years["_y"]), "left")
    rows = flagged.select("year", F.col("_u").isNotNull().alias("elite"), "_n", "_s", "_ns")
    return _finish(_regroup(rows, ["year", "elite"]), ["year", "elite"]).select(
        F.col("year").cast("int"), "elite", "reviews", "avg_star")


def checkin_daily_weather(checkin: DataFrame, temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Daily check-ins and businesses per weather-row pair, with that day's maximum and rainfall."""
    g = checkin.groupBy(F.to_date("date").alias("day"), "temperature_id", "precipitation_id").agg(
        F.count(F.lit(1)).alias("checkins"), F.count_distinct("business_id").alias("businesses"))
    t = F.broadcast(temperature.select(F.col("id").alias("_tid"), F.col("max").alias("temperature_max")))
    p = F.broadcast(precipitation.select(F.col("id").alias("_pid"), "precipitation"))
    out = g.join(t, g["temperature_id"] == t["_tid"], "left").join(p, g["precipitation_id"] == p["_pid"], "left")
    return out.select("day", "temperature_id", "precipitation_id", F.col("checkins").cast("bigint"),
                      F.col("businesses").cast("bigint"), "temperature_max", "precipitation")


def checkin_times(stg_checkin: DataFrame) -> DataFrame:
    """``(business_id, ts)`` for every check-in piece of every staged document."""
    return (ods.checkin_documents(stg_checkin)
            .select("business_id", F.explode(split_pieces("date", ",")).alias("_p"))
            .select("business_id", casts.strict_timestamp("_p").alias("ts")))


def checkin_hour_profile(stg_checkin: DataFrame) -> DataFrame:
    """Check-ins and businesses by weekday (1 = Monday) and hour of the wall-clock time."""
    times = checkin_times(stg_checkin)
    g = times.groupBy((F.weekday("ts") + 1).alias("weekday"), F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("checkins"), F.count_distinct("business_id").alias("businesses"))
    return g.select(F.col("weekday").cast("int"), F.col("hour").cast("int"),
                    F.col("checkins").cast("bigint"), F.col("businesses").cast("bigint"))


def tip_weather_activity(tip: DataFrame, temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Tips and mean compliments on wet, dry and unknown days, and on days without weather."""
    pairs = (temperature.select(F.col("date").alias("_d"))
             .join(precipitation.select(F.col("date").alias("_d"), "precipitation"), "_d", "inner"))
    per_day = tip.groupBy(F.to_date("date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("compliment_count").alias("_s"),
        F.count("compliment_count").alias("_ns"))
    w = pairs
    joined = per_day.join(w, per_day["_day"] == w["_d"], "left")
    label = F.when(F.col("_d").isNull(), F.lit("no_weather")).otherwise(wet_label(F.col("precipitation")))
    g = joined.groupBy(label.alias("wet")).agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"),
                                               F.sum("_ns").alias("_ns"))
    return g.select("wet", F.col("_n").cast("bigint").alias("tips"),
                    (F.col("_s").cast("double") / F.col("_ns")).alias("avg_compliments"))


def covid_status_summary(covid: DataFrame, address: DataFrame) -> DataFrame:
    """Pandemic response per state: businesses with delivery, online ordering, closures and banners."""
    per_biz = covid.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.max(F.coalesce("delivery_or_take_out", F.lit(False))).alias("_del"),
        F.max(F.coalesce("grubhub_enabled", F.lit(False))).alias("_gh"),
        F.max(F.coalesce("call_to_action_enabled", F.lit(False))).alias("_cta"),
        F.max(F.col("temporary_closed_until").isNotNull()).alias("_closed"),
        F.max(F.col("covid_banner").isNotNull()).alias("_banner"))
    states = address.select(F.col("business_id").alias("_b"), "state").distinct()
    joined = per_biz.join(states, per_biz["business_id"] == F.col("_b"), "left")
    g = joined.groupBy("state").agg(
        F.count_distinct("business_id").alias("businesses"),
        *[F.count_distinct(F.when(F.col(c), F.col("business_id"))).alias(n) for c, n in
          [("_del", "delivery_or_takeout"), ("_gh", "grubhub"), ("_cta", "call_to_action"),
           ("_closed", "temporarily_closed"), ("_banner", "with_banner")]])
    return g.select("state", *[F.col(c).cast("bigint") for c in
                               ["businesses", "delivery_or_takeout", "grubhub", "call_to_action",
                                "temporarily_closed", "with_banner"]])


def _seconds(clock: Column) -> Column:
    parts = F.split(clock, ":")
    return (F.get(parts, 0).cast("int") * 3600 + F.get(parts, 1).cast("int") * 60
            + F.get(parts, 2).cast("int"))


def weekly_open_hours(open_and_close_time: DataFrame) -> DataFrame:
    """Days listed and hours open per week per business; a close not after the open runs past midnight."""
    rows = (open_and_close_time.where(F.col("open_time").isNotNull() & F.col("close_time").isNotNull())
            .select("business_id", "day_of_the_week", "open_time", "close_time").distinct())
    length = _seconds(F.col("close_time")) - _seconds(F.col("open_time"))
    length = F.when(length <= 0, length + 24 * 3600).otherwise(length)
    g = rows.groupBy("business_id").agg(F.count_distinct("day_of_the_week").alias("days_listed"),
                                        F.sum(length).alias("_secs"))
    return g.select("business_id", F.col("days_listed").cast("bigint"),
                    (F.col("_secs").cast("double") / 3600.0).alias("weekly_hours"))


DAY = 24 * 3600
WEEKDAYS = ["MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY", "SUNDAY"]


def businesses_open_at(open_and_close_time: DataFrame, day: str = "SATURDAY", time: str = "23:30:00") -> DataFrame:
    """Businesses open at a weekday and time, including ranges carried over from the day before."""
    previous = WEEKDAYS[(WEEKDAYS.index(day.upper()) - 1) % 7]
    o, c, t = F.col("open_time"), F.col("close_time"), F.lit(time)
    today = (F.col("day_of_the_week") == day.upper()) & (((o <= t) & (t < c)) | ((c <= o) & (t >= o)))
    carried = (F.col("day_of_the_week") == previous) & (c < o) & (t < c)
    rows = open_and_close_time.where(o.isNotNull() & c.isNotNull() & (today | carried))
    return rows.select("business_id").distinct()


def duplicate_review_text(stg_review: DataFrame) -> DataFrame:
    """Review texts (outer white space removed) held by two or more distinct review ids."""
    docs = ods.review_documents(stg_review).select(
        "review_id", "business_id", F.regexp_replace("text", r"^\s+|\s+$", "").alias("text"))
    g = (docs.where(F.col("text").isNotNull() & (F.col("text") != ""))
         .groupBy("text").agg(F.count_distinct("review_id").alias("review_ids"),
                              F.count_distinct("business_id").alias("businesses")))
    return g.where(F.col("review_ids") >= 2).select("text", F.col("review_ids").cast("bigint"),
                                                    F.col("businesses").cast("bigint"))


def approx_distinct_reviewers(stg_review: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct reviewers per business, one pass with map-side sketches."""
    ids = ods.review_documents(stg_review).select("business_id", "user_id")
    return (ids.where(F.col("business_id").isNotNull()).groupBy("business_id")
            .agg(F.approx_count_distinct("user_id", relative_error).cast("double").alias("approx_users")))


def approx_star_quantiles(fact: DataFrame, dim_date: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of stars per review year (values are stars that occur)."""
    per_year = with_dates(fact.select("date_id", "star"), dim_date).where(F.col("star").isNotNull())
    g = per_year.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("star", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return g.select(F.col("year").cast("int"), F.col("n").cast("bigint"),
                    *[F.get("_q", i).cast("bigint").alias(n) for i, n in enumerate(["q25", "q50", "q75"])])


def open_ranges(open_and_close_time: DataFrame) -> DataFrame:
    """Per business, its opening times as merged ``ranges`` of seconds since Monday, 0:00.

    A close not after the open lies on the next day, and Sunday's ranges go on
    on Monday.  ``ranges`` are in order and do not overlap.
    """
    day = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_of_the_week")) - 1
    start, length = day * DAY + _seconds(F.col("open_time")), _seconds(F.col("close_time")) - _seconds(F.col("open_time"))
    stop = start + F.when(length <= 0, length + DAY).otherwise(length)
    span = lambda a, b: F.struct(a.cast("long").alias("start"), b.cast("long").alias("stop"))
    listed = open_and_close_time.where(
        F.col("business_id").isNotNull() & F.col("open_time").isNotNull() & F.col("close_time").isNotNull() & (day >= 0))
    cut = F.when(stop > 7 * DAY, F.array(span(start, F.lit(7 * DAY)), span(F.lit(0), stop - 7 * DAY))).otherwise(
        F.array(span(start, stop)))
    last = lambda done: F.element_at(done, -1)
    joined = lambda done, new: F.when(
        (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["stop"] >= new["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(span(last(done)["start"], F.greatest(last(done)["stop"], new["stop"])))),
    ).otherwise(F.concat(done, F.array(new)))
    return listed.select("business_id", F.explode(cut).alias("range")).groupBy("business_id").agg(
        F.array_sort(F.collect_set("range")).alias("ranges")).select(
        "business_id", F.aggregate("ranges", F.lit([]).cast("array<struct<start:bigint,stop:bigint>>"), joined).alias("ranges"))


def checkins_outside_hours(open_and_close_time: DataFrame, stg_checkin: DataFrame) -> DataFrame:
    """Share of check-ins made while the business was listed as closed, to find wrong opening hours.

    Check-ins are first counted per second of the week, so a busy business
    brings no more rows to its ranges than a week has seconds.
    """
    moment = F.weekday("ts") * DAY + F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts").cast("int")
    counted = checkin_times(stg_checkin).where(F.col("ts").isNotNull()).groupBy(
        "business_id", moment.alias("at")).agg(F.count("*").alias("n"))
    is_open = F.exists("ranges", lambda r: (r["start"] <= F.col("at")) & (F.col("at") < r["stop"]))
    g = counted.join(open_ranges(open_and_close_time), "business_id").groupBy("business_id").agg(
        F.sum("n").alias("checkins"), F.sum(F.when(is_open, 0).otherwise(F.col("n"))).alias("outside"))
    return g.select("*", (F.col("outside").cast("double") / F.col("checkins")).alias("share_outside"))


def weather_spells(dim_atmospheric: DataFrame) -> DataFrame:
    """``date``, ``kind`` (``wet`` or ``dry``) and ``day_of_spell`` of every day in a run of such days.

    A run starts where the day before is of another kind.  Each day finds the
    latest start in its year, or else in the years before, so no task needs the
    whole calendar.
    """
    rain = dim_atmospheric.groupBy("date").agg(F.max("precipitation").alias("rain"))
    kind = F.when(F.col("rain") > 0, "wet").when(F.col("rain") == 0, "dry")
    days = rain.select("date", kind.alias("kind"), F.year("date").alias("year")).where("kind IS NOT NULL")
    before = days.select(F.date_add("date", 1).alias("date"), "kind", F.lit(True).alias("goes_on"))
    start = F.when(F.col("goes_on").isNull(), F.col("date"))
    marked = days.join(before, ["date", "kind"], "left").withColumn("start", start)
    years = marked.groupBy("kind", "year").agg(F.max("start").alias("start"))
    earlier = years.select("kind", "year", F.max("start").over(
        Window.partitionBy("kind").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    latest = F.max("start").over(Window.partitionBy("kind", "year").orderBy("date"))
    return marked.withColumn("latest", latest).join(earlier, ["kind", "year"]).select(
        "date", "kind", (F.datediff("date", F.coalesce("latest", "earlier")) + 1).cast("bigint").alias("day_of_spell"))


def weather_spell_ratings(fact: DataFrame, dim_date: DataFrame, dim_atmospheric: DataFrame) -> DataFrame:
    """Reviews and mean star by how many days rain or dry weather has lasted."""
    rated = _star_sums(fact, ["date_id"]).join(dim_date.select(F.col("id").alias("date_id"), "date"), "date_id")
    g = weather_spells(dim_atmospheric).join(_regroup(rated, ["date"]), "date", "left").groupBy("kind", "day_of_spell").agg(
        F.count("*").alias("days"), F.coalesce(F.sum("_n"), F.lit(0)).alias("reviews"),
        (F.sum("_s").cast("double") / F.sum("_ns")).alias("avg_star"))
    return g


def rating_cube(fact: DataFrame, dim_date: DataFrame, dim_atmospheric: DataFrame) -> DataFrame:
    """Ratings by any mix of business, year and wet or dry day; NULL stands for all.

    Ratings are summed up by all three first, so the subtotals are made of far
    fewer rows than the fact has.
    """
    votes = ["cool", "funny", "useful"]
    sums = fact.groupBy("business_id", "date_id", "atmospheric_condition_id").agg(
        F.count("*").alias("n"), F.sum("star").alias("s"), F.count("star").alias("ns"), *[F.sum(v).alias(v) for v in votes])
    rows = (sums.join(dim_date.select(F.col("id").alias("date_id"), F.year("date").alias("year")), "date_id")
            .join(dim_atmospheric.select(F.col("id").alias("atmospheric_condition_id"),
                                         wet_label(F.col("precipitation")).alias("wet")), "atmospheric_condition_id"))
    return rows.cube("business_id", "year", "wet").agg(
        F.sum("n").alias("reviews"), (F.sum("s").cast("double") / F.sum("ns")).alias("avg_star"),
        *[F.sum(v).alias(f"total_{v}") for v in votes])


def pandemic_delivery_activity(covid: DataFrame, stg_checkin: DataFrame, latest_reviews: DataFrame) -> DataFrame:
    """Monthly check-ins, reviews and mean star of businesses with, without and of unknown delivery or takeout."""
    offers = covid.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.when(F.max(F.coalesce("delivery_or_take_out", F.lit(False))), "yes").otherwise("no").alias("delivery"))
    month = lambda column: F.trunc(F.col(column).cast("date"), "month").alias("month")
    visits = checkin_times(stg_checkin).groupBy("business_id", month("ts")).agg(F.count("*").alias("checkins"))
    rated = latest_reviews.groupBy("business_id", month("date")).agg(
        F.count("*").alias("reviews"), F.sum("star").alias("s"), F.count("star").alias("ns"))
    both = visits.unionByName(rated, allowMissingColumns=True).where(F.col("month").isNotNull()).groupBy(
        "business_id", "month").agg(*[F.sum(c).alias(c) for c in ("checkins", "reviews", "s", "ns")])
    g = both.join(offers, "business_id", "left").groupBy(F.coalesce("delivery", F.lit("unlisted")).alias("delivery"), "month")
    return g.agg(F.count("business_id").alias("businesses"), F.coalesce(F.sum("checkins"), F.lit(0)).alias("checkins"),
                 F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
                 (F.sum("s").cast("double") / F.sum("ns")).alias("avg_star"))



# --- reference SQL (DuckDB over the staging tables) -------------------------------------
# Built on the restated model: every loaded table is available as t_<name>.

def _model() -> str:
    from rainfold.plans.quality import _model_sql

    return _model_sql()


_FA = "t_fact_rating f JOIN t_dim_atmospheric_condition a ON a.id = f.atmospheric_condition_id"
_WET = "CASE WHEN a.precipitation IS NULL THEN 'unknown' WHEN a.precipitation > 0 THEN 'wet' ELSE 'dry' END"
_CATS = ("SELECT DISTINCT cb.business_id, c.name AS category FROM t_category_business cb "
         "JOIN t_category c ON c.id = cb.category_id")

OLAP_AGGREGATE_SQL = _model() + """
SELECT b.business_id, b.business_name, CAST(count(*) AS BIGINT) AS reviews, avg(f.star) AS avg_star,
       CAST(sum(f.cool) AS BIGINT) AS total_cool, CAST(sum(f.funny) AS BIGINT) AS total_funny,
       CAST(sum(f.useful) AS BIGINT) AS total_useful
FROM t_fact_rating f JOIN t_dim_business b ON f.business_id = b.business_id
GROUP BY b.business_id, b.business_name
"""

OLAP_DRILL_DOWN_SQL = _model() + """
SELECT CASE GROUPING(year(d.date), month(d.date), day(d.date)) WHEN 0 THEN 'day' WHEN 1 THEN 'month'
            WHEN 3 THEN 'year' ELSE 'all' END AS level,
       CAST(year(d.date) AS INT) AS year, CAST(month(d.date) AS INT) AS month, CAST(day(d.date) AS INT) AS day,
       CAST(count(*) AS BIGINT) AS reviews, avg(f.star) AS avg_star, CAST(sum(f.useful) AS BIGINT) AS total_useful
FROM t_fact_rating f JOIN t_dim_date d ON d.id = f.date_id
GROUP BY ROLLUP (year(d.date), month(d.date), day(d.date))
"""

OLAP_SLICE_DICE_SQL = _model() + """
SELECT s.state, CAST(year(d.date) AS INT) AS year, f.star, CAST(count(*) AS BIGINT) AS reviews,
       CAST(sum(f.useful) AS BIGINT) AS total_useful
FROM t_fact_rating f JOIN t_dim_date d ON d.id = f.date_id
JOIN (SELECT DISTINCT business_id, state FROM t_address WHERE state IN ('NV', 'AZ')) s ON s.business_id = f.business_id
WHERE d.date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31'
GROUP BY s.state, year(d.date), f.star
"""

WEATHER_IMPACT_SQL = _model() + f"""
SELECT {_WET} AS wet,
       CASE WHEN a.temperature_max IS NULL THEN 'unknown' WHEN a.temperature_max < 50 THEN 'below_50'
            WHEN a.temperature_max < 70 THEN '50_to_69' WHEN a.temperature_max < 90 THEN '70_to_89'
            ELSE '90_plus' END AS band,
       CAST(count(*) AS BIGINT) AS reviews, avg(f.star) AS avg_star,
       count(*) FILTER (WHERE f.star = 5) / count(*) AS share_5_star
FROM {_FA} GROUP BY 1, 2
"""

BUSINESS_WET_DRY_GAP_SQL = _model() + """,
r AS (SELECT f.business_id, a.precipitation > 0 AS wet, f.star
      FROM t_fact_rating f JOIN t_dim_atmospheric_condition a ON a.id = f.atmospheric_condition_id
      WHERE a.precipitation IS NOT NULL),
g AS (SELECT business_id, count(*) FILTER (WHERE wet) AS wet_reviews, count(*) FILTER (WHERE NOT wet) AS dry_reviews,
             avg(star) FILTER (WHERE wet) AS wet_avg_star, avg(star) FILTER (WHERE NOT wet) AS dry_avg_star
      FROM r GROUP BY 1),
n AS (SELECT business_id, min(business_name) AS business_name FROM t_dim_business GROUP BY 1)
SELECT g.business_id, n.business_name, CAST(wet_reviews AS BIGINT) AS wet_reviews,
       CAST(dry_reviews AS BIGINT) AS dry_reviews, wet_avg_star, dry_avg_star, wet_avg_star - dry_avg_star AS gap
FROM g LEFT JOIN n ON n.business_id = g.business_id
"""

TEMPERATURE_ANOMALY_RATINGS_SQL = _model() + f"""
SELECT CAST(floor((a.temperature_max - a.temperature_normal_max) / 5) * 5 AS BIGINT) AS anomaly_bucket,
       CAST(count(*) AS BIGINT) AS reviews, avg(f.star) AS avg_star
FROM {_FA} GROUP BY 1
"""

CATEGORY_WEATHER_IMPACT_SQL = _model() + f"""
SELECT bc.category, {_WET} AS wet, CAST(count(*) AS BIGINT) AS reviews, avg(f.star) AS avg_star
FROM {_FA} JOIN ({_CATS}) bc ON bc.business_id = f.business_id GROUP BY 1, 2
"""

CITY_RATING_SUMMARY_SQL = _model() + """
SELECT ad.state, ad.city, CAST(count(DISTINCT f.business_id) AS BIGINT) AS businesses,
       CAST(count(*) AS BIGINT) AS reviews, avg(f.star) AS avg_star
FROM t_fact_rating f JOIN t_address ad ON ad.business_id = f.business_id GROUP BY ad.state, ad.city
"""

ATTRIBUTE_RATING_IMPACT_SQL = _model() + "\nUNION ALL\n".join(f"""
SELECT '{c}' AS attribute, CAST(o.{c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS reviews,
       avg(f.star) AS avg_star
FROM t_fact_rating f JOIN t_other_attribute o ON o.business_id = f.business_id GROUP BY 1, 2"""
                                                              for c in ATTRIBUTE_COLUMNS)

STAR_WEATHER_CORRELATION_SQL = _model() + "\nUNION ALL\n".join(f"""
SELECT '{m}' AS measure, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(CAST(a.{m} AS DOUBLE)) > 0 AND var_pop(CAST(f.star AS DOUBLE)) > 0
            THEN covar_pop(CAST(a.{m} AS DOUBLE), CAST(f.star AS DOUBLE))
                 / sqrt(var_pop(CAST(a.{m} AS DOUBLE)) * var_pop(CAST(f.star AS DOUBLE))) END AS correlation
FROM {_FA} WHERE a.{m} IS NOT NULL AND f.star IS NOT NULL""" for m in WEATHER_MEASURES)

BUSINESS_MONTHLY_RATING_TREND_SQL = _model() + """,
monthly AS (
  SELECT f.business_id, CAST(date_trunc('month', d.date) AS DATE) AS month, count(*) AS n,
         sum(f.star) AS s, count(f.star) AS ns
  FROM t_fact_rating f JOIN t_dim_date d ON d.id = f.date_id GROUP BY 1, 2)
SELECT business_id, month, CAST(n AS BIGINT) AS reviews, s / ns AS avg_star,
       sum(s) OVER w / sum(ns) OVER w AS rolling_avg_star
FROM monthly
WINDOW w AS (PARTITION BY business_id ORDER BY year(month) * 12 + month(month)
             RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

TOP_BUSINESSES_PER_CATEGORY_SQL = _model() + f""",
per_biz AS (SELECT business_id, count(*) AS reviews, avg(star) AS avg_star FROM t_fact_rating GROUP BY 1),
ranked AS (
  SELECT bc.category, p.business_id, p.reviews, p.avg_star,
         row_number() OVER (PARTITION BY bc.category ORDER BY p.reviews DESC, p.business_id) AS rnk
  FROM ({_CATS}) bc JOIN per_biz p ON p.business_id = bc.business_id)
SELECT category, CAST(rnk AS INT) AS rank, business_id, CAST(reviews AS BIGINT) AS reviews, avg_star
FROM ranked WHERE rnk <= 10
"""

CATEGORY_COOCCURRENCE_SQL = _model() + f""",
bc AS ({_CATS})
SELECT a.category AS category_a, b.category AS category_b, CAST(count(DISTINCT a.business_id) AS BIGINT) AS businesses
FROM bc a JOIN bc b ON a.business_id = b.business_id AND a.category < b.category GROUP BY 1, 2
"""

REVIEW_COUNT_CONSISTENCY_SQL = _model() + """,
stated AS (SELECT business_id, max(review_count) AS stated FROM t_business WHERE business_id IS NOT NULL GROUP BY 1),
staged AS (SELECT json_extract_string(reviewjson, '$.business_id') AS business_id,
                  count(DISTINCT json_extract_string(reviewjson, '$.review_id')) AS staged
           FROM stg_review GROUP BY 1),
rated AS (SELECT business_id, count(DISTINCT review_id) AS rated FROM t_fact_rating GROUP BY 1)
SELECT s.business_id, CAST(s.stated AS BIGINT) AS stated_review_count,
       CAST(coalesce(g.staged, 0) AS BIGINT) AS staged_reviews, CAST(coalesce(r.rated, 0) AS BIGINT) AS rated_reviews,
       CAST(s.stated - coalesce(g.staged, 0) AS BIGINT) AS difference
FROM stated s LEFT JOIN staged g ON g.business_id = s.business_id LEFT JOIN rated r ON r.business_id = s.business_id
"""

USER_RATING_SUMMARY_SQL = _model() + """,
u AS (SELECT user_id, max(review_count) AS rc, max(average_stars) AS av FROM t_user WHERE user_id IS NOT NULL GROUP BY 1),
r AS (SELECT user_id, count(*) AS n, count(DISTINCT business_id) AS nb, avg(star) AS a FROM t_review GROUP BY 1)
SELECT u.user_id, CAST(u.rc AS BIGINT) AS stated_review_count, u.av AS stated_average_stars,
       CAST(coalesce(r.n, 0) AS BIGINT) AS reviews, CAST(coalesce(r.nb, 0) AS BIGINT) AS distinct_businesses,
       r.a AS avg_star
FROM u LEFT JOIN r ON r.user_id = u.user_id
"""

USER_COHORT_RATINGS_SQL = _model() + """,
c AS (SELECT user_id, year(min(yelping_since)) AS cohort_year FROM t_user
      WHERE user_id IS NOT NULL AND yelping_since IS NOT NULL GROUP BY 1)
SELECT CAST(c.cohort_year AS INT) AS cohort_year, CAST(year(r.date) AS INT) AS review_year,
       CAST(count(DISTINCT r.user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS reviews, avg(r.star) AS avg_star
FROM t_review r JOIN c ON c.user_id = r.user_id GROUP BY 1, 2
"""

ELITE_RATING_BY_YEAR_SQL = _model() + """,
e AS (SELECT DISTINCT user_id, elite FROM t_user_elite)
SELECT CAST(year(r.date) AS INT) AS year,
       EXISTS (SELECT 1 FROM e WHERE e.user_id = r.user_id AND e.elite = year(r.date)) AS elite,
       CAST(count(*) AS BIGINT) AS reviews, avg(r.star) AS avg_star
FROM t_review r GROUP BY 1, 2
"""

CHECKIN_DAILY_WEATHER_SQL = _model() + """
SELECT CAST(c.date AS DATE) AS day, c.temperature_id, c.precipitation_id, CAST(count(*) AS BIGINT) AS checkins,
       CAST(count(DISTINCT c.business_id) AS BIGINT) AS businesses, any_value(t."max") AS temperature_max,
       any_value(p.precipitation) AS precipitation
FROM t_checkin c LEFT JOIN t_temperature t ON t.id = c.temperature_id
LEFT JOIN t_precipitation p ON p.id = c.precipitation_id GROUP BY 1, 2, 3
"""

CHECKIN_HOUR_PROFILE_SQL = """
WITH p AS (SELECT json_extract_string(checkinjson, '$.business_id') AS business_id,
                  CAST(trim(unnest(string_split(json_extract_string(checkinjson, '$.date'), ','))) AS TIMESTAMP) AS ts
           FROM stg_checkin)
SELECT CAST(isodow(ts) AS INT) AS weekday, CAST(hour(ts) AS INT) AS hour, CAST(count(*) AS BIGINT) AS checkins,
       CAST(count(DISTINCT business_id) AS BIGINT) AS businesses
FROM p GROUP BY 1, 2
"""

TIP_WEATHER_ACTIVITY_SQL = _model() + """,
pairs AS (SELECT t.date, p.precipitation FROM t_temperature t JOIN t_precipitation p ON p.date = t.date)
SELECT CASE WHEN pairs.date IS NULL THEN 'no_weather' WHEN pairs.precipitation IS NULL THEN 'unknown'
            WHEN pairs.precipitation > 0 THEN 'wet' ELSE 'dry' END AS wet,
       CAST(count(*) AS BIGINT) AS tips, avg(tp.compliment_count) AS avg_compliments
FROM t_tip tp LEFT JOIN pairs ON pairs.date = CAST(tp.date AS DATE) GROUP BY 1
"""

COVID_STATUS_SUMMARY_SQL = _model() + """,
b AS (SELECT business_id, bool_or(coalesce(delivery_or_take_out, false)) AS del,
             bool_or(coalesce(grubhub_enabled, false)) AS gh, bool_or(coalesce(call_to_action_enabled, false)) AS cta,
             bool_or(temporary_closed_until IS NOT NULL) AS closed, bool_or(covid_banner IS NOT NULL) AS banner
      FROM t_covid WHERE business_id IS NOT NULL GROUP BY 1),
s AS (SELECT DISTINCT business_id, state FROM t_address)
SELECT s.state, CAST(count(DISTINCT b.business_id) AS BIGINT) AS businesses,
       CAST(count(DISTINCT b.business_id) FILTER (WHERE del) AS BIGINT) AS delivery_or_takeout,
       CAST(count(DISTINCT b.business_id) FILTER (WHERE gh) AS BIGINT) AS grubhub,
       CAST(count(DISTINCT b.business_id) FILTER (WHERE cta) AS BIGINT) AS call_to_action,
       CAST(count(DISTINCT b.business_id) FILTER (WHERE closed) AS BIGINT) AS temporarily_closed,
       CAST(count(DISTINCT b.business_id) FILTER (WHERE banner) AS BIGINT) AS with_banner
FROM b LEFT JOIN s ON s.business_id = b.business_id GROUP BY 1
"""

_SECS = "(CAST(split_part({0}, ':', 1) AS INT) * 3600 + CAST(split_part({0}, ':', 2) AS INT) * 60 + CAST(split_part({0}, ':', 3) AS INT))"

WEEKLY_OPEN_HOURS_SQL = _model() + f""",
r AS (SELECT DISTINCT business_id, day_of_the_week, open_time, close_time FROM t_open_and_close_time
      WHERE open_time IS NOT NULL AND close_time IS NOT NULL),
l AS (SELECT business_id, day_of_the_week, {_SECS.format('close_time')} - {_SECS.format('open_time')} AS d FROM r)
SELECT business_id, CAST(count(DISTINCT day_of_the_week) AS BIGINT) AS days_listed,
       sum(CASE WHEN d <= 0 THEN d + 86400 ELSE d END) / 3600.0 AS weekly_hours
FROM l GROUP BY 1
"""

BUSINESSES_OPEN_AT_SQL = _model() + """
SELECT DISTINCT business_id FROM t_open_and_close_time
WHERE open_time IS NOT NULL AND close_time IS NOT NULL AND (
  (day_of_the_week = 'SATURDAY' AND ((open_time <= '23:30:00' AND '23:30:00' < close_time)
                                     OR (close_time <= open_time AND '23:30:00' >= open_time)))
  OR (day_of_the_week = 'FRIDAY' AND close_time < open_time AND '23:30:00' < close_time))
"""

DUPLICATE_REVIEW_TEXT_SQL = """
WITH r AS (SELECT json_extract_string(reviewjson, '$.review_id') AS review_id,
                  json_extract_string(reviewjson, '$.business_id') AS business_id,
                  regexp_replace(json_extract_string(reviewjson, '$.text'), '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS text
           FROM stg_review)
SELECT text, CAST(count(DISTINCT review_id) AS BIGINT) AS review_ids,
       CAST(count(DISTINCT business_id) AS BIGINT) AS businesses
FROM r WHERE text IS NOT NULL AND text <> '' GROUP BY text HAVING count(DISTINCT review_id) >= 2
"""

CHECKINS_OUTSIDE_HOURS_SQL = _model() + f""",
r AS (SELECT business_id, list_position(['MONDAY','TUESDAY','WEDNESDAY','THURSDAY','FRIDAY','SATURDAY','SUNDAY'],
                                        day_of_the_week) - 1 AS d,
             {_SECS.format('open_time')} AS o, {_SECS.format('close_time')} AS c
      FROM t_open_and_close_time WHERE open_time IS NOT NULL AND close_time IS NOT NULL),
s AS (SELECT business_id, d * 86400 + o AS a, d * 86400 + c + CASE WHEN c <= o THEN 86400 ELSE 0 END AS b FROM r WHERE d >= 0),
p AS (SELECT row_number() OVER () AS id, * FROM (
      SELECT json_extract_string(checkinjson, '$.business_id') AS business_id,
             CAST(trim(unnest(string_split(json_extract_string(checkinjson, '$.date'), ','))) AS TIMESTAMP) AS ts FROM stg_checkin)),
q AS (SELECT *, (isodow(ts) - 1) * 86400 + hour(ts) * 3600 + minute(ts) * 60 + second(ts) AS moment FROM p),
i AS (SELECT DISTINCT q.id FROM q JOIN s ON s.business_id = q.business_id
      AND ((a <= moment AND moment < b) OR (a <= moment + 604800 AND moment + 604800 < b)))
SELECT business_id, CAST(count(*) AS BIGINT) AS checkins, CAST(count(*) - count(i.id) AS BIGINT) AS outside,
       (count(*) - count(i.id)) / CAST(count(*) AS DOUBLE) AS share_outside
FROM q LEFT JOIN i ON i.id = q.id WHERE business_id IN (SELECT business_id FROM s) GROUP BY 1
"""

WEATHER_SPELL_RATINGS_SQL = _model() + """,
w AS (SELECT date, CASE WHEN max(precipitation) > 0 THEN 'wet' WHEN max(precipitation) = 0 THEN 'dry' END AS kind
      FROM t_dim_atmospheric_condition GROUP BY 1),
g AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY kind ORDER BY date) AS INT) AS spell FROM w WHERE kind IS NOT NULL),
s AS (SELECT date, kind, row_number() OVER (PARTITION BY kind, spell ORDER BY date) AS day_of_spell FROM g),
f AS (SELECT d.date, count(*) AS n, sum(f.star) AS s, count(f.star) AS ns
      FROM t_fact_rating f JOIN t_dim_date d ON d.id = f.date_id GROUP BY 1)
SELECT kind, day_of_spell, CAST(count(*) AS BIGINT) AS days, CAST(coalesce(sum(n), 0) AS BIGINT) AS reviews,
       sum(s) / CAST(nullif(sum(ns), 0) AS DOUBLE) AS avg_star
FROM s LEFT JOIN f ON f.date = s.date GROUP BY 1, 2
"""

RATING_CUBE_SQL = _model() + f"""
SELECT f.business_id, CAST(year(d.date) AS INT) AS year, {_WET} AS wet, CAST(count(*) AS BIGINT) AS reviews,
       avg(f.star) AS avg_star, CAST(sum(f.cool) AS BIGINT) AS total_cool, CAST(sum(f.funny) AS BIGINT) AS total_funny,
       CAST(sum(f.useful) AS BIGINT) AS total_useful
FROM {_FA} JOIN t_dim_date d ON d.id = f.date_id GROUP BY CUBE (1, 2, 3)
"""

PANDEMIC_DELIVERY_ACTIVITY_SQL = _model() + """,
o AS (SELECT business_id, CASE WHEN bool_or(coalesce(delivery_or_take_out, false)) THEN 'yes' ELSE 'no' END AS delivery
      FROM t_covid WHERE business_id IS NOT NULL GROUP BY 1),
k AS (SELECT reviewjson AS d, row_number() OVER (PARTITION BY json_extract_string(reviewjson, '$.review_id')
                                                 ORDER BY loaded_at DESC, reviewjson DESC) AS rn
      FROM stg_review WHERE json_extract_string(reviewjson, '$.review_id') IS NOT NULL),
e AS (SELECT json_extract_string(d, '$.business_id') AS business_id, CAST(trim(json_extract_string(d, '$.date')) AS TIMESTAMP) AS ts,
             0 AS c, 1 AS r, CAST(CAST(json_extract_string(d, '$.stars') AS DECIMAL(38,0)) AS BIGINT) AS star FROM k WHERE rn = 1
      UNION ALL
      SELECT json_extract_string(checkinjson, '$.business_id'),
             CAST(trim(unnest(string_split(json_extract_string(checkinjson, '$.date'), ','))) AS TIMESTAMP), 1, 0, NULL FROM stg_checkin)
SELECT coalesce(delivery, 'unlisted') AS delivery, CAST(date_trunc('month', ts) AS DATE) AS month,
       CAST(count(DISTINCT e.business_id) AS BIGINT) AS businesses, CAST(sum(c) AS BIGINT) AS checkins,
       CAST(sum(r) AS BIGINT) AS reviews, avg(star) AS avg_star
FROM e LEFT JOIN o ON o.business_id = e.business_id WHERE ts IS NOT NULL GROUP BY 1, 2
"""
