"""Rule-based labels and scores: routes, flights, customers, churn and upsell.

Every ladder is first-match-wins and a NULL comparison never matches. Label
and action ladders differ by single conditions, so each is written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyvault.functions.rules import count_if, first_match, money_avg, money_sum, ratio
from skyvault.operators.marts import is_active


def route_labels(kpis_route: DataFrame) -> DataFrame:
    share, margin = F.col("revenue_share"), F.col("total_margin_usd")
    load, otp = F.col("avg_load_factor"), F.col("on_time_rate")
    emerging = (margin >= -20000) & load.between(0.40, 0.65)
    underperf = (margin < 0) & (load >= 0.55)
    return kpis_route.select(
        "route_id",
        first_match([(share >= 0.25, "High Concentration Risk"),
                     ((margin >= 50000) & (load >= 0.65) & (otp >= 0.70), "Cash Cow"),
                     (emerging, "Emerging"), (underperf, "Strategic Underperformer")], "Loss Maker")
        .alias("route_class"),
        first_match([(share >= 0.25, "DIVERSIFY"), ((margin >= 50000) & (load >= 0.65), "MAINTAIN"),
                     (emerging, "OPTIMIZE_PRICING"), (underperf, "REVISE_FARES")], "REVIEW_SUSPENSION")
        .alias("action"),
        first_match([(margin >= 100000, "VERY_PROFITABLE"), (margin >= 0, "PROFITABLE"),
                     (margin >= -50000, "SMALL_LOSS")], "LARGE_LOSS").alias("profit_signal"),
        first_match([(otp >= 0.85, "Excellent"), (otp >= 0.75, "Bon"), (otp >= 0.60, "Dégradé")], "Critique")
        .alias("punctuality"),
        first_match([(load >= 0.80, "Sur-demande"), (load >= 0.65, "Optimal"), (load >= 0.50, "Sous-utilisé")],
                    "Critique").alias("capacity"),
        "total_margin_usd")


def flight_labels(base: DataFrame, revenue_kpis: DataFrame) -> DataFrame:
    """Flight class, priority, signal and action, with the route's delayed share as context."""
    route_ctx = base.groupBy("route_id").agg(F.sum("is_delayed").alias("_route_delayed"),
                                             F.count(F.lit(1)).alias("_route_flights"))
    rk = revenue_kpis.select("flight_id", "rask", "cask")
    j = base.join(F.broadcast(route_ctx), "route_id", "left").join(rk, "flight_id", "left")
    chronic = (ratio("_route_delayed", "_route_flights") >= 0.40) & (F.col("delay_min") > 30)
    strong = (F.col("yield_usd") >= 180) & (F.col("load_factor") >= 0.65)
    cancelled = F.col("is_cancelled") == 1
    margin, load = F.col("flight_margin_usd"), F.col("load_factor")
    rask, cask = F.col("rask"), F.col("cask")
    return j.select(
        "flight_id", "route_id",
        first_match([(cancelled, "Cancelled"), (strong, "High-Yield"),
                     ((F.col("is_delayed") == 1) & chronic, "Chronically Delayed"), (margin < 0, "Loss-Making"),
                     (load < 0.50, "Underutilized")], "Standard").alias("flight_class"),
        first_match([(cancelled, 1), (margin < -10000, 2), (chronic, 3), (load < 0.50, 4), (strong, 5)], 6)
        .cast("int").alias("priority"),
        first_match([((rask > cask) & (load >= 0.65), "PERFORMING"), (rask > cask, "PROFITABLE_LOW_LOAD"),
                     (rask <= cask, "LOSING")], "NO_DATA").alias("signal"),
        first_match([(cancelled, "REROUTE"), (strong, "COPY_PRICING"), (chronic, "INVESTIGATE"),
                     (margin < 0, "REPRICE"), (load < 0.50, "PROMOTE")], "MONITOR").alias("action"),
        "flight_margin_usd")


def churn_risk(df: DataFrame):
    idle = F.col("days_since_last_booking")
    score = (first_match([(idle > 180, 40), (idle > 90, 25), (idle > 60, 10)], 0)
             + F.when(F.col("expiries") > 0, 20).otherwise(0)
             + F.when(F.col("downgrades") > F.col("upgrades"), 20).otherwise(0)
             + F.when(F.col("no_show_rate") > 0.2, 20).otherwise(0))
    return F.least(F.greatest(score, F.lit(0)), F.lit(100)).cast("int")


def churn_risk_score(kpis_customer: DataFrame) -> DataFrame:
    return kpis_customer.select("customer_id", churn_risk(kpis_customer).alias("churn_risk_score"))


def customer_labels(kpis_customer: DataFrame) -> DataFrame:
    idle, ltv = F.col("days_since_last_booking"), F.col("ltv_usd")
    tier, nb = F.col("loyalty_tier"), F.col("total_bookings")
    avg_ticket = F.col("avg_ticket_usd")
    corporate = (F.col("customer_segment").isin("Business", "Premium")
                 & (F.col("preferred_channel") == "Corporate Desk") & (ltv >= 1500))
    elite = tier.isin("Gold", "Silver")
    budget = (nb >= 3) & (avg_ticket < 150)
    return kpis_customer.select(
        "customer_id",
        first_match([(corporate, "Corporate High-Value"), ((ltv >= 1200) & (idle <= 90) & elite, "High-Value Active"),
                     ((ltv >= 800) & (idle > 90) & (F.col("max_balance") > 300), "High-Value At-Risk"),
                     (budget & (F.col("is_repeat") == 1), "Loyal Budget"), (nb == 1, "One-Timer"),
                     ((idle > 180) & (F.col("max_balance") <= 100), "Dormant")], "Standard").alias("customer_class"),
        first_match([(ltv >= 1500, "Premium"), (ltv >= 800, "Standard+"), (ltv >= 300, "Standard")], "Low")
        .alias("value_signal"),
        first_match([((tier == "Gold") & (F.col("redemption_rate") >= 0.3), "Engagé"), (elite, "Fidèle"),
                     (tier == "Explorer", "En développement"),
                     ((tier == "None") & (nb >= 2), "Non inscrit — à recruter")], "Inactif").alias("loyalty_signal"),
        first_match([(corporate, "CORPORATE_OFFER"), ((ltv >= 1200) & (idle <= 90), "REWARD"),
                     ((ltv >= 800) & (idle > 90), "URGENT_WINBACK"), (budget, "UPSELL"), (nb == 1, "RETARGET"),
                     (idle > 180, "REACTIVATE")], "MONITOR").alias("action"),
        churn_risk(kpis_customer).alias("churn_risk_score"), "ltv_usd")


def purchase_profile(fact_bookings: DataFrame, base_flights: DataFrame, dim_routes: DataFrame) -> DataFrame:
    """Per customer over active bookings: spend, bags, seats, classes, fare families, international trips."""
    fl = base_flights.select("flight_id", "flight_date")
    rt = F.broadcast(dim_routes.select("route_id", F.trim(F.col("route_type")).alias("_route_type")))
    b = (fact_bookings.where((F.col("is_active_booking") == 1) & F.col("customer_id").isNotNull())
         .join(fl, "flight_id", "left").join(rt, "route_id", "left"))
    bags, seat, fc, ff = F.col("bags_count"), F.col("seat_selection_flag"), F.col("fare_class"), F.col("fare_family")
    intl = F.col("_route_type") == "International"
    return b.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_bookings"),
        money_sum("ticket_price_usd").alias("ticket_total"), money_avg("ticket_price_usd").alias("ticket_avg"),
        money_sum("ancillary_revenue_usd").alias("ancillary_total"), money_avg("ancillary_revenue_usd").alias("ancillary_avg"),
        F.avg(bags).alias("avg_bags"), count_if(bags == 0).alias("bags_0"), count_if(bags == 1).alias("bags_1"),
        count_if(bags >= 2).alias("bags_2_plus"), count_if(seat == 1).alias("with_seat"),
        count_if(seat == 0).alias("without_seat"), count_if(F.upper(fc) == "ECONOMY").alias("economy"),
        count_if(F.upper(fc) == "PREMIUM ECONOMY").alias("premium_economy"),
        count_if(F.upper(fc) == "BUSINESS").alias("business"), count_if(ff == "Basic").alias("basic"),
        count_if(ff == "Standard").alias("standard"), count_if(ff == "Flex").alias("flex"),
        count_if(intl).alias("international"), count_if(intl & (seat == 0)).alias("international_no_seat"),
        F.max("flight_date").alias("last_flight_date"))


# Offer columns with their weights, in priority order.
UPSELL_WEIGHTS = [("upsell_class", 30), ("upsell_ancillary", 25), ("upsell_fare_family", 20),
                  ("upsell_baggage", 15), ("upsell_seat", 10), ("crosssell_loyalty", 10)]


def upsell_opportunities(profile: DataFrame, dim_customers: DataFrame) -> DataFrame:
    p = profile.join(dim_customers.select("customer_id", "loyalty_tier"), "customer_id", "left")
    n, tier = F.col("n_bookings"), F.col("loyalty_tier")
    eco, biz, pe = F.col("economy"), F.col("business"), F.col("premium_economy")
    tavg, tsum, aavg = F.col("ticket_avg"), F.col("ticket_total"), F.col("ancillary_avg")
    offers = {
        "upsell_class": first_match([((eco >= 3) & (biz == 0) & tier.isin("Gold", "Silver"), "BUSINESS_FOR_ELITE"),
                                     ((eco >= 5) & (biz == 0) & (tavg >= 150), "PREMIUM_ECONOMY"),
                                     ((pe >= 2) & (biz == 0), "BUSINESS_FROM_PREMIUM")]),
        "upsell_ancillary": first_match([((aavg < 20) & (tsum > 500) & (n >= 2), "BUNDLE"),
                                         ((aavg == 0) & (n >= 1), "FIRST_ANCILLARY")]),
        "upsell_fare_family": first_match([((ratio("basic", n) >= 0.70) & (n >= 3) & (tavg >= 100), "FLEX_FROM_BASIC"),
                                           ((F.col("standard") >= 3) & (F.col("flex") == 0), "FLEX_FROM_STANDARD")]),
        "upsell_baggage": first_match([((ratio("bags_0", n) >= 0.60) & (n >= 2), "FIRST_BAG"),
                                       ((F.col("avg_bags") >= 1) & (F.col("avg_bags") < 1.5)
                                        & (F.col("international") >= 1), "EXTRA_BAG")]),
        "upsell_seat": first_match([(F.col("international_no_seat") >= 1, "PRIORITY_SEAT"),
                                    ((ratio("without_seat", n) >= 0.70) & (n >= 3), "SEAT_SELECTION")]),
        "crosssell_loyalty": first_match([((tier == "None") & (n >= 2), "ENROL"),
                                          ((tier == "Explorer") & (n >= 3), "REACH_SILVER")]),
    }
    p = p.select("customer_id", "ticket_total", *[e.cast("string").alias(k) for k, e in offers.items()])
    count = sum((F.when(F.col(k).isNotNull(), 1).otherwise(0) for k, _ in UPSELL_WEIGHTS), F.lit(0))
    weight = sum((F.when(F.col(k).isNotNull(), w).otherwise(0) for k, w in UPSELL_WEIGHTS), F.lit(0))
    score = F.least(weight, F.lit(100))
    out = p.select(
        "customer_id", *[k for k, _ in UPSELL_WEIGHTS], count.cast("int").alias("opportunity_count"),
        score.cast("int").alias("upsell_score"),
        first_match([(score >= 50, "HIGH"), (score >= 25, "MEDIUM")], "LOW").alias("segment"),
        F.coalesce(*[F.col(k) for k, _ in UPSELL_WEIGHTS]).alias("primary_action"), "ticket_total")
    return out.where(F.col("opportunity_count") > 0).drop("ticket_total")


def label_spread(df: DataFrame, table_name: str, label_col: str) -> DataFrame:
    return df.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "label", "n_rows")


__all__ = ["route_labels", "flight_labels", "churn_risk_score", "customer_labels", "purchase_profile",
           "upsell_opportunities", "label_spread", "is_active"]
