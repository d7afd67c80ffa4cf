"""E-commerce report over the prepared purchase table.

"Orders" follows the report's own counting: distinct buying users per
month, and distinct products elsewhere.  Missing group keys are left out
of category and payment results, and an all-missing sum is 0, as the
report's dataframe tooling does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions import exact, month_name, nan_to_null, safe_ratio
from growthlens.operators.profiling import describe
from growthlens.operators.ranks import values_at_ranks
from growthlens.operators.shares import share_of_total
from growthlens.session import checkpointed

Z_95 = 1.959964  # two-sided 95% quantile of the standard normal


def _zero(col: str) -> F.Column:
    return F.coalesce(F.sum(exact(col)), F.lit(0).cast("decimal(38,8)"))


def _discount() -> F.Column:
    return F.col("price") - F.col("final_price")


def _month_label() -> F.Column:
    return month_name(F.make_date(F.lit(2000), F.col("month"), F.lit(1)))


def shop_summary(shop: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of the numeric columns.

    ``purchase_date`` is measured in days since 1970-01-01.
    """
    measured = shop.withColumn("purchase_date", F.unix_date("purchase_date"))
    return describe(measured, ["price", "discount_pct", "final_price", "month", "purchase_date"])


def monthly_revenue(shop: DataFrame) -> DataFrame:
    """Revenue per calendar month (years merged), in calendar order."""
    return (shop.groupBy("month").agg(_zero("final_price").cast("double").alias("revenue"))
            .select("month", _month_label().alias("month_name"), "revenue").orderBy("month"))


def monthly_orders(shop: DataFrame) -> DataFrame:
    """Distinct buying users per calendar month (years merged), in calendar order."""
    return (shop.groupBy("month").agg(F.count_distinct("user_id").alias("orders"))
            .select("month", _month_label().alias("month_name"), "orders").orderBy("month"))


def monthly_sales_and_orders(shop: DataFrame) -> DataFrame:
    """Revenue and distinct buying users side by side per calendar month."""
    return (shop.groupBy("month").agg(_zero("final_price").cast("double").alias("revenue"),
                                      F.count_distinct("user_id").alias("orders"))
            .select("month", _month_label().alias("month_name"), "revenue", "orders").orderBy("month"))


def category_revenue(shop: DataFrame) -> DataFrame:
    """Revenue per category (exact labels) and its share of all category revenue."""
    groups = (shop.where(F.col("category").isNotNull()).groupBy("category")
              .agg(_zero("final_price").alias("revenue")))
    shared = share_of_total(groups, "revenue")
    return shared.select("category", F.col("revenue").cast("double"), F.col("share_pct").cast("double"))


def median_discount(shop: DataFrame) -> DataFrame:
    """Exact median discount percentage (the middle value, or the mean of the two middle ones)."""
    return shop.agg(F.median("discount_pct").cast("double").alias("median_discount"))


def approx_median_discount(shop: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median discount from a bounded-memory quantile sketch (rank error about 1/accuracy)."""
    return shop.agg(F.percentile_approx("discount_pct", 0.5, accuracy).cast("int").alias("median_discount"))


def most_common_discount(shop: DataFrame) -> DataFrame:
    """The discount level(s) offered most often, with their count and share of all rows."""
    counts = shop.groupBy("discount_pct").agg(F.count(F.lit(1)).alias("purchases"))
    top = counts.agg(F.max("purchases")).scalar()
    rows = shop.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("purchases") == top).select(
        "discount_pct", "purchases", (F.col("purchases") * F.lit(100.0) / rows).alias("share_pct"))


def discount_totals(shop: DataFrame) -> DataFrame:
    """Total amount discounted and its share of total list price (not of revenue)."""
    both = F.col("price").isNotNull() & F.col("final_price").isNotNull()
    agg = shop.agg(F.sum(F.when(both, exact("price") - exact("final_price"))).alias("_d"),
                   F.sum(exact("price")).alias("_p"))
    return agg.select(
        F.col("_d").cast("double").alias("total_discounted"),
        safe_ratio("_d", "_p", scale=100).alias("percent_discounted"),
    )


def discount_by_category(shop: DataFrame) -> DataFrame:
    """Total amount discounted per category; 0 when no row has both prices."""
    return (shop.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.coalesce(F.sum(exact("price") - exact("final_price")),
                            F.lit(0).cast("decimal(38,8)")).cast("double").alias("total_discounted")))


def mean_discount_by_category(shop: DataFrame, z: float = Z_95) -> DataFrame:
    """Mean amount discounted per category with a normal-approximation 95% interval."""
    d = _discount()
    stats = (shop.where(F.col("category").isNotNull() & d.isNotNull()).groupBy("category")
             .agg(F.avg(d).alias("mean_discounted"), F.stddev_samp(d).alias("_s"), F.count(d).alias("_n")))
    half = F.when(F.col("_n") > 1, F.lit(z) * F.col("_s") / F.sqrt(F.col("_n")))
    return stats.select("category", "mean_discounted",
                        (F.col("mean_discounted") - half).alias("ci_low"),
                        (F.col("mean_discounted") + half).alias("ci_high"))


def orders_at_discount(shop: DataFrame, pct: int = 50) -> DataFrame:
    """Distinct products per category among purchases at discount level ``pct``."""
    return (shop.where((F.col("discount_pct") == pct) & F.col("category").isNotNull())
            .groupBy("category").agg(F.count_distinct("product_id").alias("orders")))


def total_orders(shop: DataFrame) -> DataFrame:
    """Distinct products sold overall."""
    return shop.agg(F.count_distinct("product_id").alias("orders"))


def orders_by_category(shop: DataFrame) -> DataFrame:
    """Distinct products per category."""
    return (shop.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count_distinct("product_id").alias("orders")))


def orders_by_payment(shop: DataFrame) -> DataFrame:
    """Distinct products per payment method and each method's share of the summed counts."""
    groups = (shop.where(F.col("payment_method").isNotNull()).groupBy("payment_method")
              .agg(F.count_distinct("product_id").alias("orders")))
    return share_of_total(groups, "orders").withColumn("share_pct", F.col("share_pct").cast("double"))


def approx_orders_by_payment(shop: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct products per payment method from mergeable HLL sketches."""
    return (shop.where(F.col("payment_method").isNotNull()).groupBy("payment_method")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_k)).cast("long").alias("orders")))


def approx_shop_quartiles(shop: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of price, final price and discount from bounded-memory sketches."""
    cols = ["price", "final_price", "discount_pct"]
    qs = shop.agg(*[F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(c)
                    for c in cols])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c)[0].alias("p25"),
                                 F.col(c)[1].alias("p50"), F.col(c)[2].alias("p75")) for c in cols])
    return qs.select(F.inline(entries))


def discount_vs_full_price(shop: DataFrame) -> DataFrame:
    """Purchases and mean final price with a discount applied versus without."""
    return (shop.groupBy((F.col("discount_pct") > 0).alias("discounted"))
            .agg(F.count(F.lit(1)).alias("purchases"), F.avg("final_price").alias("mean_final_price")))


def bootstrap_discount_interval(shop: DataFrame, replicates: int = 1000, level: float = 0.95,
                                seed: int = 42) -> DataFrame:
    """Bootstrap intervals of the mean discount per category, by repeated resampling.

    A Poisson bootstrap: in each replicate every purchase is drawn a
    Poisson(1) number of times.  Purchases with the same category and
    discount amount share one Poisson(count) draw, so the work grows with
    the number of distinct amounts, not with rows.  The draws of an amount
    are seeded by a hash of its category and value and summed as whole
    numbers, so results do not depend on partitioning.
    """
    amount = (exact("price") - exact("final_price")) * F.lit(10_000)
    values = (shop.where(F.col("category").isNotNull() & amount.isNotNull())
              .groupBy("category", amount.cast("long").alias("units")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("key", F.xxhash64(F.lit(seed), "category", "units")))

    def draw(batches):
        for batch in batches:
            columns = batch.to_pydict()
            drawn, total = {}, {}
            for category, units, n, key in zip(*(columns[c] for c in ("category", "units", "n", "key"))):
                times = np.random.default_rng(key & (1 << 64) - 1).poisson(n, replicates)
                drawn[category] = drawn.get(category, 0) + times
                total[category] = total.get(category, 0) + times * units
            for category in drawn:
                yield pa.RecordBatch.from_pydict({
                    "category": [category] * replicates, "replicate": pa.array(range(replicates), pa.int32()),
                    "drawn": drawn[category], "total": total[category]})

    sums = values.mapInArrow(draw, "category string, replicate int, drawn long, total long")
    means = sums.groupBy("category", "replicate").agg(
        F.try_divide(F.sum(F.col("total").cast("decimal(38,0)")).cast("double"),
                     F.sum("drawn") * F.lit(10_000.0)).alias("m"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    intervals = means.groupBy("category").agg(
        F.percentile("m", [lo, hi]).alias("_q"), F.count("m").alias("replicates"))
    point = values.groupBy("category").agg(
        (F.sum((F.col("units") * F.col("n")).cast("decimal(38,0)")).cast("double")
         / (F.sum("n") * F.lit(10_000.0))).alias("mean_discounted"))
    return point.join(intervals, "category").select(
        "category", "mean_discounted", F.col("_q")[0].alias("ci_low"), F.col("_q")[1].alias("ci_high"),
        "replicates")


def _long(df: DataFrame, section: str, label: str | None, metrics: list[str]) -> DataFrame:
    lab = F.col(label).cast("string") if label else F.lit(None).cast("string")
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                        for m in metrics])
    return df.select(F.lit(section).alias("section"), lab.alias("label"), F.inline(entries))


def shop_report(shop: DataFrame) -> DataFrame:
    """Every result of the report, price matrix and descriptive statistics included, in long form.

    One row per (section, label, metric) with a double value, so the whole
    report is a single DataFrame that can be written or compared at once.
    """
    parts = [
        _long(monthly_sales_and_orders(shop), "monthly", "month_name", ["revenue", "orders"]),
        _long(category_revenue(shop), "category_revenue", "category", ["revenue", "share_pct"]),
        _long(median_discount(shop), "median_discount", None, ["median_discount"]),
        _long(most_common_discount(shop), "most_common_discount", "discount_pct", ["purchases", "share_pct"]),
        _long(discount_totals(shop), "discount_totals", None, ["total_discounted", "percent_discounted"]),
        _long(discount_by_category(shop), "discount_by_category", "category", ["total_discounted"]),
        _long(mean_discount_by_category(shop), "mean_discount_by_category", "category",
              ["mean_discounted", "ci_low", "ci_high"]),
        _long(orders_at_discount(shop), "orders_at_discount", "category", ["orders"]),
        _long(total_orders(shop), "total_orders", None, ["orders"]),
        _long(orders_by_category(shop), "orders_by_category", "category", ["orders"]),
        _long(orders_by_payment(shop), "orders_by_payment", "payment_method", ["orders", "share_pct"]),
        _long(discount_vs_full_price(shop), "discount_vs_full_price", "discounted",
              ["purchases", "mean_final_price"]),
        _long(price_matrix(shop).withColumn("cell", F.concat_ws("% ", "discount_pct", "category")),
              "price_matrix", "cell", ["mean_final_price"]),
        _long(shop_summary(shop), "summary", "column_name",
              ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_matrix(shop: DataFrame) -> DataFrame:
    """Mean final price by discount level and category: the heatmap's data, one row per filled cell.

    Category names stay values, so names that differ only in letter case can
    be written to any format.  Rows without a category are left out.
    """
    return (shop.where(F.col("category").isNotNull()).groupBy("discount_pct", "category")
            .agg(F.avg("final_price").alias("mean_final_price")))


def buyer_value_scores(shop: DataFrame, classes: int = 5) -> DataFrame:
    """Recency, frequency and revenue scores from 1 (lowest) to ``classes`` for every buyer.

    A buyer's score is 1 plus the whole part of ``classes`` times the share of
    buyers with a strictly lower value, so equal values score alike.  It is found
    by comparing the value with the few values at which scores change.
    """
    revenue = F.round(exact(F.coalesce(nan_to_null("final_price"), F.lit(0.0))), 2)
    buyers = checkpointed(shop.groupBy("user_id").agg(
        F.max("purchase_date").alias("last_purchase"), F.count("*").alias("purchases"),
        F.sum(revenue).alias("revenue")))
    total = buyers.count()
    scores = []
    for column, name in (("last_purchase", "recency_score"), ("purchases", "frequency_score"),
                         ("revenue", "revenue_score")):
        ranks = [-(-i * total // classes) for i in range(1, classes)] if total else []
        passed = [(F.col(column) > F.lit(v)).cast("int") for v in values_at_ranks(buyers, column, ranks)] if total else []
        scores.append(sum(passed, F.lit(1)).cast("int").alias(name))
    return buyers.select("user_id", "last_purchase", "purchases", F.col("revenue").cast("double"), *scores)


def bundle_candidates(shop: DataFrame, least_buyers: int = 2, one_in: int = 5000) -> DataFrame:
    """Product pairs that at least ``least_buyers`` buyers, and one in ``one_in`` of all, have both bought.

    ``lift`` compares their number with what independent purchases would give.

    Fewer buyers than a pair needs cannot make it frequent on their own.  So
    that many of those with the most products are set aside: pairs are formed
    from all other baskets, and the large ones are only asked whether they hold
    them.  No basket with very many products is ever paired with itself.
    """
    baskets = checkpointed(shop.select("user_id", "product_id").distinct())
    buyers = baskets.select(F.count_distinct("user_id")).first()[0]
    needed = max(least_buyers, -(-buyers // one_in))
    products = checkpointed(baskets.groupBy("product_id").agg(F.count("user_id").alias("buyers"))
                            .where(F.col("buyers") >= needed))
    # Products with too few buyers are in no pair; without them most baskets are small.
    kept = baskets.where("user_id IS NOT NULL").join(products.select("product_id"), "product_id")
    sizes = kept.groupBy("user_id").agg(F.count("*").alias("size"))
    above = F.sum("buyers").over(Window.orderBy(F.desc("size")))
    cut = (sizes.groupBy("size").agg(F.count("*").alias("buyers"))  # a row per basket size
           .withColumn("above", above).where(F.col("above") < needed).agg(F.min("size")).first()[0])
    heavy = sizes.where(F.col("size") >= cut) if cut else sizes.limit(0)
    heavy = checkpointed(heavy.select("user_id"))
    light = kept.join(heavy, "user_id", "left_anti")
    large = checkpointed(kept.join(heavy, "user_id", "left_semi"))

    a, b = (light.select("user_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = (a.join(b, "user_id").where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count("*").alias("light")))
    # At most this many large baskets can hold the pair as well.
    room = large.groupBy("product_id").agg(F.count("*").alias("room"))
    for name in ("product_a", "product_b"):
        pairs = pairs.join(room.withColumnsRenamed({"product_id": name, "room": f"room_{name}"}), name, "left")
    more = F.coalesce(F.least(*[F.coalesce(f"room_{n}", F.lit(0)) for n in ("product_a", "product_b")]), F.lit(0))
    likely = checkpointed(pairs.where(F.col("light") + more >= needed).select("product_a", "product_b", "light"))
    holders = (likely.join(large.withColumnRenamed("product_id", "product_a"), "product_a")
               .join(large.withColumnRenamed("product_id", "product_b"), ["user_id", "product_b"])
               .groupBy("product_a", "product_b").agg(F.count("*").alias("heavy")))
    found = (likely.join(holders, ["product_a", "product_b"], "left")
             .withColumn("buyers_both", F.col("light") + F.coalesce("heavy", F.lit(0)))
             .where(F.col("buyers_both") >= needed))
    for name in ("a", "b"):
        found = found.join(products.withColumnsRenamed({"product_id": f"product_{name}", "buyers": f"buyers_{name}"}),
                           f"product_{name}")
    expected = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return found.select("product_a", "product_b", "buyers_a", "buyers_b", "buyers_both",
                        (F.col("buyers_both").cast("double") * buyers / expected).alias("lift"))


def revenue_change_drivers(shop: DataFrame) -> DataFrame:
    """Each category's change in revenue since the month before, split into five effects that add up to it.

    Revenue is a product of buyers, purchases per buyer, the category's share of
    purchases, its mean price and the part of the price that is paid.  Every
    factor's effect is the logarithm of its growth times the logarithmic mean of
    both revenues.  Null where a month has no positive totals to compare.

    Totals per month and category report to their own month and to the next, so
    purchases are added up once and months need no join with each other.
    """
    sold = shop.withColumn("final_price", nan_to_null("final_price")).where(
        "category IS NOT NULL AND final_price IS NOT NULL AND month IS NOT NULL")
    totals = sold.groupBy("month", "category").agg(
        F.count("*").alias("sales"), _zero("final_price").alias("paid"),
        F.coalesce(F.sum(exact(nan_to_null("price"))), F.lit(0)).alias("price"))
    buyers = sold.groupBy("month").agg(F.count_distinct("user_id").alias("buyers"))
    all_sales = F.sum("sales").over(Window.partitionBy("month"))  # a row per category
    figures = totals.withColumn("all_sales", all_sales).join(buyers, "month")
    names = ["buyers", "all_sales", "sales", "price", "paid"]
    reports = F.array(*[F.struct((F.col("month") + later).alias("month"), F.lit(later).alias("later"))
                        for later in (0, 1)])
    pairs = (figures.select("category", *names, F.inline(reports)).where(F.col("month").between(2, 12))
             .groupBy("month", "category").agg(
        *[F.max(F.when(F.col("later") == later, F.col(name))).alias(f"{name}_{later}")
          for name in names for later in (0, 1)]))

    def growth(over: str, under: str | None = None) -> F.Column:
        now, before = (F.col(f"{over}_{i}").cast("double") / (F.col(f"{under}_{i}") if under else 1) for i in (0, 1))
        return F.ln(F.try_divide(now, before))

    revenue, previous = (F.coalesce(F.col(f"paid_{i}"), F.lit(0)) for i in (0, 1))
    change = (revenue - previous).cast("double")
    mean = F.when(revenue == previous, revenue.cast("double")).otherwise(
        change / F.log1p(change / previous.cast("double")))
    comparable = F.least(*[F.coalesce(F.col(f"{n}_{i}"), F.lit(0)) for n in ("paid", "price") for i in (0, 1)]) > 0
    factors = {"buyers": ("buyers",), "frequency": ("all_sales", "buyers"), "mix": ("sales", "all_sales"),
               "price": ("price", "sales"), "discount": ("paid", "price")}
    return pairs.select(
        "month", "category", revenue.cast("double").alias("revenue"), previous.cast("double").alias("previous_revenue"),
        *[F.when(comparable, mean * growth(*columns)).alias(f"{name}_effect") for name, columns in factors.items()])
