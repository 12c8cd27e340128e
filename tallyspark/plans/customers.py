"""Customer roles, coverage audits and customer analytics.

The coverage analyses join to role tables that are not unique per key and
keep that multiplicity, so sales repeat once per matching row (a store with three
contacts counts each order three times). Instead of fanning every order out,
orders are summed per key first and the sums are multiplied by the number of
matching role rows, which is exact for decimal sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import approx_distinct, as_double, days_between, month_label, percent, quarter_label, round_whole, year_of
from tallyspark.operators.cleaning import latest_orders, not_cancelled
from tallyspark.operators.graph import connected_components
from tallyspark.operators.joins import vendor_contact_pairs
from tallyspark.operators.lineage import cut_lineage
from tallyspark.operators.periods import month_index
from tallyspark.operators.ranking import global_positions
from tallyspark.plans.common import order_lines

INDIVIDUAL = "individual"
STORE = "store"
UNKNOWN = "unknown"


def _sales_per(orders: DataFrame, key: str) -> DataFrame:
    return orders.groupBy(key).agg(F.sum("total_due").alias("_sales"))


def _times(amount: Column, multiplicity: Column) -> Column:
    return amount * multiplicity.cast("decimal(20,0)")


def individual_coverage(order_header: DataFrame, individual: DataFrame) -> DataFrame:
    """Unrounded sales per ordering customer with the matching individual key or NULL."""
    sales = _sales_per(latest_orders(order_header), "customer_id")
    ind = individual.select("customer_id", F.col("customer_id").alias("individual_customer_id"))
    return sales.join(ind, "customer_id", "left").select(
        "customer_id", "individual_customer_id", as_double("_sales").alias("sales")
    )


def individual_sales(order_header: DataFrame, individual: DataFrame) -> DataFrame:
    """``individual_coverage`` for customers that are known individuals only."""
    return individual_coverage(order_header, individual).where(F.col("individual_customer_id").isNotNull())


def _pair_counts(vendor: DataFrame) -> DataFrame:
    return vendor_contact_pairs(vendor).groupBy("contact_id").agg(F.count(F.lit(1)).alias("_pairs"))


def vendor_contact_coverage(order_header: DataFrame, vendor: DataFrame) -> DataFrame:
    """Sales per order contact, once per vendor-contact pair it matches."""
    sales = _sales_per(latest_orders(order_header), "contact_id")
    j = sales.join(_pair_counts(vendor), "contact_id", "left")
    matched = F.col("_pairs").isNotNull()
    return j.select(
        "contact_id",
        F.when(matched, F.col("contact_id")).alias("vendor_contact_id"),
        as_double(_times(F.col("_sales"), F.coalesce(F.col("_pairs"), F.lit(1)))).alias("sales"),
    )


def vendor_contact_sales(order_header: DataFrame, vendor: DataFrame) -> DataFrame:
    """``vendor_contact_coverage`` for contacts that belong to a vendor only."""
    return vendor_contact_coverage(order_header, vendor).where(F.col("vendor_contact_id").isNotNull())


def non_individual_vendor_sales(
    order_header: DataFrame, individual: DataFrame, contact: DataFrame, vendor: DataFrame
) -> DataFrame:
    """Sales of non-individual customers whose order contact exists and is a vendor's."""
    sales = latest_orders(order_header).groupBy("customer_id", "contact_id").agg(F.sum("total_due").alias("_sales"))
    kept = sales.join(individual.select("customer_id"), "customer_id", "left_anti").join(
        contact.select("contact_id"), "contact_id", "left_semi"
    )
    pairs = vendor_contact_pairs(vendor).groupBy("vendor_id", "contact_id").agg(F.count(F.lit(1)).alias("_pairs"))
    return kept.join(pairs, "contact_id").select(
        "customer_id",
        F.lit(None).cast("bigint").alias("individual_customer_id"),
        "contact_id",
        "vendor_id",
        as_double(_times(F.col("_sales"), F.col("_pairs"))).alias("sales"),
    )


def vendor_account_sales(order_header: DataFrame, vendor: DataFrame) -> DataFrame:
    """Sales under account numbers a vendor also holds, once per matching vendor."""
    sales = _sales_per(latest_orders(order_header), "account_number")
    accounts = vendor.groupBy("account_number").agg(F.count(F.lit(1)).alias("_vendors"))
    return sales.join(accounts, "account_number").select(
        "account_number",
        F.col("account_number").alias("vendor_account_number"),
        as_double(_times(F.col("_sales"), F.col("_vendors"))).alias("sales"),
    )


def _store_contact_counts(store_contact: DataFrame) -> DataFrame:
    return store_contact.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_contacts"))


def store_coverage(order_header: DataFrame, store_contact: DataFrame) -> DataFrame:
    """Rounded sales per ordering customer, repeated per store contact, with
    the matching store key or NULL."""
    sales = _sales_per(latest_orders(order_header), "customer_id")
    j = sales.join(_store_contact_counts(store_contact), "customer_id", "left")
    matched = F.col("_contacts").isNotNull()
    return j.select(
        "customer_id",
        F.when(matched, F.col("customer_id")).alias("store_customer_id"),
        as_double(round_whole(_times(F.col("_sales"), F.coalesce(F.col("_contacts"), F.lit(1))))).alias("sales"),
    )


def store_sales(order_header: DataFrame, store_contact: DataFrame) -> DataFrame:
    """``store_coverage`` for store customers only."""
    return store_coverage(order_header, store_contact).where(F.col("store_customer_id").isNotNull())


def customer_roles(individual: DataFrame, store_contact: DataFrame) -> DataFrame:
    """One row per customer in either role table.

    ``is_individual``, ``store_contacts`` (0 when not a store) and
    ``customer_type``: individual wins over store.
    """
    ind = individual.select("customer_id").distinct().withColumn("is_individual", F.lit(True))
    roles = ind.join(_store_contact_counts(store_contact), "customer_id", "full")
    is_ind = F.coalesce(F.col("is_individual"), F.lit(False))
    contacts = F.coalesce(F.col("_contacts"), F.lit(0))
    return roles.select(
        "customer_id",
        is_ind.alias("is_individual"),
        contacts.alias("store_contacts"),
        F.when(is_ind, F.lit(INDIVIDUAL)).when(contacts > 0, F.lit(STORE)).otherwise(F.lit(UNKNOWN)).alias(
            "customer_type"
        ),
    )


def _typed(orders: DataFrame, roles: DataFrame) -> DataFrame:
    return orders.join(roles, "customer_id", "left").withColumn(
        "customer_type", F.coalesce(F.col("customer_type"), F.lit(UNKNOWN))
    )


def customer_join_duplicates(order_header: DataFrame, individual: DataFrame, store_contact: DataFrame) -> DataFrame:
    """How many rows each order becomes under the raw role joins.

    A raw join to individual (unique per customer) and then to every store
    contact turns an order into max(1, contacts) rows; the count is computed
    from the role table rather than by materialising the copies.
    """
    orders = latest_orders(order_header).select("order_id", "customer_id")
    typed = _typed(orders, customer_roles(individual, store_contact))
    contacts = F.coalesce(F.col("store_contacts"), F.lit(0))
    return typed.select(
        "order_id",
        "customer_id",
        F.when(F.col("is_individual"), F.col("customer_id")).alias("individual_customer_id"),
        F.when(contacts > 0, F.col("customer_id")).alias("store_customer_id"),
        "customer_type",
        F.greatest(contacts, F.lit(1)).cast("bigint").alias("dup_count"),
    ).orderBy(F.col("dup_count").desc(), "order_id")


def orders_with_customer_type(order_header: DataFrame, individual: DataFrame, store_contact: DataFrame) -> DataFrame:
    """Every order, all header columns unchanged, plus ``customer_type``.

    The roles are reduced to one row per customer before the join, so no
    order repeats however many contacts its store has.
    """
    orders = latest_orders(order_header)
    roles = customer_roles(individual, store_contact).select("customer_id", "customer_type")
    return _typed(orders, roles).select(*order_header.columns, "customer_type")


def customer_type_summary(order_header: DataFrame, individual: DataFrame, store_contact: DataFrame) -> DataFrame:
    """Customers, orders and sales per customer type, free of contact fan-out."""
    per_customer = latest_orders(order_header).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("total_due").alias("_sales")
    )
    roles = customer_roles(individual, store_contact).select("customer_id", "customer_type")
    return (
        _typed(per_customer, roles)
        .groupBy("customer_type")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("_orders").cast("bigint").alias("orders"),
            as_double(F.sum("_sales")).alias("sales"),
        )
        .orderBy("customer_type")
    )


def customer_lifetime_value(order_header: DataFrame) -> DataFrame:
    """Lifetime orders, sales, average order value and activity span per customer
    (cancelled orders excluded)."""
    orders = not_cancelled(latest_orders(order_header))
    agg = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_due").alias("_sales"),
        F.count("total_due").alias("_priced"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )
    return agg.select(
        "customer_id",
        "orders",
        as_double("_sales").alias("lifetime_sales"),
        F.try_divide(as_double("_sales"), F.col("_priced").cast("double")).alias("avg_order_value"),
        "first_order_ts",
        "last_order_ts",
        days_between("last_order_ts", "first_order_ts").cast("int").alias("active_days"),
    )


def customer_rfm_segments(order_header: DataFrame, reference_date: str = "2025-07-01") -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer (5 is best).

    Each measure sorts all customers worst first, ties by customer id; the
    i-th of n scores ceil(5 i / n). Positions come from a distributed range
    sort, never from a single-partition window.
    """
    orders = not_cancelled(latest_orders(order_header)).where(F.col("total_due").isNotNull())
    # One row per customer, feeding three rankings and the final join: checkpointed
    # so the orders are read and reduced once.
    base = cut_lineage(
        orders.groupBy("customer_id")
        .agg(
            F.max("order_ts").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("total_due").alias("_monetary"),
        )
        .select(
            "customer_id",
            days_between(F.lit(reference_date).cast("timestamp_ntz"), F.col("_last")).cast("int").alias("recency_days"),
            "frequency",
            "_monetary",
        )
    )

    def score(order: list[Column], name: str) -> DataFrame:
        ranked = global_positions(base, order, "_pos", "_n")
        # ceil(5 i / n) in integers: (5 i + n - 1) div n
        return ranked.select(
            "customer_id", F.expr("(5 * _pos + _n - 1) div _n").cast("int").alias(name)
        )

    r = score([F.col("recency_days").desc(), F.col("customer_id")], "r_score")
    f = score([F.col("frequency"), F.col("customer_id")], "f_score")
    m = score([F.col("_monetary"), F.col("customer_id")], "m_score")
    out = base.join(r, "customer_id").join(f, "customer_id").join(m, "customer_id")
    return out.select(
        "customer_id",
        "recency_days",
        "frequency",
        as_double("_monetary").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias(
            "rfm_code"
        ),
    )


def customer_cohort_retention(order_header: DataFrame) -> DataFrame:
    """Share of each monthly acquisition cohort ordering again in later months.

    Orders collapse to distinct (customer, month) first, so the per-customer
    window sees at most one row per month of the span.
    """
    orders = not_cancelled(latest_orders(order_header))
    active = orders.select("customer_id", F.trunc(F.to_date("order_ts"), "month").alias("month_start")).distinct()
    w = Window.partitionBy("customer_id")
    with_cohort = active.withColumn("_cohort", F.min("month_start").over(w))
    counts = with_cohort.groupBy("_cohort", (month_index("month_start") - month_index("_cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # Every cohort has its month-0 row, so its size is read within the cohort's few rows.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("_cohort"))
    return (
        counts.withColumn("cohort_size", size)
        .select(
            month_label(F.col("_cohort")).alias("cohort_month"),
            F.col("months_since").cast("int").alias("months_since"),
            "active_customers",
            "cohort_size",
            percent("active_customers", "cohort_size").alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since")
    )


def new_vs_returning_revenue(order_header: DataFrame) -> DataFrame:
    """Monthly orders and sales of first-time and returning buyers.

    A customer's first order is a min over (order time, order id) that carries
    the order's total. First orders are summed per month and taken off the
    month's totals, so no join is as large as the orders.
    """
    orders = latest_orders(order_header)

    def monthly(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.groupBy(month_label("order_ts").alias("order_month")).agg(
            F.count(F.lit(1)).alias(f"{prefix}_orders"),
            F.sum("total_due").alias(f"{prefix}_sales"),
            F.count("total_due").alias(f"{prefix}_known"),
        )

    firsts = orders.groupBy("customer_id").agg(F.min(F.struct("order_ts", "order_id", "total_due")).alias("_first")).select("_first.*")
    both = monthly(orders, "all").join(monthly(firsts, "new"), "order_month", "left").fillna(0, ["new_orders", "new_known"])
    returning = F.struct(
        F.lit("returning").alias("buyer_type"),
        (F.col("all_orders") - F.col("new_orders")).alias("orders"),
        F.when(F.col("all_known") > F.col("new_known"), as_double(F.col("all_sales") - F.coalesce("new_sales", F.lit(0)))).alias("sales"),
    )
    new = F.struct(F.lit("new").alias("buyer_type"), F.col("new_orders").alias("orders"), as_double("new_sales").alias("sales"))
    return (
        both.select("order_month", F.explode(F.array(new, returning)).alias("_side"))
        .select("order_month", "_side.*")
        .where(F.col("orders") > 0)
        .orderBy("order_month", "buyer_type")
    )


def repeat_purchase_rate(order_header: DataFrame) -> DataFrame:
    """Share of each year's ordering customers with two or more orders that year."""
    orders = not_cancelled(latest_orders(order_header))
    per_customer = orders.groupBy(year_of("order_ts").alias("order_year"), "customer_id").agg(
        F.count(F.lit(1)).alias("_orders")
    )
    agg = per_customer.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_orders") >= 2).alias("repeat_customers")
    )
    return agg.select(
        F.col("order_year").cast("int").alias("order_year"),
        "customers",
        "repeat_customers",
        percent("repeat_customers", "customers").alias("repeat_rate_pct"),
    ).orderBy("order_year")


def customer_identity_groups(order_header: DataFrame, individual: DataFrame, store_contact: DataFrame) -> DataFrame:
    """Customers linked through shared contacts or account numbers, grouped into parties.

    Customers are linked when they share a contact (individual, store contact
    or order contact) or an account number on their orders. Groups are the
    connected components over every customer id in the three tables.
    """
    orders = latest_orders(order_header)
    contact_edges = (
        individual.select(F.col("customer_id").alias("node"), F.concat(F.lit("c:"), F.col("contact_id").cast("string")).alias("token"))
        .unionByName(
            store_contact.select(F.col("customer_id").alias("node"), F.concat(F.lit("c:"), F.col("contact_id").cast("string")).alias("token"))
        )
        .unionByName(
            orders.select(F.col("customer_id").alias("node"), F.concat(F.lit("c:"), F.col("contact_id").cast("string")).alias("token"))
        )
        .unionByName(
            orders.select(F.col("customer_id").alias("node"), F.concat(F.lit("a:"), F.col("account_number")).alias("token"))
        )
    )
    nodes = (
        order_header.select(F.col("customer_id").alias("node"))
        .unionByName(individual.select(F.col("customer_id").alias("node")))
        .unionByName(store_contact.select(F.col("customer_id").alias("node")))
        .where(F.col("node").isNotNull())
    )
    labels = connected_components(nodes, contact_edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size"
    )


def salesperson_performance(order_header: DataFrame) -> DataFrame:
    """Quarterly sales per salesperson, ranked within the quarter, with share."""
    orders = not_cancelled(latest_orders(order_header)).where(F.col("salesperson_id").isNotNull())
    agg = orders.groupBy(quarter_label("order_ts").alias("order_quarter"), "salesperson_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_due").alias("_sales"),
        F.count_distinct("customer_id").alias("customers"),
    )
    q = Window.partitionBy("order_quarter")
    return agg.select(
        "order_quarter",
        "salesperson_id",
        "orders",
        as_double("_sales").alias("sales"),
        "customers",
        F.rank().over(q.orderBy(F.col("_sales").desc_nulls_last())).cast("int").alias("sales_rank"),
        percent("_sales", F.sum("_sales").over(q)).alias("sales_share_pct"),
    ).orderBy("order_quarter", "sales_rank", "salesperson_id")


def approx_distinct_customers_monthly(order_header: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers and contacts per month over raw rows.

    Each month keeps a HyperLogLog sketch with 2^``lg_config_k`` buckets
    (relative standard error about 1.04 / sqrt(2^k), 0.8% at k = 14). Sketches
    build map-side and merge after the shuffle, so a month's ids never gather
    in one place; below a few thousand values the sketch still holds the
    hashed ids themselves and counts them exactly.
    """
    return (
        order_header.groupBy(month_label("order_ts").alias("order_month"))
        .agg(
            approx_distinct(F.col("customer_id"), lg_config_k).alias("customers"),
            approx_distinct(F.col("contact_id"), lg_config_k).alias("contacts"),
        )
        .orderBy("order_month")
    )


def approx_product_reach(order_header: DataFrame, order_detail: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Lines (exact) and approximate distinct customers per product and order year.

    Lines of existing orders are joined to their order's customer; the
    distinct count is a HyperLogLog sketch built map-side and merged after
    the shuffle, so the hot product's customers never gather in one task.
    """
    rows = order_lines(order_header, order_detail, ["order_ts", "customer_id"], ["product_id"])
    return (
        rows.groupBy("product_id", year_of("order_ts").alias("order_year"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            approx_distinct(F.col("customer_id"), lg_config_k).alias("customers"),
        )
        .select("product_id", F.col("order_year").cast("int").alias("order_year"), "lines", "customers")
        .orderBy("product_id", "order_year")
    )
