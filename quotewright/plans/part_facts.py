"""Per-part ERP facts, aggregated into one row per part with a single scan of each table.

Builds, sales, items and requests are tagged, unioned and aggregated together, first by part and
revision and then by part. The part number is never used as a join key, which avoids join fan-out
and skew from hot parts.

Totals use partial aggregation. For the latest jobs and sales, each part's rows are ranked within
salt buckets. Only the top N per bucket are collected, then merged into the overall top N.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewright.functions import money
from quotewright.functions.columns import Expression, as_column, exprs, coalesce_zero
from quotewright.functions.dates import day_of
from quotewright.operators.joins import (
    is_short_list,
    semi_join_reduce,
    prefilter_if_broadcastable,
    union_all,
)
from quotewright.plans import facts
from quotewright.plans.average_cost import is_eligible
from quotewright.settings import Lookback, TrimRule
from quotewright.sources.erp import Erp
from quotewright.sources.scratch import materialize

# Number of most recent sales per part that are considered for the quoting price.
RECENT_SALES_LIMIT = 5

# Sort by date and order number descending, then by order line ascending.
_LATEST_SALES_SQL = f"""slice(array_sort(flatten(collect_list(sales)), (a, b) -> CASE
    WHEN (a.at, a.number, b.line) > (b.at, b.number, a.line) THEN -1
    WHEN (a.at, a.number, b.line) < (b.at, b.number, a.line) THEN 1
    ELSE 0 END), 1, {RECENT_SALES_LIMIT})"""


def part_facts(
    erp: Erp,
    requests: DataFrame | None,
    lookback: Lookback = Lookback(),
    rule: TrimRule = TrimRule(),
    parts: DataFrame | None = None,
) -> DataFrame:
    """Enrich ``requests``, which must have one row per ``part_number``, with per-part facts.

    If ``requests`` is None, return a row for every part with an item, a build or a sale. Adds the
    following columns:

    - ``total_builds``, and ``revision_builds`` for each non-null revision;
    - ``sales_lines``, ``revenue_<year>`` for each year, ``sales_list`` (the latest sales) and
      ``basis`` (the latest of those with a positive price);
    - ``item_averages``: the trimmed ``average_cost`` and ``items`` count of each ``revision`` in
      the item master, excluding revisions without an average;
    - ``first_standard_cost`` and ``last_cost`` (the latest known unit cost).

    Spark overestimates the size of ``requests`` when it is the result of a join. Also passing
    ``parts`` as a plain key list lets it detect a small input and avoid shuffling the large tables.
    """
    if parts is None and requests is not None:
        parts = requests.select("part_number")
    source = erp if parts is None else erp.for_parts(parts, lookback.start)
    source.require(*facts.HISTORY_TABLES)
    items = (
        source.items
        if parts is None
        else prefilter_if_broadcastable(source.items, parts)
    )
    tagged_dfs = [
        _rank_events(source, parts, lookback),
        items.selectExpr(
            "part_number", "revision", "struct(facility, standard_cost) AS item"
        ),
    ]
    revision_aggs, part_aggs = _aggregate_columns(lookback, rule)
    if requests is not None:
        tagged_dfs.append(requests.selectExpr("part_number", "struct(*) AS request"))
        revision_aggs, part_aggs = (
            [*aggs, F.expr("max(request) AS request")]
            for aggs in (revision_aggs, part_aggs)
        )
    aggregated = (
        union_all(tagged_dfs, fill_missing=True)
        .groupBy("part_number", "revision")
        .agg(*revision_aggs)
        .groupBy("part_number")
        .agg(*part_aggs)
    )
    if requests is not None:
        aggregated = (
            aggregated.filter("request IS NOT NULL")
            .drop("part_number")
            .select("request.*", "*")
        )
    return _add_derived_columns(aggregated.drop("request"), rule)


def quoted_sale_columns(
    ordered_at: Expression,
    order_no: Expression,
    quantity: Expression,
    amount: Expression,
) -> list[Column]:
    """Return a sale's profile columns, with quantity in whole units and price rounded to cents."""
    units = money.whole_units(quantity)
    total_value = coalesce_zero(amount)
    return [
        day_of(ordered_at).alias("OrderDate"),
        units.alias("Qty"),
        as_column(order_no).alias("SONumber"),
        total_value.alias("TotalValue"),
        money.quoted_price(total_value, units).alias("UnitPrice"),
    ]


def _rank_events(erp: Erp, parts: DataFrame | None, lookback: Lookback) -> DataFrame:
    """Union builds and sales and add a recency ``rank`` within each salted window partition."""

    def should_prefilter(df: DataFrame) -> bool:
        # A long part list is not worth an extra shuffle, as unrequested parts are dropped later.
        return parts is not None and is_short_list(parts, df, ratio=10)

    jobs = facts.get_builds(erp, lookback.start).filter("part_number IS NOT NULL")
    jobs = semi_join_reduce(jobs, parts) if should_prefilter(jobs) else jobs
    costs = erp.job_costs.withColumns(
        {"amount": money.total_cost(), "booked": F.lit(True)}
    )
    if (
        filtered_costs := prefilter_if_broadcastable(costs, jobs.select("job_no"))
    ) is not costs:
        # A left join can only broadcast its right side. Materialize so Spark knows the filtered size.
        costs = materialize(filtered_costs.select("job_no", "amount", "booked"))
    builds = jobs.join(costs, "job_no", "left").select(
        *exprs("part_number", "revision", "released_at AS at", "job_no AS number"),
        *exprs("quantity", "amount", "false AS is_sale"),
        (is_eligible(lookback.start) & F.col("booked")).alias("is_sampled"),
    )
    sales_lines = facts.get_sales(
        erp,
        parts=parts if should_prefilter(erp.order_lines) else None,
        since=lookback.start,
    )
    sales = sales_lines.selectExpr(
        *(
            "part_number",
            "ordered_at AS at",
            "order_no AS number",
            "order_line AS line",
        ),
        *("quantity", "amount", "true AS is_sale"),
    )
    num_buckets = int(erp.spark.conf.get("spark.sql.shuffle.partitions"))
    recency_window = Window.partitionBy(
        "part_number",
        "is_sale",
        "is_sampled",
        F.pmod(F.xxhash64("number", "line"), num_buckets),
    ).orderBy(F.desc("at"), F.desc("number"), "line")
    events = union_all([builds, sales], fill_missing=True)
    return events.withColumn("rank", F.row_number().over(recency_window))


def _aggregate_columns(
    lookback: Lookback, rule: TrimRule
) -> tuple[list[Column], list[Column]]:
    """Return the aggregate expressions for both stages: by part and revision, then by part."""
    latest_jobs_sql = (
        f"slice(sort_array(flatten(collect_list(jobs)), false), 1, {rule.newest:d})"
    )
    sale_struct = (
        "struct(at, number, line, quantity, CAST(amount AS decimal(17,5)) AS amount)"
    )
    years = lookback.calendar_years
    revision_aggs = exprs(
        "count_if(NOT is_sale) AS Builds",
        "count_if(is_sale) AS sales_lines",
        *(
            f"sum(amount) FILTER (WHERE is_sale AND year(at) = {y}) AS revenue_{y}"
            for y in years
        ),
        f"collect_list({sale_struct}) FILTER (WHERE is_sale AND rank <= {RECENT_SALES_LIMIT}) AS sales",
        f"""collect_list(struct(at, number, revision, quantity, amount))
            FILTER (WHERE is_sampled AND rank <= {rule.newest:d}) AS jobs""",
        """max(struct(at, number, quantity, amount))
            FILTER (WHERE NOT is_sale AND quantity <> 0 AND amount IS NOT NULL) AS last_job""",
        "count(item) AS items",
        "min(struct(revision, item)) FILTER (WHERE item.standard_cost IS NOT NULL) AS first_item",
    )
    part_aggs = exprs(
        "sum(Builds) AS total_builds",
        """sort_array(collect_list(struct(revision, Builds))
            FILTER (WHERE revision IS NOT NULL AND Builds > 0)) AS revision_builds""",
        *(
            f"sum({name}) AS {name}"
            for name in ["sales_lines", *(f"revenue_{y}" for y in years)]
        ),
        f"{_LATEST_SALES_SQL} AS sales",
        f"{latest_jobs_sql} AS jobs",
        "max(last_job) AS last_job",
        "collect_list(struct(revision, items)) FILTER (WHERE items > 0) AS revisions",
        "min(first_item).item.standard_cost AS first_standard_cost",
    )
    return revision_aggs, part_aggs


def _add_derived_columns(parts: DataFrame, rule: TrimRule) -> DataFrame:
    """Derive unit prices from each part's latest ``sales`` and trimmed mean costs from ``jobs``."""

    def to_quoted_sale(sale: Column) -> Column:
        return F.struct(
            *quoted_sale_columns(
                sale["at"], sale["number"], sale["quantity"], sale["amount"]
            )
        )

    def to_job_cost(job: Column) -> Column:
        cost = money.unit_cost(job["amount"], job["quantity"]).alias("unit_cost")
        return F.struct(
            cost, job["number"].alias("number"), job["revision"].alias("revision")
        )

    def add_average_cost(entry: Column) -> Column:
        revision_jobs = F.filter(
            "kept", lambda job: job["revision"] == entry["revision"]
        )
        costs = F.array_compact(revision_jobs["unit_cost"])
        return entry.withField(
            "average_cost", money.safe_divide(money.array_sum(costs), F.size(costs))
        )

    jobs_by_cost = F.sort_array(F.transform("jobs", to_job_cost))
    trimmed_jobs = F.slice(
        jobs_by_cost, rule.first_rank, rule.last_rank - rule.first_rank + 1
    )
    averages = F.filter(
        F.transform("revisions", add_average_cost),
        lambda entry: entry.average_cost.isNotNull(),
    )
    return (
        parts.withColumns(
            {"sales_list": F.transform("sales", to_quoted_sale), "kept": trimmed_jobs}
        )
        .withColumns(
            {
                "basis": F.expr(
                    "get(filter(sales_list, sale -> sale.UnitPrice > 0), 0)"
                ),
                "item_averages": averages,
                "last_cost": money.unit_cost("last_job.amount", "last_job.quantity"),
            }
        )
        .drop("sales", "jobs", "kept", "revisions", "last_job")
    )
