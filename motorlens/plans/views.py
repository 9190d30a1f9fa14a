"""Reports for every saved dashboard view at once.

Evaluating views one by one would scan the sales once per view, and joining views to
rows directly would pair every view with every row. Instead:

1. The sales are aggregated once into cells, one per (year, model, region, transmission,
   sales class), holding algebraic partial measures. Grouping sets add roll-up cells in
   which a dimension is "any". The cell count is bounded by the dimensions' value counts,
   not by the number of rows.
2. Each view becomes a few key rows: one per combination of its listed models and label
   ids, with "any" for a dimension it does not filter.
3. Keys and cells meet in an equi-join on the dimension keys and roll-up flags, with the
   year range as a join condition. Each cell a view selects matches exactly one of its
   key rows, so the partial measures add up without double counting.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlens.functions import expressions as X
from motorlens.operators.running_totals import TOTALS_SCHEMA, totals_at_requests
from motorlens.schema import DIMENSIONS, REVENUE_TYPE
from motorlens.sources.tables import SalesTables

# Selection dimensions of a view: the model plus the three label filters' id columns.
VIEW_KEYS: tuple[str, ...] = ("model", "region_id", "transmission_id", "sales_class_id")
_LABEL_LISTS = (("region", "regions"), ("transmission", "transmissions"), ("sales_class", "sales_classes"))


def view_keys(views: DataFrame, tables: SalesTables) -> DataFrame:
    """One row per view and combination of its filter keys.

    Columns: ``view_id, year_from, year_to`` and, per key k, ``_any_k`` (the view does not
    filter on k) and ``_key_k`` (the model or id it selects, null when any). A label list
    naming only unknown labels leaves the view with no key rows: it selects nothing.
    """
    null_str = F.array(F.lit(None).cast("string"))
    v = views.select("view_id", "year_from", "year_to", "stocks", *[c for _, c in _LABEL_LISTS])
    v = v.withColumn("_any_model", F.col("stocks").isNull()).withColumn(
        "_key_model",
        F.explode(
            F.when(F.col("stocks").isNull(), null_str).otherwise(F.array_distinct(F.split("stocks", ",", -1)))
        ),
    )
    for dim, list_col in _LABEL_LISTS:
        fk = DIMENSIONS[dim].foreign_key
        empty = F.size(F.col(list_col)) == 0
        v = v.withColumn(f"_any_{fk}", empty).withColumn(
            "_label", F.explode(F.when(empty, null_str).otherwise(F.array_distinct(F.col(list_col))))
        )
        ids = tables.lookup(dim).select(F.col("id").alias(f"_key_{fk}"), F.col("label").alias("_lookup_label"))
        v = v.join(ids, v["_label"] == ids["_lookup_label"], "left").drop("_label", "_lookup_label")
        v = v.where(F.col(f"_any_{fk}") | F.col(f"_key_{fk}").isNotNull())
    return v.drop("stocks", *[c for _, c in _LABEL_LISTS])


def sales_cells(
    sales: DataFrame, always: Sequence[str], rollable: Sequence[str], extremes: bool = False
) -> DataFrame:
    """Partial measures per cell; ``always`` columns are kept in every cell, each subset of
    ``rollable`` is also rolled up (``_kept_k`` false where k means "any"). With
    ``extremes`` the cells also carry the lowest and highest price and the count of
    non-null units, which roll up as exactly as sums do."""
    always, rollable = list(always), list(rollable)
    extra = (
        [F.min("price_usd").alias("_price_min"), F.max("price_usd").alias("_price_max"),
         F.count("sales_volume").alias("_volume_n")]
        if extremes
        else []
    )
    extra_up = (
        [F.min("_price_min").alias("_price_min"), F.max("_price_max").alias("_price_max"),
         F.sum("_volume_n").alias("_volume_n")]
        if extremes
        else []
    )
    sets = [always + list(sub) for r in range(len(rollable) + 1) for sub in combinations(rollable, r)]
    # First the finest cells (one pass over the rows, combined map-side), then the roll-ups
    # over those cells, so grouping sets multiply cells rather than rows.
    finest = (
        sales.where(F.col("year").isNotNull())
        .groupBy(*always, *rollable)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum("sales_volume").alias("_volume"),
            F.sum("price_usd").alias("_price_sum"),
            F.count("price_usd").alias("_price_n"),
            F.sum(X.revenue_of()).alias("_revenue"),
            *extra,
        )
    )
    return finest.groupingSets(sets, *always, *rollable).agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_volume").alias("_volume"),
        F.sum("_price_sum").alias("_price_sum"),
        F.sum("_price_n").alias("_price_n"),
        F.sum("_revenue").alias("_revenue"),
        *extra_up,
        *[(1 - F.grouping(k)).cast("boolean").alias(f"_kept_{k}") for k in rollable],
    )


def _match(keys: DataFrame, cells: DataFrame, rollable: Sequence[str], equal: Sequence[str] = ()) -> DataFrame:
    """Join view keys to cells: roll-up flags and keys equal for ``rollable``, plain key
    equality for ``equal``, year within the view's range."""
    cond: list[Column] = [
        cells["year"] >= keys["year_from"],
        cells["year"] <= keys["year_to"],
    ]
    for k in rollable:
        cond.append(cells[f"_kept_{k}"] == ~keys[f"_any_{k}"])
        cond.append(cells[k].eqNullSafe(keys[f"_key_{k}"]))
    for k in equal:
        cond.append(cells[k] == keys[f"_key_{k}"])
    return keys.join(cells, cond, "inner")


def _measures() -> list[Column]:
    return [
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_volume"), F.lit(0)).cast("bigint").alias("volume"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
        X.safe_divide(F.sum("_price_sum").cast("double"), F.sum("_price_n").cast("double")).alias("avg_price"),
    ]


def view_totals(views: DataFrame, tables: SalesTables) -> DataFrame:
    """Rows, units, revenue and mean price of every saved view; views selecting nothing
    get zero counts and a null mean."""
    keys = view_keys(views, tables)
    cells = sales_cells(tables.sales, ["year"], VIEW_KEYS)
    totals = _match(keys, cells, VIEW_KEYS).groupBy("view_id").agg(*_measures())
    every = views.select("view_id").distinct()
    return every.join(totals, "view_id", "left").select(
        "view_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("volume", F.lit(0)).cast("bigint").alias("volume"),
        F.coalesce("revenue", F.lit(0).cast(REVENUE_TYPE)).alias("revenue"),
        "avg_price",
    )


# Shares into which the combinations of year and keys are dealt. Every request goes to each.
_SHARES = 32


def _selections(views: DataFrame, tables: SalesTables) -> DataFrame:
    """``view_id`` and ``selection``: the years and, per key, the models or ids that a view
    selects, null when it doesn't filter on the key."""
    listed = [F.when(F.col("stocks").isNotNull(), F.array_distinct(F.split("stocks", ",", -1))).alias("model")]
    for dim, list_col in _LABEL_LISTS:
        entries = tables.lookup(dim).where(F.col("id").isNotNull()).agg(F.collect_list(F.struct("label", "id")).alias(f"_{dim}"))
        views = views.crossJoin(entries)
        named = F.filter(f"_{dim}", lambda entry: F.array_contains(list_col, entry["label"]))
        listed.append(F.when(F.size(list_col) != 0, F.transform(named, lambda entry: entry["id"])).alias(DIMENSIONS[dim].foreign_key))
    return views.select("view_id", F.struct("year_from", "year_to", *listed).alias("selection"))


def _totals_when_saved(views: DataFrame, tables: SalesTables) -> DataFrame:
    """Rows, units and revenue that each view selected at its own ``requested_at``.

    The sales are shuffled once, into shares of the combinations of year and keys. In each
    share, sales and requests are read in order of time, while totals are kept per combination.
    """
    requests = _selections(views, tables).join(views.select("view_id", F.col("requested_at").alias("at")), "view_id")
    requests = requests.where("at is not null and selection.year_from <= selection.year_to")
    cell = ["year", *VIEW_KEYS]
    sales = tables.sales.where("year is not null and loaded_at is not null").select(
        F.pmod(F.xxhash64(*cell), F.lit(_SHARES)).cast("int").alias("share"), F.col("loaded_at").alias("at"), *cell, "price_usd", "sales_volume"
    )
    asked = requests.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))))
    events = sales.unionByName(asked, allowMissingColumns=True).repartitionById(_SHARES, "share")
    # Nulls come first: sales loaded at the time of a request count for it.
    ordered = events.sortWithinPartitions("at", "view_id").select(
        "view_id", "selection", *cell,
        F.coalesce("sales_volume", F.lit(0)).cast("bigint").alias("volume"),
        F.coalesce(X.revenue_of(), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
    )
    parts = ordered.mapInArrow(totals_at_requests(list(VIEW_KEYS)), TOTALS_SCHEMA)
    return parts.groupBy("view_id").agg(F.sum("_rows").alias("rows_then"), F.sum("_volume").alias("volume_then"), F.sum("_revenue").alias("revenue_then"))


def view_changes_since_saved(views: DataFrame, tables: SalesTables) -> DataFrame:
    """The totals that every saved view showed when it was saved, beside those of today, and
    whether records were added to it since."""
    both = view_totals(views, tables).join(_totals_when_saved(views, tables), "view_id", "left")
    known = lambda name, dtype: F.coalesce(name, F.lit(0)).cast(dtype).alias(name)
    out = both.select(
        "view_id",
        known("rows_then", "bigint"),
        F.col("rows").alias("rows_now"),
        known("volume_then", "bigint"),
        F.col("volume").alias("volume_now"),
        known("revenue_then", REVENUE_TYPE),
        F.col("revenue").alias("revenue_now"),
    )
    return out.withColumn("changed", F.col("rows_now") > F.col("rows_then"))


def view_model_price_trend(views: DataFrame, tables: SalesTables) -> DataFrame:
    """Mean unit price per (view, model, year) for every saved view."""
    keys = view_keys(views, tables)
    rollable = ("region_id", "transmission_id", "sales_class_id")
    cells = sales_cells(tables.sales, ["year", "model"], rollable)
    listed = _match(keys.where(~F.col("_any_model")), cells, rollable, equal=["model"])
    every = _match(keys.where(F.col("_any_model")), cells, rollable)
    both = listed.unionByName(every)
    return both.groupBy("view_id", "model", "year").agg(
        X.safe_divide(F.sum("_price_sum").cast("double"), F.sum("_price_n").cast("double")).alias("avg_price")
    )


def view_region_volume(views: DataFrame, tables: SalesTables) -> DataFrame:
    """Units and mean unit price per (view, region label) for every saved view."""
    keys = view_keys(views, tables)
    rollable = ("model", "transmission_id", "sales_class_id")
    cells = sales_cells(tables.sales, ["year", "region_id"], rollable)
    listed = _match(keys.where(~F.col("_any_region_id")), cells, rollable, equal=["region_id"])
    every = _match(keys.where(F.col("_any_region_id")), cells, rollable)
    both = listed.unionByName(every).select(
        "view_id", F.col("region_id").alias("_rid"), "_volume", "_price_sum", "_price_n"
    )
    regions = tables.lookup("region").select(F.col("id").alias("_rid"), F.col("label").alias("region"))
    labelled = both.join(regions, "_rid", "inner")
    return labelled.groupBy("view_id", "region").agg(
        F.coalesce(F.sum("_volume"), F.lit(0)).cast("bigint").alias("volume"),
        X.safe_divide(F.sum("_price_sum").cast("double"), F.sum("_price_n").cast("double")).alias("avg_price"),
    )



def view_fuel_share(views: DataFrame, tables: SalesTables) -> DataFrame:
    """Units and share of units (1 decimal) per (view, fuel label) for every saved view.

    The share divides by the units of the view's labelled fuel rows, like the dashboard's
    fuel share; rows without a fuel label form no group and stay outside the total.
    """
    keys = view_keys(views, tables)
    cells = sales_cells(tables.sales, ["year", "fuel_type_id"], VIEW_KEYS)
    matched = _match(keys, cells, VIEW_KEYS).select("view_id", F.col("fuel_type_id").alias("_fid"), "_volume")
    fuels_ = tables.lookup("fuel_type").select(F.col("id").alias("_fid"), F.col("label").alias("fuel_type"))
    per_fuel = matched.join(fuels_, "_fid", "inner").groupBy("view_id", "fuel_type").agg(
        F.coalesce(F.sum("_volume"), F.lit(0)).cast("bigint").alias("volume")
    )
    totals = per_fuel.groupBy("view_id").agg(F.sum("volume").alias("_total"))
    share = X.round_half_even(X.safe_divide(F.col("volume") * F.lit(100.0), F.col("_total").cast("double")), 1)
    return per_fuel.join(totals, "view_id").select("view_id", "fuel_type", "volume", share.alias("share_pct"))


def view_color_metrics(views: DataFrame, tables: SalesTables) -> DataFrame:
    """The colour metrics of every saved view: per (view, colour label) units, non-null
    unit counts, mean price (2 decimals), lowest and highest price, share of the view's
    labelled units (1 decimal), revenue, and the colour's position by units descending
    then label within its view.

    Rows without a colour label form no group and stay outside the share's total. The
    position window is partitioned by view, so each window holds one view's colours.
    """
    keys = view_keys(views, tables)
    cells = sales_cells(tables.sales, ["year", "color_id"], VIEW_KEYS, extremes=True)
    matched = _match(keys, cells, VIEW_KEYS).select(
        "view_id", F.col("color_id").alias("_cid"), "_volume", "_volume_n", "_price_sum", "_price_n",
        "_price_min", "_price_max", "_revenue",
    )
    colors = tables.lookup("color").select(F.col("id").alias("_cid"), F.col("label").alias("color"))
    per_color = matched.join(colors, "_cid", "inner").groupBy("view_id", "color").agg(
        F.coalesce(F.sum("_volume"), F.lit(0)).cast("bigint").alias("volume"),
        F.coalesce(F.sum("_volume_n"), F.lit(0)).cast("bigint").alias("records"),
        X.round_half_even(
            X.safe_divide(F.sum("_price_sum").cast("double"), F.sum("_price_n").cast("double")), 2
        ).alias("avg_price"),
        F.min("_price_min").alias("min_price"),
        F.max("_price_max").alias("max_price"),
        F.coalesce(F.sum("_revenue"), F.lit(0).cast(REVENUE_TYPE)).cast(REVENUE_TYPE).alias("revenue"),
    )
    per_view = Window.partitionBy("view_id")
    total = F.sum("volume").over(per_view).cast("double")
    share = X.round_half_even(X.safe_divide(F.col("volume") * F.lit(100.0), total), 1)
    position = F.row_number().over(per_view.orderBy(F.col("volume").desc(), F.col("color").asc())).cast("int")
    return per_color.select(
        "view_id", "color", "volume", "records", "avg_price", "min_price", "max_price",
        share.alias("share_pct"), "revenue", position.alias("position"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VIEW_SELECTION_SQL = """
WITH v AS (
    SELECT view_id, year_from, year_to, regions, transmissions, sales_classes,
           CASE WHEN stocks IS NULL THEN NULL ELSE string_split(stocks, ',') END AS models
    FROM saved_views
)
, ids AS (
    SELECT v.view_id,
           (SELECT list(id) FROM region_lookup r WHERE list_contains(v.regions, r.region)) AS region_ids,
           (SELECT list(id) FROM transmission_lookup t WHERE list_contains(v.transmissions, t.transmission))
             AS transmission_ids,
           (SELECT list(id) FROM sales_class_lookup c WHERE list_contains(v.sales_classes, c.sales_class))
             AS sales_class_ids
    FROM v
)
, picked AS (
    SELECT v.view_id, s.*
    FROM v JOIN ids USING (view_id) JOIN car_sales s
      ON (v.models IS NULL OR list_contains(v.models, s.model))
     AND s.year BETWEEN v.year_from AND v.year_to
     AND (len(v.regions) = 0 OR list_contains(coalesce(ids.region_ids, []), s.region_id))
     AND (len(v.transmissions) = 0 OR list_contains(coalesce(ids.transmission_ids, []), s.transmission_id))
     AND (len(v.sales_classes) = 0 OR list_contains(coalesce(ids.sales_class_ids, []), s.sales_class_id))
)
"""

VIEW_TOTALS_SQL = _VIEW_SELECTION_SQL + """
SELECT v.view_id, count(p.view_id)::BIGINT AS rows, coalesce(sum(p.sales_volume), 0)::BIGINT AS volume,
       coalesce(sum(p.price_usd * p.sales_volume), 0)::DECIMAL(38,2) AS revenue,
       sum(p.price_usd)::DOUBLE / nullif(count(p.price_usd), 0)::DOUBLE AS avg_price
FROM saved_views v LEFT JOIN picked p ON p.view_id = v.view_id
GROUP BY v.view_id
"""

VIEW_CHANGES_SINCE_SAVED_SQL = _VIEW_SELECTION_SQL + """
, dated AS (
    SELECT v.view_id, p.sales_volume AS volume, p.price_usd * p.sales_volume AS revenue,
           p.view_id IS NOT NULL AS hit, p.loaded_at <= v.requested_at AS old
    FROM saved_views v LEFT JOIN picked p ON p.view_id = v.view_id
)
SELECT view_id, count(*) FILTER (hit AND old) AS rows_then, count(*) FILTER (hit) AS rows_now,
       coalesce(sum(volume) FILTER (old), 0)::BIGINT AS volume_then, coalesce(sum(volume), 0)::BIGINT AS volume_now,
       coalesce(sum(revenue) FILTER (old), 0)::DECIMAL(38,2) AS revenue_then,
       coalesce(sum(revenue), 0)::DECIMAL(38,2) AS revenue_now, rows_now > rows_then AS changed
FROM dated GROUP BY view_id
"""

VIEW_MODEL_PRICE_TREND_SQL = _VIEW_SELECTION_SQL + """
SELECT view_id, model, year, sum(price_usd)::DOUBLE / nullif(count(price_usd), 0)::DOUBLE AS avg_price
FROM picked GROUP BY view_id, model, year
"""

VIEW_REGION_VOLUME_SQL = _VIEW_SELECTION_SQL + """
SELECT p.view_id, r.region, coalesce(sum(p.sales_volume), 0)::BIGINT AS volume,
       sum(p.price_usd)::DOUBLE / nullif(count(p.price_usd), 0)::DOUBLE AS avg_price
FROM picked p JOIN region_lookup r ON p.region_id = r.id
GROUP BY p.view_id, r.region
"""

VIEW_FUEL_SHARE_SQL = _VIEW_SELECTION_SQL + """
, per_fuel AS (
    SELECT p.view_id, f.fuel_type, coalesce(sum(p.sales_volume), 0)::BIGINT AS volume
    FROM picked p JOIN fuel_type_lookup f ON p.fuel_type_id = f.id
    GROUP BY p.view_id, f.fuel_type
)
SELECT view_id, fuel_type, volume,
       round_even(volume::DOUBLE * 100.0 / nullif(sum(volume) OVER (PARTITION BY view_id), 0)::DOUBLE * 10.0, 0) / 10.0
         AS share_pct
FROM per_fuel
"""

VIEW_COLOR_METRICS_SQL = _VIEW_SELECTION_SQL + """
, per_color AS (
    SELECT p.view_id, c.color, coalesce(sum(p.sales_volume), 0)::BIGINT AS volume,
           count(p.sales_volume)::BIGINT AS records,
           round_even(sum(p.price_usd)::DOUBLE / nullif(count(p.price_usd), 0)::DOUBLE * 100.0, 0) / 100.0
             AS avg_price,
           min(p.price_usd) AS min_price, max(p.price_usd) AS max_price,
           coalesce(sum(p.price_usd * p.sales_volume), 0)::DECIMAL(38,2) AS revenue
    FROM picked p JOIN color_lookup c ON p.color_id = c.id
    GROUP BY p.view_id, c.color
)
SELECT view_id, color, volume, records, avg_price, min_price, max_price,
       round_even(volume::DOUBLE * 100.0 / nullif(sum(volume) OVER (PARTITION BY view_id), 0)::DOUBLE * 10.0, 0) / 10.0
         AS share_pct,
       revenue,
       (row_number() OVER (PARTITION BY view_id ORDER BY volume DESC, color))::INTEGER AS position
FROM per_color
"""
