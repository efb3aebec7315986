"""DuckDB reference queries for the output of the batch jobs."""

from shelfline.functions import sql as x
from shelfline.operators import sql as steps

_VALID_RECORDS = f"""(
    SELECT feed, record_id, source_path, landed_at, names.goodsname, times.createdat,
        categories.category, brandname, detail, totalcomment, ingredients, flags, reviews
    FROM (
        SELECT 'rank' AS feed, record_id, source_path, landed_at, brandname, detail, totalcomment,
            ingredient AS ingredients, flaglist AS flags, reviewdetail AS reviews
        FROM rank_listings
        UNION ALL
        SELECT 'pb', record_id, source_path, landed_at, brandname, detail,
            coalesce(totalcomment, totalcoment), coalesce(ingredients, ingredient),
            string_split(flaglist, ','), coalesce(reviewdetail, review_detail)
        FROM brand_listings)
    JOIN ({steps.CLEAN_PRODUCT_NAMES}) AS names USING (feed, record_id)
    JOIN ({steps.RESTAMP_CREATED_AT}) AS times USING (feed, record_id)
    JOIN ({steps.ASSIGN_CATEGORIES}) AS categories USING (feed, record_id))"""

BUILD_PRODUCT_TABLE = f"""
SELECT feed, record_id, coalesce(brandname, '') AS brandname, ispb, goodsname, saleprice,
    originalprice, issoldout, coalesce(createdat, '') AS createdat,
    coalesce(category, '') AS category, rank, coalesce(totalcomment, '') AS totalcomment,
    numofreviews, avgreview, pctof5, pctof4, pctof3, pctof2, pctof1, capacity,
    coalesce(detail, '') AS detail, coalesce(ingredients, '') AS ingredients
FROM {_VALID_RECORDS}
JOIN ({steps.PARSE_PRICES}) USING (feed, record_id)
JOIN ({steps.PARSE_COUNTS_AND_RATINGS}) USING (feed, record_id)
JOIN ({steps.TOTAL_CAPACITY}) USING (feed, record_id)"""

BUILD_FLAG_TABLE = f"""
SELECT feed, record_id, goodsname, createdat, unnest(flags) AS flagname FROM {_VALID_RECORDS}"""

BUILD_REVIEW_DETAIL_TABLE = f"""
SELECT feed, record_id, goodsname, createdat, item.type AS type, item.value AS value,
    {x.parse_gauge("item.gauge")} AS gauge, category
FROM (SELECT *, unnest(reviews) AS item FROM {_VALID_RECORDS}) WHERE item IS NOT NULL"""


def _rows_per_file_sql(condition: str) -> str:
    return f"""
    SELECT feed, source_path, count(*) AS product_rows,
        coalesce(sum(len(flags)), 0)::BIGINT AS flag_rows,
        coalesce(sum(len(list_filter(reviews, lambda i: i IS NOT NULL))), 0)::BIGINT AS review_rows
    FROM {_VALID_RECORDS} WHERE {condition} GROUP BY ALL"""


NORMALIZE_SNAPSHOTS = _rows_per_file_sql("true")

RERUN_DAY_REPLACING_OUTPUT = _rows_per_file_sql(
    f"landed_at < TIMESTAMP '2025-07-08' OR contains({x.file_name()}, '20250707')"
)

LOAD_PRODUCT_FOLDERS = f"""
SELECT feed || '_product_table' AS table_name, brandname, try_cast(ispb AS SMALLINT) AS ispb,
    goodsname, saleprice, originalprice, try_cast(issoldout AS SMALLINT) AS issoldout,
    {x.parse_timestamp()} AS createdat, category, rank, totalcomment, numofreviews, avgreview,
    pctof5, pctof4, pctof3, pctof2, pctof1, capacity::VARCHAR AS capacity, detail, ingredients
FROM staged_products WHERE {x.fits_column_widths("product")}"""

LOAD_HISTORY = " UNION ALL ".join(
    x.build_load_summary(
        f"{feed}_{kind}_table", kind, f"(SELECT * FROM {table} WHERE feed = '{feed}')"
    )
    for feed in ("rank", "pb")
    for kind, table in x.STAGING_TABLES.items()
)

RECONCILE_WAREHOUSE = " UNION ALL ".join(
    f"""
    SELECT feed || '_{kind}_table' AS table_name, ({x.parse_timestamp()})::DATE AS day,
        count(*) AS staged_rows, count(raw_dir) AS loaded_rows,
        count(*) - count(raw_dir) AS missing_rows, 0::BIGINT AS surplus_rows
    FROM {table} LEFT JOIN feed_groups USING (feed, source_group)
    WHERE feed IN (SELECT feed FROM feed_groups) AND {x.fits_column_widths(kind)} GROUP BY ALL"""
    for kind, table in x.STAGING_TABLES.items()
)

LOAD_CLEANED_DAY = f"""
WITH chosen AS (
    SELECT feed, record_id FROM {x.union_feeds("source_path")} AS r
    WHERE contains({x.file_name()}, '20250707') AND EXISTS (
        SELECT 1 FROM feed_groups AS g
        WHERE g.feed = r.feed AND g.source_group = string_split(r.source_path, '/')[-2])
),
product AS MATERIALIZED (SELECT * FROM ({BUILD_PRODUCT_TABLE}) JOIN chosen USING (feed, record_id)),
flag AS MATERIALIZED (SELECT * FROM ({BUILD_FLAG_TABLE}) JOIN chosen USING (feed, record_id)),
reviewDetail AS MATERIALIZED (
    SELECT * FROM ({BUILD_REVIEW_DETAIL_TABLE}) JOIN chosen USING (feed, record_id))
""" + " UNION ALL ".join(
    x.build_load_summary(
        f"{feed}_{kind}_table", kind, f"(SELECT * FROM {kind} WHERE feed = '{feed}')"
    )
    for feed in ("rank", "pb")
    for kind in x.STAGING_TABLES
)

APPEND_STAGED_FLAGS = "SELECT * FROM staged_flags"

SCAN_STAGED_REVIEWS = "SELECT * FROM staged_reviews"

JDBC_TRIAL_LOAD = f"""
SELECT feed || '_flag_table' AS table_name, goodsname, {x.parse_timestamp()} AS createdat, flagname
FROM staged_flags WHERE {x.fits_column_widths("flag")}"""

SCRATCH_SCHEMA_TRIAL_LOAD = f"""
SELECT table_name, row_count, null_times, with_ingredient, rejected FROM (
    {x.build_load_summary("product_table", "product", "staged_products", detail=200)}
    UNION ALL {x.build_load_summary("flag_table", "flag", "staged_flags")}
    UNION ALL {x.build_load_summary("reviewDetail_table", "reviewDetail", "staged_reviews")})"""

COMPACT_STAGED_FOLDERS = f"""
SELECT feed, CASE WHEN {x.parse_timestamp()} IS NULL THEN 'unknown' ELSE left(createdat, 10) END AS day,
    count(*) AS row_count, count(DISTINCT (source_group, folder)) AS folders,
    count(DISTINCT goodsname) AS names, sum(saleprice)::BIGINT AS saleprice_sum,
    count(*) FILTER (capacity IS NULL) AS null_capacities
FROM staged_products GROUP BY ALL"""

REMOVE_REPEATED_APPENDS = " UNION ALL ".join(f"""
    SELECT '{kind}' AS kind, feed, source_group, count(DISTINCT folder) AS folders,
        count(DISTINCT folder) FILTER (later) AS repeated_folders,
        count(*) FILTER (NOT later) AS kept_rows, count(*) FILTER (later) AS removed_rows
    FROM (SELECT *, written_at > min(written_at)
        OVER (PARTITION BY feed, source_group, folder) AS later
        FROM {table})
    GROUP BY ALL""" for kind, table in x.STAGING_TABLES.items())

UPSERT_CURRENT_CATALOG = f"""
WITH offers AS (
    SELECT 'old' AS side, feed, goodsname, time, saleprice, originalprice, issoldout
    FROM {x.select_dated_rows("staged_products")}
    UNION ALL
    SELECT 'new', feed, goodsname, time, saleprice, originalprice, issoldout
    FROM {x.select_dated_rows(f"({BUILD_PRODUCT_TABLE})")}
)
SELECT feed, goodsname,
    CASE WHEN side = 'old' THEN 'kept' WHEN bool_or(side = 'old') OVER product THEN 'updated'
        ELSE 'inserted' END AS action,
    min(time) OVER product AS first_seen, time AS last_seen, saleprice, originalprice, issoldout
FROM offers
WINDOW product AS (PARTITION BY feed, goodsname)
QUALIFY row_number() OVER (
    PARTITION BY feed, goodsname ORDER BY time DESC, side DESC, saleprice, originalprice,
        issoldout) = 1"""

INCREMENTAL_BRAND_SUMMARY = f"""
SELECT feed, coalesce(trim(brandname, ' '), '') AS brand, day, count(*) AS row_count,
    count(*) FILTER (issoldout <> 0) AS soldout_rows,
        count(*) FILTER (saleprice > 0) AS priced_rows,
    coalesce(sum(saleprice) FILTER (saleprice > 0), 0)::BIGINT AS price_sum,
    min(saleprice) FILTER (saleprice > 0) AS min_price,
        max(saleprice) FILTER (saleprice > 0) AS max_price
FROM {x.select_dated_rows("staged_products")} GROUP BY ALL"""

WIDEN_AND_RELOAD_REJECTED = " UNION ALL ".join(
    f"""SELECT feed || '_{kind}_table' AS table_name, '{name}' AS column_name, {width} AS old_width,
        greatest(max(strlen({name})), {width})::INTEGER AS new_width,
        max(strlen({name}))::INTEGER AS max_bytes, count(*) FILTER ({x.fits_column_widths(kind)}) AS first_rows,
        count(*) AS row_count
    FROM {table} GROUP BY feed"""
    for kind, table in x.STAGING_TABLES.items()
    for name, width in x.COLUMN_WIDTHS[kind].items()
)
