"""DuckDB reference queries for the data quality checks."""

from shelfline.functions import sql as x

MISSED_DAILY_FILES = f"""
SELECT path, reason, file_date, CASE WHEN reason = 'late' THEN delay END AS days_late
FROM (
    SELECT *, CASE WHEN NOT listed THEN 'unlisted_directory' WHEN file_date IS NULL THEN 'no_date'
        WHEN delay > 0 THEN 'late' END AS reason
    FROM (
        SELECT path, {x.parse_date_from_name(x.file_name("path"))} AS file_date,
            (landed_at::DATE - file_date)::INTEGER AS delay,
            {x.directory("path")} || '/' IN (SELECT raw_dir FROM feed_groups) AS listed
        FROM snapshot_files))
WHERE reason IS NOT NULL"""

CLEANING_LOSS_REPORT = " UNION ALL ".join(
    f"""
    SELECT feed, '{field}' AS field, count(*) FILTER (blank) AS missing,
        count(*) FILTER (NOT blank AND number IS NULL) AS unreadable,
        count(*) FILTER (number IS NOT NULL AND has_fraction) AS truncated,
        count(*) FILTER (number IS NOT NULL AND NOT has_fraction) AS intact
    FROM (SELECT feed, coalesce({field}, '') = '' AS blank, {x.parse_integer_part(field, symbol)} AS number,
            regexp_matches(split_part({field}, '.', 2), '[1-9]') AS has_fraction
        FROM {x.union_feeds(field)})
    GROUP BY feed"""
    for field, symbol in [
        *((name, ",") for name in ("saleprice", "originalprice", "numofreviews")),
        *((f"pctof{stars}", "%") for stars in range(1, 6)),
    ]
)

NAME_COLLISIONS = f"""
SELECT feed, source_path, clean AS goodsname, count(*) AS records, count(DISTINCT raw) AS raw_names,
    count(DISTINCT nullif(link, '')) AS links, min(raw) AS first_raw_name
FROM (SELECT feed, source_path, link, goodsname AS raw, {x.clean_name()} AS clean
    FROM {x.union_feeds("source_path, goodsname, link")})
WHERE clean <> '' GROUP BY ALL HAVING raw_names >= 2"""

UNREAD_CAPACITY_TEXTS = f"""
SELECT capacity AS capacity_text,
    CASE WHEN {x.size("capacity")} > 0 THEN 'option_cut' ELSE 'no_amount' END AS reason,
    count(*) AS records, count(DISTINCT source_path) AS files
FROM (SELECT *, {x.extract_option_segment()} AS segment FROM {x.union_feeds("source_path, capacity")})
WHERE regexp_matches(capacity, '[0-9]') AND {x.size("segment")} = 0 GROUP BY ALL"""

WAREHOUSE_WIDTH_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS kind, feed, '{name}' AS column_name, {width} AS width,
        count(*) FILTER (strlen({name}) > {width}) AS over_bytes,
        count(*) FILTER (length({name}) > {width}) AS over_chars,
        max(strlen({name}))::INTEGER AS max_bytes
    FROM {table} GROUP BY feed"""
    for kind, table in x.STAGING_TABLES.items()
    for name, width in x.COLUMN_WIDTHS[kind].items()
)

_STEM = "regexp_replace(regexp_replace(folder, '^pp_', ''), '_[^_]*$', '')"

ORPHAN_CHILD_ROWS = f"""
WITH parents AS (SELECT feed, source_group, {_STEM} AS stem, goodsname, createdat
    FROM staged_products),
children AS (
    SELECT 'flag' AS kind, feed, source_group, {_STEM} AS stem, goodsname, createdat
    FROM staged_flags
    UNION ALL
    SELECT 'reviewDetail', feed, source_group, {_STEM}, goodsname, createdat FROM staged_reviews
),
judged AS (
    SELECT *,
        EXISTS (SELECT 1 FROM parents AS p WHERE p.feed = c.feed AND p.source_group = c.source_group
            AND p.stem = c.stem AND p.goodsname = c.goodsname
            AND p.createdat = coalesce(c.createdat, '')) AS has_parent,
        EXISTS (SELECT 1 FROM parents AS p WHERE p.feed = c.feed AND p.source_group = c.source_group
            AND p.stem = c.stem) AS has_products
    FROM children AS c
)
SELECT kind, feed, source_group, stem, count(*) AS child_rows,
    count(*) FILTER (NOT has_parent) AS orphan_rows, has_products
FROM judged GROUP BY ALL HAVING orphan_rows > 0"""

RANKING_COMPLETENESS = """
SELECT *, unranked_rows = 0 AND missing_ranks = 0 AND shared_ranks = 0 AS complete
FROM (
    SELECT source_group, folder, count(*) AS row_count,
        count(*) FILTER (coalesce(rank, 0) <= 0) AS unranked_rows,
        coalesce(max(rank) FILTER (rank > 0), 0) AS last_rank,
        last_rank - count(DISTINCT rank) FILTER (rank > 0) AS missing_ranks,
        count(DISTINCT rank) FILTER (rank > 0 AND holders > 1) AS shared_ranks,
        count(DISTINCT written_at) AS appends
    FROM (SELECT *, count(DISTINCT goodsname)
        OVER (PARTITION BY source_group, folder, rank) AS holders
        FROM staged_products WHERE feed = 'rank')
    GROUP BY source_group, folder)"""

MISSING_SNAPSHOT_DAYS = f"""
WITH delivered AS (SELECT DISTINCT feed, source_group, {x.parse_date_from_name("folder")} AS day
    FROM staged_products),
period AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM delivered
),
missed AS (
    SELECT feed, source_group, day FROM feed_groups, period EXCEPT SELECT * FROM delivered
)
SELECT feed, source_group, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days
FROM (SELECT *, day - (row_number() OVER (PARTITION BY feed, source_group
    ORDER BY day))::INTEGER AS run
    FROM missed)
GROUP BY feed, source_group, run"""

RATING_SHARE_CHECK = """
SELECT feed, source_group, count(*) AS row_count, count(*) FILTER (is_rated) AS rated,
    count(*) FILTER (is_rated AND odd_share) AS bad_share,
    count(*) FILTER (is_rated AND odd_total) AS bad_total,
    count(*) FILTER (is_rated AND odd_rating) AS bad_rating,
    count(*) FILTER (is_rated AND NOT (odd_share OR odd_total OR odd_rating)
        AND abs(avgreview::DOUBLE - list_dot_product(shares, [1, 2, 3, 4, 5])
            / list_sum(shares)) > 0.255)
        AS mismatch
FROM (
    SELECT *, [pctof1, pctof2, pctof3, pctof4, pctof5]::DOUBLE[] AS given,
        list_transform(given, lambda share: coalesce(share, 0)) AS shares,
        list_count(given) = 5 AND shares <> [0, 0, 0, 0, 0] AS is_rated,
        list_min(shares) < 0 OR list_max(shares) > 100 AS odd_share,
        list_sum(shares) NOT BETWEEN 98 AND 102 AS odd_total,
        avgreview IS NULL OR avgreview NOT BETWEEN 1 AND 5 AS odd_rating
    FROM staged_products)
GROUP BY ALL"""

_CRAWLS = " UNION ALL ".join(
    f"SELECT '{table}' AS source, source_path, landed_at, goodsname, saleprice, createdat "
    f"FROM {table}"
    for table in ("rank_listings", "brand_listings", "night_listings")
)

DETECT_BROKEN_SNAPSHOTS = f"""
SELECT *, count(*) OVER list >= 5 AND coalesce(
        records < 0.6::DOUBLE * median(records) OVER list
        OR median_price < median(median_price) OVER list / 2
        OR median_price > median(median_price) OVER list * 2
        OR bad_names > median(bad_names) OVER list + 0.3
        OR bad_prices > median(bad_prices) OVER list + 0.3
        OR bad_times > median(bad_times) OVER list + 0.3, false) AS broken
FROM (
    SELECT source, source_path, landed_at, count(*) AS records,
        median(price::DOUBLE) FILTER (price > 0) AS median_price,
        count(*) FILTER (coalesce(name, '') = '') / count(*) AS bad_names,
        count(*) FILTER (coalesce(price, 0) <= 0) / count(*) AS bad_prices,
        count(*) FILTER (time IS NULL) / count(*) AS bad_times
    FROM (SELECT *, {x.parse_integer_part("saleprice", ",")} AS price, {x.clean_name()} AS name,
        {x.parse_timestamp()} AS time FROM ({_CRAWLS}))
    GROUP BY ALL)
WINDOW list AS (PARTITION BY source, {x.directory("source_path")},
    regexp_extract({x.file_name()}, '_l[0-9]+_'))"""
