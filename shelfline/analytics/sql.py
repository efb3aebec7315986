"""DuckDB SQL definitions of the expected output of each analytics report."""

from shelfline.functions import sql as x

_PRODUCTS = x.select_dated_rows("staged_products")
_RANKED = f"(SELECT * FROM {_PRODUCTS} WHERE feed = 'rank' AND rank > 0)"
_FLAGS = f"(SELECT *, trim(flagname, ' ') AS flag FROM {x.select_dated_rows('staged_flags')} WHERE flag <> '')"
_DAILY_RANKS = f"""(
    SELECT source_group, goodsname, day, min(rank) AS rank FROM {_RANKED} GROUP BY ALL)"""

_FORMULA_ITEMS = """(
    SELECT DISTINCT goodsname, trim(piece, ' ') AS item
    FROM (SELECT goodsname, unnest(string_split(formula, ',')) AS piece
        FROM (SELECT goodsname, first(ingredients ORDER BY createdat DESC, ingredients) AS formula
            FROM staged_products WHERE ingredients <> '' GROUP BY goodsname))
    WHERE item <> '')"""

PRICE_HISTORY_VERSIONS = f"""
WITH observed AS (
    SELECT feed, goodsname, time, min(saleprice) AS price FROM {_PRODUCTS} WHERE saleprice > 0
    GROUP BY ALL
),
marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY feed, goodsname
        ORDER BY time) AS starts
    FROM observed
),
versions AS (
    SELECT feed, goodsname, version, price, min(time) AS valid_from, count(*) AS observations
    FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY feed, goodsname ORDER BY time)::INTEGER
        AS version FROM marked)
    GROUP BY ALL
)
SELECT feed, goodsname, version, price AS saleprice, valid_from,
    lead(valid_from) OVER (PARTITION BY feed, goodsname ORDER BY version) AS valid_to, observations
FROM versions"""

DAILY_PRICE_PANEL = f"""
WITH observed AS (
    SELECT goodsname, day, min(saleprice) AS price FROM {_PRODUCTS} WHERE saleprice > 0 GROUP BY ALL
),
calendar AS (
    SELECT goodsname, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM observed GROUP BY goodsname
)
SELECT c.goodsname, c.day, price AS saleprice, (c.day - o.day)::INTEGER AS days_stale,
    min(price) OVER (PARTITION BY c.goodsname
        ORDER BY c.day RANGE INTERVAL 6 DAYS PRECEDING) AS low_7d
FROM calendar AS c ASOF JOIN observed AS o ON c.goodsname = o.goodsname AND c.day >= o.day"""

CATEGORY_PRICE_ROLLUP = f"""
SELECT (3 - grouping(feed) - grouping(category) - grouping(day))::INTEGER AS level, feed, category,
    day,
    count(*) AS row_count, count(DISTINCT goodsname) AS names, avg(saleprice) AS mean_price,
    median(saleprice::DOUBLE) AS median_price,
    count(*) FILTER (originalprice > saleprice) AS discounted_rows,
    avg(1 - saleprice / originalprice) FILTER (originalprice > saleprice) AS mean_discount
FROM (SELECT * REPLACE (coalesce(category, '') AS category) FROM {_PRODUCTS} WHERE saleprice > 0)
GROUP BY ROLLUP (feed, category, day)"""

UNIT_PRICE_LEADERS = f"""
SELECT category, row_number() OVER (PARTITION BY category
    ORDER BY unit_price, goodsname)::INTEGER AS place,
    goodsname, saleprice, capacity, unit_price
FROM (
    SELECT *, 100 * saleprice::DOUBLE / capacity AS unit_price FROM {_PRODUCTS}
    WHERE saleprice > 0 AND capacity > 0 AND category <> ''
    QUALIFY row_number() OVER (
        PARTITION BY category, goodsname ORDER BY time DESC, saleprice, capacity DESC) = 1)
QUALIFY place <= 10"""

INFLATED_DISCOUNTS = f"""
WITH offers AS (
    SELECT goodsname, day, saleprice, originalprice FROM {_PRODUCTS}
    WHERE saleprice > 0 AND originalprice > 0
    QUALIFY row_number() OVER (PARTITION BY goodsname, day
        ORDER BY saleprice, originalprice DESC) = 1
)
SELECT today.goodsname, today.day, before.saleprice AS previous_price, today.saleprice,
    today.originalprice, 1 - today.saleprice / today.originalprice AS advertised_cut,
    1 - today.saleprice / before.saleprice AS real_cut
FROM offers AS today JOIN offers AS before ON before.goodsname = today.goodsname
    AND before.day = today.day - 1
WHERE today.originalprice > today.saleprice AND before.originalprice <= before.saleprice
    AND before.originalprice < today.originalprice"""

CATEGORY_PRICE_INDEX = f"""
WITH prices AS (
    SELECT source_group, goodsname, min(saleprice) AS price, day,
        dense_rank() OVER (PARTITION BY source_group ORDER BY day) AS step
    FROM {_PRODUCTS} WHERE feed = 'rank' AND saleprice > 0 GROUP BY source_group, goodsname, day
),
links AS (
    SELECT today.source_group, today.day, count(before.price) AS matched,
        coalesce(geomean(today.price / before.price), 1) AS link
    FROM prices AS today LEFT JOIN prices AS before ON before.source_group = today.source_group
        AND before.goodsname = today.goodsname AND before.step = today.step - 1
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY source_group ORDER BY day) AS price_index
FROM links"""

BRAND_LISTING_LATEST_RANK = f"""
SELECT listing.goodsname, listing.time AS createdat, ranking.time AS ranked_at, rank,
    source_group AS rank_group
FROM (SELECT DISTINCT goodsname, time FROM {_PRODUCTS} WHERE feed = 'pb') AS listing
LEFT JOIN {_RANKED} AS ranking ON ranking.goodsname = listing.goodsname
    AND ranking.time BETWEEN listing.time - INTERVAL 48 HOURS AND listing.time
QUALIFY row_number() OVER (
    PARTITION BY listing.goodsname, listing.time ORDER BY ranking.time DESC, rank,
        source_group) = 1"""

DAILY_RANK_MOVERS = f"""
SELECT source_group, day, direction,
    row_number() OVER (PARTITION BY source_group, day, direction
        ORDER BY places_moved DESC, rank, goodsname)::INTEGER AS place,
    goodsname, previous_rank, rank, places_moved
FROM (
    SELECT today.*, before.rank AS previous_rank, abs(before.rank - today.rank) AS places_moved,
        CASE WHEN today.rank < before.rank THEN 'up' ELSE 'down' END AS direction
    FROM {_DAILY_RANKS} AS today JOIN {_DAILY_RANKS} AS before USING (source_group, goodsname)
    WHERE before.day = today.day - 1 AND before.rank <> today.rank)
QUALIFY place <= 5"""

TOP_TEN_STREAKS = f"""
WITH streaks AS (
    SELECT source_group, goodsname, min(day) AS first_day, count(*) AS days, min(rank) AS best
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY source_group, goodsname
        ORDER BY day))::INTEGER
        AS run FROM {_DAILY_RANKS} WHERE rank <= 10)
    GROUP BY source_group, goodsname, run
)
SELECT source_group, goodsname, sum(days)::INTEGER AS top_days, min(best) AS best_rank,
    count(*)::INTEGER AS streaks, max(days)::INTEGER AS longest_days,
    first(first_day ORDER BY days DESC, first_day) AS longest_start
FROM streaks GROUP BY ALL"""

PRIVATE_BRAND_SHARE = f"""
SELECT source_group, day, count(*) AS names, count(*) FILTER (own) AS private_names,
    avg(own::INTEGER) AS private_share, count(*) FILTER (own AND best <= 10) AS private_top_ten,
    avg(price) FILTER (own) AS private_price, avg(price) FILTER (NOT own) AS other_price
FROM (SELECT source_group, day, goodsname, min(rank) AS best,
        min(saleprice) FILTER (saleprice > 0) AS price, bool_or(ispb <> 0) AS own
    FROM {_RANKED} GROUP BY ALL)
GROUP BY ALL"""

BRAND_CONCENTRATION = f"""
WITH brands AS (
    SELECT source_group, date_trunc('week', day)::DATE AS week_start, trim(brandname, ' ') AS brand,
        count(DISTINCT (day, goodsname)) AS held
    FROM {_RANKED} WHERE trim(brandname, ' ') <> '' GROUP BY ALL
)
SELECT source_group, week_start, sum(held)::BIGINT AS slots, count(*) AS brands,
    sum(share * share) AS concentration, first(brand ORDER BY held DESC, brand) AS top_brand,
    max(share) AS top_share
FROM (SELECT *, held / sum(held) OVER (PARTITION BY source_group, week_start) AS share FROM brands)
GROUP BY ALL"""

RANKING_RETENTION = f"""
WITH ranks AS {_DAILY_RANKS},
ages AS (
    SELECT source_group, goodsname, entry_day,
        unnest(generate_series(0, (SELECT max(day) FROM ranks) - entry_day))::INTEGER AS age
    FROM (SELECT source_group, goodsname, min(day) AS entry_day FROM ranks GROUP BY ALL)
)
SELECT a.source_group, entry_day, age, count(*) AS cohort_size, count(rank) AS still_ranked,
    count(rank) / count(*) AS retention
FROM ages AS a LEFT JOIN ranks AS r
    ON r.source_group = a.source_group AND r.goodsname = a.goodsname AND r.day = entry_day + age
GROUP BY ALL"""

PROMOTION_SPELLS = f"""
SELECT goodsname, flag, min(day) AS first_day, max(day) AS last_day,
    count(DISTINCT day)::INTEGER AS days, count(DISTINCT time) AS sightings
FROM (SELECT *, day - (dense_rank() OVER (PARTITION BY goodsname, flag
    ORDER BY day))::INTEGER AS run
    FROM {_FLAGS})
GROUP BY goodsname, flag, run"""

FLAG_EFFECT_ON_RANK = f"""
WITH days AS (SELECT goodsname, day, min(rank) AS rank FROM {_RANKED} GROUP BY ALL),
labels AS (SELECT goodsname, flag, list(DISTINCT day) AS shown FROM {_FLAGS} WHERE feed = 'rank'
    GROUP BY ALL),
means AS (
    SELECT flag, goodsname, avg(rank) FILTER (list_contains(shown, day)) AS flagged,
        avg(rank) FILTER (NOT list_contains(shown, day)) AS plain
    FROM days JOIN labels USING (goodsname) GROUP BY ALL
)
SELECT flag, count(*) AS names, avg(flagged) AS rank_with, avg(plain) AS rank_without,
    count(*) FILTER (flagged < plain) AS improved
FROM means WHERE flagged IS NOT NULL AND plain IS NOT NULL GROUP BY flag"""

FLAG_PAIRS = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY feed, flag) AS listings
    FROM (SELECT DISTINCT feed, goodsname, time, flag FROM {_FLAGS})
),
totals AS (SELECT feed, count(DISTINCT (goodsname, time)) AS total FROM held GROUP BY feed)
SELECT feed, a.flag AS flag_a, b.flag AS flag_b, count(*) AS together, a.listings AS listings_a,
    b.listings AS listings_b, count(*) * total / (a.listings * b.listings) AS lift
FROM held AS a JOIN held AS b USING (feed, goodsname, time) JOIN totals USING (feed)
WHERE a.flag < b.flag GROUP BY feed, a.flag, b.flag, a.listings, b.listings, total"""

NAME_TAG_USAGE = rf"""
SELECT feed, tag, count(DISTINCT record_id) AS records, count(DISTINCT source_path) AS files,
    count(DISTINCT record_id) / any_value(total) AS share
FROM (
    SELECT *,
        translate(trim(inside, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tag
    FROM (SELECT *, unnest(regexp_extract_all(goodsname, '\[({x.NON_NEWLINE_PATTERN}*?)\]', 1)) AS inside
        FROM (SELECT *, count(*) OVER (PARTITION BY feed) AS total
            FROM {x.union_feeds("source_path, goodsname")})))
WHERE tag <> '' GROUP BY feed, tag"""

REVIEW_GROWTH = f"""
SELECT goodsname, min(day) AS first_day, max(day) AS last_day, first(reviews
    ORDER BY day) AS first_count,
    last(reviews ORDER BY day) AS last_count,
    (last_count - first_count) / (last_day - first_day) AS per_day,
    count(*) FILTER (reviews < before) AS drops
FROM (SELECT *, lag(reviews) OVER (PARTITION BY goodsname ORDER BY day) AS before
    FROM (SELECT goodsname, day, max(numofreviews) AS reviews FROM {_PRODUCTS}
        WHERE numofreviews > 0 GROUP BY ALL))
GROUP BY goodsname HAVING count(*) >= 2"""

REVIEW_GAUGE_PROFILE = f"""
SELECT category, type, value, count(*) AS names, avg(gauge) AS mean_gauge,
    count(*) / sum(count(*)) OVER (PARTITION BY category, type) AS share
FROM (
    SELECT * FROM (SELECT * REPLACE (coalesce(category, '') AS category)
        FROM {x.select_dated_rows("staged_reviews")})
    WHERE type <> '' AND value <> '' AND gauge BETWEEN 0 AND 100
    QUALIFY row_number() OVER (
        PARTITION BY category, goodsname, type ORDER BY time DESC, gauge DESC, value) = 1)
GROUP BY category, type, value"""

DAILY_LISTING_CHANGES = f"""
WITH present AS (
    SELECT source_group, day, goodsname, min(saleprice) FILTER (saleprice > 0) AS price
    FROM {_PRODUCTS} WHERE feed = 'pb' GROUP BY ALL
),
steps AS (
    SELECT source_group, day, lag(day) OVER (PARTITION BY source_group ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT source_group, day FROM present) QUALIFY previous_day IS NOT NULL
),
today AS (SELECT *, true AS is_there FROM steps JOIN present USING (source_group, day)),
before AS (
    SELECT s.*, goodsname, price, true AS was_there
    FROM steps AS s JOIN present AS p ON p.source_group = s.source_group AND p.day = s.previous_day
)
SELECT source_group, day, goodsname,
    CASE WHEN was_there IS NULL THEN 'added' WHEN is_there IS NULL THEN 'removed'
        ELSE 'repriced' END AS change,
    previous_day, before.price AS old_price, today.price AS new_price
FROM today FULL JOIN before USING (source_group, day, previous_day, goodsname)
WHERE was_there IS NULL OR is_there IS NULL OR before.price <> today.price"""

PRODUCT_WIDE_VIEW = f"""
SELECT feed, goodsname, time AS createdat, product_rows, price AS saleprice,
    coalesce(flags, '') AS flags,
    coalesce(review_rows, 0) AS review_rows, mean_gauge
FROM (SELECT feed, goodsname, time, count(*) AS product_rows, min(saleprice) FILTER (saleprice > 0)
    AS price
    FROM {_PRODUCTS} GROUP BY ALL)
LEFT JOIN (SELECT feed, goodsname, time, string_agg(DISTINCT flag, '|' ORDER BY flag) AS flags
    FROM {_FLAGS} GROUP BY ALL) USING (feed, goodsname, time)
LEFT JOIN (SELECT feed, goodsname, time, count(*) AS review_rows, avg(gauge) AS mean_gauge
    FROM {x.select_dated_rows("staged_reviews")} GROUP BY ALL) USING (feed, goodsname, time)"""

SOLDOUT_SPELLS = f"""
SELECT goodsname, min(time) AS started_at, restocked_at, count(*) AS observations,
    date_diff('second', min(time), restocked_at) / 3600 AS hours
FROM (
    SELECT *, min(time) FILTER (in_stock) OVER (PARTITION BY goodsname
        ORDER BY time DESC) AS restocked_at
    FROM (SELECT goodsname, time, bool_or(issoldout = 0) AS in_stock FROM {_PRODUCTS} GROUP BY ALL))
WHERE NOT in_stock GROUP BY goodsname, restocked_at"""

PRODUCT_IDENTITY_GROUPS = f"""
WITH RECURSIVE seen AS (
    SELECT DISTINCT {x.clean_name()} AS name, nullif(link, '') AS page
    FROM {x.union_feeds("goodsname, link")} WHERE name <> ''
),
joined AS (SELECT DISTINCT a.name AS here, b.name AS there FROM seen AS a JOIN seen AS b
    USING (page)),
reachable(name, reached) AS (
    SELECT DISTINCT name, name FROM seen
    UNION SELECT name, there FROM reachable JOIN joined ON here = reached
),
members AS (SELECT name, min(reached) AS group_name FROM reachable GROUP BY name),
sizes AS (
    SELECT group_name, count(DISTINCT name) AS group_names, count(DISTINCT page) AS group_links
    FROM members JOIN seen USING (name) GROUP BY group_name
)
SELECT name AS goodsname, group_name, group_names, group_links FROM members JOIN sizes
    USING (group_name)"""

INGREDIENT_USAGE = f"""
WITH held AS (
    SELECT * FROM {_FORMULA_ITEMS}
    JOIN (SELECT DISTINCT source_group, goodsname FROM staged_products WHERE feed = 'rank')
        USING (goodsname)
)
SELECT source_group, item AS ingredient, names, names / in_group AS share,
    share / (holders / (SELECT count(DISTINCT goodsname) FROM held)) AS lift
FROM (SELECT source_group, item, count(*) AS names FROM held GROUP BY ALL)
JOIN (SELECT source_group, count(DISTINCT goodsname) AS in_group FROM held GROUP BY ALL)
    USING (source_group)
JOIN (SELECT item, count(DISTINCT goodsname) AS holders FROM held GROUP BY ALL) USING (item)"""

SIMILAR_FORMULAS = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY goodsname) AS size FROM {_FORMULA_ITEMS} QUALIFY size >= 5
)
SELECT a.goodsname AS name_a, b.goodsname AS name_b, count(*)::INTEGER AS shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM held AS a JOIN held AS b ON a.item = b.item AND a.goodsname < b.goodsname
GROUP BY a.goodsname, b.goodsname, a.size, b.size HAVING similarity >= 0.8"""

FREQUENT_INGREDIENT_SETS = f"""
WITH held AS MATERIALIZED {_FORMULA_ITEMS},
total AS (SELECT count(DISTINCT goodsname) AS total FROM held),
pairs AS MATERIALIZED (
    SELECT goodsname, a.item AS first, b.item AS second
    FROM held AS a JOIN held AS b USING (goodsname) WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY a.item, b.item) >= greatest(5, (SELECT total
        FROM total) / 200)
),
sets AS (
    SELECT first || ',' || second AS items, 2 AS size FROM pairs
    UNION ALL
    SELECT first || ',' || a.second || ',' || b.second, 3
    FROM pairs AS a JOIN pairs AS b USING (goodsname, first) WHERE a.second < b.second
)
SELECT items, size, count(*) AS names, count(*) / total AS support FROM sets, total
GROUP BY items, size, total HAVING count(*) >= 5 AND 200 * count(*) >= total"""
