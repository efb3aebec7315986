"""DuckDB SQL equivalents of the cleaning steps."""

from shelfline.functions import sql as x

STAR_SHARE_COLUMNS = [f"pctof{stars}" for stars in (5, 4, 3, 2, 1)]

CLEAN_PRODUCT_NAMES = f"""
SELECT * FROM (SELECT feed, record_id, {x.clean_name()} AS goodsname
    FROM {x.union_feeds("goodsname")})
WHERE goodsname <> ''"""

RESTAMP_CREATED_AT = f"""
SELECT feed, record_id, {x.stem()} AS stem, {x.snapshot_time()} AS snapshot_time,
    {x.restamp_created_at()} AS createdat
FROM {x.union_feeds("source_path, createdat")}"""

ASSIGN_CATEGORIES = f"""
SELECT feed, record_id, coalesce(imposed, own, fallback) AS category,
    CASE WHEN imposed IS NOT NULL THEN 'override' WHEN own IS NOT NULL THEN 'record'
        WHEN fallback IS NOT NULL THEN 'default' ELSE 'none' END AS decided_by
FROM (SELECT feed, record_id, category AS own, {x.match_category_rule(only_overriding=True)} AS imposed,
        {x.match_category_rule()} AS fallback
    FROM {x.union_feeds("source_path, category")})"""

PARSE_PRICES = f"""
SELECT feed, record_id, sale AS saleprice,
    CASE WHEN coalesce(original, 0) = 0 THEN sale ELSE original END AS originalprice
FROM (SELECT feed, record_id, coalesce({x.parse_integer_part("saleprice", ",")}, 0) AS sale,
        {x.parse_integer_part("originalprice", ",")} AS original
    FROM {x.union_feeds("saleprice, originalprice")})"""

TOTAL_CAPACITY = f"""
SELECT feed, record_id, len({x.extract_quantities("segment")})::INTEGER AS tokens,
    {x.size("segment")} AS capacity
FROM (SELECT *, {x.extract_option_segment()} AS segment FROM {x.union_feeds("capacity")})"""

_NUMBERS = f"""
    coalesce(try_cast(ispb AS SMALLINT), 0)::INTEGER AS ispb,
    coalesce(try_cast(issoldout AS SMALLINT), 0)::INTEGER AS issoldout, RANK_VALUE AS rank,
    coalesce({x.parse_integer_part("numofreviews", ",")}, 0) AS numofreviews,
    {", ".join(f"coalesce({x.parse_integer_part(name, '%')}, 0) AS {name}" for name in STAR_SHARE_COLUMNS)},
    {x.parse_rating()} AS avgreview"""

PARSE_COUNTS_AND_RATINGS = f"""
SELECT 'rank' AS feed, record_id,
    {_NUMBERS.replace("RANK_VALUE", f"coalesce({x.parse_integer_part('rank', ',')}, 0)")}
FROM rank_listings
UNION ALL SELECT 'pb', record_id, {_NUMBERS.replace("RANK_VALUE", "NULL")} FROM brand_listings"""

UNIFY_FIELD_ALIASES = """
SELECT record_id, coalesce(ingredients, ingredient, '') AS ingredients,
    coalesce(totalcomment, totalcoment, '') AS totalcomment,
    coalesce(len(list_filter(coalesce(reviewdetail, review_detail), lambda i: i IS NOT NULL)), 0)
        ::INTEGER AS review_items,
    coalesce(brandname, '') AS brandname, coalesce(detail, '') AS detail,
    coalesce(origin, '') AS origin
FROM brand_listings"""


def _build_preview_sql(input_columns: str, result_expr: str) -> str:
    return f"SELECT *, {result_expr} AS result FROM {x.union_feeds(input_columns)}"


STRIP_BRACKET_TAGS = _build_preview_sql("goodsname", x.remove_tags("goodsname"))
COLLAPSE_WHITESPACE = _build_preview_sql(
    "goodsname", x.collapse_whitespace("goodsname")
)
FIRST_OPTION_SEGMENT = _build_preview_sql("capacity", x.extract_option_segment())
EXTRACT_QUANTITIES = _build_preview_sql(
    "capacity",
    f"""CASE WHEN capacity IS NOT NULL
        THEN coalesce(array_to_string({x.extract_quantities("capacity")}, '|'), '') END""",
)
PARSE_PRICE = _build_preview_sql("saleprice", x.parse_integer_part("saleprice", ","))
PARSE_PERCENT = f"""
SELECT *, {", ".join(f"{x.parse_integer_part(name, '%')} AS {name}_result" for name in STAR_SHARE_COLUMNS)}
FROM {x.union_feeds(", ".join(STAR_SHARE_COLUMNS))}"""
FALLBACK_ORIGINAL_PRICE = _build_preview_sql(
    "saleprice, originalprice",
    f"coalesce(nullif({x.parse_integer_part('originalprice', ',')}, 0), {x.parse_integer_part('saleprice', ',')})",
)
COERCE_RATING = _build_preview_sql("avgreview", x.parse_rating())
SNAPSHOT_TIME = _build_preview_sql("source_path", x.snapshot_time())
SOURCE_STEM = _build_preview_sql("source_path", x.stem())
DROP_BLANK_NAMES = f"SELECT * FROM ({_build_preview_sql('goodsname', x.clean_name())}) WHERE result <> ''"

DEFAULT_CATEGORY = f"""
SELECT feed, record_id, source_path, coalesce(category, {x.match_category_rule()}) AS category
FROM {x.union_feeds("source_path, category")}"""

OVERRIDE_RANK_CATEGORY = f"""
SELECT feed, record_id, source_path,
    coalesce({x.match_category_rule(only_overriding=True)}, category) AS category
FROM {x.union_feeds("source_path, category")}"""

RENAME_ALIASES = """
SELECT 'rank' AS feed, record_id, ingredient AS ingredients, totalcomment,
    len(reviewdetail)::INTEGER AS review_items
FROM rank_listings
UNION ALL
SELECT 'pb', record_id, coalesce(ingredients, ingredient), coalesce(totalcomment, totalcoment),
    len(coalesce(reviewdetail, review_detail))::INTEGER
FROM brand_listings"""

DROP_UNWANTED_COLUMNS = """
SELECT 'pb' AS feed, * EXCLUDE (reviewdetail, review_detail, convenience, durability, exp, package,
    refreshing, skin_type, stimulate, taste, vitality, link)
FROM brand_listings"""

ADD_MISSING_COLUMNS = """
SELECT 'rank' AS feed, record_id, capacity, detail, ingredient AS ingredients FROM rank_listings
UNION ALL
SELECT 'pb', record_id, capacity, detail, coalesce(ingredients, ingredient) FROM brand_listings"""

ENCODE_INDICATORS = f"""
SELECT * FROM {x.union_feeds(
    "try_cast(ispb AS SMALLINT) AS ispb, try_cast(issoldout AS SMALLINT) AS issoldout"
)}"""

_INDICATORS = ", ".join(
    f"coalesce(try_cast({name} AS SMALLINT), 0)::INTEGER AS {name}"
    for name in ("ispb", "issoldout")
)
_COUNTS = ", ".join(
    f"coalesce({x.parse_integer_part(name, symbol)}, 0) AS {name}"
    for name, symbol in [
        ("numofreviews", ","),
        *((name, "%") for name in STAR_SHARE_COLUMNS),
    ]
)
COERCE_INT_COLUMNS = f"""
SELECT 'rank' AS feed, record_id, {_INDICATORS}, coalesce({x.parse_integer_part("rank", ",")}, 0) AS rank,
    {_COUNTS}
FROM rank_listings
UNION ALL
SELECT 'pb', record_id, {_INDICATORS}, NULL, {_COUNTS} FROM brand_listings"""

FILL_NULLS_BY_TYPE = f"""
SELECT * REPLACE (
    coalesce(brandname, '') AS brandname, coalesce(category, '') AS category,
    coalesce(totalcomment, '') AS totalcomment,
    {", ".join(f"coalesce({name}, 0) AS {name}" for name in ("rank", "numofreviews", *STAR_SHARE_COLUMNS))})
FROM staged_products"""

PROJECT_PRODUCT = (
    "SELECT 'rank' AS feed, * EXCLUDE (flaglist, reviewdetail) FROM rank_listings"
)

NARROW_INDICATORS_FOR_LOAD = """
SELECT folder, goodsname, try_cast(ispb AS SMALLINT) AS ispb,
    try_cast(issoldout AS SMALLINT) AS issoldout
FROM staged_products"""

EXPLODE_FLAG_ARRAY = """
SELECT 'rank' AS feed, source_path, record_id, goodsname, createdat, unnest(flaglist) AS flagname
FROM rank_listings"""

EXPLODE_FLAG_CSV = """
SELECT 'pb' AS feed, source_path, record_id, goodsname, createdat,
    unnest(string_split(flaglist, ',')) AS flagname
FROM brand_listings"""

CLEAN_REVIEW_GAUGES = f"""
SELECT 'rank' AS feed, record_id,
    coalesce(array_to_string(list_transform(list_filter(reviewdetail, lambda i: i IS NOT NULL),
        lambda i: coalesce(({x.parse_gauge("i.gauge")})::VARCHAR, '?')), '|'), '') AS gauges
FROM rank_listings"""

FLATTEN_REVIEW_DETAILS = f"""
SELECT 'rank' AS feed, source_path, record_id, goodsname, createdat, item.type AS type,
    item.value AS value, {x.parse_gauge("item.gauge")} AS gauge, category
FROM (SELECT *, unnest(reviewdetail) AS item FROM rank_listings)
WHERE item IS NOT NULL"""

HALVE_PARTITIONS = "SELECT * FROM staged_products"
