"""Reference implementation of the cleaning rules as DuckDB SQL expressions.

Each package's `sql` module builds its queries from these expressions. The tests compare the query
results with the Spark jobs, so the expressions are kept simple and share no logic with the jobs.
"""

from __future__ import annotations

WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
NON_NEWLINE_PATTERN = r"[^\n\r\x{85}\x{2028}\x{2029}]"
AMOUNT_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
QUANTITY_PATTERN = rf"{AMOUNT_PATTERN} *(?:ml|mL|g)(?: *\* *[0-9]+)?"

# Maximum byte widths of the warehouse text columns, by record kind.
COLUMN_WIDTHS = {
    "product": {
        "brandname": 100,
        "goodsname": 500,
        "category": 20,
        "totalcomment": 10,
        "detail": 500,
        "ingredients": 10000,
    },
    "flag": {"goodsname": 500, "flagname": 100},
    "reviewDetail": {"goodsname": 500, "type": 50, "value": 50, "category": 20},
}
STAGING_TABLES = {
    "product": "staged_products",
    "flag": "staged_flags",
    "reviewDetail": "staged_reviews",
}


def union_feeds(columns: str) -> str:
    return f"""(SELECT 'rank' AS feed, record_id, {columns} FROM rank_listings
        UNION ALL SELECT 'pb', record_id, {columns} FROM brand_listings)"""


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def remove_tags(name: str) -> str:
    for opening, closing in ("[]", "{}", "()"):
        name = rf"regexp_replace({name}, '\{opening}{NON_NEWLINE_PATTERN}*?\{closing}{WHITESPACE_PATTERN}*', '', 'g')"
    return f"trim({name}, ' ')"


def collapse_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


def clean_name(name: str = "goodsname") -> str:
    return collapse_whitespace(remove_tags(name))


def parse_integer_part(text: str, symbol: str) -> str:
    number = strip_whitespace(f"replace({text}, '{symbol}', '')")
    return rf"""CASE WHEN regexp_full_match({number}, '[+-]?[0-9]+(\.[0-9]*)?')
        THEN try_cast(split_part({number}, '.', 1) AS INTEGER) END"""


def parse_gauge(text: str) -> str:
    number = strip_whitespace(f"replace({text}, '%', '')")
    return f"""CASE WHEN regexp_full_match({number}, '[+-]?[0-9]+')
        THEN try_cast({number} AS INTEGER) END"""


def parse_rating(text: str = "avgreview") -> str:
    return rf"""CASE WHEN coalesce({text}, '') = '' THEN 0::FLOAT
        WHEN regexp_full_match({strip_whitespace(text)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        THEN try_cast({strip_whitespace(text)} AS FLOAT) END"""


def extract_option_segment(text: str = "capacity") -> str:
    return f"""CASE WHEN contains({text}, '옵션') THEN regexp_extract({text}, '옵션[^옵션]*')
        ELSE {text} END"""


def extract_quantities(text: str) -> str:
    return f"regexp_extract_all({text}, '{QUANTITY_PATTERN}')"


def size(text: str) -> str:
    subtotal = f"""regexp_extract(q, '{AMOUNT_PATTERN}')::DOUBLE
        * CASE WHEN contains(q, '*') THEN trim(split_part(q, '*', 2))::DOUBLE ELSE 1 END"""
    total = (
        f"list_sum(list_transform({extract_quantities(text)}, lambda q: {subtotal}))"
    )
    return f"CASE WHEN {text} IS NOT NULL THEN coalesce({total}, 0) END"


def parse_timestamp(text: str = "createdat") -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
        THEN try_cast({text} AS TIMESTAMP) END"""


def select_dated_rows(table: str) -> str:
    """Build a subquery of the rows with a valid timestamp, adding `time` and `day` columns."""
    return f"""(SELECT *, time::DATE AS day FROM (SELECT *, {parse_timestamp()} AS time FROM {table})
        WHERE time IS NOT NULL)"""


def file_name(path: str = "source_path") -> str:
    return f"string_split({path}, '/')[-1]"


def directory(path: str) -> str:
    return f"regexp_replace({path}, '/?[^/]*$', '')"


def stem(path: str = "source_path") -> str:
    return rf"regexp_replace({file_name(path)}, '(?s)^(\.*[^.].*)\.[^.]*$', '\1')"


def snapshot_time(path: str = "source_path") -> str:
    digits = rf"coalesce(nullif(regexp_extract({path}, '([0-9]{{6}})(\.json)?$', 1), ''), '000000')"
    return rf"regexp_replace({digits}, '(..)(..)(..)', '\1:\2:\3')"


def restamp_created_at() -> str:
    text = f"left(createdat, 11) || {snapshot_time()}"
    return f"""CASE WHEN {parse_timestamp()} IS NOT NULL AND {parse_timestamp(f"({text})")} IS NOT NULL
        THEN {text} END"""


def parse_date_from_name(name: str) -> str:
    digits = f"list_filter(regexp_extract_all({name}, '[0-9]+'), lambda run: length(run) = 8)[1]"
    return f"CASE WHEN {digits} NOT LIKE '0000%' THEN try_strptime({digits}, '%Y%m%d')::DATE END"


def match_category_rule(only_overriding: bool = False) -> str:
    override_filter = "AND overrides" if only_overriding else ""
    label = f"""(SELECT arg_min(label, priority) FROM category_rules
        WHERE contains(lower(source_path), keyword) {override_filter})"""
    return (
        f"CASE WHEN starts_with({file_name()}, 'rank') THEN {label} END"
        if only_overriding
        else label
    )


def category() -> str:
    return f"coalesce({match_category_rule(only_overriding=True)}, category, {match_category_rule()})"


def fits_column_widths(kind: str, **width_overrides: int) -> str:
    widths = {**COLUMN_WIDTHS[kind], **width_overrides}
    return " AND ".join(
        f"coalesce(strlen({name}), 0) <= {width}" for name, width in widths.items()
    )


def build_load_summary(
    table_name: str, kind: str, source: str, **width_overrides: int
) -> str:
    """Build a query that returns one row of statistics for loading `source` into the table."""
    with_ingredient = (
        "count(*) FILTER (loaded AND ingredients <> '')"
        if kind == "product"
        else "NULL"
    )
    return f"""
    SELECT '{table_name}' AS table_name, count(*) FILTER (loaded) AS row_count,
        count(DISTINCT goodsname) FILTER (loaded) AS names,
        count(*) FILTER (loaded AND time IS NULL) AS null_times,
        min(time) FILTER (loaded) AS first_created, max(time) FILTER (loaded) AS last_created,
        ({with_ingredient})::BIGINT AS with_ingredient, count(*) FILTER (NOT loaded) AS rejected
    FROM (SELECT *, {parse_timestamp()} AS time, {fits_column_widths(kind, **width_overrides)} AS loaded FROM {source})"""
