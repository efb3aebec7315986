"""DuckDB SQL equivalent of the fair price model, the only model with a closed form."""

from shelfline.functions import sql as x

FAIR_PRICE_MODEL = f"""
WITH offers AS (
    SELECT source_group, goodsname, capacity, originalprice FROM {x.select_dated_rows("staged_products")}
    WHERE feed = 'rank' AND originalprice > 0 AND capacity > 0
    QUALIFY row_number() OVER (
        PARTITION BY source_group, goodsname ORDER BY time DESC, originalprice, capacity DESC) = 1
),
lines AS (
    SELECT source_group,
        CASE WHEN count(DISTINCT capacity) > 1 THEN regr_slope(ln(originalprice), ln(capacity))
            ELSE 0 END
            AS slope,
        avg(ln(originalprice)) - slope * avg(ln(capacity)) AS intercept
    FROM offers GROUP BY source_group
)
SELECT offers.*, slope, exp(intercept + slope * ln(capacity)) AS expected_price,
    originalprice / expected_price AS price_ratio
FROM offers JOIN lines USING (source_group)"""
