"""Reports on the staged tables: prices, rankings, promotions, reviews and ingredients.

The reports follow two conventions: strings are compared exactly, and input is pre-aggregated to one
row per product and day (or capture time). Pre-aggregation keeps duplicate rows from affecting the
results and limits the skew that hot product keys would cause in windows and joins.
"""
