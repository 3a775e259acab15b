"""The stored-ledger jobs stated as plain SQL (DuckDB dialect) over the tables
registered under their own names. The tests run them next to the Spark jobs
and compare results."""

# One row per key (null equal to null): summed counts, sum of non-null values.
READ_LEDGER_SQL = """
SELECT date, costumer, account, CAST(SUM(value) AS DECIMAL(18,2)) AS value,
       CAST(SUM(count) AS BIGINT) AS count, city
FROM daily_ledger
GROUP BY account, costumer, date, city
"""

# The same after turning null customer and city into ''.
MIGRATE_LEDGER_SQL = """
SELECT date, costumer, account, CAST(SUM(value) AS DECIMAL(18,2)) AS value,
       CAST(SUM(count) AS BIGINT) AS count, city
FROM (SELECT date, COALESCE(costumer, '') AS costumer, account, value, count, COALESCE(city, '') AS city
      FROM daily_ledger)
GROUP BY account, costumer, date, city
"""

# Keys stored in more than one row.
LEDGER_DUPLICATE_KEYS_SQL = """
SELECT account, costumer, date, city, COUNT(*) AS rows,
       ((COUNT(value) = 0 OR (COUNT(value) = COUNT(*) AND MIN(value) = MAX(value)))
        AND MIN(count) = MAX(count)) AS identical_rows,
       CAST(SUM(value) AS DECIMAL(18,2)) AS value_sum, CAST(SUM(count) AS BIGINT) AS count_sum
FROM daily_ledger
GROUP BY account, costumer, date, city
HAVING COUNT(*) > 1
"""

# Per stored day: rows, accounts, total count, net value and rows without a value.
LEDGER_DAY_SUMMARY_SQL = """
SELECT date, COUNT(*) AS rows, COUNT(DISTINCT account) AS accounts, CAST(SUM(count) AS BIGINT) AS count,
       CAST(SUM(value) AS DECIMAL(18,2)) AS value, COUNT(*) - COUNT(value) AS null_values
FROM daily_ledger
GROUP BY date
"""

# Corrections whose target matches no stored row.
ADJUSTMENTS_UNMATCHED_SQL = """
SELECT a.adj_id, a.account, a.costumer, a.date, a.city
FROM ledger_adjustments a
WHERE NOT EXISTS (
  SELECT 1 FROM daily_ledger l
  WHERE l.account = a.account AND l.costumer = a.costumer AND l.date = a.date
    AND (a.city IS NULL OR l.city = a.city))
"""

# Corrections applied in filing order. Keys never change, so each stored row
# ends up changed by the sum of the corrections that match it, and each
# matching correction that appends a copy doubles the row's copies.
ADJUST_MATCHING_SQL = """
WITH l AS (SELECT *, row_number() OVER () AS rid FROM daily_ledger),
hits AS (
  SELECT l.rid, SUM(a.value) AS add_value, SUM(a.count) AS add_count,
         SUM(CASE WHEN a.append_copy THEN 1 ELSE 0 END) AS copies
  FROM l JOIN ledger_adjustments a
    ON l.account = a.account AND l.costumer = a.costumer AND l.date = a.date
   AND (a.city IS NULL OR a.city = l.city)
  GROUP BY l.rid)
SELECT date, costumer, account, value, count, city FROM (
  SELECT l.date, l.costumer, l.account,
         CAST(CASE WHEN h.rid IS NULL THEN l.value ELSE l.value + h.add_value END AS DECIMAL(18,2)) AS value,
         CAST(CASE WHEN h.rid IS NULL THEN l.count ELSE l.count + h.add_count END AS BIGINT) AS count,
         l.city,
         unnest(range(CAST(pow(2, COALESCE(h.copies, 0)) AS BIGINT))) AS copy_no
  FROM l LEFT JOIN hits h ON h.rid = l.rid)
"""
