"""Reference SQL building blocks for checking the plans against DuckDB.

Each plan module states the rows it should return as a SQL constant built from
these common table expressions, over views named after the input tables. The
SQL is written for DuckDB (1-based list indexes, ``string_split``); money sums
are exact decimals, and the tolerance test is in doubles.
"""

from __future__ import annotations

# Exit log lines split once, with the seven used fields (1-based list positions).
PARSED_LOGS = """
parsed_logs AS (
  SELECT line_id, file_name, line_no, loaded_at, line,
         CASE WHEN file_name LIKE '%exlistcash%' THEN 'cash' ELSE 'electronic' END AS channel,
         len(f) AS width, f[1] AS rate_version, f[4] AS entry_aux, f[5] AS entry_station,
         f[15] AS exit_station, f[17] AS exit_time, f[21] AS vehicle_class, f[24] AS toll
  FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM exit_log_lines)
)"""

# Data lines of all logs: either width from any file, headers known by their first field.
ALL_LOGS = PARSED_LOGS + """,
logs AS (
  SELECT * FROM parsed_logs
  WHERE width IN (83, 100) AND rate_version NOT IN ('TOLLRATEVER', '-----------')
)"""


def channel_logs(tag: str, channel: str, width: int) -> str:
    """Data lines of one channel: its files, its width, lines equal to line 1 or 2 of their file dropped."""
    return PARSED_LOGS + f""",
logs AS (
  SELECT * REPLACE ('{channel}' AS channel) FROM parsed_logs p
  WHERE p.file_name LIKE '%{tag}%' AND p.width = {width}
    AND NOT EXISTS (SELECT 1 FROM exit_log_lines h
                    WHERE h.file_name = p.file_name AND h.line_no IN (1, 2) AND h.line = p.line)
)"""


CASH_LOGS = channel_logs("exlistcash", "cash", 83)
ELECTRONIC_LOGS = channel_logs("exlistelec", "electronic", 100)
LOGS_BY_CHANNEL = {"all": ALL_LOGS, "cash": CASH_LOGS, "electronic": ELECTRONIC_LOGS}


def paid(guard: str) -> str:
    """Paid trips over ``logs``: required fields present, toll a positive non-NaN double."""
    return f"""
paid AS (
  SELECT *, TRY_CAST(toll AS DOUBLE) AS toll_value,
         CASE WHEN regexp_full_match(vehicle_class, '[+-]?[0-9]+') THEN TRY_CAST(vehicle_class AS INTEGER) END AS class_code
  FROM logs
  WHERE length({guard}) > 0 AND length(exit_station) > 0 AND length(exit_time) > 0 AND length(toll) > 0
    AND TRY_CAST(toll AS DOUBLE) > 0 AND NOT isnan(TRY_CAST(toll AS DOUBLE))
)"""


WEIGHT_TRIPS = paid("entry_station") + """,
weight_trips AS (SELECT * FROM paid WHERE length(vehicle_class) >= 2)"""

# Distance table: 5-field lines other than copies of line 1, latest line per directed pair.
DISTANCES = """
distances AS (
  SELECT f[4] AS origin, f[5] AS dest, arg_max(TRY_CAST(f[3] AS DOUBLE), line_no) AS distance_m
  FROM (SELECT line_no, string_split(rtrim(line, ','), ',') AS f FROM distance_lines
        WHERE line NOT IN (SELECT line FROM distance_lines WHERE line_no = 1))
  WHERE len(f) = 5
  GROUP BY 1, 2
)"""

# Default class tariff, yuan per km for truck classes 11 to 15.
DEFAULT_TARIFF = """
tariff AS (SELECT * FROM (VALUES (11, 0.5), (12, 1.0), (13, 1.5), (14, 1.8), (15, 2.0)) AS t(class_code, rate))"""


# Lowest tier of the alternative tariff, yuan per km for truck classes 11 to 15.
LOWEST_TIER_TARIFF = """
lowest_tier AS (SELECT * FROM (VALUES (11, 0.52), (12, 1.22), (13, 2.1), (14, 2.62), (15, 3.32)) AS t(class_code, rate))"""


def truck_trips(guard: str) -> str:
    """Paid truck trips 11-15 priced by the default tariff, -1 m without a distance."""
    return paid(guard) + "," + DISTANCES + "," + DEFAULT_TARIFF + """,
priced AS (
  SELECT p.*, t.rate, d.distance_m IS NOT NULL AS matched,
         COALESCE(d.distance_m, -1.0) AS metres,
         CAST(t.rate AS DECIMAL(18,4)) * CAST(COALESCE(d.distance_m, -1.0) AS DECIMAL(18,1)) * 0.001 AS fee_dec,
         CAST(t.rate AS DOUBLE) * (COALESCE(d.distance_m, -1.0) / 1000.0) AS fee
  FROM paid p
  JOIN tariff t ON p.class_code = t.class_code
  LEFT JOIN distances d ON p.entry_station = d.origin AND p.exit_station = d.dest
)"""


def with_ctes(*blocks: str) -> str:
    return "WITH " + ",".join(blocks)
