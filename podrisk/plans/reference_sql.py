"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

Each statement runs over the tables of a data folder registered as views under
their table names (``risk_lines``, ``desk_pods``, ``archive_files``,
``sheet_lines``, ``group_members``, ``outline_lines``). The statements are
written directly from the definitions of the results, independently of the
Spark plans, and are compared with them in the tests.
"""

# ---- risk exports -----------------------------------------------------------

# Latest delivery per export file, lines of valid-dated files, text normalised.
RISK_LINES_CTE = r"""
latest AS (
    SELECT export_path, delivery_id FROM (
        SELECT export_path, delivery_id,
               row_number() OVER (PARTITION BY export_path
                                  ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM (SELECT DISTINCT export_path, delivery_id, received_at FROM risk_lines)
    ) WHERE rn = 1
),
cleaned AS (
    SELECT DISTINCT
        CAST(try_strptime(regexp_extract(l.export_path, '(\d{8})', 1), '%d%m%Y') AS DATE) AS as_of,
        l.export_path, l.row_no, l.delivery_id,
        CASE WHEN trim(l.pod, ' ') IN ('', 'nan') THEN NULL ELSE trim(l.pod, ' ') END AS pod,
        CASE WHEN trim(l.book, ' ') IN ('', 'nan') THEN NULL ELSE trim(l.book, ' ') END AS book,
        CASE WHEN trim(l.underlier, ' ') IN ('', 'nan') THEN NULL ELSE trim(l.underlier, ' ') END AS underlier,
        CASE WHEN trim(l.strategy, ' ') IN ('', 'nan') THEN NULL ELSE trim(l.strategy, ' ') END AS strategy,
        CASE WHEN trim(l.ticker, ' ') IN ('', 'nan') THEN NULL ELSE trim(l.ticker, ' ') END AS ticker,
        l.delta, l.gamma, l.vega, l.price
    FROM risk_lines l JOIN latest USING (export_path, delivery_id)
),
lines AS (
    SELECT *,
        CASE WHEN ticker IS NOT NULL THEN 'leaf'
             WHEN pod IS NOT NULL AND book IS NOT NULL AND underlier IS NOT NULL
                  AND strategy IS NOT NULL THEN 'subtotal'
             ELSE 'upper' END AS level
    FROM cleaned WHERE as_of IS NOT NULL
),
dates AS (SELECT DISTINCT as_of FROM lines)
"""

# One node per date and hierarchy path: first non-null of each measure in file order.
NODES_CTE = RISK_LINES_CTE + r""",
node_values AS (
    SELECT as_of, pod, book, underlier, strategy, ticker,
        arg_min(delta, {'p': export_path, 'r': row_no}) FILTER (WHERE delta IS NOT NULL) AS delta,
        arg_min(gamma, {'p': export_path, 'r': row_no}) FILTER (WHERE gamma IS NOT NULL) AS gamma,
        arg_min(vega, {'p': export_path, 'r': row_no}) FILTER (WHERE vega IS NOT NULL) AS vega,
        arg_min(price, {'p': export_path, 'r': row_no}) FILTER (WHERE price IS NOT NULL) AS price
    FROM lines GROUP BY as_of, pod, book, underlier, strategy, ticker
),
nodes AS (
    SELECT as_of, pod, book, underlier, strategy, ticker,
        CASE WHEN ticker IS NOT NULL THEN 'leaf'
             WHEN pod IS NOT NULL AND book IS NOT NULL AND underlier IS NOT NULL
                  AND strategy IS NOT NULL THEN 'subtotal'
             ELSE 'upper' END AS level,
        delta, gamma, vega, price
    FROM node_values
    WHERE delta IS NOT NULL OR gamma IS NOT NULL OR vega IS NOT NULL OR price IS NOT NULL
),
universe AS (
    SELECT n.as_of, n.pod, n.book, n.underlier, n.strategy, n.ticker, n.level, p.kind,
           n.delta, n.gamma, n.vega, n.price
    FROM nodes n JOIN desk_pods p ON n.pod = p.pod
    WHERE n.book = 'Crypto'
)
"""

# The contribution rules, first match wins.
CONTRIB_CTE = NODES_CTE + r""",
ruled AS (
    SELECT *,
        (level = 'leaf' AND ticker = underlier
         AND underlier NOT IN ('BTC', 'ETH', 'SOL', 'BGCI', 'GDAM1')) AS is_alt,
        underlier IN ('BTC', 'ETH', 'SOL') AS is_major
    FROM universe
),
tagged AS (
    SELECT *, CASE
        WHEN kind = 'desk' AND is_major AND strategy IN ('Core', 'RelativeValue')
             AND level = 'leaf' AND ticker = underlier
            THEN {'asset': underlier, 'bucket': strategy, 'side': 'spot', 'greeks': false}
        WHEN is_major AND strategy = 'Options' AND level = 'subtotal'
            THEN {'asset': underlier, 'bucket': 'Options', 'side': 'options', 'greeks': true}
        WHEN kind = 'principal' AND is_major AND strategy IN ('Core', 'ETF') AND level = 'subtotal'
            THEN {'asset': underlier, 'bucket': strategy, 'side': 'spot', 'greeks': false}
        WHEN kind = 'principal' AND underlier = 'SOL' AND strategy = 'Locked' AND level = 'subtotal'
            THEN {'asset': 'SOL', 'bucket': 'Locked SOL', 'side': 'neither', 'greeks': false}
        WHEN kind = 'principal' AND underlier = 'FTX_SOL' AND strategy = 'Locked' AND level = 'subtotal'
            THEN {'asset': 'SOL', 'bucket': 'Locked FTX_SOL', 'side': 'neither', 'greeks': false}
        WHEN is_alt AND strategy IN ('Core', 'RelativeValue', 'Options')
            THEN {'asset': 'Alts', 'bucket': strategy,
                  'side': CASE WHEN strategy = 'Options' THEN 'options' ELSE 'spot' END, 'greeks': false}
        WHEN kind = 'principal' AND is_alt AND strategy = 'SpecialSits'
            THEN {'asset': 'Alts', 'bucket': 'Core', 'side': 'spot', 'greeks': false}
    END AS r
    FROM ruled
),
contrib AS (
    SELECT as_of, pod, kind, underlier, strategy, ticker,
           r.asset AS asset, r.bucket AS bucket, r.side AS side, delta,
           CASE WHEN r.greeks THEN gamma END AS gamma,
           CASE WHEN r.greeks THEN vega END AS vega
    FROM tagged WHERE r IS NOT NULL
)
"""

INGEST_RISK_EXPORTS_SQL = "WITH " + RISK_LINES_CTE + """
SELECT as_of, export_path, row_no, delivery_id, pod, book, underlier, strategy, ticker, level,
       delta, gamma, vega, price
FROM lines
"""

DATE_FROM_PATH_DIGITS_SQL = r"""
SELECT export_path, digits, as_of, as_of IS NOT NULL AS valid FROM (
    SELECT export_path, digits,
           CAST(try_strptime(digits, '%d%m%Y') AS DATE) AS as_of
    FROM (SELECT DISTINCT export_path,
                 NULLIF(regexp_extract(export_path, '(\d{8})', 1), '') AS digits
          FROM risk_lines)
)
"""

HIERARCHY_KEY_SQL = "WITH " + RISK_LINES_CTE + """
SELECT export_path, row_no, as_of, concat_ws(' ', pod, book, underlier, strategy, ticker) AS path, level
FROM lines
"""

FIRST_MEASURES_BY_KEY_SQL = "WITH " + NODES_CTE + """
SELECT as_of, pod, book, underlier, strategy, ticker, level, delta, gamma, vega, price FROM nodes
"""

SELECT_EXACT_PATH_SQL = "WITH " + NODES_CTE + """
SELECT d.as_of, p.pod, x.asset, COALESCE(n.delta, 0.0) AS delta
FROM (SELECT DISTINCT as_of FROM nodes) d
CROSS JOIN desk_pods p
CROSS JOIN (VALUES ('BTC'), ('ETH'), ('SOL')) x(asset)
LEFT JOIN nodes n ON n.as_of = d.as_of AND n.pod = p.pod AND n.book = 'Crypto'
     AND n.underlier = x.asset AND n.strategy = 'Core' AND n.ticker = x.asset
"""

SELECT_SUBTOTAL_ROWS_SQL = "WITH " + NODES_CTE + """
SELECT as_of, pod, underlier, strategy, delta, gamma, vega, price FROM nodes
WHERE level = 'subtotal' AND book = 'Crypto' AND trim(strategy, ' ') IN ('Options', 'ETF')
"""

FILTER_POD_UNIVERSE_SQL = "WITH " + NODES_CTE + """
SELECT as_of, pod, book, underlier, strategy, ticker, level, kind, delta, gamma, vega, price FROM universe
"""

FILTER_ALT_POSITIONS_SQL = "WITH " + NODES_CTE + """
SELECT as_of, pod, kind, underlier, strategy, delta, gamma, vega, price FROM universe
WHERE level = 'leaf' AND ticker = underlier AND underlier NOT IN ('BTC', 'ETH', 'SOL', 'BGCI', 'GDAM1')
"""

CLASSIFY_ASSET_SQL = "WITH " + RISK_LINES_CTE + """
SELECT underlier, CASE
    WHEN underlier IN ('BTC', 'ETH', 'SOL') THEN underlier
    WHEN underlier = 'FTX_SOL' THEN 'SOL'
    WHEN underlier IN ('BGCI', 'GDAM1') THEN NULL
    ELSE 'Alts' END AS asset
FROM (SELECT DISTINCT underlier FROM lines WHERE underlier IS NOT NULL)
"""

CLASSIFY_STRATEGY_SQL = "WITH " + NODES_CTE + """
SELECT as_of, pod, kind, underlier, bucket, delta FROM (
    SELECT *, CASE
        WHEN strategy = 'Core' THEN 'Core'
        WHEN strategy = 'RelativeValue' THEN 'RelativeValue'
        WHEN strategy = 'Options' THEN 'Options'
        WHEN strategy = 'SpecialSits' AND kind = 'principal' THEN 'Core' END AS bucket
    FROM universe
    WHERE level = 'leaf' AND ticker = underlier AND underlier NOT IN ('BTC', 'ETH', 'SOL', 'BGCI', 'GDAM1')
) WHERE bucket IS NOT NULL
"""

RISK_CONTRIBUTIONS_SQL = "WITH " + CONTRIB_CTE + """
SELECT as_of, pod, kind, underlier, strategy, ticker, asset, bucket, side, delta, gamma, vega FROM contrib
"""

# Exact sums: measures carry two decimals.
_DSUM = "COALESCE(SUM(CAST({c} AS DECIMAL(18, 2))), 0)"

POD_MAJOR_DELTAS_SQL = "WITH " + CONTRIB_CTE + f"""
SELECT as_of, pod, asset, bucket, CAST({_DSUM.format(c='delta')} AS DOUBLE) AS delta
FROM contrib WHERE kind = 'desk' AND asset IN ('BTC', 'ETH', 'SOL')
GROUP BY as_of, pod, asset, bucket
"""

POD_ALT_DELTAS_SQL = "WITH " + CONTRIB_CTE + f"""
SELECT as_of, pod, bucket, CAST({_DSUM.format(c='delta')} AS DOUBLE) AS delta
FROM contrib WHERE kind = 'desk' AND asset = 'Alts'
GROUP BY as_of, pod, bucket
"""

POD_DELTA_ROLLUP_SQL = "WITH " + CONTRIB_CTE + f""",
levels AS (
    SELECT as_of, pod, asset, bucket, {_DSUM.format(c='delta')} AS d FROM contrib WHERE kind = 'desk'
    GROUP BY as_of, pod, asset, bucket
    UNION ALL
    SELECT as_of, pod, asset, 'ALL', {_DSUM.format(c='delta')} FROM contrib WHERE kind = 'desk'
    GROUP BY as_of, pod, asset
    UNION ALL
    SELECT as_of, pod, 'ALL', 'ALL', {_DSUM.format(c='delta')} FROM contrib WHERE kind = 'desk'
    GROUP BY as_of, pod
)
SELECT as_of, pod, asset, bucket, CAST(d AS DOUBLE) AS delta FROM levels WHERE d <> 0
"""

PRINCIPAL_MAJOR_DELTAS_SQL = "WITH " + CONTRIB_CTE + f"""
SELECT as_of, asset, bucket, CAST({_DSUM.format(c='delta')} AS DOUBLE) AS delta
FROM contrib WHERE kind = 'principal' AND asset IN ('BTC', 'ETH', 'SOL')
GROUP BY as_of, asset, bucket
"""

PRINCIPAL_ALT_DELTAS_SQL = "WITH " + CONTRIB_CTE + f"""
SELECT as_of, bucket, CAST({_DSUM.format(c='delta')} AS DOUBLE) AS delta
FROM contrib WHERE kind = 'principal' AND asset = 'Alts'
GROUP BY as_of, bucket
"""

PRINCIPAL_DELTA_ROLLUP_SQL = "WITH " + CONTRIB_CTE + f""",
grid AS (
    SELECT d.as_of, g.asset, g.bucket FROM dates d CROSS JOIN (VALUES
        ('BTC', 'Core'), ('BTC', 'ETF'), ('BTC', 'Options'),
        ('ETH', 'Core'), ('ETH', 'ETF'), ('ETH', 'Options'),
        ('SOL', 'Core'), ('SOL', 'ETF'), ('SOL', 'Options'),
        ('SOL', 'Locked SOL'), ('SOL', 'Locked FTX_SOL'),
        ('Alts', 'Core'), ('Alts', 'Options'), ('Alts', 'RelativeValue'),
        ('BTC', 'ALL'), ('ETH', 'ALL'), ('SOL', 'ALL'), ('Alts', 'ALL'), ('ALL', 'ALL')) g(asset, bucket)
),
p AS (SELECT * FROM contrib WHERE kind = 'principal')
SELECT g.as_of, g.asset, g.bucket, CAST((
    SELECT {_DSUM.format(c='delta')} FROM p
    WHERE p.as_of = g.as_of AND (g.asset = 'ALL' OR p.asset = g.asset)
      AND (g.bucket = 'ALL' OR p.bucket = g.bucket)) AS DOUBLE) AS delta
FROM grid g
"""

_GREEKS_BODY = """
SELECT as_of, {keys}, measure, CAST(value AS DOUBLE) AS value FROM (
    SELECT as_of, {keys}, 'Gamma' AS measure, SUM(CAST(gamma AS DECIMAL(18, 2))) AS value
    FROM contrib WHERE kind = '{kind}' AND bucket = 'Options' AND asset IN ('BTC', 'ETH', 'SOL')
    GROUP BY as_of, {keys}
    UNION ALL
    SELECT as_of, {keys}, 'Vega', SUM(CAST(vega AS DECIMAL(18, 2)))
    FROM contrib WHERE kind = '{kind}' AND bucket = 'Options' AND asset IN ('BTC', 'ETH', 'SOL')
    GROUP BY as_of, {keys}
) WHERE value IS NOT NULL AND value <> 0
"""

POD_OPTION_GREEKS_SQL = "WITH " + CONTRIB_CTE + _GREEKS_BODY.format(keys="pod, asset", kind="desk")

PRINCIPAL_OPTION_GREEKS_SQL = "WITH " + CONTRIB_CTE + _GREEKS_BODY.format(keys="asset", kind="principal")

SPOT_OPTIONS_SPLIT_SQL = "WITH " + CONTRIB_CTE + f"""
SELECT d.as_of, s.scope, a.asset,
    CAST((SELECT {_DSUM.format(c='delta')} FROM contrib c
          WHERE c.as_of = d.as_of AND c.kind = s.scope AND c.asset = a.asset AND c.side = 'spot') AS DOUBLE) AS spot,
    CAST((SELECT {_DSUM.format(c='delta')} FROM contrib c
          WHERE c.as_of = d.as_of AND c.kind = s.scope AND c.asset = a.asset AND c.side = 'options') AS DOUBLE) AS options
FROM dates d CROSS JOIN (VALUES ('desk'), ('principal')) s(scope)
CROSS JOIN (VALUES ('BTC'), ('ETH'), ('SOL'), ('Alts')) a(asset)
"""

DESK_DELTA_SUMMARY_SQL = "WITH " + CONTRIB_CTE + f"""
SELECT d.as_of, a.asset, CAST((
    SELECT {_DSUM.format(c='delta')} FROM contrib c
    WHERE c.as_of = d.as_of AND c.kind = 'desk' AND (
        c.asset = a.asset OR a.asset = 'ALL'
        OR (a.asset = 'EX_ALTS' AND c.asset IN ('BTC', 'ETH', 'SOL')))) AS DOUBLE) AS delta
FROM dates d CROSS JOIN (VALUES ('BTC'), ('ETH'), ('SOL'), ('Alts'), ('ALL'), ('EX_ALTS')) a(asset)
"""

REFERENCE_PRICES_SQL = "WITH " + NODES_CTE + """
SELECT d.as_of, x.asset, COALESCE(n.price, 0.0) AS price, n.price IS NOT NULL AS found
FROM dates d CROSS JOIN (VALUES ('BTC'), ('ETH'), ('SOL')) x(asset)
LEFT JOIN (
    SELECT n.* FROM nodes n JOIN desk_pods p ON n.pod = p.pod AND p.kind = 'principal'
) n ON n.as_of = d.as_of AND n.book = 'Crypto' AND n.underlier = x.asset
     AND n.strategy = 'Core' AND n.ticker = x.asset
"""

_MEASURE_BY_ASSET = """
SELECT d.as_of, m.measure, a.asset, CAST((
    SELECT COALESCE(SUM(CAST(CASE m.measure WHEN 'Delta' THEN c.delta WHEN 'Gamma' THEN c.gamma
                                            ELSE c.vega END AS DECIMAL(18, 2))), 0)
    FROM contrib c
    WHERE c.as_of = d.as_of {filter} AND (a.asset = 'ALL' OR c.asset = a.asset)) AS DOUBLE) AS value
FROM dates d CROSS JOIN (VALUES {measures}) m(measure)
CROSS JOIN (VALUES ('BTC'), ('ETH'), ('SOL'), ('Alts'), ('ALL')) a(asset)
"""

DESK_GREEK_SUMMARY_SQL = "WITH " + CONTRIB_CTE + _MEASURE_BY_ASSET.format(
    filter="AND c.kind = 'desk' AND c.bucket = 'Options' AND c.asset IN ('BTC', 'ETH', 'SOL')",
    measures="('Gamma'), ('Vega')")

FUND_TOTALS_SQL = "WITH " + CONTRIB_CTE + _MEASURE_BY_ASSET.format(
    filter="", measures="('Delta'), ('Gamma'), ('Vega')")

SUM_BY_PATTERN_SQL = "WITH " + NODES_CTE + r"""
SELECT d.as_of, COALESCE((
    SELECT SUM(n.delta) FROM nodes n
    WHERE n.as_of = d.as_of
      AND regexp_matches(concat_ws(' ', n.pod, n.book, n.underlier, n.strategy, n.ticker), ' BTC Options$')
), 0.0) AS value
FROM dates d
"""

FILL_ACROSS_MEASURES_SQL = "WITH " + NODES_CTE + """
SELECT as_of, pod, book, underlier, strategy, ticker, gamma,
       COALESCE(vega, gamma) AS vega,
       COALESCE(delta, vega, gamma) AS delta,
       COALESCE(price, delta, vega, gamma) AS price
FROM nodes
"""

FIRST_PATTERN_MATCH_SQL = "WITH " + NODES_CTE + """
SELECT as_of, pod, asset, path, delta FROM (
    SELECT n.as_of, p.pod, x.asset, n.path, n.delta,
           row_number() OVER (PARTITION BY n.as_of, p.pod, x.asset ORDER BY n.path) AS rn
    FROM (SELECT *, concat_ws(' ', pod, book, underlier, strategy, ticker) AS path FROM nodes) n
    JOIN desk_pods p ON true
    JOIN (VALUES ('BTC'), ('ETH'), ('SOL')) x(asset) ON true
    WHERE starts_with(n.path, p.pod || ' Crypto ' || x.asset || ' Core')
) WHERE rn = 1
"""

MEASURE_MATRIX_SQL = "WITH " + NODES_CTE + """,
pathed AS (SELECT *, concat_ws(' ', pod, book, underlier, strategy, ticker) AS path FROM nodes)
SELECT as_of, path, 0 AS measure_no, 'gamma' AS measure, gamma AS value FROM pathed
UNION ALL SELECT as_of, path, 1, 'vega', vega FROM pathed
UNION ALL SELECT as_of, path, 2, 'delta', delta FROM pathed
UNION ALL SELECT as_of, path, 3, 'price', price FROM pathed
"""

PRIOR_WEEK_DATE_SQL = "WITH " + RISK_LINES_CTE + """
SELECT as_of, as_of - INTERVAL 7 DAY AS prior,
       strftime(as_of - INTERVAL 7 DAY, '%d%m%Y') AS prior_ddmmyyyy,
       strftime(as_of - INTERVAL 7 DAY, '%Y-%m-%d') AS prior_iso
FROM dates
"""

# ---- valuation archive ------------------------------------------------------

ARCHIVE_CTE = r"""
named AS (
    SELECT file_id, path, string_split(path, '/') AS parts,
           string_split(path, '/')[-1] AS file_name
    FROM archive_files
),
discovered AS (
    SELECT file_id, path, file_name FROM named
    WHERE len(list_filter(list_slice(parts, 1, len(parts) - 1), lambda x: contains(x, 'frontpages'))) > 0
      AND regexp_full_match(file_name, 'Valuation - \(Fund\) - [0-9]{8}\.xlsx')
),
name_dates AS (
    SELECT file_id, file_name,
        CASE WHEN regexp_full_match(date_text, '[0-9]{8}')
             THEN CAST(try_strptime(date_text, '%d%m%Y') AS DATE) END AS file_date
    FROM (
        SELECT file_id, file_name,
            split_part(CASE WHEN contains(file_name, ' - ')
                            THEN regexp_extract(file_name, '.* - (.*)$', 1)
                            ELSE file_name END, '.', 1) AS date_text
        FROM named
    )
),
dir_parts AS (
    SELECT file_id, list_slice(parts, 1, len(parts) - 1) AS dirs FROM named
),
dir_dates AS (
    SELECT file_id,
        CASE WHEN len(dirs) >= 4
                  AND TRY_CAST(dirs[len(dirs) - 3] AS INTEGER) BETWEEN 1 AND 9999
                  AND TRY_CAST(dirs[len(dirs) - 2] AS INTEGER) BETWEEN 1 AND 12
                  AND TRY_CAST(dirs[len(dirs) - 1] AS INTEGER) BETWEEN 1 AND 31
             THEN CAST(try_strptime(printf('%04d-%02d-%02d',
                        TRY_CAST(dirs[len(dirs) - 3] AS INTEGER),
                        TRY_CAST(dirs[len(dirs) - 2] AS INTEGER),
                        TRY_CAST(dirs[len(dirs) - 1] AS INTEGER)), '%Y-%m-%d') AS DATE)
        END AS dir_date
    FROM dir_parts
),
selected AS (
    SELECT d.file_id, d.path, n.file_date, r.dir_date
    FROM discovered d JOIN name_dates n USING (file_id) JOIN dir_dates r USING (file_id)
    WHERE n.file_date IS NOT NULL AND n.file_date >= DATE '2024-06-12'
)
"""

VALUATION_CTE = ARCHIVE_CTE + r""",
sheet AS (
    SELECT s.dir_date AS as_of, s.file_date, s.path AS source, l.file_id, l.row_no, l.ticker,
        list_filter(l.cells, lambda c: c.header = 'Mkt Val (ex DLOM) T-0 ($)')[1].value AS market_value,
        list_filter(l.cells, lambda c: c.header = 'Reference Price' || chr(10) || '($) T-0')[1].value
            AS reference_price
    FROM sheet_lines l JOIN selected s ON l.file_id = s.file_id
    WHERE s.dir_date IS NOT NULL
),
files AS (SELECT DISTINCT file_id, as_of, source FROM sheet),
lookup AS (
    SELECT file_id, ticker, row_no, market_value AS value FROM (
        SELECT *, row_number() OVER (PARTITION BY file_id, ticker ORDER BY row_no) AS rn
        FROM sheet WHERE ticker IS NOT NULL
    ) WHERE rn = 1
),
firsts AS (
    SELECT file_id, ticker, first_row,
           row_number() OVER (PARTITION BY file_id ORDER BY first_row) AS ordinal
    FROM (SELECT file_id, ticker, MIN(row_no) AS first_row FROM sheet
          WHERE ticker IS NOT NULL GROUP BY file_id, ticker)
),
markers AS (
    SELECT file_id,
           MIN(first_row) FILTER (WHERE ticker = 'Total ETH') AS start_row,
           MIN(first_row) FILTER (WHERE ticker = 'Total Other Digital Assets') AS stop_row
    FROM firsts GROUP BY file_id
),
section AS (
    SELECT f.file_id, f.ticker, f.first_row FROM firsts f JOIN markers m USING (file_id)
    WHERE f.first_row > m.start_row AND (m.stop_row IS NULL OR f.first_row < m.stop_row)
      AND f.ticker NOT IN ('Total Other Layer 1s', 'Total DeFi')
),
groups AS (
    SELECT DISTINCT file_id, group_name, ticker FROM (
        SELECT f.file_id, g.group_name, g.ticker FROM files f CROSS JOIN (VALUES
            ('BTC', 'BTC'), ('ETH', 'ETH'), ('SOL', 'SOL'),
            ('Passive Beta', 'BTC_PB'), ('Passive Beta', 'ETH_PB'), ('Passive Beta', 'SOL_PB')
        ) g(group_name, ticker)
        UNION ALL
        SELECT file_id, 'Passive Beta', ticker FROM section WHERE ends_with(ticker, '_PB')
        UNION ALL
        SELECT file_id, 'Alts', ticker FROM section
        WHERE NOT ends_with(ticker, '_PB') AND ticker NOT IN ('BTC', 'ETH', 'SOL')
          AND NOT starts_with(ticker, 'Total ')
    )
),
group_series AS (
    SELECT f.as_of, f.source, g.group_name, 'Mkt Val (ex DLOM) T-0 ($)' AS metric,
        COALESCE((SELECT SUM(l.value) FROM groups m JOIN lookup l USING (file_id, ticker)
                  WHERE m.file_id = f.file_id AND m.group_name = g.group_name), 0.0) AS value,
        (SELECT COUNT(*) FROM groups m JOIN lookup l USING (file_id, ticker)
         WHERE m.file_id = f.file_id AND m.group_name = g.group_name AND l.value IS NULL) AS skipped
    FROM files f CROSS JOIN (VALUES ('BTC'), ('ETH'), ('SOL'), ('Alts'), ('Passive Beta')) g(group_name)
),
price_series AS (
    SELECT f.as_of, f.source, 'BTC' AS group_name, 'Reference Price' || chr(10) || '($) T-0' AS metric,
        COALESCE((SELECT s.reference_price FROM sheet s WHERE s.file_id = f.file_id AND s.ticker = 'BTC'
                  ORDER BY s.row_no LIMIT 1), 0.0) AS value
    FROM files f
),
sliced AS (
    SELECT as_of, group_name, source, value FROM (
        SELECT *, row_number() OVER (PARTITION BY as_of, group_name ORDER BY source) AS rn
        FROM group_series
    ) WHERE rn = 1
)
"""

DISCOVER_SHEET_FILES_SQL = "WITH " + ARCHIVE_CTE + "SELECT file_id, path, file_name FROM discovered"

DATE_FROM_FILENAME_SQL = "WITH " + ARCHIVE_CTE + "SELECT file_id, file_name, file_date FROM name_dates"

DATE_FROM_DIRECTORY_SQL = "WITH " + ARCHIVE_CTE + "SELECT file_id, dir_date FROM dir_dates"

FILTER_START_DATE_SQL = "WITH " + ARCHIVE_CTE + "SELECT file_id, path, file_date, dir_date FROM selected"

INGEST_VALUATION_ARCHIVE_SQL = "WITH " + VALUATION_CTE + """
SELECT as_of, file_date, source, file_id, row_no, ticker, market_value, reference_price FROM sheet
"""

METRIC_CATALOG_SQL = "WITH " + ARCHIVE_CTE + """
SELECT h.header, MIN(r.dir_date) AS first_date, MAX(r.dir_date) AS last_date,
       COUNT(DISTINCT h.file_id) AS sheets
FROM (SELECT DISTINCT l.file_id, unnest(l.cells).header AS header
      FROM sheet_lines l JOIN discovered d ON l.file_id = d.file_id) h
JOIN dir_dates r ON h.file_id = r.file_id
WHERE h.header IS NOT NULL
GROUP BY h.header
"""

CLEAN_METRIC_NAMES_SQL = r"""
SELECT header, replace(regexp_replace(header, '^\s+|\s+$', '', 'g'), chr(10), ' ') AS cleaned
FROM (SELECT DISTINCT unnest(cells).header AS header FROM sheet_lines)
WHERE header IS NOT NULL
"""

LOOKUP_TICKER_METRIC_SQL = "WITH " + VALUATION_CTE + "SELECT file_id, ticker, row_no, value FROM lookup"

DISTINCT_IN_ORDER_SQL = "WITH " + VALUATION_CTE + "SELECT file_id, ticker, first_row, ordinal FROM firsts"

SECTION_BETWEEN_MARKERS_SQL = "WITH " + VALUATION_CTE + "SELECT file_id, ticker, first_row FROM section"

CLASSIFY_TICKER_GROUP_SQL = "WITH " + VALUATION_CTE + "SELECT file_id, group_name, ticker FROM groups"

TICKER_GROUP_SERIES_SQL = "WITH " + VALUATION_CTE + """
SELECT as_of, source, group_name, metric, value, skipped FROM group_series
"""

CALLER_GROUP_SERIES_SQL = "WITH " + VALUATION_CTE + """
SELECT f.as_of, f.source, g.group_name, 'Mkt Val (ex DLOM) T-0 ($)' AS metric,
    COALESCE((SELECT SUM(l.value) FROM (SELECT DISTINCT group_name, ticker FROM group_members) m
              JOIN lookup l ON l.ticker = m.ticker
              WHERE l.file_id = f.file_id AND m.group_name = g.group_name), 0.0) AS value
FROM files f CROSS JOIN (SELECT DISTINCT group_name FROM group_members) g
"""

REFERENCE_PRICE_SERIES_SQL = "WITH " + VALUATION_CTE + """
SELECT as_of, source, group_name, metric, value FROM price_series
"""

SLICE_SERIES_SQL = "WITH " + VALUATION_CTE + "SELECT as_of, group_name, source, value FROM sliced"

APPEND_SERIES_SQL = "WITH " + VALUATION_CTE + """
SELECT as_of, source, group_name, metric, value FROM group_series
UNION ALL
SELECT as_of, source, group_name, metric, value FROM price_series
"""

PASSIVE_BETA_DELTA_SQL = "WITH " + VALUATION_CTE + """
SELECT s.as_of, s.value AS passive_beta, COALESCE(p.value, 0.0) AS btc_price,
       s.value + 270 * COALESCE(p.value, 0.0) AS value
FROM sliced s LEFT JOIN price_series p ON p.source = s.source
WHERE s.group_name = 'Passive Beta'
"""

# ---- outline layout ---------------------------------------------------------

OUTLINE_CTE = """
filled AS (
    SELECT export_path, row_no,
        last_value(pod IGNORE NULLS) OVER w AS pod,
        last_value(parent_1 IGNORE NULLS) OVER w AS parent_1,
        last_value(parent_2 IGNORE NULLS) OVER w AS parent_2,
        last_value(underlier IGNORE NULLS) OVER w AS underlier,
        last_value(delta IGNORE NULLS) OVER w AS delta
    FROM outline_lines
    WINDOW w AS (PARTITION BY export_path ORDER BY row_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
seen AS (
    SELECT export_path, pod, underlier, row_no, parent_2, delta FROM (
        SELECT *, row_number() OVER (PARTITION BY export_path, pod, underlier ORDER BY row_no) AS rn
        FROM filled WHERE pod IS NOT NULL AND underlier IS NOT NULL
    ) WHERE rn = 1
)
"""

FILL_DOWN_OUTLINE_SQL = "WITH " + OUTLINE_CTE + """
SELECT export_path, row_no, pod, parent_1, parent_2, underlier, delta FROM filled
"""

FIRST_SEEN_ROWS_SQL = "WITH " + OUTLINE_CTE + """
SELECT export_path, pod, underlier, row_no, parent_2, delta FROM seen
"""

OUTLINE_BUCKET_TOTALS_SQL = "WITH " + OUTLINE_CTE + r"""
SELECT CAST(try_strptime(regexp_extract(p.export_path, '(\d{8})', 1), '%d%m%Y') AS DATE) AS as_of,
    p.export_path, p.pod, b.bucket,
    COALESCE((SELECT SUM(s.delta) FROM seen s
              WHERE s.export_path = p.export_path AND s.pod = p.pod AND (
                  b.bucket = 'TOTAL' OR s.underlier = b.bucket
                  OR (b.bucket = 'ALTS' AND s.underlier NOT IN ('BTC', 'ETH', 'SOL')))), 0.0) AS delta
FROM (SELECT DISTINCT export_path, pod FROM filled WHERE pod IS NOT NULL) p
CROSS JOIN (VALUES ('BTC'), ('ETH'), ('SOL'), ('ALTS'), ('TOTAL')) b(bucket)
"""

# ---- label catalogue ------------------------------------------------------------

# Every snapshot label the configured pods can produce; desk-pod labels and all
# pod Greeks are sparse (always false), the rest are emitted on every date.
METRIC_LABEL_SQL = r"""
WITH desk AS (SELECT pod FROM desk_pods WHERE kind = 'desk'),
     principal AS (SELECT pod FROM desk_pods WHERE kind = 'principal'),
     majors(x) AS (VALUES ('BTC'), ('ETH'), ('SOL')),
     assets(a) AS (VALUES ('BTC'), ('ETH'), ('SOL'), ('Alts')),
     measures(m) AS (VALUES ('Delta'), ('Gamma'), ('Vega')),
     greeks(g) AS (VALUES ('Gamma'), ('Vega'))
SELECT p.pod || ' ' || a || ' ' || b || ' Delta' AS label, false AS always
FROM desk p, assets, (VALUES ('Core'), ('Options'), ('RelativeValue')) t(b)
UNION ALL SELECT p.pod || ' ' || a || ' Delta', false FROM desk p, assets
UNION ALL SELECT p.pod || ' Delta', false FROM desk p
UNION ALL SELECT p.pod || ' ' || x || ' Options ' || g, false FROM desk_pods p, majors, greeks
UNION ALL SELECT k.pod || ' ' || x || ' ' || b || ' Delta', true
FROM principal k, majors, (VALUES ('Core'), ('ETF'), ('Options')) t(b)
UNION ALL SELECT k.pod || ' SOL Locked SOL Delta', true FROM principal k
UNION ALL SELECT k.pod || ' SOL Locked FTX_SOL Delta', true FROM principal k
UNION ALL SELECT k.pod || ' Alts ' || b || ' Delta', true
FROM principal k, (VALUES ('Core'), ('Options'), ('RelativeValue')) t(b)
UNION ALL SELECT k.pod || ' ' || a || ' Delta', true FROM principal k, assets
UNION ALL SELECT k.pod || ' Delta', true FROM principal k
UNION ALL SELECT k.pod || ' ' || a || ' Spot Delta', true FROM principal k, assets
UNION ALL SELECT x || ' Price', true FROM majors
UNION ALL SELECT 'Desk ' || a || ' Spot Delta', true FROM assets
UNION ALL SELECT 'Desk ' || a || ' Options Delta', true FROM assets
UNION ALL SELECT 'Desk ' || a || ' ' || m, true FROM assets, measures
UNION ALL SELECT 'Desk ' || m, true FROM measures
UNION ALL SELECT 'Desk ex-Alts Delta', true
UNION ALL SELECT 'Fund ' || a || ' Total ' || m, true FROM assets, measures
UNION ALL SELECT 'Fund Total ' || m, true FROM measures
"""

# ---- daily snapshot -------------------------------------------------------------

# The snapshot stated from the figures above: each labelled as the catalogue
# names it, 'ALL' parts left out of the label. Sparse rows are those the
# roll-up statements emit; the rest are dense.
DAILY_RISK_SNAPSHOT_SQL = f"""
WITH k AS (SELECT pod FROM desk_pods WHERE kind = 'principal')
SELECT as_of, label, value FROM (
    SELECT as_of, concat_ws(' ', pod, NULLIF(asset, 'ALL'), NULLIF(bucket, 'ALL'), 'Delta') AS label,
           delta AS value
    FROM ({POD_DELTA_ROLLUP_SQL})
    UNION ALL
    SELECT r.as_of, concat_ws(' ', k.pod, NULLIF(r.asset, 'ALL'), NULLIF(r.bucket, 'ALL'), 'Delta'), r.delta
    FROM ({PRINCIPAL_DELTA_ROLLUP_SQL}) r, k
    UNION ALL
    SELECT as_of, pod || ' ' || asset || ' Options ' || measure, value FROM ({POD_OPTION_GREEKS_SQL})
    UNION ALL
    SELECT r.as_of, k.pod || ' ' || r.asset || ' Options ' || r.measure, r.value
    FROM ({PRINCIPAL_OPTION_GREEKS_SQL}) r, k
    UNION ALL
    SELECT s.as_of, k.pod || ' ' || s.asset || ' Spot Delta', s.spot
    FROM ({SPOT_OPTIONS_SPLIT_SQL}) s, k WHERE s.scope = 'principal'
    UNION ALL
    SELECT as_of, 'Desk ' || asset || ' Spot Delta', spot FROM ({SPOT_OPTIONS_SPLIT_SQL}) WHERE scope = 'desk'
    UNION ALL
    SELECT as_of, 'Desk ' || asset || ' Options Delta', options FROM ({SPOT_OPTIONS_SPLIT_SQL})
    WHERE scope = 'desk'
    UNION ALL
    SELECT as_of, CASE asset WHEN 'ALL' THEN 'Desk Delta' WHEN 'EX_ALTS' THEN 'Desk ex-Alts Delta'
                             ELSE 'Desk ' || asset || ' Delta' END, delta
    FROM ({DESK_DELTA_SUMMARY_SQL})
    UNION ALL
    SELECT as_of, concat_ws(' ', 'Desk', NULLIF(asset, 'ALL'), measure), value FROM ({DESK_GREEK_SUMMARY_SQL})
    UNION ALL
    SELECT as_of, concat_ws(' ', 'Fund', NULLIF(asset, 'ALL'), 'Total', measure), value FROM ({FUND_TOTALS_SQL})
    UNION ALL
    SELECT as_of, asset || ' Price', price FROM ({REFERENCE_PRICES_SQL})
)
"""

# Every always-emitted label on every export date, 0 when nothing contributes.
DENSIFY_METRICS_SQL = f"""
WITH snap AS ({DAILY_RISK_SNAPSHOT_SQL}),
     labels AS ({METRIC_LABEL_SQL}),
     d AS (SELECT DISTINCT as_of FROM ({INGEST_RISK_EXPORTS_SQL}))
SELECT d.as_of, l.label, COALESCE(s.value, 0.0) AS value
FROM d CROSS JOIN labels l
LEFT JOIN snap s ON s.as_of = d.as_of AND s.label = l.label
WHERE l.always
"""

# The Delta labels of the snapshot.
DELTA_ONLY_SNAPSHOT_SQL = f"SELECT as_of, label, value FROM ({DAILY_RISK_SNAPSHOT_SQL}) WHERE label LIKE '% Delta'"

# Snapshot rows split into a pod's own figures and the summary.
STACK_DETAIL_AND_SUMMARY_SQL = f"""
SELECT s.as_of,
       CASE WHEN EXISTS (SELECT 1 FROM desk_pods p WHERE starts_with(s.label, p.pod || ' '))
            THEN 'Deltas' ELSE 'Summary' END AS part,
       s.label, s.value
FROM ({DAILY_RISK_SNAPSHOT_SQL}) s
"""

# ---- firm report ------------------------------------------------------------------

# Sheet Alts of the chosen workbook minus the principal's Alts total Delta.
LIQUID_VENTURES_DELTA_SQL = f"""
SELECT s.as_of, s.value AS sheet_alts, r.delta AS principal_alts, s.value - r.delta AS value
FROM ({SLICE_SERIES_SQL}) s
JOIN ({PRINCIPAL_DELTA_ROLLUP_SQL}) r ON r.as_of = s.as_of AND r.asset = 'Alts' AND r.bucket = 'ALL'
WHERE s.group_name = 'Alts'
"""

# Passive beta, liquid ventures, and the fund total including passive beta.
INTEGRATE_FIRM_METRICS_SQL = f"""
WITH passive AS ({PASSIVE_BETA_DELTA_SQL}),
     snap AS ({DAILY_RISK_SNAPSHOT_SQL})
SELECT as_of, 'Passive Beta Delta' AS label, value FROM passive
UNION ALL
SELECT p.as_of, 'Fund Total Delta',
       COALESCE((SELECT s.value FROM snap s WHERE s.as_of = p.as_of AND s.label = 'Fund Total Delta'), 0.0)
       + p.value
FROM passive p
UNION ALL
SELECT as_of, 'Liquid Ventures Delta', value FROM ({LIQUID_VENTURES_DELTA_SQL})
"""

# The snapshot with the firm figures replacing or adding rows; source names the winner.
MERGE_METRICS_LAST_WINS_SQL = f"""
WITH snap AS ({DAILY_RISK_SNAPSHOT_SQL}),
     firm AS ({INTEGRATE_FIRM_METRICS_SQL})
SELECT as_of, label, value, 'firm' AS source FROM firm
UNION ALL
SELECT s.as_of, s.label, s.value, 'snapshot' FROM snap s
WHERE NOT EXISTS (SELECT 1 FROM firm f WHERE f.as_of = s.as_of AND f.label = s.label)
"""

DAILY_FIRM_REPORT_SQL = f"SELECT as_of, label, value FROM ({MERGE_METRICS_LAST_WINS_SQL})"

# Each report date and label beside the value exactly seven days earlier.
WEEK_OVER_WEEK_SQL = f"""
WITH report AS ({DAILY_FIRM_REPORT_SQL}),
     d AS (SELECT DISTINCT as_of FROM report),
     keys AS (
         SELECT d.as_of, r.label FROM d JOIN report r
           ON r.as_of = d.as_of OR r.as_of = d.as_of - INTERVAL 7 DAY
         GROUP BY d.as_of, r.label
     )
SELECT k.as_of, k.label, c.value AS current, p.value AS prior
FROM keys k
LEFT JOIN report c ON c.as_of = k.as_of AND c.label = k.label
LEFT JOIN report p ON p.as_of = CAST(k.as_of - INTERVAL 7 DAY AS DATE) AND p.label = k.label
"""

# Each report cell's value on every report date; absent or null values leave the cell alone.
REPORT_CELL_FEED_SQL = f"""
SELECT w.as_of, c.cell, c.section, c.label, c.period,
       CASE c.period WHEN 'current' THEN w.current ELSE w.prior END AS value
FROM ({WEEK_OVER_WEEK_SQL}) w JOIN report_cells c ON c.label = w.label
WHERE (CASE c.period WHEN 'current' THEN w.current ELSE w.prior END) IS NOT NULL
"""

# Report labels on every report date, current beside prior; both absent gives no row.
WEEKLY_REPORT_SQL = f"""
SELECT w.as_of, w.label, w.current, w.prior
FROM ({WEEK_OVER_WEEK_SQL}) w
WHERE w.label IN (SELECT label FROM report_cells)
  AND (w.current IS NOT NULL OR w.prior IS NOT NULL)
"""

# ---- audits and written outputs -------------------------------------------------------

# Sparse labels whose group has contributions but sums to exactly zero.
DROP_ZERO_METRICS_SQL = "WITH " + CONTRIB_CTE + f""",
levels AS (
    SELECT as_of, pod, asset, bucket, {_DSUM.format(c='delta')} AS d, count(*) AS n
    FROM contrib WHERE kind = 'desk' GROUP BY as_of, pod, asset, bucket
    UNION ALL
    SELECT as_of, pod, asset, 'ALL', {_DSUM.format(c='delta')}, count(*)
    FROM contrib WHERE kind = 'desk' GROUP BY as_of, pod, asset
    UNION ALL
    SELECT as_of, pod, 'ALL', 'ALL', {_DSUM.format(c='delta')}, count(*)
    FROM contrib WHERE kind = 'desk' GROUP BY as_of, pod
),
greeks AS (
    SELECT as_of, pod, asset, 'Gamma' AS m, {_DSUM.format(c='gamma')} AS v, count(*) AS n
    FROM contrib WHERE bucket = 'Options' AND asset IN ('BTC', 'ETH', 'SOL') GROUP BY as_of, pod, asset
    UNION ALL
    SELECT as_of, pod, asset, 'Vega', {_DSUM.format(c='vega')}, count(*)
    FROM contrib WHERE bucket = 'Options' AND asset IN ('BTC', 'ETH', 'SOL') GROUP BY as_of, pod, asset
)
SELECT as_of, concat_ws(' ', pod, NULLIF(asset, 'ALL'), NULLIF(bucket, 'ALL'), 'Delta') AS label,
       n AS contributions
FROM levels WHERE d = 0
UNION ALL
SELECT as_of, pod || ' ' || asset || ' Options ' || m, n FROM greeks WHERE v = 0
"""

# Written outputs read back: each equals the rows it was written from.
WRITE_DAILY_SNAPSHOT_SQL = DAILY_FIRM_REPORT_SQL
WRITE_NODE_AUDIT_SQL = FIRST_MEASURES_BY_KEY_SQL
WRITE_TIME_SERIES_SQL = APPEND_SERIES_SQL
SNAPSHOT_STREAM_REFRESH_SQL = DAILY_RISK_SNAPSHOT_SQL

# Saved firm snapshots of the latest date and of the date seven days before it.
SCAN_SAVED_SNAPSHOTS_SQL = f"""
WITH report AS ({DAILY_FIRM_REPORT_SQL}), latest AS (SELECT max(as_of) AS d FROM report)
SELECT r.as_of, r.label, r.value FROM report r, latest
WHERE r.as_of = latest.d OR r.as_of = CAST(latest.d - INTERVAL 7 DAY AS DATE)
"""

# Input gaps per export date: no workbook, a zero BTC price or blank Alts and
# Passive Beta members in the chosen workbook, and majors without a price leaf.
VALIDATE_INPUTS_SQL = "WITH " + VALUATION_CTE + f""",
d AS (SELECT DISTINCT as_of FROM ({INGEST_RISK_EXPORTS_SQL})),
chosen AS (SELECT DISTINCT s.as_of, s.source FROM sliced s JOIN d USING (as_of))
SELECT d.as_of, 'no_sheet' AS "check", '' AS detail FROM d
WHERE d.as_of NOT IN (SELECT as_of FROM files)
UNION ALL
SELECT c.as_of, 'no_btc_price', c.source FROM chosen c JOIN price_series p ON p.source = c.source
WHERE p.value = 0
UNION ALL
SELECT c.as_of, 'blank_member', m.group_name || ':' || m.ticker
FROM chosen c JOIN files f ON f.source = c.source
JOIN groups m ON m.file_id = f.file_id
JOIN lookup l ON l.file_id = m.file_id AND l.ticker = m.ticker
WHERE l.value IS NULL AND m.group_name IN ('Alts', 'Passive Beta')
UNION ALL
SELECT as_of, 'no_price_leaf', asset FROM ({REFERENCE_PRICES_SQL}) WHERE NOT found
"""

# ---- changes, market risk and reconciliation --------------------------------

WEEKLY_CHANGE_DRIVERS_SQL = "WITH " + CONTRIB_CTE + """,
held AS (
    SELECT as_of, pod, asset, bucket, underlier, COALESCE(SUM(CAST(delta AS DECIMAL(28, 4))), 0) AS delta
    FROM contrib GROUP BY ALL
),
compared AS (SELECT as_of FROM dates WHERE as_of - 7 IN (SELECT as_of FROM dates)),
keys AS (
    SELECT as_of, pod, asset, bucket, underlier FROM held
    UNION SELECT CAST(as_of + 7 AS DATE), pod, asset, bucket, underlier FROM held
),
changes AS (
    SELECT k.*, COALESCE(c.delta, 0) AS current, COALESCE(p.delta, 0) AS prior, current - prior AS change
    FROM keys k JOIN compared USING (as_of)
    LEFT JOIN held c USING (as_of, pod, asset, bucket, underlier)
    LEFT JOIN held p ON p.as_of = k.as_of - 7 AND p.pod = k.pod AND p.asset = k.asset
        AND p.bucket = k.bucket AND p.underlier = k.underlier
)
SELECT as_of, pod, asset, bucket, underlier, CAST(current AS DOUBLE) AS current, CAST(prior AS DOUBLE) AS prior,
       CAST(change AS DOUBLE) AS change, rank() OVER (PARTITION BY as_of, pod ORDER BY abs(change) DESC) AS change_rank
FROM changes
"""

VALUE_AT_RISK_SQL = "WITH " + CONTRIB_CTE + """,
calendar AS (SELECT as_of, row_number() OVER (ORDER BY as_of) AS day FROM dates),
prices AS (
    SELECT day, underlier, median(price) AS price FROM nodes JOIN calendar USING (as_of)
    WHERE ticker = underlier AND price > 0 GROUP BY ALL
),
returns AS (
    SELECT n.day, n.underlier, n.price / p.price - 1 AS ret
    FROM prices n JOIN prices p ON p.underlier = n.underlier AND p.day = n.day - 1
),
members AS (
    SELECT as_of, pod AS scope, underlier, delta FROM contrib
    UNION ALL SELECT as_of, 'Desk', underlier, delta FROM contrib WHERE kind = 'desk'
    UNION ALL SELECT as_of, 'Fund', underlier, delta FROM contrib
),
held AS (
    SELECT as_of, scope, CASE underlier WHEN 'FTX_SOL' THEN 'SOL' ELSE underlier END AS underlier, SUM(delta) AS delta
    FROM members GROUP BY ALL
),
scopes AS (
    SELECT DISTINCT as_of, scope FROM members
    UNION SELECT as_of, scope FROM dates CROSS JOIN (VALUES ('Desk'), ('Fund')) t(scope)
),
results AS (
    SELECT c.as_of, s.scope, e.day, COALESCE(SUM(h.delta * r.ret), 0) AS result
    FROM scopes s JOIN calendar c USING (as_of) JOIN calendar e ON e.day <= c.day AND e.day > 1
    LEFT JOIN held h ON h.as_of = c.as_of AND h.scope = s.scope
    LEFT JOIN returns r ON r.underlier = h.underlier AND r.day = e.day
    GROUP BY ALL
)
SELECT as_of, scope, COUNT(*) AS scenarios, stddev_samp(result) AS volatility, -quantile_cont(result, 0.05) AS var_95
FROM results GROUP BY ALL
"""

SOURCE_RECONCILIATION_SQL = "WITH " + CONTRIB_CTE + "," + VALUATION_CTE + """,
books AS (
    SELECT as_of, MIN(source) AS source FROM sliced WHERE as_of IN (SELECT as_of FROM dates) GROUP BY as_of
),
spot AS (
    SELECT as_of, underlier AS symbol, COALESCE(SUM(CAST(delta AS DECIMAL(28, 4))), 0) AS delta
    FROM contrib WHERE side = 'spot' AND as_of IN (SELECT as_of FROM books) GROUP BY ALL
),
listed AS (
    SELECT f.as_of, l.ticker AS symbol, l.value
    FROM books JOIN files f USING (source) JOIN lookup l ON l.file_id = f.file_id
    WHERE EXISTS (FROM groups g WHERE g.file_id = f.file_id AND g.ticker = l.ticker
                  AND g.group_name IN ('BTC', 'ETH', 'SOL', 'Alts'))
)
SELECT COALESCE(s.as_of, l.as_of) AS as_of, COALESCE(s.symbol, l.symbol) AS symbol,
       CASE WHEN l.symbol IS NULL THEN 'export' WHEN s.symbol IS NULL THEN 'sheet' ELSE 'both' END AS found,
       CAST(s.delta AS DOUBLE) AS export_delta, l.value AS sheet_value,
       round(l.value - CAST(s.delta AS DOUBLE), 4) AS difference
FROM spot s FULL JOIN listed l ON s.as_of = l.as_of AND s.symbol = l.symbol
"""

ARCHIVE_METRIC_SERIES_SQL = "WITH " + ARCHIVE_CTE + """,
kept AS (SELECT file_id, path, dir_date FROM selected WHERE dir_date IS NOT NULL),
cells AS (
    SELECT file_id, row_no, ticker, unnest(cells).header AS metric, unnest(cells).value AS value,
           generate_subscripts(cells, 1) AS pos
    FROM sheet_lines WHERE file_id IN (SELECT file_id FROM kept)
),
first_rows AS (SELECT file_id, ticker, MIN(row_no) AS row_no FROM sheet_lines GROUP BY ALL),
counted AS (
    SELECT file_id, ticker, metric, value FROM cells JOIN first_rows USING (file_id, ticker, row_no)
    QUALIFY row_number() OVER (PARTITION BY file_id, ticker, metric ORDER BY pos) = 1
),
members AS (SELECT DISTINCT group_name, ticker FROM group_members)
SELECT k.dir_date AS as_of, k.path AS source, g.group_name, m.metric, COALESCE(
    (SELECT SUM(c.value) FROM counted c JOIN members USING (ticker)
     WHERE c.file_id = k.file_id AND c.metric = m.metric AND group_name = g.group_name), 0) AS value
FROM (SELECT DISTINCT file_id, metric FROM cells WHERE metric IS NOT NULL) m JOIN kept k USING (file_id)
CROSS JOIN (SELECT DISTINCT group_name FROM members) g
"""

TICKER_GROUP_SERIES_COMPAT_SQL = "WITH " + VALUATION_CTE + """,
names AS (FROM (VALUES ('BTC'), ('ETH'), ('SOL'), ('Alts'), ('Passive Beta')) t(group_name)),
members AS (
    SELECT file_id, group_name, ticker FROM files CROSS JOIN (VALUES
        ('BTC', 'BTC'), ('ETH', 'ETH'), ('SOL', 'SOL'),
        ('Passive Beta', 'BTC_PB'), ('Passive Beta', 'ETH_PB'), ('Passive Beta', 'SOL_PB')) t(group_name, ticker)
    UNION ALL
    SELECT file_id, CASE WHEN ends_with(ticker, '_PB') THEN 'Passive Beta' ELSE 'Alts' END, ticker FROM section
),
sums AS (
    SELECT file_id, group_name, CASE WHEN COUNT(*) = COUNT(value) THEN SUM(value) END AS value
    FROM members JOIN lookup USING (file_id, ticker) GROUP BY ALL
),
btc AS (
    SELECT file_id, reference_price FROM sheet WHERE ticker = 'BTC'
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY row_no) = 1
)
SELECT as_of, source, n.group_name, 'Mkt Val (ex DLOM) T-0 ($)' AS metric,
       CASE WHEN s.file_id IS NULL THEN 0 ELSE s.value END AS value
FROM files f CROSS JOIN names n LEFT JOIN sums s ON s.file_id = f.file_id AND s.group_name = n.group_name
UNION ALL
SELECT as_of, source, 'BTC', 'Reference Price' || chr(10) || '($) T-0',
       CASE WHEN b.file_id IS NULL THEN 0 ELSE reference_price END
FROM files f LEFT JOIN btc b USING (file_id)
"""
