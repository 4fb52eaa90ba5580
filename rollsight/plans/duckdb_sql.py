"""SQL for DuckDB: an independent statement of what the exact jobs return.

Each constant is one SELECT over the input tables registered as views under
their table names (``fo_reports``, ``premium_db``, ...).  The test suite runs
the Spark job and the SQL on the same Parquet files and compares the rows.
The constants are built from shared CTE fragments so that the rules for
sessions, counting files and rounding are written once.
"""

from __future__ import annotations


def r2(x: str) -> str:
    """Round half to even at two places, with -0.0 written as 0.0."""
    return f"(round_even(({x}) * 100.0, 0) / 100.0 + 0.0)"


def r1(x: str) -> str:
    """Round half to even at one place, with -0.0 written as 0.0."""
    return f"(round_even(({x}) * 10.0, 0) / 10.0 + 0.0)"


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


SESSION_OF_NAME = (
    "try_strptime(nullif(regexp_extract(regexp_extract({c}, '([^/]*)$', 1), '(\\d{{8}})', 1), ''), "
    "'%Y%m%d')::DATE"
)

# Report rows with session and counting file; stock futures rows.
REPORT_CTES = f"""
named AS (
  SELECT {SESSION_OF_NAME.format(c='source_file')} AS trade_date,
         regexp_extract(source_file, '([^/]*)$', 1) AS source_file,
         TradDt, FinInstrmTp, TckrSymb, XpryDt, FinInstrmNm,
         {_nan('ClsPric')}, {_nan('PrvsClsgPric')}, {_nan('UndrlygPric')},
         OpnIntrst, ChngInOpnIntrst, {_nan('TtlTrfVal')}, landed_at
  FROM fo_reports
),
winners AS (
  SELECT trade_date, max(source_file) AS counting_file
  FROM named WHERE trade_date IS NOT NULL GROUP BY trade_date
),
report_rows AS (
  SELECT n.* FROM named n
  JOIN winners w ON n.trade_date = w.trade_date AND n.source_file = w.counting_file
),
stf AS (SELECT * FROM report_rows WHERE FinInstrmTp = 'STF')
"""

EXPIRY_ORDER = "XpryDt, FinInstrmNm, ClsPric ASC NULLS LAST"

PREMIUM_CTES = f"""
ranked AS (
  SELECT trade_date, TckrSymb, FinInstrmNm, ClsPric,
         row_number() OVER (PARTITION BY trade_date, TckrSymb ORDER BY {EXPIRY_ORDER}) AS k
  FROM stf
),
near AS (
  SELECT trade_date, TckrSymb,
         max(CASE WHEN k = 1 THEN FinInstrmNm END) AS n1, max(CASE WHEN k = 1 THEN ClsPric END) AS c1,
         max(CASE WHEN k = 2 THEN FinInstrmNm END) AS n2, max(CASE WHEN k = 2 THEN ClsPric END) AS c2,
         max(CASE WHEN k = 3 THEN FinInstrmNm END) AS n3, max(CASE WHEN k = 3 THEN ClsPric END) AS c3
  FROM ranked WHERE k <= 3 GROUP BY trade_date, TckrSymb
),
prem AS (
  SELECT trade_date, TckrSymb, n1, n2, n3,
         nullif(c1, 0) AS m1, nullif(c2, 0) AS m2, nullif(c3, 0) AS m3
  FROM near WHERE c1 IS NOT NULL OR c2 IS NOT NULL OR c3 IS NOT NULL
),
fresh AS (
  SELECT trade_date, TckrSymb, m1 AS current_px,
         {r2('(m2 - m1) / m1 * 100.0')} AS next_current,
         {r2('(m3 - m2) / m2 * 100.0')} AS far_next
  FROM prem
)
"""

STORED_CTES = r"""
wide_cols AS (
  SELECT column_name,
         try_strptime(regexp_extract(column_name, '^d?(\d{8})_', 1), '%Y%m%d')::DATE AS d,
         regexp_extract(column_name, '_(current_px|next_current|far_next)$', 1) AS metric
  FROM information_schema.columns
  WHERE table_name = 'premium_db'
    AND regexp_matches(column_name, '^d?\d{8}_(current_px|next_current|far_next)$')
),
stored_dates AS (SELECT DISTINCT d FROM wide_cols WHERE d IS NOT NULL),
unpiv AS (
  UNPIVOT premium_db ON COLUMNS('^d?\d{8}_(current_px|next_current|far_next)$') INTO NAME col VALUE val
),
stored AS (
  SELECT try_strptime(regexp_extract(col, '^d?(\d{8})_', 1), '%Y%m%d')::DATE AS trade_date, TckrSymb,
         max(CASE WHEN col LIKE '%_current_px' THEN val END)::DOUBLE AS current_px,
         max(CASE WHEN col LIKE '%_next_current' THEN val END)::DOUBLE AS next_current,
         max(CASE WHEN col LIKE '%_far_next' THEN val END)::DOUBLE AS far_next
  FROM unpiv GROUP BY 1, 2
  HAVING trade_date IS NOT NULL
),
updated AS (
  SELECT trade_date, TckrSymb, current_px, next_current, far_next FROM stored
  UNION ALL
  SELECT trade_date, TckrSymb, current_px, next_current, far_next FROM fresh
  WHERE trade_date NOT IN (SELECT d FROM stored_dates)
)
"""

CANDIDATE_CTES = f"""
fm AS (
  SELECT trade_date, TckrSymb, XpryDt, ClsPric, PrvsClsgPric, UndrlygPric, TtlTrfVal, TradDt,
         row_number() OVER (
           PARTITION BY trade_date, TckrSymb
           ORDER BY {EXPIRY_ORDER}, PrvsClsgPric NULLS FIRST, UndrlygPric NULLS FIRST,
                    TtlTrfVal NULLS FIRST, TradDt NULLS FIRST) AS k
  FROM stf
),
oi AS (
  SELECT trade_date, TckrSymb,
         coalesce(sum(ChngInOpnIntrst), 0)::BIGINT AS chg,
         coalesce(sum(OpnIntrst - ChngInOpnIntrst), 0)::BIGINT AS prev
  FROM stf GROUP BY trade_date, TckrSymb
),
cand AS (
  SELECT f.trade_date, f.TckrSymb, ClsPric, PrvsClsgPric, UndrlygPric, TtlTrfVal,
         {r2('(ClsPric - PrvsClsgPric) / PrvsClsgPric * 100.0')} AS price_chg_pct,
         {r2('(ClsPric - UndrlygPric) / nullif(UndrlygPric, 0) * 100.0')} AS futures_premium_pct,
         {r2('TtlTrfVal / 10000000.0::DOUBLE')} AS turnover_cr,
         chg AS combined_oi_change, prev AS combined_prev_oi,
         {r2('chg::DOUBLE / nullif(prev, 0)::DOUBLE * 100.0')} AS oi_change_pct,
         strftime(XpryDt, '%d-%b-%Y') AS XpryDt, XpryDt AS expiry, TradDt
  FROM fm f JOIN oi ON f.trade_date = oi.trade_date AND f.TckrSymb = oi.TckrSymb
  WHERE k = 1 AND ClsPric > 0 AND PrvsClsgPric > 0
)
"""


def _pct_rank(v: str, g: str) -> str:
    below = f"(rank() OVER (PARTITION BY {g} ORDER BY {v} ASC NULLS LAST) - 1)"
    equal = f"count(*) OVER (PARTITION BY {g}, {v})"
    n = f"count({v}) OVER (PARTITION BY {g})"
    return f"CASE WHEN {v} IS NULL THEN NULL ELSE ({below} + ({equal} + 1) / 2.0) / {n} * 100.0 END"


SCORE_CTES = f"""
sides AS (
  SELECT *, 'long' AS side, price_chg_pct AS pkey FROM cand
  UNION ALL
  SELECT *, 'short' AS side, -price_chg_pct AS pkey FROM cand WHERE price_chg_pct < 0
),
ranks AS (
  SELECT *,
         {_pct_rank('pkey', 'trade_date, side')} AS price_rank,
         {_pct_rank('TtlTrfVal', 'trade_date, side')} AS vol_rank,
         {_pct_rank('combined_oi_change', 'trade_date, side')} AS oi_rank
  FROM sides
),
scores AS (
  SELECT *, {r1('0.4::DOUBLE * price_rank + 0.4::DOUBLE * vol_rank + 0.2::DOUBLE * oi_rank')} AS score,
         row_number() OVER (PARTITION BY trade_date, side ORDER BY
           {r1('0.4::DOUBLE * price_rank + 0.4::DOUBLE * vol_rank + 0.2::DOUBLE * oi_rank')} DESC NULLS LAST,
           TckrSymb ASC) AS position
  FROM ranks
),
picks AS (
  SELECT trade_date, side, position::INTEGER AS rank, TckrSymb, score, price_chg_pct, ClsPric, UndrlygPric,
         futures_premium_pct, turnover_cr, combined_oi_change, oi_change_pct, XpryDt, TradDt, expiry
  FROM scores WHERE position <= 5
)
"""

PICK_COLS = (
    "trade_date, side, rank, TckrSymb, score, price_chg_pct, ClsPric, UndrlygPric, futures_premium_pct, "
    "turnover_cr, combined_oi_change, oi_change_pct, XpryDt, TradDt"
)

READ_REPORTS = f"""
WITH {REPORT_CTES}
SELECT trade_date, source_file, TradDt, FinInstrmTp, TckrSymb, XpryDt, FinInstrmNm, ClsPric, PrvsClsgPric,
       UndrlygPric, OpnIntrst, ChngInOpnIntrst, TtlTrfVal
FROM report_rows
"""

SESSION_FILES = f"""
WITH {REPORT_CTES},
per_session AS (
  SELECT trade_date, count(DISTINCT source_file) AS n_files FROM named
  WHERE trade_date IS NOT NULL GROUP BY trade_date
)
SELECT r.trade_date, max(r.source_file) AS source_file, max(p.n_files)::BIGINT AS n_files,
       count(*)::BIGINT AS rows, timezone('UTC', min(r.landed_at)) AS landed_at,
       bool_or(r.TradDt IS DISTINCT FROM r.trade_date) AS tradd_mismatch
FROM report_rows r JOIN per_session p ON r.trade_date = p.trade_date
GROUP BY r.trade_date
"""

PREMIUM_HISTORY = f"""
WITH {REPORT_CTES}, {PREMIUM_CTES}
SELECT trade_date, TckrSymb, current_px, next_current, far_next FROM fresh
"""

PREMIUM_SNAPSHOT = f"""
WITH {REPORT_CTES}, {PREMIUM_CTES},
snap AS (
  SELECT trade_date, TckrSymb, n1 AS M1_Contract, m1 AS M1_Close, n2 AS M2_Contract, m2 AS M2_Close,
         {r2('(m2 - m1) / m1 * 100.0')} AS M2_vs_M1_pct, n3 AS M3_Contract, m3 AS M3_Close,
         {r2('(m3 - m2) / m2 * 100.0')} AS M3_vs_M2_pct
  FROM prem
)
SELECT trade_date,
       row_number() OVER (PARTITION BY trade_date ORDER BY M2_vs_M1_pct DESC NULLS LAST, TckrSymb ASC)::INTEGER
         AS position,
       TckrSymb, M1_Contract, M1_Close, M2_Contract, M2_Close, M2_vs_M1_pct, M3_Contract, M3_Close, M3_vs_M2_pct
FROM snap
"""

STORED_HISTORY_LONG = f"""
WITH {REPORT_CTES}, {PREMIUM_CTES}, {STORED_CTES}
SELECT trade_date, TckrSymb, current_px, next_current, far_next FROM stored
"""

PREMIUM_HISTORY_UPDATE = f"""
WITH {REPORT_CTES}, {PREMIUM_CTES}, {STORED_CTES}
SELECT * FROM updated
"""

NEW_SESSIONS = f"""
WITH {REPORT_CTES}, {PREMIUM_CTES}, {STORED_CTES}
SELECT trade_date, count(*) FILTER (WHERE FinInstrmTp = 'STF')::BIGINT AS stf_rows
FROM report_rows WHERE trade_date NOT IN (SELECT d FROM stored_dates)
GROUP BY trade_date
"""

HISTORY_SUMMARY = f"""
WITH {REPORT_CTES}, {PREMIUM_CTES}, {STORED_CTES}
SELECT count(DISTINCT TckrSymb)::BIGINT AS symbols, count(DISTINCT trade_date)::BIGINT AS sessions,
       max(trade_date) AS latest, (3 * count(DISTINCT trade_date))::BIGINT AS value_columns,
       count(*)::BIGINT AS rows
FROM updated
"""

BUILD_UP_CANDIDATES = f"""
WITH {REPORT_CTES}, {CANDIDATE_CTES}
SELECT trade_date, TckrSymb, ClsPric, PrvsClsgPric, UndrlygPric, TtlTrfVal, price_chg_pct,
       futures_premium_pct, turnover_cr, combined_oi_change, combined_prev_oi, oi_change_pct, XpryDt, TradDt
FROM cand
"""

BUILD_UP_SCORES = f"""
WITH {REPORT_CTES}, {CANDIDATE_CTES}, {SCORE_CTES}
SELECT trade_date, side, TckrSymb, price_rank, vol_rank, oi_rank, score, position::INTEGER AS position
FROM scores
"""

DAILY_PICKS = f"""
WITH {REPORT_CTES}, {CANDIDATE_CTES}, {SCORE_CTES}
SELECT {PICK_COLS} FROM picks
"""

BUILD_UP_LONG = f"""
WITH {REPORT_CTES}, {CANDIDATE_CTES}, {SCORE_CTES}
SELECT trade_date, rank, TckrSymb, score, price_chg_pct, ClsPric, UndrlygPric, futures_premium_pct,
       turnover_cr, combined_oi_change, oi_change_pct, XpryDt, TradDt
FROM picks WHERE side = 'long'
"""

BUILD_UP_SHORT = BUILD_UP_LONG.replace("side = 'long'", "side = 'short'")

BUILD_UP_LATEST = f"""
WITH {REPORT_CTES}, {CANDIDATE_CTES}, {SCORE_CTES}
SELECT trade_date, side, rank, TckrSymb, score, price_chg_pct, turnover_cr, combined_oi_change, oi_change_pct
FROM picks WHERE trade_date = (SELECT max(trade_date) FROM report_rows)
"""

BUILD_UP_FOR_DATE = f"""
WITH {REPORT_CTES}, {CANDIDATE_CTES}, {SCORE_CTES}
SELECT side, rank, TckrSymb, score, price_chg_pct, ClsPric, turnover_cr, combined_oi_change, oi_change_pct
FROM picks WHERE trade_date = DATE '2026-03-25'
"""

BUILDUP_QUADRANTS = f"""
WITH {REPORT_CTES}, {CANDIDATE_CTES}
SELECT trade_date, TckrSymb, price_chg_pct, combined_oi_change,
       CASE WHEN price_chg_pct > 0 AND combined_oi_change > 0 THEN 'long_buildup'
            WHEN price_chg_pct < 0 AND combined_oi_change > 0 THEN 'short_buildup'
            WHEN price_chg_pct > 0 AND combined_oi_change < 0 THEN 'short_covering'
            WHEN price_chg_pct < 0 AND combined_oi_change < 0 THEN 'long_unwinding'
            ELSE 'neutral' END AS quadrant
FROM cand
"""

EXPIRY_LADDER = f"""
WITH {REPORT_CTES}
SELECT trade_date, TckrSymb,
       row_number() OVER (PARTITION BY trade_date, TckrSymb ORDER BY {EXPIRY_ORDER})::INTEGER AS expiry_rank,
       XpryDt, FinInstrmNm, ClsPric,
       count(*) OVER (PARTITION BY trade_date, TckrSymb)::BIGINT AS n_expiries
FROM stf
"""

COMBINED_OI = f"""
WITH {REPORT_CTES}
SELECT trade_date, TckrSymb,
       coalesce(sum(OpnIntrst), 0)::BIGINT AS total_oi,
       coalesce(sum(ChngInOpnIntrst), 0)::BIGINT AS combined_oi_change,
       coalesce(sum(OpnIntrst - ChngInOpnIntrst), 0)::BIGINT AS combined_prev_oi,
       {r2('coalesce(sum(ChngInOpnIntrst), 0)::DOUBLE / nullif(coalesce(sum(OpnIntrst - ChngInOpnIntrst), 0), 0)::DOUBLE * 100.0')}
         AS oi_change_pct
FROM stf GROUP BY trade_date, TckrSymb
"""


def _premium_ctes(src: str, keys: str, out: str) -> str:
    """Premium rows of ``src`` grouped by ``keys`` (plus symbol) into CTE ``out``."""
    return f"""
{out}_ranked AS (
  SELECT {keys}, TckrSymb, ClsPric,
         row_number() OVER (PARTITION BY {keys}, TckrSymb ORDER BY {EXPIRY_ORDER}) AS k
  FROM {src} WHERE FinInstrmTp = 'STF'
),
{out}_near AS (
  SELECT {keys}, TckrSymb,
         max(CASE WHEN k = 1 THEN ClsPric END) AS c1, max(CASE WHEN k = 2 THEN ClsPric END) AS c2,
         max(CASE WHEN k = 3 THEN ClsPric END) AS c3
  FROM {out}_ranked WHERE k <= 3 GROUP BY {keys}, TckrSymb
  HAVING max(CASE WHEN k = 1 THEN ClsPric END) IS NOT NULL OR max(CASE WHEN k = 2 THEN ClsPric END) IS NOT NULL
      OR max(CASE WHEN k = 3 THEN ClsPric END) IS NOT NULL
),
{out} AS (
  SELECT {keys}, TckrSymb, nullif(c1, 0) AS current_px,
         {r2('(nullif(c2, 0) - nullif(c1, 0)) / nullif(c1, 0) * 100.0')} AS next_current,
         {r2('(nullif(c3, 0) - nullif(c2, 0)) / nullif(c2, 0) * 100.0')} AS far_next
  FROM {out}_near
)
"""


DATED_CTE = """
dated AS (SELECT * FROM named WHERE trade_date IS NOT NULL),
landings AS (SELECT source_file, min(landed_at) AS landed FROM dated GROUP BY source_file)
"""

BY_ARRIVAL_CTES = f"""
{DATED_CTE},
{_premium_ctes('dated', 'trade_date, source_file', 'per_file')},
arrival_winner AS (
  SELECT trade_date, source_file FROM (
    SELECT p.trade_date, p.source_file,
           row_number() OVER (PARTITION BY p.trade_date ORDER BY l.landed, p.source_file) AS k
    FROM (SELECT DISTINCT trade_date, source_file FROM per_file) p JOIN landings l USING (source_file)
    WHERE p.trade_date NOT IN (SELECT d FROM stored_dates)
  ) WHERE k = 1
),
by_arrival AS (
  SELECT trade_date, TckrSymb, current_px, next_current, far_next, NULL::VARCHAR AS source_file FROM stored
  UNION ALL
  SELECT p.trade_date, p.TckrSymb, p.current_px, p.next_current, p.far_next, p.source_file
  FROM per_file p JOIN arrival_winner w ON p.trade_date = w.trade_date AND p.source_file = w.source_file
)
"""

PREMIUM_HISTORY_BY_ARRIVAL = f"""
WITH {REPORT_CTES}, {PREMIUM_CTES}, {STORED_CTES}, {BY_ARRIVAL_CTES}
SELECT * FROM by_arrival
"""

STREAM_HISTORY = f"""
WITH {REPORT_CTES}, {PREMIUM_CTES}, {STORED_CTES}, {BY_ARRIVAL_CTES}
SELECT trade_date, TckrSymb, current_px, next_current, far_next FROM by_arrival
"""


def _screen_ctes(src: str, keys: str, out: str) -> str:
    """Top-5 picks of ``src`` stock futures with groups ``keys`` (plus side) into CTE ``out``."""
    on = " AND ".join(f"f.{k.strip()} = oi.{k.strip()}" for k in keys.split(","))
    fkeys = ", ".join(f"f.{k.strip()}" for k in keys.split(","))
    return f"""
{out}_fm AS (
  SELECT {keys}, TckrSymb, XpryDt, ClsPric, PrvsClsgPric, UndrlygPric, TtlTrfVal, TradDt,
         row_number() OVER (
           PARTITION BY {keys}, TckrSymb
           ORDER BY {EXPIRY_ORDER}, PrvsClsgPric NULLS FIRST, UndrlygPric NULLS FIRST,
                    TtlTrfVal NULLS FIRST, TradDt NULLS FIRST) AS k
  FROM {src} WHERE FinInstrmTp = 'STF'
),
{out}_oi AS (
  SELECT {keys}, TckrSymb, coalesce(sum(ChngInOpnIntrst), 0)::BIGINT AS chg,
         coalesce(sum(OpnIntrst - ChngInOpnIntrst), 0)::BIGINT AS prev
  FROM {src} WHERE FinInstrmTp = 'STF' GROUP BY {keys}, TckrSymb
),
{out}_cand AS (
  SELECT {fkeys}, f.TckrSymb, ClsPric, TtlTrfVal,
         {r2('(ClsPric - PrvsClsgPric) / PrvsClsgPric * 100.0')} AS price_chg_pct,
         {r2('TtlTrfVal / 10000000.0::DOUBLE')} AS turnover_cr,
         chg AS combined_oi_change,
         {r2('chg::DOUBLE / nullif(prev, 0)::DOUBLE * 100.0')} AS oi_change_pct
  FROM {out}_fm f JOIN {out}_oi oi ON {on} AND f.TckrSymb = oi.TckrSymb
  WHERE k = 1 AND ClsPric > 0 AND PrvsClsgPric > 0
),
{out}_sides AS (
  SELECT *, 'long' AS side, price_chg_pct AS pkey FROM {out}_cand
  UNION ALL
  SELECT *, 'short' AS side, -price_chg_pct AS pkey FROM {out}_cand WHERE price_chg_pct < 0
),
{out}_ranks AS (
  SELECT *,
         {_pct_rank('pkey', keys + ', side')} AS price_rank,
         {_pct_rank('TtlTrfVal', keys + ', side')} AS vol_rank,
         {_pct_rank('combined_oi_change', keys + ', side')} AS oi_rank
  FROM {out}_sides
),
{out}_scored AS (
  SELECT *, {r1('0.4::DOUBLE * price_rank + 0.4::DOUBLE * vol_rank + 0.2::DOUBLE * oi_rank')} AS score
  FROM {out}_ranks
),
{out} AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys}, side ORDER BY score DESC NULLS LAST, TckrSymb) AS rank
    FROM {out}_scored
  ) WHERE rank <= 5
)
"""


STREAM_PICKS = f"""
WITH {REPORT_CTES}, {DATED_CTE}, {_screen_ctes('dated', 'trade_date, source_file', 'file_picks')},
producer AS (
  SELECT trade_date, side, source_file FROM (
    SELECT p.trade_date, p.side, p.source_file,
           row_number() OVER (PARTITION BY p.trade_date, p.side ORDER BY l.landed DESC, p.source_file DESC) AS k
    FROM (SELECT DISTINCT trade_date, side, source_file FROM file_picks) p JOIN landings l USING (source_file)
  ) WHERE k = 1
)
SELECT p.trade_date, p.side, p.rank::INTEGER AS rank, TckrSymb, score, price_chg_pct, turnover_cr,
       combined_oi_change, oi_change_pct, p.source_file
FROM file_picks p JOIN producer w
  ON p.trade_date = w.trade_date AND p.side = w.side AND p.source_file = w.source_file
"""

SESSION_QUALITY = f"""
WITH {REPORT_CTES},
counts AS (
  SELECT trade_date, count(*) AS rows,
         count(*) FILTER (WHERE FinInstrmTp = 'STF') AS stf_rows,
         count(DISTINCT CASE WHEN FinInstrmTp = 'STF' THEN TckrSymb END) AS stf_symbols,
         count(*) FILTER (WHERE FinInstrmTp = 'STF' AND ClsPric = 0) AS zero_close,
         count(*) FILTER (WHERE FinInstrmTp = 'STF' AND PrvsClsgPric = 0) AS zero_prev,
         count(*) FILTER (WHERE FinInstrmTp = 'STF' AND UndrlygPric = 0) AS zero_spot,
         count(*) FILTER (WHERE FinInstrmTp = 'STF' AND TtlTrfVal IS NULL) AS null_turnover
  FROM report_rows GROUP BY trade_date
),
distinct_rows AS (
  SELECT trade_date, count(*) AS n FROM (
    SELECT DISTINCT trade_date, source_file, TradDt, FinInstrmTp, TckrSymb, XpryDt, FinInstrmNm, ClsPric,
           PrvsClsgPric, UndrlygPric, OpnIntrst, ChngInOpnIntrst, TtlTrfVal
    FROM report_rows
  ) GROUP BY trade_date
)
SELECT c.trade_date, rows::BIGINT AS rows, stf_rows::BIGINT AS stf_rows, stf_symbols::BIGINT AS stf_symbols,
       zero_close::BIGINT AS zero_close, zero_prev::BIGINT AS zero_prev, zero_spot::BIGINT AS zero_spot,
       null_turnover::BIGINT AS null_turnover, (rows - d.n)::BIGINT AS exact_duplicates
FROM counts c JOIN distinct_rows d ON c.trade_date = d.trade_date
"""

DUPLICATE_CONTRACTS = f"""
WITH {REPORT_CTES}
SELECT trade_date, TckrSymb, XpryDt, count(*)::BIGINT AS n_rows,
       (count(DISTINCT ClsPric) + max(CASE WHEN ClsPric IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_closes,
       min(ClsPric) AS min_close, max(ClsPric) AS max_close
FROM stf GROUP BY trade_date, TckrSymb, XpryDt HAVING count(*) > 1
"""

EXPIRY_LABELS = f"""
WITH {REPORT_CTES}
SELECT XpryDt, strftime(XpryDt, '%Y-%m-%d') AS iso, strftime(XpryDt, '%Y%m%d') AS compact,
       upper(strftime(XpryDt, '%d%b%Y')) AS legacy, strftime(XpryDt, '%d-%b-%Y') AS picks,
       strftime(XpryDt, '%d-%b-%y') AS short, upper(strftime(XpryDt, '%y%b')) AS month_code
FROM (SELECT DISTINCT XpryDt FROM stf)
"""

FILE_CTES = r"""
names AS (
  SELECT path, size_bytes, lower(regexp_extract(path, '([^/]*)$', 1)) AS nm FROM report_files
),
styled AS (
  SELECT path, size_bytes, nm,
         CASE WHEN regexp_matches(nm, '^bhavcopy_nse_fo_0_0_0_\d{8}_f_\d{4}\.csv(\.zip)?$')
              THEN try_strptime(regexp_extract(nm, '^bhavcopy_nse_fo_0_0_0_(\d{8})', 1), '%Y%m%d')::DATE END AS ud,
         CASE WHEN regexp_matches(nm, '^fo\d{2}[a-z]{3}\d{4}bhav\.csv\.zip$')
              THEN try_strptime(regexp_extract(nm, '^fo(\d{2}[a-z]{3}\d{4})', 1), '%d%b%Y')::DATE END AS ld
  FROM names
),
counted AS (
  SELECT path, size_bytes, coalesce(ud, ld) AS d,
         CASE WHEN ud IS NOT NULL THEN 'udiff' ELSE 'legacy' END AS style
  FROM styled WHERE coalesce(ud, ld) IS NOT NULL
),
audit_days AS (
  SELECT t.d::DATE AS trade_date
  FROM range((SELECT min(d) FROM counted)::TIMESTAMP, (SELECT max(d) FROM counted)::TIMESTAMP + INTERVAL 1 DAY,
             INTERVAL 1 DAY) t(d)
  WHERE isodow(t.d) <= 5
),
coverage AS (
  SELECT a.trade_date,
         CASE WHEN count(c.path) FILTER (WHERE c.size_bytes > 0) > 0 THEN 'present'
              WHEN count(c.path) > 0 THEN 'unreadable' ELSE 'missing' END AS status,
         count(c.path)::BIGINT AS files,
         coalesce(bool_or(c.size_bytes > 0 AND c.style = 'udiff'), false) AS has_udiff,
         coalesce(bool_or(c.size_bytes > 0 AND c.style = 'legacy'), false) AS has_legacy
  FROM audit_days a LEFT JOIN counted c ON c.d = a.trade_date
  GROUP BY a.trade_date
)
"""

REPORT_COVERAGE = f"WITH {FILE_CTES} SELECT * FROM coverage"

COVERAGE_SUMMARY = f"""
WITH {FILE_CTES}
SELECT count(*)::BIGINT AS checked, count(*) FILTER (WHERE status = 'present')::BIGINT AS present,
       count(*) FILTER (WHERE status = 'missing')::BIGINT AS missing,
       count(*) FILTER (WHERE status = 'unreadable')::BIGINT AS unreadable
FROM coverage
"""

MISSING_SESSIONS = f"WITH {FILE_CTES} SELECT trade_date, status FROM coverage WHERE status <> 'present'"

PREFERRED_ARCHIVE = rf"""
WITH {FILE_CTES},
zips AS (
  SELECT path, coalesce(ld, CASE WHEN regexp_matches(nm, '\.csv\.zip$') THEN ud END) AS d,
         CASE WHEN ld IS NOT NULL THEN 0 ELSE 1 END AS priority
  FROM styled WHERE size_bytes > 0
)
SELECT d AS trade_date, arg_min(path, (priority, path)) AS path,
       CASE WHEN min(priority) = 0 THEN 'legacy' ELSE 'udiff' END AS style, count(*)::BIGINT AS n_archives
FROM zips WHERE d IS NOT NULL GROUP BY d
"""

ARCHIVE_NAMES = f"""
WITH {FILE_CTES}
SELECT trade_date,
       'fo' || upper(strftime(trade_date, '%d%b%Y')) || 'bhav.csv.zip' AS legacy,
       'BhavCopy_NSE_FO_0_0_0_' || strftime(trade_date, '%Y%m%d') || '_F_0000.csv.zip' AS udiff,
       'historical/DERIVATIVES/' || strftime(trade_date, '%Y') || '/' || upper(strftime(trade_date, '%b')) || '/fo'
         || upper(strftime(trade_date, '%d%b%Y')) || 'bhav.csv.zip' AS historical
FROM audit_days
"""

DOWNLOAD_WINDOW = f"""
WITH {FILE_CTES},
win AS (
  SELECT t.d::DATE AS trade_date
  FROM range((SELECT max(d) FROM counted)::TIMESTAMP - INTERVAL 14 DAY,
             (SELECT max(d) FROM counted)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
  WHERE isodow(t.d) <= 5
)
SELECT trade_date, trade_date IN (SELECT d FROM counted) AS already_present FROM win
"""

_HISTORY = f"WITH {REPORT_CTES}, {PREMIUM_CTES}, {STORED_CTES}"

AVAILABLE_DATES = f"""
{_HISTORY}
SELECT row_number() OVER (ORDER BY trade_date DESC)::INTEGER AS position, trade_date, count(*)::BIGINT AS symbols
FROM updated GROUP BY trade_date
"""


def _band(c: str) -> str:
    return (f"CASE WHEN {c} >= 1 THEN 'pos-strong' WHEN {c} > 0 THEN 'pos' "
            f"WHEN {c} <= -1 THEN 'neg-strong' WHEN {c} < 0 THEN 'neg' END")


PREMIUM_BANDS = f"""
{_HISTORY}
SELECT trade_date, TckrSymb, {_band('next_current')} AS next_band, {_band('far_next')} AS far_band FROM updated
"""

PREMIUM_BAND_COUNTS = f"""
{_HISTORY}, b AS (SELECT trade_date, {_band('next_current')} AS band FROM updated)
SELECT trade_date, count(*) FILTER (WHERE band = 'pos-strong')::BIGINT AS pos_strong,
       count(*) FILTER (WHERE band = 'pos')::BIGINT AS pos,
       count(*) FILTER (WHERE band = 'neg')::BIGINT AS neg,
       count(*) FILTER (WHERE band = 'neg-strong')::BIGINT AS neg_strong,
       count(*) FILTER (WHERE band IS NULL)::BIGINT AS none
FROM b GROUP BY trade_date
"""

PREMIUM_EXTREMES = f"""
{_HISTORY}, v AS (SELECT * FROM updated WHERE next_current IS NOT NULL)
SELECT * FROM (
  SELECT trade_date, 'top' AS "end",
         row_number() OVER (PARTITION BY trade_date ORDER BY next_current DESC, TckrSymb)::INTEGER AS place,
         TckrSymb, next_current FROM v
  UNION ALL
  SELECT trade_date, 'bottom' AS "end",
         row_number() OVER (PARTITION BY trade_date ORDER BY next_current ASC, TckrSymb)::INTEGER AS place,
         TckrSymb, next_current FROM v
) WHERE place <= 10
"""

PREMIUM_QUANTILES_APPROX = f"""
{_HISTORY},
v AS (
  SELECT trade_date, next_current,
         row_number() OVER (PARTITION BY trade_date ORDER BY next_current) AS k,
         count(*) OVER (PARTITION BY trade_date) AS n
  FROM updated WHERE next_current IS NOT NULL
)
SELECT trade_date, max(n)::BIGINT AS n,
       max(CASE WHEN k = ceil(0.25 * n) THEN next_current END) AS q25,
       max(CASE WHEN k = ceil(0.5 * n) THEN next_current END) AS q50,
       max(CASE WHEN k = ceil(0.75 * n) THEN next_current END) AS q75
FROM v GROUP BY trade_date
"""

PREMIUM_GRID = f"""
{_HISTORY},
sess AS (SELECT DISTINCT trade_date FROM updated ORDER BY trade_date DESC LIMIT 10),
syms AS (SELECT TckrSymb, row_number() OVER (ORDER BY TckrSymb) AS position FROM (SELECT DISTINCT TckrSymb FROM updated))
SELECT position::INTEGER AS position, s.TckrSymb, d.trade_date, u.current_px, u.next_current, u.far_next
FROM syms s CROSS JOIN sess d
LEFT JOIN updated u ON u.TckrSymb = s.TckrSymb AND u.trade_date = d.trade_date
"""

PREMIUM_GRID_SEARCH = f"""
{_HISTORY},
sess AS (SELECT DISTINCT trade_date FROM updated ORDER BY trade_date DESC LIMIT 5),
found AS (SELECT DISTINCT TckrSymb FROM updated WHERE contains(upper(TckrSymb), 'KRI')),
keyed AS (
  SELECT f.TckrSymb, coalesce(u.next_current, 0.0) AS k
  FROM found f LEFT JOIN updated u ON u.TckrSymb = f.TckrSymb AND u.trade_date = (SELECT max(trade_date) FROM sess)
),
syms AS (SELECT TckrSymb, row_number() OVER (ORDER BY k DESC, TckrSymb) AS position FROM keyed)
SELECT position::INTEGER AS position, s.TckrSymb, d.trade_date, u.next_current, u.far_next
FROM syms s CROSS JOIN sess d
LEFT JOIN updated u ON u.TckrSymb = s.TckrSymb AND u.trade_date = d.trade_date
"""

_PICKS = f"WITH {REPORT_CTES}, {CANDIDATE_CTES}, {SCORE_CTES}"

PICKS_VIEW = f"""
{_PICKS}
SELECT rank, TckrSymb, score, price_chg_pct, ClsPric, UndrlygPric, futures_premium_pct, turnover_cr,
       combined_oi_change, oi_change_pct, XpryDt, TradDt
FROM picks WHERE side = 'long' AND trade_date = (SELECT max(trade_date) FROM picks)
"""

PICKS_DATES = f"""
{_PICKS},
per AS (SELECT trade_date, bool_or(side = 'long') AS has_long, bool_or(side = 'short') AS has_short
        FROM picks GROUP BY trade_date)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY trade_date DESC)::INTEGER AS position, strftime(trade_date, '%Y%m%d') AS trade_date,
         has_long, has_short FROM per
) WHERE position <= 7
"""


def _dir(c: str) -> str:
    return f"CASE WHEN {c} > 0 THEN 'pos' WHEN {c} < 0 THEN 'neg' END"


PICK_DIRECTIONS = f"""
{_PICKS}
SELECT trade_date, side, rank, {_dir('price_chg_pct')} AS price_dir, {_dir('futures_premium_pct')} AS premium_dir,
       {_dir('oi_change_pct')} AS oi_dir
FROM picks
"""

PICKS_SUMMARY = f"""
{_PICKS}
SELECT side, count(DISTINCT trade_date)::BIGINT AS dates, count(*)::BIGINT AS picks, max(trade_date) AS latest,
       count(DISTINCT TckrSymb)::BIGINT AS symbols
FROM picks GROUP BY side
"""

PICK_FREQUENCY = f"""
{_PICKS}
SELECT side, TckrSymb, count(DISTINCT trade_date)::BIGINT AS picks, min(rank)::INTEGER AS best_rank,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       sum(round_even(score * 10.0, 0)::BIGINT)::DOUBLE / (10.0 * count(score)) AS mean_score
FROM picks GROUP BY side, TckrSymb
"""

PICKS_BOTH_SIDES = f"""
{_PICKS}
SELECT l.trade_date, l.TckrSymb, l.rank AS long_rank, s.rank AS short_rank, l.score AS long_score,
       s.score AS short_score
FROM picks l JOIN picks s ON l.trade_date = s.trade_date AND l.TckrSymb = s.TckrSymb
WHERE l.side = 'long' AND s.side = 'short'
"""

PICKS_FOLLOWTHROUGH = f"""
{_PICKS},
sess AS (SELECT DISTINCT trade_date FROM stf),
nxt AS (SELECT trade_date, lead(trade_date) OVER (ORDER BY trade_date) AS next_date FROM sess),
cl AS (
  SELECT trade_date, TckrSymb, XpryDt, ClsPric,
         row_number() OVER (PARTITION BY trade_date, TckrSymb, XpryDt ORDER BY FinInstrmNm, ClsPric NULLS LAST) AS k
  FROM stf
),
moved AS (
  SELECT p.trade_date, p.side, p.rank, p.TckrSymb, p.ClsPric, n.next_date, nullif(c.ClsPric, 0) AS next_close
  FROM picks p LEFT JOIN nxt n ON p.trade_date = n.trade_date
  LEFT JOIN cl c ON c.trade_date = n.next_date AND c.TckrSymb = p.TckrSymb AND c.XpryDt = p.expiry AND c.k = 1
),
pct AS (SELECT *, {r2('(next_close - ClsPric) / ClsPric * 100.0')} AS next_chg_pct FROM moved)
SELECT trade_date, side, rank, TckrSymb, ClsPric, next_date, next_close, next_chg_pct,
       CASE WHEN next_chg_pct IS NULL THEN NULL WHEN next_chg_pct = 0 THEN 'flat'
            WHEN (side = 'long' AND next_chg_pct > 0) OR (side = 'short' AND next_chg_pct < 0) THEN 'win'
            ELSE 'loss' END AS outcome
FROM pct
"""

SCANNER_ROWS_CTE = """
scanner_rows AS (
  SELECT try_strptime(scan_date, '%Y%m%d')::DATE AS scan_date, item::INTEGER AS item,
         p.symbol AS symbol, p.mcap::BIGINT AS mcap, p.sector AS sector
  FROM (SELECT scan_date, generate_subscripts(picks, 1) AS item, unnest(picks) AS p FROM scanner_days)
)
"""

READ_SCANNER = f"WITH {SCANNER_ROWS_CTE} SELECT * FROM scanner_rows"

SCANNER_VIEW = f"""
WITH {SCANNER_ROWS_CTE}
SELECT row_number() OVER (ORDER BY mcap DESC NULLS LAST, coalesce(symbol, ''), coalesce(sector, ''))::INTEGER
         AS position, symbol, mcap, sector
FROM scanner_rows
WHERE scan_date = (SELECT try_strptime(max(scan_date), '%Y%m%d')::DATE FROM scanner_days)
"""

SCANNER_SECTOR_MIX = f"""
WITH {SCANNER_ROWS_CTE}
SELECT scan_date, sector, count(*)::BIGINT AS entries, count(DISTINCT trim(symbol))::BIGINT AS symbols,
       sum(mcap)::BIGINT AS total_mcap
FROM scanner_rows GROUP BY scan_date, sector
"""

PICKS_WITH_SCANNER = f"""
{_PICKS}, {SCANNER_ROWS_CTE}
SELECT p.trade_date, p.side, p.rank, p.TckrSymb, p.score, max(s.mcap)::BIGINT AS mcap, min(s.sector) AS sector,
       count(*)::BIGINT AS entries
FROM picks p JOIN scanner_rows s ON s.scan_date = p.trade_date AND trim(s.symbol) = p.TckrSymb
GROUP BY p.trade_date, p.side, p.rank, p.TckrSymb, p.score
"""

STORED_PICK_CTE = r"""
stored_rows AS (
  SELECT regexp_extract(file_name, '([^/]*)$', 1) AS base, *
  FROM stored_picks
),
counted_picks AS (
  SELECT try_strptime(regexp_extract(base, '^(BTST|STBT)_PICKS_(\d{8})\.csv$', 2), '%Y%m%d')::DATE AS trade_date,
         CASE WHEN base LIKE 'BTST%' THEN 'long' ELSE 'short' END AS side,
         rank, TckrSymb, score, price_chg_pct, ClsPric, UndrlygPric, futures_premium_pct, turnover_cr,
         combined_oi_change, oi_change_pct, XpryDt, TradDt
  FROM stored_rows WHERE regexp_matches(base, '^(BTST|STBT)_PICKS_\d{8}\.csv$')
)
"""

READ_STORED_PICKS = f"WITH {STORED_PICK_CTE} SELECT * FROM counted_picks WHERE trade_date IS NOT NULL"

READ_BUNDLE = READ_STORED_PICKS

STORED_PICK_DATES = r"""
WITH d AS (
  SELECT DISTINCT regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), 'BTST_PICKS_(\d{8})\.csv', 1) AS trade_date
  FROM stored_picks
)
SELECT row_number() OVER (ORDER BY trade_date DESC)::INTEGER AS position, trade_date FROM d WHERE trade_date <> ''
"""

STORED_PICKS_FOR_DATE = r"""
SELECT rank, TckrSymb, score, price_chg_pct, ClsPric, UndrlygPric, futures_premium_pct, turnover_cr,
       combined_oi_change, oi_change_pct, XpryDt, TradDt
FROM stored_picks WHERE regexp_extract(file_name, '([^/]*)$', 1) = 'BTST_PICKS_20251211.csv'
"""

SYMBOL_LIFESPAN = f"""
{_HISTORY},
dates AS (SELECT DISTINCT trade_date FROM updated),
idx AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS i FROM dates),
per AS (SELECT TckrSymb, min(trade_date) AS f, max(trade_date) AS l, count(DISTINCT trade_date) AS n
        FROM updated GROUP BY TckrSymb)
SELECT TckrSymb, f AS first_date, l AS last_date, n::BIGINT AS sessions,
       l = (SELECT max(trade_date) FROM dates) AS in_latest, (i1.i - i0.i + 1 - n)::BIGINT AS gaps
FROM per JOIN idx i0 ON i0.trade_date = f JOIN idx i1 ON i1.trade_date = l
"""

STORED_HISTORY_DRIFT = f"""
{_HISTORY},
both_dates AS (SELECT DISTINCT trade_date FROM report_rows WHERE trade_date IN (SELECT d FROM stored_dates)),
s AS (SELECT * FROM stored WHERE trade_date IN (SELECT trade_date FROM both_dates)),
f AS (SELECT * FROM fresh WHERE trade_date IN (SELECT trade_date FROM both_dates))
SELECT coalesce(s.trade_date, f.trade_date) AS trade_date, coalesce(s.TckrSymb, f.TckrSymb) AS TckrSymb,
       s.TckrSymb IS NOT NULL AS in_stored, f.TckrSymb IS NOT NULL AS in_fresh,
       s.current_px AS stored_px, f.current_px AS fresh_px, f.current_px - s.current_px AS px_diff,
       s.next_current AS stored_next, f.next_current AS fresh_next, f.next_current - s.next_current AS next_diff,
       s.far_next AS stored_far, f.far_next AS fresh_far, f.far_next - s.far_next AS far_diff
FROM s FULL OUTER JOIN f ON s.trade_date = f.trade_date AND s.TckrSymb = f.TckrSymb
"""

REFRESH_ALL = f"""
{_HISTORY}, {CANDIDATE_CTES}, {SCORE_CTES}
SELECT (SELECT count(DISTINCT trade_date) FROM stf WHERE trade_date NOT IN (SELECT d FROM stored_dates))::BIGINT
         AS sessions_added,
       (SELECT count(*) FROM updated)::BIGINT AS history_rows,
       (SELECT count(*) FROM picks WHERE side = 'long')::BIGINT AS long_rows,
       (SELECT count(*) FROM picks WHERE side = 'short')::BIGINT AS short_rows,
       (SELECT count(DISTINCT trade_date) FROM picks)::INTEGER AS bundle_dates
"""

REPORT_QUARANTINE = f"""
WITH {REPORT_CTES}
SELECT n.trade_date, n.source_file, TradDt, FinInstrmTp, TckrSymb, XpryDt, FinInstrmNm, ClsPric, PrvsClsgPric,
       UndrlygPric, OpnIntrst, ChngInOpnIntrst, TtlTrfVal,
       CASE WHEN n.trade_date IS NULL THEN 'undated' ELSE 'superseded' END AS reason
FROM named n LEFT JOIN winners w ON n.trade_date = w.trade_date
WHERE n.trade_date IS NULL OR n.source_file <> w.counting_file
"""

PREMIUM_CHANGE = f"""
{_HISTORY}
SELECT trade_date, TckrSymb, lag(trade_date) OVER (PARTITION BY TckrSymb ORDER BY trade_date) AS prev_date,
       next_current,
       {r2('next_current - lag(next_current) OVER (PARTITION BY TckrSymb ORDER BY trade_date)')} AS next_change,
       far_next,
       {r2('far_next - lag(far_next) OVER (PARTITION BY TckrSymb ORDER BY trade_date)')} AS far_change
FROM updated
"""

ROLLOVER_SHARE = f"""
WITH {REPORT_CTES},
per_expiry AS (
  SELECT trade_date, TckrSymb, XpryDt, coalesce(sum(OpnIntrst), 0) AS oi FROM stf GROUP BY 1, 2, 3
),
per_stock AS (
  SELECT trade_date, TckrSymb, min(XpryDt) AS front_expiry, arg_min(oi, XpryDt) AS front_oi,
         sum(oi) AS total_oi, count(*) AS n_expiries
  FROM per_expiry GROUP BY 1, 2
)
SELECT trade_date, TckrSymb, front_expiry, front_oi::BIGINT AS front_oi, total_oi::BIGINT AS total_oi,
       n_expiries::BIGINT AS n_expiries,
       {r2('(total_oi - front_oi)::DOUBLE / nullif(total_oi, 0)::DOUBLE * 100.0')} AS rollover_pct
FROM per_stock
"""
