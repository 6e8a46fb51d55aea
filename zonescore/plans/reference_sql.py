"""DuckDB statements of what the cleaning, profile and scoring queries return.

Each constant is a self-contained query over the input tables registered as
views under their own names. They restate the rules independently of the
Spark code and serve as its reference in tests.
"""

from __future__ import annotations

from zonescore.functions.values import NULL_TOKENS

_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS)
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _present(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _number(c: str) -> str:
    v = f"TRY_CAST(trim({c}) AS DOUBLE)"
    return (
        f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL "
        f"WHEN regexp_full_match(trim({c}), '{_NUMBER}') AND isfinite({v}) THEN {v} END"
    )


def _date(c: str) -> str:
    s = f"trim({c})"
    iso = r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?)?"
    dmy = r"([0-9]{1,2})([/-])([0-9]{1,2})([/-])([0-9]{2}|[0-9]{4})"

    def ymd(y: str, m: str, d: str) -> str:
        return f"try_strptime(lpad({y}, 4, '0') || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0'), '%Y-%m-%d')::DATE"

    def g(pattern: str, i: int) -> str:
        return f"regexp_extract({s}, '^{pattern}$', {i})"

    year = f"CASE WHEN length({g(dmy, 5)}) = 2 THEN '20' || {g(dmy, 5)} ELSE {g(dmy, 5)} END"
    return (
        f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL "
        f"WHEN regexp_full_match({s}, '{iso}') THEN {ymd(g(iso, 1), g(iso, 2), g(iso, 3))} "
        f"WHEN regexp_full_match({s}, '{dmy}') AND {g(dmy, 2)} = {g(dmy, 4)} "
        f"THEN {ymd(year, g(dmy, 3), g(dmy, 1))} END"
    )


def _city(c: str = "city") -> str:
    return f"coalesce({_present(c)}, 'default')"


_MARKET_MEASURES = [
    "listing_density", "price_psf_current", "price_psf_12m_ago", "rental_yield", "rental_absorption", "search_volume",
]
_HISTORY_MEASURES = [
    "municipal_lead_raw", "listing_density", "rental_absorption", "search_volume", "pricing_velocity",
    "undervaluation_raw", "observed_roi_24m",
]

CLEANED_DECLARATIONS = f"""
SELECT * FROM (
  SELECT {_city()} AS city, {_present('zone')} AS zone, {_number('lat')} AS lat, {_number('lon')} AS lon,
         {_present('declaration_type')} AS declaration_type, {_date('announced_date')} AS announced_date,
         {_number('infra_impact_score')} AS infra_impact_score
  FROM declaration_rows
) WHERE zone IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND infra_impact_score IS NOT NULL
"""

CLEANED_MARKET = f"""
SELECT * FROM (
  SELECT {_city()} AS city, {_present('zone')} AS zone,
         {", ".join(f"{_number(c)} AS {c}" for c in _MARKET_MEASURES)}
  FROM market_rows
) WHERE zone IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in _MARKET_MEASURES)}
"""

CLEANED_HISTORY = f"""
SELECT * FROM (
  SELECT {_city()} AS city, {_present('zone')} AS zone,
         {", ".join(f"{_number(c)} AS {c}" for c in _HISTORY_MEASURES)}
  FROM roi_history
) WHERE zone IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in _HISTORY_MEASURES)}
"""

ZONE_PROFILE = f"""
SELECT city, zone, avg(infra_impact_score) AS municipal_lead_raw, avg(lat) AS lat, avg(lon) AS lon,
       count(*) AS declarations
FROM ({CLEANED_DECLARATIONS}) GROUP BY city, zone
"""

CITY_PROFILE = f"""
SELECT city, avg(infra_impact_score) AS municipal_lead_raw, avg(lat) AS lat, avg(lon) AS lon,
       count(*) AS declarations
FROM ({CLEANED_DECLARATIONS}) GROUP BY city
"""

_LOOKUP = f"""
SELECT m.*, coalesce(z.municipal_lead_raw, c.municipal_lead_raw) AS municipal_lead_raw,
       coalesce(z.lat, c.lat) AS lat, coalesce(z.lon, c.lon) AS lon
FROM ({CLEANED_MARKET}) m
LEFT JOIN ({ZONE_PROFILE}) z ON m.city = z.city AND m.zone = z.zone
LEFT JOIN ({CITY_PROFILE}) c ON m.city = c.city
"""

ZONE_FEATURES = f"""
SELECT city, zone, {", ".join(_MARKET_MEASURES)},
       CASE WHEN price_psf_12m_ago = 0 THEN 0.0
            ELSE (price_psf_current - price_psf_12m_ago) / price_psf_12m_ago END AS pricing_velocity,
       CASE WHEN price_psf_current = 0 THEN 0.0 ELSE rental_yield / price_psf_current END AS undervaluation_raw,
       municipal_lead_raw, lat, lon
FROM ({_LOOKUP})
WHERE municipal_lead_raw IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
"""

UNLOCATED_MARKET_ROWS = f"""
SELECT city, zone, {", ".join(_MARKET_MEASURES)} FROM ({_LOOKUP})
WHERE municipal_lead_raw IS NULL OR lat IS NULL OR lon IS NULL
"""

_SIGNALS = [
    "municipal_lead_raw", "listing_density", "rental_absorption", "search_volume", "pricing_velocity", "undervaluation_raw",
]


def _norm(s: str) -> str:
    return (
        f"CASE WHEN b.{s}_min IS NULL OR b.{s}_max = b.{s}_min THEN 0.0 "
        f"ELSE (f.{s} - b.{s}_min) / (b.{s}_max - b.{s}_min) END"
    )


def _normalised(source: str, keep: str) -> str:
    bounds = ", ".join(f"min({s}) AS {s}_min, max({s}) AS {s}_max" for s in _SIGNALS)
    norms = ", ".join(f"{_norm(s)} AS {s}_norm" for s in _SIGNALS)
    return f"SELECT {keep}, {norms} FROM ({source}) f CROSS JOIN (SELECT {bounds} FROM ({source})) b"


FEATURE_NORMS = _normalised(ZONE_FEATURES, "f.city, f.zone")

_DEMAND = (
    "0.30::DOUBLE * listing_density_norm + 0.30::DOUBLE * rental_absorption_norm"
    " + 0.25::DOUBLE * search_volume_norm + 0.15::DOUBLE * pricing_velocity_norm"
)

SCORE_COMPONENTS = f"""
SELECT city, zone, municipal_lead_raw_norm AS municipal_lead_norm, {_DEMAND} AS demand_norm,
       undervaluation_raw_norm AS undervaluation_norm
FROM ({FEATURE_NORMS})
"""

DEFAULT_WEIGHT_SCORES = f"""
SELECT city, zone, 0.45::DOUBLE AS w_municipal, 0.35::DOUBLE AS w_demand, 0.20::DOUBLE AS w_undervaluation,
       round_even(100.0::DOUBLE * (0.45::DOUBLE * municipal_lead_norm + 0.35::DOUBLE * demand_norm
                               + 0.20::DOUBLE * undervaluation_norm) * 100, 0) / 100 AS growth_velocity_score
FROM ({SCORE_COMPONENTS})
"""

HISTORY_COMPONENTS = f"""
SELECT city, zone, municipal_lead_raw_norm AS municipal_lead_norm, {_DEMAND} AS demand_norm,
       undervaluation_raw_norm AS undervaluation_norm, observed_roi_24m
FROM ({_normalised(CLEANED_HISTORY, "f.city, f.zone, f.observed_roi_24m")})
"""

ELIGIBLE_CITIES = f"""
SELECT city, count(*) AS rows FROM ({CLEANED_HISTORY}) GROUP BY city HAVING count(*) >= 4
"""

_GRID = """
SELECT row_number() OVER (ORDER BY m, d) - 1 AS grid_index, m::DOUBLE AS municipal, d::DOUBLE AS demand,
       round(1.0 - m - d, 4)::DOUBLE AS undervaluation
FROM (SELECT round(0.10 + i * 0.05, 4) AS m FROM range(15) t(i))
CROSS JOIN (SELECT round(0.10 + j * 0.05, 4) AS d FROM range(15) t(j))
WHERE round(1.0 - m - d, 4) >= 0.10
"""

CANDIDATE_CORRELATIONS = f"""
SELECT h.city, g.grid_index::INTEGER AS grid_index, g.municipal, g.demand, g.undervaluation,
       coalesce(nullif(corr(100.0 * (g.municipal * h.municipal_lead_norm + g.demand * h.demand_norm
                                   + g.undervaluation * h.undervaluation_norm), h.observed_roi_24m), 'NaN'), -1.0) AS r
FROM ({HISTORY_COMPONENTS}) h
JOIN ({ELIGIBLE_CITIES}) e ON h.city = e.city
CROSS JOIN ({_GRID}) g
GROUP BY h.city, g.grid_index, g.municipal, g.demand, g.undervaluation
"""

TUNED_WEIGHTS = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY round(r, 12) DESC, grid_index) AS pick
  FROM ({CANDIDATE_CORRELATIONS})
), best AS (
  SELECT city,
         CASE WHEN round(r, 12) > -1 THEN municipal ELSE 0.45::DOUBLE END AS municipal,
         CASE WHEN round(r, 12) > -1 THEN demand ELSE 0.35::DOUBLE END AS demand,
         CASE WHEN round(r, 12) > -1 THEN undervaluation ELSE 0.20::DOUBLE END AS undervaluation
  FROM ranked WHERE pick = 1
)
SELECT * FROM best
UNION ALL
SELECT 'default', 0.45::DOUBLE, 0.35::DOUBLE, 0.20::DOUBLE WHERE NOT EXISTS (SELECT 1 FROM best WHERE city = 'default')
"""

LATEST_FETCHES = """
SELECT url,
       arg_max(fetch_id, (fetched_at, fetch_id)) FILTER (WHERE status < 400 AND html IS NOT NULL AND html <> '') AS fetch_id,
       max(fetched_at) FILTER (WHERE status < 400 AND html IS NOT NULL AND html <> '') AS fetched_at,
       count(*) AS fetches, count(*) FILTER (WHERE status >= 400) AS failed
FROM landed_pages GROUP BY url
"""

DROP_COUNTS = f"""
SELECT table_name, input_rows, kept_rows, input_rows - kept_rows AS dropped_rows FROM (
  SELECT 'declaration_rows' AS table_name, (SELECT count(*) FROM declaration_rows) AS input_rows,
         (SELECT count(*) FROM ({CLEANED_DECLARATIONS})) AS kept_rows
  UNION ALL
  SELECT 'market_rows', (SELECT count(*) FROM market_rows), (SELECT count(*) FROM ({CLEANED_MARKET}))
  UNION ALL
  SELECT 'roi_history', (SELECT count(*) FROM roi_history), (SELECT count(*) FROM ({CLEANED_HISTORY}))
)
"""

PARSED_ANNOUNCEMENT_DATES = f"""
SELECT announced_date AS raw, {_date('announced_date')} AS announced_date FROM declaration_rows
"""

MARKET_NUMBERS = f"""
SELECT city, zone, {", ".join(f"{_number(c)} AS {c}" for c in _MARKET_MEASURES)} FROM market_rows
"""

MARKET_CITY_COVERAGE = f"""
SELECT l.city, count(*) AS market_rows,
       count(*) FILTER (WHERE municipal_lead_raw IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL) AS located_rows,
       count(*) FILTER (WHERE municipal_lead_raw IS NULL OR lat IS NULL OR lon IS NULL) AS dropped_rows,
       bool_or(c.city IS NOT NULL) AS has_declarations
FROM ({_LOOKUP}) l LEFT JOIN (SELECT DISTINCT city FROM ({CLEANED_DECLARATIONS})) c ON l.city = c.city
GROUP BY l.city
"""

NEARBY_DECLARATIONS = f"""
WITH points AS (
  SELECT * FROM ({CLEANED_DECLARATIONS}) WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), market AS ({CLEANED_MARKET}
), cities AS (SELECT city, median(lat) AS lat, median(lon) AS lon FROM points GROUP BY city
), zones AS (SELECT city, zone, median(lat) AS lat, median(lon) AS lon FROM points GROUP BY city, zone
), places AS (
  SELECT DISTINCT m.city, m.zone, coalesce(z.lat, c.lat) AS lat, coalesce(z.lon, c.lon) AS lon
  FROM market m JOIN cities c ON c.city = m.city LEFT JOIN zones z ON z.city = m.city AND z.zone = m.zone
), pairs AS (
  SELECT q.city, q.zone, p.infra_impact_score AS impact,
         2 * 6371 * asin(sqrt(pow(sin(radians(q.lat - p.lat) / 2), 2)
           + cos(radians(q.lat)) * cos(radians(p.lat)) * pow(sin(radians(q.lon - p.lon) / 2), 2))) AS km
  FROM places q, points p
), around AS (
  SELECT city, zone, count(*) AS nearby, sum(impact * (1 - km / 5)) / nullif(sum(1 - km / 5), 0) AS nearby_impact
  FROM pairs WHERE km <= 5 GROUP BY city, zone
)
SELECT m.city, m.zone, m.price_psf_current, q.lat, q.lon, coalesce(a.nearby, 0) AS nearby, a.nearby_impact
FROM market m JOIN places q ON q.city = m.city AND q.zone = m.zone
LEFT JOIN around a ON a.city = m.city AND a.zone = m.zone
"""

FETCH_OUTAGES = """
WITH fetches AS (
  SELECT url, fetch_id, fetched_at, status, coalesce(status < 400 AND html <> '', false) AS good,
         row_number() OVER w AS n, count(*) FILTER (WHERE coalesce(status < 400 AND html <> '', false)) OVER w AS run
  FROM landed_pages WINDOW w AS (PARTITION BY url ORDER BY fetched_at, fetch_id)
), runs AS (
  SELECT url, run, arg_min(fetch_id, n) AS first_fetch, min(fetched_at) AS started_at, count(*) AS failed,
         arg_max(status, n) AS last_status
  FROM fetches WHERE NOT good GROUP BY url, run
)
SELECT r.url, first_fetch, started_at, f.fetched_at AS ended_at, failed, last_status,
       (epoch_us(f.fetched_at) - epoch_us(started_at)) / 3600e6 AS hours
FROM runs r LEFT JOIN fetches f ON f.good AND f.url = r.url AND f.run = r.run + 1
"""

SCORE_SPANS = """
WITH versions AS (
  SELECT published_at, row_number() OVER (ORDER BY published_at) AS v, lead(published_at) OVER (ORDER BY published_at) AS next_at
  FROM (SELECT DISTINCT published_at FROM score_versions)
), scores AS (
  SELECT city, zone, v, next_at, published_at, round(avg(growth_velocity_score), 9) AS score
  FROM score_versions JOIN versions USING (published_at)
  WHERE growth_velocity_score IS NOT NULL AND NOT isnan(growth_velocity_score) GROUP BY ALL
), numbered AS (
  -- Within a span, the version grows by one for each row of the same score.
  SELECT *, v - row_number() OVER (PARTITION BY city, zone, score ORDER BY v) AS span FROM scores
)
SELECT city, zone, min(published_at) AS valid_from, arg_max(coalesce(next_at, 'infinity'), v) AS until,
       CASE WHEN until <> 'infinity' THEN until END AS valid_to, score, count(*) AS versions
FROM numbered GROUP BY city, zone, score, span
"""
