"""Plain SQL statements of what the jobs return, for checking them.

Each constant is one self-contained DuckDB query over the input tables,
registered as views under their table names. The statements follow the
definitions row by row (one row id per observation, a nested-loop match of
coordinate keys, per-row price indices), independently of the Spark plans,
which aggregate first and join on coordinate blocks.
"""

from __future__ import annotations

# Shared common table expressions, in dependency order.
_LISTED = r"""
listed AS (
  SELECT DISTINCT regexp_replace(zipcode, '^\s+|\s+$', '', 'g') AS zipcode
  FROM study_zones
  WHERE regexp_replace(zipcode, '^\s+|\s+$', '', 'g') <> ''
)"""

_CELLS = r"""
cells AS (
  SELECT l.zipcode, c.latitude, c.longitude,
    regexp_replace(CAST(CAST(round(c.latitude, 2) AS DECIMAL(38,2)) AS VARCHAR),
                   '(\.[0-9]*?[0-9])0+$', '\1') AS lat_key,
    regexp_replace(CAST(CAST(round(c.longitude, 2) AS DECIMAL(38,2)) AS VARCHAR),
                   '(\.[0-9]*?[0-9])0+$', '\1') AS lon_key
  FROM listed l LEFT JOIN zone_centroids c ON c.zipcode = l.zipcode
)"""

_PRICE_TEXT = r"regexp_replace(normalized_price, '^\s+|\s+$', '', 'g')"

_CLEAN = rf"""
obs AS (
  SELECT *, row_number() OVER () AS rid FROM price_observations
),
clean AS (
  SELECT *,
    CASE WHEN regexp_matches({_PRICE_TEXT},
                '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
          AND NOT isinf(TRY_CAST({_PRICE_TEXT} AS DOUBLE))
         THEN TRY_CAST({_PRICE_TEXT} AS DOUBLE) END AS price
  FROM obs
  WHERE normalized_price IS NOT NULL AND normalized_price <> 'g'
)"""

_ZONED = r"""
matches AS (
  SELECT o.rid, min(c.zipcode) AS zipcode
  FROM clean o JOIN cells c
    ON c.lat_key IS NOT NULL AND c.lon_key IS NOT NULL
   AND contains(o.loc_lat, c.lat_key) AND contains(o.loc_long, c.lon_key)
  GROUP BY o.rid
),
assigned AS (
  SELECT o.*, m.zipcode FROM clean o LEFT JOIN matches m ON m.rid = o.rid
),
zoned AS (SELECT * FROM assigned WHERE zipcode IS NOT NULL)"""

_INDEXED = r"""
attached AS (
  SELECT z.*, t.bundle FROM zoned z JOIN food_taxonomy t ON t.uuid = z.spec_uuid
),
priced AS (
  SELECT * FROM attached
  WHERE price IS NOT NULL AND bundle IS NOT NULL AND normalized_size_units IS NOT NULL
),
means AS (
  SELECT bundle, normalized_size_units, count(*) AS n_rows, avg(price) AS mean_price
  FROM priced GROUP BY bundle, normalized_size_units
),
indexed AS (
  SELECT p.*, m.mean_price, p.price / NULLIF(m.mean_price, 0) AS price_index
  FROM priced p JOIN means m USING (bundle, normalized_size_units)
),
level AS (
  SELECT zipcode, bundle, count(*) AS n_rows, avg(price_index) AS food_metric
  FROM indexed GROUP BY zipcode, bundle
)"""

_INCOME = r"""
qualifying AS (
  SELECT i.*, printf('%05d', i.zipcode) AS zip5
  FROM income_by_zip i
  WHERE i.state = 'CA' AND printf('%05d', i.zipcode) IN (SELECT zipcode FROM listed)
),
weighted AS (
  SELECT zip5 AS zipcode,
    count(*) FILTER (WHERE n1 IS NOT NULL AND a00100 IS NOT NULL) AS n_rows,
    sum(a00100 * n1) FILTER (WHERE n1 IS NOT NULL AND a00100 IS NOT NULL)
      / NULLIF(sum(n1) FILTER (WHERE n1 IS NOT NULL AND a00100 IS NOT NULL), 0) AS weighted_agi
  FROM qualifying GROUP BY zip5
)"""

_PANEL = r"""
panel AS (
  SELECT l.zipcode, l.bundle, w.weighted_agi, l.food_metric
  FROM level l JOIN weighted w USING (zipcode)
)"""


def _pearson(x: str, y: str) -> str:
    return (
        f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END"
    )


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_ALL = (_LISTED, _CELLS, _CLEAN, _ZONED, _INDEXED, _INCOME, _PANEL)

LISTED_ZIPS_SQL = _with(_LISTED) + "SELECT zipcode FROM listed"

GEOCODE_CELLS_SQL = _with(_LISTED, _CELLS) + (
    "SELECT zipcode, latitude, longitude, lat_key, lon_key FROM cells"
)

CLEAN_OBSERVATIONS_SQL = _with(_CLEAN) + """
SELECT observation_id, observed_at, received_at, loc_lat, loc_long, size, size_units,
       price, normalized_size_units, spec_uuid, spec_product
FROM clean"""

ZONE_ASSIGNMENT_SQL = _with(_LISTED, _CELLS, _CLEAN, _ZONED) + (
    "SELECT observation_id, loc_lat, loc_long, zipcode FROM assigned"
)

BUNDLE_ATTACH_SQL = _with(_LISTED, _CELLS, _CLEAN, _ZONED, _INDEXED) + (
    "SELECT observation_id, zipcode, spec_uuid, bundle, normalized_size_units, price FROM attached"
)

UNIT_MEAN_PRICE_SQL = _with(_LISTED, _CELLS, _CLEAN, _ZONED, _INDEXED) + (
    "SELECT bundle, normalized_size_units, n_rows, mean_price FROM means"
)

PRICE_INDEX_SQL = _with(_LISTED, _CELLS, _CLEAN, _ZONED, _INDEXED) + """
SELECT observation_id, zipcode, bundle, normalized_size_units, price, mean_price, price_index
FROM indexed"""

ZONE_PRICE_LEVEL_SQL = _with(_LISTED, _CELLS, _CLEAN, _ZONED, _INDEXED) + (
    "SELECT zipcode, bundle, n_rows, food_metric FROM level"
)

WEIGHTED_INCOME_SQL = _with(_LISTED, _INCOME) + "SELECT zipcode, n_rows, weighted_agi FROM weighted"

INCOME_PER_RETURN_SQL = _with(_LISTED, _INCOME) + """
SELECT zip5 AS zipcode, sum(n1) AS total_returns, sum(a00100) AS total_agi,
       sum(a00100) / NULLIF(sum(n1), 0) AS agi_per_return
FROM qualifying WHERE n1 IS NOT NULL AND a00100 IS NOT NULL GROUP BY zip5"""

PANEL_SQL = _with(*_ALL) + "SELECT zipcode, bundle, weighted_agi, food_metric FROM panel"

BUNDLE_CORRELATION_SQL = _with(*_ALL) + f"""
SELECT bundle, regr_count(food_metric, weighted_agi) AS n_zones,
       {_pearson('weighted_agi', 'food_metric')} AS r
FROM panel GROUP BY bundle"""

INCOME_PRICE_PAIRS_SQL = _with(*_ALL) + """
SELECT i.zipcode, i.bundle, q.n1, q.a00100, i.price_index
FROM indexed i JOIN qualifying q ON q.zip5 = i.zipcode"""

_MONTH = "CAST(date_trunc('month', timezone('UTC', {c})) AS DATE)"
_DELAY_US = "(epoch_us(received_at) - epoch_us(observed_at))"

LATE_OBSERVATION_REPORT_SQL = f"""
SELECT {_MONTH.format(c='observed_at')} AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE {_DELAY_US} > 172800000000) AS n_late,
       count(*) FILTER (WHERE received_at < observed_at) AS n_early,
       max(CAST(trunc({_DELAY_US} / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM price_observations GROUP BY 1"""

TOP_PRODUCTS_SQL = """
WITH counts AS (
  SELECT spec_uuid, count(*) AS n_rows FROM price_observations
  WHERE spec_uuid IS NOT NULL GROUP BY spec_uuid
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY n_rows DESC, spec_uuid ASC) AS rank FROM counts
)
SELECT CAST(rank AS INTEGER) AS rank, spec_uuid, n_rows,
       n_rows / (SELECT count(*) FROM price_observations) AS share,
       spec_uuid IN (SELECT uuid FROM food_taxonomy WHERE uuid IS NOT NULL) AS in_taxonomy
FROM ranked WHERE rank <= 20"""

CELL_COLLISIONS_SQL = _with(_LISTED, _CELLS) + """
SELECT lat_key, lon_key, CAST(count(*) AS INTEGER) AS n_zips,
       list_sort(list(zipcode)) AS zips, min(zipcode) AS winner
FROM cells WHERE lat_key IS NOT NULL AND lon_key IS NOT NULL
GROUP BY lat_key, lon_key HAVING count(*) >= 2"""

TAXONOMY_CONFLICTS_SQL = """
WITH per AS (
  SELECT uuid, count(*) AS n_lines,
         list_sort(list(DISTINCT bundle) FILTER (WHERE bundle IS NOT NULL)) AS bundles,
         bool_or(bundle IS NULL) AS has_null_bundle,
         count(DISTINCT bundle) + CAST(bool_or(bundle IS NULL) AS INTEGER) AS n_values
  FROM food_taxonomy WHERE uuid IS NOT NULL GROUP BY uuid
)
SELECT p.uuid, p.n_lines, coalesce(p.bundles, []) AS bundles, p.has_null_bundle,
       (SELECT count(*) FROM price_observations o WHERE o.spec_uuid = p.uuid) AS n_observations
FROM per p WHERE n_values >= 2"""

INCOME_ZONE_QUALITY_SQL = _with(_LISTED) + """
SELECT l.zipcode,
  count(i.zipcode) FILTER (WHERE i.state = 'CA') AS n_ca_rows,
  count(i.zipcode) FILTER (WHERE i.state <> 'CA' OR i.state IS NULL) AS n_other_rows,
  count(i.zipcode) FILTER (WHERE i.state = 'CA' AND i.n1 = 0) AS n_suppressed,
  count(i.zipcode) FILTER (WHERE i.state = 'CA' AND i.a00100 IS NULL) AS n_null_agi,
  sum(i.n1) FILTER (WHERE i.state = 'CA') AS total_returns
FROM listed l LEFT JOIN income_by_zip i ON printf('%05d', i.zipcode) = l.zipcode
GROUP BY l.zipcode"""

INCOME_BRACKETS_SQL = _with(_LISTED, _INCOME) + """
SELECT zip5 AS zipcode, CAST(agi_stub AS INTEGER) AS agi_stub, sum(n1) AS returns,
       sum(n1) / NULLIF(sum(sum(n1)) OVER (PARTITION BY zip5), 0) AS share
FROM qualifying WHERE n1 IS NOT NULL GROUP BY zip5, agi_stub"""

_IDX = (_LISTED, _CELLS, _CLEAN, _ZONED, _INDEXED)

UNIT_PRICE_STATS_SQL = _with(*_IDX) + """
SELECT bundle, normalized_size_units, count(*) AS n_rows, count(DISTINCT zipcode) AS n_zones,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
       CASE WHEN count(*) > 1 THEN stddev_samp(price) END AS stddev_price
FROM priced GROUP BY bundle, normalized_size_units"""

PRICE_DISPERSION_SQL = _with(*_IDX) + """
SELECT zipcode, bundle, count(*) AS n_rows, avg(price_index) AS mean_index,
       CASE WHEN count(*) > 1 THEN stddev_samp(price_index) END AS stddev_index,
       count(DISTINCT normalized_size_units) AS n_units
FROM indexed WHERE price_index IS NOT NULL GROUP BY zipcode, bundle"""

ZONE_PRODUCT_PRICE_SQL = _with(_LISTED, _CELLS, _CLEAN, _ZONED) + """
SELECT zipcode, spec_uuid, normalized_size_units, count(*) AS n_rows, avg(price) AS mean_price,
       min(price) AS min_price, max(price) AS max_price
FROM zoned WHERE price IS NOT NULL AND spec_uuid IS NOT NULL AND normalized_size_units IS NOT NULL
GROUP BY zipcode, spec_uuid, normalized_size_units"""

PRECISION_PROFILE_SQL = _with(_LISTED, _CELLS, _CLEAN, _ZONED) + """
SELECT CAST(CASE WHEN loc_lat IS NULL THEN NULL WHEN strpos(loc_lat, '.') = 0 THEN 0
            ELSE length(loc_lat) - strpos(loc_lat, '.') END AS INTEGER) AS decimals,
       count(*) AS n_rows, count(zipcode) AS n_zoned
FROM assigned GROUP BY 1"""

PRICE_OUTLIERS_SQL = _with(*_IDX) + """
SELECT observation_id, zipcode, bundle, normalized_size_units, price, mean_price, price_index,
       CASE WHEN price_index < 0.1 THEN 'low' ELSE 'high' END AS side
FROM indexed WHERE price_index < 0.1 OR price_index > 10"""

OUTCOME_COUNTS_SQL = _with(_LISTED, _CELLS, _CLEAN, _ZONED) + """,
tax AS (SELECT uuid, bool_or(bundle IS NOT NULL) AS has_bundle FROM food_taxonomy GROUP BY uuid),
labelled AS (
  SELECT CASE
    WHEN o.normalized_price = 'g' THEN 'shifted'
    WHEN o.normalized_price IS NULL THEN 'no_price_text'
    WHEN a.zipcode IS NULL THEN 'no_zone'
    WHEN t.uuid IS NULL THEN 'unknown_product'
    WHEN a.price IS NULL THEN 'bad_price'
    WHEN a.normalized_size_units IS NULL OR NOT t.has_bundle THEN 'no_bundle_or_unit'
    ELSE 'indexed' END AS outcome
  FROM obs o LEFT JOIN assigned a ON a.rid = o.rid LEFT JOIN tax t ON t.uuid = o.spec_uuid
),
names AS (SELECT unnest(['shifted', 'no_price_text', 'no_zone', 'unknown_product', 'bad_price',
                         'no_bundle_or_unit', 'indexed']) AS outcome)
SELECT n.outcome, count(l.outcome) AS n_rows
FROM names n LEFT JOIN labelled l USING (outcome) GROUP BY n.outcome"""

_PARSED_PRICE = (
    f"CASE WHEN regexp_matches({_PRICE_TEXT}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
    f"AND NOT isinf(TRY_CAST({_PRICE_TEXT} AS DOUBLE)) THEN TRY_CAST({_PRICE_TEXT} AS DOUBLE) END"
)

QUARANTINE_SQL = f"""
SELECT *, CASE WHEN normalized_price = 'g' THEN 'shifted'
               WHEN normalized_price IS NULL THEN 'missing_price'
               ELSE 'bad_price' END AS reason
FROM price_observations
WHERE normalized_price IS NULL OR normalized_price = 'g' OR ({_PARSED_PRICE}) IS NULL"""

DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM price_observations)
SELECT o.observation_id, count(*) AS n_copies,
       (SELECT count(*) FROM d WHERE d.observation_id = o.observation_id) AS n_distinct,
       min(o.received_at) AS first_received, max(o.received_at) AS last_received
FROM price_observations o GROUP BY o.observation_id HAVING count(*) >= 2"""

_VALUE_TEXT = r"regexp_replace(value, '^\s+|\s+$', '', 'g')"

ZONE_VALUES_SQL = f"""
WITH last AS (
  SELECT zipcode, max(line_no) AS line_no FROM zone_values GROUP BY zipcode
)
SELECT v.zipcode, v.line_no,
  CASE WHEN regexp_matches({_VALUE_TEXT}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
        AND NOT isinf(TRY_CAST({_VALUE_TEXT} AS DOUBLE))
       THEN TRY_CAST({_VALUE_TEXT} AS DOUBLE) END AS value
FROM zone_values v JOIN last USING (zipcode, line_no)"""

_PANEL_ALL = _with(*_ALL)

SCATTER_POINTS_SQL = _PANEL_ALL + """
SELECT bundle, zipcode AS label, weighted_agi AS x, food_metric AS y FROM panel"""

SIGN_TALLY_SQL = _PANEL_ALL + f""",
coeffs AS (SELECT bundle, {_pearson('weighted_agi', 'food_metric')} AS r FROM panel GROUP BY bundle)
SELECT CASE WHEN r IS NULL THEN 'undefined' WHEN r < 0 THEN 'negative'
            WHEN r > 0 THEN 'positive' ELSE 'zero' END AS sign, count(*) AS n_bundles
FROM coeffs GROUP BY 1"""

OVERALL_CORRELATION_SQL = _PANEL_ALL + f""",
per_zip AS (SELECT zipcode, any_value(weighted_agi) AS weighted_agi, avg(food_metric) AS price_level
            FROM panel GROUP BY zipcode)
SELECT regr_count(price_level, weighted_agi) AS n_zones,
       {_pearson('weighted_agi', 'price_level')} AS r
FROM per_zip"""

INCOME_QUINTILES_SQL = _PANEL_ALL + """,
zips AS (SELECT DISTINCT zipcode, weighted_agi FROM panel WHERE weighted_agi IS NOT NULL),
ranked AS (
  SELECT zipcode, CAST(floor(5 * (row_number() OVER (ORDER BY weighted_agi, zipcode) - 1)
                              / count(*) OVER ()) + 1 AS INTEGER) AS quintile
  FROM zips
)
SELECT r.quintile, p.bundle, count(p.food_metric) AS n_zones, avg(p.food_metric) AS mean_food_metric
FROM panel p JOIN ranked r USING (zipcode) GROUP BY r.quintile, p.bundle"""

CORRELATION_INTERVAL_SQL = _PANEL_ALL + f""",
coeffs AS (
  SELECT bundle, regr_count(food_metric, weighted_agi) AS n_zones,
         {_pearson('weighted_agi', 'food_metric')} AS r
  FROM panel GROUP BY bundle
)
SELECT bundle, n_zones, r,
  CASE WHEN r IS NOT NULL AND n_zones >= 4 AND abs(r) < 1
       THEN tanh(atanh(r) - 1.959964 / sqrt(n_zones - 3)) END AS r_low,
  CASE WHEN r IS NOT NULL AND n_zones >= 4 AND abs(r) < 1
       THEN tanh(atanh(r) + 1.959964 / sqrt(n_zones - 3)) END AS r_high
FROM coeffs"""

SPEARMAN_SQL = _PANEL_ALL + f""",
pairs AS (SELECT * FROM panel WHERE weighted_agi IS NOT NULL AND food_metric IS NOT NULL),
ranked AS (
  SELECT bundle,
    rank() OVER (PARTITION BY bundle ORDER BY weighted_agi)
      + (count(*) OVER (PARTITION BY bundle, weighted_agi) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY bundle ORDER BY food_metric)
      + (count(*) OVER (PARTITION BY bundle, food_metric) - 1) / 2.0 AS ry
  FROM pairs
),
rho AS (SELECT bundle, count(*) AS n_zones, {_pearson('rx', 'ry')} AS rho FROM ranked GROUP BY bundle)
SELECT b.bundle, coalesce(rho.n_zones, 0) AS n_zones, rho.rho
FROM (SELECT DISTINCT bundle FROM panel) b LEFT JOIN rho USING (bundle)"""

REGRESSION_SQL = _PANEL_ALL + f"""
SELECT bundle, regr_count(food_metric, weighted_agi) AS n_zones,
  CASE WHEN regr_count(food_metric, weighted_agi) >= 2 AND regr_sxx(food_metric, weighted_agi) > 0
       THEN regr_slope(food_metric, weighted_agi) END AS slope,
  CASE WHEN regr_count(food_metric, weighted_agi) >= 2 AND regr_sxx(food_metric, weighted_agi) > 0
       THEN regr_intercept(food_metric, weighted_agi) END AS intercept,
  power({_pearson('weighted_agi', 'food_metric')}, 2) AS r2
FROM panel GROUP BY bundle"""

PER_RETURN_CORRELATION_SQL = _PANEL_ALL + f""",
per_return AS (
  SELECT zip5 AS zipcode, sum(a00100) / NULLIF(sum(n1), 0) AS agi_per_return
  FROM qualifying WHERE n1 IS NOT NULL AND a00100 IS NOT NULL GROUP BY zip5
),
joined AS (SELECT p.*, r.agi_per_return FROM panel p LEFT JOIN per_return r USING (zipcode))
SELECT bundle, regr_count(food_metric, agi_per_return) AS n_zones,
       {_pearson('agi_per_return', 'food_metric')} AS r
FROM joined GROUP BY bundle"""

MONTHLY_ZONE_LEVEL_SQL = _with(*_IDX) + f"""
SELECT {_MONTH.format(c='observed_at')} AS month, zipcode, bundle, count(*) AS n_rows,
       avg(price_index) AS food_metric
FROM indexed GROUP BY 1, 2, 3"""

_MONTHLY_INDEXED = r"""
mpriced AS (SELECT *, CAST(date_trunc('month', timezone('UTC', observed_at)) AS DATE) AS month FROM priced),
mmeans AS (
  SELECT month, bundle, normalized_size_units, avg(price) AS mean_price
  FROM mpriced GROUP BY month, bundle, normalized_size_units
),
mlevel AS (
  SELECT p.month, p.zipcode, p.bundle, avg(p.price / NULLIF(m.mean_price, 0)) AS food_metric
  FROM mpriced p JOIN mmeans m USING (month, bundle, normalized_size_units)
  GROUP BY p.month, p.zipcode, p.bundle
),
mpanel AS (SELECT l.*, w.weighted_agi FROM mlevel l JOIN weighted w USING (zipcode))"""

MONTHLY_CORRELATION_SQL = _with(*_ALL, _MONTHLY_INDEXED) + f"""
SELECT month, bundle, regr_count(food_metric, weighted_agi) AS n_zones,
       {_pearson('weighted_agi', 'food_metric')} AS r
FROM mpanel GROUP BY month, bundle"""

DISTINCT_BUNDLES_SQL = _PANEL_ALL + """,
tax AS (SELECT bundle, count(DISTINCT uuid) AS n_products FROM food_taxonomy
        WHERE bundle IS NOT NULL GROUP BY bundle),
pb AS (SELECT DISTINCT bundle FROM panel)
SELECT coalesce(t.bundle, pb.bundle) AS bundle, coalesce(t.n_products, 0) AS n_products,
       pb.bundle IS NOT NULL AS in_panel
FROM tax t FULL JOIN pb ON pb.bundle = t.bundle"""

ZONE_COVERAGE_SQL = _PANEL_ALL + """
SELECT c.zipcode, c.lat_key IS NOT NULL AND c.lon_key IS NOT NULL AS has_centroid,
  (SELECT count(*) FROM zoned z WHERE z.zipcode = c.zipcode) AS n_assigned,
  (SELECT count(*) FROM indexed i WHERE i.zipcode = c.zipcode) AS n_indexed,
  (SELECT count(DISTINCT bundle) FROM indexed i WHERE i.zipcode = c.zipcode) AS n_bundles,
  c.zipcode IN (SELECT zipcode FROM weighted) AS has_income,
  (SELECT count(*) FROM panel p WHERE p.zipcode = c.zipcode) AS n_panel_rows
FROM cells c"""

DEDUPLICATED_CORRELATION_SQL = (
    "WITH dedup AS (SELECT * FROM (SELECT DISTINCT * FROM price_observations) d "
    "WHERE received_at = (SELECT min(received_at) FROM price_observations p "
    "WHERE p.observation_id = d.observation_id)),"
    + _with(*_ALL).removeprefix("WITH ").replace(
        "SELECT *, row_number() OVER () AS rid FROM price_observations",
        "SELECT *, row_number() OVER () AS rid FROM dedup")
    + f"""
SELECT bundle, regr_count(food_metric, weighted_agi) AS n_zones,
       {_pearson('weighted_agi', 'food_metric')} AS r
FROM panel GROUP BY bundle"""
)

STREAM_QUARANTINE_SQL = (
    "SELECT observation_id, received_at, normalized_price, reason FROM ("
    + QUARANTINE_SQL + ") q"
)

ZONE_DAILY_COUNTS_SQL = _with(_LISTED, _CELLS, _CLEAN, _ZONED) + f"""
SELECT zipcode, CAST(timezone('UTC', observed_at) AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE {_DELAY_US} > 172800000000) AS n_late
FROM zoned GROUP BY 1, 2"""

FIRST_RECEIPTS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM price_observations) d
WHERE received_at = (SELECT min(received_at) FROM price_observations p
                     WHERE p.observation_id = d.observation_id)"""

_POLYGONS = r"""
names AS (
  SELECT stem, (line_no - 1) // 6 AS rec,
    max(CASE WHEN (line_no - 1) % 6 = 0 THEN regexp_replace(line, '^\s+|\s+$', '', 'g') END) AS polygon_id,
    max(CASE WHEN (line_no - 1) % 6 = 2
             THEN trim(regexp_replace(line, '^\s+|\s+$', '', 'g'), '"') END) AS zipcode
  FROM boundary_meta_lines GROUP BY stem, rec
),
named AS (SELECT stem, polygon_id, zipcode FROM names WHERE polygon_id IS NOT NULL AND polygon_id <> '0'),
fields AS (
  SELECT stem, line_no, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS f
  FROM boundary_coord_lines WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
),
tagged AS (
  SELECT stem, line_no, f,
    last_value(CASE WHEN len(f) = 3 THEN line_no END IGNORE NULLS)
      OVER (PARTITION BY stem ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_line,
    last_value(CASE WHEN len(f) = 3 THEN f[1] END IGNORE NULLS)
      OVER (PARTITION BY stem ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pid,
    len(f) = 1 AND f[1] = '-99999' AS hole, len(f) = 2 AS vertex
  FROM fields
),
ringed AS (
  SELECT *, sum(CAST(hole AS INTEGER)) OVER (PARTITION BY stem, start_line ORDER BY line_no
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ring
  FROM tagged WHERE start_line IS NOT NULL AND (hole OR vertex)
),
rings AS (
  SELECT stem, pid, start_line, ring,
    coalesce(list({'lon': TRY_CAST(f[1] AS DOUBLE), 'lat': TRY_CAST(f[2] AS DOUBLE)} ORDER BY line_no)
             FILTER (WHERE vertex), []) AS pts
  FROM ringed GROUP BY stem, pid, start_line, ring
),
starts AS (
  SELECT stem, line_no AS start_line, f[1] AS pid FROM fields WHERE len(f) = 3
),
latest AS (SELECT stem, pid, max(start_line) AS start_line FROM starts GROUP BY stem, pid),
polys AS (
  SELECT s.stem, s.pid AS polygon_id,
    coalesce((SELECT any_value(r.pts) FROM rings r WHERE r.stem = s.stem AND r.start_line = s.start_line
              AND r.ring = 0), []) AS outer_ring,
    coalesce((SELECT list(r.pts ORDER BY r.ring) FROM rings r WHERE r.stem = s.stem
              AND r.start_line = s.start_line AND r.ring > 0), []) AS holes
  FROM latest s
),
polygons AS (
  SELECT p.stem, p.polygon_id, n.zipcode, p.outer_ring, p.holes
  FROM polys p JOIN named n USING (stem, polygon_id)
)"""

BOUNDARY_POLYGONS_SQL = _with(_POLYGONS) + (
    'SELECT stem, polygon_id, zipcode, outer_ring AS "outer", holes FROM polygons'
)

_SHOELACE = (
    "abs(coalesce(list_sum(list_transform(range(1, len({r}) + 1), "
    "lambda i: {r}[i].lon * {r}[i % len({r}) + 1].lat - {r}[i % len({r}) + 1].lon * {r}[i].lat)), 0)) / 2"
)

POLYGON_SHAPES_SQL = _with(_POLYGONS) + f"""
SELECT stem, polygon_id, zipcode, CAST(len(outer_ring) AS INTEGER) AS n_vertices,
  CAST(len(holes) AS INTEGER) AS n_holes,
  list_min(list_transform(outer_ring, lambda p: p.lon)) AS min_lon,
  list_max(list_transform(outer_ring, lambda p: p.lon)) AS max_lon,
  list_min(list_transform(outer_ring, lambda p: p.lat)) AS min_lat,
  list_max(list_transform(outer_ring, lambda p: p.lat)) AS max_lat,
  {_SHOELACE.format(r='outer_ring')}
    - coalesce(list_sum(list_transform(holes, lambda h: {_SHOELACE.format(r='h')})), 0) AS area
FROM polygons"""

_FINAL_VALUES = rf"""
last_line AS (SELECT zipcode, max(line_no) AS line_no FROM zone_values GROUP BY zipcode),
final_values AS (
  SELECT v.zipcode,
    CASE WHEN regexp_matches({_VALUE_TEXT}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
          AND NOT isinf(TRY_CAST({_VALUE_TEXT} AS DOUBLE))
         THEN TRY_CAST({_VALUE_TEXT} AS DOUBLE) END AS value
  FROM zone_values v JOIN last_line USING (zipcode, line_no)
)"""

ZONE_VALUE_CHOROPLETH_SQL = _with(_POLYGONS, _FINAL_VALUES) + """
SELECT p.stem, p.polygon_id, p.zipcode, coalesce(v.value, 0.0) AS value,
       coalesce(v.value, 0.0) / NULLIF((SELECT max(value) FROM final_values), 0) AS shade
FROM polygons p LEFT JOIN final_values v USING (zipcode)"""

ZONE_INCOME_CHOROPLETH_SQL = _with(_LISTED, _INCOME, _POLYGONS) + """
SELECT p.stem, p.polygon_id, p.zipcode, coalesce(w.weighted_agi, 0.0) AS value,
       coalesce(w.weighted_agi, 0.0) / NULLIF((SELECT max(weighted_agi) FROM weighted), 0) AS shade
FROM polygons p LEFT JOIN weighted w USING (zipcode)"""

BUNDLE_PRICE_CHOROPLETH_SQL = _with(*_ALL, _POLYGONS) + """,
bundles AS (SELECT bundle, max(food_metric) AS m FROM panel GROUP BY bundle)
SELECT p.stem, p.polygon_id, b.bundle, p.zipcode, coalesce(x.food_metric, 0.0) AS value,
       coalesce(x.food_metric, 0.0) / NULLIF(b.m, 0) AS shade
FROM polygons p CROSS JOIN bundles b
LEFT JOIN panel x ON x.zipcode = p.zipcode AND x.bundle = b.bundle"""

_INSIDE = (
    "(len(list_filter(range(1, len({r}) + 1), lambda i: "
    "(({r}[i].lat > p.y) <> ({r}[i % len({r}) + 1].lat > p.y)) AND "
    "p.x < ({r}[i % len({r}) + 1].lon - {r}[i].lon) * (p.y - {r}[i].lat) "
    "/ ({r}[i % len({r}) + 1].lat - {r}[i].lat) + {r}[i].lon)) % 2 = 1)"
)

_POLYGON_ZONES = rf"""
pts AS (
  SELECT rid,
    CASE WHEN regexp_matches(regexp_replace(loc_long, '^\s+|\s+$', '', 'g'),
                             '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(regexp_replace(loc_long, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS x,
    CASE WHEN regexp_matches(regexp_replace(loc_lat, '^\s+|\s+$', '', 'g'),
                             '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(regexp_replace(loc_lat, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS y
  FROM clean
),
lp AS (
  SELECT zipcode, outer_ring AS r, holes,
    list_min(list_transform(outer_ring, lambda q: q.lon)) AS x0,
    list_max(list_transform(outer_ring, lambda q: q.lon)) AS x1,
    list_min(list_transform(outer_ring, lambda q: q.lat)) AS y0,
    list_max(list_transform(outer_ring, lambda q: q.lat)) AS y1
  FROM polygons WHERE zipcode IN (SELECT zipcode FROM listed) AND len(outer_ring) >= 3
),
poly_hits AS (
  SELECT p.rid, min(l.zipcode) AS zipcode
  FROM pts p JOIN lp l ON p.x BETWEEN l.x0 AND l.x1 AND p.y BETWEEN l.y0 AND l.y1
  WHERE {_INSIDE.format(r='l.r')}
    AND NOT coalesce(list_bool_or(list_transform(l.holes, lambda h: {_INSIDE.format(r='h')})), false)
  GROUP BY p.rid
)"""

POLYGON_ZONE_ASSIGNMENT_SQL = _with(_LISTED, _CLEAN, _POLYGONS, _POLYGON_ZONES) + """
SELECT c.observation_id, c.loc_lat, c.loc_long, h.zipcode
FROM clean c LEFT JOIN poly_hits h ON h.rid = c.rid"""

POLYGON_VS_CELL_SQL = _with(_LISTED, _CELLS, _CLEAN, _ZONED, _POLYGONS, _POLYGON_ZONES) + """,
both_rules AS (
  SELECT a.zipcode AS cell_zip, h.zipcode AS poly_zip
  FROM assigned a LEFT JOIN poly_hits h ON h.rid = a.rid
)
SELECT l.zipcode,
  (SELECT count(*) FROM both_rules b WHERE b.cell_zip = l.zipcode) AS n_cell,
  (SELECT count(*) FROM both_rules b WHERE b.poly_zip = l.zipcode) AS n_polygon,
  (SELECT count(*) FROM both_rules b WHERE b.cell_zip = l.zipcode AND b.poly_zip = l.zipcode) AS n_both
FROM listed l"""

_ZONED_BY_POLYGON = r"""
assigned AS (SELECT c.*, h.zipcode FROM clean c LEFT JOIN poly_hits h ON h.rid = c.rid),
zoned AS (SELECT * FROM assigned WHERE zipcode IS NOT NULL)"""

POLYGON_BUNDLE_CORRELATION_SQL = _with(
    _LISTED, _CLEAN, _POLYGONS, _POLYGON_ZONES, _ZONED_BY_POLYGON, _INDEXED, _INCOME, _PANEL
) + f"""
SELECT bundle, regr_count(food_metric, weighted_agi) AS n_zones,
       {_pearson('weighted_agi', 'food_metric')} AS r
FROM panel GROUP BY bundle"""

PANEL_BY_BUNDLE_SQL = _PANEL_ALL + """
SELECT bundle, CAST(count(*) AS INTEGER) AS n_points,
       list({'zipcode': zipcode, 'weighted_agi': weighted_agi, 'food_metric': food_metric}
            ORDER BY zipcode) AS points
FROM panel GROUP BY bundle"""

ZONE_VALUE_EXPORT_SQL = _PANEL_ALL + """
SELECT zipcode, weighted_agi AS value FROM panel WHERE bundle = 'vegetables'"""

ZONE_PRICE_TREND_SQL = _with(*_IDX) + f""",
monthly AS (
  SELECT {_MONTH.format(c='observed_at')} AS month, zipcode, bundle, avg(price_index) AS food_metric
  FROM indexed GROUP BY 1, 2, 3
),
pts AS (
  SELECT *, CAST(date_diff('month', DATE '2015-01-01', month) AS DOUBLE) AS t
  FROM monthly WHERE food_metric IS NOT NULL
)
SELECT zipcode, bundle, regr_count(food_metric, t) AS n_months,
  CASE WHEN regr_count(food_metric, t) >= 2 AND regr_sxx(food_metric, t) > 0
       THEN regr_slope(food_metric, t) END AS slope_per_month,
  min(month) AS first_month, max(month) AS last_month
FROM pts GROUP BY zipcode, bundle"""

WEIGHTED_CORRELATION_SQL = _PANEL_ALL + """,
wl AS (
  SELECT l.bundle, l.zipcode, CAST(l.n_rows AS DOUBLE) AS w, w2.weighted_agi AS x, l.food_metric AS y
  FROM level l JOIN weighted w2 USING (zipcode)
),
used AS (SELECT * FROM wl WHERE x IS NOT NULL AND y IS NOT NULL AND w > 0),
wmeans AS (SELECT bundle, sum(w * x) / sum(w) AS mx, sum(w * y) / sum(w) AS my FROM used GROUP BY bundle),
mom AS (
  SELECT u.bundle, count(*) AS n, sum(w) AS tw, sum(w * (x - mx) * (x - mx)) AS sxx,
         sum(w * (y - my) * (y - my)) AS syy, sum(w * (x - mx) * (y - my)) AS sxy
  FROM used u JOIN wmeans USING (bundle) GROUP BY u.bundle
)
SELECT b.bundle, coalesce(m.n, 0) AS n_zones, coalesce(m.tw, 0.0) AS weight,
  CASE WHEN m.n >= 2 AND m.sxx > 0 AND m.syy > 0
       THEN greatest(-1.0, least(1.0, m.sxy / sqrt(m.sxx * m.syy))) END AS r
FROM (SELECT DISTINCT bundle FROM wl) b LEFT JOIN mom m USING (bundle)"""

STORE_PRICE_LEVEL_SQL = _with(*_IDX) + """
SELECT zipcode, bundle, place_name, count(*) AS n_rows, avg(price_index) AS food_metric
FROM indexed GROUP BY zipcode, bundle, place_name"""

HEAVY_HITTERS_SQL = """
SELECT spec_uuid, count(*) AS approx_rows FROM price_observations
WHERE spec_uuid IS NOT NULL GROUP BY spec_uuid
HAVING count(*) > 0.01 * (SELECT count(*) FROM price_observations)"""

COMMUNITY_CORRELATION_SQL = _PANEL_ALL + f""",
communities AS (
  SELECT regexp_replace(zipcode, '^\\s+|\\s+$', '', 'g') AS zipcode,
         min(lower(regexp_replace(community, '^\\s+|\\s+$', '', 'g'))) AS community
  FROM study_zones
  WHERE regexp_replace(zipcode, '^\\s+|\\s+$', '', 'g') <> '' AND community IS NOT NULL
    AND regexp_replace(community, '^\\s+|\\s+$', '', 'g') <> ''
  GROUP BY 1
),
cp AS (SELECT p.*, c.community FROM panel p JOIN communities c USING (zipcode))
SELECT community, bundle, regr_count(food_metric, weighted_agi) AS n_zones,
       {_pearson('weighted_agi', 'food_metric')} AS r
FROM cp GROUP BY community, bundle"""

STORE_TYPE_LEVEL_SQL = _with(*_IDX) + r"""
, named AS (
  SELECT *, CASE WHEN trim(regexp_replace(coalesce(place_name, ''), '\s+', ' ', 'g')) = '' THEN 'unknown'
    ELSE coalesce(nullif(regexp_extract(' ' || regexp_replace(lower(place_name), '\s+', ' ', 'g') || ' ',
      '^.*[^\p{L}\p{N}](market|grocery|foods|mart|superstore|farm stand|deli|carniceria|co-op)[^\p{L}\p{N}]', 1), ''), 'other') END AS store_type
  FROM indexed
),
counted AS (
  SELECT zipcode, bundle, store_type, count(*) AS n_rows, avg(price_index) AS food_metric
  FROM named GROUP BY zipcode, bundle, store_type
)
SELECT zipcode, bundle, store_type, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY zipcode, bundle) AS row_share, food_metric
FROM counted"""

PRICE_INFLATION_SQL = _with(*_IDX) + f"""
, items AS (
  SELECT bundle, {_MONTH.format(c='observed_at')} AS month, spec_uuid, normalized_size_units, avg(ln(price)) AS lp
  FROM indexed WHERE price > 0 GROUP BY ALL
),
months AS (
  SELECT a.bundle, a.month, count(*) AS n_items, count(b.lp) AS n_matched, avg(a.lp - b.lp) AS change
  FROM items a LEFT JOIN items b ON a.bundle = b.bundle AND a.spec_uuid = b.spec_uuid
   AND a.normalized_size_units = b.normalized_size_units AND b.month = a.month - INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT bundle, month, n_items, n_matched, exp(change) AS price_ratio,
  CASE WHEN count(*) FILTER (WHERE change IS NULL) OVER w = 1 THEN 100 * exp(coalesce(sum(change) OVER w, 0)) END AS index_level
FROM months WINDOW w AS (PARTITION BY bundle ORDER BY month)"""

INCOME_ELASTICITY_SQL = _with(*_ALL) + f"""
, data AS (
  SELECT bundle, zipcode, spec_uuid, normalized_size_units, {_MONTH.format(c='observed_at')} AS month, ln(weighted_agi) AS x, ln(price) AS y
  FROM indexed JOIN weighted USING (zipcode) WHERE price > 0 AND weighted_agi > 0
),
centred AS (
  SELECT bundle, zipcode, CASE WHEN max(x) OVER g > min(x) OVER g THEN x - avg(x) OVER g ELSE 0 END AS x, y - avg(y) OVER g AS y
  FROM data WINDOW g AS (PARTITION BY bundle, spec_uuid, normalized_size_units, month)
),
slopes AS (SELECT bundle, count(*) AS n_rows, sum(x * y) / nullif(sum(x * x), 0) AS b, sum(x * x) AS xx FROM centred GROUP BY bundle),
zips AS (SELECT bundle, zipcode, sum(x * (y - b * x)) AS s FROM centred JOIN slopes USING (bundle) GROUP BY ALL)
SELECT bundle, any_value(n_rows) AS n_rows, count(*) AS n_zones,
  CASE WHEN abs(any_value(b)) < 1e-9 THEN 0 ELSE any_value(b) END AS elasticity,
  CASE WHEN sqrt(sum(s * s)) / any_value(xx) < 1e-9 THEN 0 ELSE sqrt(sum(s * s)) / nullif(any_value(xx), 0) END AS std_error
FROM zips JOIN slopes USING (bundle) GROUP BY bundle"""

SPATIAL_AUTOCORRELATION_SQL = _with(*_IDX) + """
, pairs AS (
  SELECT a.zipcode, b.zipcode AS other FROM zone_centroids a JOIN zone_centroids b ON a.zipcode <> b.zipcode
   AND 6371 * acos(least(1, sin(radians(a.latitude)) * sin(radians(b.latitude))
     + cos(radians(a.latitude)) * cos(radians(b.latitude)) * cos(radians(a.longitude - b.longitude)))) <= 5
),
d AS (SELECT bundle, zipcode, food_metric - avg(food_metric) OVER (PARTITION BY bundle) AS d FROM level WHERE food_metric IS NOT NULL),
z AS (
  SELECT d.bundle, d.zipcode, any_value(d.d) AS d, count(e.d) AS k, coalesce(sum(e.d), 0) AS s
  FROM d LEFT JOIN pairs p ON p.zipcode = d.zipcode LEFT JOIN d e ON e.zipcode = p.other AND e.bundle = d.bundle GROUP BY ALL
),
m AS (
  SELECT bundle, count(*) AS n, sum(k)::DOUBLE AS w, sum(k * k)::DOUBLE AS kk, sum(d * s) AS ds, sum(d * d) AS dd
  FROM z GROUP BY bundle
),
i AS (SELECT *, CASE WHEN dd > 1e-18 THEN n / nullif(w, 0) * ds / dd END AS moran FROM m)
SELECT bundle, n AS n_zones, CAST(w / 2 AS BIGINT) AS n_pairs, moran AS moran_i,
  CASE WHEN w < n * (n - 1) AND w > 0 THEN (moran + 1.0 / (n - 1))
    / sqrt((2.0 * n * n * w - 4.0 * n * kk + 3 * w * w) / (w * w * (n * n - 1.0)) - 1.0 / ((n - 1.0) * (n - 1.0))) END AS z_score
FROM i"""

STUDY_MAP_SQL = _with(*_ALL, _POLYGONS) + """
, bundles AS (SELECT DISTINCT bundle FROM level)
SELECT p.stem, p.polygon_id, p.zipcode, list_concat([p.outer_ring], p.holes) AS rings, coalesce(w.weighted_agi, 0) AS weighted_agi,
  (SELECT list({'bundle': b.bundle, 'food_metric': coalesce(l.food_metric, 0)} ORDER BY b.bundle)
   FROM bundles b LEFT JOIN level l ON l.bundle = b.bundle AND l.zipcode = p.zipcode) AS price_levels
FROM polygons p LEFT JOIN weighted w ON w.zipcode = p.zipcode"""
