"""Reference SQL (DuckDB) stating the phone-preparation results over the raw tables.

Each constant is a complete query over the tables ``phone_specs``,
``phone_catalog`` and ``price_bands``; quantiles use ``quantile_cont``, the
same linear interpolation as the Spark jobs.
"""

from millrace.sources.tables import PHONE_MEASUREMENTS, PHONE_SPEC_COLUMNS

_FLOATS = set(PHONE_MEASUREMENTS)
_RENAMES = {"blue": "bluetooth", "fc": "fc_megapixel", "pc": "pc_megapixel", "m_dep": "m_depth"}


def _nan_free(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in _FLOATS else c


_PRESENT_SPECS = "SELECT " + ", ".join(f"{_nan_free(c)} AS {c}" for c in PHONE_SPEC_COLUMNS) + " FROM phone_specs"
_ALL_BUT_ROW = ", ".join(c for c in PHONE_SPEC_COLUMNS if c != "row_no")
_FIRST_ROWS = f"SELECT min(row_no) FROM ({_PRESENT_SPECS}) GROUP BY {_ALL_BUT_ROW}"

DROP_DUPLICATES_SQL = f"SELECT * FROM phone_specs WHERE row_no IN ({_FIRST_ROWS})"

FLAG_DUPLICATES_SQL = f"SELECT row_no, row_no NOT IN ({_FIRST_ROWS}) AS is_duplicate FROM phone_specs"

FILL_CONSTANT_SQL = "SELECT row_no, coalesce(CASE WHEN isnan(fc) THEN NULL ELSE fc END, 0.0) AS fc FROM phone_specs"

FILL_BACKWARD_SQL = f"""
SELECT row_no, coalesce(ram, first_value(ram IGNORE NULLS) OVER
       (ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS ram
FROM ({_PRESENT_SPECS})
"""

FILL_FORWARD_SQL = f"""
SELECT row_no, coalesce(ram, last_value(ram IGNORE NULLS) OVER
       (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS ram
FROM ({_PRESENT_SPECS})
"""

FILL_MEDIAN_SQL = f"""
WITH p AS ({_PRESENT_SPECS})
SELECT row_no, coalesce(mobile_wt, (SELECT quantile_cont(mobile_wt, 0.5) FROM p)) AS mobile_wt FROM p
"""

FILL_MEAN_SQL = f"""
WITH p AS ({_PRESENT_SPECS})
SELECT row_no, coalesce(mobile_wt, (SELECT avg(mobile_wt) FROM p)) AS mobile_wt FROM p
"""

_ALL_NOT_NULL = " AND ".join(f"p.{c} IS NOT NULL" for c in PHONE_SPEC_COLUMNS)

DROP_NULL_ROWS_SQL = f"SELECT s.* FROM phone_specs s JOIN ({_PRESENT_SPECS}) p ON s.row_no = p.row_no WHERE {_ALL_NOT_NULL}"

FILTER_NULL_ROWS_SQL = f"SELECT s.* FROM phone_specs s JOIN ({_PRESENT_SPECS}) p ON s.row_no = p.row_no WHERE p.ram IS NULL"

STANDARDIZE_SQL = (
    f"WITH p AS ({_PRESENT_SPECS}), s AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in PHONE_MEASUREMENTS)
    + " FROM p) SELECT row_no, "
    + ", ".join(f"CASE WHEN s_{c} = 0 THEN ({c} - {c}) ELSE ({c} - m_{c}) / s_{c} END AS {c}"
                for c in PHONE_MEASUREMENTS)
    + " FROM p, s"
)


def _fences(source: str, columns: list[str]) -> str:
    parts = ", ".join(
        f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in columns)
    return f"SELECT {parts} FROM {source}"


def _outside(columns: list[str], table: str) -> str:
    return " OR ".join(
        f"coalesce({table}.{c} < q1_{c} - 1.5 * (q3_{c} - q1_{c}) OR {table}.{c} > q3_{c} + 1.5 * (q3_{c} - q1_{c}), false)"
        for c in columns)


IQR_OUTLIER_FILTER_SQL = f"""
WITH p AS ({_PRESENT_SPECS}), f AS ({_fences('p', PHONE_MEASUREMENTS)})
SELECT s.* FROM phone_specs s JOIN p ON s.row_no = p.row_no, f
WHERE NOT ({_outside(PHONE_MEASUREMENTS, 'p')})
"""

HEAD_ROWS_SQL = "SELECT * FROM phone_specs ORDER BY row_no LIMIT 5"

PROFILE_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in _FLOATS else "") + ") AS null_count FROM phone_specs"
    for c in PHONE_SPEC_COLUMNS)

COUNT_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_nan_free(c)}) + "
    f"CAST(count(*) FILTER (WHERE {_nan_free(c)} IS NULL) > 0 AS BIGINT) AS n_unique FROM phone_specs"
    for c in PHONE_SPEC_COLUMNS)

_TYPE_NAMES = {"row_no": "bigint", "id": "bigint", "phone_id": "bigint"}

PROFILE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"'{_TYPE_NAMES.get(c, 'double' if c in _FLOATS else 'int')}' AS data_type, "
    f"count(*) FILTER (WHERE {_nan_free(c)} IS NOT NULL) AS non_null, count(*) AS row_count, "
    f"{len(PHONE_SPEC_COLUMNS)} AS column_count FROM phone_specs"
    for i, c in enumerate(PHONE_SPEC_COLUMNS))

QUANTILES_IQR_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr "
    f"FROM ({_PRESENT_SPECS})"
    for c in PHONE_MEASUREMENTS)

PROFILE_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max "
    f"FROM (SELECT CAST({_nan_free(c)} AS DOUBLE) AS {c} FROM phone_specs)"
    for c in PHONE_SPEC_COLUMNS if c != "row_no")

BOXPLOT_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, q1, median, q3, q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence,
        (SELECT min({c}) FROM p WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
        (SELECT max({c}) FROM p WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
        (SELECT count(*) FROM p WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outlier_count
      FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
                   quantile_cont({c}, 0.75) AS q3 FROM p)"""
    for c in PHONE_MEASUREMENTS)
BOXPLOT_STATS_SQL = f"WITH p AS ({_PRESENT_SPECS}) " + BOXPLOT_STATS_SQL

PHONE_PRICE_BANDS_SQL = """
SELECT s.row_no, s.price_range, b.min_price, b.max_price
FROM phone_specs s JOIN price_bands b ON s.price_range = b.range_id
"""

_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_NUMBER = ("CASE WHEN regexp_matches({x}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
           "THEN CAST({x} AS DOUBLE) END")


def _number_of(x: str) -> str:
    return _NUMBER.format(x=_STRIP.format(x=x))


_DIM = "string_split(split_part(body_dimensions, 'mm', 1), ' x ')"

BODY_DIMENSIONS_SQL = f"""
SELECT row_no, {_number_of(_DIM + '[1]')} AS height, {_number_of(_DIM + '[2]')} AS width,
       {_number_of(_DIM + '[3]')} AS depth
FROM phone_catalog
"""

_VARIANTS = """
WITH v AS (
  SELECT *, (body_weight LIKE '%/%' OR body_weight LIKE '%,%') AS is_split,
         CASE WHEN body_weight LIKE '%/%' OR body_weight LIKE '%,%'
              THEN string_split(replace(replace(body_weight, ',', '/'), '/ ', '//'), '//')
              ELSE [body_weight] END AS parts
  FROM phone_catalog WHERE {where}),
e AS (SELECT *, unnest(range(len(parts))) AS i FROM v),
t AS (SELECT *, parts[i + 1] AS vt FROM e)
"""

_LABEL = ("CASE WHEN is_split AND vt LIKE '%g%' THEN substr(split_part("
          + _STRIP.format(x="split_part(vt, 'g', 2)") + ", ')', 1), 2) END")

WEIGHT_VARIANTS_SQL = _VARIANTS.format(where="body_weight IS NOT NULL") + f"""
SELECT row_no, CAST(i AS INT) AS variant, {_number_of("split_part(vt, 'g', 1)")} AS weight,
       coalesce({_LABEL}, 'Standard') AS config
FROM t
"""

PHONE_CATALOG_CLEAN_SQL = _VARIANTS.format(
    where="length(body_weight) > 10 AND length(display_resolution) > 20") + f"""
SELECT row_no, CAST(i AS INT) AS variant, id, brand, phone, body_dimensions, body_weight, display_resolution,
       coalesce({_LABEL}, 'Standard') AS config, {_number_of("split_part(vt, 'g', 1)")} AS weight,
       {_number_of(_DIM + '[1]')} AS height, {_number_of(_DIM + '[2]')} AS width,
       {_number_of(_DIM + '[3]')} AS depth
FROM t
"""

_CLEAN_COLS = [_RENAMES.get(c, c) for c in PHONE_SPEC_COLUMNS]
_CLEAN_MEAS = [_RENAMES.get(c, c) for c in PHONE_MEASUREMENTS]
_CLEAN_ORDER = [
    "row_no", "id", "phone_id", "bluetooth", "dual_sim", "four_g", "three_g", "touch_screen", "wifi",
    "price_range", "battery_power", "clock_speed", "fc_megapixel", "int_memory", "m_depth", "mobile_wt",
    "n_cores", "pc_megapixel", "px_height", "px_width", "ram", "sc_h", "sc_w", "talk_time",
]

_SPECS_CLEAN_CHAIN = (
    "WITH r AS (SELECT " + ", ".join(f"{_nan_free(c)} AS {_RENAMES.get(c, c)}" for c in PHONE_SPEC_COLUMNS)
    + " FROM phone_specs),\n"
    + "d AS (SELECT * FROM r WHERE row_no IN (SELECT min(row_no) FROM r GROUP BY "
    + ", ".join(c for c in _CLEAN_COLS if c != "row_no") + ")),\n"
    + "f1 AS (SELECT * REPLACE (coalesce(fc_megapixel, 0.0) AS fc_megapixel) FROM d),\n"
    + "f2 AS (SELECT * REPLACE (coalesce(ram, first_value(ram IGNORE NULLS) OVER "
    + "(ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS ram) FROM f1),\n"
    + "f3 AS (SELECT * REPLACE (coalesce(mobile_wt, (SELECT quantile_cont(mobile_wt, 0.5) FROM f2)) AS mobile_wt) FROM f2),\n"
    + "f4 AS (SELECT * FROM f3 WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _CLEAN_COLS) + "),\n"
    + f"fe AS ({_fences('f4', _CLEAN_MEAS)}),\n"
    + "sc AS (SELECT " + ", ".join(f"f4.{c}" for c in _CLEAN_ORDER) + " FROM f4, fe WHERE NOT ("
    + _outside(_CLEAN_MEAS, "f4") + "))\n"
)

PHONE_SPECS_CLEAN_SQL = _SPECS_CLEAN_CHAIN + "SELECT * FROM sc"

_CATALOG_CLEAN_AS_CTE = PHONE_CATALOG_CLEAN_SQL.strip()

PHONE_DATASET_SQL = (
    _SPECS_CLEAN_CHAIN
    + f", cc AS (SELECT * FROM ({_CATALOG_CLEAN_AS_CTE}))\n"
    + "SELECT sc.*, cc.variant, cc.id AS catalog_id, cc.brand, cc.phone, cc.body_dimensions, cc.body_weight, "
    + "cc.display_resolution, cc.config, cc.weight, cc.height, cc.width, cc.depth, b.min_price, b.max_price "
    + "FROM sc JOIN cc ON sc.row_no = cc.row_no JOIN price_bands b ON sc.price_range = b.range_id"
)

PHONE_DATASET_BY_ID_SQL = (
    _SPECS_CLEAN_CHAIN
    + f", cc AS (SELECT * FROM ({_CATALOG_CLEAN_AS_CTE}))\n"
    + "SELECT sc.*, cc.row_no AS catalog_row_no, cc.variant, cc.id AS catalog_id, cc.brand, cc.phone, "
    + "cc.body_dimensions, cc.body_weight, cc.display_resolution, cc.config, cc.weight, cc.height, cc.width, "
    + "cc.depth, b.min_price, b.max_price "
    + "FROM sc JOIN cc ON sc.phone_id = cc.id JOIN price_bands b ON sc.price_range = b.range_id"
)
