"""DuckDB SQL that computes the expected results of the exact profiling queries."""

from itertools import combinations, permutations, product

from wardlake.queries.shared_sql import (
    LINE_RECORDS_CTE,
    PATIENT_FIELDS,
    PATIENTS_CTE,
    TEXT_FIELDS,
    as_finite,
    as_number,
    build_unpivot_sql,
    union_all,
)

_AMOUNT_COLUMNS = ["healthcare_expenses", "healthcare_coverage", "income"]
_NUMERIC_COLUMNS = [*_AMOUNT_COLUMNS, "birth_year_bucket"]
_CATEGORY_COLUMNS = [
    "marital",
    "race",
    "ethnicity",
    "gender",
    "city",
    "state",
    "county",
    "zip",
]


def _build_text_profile_sql(table: str) -> str:
    return f"""
        SELECT column_name, count(seen) AS row_count, count(seen) - count(cell) AS null_count,
               count(DISTINCT cell) AS distinct_count, count(cell) FILTER (seen = 1) AS singleton_count,
               first(cell ORDER BY seen DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
               max(seen) FILTER (cell IS NOT NULL) AS top_count,
               min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length,
               count(number) AS numeric_count, min(number) AS numeric_min, max(number) AS numeric_max,
               avg(number) AS numeric_mean
        FROM (SELECT unnest({PATIENT_FIELDS}) AS column_name)
        LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY column_name, cell) AS seen,
                          {as_number("cell")} AS number
                   FROM {build_unpivot_sql(table, PATIENT_FIELDS)}) USING (column_name)
        GROUP BY column_name"""


PATIENT_PROFILE = f"WITH {PATIENTS_CTE} {_build_text_profile_sql('patients')}"

FIRST_LINES_PROFILE = f"""
WITH {LINE_RECORDS_CTE}, first_lines AS (FROM line_records ORDER BY line_id LIMIT 5000)
SELECT column_name, row_count AS sample_rows, null_count, distinct_count, top_value, top_count
FROM ({_build_text_profile_sql("first_lines")})
"""

TOP_VALUES = f"""
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY occurrences DESC, cell))::INT AS value_no,
       cell AS column_value, occurrences, occurrences / (SELECT count(*) FROM raw_encounters) AS row_share
FROM (SELECT *, count(*) AS occurrences FROM {build_unpivot_sql("raw_encounters", TEXT_FIELDS["raw_encounters"])}
      WHERE cell IS NOT NULL GROUP BY ALL)
QUALIFY value_no <= 10
"""

_QUANTILE_EXPRS = ", ".join(
    f"quantile_cont(x, {p / 100}) AS p{p:02d}" for p in (5, 25, 50, 75, 95)
)
NUMERIC_PROFILE = union_all(
    f"""SELECT '{name}' AS column_name, count(x) AS value_count, count(*) FILTER (x = 0) AS zero_count,
               min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, {_QUANTILE_EXPRS},
               stddev_samp(x) AS std_dev,
               CASE WHEN min(x) < max(x) THEN avg(pow(deviation, 3)) / pow(var_pop(x), 1.5) END AS skew
        FROM (SELECT x, x - avg(x) OVER () AS deviation
              FROM (SELECT {as_finite(name)} AS x FROM released_patients))"""
    for name in _NUMERIC_COLUMNS
)

_FINITE_VALUES = union_all(
    f"SELECT '{name}' AS column_name, {as_finite(name)} AS x FROM released_patients"
    for name in _NUMERIC_COLUMNS
)
HISTOGRAMS = f"""
WITH numbers AS (SELECT * FROM ({_FINITE_VALUES}) WHERE x IS NOT NULL),
bins AS (SELECT column_name, min(x) AS lo, max(x) AS hi, unnest(range(10))::INT AS bin_no
         FROM numbers GROUP BY column_name)
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 10 AS lower_edge,
       lo + (bin_no + 1) * (hi - lo) / 10 AS upper_edge,
       count(*) FILTER (bin_no = CASE WHEN hi = lo THEN 0 ELSE least(floor(10 * (x - lo) / (hi - lo)), 9) END)
           AS value_count
FROM bins JOIN numbers USING (column_name) GROUP BY column_name, bin_no, lo, hi
"""

CORRELATIONS = union_all(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
               CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
        FROM (SELECT {as_finite(a)} AS x, {as_finite(b)} AS y FROM released_patients)
        WHERE x IS NOT NULL AND y IS NOT NULL"""
    for a, b in combinations(sorted([*_NUMERIC_COLUMNS, "fips"]), 2)
)

_UNCERTAINTY_COEFFICIENTS = union_all(
    f"""SELECT '{given}' AS given_column, '{target}' AS target_column, 'uncertainty' AS measure,
               count(*) AS row_count,
               (entropy([{given}]) + entropy([{target}]) - entropy([{given}, {target}]))
                   / nullif(entropy([{target}]), 0) AS strength
        FROM released_patients"""
    for given, target in permutations(_CATEGORY_COLUMNS, 2)
)
_CORRELATION_RATIOS = union_all(
    f"""SELECT '{given}', '{target}', 'correlation_ratio', count(*),
               CASE WHEN min(x) < max(x) THEN sqrt(var_pop(group_mean) / var_pop(x)) END
        FROM (SELECT x, avg(x) OVER (PARTITION BY {given}) AS group_mean
              FROM (SELECT {given}, {as_finite(target)} AS x FROM released_patients) WHERE x IS NOT NULL)"""
    for given, target in product(_CATEGORY_COLUMNS, _AMOUNT_COLUMNS)
)
ASSOCIATIONS = f"""
SELECT * REPLACE (CASE WHEN strength < 1e-7 THEN 0 ELSE strength END AS strength)
FROM ({_UNCERTAINTY_COEFFICIENTS} UNION ALL {_CORRELATION_RATIOS})
"""

_DRIFT_COLUMNS = ["marital", "race", "ethnicity", "gender", "state"]
DELIVERY_DRIFT = f"""
WITH {PATIENTS_CTE}, both_sides AS (
    SELECT column_name, cell, delivered_on, true AS delivered
    FROM {build_unpivot_sql("patient_updates", _DRIFT_COLUMNS, "delivered_on")}
    UNION ALL
    SELECT column_name, cell, unnest((SELECT list(DISTINCT delivered_on) FROM patient_updates)), false
    FROM {build_unpivot_sql("patients", _DRIFT_COLUMNS)}),
counts AS (
    SELECT delivered_on, column_name, cell, count(*) FILTER (delivered) AS here,
           count(*) FILTER (NOT delivered) AS in_base,
           sum(here) OVER (PARTITION BY delivered_on, column_name) AS all_here
    FROM both_sides GROUP BY 1, 2, 3)
SELECT delivered_on, column_name, sum(here)::BIGINT AS delivery_rows,
       coalesce(sum(here) FILTER (cell IS NULL), 0) / sum(here) AS null_share,
       sum(abs(here / all_here - in_base / (SELECT nullif(count(*), 0) FROM patients))) / 2 AS distance,
       count(cell) FILTER (in_base = 0) AS new_values
FROM counts GROUP BY 1, 2
"""

FINANCES_BY_COHORT = f"""
SELECT state, birth_year_bucket, count(*) AS patient_rows,
       sum({as_finite("healthcare_expenses")}) AS total_expenses,
       sum({as_finite("healthcare_coverage")}) AS total_coverage,
       quantile_cont(income::DOUBLE, 0.5) AS median_income,
       total_coverage / nullif(total_coverage + total_expenses, 0) AS covered_share
FROM released_patients GROUP BY 1, 2
"""
