"""Reference SQL (DuckDB dialect) stating what the panel jobs return.

Each entry is a complete query over the input tables registered as views
under their own names (``confirmed_wide``, ``deaths_wide``, ``covariates``,
``case_feed``). The tests run the Spark job and its reference query over the
same tables and compare the rows. The queries share one chain of common
table expressions: the country-day panel, then the features, then the
risk labels, written as plainly as possible rather than for speed.
"""

from __future__ import annotations

# Wide tables to long rows, summed per country and day; the day columns
# are named d_YYYY_MM_DD.
PANEL_CTES = """
conf_long AS (
  SELECT country_region, strptime(substr(day, 3), '%Y_%m_%d')::DATE AS date, value
  FROM confirmed_wide UNPIVOT INCLUDE NULLS (value FOR day IN (COLUMNS('^d_')))
),
deaths_long AS (
  SELECT country_region, strptime(substr(day, 3), '%Y_%m_%d')::DATE AS date, value
  FROM deaths_wide UNPIVOT INCLUDE NULLS (value FOR day IN (COLUMNS('^d_')))
),
conf AS (
  SELECT country_region AS entity, date, coalesce(sum(value), 0)::BIGINT AS confirmed
  FROM conf_long WHERE country_region IS NOT NULL GROUP BY 1, 2
),
dths AS (
  SELECT country_region AS entity, date, coalesce(sum(value), 0)::BIGINT AS deaths
  FROM deaths_long WHERE country_region IS NOT NULL GROUP BY 1, 2
),
cov AS (
  SELECT DISTINCT location, date,
    CASE WHEN isnan(stringency_index) THEN NULL ELSE stringency_index END AS stringency_index,
    CASE WHEN isnan(people_fully_vaccinated_per_hundred) THEN NULL
         ELSE people_fully_vaccinated_per_hundred END AS people_fully_vaccinated_per_hundred,
    CASE WHEN isnan(new_tests_smoothed_per_thousand) THEN NULL
         ELSE new_tests_smoothed_per_thousand END AS new_tests_smoothed_per_thousand,
    CASE WHEN isnan(reproduction_rate) THEN NULL ELSE reproduction_rate END AS reproduction_rate,
    CASE WHEN isnan(population) THEN NULL ELSE population END AS population,
    CASE WHEN isnan(population_density) THEN NULL ELSE population_density END AS population_density,
    CASE WHEN isnan(median_age) THEN NULL ELSE median_age END AS median_age,
    CASE WHEN isnan(aged_65_older) THEN NULL ELSE aged_65_older END AS aged_65_older,
    CASE WHEN isnan(gdp_per_capita) THEN NULL ELSE gdp_per_capita END AS gdp_per_capita,
    CASE WHEN isnan(hospital_beds_per_thousand) THEN NULL
         ELSE hospital_beds_per_thousand END AS hospital_beds_per_thousand,
    CASE WHEN isnan(human_development_index) THEN NULL
         ELSE human_development_index END AS human_development_index
  FROM covariates
),
dyn AS (
  SELECT DISTINCT location, date, stringency_index, people_fully_vaccinated_per_hundred,
    new_tests_smoothed_per_thousand, reproduction_rate
  FROM cov
),
stat AS (
  SELECT location,
    arg_max(population, date) FILTER (WHERE population IS NOT NULL) AS population,
    arg_max(population_density, date) FILTER (WHERE population_density IS NOT NULL) AS population_density,
    arg_max(median_age, date) FILTER (WHERE median_age IS NOT NULL) AS median_age,
    arg_max(aged_65_older, date) FILTER (WHERE aged_65_older IS NOT NULL) AS aged_65_older,
    arg_max(gdp_per_capita, date) FILTER (WHERE gdp_per_capita IS NOT NULL) AS gdp_per_capita,
    arg_max(hospital_beds_per_thousand, date) FILTER (WHERE hospital_beds_per_thousand IS NOT NULL)
      AS hospital_beds_per_thousand,
    arg_max(human_development_index, date) FILTER (WHERE human_development_index IS NOT NULL)
      AS human_development_index
  FROM cov GROUP BY location
),
cases_deaths AS (
  SELECT c.entity, c.date, c.confirmed, d.deaths
  FROM conf c LEFT JOIN dths d ON d.entity = c.entity AND d.date = c.date
),
joined_dyn AS (
  SELECT b.*, y.stringency_index, y.people_fully_vaccinated_per_hundred,
    y.new_tests_smoothed_per_thousand, y.reproduction_rate
  FROM cases_deaths b LEFT JOIN dyn y ON y.location = b.entity AND y.date = b.date
),
filled AS (
  SELECT entity, date, confirmed, deaths,
    coalesce(last_value(stringency_index IGNORE NULLS) OVER w, 0) AS stringency_index,
    coalesce(last_value(people_fully_vaccinated_per_hundred IGNORE NULLS) OVER w, 0)
      AS people_fully_vaccinated_per_hundred,
    coalesce(last_value(new_tests_smoothed_per_thousand IGNORE NULLS) OVER w, 0)
      AS new_tests_smoothed_per_thousand,
    coalesce(last_value(reproduction_rate IGNORE NULLS) OVER w, 0) AS reproduction_rate
  FROM joined_dyn
  WINDOW w AS (PARTITION BY entity ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
joined_stat AS (
  SELECT f.*, s.population, s.population_density, s.median_age, s.aged_65_older,
    s.gdp_per_capita, s.hospital_beds_per_thousand, s.human_development_index
  FROM filled f LEFT JOIN stat s ON s.location = f.entity
),
medians AS (
  SELECT median(population) AS population, median(population_density) AS population_density,
    median(median_age) AS median_age, median(aged_65_older) AS aged_65_older,
    median(gdp_per_capita) AS gdp_per_capita,
    median(hospital_beds_per_thousand) AS hospital_beds_per_thousand,
    median(human_development_index) AS human_development_index
  FROM joined_stat
),
panel AS (
  SELECT j.entity, j.date, j.confirmed, j.deaths, j.stringency_index,
    j.people_fully_vaccinated_per_hundred, j.new_tests_smoothed_per_thousand, j.reproduction_rate,
    coalesce(j.population, m.population) AS population,
    coalesce(j.population_density, m.population_density) AS population_density,
    coalesce(j.median_age, m.median_age) AS median_age,
    coalesce(j.aged_65_older, m.aged_65_older) AS aged_65_older,
    coalesce(j.gdp_per_capita, m.gdp_per_capita) AS gdp_per_capita,
    coalesce(j.hospital_beds_per_thousand, m.hospital_beds_per_thousand) AS hospital_beds_per_thousand,
    coalesce(j.human_development_index, m.human_development_index) AS human_development_index
  FROM joined_stat j CROSS JOIN medians m
)"""

PANEL_COLUMNS_SQL = """entity, date, confirmed, deaths, stringency_index,
  people_fully_vaccinated_per_hundred, new_tests_smoothed_per_thousand, reproduction_rate,
  population, population_density, median_age, aged_65_older, gdp_per_capita,
  hospital_beds_per_thousand, human_development_index"""

FEATURE_COLUMNS_SQL = """new_cases, new_deaths, cases_7d_avg, deaths_7d_avg, cases_lag_1d,
  cases_lag_3d, cases_lag_7d, cases_lag_14d, growth_rate_7d, doubling_time, cfr, rt_proxy,
  day_of_week, month, target_7d, target_14d"""

# Indicators on the untrimmed panel, then the trimmed feature panel and labels.
FEATURE_CTES = PANEL_CTES + """,
diffs AS (
  SELECT p.*, lag(confirmed) OVER w AS prev_confirmed,
    confirmed - lag(confirmed) OVER w AS d_cases, deaths - lag(deaths) OVER w AS d_deaths
  FROM panel p WINDOW w AS (PARTITION BY entity ORDER BY date)
),
incs AS (
  SELECT d.*, CASE WHEN d_cases < 0 THEN 0 ELSE d_cases END AS new_cases,
    CASE WHEN d_deaths < 0 THEN 0 ELSE d_deaths END AS new_deaths
  FROM diffs d
),
avgs AS (
  SELECT i.*,
    avg(new_cases) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS cases_7d_avg,
    avg(new_deaths) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS deaths_7d_avg,
    lag(new_cases, 1) OVER w AS cases_lag_1d, lag(new_cases, 3) OVER w AS cases_lag_3d,
    lag(new_cases, 7) OVER w AS cases_lag_7d, lag(new_cases, 14) OVER w AS cases_lag_14d,
    lead(confirmed, 7) OVER w AS target_7d, lead(confirmed, 14) OVER w AS target_14d
  FROM incs i WINDOW w AS (PARTITION BY entity ORDER BY date)
),
growth AS (
  SELECT a.*, lag(cases_7d_avg, 7) OVER w AS prev7,
    CASE WHEN prev_confirmed IS NULL THEN NULL
         WHEN prev_confirmed = 0 THEN CASE WHEN confirmed > 0 THEN 2.0 END
         ELSE least(greatest(confirmed / prev_confirmed - 1, 0.0), 2.0) END AS g
  FROM avgs a WINDOW w AS (PARTITION BY entity ORDER BY date)
),
features_all AS (
  SELECT """ + PANEL_COLUMNS_SQL + """,
    new_cases, new_deaths, cases_7d_avg, deaths_7d_avg, cases_lag_1d, cases_lag_3d,
    cases_lag_7d, cases_lag_14d,
    CASE WHEN cases_7d_avg IS NULL OR prev7 IS NULL THEN NULL
         ELSE least(greatest((cases_7d_avg - prev7) / (prev7 + 1), -1.0), 10.0) END AS growth_rate_7d,
    CASE WHEN g > 0 THEN least(greatest(ln(2) / ln(1 + g), 1.0), 365.0) END AS doubling_time,
    CASE WHEN deaths IS NULL THEN NULL
         ELSE least(greatest(deaths / (confirmed + 1), 0.0), 0.3) END AS cfr,
    CASE WHEN cases_7d_avg IS NULL OR prev7 IS NULL THEN NULL
         ELSE least(greatest(cases_7d_avg / (prev7 + 1), 0.0), 5.0) END AS rt_proxy,
    (isodow(date) - 1)::INTEGER AS day_of_week, month(date)::INTEGER AS month,
    target_7d, target_14d
  FROM growth
),
features AS (
  SELECT * FROM features_all WHERE cases_lag_14d IS NOT NULL AND target_7d IS NOT NULL
),
points AS (
  SELECT f.*,
    ((CASE WHEN rt_proxy > 1 THEN 1 ELSE 0 END) + (CASE WHEN rt_proxy > 1.5 THEN 1 ELSE 0 END)
     + (CASE WHEN rt_proxy > 2 THEN 1 ELSE 0 END)
     + (CASE WHEN growth_rate_7d > 0.05 THEN 1 ELSE 0 END)
     + (CASE WHEN growth_rate_7d > 0.2 THEN 1 ELSE 0 END)
     + (CASE WHEN growth_rate_7d > 0.5 THEN 1 ELSE 0 END)
     + (CASE WHEN population IS NOT NULL
              AND cases_7d_avg / greatest(population, 1.0) * 1e6 > 20 THEN 1 ELSE 0 END)
     + (CASE WHEN population IS NOT NULL
              AND cases_7d_avg / greatest(population, 1.0) * 1e6 > 100 THEN 1 ELSE 0 END)
     + (CASE WHEN population IS NOT NULL
              AND cases_7d_avg / greatest(population, 1.0) * 1e6 > 500 THEN 1 ELSE 0 END)
    )::INTEGER AS risk_points
  FROM features f
),
labelled AS (
  SELECT p.*,
    (CASE WHEN risk_points <= 1 THEN 0 WHEN risk_points <= 4 THEN 1
          WHEN risk_points <= 6 THEN 2 ELSE 3 END)::INTEGER AS risk_label,
    CASE WHEN risk_points <= 1 THEN 'Low' WHEN risk_points <= 4 THEN 'Medium'
         WHEN risk_points <= 6 THEN 'High' ELSE 'Critical' END AS risk_label_text
  FROM points p
),
latest AS (
  SELECT * FROM labelled QUALIFY row_number() OVER (PARTITION BY entity ORDER BY date DESC) = 1
),
last_known AS (
  SELECT entity,
    arg_max(confirmed, date) FILTER (WHERE confirmed IS NOT NULL) AS confirmed,
    arg_max(deaths, date) FILTER (WHERE deaths IS NOT NULL) AS deaths,
    arg_max(cases_7d_avg, date) FILTER (WHERE cases_7d_avg IS NOT NULL) AS cases_7d_avg,
    arg_max(cfr, date) FILTER (WHERE cfr IS NOT NULL) AS cfr,
    arg_max(rt_proxy, date) FILTER (WHERE rt_proxy IS NOT NULL) AS rt_proxy,
    arg_max(growth_rate_7d, date) FILTER (WHERE growth_rate_7d IS NOT NULL) AS growth_rate_7d,
    arg_max(population, date) FILTER (WHERE population IS NOT NULL) AS population
  FROM features GROUP BY entity
),
profile_raw AS (
  SELECT entity, max(growth_rate_7d) AS peak_growth_rate, avg(rt_proxy) AS avg_rt,
    max(cases_7d_avg) AS max_cases_7d_avg, max(confirmed)::BIGINT AS total_confirmed,
    avg(stringency_index) AS avg_stringency,
    avg(people_fully_vaccinated_per_hundred) AS avg_vaccination,
    arg_max(population_density, date) FILTER (WHERE population_density IS NOT NULL)
      AS population_density,
    arg_max(median_age, date) FILTER (WHERE median_age IS NOT NULL) AS median_age,
    arg_max(population, date) FILTER (WHERE population IS NOT NULL) AS population
  FROM features GROUP BY entity
),
profiles AS (
  SELECT *,
    least(greatest(total_confirmed / (population + 1) * 1e6, 0.0), 1e6) AS cases_per_million,
    least(greatest(max_cases_7d_avg / (population + 1) * 1e6, 0.0), 1e5) AS peak_cases_per_million
  FROM profile_raw
  WHERE peak_growth_rate IS NOT NULL AND avg_rt IS NOT NULL AND max_cases_7d_avg IS NOT NULL
    AND total_confirmed IS NOT NULL AND avg_stringency IS NOT NULL AND avg_vaccination IS NOT NULL
    AND population_density IS NOT NULL AND median_age IS NOT NULL AND population IS NOT NULL
),
model_rows AS (
  SELECT l.*,
    (confirmed IS NOT NULL AND new_cases IS NOT NULL AND cases_7d_avg IS NOT NULL
     AND cases_lag_1d IS NOT NULL AND cases_lag_3d IS NOT NULL AND cases_lag_7d IS NOT NULL
     AND cases_lag_14d IS NOT NULL AND growth_rate_7d IS NOT NULL AND doubling_time IS NOT NULL
     AND rt_proxy IS NOT NULL AND cfr IS NOT NULL AND day_of_week IS NOT NULL AND month IS NOT NULL
     AND stringency_index IS NOT NULL AND people_fully_vaccinated_per_hundred IS NOT NULL
     AND new_tests_smoothed_per_thousand IS NOT NULL AND population_density IS NOT NULL
     AND median_age IS NOT NULL AND aged_65_older IS NOT NULL
     AND hospital_beds_per_thousand IS NOT NULL AND gdp_per_capita IS NOT NULL) AS complete
  FROM labelled l
),
regression_split AS (
  SELECT *, CASE WHEN date < DATE '2022-01-01' THEN 'train' ELSE 'test' END AS split
  FROM model_rows WHERE complete AND target_7d IS NOT NULL AND confirmed > 100
),
classification_split AS (
  SELECT *, CASE WHEN date < DATE '2022-01-01' THEN 'train' ELSE 'test' END AS split
  FROM model_rows WHERE complete
),
panel_population AS (
  SELECT entity, arg_max(population, date) FILTER (WHERE population IS NOT NULL) AS population
  FROM panel GROUP BY entity
),
outbreak AS (
  SELECT entity, date, (row_number() OVER (PARTITION BY entity ORDER BY date) - 1)::INTEGER AS t,
    confirmed, cases_7d_avg
  FROM features WHERE confirmed > 100
)"""

STANDARDIZE_SQL = "WITH " + FEATURE_CTES + """,
stats AS (
  SELECT avg(peak_growth_rate) AS m1, stddev_pop(peak_growth_rate) AS s1,
    avg(avg_rt) AS m2, stddev_pop(avg_rt) AS s2,
    avg(cases_per_million) AS m3, stddev_pop(cases_per_million) AS s3,
    avg(peak_cases_per_million) AS m4, stddev_pop(peak_cases_per_million) AS s4,
    avg(avg_stringency) AS m5, stddev_pop(avg_stringency) AS s5,
    avg(avg_vaccination) AS m6, stddev_pop(avg_vaccination) AS s6,
    avg(population_density) AS m7, stddev_pop(population_density) AS s7,
    avg(median_age) AS m8, stddev_pop(median_age) AS s8
  FROM profiles
)
SELECT entity,
  CASE WHEN s1 = 0 THEN 0 ELSE (peak_growth_rate - m1) / s1 END AS z_peak_growth_rate,
  CASE WHEN s2 = 0 THEN 0 ELSE (avg_rt - m2) / s2 END AS z_avg_rt,
  CASE WHEN s3 = 0 THEN 0 ELSE (cases_per_million - m3) / s3 END AS z_cases_per_million,
  CASE WHEN s4 = 0 THEN 0 ELSE (peak_cases_per_million - m4) / s4 END AS z_peak_cases_per_million,
  CASE WHEN s5 = 0 THEN 0 ELSE (avg_stringency - m5) / s5 END AS z_avg_stringency,
  CASE WHEN s6 = 0 THEN 0 ELSE (avg_vaccination - m6) / s6 END AS z_avg_vaccination,
  CASE WHEN s7 = 0 THEN 0 ELSE (population_density - m7) / s7 END AS z_population_density,
  CASE WHEN s8 = 0 THEN 0 ELSE (median_age - m8) / s8 END AS z_median_age
FROM profiles CROSS JOIN stats"""

_FACTORS = ["cases_per_million", "avg_vaccination", "avg_stringency", "population_density",
            "median_age", "avg_rt", "peak_growth_rate"]


def _correlation_sql() -> str:
    """Pearson r of every ordered factor pair over the profiles."""
    parts = []
    for a in _FACTORS:
        for b in _FACTORS:
            if a == b:
                r = f"CASE WHEN var_pop({a}) > 0 THEN 1.0 END"
            else:
                r = (f"CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 "
                     f"THEN least(greatest(corr({a}, {b}), -1.0), 1.0) END")
            parts.append(f"SELECT '{a}' AS a, '{b}' AS b, {r} AS r FROM profiles")
    return "WITH " + FEATURE_CTES + "\n" + "\nUNION ALL\n".join(parts)


def _histogram_sql(source: str, x: str, median_of: str, bins: int, median_name: str) -> str:
    """Equal-width bins over [min, max] (a zero range widened by 0.5), last bin closed."""
    return f""",
hx AS ({source}),
hstats AS (
  SELECT CASE WHEN min({x}) = max({x}) THEN min({x}) - 0.5 ELSE min({x}) END AS lo,
         CASE WHEN min({x}) = max({x}) THEN max({x}) + 0.5 ELSE max({x}) END AS hi,
         median({median_of}) AS med
  FROM hx
),
hbins AS (
  SELECT least(greatest(floor(({x} - lo) / ((hi - lo) / {bins}))::INTEGER + 1, 1), {bins}) AS bin
  FROM hx CROSS JOIN hstats
)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * ((hi - lo) / {bins}) AS lower,
  CASE WHEN g.bin = {bins} THEN hi ELSE lo + g.bin * ((hi - lo) / {bins}) END AS upper,
  (SELECT count(*) FROM hbins b WHERE b.bin = g.bin)::BIGINT AS n, med AS {median_name}
FROM range(1, {bins} + 1) g(bin) CROSS JOIN hstats WHERE lo IS NOT NULL"""


def histogram_query(ctes: str, source: str, x: str, median_of: str, bins: int,
                    median_name: str) -> str:
    return "WITH " + ctes + _histogram_sql(source, x, median_of, bins, median_name)


_W = "WITH " + FEATURE_CTES + "\n"

# The feed's country-day panel: per province-day the latest arrival wins
# (ties by larger feed id); sums per country-day.
FEED_PANEL_SQL = """WITH msgs AS (SELECT DISTINCT * FROM case_feed),
winners AS (
  SELECT * FROM msgs QUALIFY row_number() OVER (
    PARTITION BY province_state, country_region, report_date
    ORDER BY ingested_at DESC, feed_id DESC) = 1
)
SELECT country_region AS entity, report_date AS date, sum(confirmed)::BIGINT AS confirmed,
  sum(deaths)::BIGINT AS deaths, count(*)::BIGINT AS n_provinces
FROM winners GROUP BY 1, 2"""

_WIDE_CASES_DEATHS = """cases_deaths AS (
  SELECT c.entity, c.date, c.confirmed, d.deaths
  FROM conf c LEFT JOIN dths d ON d.entity = c.entity AND d.date = c.date
)"""
assert _WIDE_CASES_DEATHS in FEATURE_CTES
# The same chain with counts taken from the feed instead of the wide tables.
FEED_FEATURE_CTES = FEATURE_CTES.replace(
    _WIDE_CASES_DEATHS,
    "cases_deaths AS (SELECT entity, date, confirmed, deaths FROM (" + FEED_PANEL_SQL + "))")

REFERENCE_SQL: dict[str, str] = {
    "read_covariates": """SELECT location, date,
  CASE WHEN isnan(stringency_index) THEN NULL ELSE stringency_index END AS stringency_index,
  CASE WHEN isnan(people_fully_vaccinated_per_hundred) THEN NULL
       ELSE people_fully_vaccinated_per_hundred END AS people_fully_vaccinated_per_hundred,
  CASE WHEN isnan(new_tests_smoothed_per_thousand) THEN NULL
       ELSE new_tests_smoothed_per_thousand END AS new_tests_smoothed_per_thousand,
  CASE WHEN isnan(reproduction_rate) THEN NULL ELSE reproduction_rate END AS reproduction_rate,
  CASE WHEN isnan(population) THEN NULL ELSE population END AS population,
  CASE WHEN isnan(population_density) THEN NULL ELSE population_density END AS population_density,
  CASE WHEN isnan(median_age) THEN NULL ELSE median_age END AS median_age,
  CASE WHEN isnan(aged_65_older) THEN NULL ELSE aged_65_older END AS aged_65_older,
  CASE WHEN isnan(gdp_per_capita) THEN NULL ELSE gdp_per_capita END AS gdp_per_capita,
  CASE WHEN isnan(hospital_beds_per_thousand) THEN NULL
       ELSE hospital_beds_per_thousand END AS hospital_beds_per_thousand,
  CASE WHEN isnan(human_development_index) THEN NULL
       ELSE human_development_index END AS human_development_index
FROM covariates""",
    "unpivot_dates": """SELECT province_state, country_region, lat, lon,
  strptime(substr(day, 3), '%Y_%m_%d')::DATE AS date, value
FROM confirmed_wide UNPIVOT INCLUDE NULLS (value FOR day IN (COLUMNS('^d_')))""",
    "sum_subregions": "WITH " + PANEL_CTES + "\nSELECT entity, date, confirmed FROM conf",
    "join_cases_deaths": "WITH " + PANEL_CTES + "\nSELECT * FROM cases_deaths",
    "dynamic_covariates": "WITH " + PANEL_CTES + "\nSELECT * FROM dyn",
    "static_covariates": "WITH " + PANEL_CTES + "\nSELECT * FROM stat",
    "join_dynamic": "WITH " + PANEL_CTES + "\nSELECT * FROM joined_dyn",
    "join_static": "WITH " + PANEL_CTES + """
SELECT entity, date, population, population_density, median_age, aged_65_older, gdp_per_capita,
  hospital_beds_per_thousand, human_development_index FROM joined_stat""",
    "forward_fill": "WITH " + PANEL_CTES + """
SELECT entity, date, stringency_index, people_fully_vaccinated_per_hundred,
  new_tests_smoothed_per_thousand, reproduction_rate FROM filled""",
    "impute_median": "WITH " + PANEL_CTES + """
SELECT entity, date, population, population_density, median_age, aged_65_older, gdp_per_capita,
  hospital_beds_per_thousand, human_development_index FROM panel""",
    "prepare_panel": "WITH " + PANEL_CTES + "\nSELECT * FROM panel",
    "panel_summary": "WITH " + PANEL_CTES + """
SELECT count(DISTINCT entity)::BIGINT AS n_entities, min(date) AS first_date,
  max(date) AS last_date, count(*)::BIGINT AS n_rows FROM panel""",
    "daily_increments": _W + "SELECT entity, date, new_cases, new_deaths FROM features_all",
    "rolling_average": _W + "SELECT entity, date, cases_7d_avg, deaths_7d_avg FROM features_all",
    "lag_features": _W + """SELECT entity, date, cases_lag_1d, cases_lag_3d, cases_lag_7d,
  cases_lag_14d FROM features_all""",
    "growth_rate": _W + "SELECT entity, date, growth_rate_7d FROM features_all",
    "doubling_time": _W + "SELECT entity, date, doubling_time FROM features_all",
    "rt_proxy": _W + "SELECT entity, date, rt_proxy FROM features_all",
    "lead_targets": _W + "SELECT entity, date, target_7d, target_14d FROM features_all",
    "days_since_threshold": "WITH " + PANEL_CTES + """,
numbered AS (
  SELECT entity, date, confirmed, row_number() OVER (PARTITION BY entity ORDER BY date) AS rn
  FROM panel
)
SELECT entity, date, coalesce(rn - min(CASE WHEN confirmed >= 100 THEN rn END)
  OVER (PARTITION BY entity), 0)::INTEGER AS days_since_100
FROM numbered""",
    "fatality_ratio": _W + "SELECT entity, date, cfr FROM features_all",
    "calendar_features": _W + "SELECT entity, date, day_of_week, month FROM features_all",
    "trim_incomplete": _W + "SELECT entity, date FROM features",
    "feature_panel": _W + f"SELECT {PANEL_COLUMNS_SQL}, {FEATURE_COLUMNS_SQL} FROM features",
    "risk_labels": _W + """SELECT entity, date, risk_points, risk_label, risk_label_text
FROM labelled""",
    "risk_labelled_panel": _W + f"""SELECT {PANEL_COLUMNS_SQL}, {FEATURE_COLUMNS_SQL},
  risk_points, risk_label, risk_label_text FROM labelled""",
    "latest_risk_snapshot": _W + """SELECT entity, date, confirmed, cases_7d_avg, growth_rate_7d,
  rt_proxy, population, risk_points, risk_label, risk_label_text
FROM latest ORDER BY risk_points DESC, entity ASC""",
    "latest_row": _W + f"""SELECT {PANEL_COLUMNS_SQL}, {FEATURE_COLUMNS_SQL},
  risk_points, risk_label, risk_label_text FROM latest""",
    "outbreak_series": _W + "SELECT * FROM outbreak",
    "smoothed_rt": _W + """SELECT entity, date,
  CASE WHEN count(rt_proxy) OVER w = 14 THEN avg(rt_proxy) OVER w END AS rt_smoothed
FROM features WHERE confirmed > 1000
WINDOW w AS (PARTITION BY entity ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)""",
    "last_known_values": _W + "SELECT * FROM last_known",
    "risk_counts": _W + """SELECT k.risk_label::INTEGER AS risk_label, k.risk_label_text,
  count(l.entity)::BIGINT AS n
FROM (VALUES (0, 'Low'), (1, 'Medium'), (2, 'High'), (3, 'Critical')) k(risk_label, risk_label_text)
LEFT JOIN labelled l ON l.risk_label = k.risk_label
GROUP BY 1, 2 ORDER BY 1""",
    "risk_by_date": _W + """SELECT date,
  count(*) FILTER (WHERE risk_label = 0)::BIGINT AS low,
  count(*) FILTER (WHERE risk_label = 1)::BIGINT AS medium,
  count(*) FILTER (WHERE risk_label = 2)::BIGINT AS high,
  count(*) FILTER (WHERE risk_label = 3)::BIGINT AS critical
FROM labelled GROUP BY date""",
    "cfr_distribution": histogram_query(
        FEATURE_CTES, "SELECT 100 * cfr AS x FROM last_known WHERE confirmed > 10000 AND cfr > 0",
        "x", "x", 40, "median_pct"),
    "entity_profiles": _W + "SELECT * FROM profiles",
    "per_capita_burden": _W + "SELECT entity, cases_per_million, peak_cases_per_million FROM profiles",
    "factor_correlations": _correlation_sql(),
    "top_case_trends": _W + """, top AS (
  SELECT entity FROM features GROUP BY entity ORDER BY max(confirmed) DESC, entity ASC LIMIT 4
)
SELECT entity, date, cases_7d_avg FROM features WHERE entity IN (SELECT entity FROM top)""",
    "top_cumulative_trends": _W + """, top AS (
  SELECT entity FROM last_known ORDER BY confirmed DESC NULLS LAST, entity ASC LIMIT 10
)
SELECT entity, date, confirmed FROM features WHERE entity IN (SELECT entity FROM top)""",
    "recent_history": _W + """SELECT entity, date, confirmed FROM features
QUALIFY row_number() OVER (PARTITION BY entity ORDER BY date DESC) <= 90""",
    "standardize": STANDARDIZE_SQL,
    "vulnerability_table": _W + """SELECT p.entity, l.risk_label_text, p.median_age,
  p.avg_vaccination, least(greatest(p.population_density, 0.0), 1000.0) AS density_clipped,
  least(greatest(p.total_confirmed::DOUBLE, 0.0), 5e7) / 5e7 * 400 + 20 AS weight
FROM profiles p LEFT JOIN latest l ON l.entity = p.entity""",
    "model_frame": _W + """SELECT 'regression' AS frame, entity, date, target_7d, risk_label
FROM model_rows WHERE complete AND target_7d IS NOT NULL AND confirmed > 100
UNION ALL
SELECT 'classification' AS frame, entity, date, target_7d, risk_label
FROM model_rows WHERE complete""",
    "time_split": _W + "SELECT entity, date, split, target_7d FROM regression_split",
    "attach_population": _W + """SELECT s.entity, s.date, s.target_7d, p.population
FROM regression_split s JOIN panel_population p ON p.entity = s.entity
WHERE s.split = 'test' AND p.population > 0""",
    "late_report_counts": """WITH msgs AS (SELECT DISTINCT * FROM case_feed)
SELECT country_region, report_date, count(*)::BIGINT AS n_reports,
  count(*) FILTER (WHERE epoch(ingested_at) - epoch(report_date::TIMESTAMP) >= 172800)::BIGINT
    AS n_late,
  max(epoch(ingested_at) - epoch(report_date::TIMESTAMP)) / 3600.0 AS max_delay_hours
FROM msgs GROUP BY 1, 2""",
    "feed_panel_stream": FEED_PANEL_SQL,
    "streaming_risk_labels": "WITH " + FEED_FEATURE_CTES + """
SELECT entity, date, risk_points, risk_label, risk_label_text FROM labelled""",
    "count_corrections": """WITH long AS (
  SELECT 'confirmed' AS measure, country_region, province_state,
         strptime(substr(day, 3), '%Y_%m_%d')::DATE AS date, value
  FROM (SELECT DISTINCT * FROM confirmed_wide)
       UNPIVOT INCLUDE NULLS (value FOR day IN (COLUMNS('^d_')))
  UNION ALL
  SELECT 'deaths' AS measure, country_region, province_state,
         strptime(substr(day, 3), '%Y_%m_%d')::DATE AS date, value
  FROM (SELECT DISTINCT * FROM deaths_wide)
       UNPIVOT INCLUDE NULLS (value FOR day IN (COLUMNS('^d_')))
),
drops AS (
  SELECT *, lag(value) OVER (PARTITION BY measure, country_region, province_state
                             ORDER BY date) - value AS fall
  FROM long
)
SELECT measure, country_region, province_state,
  count(*) FILTER (WHERE fall > 0)::BIGINT AS n_corrections,
  max(fall) FILTER (WHERE fall > 0)::BIGINT AS largest_drop,
  min(date) FILTER (WHERE fall > 0) AS first_correction_date,
  max(date) FILTER (WHERE fall > 0) AS last_correction_date
FROM drops GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE fall > 0) > 0""",
    "feed_lateness_profile": """WITH msgs AS (SELECT DISTINCT * FROM case_feed),
delays AS (
  SELECT country_region, date_trunc('month', report_date)::DATE AS month,
         epoch(ingested_at) - epoch(report_date::TIMESTAMP) AS delay_s
  FROM msgs
),
per_month AS (
  SELECT country_region, month, count(*)::BIGINT AS n_reports,
    count(*) FILTER (WHERE delay_s >= 172800)::BIGINT AS n_late,
    quantile_cont(floor(delay_s / 3600), 0.5) AS median_delay_hours,
    quantile_cont(floor(delay_s / 3600), 0.9) AS p90_delay_hours,
    max(delay_s) / 3600.0 AS max_delay_hours
  FROM delays GROUP BY 1, 2
)
SELECT *, n_late::DOUBLE / n_reports AS late_share,
  n_late::DOUBLE / n_reports
    - lag(n_late::DOUBLE / n_reports) OVER (PARTITION BY country_region ORDER BY month)
    AS late_share_change
FROM per_month""",
    "weekly_situation_report": _W + """, weeks AS (
  SELECT entity, date_trunc('week', date)::DATE + 6 AS week_end, sum(new_cases) AS new_cases,
    sum(new_deaths) AS new_deaths, any_value(population) AS population
  FROM features_all GROUP BY 1, 2 HAVING count(*) = 7),
continents AS (SELECT location, arg_max(continent, date) FILTER (WHERE continent IS NOT NULL) AS continent
  FROM covariates GROUP BY location),
regions AS (
  SELECT w.*, 'country' AS level, entity AS name FROM weeks w
  UNION ALL SELECT w.*, 'continent', coalesce(c.continent, 'Unassigned') FROM weeks w LEFT JOIN continents c ON location = entity
  UNION ALL SELECT w.*, 'world', 'World' FROM weeks w),
report AS (SELECT week_end, level, name, sum(new_cases) AS cases, sum(new_deaths) AS new_deaths, sum(population) AS people
  FROM regions GROUP BY 1, 2, 3)
SELECT week_end, level, name, cases::BIGINT AS new_cases, new_deaths::BIGINT AS new_deaths,
  cases / greatest(people, 1) * 1e6 AS cases_per_million,
  100 * (cases - lag(cases) OVER w) / (lag(cases) OVER w + 1) AS change_pct
FROM report WINDOW w AS (PARTITION BY level, name ORDER BY week_end)""",
    "spread_watch": """WITH places AS (
  SELECT DISTINCT ON (province_state, country_region) * FROM confirmed_wide
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
days AS (
  SELECT province_state AS p, country_region AS c, lat, lon, strptime(substr(day, 3), '%Y_%m_%d')::DATE AS date, n
  FROM places UNPIVOT INCLUDE NULLS (n FOR day IN (COLUMNS('^d_')))),
filled AS (
  SELECT *, coalesce(last_value(n IGNORE NULLS) OVER (PARTITION BY p, c ORDER BY date), 0) AS total,
    max(date) OVER () AS last_day FROM days),
lagged AS (
  SELECT *, lag(total, 7) OVER w AS t7, lag(total, 14) OVER w AS t14 FROM filled
  WINDOW w AS (PARTITION BY p, c ORDER BY date)),
weeks AS (
  SELECT p, c, lat, lon, date, greatest(total - t7, 0) AS cases, greatest(t7 - t14, 0) AS previous
  FROM lagged WHERE (last_day - date) % 7 = 0 AND t14 IS NOT NULL),
around AS (
  SELECT a.p, a.c, a.date, count(b.c) AS n, coalesce(sum(b.cases), 0) AS cases, coalesce(sum(b.previous), 0) AS previous
  FROM weeks a LEFT JOIN weeks b ON a.date = b.date AND (a.p, a.c) IS DISTINCT FROM (b.p, b.c)
    AND 6371 * acos(least(1, greatest(-1, sin(radians(a.lat)) * sin(radians(b.lat))
      + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon))))) <= 1000
  GROUP BY 1, 2, 3),
growth AS (
  SELECT w.p, w.c, w.date, w.cases, least(greatest((w.cases - w.previous) / (w.previous + 1), -1), 10) AS growth,
    a.n, a.cases AS nearby, least(greatest((a.cases - a.previous) / (a.previous + 1), -1), 10) AS nearby_growth
  FROM weeks w JOIN around a ON w.p IS NOT DISTINCT FROM a.p AND w.c = a.c AND w.date = a.date)
SELECT p AS province_state, c AS country_region, date AS week_end, cases::BIGINT AS cases, growth,
  n::BIGINT AS n_nearby, nearby::BIGINT AS nearby_cases, nearby_growth, growth <= 0.05 AND nearby_growth > 0.5 AS alert
FROM growth""",
    "delay_adjusted_fatality": _W + """, pairs AS (
  SELECT a.entity, d.delay, a.cases_7d_avg AS x, b.deaths_7d_avg AS y
  FROM features_all a CROSS JOIN (SELECT unnest(range(43)) AS delay) d
  JOIN features_all b ON a.entity = b.entity AND b.date = a.date + d.delay::INTEGER
  WHERE a.cases_7d_avg IS NOT NULL AND b.deaths_7d_avg IS NOT NULL),
fits AS (
  SELECT entity, delay, covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) AS r FROM pairs
  GROUP BY 1, 2 HAVING min(x) < max(x) AND min(y) < max(y)),
best AS (
  SELECT entity, min(delay) AS delay, arg_min(r, delay) AS r
  FROM (SELECT *, max(r) OVER (PARTITION BY entity) AS highest FROM fits) WHERE r >= highest - 1e-9 GROUP BY entity),
last_days AS (SELECT * FROM features_all QUALIFY row_number() OVER (PARTITION BY entity ORDER BY date DESC) = 1)
SELECT l.entity, b.delay::INTEGER AS delay_days, b.r AS correlation,
  least(greatest(l.deaths / (l.confirmed + 1), 0), 0.3 + 0 * l.deaths) AS cfr,
  least(greatest(l.deaths / (e.confirmed + 1), 0), 0.3 + 0 * l.deaths) AS adjusted_cfr, s.median_age, s.median_age > 40 AS older
FROM last_days l LEFT JOIN best b ON b.entity = l.entity
LEFT JOIN features_all e ON e.entity = l.entity AND e.date = l.date - b.delay::INTEGER
LEFT JOIN stat s ON s.location = l.entity""",
    "feed_wide_reconciliation": "WITH " + PANEL_CTES + ", feed AS (" + FEED_PANEL_SQL + """)
SELECT coalesce(f.entity, c.entity) AS entity, coalesce(f.date, c.date) AS date,
  f.confirmed AS feed_confirmed, c.confirmed AS wide_confirmed, f.deaths AS feed_deaths, c.deaths AS wide_deaths
FROM feed f FULL JOIN cases_deaths c ON f.entity = c.entity AND f.date = c.date
WHERE f.entity IS NULL OR c.entity IS NULL OR f.confirmed IS DISTINCT FROM c.confirmed
  OR f.deaths IS DISTINCT FROM c.deaths""",
    "feed_history": """WITH moments AS (
  SELECT * FROM case_feed
  QUALIFY row_number() OVER (PARTITION BY province_state, country_region, report_date, ingested_at
                             ORDER BY feed_id DESC) = 1),
changes AS (
  SELECT * FROM moments
  WINDOW w AS (PARTITION BY province_state, country_region, report_date ORDER BY ingested_at)
  QUALIFY row_number() OVER w = 1 OR confirmed IS DISTINCT FROM lag(confirmed) OVER w
    OR deaths IS DISTINCT FROM lag(deaths) OVER w)
SELECT province_state, country_region, report_date, (row_number() OVER w)::INTEGER AS version,
  confirmed, deaths, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY province_state, country_region, report_date ORDER BY ingested_at)""",
    "feed_revision_log": """WITH msgs AS (SELECT DISTINCT * FROM case_feed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY province_state, country_region, report_date
                               ORDER BY ingested_at ASC, feed_id ASC) AS first_rank,
         row_number() OVER (PARTITION BY province_state, country_region, report_date
                            ORDER BY ingested_at DESC, feed_id DESC) AS last_rank
  FROM msgs
)
SELECT province_state, country_region, report_date,
  max(confirmed) FILTER (WHERE first_rank = 1) AS first_confirmed,
  max(confirmed) FILTER (WHERE last_rank = 1) AS final_confirmed,
  count(DISTINCT feed_id)::BIGINT AS n_versions, max(ingested_at) AS last_ingested_at
FROM ranked GROUP BY 1, 2, 3 HAVING count(DISTINCT confirmed) >= 2""",
}
