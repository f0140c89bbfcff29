"""Reference SQL for the jobs, as DuckDB queries over views named after the tables.

Each constant states in plain SQL what the job of the same name returns; the
tests run both and compare.  Column lists that follow a rule (``g_0`` ...
``g_771``) are generated from it.
"""

from __future__ import annotations

G = [f"g_{i}" for i in range(772)]
C = [f"c_{i}" for i in range(100)]
FEATURE_RE = "'^[gc]_[0-9]+$'"
GC_LIST = ", ".join(G + C)


def _arr(names):
    return "[" + ", ".join(names) + "]"


_BOTH_RAW = """
allrows AS (SELECT 'train' AS split, * FROM train_features
         UNION ALL BY NAME SELECT 'test' AS split, * FROM test_features)"""

_BOTH_DISTINCT = """
tr AS (SELECT DISTINCT * FROM train_features),
te AS (SELECT DISTINCT * FROM test_features),
allrows AS (SELECT 'train' AS split, * FROM tr UNION ALL BY NAME SELECT 'test' AS split, * FROM te)"""

# DuckDB's isnan() and comparisons misread some NaN bit patterns stored in
# Parquet, so NaN is recognised by its text form.

# Present cells (no NULL, no NaN) of distinct rows of both tables.
_CELLS = _BOTH_DISTINCT + f""",
cells AS (SELECT split, sig_id, feature, value
          FROM (UNPIVOT allrows ON COLUMNS({FEATURE_RE}) INTO NAME feature VALUE value)
          WHERE value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%')"""

ENCODE_CATEGORIES = f"""
WITH {_BOTH_RAW}
SELECT sig_id, split,
       CASE cp_type WHEN 'trt_cp' THEN 0 WHEN 'ctl_vehicle' THEN 1 END::INT AS cp_type_code,
       cp_time::INT AS cp_time,
       CASE cp_dose WHEN 'D1' THEN 0 WHEN 'D2' THEN 1 END::INT AS cp_dose_code
FROM allrows"""

CROSS_CATEGORIES = f"""
WITH {_BOTH_RAW}
SELECT sig_id, split, cp_dose || '_' || CAST(cp_time AS VARCHAR) AS cp_dose_time,
       CASE cp_dose || '_' || CAST(cp_time AS VARCHAR)
            WHEN 'D1_24' THEN 0 WHEN 'D1_48' THEN 1 WHEN 'D1_72' THEN 2
            WHEN 'D2_24' THEN 3 WHEN 'D2_48' THEN 4 WHEN 'D2_72' THEN 5 END::INT AS cp_dose_time_code
FROM allrows"""

ONE_HOT = f"""
WITH {_BOTH_RAW}
SELECT sig_id, split,
       coalesce((cp_type = 'trt_cp')::INT, 0) AS type_trt, 1 - coalesce((cp_type = 'trt_cp')::INT, 0) AS type_ctl,
       coalesce((cp_time = 24)::INT, 0) AS time_24, coalesce((cp_time = 48)::INT, 0) AS time_48,
       coalesce((cp_time = 72)::INT, 0) AS time_72,
       coalesce((cp_dose = 'D1')::INT, 0) AS dose_d1, 1 - coalesce((cp_dose = 'D1')::INT, 0) AS dose_d2
FROM allrows"""

UNION_SPLITS = f"""
WITH {_BOTH_RAW}
SELECT split, sig_id, count(*)::BIGINT AS n_rows FROM allrows GROUP BY split, sig_id"""

ATTACH_GROUPS = """
SELECT f.sig_id, f.cp_type, d.drug_id FROM train_features f LEFT JOIN train_drug d USING (sig_id)"""

DROP_CONTROLS = """
WITH treated AS (SELECT sig_id FROM train_features WHERE cp_type IS DISTINCT FROM 'ctl_vehicle'),
ids AS (SELECT DISTINCT sig_id FROM treated)
SELECT 'features' AS "table", sig_id, count(*)::BIGINT AS n_rows FROM treated GROUP BY sig_id
UNION ALL
SELECT 'scored', sig_id, count(*)::BIGINT FROM train_targets_scored WHERE sig_id IN (SELECT sig_id FROM ids) GROUP BY sig_id
UNION ALL
SELECT 'nonscored', sig_id, count(*)::BIGINT FROM train_targets_nonscored WHERE sig_id IN (SELECT sig_id FROM ids) GROUP BY sig_id"""

EXCLUDE_GROUPS = """
WITH sizes AS (SELECT drug_id, count(*) AS n FROM train_drug GROUP BY drug_id),
ctl AS (SELECT DISTINCT d.drug_id FROM train_drug d JOIN train_features f USING (sig_id) WHERE f.cp_type = 'ctl_vehicle'),
deny AS (SELECT drug_id FROM sizes WHERE n > 100 AND drug_id NOT IN (SELECT drug_id FROM ctl)),
f AS (SELECT DISTINCT sig_id, cp_type FROM train_features)
SELECT f.sig_id, d.drug_id, f.cp_type FROM f LEFT JOIN train_drug d USING (sig_id)
WHERE d.drug_id IS NULL OR d.drug_id NOT IN (SELECT drug_id FROM deny)"""

SELECT_BLOCKS = f"""
SELECT sig_id, cp_type, cp_time, cp_dose, {_arr(G)}::DOUBLE[] AS "values" FROM train_features"""

SELECT_FEATURES = f"""
WITH src AS (SELECT sig_id, {", ".join(G + [c for i, c in enumerate(C) if i % 10 != 0])} FROM train_features)
SELECT sig_id, feature, value::DOUBLE AS value
FROM (SELECT * FROM src UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(G + [c for i, c in enumerate(C) if i % 10 != 0])})))"""

CONCAT_BLOCKS = f"""
WITH f AS (SELECT DISTINCT sig_id, {_arr(G + C)}::DOUBLE[] AS x FROM train_features)
SELECT f.sig_id, f.x, list_concat(s.y, n.y) AS y
FROM f
JOIN (SELECT sig_id, list_value(*COLUMNS(* EXCLUDE (sig_id)))::INT[] AS y FROM train_targets_scored) s USING (sig_id)
JOIN (SELECT sig_id, list_value(*COLUMNS(* EXCLUDE (sig_id)))::INT[] AS y FROM train_targets_nonscored) n USING (sig_id)"""

_SCORED_LONG = """
long AS (SELECT sig_id, label, y FROM (UNPIVOT train_targets_scored ON COLUMNS(* EXCLUDE (sig_id))
                                      INTO NAME label VALUE y))"""

LABEL_PRIORS = f"""
WITH {_SCORED_LONG},
s AS (SELECT label, sum(y)::BIGINT AS positives, count(*) AS n FROM long GROUP BY label)
SELECT label, positives, positives / n AS prevalence,
       CASE WHEN positives > 0 THEN ln(positives / n) END AS log_prevalence FROM s"""

CLASS_WEIGHTS = f"""
WITH {_SCORED_LONG},
s AS (SELECT label, sum(y)::BIGINT AS positives, (count(*) - sum(y))::BIGINT AS negatives FROM long GROUP BY label),
r AS (SELECT *, CASE WHEN negatives > 0 THEN positives / negatives END AS ratio FROM s)
SELECT label, positives, negatives, ratio,
       CASE WHEN ratio > 0 THEN (SELECT max(ratio) FROM r) / ratio END AS weight FROM r"""

SPLIT_LABELS_BY_FREQUENCY = f"""
WITH {_SCORED_LONG},
s AS (SELECT label, sum(y)::BIGINT AS positives FROM long GROUP BY label),
r AS (SELECT label, positives, row_number() OVER (ORDER BY positives DESC, label)::INT AS rank FROM s)
SELECT label, positives, rank, CASE WHEN rank <= 75 THEN 'easy' ELSE 'hard' END AS "group" FROM r"""

LABEL_COOCCURRENCE = f"""
WITH {_SCORED_LONG},
pos AS (SELECT sig_id, label FROM long WHERE y = 1),
s AS (SELECT label, sum(y) AS positives FROM long GROUP BY label),
r AS (SELECT label, row_number() OVER (ORDER BY positives DESC, label)::INT AS rank FROM s)
SELECT a.label AS label_a, b.label AS label_b, ra.rank AS rank_a, rb.rank AS rank_b, count(*)::BIGINT AS count
FROM pos a JOIN pos b USING (sig_id) JOIN r ra ON ra.label = a.label JOIN r rb ON rb.label = b.label
GROUP BY ALL"""

LABEL_POWERSET = """
WITH k AS (SELECT sig_id, list_aggregate(list_value(*COLUMNS(* EXCLUDE (sig_id)))::VARCHAR[], 'string_agg', '_') || '_' AS key
           FROM train_targets_scored),
codes AS (SELECT key, (row_number() OVER (ORDER BY min(sig_id)) - 1)::INT AS code, count(*)::BIGINT AS n_same
          FROM k GROUP BY key)
SELECT sig_id, key, code, n_same FROM k JOIN codes USING (key)"""

DROP_CONSTANT_LABELS = """
WITH cols AS (SELECT table_name, column_name, (column_index - 1)::INT AS position FROM duckdb_columns()
              WHERE table_name IN ('train_targets_scored', 'train_targets_nonscored') AND column_name <> 'sig_id'),
long AS (SELECT 'train_targets_scored' AS t, label, y FROM (UNPIVOT train_targets_scored ON COLUMNS(* EXCLUDE (sig_id)) INTO NAME label VALUE y)
         UNION ALL
         SELECT 'train_targets_nonscored', label, y FROM (UNPIVOT train_targets_nonscored ON COLUMNS(* EXCLUDE (sig_id)) INTO NAME label VALUE y)),
s AS (SELECT t, label, sum(y)::BIGINT AS positives, count(DISTINCT y)::INT AS distinct_values FROM long GROUP BY ALL)
SELECT CASE c.table_name WHEN 'train_targets_scored' THEN 'scored' ELSE 'nonscored' END AS "table",
       c.column_name AS label, c.position, coalesce(s.positives, 0)::BIGINT AS positives,
       coalesce(s.distinct_values, 0)::INT AS distinct_values,
       coalesce(s.distinct_values, 0) <= 1 AS constant, coalesce(s.distinct_values, 0) > 1 AS kept
FROM cols c LEFT JOIN s ON s.t = c.table_name AND s.label = c.column_name"""

GROUP_SIZES = """
SELECT drug_id, count(*)::BIGINT AS n_samples, count(*) IN (6, 12, 18) AS regular FROM train_drug GROUP BY drug_id"""

GROUP_LABEL_MEANS = f"""
WITH {_SCORED_LONG}
SELECT d.drug_id, l.label, count(*)::BIGINT AS n_samples, avg(l.y::DOUBLE) AS mean
FROM long l JOIN train_drug d USING (sig_id) GROUP BY ALL"""

SMOOTH_LABELS = f"""
WITH {_SCORED_LONG}
SELECT sig_id, label, y * (1 - 0.001) + 0.001 / 2 AS y_smooth FROM long"""

ROW_MOMENTS = "WITH " + _CELLS + """,
blk AS (SELECT sig_id, CASE WHEN feature LIKE 'g%' THEN 'g' ELSE 'c' END AS block, value FROM cells
        UNION ALL SELECT sig_id, 'gc', value FROM cells),
keys AS (SELECT sig_id, b.block FROM (SELECT DISTINCT sig_id FROM allrows) CROSS JOIN (VALUES ('g'), ('c'), ('gc')) b(block)),
m AS (SELECT sig_id, block, count(*) AS n, sum(value) AS s, avg(value) AS mean FROM blk GROUP BY ALL),
c AS (SELECT b.sig_id, b.block, sum((value - mean) ^ 2) AS s2, sum((value - mean) ^ 3) AS s3, sum((value - mean) ^ 4) AS s4
      FROM blk b JOIN m USING (sig_id, block) GROUP BY ALL),
j AS (SELECT k.sig_id, k.block, coalesce(m.n, 0) AS n, m.s, m.mean, c.s2, c.s3, c.s4
      FROM keys k LEFT JOIN m USING (sig_id, block) LEFT JOIN c USING (sig_id, block))
SELECT sig_id, block, n::INT AS n, s AS sum, mean,
       CASE WHEN n >= 2 THEN sqrt(s2 / (n - 1)) END AS std,
       CASE WHEN n >= 3 THEN CASE WHEN s2 = 0 THEN 0 ELSE (s3 / n) / ((s2 / n) ^ 1.5) * sqrt(n * (n - 1)) / (n - 2) END END AS skew,
       CASE WHEN n >= 4 THEN CASE WHEN s2 = 0 THEN 0 ELSE ((n + 1) * ((s4 / n) / ((s2 / n) ^ 2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END END AS kurt
FROM j"""

ROW_QUANTILES = "WITH " + _CELLS + """,
blk AS (SELECT sig_id, CASE WHEN feature LIKE 'g%' THEN 'g' ELSE 'c' END AS block, value FROM cells
        UNION ALL SELECT sig_id, 'gc', value FROM cells),
keys AS (SELECT sig_id, b.block FROM (SELECT DISTINCT sig_id FROM allrows) CROSS JOIN (VALUES ('g'), ('c'), ('gc')) b(block)),
q AS (SELECT sig_id, block, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75,
             abs(max(value)) - abs(min(value)) AS ptp FROM blk GROUP BY ALL)
SELECT k.sig_id, k.block, q.q25, q.q75, q.ptp FROM keys k LEFT JOIN q USING (sig_id, block)"""


def _train_long(names):
    """CTEs ``src`` (distinct training rows, given columns) and ``l`` (long form, NULLs kept)."""
    return (f"src AS (SELECT DISTINCT sig_id, {', '.join(names)} FROM train_features), "
            f"l AS (SELECT sig_id, feature, CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE value END AS value "
            f"FROM (SELECT * FROM src UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(names)}))))")


SQUARE_FEATURES = f"WITH {_train_long(C)} SELECT sig_id, feature || '_squared' AS feature, value * value AS value FROM l"
ABS_FEATURES = f"WITH {_train_long(C)} SELECT sig_id, feature || '_abs' AS feature, abs(value) AS value FROM l"
BINARIZE_FEATURES = (f"WITH {_train_long(G)} SELECT sig_id, feature || '_binary' AS feature, "
                     f"CASE WHEN value > 0 THEN 1.0 ELSE 0.0 END AS value FROM l")
ACTIVITY_FLAGS = f"""
WITH {_train_long(G)},
fl AS (SELECT sig_id, feature, CASE WHEN abs(value) > 2 THEN 1 ELSE 0 END::INT AS value FROM l)
SELECT * FROM fl UNION ALL SELECT sig_id, 'n_active', sum(value)::INT FROM fl GROUP BY sig_id"""

CLIP_COLUMNS = "WITH " + _CELLS + f""",
b AS (SELECT feature, quantile_cont(value, 0.01) AS lo, quantile_cont(value, 0.99) AS hi FROM cells WHERE split = 'train' GROUP BY feature),
l AS (SELECT split, sig_id, feature, CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE value END AS value
      FROM (SELECT * FROM allrows UNPIVOT INCLUDE NULLS (value FOR feature IN ({GC_LIST}))))
SELECT l.sig_id, l.split, l.feature, CASE WHEN l.value IS NOT NULL THEN least(greatest(l.value, b.lo), b.hi) END AS value FROM l JOIN b USING (feature)"""

CLIP_BLOCKS = "WITH " + _CELLS + """,
bc AS (SELECT CASE WHEN feature LIKE 'g%' THEN 'g' ELSE 'c' END AS block, value FROM cells),
b AS (SELECT block, quantile_cont(value, 0.01) AS lo, quantile_cont(value, 0.99) AS hi FROM bc GROUP BY block)
SELECT block, lo, hi, count(*)::BIGINT AS n_cells, sum(CASE WHEN value < lo OR value > hi THEN 1 ELSE 0 END)::BIGINT AS n_clipped
FROM bc JOIN b USING (block) GROUP BY block, lo, hi"""

ROBUST_SCALE = "WITH " + _CELLS + """,
s AS (SELECT feature, quantile_cont(value, 0.5) AS median,
             CASE WHEN quantile_cont(value, 0.75) - quantile_cont(value, 0.25) = 0 THEN 1.0
                  ELSE quantile_cont(value, 0.75) - quantile_cont(value, 0.25) END AS iqr FROM cells GROUP BY feature)
SELECT feature, median, iqr, min((value - median) / iqr) AS scaled_min, max((value - median) / iqr) AS scaled_max
FROM cells JOIN s USING (feature) GROUP BY feature, median, iqr"""

STANDARD_SCALE = "WITH " + _CELLS + f""",
s AS (SELECT feature, avg(value) AS mean, stddev_pop(value) AS sd FROM cells GROUP BY feature),
l AS (SELECT sig_id, feature, CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE value END AS value
      FROM (SELECT * FROM allrows UNPIVOT INCLUDE NULLS (value FOR feature IN ({GC_LIST}))))
SELECT l.sig_id, l.feature, CASE WHEN l.value IS NULL THEN NULL WHEN s.sd = 0 THEN 0.0 ELSE (l.value - s.mean) / s.sd END AS value
FROM l JOIN s USING (feature)"""

VARIANCE_FILTER = "WITH " + _CELLS + f""",
one AS (SELECT * FROM train_features LIMIT 1),
names AS (SELECT feature FROM (SELECT * FROM one UNPIVOT INCLUDE NULLS (value FOR feature IN ({GC_LIST})))),
v AS (SELECT feature, var_pop(value) AS variance FROM cells GROUP BY feature)
SELECT n.feature, v.variance, coalesce(v.variance > 0.8, false) AS kept FROM names n LEFT JOIN v USING (feature)"""

CONTROL_BASELINES = "WITH " + _CELLS + f""",
ctl AS (SELECT cp_dose || '_' || CAST(cp_time AS VARCHAR) AS cell, sig_id FROM allrows
        WHERE cp_type = 'ctl_vehicle' AND cp_dose IN ('D1', 'D2') AND cp_time IN (24, 48, 72)),
base AS (SELECT ctl.cell, cells.feature, avg(cells.value) AS baseline FROM cells JOIN ctl USING (sig_id) GROUP BY ALL),
grid AS (SELECT * FROM (VALUES ('D1_24'), ('D1_48'), ('D1_72'), ('D2_24'), ('D2_48'), ('D2_72')) t(cell)),
l AS (SELECT sig_id, feature, CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE value END AS x
      FROM (SELECT * FROM allrows UNPIVOT INCLUDE NULLS (value FOR feature IN ({GC_LIST}))))
SELECT l.sig_id, l.feature, grid.cell, base.baseline,
       CASE WHEN base.baseline <> 0 THEN l.x / base.baseline END AS ratio
FROM l CROSS JOIN grid LEFT JOIN base ON base.cell = grid.cell AND base.feature = l.feature"""

KFOLD = """
WITH ids AS (SELECT DISTINCT sig_id FROM train_features),
r AS (SELECT sig_id, row_number() OVER (ORDER BY sig_id) - 1 AS r, count(*) OVER () AS n FROM ids),
p AS (SELECT sig_id, r, n // 5 AS size, n % 5 AS extra FROM r)
SELECT sig_id, (CASE WHEN r < extra * (size + 1) THEN r // (size + 1)
                     ELSE extra + (r - extra * (size + 1)) // greatest(size, 1) END)::INT AS fold FROM p"""

HOLDOUT_SPLIT = """
WITH ids AS (SELECT DISTINCT sig_id FROM train_features),
r AS (SELECT sig_id, row_number() OVER (ORDER BY substr(md5('0|holdout|' || sig_id), 1, 13), sig_id) - 1 AS r,
             count(*) OVER () AS n FROM ids)
SELECT sig_id, r < ceil(0.25 * n) AS holdout FROM r"""

TOP_VALUES = """
WITH v AS (SELECT 'train_features' AS "table", 'cp_type' AS col, cp_type AS value FROM train_features
           UNION ALL SELECT 'train_features', 'cp_dose', cp_dose FROM train_features
           UNION ALL SELECT 'train_drug', 'drug_id', drug_id FROM train_drug),
c AS (SELECT "table", col, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "table", col ORDER BY n DESC, value) AS rn FROM c)
SELECT "table", col, string_agg(value || '(' || n || ')', '/' ORDER BY rn) AS samples FROM r WHERE rn <= 10 GROUP BY ALL"""

BEST_TRIALS = """
WITH t AS (SELECT DISTINCT * FROM study_trials WHERE state = 'COMPLETE' AND value IS NOT NULL AND isfinite(value) AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%'),
r AS (SELECT *, row_number() OVER (PARTITION BY study ORDER BY value, number) AS rn, count(*) OVER (PARTITION BY study) AS n_complete FROM t)
SELECT study, number, value, n_complete::BIGINT AS n_complete, params_learning_rate, params_num_leaves, params_max_depth,
       params_feature_fraction, params_hidden_units, params_dropout, params_optimizer, params_label_smoothing
FROM r WHERE rn = 1"""

_NUMERIC = ["cp_time"] + G + C

APPROX_PROFILE_COLUMNS_EXACT_PART = f"""
WITH src AS (SELECT {", ".join(_NUMERIC)} FROM train_features),
l AS (SELECT col, CASE WHEN lower(CAST(value::DOUBLE AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE value::DOUBLE END AS value
           FROM (SELECT * FROM src UNPIVOT INCLUDE NULLS (value FOR col IN ({", ".join(_NUMERIC)})))),
s AS (SELECT col, count(value)::BIGINT AS count, (count(*) - count(value))::BIGINT AS "null",
             count(DISTINCT value)::BIGINT AS approx_unique, min(value) AS min, max(value) AS max FROM l GROUP BY col),
t AS (SELECT 'sig_id' AS col, count(sig_id)::BIGINT AS count, (count(*) - count(sig_id))::BIGINT AS "null",
             count(DISTINCT sig_id)::BIGINT AS approx_unique, NULL::DOUBLE AS min, NULL::DOUBLE AS max FROM train_features
      UNION ALL SELECT 'cp_type', count(cp_type), count(*) - count(cp_type), count(DISTINCT cp_type), NULL, NULL FROM train_features
      UNION ALL SELECT 'cp_dose', count(cp_dose), count(*) - count(cp_dose), count(DISTINCT cp_dose), NULL, NULL FROM train_features)
SELECT * FROM s UNION ALL SELECT * FROM t"""

PROFILE_OVERVIEW = f"""
WITH src AS (SELECT {", ".join(_NUMERIC)} FROM train_features),
l AS (SELECT col, CASE WHEN lower(CAST(value::DOUBLE AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE value::DOUBLE END AS value
           FROM (SELECT * FROM src UNPIVOT INCLUDE NULLS (value FOR col IN ({", ".join(_NUMERIC)})))),
tbl AS (SELECT (SELECT count(*) FROM train_features)::BIGINT AS n_rows,
               (SELECT count(*) FROM duckdb_columns() WHERE table_name = 'train_features')::INT AS n_cols,
               (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM train_features)) FROM train_features)::BIGINT AS duplicate_rows),
miss AS (SELECT (SELECT count(*) FILTER (WHERE value IS NULL) FROM l)
                + (SELECT count(*) FILTER (WHERE sig_id IS NULL) + count(*) FILTER (WHERE cp_type IS NULL)
                          + count(*) FILTER (WHERE cp_dose IS NULL) FROM train_features) AS missing_cells),
s AS (SELECT col, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
             quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
             max(value) AS max, count(*) FILTER (WHERE value = 0)::BIGINT AS zeros FROM l GROUP BY col)
SELECT s.col, tbl.n_rows, tbl.n_cols, miss.missing_cells::BIGINT AS missing_cells, tbl.duplicate_rows,
       s.mean, s.std, s.min, s.q25, s.median, s.q75, s.max, s.zeros
FROM s, tbl, miss"""

PROFILE_HISTOGRAMS = f"""
WITH l AS (SELECT col, value FROM (UNPIVOT (SELECT DISTINCT sig_id, {", ".join(G + C)} FROM train_features)
                                    ON COLUMNS(* EXCLUDE (sig_id)) INTO NAME col VALUE value) WHERE value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%'),
mm AS (SELECT col, min(value) AS lo, max(value) AS hi FROM l GROUP BY col),
b AS (SELECT l.col, CASE WHEN hi = lo THEN 0 ELSE least(floor((value - lo) / ((hi - lo) / 10)), 9) END::INT AS bin
      FROM l JOIN mm USING (col)),
c AS (SELECT col, bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT col, lo, hi, bin FROM mm CROSS JOIN range(10) t(bin))
SELECT g.col, g.bin::INT AS bin, g.lo + g.bin * (g.hi - g.lo) / 10 AS lower,
       g.lo + g.bin * (g.hi - g.lo) / 10 + (g.hi - g.lo) / 10 AS upper, coalesce(c.n, 0)::BIGINT AS count
FROM grid g LEFT JOIN c ON c.col = g.col AND c.bin = g.bin"""

PROFILE_CORRELATIONS = f"""
WITH l AS (SELECT sig_id, col, value, CAST(substr(col, 3) AS INT) AS idx
           FROM (UNPIVOT (SELECT DISTINCT sig_id, {", ".join(C)} FROM train_features)
                 ON COLUMNS(* EXCLUDE (sig_id)) INTO NAME col VALUE value) WHERE value IS NOT NULL AND lower(CAST(value AS VARCHAR)) NOT LIKE '%nan%'),
p AS (SELECT a.col AS col_a, b.col AS col_b, a.value AS va, b.value AS vb
      FROM l a JOIN l b ON a.sig_id = b.sig_id AND a.idx < b.idx),
r AS (SELECT col_a, col_b, va, vb,
             rank() OVER (PARTITION BY col_a, col_b ORDER BY va) + (count(*) OVER (PARTITION BY col_a, col_b, va) - 1) / 2.0 AS ra,
             rank() OVER (PARTITION BY col_a, col_b ORDER BY vb) + (count(*) OVER (PARTITION BY col_a, col_b, vb) - 1) / 2.0 AS rb
      FROM p)
SELECT col_a, col_b, count(*)::BIGINT AS n, corr(va, vb) AS pearson, corr(ra, rb) AS spearman FROM r GROUP BY ALL"""

PRIOR_BASELINE = f"""
WITH {_SCORED_LONG},
s AS (SELECT label, avg(y::DOUBLE) AS p FROM long GROUP BY label),
ids AS (SELECT DISTINCT sig_id FROM test_features)
SELECT ids.sig_id, s.label, s.p FROM ids CROSS JOIN s"""

KNN_MULTILABEL = f"""
WITH trs AS (SELECT DISTINCT sig_id, {", ".join(G + C)} FROM train_features),
tes AS (SELECT DISTINCT sig_id, {", ".join(G + C)} FROM test_features),
tr AS (SELECT sig_id, feature, coalesce(CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE value END, 0) AS v
            FROM (SELECT * FROM trs UNPIVOT INCLUDE NULLS (value FOR feature IN ({GC_LIST})))),
te AS (SELECT sig_id, feature, coalesce(CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE value END, 0) AS v
       FROM (SELECT * FROM tes UNPIVOT INCLUDE NULLS (value FOR feature IN ({GC_LIST})))),
d AS (SELECT te.sig_id AS q, tr.sig_id AS t, sum((te.v - tr.v) * (te.v - tr.v)) AS d2
      FROM te JOIN tr USING (feature) GROUP BY ALL),
nn AS (SELECT q, t FROM (SELECT q, t, row_number() OVER (PARTITION BY q ORDER BY d2, t) AS rn FROM d) WHERE rn <= 20),
{_SCORED_LONG}
SELECT nn.q AS sig_id, long.label, (sum(long.y) + 1) / (20 + 2) AS p
FROM nn JOIN long ON long.sig_id = nn.t GROUP BY ALL"""


#: The distance by counting both tables' shares at every value, for columns g_0 and c_0.
DRIFT_OF_TWO_COLUMNS = """
WITH cells AS (
  SELECT DISTINCT sig_id, 'train' AS split, unnest(['g_0', 'c_0']) AS feature, unnest([g_0, c_0]) AS value FROM train_features
  UNION ALL
  SELECT DISTINCT sig_id, 'test', unnest(['g_0', 'c_0']), unnest([g_0, c_0]) FROM test_features
), present AS (SELECT * FROM cells WHERE value IS NOT NULL AND NOT isnan(value)),
shares AS (
  SELECT a.feature, a.value,
         count(*) FILTER (b.split = 'train' AND b.value <= a.value) / count(*) FILTER (b.split = 'train') AS train,
         count(*) FILTER (b.split = 'test' AND b.value <= a.value) / count(*) FILTER (b.split = 'test') AS test
  FROM (SELECT DISTINCT feature, value FROM present) a JOIN present b USING (feature) GROUP BY a.feature, a.value)
SELECT feature, max(abs(train - test)) AS distance FROM shares GROUP BY feature ORDER BY feature
"""

#: The response by DuckDB's median, for column g_1.
RESPONSE_OF_ONE_COLUMN = """
WITH samples AS (
  SELECT DISTINCT sig_id, cp_type, cp_dose, cp_time, CASE WHEN NOT isnan(g_1) THEN g_1 END AS value FROM train_features
  UNION ALL
  SELECT DISTINCT sig_id, cp_type, cp_dose, cp_time, CASE WHEN NOT isnan(g_1) THEN g_1 END FROM test_features
), whole AS (SELECT * FROM samples WHERE cp_dose IN ('D1', 'D2') AND cp_time IN (24, 48, 72)),
baselines AS (SELECT cp_dose, cp_time, median(value) AS baseline FROM whole WHERE cp_type = 'ctl_vehicle' GROUP BY ALL),
compounds AS (
  SELECT drug_id, cp_dose, cp_time, count(value) AS n_samples, median(value) AS middle
  FROM whole JOIN train_drug USING (sig_id) WHERE cp_type <> 'ctl_vehicle' GROUP BY ALL)
SELECT drug_id, cp_dose, cp_time, n_samples, baseline, round(middle - baseline, 6) AS response
FROM compounds LEFT JOIN baselines USING (cp_dose, cp_time) ORDER BY drug_id, cp_dose, cp_time
"""

_NUMBER = "CASE WHEN v IS NULL OR lower(CAST(v AS VARCHAR)) LIKE '%nan%' THEN 0 ELSE v END"

#: Correlations of all pairs of samples under a condition, averaged within and across compounds.
REPLICATE_AGREEMENT = f"""
WITH readings AS (
  SELECT DISTINCT sig_id, cp_dose, cp_time, list_transform({_arr(G + C)}, lambda v: {_NUMBER}) AS x FROM train_features
  WHERE cp_dose IN ('D1', 'D2') AND cp_time IN (24, 48, 72)),
s AS (SELECT sig_id, drug_id, cp_dose, cp_time, list_transform(x, lambda v: v - list_avg(x)) AS x
      FROM readings JOIN train_drug USING (sig_id) WHERE list_min(x) < list_max(x)),
pairs AS (SELECT a.cp_dose, a.cp_time, a.drug_id, a.drug_id = b.drug_id AS same, list_cosine_similarity(a.x, b.x) AS r
          FROM s a JOIN s b ON a.cp_dose = b.cp_dose AND a.cp_time = b.cp_time AND a.sig_id < b.sig_id),
apart AS (SELECT cp_dose, cp_time, avg(r) FILTER (NOT same) AS background FROM pairs GROUP BY ALL),
sizes AS (SELECT drug_id, cp_dose, cp_time, count(*) AS n_samples FROM s GROUP BY ALL),
own AS (SELECT drug_id, cp_dose, cp_time, avg(r) AS agreement FROM pairs WHERE same GROUP BY ALL)
SELECT drug_id, cp_dose, cp_time, n_samples, agreement, background
FROM own JOIN sizes USING (drug_id, cp_dose, cp_time) JOIN apart USING (cp_dose, cp_time)"""

#: The nearest samples by comparing every pair of treated samples.
SIMILAR_SIGNATURES = f"""
WITH known AS (SELECT DISTINCT sig_id, list_transform({_arr(G + C)}, lambda v: {_NUMBER}) AS x FROM train_features
               WHERE cp_type IS DISTINCT FROM 'ctl_vehicle'),
new AS (SELECT DISTINCT sig_id, list_transform({_arr(G + C)}, lambda v: {_NUMBER}) AS x FROM test_features
        WHERE cp_type IS DISTINCT FROM 'ctl_vehicle'),
pairs AS (SELECT new.sig_id, known.sig_id AS neighbour, list_distance(new.x, known.x) AS distance FROM new CROSS JOIN known)
SELECT pairs.sig_id, neighbour, drug_id, distance,
       row_number() OVER (PARTITION BY pairs.sig_id ORDER BY distance, neighbour)::INT AS rank
FROM pairs LEFT JOIN train_drug ON train_drug.sig_id = neighbour QUALIFY rank <= 20"""

#: Losses cell by cell, with compounds split by whether a run dealt them over several folds.
COMPOUND_LEAKAGE = f"""
WITH {_SCORED_LONG},
held_out AS (SELECT DISTINCT * FROM oof_predictions),
runs AS (SELECT h.sig_id, drug_id, model, seed, fold FROM held_out h JOIN train_drug USING (sig_id)
         WHERE h.sig_id IN (SELECT sig_id FROM train_features WHERE cp_type IS DISTINCT FROM 'ctl_vehicle')
           AND h.sig_id IN (SELECT sig_id FROM train_targets_scored)),
exposed AS (SELECT drug_id, model, seed, count(DISTINCT fold) > 1 AS seen FROM runs GROUP BY ALL),
sizes AS (SELECT model, seed, seen, count(DISTINCT drug_id) AS n_compounds, count(*) AS n_samples
          FROM runs JOIN exposed USING (drug_id, model, seed) GROUP BY ALL),
cells AS (SELECT sig_id, model, seed, label, greatest(1e-15, least(1 - 1e-15, p)) AS p
          FROM (UNPIVOT held_out ON COLUMNS(* EXCLUDE (sig_id, model, seed, fold)) INTO NAME label VALUE p)
          WHERE lower(CAST(p AS VARCHAR)) NOT LIKE '%nan%'),
losses AS (SELECT model, seed, seen, label, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS loss
           FROM cells JOIN runs USING (sig_id, model, seed) JOIN exposed USING (drug_id, model, seed) JOIN long USING (sig_id, label)
           GROUP BY ALL)
SELECT model, seed, seen, n_compounds, n_samples, avg(loss) AS loss
FROM losses JOIN sizes USING (model, seed, seen) GROUP BY ALL"""
