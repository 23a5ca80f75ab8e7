"""DuckDB statements of what the jobs return, used by the tests as independent oracles.

Each constant is named for the job whose result it states. They run over views
named after the project tables (``flow_records``, ``traffic_stats``,
``captures``, ``flow_lines``) and reach their answers by other routes than the
Spark jobs: ranks instead of running counts, pairwise comparisons instead of
fingerprints, windows over whole groups instead of two-level thresholds.
Repeated column lists (39 features, 48 fields) are generated from the schema.
"""

from __future__ import annotations

from flowsieve.schema import FLOW_CATEGORICAL, FLOW_LINE_SCHEMA, FLOW_NUMERIC
from flowsieve.sources.flow_lines import DECIMAL_PATTERN, HEADER, INT_PATTERN

DISTINCT_FLOWS = "SELECT DISTINCT * FROM flow_records"


def _is_nan(expr: str) -> str:
    """NaN test by text; DuckDB may fold ``isnan`` on a Parquet column to false from its statistics."""
    return f"(CAST({expr} AS VARCHAR) IN ('nan', '-nan'))"


_PRESENT = " AND ".join(
    [f"{c} IS NOT NULL" for c in FLOW_NUMERIC + FLOW_CATEGORICAL]
    + [f"NOT {_is_nan(c)}" for c in FLOW_NUMERIC]
)
CLEAN_FLOWS = f"SELECT * FROM ({DISTINCT_FLOWS}) WHERE {_PRESENT} AND label IN (0, 1)"

BUCKET = "(CAST('0x' || substr(md5('7:' || CAST(flow_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000)"

_SLOT_ORDER = "CASE column_name " + " ".join(
    f"WHEN '{c}' THEN {i}" for i, c in enumerate(FLOW_CATEGORICAL)) + " END"


def _long_numeric(source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT flow_id, label, '{c}' AS column_name, {i} AS slot, CAST({c} AS DOUBLE) AS x FROM {source}"
        for i, c in enumerate(FLOW_NUMERIC))


def _long_categorical(source: str) -> str:
    return " UNION ALL ".join(
        f"SELECT flow_id, '{c}' AS column_name, {c} AS category FROM {source}" for c in FLOW_CATEGORICAL)


# ------------------------------------------------------------------ fixed TTL rule

_CONFUSION = f"""
WITH s AS (SELECT col5, label, CASE WHEN col10 = 254 THEN 1 ELSE 0 END AS p FROM ({DISTINCT_FLOWS})),
c AS (
  SELECT col5,
         CAST(count_if(p = 1 AND label = 1) AS BIGINT) AS tp,
         CAST(count_if(p = 1 AND label = 0) AS BIGINT) AS fp,
         CAST(count_if(p = 0 AND label = 0) AS BIGINT) AS tn,
         CAST(count_if(p = 0 AND label = 1) AS BIGINT) AS fn,
         CAST(count(*) AS BIGINT) AS n
  FROM s GROUP BY col5)
"""

CONFUSION_COUNTS_SQL = _CONFUSION + "SELECT col5, tp, fp, tn, fn, n FROM c"

ACCURACY_SQL = _CONFUSION + "SELECT col5, CAST(tp + tn AS DOUBLE) / n AS accuracy FROM c"

PRECISION_SQL = _CONFUSION + """
SELECT col5, CASE WHEN tp + fp = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision FROM c"""

RECALL_SQL = _CONFUSION + """
SELECT col5, CASE WHEN tp + fn = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall FROM c"""

F1_SQL = _CONFUSION + """,
r AS (SELECT col5, CASE WHEN tp + fp = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS pr,
             CASE WHEN tp + fn = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS re FROM c)
SELECT col5, CASE WHEN pr + re = 0 THEN NULL ELSE 2 * pr * re / (pr + re) END AS f1 FROM r"""

METRIC_REPORT_SQL = _CONFUSION + """,
t AS (SELECT CAST(sum(tp) AS DOUBLE) AS tp, CAST(sum(fp) AS DOUBLE) AS fp, CAST(sum(tn) AS DOUBLE) AS tn,
             CAST(sum(fn) AS DOUBLE) AS fn, CAST(sum(n) AS DOUBLE) AS n FROM c),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS pr,
                CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS re FROM t)
SELECT 'TP' AS metric, tp AS value FROM r UNION ALL
SELECT 'FP', fp FROM r UNION ALL
SELECT 'TN', tn FROM r UNION ALL
SELECT 'FN', fn FROM r UNION ALL
SELECT 'accuracy', (tp + tn) / n FROM r UNION ALL
SELECT 'precision', pr FROM r UNION ALL
SELECT 'Recall', re FROM r UNION ALL
SELECT 'F1', CASE WHEN pr + re = 0 THEN NULL ELSE 2 * pr * re / (pr + re) END FROM r
"""

FILTER_OUTCOME_SQL = f"""
SELECT flow_id, col1, col5, col10, label, CAST(1.0 AS DOUBLE) AS prediction
FROM ({DISTINCT_FLOWS}) WHERE col10 = 254 AND label = 0"""

LABEL_BALANCE_SQL = f"""
WITH f AS ({DISTINCT_FLOWS}),
g AS (
  SELECT col5, count(*) AS n, count_if(label = 1) AS a, count_if(label = 0) AS z,
         count_if(label IS NULL OR label NOT IN (0, 1)) AS o FROM f GROUP BY col5
  UNION ALL
  SELECT NULL, count(*), count_if(label = 1), count_if(label = 0),
         count_if(label IS NULL OR label NOT IN (0, 1)) FROM f)
SELECT col5, CAST(n AS BIGINT) AS n, CAST(a AS BIGINT) AS n_attack, CAST(z AS BIGINT) AS n_normal,
       CAST(o AS BIGINT) AS n_other, CASE WHEN a + z = 0 THEN NULL ELSE CAST(a AS DOUBLE) / (a + z) END AS attack_share
FROM g"""

ROC_AUC_SQL = f"""
WITH s AS (SELECT col5, label, coalesce(CAST(col10 AS DOUBLE), -1e300) AS sc
           FROM ({DISTINCT_FLOWS}) WHERE label IN (0, 1)),
g AS (SELECT col5 AS grp, col5, label, sc FROM s UNION ALL SELECT '\u0000all', NULL, label, sc FROM s),
r AS (SELECT grp, col5, label,
             rank() OVER (PARTITION BY grp ORDER BY sc) + (count(*) OVER (PARTITION BY grp, sc) - 1) / 2.0 AS ar
      FROM g),
a AS (SELECT grp, any_value(col5) AS col5, count_if(label = 1) AS p, count_if(label = 0) AS q,
             sum(CASE WHEN label = 1 THEN ar ELSE 0 END) AS rs FROM r GROUP BY grp)
SELECT col5,
       CASE WHEN p = 0 OR q = 0 THEN NULL ELSE (rs - p * (p + 1) / 2.0) / (CAST(p AS DOUBLE) * q) END AS auc,
       CAST(p AS BIGINT) AS n_pos, CAST(q AS BIGINT) AS n_neg
FROM a"""

HOURLY_FLOW_COUNTS_SQL = f"""
SELECT make_timestamp(CAST(floor(col29 / 3600) * 3600 AS BIGINT) * 1000000) AS hour_start, col5,
       CAST(count(*) AS BIGINT) AS n_flows, CAST(count_if(label = 1) AS BIGINT) AS n_attack,
       CAST(sum(coalesce(col8, 0) + coalesce(col9, 0)) AS BIGINT) AS bytes
FROM ({DISTINCT_FLOWS}) GROUP BY ALL"""

_CARD_COLUMNS = ["col1", "col2", "col3", "col4", "col5", "col6", "col14", "col40"]

CATEGORY_CARDINALITY_SQL = f"""
WITH f AS ({DISTINCT_FLOWS}),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM f" for c in _CARD_COLUMNS)}),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY ALL),
a AS (SELECT column_name, count(value) AS n_distinct,
             coalesce(sum(CASE WHEN value IS NULL THEN n END), 0) AS n_null FROM c GROUP BY column_name),
t AS (SELECT column_name, value AS top_value, n AS top_count,
             row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn
      FROM c WHERE value IS NOT NULL)
SELECT a.column_name, CAST(a.n_distinct AS BIGINT) AS n_distinct, CAST(a.n_null AS BIGINT) AS n_null,
       t.top_value, CAST(t.top_count AS BIGINT) AS top_count
FROM a LEFT JOIN t ON a.column_name = t.column_name AND t.rn = 1"""

FEATURE_PROFILE_FLOWS_SQL = f"WITH f AS ({DISTINCT_FLOWS}) " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count_if(r IS NULL) AS BIGINT) AS n_null,
       CAST(count_if(coalesce({_is_nan("r")}, false)) AS BIGINT) AS n_nan, CAST(count(v) AS BIGINT) AS n_values,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, var_pop(v) AS var_pop
FROM (SELECT CAST({c} AS DOUBLE) AS r, CASE WHEN NOT {_is_nan(c)} THEN CAST({c} AS DOUBLE) END AS v FROM f)"""
    for c in FLOW_NUMERIC)

SELECT_K_BEST_SQL = f"""
WITH f AS ({CLEAN_FLOWS}),
l AS ({_long_numeric("f")}),
c AS (SELECT column_name, slot, label, count(*) AS n, avg(x) AS m, var_pop(x) AS v FROM l GROUP BY ALL),
t AS (SELECT column_name, slot, sum(n) AS n, sum(n * m) / sum(n) AS mm, sum(n * v) AS ssw FROM c GROUP BY ALL),
b AS (SELECT c.column_name, sum(c.n * (c.m - t.mm) * (c.m - t.mm)) AS ssb FROM c JOIN t USING (column_name) GROUP BY ALL),
s AS (SELECT t.column_name, t.slot, CASE WHEN ssw > 0 THEN ssb / (ssw / (t.n - 2)) END AS f_score
      FROM t JOIN b USING (column_name)),
r AS (SELECT column_name, f_score, row_number() OVER (ORDER BY f_score DESC NULLS LAST, slot) AS rank FROM s)
SELECT column_name, f_score, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10"""

MUTUAL_INFO_RANKING_SQL = f"""
WITH f AS ({CLEAN_FLOWS}),
l AS ({_long_numeric("f")}),
mm AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM l GROUP BY ALL),
b AS (SELECT l.column_name, l.slot, l.label,
             CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / (hi - lo) * 16), 15) END AS bin
      FROM l JOIN mm USING (column_name)),
j AS (SELECT column_name, slot, bin, label, CAST(count(*) AS DOUBLE) AS c FROM b GROUP BY ALL),
n AS (SELECT column_name, sum(c) AS n FROM j GROUP BY ALL),
pb AS (SELECT column_name, bin, sum(c) AS cb FROM j GROUP BY ALL),
pl AS (SELECT column_name, label, sum(c) AS cl FROM j GROUP BY ALL),
mi AS (SELECT j.column_name, j.slot, sum(c / n * ln(c * n / (cb * cl))) AS mi
       FROM j JOIN n USING (column_name) JOIN pb USING (column_name, bin) JOIN pl USING (column_name, label)
       GROUP BY ALL)
SELECT column_name, mi, CAST(row_number() OVER (ORDER BY round(mi, 12) DESC, slot) AS INTEGER) AS rank FROM mi"""

DEDUP_FLOWS_SQL = DISTINCT_FLOWS
SEPARATE_LABEL_SQL = "SELECT DISTINCT flow_id, label FROM flow_records"

# ------------------------------------------------------------------ encoding

_VOCAB = f"""
f AS ({CLEAN_FLOWS}),
v AS ({_long_categorical("f")}),
c AS (SELECT column_name, category, count(*) AS n FROM v GROUP BY ALL),
r AS (SELECT column_name, category, n,
             row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) - 1 AS idx,
             count(*) OVER (PARTITION BY column_name) AS k FROM c),
w AS (SELECT column_name, max(k) - 1 AS width FROM r GROUP BY column_name),
o AS (SELECT column_name, width,
             39 + coalesce(sum(width) OVER (ORDER BY {_SLOT_ORDER}
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offs
      FROM w)
"""

INDEX_CATEGORIES_SQL = f"WITH {_VOCAB}" + """
SELECT column_name, category, CAST(n AS BIGINT) AS n, CAST(idx AS DOUBLE) AS idx FROM r"""


def _category_joins(alias: str = "f") -> str:
    return " ".join(
        f"JOIN r r_{c} ON r_{c}.column_name = '{c}' AND r_{c}.category = {alias}.{c}" for c in FLOW_CATEGORICAL)


ONE_HOT_SQL = f"WITH {_VOCAB} SELECT f.flow_id, " + ", ".join(
    f"CAST(CASE WHEN r_{c}.idx < r_{c}.k - 1 THEN r_{c}.idx END AS INTEGER) AS {c}_slot" for c in FLOW_CATEGORICAL
) + ", " + ", ".join(f"CAST(r_{c}.k - 1 AS INTEGER) AS {c}_width" for c in FLOW_CATEGORICAL) + \
    f" FROM f {_category_joins()}"

PREVIEW_SQL = f"""WITH {_VOCAB}
SELECT f.flow_id, f.col5, f.col6, CAST(r_col5.idx AS DOUBLE) AS col5_index, CAST(r_col6.idx AS DOUBLE) AS col6_index
FROM f {_category_joins()} ORDER BY f.flow_id LIMIT 20"""

_ENTRIES = f"""
e AS (
  SELECT flow_id, slot, x AS value FROM ({_long_numeric("f")}) WHERE x <> 0
  UNION ALL
  SELECT v.flow_id, CAST(o.offs + r.idx AS INTEGER) AS slot, 1.0 AS value
  FROM v JOIN r ON r.column_name = v.column_name AND r.category = v.category
         JOIN o ON o.column_name = v.column_name
  WHERE r.idx < r.k - 1),
vec AS (SELECT flow_id, list(CAST(slot AS INTEGER) ORDER BY slot) AS indices,
               list(value ORDER BY slot) AS "values" FROM e GROUP BY flow_id),
sz AS (SELECT CAST(39 + sum(width) AS INTEGER) AS size FROM w)
"""

ASSEMBLE_FEATURES_SQL = f"WITH {_VOCAB}, {_ENTRIES}" + """
SELECT vec.flow_id, sz.size, vec.indices, vec."values" FROM vec, sz"""

ENCODE_TABLE_SQL = f"WITH {_VOCAB}, {_ENTRIES}" + " SELECT f.flow_id, f.label, " + ", ".join(
    f"CAST(r_{c}.idx AS DOUBLE) AS {c}_index" for c in FLOW_CATEGORICAL) + \
    f""", sz.size, vec.indices, vec."values" FROM f {_category_joins()} JOIN vec ON vec.flow_id = f.flow_id, sz"""

MINMAX_SCALE_SQL = f"""WITH {_VOCAB},
t AS (SELECT * FROM f WHERE {BUCKET} < 6000),
nt AS (SELECT count(*) AS n FROM t),
num AS (SELECT slot, min(x) AS lo, max(x) AS hi FROM ({_long_numeric("t")}) GROUP BY slot),
cat AS (SELECT CAST(o.offs + r.idx AS INTEGER) AS slot, r.column_name, r.category
        FROM r JOIN o USING (column_name) WHERE r.idx < r.k - 1),
tv AS ({_long_categorical("t")}),
cnt AS (SELECT cat.slot, count(tv.flow_id) AS c
        FROM cat LEFT JOIN tv ON tv.column_name = cat.column_name AND tv.category = cat.category GROUP BY cat.slot)
SELECT CAST(slot AS INTEGER) AS slot, lo AS train_min, hi AS train_max FROM num
UNION ALL
SELECT slot, CASE WHEN c = (SELECT n FROM nt) THEN 1.0 ELSE 0.0 END, CASE WHEN c > 0 THEN 1.0 ELSE 0.0 END FROM cnt"""

ENCODE_TABLE_TRAIN_FIT_SQL = f"""
WITH f AS ({CLEAN_FLOWS}),
t AS (SELECT * FROM f WHERE {BUCKET} < 8000),
tv AS ({_long_categorical("t")}),
c AS (SELECT column_name, category, count(*) AS n FROM tv GROUP BY ALL),
r AS (SELECT column_name, category, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) - 1 AS idx,
             count(*) OVER (PARTITION BY column_name) AS k FROM c),
w AS (SELECT column_name, max(k) - 1 AS width FROM r GROUP BY column_name),
o AS (SELECT column_name, 39 + coalesce(sum(width) OVER (ORDER BY {_SLOT_ORDER}
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offs FROM w),
v AS ({_long_categorical("f")}),
e AS (
  SELECT flow_id, slot, x AS value FROM ({_long_numeric("f")}) WHERE x <> 0
  UNION ALL
  SELECT v.flow_id, CAST(o.offs + r.idx AS INTEGER), 1.0
  FROM v JOIN r ON r.column_name = v.column_name AND r.category = v.category JOIN o ON o.column_name = v.column_name
  WHERE r.idx < r.k - 1),
vec AS (SELECT flow_id, list(CAST(slot AS INTEGER) ORDER BY slot) AS indices, list(value ORDER BY slot) AS "values"
        FROM e GROUP BY flow_id),
sz AS (SELECT CAST(39 + sum(width) AS INTEGER) AS size FROM w)
SELECT f.flow_id, CASE WHEN {BUCKET.replace("flow_id", "f.flow_id")} < 8000 THEN 'train' ELSE 'test' END AS side,
       sz.size, vec.indices, vec."values"
FROM f JOIN vec ON vec.flow_id = f.flow_id, sz"""

# ------------------------------------------------------------------ splits

_LADDER = f"""
k AS (SELECT DISTINCT flow_id, label, {BUCKET} AS b FROM flow_records),
p AS (SELECT unnest([60, 70, 80, 90]) AS train_pct),
s AS (SELECT CAST(train_pct AS INTEGER) AS train_pct, flow_id, label,
             CASE WHEN b < train_pct * 100 THEN 'train' ELSE 'test' END AS side FROM k, p)
"""

SPLIT_LADDER_SQL = f"WITH {_LADDER} SELECT train_pct, flow_id, side FROM s"

SPLIT_CLASS_COUNTS_SQL = f"WITH {_LADDER}" + """
SELECT train_pct, side, CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(label = 1) AS BIGINT) AS n_positive,
       CAST(count_if(label = 1) AS DOUBLE) / count(*) AS positive_share
FROM s GROUP BY ALL"""

STRATIFIED_SPLIT_SQL = f"""
WITH b AS (SELECT DISTINCT flow_id, label, {BUCKET} AS b FROM flow_records),
r AS (SELECT flow_id, label, row_number() OVER (PARTITION BY label ORDER BY b, flow_id) AS rn,
             count(*) OVER (PARTITION BY label) AS n FROM b)
SELECT flow_id, label, CASE WHEN rn <= floor(0.8 * n + 0.5) THEN 'train' ELSE 'test' END AS side FROM r"""

# ------------------------------------------------------------------ traffic statistics

_STATS = "COLUMNS(* EXCLUDE (capture_file, line_no))"
_FILLED = f"coalesce(CASE WHEN {_is_nan(_STATS)} THEN 0.0 ELSE {_STATS} END, 0.0)"
FILLED_STATS = f"SELECT capture_file, line_no, {_FILLED} FROM traffic_stats"

FILL_MISSING_SQL = FILLED_STATS

TAG_LABEL_SQL = """
SELECT t.*, c.family AS labels FROM traffic_stats t LEFT JOIN captures c ON t.capture_file = c.capture_file"""

ATTACH_LABELS_SQL = """
SELECT coalesce(t.capture_file, c.capture_file) AS capture_file, t.line_no, c.family, c.malicious, t.hh_d1_weight_0
FROM (SELECT DISTINCT * FROM traffic_stats) t FULL OUTER JOIN captures c ON t.capture_file = c.capture_file"""

HEAD_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY capture_file ORDER BY line_no) AS rn
  FROM (SELECT DISTINCT * FROM traffic_stats)) WHERE rn <= 80000"""

TAIL_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY capture_file ORDER BY line_no DESC) AS rn
  FROM (SELECT DISTINCT * FROM traffic_stats)) WHERE rn <= 50000"""

_TRAIN = f"""
d AS (SELECT DISTINCT * FROM traffic_stats),
fd AS (SELECT capture_file, line_no, {_FILLED} FROM d),
train AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY capture_file ORDER BY line_no) AS rn FROM fd) WHERE rn <= 80000),
test AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY capture_file ORDER BY line_no DESC) AS rn FROM fd) WHERE rn <= 50000),
lt AS (UNPIVOT train ON {_STATS} INTO NAME column_name VALUE value),
pos AS (SELECT column_name, CAST(ordinal_position - 2 AS INTEGER) AS position FROM information_schema.columns
        WHERE table_name = 'traffic_stats' AND column_name NOT IN ('capture_file', 'line_no')),
prof AS (SELECT column_name, position, var_pop(value) AS vp, min(value) AS lo, max(value) AS hi,
                count(DISTINCT value) AS nd FROM lt JOIN pos USING (column_name) GROUP BY ALL),
surv AS (SELECT * FROM prof WHERE nd >= 2 AND vp > 0.01),
ls AS (SELECT lt.* FROM lt JOIN surv USING (column_name)),
eq AS (SELECT a.column_name AS a, b.column_name AS b, sb.position AS bpos
       FROM ls a JOIN ls b ON a.capture_file = b.capture_file AND a.line_no = b.line_no
            JOIN surv sa ON sa.column_name = a.column_name
            JOIN surv sb ON sb.column_name = b.column_name AND sb.position < sa.position
       GROUP BY a.column_name, b.column_name, sb.position
       HAVING bool_and(a.value = b.value)),
dup AS (SELECT a AS column_name, arg_min(b, bpos) AS duplicate_of FROM eq GROUP BY a),
verdict AS (SELECT p.column_name, p.position, p.vp,
                   CASE WHEN p.nd < 2 THEN 'constant' WHEN NOT p.vp > 0.01 THEN 'quasi_constant'
                        WHEN dup.duplicate_of IS NOT NULL THEN 'duplicate' ELSE 'kept' END AS verdict,
                   dup.duplicate_of
            FROM prof p LEFT JOIN dup USING (column_name))
"""

COLUMN_VARIANCE_SQL = f"WITH {_TRAIN}" + """
SELECT column_name, position, vp AS var_pop, lo AS min_value, hi AS max_value FROM prof"""

DROP_CONSTANT_SQL = f"WITH {_TRAIN} SELECT column_name, position, nd >= 2 AS kept FROM prof"

DROP_QUASI_CONSTANT_SQL = f"WITH {_TRAIN}" + """
SELECT column_name, position, vp AS var_pop, vp > 0.01 AS kept FROM prof WHERE nd >= 2"""

DROP_DUPLICATE_COLUMNS_SQL = f"WITH {_TRAIN}" + """
SELECT s.column_name, s.position, d.duplicate_of, d.duplicate_of IS NULL AS kept
FROM surv s LEFT JOIN dup d USING (column_name)"""

SELECTION_REPORT_SQL = f"WITH {_TRAIN}" + """
SELECT column_name, position, verdict, CAST(count_if(verdict = 'kept') OVER () AS INTEGER) AS n_kept FROM verdict"""

APPLY_SELECTION_SQL = f"WITH {_TRAIN}," + f"""
lte AS (UNPIVOT test ON {_STATS} INTO NAME column_name VALUE value)
SELECT lte.capture_file, lte.line_no, lte.column_name, lte.value
FROM lte JOIN verdict v ON v.column_name = lte.column_name AND v.verdict = 'kept'"""

SELECT_PERCENTILE_SQL = f"WITH {_TRAIN}," + """
lc AS (SELECT lt.column_name, pos.position, c.malicious AS label, lt.value AS x
       FROM lt JOIN captures c ON c.capture_file = lt.capture_file JOIN pos USING (column_name)),
c AS (SELECT column_name, position, label, count(*) AS n, avg(x) AS m, var_pop(x) AS v FROM lc GROUP BY ALL),
t AS (SELECT column_name, position, sum(n) AS n, sum(n * m) / sum(n) AS mm, sum(n * v) AS ssw FROM c GROUP BY ALL),
b AS (SELECT c.column_name, sum(c.n * (c.m - t.mm) * (c.m - t.mm)) AS ssb FROM c JOIN t USING (column_name) GROUP BY ALL),
s AS (SELECT t.column_name, t.position, CASE WHEN ssw > 0 THEN ssb / (ssw / (t.n - 2)) END AS f_score
      FROM t JOIN b USING (column_name)),
r AS (SELECT column_name, f_score, row_number() OVER (ORDER BY f_score DESC NULLS LAST, position) AS rank FROM s)
SELECT column_name, f_score, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10"""

MISSING_VALUE_REPORT_SQL = f"""
WITH nn AS (SELECT capture_file, count_if({_STATS} IS NULL) FROM traffic_stats GROUP BY capture_file),
na AS (SELECT capture_file, count_if(coalesce({_is_nan(_STATS)}, false)) FROM traffic_stats GROUP BY capture_file),
nr AS (SELECT capture_file, count(*) AS n_rows FROM traffic_stats GROUP BY capture_file),
ln AS (UNPIVOT nn ON COLUMNS(* EXCLUDE (capture_file)) INTO NAME column_name VALUE n_null),
la AS (UNPIVOT na ON COLUMNS(* EXCLUDE (capture_file)) INTO NAME column_name VALUE n_nan)
SELECT capture_file, column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null AS BIGINT) AS n_null,
       CAST(n_nan AS BIGINT) AS n_nan, CAST(n_null + n_nan AS DOUBLE) / n_rows AS missing_share
FROM ln JOIN la USING (capture_file, column_name) JOIN nr USING (capture_file)"""

CAPTURE_SUMMARY_SQL = f"""
WITH d AS (SELECT capture_file, line_no, count(*) AS copies FROM traffic_stats GROUP BY ALL),
an AS (SELECT DISTINCT capture_file, line_no FROM traffic_stats WHERE {_STATS} IS NULL),
s AS (SELECT capture_file, sum(copies) AS n_rows, count(*) AS n_lines, min(line_no) AS min_line,
             max(line_no) AS max_line FROM d GROUP BY ALL),
a AS (SELECT capture_file, count(*) AS all_null_rows FROM an GROUP BY ALL)
SELECT coalesce(s.capture_file, c.capture_file) AS capture_file, c.family,
       CAST(coalesce(s.n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(s.n_lines, 0) AS BIGINT) AS n_lines,
       s.min_line, s.max_line, CAST(s.max_line - s.min_line + 1 - s.n_lines AS BIGINT) AS gaps,
       CAST(CASE WHEN s.capture_file IS NULL THEN NULL ELSE coalesce(a.all_null_rows, 0) END AS BIGINT) AS all_null_rows
FROM s LEFT JOIN a USING (capture_file) FULL OUTER JOIN captures c ON s.capture_file = c.capture_file"""

# ------------------------------------------------------------------ tables and ingest

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER) AS n_columns"""
    for t in ("flow_records", "traffic_stats", "captures", "flow_lines"))

DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS n_distinct,
       CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS n_repeated,
       {"CAST((SELECT count(DISTINCT line) FROM flow_lines) AS BIGINT)" if t == "flow_lines" else "CAST(NULL AS BIGINT)"}
         AS n_distinct_text"""
    for t in ("flow_records", "traffic_stats", "flow_lines"))

_VALIDATED = ["col2"] + [f"col{i}" for i in range(4, 14)] + [f"col{i}" for i in range(15, 40)] \
    + [f"col{i}" for i in range(41, 48)]
_MISSING = " OR ".join(f"{c} IS NULL OR {_is_nan(c)}" for c in _VALIDATED)
_NEGATIVE = " OR ".join(f"coalesce({c} < 0, false)" for c in ("col8", "col9", "col12", "col13", "col17", "col18"))

VALIDATE_FLOWS_SQL = f"""
SELECT flow_id, len(reasons) = 0 AS ok, reasons FROM (
  SELECT flow_id, list_filter([
      CASE WHEN {_MISSING} THEN 'missing' END,
      CASE WHEN label IS NULL OR label NOT IN (0, 1) THEN 'label' END,
      CASE WHEN {_NEGATIVE} THEN 'negative' END,
      CASE WHEN coalesce(col30 < col29, false) THEN 'time' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({DISTINCT_FLOWS}))"""

MERGE_FLOWS_SQL = DISTINCT_FLOWS
CSV_SINK_SQL = DISTINCT_FLOWS


def _field_sql(i: int, name: str, dtype) -> tuple[str, str]:
    """(check, value) SQL for field ``i`` of a split line."""
    raw = f"fs[{i + 1}]"
    type_name = dtype.simpleString()
    if type_name == "string":
        return "true", (raw if name == "col40" else f"trim({raw})")
    v = f"trim({raw})"
    sql_type = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE"}[type_name]
    pattern = DECIMAL_PATTERN if type_name == "double" else INT_PATTERN
    if name == "label":
        ok = f"{v} IN ('0', '1')"
    else:
        ok = f"({v} IN ('', 'NA') OR (regexp_full_match({v}, '{pattern}') AND TRY_CAST({v} AS {sql_type}) IS NOT NULL))"
    value = f"CASE WHEN {v} IN ('', 'NA') THEN NULL ELSE TRY_CAST({v} AS {sql_type}) END"
    return ok, value


_FIELDS = [_field_sql(i, f.name, f.dataType) for i, f in enumerate(FLOW_LINE_SCHEMA.fields)]

_JUDGED = f"""
l AS (SELECT DISTINCT file_name, line_no, line,
             CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text
      FROM flow_lines),
p AS (SELECT *, string_split(text, ',') AS fs FROM l),
j AS (SELECT *, CASE WHEN trim(text) = '' THEN 'blank'
                     WHEN text = '{HEADER}' THEN 'header'
                     WHEN len(fs) < 48 THEN 'short'
                     WHEN len(fs) > 48 THEN 'long'
                     WHEN NOT ({" AND ".join(ok for ok, _ in _FIELDS)}) THEN 'bad_value'
                     ELSE 'good' END AS kind
      FROM p)
"""

INGEST_FLOW_CSV_SQL = f"WITH {_JUDGED} SELECT file_name, line_no, " + ", ".join(
    f"{value} AS {f.name}" for (_, value), f in zip(_FIELDS, FLOW_LINE_SCHEMA.fields)) + " FROM j WHERE kind = 'good'"

LINES_QUALITY_REPORT_SQL = f"WITH {_JUDGED}" + """
SELECT file_name, kind, CAST(count(*) AS BIGINT) AS n_lines FROM j GROUP BY ALL"""

# ------------------------------------------------------------------ streaming

STREAM_INGEST_FLOWS_SQL = DISTINCT_FLOWS
STREAM_INGEST_FLOW_CSV_SQL = INGEST_FLOW_CSV_SQL

STREAM_HOURLY_ATTACK_COUNTS_SQL = f"""
SELECT make_timestamp(CAST(floor(col29 / 3600) * 3600 AS BIGINT) * 1000000) AS hour_start,
       CAST(count(*) AS BIGINT) AS n_flows, CAST(count_if(label = 1) AS BIGINT) AS n_attack,
       CAST(count(DISTINCT col1) AS BIGINT) AS distinct_sources
FROM ({DISTINCT_FLOWS}) GROUP BY 1"""

SOURCE_SCAN_ACTIVITY_SQL = f"""
WITH f AS (SELECT *, lower(trim(col4)) AS t FROM ({DISTINCT_FLOWS})),
p AS (SELECT *, CASE WHEN regexp_full_match(t, '[0-9]+|0x[0-9a-f]+') THEN TRY_CAST(t AS BIGINT) END AS port FROM f)
SELECT col1, make_timestamp(CAST(floor(col29 / 3600) * 3600 AS BIGINT) * 1000000) AS hour_start,
       count(*) AS n_flows, count_if(label = 1) / nullif(CAST(count_if(label IN (0, 1)) AS DOUBLE), 0) AS attack_share,
       count(DISTINCT CASE WHEN port BETWEEN 0 AND 65535 THEN port END) AS n_ports
FROM p GROUP BY ALL"""

RECENT_CONNECTION_COUNTS_SQL = f"""
WITH f AS (SELECT *, row_number() OVER (ORDER BY col30, flow_id) AS place FROM ({DISTINCT_FLOWS}))
SELECT flow_id, """ + ", ".join(
    f"CAST(count(*) OVER (PARTITION BY {keys} ORDER BY place RANGE BETWEEN 99 PRECEDING AND CURRENT ROW) AS INTEGER) "
    f"AS {name}" for name, keys in {
        "col41": "col14, col1", "col42": "col14, col3", "col43": "col3", "col44": "col1", "col45": "col1, col4",
        "col46": "col3, col2", "col47": "col1, col3"}.items()) + " FROM f"

CAPTURE_DRIFT_SQL = f"WITH {_TRAIN}," + f"""
placed AS (SELECT *, 13 * (row_number() OVER (PARTITION BY capture_file ORDER BY line_no) - 1)
                     < 8 * count(*) OVER (PARTITION BY capture_file) AS head FROM fd),
cells AS (UNPIVOT placed ON COLUMNS(* EXCLUDE (capture_file, line_no, head)) INTO NAME column_name VALUE value)
SELECT c.capture_file, c.column_name, any_value(v.verdict) = 'kept' AS kept,
       count_if(head) AS n_head, count_if(NOT head) AS n_tail,
       avg(value) FILTER (head) AS head_mean, avg(value) FILTER (NOT head) AS tail_mean,
       var_pop(value) FILTER (head) AS head_var, var_pop(value) FILTER (NOT head) AS tail_var
FROM cells c JOIN verdict v USING (column_name) GROUP BY ALL"""

_STATISTIC_GROUPS = {"mi_dir": (["col1"], ""), "hh": (["col1", "col3"], "_0"), "hphp": (["col1", "col2", "col3", "col4"], "_0")}
_STATISTIC_DECAYS = {"d5": 5, "d3": 3, "d1": 1, "d0p1": 0.1, "d0p01": 0.01}

# Every flow is compared with all flows of its groups that came before it.
EXTRACT_TRAFFIC_STATS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (flow_id) * FROM flow_records),
seen AS (""" + " UNION ALL ".join(
    f"SELECT a.flow_id, '{name}' AS kind, a.col30 - b.col30 AS age, CAST(coalesce(b.col23, 0) AS DOUBLE) AS x FROM f a JOIN f b ON "
    + " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in keys)
    + " AND (b.col30 < a.col30 OR b.col30 = a.col30 AND b.flow_id <= a.flow_id)"
    for name, (keys, _) in _STATISTIC_GROUPS.items()) + """),
weighed AS (SELECT flow_id, kind, decay, x, pow(2.0, -decay * age) AS w
            FROM seen, (SELECT unnest([5.0, 3.0, 1.0, 0.1, 0.01]) AS decay)),
means AS (SELECT *, sum(w * x) OVER g / sum(w) OVER g AS mean FROM weighed WINDOW g AS (PARTITION BY flow_id, kind, decay)),
stats AS (SELECT flow_id, kind, decay, sum(w) AS weight, any_value(mean) AS mean, sqrt(sum(w * (x - mean) ** 2) / sum(w)) AS std
          FROM means GROUP BY ALL)
SELECT f.flow_id, """ + ", ".join(
    f"max({stat}) FILTER (kind = '{name}' AND decay = {decay}) AS {name}_{label}_{stat}{ending}"
    for name, (_, ending) in _STATISTIC_GROUPS.items() for label, decay in _STATISTIC_DECAYS.items()
    for stat in ("weight", "mean", "std")) + " FROM f LEFT JOIN stats USING (flow_id) GROUP BY f.flow_id"
